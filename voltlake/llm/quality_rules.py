"""Quality scores by a sparse ensemble of rules, compiled into Spark columns.

Each text is described by simple statistics: how long it is, which kinds of
characters it has, how much its words and lines repeat. Decision trees are
grown on a bounded number of labelled texts, and every path from a tree's root
is taken as a rule: a conjunction of comparisons. A logistic regression with a
lasso penalty then weights the rules and leaves most of them out. What remains
is a short sum of weighted conditions, which becomes one column expression.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.llm.learning import labelled_texts
from voltlake.llm.text import annotate
from voltlake.session import checkpoint_root

MOST_LABELLED = 20_000
TREES, DEPTH = 20, 4
FIT_TASKS = 4
PENALTY = 0.002

STATISTICS = [
    "log_words", "word_bytes", "letters", "capitals", "digits", "marks", "odd_marks", "bars",
    "distinct_words", "same_as_before", "distinct_lines", "marked_words", "worst_marks", "worst_capitals",
    "worst_distinct",
]
Rule = tuple[tuple[str, bool, float], ...]
BLANK = re.compile(rb"\s+")
NOT_LETTERS = bytes(b for b in range(256) if not (0x41 <= b <= 0x5A or 0x61 <= b <= 0x7A or b >= 0x80))
NOT_CAPITALS = bytes(b for b in range(256) if not 0x41 <= b <= 0x5A)
NOT_DIGITS = bytes(b for b in range(256) if not 0x30 <= b <= 0x39)
NOT_MARKS = bytes(b for b in range(256) if b >= 0x80 or b <= 0x20 or chr(b).isalnum())
USUAL = NOT_MARKS + b".,;:'\"()-?"
STRETCH = 200


def statistics(text: bytes) -> tuple[float, ...]:
    """The values of ``STATISTICS``. ``worst_...`` looks at stretches of 200 words."""
    from math import log1p

    words = text.split()
    n, size = len(words), max(len(text), 1)
    lines = [line for line in text.split(b"\n") if line]

    def share(left_out: bytes, of: bytes = text) -> float:
        return len(of.translate(None, left_out)) / max(len(of), 1)

    stretches = [words[at:at + STRETCH] for at in range(0, n, STRETCH)]
    if len(stretches) > 1 and len(stretches[-1]) < STRETCH // 2:
        stretches[-2:] = [stretches[-2] + stretches[-1]]
    joined = [b" ".join(s) for s in stretches]
    return (
        log1p(n),
        (size - n) / max(n, 1),
        share(NOT_LETTERS),
        share(NOT_CAPITALS),
        share(NOT_DIGITS),
        share(NOT_MARKS),
        share(USUAL),
        text.count(b"|") / max(n, 1),
        len(set(words)) / max(n, 1),
        sum(map(bytes.__eq__, words, words[1:])) / max(n, 1),
        len(set(lines)) / max(len(lines), 1),
        len(text.translate(None, USUAL)) / max(n, 1),
        max((share(USUAL, s) for s in joined), default=0.0),
        max((share(NOT_CAPITALS, s) for s in joined), default=0.0),
        min((len(set(s)) / len(s) for s in stretches), default=0.0),
    )


def with_statistics(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add the columns of ``STATISTICS``, all of type double."""
    return annotate(docs, text_col, dict.fromkeys(STATISTICS, "double"), lambda: statistics, keep)


def tree_paths(description: str) -> set[Rule]:
    """The path to every node of the trees in a model's ``toDebugString``, as a rule each."""
    rules: set[Rule] = set()
    path: list[tuple[int, tuple[str, bool, float]]] = []
    for line in description.splitlines():
        depth = len(line) - len(line.lstrip())
        step = re.match(r"\s*(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        path = [p for p in path if p[0] < depth]
        if step:
            path.append((depth, (STATISTICS[int(step[1])], step[2] == ">", float(step[3]))))
            rules.add(tuple(sorted({condition for _, condition in path})))
    return rules


def condition(rule: Rule) -> Column:
    """Whether a row's statistics meet all comparisons of a rule."""
    return reduce(Column.__and__, [F.col(name) > value if above else F.col(name) <= value for name, above, value in rule])


class RuleEnsemble:
    """Weighted rules; the score is the logistic function of the weights of those that hold."""

    def __init__(self, rules: dict[Rule, float], bias: float):
        self.rules, self.bias = rules, bias

    def score(self) -> Column:
        held = [F.when(condition(rule), weight).otherwise(0.0) for rule, weight in self.rules.items()]
        return 1 / (1 + F.exp(-reduce(Column.__add__, held, F.lit(self.bias))))


def train(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality", most_labelled: int = MOST_LABELLED,
    trees: int = TREES, depth: int = DEPTH, penalty: float = PENALTY, **columns,
) -> RuleEnsemble:
    """Grow rules on at most about ``most_labelled`` labelled texts and weight them.

    Without labelled texts, or with one label only, the ensemble has no rules
    and gives every text the same score.
    """
    checkpoint_root(docs.sparkSession)
    texts = labelled_texts(docs, labels, label_col, most_labelled, **columns)
    # Some 130 bytes for each of most_labelled rows: many passes over few tasks.
    known = with_statistics(texts, keep=["label"]).checkpoint().coalesce(FIT_TASKS)
    n, good = known.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < good < n:
        share = (good + 0.5) / (n + 1)
        return RuleEnsemble({}, float(_logit(share)))
    rows = known.select("label", array_to_vector(F.array(*STATISTICS)).alias("features"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, subsamplingRate=0.7).fit(rows)
    rules = sorted(tree_paths(forest.toDebugString))
    met = F.array(*[condition(rule).cast("double") for rule in rules])
    weighed = known.select("label", array_to_vector(met).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60).fit(weighed)
    weights = {rule: float(w) for rule, w in zip(rules, lasso.coefficients) if w}
    return RuleEnsemble(weights, float(lasso.intercept))


def _logit(share: float) -> float:
    from math import log

    return log(share / (1 - share))


def with_quality(docs: DataFrame, ensemble: RuleEnsemble, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, from 0 to 1, to every row. Null texts are scored like empty ones.

    Columns named like a statistic or ``score`` are replaced or kept as in
    ``keep``: the statistics themselves are left out of the result.
    """
    names = [c for c in (docs.columns if keep is None else keep) if c != "score"]
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), F.col(f"`{text_col}`").alias("text"))
    scored = with_statistics(packed, keep=["row"]).withColumn("score", ensemble.score())
    return scored.select(*[F.col("row").getField(c).alias(c) for c in names], "score")
