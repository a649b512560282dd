"""A class-based bigram language model in the manner of Brown et al.

Every word has a class. The model first draws the class of the next word,
given the class of the word before, and then the word, given its class:

    P(word | before) = P(class(word) | class(before)) * P(word | class(word))

Classes come from exchange clustering: over and over, words move to the class
that best explains the classes beside them, by mutual information. Each task
moves the words whose neighbours it holds; only the class of each word and
tables of class pairs pass through the driver.

Sizes: all words of the corpus are counted and keep their own probability. The
``CLUSTERED`` most frequent are clustered, by the ``CONTEXT`` most frequent
among their neighbours. All other words share one class, in which unseen words
together have the share of the words seen once. Both numbers bound what is
sent to tasks, however large the corpus.
"""

from __future__ import annotations

from collections import Counter
from itertools import repeat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.llm.text import annotate, column, texts_in, tokens_of
from voltlake.session import checkpoint_root

CLASSES = 60
CLUSTERED = 1 << 17
CONTEXT = (1 << 14) - 1
ROUNDS = 8
TOKENS_AT_ONCE = 4_000_000
WORDS_AT_ONCE = 400_000
UNSEEN = 0.1
SUMMING_TASKS = 8


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` (bytes) and ``n`` for every token of the texts but their ends."""

    def run(batches):
        counts: Counter = Counter()
        for batch in batches:
            for text in texts_in(batch, "text"):
                counts.update(tokens_of(text))
                if len(counts) > WORDS_AT_ONCE:
                    yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])
                    counts = Counter()
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    parts = docs.select(column(text_col).alias("text")).mapInArrow(run, "word binary, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


class Lexicon:
    """Ids of the clustered words, from 1 by falling frequency; 0 is the end of a text."""

    def __init__(self, rows: list[tuple[bytes, int]], n_docs: int):
        import numpy as np

        rows = sorted(rows, key=lambda r: (-r[1], r[0]))
        self.ids = {word: k for k, (word, _) in enumerate(rows, 1)}
        self.counts = np.array([n_docs, *(n for _, n in rows)], np.int64)
        self.size = len(self.counts)

    def ids_of(self, words: list[bytes]):
        """The ids of a text's tokens and its end; ``size`` for other words."""
        import numpy as np

        ids = np.zeros(len(words) + 1, np.int32)
        ids[:-1] = np.fromiter(map(self.ids.get, words, repeat(self.size)), np.int32, len(words))
        return ids


def frequent_words(counts: DataFrame, most: int) -> DataFrame:
    """Words above a frequency that at most ``most`` words reach."""
    level = F.floor(8 * F.log2("n"))
    held, least = 0, 1 << 20
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        held += row["count"]
        if held > most:
            break
        least = row["level"]
    return counts.where(level >= least)


def neighbours(docs: DataFrame, lexicon, text_col: str = "text") -> DataFrame:
    """For each clustered word, the context words before and after it, as 16-bit ids.

    A word has one row. Where it is so frequent that a list would be longer
    than a table of all context words, the counts are given instead, as 64-bit
    numbers (``counted``), so a row has a size limit.
    """
    import numpy as np

    def rows_of(texts: list):
        ids = np.concatenate(texts)
        context = np.minimum(ids, CONTEXT).astype(np.uint16)
        before, after = np.roll(context, 1), np.roll(context, -1)
        order = np.argsort(ids, kind="stable")
        order = order[:np.searchsorted(ids[order], lexicon.value.size)]
        words, starts = np.unique(ids[order], return_index=True)
        before, after = before[order], after[order]
        ends = [*starts[1:].tolist(), len(order)]
        counted = [end - start > 2 * CONTEXT for start, end in zip(starts.tolist(), ends)]

        def lists(side):
            for start, end, long in zip(starts.tolist(), ends, counted):
                part = side[start:end]
                yield (np.bincount(part, minlength=CONTEXT + 1).astype(np.int64) if long else part).tobytes()

        arrays = [pa.array(words, pa.int32()), pa.array(counted), pa.array(lists(before), pa.binary()), pa.array(lists(after), pa.binary())]
        table = pa.RecordBatch.from_arrays(arrays, ["word", "counted", "before", "after"])
        for at in range(0, len(table), 10_000):
            yield table.slice(at, 10_000)

    def run(batches):
        held, size = [], 0
        for batch in batches:
            for text in texts_in(batch, "text"):
                held.append(lexicon.value.ids_of(tokens_of(text)))
                size += len(held[-1])
                if size >= TOKENS_AT_ONCE:
                    yield from rows_of(held)
                    held, size = [], 0
        if held:
            yield from rows_of(held)

    schema = "word int, counted boolean, before binary, after binary"
    found = docs.select(column(text_col).alias("text")).mapInArrow(run, schema)
    return found.repartition("word").mapInArrow(_one_row_each, schema)


def _counted(lists: list[bytes]):
    import numpy as np

    return np.bincount(np.frombuffer(b"".join(lists), np.uint16), minlength=CONTEXT + 1).astype(np.int64)


def _one_row_each(batches):
    """Join the rows that each word has from different stretches of text."""
    lists: dict[int, tuple[list, list]] = {}
    sizes: Counter = Counter()
    tables: dict[int, list] = {}

    def count(word: int) -> None:
        held = [_counted(side) for side in lists.pop(word)]
        tables[word] = [a + b for a, b in zip(tables[word], held)] if word in tables else held
        sizes[word] = 0

    for batch in batches:
        for word, counted, before, after in zip(*(c.to_pylist() for c in batch.columns)):
            if counted:
                lists.setdefault(word, ([], []))
                count(word)
                for table, part in zip(tables[word], (before, after)):
                    table += memoryview(part).cast("q")
                continue
            own = lists.setdefault(word, ([], []))
            own[0].append(before)
            own[1].append(after)
            sizes[word] += len(before)
            if sizes[word] > 4 * CONTEXT:
                count(word)
    for word in set(lists) & set(tables):
        count(word)
    rows = [(word, True, *(t.tobytes() for t in sides)) for word, sides in tables.items()]
    rows += [(word, False, *(b"".join(side) for side in sides)) for word, sides in lists.items()]
    for at in range(0, len(rows), 500):
        columns = zip(*rows[at:at + 500])
        kinds = (pa.int32(), pa.bool_(), pa.binary(), pa.binary())
        arrays = [pa.array(c, kind) for c, kind in zip(columns, kinds)]
        yield pa.RecordBatch.from_arrays(arrays, ["word", "counted", "before", "after"])


def _class_counts(batches, class_of, n_classes: int):
    """Words, and how often each class stands before and after them."""
    import numpy as np

    row_of: dict[int, int] = {}
    tables = [np.zeros((1024, n_classes)), np.zeros((1024, n_classes))]
    for batch in batches:
        words, counted = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        rows = np.array([row_of.setdefault(w, len(row_of)) for w in words], np.int64)
        while len(row_of) > len(tables[0]):
            tables = [np.concatenate([t, np.zeros_like(t)]) for t in tables]
        for side, table in enumerate(tables):
            lists = batch.column(2 + side).to_pylist()
            for row, long, ids in zip(rows.tolist(), counted, lists):
                if long:
                    table[row] += np.bincount(class_of, np.frombuffer(ids, np.int64), minlength=n_classes)
            short = [b"" if long else ids for long, ids in zip(counted, lists)]
            classes = class_of[np.frombuffer(b"".join(short), np.uint16)]
            at = np.repeat(rows, [len(ids) // 2 for ids in short]) * n_classes + classes
            table += np.bincount(at, minlength=table.size).reshape(table.shape)
    return np.fromiter(row_of, np.int64, len(row_of)), tables[0][:len(row_of)], tables[1][:len(row_of)]


def _context_classes(classes, other: int):
    """The class of each context word; all other words count as class ``other``."""
    import numpy as np

    out = np.full(CONTEXT + 1, other, np.int64)
    out[:min(len(classes), CONTEXT)] = classes[:CONTEXT]
    return out


def _table_row(sums):
    return pa.RecordBatch.from_arrays([pa.array([sums.tobytes()], pa.binary())], ["sums"])


def _added(batches):
    import numpy as np

    total = None
    for batch in batches:
        for sums in batch.column(0).to_pylist():
            total = np.frombuffer(sums) + (0 if total is None else total)
    if total is not None:
        yield _table_row(total)


def class_pairs(beside: DataFrame, classes, n_classes: int):
    """How often class ``h`` stands before class ``c``, and ``s`` after it: two tables [c, other class]."""
    import numpy as np

    sent = beside.sparkSession.sparkContext.broadcast(classes)

    def run(batches):
        words, before, after = _class_counts(batches, _context_classes(sent.value, n_classes - 1), n_classes)
        sums = np.zeros((2, n_classes, n_classes))
        np.add.at(sums[0], sent.value[words], before)
        np.add.at(sums[1], sent.value[words], after)
        yield _table_row(sums)

    # Each task sends one table; a few tasks add them up, and the driver gets theirs.
    parts = beside.mapInArrow(run, "sums binary").repartition(SUMMING_TASKS).mapInArrow(_added, "sums binary")
    total = np.zeros(2 * n_classes * n_classes)
    for row in parts.collect():
        total += np.frombuffer(row["sums"])
    return total.reshape(2, n_classes, n_classes)


def cluster(beside: DataFrame, size: int, n_classes: int = CLASSES, rounds: int = ROUNDS):
    """The class of each clustered word: 0 for the end of a text, 1 to ``n_classes`` for words.

    Each round moves half of the words, so that neighbours don't swap places
    for ever.
    """
    import numpy as np

    width = n_classes + 2
    classes = np.arange(size) % n_classes + 1
    classes[0] = 0
    context = beside.sparkSession.sparkContext
    for turn in range(rounds):
        pairs = class_pairs(beside, classes, width) + 0.1
        links = [np.log(p * p.sum() / (p.sum(1, keepdims=True) * p.sum(0, keepdims=True))) for p in pairs]
        sent = context.broadcast((classes, links))

        def run(batches, sent=sent, turn=turn):
            now, (before_link, after_link) = sent.value
            words, before, after = _class_counts(batches, _context_classes(now, width - 1), width)
            gains = before @ before_link.T + after @ after_link.T
            best = 1 + gains[:, 1:n_classes + 1].argmax(1)
            stay = (words == 0) | ((words // 2 + words + turn) % 2 == 0)
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.int64()), pa.array(np.where(stay, now[words], best), pa.int64())], ["word", "class"])

        classes = classes.copy()
        for word, new in beside.mapInArrow(run, "word long, class long").collect():
            classes[word] = new
    return classes


class ClassModel:
    """log10 probabilities of clustered words and of pairs of classes."""

    def __init__(self, lexicon: Lexicon, classes, pairs, totals: dict):
        import numpy as np

        width = len(pairs[0])
        rare = width - 1
        n, counts = totals["tokens"], lexicon.counts
        self.lexicon = lexicon
        self.classes = np.append(classes, rare)
        self.history = np.append(_context_classes(classes, rare)[np.minimum(np.arange(lexicon.size), CONTEXT)], rare)
        as_history = np.bincount(self.history[:-1], counts, minlength=width)
        as_history[rare] += n - counts.sum()
        follows = pairs[0].T.copy()
        follows[:, rare] = np.maximum(as_history - follows[:, :rare].sum(1), 0)
        follows += 0.5
        self.follows = np.log10(follows / follows.sum(1, keepdims=True))
        of_class = np.bincount(classes, counts, minlength=width)
        self.own = np.append(np.log10(counts / of_class[classes]) if n else np.zeros(lexicon.size), 0.0)
        self.base = np.append(np.log10(counts + UNSEEN), 0.0)
        rest, kinds = n - counts.sum(), totals["words"] + 1 - lexicon.size
        unseen = (totals["once"] + 1) / (rest + 2)
        self.unseen = float(np.log10(min(unseen, 0.5)))
        self.rare = float(np.log10(1 - min(unseen, 0.5)) - np.log10(rest + UNSEEN * kinds)) if rest else 0.0
        self.base_total = float(np.log10(n + UNSEEN * (totals["words"] + 2)))

    def parts(self, text: bytes) -> tuple:
        """Tokens, base and model score of the clustered words, and the other words."""
        words = tokens_of(text)
        ids = self.lexicon.ids_of(words)
        before = self.history[ids[:-1]]
        score = self.own[ids].sum() + self.follows[[0, *before], self.classes[ids]].sum()
        others = [words[k] for k in (ids == self.lexicon.size).nonzero()[0].tolist()]
        return len(ids), float(self.base[ids].sum() - len(ids) * self.base_total), float(score), others


def train(docs: DataFrame, text_col: str = "text", n_classes: int = CLASSES, rounds: int = ROUNDS) -> tuple[ClassModel, DataFrame, int]:
    """The model of these texts, the counts of all their words, and their number of tokens."""
    checkpoint_root(docs.sparkSession)
    counts = count_words(docs, text_col).checkpoint()
    n_docs = docs.count()
    words, tokens = counts.agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequent = frequent_words(counts, CLUSTERED)
    lexicon = Lexicon([(bytes(r["word"]), r["n"]) for r in frequent.collect()], n_docs)
    once = counts.where("n = 1").count() if lexicon.size <= words else 0
    sent = docs.sparkSession.sparkContext.broadcast(lexicon)
    beside = neighbours(docs, sent, text_col).checkpoint()
    classes = cluster(beside, lexicon.size, n_classes, rounds)
    pairs = class_pairs(beside, classes, n_classes + 2)
    totals = {"tokens": tokens + n_docs, "words": words, "once": once}
    return ClassModel(lexicon, classes, pairs, totals), counts, tokens + n_docs


def with_scores(docs: DataFrame, model: ClassModel, counts: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``base_score`` and ``score`` to every row.

    Both scores are log10 probabilities of the whole text and its end:
    ``base_score`` from word counts alone, ``score`` from the class model. The
    end counts as a known token. Null and empty texts have the end only.
    Repeated rows are scored alike; existing columns with these names are
    replaced.
    """
    checkpoint_root(docs.sparkSession)
    results = ("n_tokens", "n_known", "base_score", "score")
    names = [c for c in (docs.columns if keep is None else keep) if c not in results]
    sent = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.struct(*[column(c) for c in names]).alias("of"), column(text_col).alias("text")
    )
    fields = {"n_tokens": "long", "base_part": "double", "part": "double", "others": "array<binary>"}
    parts = annotate(rows, "text", fields, lambda: sent.value.parts, keep=["row", "of"]).checkpoint()
    # Clustered words never reach this join, so no word in it is frequent.
    others = parts.select("row", F.explode("others").alias("word")).join(counts, "word", "left")
    seen = F.col("n").isNotNull()
    weight = F.log10(F.coalesce("n", F.lit(0)) + UNSEEN)
    sums = others.groupBy("row").agg(
        F.sum((~seen).cast("long")).alias("n_unseen"),
        F.sum(weight).alias("base_others"),
        F.sum(F.when(seen, weight + model.rare).otherwise(model.unseen)).alias("others_score"),
    )
    return parts.drop("others").join(sums, "row", "left").select(
        *[F.col("of").getField(c).alias(c) for c in names],
        "n_tokens",
        (F.col("n_tokens") - F.coalesce("n_unseen", F.lit(0))).alias("n_known"),
        (F.col("base_part") + F.coalesce("base_others", F.lit(0.0))).alias("base_score"),
        (F.col("part") + F.coalesce("others_score", F.lit(0.0))).alias("score"),
    )
