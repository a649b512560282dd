"""Toxicity scores by a factorization machine over hashed terms.

A text's terms are its distinct words and the beginnings of its words, hashed
into a fixed number of places. Besides a weight, each term has a short vector;
the product of two terms' vectors is what the pair adds to the score when both
occur. So the model can tell an insult beside the name of a group from either
alone.

It is fitted on a bounded number of labelled texts, with all terms that
a few of them hold, and then scores any number of texts. Its size is bounded.
"""

from __future__ import annotations

from zlib import crc32

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.llm.learning import labelled_texts
from voltlake.llm.text import annotate, words_of
from voltlake.session import checkpoint_root

PLACES = 1 << 20
FACTORS = 4
# First size of the vectors and their step. With smaller ones, pairs of terms are hardly learned.
SPREAD, STEP = 0.1, 0.1
# What a term's texts have to say about it must be so many times what chance would say.
CHANCE = 4.0
# Rounds before which terms that say nothing are left out of the texts.
LOOK_AGAIN = (3, 10, 25)
STEMS = (4, 5, 6, 7)
MOST_LABELLED = 20_000
LEAST_TEXTS = 3
TERMS_AT_ONCE = 500_000
KNOWN_WORDS = 400_000


def terms_of(word: bytes) -> list[int]:
    """Hashes of a word and its beginnings of 4 to 7 bytes."""
    stems = [b"^" + word[:n] for n in STEMS if len(word) > n]
    return [crc32(term) % PLACES for term in (word, *stems)]


def text_terms(text: bytes) -> list[int]:
    """The text's distinct terms."""
    return sorted({t for word in set(words_of(text)) for t in terms_of(word)})


class FactorizationMachine:
    """score = bias + sum of weights + sum over pairs of terms of their vectors' products."""

    def __init__(self, places, weights, vectors, bias: float):
        self.row = {int(place): k for k, place in enumerate(places)}
        self.weights, self.vectors, self.bias = weights, vectors, bias
        self.known: dict[bytes, tuple[int, ...]] = {}

    def rows_of(self, word: bytes) -> tuple[int, ...]:
        rows = tuple({self.row[t] for t in terms_of(word) if t in self.row})
        if len(self.known) < KNOWN_WORDS:
            self.known[word] = rows
        return rows

    def score(self, text: bytes) -> float:
        """From 0 to 1; above a half where toxicity is likelier than not."""
        import numpy as np

        known = self.known
        rows: set[int] = set()
        for word in set(words_of(text)):
            found = known.get(word)
            if found is None:
                found = self.rows_of(word)
            if found:
                rows.update(found)
        at = sorted(rows)
        vectors = self.vectors[at]
        pairs = (vectors.sum(0) ** 2 - (vectors**2).sum(0)).sum() / 2
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[at].sum() + pairs, -30, 30))))


def usual_terms(known: DataFrame, n: int, least: int = LEAST_TEXTS) -> list[int]:
    """The terms of at least ``least`` of the ``n`` texts, but not of all.

    How a term alone goes with the labels doesn't matter: it may tell them apart only beside another.
    """
    counts = known.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("term").alias("held"))
    return counts.where((F.col("held") >= least) & (F.col("held") < n)).select("term").toArrow()["term"].to_pylist()


def fit(places: list[int], terms, n_terms, labels, factors: int = FACTORS, rounds: int = 60, seed: int = 7):
    """A machine fitted to texts, by gradient descent with a step size of its own for each term (Adagrad).

    ``terms`` holds the terms of all texts one after another, each one of
    ``places``; they are overwritten. ``n_terms`` says how many each text has. Without terms it gives
    every text the share of toxic ones. Texts are walked a stretch at a time, so
    memory is little more than one number per term of a text.
    """
    import numpy as np

    y = np.asarray(labels, float)
    share = (y.sum() + 0.5) / (len(y) + 1)
    bias = float(np.log(share / (1 - share)))
    n, m = len(y), len(places)
    weights, vectors = np.zeros(m), np.random.default_rng(seed).normal(0, SPREAD, (m, factors))
    if not m:
        return FactorizationMachine(places, weights, vectors, bias)
    row = np.zeros(PLACES, np.int32)
    row[places] = np.arange(m)
    sizes = np.array(n_terms)
    # The terms are numbered, and later thinned out, in place: they take up most of the memory.
    term = np.asarray(terms)
    for at in range(0, len(term), TERMS_AT_ONCE):
        term[at:at + TERMS_AT_ONCE] = row[term[at:at + TERMS_AT_ONCE]]
    balance = np.where(y == 1, 0.5 / share, 0.5 / (1 - share)) ** 0.5
    steps_w, steps_v, step_b = np.full(m, 1e-12), np.full(m, 1e-12), 1e-12
    used = np.ones(m, bool)

    for turn in range(rounds):
        if turn in LOOK_AGAIN:
            used = (weights != 0) | vectors.any(1)
            n_kept = 0
            for start, end in zip(cuts[:-1], cuts[1:]):
                own = term[ends[start]:ends[end]]
                kept = used[own]
                text = np.repeat(np.arange(end - start), sizes[start:end])
                sizes[start:end] = np.bincount(text[kept], minlength=end - start)
                own = own[kept]
                term[n_kept:n_kept + len(own)] = own
                n_kept += len(own)
            term = term[:n_kept]
        if turn == 0 or turn in LOOK_AGAIN:
            ends = np.concatenate([[0], np.cumsum(sizes)])
            cuts = np.unique(np.searchsorted(ends, np.arange(0, len(term), TERMS_AT_ONCE)).tolist() + [n])
        grad_w, grad_v, grad_b = np.zeros(m), np.zeros((m, factors)), 0.0
        noise_w, noise_v = np.zeros(m), np.zeros(m)
        for start, end in zip(cuts[:-1], cuts[1:]):
            own, size = term[ends[start]:ends[end]], end - start
            text = np.repeat(np.arange(size), sizes[start:end])
            z = bias + np.bincount(text, weights[own], minlength=size)
            sums = np.zeros((factors, size))
            for f in range(factors):
                held = vectors[own, f]
                sums[f] = np.bincount(text, held, minlength=size)
                z += (sums[f] ** 2 - np.bincount(text, held**2, minlength=size)) / 2
            error = balance[start:end] * (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y[start:end]) / n
            by_term = np.bincount(own, error[text], minlength=m)
            grad_w += by_term
            noise_w += np.bincount(own, (error**2)[text], minlength=m)
            noise_v += np.bincount(own, (error**2 * (sums**2).sum(0))[text], minlength=m)
            for f in range(factors):
                grad_v[:, f] += np.bincount(own, (error * sums[f])[text], minlength=m) - by_term * vectors[:, f]
            grad_b += error.sum()
        # The terms left in the last rounds are fitted in full.
        chance = CHANCE if turn < LOOK_AGAIN[-1] else 0.0
        steps_w += grad_w**2
        pace = 0.3 / np.sqrt(steps_w)
        weights -= pace * np.where(used, grad_w, 0)
        weights = np.sign(weights) * np.maximum(0, np.abs(weights) - pace * chance * np.sqrt(noise_w))
        steps_v += (grad_v**2).mean(1)
        pace = STEP / np.sqrt(steps_v)
        vectors -= pace[:, None] * grad_v
        length = np.sqrt((vectors**2).sum(1))
        left = np.maximum(0, length - pace * chance * np.sqrt(noise_v)) / np.maximum(length, 1e-12)
        vectors *= left[:, None]
        step_b += grad_b**2
        bias -= 0.1 * grad_b / np.sqrt(step_b)
    return FactorizationMachine(places, weights, vectors, float(bias))


def train(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", most_labelled: int = MOST_LABELLED, **columns):
    """Fit a machine on at most about ``most_labelled`` labelled texts of ``docs``.

    Spark counts the terms; only those of several texts reach the driver.
    """
    import numpy as np

    checkpoint_root(docs.sparkSession)
    texts = labelled_texts(docs, labels, label_col, most_labelled, **columns)
    known = annotate(texts, "text", {"terms": "array<int>"}, lambda: lambda text: (text_terms(text),), keep=["label"]).checkpoint()
    n, n_toxic = known.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0))).first()
    places = sorted(usual_terms(known, n)) if 0 < n_toxic < n else []
    terms, n_terms, labels = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)], [np.zeros(0, np.int32)]
    usual = np.zeros(PLACES, bool)
    usual[places] = True
    for batch in known.select("label", "terms").toArrow().to_batches():
        own, sizes = batch["terms"].flatten().to_numpy(), batch["terms"].value_lengths().to_numpy()
        kept = usual[own]
        terms.append(own[kept])
        n_terms.append(np.bincount(np.repeat(np.arange(len(sizes)), sizes)[kept], minlength=len(sizes)))
        labels.append(batch["label"].to_numpy())
    terms = np.concatenate(terms)
    return fit(places, terms, np.concatenate(n_terms), np.concatenate(labels))


def with_toxicity(docs: DataFrame, machine: FactorizationMachine, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, from 0 to 1, to every row. Null and empty texts get the score of no terms."""
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def per_task():
        score = shared.value.score
        return lambda text: (score(text),)

    return annotate(docs, text_col, {"score": "double"}, per_task, keep)
