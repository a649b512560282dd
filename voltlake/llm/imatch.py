"""I-Match fingerprints: hashes of a document's terms of middling document frequency.

Very common terms say nothing about a document and very rare ones change with
every typo, so only terms whose inverse document frequency lies in a band
count. They form the lexicon. A fingerprint hashes the sorted distinct terms
that a text shares with the lexicon, and with random parts of it: a small edit
changes the hashes of the parts that hold the edited terms and leaves the
others. The parts come in several sizes, so that short and long texts both
have parts with a few of their terms.

A term is in the lexicon only if at least ``low`` of all distinct texts hold it.
With ``d`` distinct terms in the average text, at most ``d / low`` terms
can reach that, however large the corpus. All steps are Spark operations on
columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.llm.text import column
from voltlake.session import checkpoint_root

LOW, HIGH = 0.0005, 0.02
# Random parts of the lexicon: (one in so many terms, number of parts, first bit of the term's hash).
PARTS = ((8, 8, 0), (32, 16, 3), (128, 24, 8))
BROADCAST_TERMS = 500_000
NO_TERMS = 42  # Spark's hash of an empty array


def terms(text: Column) -> Column:
    """Hashes of a text's distinct lower-case words (ASCII letters and digits, and all other characters)."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    hashes = F.array_distinct(F.transform(words, lambda word: F.xxhash64(word)))
    return F.array_remove(hashes, F.xxhash64(F.lit("")))


def lexicon(docs: DataFrame, text_col: str = "text", low: float = LOW, high: float = HIGH) -> DataFrame:
    """``term`` (a hash) for every term held by between ``low`` and ``high`` of all distinct texts, and by two at least.

    Each of ``n`` copies of a text counts as 1 / ``n``, so a text that is
    repeated often doesn't make its terms common.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(column(text_col), F.lit(""))
    copies = docs.groupBy(F.xxhash64(text).alias("key")).agg(F.count(F.lit(1)).alias("copies")).checkpoint()
    repeated = copies.where("copies > 1")
    n_texts = copies.count()
    if repeated.count() <= BROADCAST_TERMS:
        repeated = F.broadcast(repeated)
    rows = docs.select(F.xxhash64(text).alias("key"), terms(column(text_col)).alias("own")).join(repeated, "key", "left")
    held = rows.select(F.explode("own").alias("term"), (1 / F.coalesce("copies", F.lit(1))).alias("share"))
    counts = held.groupBy("term").agg(F.round(F.sum("share")).alias("held_by"))
    return counts.where(F.col("held_by").between(max(2, low * n_texts), max(2, high * n_texts))).select("term").checkpoint()


def with_fingerprint(
    df: DataFrame, words: DataFrame, text_col: str = "text", out_col: str = "fingerprint", dealt_by: str | None = None
) -> DataFrame:
    """The other columns of ``df`` and ``out_col``, an array of one hash for each part of the lexicon.

    A part without any of the text's terms gives ``NO_TERMS``. Equal texts have equal
    fingerprints. The first place has the hash of all the text's terms in the
    lexicon. Texts without any are hashed by all their own distinct terms, in
    the same parts. Rows keep their number; the text itself is left out of the
    result. An empty table gives no rows.

    ``dealt_by`` may name a column by which the rows have just been shuffled, with
    few rows to a value; their terms then stay where they are.
    """
    others = [c for c in df.columns if c not in (text_col, out_col)]
    dealt = [column(dealt_by).alias("dealt")] if dealt_by else []
    keys = ["dealt", "row"] if dealt_by else ["row"]
    rows = df.select(
        *dealt, F.monotonically_increasing_id().alias("row"),
        F.struct(*[column(c) for c in others]).alias("of"), terms(column(text_col)).alias("own"),
    )
    # The entry null keeps texts without a known term. Only its row carries the other columns.
    hashed = rows.withColumn("hashed", F.sort_array(F.array_distinct(F.transform("own", lambda term: F.hash(term)))))
    whole = hashed.withColumn("whole", _part_hashes("hashed"))
    spread = whole.select(*keys, "of", "whole", F.explode(F.array_append("own", F.lit(None).cast("bigint"))).alias("term"))
    known = words.select("term", F.hash("term").alias("known"))
    if words.count() <= BROADCAST_TERMS:
        known = F.broadcast(known)
    last = F.col("term").isNull()
    kept = spread.join(known, "term", "left").where(F.col("known").isNotNull() | last).select(
        *keys, "known", F.when(last, F.struct("of", "whole")).alias("rest")
    )
    found = kept.groupBy(*keys).agg(
        F.sort_array(F.collect_set("known")).alias("terms"), F.first("rest", ignorenulls=True).alias("rest")
    ).select("terms", "rest.of", "rest.whole")
    hashes = F.when(F.size("terms") > 0, _part_hashes("terms")).otherwise(F.col("whole"))
    return found.select(*[F.col("of").getField(c).alias(c) for c in others], hashes.alias(out_col))


def _part_hashes(terms_col: str) -> Column:
    """The hash of all terms, and of those in each random part."""
    parts = [F.filter(terms_col, _in_part(size, bit, k)) for size, n, bit in PARTS for k in range(n)]
    return F.array(F.hash(terms_col), *[F.hash(part) for part in parts])


def _in_part(size: int, bit: int, k: int):
    """Whether the ``k``-th random part of 1 / ``size`` of the lexicon has a term.

    Each size takes bits of its own from the term's hash, so parts of unlike size are independent.
    """
    return lambda term: F.shiftright(term, bit).bitwiseAND(F.lit(size - 1)) == k


def likeness(a: Column, b: Column) -> Column:
    """Of the parts in which either text has terms, the share in which both have the same; from 0 to 1."""
    both = F.zip_with(a, b, lambda x, y: F.when((x != NO_TERMS) | (y != NO_TERMS), F.when(x == y, 1).otherwise(0)))
    either = F.array_compact(both)
    same = F.aggregate(either, F.lit(0), lambda n, x: n + x)
    return same / F.greatest(F.size(either), F.lit(1))
