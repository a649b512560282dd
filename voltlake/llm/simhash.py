"""SimHash near-duplicate groups by multi-index hashing.

Each text gets a 64-bit fingerprint: a bit is set if it is set in more than
half of the XXH64 hashes of the text's word shingles. Texts whose fingerprints
differ in few bits are linked, and linked texts form a group.

Two fingerprints that differ in at most ``3`` bits differ in at most one bit
in one of their 32-bit halves. So each half is a table key, and a fingerprint
looks up its own half and the 32 halves one bit away. Matches count only after
the whole distance has been checked. Halves one bit apart have unlike parity,
so only fingerprints whose half has an even number of bits send the 32 extra
look-ups.

Copies share one fingerprint and are one row from the start. Where more than
``CROWD`` different fingerprints share a half, they aren't compared in pairs:
see ``links_in_crowds``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltlake.llm.components import connected_components
from voltlake.llm.text import annotate, column, tokens_of
from voltlake.session import checkpoint_root

SHINGLE_WORDS = 3
MAX_BITS = 3
CROWD = 64
HASHES_AT_ONCE = 1 << 16


def fingerprint_of(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The text's fingerprint as a signed 64-bit number; 0 for a text without words."""
    import numpy as np
    from xxhash import xxh64_intdigest

    words = tokens_of(text)
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
    hashes = np.fromiter((xxh64_intdigest(s, 42) for s in shingles), np.uint64)
    set_in = np.zeros(64, np.int64)
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        some = hashes[at:at + HASHES_AT_ONCE].view(np.uint8)
        set_in += np.unpackbits(some, bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_in > len(hashes), bitorder="little").view(np.int64)[0])


def _half(fingerprint: str, side: int) -> Column:
    return F.shiftrightunsigned(fingerprint, 32) if side else F.col(fingerprint).bitwiseAND(F.lit(0xFFFFFFFF))


def _distance(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def _flips(*masks: int) -> Column:
    """An array of 64-bit masks, as signed numbers."""
    return F.lit([m - (1 << 64) if m >> 63 else m for m in masks]).cast("array<bigint>")


def link_fingerprints(fingerprints: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Links (``a``, ``b``) that join all ``fingerprint`` values within ``MAX_BITS`` bits.

    Every pair within the distance is linked directly or through other pairs
    within it. ``fingerprint`` values must be distinct.
    """
    fp = fingerprints.select("fingerprint")
    halves = F.array(*[
        F.struct(F.lit(side).alias("side"), _half("fingerprint", side).alias("half")) for side in (0, 1)
    ])
    table = fp.select("fingerprint", F.inline(halves)).checkpoint()
    crowded = (
        table.groupBy("side", "half").count().where(F.col("count") > crowd)
        .select("side", "half").checkpoint()
    )
    sparse = table.join(crowded, ["side", "half"], "left_anti")
    even = F.bit_count("half") % 2 == 0
    near = table.where(even).select(
        "fingerprint", "side",
        F.explode(F.transform(_flips(*(1 << b for b in range(32))), lambda f: F.col("half").bitwiseXOR(f))).alias("half"),
    )
    look_ups = table.withColumn("own", F.lit(True)).unionByName(near.withColumn("own", F.lit(False)))
    pairs = (
        look_ups.withColumnRenamed("fingerprint", "a")
        .join(sparse.withColumnRenamed("fingerprint", "b"), ["side", "half"])
        .where((~F.col("own") | (F.col("a") < F.col("b"))) & (_distance("a", "b") <= MAX_BITS))
        .select("a", "b")
    )
    if crowded.isEmpty():
        return pairs
    members = look_ups.join(crowded, ["side", "half"], "left_semi").select("fingerprint").distinct()
    return pairs.unionByName(links_in_crowds(members))


def links_in_crowds(fingerprints: DataFrame) -> DataFrame:
    """The links of ``link_fingerprints`` without comparing pairs, for fingerprints that lie close together.

    Three differing bits always include two in the same half. So two values at
    distance 3 or less meet at some 64-bit centre that is at most one bit away
    from one of them (inner), and from the other at most one bit or two bits
    of the same half (outer). Any inner and any other member of a centre are
    at most 3 bits apart. Linking each member to one inner member therefore
    joins exactly what has to be joined, with work in proportion to the
    number of fingerprints. A centre has at most 1,057 members.
    """
    fp = fingerprints.select("fingerprint")
    bits = [1 << b for b in range(64)]
    pairs = [x | y for half in (bits[:32], bits[32:]) for k, x in enumerate(half) for y in half[:k]]
    inner = fp.select("fingerprint", F.explode(_flips(0, *bits)).alias("flip"), F.lit(True).alias("inner"))
    outer = fp.select("fingerprint", F.explode(_flips(*pairs)).alias("flip"), F.lit(False).alias("inner"))
    centre = Window.partitionBy("centre")
    return (
        inner.unionByName(outer)
        .withColumn("centre", F.col("fingerprint").bitwiseXOR(F.col("flip")))
        .withColumn("hub", F.min(F.when(F.col("inner"), F.col("fingerprint"))).over(centre))
        .where(F.col("hub") != F.col("fingerprint"))
        .select(F.col("hub").alias("a"), F.col("fingerprint").alias("b"))
        .distinct()
    )


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, crowd: int) -> tuple[DataFrame, DataFrame]:
    """All rows as ``id``, ``text_key``, ``fingerprint``; and per fingerprint the ``first`` row of its group.

    ``first`` orders rows by id, null ids last, then by the hash of the text.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(
        column(id_col).alias("id"), F.xxhash64(column(text_col)).alias("text_key"), column(text_col).alias("text")
    )

    def per_task():
        return lambda text: (fingerprint_of(text, shingle_words),)

    marked = annotate(rows, "text", {"fingerprint": "long"}, per_task, keep=["id", "text_key"]).checkpoint()
    row = F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_key")
    distinct = marked.groupBy("fingerprint").agg(F.min(row).alias("first")).checkpoint()
    roots = connected_components(link_fingerprints(distinct, crowd)).withColumnRenamed("node", "fingerprint")
    linked = distinct.join(roots, "fingerprint").checkpoint()
    firsts = linked.groupBy("root").agg(F.min("first").alias("first")).checkpoint()
    groups = (
        linked.select("fingerprint", "root").join(firsts, "root").select("fingerprint", "first")
        .unionByName(distinct.join(linked, "fingerprint", "left_anti"))
    )
    return marked, groups.checkpoint()


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    crowd: int = CROWD,
) -> DataFrame:
    """``id_col``, ``fingerprint`` (a signed 64-bit number) and ``component_id`` of every row.

    ``component_id`` is the smallest id in the group of linked texts. Null
    and empty texts have fingerprint 0 and are linked like any others. Rows
    with a null id are grouped too but never name a group, unless all its ids
    are null. Repeated rows come back as often as they came in.
    """
    marked, groups = _grouped(docs, id_col, text_col, shingle_words, crowd)
    return marked.join(groups, "fingerprint").select(
        F.col("id").alias(id_col), "fingerprint", F.col("first.id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    crowd: int = CROWD,
) -> DataFrame:
    """One row of each group of ``near_duplicate_groups``, that with the smallest id.

    Of rows that share id and text one stays. Columns are those of ``docs``.
    """
    _, groups = _grouped(docs, id_col, text_col, shingle_words, crowd)
    firsts = groups.select(F.col("first.id").alias("_id"), F.col("first.text_key").alias("_key")).distinct()
    same = column(id_col).eqNullSafe(F.col("_id")) & (F.xxhash64(column(text_col)) == F.col("_key"))
    return docs.join(firsts, same).dropDuplicates(["_id", "_key"]).select(*[column(c) for c in docs.columns])
