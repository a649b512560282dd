"""Trie of the turns with which conversations begin, and the text that sharing them saves.

Each turn is hashed together with its position, and a conversation's first ``d``
turns are known by the XOR of their hashes. So the beginnings of all
conversations can be compared without moving texts.

Conversations are cut into blocks of four turns. They are grouped by whole
blocks first: copies and common openings fall together in one row for each
distinct block. Where only one block follows another, all its turns have the
same conversations, and nothing more has to be compared. Only where siblings
diverge are the distinct blocks taken apart and grouped turn by turn.

Sums over a subtree need no walk through the trie. A node's smallest conversation
owns it; a conversation so owns the end of its path, and the turns before that
are those it can reuse. What a node's subtree saves is the sum of these over its
conversations, less the turns above the node.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltlake.session import checkpoint_root

BLOCK_TURNS = 4
# Turns of one conversation, and ids under one node, are handled in stretches of so many numbers.
STRETCH = 4096
WORD = r"[^\x20\x09-\x0D]+"
NODE = ["depth", "a", "b"]
STEP = "struct<depth:bigint,a:bigint,b:bigint,parent_a:bigint,parent_b:bigint,before:bigint>"


def _running(rows: DataFrame, stretch: Column, order: list, sums: dict[str, Column], xors: dict[str, Column]) -> DataFrame:
    """Add running totals over each conversation, so that a very long one is the work of many tasks.

    Totals run within stretches of a conversation; each stretch then adds those before it.
    """
    parts = {name: (F.sum, value) for name, value in sums.items()} | {name: (F.bit_xor, value) for name, value in xors.items()}
    rows = rows.withColumn("_stretch", stretch)
    so_far = Window.partitionBy("conv_id", "_stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    whole = rows.groupBy("conv_id", "_stretch").agg(*[total(value).alias(name) for name, (total, value) in parts.items()])
    carried = whole.select(
        "conv_id", "_stretch", *[total(name).over(earlier).alias(f"_{name}") for name, (total, _) in parts.items()]
    ).where(F.col(f"_{next(iter(parts))}").isNotNull())
    local = rows.withColumns({name: total(value).over(so_far) for name, (total, value) in parts.items()})
    both = {name: F.col(name) + F.coalesce(f"_{name}", F.lit(0)) for name in sums}
    both |= {name: F.col(name).bitwiseXOR(F.coalesce(f"_{name}", F.lit(0))) for name in xors}
    return local.join(carried, ["conv_id", "_stretch"], "left").withColumns(both).drop("_stretch", *[f"_{name}" for name in parts])


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``turns`` with ``depth``, from 1 on in each conversation, by ``turn`` (null first).

    Null roles and texts become empty. Equal turn numbers are ordered by hashes of role and text.
    """
    filled = turns.withColumns({name: F.coalesce(name, F.lit("")) for name in ("role", "text")})
    stretch = F.coalesce(F.expr(f"cast(turn as bigint) div {STRETCH}"), F.lit(-(1 << 62)))
    order = [F.asc_nulls_first("turn"), F.xxhash64("role", "text"), F.xxhash64("text", "role")]
    return _running(filled, stretch, order, {"depth": F.lit(1).cast("long")}, {})


def _steps(turns: DataFrame) -> DataFrame:
    """Each turn's depth, the hashes of the path to it and to its parent, and the words before and up to it."""
    hashed = numbered_turns(turns.select("conv_id", "turn", "role", "text")).select(
        "conv_id", "depth", F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"),
        F.xxhash64("depth", "role", "text").alias("own_a"), F.xxhash64("text", "depth", "role").alias("own_b"),
    )
    paths = _running(
        hashed, F.expr(f"depth div {STRETCH}"), ["depth"], {"upto": F.col("words")}, {"a": F.col("own_a"), "b": F.col("own_b")}
    )
    return paths.select(
        "conv_id", "depth", "a", "b", F.col("a").bitwiseXOR(F.col("own_a")).alias("parent_a"),
        F.col("b").bitwiseXOR(F.col("own_b")).alias("parent_b"), (F.col("upto") - F.col("words")).alias("before"), "upto",
    )


def _blocks(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every conversation's blocks of turns, after a block of the root alone."""
    step = F.struct("depth", "a", "b", "parent_a", "parent_b", "before")
    blocks = _steps(turns).groupBy("conv_id", F.expr(f"(depth + {BLOCK_TURNS - 1}) div {BLOCK_TURNS}").alias("block")).agg(
        F.array_sort(F.collect_list(step)).alias("steps"), F.max("upto").alias("upto")
    )
    root = F.array(F.struct(*[F.lit(x).cast("long") for x in (0, 0, 0, None, None, 0)])).cast(f"array<{STEP}>")
    roots = conversations.select("conv_id", F.lit(0).cast("long").alias("block"), root.alias("steps"), F.lit(0).cast("long").alias("upto"))
    end = F.element_at("steps", -1)
    return blocks.unionByName(roots).withColumns({name: end[name] for name in NODE})


def _at_turns(blocks: DataFrame, totals: dict[str, Column]) -> DataFrame:
    """The totals of distinct blocks at each of their turns, grouped by turn only where blocks diverge."""
    steps = blocks.select("diverges", F.inline("steps"), *[c for c in blocks.columns if c not in ("diverges", "steps", *NODE)])
    above = ["parent_a", "parent_b", "before"]
    shared = steps.where("diverges").groupBy(*NODE).agg(
        *[F.first(c).alias(c) for c in above], *[total.alias(name) for name, total in totals.items()]
    )
    return steps.where("NOT diverges").select(*shared.columns).unionByName(shared)


def _digests_of_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at a node, ascending and joined by commas.

    Ids are joined in stretches first; one task then feeds a node's stretches to the hash in turn.
    """
    stretches = ends.groupBy(*NODE, F.expr(f"conv_id div {STRETCH}").alias("stretch")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )

    def run(batches):
        at, digest = None, None
        for batch in batches:
            done = []
            for *node, ids in zip(*[batch.column(batch.schema.get_field_index(c)).to_pylist() for c in (*NODE, "ids")]):
                if node != at:
                    if at:
                        done.append((*at, digest.hexdigest()))
                    at, digest = node, sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
            if done:
                yield rows_of(done)
        if at:
            yield rows_of([(*at, digest.hexdigest())])

    def rows_of(done):
        return pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], names=[*NODE, "ends_sha256"])

    ordered = stretches.repartition(*NODE).sortWithinPartitions(*NODE, "stretch")
    return ordered.mapInArrow(run, "depth long, a long, b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of conversations, from the root without turns on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored, and rows without ``conv_id`` take no part. Null roles and texts are
    empty. ``conversations`` may name conversations without turns by ``conv_id``.
    Repeated rows are turns of their own. Without any conversation there is no root.

    Columns: ``conv_id``, the smallest that begins so, and ``depth``, which
    together are unique; ``parent_conv_id`` (null for the root); ``n_convs``;
    ``n_children``; ``n_leaves`` and ``saved_tokens`` in the subtree: nodes without
    children, and words that need not be stored or read again when a shared turn
    is kept once; ``ends_sha256``, of the ids that end here.
    """
    checkpoint_root(turns.sparkSession)
    turns = turns.where("conv_id IS NOT NULL")
    named = turns.select("conv_id")
    if conversations is not None:
        named = named.unionByName(conversations.select("conv_id").where("conv_id IS NOT NULL"))
    blocks = _blocks(turns, named.distinct()).checkpoint()

    distinct = blocks.groupBy("block", *NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.first("steps").alias("steps")
    ).checkpoint()
    top = F.col("steps")[0]
    alone = distinct.groupBy("block", top["parent_a"], top["parent_b"]).agg(
        F.count(F.lit(1)).alias("siblings"), *[F.first(c).alias(c) for c in NODE]
    ).where("siblings = 1").select("block", *NODE, F.lit(False).alias("apart"))
    marked = distinct.join(alone, ["block", *NODE], "left").withColumn("diverges", F.coalesce("apart", F.lit(True))).drop("apart")
    marked = marked.checkpoint()

    nodes = _at_turns(marked, {"conv_id": F.min("conv_id"), "n_convs": F.sum("n_convs")}).checkpoint()
    children = nodes.where("depth > 0").groupBy(
        (F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("a"), F.col("parent_b").alias("b")
    ).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))).checkpoint()

    owners = nodes.groupBy("conv_id").agg(
        F.min_by("before", "depth").alias("reused"), F.max((F.col("n_children") == 0).cast("long")).alias("leaf")
    )
    ends = blocks.groupBy("conv_id").agg(F.max(F.struct("block", *NODE, "upto")).alias("end")).select("conv_id", "end.*")
    worth = ends.join(owners, "conv_id", "left").select(
        "conv_id", F.coalesce("reused", "upto").alias("reused"), F.coalesce("leaf", F.lit(0)).alias("leaf")
    )
    owned = {
        "owner": F.min("owner"), "reused": F.sum("reused"), "n_leaves": F.sum("n_leaves"),
    }
    sums = blocks.select("conv_id", "block", *NODE).join(worth, "conv_id").groupBy("block", *NODE).agg(
        F.min(F.struct("conv_id", "reused")).alias("owner"), F.sum("reused").alias("reused"), F.sum("leaf").alias("n_leaves")
    )
    below = _at_turns(marked.drop("conv_id", "n_convs").join(sums, ["block", *NODE]), owned).select(
        *NODE, "n_leaves", (F.col("reused") - F.col("owner.reused")).alias("reused")
    )
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"),
                           F.col("conv_id").alias("parent_conv_id"))
    # Written out, so that the join can split the children of a common opening.
    placed = nodes.join(parents, ["depth", "parent_a", "parent_b"], "left").checkpoint()
    return placed.join(below, NODE).join(_digests_of_ends(ends), NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        (F.col("reused") - (F.col("n_convs") - 1) * F.col("before")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(sha256(b"").hexdigest())).alias("ends_sha256"),
    )
