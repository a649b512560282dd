"""Sharding by a weighted hash tree of regions, racks and shards.

A row descends the tree from the top: at each level every child draws a number
from the hash of the row's key and the child's name, scaled by the child's
weight, and the smallest draw wins. Children win in proportion to their
weights. A child's draw depends on nothing but the key, its own name and its
own weight, so a change of weight moves rows only into or out of the subtrees
whose weights change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltlake.llm.text import column
from voltlake.session import checkpoint_root

Tree = dict[str, dict[str, dict[int, float]]]

SHARDS_PER_RACK = 4
RACKS_PER_REGION = 2
FIRST_SHARDS = 16


def shard_tree(n_shards: int, first_shards: int = FIRST_SHARDS) -> Tree:
    """Regions, racks and equally weighted shards for ``n_shards`` shards.

    The first ``first_shards`` fill racks of 4 and regions of 2 racks. Every
    later shard opens a region of its own, so that it takes rows only into
    itself and none move between the others.
    """
    tree: Tree = {}
    for shard in range(n_shards):
        rack = shard // SHARDS_PER_RACK
        region = f"region-{rack // RACKS_PER_REGION}"
        if shard >= first_shards:
            region, rack = f"region-of-{shard}", f"of-{shard}"
        tree.setdefault(region, {}).setdefault(f"rack-{rack}", {})[shard] = 1.0
    return tree


def _weight(node) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, dict) else float(node)


def _draw(key: Column, name: str, weight: float) -> Column:
    """The child's draw and name. 53 bits of the hash make a number above 0 and up to 1."""
    part = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + 1) / F.lit(float(1 << 53))
    return F.struct((-F.log(part) / F.lit(weight)).alias("draw"), F.lit(name).alias("name"))


def with_shard(df: DataFrame, tree: Tree, key_col: str, out_col: str = "shard") -> DataFrame:
    """Add the shard that each row's key reaches in ``tree``, level by level.

    Subtrees without weight get no rows. Equal keys share a shard; null keys
    count as one key. An existing ``out_col`` is replaced.
    """
    level = {"": tree}
    df = df.withColumn("_node", F.lit(""))
    while any(isinstance(node, dict) for node in level.values()):
        below, choice = {}, None
        for path, node in level.items():
            children = {f"{path}/{name}": child for name, child in node.items() if _weight(child) > 0}
            if not children:
                raise ValueError("a tree needs a shard with a positive weight")
            draws = [_draw(column(key_col), name, _weight(child)) for name, child in children.items()]
            winner = F.array_min(F.array(*draws)).getField("name")
            here = F.col("_node") == path
            choice = F.when(here, winner) if choice is None else choice.when(here, winner)
            below |= children
        level = below
        df = df.withColumn("_node", choice)
    return df.withColumn(out_col, F.substring_index("_node", "/", -1).cast("int")).drop("_node")


def with_slots(df: DataFrame, shard_col: str = "shard", out_col: str = "slot") -> DataFrame:
    """Number the rows of each shard 0, 1, 2, ... without gaps.

    Rows are numbered within each pair of shard and input partition; each pair
    then adds the rows of the partitions before it. So no task sorts a whole
    shard. The rows are checkpointed first, because both steps must see the
    same partitions. Pass narrow rows.
    """
    checkpoint_root(df.sparkSession)
    rows = (
        df.withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint()
    )
    counts = rows.groupBy(shard_col, "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(shard_col).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(shard_col, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(shard_col, "_part").orderBy("_row")
    return (
        rows.withColumn("_at", F.row_number().over(within) - 1)
        .join(starts, [shard_col, "_part"])
        .withColumn(out_col, (F.col("_start") + F.col("_at")).cast("long"))
        .drop("_part", "_row", "_at", "_start")
    )
