"""Hard negatives for training embeddings: rows of another label that score almost as high as a positive.

An anchor's positives are the rows of its own label with the highest inner
product. For each of them, the hard negatives are the best rows of other labels
whose score lies in a window below the positive's.

Both searches scan vertically. A task holds its rows as one column for each
dimension and, for each anchor, reads the columns in the order of the anchor's
largest components. What the columns not read yet can add at least and at most
follows from their smallest and largest values, so each row's score is known
within bounds, which narrow with every column. Rows that can no longer reach a
window, or its best places, leave the candidates; the others get exact scores.

Anchors go to the tasks in groups of bounded size, each with one pass over the
rows for positives and one for negatives. Only the best few rows of each task
and anchor are shuffled.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltlake.llm.text import column
from voltlake.session import checkpoint_root

ANCHORS_A_PASS = 4096
BLOCK_ROWS = 65_536
COLUMNS_A_STEP = 8
ANY_SCORE = (-(1 << 62), 1 << 62)
FOUND = "anchor_id long, place int, id long, score long"


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down; null if a component is null or not finite."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    usable = F.forall(scaled, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(scaled, lambda x: F.floor(x)))


def best_in_windows(columns, lows, highs, ids, anchor, alive, windows, k: int) -> list[tuple[int, int, int]]:
    """(window, id, score) of the first ``k`` candidates in each window, by score and then by smaller id.

    ``columns`` holds one row for each dimension, with ``lows`` and ``highs`` as
    its extremes; ``alive`` holds the places of the candidates; a window is a
    lowest and a highest score.
    """
    import numpy as np

    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.stack([anchor[order] * lows[order], anchor[order] * highs[order]])
    # What the columns from each step on can still add.
    least, most = (np.append(np.cumsum(x[::-1])[::-1], 0) for x in (ends.min(0), ends.max(0)))
    score = np.zeros(len(alive), np.int64)
    for at in range(0, len(order), COLUMNS_A_STEP):
        if not len(alive):
            return []
        for d in order[at:at + COLUMNS_A_STEP]:
            score += anchor[d] * columns[d][alive]
        read = min(at + COLUMNS_A_STEP, len(order))
        low, high = score + least[read], score + most[read]
        wanted = np.zeros(len(alive), bool)
        for lowest, highest in windows:
            can = (high >= lowest) & (low <= highest)
            sure = low[(low >= lowest) & (high <= highest)]
            if len(sure) > k:
                can &= high >= np.partition(sure, len(sure) - k)[len(sure) - k]
            wanted |= can
        alive, score = alive[wanted], score[wanted]
    found = []
    best_first = np.lexsort((ids[alive], -score))
    alive, score = alive[best_first], score[best_first]
    for number, (lowest, highest) in enumerate(windows):
        inside = np.flatnonzero((score >= lowest) & (score <= highest))[:k]
        found += [(number, int(ids[alive[i]]), int(score[i])) for i in inside]
    return found


def _matrix(vectors: pa.Array, width: int):
    """Lists of whole numbers as an array of one row each, with zeros where a list is shorter."""
    import numpy as np

    sizes = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    out = np.zeros((len(vectors), max(width, sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out


def _search(rows: DataFrame, anchors: list, same_label: bool, k: int) -> DataFrame:
    """Each task's best ``k`` rows for every anchor (id, label, vector, windows), as :data:`FOUND`."""
    shared = rows.sparkSession.sparkContext.broadcast(anchors)

    def blocks(batches):
        held, n = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                held.append(batch.slice(at, BLOCK_ROWS))
                n += held[-1].num_rows
                if n >= BLOCK_ROWS:
                    yield pa.Table.from_batches(held).combine_chunks()
                    held, n = [], 0
        if n:
            yield pa.Table.from_batches(held).combine_chunks()

    def run(batches):
        import numpy as np

        width = max(len(vector) for _, _, vector, _ in shared.value)
        for block in blocks(batches):
            ids, labels = block["id"].to_numpy(), block["label"].to_numpy()
            columns = np.ascontiguousarray(_matrix(block["vector"].chunk(0), width).T)
            lows, highs = columns.min(1), columns.max(1)
            of_label = {label: np.flatnonzero((labels == label) == same_label) for label in {a[1] for a in shared.value}}
            found = []
            for anchor_id, label, vector, windows in shared.value:
                anchor = np.zeros(len(columns), np.int64)
                anchor[:len(vector)] = vector
                alive = of_label[label]
                alive = alive[ids[alive] != anchor_id]
                best = best_in_windows(columns, lows, highs, ids, anchor, alive, windows, k)
                found += [(anchor_id, *x) for x in best]
            if found:
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, kind) for x, kind in zip(zip(*found), kinds)], names=["anchor_id", "place", "id", "score"]
                )

    found = rows.mapInArrow(run, FOUND)
    first = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "vector",
    n_positives: int = 5,
    n_negatives: int = 3,
    least_percent: int = 50,
    most_percent: int = 95,
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``vector_col`` holds whole numbers, whose inner products must fit 64 bits; a
    shorter vector counts as ending in zeros. Rows with a null id, label or
    vector take no part. Equal scores are ordered by the smaller id. A negative
    scores between the two percentages of the positive's score, so there is none
    for a negative score. Rows with the anchor's own id are never its positives
    or negatives; other repeated rows count each time. An empty table and an
    anchor alone with its label give no rows. Other columns are ignored.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    used = rows.select(
        column(id_col).cast("long").alias("id"), column(label_col).cast("long").alias("label"),
        column(vector_col).cast("array<bigint>").alias("vector"), is_anchor.alias("is_anchor"),
    ).where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").repartition("id").checkpoint()
    anchors, used = used.where("is_anchor").dropDuplicates(["id"]).drop("is_anchor"), used.drop("is_anchor")
    n_passes = -(-anchors.count() // ANCHORS_A_PASS)
    mined = []
    for k in range(n_passes):
        group = anchors.where(F.pmod(F.xxhash64("id"), F.lit(n_passes)) == k).collect()
        if not group:
            continue
        positives = _search(used, [(*row, [ANY_SCORE]) for row in group], True, n_positives).checkpoint()
        scores: dict[int, list[int]] = {}
        for row in positives.orderBy("anchor_id", "rank").collect():
            scores.setdefault(row["anchor_id"], []).append(row["score"])
        wanted = [
            (*row, [(-(-least_percent * s // 100), most_percent * s // 100) for s in scores[row["id"]]])
            for row in group if row["id"] in scores
        ]
        if not wanted:
            continue
        negatives = _search(used, wanted, False, n_negatives)
        of = positives.select(
            "anchor_id", (F.col("rank") - 1).alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")
        )
        mined.append(negatives.join(of, ["anchor_id", "place"]).select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score"),
        ).checkpoint())
    if not mined:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    out = mined[0]
    for more in mined[1:]:
        out = out.unionByName(more)
    return out
