"""Choosing labelled rows to learn from, in bounded number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.llm.text import column


def fold(id_col: str, folds: int) -> Column:
    """The row's fold, from 0: the CRC-32 of its id as text, modulo ``folds``. Null ids are in fold 0."""
    return F.coalesce(F.crc32(column(id_col).cast("string").cast("binary")) % folds, F.lit(0))


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, most_rows: int,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """At most about ``most_rows`` labelled rows as ``text`` and ``label`` (0 or 1).

    Rows are chosen by the hash of their id, each alike. Ids that are
    labelled both ways, null labels and null ids are left out.
    """
    known = labels.where(column(label_col).isin(0, 1) & column(id_col).isNotNull()).groupBy(column(id_col).alias("id")).agg(
        F.min(column(label_col)).alias("label"), F.max(column(label_col)).alias("other")
    ).where(F.col("label") == F.col("other"))
    n = known.count()
    if n > most_rows:
        share = F.pmod(F.xxhash64("id", F.lit("learn")), F.lit(1 << 20)) / float(1 << 20)
        known = known.where(share < most_rows / n)
    # At most most_rows ids and labels, some 20 bytes each.
    texts = docs.select(column(id_col).alias("id"), column(text_col).alias("text"))
    return texts.join(F.broadcast(known.select("id", F.col("label").cast("int").alias("label"))), "id").select("text", "label")
