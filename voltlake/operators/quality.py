"""Data-quality rules over raw tables, returned as violation lists.

Parquet tables enforce no keys or domains, so writers run these checks
before they publish. Each check is one scan per table; only the violating
rows reach a shuffle, where repeats of the same violation collapse.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, TimestampNTZType

from voltlake.functions.columns import TS_TEXT, key_text
from voltlake.schema import (
    DIGIT_BOUNDS,
    DOMAINS,
    FOREIGN_KEYS,
    PRIMARY_KEYS,
    REQUIRED,
    TEXT_BOUNDS,
    UNIQUE_KEYS,
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _flagged(df: DataFrame, table: str, flags: list[tuple[str, Column]], extra=None) -> DataFrame:
    """Rows of ``(table_name, column_name, row_key[, extra])`` for every true flag.

    All flags of a table are evaluated in one pass: an array of rule names
    is built per row, NULLs dropped, and the rest exploded.
    """
    names = F.array(*[F.when(cond, F.lit(name)) for name, cond in flags])
    out = df.select(
        F.lit(table).alias("table_name"),
        F.explode(F.array_compact(names)).alias("column_name"),
        key_text(table).alias("row_key"),
        *(extra or []),
    )
    return out


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, column_name, row_key)`` for each required column that is NULL."""
    frames = [
        _flagged(tables[t], t, [(c, F.col(c).isNull()) for c in cols])
        for t, cols in REQUIRED.items() if t in tables
    ]
    return _union(frames).distinct()


def check_domains(tables: dict[str, DataFrame]) -> DataFrame:
    """Status and severity values outside their lists, compared as exact text."""
    frames = []
    for t, cols in DOMAINS.items():
        if t not in tables:
            continue
        for c, allowed in cols.items():
            bad = tables[t].where(F.col(c).isNotNull() & ~F.col(c).isin(allowed))
            frames.append(bad.select(
                F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                key_text(t).alias("row_key"), F.col(c).alias("bad_value"),
            ))
    return _union(frames).distinct()


def check_type_bounds(tables: dict[str, DataFrame]) -> DataFrame:
    """Text longer than its declared length and numbers beyond their digits."""
    frames = []
    for t in tables:
        flags = [(c, F.length(F.col(c)) > n) for c, n in TEXT_BOUNDS.get(t, {}).items()]
        flags += [(c, F.abs(F.col(c)) >= 10 ** d) for c, d in DIGIT_BOUNDS.get(t, {}).items()]
        if flags:
            frames.append(_flagged(tables[t], t, flags))
    return _union(frames).distinct()


def foreign_key_children(tables: dict[str, DataFrame], fk: str) -> DataFrame:
    """The child rows of one foreign key, with the assigned tariff for sessions."""
    from voltlake.operators.billing import assign_tariff

    child, _, _, _ = FOREIGN_KEYS[fk]
    df = tables[child]
    if fk == "sessions_tariff" and "tariff_id" not in df.columns:
        df = assign_tariff(df, tables["connectors"])
    return df


def missing_parent_keys(child_df: DataFrame, child_cols: list[str], parent_df: DataFrame,
                        parent_cols: list[str]) -> DataFrame:
    """Distinct fully set child key values that no parent row holds.

    The child's keys are de-duplicated first, with partial aggregation in
    every task, so a key held by a large share of the rows crosses the
    shuffle once per task; only distinct keys meet the parent.
    """
    parent = parent_df.select(*[F.col(p).alias(c) for p, c in zip(parent_cols, child_cols)])
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in child_cols])
    keys = child_df.where(present).select(*child_cols).distinct()
    return keys.join(parent, child_cols, "left_anti")


def orphans(child_df: DataFrame, child_cols: list[str], parent_df: DataFrame,
            parent_cols: list[str]) -> DataFrame:
    """Child rows with every reference column set and no parent holding it.

    The parent's keys are taken as they are, so that adaptive execution can
    split a key that many child rows hold.
    """
    parent = parent_df.select(*[F.col(p).alias(c) for p, c in zip(parent_cols, child_cols)])
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in child_cols])
    return child_df.where(present).join(parent, child_cols, "left_anti")


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, fk_name, row_key)`` for rows whose reference finds no parent."""
    frames = []
    for fk, (child, ccols, parent, pcols) in FOREIGN_KEYS.items():
        if child not in tables or parent not in tables:
            continue
        bad = orphans(foreign_key_children(tables, fk), ccols, tables[parent], pcols)
        frames.append(bad.select(
            F.lit(child).alias("table_name"), F.lit(fk).alias("fk_name"),
            key_text(child).alias("row_key"),
        ))
    return _union(frames).distinct()


def check_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Primary-key values stored in more than one row, with their row counts.

    NULL key parts are left to :func:`check_not_null`. Partial counts are
    combined before the shuffle, so a key with many copies costs little.
    """
    frames = []
    for t, df in tables.items():
        if t not in PRIMARY_KEYS:
            continue
        keys = PRIMARY_KEYS[t]
        present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
        dup = df.where(present).groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows")).where(
            F.col("n_rows") > 1
        )
        frames.append(dup.select(F.lit(t).alias("table_name"), key_text(t).alias("row_key"),
                                 "n_rows"))
    return _union(frames)


def unique_key_value(cols: list[str]) -> Column:
    if len(cols) == 1:
        return F.col(cols[0]).cast("string")
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def check_unique_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Unique values held by two or more distinct primary keys, exact text."""
    frames = []
    for name, (t, cols) in UNIQUE_KEYS.items():
        if t not in tables:
            continue
        pk = PRIMARY_KEYS[t]
        present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        pairs = tables[t].where(present).select(
            unique_key_value(cols).alias("key_value"), *pk
        ).distinct()
        shared = pairs.groupBy("key_value").agg(F.count(F.lit(1)).alias("n_keys")).where(
            F.col("n_keys") > 1
        )
        frames.append(shared.select(F.lit(name).alias("key_name"), "key_value", "n_keys"))
    return _union(frames)


def unique_key_table(name: str) -> str:
    return UNIQUE_KEYS[name][0]


def validate_warehouse(tables: dict[str, DataFrame]) -> DataFrame:
    """Every rule's violations in one shape: check, table_name, rule, row_key."""
    key_tables = F.create_map(*[x for n, (t, _) in UNIQUE_KEYS.items() for x in (F.lit(n), F.lit(t))])
    parts = [
        check_not_null(tables).select(F.lit("not_null").alias("check"), "table_name",
                                      F.col("column_name").alias("rule"), "row_key"),
        check_domains(tables).select(F.lit("domains").alias("check"), "table_name",
                                     F.col("column_name").alias("rule"), "row_key"),
        check_type_bounds(tables).select(F.lit("type_bounds").alias("check"), "table_name",
                                         F.col("column_name").alias("rule"), "row_key"),
        check_foreign_keys(tables).select(F.lit("foreign_keys").alias("check"), "table_name",
                                          F.col("fk_name").alias("rule"), "row_key"),
        check_primary_keys(tables).select(F.lit("primary_keys").alias("check"), "table_name",
                                          F.lit("").alias("rule"), "row_key"),
        check_unique_keys(tables).select(F.lit("unique_keys").alias("check"),
                                         key_tables[F.col("key_name")].alias("table_name"),
                                         F.col("key_name").alias("rule"),
                                         F.col("key_value").alias("row_key")),
    ]
    return _union(parts)


def render(c: Column, dtype) -> Column:
    """A value as report text: timestamps as ``yyyy-MM-dd HH:mm:ss``, numbers plainly."""
    if isinstance(dtype, TimestampNTZType):
        return F.date_format(c, TS_TEXT)
    if isinstance(dtype, (StringType,)):
        return c
    return c.cast("string")


def _profile_column(df: DataFrame, table: str, column: str) -> DataFrame:
    """The profile of one column, from the number of rows that hold each of its values."""
    c, n = F.col(column), F.col("_n")
    zero = F.lit(0).cast("long")
    dtype = df.schema[column].dataType
    return df.groupBy(c).agg(F.count(F.lit(1)).alias("_n")).agg(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        F.coalesce(F.sum(n), zero).alias("n_rows"),
        F.coalesce(F.sum(F.when(c.isNull(), n)), zero).alias("n_nulls"),
        F.count(c).alias("n_distinct"),
        render(F.min(c), dtype).alias("min_value"), render(F.max(c), dtype).alias("max_value"),
    )


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact column profile: rows, NULLs, distinct values, minimum and maximum.

    Each column is read and grouped by itself, so a task holds the values of
    one column at a time and no row is copied for every column.
    """
    return _union([_profile_column(df, t, c) for t, df in tables.items() for c in df.columns])


def _approx_profile(df: DataFrame, table: str, rsd: float) -> DataFrame:
    """Rows, NULLs and a HyperLogLog distinct estimate per column of one table.

    The table is unpivoted into (column, value as text) pairs and grouped by
    column, so each column has one sketch: every task merges its rows into
    one partial sketch per column and only those cross the shuffle.
    """
    pairs = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).cast("string").alias("v"))
        for f in df.schema.fields
    ])
    return (
        df.select(F.inline(pairs))
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("n_rows"),
             F.count_if(F.col("v").isNull()).alias("n_nulls"),
             F.approx_count_distinct("v", rsd).cast("double").alias("approx_distinct"))
        .select(F.lit(table).alias("table_name"), "column_name", "n_rows", "n_nulls",
                "approx_distinct")
    )


def approx_profile_tables(tables: dict[str, DataFrame], rsd: float = 0.02) -> DataFrame:
    """Column profile with exact counts and sketch-based distinct counts.

    The distinct counts come from HyperLogLog sketches (``rsd`` relative
    standard error), so the cost does not grow with the number of distinct
    values and no distinct values are shuffled.
    """
    return _union([_approx_profile(df, t, rsd) for t, df in tables.items()])


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Stored row count of each table, repeats counted."""
    return _union([
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        ) for t, df in tables.items()
    ])
