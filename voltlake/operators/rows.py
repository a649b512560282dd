"""Inserting rows that omit columns, and the run's clock and user."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voltlake.schema import DEFAULTS


def run_now(now=None) -> Column:
    """The run's clock at whole seconds, or a fixed time for repeatable runs."""
    if now is None:
        return F.date_trunc("second", F.localtimestamp()).cast("timestamp_ntz")
    return F.lit(now).cast("timestamp_ntz")


def run_user(user=None) -> Column:
    return F.current_user() if user is None else F.lit(user)


def default_value(table: str, column: str, now: Column, user: Column) -> Column:
    """The declared default of ``table.column``, or NULL when it declares none."""
    d = DEFAULTS.get(table, {}).get(column)
    if d == "now":
        return now
    if d == "user":
        return user
    return F.lit(d)


def append_with_defaults(rows: DataFrame, table: str, schema: StructType,
                         now: Column, user: Column) -> DataFrame:
    """Shape ``rows`` to ``schema``, filling columns it omits from their defaults.

    Only columns missing from ``rows`` take the default; a column that is
    present keeps its values, NULLs included, as an explicit NULL in an
    insert stays NULL. Columns with no default become NULL.
    """
    given = set(rows.columns)
    cols = []
    for f in schema.fields:
        value = F.col(f.name) if f.name in given else default_value(table, f.name, now, user)
        cols.append(value.cast(f.dataType).alias(f.name))
    return rows.select(*cols)
