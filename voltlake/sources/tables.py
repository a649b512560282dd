"""Reading the raw tables under their declared schemas.

Tables are Parquet folders or files named after the table inside a source
folder (``<dir>/<table>.parquet``). Delivered tables can hold identical
repeated rows; rows that share a table's key are such copies, so
:func:`distinct_rows` removes repeats by key, which hashes only the key
columns instead of whole rows.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession

from voltlake.schema import PRIMARY_KEYS, SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table's columns or types differ from the declared schema."""


def table_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, source_dir: str, table: str, check: bool = True) -> DataFrame:
    """Scan ``table`` with its declared column names and types.

    The stored schema (read from the footers of all Parquet files, by Spark
    tasks) must equal the declared one; a file with another column type raises
    :class:`SchemaMismatch` instead of being cast silently. Every stored row
    is returned, repeats included.
    """
    path = table_path(source_dir, table)
    declared = SCHEMAS[table]
    if check:
        try:
            stored = spark.read.option("mergeSchema", "true").parquet(path).schema
        except Exception as e:
            if "CANNOT_MERGE" in str(e):
                raise SchemaMismatch(f"{table} at {path}: its files differ in a column's type") from e
            raise
        got = {f.name: f.dataType for f in stored.fields}
        want = {f.name: f.dataType for f in declared.fields}
        if got != want:
            diff = sorted(
                f"{n}: stored {got.get(n)} declared {want.get(n)}"
                for n in set(got) | set(want) if got.get(n) != want.get(n)
            )
            raise SchemaMismatch(f"{table} at {path}: " + "; ".join(diff))
    return spark.read.schema(declared).parquet(path)


def distinct_rows(df: DataFrame, table: str, where: Column | None = None) -> DataFrame:
    """Rows of ``table`` with identical repeats removed.

    Any filter is applied first: rows equal in the key are identical copies,
    so filtering before the de-duplication is exact and keeps the shuffle
    small. Tables whose key is unique are returned as they are.
    """
    if where is not None:
        df = df.where(where)
    if table in UNIQUE_FIRST_COLUMN:
        return df
    return df.dropDuplicates(PRIMARY_KEYS[table])


# Tables whose first column never repeats, so they hold no repeated rows.
UNIQUE_FIRST_COLUMN = {
    "stations", "connectors", "tariffs", "maintenance_tickets", "session_audit_log",
}


class Tables:
    """Lazy access to the raw tables of one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str, check: bool = True):
        self.spark = spark
        self.source_dir = source_dir
        self.check = check
        self._cache: dict[str, DataFrame] = {}

    def raw(self, table: str) -> DataFrame:
        if table not in self._cache:
            self._cache[table] = read_table(self.spark, self.source_dir, table, self.check)
        return self._cache[table]

    def distinct(self, table: str, where: Column | None = None) -> DataFrame:
        return distinct_rows(self.raw(table), table, where)

    def exists(self, table: str) -> bool:
        return os.path.exists(table_path(self.source_dir, table)) or "://" in self.source_dir
