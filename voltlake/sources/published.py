"""The published tables of a warehouse, for the reports that otherwise read raw tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from voltlake.schema import BILLED_SESSIONS, SCHEMAS
from voltlake.sources import warehouse as W


class PublishedTables:
    """Access like :class:`voltlake.sources.tables.Tables`; published rows hold no repeats.

    Given a period, only the session ranges that it touches are read.
    """

    def __init__(self, spark: SparkSession, root: str, start: str | None = None, end: str | None = None):
        self.warehouse = W.Warehouse(spark, root)
        self.positions = W.positions_between(start, end)

    def raw(self, table: str) -> DataFrame:
        if table == "charging_sessions":
            return self.warehouse.read_sessions(BILLED_SESSIONS, self.positions)
        rows = self.warehouse.read_any(table, SCHEMAS[table])
        if rows is None:
            raise KeyError(f"{table} has no published version under {self.warehouse.root}")
        return rows

    def distinct(self, table: str, where: Column | None = None) -> DataFrame:
        return self.raw(table) if where is None else self.raw(table).where(where)
