"""Physical layout of the warehouse tables and publishing of table versions.

Sessions are stored in four ranges of ``session_start`` (one folder per
range, so a period filter reads only its ranges); stations and connectors
are bucketed alike on ``station_id`` so their join moves no data; readings
and sessions are sorted inside their files so Parquet min/max statistics
let range scans skip row groups.

Parquet folders cannot be updated in place, and a job that rewrites
several tables must not expose half of them. :class:`Warehouse` writes every
table of a run into a new version folder and then appends one small marker
row naming that version; readers take the newest marked version. A run that
fails before its marker leaves the published tables unchanged.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from voltlake.schema import SCHEMAS, SESSION_RANGES

# Upper bounds of the four session ranges; the last range holds the rest.
RANGE_BOUNDS = SESSION_RANGES
RANGE_COLUMN = "partition_position"


def range_position(start: Column) -> Column:
    """Position 1-4 of the range holding ``start``."""
    expr = F.when(start < F.lit(RANGE_BOUNDS[0][2]).cast("timestamp_ntz"), F.lit(1))
    for _, pos, bound in RANGE_BOUNDS[1:-1]:
        expr = expr.when(start < F.lit(bound).cast("timestamp_ntz"), F.lit(pos))
    return expr.otherwise(F.lit(RANGE_BOUNDS[-1][1])).cast("int")


def range_filter(start: str | None, end: str | None) -> Column:
    """Predicate on the range column matching ``start <= session_start < end``.

    A filter on ``session_start`` alone does not prune the range folders,
    because Spark cannot derive the folder value from the timestamp; adding
    this predicate lets the scan skip folders that cannot match.
    """
    positions = positions_between(start, end)
    return F.col(RANGE_COLUMN).between(positions[0], positions[-1])


def positions_between(start: str | None, end: str | None) -> list[int]:
    """The ranges that can hold ``start <= session_start < end``."""
    lo = 1 if start is None else _position_of(start)
    hi = 4 if end is None else _position_of(end, exclusive=True)
    return list(range(lo, max(lo, hi) + 1))


def _position_of(ts: str, exclusive: bool = False) -> int:
    t = _dt.datetime.fromisoformat(ts)
    for _, pos, bound in RANGE_BOUNDS[:-1]:
        b = _dt.datetime.fromisoformat(bound)
        if t < b or (exclusive and t == b):
            return pos
    return RANGE_BOUNDS[-1][1]


def partition_summary(sessions: DataFrame) -> DataFrame:
    """Rows per session range, all four ranges listed, empty ones with 0.

    ``sessions`` must hold each session row once. Counting is a partial
    aggregate per task; only four counts per task cross the shuffle.
    """
    spark = sessions.sparkSession
    bounds = spark.createDataFrame(
        [(name, pos) for name, pos, _ in RANGE_BOUNDS],
        "partition_name string, partition_position int",
    )
    counts = (
        sessions.select(range_position(F.col("session_start")).alias(RANGE_COLUMN))
        .groupBy(RANGE_COLUMN).agg(F.count(F.lit(1)).alias("row_count"))
    )
    return (
        bounds.join(F.broadcast(counts), RANGE_COLUMN, "left")
        .select("partition_name", RANGE_COLUMN,
                F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"))
    )


def ranged_sessions_schema(base: StructType | None = None) -> StructType:
    base = base or SCHEMAS["charging_sessions"]
    return StructType(list(base.fields) + [StructField(RANGE_COLUMN, IntegerType(), True)])


def write_range_partitioned(sessions: DataFrame, path: str) -> None:
    """Write sessions into one folder per start range, sorted by start inside each file.

    ``sessions`` should already hold each row once (the de-duplication is the
    shuffle); the write adds only a local sort so every task writes one file
    per range it holds, in start order.
    """
    (
        sessions.withColumn(RANGE_COLUMN, range_position(F.col("session_start")))
        .sortWithinPartitions(RANGE_COLUMN, "session_start", "session_id")
        .write.mode("errorifexists")
        .partitionBy(RANGE_COLUMN)
        .parquet(path)
    )


def read_range_partitioned(spark: SparkSession, path: str, base: StructType | None = None,
                           start: str | None = None, end: str | None = None) -> DataFrame:
    """Read a range-partitioned session table, or only the sessions with ``start <= session_start < end``.

    For a period, only the folders of the ranges that it touches are read.
    """
    rows = spark.read.schema(ranged_sessions_schema(base)).parquet(path)
    if start is not None:
        rows = rows.where(F.col("session_start") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        rows = rows.where(F.col("session_start") < F.lit(end).cast("timestamp_ntz"))
    return rows if start is None and end is None else rows.where(range_filter(start, end))


def write_sorted(df: DataFrame, path: str, cluster_by: list[str], order_by: list[str],
                 partitions: int | None = None, mode: str = "errorifexists") -> None:
    """Write ``df`` range-partitioned on ``cluster_by`` and sorted by ``order_by`` in each file.

    Range partitioning gives each file a narrow, non-overlapping slice of the
    leading sort columns, so Parquet min/max statistics skip whole files and
    row groups. Including the trailing sort columns in ``cluster_by`` lets the
    sampled range bounds split one hot key over several files.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    (
        df.repartitionByRange(n, *cluster_by)
        .sortWithinPartitions(*order_by)
        .write.mode(mode)
        .parquet(path)
    )


def write_bucketed(df: DataFrame, table: str, path: str, key: str, buckets: int) -> None:
    """Save ``df`` as a catalog table bucketed and sorted on ``key`` at ``path``."""
    (
        df.write.mode("errorifexists")
        .bucketBy(buckets, key)
        .sortBy(key)
        .option("path", path)
        .saveAsTable(table)
    )


def write_colocated(stations: DataFrame, connectors: DataFrame, folder: str,
                    buckets: int = 16, prefix: str | None = None) -> tuple[str, str]:
    """Bucket stations and connectors alike on ``station_id``; return the two table names.

    Tables bucketed on the join key with the same bucket count join bucket by
    bucket: the sort-merge join reads both without an exchange.
    """
    prefix = prefix or f"colocated_{uuid.uuid4().hex[:8]}"
    st, cn = f"{prefix}_stations", f"{prefix}_connectors"
    write_bucketed(stations, st, f"{folder}/stations", "station_id", buckets)
    write_bucketed(connectors, cn, f"{folder}/connectors", "station_id", buckets)
    return st, cn


class Warehouse:
    """Versioned table folders under one root, published all together.

    Layout: ``<root>/<version>/<table>/`` holds the table data and
    ``<root>/_published/`` holds one marker row per published version. The
    newest marker names the current version of every table.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def markers(self) -> str:
        return f"{self.root}/_published"

    def new_version(self) -> str:
        now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"v{now}-{uuid.uuid4().hex[:8]}"

    def table_path(self, version: str, table: str) -> str:
        return f"{self.root}/{version}/{table}"

    def current(self) -> dict[str, str] | None:
        """Table name to folder of the newest published version, or None."""
        try:
            marks = self.spark.read.schema(
                "version string, published_at string, tables array<string>, "
                "paths array<string>"
            ).json(self.markers)
            row = marks.orderBy(F.desc("published_at"), F.desc("version")).limit(1).collect()
        except Exception as e:  # no marker folder yet
            if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
                return None
            raise
        if not row:
            return None
        return dict(zip(row[0]["tables"], row[0]["paths"]))

    def publish(self, version: str, paths: dict[str, str],
                replace: tuple[str, ...] = ()) -> None:
        """Append the marker that makes ``paths`` the current tables.

        Tables not named keep the folder of the previous version, so a job
        that changes two tables publishes only those two. Appended parts
        (keys ``<table>#<version>``) accumulate; a table named in
        ``replace`` drops its earlier parts, as after a full rewrite, and so
        does a session range that is written whole.
        """
        rewritten = {*replace, *(k for k in paths if k.startswith(SESSIONS_RANGE_KEY))}
        merged = {
            k: v for k, v in (self.current() or {}).items()
            if k.split(PART_SEP, 1)[0] not in rewritten
        }
        merged.update(paths)
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f")
        marker = self.spark.createDataFrame(
            [(version, stamp, list(merged), [merged[t] for t in merged])],
            "version string, published_at string, tables array<string>, paths array<string>",
        )
        marker.coalesce(1).write.mode("append").json(self.markers)

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        cur = self.current()
        if not cur or table not in cur:
            raise KeyError(f"{table} has no published version under {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(cur[table])

    def read_any(self, table: str, schema: StructType) -> DataFrame | None:
        """The published ``table`` with all its appended parts, or None if never published."""
        cur = self.current() or {}
        if table == "charging_sessions":
            return self.read_sessions(schema) if any(k.startswith(SESSIONS_RANGE_KEY)
                                                     for k in cur) else None
        paths = [v for k, v in sorted(cur.items())
                 if k == table or k.startswith(f"{table}{PART_SEP}")]
        if not paths:
            return None
        return self.spark.read.schema(schema).parquet(*paths)

    def part_key(self, table: str, version: str) -> str:
        """Marker key of rows appended to ``table`` by ``version``."""
        return f"{table}{PART_SEP}{version}"

    def path_exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(p)

    def is_file(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(p) and fs.getFileStatus(p).isFile()

    def write_sessions(self, version: str, sessions: DataFrame,
                       positions: list[int] | None = None,
                       order_by: tuple[str, ...] = ("session_start", "session_id"),
                       ) -> dict[str, str]:
        """Write the given start ranges of ``sessions``; return their marker entries.

        Only the ranges in ``positions`` (all four by default) are written;
        the others keep their published folders, so a change to a few
        sessions rewrites only the ranges that hold them.
        """
        positions = sorted(positions or [pos for _, pos, _ in RANGE_BOUNDS])
        path = self.table_path(version, "charging_sessions")
        ranged = sessions.withColumn(RANGE_COLUMN, range_position(F.col("session_start")))
        (
            ranged.where(F.col(RANGE_COLUMN).isin(positions))
            .sortWithinPartitions(RANGE_COLUMN, *order_by)
            .write.partitionBy(RANGE_COLUMN).parquet(path)
        )
        return {f"{SESSIONS_RANGE_KEY}{p}": f"{path}/{RANGE_COLUMN}={p}" for p in positions}

    def read_sessions(self, schema: StructType, positions: list[int] | None = None) -> DataFrame:
        """The published session ranges (all, or those in ``positions``) as one table."""
        cur = self.current() or {}
        frames = []
        for key, path in sorted(cur.items()):
            if not key.startswith(SESSIONS_RANGE_KEY):
                continue
            position = int(key[len(SESSIONS_RANGE_KEY):].split(PART_SEP, 1)[0])
            if positions is not None and position not in positions:
                continue
            if self.path_exists(path):
                frames.append(self.spark.read.schema(schema).parquet(path))
        if not frames:
            return self.spark.createDataFrame([], schema)
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def highest_issued(self, table: str) -> int:
        """Highest id ever issued for ``table`` in this warehouse, 0 if none."""
        cur = self.current() or {}
        key = f"{ISSUED_KEY}{table}"
        if key not in cur:
            return 0
        row = self.spark.read.schema("highest_id long").json(cur[key]).agg(
            F.max("highest_id")).first()
        return row[0] or 0

    def write_issued(self, version: str, table: str, highest: Column | int,
                     ids: DataFrame, column: str) -> dict[str, str]:
        """Record the highest id issued for ``table``: the batch's top id or ``highest``."""
        path = self.table_path(version, f"_issued_{table}")
        prev = highest if isinstance(highest, Column) else F.lit(highest)
        ids.agg(F.greatest(F.coalesce(F.max(column), F.lit(0)), prev).cast("long")
                .alias("highest_id")).coalesce(1).write.json(path)
        return {f"{ISSUED_KEY}{table}": path}


# Marker keys of the four session ranges and of the issued-id records, and
# the separator of appended parts.
SESSIONS_RANGE_KEY = "charging_sessions@"
ISSUED_KEY = "issued@"
PART_SEP = "#"
