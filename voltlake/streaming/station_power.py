"""Hourly charging power of each station, kept current from a stream of meter readings.

Each micro-batch adds a small part to two published tables: the hourly sums of
its new readings, and these readings' ids by month. Readers add the parts up, so a
late reading changes its own hour however old that is, and nothing stored is rewritten.

A repeated reading equals the first in every column, its time included. So only
the ids counted for the months in a micro-batch have to be looked at to count each
reading once, no matter how the feed is split, repeated or replayed. Both parts are
published with one marker: after a failure either both count or none. When there
are many parts, they are merged into one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.schema import SCHEMAS
from voltlake.session import new_work_dir
from voltlake.sources import warehouse as W
from voltlake.sources.tables import Tables, table_path
from voltlake.streaming.feed import read_feed

HOURLY, COUNTED = "station_power", "counted_readings"
HOURLY_SCHEMA = (
    "station_id long, hour timestamp_ntz, readings long, measured long, peak_power_kw decimal(8,2), power_sum decimal(38,2)"
)
COUNTED_SCHEMA = "reading_id long, month date"
MOST_PARTS = 24


def hourly_sums(readings: DataFrame) -> DataFrame:
    """Sums of readings with a ``station_id``, by station and hour, which can be added up further."""
    power = F.col("connector_power_kw")
    return readings.groupBy("station_id", F.date_trunc("hour", "reading_time").cast("timestamp_ntz").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.count(power).alias("measured"), F.max(power).alias("peak_power_kw"),
        F.sum(power).cast("decimal(38,2)").alias("power_sum"),
    )


def added_up(sums: DataFrame) -> DataFrame:
    """One row for each station and hour from any number of parts."""
    return sums.groupBy("station_id", "hour").agg(
        F.sum("readings").alias("readings"), F.sum("measured").alias("measured"), F.max("peak_power_kw").alias("peak_power_kw"),
        F.sum("power_sum").cast("decimal(38,2)").alias("power_sum"),
    )


def _parts(wh: W.Warehouse, table: str) -> list[str]:
    return [path for key, path in sorted((wh.current() or {}).items()) if key.split(W.PART_SEP, 1)[0] == table]


def _stored(wh: W.Warehouse, table: str, schema: str) -> DataFrame:
    """All parts of a table. Each is read on its own, so that filters reach its folders."""
    out = wh.spark.createDataFrame([], schema)
    for path in _parts(wh, table):
        out = out.unionByName(wh.spark.read.schema(schema).parquet(path))
    return out


def add_readings(spark: SparkSession, source_dir: str, wh: W.Warehouse, batch: DataFrame) -> None:
    """Count a micro-batch's new readings and publish the result; set aside those without session or connector."""
    t = Tables(spark, source_dir)
    version = wh.new_version()
    batch = batch.dropDuplicates(["reading_id"]).withColumn("month", F.trunc("reading_time", "month")).checkpoint()
    months = [row["month"] for row in batch.select("month").distinct().collect()]
    counted = _stored(wh, COUNTED, COUNTED_SCHEMA).where(F.col("month").isin(months))
    of_session = t.raw("charging_sessions").select("session_id", "session_start", "connector_id").distinct()
    placed = (
        batch.join(counted, ["reading_id", "month"], "left_anti")
        .join(of_session, ["session_id", "session_start"], "left")
        .join(t.raw("connectors").select("connector_id", "station_id"), "connector_id", "left")
        .checkpoint()
    )
    unknown = F.col("station_id").isNull() | F.col("reading_time").isNull()
    placed.where(unknown).select(*SCHEMAS["meter_readings"].fieldNames()).write.parquet(f"{wh.root}/unplaced/{version}")
    new = placed.where(~unknown)
    merge = len(_parts(wh, HOURLY)) >= MOST_PARTS
    sums, ids = hourly_sums(new), new.select("reading_id", "month")
    if merge:
        sums = added_up(sums.unionByName(_stored(wh, HOURLY, HOURLY_SCHEMA)))
        ids = ids.unionByName(_stored(wh, COUNTED, COUNTED_SCHEMA))
    paths = {wh.part_key(table, version): wh.table_path(version, table) for table in (HOURLY, COUNTED)}
    sums.write.parquet(wh.table_path(version, HOURLY))
    ids.hint("rebalance", "month").write.partitionBy("month").parquet(wh.table_path(version, COUNTED))
    wh.publish(version, paths, replace=(HOURLY, COUNTED) if merge else ())


def station_power(spark: SparkSession, target: str) -> DataFrame:
    """The stored table: readings, highest and mean power by station and hour."""
    sums = added_up(_stored(W.Warehouse(spark, target), HOURLY, HOURLY_SCHEMA))
    mean = F.when(F.col("measured") > 0, F.col("power_sum").cast("double") / F.col("measured"))
    return sums.select("station_id", "hour", "readings", "peak_power_kw", mean.alias("avg_power_kw"))


def stream_station_power(spark: SparkSession, source_dir: str, target: str | None = None, checkpoint: str | None = None,
                         readings_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over all readings now available; return hourly power by station.

    A later call with the same ``target`` goes on where the last one stopped.
    """
    target = target or new_work_dir(spark, "station-power")
    wh = W.Warehouse(spark, target)
    path = readings_path or table_path(source_dir, "meter_readings")
    query = (
        read_feed(wh, "meter_readings", path, max_files_per_trigger)
        .writeStream.foreachBatch(lambda batch, _: add_readings(spark, source_dir, wh, batch))
        .option("checkpointLocation", checkpoint or f"{target}/_stream_checkpoint")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return station_power(spark, target)


# The same result over the whole feed at once.
STREAM_STATION_POWER_SQL = """
SELECT c.station_id, date_trunc('hour', r.reading_time) AS hour, count(*) AS readings,
       max(r.connector_power_kw) AS peak_power_kw, avg(r.connector_power_kw) AS avg_power_kw
FROM (SELECT DISTINCT * FROM meter_readings) r
JOIN (SELECT DISTINCT session_id, session_start, connector_id FROM charging_sessions) s
  ON s.session_id = r.session_id AND s.session_start = r.session_start
JOIN connectors c ON c.connector_id = s.connector_id
GROUP BY ALL
"""
