"""Table reading, inserting, key issuing and physical-layout jobs.

Jobs that write take an optional ``target`` folder; without one they write
into a new folder under the session's shared checkpoint folder. Each
returns the written table read back, so its result is what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.operators import keys as K
from voltlake.operators import reports as R
from voltlake.operators.rows import append_with_defaults as fill_defaults
from voltlake.operators.rows import run_now, run_user
from voltlake.plans import reports as RP
from voltlake.schema import BILLED_SESSIONS, SCHEMAS
from voltlake.session import new_work_dir
from voltlake.sources import tables as T
from voltlake.sources import warehouse as W


def read_table(spark: SparkSession, source_dir: str, table: str = "charging_sessions") -> DataFrame:
    """Every stored row of ``table`` under its declared schema; a type mismatch raises."""
    return T.read_table(spark, source_dir, table)


def append_with_defaults(spark: SparkSession, source_dir: str, now=None, user=None,
                         target: str | None = None) -> DataFrame:
    """Append session rows that omit status, payment status and cost to a session table.

    The rows are every stored session cut to the delivered columns; the
    omitted ones take their declared defaults (STARTED, PENDING, 0.00). The
    appended table is read back.
    """
    target = target or new_work_dir(spark, "sessions-appended")
    rows = T.read_table(spark, source_dir, "charging_sessions").select(
        "session_id", "session_start", "customer_id", "vehicle_id", "connector_id",
        "session_end", "energy_kwh",
    )
    filled = fill_defaults(rows, "charging_sessions", BILLED_SESSIONS, run_now(now), run_user(user))
    filled.write.mode("append").parquet(target)
    return spark.read.schema(BILLED_SESSIONS).parquet(target).select(
        "session_id", "session_start", "customer_id", "vehicle_id", "connector_id",
        "session_end", "energy_kwh", "session_status", "payment_status", "total_cost",
    )


def assign_surrogate_keys(spark: SparkSession, source_dir: str,
                          target: str | None = None) -> DataFrame:
    """New audit ids for failed sessions in start order, after the highest log id.

    The numbered batch is written and the highest id it issued is recorded
    beside it (``<target>/issued``), so the next batch can continue from it
    even if a later purge deletes the row that held it.
    """
    target = target or new_work_dir(spark, "audit-ids")
    t = T.Tables(spark, source_dir)
    batch = (
        t.raw("charging_sessions").where(F.col("session_status") == "FAILED")
        .select("session_id", "session_start").distinct()
    )
    high = K.highest_id(t.raw("session_audit_log"), "log_id")
    issued = K.assign_surrogate_keys(
        batch, ["session_start", "session_id"], start_after=high, id_col="new_id"
    )
    issued.select("session_id", "session_start", "new_id").write.parquet(f"{target}/ids")
    out = spark.read.schema("session_id long, session_start timestamp_ntz, new_id long").parquet(
        f"{target}/ids"
    )
    record_highest_id(out, "session_audit_log", "new_id", f"{target}/issued", high)
    return out


def record_highest_id(ids: DataFrame, table: str, column: str, path: str,
                      previous) -> None:
    """Append ``(table, highest id)`` to the id register at ``path``.

    The highest id is that of the new batch or, for an empty batch, the
    previous highest (``previous``, a scalar column).
    """
    top = ids.agg(F.coalesce(F.max(column), previous).cast("long").alias("highest_id"))
    top.select(F.lit(table).alias("table_name"), "highest_id") \
        .coalesce(1).write.mode("append").json(path)


def write_range_partitioned(spark: SparkSession, source_dir: str,
                            target: str | None = None) -> DataFrame:
    """Distinct sessions stored in four start ranges, read back with their range position."""
    target = target or new_work_dir(spark, "sessions-ranged")
    sessions = T.Tables(spark, source_dir).distinct("charging_sessions")
    W.write_range_partitioned(sessions, target)
    return W.read_range_partitioned(spark, target).select(*R.SESSION_COLUMNS, W.RANGE_COLUMN)


WRITE_RANGE_PARTITIONED_SQL = """
SELECT DISTINCT *, CAST(CASE WHEN session_start < TIMESTAMP '2025-01-01 00:00:00' THEN 1
  WHEN session_start < TIMESTAMP '2026-01-01 00:00:00' THEN 2
  WHEN session_start < TIMESTAMP '2027-01-01 00:00:00' THEN 3 ELSE 4 END AS INTEGER)
  AS partition_position
FROM charging_sessions
"""


def write_colocated(spark: SparkSession, source_dir: str, target: str | None = None,
                    buckets: int = 16) -> DataFrame:
    """Stations and connectors bucketed on station_id, joined back without an exchange."""
    target = target or new_work_dir(spark, "colocated")
    t = T.Tables(spark, source_dir)
    st, cn = W.write_colocated(t.raw("stations"), t.raw("connectors"), target, buckets)
    stations = spark.table(st).select("station_id", "station_code", "station_name")
    connectors = spark.table(cn).select("connector_id", "station_id", "connector_label",
                                        "connector_status")
    return connectors.join(stations, "station_id").select(
        "connector_id", "station_id", "connector_label", "connector_status",
        "station_code", "station_name",
    )


WRITE_COLOCATED_SQL = """
SELECT c.connector_id, c.station_id, c.connector_label, c.connector_status,
       s.station_code, s.station_name
FROM connectors c JOIN stations s ON s.station_id = c.station_id
"""


def write_sorted(spark: SparkSession, source_dir: str, target: str | None = None,
                 partitions: int | None = None) -> DataFrame:
    """Readings and sessions stored sorted for range scans; the readings read back."""
    target = target or new_work_dir(spark, "sorted")
    t = T.Tables(spark, source_dir)
    W.write_sorted(
        t.distinct("meter_readings"), f"{target}/meter_readings",
        cluster_by=["session_start", "session_id", "reading_time", "reading_id"],
        order_by=["session_start", "session_id", "reading_time", "reading_id"],
        partitions=partitions,
    )
    W.write_sorted(
        t.distinct("charging_sessions"), f"{target}/charging_sessions",
        cluster_by=["session_status", "session_start", "session_id"],
        order_by=["session_status", "session_start", "session_id"],
        partitions=partitions,
    )
    return spark.read.schema(SCHEMAS["meter_readings"]).parquet(f"{target}/meter_readings")


WRITE_SORTED_SQL = "SELECT DISTINCT * FROM meter_readings"

DETAIL_VIEW = "vw_completed_session_details"
UTILIZATION_VIEW = "vw_high_utilization_connectors"


def register_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the detail and utilization reports as SQL views; count each through SQL."""
    RP.completed_session_details(spark, source_dir).createOrReplaceTempView(DETAIL_VIEW)
    RP.high_utilization_connectors(spark, source_dir).createOrReplaceTempView(UTILIZATION_VIEW)
    return spark.sql(
        f"SELECT '{DETAIL_VIEW}' AS view_name, count(*) AS row_count FROM {DETAIL_VIEW} "
        f"UNION ALL SELECT '{UTILIZATION_VIEW}', count(*) FROM {UTILIZATION_VIEW}"
    )


REGISTER_VIEWS_SQL = (
    f"SELECT '{DETAIL_VIEW}' AS view_name, count(*) AS row_count FROM ("
    + RP.COMPLETED_SESSION_DETAILS_SQL
    + f") UNION ALL SELECT '{UTILIZATION_VIEW}', count(*) FROM ("
    + RP.HIGH_UTILIZATION_CONNECTORS_SQL + ")"
)

READ_TABLE_SQL = "SELECT * FROM charging_sessions"

APPEND_WITH_DEFAULTS_SQL = """
SELECT session_id, session_start, customer_id, vehicle_id, connector_id, session_end, energy_kwh,
       'STARTED' AS session_status, 'PENDING' AS payment_status,
       CAST(0 AS DECIMAL(10,2)) AS total_cost
FROM charging_sessions
"""

ASSIGN_SURROGATE_KEYS_SQL = """
SELECT session_id, session_start,
       CAST(coalesce((SELECT max(log_id) FROM session_audit_log), 0)
            + row_number() OVER (ORDER BY session_start, session_id) AS BIGINT) AS new_id
FROM (SELECT DISTINCT session_id, session_start FROM charging_sessions
      WHERE session_status = 'FAILED')
"""
