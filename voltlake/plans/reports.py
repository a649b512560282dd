"""Report jobs over a folder of raw tables.

Each job takes a session and the folder holding the tables and returns a
lazy DataFrame. The ``*_SQL`` constants state the same results in plain SQL
over views named after the tables; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.operators import reports as R
from voltlake.operators.billing import billed_sessions
from voltlake.sources.published import PublishedTables
from voltlake.sources.tables import Tables

SESSION_COLUMNS = R.SESSION_COLUMNS

# Tariff tier and id as SQL, for the statements below.
TARIFF_ID_SQL = (
    "CAST((year({s}.session_start) - 2024) * 4 + CASE WHEN hour({s}.session_start) <= 5 THEN 4"
    " WHEN {c}.max_power_kw <= 22 THEN 1 WHEN {c}.max_power_kw <= 150 THEN 2"
    " WHEN {c}.max_power_kw > 150 THEN 3 END AS BIGINT)"
)


def sessions_in_period(spark: SparkSession, source_dir: str, status: str = "COMPLETED",
                       start: str = "2025-01-01 00:00:00",
                       end: str = "2026-01-01 00:00:00") -> DataFrame:
    """Sessions of one status starting in ``[start, end)``, repeats once."""
    t = Tables(spark, source_dir)
    return t.distinct("charging_sessions", R.period_filter(status, start, end)).select(
        *SESSION_COLUMNS
    )


SESSIONS_IN_PERIOD_SQL = """
SELECT DISTINCT * FROM charging_sessions
WHERE session_status = 'COMPLETED'
  AND session_start >= TIMESTAMP '2025-01-01 00:00:00'
  AND session_start < TIMESTAMP '2026-01-01 00:00:00'
"""


def lookup_session(spark: SparkSession, source_dir: str, session_id: int = 1,
                   session_start: str = "2024-03-14 07:42:10") -> DataFrame:
    """The one session with this exact composite key, or no row."""
    t = Tables(spark, source_dir)
    return t.distinct("charging_sessions", R.lookup_filter(session_id, session_start)).select(
        *SESSION_COLUMNS
    )


LOOKUP_SESSION_SQL = """
SELECT DISTINCT * FROM charging_sessions
WHERE session_id = 1 AND session_start = TIMESTAMP '2024-03-14 07:42:10'
"""


def audit_by_action(spark: SparkSession, source_dir: str,
                    action_type: str = "PAYMENT_REVIEW") -> DataFrame:
    """Audit rows of one action type, compared as exact text."""
    t = Tables(spark, source_dir)
    return t.raw("session_audit_log").where(F.col("action_type") == action_type)


AUDIT_BY_ACTION_SQL = """
SELECT * FROM session_audit_log WHERE action_type = 'PAYMENT_REVIEW'
"""


def _detail_inputs(t: Tables, start: str, end: str):
    return (
        t.distinct("charging_sessions", R.period_filter("COMPLETED", start, end)),
        t.raw("customers"),
        t.raw("vehicles"),
        t.distinct("connectors"),
        t.distinct("stations"),
        t.distinct("tariffs"),
    )


def completed_session_details(spark: SparkSession, source_dir: str,
                              start: str = "2025-01-01 00:00:00",
                              end: str = "2026-01-01 00:00:00",
                              warehouse: str | None = None) -> DataFrame:
    """Session detail report: completed sessions of a period with their parents.

    With ``warehouse`` the tables published there are read instead of the raw
    ones, and of the sessions only the ranges that the period touches.
    """
    t = PublishedTables(spark, warehouse, start, end) if warehouse else Tables(spark, source_dir)
    return R.completed_session_details(*_detail_inputs(t, start, end))


_DETAIL_FROM_SQL = """
WITH s AS (
  SELECT DISTINCT * FROM charging_sessions
  WHERE session_status = 'COMPLETED'
    AND session_start >= TIMESTAMP '{start}' AND session_start < TIMESTAMP '{end}'
),
c AS (SELECT DISTINCT * FROM connectors),
j AS (
  SELECT s.*, c.station_id, c.connector_label, c.max_power_kw,
         """ + TARIFF_ID_SQL.format(s="s", c="c") + """ AS tariff_id
  FROM s JOIN c ON c.connector_id = s.connector_id
),
d AS (
  SELECT j.*, t.tariff_name, t.price_per_kwh, t.session_fee,
         st.station_name, st.city AS station_city,
         v.plate_number, v.brand, v.model_name, cu.first_name, cu.last_name
  FROM j
  JOIN (SELECT DISTINCT * FROM tariffs) t ON t.tariff_id = j.tariff_id
  JOIN (SELECT DISTINCT * FROM stations) st ON st.station_id = j.station_id
  JOIN (SELECT DISTINCT * FROM vehicles) v ON v.vehicle_id = j.vehicle_id
  JOIN (SELECT DISTINCT * FROM customers) cu ON cu.customer_id = j.customer_id
)
"""

COMPLETED_SESSION_DETAILS_SQL = _DETAIL_FROM_SQL.format(
    start="2025-01-01 00:00:00", end="2026-01-01 00:00:00"
) + """
SELECT session_id, session_start, session_end, session_status, payment_status, energy_kwh,
       CAST(round(energy_kwh * price_per_kwh + session_fee, 2) AS DECIMAL(10,2)) AS total_cost,
       customer_id, coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS customer_name,
       vehicle_id, plate_number, brand, model_name, connector_id, connector_label,
       station_id, station_name, station_city, tariff_name, price_per_kwh
FROM d
"""


def session_dimension_keys(spark: SparkSession, source_dir: str,
                           start: str = "2025-06-01 00:00:00",
                           end: str = "2025-07-01 00:00:00") -> DataFrame:
    """Keys-only form of the detail join for one month; parents are semi joins."""
    t = Tables(spark, source_dir)
    return R.session_dimension_keys(
        t.distinct("charging_sessions", R.period_filter("COMPLETED", start, end)),
        t.raw("customers"), t.raw("vehicles"), t.raw("connectors"), t.raw("stations"),
        t.raw("tariffs"),
    )


SESSION_DIMENSION_KEYS_SQL = _DETAIL_FROM_SQL.format(
    start="2025-06-01 00:00:00", end="2025-07-01 00:00:00"
) + """
SELECT session_id, session_start, customer_id, vehicle_id, connector_id, station_id, tariff_id
FROM d
"""


def failed_session_telemetry(spark: SparkSession, source_dir: str,
                             start: str = "2025-04-01 00:00:00",
                             end: str = "2025-04-03 00:00:00") -> DataFrame:
    """Readings of failed sessions that started in ``[start, end)``.

    The period filter is applied to both fact tables, so both scans push it
    down to Parquet before the join.
    """
    t = Tables(spark, source_dir)
    period = R.period_filter(None, start, end)
    failed = t.raw("charging_sessions").where(R.period_filter("FAILED", start, end))
    readings = t.distinct("meter_readings", period)
    return R.failed_session_telemetry(failed, readings)


FAILED_SESSION_TELEMETRY_SQL = """
WITH r AS (SELECT DISTINCT * FROM meter_readings),
f AS (
  SELECT DISTINCT session_id, session_start FROM charging_sessions
  WHERE session_status = 'FAILED'
    AND session_start >= TIMESTAMP '2025-04-01 00:00:00'
    AND session_start < TIMESTAMP '2025-04-03 00:00:00'
)
SELECT r.session_id, r.session_start, r.reading_time, r.connector_power_kw
FROM r JOIN f ON f.session_id = r.session_id AND f.session_start = r.session_start
"""


def above_average_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed sessions strictly above the mean energy of all completed ones."""
    t = Tables(spark, source_dir)
    completed = t.distinct("charging_sessions", F.col("session_status") == "COMPLETED")
    return R.above_average(completed).select(
        "session_id", "session_start", "connector_id", "energy_kwh"
    )


_ABOVE_SQL = """
WITH cs AS (SELECT DISTINCT * FROM charging_sessions WHERE session_status = 'COMPLETED'),
tot AS (SELECT sum(energy_kwh) AS e, count(*) AS n FROM cs),
above AS (
  SELECT cs.* FROM cs, tot WHERE cs.energy_kwh * tot.n > tot.e
)
"""

ABOVE_AVERAGE_SESSIONS_SQL = _ABOVE_SQL + """
SELECT session_id, session_start, connector_id, energy_kwh FROM above
"""


def session_telemetry_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per session key: mean non-NULL reading power and the last reading time."""
    t = Tables(spark, source_dir)
    return R.session_telemetry_stats(t.distinct("meter_readings"))


SESSION_TELEMETRY_STATS_SQL = """
SELECT session_id, session_start, CAST(avg(connector_power_kw) AS DOUBLE) AS avg_power_kw,
       max(reading_time) AS last_reading_time
FROM (SELECT DISTINCT * FROM meter_readings)
GROUP BY session_id, session_start
"""


def _utilization_inputs(t: Tables):
    return (
        t.distinct("charging_sessions", F.col("session_status") == "COMPLETED"),
        t.distinct("meter_readings"),
        t.raw("connectors"),
        t.raw("stations"),
    )


def high_utilization_connectors(spark: SparkSession, source_dir: str,
                                min_sessions: int = 25,
                                warehouse: str | None = None) -> DataFrame:
    """Connector utilization report over above-average completed sessions.

    With ``warehouse`` the tables published there are read instead of the raw ones.
    """
    t = PublishedTables(spark, warehouse) if warehouse else Tables(spark, source_dir)
    return R.high_utilization_connectors(*_utilization_inputs(t), min_sessions=min_sessions)


def connector_utilization_totals(spark: SparkSession, source_dir: str,
                                 min_sessions: int = 25) -> DataFrame:
    """Keys-only utilization totals; a session needs only one reading to count.

    Readings enter as a semi join, so their repeats need no removal.
    """
    t = Tables(spark, source_dir)
    return R.connector_utilization_totals(
        t.distinct("charging_sessions", F.col("session_status") == "COMPLETED"),
        t.raw("meter_readings"), t.raw("connectors"), t.raw("stations"),
        min_sessions=min_sessions,
    )


_COUNTED_SQL = _ABOVE_SQL + """,
rs AS (
  SELECT session_id, session_start,
         CAST(sum(connector_power_kw * 100) AS HUGEINT) AS cents,
         CAST(count(connector_power_kw) AS HUGEINT) AS n,
         max(reading_time) AS last_time
  FROM (SELECT DISTINCT * FROM meter_readings) GROUP BY session_id, session_start
),
sp AS (
  SELECT *, CASE WHEN n > 0 THEN (CASE WHEN cents >= 0 THEN cents * 20000000000000 + n
             ELSE cents * 20000000000000 - n END) // (2 * n) END AS mean_femto
  FROM rs
),
counted AS (
  SELECT a.session_id, a.energy_kwh, a.connector_id, c.station_id, c.connector_label,
         st.station_name, sp.mean_femto, sp.last_time
  FROM above a
  JOIN sp ON sp.session_id = a.session_id AND sp.session_start = a.session_start
  JOIN connectors c ON c.connector_id = a.connector_id
  JOIN stations st ON st.station_id = c.station_id
)
"""

HIGH_UTILIZATION_CONNECTORS_SQL = _COUNTED_SQL + """
SELECT station_id, station_name, connector_id, connector_label,
       count(*) AS completed_sessions,
       CAST(sum(energy_kwh) AS DECIMAL(20,3)) AS total_energy_kwh,
       CAST(round(round(CAST(CASE WHEN count(mean_femto) > 0 THEN
         (CASE WHEN sum(mean_femto) >= 0 THEN sum(mean_femto) * 2 + count(mean_femto) * 1000000
          ELSE sum(mean_femto) * 2 - count(mean_femto) * 1000000 END)
         // (CAST(count(mean_femto) AS HUGEINT) * 2000000) END AS DECIMAL(28,0))
         * 0.000000001, 9), 2) AS DECIMAL(12,2)) AS avg_power_kw,
       max(last_time) AS last_reading_time
FROM counted
GROUP BY station_id, station_name, connector_id, connector_label
HAVING count(*) >= 25
"""

CONNECTOR_UTILIZATION_TOTALS_SQL = _COUNTED_SQL + """
SELECT station_id, connector_id, count(*) AS completed_sessions,
       CAST(sum(energy_kwh) AS DECIMAL(20,3)) AS total_energy_kwh
FROM counted
GROUP BY station_id, connector_id
HAVING count(*) >= 25
"""


def first_completed_sessions(spark: SparkSession, source_dir: str, n: int = 10000) -> DataFrame:
    """Top-k: the ``n`` completed sessions with the lowest ids, in id order."""
    t = Tables(spark, source_dir)
    completed = t.distinct("charging_sessions", F.col("session_status") == "COMPLETED")
    return completed.select(*SESSION_COLUMNS).orderBy("session_id", "session_start").limit(n)


FIRST_COMPLETED_SESSIONS_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM charging_sessions WHERE session_status = 'COMPLETED')
ORDER BY session_id, session_start LIMIT 10000
"""


def sample_rows(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows by key of the session detail report, eight columns."""
    report = completed_session_details(spark, source_dir)
    return (
        report.select("session_id", "session_start", "session_end", "session_status",
                      "payment_status", "energy_kwh", "total_cost", "customer_id")
        .orderBy("session_id", "session_start")
        .limit(n)
    )


SAMPLE_ROWS_SQL = """
SELECT session_id, session_start, session_end, session_status, payment_status, energy_kwh,
       total_cost, customer_id
FROM (""" + COMPLETED_SESSION_DETAILS_SQL + """)
ORDER BY session_id, session_start LIMIT 10
"""


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored row count of each of the nine tables, repeats counted."""
    from voltlake.operators.quality import table_row_counts as counts

    t = Tables(spark, source_dir)
    return counts({name: t.raw(name) for name in _NINE})


_NINE = [
    "customers", "vehicles", "stations", "connectors", "tariffs", "charging_sessions",
    "meter_readings", "maintenance_tickets", "session_audit_log",
]

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {n}" for n in _NINE
)


def partition_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four session ranges with their positions and distinct row counts."""
    from voltlake.sources.warehouse import partition_summary as summary

    return summary(Tables(spark, source_dir).distinct("charging_sessions"))


PARTITION_SUMMARY_SQL = """
WITH s AS (SELECT DISTINCT session_id, session_start FROM charging_sessions),
b(partition_name, partition_position) AS (
  VALUES ('p_sessions_2024', 1), ('p_sessions_2025', 2), ('p_sessions_2026', 3),
         ('p_sessions_future', 4)
),
p AS (
  SELECT CASE WHEN session_start < TIMESTAMP '2025-01-01 00:00:00' THEN 1
              WHEN session_start < TIMESTAMP '2026-01-01 00:00:00' THEN 2
              WHEN session_start < TIMESTAMP '2027-01-01 00:00:00' THEN 3 ELSE 4 END AS pos
  FROM s
)
SELECT b.partition_name, CAST(b.partition_position AS INTEGER) AS partition_position,
       count(p.pos) AS row_count
FROM b LEFT JOIN p ON p.pos = b.partition_position
GROUP BY b.partition_name, b.partition_position
"""


def billed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct sessions with tariff, stored cost and billed payment status."""
    t = Tables(spark, source_dir)
    return billed_sessions(t.distinct("charging_sessions"), t.raw("connectors"), t.raw("tariffs"))


def connector_daily_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed sessions, energy and busy seconds per connector and start day."""
    t = Tables(spark, source_dir)
    completed = t.distinct("charging_sessions", F.col("session_status") == "COMPLETED")
    return R.connector_daily_utilization(completed)


CONNECTOR_DAILY_UTILIZATION_SQL = """
SELECT connector_id, CAST(session_start AS DATE) AS usage_date, count(*) AS completed_sessions,
       CAST(sum(energy_kwh) AS DECIMAL(20,3)) AS total_energy_kwh,
       CAST(sum(greatest(coalesce(date_diff('second', session_start, session_end), 0), 0))
            AS BIGINT) AS busy_seconds
FROM (SELECT DISTINCT * FROM charging_sessions WHERE session_status = 'COMPLETED')
GROUP BY connector_id, CAST(session_start AS DATE)
"""
