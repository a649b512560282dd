"""Telemetry audits over a folder of raw tables: clock faults and energy missing from bills.

The ``*_SQL`` constants state the same results in plain SQL over views named
after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltlake.operators import telemetry_audit as A
from voltlake.plans.reports import TARIFF_ID_SQL
from voltlake.sources.tables import Tables


def late_readings(spark: SparkSession, source_dir: str, grace_hours: float = 1) -> DataFrame:
    """Readings stamped before their session or hours after it, per connector and day."""
    t = Tables(spark, source_dir)
    return A.late_readings(t.distinct("meter_readings"), t.raw("charging_sessions"), grace_hours)


LATE_READINGS_SQL = """
WITH r AS (SELECT DISTINCT * FROM meter_readings),
s AS (SELECT DISTINCT * FROM charging_sessions),
judged AS (
  SELECT s.connector_id, CAST(s.session_start AS DATE) AS day,
         r.reading_time < s.session_start AS early,
         coalesce(s.session_end >= s.session_start
                  AND r.reading_time > s.session_end + INTERVAL 1 HOUR, false) AS late
  FROM r JOIN s ON s.session_id = r.session_id AND s.session_start = r.session_start
)
SELECT connector_id, day, count(*) FILTER (WHERE early) AS early_readings,
       count(*) FILTER (WHERE late) AS late_readings
FROM judged WHERE early OR late
GROUP BY connector_id, day
"""


def unbilled_energy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed sessions with more energy on the meter than on the bill."""
    t = Tables(spark, source_dir)
    return A.unbilled_energy(t.raw("charging_sessions"), t.raw("meter_readings"),
                             t.raw("connectors"), t.raw("tariffs"))


UNBILLED_ENERGY_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM charging_sessions WHERE session_status = 'COMPLETED'),
m AS (
  SELECT session_id, session_start, max(cumulative_kwh) AS metered_kwh
  FROM meter_readings GROUP BY session_id, session_start
)
SELECT s.session_id, s.session_start, s.connector_id, s.energy_kwh, m.metered_kwh,
       m.metered_kwh - s.energy_kwh AS missing_kwh,
       CAST(round((m.metered_kwh - s.energy_kwh) * t.price_per_kwh, 2) AS DECIMAL(18,2))
         AS missing_amount
FROM s JOIN m ON m.session_id = s.session_id AND m.session_start = s.session_start
LEFT JOIN connectors c ON c.connector_id = s.connector_id
LEFT JOIN tariffs t ON t.tariff_id = {TARIFF_ID_SQL.format(s="s", c="c")}
WHERE m.metered_kwh > s.energy_kwh
"""
