"""Jobs on time spans: double bookings and connectors out of service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltlake.functions.columns import ts_literal
from voltlake.operators import spans
from voltlake.sources.tables import Tables


def session_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Double bookings: sessions that share time with another one on the same connector."""
    return spans.session_overlaps(Tables(spark, source_dir).distinct("charging_sessions"))


def connector_downtime(spark: SparkSession, source_dir: str, start: str = "2024-01-01 00:00:00",
                       end: str = "2027-01-01 00:00:00") -> DataFrame:
    """How often and how long each connector was out of service, overlapping tickets counted once."""
    t = Tables(spark, source_dir)
    return spans.connector_downtime(t.raw("connectors"), t.raw("maintenance_tickets"), ts_literal(start), ts_literal(end))


# The same results in plain SQL. Overlaps are counted from all pairs there, groups by recursion over islands.
SESSION_OVERLAPS_SQL = """
WITH s AS (
  SELECT DISTINCT session_id, session_start, session_end, connector_id FROM charging_sessions
  WHERE session_end > session_start
),
o AS (
  SELECT s.*, max(session_end) OVER (PARTITION BY connector_id ORDER BY session_start, session_end, session_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_end
  FROM s
),
g AS (
  SELECT o.*, max(CASE WHEN earlier_end IS NULL OR earlier_end <= session_start THEN session_start END)
    OVER (PARTITION BY connector_id ORDER BY session_start, session_end, session_id
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS group_start
  FROM o
)
SELECT g.session_id, g.session_start, g.session_end, g.connector_id, count(*) AS overlaps, g.group_start
FROM g JOIN s AS other ON other.connector_id = g.connector_id
  AND other.session_start < g.session_end AND g.session_start < other.session_end
  AND (other.session_id <> g.session_id OR other.session_start <> g.session_start)
GROUP BY ALL
"""

CONNECTOR_DOWNTIME_SQL = """
WITH t AS (
  SELECT connector_id, greatest(reported_at, TIMESTAMP '2024-01-01') AS a,
         least(CASE WHEN ticket_status IN ('OPEN', 'IN_PROGRESS') THEN TIMESTAMP '2027-01-01' ELSE resolved_at END,
               TIMESTAMP '2027-01-01') AS b
  FROM maintenance_tickets
  WHERE ticket_status IN ('OPEN', 'IN_PROGRESS')
     OR (ticket_status IN ('RESOLVED', 'CLOSED') AND resolved_at > reported_at)
),
o AS (
  SELECT *, max(b) OVER (PARTITION BY connector_id ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
  FROM t WHERE b > a
),
g AS (
  SELECT *, count(*) FILTER (earlier IS NULL OR earlier < a) OVER (PARTITION BY connector_id ORDER BY a, b
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS number
  FROM o
),
outages AS (SELECT connector_id, number, epoch_us(max(b)) - epoch_us(min(a)) AS length FROM g GROUP BY ALL),
d AS (SELECT connector_id, count(*) AS n, sum(length) AS total, max(length) AS longest FROM outages GROUP BY ALL)
SELECT c.connector_id, c.station_id, coalesce(n, 0) AS outages, CAST(coalesce(total, 0) // 1000000 AS BIGINT) AS down_seconds,
       CAST(coalesce(longest, 0) // 1000000 AS BIGINT) AS longest_seconds
FROM connectors c LEFT JOIN d ON d.connector_id = c.connector_id
"""
