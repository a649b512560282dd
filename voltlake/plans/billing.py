"""Billing jobs over a folder of raw tables: tariffs, costs and the payment review reports.

The ``*_SQL`` constants state each result in plain SQL over views named
after the tables, for comparison in tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.operators import billing as B
from voltlake.operators.rows import run_now, run_user
from voltlake.sources.tables import Tables

SESSION_KEY = B.SESSION_KEY


def _billed(t: Tables) -> DataFrame:
    return B.billed_sessions(t.distinct("charging_sessions"), t.raw("connectors"),
                             t.raw("tariffs"))


def assign_tariff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tariff id of every distinct session from start year, hour and connector power."""
    t = Tables(spark, source_dir)
    return B.assign_tariff(t.distinct("charging_sessions"), t.raw("connectors")).select(
        *SESSION_KEY, "tariff_id"
    )


# Distinct sessions with their assigned tariff id, as SQL.
_TARIFFED_SQL = """
WITH s AS (SELECT DISTINCT * FROM charging_sessions),
ts AS (
  SELECT s.*, CAST((year(s.session_start) - 2024) * 4 + CASE WHEN hour(s.session_start) <= 5 THEN 4
         WHEN c.max_power_kw <= 22 THEN 1 WHEN c.max_power_kw <= 150 THEN 2
         WHEN c.max_power_kw > 150 THEN 3 END AS BIGINT) AS tariff_id
  FROM s LEFT JOIN connectors c ON c.connector_id = s.connector_id
),
b AS (
  SELECT ts.session_id, ts.session_start, ts.customer_id, ts.vehicle_id, ts.connector_id,
         ts.session_end, ts.session_status, ts.energy_kwh, ts.tariff_id,
         CAST(CASE ts.session_status
           WHEN 'COMPLETED' THEN round(ts.energy_kwh * t.price_per_kwh + t.session_fee, 2)
           WHEN 'FAILED' THEN round(ts.energy_kwh * t.price_per_kwh, 2)
           WHEN 'STARTED' THEN 0 WHEN 'CANCELLED' THEN 0 END AS DECIMAL(10,2)) AS total_cost,
         CASE ts.session_status WHEN 'FAILED' THEN 'WAIVED' WHEN 'STARTED' THEN 'PENDING'
           WHEN 'CANCELLED' THEN 'WAIVED' ELSE ts.payment_status END AS payment_status
  FROM ts LEFT JOIN tariffs t ON t.tariff_id = ts.tariff_id
),
basis AS (
  SELECT ts.session_id, ts.session_start,
         CAST(CASE WHEN max(CASE WHEN ts.session_status = 'CANCELLED' THEN 1 ELSE 0 END) = 1 THEN 0
              ELSE round(sum(CASE WHEN ts.energy_kwh > 0
                   THEN ts.energy_kwh * t.price_per_kwh + t.session_fee ELSE t.session_fee END), 2)
              END AS DECIMAL(18,2)) AS cost
  FROM ts JOIN tariffs t ON t.tariff_id = ts.tariff_id
  GROUP BY ts.session_id, ts.session_start
),
unpaid AS (
  SELECT b.session_id, b.session_start, b.total_cost, cu.first_name, cu.last_name
  FROM b JOIN (SELECT DISTINCT * FROM customers) cu ON cu.customer_id = b.customer_id
  WHERE b.session_status = 'COMPLETED' AND b.payment_status = 'PENDING' AND b.total_cost >= 20
)
"""

ASSIGN_TARIFF_SQL = _TARIFFED_SQL + "SELECT session_id, session_start, tariff_id FROM ts"


def bill_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored cost and billed payment status of every distinct session."""
    return _billed(Tables(spark, source_dir)).select(
        *SESSION_KEY, "session_status", "tariff_id", "total_cost", "payment_status"
    )


BILL_SESSIONS_SQL = _TARIFFED_SQL + """
SELECT session_id, session_start, session_status, tariff_id, total_cost, payment_status FROM b
"""


def session_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cost function applied to the session key of every audit row."""
    t = Tables(spark, source_dir)
    basis = B.cost_basis(t.distinct("charging_sessions"), t.raw("connectors"), t.raw("tariffs"))
    keys = t.raw("session_audit_log").select("log_id", *SESSION_KEY)
    return B.session_cost(keys, basis).select("log_id", *SESSION_KEY, "cost")


SESSION_COST_SQL = _TARIFFED_SQL + """
SELECT a.log_id, a.session_id, a.session_start,
       CAST(CASE WHEN a.session_id IS NULL OR a.session_start IS NULL THEN -1
            WHEN basis.cost IS NULL THEN -2 ELSE basis.cost END AS DECIMAL(18,2)) AS cost
FROM session_audit_log a
LEFT JOIN basis ON basis.session_id = a.session_id AND basis.session_start = a.session_start
"""

COST_FUNCTION_NAME = "session_cost"
COST_BASIS_VIEW = "session_cost_basis"


def register_cost_function(spark: SparkSession, source_dir: str,
                           name: str = COST_FUNCTION_NAME) -> str:
    """Register ``name(session_id, session_start)`` as a SQL function of the cost rule.

    The body is a correlated scalar subquery over a per-key cost view;
    Catalyst rewrites it into one aggregate and one join, so calling it in a
    select list over any table costs a join, not a lookup per row.
    """
    t = Tables(spark, source_dir)
    basis = B.cost_basis(t.distinct("charging_sessions"), t.raw("connectors"), t.raw("tariffs"))
    basis.createOrReplaceTempView(COST_BASIS_VIEW)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(p_id BIGINT, p_start TIMESTAMP_NTZ)
        RETURNS DECIMAL(18,2)
        RETURN CASE WHEN p_id IS NULL OR p_start IS NULL THEN CAST(-1 AS DECIMAL(18,2))
               ELSE coalesce(
                 (SELECT max(b._cost) FROM {COST_BASIS_VIEW} b
                  WHERE b.session_id = p_id AND b.session_start = p_start),
                 CAST(-2 AS DECIMAL(18,2))) END
    """)
    return name


def session_cost_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    """The registered SQL cost function selected over every distinct session key."""
    name = register_cost_function(spark, source_dir)
    Tables(spark, source_dir).raw("charging_sessions").createOrReplaceTempView(
        "voltlake_session_keys_source"
    )
    return spark.sql(f"""
        SELECT session_id, session_start, {name}(session_id, session_start) AS cost
        FROM (SELECT DISTINCT session_id, session_start FROM voltlake_session_keys_source)
    """)


SESSION_COST_SQL_SQL = _TARIFFED_SQL + """
SELECT k.session_id, k.session_start,
       CAST(CASE WHEN k.session_id IS NULL OR k.session_start IS NULL THEN -1
            WHEN basis.cost IS NULL THEN -2 ELSE basis.cost END AS DECIMAL(18,2)) AS cost
FROM (SELECT DISTINCT session_id, session_start FROM charging_sessions) k
LEFT JOIN basis ON basis.session_id = k.session_id AND basis.session_start = k.session_start
"""


def unpaid_sessions(spark: SparkSession, source_dir: str, min_amount=20) -> DataFrame:
    """Completed sessions pending payment at ``min_amount`` or more, dearest first."""
    t = Tables(spark, source_dir)
    return B.unpaid_sessions(_billed(t), t.raw("customers"), min_amount)


UNPAID_SESSIONS_SQL = _TARIFFED_SQL + """
SELECT * FROM unpaid ORDER BY total_cost DESC, session_id, session_start
"""


def reviewed_session_count(spark: SparkSession, source_dir: str, min_amount=20) -> DataFrame:
    """Number of sessions the payment review looks at, escalated or not."""
    t = Tables(spark, source_dir)
    unpaid = B.unpaid_sessions(_billed(t), t.raw("customers"), min_amount, ordered=False)
    return unpaid.agg(F.count(F.lit(1)).alias("reviewed"))


REVIEWED_SESSION_COUNT_SQL = _TARIFFED_SQL + "SELECT count(*) AS reviewed FROM unpaid"


def cost_rule_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions whose stored cost differs from the recomputed cost."""
    t = Tables(spark, source_dir)
    basis = B.cost_basis(t.distinct("charging_sessions"), t.raw("connectors"), t.raw("tariffs"))
    return B.cost_rule_mismatches(_billed(t), basis)


COST_RULE_MISMATCHES_SQL = _TARIFFED_SQL + """
SELECT b.session_id, b.session_start, b.session_status, b.total_cost AS billed_cost,
       CAST(coalesce(basis.cost, -2) AS DECIMAL(18,2)) AS recomputed_cost
FROM b LEFT JOIN basis ON basis.session_id = b.session_id AND basis.session_start = b.session_start
WHERE b.total_cost IS DISTINCT FROM CAST(coalesce(basis.cost, -2) AS DECIMAL(18,2))
"""


def purge_payment_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """The audit log without review rows of sessions still pending payment."""
    t = Tables(spark, source_dir)
    return B.purge_payment_reviews(t.raw("session_audit_log"), _billed(t))


PURGE_PAYMENT_REVIEWS_SQL = _TARIFFED_SQL + """
SELECT * FROM session_audit_log a
WHERE NOT (a.action_type = 'PAYMENT_REVIEW' AND a.session_id IS NOT NULL
           AND a.session_id IN (SELECT session_id FROM b WHERE payment_status = 'PENDING'))
"""


def payment_review_audit(spark: SparkSession, source_dir: str, min_amount=20,
                         now=None, user=None) -> DataFrame:
    """Audit rows the payment review writes for sessions it escalates."""
    t = Tables(spark, source_dir)
    unpaid = B.unpaid_sessions(_billed(t), t.raw("customers"), min_amount, ordered=False)
    return B.payment_review_audit(unpaid, t.raw("session_audit_log"), run_now(now), run_user(user))


def escalate_overdue(spark: SparkSession, source_dir: str, min_amount=20) -> DataFrame:
    """Billed payment status with escalated sessions set to OVERDUE."""
    t = Tables(spark, source_dir)
    billed = _billed(t)
    unpaid = B.unpaid_sessions(billed, t.raw("customers"), min_amount, ordered=False)
    return B.escalate_overdue(billed, unpaid).select(*SESSION_KEY, "payment_status")


ESCALATE_OVERDUE_SQL = _TARIFFED_SQL + """
SELECT b.session_id, b.session_start,
       CASE WHEN u.session_id IS NOT NULL THEN 'OVERDUE' ELSE b.payment_status END AS payment_status
FROM b LEFT JOIN (SELECT * FROM unpaid WHERE total_cost >= 75) u
  ON u.session_id = b.session_id AND u.session_start = b.session_start
"""


def payment_review_audit_sql(now: str, user: str) -> str:
    """SQL of the review's audit rows for a fixed clock and user."""
    return _TARIFFED_SQL + f"""
SELECT CAST(coalesce((SELECT max(log_id) FROM session_audit_log), 0)
            + row_number() OVER (ORDER BY total_cost DESC, session_id, session_start) AS BIGINT)
         AS log_id,
       session_id, session_start, 'PAYMENT_REVIEW' AS action_type, 'PENDING' AS old_status,
       'OVERDUE' AS new_status, TIMESTAMP '{now}' AS changed_at, '{user}' AS changed_by,
       'Reviewed session for customer ' || coalesce(first_name, '') || ' '
         || coalesce(last_name, '') AS details
FROM unpaid WHERE total_cost >= 75
"""
