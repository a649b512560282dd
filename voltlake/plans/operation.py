"""Running the operator's warehouse from load to changes, and reporting from what it publishes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.plans import jobs
from voltlake.session import new_work_dir
from voltlake.sources.published import PublishedTables

SESSION_KEY = ["session_id", "session_start"]


def operate_warehouse(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Load, payment review and status changes on one warehouse; every session as finally stored.

    Each step works on the tables that the one before has published.
    """
    target = target or new_work_dir(spark, "operation")
    jobs.rebuild_warehouse(spark, source_dir, target=target)
    jobs.review_unpaid_sessions(spark, source_dir, target=target)
    jobs.apply_status_changes(spark, source_dir, target=target)
    return stored_sessions(spark, target)


def stored_sessions(spark: SparkSession, target: str) -> DataFrame:
    """Each published session with its connector's status and its number of audit rows."""
    t = PublishedTables(spark, target)
    audited = t.raw("session_audit_log").groupBy(*SESSION_KEY).agg(F.count(F.lit(1)).alias("audit_rows"))
    return (
        t.raw("charging_sessions")
        .join(t.raw("connectors").select("connector_id", "connector_status"), "connector_id", "left")
        .join(audited, SESSION_KEY, "left")
        .select(*SESSION_KEY, "connector_id", "session_status", "payment_status", "total_cost", "connector_status",
                F.coalesce("audit_rows", F.lit(0)).alias("audit_rows"))
    )


def monthly_station_revenue(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Sessions, energy and billed, paid, outstanding and waived amounts of each station and month.

    Reads the warehouse at ``target``; without one, a new warehouse is loaded first.
    """
    if target is None:
        target = new_work_dir(spark, "revenue")
        jobs.rebuild_warehouse(spark, source_dir, target=target)
    t = PublishedTables(spark, target)
    return station_revenue(t.raw("charging_sessions"), t.raw("connectors"), t.raw("stations"))


def station_revenue(sessions: DataFrame, connectors: DataFrame, stations: DataFrame) -> DataFrame:
    """Revenue by station and start month. Sessions are summed by connector first, so a busy one is no burden."""
    cost, none = F.col("total_cost"), F.lit(0).cast("decimal(10,2)")

    def paid(*states: str):
        return F.sum(F.when(F.col("payment_status").isin(*states), cost).otherwise(none))

    amounts = ["billed_amount", "paid_amount", "outstanding_amount", "waived_amount"]
    by_connector = sessions.groupBy("connector_id", F.trunc("session_start", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("energy_kwh").alias("energy_kwh"), F.sum(cost).alias("billed_amount"),
        paid("PAID").alias("paid_amount"), paid("PENDING", "OVERDUE").alias("outstanding_amount"), paid("WAIVED").alias("waived_amount"),
    )
    by_station = by_connector.join(connectors.select("connector_id", "station_id"), "connector_id").groupBy("station_id", "month").agg(
        F.sum("sessions").alias("sessions"), F.sum("energy_kwh").cast("decimal(20,3)").alias("energy_kwh"),
        *[F.sum(c).cast("decimal(20,2)").alias(c) for c in amounts],
    )
    named = stations.select("station_id", "station_name", "operator_name", "region_name")
    return by_station.join(named, "station_id").select(
        "station_id", "month", "station_name", "operator_name", "region_name", "sessions", "energy_kwh", *amounts
    )
