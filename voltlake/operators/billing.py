"""Tariff assignment, billing, the cost function and the payment review.

Inputs are session rows without repeats (see ``sources.tables.distinct_rows``).
The price list has one row per year and tier, so it is the one table that is
always broadcast; every other join is left to the planner, which broadcasts
a side only when its measured size is below the threshold and otherwise
shuffles both sides, splitting skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.functions.columns import (
    billed_cost,
    billed_payment_status,
    full_name,
    recomputed_cost,
    tariff_id_for,
)
from voltlake.operators.keys import assign_surrogate_keys, highest_id

SESSION_KEY = ["session_id", "session_start"]
REVIEW_THRESHOLD = 75


def price_list(tariffs: DataFrame) -> DataFrame:
    """The columns billing needs, marked for broadcast.

    The price list has one row per year and tier (four tiers a year), so its
    size is fixed by the calendar, not by the volume of sessions; it is the
    only table the jobs broadcast by hint.
    """
    return F.broadcast(tariffs.select("tariff_id", "tariff_name", "price_per_kwh", "session_fee"))


def assign_tariff(sessions: DataFrame, connectors: DataFrame) -> DataFrame:
    """Add ``tariff_id`` from start year, start hour and connector power.

    The night tier wins for starts from 00:00:00 to 05:59:59; otherwise the
    connector's power picks AC (<= 22 kW), DC (<= 150 kW) or ultra. An unknown
    connector leaves the day tiers NULL. Years without a price list keep
    their id, so the foreign-key check can report them.
    """
    power = connectors.select("connector_id", F.col("max_power_kw").alias("_power"))
    return (
        sessions.join(power, "connector_id", "left")
        .withColumn("tariff_id", tariff_id_for(F.col("session_start"), F.col("_power")))
        .drop("_power")
    )


def bill_sessions(sessions_with_tariff: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Add the stored ``total_cost`` and set ``payment_status`` by session status.

    Completed: energy x price + fee, payment as delivered; failed: energy x
    price, waived; started: 0, pending; cancelled: 0, waived. Without a price
    list entry the cost of completed and failed sessions is NULL.
    """
    prices = price_list(tariffs).select("tariff_id", "price_per_kwh", "session_fee")
    status = F.col("session_status")
    return (
        sessions_with_tariff.join(prices, "tariff_id", "left")
        .withColumn(
            "total_cost",
            billed_cost(status, F.col("energy_kwh"), F.col("price_per_kwh"), F.col("session_fee")),
        )
        .withColumn("payment_status", billed_payment_status(status, F.col("payment_status")))
        .drop("price_per_kwh", "session_fee")
    )


def billed_sessions(sessions: DataFrame, connectors: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Sessions with tariff, stored cost and billed payment status."""
    return bill_sessions(assign_tariff(sessions, connectors), tariffs)


def cost_basis(sessions: DataFrame, connectors: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Per session key: the cost the cost function computes, when a tariff exists.

    Sessions whose assigned tariff is missing from the price list are left
    out, so their keys get the "no such session" result.
    """
    prices = price_list(tariffs).select("tariff_id", "price_per_kwh", "session_fee")
    priced = assign_tariff(sessions, connectors).join(prices, "tariff_id", "inner")
    return priced.groupBy(*SESSION_KEY).agg(
        F.when(F.max((F.col("session_status") == "CANCELLED").cast("int")) == 1, F.lit(0))
        .otherwise(
            F.round(
                F.sum(recomputed_cost(F.col("session_status"), F.col("energy_kwh"),
                                      F.col("price_per_kwh"), F.col("session_fee"))),
                2,
            )
        )
        .cast("decimal(18,2)")
        .alias("_cost")
    )


def session_cost(keys: DataFrame, basis: DataFrame) -> DataFrame:
    """Cost of each key row: -1 for a NULL key part, -2 for an unknown key.

    ``keys`` holds ``session_id`` and ``session_start`` plus any other
    columns, which are kept; ``basis`` comes from :func:`cost_basis`.
    """
    joined = keys.join(basis, SESSION_KEY, "left")
    cost = (
        F.when(F.col("session_id").isNull() | F.col("session_start").isNull(), F.lit(-1))
        .when(F.col("_cost").isNull(), F.lit(-2))
        .otherwise(F.col("_cost"))
        .cast("decimal(18,2)")
    )
    return joined.withColumn("cost", cost).drop("_cost")


def unpaid_sessions(billed: DataFrame, customers: DataFrame, min_amount,
                    ordered: bool = True) -> DataFrame:
    """Completed sessions pending payment costing at least ``min_amount``.

    Repeated ``customers`` rows count once. A NULL ``min_amount`` or
    cost never qualifies. With ``ordered`` the rows come dearest first, ties
    by key; later steps that only join or count pass ``ordered=False`` to
    skip the global sort.
    """
    minimum = min_amount if isinstance(min_amount, Column) else F.lit(min_amount)
    due = billed.where(
        (F.col("session_status") == "COMPLETED")
        & (F.col("payment_status") == "PENDING")
        & (F.col("total_cost") >= minimum)
    ).select(*SESSION_KEY, "customer_id", "total_cost")
    names = customers.select("customer_id", "first_name", "last_name").distinct()
    rows = due.join(names, "customer_id", "inner").select(
        *SESSION_KEY, "total_cost", "first_name", "last_name"
    )
    return rows.orderBy(F.desc("total_cost"), "session_id", "session_start") if ordered else rows


def payment_review_audit(unpaid: DataFrame, audit: DataFrame, now: Column, user: Column) -> DataFrame:
    """Audit rows for unpaid sessions costing 75 or more, PENDING to OVERDUE.

    New log ids continue after the highest one in ``audit``, dearest first,
    ties by session key.
    """
    escalated = unpaid.where(F.col("total_cost") >= REVIEW_THRESHOLD)
    rows = assign_surrogate_keys(
        escalated,
        [F.desc("total_cost"), F.col("session_id"), F.col("session_start")],
        start_after=highest_id(audit, "log_id"),
        id_col="log_id",
    )
    return rows.select(
        "log_id",
        *SESSION_KEY,
        F.lit("PAYMENT_REVIEW").alias("action_type"),
        F.lit("PENDING").alias("old_status"),
        F.lit("OVERDUE").alias("new_status"),
        now.cast("timestamp_ntz").alias("changed_at"),
        user.cast("string").alias("changed_by"),
        F.concat(F.lit("Reviewed session for customer "),
                 full_name(F.col("first_name"), F.col("last_name"))).alias("details"),
    )


def escalate_overdue(billed: DataFrame, unpaid: DataFrame) -> DataFrame:
    """Set ``payment_status`` to OVERDUE for unpaid sessions costing 75 or more."""
    hit = (
        unpaid.where(F.col("total_cost") >= REVIEW_THRESHOLD)
        .select(*SESSION_KEY, F.lit(True).alias("_escalate"))
    )
    return (
        billed.join(hit, SESSION_KEY, "left")
        .withColumn(
            "payment_status",
            F.when(F.col("_escalate"), F.lit("OVERDUE")).otherwise(F.col("payment_status")),
        )
        .drop("_escalate")
    )


def purge_payment_reviews(audit: DataFrame, billed: DataFrame) -> DataFrame:
    """Drop PAYMENT_REVIEW rows whose ``session_id`` has a session pending payment.

    The match is on ``session_id`` alone; rows with a NULL id survive. The
    anti join needs no de-duplicated right side.
    """
    pending = billed.where(F.col("payment_status") == "PENDING").select(
        F.col("session_id").alias("_pending_id")
    )
    cond = (F.col("action_type") == "PAYMENT_REVIEW") & (F.col("session_id") == F.col("_pending_id"))
    return audit.join(pending, cond, "left_anti")


def cost_rule_mismatches(billed: DataFrame, basis: DataFrame) -> DataFrame:
    """Sessions whose stored cost differs from the recomputed one (NULL-safe)."""
    costed = session_cost(billed, basis)
    return costed.where(~F.col("total_cost").eqNullSafe(F.col("cost"))).select(
        *SESSION_KEY,
        "session_status",
        F.col("total_cost").alias("billed_cost"),
        F.col("cost").alias("recomputed_cost"),
    )
