"""Session detail, telemetry and utilization reports.

Inputs are de-duplicated tables unless a docstring says otherwise. Joins
that only test existence are semi joins, which need no de-duplicated right
side and carry no columns across the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.functions.columns import billed_cost, full_name, tariff_id_for, ts_literal
from voltlake.operators.billing import price_list

SESSION_KEY = ["session_id", "session_start"]
SESSION_COLUMNS = [
    "session_id", "session_start", "customer_id", "vehicle_id", "connector_id",
    "session_end", "session_status", "payment_status", "energy_kwh",
]


def period_filter(status: str | None, start: str | None, end: str | None) -> Column:
    """``session_status = status`` and ``start <= session_start < end``."""
    cond = F.lit(True)
    if status is not None:
        cond = cond & (F.col("session_status") == status)
    if start is not None:
        cond = cond & (F.col("session_start") >= ts_literal(start))
    if end is not None:
        cond = cond & (F.col("session_start") < ts_literal(end))
    return cond


def lookup_filter(session_id: int, session_start: str) -> Column:
    return (F.col("session_id") == F.lit(session_id).cast("long")) & (
        F.col("session_start") == ts_literal(session_start)
    )


def completed_session_details(
    sessions: DataFrame,
    customers: DataFrame,
    vehicles: DataFrame,
    connectors: DataFrame,
    stations: DataFrame,
    tariffs: DataFrame,
) -> DataFrame:
    """Completed sessions joined to customer, vehicle, connector, station and tariff.

    ``sessions`` is already restricted to the wanted status and period. A
    session missing any parent drops out. The tariff comes from the start
    time and the joined connector's power, so no separate tariff pass runs.
    """
    conn = connectors.select("connector_id", "station_id", "connector_label", "max_power_kw")
    stat = stations.select("station_id", "station_name", F.col("city").alias("station_city"))
    # Repeats are copies. Removing them by whole rows leaves the joins a shuffle
    # of their own, so that a hot customer can be split.
    cust = customers.select("customer_id", "first_name", "last_name").distinct()
    veh = vehicles.select("vehicle_id", "plate_number", "brand", "model_name").distinct()
    rows = (
        sessions.join(conn, "connector_id", "inner")
        .withColumn("tariff_id", tariff_id_for(F.col("session_start"), F.col("max_power_kw")))
        .join(price_list(tariffs), "tariff_id", "inner")
        .join(stat, "station_id", "inner")
        .join(veh, "vehicle_id", "inner")
        .join(cust, "customer_id", "inner")
    )
    return rows.select(
        "session_id", "session_start", "session_end", "session_status", "payment_status",
        "energy_kwh",
        billed_cost(F.col("session_status"), F.col("energy_kwh"), F.col("price_per_kwh"),
                    F.col("session_fee")).alias("total_cost"),
        "customer_id",
        full_name(F.col("first_name"), F.col("last_name")).alias("customer_name"),
        "vehicle_id", "plate_number", "brand", "model_name",
        "connector_id", "connector_label", "station_id", "station_name", "station_city",
        "tariff_name", "price_per_kwh",
    )


def session_dimension_keys(
    sessions: DataFrame,
    customers: DataFrame,
    vehicles: DataFrame,
    connectors: DataFrame,
    stations: DataFrame,
    tariffs: DataFrame,
) -> DataFrame:
    """Keys of the session detail join: customer, vehicle, connector, station, tariff.

    Only the connector contributes columns; every other parent is an
    existence test, so those joins are semi joins over raw parent keys.
    """
    conn = connectors.select("connector_id", "station_id", "max_power_kw")
    rows = (
        sessions.select(*SESSION_KEY, "customer_id", "vehicle_id", "connector_id")
        .join(conn, "connector_id", "inner")
        .withColumn("tariff_id", tariff_id_for(F.col("session_start"), F.col("max_power_kw")))
        .join(price_list(tariffs).select("tariff_id"), "tariff_id", "left_semi")
        .join(stations.select("station_id"), "station_id", "left_semi")
        .join(vehicles.select("vehicle_id"), "vehicle_id", "left_semi")
        .join(customers.select("customer_id"), "customer_id", "left_semi")
    )
    return rows.select(*SESSION_KEY, "customer_id", "vehicle_id", "connector_id",
                       "station_id", "tariff_id")


def failed_session_telemetry(failed_sessions: DataFrame, readings: DataFrame) -> DataFrame:
    """Readings whose exact session key belongs to one of ``failed_sessions``."""
    keys = failed_sessions.select(*SESSION_KEY)
    return readings.join(keys, SESSION_KEY, "left_semi").select(
        *SESSION_KEY, "reading_time", "connector_power_kw"
    )


def above_average(completed: DataFrame) -> DataFrame:
    """Completed sessions whose energy is strictly above the mean of all of them.

    The mean is compared exactly as ``energy * count > sum``. Sum and count
    are scalar subqueries over the same aggregate, which Spark computes once
    and hands to every task as a constant.
    """
    totals = completed.agg(
        F.sum("energy_kwh").alias("_sum"), F.count(F.lit(1)).alias("_n")
    )
    total = totals.select("_sum").scalar()
    count = totals.select(F.col("_n").cast("decimal(20,0)")).scalar()
    return completed.where(F.col("energy_kwh") * count > total)


def session_telemetry_stats(readings: DataFrame) -> DataFrame:
    """Per session key in the readings: mean non-NULL power and last reading time.

    Partial aggregation before the shuffle keeps a session with a large
    share of all readings to one row per input partition.
    """
    return readings.groupBy(*SESSION_KEY).agg(
        (F.sum("connector_power_kw").cast("double") / F.count("connector_power_kw"))
        .alias("avg_power_kw"),
        F.max("reading_time").alias("last_reading_time"),
    )


def _session_power(readings: DataFrame) -> DataFrame:
    """Per session key: mean power in units of 1e-15 kW, rounded half up, and last time.

    Whole-number units and exact integer division keep the later mean of
    means exact, so ties round the same way in every engine.
    """
    mean_femto = F.expr(
        "CASE WHEN _n > 0 THEN CAST((CASE WHEN _cents >= 0 THEN _cents * 20000000000000 + _n"
        " ELSE _cents * 20000000000000 - _n END) div (_n * 2) AS DECIMAL(38,0)) END"
    )
    return readings.groupBy(*SESSION_KEY).agg(
        F.sum(F.col("connector_power_kw") * 100).cast("decimal(38,0)").alias("_cents"),
        F.count("connector_power_kw").cast("decimal(38,0)").alias("_n"),
        F.max("reading_time").alias("_last"),
    ).select(*SESSION_KEY, mean_femto.alias("_mean_femto"), "_last")


def counted_sessions(completed: DataFrame, readings: DataFrame, connectors: DataFrame,
                     stations: DataFrame, with_telemetry: bool) -> DataFrame:
    """Above-average completed sessions with a reading, a connector and its station."""
    above = above_average(completed).select(*SESSION_KEY, "connector_id", "energy_kwh")
    if with_telemetry:
        above = above.join(_session_power(readings), SESSION_KEY, "inner")
    else:
        above = above.join(readings.select(*SESSION_KEY).distinct(), SESSION_KEY, "left_semi")
    conn = connectors.select("connector_id", "station_id", "connector_label")
    return above.join(conn, "connector_id", "inner").join(
        stations.select("station_id", "station_name"), "station_id", "inner"
    )


def connector_utilization_totals(completed: DataFrame, readings: DataFrame,
                                 connectors: DataFrame, stations: DataFrame,
                                 min_sessions: int = 25) -> DataFrame:
    counted = counted_sessions(completed, readings, connectors, stations, with_telemetry=False)
    return (
        counted.groupBy("station_id", "connector_id")
        .agg(F.count(F.lit(1)).alias("completed_sessions"),
             F.sum("energy_kwh").cast("decimal(20,3)").alias("total_energy_kwh"))
        .where(F.col("completed_sessions") >= min_sessions)
    )


def high_utilization_connectors(completed: DataFrame, readings: DataFrame,
                                connectors: DataFrame, stations: DataFrame,
                                min_sessions: int = 25) -> DataFrame:
    """Connectors with at least ``min_sessions`` counted above-average sessions.

    ``avg_power_kw`` is the unweighted mean of the per-session mean powers,
    rounded half up to cents once at the end; a session whose powers are all
    NULL counts but adds nothing to it.
    """
    counted = counted_sessions(completed, readings, connectors, stations, with_telemetry=True)
    agg = counted.groupBy("station_id", "station_name", "connector_id", "connector_label").agg(
        F.count(F.lit(1)).alias("completed_sessions"),
        F.sum("energy_kwh").cast("decimal(20,3)").alias("total_energy_kwh"),
        F.sum("_mean_femto").alias("_sum_femto"),
        F.count("_mean_femto").cast("decimal(38,0)").alias("_n_power"),
        F.max("_last").alias("last_reading_time"),
    )
    # The mean of means to nine places, which takes up what rounding the session means left over.
    avg_nano = F.expr(
        "CASE WHEN _n_power > 0 THEN CAST((CASE WHEN _sum_femto >= 0"
        " THEN _sum_femto * 2 + _n_power * 1000000 ELSE _sum_femto * 2 - _n_power * 1000000 END)"
        " div (_n_power * 2000000) AS DECIMAL(28,0)) END"
    )
    return agg.where(F.col("completed_sessions") >= min_sessions).select(
        "station_id", "station_name", "connector_id", "connector_label",
        "completed_sessions", "total_energy_kwh",
        F.round(avg_nano * F.lit("0.000000001").cast("decimal(9,9)"), 2).cast("decimal(12,2)").alias("avg_power_kw"),
        "last_reading_time",
    )


def connector_daily_utilization(completed: DataFrame) -> DataFrame:
    """Per connector and start day: completed sessions, energy and busy seconds.

    ``completed`` holds each completed session once. A session counts on
    the day it starts; a missing or earlier end adds no busy time. The
    grouping aggregates partially in every task, so a busy connector sends
    one row per day and task to the shuffle.
    """
    busy = F.greatest(
        F.coalesce(F.timestamp_diff("SECOND", F.col("session_start"), F.col("session_end")),
                   F.lit(0)),
        F.lit(0),
    )
    return (
        completed.select("connector_id", F.to_date("session_start").alias("usage_date"),
                         "energy_kwh", busy.alias("_busy"))
        .groupBy("connector_id", "usage_date")
        .agg(F.count(F.lit(1)).alias("completed_sessions"),
             F.sum("energy_kwh").cast("decimal(20,3)").alias("total_energy_kwh"),
             F.sum("_busy").cast("long").alias("busy_seconds"))
    )
