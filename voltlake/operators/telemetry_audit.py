"""Checks of meter readings against the sessions they belong to.

A session is known by its id and start together. The session columns are
de-duplicated on all that is selected, not on the key, so that adaptive
execution can still split the join where one session holds many readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.functions.columns import add_seconds
from voltlake.operators.billing import SESSION_KEY, assign_tariff


def late_readings(readings: DataFrame, sessions: DataFrame, grace_hours: float = 1) -> DataFrame:
    """Early and late readings per connector and start day of the session.

    A reading is early before its session's start, and late more than
    ``grace_hours`` after its end. Sessions without an end, or with one before
    their start, have no late readings. ``readings`` must hold each reading once.
    """
    spans = sessions.select(*SESSION_KEY, "session_end", "connector_id").distinct()
    time, start, end = F.col("reading_time"), F.col("session_start"), F.col("session_end")
    limit = add_seconds(end, F.lit(round(grace_hours * 3600)))
    early = time < start
    late = ~early & (end >= start) & (time > limit)
    return (
        readings.select(*SESSION_KEY, "reading_time").join(spans, SESSION_KEY)
        .where(early | late)
        .groupBy("connector_id", F.to_date(start).alias("day"))
        .agg(F.count_if(early).alias("early_readings"), F.count_if(late).alias("late_readings"))
    )


def unbilled_energy(sessions: DataFrame, readings: DataFrame, connectors: DataFrame,
                    tariffs: DataFrame) -> DataFrame:
    """Completed sessions whose meter counted more than was billed, and what the difference costs.

    Readings are reduced to one highest count per session before they meet the
    sessions. Without a price for the session's tariff the amount is NULL.
    """
    metered = readings.groupBy(*SESSION_KEY).agg(F.max("cumulative_kwh").alias("metered_kwh"))
    completed = sessions.where(F.col("session_status") == "COMPLETED").select(
        *SESSION_KEY, "connector_id", "energy_kwh").distinct()
    short = completed.join(metered, SESSION_KEY).where(F.col("metered_kwh") > F.col("energy_kwh"))
    missing = (F.col("metered_kwh") - F.col("energy_kwh")).cast("decimal(11,3)")
    return (
        assign_tariff(short, connectors).withColumn("missing_kwh", missing)
        .join(tariffs.select("tariff_id", "price_per_kwh"), "tariff_id", "left")
        .select(
            *SESSION_KEY, "connector_id", "energy_kwh", "metered_kwh", "missing_kwh",
            F.round(F.col("missing_kwh") * F.col("price_per_kwh"), 2).cast("decimal(18,2)")
            .alias("missing_amount"),
        )
    )
