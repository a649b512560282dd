"""Time spans on the same connector: which overlap, and what they cover together.

Spans are swept in time order as two events each, an opening and a closing.
The number open at an event, and the opening at which the number last rose
from none, follow from running totals. Time is cut into slices, each the work of one
group: running totals are taken within a slice, and only one row per connector
and slice is needed to carry them over. So the sessions of a very busy connector
are shared out over many tasks, and no pair of spans is ever formed.

A span reaches from ``span_start`` up to, not including, ``span_end``, which must lie after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_DAYS = 7
KEY = "connector_id"


def _carry(events: DataFrame, totals: dict[str, Column], total) -> DataFrame:
    """For each connector and slice, ``total`` of the ``totals`` over the slices before it."""
    earlier = Window.partitionBy(KEY).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    per_slice = events.groupBy(KEY, "slice").agg(*[total(value).alias(name) for name, value in totals.items()])
    return per_slice.select(KEY, "slice", *[total(F.col(name)).over(earlier).alias(f"earlier_{name}") for name in totals])


def sweep(spans: DataFrame, touching: bool) -> DataFrame:
    """Both events of every span: its columns, ``opens``, ``opened``, ``closed`` and ``group_start``.

    ``opened`` and ``closed`` count the openings and closings on the connector
    before the event. ``group_start`` is the start of the spans that hang together there;
    those that only touch do so if ``touching``.
    """
    events = spans.withColumn("event", F.explode(F.array(
        F.struct(F.col("span_start").alias("at"), F.lit(1).alias("opens")),
        F.struct(F.col("span_end").alias("at"), F.lit(0).alias("opens")),
    ))).select("*", "event.*").drop("event")
    events = events.withColumn("slice", F.floor(F.unix_date(F.col("at").cast("date")) / SLICE_DAYS))
    order = ["at", F.desc("opens") if touching else F.asc("opens")]
    until = Window.partitionBy(KEY, "slice").orderBy(*order)
    before = until.rowsBetween(Window.unboundedPreceding, -1)
    # Events at the same time have no order of their own, so all of them count.
    so_far = until.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    opens = F.col("opens").cast("long")
    zero = F.lit(0).cast("long")
    counted = events.join(_carry(events, {"opened": opens, "closed": 1 - opens}, F.sum), [KEY, "slice"]).select(
        *events.columns,
        (F.coalesce(F.sum(opens).over(before), zero) + F.coalesce("earlier_opened", zero)).alias("opened"),
        (F.coalesce(F.sum(1 - opens).over(before), zero) + F.coalesce("earlier_closed", zero)).alias("closed"),
    )
    first = F.when((F.col("opens") == 1) & (F.col("opened") == F.col("closed")), F.col("at"))
    return counted.join(_carry(counted, {"first": first}, F.max), [KEY, "slice"]).select(
        *spans.columns, "opens", "opened", "closed",
        F.coalesce(F.max(first).over(so_far), "earlier_first").alias("group_start"),
    )


def session_overlaps(sessions: DataFrame) -> DataFrame:
    """Sessions that share time with others on their connector, and with how many.

    ``sessions`` holds each session once. Those without an end after their start
    have no span. A session overlaps those that start before it ends, but for those that
    end before it starts.
    """
    spans = sessions.select(
        "session_id", KEY, F.col("session_start").alias("span_start"), F.col("session_end").alias("span_end")
    ).where("span_end > span_start")
    others = F.sum(F.when(F.col("opens") == 1, -F.col("closed")).otherwise(F.col("opened"))) - 1
    found = sweep(spans, touching=False).groupBy("session_id", "span_start").agg(
        F.first("span_end").alias("session_end"), F.first(KEY).alias(KEY), others.alias("overlaps"),
        F.min("group_start").alias("group_start"),
    )
    return found.where("overlaps > 0").select(
        "session_id", F.col("span_start").alias("session_start"), "session_end", KEY, "overlaps", "group_start"
    )


def whole_seconds(interval: Column) -> Column:
    """A day-time interval in seconds, without the rest."""
    part = lambda name: F.extract(F.lit(name), interval)
    return (
        part("DAY").cast("long") * 86400 + part("HOUR").cast("long") * 3600
        + part("MINUTE").cast("long") * 60 + F.floor(part("SECOND"))
    ).cast("long")


def outages(tickets: DataFrame, start: Column, end: Column) -> DataFrame:
    """``connector_id``, ``outage_start`` and ``outage_end`` for all time in the period that tickets cover.

    An open ticket lasts until the end of the period, a resolved one until it was
    resolved. Tickets that overlap or touch are one outage.
    """
    resolved = F.when(F.col("ticket_status").isin("OPEN", "IN_PROGRESS"), end).when(
        F.col("ticket_status").isin("RESOLVED", "CLOSED") & (F.col("resolved_at") > F.col("reported_at")), F.col("resolved_at")
    )
    spans = tickets.select(
        KEY, F.greatest("reported_at", start).alias("span_start"), F.least(resolved, end).alias("span_end"), resolved.alias("known")
    ).where("known IS NOT NULL AND span_end > span_start").drop("known")
    return sweep(spans, touching=True).where("opens = 1").groupBy(KEY, F.col("group_start").alias("outage_start")).agg(
        F.max("span_end").alias("outage_end")
    )


def connector_downtime(connectors: DataFrame, tickets: DataFrame, start: Column, end: Column) -> DataFrame:
    """Number, total and longest length of each connector's outages in the period, 0 where there are none."""
    length = F.col("outage_end") - F.col("outage_start")
    down = outages(tickets, start, end).groupBy(KEY).agg(
        F.count(F.lit(1)).alias("outages"), whole_seconds(F.sum(length)).alias("down_seconds"),
        whole_seconds(F.max(length)).alias("longest_seconds"),
    )
    none = F.lit(0).cast("long")
    return connectors.select(KEY, "station_id").join(down, KEY, "left").select(
        KEY, "station_id", *[F.coalesce(c, none).alias(c) for c in ("outages", "down_seconds", "longest_seconds")]
    )
