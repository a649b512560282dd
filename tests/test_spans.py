"""Overlapping sessions and outages against plain searches and expected rows written by hand."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same, duck, sf_dir
from voltlake.operators import spans
from voltlake.plans import availability

DAY = dt.datetime(2025, 3, 1)
SESSIONS = "session_id long, session_start timestamp_ntz, session_end timestamp_ntz, connector_id long"
TICKETS = "ticket_id long, connector_id long, reported_at timestamp_ntz, ticket_status string, resolved_at timestamp_ntz"


def at(hours: float) -> dt.datetime:
    return DAY + dt.timedelta(hours=hours)


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_jobs_equal_sql(spark, name):
    con = duck(sf_dir(name))
    assert_same(availability.session_overlaps(spark, sf_dir(name)), con, availability.SESSION_OVERLAPS_SQL)
    assert_same(availability.connector_downtime(spark, sf_dir(name)), con, availability.CONNECTOR_DOWNTIME_SQL)


def test_overlaps_equal_a_search_of_all_pairs(spark):
    rng = random.Random(1)
    rows = []
    for k in range(500):
        start = rng.randrange(0, 3000)
        # Most on one connector; some without length or end, some over many slices.
        length = rng.choice([0, -5, 1, 3, 3, 8, 400]) if k % 11 else None
        rows.append((k % 450, at(start), None if length is None else at(start + length), 1 if k % 3 else 2))
    rows = list({row[:2]: row for row in rows}.values())
    used = [row for row in rows if row[2] and row[2] > row[1]]
    links = {a: [b for b in used if b != a and b[3] == a[3] and a[1] < b[2] and b[1] < a[2]] for a in used}

    def group(a):
        seen, todo = {a}, [a]
        while todo:
            new = set(links[todo.pop()]) - seen
            seen |= new
            todo += new
        return min(row[1] for row in seen)

    got = spans.session_overlaps(spark.createDataFrame(rows, SESSIONS)).collect()
    assert {tuple(row) for row in got} == {(*a, len(links[a]), group(a)) for a in used if links[a]}
    assert len(got) == sum(1 for a in used if links[a]) and sum(row["overlaps"] for row in got) % 2 == 0


def test_touching_sessions_do_not_overlap_and_equal_ones_do(spark):
    rows = [(1, at(0), at(1), 7), (2, at(1), at(2), 7), (3, at(1), at(2), 7), (4, at(1), at(2), 8)]
    got = spans.session_overlaps(spark.createDataFrame(rows, SESSIONS)).collect()
    assert sorted((r["session_id"], r["overlaps"], r["group_start"]) for r in got) == [(2, 1, at(1)), (3, 1, at(1))]


def test_outages_are_merged_and_cut_to_the_period(spark):
    tickets = [
        (1, 1, at(-5), "CLOSED", at(1)), (2, 1, at(1), "RESOLVED", at(2)),  # touch; cut to 0 to 2 hours
        (3, 1, at(3), "CLOSED", at(4)), (4, 1, at(3.5), "CLOSED", at(3.6)),  # one within the other
        (5, 1, at(9), "OPEN", at(9.5)),  # open until the period ends at 10, whatever its date says
        (6, 2, at(1), "CLOSED", None), (7, 2, at(1), "CLOSED", at(1)), (8, 2, at(1), "open", at(5)),  # don't count
        (9, 2, at(10), "OPEN", None), (10, 2, at(-2), "CLOSED", at(0)),  # outside
        (11, 3, at(2), "IN_PROGRESS", None),
        (12, 4, at(0) + dt.timedelta(milliseconds=600), "CLOSED", at(0) + dt.timedelta(milliseconds=1200)),
        (13, 4, at(1) + dt.timedelta(milliseconds=600), "CLOSED", at(1) + dt.timedelta(milliseconds=1200)),
    ]
    connectors = spark.createDataFrame([(k, 10 * k) for k in range(1, 6)], "connector_id long, station_id long")
    start, end = (F.lit(at(h)).cast("timestamp_ntz") for h in (0, 10))
    got = spans.connector_downtime(connectors, spark.createDataFrame(tickets, TICKETS), start, end).collect()
    hour = 3600
    assert sorted(tuple(row) for row in got) == [
        (1, 10, 3, 4 * hour, 2 * hour), (2, 20, 0, 0, 0), (3, 30, 1, 8 * hour, 8 * hour), (4, 40, 2, 1, 0), (5, 50, 0, 0, 0),
    ]


def test_a_busy_connector_is_shared_out(spark):
    """All sessions on one connector: no task sorts more than a few slices."""
    start = F.lit(DAY).cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("id"))
    rows = spark.range(20_000).select(
        F.col("id").alias("session_id"), F.lit(2).cast("long").alias("connector_id"), start.alias("span_start"),
        (start + F.make_dt_interval(hours=F.lit(1))).alias("span_end"),
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = spans.sweep(rows, touching=False).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(sizes) > 1 and max(row["count"] for row in sizes) < 20_000
