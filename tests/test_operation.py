"""All jobs on one warehouse folder: nothing published is lost, doubled or undone."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

from tests.conftest import rows_of, sf_dir
from voltlake.plans import jobs, operation, reports
from voltlake.schema import BILLED_SESSIONS, SCHEMAS
from voltlake.sources import warehouse as W
from voltlake.sources.published import PublishedTables


def tables(spark, target):
    t = PublishedTables(spark, target)
    return {name: rows_of(t.raw(name)) for name in ("charging_sessions", "connectors", "maintenance_tickets", "session_audit_log")}


def test_loads_changes_and_rebuilds_share_a_warehouse(spark, scratch_dir):
    source, target = sf_dir("sf0.001"), f"{scratch_dir}/{uuid.uuid4().hex}"
    final = operation.operate_warehouse(spark, source, target=target)
    sessions = rows_of(final)
    operated = tables(spark, target)
    assert len(sessions) == len(operated["charging_sessions"]) == len({row[:2] for row in sessions})
    assert jobs.apply_status_changes(spark, source, target=target).count() == 0

    # The same tickets and readings delivered again add nothing and drop nothing.
    readings = PublishedTables(spark, target).raw("meter_readings").count()
    assert rows_of(jobs.ingest_maintenance_tickets(spark, source, target=target)) == operated["maintenance_tickets"]
    assert jobs.ingest_meter_readings(spark, source, target=target).count() == readings > 0

    # A refresh starts from the stored status: what was free stays free unless a session or ticket says otherwise.
    before = {row["connector_id"]: row["connector_status"] for row in PublishedTables(spark, target).raw("connectors").collect()}
    after = {row["connector_id"]: row["connector_status"] for row in jobs.refresh_connector_status(spark, source, target=target).collect()}
    assert after == before  # the ticket load has refreshed them already

    # A rebuild starts anew, and the changes can be applied again with the same result.
    again = operation.operate_warehouse(spark, source, target=target)
    without_clock = lambda rows: sorted(((r[1], r[2], r[3], r[4], r[5]) for r in rows), key=repr)
    assert rows_of(again) == sessions
    rerun = tables(spark, target)
    assert rerun["charging_sessions"] == operated["charging_sessions"] and rerun["connectors"] == operated["connectors"]
    assert without_clock(rerun["session_audit_log"]) == without_clock(operated["session_audit_log"])
    # Ids issued before the rebuild are not issued again.
    raw = {row["log_id"] for row in spark.read.parquet(f"{source}/session_audit_log.parquet").select("log_id").collect()}
    assert not {r[0] for r in rerun["session_audit_log"]} & {r[0] for r in operated["session_audit_log"]} - raw

    report = reports.completed_session_details(spark, source, warehouse=target)
    assert report.count() == sum(r["session_status"] == "COMPLETED" and r["session_start"].year == 2025 for r in again.collect())
    files = {path.split("partition_position=")[1][0] for path in PublishedTables(spark, target, "2025-01-01", "2026-01-01").raw(
        "charging_sessions").inputFiles()}
    assert files == {"2"}
    revenue = operation.monthly_station_revenue(spark, source, target=target).collect()
    assert sum(r["sessions"] for r in revenue) == len(sessions)
    assert all(r["billed_amount"] == r["paid_amount"] + r["outstanding_amount"] + r["waived_amount"] for r in revenue)


def test_a_period_reads_only_the_folders_it_touches(spark, scratch_dir):
    target = f"{scratch_dir}/{uuid.uuid4().hex}"
    start = [dt.datetime(2024, 5, 1), dt.datetime(2025, 1, 1), dt.datetime(2025, 12, 31), dt.datetime(2026, 1, 1)]
    rows = spark.createDataFrame([(k, at) for k, at in enumerate(start)], "session_id long, session_start timestamp_ntz")
    schema = SCHEMAS["charging_sessions"]
    W.write_range_partitioned(rows, target)
    got = W.read_range_partitioned(spark, target, schema, "2025-01-01 00:00:00", "2026-01-01 00:00:00")
    assert sorted(r["session_id"] for r in got.collect()) == [1, 2]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(partition_position" in plan


def test_revenue_by_hand(spark):
    def session(number, connector, start, status, cost):
        row = dict.fromkeys(BILLED_SESSIONS.fieldNames())
        row |= {"session_id": number, "connector_id": connector, "session_start": start, "payment_status": status,
                "total_cost": Decimal(cost), "energy_kwh": Decimal("-1.5") if number == 4 else Decimal(10)}
        return tuple(row.values())

    march, april = dt.datetime(2025, 3, 31, 23, 59), dt.datetime(2025, 4, 1)
    sessions = spark.createDataFrame([
        session(1, 1, march, "PAID", "5.25"), session(2, 2, march, "PENDING", "3"), session(3, 2, march, "OVERDUE", "4"),
        session(4, 1, april, "WAIVED", "0.50"),
    ], BILLED_SESSIONS)
    connectors = spark.createDataFrame([(1, 9), (2, 9)], "connector_id long, station_id long")
    stations = spark.createDataFrame([(9, "Dock", "Op", "North")], "station_id long, station_name string, operator_name string, region_name string")
    got = sorted(tuple(row) for row in operation.station_revenue(sessions, connectors, stations).collect())
    d = Decimal
    assert got == [
        (9, dt.date(2025, 3, 1), "Dock", "Op", "North", 3, d("30.000"), d("12.25"), d("5.25"), d("7.00"), d("0.00")),
        (9, dt.date(2025, 4, 1), "Dock", "Op", "North", 1, d("-1.500"), d("0.50"), d("0.00"), d("0.00"), d("0.50")),
    ]
