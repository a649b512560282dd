"""Hand-built edge cases of the billing, review, status and layout rules.

The small tables here are made up for the tests; names and amounts carry
no meaning beyond the rule each row exercises.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from voltlake.operators import keys as K
from voltlake.operators import quality as Q
from voltlake.plans import billing, generate, jobs, layout, quality, reports
from voltlake.schema import SCHEMAS
from voltlake.sources import warehouse as W

T = dt.datetime
D = Decimal


def write_tables(spark, tables: dict[str, list[tuple]]) -> str:
    folder = tempfile.mkdtemp(prefix="voltlake-tables-")
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def price_list():
    rows = []
    for k in range(1, 13):
        year, tier = 2024 + (k - 1) // 4, (k - 1) % 4
        name, price, fee = [("AC", "0.28", "1.00"), ("DC", "0.39", "1.50"),
                            ("ULTRA", "0.51", "2.50"), ("NIGHT", "0.24", "0.75")][tier]
        rows.append((k, f"{name}_{year}", D(price) + D("0.01") * (year - 2024), D(fee),
                     D("0.10"), T(year, 1, 1), T(year, 12, 31), T(2024, 1, 1)))
    return rows


CONNECTORS = [
    (1, 1, "C01", "TYPE2_AC", D("22.00"), "AVAILABLE", None),
    (2, 1, "C02", "CCS2_DC", D("150.00"), "AVAILABLE", None),
    (3, 1, "C03", "CCS2_ULTRA", D("350.00"), "MAINTENANCE", None),
]
CUSTOMERS = [(7, "Ada", "Amsel", "a@example.com", None, None, None, None),
             (8, None, "Berger", "b@example.com", None, None, None, None)]


def session(i, start, connector, status, payment, energy, customer=7):
    end = None if status == "STARTED" else start + dt.timedelta(hours=1)
    return (i, start, customer, 1, connector, end, status, payment, D(energy))


@pytest.fixture(scope="module")
def billing_dir(spark):
    sessions = [
        session(1, T(2025, 3, 1, 5, 59, 59), 1, "COMPLETED", "PENDING", "10.000"),
        session(2, T(2025, 3, 1, 6, 0, 0), 1, "COMPLETED", "PENDING", "0.375"),
        session(3, T(2025, 3, 1, 6, 0, 0), 2, "FAILED", "PAID", "10.000"),
        session(4, T(2025, 3, 1, 6, 0, 0), 3, "CANCELLED", "PAID", "10.000"),
        session(5, T(2025, 3, 1, 6, 0, 0), 1, "STARTED", "PAID", "0.000"),
        session(6, T(2027, 2, 1, 12, 0, 0), 1, "COMPLETED", "PAID", "1.000"),
        session(7, T(2025, 6, 1, 12, 0, 0), 3, "COMPLETED", "PENDING", "200.000"),
        session(8, T(2025, 6, 2, 12, 0, 0), 3, "COMPLETED", "PENDING", "150.000", customer=8),
        session(9, T(2025, 6, 3, 12, 0, 0), 3, "COMPLETED", "PENDING", "50.000"),
    ]
    audit = [
        (1, 2, T(2025, 3, 1, 6, 0, 0), "PAYMENT_REVIEW", "PENDING", "OVERDUE", None, None, None),
        (2, None, None, "PAYMENT_REVIEW", None, None, None, None, None),
        (5, 99, T(2025, 3, 1), "SESSION_STATUS_CHANGE", "STARTED", "FAILED", None, None, None),
        (3, 3, T(2025, 3, 1, 6, 0, 0), "PAYMENT_REVIEW", "PENDING", "OVERDUE", None, None, None),
    ]
    return write_tables(spark, {
        "charging_sessions": sessions, "connectors": CONNECTORS, "tariffs": price_list(),
        "customers": CUSTOMERS, "session_audit_log": audit,
        "maintenance_tickets": [], "meter_readings": [], "session_status_changes": [],
    })


def test_tariff_tiers_follow_start_hour_and_power(spark, billing_dir):
    got = {r.session_id: r.tariff_id for r in billing.assign_tariff(spark, billing_dir).collect()}
    # 05:59:59 is still the night tier; 06:00 picks by power; 2027 keeps its id.
    assert got[1] == 4 + 4 and got[2] == 4 + 1 and got[3] == 4 + 2 and got[4] == 4 + 3
    assert got[6] == 3 * 4 + 1


def test_stored_cost_and_payment_by_status(spark, billing_dir):
    rows = {r.session_id: r for r in billing.bill_sessions(spark, billing_dir).collect()}
    assert rows[1].total_cost == D("0.25") * 10 + D("0.75")  # night tier of 2025 plus fee
    assert rows[2].total_cost == D("1.11")  # 0.375 x 0.29 + 1.00, half up
    assert rows[3].total_cost == D("4.00") and rows[3].payment_status == "WAIVED"
    assert rows[4].total_cost == 0 and rows[4].payment_status == "WAIVED"
    assert rows[5].total_cost == 0 and rows[5].payment_status == "PENDING"
    assert rows[6].total_cost is None  # no price list for 2027


def test_cost_function_sentinels(spark, billing_dir):
    got = {r.log_id: r.cost for r in billing.session_cost(spark, billing_dir).collect()}
    assert got[2] == -1  # NULL key
    assert got[5] == -2  # no such session
    assert got[1] == D("1.11")
    assert got[3] == D("5.50")  # failed: 10 x 0.40 + 1.50, the fee counts here


def test_payment_review_escalates_once(spark, billing_dir):
    target = tempfile.mkdtemp(prefix="voltlake-review-")
    now, user = "2026-01-01 00:00:00", "tester"
    first = jobs.review_unpaid_sessions(spark, billing_dir, now=now, user=user,
                                        target=target).collect()
    escalated = {r.session_id for r in first if r.escalated}
    assert escalated == {7, 8}
    assert {r.session_id for r in first} == {7, 8, 9}
    wh = W.Warehouse(spark, target)
    audit = wh.read_any("session_audit_log", SCHEMAS["session_audit_log"]).collect()
    reviews = sorted((r.log_id, r.session_id, r.details) for r in audit
                     if r.action_type == "PAYMENT_REVIEW" and r.changed_by == user)
    # Ids continue after the highest stored id, dearest session first.
    assert reviews == [(6, 7, "Reviewed session for customer Ada Amsel"),
                       (7, 8, "Reviewed session for customer  Berger")]
    # The review row of pending session 2 is purged; NULL keys survive.
    ids = {r.log_id for r in audit}
    assert 1 not in ids and 2 in ids and 3 in ids
    second = jobs.review_unpaid_sessions(spark, billing_dir, now=now, user=user,
                                         target=target).collect()
    assert {r.session_id for r in second} == {9}
    sessions = wh.read_sessions(jobs.BILLED_SESSIONS).collect()
    overdue = {r.session_id for r in sessions if r.payment_status == "OVERDUE"}
    assert overdue == {7, 8}
    audit2 = wh.read_any("session_audit_log", SCHEMAS["session_audit_log"]).count()
    assert audit2 == len(audit)


def _sequential(sessions: dict, connectors: dict, changes: list[tuple]):
    """One change at a time, as the row trigger sees them."""
    log = []
    seen = set()
    for seq, sid, start, new, at, by in sorted(changes):
        if seq in seen:
            continue
        seen.add(seq)
        key = (sid, start)
        if new not in ("STARTED", "COMPLETED", "FAILED", "CANCELLED") or key not in sessions:
            continue
        old, conn = sessions[key]
        sessions[key] = (new, conn)
        if old != new:
            log.append((seq, sid, start, old, new))
            if new in ("COMPLETED", "CANCELLED"):
                connectors[conn] = "AVAILABLE"
            elif new == "FAILED":
                connectors[conn] = "FAULT"
    return log


def test_status_changes_equal_one_at_a_time(spark):
    s0 = T(2025, 5, 1, 8, 0, 0)
    sessions = [session(1, s0, 1, "STARTED", "PENDING", "1.000"),
                session(2, s0, 2, "STARTED", "PENDING", "1.000"),
                session(3, s0, 3, "COMPLETED", "PAID", "1.000")]
    at = T(2025, 5, 1, 9)
    changes = [
        (1, 1, s0, "COMPLETED", at, "u"), (1, 1, s0, "COMPLETED", at, "u"),  # delivered twice
        (2, 2, s0, "completed", at, "u"),  # not a status
        (3, 2, s0, "FAILED", at, "u"), (4, 2, s0, "FAILED", at, "u"),  # repeat is no transition
        (5, 3, T(2025, 5, 1, 8, 0, 1), "FAILED", at, "u"),  # unknown session
        (6, 3, s0, "STARTED", at, "u"), (7, 2, s0, "CANCELLED", at, "u"),
        (8, 1, s0, "STARTED", at, "u"),
    ]
    folder = write_tables(spark, {
        "charging_sessions": sessions, "connectors": CONNECTORS, "tariffs": price_list(),
        "session_audit_log": [], "session_status_changes": changes,
    })
    got = sorted(tuple(r)[:5] for r in jobs.apply_status_changes(spark, folder).collect())
    model_sessions = {(r[0], r[1]): (r[6], r[4]) for r in sessions}
    model_conn = {c[0]: c[5] for c in CONNECTORS}
    want = _sequential(model_sessions, model_conn, changes)
    assert got == sorted(want)
    target = tempfile.mkdtemp(prefix="voltlake-status-")
    jobs.apply_status_changes(spark, folder, target=target)
    wh = W.Warehouse(spark, target)
    conn = {r.connector_id: r.connector_status
            for r in wh.read_any("connectors", SCHEMAS["connectors"]).collect()}
    assert conn == model_conn
    stored = {r.session_id: r.session_status
              for r in wh.read_sessions(jobs.BILLED_SESSIONS).collect()}
    assert stored == {k[0]: v[0] for k, v in model_sessions.items()}


def test_surrogate_keys_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"))
    for parts in (1, 3, 17):
        got = K.assign_surrogate_keys(df.repartition(parts), ["k"], 10, "new_id")
        rows = sorted((r.k, r.new_id) for r in got.collect())
        assert rows == [(k, k + 11) for k in range(5000)]


def test_generated_rows_do_not_depend_on_partitioning(spark):
    src = sf_dir("sf0.001")
    a = generate.generate_sessions(spark, src, n=3000).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = generate.generate_sessions(spark, src, n=3000).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(a) == sorted(b)
    rows = {r.session_id: r for r in a}
    assert rows[20].session_status == "FAILED" and rows[21].session_status == "CANCELLED"
    assert rows[22].session_status == "STARTED" and rows[22].session_end is None
    assert rows[10].payment_status == "OVERDUE" and rows[24].session_status == "COMPLETED"
    assert all(T(2024, 1, 1) <= r.session_start < T(2027, 1, 1) for r in a)


def test_generated_dimensions_follow_their_cycles(spark):
    src = sf_dir("sf0.001")
    v = {r.vehicle_id: r for r in generate.generate_vehicles(spark, src, n=30).collect()}
    assert v[1].plate_number == "EV000001" and v[13].battery_capacity_kwh == D("57.00")
    assert v[7].model_year == 2018 + 7 and v[8].model_year == 2018
    c = {r.connector_id: r for r in generate.generate_connectors(spark, src).collect()}
    assert c[1].max_power_kw == D("22.00") and c[3].connector_type == "CCS2_ULTRA"
    tk = {r.ticket_id: r for r in generate.generate_tickets(spark, src, n=20).collect()}
    assert tk[8].severity_level == "CRITICAL" and tk[10].ticket_status == "OPEN"
    assert tk[3].resolved_at > tk[3].reported_at and tk[1].resolved_at is None
    assert tk[19].technician_name == "Tech_020"


def test_approximate_profile_is_close(spark):
    src = sf_dir("sf0.01")
    exact = {(r.table_name, r.column_name): r.n_distinct
             for r in quality.profile_tables(spark, src).collect()}
    approx = {(r.table_name, r.column_name): r.approx_distinct
              for r in quality.approx_profile_tables(spark, src).collect()}
    assert set(exact) == set(approx)
    close = sum(1 for k in exact
                if (exact[k] == 0 and approx[k] == 0) or
                abs(approx[k] - exact[k]) <= 0.05 * exact[k])
    assert close >= 0.95 * len(exact)


def test_profile_reads_rows_once_per_column_without_copying_them(spark):
    """One column at a time is grouped, repeats and NULLs counted."""
    rows = spark.createDataFrame([(1, "b"), (1, None), (None, "B"), (None, "b")], "k long, v string")
    got = Q.profile_tables({"t": rows, "none": rows.limit(0)})
    assert "Expand" not in got._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in got.collect()} == {
        ("t", "k", 4, 2, 1, "1", "1"), ("t", "v", 4, 1, 2, "B", "b"),
        ("none", "k", 0, 0, 0, None, None), ("none", "v", 0, 0, 0, None, None),
    }


def test_closing_readings_are_not_gathered_by_one_task(spark, monkeypatch):
    """The first sessions are picked by number: a limit would bring them all to one task."""
    plans, number = [], K.assign_surrogate_keys

    def numbered(df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return number(df, *args, **kwargs)

    monkeypatch.setattr(K, "assign_surrogate_keys", numbered)
    src = sf_dir("sf0.001")
    few, more = (generate.closing_readings(spark, src, n=n, first_id=7).collect() for n in (3, 5))
    assert len(plans) == 2 and not any("Limit" in plan for plan in plans)
    assert sorted(r.reading_id for r in more) == [7, 8, 9, 10, 11]
    assert sorted(few) == sorted(more)[:3]


def test_range_filter_prunes_session_folders(spark):
    src = sf_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="voltlake-ranged-") + "/s"
    layout.write_range_partitioned(spark, src, target=out)
    df = W.read_range_partitioned(spark, out).where(
        W.range_filter("2025-01-01 00:00:00", "2026-01-01 00:00:00"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(partition_position" in plan
    assert {r.partition_position for r in df.collect()} == {2}


def test_colocated_join_reads_without_exchange(spark):
    src = sf_dir("sf0.001")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = layout.write_colocated(spark, src)
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_no_python_evaluation_in_report_plans(spark):
    src = sf_dir("sf0.001")
    for fn in (reports.completed_session_details, reports.high_utilization_connectors,
               billing.session_cost, quality.validate_warehouse):
        plan = fn(spark, src)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_dimension_load_rejects_shared_values_and_orphans(spark):
    customers = [
        (1, "Ada", "Amsel", "same@example.com", None, None, None, None),
        (2, "Bruno", "Berger", "same@example.com", None, None, None, None),  # shares an email
        (3, "Chiara", "Castell", "SAME@example.com", None, None, None, None),  # case differs: kept
        (3, "Chiara", "Castell", "SAME@example.com", None, None, None, None),  # delivered twice
        (4, None, "Dvorak", "d@example.com", None, None, None, None),  # no first name
    ]
    vehicles = [
        (10, 1, "EV-1", "Volta", "City", D("57.00"), 2020, None),  # owner rejected
        (11, 3, "EV-2", "Volta", "City", D("57.00"), 2020, None),
        (12, 3, "EV-3", "Volta", "City", D("57.00"), 20200, None),  # year too long
    ]
    stations = [(1, "STN-1", "Hub", "Op", "Region", "City", None, None, None, T(2024, 1, 1))]
    connectors = CONNECTORS + [(4, 9, "C01", "TYPE2_AC", D("22.00"), "AVAILABLE", None),
                               (5, 1, "C05", "TYPE2_AC", D("22.00"), "OFFLINE", None)]
    folder = write_tables(spark, {
        "customers": customers, "vehicles": vehicles, "stations": stations,
        "connectors": connectors, "tariffs": price_list(),
    })
    target = tempfile.mkdtemp(prefix="voltlake-dims-")
    got = {r.table_name: (r.loaded_rows, r.quarantined_rows)
           for r in jobs.ingest_dimensions(spark, folder, target=target).collect()}
    assert got == {"customers": (1, 3), "stations": (1, 0), "tariffs": (12, 0),
                   "vehicles": (1, 2), "connectors": (3, 2)}
    wh = W.Warehouse(spark, target)
    assert {r.vehicle_id for r in wh.read_any("vehicles", SCHEMAS["vehicles"]).collect()} == {11}
    rules = {r.customer_id: set(r.rules) for r in
             spark.read.parquet(f"{target}/quarantine/*/customers")
             .select("customer_id", "rules").collect()}
    assert rules[1] == {"unique:customers_email"} and rules[4] == {"not_null:first_name"}


def test_rebuild_is_repeatable_and_consistent(spark):
    src = sf_dir("sf0.001")
    a, b = (tempfile.mkdtemp(prefix="voltlake-rebuild-") for _ in range(2))
    counts_a = {r.table_name: r.row_count for r in jobs.rebuild_warehouse(spark, src, a).collect()}
    counts_b = {r.table_name: r.row_count for r in jobs.rebuild_warehouse(spark, src, b).collect()}
    assert counts_a == counts_b
    wa, wb = W.Warehouse(spark, a), W.Warehouse(spark, b)
    sa = wa.read_sessions(jobs.BILLED_SESSIONS)
    assert sorted(sa.collect()) == sorted(wb.read_sessions(jobs.BILLED_SESSIONS).collect())
    assert sa.count() == counts_a["charging_sessions"]
    # Every published session finds its published parents and has a price.
    for parent, key in (("customers", "customer_id"), ("vehicles", "vehicle_id"),
                        ("connectors", "connector_id"), ("tariffs", "tariff_id")):
        p = wa.read_any(parent, SCHEMAS[parent])
        assert sa.join(p, key, "left_anti").count() == 0
    assert sa.where(F.col("total_cost").isNull()).count() == 0
    readings = wa.read_any("meter_readings", SCHEMAS["meter_readings"])
    assert readings.join(sa, ["session_id", "session_start"], "left_anti").count() == 0
