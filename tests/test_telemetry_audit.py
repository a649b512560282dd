"""Telemetry audits: hand-built limits, and DuckDB on small and odd tables."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.conftest import assert_same, duck, rows_of, sf_dir
from voltlake.operators import telemetry_audit as A
from voltlake.plans import telemetry_audit as plans


def at(hour, minute=0, second=0):
    return datetime(2025, 3, 1, hour, minute, second)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (plans.late_readings, plans.LATE_READINGS_SQL),
    (plans.unbilled_energy, plans.UNBILLED_ENERGY_SQL),
])
def test_matches_sql(spark, folder, job, sql):
    assert_same(job(spark, sf_dir(folder)), duck(sf_dir(folder)), sql)


def test_readings_at_the_limits_are_neither_early_nor_late(spark):
    sessions = spark.createDataFrame([
        (1, at(10), at(11), 7), (1, at(10), at(11), 7), (2, at(10), None, 7), (3, at(10), at(9), 8),
    ], "session_id long, session_start timestamp_ntz, session_end timestamp_ntz, connector_id long")
    readings = spark.createDataFrame([
        (1, at(10), at(10)), (1, at(10), at(12)), (1, at(10), at(12, 0, 1)), (1, at(10), at(9, 59, 59)),
        (2, at(10), at(23)), (3, at(10), at(23)), (3, at(10), at(9, 30)), (1, at(10, 0, 1), at(9)),
    ], "session_id long, session_start timestamp_ntz, reading_time timestamp_ntz")
    day = date(2025, 3, 1)
    assert rows_of(A.late_readings(readings, sessions)) == [(7, day, 1, 1), (8, day, 1, 0)]


def test_missing_amount_is_rounded_half_up_and_null_without_a_price(spark):
    d = Decimal
    sessions = spark.createDataFrame([
        (1, at(10), 7, "COMPLETED", d("-1.000")), (2, at(10), 7, "COMPLETED", d("5.000")),
        (3, at(10), 9, "COMPLETED", d("1.000")), (4, at(10), 7, "FAILED", d("1.000")),
    ], "session_id long, session_start timestamp_ntz, connector_id long, session_status string, energy_kwh decimal(10,3)")
    readings = spark.createDataFrame(
        [(1, at(10), d("0.010")), (1, at(10), None), (2, at(10), d("5.000")), (3, at(10), d("2.000")), (4, at(10), d("9.000"))],
        "session_id long, session_start timestamp_ntz, cumulative_kwh decimal(10,3)")
    connectors = spark.createDataFrame([(7, d("22.00"))], "connector_id long, max_power_kw decimal(8,2)")
    tariffs = spark.createDataFrame([(5, d("0.50"))], "tariff_id long, price_per_kwh decimal(8,2)")
    found = A.unbilled_energy(sessions, readings, connectors, tariffs).collect()
    assert {r["session_id"]: (r["missing_kwh"], r["missing_amount"]) for r in found} == {
        1: (d("1.010"), d("0.51")), 3: (d("1.000"), None)}
