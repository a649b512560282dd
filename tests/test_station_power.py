"""The hourly power table is the same however the feed is split, repeated or replayed."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same, duck, rows_of, sf_dir
from voltlake.schema import SCHEMAS
from voltlake.sources import warehouse as W
from voltlake.streaming import station_power as P


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_one_run_equals_sql(spark, name):
    assert_same(P.stream_station_power(spark, sf_dir(name)), duck(sf_dir(name)), P.STREAM_STATION_POWER_SQL)


def test_splits_stops_repeats_and_replays_change_nothing(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(P, "MOST_PARTS", 3)  # parts are merged on the way
    source, folder = sf_dir("sf0.001"), f"{scratch_dir}/{uuid.uuid4().hex}"
    readings = spark.read.schema(SCHEMAS["meter_readings"]).parquet(f"{source}/meter_readings.parquet")
    feed, target = f"{folder}/feed", f"{folder}/out"
    first, second = (readings.where(F.pmod("reading_id", F.lit(2)) == k) for k in (0, 1))
    first.repartition(3).write.parquet(feed)
    P.stream_station_power(spark, source, target, readings_path=feed, max_files_per_trigger=1)
    # The rest arrives later, with some of the first rows again, of every day.
    second.unionByName(first.where("reading_id % 10 = 0")).repartition(2).write.mode("append").parquet(feed)
    got = P.stream_station_power(spark, source, target, readings_path=feed, max_files_per_trigger=1)
    con = duck(source)
    assert_same(got, con, P.STREAM_STATION_POWER_SQL)
    before = rows_of(got)
    # A batch that was published, but not noted as done, comes again; and so does all with a new checkpoint.
    P.add_readings(spark, source, W.Warehouse(spark, target), first)
    again = P.stream_station_power(spark, source, target, checkpoint=f"{folder}/new", readings_path=feed)
    assert rows_of(again) == before
    assert len(P._parts(W.Warehouse(spark, target), P.HOURLY)) <= 3


def test_readings_without_session_are_set_aside(spark, scratch_dir):
    source, target = sf_dir("sf0.01"), f"{scratch_dir}/{uuid.uuid4().hex}"
    counted = P.stream_station_power(spark, source, target).agg(F.sum("readings")).first()[0]
    aside = spark.read.schema(SCHEMAS["meter_readings"]).parquet(f"{target}/unplaced/*")
    total = spark.read.parquet(f"{source}/meter_readings.parquet").select("reading_id").distinct().count()
    assert aside.count() > 0 and counted + aside.count() == total
