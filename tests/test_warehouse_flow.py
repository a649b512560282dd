"""Several jobs on one warehouse folder: no step loses sessions or changes."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from voltlake.plans import generate, jobs, quality
from voltlake.schema import BILLED_SESSIONS, SCHEMAS
from voltlake.sources import warehouse as W
from voltlake.sources.tables import SchemaMismatch, read_table


@pytest.fixture
def target(scratch_dir):
    return f"{scratch_dir}/{uuid.uuid4().hex}"


def stored(spark, target):
    return W.Warehouse(spark, target).read_sessions(BILLED_SESSIONS).count()


def test_refresh_apply_and_review_share_a_folder(spark, target):
    source = sf_dir("sf0.001")
    alone = jobs.apply_status_changes(spark, source).count()
    jobs.refresh_connector_status(spark, source, target=target)
    assert jobs.apply_status_changes(spark, source, target=target).count() == alone > 0
    sessions = stored(spark, target)
    assert sessions == spark.read.parquet(f"{source}/charging_sessions.parquet").select("session_id", "session_start").distinct().count()
    assert jobs.apply_status_changes(spark, source, target=target).count() == 0
    assert jobs.review_unpaid_sessions(spark, source, target=target).count() > 0
    assert stored(spark, target) == sessions


def test_loaded_sessions_are_reviewed_and_a_second_load_adds_nothing(spark, target):
    source = sf_dir("sf0.001")
    loaded = jobs.ingest_charging_sessions(spark, source, target=target).count()
    aside = spark.read.parquet(f"{target}/quarantine/charging_sessions").count()
    assert stored(spark, target) == loaded > 0 and aside > 0
    jobs.review_unpaid_sessions(spark, source, target=target)
    assert stored(spark, target) == loaded
    assert jobs.ingest_charging_sessions(spark, source, target=target).count() == loaded
    assert spark.read.parquet(f"{target}/quarantine/charging_sessions").count() == aside


def test_generated_sessions_can_be_reviewed(spark, target):
    source = sf_dir("sf0.001")
    generate.generate_warehouse(spark, source, target=target)
    assert stored(spark, target) > 0
    jobs.review_unpaid_sessions(spark, source, target=target)
    assert stored(spark, target) > 0


def test_violations_are_written_and_stop_the_publish(spark, target):
    found = quality.validate_warehouse(spark, sf_dir("sf0.001"), f"{target}/dirty")
    assert found.count() > 0 and W.Warehouse(spark, f"{target}/dirty").current() is None
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{target}/clean/{name}.parquet")
    assert quality.validate_warehouse(spark, f"{target}/clean", f"{target}/wh").count() == 0
    assert W.Warehouse(spark, f"{target}/wh").current()


def test_every_file_of_a_table_must_have_the_declared_types(spark, target):
    path = f"{target}/customers.parquet"
    rows = spark.createDataFrame([], SCHEMAS["customers"])
    rows.write.parquet(path)
    rows.withColumn("customer_id", F.col("customer_id").cast("int")).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, target, "customers")
