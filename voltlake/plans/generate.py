"""Generation jobs sized by a folder of tables.

Each generator takes its ids from the given tables. Vehicles, sessions and
tickets are ``n`` rows, whatever the size of the tables. ``generate_warehouse``
takes these counts from the tables too. It writes all nine tables in dependency order, sets the initial connector states and returns
the row count of every table written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.operators import status as S
from voltlake.schema import BILLED_SESSIONS, SCHEMAS
from voltlake.session import new_work_dir
from voltlake.sources import generate as G
from voltlake.sources import warehouse as W
from voltlake.sources.tables import Tables


def generate_customers(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    return G.generate_customers(Tables(spark, source_dir).raw("customers"), seed)


def generate_vehicles(spark: SparkSession, source_dir: str, n: int = 12000,
                      seed: int = 42) -> DataFrame:
    return G.generate_vehicles(Tables(spark, source_dir).raw("customers"), n, seed)


def generate_stations(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    return G.generate_stations(Tables(spark, source_dir).raw("stations"), seed)


def generate_connectors(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    return G.generate_connectors(Tables(spark, source_dir).raw("stations"), seed)


def generate_tariffs(spark: SparkSession, source_dir: str, now=None) -> DataFrame:
    return G.generate_tariffs(Tables(spark, source_dir).raw("tariffs"), now)


def generate_sessions(spark: SparkSession, source_dir: str, n: int = 100000,
                      seed: int = 42) -> DataFrame:
    t = Tables(spark, source_dir)
    return G.generate_sessions(t.raw("vehicles"), t.raw("connectors"), t.raw("tariffs"), n, seed)


def generate_tickets(spark: SparkSession, source_dir: str, n: int = 3000,
                     seed: int = 42) -> DataFrame:
    return G.generate_tickets(Tables(spark, source_dir).raw("connectors"), n, seed)


def baseline_readings(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    t = Tables(spark, source_dir)
    return G.baseline_readings(t.distinct("charging_sessions"), t.raw("connectors"), seed)


def closing_readings(spark: SparkSession, source_dir: str, n: int = 10000,
                     first_id=None, seed: int = 42) -> DataFrame:
    """Closing readings; ids continue after the baseline readings unless ``first_id`` is given."""
    t = Tables(spark, source_dir)
    sessions = t.distinct("charging_sessions")
    connectors = t.raw("connectors")
    if first_id is None:
        first_id = (
            sessions.join(connectors.select("connector_id"), "connector_id", "left_semi")
            .select(F.count(F.lit(1)) + 1).scalar()
        )
    return G.closing_readings(sessions, connectors, first_id, n, seed)


def generate_warehouse(spark: SparkSession, source_dir: str, seed: int = 42,
                       target: str | None = None) -> DataFrame:
    """Generate and write the nine tables, sized like the given ones; return row counts.

    Customers and stations take the given ids; vehicles, sessions and
    tickets take the given row counts. Sessions are stored in their four
    start ranges. Connector states follow the three marking rules in order
    (in use, fault, maintenance). The tables are published together.
    """
    target = target or new_work_dir(spark, "generated")
    wh = W.Warehouse(spark, target)
    version = wh.new_version()
    t = Tables(spark, source_dir)
    n_vehicles = t.raw("vehicles").select("vehicle_id").distinct().count()
    n_sessions = t.raw("charging_sessions").select("session_id", "session_start").distinct().count()
    n_tickets = t.raw("maintenance_tickets").count()
    paths = {name: wh.table_path(version, name) for name in SCHEMAS if name != "session_status_changes"}

    def save(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(paths[name])
        schema = BILLED_SESSIONS if name == "charging_sessions" else SCHEMAS[name]
        return spark.read.schema(schema).parquet(paths[name])

    customers = save("customers", G.generate_customers(t.raw("customers"), seed))
    stations = save("stations", G.generate_stations(t.raw("stations"), seed))
    tariffs = save("tariffs", G.generate_tariffs(t.raw("tariffs")))
    vehicles = save("vehicles", G.generate_vehicles(customers, n_vehicles, seed))
    initial = G.generate_connectors(stations, seed)
    initial.write.parquet(f"{target}/{version}/_initial_connectors")
    initial = spark.read.schema(SCHEMAS["connectors"]).parquet(
        f"{target}/{version}/_initial_connectors")
    sessions_df = G.generate_sessions(vehicles, initial, tariffs, n_sessions, seed)
    sessions_path = paths["charging_sessions"]
    W.write_range_partitioned(sessions_df, sessions_path)
    sessions = W.read_range_partitioned(spark, sessions_path, BILLED_SESSIONS).drop(W.RANGE_COLUMN)
    baseline = G.baseline_readings(sessions, initial, seed)
    baseline.write.parquet(paths["meter_readings"])
    base = spark.read.schema(SCHEMAS["meter_readings"]).parquet(paths["meter_readings"])
    first_id = (base.agg(F.max("reading_id")).first()[0] or 0) + 1
    G.closing_readings(sessions, initial, first_id, max(1, n_sessions // 10), seed) \
        .write.mode("append").parquet(paths["meter_readings"])
    tickets = save("maintenance_tickets", G.generate_tickets(initial, n_tickets, seed))
    connectors = S.refresh_connector_status(initial, sessions, tickets)
    save("connectors", connectors.select(*SCHEMAS["connectors"].fieldNames()))
    spark.createDataFrame([], SCHEMAS["session_audit_log"]).write.parquet(
        paths["session_audit_log"])
    ranges = {f"{W.SESSIONS_RANGE_KEY}{p}": f"{sessions_path}/{W.RANGE_COLUMN}={p}" for _, p, _ in W.RANGE_BOUNDS}
    wh.publish(version, {k: v for k, v in paths.items() if k != "charging_sessions"} | ranges)
    counts = [
        spark.read.parquet(paths[name]).select(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        if name != "charging_sessions" else
        sessions.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        for name in paths
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
