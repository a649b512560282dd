"""Jobs that load, change and publish warehouse tables.

Every job writes into a warehouse folder (``target``; a new folder under
the session's shared checkpoint folder when none is given). Loads append
to fixed table folders and skip keys already stored, so a rerun appends
nothing. Jobs that change several tables write them into a new version
folder and publish them with one marker (:class:`Warehouse`), so readers
see all of the changes or none. Sessions are kept in four start ranges and
a job rewrites only the ranges holding sessions it changed.

Inputs come from the warehouse when it has published them and otherwise
from the raw tables in ``source_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.operators import billing as B
from voltlake.operators import loading as LD
from voltlake.operators import status as S
from voltlake.operators.rows import run_now, run_user
from voltlake.schema import BILLED_SESSIONS, SCHEMAS
from voltlake.session import new_work_dir, store
from voltlake.sources import warehouse as W
from voltlake.sources.tables import Tables

SESSION_KEY = ["session_id", "session_start"]
BILLED_COLUMNS = BILLED_SESSIONS.fieldNames()
DIMENSIONS = ["customers", "stations", "tariffs", "vehicles", "connectors"]
# Foreign keys checked against accepted parent rows while loading, per table.
PARENT_KEYS = {
    "vehicles": {"vehicles_customer": "customers"},
    "connectors": {"connectors_station": "stations"},
    "charging_sessions": {"sessions_customer": "customers", "sessions_vehicle": "vehicles",
                          "sessions_connector": "connectors", "sessions_tariff": "tariffs"},
    "meter_readings": {"readings_session": "charging_sessions"},
    "maintenance_tickets": {"tickets_connector": "connectors"},
}


def _target(spark: SparkSession, target: str | None, name: str) -> str:
    return target or new_work_dir(spark, name)


def _quarantine(flagged: DataFrame, target: str, table: str) -> None:
    """Append the rejected rows of ``table`` with their broken rules, but for those already set aside."""
    rows, path = LD.quarantined(flagged), f"{target}/quarantine/{table}"
    if W.Warehouse(flagged.sparkSession, target).path_exists(path):
        rows = rows.subtract(flagged.sparkSession.read.schema(rows.schema).parquet(path)).checkpoint()
    rows.write.mode("append").parquet(path)


def billed_raw(t: Tables) -> DataFrame:
    return B.billed_sessions(t.distinct("charging_sessions"), t.raw("connectors"),
                             t.raw("tariffs")).select(*BILLED_COLUMNS)


def _positions(df: DataFrame) -> list[int]:
    """The session ranges (at most four) holding the rows of ``df``."""
    rows = df.select(W.range_position(F.col("session_start")).alias("p")).distinct().collect()
    return sorted(r["p"] for r in rows)


# ---------------------------------------------------------------- loads


def ingest_charging_sessions(spark: SparkSession, source_dir: str,
                             target: str | None = None) -> DataFrame:
    """Validate, bill and append delivered sessions to the warehouse's session table.

    Rejected rows go to ``<target>/quarantine/charging_sessions`` with every
    rule they break. Keys already stored are skipped; only the ranges the
    delivery can touch are read to find them. The new rows are published as
    parts of their ranges, where every other job finds them. Returns the session table.
    """
    target = _target(spark, target, "sessions-load")
    t = Tables(spark, source_dir)
    rows, delivered = (B.assign_tariff(sessions, t.raw("connectors"))
                       for sessions in (t.distinct("charging_sessions"), t.raw("charging_sessions")))
    parents = {fk: t.raw(p) for fk, p in PARENT_KEYS["charging_sessions"].items()}
    flagged = store(LD.flag_rows(rows, "charging_sessions", parents, keys=False, delivered=delivered), "flagged")
    _quarantine(flagged, target, "charging_sessions")
    good = B.bill_sessions(LD.accepted(flagged), t.raw("tariffs")).select(*BILLED_COLUMNS)
    wh = W.Warehouse(spark, target)
    positions = _positions(good)
    published = wh.read_any("charging_sessions", BILLED_SESSIONS) is not None
    if published:
        stored = wh.read_sessions(BILLED_SESSIONS, positions).select(*SESSION_KEY)
        good = good.join(stored, SESSION_KEY, "left_anti").checkpoint()
        positions = _positions(good)
    if positions or not published:
        version = wh.new_version()
        written = wh.write_sessions(version, good, positions)
        wh.publish(version, {wh.part_key(k, version): path for k, path in written.items()})
    return wh.read_sessions(BILLED_SESSIONS).withColumn(
        W.RANGE_COLUMN, W.range_position(F.col("session_start")))


def ingest_meter_readings(spark: SparkSession, source_dir: str,
                          target: str | None = None) -> DataFrame:
    """Append readings whose session exists, sorted for range scans; quarantine the rest.

    The new rows are published as a part of the reading table, which is returned.
    """
    target = _target(spark, target, "readings-load")
    wh = W.Warehouse(spark, target)
    state = _State(spark, source_dir, wh)
    sessions = (state.sessions() if state.published else state.t.raw("charging_sessions")).select(*SESSION_KEY)
    flagged = store(LD.flag_rows(state.t.distinct("meter_readings"), "meter_readings", {"readings_session": sessions},
                                  keys=False, delivered=state.t.raw("meter_readings")), "flagged")
    _quarantine(flagged, target, "meter_readings")
    good = _not_stored(wh, "meter_readings", LD.accepted(flagged), "reading_id")
    version = wh.new_version()
    path = wh.table_path(version, "meter_readings")
    order = ["session_start", "session_id", "reading_time", "reading_id"]
    W.write_sorted(good, path, cluster_by=order, order_by=order)
    wh.publish(version, {wh.part_key("meter_readings", version): path})
    return wh.read_any("meter_readings", SCHEMAS["meter_readings"])


def _not_stored(wh: W.Warehouse, table: str, rows: DataFrame, key: str) -> DataFrame:
    """``rows`` but for those whose ``key`` the warehouse has published before."""
    stored = wh.read_any(table, SCHEMAS[table])
    return rows if stored is None else rows.join(stored.select(key), key, "left_anti")


def ingest_dimensions(spark: SparkSession, source_dir: str,
                      target: str | None = None) -> DataFrame:
    """Validate the five dimension tables in order and publish the accepted rows together.

    Vehicles must find their customer and connectors their station among
    the accepted parents. Returns loaded and quarantined row counts.
    """
    target = _target(spark, target, "dimensions-load")
    wh = W.Warehouse(spark, target)
    version = wh.new_version()
    t = Tables(spark, source_dir)
    paths, counts, accepted = {}, [], {}
    for table in DIMENSIONS:
        parents = {fk: accepted[p] for fk, p in PARENT_KEYS.get(table, {}).items()}
        flagged = store(LD.flag_rows(t.distinct(table), table, parents, delivered=t.raw(table)), "flagged")
        LD.quarantined(flagged).write.parquet(f"{target}/quarantine/{version}/{table}")
        paths[table] = wh.table_path(version, table)
        LD.accepted(flagged).write.parquet(paths[table])
        accepted[table] = spark.read.schema(SCHEMAS[table]).parquet(paths[table])
        counts.append(flagged.agg(
            F.lit(table).alias("table_name"),
            F.count_if(F.size(LD.RULES) == 0).alias("loaded_rows"),
            F.count_if(F.size(LD.RULES) > 0).alias("quarantined_rows"),
        ))
    wh.publish(version, paths)
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def ingest_maintenance_tickets(spark: SparkSession, source_dir: str,
                               target: str | None = None) -> DataFrame:
    """Append valid tickets, then publish connectors refreshed from the stored tickets.

    Returns the ticket table.
    """
    target = _target(spark, target, "tickets-load")
    wh = W.Warehouse(spark, target)
    state = _State(spark, source_dir, wh)
    connectors = state.table("connectors")
    flagged = store(LD.flag_rows(state.t.raw("maintenance_tickets"), "maintenance_tickets",
                                  {"tickets_connector": connectors}, keys=False), "flagged")
    _quarantine(flagged, target, "maintenance_tickets")
    good = _not_stored(wh, "maintenance_tickets", LD.accepted(flagged), "ticket_id")
    version = wh.new_version()
    part = wh.table_path(version, "maintenance_tickets")
    good.write.parquet(part)
    tickets = spark.read.schema(SCHEMAS["maintenance_tickets"]).parquet(part)
    stored = wh.read_any("maintenance_tickets", SCHEMAS["maintenance_tickets"])
    refreshed = S.refresh_connector_status(connectors, state.session_statuses(),
                                           tickets if stored is None else stored.unionByName(tickets))
    path = wh.table_path(version, "connectors")
    refreshed.write.parquet(path)
    wh.publish(version, {"connectors": path, wh.part_key("maintenance_tickets", version): part})
    return wh.read_any("maintenance_tickets", SCHEMAS["maintenance_tickets"])


def refresh_connector_status(spark: SparkSession, source_dir: str,
                             target: str | None = None) -> DataFrame:
    """Write the connector table with statuses from started sessions and open tickets."""
    target = _target(spark, target, "connector-refresh")
    wh = W.Warehouse(spark, target)
    state = _State(spark, source_dir, wh)
    version = wh.new_version()
    path = wh.table_path(version, "connectors")
    S.refresh_connector_status(state.table("connectors"), state.session_statuses(),
                               state.table("maintenance_tickets")).write.parquet(path)
    wh.publish(version, {"connectors": path})
    return spark.read.schema(SCHEMAS["connectors"]).parquet(path)


# ---------------------------------------------------------- changing jobs


class _State:
    """The tables a changing job starts from: published ones, else the raw ones."""

    def __init__(self, spark: SparkSession, source_dir: str, wh: W.Warehouse):
        self.t = Tables(spark, source_dir)
        self.wh = wh
        # Decided for each table: a warehouse may have published others only.
        self.published = wh.read_any("charging_sessions", BILLED_SESSIONS) is not None

    def sessions(self, positions: list[int] | None = None) -> DataFrame:
        if self.published:
            return self.wh.read_sessions(BILLED_SESSIONS, positions)
        return billed_raw(self.t)

    def session_statuses(self) -> DataFrame:
        """Sessions as far as their status matters, which needs no bill."""
        return self.sessions() if self.published else self.t.raw("charging_sessions")

    def table(self, name: str) -> DataFrame:
        got = self.wh.read_any(name, SCHEMAS[name])
        return got if got is not None else self.t.raw(name)

    def highest_log_id(self):
        """Highest audit id ever issued: stored or recorded, whichever is higher."""
        stored = self.table("session_audit_log").select(
            F.coalesce(F.max("log_id"), F.lit(0))).scalar()
        return F.greatest(stored, F.lit(self.wh.highest_issued("session_audit_log")))


def review_unpaid_sessions(spark: SparkSession, source_dir: str, min_amount=20, now=None,
                           user=None, target: str | None = None) -> DataFrame:
    """Payment review: purge, list unpaid sessions, escalate from 75, publish as one unit.

    1. Review rows of sessions pending payment are purged from the audit log.
    2. Completed sessions pending payment at ``min_amount`` or more are listed.
    3. Those costing 75 or more get an audit row and become OVERDUE.
    Audit log and sessions are published together. Returns the listed
    sessions, dearest first, with ``escalated`` set for those escalated.
    """
    target = _target(spark, target, "payment-review")
    wh = W.Warehouse(spark, target)
    state = _State(spark, source_dir, wh)
    sessions = state.sessions()
    audit = state.table("session_audit_log")
    customers = state.t.raw("customers")
    high = state.highest_log_id()
    unpaid = B.unpaid_sessions(sessions, customers, min_amount, ordered=False).checkpoint()
    new_rows = B.payment_review_audit(unpaid, audit, run_now(now), run_user(user))
    new_rows = new_rows.withColumn(
        "log_id", (F.col("log_id") - _stored_highest(audit) + high).cast("long"))
    version = wh.new_version()
    paths = {"session_audit_log": wh.table_path(version, "session_audit_log")}
    B.purge_payment_reviews(audit, sessions).unionByName(new_rows).write.parquet(
        paths["session_audit_log"])
    escalated = unpaid.where(F.col("total_cost") >= B.REVIEW_THRESHOLD)
    positions = _positions(escalated) if state.published else None
    if positions != []:
        changed = B.escalate_overdue(
            state.sessions(positions) if state.published else sessions, unpaid
        ).select(*BILLED_COLUMNS)
        paths.update(wh.write_sessions(version, changed, positions))
    issued = spark.read.schema(SCHEMAS["session_audit_log"]).parquet(paths["session_audit_log"])
    paths.update(wh.write_issued(version, "session_audit_log", high, issued, "log_id"))
    wh.publish(version, paths, replace=("session_audit_log",))
    return unpaid.select(
        *SESSION_KEY, "total_cost", "first_name", "last_name",
        (F.col("total_cost") >= B.REVIEW_THRESHOLD).alias("escalated"),
    ).orderBy(F.desc("total_cost"), *SESSION_KEY)


def _stored_highest(audit: DataFrame):
    """Highest stored log id as a scalar, 0 for an empty log."""
    return audit.select(F.coalesce(F.max("log_id"), F.lit(0))).scalar()


def apply_changes(state: _State, wh: W.Warehouse, changes: DataFrame, version: str,
                  extra_paths: dict[str, str] | None = None) -> tuple[DataFrame, dict]:
    """Apply a batch of status changes to the state; write the changed tables.

    Returns the transitions and the marker entries of the written tables.
    """
    spark = wh.spark
    # A change can only name a session in the range of its own start, so
    # only those ranges are read and rewritten.
    positions = _positions(changes) if state.published else None
    if positions == []:
        return spark.createDataFrame([], S.TRANSITION_SCHEMA), dict(extra_paths or {})
    sessions = state.sessions(positions)
    transitions = S.status_transitions(changes, sessions).checkpoint()
    paths = dict(extra_paths or {})
    valid = S.valid_changes(changes, sessions)
    updated = S.update_session_status(sessions, valid.select(
        "change_seq", *SESSION_KEY, "new_status")).select(*BILLED_COLUMNS)
    paths.update(wh.write_sessions(version, updated, positions))
    audit = state.table("session_audit_log")
    high = state.highest_log_id()
    new_rows = S.status_change_audit(transitions, audit).withColumn(
        "log_id", (F.col("log_id") - _stored_highest(audit) + high).cast("long"))
    if wh.read_any("session_audit_log", SCHEMAS["session_audit_log"]) is None:
        # First change to this warehouse: the stored log becomes its base part.
        base_path = wh.table_path(version, "session_audit_log_base")
        audit.write.parquet(base_path)
        paths["session_audit_log"] = base_path
    # New audit rows are appended as a part; earlier rows are not rewritten.
    audit_path = wh.table_path(version, "session_audit_log")
    new_rows.write.parquet(audit_path)
    paths[wh.part_key("session_audit_log", version)] = audit_path
    issued = spark.read.schema(SCHEMAS["session_audit_log"]).parquet(audit_path)
    paths.update(wh.write_issued(version, "session_audit_log", high, issued, "log_id"))
    conn_path = wh.table_path(version, "connectors")
    S.sync_connector_status(state.table("connectors"), transitions).write.parquet(conn_path)
    paths["connectors"] = conn_path
    return transitions, paths


PROGRESS = "change_progress"
PROGRESS_SCHEMA = "stream string, batch_id long, highest_seq long"


def read_progress(wh: W.Warehouse) -> dict:
    """The highest ``change_seq`` applied to the warehouse, and the stream batch that was last."""
    path = (wh.current() or {}).get(PROGRESS)
    if path is None:
        return {"stream": None, "batch_id": -1, "highest_seq": 0}
    return wh.spark.read.schema(PROGRESS_SCHEMA).json(path).first().asDict()


def write_progress(wh: W.Warehouse, version: str, changes: DataFrame, highest: int,
                   stream: str | None = None, batch_id: int = -1) -> dict[str, str]:
    """Record that ``changes`` are applied; return the marker entry."""
    path = wh.table_path(version, PROGRESS)
    top = F.greatest(F.coalesce(F.max("change_seq"), F.lit(highest)), F.lit(highest))
    changes.agg(top.cast("long").alias("highest_seq")).select(
        F.lit(stream).cast("string").alias("stream"), F.lit(batch_id).cast("long").alias("batch_id"),
        "highest_seq",
    ).coalesce(1).write.json(path)
    return {PROGRESS: path}


TRANSITION_COLUMNS = ["change_seq", "session_id", "session_start", "old_status", "new_status",
                      "changed_at", "changed_by"]


def apply_status_changes(spark: SparkSession, source_dir: str,
                         target: str | None = None) -> DataFrame:
    """Apply the change feed as the status trigger would and publish the three tables.

    Changes that this warehouse has applied before, by ``change_seq``, are
    skipped. Returns the real transitions, as logged in the audit log.
    """
    target = _target(spark, target, "status-changes")
    wh = W.Warehouse(spark, target)
    state = _State(spark, source_dir, wh)
    highest = read_progress(wh)["highest_seq"]
    seq = F.col("change_seq")
    changes = state.t.raw("session_status_changes").where(seq.isNull() | (seq > highest))
    version = wh.new_version()
    rejected_path = f"{target}/rejected/{version}"
    S.rejected_changes(changes, state.sessions(
        _positions(changes) if state.published else None)).write.parquet(rejected_path)
    transitions, paths = apply_changes(state, wh, changes, version)
    out_path = wh.table_path(version, "transitions")
    transitions.select(*TRANSITION_COLUMNS).write.parquet(out_path)
    paths["transitions"] = out_path
    paths.update(write_progress(wh, version, changes, highest))
    wh.publish(version, paths)
    return spark.read.parquet(out_path)


# ------------------------------------------------ results as SQL, for tests

def _tariffed_sql() -> str:
    from voltlake.plans.billing import _TARIFFED_SQL
    return _TARIFFED_SQL


REVIEW_UNPAID_SESSIONS_SQL = _tariffed_sql() + """
SELECT session_id, session_start, total_cost, first_name, last_name,
       total_cost >= 75 AS escalated
FROM unpaid
"""

INGEST_CHARGING_SESSIONS_SQL = _tariffed_sql() + """
SELECT b.session_id, b.session_start, b.customer_id, b.vehicle_id, b.connector_id, b.tariff_id,
       b.session_end, b.session_status, b.payment_status, b.energy_kwh, b.total_cost,
       CAST(CASE WHEN b.session_start < TIMESTAMP '2025-01-01 00:00:00' THEN 1
                 WHEN b.session_start < TIMESTAMP '2026-01-01 00:00:00' THEN 2
                 WHEN b.session_start < TIMESTAMP '2027-01-01 00:00:00' THEN 3 ELSE 4 END
            AS INTEGER) AS partition_position
FROM ts JOIN b ON b.session_id = ts.session_id AND b.session_start = ts.session_start
WHERE ts.session_id IS NOT NULL AND ts.session_start IS NOT NULL AND ts.customer_id IS NOT NULL
  AND ts.vehicle_id IS NOT NULL AND ts.connector_id IS NOT NULL AND ts.energy_kwh IS NOT NULL
  AND ts.session_status IN ('STARTED', 'COMPLETED', 'FAILED', 'CANCELLED')
  AND ts.payment_status IN ('PENDING', 'PAID', 'OVERDUE', 'WAIVED')
  AND EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = ts.customer_id)
  AND EXISTS (SELECT 1 FROM vehicles v WHERE v.vehicle_id = ts.vehicle_id)
  AND EXISTS (SELECT 1 FROM connectors k WHERE k.connector_id = ts.connector_id)
  AND EXISTS (SELECT 1 FROM tariffs t WHERE t.tariff_id = ts.tariff_id)
"""

INGEST_METER_READINGS_SQL = """
SELECT DISTINCT r.* FROM meter_readings r
WHERE r.reading_id IS NOT NULL AND r.reading_time IS NOT NULL
  AND EXISTS (SELECT 1 FROM charging_sessions s
              WHERE s.session_id = r.session_id AND s.session_start = r.session_start)
"""

INGEST_MAINTENANCE_TICKETS_SQL = """
SELECT DISTINCT m.* FROM maintenance_tickets m
WHERE m.ticket_id IS NOT NULL AND m.connector_id IS NOT NULL AND m.reported_at IS NOT NULL
  AND m.issue_code IS NOT NULL
  AND m.severity_level IN ('LOW', 'MEDIUM', 'HIGH', 'CRITICAL')
  AND m.ticket_status IN ('OPEN', 'IN_PROGRESS', 'RESOLVED', 'CLOSED')
  AND length(m.issue_code) <= 50
  AND (m.technician_name IS NULL OR length(m.technician_name) <= 100)
  AND (m.notes IS NULL OR length(m.notes) <= 1000)
  AND EXISTS (SELECT 1 FROM connectors c WHERE c.connector_id = m.connector_id)
"""


# ------------------------------------------------------------ full refresh

REBUILD_ORDER = [
    "customers", "stations", "tariffs", "vehicles", "connectors", "charging_sessions",
    "meter_readings", "maintenance_tickets", "session_audit_log",
]


def rebuild_warehouse(spark: SparkSession, source_dir: str, target: str | None = None,
                      buckets: int = 16) -> DataFrame:
    """Validate all nine raw tables in dependency order and publish them together.

    Rows breaking a rule, or whose reference finds no accepted parent, go
    to ``<target>/quarantine/<version>/<table>``. Sessions are billed and
    stored in four start ranges, sorted by status and start; readings are
    sorted by session start, session and time; stations and connectors are
    bucketed on ``station_id``; connectors carry the refreshed status.
    Returns the number of rows published per table.
    """
    target = _target(spark, target, "warehouse")
    wh = W.Warehouse(spark, target)
    version = wh.new_version()
    t = Tables(spark, source_dir)
    accepted: dict[str, DataFrame] = {}
    paths: dict[str, str] = {}
    for table in REBUILD_ORDER:
        rows, delivered = t.distinct(table), t.raw(table)
        if table == "charging_sessions":
            rows, delivered = (B.assign_tariff(r, accepted["connectors"]) for r in (rows, delivered))
        parents = {fk: accepted[p] for fk, p in PARENT_KEYS.get(table, {}).items()}
        flagged = store(LD.flag_rows(rows, table, parents, delivered=delivered), "flagged")
        LD.quarantined(flagged).write.parquet(f"{target}/quarantine/{version}/{table}")
        good = LD.accepted(flagged)
        if table == "charging_sessions":
            billed = B.bill_sessions(good, accepted["tariffs"]).select(*BILLED_COLUMNS)
            paths.update(wh.write_sessions(
                version, billed, order_by=("session_status", "session_start", "session_id")))
            accepted[table] = _version_sessions(wh, version)
            continue
        if table == "connectors":
            # Written after the tickets, with the refreshed status.
            accepted[table] = good.checkpoint()
            continue
        path = wh.table_path(version, table)
        if table == "meter_readings":
            order = ["session_start", "session_id", "reading_time", "reading_id"]
            W.write_sorted(good, path, cluster_by=order, order_by=order)
        elif table == "stations":
            W.write_bucketed(good, f"stations_{version.replace('-', '_')}", path, "station_id",
                             buckets)
        else:
            good.write.parquet(path)
        paths[table] = path
        accepted[table] = spark.read.schema(SCHEMAS[table]).parquet(path)
    refreshed = S.refresh_connector_status(
        accepted["connectors"], accepted["charging_sessions"], accepted["maintenance_tickets"])
    paths["connectors"] = wh.table_path(version, "connectors")
    W.write_bucketed(refreshed, f"connectors_{version.replace('-', '_')}", paths["connectors"],
                     "station_id", buckets)
    # All that later jobs added to an earlier load goes, and so does their progress.
    wh.publish(version, paths, replace=(*REBUILD_ORDER, "transitions", PROGRESS))
    counts = []
    for table in REBUILD_ORDER:
        df = (_version_sessions(wh, version) if table == "charging_sessions"
              else spark.read.schema(SCHEMAS[table]).parquet(paths[table]))
        counts.append(df.agg(F.lit(table).alias("table_name"),
                             F.count(F.lit(1)).alias("row_count")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def _version_sessions(wh: W.Warehouse, version: str) -> DataFrame:
    """The sessions written in ``version``, all ranges."""
    return W.read_range_partitioned(wh.spark, wh.table_path(version, "charging_sessions"),
                                    BILLED_SESSIONS).drop(W.RANGE_COLUMN)
