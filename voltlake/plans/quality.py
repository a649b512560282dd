"""Quality-check jobs over a folder of raw tables.

The ``*_SQL`` constants restate each check in plain SQL, built from the same
rule tables in :mod:`voltlake.schema`, for comparison in tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltlake.operators import quality as Q
from voltlake.plans import jobs
from voltlake.schema import (
    DIGIT_BOUNDS,
    DOMAINS,
    FOREIGN_KEYS,
    PRIMARY_KEYS,
    REPORT_ORDER,
    REQUIRED,
    SCHEMAS,
    TEXT_BOUNDS,
    UNIQUE_KEYS,
)
from voltlake.session import new_work_dir
from voltlake.sources import warehouse as W
from voltlake.sources.tables import Tables, table_path


def raw_tables(spark: SparkSession, source_dir: str, names=REPORT_ORDER) -> dict[str, DataFrame]:
    t = Tables(spark, source_dir)
    return {n: t.raw(n) for n in names}


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows missing a required value, per table and column."""
    return Q.check_not_null(raw_tables(spark, source_dir))


def check_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status and severity values outside their allowed lists."""
    return Q.check_domains(raw_tables(spark, source_dir, list(DOMAINS)))


def check_type_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values too long or too large for their declared column size."""
    return Q.check_type_bounds(raw_tables(spark, source_dir))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose reference finds no parent row, under the eight foreign keys."""
    return Q.check_foreign_keys(raw_tables(spark, source_dir, REPORT_ORDER[:8]))


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Primary-key values held by more than one stored row."""
    return Q.check_primary_keys(raw_tables(spark, source_dir))


def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values of unique keys shared by several primary keys."""
    return Q.check_unique_keys(raw_tables(spark, source_dir, REPORT_ORDER[:4]))


def validate_warehouse(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write every rule's violations over all raw tables; publish the tables if there are none.

    The list is written to ``<target>/violations`` and returned. Only tables
    without any violation become the current ones of the warehouse in
    ``target``.
    """
    wh = W.Warehouse(spark, target or new_work_dir(spark, "validated"))
    version = wh.new_version()
    tables = raw_tables(spark, source_dir)
    path = f"{wh.root}/violations/{version}"
    Q.validate_warehouse(tables).write.parquet(path)
    found = spark.read.parquet(path)
    if found.isEmpty():
        paths = {name: table_path(source_dir, name) for name in tables if name != "charging_sessions"}
        paths |= wh.write_sessions(version, jobs.billed_raw(Tables(spark, source_dir)))
        wh.publish(version, paths)
    return found


def profile_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact column profile of the nine tables."""
    return Q.profile_tables(raw_tables(spark, source_dir))


def approx_profile_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column profile with sketch-based distinct counts, for tables at scale."""
    return Q.approx_profile_tables(raw_tables(spark, source_dir))


# ---- the same checks in SQL -------------------------------------------------

def key_sql(table: str, alias: str = "") -> str:
    p = f"{alias}." if alias else ""
    parts = []
    for k in PRIMARY_KEYS[table]:
        if k == "session_start":
            parts.append(f"coalesce(strftime({p}{k}, '%Y-%m-%d %H:%M:%S'), '')")
        else:
            parts.append(f"coalesce(CAST({p}{k} AS VARCHAR), '')")
    return " || '|' || ".join(parts)


def _lines(selects: list[str]) -> str:
    return "\nUNION ALL\n".join(selects)


CHECK_NOT_NULL_SQL = "SELECT DISTINCT * FROM (\n" + _lines([
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {key_sql(t)} AS row_key "
    f"FROM {t} WHERE {c} IS NULL"
    for t, cols in REQUIRED.items() for c in cols
]) + "\n)"

CHECK_DOMAINS_SQL = "SELECT DISTINCT * FROM (\n" + _lines([
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {key_sql(t)} AS row_key, "
    f"{c} AS bad_value FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN "
    f"({', '.join(repr(v) for v in allowed)})"
    for t, cols in DOMAINS.items() for c, allowed in cols.items()
]) + "\n)"

CHECK_TYPE_BOUNDS_SQL = "SELECT DISTINCT * FROM (\n" + _lines(
    [f"SELECT '{t}' AS table_name, '{c}' AS column_name, {key_sql(t)} AS row_key "
     f"FROM {t} WHERE length({c}) > {n}"
     for t, cols in TEXT_BOUNDS.items() for c, n in cols.items()]
    + [f"SELECT '{t}' AS table_name, '{c}' AS column_name, {key_sql(t)} AS row_key "
       f"FROM {t} WHERE abs({c}) >= {10 ** d}"
       for t, cols in DIGIT_BOUNDS.items() for c, d in cols.items()]
) + "\n)"


def _fk_child_sql(fk: str) -> str:
    child = FOREIGN_KEYS[fk][0]
    if fk != "sessions_tariff":
        return child
    return (
        "(SELECT s.*, CAST((year(s.session_start) - 2024) * 4 + CASE WHEN hour(s.session_start)"
        " <= 5 THEN 4 WHEN c.max_power_kw <= 22 THEN 1 WHEN c.max_power_kw <= 150 THEN 2"
        " WHEN c.max_power_kw > 150 THEN 3 END AS BIGINT) AS tariff_id FROM charging_sessions s"
        " LEFT JOIN connectors c ON c.connector_id = s.connector_id)"
    )


CHECK_FOREIGN_KEYS_SQL = "SELECT DISTINCT * FROM (\n" + _lines([
    f"SELECT '{child}' AS table_name, '{fk}' AS fk_name, {key_sql(child, 'x')} AS row_key "
    f"FROM {_fk_child_sql(fk)} x WHERE "
    + " AND ".join(f"x.{c} IS NOT NULL" for c in ccols)
    + f" AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE "
    + " AND ".join(f"p.{pc} = x.{cc}" for pc, cc in zip(pcols, ccols)) + ")"
    for fk, (child, ccols, parent, pcols) in FOREIGN_KEYS.items()
]) + "\n)"

CHECK_PRIMARY_KEYS_SQL = _lines([
    f"SELECT '{t}' AS table_name, {key_sql(t)} AS row_key, count(*) AS n_rows FROM {t} "
    f"WHERE " + " AND ".join(f"{k} IS NOT NULL" for k in PRIMARY_KEYS[t])
    + f" GROUP BY {', '.join(PRIMARY_KEYS[t])} HAVING count(*) > 1"
    for t in REPORT_ORDER
])


def _unique_value_sql(cols: list[str]) -> str:
    return " || '|' || ".join(f"CAST({c} AS VARCHAR)" for c in cols)


CHECK_UNIQUE_KEYS_SQL = _lines([
    f"SELECT '{name}' AS key_name, v AS key_value, count(DISTINCT k) AS n_keys FROM "
    f"(SELECT {_unique_value_sql(cols)} AS v, {PRIMARY_KEYS[t][0]} AS k FROM {t} WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in cols)
    + ") GROUP BY v HAVING count(DISTINCT k) > 1"
    for name, (t, cols) in UNIQUE_KEYS.items()
])

VALIDATE_WAREHOUSE_SQL = _lines([
    f"SELECT 'not_null' AS \"check\", table_name, column_name AS rule, row_key FROM ({CHECK_NOT_NULL_SQL})",
    f"SELECT 'domains', table_name, column_name, row_key FROM ({CHECK_DOMAINS_SQL})",
    f"SELECT 'type_bounds', table_name, column_name, row_key FROM ({CHECK_TYPE_BOUNDS_SQL})",
    f"SELECT 'foreign_keys', table_name, fk_name, row_key FROM ({CHECK_FOREIGN_KEYS_SQL})",
    f"SELECT 'primary_keys', table_name, '', row_key FROM ({CHECK_PRIMARY_KEYS_SQL})",
    "SELECT 'unique_keys', CASE key_name "
    + " ".join(f"WHEN '{n}' THEN '{t}'" for n, (t, _) in UNIQUE_KEYS.items())
    + f" END, key_name, key_value FROM ({CHECK_UNIQUE_KEYS_SQL})",
])


def _render_sql(col: str, dtype: str) -> str:
    if dtype == "timestamp_ntz":
        return f"strftime({col}, '%Y-%m-%d %H:%M:%S')"
    if dtype == "string":
        return col
    return f"CAST({col} AS VARCHAR)"


PROFILE_TABLES_SQL = _lines([
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, count(*) AS n_rows, "
    f"count(*) - count({f.name}) AS n_nulls, count(DISTINCT {f.name}) AS n_distinct, "
    f"{_render_sql(f'min({f.name})', f.dataType.simpleString())} AS min_value, "
    f"{_render_sql(f'max({f.name})', f.dataType.simpleString())} AS max_value FROM {t}"
    for t in REPORT_ORDER for f in SCHEMAS[t].fields
])
