"""Declared schemas and table rules of the charging warehouse.

Every rule the quality checks, loaders and writers enforce is held here as
data: column types, required columns, text bounds, allowed status values,
primary, unique and foreign keys, and column defaults.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

L = LongType()
S = StringType()
TS = TimestampNTZType()
I = IntegerType()


def _d(p: int, s: int) -> DecimalType:
    return DecimalType(p, s)


def _struct(*cols: tuple) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, StructType] = {
    "customers": _struct(
        ("customer_id", L), ("first_name", S), ("last_name", S), ("email", S),
        ("phone", S), ("country", S), ("city", S), ("registration_at", TS),
    ),
    "vehicles": _struct(
        ("vehicle_id", L), ("customer_id", L), ("plate_number", S), ("brand", S),
        ("model_name", S), ("battery_capacity_kwh", _d(8, 2)), ("model_year", I),
        ("created_at", TS),
    ),
    "stations": _struct(
        ("station_id", L), ("station_code", S), ("station_name", S),
        ("operator_name", S), ("region_name", S), ("city", S),
        ("latitude", _d(10, 6)), ("longitude", _d(10, 6)), ("opened_at", TS),
        ("created_at", TS),
    ),
    "connectors": _struct(
        ("connector_id", L), ("station_id", L), ("connector_label", S),
        ("connector_type", S), ("max_power_kw", _d(8, 2)), ("connector_status", S),
        ("installed_at", TS),
    ),
    "tariffs": _struct(
        ("tariff_id", L), ("tariff_name", S), ("price_per_kwh", _d(8, 2)),
        ("session_fee", _d(8, 2)), ("idle_fee_per_min", _d(8, 2)),
        ("active_from", TS), ("active_to", TS), ("created_at", TS),
    ),
    "charging_sessions": _struct(
        ("session_id", L), ("session_start", TS), ("customer_id", L),
        ("vehicle_id", L), ("connector_id", L), ("session_end", TS),
        ("session_status", S), ("payment_status", S), ("energy_kwh", _d(10, 3)),
    ),
    "meter_readings": _struct(
        ("reading_id", L), ("session_id", L), ("session_start", TS),
        ("reading_time", TS), ("connector_power_kw", _d(8, 2)),
        ("cumulative_kwh", _d(10, 3)),
    ),
    "maintenance_tickets": _struct(
        ("ticket_id", L), ("connector_id", L), ("reported_at", TS),
        ("severity_level", S), ("issue_code", S), ("ticket_status", S),
        ("resolved_at", TS), ("technician_name", S), ("notes", S),
    ),
    "session_audit_log": _struct(
        ("log_id", L), ("session_id", L), ("session_start", TS),
        ("action_type", S), ("old_status", S), ("new_status", S),
        ("changed_at", TS), ("changed_by", S), ("details", S),
    ),
    "session_status_changes": _struct(
        ("change_seq", L), ("session_id", L), ("session_start", TS),
        ("new_status", S), ("changed_at", TS), ("changed_by", S),
    ),
}

# The nine warehouse tables in dependency order (parents before children).
WAREHOUSE_TABLES = [
    "customers", "stations", "tariffs", "vehicles", "connectors",
    "charging_sessions", "meter_readings", "maintenance_tickets", "session_audit_log",
]

# The nine tables in the order reports list them.
REPORT_ORDER = [
    "customers", "vehicles", "stations", "connectors", "tariffs",
    "charging_sessions", "meter_readings", "maintenance_tickets", "session_audit_log",
]

# Stored billed sessions carry the assigned tariff and the stored cost.
BILLED_SESSIONS = StructType(
    SCHEMAS["charging_sessions"].fields[:5]
    + [StructField("tariff_id", L, True)]
    + SCHEMAS["charging_sessions"].fields[5:]
    + [StructField("total_cost", _d(10, 2), True)]
)

PRIMARY_KEYS: dict[str, list[str]] = {
    "customers": ["customer_id"],
    "vehicles": ["vehicle_id"],
    "stations": ["station_id"],
    "connectors": ["connector_id"],
    "tariffs": ["tariff_id"],
    "charging_sessions": ["session_id", "session_start"],
    "meter_readings": ["reading_id"],
    "maintenance_tickets": ["ticket_id"],
    "session_audit_log": ["log_id"],
    "session_status_changes": ["change_seq"],
}

REQUIRED: dict[str, list[str]] = {
    "customers": ["customer_id", "first_name", "last_name", "email"],
    "vehicles": ["vehicle_id", "customer_id", "plate_number", "brand", "model_name",
                 "battery_capacity_kwh"],
    "stations": ["station_id", "station_code", "station_name", "operator_name",
                 "region_name", "city"],
    "connectors": ["connector_id", "station_id", "connector_label", "connector_type",
                   "max_power_kw", "connector_status"],
    "tariffs": ["tariff_id", "tariff_name", "price_per_kwh", "session_fee",
                "idle_fee_per_min", "active_from"],
    "charging_sessions": ["session_id", "session_start", "customer_id", "vehicle_id",
                          "connector_id", "session_status", "payment_status", "energy_kwh"],
    "meter_readings": ["reading_id", "session_id", "session_start", "reading_time"],
    "maintenance_tickets": ["ticket_id", "connector_id", "reported_at", "severity_level",
                            "issue_code", "ticket_status"],
    "session_audit_log": ["log_id", "action_type"],
}

# Allowed values of the status and severity columns.
CONNECTOR_STATUSES = ["AVAILABLE", "IN_USE", "FAULT", "MAINTENANCE"]
SESSION_STATUSES = ["STARTED", "COMPLETED", "FAILED", "CANCELLED"]
PAYMENT_STATUSES = ["PENDING", "PAID", "OVERDUE", "WAIVED"]
SEVERITY_LEVELS = ["LOW", "MEDIUM", "HIGH", "CRITICAL"]
TICKET_STATUSES = ["OPEN", "IN_PROGRESS", "RESOLVED", "CLOSED"]

DOMAINS: dict[str, dict[str, list[str]]] = {
    "connectors": {"connector_status": CONNECTOR_STATUSES},
    "charging_sessions": {"session_status": SESSION_STATUSES,
                          "payment_status": PAYMENT_STATUSES},
    "maintenance_tickets": {"severity_level": SEVERITY_LEVELS,
                            "ticket_status": TICKET_STATUSES},
}

# Declared maximum length, in characters, of the text columns.
TEXT_BOUNDS: dict[str, dict[str, int]] = {
    "customers": {"first_name": 100, "last_name": 100, "email": 200, "phone": 50,
                  "country": 100, "city": 100},
    "vehicles": {"plate_number": 30, "brand": 100, "model_name": 100},
    "stations": {"station_code": 40, "station_name": 200, "operator_name": 150,
                 "region_name": 100, "city": 100},
    "connectors": {"connector_label": 30, "connector_type": 30, "connector_status": 20},
    "tariffs": {"tariff_name": 100},
    "charging_sessions": {"session_status": 20, "payment_status": 20},
    "maintenance_tickets": {"severity_level": 20, "issue_code": 50, "ticket_status": 20,
                            "technician_name": 100, "notes": 1000},
    "session_audit_log": {"action_type": 50, "old_status": 20, "new_status": 20,
                          "changed_by": 100, "details": 1000},
}

# Integer columns with a declared digit count: (table, column) -> digits.
DIGIT_BOUNDS: dict[str, dict[str, int]] = {"vehicles": {"model_year": 4}}

# Unique keys other than the primary key: key_name -> (table, columns).
UNIQUE_KEYS: dict[str, tuple[str, list[str]]] = {
    "customers_email": ("customers", ["email"]),
    "vehicles_plate": ("vehicles", ["plate_number"]),
    "stations_code": ("stations", ["station_code"]),
    "connectors_label": ("connectors", ["station_id", "connector_label"]),
}

# Foreign keys: fk_name -> (child table, child columns, parent table, parent columns).
# The session tariff is not delivered; it is the tariff the assignment rule picks.
FOREIGN_KEYS: dict[str, tuple[str, list[str], str, list[str]]] = {
    "vehicles_customer": ("vehicles", ["customer_id"], "customers", ["customer_id"]),
    "connectors_station": ("connectors", ["station_id"], "stations", ["station_id"]),
    "sessions_customer": ("charging_sessions", ["customer_id"], "customers", ["customer_id"]),
    "sessions_vehicle": ("charging_sessions", ["vehicle_id"], "vehicles", ["vehicle_id"]),
    "sessions_connector": ("charging_sessions", ["connector_id"], "connectors", ["connector_id"]),
    "sessions_tariff": ("charging_sessions", ["tariff_id"], "tariffs", ["tariff_id"]),
    "readings_session": ("meter_readings", ["session_id", "session_start"],
                         "charging_sessions", ["session_id", "session_start"]),
    "tickets_connector": ("maintenance_tickets", ["connector_id"], "connectors", ["connector_id"]),
}

# Declared column defaults. "now" and "user" stand for the run's clock and user.
DEFAULTS: dict[str, dict[str, object]] = {
    "customers": {"registration_at": "now"},
    "vehicles": {"created_at": "now"},
    "stations": {"created_at": "now"},
    "connectors": {"connector_status": "AVAILABLE"},
    "tariffs": {"session_fee": "0", "idle_fee_per_min": "0", "created_at": "now"},
    "charging_sessions": {"session_status": "STARTED", "payment_status": "PENDING",
                          "energy_kwh": "0", "total_cost": "0"},
    "maintenance_tickets": {"ticket_status": "OPEN"},
    "session_audit_log": {"changed_at": "now", "changed_by": "user"},
}

# Session storage ranges: (partition name, position, exclusive upper bound).
SESSION_RANGES = [
    ("p_sessions_2024", 1, "2025-01-01 00:00:00"),
    ("p_sessions_2025", 2, "2026-01-01 00:00:00"),
    ("p_sessions_2026", 3, "2027-01-01 00:00:00"),
    ("p_sessions_future", 4, None),
]
