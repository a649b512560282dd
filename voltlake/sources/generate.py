"""Seeded generation of a consistent charging warehouse at any size.

Every random value is a hash of the seed, a tag and the row's id
(:func:`voltlake.functions.columns.seeded_int`), so a row is the same
however the work is split, retried or re-run. Rows are numbered by
distributed ranking, and references between tables are equi-joins on those
ranks, so each generator is a shuffle join whose size grows with its
inputs; nothing passes through the driver.

The name, place and note lists carry no logic; only their lengths matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.functions.columns import add_seconds, seeded_decimal, seeded_int
from voltlake.operators import billing as B
from voltlake.operators import keys as K
from voltlake.operators.rows import run_now
from voltlake.schema import SCHEMAS

DAY = 86400

FIRST_NAMES = [
    "Ada", "Bruno", "Chiara", "Dario", "Elena", "Filip", "Greta", "Hugo", "Ines", "Jonas",
    "Katja", "Luca", "Mira", "Nils", "Olga", "Pavel", "Rosa", "Stefan", "Tea", "Viktor",
]
LAST_NAMES = [
    "Amsel", "Berger", "Castell", "Dvorak", "Eder", "Fischer", "Gruber", "Horvat", "Ivanic",
    "Jelinek", "Kovac", "Lindner", "Moser", "Novak", "Oberer", "Pichler", "Rainer", "Sommer",
    "Tomic", "Weber",
]
# Country and city pairs of customers.
CUSTOMER_PLACES = [
    ("Austria", "Graz"), ("Austria", "Linz"), ("Slovenia", "Maribor"), ("Slovenia", "Celje"),
    ("Croatia", "Rijeka"), ("Croatia", "Osijek"), ("Hungary", "Gyor"), ("Hungary", "Pecs"),
    ("Czechia", "Brno"), ("Slovakia", "Kosice"),
]
# Brand, model and battery capacity in kWh of the twelve vehicle models, by
# model number 1-12; the capacities are 57, 77, 74, 81, 77, 60, 39, 66, 69,
# 82, 61 and 50 kWh.
VEHICLE_MODELS = [
    ("Volta", "City", 57), ("Volta", "Tour", 77), ("Kestrel", "One", 74),
    ("Kestrel", "Max", 81), ("Norda", "E5", 77), ("Norda", "E3", 60),
    ("Pico", "Mini", 39), ("Pico", "Plus", 66), ("Aurel", "S", 69),
    ("Aurel", "X", 82), ("Brisa", "Lite", 61), ("Brisa", "Go", 50),
]
# Region and city pairs of stations.
STATION_PLACES = [
    ("Styria", "Graz"), ("Upper Austria", "Linz"), ("Carinthia", "Klagenfurt"),
    ("Tyrol", "Innsbruck"), ("Salzburg", "Salzburg"), ("Vienna", "Vienna"),
    ("Drava", "Maribor"), ("Central Slovenia", "Ljubljana"), ("Istria", "Pula"),
    ("Zagreb", "Zagreb"), ("Vas", "Szombathely"), ("Moravia", "Brno"),
]
OPERATORS = ["Ampere Lane", "Northgrid", "Parkstrom", "Sunrise Charging", "Quaywatt"]
# Issue code and note pairs of maintenance tickets.
ISSUES = [
    ("CABLE_WEAR", "Charging cable sheath worn near the handle"),
    ("RFID_FAIL", "Card reader does not accept cards"),
    ("DISPLAY", "Screen stays dark after reboot"),
    ("COOLING", "Cooling fan noisy, power derated"),
    ("GROUND_FAULT", "Residual current device tripped"),
    ("COMMS", "Lost connection to the backend"),
    ("CONNECTOR_LOCK", "Plug lock does not release"),
    ("METER", "Energy meter reports implausible values"),
]
# Connector slots of every station: label, type and power in kW.
CONNECTOR_SLOTS = [("C01", "TYPE2_AC", 22), ("C02", "CCS2_DC", 150), ("C03", "CCS2_ULTRA", 350)]
# Price list tiers: name, price per kWh in the first year, session fee, idle fee per minute.
TARIFF_TIERS = [
    ("AC_STANDARD", "0.28", "1.00", "0.10"),
    ("DC_FAST", "0.39", "1.50", "0.15"),
    ("DC_ULTRA", "0.51", "2.50", "0.20"),
    ("OFFPEAK_FLEET", "0.24", "0.75", "0.08"),
]
FIRST_TARIFF_YEAR = 2024


def _pick(values: list, index: Column) -> Column:
    """``values[index]`` for a 0-based index column."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), (index + 1).cast("int"))


def _ts(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")


def _days_after(base: str, seed: int, tag: str, max_day: int, i: Column) -> Column:
    """``base`` plus a whole number of days drawn from 0 to ``max_day``."""
    return add_seconds(_ts(base), seeded_int(seed, tag, 0, max_day, i) * DAY)


def ranked_ids(df: DataFrame, column: str, rank: str = "i") -> DataFrame:
    """Distinct non-NULL values of ``column`` with their 1-based ascending rank."""
    ids = df.select(column).where(F.col(column).isNotNull()).distinct()
    return K.assign_surrogate_keys(ids, [column], start_after=0, id_col=rank)


def _sequence(spark: SparkSession, n: int) -> DataFrame:
    return spark.range(1, n + 1).withColumnRenamed("id", "i")


def generate_customers(customer_ids: DataFrame, seed: int = 42) -> DataFrame:
    """One customer per given id: cycled names and places, unique email and phone."""
    r = ranked_ids(customer_ids, "customer_id")
    i = F.col("i")
    place = F.pmod(i - 1, len(CUSTOMER_PLACES))
    return r.select(
        F.col("customer_id").cast("long"),
        _pick(FIRST_NAMES, F.pmod(i - 1, 20)).alias("first_name"),
        _pick(LAST_NAMES, F.pmod(F.floor((i - 1) / 20), 20)).alias("last_name"),
        F.concat(F.lit("customer_"), i.cast("string"), F.lit("@example.com")).alias("email"),
        F.concat(F.lit("+"), (i + 300000000).cast("string")).alias("phone"),
        _pick([c for c, _ in CUSTOMER_PLACES], place).alias("country"),
        _pick([c for _, c in CUSTOMER_PLACES], place).alias("city"),
        _days_after("2023-01-01 00:00:00", seed, "customer_registered", 1199, i)
        .alias("registration_at"),
    )


def generate_vehicles(customers: DataFrame, n: int = 12000, seed: int = 42) -> DataFrame:
    """``n`` vehicles owned round-robin by the customers in id order."""
    spark = customers.sparkSession
    owners = ranked_ids(customers, "customer_id", "owner_rank")
    n_owners = owners.select(F.count(F.lit(1))).scalar()
    i = F.col("i")
    m = F.pmod(i - 1, len(VEHICLE_MODELS))
    v = _sequence(spark, n).withColumn("owner_rank", F.pmod(i - 1, n_owners) + 1)
    return v.join(owners, "owner_rank").select(
        i.alias("vehicle_id"),
        F.col("customer_id").cast("long"),
        F.concat(F.lit("EV"), F.format_string("%06d", i)).alias("plate_number"),
        _pick([b for b, _, _ in VEHICLE_MODELS], m).alias("brand"),
        _pick([x for _, x, _ in VEHICLE_MODELS], m).alias("model_name"),
        _pick([c for _, _, c in VEHICLE_MODELS], m).cast("decimal(8,2)")
        .alias("battery_capacity_kwh"),
        (F.pmod(i, 8) + 2018).cast("int").alias("model_year"),
        _days_after("2023-01-01 00:00:00", seed, "vehicle_created", 1199, i).alias("created_at"),
    )


def generate_stations(station_ids: DataFrame, seed: int = 42) -> DataFrame:
    """One station per given id: unique code and name, cycled places and operators."""
    r = ranked_ids(station_ids, "station_id")
    i = F.col("i")
    place = F.pmod(i - 1, len(STATION_PLACES))
    return r.select(
        F.col("station_id").cast("long"),
        F.concat(F.lit("STN-"), F.format_string("%04d", i)).alias("station_code"),
        F.concat(F.lit("Charging Hub "), i.cast("string")).alias("station_name"),
        _pick(OPERATORS, F.pmod(i - 1, len(OPERATORS))).alias("operator_name"),
        _pick([p for p, _ in STATION_PLACES], place).alias("region_name"),
        _pick([c for _, c in STATION_PLACES], place).alias("city"),
        seeded_decimal(seed, "station_lat", "45", "51", 6, i).cast("decimal(10,6)").alias("latitude"),
        seeded_decimal(seed, "station_lon", "14", "22", 6, i).cast("decimal(10,6)")
        .alias("longitude"),
        _days_after("2022-01-01 00:00:00", seed, "station_opened", 999, i).alias("opened_at"),
        _days_after("2022-01-01 00:00:00", seed, "station_created", 999, i).alias("created_at"),
    )


def generate_connectors(station_ids: DataFrame, seed: int = 42) -> DataFrame:
    """Three connectors per station (22, 150, 350 kW) with a status from (station + slot) mod 24."""
    s = F.col("station_id")
    j = F.col("pos") + 1
    cycle = F.pmod(s + j, 24)
    slots = F.array(*[F.lit(k) for k in range(len(CONNECTOR_SLOTS))])
    return (
        station_ids.select("station_id").where(s.isNotNull()).distinct()
        .select(s, F.posexplode(slots).alias("pos", "_slot"))
        .select(
            ((s - 1) * 3 + j).cast("long").alias("connector_id"),
            s.cast("long").alias("station_id"),
            _pick([lbl for lbl, _, _ in CONNECTOR_SLOTS], F.col("pos")).alias("connector_label"),
            _pick([t for _, t, _ in CONNECTOR_SLOTS], F.col("pos")).alias("connector_type"),
            _pick([p for _, _, p in CONNECTOR_SLOTS], F.col("pos")).cast("decimal(8,2)")
            .alias("max_power_kw"),
            F.when(cycle == 0, "FAULT").when(cycle <= 2, "MAINTENANCE").when(cycle == 3, "IN_USE")
            .otherwise("AVAILABLE").alias("connector_status"),
            _days_after("2022-01-01 00:00:00", seed, "connector_installed", 899,
                        (s - 1) * 3 + j).alias("installed_at"),
        )
    )


def generate_tariffs(tariff_ids: DataFrame, now=None) -> DataFrame:
    """The price list row of every given tariff id: year and tier from the id."""
    k = F.col("tariff_id")
    tier = F.pmod(k - 1, 4)
    year = F.floor((k - 1) / 4) + FIRST_TARIFF_YEAR
    first_price = _pick([p for _, p, _, _ in TARIFF_TIERS], tier).cast("decimal(8,2)")
    raise_per_year = ((year - FIRST_TARIFF_YEAR).cast("decimal(8,0)") * F.lit("0.01")
                      .cast("decimal(3,2)"))
    return (
        tariff_ids.select("tariff_id").where(k >= 1).distinct()
        .select(
            k.cast("long"),
            F.concat(_pick([n for n, _, _, _ in TARIFF_TIERS], tier), F.lit("_"),
                     year.cast("string")).alias("tariff_name"),
            (first_price + raise_per_year).cast("decimal(8,2)").alias("price_per_kwh"),
            _pick([f for _, _, f, _ in TARIFF_TIERS], tier).cast("decimal(8,2)")
            .alias("session_fee"),
            _pick([f for _, _, _, f in TARIFF_TIERS], tier).cast("decimal(8,2)")
            .alias("idle_fee_per_min"),
            F.make_timestamp_ntz(year.cast("int"), F.lit(1), F.lit(1), F.lit(0), F.lit(0),
                                 F.lit(0)).alias("active_from"),
            F.make_timestamp_ntz(year.cast("int"), F.lit(12), F.lit(31), F.lit(0), F.lit(0),
                                 F.lit(0)).alias("active_to"),
            run_now(now).alias("created_at"),
        )
    )


def _uniform(seed: int, tag: str, lo: str, hi: str, i: Column) -> Column:
    """A decimal drawn from [lo, hi) at six places."""
    return seeded_decimal(seed, tag, lo, hi, 6, i)


def generate_sessions(vehicles: DataFrame, connectors: DataFrame, tariffs: DataFrame,
                      n: int = 100000, seed: int = 42) -> DataFrame:
    """``n`` sessions cycling over vehicles and connectors, billed by the price list."""
    spark = vehicles.sparkSession
    v = K.assign_surrogate_keys(
        vehicles.select("vehicle_id", "customer_id", "battery_capacity_kwh")
        .where(F.col("vehicle_id").isNotNull()).dropDuplicates(["vehicle_id"]),
        ["vehicle_id"], 0, "vehicle_rank",
    )
    c = K.assign_surrogate_keys(
        connectors.select("connector_id", "max_power_kw")
        .where(F.col("connector_id").isNotNull()).dropDuplicates(["connector_id"]),
        ["connector_id"], 0, "connector_rank",
    )
    n_v = v.select(F.count(F.lit(1))).scalar()
    n_c = c.select(F.count(F.lit(1))).scalar()
    i = F.col("i")
    base = (
        _sequence(spark, n)
        .withColumn("vehicle_rank", F.pmod(i - 1, n_v) + 1)
        .withColumn("connector_rank", F.pmod(i - 1, n_c) + 1)
        .join(v, "vehicle_rank").join(c, "connector_rank")
    )
    kw = F.col("max_power_kw")
    cycle = F.pmod(i, 20)
    status = (F.when(cycle == 0, "FAILED").when(cycle == 1, "CANCELLED")
              .when(cycle <= 3, "STARTED").otherwise("COMPLETED"))
    minutes = (
        F.when(kw <= 22, seeded_int(seed, "minutes_ac", 45, 240, i))
        .when(kw <= 150, seeded_int(seed, "minutes_dc", 20, 95, i))
        .otherwise(seeded_int(seed, "minutes_ultra", 10, 55, i))
    )
    start = add_seconds(_ts("2024-01-01 00:00:00"),
                        seeded_int(seed, "session_start", 0, 1095 * DAY - 1, i))
    cap = F.col("battery_capacity_kwh")
    hours = F.col("minutes").cast("decimal(10,0)") / F.lit(60)
    energy = (
        F.when(F.col("session_status") == "COMPLETED",
               F.least(cap * _uniform(seed, "e_cap", ".20", ".90", i),
                       kw * hours * _uniform(seed, "e_power", ".55", ".92", i)))
        .when(F.col("session_status") == "STARTED",
              F.least(cap * _uniform(seed, "e_cap_started", ".05", ".35", i),
                      kw * hours * _uniform(seed, "e_power_started", ".30", ".70", i)))
        .when(F.col("session_status") == "FAILED", _uniform(seed, "e_failed", ".2", "6", i))
        .otherwise(_uniform(seed, "e_cancelled", "0", "1.5", i))
    )
    pay = F.pmod(i, 10)
    sessions = (
        base.withColumn("session_status", status)
        .withColumn("minutes", minutes)
        .withColumn("session_start", start)
        .select(
            i.alias("session_id"), "session_start", F.col("customer_id").cast("long"),
            F.col("vehicle_id").cast("long"), F.col("connector_id").cast("long"),
            F.when(F.col("session_status") == "STARTED", F.lit(None).cast("timestamp_ntz"))
            .otherwise(add_seconds(F.col("session_start"), F.col("minutes") * 60))
            .alias("session_end"),
            "session_status",
            F.when(pay == 0, "OVERDUE").when(pay <= 2, "PENDING").when(pay == 3, "WAIVED")
            .otherwise("PAID").alias("payment_status"),
            F.round(energy, 3).cast("decimal(10,3)").alias("energy_kwh"),
        )
    )
    billed = B.billed_sessions(sessions, connectors.select("connector_id", "max_power_kw")
                               .dropDuplicates(["connector_id"]), tariffs)
    return billed.select(
        "session_id", "session_start", "customer_id", "vehicle_id", "connector_id", "tariff_id",
        "session_end", "session_status", "payment_status", "energy_kwh", "total_cost",
    )


def generate_tickets(connectors: DataFrame, n: int = 3000, seed: int = 42) -> DataFrame:
    """``n`` tickets cycling over the connectors in id order."""
    spark = connectors.sparkSession
    c = ranked_ids(connectors, "connector_id", "connector_rank")
    n_c = c.select(F.count(F.lit(1))).scalar()
    i = F.col("i")
    sev = F.pmod(i, 8)
    st = F.pmod(i, 10)
    issue = F.pmod(i - 1, len(ISSUES))
    status = (F.when(st == 0, "OPEN").when(st <= 2, "IN_PROGRESS").when(st == 3, "RESOLVED")
              .otherwise("CLOSED"))
    reported = add_seconds(_ts("2024-01-01 00:00:00"),
                           seeded_int(seed, "ticket_reported", 0, 1095 * DAY - 1, i))
    return (
        _sequence(spark, n).withColumn("connector_rank", F.pmod(i - 1, n_c) + 1)
        .join(c, "connector_rank")
        .withColumn("reported_at", reported)
        .withColumn("ticket_status", status)
        .select(
            i.alias("ticket_id"), F.col("connector_id").cast("long"), "reported_at",
            F.when(sev == 0, "CRITICAL").when(sev <= 2, "HIGH").when(sev <= 4, "MEDIUM")
            .otherwise("LOW").alias("severity_level"),
            _pick([x for x, _ in ISSUES], issue).alias("issue_code"),
            "ticket_status",
            F.when(F.col("ticket_status").isin("RESOLVED", "CLOSED"),
                   add_seconds(F.col("reported_at"),
                               seeded_int(seed, "ticket_resolved", DAY // 10, 12 * DAY - 1, i)))
            .alias("resolved_at"),
            F.concat(F.lit("Tech_"), F.format_string("%03d", F.pmod(i, 120) + 1))
            .alias("technician_name"),
            _pick([x for _, x in ISSUES], issue).alias("notes"),
        )
    )


def _reading_power(seed: int, tag: str, lo: str, hi: str, kw: Column, key: Column) -> Column:
    return F.round(kw * seeded_decimal(seed, tag, lo, hi, 6, key), 2).cast("decimal(8,2)")


def baseline_readings(sessions: DataFrame, connectors: DataFrame, seed: int = 42) -> DataFrame:
    """One reading per session whose connector exists, ids in session-key order.

    ``sessions`` must hold each session row once.
    """
    power = connectors.select("connector_id", "max_power_kw").dropDuplicates(["connector_id"])
    s = sessions.join(power, "connector_id")
    start, end = F.col("session_start"), F.col("session_end")
    status, e = F.col("session_status"), F.col("energy_kwh")
    span = F.timestamp_diff("SECOND", start, end)
    time = (
        F.when(status == "COMPLETED",
               F.when(end.isNull(), add_seconds(start, F.lit(600)))
               .otherwise(add_seconds(start, F.floor(span * F.lit("0.55").cast("decimal(3,2)")).cast("long"))))
        .when(status == "STARTED", add_seconds(start, F.lit(900)))
        .otherwise(add_seconds(start, F.lit(300)))
    )
    cum = (
        F.when(status == "COMPLETED", F.greatest(F.round(e * F.lit("0.55").cast("decimal(3,2)"), 3),
                                                  F.lit("0.150").cast("decimal(10,3)")))
        .when(status == "STARTED", F.greatest(F.round(e * F.lit("0.40").cast("decimal(3,2)"), 3),
                                              F.lit("0.100").cast("decimal(10,3)")))
        .otherwise(F.greatest(F.round(e * F.lit("0.20").cast("decimal(3,2)"), 3),
                              F.lit("0.050").cast("decimal(10,3)")))
    )
    key = F.xxhash64("session_id", "session_start")
    rows = s.select(
        "session_id", "session_start", time.alias("reading_time"),
        _reading_power(seed, "baseline_power", ".45", ".95", F.col("max_power_kw"), key)
        .alias("connector_power_kw"),
        cum.cast("decimal(10,3)").alias("cumulative_kwh"),
    )
    return K.assign_surrogate_keys(rows, ["session_id", "session_start"], 0, "reading_id").select(
        *SCHEMAS["meter_readings"].fieldNames()
    )


def closing_readings(sessions: DataFrame, connectors: DataFrame, first_id, n: int = 10000,
                     seed: int = 42) -> DataFrame:
    """A near-final reading for the first ``n`` completed sessions whose connector exists.

    ``sessions`` must hold each session row once; ``first_id`` is the id of
    the first new reading (an int or a scalar column). The first ``n`` are
    picked by their number, so no task has to hold them all.
    """
    power = connectors.select("connector_id", "max_power_kw").dropDuplicates(["connector_id"])
    s = sessions.where(F.col("session_status") == "COMPLETED").join(power, "connector_id")
    start, end = F.col("session_start"), F.col("session_end")
    five = add_seconds(start, F.lit(300))
    time = F.when(end.isNull(), five).otherwise(F.greatest(five, add_seconds(end, F.lit(-120))))
    key = F.xxhash64("session_id", "session_start")
    rows = s.select(
        "session_id", "session_start", time.alias("reading_time"),
        _reading_power(seed, "closing_power", ".35", ".90", F.col("max_power_kw"), key)
        .alias("connector_power_kw"),
        F.col("energy_kwh").cast("decimal(10,3)").alias("cumulative_kwh"),
    )
    numbered = K.assign_surrogate_keys(rows, ["session_id", "session_start"], first_id - 1, "reading_id")
    return numbered.where(F.col("reading_id") < first_id + n).select(
        *SCHEMAS["meter_readings"].fieldNames())
