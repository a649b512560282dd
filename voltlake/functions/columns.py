"""Column expressions shared by the jobs.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; nothing is evaluated in Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from voltlake.schema import PRIMARY_KEYS

TS_TEXT = "yyyy-MM-dd HH:mm:ss"


def ts_literal(value: str) -> Column:
    """A zone-less timestamp literal from ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.lit(value).cast("timestamp_ntz")


def key_text(table: str, prefix: str | None = None) -> Column:
    """The primary key of a row as text: the id, or ``id|start`` for sessions.

    Timestamps render as ``yyyy-MM-dd HH:mm:ss`` and NULL parts as empty text.
    """
    cols = PRIMARY_KEYS[table]
    parts = []
    for c in cols:
        col = F.col(f"{prefix}.{c}") if prefix else F.col(c)
        if c in ("session_start",):
            parts.append(F.coalesce(F.date_format(col, TS_TEXT), F.lit("")))
        else:
            parts.append(F.coalesce(col.cast("string"), F.lit("")))
    return parts[0] if len(parts) == 1 else F.concat_ws("|", *parts)


def tariff_tier(start: Column, power: Column) -> Column:
    """Tariff tier of a session: night (4) by start hour 0-5, else by power."""
    return (
        F.when(F.hour(start) <= 5, F.lit(4))
        .when(power <= 22, F.lit(1))
        .when(power <= 150, F.lit(2))
        .when(power > 150, F.lit(3))
    )


def tariff_id_for(start: Column, power: Column) -> Column:
    """``(year - 2024) * 4 + tier``; kept even when the year has no price list."""
    return ((F.year(start) - 2024) * 4 + tariff_tier(start, power)).cast("long")


def billed_cost(status: Column, energy: Column, price: Column, fee: Column) -> Column:
    """Stored cost of a session by its status, rounded half up to cents."""
    return (
        F.when(status == "COMPLETED", F.round(energy * price + fee, 2))
        .when(status == "FAILED", F.round(energy * price, 2))
        .when(status.isin("STARTED", "CANCELLED"), F.lit(0))
        .cast("decimal(10,2)")
    )


def billed_payment_status(status: Column, stored: Column) -> Column:
    """Payment status as billing sets it; completed sessions keep their own."""
    return (
        F.when(status == "FAILED", F.lit("WAIVED"))
        .when(status == "STARTED", F.lit("PENDING"))
        .when(status == "CANCELLED", F.lit("WAIVED"))
        .otherwise(stored)
    )


def recomputed_cost(status: Column, energy: Column, price: Column, fee: Column) -> Column:
    """The cost function's rule: 0 when cancelled, the fee alone without energy."""
    return (
        F.when(status == "CANCELLED", F.lit(0))
        .when(energy > 0, energy * price + fee)
        .otherwise(fee)
    )


def text_or_empty(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def full_name(first: Column, last: Column) -> Column:
    """First name, one space, last name; a NULL part reads as empty text."""
    return F.concat(text_or_empty(first), F.lit(" "), text_or_empty(last))


def seeded_unit(seed: int, tag: str, *ids: Column) -> Column:
    """A repeatable uniform draw in [0, 1) from the seed, a tag and row ids.

    It hashes the values instead of drawing from a generator, so a row gets
    the same value however the data is partitioned or re-executed.
    """
    h = F.xxhash64(F.lit(seed), F.lit(tag), *ids)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def seeded_int(seed: int, tag: str, lo: int, hi: int, *ids: Column) -> Column:
    """A repeatable integer drawn uniformly from ``lo`` to ``hi`` inclusive."""
    h = F.xxhash64(F.lit(seed), F.lit(tag), *ids)
    return (F.pmod(h, F.lit(hi - lo + 1)) + lo).cast("long")


def seeded_decimal(seed: int, tag: str, lo: str, hi: str, scale: int, *ids: Column) -> Column:
    """A repeatable decimal drawn uniformly from [lo, hi) at ``scale`` places."""
    unit = 10 ** scale
    lo_u = round(float(lo) * unit)
    hi_u = round(float(hi) * unit)
    n = seeded_int(seed, tag, lo_u, hi_u - 1, *ids)
    return (n.cast(f"decimal(20,0)") / F.lit(unit)).cast(f"decimal(20,{scale})")


def add_seconds(ts: Column, seconds: Column) -> Column:
    return F.timestamp_add("SECOND", seconds, ts)
