"""Typing landed order files (all text) into the silver order schema.

Landed rows come from several producers, so each field accepts the formats
seen in practice and turns anything else into NULL instead of failing the
load.  Rows whose ``order_id`` cannot be read are not typed at all: they go
to quarantine with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LANDING_COLUMNS = [
    "order_id", "shopper_uuid", "merchant_id", "created_at", "order_value",
    "is_fraud", "is_rejected", "file_name", "landed_at",
]

# Accepted timestamp layouts of landed created_at text.
ISO_SPACE = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"
ISO_T = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})Z?$"
DAY_FIRST = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})$"
# Flag spellings read as 1 and as 0 (after trimming and lower-casing).
TRUE_WORDS = ["1", "true", "yes"]
FALSE_WORDS = ["0", "false", "no"]


def strip_ws(c: Column) -> Column:
    """Trim leading and trailing white space (not only blanks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def order_id_text(raw: Column) -> Column:
    """The id text after trimming and removing one leading ``ORD-``."""
    return F.regexp_replace(strip_ws(raw), r"^ORD-", "")


def quarantine_reason(raw: Column) -> Column:
    """Why a landed ``order_id`` is unusable, or NULL when it can be read."""
    t = strip_ws(raw)
    digits = order_id_text(raw)
    return (
        F.when(raw.isNull() | (t == ""), F.lit("missing_order_id"))
        .when(~digits.rlike(r"^[0-9]+$") | digits.try_cast("long").isNull(), F.lit("bad_order_id"))
    )


def parse_order_id(raw: Column) -> Column:
    return order_id_text(raw).try_cast("long")


def _ts(c: Column, pattern: str, order: tuple[int, int, int, int, int, int | None]) -> Column:
    g = [F.regexp_extract(c, pattern, i).cast("int") if i else F.lit(0) for i in order]
    return F.when(c.rlike(pattern), F.try_make_timestamp_ntz(g[0], g[1], g[2], g[3], g[4], g[5]))


def parse_created_at(c: Column) -> Column:
    """Landed order time, or NULL when no accepted layout matches."""
    return F.coalesce(
        _ts(c, ISO_SPACE, (1, 2, 3, 4, 5, 6)),
        _ts(c, ISO_T, (1, 2, 3, 4, 5, 6)),
        _ts(c, DAY_FIRST, (3, 2, 1, 4, 5, None)),
    )


def parse_money(c: Column) -> Column:
    """A decimal with at most two places, comma or point as separator; else NULL."""
    t = F.regexp_replace(strip_ws(c), ",", ".")
    return F.when(t.rlike(r"^-?[0-9]{1,16}(\.[0-9]{1,2})?$"), t.try_cast("decimal(18,2)"))


def parse_flag(c: Column) -> Column:
    t = F.lower(strip_ws(c))
    return F.when(t.isin(TRUE_WORDS), F.lit(1)).when(t.isin(FALSE_WORDS), F.lit(0)).cast("int")


def type_landing(rows: DataFrame) -> DataFrame:
    """Typed landing rows with a usable id (one row per landed row)."""
    ok = rows.where(quarantine_reason(F.col("order_id")).isNull())
    return ok.select(
        parse_order_id(F.col("order_id")).alias("order_id"),
        "shopper_uuid", "merchant_id",
        parse_created_at(F.col("created_at")).alias("created_at"),
        parse_money(F.col("order_value")).alias("order_value"),
        parse_flag(F.col("is_fraud")).alias("is_fraud"),
        parse_flag(F.col("is_rejected")).alias("is_rejected"),
        "file_name", "landed_at",
    )


def quarantine_landing(rows: DataFrame) -> DataFrame:
    """Landed rows with an unusable ``order_id``, unchanged, with the reason."""
    r = quarantine_reason(F.col("order_id"))
    return rows.where(r.isNotNull()).select(*LANDING_COLUMNS, r.alias("reason"))
