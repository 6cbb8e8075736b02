"""Scalar column functions used across checks, ledgers and findings.

Every function maps Columns to a Column built from Spark built-ins, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hours in a billing month and days in a month, as the checks price them.
HOURS_PER_MONTH = 730
DAYS_PER_MONTH = 30


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_round(c: str | Column, digits: int = 2) -> Column:
    """Round a double to ``digits`` decimals the way a binary-double engine does.

    Spark's ``round`` rounds the decimal text of a double half-up, so 1.005
    becomes 1.01; cost figures are instead rounded on the binary value
    (1.005 -> 1.0, 8.165 -> 8.16), which ``round(x * 10^n) / 10^n`` reproduces.
    """
    scale = float(10 ** digits)
    return F.round(col(c).cast("double") * F.lit(scale), 0) / F.lit(scale)


def fmt_double(c: str | Column, digits: int = 1) -> Column:
    """Render a double as plain decimal text (no exponent), trailing zeros trimmed
    but one digit kept after the point: 10000000.0, 0.0005, 12.5."""
    text = col(c).cast(f"decimal(38,{max(digits, 1)})").cast("string")
    trimmed = F.regexp_replace(text, r"0+$", "")
    return F.when(col(c).isNull(), F.lit(None)).otherwise(
        F.regexp_replace(trimmed, r"\.$", ".0"))


def region_key(c: str | Column) -> Column:
    """Compact region key: 'North Europe' and 'northeurope' both give 'northeurope'."""
    return F.lower(F.translate(col(c), " ", ""))


def lower_id(c: str | Column) -> Column:
    """Resource ids compare case-insensitively; the lower-case form is the join key."""
    return F.lower(col(c))


def strip_prefix(c: str | Column, prefix: str) -> Column:
    """Drop a literal prefix when present ('Standard_D2ds_v4' -> 'D2ds_v4')."""
    return F.regexp_replace(col(c), "^" + re.escape(prefix), "")


def timestamp_lit(value: dt.datetime | str) -> Column:
    """A timestamp literal in UTC."""
    if isinstance(value, str):
        return F.lit(value).cast("timestamp")
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def age_days(created_text: str | Column, as_of: Column) -> Column:
    """Whole 24-hour periods between an ISO timestamp text and ``as_of``, rounded down.

    Calendar-day difference (``datediff``) would count a snapshot taken at 23:00
    one day earlier; this counts elapsed time instead.
    """
    created = F.try_to_timestamp(col(created_text))
    micros = F.unix_micros(as_of) - F.unix_micros(created)
    return F.floor(micros / F.lit(86_400_000_000)).cast("bigint")


def parse_usage_date(c: str | Column) -> Column:
    """Usage day of an export line: 'YYYY-MM-DD' or the date part of 'YYYY-MM-DDT...'.

    Other layouts ('MM/DD/YYYY', 'N/A') and null give null, to be counted as rejects.
    """
    c = col(c)
    shaped = c.rlike(r"^\d{4}-\d{2}-\d{2}(T.*)?$")
    # The shape test leaves only ISO dates, so a plain (formatter-free) cast reads them;
    # impossible days such as 2026-02-30 become null.
    return F.when(shaped, F.substring(c, 1, 10).try_cast("date"))


def parse_any_usage_date(c: str | Column) -> Column:
    """Usage day as ``parse_usage_date`` reads it, or else from 'MM/DD/YYYY'."""
    c = col(c)
    american = F.concat_ws("-", F.substring(c, 7, 4), F.substring(c, 1, 2), F.substring(c, 4, 2))
    return F.coalesce(parse_usage_date(c), F.when(c.rlike(r"^\d{2}/\d{2}/\d{4}$"), american.try_cast("date")))


def whole_number(c: str | Column) -> Column:
    """Text read as a whole number after trimming; '', 'None' and other text give null."""
    trimmed = F.trim(col(c))
    return F.when(trimmed.rlike(r"^[+-]?\d+$"), trimmed.try_cast("bigint"))
