"""Column expressions used across the jobs. All are built-in Spark
expressions, so they stay inside whole-stage code generation.

Times are naive timestamps (``TIMESTAMP_NTZ``). Epoch arithmetic is done
against the naive epoch, so results do not depend on the session time zone
(the same as reading the timestamps as UTC).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(c: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a naive timestamp, read as UTC."""
    c = _col(c).cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), c)


def to_epoch_seconds(c: str | Column) -> Column:
    """Naive timestamp -> float seconds since 1970, read as UTC."""
    return epoch_micros(c) / F.lit(1e6)


def from_epoch_seconds(c: str | Column) -> Column:
    """Float seconds since 1970 -> naive UTC timestamp (microsecond precision)."""
    micros = F.floor(_col(c) * F.lit(1e6))
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH_NTZ))


def from_epoch_micros(c: str | Column) -> Column:
    return F.timestamp_add("MICROSECOND", _col(c).cast("bigint"), F.expr(_EPOCH_NTZ))


def floor_days(micros: str | Column) -> Column:
    """Duration in microseconds -> whole days, floored (-1 hour is -1 day)."""
    return F.floor(_col(micros) / F.lit(float(MICROS_PER_DAY))).cast("bigint")


def days_since(c: str | Column, origin: str = "2016-01-01 00:00:01") -> Column:
    """Whole days (floored) from a fixed origin to the timestamp."""
    origin_col = F.expr(f"TIMESTAMP_NTZ'{origin}'")
    return floor_days(F.timestamp_diff("MICROSECOND", origin_col, _col(c).cast("timestamp_ntz")))


def duration_micros(later: str | Column, earlier: str | Column) -> Column:
    """later - earlier in microseconds; NULL when either side is missing."""
    return F.timestamp_diff("MICROSECOND", _col(earlier), _col(later))


def review_delay(answer: str | Column, delivered: str | Column) -> Column:
    """Review answer time minus delivery time in microseconds; 0 when either
    is missing. May be negative."""
    return F.coalesce(duration_micros(answer, delivered), F.lit(0).cast("bigint"))


def shift_days(c: str | Column, days: int | Column) -> Column:
    """Add (or with a negative count subtract) whole days."""
    n = F.lit(days) if isinstance(days, int) else days
    return _col(c) + F.make_dt_interval(days=n)


def format_date(c: str | Column) -> Column:
    return F.date_format(_col(c), "yyyy-MM-dd")


def normalize_text(c: str | Column) -> Column:
    """Strip all leading and trailing white space (any Unicode space) and
    lower-case; accents are kept."""
    stripped = F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")
    return F.lower(stripped)


def round_half_even(c: str | Column) -> Column:
    """Nearest integer, halves to even (2.5 -> 2, 3.5 -> 4)."""
    return F.bround(_col(c), 0)


def presence_flag(c: str | Column) -> Column:
    """1 when the value is present, else 0."""
    return _col(c).isNotNull().cast("int")


def sentinel_to_double(c: str | Column, sentinel: str = "Not applicable") -> Column:
    """Sentinel text -> NULL, anything else -> double. Bad text fails loudly
    under ANSI mode instead of silently turning into NULL."""
    return F.nullif(_col(c).cast("string"), F.lit(sentinel)).cast("double")


def parse_timestamp(c: str | Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Text -> naive timestamp; missing stays missing, malformed text fails
    under ANSI mode."""
    return F.to_timestamp_ntz(_col(c), F.lit(fmt))


def money(c: str | Column) -> Column:
    """Money as exact cents so sums do not depend on partitioning."""
    return _col(c).cast("decimal(18,2)")


def money_sum(c: str | Column) -> Column:
    """Exact sum of money amounts, returned as double."""
    return F.sum(money(c)).cast("double")
