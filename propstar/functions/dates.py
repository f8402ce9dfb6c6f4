"""Date and time expressions. Timestamps are parsed and converted to dates in UTC, ignoring the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from propstar.functions import ColumnOrName, as_column
from propstar.functions.text import null_if_empty

FISCAL_START_MONTH = 4

_MICROS_PER_DAY = 86_400_000_000
_YEAR = "(?!0000)[0-9]{4}"
_DATE = _YEAR + "-[0-9]{2}-[0-9]{2}"
_TIME = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
_MONTH = "(?i:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"

# Relative time units: fixed-length units in seconds, calendar units in months.
_SECONDS_PER_UNIT = {"second": 1, "minute": 60, "hour": 3_600, "day": 86_400}
_MONTHS_PER_UNIT = {"month": 1, "year": 12}


def _extract_full_match(text: ColumnOrName, pattern: str) -> Column:
    return F.regexp_substr(text, F.lit(rf"\A{pattern}\z"))


def start_of_day(day: date) -> Column:
    """Return a timestamp literal for midnight UTC on the given date."""
    return F.lit(datetime.combine(day, time(), UTC))


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to its UTC date."""
    micros = F.unix_micros(timestamp)
    micros_per_day = F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(
        ((micros - F.pmod(micros, micros_per_day)) / micros_per_day).cast("int")
    )


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """The time written exactly like ``2024-02-29T10:00:00Z``."""
    return F.try_to_timestamp(
        _extract_full_match(text, f"{_DATE}T{_TIME}Z"), F.lit("yyyy-MM-dd'T'HH:mm:ssX")
    )


def parse_millis_timestamp(text: ColumnOrName) -> Column:
    """The UTC time written exactly like ``2021-05-28 23:00:00.000``."""
    matched = _extract_full_match(text, rf"{_DATE} {_TIME}\.[0-9]{{3}}")
    return F.try_to_timestamp(
        F.concat(matched, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ss.SSSX")
    )


def format_millis(local_time: ColumnOrName) -> Column:
    """A timestamp without time zone, written like ``2021-05-28 23:00:00.000``."""
    # date_format would convert through the session time zone and shift times that fall in a daylight saving gap.
    text = as_column(local_time).cast("string")
    return F.rpad(
        F.when(text.contains("."), text).otherwise(F.concat(text, F.lit("."))), 23, "0"
    )


def parse_month(text: ColumnOrName) -> Column:
    """Parse a month formatted exactly like ``Mar, 2026`` (case-insensitive) and return its first day."""
    return F.try_to_date(_extract_full_match(text, f"{_MONTH}, {_YEAR}"), "MMM, yyyy")


def parse_possession_tag(tag: ColumnOrName) -> Column:
    """The first day of the month that a tag like ``Possession: Mar 2026`` promises."""
    month_text = F.regexp_extract(tag, r"Possession: (\w+ [0-9]{4})", 1)
    return F.try_to_date(
        _extract_full_match(month_text, f"{_MONTH} {_YEAR}"), "MMM yyyy"
    )


def relative_time_pattern(quantity: str = "[+-]?[0-9]+") -> str:
    """Build a regex for relative times like ``7 months ago`` that captures the quantity and the unit prefix."""
    units = "|".join([*_SECONDS_PER_UNIT, *_MONTHS_PER_UNIT])
    return rf"(?U)\A\s*+({quantity})\s++((?i:{units}))\S*+\s++ago\s*+\z"


def resolve_relative_time(text: ColumnOrName, anchor: datetime) -> Column:
    """Convert text like ``7 months ago`` to a timestamp without time zone, relative to ``anchor``.

    Months and years use calendar arithmetic. Unrecognised text and results outside the years 1 to 9999 fall back to
    ``anchor``. Null input returns null.
    """
    pattern = relative_time_pattern()
    quantity = null_if_empty(F.regexp_extract(text, pattern, 1)).cast("double")
    unit = F.lower(F.regexp_extract(text, pattern, 2))

    def compute_offset(
        unit_sizes: dict[str, int], min_offset: int, max_offset: int
    ) -> Column:
        entries = ", ".join(f"'{name}', {size}" for name, size in unit_sizes.items())
        offset = F.try_element_at(F.expr(f"map({entries})"), unit) * quantity
        return F.when(
            offset.between(min_offset, max_offset), offset.cast("bigint")
        ).otherwise(0)

    second = timedelta(seconds=1)
    month_number = anchor.year * 12 + anchor.month
    seconds = compute_offset(
        _SECONDS_PER_UNIT,
        -((datetime.max - anchor) // second),
        (anchor - datetime.min) // second,
    )
    months = compute_offset(
        _MONTHS_PER_UNIT, month_number - (9999 * 12 + 12), month_number - (1 * 12 + 1)
    )
    anchor_ts = F.when(
        F.isnotnull(text), F.lit(anchor.isoformat()).cast("timestamp_ntz")
    )
    return (
        anchor_ts
        - F.make_ym_interval(months=months.cast("int"))
        - F.make_dt_interval(secs=seconds)
    )


def date_key(date_col: ColumnOrName) -> Column:
    """Convert a date to an integer key in ``yyyyMMdd`` format."""
    return F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def age_in_days(timestamp: ColumnOrName, as_of: date) -> Column:
    """Count the days from the UTC date of ``timestamp`` to ``as_of``: negative for later dates and 0 for null."""
    return F.coalesce(F.datediff(F.lit(as_of), to_utc_date(timestamp)), F.lit(0))


def fiscal_period(
    date_col: ColumnOrName, start_month: int = FISCAL_START_MONTH
) -> tuple[Column, Column]:
    """Return the fiscal year, labelled by the calendar year in which it starts, and the fiscal quarter."""
    shifted = F.add_months(date_col, 1 - start_month)
    return F.year(shifted), F.quarter(shifted)
