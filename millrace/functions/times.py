"""SQL expression builders for UTC timestamp arithmetic and ISO 8601 parsing and formatting."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from millrace.functions.literals import literal

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US

_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d++)?(?:Z|[+-]\d\d:\d\d)\z"
)
# The years 1 to 9999 in epoch milliseconds.
_VALID_MILLIS_RANGE = "BETWEEN -62135596800000 AND 253402300799999"


def timestamp_literal(dt: datetime) -> str:
    """Convert a datetime to a SQL timestamp literal. Naive datetimes are treated as UTC."""
    since_epoch = dt.replace(tzinfo=dt.tzinfo or UTC) - datetime.fromtimestamp(0, UTC)
    return f"timestamp_micros({since_epoch // timedelta(microseconds=1)})"


def floor_div(dividend: str, divisor: int | str) -> str:
    """Divide integers, rounding toward negative infinity."""
    return f"((({dividend}) - pmod({dividend}, {divisor})) DIV ({divisor}))"


def floor_time(ts: str, step_us: int | str) -> str:
    """Round a timestamp down to the start of its epoch-aligned interval."""
    return f"timestamp_micros(unix_micros({ts}) - pmod(unix_micros({ts}), {step_us}))"


def utc_day(ts: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int({floor_div(f'unix_micros({ts})', DAY_US)}))"


def utc_month(ts: str) -> str:
    """Return the first day of a timestamp's UTC month."""
    return f"trunc({utc_day(ts)}, 'MONTH')"


def from_millis(millis: str) -> str:
    """Convert epoch milliseconds to a timestamp, or null if outside the years 1 to 9999."""
    return f"timestamp_millis(IF({millis} {_VALID_MILLIS_RANGE}, {millis}, NULL))"


def from_iso(text: str) -> str:
    """Parse `yyyy-MM-ddTHH:mm:ss[.fraction]` followed by `Z` or an offset. Any other input yields null."""
    ts = f"try_cast({text} AS TIMESTAMP)"
    in_range = f"(left({text}, 4) BETWEEN '0002' AND '9998' OR unix_millis({ts}) {_VALID_MILLIS_RANGE})"
    return (
        f"IF({text} RLIKE {literal(_ISO_TIMESTAMP_PATTERN)} AND {in_range}, {ts}, NULL)"
    )


def to_iso(ts: str) -> str:
    """Format a timestamp as ISO 8601 in UTC (`Z`), with the shortest lossless fraction of 0, 3 or 6 digits."""
    whole_seconds = f"string(timestampadd(SECOND, unix_seconds({ts}), TIMESTAMP_NTZ '1970-01-01 00:00:00'))"
    micros = f"pmod(unix_micros({ts}), {SECOND_US})"
    fraction = f"""CASE WHEN {micros} = 0 THEN ''
        WHEN {micros} % 1000 = 0 THEN '.' || lpad(string({micros} DIV 1000), 3, '0')
        ELSE '.' || lpad(string({micros}), 6, '0') END"""
    return f"concat(replace({whole_seconds}, ' ', 'T'), {fraction}, 'Z')"
