"""Trade date expressions, all independent of the session's time zone and date parser policy."""

_YEAR_PATTERN = r"(?!0000)\d{4}"
_COMPACT_DATE_PATTERN = _YEAR_PATTERN + r"\d{4}"
_ISO_DATE_PATTERN = _YEAR_PATTERN + r"-\d\d-\d\d"
_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"

_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 86_400


def parse_compact_date(value: str) -> str:
    """Parse a ``yyyyMMdd`` date; NULL for other formats and invalid dates."""
    return _parse_date(value, iso_pattern=None)


def parse_plain_date(value: str) -> str:
    """Parse a ``yyyyMMdd`` or ``yyyy-MM-dd`` date; NULL otherwise."""
    return _parse_date(value, _ISO_DATE_PATTERN)


def parse_trade_date(value: str) -> str:
    """Parse a date from ``yyyyMMdd``, ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss``; NULL otherwise.

    The format is detected per row. Dates, whole-second timestamps and integers are cast to string first.
    """
    return _parse_date(f"string({value})", f"{_ISO_DATE_PATTERN}( {_TIME_PATTERN})?")


def format_trade_date(date: str) -> str:
    """Format a date as ``yyyyMMdd``."""
    return f"replace(string({date}), '-', '')"


def shift_date(date: str, days: int = 0, years: int = 0) -> str:
    """Shift a date by calendar years, then by days. 29 February becomes the 28th in non-leap years."""
    return f"date_add(add_months({date}, {12 * years}), {days})"


def format_month(date: str) -> str:
    """Format a date as ``yyyy-MM``."""
    return f"left(string({date}), 7)"


def utc_date(timestamp: str) -> str:
    """Return the UTC calendar date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {_SECONDS_PER_DAY})))"


def utc_hour(timestamp: str) -> str:
    """Truncate a timestamp to the start of its UTC hour."""
    seconds = f"unix_seconds({timestamp})"
    return f"timestamp_seconds({seconds} - pmod({seconds}, {_SECONDS_PER_HOUR}))"


def _parse_date(value: str, iso_pattern: str | None) -> str:
    iso_date = f"concat_ws('-', left({value}, 4), substr({value}, 5, 2), substr({value}, 7, 2))"
    when_clauses = rf"WHEN {value} RLIKE r'^{_COMPACT_DATE_PATTERN}\z' THEN {iso_date}"
    if iso_pattern:
        when_clauses += (
            rf" WHEN {value} RLIKE r'^{iso_pattern}\z' THEN left({value}, 10)"
        )
    return f"try_cast(CASE {when_clauses} END AS DATE)"
