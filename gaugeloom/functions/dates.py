"""Date and time functions, all independent of the session time zone."""

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
DAYS_PER_WEEK = 7


def epoch_seconds(timestamp: str) -> str:
    """Convert a UTC TIMESTAMP_NTZ to fractional epoch seconds."""
    return f"CAST(CAST({timestamp} - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS decimal(18, 6)) AS double)"


def from_epoch(seconds: str) -> str:
    """Convert epoch seconds to a UTC TIMESTAMP_NTZ, or null if out of range."""
    return f"try_add(TIMESTAMP_NTZ '1970-01-01 00:00:00', try_multiply(INTERVAL 1 SECOND, {seconds}))"


def epoch_micros(timestamp: str) -> str:
    """Convert a UTC TIMESTAMP_NTZ to integer epoch microseconds."""
    seconds = (
        f"CAST({timestamp} - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS decimal(18, 6))"
    )
    return f"bigint({seconds} * {MICROS_PER_SECOND})"


def from_micros(micros: str) -> str:
    """Convert epoch microseconds to a UTC TIMESTAMP_NTZ. Inverse of `epoch_micros`."""
    return f"(TIMESTAMP_NTZ '1970-01-01 00:00:00' + INTERVAL 1 MICROSECOND * {micros})"


def nearest_day(seconds: str) -> str:
    """Round epoch seconds to the date of the nearest UTC midnight. Exact noon rounds to the even epoch day.

    Daily weather is timestamped at local midnight, which often falls on the previous evening in UTC.
    """
    return f"date_from_unix_date(try_cast(rint({seconds} / {SECONDS_PER_DAY}D) AS int))"


def week_number(day: str) -> str:
    """Return the number of whole weeks since 1970-01-01, negative for earlier dates."""
    return f"int(floor(unix_date({day}) / {DAYS_PER_WEEK}))"


def day_offset_in_week(day: str) -> str:
    """Return a date's zero-based offset within the week given by `week_number`."""
    return f"pmod(unix_date({day}), {DAYS_PER_WEEK})"


def date_from_week_offset(week: str, offset: str) -> str:
    return f"date_from_unix_date({week} * {DAYS_PER_WEEK} + {offset})"


def year_month_key(day: str) -> str:
    """Return a date's month as a YYYYMM integer, such as 201702."""
    return f"(year({day}) * 100 + month({day}))"


def parse_iso_date(text: str) -> str:
    """Parse a date in strict YYYY-MM-DD format. Returns null if invalid."""
    return rf"if({text} RLIKE r'\A(?!0000)\d{{4}}-\d\d-\d\d\z', try_cast({text} AS date), NULL)"


def parse_dotted_date(text: str) -> str:
    """Parse a day.month.year date with optional leading zeros. Returns null if invalid."""
    pattern = r"(?s)\A(?:(\d\d?)\.(\d\d?)\.(?!0000)(\d{4})|.*)\z"
    return f"try_cast(regexp_replace({text}, r'{pattern}', '$3-$2-$1') AS date)"


def parse_clock_seconds(text: str, correct_twelve: bool = False) -> str:
    """Parse a 12-hour time such as 6:49pm into seconds since midnight. Returns null if the format does not match.

    By default 12:10am is parsed as ten past noon to match the loaded historical data; `correct_twelve` fixes this.
    """
    pattern = r"\A\s*(\d\d?):(\d\d?)([ap])m\s*\z"
    hour, minute, am_pm = (
        f"regexp_extract({text}, r'{pattern}', {group})" for group in (1, 2, 3)
    )
    hours = f"try_cast({hour} AS int)" + (" % 12" if correct_twelve else "")
    return f"(({hours} + if({am_pm} = 'p', 12, 0)) * {SECONDS_PER_HOUR} + try_cast({minute} AS int) * 60)"
