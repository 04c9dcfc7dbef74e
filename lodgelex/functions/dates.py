"""Date and timestamp expressions that do not depend on the session's time zone or date parser."""

from lodgelex.functions.sql import literal

MICROS_PER_DAY = 24 * 60 * 60 * 1_000_000

_MONTH_DAY_YEAR_PATTERN = literal(r"\A(\d{1,2})/(\d{1,2})/(?!0000)(\d{4})\z")


def to_epoch_micros(timestamp: str) -> str:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return f"unix_micros(timestamp({timestamp}))"


def to_utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    midnight_micros = f"({to_epoch_micros(timestamp)} - pmod({to_epoch_micros(timestamp)}, {MICROS_PER_DAY}))"
    return f"date_from_unix_date(int({midnight_micros} div {MICROS_PER_DAY}))"


def parse_date(text: str) -> str:
    """Parse a strict month/day/year date, returning null for other formats or invalid dates."""
    iso_date = f"regexp_replace({text}, {_MONTH_DAY_YEAR_PATTERN}, '$3-$1-$2')"
    return f"if({text} RLIKE {_MONTH_DAY_YEAR_PATTERN}, try_cast({iso_date} AS date), NULL)"
