"""Wall-clock timestamp parsing and arithmetic, independent of the session time zone."""

import re
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# For example, "07.03.2023 09:05" or "7.3.2023 9:05".
INVOICE_DATE_FORMAT = "d.M.yyyy H:mm"

# Regex for each date format field. Year 0 is rejected.
_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    **dict.fromkeys(("M", "d", "H", "m", "s"), "[0-9]{1,2}"),
    **dict.fromkeys(("MM", "dd", "HH", "mm", "ss"), "[0-9]{2}"),
}


def parse_invoice_date(text: Column) -> Column:
    """Parse an invoice timestamp, returning null for a wrong format or an invalid date or time."""
    return parse_exact_date(text, INVOICE_DATE_FORMAT)


def parse_exact_date(text: Column, date_format: str) -> Column:
    """Strictly parse ``text`` in a numeric format as ``timestamp_ntz``; return null if invalid.

    The format requires ``yyyy``, ``M`` and ``d``; ``H``, ``m`` and ``s`` are optional. A single
    letter matches one or two digits and a doubled letter exactly two. Other letters must be
    quoted, as in ``'T'``. Spark's built-in parser would also accept signs, extra digits and year 0.
    """
    regex, group_refs = "", {}
    for match in re.finditer(r"'([^']+)'|([A-Za-z])\2*|.", date_format):
        token, quoted, letter = match.group(0, 1, 2)
        if not letter:
            regex += re.escape(quoted or token)
        elif token in _FIELD_PATTERNS and letter not in group_refs:
            regex += f"({_FIELD_PATTERNS[token]})"
            group_refs[letter] = f"${len(group_refs) + 1}"
        else:
            raise ValueError(f"the date format {date_format!r} cannot hold {token!r}")
    if not group_refs.keys() >= set("yMd"):
        raise ValueError(
            f"the date format {date_format!r} needs a year, a month and a day"
        )
    iso_template = "{y}-{M}-{d} {H}:{m}:{s}".format_map(
        dict.fromkeys("Hms", "0") | group_refs
    )
    # Malformed input matches the catch-all branch, leaving the groups empty, so it casts to null.
    return F.regexp_replace(text, rf"(?s)\A(?:{regex}\z|.*)", iso_template).try_cast(
        "timestamp_ntz"
    )


def parse_date(text: Column, pattern: str) -> Column:
    """Parse ``text`` with a zoneless Spark pattern as ``timestamp_ntz``; return null if invalid."""
    # Parse as UTC so that daylight saving time in the session time zone cannot shift the value.
    instant = F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(f"{pattern} X"))
    return F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(instant),
        timestamp_ntz_literal(datetime(1970, 1, 1)),
    )


def timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Return ``timestamp`` as a ``timestamp_ntz`` literal."""
    return F.lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def add_days(timestamp: Column, days: int) -> Column:
    """Add ``days`` 24-hour periods to ``timestamp``."""
    return timestamp + F.make_dt_interval(F.lit(days))


def elapsed_days(start: Column, end: Column) -> Column:
    """Count the full 24-hour periods elapsed. Unlike in ``datediff``, 23:50 to 00:10 is 0 days."""
    return F.extract(F.lit("DAY"), end - start)
