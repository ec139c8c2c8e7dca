"""Session clocks, wall times and dates, to and from the text that the feed uses.

The functions take column names. None depends on the session's time zone or raises on bad text.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from stintwise.functions.numbers import finite_or_null

_MICROS_PER_DAY = 86_400_000_000
_DURATION_PATTERN = r"\A(\d+) days (\d\d):(\d\d):(\d\d)(?:\.(\d{1,6}))?\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})?\z"
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d?-\d\d?\z"


def micros_to_seconds(micros: str) -> Column:
    """A duration in microseconds, as seconds."""
    return expr(f"{micros} / 1e6")


def parse_clock(text: str) -> Column:
    """The seconds in a clock like '0 days 01:02:03.456000'; null for any other text."""
    days, hours, minutes, seconds, fraction = (
        f"regexp_extract({text}, r'{_DURATION_PATTERN}', {group})"
        for group in range(1, 6)
    )
    whole = f"double({days}) * 86400 + int({hours}) * 3600 + int({minutes}) * 60 + int({seconds})"
    micros = f"({whole}) * 1e6 + int(rpad({fraction}, 6, '0'))"
    return finite_or_null(
        f"CASE WHEN {text} RLIKE r'{_DURATION_PATTERN}' THEN ({micros}) / 1e6 END"
    )


def format_clock(micros: str) -> Column:
    """Microseconds as '0 days 01:02:03.456000', without the fraction when it is zero."""
    of_day = f"pmod({micros}, {_MICROS_PER_DAY})"
    return expr(f"""concat(
            ({micros} - {of_day}) div {_MICROS_PER_DAY}, ' days ',
            lpad({of_day} div 3600000000, 2, '0'), ':',
            lpad({of_day} div 60000000 % 60, 2, '0'), ':',
            lpad({of_day} div 1000000 % 60, 2, '0'),
            IF({of_day} % 1000000 = 0, '', '.' || lpad({of_day} % 1000000, 6, '0')))""")


def parse_wall_time(text: str) -> Column:
    """The zoneless timestamp in text like '2022-05-01 14:03:09.120'; null unless it is real."""
    return expr(
        f"CASE WHEN {text} RLIKE r'{_TIMESTAMP_PATTERN}' THEN try_cast({text} AS TIMESTAMP_NTZ) END"
    )


def format_wall_time(timestamp: str) -> Column:
    """A zoneless timestamp as '2022-05-01 14:03:09.120', cut to milliseconds; 'NaT' for null."""
    # date_format would pass through the session's zone and shift times in a daylight-saving gap.
    seconds, fraction = (
        f"split_part(string({timestamp}), '.', {part})" for part in (1, 2)
    )
    return expr(f"coalesce({seconds} || '.' || rpad({fraction}, 3, '0'), 'NaT')")


def day_to_epoch(text: str) -> Column:
    """Epoch seconds at UTC midnight of a hand-typed date like '2023-9-13'; null unless it is real."""
    return expr(
        f"CASE WHEN {text} RLIKE r'{_DATE_PATTERN}' THEN unix_date(try_cast({text} AS DATE)) * 86400L END"
    )
