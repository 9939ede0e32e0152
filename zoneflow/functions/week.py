"""Wall-clock arithmetic on ``timestamp_ntz`` columns.

Unlike ``timestampdiff`` and ``date_trunc``, these functions do no time zone conversion. Results are
independent of the session time zone, and timestamps in a daylight-saving gap are not shifted.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

MINUTES_PER_WEEK = 7 * 24 * 60

_FIRST_MONDAY = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def _minute_of_week_sql(time_col: str) -> str:
    # One subtraction costs less per row than extracting weekday, hour and minute.
    return (
        f"pmod(CAST({time_col} - {_FIRST_MONDAY} AS BIGINT) DIV 60, {MINUTES_PER_WEEK})"
    )


def minute_of_week(time_col: str) -> Column:
    """Return the whole minutes since Monday 00:00, from 0 to 10079."""
    return expr(f"CAST({_minute_of_week_sql(time_col)} AS INT)")


def hour_of_week(time_col: str) -> Column:
    """Return the fractional hours since Monday 00:00, ignoring seconds."""
    minute_sql = _minute_of_week_sql(time_col)
    return expr(f"{minute_sql} DIV 60 + {minute_sql} % 60 / 60D")


def hour_to_minute(hour_col: str) -> Column:
    """Convert an :func:`hour_of_week` value to the minute of the week."""
    return expr(f"CAST({hour_col} * 60 + 0.5D AS INT)")


def weekday(time_col: str) -> Column:
    """Return the day of the week, where Monday is 0."""
    return F.weekday(time_col)


def month_start(time_col: str) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return expr(f"trunc(CAST({time_col} AS DATE), 'MONTH')")


def minutes_between(start_col: str, end_col: str) -> Column:
    """Return ``end_col`` minus ``start_col`` in fractional minutes, which may be negative."""
    return expr(f"CAST(CAST({end_col} - {start_col} AS DECIMAL(19, 6)) AS DOUBLE) / 60")
