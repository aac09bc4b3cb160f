"""Start-time text to a UTC wall-clock ``timestamp_ntz``.

Accepted text is ``YYYY-MM-DDTHH:MM:SS`` or ``YYYY-MM-DD HH:MM:SS``, with an
optional ``Z`` or ``+HH:MM`` / ``-HH:MM`` suffix. Text without a zone, or with
``Z``, is UTC already. An offset marks local time, so the UTC instant is the
wall time minus the offset. Anything else, including impossible dates, is
null. The result does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})?\z"


def _int_at(text: Column, pos: int, length: int) -> Column:
    return F.substring(text, pos, length).cast("int")


def offset_seconds(text: Column) -> Column:
    """Signed seconds east of UTC given by the text's suffix (0 without one)."""
    sign = F.substring(text, 20, 1)
    magnitude = _int_at(text, 21, 2) * 3600 + _int_at(text, 24, 2) * 60
    return (F.when(sign == "+", magnitude)
             .when(sign == "-", -magnitude)
             .otherwise(F.lit(0)))


def utc_time(text: Column | str) -> Column:
    """Parse start-time text to UTC ``timestamp_ntz``; null when it does not parse."""
    text = F.col(text) if isinstance(text, str) else text
    wall = F.try_make_timestamp_ntz(
        _int_at(text, 1, 4), _int_at(text, 6, 2), _int_at(text, 9, 2),
        _int_at(text, 12, 2), _int_at(text, 15, 2), _int_at(text, 18, 2))
    return F.when(text.rlike(TIME_TEXT_PATTERN),
                  F.timestamp_add("SECOND", -offset_seconds(text), wall))


# DuckDB spelling of utc_time, used by SQL cross-checks. {c} is the text column.
UTC_TIME_DUCKDB = (
    "CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}:\\d{{2}}(Z|[+-]\\d{{2}}:\\d{{2}})?') "
    "THEN try_strptime(substr({c}, 1, 10) || ' ' || substr({c}, 12, 8), '%Y-%m-%d %H:%M:%S') "
    "- to_seconds(CASE substr({c}, 20, 1) "
    "WHEN '+' THEN CAST(substr({c}, 21, 2) AS INT) * 3600 + CAST(substr({c}, 24, 2) AS INT) * 60 "
    "WHEN '-' THEN -(CAST(substr({c}, 21, 2) AS INT) * 3600 + CAST(substr({c}, 24, 2) AS INT) * 60) "
    "ELSE 0 END) END"
)


def utc_time_duckdb(column: str) -> str:
    return UTC_TIME_DUCKDB.format(c=column)
