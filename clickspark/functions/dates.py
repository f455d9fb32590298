"""Parsing of zoneless text times and their calendar parts.

View times arrive as text, mostly ``YYYY-MM-DD HH:MM:SS`` followed by ``.0``.
Only the first 19 characters are read. Text that is not a valid time there
(empty, junk, other layouts, zero or impossible dates, a leading blank)
gives NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def parse_view_time(text: Column | str) -> Column:
    """Zoneless timestamp from the first 19 characters, NULL when invalid.

    The layout check keeps the parse strict; the cast to ``timestamp_ntz``
    validates the calendar (30 February, month 0) and never shifts the wall
    clock, whatever the session time zone.
    """
    text = F.col(text) if isinstance(text, str) else text
    head = F.substring(text, 1, 19)
    return F.when(head.rlike(TIME_LAYOUT), head.try_cast("timestamp_ntz"))


def padded_parts(ts: Column | str, prefix: str = "") -> list[Column]:
    """Year, month, day and hour as zero-padded strings ('2026', '03', '05', '09')."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return [
        F.lpad(F.year(ts).cast("string"), 4, "0").alias(f"{prefix}years"),
        F.lpad(F.month(ts).cast("string"), 2, "0").alias(f"{prefix}month"),
        F.lpad(F.dayofmonth(ts).cast("string"), 2, "0").alias(f"{prefix}day_of_month"),
        F.lpad(F.hour(ts).cast("string"), 2, "0").alias(f"{prefix}hour"),
    ]


def integer_parts(ts: Column | str, prefix: str = "") -> list[Column]:
    """Year, month, day and hour as integers (NULL with the time)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return [
        F.year(ts).alias(f"{prefix}years"),
        F.month(ts).alias(f"{prefix}month"),
        F.dayofmonth(ts).alias(f"{prefix}day_of_month"),
        F.hour(ts).alias(f"{prefix}hour"),
    ]


def format_time(ts: Column | str) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` text of a timestamp (NULL stays NULL)."""
    ts = F.col(ts) if isinstance(ts, str) else ts

    def pad(part: Column, width: int) -> Column:
        return F.lpad(part.cast("string"), width, "0")

    return F.concat(pad(F.year(ts), 4), F.lit("-"), pad(F.month(ts), 2), F.lit("-"),
                    pad(F.dayofmonth(ts), 2), F.lit(" "), pad(F.hour(ts), 2), F.lit(":"),
                    pad(F.minute(ts), 2), F.lit(":"), pad(F.second(ts), 2))
