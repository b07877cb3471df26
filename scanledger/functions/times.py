"""Time expressions for listing text and scan durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE_SECONDS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def whole_second_time(text: Column) -> Column:
    """First 19 characters read as ``yyyy-MM-dd HH:mm:ss``; NULL when not a valid time.

    The fraction is dropped, never rounded.
    """
    head = F.substring(text, 1, 19)
    return F.when(head.rlike(_WHOLE_SECONDS), head.try_cast("timestamp_ntz"))


def cut_to(time: Column, characters: int, rest: str = "") -> Column:
    """A zone-less time cut to the first characters of its text, such as 13 and ``:00:00`` for the hour.

    ``date_trunc`` would take it for a time of the session's zone, and move hours that this zone skips.
    """
    return F.concat(F.substring(time.cast("string"), 1, characters), F.lit(rest)).cast("timestamp_ntz")


def duration_seconds(start: Column, finish: Column) -> Column:
    """Whole seconds from start to finish, both cut to the second; negative when finish is earlier."""
    return F.timestamp_diff("SECOND", cut_to(start, 19), cut_to(finish, 19))
