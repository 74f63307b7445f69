"""Lengths of time and tumbling windows as plain expressions.

Unlike ``F.window``, these add no filter on the time column. Such a filter would be
pushed below the parse of a payload and parse it twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def micros(length: str) -> Column:
    """A length such as ``30 seconds`` in microseconds; folded to a number at planning time."""
    return F.unix_micros(F.timestamp_micros(F.lit(0)) + F.expr(f"INTERVAL {length}"))


def window_start(time: Column, length: str) -> Column:
    """Start of the tumbling window that holds ``time``: aligned to the Unix epoch, start included, end not."""
    at = F.unix_micros(time)
    return F.timestamp_micros(at - F.pmod(at, micros(length)))


def later(time: Column, length: str) -> Column:
    """``time`` moved on by ``length``."""
    return F.timestamp_micros(F.unix_micros(time) + micros(length))
