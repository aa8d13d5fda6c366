"""Column helpers shared by the jobs. All are built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text time formats of the inputs.
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
RETAIL_TIME_FORMAT = "M/d/yyyy H:mm"

# A run of Unicode white space (the White_Space property, as Java's (?U)\s).
WHITE_SPACE_RUN = r"(?U)\s+"


def utf8(col: str | Column) -> Column:
    """Binary message bytes as UTF-8 text."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def parse_time(col: str | Column, fmt: str = EVENT_TIME_FORMAT) -> Column:
    """Text to timestamp in the session time zone; unparseable text gives null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_timestamp(c, F.lit(fmt))


def retail_time(col: str | Column = "InvoiceDate") -> Column:
    return parse_time(col, RETAIL_TIME_FORMAT)


def words(text: str | Column) -> Column:
    """Array of the non-empty runs of non-white-space characters of ``text``."""
    c = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(c, WHITE_SPACE_RUN), lambda w: F.length(w) > 0)
