"""Text transforms of a string column, all built-in Spark expressions."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(terms: Sequence[str]) -> str:
    """A regular expression that matches each term literally, longer terms first."""
    return "|".join(re.escape(t) for t in sorted(terms, key=len, reverse=True))


def without_terms(col: Column, terms: Sequence[str]) -> Column:
    """The text with every occurrence of the terms taken out and outer spaces trimmed."""
    return F.trim(F.regexp_replace(col, any_of(terms), ""))
