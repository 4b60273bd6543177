"""Identifiers that files carry as text (``'501'``, ``'501.0'``) but that are integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.text import WHITE_SPACE

# Digits, optionally followed by a decimal point and zeros only, with any white space around them.
_INTEGRAL_TEXT = rf"^[{WHITE_SPACE}]*+([0-9]++)(?:\.0*+)?+[{WHITE_SPACE}]*+\z"


def parse_identifier(col: Column | str) -> Column:
    """Integer value of identifier text as ``bigint``; null when absent or not integral."""
    return F.regexp_extract(col, _INTEGRAL_TEXT, 1).try_cast("bigint")
