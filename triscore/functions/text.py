"""String expressions for the tab-separated n-gram line formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits; the range check is the cast.
_SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"


def tab_fields(line: Column) -> Column:
    """Split a line at every tab and drop trailing empty fields.

    Trailing empty fields come only from trailing tabs, so they are removed
    before splitting; inner and leading empty fields stay.
    """
    return F.split(F.regexp_replace(line, r"\t+\z", ""), "\t", -1)


def strict_long(text: Column) -> Column:
    """Parse a signed 64-bit integer written in ASCII digits, else null.

    Spaces, carriage returns and any other character make the value invalid;
    digits outside the signed 64-bit range give null through ``try_cast``.
    """
    return F.when(text.rlike(_SIGNED_DIGITS), text.try_cast("bigint"))


def strip_trailing_spaces(text: Column) -> Column:
    """Remove trailing U+0020 spaces only."""
    return F.regexp_replace(text, r" +\z", "")


def trim_blanks(text: Column) -> Column:
    """Remove leading and trailing spaces and tabs, nothing else."""
    return F.regexp_replace(text, r"\A[ \t]+|[ \t]+\z", "")


def split_spaces(text: Column) -> Column:
    """Split at every single space, keeping empty tokens."""
    return F.split(text, " ", -1)


def java_double(p: Column) -> Column:
    """Print a score as a Java double, ``NaN`` for an undefined score.

    Spark's cast of a double to string follows Java's ``Double.toString``:
    plain decimals from 0.001 up and ``6.85E-4`` style below.
    """
    return F.coalesce(p.cast("string"), F.lit("NaN"))


def parse_java_double(text: Column) -> Column:
    """Read a Java-printed double; ``NaN`` and unparsable text become null."""
    value = text.try_cast("double")
    return F.when(~F.isnan(value), value)
