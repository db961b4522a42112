"""File-name pattern matching for routing.

Patterns are Java regular expressions matched anywhere in the base name,
case-sensitively.  A POSIX bracket class such as ``[[:digit:]]`` means
something else in Java (a set of the characters ':', 'd', 'i', ...), so a
pattern that contains one is treated as matching nothing rather than
matching the wrong files; ``validate_specs`` reports it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A bracket that is nothing but one class, which validation reports.
POSIX_CLASS = r"\[\[:[A-Za-z]+:\]\]"
# A class anywhere inside a bracket, as in ``[[:digit:]_]``.
ANY_POSIX_CLASS = r"\[[^\]]*\[:[A-Za-z]+:\]"


def has_posix_class(pattern: Column) -> Column:
    return F.coalesce(pattern.rlike(POSIX_CLASS), F.lit(False))


def pattern_matches(file_name: Column, pattern: Column) -> Column:
    """True when ``pattern`` occurs in ``file_name``; never NULL."""
    return F.when(has_posix_class(pattern) | pattern.isNull() | file_name.isNull(), F.lit(False)).otherwise(
        F.coalesce(F.regexp_like(file_name, pattern), F.lit(False))
    )
