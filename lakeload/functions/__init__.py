"""Column expressions shared by the operators.  All are built-in Spark
functions, so they stay inside whole-stage code generation."""

from lakeload.functions.changes import any_differs, same_values
from lakeload.functions.names import (
    archive_name,
    base_name,
    day_folder,
    decode_object_key,
    extension,
    last_part,
    stamp14,
)
from lakeload.functions.patterns import has_posix_class, pattern_matches

__all__ = [
    "any_differs",
    "same_values",
    "archive_name",
    "base_name",
    "day_folder",
    "decode_object_key",
    "extension",
    "last_part",
    "stamp14",
    "has_posix_class",
    "pattern_matches",
]
