"""Expressions over object keys, file names and file times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def last_part(col: Column, sep: str) -> Column:
    """Text after the last ``sep``; the whole value when ``sep`` is absent."""
    return F.substring_index(col, sep, -1)


def base_name(path: Column) -> Column:
    """Text after the last '/' of a path; empty for a folder key."""
    return last_part(path, "/")


def extension(file_name: Column) -> Column:
    """Text after the last '.' of a file name, or the name itself without one."""
    return last_part(file_name, ".")


def decode_object_key(key: Column) -> Column:
    """URL-decode an object key as form encoding does: '+' is a space and
    %XX are UTF-8 bytes.  A '%' not followed by two hex digits stays as is,
    so it is escaped before decoding instead of failing the row."""
    guarded = F.regexp_replace(key, r"%(?![0-9A-Fa-f]{2})", "%25")
    return F.url_decode(guarded)


def archive_name(file_name: Column) -> Column:
    """Archive folder name: the lower-cased leading run of ASCII letters of
    the file name, or 'dates' when the name does not start with one."""
    lead = F.lower(F.regexp_extract(file_name, r"^([A-Za-z]*)", 1))
    return F.coalesce(F.nullif(lead, F.lit("")), F.lit("dates"))


def day_folder(ts: Column) -> Column:
    """Date subfolder yyyy/MM/dd of a timestamp, in the session time zone."""
    return F.date_format(ts, "yyyy/MM/dd")


def stamp14(ts: Column) -> Column:
    """Fourteen-digit time stamp yyyyMMddHHmmss."""
    return F.date_format(ts, "yyyyMMddHHmmss")
