"""Parsing of object paths such as ``s3a://bucket/dpe/34/file.json``."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_URI = r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/]*)/?(.*)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lake_bucket(path: Column | str) -> Column:
    """The bucket: text between ``://`` and the next ``/``."""
    return F.regexp_extract(_col(path), _URI, 1)


def lake_key(path: Column | str) -> Column:
    """The object key: the path after ``<scheme>://<bucket>/``; a plain path is its own key.

    Plain string positions rather than a regular expression, since the key of
    every raw line's file is taken.
    """
    p = _col(path)
    sep = F.instr(p, "://")
    has_scheme = (sep > 1) & (F.instr(p, "/") == sep + 1)
    after_scheme = F.substring(p, sep + 3, F.length(p))
    slash = F.instr(after_scheme, "/")
    key = F.when(slash > 0, F.substring(after_scheme, slash + 1, F.length(after_scheme))).otherwise(F.lit(""))
    return F.when(has_scheme, key).otherwise(F.ltrim(p, F.lit("/")))


def path_segment(key: Column | str, index: int) -> Column:
    """The 0-based ``index``-th ``/``-separated segment of a key, or null."""
    return F.get(F.split(_col(key), "/"), index)


def in_folders(path: Column | str, top: str, names: Sequence[str]) -> Column:
    """Whether a path's key lies in one of the folders ``<top>/<name>/``.

    One anchored pattern on the whole path: taking the key apart costs many times as much,
    which counts where every raw line is asked.
    """
    if not names:
        return F.lit(False)
    folders = "|".join(re.escape(name) for name in names)
    return _col(path).rlike(f"^(?:[^/]+://[^/]*/|/*){re.escape(top)}/(?:{folders})/")
