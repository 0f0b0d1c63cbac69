"""Text cleaning of raw codes and missing-value tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that mark a missing raw field besides null.
MISSING_TOKENS: tuple[str, ...] = ("", "NA")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The white space characters stripped from raw codes: space, tab, line feed,
# carriage return, form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (``trim`` keeps tabs).

    A character-set trim, not a regular expression, so it stays cheap per row.
    """
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def clean_code(c: Column | str) -> Column:
    """Normalise a code that may arrive as text, an integer or a float.

    A JSON number read as text is already written in its shortest form
    (``59183.0``), so a whole float loses its ``.0`` like text does. White space is
    stripped, a ``.0`` after digits only is dropped and an empty result is null:
    ``" 59183 "``, ``59183.0`` and ``"59183.0"`` all give ``59183``.
    """
    stripped = strip_space(c)
    # The pattern is only tried on the few values that end in ".0".
    whole_float = stripped.endswith(".0") & stripped.rlike(r"^\d*\.0$")
    no_fraction = F.when(whole_float, F.substring(stripped, F.lit(1), F.length(stripped) - 2)).otherwise(stripped)
    return F.when(no_fraction == "", F.lit(None).cast("string")).otherwise(no_fraction)


def is_missing_token(c: Column | str) -> Column:
    """True for null and for the raw tokens that mean missing (``''`` and ``NA``)."""
    col = _col(c)
    return col.isNull() | col.isin(*MISSING_TOKENS)
