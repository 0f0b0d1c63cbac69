"""Numeric parsing, rounding, guarded ratios, rule labels and a safe correlation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The cast alone would also take ``100d``, ``0x10p0`` and ``Infinity``.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal_comma(c: Column | str) -> Column:
    """Parse a decimal-comma number such as ``245000,00``; any other text is null."""
    text = F.translate(_col(c), ",", ".")
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def price_per_m2(value: Column | str, surface: Column | str) -> Column:
    """Unrounded price per square metre; null when the surface is 0."""
    return F.try_divide(_col(value), _col(surface))


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round half to even at ``digits`` decimals the way NumPy does: scale, rint, unscale.

    Adding 0.0 turns a negative zero into zero.
    """
    scale = float(10 ** digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def guarded_ratio(numerator: Column | str, denominator: Column | str,
                  fallback: Column | float | None = 0.0) -> Column:
    """``numerator / denominator``, or ``fallback`` when the denominator is 0 or null."""
    d = _col(denominator)
    fb = fallback if isinstance(fallback, Column) else F.lit(fallback).cast("double")
    return F.when(d != 0, _col(numerator).cast("double") / d).otherwise(fb)


def threshold_label(value: Column | str, rules: Sequence[tuple[str, Column | float, str]],
                    default: str) -> Column:
    """Label by the first rule ``(op, threshold, label)`` that holds; ``op`` is ``>`` or ``<``.

    Comparisons are strict, and a comparison with a null threshold fails.
    """
    v = _col(value)
    expr = None
    for op, threshold, label in rules:
        t = threshold if isinstance(threshold, Column) else F.lit(threshold)
        cond = (v > t) if op == ">" else (v < t)
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def sum0(c: Column | str) -> Column:
    """Sum that skips nulls and gives 0 when every value is null."""
    return F.coalesce(F.sum(_col(c)), F.lit(0))


def corr0(x: Column | str, y: Column | str, digits: int = 3) -> Column:
    """Pearson correlation over pairs where both are present, rounded; 0 when undefined.

    Built from the regression moments so that a constant column gives 0 instead of
    a division error, and fewer than two pairs give 0.
    """
    xc, yc = _col(x).cast("double"), _col(y).cast("double")
    sxy = F.regr_sxy(yc, xc)
    sxx = F.regr_sxx(yc, xc)
    syy = F.regr_syy(yc, xc)
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    r = F.when(F.isnan(r), None).otherwise(r)
    return F.coalesce(round_half_even(r, digits), F.lit(0.0))
