"""The nine cleaning rules as Column expressions.

Every rule keeps NULL as NULL and never drops a row, so the same expressions
serve batch tables and streams. ``when`` chains are used rather than
``least``/``greatest``, which would turn NULL into a bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starframe.schema import MEASURES

# Clamped measures and their documented ranges.
CLAMP_RANGES = {
    "ra": (0.0, 360.0),
    "dec": (-90.0, 90.0),
    "pmra": (-200.0, 200.0),
    "pmdec": (-200.0, 200.0),
    "phot_g_mean_mag": (3.0, 21.0),
}

# Measures whose negative values are reflected, else capped at an upper bound.
REFLECT_CAPS = {
    "bp_rp": 5.0,
    "teff_gspphot": 15000.0,
    "distance_gspphot": 50000.0,
}

# Documented ranges that strict cleaning enforces on the reflected measures.
STRICT_RANGES = {
    "bp_rp": (0.0, 5.0),
    "teff_gspphot": (2500.0, 15000.0),
    "distance_gspphot": (0.0, 50000.0),
}


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; other values, NULL included, pass through."""
    return F.when(~F.isnan(c), c)


def clamp_range(c: Column, lo: float, hi: float) -> Column:
    """Hold a value to [lo, hi]; NULL stays NULL."""
    return F.when(c < F.lit(lo), F.lit(lo)).when(c > F.lit(hi), F.lit(hi)).otherwise(c)


def abs_parallax(c: Column) -> Column:
    """Parallax becomes its absolute value; zero stays zero."""
    return F.abs(c)


def reflect_or_cap(c: Column, cap: float) -> Column:
    """A negative value becomes its absolute value, else a value above cap becomes cap."""
    return F.when(c < F.lit(0.0), F.abs(c)).when(c > F.lit(cap), F.lit(cap)).otherwise(c)


def clean_measure(name: str, c: Column, strict: bool = False) -> Column:
    """The cleaning rule of one measure applied to ``c``."""
    if name in CLAMP_RANGES:
        lo, hi = CLAMP_RANGES[name]
        return clamp_range(c, lo, hi)
    if name == "parallax":
        return abs_parallax(c)
    if name in REFLECT_CAPS:
        out = reflect_or_cap(c, REFLECT_CAPS[name])
        if strict:
            lo, hi = STRICT_RANGES[name]
            out = clamp_range(out, lo, hi)
        return out
    return c


def cleaning_columns(df: DataFrame, strict: bool = False, nan_as_null: bool = True) -> dict[str, Column]:
    """The replacement expressions of the measures ``df`` carries, for one ``withColumns``."""
    out = {}
    for name in MEASURES:
        if name in df.columns:
            c = F.col(name)
            if nan_as_null:
                c = nan_to_null(c)
            out[name] = clean_measure(name, c, strict)
    return out


def raw_range_prefilter(name: str, lo: float | None = None, hi: float | None = None) -> Column:
    """A filter on the stored (raw) column that keeps every row whose cleaned value is in [lo, hi].

    It may keep more rows than the cleaned predicate, never fewer, so it can
    run on the scan ahead of cleaning: being a plain comparison on a stored
    column, Parquet receives it as a pushed filter and skips row groups whose
    statistics rule them out. ``None`` leaves a side open. Built for the
    default (not strict) rules.
    """
    c = F.col(name)
    lo_ok = (lambda b: c >= F.lit(float(b)))
    hi_ok = (lambda b: c <= F.lit(float(b)))
    if name in CLAMP_RANGES:
        lo_c, hi_c = CLAMP_RANGES[name]
        cond = F.lit(True)
        if lo is not None and lo > lo_c:
            cond = cond & lo_ok(lo)
        if hi is not None and hi < hi_c:
            cond = cond & hi_ok(hi)
        return cond
    cap = REFLECT_CAPS.get(name)
    # Parallax and the reflected measures: a negative raw value cleans to its absolute value.
    positive = F.lit(True) if lo is None else lo_ok(lo)
    if hi is not None and (cap is None or hi < cap):
        positive = positive & hi_ok(hi)
    negative = c < F.lit(0.0)
    if lo is not None:
        negative = negative & hi_ok(-float(lo))
    if hi is not None:
        negative = negative & lo_ok(-float(hi))
    return positive | negative
