"""Catalog lookups: range filters, key pages and repeatable samples.

Every lookup is a filter on stored columns (pushed into the Parquet scan)
followed by an ordered limit on ``source_id``. Spark plans ``orderBy + limit``
as ``TakeOrderedAndProject``: each task keeps its own top ``n`` and only those
reach the final merge, so a lookup never sorts or shuffles the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starframe.functions.derive import key_digest
from starframe.schema import COMPLETE_REQUIRED, MEASURES

LOOKUP_COLUMNS = ["source_id", *MEASURES]


def first_n(df: DataFrame, n: int | None, key: str = "source_id") -> DataFrame:
    """The ``n`` rows with the smallest key; ``None`` keeps every row."""
    if n is None:
        return df
    return df.orderBy(key).limit(int(n))


def present(c: Column) -> Column:
    """Not NULL and not NaN."""
    return c.isNotNull() & ~F.isnan(c)


def closed_range(c: Column, lo: float, hi: float) -> Column:
    """lo <= c <= hi; NULL never matches and a reversed range matches nothing."""
    return (c >= F.lit(float(lo))) & (c <= F.lit(float(hi)))


def magnitude_predicate(min_mag: float = 5.0, max_mag: float = 15.0) -> Column:
    return closed_range(F.col("phot_g_mean_mag"), min_mag, max_mag)


def temperature_predicate(min_temp: float = 5000.0, max_temp: float = 7000.0) -> Column:
    return closed_range(F.col("teff_gspphot"), min_temp, max_temp)


def distance_predicate(min_dist: float = 0.0, max_dist: float = 1000.0) -> Column:
    return closed_range(F.col("distance_gspphot"), min_dist, max_dist)


def high_motion_predicate(min_pm: float = 100.0) -> Column:
    """Signed test on either axis: pmra >= t or pmdec >= t."""
    t = F.lit(float(min_pm))
    return (F.col("pmra") >= t) | (F.col("pmdec") >= t)


def bright_nearby_predicate(max_mag: float = 10.0, max_dist: float = 100.0) -> Column:
    """Both strict: magnitude < max_mag and distance < max_dist."""
    return (F.col("phot_g_mean_mag") < F.lit(float(max_mag))) & (F.col("distance_gspphot") < F.lit(float(max_dist)))


def _lookup(df: DataFrame, predicate: Column, limit: int | None) -> DataFrame:
    return first_n(df.where(F.coalesce(predicate, F.lit(False))).select(*LOOKUP_COLUMNS), limit)


def stars_by_magnitude(df: DataFrame, min_mag: float = 5.0, max_mag: float = 15.0,
                       limit: int | None = 10) -> DataFrame:
    """Stars with min_mag <= phot_g_mean_mag <= max_mag, at most ``limit`` by key."""
    return _lookup(df, magnitude_predicate(min_mag, max_mag), limit)


def stars_by_temperature(df: DataFrame, min_temp: float = 5000.0, max_temp: float = 7000.0,
                         limit: int | None = 10) -> DataFrame:
    """Stars with min_temp <= teff_gspphot <= max_temp, at most ``limit`` by key."""
    return _lookup(df, temperature_predicate(min_temp, max_temp), limit)


def stars_by_distance(df: DataFrame, min_dist: float = 0.0, max_dist: float = 1000.0,
                      limit: int | None = 10) -> DataFrame:
    """Stars with min_dist <= distance_gspphot <= max_dist, at most ``limit`` by key."""
    return _lookup(df, distance_predicate(min_dist, max_dist), limit)


def stars_high_proper_motion(df: DataFrame, min_pm: float = 100.0, limit: int | None = 10) -> DataFrame:
    """Stars whose pmra or pmdec reaches the signed threshold, at most ``limit`` by key."""
    return _lookup(df, high_motion_predicate(min_pm), limit)


def stars_bright_nearby(df: DataFrame, max_mag: float = 10.0, max_dist: float = 100.0,
                        limit: int | None = 10) -> DataFrame:
    """Stars brighter than max_mag and closer than max_dist, at most ``limit`` by key."""
    return _lookup(df, bright_nearby_predicate(max_mag, max_dist), limit)


def complete_rows(df: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Rows whose required measures are all present (neither NULL nor NaN)."""
    cond = F.lit(True)
    for name in required or COMPLETE_REQUIRED:
        cond = cond & present(F.col(name))
    return df.where(cond)


def keyset_page(df: DataFrame, after: int = 0, n: int = 10000,
                required: list[str] | None = None) -> DataFrame:
    """The next ``n`` complete rows with source_id > after, in ascending key order.

    On a source stored sorted by key the ``source_id > after`` filter skips
    whole row groups through their min/max statistics.
    """
    page = complete_rows(df.where(F.col("source_id") > F.lit(int(after))), required)
    return page.orderBy("source_id").limit(int(n))


def sample_n(df: DataFrame, n: int = 1000, seed: int = 42, key: str = "source_id") -> DataFrame:
    """Exactly ``n`` rows (all if fewer) with the smallest MD5 of ``seed:key``.

    The digest depends only on the key, so the sample does not change with
    row order or partitioning; ``orderBy + limit`` keeps a bounded top-n per task.
    """
    return (df.withColumn("_digest", key_digest(F.col(key), seed))
            .orderBy("_digest", key).limit(int(n)).drop("_digest"))
