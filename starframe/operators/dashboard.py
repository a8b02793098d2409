"""The queries behind the catalog dashboard's sheets.

Most are single-pass aggregates: a partial aggregate in every scan task and a
final aggregate over a shuffle of at most one row per group and task, so their
cost is one scan however large the catalog grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starframe.functions.derive import (COLOUR_BIN, DEC_BIN, LONGITUDE_BIN, fixed_width_bin,
                                        movement_pattern, ra_to_longitude, spectral_type,
                                        total_proper_motion)
from starframe.operators.components import connected_components
from starframe.session import stored

# Headline averages: output name and measure.
KPI_MEASURES = [("avg_distance", "distance_gspphot"), ("avg_parallax", "parallax"),
                ("avg_magnitude", "phot_g_mean_mag"), ("avg_temperature", "teff_gspphot"),
                ("avg_colour", "bp_rp")]


def kpi_averages(df: DataFrame) -> DataFrame:
    """The five headline means over present values, in one pass."""
    return df.agg(*[F.avg(c).alias(name) for name, c in KPI_MEASURES])


def kpi_averages_filtered(df: DataFrame, clusters: list[int] | None = None) -> DataFrame:
    """The headline means and the count of the stars of the selected clusters."""
    return kpi_averages_with_count(filter_clusters(df, clusters), "selected")


def kpi_averages_with_count(df: DataFrame, count_name: str) -> DataFrame:
    """Row count plus the five headline means."""
    return df.agg(F.count(F.lit(1)).alias(count_name), *[F.avg(c).alias(name) for name, c in KPI_MEASURES])


def with_velocity(df: DataFrame) -> DataFrame:
    """Add total proper motion and its movement class."""
    v = total_proper_motion(F.col("pmra"), F.col("pmdec"))
    return df.withColumn("velocity", v).withColumn("movement_pattern", movement_pattern(F.col("velocity")))


def velocity_by_movement_pattern(df: DataFrame) -> DataFrame:
    """Stars and mean total proper motion per movement class (NULL motion in the last class)."""
    return (with_velocity(df).groupBy("movement_pattern")
            .agg(F.count(F.lit(1)).alias("stars"), F.avg("velocity").alias("avg_velocity")))


def cluster_map(labelled: DataFrame) -> DataFrame:
    """Distinct (longitude, latitude, cluster) marks of the map sheet."""
    return (labelled.select(ra_to_longitude(F.col("ra")).alias("longitude"),
                            F.col("dec").alias("latitude"), F.col("cluster"))
            .distinct())


def cluster_map_tiles(labelled: DataFrame, finest: int = 10) -> DataFrame:
    """The cluster map in tiles for zoom levels 0 to ``finest``: stars, clusters and the commonest label of each tile.

    Level 0 has two tiles of 180 degrees; each level halves their side. Stars
    are counted once, in the finest tiles, and coarser levels add those up.
    """
    def tile(degrees, last: int):
        return F.least(F.floor(degrees / F.lit(180.0 / 2 ** finest)), F.lit(last)).cast("int")

    stars = labelled.where(F.col("ra").isNotNull() & F.col("dec").isNotNull())
    fine = stars.groupBy(tile(ra_to_longitude(F.col("ra")) + 180, 2 ** (finest + 1) - 1).alias("fx"),
                         tile(F.col("dec") + 90, 2 ** finest - 1).alias("fy"), "cluster").agg(F.count("*").alias("stars"))
    levels = fine.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(finest))))
    x, y = (F.floor(F.col(c) / F.pow(F.lit(2.0), finest - F.col("zoom"))).cast("int") for c in ("fx", "fy"))
    labels = levels.groupBy("zoom", x.alias("x"), y.alias("y"), "cluster").agg(F.sum("stars").alias("stars"))
    commonest = F.max_by("cluster", F.struct("stars", -F.col("cluster")))
    return labels.groupBy("zoom", "x", "y").agg(F.sum("stars").alias("stars"), F.count_if(F.col("cluster") >= 0).alias("clusters"),
                                                commonest.alias("cluster"))


def distance_vs_parallax(df: DataFrame) -> DataFrame:
    """Distinct (distance, parallax) pairs where both are present."""
    return (df.select("distance_gspphot", "parallax")
            .where(F.col("distance_gspphot").isNotNull() & F.col("parallax").isNotNull())
            .distinct())


def distinct_within(points: DataFrame, x: str, y: str, tolerance: float) -> DataFrame:
    """One of each group of (x, y) points that lie within ``tolerance`` of each other, directly or through others.

    Points of one grid cell of that side, and of cells that touch, are a group;
    its smallest point stays.
    """
    cell = [F.floor(F.col(c) / tolerance).alias(n) for c, n in ((x, "cx"), (y, "cy"))]
    cells = stored(points.groupBy(*cell).agg(F.min(F.struct(x, y)).alias("point")), "cells")
    ahead = F.explode(F.array(*(F.struct(F.lit(dx).alias("x"), F.lit(dy).alias("y")) for dx, dy in ((1, 0), (0, 1), (1, 1), (1, -1)))))
    touching = cells.select("cx", "cy", F.col("point").alias("a"), ahead.alias("o")).select(
        "a", (F.col("cx") + F.col("o.x")).alias("cx"), (F.col("cy") + F.col("o.y")).alias("cy")).join(cells, ["cx", "cy"])
    groups = connected_components(touching.withColumnRenamed("point", "b"), "a", "b")
    return cells.join(groups, F.col("point") == F.col("node"), "left_anti").select("point.*")


def error_scatter(scored: DataFrame, against: str = "current", tolerance: float = 1e-6) -> DataFrame:
    """Distinct (error_ra, error_dec) pairs of the ridge model's errors; pairs within ``tolerance`` are one.

    As the dashboard defines it, the error is the current position minus the
    predicted future one; ``against='future'`` gives true residuals instead.
    """
    ra_ref = F.col("ra") if against == "current" else F.col("ra_future")
    dec_ref = F.col("dec") if against == "current" else F.col("dec_future")
    errors = scored.select((ra_ref - F.col("pred_ra_linear")).alias("error_ra"),
                           (dec_ref - F.col("pred_dec_linear")).alias("error_dec"))
    return distinct_within(errors.where(F.col("error_ra").isNotNull() & F.col("error_dec").isNotNull()),
                           "error_ra", "error_dec", tolerance)


def temperature_magnitude_density(df: DataFrame, teff_bin: float = 250.0, mag_bin: float = 0.5) -> DataFrame:
    """Star counts on a fixed temperature x magnitude grid anchored at 0."""
    t = fixed_width_bin(F.col("teff_gspphot"), teff_bin)
    m = fixed_width_bin(F.col("phot_g_mean_mag"), mag_bin)
    return (df.where(F.col("teff_gspphot").isNotNull() & F.col("phot_g_mean_mag").isNotNull())
            .groupBy(t.alias("teff_index"), m.alias("mag_index")).agg(F.count(F.lit(1)).alias("stars"))
            .select((F.col("teff_index") * F.lit(float(teff_bin))).alias("teff_lower"),
                    (F.col("mag_index") * F.lit(float(mag_bin))).alias("mag_lower"), "stars"))


def histogram(values, size: float) -> DataFrame:
    """Counts per fixed-width bin of a one-column DataFrame, NULLs left out."""
    name = values.columns[0]
    b = fixed_width_bin(F.col(name), size)
    return (values.where(F.col(name).isNotNull()).groupBy(b.alias("bin"))
            .agg(F.count(F.lit(1)).alias("stars"))
            .select("bin", (F.col("bin") * F.lit(float(size))).alias("lower"), "stars"))


def colour_histogram(df: DataFrame, size: float = COLOUR_BIN) -> DataFrame:
    return histogram(df.select("bp_rp"), size)


def dec_histogram(df: DataFrame, size: float = DEC_BIN) -> DataFrame:
    return histogram(df.select("dec"), size)


def longitude_histogram(df: DataFrame, size: float = LONGITUDE_BIN) -> DataFrame:
    return histogram(df.select(ra_to_longitude(F.col("ra")).alias("longitude")), size)


def spectral_type_counts(df: DataFrame) -> DataFrame:
    """Stars per spectral class (NULL temperature falls in 'B')."""
    return (df.groupBy(spectral_type(F.col("teff_gspphot")).alias("spectral_type"))
            .agg(F.count(F.lit(1)).alias("stars")))


def cluster_members(labelled: DataFrame) -> DataFrame:
    """Every distinct cluster label with its star count: the dashboard filter's values."""
    return labelled.groupBy("cluster").agg(F.count(F.lit(1)).alias("stars"))


def cluster_summary(labelled: DataFrame) -> DataFrame:
    """One row per cluster (noise has none); means and deviations over present values."""
    means = {"avg_ra": "ra", "avg_dec": "dec", "avg_pmra": "pmra", "avg_pmdec": "pmdec"}
    measures = {"avg_parallax": "parallax", "avg_distance": "distance_gspphot", "avg_magnitude": "phot_g_mean_mag",
                "avg_temperature": "teff_gspphot", "avg_colour": "bp_rp"}

    def spread(c: str):
        value = F.stddev_pop(c)
        return F.when(value < 1e-6, 0.0).otherwise(value).alias(f"std_{c}")

    return labelled.where(F.col("cluster") >= 0).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("stars"), F.count_if(F.col("role") == "core").alias("core_stars"),
        *(F.avg(c).alias(n) for n, c in means.items()), spread("pmra"), spread("pmdec"),
        *(F.avg(c).alias(n) for n, c in measures.items()))


def filter_clusters(labelled: DataFrame, clusters: list[int] | None = None) -> DataFrame:
    """The dashboard's multi-select cluster filter; ``None`` keeps every star."""
    if clusters is None:
        return labelled
    if len(clusters) == 0:
        return labelled.where(F.lit(False))
    return labelled.where(F.col("cluster").isin([int(c) for c in clusters]))
