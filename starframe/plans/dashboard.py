"""The dashboard's sheets as jobs over the cleaned archive.

Sheets that need density clusters label the stars once, by position; sheets that need model errors score the
stars with the ridge model fitted on the training part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starframe.operators import dashboard as sheets
from starframe.operators.dbscan import position_labels, with_position_labels
from starframe.plans.catalog import cleaned_archive
from starframe.plans.modelling import ridge_scored
from starframe.plans.sql_common import with_cleaned

# The cluster choice the dashboard's filter examples use.
FILTER_EXAMPLE = [0, 1, -1]
KPI_FILTER_EXAMPLE = [0, -1]


def labelled_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned stars with their density-cluster label and role."""
    cleaned = cleaned_archive(spark, tables_dir)
    return with_position_labels(cleaned, position_labels(cleaned))


def kpi_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sheets.kpi_averages(cleaned_archive(spark, tables_dir))


def velocity_by_movement_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sheets.velocity_by_movement_pattern(cleaned_archive(spark, tables_dir))


def distance_vs_parallax(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sheets.distance_vs_parallax(cleaned_archive(spark, tables_dir))


def temperature_magnitude_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sheets.temperature_magnitude_density(cleaned_archive(spark, tables_dir))


def spectral_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sheets.spectral_type_counts(cleaned_archive(spark, tables_dir))


def colour_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sheets.colour_histogram(cleaned_archive(spark, tables_dir))


def dec_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sheets.dec_histogram(cleaned_archive(spark, tables_dir))


def longitude_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sheets.longitude_histogram(cleaned_archive(spark, tables_dir))


def cluster_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sheets.cluster_map(labelled_archive(spark, tables_dir))


def cluster_map_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster map in tiles, for every zoom level of the dashboard."""
    return sheets.cluster_map_tiles(labelled_archive(spark, tables_dir))


def cluster_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sheets.cluster_members(labelled_archive(spark, tables_dir))


def cluster_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, centre, common motion and mean measures of every density cluster."""
    return sheets.cluster_summary(labelled_archive(spark, tables_dir))


def filter_clusters(spark: SparkSession, tables_dir: str,
                    clusters: list[int] | None = None) -> DataFrame:
    labelled = labelled_archive(spark, tables_dir)
    return sheets.filter_clusters(labelled, clusters).select("source_id", "cluster")


def filter_clusters_example(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster filter with clusters 0, 1 and noise selected."""
    return filter_clusters(spark, tables_dir, FILTER_EXAMPLE)


def kpi_averages_filtered(spark: SparkSession, tables_dir: str,
                          clusters: list[int] | None = None) -> DataFrame:
    return sheets.kpi_averages_filtered(labelled_archive(spark, tables_dir), clusters)


def kpi_averages_filtered_example(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The headline averages over cluster 0 and the noise stars."""
    return kpi_averages_filtered(spark, tables_dir, KPI_FILTER_EXAMPLE)


def error_scatter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sheets.error_scatter(ridge_scored(spark, tables_dir))


KPI_AVERAGES_SQL = with_cleaned("""
SELECT avg(distance_gspphot) AS avg_distance, avg(parallax) AS avg_parallax,
       avg(phot_g_mean_mag) AS avg_magnitude, avg(teff_gspphot) AS avg_temperature,
       avg(bp_rp) AS avg_colour
FROM cleaned""")

VELOCITY_BY_MOVEMENT_PATTERN_SQL = with_cleaned("""
, v AS (SELECT sqrt(pmra * pmra + pmdec * pmdec) AS velocity FROM cleaned)
SELECT CASE WHEN velocity <= 10 THEN 'Muy Lento' WHEN velocity <= 20 THEN 'Lento'
            WHEN velocity <= 30 THEN 'Medio' WHEN velocity <= 40 THEN 'Rápido'
            ELSE 'Muy Rápido' END AS movement_pattern,
       count(*) AS stars, avg(velocity) AS avg_velocity
FROM v GROUP BY 1""")

DISTANCE_VS_PARALLAX_SQL = with_cleaned("""
SELECT DISTINCT distance_gspphot, parallax FROM cleaned
WHERE distance_gspphot IS NOT NULL AND parallax IS NOT NULL""")

TEMPERATURE_MAGNITUDE_DENSITY_SQL = with_cleaned("""
SELECT floor(teff_gspphot / 250.0) * 250.0 AS teff_lower,
       floor(phot_g_mean_mag / 0.5) * 0.5 AS mag_lower, count(*) AS stars
FROM cleaned WHERE teff_gspphot IS NOT NULL AND phot_g_mean_mag IS NOT NULL
GROUP BY 1, 2""")

SPECTRAL_TYPE_COUNTS_SQL = with_cleaned("""
SELECT CASE WHEN teff_gspphot < 3500 THEN 'M' WHEN teff_gspphot < 5000 THEN 'K'
            WHEN teff_gspphot < 6000 THEN 'G' WHEN teff_gspphot < 7500 THEN 'F'
            WHEN teff_gspphot < 10000 THEN 'A' ELSE 'B' END AS spectral_type,
       count(*) AS stars
FROM cleaned GROUP BY 1""")


def histogram_sql(expr: str, size: float) -> str:
    return with_cleaned(f"""
, v AS (SELECT {expr} AS x FROM cleaned)
SELECT CAST(floor(x / {size}e0) AS BIGINT) AS bin, floor(x / {size}e0) * {size}e0 AS lower,
       count(*) AS stars
FROM v WHERE x IS NOT NULL GROUP BY 1, 2""")


COLOUR_HISTOGRAM_SQL = histogram_sql("bp_rp", 0.059)

DEC_HISTOGRAM_SQL = histogram_sql("dec", 1.7)

LONGITUDE_HISTOGRAM_SQL = histogram_sql("CASE WHEN ra > 180 THEN ra - 360 ELSE ra END", 2.7)
