"""Profiling jobs: missing values, raw ranges, summaries, quantiles, box plots, correlation, samples."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starframe.operators import profile
from starframe.operators.impute import impute_catalog
from starframe.operators.lookups import LOOKUP_COLUMNS, sample_n as sample_rows
from starframe.operators.quantiles import approx_quantiles as sketch_quantiles
from starframe.plans.catalog import cleaned_archive
from starframe.plans.sql_common import with_cleaned
from starframe.schema import MEASURES
from starframe.sources.tables import archive_sources, read_table

# The nine measures and the fit-quality column: the numeric columns profiled.
PROFILED_TABLES = ["archive_sources", "legacy_sources", "topic_messages", "lookup_requests"]
NUMERIC_COLUMNS = [*MEASURES, "ruwe"]


def numeric_profile(spark: SparkSession, tables_dir: str, tables: list[str] | None = None) -> DataFrame:
    """Present and missing values, extremes and exact quartiles of every numeric column of the stored tables."""
    parts = []
    for name in tables or PROFILED_TABLES:
        df = read_table(spark, tables_dir, name)
        described = profile.describe_columns(df, profile.numeric_columns(df))
        parts.append(described.crossJoin(df.agg(F.count(F.lit(1)).alias("rows"))).select(
            F.lit(name).alias("table_name"), "column_name", F.col("count").alias("present"),
            (F.col("rows") - F.col("count")).alias("missing"), F.col("min").alias("min_value"),
            F.col("p25").alias("q1"), F.col("p50").alias("median"), F.col("p75").alias("q3"), F.col("max").alias("max_value")))
    return reduce(DataFrame.unionByName, parts)


def null_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.null_percent(archive_sources(spark, tables_dir))


def null_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per measure in the raw archive and after the batch imputation."""
    raw = archive_sources(spark, tables_dir)
    imputed = impute_catalog(cleaned_archive(spark, tables_dir))
    return (profile.null_counts(raw, MEASURES, "raw")
            .unionByName(profile.null_counts(imputed, MEASURES, "imputed")))


def null_mask(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.null_mask(archive_sources(spark, tables_dir), MEASURES)


def column_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.column_ranges(archive_sources(spark, tables_dir), NUMERIC_COLUMNS)


def describe_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.describe_columns(cleaned_archive(spark, tables_dir), NUMERIC_COLUMNS)


def approx_describe_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.approx_describe_columns(cleaned_archive(spark, tables_dir), NUMERIC_COLUMNS)


def quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.quartiles(cleaned_archive(spark, tables_dir), ["parallax", "phot_g_mean_mag"])


def approx_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketch_quantiles(cleaned_archive(spark, tables_dir), MEASURES, profile.QUARTILE_PROBS)


def box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.box_stats(cleaned_archive(spark, tables_dir), MEASURES)


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.correlation_matrix(cleaned_archive(spark, tables_dir), MEASURES)


def mean_distance_by_parallax_quartile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.mean_distance_by_parallax_quartile(cleaned_archive(spark, tables_dir))


def sample_n(spark: SparkSession, tables_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    return sample_rows(archive_sources(spark, tables_dir).select(*LOOKUP_COLUMNS), n, seed)


def _unpivot(table: str, cols: list[str]) -> str:
    values = ", ".join(f"('{c}', CAST({c} AS DOUBLE))" for c in cols)
    return f"SELECT m.column_name, m.x FROM {table}, LATERAL (VALUES {values}) AS m(column_name, x)"


_RAW_PRESENT = f"""
WITH v AS ({_unpivot('archive_sources', NUMERIC_COLUMNS)}),
p AS (SELECT column_name, CASE WHEN isnan(x) THEN NULL ELSE x END AS x FROM v)
"""

NULL_PERCENT_SQL = """
WITH v AS (
  SELECT m.column_name, m.missing FROM archive_sources,
  LATERAL (VALUES ('source_id', source_id IS NULL),
                  ('ra', ra IS NULL OR isnan(ra)), ('dec', dec IS NULL OR isnan(dec)),
                  ('parallax', parallax IS NULL OR isnan(parallax)),
                  ('pmra', pmra IS NULL OR isnan(pmra)), ('pmdec', pmdec IS NULL OR isnan(pmdec)),
                  ('phot_g_mean_mag', phot_g_mean_mag IS NULL OR isnan(phot_g_mean_mag)),
                  ('bp_rp', bp_rp IS NULL OR isnan(bp_rp)),
                  ('teff_gspphot', teff_gspphot IS NULL OR isnan(teff_gspphot)),
                  ('distance_gspphot', distance_gspphot IS NULL OR isnan(distance_gspphot)),
                  ('ruwe', ruwe IS NULL OR isnan(ruwe)),
                  ('phot_variable_flag', phot_variable_flag IS NULL)) AS m(column_name, missing)
)
SELECT column_name, 100.0 * avg(CAST(missing AS DOUBLE)) AS null_percent FROM v GROUP BY column_name"""

NULL_MASK_SQL = "SELECT source_id, " + ", ".join(
    f"({c} IS NULL OR isnan({c})) AS {c}_missing" for c in MEASURES) + " FROM archive_sources"

COLUMN_RANGES_SQL = _RAW_PRESENT + """
SELECT column_name, min(x) AS min_value, max(x) AS max_value FROM p GROUP BY column_name"""

_CLEAN_PRESENT = with_cleaned(f"""
, p AS ({_unpivot('cleaned', NUMERIC_COLUMNS)})""")

DESCRIBE_COLUMNS_SQL = _CLEAN_PRESENT + """
SELECT column_name, count(x) AS count, avg(x) AS mean,
       CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       max(x) AS max
FROM p GROUP BY column_name"""

QUARTILES_SQL = with_cleaned(f"""
, p AS ({_unpivot('cleaned', ['parallax', 'phot_g_mean_mag'])}),
q AS (SELECT column_name, quantile_cont(x, [0.25, 0.5, 0.75, 1.0]) AS v FROM p GROUP BY column_name)
SELECT column_name, unnest([0.25, 0.5, 0.75, 1.0]::DOUBLE[]) AS prob, unnest(v) AS value FROM q""")

BOX_STATS_SQL = with_cleaned(f"""
, p AS ({_unpivot('cleaned', MEASURES)}),
q AS (SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM p GROUP BY column_name),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.column_name, q1, median, q3,
       min(x) FILTER (WHERE x >= lo) AS lower_whisker, max(x) FILTER (WHERE x <= hi) AS upper_whisker,
       count(x) FILTER (WHERE x < lo OR x > hi) AS outliers
FROM f LEFT JOIN p ON p.column_name = f.column_name
GROUP BY f.column_name, q1, median, q3""")

CORRELATION_MATRIX_SQL = with_cleaned("""
, a AS (SELECT unnest(['""" + "', '".join(MEASURES) + """']) AS col_a),
pairs AS (SELECT a.col_a, b.col_a AS col_b FROM a, a AS b)
SELECT col_a, col_b,
  (SELECT CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN
          CASE WHEN col_a = col_b THEN 1.0 ELSE greatest(-1.0, least(1.0, corr(y, x))) END END
   FROM (SELECT CASE col_a """ + " ".join(f"WHEN '{m}' THEN {m}" for m in MEASURES) + """ END AS x,
                CASE col_b """ + " ".join(f"WHEN '{m}' THEN {m}" for m in MEASURES) + """ END AS y
         FROM cleaned) t
   WHERE x IS NOT NULL AND y IS NOT NULL) AS r
FROM pairs""")

MEAN_DISTANCE_BY_PARALLAX_QUARTILE_SQL = with_cleaned("""
, q AS (SELECT quantile_cont(parallax, 0.25) AS q1, quantile_cont(parallax, 0.5) AS q2,
               quantile_cont(parallax, 0.75) AS q3, quantile_cont(parallax, 1.0) AS qmax FROM cleaned),
bins AS (SELECT 1 AS bin, q1 AS lower, q2 AS upper FROM q
         UNION ALL SELECT 2, q2, q3 FROM q UNION ALL SELECT 3, q3, qmax FROM q)
SELECT bins.bin, bins.lower, bins.upper,
       (SELECT avg(distance_gspphot) FROM cleaned
        WHERE parallax > bins.lower AND parallax <= bins.upper) AS mean_distance
FROM bins""")

SAMPLE_N_SQL = """
SELECT source_id, ra, dec, parallax, pmra, pmdec, phot_g_mean_mag, bp_rp, teff_gspphot, distance_gspphot
FROM archive_sources
ORDER BY md5('42:' || CAST(source_id AS VARCHAR)), source_id LIMIT 1000"""
