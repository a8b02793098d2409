"""Imputation jobs: colour by parallax quartile, global means, the batch fill and nearest donors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starframe.operators import impute
from starframe.operators.lookups import LOOKUP_COLUMNS
from starframe.operators.profile import null_counts
from starframe.plans.catalog import cleaned_archive
from starframe.plans.sql_common import with_cleaned
from starframe.schema import MEASURES
from starframe.session import stored


def impute_bp_rp_by_quartile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Colour filled by overlapping parallax groups: <= Q1, > Q1, > Q2, > Q3 (first match wins)."""
    cleaned = cleaned_archive(spark, tables_dir)
    return impute.impute_bp_rp_by_quartile(cleaned, "as_coded").select("source_id", "parallax", "bp_rp")


def impute_bp_rp_by_disjoint_quartile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Colour filled by the four disjoint parallax quartile groups."""
    cleaned = cleaned_archive(spark, tables_dir)
    return impute.impute_bp_rp_by_quartile(cleaned, "quartile").select("source_id", "parallax", "bp_rp")


def impute_teff_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    cleaned = cleaned_archive(spark, tables_dir)
    return impute.impute_mean(cleaned, ["teff_gspphot"]).select("source_id", "teff_gspphot")


def impute_distance_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    cleaned = cleaned_archive(spark, tables_dir)
    return impute.impute_mean(cleaned, ["distance_gspphot"]).select("source_id", "distance_gspphot")


def impute_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch job: clean, then fill colour, temperature and distance.

    Writes its report of missing values before and after the fill beside other work tables.
    """
    filled, report = impute_catalog_with_report(spark, tables_dir)
    stored(report, "missing-values")
    return filled


def impute_catalog_with_report(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The batch fill and its report of missing values per measure before and after."""
    cleaned = cleaned_archive(spark, tables_dir)
    filled = impute.impute_catalog(cleaned).select(*LOOKUP_COLUMNS)
    report = (null_counts(cleaned, MEASURES, "before")
              .unionByName(null_counts(filled, MEASURES, "after")))
    return filled, report


def impute_knn(spark: SparkSession, tables_dir: str) -> DataFrame:
    cleaned = cleaned_archive(spark, tables_dir)
    return impute.impute_knn(cleaned.select(*LOOKUP_COLUMNS))


_QUARTILES = """
, q AS (SELECT quantile_cont(parallax, 0.25) AS q1, quantile_cont(parallax, 0.5) AS q2,
               quantile_cont(parallax, 0.75) AS q3 FROM cleaned)"""

_OVERLAPPING_MEANS = _QUARTILES + """
, m AS (SELECT avg(bp_rp) FILTER (WHERE parallax <= q1) AS m1, avg(bp_rp) FILTER (WHERE parallax > q1) AS m2,
               avg(bp_rp) FILTER (WHERE parallax > q2) AS m3, avg(bp_rp) FILTER (WHERE parallax > q3) AS m4
        FROM cleaned, q)"""

_DISJOINT_MEANS = _QUARTILES + """
, m AS (SELECT avg(bp_rp) FILTER (WHERE parallax <= q1) AS m1,
               avg(bp_rp) FILTER (WHERE parallax > q1 AND parallax <= q2) AS m2,
               avg(bp_rp) FILTER (WHERE parallax > q2 AND parallax <= q3) AS m3,
               avg(bp_rp) FILTER (WHERE parallax > q3) AS m4
        FROM cleaned, q)"""

_FILL = """coalesce(bp_rp, CASE WHEN parallax <= q1 THEN m1 WHEN parallax <= q2 THEN m2
                            WHEN parallax <= q3 THEN m3 ELSE m4 END)"""

IMPUTE_BP_RP_BY_QUARTILE_SQL = with_cleaned(_OVERLAPPING_MEANS + f"""
SELECT source_id, parallax, {_FILL} AS bp_rp FROM cleaned, q, m""")

IMPUTE_BP_RP_BY_DISJOINT_QUARTILE_SQL = with_cleaned(_DISJOINT_MEANS + f"""
SELECT source_id, parallax, {_FILL} AS bp_rp FROM cleaned, q, m""")

IMPUTE_TEFF_MEAN_SQL = with_cleaned("""
SELECT source_id, coalesce(teff_gspphot, (SELECT avg(teff_gspphot) FROM cleaned)) AS teff_gspphot
FROM cleaned""")

IMPUTE_DISTANCE_MEAN_SQL = with_cleaned("""
SELECT source_id, coalesce(distance_gspphot, (SELECT avg(distance_gspphot) FROM cleaned)) AS distance_gspphot
FROM cleaned""")

IMPUTE_CATALOG_SQL = with_cleaned(_OVERLAPPING_MEANS + f"""
SELECT source_id, ra, dec, parallax, pmra, pmdec, phot_g_mean_mag, {_FILL} AS bp_rp,
       coalesce(teff_gspphot, (SELECT avg(teff_gspphot) FROM cleaned)) AS teff_gspphot,
       coalesce(distance_gspphot, (SELECT avg(distance_gspphot) FROM cleaned)) AS distance_gspphot
FROM cleaned, q, m""")

NULL_COUNT_SQL = with_cleaned(_OVERLAPPING_MEANS + """
, imputed AS (
  SELECT ra, dec, parallax, pmra, pmdec, phot_g_mean_mag, """ + _FILL + """ AS bp_rp,
         coalesce(teff_gspphot, (SELECT avg(teff_gspphot) FROM cleaned)) AS teff_gspphot,
         coalesce(distance_gspphot, (SELECT avg(distance_gspphot) FROM cleaned)) AS distance_gspphot
  FROM cleaned, q, m
)
""" + "\nUNION ALL\n".join(
    [f"SELECT 'raw' AS stage, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL OR isnan({c})) AS nulls "
     f"FROM archive_sources" for c in MEASURES]
    + [f"SELECT 'imputed', '{c}', count(*) FILTER (WHERE {c} IS NULL) FROM imputed" for c in MEASURES]))
