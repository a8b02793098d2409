"""Cleaning jobs over the archive export.

``cleaned_archive`` is the input most other jobs start from: the archive scan
with the nine cleaning rules applied in the same projection, so the rules are
fused into the scan's generated code and no job pays a separate pass for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starframe.functions.cleaning import clean_measure, nan_to_null
from starframe.operators.clean import clean_catalog, cleaning_audit
from starframe.operators.spatial import crossmatch
from starframe.plans.sql_common import CLEANED_ARCHIVE_SQL, CLEANED_ARCHIVE_STRICT_SQL
from starframe.schema import ARCHIVE_COLUMNS
from starframe.sources.tables import archive_sources, legacy_sources


def cleaned_archive(spark: SparkSession, tables_dir: str, strict: bool = False,
                    prefilter: Column | None = None) -> DataFrame:
    """The archive with every measure cleaned (NaN read as NULL), all 12 columns.

    ``prefilter`` is a filter on stored columns implied by the job's own
    predicate on cleaned values (see ``raw_range_prefilter``); it runs on the
    scan, where Parquet can skip row groups with it.
    """
    raw = archive_sources(spark, tables_dir)
    if prefilter is not None:
        raw = raw.where(prefilter)
    return clean_catalog(raw, strict=strict)


def clean_catalog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archive row with out-of-range measurements repaired; no row dropped."""
    return cleaned_archive(spark, tables_dir).select(*ARCHIVE_COLUMNS)


def clean_catalog_strict_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``clean_catalog_job``, then the reflected measures held to their documented ranges."""
    return cleaned_archive(spark, tables_dir, strict=True).select(*ARCHIVE_COLUMNS)


def cleaning_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per measure, how many values each cleaning rule changed and how many were missing."""
    return cleaning_audit(archive_sources(spark, tables_dir))


def legacy_crossmatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive star at the position of each star of the older export, within an arcsecond."""
    legacy = legacy_sources(spark, tables_dir).select("source_id", "ra", "dec").dropDuplicates(["source_id"])
    position = {c: clean_measure(c, nan_to_null(F.col(c))) for c in ("ra", "dec")}
    return crossmatch(legacy.withColumns(position), cleaned_archive(spark, tables_dir))


CLEAN_CATALOG_SQL = CLEANED_ARCHIVE_SQL

CLEAN_CATALOG_STRICT_SQL = CLEANED_ARCHIVE_STRICT_SQL

# Per measure: NULL-or-NaN, NaN, raised to a lower bound, lowered to an upper
# bound or cap, reflected from a negative value, and unchanged.
CLEANING_AUDIT_SQL = """
WITH v AS (
  SELECT m.measure, m.x FROM archive_sources,
  LATERAL (VALUES ('ra', ra), ('dec', dec), ('parallax', parallax), ('pmra', pmra),
                  ('pmdec', pmdec), ('phot_g_mean_mag', phot_g_mean_mag), ('bp_rp', bp_rp),
                  ('teff_gspphot', teff_gspphot), ('distance_gspphot', distance_gspphot)) AS m(measure, x)
), b AS (
  SELECT measure, x,
    CASE measure WHEN 'ra' THEN 0 WHEN 'dec' THEN -90 WHEN 'pmra' THEN -200
                 WHEN 'pmdec' THEN -200 WHEN 'phot_g_mean_mag' THEN 3 END AS lo,
    CASE measure WHEN 'ra' THEN 360 WHEN 'dec' THEN 90 WHEN 'pmra' THEN 200
                 WHEN 'pmdec' THEN 200 WHEN 'phot_g_mean_mag' THEN 21 WHEN 'bp_rp' THEN 5
                 WHEN 'teff_gspphot' THEN 15000 WHEN 'distance_gspphot' THEN 50000 END AS hi,
    measure IN ('parallax', 'bp_rp', 'teff_gspphot', 'distance_gspphot') AS reflects,
    x IS NOT NULL AND NOT isnan(x) AS present
  FROM v
)
SELECT measure,
  count(*) FILTER (WHERE NOT present) AS missing,
  count(*) FILTER (WHERE x IS NOT NULL AND isnan(x)) AS nan,
  count(*) FILTER (WHERE present AND lo IS NOT NULL AND x < lo) AS raised,
  count(*) FILTER (WHERE present AND hi IS NOT NULL AND x > hi) AS lowered,
  count(*) FILTER (WHERE present AND reflects AND x < 0) AS reflected,
  count(*) FILTER (WHERE present AND NOT (lo IS NOT NULL AND x < lo) AND NOT (hi IS NOT NULL AND x > hi)
                   AND NOT (reflects AND x < 0)) AS unchanged
FROM b GROUP BY measure
"""
