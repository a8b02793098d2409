"""Model jobs: the split, feature scaling, targets, ridge and neural regressors, outliers.

The split is a pure function of the key (an MD5 digest), so every job that
needs the training part recomputes it in the scan's projection instead of
storing or shuffling it. Fits are global aggregates (ridge, scaler) or a
data-parallel training loop (neural regressor); scoring is a projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starframe.operators import models
from starframe.operators.mlp import fit_mlp, mlp_predict, mlp_weights_table
from starframe.plans.catalog import cleaned_archive
from starframe.plans.sql_common import with_cleaned
from starframe.schema import FEATURES
from starframe.sources.tables import archive_sources


def prepared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned stars with future-position targets and the train/test flag."""
    cleaned = cleaned_archive(spark, tables_dir)
    return models.train_test_split(models.with_future_positions(cleaned))


def training_part(df: DataFrame) -> DataFrame:
    return df.where(~F.col("test"))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.train_test_split(archive_sources(spark, tables_dir).select("source_id"))


def standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = prepared(spark, tables_dir)
    scaled = models.standard_scale(training_part(df), df)
    return scaled.select("source_id", *[f"{f}_scaled" for f in FEATURES])


def future_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    cleaned = cleaned_archive(spark, tables_dir)
    return models.with_future_positions(cleaned).select("source_id", "ra_future", "dec_future")


def fit_ridge_model(df: DataFrame) -> models.RidgeModel:
    return models.fit_ridge(training_part(df))


def ridge_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = fit_ridge_model(prepared(spark, tables_dir))
    return models.ridge_coefficients(spark, model)


def ridge_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned stars with targets and ridge predictions."""
    df = prepared(spark, tables_dir)
    return models.ridge_predict(df, fit_ridge_model(df))


def ridge_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ridge_scored(spark, tables_dir).select("source_id", "pred_ra_linear", "pred_dec_linear")


def mlp_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trained network's parameters and scalers as a table."""
    model = fit_mlp(training_part(prepared(spark, tables_dir)))
    return mlp_weights_table(spark, model)


def mlp_predict_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = prepared(spark, tables_dir)
    model = fit_mlp(training_part(df))
    return mlp_predict(df, model).select("source_id", "pred_ra_mlp", "pred_dec_mlp")


def model_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of the linear and the neural model on the test stars, per predicted coordinate."""
    df = prepared(spark, tables_dir)
    scored = mlp_predict(models.ridge_predict(df, fit_ridge_model(df)), fit_mlp(training_part(df)))
    return models.evaluation(scored.where("test"))


def zscore_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    cleaned = cleaned_archive(spark, tables_dir)
    return models.zscore_outliers(cleaned, how="all").select("source_id", "outlier")


def zscore_outliers_any(spark: SparkSession, tables_dir: str) -> DataFrame:
    cleaned = cleaned_archive(spark, tables_dir)
    return models.zscore_outliers(cleaned, how="any").select("source_id", "outlier")


TRAIN_TEST_SPLIT_SQL = """
SELECT source_id, md5('42:' || CAST(source_id AS VARCHAR)) < '33333333' AS test
FROM archive_sources"""

FUTURE_POSITIONS_SQL = with_cleaned("""
SELECT source_id, ra + pmra AS ra_future, dec + pmdec AS dec_future FROM cleaned""")

STANDARD_SCALE_SQL = with_cleaned("""
, fit AS (
  SELECT avg(ra) AS m_ra, avg(dec) AS m_dec, avg(pmra) AS m_pmra, avg(pmdec) AS m_pmdec,
         coalesce(nullif(stddev_pop(ra), 0), 1) AS s_ra, coalesce(nullif(stddev_pop(dec), 0), 1) AS s_dec,
         coalesce(nullif(stddev_pop(pmra), 0), 1) AS s_pmra,
         coalesce(nullif(stddev_pop(pmdec), 0), 1) AS s_pmdec
  FROM cleaned
  WHERE md5('42:' || CAST(source_id AS VARCHAR)) >= '33333333'
    AND ra IS NOT NULL AND dec IS NOT NULL AND pmra IS NOT NULL AND pmdec IS NOT NULL
)
SELECT source_id, (ra - m_ra) / s_ra AS ra_scaled, (dec - m_dec) / s_dec AS dec_scaled,
       (pmra - m_pmra) / s_pmra AS pmra_scaled, (pmdec - m_pmdec) / s_pmdec AS pmdec_scaled
FROM cleaned, fit""")


def zscore_sql(combine: str) -> str:
    z = [f"coalesce(abs(({f} - m_{f}) / nullif(s_{f}, 0)) > 3, false)" for f in FEATURES]
    return with_cleaned(f"""
, st AS (
  SELECT avg(ra) AS m_ra, avg(dec) AS m_dec, avg(pmra) AS m_pmra, avg(pmdec) AS m_pmdec,
         stddev_pop(ra) AS s_ra, stddev_pop(dec) AS s_dec, stddev_pop(pmra) AS s_pmra,
         stddev_pop(pmdec) AS s_pmdec
  FROM cleaned
)
SELECT source_id, {f' {combine} '.join(z)} AS outlier FROM cleaned, st""")


ZSCORE_OUTLIERS_SQL = zscore_sql("AND")

ZSCORE_OUTLIERS_ANY_SQL = zscore_sql("OR")
