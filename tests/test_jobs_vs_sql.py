"""Every job that has a DuckDB statement beside it returns the same rows as that statement."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck_for
from starframe.plans import catalog, dashboard, imputation, lookup, modelling, profiling
from starframe.plans.catalog import cleaned_archive
from starframe.sources.tables import lookup_requests

CASES = {
    "kpi_averages": (dashboard.kpi_averages, dashboard.KPI_AVERAGES_SQL),
    "velocity_by_movement_pattern": (dashboard.velocity_by_movement_pattern,
                                     dashboard.VELOCITY_BY_MOVEMENT_PATTERN_SQL),
    "distance_vs_parallax": (dashboard.distance_vs_parallax, dashboard.DISTANCE_VS_PARALLAX_SQL),
    "temperature_magnitude_density": (dashboard.temperature_magnitude_density,
                                      dashboard.TEMPERATURE_MAGNITUDE_DENSITY_SQL),
    "spectral_type_counts": (dashboard.spectral_type_counts, dashboard.SPECTRAL_TYPE_COUNTS_SQL),
    "colour_histogram": (dashboard.colour_histogram, dashboard.COLOUR_HISTOGRAM_SQL),
    "dec_histogram": (dashboard.dec_histogram, dashboard.DEC_HISTOGRAM_SQL),
    "longitude_histogram": (dashboard.longitude_histogram, dashboard.LONGITUDE_HISTOGRAM_SQL),
    "impute_bp_rp_by_quartile": (imputation.impute_bp_rp_by_quartile,
                                 imputation.IMPUTE_BP_RP_BY_QUARTILE_SQL),
    "impute_bp_rp_by_disjoint_quartile": (imputation.impute_bp_rp_by_disjoint_quartile,
                                          imputation.IMPUTE_BP_RP_BY_DISJOINT_QUARTILE_SQL),
    "impute_teff_mean": (imputation.impute_teff_mean, imputation.IMPUTE_TEFF_MEAN_SQL),
    "impute_distance_mean": (imputation.impute_distance_mean, imputation.IMPUTE_DISTANCE_MEAN_SQL),
    "impute_catalog": (imputation.impute_catalog, imputation.IMPUTE_CATALOG_SQL),
    "null_count": (profiling.null_count, imputation.NULL_COUNT_SQL),
    "keyset_page": (lookup.keyset_page, lookup.KEYSET_PAGE_SQL),
    "clean_catalog": (catalog.clean_catalog_job, catalog.CLEAN_CATALOG_SQL),
    "clean_catalog_strict": (catalog.clean_catalog_strict_job, catalog.CLEAN_CATALOG_STRICT_SQL),
    "cleaning_audit": (catalog.cleaning_audit_job, catalog.CLEANING_AUDIT_SQL),
    "stars_by_magnitude": (lookup.stars_by_magnitude, lookup.STARS_BY_MAGNITUDE_SQL),
    "stars_by_temperature": (lookup.stars_by_temperature, lookup.STARS_BY_TEMPERATURE_SQL),
    "stars_by_distance": (lookup.stars_by_distance, lookup.STARS_BY_DISTANCE_SQL),
    "stars_high_proper_motion": (lookup.stars_high_proper_motion, lookup.STARS_HIGH_PROPER_MOTION_SQL),
    "stars_bright_nearby": (lookup.stars_bright_nearby, lookup.STARS_BRIGHT_NEARBY_SQL),
    "cone_search": (lookup.cone_search, lookup.CONE_SEARCH_SQL),
    "neighbour_counts": (lookup.neighbour_counts, lookup.NEIGHBOUR_COUNTS_SQL),
    "lookup_batch": (lookup.lookup_batch, lookup.LOOKUP_BATCH_SQL),
    "train_test_split": (modelling.train_test_split, modelling.TRAIN_TEST_SPLIT_SQL),
    "future_positions": (modelling.future_positions, modelling.FUTURE_POSITIONS_SQL),
    "standard_scale": (modelling.standard_scale, modelling.STANDARD_SCALE_SQL),
    "zscore_outliers": (modelling.zscore_outliers, modelling.ZSCORE_OUTLIERS_SQL),
    "zscore_outliers_any": (modelling.zscore_outliers_any, modelling.ZSCORE_OUTLIERS_ANY_SQL),
    "null_percent": (profiling.null_percent, profiling.NULL_PERCENT_SQL),
    "null_mask": (profiling.null_mask, profiling.NULL_MASK_SQL),
    "column_ranges": (profiling.column_ranges, profiling.COLUMN_RANGES_SQL),
    "describe_columns": (profiling.describe_columns, profiling.DESCRIBE_COLUMNS_SQL),
    "quartiles": (profiling.quartiles, profiling.QUARTILES_SQL),
    "box_stats": (profiling.box_stats, profiling.BOX_STATS_SQL),
    "correlation_matrix": (profiling.correlation_matrix, profiling.CORRELATION_MATRIX_SQL),
    "mean_distance_by_parallax_quartile": (profiling.mean_distance_by_parallax_quartile,
                                           profiling.MEAN_DISTANCE_BY_PARALLAX_QUARTILE_SQL),
    "sample_n": (profiling.sample_n, profiling.SAMPLE_N_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_statement(spark, tables_dir, name):
    job, sql = CASES[name]
    got = job(spark, tables_dir).toPandas()
    want = duck_for(tables_dir).execute(sql).df()
    assert_same_rows(got, want, rtol=1e-6, atol=1e-6)


def test_lookup_batch_in_blocks_matches_statement(spark, tables_dir, monkeypatch):
    """A large request batch is answered block by block, with the same rows."""
    monkeypatch.setattr(lookup, "REQUESTS_PER_SCAN", 60)
    got = lookup.lookup_batch(spark, tables_dir).toPandas()
    want = duck_for(tables_dir).execute(lookup.LOOKUP_BATCH_SQL).df()
    assert_same_rows(got, want)


def test_lookup_batch_in_key_slices(spark, tables_dir, monkeypatch):
    """Requests leave as soon as they have their rows, and those for many rows are answered like the others."""
    requests, stars = lookup_requests(spark, tables_dir), cleaned_archive(spark, tables_dir)
    requests = requests.withColumn("max_rows", F.when(F.col("request_id") % 50 == 0, 1_500).otherwise(F.col("max_rows")))
    waiting, answer = [], lookup.answered_in_slice
    monkeypatch.setattr(lookup, "answered_in_slice", lambda asked, part: waiting.append(asked.count()) or answer(asked, part))
    got = lookup.lookup_batch_from(requests, stars, first_slice=stars.count() // 100).toPandas()
    con = duck_for(tables_dir)
    con.execute("CREATE TABLE r AS SELECT * REPLACE (CASE WHEN request_id % 50 = 0 THEN 1500 ELSE max_rows END AS max_rows) FROM lookup_requests")
    con.execute("CREATE OR REPLACE VIEW lookup_requests AS SELECT * FROM r")
    assert_same_rows(got, con.execute(lookup.LOOKUP_BATCH_SQL).df())
    assert len(waiting) == 3 and waiting[2] < waiting[1] < waiting[0]


def test_lookup_batch_drops_matches_before_the_shuffle(spark, tables_dir):
    plan = lookup.lookup_batch(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Partial" in plan[plan.index("WindowGroupLimit"):] and "NestedLoop" not in plan
    assert plan.count("archive_sources.parquet") == 1
