"""Small hand-computed rows for profiles, summaries, restored keys, cone batches, model errors and stream sinks."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from starframe.operators import models
from starframe.operators.dashboard import cluster_summary, error_scatter
from starframe.operators.profile import describe_columns, numeric_columns
from starframe.operators.quantiles import exact_quantiles
from starframe.operators.spatial import cone_cells, cone_search, cone_search_batch
from starframe.plans import imputation


def test_numeric_columns_follow_the_types(spark):
    df = spark.sql("SELECT 1 AS a, 'x' AS b, 1.5D AS c, CAST(2 AS DECIMAL(5,1)) AS d, true AS e, array(1) AS f, X'00' AS g")
    assert numeric_columns(df) == ["a", "c", "d"]
    rows = {r.column_name: r for r in describe_columns(df, ["a", "c", "d"]).collect()}
    assert (rows["d"]["min"], rows["c"].p50, rows["a"]["count"]) == (2.0, 1.5, 1)


def test_quantiles_of_a_column_with_one_frequent_value(spark):
    values = [21.0] * 5_000 + [float(v) for v in range(3_000)]
    df = spark.createDataFrame([(v,) for v in values], "m double")
    probs = [0.0, 0.2, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = {r.prob: r.value for r in exact_quantiles(df, ["m"], probs).collect()}
    assert [got[p] for p in probs] == pytest.approx(np.quantile(values, probs).tolist())


def test_cluster_summary(spark):
    rows = [(0, "core", 1.0, 2.0), (0, "border", 3.0, None), (-1, "noise", 9.0, 9.0), (1, "core", 5.0, None)]
    columns = "cluster long, role string, ra double, pmra double"
    df = spark.createDataFrame(rows, columns).select("*", *(F.lit(None).cast("double").alias(c) for c in (
        "dec", "pmdec", "parallax", "distance_gspphot", "phot_g_mean_mag", "teff_gspphot", "bp_rp")))
    got = {r.cluster: r for r in cluster_summary(df).collect()}
    assert set(got) == {0, 1}
    assert (got[0].stars, got[0].core_stars, got[0].avg_ra, got[0].avg_pmra, got[0].std_pmra) == (2, 1, 2.0, 2.0, 0.0)
    assert got[1].avg_pmra is None and got[1].std_pmra is None


def test_cone_batch_equals_single_cones(spark):
    draw = np.random.default_rng(4)
    stars = [(i, float(ra), float(dec)) for i, (ra, dec) in enumerate(zip(draw.uniform(0, 360, 3000), np.degrees(np.arcsin(draw.uniform(-1, 1, 3000)))))]
    df = spark.createDataFrame([*stars, (9999, None, 1.0)], "source_id long, ra double, dec double")
    cones = [(1, -48.0, 10.0, 9.0), (2, 0.5, 0.0, 6.0), (3, 100.0, 88.0, 7.0), (4, 5.0, -90.0, 12.0), (5, 1.0, 1.0, -1.0),
             (6, None, 1.0, 5.0), (7, 1.0, 1.0, math.nan), (8, 200.0, 30.0, 100.0), (9, 100.0, 89.9999, 0.01), (10, stars[5][1], stars[5][2], 0.0), (11, 359.99, 20.0, 8.0)]
    asked = spark.createDataFrame(cones, "request_id long, ra double, dec double, radius_deg double")
    got = {(r.request_id, r.source_id) for r in cone_search_batch(df, asked).collect()}
    want = {(i, r.source_id) for i, ra, dec, radius in cones if ra is not None and radius >= 0
            for r in cone_search(df, ra, dec, radius).collect()}
    assert got == want and {1, 2, 3, 4, 8, 10, 11} == {i for i, _ in got}


def test_cones_touch_few_cells_of_their_own_size(spark):
    cones = [(r, ra, dec) for r in (0.0003, 0.01, 1.0, 30.0, 170.0) for ra, dec in ((10.0, 0.0), (359.9, 60.0), (5.0, 89.0), (0.0, -90.0))]
    df = spark.createDataFrame(cones, "radius double, ra0 double, dec0 double")
    cells = cone_cells(df).groupBy("radius", "ra0", "dec0").count().collect()
    assert len(cells) == len(cones) and max(r["count"] for r in cells) <= 40


def test_errors_of_predictions(spark):
    rows = [(1.0, 1.0, 1.0, 1.0, 10.0, 5.0, 11.0, 5.0, 10.0, 5.0), (1.0, 1.0, 1.0, 1.0, 12.0, 5.0, 12.0, 6.0, 12.0, 5.0),
            (None, 1.0, 1.0, 1.0, 99.0, 9.0, 0.0, 0.0, 0.0, 0.0)]
    names = ["ra", "dec", "pmra", "pmdec", "ra_future", "dec_future", "pred_ra_linear", "pred_dec_linear", "pred_ra_mlp", "pred_dec_mlp"]
    df = spark.createDataFrame(rows, ", ".join(f"{n} double" for n in names))
    got = {(r.model, r.target): r for r in models.evaluation(df).collect()}
    linear = got["linear", "ra_future"]
    assert (linear.test_stars, linear.mae, linear.rmse, linear.r2) == (2, 0.5, pytest.approx(math.sqrt(0.5)), 0.5)
    assert got["linear", "dec_future"].r2 is None and got["mlp", "ra_future"].r2 == 1.0


def test_ridge_matches_its_closed_form(spark):
    features = np.random.default_rng(6).normal(size=(200, 4))
    stars = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(features)],
                                  "source_id long, ra double, dec double, pmra double, pmdec double")
    stars = models.with_future_positions(stars)
    model = models.fit_ridge(stars)
    scored = models.ridge_predict(stars, model).toPandas()
    z = features - features.mean(axis=0)
    for target, predicted in (("ra_future", "pred_ra_linear"), ("dec_future", "pred_dec_linear")):
        y = scored.sort_values("source_id")[target].to_numpy()
        weights = np.linalg.solve(z.T @ z + np.eye(4), z.T @ (y - y.mean()))
        assert np.allclose(scored.sort_values("source_id")[predicted], z @ weights + y.mean(), atol=1e-6)


@pytest.fixture
def sf(tables_dir):
    return tables_dir


def test_report_of_missing_values(spark, sf):
    filled, report = imputation.impute_catalog_with_report(spark, sf)
    missing = {(r.stage, r.column_name): r[2] if isinstance(r[2], int) else r[1] for r in report.collect()}
    assert missing["after", "bp_rp"] == 0 < missing["before", "bp_rp"]


def test_error_pairs_within_the_tolerance_are_one(spark):
    def errors(*pairs):
        """Predictions whose errors are the given pairs."""
        df = spark.createDataFrame([(0.0, 0.0, -a if a is not None else None, -b) for a, b in pairs],
                                   "ra double, dec double, pred_ra_linear double, pred_dec_linear double")
        return sorted(map(tuple, error_scatter(df).collect()))

    assert errors((1.0, 2.0), (1.0, 2.0), (None, 2.0)) == [(1.0, 2.0)]
    assert errors((1.0, 2.0), (1.0 + 9e-7, 2.0 - 9e-7), (1.0 + 1e-3, 2.0)) in ([(1.0, 2.0), (1.001, 2.0)],)
    # On both sides of a cell's border, and in a chain.
    assert len(errors((-1e-9, 5.0), (1e-9, 5.0))) == 1 and len(errors(*((i * 9e-7, 0.0) for i in range(9)))) == 1
    assert len(errors(*((i * 1e-5, 0.0) for i in range(9)))) == 9
