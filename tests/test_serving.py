"""Laws of the stream, serving and model jobs: stream equals batch, round trips, held-out accuracy."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from starframe.operators.dashboard import velocity_by_movement_pattern
from starframe.operators.impute import apply_catalog_fill, fit_catalog_fill
from starframe.operators.mlp import fit_mlp
from starframe.operators.spatial import cone_search, in_dec_range
from starframe.plans import modelling, serving
from starframe.plans.catalog import cleaned_archive
from starframe.schema import MEASURES, PREDICTION_SCHEMA
from starframe.session import new_work_dir
from starframe.sources import sinks
from starframe.streaming.topic import TOPIC_SCHEMA, decode_and_clean, running_kpi_averages

COLUMNS = ["source_id", *MEASURES]


@pytest.fixture(scope="module")
def sf(tables_dir):
    if not tables_dir.endswith("sf0.01"):
        pytest.skip("stream laws run on the sf0.01 tables")
    return tables_dir


def batch_cleaned(spark, tables_dir):
    records = spark.read.schema(TOPIC_SCHEMA).parquet(serving.topic_source(tables_dir))
    return decode_and_clean(records)


def test_stream_clean_equals_batch(spark, sf):
    got = serving.stream_clean(spark, sf).select(*COLUMNS).toPandas()
    want = batch_cleaned(spark, sf).select(*COLUMNS).toPandas()
    assert_same_rows(got, want, rtol=0, atol=0)


def test_fan_out_sinks_each_hold_every_record_once(spark, sf):
    both = serving.stream_fan_out(spark, sf)
    want = batch_cleaned(spark, sf).select(*COLUMNS).toPandas()
    for sink in ("parquet", "csv"):
        got = both.where(F.col("sink") == sink).select(*COLUMNS).toPandas()
        assert_same_rows(got, want, rtol=1e-15, atol=0)


def test_running_kpis_equal_batch(spark, sf):
    got = serving.stream_kpi_averages(spark, sf).toPandas()
    want = running_kpi_averages(batch_cleaned(spark, sf)).toPandas()
    assert_same_rows(got, want, rtol=1e-9)


def test_running_velocity_equals_batch(spark, sf):
    got = serving.stream_velocity_by_pattern(spark, sf).toPandas()
    want = velocity_by_movement_pattern(batch_cleaned(spark, sf)).toPandas()
    assert_same_rows(got, want, rtol=1e-9)


def test_stream_impute_equals_batch_fill(spark, sf):
    got = serving.stream_impute(spark, sf).select(*COLUMNS).toPandas()
    fill = fit_catalog_fill(cleaned_archive(spark, sf))
    want = apply_catalog_fill(batch_cleaned(spark, sf), fill).select(*COLUMNS).toPandas()
    assert_same_rows(got, want, rtol=1e-12)


def test_prediction_csv_round_trip(spark, sf):
    work = new_work_dir(spark, "csv-test")
    table = serving.prediction_table(spark, sf).checkpoint(eager=True)
    path = sinks.predictions_csv_export(table, f"{work}/predictions")
    assert path.endswith(".csv")
    local = path.replace("file:", "", 1)
    with open(local, encoding="utf-8") as fh:
        header = fh.readline().strip().split(",")
    assert header == [c for c in table.columns if c != "source_id"]
    got = sinks.predictions_csv_scan(spark, path).toPandas()
    want = table.drop("source_id").toPandas()
    assert_same_rows(got, want, rtol=0, atol=0)


def test_models_are_fitted_without_the_cluster_join(spark, monkeypatch):
    """Cluster labels join the table once, after all fits; odd rows keep their labels."""
    rng, fitted = np.random.default_rng(2), []
    rows = [(i, float(a), float(d), float(m), float(n)) for i, (a, d, m, n) in enumerate(rng.uniform(0, 60, (80, 4)))]
    rows += [(100 + i % 3, 70.0 + i / 1000, 5.0, 1.0, 2.0) for i in range(6)]  # repeated keys, a little apart
    rows += [(200, 70.0, None, 1.0, 2.0), (201, 70.0, 5.0, None, 2.0), (None, 70.0, 5.0, 1.0, 2.0)]
    stars = spark.createDataFrame(rows, "source_id long, ra double, dec double, pmra double, pmdec double")
    others = [c for c in PREDICTION_SCHEMA.fields if c.name in (*MEASURES, "processed_at", "longitude", "latitude")]
    stars = stars.withColumns({c.name: F.lit(None).cast(c.dataType) for c in others if c.name not in stars.columns})
    for module, fit in ((serving.models, "fit_ridge"), (serving, "fit_mlp"), (serving.models, "fit_spread")):
        monkeypatch.setattr(module, fit, lambda df, *a, _fit=getattr(module, fit), **k: fitted.append(df) or _fit(df, *a, **k))
    got = serving.predictions(stars).collect()
    assert len(fitted) == 3
    assert not any("Join" in df._jdf.queryExecution().optimizedPlan().toString() for df in fitted)
    assert sorted((r.source_id, r.cluster) for r in got if r.source_id >= 100) == [
        (100, 0), (100, 0), (101, 0), (101, 0), (102, 0), (102, 0), (200, -1), (201, 0)]
    assert len(got) == len(rows) - 1 and all((r.pred_ra_mlp is None) == (r.source_id in (200, 201)) for r in got)


def test_training_does_not_depend_on_row_order(spark):
    """Rows that share a key train in the same order, whatever order they come in."""
    draw = np.random.default_rng(4).uniform(0, 60, (60, 4)).tolist()
    rows = [(i % 20, *v, v[0] + v[2], v[1] + v[3]) for i, v in enumerate(draw)]
    names = "source_id long, ra double, dec double, pmra double, pmdec double, ra_future double, dec_future double"
    first, second = (fit_mlp(spark.createDataFrame(r, names).coalesce(1), max_rounds=3, batch_size=2) for r in (rows, rows[::-1]))
    assert np.allclose(first.w1, second.w1, rtol=0, atol=1e-9) and np.allclose(first.w2, second.w2, rtol=0, atol=1e-9)


def test_network_held_out_accuracy(spark, sf):
    df = modelling.prepared(spark, sf)
    scored = modelling.mlp_predict_job(spark, sf)
    test = (df.where("test AND ra IS NOT NULL AND dec IS NOT NULL AND pmra IS NOT NULL AND pmdec IS NOT NULL")
            .join(scored, "source_id").toPandas())
    for target, pred in (("ra_future", "pred_ra_mlp"), ("dec_future", "pred_dec_mlp")):
        y, p = test[target].to_numpy(), test[pred].to_numpy()
        r2 = 1 - ((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum()
        assert r2 >= 0.98, (target, r2)


def test_sky_layout_prunes_bands(spark, sf):
    stored = serving.sky_cell_layout(spark, sf)
    want = cleaned_archive(spark, sf).select(*COLUMNS).toPandas()
    assert_same_rows(stored.select(*COLUMNS).toPandas(), want, rtol=0, atol=0)
    for rows in (in_dec_range(stored, 10.2, 12.5), cone_search(stored, 40.0, 11.0, 0.5)):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "dec_band" in plan.split("PartitionFilters: [")[1].split("]")[0]
    found = in_dec_range(stored, 10.2, 12.5).count()
    assert found == want.dec.between(10.2, 12.5).sum()


def complete_keys(spark, tables_dir):
    from starframe.operators.lookups import complete_rows
    from starframe.sources.tables import archive_sources
    return {r["source_id"] for r in complete_rows(archive_sources(spark, tables_dir)).select("source_id").collect()}


def test_append_new_twice_changes_nothing(spark):
    rows = [(1, 10.0, 1.0), (2, 20.0, 2.0)]
    work = new_work_dir(spark, "append-test")
    base = spark.createDataFrame([(k, ra, dec) + (None,) * 7 for k, ra, dec in rows],
                                 "source_id long, " + ", ".join(f"{c} double" for c in MEASURES))
    stamped = base.withColumn("processed_at", F.current_timestamp())
    sinks.with_location(stamped).write.parquet(f"{work}/catalog")
    new = stamped.unionByName(stamped.withColumn("source_id", F.lit(3).cast("long"))) \
        .unionByName(stamped.withColumn("source_id", F.lit(None).cast("long")))
    first = sinks.catalog_append_new(spark, f"{work}/catalog", new).count()
    second = sinks.catalog_append_new(spark, f"{work}/catalog", new).count()
    assert first == second == 3


def test_knn_fill_matches_brute_force(spark, tables_dir):
    """Every filled cell equals the mean of its three nearest donors, computed directly."""
    from starframe.plans.imputation import impute_knn
    from starframe.operators.lookups import sample_n
    cleaned = cleaned_archive(spark, tables_dir).select(*COLUMNS)
    donors = sample_n(cleaned, 1000).orderBy("source_id").toPandas()
    d = donors[MEASURES].to_numpy(dtype=float)
    raw = cleaned.toPandas().set_index("source_id")
    got = impute_knn(spark, tables_dir).toPandas().set_index("source_id")
    assert len(got) == len(raw)
    rng = np.random.default_rng(0)
    incomplete = raw.index[raw[MEASURES].isna().any(axis=1)].to_numpy()
    for key in rng.choice(incomplete, size=min(150, len(incomplete)), replace=False):
        x = raw.loc[key, MEASURES].to_numpy(dtype=float)
        both = ~np.isnan(x)[None, :] & ~np.isnan(d)
        m = both.sum(axis=1)
        ss = np.where(both, (x[None, :] - np.nan_to_num(d)) ** 2, 0.0).sum(axis=1)
        dist = np.where(m > 0, np.sqrt(len(MEASURES) / np.maximum(m, 1) * ss), np.inf)
        for j, name in enumerate(MEASURES):
            if not np.isnan(x[j]):
                assert got.loc[key, name] == x[j]
                continue
            cand = np.where(~np.isnan(d[:, j]) & np.isfinite(dist), dist, np.inf)
            order = np.argsort(cand, kind="stable")[:3]
            order = order[np.isfinite(cand[order])]
            if len(order):
                want = d[order, j].mean()
            elif (~np.isnan(d[:, j])).any():
                want = np.nanmean(d[:, j])
            else:
                want = None
            if want is None:
                assert np.isnan(got.loc[key, name]) or got.loc[key, name] is None
            else:
                assert np.isclose(got.loc[key, name], want, rtol=1e-12), (key, name)


def test_dbscan_matches_brute_force_on_stored_tables(spark, tables_dir):
    """Clusters and roles over the whole cleaned archive equal a direct DBSCAN in NumPy."""
    from starframe.plans.lookup import dbscan_clusters
    stars = cleaned_archive(spark, tables_dir).select("source_id", "ra", "dec").toPandas()
    got = dbscan_clusters(spark, tables_dir).toPandas().set_index("source_id")
    assert len(got) == len(stars)
    pos = stars.dropna(subset=["ra", "dec"]).sort_values("source_id")
    keys = pos["source_id"].to_numpy()
    xy = pos[["ra", "dec"]].to_numpy(dtype=float)
    near = []
    for start in range(0, len(xy), 500):
        block = xy[start:start + 500]
        d2 = ((block[:, None, :] - xy[None, :, :]) ** 2).sum(axis=2)
        near += [np.nonzero(row <= 0.1 * 0.1)[0] for row in d2]
    core = np.array([len(n) >= 5 for n in near])
    comp = -np.ones(len(xy), dtype=int)
    for i in np.nonzero(core)[0]:  # ascending key order, so each component starts at its smallest key
        if comp[i] >= 0:
            continue
        comp[i] = i
        todo = [i]
        while todo:
            a = todo.pop()
            for b in near[a]:
                if core[b] and comp[b] < 0:
                    comp[b] = i
                    todo.append(b)
    number = {r: n for n, r in enumerate(sorted(set(comp[core])))}
    for i, k in enumerate(keys):
        if core[i]:
            want = (number[comp[i]], "core")
        else:
            hits = [number[comp[j]] for j in near[i] if core[j]]
            want = (min(hits), "border") if hits else (-1, "noise")
        assert (got.loc[k, "cluster"], got.loc[k, "role"]) == want, k
    missing = set(stars["source_id"]) - set(keys)
    assert all(got.loc[k, "role"] == "noise" and got.loc[k, "cluster"] == -1 for k in missing)
