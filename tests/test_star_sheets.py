"""Dashboard sheets, star scores and the crossmatch against plain computations."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starframe.functions.derive import epoch_seconds
from starframe.operators import dashboard as sheets
from starframe.operators import dbscan
from starframe.operators.spatial import crossmatch
from starframe.plans import dashboard, lookup, profiling, serving
from starframe.plans.catalog import cleaned_archive
from starframe.schema import MEASURES
from starframe.session import stored


@pytest.fixture(scope="module")
def labelled(spark, tables_dir):
    stars = dashboard.labelled_archive(spark, tables_dir).toPandas()
    return stars.assign(longitude=np.where(stars.ra > 180, stars.ra - 360, stars.ra))


def test_map_members_and_filtered_averages(spark, tables_dir, labelled):
    points = labelled[["longitude", "dec", "cluster"]].drop_duplicates()
    got = dashboard.cluster_map(spark, tables_dir).toPandas()
    assert len(got) == len(points) and set(got.fillna(-999.0).itertuples(index=False, name=None)) == set(
        points.fillna(-999.0).itertuples(index=False, name=None))
    assert {r.cluster: r.stars for r in dashboard.cluster_members(spark, tables_dir).collect()} == labelled.cluster.value_counts().to_dict()
    chosen = labelled[labelled.cluster.isin([0, -1])]
    averages = dashboard.kpi_averages_filtered_example(spark, tables_dir).first()
    assert averages.selected == len(chosen)
    for name, measure in sheets.KPI_MEASURES:
        assert averages[name] == pytest.approx(chosen[measure].mean())


def test_tiles_of_all_levels(spark, tables_dir, labelled):
    stars, want = labelled.dropna(subset=["ra", "dec"]), {}
    for zoom in range(11):
        size = 180 / 2 ** zoom
        x = np.minimum((stars.longitude + 180) // size, 2 ** (zoom + 1) - 1).astype(int)
        y = np.minimum((stars.dec + 90) // size, 2 ** zoom - 1).astype(int)
        for (at_x, at_y), clusters in stars.cluster.groupby([x, y]):
            counts = clusters.value_counts()
            want[zoom, at_x, at_y] = (len(clusters), int((counts.index >= 0).sum()), int(counts[counts == counts.max()].index.min()))
    got = dashboard.cluster_map_tiles(spark, tables_dir).collect()
    assert len(got) == len(want) and {(r.zoom, r.x, r.y): (r.stars, r.clusters, r.cluster) for r in got} == want


def test_crossmatch_finds_the_nearest_by_position(spark):
    draw = np.random.default_rng(8)
    stars = np.column_stack([draw.uniform(0, 360, 300), np.degrees(np.arcsin(draw.uniform(-1, 1, 300)))])
    stars = np.concatenate([stars, [[0.0, 10.0], [359.99999, 10.0], [77.0, 90.0], [5.0, 89.99999]]])
    moved = stars + draw.normal(0, 1e-4, stars.shape) * [[1, 1]]
    moved = np.concatenate([np.column_stack([moved[:, 0] % 360, np.clip(moved[:, 1], -90, 90)]), stars[:5]])

    def table(points, first):
        rows = [(first + i, float(ra), float(dec)) for i, (ra, dec) in enumerate(points)] + [(first + 900, None, 1.0)]
        return spark.createDataFrame(rows, "source_id long, ra double, dec double")

    a, b = (np.radians(p) for p in (moved, stars))
    half = (np.sin((a[:, None, 1] - b[None, :, 1]) / 2) ** 2
            + np.cos(a[:, None, 1]) * np.cos(b[None, :, 1]) * np.sin((a[:, None, 0] - b[None, :, 0]) / 2) ** 2)
    apart = np.degrees(2 * np.arcsin(np.sqrt(half)))
    near = apart <= 1 / 3600
    nearest = np.where(near.any(axis=1), apart.argmin(axis=1), -1)
    got = {r.source_id: r for r in crossmatch(table(moved, 5_000), table(stars, 0)).collect()}
    assert len(got) == len(moved) + 1 and (got[5_900].neighbours, got[5_900].match_id, got[5_900].mates) == (0, None, 0)
    for i, match in enumerate(nearest.tolist()):
        row = got[5_000 + i]
        assert (row.neighbours, row.match_id) == (near[i].sum(), None if match < 0 else match)
        assert row.mates == (0 if match < 0 else (nearest == match).sum() - 1)
        assert match < 0 or math.isclose(row.separation_deg, apart[i, match], abs_tol=1e-11)


def test_scores_of_arriving_stars(spark, tables_dir):
    if not tables_dir.endswith("sf0.01"):
        pytest.skip("models are fitted on the sf0.01 tables")
    scores = serving.stream_score(spark, tables_dir).toPandas()
    records = lookup_records(spark, tables_dir)
    assert len(scores) == len(records) and not scores.duplicated(["partition", "offset"]).any()
    rows = records.merge(scores, on=["partition", "offset"])
    known = rows.dropna(subset=["ra", "dec", "pmra", "pmdec"])
    assert known.pred_ra_linear.notna().all() and rows.pred_ra_mlp.notna().sum() == len(known)
    for axis, motion in (("ra", "pmra"), ("dec", "pmdec")):
        target = known[axis] + known[motion]
        assert 1 - ((known[f"pred_{axis}_mlp"] - target) ** 2).sum() / ((target - target.mean()) ** 2).sum() >= 0.98
    # At the place of an archive star a record takes that star's cluster.
    labels = lookup.dbscan_clusters(spark, tables_dir).join(cleaned_archive(spark, tables_dir), "source_id").toPandas()
    labels = labels.dropna(subset=["ra", "dec"]).drop_duplicates(["ra", "dec"])
    same = rows.merge(labels[["ra", "dec", "cluster"]], on=["ra", "dec"])
    assert len(same) > 1_000 and (same.cluster_x == same.cluster_y).all()
    assert (rows[rows.ra.isna()].cluster == -1).all()


def lookup_records(spark, tables_dir) -> pd.DataFrame:
    from starframe.functions.codec import decode_messages
    from starframe.operators.clean import clean_catalog
    from starframe.sources.tables import topic_messages
    return clean_catalog(decode_messages(topic_messages(spark, tables_dir), keep=["partition", "offset"])).drop("source_id").toPandas()


def test_approximate_profiles_are_near_the_exact_ones(spark, tables_dir):
    stars = cleaned_archive(spark, tables_dir).select(*MEASURES).toPandas()
    described = {r[0]: r.asDict() for r in profiling.approx_describe_columns(spark, tables_dir).collect()}
    assert set(described) == {*MEASURES, "ruwe"}
    for name in MEASURES:
        values = np.sort(stars[name].dropna().to_numpy())
        row = described[name]
        assert row["count"] == len(values) and (row["min"], row["max"]) == (values[0], values[-1])
        for quantile, column in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            low, high = (np.quantile(values, min(1, max(0, quantile + d))) for d in (-0.01, 0.01))
            assert low <= row[column] <= high
    assert profiling.approx_quartiles(spark, tables_dir).count() >= len(MEASURES)


def test_unix_seconds_round_down(spark):
    got = spark.sql("SELECT TIMESTAMP '1969-12-31 23:59:58.5 UTC' AS a, TIMESTAMP '2025-01-01 00:00:00.9 UTC' AS b")
    assert tuple(got.select(epoch_seconds(F.col("a")), epoch_seconds(F.col("b"))).first()) == (-2, 1735689600)


@pytest.mark.parametrize("sheet", [
    dashboard.cluster_members,
    dashboard.cluster_summary,
    lookup.dbscan_clusters,
    dashboard.filter_clusters_example,
    dashboard.kpi_averages_filtered_example,
    dashboard.cluster_map_tiles,
])
def test_clusters_reach_the_stars_without_a_broadcast(spark, tables_dir, monkeypatch, sheet):
    """However small the table of labelled places is on disk, it doesn't pass through one process."""
    labels = stored(spark.createDataFrame([(1.0, 2.0, 0, "core")], "ra double, dec double, cluster long, role string"), "labels")
    for module in (dashboard, dbscan):
        monkeypatch.setattr(module, "position_labels", lambda *_: labels)
    plan = sheet(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_lone_stars_are_not_compared_with_clusters(spark, monkeypatch):
    """Only stars with another place in reach can be border; cells are counted once for all that need it."""
    compared, near = [], dbscan._near
    monkeypatch.setattr(dbscan, "_near", lambda few, many, eps: compared.append((few, many)) or near(few, many, eps))
    places = [(10.0 + i / 100, 10.0) for i in range(5)] + [(10.135, 10.0)]
    places += [(30.0 + i, 5.0) for i in range(10)] + [(50.0, 5.0), (50.0, 5.0), (None, 5.0), (10.0, None)]
    stars = spark.createDataFrame([(i, *place) for i, place in enumerate(places)], "source_id long, ra double, dec double")
    got = {r.source_id: (r.cluster, r.role) for r in dbscan.dbscan(stars).collect()}
    want = dict.fromkeys(range(5), (0, "core")) | {5: (0, "border")} | dict.fromkeys(range(6, len(places)), (-1, "noise"))
    assert got == want
    assert "Join" not in compared[0][1]._jdf.queryExecution().optimizedPlan().toString()
    assert [r.ra for r in compared[1][0].collect()] == [10.135]
