"""Operators on small hand-built rows, odd rows included, against brute-force Python versions."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starframe.functions.codec import decode_messages
from starframe.operators.clean import clean_catalog
from starframe.operators.components import connected_components
from starframe.operators.dbscan import dbscan, lowest_cluster_within, with_position_labels
from starframe.operators.impute import impute_knn
from starframe.operators.spatial import neighbour_counts, neighbour_pairs
from starframe.schema import MEASURES, STAR_SCHEMA
from starframe.session import stored


def stars(spark, rows):
    """Rows of (source_id, ra, dec) as star rows with the other measures NULL."""
    full = [(k, ra, dec) + (None,) * 7 for k, ra, dec in rows]
    return spark.createDataFrame(full, STAR_SCHEMA)


def brute_dbscan(points, eps=0.1, min_samples=5):
    """Plain DBSCAN over (key, ra, dec): clusters numbered by their smallest core key."""
    valid = [p for p in points if p[1] is not None and p[2] is not None]
    near = {p[0]: [q[0] for q in valid if (p[1] - q[1]) ** 2 + (p[2] - q[2]) ** 2 <= eps * eps]
            for p in valid}
    core = {k for k, ns in near.items() if len(ns) >= min_samples}
    comp = {}
    for k in sorted(core):
        if k in comp:
            continue
        comp[k] = k
        todo = [k]
        while todo:
            a = todo.pop()
            for b in near[a]:
                if b in core and b not in comp:
                    comp[b] = k
                    todo.append(b)
    roots = sorted(set(comp.values()))
    number = {r: i for i, r in enumerate(roots)}
    out = {}
    for p in points:
        k = p[0]
        if k in core:
            out[k] = (number[comp[k]], "core")
        elif k in near and any(n in core for n in near[k]):
            out[k] = (min(number[comp[n]] for n in near[k] if n in core), "border")
        else:
            out[k] = (-1, "noise")
    return out


def labels(df):
    return {r["source_id"]: (r["cluster"], r["role"]) for r in dbscan(df).collect()}


def test_dbscan_five_identical_points_form_one_cluster(spark):
    got = labels(stars(spark, [(i, 10.0, 10.0) for i in range(1, 6)] + [(9, 50.0, 50.0)]))
    assert all(got[i] == (0, "core") for i in range(1, 6))
    assert got[9] == (-1, "noise")


def test_dbscan_four_identical_points_are_noise(spark):
    got = labels(stars(spark, [(i, 10.0, 10.0) for i in range(1, 5)]))
    assert set(got.values()) == {(-1, "noise")}


def test_dbscan_does_not_wrap_at_ra_zero(spark):
    pts = [(1, 359.99, 0.0), (2, 359.99, 0.0), (3, 359.99, 0.0), (4, 0.01, 0.0), (5, 0.01, 0.0), (6, 0.01, 0.0)]
    assert set(labels(stars(spark, pts)).values()) == {(-1, "noise")}


def test_dbscan_chain_is_one_cluster(spark):
    pts = [(i + 1, 20.0 + 0.04 * i, -5.0) for i in range(30)]
    got = labels(stars(spark, pts))
    assert {c for c, _ in got.values()} == {0}


def test_dbscan_long_chain_in_any_key_order_is_one_cluster(spark):
    keys = random.Random(3).sample(range(1, 601), 600)
    got = labels(stars(spark, [(k, 20.0 + 0.04 * i, -5.0) for i, k in enumerate(keys)]))
    assert {c for c, _ in got.values()} == {0}


def test_dbscan_matches_brute_force_in_a_dense_field(spark):
    draw = random.Random(5)
    pts = [(k, draw.gauss(50, 0.3), draw.gauss(10, 0.3)) for k in range(1, 1201)]
    assert labels(stars(spark, pts)) == brute_dbscan(pts)


def test_star_tables_are_joined_without_broadcasts(spark):
    core = spark.createDataFrame([(float(k), 0.0, k) for k in range(9)], "ra double, dec double, cluster long")
    places = core.select("ra", "dec")
    for joined in (lowest_cluster_within(places, core), with_position_labels(places, core.selectExpr("*", "'core' AS role"))):
        assert sorted(r.cluster for r in joined.collect()) == list(range(9))
        assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()


def test_lowest_cluster_within_matches_brute_force(spark):
    """Clusters little more than eps apart, so that many points lie within reach of two."""
    draw = random.Random(11)
    core = [(x + draw.uniform(0, 0.2), y + draw.uniform(0, 0.2), c) for c, (x, y) in enumerate([(0.31, 0), (0, 0), (0, 0.31), (0.31, 0.31)]) for _ in range(60)]
    points = [c[:2] for c in core[::3]] + [(draw.uniform(-0.3, 0.8), draw.uniform(-0.3, 0.8)) for _ in range(500)]
    want = {(x, y): min(near) for x, y in points if (near := [c for a, b, c in core if (a - x) * (a - x) + (b - y) * (b - y) <= 0.1 * 0.1])}
    found = lowest_cluster_within(spark.createDataFrame(points, "ra double, dec double"), spark.createDataFrame(core, "ra double, dec double, cluster long"))
    assert {(r.ra, r.dec): r.cluster for r in found.collect()} == want


def test_components_of_links_in_any_direction(spark):
    links = [(5, 3), (3, 9), (9, 5), (7, 7), (2, 8), (8, 2), (None, 4)]
    found = connected_components(spark.createDataFrame(links, "x long, y long"), "x", "y").collect()
    assert {(r.node, r.component) for r in found} == {(5, 3), (9, 3), (8, 2)}


def test_many_links_are_joined_without_broadcasts(spark, monkeypatch):
    plans = []

    def noted(df, purpose):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df, purpose)

    monkeypatch.setattr("starframe.operators.components.stored", noted)
    n = 100_001
    chains = spark.range(n).select((F.col("id") * 2).alias("x"), (F.col("id") * 2 + 1).alias("y"))
    found = connected_components(chains, "x", "y")
    assert found.where("component = node - 1 and node % 2 = 1").count() == found.count() == n
    assert "SortMergeJoin" in plans[1] and not any("Broadcast" in p for p in plans)


def test_dbscan_matches_brute_force_with_repeats_and_nulls(spark):
    rng = random.Random(7)
    pts = []
    key = 1
    for cx, cy, n in [(10.0, 10.0, 40), (10.35, 10.0, 25), (40.0, -20.0, 12)]:
        for _ in range(n):
            pts.append((key, round(cx + rng.gauss(0, 0.06), 3), round(cy + rng.gauss(0, 0.06), 3)))
            key += 1
    for _ in range(30):  # scattered noise
        pts.append((key, rng.uniform(0, 60), rng.uniform(-30, 30)))
        key += 1
    pts += [(key + i, 10.0, 10.0) for i in range(3)]  # repeated position
    pts += [(key + 10, None, 3.0), (key + 11, 5.0, None)]  # no position
    got = labels(stars(spark, pts))
    assert got == brute_dbscan(pts)


def test_neighbour_counts_match_brute_force(spark):
    rng = random.Random(3)
    # Unrounded positions keep pairs away from the exact radius, where either answer is allowed.
    pts = [(i + 1, rng.uniform(0, 1), rng.uniform(0, 1)) for i in range(150)]
    pts += [(200 + i, pts[0][1], pts[0][2]) for i in range(3)]
    got = {r["source_id"]: (r["neighbours"], r["core"]) for r in neighbour_counts(stars(spark, pts)).collect()}
    for k, ra, dec in pts:
        n = sum(1 for _, r2, d2 in pts if (ra - r2) ** 2 + (dec - d2) ** 2 <= 0.1 * 0.1)
        assert got[k] == (n, n >= 5)


@pytest.mark.parametrize("cell_stars", [1, 4, 64])
def test_neighbour_counts_in_dense_fields(spark, cell_stars):
    """Nested cells give the counts of a direct comparison, at a field's edge and in its sparse surroundings too."""
    draw = np.random.default_rng(11)
    points = np.concatenate([draw.normal(0.4, 0.02, (500, 2)), draw.uniform(-0.3, 1.0, (400, 2)), draw.uniform(0.6, 0.7, (300, 2))])
    points = np.concatenate([points, points[:40]])
    df = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(points)], "source_id long, ra double, dec double")
    got = {r.source_id: r.neighbours for r in neighbour_counts(df, cell_stars=cell_stars).collect()}
    apart = ((points[:, None] - points[None]) ** 2).sum(axis=2)
    assert got == {i: int(n) for i, n in enumerate((apart <= 0.1 * 0.1).sum(axis=1))}


def shuffled_rows(node) -> list[int]:
    """Rows that each shuffle of an executed plan wrote."""
    name, inner = node.getClass().getSimpleName(), []
    if name == "AdaptiveSparkPlanExec":
        inner = [node.finalPhysicalPlan()]
    elif name.endswith("QueryStageExec"):
        inner = [node.plan()]
    inner += [node.children().apply(i) for i in range(node.children().size())]
    own = [node.metrics().apply("shuffleRecordsWritten").value()] if name == "ShuffleExchangeExec" else []
    return own + [n for child in inner for n in shuffled_rows(child)]


def test_neighbour_counts_shuffle_few_rows_a_star(spark):
    """Of two cells alike only one's stars look into the other, not each star into all nine cells around it."""
    points = np.random.default_rng(7).uniform(0, 4, (4000, 2))
    df = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(points)], "source_id long, ra double, dec double")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        counts = neighbour_counts(df)
        got = {r.source_id: r.neighbours for r in counts.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert got == {i: int((((points - p) ** 2).sum(axis=1) <= 0.1 * 0.1).sum()) for i, p in enumerate(points)}
    assert 0 < max(shuffled_rows(counts._jdf.queryExecution().executedPlan())) < 6 * len(points)


def test_neighbour_pairs_match_brute_force(spark):
    points = np.random.default_rng(5).uniform(0, 0.5, (80, 2))
    df = spark.createDataFrame([(i, float(x), float(y), 1) for i, (x, y) in enumerate(points)], "pid long, ra double, dec double, w long")
    apart = ((points[:, None] - points[None]) ** 2).sum(axis=2)
    assert {(r.pid_a, r.pid_b) for r in neighbour_pairs(df).collect()} == {(int(a), int(b)) for a, b in zip(*np.nonzero(apart <= 0.01))}


def test_knn_fill_example(spark):
    df = spark.createDataFrame([(1, 1.0, 10.0), (2, 2.0, 20.0), (3, 3.0, 30.0), (4, 100.0, 99.0),
                                (5, 2.0, None)], "source_id long, a double, b double")
    got = {r["source_id"]: (r["a"], r["b"]) for r in impute_knn(df, ["a", "b"]).collect()}
    assert got[5] == (2.0, 20.0)
    assert got[4] == (100.0, 99.0)


def test_knn_fill_with_no_usable_donor_takes_donor_mean(spark):
    df = spark.createDataFrame([(1, None, 10.0), (2, None, 20.0), (3, None, None)],
                               "source_id long, a double, b double")
    got = {r["source_id"]: (r["a"], r["b"]) for r in impute_knn(df, ["a", "b"]).collect()}
    assert got[3] == (None, 15.0)


def test_cleaning_rules_on_edge_rows(spark):
    rows = [(1, -5.0, 95.0, -2.0, 250.0, -900.0, 2.0, -7.0, -100.0, 60000.0),
            (2, 400.0, -95.0, 0.0, None, None, 25.0, 6.0, 20000.0, -3.0),
            (3, float("nan"), 10.0, float("nan"), 1.0, 1.0, None, 0.5, 5000.0, 100.0)]
    got = {r["source_id"]: r for r in clean_catalog(spark.createDataFrame(rows, STAR_SCHEMA)).collect()}
    assert [got[1][c] for c in MEASURES] == [0.0, 90.0, 2.0, 200.0, -200.0, 3.0, 7.0, 100.0, 50000.0]
    assert [got[2][c] for c in MEASURES] == [360.0, -90.0, 0.0, None, None, 21.0, 5.0, 15000.0, 3.0]
    assert got[3]["ra"] is None and got[3]["parallax"] is None and got[3]["dec"] == 10.0


# Payloads below are made up for the test: damaged and odd topic messages.
ODD_PAYLOADS = [
    ('{"source_id": 7, "ra": 1.5, "dec": NaN, "parallax": 2.0}', 7, 1.5, None),
    ('{"source_id": 5.115808076694554e+16, "ra": 3.0}', 51158080766945540, 3.0, None),
    ('{"source_id": 8, "ra": "1.5"}', 8, None, None),
    ('{"source_id": 9, "ra": 2.0', None, None, None),
    ("", None, None, None),
    (None, None, None, None),
    ('{\n  "source_id": 10,\n  "ra": 4.0\n}', 10, 4.0, None),
    ('{"source_id": 11, "ra": 5.0, "note": "' + "x" * 3000 + '"}', 11, 5.0, None),
    ('{"source_id": 12.5, "ra": 6.0}', None, 6.0, None),
]


def test_decode_odd_payloads(spark):
    df = spark.createDataFrame([(i, p[0]) for i, p in enumerate(ODD_PAYLOADS)], "i int, value string")
    got = {r["i"]: r for r in decode_messages(df, "value", keep=["i"]).collect()}
    assert len(got) == len(ODD_PAYLOADS)
    for i, (_, key, ra, dec) in enumerate(ODD_PAYLOADS):
        assert got[i]["source_id"] == key, i
        assert got[i]["ra"] == ra, i
        assert got[i]["dec"] == dec, i


def test_angular_cone_search_matches_haversine(spark):
    from starframe.operators.spatial import cone_search
    rng = random.Random(11)
    pts = [(i + 1, rng.uniform(0, 360), math.degrees(math.asin(rng.uniform(-1, 1)))) for i in range(2000)]
    ra0, dec0, r = 100.0, 40.0, 15.0
    got = {row["source_id"] for row in cone_search(stars(spark, pts), ra0, dec0, r).collect()}

    def sep(ra, dec):
        p1, p2 = math.radians(dec0), math.radians(dec)
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(ra - ra0) / 2) ** 2
        return math.degrees(2 * math.asin(min(1.0, math.sqrt(h))))
    want = {k for k, ra, dec in pts if sep(ra, dec) <= r}
    assert got == want


@pytest.mark.parametrize("n", [0, 3, 50])
def test_sample_n_is_exact_and_stable(spark, n):
    from starframe.operators.lookups import sample_n
    df = stars(spark, [(i, float(i), 0.0) for i in range(1, 41)])
    a = [r["source_id"] for r in sample_n(df, n).collect()]
    b = [r["source_id"] for r in sample_n(df.repartition(7), n).collect()]
    assert len(a) == min(n, 40) and sorted(a) == sorted(b) and len(set(a)) == len(a)
    assert np.all(np.isin(a, list(range(1, 41))))


@pytest.mark.parametrize("name", MEASURES)
def test_raw_prefilter_keeps_every_row_the_cleaned_range_keeps(spark, name):
    from pyspark.sql import functions as F
    from starframe.functions.cleaning import clean_measure, nan_to_null, raw_range_prefilter
    rng = random.Random(hash(name) % 1000)
    values = [rng.uniform(-1000, 60000) for _ in range(300)] + [rng.uniform(-30, 30) for _ in range(300)]
    values += [0.0, -0.0, 90.0, -90.0, 360.0, 5.0, 15000.0, 50000.0, 200.0, -200.0, float("nan"), None]
    df = spark.createDataFrame([(v,) for v in values], f"{name} double")
    cleaned = clean_measure(name, nan_to_null(F.col(name)))
    bounds = [(None, 10.0), (5.0, None), (-5.0, 3.0), (2.0, 20.0), (100.0, 60000.0), (-100.0, -50.0), (None, None)]
    for lo, hi in bounds:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (cleaned >= F.lit(lo))
        if hi is not None:
            cond = cond & (cleaned <= F.lit(hi))
        missed = df.where(F.coalesce(cond, F.lit(False)) & ~F.coalesce(raw_range_prefilter(name, lo, hi), F.lit(False)))
        assert missed.count() == 0, (name, lo, hi, missed.collect()[:5])


@pytest.mark.parametrize("accuracy", [5, 200, 100_000])
def test_exact_quantiles_match_numpy(spark, accuracy):
    from starframe.operators.quantiles import exact_quantiles, sorted_exact_quantiles
    rng = np.random.default_rng(accuracy)
    a = np.round(rng.normal(0, 10, 3000), 1)  # many repeated values
    b = rng.exponential(5, 3000)
    b[::7] = np.nan
    rows = [(float(x), None if np.isnan(y) else float(y)) for x, y in zip(a, b)] + [(None, None)]
    df = spark.createDataFrame(rows, "a double, b double")
    probs = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]
    for fn in (lambda: exact_quantiles(df, ["a", "b"], probs, accuracy), lambda: sorted_exact_quantiles(df, ["a", "b"], probs)):
        got = {(r["column_name"], r["prob"]): r["value"] for r in fn().collect()}
        for name, col in (("a", a), ("b", b[~np.isnan(b)])):
            for p in probs:
                assert math.isclose(got[(name, p)], float(np.quantile(col, p)), rel_tol=1e-12, abs_tol=1e-12)


def test_cluster_filter_selections(spark):
    from starframe.operators.dashboard import filter_clusters
    labelled = spark.createDataFrame([(1, 0), (2, 1), (3, -1), (4, 2)], "source_id long, cluster long")

    def keys(sel):
        return sorted(r["source_id"] for r in filter_clusters(labelled, sel).collect())
    assert keys(None) == [1, 2, 3, 4]
    assert keys([]) == []
    assert keys([0, 1, -1]) == [1, 2, 3]
    assert keys([7]) == []


def test_each_payload_is_parsed_once(spark):
    df = spark.createDataFrame([(bytearray(b"{}"),)], "value binary")
    plan = decode_messages(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1
