"""Filling missing measures: quartile-chosen colour means, global means and nearest donors.

The fitted statistics are a handful of numbers computed once by a global
aggregate and returned as a small immutable value; applying them is a
``coalesce`` with literals, so the same code fills a batch table and a
stream, and results never depend on where a stream's batches are cut.

Nearest-donor filling compares every incomplete star with a bounded donor
set (``sample_n``). The donors are a fixed-size NumPy matrix shipped with the
task closure; each Arrow batch of incomplete stars is filled with vectorised
distance computations, so the work stays linear in the table.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starframe.operators.lookups import sample_n
from starframe.operators.quantiles import exact_quantiles
from starframe.schema import MEASURES


@dataclass(frozen=True)
class ColourStats:
    """Parallax quartiles and the four colour means that fill a missing bp_rp."""
    q1: float | None
    q2: float | None
    q3: float | None
    means: tuple[float | None, float | None, float | None, float | None]
    mode: str


def fit_colour_stats(df: DataFrame, mode: str = "as_coded") -> ColourStats:
    """Fit the colour statistics on a cleaned table.

    ``as_coded``: the means are over parallax <= Q1, > Q1, > Q2 and > Q3, the
    middle two without an upper bound. ``quartile``: four disjoint groups
    <= Q1, (Q1, Q2], (Q2, Q3], > Q3.
    """
    probs = [0.25, 0.5, 0.75]
    qs = {r["prob"]: r["value"] for r in
          exact_quantiles(df.select("parallax"), ["parallax"], probs).collect()}
    q1, q2, q3 = (qs.get(p) for p in probs)
    if q1 is None:
        return ColourStats(None, None, None, (None, None, None, None), mode)
    p, c = F.col("parallax"), F.col("bp_rp")
    if mode == "as_coded":
        groups = [p <= F.lit(q1), p > F.lit(q1), p > F.lit(q2), p > F.lit(q3)]
    elif mode == "quartile":
        groups = [p <= F.lit(q1), (p > F.lit(q1)) & (p <= F.lit(q2)),
                  (p > F.lit(q2)) & (p <= F.lit(q3)), p > F.lit(q3)]
    else:
        raise ValueError(f"unknown mode {mode!r}")
    row = df.agg(*[F.avg(F.when(g, c)).alias(f"m{i}") for i, g in enumerate(groups)]).first()
    return ColourStats(q1, q2, q3, tuple(row[f"m{i}"] for i in range(4)), mode)


def _lit(v: float | None) -> Column:
    return F.lit(v).cast("double")


def colour_fill(stats: ColourStats, parallax: Column | None = None) -> Column:
    """The mean a star's parallax selects: m1 if <= Q1, m2 if <= Q2, m3 if <= Q3, else m4.

    A NULL parallax takes the last mean. The same ladder serves both modes;
    only the means differ.
    """
    p = parallax if parallax is not None else F.col("parallax")
    m = [_lit(v) for v in stats.means]
    if stats.q1 is None:
        return _lit(None)
    return (F.when(p <= F.lit(stats.q1), m[0]).when(p <= F.lit(stats.q2), m[1])
            .when(p <= F.lit(stats.q3), m[2]).otherwise(m[3]))


def apply_colour_fill(df: DataFrame, stats: ColourStats) -> DataFrame:
    return df.withColumn("bp_rp", F.coalesce(F.col("bp_rp"), colour_fill(stats)))


def impute_bp_rp_by_quartile(df: DataFrame, mode: str = "as_coded") -> DataFrame:
    """Fill a missing bp_rp with the mean its parallax quartile selects."""
    return apply_colour_fill(df, fit_colour_stats(df, mode))


def fit_means(df: DataFrame, names: list[str]) -> dict[str, float | None]:
    """Global means over present values (one aggregate)."""
    row = df.agg(*[F.avg(n).alias(n) for n in names]).first()
    return {n: row[n] for n in names}


def apply_mean_fill(df: DataFrame, means: dict[str, float | None]) -> DataFrame:
    return df.withColumns({n: F.coalesce(F.col(n), _lit(v)) for n, v in means.items()})


def impute_mean(df: DataFrame, names: list[str]) -> DataFrame:
    """Fill missing values of ``names`` with their global means."""
    return apply_mean_fill(df, fit_means(df, names))


@dataclass(frozen=True)
class CatalogFill:
    """Everything the batch fill uses, fitted on the cleaned table."""
    colour: ColourStats
    means: dict


def fit_catalog_fill(cleaned: DataFrame) -> CatalogFill:
    return CatalogFill(fit_colour_stats(cleaned, "as_coded"),
                       fit_means(cleaned, ["teff_gspphot", "distance_gspphot"]))


def apply_catalog_fill(df: DataFrame, fill: CatalogFill) -> DataFrame:
    """Colour by parallax quartile, temperature and distance by their means, in one projection."""
    return df.withColumns({
        "bp_rp": F.coalesce(F.col("bp_rp"), colour_fill(fill.colour)),
        "teff_gspphot": F.coalesce(F.col("teff_gspphot"), _lit(fill.means["teff_gspphot"])),
        "distance_gspphot": F.coalesce(F.col("distance_gspphot"), _lit(fill.means["distance_gspphot"])),
    })


def impute_catalog(cleaned: DataFrame) -> DataFrame:
    """The batch fill; every statistic comes from the table before filling."""
    return apply_catalog_fill(cleaned, fit_catalog_fill(cleaned))


# --- nearest-donor filling -------------------------------------------------


def _knn_fill_batch(x: np.ndarray, donors: np.ndarray, k: int,
                    fallback: np.ndarray, chunk: int = 128) -> np.ndarray:
    """Fill the NaN cells of ``x`` (rows x measures) from ``donors`` (sorted by key).

    Distance to a donor is sqrt(d/m * sum of squared differences) over the m
    measures both rows have (d the number of measures); m = 0 makes the donor
    unusable. Ties in distance go to the earlier donor, i.e. the lower key.
    """
    out = x.copy()
    d = x.shape[1]
    donor_has = ~np.isnan(donors)
    donor_vals = np.where(donor_has, donors, 0.0)
    for start in range(0, x.shape[0], chunk):
        xb = x[start:start + chunk]
        xb_has = ~np.isnan(xb)
        if xb_has.all():
            continue
        xb_vals = np.where(xb_has, xb, 0.0)
        both = xb_has[:, None, :] & donor_has[None, :, :]
        m = both.sum(axis=2)
        diff = np.where(both, xb_vals[:, None, :] - donor_vals[None, :, :], 0.0)
        ss = (diff * diff).sum(axis=2)
        with np.errstate(divide="ignore", invalid="ignore"):
            dist = np.sqrt(np.where(m > 0, d / np.maximum(m, 1) * ss, np.inf))
        dist = np.where(m > 0, dist, np.inf)
        for j in range(d):
            rows = np.nonzero(~xb_has[:, j])[0]
            if rows.size == 0:
                continue
            cand = np.where(donor_has[None, :, j], dist[rows], np.inf)
            order = np.argsort(cand, axis=1, kind="stable")[:, :k]
            picked_d = np.take_along_axis(cand, order, axis=1)
            usable = np.isfinite(picked_d)
            vals = np.where(usable, donors[order, j], 0.0)
            cnt = usable.sum(axis=1)
            with np.errstate(divide="ignore", invalid="ignore"):
                mean = np.where(cnt > 0, vals.sum(axis=1) / np.maximum(cnt, 1), fallback[j])
            out[start + rows, j] = mean
    return out


def impute_knn(df: DataFrame, names: list[str] | None = None, k: int = 3,
               donors: int = 1000, seed: int = 42, key: str = "source_id") -> DataFrame:
    """Fill every missing measure with the mean of its ``k`` nearest donors having it.

    Donors are the ``donors`` stars ``sample_n`` picks; their matrix is a
    proven-small value (``donors`` x measures) collected once. With no usable
    donor, a cell takes the mean over all donors having that measure, and
    stays NULL if none has it. Complete rows pass through untouched.
    """
    names = names or MEASURES
    donor_rows = sample_n(df.select(key, *names), donors, seed, key).orderBy(key).collect()
    donor_mat = np.array([[np.nan if r[n] is None else float(r[n]) for n in names] for r in donor_rows],
                         dtype=float).reshape(len(donor_rows), len(names))
    with np.errstate(invalid="ignore"):
        fallback = np.array([np.nanmean(donor_mat[:, j]) if (~np.isnan(donor_mat[:, j])).any() else np.nan
                             for j in range(len(names))])
    schema = df.select(key, *names).schema

    def fill(batches):
        for pdf in batches:
            x = pdf[names].to_numpy(dtype=float, na_value=np.nan)
            filled = _knn_fill_batch(x, donor_mat, k, fallback) if len(donor_mat) else x
            res = pd.DataFrame(filled, columns=names)
            res.insert(0, key, pdf[key].to_numpy())
            yield res

    any_missing = F.lit(False)
    for n in names:
        any_missing = any_missing | F.col(n).isNull()
    base = df.select(key, *names)
    incomplete = base.where(any_missing).mapInPandas(fill, schema)
    complete = base.where(~any_missing)
    return complete.unionByName(incomplete)
