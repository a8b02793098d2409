"""Model preparation, ridge regression and z-score outliers.

Every fit is one global aggregate over the training rows: the ridge model
needs only counts, sums and cross products of the four features and two
targets (a 4x4 system per target, solved on the driver), and scaling and
z-scores need one mean and deviation per feature. Scoring is a column
expression, so it runs inside the scan's generated code.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starframe.functions.derive import future_position, key_digest
from starframe.schema import FEATURES, TARGETS


def split_threshold(test_size: float) -> str:
    """The 8-hex-digit digest prefix below which a key is a test row."""
    return format(int(round(test_size * 2 ** 32)), "08x")


def is_test(key: Column, test_size: float = 0.2, seed: int = 42) -> Column:
    """True when the key's MD5 digest falls below the test share of the digest space."""
    return key_digest(key, seed) < F.lit(split_threshold(test_size))


def train_test_split(df: DataFrame, test_size: float = 0.2, seed: int = 42,
                     key: str = "source_id") -> DataFrame:
    """Add ``test``: a repeatable split that depends only on the key."""
    return df.withColumn("test", is_test(F.col(key), test_size, seed))


def with_future_positions(df: DataFrame, scale: float = 1.0) -> DataFrame:
    ra_f, dec_f = future_position(F.col("ra"), F.col("dec"), F.col("pmra"), F.col("pmdec"), scale)
    return df.withColumns({"ra_future": ra_f, "dec_future": dec_f})


def features_present(names: list[str] | None = None) -> Column:
    cond = F.lit(True)
    for n in names or FEATURES:
        cond = cond & F.col(n).isNotNull()
    return cond


@dataclass(frozen=True)
class Scaler:
    """Feature means and population deviations (a zero deviation stored as 1)."""
    names: tuple
    means: tuple
    stds: tuple


def fit_scaler(train: DataFrame, names: list[str] | None = None) -> Scaler:
    names = list(names or FEATURES)
    rows = train.where(features_present(names))
    r = rows.agg(*[F.avg(n).alias(f"m_{n}") for n in names],
                 *[F.stddev_pop(n).alias(f"s_{n}") for n in names]).first()
    means = tuple(r[f"m_{n}"] for n in names)
    stds = tuple(1.0 if (r[f"s_{n}"] is None or r[f"s_{n}"] == 0) else r[f"s_{n}"] for n in names)
    return Scaler(tuple(names), means, stds)


def scaled_columns(scaler: Scaler, suffix: str = "_scaled") -> dict[str, Column]:
    return {f"{n}{suffix}": (F.col(n) - F.lit(m)) / F.lit(s)
            for n, m, s in zip(scaler.names, scaler.means, scaler.stds)}


def standard_scale(train: DataFrame, df: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Add ``<feature>_scaled`` to ``df`` with statistics fitted on ``train``."""
    return df.withColumns(scaled_columns(fit_scaler(train, names)))


@dataclass(frozen=True)
class RidgeModel:
    """Per target: intercept and one weight per feature."""
    features: tuple
    targets: tuple
    intercepts: tuple
    weights: tuple  # one tuple of weights per target


def fit_ridge(train: DataFrame, features: list[str] | None = None,
              targets: list[str] | None = None, alpha: float = 1.0) -> RidgeModel:
    """Minimise sum (y - b - w.x)^2 + alpha |w|^2 for each target, intercept unpenalised.

    With centred data this is (Sxx + alpha I) w = Sxy and b = mean(y) - w.mean(x);
    the centred sums come from one aggregate of ``covar_pop`` terms.
    """
    features = list(features or FEATURES)
    targets = list(targets or TARGETS)
    rows = train.where(features_present(features + targets))
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(c).alias(f"mean_{c}") for c in features + targets]
    for i, a in enumerate(features):
        for b in features[i:]:
            aggs.append(F.covar_pop(a, b).alias(f"cxx_{a}_{b}"))
        for t in targets:
            aggs.append(F.covar_pop(a, t).alias(f"cxy_{a}_{t}"))
    r = rows.agg(*aggs).first()
    n = r["n"]
    if not n:
        raise ValueError("no complete training rows to fit the ridge model")
    k = len(features)
    sxx = np.zeros((k, k))
    for i, a in enumerate(features):
        for j in range(i, k):
            v = r[f"cxx_{a}_{features[j]}"] * n
            sxx[i, j] = sxx[j, i] = v
    intercepts, weights = [], []
    mx = np.array([r[f"mean_{c}"] for c in features])
    for t in targets:
        sxy = np.array([r[f"cxy_{a}_{t}"] * n for a in features])
        w = np.linalg.solve(sxx + alpha * np.eye(k), sxy)
        intercepts.append(float(r[f"mean_{t}"] - w @ mx))
        weights.append(tuple(float(x) for x in w))
    return RidgeModel(tuple(features), tuple(targets), tuple(intercepts), tuple(weights))


def ridge_coefficients(spark, model: RidgeModel) -> DataFrame:
    """The model as a table: one row per target."""
    rows = [(t, b, *w) for t, b, w in zip(model.targets, model.intercepts, model.weights)]
    cols = ", ".join(f"w_{f} double" for f in model.features)
    return spark.createDataFrame(rows, f"target string, intercept double, {cols}")


def ridge_prediction(model: RidgeModel, target: str) -> Column:
    i = model.targets.index(target)
    out = F.lit(model.intercepts[i])
    for f, w in zip(model.features, model.weights[i]):
        out = out + F.lit(w) * F.col(f)
    return out


def ridge_predict(df: DataFrame, model: RidgeModel,
                  names: tuple = ("pred_ra_linear", "pred_dec_linear")) -> DataFrame:
    """Score every row; NULL when any feature is NULL."""
    return df.withColumns({name: ridge_prediction(model, t) for name, t in zip(names, model.targets)})


def evaluation(scored: DataFrame) -> DataFrame:
    """rmse, mae and r2 per model and target, over rows whose position and motion are all present."""
    known = scored.dropna(subset=["ra", "dec", "pmra", "pmdec"])
    cases = [(model, f"{axis}_future", f"pred_{axis}_{model}") for model in ("linear", "mlp") for axis in ("ra", "dec")]
    aggregates, rows = [], []
    for i, (model, target, predicted) in enumerate(cases):
        error = F.col(predicted) - F.col(target)
        aggregates += [F.avg(error * error).alias(f"mse{i}"), F.avg(F.abs(error)).alias(f"mae{i}"),
                       F.var_pop(target).alias(f"variance{i}")]
        rows.append(F.struct(F.lit(model).alias("model"), F.lit(target).alias("target"), F.col("test_stars"),
                             F.sqrt(f"mse{i}").alias("rmse"), F.col(f"mae{i}").alias("mae"),
                             F.when(F.col(f"variance{i}") > 0, 1 - F.col(f"mse{i}") / F.col(f"variance{i}")).alias("r2")))
    return known.agg(F.count(F.lit(1)).alias("test_stars"), *aggregates).select(F.inline(F.array(*rows)))


def zscore_outliers(df: DataFrame, names: list[str] | None = None, threshold: float = 3.0,
                    how: str = "all") -> DataFrame:
    """Add ``outlier``: |z| > threshold in all (or any) features.

    Means and population deviations are over the rows where each feature is
    present; a NULL value or a zero deviation gives a NULL z, which never
    exceeds the threshold.
    """
    return df.withColumn("outlier", outlier_column(fit_spread(df, names), threshold, how))


def fit_spread(df: DataFrame, names: list[str] | None = None) -> Scaler:
    """Mean and population deviation of each feature over the rows where it is present; None where there are none."""
    names = list(names or FEATURES)
    r = df.agg(*[F.avg(n).alias(f"m_{n}") for n in names],
               *[F.stddev_pop(n).alias(f"s_{n}") for n in names]).first()
    return Scaler(tuple(names), tuple(r[f"m_{n}"] for n in names), tuple(r[f"s_{n}"] for n in names))


def outlier_column(spread: Scaler, threshold: float = 3.0, how: str = "all") -> Column:
    """Whether |z| exceeds the threshold in all (or any) features of ``spread``."""
    flags = []
    for n, m, s in zip(spread.names, spread.means, spread.stds):
        if m is None or s is None or s == 0:
            flags.append(F.lit(False))
            continue
        z = (F.col(n) - F.lit(m)) / F.lit(s)
        flags.append(F.coalesce(F.abs(z) > F.lit(float(threshold)), F.lit(False)))
    out = flags[0]
    for f in flags[1:]:
        out = (out & f) if how == "all" else (out | f)
    return out
