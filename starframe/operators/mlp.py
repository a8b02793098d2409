"""A two-output neural regressor (4 -> hidden -> 2, ReLU) trained data-parallel on Spark.

Training is federated averaging: the training rows are stored in a random
order, in partitions of a bounded number of rows; in each round every
partition starts from the current weights (a few hundred numbers shipped in
the task closure) and trains on its Arrow batches as they arrive: some local
epochs of mini-batch Adam on squared loss with L2 regularisation per batch, so
a task never holds more than one batch. The weights are averaged by row count
in a distributed sum; the driver receives one number per weight. Each
partition also scores the incoming weights on its held-out rows, so the same
job yields the validation loss for early stopping: training stops when
validation R^2 has not improved by ``tol`` for ``patience`` rounds and the
best weights are kept.

Features are standardised with the training scaler and targets are
standardised internally; the fitted model carries both, so scoring applies
the same scaling. Scoring is a vectorised Arrow-batch UDF: two matrix
products per batch of rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starframe.functions.derive import key_digest
from starframe.operators.models import Scaler, features_present, fit_scaler, split_threshold
from starframe.schema import FEATURES, TARGETS
from starframe.session import stored

#: Rows that one task trains on in a round.
ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class MLPModel:
    scaler: Scaler
    target_means: tuple
    target_stds: tuple
    w1: np.ndarray  # inputs x hidden
    b1: np.ndarray
    w2: np.ndarray  # hidden x outputs
    b2: np.ndarray
    rounds: int
    validation_r2: float


def _init_weights(n_in: int, hidden: int, n_out: int, seed: int):
    rng = np.random.default_rng(seed)
    lim1 = np.sqrt(6.0 / (n_in + hidden))
    lim2 = np.sqrt(6.0 / (hidden + n_out))
    return [rng.uniform(-lim1, lim1, (n_in, hidden)), rng.uniform(-lim1, lim1, hidden),
            rng.uniform(-lim2, lim2, (hidden, n_out)), rng.uniform(-lim2, lim2, n_out)]


def _flatten(params) -> np.ndarray:
    return np.concatenate([p.ravel() for p in params])


def _unflatten(flat: np.ndarray, n_in: int, hidden: int, n_out: int):
    i = 0
    out = []
    for shape in [(n_in, hidden), (hidden,), (hidden, n_out), (n_out,)]:
        size = int(np.prod(shape))
        out.append(flat[i:i + size].reshape(shape))
        i += size
    return out


def _forward(params, x):
    w1, b1, w2, b2 = params
    h = np.maximum(0.0, x @ w1 + b1)
    return h, h @ w2 + b2


class _Adam:
    """Mini-batch Adam on 0.5 * mean squared error + 0.5 * l2 * |W|^2 / n_batch, over rows that arrive in parts."""

    def __init__(self, params, lr: float, l2: float, rng):
        self.params = [p.copy() for p in params]
        self.mean = [np.zeros_like(p) for p in params]
        self.square = [np.zeros_like(p) for p in params]
        self.steps, self.lr, self.l2, self.rng = 0, lr, l2, rng

    def train(self, x, y, epochs: int, batch: int) -> None:
        for _ in range(epochs):
            order = self.rng.permutation(len(x))
            for s in range(0, len(x), batch):
                self._step(x[order[s:s + batch]], y[order[s:s + batch]])

    def _step(self, x, y) -> None:
        k = len(x)
        h, out = _forward(self.params, x)
        d_out = (out - y) / k
        d_h = (d_out @ self.params[2].T) * (h > 0)
        slopes = (x.T @ d_h + self.l2 * self.params[0] / k, d_h.sum(axis=0),
                  h.T @ d_out + self.l2 * self.params[2] / k, d_out.sum(axis=0))
        self.steps += 1
        for i, g in enumerate(slopes):
            self.mean[i] = 0.9 * self.mean[i] + 0.1 * g
            self.square[i] = 0.999 * self.square[i] + 0.001 * g * g
            mean, square = self.mean[i] / (1 - 0.9 ** self.steps), self.square[i] / (1 - 0.999 ** self.steps)
            self.params[i] = self.params[i] - self.lr * mean / (np.sqrt(square) + 1e-8)


def fit_mlp(train: DataFrame, features: list[str] | None = None, targets: list[str] | None = None,
            hidden: int = 100, seed: int = 42, validation_fraction: float = 0.1,
            max_rounds: int = 40, local_epochs: int = 4, batch_size: int = 200,
            learning_rate: float = 1e-3, l2: float = 1e-4, tol: float = 1e-4,
            patience: int = 4, key: str = "source_id") -> MLPModel:
    """Train on the training rows with every feature and target present."""
    features = list(features or FEATURES)
    targets = list(targets or TARGETS)
    rows = train.where(features_present(features + targets))
    scaler = fit_scaler(rows, features)
    t = rows.agg(F.count("*").alias("n"), *[F.avg(c).alias(f"m_{c}") for c in targets],
                 *[F.stddev_pop(c).alias(f"s_{c}") for c in targets]).first()
    t_means = tuple(t[f"m_{c}"] for c in targets)
    t_stds = tuple(1.0 if not t[f"s_{c}"] else t[f"s_{c}"] for c in targets)
    n_in, n_out = len(features), len(targets)
    cols = [((F.col(f) - F.lit(m)) / F.lit(s)).alias(f"x{i}")
            for i, (f, m, s) in enumerate(zip(features, scaler.means, scaler.stds))]
    cols += [((F.col(c) - F.lit(m)) / F.lit(s)).alias(f"y{i}")
             for i, (c, m, s) in enumerate(zip(targets, t_means, t_stds))]
    val = (key_digest(F.col(key), seed + 1) < F.lit(split_threshold(validation_fraction))).alias("val")
    parts = max(train.sparkSession.sparkContext.defaultParallelism, -(-t["n"] // ROWS_PER_TASK))
    # Keys follow the sky, so rows are ordered by a hash: every batch is then like the whole.
    # Rows that share a key are ordered by their features, so that batches don't depend on the order of the input.
    order = F.xxhash64(key)
    xs = [f"x{i}" for i in range(n_in)]
    ys = [f"y{i}" for i in range(n_out)]
    data = stored(rows.select(key, *cols, val).repartition(parts, key).sortWithinPartitions(order, key, *xs), "training")
    sst = data.where("val").agg(*[F.sum(F.col(c) * F.col(c)).alias(c) for c in ys],
                                *[F.sum(c).alias(f"s_{c}") for c in ys],
                                F.count(F.lit(1)).alias("n")).first()
    n_val = sst["n"]
    sst_y = [sst[c] - (sst[f"s_{c}"] ** 2) / n_val if n_val else None for c in ys]

    params = _init_weights(n_in, hidden, n_out, seed)
    best, best_score, best_round, since = params, -np.inf, 0, 0
    size = len(_flatten(params))

    for rnd in range(max_rounds):
        flat = _flatten(params)

        def run(batches, flat=flat, rnd=rnd):
            start, sse, n, adam = _unflatten(flat, n_in, hidden, n_out), np.zeros(n_out), 0, None
            for pdf in batches:
                held = pdf["val"].to_numpy()
                x, y = pdf[xs].to_numpy(dtype=float), pdf[ys].to_numpy(dtype=float)
                sse += ((_forward(start, x[held])[1] - y[held]) ** 2).sum(axis=0)
                if adam is None:
                    rng = np.random.default_rng([seed, rnd, int(pdf[key].iloc[0]) & 0x7FFFFFFF])
                    adam = _Adam(start, learning_rate, l2, rng)
                adam.train(x[~held], y[~held], local_epochs, batch_size)
                n += int((~held).sum())
            if adam is not None:
                sums = np.concatenate([_flatten(adam.params) * n, sse, [n]])
                yield pd.DataFrame({"at": np.arange(len(sums)), "part": sums})

        # Decimals add up alike in any order, so training is repeatable.
        total = F.sum(F.col("part").cast("decimal(28,12)")).cast("double")
        res = data.mapInPandas(run, "at int, part double").groupBy("at").agg(total.alias("total")).collect()
        sums = np.zeros(size + n_out + 1)
        for r in res:
            sums[r["at"]] = r["total"]
        if n_val and all(s for s in sst_y):
            score = float(np.mean([1.0 - sums[size + i] / sst_y[i] for i in range(n_out)]))
            if score > best_score + tol:
                best, best_score, best_round, since = params, score, rnd, 0
            else:
                since += 1
                if since >= patience:
                    break
        else:
            best, best_round = params, rnd
        if sums[-1] == 0:
            break
        params = _unflatten(sums[:size] / sums[-1], n_in, hidden, n_out)
    w1, b1, w2, b2 = best
    return MLPModel(scaler, t_means, t_stds, w1, b1, w2, b2, best_round, best_score)


def mlp_outputs(model: MLPModel, scale_inputs: bool = True) -> list[Column]:
    """The model's outputs as columns, NULL when a feature is NULL.

    The forward pass is one vectorised Arrow-batch UDF (two small matrix
    products per batch): as a column expression the 100 hidden units exceed
    the JVM's method size for generated code and fall back to interpretation.
    """
    sc = model.scaler
    names = list(sc.names)
    means = np.array(sc.means, dtype=float) if scale_inputs else np.zeros(len(names))
    stds = np.array(sc.stds, dtype=float) if scale_inputs else np.ones(len(names))
    w1, b1, w2, b2 = model.w1, model.b1, model.w2, model.b2
    t_means = np.array(model.target_means, dtype=float)
    t_stds = np.array(model.target_stds, dtype=float)
    n_out = w2.shape[1]
    schema = ", ".join(f"o{k} double" for k in range(n_out))

    @F.pandas_udf(schema)
    def forward(x: pd.DataFrame) -> pd.DataFrame:
        v = (x[names].to_numpy(dtype=float, na_value=np.nan) - means) / stds
        y = (np.maximum(0.0, v @ w1 + b1) @ w2 + b2) * t_stds + t_means
        return pd.DataFrame({f"o{k}": y[:, k] for k in range(n_out)})

    out = forward(F.struct(*[F.col(n).cast("double").alias(n) for n in names]))
    present = features_present(names)
    return [F.when(present, out[f"o{k}"]) for k in range(n_out)]


def mlp_predict(df: DataFrame, model: MLPModel, names: tuple = ("pred_ra_mlp", "pred_dec_mlp"),
                scale_inputs: bool = True) -> DataFrame:
    """Score every row with the trained network."""
    return df.withColumns(dict(zip(names, mlp_outputs(model, scale_inputs))))


def mlp_weights_table(spark, model: MLPModel) -> DataFrame:
    """The trained parameters as rows (layer, row, col, value), plus the scalers."""
    rows = []
    for name, arr in (("w1", model.w1), ("b1", model.b1), ("w2", model.w2), ("b2", model.b2)):
        a = np.atleast_2d(arr) if arr.ndim == 1 else arr
        for i in range(a.shape[0]):
            for j in range(a.shape[1]):
                rows.append((name, i, j, float(a[i, j])))
    for i, (m, s) in enumerate(zip(model.scaler.means, model.scaler.stds)):
        rows += [("feature_mean", 0, i, float(m)), ("feature_std", 0, i, float(s))]
    for i, (m, s) in enumerate(zip(model.target_means, model.target_stds)):
        rows += [("target_mean", 0, i, float(m)), ("target_std", 0, i, float(s))]
    return spark.createDataFrame(rows, "layer string, row int, col int, value double")
