"""Scores for stars as they arrive: cluster, predicted positions and outlier flag.

All models are fitted once on the archive before the stream starts, so a
record's scores don't depend on the batch that brings it. Each batch is written
as a folder of its own and then entered in a list of finished batches; a batch
that is delivered again after a stop is found there and left alone.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starframe.functions.codec import decode_messages
from starframe.operators import models
from starframe.operators.clean import clean_catalog
from starframe.operators.dbscan import lowest_cluster_within, position_labels
from starframe.operators.mlp import MLPModel, fit_mlp, mlp_predict
from starframe.session import stored
from starframe.sources.tables import table_or_empty

BATCHES = "batch long, folder string"
SCORES = ["cluster", "pred_ra_linear", "pred_dec_linear", "pred_ra_mlp", "pred_dec_mlp", "outlier"]


@dataclass(frozen=True)
class StarModels:
    """What the archive teaches: core stars with their clusters, both regressors, and the spread of each feature."""
    core: DataFrame
    ridge: models.RidgeModel
    net: MLPModel
    spread: models.Scaler


def fit_star_models(cleaned: DataFrame) -> StarModels:
    """Fit all models on cleaned stars."""
    core = stored(position_labels(cleaned).where("role = 'core'").select("ra", "dec", "cluster"), "core-stars")
    train = models.train_test_split(models.with_future_positions(cleaned)).where(~F.col("test"))
    return StarModels(core, models.fit_ridge(train), fit_mlp(train), models.fit_spread(cleaned))


def scored_stars(stars: DataFrame, fitted: StarModels) -> DataFrame:
    """Cleaned stars with ``SCORES``. A star takes the lowest cluster with a core star within reach, -1 if there is none."""
    stars = models.ridge_predict(mlp_predict(stars, fitted.net), fitted.ridge)
    stars = stars.withColumn("outlier", models.outlier_column(fitted.spread))
    near = lowest_cluster_within(stars.select("ra", "dec").dropna().distinct(), fitted.core)
    return stars.join(near, ["ra", "dec"], "left").withColumn("cluster", F.coalesce("cluster", F.lit(-1)).cast("long"))


def append_batch(rows: DataFrame, batch_id: int, target: str) -> None:
    """Add a stream's batch to the table ``target``, once however often it is delivered."""
    spark = rows.sparkSession
    if not table_or_empty(spark, f"{target}/batches", BATCHES).where(F.col("batch") == batch_id).isEmpty():
        return
    folder = f"rows-{batch_id}-{uuid.uuid4().hex[:8]}"
    rows.write.parquet(f"{target}/{folder}")
    spark.createDataFrame([(batch_id, folder)], BATCHES).coalesce(1).write.mode("append").parquet(f"{target}/batches")


def read_batches(spark: SparkSession, target: str) -> DataFrame:
    """All rows of the finished batches of a table that ``append_batch`` wrote."""
    folders = [r.folder for r in table_or_empty(spark, f"{target}/batches", BATCHES).collect()]
    return reduce(DataFrame.union, (spark.read.parquet(f"{target}/{folder}") for folder in folders))


def stream_score(records: DataFrame, fitted: StarModels, target: str, checkpoint: str) -> None:
    """Score every record that the stream ``records`` has not yet delivered, then stop."""
    stars = clean_catalog(decode_messages(records, keep=["partition", "offset"]))
    (stars.writeStream.foreachBatch(lambda batch, batch_id: append_batch(
        scored_stars(batch, fitted).select("partition", "offset", "source_id", *SCORES), batch_id, target))
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
