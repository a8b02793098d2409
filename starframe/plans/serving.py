"""Serving jobs: the cleaning stream and its sinks, the serving catalog, the prediction table.

The topic table is read as a stream of record files; every stream job runs
with its own checkpoint in a fresh work folder under the session's
checkpoint root, processes all input available now and stops. Results are
read back from what the job wrote (sink folders, result tables, the catalog),
so each job returns what a downstream reader would see.

The analytics chain is: cleaned sink -> catalog table (``catalog_load``) ->
analytics frame -> prediction table -> one CSV file for the dashboard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starframe.operators import models
from starframe.operators.dbscan import position_labels, with_position_labels
from starframe.operators.impute import fit_catalog_fill
from starframe.operators.mlp import fit_mlp, mlp_predict
from starframe.operators.spatial import cone_search_batch as cone_batch, sky_cell_layout as write_sky_cells
from starframe.plans.catalog import cleaned_archive
from starframe.schema import PREDICTION_COLUMNS
from starframe.session import new_work_dir, stored
from starframe.sources import sinks
from starframe.sources.tables import read_table, table_path
from starframe.streaming import scoring
from starframe.streaming import topic as streams


def topic_source(tables_dir: str) -> str:
    return table_path(tables_dir, "topic_messages")


def cleaned_sink(spark: SparkSession, tables_dir: str, fmt: str = "parquet",
                 work: str | None = None) -> str:
    """Run the cleaning stream over the whole topic into a new sink folder; return its path."""
    work = work or new_work_dir(spark, "cleaned-sink")
    path = f"{work}/sink"
    streams.run_to_sink(streams.stream_clean(spark, topic_source(tables_dir)),
                        path, f"{work}/checkpoint", fmt)
    return path


def stream_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned stream's rows as its Parquet sink holds them."""
    return streams.read_cleaned_sink(spark, cleaned_sink(spark, tables_dir))


def stream_fan_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned stream into a Parquet and a CSV sink; both folders read back, tagged by sink."""
    work = new_work_dir(spark, "fan-out")
    targets = {fmt: (f"{work}/{fmt}", f"{work}/{fmt}-checkpoint") for fmt in ("parquet", "csv")}
    streams.stream_fan_out(spark, topic_source(tables_dir), targets)
    parts = [streams.read_cleaned_sink(spark, path, fmt).select(F.lit(fmt).alias("sink"), "*")
             for fmt, (path, _) in targets.items()]
    return parts[0].unionByName(parts[1])


def stream_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic split while it streams: cleaned stars and quarantined records, read back from their two tables."""
    work = new_work_dir(spark, "stream-quarantine")
    records = streams.topic_stream_source(spark, topic_source(tables_dir))
    streams.stream_quarantine(records, f"{work}/accepted", f"{work}/quarantine", f"{work}/checkpoint")
    both = spark.read.parquet(f"{work}/accepted").unionByName(spark.read.parquet(f"{work}/quarantine"), allowMissingColumns=True)
    return both.select("partition", "offset", "timestamp", "status", "value", *streams.CLEANED_COLUMNS)


def stream_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster, predicted positions and outlier flag of every topic record, from models fitted on the archive."""
    work = new_work_dir(spark, "stream-score")
    fitted = scoring.fit_star_models(cleaned_archive(spark, tables_dir))
    records = streams.topic_stream_source(spark, topic_source(tables_dir))
    scoring.stream_score(records, fitted, f"{work}/scores", f"{work}/checkpoint")
    return scoring.read_batches(spark, f"{work}/scores")


def stream_impute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned stream filled with statistics fitted once on the cleaned archive."""
    fill = fit_catalog_fill(cleaned_archive(spark, tables_dir))
    work = new_work_dir(spark, "stream-impute")
    stream = streams.stream_impute(streams.stream_clean(spark, topic_source(tables_dir)), fill)
    streams.run_to_sink(stream, f"{work}/sink", f"{work}/checkpoint")
    return streams.read_cleaned_sink(spark, f"{work}/sink")


def _running(spark: SparkSession, tables_dir: str, build, purpose: str) -> DataFrame:
    work = new_work_dir(spark, purpose)
    streams.run_aggregate(build(streams.stream_clean(spark, topic_source(tables_dir))),
                          f"{work}/checkpoint", f"{work}/result")
    return spark.read.parquet(f"{work}/result")


def stream_kpi_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five headline averages kept up to date over the cleaned stream."""
    return _running(spark, tables_dir, streams.running_kpi_averages, "stream-kpi")


def stream_velocity_by_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stars and mean total proper motion per movement class over the cleaned stream."""
    return _running(spark, tables_dir, streams.running_velocity_by_pattern, "stream-velocity")


def stream_ingest_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per minute of the topic and how many of them are usable, kept up to date over the stream."""
    work = new_work_dir(spark, "stream-ingest-rate")
    rate = streams.running_ingest_rate(streams.topic_stream_source(spark, topic_source(tables_dir)))
    streams.run_aggregate(rate, f"{work}/checkpoint", f"{work}/result")
    return spark.read.parquet(f"{work}/result")


def serving_catalog(spark: SparkSession, tables_dir: str) -> str:
    """Clean the topic into a sink and load it into a new catalog table; return the table path."""
    work = new_work_dir(spark, "serving-catalog")
    sink = cleaned_sink(spark, tables_dir, work=work)
    sinks.catalog_load(spark, sink, f"{work}/catalog", report_path=f"{work}/load-report")
    return f"{work}/catalog"


def analytics_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The serving catalog as the analytics job reads it."""
    return sinks.analytics_frame(sinks.catalog_read(spark, serving_catalog(spark, tables_dir)))


def predictions(rows: DataFrame) -> DataFrame:
    """The analytics job over catalog rows with a key: the prediction table with its key.

    Each step runs over all rows, a repeated record counting as a row of its
    own: density clusters, future-position targets, the key-based split, the
    ridge and neural regressors fitted on the training part, z-score outliers.
    """
    rows = rows.where(F.col("source_id").isNotNull())
    df = models.train_test_split(models.with_future_positions(rows))
    train = df.where(~F.col("test"))
    ridge = models.fit_ridge(train)
    net = fit_mlp(train)
    flagged = models.zscore_outliers(df, how="all")
    # A label belongs to a position, so rows are labelled by (ra, dec): repeats of a key
    # from different producers may sit at slightly different positions. No model uses the
    # labels; they join last, since every fit before would compute that join again.
    labelled = with_position_labels(flagged, position_labels(rows.select("source_id", "ra", "dec")))
    scored = mlp_predict(models.ridge_predict(labelled, ridge), net)
    return scored.select("source_id", *PREDICTION_COLUMNS)


def prediction_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20-column prediction table (with the key) over the serving catalog's rows, also exported as CSV."""
    table = stored(predictions(analytics_frame(spark, tables_dir)), "predictions")
    sinks.predictions_csv_export(table, f"{new_work_dir(spark, 'predictions-csv')}/predictions")
    return table


def predictions_csv_path(spark: SparkSession, tables_dir: str) -> str:
    """Build the prediction table and export it as one headed CSV file; return the file path."""
    work = new_work_dir(spark, "predictions-csv")
    table = predictions(analytics_frame(spark, tables_dir))
    return sinks.predictions_csv_export(table, f"{work}/predictions")


def predictions_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported prediction file, read back with its declared column types."""
    return sinks.predictions_csv_scan(spark, predictions_csv_path(spark, tables_dir))


def predictions_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan of the dashboard's prediction CSV, as written by the export job."""
    return sinks.predictions_csv_scan(spark, predictions_csv_path(spark, tables_dir))


def cone_search_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every star inside each requested circle, from the catalog stored by declination band."""
    return cone_batch(sky_cell_layout(spark, tables_dir), read_table(spark, tables_dir, "cone_requests"))


def sky_cell_layout(spark: SparkSession, tables_dir: str, cell_deg: float = 1.0) -> DataFrame:
    """Store the cleaned archive by declination band and read the stored table back."""
    work = new_work_dir(spark, "sky-cells")
    cleaned = cleaned_archive(spark, tables_dir).drop("ruwe", "phot_variable_flag")
    return write_sky_cells(cleaned, f"{work}/catalog", cell_deg)
