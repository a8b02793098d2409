"""The cleaning stream: topic records in, cleaned star rows out.

The stream is stateless (decode, clean, stamp), so every micro-batch is a
narrow projection over the records it reads: no shuffle, no state store, and
a restart continues after the last committed batch from the checkpoint's
offset and commit logs. Each sink runs as its own query with its own
checkpoint, so each sink stays exactly-once on its own.

The topic is read from a message broker (``fmt="kafka"`` with its options) or,
where there is none, from a folder of record files with the broker's columns
(``topic, partition, offset, timestamp, key, value``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starframe.functions.codec import decode_messages, decoded_messages
from starframe.operators.clean import clean_catalog
from starframe.operators.dashboard import KPI_MEASURES, with_velocity
from starframe.operators.impute import CatalogFill, apply_catalog_fill
from starframe.schema import MEASURES

TOPIC_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

CLEANED_COLUMNS = ["source_id", *MEASURES, "processed_at"]


def topic_stream_source(spark: SparkSession, path: str, fmt: str = "parquet",
                        options: dict[str, str] | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to the topic as a stream of broker records.

    ``path`` is a broker topic name for ``fmt="kafka"``, else a folder of
    record files, or one record file (its folder is watched for that name).
    """
    reader = spark.readStream.options(**(options or {}))
    if fmt == "kafka":
        return reader.format("kafka").option("subscribe", path).load()
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    local = path[len("file:"):] if path.startswith("file:") else path
    if os.path.isfile(local):
        folder, name = os.path.split(path.rstrip("/"))
        reader = reader.option("pathGlobFilter", name)
        path = folder
    return reader.format(fmt).schema(TOPIC_SCHEMA).load(path)


def decode_and_clean(records: DataFrame, strict: bool = False, at=None) -> DataFrame:
    """Records -> cleaned star rows with ``processed_at``; one row per record, none dropped.

    ``processed_at`` is ``current_timestamp()``, which Spark fixes once per
    micro-batch (or once per batch query), or the given instant ``at``.
    """
    cleaned = clean_catalog(decode_messages(records), strict=strict)
    stamp = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return cleaned.withColumn("processed_at", stamp).select(*CLEANED_COLUMNS)


def accepted_and_rejected(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into cleaned star rows and rejects, each with its place in the topic and its status.

    Every record is in exactly one of the two: accepted rows carry the star's
    columns, rejected ones the record's unchanged ``value``.
    """
    place = ["partition", "offset", "timestamp"]
    decoded = decoded_messages(records, keep=[*place, "value"]).withColumn("processed_at", F.current_timestamp())
    accepted = clean_catalog(decoded.where(F.col("status") == "ok"))
    return (accepted.select(*place, "status", *CLEANED_COLUMNS),
            decoded.where(F.col("status") != "ok").select(*place, "status", "value", "processed_at"))


def stream_clean(spark: SparkSession, source: str, fmt: str = "parquet",
                 options: dict[str, str] | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The cleaned stream as a streaming DataFrame (append mode)."""
    return decode_and_clean(topic_stream_source(spark, source, fmt, options, max_files_per_trigger))


def start_file_sink(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                    query_name: str | None = None, available_now: bool = False,
                    interval: str | None = None):
    """Start one checkpointed append query into a file sink; CSV files get a header line."""
    writer = (stream.writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", path))
    if fmt == "csv":
        writer = writer.option("header", "true")
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def run_to_sink(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet") -> None:
    """Process all input available now into a sink, then stop; raises if the query fails."""
    q = start_file_sink(stream, path, checkpoint, fmt, available_now=True)
    q.awaitTermination()


def stream_fan_out(spark: SparkSession, source: str, sinks: dict[str, tuple[str, str]],
                   fmt: str = "parquet", options: dict[str, str] | None = None,
                   available_now: bool = True):
    """One cleaned stream into several file sinks as independent queries.

    ``sinks`` maps a sink format (``parquet``, ``csv``) to (path, checkpoint).
    Every query builds its own source, so each reads the topic by itself and
    cuts its own batches. Returns the queries. With ``available_now`` it first
    waits until every one of them has processed all input, however long that
    takes, and raises the error of one that fails after stopping the others;
    without it the queries run on, for the caller to wait with ``await_queries``.
    """
    queries = []
    for sink_fmt, (path, checkpoint) in sinks.items():
        stream = stream_clean(spark, source, fmt, options)
        queries.append(start_file_sink(stream, path, checkpoint, sink_fmt, available_now=available_now))
    if available_now:
        await_queries(queries)
    return queries


def await_queries(queries: list, until_first: bool = False) -> None:
    """Wait until all queries have ended, or, with ``until_first``, until any one has.

    All are watched at once: as soon as one fails, the others are stopped and
    its error is raised. None runs on afterwards.
    """
    running = list(queries)
    try:
        while running:
            still = [q for q in running if not q.awaitTermination(0.2)]
            if until_first and len(still) < len(running):
                break
            running = still
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def stream_quarantine(records: DataFrame, accepted_path: str, quarantine_path: str, checkpoint: str) -> None:
    """Split the stream ``records`` into two tables while it runs, for all input available now.

    Cleaned star rows go to one table and rejected records, with the reason, to
    another. Each table is a query of its own with its own checkpoint, so a
    restart loses and repeats nothing in either.
    """
    sides = zip(accepted_and_rejected(records), (accepted_path, quarantine_path), ("accepted", "rejected"))
    await_queries([start_file_sink(rows, path, f"{checkpoint.rstrip('/')}/{side}", available_now=True)
                   for rows, path, side in sides])


def read_cleaned_sink(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The committed rows of a cleaned sink folder, with the cleaned schema."""
    return read_cleaned_files(spark, [path], fmt)


def read_cleaned_files(spark: SparkSession, paths: list[str], fmt: str = "parquet") -> DataFrame:
    """The rows of cleaned files or folders, with the cleaned schema."""
    schema = T.StructType([T.StructField("source_id", T.LongType())]
                          + [T.StructField(c, T.DoubleType()) for c in MEASURES]
                          + [T.StructField("processed_at", T.TimestampType())])
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.format(fmt).load(paths)


def stream_impute(stream: DataFrame, fill: CatalogFill) -> DataFrame:
    """Fill colour, temperature and distance with statistics fitted once on a static table.

    The statistics are literals in the projection, so every micro-batch is
    filled alike wherever batches are cut.
    """
    return apply_catalog_fill(stream, fill)


def running_kpi_averages(stream: DataFrame) -> DataFrame:
    """The five headline means and the record count as a running global aggregate.

    Spark keeps one partial state per aggregate (sum and count), so the
    state stays a single row however long the stream runs.
    """
    return stream.agg(F.count(F.lit(1)).alias("records"),
                      *[F.avg(c).alias(name) for name, c in KPI_MEASURES])


def running_velocity_by_pattern(stream: DataFrame) -> DataFrame:
    """Stars and mean total proper motion per movement class, as a running grouped aggregate."""
    return (with_velocity(stream).groupBy("movement_pattern")
            .agg(F.count(F.lit(1)).alias("stars"), F.avg("velocity").alias("avg_velocity")))


def running_ingest_rate(records: DataFrame) -> DataFrame:
    """Messages per UTC minute, and how many of them are usable star messages, as a running grouped aggregate.

    There is no watermark: a record counts in its own minute however late it
    arrives. The state is one row per minute.
    """
    seconds, ok = F.unix_seconds("timestamp"), F.col("status") == "ok"
    return (decoded_messages(records, keep=["timestamp"]).groupBy(F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(60))).alias("minute"))
            .agg(F.count(F.lit(1)).alias("messages"), F.count_if(ok).alias("accepted"), F.count_if(~ok).alias("rejected")))


def run_aggregate(stream_agg: DataFrame, checkpoint: str, table_path: str) -> None:
    """Maintain a running aggregate and store its latest result table.

    The aggregate runs in complete mode with a checkpoint (state and offsets).
    Its groups are few (one row, one per movement class, or one per minute),
    so each micro-batch rewrites the small result table whole. Only the finished
    rows are brought together for that; the state stays spread over its tasks.
    """
    def save(batch: DataFrame, batch_id: int) -> None:
        batch.repartition(1).write.mode("overwrite").parquet(table_path)

    q = (stream_agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
         .foreachBatch(save).trigger(availableNow=True).start())
    q.awaitTermination()
