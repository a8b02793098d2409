"""A catalog table that the topic stream keeps current: one row per star, from its newest record.

Each micro-batch is reduced to its newest record of every star and added to the
current generation of the table. Reading settles which row of a star counts,
so the result doesn't depend on where batches are cut, on the order in which
records arrive or on batches delivered twice. When superseded rows have piled
up to half the table, its newest rows are written as the next generation: the
stored rows stay near one a star, and a batch costs what it holds, plus a share
of a rewrite that grows no faster than the batches do.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starframe.functions.codec import decoded_messages
from starframe.functions.derive import geojson_point
from starframe.operators.clean import clean_catalog
from starframe.schema import MEASURES
from starframe.sources.tables import table_or_empty

RECORD = ["timestamp", "partition", "offset"]
COLUMNS = ["source_id", *MEASURES, "location", *RECORD, "processed_at"]
GENERATIONS = "generation int, folder string, rows long"

# A generation is rewritten when it holds so many rows for each it began with.
MOST_ROWS_A_STAR = 1.5


def star_rows(records: DataFrame) -> DataFrame:
    """Cleaned catalog rows of the usable records; those without a readable key are left out."""
    usable = decoded_messages(records, keep=RECORD).where((F.col("status") == "ok") & F.col("source_id").isNotNull())
    stars = clean_catalog(usable)
    return stars.withColumns({"location": geojson_point(F.col("ra"), F.col("dec")),
                              "processed_at": F.current_timestamp()}).select(*COLUMNS)


def newest_rows(rows: DataFrame) -> DataFrame:
    """One row per star: the latest timestamp, then the higher partition and offset; of copies, the first written."""
    age = F.struct(*RECORD, (-F.unix_micros("processed_at")).alias("written"))
    newest = rows.groupBy("source_id").agg(F.max_by(F.struct(*COLUMNS[1:]), age).alias("row"))
    return newest.select("source_id", "row.*")


def _current(spark: SparkSession, catalog_path: str) -> Row | None:
    """The newest finished generation of the catalog: its number, folder and rows when it was written."""
    return table_or_empty(spark, f"{catalog_path}/generations", GENERATIONS).orderBy(F.desc("generation")).first()


def _finish(spark: SparkSession, catalog_path: str, generation: int, folder: str) -> None:
    """Make a written folder the current generation."""
    rows = spark.read.parquet(f"{catalog_path}/{folder}").count()
    spark.createDataFrame([(generation, folder, rows)], GENERATIONS).coalesce(1).write.mode("append").parquet(f"{catalog_path}/generations")


def merge_batch(batch: DataFrame, catalog_path: str) -> None:
    """Add a batch of star rows to the catalog, and write a new generation once superseded rows pile up."""
    spark, current = batch.sparkSession, _current(batch.sparkSession, catalog_path)
    if current is None:
        folder = f"stars-0-{uuid.uuid4().hex[:8]}"
        newest_rows(batch).write.parquet(f"{catalog_path}/{folder}")
        _finish(spark, catalog_path, 0, folder)
        return
    path = f"{catalog_path}/{current.folder}"
    newest_rows(batch).write.mode("append").parquet(path)
    stored_rows = spark.read.parquet(path)
    if stored_rows.count() > MOST_ROWS_A_STAR * max(current.rows, 1):
        folder = f"stars-{current.generation + 1}-{uuid.uuid4().hex[:8]}"
        newest_rows(stored_rows).write.parquet(f"{catalog_path}/{folder}")
        _finish(spark, catalog_path, current.generation + 1, folder)


def refresh_catalog(records: DataFrame, catalog_path: str, checkpoint: str) -> None:
    """Merge every record that the stream ``records`` has not yet delivered into the catalog table, then stop."""
    (star_rows(records).writeStream.foreachBatch(lambda batch, _: merge_batch(batch, catalog_path))
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())


def read_catalog(spark: SparkSession, catalog_path: str) -> DataFrame:
    """The catalog as it stands: one row per star."""
    return newest_rows(spark.read.parquet(f"{catalog_path}/{_current(spark, catalog_path).folder}"))


def superseded_folders(spark: SparkSession, catalog_path: str) -> list[str]:
    """Folders of earlier generations, which nothing reads any more. Their owner may remove them."""
    generations = table_or_empty(spark, f"{catalog_path}/generations", GENERATIONS).orderBy("generation").collect()
    return [f"{catalog_path}/{g.folder}" for g in generations[:-1]]
