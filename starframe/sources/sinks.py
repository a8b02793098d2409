"""Sink folders, the serving catalog table, topic folders and the prediction CSV.

Reading a sink folder written by a streaming query follows the sink's commit log,
not a glob of its files, so files of a failed, uncommitted batch are never
loaded. The log also tells how long each file was when it was committed: damaged
and lost files are named and left out rather than failing the load, and their
rows can be restored.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starframe.functions.derive import epoch_seconds, geojson_point, point_coordinate
from starframe.schema import MEASURES, PREDICTION_COLUMNS, PREDICTION_SCHEMA
from starframe.session import local_path, stored
from starframe.sources.tables import table_or_empty
from starframe.streaming.topic import CLEANED_COLUMNS, read_cleaned_files

CATALOG_COLUMNS = ["source_id", *MEASURES, "processed_at", "location"]

# Folder of a sink for the rows of files that were damaged or lost.
RESTORED = "restored"


def committed_files(spark: SparkSession, sink_dir: str) -> DataFrame:
    """What became of every file that the sink's streaming query committed: ``file, path, state``.

    ``state`` is 'intact', 'damaged' (its length is not the one it was written
    with) or 'lost' (gone from the folder). A folder that no streaming query
    wrote has no commit log; there every data file counts as committed.
    """
    found, log_dir = _data_file_listing(spark, sink_dir), f"{sink_dir.rstrip('/')}/_spark_metadata"
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(log_dir)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return found.select("file", "path", F.lit("intact").alias("state"))
    # DataFrame readers skip folders whose names start with an underscore.
    entries = spark.sparkContext.textFile(f"{log_dir}/*").filter(lambda line: line.startswith("{"))
    log = spark.read.schema("path string, size long").json(entries).select(
        F.substring_index("path", "/", -1).alias("name"), "size").distinct()
    state = (F.when(F.col("length").isNull(), "lost").when(F.col("length") != F.col("size"), "damaged").otherwise("intact"))
    # The log holds file names as parts of a URI.
    return (log.withColumn("file", F.url_decode(F.replace(F.col("name"), F.lit("+"), F.lit("%2B")))).join(found, "file", "left")
            .select("file", F.coalesce("path", F.concat(F.lit(f"{sink_dir.rstrip('/')}/"), "file")).alias("path"), state.alias("state")))


def committed_sink_rows(spark: SparkSession, sink_dir: str, fmt: str = "parquet") -> DataFrame:
    """Every row of every committed, intact file of a cleaned sink folder, with its file name.

    Rows that ``repair_sink`` restored have the name of the file it wrote them to.
    """
    intact = [r.path for r in committed_files(spark, sink_dir).where("state = 'intact'").select("path").collect()]
    restored = f"{sink_dir.rstrip('/')}/{RESTORED}"
    rows = read_cleaned_files(spark, intact, fmt).select(*CLEANED_COLUMNS, F.col("_metadata.file_name").alias("_file"))
    try:
        back = read_cleaned_files(spark, [restored], "parquet")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return rows
    return rows.union(back.select(*CLEANED_COLUMNS, F.col("_metadata.file_name").alias("_file")))


def repair_sink(spark: SparkSession, sink_dir: str, wanted: DataFrame, fmt: str = "parquet") -> DataFrame:
    """Restore the rows of damaged and lost files of a cleaned sink; return the state of every committed file.

    ``wanted`` holds the rows that the sink should have, such as the whole topic
    cleaned again. Those that its intact files lack, counting repeated rows, are
    written to a folder of the sink that ``committed_sink_rows`` reads too; files
    that are there stay as they are. A second repair, or that of an undamaged
    sink, writes nothing.
    """
    states = stored(committed_files(spark, sink_dir), "file-states")
    if states.where("state != 'intact'").isEmpty():
        return states
    columns = [c for c in CLEANED_COLUMNS if c != "processed_at"]
    lacking = stored(wanted.select(*columns).exceptAll(committed_sink_rows(spark, sink_dir, fmt).select(*columns)), "lacking")
    if not lacking.isEmpty():
        at = lacking.sparkSession.sql("SELECT current_timestamp() AS now").first().now
        lacking.withColumn("processed_at", F.lit(at)).write.mode("append").parquet(f"{sink_dir.rstrip('/')}/{RESTORED}")
    return states


def with_location(df: DataFrame) -> DataFrame:
    """Add the GeoJSON-style point ``{type: 'Point', coordinates: [longitude, dec]}``."""
    return df.withColumn("location", geojson_point(F.col("ra"), F.col("dec")))


def catalog_load(spark: SparkSession, sink_dir: str, catalog_path: str,
                 fmt: str = "parquet", report_path: str | None = None) -> DataFrame:
    """Append the committed rows of a cleaned sink folder to the catalog table.

    Each committed row is appended once per load (no deduplication here; see
    ``catalog_append_new``). The per-file load report is written beside the
    catalog when ``report_path`` is given. Returns the rows appended.
    """
    rows = committed_sink_rows(spark, sink_dir, fmt)
    batch = with_location(rows.drop("_file")).select(*CATALOG_COLUMNS)
    batch.write.mode("append").parquet(catalog_path)
    if report_path:
        load_report(spark, sink_dir, fmt).write.mode("overwrite").parquet(report_path)
    return batch


def catalog_read(spark: SparkSession, catalog_path: str) -> DataFrame:
    """The whole serving catalog table."""
    return spark.read.parquet(catalog_path)


def _data_file_listing(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Path, name and size of every data file directly in the sink folder.

    The folder is listed through the Hadoop file system (names and sizes
    only, as Spark's own file index does), so zero-byte files are listed
    too. Names starting with ``_`` or ``.`` (commit log, checksums) and
    sub-folders are left out.
    """
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(sink_dir)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    rows = []
    for st in fs.listStatus(folder):
        name = st.getPath().getName()
        if st.isFile() and not name.startswith(("_", ".")):
            rows.append((st.getPath().toString(), int(st.getLen()), name))
    return spark.createDataFrame(rows, "path string, length long, file string")


def load_report(spark: SparkSession, sink_dir: str, fmt: str = "parquet") -> DataFrame:
    """One row per data file of a sink folder: file, rows it gave, and status.

    ``rows`` counts the rows the catalog load takes from the file (committed,
    intact files only). ``status`` is ``loaded`` when it gave rows, ``empty``
    when it is readable but gave none (zero bytes, a header alone, or not named
    by the commit log), and ``unreadable`` for a committed file that is damaged
    and a Parquet file without a footer.
    """
    counts = committed_sink_rows(spark, sink_dir, fmt).groupBy(F.col("_file").alias("file")) \
        .agg(F.count(F.lit(1)).alias("rows"))
    damaged = committed_files(spark, sink_dir).where("state = 'damaged'").select("file", F.lit(True).alias("damaged"))
    files = _data_file_listing(spark, sink_dir).join(damaged, "file", "left")
    joined = files.join(counts, "file", "left").select(
        "file", "path", "length", "damaged", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))
    if fmt == "parquet":
        # Only files that gave no rows are opened, and only their first and last bytes are kept.
        zero = joined.where((F.col("rows") == 0) & (F.col("length") > 0)).select("path").collect()
        paths = [r["path"] for r in zero]
        if paths:
            magic = (spark.read.format("binaryFile").load(paths)
                     .select("path", ((F.substring("content", 1, 4) == F.lit(b"PAR1"))
                                      & (F.substring(F.col("content"), -4, 4) == F.lit(b"PAR1")))
                             .alias("readable")))
        else:
            magic = spark.createDataFrame([], "path string, readable boolean")
        joined = joined.join(magic, "path", "left")
        readable = F.coalesce(F.col("readable"), F.lit(True))
    else:
        readable = F.lit(True)
    status = (F.when(F.col("rows") > 0, F.lit("loaded"))
              .when(F.col("damaged").isNull() & ((F.col("length") == 0) | readable), F.lit("empty"))
              .otherwise(F.lit("unreadable")))
    return joined.select("file", "rows", status.alias("status"))


def catalog_append_new(spark: SparkSession, catalog_path: str, new_rows: DataFrame,
                       key: str = "source_id") -> DataFrame:
    """Merge cleaned rows into a catalog so that each key is stored once.

    Stored rows are untouched; a new row is appended only when its key is not
    NULL and not yet stored, one row per new key (the earliest processed).
    The anti-join shuffles both sides on the key; rerunning the merge adds
    nothing. Returns the catalog after the merge.
    """
    stored_keys = catalog_read(spark, catalog_path).select(key).where(F.col(key).isNotNull()).distinct()
    fresh = new_rows.where(F.col(key).isNotNull()).join(stored_keys, key, "left_anti")
    one_per_key = (fresh.groupBy(key)
                   .agg(F.min_by(F.struct(*[c for c in fresh.columns if c != key]),
                                 F.col("processed_at")).alias("_r"))
                   .select(key, "_r.*"))
    with_location(one_per_key).select(*CATALOG_COLUMNS).write.mode("append").parquet(catalog_path)
    return catalog_read(spark, catalog_path)


def analytics_frame(catalog: DataFrame) -> DataFrame:
    """The catalog as the analytics job reads it: key, nine measures, map coordinates, Unix seconds."""
    return catalog.select(
        "source_id", *MEASURES,
        point_coordinate(F.col("location"), 0).alias("longitude"),
        point_coordinate(F.col("location"), 1).alias("latitude"),
        epoch_seconds(F.col("processed_at")).alias("processed_at"))


def predictions_csv_export(table: DataFrame, path: str, single_file: bool = True) -> str:
    """Write the 20 declared columns as headed CSV (no key or index column); return the file path.

    ``single_file`` gathers the rows into one task to write one file, as the
    dashboard expects; the rows are computed in parallel and shuffled to that
    task, so only the write itself is serial.
    """
    out = table.select(*PREDICTION_COLUMNS)
    if single_file:
        out = out.repartition(1)
    out.write.mode("overwrite").option("header", "true").csv(path)
    local = local_path(path)
    parts = sorted(f for f in os.listdir(local) if f.endswith(".csv")) if os.path.isdir(local) else []
    return f"{path.rstrip('/')}/{parts[0]}" if len(parts) == 1 else path


def predictions_csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read the prediction CSV with its 20 declared types; an empty field is NULL."""
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in PREDICTION_SCHEMA.fields])
    raw = spark.read.option("header", "true").schema(text_schema).csv(path)
    cols = []
    for f in PREDICTION_SCHEMA.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.BooleanType):
            cols.append(F.when(F.lower(F.trim(c)) == "true", F.lit(True))
                        .when(F.lower(F.trim(c)) == "false", F.lit(False)).alias(f.name))
        else:
            cols.append(c.cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def publish_to_topic(messages: DataFrame, target: str, fmt: str = "text",
                     options: dict[str, str] | None = None) -> None:
    """Send one message per row of a ``value`` column: to a broker topic or a topic folder.

    ``fmt="kafka"`` writes to the broker topic ``target``; ``"text"`` appends
    the messages to the folder ``target``, one JSON object per line; any other
    file format keeps the columns beside ``value`` too. A write that is cut
    short and repeated can send a message twice; see ``publish_once``.
    """
    if fmt == "kafka":
        (messages.select("value").write.format("kafka").options(**(options or {}))
         .option("topic", target).save())
    else:
        rows = messages.select("value") if fmt == "text" else messages
        rows.write.mode("append").format(fmt).options(**(options or {})).save(target)


def publish_once(messages: DataFrame, target: str, id_col: str, among: Column | None = None,
                 folder: str | None = None) -> None:
    """Add those messages to a Parquet topic folder whose id it doesn't hold yet.

    However often a publication is stopped and repeated, each id is in the
    folder once. ``among`` is a filter on stored columns that all earlier
    copies meet, so that only their files are searched. ``folder`` is the folder
    of the topic folder to write to. Of rows with one id, any one is sent; rows
    without an id are refused.
    """
    known = table_or_empty(messages.sparkSession, target, messages.schema)
    known = (known if among is None else known.where(among)).select(id_col)
    checked = F.coalesce(F.col(id_col), F.raise_error(F.lit(f"a message has no {id_col}")).cast(messages.schema[id_col].dataType))
    fresh = messages.withColumn(id_col, checked).dropDuplicates([id_col]).join(known, id_col, "left_anti")
    publish_to_topic(fresh.select(*messages.columns), f"{target}/{folder}" if folder else target, "parquet")
