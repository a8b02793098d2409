"""Publishing archive rows to the topic: keyset-paged incremental extract and one-shot extracts.

The incremental extract keeps a key cursor: each run publishes the complete
rows above the saved cursor in ascending key order, in pages of ``page_size``,
and saves the largest key published after every page. The rows above the
cursor are ranked and stored once a run, so a page then costs what it holds:
only the one or two files it lies in are read again. A few pages are written at
the same time, each to a folder of its own, and the cursor moves past a page when
that page and all before it are out. A run that is stopped anywhere goes on at the
next page, and pages it had published without saving the cursor are completed, not
sent twice.

The cursor lives beside the published messages as a small append-only table
with one row per page: its rows, the key it ended at and the run that
published it. The row with the highest ``seq`` is current. A run that finds
nothing adds a row that repeats the cursor, so the table also tells what every
run did.
"""

from __future__ import annotations

from collections import deque
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starframe.functions.codec import json_message
from starframe.operators.lookups import complete_rows
from starframe.operators.ranking import global_row_number
from starframe.schema import ARCHIVE_COLUMNS, LEGACY_COLUMNS, LEGACY_COMPLETE_REQUIRED
from starframe.session import stored
from starframe.sources.sinks import publish_once, publish_to_topic
from starframe.sources.tables import table_or_empty

CURSOR_COLUMNS = "seq long, run int, start_cursor long, cursor long, next_page int, rows long"

# Pages that an incremental extract writes at the same time.
PAGES_AT_ONCE = 8


def smallest_by_key(df: DataFrame, n: int, key: str = "source_id") -> DataFrame:
    """The ``n`` rows with the smallest key (all if fewer).

    The rows are first narrowed with an approximate key quantile, so that the
    exact ordered limit only sees about ``2n`` of them; if the quantile
    undershoots, the fraction doubles until at least ``n`` rows pass.
    """
    total = df.count()
    share = 2.0 * n / max(total, 1)
    while share < 1.0:
        threshold = df.agg(F.percentile_approx(key, share, 10000).alias("t")).first()["t"]
        narrowed = df.where(F.col(key) <= F.lit(threshold))
        if narrowed.count() >= n:
            return narrowed.orderBy(key).limit(n)
        share *= 2.0
    return df.orderBy(key).limit(n)


def archive_messages(rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(source_id, message): one JSON object per row over the column set, missing values as null."""
    columns = columns or ARCHIVE_COLUMNS
    return rows.select("source_id", json_message(rows, columns).alias("message"))


def one_shot_extract(archive: DataFrame, n: int = 100_000) -> DataFrame:
    """Messages of the ``n`` complete archive rows with the smallest key; no state is kept."""
    return archive_messages(smallest_by_key(complete_rows(archive.select(*ARCHIVE_COLUMNS)), n))


def legacy_extract(legacy: DataFrame, n: int = 100_000) -> DataFrame:
    """Messages of the older 11-field set for the ``n`` distinct complete rows with the smallest key.

    Rows repeated in the export are identical, so one row per key is kept
    (a partial aggregate in every task before the shuffle).
    """
    rows = complete_rows(legacy.select(*LEGACY_COLUMNS), LEGACY_COMPLETE_REQUIRED)
    distinct = rows.dropDuplicates(["source_id"])
    return archive_messages(smallest_by_key(distinct, n), LEGACY_COLUMNS)


def read_cursors(spark: SparkSession, target: str) -> DataFrame:
    """The cursor table of an extract into ``target``; empty before its first run."""
    return table_or_empty(spark, f"{target.rstrip('/')}/cursor", CURSOR_COLUMNS)


def save_cursor(spark: SparkSession, target: str, row: tuple) -> None:
    """Add one row to the cursor table of ``target``.

    The row is part of the statement: one made from Python objects would start a Python worker for every page.
    """
    columns = [c.split() for c in CURSOR_COLUMNS.split(", ")]
    values = ", ".join(f"CAST({int(value)} AS {kind})" for value, (_, kind) in zip(row, columns, strict=True))
    saved = spark.sql(f"SELECT * FROM VALUES ({values}) AS saved({', '.join(name for name, _ in columns)})")
    saved.write.mode("append").parquet(f"{target.rstrip('/')}/cursor")


def paged_rows(archive: DataFrame, after: int, page_size: int, first_page: int = 0) -> DataFrame:
    """Complete rows with key > ``after``, each with its page number counted from ``first_page``."""
    rows = complete_rows(archive.select(*ARCHIVE_COLUMNS).where(F.col("source_id") > F.lit(int(after))))
    ranked = global_row_number(rows, "source_id", "_rank")
    return ranked.withColumn(
        "page", (F.lit(int(first_page)) + F.floor(F.col("_rank") / F.lit(int(page_size)))).cast("int")
    ).drop("_rank")


def incremental_extract(spark: SparkSession, archive: DataFrame, target: str, page_size: int = 10_000,
                        start: int = 0, max_pages: int | None = None) -> DataFrame:
    """Publish every complete row above the saved cursor, page by page, saving the cursor after each.

    Messages go to the topic folder ``<target>/messages``, the cursor table is
    ``<target>/cursor``. An empty run leaves the cursor as it is. A run stops
    after ``max_pages`` pages, if given, and the next one goes on from there.
    Returns this run's (page, source_id, message) rows as written.
    """
    messages = f"{target.rstrip('/')}/messages"
    last = read_cursors(spark, target).orderBy(F.desc("seq")).first()
    seq, run, cursor, first_page = (last.seq + 1, last.run + 1, last.cursor, last.next_page) if last else (0, 1, int(start), 0)
    paged = paged_rows(archive, cursor, page_size, first_page)
    if max_pages is not None:
        paged = paged.where(F.col("page") < first_page + max_pages)
    paged = stored(paged.select("page", "source_id", json_message(paged, ARCHIVE_COLUMNS).cast("binary").alias("value")), "pages")
    pages = paged.groupBy("page").agg(F.min("source_id").alias("low"), F.max("source_id").alias("high"), F.count("*").alias("rows"),
                                      F.collect_set("_metadata.file_path").alias("files"))
    # A run that was stopped between a page and its cursor leaves messages above the cursor.
    sent = read_published(spark, messages).agg(F.max("source_id")).first()[0]
    begin, under_way = cursor, deque()

    def finish_first() -> None:
        nonlocal seq, cursor
        page, writing = under_way.popleft()
        writing.result()
        save_cursor(spark, target, (seq, run, begin, page.high, page.page + 1, page.rows))
        seq, cursor = seq + 1, page.high

    with ThreadPoolExecutor(PAGES_AT_ONCE) as pool:
        for page in pages.orderBy("page").toLocalIterator():
            rows = spark.read.schema(paged.schema).parquet(*page.files).where(F.col("page") == page.page)
            if sent is not None and page.low <= sent:
                writing = pool.submit(publish_once, rows, messages, "source_id", F.col("source_id") > cursor, str(page.page))
            else:
                writing = pool.submit(publish_to_topic, rows, f"{messages}/{page.page}", "parquet")
            under_way.append((page, writing))
            if len(under_way) == PAGES_AT_ONCE:
                finish_first()
        while under_way:
            finish_first()
    if cursor == begin:
        save_cursor(spark, target, (seq, run, begin, begin, first_page, 0))
    return read_published(spark, messages).where((F.col("source_id") > begin) & (F.col("source_id") <= cursor))


def extract_progress(archive: DataFrame, cursors: DataFrame) -> DataFrame:
    """What each run of an incremental extract did, and how many complete rows it left above its cursor.

    Reads the cursor table only; nothing is published and no cursor moves.
    """
    runs = cursors.groupBy("run").agg(
        F.min("start_cursor").alias("start_cursor"), F.max("cursor").alias("end_cursor"),
        F.count_if(F.col("rows") > 0).alias("pages"), F.sum("rows").alias("rows"))
    ends = sorted(r.end_cursor for r in runs.select("end_cursor").distinct().collect())  # one number per run
    known = F.array(*map(F.lit, ends)).cast("array<long>")
    # Each complete row counts once, under the number of cursors that lie below its key.
    above = complete_rows(archive).select(F.size(F.filter(known, lambda end: end < F.col("source_id"))).alias("passed"))
    above = above.groupBy("passed").agg(F.count("*").alias("n"))
    left = runs.join(F.broadcast(above), F.col("passed") >= F.array_position(known, F.col("end_cursor")), "left")
    return left.groupBy("run", "start_cursor", "end_cursor", "pages", "rows").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("remaining"))


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """(page, source_id, message) of the messages an incremental extract published; none before its first page."""
    back = table_or_empty(spark, path, "page int, source_id long, value binary")
    return back.select("page", "source_id", F.col("value").cast("string").alias("message"))
