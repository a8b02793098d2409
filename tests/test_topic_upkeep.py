"""The refreshed catalog, the ingest rate and the progress of extracts, on small rows and against direct computations."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone
from threading import Barrier

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from starframe.operators import extract
from starframe.operators.extract import (extract_progress, incremental_extract, read_cursors,
                                         read_published, smallest_by_key)
from starframe.schema import ARCHIVE_COLUMNS
from starframe.session import new_work_dir
from starframe.sources import sinks
from starframe.sources.sinks import publish_once, publish_to_topic
from starframe.streaming import refresh
from starframe.streaming import topic as streams

START = datetime(2025, 7, 1, tzinfo=timezone.utc)


def record(offset: int, minutes: float, star, ra=1.0, partition: int = 0):
    """A made-up topic record."""
    value = star if isinstance(star, bytes) else json.dumps({"source_id": star, "ra": ra, "dec": 2.0}).encode()
    return "t", partition, offset, START + timedelta(minutes=minutes), None, bytearray(value)


def test_refreshed_catalog_holds_the_newest_record_of_each_star(spark):
    work = new_work_dir(spark, "refresh-test")

    def deliver(*records):
        if records:
            spark.createDataFrame(records, streams.TOPIC_SCHEMA).write.mode("append").parquet(f"{work}/topic")
        refresh.refresh_catalog(streams.topic_stream_source(spark, f"{work}/topic"), f"{work}/catalog", f"{work}/checkpoint")
        return {r.source_id: r for r in refresh.read_catalog(spark, f"{work}/catalog").collect()}

    first = deliver(record(1, 5, 7, 200.0), record(2, 5, 7, None), record(3, 4, 7, 9.0), record(4, 1, 8), record(5, 1, b"{"),
                    record(6, 1, None))
    assert set(first) == {7, 8} and first[7].offset == 2 and first[7].ra is None
    assert deliver() == first
    # A copy of a stored record and an older one change nothing, not even the time of writing.
    assert deliver(record(2, 5, 7, None), record(9, 3, 7, 3.0)) == first
    newer = deliver(record(1, 5, 7, 200.0, partition=1))
    assert newer[8] == first[8] and newer[7].location.coordinates == [-160.0, 2.0]


def test_refreshed_catalog_stays_near_a_row_a_star(spark):
    """Twelve batches update the same ten stars; the table is rewritten as its old rows pile up."""
    catalog = f"{new_work_dir(spark, 'compaction-test')}/catalog"
    for batch in range(12):
        rows = spark.createDataFrame([record(batch, batch, star, float(batch)) for star in range(10)], streams.TOPIC_SCHEMA)
        refresh.merge_batch(refresh.star_rows(rows.coalesce(1)), catalog)
        current = refresh._current(spark, catalog)
        assert spark.read.parquet(f"{catalog}/{current.folder}").count() <= 15
    assert {(r.source_id, r.ra) for r in refresh.read_catalog(spark, catalog).collect()} == {(star, 11.0) for star in range(10)}
    old = refresh.superseded_folders(spark, catalog)
    assert len(old) == current.generation > 5 and f"{catalog}/{current.folder}" not in old


def test_ingest_rate_counts_each_minute(spark):
    rows = [record(1, 0, 1), record(2, 0.99, b" "), record(3, 1, 2), record(4, -1000, 3), record(5, 0.5, 1)]
    found = streams.running_ingest_rate(spark.createDataFrame(rows, streams.TOPIC_SCHEMA)).selectExpr(
        "unix_seconds(minute) AS at", "messages", "accepted", "rejected").collect()
    start = int(START.timestamp())
    assert {tuple(r) for r in found} == {(start, 3, 2, 1), (start + 60, 1, 1, 0), (start - 60_000, 1, 1, 0)}


def test_quarantine_splits_the_stream_and_resumes(spark):
    work = new_work_dir(spark, "quarantine-test")
    rows = [record(1, 0, 7, 370.0), record(2, 0, b"{"), (*record(3, 0, b"")[:5], None), record(4, 0, b""), record(5, 0, b'{"source_id": 1e30}')]

    def deliver(*records):
        spark.createDataFrame(records, streams.TOPIC_SCHEMA).write.mode("append").parquet(f"{work}/topic")
        streams.stream_quarantine(streams.topic_stream_source(spark, f"{work}/topic"), f"{work}/accepted", f"{work}/rejected",
                                  f"{work}/checkpoint")
        return ([(r.offset, r.source_id, r.ra) for r in spark.read.parquet(f"{work}/accepted").orderBy("offset").collect()],
                [(r.offset, r.status, r.value) for r in spark.read.parquet(f"{work}/rejected").orderBy("offset").collect()])

    assert deliver(*rows[:2]) == ([(1, 7, 360.0)], [(2, "bad_json", b"{")])
    assert deliver(*rows[2:]) == ([(1, 7, 360.0), (5, None, None)],
                                  [(2, "bad_json", b"{"), (3, "null_value", None), (4, "empty", b"")])


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_damaged_and_lost_files_of_a_sink(spark, tmp_path, fmt):
    """Committed files are cut, emptied and removed; the load names and skips them, a repair brings back their rows."""
    topic, sink = f"{tmp_path}/topic", f"{tmp_path}/sink"
    for i in range(5):
        rows = [record(2 * i, 0, 10 + i), record(2 * i + 1, 0, b"{")]
        spark.createDataFrame(rows, streams.TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(topic)
    streams.run_to_sink(streams.stream_clean(spark, topic, max_files_per_trigger=1), sink, f"{tmp_path}/checkpoint", fmt)
    whole = streams.decode_and_clean(spark.read.parquet(topic))
    assert sinks.repair_sink(spark, sink, whole, fmt).where("state != 'intact'").count() == 0

    files = sorted(path for path in (tmp_path / "sink").iterdir() if path.suffix == f".{fmt}")
    files[0].write_bytes(files[0].read_bytes()[:-9])
    files[1].write_bytes(b"")
    files[2].unlink()
    for path in (tmp_path / "sink").glob(".*.crc"):
        path.unlink()
    states = {r.file: r.state for r in sinks.committed_files(spark, sink).collect()}
    assert [states[path.name] for path in files] == ["damaged", "damaged", "lost", "intact", "intact"]
    report = {r.file: (r.rows, r.status) for r in sinks.load_report(spark, sink, fmt).collect()}
    assert report == {files[0].name: (0, "unreadable"), files[1].name: (0, "unreadable"), files[3].name: (2, "loaded"), files[4].name: (2, "loaded")}
    assert sinks.catalog_load(spark, sink, f"{tmp_path}/catalog", fmt).count() == 4

    for _ in range(2):
        sinks.repair_sink(spark, sink, whole, fmt)
        rows = sinks.committed_sink_rows(spark, sink, fmt).collect()
        assert sorted(r.source_id or 0 for r in rows) == [0] * 5 + [10, 11, 12, 13, 14]


def test_failing_sink_stops_the_others_at_once(spark, tmp_path):
    """The second query fails while the first waits for input that never ends."""
    endless = spark.readStream.format("rate").load().writeStream.format("noop").option("checkpointLocation", f"{tmp_path}/a").start()
    failing = (spark.readStream.format("rate").load().selectExpr("raise_error('made up for the test') AS e")
               .writeStream.format("noop").option("checkpointLocation", f"{tmp_path}/b").start())
    with pytest.raises(StreamingQueryException, match="made up for the test"):
        streams.await_queries([endless, failing])
    assert not endless.isActive


def test_waiting_ends_with_the_first_query(spark, tmp_path):
    endless = spark.readStream.format("rate").load().writeStream.format("noop").option("checkpointLocation", f"{tmp_path}/a").start()
    short = (spark.readStream.format("rate").load().writeStream.format("noop").option("checkpointLocation", f"{tmp_path}/b")
             .trigger(availableNow=True).start())
    streams.await_queries([endless, short], until_first=True)
    assert not endless.isActive


def test_state_of_a_running_aggregate_is_spread_over_tasks(spark, tmp_path):
    topic = f"{tmp_path}/topic"
    spark.createDataFrame([record(i, i, i) for i in range(40)], streams.TOPIC_SCHEMA).write.parquet(topic)
    task = F.udf(lambda _: TaskContext.get().partitionId(), "int")
    rate = streams.running_ingest_rate(streams.topic_stream_source(spark, topic)).withColumn("task", task("messages"))
    streams.run_aggregate(rate, f"{tmp_path}/checkpoint", f"{tmp_path}/result")
    rows = spark.read.parquet(f"{tmp_path}/result").collect()
    assert len(rows) == 40 and len({r.task for r in rows}) > 1


def test_progress_of_extract_runs(spark):
    archive = spark.createDataFrame(
        [(k, *([1.0] * 9), 1.0, "x") if k % 5 else (k, *([None] * 9), 1.0, "x") for k in range(1, 31)],
        "source_id long, " + ", ".join(f"{c} double" for c in ARCHIVE_COLUMNS[1:-1]) + f", {ARCHIVE_COLUMNS[-1]} string")
    target = new_work_dir(spark, "progress-test")
    published = [incremental_extract(spark, archive, target, page_size=10, max_pages=n).count() for n in (1, None, None)]
    want = [(1, 0, 12, 1, 10, 14), (2, 12, 29, 2, 14, 0), (3, 29, 29, 0, 0, 0)]
    for _ in range(2):
        assert sorted(map(tuple, extract_progress(archive, read_cursors(spark, target)).collect())) == want
    assert published == [10, 14, 0]
    assert sorted(r.page for r in read_published(spark, f"{target}/messages").select("page").distinct().collect()) == [0, 1, 2]


@pytest.mark.parametrize("published", [True, False])
def test_stopped_extract_goes_on_at_the_next_page(spark, monkeypatch, published):
    """The run stops in its third page, before or after the page's messages are written."""
    archive = spark.createDataFrame([(k, *([1.0] * 9), 1.0, "x") for k in range(1, 46)],
                                    "source_id long, " + ", ".join(f"{c} double" for c in ARCHIVE_COLUMNS[1:-1]) + ", phot_variable_flag string")
    target, step = new_work_dir(spark, "stopped-test"), "save_cursor" if published else "publish_to_topic"
    original, calls = getattr(extract, step), []

    def stops_at_third(*args):
        calls.append(args)
        if len(calls) == 3:
            raise InterruptedError
        original(*args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(extract, step, stops_at_third)
        incremental_extract(spark, archive, target, page_size=10)
    assert read_cursors(spark, target).agg({"cursor": "max"}).first()[0] == 20
    # Another page size moves the bounds of the page that was already out.
    again = incremental_extract(spark, archive, target, page_size=7).collect()
    assert sorted(r.source_id for r in again) == list(range(21, 46))
    everything = read_published(spark, f"{target}/messages").collect()
    assert sorted(r.source_id for r in everything) == list(range(1, 46))
    assert all(json.loads(r.message)["source_id"] == r.source_id for r in everything)


def test_cursor_rows_need_no_python_worker(spark, monkeypatch):
    target, rows = new_work_dir(spark, "cursor-test"), [(0, 1, -5, 2**62, 1, 10), (1, 2, 2**62, 2**62, 1, 0)]
    with monkeypatch.context() as patch:
        patch.setattr(type(spark), "createDataFrame", None)
        for row in rows:
            extract.save_cursor(spark, target, row)
    assert sorted(map(tuple, read_cursors(spark, target).collect())) == rows


def test_pages_of_an_extract_are_written_at_the_same_time(spark, monkeypatch):
    archive = spark.createDataFrame([(k, *([1.0] * 9), 1.0, "x") for k in range(1, 41)],
                                    "source_id long, " + ", ".join(f"{c} double" for c in ARCHIVE_COLUMNS[1:-1]) + ", phot_variable_flag string")
    target, together, original = new_work_dir(spark, "together-test"), Barrier(2, timeout=60), extract.publish_to_topic

    def waits_for_another(*args):
        together.wait()
        original(*args)

    monkeypatch.setattr(extract, "publish_to_topic", waits_for_another)
    rows = incremental_extract(spark, archive, target, page_size=10).collect()
    assert sorted((r.page, r.source_id) for r in rows) == [((k - 1) // 10, k) for k in range(1, 41)]
    assert [r.cursor for r in read_cursors(spark, target).orderBy("seq").collect()] == [10, 20, 30, 40]


def test_repeated_publication_leaves_each_message_once(spark):
    target = f"{new_work_dir(spark, 'publish-test')}/topic"
    messages = spark.createDataFrame([(k, bytearray(f"m{k}".encode())) for k in (1, 2, 2, 3)], "id long, value binary")
    publish_to_topic(messages.where("id = 2").limit(1), target, "parquet")
    for _ in range(2):
        publish_once(messages, target, "id")
        assert sorted((r.id, bytes(r.value)) for r in spark.read.parquet(target).collect()) == [(1, b"m1"), (2, b"m2"), (3, b"m3")]
    with pytest.raises(Exception, match="a message has no id"):
        publish_once(messages.selectExpr("CAST(NULL AS long) AS id", "value"), target, "id")


def test_published_text_is_one_message_a_line(spark):
    target = f"{new_work_dir(spark, 'publish-text')}/topic"
    publish_to_topic(spark.createDataFrame([(1, "a"), (2, "b")], "id long, value string"), target)
    assert sorted(r.value for r in spark.read.text(target).collect()) == ["a", "b"]


def test_smallest_keys(spark):
    df = spark.range(5_000).selectExpr("id * 7919 % 5003 AS source_id")
    keys = sorted(r.source_id for r in df.collect())
    for n in (0, 10, 2_000, 4_000, 9_000):
        assert sorted(r.source_id for r in smallest_by_key(df, n).collect()) == keys[:n]
