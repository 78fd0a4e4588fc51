"""Stored count tables: batch merges, streaming counts and the streaming report, with restarts."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from monthwise.operators.counts import monthly_counts
from monthwise.operators.filters import active_rows
from monthwise.plans.incremental import (
    current_version,
    load_new_files,
    merge_batch,
    read_counts,
    recorded_between,
)
from monthwise.plans.report import monthly_history
from monthwise.sources.tables import BLOCKS, FILINGS, PROCEDURES, read_filings_stream
from monthwise.streaming.counts import read_counts as read_stream_counts
from monthwise.streaming.counts import snapshot_folder, start_monthly_counts
from monthwise.streaming.report import read_report, refresh_years, start_report_refresh
from tests.test_report_random import random_tables


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_merging_batches_equals_counting_everything(spark, scratch):
    _, _, filings = random_tables(7)
    f = spark.createDataFrame(filings, FILINGS)
    table = f"{scratch}/counts"
    cut = dt.datetime(2023, 1, 1)
    assert merge_batch(spark, table, recorded_between(f, None, cut), "before") == 1
    assert merge_batch(spark, table, recorded_between(f, cut, None), "since") == 2
    expected = _rows(monthly_counts(active_rows(f)))
    assert _rows(read_counts(spark, table)) == expected
    # Submitting an already merged batch again changes nothing.
    assert merge_batch(spark, table, recorded_between(f, cut, None), "since") == 2
    assert current_version(spark, table) == 2
    assert _rows(read_counts(spark, table)) == expected


def test_uncommitted_months_are_invisible(spark, scratch):
    _, _, filings = random_tables(8)
    f = spark.createDataFrame(filings, FILINGS)
    table = f"{scratch}/counts"
    merge_batch(spark, table, f, "first")
    before = _rows(read_counts(spark, table))
    # A merge that died after writing its months but before committing them.
    monthly_counts(active_rows(f)).write.partitionBy("month_start").parquet(f"{table}/parts/version=2")
    assert _rows(read_counts(spark, table)) == before
    assert merge_batch(spark, table, f, "second") == 2


def test_a_merge_rewrites_only_the_months_it_touches(spark, scratch):
    table = f"{scratch}/counts"
    day = dt.datetime(2024, 1, 15)
    rows = [(i, 1, dt.datetime(2024, i, 5), day, True) for i in range(1, 7)]
    merge_batch(spark, table, spark.createDataFrame(rows, FILINGS), "first")
    late = [(9, 1, dt.datetime(2024, 2, 6), day, True), (10, None, dt.datetime(2024, 2, 7), day, True)]
    merge_batch(spark, table, spark.createDataFrame(late, FILINGS), "late")
    assert [p for p in os.listdir(f"{table}/parts/version=2") if "=" in p] == ["month_start=2024-02-01"]
    assert len({f.split("month_start=")[1][:10] for f in read_counts(spark, table).inputFiles()}) == 6
    # A batch without countable rows is remembered and changes nothing.
    before = _rows(read_counts(spark, table))
    merge_batch(spark, table, spark.createDataFrame([(11, 1, None, day, True)], FILINGS), "nothing")
    assert merge_batch(spark, table, spark.createDataFrame(late, FILINGS), "nothing") == 3
    assert _rows(read_counts(spark, table)) == before


def _write_slices(rows, folder, parts, prefix="part"):
    os.makedirs(folder, exist_ok=True)
    schema = pa.schema([
        ("txn_id", pa.int64()), ("procedure_id", pa.int64()), ("occurred_at", pa.timestamp("us")),
        ("recorded_at", pa.timestamp("us")), ("active", pa.bool_()),
    ])
    size = -(-len(rows) // parts)
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        cols = list(zip(*chunk)) if chunk else [[] for _ in range(5)]
        table = pa.table([pa.array(list(c), type=t.type) for c, t in zip(cols, schema)], schema=schema)
        pq.write_table(table, f"{folder}/{prefix}-{i:04d}.parquet")


def test_files_that_arrive_later_are_counted_once(spark, scratch):
    _, _, filings = random_tables(11)
    table, source = f"{scratch}/counts", f"{scratch}/filings"
    _write_slices(filings[:-20], source, 3)
    assert load_new_files(spark, table, source) == 1
    # A new row, late ones and a copy of one counted before; the old files are there still.
    _write_slices([*filings[-20:], filings[0]], source, 1, prefix="later")
    assert load_new_files(spark, table, source) == 2
    assert load_new_files(spark, table, source) == 2
    everything = spark.createDataFrame([*filings, filings[0]], FILINGS)
    assert _rows(read_counts(spark, table)) == _rows(monthly_counts(active_rows(everything)))


def _arrival_order(filings):
    # Late rows (recorded long after they occurred) arrive in later files.
    return sorted(filings, key=lambda r: (r[3], r[0]))


def test_streaming_counts_survive_a_restart(spark, scratch):
    _, _, filings = random_tables(9)
    ordered = _arrival_order(filings)
    src = f"{scratch}/src"
    half = len(ordered) // 2
    _write_slices(ordered[:half], src, 3)
    table, ckpt = f"{scratch}/counts", f"{scratch}/ckpt"
    stream = read_filings_stream(spark, src, max_files_per_trigger=1)
    start_monthly_counts(stream, table, ckpt, compact_every=2).awaitTermination()
    partial = _rows(read_stream_counts(spark, table))
    first = spark.createDataFrame(ordered[:half], FILINGS)
    assert partial == _rows(monthly_counts(active_rows(first)))
    # More files arrive, including late rows for months already counted.
    _write_slices(ordered[half:], src, 3, prefix="late")
    stream = read_filings_stream(spark, src, max_files_per_trigger=1)
    start_monthly_counts(stream, table, ckpt, compact_every=2).awaitTermination()
    everything = spark.createDataFrame(filings, FILINGS)
    assert _rows(read_stream_counts(spark, table)) == _rows(monthly_counts(active_rows(everything)))
    # Compaction ran (every second batch) and readers went through the snapshot.
    assert os.path.isdir(snapshot_folder(table))


def test_streaming_report_matches_the_batch_report(spark, scratch):
    blocks, procedures, filings = random_tables(10)
    ordered = _arrival_order(filings)
    src = f"{scratch}/src"
    _write_slices(ordered[: len(ordered) // 3], src, 2)
    b = spark.createDataFrame(blocks, BLOCKS)
    p = spark.createDataFrame(procedures, PROCEDURES)
    counts, report, ckpt = f"{scratch}/counts", f"{scratch}/report", f"{scratch}/ckpt"

    def run():
        stream = read_filings_stream(spark, src, max_files_per_trigger=1)
        start_report_refresh(spark, stream, lambda: (b, p), counts, report, ckpt, compact_every=2).awaitTermination()

    run()
    seen = spark.createDataFrame(ordered[: len(ordered) // 3], FILINGS)
    assert [tuple(r) for r in read_report(spark, report).collect()] == [
        tuple(r) for r in monthly_history(b, p, seen).collect()
    ]
    _write_slices(ordered[len(ordered) // 3:], src, 4, prefix="more")
    run()
    everything = spark.createDataFrame(filings, FILINGS)
    assert [tuple(r) for r in read_report(spark, report).collect()] == [
        tuple(r) for r in monthly_history(b, p, everything).collect()
    ]


def test_a_changed_catalog_reaches_every_year(spark, scratch):
    blocks, procedures, filings = random_tables(15)
    ordered = _arrival_order(filings)
    src, counts, report = f"{scratch}/src", f"{scratch}/counts", f"{scratch}/report"
    catalog = {"blocks": blocks, "procedures": procedures}

    def tables():
        return spark.createDataFrame(catalog["blocks"], BLOCKS), spark.createDataFrame(catalog["procedures"], PROCEDURES)

    def run():
        stream = read_filings_stream(spark, src)
        start_report_refresh(spark, stream, tables, counts, report, f"{scratch}/ckpt").awaitTermination()

    _write_slices(ordered[:-1], src, 1)
    run()
    eligible = next(p for p in procedures if p[5] and p[1] in {b[0] for b in blocks if b[3]})
    gone = next(p for p in procedures if p[5] and p != eligible)
    catalog["procedures"] = [
        (*p[:2], "Renamed", *p[3:]) if p == eligible else (*p[:5], False) if p == gone else p for p in procedures
    ]
    _write_slices(ordered[-1:], src, 1, prefix="last")
    run()
    everything = spark.createDataFrame(filings, FILINGS)
    expected = monthly_history(*tables(), everything).collect()
    assert read_report(spark, report).collect() == expected
    assert len({r.report_year for r in expected if r.procedure_name == "Renamed"}) > 1
    # The catalog may also change while no filings arrive.
    catalog["procedures"] = procedures
    assert len(refresh_years(spark, tables, counts, report, 1, [])) > 1
    assert read_report(spark, report).collect() == monthly_history(*tables(), everything).collect()
    assert refresh_years(spark, tables, counts, report, 1, []) == []


def test_report_from_stored_counts_equals_the_report(spark, scratch):
    from monthwise.plans.report import history_from_counts

    blocks, procedures, filings = random_tables(12)
    b = spark.createDataFrame(blocks, BLOCKS)
    p = spark.createDataFrame(procedures, PROCEDURES)
    f = spark.createDataFrame(filings, FILINGS)
    table = f"{scratch}/counts"
    merge_batch(spark, table, recorded_between(f, None, dt.datetime(2023, 6, 1)), "before")
    merge_batch(spark, table, recorded_between(f, dt.datetime(2023, 6, 1), None), "since")
    stored = history_from_counts(b, p, read_counts(spark, table), block_names="alta|baja")
    direct = monthly_history(b, p, f, block_names="alta|baja")
    assert [tuple(r) for r in stored.collect()] == [tuple(r) for r in direct.collect()]
