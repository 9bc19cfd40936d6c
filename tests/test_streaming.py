import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from jobloom.sources import paths
from jobloom.sources.upsert import read_upserted, upsert
from jobloom.streaming import feed, listings

T0 = dt.datetime(2025, 1, 1, 12, 0, 0)


def _changes(spark, rows):
    schema = "change_id long, house_id long, money string, status string, changed_at timestamp_ntz, loaded_at timestamp_ntz"
    return spark.createDataFrame(rows, schema)


def _row(cid, house, minutes, money="$1", status="listed", late_days=0):
    at = T0 + dt.timedelta(minutes=minutes)
    return (cid, house, money, status, at, at + dt.timedelta(days=late_days, seconds=5))


def test_current_state_survives_restart_and_ignores_late_old_rows(spark, workdir):
    source, out, ckpt = f"{workdir}/src", f"{workdir}/out", f"{workdir}/ckpt"
    first = [_row(1, 10, 0), _row(2, 10, 5, money="$2"), _row(3, 11, 0)]
    second = [_row(4, 10, 3, money="$late", late_days=30), _row(2, 10, 5, money="$2"), _row(5, 11, 9, status="sold")]
    schema = _changes(spark, first).schema
    _changes(spark, first).coalesce(1).write.parquet(f"{source}/b0")
    listings.start_current_listing_state(spark, f"{source}/*", schema, out, ckpt).awaitTermination()
    _changes(spark, second).coalesce(1).write.parquet(f"{source}/b1")
    listings.start_current_listing_state(spark, f"{source}/*", schema, out, ckpt).awaitTermination()
    got = {r.house_id: (r.change_id, r.money, r.status) for r in listings.read_current_listing_state(spark, out).collect()}
    assert got == {10: (2, "$2", "listed"), 11: (5, "$1", "sold")}


def test_unique_changes_count_late_rows_in_their_day(spark, workdir):
    source, out, ckpt = f"{workdir}/src", f"{workdir}/out", f"{workdir}/ckpt"
    first = [_row(1, 10, 0), _row(2, 11, 60 * 24)]
    second = [_row(1, 10, 0), _row(3, 12, 1, late_days=40)]
    schema = _changes(spark, first).schema
    _changes(spark, first).write.parquet(f"{source}/b0")
    listings.start_unique_changes(spark, f"{source}/*", schema, out, ckpt).awaitTermination()
    _changes(spark, second).write.parquet(f"{source}/b1")
    listings.start_unique_changes(spark, f"{source}/*", schema, out, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in listings.read_unique_change_counts(spark, out).collect())
    assert got == [(dt.date(2025, 1, 1), 2, 2), (dt.date(2025, 1, 2), 1, 1)]


def test_daily_counts_stream_survives_restart(spark, workdir):
    source, out, ckpt = f"{workdir}/src", f"{workdir}/out", f"{workdir}/ckpt"
    first = [_row(1, 10, 0), _row(2, 11, 60 * 24), _row(4, 10, 5)]
    second = [_row(1, 10, 0), _row(3, 12, 1, late_days=40), _row(5, 10, 7)]
    schema = _changes(spark, first).schema
    _changes(spark, first).write.parquet(f"{source}/b0")
    for q in listings.start_daily_change_counts(spark, f"{source}/*", schema, out, ckpt):
        q.awaitTermination()
    _changes(spark, second).write.parquet(f"{source}/b1")
    for q in listings.start_daily_change_counts(spark, f"{source}/*", schema, out, ckpt):
        q.awaitTermination()
    got = sorted(tuple(r) for r in listings.read_daily_change_counts(spark, out).collect())
    assert got == [(dt.date(2025, 1, 1), 4, 2), (dt.date(2025, 1, 2), 1, 1)]


def test_feed_ingest_adds_nothing_for_a_repeated_line(spark, workdir):
    source, out, ckpt = f"{workdir}/src", f"{workdir}/out", f"{workdir}/ckpt"
    # Made-up landed lines.
    lines = [
        (1, "f", 1, '{"id": 5, "firstname": "A", "lastname": "B", "updated_at": "2025-01-01 00:00:00"}'),
        (2, "f", 2, "id,firstname,lastname"),
    ]
    again = [lines[0], (3, "f", 3, '{"id": "6"}')]
    schema = feed.FEED_LINES_SCHEMA
    spark.createDataFrame(lines, schema).write.parquet(f"{source}/b0")
    feed.start_feed_ingest(spark, f"{source}/*", out, ckpt).awaitTermination()
    spark.createDataFrame(again, schema).write.parquet(f"{source}/b1")
    feed.start_feed_ingest(spark, f"{source}/*", out, ckpt).awaitTermination()
    assert sorted(r.line_id for r in feed.read_ingested(spark, out).collect()) == [1, 3]
    quarantined = feed.read_ingested(spark, out, "quarantined").collect()
    assert [(r.line_id, r.reason) for r in quarantined] == [(2, "not_json")]
    assert feed.read_ingested(spark, out).filter(F.col("id") == 6).count() == 1


def test_batches_rewrite_only_their_own_buckets(spark, workdir):
    path, order = f"{workdir}/table", ["t"]
    batch = lambda *rows: spark.createDataFrame(rows, "k int, t int, v string")
    upsert(batch(*[(k, 1, "a") for k in range(40)], (3, 0, "older")), path, "k", order, "0", buckets=8)
    files = {f: os.path.getmtime(f) for f in glob.glob(f"{path}/bucket=*/*.parquet")}
    upsert(batch((3, 2, "b"), (3, 2, "b"), (4, 0, "late"), (None, 1, "c"), (None, 2, "d")), path, "k", order, "1", buckets=99)
    expected = {k: (k, 1, "a") for k in range(40)} | {3: (3, 2, "b"), None: (None, 2, "d")}
    assert {r[0]: r for r in map(tuple, read_upserted(spark, path).collect())} == expected
    assert read_upserted(spark, path).count() == 41
    assert len(glob.glob(f"{path}/bucket=*")) <= 8 and sum(os.path.exists(f) for f in files) >= len(files) - 3
    upsert(batch((1, 1, "x")).where("false"), path, "k", order, "2")
    assert read_upserted(spark, path).count() == 41 and not os.listdir(f"{path}/_staged")


def test_a_batch_that_failed_while_publishing_is_completed(spark, workdir, monkeypatch):
    path = f"{workdir}/table"
    rows = spark.createDataFrame([(k, 1) for k in range(20)], "k int, t int")
    upsert(rows, path, "k", ["t"], "0", buckets=4)
    deleted = []
    monkeypatch.setattr(paths, "delete", lambda spark, p: deleted.append(p))
    upsert(rows.withColumn("t", F.lit(2)), path, "k", ["t"], "1")
    monkeypatch.undo()
    # A bucket is lost, as when the program ends while replacing it; the stage is still there.
    os.rename(glob.glob(f"{path}/bucket=*")[0], f"{workdir}/lost")
    upsert(rows.withColumn("t", F.lit(2)), path, "k", ["t"], "1")
    assert [(r.k, r.t) for r in read_upserted(spark, path).orderBy("k").collect()] == [(k, 2) for k in range(20)]
