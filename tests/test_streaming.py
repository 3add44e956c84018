"""Streaming jobs: results equal the batch definition, and a restart after a
stop neither loses nor double-counts readings."""

from __future__ import annotations

import datetime as dt

import pytest

from roadlens.plans import streams
from roadlens.streaming import feeds
from tests.oracle import assert_same_rows, duck

T0 = dt.datetime(2024, 6, 3, 8, 0)


def _rows():
    # Made-up readings for the test: two retransmissions, one reading far too
    # late for its bucket, a null velocity and an odd vehicle type spelling.
    rows = []
    for i in range(40):
        bucket = T0 + dt.timedelta(minutes=15 * (i % 4))
        received = bucket + dt.timedelta(minutes=1 + i)
        name = "dt_" + bucket.strftime("%Y_%m_%d_%H_%M_%S")
        rows.append((i, 7 + i % 2, name, bucket + dt.timedelta(seconds=30), received, " Car " if i % 5 == 0 else "suv", 40.0 + i, int(i % 9 == 0), None))
    rows.append(rows[3])
    rows.append(rows[18])
    late = T0 + dt.timedelta(hours=6)
    rows.append((100, 7, "dt_2024_06_03_08_00_00", T0, late, "truck", 80.0, 1, None))
    rows.append((101, 8, "dt_2024_06_03_08_15_00", T0, late - dt.timedelta(hours=5), "truck", None, 0, "x"))
    return sorted(rows, key=lambda r: r[4])


def _write_files(folder, rows, parts, first=0):
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    os.makedirs(folder, exist_ok=True)
    schema = pa.schema(
        [
            ("reading_id", pa.int64()),
            ("segment_id", pa.int64()),
            ("shard_name", pa.string()),
            ("passed_at", pa.timestamp("us")),
            ("received_at", pa.timestamp("us")),
            ("vehicle_type", pa.string()),
            ("velocity", pa.float64()),
            ("accident", pa.int32()),
            ("diagnostic", pa.string()),
        ]
    )
    size = (len(rows) + parts - 1) // parts
    for k in range(parts):
        chunk = rows[k * size : (k + 1) * size]
        if chunk:
            cols = list(zip(*chunk))
            table = pa.table({f.name: pa.array(list(c), f.type) for f, c in zip(schema, cols)}, schema=schema)
            pq.write_table(table, os.path.join(folder, f"part{first + k:03d}.parquet"))


def _expected_stats(rows, lateness_minutes):
    seen, out = set(), {}
    for r in rows:
        if r[0] in seen:
            continue
        seen.add(r[0])
        bucket = dt.datetime.strptime(r[2][3:], "%Y_%m_%d_%H_%M_%S")
        if r[4] > bucket + dt.timedelta(minutes=15 + lateness_minutes):
            continue
        s = out.setdefault((r[1], bucket), [0, 0, 0, []])
        s[0] += 1
        s[1] += int(r[6] is not None and r[6] >= 70)
        s[2] += int(r[7] == 1)
        if r[6] is not None:
            s[3].append(r[6])
    return {k: (v[0], v[1], v[2], sum(v[3]) / len(v[3]) if v[3] else None) for k, v in out.items()}


def test_bucket_stats_survive_restart(spark, tmp_path):
    rows = _rows()
    src = str(tmp_path / "src")
    half = len(rows) // 2
    _write_files(src, rows[:half], 2)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    feeds.bucket_stats_stream(spark, src, out, ck, max_files_per_trigger=1)
    _write_files(src, rows[half:], 2, first=2)
    got = feeds.bucket_stats_stream(spark, src, out, ck, max_files_per_trigger=1)
    want = _expected_stats(rows, 120)
    have = {(r["segment_id"], r["bucket"]): (r["volume"], r["speeders"], r["accidents"], r["mean_velocity"]) for r in got.collect()}
    assert have.keys() == want.keys()
    for k in want:
        assert have[k][:3] == want[k][:3]
        assert (have[k][3] is None) == (want[k][3] is None)
        if want[k][3] is not None:
            assert have[k][3] == pytest.approx(want[k][3])
    assert feeds.dropped_late(spark, out) == 1


def test_ingest_restart_neither_loses_nor_duplicates(spark, tmp_path):
    rows = _rows()
    src = str(tmp_path / "src")
    half = len(rows) // 2
    _write_files(src, rows[:half], 1)
    out, ck = str(tmp_path / "table"), str(tmp_path / "ck")
    first = feeds.ingest_observations(spark, src, out, ck)
    assert first.count() == len({r[0] for r in rows[:half]})
    _write_files(src, rows[half:], 1, first=1)
    second = feeds.ingest_observations(spark, src, out, ck)
    ids = [r["reading_id"] for r in second.select("reading_id").collect()]
    assert sorted(ids) == sorted({r[0] for r in rows})


def test_copies_are_dropped_days_later_without_state(spark, tmp_path):
    rows = _rows()
    src, out, ck = (str(tmp_path / name) for name in ("src", "table", "ck"))
    _write_files(src, rows[:30], 3)
    later = [(200 + d, 7, f"dt_2024_06_{d:02d}_08_00_00", None, None, "car", 50.0, 0, None) for d in range(4, 9)]
    _write_files(src, [*later, (300, 7, "no time", None, None, "car", 50.0, 0, None)], 2, first=3)
    _write_files(src, [*rows, (300, 7, "no time", None, None, "car", 50.0, 0, None)], 1, first=5)
    table = feeds.ingest_observations(spark, src, out, ck, max_files_per_trigger=1)
    ids = [r["reading_id"] for r in table.select("reading_id").collect()]
    assert sorted(ids) == sorted({r[0] for r in rows} | {r[0] for r in later} | {300})
    assert not (tmp_path / "ck" / "state").exists()


def test_accident_feed_emits_each_once(spark, tmp_path):
    rows = _rows()
    src = str(tmp_path / "src")
    _write_files(src, rows, 3)
    segs = spark.createDataFrame([(7, "Test Road NB mile 1")], "segment_id long, road_name string")
    out = feeds.accident_feed(spark, src, segs, str(tmp_path / "feed"), str(tmp_path / "ck"), max_files_per_trigger=1)
    want = {r[0] for r in rows if r[7] == 1}
    got = [r["reading_id"] for r in out.collect()]
    assert sorted(got) == sorted(want)
    names = {r["reading_id"]: r["road_name"] for r in out.collect()}
    assert all((names[i] is None) == (next(r[1] for r in rows if r[0] == i) != 7) for i in want)


@pytest.mark.parametrize(
    "job,sql",
    [
        (streams.stream_observation_ingest, streams.STREAM_OBSERVATION_INGEST_SQL),
        (streams.stream_accident_feed, streams.STREAM_ACCIDENT_FEED_SQL),
        (streams.stream_bucket_stats, streams.STREAM_BUCKET_STATS_SQL),
    ],
)
def test_stream_jobs_match_sql(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), duck(odd), sql)
