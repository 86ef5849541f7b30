import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from quarry.streaming import arrival as AR
from quarry.streaming import predictions as P
from quarry.streaming import rates as R
from quarry.streaming import transcripts as T
from quarry.streaming.runner import read_files_stream

FRAMES = "stream_id string, event_id bigint, ts timestamp_ntz, class int, confidence double"


def _frames(spark):
    rows = []
    base = dt.datetime(2024, 1, 1)
    pattern = [0, 0, 1, None, 1, 1, 2, 0, None, 1, 1, 1, 0, 2, 2, None, 2, 2, 2, 0] * 3
    for s in ("a", "b"):
        for i, c in enumerate(pattern if s == "a" else pattern[::-1]):
            rows.append((s, len(rows), base + dt.timedelta(seconds=i * 7 + (1 if s == "b" else 0)), c, None if c is None else float(40 + (i * 13) % 60)))
    return spark.createDataFrame(rows, FRAMES)


def test_majority_ties_go_to_lowest_class(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [("s", i, t + dt.timedelta(seconds=i), c, 50.0 + i) for i, c in enumerate([3, 1, 3, 1, 2])]
    r = P.smooth_predictions(spark.createDataFrame(rows, FRAMES)).orderBy("event_id").collect()
    assert [x.smoothed_class for x in r] == [3, 1, 3, 1, 1]
    assert r[4].smoothed_confidence == (51.0 + 53.0) / 2


def test_ratings_arrival_equals_batch_cleaning(spark, tmp_path):
    from quarry.plans.movies.clean import silver_ratings
    from quarry.sources.storage import RAW_SCHEMAS

    lin = (None, "f", "b")
    files = [
        [(1, 1, 3.0, 100), (1, 2, 4.0, 100), (2, 1, 5.5, 100)],
        [(1, 1, 4.0, 100), (1, 2, 6.0, 100), (3, 1, 2.0, 50)],
        [(1, 1, 3.5, 100), (3, 1, 2.0, 50), (4, 4, 1.0, 1)],
    ]
    src = str(tmp_path / "ratings")
    target, ck = str(tmp_path / "clean"), str(tmp_path / "ck")
    for i, f in enumerate(files):
        spark.createDataFrame([r + lin for r in f], RAW_SCHEMAS["ratings"]).coalesce(1).write.mode("append").parquet(src)
        AR.ingest_ratings(read_files_stream(spark, src, RAW_SCHEMAS["ratings"], max_files=1), target, ck, buckets=2)
    got = sorted((r.user_id, r.movie_id, float(r.rating)) for r in AR.clean_ratings_table(spark, target).collect())
    allrows = spark.createDataFrame([r + lin for f in files for r in f], RAW_SCHEMAS["ratings"])
    want = sorted((r.user_id, r.movie_id, float(r.rating)) for r in silver_ratings(allrows).collect())
    assert got == want == [(1, 1, 4.0), (3, 1, 2.0), (4, 4, 1.0)]


def test_chunked_windows_equal_single_stream_windows(spark):
    frames = _frames(spark)
    a = P.smooth_predictions(frames).orderBy("event_id").collect()
    for size in (5, 12):
        b = P.smooth_predictions(frames, chunk_rows=size).orderBy("event_id").collect()
        assert [(r.event_id, r.smoothed_class, r.buffer_size, round(r.smoothed_confidence, 9)) for r in a] == [
            (r.event_id, r.smoothed_class, r.buffer_size, round(r.smoothed_confidence, 9)) for r in b
        ]
    h1 = P.hold_last(frames, warmup=5).orderBy("event_id").collect()
    h2 = P.hold_last(frames, warmup=5, chunk_rows=6).orderBy("event_id").collect()
    assert [tuple(r) for r in h1] == [tuple(r) for r in h2]


def test_chunked_rolling_rate_equals_plain(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [(i, t + dt.timedelta(seconds=i * 1.5 + (i % 3)), 0 if i % 5 else 1, "view", 1.0, None) for i in range(300)]
    ev = spark.createDataFrame(rows, "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string")
    a = {r.event_id: r for r in R.rolling_rate(ev).collect()}
    b = {r.event_id: r for r in R.rolling_rate(ev, chunk_rows=40).collect()}
    assert set(a) == set(b)
    for k in a:
        assert (a[k].gap_seconds is None) == (b[k].gap_seconds is None)
        if a[k].rolling_rate is not None:
            assert abs(a[k].rolling_rate - b[k].rolling_rate) < 1e-9


def test_hot_streams_are_split_into_ordered_chunks(spark):
    from quarry.operators.sequence import chunk_streams

    frames = _frames(spark)
    c = chunk_streams(frames, "stream_id", "ts", chunk_rows=12, min_chunk=5)
    per = {(r.stream_id, r._chunk): r.n for r in c.groupBy("stream_id", "_chunk").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert len({k for k in per if k[0] == "a"}) >= 4 and min(per.values()) >= 5
    bounds = c.groupBy("stream_id", "_chunk").agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")).orderBy("stream_id", "_chunk").collect()
    for x, y in zip(bounds, bounds[1:]):
        if x.stream_id == y.stream_id:
            assert x.hi < y.lo


def test_hold_last_keeps_one_row_per_frame_with_repeated_ids_and_null_stream(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [
        ("a", 1, t, 2, 60.0),
        ("a", 1, t + dt.timedelta(seconds=5), 3, 80.0),  # the same event id again, later
        ("a", 2, t + dt.timedelta(seconds=1), None, None),
        ("a", 2, t + dt.timedelta(seconds=1), None, None),  # an exact repeat
        (None, 3, t, 1, 40.0),
        (None, 4, t + dt.timedelta(seconds=2), None, None),
    ]
    held = P.hold_last(spark.createDataFrame(rows, FRAMES), warmup=0, min_n=1).collect()
    assert len(held) == len(rows)
    by = {}
    for r in held:
        by.setdefault(r.stream_id, []).append((r.frame_no, r.event_id, r.shown_class))
    assert sorted(by["a"]) == [(1, 1, 2), (2, 2, 2), (3, 2, 2), (4, 1, 2)]
    assert sorted(by[None]) == [(1, 3, 1), (2, 4, 1)]


def test_detection_without_confidence_is_shown_as_is(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [("s", 1, t, 1, 60.0), ("s", 2, t + dt.timedelta(seconds=1), 2, None), ("s", 3, t + dt.timedelta(seconds=2), None, None)]
    held = {r.event_id: (r.frame_no, r.shown_class, r.shown_confidence) for r in P.hold_last(spark.createDataFrame(rows, FRAMES), warmup=0).collect()}
    assert held == {1: (1, 1, 60.0), 2: (2, 2, None), 3: (3, 2, None)}


def _rounded(values):
    return tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in values)


def _arrive(spark, rows, schema, folder, files, run):
    """Let rows arrive out of order as ``files`` files, with a restart after the first half."""
    random.Random(1).shuffle(rows)
    size = -(-len(rows) // files)
    for half in (range(files // 2), range(files // 2, files)):
        for i in half:
            spark.createDataFrame(rows[i * size : (i + 1) * size], schema).coalesce(1).write.mode("append").parquet(folder)
        run(read_files_stream(spark, folder, schema, max_files=2))


def test_rates_do_not_depend_on_the_order_of_arrival(spark, tmp_path):
    rng, t0 = random.Random(3), dt.datetime(2024, 1, 1)
    rows, us = [], {1: 0, 2: 0, None: 0}
    for i in range(200):
        u = 1 if i % 4 else rng.choice([2, None])  # user 1 holds three quarters of the events
        us[u] += rng.choice([0, 0, 1, 250_000, 1_000_000, 7_500_001])  # zero gaps give NULL rates
        rows.append((i, t0 + dt.timedelta(microseconds=us[u]) if i % 50 else None, u))
    schema = "event_id bigint, ts timestamp_ntz, user_id bigint"
    out = str(tmp_path / "out")
    _arrive(spark, list(rows), schema, str(tmp_path / "in"), 4, lambda s: R.stream_rolling_rate(s, out, str(tmp_path / "ck")))
    got = {r.event_id: r for r in R.stored_rolling_rate(spark, out).collect()}
    wanted = {r.event_id: r for r in R.rolling_rate(spark.createDataFrame(rows, schema)).collect()}
    assert got.keys() == wanted.keys() == set(range(200))
    assert {k: _rounded(r) for k, r in got.items()} == {k: _rounded(r) for k, r in wanted.items()}


@pytest.mark.parametrize("resets", [False, True])
def test_frames_do_not_depend_on_the_order_of_arrival(spark, tmp_path, resets):
    rng, t0 = random.Random(11), dt.datetime(2024, 1, 1)
    rows, sec = [], {"hot": 0, "cold": 0, None: 0}
    for i in range(240):
        s = "hot" if i % 5 else rng.choice(["cold", None])
        sec[s] += rng.choice([0, 1, 2])  # repeated times are ordered by event id
        c = None if rng.random() < 0.3 else rng.choice([0, 1, 2, 7])
        rows.append((s, i, t0 + dt.timedelta(seconds=sec[s]), c, None if c is None else float(rng.randint(20, 99)), rng.choice([None, False] * 8 + [True])))
    schema = FRAMES + ", reset boolean"
    if not resets:
        rows, schema = [r[:-1] for r in rows], FRAMES
    out = str(tmp_path / "out")
    _arrive(spark, list(rows), schema, str(tmp_path / "in"), 4, lambda s: P.stream_frames(s, out, str(tmp_path / "ck")))
    stored = P.stored_frames(spark, out).cache()
    # a plain pass over each stream in order
    wanted, state = {}, {}
    for s, i, _, c, p, *reset in sorted(rows, key=lambda r: (str(r[0]), r[2], r[1])):
        n, buffer, shown = state.get(s, (0, [], (None, None)))
        if c is not None:
            buffer = [*buffer, (c, p)][-10:]
            classes = [x for x, _ in buffer]
            best = min(classes, key=lambda x: (-classes.count(x), x))
            same = [y for x, y in buffer if x == best]
            shown = (c, p) if len(buffer) < 5 else (best, sum(same) / len(same))
        wanted[i] = (n + 1, _rounded(shown), len(buffer) if c is not None else None)
        state[s] = (n + 1, [], (None, None)) if reset and reset[0] else (n + 1, buffer, shown)
    assert {r.event_id: (r.frame_no, _rounded([r.shown_class, r.shown_confidence]), r.buffer_size) for r in stored.collect()} == wanted
    held = {r.event_id: (r.frame_no, r.shown_class) for r in P.hold_last(spark.createDataFrame(rows, schema), warmup=0, chunk_rows=60).collect()}
    assert held == {i: (n, shown[0]) for i, (n, shown, _) in wanted.items()}


def test_transcripts_do_not_depend_on_the_order_of_arrival(spark, tmp_path):
    rng, rows = random.Random(7), []
    for camera, frames in ((1, 400), (2, 20), (3, 90)):
        for no in range(1, frames + 1):
            c = rng.choice([None, 0, 1, 1, 9, 23, 24])
            rows.append((camera, no // 2 * 2 if no % 30 == 1 else no, len(rows), c, None if c is None else 50.0, rng.choice([None, False] * 15 + [True])))
    wanted, state = {}, {}
    for camera, no, i, c, _, reset in sorted(rows, key=lambda r: r[:3]):
        n, segment, buffer = state.get(camera, (0, 1, []))
        frames, detections, text = wanted.get((camera, segment), (0, 0, ""))
        if c is not None and c < 24 and n >= 30:
            buffer = [*buffer, c][-10:]
            shown = c if len(buffer) < 5 else min(buffer, key=lambda x: (-buffer.count(x), x))
            letter = "ABCDEFGHIKLMNOPQRSTUVWXY"[shown]
            detections, text = detections + 1, text if text.endswith(letter) else text + letter
        wanted[camera, segment] = (frames + 1, detections, text)
        state[camera] = (n + 1, segment + 1, []) if reset else (n + 1, segment, buffer)
    schema = "camera_id bigint, frame_no bigint, frame_id bigint, class int, confidence double, reset boolean"
    plain = T.transcribe(spark.createDataFrame(rows, schema), chunk_rows=100).collect()
    assert {(r.camera_id, r.segment_no): tuple(r)[2:] for r in plain} == wanted
    out = str(tmp_path / "out")
    _arrive(spark, list(rows), schema, str(tmp_path / "in"), 4, lambda s: T.stream_transcripts(s, out, str(tmp_path / "ck")))
    got = T.stored_transcripts(spark, out).collect()
    assert len(got) == len(wanted) and {(r.camera_id, r.segment_no): tuple(r)[2:] for r in got} == wanted
