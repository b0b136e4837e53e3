"""Activity stream: routing, quarantine, exactly-once loads, windows, archive round trip and upserts.

The messages here are made up for the tests: a handful of rating, tag, movie
and link events plus deliberately broken payloads and redelivered copies.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from tests.helpers import bag
from tidemill.streaming import backfill
from tidemill.streaming import jobs as J
from tidemill.streaming.messages import MESSAGE_SCHEMA, MessageSource, decode_route, quarantine

T0 = dt.datetime(2024, 3, 1, 23, 0, 0)


def at(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def msg(event_id, minute, kind, payload, delay=1):
    body = payload if isinstance(payload, str) else json.dumps(payload)
    return (event_id, at(minute), at(minute + delay), kind, body)


RATING = {"userId": 1, "movieId": 10, "rating": 4.5, "timestamp": 1709334000}

# Two files, oldest first. Event 3 is redelivered in the second file; event 9 arrives 3 hours late.
FILES = [
    [
        msg(1, 0, "ratings", RATING),
        msg(2, 5, "ratings", {**RATING, "movieId": 11, "rating": 3}),
        msg(3, 10, "tags", {"userId": 1, "movieId": 10, "tag": "Space ", "timestamp": 1709334100}),
        msg(4, 20, "movies", {"movieId": 10, "title": "New Film (2024)", "genres": "Drama"}),
        msg(5, 30, "links", {"movieId": 10, "imdbId": "0114709", "tmdbId": None}),
        msg(6, 35, "ratings", '{"userId": 1, "movieId": 12, "rating": 4'),  # truncated JSON
        msg(7, 40, "ratings", {"userId": "1", "movieId": 12, "rating": 4, "timestamp": 1}),  # id as text
        msg(8, 45, "reviews", {"text": "x"}),  # no such route
    ],
    [
        msg(3, 10, "tags", {"userId": 1, "movieId": 10, "tag": "Space ", "timestamp": 1709334100}),
        msg(9, 50, "ratings", {**RATING, "movieId": 10, "userId": 2, "rating": 2.0}, delay=180),
        msg(10, 70, "ratings", {**RATING, "userId": 3, "rating": 5}),
        msg(11, 75, "links", {"movieId": 11, "imdbId": "0113497"}),
        msg(12, 80, "movies", {"movieId": 10, "title": "New Film (2024)"}),  # genres missing
    ],
]
ALL = [m for f in FILES for m in f]


@pytest.fixture()
def source(spark, tmp_out):
    for i, rows in enumerate(FILES):
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(os.path.join(tmp_out, f"part{i}"))
    return MessageSource(path=os.path.join(tmp_out, "part*", "*.parquet"), max_files_per_trigger=1)


@pytest.fixture()
def messages(spark):
    return spark.createDataFrame(ALL, MESSAGE_SCHEMA)


def test_routes_and_quarantine_split_every_message(messages):
    routed = sum(decode_route(messages, k).count() for k in ("ratings", "tags", "movies", "links"))
    bad = quarantine(messages)
    assert routed + bad.count() == len(ALL)
    reasons = {r["event_id"]: r["reason"] for r in bad.collect()}
    assert reasons == {6: "bad_payload", 7: "bad_payload", 8: "unknown_kind", 12: "bad_payload"}


def test_route_types_and_optional_field(messages):
    links = {r["movieId"]: r for r in decode_route(messages, "links").collect()}
    assert links[10]["tmdbId"] is None and links[11]["tmdbId"] is None
    assert links[10]["imdbId"] == "0114709"
    ratings = decode_route(messages, "ratings")
    assert dict(ratings.dtypes)["rating"] == "double"
    assert sorted(r["event_id"] for r in ratings.collect()) == [1, 2, 9, 10]


def test_typed_tables_once_per_event_across_restarts(spark, source, tmp_out):
    out, ck = os.path.join(tmp_out, "tables"), os.path.join(tmp_out, "ck")
    first = J.stream_load_tables(spark, source, out, ck)
    assert first["tags"].count() == 1
    assert sorted(r["event_id"] for r in first["ratings"].collect()) == [1, 2, 9, 10]
    # A restart on the same checkpoint finds nothing new and writes nothing twice.
    again = J.stream_load_tables(spark, source, out, ck)
    assert again["ratings"].count() == 4 and again["tags"].count() == 1


def test_window_stats_match_batch_groupby(spark, source, tmp_out, messages):
    got = J.stream_window_stats(spark, source, os.path.join(tmp_out, "w"), os.path.join(tmp_out, "wck"))
    ratings = decode_route(messages, "ratings").dropDuplicates(["event_id"])
    want = (
        ratings.groupBy(F.window("ts", "1 day"), "movieId")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("m"))
        .select("window.start", "window.end", "movieId", "n", "m")
    )
    # Event 9 is published 3 hours after its ts, but the watermark follows ts,
    # and its ts is within the one-hour delay of the newest ts seen before it.
    assert bag(got.collect()) == bag(want.collect())


def test_raw_archive_round_trip(spark, source, tmp_out, messages):
    back = J.stream_raw_archive(spark, source, os.path.join(tmp_out, "a"), os.path.join(tmp_out, "ack"))
    cols = ["event_id", "ts", "published_at", "kind", "payload"]
    assert bag(back.select(*cols).collect()) == bag(messages.select(*cols).collect())
    days = {r["day"] for r in back.select("day").collect()}
    assert days == {dt.date(2024, 3, 1), dt.date(2024, 3, 2)}


def test_merge_ratings_latest_wins_and_is_idempotent(spark, messages):
    batch = spark.createDataFrame(
        [(1, 10, 1.0, 1709330000), (1, 11, 2.0, 1709999999), (5, 50, 3.0, 1)],
        "userId bigint, movieId bigint, rating double, timestamp bigint",
    )
    stream = decode_route(messages, "ratings")
    merged = {(r["userId"], r["movieId"]): (r["rating"], r["source"]) for r in J.merge_ratings(batch, stream).collect()}
    assert merged[(1, 10)] == (4.5, "stream")  # newer stream rating replaces the batch row
    assert merged[(1, 11)] == (2.0, "batch")  # batch row is newer than the streamed one
    assert merged[(5, 50)] == (3.0, "batch")
    twice = J.merge_ratings(batch, stream.unionByName(stream))
    assert bag(twice.collect()) == bag(J.merge_ratings(batch, stream).collect())


def test_late_arrivals_brute_force(messages):
    got = {r["day"]: (r["n_events"], r["n_late"], r["max_lateness_s"]) for r in J.stream_late_arrivals(messages).collect()}
    seen, want = set(), {}
    for event_id, ts, published, _, _ in ALL:
        if event_id in seen:
            continue
        seen.add(event_id)
        lateness = (published - ts).total_seconds()
        n, late, top = want.get(ts.date(), (0, 0, None))
        want[ts.date()] = (n + 1, late + (lateness > 3600), lateness if top is None else max(top, lateness))
    assert got == want


def write_files(spark, folder, *files) -> MessageSource:
    """Each list of messages as one file, oldest first."""
    for i, rows in enumerate(files):
        path = os.path.join(folder, f"part{len(os.listdir(folder))}")
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(path)
    return MessageSource(path=os.path.join(folder, "part*", "*.parquet"), max_files_per_trigger=1)


def test_text_after_the_object_is_a_bad_payload(spark):
    whole = json.dumps(RATING)
    rows = [msg(1, 0, "ratings", whole + " xyz"), msg(2, 0, "ratings", whole + whole), msg(3, 0, "ratings", f" {whole}\n")]
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    assert [r["event_id"] for r in decode_route(df, "ratings").collect()] == [3]
    assert sorted(r["event_id"] for r in quarantine(df).collect()) == [1, 2]


def test_archive_keeps_empty_and_numeric_kinds(spark, tmp_path_factory, tmp_out):
    rows = [msg(1, 0, "", "{}"), msg(2, 1, "007", "{}")]
    source = write_files(spark, str(tmp_path_factory.mktemp("in")), rows)
    got = J.stream_raw_archive(spark, source, f"{tmp_out}/archive", f"{tmp_out}/cp")
    assert sorted((r["event_id"], r["kind"]) for r in got.collect()) == [(1, ""), (2, "007")]


def test_typed_load_resumes_with_new_and_late_input(spark, tmp_path_factory, tmp_out):
    folder = str(tmp_path_factory.mktemp("in"))
    run = lambda source: J.stream_load_tables(spark, source, f"{tmp_out}/tables", f"{tmp_out}/cp")["ratings"]
    first = run(write_files(spark, folder, [msg(1, 600, "ratings", RATING)], [msg(2, 620, "ratings", RATING), msg(1, 600, "ratings", RATING)]))
    assert sorted(r["event_id"] for r in first.collect()) == [1, 2]
    late = run(write_files(spark, folder, [msg(3, 0, "ratings", RATING), msg(2, 620, "ratings", RATING)]))  # hours behind the newest
    assert sorted(r["event_id"] for r in late.collect()) == [1, 2, 3]


def test_window_stats_count_a_message_exactly_at_the_limit(spark, tmp_path_factory, tmp_out):
    day = 25 * 60  # minutes from T0 to midnight of the day after next
    source = write_files(spark, str(tmp_path_factory.mktemp("in")), [msg(1, day, "ratings", RATING)], [msg(2, day + 1, "links", "{}")], [msg(3, day - 60, "ratings", RATING)])
    got = J.stream_window_stats(spark, source, f"{tmp_out}/stats", f"{tmp_out}/cp")
    assert got.agg(F.sum("n_ratings")).first()[0] == 2


def test_window_state_lies_in_few_partitions(spark, source, tmp_out):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        J.stream_window_stats(spark, source, f"{tmp_out}/stats", f"{tmp_out}/cp")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "200"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    kept = [name for name in os.listdir(f"{tmp_out}/cp/state/0") if name.isdigit()]
    assert 0 < len(kept) <= max(8, spark.sparkContext.defaultParallelism)


def test_catalog_merge_replaces_adds_and_keeps(spark, source, tmp_out):
    movies = spark.createDataFrame([(10, "Old Film (2023)", "War"), (20, "Other (1999)", "Drama")], "movieId bigint, title string, genres string")
    links = spark.createDataFrame([(11, "0000001", 5), (20, "0000002", 6)], "movieId bigint, imdbId string, tmdbId bigint")
    want = [(10, "New Film (2024)", "Drama", "stream"), (20, "Other (1999)", "Drama", "batch")]
    for _ in range(2):  # the second run finds no new messages and changes nothing
        got = J.stream_catalog_merge(spark, movies, links, source, f"{tmp_out}/merge")
        assert sorted(map(tuple, got.select("movieId", "title", "genres", "source").collect())) == want
        merged = spark.read.parquet(f"{tmp_out}/merge/movie_links").select("movieId", "imdbId", "tmdbId", "source")
        assert sorted(map(tuple, merged.collect())) == [
            (10, "0114709", None, "stream"), (11, "0113497", None, "stream"), (20, "0000002", 6, "batch")]


def test_archived_tags_join_the_batch_tags(spark, source, tmp_out):
    tags = spark.createDataFrame([(1, 10, "SPACE", 1), (2, 10, "space", 2), (2, 20, " ", 3)], "userId bigint, movieId bigint, tag string, timestamp bigint")
    J.stream_raw_archive(spark, source, f"{tmp_out}/archive", f"{tmp_out}/cp")
    got = J.archive_tag_features(spark, tags, f"{tmp_out}/archive", f"{tmp_out}/features")
    assert [tuple(r) for r in got.collect()] == [(10, "space", 3, 2)]  # the redelivered event counts once, its user not again


def test_backfill_repairs_the_tables_and_a_second_run_adds_nothing(spark, source, tmp_path_factory, tmp_out):
    whole = J.stream_load_tables(spark, source, f"{tmp_out}/whole", f"{tmp_out}/cp1")
    J.stream_raw_archive(spark, source, f"{tmp_out}/archive", f"{tmp_out}/cp2")
    seen = write_files(spark, str(tmp_path_factory.mktemp("in")), [FILES[0][0], FILES[0][3]])
    J.stream_load_tables(spark, seen, f"{tmp_out}/tables", f"{tmp_out}/cp3")
    report = lambda: {(r.kind, str(r.day)): (r.n_events, r.n_added) for r in backfill.archive_backfill(spark, f"{tmp_out}/archive", f"{tmp_out}/tables").collect()}
    first = report()
    assert first == {("ratings", "2024-03-01"): (3, 2), ("ratings", "2024-03-02"): (1, 1), ("tags", "2024-03-01"): (1, 1),
                     ("movies", "2024-03-01"): (1, 0), ("links", "2024-03-01"): (1, 1), ("links", "2024-03-02"): (1, 1)}
    for kind, table in whole.items():
        assert bag(J.read_typed_table(spark, f"{tmp_out}/tables", kind).collect()) == bag(table.collect())
    assert report() == {k: (n, 0) for k, (n, _) in first.items()}
    # The stream goes on after the repair and stores nothing twice.
    J.stream_load_tables(spark, source, f"{tmp_out}/tables", f"{tmp_out}/cp4")
    assert J.read_typed_table(spark, f"{tmp_out}/tables", "ratings").count() == whole["ratings"].count()


def test_backfill_repairs_all_tables_at_once(spark, source, tmp_out, monkeypatch):
    J.stream_raw_archive(spark, source, f"{tmp_out}/archive", f"{tmp_out}/cp")
    together, create = Barrier(4, timeout=20), backfill.create_typed_table

    def create_when_all_have_begun(*args):
        together.wait()
        create(*args)

    monkeypatch.setattr(backfill, "create_typed_table", create_when_all_have_begun)
    report = backfill.archive_backfill(spark, f"{tmp_out}/archive", f"{tmp_out}/tables").collect()
    assert {r.kind: r.n_added for r in report if str(r.day) == "2024-03-01"} == {"ratings": 3, "tags": 1, "movies": 1, "links": 1}


def test_streams_without_messages(spark, tmp_path_factory, tmp_out):
    none = write_files(spark, str(tmp_path_factory.mktemp("in")), [])
    assert {k: t.count() for k, t in J.stream_load_tables(spark, none, f"{tmp_out}/t", f"{tmp_out}/c1").items()} == dict.fromkeys(["ratings", "tags", "movies", "links"], 0)
    assert J.stream_window_stats(spark, none, f"{tmp_out}/w", f"{tmp_out}/c2").count() == 0
    assert J.stream_route(spark, none, "tags", f"{tmp_out}/r", f"{tmp_out}/c3").count() == 0
    assert J.stream_quarantine(spark, none, f"{tmp_out}/q", f"{tmp_out}/c4").count() == 0
    assert J.stream_raw_archive(spark, none, f"{tmp_out}/a", f"{tmp_out}/c5").count() == 0
    assert [r.n_rows for r in J.activity_stream_run(spark, none, f"{tmp_out}/all").collect()] == [0] * 6


def test_a_payload_is_parsed_once_per_route(spark):
    rows = decode_route(spark.createDataFrame(FILES[0], MESSAGE_SCHEMA), "ratings")
    # Three times in all: twice inside other values, to find text behind the document.
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 3


def test_a_payload_is_parsed_once_for_the_counts(spark):
    counts = J.stream_kind_counts(spark.createDataFrame(ALL, MESSAGE_SCHEMA))
    assert counts._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 3
    assert counts.agg(F.sum("n_messages"), F.sum("n_quarantined")).first()[:] == (13, 4)
