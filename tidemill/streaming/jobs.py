"""Streaming jobs over the activity topic and the tables they feed.

Every sink keeps its own checkpoint, so a stopped query resumes where it left
off, and every sink is exactly-once:

* file sinks (raw archive, ingest copy, quarantine, route tables) commit their
  files through the sink's metadata log;
* ``foreachBatch`` sinks write each micro-batch to its own ``batch_id=<n>``
  folder with overwrite, so a replayed batch replaces what it wrote before.

Typed tables keep one row per ``event_id`` (see :mod:`tidemill.streaming.typed_tables`).
The runs here use ``availableNow`` triggers: process what the source holds, then stop.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidemill.operators.relational import stack
from tidemill.sources.files import CSV_WRITE_OPTIONS, read_csv
from tidemill.streaming.messages import (
    MESSAGE_COLUMNS,
    MESSAGE_SCHEMA,
    ROUTES,
    MessageSource,
    decode_route,
    payload_object,
    quarantine,
    quarantine_reason,
    utc_day,
)
from tidemill.streaming.typed_tables import create_typed_table, new_events, read_typed_rows, typed_schema, write_batch

WINDOW_SIZE = "1 day"
WINDOW_DELAY = "1 hour"
#: A session may start before its executors do, and would then count few of them.
LEAST_STATE_PARTITIONS = 8

# Declared, as a table without files yet has no columns to infer.
QUARANTINE_SCHEMA = "event_id long, ts timestamp, kind string, payload string, reason string"
WINDOW_SCHEMA = "window_start timestamp, window_end timestamp, movieId long, n_ratings long, mean_rating double, batch_id int"


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def _file_sink(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet", partition_by=(), options=None) -> StreamingQuery:
    writer = df.writeStream.format(fmt).option("checkpointLocation", checkpoint).option("path", path)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.outputMode("append").trigger(availableNow=True).start()


@contextmanager
def _few_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in as many partitions as tasks can run at once.

    Each partition writes files of its own for every operator and micro-batch, which takes longer than the work
    on a small state. A query takes the setting over when it starts, and its checkpoint keeps it.
    """
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", min(int(before), max(LEAST_STATE_PARTITIONS, spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def _batch_sink(df: DataFrame, checkpoint: str, write_batch, output_mode: str = "append") -> StreamingQuery:
    return (
        df.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
        .trigger(availableNow=True)
        .start()
    )


# --- Ingest, routes, quarantine -----------------------------------------------------------------


def stream_ingest(spark: SparkSession, source: MessageSource, out_dir: str, checkpoint: str) -> DataFrame:
    """Land every message row unchanged (copies and broken payloads included); returns the landed table."""
    _run(_file_sink(source.read(spark), out_dir, checkpoint))
    return spark.read.schema(MESSAGE_SCHEMA).parquet(out_dir)


def stream_route(spark: SparkSession, source: MessageSource, kind: str, out_dir: str, checkpoint: str) -> DataFrame:
    """Typed rows of the valid ``kind`` messages, one per message row; returns the written table."""
    _run(_file_sink(decode_route(source.read(spark), kind), out_dir, checkpoint))
    return spark.read.schema(StructType(typed_schema(kind).fields[:-2])).parquet(out_dir)


def stream_quarantine(spark: SparkSession, source: MessageSource, out_dir: str, checkpoint: str) -> DataFrame:
    """Messages no route accepts, with the reason; returns the written table."""
    _run(_file_sink(quarantine(source.read(spark)), out_dir, checkpoint))
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(out_dir)


# --- Raw archive ------------------------------------------------------------------------------


def archive_query(spark: SparkSession, source: MessageSource, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Start the raw CSV archive: every message row, partitioned by kind and UTC day of ts.

    The files keep ``kind`` too, as a folder name cannot tell an empty text from NULL or ``007`` from 7.
    """
    rows = source.read(spark).withColumns({"folder": F.col("kind"), "day": utc_day("ts")})
    return _file_sink(rows, out_dir, checkpoint, fmt="csv", partition_by=("folder", "day"), options=CSV_WRITE_OPTIONS)


def read_archive(spark: SparkSession, path: str, kind: str | None = None) -> DataFrame:
    """The raw archive read back: the five message columns and day. Only the folder of ``kind`` is read if given."""
    rows = read_csv(spark, path, MESSAGE_SCHEMA)
    if "day" not in rows.columns:  # an archive without files has no folders to take it from
        rows = rows.withColumns({"folder": F.col("kind"), "day": utc_day("ts")})
    if kind is not None:
        rows = rows.where(F.col("folder").cast("string") == kind)
    return rows.select(
        "event_id", "ts", "published_at", "kind", "payload", F.col("day").cast("date").alias("day")
    )


def stream_raw_archive(spark: SparkSession, source: MessageSource, out_dir: str, checkpoint: str) -> DataFrame:
    """Archive every raw message as CSV by kind and day; returns the archive read back."""
    _run(archive_query(spark, source, out_dir, checkpoint))
    return read_archive(spark, out_dir)


# --- Typed tables, once per event ---------------------------------------------------------------


def typed_tables_query(spark: SparkSession, source: MessageSource, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Start the load of the four typed tables (ratings, tags, movies, links), once per event_id however late it comes.

    Each micro-batch looks for known events only among the days that it holds.
    """
    for kind in ROUTES:
        create_typed_table(spark, f"{out_dir}/{kind}", kind)

    def load(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        days = [r.day for r in batch.select(utc_day("ts").alias("day")).distinct().collect() if r.day]

        def load_kind(kind: str) -> None:
            path = f"{out_dir}/{kind}"
            write_batch(new_events(decode_route(batch, kind), path, kind, days, batch_id), path, batch_id)

        with ThreadPoolExecutor(len(ROUTES)) as pool:  # small batches leave most of a cluster idle one by one
            list(pool.map(load_kind, ROUTES))
        batch.unpersist()

    return _batch_sink(source.read(spark), checkpoint, load)


def read_typed_table(spark: SparkSession, out_dir: str, kind: str) -> DataFrame:
    """One typed table written by :func:`typed_tables_query`, without the columns that its folders hold."""
    return read_typed_rows(spark, f"{out_dir}/{kind}", kind).drop("day", "batch_id")


def stream_load_tables(spark: SparkSession, source: MessageSource, out_dir: str, checkpoint: str) -> dict[str, DataFrame]:
    """Load the four typed tables; returns them by kind."""
    _run(typed_tables_query(spark, source, out_dir, checkpoint))
    return {kind: read_typed_table(spark, out_dir, kind) for kind in ROUTES}


# --- Windowed rating statistics -------------------------------------------------------------------


def window_stats_query(spark: SparkSession, source: MessageSource, out_dir: str, checkpoint: str,
                       size: str = WINDOW_SIZE, delay: str = WINDOW_DELAY) -> StreamingQuery:
    """Start per-(window, movie) rating counts and means on event time, late messages tolerated up to ``delay``.

    The watermark drops the state of windows older than the delay. Update mode
    writes each batch's changed rows; the latest version of a row is its value.
    """
    ratings = (
        decode_route(source.read(spark), "ratings")
        .withWatermark("ts", f"{delay} 1 millisecond")  # a message exactly the delay behind still counts
        .dropDuplicates(["event_id", "ts"])
        .groupBy(F.window("ts", size), "movieId")
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                "movieId", "n_ratings", "mean_rating")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    with _few_state_partitions(spark):
        return _batch_sink(ratings, checkpoint, write_batch, output_mode="update")


def read_window_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest version of every (window, movie) row written by :func:`window_stats_query`."""
    rows = spark.read.schema(WINDOW_SCHEMA).parquet(out_dir)
    latest = rows.groupBy("window_start", "movieId").agg(
        F.max_by(F.struct("window_end", "n_ratings", "mean_rating"), F.col("batch_id")).alias("r")
    )
    return latest.select("window_start", "r.window_end", "movieId", "r.n_ratings", "r.mean_rating")


def stream_window_stats(spark: SparkSession, source: MessageSource, out_dir: str, checkpoint: str,
                        size: str = WINDOW_SIZE, delay: str = WINDOW_DELAY) -> DataFrame:
    """Run the windowed statistics; returns every window's latest row."""
    _run(window_stats_query(spark, source, out_dir, checkpoint, size, delay))
    return read_window_stats(spark, out_dir)


# --- The whole streaming job ---------------------------------------------------------------------


def activity_stream_run(spark: SparkSession, source: MessageSource, out_dir: str) -> DataFrame:
    """Archive, quarantine and typed tables from one source, each with its own checkpoint under ``out_dir``.

    Returns one row per sink with its row count.
    """
    out_dir = out_dir.rstrip("/")
    queries = [
        archive_query(spark, source, f"{out_dir}/raw_archive", f"{out_dir}/_checkpoints/raw_archive"),
        _file_sink(quarantine(source.read(spark)), f"{out_dir}/quarantine", f"{out_dir}/_checkpoints/quarantine"),
        typed_tables_query(spark, source, f"{out_dir}/tables", f"{out_dir}/_checkpoints/tables"),
    ]
    for q in queries:
        _run(q)
    counts = [
        read_archive(spark, f"{out_dir}/raw_archive").agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit("raw_archive").alias("sink"), "n_rows"),
        spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{out_dir}/quarantine").agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit("quarantine").alias("sink"), "n_rows"),
    ]
    for kind in ROUTES:
        counts.append(
            read_typed_table(spark, f"{out_dir}/tables", kind).agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(kind).alias("sink"), "n_rows")
        )
    return stack(counts)


# --- Monitoring over the landed messages --------------------------------------------------------


def stream_kind_counts(messages: DataFrame) -> DataFrame:
    """Per (UTC day of ts, kind): messages, distinct events and quarantined rows."""
    parsed = messages.withColumn("__doc", F.explode(F.array(payload_object())))  # once, not for each condition on it
    classed = parsed.withColumn("__q", quarantine_reason(F.col("__doc")).isNotNull()).withColumn("day", utc_day("ts"))
    return classed.groupBy("day", "kind").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_distinct("event_id").alias("n_events"),
        F.count_if("__q").alias("n_quarantined"),
    )


def stream_late_arrivals(messages: DataFrame, delay_seconds: int = 3600) -> DataFrame:
    """Per UTC day of ts: distinct events, those published more than the delay after ts, and the largest lateness."""
    events = messages.dropDuplicates(["event_id"]).select(
        utc_day("ts").alias("day"),
        ((F.unix_micros("published_at") - F.unix_micros("ts")) / F.lit(1_000_000.0)).alias("lateness"),
    )
    return events.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("lateness") > delay_seconds).alias("n_late"),
        F.max("lateness").alias("max_lateness_s"),
    )


# --- Upserts into the batch tables ----------------------------------------------------------------


def merge_ratings(batch_ratings: DataFrame, stream_ratings: DataFrame) -> DataFrame:
    """Latest rating per (userId, movieId) over the batch table and streamed rating events.

    Greatest timestamp wins; on equal timestamps a streamed row beats a batch
    row, a larger event_id a smaller one, and among batch rows the larger
    rating. Stream rows are taken once per event_id, so re-applying the same
    messages changes nothing.
    """
    batch = batch_ratings.filter(F.col("rating").isNotNull()).select(
        "userId", "movieId", "rating", "timestamp", F.lit(0).alias("__s"), F.lit(None).cast("bigint").alias("__e"),
        F.lit("batch").alias("source"),
    )
    stream = stream_ratings.dropDuplicates(["event_id"]).select(
        "userId", "movieId", "rating", "timestamp", F.lit(1).alias("__s"), F.col("event_id").alias("__e"),
        F.lit("stream").alias("source"),
    )
    rows = batch.unionByName(stream)
    key = F.struct("timestamp", "__s", F.coalesce("__e", F.lit(-(2**63))), "rating")
    winner = rows.groupBy("userId", "movieId").agg(F.max_by(F.struct("rating", "timestamp", "source"), key).alias("w"))
    return winner.select("userId", "movieId", "w.rating", "w.timestamp", "w.source")


def merge_catalog(batch: DataFrame, messages: DataFrame, value_cols: list[str]) -> DataFrame:
    """Upsert catalog rows by movieId: the latest message (by ts, then event_id) replaces or adds a row."""
    stream = messages.dropDuplicates(["event_id"]).select(
        "movieId", *value_cols, F.lit(1).alias("__s"), "ts", "event_id", F.lit("stream").alias("source")
    )
    base = batch.select(
        "movieId", *value_cols, F.lit(0).alias("__s"), F.lit(None).cast("timestamp").alias("ts"),
        F.lit(None).cast("bigint").alias("event_id"), F.lit("batch").alias("source"),
    )
    rows = base.unionByName(stream)
    key = F.struct("__s", "ts", "event_id")
    winner = rows.groupBy("movieId").agg(F.max_by(F.struct(*value_cols, "source"), key).alias("w"))
    return winner.select("movieId", *[F.col(f"w.{c}").alias(c) for c in value_cols], "w.source")


def stream_ratings_merge(spark: SparkSession, batch_ratings: DataFrame, source: MessageSource, out_dir: str) -> DataFrame:
    """Load streamed ratings once per event, upsert them into the rating table; returns the merged table."""
    tables = stream_load_tables(spark, source, f"{out_dir}/stream_tables", f"{out_dir}/_checkpoints/stream_tables")
    merge_ratings(batch_ratings, tables["ratings"]).write.mode("overwrite").parquet(f"{out_dir}/ratings")
    return spark.read.parquet(f"{out_dir}/ratings")


def stream_catalog_merge(spark: SparkSession, movies: DataFrame, links: DataFrame, source: MessageSource,
                         out_dir: str) -> DataFrame:
    """Upsert streamed movie and link records into the catalog tables; returns the merged movie table."""
    tables = stream_load_tables(spark, source, f"{out_dir}/stream_tables", f"{out_dir}/_checkpoints/stream_tables")
    merge_catalog(movies, tables["movies"], ["title", "genres"]).write.mode("overwrite").parquet(f"{out_dir}/movies")
    merge_catalog(links, tables["links"], ["imdbId", "tmdbId"]).write.mode("overwrite").parquet(f"{out_dir}/movie_links")
    return spark.read.parquet(f"{out_dir}/movies")


def archive_tag_features(spark: SparkSession, tags: DataFrame, archive_dir: str, out_dir: str) -> DataFrame:
    """Tag features over the batch tags plus the valid tag events of the raw archive, each event once.

    Writes the feature table to ``out_dir`` and returns it read back.
    """
    from tidemill.plans.ratings import combined_tag_features

    events = decode_route(read_archive(spark, archive_dir), "tags").dropDuplicates(["event_id"])
    combined_tag_features(tags, events).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)
