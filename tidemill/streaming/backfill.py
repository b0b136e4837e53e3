"""Repairs the typed tables from the raw archive after the load of them has been down.

The archive keeps every message, so an event that is missing from its table can
be decoded again. Nothing needs to be known about the outage.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators.relational import stack
from tidemill.session import checkpoint_root
from tidemill.streaming.jobs import read_archive
from tidemill.streaming.messages import ROUTES, decode_route, utc_day
from tidemill.streaming.typed_tables import create_typed_table, read_typed_rows, write_batch


def archive_backfill(spark: SparkSession, archive_dir: str, tables_dir: str) -> DataFrame:
    """Load every valid archived event that its table lacks, once; stored rows stay as they are.

    Returns per kind and UTC day of ``ts`` the valid events archived and those that
    were added. A run that fails can be repeated: it goes on with what is still missing.

    The first pass over the archive keeps only event ids and days; the messages
    are read again on the days where some are missing.
    """
    checkpoint_root(spark)
    with ThreadPoolExecutor(len(ROUTES)) as pool:  # the small tables would leave most of a cluster idle one by one
        return stack(list(pool.map(lambda kind: _repair(spark, archive_dir, f"{tables_dir}/{kind}", kind), ROUTES)))


def _repair(spark: SparkSession, archive_dir: str, path: str, kind: str) -> DataFrame:
    """Load what one table lacks; returns its rows of the report."""
    create_typed_table(spark, path, kind)
    stored = read_typed_rows(spark, path, kind)
    known = stored.select("event_id", F.lit(True).alias("known"))
    archived = read_archive(spark, archive_dir, kind)
    events = decode_route(archived, kind).select("event_id", utc_day("ts").alias("day")).distinct()
    events = events.join(known, "event_id", "left").select("event_id", "day", F.col("known").isNull().alias("missing")).checkpoint()
    missing = events.where("missing")
    days = [r.day for r in missing.select("day").distinct().collect()]
    if days:
        # Batches of the stream count up from 0, those of repairs down from -2.
        lowest = stored.agg(F.min("batch_id")).first()[0]
        rows = decode_route(archived.where(F.col("day").isin(days)), kind).dropDuplicates(["event_id"])
        write_batch(rows.join(missing, "event_id", "left_semi"), path, min(lowest or 0, -1) - 1)
    return events.groupBy("day").agg(F.count("*").alias("n_events"), F.count_if("missing").alias("n_added")).select(
        F.lit(kind).alias("kind"), "day", "n_events", "n_added")
