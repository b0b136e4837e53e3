"""The app activity stream: message schema, typed routes and the quarantine.

A message is ``(event_id, ts, published_at, kind, payload)`` with one record
of its kind encoded as a JSON object in ``payload``. Decoding parses the JSON
once into a VARIANT and checks every field's JSON type: ids and timestamps
must be JSON integers, ratings JSON numbers, texts JSON strings. A message
that fits no route goes to the quarantine with a reason, so bad input never
stops a stream. All of it is stateless and works the same on a batch or a
streaming DataFrame.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

MESSAGE_SCHEMA = StructType(
    [
        StructField("event_id", LongType()),
        StructField("ts", TimestampType()),
        StructField("published_at", TimestampType()),
        StructField("kind", StringType()),
        StructField("payload", StringType()),
    ]
)
MESSAGE_COLUMNS = MESSAGE_SCHEMA.fieldNames()

INTEGER, NUMBER, TEXT = "integer", "number", "text"
SPARK_TYPE = {INTEGER: "long", NUMBER: "double", TEXT: "string"}
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# Fields of each record kind: (name, JSON type, required).
ROUTES = {
    "ratings": [("userId", INTEGER, True), ("movieId", INTEGER, True), ("rating", NUMBER, True), ("timestamp", INTEGER, True)],
    "tags": [("userId", INTEGER, True), ("movieId", INTEGER, True), ("tag", TEXT, True), ("timestamp", INTEGER, True)],
    "movies": [("movieId", INTEGER, True), ("title", TEXT, True), ("genres", TEXT, True)],
    "links": [("movieId", INTEGER, True), ("imdbId", TEXT, True), ("tmdbId", INTEGER, False)],
}
UNKNOWN_KIND, BAD_PAYLOAD = "unknown_kind", "bad_payload"


@dataclass
class MessageSource:
    """Where the activity topic is read from: a path (glob allowed) of files in ``fmt``.

    ``max_files_per_trigger`` bounds each micro-batch; files are taken oldest first.
    """

    path: str
    fmt: str = "parquet"
    max_files_per_trigger: int | None = None
    options: dict = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        """The message stream under the declared schema (never inferred)."""
        reader = spark.readStream.schema(MESSAGE_SCHEMA).format(self.fmt).options(**self.options)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        return reader.load(self.path).select(*MESSAGE_COLUMNS)

    def read_batch(self, spark: SparkSession) -> DataFrame:
        """All messages currently at the source, as a batch DataFrame."""
        return spark.read.schema(MESSAGE_SCHEMA).format(self.fmt).options(**self.options).load(self.path)


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def _json_type(doc: Column, name: str) -> Column:
    return F.schema_of_variant(F.variant_get(doc, f"$.{name}", "variant"))


def _type_ok(json_type: Column, kind: str) -> Column:
    if kind == INTEGER:
        return json_type.isin(*_INTEGER_TYPES)
    if kind == NUMBER:
        return json_type.isin(*_INTEGER_TYPES, "FLOAT", "DOUBLE") | json_type.startswith("DECIMAL")
    return json_type == "STRING"


def payload_object() -> Column:
    """The payload as a variant; NULL unless it is one JSON value and nothing else.

    The parser stops after the first value, so text behind it shows only when the payload stands inside another value.
    """
    payload = F.col("payload")
    inside = [F.try_parse_json(F.concat(F.lit(a), payload, F.lit(b))) for a, b in (("[", "]"), ('{"d":', "}"))]
    return F.when(inside[0].isNotNull() & inside[1].isNotNull(), F.try_parse_json(payload))


def route_valid(kind: str, doc: Column = None) -> Column:
    """True when the message is of ``kind`` exactly and its payload holds that kind's fields."""
    doc = payload_object() if doc is None else doc
    cond = (F.col("kind") == kind) & doc.isNotNull()
    for name, json_type, required in ROUTES[kind]:
        t = _json_type(doc, name)
        ok = _type_ok(t, json_type)
        cond = cond & (F.coalesce(ok, F.lit(False)) if required else (t.isNull() | (t == "VOID") | ok))
    return cond


def decode_route(messages: DataFrame, kind: str) -> DataFrame:
    """Valid messages of ``kind`` as typed rows: event_id, ts and the record's fields.

    Only payloads of that kind are parsed, and each once: as an array's element the document is
    computed before the conditions on it, which would otherwise each repeat the parser.
    """
    parsed = messages.filter(F.col("kind") == kind).withColumn("__doc", F.explode(F.array(payload_object())))
    fields = [
        F.try_variant_get(F.col("__doc"), f"$.{name}", SPARK_TYPE[t]).alias(name) for name, t, _ in ROUTES[kind]
    ]
    return parsed.filter(route_valid(kind, F.col("__doc"))).select("event_id", "ts", *fields)


def quarantine_reason(doc: Column | None = None) -> Column:
    """``unknown_kind``, ``bad_payload`` or NULL (the message fits a route)."""
    doc = payload_object() if doc is None else doc
    reason = F.when(~F.col("kind").isin(*ROUTES) | F.col("kind").isNull(), F.lit(UNKNOWN_KIND))
    for kind in ROUTES:
        reason = reason.when(F.col("kind") == kind, F.when(~route_valid(kind, doc), F.lit(BAD_PAYLOAD)))
    return reason


def quarantine(messages: DataFrame) -> DataFrame:
    """Messages no route accepts, unchanged, with the reason."""
    parsed = messages.withColumn("__doc", F.explode(F.array(payload_object())))
    return parsed.withColumn("reason", quarantine_reason(F.col("__doc"))).filter(F.col("reason").isNotNull()).select(
        "event_id", "ts", "kind", "payload", "reason"
    )
