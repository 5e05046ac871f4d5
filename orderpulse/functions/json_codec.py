"""JSON at the edges: stored payloads, topic messages and serialised events.

Inside the jobs events are typed columns; JSON only appears where data arrives
from or leaves for a text store. Decoding follows three rules: absent fields,
JSON ``null`` and values of the wrong type become NULL; a bare ``NaN`` (which the
stream layer once wrote for unknown customers) becomes NULL; and a value that is
not one complete JSON object is flagged and yields no fields at all.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, VariantType

from orderpulse import schemas as sc
from orderpulse.functions.columns import nan_to_null
from orderpulse.functions.scores import resolve_score
from orderpulse.functions.times import TIME_TEXT_FORMAT, parse_time_text

CORRUPT = "_corrupt_record"
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowNonNumericNumbers": "true",
}
STRICT_OPTIONS = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}

ORDER_TEXT_FIELDS = ("order_id", "customer_id", "customer_state", "customer_city", "order_status")

# Stored payloads: the batch order, review and stream order shapes together.
# Scores are read as numbers of any kind and checked for being whole afterwards.
STORED_PAYLOAD_JSON = StructType(
    [StructField(n, VariantType()) for n in ORDER_TEXT_FIELDS]
    + [
        StructField("order_value", DoubleType()),
        StructField("freight_value", DoubleType()),
        StructField("item_count", LongType()),
        StructField("items", sc.ITEMS),
        StructField("product_category", VariantType()),
        StructField("review_score", DoubleType()),
        StructField("col4", DoubleType()),
        StructField("review_id", VariantType()),
        StructField(CORRUPT, StringType()),
    ]
)

TOPIC_PAYLOAD_JSON = StructType(
    [StructField(n, VariantType()) for n in ORDER_TEXT_FIELDS]
    + [
        StructField("order_value", DoubleType()),
        StructField("freight_value", DoubleType()),
        StructField("item_count", LongType()),
        StructField("product_category", VariantType()),
    ]
)

TOPIC_VALUE_JSON = StructType(
    [
        StructField("event_id", VariantType()),
        StructField("event_type", VariantType()),
        StructField("occurred_at", VariantType()),
        StructField("ingested_at", VariantType()),
        StructField("source", VariantType()),
        StructField("payload", TOPIC_PAYLOAD_JSON),
        StructField(CORRUPT, StringType()),
    ]
)

def _text(c: Column) -> Column:
    """A JSON string as text; a value of any other type is NULL."""
    return F.when(F.schema_of_variant(c) == "STRING", F.try_variant_get(c, "$", "string"))


def _whole(c: Column) -> Column:
    """An integral number as INT; fractions, NaN and out-of-range values are NULL."""
    return F.when((c == F.floor(c)) & c.between(-2147483648.0, 2147483647.0), c).try_cast("int")


def is_json_object(raw: Column) -> Column:
    """True when ``raw`` is one complete JSON object.

    A parser stops after the first value it can read, so the text is read inside two
    frames that must both close: as the only element of an array and as an object's only
    field. Each frame alone accepts some texts that the other rejects. No field of the object
    is wanted here, so the parser only skips over them.
    """
    listed = F.from_json(F.concat(F.lit("["), raw, F.lit("]")), "array<struct<_:string>>", STRICT_OPTIONS)
    held = F.from_json(F.concat(F.lit('{"v":'), raw, F.lit("}")), "struct<v:struct<_:string>>", STRICT_OPTIONS)
    return F.coalesce((F.size(listed) == 1) & F.get(listed, F.lit(0)).isNotNull() & held["v"].isNotNull(), F.lit(False))


def parse_payload(raw: Column | str) -> Column:
    """Parse a stored payload with the payload schema (a corrupt-record field included)."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    return F.from_json(raw, STORED_PAYLOAD_JSON, JSON_OPTIONS)


def typed_payload(parsed: Column, ok: Column) -> Column:
    """The cleaned payload struct from an already parsed payload, plus ``malformed``.

    Fields: order fields, ``items`` in stored order, ``review_score`` and ``col4``
    as whole numbers, the resolved ``score`` (review_score unless absent or 0,
    then col4, as a double) and ``review_id``. ``parsed`` and ``ok`` (the
    payload is a JSON object) should be columns of their own, as
    ``decode_payload`` arranges: Spark does not share a subexpression that only
    occurs inside conditional branches, so an inline parse would run, and be
    planned, once per field.
    """

    def field(expr: Column, name: str) -> Column:
        return F.when(ok, expr).alias(name)

    rs, legacy = nan_to_null(parsed["review_score"]), nan_to_null(parsed["col4"])
    return F.struct(
        (~ok).alias("malformed"),
        *[field(_text(parsed[n]), n) for n in ORDER_TEXT_FIELDS],
        field(nan_to_null(parsed["order_value"]), "order_value"),
        field(nan_to_null(parsed["freight_value"]), "freight_value"),
        field(parsed["item_count"], "item_count"),
        field(parsed["items"], "items"),
        field(_text(parsed["product_category"]), "product_category"),
        field(_whole(rs), "review_score"),
        field(_whole(legacy), "col4"),
        field(resolve_score(rs, legacy), "score"),
        field(_text(parsed["review_id"]), "review_id"),
    )


@lru_cache(maxsize=None)
def _decode_columns(raw: str, out: str, kind: str) -> tuple[Column, Column, Column]:
    """The three projection steps of a decode, built once per (column, kind).

    Column expressions are unresolved trees, so they can be reused across
    DataFrames; a streaming job builds them once instead of per micro-batch.
    """
    parse, typed = (parse_payload, typed_payload) if kind == "payload" else (parse_topic_value, typed_topic_value)
    parsed, ok = f"__{out}_json", f"__{out}_ok"
    return (
        parse(F.col(raw)).alias(parsed),
        is_json_object(F.col(raw).cast("string")).alias(ok),
        typed(F.col(parsed), F.col(ok)).alias(out),
    )


def _decode(df: DataFrame, raw: str, out: str, kind: str) -> DataFrame:
    """Parse ``raw`` once, flag JSON objects once, then build the typed struct."""
    parse_col, ok_col, typed_col = _decode_columns(raw, out, kind)
    keep = [c for c in df.columns if c != out]
    return (
        df.select(*keep, parse_col, ok_col)
        .select(*keep, typed_col)
    )


def decode_payload(df: DataFrame, raw: str = "payload", out: str = "p") -> DataFrame:
    """Add ``out``: the decoded payload of column ``raw``, parsed once per row."""
    return _decode(df, raw, out, "payload")


def parse_topic_value(raw: Column | str) -> Column:
    """Parse a topic message value (UTF-8 bytes or text) with the message schema."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    return F.from_json(raw.cast("string"), TOPIC_VALUE_JSON, JSON_OPTIONS)


def typed_topic_value(parsed: Column, ok: Column) -> Column:
    """The decoded message struct (``parsed`` flag and event fields) from an
    already parsed value; times are read from ``yyyy-MM-dd HH:mm:ss[.ffffff]``."""
    p = parsed["payload"]

    def field(expr: Column, name: str) -> Column:
        return F.when(ok, expr).alias(name)

    return F.struct(
        ok.alias("parsed"),
        field(_text(parsed["event_id"]), "event_id"),
        field(_text(parsed["event_type"]), "event_type"),
        field(parse_time_text(_text(parsed["occurred_at"]), require_time=True), "occurred_at"),
        field(parse_time_text(_text(parsed["ingested_at"]), require_time=True), "ingested_at"),
        field(_text(parsed["source"]), "source"),
        *[field(_text(p[n]), n) for n in ORDER_TEXT_FIELDS],
        field(nan_to_null(p["order_value"]), "order_value"),
        field(nan_to_null(p["freight_value"]), "freight_value"),
        field(p["item_count"], "item_count"),
        field(_text(p["product_category"]), "product_category"),
    )


def decode_topic_value(df: DataFrame, raw: str = "value", out: str = "d") -> DataFrame:
    """Add ``out``: the decoded message of column ``raw``, parsed once per row."""
    return _decode(df, raw, out, "topic")


def encode_event_json(envelope: list[Column], payload: list[Column], keep_nulls: bool,
                      time_format: str = TIME_TEXT_FORMAT) -> Column:
    """Serialise an event as JSON text with a nested ``payload`` object.

    ``keep_nulls=False`` leaves NULL fields out (the batch layer); ``True`` writes
    them as ``null`` (the stream layer). Doubles that are NaN are written as null,
    never as a bare ``NaN``.
    """
    return F.to_json(
        F.struct(*envelope, F.struct(*payload).alias("payload")),
        {
            "ignoreNullFields": "false" if keep_nulls else "true",
            "timestampNTZFormat": time_format,
            "timestampFormat": time_format,
        },
    )
