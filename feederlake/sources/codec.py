"""Message serialization and deserialization. Values are UTF-8 JSON objects; keys are UTF-8 text."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    dayofmonth,
    from_json,
    get,
    inline,
    lit,
    make_valid_utf8,
    month,
    regexp_replace,
    size,
    struct,
    to_json,
    try_validate_utf8,
    when,
    year,
)

from feederlake.functions.basics import build_struct
from feederlake.functions.times import utc_date
from feederlake.schemas import Feed, to_ddl

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}
# The sentinel field name is random so that a payload cannot spoof it.
_SENTINEL = f"seal_{uuid.uuid4().hex}"


def parse_messages(messages: DataFrame, feed: Feed) -> DataFrame:
    """Parse each message, adding the feed's payload fields and two validation flags.

    `is_readable` is true if the value is exactly one well-formed JSON object; otherwise all payload
    fields are null. `has_wrong_type` is true if a field is null because of a type mismatch.
    """
    # Spark's parser stops at the first closing brace and may return partial results after an error,
    # so wrap the value in an array, followed by a sentinel. If the parsed array has exactly those
    # two elements, the value is well-formed and has not altered the surrounding JSON structure.
    # This parses and validates in a single pass.
    json_text = try_validate_utf8(col("msg_value").cast("string"))
    wrapped = concat(
        lit(f'{{"{_SENTINEL}":['),
        json_text,
        lit(f',{{"{_SENTINEL}":true}}],"closed":true}}'),
    )
    element_ddl = to_ddl({**feed.fields, _SENTINEL: "boolean"})
    schema = f"{_SENTINEL} array<struct<{element_ddl}>>, closed boolean, misfit string"
    parsed = messages.withColumn(
        "_frame", from_json(wrapped, schema, _STRICT_JSON_OPTIONS)
    )

    wrapper = col("_frame")
    elements = wrapper[_SENTINEL]
    is_well_formed = (
        wrapper.closed & (size(elements) == 2) & get(elements, 1)[_SENTINEL]
    )
    payload = when(is_well_formed, get(elements, 0))
    is_readable = payload.isNotNull()
    has_wrong_type = is_readable & wrapper.misfit.isNotNull()
    parse_result = build_struct(
        _payload=payload, is_readable=is_readable, has_wrong_type=has_wrong_type
    )
    # The generator blocks predicate pushdown, so downstream filters cannot trigger a second parse.
    with_flags = parsed.select(*messages.columns, inline(array(parse_result)))
    return with_flags.select("*", "_payload.*").drop("_payload", _SENTINEL)


def with_broker_lineage(parsed: DataFrame, feed: Feed) -> DataFrame:
    """Select the payload fields, Kafka metadata and UTC date parts of the broker timestamp."""
    message_date = utc_date(col("msg_timestamp"))
    return parsed.select(
        *feed.fields,
        _decode_utf8("msg_key").alias("_kafka_key"),
        col("msg_partition").alias("_kafka_partition"),
        col("msg_offset").alias("_kafka_offset"),
        col("msg_timestamp").alias("_kafka_timestamp"),
        col("msg_topic").alias("_kafka_topic"),
        year(message_date).alias("_ano"),
        month(message_date).alias("_mes"),
        dayofmonth(message_date).alias("_dia"),
    )


def decode(messages: DataFrame, feed: Feed) -> DataFrame:
    """Deserialize each message into one row, even if malformed. Supports batch and streaming."""
    return with_broker_lineage(parse_messages(messages, feed), feed)


def with_load_lineage(
    decoded: DataFrame, ingested_at: Column, batch_id: int
) -> DataFrame:
    """Add the ingestion timestamp and batch ID to decoded messages to produce raw table rows."""
    batch_id_col = lit(batch_id).cast("bigint")
    return decoded.withColumns(
        {"_ingest_timestamp": ingested_at, "_batch_id": batch_id_col}
    )


def encode(df: DataFrame, feed: Feed) -> DataFrame:
    """Serialize each row as a keyed message with all payload fields in order, including nulls.

    Infinity is written as a number that overflows a double. JSON has no numeric representation of
    NaN, so it is written as a string and decodes to null.
    """
    double_fields_pattern = "|".join(
        name for name, sql_type in feed.fields.items() if sql_type == "double"
    )
    payload = to_json(struct(*feed.fields), {"ignoreNullFields": "false"})
    payload = regexp_replace(
        payload,
        f'"(-?)Infinity"(?<="(?:{double_fields_pattern})":"-?Infinity")',
        "$1\\1e999",
    )
    return df.select(
        col(feed.key_field).cast("binary").alias("msg_key"),
        payload.cast("binary").alias("msg_value"),
    )


def as_text(messages: DataFrame) -> DataFrame:
    """Decode message keys and values as UTF-8, replacing invalid bytes with U+FFFD."""
    return messages.withColumns(
        {name: _decode_utf8(name) for name in ("msg_key", "msg_value")}
    )


def _decode_utf8(col_name: str) -> Column:
    return make_valid_utf8(col(col_name).cast("string"))
