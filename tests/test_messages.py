"""Tests for message decoding, encoding and validation. The corrupted payloads are synthetic."""

import json

import pytest

from feederlake.jobs.screening import FeedValidation
from feederlake.queries.common_sql import select_latest_records
from feederlake.queries.messages import publish_messages
from feederlake.schemas import EVENTS, MESSAGE_FIELDS, READINGS
from feederlake.sources import codec
from feederlake.sources.topics import Broker, FileTopic, from_kafka_records
from tests.builders import (
    NOON,
    at,
    collect_by_key,
    make_event,
    make_df,
    message,
    raw_events,
)
from tests.compare import assert_same_frames, run_sql

MALFORMED_PAYLOADS = [
    None,
    b"",
    b"null",
    b"12",
    b'[{"evento_id": "a"}]',
    b'{"evento_id": "a", "status": "AT',
    b'{"evento_id": "a"} trailing',
    b'{"evento_id": "a"}, {"evento_id": "b"}',
    b'{"evento_id": "a"}, "more": 1',
    b'{"evento_id": "a", "status": {"x": tru}}',
    b'{"evento_id":"a"}],"closed":true}',
    b'{"evento_id":"b"}],"x":[1',
    b'{"evento_id":"c"},{}],"closed":true,"x":[1',
    b"{'evento_id': 'a'}",
    b'{"evento_id": "a", "tensao_kv": NaN}',
    b'{"evento_id": "\xff"}',
]


def make_messages_df(spark, payloads):
    return make_df(spark, MESSAGE_FIELDS, map(message, payloads))


def test_malformed_payloads_parse_to_null_fields(spark):
    parsed_df = codec.parse_messages(
        make_messages_df(spark, MALFORMED_PAYLOADS), EVENTS
    )
    expected = [(False, False, *[None] * len(EVENTS.fields))] * len(MALFORMED_PAYLOADS)
    assert (
        parsed_df.select("is_readable", "has_wrong_type", *EVENTS.fields).collect()
        == expected
    )


def test_type_mismatch_does_not_affect_other_fields(spark):
    payloads = [
        b'{"clientes_afetados": "n/d", "evento_id": "text", "tensao_kv": 13}',
        b'{"clientes_afetados": 3000000000, "evento_id": "huge", "tensao_kv": 13}',
        b'{"clientes_afetados": {"tensao_kv": 1}, "evento_id": "nested", "tensao_kv": 13}',
        b'\n{ "tensao_kv": 1.3e1,\n"extra": {"evento_id": [1]}, "evento_id": "\\u00e9" } ',
        b'{"evento_id": 7, "TENSAO_KV": 13, "clientes_afetados": null}',
    ]
    parsed_df = codec.parse_messages(make_messages_df(spark, payloads), EVENTS)
    assert collect_by_key(
        parsed_df, "evento_id", "clientes_afetados", "tensao_kv", "has_wrong_type"
    ) == {
        **dict.fromkeys(["text", "huge", "nested"], (None, 13.0, True)),
        "é": (None, 13.0, False),
        "7": (None, None, False),
    }


def test_lineage_dates_use_broker_timestamp_in_utc(spark):
    late_df = make_df(
        spark, MESSAGE_FIELDS, [message(make_event("e"), at(days=17, hours=12))]
    )
    row = codec.decode(late_df, EVENTS).first()
    assert (row["_kafka_key"], row["_ano"], row["_mes"], row["_dia"]) == (
        "S1",
        2026,
        2,
        1,
    )


def test_publish_and_decode_round_trip_preserves_values(spark, tmp_path):
    special_text = 'São "Tomé"\n\\ \x00 😀' * 500
    events_df = raw_events(
        spark, [make_event("e", alimentador_nome=special_text, tensao_kv=0.1 + 0.2), {}]
    )
    topic = FileTopic(spark, str(tmp_path / "topic"))
    for _ in range(2):
        topic.publish(codec.encode(events_df, EVENTS))
    decoded_df = codec.decode(topic.snapshot(), EVENTS)
    assert_same_frames(
        decoded_df.select(*EVENTS.fields),
        events_df.union(events_df).select(*EVENTS.fields),
    )
    assert (
        decoded_df.select("_kafka_partition", "_kafka_offset").distinct().count() == 4
    )


@pytest.mark.parametrize("tables", ["folder", "awkward_folder"])
def test_published_messages_contain_latest_payloads_in_schema_order(
    spark, request, tables
):
    folder = request.getfixturevalue(tables)
    published = publish_messages(spark, folder).collect()
    actual = {
        (row.kind, row.record_id): (
            row.msg_key,
            list(json.loads(row.msg_value).items()),
        )
        for row in published
    }
    expected = {}
    for feed, raw_table in ((EVENTS, "grid_events"), (READINGS, "meter_readings")):
        _, rows = run_sql(select_latest_records(raw_table, feed.id_field), folder)
        for payload in (dict(zip(feed.fields, row)) for row in rows):
            expected_message = (payload[feed.key_field], list(payload.items()))
            expected[feed.kind, payload[feed.id_field]] = expected_message
    assert len(published) == len(expected)
    assert actual == expected
    assert not any("\\u00e" in row.msg_value for row in published)


def test_round_trip_preserves_infinite_floats_and_infinity_strings(spark):
    edge_case_values = {
        "corrente_a": float("inf"),
        "tensao_kv": float("-inf"),
        "status": "Infinity",
        "municipio": '"tensao_kv":"Infinity"',
    }
    encoded_df = codec.encode(
        raw_events(spark, [make_event("a", **edge_case_values)]), EVENTS
    )
    assert (
        codec.parse_messages(encoded_df, EVENTS)
        .select(*edge_case_values)
        .first()
        .asDict()
        == edge_case_values
    )


def test_quarantine_stores_first_rejection_reason_and_raw_payload(spark, lake):
    payloads = [
        make_event("sound", extra="ignored"),
        b"\xff",
        make_event("missing_field", severidade=None, timestamp_evento="soon"),
        make_event("bad_time", timestamp_evento="soon", status="ativo"),
        make_event("unknown_label", status="ativo", tensao_kv="n/d"),
        make_event("wrong_type", tensao_kv="n/d"),
    ]
    validation = FeedValidation(lake, EVENTS)
    validation.run(make_messages_df(spark, payloads))
    assert [row.evento_id for row in validation.accepted().collect()] == ["sound"]
    rejected = collect_by_key(
        validation.quarantine(), "reason", "record_id", "msg_value"
    )
    assert rejected.pop("unreadable") == (None, b"\xff")
    raw_payloads = {
        payload["evento_id"]: message(payload)["msg_value"] for payload in payloads[2:]
    }
    assert rejected == {
        reason: (reason, raw_payload) for reason, raw_payload in raw_payloads.items()
    }


def test_plaintext_broker_reads_from_earliest_and_tolerates_data_loss(spark):
    broker = Broker.from_environment({"KAFKA_BOOTSTRAP_SERVERS": "broker.example:9092"})
    topic = broker.topic(spark, READINGS)
    options = topic.read_options()
    assert topic.batch_messages == 10_000
    assert (options["startingOffsets"], options["failOnDataLoss"]) == (
        "earliest",
        "false",
    )
    assert "kafka.security.protocol" not in options


def test_read_options_include_topic_names_and_extra_options(spark):
    extra_options = {"kafka.request.timeout.ms": "5000", "startingOffsets": "latest"}
    broker = Broker(
        "broker.example:9092",
        topic_names={"event": "scada"},
        extra_options=extra_options,
    )
    event_options, reading_options = (
        broker.topic(spark, feed).read_options() for feed in (EVENTS, READINGS)
    )
    assert event_options.items() >= {"subscribe": "scada", **extra_options}.items()
    assert reading_options["subscribe"] == "rede.leituras"


def test_password_is_escaped_and_omitted_from_repr():
    # These are dummy credentials.
    broker = Broker("broker.example:9092", "someone", 'made"up')
    options = broker.options()
    assert options["kafka.security.protocol"] == "SASL_SSL"
    assert options["kafka.sasl.jaas.config"].endswith('"made\\"up";')
    assert "made" not in repr(broker)


@pytest.mark.parametrize(
    "environment",
    [{}, {"KAFKA_BOOTSTRAP_SERVERS": "broker.example", "KAFKA_SASL_USERNAME": "x"}],
)
def test_incomplete_broker_config_raises(environment):
    with pytest.raises(ValueError):
        Broker.from_environment(environment)


def test_kafka_records_are_mapped_to_message_schema(spark):
    schema = {
        name.removeprefix("msg_"): dtype for name, dtype in MESSAGE_FIELDS.items()
    }
    kafka_df = make_df(
        spark, schema | {"timestampType": "int"}, [(b"k", b"{}", "t", 1, 2, NOON, 0)]
    )
    assert dict(from_kafka_records(kafka_df).dtypes) == MESSAGE_FIELDS
