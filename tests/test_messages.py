"""Tests for the Avro wire format. The corrupted payloads are synthetic."""

import json
import random
import struct
from datetime import datetime
from itertools import product

import pytest
from pyspark.errors import PySparkException
from gaugewell.operators.messages import (
    decode_messages,
    encode_messages,
    preview_messages,
)
from gaugewell.plans.ingestion import queries as ingestion
from gaugewell.schemas import READING_COLUMNS, WRITER_SCHEMAS
from tests.builders import (
    INF,
    NAN,
    encode_avro_long,
    make_message,
    make_messages_df,
    payload_of,
    make_reading,
    make_readings_df,
    write_dataset,
)
from tests.compare import assert_matches_sql

HEADER = bytes.fromhex("0000000001")
IDENTIFIERS_HEX = "047231" "146465766963652d303031" "1654454d5045524154555245"
UNIT, MILLIS = "0e63656c73697573", "f6d18fa59863"
PAYLOAD = HEADER + bytes.fromhex(IDENTIFIERS_HEX + "020000000000803540" + UNIT + MILLIS)
FIELDS = (
    "r1",
    "device-001",
    "TEMPERATURE",
    21.5,
    "celsius",
    datetime(2024, 1, 1, 0, 0, 0, 123000),
)
PAYLOAD_WITHOUT_TIMESTAMP = PAYLOAD.removesuffix(bytes.fromhex(MILLIS))
STATUS_CASES = [
    (PAYLOAD, "ok"),
    (PAYLOAD + b"trailing bytes", "ok"),
    (HEADER + b"\x84" + b"\x80" * 8 + b"\x00" + PAYLOAD[6:], "ok"),
    (PAYLOAD_WITHOUT_TIMESTAMP + encode_avro_long(0), "ok"),
    (PAYLOAD_WITHOUT_TIMESTAMP + encode_avro_long(253_402_300_799_999), "ok"),
    (None, "no_header"),
    (b"", "no_header"),
    (HEADER[:4], "no_header"),
    (b"\x01" + PAYLOAD[1:], "no_header"),
    (b"\x00\xff\xff\xff\xff" + PAYLOAD[5:], "unknown_schema"),
    *((PAYLOAD[:length], "bad_record") for length in range(5, len(PAYLOAD))),
    (HEADER + b"\x84" + b"\x80" * 9 + b"\x00" + PAYLOAD[6:], "bad_record"),
    (HEADER + encode_avro_long(-2) + PAYLOAD[6:], "bad_record"),
    (HEADER + encode_avro_long(2**63 - 1) + PAYLOAD[6:], "bad_record"),
    (HEADER + b"\x04\xc3\x28" + PAYLOAD[8:], "bad_record"),
    (HEADER + b"\x06\xed\xa0\x80" + PAYLOAD[8:], "bad_record"),
    (HEADER + bytes.fromhex(IDENTIFIERS_HEX + "04" + UNIT + MILLIS), "bad_record"),
    (PAYLOAD_WITHOUT_TIMESTAMP + encode_avro_long(-1), "bad_record"),
    (PAYLOAD_WITHOUT_TIMESTAMP + encode_avro_long(253_402_300_800_000), "bad_record"),
    (PAYLOAD_WITHOUT_TIMESTAMP + encode_avro_long(2**63 - 1), "bad_record"),
]


def test_known_payload_round_trips(spark):
    assert (
        tuple(
            decode_messages(make_messages_df(spark, [PAYLOAD]))
            .select(*READING_COLUMNS)
            .first()
        )
        == FIELDS
    )
    encoded_df = encode_messages(
        make_readings_df(spark, [make_reading(**dict(zip(READING_COLUMNS, FIELDS)))])
    )
    assert tuple(encoded_df.select("msg_key", "payload").first()) == (
        b"device-001",
        PAYLOAD,
    )


def test_malformed_messages_get_expected_status_without_affecting_other_rows(spark):
    messages_df = make_messages_df(
        spark, [payload for payload, _ in STATUS_CASES]
    ).coalesce(1)
    rows = decode_messages(messages_df).orderBy("msg_offset").collect()
    assert [row.status for row in rows] == [status for _, status in STATUS_CASES]
    assert all(
        (row.status == "ok") == (row.decode_error is None) == (row.reading_id == "r1")
        for row in rows
    )
    assert {row.schema_id for row in rows} == {None, 1, 2**32 - 1}


def test_utf8_validation_matches_python_decoder(spark):
    lead_bytes = bytes.fromhex(
        "0a 7f 80 c0 c1 c2 df e0 e1 ec ed ee ef f0 f1 f3 f4 f5 ff"
    )
    trailing_bytes = bytes.fromhex("0a 80 8f 90 9f a0 bf c2")
    byte_sequences = [
        bytes(seq)
        for length in range(4)
        for seq in product(lead_bytes, *[trailing_bytes] * length)
    ]
    payloads = [
        HEADER + encode_avro_long(len(seq)) + seq + PAYLOAD[8:]
        for seq in byte_sequences
    ]
    decoded_rows = (
        decode_messages(make_messages_df(spark, payloads))
        .orderBy("msg_offset")
        .select("reading_id")
        .collect()
    )
    expected = [
        seq.decode() if seq.decode(errors="ignore").encode() == seq else None
        for seq in byte_sequences
    ]
    assert [row.reading_id for row in decoded_rows] == expected


def test_decoding_fuzzed_payloads_matches_reference_sql(spark, tmp_path):
    rng = random.Random(3)
    payloads = [
        bytearray(payload_of(make_reading(firmware="é1"), rng.choice([1, 2])))
        for _ in range(3000)
    ]
    for payload in payloads:
        start = rng.randrange(len(payload))
        payload[start : start + rng.randrange(3)] = rng.randbytes(rng.randrange(3))
    data_dir = write_dataset(
        tmp_path,
        {
            "sensor_messages": [
                make_message(bytes(p), n) for n, p in enumerate(payloads)
            ]
        },
    )
    assert_matches_sql(
        ingestion.decode_messages,
        data_dir,
        ingestion.decode_messages(spark, data_dir).toArrow(),
    )


def test_encoding_is_canonical(spark):
    noncanonical_nan = struct.unpack(">d", bytes.fromhex("fff8000000000123"))[0]
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(2024, 1, 1, 0, 0, 0, 999),
        datetime(9999, 12, 31),
    ]
    rows = [
        make_reading(value=value, timestamp=ts)
        for value, ts in zip([noncanonical_nan, -INF, -0.0], timestamps)
    ]
    expected = [payload_of({**rows[0], "value": NAN}), *map(payload_of, rows[1:])]
    assert [
        row.payload for row in encode_messages(make_readings_df(spark, rows)).collect()
    ] == expected


def test_encoding_is_compatible_with_java_avro_reader(spark):
    readings_df = make_readings_df(
        spark, [make_reading(device_id="gerät", value=None)]
    ).selectExpr("*", "'2.0' AS firmware")
    body = encode_messages(readings_df, schema_id=2).first().payload[5:]
    jvm_avro = spark._jvm.org.apache.avro
    reader = jvm_avro.generic.GenericDatumReader(
        jvm_avro.Schema.Parser().parse(json.dumps(WRITER_SCHEMAS[2]))
    )
    record = json.loads(
        reader.read(
            None, jvm_avro.io.DecoderFactory.get().binaryDecoder(body, None)
        ).toString()
    )
    assert (record["device_id"], record["firmware"], record["value"]) == (
        "gerät",
        "2.0",
        None,
    )
    assert record["timestamp"] == 1_709_726_400_000


def test_encoding_fails_on_null_required_field(spark):
    with pytest.raises(PySparkException, match="required field 'unit' is null"):
        encode_messages(make_readings_df(spark, [make_reading(unit=None)])).collect()


def test_other_avro_scalar_types_round_trip(spark):
    mode_enum = {"type": "enum", "name": "Mode", "symbols": ["OFF", "ON"]}
    field_types = {
        "device_id": "string",
        "n": "int",
        "on": "boolean",
        "x": "float",
        "raw": ["null", "bytes"],
        "mode": mode_enum,
    }
    schemas = {
        9: {
            "fields": [
                {"name": name, "type": avro_type}
                for name, avro_type in field_types.items()
            ]
        }
    }
    bodies = [
        "0264 ffffffff0f 01 0000c03f 0204ff00 02",
        "00 00 00 000080ff 00 00",
        "00 8080808010 00 00000000 00 00",
        "00 00 02 00000000 00 00",
        "00 00 00 00000000 00 04",
        "00 00 00 000000",
    ]
    payloads = [bytes.fromhex(f"0000000009 {body}") for body in bodies]
    decoded_df = decode_messages(make_messages_df(spark, payloads), schemas)
    expected = [
        ("d", -(2**31), True, 1.5, b"\xff\x00", "ON"),
        ("", 0, False, -INF, None, "OFF"),
        *[(None,) * 6] * 4,
    ]
    assert list(map(tuple, decoded_df.select(*field_types).collect())) == expected
    encoded_df = encode_messages(decoded_df.filter("status = 'ok'"), 9, schemas)
    assert [row.payload for row in encoded_df.collect()] == payloads[:2]


def test_strict_decoding_error_identifies_malformed_message(spark):
    assert decode_messages(make_messages_df(spark, [PAYLOAD]), strict=True).count() == 1
    with pytest.raises(
        PySparkException,
        match="sensor-readings partition 0 offset 1: record is cut short",
    ):
        decode_messages(
            make_messages_df(spark, [PAYLOAD, PAYLOAD_WITHOUT_TIMESTAMP]), strict=True
        ).filter("status = 'ok'").count()


@pytest.mark.parametrize("unreadable", [0, 30, 1200])
def test_preview_skips_any_number_of_malformed_messages(spark, unreadable):
    preview_df = preview_messages(
        make_messages_df(spark, [b""] * unreadable + [PAYLOAD] * 5), count=2
    )
    assert [row.msg_offset for row in preview_df.collect()] == [
        unreadable,
        unreadable + 1,
    ]
