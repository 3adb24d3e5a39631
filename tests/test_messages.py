import json
import math
import random
from datetime import datetime, timezone

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.datasets import (
    BASE_TIMESTAMP,
    EDGE_CASE_AMOUNTS,
    EDGE_CASE_TEXTS,
    make_df,
    history,
    message,
    make_transaction,
)
from txrisk.operators import messages
from txrisk.schema import MESSAGE, TRANSACTION_FIELDS
from txrisk.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
)

NOTHING = (None, None, None)

# Synthetic payloads, most deliberately malformed, paired with the expected (tx_id, amount, hour).
PAYLOADS = [
    (None, NOTHING),
    (b"", NOTHING),
    (b"not json", NOTHING),
    (b"\xff\xfe\x00", NOTHING),
    (b"{}", NOTHING),
    (b'{"tx_id": "a", "amount": 1', NOTHING),
    (b'{"hour": "x", "tx_id": "a"', NOTHING),
    (b'[{"tx_id": "a"}]', NOTHING),
    (b'{"tx_id": "a"} trailing', NOTHING),
    (b'{"tx_id": "a"}}', NOTHING),
    (b'{"tx_id": "a"}{"tx_id": "b"}', NOTHING),
    (b"{'tx_id': 'a'}", NOTHING),
    (b' \n{"hour": 2, "extra": {"amount": 9}, "tx_id": "a"}\n', ("a", None, 2)),
    (b'{"tx_id": "a", "amount": "4000", "hour": 2}', ("a", None, 2)),
    (b'{"tx_id": "a", "Amount": 4000, "hour": 2.0}', ("a", None, None)),
    (b'{"tx_id": 7, "amount": 4000, "hour": "2"}', ("7", 4000.0, None)),
    (b'{"tx_id": true, "amount": NaN, "hour": 4294967296}', (None, math.nan, None)),
    (b'{"tx_id": "true", "amount": "NaN"}', ("true", math.nan, None)),
    (b'{"tx_id": ["a"], "amount": "Infinity"}', NOTHING),
    (b'{"tx_id": "[a]", "amount": -1e999}', ("[a]", -math.inf, None)),
    (b'{"tx_id": "odzie\\u017c \\ud83d\\ude00"}', ("odzież 😀", None, None)),
    (b'{"tx_id":"a","amount":5000,"hour":1},"x":1', NOTHING),
    (b'{"tx_id":"a"},"_body":{"tx_id":"b"}', NOTHING),
    (b'{"tx_id":"a","amount":5000,"hour":1},"_whole":true} junk', NOTHING),
    (b'{"tx_id":"a"},{"seal":true}] junk', NOTHING),
    (b'{"tx_id":"[outlet]","meta":{"tx_id":{"id":1}}}', ("[outlet]", None, None)),
    (b'{"tx_\\u0069d":true}', NOTHING),
    (b'{"amount":Infinity,"hour":1}', (None, None, 1)),
    (b'{"tx_id":NaN}', ("NaN", None, None)),
]


def test_malformed_payloads_parse_to_nulls_without_raising(spark):
    df = make_df(
        spark,
        [message(offset, payload) for offset, (payload, _) in enumerate(PAYLOADS)],
        MESSAGE,
    )
    parsed_df = messages.parse_transactions(df, ["offset_no"]).select(
        "offset_no", "tx_id", "amount", "hour"
    )
    assert_same_rows(
        parsed_df.collect(),
        [(offset, *fields) for offset, (_, fields) in enumerate(PAYLOADS)],
    )


def reference_parse_message(payload: str) -> tuple:
    """Parse tx_id, amount and hour from a payload in plain Python, following the documented rules."""
    try:
        fields = json.loads(
            payload, parse_constant=lambda token: math.nan if token == "NaN" else None
        )
    except ValueError:
        return NOTHING
    tx_id, amount, hour = (
        map(fields.get, ("tx_id", "amount", "hour"))
        if isinstance(fields, dict)
        else NOTHING
    )
    return (
        (
            tx_id
            if type(tx_id) is str
            else json.dumps(tx_id) if type(tx_id) in (int, float) else None
        ),
        float(amount) if type(amount) in (int, float) or amount == "NaN" else None,
        hour if type(hour) is int and abs(hour) < 2**31 else None,
    )


def test_random_payloads_match_reference_parser(spark):
    rng = random.Random(4)
    values = [
        7,
        -3,
        2.5,
        2**40,
        math.nan,
        math.inf,
        True,
        None,
        [1],
        {"tx_id": [], "hour": 1},
        "",
        "7",
        "NaN",
    ]
    values += ["Infinity", "true", "[a]", "{", '"NaN"', ":x:", "a\\", "ż"]
    payloads = []
    for _ in range(5000):
        keys = rng.sample(
            ["tx_id", "amount", "hour", "Amount", "meta", ":tx_id"], rng.randrange(5)
        )
        payload = json.dumps(
            {key: rng.choice(values) for key in keys}, indent=rng.choice([None, 1])
        )
        split_at = rng.randrange(len(payload) + 1)
        corrupted = [
            payload[:split_at],
            payload[split_at:],
            f"[{payload}]",
            f"{payload},{payload}",
            payload + rng.choice('],}" x'),
        ]
        payloads.append(rng.choice(corrupted) if rng.random() < 0.4 else payload)
    df = make_df(
        spark,
        [message(offset, payload.encode()) for offset, payload in enumerate(payloads)],
        MESSAGE,
    )
    parsed_df = messages.parse_transactions(df, ["offset_no"]).select(
        "offset_no", "tx_id", "amount", "hour"
    )
    assert_same_rows(
        parsed_df.collect(),
        [
            (offset, *reference_parse_message(payload))
            for offset, payload in enumerate(payloads)
        ],
    )


def test_encoding_produces_strict_json_and_round_trips(spark):
    rows = [
        make_transaction(store=text)
        for text in [*EDGE_CASE_TEXTS, '"amount":"Infinity"', "{", "true"]
    ]
    rows += [
        make_transaction(amount=amount, store='"amount":"Infinity"')
        for amount in EDGE_CASE_AMOUNTS
    ]
    rows.append(dict.fromkeys(TRANSACTION_FIELDS))
    encoded_df = messages.encode_transactions(history(spark, rows))
    for (value,) in encoded_df.collect():
        assert (
            tuple(json.loads(value, parse_constant=lambda token: 1 / 0))
            == TRANSACTION_FIELDS
        )
    assert_same_rows(
        messages.parse_transactions(encoded_df).collect(),
        [row.values() for row in rows],
    )


def test_schema_drift_uses_last_value_of_duplicate_key(spark):
    payloads = [
        b'{"a": 1, "s": "7", "a": "x\\"y", "n": {"k": 1, "k": 2}}',
        b'{"amount": NaN, "s": null}',
        b"{}",
        b"7",
    ]
    drift_df = messages.detect_schema_drift(
        make_df(
            spark, [message(offset, p) for offset, p in enumerate(payloads)], MESSAGE
        )
    )
    expected = [
        ("a", "string"),
        ("s", "string"),
        ("s", "null"),
        ("n", "object"),
        ("amount", "number"),
    ]
    expected.append((None, "unreadable"))
    assert_same_rows(
        drift_df.collect(),
        [
            (field, json_type, field == "amount", 1, BASE_TIMESTAMP, BASE_TIMESTAMP)
            for field, json_type in expected
        ],
    )


def test_open_topic_resolves_uri_to_kafka_or_folder_topic():
    assert open_topic("kafka://a:9092,b:9092/payments") == KafkaTopic(
        "a:9092,b:9092", "payments"
    )
    assert open_topic("kafka://a:9092") == KafkaTopic("a:9092", "transactions")
    assert open_topic("s3a://bucket/topic") == FolderTopic("s3a://bucket/topic")


def test_kafka_options_default_to_latest_offsets_and_tolerate_data_loss():
    assert KafkaTopic("a:9092", min_partitions=64).read_options() == {
        "kafka.bootstrap.servers": "a:9092",
        "subscribe": "transactions",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "minPartitions": "64",
    }
    assert (
        KafkaTopic("a:9092", start_at=datetime(1970, 1, 2)).read_options()[
            "startingTimestamp"
        ]
        == "86400000"
    )
    assert KafkaTopic("a:9092").write_options() == {
        "kafka.bootstrap.servers": "a:9092",
        "topic": "transactions",
    }


def test_converts_kafka_records_to_message_schema(spark):
    records_df = spark.range(1).select(
        F.lit(3).alias("partition"),
        F.col("id").alias("offset"),
        F.lit(BASE_TIMESTAMP.replace(tzinfo=timezone.utc)).alias("timestamp"),
        F.lit(b"{}").alias("value"),
    )
    messages_df = from_kafka_records(records_df)
    assert messages_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in MESSAGE
    ]
    assert tuple(messages_df.first()) == (3, 0, BASE_TIMESTAMP, b"{}")
