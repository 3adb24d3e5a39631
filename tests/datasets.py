"""Small test datasets. All rows, including the malformed ones, are synthetic."""

import csv
import io
import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txrisk.schema import (
    ALERT_FIELDS,
    CHARGEBACK,
    LANDED_TRANSACTION,
    MESSAGE,
    STORED_ALERT,
    TRANSACTION_FIELDS,
)
from txrisk.sources.tables import TABLE_SCHEMAS

BASE_TIMESTAMP = datetime(2025, 1, 15, 12)
ALERT_CSV_HEADER = ",".join(ALERT_FIELDS)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " padded ",
    'say "hi", then',
    "two\nlines",
    "cr\r\nlf",
    "back\\",
    "#hash",
    "NA",
]
EDGE_CASE_TEXTS += ["ż", "😀", "～"]
EDGE_CASE_CATEGORIES = [*EDGE_CASE_TEXTS, " ELEKTRONIKA", "odziez\u0307"]
EDGE_CASE_AMOUNTS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -5.0,
    1000.0,
    3000.0,
    2.675,
    0.125,
    1000.005,
    1e7,
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2025-02-30T01:00:00",
    "2025-03-01T24:00:00",
    "2025-03-01 01:00:00",
    "2025-03-01T01:00:00\n",
    "2025-03-01T01:00:00+01:00",
    "1969-12-31T23:59:59",
    "1970-01-01T00:00:00",
    "2025-03-30T02:30:00",
    "2024-10-27T02:30:00",
    "0001-01-01T00:00:00",
    "9999-12-31T23:59:59",
]


def to_arrow(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: list[dict], schema: StructType) -> DataFrame:
    """Create a DataFrame from dicts, treating missing keys as null."""
    return spark.createDataFrame(to_arrow(rows, schema), schema)


def make_transaction(**overrides) -> dict:
    """Build a transaction whose default values give a risk score of 0."""
    defaults = (
        "TX1",
        "u001",
        50.0,
        "sport",
        "Gdańsk",
        "karta",
        12,
        BASE_TIMESTAMP.isoformat(),
    )
    return {**dict(zip(TRANSACTION_FIELDS, defaults)), **overrides}


def make_critical_transaction(**overrides) -> dict:
    """Build a transaction that triggers all four rules."""
    return make_transaction(
        **{"amount": 4000.0, "category": "elektronika", "hour": 2, **overrides}
    )


def make_alert(**overrides) -> dict:
    risk_fields = {
        "risk_score": 6,
        "risk_level": "CRITICAL",
        "triggered_rules": "HIGH_AMOUNT, NIGHT_TX",
    }
    return {
        **make_critical_transaction(),
        **risk_fields,
        "processed_at": BASE_TIMESTAMP,
        **overrides,
    }


def message(offset: int, payload: dict | bytes | None, **overrides) -> dict:
    value = json.dumps(payload).encode() if isinstance(payload, dict) else payload
    return {
        "partition_no": 0,
        "offset_no": offset,
        "appended_at": BASE_TIMESTAMP,
        "value": value,
        **overrides,
    }


def history(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a transaction history, defaulting ``record_id`` to the row index and ``received_at`` to ``BASE_TIMESTAMP``."""
    records = [
        {"record_id": i, "received_at": BASE_TIMESTAMP, **row}
        for i, row in enumerate(rows)
    ]
    return make_df(spark, records, LANDED_TRANSACTION)


def make_alerts_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return make_df(spark, rows, STORED_ALERT)


def disputes(spark: SparkSession, record_ids) -> DataFrame:
    rows = [
        {"chargeback_id": i, "record_id": record_id, "reported_at": BASE_TIMESTAMP}
        for i, record_id in enumerate(record_ids)
    ]
    return make_df(spark, rows, CHARGEBACK)


def to_csv_text(rows: list[dict], columns=ALERT_FIELDS, line_end: str = "\n") -> str:
    def format_cell(value):
        return (
            value.isoformat(timespec="milliseconds") + "Z"
            if isinstance(value, datetime)
            else value
        )

    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_end)
    writer.writerows(
        [columns, *([format_cell(row.get(name)) for name in columns] for row in rows)]
    )
    return buffer.getvalue()


class ParquetStreamSource:
    """A streaming file source backed by a directory to which tests add Parquet files."""

    def __init__(
        self, spark: SparkSession, source_dir: Path, schema: StructType = MESSAGE
    ):
        self.spark = spark
        self.folder = source_dir
        self.schema = schema
        source_dir.mkdir(parents=True)

    def add(self, *rows: dict) -> None:
        file_name = f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(to_arrow(list(rows), self.schema), self.folder / "_draft")
        (self.folder / "_draft").rename(self.folder / file_name)

    def stream(self) -> DataFrame:
        return self.spark.readStream.schema(self.schema).parquet(str(self.folder))


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every known table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            to_arrow(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def _make_edge_case_transactions(
    rng: random.Random, start: datetime, count: int
) -> list[tuple[dict, datetime]]:
    """Generate (transaction, arrival time) pairs with edge-case values, user skew, tied timestamps and many duplicates."""

    def maybe_edge_case(typical_value, edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.15 else typical_value

    def sample_amount():
        return rng.choice(
            [
                round(rng.lognormvariate(5, 1), 2),
                1500.0,
                1500.01,
                round(rng.uniform(900, 9000), 2),
            ]
        )

    rows = []
    for _ in range(count):
        day = start + timedelta(days=rng.choice([0, 1, 2, 9, 30, 31, 32, 65]))
        event_time = day + timedelta(
            minutes=rng.choice([0, 1410]) + 5 * rng.randrange(24)
        )
        values = (
            maybe_edge_case(f"TX{rng.randrange(count)}", [None, "", "tx1", "TX1\n"]),
            maybe_edge_case(
                rng.choice(["u000"] * 20 + [f"u{n:03d}" for n in range(1, 40)]),
                EDGE_CASE_TEXTS,
            ),
            maybe_edge_case(sample_amount(), EDGE_CASE_AMOUNTS),
            maybe_edge_case(
                rng.choice(["elektronika", "elektronika", "sport", "odzież"]),
                EDGE_CASE_CATEGORIES,
            ),
            maybe_edge_case(
                rng.choice(["Gdańsk", "Kraków", "Poznań"]), EDGE_CASE_TEXTS
            ),
            maybe_edge_case(rng.choice(["karta", "blik"]), EDGE_CASE_TEXTS),
            maybe_edge_case(event_time.hour, [None, -1, 5, 6, 24, 99]),
            maybe_edge_case(event_time.isoformat(), EDGE_CASE_TIMESTAMPS),
        )
        delay = timedelta(
            seconds=rng.choice([0, 0, 0, 0.000001, 1.5, 3600, -7200, 86400])
        )
        rows.append((dict(zip(TRANSACTION_FIELDS, values)), event_time + delay))
    rows += [
        (row, arrival_time + timedelta(days=rng.randrange(3)))
        for row, arrival_time in rng.sample(rows, count // 10)
    ]
    rows += [
        (make_critical_transaction(user_id="u000", timestamp=start.isoformat()), start)
    ] * (count // 2)
    rows += [(dict.fromkeys(TRANSACTION_FIELDS), start)] * 3
    rng.shuffle(rows)
    return rows


def _make_edge_case_messages(rng: random.Random) -> list[dict]:
    rows = []
    for i, (fields, arrival_time) in enumerate(
        _make_edge_case_transactions(rng, datetime(2025, 3, 29), 400)
    ):
        payload = json.dumps(fields, ensure_ascii=rng.random() < 0.5).replace(
            "Infinity", "1e999"
        )
        malformed_payloads = [
            None,
            "",
            "ping",
            "{}",
            payload[:-5],
            f"[{payload}]",
            f"{payload} and more",
            payload.replace('"amount"', '"Amount"'),
            json.dumps({**fields, "amount": "4000", "tx_id": 7}),
            json.dumps({**fields, "amount": "3000,50 zł", "hour": "-1"}),
            f'{payload},"x":1',
            json.dumps(
                {
                    **fields,
                    "amount": "NaN",
                    "hour": 2.0,
                    "store": True,
                    "user_id": {"id": 1},
                }
            ),
            json.dumps(
                {**fields, "amount": "Infinity", "hour": 2**40, "a.b/c": [1], "": None},
                indent=2,
            ),
        ]
        payload = rng.choice(malformed_payloads) if rng.random() < 0.2 else payload
        partition = (
            rng.choice([0, 0, 0, 1, 2]) if arrival_time > datetime(2025, 3, 30) else 3
        )
        value = payload if payload is None else payload.encode()
        rows.append(
            message(i - 5, value, partition_no=partition, appended_at=arrival_time)
        )
    return rows


def _make_edge_case_alerts(rng: random.Random) -> list[dict]:
    return [
        {
            **fields,
            "risk_score": rng.choice([None, 2, 3, 4, 6, 6]),
            "risk_level": rng.choice(
                [None, "high", "HIGH", "CRITICAL", "CRITICAL", ""]
            ),
            "triggered_rules": rng.choice(
                [None, "", " , ", "A, B", "B,A,A", "a, B , C", "HIGH_AMOUNT, NIGHT_TX"]
            ),
            "processed_at": None if rng.random() < 0.05 else arrival_time,
        }
        for fields, arrival_time in _make_edge_case_transactions(
            rng, datetime(2024, 10, 26), 600
        )
    ]


def _make_edge_case_files(rng: random.Random, alerts: list[dict]) -> list[dict]:
    def sample_alerts():
        return rng.sample(alerts, 12)

    edge_case_numbers = [("1,50", "4.0"), ("1d", "4.5"), ("1e3", "1e10")]
    contents_by_path = {
        "part-plain.csv": to_csv_text(sample_alerts()),
        "a/b/part-windows.csv": to_csv_text(sample_alerts(), line_end="\r\n"),
        "part-reordered.csv": to_csv_text(sample_alerts(), sorted(ALERT_FIELDS)),
        "part-narrow.csv": to_csv_text(sample_alerts(), ALERT_FIELDS[2:7]),
        "part-wide.csv": to_csv_text(sample_alerts(), ["note", *ALERT_FIELDS]),
        "part-cells.csv": to_csv_text(
            [make_alert(amount=amount, hour=hour) for amount, hour in edge_case_numbers]
        ),
        "part-blank-lines.csv": "\n" + to_csv_text(sample_alerts()) + "\r\n\n",
        "part-short-row.csv": to_csv_text(sample_alerts()) + "TX9,u009",
        "part-long-row.csv": to_csv_text(sample_alerts()) + "," * 12,
        "part-open-quote.csv": to_csv_text(sample_alerts()) + 'TX9,"u0',
        "_old/.hidden/part-1.csv": to_csv_text(sample_alerts()),
        "part-header.csv": ALERT_CSV_HEADER + "\n",
        "part-.csv": "",
        "PART-1.csv": to_csv_text(sample_alerts()),
        "part-1.csv.tmp": to_csv_text(sample_alerts()),
        "part-folder.csv/notes": 'not "data',
    }
    contents_by_path["copy/part-plain.csv"] = contents_by_path["part-plain.csv"]
    return [
        {
            "file_path": path,
            "modified_at": BASE_TIMESTAMP + timedelta(hours=i),
            "file_text": text,
        }
        for i, (path, text) in enumerate(contents_by_path.items())
    ]


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate all tables with edge-case values and distributions that commonly expose query bugs."""
    rng = random.Random(7)
    transactions = [
        {"record_id": 3 * i - 30, **fields, "received_at": arrival_time}
        for i, (fields, arrival_time) in enumerate(
            _make_edge_case_transactions(rng, datetime(2025, 1, 27), 900)
        )
    ]
    chargebacks = [
        {
            "chargeback_id": i,
            "record_id": rng.choice([row["record_id"]] * 8 + [None, 1]),
            "reported_at": row["received_at"]
            + timedelta(days=rng.choice([-1, 0, 1, 30, 30.001, 45])),
            "claimed_amount": rng.choice([row["amount"], 10.0]),
        }
        for i, row in enumerate(
            rng.sample(transactions, 150)
            + [next(tx for tx in transactions if tx["amount"] == 4000)] * 70
        )
    ]
    rule_columns = TABLE_SCHEMAS["risk_rules"].fieldNames()
    rules = [
        (4, "live", "NIGHT", 2, None, None, None, 6),
        (1, "live", "BIG", 2, 3000.0, None, None, None),
        (2, "it's \\ new", "BASE", 3, None, None, None, None),
        (9, "it's \\ new", "O'DD", 1, -math.inf, 'say "hi", then', None, None),
        (5, "it's \\ new", "BASE", 2, 1000.0, "elektronika", "karta", 24),
        (6, "it's \\ new", "BLIK", -2, None, None, "blik", None),
        (7, "it's \\ new", "WATCH", 0, None, "", None, None),
        (8, "never", "NOTHING", 9, None, "missing", None, None),
    ]
    events = [
        {
            "event_id": rng.choice([i, 10**11 + i, -i]),
            "ts": rng.choice(
                [
                    None,
                    datetime(2025, 3, 30, 2, 30, 0, 999999),
                    datetime(2025, 1, 1),
                    BASE_TIMESTAMP,
                ]
            ),
            "user_id": rng.choice([None, 7, 1499, -5]),
            "event_type": rng.choice(
                [None, "purchase", "purchase", "Purchase", "click", "view", "signup"]
            ),
            "value": rng.choice(
                [None, math.nan, 0.125, -0.125, 40.005, 120.0, 120.005, 300.0]
            ),
        }
        for i in range(200)
    ]
    alerts = _make_edge_case_alerts(rng)
    return {
        "tx_history": transactions,
        "tx_messages": _make_edge_case_messages(rng),
        "alerts": alerts,
        "alert_files": _make_edge_case_files(rng, alerts),
        "chargebacks": chargebacks + chargebacks[:20],
        "risk_rules": [dict(zip(rule_columns, rule)) for rule in rules],
        "events": events,
    }
