import time
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from txrisk.jobs.publishing import describe_messages, start_publishing
from txrisk.operators.scoring import with_score
from txrisk.schema import TRANSACTION
from txrisk.sources import synthetic
from txrisk.sources.tables import read_table, stream_table
from txrisk.sources.topics import FolderTopic
from txrisk.streaming.runner import AVAILABLE_NOW_TRIGGER, await_queries

DAY = date(2025, 3, 30)


@pytest.fixture(scope="module")
def rows(spark):
    return (
        with_score(synthetic.synthetic_transactions(spark, 200_000, DAY, seed=1))
        .toArrow()
        .to_pandas()
    )


def test_generated_fields_are_well_formed(spark, rows):
    expected_dtypes = [
        (field.name, field.dataType.simpleString()) for field in TRANSACTION
    ]
    assert synthetic.synthetic_transactions(spark, 1).dtypes == expected_dtypes
    assert rows.tx_id.str.fullmatch(r"TX[1-9]\d{4}").all()
    assert set(rows.user_id) == {f"u{n:03d}" for n in range(1, 51)}
    assert rows.timestamp.str.fullmatch(r"2025-03-30T\d\d:[0-5]\d:[0-5]\d").all()
    assert (rows.timestamp.str[11:13].astype(int) == rows.hour).all()
    assert (rows.amount.round(2) == rows.amount).all()
    assert rows.store.value_counts(normalize=True).tolist() == pytest.approx(
        [1 / 5] * 5, abs=0.005
    )
    assert rows.payment_method.value_counts(normalize=True).tolist() == pytest.approx(
        [1 / 4] * 4, abs=0.005
    )


def test_ten_percent_of_transactions_simulate_fraud(rows):
    fraud_pdf = rows[rows.hour < 6]
    assert len(fraud_pdf) / len(rows) == pytest.approx(0.1, abs=0.003)
    assert fraud_pdf.amount.between(
        3000, 9000
    ).all() and fraud_pdf.amount.mean() == pytest.approx(6000, abs=50)
    shares = fraud_pdf.category.value_counts(normalize=True).to_dict()
    assert shares == pytest.approx({"elektronika": 0.75, "sport": 0.25}, abs=0.012)
    assert set(fraud_pdf.hour) == set(range(6))


def test_legitimate_transactions_have_log_normal_amounts_and_no_alerts(rows):
    legit_pdf = rows[rows.hour >= 6]
    assert not legit_pdf.is_alert.any()
    assert (legit_pdf.amount.min(), legit_pdf.amount.max()) == (5, 3000)
    assert (
        np.log(legit_pdf.amount).mean(),
        np.log(legit_pdf.amount).std(),
    ) == pytest.approx((5, 1), abs=0.01)
    assert (legit_pdf.amount > 1000).mean() == pytest.approx(0.0282, abs=0.002)
    assert (
        set(legit_pdf.hour) == set(range(6, 24)) and legit_pdf.category.nunique() == 5
    )


def test_generated_rows_depend_on_seed_but_not_partitioning(spark):
    def generate_rows(num_partitions, seed):
        ids_df = spark.range(500, numPartitions=num_partitions)
        return synthetic.generate_transactions(
            ids_df, F.col("id"), F.lit(DAY), seed
        ).collect()

    assert generate_rows(1, 3) == generate_rows(7, 3) != generate_rows(7, 4)


def test_synthetic_data_matches_daily_history_volume_in_batch_and_stream(
    spark, shop_data, tmp_path
):
    def generate_from_history(history_df):
        return synthetic.generate_transactions(
            history_df, F.col("record_id"), F.col("received_at").cast("date")
        )

    synthetic_df = generate_from_history(read_table(spark, shop_data, "tx_history"))
    topic = FolderTopic(str(tmp_path / "topic"))
    expected_counts = (
        read_table(spark, shop_data, "tx_history")
        .groupBy(F.expr("string(date(received_at))"))
        .count()
    )
    assert_same_rows(
        synthetic_df.groupBy(F.substring("timestamp", 1, 10)).count().collect(),
        expected_counts.collect(),
    )
    synthetic_stream = generate_from_history(
        stream_table(spark, shop_data, "tx_history")
    )
    await_queries(
        start_publishing(
            synthetic_stream, topic, str(tmp_path / "progress"), AVAILABLE_NOW_TRIGGER
        )
    )
    published_df = describe_messages(topic.read(spark)).select(*synthetic_df.columns)
    assert_same_rows(published_df.collect(), synthetic_df.collect())


def test_rate_stream_publishes_parseable_messages(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    query = start_publishing(
        synthetic.synthetic_transaction_stream(spark, 20),
        topic,
        str(tmp_path / "progress"),
    )
    deadline = time.monotonic() + 60
    try:
        while (
            not any(batch.numInputRows for batch in query.recentProgress)
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)
    finally:
        query.stop()
    published = describe_messages(topic.read(spark)).collect()
    assert len(published) >= 20 and all(None not in row for row in published)
