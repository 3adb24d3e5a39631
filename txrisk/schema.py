"""Schemas for all of the library's input and output records."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``, all nullable."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# A transaction as sent by producers. `tx_id` is not unique, and `hour` is sent
# separately from `timestamp`, so the two can be inconsistent.
TRANSACTION = _build_schema(
    tx_id=StringType(),
    user_id=StringType(),
    amount=DoubleType(),
    category=StringType(),
    store=StringType(),
    payment_method=StringType(),
    hour=IntegerType(),
    timestamp=StringType(),
)
_RISK_ASSESSMENT = _build_schema(
    risk_score=IntegerType(), risk_level=StringType(), triggered_rules=StringType()
)

# `processed_at` is a time zone-aware timestamp in new alerts; the alert log stores it as TIMESTAMP_NTZ in UTC.
ALERT = _build_schema(TRANSACTION, _RISK_ASSESSMENT, processed_at=TimestampType())
STORED_ALERT = _build_schema(
    TRANSACTION, _RISK_ASSESSMENT, processed_at=TimestampNTZType()
)

POSITION = _build_schema(partition_no=LongType(), offset_no=LongType())
ALERT_WITH_POSITION = _build_schema(ALERT, POSITION)
MESSAGE = _build_schema(POSITION, appended_at=TimestampNTZType(), value=BinaryType())
ACCEPTED_MESSAGE = _build_schema(POSITION, TRANSACTION, appended_at=TimestampNTZType())
QUARANTINED_MESSAGE = _build_schema(
    ACCEPTED_MESSAGE, value=BinaryType(), problem=StringType()
)

LANDED_TRANSACTION = _build_schema(
    _build_schema(record_id=LongType()), TRANSACTION, received_at=TimestampNTZType()
)
ARCHIVED_FILE = _build_schema(
    file_path=StringType(), modified_at=TimestampNTZType(), file_text=StringType()
)
CHARGEBACK = _build_schema(
    chargeback_id=LongType(),
    record_id=LongType(),
    reported_at=TimestampNTZType(),
    claimed_amount=DoubleType(),
    reason=StringType(),
    note=StringType(),
)
RISK_RULE = _build_schema(
    rule_id=LongType(),
    policy_name=StringType(),
    rule_label=StringType(),
    points=IntegerType(),
    amount_above=DoubleType(),
    category=StringType(),
    payment_method=StringType(),
    hour_below=IntegerType(),
)
SHOP_EVENT = _build_schema(
    event_id=LongType(),
    ts=TimestampNTZType(),
    user_id=LongType(),
    event_type=StringType(),
    value=DoubleType(),
)

TRANSACTION_FIELDS = tuple(TRANSACTION.fieldNames())
RISK_ASSESSMENT_FIELDS = tuple(_RISK_ASSESSMENT.fieldNames())
ALERT_FIELDS = tuple(ALERT.fieldNames())
POSITION_FIELDS = tuple(POSITION.fieldNames())
