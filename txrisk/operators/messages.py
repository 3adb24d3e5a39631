"""JSON serialization and parsing of transactions. A source only needs a binary ``value`` column."""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from txrisk.functions.numbers import as_column, is_finite
from txrisk.functions.times import event_time
from txrisk.operators.frames import pushdown_barrier
from txrisk.schema import TRANSACTION, TRANSACTION_FIELDS

_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_BARE_TOKEN_PATTERN = r"([-+.\w]++)"
_TEXT_FIELDS = [
    field.name for field in TRANSACTION if isinstance(field.dataType, StringType)
]
_RAW_OBJECT_TYPE = MapType(StringType(), StringType())
# Randomized so that producers cannot forge the sentinel.
_SENTINEL_KEY = f"seal_{secrets.token_hex(12)}"


def decode_payload(value: Column | str = "value") -> Column:
    """Decode the message bytes as UTF-8."""
    return as_column(value).cast("string")


def _parse_with_sentinel(
    json_text: Column, element_type: StructType | MapType
) -> Column:
    """Parse ``json_text`` as the first element of an array, followed by a sentinel object.

    ``from_json`` ignores trailing content after the first value. The sentinel is parsed as the
    second element only if there is no such content.
    """
    wrapped = F.concat(F.lit("["), json_text, F.lit(f',{{"{_SENTINEL_KEY}":true}}]'))
    return F.from_json(wrapped, ArrayType(element_type), {"allowSingleQuotes": "false"})


def extract_raw_values(
    json_text: Column, schema: StructType | MapType = _RAW_OBJECT_TYPE
) -> Column:
    """Extract the raw top-level values of a valid JSON object, keyed by ``:key``. See :func:`get_raw_value`."""
    return F.from_json(
        F.regexp_replace(
            json_text, f"{_JSON_STRING_PATTERN}|{_BARE_TOKEN_PATTERN}", '"$2:$1"'
        ),
        schema,
    )


def get_raw_value(raw_values: Column, key: str) -> Column:
    """Return the last value of ``key``: ``:text`` for a string, ``token:`` for an unquoted token, null if absent."""
    return F.try_element_at(
        F.filter(F.map_entries(raw_values), lambda entry: entry.key == f":{key}"),
        F.lit(-1),
    )["value"]


def _needs_type_check_sql(name: str) -> str:
    """Build a SQL predicate for values that Spark's lenient parser may have coerced from the wrong type.

    The parser coerces booleans, objects, arrays and tokens such as NaN to strings, and Infinity to a number.
    """
    parsed_value = f"_body.{name}"
    if name == "amount":
        return f"abs({parsed_value}) = double('Infinity')"
    has_json_prefix = " OR ".join(
        f"startswith({parsed_value}, '{prefix}')" for prefix in ("[", "{", '"')
    )
    return f"({parsed_value} IN ('true', 'false') OR {has_json_prefix})"


def _validated_field_sql(name: str) -> str:
    """Build the SQL for a parsed field, validating possibly coerced values against their raw JSON token."""
    parsed_value = f"_body.{name}"
    raw_value = f"_raw.`:{name}`"
    is_number = rf"{raw_value} RLIKE r'\A(?:-?\d|NaN:)'"
    if name == "amount":
        return f"if(NOT {_needs_type_check_sql(name)} OR {is_number}, {parsed_value}, NULL)"
    if name not in _TEXT_FIELDS:
        return parsed_value
    return f"""
        CASE WHEN _raw IS NULL OR NOT {_needs_type_check_sql(name)} OR startswith({raw_value}, ':') THEN {parsed_value}
             WHEN {is_number} THEN btrim({raw_value}, ':') END"""


def parse_json_objects(
    df: DataFrame, json_text: Column, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Parse ``json_text`` like :func:`parse_transactions`, adding ``is_object`` to flag a single complete object."""
    checked_fields = ["amount", *_TEXT_FIELDS]
    element_type = StructType([*TRANSACTION, StructField(_SENTINEL_KEY, BooleanType())])
    body = F.expr(
        f"if(size(_parsed) = 2 AND get(_parsed, 1).{_SENTINEL_KEY}, get(_parsed, 0), NULL)"
    )
    raw_values = extract_raw_values(
        F.col("_text"),
        StructType([StructField(f":{name}", StringType()) for name in checked_fields]),
    )
    field_exprs = (
        f"{_validated_field_sql(name)} AS {name}" for name in TRANSACTION_FIELDS
    )
    # The barriers stop downstream filters from being pushed below the parse, where each would reparse the message.
    # A generator containing from_json runs without codegen, so the type checks stay outside the second barrier.
    return (
        df.select(*passthrough_cols, json_text.alias("_text"))
        .withColumn(
            "_parsed",
            pushdown_barrier(_parse_with_sentinel(F.col("_text"), element_type)),
        )
        .withColumn("_body", body)
        .withColumn(
            "_raw",
            F.when(
                F.expr(" OR ".join(map(_needs_type_check_sql, checked_fields))),
                raw_values,
            ),
        )
        .withColumn("_raw", pushdown_barrier(F.col("_raw")))
        .selectExpr(*passthrough_cols, *field_exprs, "_body IS NOT NULL AS is_object")
    )


def parse_transactions(
    messages: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Parse each message into one row: ``passthrough_cols`` followed by the eight transaction fields.

    Malformed input never fails the job. A missing or mistyped field becomes null without affecting
    the others, and a number in a string field becomes a string. Anything other than a single complete
    JSON object yields eight nulls. Only messages with a possibly coerced value are parsed twice.
    """
    return parse_json_objects(messages, decode_payload(), passthrough_cols).drop(
        "is_object"
    )


def encode_transactions(transactions: DataFrame) -> DataFrame:
    """Serialize each row to a keyless JSON message with all eight fields, including nulls."""
    json_text = F.to_json(F.struct(*TRANSACTION_FIELDS), {"ignoreNullFields": "false"})
    # JSON has no infinity literal, but a number that overflows a double is parsed back as infinity.
    overflow_json = F.regexp_replace(
        json_text, '"amount":"(?<sign>-?)Infinity"', '"amount":${sign}1e999'
    )
    payload = F.when(F.abs("amount") == float("inf"), overflow_json).otherwise(
        json_text
    )
    return transactions.select(payload.cast("binary").alias("value"))


def first_validation_error() -> Column:
    """Return the first validation error of a parsed transaction, or null if it is valid."""
    return (
        F.when(
            F.expr(" AND ".join(f"{name} IS NULL" for name in TRANSACTION_FIELDS)),
            "unreadable",
        )
        .when(
            F.expr("coalesce(tx_id, '') = '' OR coalesce(user_id, '') = ''"),
            "missing_id",
        )
        .when(~F.coalesce(is_finite("amount"), F.lit(False)), "bad_amount")
        .when(F.expr("hour IS NULL OR hour NOT BETWEEN 0 AND 23"), "bad_hour")
        .when(event_time().isNull(), "bad_timestamp")
    )


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Count messages per top-level key and JSON type, with first-seen and last-seen timestamps.

    Messages that are not a single complete JSON object are grouped into one row with a null ``field``.
    """
    # Parsed as strings, 7 and "7" are indistinguishable, so prefix every string key and value with "s".
    tagged_json = F.regexp_replace(decode_payload(), _JSON_STRING_PATTERN, '"s$1"')
    json_type_sql = """
        CASE WHEN v IS NULL THEN 'null' WHEN startswith(v, 's') THEN 'string'
             WHEN startswith(v, '{') THEN 'object' WHEN startswith(v, '[') THEN 'array'
             WHEN v IN ('true', 'false') THEN 'boolean' ELSE 'number' END"""
    time_range_aggs = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    # There are few distinct message schemas, so aggregate by schema before exploding the keys.
    schema_counts = (
        messages.select(
            "appended_at",
            pushdown_barrier(_parse_with_sentinel(tagged_json, _RAW_OBJECT_TYPE)).alias(
                "_parsed"
            ),
        )
        .selectExpr(
            "appended_at",
            "get(_parsed, 0) AS _body",
            f"size(_parsed) = 2 AND map_contains_key(get(_parsed, 1), '{_SENTINEL_KEY}') AS _whole",
        )
        .selectExpr(
            "if(_whole, map_keys(_body), NULL) AS keys",
            f"if(_whole, transform(map_values(_body), v -> {json_type_sql}), NULL) AS types",
            "appended_at AS first_seen",
            "appended_at AS last_seen",
        )
        .groupBy("keys", "types")
        .agg(F.count("*").alias("n_messages"), *time_range_aggs)
    )
    last_type_per_key_sql = """
        if(keys IS NULL,
           array(named_struct('field', string(NULL), 'json_type', 'unreadable')),
           transform(array_distinct(keys), k -> named_struct(
               'field', substring(k, 2),
               'json_type', element_at(types, -int(array_position(reverse(keys), k))))))"""
    in_schema = F.coalesce(F.col("field").isin(*TRANSACTION_FIELDS), F.lit(False))
    return (
        schema_counts.select("*", F.inline(F.expr(last_type_per_key_sql)))
        .groupBy("field", "json_type", in_schema.alias("in_schema"))
        .agg(F.sum("n_messages").alias("n_messages"), *time_range_aggs)
    )
