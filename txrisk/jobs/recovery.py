"""Recovery job: raise the alerts that the scoring job missed because of malformed amounts and hours.

Four repairs are applied in order: unwrap an array of exactly one object, fall back to ``Amount`` when
``amount`` is missing, parse an amount formatted like ``12,50 zł``, and parse an hour given as a
quoted integer or a whole-number decimal. Everything else is parsed as in the scoring job.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.numbers import whole_number
from txrisk.operators.frames import pushdown_barrier
from txrisk.operators.messages import (
    decode_payload,
    parse_json_objects,
    parse_transactions,
    get_raw_value,
    extract_raw_values,
)
from txrisk.operators.scoring import DEFAULT_POLICY, Policy, build_alerts
from txrisk.schema import POSITION_FIELDS, TRANSACTION_FIELDS
from txrisk.session import checkpoint
from txrisk.sources.versioned import VersionedTable

_JSON_ARRAY_PATTERN = r"(?s)\A[ \t\r\n]*+\[(.*)\][ \t\r\n]*+\z"
# The patterns below match raw values, which encode a string as ":text" and a number or bare literal as "token:".
_STRING_AMOUNT_PATTERN = r"\A:(-?\d+(?:[.,]\d+)?)(?: zł)?\z"
_NUMERIC_AMOUNT_PATTERN = r"\A(?:(-?\d[^:]*|NaN):|:(NaN))\z"
_REPAIRABLE_HOUR_PATTERN = r"\A(?::(-?\d+)|(-?\d+[.eE][^:]*):)\z"


def _replace_or_null(column: Column, pattern: str, replacement: str) -> Column:
    return F.when(column.rlike(pattern), F.regexp_replace(column, pattern, replacement))


def repair_messages(messages: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return the position, repaired fields and ``old_score`` of each repairable message.

    Repairs only apply to messages whose amount or hour failed to parse, so only those are reparsed.
    """
    candidates = (
        parse_transactions(messages, [*POSITION_FIELDS, "value"])
        .filter("amount IS NULL OR hour IS NULL")
        .select(
            *POSITION_FIELDS,
            decode_payload().alias("sent"),
            policy.risk_score().alias("old_score")
        )
    )
    array_contents = _replace_or_null(F.col("sent"), _JSON_ARRAY_PATTERN, "$1")
    unwrapped = candidates.withColumns(
        {
            "was_wrapped": array_contents.isNotNull(),
            "text": F.coalesce(array_contents, "sent"),
        }
    )
    parsed = parse_json_objects(
        unwrapped, F.col("text"), [*POSITION_FIELDS, "old_score", "was_wrapped", "text"]
    )
    parsed = parsed.filter("is_object").withColumn(
        "raw", pushdown_barrier(extract_raw_values(F.col("text")))
    )

    primary_amount, fallback_amount, raw_hour = (
        get_raw_value(F.col("raw"), key) for key in ("amount", "Amount", "hour")
    )
    raw_amount = F.coalesce(primary_amount, fallback_amount)
    repaired_amount = F.translate(
        _replace_or_null(raw_amount, _STRING_AMOUNT_PATTERN, "$1"), ",", "."
    ).try_cast("double")
    repaired_hour = whole_number(
        _replace_or_null(raw_hour, _REPAIRABLE_HOUR_PATTERN, "$1$2")
    )
    uses_fallback = primary_amount.isNull() & fallback_amount.isNotNull()
    repaired_columns = {
        "amount": F.coalesce(
            repaired_amount,
            _replace_or_null(raw_amount, _NUMERIC_AMOUNT_PATTERN, "$1$2").try_cast(
                "double"
            ),
        ),
        "hour": F.coalesce(repaired_hour, "hour"),
    }
    return (
        parsed.filter(
            F.col("was_wrapped")
            | uses_fallback
            | repaired_amount.isNotNull()
            | repaired_hour.isNotNull()
        )
        .withColumns(repaired_columns)
        .select(*POSITION_FIELDS, *TRANSACTION_FIELDS, "old_score")
    )


def recover_missed_alerts(
    messages: DataFrame, table_path: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Append the alerts raised only after repair to ``table_path`` and return a report of all repaired messages.

    Alerts are keyed by message position, so a rerun adds no duplicates.
    """
    repaired = checkpoint(repair_messages(messages, policy))
    was_below_threshold = F.col("old_score") < policy.threshold
    recovered = build_alerts(
        repaired.filter(was_below_threshold), policy, POSITION_FIELDS
    )
    table = VersionedTable(messages.sparkSession, table_path)
    if table.exists():
        recovered = recovered.join(table.read(), list(POSITION_FIELDS), "anti").select(
            *recovered.columns
        )
    table.append(recovered)
    result_columns = policy.risk_score().alias("risk_score"), (
        was_below_threshold & policy.is_alert()
    ).alias("is_recovered")
    return repaired.select(
        *POSITION_FIELDS, "amount", "hour", "old_score", *result_columns
    )
