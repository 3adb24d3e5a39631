"""DuckDB SQL fragments shared by several queries. Each input table is expected as a view of the same name."""

FIELDS = 'tx_id, user_id, amount, category, store, payment_method, hour, "timestamp"'
ALERT_COLUMNS = f"{FIELDS}, risk_score, risk_level, triggered_rules, processed_at"
NEWEST_FIRST = ", ".join(
    f"{column} DESC NULLS LAST"
    for column in (
        "processed_at",
        '"timestamp"',
        *(c for c in ALERT_COLUMNS.split(", ")[:-1] if c != '"timestamp"'),
    )
)
FINITE_AMOUNT = "CASE WHEN isfinite(amount) THEN amount END"
IS_FRAUD = (
    "record_id IN (SELECT record_id FROM chargebacks WHERE record_id IS NOT NULL)"
)
TRIGGERED_RULES = """concat_ws(', ',
    CASE WHEN amount > 3000 THEN 'HIGH_AMOUNT' END,
    CASE WHEN category = 'elektronika' THEN 'ELECTRONICS' END,
    CASE WHEN hour < 6 THEN 'NIGHT_TX' END,
    CASE WHEN category = 'elektronika' AND amount > 1000 THEN 'ELEC+HIGH_AMT' END)"""


def score(
    amount: str = "amount", category: str = "category", hour: str = "hour"
) -> str:
    return f"""(
        CASE WHEN {amount} > 3000 THEN 2 ELSE 0 END + CASE WHEN {category} = 'elektronika' THEN 1 ELSE 0 END
        + CASE WHEN {hour} < 6 THEN 2 ELSE 0 END
        + CASE WHEN {category} = 'elektronika' AND {amount} > 1000 THEN 1 ELSE 0 END)"""


def level(score_expr: str) -> str:
    return f"""CASE WHEN {score_expr} >= 5 THEN 'CRITICAL' WHEN {score_expr} >= 3 THEN 'HIGH'
        WHEN {score_expr} >= 1 THEN 'MEDIUM' ELSE 'LOW' END"""


def strict_timestamp_sql(expr: str = '"timestamp"', suffix_pattern: str = "") -> str:
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d" + suffix_pattern
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}') AND NOT starts_with({expr}, '0000')
        THEN try_cast(rtrim({expr}, 'Z') AS TIMESTAMP) END"""


def scored_subquery(table: str) -> str:
    """Return a subquery that adds risk score, risk level, triggered rules and event time to ``table``."""
    return f"""(
        SELECT *, {score()} AS risk_score, {level("risk_score")} AS risk_level,
               {TRIGGERED_RULES} AS triggered_rules, {strict_timestamp_sql()} AS event_time
        FROM {table})"""


SCORED_HISTORY = scored_subquery("tx_history")
LABELLED_HISTORY = f"(SELECT *, {IS_FRAUD} AS is_fraud FROM {SCORED_HISTORY})"
ALERTS_WITH_EVENT_TIME = (
    f"(SELECT *, {strict_timestamp_sql()} AS event_time FROM alerts)"
)


def _text_field_sql(name: str) -> str:
    return f"""CASE WHEN json_type(doc, '$.{name}') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
        THEN doc ->> '$.{name}' END AS "{name}" """


JSON_OBJECTS = """(
    SELECT *, CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS doc
    FROM (SELECT *, decode(value) AS text FROM tx_messages))"""

PARSED_MESSAGES = f"""(
    SELECT partition_no, offset_no, appended_at, {_text_field_sql("tx_id")}, {_text_field_sql("user_id")},
           CASE WHEN json_type(doc, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT') OR (doc ->> '$.amount') = 'NaN'
                THEN try_cast(doc ->> '$.amount' AS DOUBLE) END AS amount,
           {_text_field_sql("category")}, {_text_field_sql("store")}, {_text_field_sql("payment_method")},
           CASE WHEN json_type(doc, '$.hour') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(doc ->> '$.hour' AS INTEGER) END AS hour,
           {_text_field_sql("timestamp")}
    FROM {JSON_OBJECTS})"""

SCORED_MESSAGES = scored_subquery(PARSED_MESSAGES)

PARSED_CSV_FILES = r"""(
    SELECT file_path, lines[1] AS header, lines[2:] AS data_rows,
           CASE WHEN NOT regexp_full_match(string_split(file_path, '/')[-1], '(?s)part-.*\.csv') THEN 'ignored'
                WHEN len(regexp_extract_all(file_text, '"')) % 2 = 1 THEN 'damaged'
                WHEN list_max([len(cells) FOR cells IN lines]) > len(lines[1]) THEN 'damaged'
                WHEN len(lines) < 2 THEN 'empty' ELSE 'ok' END AS status
    FROM (
        SELECT *, [[CASE WHEN starts_with(cell, '"') THEN replace(cell[2:-2], '""', '"') ELSE cell END
                    FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
                   FOR line IN regexp_extract_all(file_text, '(?:[^"\r\n]|"[^"]*")+')] AS lines
        FROM alert_files))"""


def _cell(name: str) -> str:
    return f"nullif(cells[list_position(header, '{name}')], '')"


def _double_cell(name: str) -> str:
    return rf"""CASE WHEN regexp_full_match({_cell(name)}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast({_cell(name)} AS DOUBLE)) THEN try_cast({_cell(name)} AS DOUBLE) END"""


def _integer_cell(name: str) -> str:
    return f"CASE WHEN {_double_cell(name)} % 1 = 0 THEN try_cast({_double_cell(name)} AS INTEGER) END"


_MILLISECONDS_PATTERN = r"\.\d{3}Z"

FOLDER_ALERTS = f"""(
    SELECT file_path, {_cell("tx_id")} AS tx_id, {_cell("user_id")} AS user_id, {_double_cell("amount")} AS amount,
           {_cell("category")} AS category, {_cell("store")} AS store, {_cell("payment_method")} AS payment_method,
           {_integer_cell("hour")} AS hour, {strict_timestamp_sql(_cell("timestamp"))} AS "timestamp",
           {_integer_cell("risk_score")} AS risk_score, {_cell("risk_level")} AS risk_level,
           {_cell("triggered_rules")} AS triggered_rules,
           {strict_timestamp_sql(_cell("processed_at"), _MILLISECONDS_PATTERN)} AS processed_at
    FROM (SELECT file_path, header, unnest(data_rows) AS cells FROM {PARSED_CSV_FILES} WHERE status = 'ok'))"""

FOLDER_PANEL_COUNTS = f"""(
    SELECT panel, item, count(*) AS n_alerts
    FROM (UNPIVOT (SELECT store, category, risk_level FROM {FOLDER_ALERTS})
          ON store, category, risk_level INTO NAME panel VALUE item)
    GROUP BY ALL)"""

RULE_MATCH_CONDITION = """(r.amount_above IS NULL OR t.amount > r.amount_above)
    AND (r.hour_below IS NULL OR t.hour < r.hour_below)
    AND (r.category IS NULL OR t.category = r.category)
    AND (r.payment_method IS NULL OR t.payment_method = r.payment_method)"""
