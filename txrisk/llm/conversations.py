"""Repair the turn structure of conversations with minimum-cost edits, and record an audit trail of every edit.

A valid conversation is either empty, or an optional system turn followed by user/assistant turn pairs.
Dynamic programming over the four states of that grammar finds the minimum-cost repair, breaking ties
by the lexicographically smallest audit string; :mod:`txrisk.llm.audit_paths` stores the paths.

Long conversations are split into segments, and each segment is solved for every possible start state.
The same algorithm merges groups of segment summaries, level by level, until one summary remains per
conversation. Its optimal path is then propagated back down the tree to the segments.
"""

import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache, reduce
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txrisk.llm.audit_paths import HASH_MODULUS, Frontier, Transition, advance, start_at
from txrisk.llm.corpus import valid_text
from txrisk.operators.ordered import with_row_number
from txrisk.operators.skew import lookup, size_aware_lookup
from txrisk.session import checkpoint, parallelism, register_pickle_by_value

register_pickle_by_value(__name__)

SEGMENT_ROWS = 1024
SEGMENT_BYTES = 8 * 2**20

KEEP, REROLE, DELETE, INSERT = "KRDI"
EDIT_COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATION_COST = 1
FAULTS = ("blank", "duplicate", "truncated")

_START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = _STATES = range(4)
_ACCEPTING_STATES = (_START, _AFTER_ASSISTANT)
# Maps (current state, role initial) to the next state.
_ROLE_TRANSITIONS = {
    (_START, "s"): _AFTER_SYSTEM,
    (_START, "u"): _AFTER_USER,
    (_AFTER_SYSTEM, "u"): _AFTER_USER,
    (_AFTER_USER, "a"): _AFTER_ASSISTANT,
    (_AFTER_ASSISTANT, "u"): _AFTER_USER,
}
_VALID_ROLE_PAIRS = ("su", "ua", "au")
_WHITESPACE = " \t\n\x0b\x0c\r"

_STEP_SCHEMA = "struct<edit: string, row: int, role: string>"
_SEGMENT_PATH_SCHEMA = (
    "struct<source: int, target: int, cost: long, rank: int, audit: string>"
)
_MERGED_PATH_SCHEMA = (
    "struct<source: int, target: int, cost: long, rank: int, picks: array<int>>"
)
_PARTS_PER_JOIN = 1024
_COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
_MAX_COUNT = 2**63 - 1
_SUMMARY_BATCH_SIZE = 4096


def _build_transitions(
    edit: str, initials: str, extra_cost: int = 0
) -> list[Transition]:
    cost = EDIT_COSTS[edit] + extra_cost
    return [
        Transition(state, target, cost, ord(edit))
        for (state, initial), target in _ROLE_TRANSITIONS.items()
        if initial in initials
    ]


def _build_row_transitions(initial: str, fault: str) -> list[Transition]:
    deletions = [
        Transition(state, state, EDIT_COSTS[DELETE], ord(DELETE)) for state in _STATES
    ]
    if fault in "bd":
        return deletions
    extra_cost = TRUNCATION_COST if fault == "t" else 0
    return [
        *_build_transitions(KEEP, initial, extra_cost),
        *_build_transitions(REROLE, "ua", extra_cost),
        *deletions,
    ]


_INSERT_TRANSITIONS = _build_transitions(INSERT, "ua")
_ROW_TRANSITIONS = {
    initial + fault: _build_row_transitions(initial, fault)
    for initial in "sua?"
    for fault in "bdt-"
}


def _expand_insertions(frontier: Frontier) -> Frontier:
    """Extend the frontier by up to two insertions. A third would only revisit a state reached by the first."""
    return advance(
        advance(frontier, _INSERT_TRANSITIONS, may_stay=True),
        _INSERT_TRANSITIONS,
        may_stay=True,
    )


def find_min_cost_repairs(
    outline: str, state: int = _START, is_last: bool = True, modulus: int = HASH_MODULUS
) -> list[tuple]:
    """Return the end state, cost and audit string of the optimal repair for each end state, sorted by audit.

    ``outline`` encodes each row as two characters: the initials of its role (or ``?``) and its fault (or ``-``).
    Non-final segments have no trailing insertions, so none of their audits is a prefix of another, and
    extending the audits preserves their sort order.
    """
    frontier = start_at(state, modulus)
    for offset in range(0, len(outline), 2):
        frontier = advance(
            _expand_insertions(frontier), _ROW_TRANSITIONS[outline[offset : offset + 2]]
        )
    if is_last:
        frontier = _expand_insertions(frontier)
        best_state = min(
            (end for end in _ACCEPTING_STATES if end in frontier), key=frontier.get
        )
        frontier = {best_state: frontier[best_state]}
    end_states = sorted(frontier, key=lambda end: frontier[end].audit)
    return [
        (end, frontier[end].cost, bytes(frontier[end].audit.symbols()).decode())
        for end in end_states
    ]


def _steps(outline: str, audit: str, state: int) -> list[tuple]:
    """Decode an audit string into tuples of edit, row index (None for insertions) and assigned role (or None)."""
    steps, row_index = [], 0
    for edit in audit:
        role = (
            ("assistant" if state == _AFTER_USER else "user")
            if edit in (REROLE, INSERT)
            else None
        )
        steps.append((edit, None if edit == INSERT else row_index, role))
        if edit != DELETE:
            state = _ROLE_TRANSITIONS[
                state, role[0] if role else outline[2 * row_index]
            ]
        row_index += edit != INSERT
    return steps


def _compute_repair_steps(outline: Column) -> Column:
    """Compute the repair steps for a whole conversation. Most outlines repeat often, so solutions are cached."""

    @F.arrow_udf(f"array<{_STEP_SCHEMA}>")
    def solve(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_steps = lru_cache(4096)(
            lambda outline_str: _steps(
                outline_str, find_min_cost_repairs(outline_str)[0][2], _START
            )
        )
        for outlines in batches:
            encoded = outlines.dictionary_encode()
            yield _steps_to_arrow(map(get_steps, encoded.dictionary.to_pylist())).take(
                encoded.indices
            )

    return solve(outline)


def _steps_to_arrow(steps: Iterator[list[tuple]]) -> pa.Array:
    return pa.array(
        list(steps),
        pa.list_(
            pa.struct({"edit": pa.string(), "row": pa.int32(), "role": pa.string()})
        ),
    )


def _compute_segment_paths(outline: Column, is_last: Column) -> Column:
    """Compute a segment's optimal path for each source and target state, with its audit ``rank`` per source."""

    def find_paths(outline_str: str, is_last_segment: bool) -> list[dict]:
        return [
            {"source": state, "target": end, "cost": cost, "rank": rank, "audit": audit}
            for state in _STATES
            for rank, (end, cost, audit) in enumerate(
                find_min_cost_repairs(outline_str, state, is_last_segment)
            )
        ]

    @F.arrow_udf(f"array<{_SEGMENT_PATH_SCHEMA}>")
    def solve(outlines: pa.Array, is_last_flags: pa.Array) -> pa.Array:
        return pa.array(
            list(map(find_paths, outlines.to_pylist(), is_last_flags.to_pylist()))
        )

    return solve(outline, is_last)


def _merge_segment_paths(segment_paths: list[list[dict]]) -> list[dict]:
    """Merge the paths of consecutive segments. ``picks`` holds the index of the path selected in each segment.

    Audits are represented by their ranks, so the result is as compact as that of a single segment.
    """
    stages = [[Transition(*path.values()) for path in paths] for paths in segment_paths]
    merged_paths = []
    for source in _STATES:
        frontier = reduce(advance, stages, start_at(source))
        for rank, (target, path) in enumerate(
            sorted(frontier.items(), key=lambda item: item[1].audit)
        ):
            state, path_indices = source, []
            for transitions, symbol in zip(stages, path.audit.symbols()):
                path_indices.append(
                    [
                        (transition.source, transition.symbol)
                        for transition in transitions
                    ].index((state, symbol))
                )
                state = transitions[path_indices[-1]].target
            merged_paths.append(
                {
                    "source": source,
                    "target": target,
                    "cost": path.cost,
                    "rank": rank,
                    "picks": path_indices,
                }
            )
    return merged_paths


def _paths_to_transitions(paths_col: str) -> Column:
    return F.transform(paths_col, lambda path: path.dropFields("audit", "picks")).alias(
        "moves"
    )


def _select_segment_paths(
    segments: DataFrame, rows_per_segment: int, n_rows: int
) -> DataFrame:
    """For each ``segment``, return as ``chosen`` the index in ``moves`` used by its conversation's optimal repair.

    Segments are split at multiples of ``rows_per_segment``, with row numbers up to ``n_rows``. Each task
    merges a bounded number of segments, so the recursion depth is logarithmic in the row count.
    """
    if rows_per_segment > n_rows:
        candidates = F.transform(
            "moves",
            lambda path, index: F.struct(
                path.source != _START, path.cost, path.rank, index.name("at")
            ),
        )
        return segments.select("segment", F.array_min(candidates).at.alias("chosen"))

    @F.arrow_udf(f"array<{_MERGED_PATH_SCHEMA}>")
    def merge_paths(groups: pa.Array) -> pa.Array:
        return pa.array([_merge_segment_paths(group.as_py()) for group in groups])

    rows_per_group = rows_per_segment * _PARTS_PER_JOIN
    members = F.sort_array(F.collect_list(F.struct("segment", "moves"))).alias(
        "members"
    )
    groups = segments.groupBy("conv_id", F.expr(f"segment div {rows_per_group}")).agg(
        F.min("segment").alias("segment"), members
    )
    paths = merge_paths("members.moves").alias("ways")
    segment_ids = F.col("members.segment").alias("segments")
    groups = checkpoint(groups.select("conv_id", "segment", segment_ids, paths))
    selected_paths = _select_segment_paths(
        groups.select("conv_id", "segment", _paths_to_transitions("ways")),
        rows_per_group,
        n_rows,
    )
    segment_selections = F.arrays_zip("segments", F.get("ways", F.col("chosen")).picks)
    return groups.join(selected_paths, "segment").select(
        F.inline(segment_selections).alias("segment", "chosen")
    )


def _find_segment_boundaries(segments: DataFrame) -> DataFrame:
    """Join on row number to find the row ``before`` each ``segment`` and the ``next`` segment in its conversation."""

    def boundary_key(row_number: Column) -> Column:
        return F.struct("conv_id", row_number.alias("number"))

    last_row = F.element_at("rows", -1)
    spans = segments.select(
        "segment",
        last_row,
        boundary_key(F.col("segment")),
        boundary_key(last_row.number + 1),
    )
    predecessors = spans.toDF("segment", "before", "unused", "start").select(
        "start", "before"
    )
    successors = spans.toDF("next", "row", "end", "unused").select("end", "next")
    spans = spans.toDF("segment", "row", "start", "end")
    return (
        spans.join(predecessors, "start", "left")
        .join(successors, "end", "left")
        .select("segment", "before", "next")
    )


def _classify_fault(is_duplicate: Column) -> Column:
    text = F.btrim("text", F.lit(_WHITESPACE))
    has_end_punctuation = text.endswith(".") | text.endswith("!") | text.endswith("?")
    return (
        F.when(text == "", "blank")
        .when(is_duplicate, "duplicate")
        .when(~has_end_punctuation, "truncated")
        .alias("fault")
    )


def _encode_outline(rows: Column) -> Column:
    def encode_row(row: Column) -> Column:
        role = F.left(row.role, F.lit(1))
        role = F.when(role.isin(*"sua"), role).otherwise("?")
        return F.concat(role, F.coalesce(F.left(row.fault, F.lit(1)), F.lit("-")))

    return F.array_join(F.transform(rows, encode_row), "")


def _check_turn_structure(row: Column, previous: Column) -> list[Column]:
    """Return the number of missing turns before a row, and whether the role transition into it is illegal."""
    gap = F.greatest(row.turn.cast("decimal(20)") - previous.turn - 1, F.lit(0))
    role_pair = F.concat(*(F.rpad(turn.role, 1, "?") for turn in (previous, row)))
    is_illegal = F.coalesce(~role_pair.isin(*_VALID_ROLE_PAIRS), F.lit(False))
    return [
        F.least(gap, F.lit(_MAX_COUNT)).cast("long").alias("gap"),
        is_illegal.alias("is_illegal"),
    ]


def _compute_short_conversation_edits(turns: DataFrame) -> DataFrame:
    """Compute ordered edits for conversations known to be small, using a single shuffle."""
    is_duplicate = (
        F.row_number().over(
            Window.partitionBy("conv_id", "role", "text").orderBy("turn")
        )
        > 1
    )
    flagged_turns = turns.repartition("conv_id").withColumn("is_repeat", is_duplicate)
    rows = F.collect_list(
        F.struct(
            "turn", "role", "text", "is_repeat", _classify_fault(F.col("is_repeat"))
        )
    )
    conversations = flagged_turns.groupBy("conv_id").agg(
        F.sort_array(rows).alias("rows")
    )
    steps = conversations.select(
        "*",
        F.posexplode(_compute_repair_steps(_encode_outline(F.col("rows")))).alias(
            "step", "done"
        ),
    )
    row, previous = (F.get("rows", F.col("done.row") - lag) for lag in (0, 1))
    fields = (row[name].alias(name) for name in ("turn", "role", "text", "fault"))
    return steps.select(
        "conv_id",
        F.col("step").cast("long"),
        "done",
        *fields,
        *_check_turn_structure(row, previous),
    )


def _replace_text_with_fault(numbered_turns: DataFrame) -> DataFrame:
    """Replace each row's text with its ``fault``, without collecting a conversation or all duplicates of a text."""
    dedup_key = F.struct(
        "conv_id", F.sha2("role", 256).alias("role"), F.sha2("text", 256).alias("text")
    ).alias("said")
    faults = F.array(_classify_fault(F.lit(False)), _classify_fault(F.lit(True))).alias(
        "faults"
    )
    role_initial = F.left("role", F.lit(1)).alias("role")
    rows = checkpoint(
        numbered_turns.select(
            "conv_id", "number", "turn", role_initial, dedup_key, faults
        )
    )
    with_first_seen = lookup(
        rows,
        rows.groupBy("said").agg(F.min("number").alias("first")),
        ["said"],
        ["number"],
        "inner",
    )
    return with_first_seen.withColumn(
        "fault", F.get("faults", (F.col("number") > F.col("first")).cast("int"))
    )


def _compute_long_conversation_edits(turns: DataFrame, segment_rows: int) -> DataFrame:
    """Compute edits for conversations of any size. No group exceeds one segment outline or one batch of summaries."""
    turns = checkpoint(turns)
    rows = with_row_number(
        turns, ["conv_id", "turn", "role", "text"], "number", has_copies=True
    )
    row_metadata = F.struct("number", "turn", "role", "fault")
    segments = _replace_text_with_fault(rows).groupBy(
        "conv_id", F.expr(f"number div {segment_rows}")
    )
    segments = segments.agg(
        F.min("number").alias("segment"),
        F.sort_array(F.collect_list(row_metadata)).alias("rows"),
    )
    segments = checkpoint(segments)
    solved = segments.repartition(parallelism(rows.sparkSession), "segment").join(
        _find_segment_boundaries(segments), "segment"
    )
    solved = solved.withColumn("outline", _encode_outline(F.col("rows")))
    solved = solved.withColumn(
        "ways", _compute_segment_paths(F.col("outline"), F.col("next").isNull())
    )
    solved = checkpoint(
        solved.select("conv_id", "segment", "before", "rows", "outline", "ways")
    )

    selected_paths = _select_segment_paths(
        solved.select("conv_id", "segment", _paths_to_transitions("ways")),
        segment_rows,
        turns.count(),
    )
    path = F.get("ways", F.col("chosen"))

    @F.arrow_udf(f"array<{_STEP_SCHEMA}>")
    def decode_audits(
        outlines: pa.Array, audits: pa.Array, states: pa.Array
    ) -> pa.Array:
        return _steps_to_arrow(
            map(_steps, outlines.to_pylist(), audits.to_pylist(), states.to_pylist())
        )

    exploded_steps = F.posexplode(
        decode_audits("outline", path.audit, path.source)
    ).alias("index", "done")
    row = F.get("rows", F.col("done.row"))
    previous = F.coalesce(F.get("rows", F.col("done.row") - 1), "before")
    # Each row adds at most two insertions, so tripling the row number leaves room for all of a segment's steps.
    step = (3 * F.col("segment") + F.col("index")).alias("step")
    steps = solved.join(selected_paths, "segment").select("*", exploded_steps)
    fields = (row[name].alias(name) for name in ("number", "fault"))
    steps = checkpoint(
        steps.select(
            "conv_id", step, "done", *fields, *_check_turn_structure(row, previous)
        )
    )
    insertions = steps.where(F.col("number").isNull())
    return (
        steps.join(rows.drop("conv_id"), "number")
        .unionByName(insertions, allowMissingColumns=True)
        .drop("number")
    )


def _with_edit_costs(edits: DataFrame) -> DataFrame:
    edit = F.col("done.edit")
    base_cost = F.create_map(
        *(F.lit(value) for entry in EDIT_COSTS.items() for value in entry)
    )[edit]
    extra_cost = F.when(
        (edit != DELETE) & (F.col("fault") == "truncated"), TRUNCATION_COST
    ).otherwise(0)
    return edits.select(
        "conv_id",
        "step",
        edit,
        (base_cost + extra_cost).alias("cost"),
        F.coalesce("done.role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        "turn",
        F.col("role").alias("old_role"),
        "fault",
        "gap",
        "is_illegal",
    )


def _summarize_steps(steps: Iterator[Sequence]) -> list:
    counts, audit, digest, separator = (
        [0] * len(_COUNT_COLUMNS),
        bytearray(),
        hashlib.sha256(),
        b"",
    )
    for _, edit, line, *step_counts in steps:
        counts = [total + count for total, count in zip(counts, step_counts)]
        audit += edit.encode()
        if edit != DELETE:
            digest.update(separator + line)
            separator = b"\n"
    return [
        *(min(total, _MAX_COUNT) for total in counts),
        audit.decode(),
        digest.hexdigest(),
    ]


def _summarize_edits(sorted_edits: DataFrame) -> DataFrame:
    """Aggregate edits per conversation. Each conversation must be contiguous in one partition and sorted by step."""
    flags = [
        *(F.col("fault").eqNullSafe(fault) for fault in FAULTS),
        F.col("is_illegal"),
    ]
    line = F.concat("role", F.lit(":"), "text").cast("binary")
    summary_ddl = ", ".join(
        [
            *(f"{name} long" for name in _COUNT_COLUMNS),
            "audit string",
            "repaired_sha256 string",
        ]
    )
    schema = StructType(
        [sorted_edits.schema["conv_id"], *StructType.fromDDL(summary_ddl)]
    )
    arrow_schema = to_arrow_schema(schema)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        steps = (step for batch in batches for step in zip(*batch.to_pydict().values()))
        summaries = (
            [conv_id, *_summarize_steps(conv_steps)]
            for conv_id, conv_steps in groupby(steps, itemgetter(0))
        )
        while summary_batch := list(islice(summaries, _SUMMARY_BATCH_SIZE)):
            yield pa.record_batch(list(zip(*summary_batch)), arrow_schema)

    steps = sorted_edits.select("conv_id", "edit", line, "gap", *flags, "cost").toDF(
        "conv_id", "edit", "line", *_COUNT_COLUMNS
    )
    return steps.mapInArrow(summarize_partition, schema)


class RepairResult(NamedTuple):
    """Three views of the same repair.

    ``edits`` has one row per edit, with ``step`` increasing within each conversation. ``edit`` is K (keep),
    R (reassign to the expected role), D (delete) or I (insert an empty turn), and ``cost`` is its cost. ``role``
    and ``text`` describe the repaired turn. ``turn``, ``old_role``, ``fault``, ``gap`` (number of missing turns
    before it) and ``is_illegal`` (its role cannot follow the previous one) describe the input row.

    ``turns`` holds the repaired conversations: ``conv_id``, ``step``, ``role`` and ``text``.

    ``summaries`` has one row per conversation: ``gaps``, row counts per fault, ``illegal`` role pairs, ``cost``,
    the edit sequence as ``audit``, and ``repaired_sha256`` of its ``role:text`` lines. The checksum must be computed
    sequentially, so for this view only, each conversation streams through a single task that buffers just its audit.
    """

    edits: DataFrame
    turns: DataFrame
    summaries: DataFrame


def repair_conversations(
    turns: DataFrame,
    segment_rows: int = SEGMENT_ROWS,
    segment_bytes: int = SEGMENT_BYTES,
) -> RepairResult:
    """Find the minimum-cost edits that make each conversation (``conv_id``, ``turn``, ``role``, ``text``) valid.

    A row's fault is the first that applies of ``blank``, ``duplicate`` (same role and text as an earlier row) and
    ``truncated`` (does not end in . ! or ?). Blank and duplicate rows must be deleted. Roles match by first character.

    Conversations larger than ``segment_rows`` rows or ``segment_bytes`` are distributed across tasks and never
    collected into a single group. The result is the same regardless of conversation or text length.

    Null turns sort first, ties are broken by role and then text, and repeated rows count as duplicates. A null
    role or text is treated as empty, null ids form one conversation, other columns are ignored, and empty input
    produces no edits.
    """
    text_columns = (valid_text(F.col(name)).alias(name) for name in ("role", "text"))
    rows = turns.select(
        "conv_id", F.col("turn").cast("long"), *text_columns
    ).withColumn("key", F.xxhash64("conv_id"))
    is_long = (F.count("*") > segment_rows) | (
        F.sum(F.octet_length("text")) > segment_bytes
    )
    long_keys = checkpoint(
        rows.groupBy("key").agg(is_long.alias("is_long")).where("is_long").select("key")
    )
    if n_long := long_keys.count():
        salt_columns = ["turn", "role", "text"]
        short_df, long_df = (
            size_aware_lookup(rows, long_keys, n_long, ["key"], salt_columns, how)
            for how in ("anti", "semi")
        )
        short_df = _with_edit_costs(
            _compute_short_conversation_edits(short_df.drop("key"))
        )
        long_df = _with_edit_costs(
            _compute_long_conversation_edits(long_df.drop("key"), segment_rows)
        )
        edits = short_df.union(long_df)
        sorted_edits = short_df.union(
            long_df.repartition("conv_id").sortWithinPartitions("conv_id", "step")
        )
    else:
        edits = sorted_edits = _with_edit_costs(
            _compute_short_conversation_edits(rows.drop("key"))
        )
    repaired_turns = edits.where(F.col("edit") != DELETE).select(
        "conv_id", "step", "role", "text"
    )
    return RepairResult(edits, repaired_turns, _summarize_edits(sorted_edits))
