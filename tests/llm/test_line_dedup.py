import random
import re
from collections import Counter

from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    with_clashing_columns,
)
from txrisk.llm import queries
from txrisk.llm.line_dedup import is_empty_after_dedup, remove_repeated_lines


def reference_line_dedup(rows, window_size: int = 3) -> Counter:
    seen, result = set(), Counter()
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        non_blank, removed = [
            n for n, line in enumerate(lines) if line.strip(" \t\r")
        ], set()
        for start in range(len(non_blank) - window_size + 1):
            window = tuple(
                lines[n].strip(" \t\r") for n in non_blank[start : start + window_size]
            )
            if window in seen:
                removed.update(
                    range(non_blank[start], non_blank[start + window_size - 1] + 1)
                )
            seen.add(window)
        result[
            doc_id,
            "\n".join(line for n, line in enumerate(lines) if n not in removed),
            len(removed),
        ] += 1
    return result


def test_duplicate_windows_are_merged_into_removed_spans(spark):
    rows = [
        (2, "x\na\n\n b\r\nc\nd\ny\nb\nc\nd"),
        (1, "a\nb\nc\nd"),
        (3, "a\nb\nc\n"),
        (4, "a\nb\nz"),
    ]
    deduplicated = remove_repeated_lines(documents(spark, rows))
    actual = {
        row.doc_id: (row.text, [tuple(span) for span in row.removed_spans])
        for row in deduplicated.collect()
    }
    assert actual == {
        1: ("a\nb\nc\nd", []),
        2: ("x\ny", [(2, 6), (8, 10)]),
        3: ("", [(1, 3)]),
        4: ("a\nb\nz", []),
    }
    assert to_multiset(deduplicated.filter(is_empty_after_dedup()), "doc_id") == {
        (3,): 1
    }


def test_random_and_very_long_documents_match_brute_force(spark):
    rng = random.Random(0)
    lines = ["a", "b", "c", " a", "d\r", "", " ", "é", "ab"]
    rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randint(0, 12)))) for n in range(300)
    ]
    rows.append((300, "\n".join(str(rng.randrange(40)) for _ in range(60_000))))
    for window_size in (1, 3):
        deduplicated = remove_repeated_lines(documents(spark, rows), window_size)
        assert to_multiset(
            deduplicated, "doc_id", "text", "n_removed"
        ) == reference_line_dedup(rows, window_size)


def test_handles_edge_cases_clashing_columns_and_empty_input(spark):
    duplicate_text = "a\nb\nc"
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (None, duplicate_text),
        (None, duplicate_text),
        (0, duplicate_text),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    deduplicated = remove_repeated_lines(docs)
    assert deduplicated.columns == [*docs.columns, "removed_spans"]
    assert to_multiset(deduplicated, "doc_id", "text") == Counter([*rows[:-1], (0, "")])
    assert set(to_multiset(deduplicated, "key", "windows", "result")) == {
        ("key", "windows", "result")
    }
    assert remove_repeated_lines(documents(spark, [])).isEmpty()


def test_text_column_is_pruned_from_exploded_windows(spark, monkeypatch):
    # Checkpointing truncates the lineage, which would hide the explode from the plan.
    monkeypatch.setattr("txrisk.llm.corpus.checkpoint", lambda df: df)
    plan = (
        remove_repeated_lines(documents(spark, []))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    (passthrough_columns,) = re.findall(
        r"Generate posexplode\(.*?\), \[([^\]]*)\], false", plan, re.DOTALL
    )
    assert "text#" not in passthrough_columns


def test_query_matches_brute_force(spark, shop_data):
    expected = reference_line_dedup(
        to_multiset(queries.read_corpus_table(spark, shop_data), "doc_id", "text")
    )
    assert (
        to_multiset(
            queries.deduplicated_lines(spark, shop_data), "doc_id", "text", "n_removed"
        )
        == expected
    )
