"""Tests for alert folders on a real file system. All file contents are synthetic, and many are deliberately malformed."""

import csv
import io
import random
import tracemalloc
from itertools import product
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.datasets import (
    ALERT_CSV_HEADER,
    BASE_TIMESTAMP,
    EDGE_CASE_TEXTS,
    make_alert,
    make_alerts_df,
    to_csv_text,
)
from txrisk.jobs.compaction import compact_alert_files
from txrisk.operators import alert_files, skew
from txrisk.schema import ALERT_FIELDS, STORED_ALERT
from txrisk.sources import alert_csv, csv_pieces
from txrisk.sources.alert_folder import (
    archive_to_segments,
    list_alert_files,
    read_alert_files,
    read_alerts_tolerant,
    restore_files,
)
from txrisk.sources.csv_pieces import scan_quote_states
from txrisk.sources.tables import read_table


def write_files(folder: Path, contents: dict[str, str]) -> str:
    for name, text in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


@pytest.mark.parametrize("piece_bytes", [2**20, 100])
def test_folder_and_archive_produce_same_reports(
    spark, awkward_data, tmp_path, piece_bytes
):
    archive_df = archive_to_segments(read_table(spark, awkward_data, "alert_files"))
    folder = write_files(
        tmp_path / "with space",
        {row.file_path: row.file_text for row in archive_df.collect()},
    )
    files_df = read_alert_files(spark, folder, piece_bytes)
    for report in (
        alert_files.load_alerts,
        alert_files.audit_files,
        alert_files.alert_file_count,
    ):
        assert_same_rows(report(files_df).collect(), report(archive_df).collect())


def test_large_file_is_segmented_and_skipped_entirely_if_tail_is_malformed(
    spark, tmp_path
):
    text = "\ufeff" + to_csv_text([make_alert(store='two\n\n"lines"')] * 20_000)
    write_files(
        tmp_path,
        {
            "part-ok.csv": text,
            "part-long.csv": text + "," * 12,
            "part-open.csv": text + '"',
        },
    )
    files_df = read_alert_files(spark, str(tmp_path), piece_bytes=50_000)
    assert max(len(row.file_text) for row in files_df.collect()) < len(text) / 5
    counts_df = (
        alert_files.load_alerts(files_df).groupBy("file_path", "tx_id", "store").count()
    )
    assert_same_rows(
        counts_df.collect(), [("part-ok.csv", "TX1", 'two\n\n"lines"', 20_000)]
    )


def test_file_added_after_listing_is_excluded_from_reports(spark, tmp_path):
    files_df = read_alert_files(
        spark, write_files(tmp_path, {"part-0.csv": to_csv_text([make_alert()])})
    )
    write_files(tmp_path, {"part-1.csv": to_csv_text([make_alert()])})
    snapshot = alert_files.snapshot_folder(files_df)
    assert (
        snapshot.n_files,
        snapshot.alerts.count(),
        alert_files.audit_files(files_df).count(),
    ) == (1, 1, 1)


def test_missing_or_empty_folder_returns_empty_df_with_schema(spark, tmp_path):
    for path in (tmp_path / "missing", tmp_path):
        alerts_df = read_alerts_tolerant(spark, str(path))
        assert alerts_df.columns == ["file_path", *ALERT_FIELDS]
        assert dict(alerts_df.dtypes)["timestamp"] == "timestamp_ntz"
        assert alerts_df.isEmpty()
        assert (
            alert_files.snapshot_folder(read_alert_files(spark, str(path))).n_files == 0
        )


def test_reads_single_file_with_arbitrary_name_and_bom(spark, tmp_path):
    write_files(tmp_path, {"export.txt": "\ufeff" + to_csv_text([make_alert()])})
    (row,) = read_alerts_tolerant(spark, str(tmp_path / "export.txt")).collect()
    assert (row.tx_id, row.amount, row.timestamp, row.processed_at) == (
        "TX1",
        4000.0,
        BASE_TIMESTAMP,
        BASE_TIMESTAMP,
    )


def make_random_csv_files(
    n_files: int, max_fragments: int, header: str = "tx_id,user_id,store\n"
) -> tuple[dict[str, str], list[tuple]]:
    """Return random CSV contents keyed by file name, and the rows `csv.reader` parses from the well-formed files."""
    rng = random.Random(11)
    fragments = [
        "a",
        "ż",
        " ",
        ",",
        ",",
        '"',
        '""',
        '"x,\ny"',
        "\n",
        "\n",
        "\r\n",
        "\\",
    ]
    texts = [
        header + "".join(rng.choices(fragments, k=rng.randrange(max_fragments)))
        for _ in range(n_files)
    ]
    expected = []
    for index, text in enumerate(texts):
        # Append a sentinel line to detect unclosed quotes: it parses as its own row only if all quotes are closed.
        columns, *rows, last_row = [
            row for row in csv.reader(io.StringIO(text + "\nend", newline="")) if row
        ]
        if last_row == ["end"] and all(len(row) <= len(columns) for row in rows):
            expected += [
                (f"part-{index}.csv", *(field or None for field in (*row, "", "")[:3]))
                for row in rows
            ]
    return {f"part-{index}.csv": text for index, text in enumerate(texts)}, expected


def test_quote_state_prefix_scan_matches_sequential_scan():
    for transitions in product(product([False, True], repeat=2), repeat=5):
        actual = scan_quote_states(*np.array(transitions).T, np.array([False, True]))
        for state in (0, 1):
            assert actual[state].tolist() == [
                state := transition[state] for transition in transitions
            ]


@pytest.mark.parametrize("broadcast_bytes", [skew.BROADCAST_BYTES, 0])
def test_reassembles_records_and_headers_across_split_boundaries(
    spark, configure, monkeypatch, tmp_path, broadcast_bytes
):
    contents, expected = make_random_csv_files(
        14,
        70,
        header='\n\r\ntx_id,user_id,store,"a long,\n\nheader\n""cell""\n",b,c,d\n',
    )
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    original_snapshot = csv_pieces.snapshot

    def snapshot_with_tiny_splits(*args, **kwargs):
        configure({"spark.sql.files.maxPartitionBytes": "19"})
        snapshot_df = original_snapshot(*args, **kwargs)
        configure({"spark.sql.files.maxPartitionBytes": "128m"})
        return snapshot_df

    monkeypatch.setattr(csv_pieces, "snapshot", snapshot_with_tiny_splits)
    files_df = read_alert_files(spark, write_files(tmp_path, contents), piece_bytes=8)
    assert len(expected) > 20
    assert_same_rows(
        alert_files.load_alerts(files_df)
        .select("file_path", *ALERT_FIELDS[:2], "store")
        .collect(),
        expected,
    )


def test_parsing_matches_python_csv_reader_on_random_text(spark, tmp_path):
    contents, expected = make_random_csv_files(5000, 12)
    archive_df = archive_to_segments(
        spark.createDataFrame(
            list(contents.items()), "file_path string, file_text string"
        )
    )
    for files_df in (
        archive_df,
        read_alert_files(spark, write_files(tmp_path, contents), piece_bytes=1),
    ):
        alerts_df = alert_files.load_alerts(files_df).select(
            "file_path", "tx_id", "user_id", "store"
        )
        assert_same_rows(alerts_df.collect(), expected)


def test_long_field_and_wide_row_do_not_overflow_stack(spark, tmp_path):
    store = 'a "quoted", line\n' * 100_000
    contents = {
        "part-long.csv": to_csv_text([make_alert(store=store)]),
        "part-wide.csv": ALERT_CSV_HEADER + "\n" + "x," * 100_000,
    }
    write_files(tmp_path, contents)
    assert [
        row.store for row in read_alerts_tolerant(spark, str(tmp_path)).collect()
    ] == [store]


def test_written_csv_is_readable_by_pandas_and_both_readers(spark, tmp_path):
    stores = [*EDGE_CASE_TEXTS, "lone\rreturn", '"', '\\"']
    folder = str(tmp_path)
    alert_csv.write_alerts_csv(
        make_alerts_df(
            spark, [make_alert(hour=n, store=store) for n, store in enumerate(stores)]
        ),
        folder,
    )
    paths = tmp_path.glob("part-*.csv")
    alerts_pdf = pd.concat(
        pd.read_csv(path, keep_default_na=False, dtype={"store": str}) for path in paths
    )
    assert tuple(alerts_pdf.columns) == ALERT_FIELDS
    assert alerts_pdf.sort_values("hour").store.tolist() == [
        store or "" for store in stores
    ]
    assert set(alerts_pdf.processed_at) == {"2025-01-15T12:00:00.000Z"}
    for alerts_df in (
        alert_csv.read_alerts(spark, folder, STORED_ALERT),
        read_alerts_tolerant(spark, folder),
    ):
        assert [row.store for row in alerts_df.orderBy("hour").collect()] == [
            store or None for store in stores
        ]


@pytest.mark.parametrize("split_bytes", [None, 1])
def test_arbitrary_text_round_trips(spark, tmp_path, split_bytes):
    rng = random.Random(3)
    fragments = [
        "a",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\t",
        "\0",
        "#",
        "\ufeff",
        "\u2028",
        "😀",
        "null",
    ]
    rows = [
        make_alert(hour=n, tx_id="".join(rng.choices(fragments, k=1 + n % 4)))
        for n in range(2000)
    ] + [{}]
    alert_csv.write_alerts_csv(make_alerts_df(spark, rows), str(tmp_path))
    alerts_df = alert_csv.read_alerts(spark, str(tmp_path), STORED_ALERT, split_bytes)
    assert dict(alerts_df.select("hour", "tx_id").collect()) == {
        row.get("hour"): row.get("tx_id") for row in rows
    }


def test_strict_reader_finds_part_files_recursively(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "part-0.csv": to_csv_text([make_alert()]),
            "a/b/part-1.csv": to_csv_text([make_alert()]),
            "notes.csv": "x",
        },
    )
    assert alert_csv.read_alerts(spark, str(tmp_path), STORED_ALERT).count() == 2


def test_both_readers_read_files_in_hidden_subfolders_exactly_once(spark, tmp_path):
    subdirs = ["", "_old/", "_old/deeper/", "_old/.more/", "a/.b/", "_day=1/", "_x[1]/"]
    contents = {
        f"{subdir}part-0.csv": to_csv_text([make_alert(tx_id=f"in {subdir}")])
        for subdir in subdirs
    }
    folder = write_files(tmp_path, {**contents, "_old/notes.csv": "x"})
    for alerts_df in (
        alert_csv.read_alerts(spark, folder, STORED_ALERT),
        read_alerts_tolerant(spark, folder),
    ):
        assert sorted(row.tx_id for row in alerts_df.collect()) == sorted(
            f"in {subdir}" for subdir in subdirs
        )


@pytest.mark.parametrize("split_bytes", [None, 1])
def test_strict_reader_rejects_mismatched_header(spark, tmp_path, split_bytes):
    write_files(
        tmp_path, {"part-0.csv": to_csv_text([make_alert()], sorted(ALERT_FIELDS))}
    )
    with pytest.raises(Exception, match="header|FAILED_READ_FILE"):
        alert_csv.read_alerts(spark, str(tmp_path), STORED_ALERT, split_bytes).collect()


def test_strict_reader_splits_large_file_across_partitions(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.openCostInBytes": "100k",
            "spark.sql.files.minPartitionNum": "8",
        }
    )
    text = to_csv_text(
        [make_alert(hour=n, store=f'line\n"{n}",\n') for n in range(20_000)]
    )
    folder = write_files(
        tmp_path, {"good/part-0.csv": text, "bad/part-0.csv": text + '"'}
    )
    alerts_df = alert_csv.read_alerts(
        spark, f"{folder}/good", STORED_ALERT, split_bytes=10**6
    )
    rows = alerts_df.select(
        "hour", "store", "processed_at", F.spark_partition_id()
    ).collect()
    assert sorted(row[:3] for row in rows) == [
        (n, f'line\n"{n}",\n', BASE_TIMESTAMP) for n in range(20_000)
    ]
    assert np.bincount([row[3] for row in rows]).max() < len(rows) / 3
    with pytest.raises(Exception, match="unclosed quote"):
        alert_csv.read_alerts(
            spark, f"{folder}/bad", STORED_ALERT, split_bytes=10**6
        ).count()


def test_reads_and_writes_on_mounted_file_system(spark, mounted, tmp_path):
    write_files(
        tmp_path / "alerts",
        {"_old/part-1.csv": to_csv_text([make_alert()] * 50), "part-empty.csv": ""},
    )
    alert_csv.write_alerts_csv(
        make_alerts_df(spark, [make_alert()]).coalesce(1), f"{mounted}/alerts"
    )
    snapshot = alert_files.snapshot_folder(
        read_alert_files(spark, f"{mounted}/alerts", piece_bytes=1000)
    )
    assert (snapshot.n_files, snapshot.alerts.count()) == (3, 51)
    assert alert_csv.read_alerts(spark, f"{mounted}/alerts").count() == 51


def test_reads_all_files_despite_special_characters_edits_and_unrelated_commit_log(
    spark, tmp_path
):
    folder = tmp_path / "a+b %20{c}"
    alert_csv.write_alerts_csv(
        make_alerts_df(spark, [make_alert()]).coalesce(1), str(folder)
    )
    names = [
        next(folder.glob("part-*")).name,
        "10:30/part-10:30.csv",
        "ż #?/part-a+b%41.csv",
        "day=1/part-\n.csv",
    ]
    write_files(
        folder,
        {
            "_spark_metadata/0": "v1",
            **{name: to_csv_text([make_alert(tx_id=name)]) for name in names},
        },
    )
    alerts_df = read_alerts_tolerant(spark, str(folder)).select("file_path", "tx_id")
    assert_same_rows(alerts_df.collect(), zip(names, names))


def test_small_files_are_read_in_jvm_without_shuffle(spark, tmp_path):
    alerts_df = read_alerts_tolerant(
        spark, write_files(tmp_path, {"part-0.csv": to_csv_text([make_alert()])})
    )
    plan = alerts_df._jdf.queryExecution().executedPlan().toString()
    assert "binaryFile" in plan and not any(
        node in plan for node in ("Exchange", "Arrow", "Python")
    )


def test_file_count_does_not_read_contents_or_collect_paths(
    spark, bytes_moved, tmp_path
):
    names = [f"{'_old/' * (n % 2)}part-{n:0200d}.csv" for n in range(4000)]
    folder = write_files(
        tmp_path, {"notes.txt": "x", **dict.fromkeys(names, "x"), "part-.csv": ""}
    )
    counts = []
    alert_files.alert_file_count(list_alert_files(spark, f"{folder}/notes.txt")).first()
    tracemalloc.start()
    io_bytes = bytes_moved(
        lambda: counts.extend(
            alert_files.alert_file_count(list_alert_files(spark, folder)).first()
        )
    )
    _, peak_memory = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (counts, io_bytes) == ([4001], [0, 0])
    assert peak_memory < sum(map(len, names)) / 2


def test_compaction_reads_each_file_once(spark, bytes_moved, tmp_path):
    text = to_csv_text([make_alert()] * 5000)
    files_df = read_alert_files(
        spark, write_files(tmp_path / "alerts", {"part-0.csv": text})
    )
    bytes_read, _ = bytes_moved(
        lambda: compact_alert_files(files_df, str(tmp_path / "compacted"))
    )
    assert len(text) < bytes_read < 1.5 * len(text)


def test_restore_skips_existing_files_and_rejects_path_traversal(
    spark, mounted, tmp_path
):
    def make_archive_df(contents: dict[str, str]):
        return spark.createDataFrame(
            list(contents.items()), "file_path string, file_text string"
        ).coalesce(1)

    folder = tmp_path / "alerts"
    write_files(folder, {"part-0.csv": "newer"})
    restore_files(
        make_archive_df(
            {"part-0.csv": "older", "_a/b/part-1.csv": "ż\r\n", "x.gz": ""}
        ),
        f"{mounted}/alerts",
    )
    actual = {
        str(path.relative_to(folder)): path.read_bytes().decode()
        for path in folder.rglob("*")
        if path.is_file()
    }
    assert actual == {"part-0.csv": "newer", "_a/b/part-1.csv": "ż\r\n", "x.gz": ""}
    with pytest.raises(Exception, match="outside the folder"):
        restore_files(make_archive_df({"../part-2.csv": ""}), str(folder))


def test_union_aligns_by_name_casts_strings_and_keeps_duplicates(spark):
    legacy_df = spark.createDataFrame(
        [("4.0", "TX1", "oops")] * 2, "risk_score string, tx_id string, amount string"
    )
    union_df = alert_files.union_alerts(
        make_alerts_df(spark, [make_alert()]), legacy_df
    )
    expected = [
        ("TX1", 6, 4000.0, BASE_TIMESTAMP),
        ("TX1", 4, None, None),
        ("TX1", 4, None, None),
    ]
    assert_same_rows(
        union_df.select("tx_id", "risk_score", "amount", "timestamp").collect(),
        expected,
    )
