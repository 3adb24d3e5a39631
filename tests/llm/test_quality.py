"""Tests for the quality classifier. All texts are synthetic, and the low-quality ones are deliberately corrupted."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    make_random_text,
    with_clashing_columns,
)
from txrisk.llm import quality
from txrisk.llm.quality import STATISTICS, FourierMap, QualityModel
from txrisk.llm.queries import quality_scores, read_corpus_table
from txrisk.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    await_queries,
    start_parquet_sink,
)

TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", "### "),
    lambda text: (text.split()[0] + " ") * 80,
]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def examples(spark, statistics: np.ndarray, is_good: np.ndarray):
    rows = list(zip(statistics.tolist(), is_good.astype(int).tolist()))
    return spark.createDataFrame(rows, "statistics array<float>, quality int")


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (
            n,
            (
                TEXT_CORRUPTIONS[n % 3](make_random_text(n, 30 + n))
                if n % 4 == 0
                else make_random_text(n, 30 + n)
            ),
        )
        for n in range(200)
    ]
    stats_df = quality.compute_document_statistics(documents(spark, texts))
    return QualityModel.fit(
        quality.attach_labels(
            stats_df, labels(spark, [(n, int(n % 4 > 0)) for n in range(200)])
        )
    )


def test_document_statistics_match_hand_computed_values(spark):
    docs = documents(spark, [(1, "Żó 7 ab.\n\nab ab ab $\nŻó 7 ab."), (2, None)])
    rows = quality.compute_document_statistics(docs).orderBy("doc_id").collect()
    actual, null_text_stats = (
        dict(zip(STATISTICS, row.statistics, strict=True)) for row in rows
    )
    expected = {
        "upper_case_share": 2 / 29,
        "letter_share": 12 / 29,
        "digit_share": 2 / 29,
        "symbol_share": 1 / 29,
        "plain_word_share": 0.5,
        "sentence_end_share": 0.2,
        "distinct_word_share": 0.5,
        "top_word_share": 0.3,
        "distinct_pair_share": 0.7,
        "distinct_line_share": 2 / 3,
        "finished_line_share": 2 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert (
        np.isfinite(list(null_text_stats.values())).all()
        and null_text_stats["log_words"] == 0
    )


def test_random_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(40, 3)) * [1, 10, 100]
    scale = np.array([1.0, 10, 100])
    features = FourierMap.draw(np.ones(3), scale, 20_000, bandwidth=0.8, seed=0)(
        points
    )[:, :-1]
    squared_distances = (((points[:, None] - points) / scale) ** 2).mean(axis=2)
    assert (
        np.abs(features @ features.T - np.exp(-squared_distances / (2 * 0.8**2))).max()
        < 0.03
    )


def test_distributed_fit_matches_local_ridge_regression_and_is_calibrated(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = np.random.default_rng(2)
    points = np.zeros((9000, len(STATISTICS)), np.float32)
    points[:, :2] = rng.normal(size=(len(points), 2))
    # The class boundary is a circle, so no linear model can fit it. The first point is heavily duplicated.
    points[:500] = points[0]
    probability = np.where(np.hypot(*points[:, :2].T) < 1.1, 0.9, 0.2)
    is_good = rng.random(len(points)) < probability
    train_slice = slice(6000)
    fitted_model = QualityModel.fit(
        examples(spark, points[train_slice], is_good[train_slice]),
        64,
        bandwidth=0.2,
        penalties=[0.5],
    )

    design_matrix = np.vstack(
        [fitted_model.features(points[train_slice]), np.sqrt(0.5) * np.eye(65)[:-1]]
    )
    expected_weights = np.linalg.lstsq(
        design_matrix, np.append(is_good[train_slice], np.zeros(64))
    )[0]
    assert fitted_model.weights == pytest.approx(expected_weights, abs=1e-6)

    test_df = examples(spark, points[6000:], is_good[6000:]).select(
        fitted_model.score(F.col("statistics")), "quality"
    )
    scores, outcomes = np.array(test_df.collect()).T
    for mask in (scores < 0.3, scores > 0.8):
        assert mask.mean() > 0.25 and outcomes[mask].mean() == pytest.approx(
            scores[mask].mean(), abs=0.04
        )


@pytest.mark.parametrize("seed", range(20))
def test_pool_adjacent_violators_matches_isotonic_min_max_formula(seed):
    rng = np.random.default_rng(seed)
    n = rng.integers(1, 9, 12)
    n_good = rng.binomial(n, np.linspace(0.2, 0.8, 12))
    indices = range(12)
    expected = {
        max(
            min(n_good[a : b + 1].sum() / n[a : b + 1].sum() for b in indices[i:])
            for a in indices[: i + 1]
        )
        for i in indices
    }
    knots, probabilities = quality.pool_adjacent_violators(np.arange(12.0), n, n_good)
    assert (
        probabilities.tolist() == pytest.approx(sorted(expected))
        and (np.diff(knots) > 0).all()
    )


def test_unseen_corrupted_texts_score_low_and_clean_texts_score_high(spark, model):
    rng = random.Random(5)
    clean_texts = [make_random_text(1000 + n, rng.randint(40, 200)) for n in range(30)]
    rows = [
        *enumerate(clean_texts, 1),
        *((-n, TEXT_CORRUPTIONS[n % 3](text)) for n, text in enumerate(clean_texts, 1)),
    ]
    scored = quality.score_quality(documents(spark, rows), model).collect()
    assert all((row.score >= 0.3) == (row.doc_id > 0) for row in scored)


def test_streaming_scores_from_saved_model_match_batch_scores(
    spark, model, mounted, tmp_path
):
    docs = documents(
        spark,
        [
            (
                n,
                (
                    TEXT_CORRUPTIONS[0](make_random_text(n, 60))
                    if n % 2
                    else make_random_text(n, 60)
                ),
            )
            for n in range(6)
        ],
    )
    docs.write.parquet(f"{tmp_path}/in")
    model.save(spark, f"{mounted}/model.json")
    stream_df = spark.readStream.schema(docs.schema).parquet(f"{tmp_path}/in")
    scored = quality.score_quality(
        stream_df, QualityModel.load(spark, f"{mounted}/model.json")
    )
    await_queries(
        start_parquet_sink(
            scored,
            "quality",
            f"{tmp_path}/out",
            f"{tmp_path}/progress",
            AVAILABLE_NOW_TRIGGER,
        )
    )
    assert to_multiset(spark.read.parquet(f"{tmp_path}/out")) == to_multiset(
        quality.score_quality(docs, model)
    )


def test_save_refuses_overwrite_and_load_rejects_mismatched_statistics(
    spark, model, monkeypatch, tmp_path
):
    model.save(spark, path := f"{tmp_path}/model.json")
    with pytest.raises(FileExistsError):
        model.save(spark, path)
    monkeypatch.setattr(quality, "STATISTICS", STATISTICS[::-1])
    with pytest.raises(ValueError, match="other document statistics"):
        QualityModel.load(spark, path)


def test_handles_edge_cases_clashing_columns_and_empty_input(spark, model):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    scored = quality.score_quality(docs, model)
    assert scored.columns == docs.columns and set(CONFLICTING_COLUMN_NAMES) < set(
        scored.columns
    )
    rows = scored.collect()
    assert to_multiset(scored, "doc_id", "text") == to_multiset(docs, "doc_id", "text")
    assert all(0 <= row.score <= 1 for row in rows)
    assert len({(row.text or "", row.score) for row in rows}) == len(
        {row.text or "" for row in rows}
    )
    assert quality.score_quality(docs.limit(0), model).isEmpty()


@pytest.mark.parametrize(
    ("given", "answer"),
    [
        ([], 0.5),
        ([(4, None), (None, 1), (77, 0)], 0.5),
        ([(4, 1)], 1),
        ([(4, 0), (9, 1), (9, 0), (5, 7)], 0),
    ],
)
def test_uninformative_labels_produce_constant_score(spark, given, answer):
    stats_df = quality.compute_document_statistics(
        documents(spark, EDGE_CASE_DOCUMENTS)
    )
    fitted_model = QualityModel.fit(
        quality.attach_labels(stats_df, labels(spark, given))
    )
    assert {
        score
        for (score,) in stats_df.select(
            fitted_model.score(F.col("statistics"))
        ).collect()
    } == {answer}


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, shop_data, tmp_path
):
    true_labels = dict(
        read_corpus_table(spark, shop_data, "labels")
        .select("doc_id", "quality")
        .collect()
    )
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    read_corpus_table(spark, shop_data).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    flipped_labels = [
        (doc_id, 1 - label if doc_id in held_out_ids else label)
        for doc_id, label in true_labels.items()
    ]
    labels(spark, flipped_labels).write.parquet(str(tmp_path / "labels.parquet"))
    baseline_rows, flipped_rows = (
        quality_scores(spark, data_dir).orderBy("doc_id").collect()
        for data_dir in (shop_data, tmp_path)
    )
    assert [row.score for row in baseline_rows] == pytest.approx(
        [row.score for row in flipped_rows], abs=1e-6
    )
    assert {row.doc_id for row in baseline_rows if row.held_out} & set(
        true_labels
    ) == held_out_ids
    assert (
        np.mean(
            [
                row.predicted == true_labels[row.doc_id]
                for row in baseline_rows
                if row.doc_id in held_out_ids
            ]
        )
        > 0.95
    )
