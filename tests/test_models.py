import json
import math
from datetime import date
from itertools import combinations, permutations

import numpy as np
import pandas as pd
import pytest

from tests.datasets import (
    ParquetStreamSource,
    make_critical_transaction,
    disputes,
    history,
    message,
    make_transaction,
)
from txrisk.models import (
    explanation,
    features,
    forest,
    isolation,
    rule_weights,
    segments,
)
from txrisk.models.evaluation import area_under_roc
from txrisk.operators.labels import with_fraud_label
from txrisk.operators.scoring import DEFAULT_POLICY, Policy, Rule, score_transactions
from txrisk.plans import learning, scoring, streams
from txrisk.sources.tables import read_tables
from txrisk.streaming import model_scores
from txrisk.streaming.runner import AVAILABLE_NOW_TRIGGER, await_queries

MARCH_START = date(2025, 3, 1)


def auc(scores: pd.Series, is_fraud: pd.Series) -> float:
    n_fraud = is_fraud.sum()
    return (
        (scores.rank()[is_fraud].sum() - n_fraud * (n_fraud + 1) / 2)
        / n_fraud
        / (~is_fraud).sum()
    )


@pytest.fixture(scope="module")
def labelled(spark, shop_data):
    return read_tables(spark, shop_data, "tx_history", "chargebacks")


@pytest.fixture(scope="module")
def backtest(labelled, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("forest")
    scores, _ = forest.train_and_backtest(*labelled, MARCH_START, str(output_dir))
    return output_dir, scores.toPandas().set_index("record_id").sort_index()


def test_area_under_roc_gives_ties_half_credit_and_requires_both_classes(spark):
    counts = [("a", 0.1, 2, 0), ("a", 0.5, 2, 1), ("a", 0.9, 1, 1), ("b", 0.5, 3, 0)]
    auc_df = area_under_roc(
        spark.createDataFrame(counts, "key string, score double, n int, n_fraud int"),
        ["key"],
    )
    assert dict(auc_df.collect()) == {"a": pytest.approx(5.5 / 6), "b": None}


@pytest.mark.parametrize(
    ("n_further_rules", "local_patterns"),
    [(0, rule_weights.MAX_DRIVER_PATTERNS), (20, 10)],
)
def test_rule_weights_minimise_l2_regularised_log_loss(
    labelled, n_further_rules, local_patterns
):
    extra_rules = (
        Rule(f"rule_{n}", f"RULE_{n}", f"hour = {n} OR amount > {400 * n}", 1)
        for n in range(n_further_rules)
    )
    policy = Policy((*DEFAULT_POLICY.rules, *extra_rules))
    weights_df = rule_weights.learn_rule_weights(*labelled, policy, local_patterns)
    weights = np.log([row.odds_factor for row in weights_df.collect()])
    scored_pdf = with_fraud_label(
        score_transactions(labelled[0], policy), labelled[1]
    ).toPandas()
    design_matrix = np.column_stack(
        [
            *(scored_pdf[rule.name] > 0 for rule in policy.rules),
            np.ones(len(scored_pdf)),
        ]
    )
    gradient = design_matrix.T @ (
        1 / (1 + np.exp(-design_matrix @ weights)) - scored_pdf.is_fraud
    ) + np.append(weights[:-1], 0)
    assert np.abs(gradient).max() < 1e-3


def test_rule_weights_handle_separable_and_single_class_labels(spark):
    df = history(spark, [make_critical_transaction(), make_transaction()])
    assert all(
        0 < row.odds_factor < 9
        for row in rule_weights.learn_rule_weights(df, disputes(spark, [0])).collect()
    )
    for disputed_ids in ([], [0, 1]):
        weight_rows = rule_weights.learn_rule_weights(
            df, disputes(spark, disputed_ids)
        ).collect()
        assert [(row.current_points, row.odds_factor) for row in weight_rows] == [
            (p, None) for p in (2, 1, 2, 1, None)
        ]


def test_forest_outperforms_rules_on_holdout_and_saves_auc(backtest):
    output_dir, scores = backtest
    score_columns = {"model": "fraud_probability", "rules": "risk_score"}
    auc_by_scorer = {
        scorer: auc(scores[column], scores.is_fraud)
        for scorer, column in score_columns.items()
    }
    assert scores.fraud_probability.between(0, 1).all()
    assert auc_by_scorer["model"] > auc_by_scorer["rules"] > 0.5
    assert json.loads((output_dir / "auc.json").read_text()) == pytest.approx(
        auc_by_scorer
    )


def test_feature_effects_match_brute_force_shapley_values(spark, labelled, backtest):
    feature_names = explanation.EXPLAINED_FEATURES
    model = forest.FraudForest.load(spark, str(backtest[0] / "model"))
    baseline = explanation.compute_baseline(labelled[0])
    edge_cases = [
        baseline,
        dict.fromkeys(feature_names),
        make_critical_transaction(amount=float("nan"), store="unseen", hour=-7),
    ]
    boundary_cases = [
        make_critical_transaction(amount=threshold + delta)
        for threshold in (1000.0, 3000.0)
        for delta in (0, 1e-12)
    ]
    rows = [
        *edge_cases,
        *boundary_cases,
        *(row.asDict() for row in labelled[0].select(*feature_names).take(60)),
    ]
    subsets = [
        frozenset(subset)
        for size in range(6)
        for subset in combinations(feature_names, size)
    ]
    masked_rows = [
        {name: (row if name in subset else baseline)[name] for name in feature_names}
        for row in rows
        for subset in subsets
    ]
    predictions = (
        model.score(history(spark, masked_rows))
        .orderBy("record_id")
        .toPandas()
        .fraud_probability.to_numpy()
    )
    probs_by_subset = dict(zip(subsets, predictions.reshape(len(rows), -1).T))

    explained_pdf = (
        explanation.explain_scores(model, history(spark, rows), baseline)
        .orderBy("record_id")
        .toPandas()
    )
    assert (
        explained_pdf.fraud_probability.tolist()
        == probs_by_subset[frozenset(feature_names)].tolist()
    )
    assert (
        explained_pdf.base_probability.tolist() == probs_by_subset[frozenset()].tolist()
    )
    for name in feature_names:
        prefixes = [
            frozenset(order[: order.index(name)])
            for order in permutations(feature_names)
        ]
        shapley_values = np.mean(
            [
                probs_by_subset[prefix | {name}] - probs_by_subset[prefix]
                for prefix in prefixes
            ],
            axis=0,
        )
        assert explained_pdf[f"{name}_effect"].tolist() == pytest.approx(
            shapley_values, abs=1e-12
        )
        assert explained_pdf[f"{name}_effect"][0] == 0
    assert explained_pdf.amount_effect.max() > 0.05


def test_explained_scores_outperform_amount_threshold_and_effects_are_additive(
    spark, shop_data, labelled
):
    flags_df = labelled[0].selectExpr(
        "record_id", "(amount > 3000) <=> true AS is_high"
    )
    pdf = (
        learning.explain_model_scores(spark, shop_data)
        .join(flags_df, "record_id")
        .toPandas()
    )
    assert auc(pdf.fraud_probability, pdf.is_fraud) > auc(pdf.is_high, pdf.is_fraud)
    assert np.allclose(
        pdf.filter(like="_effect").sum(axis=1),
        pdf.fraud_probability - pdf.base_probability,
    )


def test_baseline_uses_median_and_lowest_mode(spark):
    values = zip(
        [1.0, 2.0, 10.0, 20.0, float("nan")],
        [10, 10, 9, 9, 3],
        [None, None, None, "b", "a"],
    )
    rows = [
        {"amount": amount, "hour": hour, "store": store, "category": ""}
        for amount, hour, store in values
    ]
    expected = {
        "amount": 6.0,
        "category": "",
        "store": "a",
        "payment_method": None,
        "hour": 9,
    }
    assert explanation.compute_baseline(history(spark, rows)) == expected


def test_model_is_independent_of_holdout_labels_and_partitioning(
    labelled, backtest, tmp_path
):
    transactions, chargebacks = labelled
    train_chargebacks = chargebacks.join(
        transactions.where("received_at < TIMESTAMP_NTZ'2025-03-01'"),
        "record_id",
        "semi",
    )
    scores, auc_by_scorer = forest.train_and_backtest(
        transactions.repartition(5), train_chargebacks, MARCH_START, str(tmp_path)
    )
    assert auc_by_scorer == {"model": None, "rules": None}
    assert (
        scores.toPandas()
        .set_index("record_id")
        .sort_index()
        .fraud_probability.equals(backtest[1].fraud_probability)
    )


def test_restarted_stream_reuses_original_model(spark, backtest, tmp_path):
    topic = ParquetStreamSource(spark, tmp_path / "topic")
    stream_args = (
        str(tmp_path / "scores"),
        str(tmp_path / "progress"),
        AVAILABLE_NOW_TRIGGER,
    )
    for offset, model_path in (
        (0, backtest[0] / "model"),
        (2, tmp_path / "another model"),
    ):
        topic.add(
            message(offset, make_critical_transaction(store="unseen")),
            message(offset + 1, None),
        )
        await_queries(
            model_scores.start_model_scores(
                topic.stream(), str(model_path), *stream_args
            )
        )
    scores_df = model_scores.read_model_scores(spark, stream_args[0]).orderBy(
        "offset_no"
    )
    scores = [row.fraud_probability for row in scores_df.collect()]
    assert scores[:2] == scores[2:]
    assert 1 >= scores[0] > scores[1] >= 0


@pytest.mark.parametrize("broadcast_rows", [100_000, 0])
def test_low_volume_store_with_high_fraud_rate_scores_higher(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(features, "BROADCAST_ROWS", broadcast_rows)
    rows = [make_transaction(store="small")] * 25 + [
        make_transaction(store=f"s{n % 1000}") for n in range(30_000)
    ]
    model = forest.train_forest(
        history(spark, rows),
        disputes(spark, [*range(25), *range(25, 30_000, 97)]),
        forest.ForestSettings(24, 6, 0.0),
    )
    model.save(str(tmp_path / "model"))
    test_rows = [make_transaction(store="small"), make_transaction(store="s500")]
    topic = ParquetStreamSource(spark, tmp_path / "topic")
    topic.add(*(message(offset, fields) for offset, fields in enumerate(test_rows)))
    paths = (str(tmp_path / name) for name in ("model", "scores", "progress"))
    await_queries(
        model_scores.start_model_scores(topic.stream(), *paths, AVAILABLE_NOW_TRIGGER)
    )
    stream_rows = (
        model_scores.read_model_scores(spark, str(tmp_path / "scores"))
        .orderBy("offset_no")
        .collect()
    )
    batch_rows = model.score(history(spark, test_rows)).orderBy("record_id").collect()
    risky_score, typical_score = (row.fraud_probability for row in batch_rows)
    assert [row.fraud_probability for row in stream_rows] == [
        risky_score,
        typical_score,
    ] and risky_score > 10 * typical_score


def test_stream_scores_are_higher_for_large_night_purchases(spark, shop_data):
    scores = streams.stream_model_scores(spark, shop_data)
    df = scoring.parse_messages(spark, shop_data).join(
        scores, ["partition_no", "offset_no"], "left"
    )
    df = df.selectExpr(
        "coalesce(amount > 3000 AND hour < 6, false) AS risky", "fraud_probability"
    ).toPandas()
    mean_scores = df.groupby("risky").fraud_probability.mean()
    assert df.fraud_probability.notna().all() and len(df) == scores.count()
    assert mean_scores[True] > 5 * mean_scores[False]


def test_model_selection_picks_highest_validation_auc(spark, shop_data):
    report = learning.forest_model_selection(spark, shop_data).toPandas()
    best = report[report.is_best]
    assert sorted(best.input) == sorted(features.FEATURES)
    assert best.validation_auc.min() == report.validation_auc.max() > 0.9
    assert best.importance.sum() == pytest.approx(1)
    assert best.sort_values("input_rank").importance.is_monotonic_decreasing
    assert set(report.n_folds) == {2}


@pytest.mark.parametrize("data", ["shop_data", "awkward_data"])
def test_isolation_forest_flags_exactly_the_top_decile(spark, request, data):
    scores = learning.isolation_forest_scores(
        spark, request.getfixturevalue(data)
    ).toPandas()
    ranked = scores.sort_values(["anomaly_score", "record_id"], ascending=[False, True])
    n_anomalies = math.ceil(len(scores) / 10)
    assert ranked.is_anomaly.tolist() == [True] * n_anomalies + [False] * (
        len(scores) - n_anomalies
    )
    assert ((scores.anomaly_score > 0) & (scores.anomaly_score <= 1)).all()
    if data == "shop_data":
        assert auc(scores.anomaly_score, scores.is_fraud) > 0.8


def test_anomaly_score_grid_matches_tree_path_lengths(spark):
    df = history(spark, [make_transaction()] * 7 + [make_transaction(amount=9000.0)])
    scores = {
        row.record_id: row.anomaly_score
        for row in isolation.isolation_forest_scores(df).collect()
    }
    avg_path_length = isolation.expected_depth(8)
    assert scores[7] == pytest.approx(2 ** (-1 / avg_path_length))
    assert [scores[n] for n in range(7)] == [
        pytest.approx(2 ** (-(1 + isolation.expected_depth(7)) / avg_path_length))
    ] * 7


def test_segments_are_converged_k_means_clusters_with_low_inertia(spark, shop_data):
    users = learning.user_segments(spark, shop_data).toPandas()
    user_features = users[list(segments.USER_FEATURES)]
    scaled = (user_features - user_features.mean()) / user_features.std(ddof=0)
    squared_distances = (
        (scaled.to_numpy()[:, None] - scaled.groupby(users.segment).mean().to_numpy())
        ** 2
    ).sum(axis=2)
    assert set(users.segment) == set(range(5))
    assert (squared_distances.argmin(axis=1) == users.segment).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(users)), users.segment].sum()
        <= (scaled**2).to_numpy().sum() / 2
    )


def test_five_distinct_feature_vectors_yield_five_segments_despite_duplicates(spark):
    rows = [make_transaction(user_id=f"crowd{n}") for n in range(300)]
    rows += [make_transaction(user_id=f"rare{n}", amount=60.0 + n) for n in range(4)]
    users = segments.user_segments(history(spark, rows)).collect()
    assert {row.segment for row in users} == set(range(5))
    assert {
        (row.log_count, row.night_share, row.electronics_share) for row in users
    } == {(0, 0, 0)}
