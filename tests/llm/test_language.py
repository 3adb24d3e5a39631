import random
import re
import zlib
from collections import Counter
from itertools import combinations, groupby, pairwise, product

import numpy as np
import pytest

from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    make_random_text,
    with_clashing_columns,
)
from txrisk.llm import queries
from txrisk.llm.language import (
    LanguageModel,
    identify_languages,
    is_identified,
    viterbi,
)

LABELLED_SCHEMA = "text string, lang string"
# Synthetic languages: two use overlapping Latin alphabets, and one is Cyrillic.
ALPHABETS = {"aa": "abcdefghij", "bb": "ghijklmnop", "cy": "абвгдежзик"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (make_random_text(seed, 400, letters), lang)
        for lang, letters in ALPHABETS.items()
        for seed in range(50, 55)
    ]
    return LanguageModel.fit(
        documents(
            spark,
            [*rows, (None, "aa"), ("123", "none"), ("zzz", None)],
            LABELLED_SCHEMA,
        )
    )


def test_viterbi_finds_optimal_path_for_each_text():
    rng = np.random.default_rng(0)
    word_counts = np.array([3, 0, 6, 1, 6, 0, 5])
    for penalty in (0.0, 0.7, 2.0, 50.0):
        scores = rng.normal(size=(3, word_counts.sum()))
        path = viterbi(scores, word_counts, penalty)
        for start, end in pairwise([0, *np.cumsum(word_counts)]):
            path_scores = {
                labels: scores[list(labels), range(start, end)].sum()
                - penalty * np.count_nonzero(np.diff(labels))
                for labels in product(range(3), repeat=end - start)
            }
            assert tuple(path[start:end]) == max(path_scores, key=path_scores.get)


def test_mixed_language_texts_are_labelled_per_span(spark, model):
    parts = [
        make_random_text(1, 60, "abcdef"),
        make_random_text(2, 30, "klmnop"),
        "жзик",
        make_random_text(3, 20, "abcdef").upper(),
    ]
    text = "😀 " + "! ".join(parts)
    rows = identify_languages(
        documents(spark, [(1, text), (2, f"{parts[0]} lmno {parts[0]}")]), model
    ).collect()
    mixed, with_loanword = sorted(rows)
    assert [text[span.start : span.end] for span in mixed.spans] == parts
    assert [span.lang for span in mixed.spans] == ["aa", "bb", "cy", "aa"]
    assert mixed.lang_pred == "aa" and 0.6 < mixed.score < 0.8
    assert [span.lang for span in with_loanword.spans] == [
        "aa"
    ] and with_loanword.score > 0.99


def reference_word_score(model: LanguageModel, word: str, lang: str) -> float:
    """Compute a word's score for a language, one n-gram at a time."""
    code_points = [0, *map(ord, word.lower()), 0]
    lang_scores = Counter()
    for candidate_lang in ["aa", "bb"] if word.isascii() else ["cy"]:
        lang_index = model.languages.index(candidate_lang)
        weights = dict(
            zip(model.buckets[lang_index].tolist(), model.weights[lang_index].tolist())
        )
        for start in range(len(code_points)):
            ngram_hash = 1
            for code_point in code_points[start : start + 4]:
                ngram_hash = (
                    (ngram_hash ^ ngram_hash >> 15 ^ code_point) * 0x9E3779B1 % 2**32
                )
                lang_scores[candidate_lang] += weights.get(ngram_hash >> 15, 0)
    return (
        max(lang_scores[lang] - max(lang_scores.values()), -8)
        if lang in lang_scores
        else -1e4
    )


def test_language_spans_match_brute_force(spark, model):
    rng, penalty = random.Random(3), 2.5

    def make_random_word() -> str:
        letters = rng.choice([*ALPHABETS.values(), "ABCDEFGH"])
        return make_random_text(rng.randrange(10**6), 1, letters) + rng.choice(
            [" ", ", ", "7", "", "😀"]
        )

    texts = ["".join(make_random_word() for _ in range(6)) for _ in range(25)]
    for row in identify_languages(
        documents(spark, list(enumerate(texts))), model, penalty
    ).collect():
        words = list(re.finditer("[a-zA-Z]+|[а-я]+", row.text))
        scores = [
            {lang: reference_word_score(model, word[0], lang) for lang in ALPHABETS}
            for word in words
        ]
        path_scores = {
            labels: sum(map(dict.get, scores, labels))
            - penalty * sum(a != b for a, b in pairwise(labels))
            for labels in product(ALPHABETS, repeat=len(words))
        }
        runs = [
            list(run)
            for _, run in groupby(
                zip(max(path_scores, key=path_scores.get), words), lambda pair: pair[0]
            )
        ]
        assert row.spans == [
            (run[0][1].start(), run[-1][1].end(), run[0][0]) for run in runs
        ]


def test_handles_edge_cases_unknown_scripts_and_empty_input(spark, model):
    assert model.languages == tuple(ALPHABETS)
    rows = [*EDGE_CASE_DOCUMENTS, (30, "12 + 3 = 😀"), (31, "αβγ δεζ")]
    predictions = identify_languages(
        with_clashing_columns(documents(spark, rows)), model
    )
    assert to_multiset(predictions, "doc_id", "text", "prediction") == Counter(
        (*row, "prediction") for row in rows
    )
    for row in predictions.collect():
        assert (row.lang_pred == "und") == (
            not any(map(str.isalpha, row.text or ""))
        ) and 0 <= row.score <= 1
    assert set(to_multiset(predictions.filter(~is_identified()), "doc_id")) >= {
        (1,),
        (2,),
        (3,),
        (30,),
        (31,),
    }
    empty_text_predictions = identify_languages(
        documents(spark, [(1, None), (2, "")]), model
    )
    assert to_multiset(empty_text_predictions, "lang_pred", "score") == {
        ("und", 0.0): 2
    }
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_model_fitted_without_labels_predicts_undetermined(spark):
    predictions = identify_languages(
        documents(spark, [(1, "words")]),
        LanguageModel.fit(documents(spark, [], LABELLED_SCHEMA)),
    )
    assert to_multiset(predictions, "lang_pred", "score") == {("und", 0.0): 1}


def test_fits_300_languages_within_weight_budget(spark):
    scripts = "abcdefghijklmnopqrstuvwxyz", "абвгдежзиклмнопрстуфхцчшщэюя"
    subsets = [
        letters
        for script in scripts
        for letters in random.Random(0).sample(list(combinations(script, 6)), 150)
    ]
    alphabets = {f"l{n}": "".join(letters) for n, letters in enumerate(subsets)}
    train_df, test_df = (
        documents(
            spark,
            [
                (make_random_text(seed, n_words, letters), lang)
                for lang, letters in alphabets.items()
            ],
            LABELLED_SCHEMA,
        )
        for seed, n_words in ((1, 600), (2, 60))
    )
    model = LanguageModel.fit(train_df, n_weights=2**17)
    assert (
        set(model.languages) == set(alphabets)
        and sum(map(len, model.weights)) < 1.1 * 2**17
    )
    assert to_multiset(identify_languages(test_df, model), "lang", "lang_pred") == {
        (lang, lang): 1 for lang in alphabets
    }


def test_fit_downsamples_frequent_languages_and_keeps_rare_ones(spark):
    rows = [(make_random_text(seed, 20), "aa") for seed in range(400)] + [
        (make_random_text(0, 20, ALPHABETS["bb"]), "bb")
    ]
    sampled_model, full_model = (
        LanguageModel.fit(documents(spark, rows, LABELLED_SCHEMA), sample_size)
        for sample_size in (40, 400)
    )
    assert sampled_model.languages == full_model.languages and not np.array_equal(
        sampled_model.weights[0], full_model.weights[0]
    )
    predictions = identify_languages(
        documents(spark, rows, LABELLED_SCHEMA), sampled_model
    )
    assert to_multiset(predictions, "lang", "lang_pred") == {
        ("aa", "aa"): 400,
        ("bb", "bb"): 1,
    }


def test_query_is_accurate_on_held_out_documents(spark, shop_data):
    true_langs = {
        row.doc_id: row.lang
        for row in queries.read_corpus_table(spark, shop_data).collect()
    }
    rows = queries.document_languages(spark, shop_data).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        i: zlib.crc32(str(i).encode()) % 3 == 1 for i in true_langs
    }
    assert (
        np.mean(
            [row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out]
        )
        > 0.99
    )
