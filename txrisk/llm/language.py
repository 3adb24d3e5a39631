"""Span-level language identification with support for mixed-language documents.

A word's script narrows the candidate languages, and naive Bayes over its hashed character n-grams
scores them. Viterbi decoding then finds the highest-scoring label sequence, with a penalty per language switch.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.llm.corpus import (
    to_binary_array,
    chunk_by_bytes,
    valid_text,
    get_bytes_and_offsets,
)
from txrisk.operators.frames import pushdown_barrier, unique_column_name
from txrisk.operators.skew import size_aware_lookup
from txrisk.session import checkpoint, register_pickle_by_value

register_pickle_by_value(__name__)

UNDETERMINED = "und"

# Unicode blocks for each script. Letters outside these ranges are grouped into one catch-all script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x024F), (0x1E00, 0x1EFF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Ethiopic": [(0x1200, 0x137F)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0x20000, 0x323AF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
}

_N_SCRIPTS = len(SCRIPT_RANGES) + 2
_MIN_SCRIPT_SHARE = 0.01
_LAST_CASED_BLOCK = 0x2000
_MAX_NGRAM_ORDER = 4
_BUCKET_BITS = 17
# Sentinel bucket for positions where no complete n-gram starts. Per-script letter counts are stored after it.
_NO_NGRAM_BUCKET = 2**_BUCKET_BITS
_BACKGROUND_SHARE = 0.02
# Clip word scores so that one word cannot outweigh the switch penalty, unless its script rules a language out.
_WORD_FLOOR, _RULED_OUT = -8.0, -1e4
_CHUNK_BYTES = 3 * 2**20
# A task flushes its counts once it has buffered more than this many languages (about 0.5 MB each).
_LANGUAGE_BATCH_SIZE = 384
_MIN_WEIGHTS = 256

_PREDICTION_SCHEMA = "struct<lang: string, score: double, spans: array<struct<start: long, end: long, lang: string>>>"


class _CodePointTable:
    """Lookup tables mapping each code point to its script ID (0 for non-letters) and lowercase form."""

    def __init__(self):
        self.lower = np.arange(0x110000, dtype=np.uint32)
        is_letter = np.char.isalpha(self.lower.view("U1"))
        self.lower[:_LAST_CASED_BLOCK] = [
            ord(chr(code_point).lower()[0]) for code_point in range(_LAST_CASED_BLOCK)
        ]
        self.script = np.ones(len(self.lower), np.uint8)
        for script_id, ranges in enumerate(SCRIPT_RANGES.values(), start=2):
            for first, last in ranges:
                self.script[first : last + 1] = script_id
        self.script *= is_letter


class _TokenizedWords:
    """Texts tokenized into runs of same-script letters. Features are computed once per distinct word (``entry``)."""

    def __init__(self, texts: pa.Array, code_point_table: _CodePointTable):
        code_points = np.frombuffer(
            "\n".join(["", *texts.to_pylist(), ""]).encode("utf-32-le"), np.uint32
        )
        scripts = code_point_table.script[code_points]
        boundaries = np.flatnonzero(scripts[1:] != scripts[:-1]) + 1
        is_word = scripts[boundaries[:-1]] > 0
        starts = boundaries[:-1][is_word]
        self.length = np.diff(boundaries)[is_word]
        text_starts = np.cumsum(np.append(1, pc.utf8_length(texts).to_numpy() + 1))
        self.per_text = np.diff(np.searchsorted(starts, text_starts))
        self.text = np.repeat(np.arange(len(texts)), self.per_text)
        self.start = starts - text_starts[self.text]
        self.script = scripts[starts]

        letters = code_point_table.lower[code_points[scripts > 0]]
        encoded = to_binary_array(
            letters, np.append(0, np.cumsum(self.length))
        ).dictionary_encode()
        data, offsets = get_bytes_and_offsets(encoded.dictionary)
        self.entry = encoded.indices.to_numpy()
        self.n_entries = len(encoded.dictionary)
        # Zero-pad both sides of each entry so that n-grams capture word boundaries.
        self._padded = np.insert(
            data.view(np.uint32), np.repeat(offsets // 4, 2)[1:-1], 0
        )
        self.owner = np.repeat(
            np.arange(self.n_entries, dtype=np.int32), np.diff(offsets) // 4 + 2
        )

    def grams(self) -> Iterator[np.ndarray]:
        """For each n-gram order, yield the hash bucket at every position of the padded entries."""
        hashes = np.ones(len(self._padded), np.uint32)
        for shift in range(_MAX_NGRAM_ORDER):
            hashes = (
                hashes ^ hashes >> 15 ^ np.roll(self._padded, -shift)
            ) * np.uint32(0x9E3779B1)
            is_complete = np.append(self.owner, [-1] * shift)[shift:] == self.owner
            yield np.where(is_complete, hashes >> (32 - _BUCKET_BITS), _NO_NGRAM_BUCKET)


def viterbi(scores: np.ndarray, word_counts: np.ndarray, penalty: float) -> np.ndarray:
    """Return the best language for each word, given a row of ``scores`` per language and each text's word count.

    Words are ordered by position, longest text first, so that each step is vectorized across all texts.
    """
    rank = np.argsort(np.argsort(-word_counts, kind="stable"))
    offsets = np.append(
        0, np.cumsum(len(word_counts) - np.cumsum(np.bincount(word_counts))[:-1])
    )
    columns = np.arange(scores.shape[1])
    packed_idx = offsets[
        columns - np.repeat(np.cumsum(word_counts) - word_counts, word_counts)
    ] + np.repeat(rank, word_counts)
    trellis = np.empty_like(scores)
    starts = memoryview(offsets)
    trellis[:, packed_idx] = scores

    def iter_transitions(positions: range) -> Iterator[tuple[slice, slice]]:
        for i in positions:
            yield slice(
                starts[i - 1], starts[i - 1] + starts[i + 1] - starts[i]
            ), slice(starts[i], starts[i + 1])

    positions = range(1, len(offsets) - 1)
    for prev, curr in iter_transitions(positions):
        trellis[:, curr] += np.maximum(
            trellis[:, prev] - trellis[:, prev].max(axis=0), -penalty
        )
    path = trellis.argmax(axis=0)
    is_within_penalty = trellis >= trellis.max(axis=0) - penalty
    for prev, curr in iter_transitions(positions[::-1]):
        np.copyto(
            path[prev], path[curr], where=is_within_penalty[path[curr], columns[prev]]
        )
    return path[packed_idx]


def _count_features(
    batches: Iterator[pa.RecordBatch], language_ids: dict[str, int]
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts ``n`` by ``language`` ID and ``cell`` (an n-gram bucket or a script)."""
    code_point_table = _CodePointTable()
    counts = defaultdict(lambda: np.zeros(_NO_NGRAM_BUCKET + 1 + _N_SCRIPTS, np.uint32))

    def flush_counts() -> Iterator[pa.RecordBatch]:
        while counts:
            lang_id, row = counts.popitem()
            cells = np.flatnonzero(row)
            yield pa.record_batch(
                {
                    "language": np.full(len(cells), lang_id),
                    "cell": cells,
                    "n": row[cells].astype(int),
                }
            )

    for chunk_number, batch in enumerate(
        chunk_by_bytes(batches, 2 * _CHUNK_BYTES), start=1
    ):
        for lang in pc.unique(batch["lang"]).to_pylist():
            words = _TokenizedWords(
                batch["text"].filter(pc.equal(batch["lang"], lang)), code_point_table
            )
            frequency = np.bincount(words.entry)[words.owner]
            ngram_counts = sum(
                np.bincount(buckets, frequency, _NO_NGRAM_BUCKET + 1)
                for buckets in words.grams()
            )
            letter_counts = np.bincount(words.script, words.length, _N_SCRIPTS)
            counts[language_ids[lang]] += np.append(ngram_counts, letter_counts).astype(
                np.uint32
            )
        # Flushing periodically also prevents the uint32 counts from overflowing.
        if len(counts) > _LANGUAGE_BATCH_SIZE or chunk_number % 64 == 0:
            yield from flush_counts()
    yield from flush_counts()


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model holding the n-gram ``buckets``, ``weights`` and scripts for each of the ``languages``.

    A weight is the log-likelihood of a bucket relative to one that was never observed for that language.
    """

    languages: tuple[str, ...]
    buckets: list[np.ndarray]
    weights: list[np.ndarray]
    uses_script: np.ndarray

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, sample_size: int = 50_000, n_weights: int = 2**21
    ) -> "LanguageModel":
        """Fit on n-gram counts from ``text`` and ``lang``, covering every language whose texts contain letters.

        A language with more than ``sample_size`` documents is downsampled to about that many by text hash.
        The budget of ``n_weights`` weights (eight bytes each) is split evenly, with at least 256 per language,
        and each language keeps its most frequent n-grams. By default, nothing is pruned for up to 16 languages.
        """
        examples = labelled_df.select(
            "lang", valid_text(F.col("text")).alias("text")
        ).dropna(subset="lang")
        doc_counts = checkpoint(examples.groupBy("lang").count())
        names = sorted(name for name, _ in doc_counts.collect())
        language_ids = {name: lang_id for lang_id, name in enumerate(names)}
        examples = size_aware_lookup(
            examples, doc_counts, len(names), ["lang"], ["text"], "inner"
        )
        sample = examples.filter(
            F.pmod(F.xxhash64("text"), F.col("count")) < sample_size
        ).drop("count")
        counts = sample.mapInArrow(
            lambda batches: _count_features(batches, language_ids),
            "language long, cell long, n long",
        )

        is_ngram = F.col("cell") < _NO_NGRAM_BUCKET
        lang_window = Window.partitionBy("language")
        rank = F.row_number().over(lang_window.orderBy(is_ngram, F.desc("n"), "cell"))
        counts = (
            counts.filter(F.col("cell") != _NO_NGRAM_BUCKET)
            .groupBy("language", "cell")
            .agg(F.sum("n").alias("n"))
        )
        counts = counts.withColumns(
            {
                "rank": rank,
                "n_grams": F.sum(F.when(is_ngram, F.col("n"))).over(lang_window),
            }
        )
        top_features = counts.filter(
            F.col("rank")
            <= _N_SCRIPTS + max(_MIN_WEIGHTS, n_weights // max(1, len(names)))
        )
        top_features = top_features.selectExpr(
            "int(language)", "int(cell)", "n / n_grams AS share"
        ).toArrow()
        sorted_features = top_features.sort_by(
            [("language", "ascending"), ("cell", "ascending")]
        )
        return cls._from_shares(
            names, *(column.to_numpy() for column in sorted_features.columns)
        )

    @classmethod
    def _from_shares(
        cls, names: list[str], rows: np.ndarray, cells: np.ndarray, shares: np.ndarray
    ) -> "LanguageModel":
        lang_ids, rows = np.unique(rows, return_inverse=True)
        if not len(lang_ids):
            return cls(
                (UNDETERMINED,), [cells], [shares], np.zeros((1, _N_SCRIPTS), bool)
            )
        is_ngram = cells < _NO_NGRAM_BUCKET
        script_shares = np.zeros((len(lang_ids), _N_SCRIPTS))
        script_shares[rows[~is_ngram], cells[~is_ngram] - _NO_NGRAM_BUCKET - 1] = (
            shares[~is_ngram]
        )
        rows = rows[is_ngram]
        cells = cells[is_ngram]
        shares = shares[is_ngram]
        # Smooth towards the mean of all languages so that unseen n-grams do not favour low-resource languages.
        background = _BACKGROUND_SHARE * (
            np.bincount(cells, shares, _NO_NGRAM_BUCKET) / len(lang_ids)
            + 0.1 / _NO_NGRAM_BUCKET
        )
        weights = (np.log1p(shares / background[cells]) / _MAX_NGRAM_ORDER).astype(
            np.float32
        )
        uses_script = script_shares >= _MIN_SCRIPT_SHARE * script_shares.sum(
            axis=1, keepdims=True
        )
        starts = np.searchsorted(rows, np.arange(1, len(lang_ids)))
        return cls(
            tuple(names[i] for i in lang_ids),
            np.split(cells, starts),
            np.split(weights, starts),
            uses_script,
        )

    @property
    def is_blank(self) -> bool:
        """Whether the model was fitted without any usable training data."""
        return not self.uses_script.any()

    def _word_scores(self, words: _TokenizedWords) -> np.ndarray:
        """Score each word for each language, relative to the best. Words in an unknown script score equally for all."""
        ngrams = list(words.grams())
        is_candidate = self.uses_script[:, words.script]
        totals = np.zeros((len(self.languages), words.n_entries), np.float32)
        dense_weights = np.zeros(_NO_NGRAM_BUCKET + 1, np.float32)
        for lang_id in np.flatnonzero(is_candidate.any(axis=1)):
            dense_weights[self.buckets[lang_id]] = self.weights[lang_id]
            totals[lang_id] = np.bincount(
                words.owner,
                sum(dense_weights[buckets] for buckets in ngrams),
                words.n_entries,
            )
            dense_weights[self.buckets[lang_id]] = 0
        scores = np.where(is_candidate, totals[:, words.entry], np.float32(-1e30))
        scores = np.maximum(scores - scores.max(axis=0), _WORD_FLOOR)
        scores[~is_candidate & is_candidate.any(axis=0)] = _RULED_OUT
        return scores

    def label(
        self, texts: pa.Array, code_point_table: _CodePointTable, penalty: float
    ) -> pa.StructArray:
        """Predict the language, score and spans for each text in a chunk."""
        words = _TokenizedWords(texts, code_point_table)
        n_texts = len(texts)
        n_languages = len(self.languages)
        scores = self._word_scores(words)
        path = viterbi(scores, words.per_text, penalty)

        known_letters = words.length * self.uses_script.any(axis=0)[words.script]
        letter_counts = np.bincount(
            words.text * n_languages + path, known_letters, n_texts * n_languages
        )
        letter_counts = letter_counts.reshape(n_texts, n_languages)
        dominant_lang = letter_counts.argmax(axis=1)
        share = letter_counts.max(axis=1) / np.maximum(
            1, np.bincount(words.text, words.length, n_texts)
        )
        is_dominant = path == dominant_lang[words.text]
        log_likelihoods = np.array(
            [np.bincount(words.text, row * is_dominant, n_texts) for row in scores],
            np.float64,
        )
        likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
        confidence = likelihoods[dominant_lang, np.arange(n_texts)] / likelihoods.sum(
            axis=0
        )

        names = pa.array([*self.languages, UNDETERMINED])
        boundaries = np.flatnonzero(
            np.diff(words.text * n_languages + path, prepend=-1, append=-1)
        )
        first, last = boundaries[:-1], boundaries[1:] - 1
        spans = [
            words.start[first],
            words.start[last] + words.length[last],
            names.take(path[first]),
        ]
        spans = pa.StructArray.from_arrays(spans, ["start", "end", "lang"])
        spans = pa.ListArray.from_arrays(
            np.searchsorted(words.text[first], np.arange(n_texts + 1)), spans
        )
        lang = names.take(np.where(words.per_text > 0, dominant_lang, n_languages))
        return pa.StructArray.from_arrays(
            [lang, share * confidence, spans], ["lang", "score", "spans"]
        )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 14.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` columns, computed from each row's ``text`` without a shuffle.

    Each span has a ``lang`` and zero-based ``start`` and ``end`` character offsets. ``lang_pred`` is the
    language whose spans contain the most letters, with ties broken in lexicographic order. ``score`` is
    those spans' share of all letters times the probability that they are in that language.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is empty.
    Letters in a script that no language uses add nothing to the score. All rows and other columns are
    preserved, but existing columns with the three output names are overwritten. Texts are never truncated,
    so memory scales with word count times language count. Empty input produces empty output.
    """
    # Broadcast only the fields so that executors do not need this package installed.
    broadcast_fields = docs.sparkSession.sparkContext.broadcast(vars(model))
    # A chunk's score matrix grows with the number of languages, so shrink the chunks to bound memory.
    chunk_bytes = min(_CHUNK_BYTES, 4 * _CHUNK_BYTES // len(model.languages))

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        code_point_table = _CodePointTable()
        local_model = LanguageModel(**broadcast_fields.value)
        for texts in chunk_by_bytes(batches, chunk_bytes):
            yield local_model.label(texts, code_point_table, switch_penalty)

    result_col = unique_column_name(docs, "prediction")
    predictions = docs.withColumn(
        result_col, pushdown_barrier(predict(valid_text(F.col("text"))))
    )
    fields = {"lang_pred": "lang", "score": "score", "spans": "spans"}
    return predictions.withColumns(
        {name: F.col(result_col)[field] for name, field in fields.items()}
    ).drop(result_col)


def is_identified(min_score: float = 0.3) -> Column:
    """Whether a row from :func:`identify_languages` has a dominant language. An even mix of two passes by default."""
    return (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
