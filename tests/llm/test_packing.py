import zlib
from collections import Counter, defaultdict

import numpy as np

from tests.llm.samples import EDGE_CASE_DOCUMENTS, documents, with_clashing_columns
from txrisk.llm import queries
from txrisk.llm.packing import (
    EvolutionConfig,
    Island,
    _run_epoch,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)


def validate_and_group_sequences(rows, capacity: int) -> dict:
    """Group pieces by sequence in offset order, asserting that they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(piece.length for piece in sequences[row.sequence_id])
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id].append(row)
    return sequences


def best_fit_decreasing(lengths, capacity: int) -> int:
    residuals = []
    for length in sorted(lengths, reverse=True):
        best_residual = min(
            (residual for residual in residuals if residual >= length), default=None
        )
        if best_residual is not None:
            residuals.remove(best_residual)
        residuals.append(
            (capacity if best_residual is None else best_residual) - length
        )
    return len(residuals)


def expected_pieces(doc_id, token_ids: list[int], capacity: int):
    ends = range((len(token_ids) - 1) % capacity + 1, len(token_ids) + 1, capacity)
    for piece, end in enumerate(ends):
        start = max(0, end - capacity)
        yield doc_id, piece, start, end - start, np.array(
            token_ids[start:end], "<u4"
        ).tobytes()


def test_edge_case_documents_are_split_packed_and_assembled_without_loss(
    spark, tokenizer, library_ids
):
    pieces = split_into_pieces(
        with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS)),
        tokenizer,
        capacity=100,
    )
    packed = pack_pieces(with_clashing_columns(pieces), capacity=100)
    rows = packed.collect()
    expected = Counter(
        p
        for i, text in EDGE_CASE_DOCUMENTS
        for p in expected_pieces(i, [*library_ids(text), 0], 100)
    )
    assert (
        Counter((row.doc_id, row.piece, row.start, row.length, row.ids) for row in rows)
        == expected
    )
    assert {row.number for row in rows} == {"number"}
    expected_sequences = {
        sequence_id: b"".join(row.ids for row in members)
        for sequence_id, members in validate_and_group_sequences(rows, 100).items()
    }
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    } == expected_sequences


def test_genetic_algorithm_beats_best_fit_decreasing_on_hard_instance(spark):
    rng = np.random.default_rng(1)
    first_lengths = rng.integers(380, 490, 100)
    second_lengths = rng.integers(250, 255, 100)
    lengths = np.concatenate(
        [first_lengths, second_lengths, 1000 - first_lengths - second_lengths]
    ).tolist()
    pieces = spark.createDataFrame([(length,) for length in lengths], "length long")
    n_sequences = len(
        validate_and_group_sequences(
            pack_pieces(pieces, 1000, EvolutionConfig(children=150)).collect(), 1000
        )
    )
    assert 100 <= n_sequences < best_fit_decreasing(lengths, 1000)


def optimal_sequence_count(
    lengths: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(loads)
    *rest, length = lengths
    candidates = {
        (*loads[:i], load + length, *loads[i + 1 :])
        for i, load in enumerate((*loads, 0))
    }
    return min(
        optimal_sequence_count(rest, capacity, candidate)
        for candidate in candidates
        if max(candidate) <= capacity
    )


def test_finds_optimum_on_small_cases_where_best_fit_is_suboptimal():
    rng = np.random.default_rng(4)
    cases = (np.sort(rng.integers(15, 55, 8))[::-1] for _ in range(150))
    hard_cases = [
        lengths
        for lengths in cases
        if optimal_sequence_count(lengths.tolist(), 100)
        < best_fit_decreasing(lengths, 100)
    ]
    config = EvolutionConfig(children=EvolutionConfig.epochs * EvolutionConfig.children)
    bin_counts = [
        Island(lengths, 100, config, rng).evolve([])[0].max() + 1
        for lengths in hard_cases
    ]
    assert hard_cases and bin_counts == [
        optimal_sequence_count(lengths.tolist(), 100) for lengths in hard_cases
    ]


def test_best_packing_migrates_only_to_next_island(spark):
    # Only the first island starts with the optimal two-sequence packing, and no offspring are generated.
    initial_population = [
        (0, 0, [0, 1, 0, 1, 1, 0]),
        (0, 1, [0, 0, 1, 1, 1, 2]),
        (0, 2, [0, 0, 1, 1, 1, 2]),
    ]
    rows = [(*individual, [5, 4, 3, 3, 3, 2]) for individual in initial_population]
    individuals = spark.createDataFrame(
        rows, "pool long, island int, packing array<int>, lengths array<int>"
    )
    evolved = _run_epoch(
        individuals, 10, EvolutionConfig(children=0), epoch=0
    ).collect()
    assert {row.island for row in evolved if row.n_bins == 2} == {0, 1}


def test_crossover_assigns_every_piece_once_within_capacity():
    rng = np.random.default_rng(2)
    island = Island(
        np.sort(rng.integers(1, 100, 400))[::-1], 100, EvolutionConfig(), rng
    )
    recipient, donor = (
        island.best_fit(np.full(400, -1), noise) for noise in (0.5, 0.0)
    )
    for _ in range(50):
        recipient = island.cross(recipient, donor)
        loads = np.bincount(recipient, island.lengths)
        assert 0 < loads.min() and loads.max() <= 100


def test_skewed_lengths_cost_at_most_one_extra_sequence_per_pool(spark):
    lengths = [*np.random.default_rng(3).integers(1, 513, 2000).tolist(), *[77] * 1000]
    pieces = spark.createDataFrame([(length,) for length in lengths], "length long")
    rows = pack_pieces(pieces, 512, EvolutionConfig(pool_pieces=500)).collect()
    assert sorted(row.length for row in rows) == sorted(lengths)
    assert (
        len(validate_and_group_sequences(rows, 512))
        <= best_fit_decreasing(lengths, 512) + 6
    )


def test_handles_invalid_lengths_and_empty_input(spark, tokenizer):
    rows = pack_pieces(
        spark.createDataFrame([(None,), (0,), (11,), (10,)], "length long"), 10
    ).collect()
    assert {row.length: row.offset for row in rows} == {
        None: None,
        0: None,
        11: None,
        10: 0,
    }
    unassigned = pack_pieces(
        spark.createDataFrame([(1, 11, b"")], "doc_id long, length long, ids binary"),
        10,
    )
    assert assemble_sequences(unassigned).isEmpty()
    assert pack_pieces(split_into_pieces(documents(spark, []), tokenizer)).isEmpty()


def test_query_packs_all_documents_no_worse_than_best_fit_decreasing(
    spark, shop_data, library_ids
):
    docs = queries.read_corpus_table(spark, shop_data).collect()
    rows = queries.packed_sequences(spark, shop_data).collect()
    pieces = [
        piece
        for row in docs
        for piece in expected_pieces(row.doc_id, [*library_ids(row.text), 0], 2048)
    ]
    assert Counter(row[:5] for row in rows) == Counter(
        (*piece[:4], zlib.crc32(piece[4])) for piece in pieces
    )
    assert len(validate_and_group_sequences(rows, 2048)) <= best_fit_decreasing(
        [piece[3] for piece in pieces], 2048
    )
