import random
import zlib
from itertools import accumulate, pairwise

import numpy as np
import pytest

from casemart.llm import queries
from casemart.llm.packing import (
    PackingConfig,
    find_candidate_cuts,
    find_optimal_cuts,
    pack_documents,
    explode_pieces,
)
from casemart.llm.tokenizing import load_tokenizer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    assign_doc_ids,
    generate_text,
    read_stored_rows,
)


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer("byte_bpe_50k.json")


def assert_packed_in_order(pieces, rows, tokenizer, window):
    """Assert each document's token ids are packed exactly once, in order. Return the fill ratio."""
    pieces = iter(sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)))
    seq_lengths = [0]
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        start = 0
        while start < len(ids):
            piece = next(pieces)
            seq_lengths += [0] * (piece.sequence_id == len(seq_lengths))
            assert (piece.doc_id, piece.start, piece.doc_tokens) == (
                doc_id,
                start,
                len(ids),
            )
            assert (piece.sequence_id, piece.offset) == (
                len(seq_lengths) - 1,
                seq_lengths[-1],
            )
            assert piece.ids_crc32 == zlib.crc32(ids[start : start + piece.length])
            start, seq_lengths[-1] = (
                start + piece.length,
                seq_lengths[-1] + piece.length,
            )
        assert start == len(ids)
    assert next(pieces, None) is None
    assert max(seq_lengths) <= window
    return sum(seq_lengths) / len(seq_lengths) / window


@pytest.mark.parametrize("seed", range(20))
def test_optimal_cuts_minimize_cost(seed):
    rng, window = random.Random(seed), 20
    positions = list(accumulate(rng.randint(1, seed + 1) for _ in range(60)))
    penalty = {position: rng.choice([0, 3, 30]) for position in positions}
    min_cost = {0: 0}
    for end in positions:
        costs = (
            cost + window - (end - pos)
            for pos, cost in min_cost.items()
            if end - pos <= window
        )
        min_cost[end] = min(costs) + penalty[end]

    cuts = find_optimal_cuts(positions, list(penalty.values()), window)
    assert (cuts[0], cuts[-1]) == (0, positions[-1])
    assert all(0 < b - a <= window for a, b in pairwise(cuts))
    assert (
        sum(window - (b - a) + penalty[b] for a, b in pairwise(cuts))
        == min_cost[positions[-1]]
    )


@pytest.mark.parametrize("seed", range(10))
def test_candidate_cuts_match_cost_of_exhaustive_search_in_long_sentences(seed):
    bounds = np.cumsum([0, *np.random.default_rng(seed).geometric(0.05, 200)])
    config = PackingConfig(window=30, sentence_penalty=3, mid_sentence_penalty=8)
    penalty = {
        pos: 8 for a, b in pairwise(bounds) if b - a > 8 for pos in range(a + 1, b)
    }
    penalty |= dict.fromkeys(bounds[1:], 3) | dict.fromkeys(bounds[5::5], 0)

    def compute_cost(positions, penalties):
        return sum(
            30 + penalty[cut] for cut in find_optimal_cuts(positions, penalties, 30)[1:]
        )

    assert compute_cost(
        *find_candidate_cuts(bounds[::5], bounds, config)
    ) == compute_cost(*zip(*sorted(penalty.items())))


def test_edge_case_rows_pack_across_ranges_regardless_of_partitioning(spark, tokenizer):
    rows = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            "word " * 9000,
            *(generate_text(n, 3 * n) for n in range(100)),
        ]
    )
    rows += rows[-3:]

    def collect_pieces(n_partitions):
        docs = create_corpus_df(spark, [*rows, (None, "no id")], n_partitions)
        packed = pack_documents(
            docs, tokenizer, 1, PackingConfig(window=512), range_bytes=40_000
        )
        return sorted(explode_pieces(packed).collect())

    assert (
        assert_packed_in_order(pieces := collect_pieces(1), rows, tokenizer, 512) > 0.93
    )
    assert pieces == collect_pieces(4)


def test_cuts_prefer_document_then_sentence_boundaries(spark, tokenizer):
    sentence = "This sentence has just seven tokens."
    rows = [(1, " ".join([sentence] * 3)), (2, " ".join([sentence] * 7))]
    packed = pack_documents(
        create_corpus_df(spark, rows), tokenizer, 1, PackingConfig(window=32)
    )
    lengths = [
        [piece.length for piece in row.pieces] for row in sorted(packed.collect())
    ]
    assert lengths == [[22], [28], [22]]


def test_empty_corpus(spark, tokenizer):
    assert explode_pieces(
        pack_documents(create_corpus_df(spark, []), tokenizer, 1)
    ).isEmpty()


def test_query_leaves_little_padding(spark, small_dir, tokenizer):
    pieces = queries.packing(spark, small_dir).collect()
    assert (
        assert_packed_in_order(pieces, read_stored_rows(small_dir), tokenizer, 2048)
        > 0.98
    )
