import math
import random
import zlib
from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from casemart.llm import queries
from casemart.llm.context_mixing import ContextMixer, ByteWindows
from casemart.llm.lm_scoring import score_texts, train_language_model
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    assign_doc_ids,
    generate_text,
    read_stored_rows,
)


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def assert_base_scores_correct(scores, rows, train_rows):
    counts = Counter(token for _, text in train_rows for token in tokens(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    texts = dict(rows)
    assert sorted(row.doc_id for row in scores) == sorted(doc_id for doc_id, _ in rows)
    for row in scores:
        doc_tokens = tokens(texts[row.doc_id])
        assert (row.n_tokens, row.train_tokens) == (len(doc_tokens), counts.total())
        assert row.n_known == sum(token in counts for token in doc_tokens)
        expected = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in doc_tokens
        )
        assert row.base_score == pytest.approx(expected)
        assert -math.inf < row.score < 0


def train_mixer(texts, step=20_000):
    mixer = ContextMixer(table_bits=18)
    stream = ByteWindows(pa.array(texts))
    for start in range(0, len(stream), step):
        mixer.learn(stream.between(start, start + step))
    return mixer


def test_windows_contain_byte_and_five_preceding_bytes_of_same_text():
    texts = ["Ab", "", "héllo wörld", "x"]
    expected = []
    for text in texts:
        padded = b"\xff" * 5 + text.encode().lower() + b"\xff"
        expected += [b"\0\0" + padded[pos : pos + 6] for pos in range(len(padded) - 5)]
    stream = ByteWindows(pa.array(texts))
    assert stream.between(0, 6).tobytes() + stream.between(6, 99).tobytes() == b"".join(
        expected
    )


def test_text_probabilities_sum_to_one():
    rng = random.Random(1)
    mixer = train_mixer(
        ["".join(rng.choices("ab", k=rng.randint(0, 3))) for _ in range(30_000)]
    )
    all_texts = [""]
    for _ in range(3):
        all_texts = ["", *(letter + suffix for letter in "ab" for suffix in all_texts)]
    assert 0.98 < (2.0 ** -mixer.bits(pa.array(all_texts), 1 << 20)).sum() <= 1


def test_online_learning_outperforms_fixed_weights_with_same_counts(small_dir):
    texts = [text for _, text in read_stored_rows(small_dir)]
    held_out = pa.array(texts[:20])
    online = train_mixer(texts[20:])
    single_batch = train_mixer(texts[20:], step=1 << 30)
    assert (
        online.bits(held_out, 1 << 20).sum()
        < 0.97 * single_batch.bits(held_out, 1 << 20).sum()
    )


def test_score_is_independent_of_adjacent_texts_and_block_size():
    texts = [generate_text(1, 300), "", generate_text(2, 5)]
    mixer = train_mixer(texts, step=500)
    individual_bits = [mixer.bits(pa.array([text]), 1 << 20)[0] for text in texts]
    assert mixer.bits(pa.array(texts), 97) == pytest.approx(individual_bits)


def test_counts_do_not_collide_when_contexts_exceed_table_size():
    texts = pa.array([generate_text(seed, 200) for seed in range(5)])
    small = ContextMixer(table_bits=8)
    large = ContextMixer(table_bits=22)
    for mixer in (small, large):
        mixer.learn(ByteWindows(texts).between(0, 1 << 20))
    assert small.bits(texts, 1 << 20).tolist() == large.bits(texts, 1 << 20).tolist()


def test_counts_match_brute_force_for_every_order_and_bit():
    texts = [generate_text(1, 150), "", "héllo \0 wörld"]
    train_windows = ByteWindows(pa.array(texts)).between(0, 1 << 20).tolist()
    query_windows = ByteWindows(pa.array([*texts, generate_text(2, 30)])).between(
        0, 1 << 20
    )
    for order, order_counts in enumerate(train_mixer(texts, step=100).counts):
        table, rows = order_counts.lookup(query_windows)
        for bit in range(8):
            counts = Counter(
                (w.to_bytes(8)[1 : order + 1], w >> 63 - bit) for w in train_windows
            )
            keys = [
                (w.to_bytes(8)[1 : order + 1], w >> 63 - bit & ~1)
                for w in query_windows.tolist()
            ]
            expected = [
                complex(counts[context, prefix], counts[context, prefix + 1])
                for context, prefix in keys
            ]
            assert table[rows, bit].tolist() == expected


def test_at_most_one_search_per_window_and_order():
    mixer = train_mixer([generate_text(1, 2000)])
    windows = np.unique(
        ByteWindows(pa.array([generate_text(1, 500), generate_text(2, 500)])).between(
            0, 1 << 20
        )
    )
    with patch.object(np, "searchsorted", wraps=np.searchsorted) as search_spy:
        mixer.learn(windows)
    n_searches = sum(len(call.args[1]) for call in search_spy.call_args_list)
    assert 0 < n_searches <= len(mixer.counts) * len(windows)


@pytest.mark.parametrize("broadcast_bytes", [0, 8000, 1 << 26])
def test_scores_include_counts_exceeding_task_and_broadcast_limits(
    spark, set_conf, broadcast_bytes
):
    set_conf("spark.casemart.broadcastBytes", broadcast_bytes)
    texts = ["", "héllo wörld", *(generate_text(seed, 300) for seed in range(10))]
    rows = list(enumerate(texts))
    model = train_language_model(create_corpus_df(spark, rows[:9]), table_bits=8)
    scores = (
        score_texts(create_corpus_df(spark, rows), model).orderBy("doc_id").collect()
    )

    local_mixer = train_mixer(texts[:9])
    reference_mixer = ContextMixer(table_bits=8)
    reference_mixer.set_sums(model.mixer.sums())
    reference_mixer.counts = local_mixer.counts
    assert model.windows.count() == len(local_mixer.counts[-1]) > 2**8
    expected = reference_mixer.bits(pa.array(texts), 1 << 20) * -math.log10(2)
    assert [row.score for row in scores] == pytest.approx(expected)


def test_scores_edge_case_rows_and_long_tail_words(spark, set_conf):
    set_conf("spark.casemart.broadcastBytes", 0)
    rows = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            generate_text(1, 40_000),
            "w" * 5000,
            *(generate_text(n % 4, 30) for n in range(9)),
        ]
    )
    rows += rows[-2:]
    train_rows = rows[::2]
    model = train_language_model(
        create_corpus_df(spark, [*train_rows, (None, "no id")]), table_bits=16
    )
    scores = score_texts(
        create_corpus_df(spark, [*rows, (None, "no id")]), model, head_words=5
    ).collect()
    assert_base_scores_correct(scores, rows, train_rows)


def test_empty_tables(spark):
    model = train_language_model(create_corpus_df(spark, []), table_bits=12)
    [row] = score_texts(create_corpus_df(spark, [(1, "some words")]), model).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
    assert row.bits_per_byte == pytest.approx(8)
    assert score_texts(create_corpus_df(spark, []), model).isEmpty()


def test_query_compresses_held_out_documents_better_than_zlib(spark, small_dir):
    rows = read_stored_rows(small_dir)
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 10]
    scores = queries.lm_scoring(spark, small_dir).collect()
    assert_base_scores_correct(scores, rows, train_rows)
    assert {row.doc_id for row in scores if not row.held_out} == dict(train_rows).keys()
    held_out = "\n".join(
        text for doc_id, text in rows if doc_id not in dict(train_rows)
    ).lower()
    bits = -sum(row.score for row in scores if row.held_out) / np.log10(2)
    assert bits < 0.9 * 8 * len(zlib.compress(held_out.encode(), 9))
