import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from casemart.llm import queries, stream_vbyte, tokenizing
from casemart.llm.arrays import get_bytes_and_offsets, lengths_to_offsets
from casemart.llm.token_files import read_token_files, write_token_files
from casemart.llm.tokenizing import DocumentEncoder, load_tokenizer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    in_order,
    assign_doc_ids,
    generate_text,
    read_stored_rows,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer("word_bpe_49k.json")


def expected_documents(rows, tokenizer):
    start = 0
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        yield doc_id, start, len(ids), np.array(ids, "<u4").tobytes()
        start += len(ids)


def test_stream_vbyte_layout():
    control, data = stream_vbyte.encode(
        np.array([1, 258, 2**16, 2**32 - 1, 7]), np.array([0, 5])
    )
    assert control.to_pylist() == [bytes([0b11100100, 0])]
    assert data.to_pylist() == [bytes([1, 2, 1, 0, 0, 1, 255, 255, 255, 255, 7])]


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 2**32 - 1)), min_size=1))
def test_stream_vbyte_round_trip(lists):
    values = np.array(sum(lists, []), np.uint32)
    counts = np.array([len(sublist) for sublist in lists])
    control, data = (
        get_bytes_and_offsets(part)[0]
        for part in stream_vbyte.encode(values, lengths_to_offsets(counts))
    )
    assert stream_vbyte.decode(control, data, counts).tolist() == values.tolist()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_word_ids_match_tokenizer_output(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_BLOCK_BYTES", 5000)
    monkeypatch.setattr(tokenizing, "_MEMORY_WORDS", 50)
    tokenizer = load_tokenizer(name)
    rng = np.random.default_rng(0)
    alphabet = [*"    \n\t'st1.éΣ漢\u0301\u00a0\u2003\u3000\x1c\x85", "<|endoftext|>"]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *("".join(rng.choice(alphabet, n % 25)) for n in range(2000)),
    ]
    blocks = DocumentEncoder(tokenizer, end_id=7).encode(
        [pa.record_batch({"text": texts})]
    )
    actual = [
        doc_tokens.tolist()
        for _, ids, offsets in blocks
        for doc_tokens in np.split(ids, offsets[1:-1])
    ]
    assert actual == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]


def test_peak_memory_is_under_twice_the_text_size(tokenizer):
    batch = pa.record_batch(
        {"text": [generate_text(seed, 500) for seed in range(4)] * 500}
    )
    encoder = DocumentEncoder(tokenizer, end_id=2)
    tracemalloc.start()
    try:
        n_rows = sum(len(block) for block, _, _ in encoder.encode([batch]))
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_rows == len(batch)
    assert peak < 2 * batch.nbytes


def test_rejects_tokenizer_that_crosses_word_boundaries():
    with pytest.raises(ValueError, match="between words"):
        DocumentEncoder(Tokenizer(models.WordLevel({"?": 0}, unk_token="?")), end_id=0)


def test_round_trip_with_multiple_shards(spark, tmp_path, tokenizer):
    rows = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            generate_text(1, 30_000),
            *(generate_text(n, 200) for n in range(150)),
        ]
    )
    rows += rows[5:9]
    output_dir = tmp_path / "tokens and more"
    docs = create_corpus_df(spark, [*rows, (None, "no id")])
    write_token_files(docs, str(output_dir), tokenizer, end_id=2, shard_bytes=60_000)

    expected = list(expected_documents(rows, tokenizer))
    assert collect_sorted_tuples(read_token_files(spark, str(output_dir))) == in_order(
        expected
    )
    ids = np.frombuffer(b"".join(row[-1] for row in expected), "<u4")
    ids_by_rank = np.fromfile(output_dir / "ranks.u32", "<u4")
    assert (
        np.diff(np.bincount(ids, minlength=len(ids_by_rank))[ids_by_rank]) <= 0
    ).all()
    shards = list(output_dir.glob("*.svb"))
    assert len(shards) > 2
    assert sum(shard.stat().st_size for shard in shards) < 2 * len(ids)

    with pytest.raises(FileExistsError):
        write_token_files(docs, str(output_dir), tokenizer, end_id=2)
    # Truncate the shard to simulate corruption.
    shards[0].write_bytes(shards[0].read_bytes()[:-1])
    with pytest.raises(Exception, match="its header says"):
        read_token_files(spark, str(output_dir)).collect()


def test_empty_corpus(spark, tmp_path, tokenizer):
    write_token_files(create_corpus_df(spark, []), str(tmp_path), tokenizer, end_id=2)
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_query_matches_tokenizer_output(spark, small_dir, tokenizer):
    expected = expected_documents(read_stored_rows(small_dir), tokenizer)
    digests = in_order((*row[:3], zlib.crc32(row[3])) for row in expected)
    assert collect_sorted_tuples(queries.token_files(spark, small_dir)) == digests
