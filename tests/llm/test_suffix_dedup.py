import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casemart.llm import queries
from casemart.llm.suffix_dedup import remove_duplicate_spans
from casemart.llm.suffix_sort import sort_suffixes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    apply_random_edits,
    in_order,
    assign_doc_ids,
    generate_text,
    read_stored_rows,
    collect_sorted_tuples,
)


def brute_force(rows, window):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, text in sorted(texts):
        for pos in range(len(text) - window + 1):
            first_doc_ids.setdefault(text[pos : pos + window], doc_id)
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for pos in range(len(text) - window + 1):
            if first_doc_ids[text[pos : pos + window]] < doc_id:
                duplicate_mask[pos : pos + window] = b"x" * window
        spans = [
            (run.start(), len(run[0])) for run in re.finditer(b"x+", duplicate_mask)
        ]
        yield doc_id, len(text), spans, bytes(
            byte for byte, masked in zip(text, duplicate_mask) if not masked
        )


# With hash base 1 all anagrams collide, which the byte comparison must detect.
@pytest.mark.parametrize("first_base", [None, 1])
@settings(deadline=None, database=None)
@given(
    parts=st.lists(
        st.sampled_from([b"\0", b"\xff", b"aaaaaaaa"]), min_size=20, max_size=150
    )
)
def test_suffixes_are_sorted(first_base, parts):
    data = b"".join(parts)
    starts = np.arange(len(data) - 19)
    suffix_array, representatives = sort_suffixes(
        np.frombuffer(data, np.uint8), starts, 20, first_base
    )
    substrings = [data[pos : pos + 20] for pos in starts]
    assert [substrings[pos] for pos in suffix_array] == sorted(set(substrings))
    assert [substrings[pos] for pos in representatives[starts]] == substrings
    assert set(representatives[starts]) == set(suffix_array)


@pytest.mark.parametrize(
    "window, slice_bytes, broadcast_bytes",
    [(50, 1 << 20, 0), (50, 4000, 1 << 20), (9, 4000, 0)],
)
def test_matches_brute_force(spark, set_conf, window, slice_bytes, broadcast_bytes):
    set_conf("spark.casemart.broadcastBytes", broadcast_bytes)
    passage = generate_text(1, 30)
    long_text = generate_text(2, 12_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            f"{generate_text(n, n % 9)} {passage} {generate_text(n % 7, 4)}"
            for n in range(10, 110)
        ),
        *(apply_random_edits(generate_text(3, 100), n, 3) for n in range(40)),
        *(
            f"<{n}{generate_text(size, 30)[:size]}{n}>"
            for n in range(2)
            for size in (49, 50, 51)
        ),
        *(long_text, long_text[30_000:70_000], generate_text(4, 40) * 3),
        *(
            "a" * 9000,
            "a" * 70,
            "ab" * 5000,
            "ab" * 5000,
            "é" * 30 + "à",
            "é" * 30 + "á",
        ),
    ]
    rows = assign_doc_ids(texts)
    rows += rows[30:33]
    docs = create_corpus_df(spark, [*rows, (None, passage)])
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), row.kept)
        for row in remove_duplicate_spans(docs, window, slice_bytes).collect()
    ]
    assert sorted(actual) == sorted(brute_force(rows, window))


def test_empty_corpus(spark):
    assert remove_duplicate_spans(create_corpus_df(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, small_dir):
    expected = in_order(
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force(
            read_stored_rows(small_dir), 50
        )
    )
    assert collect_sorted_tuples(queries.suffix_dedup(spark, small_dir)) == expected
