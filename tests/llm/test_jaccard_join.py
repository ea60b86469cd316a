from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from casemart.llm import queries
from casemart.llm.count_tree import CountTree
from casemart.llm.jaccard_join import drop_near_duplicates, near_duplicate_components
from casemart.llm.shingles import (
    ShingleSimilarity,
    compute_group_signatures,
    build_shingle_sets,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    apply_random_edits,
    in_order,
    find_component_roots,
    assign_doc_ids,
    generate_text,
    read_stored_rows,
    collect_sorted_tuples,
)


def brute_force(rows, width, threshold_percent):
    shingle_sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets[doc_id] = {tuple(words[start : start + width]) for start in starts}
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(shingle_sets, 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in overlaps
        if overlap
        and 100 * overlap
        >= threshold_percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    roots = find_component_roots(shingle_sets, edges)
    return in_order(
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id]) for doc_id, _ in rows
    )


def test_count_tree_returns_exactly_the_pairs_meeting_similarity_bound():
    rng = np.random.default_rng(0)
    centres = rng.poisson(rng.uniform(1, 6, (20, 1)), (20, 16))
    points = (centres[rng.integers(20, size=300)] + rng.poisson(0.3, (300, 16))).astype(
        np.uint8
    )
    expected = {
        (a, b)
        for a, b in combinations(range(300), 2)
        if 10 * int(points[[a, b]].min(axis=0).sum())
        >= 9 * int(points[[a, b]].max(axis=0).sum())
    }
    batches = CountTree(points).close_pairs(Fraction(9, 10), np.arange(300))
    assert sorted(
        tuple(sorted(pair)) for a, b in batches for pair in zip(a, b)
    ) == sorted(expected)


@pytest.mark.parametrize(
    "threshold", [Fraction(9, 10), Fraction(4, 5), Fraction(2, 5), Fraction(1)]
)
def test_sets_at_threshold_meet_minimum_signature_overlap(threshold):
    for size in range(1, 300):
        lengths = (size, int(size / threshold))
        texts = pa.array(
            [" ".join(f"{size}w{n}" for n in range(length)) for length in lengths]
        )
        set_index, size_class, min_overlap, *signature_arrays = (
            compute_group_signatures(*build_shingle_sets(texts, 1), threshold)
        )
        signatures = dict(
            zip(
                zip(set_index, size_class),
                np.split(signature_arrays[0], signature_arrays[1][1:-1]),
            )
        )
        common = np.intersect1d(
            signatures[0, size.bit_length()], signatures[1, size.bit_length()]
        )
        assert len(common) >= min_overlap[size_class == size.bit_length()][0]


@pytest.mark.parametrize(
    "width, percent, tile_shingles, broadcast_bytes",
    [(3, 90, 8000, 1 << 24), (5, 80, 1 << 18, 0)],
)
def test_matches_brute_force(
    spark, set_conf, width, percent, tile_shingles, broadcast_bytes
):
    set_conf("spark.casemart.broadcastBytes", broadcast_bytes)
    variants = [
        apply_random_edits(generate_text(n % 2, 100), n, n % 5) for n in range(200)
    ]
    chain = [
        " ".join(generate_text(5, 200).split(" ")[4 * n : 4 * n + 100])
        for n in range(12)
    ]
    at_threshold = [
        " ".join(f"w{n}" for n in range(size + width - 1)) for size in (100, percent)
    ]
    shared_prefix_texts = [
        f"{generate_text(6, 60)} {generate_text(100 + n, 20)}" for n in range(40)
    ]
    long_texts = [
        generate_text(7, 50_000),
        apply_random_edits(generate_text(7, 50_000), 0, 100),
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *variants,
        *chain,
        *at_threshold,
        *shared_prefix_texts,
        *long_texts,
        "TWO\nWords",
    ]
    rows = assign_doc_ids([*texts, *["hot copy"] * 100])
    rows += rows[28:32]
    docs = create_corpus_df(spark, [*rows, (None, "hot copy")])
    components_df = near_duplicate_components(
        docs, ShingleSimilarity(width, percent / 100), tile_shingles
    )
    assert collect_sorted_tuples(components_df) == brute_force(rows, width, percent)


def test_keeps_first_document_of_each_duplicate_group(spark):
    text = generate_text(1, 200)
    rows = [
        (2, text),
        (2, text),
        (1, generate_text(2, 50)),
        (3, None),
        (4, None),
        (None, text),
    ]
    docs = create_corpus_df(
        spark, [*rows, (5, apply_random_edits(text, 1, 2)), (6, text)]
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == in_order(rows)


def test_empty_corpus(spark):
    assert drop_near_duplicates(create_corpus_df(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, medium_dir):
    expected = brute_force(read_stored_rows(medium_dir), 3, 90)
    assert collect_sorted_tuples(queries.jaccard_join(spark, medium_dir)) == expected
