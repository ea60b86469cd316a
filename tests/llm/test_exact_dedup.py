import hashlib
from collections import defaultdict

import duckdb
import numpy as np
import pytest

from casemart.llm import queries
from casemart.llm.exact_dedup import BucketDirectory, TextIndex, find_exact_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    in_order,
    assign_doc_ids,
    generate_text,
    collect_sorted_tuples,
)

WHITESPACE_VARIANTS = [
    generate_text(n % 30, 12).replace(" ", " \t\n"[: n % 4]) for n in range(150)
]
ROWS = assign_doc_ids(
    [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *WHITESPACE_VARIANTS,
        *[generate_text(99, 200_000)] * 2,
        *["hot"] * 100,
    ]
)


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[b"".join((text or "").encode().split())].append(
            (-len(text or ""), doc_id)
        )
    return in_order(
        (
            doc_id,
            min(group)[1],
            len(group),
            doc_id == min(group)[1],
            hashlib.sha256(normalized).hexdigest(),
        )
        for normalized, group in groups.items()
        for _, doc_id in group
    )


def test_bucket_directory_splits_only_overflowing_buckets():
    directory = BucketDirectory()
    directory.split_overfull(np.array([6, 6, 1, 1, 2, 2, 2, 2]), capacity=10)
    assert directory.slots.tolist() == [0, 1, 2, 2, 3, 3, 3, 3]
    directory.split_overfull(np.array([99, 0, 1, 1, 4, 4, 4, 4]), capacity=10)
    assert directory.slots.tolist() == [0, 1, 2, 2, 3, 3, 4, 4]
    assert directory.bucket_of(np.array([0, 2**61, 2**63 - 1])).tolist() == [0, 2, 4]


@pytest.mark.parametrize(
    "options", [{}, {"key_function": lambda normalized: len(normalized) % 3 << 62}]
)
def test_matches_brute_force_even_with_hash_collisions(spark, options):
    rows = [*ROWS, *ROWS[:20]]
    docs = create_corpus_df(spark, [*rows, (None, "hot")])
    assert collect_sorted_tuples(
        find_exact_duplicates(docs, bucket_bytes=300_000, **options)
    ) == brute_force(rows)


def test_incremental_batch_extends_existing_index(spark, tmp_path):
    rows = assign_doc_ids(WHITESPACE_VARIANTS)
    base_path = str(tmp_path / "first")
    updated_path = str(tmp_path / "second")
    find_exact_duplicates(
        create_corpus_df(spark, rows[:10]), base_path, bucket_bytes=3000
    )
    incremental_df = find_exact_duplicates(
        create_corpus_df(spark, rows[10:]), updated_path, base_path, bucket_bytes=3000
    )

    assert collect_sorted_tuples(incremental_df) == [
        row for row in brute_force(rows) if row[0] in dict(rows[10:])
    ]
    assert TextIndex(spark, updated_path).records().count() == 30
    assert (
        TextIndex(spark, updated_path).directory().depth
        > TextIndex(spark, base_path).directory().depth
    )


def test_empty_corpus(spark):
    assert find_exact_duplicates(create_corpus_df(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, small_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.EXACT_DUPLICATES_SQL).fetchall()
    assert collect_sorted_tuples(queries.exact_dedup(spark, small_dir)) == in_order(
        expected
    )
