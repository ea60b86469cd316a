import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casemart.llm import queries
from casemart.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contaminated,
)
from casemart.llm.edit_search import EditMatchConfig, ItemIndex, least_edits
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    apply_random_edits,
    in_order,
    generate_text,
    read_stored_rows,
    collect_sorted_tuples,
)


def words(text):
    return re.findall(r"\w+", text.lower())


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for pattern_word in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (pattern_word != text_word),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string").selectExpr(
        "*", "1 AS edits"
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 3), min_size=1), st.lists(st.integers(0, 3)))
def test_bit_parallel_edit_distance_matches_dynamic_programming(pattern, text):
    assert least_edits(pattern, text) == reference_edit_distance(pattern, text)


@pytest.mark.parametrize(
    "share, least_recall", [(0, 1), (0.1, 0.99), (0.2, 0.97), (0.3, 0.97)]
)
def test_recall_against_brute_force(share, least_recall):
    sizes = [*range(5, 125), 300]
    items = [generate_text(size, size) for size in sizes]
    texts = [
        f"{generate_text(1000 + n, n % 7)} {apply_random_edits(item, n, int(share * size))} {generate_text(2000 + n, n % 5)}"
        for n, (size, item) in enumerate(zip(sizes, items))
    ]
    distances = [
        reference_edit_distance(words(item), words(text))
        for item, text in zip(items, texts)
    ]
    expected = {
        (n, n, edits) for n, edits in enumerate(distances) if edits <= sizes[n] // 5
    }
    actual = set(ItemIndex(pa.array(items), EditMatchConfig()).search(pa.array(texts)))
    assert actual <= expected
    assert len(actual) >= least_recall * len(expected)


def test_search_handles_cjk_text_and_unicode_whitespace():
    items = pa.array(
        ["下列哪一项是最大的行星？", "which of these is the largest planet"]
    )
    texts = [
        "问题：下列哪一个是最大的行星？答案",
        "Which\u00a0of\u00a0these\u2003is the largest planet",
    ]
    assert list(ItemIndex(items, EditMatchConfig()).search(pa.array(texts))) == [
        (0, 0, 1),
        (1, 1, 0),
    ]


def test_short_items_require_exact_word_match_within_one_document():
    items = pa.array(["name the largest planet", "Jupiter", "?!", generate_text(1, 20)])
    texts = [
        "Q: NAME the largest planet!",
        "name the smallest planet",
        "name the",
        "largest planet",
    ]
    texts += [f"{generate_text(1, 20)} jupiter, Jupiter", "jupiters ?!"]
    actual = list(
        ItemIndex(items, EditMatchConfig(edit_share=0.25)).search(pa.array(texts))
    )
    assert actual == [(0, 0, 0), (4, 1, 0), (4, 3, 0)]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abc", min_size=1, max_size=4).map(" ".join), min_size=1),
    st.lists(st.text("abc").map(" ".join), min_size=1),
)
def test_short_item_search_matches_brute_force(items, texts):
    expected = [
        (text_index, item_index, 0)
        for text_index, text in enumerate(texts)
        for item_index, item in enumerate(items)
        if item in text
    ]
    assert (
        list(ItemIndex(pa.array(items), EditMatchConfig()).search(pa.array(texts)))
        == expected
    )


def test_edge_case_rows_with_multi_block_benchmark(spark):
    first_item = generate_text(1, 30)
    second_item = generate_text(2, 14)
    null_id_item = generate_text(3, 20)
    items = [
        (1, first_item),
        (1, first_item),
        (2, second_item),
        (None, null_id_item),
        (4, None),
        (5, ""),
        (6, "x"),
    ]
    first_item_words = first_item.split(" ")
    rows = [
        *enumerate(EDGE_CASE_TEXTS, start=100),
        (
            1,
            f"{generate_text(10, 60_000)} {first_item}\n{second_item.upper().replace(' ', ',  ')}",
        ),
        *[(2, f"“{second_item}”")] * 2,
        (3, null_id_item),
        (4, " ".join(first_item_words[:15])),
        (5, " ".join(first_item_words[15:])),
        (None, first_item),
    ]
    docs = create_corpus_df(spark, rows, partitions=1)
    items = benchmark(spark, items)

    expected_matches = [
        (1, 1, 30, 0),
        (1, 2, 14, 0),
        (2, 2, 14, 0),
        (2, 2, 14, 0),
        (3, None, 20, 0),
    ]
    expected_matches.append((104, 6, 1, 0))
    assert collect_sorted_tuples(
        find_contamination(docs, items, index_bytes=200)
    ) == in_order(expected_matches)
    flagged_df = flag_contaminated(docs, items)
    assert flagged_df.count() == len(rows)
    expected_flagged = in_order([(1, [1, 2]), (2, [2]), (2, [2]), (3, []), (104, [6])])
    assert (
        collect_sorted_tuples(flagged_df.filter("contaminated"), "doc_id", "item_ids")
        == expected_flagged
    )
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns
    expected_clean = [row for row in rows if row[0] not in (1, 2, 3, 104)]
    assert collect_sorted_tuples(clean_df, "doc_id", "text") == in_order(expected_clean)


def test_empty_tables(spark):
    assert find_contamination(
        create_corpus_df(spark, [(1, generate_text(1, 30))]), benchmark(spark, [])
    ).isEmpty()
    assert flag_contaminated(
        create_corpus_df(spark, []), benchmark(spark, [(1, generate_text(1, 30))])
    ).isEmpty()


def test_query_finds_all_exact_matches(spark, medium_dir):
    rows = read_stored_rows(medium_dir)
    items = read_stored_rows(medium_dir, "benchmark")
    flagged_rows = queries.decontamination(spark, medium_dir).collect()
    matches = {
        (row.doc_id, item_id) for row in flagged_rows for item_id in row.item_ids
    }
    exact_matches = {
        (doc_id, item_id)
        for doc_id, text in rows
        for item_id, item_text in items
        if item_text in text
    }
    assert len(flagged_rows) == len(rows)
    assert exact_matches and exact_matches <= matches
    for doc_id, item_id in matches - exact_matches:
        pattern = words(dict(items)[item_id])
        assert (
            reference_edit_distance(pattern, words(dict(rows)[doc_id]))
            <= len(pattern) // 5
        )
