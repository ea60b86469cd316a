import random
import re
from itertools import combinations

import pytest

from casemart import workspace
from casemart.llm import line_dedup, queries
from casemart.llm.corpus import WHITESPACE
from casemart.llm.line_dedup import LineSimilarity, drop_repeated_lines, repeated_lines
from casemart.llm.line_kernels import NUMPY_KERNELS
from casemart.llm.union_find import UnionFind
from tests.comparing import get_query_plan
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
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

parametrize_kernels = pytest.mark.parametrize(
    "kernels", [None, NUMPY_KERNELS], ids=["sql", "numpy"]
)


def shingles(line):
    line = line.strip(WHITESPACE).lower()
    return {line[start : start + 8] for start in range(max(len(line) - 7, 1))}


def jaccard(a, b):
    return len(a & b) / len(a | b)


def brute_force(rows):
    shingle_sets = {
        (doc_id, line_no): shingles(line)
        for doc_id, text in rows
        for line_no, line in enumerate((text or "").split("\n"))
        if line.strip(WHITESPACE)
    }
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
    ]
    roots = find_component_roots(shingle_sets, edges)
    return in_order(
        (*line_key, *root) for line_key, root in roots.items() if line_key != root
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_union_find_on_chain_and_star_graphs(spark, set_conf, broadcast_bytes):
    set_conf("spark.casemart.broadcastBytes", broadcast_bytes)
    chain = [*range(20), *random.Random(0).sample(range(20, 30), 10)]
    edges = [*zip(chain, chain[1:]), *((99, leaf) for leaf in range(50, 90)), (95, 95)]
    union_find = UnionFind()
    union_find.union(spark.createDataFrame(edges, "a long, b long"))
    assert dict(
        union_find.find(spark.range(100), "id").collect()
    ) == find_component_roots(range(100), edges)


@parametrize_kernels
def test_matches_brute_force_with_lsh_bucket_collisions(spark, kernels):
    variants = [
        apply_random_edits(generate_text(n % 3, 30), n, n % 6) for n in range(120)
    ]
    texts = [
        "\n".join([*variants[n : n + 2], generate_text(n + 9, 8), "", "Hot"])
        for n in range(0, 120, 2)
    ]
    long_line = generate_text(7, 20_000)
    rows = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            *texts,
            long_line,
            apply_random_edits(long_line, 1, 50),
            " hOT\r",
        ]
    )
    rows += rows[30:33]
    docs = create_corpus_df(spark, [*rows, (None, "Hot")])
    duplicates_df = repeated_lines(docs, LineSimilarity(bands=12, band_rows=1), kernels)
    assert collect_sorted_tuples(duplicates_df) == brute_force(rows)


@parametrize_kernels
def test_default_banding_finds_pairs_just_above_the_threshold(spark, kernels):
    pairs = [
        (generate_text(n, 40), apply_random_edits(generate_text(n, 40), n, 2))
        for n in range(600)
    ]
    similarities = [jaccard(shingles(a), shingles(b)) for a, b in pairs]
    expected_ids = {n for n, similarity in enumerate(similarities) if similarity >= 0.8}
    docs = create_corpus_df(
        spark, [(n, "\n".join(pair)) for n, pair in enumerate(pairs)]
    )
    actual_ids = {row.doc_id for row in repeated_lines(docs, kernels=kernels).collect()}
    assert actual_ids <= expected_ids
    assert len(actual_ids) >= 0.99 * len(expected_ids) > 200


@pytest.mark.parametrize("bins", [12, 70])
def test_minhash_computes_every_bin_minimum_with_filtered_aggregates(spark, bins):
    docs = create_corpus_df(spark, [(1, generate_text(1, 300))])
    signatures_df = line_dedup._compute_line_signatures(
        docs, LineSimilarity(bands=bins, band_rows=1)
    )
    shingles_expr = "transform(sequence(1, length(text) - 7), at -> encode(substr(text, at, 8), 'UTF-16BE'))"
    hashes_df = docs.selectExpr(f"explode({shingles_expr}) AS shingle").selectExpr(
        "xxhash64(shingle) >>> 32"
    )
    hashes_desc = sorted(
        (value * bins >> 8 for [value] in hashes_df.collect()), reverse=True
    )
    minima = dict(divmod(value, 1 << 24) for value in hashes_desc)

    expected_df = docs.selectExpr(
        *(f"xxhash64({bin_id}, {minima[bin_id]}L)" for bin_id in range(bins))
    )
    assert (
        signatures_df.select(signatures_df.colRegex("`band_.*`")).collect()
        == expected_df.collect()
    )
    assert "FILTER (WHERE" in get_query_plan(signatures_df)


def test_densification_uses_per_bin_probe_order_without_looping_over_bins(spark):
    docs = create_corpus_df(
        spark, [(size, generate_text(1, 20)[:size].strip()) for size in (8, 12, 30, 60)]
    )
    signatures_df = line_dedup._compute_line_signatures(
        docs, LineSimilarity(bands=40, band_rows=1)
    )
    shingles_expr = "transform(sequence(1, length(text) - 7), at -> encode(substr(text, at, 8), 'UTF-16BE'))"
    hashes_df = docs.selectExpr(
        "doc_id", f"transform({shingles_expr}, shingle -> xxhash64(shingle) >>> 32)"
    )
    rng = random.Random(0)
    probe_sequences = [rng.choices(range(40), k=8) for _ in range(40)]

    expected = []
    for doc_id, hashes in hashes_df.collect():
        minima = dict(
            divmod(value * 40 >> 8, 1 << 24) for value in sorted(hashes, reverse=True)
        )
        for bin_id, probes in enumerate(probe_sequences):
            candidates = (
                attempt << 24 | minima[probe]
                for attempt, probe in enumerate(probes)
                if probe in minima
            )
            expected.append(
                (
                    doc_id,
                    bin_id,
                    minima.get(bin_id, next(candidates, min(minima.values()))),
                )
            )
    expected = spark.createDataFrame(expected, "doc_id long, at int, value long")

    bands_expr = (
        f"posexplode(array({', '.join(f'band_{bin_id}' for bin_id in range(40))}))"
    )
    actual = collect_sorted_tuples(signatures_df.selectExpr("doc_id", bands_expr))
    assert actual == collect_sorted_tuples(
        expected.selectExpr("doc_id", "at", "xxhash64(at, value) AS band")
    )
    assert "lambda bin" not in get_query_plan(signatures_df)


def test_jaccard_plan_has_no_lambda_or_extra_shuffle(spark):
    text = generate_text(1, 40).replace(" ", "😀")
    lines = [text[:size] for size in (1, 7, 8, 9, 38, 39, 40, 71, 72)] + [text[:50] * 3]
    rows = [
        (a, b, lines[a], lines[b]) for a in range(len(lines)) for b in range(len(lines))
    ]
    pairs_df = spark.createDataFrame(
        rows, "a long, b long, line_a string, line_b string"
    )
    scored_df = line_dedup._with_jaccard(pairs_df.repartition(2, "a", "b"), 8).select(
        "a", "b", "jaccard"
    )

    plan = get_query_plan(scored_df)
    assert "lambda" not in plan
    assert len(re.findall(r"hashpartitioning\(", plan)) == 1
    expected = [
        (a, b, jaccard(shingles(line_a), shingles(line_b)))
        for a, b, line_a, line_b in rows
    ]
    assert collect_sorted_tuples(scored_df) == in_order(expected)


def test_sorted_shingles_preserve_row_count_and_jaccard_includes_last_shingle(spark):
    text = "abcdefghijklmnopqrstuvwxyz"
    rows = [(text[:size], text[:12]) for size in range(8, 21)]
    pairs_df = spark.createDataFrame(rows, "line_a string, line_b string")
    assert line_dedup._with_sorted_shingles(
        pairs_df, pairs_df.columns, 8
    ).count() == len(rows)
    expected = [(a, b, jaccard(shingles(a), shingles(b))) for a, b in rows]
    scored_df = line_dedup._with_jaccard(pairs_df, 8)
    assert collect_sorted_tuples(scored_df, "line_a", "line_b", "jaccard") == in_order(
        expected
    )


def test_jaccard_is_exact_without_array_intersect(spark):
    lines = [
        "x",
        "ab" * 20,
        "漢字 😀" * 5,
        generate_text(1, 40),
        apply_random_edits(generate_text(1, 40), 1, 2) * 2,
    ]
    rows = [(a, b) for a in lines for b in lines]
    scored_df = line_dedup._with_jaccard(
        spark.createDataFrame(rows, "line_a string, line_b string"), 8
    )
    expected = [(a, b, jaccard(shingles(a), shingles(b))) for a, b in rows]
    assert collect_sorted_tuples(scored_df, "line_a", "line_b", "jaccard") == in_order(
        expected
    )
    assert "array_intersect" not in get_query_plan(scored_df)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_removes_only_duplicate_lines(spark, set_conf, broadcast_bytes):
    set_conf("spark.casemart.broadcastBytes", broadcast_bytes)
    rows = [
        (1, "Shared line\n\nOwn line\nshared line"),
        (2, "\nFirst\n  Shared line\n\nLast\n"),
        (2, "\nFirst\n  Shared line\n\nLast\n"),
        (3, "Shared line\n \nOwn line"),
        *[(4, None), (5, ""), (6, " \n"), (None, "Shared line")],
    ]
    docs = create_corpus_df(spark, rows)
    deduped_df = drop_repeated_lines(docs)
    expected = [
        (1, "Shared line\n\nOwn line"),
        *[(2, "\nFirst\n\nLast\n")] * 2,
        *rows[4:],
    ]
    assert deduped_df.columns == docs.columns
    assert collect_sorted_tuples(deduped_df) == in_order(
        (*row, *["extra"] * len(CONFLICTING_COLUMNS)) for row in expected
    )


@parametrize_kernels
def test_empty_corpus(spark, kernels):
    assert drop_repeated_lines(create_corpus_df(spark, []), kernels=kernels).isEmpty()


def test_query_output_has_no_duplicate_lines(spark, small_dir):
    deduped_rows = queries.line_dedup(spark, small_dir).collect()
    output_lines = [
        line for row in deduped_rows for line in row.text.split("\n") if line.strip()
    ]
    input_lines = {
        line for _, text in read_stored_rows(small_dir) for line in text.split("\n")
    }
    assert (
        0.9 * len(input_lines)
        < len(output_lines)
        == len(input_lines.intersection(output_lines))
    )
    assert all(row.n_chars == len(row.text) for row in deduped_rows)


def test_query_does_not_use_python_workers(spark, tmp_path, monkeypatch):
    docs = create_corpus_df(spark, [(1, "Shared line"), (2, "shared line\nOwn line")])
    docs.select("doc_id", "text").write.parquet(str(tmp_path / "documents.parquet"))
    original_stage_at, plans = workspace._stage_at, []

    def explain_and_stage(path, frame, *options):
        plans.append(get_query_plan(frame))
        return original_stage_at(path, frame, *options)

    monkeypatch.setattr(workspace, "_stage_at", explain_and_stage)
    deduped_df = queries.line_dedup(spark, str(tmp_path))

    assert collect_sorted_tuples(deduped_df) == [(1, "Shared line"), (2, "Own line")]
    assert plans and not re.search(
        "EvalPython|InArrow|InPandas", "".join([*plans, get_query_plan(deduped_df)])
    )
