"""Fuzzy line deduplication with MinHash LSH, using only DataFrame operations by default.

Lines are trimmed and lowercased before comparison. Two lines match if the Jaccard similarity of
their character shingle sets is at least the threshold. Each connected component keeps the
occurrence with the lowest ``doc_id`` and line number.

1. Compute a fingerprint and MinHash signature for each line, then collapse exact duplicates.
2. Bucket lines by signature band. Only lines that share a bucket have their text read again.
3. Verify each line exactly against the first line in its bucket, and merge matches with union-find.
4. In buckets that still contain multiple components, compare lines outside the largest component
   with the rest, prefiltering with a cheap bound. Every pair in a bucket is then either connected
   or ruled out, without enumerating the pairs within a large component.
"""

import random
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    encode,
    explode,
    expr,
    flatten,
    inline,
    lit,
    lower,
    sort_array,
    struct,
    when,
    xxhash64,
)

from casemart.llm.corpus import WHITESPACE, select_id_and_text
from casemart.llm.repeated_hashes import find_duplicate_hashes
from casemart.llm.union_find import UnionFind, find_multi_root_buckets
from casemart.operators.joins import MeasuredTable, lookup
from casemart.operators.reshaping import get_unique_column_name
from casemart.session import compute_task_count
from casemart.workspace import leaves_only_its_result, stage

# Shingling uses fixed-width encodings for constant-time character access. UTF-16 counts
# supplementary characters as two, so it is only used for signatures.
_ENCODINGS = {2: "UTF-16BE", 4: "UTF-32"}
# Shingles per exploded row. Batching them amortizes the cost of the per-row group lookup.
_STRIDE = 4
_SORTING_STRIDE = 32
_COMPARING_STRIDE = 4
# A shingle's hash consists of its bin index followed by a value of this many bits.
_VALUE_BITS = 24
_EMPTY_BIN = 1 << _VALUE_BITS
_NUM_PROBES = 8
_PARITY_WORDS = 16
_SPLIT_LINES_SQL = r"split(text, '\n')"


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity threshold and LSH parameters for detecting near-duplicate lines.

    A pair with similarity ``s`` shares a bucket with a probability of about
    ``1 - (1 - s**band_rows)**bands``: by default 99.5% at the threshold and 99.9% at 0.85. Exact
    duplicates are always found.
    """

    shingle_chars: int = 8
    threshold: float = 0.8
    bands: int = 10
    band_rows: int = 4


@dataclass(frozen=True)
class LineKernels:
    """Pluggable implementations of the two character-level steps; see :mod:`line_kernels`."""

    signed_lines: Callable[[DataFrame, LineSimilarity], DataFrame]
    with_jaccard: Callable[[DataFrame, int], DataFrame]


@leaves_only_its_result
def repeated_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    kernels: LineKernels | None = None,
) -> DataFrame:
    """Return the ``doc_id`` and zero-based ``line_no`` of each duplicate line to remove, with the
    ``keep_doc_id`` and ``keep_line_no`` of the retained occurrence.

    Blank lines are never removed, and lines shorter than a shingle only match exact duplicates.
    Lines are never truncated. Null texts have no lines, rows with a null ``doc_id`` are ignored,
    and duplicate rows count as one document. An empty corpus returns an empty result.
    """
    kernels = kernels or LineKernels(_compute_line_signatures, _with_jaccard)
    signatures_df = stage(kernels.signed_lines(docs, similarity), dictionary=False)
    lines = _with_line_ids(signatures_df)
    members = _get_shared_bucket_members(
        lines.filter("is_first"), signatures_df.count() * similarity.bands
    )
    member_ids = MeasuredTable(
        members.select("line_id", lit(True).alias("mated")).distinct()
    )
    candidates = member_ids.lookup(lines, ["line_id"]).filter("copied OR mated")
    candidates = stage(
        candidates.selectExpr(
            "doc_id", "line_no", "line_id", "mated AND is_first AS read"
        )
    )
    texts = _stage_line_texts(docs, candidates.filter("read"))

    clustered_df = _cluster_similar_lines(members, texts, similarity, kernels).find(
        candidates, "line_id"
    )
    first_occurrences = clustered_df.groupBy("root").agg(
        F.min(struct("doc_id", "line_no")).alias("first")
    )
    canonical_lines = MeasuredTable(first_occurrences.select("root", "first.*"))
    return (
        canonical_lines.lookup(
            clustered_df,
            ["root"],
            "inner",
            doc_id="keep_doc_id",
            line_no="keep_line_no",
        )
        .filter("doc_id <> keep_doc_id OR line_no <> keep_line_no")
        .select("doc_id", "line_no", "keep_doc_id", "keep_line_no")
        .distinct()
    )


def drop_repeated_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    kernels: LineKernels | None = None,
) -> DataFrame:
    """Remove the lines found by :func:`repeated_lines` and drop documents that become blank.

    Other rows are unchanged, including those with null, empty or blank text or a null ``doc_id``.
    """
    removed_col = get_unique_column_name(docs, "gone")
    remaining_col = get_unique_column_name(docs, "rest")
    duplicates = repeated_lines(docs, similarity, kernels).groupBy("doc_id")
    duplicates = MeasuredTable(
        duplicates.agg(collect_list("line_no").alias(removed_col))
    )
    remaining_sql = f"transform(array_except(sequence(0, size(parts) - 1), {removed_col}), at -> parts[at])"
    deduplicated_text = array_join(
        expr(_sql_let("parts", _SPLIT_LINES_SQL, remaining_sql)), "\n"
    )
    has_duplicates = col(removed_col).isNotNull() & col("text").isNotNull()
    return (
        _with_column_computed_once(
            duplicates.lookup(docs, ["doc_id"]),
            remaining_col,
            when(has_duplicates, deduplicated_text),
        )
        .filter(~has_duplicates | (_trim_whitespace(remaining_col) != ""))
        .withColumn("text", coalesce(remaining_col, "text"))
        .drop(removed_col, remaining_col)
    )


def _sql_let(name: str, value: str, body: str) -> str:
    """Build a SQL let binding so that lambdas in ``body`` don't re-evaluate ``value`` per element."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _with_column_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column through a generator so that it isn't inlined into a later filter."""
    return df.withColumn(name, explode(array(value)))


def _trim_whitespace(column: str) -> Column:
    """Trim whitespace, checking both ends first because trimming scans the whole string."""
    is_trimmed = expr(
        f"ascii({column}) > 32 AND substring(binary({column}), -1) > X'20'"
    )
    return when(is_trimmed, col(column)).otherwise(btrim(column, lit(WHITESPACE)))


def _last_shingle_start_sql(chars: int, char_bytes: int) -> str:
    """Build SQL for the start byte of the last shingle in ``wide``. A short line is one shingle."""
    return f"greatest(length(wide) - {char_bytes * chars - 1}, 1)"


def _stride_hashes_sql(chars: int, char_bytes: int, stride: int) -> list[str]:
    """Build SQL to hash ``stride`` shingles of ``wide``, from byte ``start`` up to ``last``."""
    starts = (f"least(start + {char_bytes * i}, last)" for i in range(stride))
    return [
        f"xxhash64(substring(wide, {start}, {char_bytes * chars}))" for start in starts
    ]


def _compute_line_signatures(docs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Compute a 96-bit fingerprint and band hashes for each ``occurrence`` of a non-blank line.

    Signatures use one-permutation hashing: each shingle is hashed once into a bin, and each bin
    keeps its minimum. Each empty bin is densified by probing other bins in its own random order.
    """
    chars = similarity.shingle_chars
    band_rows = similarity.band_rows
    bins = range(similarity.bands * band_rows)
    rng = random.Random(0)
    key_cols = ["doc_id", "line_no", "fingerprint", "check"]
    # Evaluate these through a generator so that codegen doesn't move them into the shingle loop.
    per_line_sql = f"xxhash64(line) AS fingerprint, hash(line) AS check, {_last_shingle_start_sql(chars, 2)} AS last"
    hash_exprs = (
        f"(({hash_sql} >>> 32) * {len(bins)}) >> {32 - _VALUE_BITS} AS h{i}"
        for i, hash_sql in enumerate(_stride_hashes_sql(chars, 2, _STRIDE))
    )
    hit_masks = (f"shiftleft(1L, int(h{i} >> {_VALUE_BITS}))" for i in range(_STRIDE))
    min_value_sql = f"least({_EMPTY_BIN}L, {', '.join(f'bin_{bin_index}' for bin_index in bins)}) AS lowest"
    bin_exprs = [
        _densify_bin_sql(bin_index, rng.choices(bins, k=_NUM_PROBES))
        for bin_index in bins
    ]
    band_exprs = (
        f"xxhash64({offset}, {', '.join(bin_exprs[offset : offset + band_rows])}) AS band_{offset}"
        for offset in bins[::band_rows]
    )
    # The lambda excludes the bands from whole-stage codegen, where they'd be too large to compile.
    occurrence_sql = (
        f"{_sql_let('number', 'monotonically_increasing_id()', 'number')} AS occurrence"
    )
    lines = select_id_and_text(docs).selectExpr(
        "doc_id", f"posexplode({_SPLIT_LINES_SQL}) AS (line_no, raw)"
    )
    return (
        _with_column_computed_once(lines, "line", lower(_trim_whitespace("raw")))
        .filter("line <> ''")
        .withColumn("wide", encode("line", _ENCODINGS[2]))
        .selectExpr("*", f"inline(array(struct({per_line_sql})))")
        .selectExpr("*", f"explode(sequence(1, last, {2 * _STRIDE})) AS start")
        .selectExpr(*key_cols, *hash_exprs)
        .selectExpr("*", f"{' | '.join(hit_masks)} AS hit")
        .groupBy(*key_cols)
        .agg(
            *(
                expr(f"{_bin_min_sql(bin_index, len(bins))} AS bin_{bin_index}")
                for bin_index in bins
            )
        )
        .selectExpr("*", min_value_sql)
        .selectExpr(occurrence_sql, *key_cols, *band_exprs)
    )


def _bin_min_sql(bin_index: int, num_bins: int) -> str:
    """Build SQL for a bin's minimum value, or null if the bin is empty.

    After the XOR, only this bin's hashes are below ``_EMPTY_BIN``. Each row hits only a few bins,
    so its ``hit`` bitmask is used to skip the others. False positives are only possible with more
    than 64 bins, when bins share mask bits.
    """
    value_exprs = (f"h{i} ^ {bin_index << _VALUE_BITS}L" for i in range(_STRIDE))
    min_sql = f"min(least({', '.join(value_exprs)})) FILTER (WHERE hit & shiftleft(1L, {bin_index}) != 0)"
    return (
        f"CASE WHEN {min_sql} < {_EMPTY_BIN} THEN {min_sql} END"
        if num_bins > 64
        else min_sql
    )


def _densify_bin_sql(bin_index: int, probe_bins: list[int]) -> str:
    """Build SQL for a bin's value, falling back to the first non-empty probe bin, then ``lowest``."""
    fallbacks = (
        f"bin_{probe_bin} | {attempt * _EMPTY_BIN}"
        for attempt, probe_bin in enumerate(probe_bins)
    )
    return f"coalesce(bin_{bin_index}, {', '.join(fallbacks)}, lowest)"


def _with_line_ids(lines: DataFrame) -> DataFrame:
    """Add a ``line_id`` shared by exact duplicates, plus the ``is_first`` and ``copied`` flags.

    More frequent lines get lower IDs, so an original sorts before its variants within a bucket.
    """
    key_cols = ["fingerprint", "check"]
    line_counts = lines.groupBy(key_cols).agg(
        F.min("occurrence").alias("first"), count("*").alias("n")
    )
    return (
        MeasuredTable(line_counts.filter("n > 1"))
        .lookup(lines, key_cols)
        .selectExpr(
            *lines.columns,
            "coalesce(first - (bigint(log2(n)) << 57), occurrence) AS line_id",
            "coalesce(first = occurrence, true) AS is_first",
            "first IS NOT NULL AS copied",
        )
    )


def _get_shared_bucket_members(lines: DataFrame, max_band_hashes: int) -> DataFrame:
    """Return ``line_id`` and ``band`` for each band hash shared by multiple lines.

    ``max_band_hashes`` is an upper bound on the total number of band hashes.
    """
    band_cols = [name for name in lines.columns if name.startswith("band_")]
    shared_bands = find_duplicate_hashes(lines, band_cols, max_band_hashes).toDF("band")
    entries = lines.select("line_id", explode(array(band_cols)).alias("band"))
    return stage(lookup(entries, shared_bands, ["band"], "semi"), dictionary=False)


def _stage_line_texts(docs: DataFrame, lines: DataFrame) -> MeasuredTable:
    """Stage the ``line_id`` and normalized text of the given lines."""
    lines_by_doc = lines.groupBy("doc_id").agg(
        collect_list(struct("line_id", "line_no")).alias("wanted")
    )
    matched_docs = MeasuredTable(lines_by_doc).lookup(
        select_id_and_text(docs), ["doc_id"], "inner"
    )
    extract_sql = (
        "transform(wanted, one -> struct(one.line_id, get(parts, one.line_no)))"
    )
    texts = matched_docs.select(
        inline(expr(_sql_let("parts", _SPLIT_LINES_SQL, extract_sql)))
    )
    texts = texts.toDF("line_id", "line").dropna()
    return MeasuredTable(
        texts.withColumn("line", lower(_trim_whitespace("line"))).distinct()
    )


def _cluster_similar_lines(
    members: DataFrame,
    texts: MeasuredTable,
    similarity: LineSimilarity,
    kernels: LineKernels,
) -> UnionFind:
    def verify_pairs(pairs: DataFrame, texts: MeasuredTable) -> DataFrame:
        distinct_pairs = MeasuredTable(pairs.distinct())
        pairs = distinct_pairs.frame
        for side in "ab":
            pairs = texts.lookup(
                pairs, [side], "inner", line_id=side, line=f"line_{side}"
            )
        pairs = pairs.repartition(
            _estimate_shingling_tasks(texts, distinct_pairs.rows), "a", "b"
        )
        pairs = kernels.with_jaccard(pairs, similarity.shingle_chars)
        return pairs.filter(col("jaccard") >= similarity.threshold).select("a", "b")

    union_find = UnionFind()
    buckets = members.groupBy("band").agg(
        F.min("line_id").alias("pivot"), count("*").alias("n")
    )
    non_pivots = (
        MeasuredTable(buckets)
        .lookup(members, ["band"], "inner")
        .filter("line_id <> pivot")
    )
    union_find.union(
        verify_pairs(non_pivots.selectExpr("line_id AS a", "pivot AS b"), texts)
    )

    non_pivots = union_find.find(
        non_pivots.filter("n > 2").drop("pivot", "n"), "line_id"
    )
    multi_root_buckets = find_multi_root_buckets(non_pivots, "band")
    if multi_root_buckets.rows:
        non_pivots = stage(multi_root_buckets.lookup(non_pivots, ["band"], "inner"))
        candidate_ids = MeasuredTable(non_pivots.select("line_id").distinct())
        texts = MeasuredTable(candidate_ids.lookup(texts.frame, ["line_id"], "semi"))
        union_find.union(
            verify_pairs(_find_candidate_pairs(non_pivots, texts, similarity), texts)
        )
    return union_find


def _estimate_shingling_tasks(texts: MeasuredTable, num_rows: int) -> int:
    """Estimate the tasks needed to shingle ``num_rows`` texts, assuming one row per character."""
    return compute_task_count(
        texts.frame.sparkSession,
        num_rows * texts.metrics["bytes"] // max(texts.rows, 1),
    )


def _find_candidate_pairs(
    members: DataFrame, texts: MeasuredTable, similarity: LineSimilarity
) -> DataFrame:
    """Return same-bucket pairs from different components that pass a parity bitmap filter.

    Each shingle flips one bit in its line's parity words, so the Hamming distance between two
    bitmaps is a lower bound on the number of differing shingles. The high bits of the hash select
    the word, so the words are filled sequentially.
    """
    words = range(_PARITY_WORDS)
    max_diff_ratio = (1 - similarity.threshold) / (1 + similarity.threshold)
    parity_exprs = (
        f"coalesce(bit_xor(bit) FILTER (WHERE word = {i}), 0) AS word_{i}"
        for i in words
    )
    lines = texts.frame.repartition(
        _estimate_shingling_tasks(texts, texts.rows), "line_id"
    )
    parities = MeasuredTable(
        _with_sorted_shingles(lines, ["line"], similarity.shingle_chars)
        .selectExpr("line_id", "sorted", "posexplode(sorted) AS (at, hashed)")
        .filter("NOT hashed <=> get(sorted, at - 1)")
        .withColumn("word", expr(f"(hashed >>> 32) * {len(words)} >> 32"))
        .withColumn("bit", expr("shiftleft(1L, int(hashed >> 1 & 63))"))
        .groupBy("line_id")
        .agg(count("*").alias("size"), *map(expr, parity_exprs))
    )
    members = parities.lookup(members, ["line_id"], "inner")
    unmerged = MeasuredTable(members.filter("root <> main").drop("main"))
    aliases = {
        name: f"stray_{name}" for name in unmerged.frame.columns if name != "band"
    }
    hamming_sql = " + ".join(f"bit_count(word_{i} ^ stray_word_{i})" for i in words)
    return stage(
        unmerged.lookup(members, ["band"], "inner", **aliases)
        .filter("root = main OR root < stray_root")
        .filter(expr(hamming_sql) < expr("size + stray_size") * max_diff_ratio + 0.5)
        .selectExpr(
            "greatest(line_id, stray_line_id) AS a",
            "least(line_id, stray_line_id) AS b",
        )
    )


def _with_jaccard(pairs: DataFrame, chars: int) -> DataFrame:
    """Return each distinct pair with the ``jaccard`` similarity of its lines' full shingle sets.

    The XOR of adjacent sorted hashes is 0 for a duplicate within a line and 1 for a shingle present
    in both lines. Any other value marks a new shingle.
    """
    line_cols = ["line_a", "line_b"]
    offsets = range(_COMPARING_STRIDE)
    xor_exprs = (
        f"coalesce(get(sorted, at + {i}) ^ get(sorted, at + {i + 1}), 0) AS change_{i}"
        for i in offsets
    )
    intersection_sql = " + ".join(f"int(change_{i} = 1)" for i in offsets)
    new_shingles_sql = " + ".join(f"int(change_{i} >> 1 <> 0)" for i in offsets)
    jaccard = expr(
        f"sum({intersection_sql}) / (1 + sum({new_shingles_sql})) AS jaccard"
    )
    return (
        _with_sorted_shingles(pairs, line_cols, chars)
        .selectExpr(
            "*", f"explode(sequence(0, size(sorted) - 1, {len(offsets)})) AS at"
        )
        .selectExpr("*", *xor_exprs)
        .groupBy("digest", *pairs.drop(*line_cols).columns)
        .agg(
            jaccard,
            *(
                expr(f"max({column}) FILTER (WHERE at = 0) AS {column}")
                for column in line_cols
            ),
        )
        .select(*pairs.columns, "jaccard")
    )


def _with_sorted_shingles(df: DataFrame, line_cols: list[str], chars: int) -> DataFrame:
    """Return each distinct row with a ``sorted`` array of all shingles from one or two line columns.

    Each shingle is a 63-bit hash plus one bit for its source column. Rows are keyed by their other
    columns and a ``digest`` of the lines. If the input is already partitioned by those columns, no
    shingles are shuffled.
    """
    key_cols = ["digest", *df.drop(*line_cols).columns]
    encoded_sql = ", ".join(
        f"encode({column}, '{_ENCODINGS[4]}')" for column in line_cols
    )
    hashes = [
        expr(f"{hash_sql} << 1 | side")
        for hash_sql in _stride_hashes_sql(chars, 4, _SORTING_STRIDE)
    ]
    # Explode and regroup to benefit from codegen; a SQL lambda would be interpreted.
    strides_df = (
        _with_column_computed_once(df, "digest", xxhash64(*line_cols))
        .selectExpr("*", f"posexplode(array({encoded_sql})) AS (side, wide)")
        .selectExpr("*", f"{_last_shingle_start_sql(chars, 4)} AS last")
        .selectExpr("*", f"explode(sequence(1, last, {4 * _SORTING_STRIDE})) AS start")
    )
    text_exprs = (f"if(start = 1, {column}, NULL) AS {column}" for column in line_cols)
    return (
        _with_column_computed_once(strides_df, "hashes", array(hashes))
        .selectExpr(*key_cols, "hashes", *text_exprs)
        .groupBy(key_cols)
        .agg(
            sort_array(flatten(collect_list("hashes"))).alias("sorted"),
            *(F.max(column).alias(column) for column in line_cols),
        )
    )
