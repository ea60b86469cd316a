"""Train language models on a full corpus and score texts with them."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from casemart.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    run_offsets,
    segment_sums,
)
from casemart.llm.context_mixing import (
    CONTEXT_MASKS,
    ContextMixer,
    OrderCounts,
    ByteWindows,
    iter_distinct_windows,
)
from casemart.llm.corpus import (
    Batches,
    TokenizedWords,
    split_batches,
    coalesce_batches,
    select_id_and_text,
)
from casemart.operators.counting import total
from casemart.operators.joins import MeasuredTable
from casemart.session import BROADCAST_BYTES
from casemart.workspace import leaves_only_its_result, stage

SMOOTHING = 0.1
# Windows are deduplicated within a block, so larger blocks are cheaper per byte.
_BLOCK_BYTES = 10 << 20
_BATCH_ROWS = 1 << 16
_JOIN_BYTES = 4 << 20
# Counts are partitioned by the context of this order, which every longer context contains. The
# alphabet size bounds both the rows per context and the lower-order counts sent to every task.
_PARTITION_ORDER = 3
_HEAD_WINDOW_BYTES = 16
# Limits on the number and length of the most frequent words, which are sent to every task.
_HEAD_WORDS = 250_000
_HEAD_WORD_BYTES = 64


@dataclass(frozen=True)
class LanguageModel:
    """A context mixer and a unigram baseline trained on the same texts.

    ``mixer`` holds the weights. ``windows`` has one row per ``window``, with its count ``n``.
    """

    mixer: ContextMixer
    windows: DataFrame
    words: MeasuredTable

    @property
    def train_tokens(self) -> int:
        return self.words.metrics["tokens"]


def train_language_model(docs: DataFrame, table_bits: int = 22) -> LanguageModel:
    """Train on every byte of every text, keeping exact counts for any number of contexts.

    Each task trains online on its partition and flushes its counts to Spark whenever it holds
    ``2**table_bits`` distinct windows. Counts are then summed, and weights averaged by usage. The
    counts are independent of the partitioning and of ``table_bits``; the weights are not.
    """
    texts = select_id_and_text(docs).select("text")
    by_word = texts.mapInArrow(_count_words, "word string, n long").groupBy("word")
    word_counts = MeasuredTable(by_word.agg(F.sum("n").alias("n")), tokens=total("n"))
    return LanguageModel(*_train_mixer(texts, table_bits), word_counts)


@leaves_only_its_result
def score_texts(
    docs: DataFrame, model: LanguageModel, head_words: int = _HEAD_WORDS
) -> DataFrame:
    """Score each row, returning ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score``, ``score`` and ``bits_per_byte``.

    ``score`` is the mixer's log10 probability of the lowercased text, including end-of-text.
    ``base_score`` is the unigram log10 probability of its tokens (the words plus one end-of-text
    token) with add-0.1 smoothing; ``n_known`` of these were seen in training. The ``head_words``
    most frequent words are looked up map-side and the rest by a join, which does not affect the
    result. Windows are handled the same way: tasks receive as many as fit the broadcast limit.

    Null text is treated as empty, so only end-of-text is scored. Rows with a null ``doc_id`` are
    dropped. Duplicate rows each count in training and are each scored. A model trained on no texts
    gives eight bits per byte and a ``base_score`` of 0. An empty corpus gives an empty result.
    """
    short_words = model.words.frame.filter(octet_length("word") <= _HEAD_WORD_BYTES)
    head_vocab = (
        short_words.orderBy(col("word") != "", desc("n")).limit(head_words).toArrow()
    )
    head_vocab, low_orders = head_vocab.combine_chunks(), _collect_low_order_counts(
        model.windows
    )
    head_costs = _compute_window_costs(
        _select_frequent_windows(model.windows), model, low_orders
    ).toArrow()
    sort_idx = np.argsort(_extract_windows(head_costs))
    windows = _extract_windows(head_costs)[sort_idx]
    costs = head_costs["cost"].to_numpy()[sort_idx]
    scored = select_id_and_text(docs).mapInArrow(
        lambda batches: _score_batches(batches, windows, costs, head_vocab),
        "doc_id long, n_bytes long, bits double, n_tokens long, known long, logs double,"
        " rare array<string>, rare_windows array<long>",
    )
    scored = stage(scored.withColumn("row", monotonically_increasing_id()), "zstd")

    rare_words = model.words.lookup(
        scored.select("row", explode("rare").alias("word")), ["word"], "inner"
    )
    rare_words = rare_words.groupBy("row").agg(
        count("*").alias("rare_known"),
        F.sum(log10(1 + col("n") / SMOOTHING)).alias("rare_logs"),
    )
    rare_windows = scored.select("row", explode("rare_windows").alias("window"))
    rare_costs = MeasuredTable(
        _compute_window_costs(
            rare_windows.select("window").distinct(), model, low_orders
        )
    )
    rare_bits = rare_costs.lookup(rare_windows, ["window"], "inner").groupBy("row")
    rare_bits = rare_bits.agg(F.sum("cost").alias("rare_bits"))
    oov_log_prob = math.log10(
        SMOOTHING / (model.train_tokens + SMOOTHING * (model.words.rows + 1))
    )
    joined = scored.join(rare_words.hint("merge"), "row", "left").fillna(
        0, ["rare_known", "rare_logs"]
    )
    joined = joined.join(rare_bits.hint("merge"), "row", "left")
    return joined.withColumn("bits", expr("bits + coalesce(rare_bits, 0)")).select(
        "doc_id",
        "n_tokens",
        expr("known + rare_known AS n_known"),
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        (expr("logs + rare_logs") + col("n_tokens") * oov_log_prob).alias("base_score"),
        (col("bits") * -math.log10(2)).alias("score"),
        expr("bits / (n_bytes + 1) AS bits_per_byte"),
    )


def _count_words(batches: Batches) -> Batches:
    """Yield word counts per block. The empty string represents the end-of-text token."""
    for block in split_batches(batches, _BLOCK_BYTES):
        words = TokenizedWords(block["text"])
        counts = np.bincount(words.codes, minlength=len(words.distinct))
        yield pa.record_batch({"word": words.distinct, "n": counts}).filter(counts > 0)
        yield pa.record_batch(
            {"word": pa.array([""], words.distinct.type), "n": [len(block)]}
        )


def _train_mixer(texts: DataFrame, table_bits: int) -> tuple[ContextMixer, DataFrame]:
    def train_partition(batches: Batches) -> Batches:
        mixer, n_seen = ContextMixer(table_bits), 0
        for block in split_batches(batches, _BLOCK_BYTES):
            stream, start = ByteWindows(block["text"]), 0
            while start < len(stream):
                # Grow the batch with the data seen, so the weights train on counts of every size.
                windows = stream.between(
                    start, start + min(n_seen // 2 + 64, _BLOCK_BYTES * 9 // 8)
                )
                mixer.learn(windows)
                start = start + len(windows)
                n_seen = n_seen + len(windows)
                if mixer.is_full:
                    yield from _to_amount_batches(*mixer.hand_over(), is_weight=False)
                    n_seen = 0
        yield from _to_amount_batches(*mixer.hand_over(), is_weight=False)
        sums = mixer.sums()
        yield from _to_amount_batches(
            np.flatnonzero(sums), sums[sums != 0], is_weight=True
        )

    stats = texts.mapInArrow(
        train_partition, "is_weight boolean, key long, amount double"
    )
    stats = stats.groupBy("is_weight", "key").agg(F.sum("amount").alias("amount"))
    stats = stage(stats, dictionary=False)
    mixer = ContextMixer(table_bits)
    weights = stats.filter("is_weight").toArrow()
    sums = np.zeros_like(mixer.sums())
    sums[weights["key"].to_numpy()] = weights["amount"].to_numpy()
    mixer.set_sums(sums)
    counts = stats.filter("NOT is_weight")
    return mixer, counts.selectExpr("key AS window", "CAST(amount AS long) AS n")


def _to_amount_batches(
    keys: np.ndarray, amounts: np.ndarray, is_weight: bool
) -> Batches:
    columns = [
        np.full(len(keys), is_weight),
        keys.view(np.int64),
        amounts.astype(np.float64),
    ]
    yield from pa.table(columns, ["is_weight", "key", "amount"]).to_batches(_BATCH_ROWS)


def _extract_windows(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return rows["window"].to_numpy().view(np.uint64)


def _build_order_counts(
    rows: pa.Table | pa.RecordBatch, orders: range
) -> list[OrderCounts]:
    counts_by_order = [OrderCounts(order) for order in orders]
    for counts in counts_by_order:
        counts.add(_extract_windows(rows), rows["n"].to_numpy())
    return counts_by_order


def _collect_low_order_counts(counts: DataFrame) -> list[OrderCounts]:
    masked_window = (
        col("window").bitwiseAND(-1 << 64 - 8 * _PARTITION_ORDER).alias("window")
    )
    totals = counts.groupBy(masked_window).agg(F.sum("n").alias("n"))
    return _build_order_counts(totals.toArrow(), range(_PARTITION_ORDER))


def _select_frequent_windows(counts: DataFrame) -> DataFrame:
    """Select the most frequent windows, in whole frequency buckets, up to the broadcast limit."""
    capacity = BROADCAST_BYTES.get(counts.sparkSession) // _HEAD_WINDOW_BYTES
    bucket_col = floor(8 * log2("n"))
    for bucket, size in sorted(
        counts.groupBy(bucket_col).count().collect(), reverse=True
    ):
        if (capacity := capacity - size) < 0:
            return counts.filter(bucket_col > bucket).select("window")
    return counts.select("window")


def _compute_window_costs(
    query_windows: DataFrame, model: LanguageModel, low_orders: list[OrderCounts]
) -> DataFrame:
    """Compute each ``window``'s ``cost`` in bits by co-partitioning it with its context counts."""
    mixer = model.mixer

    def compute_costs(batches: Batches) -> Batches:
        for rows in _rebatch_by_context(batches):
            windows = _extract_windows(rows)[rows["n"].to_numpy() == 0]
            high_orders = _build_order_counts(
                rows, range(_PARTITION_ORDER, len(CONTEXT_MASKS))
            )
            costs = mixer.costs(windows, low_orders + high_orders)
            yield pa.record_batch({"window": windows.view(np.int64), "cost": costs})

    combined = model.windows.unionByName(query_windows.withColumn("n", lit(0)))
    combined = combined.withColumn(
        "context", col("window").bitwiseAND(int(CONTEXT_MASKS[_PARTITION_ORDER]))
    )
    partitioned = combined.repartition("context").sortWithinPartitions("context")
    return partitioned.mapInArrow(compute_costs, "window long, cost double")


def _rebatch_by_context(batches: Batches) -> Batches:
    pending = None
    for batch in coalesce_batches(batches, _JOIN_BYTES):
        rows = pa.concat_batches([pending, batch]) if pending else batch
        last_run_start = run_offsets(rows["context"].to_numpy())[-2]
        pending = rows[last_run_start:]
        if last_run_start:
            yield rows[:last_run_start]
    if pending:
        yield pending


def _score_head_windows(
    texts: pa.Array, head_windows: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return each text's total cost for windows in ``head_windows``, and its remaining windows.

    ``head_windows`` must be sorted in ascending order.
    """
    bits = np.zeros(len(texts))
    rare_windows = []
    rare_text_idx = []
    for windows, counts, text_idx in iter_distinct_windows(
        texts, _BLOCK_BYTES * 9 // 8
    ):
        head_idx = np.searchsorted(head_windows, windows)
        in_head = head_idx < len(head_windows)
        in_head[in_head] = head_windows[head_idx[in_head]] == windows[in_head]
        window_costs = np.zeros(len(windows))
        window_costs[in_head] = costs[head_idx[in_head]]
        bits += np.bincount(text_idx, np.repeat(window_costs, counts), len(texts))
        rare_windows.append(np.repeat(windows[~in_head], counts[~in_head]))
        rare_text_idx.append(text_idx[np.repeat(~in_head, counts)])
    rare_windows = np.concatenate(rare_windows).view(np.int64)
    rare_text_idx = np.concatenate(rare_text_idx)
    offsets = lengths_to_offsets(np.bincount(rare_text_idx, minlength=len(texts)))
    return bits, to_list_array(
        rare_windows[np.argsort(rare_text_idx, kind="stable")], offsets
    )


def _score_batches(
    batches: Batches, windows: np.ndarray, costs: np.ndarray, head_vocab: pa.Table
) -> Batches:
    """Yield partial scores from frequent windows and words, and list the rest for a later join."""
    head_words = head_vocab["word"].combine_chunks()
    head_counts = head_vocab["n"].combine_chunks()
    end_token_count = head_counts[0].as_py() if len(head_vocab) else 0
    for block in split_batches(batches, _BLOCK_BYTES):
        bits, rare_windows = _score_head_windows(block["text"], windows, costs)
        words = TokenizedWords(block["text"])
        head_idx = pc.index_in(words.distinct.cast(head_words.type), head_words)
        counts = head_counts.take(head_idx).fill_null(0).to_numpy()
        log_sums = segment_sums(
            np.log10(1 + counts / SMOOTHING)[words.codes], words.offsets
        )
        rare_idx = np.flatnonzero((counts == 0)[words.codes])
        rare_offsets = np.searchsorted(rare_idx, words.offsets)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_bytes": pc.binary_length(block["text"]).cast(pa.int64()),
                "bits": bits,
                "n_tokens": np.diff(words.offsets) + 1,
                "known": np.diff(words.offsets - rare_offsets) + (end_token_count > 0),
                "logs": log_sums + math.log10(1 + end_token_count / SMOOTHING),
                "rare": to_list_array(
                    words.distinct.take(words.codes[rare_idx]), rare_offsets
                ),
                "rare_windows": rare_windows,
            }
        )
