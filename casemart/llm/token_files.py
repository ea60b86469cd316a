"""Read and write a corpus as binary shards of token ids, in ascending ``doc_id`` order.

Each token id is replaced by its frequency rank in the corpus, so the 256 most frequent take one
byte, and the ranks are encoded with Stream VByte. The directory contains:

``ranks.u32``     the token id for each rank
``shard-*.svb``   the magic bytes and document count; then the document ids, token counts and data
                  sizes; then all control bytes; then all data bytes
``manifest``      Parquet: each shard's ``file``, ``start``, ``n_docs`` and ``n_tokens``

Integers are little-endian, and 64-bit in shard headers. The manifest is written last: a directory
without one is incomplete, and shards that it doesn't list are never read.
"""

from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from casemart import folders
from casemart.llm import stream_vbyte
from casemart.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    slices,
)
from casemart.llm.corpus import (
    Batches,
    split_batches,
    coalesce_batches,
    select_id_and_text,
)
from casemart.llm.id_ranges import MAX_RANGES, IdRanges
from casemart.llm.tokenizing import DocumentEncoder
from casemart.workspace import short_lived_workspace, stage

MAGIC = b"RANKSVB1"
_BLOCK_TOKENS = 1 << 18
_MAX_SHARD_BYTES = 32 << 20


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer: Tokenizer,
    end_id: int,
    shard_bytes: int = 16 << 20,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write the token ids as shards.

    ``output_dir`` must be a new or empty directory on shared storage. Each shard covers about
    ``shard_bytes`` of text. Null or empty text produces only ``end_id``. Rows with a null
    ``doc_id`` are dropped. Rows with the same ``doc_id`` are all written, ordered by their encoded
    bytes. Frequency ties are broken by token id. An empty corpus produces no shards.
    """
    spark = docs.sparkSession
    texts = select_id_and_text(docs)
    if folders.list_directory(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    uri = folders.get_qualified_uri(spark, output_dir)
    encoder = DocumentEncoder(tokenizer, end_id)
    dtype = encoder.dtype
    ranges = IdRanges(texts, shard_bytes)

    def tokenize(batches: Batches) -> Batches:
        for batch, ids, offsets in encoder.encode(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": to_binary_array(ids, offsets)}
            )

    def compress(batches: Batches) -> Batches:
        for batch in split_batches(batches, _BLOCK_TOKENS * dtype.itemsize, "ids"):
            data, offsets = get_bytes_and_offsets(batch["ids"])
            offsets = offsets // dtype.itemsize
            encoded = stream_vbyte.encode(id_to_rank[data.view(dtype)], offsets)
            doc_ids = batch["doc_id"].to_numpy()
            yield pa.record_batch(
                [ranges.of(doc_ids), doc_ids, np.diff(offsets), *encoded],
                ["range", "doc_id", "n_tokens", "control", "data"],
            )

    with short_lived_workspace(spark):
        tokens = stage(texts.mapInArrow(tokenize, "doc_id long, ids binary"), "zstd")
        rank_to_id = np.argsort(
            -_count_token_frequencies(tokens, dtype, encoder.vocabulary_size),
            kind="stable",
        )
        id_to_rank = np.argsort(rank_to_id).astype(np.uint32)
        _write_file(uri, "ranks.u32", [rank_to_id.astype("<u4")])
        compressed = tokens.mapInArrow(
            compress,
            "range int, doc_id long, n_tokens long, control binary, data binary",
        )
        shards = ranges.in_order(compressed, "data", "control").mapInArrow(
            lambda batches: _write_shards(batches, uri),
            "range int, file string, start long, n_docs long, n_tokens long",
        )
        shards_with_offsets = ranges.with_totals_before(stage(shards), "n_tokens")
        manifest = shards_with_offsets.selectExpr(
            "file", "before + start AS start", "n_docs", "n_tokens"
        )
        manifest.write.parquet(f"{output_dir}/manifest")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read shards as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the corpus. ``ids`` is binary, with each token id
    stored as a little-endian unsigned 32-bit integer.
    """
    uri = folders.get_qualified_uri(spark, input_dir)
    manifest = spark.read.parquet(f"{input_dir}/manifest").select("file", "start")

    def read_shards(batches: Batches) -> Batches:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            rank_to_id = _read_file(uri, "ranks.u32").view("<u4")
            yield from _decode_shard(
                _read_file(uri, shard["file"]), rank_to_id, shard["start"]
            )

    repartitioned = manifest.repartition(min(manifest.count() + 1, MAX_RANGES))
    return repartitioned.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def _count_token_frequencies(
    tokens: DataFrame, dtype: np.dtype, vocab_size: int
) -> np.ndarray:
    """Count the occurrences of each token id, pre-aggregating within each partition."""

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(vocab_size, np.int64)
        for batch in split_batches(batches, _BLOCK_TOKENS * dtype.itemsize, "ids"):
            counts += np.bincount(
                get_bytes_and_offsets(batch["ids"])[0].view(dtype), minlength=vocab_size
            )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = tokens.select("ids").mapInArrow(count_partition, "id long, n long")
    totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.zeros(vocab_size, np.int64)
    frequencies[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return frequencies


def _write_shards(batches: Batches, uri: str) -> Batches:
    """Write the shards for one id range. File names are unique, so task retries can't collide."""
    token_offset = 0
    for batch in coalesce_batches(batches, _MAX_SHARD_BYTES):
        range_id = batch["range"][0].as_py()
        token_counts = batch["n_tokens"].to_numpy()
        data, offsets = get_bytes_and_offsets(batch["data"])
        header = np.concatenate(
            [[len(batch)], batch["doc_id"].to_numpy(), token_counts, np.diff(offsets)]
        )
        file_name = f"shard-{range_id:07}-{token_offset:012}-{uuid4().hex[:12]}.svb"
        _write_file(
            uri,
            file_name,
            [
                MAGIC,
                header.astype("<i8"),
                get_bytes_and_offsets(batch["control"])[0],
                data,
            ],
        )
        yield pa.record_batch(
            [
                batch["range"][:1],
                [file_name],
                [token_offset],
                [len(batch)],
                [token_counts.sum()],
            ],
            ["range", "file", "start", "n_docs", "n_tokens"],
        )
        token_offset += int(token_counts.sum())


def _decode_shard(
    content: np.ndarray, rank_to_id: np.ndarray, token_offset: int
) -> Batches:
    if content[:8].tobytes() != MAGIC:
        raise ValueError("This is no shard of token ids")
    header_end = 16 + 24 * int(content[8:16].view("<i8")[0])
    doc_ids, token_counts, data_sizes = (
        content[16:header_end].view("<i8").reshape(3, -1)
    )
    control_offsets = header_end + stream_vbyte.control_offsets(token_counts)
    data_offsets = control_offsets[-1] + lengths_to_offsets(data_sizes)
    if data_offsets[-1] != len(content):
        raise ValueError(
            f"A shard has {len(content)} bytes, but its header says {data_offsets[-1]}"
        )
    starts = token_offset + lengths_to_offsets(token_counts)
    for first, end in slices(token_counts, _BLOCK_TOKENS):
        control = content[control_offsets[first] : control_offsets[end]]
        data = content[data_offsets[first] : data_offsets[end]]
        lengths = token_counts[first:end]
        ids = rank_to_id[stream_vbyte.decode(control, data, lengths)]
        ids = to_binary_array(ids, lengths_to_offsets(lengths))
        yield pa.record_batch(
            [doc_ids[first:end], starts[first:end], lengths, ids],
            ["doc_id", "start", "n_tokens", "ids"],
        )


def _write_file(uri: str, file_name: str, buffers: list) -> None:
    file_system, path = FileSystem.from_uri(uri)
    file_system.create_dir(path)
    with file_system.open_output_stream(f"{path}/{file_name}") as out:
        for buffer in buffers:
            out.write(buffer)


def _read_file(uri: str, file_name: str) -> np.ndarray:
    file_system, path = FileSystem.from_uri(uri)
    with file_system.open_input_file(f"{path}/{file_name}") as source:
        return np.frombuffer(source.read_buffer(), np.uint8)
