"""Exact deduplication using an extendible hash index on shared storage.

Texts are duplicates if they are identical after removing all ASCII whitespace. Each text is keyed
by its 64-bit hash. The leading bits of the key select a directory slot, which points to a bucket.
A bucket that would exceed its capacity is split on its next bit, doubling the directory first if
needed. Each bucket is a key range processed by a single task, which resolves hash collisions by
chaining and comparing bytes, so a collision never merges two different texts.

Duplicates are pre-aggregated on the map side. Regardless of a group's size, its task receives one
entry per input block, and the group's members are never collected in one place.
"""

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    length,
    monotonically_increasing_id,
    shiftright,
)

from casemart.llm.arrays import run_offsets
from casemart.llm.corpus import WHITESPACE, Batches, split_batches, select_id_and_text
from casemart.workspace import new_temp_path, stage

KeyFunction = Callable[[bytes], int]

_BLOCK_BYTES = 16 << 20
_ENTRY_OVERHEAD_BYTES = 128
_KEY_BITS = 63
_RECORD_SCHEMA = "key long, body binary, keep_id long, keep_chars long, group_size long"
_RECORD_COLUMNS = ["key", "body", "keep_id", "keep_chars", "group_size"]


class BucketDirectory:
    """Maps each ``depth``-bit key prefix to a bucket. A bucket's slots are always contiguous."""

    def __init__(self, slots: np.ndarray | None = None) -> None:
        self.slots = np.zeros(1, np.int32) if slots is None else slots

    @property
    def depth(self) -> int:
        return len(self.slots).bit_length() - 1

    @property
    def buckets(self) -> int:
        return int(self.slots[-1]) + 1

    def bucket_of(self, keys: np.ndarray) -> np.ndarray:
        return self.slots[keys >> (_KEY_BITS - self.depth)]

    def split_overfull(self, prefix_sizes: np.ndarray, capacity: int) -> None:
        """Split buckets over ``capacity`` bytes, limited by the granularity of ``prefix_sizes``."""
        while True:
            bounds = run_offsets(self.slots)
            oversized = (
                np.add.reduceat(
                    prefix_sizes, bounds[:-1] * (len(prefix_sizes) >> self.depth)
                )
                > capacity
            )
            widths = np.diff(bounds)
            if (widths[oversized] == 1).any() and len(self.slots) < len(prefix_sizes):
                self.slots = np.repeat(self.slots, 2)
                continue
            split_points = (bounds[:-1] + widths // 2)[oversized & (widths > 1)]
            if not len(split_points):
                return
            bucket_shifts = np.cumsum(
                np.bincount(split_points, minlength=len(self.slots)), dtype=np.int32
            )
            self.slots = self.slots + bucket_shifts


class TextIndex:
    """An on-disk index made up of ``directory`` and ``pages``, with one page file per bucket."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder

    def directory(self) -> BucketDirectory:
        slots = (
            self._spark.read.parquet(f"{self._folder}/directory")
            .toArrow()
            .sort_by("slot")
        )
        return BucketDirectory(slots["bucket"].to_numpy())

    def records(self) -> DataFrame:
        """Return one record per distinct text.

        The columns are ``key``, ``body``, ``keep_id``, ``keep_chars`` and ``group_size``.
        """
        return self.pages().filter("body IS NOT NULL").select(*_RECORD_COLUMNS)

    def pages(self) -> DataFrame:
        return self._spark.read.parquet(f"{self._folder}/pages")

    def write(self, entries: DataFrame, directory: BucketDirectory) -> None:
        """Merge and write entries by bucket. The directory is written last to commit the index."""

        def assign_buckets(batches: Batches) -> Batches:
            for batch in batches:
                buckets = directory.bucket_of(batch["key"].to_numpy())
                yield batch.append_column("bucket", pa.array(buckets))

        bucketed_df = entries.mapInArrow(
            assign_buckets, f"{_RECORD_SCHEMA}, entry long, bucket int"
        )
        partitioned_df = bucketed_df.repartitionById(
            directory.buckets, col("bucket")
        ).drop("bucket")
        pages = partitioned_df.sortWithinPartitions("key").mapInArrow(
            _merge_bucket, f"{_RECORD_SCHEMA}, entry long, text_sha256 string"
        )
        pages.write.parquet(f"{self._folder}/pages", compression="zstd")
        slots = pa.table(
            {"slot": np.arange(len(directory.slots)), "bucket": directory.slots}
        )
        self._spark.createDataFrame(slots).coalesce(1).write.parquet(
            f"{self._folder}/directory"
        )


def find_exact_duplicates(
    docs: DataFrame,
    index_folder: str | None = None,
    previous_index_folder: str | None = None,
    bucket_bytes: int = 32 << 20,
    key_function: KeyFunction = xxhash.xxh3_64_intdigest,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Each duplicate group keeps the text with the most code points, breaking ties by lowest
    ``doc_id``. The digest is computed with whitespace removed. The index is written to
    ``index_folder``, a new folder that defaults to a workspace path. If ``previous_index_folder``
    is given, its texts count as part of the corpus and are included in the new index.

    Null text is treated as empty and matches all blank texts. Texts are never truncated. Rows with
    a null ``doc_id`` are dropped. Duplicate rows are each counted and returned, so all rows with
    the retained ``doc_id`` are marked ``kept``. An empty corpus returns an empty result.
    """
    spark = docs.sparkSession
    preaggregated_df = select_id_and_text(docs).mapInArrow(
        lambda batches: _build_entries(batches, key_function),
        f"{_RECORD_SCHEMA}, members array<long>, bytes long",
    )
    entries = stage(
        preaggregated_df.withColumn("entry", monotonically_increasing_id()), "zstd"
    )

    all_entries = entries
    directory = BucketDirectory()
    if previous_index_folder:
        previous_index = TextIndex(spark, previous_index_folder)
        previous_records = previous_index.records().withColumn("bytes", length("body"))
        all_entries = entries.unionByName(previous_records, allowMissingColumns=True)
        directory = previous_index.directory()
    directory.split_overfull(
        _compute_prefix_sizes(all_entries, directory.depth, bucket_bytes), bucket_bytes
    )
    index = TextIndex(spark, index_folder or new_temp_path(spark, "text-index"))
    index.write(all_entries.select(*_RECORD_COLUMNS, "entry"), directory)

    entry_results = index.pages().select(
        "entry", "keep_id", "group_size", "text_sha256"
    )
    return (
        entries.select("entry", "members")
        .join(entry_results.hint("merge"), "entry")
        .withColumn("doc_id", explode("members"))
        .selectExpr(
            "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "text_sha256"
        )
    )


@dataclass(slots=True)
class _DuplicateGroup:
    """Duplicate texts. ``members`` holds document IDs for an input block, or entry IDs for a bucket."""

    body: bytes
    keep_id: int = 0
    keep_chars: int = -1
    size: int = 0
    members: list = field(default_factory=list)

    def add(self, member: int | None, doc_id: int, num_chars: int, size: int) -> None:
        if (num_chars, -doc_id) > (self.keep_chars, -self.keep_id):
            self.keep_id, self.keep_chars = doc_id, num_chars
        self.size += size
        self.members.append(member)


def _build_entries(batches: Batches, key_function: KeyFunction) -> Batches:
    """Deduplicate each input block, emitting one entry per distinct text."""
    whitespace_bytes = WHITESPACE.encode()

    def generate_rows() -> Iterator[tuple]:
        for block in split_batches(batches, _BLOCK_BYTES):
            groups: dict[bytes, _DuplicateGroup] = {}
            for doc_id, scalar in zip(block["doc_id"].to_pylist(), block["text"]):
                text = scalar.as_py()
                body = text.encode().translate(None, whitespace_bytes)
                groups.setdefault(body, _DuplicateGroup(body)).add(
                    doc_id, doc_id, len(text), 1
                )
            for body, group in groups.items():
                key = key_function(body) >> (64 - _KEY_BITS)
                yield key, body, group.keep_id, group.keep_chars, group.size, group.members, len(
                    body
                )

    return _to_record_batches(
        generate_rows(), members=pa.list_(pa.int64()), bytes=pa.int64()
    )


def _compute_prefix_sizes(
    entries: DataFrame, min_depth: int, capacity: int
) -> np.ndarray:
    """Return the total bytes per key prefix, using four to eight prefixes per required bucket."""
    size_expr = F.sum(col("bytes") + _ENTRY_OVERHEAD_BYTES).alias("bytes")
    total_bytes = entries.agg(size_expr).first()[0] or 0
    depth = max(min_depth, math.ceil(math.log2(max(total_bytes / capacity, 1))) + 2)
    prefix = shiftright("key", _KEY_BITS - depth).alias("prefix")
    prefix_totals = entries.groupBy(prefix).agg(size_expr).toArrow()
    prefix_sizes = np.zeros(1 << depth, np.int64)
    prefix_sizes[prefix_totals["prefix"].to_numpy()] = prefix_totals["bytes"].to_numpy()
    return prefix_sizes


def _merge_bucket(batches: Batches) -> Batches:
    """Merge duplicates in a bucket sorted by key, emitting each entry with its group's result.

    Only the first entry of each group stores the text.
    """
    entries = chain.from_iterable(
        zip(*(column.to_pylist() for column in block.columns))
        for block in split_batches(batches, 1 << 20, "body")
    )

    def generate_rows() -> Iterator[tuple]:
        for key, key_entries in groupby(entries, itemgetter(0)):
            collisions: list[_DuplicateGroup] = []
            for _, body, doc_id, num_chars, size, entry_id in key_entries:
                group = next(
                    (candidate for candidate in collisions if candidate.body == body),
                    None,
                )
                if group is None:
                    collisions.append(group := _DuplicateGroup(body))
                group.add(entry_id, doc_id, num_chars, size)
            for group in collisions:
                body, digest = group.body, hashlib.sha256(group.body).hexdigest()
                for entry_id in group.members:
                    yield key, body, group.keep_id, group.keep_chars, group.size, entry_id, digest
                    body = None

    return _to_record_batches(
        generate_rows(), entry=pa.int64(), text_sha256=pa.string()
    )


def _to_record_batches(rows: Iterator[tuple], **extra_fields: pa.DataType) -> Batches:
    """Convert index records with ``extra_fields`` to Arrow batches of about 1 MB."""
    field_types = (
        dict.fromkeys(_RECORD_COLUMNS, pa.int64())
        | {"body": pa.binary()}
        | extra_fields
    )
    struct_type = pa.struct(field_types)
    buffer = []
    buffer_bytes = 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += len(row[1] or b"") + _ENTRY_OVERHEAD_BYTES
        if buffer_bytes >= 1 << 20:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, struct_type))
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, struct_type))
