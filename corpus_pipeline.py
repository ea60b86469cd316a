"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the data directory. All stages but the last preserve the input columns. The first
stage drops documents whose text is null or has no letters, and the last drops rows with a null
``doc_id``. Duplicate rows are kept or dropped together, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from casemart.llm.corpus import recompute_n_chars
from casemart.llm.decontamination import drop_contaminated
from casemart.llm.jaccard_join import drop_near_duplicates
from casemart.llm.language_id import drop_unidentified, train_language_identifier
from casemart.llm.line_dedup import drop_repeated_lines
from casemart.llm.packing import pack_documents, explode_pieces
from casemart.llm.tokenizing import load_tokenizer
from casemart.sources.tables import table_path
from casemart.workspace import stage


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on ``lang`` and drop documents with no letters or no clear language."""
    return drop_unidentified(docs, train_language_identifier(docs))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first line of each near-duplicate group and drop documents left with no lines."""
    return recompute_n_chars(drop_repeated_lines(docs))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (five-word shingles, Jaccard >= 0.8)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack 2,048-token sequences. Return each document piece with its position and token ids."""
    return explode_pieces(
        pack_documents(docs, load_tokenizer("byte_bpe_50k.json"), end_id=1)
    )


STAGES = [
    ("language_id", keep_identified),
    ("line_dedup", dedup_lines),
    ("jaccard_join", dedup_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
