"""Queries that run each corpus operator on a full table in ``data_dir`` and summarize the output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from casemart.llm.corpus import assign_fold, recompute_n_chars
from casemart.llm.decontamination import flag_contaminated
from casemart.llm.exact_dedup import find_exact_duplicates
from casemart.llm.jaccard_join import near_duplicate_components
from casemart.llm.language_id import identify_languages, train_language_identifier
from casemart.llm.line_dedup import drop_repeated_lines
from casemart.llm.lm_scoring import score_texts, train_language_model
from casemart.llm.packing import pack_documents, explode_pieces
from casemart.llm.shingles import ShingleSimilarity
from casemart.llm.suffix_dedup import remove_duplicate_spans
from casemart.llm.token_files import read_token_files, write_token_files
from casemart.llm.tokenizing import load_tokenizer
from casemart.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    load_seed_labels,
    train_url_classifier,
)
from casemart.sources.tables import table_path
from casemart.workspace import new_temp_path

URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def _read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document using language models trained with one of ten folds held out."""
    docs = _read(spark, data_dir)
    is_held_out = assign_fold(10) == 0
    scores = score_texts(docs, train_language_model(docs.filter(~is_held_out)))
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


EXACT_DUPLICATES_SQL = r"""
WITH bodies AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS body
    FROM documents
)
SELECT doc_id, first(doc_id) OVER (PARTITION BY body ORDER BY chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY body) AS group_size, doc_id = keep_id AS kept,
       sha256(body) AS text_sha256
FROM bodies
"""


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(_read(spark, data_dir))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token files, read them back and summarize each document."""
    output_dir = new_temp_path(spark, "tokens")
    write_token_files(
        _read(spark, data_dir),
        output_dir,
        load_tokenizer("word_bpe_49k.json"),
        end_id=2,
    )
    stored = read_token_files(spark, output_dir)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its URL."""
    classifier = train_url_classifier(load_seed_labels(spark))
    return classify_urls(_read(spark, data_dir, "pages"), classifier, URL_RULES)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents with near-duplicates of earlier lines removed."""
    return recompute_n_chars(drop_repeated_lines(_read(spark, data_dir)))


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 2,048-token sequences and return one row per piece."""
    tokenizer = load_tokenizer("byte_bpe_50k.json")
    return explode_pieces(
        pack_documents(_read(spark, data_dir), tokenizer, end_id=1)
    ).drop("ids")


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document with the benchmark items that it overlaps."""
    return flag_contaminated(
        _read(spark, data_dir), _read(spark, data_dir, "benchmark")
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking those whose three-word shingles have Jaccard similarity >= 0.9."""
    return near_duplicate_components(_read(spark, data_dir), ShingleSimilarity(3, 0.9))


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in an earlier document and report per-document statistics."""
    return remove_duplicate_spans(_read(spark, data_dir), min_bytes=50).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(spans) AS long) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with one of four folds held out."""
    docs = _read(spark, data_dir)
    is_held_out = assign_fold(4) == 2
    predictions = identify_languages(
        docs, train_language_identifier(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )
