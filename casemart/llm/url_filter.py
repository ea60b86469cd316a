"""URL filtering: classify pages by a matching rule, falling back to a trained classifier.

The classifier is a logistic regression on hashed character n-grams of the host and the path. It
is trained on a small table of labelled URLs; ``labelled_urls.csv`` next to this module is a seed
dataset of synthetic URLs, to be replaced with labels from your own crawl.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from importlib.resources import files

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.csv
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    regexp_extract,
    translate,
    when,
    xxhash64,
)

from casemart.llm.arrays import slices
from casemart.llm.linear import (
    LogisticModel,
    NgramHasher,
    SparseRows,
    fit_logistic,
    sigmoid,
)

ALLOW, BLOCK = "allow", "block"
_HASHER = NgramHasher(shortest=3, longest=5, bits=18)
_BLOCK_BYTES = 1 << 18
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and all its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def load_seed_labels(spark: SparkSession) -> DataFrame:
    """Load the bundled seed dataset, with columns ``url`` and ``verdict``."""
    with files(__package__).joinpath("labelled_urls.csv").open("rb") as csv_file:
        return spark.createDataFrame(pyarrow.csv.read_csv(csv_file))


def train_url_classifier(
    labelled_df: DataFrame, sample_rows: int = 50_000
) -> LogisticModel:
    """Train on ``url`` and ``verdict``, using at most ``sample_rows`` hash-sampled distinct rows.

    Rows with a null URL or a verdict other than allow or block are ignored. A classifier trained
    on no rows allows everything.

    On a small training set, n-grams common to all URLs would dominate the discriminative ones, so
    each n-gram is scaled by its absolute log-count ratio during the fit (Wang and Manning, 2012).
    """
    train_df = labelled_df.filter(
        col("url").isNotNull() & col("verdict").isin(ALLOW, BLOCK)
    )
    train_df = train_df.select(*_extract_host_and_path(), "verdict").distinct()
    sample = train_df.orderBy(xxhash64(*train_df.columns)).limit(sample_rows).toArrow()
    features = _extract_features(
        sample["host"].combine_chunks(), sample["path"].combine_chunks()
    )
    is_blocked = sample["verdict"].to_numpy() == BLOCK
    blocked_mask = np.repeat(is_blocked, np.diff(features.offsets))
    blocked_counts, allowed_counts = (
        np.bincount(features.columns[mask], minlength=1 << _HASHER.bits)
        for mask in (blocked_mask, ~blocked_mask)
    )
    scale = np.abs(
        np.log((blocked_counts + 1) / (allowed_counts + 1), dtype=np.float32)
    )
    scaled_features = replace(
        features, values=features.values * scale[features.columns]
    )
    model = fit_logistic(scaled_features, is_blocked[:, None], _HASHER.bits)
    return replace(model, weights=model.weights * scale[:, None])


def classify_urls(
    pages_df: DataFrame,
    classifier: LogisticModel,
    rules: Sequence[UrlRule] = (),
    block_threshold: float = 0.5,
) -> DataFrame:
    """Classify each row of ``page_id`` and ``url``, returning its ``host``, ``path``, ``rule``,
    ``verdict`` and ``block_score`` (the classifier's probability).

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lowercased, and the path
    from there to ``?`` or ``#``. The longest matching rule applies; ties go to the first.
    A URL that is null or lacks ``://`` has an empty host and path, which are scored as usual. URLs
    are never truncated. The output has one row per input row, including duplicates and rows with a
    null ``page_id``; empty input gives empty output. Other columns are never read.
    """

    @arrow_udf("double")
    def predict_block_score(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        scores = []
        row_bytes = (
            pc.binary_length(hosts).to_numpy() + pc.binary_length(paths).to_numpy()
        )
        for start, end in slices(row_bytes, _BLOCK_BYTES):
            margins = classifier.margins(
                _extract_features(hosts[start:end], paths[start:end])
            )
            scores += sigmoid(margins[:, 0]).tolist()
        return pa.array(scores, pa.float64())

    rule_matches = (
        when(rule.fits(col("host"), col("path")), lit([rule.name, rule.verdict]))
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    longest_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    prediction = when(col("block_score") > block_threshold, BLOCK).otherwise(ALLOW)
    return (
        pages_df.select("page_id", *_extract_host_and_path())
        .withColumns(
            {"match": longest_match, "block_score": predict_block_score("host", "path")}
        )
        .withColumns(
            {"rule": col("match")[0], "verdict": coalesce(col("match")[1], prediction)}
        )
        .select("page_id", "host", "path", "rule", "verdict", "block_score")
    )


def _extract_host_and_path() -> tuple[Column, Column]:
    url = coalesce(col("url").cast("string"), lit(""))
    host = translate(
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 1),
        _ASCII_UPPERCASE,
        _ASCII_UPPERCASE.lower(),
    )
    return host.alias("host"), regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias(
        "path"
    )


def _extract_features(hosts: pa.Array, paths: pa.Array) -> SparseRows:
    """Extract hashed n-grams from the host, the path and their concatenation.

    The concatenation lets a token learned in one part generalize to the other. Each run of
    punctuation is normalized to a single separator and each number to a single digit.
    """

    def normalize_text(strings: pa.Array) -> pa.Array:
        padded = pc.binary_join_element_wise(
            " ", pc.utf8_lower(strings.cast(pa.string())), " ", ""
        )
        cleaned = pc.replace_substring_regex(padded, r"[^\p{L}0-9]+", " ")
        return pc.replace_substring_regex(cleaned, "[0-9]+", "0")

    hosts = normalize_text(hosts)
    paths = normalize_text(paths)
    return _HASHER.features(
        [hosts, paths, pc.binary_join_element_wise(hosts, paths, "")]
    )
