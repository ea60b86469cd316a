"""Language identification using error-correcting output codes.

Each language is assigned a codeword, and one binary classifier per bit is trained on character
n-grams. The predicted language is the one whose codeword has the lowest logistic loss against the
classifier margins, with each bit weighted by its accuracy for that language (loss-weighted
decoding; Escalera, Pujol and Radeva, 2010). This tolerates a few misclassified bits. A text that
falls between two codewords is flagged as ambiguous.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    col,
    desc,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from casemart.llm.arrays import slices
from casemart.llm.linear import LogisticModel, NgramHasher, SparseRows, fit_logistic
from casemart.operators.reshaping import get_unique_column_name

UNDETERMINED = "und"
_HASHER = NgramHasher(shortest=1, longest=4, bits=17)
_BLOCK_BYTES = 1 << 17
_MAX_EXHAUSTIVE_CLASSES = 6
_PREDICTION_SCHEMA = (
    "struct<lang_pred: string, score: double, ambiguous: boolean, rejected: boolean>"
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained model: languages, their -1/+1 codewords, bit weights and per-bit classifiers.

    A text is ambiguous unless the top language is at least ``least_odds`` times as likely as the
    second best.
    """

    languages: list[str]
    codewords: np.ndarray
    bit_weights: np.ndarray
    classifiers: LogisticModel
    least_odds: float = 1.5

    def predict(self, texts: pa.Array) -> pa.StructArray:
        texts = texts.fill_null("")
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        margins = np.zeros((len(texts), self.codewords.shape[1]))
        for start, end in slices(pc.binary_length(texts).to_numpy(), _BLOCK_BYTES):
            margins[start:end] = self.classifiers.margins(
                _extract_features(texts[start:end])
            )
        # Pad with two zero columns so the top two scores exist even with fewer than two languages.
        probabilities = np.pad(self.decode(margins), ((0, 0), (0, 2)))
        second_best, best = np.sort(probabilities, axis=1)[:, -2:].T
        labels = pa.array([*self.languages, UNDETERMINED])
        label_indices = np.where(
            has_letter, probabilities.argmax(axis=1), len(self.languages)
        )
        ambiguous = has_letter & (best < self.least_odds * second_best)
        return pa.StructArray.from_arrays(
            [
                labels.take(label_indices),
                best * has_letter,
                ambiguous,
                ambiguous | ~has_letter,
            ],
            ["lang_pred", "score", "ambiguous", "rejected"],
        )

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Compute each language's normalized likelihood from its weighted per-bit losses."""
        losses = sum(
            np.logaddexp(0, -sign * margins)
            @ (self.bit_weights * (self.codewords == sign)).T
            for sign in (-1, 1)
        )
        # Codewords differ in about half their bits, so twice the loss gap is one bit's log odds.
        likelihoods = np.exp(
            2 * (losses.min(axis=1, keepdims=True, initial=np.inf) - losses)
        )
        return likelihoods / likelihoods.sum(axis=1, keepdims=True)

    def column(self) -> Column:
        """Return the prediction column for ``text``. Model size is independent of corpus size."""

        @arrow_udf(_PREDICTION_SCHEMA)
        def predict_language(texts: pa.Array) -> pa.Array:
            return self.predict(texts)

        # Mark the UDF nondeterministic so the optimizer doesn't rerun it for each field accessed.
        return predict_language.asNondeterministic()(col("text").cast("string"))


def train_language_identifier(
    labeled_df: DataFrame, sample_rows: int = 4000, sample_chars: int = 400
) -> LanguageIdentifier:
    """Train a model on ``text`` and ``lang``, ignoring rows with a null language or no letters.

    Training uses at most ``sample_rows`` distinct texts, sampled by hash with an equal quota per
    language, and one passage of at most ``sample_chars`` characters from each. Passage lengths vary
    so that the model also handles short texts. The number of languages is capped at ``sample_rows``.
    """
    sample = _sample_passages(labeled_df, sample_rows, sample_chars)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    codewords = make_codewords(len(languages))
    features = _extract_features(sample["passage"].combine_chunks())
    targets = codewords[labels] > 0
    classifiers = fit_logistic(features, targets, _HASHER.bits)
    correct_counts = np.ones(codewords.shape)
    np.add.at(correct_counts, labels, (classifiers.margins(features) > 0) == targets)
    weights = correct_counts / correct_counts.sum(axis=1, keepdims=True)
    return LanguageIdentifier(languages.tolist(), codewords, weights, classifiers)


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` (0 to 1), ``ambiguous`` and ``rejected`` per row.

    Predictions use the full text and no other column. Null texts and texts without letters are
    labeled ``und`` with score 0 and rejected. Ambiguous texts are also rejected, but are labeled
    with the closest language, breaking ties by name. If the model has no languages, every text is
    ``und``, but only those without letters are rejected.

    Every row gets a result, including duplicates and rows with a null ``doc_id``. An empty corpus
    returns an empty result.
    """
    return docs.select("doc_id", identifier.column().alias("found")).select(
        "doc_id", "found.*"
    )


def drop_unidentified(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return the rows that :func:`identify_languages` doesn't reject, unchanged."""
    prediction_col = get_unique_column_name(docs, "found")
    predictions_df = docs.withColumn(prediction_col, identifier.column())
    return predictions_df.filter(~col(prediction_col)["rejected"]).drop(prediction_col)


def make_codewords(num_classes: int) -> np.ndarray:
    """Build one -1/+1 codeword per class.

    Uses an exhaustive code for a small number of classes, otherwise the best of several random codes.
    """
    if num_classes <= _MAX_EXHAUSTIVE_CLASSES:
        splits = np.arange(1, max(2 ** (num_classes - 1), 2))
        return 2 * (splits >> np.arange(num_classes)[:, None] & 1) - 1
    rng = np.random.default_rng(0)
    code_length = math.ceil(8 * math.log2(num_classes))
    balanced_code = np.tile(np.arange(num_classes)[:, None] % 2 * 2 - 1, code_length)
    candidates = (
        rng.permuted(balanced_code, axis=0) for _ in range(max(2000 // num_classes, 1))
    )
    return min(
        candidates, key=lambda code: np.triu(code @ code.T + code_length, 1).max()
    )


def _extract_features(texts: pa.Array) -> SparseRows:
    lowercased = pc.utf8_lower(texts.cast(pa.string()))
    return _HASHER.features([pc.binary_join_element_wise(" ", lowercased, " ", "")])


def _sample_passages(labeled_df: DataFrame, max_rows: int, max_chars: int) -> pa.Table:
    """Sample passages stratified by ``lang``, downsampling by hash before any row is shuffled."""
    valid_df = labeled_df.selectExpr(
        "CAST(lang AS string)", "CAST(text AS string)"
    ).filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    valid_df = valid_df.withColumn("draw", shiftrightunsigned(xxhash64("text"), 1))
    lang_counts = valid_df.groupBy("lang").agg(approx_count_distinct("draw").alias("n"))
    lang_counts = lang_counts.orderBy(desc("n"), "lang").limit(max_rows).toArrow()
    quota = max_rows // max(len(lang_counts), 1)
    length_sql = f"{max_chars} div shiftleft(1, CAST(draw % 5 AS int)) + 1"
    start_sql = f"1 + draw % greatest(length(text) - ({length_sql}) + 1, 1)"
    return (
        valid_df.join(
            broadcast(labeled_df.sparkSession.createDataFrame(lang_counts)), "lang"
        )
        .filter(col("draw") / 2.0**63 * col("n") < 1.5 * quota + 20)
        .selectExpr(
            "lang",
            "draw",
            f"substring(text, int({start_sql}), int({length_sql}) - 1) AS passage",
        )
        .distinct()
        .withColumn(
            "place", row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(col("place") <= quota)
        .toArrow()
        .sort_by([("draw", "ascending"), ("lang", "ascending")])
    )
