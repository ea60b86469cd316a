import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from casemart.llm import queries
from casemart.llm.language_id import (
    LanguageIdentifier,
    drop_unidentified,
    identify_languages,
    make_codewords,
    train_language_identifier,
)
from tests.llm.corpora import create_corpus_df, in_order, collect_sorted_tuples

# Syllables for eight synthetic test languages.
SYLLABLES = {
    "aa": "ka ki ko na",
    "bb": "sch ung ei ach",
    "cc": "eau é oi aux",
    "dd": "ción ña os ez",
    "ee": "th ing wh ly",
    "ff": "ст ов ни жа",
    "gg": "の に 語 は",
    "hh": "ak ik ok an",
}


def generate_language_text(lang, seed, n_words):
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def labelled(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string").selectExpr(
        "*", "'x' AS draw"
    )


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (lang, generate_language_text(lang, n, 60))
        for lang in SYLLABLES
        for n in range(40)
    ]
    invalid_rows = [(None, "no label"), ("zz", None), ("zz", "123")]
    return train_language_identifier(
        labelled(spark, [*rows, *rows[:1] * 200, *invalid_rows]), 240
    )


@pytest.mark.parametrize("count", [4, 6, 8, 40])
def test_decoding_corrects_bit_errors(count):
    codewords = make_codewords(count)
    n_bits = codewords.shape[1]
    decoder = LanguageIdentifier(
        [], codewords, np.full(codewords.shape, 1 / n_bits), None
    )
    bit_flips = np.where(np.arange(n_bits) < max(n_bits // 8, 1), -1, 1)
    margins = (
        3.0
        * codewords
        * np.random.default_rng(0).permuted(np.tile(bit_flips, (count, 1)), axis=1)
    )
    assert decoder.decode(margins).argmax(axis=1).tolist() == list(range(count))


def test_classifies_unseen_texts_in_all_languages(identifier):
    assert identifier.languages == list(SYLLABLES)
    languages = list(SYLLABLES) * 20
    texts = pa.array(
        [
            generate_language_text(lang, 1000 + n, 12).upper()
            for n, lang in enumerate(languages)
        ]
    )
    assert identifier.predict(texts).field("lang_pred").to_pylist() == languages


def test_only_mixed_language_texts_are_ambiguous(identifier):
    mixed_texts = pa.array(
        [
            f"{generate_language_text('aa', 1, n)} {generate_language_text('ff', 2, 200 - n)}"
            for n in range(201)
        ]
    )
    ambiguous = np.flatnonzero(
        identifier.predict(mixed_texts).field("ambiguous").to_pylist()
    )
    assert len(ambiguous) and 50 < ambiguous.min() and ambiguous.max() < 150


def test_edge_case_rows(spark, identifier):
    mixed_text = f"{generate_language_text('bb', 1, 2000)} {generate_language_text('cc', 1, 100_000)}"
    valid_rows = [
        (1, mixed_text, "cc"),
        *[(2, "kaki nako", "aa")] * 2,
        (None, "thing whly", "ee"),
    ]
    non_alpha_rows = [
        (n, text, "und")
        for n, text in enumerate([None, "", " \n", "12 + ½ 😀"], start=5)
    ]
    docs = create_corpus_df(spark, [*valid_rows, *non_alpha_rows])

    predictions = identify_languages(docs, identifier).collect()
    assert in_order(row[:2] for row in predictions) == in_order(
        row[::2] for row in valid_rows + non_alpha_rows
    )
    assert all(
        row.score == 0 if row.rejected else 0.5 < row.score <= 1 for row in predictions
    )
    identified_df = drop_unidentified(docs, identifier)
    assert identified_df.columns == docs.columns
    assert collect_sorted_tuples(identified_df, "doc_id", "text") == in_order(
        row[:2] for row in valid_rows
    )
    assert identify_languages(create_corpus_df(spark, []), identifier).isEmpty()


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0)), ([("aa", "kaki")], ("aa", 1))]
)
def test_fewer_than_two_languages(spark, rows, expected):
    [prediction] = (
        train_language_identifier(labelled(spark, rows))
        .predict(pa.array(["x"]))
        .to_pylist()
    )
    assert tuple(prediction.values()) == (*expected, False, False)


def test_query_is_accurate_on_held_out_documents(spark, medium_dir):
    labels = dict(
        collect_sorted_tuples(
            spark.read.parquet(f"{medium_dir}/documents.parquet"), "doc_id", "lang"
        )
    )
    predictions = queries.language_id(spark, medium_dir).collect()
    assert len(predictions) == len(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    eval_rows = [row for row in predictions if row.held_out and row.lang_pred != "und"]
    assert (
        sum(row.lang_pred == labels[row.doc_id] for row in eval_rows)
        >= 0.98 * len(eval_rows)
        > 200
    )
