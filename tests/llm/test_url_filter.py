"""Tests for URL filtering. All URLs are synthetic."""

import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from casemart.llm import queries
from casemart.llm.url_filter import (
    classify_urls,
    load_seed_labels,
    train_url_classifier,
)
from tests.llm.corpora import in_order, read_stored_rows, collect_sorted_tuples

URL_CASES = [
    (
        "http://WWW.Example.com/en/a?x#y",
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://awww.example.com/en/1",
        "awww.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    ("http://example.com/EN/1", "example.com", "/EN/1", "com/", "allow"),
    ("http://casino.example.com/en", "casino.example.com", "/en", "com/", "allow"),
    ("ftp://net/fr/#://x", "net", "/fr/", "net/fr/", "block"),
    ("x://É.net/es/a\nb", "É.net", "/es/a\nb", "net/es/", "block"),
    (
        "http://a.net/es/" + "x" * 500_000,
        "a.net",
        "/es/" + "x" * 500_000,
        "net/es/",
        "block",
    ),
    ("http://example.com", "example.com", "", None, None),
    ("http://example.com?to=/en/", "example.com", "", None, None),
    ("http://example.com:80/en/", "example.com:80", "/en/", None, None),
    ("http://planet/es/", "planet", "/es/", None, None),
    ("example.com/en/", "", "", None, None),
    ("://", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


@pytest.fixture(scope="module")
def classifier(spark):
    return train_url_classifier(load_seed_labels(spark))


def pages(spark, urls):
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return df.withColumns(
        dict.fromkeys(["host", "path", "match", "verdict"], lit("extra"))
    )


def test_longest_matching_rule_takes_precedence(spark, classifier):
    classified = classify_urls(
        pages(spark, [row[0] for row in URL_CASES]), classifier, queries.URL_RULES
    )
    for row, (_, host, path, rule, verdict) in zip(
        sorted(classified.collect()), URL_CASES, strict=True
    ):
        predicted = "block" if row.block_score > 0.5 else "allow"
        assert (row.host, row.path, row.rule, row.verdict) == (
            host,
            path,
            rule,
            verdict or predicted,
        )


def test_held_out_accuracy(spark):
    labelled = load_seed_labels(spark).withColumn("page_id", xxhash64("url"))
    is_held_out = pmod("page_id", lit(4)) == 0
    classified = classify_urls(
        labelled.filter(is_held_out),
        train_url_classifier(labelled.filter(~is_held_out)),
    )
    predictions = collect_sorted_tuples(classified, "page_id", "verdict")
    assert len(
        set(predictions) & set(collect_sorted_tuples(labelled, "page_id", "verdict"))
    ) >= 0.8 * len(predictions)


def test_classifier_uses_words_from_host_and_path(spark, classifier):
    urls = [
        "http://best-casino.test/",
        "http://a.test/casino-bonus-spins",
        "http://library.test/",
    ]
    classified = sorted(classify_urls(pages(spark, urls), classifier).collect())
    assert [row.verdict for row in classified] == ["block", "block", "allow"]


def test_empty_tables_duplicate_rows_and_null_ids(spark, classifier):
    invalid_rows = [
        (None, "block"),
        ("http://a.test/", None),
        ("http://a.test/", "maybe"),
    ]
    untrained = train_url_classifier(
        spark.createDataFrame(invalid_rows, "url string, verdict string")
    )
    duplicates = pages(spark, ["http://casino.test/"] * 2).withColumn(
        "page_id", lit(None).cast("long")
    )
    assert (
        collect_sorted_tuples(
            classify_urls(duplicates, untrained), "page_id", "verdict"
        )
        == [(None, "allow")] * 2
    )
    assert classify_urls(pages(spark, []), classifier).isEmpty()


def test_query_classifies_every_page(spark, medium_dir):
    classified = queries.url_filter(spark, medium_dir)
    assert collect_sorted_tuples(classified, "page_id") == in_order(
        row[:1] for row in read_stored_rows(medium_dir, "pages")
    )
    verdicts = [row.verdict for row in classified.filter("rule IS NULL").collect()]
    assert 0 < verdicts.count("block") < 0.2 * len(verdicts)
