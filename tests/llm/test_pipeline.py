import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import col, lit, repeat, when

import corpus_pipeline
from casemart.llm.corpus import SMALL_BATCH_CONF
from casemart.workspace import stage
from tests.llm.corpora import (
    create_corpus_df,
    in_order,
    generate_text,
    read_stored_rows,
    collect_sorted_tuples,
)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    benchmark_text = generate_text(1, 25)
    boilerplate = generate_text(2, 12)
    original = generate_text(3, 200)
    pq.write_table(
        pa.table({"item_id": [0], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )
    rows = [
        *[(1, None), (2, ""), (3, "404 !!")],
        *[
            (4, f"{boilerplate}\n{generate_text(4, 50)}"),
            (5, f"{generate_text(5, 50)}\n{boilerplate}"),
            (6, boilerplate),
        ],
        *[(7, original), (8, original.replace(". ", ".\n"))],
        (9, f"{generate_text(6, 40)} {benchmark_text} {generate_text(7, 40)}"),
        *[(10, generate_text(8, 20_000))] * 2,
        (None, generate_text(9, 30)),
    ]
    extra_columns = {
        "lang": when(col("doc_id") != 5, "xx"),
        "n_chars": lit(None).cast("long"),
    }
    docs = create_corpus_df(spark, rows).withColumns(extra_columns)
    remaining_ids, dtypes = [row[:1] for row in rows], docs.dtypes

    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, step), removed_ids in zip(filters, [{1, 2, 3}, {6}, {8}, {9}], strict=True):
        docs = stage(step(spark, docs, str(tmp_path)))
        remaining_ids = [row for row in remaining_ids if row[0] not in removed_ids]
        assert (docs.dtypes, collect_sorted_tuples(docs, "doc_id")) == (
            dtypes,
            in_order(remaining_ids),
        )
    assert collect_sorted_tuples(docs.filter("doc_id = 5"), "text", "n_chars") == [
        (generate_text(5, 50), len(generate_text(5, 50)))
    ]
    pieces = pack(spark, docs, str(tmp_path)).filter("start = 0")
    assert collect_sorted_tuples(pieces, "doc_id") == in_order(
        [(4,), (5,), (7,), (10,), (10,)]
    )


def test_small_batch_conf_applies_only_to_staged_job(spark):
    def measure_batch_sizes(batches):
        yield pa.record_batch({"n": [batch.nbytes for batch in batches]})

    texts = spark.range(100, numPartitions=1).select(repeat(lit("x"), 100_000))
    staged = stage(
        texts.mapInArrow(measure_batch_sizes, "n long"), settings=SMALL_BATCH_CONF
    )
    assert staged.sparkSession is spark
    assert (
        max(staged.collect()).n
        < 4 << 20
        < texts.mapInArrow(measure_batch_sizes, "n long").first().n
    )


def test_small_batch_conf_works_when_session_has_spark_context_settings(spark):
    session = spark.newSession()
    session._jsparkSession.sessionState().conf().setConfString(
        "spark.executor.memory", "3g"
    )
    assert stage(session.range(3), settings=SMALL_BATCH_CONF).count() == 3


def test_empty_corpus_produces_no_sequences(spark, small_dir, tmp_path):
    for name in ("documents.parquet", "benchmark.parquet"):
        pq.write_table(pq.read_table(f"{small_dir}/{name}")[:0], tmp_path / name)
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_run_packs_most_documents_without_duplicates_or_contamination(spark, small_dir):
    packed_ids = {
        row.doc_id
        for row in corpus_pipeline.run(spark, small_dir).select("doc_id").collect()
    }
    rows = read_stored_rows(small_dir)
    texts = [text for doc_id, text in rows if doc_id in packed_ids]
    assert 0.75 * len(rows) < len(texts) == len(set(texts))
    for _, benchmark_text in read_stored_rows(small_dir, "benchmark"):
        contaminated_ids = [doc_id for doc_id, text in rows if benchmark_text in text]
        assert min(contaminated_ids, default=None) not in packed_ids
