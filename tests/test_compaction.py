from casemart.plans.compaction import YearPartitionedFact
from casemart.queries.publishing import FACT_COMPACTION_ROWS_SQL, fact_compaction
from casemart.sources.tables import read_incidents
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_rows
from tests.measuring import write_plans
from tests.samples import create_incidents_df


def test_compaction_writes_one_file_per_year_and_preserves_rows(spark, odd_dir):
    result_df = fact_compaction(spark, odd_dir)

    assert_matches_sql(
        result_df.select(*result_df.columns[:5]), FACT_COMPACTION_ROWS_SQL, odd_dir
    )
    assert_rows_equal(
        result_df.selectExpr("max(files_before) > 1", "max(files_after)"), [(True, 1)]
    )


def test_compaction_is_atomic_and_idempotent(spark, small_dir, tmp_path):
    fact = YearPartitionedFact(spark, str(tmp_path))
    for _ in range(2):
        fact.append(read_incidents(spark, small_dir))
    rows_before = collect_rows(fact.read())
    files_before = fact.files()
    target_bytes = sum(files_before[2022].values()) // 3 + 1

    fact.compact(target_bytes)
    (tmp_path / "0000000002.full" / "_SUCCESS").unlink()
    assert fact.files() == files_before

    assert 2022 in fact.compact(target_bytes)
    assert (len(files_before[2022]), len(fact.files()[2022])) == (24, 3)
    assert_rows_equal(fact.read(), rows_before)
    assert (fact.compact(target_bytes), fact.table.last_version()) == ([], 2)


def write_two_year_fact(spark, path):
    months = [f"{year}-{month}" for year in (2021, 2022) for month in range(1, 13)]
    rows = [
        {"case_id": case_id, "date_occured": month}
        for case_id, month in enumerate(months * 10)
    ]
    fact = YearPartitionedFact(spark, str(path))
    fact.append(create_incidents_df(spark, rows))
    return fact


def test_compaction_uses_one_task_per_output_file_without_sort_or_shuffle(
    spark, tmp_path
):
    fact = write_two_year_fact(spark, tmp_path)
    rows_before = collect_rows(fact.read())
    conf_before = spark.conf.getAll

    with write_plans() as plans:
        fact.compact()

    assert len(plans) == 1 and "Sort" not in plans[0] and "Exchange" not in plans[0]
    assert len({file.partition("/part-")[2][:5] for file in fact.table.files()}) == 2
    assert spark.conf.getAll == conf_before
    assert_rows_equal(fact.read(), rows_before)


def test_compaction_respects_target_size_smaller_than_scan_partition(
    spark, set_conf, tmp_path
):
    set_conf("spark.sql.files.minPartitionNum", 1)
    fact = write_two_year_fact(spark, tmp_path)
    rows_before = collect_rows(fact.read())

    fact.compact(sum(fact.files()[2022].values()) // 3 + 1, years=[2022])

    assert {year: len(files) for year, files in fact.files().items()} == {
        2021: 12,
        2022: 3,
    }
    assert_rows_equal(fact.read(), rows_before)
