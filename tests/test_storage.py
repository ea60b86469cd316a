"""Tests for CSV output, workspace staging and versioned tables. Malformed strings are synthetic."""

import shutil
from itertools import product
from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType

from casemart.operators.reshaping import create_literal_df
from casemart.plans.publishing import get_table_folder, publish_tables
from casemart.sources.sinks import append_parquet, read_csv, write_csv
from casemart.sources.versioned import VersionedTable
from casemart.workspace import CHECKPOINT_DIR_KEY, get_shared_root, stage
from tests.comparing import assert_rows_equal


def test_csv_round_trip_preserves_text_except_surrounding_whitespace(spark, tmp_path):
    alphabet = ["a", ",", '"', "\\", "\n", "\r", " ", "#", "é"]
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product(alphabet, repeat=length)
    ]
    texts += [f"a{text}b" for text in texts] + [
        "a\x00b",
        "a\x85b",
        "a b",
        "\ufeffa",
        "NA",
        "null",
    ]
    rows = [(text, index, text) for index, text in enumerate(texts)]
    df = create_literal_df(spark, rows, "first string, number int, last string")

    write_csv(df, str(tmp_path))

    trimmed = [text.strip(" \n\r") or None for text in texts]
    expected = [(text, index, text) for index, text in enumerate(trimmed)]
    assert_rows_equal(read_csv(spark, str(tmp_path), df.schema), expected)


def test_csv_round_trip_preserves_numbers_and_null_rows(spark, tmp_path):
    values = [None, None, float("nan"), float("inf"), float("-inf"), 5e-324, 0.1 + 0.2]
    rows = [(None, value) for value in values] + [(2**63 - 1, 1e300)]
    df = create_literal_df(spark, rows, "whole long, fraction double")

    write_csv(df, str(tmp_path))

    actual = read_csv(spark, str(tmp_path), df.schema).collect()
    assert sorted(repr(tuple(row)) for row in actual) == sorted(map(repr, rows))


def test_single_file_write_overwrites_output_and_preserves_order(spark, tmp_path):
    write_csv(spark.range(100, numPartitions=4), str(tmp_path))
    write_csv(
        spark.range(3, 0, -1, numPartitions=3).orderBy("id"),
        str(tmp_path),
        single_file=True,
    )

    assert [path.read_text() for path in tmp_path.glob("*.csv")] == ["id\n1\n2\n3\n"]


def test_large_partition_is_split_into_files_for_parallel_reads(spark, tmp_path):
    write_csv(spark.range(450_000, numPartitions=1), str(tmp_path))

    file_lines = [path.read_text().splitlines() for path in tmp_path.glob("*.csv")]
    assert sorted(len(lines) - 1 for lines in file_lines) == [50_000, 200_000, 200_000]
    assert {lines[0] for lines in file_lines} == {"id"}
    actual_df = read_csv(spark, str(tmp_path), "id long")
    assert_rows_equal(
        actual_df.selectExpr("count(*)", "count(DISTINCT id)"), [(450_000, 450_000)]
    )


def test_large_report_is_published_as_single_file(spark, tmp_path):
    publish_tables({"cases_per_year": spark.range(250_000)}, str(tmp_path))

    assert len(list(tmp_path.glob(f"{get_table_folder('cases_per_year')}/*.csv"))) == 1


def test_fields_are_quoted_only_where_needed(spark, tmp_path):
    schema = "a string, b string, c string, d string, e string"
    df = create_literal_df(spark, [(" pad ", "", None, 'q"q', "x,y")], schema)

    write_csv(df, str(tmp_path), single_file=True)

    assert (
        next(tmp_path.glob("*.csv")).read_text() == 'a,b,c,d,e\npad,"",,"q\\"q","x,y"\n'
    )


def test_append_ignores_uncommitted_files_from_killed_job(spark, tmp_path):
    append_parquet(spark.range(0, 2, numPartitions=1), str(tmp_path))
    stale_task_dir = tmp_path / "_temporary" / "0" / "task_202501010000_0001_m_000000"
    stale_task_dir.mkdir(parents=True)
    shutil.copy(
        next(tmp_path.glob("*.parquet")), stale_task_dir / "part-00000-left.parquet"
    )

    append_parquet(spark.range(2, 4), str(tmp_path))

    assert_rows_equal(spark.read.parquet(str(tmp_path)), [(0,), (1,), (2,), (3,)])


def test_stage_writes_to_session_checkpoint_dir(spark):
    staged_df = stage(spark.range(3))

    assert staged_df.count() == 3
    assert all(
        spark.conf.get(CHECKPOINT_DIR_KEY) in file for file in staged_df.inputFiles()
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    conf = {CHECKPOINT_DIR_KEY: "hdfs:///shared/"}

    assert (
        get_shared_root(SimpleNamespace(sparkContext=context, conf=conf))
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))


class TestVersionedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        schema = StructType.fromDDL("key int, value string")
        return VersionedTable(spark, str(tmp_path), schema, ("key",), max_changes=2)

    @pytest.fixture
    def rows(self, spark):
        return lambda *values: create_literal_df(spark, values, "key int, value string")

    def test_new_table_is_empty(self, table):
        assert (table.last_version(), table.read().count()) == (-1, 0)

    def test_upsert_replaces_all_rows_with_matching_keys(self, table, rows):
        table.replace(rows((1, "a"), (1, "a"), (2, "b"), (2, "b"), (None, "c")), 0)
        table.upsert(rows((1, "d"), (3, "e")), 1)
        table.upsert(rows((3, "f"), (None, "g")), 2)

        assert_rows_equal(
            table.read(), [(1, "d"), (2, "b"), (2, "b"), (3, "f"), (None, "g")]
        )
        assert_rows_equal(
            table.read(1), [(1, "d"), (2, "b"), (2, "b"), (3, "e"), (None, "c")]
        )

    def test_uncommitted_upsert_is_ignored_and_can_be_retried(
        self, table, rows, tmp_path
    ):
        table.replace(rows((1, "a")), 0)
        table.upsert(rows((1, "half written")), 1)
        next(tmp_path.glob("*.changes/_SUCCESS")).unlink()
        assert_rows_equal(table.read(), [(1, "a")])

        table.upsert(rows((2, "b")), table.last_version() + 1)
        assert_rows_equal(table.read(), [(1, "a"), (2, "b")])

    def test_superseded_dirs_can_be_deleted_after_compaction(self, table, rows):
        for version in range(6):
            table.upsert(rows((0, f"v{version}"), (version + 1, "new")), version)

        superseded_dirs = table.superseded_folders()
        for directory in superseded_dirs:
            shutil.rmtree(directory)

        assert len(superseded_dirs) == 5
        assert_rows_equal(
            table.read(), [(0, "v5"), *((key, "new") for key in range(1, 7))]
        )
        assert_rows_equal(
            table.read(4), [(0, "v4"), *((key, "new") for key in range(1, 6))]
        )
