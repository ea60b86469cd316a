import pyarrow.parquet as pq
import pytest

from casemart.cli import main
from casemart.model import FEED_SCHEMA
from casemart.plans.incremental import FactStore
from casemart.queries.changes import FACT_UPSERT_SQL
from casemart.queries.reports import TOP_TEN_CRIMES_SQL
from casemart.sources.tables import table_path
from tests.comparing import assert_matches_sql
from tests.samples import SAMPLE_LINES, record, to_arrow, write_export


@pytest.fixture
def run(spark, odd_dir, tmp_path, capsys):
    """Provide a CLI runner that expands path placeholders and returns stdout without spaces."""
    # The last line is deliberately malformed. All lines are synthetic.
    write_export(tmp_path / "export" / "a.csv", [*SAMPLE_LINES, "7;cut off"])
    (tmp_path / "inbox").mkdir()
    feed_batch = to_arrow([record(1, 1, day=1, area_code=99)], FEED_SCHEMA)
    pq.write_table(feed_batch, tmp_path / "inbox" / "a.parquet")
    paths = {
        "EXPORT": str(tmp_path / "export"),
        "INBOX": str(tmp_path / "inbox"),
        "EXTRACT": table_path(odd_dir, "incidents"),
        "FEED": table_path(odd_dir, "incident_feed"),
        "DATA": odd_dir,
        "OUT": str(tmp_path / "out"),
    }

    def run_command(command: str) -> str:
        main([paths.get(arg, arg) for arg in command.split()])
        return capsys.readouterr().out.replace(" ", "")

    return run_command


@pytest.mark.parametrize(
    ("command", "printed", "written"),
    [
        ("etl --input EXPORT", "|Schema/fact_cases|7|", "Reports/top10_crimes"),
        ("infer --input EXPORT", "|case_id|1|int|7|", "Inferred/incidents"),
        ("refresh --input INBOX --extract EXTRACT", "|Name1|", "Live/fact_cases"),
        (
            "quarantine --input EXPORT",
            "|too_few_fields|NULL|1|",
            "Screened/lines/verdict=accepted",
        ),
        (
            "validate --input EXTRACT",
            "|no_day|",
            "Screened/incidents/verdict=quarantined",
        ),
        (
            "republish --input EXTRACT --release 2025-01",
            "",
            "releases/2025-01/fact_cases",
        ),
        ("stream-rows star-load --input EXPORT", "", "Schema/fact_cases"),
        ("stream-feed archive --input INBOX", "", "records/is_late=false"),
        ("stream-check --input INBOX --extract EXTRACT", "", "findings"),
    ],
)
def test_jobs_write_expected_outputs(run, tmp_path, command, printed, written):
    assert printed in run(f"{command} --output OUT")
    assert any((tmp_path / "out" / written).rglob("part-*"))


def test_check_prints_findings(run):
    assert "|rows|NULL|NULL|7|" in run("check --input EXPORT --types inferred")
    assert "|CaseID|true|1|7|7|7|int|" in run("check-columns --input EXPORT")


def test_compacts_appended_fact_table(run, tmp_path):
    run("append --input EXTRACT --output OUT")
    run("compact --input OUT --target-bytes 1000000")
    assert any((tmp_path / "out").rglob("target=1000000"))


def test_publishes_reports_from_loaded_star_schema(spark, run, odd_dir):
    run("load --input EXTRACT --output OUT")
    run("report --input OUT --output OUT")

    published = spark.table("global_temp.top10_crimes").toDF("crime_description", "n")
    expected_sql = f"""SELECT trim(crime_description) AS crime_description, n
FROM ({TOP_TEN_CRIMES_SQL})
ORDER BY row_number() OVER ()"""
    assert_matches_sql(published, expected_sql, odd_dir)
    assert "|case_per_area_premis|" in run("answer --input OUT")


def test_merge_is_idempotent(spark, run, odd_dir, tmp_path):
    command = "merge --input FEED --extract EXTRACT --output OUT"
    assert run(command) == run(command)

    fact_store = FactStore(spark, str(tmp_path / "out" / "Current" / "fact_cases"))
    assert_matches_sql(fact_store.read(), FACT_UPSERT_SQL, odd_dir)


def test_query_result_is_written_under_query_name(spark, run, odd_dir, tmp_path):
    run("query top_ten_crimes --input DATA --output OUT")

    actual = spark.read.parquet(str(tmp_path / "out" / "top_ten_crimes"))
    assert_matches_sql(actual, TOP_TEN_CRIMES_SQL, odd_dir)
