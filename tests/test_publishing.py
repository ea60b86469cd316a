from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from casemart.plans import publishing
from casemart.workspace import CHECKPOINT_DIR_KEY, stage
from tests.comparing import assert_rows_equal
from tests.samples import SAMPLE_LINES, create_incidents_df, write_export


def read_output_lines(directory: Path) -> list[str]:
    (file,) = directory.glob("*.csv")
    return file.read_text(encoding="utf-8").splitlines()


def list_parquet_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def test_star_etl_overwrites_existing_output_and_views(spark, tmp_path):
    output_dir = tmp_path / "out"
    publishing.run_star_etl(
        spark, write_export(tmp_path / "old.csv", SAMPLE_LINES * 2), str(output_dir)
    )
    (output_dir / "Reports/top10_crimes/part-99999-left-by-a-stop.csv").write_text(
        "stale,1\n"
    )

    export_path = write_export(tmp_path / "new.csv", SAMPLE_LINES)
    manifest_df = publishing.run_star_etl(spark, export_path, str(output_dir))

    counts = {row.folder: (row.row_count, row.n_total) for row in manifest_df.collect()}
    assert set(counts) == {
        str(table_dir.relative_to(output_dir)) for table_dir in output_dir.glob("*/*")
    }
    assert len(counts) == 13
    assert (counts["Schema/fact_cases"], counts["Reports/victim_sex_age"]) == (
        (6, None),
        (15, 24),
    )
    assert read_output_lines(output_dir / "Schema/dim_weapon") == [
        "WeaponCode,Weapon",
        ",",
        "400,KNIFE",
    ]
    assert read_output_lines(output_dir / "Schema/dim_date")[:3] == [
        "Date,DateKey,Year,Month,Day,DayOfWeek,MonthName,Quarter",
        ",,,,,,,",
        "2020-02-29,20200229,2020,2,29,Saturday,February,1",
    ]
    assert read_output_lines(output_dir / "Schema/fact_cases")[:2] == [
        "CaseID,DateKey,AreaCode,CrimeCode,VictimAge,VictimSex,VictimDescentCode,PremisCode,"
        "WeaponCode,CaseStatusCode,latitude,longitude",
        "1,20200229,1,110,9,F,A,101,,IC,34.05,-118.25",
    ]
    assert read_output_lines(output_dir / "Reports/top10_crimes") == [
        "Είδος_Εγκλήματος,Αριθμός_Περιστατικών",
        "THEFT,3",
        '"ASSAULT, SIMPLE",2',
        "FRAUD,1",
    ]
    assert {
        table_dir.name: read_output_lines(table_dir)[0]
        for table_dir in output_dir.glob("Reports/*")
    } == {
        "case_per_area_premis": "Area,Τύπος,Αριθμός_Περιστατικών",
        "top10_crimes": "Είδος_Εγκλήματος,Αριθμός_Περιστατικών",
        "cases_per_year": "Year,Month,Αριθμός_Περιστατικών",
        "crime_cases_status": "Είδος_Εγκλήματος,Κατάσταση_Περιστατικού,Αριθμός_Περιστατικών",
        "victim_sex_age": "Χώρα_Καταγωγής,Φύλο,Ηλικία,Αριθμός_Περιστατικών",
    }
    other_session = spark.newSession()
    for table_dir, (row_count, _) in counts.items():
        assert (
            other_session.table(f"global_temp.{Path(table_dir).name}").count()
            == row_count
        )
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        other_session.table("fact_cases")


def test_star_etl_leaves_no_staged_input(spark, tmp_path):
    stage(spark.range(1))
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    paths_before = set(checkpoint_dir.glob("*/*"))

    export_path = write_export(tmp_path / "a.csv", SAMPLE_LINES)
    manifest_df = publishing.run_star_etl(spark, export_path, str(tmp_path / "out"))

    assert set(checkpoint_dir.glob("*/*")) == paths_before
    assert not manifest_df.inputFiles()


def test_overwrite_month_partition_preserves_other_partitions(spark, tmp_path):
    def create_extract(*days):
        return create_incidents_df(spark, [{"date_occured": day} for day in days])

    original_df = create_extract("2022-01-05", "2022-02-05", "2022-03-05", None)
    publishing.write_fact_by_month(original_df, str(tmp_path))
    january_files = list_parquet_files(tmp_path / "year=2022/month=1")

    corrected_df = create_extract(
        "2022-01-09", "2022-02-06", "2022-02-07", None, "junk"
    )
    for year, month in [(2022, 2), (2022, 3), (None, None)]:
        publishing.overwrite_month_partition(corrected_df, str(tmp_path), year, month)

    assert list_parquet_files(tmp_path / "year=2022/month=1") == january_files
    assert_rows_equal(
        publishing.read_fact_by_month(spark, str(tmp_path)).select("month", "date_key"),
        [(1, 20220105), (2, 20220206), (2, 20220207), (None, None), (None, None)],
    )
