from casemart.llm.__main__ import main
from tests.llm.corpora import read_stored_rows


def test_cli_writes_output_table(spark, small_dir, tmp_path):
    main(
        [
            "url_filter",
            "--input",
            small_dir,
            "--output",
            str(tmp_path / "judged.parquet"),
        ]
    )
    assert len(read_stored_rows(str(tmp_path), "judged")) == len(
        read_stored_rows(small_dir, "pages")
    )
