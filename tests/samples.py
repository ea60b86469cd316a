"""Test data and builders. All data is synthetic, including the corrupted lines."""

import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casemart.model import (
    DIMENSIONS,
    FEED_SCHEMA,
    INCIDENT_COLUMNS,
    INCIDENT_SCHEMA,
    LINE_SCHEMA,
)
from casemart.sources.tables import SCHEMAS, table_path

HEADER = (
    "CaseID;DateOccured;AreaCode;Area;CrimeCode;CrimeDescription;VictimAge;VictimSex;"
    "VictimDescentCode;VictimDescent;PremisCode;PremisDescription;WeaponCode;Weapon;"
    "CaseStatusCode;CaseStatusDescription;latitude;longitude"
)

SAMPLE_LINES = [
    "1;2020-02-29;01;North;110;THEFT;9;F;A;Group A;101;STREET;;;IC;Open;34.05;-118.25",
    "2;2020-02-29;01;North;110;THEFT;10;F;A;Group A;101;STREET;400;KNIFE;IC;Open;34.06;-118.26",
    '3;2020-12-31;01;North;111;THEFT;10;M;A;Group A;102;"SHOP; RETAIL";;;AA;Closed;34.07;-118.27',
    '4;2021-01-01;02;South;220;"ASSAULT, SIMPLE";;;B;Group B;;;400;KNIFE;AA;Closed;0.0;0.0',
    '5;2021-01-01;02;South;220;"ASSAULT, SIMPLE";35;M;;;101;STREET;;;IC;Open;34.10;-118.30',
    "6;;02;South;330;FRAUD;0;X;B;Group B;101;STREET;;;;Unknown;34.11;-118.31",
]

EDGE_CASE_DATES = [
    *(
        None,
        "",
        "  ",
        "unknown",
        "2021-02-29",
        "0000-01-01",
        "+2022-03-09",
        "12022-03-09",
    ),
    *(
        "2022",
        "2022-3",
        " 2022-3-9\t",
        "2022-03-09T23:59:59-11:00",
        "2022-03 10:00",
        "2024-02-29",
    ),
    *(
        "03/09/2022 01:15:00 PM",
        "03/09/2022 13:15:00 PM",
        "2019-12-31 late",
        "2025-01-01",
    ),
]
EDGE_CASE_LABELS = [
    *(
        None,
        "",
        " ",
        "NA",
        "TOTAL",
        "Name 1",
        "name 1",
        " Name 1",
        "Name",
        "long " * 500,
    ),
    *(
        "a;b",
        "a,b",
        'say "so"',
        "back\\slash",
        "café",
        "cafe\u0301",
        "～",
        "\U0001f600",
    ),
]
EDGE_CASE_COORDINATES = [
    *((None, 1.0), (1.0, None), (0.0, 0.0), (-0.0, 0.0), (0.0, 5.0), (-0.0, 5.0)),
    *((-0.0005, -0.0005), (90.0, 180.0), (-90.0, -180.0), (90.1, 0.0), (-141.4, 38.9)),
    *((float("nan"), 1.0), (1.0, float("inf")), (float("-inf"), float("nan"))),
]
EDGE_CASE_FIELDS = [
    *("NA", "about 30", "007", "+5", "-0", " 5", "5 "),
    *("101.0", "101.00", "101.5", "34,05", "1,2,3"),
    *(
        "2147483648",
        "2147483648.0",
        "9223372036854775808",
        "1e3",
        ".5",
        "5.",
        "NaN",
        "1d",
        "٣",
    ),
]


def to_arrow(rows: Sequence[dict], schema: StructType) -> pa.Table:
    """Convert row dictionaries to an Arrow table, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_incidents_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow(rows, INCIDENT_SCHEMA), INCIDENT_SCHEMA)


def create_feed_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow(rows, FEED_SCHEMA), FEED_SCHEMA)


def create_lines_df(spark: SparkSession, texts: Sequence[str]) -> DataFrame:
    return spark.createDataFrame(
        to_arrow(build_archive_rows(texts), LINE_SCHEMA), LINE_SCHEMA
    )


def record(record_id: int, case_id: int | None, day: int, **values: object) -> dict:
    """Build a feed record changed and received on the given day of January 2025."""
    timestamp = datetime(2025, 1, day)
    timestamps = {"changed_at": timestamp, "received_at": timestamp}
    return {"record_id": record_id, "case_id": case_id, **timestamps, **values}


def build_archive_rows(texts: Sequence[str], lines_per_file: int = 1000) -> list[dict]:
    return [
        {
            "line_id": line_id,
            "file_name": f"export_{line_id // lines_per_file}.csv",
            "line_no": line_id % lines_per_file + 1,
            "line_text": text,
        }
        for line_id, text in enumerate(texts)
    ]


def write_export(path: Path, lines: Sequence[str], header: str = HEADER) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([header, *lines]) + "\n", encoding="utf-8")
    return str(path)


def write_data_folder(data_dir: Path, **tables: Sequence[dict]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow(tables.get(name, ()), schema), table_path(str(data_dir), name)
        )
    return str(data_dir)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate the three tables with nulls, duplicates, ties, extreme values and key skew.

    Hot keys account for about a third of the rows.
    """
    rng = random.Random(seed)
    incidents = [_generate_incident(rng) for _ in range(900)]
    incidents += [{}, {}, *incidents[:30], *[incidents[40]] * 40]
    incidents += [
        {**row, "case_id": 9000 + index} for index, row in enumerate(incidents[50:70])
    ]
    feed = [_record(rng, record_id) for record_id in range(400)]
    feed += rng.choices(feed, k=60)
    rng.shuffle(feed)
    lines = [
        HEADER,
        "",
        "   ",
        ";" * 17,
        *(_generate_line(rng) for _ in range(400)),
        HEADER,
    ]
    lines = [HEADER.removesuffix(";longitude"), *lines, *SAMPLE_LINES, *SAMPLE_LINES]
    lines += [SAMPLE_LINES[0].replace("North", "No\rrth"), SAMPLE_LINES[0] + "\r"]
    return {
        "incidents": incidents,
        "incident_feed": feed,
        "incident_lines": build_archive_rows(lines, 6),
    }


def _generate_incident(rng: random.Random) -> dict:
    def sample_value(typical: object, edge_cases: Sequence) -> object:
        return rng.choice(edge_cases) if rng.random() < 0.12 else typical

    day = rng.choice([date(2022, 12, 20), date(2023, 12, 20)]) + timedelta(
        rng.randrange(25)
    )
    point = (
        38.9 + rng.randrange(120) / 10_000,
        -141.4 - rng.randrange(15) ** 2 / 10_000,
    )
    case_id = rng.choice([1, *rng.sample(range(2, 900), 2)])
    row = {
        "case_id": sample_value(case_id, [None, -1, 2**63 - 1]),
        "date_occured": sample_value(day.isoformat(), EDGE_CASE_DATES),
        "victim_age": sample_value(
            rng.randrange(8, 13), [None, 0, -3, 120, 121, 2**31 - 1]
        ),
        "victim_sex": sample_value(rng.choice("FM"), [None, "", "f", "TOTAL"]),
        **dict(
            zip(("latitude", "longitude"), sample_value(point, EDGE_CASE_COORDINATES))
        ),
    }
    for dimension in DIMENSIONS:
        code = rng.choice([1, rng.randrange(1, 4), rng.randrange(1, 14)])
        if INCIDENT_SCHEMA[dimension.code].dataType.simpleString() == "string":
            row[dimension.code] = sample_value(f"C{code}", [None, "", "c1", "-", "É"])
        else:
            row[dimension.code] = sample_value(code, [None, 0, -(2**31), 2**31 - 1])
        # Only rare codes get edge-case labels, to limit join fan-out across the six dimensions.
        is_edge_case = code >= 10 and rng.random() < 0.2
        label = (
            rng.choice(EDGE_CASE_LABELS)
            if is_edge_case
            else f"Name {row[dimension.code]}"
        )
        row[dimension.label] = label
    return row


def _record(rng: random.Random, record_id: int) -> dict:
    elapsed = timedelta(days=rng.randrange(100), hours=rng.randrange(3))
    changed_at = datetime(2025, 1, 1) + elapsed
    delay = rng.choice([0, 0.5, -0.5, 60, 86_400, 86_400.9, 86_401, 40 * 86_400])
    withdrawn = rng.choice([False] * 6 + [True, None])
    row = _generate_incident(rng)
    if rng.random() < 0.05:
        row["crime_code"] = rng.choice([77, 78])
    values = {"case_id": row["case_id"]} if withdrawn and rng.random() < 0.7 else row
    timestamps = {
        "changed_at": changed_at,
        "received_at": changed_at + timedelta(seconds=delay),
    }
    return {"record_id": record_id, "withdrawn": withdrawn, **timestamps, **values}


def _generate_line(rng: random.Random) -> str:
    def generate_field(value: object) -> str:
        text = "" if value is None else str(value)
        text = rng.choice(EDGE_CASE_FIELDS) if rng.random() < 0.03 else text
        if ";" in text or '"' in text or rng.random() < 0.05:
            return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'
        return text

    row = _generate_incident(rng)
    fields = [generate_field(row[column]) for column in INCIDENT_COLUMNS] + [
        '"a remark; at the end"'
    ]
    return ";".join(fields[: rng.choice([18] * 15 + [1, 9, 17, 19])])
