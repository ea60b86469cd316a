"""The incident data model: raw columns, dimensions, the fact table and their export headers."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The raw columns in file order: name, type and header in the export files.
_RAW_COLUMNS = (
    ("case_id", LongType(), "CaseID"),
    ("date_occured", StringType(), "DateOccured"),
    ("area_code", IntegerType(), "AreaCode"),
    ("area", StringType(), "Area"),
    ("crime_code", IntegerType(), "CrimeCode"),
    ("crime_description", StringType(), "CrimeDescription"),
    ("victim_age", IntegerType(), "VictimAge"),
    ("victim_sex", StringType(), "VictimSex"),
    ("victim_descent_code", StringType(), "VictimDescentCode"),
    ("victim_descent", StringType(), "VictimDescent"),
    ("premis_code", IntegerType(), "PremisCode"),
    ("premis_description", StringType(), "PremisDescription"),
    ("weapon_code", IntegerType(), "WeaponCode"),
    ("weapon", StringType(), "Weapon"),
    ("case_status_code", StringType(), "CaseStatusCode"),
    ("case_status_description", StringType(), "CaseStatusDescription"),
    ("latitude", DoubleType(), "latitude"),
    ("longitude", DoubleType(), "longitude"),
)

INCIDENT_SCHEMA = StructType(
    [StructField(name, dtype) for name, dtype, _ in _RAW_COLUMNS]
)
INCIDENT_COLUMNS = tuple(INCIDENT_SCHEMA.names)

LINE_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line_text", StringType()),
    ]
)

FEED_SCHEMA = StructType(
    [
        StructField("record_id", LongType()),
        StructField("changed_at", TimestampNTZType()),
        StructField("received_at", TimestampNTZType()),
        StructField("withdrawn", BooleanType()),
        *INCIDENT_SCHEMA.fields,
    ]
)

# Versions of a case are ordered by source change timestamp, then by record ID.
VERSION_ORDER = ("changed_at", "record_id")

# Ages above this are placeholders or data entry errors.
MAX_AGE = 120

FACT_TABLE = "fact_cases"
FACT_COLUMNS = (
    "case_id",
    "date_key",
    "area_code",
    "crime_code",
    "victim_age",
    "victim_sex",
    "victim_descent_code",
    "premis_code",
    "weapon_code",
    "case_status_code",
    "latitude",
    "longitude",
)

_DERIVED_FIELDS = [
    StructField(name, IntegerType()) for name in ("date_key", "year", "month")
]
_KNOWN_FIELDS = {field.name: field for field in (*FEED_SCHEMA, *_DERIVED_FIELDS)}


def build_schema(*columns: str, counts: Sequence[str] = ()) -> StructType:
    """Build a schema from the given model columns, followed by long columns for ``counts``."""
    fields = [_KNOWN_FIELDS[column] for column in columns]
    return StructType([*fields, *(StructField(name, LongType()) for name in counts)])


@dataclass(frozen=True)
class Dimension:
    """A dimension, defined by a code column and the label column that describes it."""

    name: str
    code: str
    label: str

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def columns(self) -> tuple[str, str]:
        return self.code, self.label

    @property
    def surrogate_key(self) -> str:
        return f"{self.name}_key"


AREA = Dimension("area", "area_code", "area")
CRIME = Dimension("crime", "crime_code", "crime_description")
PREMIS = Dimension("premis", "premis_code", "premis_description")
STATUS = Dimension("status", "case_status_code", "case_status_description")
WEAPON = Dimension("weapon", "weapon_code", "weapon")
DESCENT = Dimension("descent", "victim_descent_code", "victim_descent")

DIMENSIONS = (AREA, CRIME, PREMIS, STATUS, WEAPON, DESCENT)
CODE_COLUMNS = tuple(dimension.code for dimension in DIMENSIONS)
LABEL_COLUMNS = tuple(dimension.label for dimension in DIMENSIONS)

DATE_TABLE = "dim_date"
STAR_TABLES = (DATE_TABLE, *(dimension.table for dimension in DIMENSIONS), FACT_TABLE)

# The declared primary key of each star schema table. These keys are not enforced.
TABLE_KEYS = {
    DATE_TABLE: "date_key",
    **{dimension.table: dimension.code for dimension in DIMENSIONS},
    FACT_TABLE: "case_id",
}

EXPORT_HEADERS = {name: header for name, _, header in _RAW_COLUMNS}

# Column headers used when exporting the star schema tables as text files.
TABLE_HEADERS = {
    **EXPORT_HEADERS,
    "date": "Date",
    "date_key": "DateKey",
    "year": "Year",
    "month": "Month",
    "day": "Day",
    "day_of_week": "DayOfWeek",
    "month_name": "MonthName",
    "quarter": "Quarter",
}

# Display headers for the exported reports, localized for Greek readers.
REPORT_HEADERS = {
    "area": "Area",
    "premis_description": "Τύπος",
    "crime_description": "Είδος_Εγκλήματος",
    "year": "Year",
    "month": "Month",
    "case_status_description": "Κατάσταση_Περιστατικού",
    "victim_descent": "Χώρα_Καταγωγής",
    "victim_sex": "Φύλο",
    "victim_age": "Ηλικία",
    "n": "Αριθμός_Περιστατικών",
}
