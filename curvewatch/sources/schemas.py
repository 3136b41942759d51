"""Schema definitions for the raw datasets."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Place categories in the mobility report, and the suffix of their raw column names.
CATEGORIES = (
    "retail_and_recreation",
    "grocery_and_pharmacy",
    "parks",
    "transit_stations",
    "workplaces",
    "residential",
)
CATEGORY_SUFFIX = "_percent_change_from_baseline"


@dataclass(frozen=True)
class Dataset:
    """A raw input dataset: its storage name, declared schema and ``required`` (non-null) columns.

    Individual files of a ``sparse`` dataset may omit any column that is not ``essential``, in which case it is
    read as null. An ``optional`` column may be missing from the entire dataset.
    """

    name: str
    schema: StructType
    required: tuple[str, ...] = ()
    sparse: bool = False
    essential: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_CASE_COLUMNS = {
    "location": StringType(),
    "continent": StringType(),
    "date": DateType(),
    "new_cases": DoubleType(),
    "total_cases": LongType(),
    "total_tests": StringType(),
}

CASE_REPORTS = Dataset(
    "case_reports", schema_of(**_CASE_COLUMNS), required=("location", "date")
)
CASE_DOCUMENTS = Dataset(
    "case_documents",
    schema_of(line_id=LongType(), body=StringType()),
    required=("line_id",),
)
CASE_REVISIONS = Dataset(
    "case_revisions",
    schema_of(
        revision_id=LongType(),
        issued_at=TimestampType(),
        **_CASE_COLUMNS,
        withdrawn=BooleanType(),
    ),
    required=("revision_id", "issued_at", "location", "date", "withdrawn"),
)
RESPONSE_MEASURES = Dataset(
    "response_measures",
    schema_of(
        country=StringType(),
        response_measure=StringType(),
        date_start=StringType(),
        date_end=StringType(),
    ),
    required=("country", "response_measure"),
)
MEASURE_NOTICES = Dataset(
    "measure_notices",
    schema_of(
        notice_id=LongType(),
        country=StringType(),
        response_measure=StringType(),
        datevar=ArrayType(DateType()),
    ),
    required=("notice_id", "country", "response_measure"),
)
MOBILITY_REPORTS = Dataset(
    "mobility_reports",
    schema_of(
        country_region=StringType(),
        sub_region_1=StringType(),
        sub_region_2=StringType(),
        date=DateType(),
        **{category + CATEGORY_SUFFIX: StringType() for category in CATEGORIES},
    ),
    required=("country_region", "date"),
)
MOBILITY_LINES = Dataset(
    "mobility_lines",
    schema_of(line_id=LongType(), release_date=DateType(), body=StringType()),
    required=("line_id", "release_date"),
)
POPULATION_ESTIMATES = Dataset(
    "population_estimates",
    schema_of(
        estimate_id=LongType(),
        location=StringType(),
        year=IntegerType(),
        population=LongType(),
    ),
    required=("estimate_id", "location"),
)

DATASETS = {
    dataset.name: dataset
    for dataset in (
        CASE_REPORTS,
        CASE_DOCUMENTS,
        CASE_REVISIONS,
        RESPONSE_MEASURES,
        MEASURE_NOTICES,
        MOBILITY_REPORTS,
        MOBILITY_LINES,
        POPULATION_ESTIMATES,
    )
}
