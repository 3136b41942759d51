"""Profile the fields in the JSON export and compare them with the expected schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, explode, inline, lit, when

from curvewatch.functions.json_shapes import extract_json_shape, extract_typed_paths
from curvewatch.sources.documents import read_document_lines

# Expected JSON type at each path of a case document. The empty path is the document root.
DECLARED_FIELDS = {
    "": "object",
    "/location": "string",
    "/continent": "string",
    "/date": "object",
    "/date/$date": "string",
    "/new_cases": "number",
    "/total_cases": "number",
    "/total_tests": "number",
}


def profile_fields(lines: DataFrame, declared_fields: Mapping[str, str]) -> DataFrame:
    """Return the line count and minimum ``line_id`` for each ``path`` and ``type`` declared or observed in ``body``.

    Documents in a collection have few distinct shapes. Lines are mapped to their shape and pre-aggregated
    within each partition, so only the distinct shapes are shuffled and parsed.
    """
    aggregates = F.sum("n_lines").alias("n_lines"), F.min("first_line_id").alias(
        "first_line_id"
    )
    line_shapes = lines.select(extract_json_shape(col("body")), lit(1), "line_id").toDF(
        "shape", "n_lines", "first_line_id"
    )
    shape_counts = line_shapes.groupBy("shape").agg(*aggregates)
    observed_paths = shape_counts.select(
        inline(extract_typed_paths(col("shape"))), "n_lines", "first_line_id"
    )

    type_by_path = create_map(
        *[lit(text) for pair in declared_fields.items() for text in pair]
    ).cast("map<string, string>")
    declared_paths = lines.sparkSession.range(1, numPartitions=1).select(
        explode(type_by_path), lit(0), lit(None)
    )
    expected_type = type_by_path[col("path")]
    status = (
        when(expected_type.isNull(), "undeclared")
        .when(expected_type == col("type"), "declared")
        .otherwise("other_type")
    )
    field_stats = (
        observed_paths.union(declared_paths).groupBy("path", "type").agg(*aggregates)
    )
    return field_stats.select(
        "path", "type", status.alias("status"), "n_lines", "first_line_id"
    )


def document_field_census(
    spark: SparkSession,
    data_dir: str,
    declared_fields: Mapping[str, str] = DECLARED_FIELDS,
) -> DataFrame:
    """Count the lines of the JSON export that contain each field and type, at any nesting depth.

    Readers treat a misspelt optional field as missing. This profile reports it as ``undeclared``, and a declared
    field with an unexpected type as ``other_type``. A line that is not a single JSON object is ``malformed``.
    """
    return profile_fields(read_document_lines(spark, data_dir), declared_fields)
