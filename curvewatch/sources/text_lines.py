"""Read unparsed lines from text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from curvewatch.operators.ordering import add_exclusive_prefix_sums
from curvewatch.sources.workspace import checkpoint


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return ``line_id``, ``file`` and ``body``, with lines numbered from 1 across all files in path order.

    To avoid a global sort, lines are numbered within each file split. Only the per-split line counts are
    sorted, to compute each split's starting offset.
    """
    split_key = ["file", "split_start"]
    lines = checkpoint(
        spark.read.text(path, recursiveFileLookup=True).select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("body"),
        )
    )
    splits = lines.groupBy(split_key).agg(
        count("*").alias("n_lines"), F.min("serial").alias("first_serial")
    )
    with_offsets = lines.join(
        add_exclusive_prefix_sums(splits, split_key, {"lines_before": col("n_lines")}),
        split_key,
    )
    line_id = col("lines_before") + col("serial") - col("first_serial") + 1
    return with_offsets.select(line_id.alias("line_id"), "file", "body")
