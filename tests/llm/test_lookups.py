"""Tests for skew-aware lookups, which salt hot keys, against a regular left join."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from curvewatch.llm import lookups
from curvewatch.llm.lookups import skew_aware_lookup
from curvewatch.session import temporary_settings
from tests.llm.support import add_conflicting_columns

FORCE_SHUFFLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.mark.parametrize("hot_key", ["listed", "unlisted", None])
def test_spreads_duplicate_hot_key_rows_across_partitions_without_loss(
    spark, monkeypatch, hot_key
):
    monkeypatch.setattr(lookups, "ROWS_PER_SLICE", 100)
    join_key = when(col("id") % 3 > 0, lit(hot_key)).otherwise(col("id").cast("string"))
    skewed_df = add_conflicting_columns(
        spark.range(3_000, numPartitions=12).select(join_key.alias("name")), "n_slices"
    )
    lookup_df = spark.createDataFrame(
        [("listed", 1), ("3", 2), ("unasked", 3)], "name string, value int"
    ).coalesce(1)
    with temporary_settings(spark, FORCE_SHUFFLE_SETTINGS):
        actual = (
            skew_aware_lookup(skewed_df, lookup_df, "name")
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert Counter(row[:-1] for row in actual) == Counter(
        map(tuple, skewed_df.join(lookup_df, "name", "left").collect())
    )
    assert max(Counter(row.task for row in actual).values()) < 1_000
