"""Test that semi and anti joins using a broadcast or Bloom filter match a plain join while shuffling less data."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, md5, xxhash64

from curvewatch.operators.membership import BloomFilter, KeySet
from curvewatch.plans.loading.overlaps import (
    superseded_case_reports,
    superseded_mobility_rows,
)
from curvewatch.session import temporary_settings
from tests.messy_data import generate_messy_datasets
from tests.support import (
    assert_matches_sql,
    movement,
    on,
    report,
    make_revision,
    rows_of,
    get_shuffle_write_bytes,
)


@pytest.mark.parametrize(("bits_per_key", "most_strangers"), [(16, 0.006), (2, 0.42)])
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positive_rate(
    spark, bits_per_key, most_strangers
):
    bloom = BloomFilter(
        spark.range(40_000), xxhash64("id"), 40_000, 5_000 * bits_per_key
    )
    candidates_df, rejected_df = bloom.split(spark.range(240_000), xxhash64("id"))
    assert rejected_df.agg(F.min("id")).first()[0] >= 40_000
    assert (
        240_000 - rejected_df.count()
        == candidates_df.count()
        < 40_000 + most_strangers * 200_000
    )


@pytest.mark.parametrize(
    "max_bytes", [1 << 20, 64, 0], ids=["broadcast", "filter", "plain"]
)
@pytest.mark.parametrize("nulls_match", [False, True])
def test_join_strategies_preserve_duplicates_and_handle_nulls_and_types_consistently(
    spark, max_bytes, nulls_match
):
    df = spark.sql(
        "FROM VALUES (0, 1, 'a'), (0, 1, 'a'), (1, 2, NULL), (2, 3, 'a'), (3, NULL, 'b') t(other, n, s)"
    )
    key_set = KeySet(
        spark.sql("FROM VALUES ('a', 1L), ('a', 1L), (NULL, 2L), ('b', 3L) t(s, n)"),
        nulls_match,
        max_bytes,
    )
    all_rows = rows_of(df)
    n_matched = 3 if nulls_match else 2
    assert rows_of(key_set.semi_join(df)) == all_rows[:n_matched]
    assert rows_of(key_set.anti_join(df)) == all_rows[n_matched:]


@pytest.mark.parametrize("kind", ["semi", "anti"])
def test_bloom_filter_reduces_shuffle_when_keys_exceed_broadcast_limit(spark, kind):
    df = spark.range(200_000).select(md5(col("id").cast("string")).alias("key"), "id")
    keys_df = df.filter(col("id") % 50 == 0).select("key")
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        key_set = KeySet(keys_df, max_broadcast_bytes=10_000)
        plain_df = df.join(keys_df, "key", kind)
        bloom_df = getattr(key_set, f"{kind}_join")(df)
        assert sorted(bloom_df.collect()) == sorted(plain_df.collect())
    assert (
        key_set.n_bytes > 30 * 10_000
        and 0
        < get_shuffle_write_bytes(bloom_df)
        < get_shuffle_write_bytes(plain_df) / 15
    )


@pytest.mark.parametrize("job", [superseded_case_reports, superseded_mobility_rows])
def test_jobs_match_sql_with_bloom_filter(spark, datasets, job):
    assert_matches_sql(
        spark, job, datasets(**generate_messy_datasets(seed=2)), max_broadcast_bytes=256
    )


def test_superseded_rows(spark, datasets):
    data_dir = datasets(
        case_reports=[
            report("A", "04-01", 1),
            report("A", "04-01", 1),
            report("A", "04-02", 2),
        ],
        case_revisions=[
            make_revision(1, "08-14 10:00", "A", "04-01", 9),
            make_revision(2, "08-14 10:00", "B", "04-02"),
        ],
        mobility_reports=[
            movement("A", "08-10", region, every=1) for region in ("", "North", "South")
        ],
        mobility_lines=[
            (1, on("08-17"), "A,,,2020-08-10,2,2,2,2,2,2"),
            (2, on("08-17"), "A,South,,2020-08-10,2"),
        ],
    )
    assert rows_of(superseded_case_reports(spark, data_dir)) == [
        report("A", "04-01", 1)
    ]
    assert rows_of(superseded_mobility_rows(spark, data_dir)) == [
        ("A", None, None, on("08-10"), *[1] * 6)
    ]
