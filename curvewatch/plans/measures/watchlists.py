"""Watchlist rules and checks that flag measures for review."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    concat,
    count,
    count_if,
    date_sub,
    expr,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DateType, StringType

from curvewatch.functions.dates import Day, day, utc_today
from curvewatch.functions.parsing import parse_day
from curvewatch.functions.patterns import quote_regex, wildcards_to_regex
from curvewatch.operators.rule_join import join_rules
from curvewatch.sources.measures import COUNTRY_MEASURE_KEY, read_measures, read_notices
from curvewatch.sources.readers import read_dataset
from curvewatch.sources.schemas import Dataset, schema_of
from curvewatch.sources.workspace import checkpoint


class WatchRule(NamedTuple):
    """A rule that matches a measure by a regex search on its code or an inclusive range on its start date."""

    name: str
    pattern: str
    start: Day | None = None
    end: Day | None = None


WATCHLIST = (
    WatchRule("masks", "Mask|mask", "2020-07-27", "2020-08-01"),
    WatchRule("closures", "Closure", "2020-04-01", "2020-04-20"),
    WatchRule("gatherings", "Cap[0-9]+"),
)
WATCH_RULES = Dataset(
    "watch_rules",
    schema_of(
        rule=StringType(),
        pattern=StringType(),
        start=DateType(),
        end=DateType(),
        syntax=StringType(),
    ),
    required=("rule",),
    sparse=True,
    essential=("rule",),
    optional=("start", "end", "syntax"),
)


def _evaluate_rule(rule: WatchRule) -> Column:
    matches_date = (
        col("date_start").between(day(rule.start), day(rule.end))
        if rule.start
        else lit(False)
    )
    return struct(
        lit(rule.name).alias("rule"),
        col("measure").rlike(rule.pattern).alias("by_name"),
        matches_date.eqNullSafe(True).alias("by_date"),
    )


def _read_start_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_measures(spark, data_dir).select(
        *COUNTRY_MEASURE_KEY, parse_day(col("date_start")).alias("date_start")
    )


def watchlisted_measures(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[WatchRule] = WATCHLIST,
    rules_dir: str | None = None,
) -> DataFrame:
    """Return one row per measure and matching rule, flagged as matching by name, by date or both.

    Rules and measures have no join key, so a small list of ``rules`` is inlined as column expressions. Larger
    rule sets can be supplied as the ``watch_rules`` dataset in ``rules_dir``, which is indexed and joined instead.
    In that dataset, a rule whose ``syntax`` is ``like`` uses a SQL LIKE pattern rather than a regex.
    """
    measures = _read_start_dates(spark, data_dir)
    if rules_dir is not None:
        regex = when(
            col("syntax") == "like", wildcards_to_regex(col("pattern"))
        ).otherwise(col("pattern"))
        rules_df = (
            read_dataset(spark, rules_dir, WATCH_RULES)
            .withColumn("pattern", regex)
            .drop("syntax")
        )
        return join_rules(measures, rules_df, "measure", "date_start").drop(
            "pattern", "start", "end"
        )
    if not rules:
        raise ValueError("The watchlist needs at least one rule")
    rule_results = array(*[_evaluate_rule(WatchRule(*rule)) for rule in rules])
    evaluated = measures.select(
        *COUNTRY_MEASURE_KEY, "date_start", inline(rule_results)
    )
    return evaluated.filter(col("by_name") | col("by_date"))


def measure_watchlist_matches(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[WatchRule] = WATCHLIST,
    rules_dir: str | None = None,
) -> DataFrame:
    """Count total matches and matches by name per rule and country."""
    matches = watchlisted_measures(spark, data_dir, rules, rules_dir)
    counts = [count("*").alias("n_rows"), count_if("by_name").alias("n_by_name")]
    return matches.groupBy("rule", "country").agg(*counts)


def measures_like_notices(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Count the measures worldwide that match each notice by name or started in the ``days`` up to its first date.

    A measure matches by name if its code contains the notice's code, ignoring ASCII case. ``n_both`` distinguishes
    notices that follow many similar measures from isolated ones. Duplicate measures are counted separately.
    """
    first_day = array_min("datevar")
    notices = read_notices(spark, data_dir).select(
        "notice_id",
        concat(lit("(?i)"), quote_regex(col("measure"))).alias("pattern"),
        date_sub(first_day, days - 1).alias("start"),
        first_day.alias("end"),
    )
    # Reduce both sides before the join: one rule per pattern and date range, one row per measure and start date.
    notices = checkpoint(notices.withColumn("rule", struct("pattern", "end")))
    start_counts = checkpoint(
        _read_start_dates(spark, data_dir).groupBy("measure", "date_start").count()
    )
    matches = join_rules(
        start_counts, notices.drop("notice_id").distinct(), "measure", "date_start"
    )
    conditions = {
        "n_related": "true",
        "n_by_name": "by_name",
        "n_by_date": "by_date",
        "n_both": "by_name AND by_date",
    }
    counts = matches.groupBy("rule").agg(
        *[
            expr(f"sum(if({condition}, count, 0))").alias(name)
            for name, condition in conditions.items()
        ]
    )
    return (
        notices.join(checkpoint(counts), "rule", "left")
        .select("notice_id", *conditions)
        .fillna(0, list(conditions))
    )


def future_dated_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return measures that start after the current UTC date, which usually indicates a mistyped year."""
    start_date = parse_day(col("date_start")).alias("date_start")
    measures = read_measures(spark, data_dir).select(
        *COUNTRY_MEASURE_KEY, start_date, col("date_end").alias("raw_date_end")
    )
    return measures.filter(col("date_start") > utc_today())
