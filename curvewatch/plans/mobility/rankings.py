"""Rankings of countries and areas by mobility change from baseline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, try_divide

from curvewatch.functions.parsing import parse_percent
from curvewatch.operators.ranking import rank_top_per_measure
from curvewatch.operators.reshape import aggregate_and_unpivot
from curvewatch.sources.mobility import (
    SUB_REGIONS,
    is_national,
    mobility_rows,
    national_rows,
    raw_value,
    read_mobility,
)
from curvewatch.sources.schemas import CATEGORIES


def top_mobility_change(
    spark: SparkSession, data_dir: str, k: int = 3, missing_as_zero: bool = True
) -> DataFrame:
    """Return the top ``k`` countries per category by mean absolute national change.

    By default, missing or unparseable values count as 0 (no change); see ``mobility_scores`` for the effect.
    """
    rows = national_rows(read_mobility(spark, data_dir))
    return rank_top_per_measure(
        rows, ["country_region"], CATEGORIES, k, missing_as_zero
    )


def mobility_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean absolute change per country and category using three missing-value strategies.

    ``score_all`` counts nulls and unparseable values as 0, ``score_default`` counts only unparseable values as 0,
    and ``score_readable`` excludes both.
    """
    national = read_mobility(spark, data_dir).filter(is_national()).distinct()
    abs_changes = national.withColumns(
        {category: F.abs(parse_percent(raw_value(category))) for category in CATEGORIES}
    )
    scores = {
        category: {
            "n_rows": count("*"),
            "n_readable": count(category),
            "score_all": coalesce(F.sum(category), lit(0)) / count("*"),
            "score_default": try_divide(
                coalesce(F.sum(category), lit(0)), count(raw_value(category))
            ),
            "score_readable": try_divide(F.sum(category), count(category)),
        }
        for category in CATEGORIES
    }
    return aggregate_and_unpivot(abs_changes, ["country_region"], "category", scores)


def top_areas_per_country(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the top ``k`` sub-regions per country and category by mean absolute change, using valid values only."""
    rows = mobility_rows(read_mobility(spark, data_dir).filter(~is_national()))
    return rank_top_per_measure(
        rows,
        SUB_REGIONS,
        CATEGORIES,
        k,
        missing_as_zero=False,
        within=["country_region"],
    )
