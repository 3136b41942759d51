"""Tests that compare approximate algorithms against exact results."""

import bisect

import numpy as np
import pyarrow as pa
import pytest

from curvewatch.crosscheck import build_crosscheck_sql
from curvewatch.models.curves import similar_case_curves
from curvewatch.operators.neighbours import NeighbourSearch
from curvewatch.plans.mobility.coverage import approx_reporting_areas, areas_per_period
from curvewatch.plans.mobility.trends import approx_mobility_quantiles
from curvewatch.sources.stored import TransactionalTable
from tests.messy_data import generate_messy_datasets
from tests.support import (
    run_duckdb_query,
    in_order,
    movement,
    on,
    rows_of,
    series,
    write_datasets,
)


@pytest.fixture(scope="module", params=["sample", "messy"])
def data_dir(request, tmp_path_factory):
    if request.param == "sample":
        return request.getfixturevalue("sample_dir")
    return write_datasets(
        tmp_path_factory.mktemp("messy"), **generate_messy_datasets(seed=5)
    )


def assert_quantiles(values, estimates, probabilities, tolerance):
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        min_rank = bisect.bisect_left(values, estimate) + 1
        max_rank = bisect.bisect_right(values, estimate)
        max_error = tolerance * len(values) + 1
        assert (
            min_rank <= max_rank
            and min_rank - max_error
            <= probability * len(values)
            <= max_rank + max_error
        )


def assert_area_counts(estimates_df, data_dir):
    exact = run_duckdb_query(
        data_dir,
        f"""SELECT category, period, count(DISTINCT (country_region, sub_region_1, sub_region_2))
            FROM (SELECT *, unnest([date::VARCHAR, strftime(date, '%Y-%m'), 'all']) AS period
                  FROM ({build_crosscheck_sql("mobility_values")}) WHERE change IS NOT NULL)
            GROUP BY ALL""",
    )
    for (*key, estimate), (*exact_key, count) in zip(
        rows_of(estimates_df), rows_of(exact), strict=True
    ):
        assert key == exact_key and abs(estimate - count) <= max(2, 0.05 * count)


def compute_neighbour_recall(neighbours_df, vectors: dict, k=5):
    """Validate the neighbour rows and return the fraction whose similarity is within 0.01 of an exact search."""
    index = {name: position for position, name in enumerate(sorted(vectors))}
    unit_vectors = np.array(
        [vectors[name] / np.linalg.norm(vectors[name]) for name in index]
    )
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, -np.inf)
    ranked_cosines = -np.sort(-cosines)
    rows = rows_of(neighbours_df)
    assert [row[:2] for row in rows] == [
        (name, rank + 1) for name in index for rank in range(min(k, len(index) - 1))
    ]
    assert len({(name, neighbour) for name, _, neighbour, _ in rows}) == len(rows)
    assert all(
        abs(similarity - cosines[index[name], index[other]]) < 1e-9
        for name, _, other, similarity in rows
    )
    assert all(
        prev[3] >= curr[3] for prev, curr in zip(rows, rows[1:]) if prev[0] == curr[0]
    )
    return np.mean(
        [
            similarity >= ranked_cosines[index[name], rank - 1] - 0.01
            for name, rank, _, similarity in rows
        ]
    )


def test_approx_area_counts_are_within_tolerance(spark, data_dir):
    assert_area_counts(approx_reporting_areas(spark, data_dir), data_dir)


def test_stored_sketches_estimate_high_cardinality_area_counts(
    spark, datasets, output_dir
):
    rows = [
        movement("A", on("04-29", n % 4), "North", f"d{n % 70_001}", parks=n)
        for n in range(150_000)
    ]
    data = datasets(mobility_reports=rows)
    approx_reporting_areas(spark, data, output_dir)
    assert_area_counts(
        areas_per_period(
            TransactionalTable(spark, f"{output_dir}/area_sketches").read()
        ),
        data,
    )


def test_approx_mobility_quantiles_are_within_tolerance(spark, data_dir):
    exact = run_duckdb_query(
        data_dir,
        """SELECT country_region, date_trunc('month', date)::DATE, split_part(name, '_percent', 1), list(value::INT)
           FROM (UNPIVOT mobility_reports ON COLUMNS('_baseline$'))
           WHERE regexp_full_match(value, '-?[0-9]{1,9}') GROUP BY ALL""",
    )
    for row, (*key, values) in zip(
        rows_of(approx_mobility_quantiles(spark, data_dir)), rows_of(exact), strict=True
    ):
        assert row[:4] == (*key, len(values))
        assert_quantiles(sorted(values), row[4:], (0.1, 0.5, 0.9), tolerance=0.01)


def load_weekly_vectors(data_dir):
    weekly_cases = run_duckdb_query(
        data_dir,
        f"""SELECT location, yearweek(date) AS week, sum(new_cases)::DOUBLE AS cases
            FROM ({build_crosscheck_sql("clean_cases")}) GROUP BY ALL HAVING cases > 0""",
    )
    curves = (
        weekly_cases.to_pandas()
        .pivot(index="location", columns="week", values="cases")
        .fillna(0)
    )
    return dict(zip(curves.index, curves.to_numpy()))


def test_similar_curves_recall(spark, data_dir):
    assert (
        compute_neighbour_recall(
            similar_case_curves(spark, data_dir), load_weekly_vectors(data_dir)
        )
        >= 0.95
    )


def test_similar_curves_recall_across_multiple_blocks(spark, sample_root):
    data = str(sample_root / "sf0.1")
    assert (
        compute_neighbour_recall(
            similar_case_curves(spark, data), load_weekly_vectors(data)
        )
        >= 0.95
    )


def test_returns_fewer_neighbours_when_too_few_curves(spark, datasets):
    reports = series("zero", [0, None]) + series("negative", [3, -5]) + series("A", [2])
    assert in_order(similar_case_curves(spark, datasets(case_reports=reports))) == []
    neighbours_df = similar_case_curves(
        spark, datasets(case_reports=reports + series("B", [7]))
    )
    assert rows_of(neighbours_df) == [("A", 1, "B", 1.0), ("B", 1, "A", 1.0)]


def test_neighbour_search_adds_passes_for_random_vectors_with_many_duplicates(
    spark, caplog
):
    points = np.random.default_rng(1).normal(size=(1_500, 10))
    points[:500] = points[0]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors = {f"v{index}": point for index, point in enumerate(points)}
    vectors_df = spark.createDataFrame(
        pa.table({"id": list(vectors), "vector": points.tolist()})
    )
    with caplog.at_level("INFO", "curvewatch"):
        neighbours_df = NeighbourSearch(block_size=64, orderings_per_pass=3).run(
            vectors_df
        )
    assert "pass 2" in caplog.text
    assert compute_neighbour_recall(neighbours_df, vectors) >= 0.93
