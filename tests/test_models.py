"""Validate fitted models against closed-form solutions, simulated effects and held-out data."""

import random
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegressionModel

from curvewatch.crosscheck import build_crosscheck_sql
from curvewatch.models.counterfactual import (
    WEIGHT_PENALTY,
    fit_cohorts,
    measure_counterfactual_cases,
)
from curvewatch.models.curves import case_curve_segments
from curvewatch.models.forecast import next_week_case_forecast
from curvewatch.models.mobility_effects import (
    adjusted_mobility_index,
    measure_mobility_effects,
)
from curvewatch.models.mobility_profiles import mobility_profile_clusters
from curvewatch.models.phases import wave_phase_labels
from curvewatch.models.rebound_risk import rebound_risk_model, build_quiet_run_examples
from curvewatch.operators import least_squares
from curvewatch.plans.cases.waves import WaveRule
from curvewatch.plans.loading.datasets import load_response_measures
from curvewatch.sources.cases import read_cases
from curvewatch.sources.mobility import AREA_KEY
from curvewatch.sources.schemas import CATEGORIES
from curvewatch.sources.stored import TransactionalTable
from tests.messy_data import generate_messy_datasets
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    movement,
    on,
    rows_of,
    series,
)


def frame(data_dir, query_name) -> pd.DataFrame:
    return run_duckdb_query(data_dir, build_crosscheck_sql(query_name)).to_pandas()


def read_stored_report(spark, path):
    return TransactionalTable(spark, f"{path}/report", "json").read().first()


@pytest.fixture
def large_sample(sample_root):
    return str(sample_root / "sf0.1")


def test_segments_skip_missing_values_and_date_gaps(spark, datasets):
    step_series = series("A", [1, 1, None, ..., 9, 9, -4, float("nan"), 30, 32]) * 2
    data_dir = datasets(
        case_reports=step_series + series("B", [5, 5]) + series("C", [None])
    )
    assert rows_of(case_curve_segments(spark, data_dir)) == [
        ("A", 7, [on("04-01"), on("04-05"), on("04-07"), on("04-09")], 2.0),
        ("B", 2, [on("04-01"), on("04-02")], 0.0),
    ]


def test_mobility_index_matches_direct_least_squares_fit(spark, datasets):
    rows = generate_messy_datasets(seed=6)["mobility_reports"]
    data_dir = datasets(mobility_reports=random.Random(6).sample(rows, len(rows) // 4))
    mobility_pdf = frame(data_dir, "clean_mobility").dropna(subset="workplaces")
    area_dummies = pd.get_dummies(
        mobility_pdf.groupby(list(AREA_KEY), dropna=False).ngroup()
    ).to_numpy(float)
    day_dummies = pd.get_dummies(mobility_pdf["date"]).to_numpy(float)
    sum_to_zero_contrasts = area_dummies[:, 1:] - area_dummies[:, :1]
    coefficients = np.linalg.lstsq(
        np.hstack([day_dummies, sum_to_zero_contrasts]), mobility_pdf["workplaces"]
    )[0]
    expected = mobility_pdf.groupby("date")["workplaces"].agg(["size", "mean"])
    dates, n_values, raw_means, adjusted = zip(
        *rows_of(adjusted_mobility_index(spark, data_dir))
    )
    assert list(zip(dates, n_values)) == list(expected["size"].items())
    assert raw_means == pytest.approx(expected["mean"].tolist())
    assert adjusted == pytest.approx(coefficients[: len(dates)], abs=1e-6)


@pytest.mark.parametrize("max_dense", [100, 0])
def test_mobility_index_centres_each_connected_component_independently(
    spark, datasets, max_dense
):
    observations = [
        ("A", "04-01", 10),
        ("A", "04-02", 12),
        ("B", "04-02", -8),
        ("B", "04-03", -5),
    ]
    observations += [
        ("C", "05-01", 100),
        ("D", "05-01", 50),
        ("D", "05-02", 51),
        ("E", "06-01", 7),
    ]
    data_dir = datasets(
        mobility_reports=[
            movement(area, date, workplaces=value) for area, date, value in observations
        ]
    )
    adjusted = [
        row[3]
        for row in rows_of(
            adjusted_mobility_index(spark, data_dir, max_dense=max_dense)
        )
    ]
    assert adjusted == pytest.approx([0, 2, 5, 75, 76, 7], abs=1e-6)


def test_mobility_index_converges_in_few_passes_on_four_years_of_data(
    spark, datasets, monkeypatch
):
    rng = random.Random(4)
    day_effects = [rng.randint(-30, 30) for _ in range(1_461)]
    rows = [
        movement(
            f"area {area_effect}",
            on("01-01", plus=day),
            workplaces=day_effect + area_effect,
        )
        for area_effect in range(-10, 11)
        for day, day_effect in enumerate(day_effects)
        if area_effect == 0 or (day >= 50 * abs(area_effect) and rng.random() < 0.7)
    ]
    sum_spy = Mock(wraps=least_squares.sum_over_batches)
    monkeypatch.setattr(least_squares, "sum_over_batches", sum_spy)
    adjusted = [
        row[3]
        for row in rows_of(
            adjusted_mobility_index(spark, datasets(mobility_reports=rows))
        )
    ]
    assert adjusted == pytest.approx(day_effects, abs=1e-6)
    assert 1 < sum_spy.call_count <= 25


@pytest.mark.parametrize("source", ["sample", "messy"])
def test_measure_effects_match_direct_ridge_fit(spark, datasets, sample_dir, source):
    data_dir = (
        sample_dir
        if source == "sample"
        else datasets(**generate_messy_datasets(seed=7))
    )
    measure_days = set(
        frame(data_dir, "measure_days").itertuples(index=False, name=None)
    )
    mobility_pdf = (
        frame(data_dir, "clean_mobility")
        .query("level == 'national'")
        .dropna(subset="workplaces")
    )
    mobility_pdf = mobility_pdf[
        mobility_pdf["country_region"].isin({country for country, _, _ in measure_days})
    ]
    indicators = {
        measure: np.array(
            [
                (row.country_region, measure, row.date) in measure_days
                for row in mobility_pdf.itertuples()
            ]
        )
        for measure in sorted({measure for _, measure, _ in measure_days})
    }
    columns = {None: np.ones(len(mobility_pdf))} | {
        k: v for k, v in indicators.items() if 100 * v.sum() >= len(mobility_pdf)
    }
    design = np.column_stack(list(columns.values()))
    penalty = np.diag([0] + [1] * (len(columns) - 1))
    expected = np.linalg.solve(
        design.T @ design + penalty, design.T @ mobility_pdf["workplaces"].to_numpy()
    )
    effects = rows_of(measure_mobility_effects(spark, data_dir))
    assert [row[:2] for row in effects] == [
        (measure, column.sum()) for measure, column in columns.items()
    ]
    assert [row[2] for row in effects] == pytest.approx(expected, abs=1e-8)


def test_measure_effects_are_intercept_only_without_frequent_measures(spark, datasets):
    data_dir = datasets(
        response_measures=[("A", "StayHome", "2020-01-01", "2020-01-02")],
        mobility_reports=[
            movement(country, "04-01", workplaces=value)
            for country, value in [("A", 2), ("A", 5), ("B", 90)]
        ],
    )
    assert rows_of(measure_mobility_effects(spark, data_dir)) == [(None, 2, 3.5)]


def test_forecast_outperforms_naive_baseline(spark, large_sample, output_dir):
    forecast_df = next_week_case_forecast(spark, large_sample, output_dir)
    expected_totals = run_duckdb_query(
        large_sample,
        f"""SELECT location, max(week_cases) FILTER (date = '2020-08-06') AS last_week,
                   max(week_cases) FILTER (date = '2020-08-13') AS actual
            FROM ({build_crosscheck_sql("rolling_weekly_cases")})
            WHERE n_known = 7 GROUP BY location HAVING last_week IS NOT NULL""",
    )
    assert_same_rows(forecast_df.drop("forecast"), expected_totals)
    log_cases = np.log1p(
        forecast_df.toArrow().to_pandas().set_index("location").dropna().clip(lower=0)
    )
    forecast_error, naive_error = (
        ((log_cases[column] - log_cases["actual"]) ** 2).mean()
        for column in ("forecast", "last_week")
    )
    assert len(log_cases) > 1_000 and forecast_error < naive_error
    report = read_stored_report(spark, f"{output_dir}/case_forecast")
    assert (report.forecast_error, report.last_week_error) == pytest.approx(
        (forecast_error, naive_error)
    )
    assert LinearRegressionModel.load(report.model_path).numFeatures > 1


def test_forecast_does_not_leak_data_after_cutoff(spark, datasets):
    reports = generate_messy_datasets(seed=8)["case_reports"]
    truncated_reports = [row for row in reports if row[2] <= on("08-06")]
    full_df = next_week_case_forecast(spark, datasets(case_reports=reports)).drop(
        "actual"
    )
    truncated_df = next_week_case_forecast(
        spark, datasets(case_reports=truncated_reports)
    ).drop("actual")
    assert full_df.count() > 3 and all(
        forecast >= 0 for _, _, forecast in rows_of(full_df)
    )
    assert_same_rows(full_df, truncated_df)


def test_rebound_risk_outperforms_base_rate(spark, large_sample, output_dir):
    runs_pdf = frame(large_sample, "quiet_runs").query("length >= 14")
    runs_pdf = runs_pdf.merge(frame(large_sample, "rebounding_runs"), how="left")
    runs_pdf["rebounded"] = runs_pdf["next_week_cases"].notna()
    base_rate = runs_pdf.loc[runs_pdf["run_end"] <= on("06-23"), "rebounded"].mean()
    holdout_pdf = runs_pdf.loc[
        runs_pdf["run_end"].between(on("07-01"), on("08-06")),
        ["location", "run_end", "rebounded"],
    ]
    scored_rows = rows_of(rebound_risk_model(spark, large_sample, output_dir))
    assert [row[:3] for row in scored_rows] == sorted(
        holdout_pdf.itertuples(index=False, name=None)
    )
    labels, risks = np.array([row[2:] for row in scored_rows], float).T
    brier_scores = np.mean((risks - labels) ** 2), np.mean((base_rate - labels) ** 2)
    assert 0 <= risks.min() and risks.max() <= 1 and brier_scores[0] < brier_scores[1]
    report = read_stored_report(spark, f"{output_dir}/rebound_risk")
    assert (report.model_error, report.constant_share_error) == pytest.approx(
        brier_scores
    )
    assert LogisticRegressionModel.load(report.model_path).numClasses == 2


def test_models_score_in_session_with_observed_metrics(spark, sample_dir, output_dir):
    load_response_measures(spark, sample_dir)
    assert next_week_case_forecast(spark, sample_dir).where("forecast >= 0").count() > 0
    scored_df = rebound_risk_model(spark, sample_dir, output_dir).drop("rebounded")
    saved_model = LogisticRegressionModel.load(
        read_stored_report(spark, f"{output_dir}/rebound_risk").model_path
    )
    runs_df = build_quiet_run_examples(read_cases(spark, sample_dir), WaveRule()).join(
        scored_df, ["location", "run_end"], "left_semi"
    )
    predictions_df = saved_model.transform(
        runs_df.withColumn("vector", array_to_vector("features"))
    )
    assert_same_rows(
        scored_df,
        predictions_df.select(
            "location", "run_end", vector_to_array("probability")[1].alias("risk")
        ),
    )


def test_rebound_risk_does_not_leak_data_after_run_end(spark, datasets):
    def make_history(location, cases_before, cases_after, start):
        return series(location, [cases_before] * 7 + [0] * 14 + [cases_after], start)

    train_rows = [
        row
        for n in range(1, 9)
        for row in make_history(f"t{n}", 10 * n, 90 if n > 4 else 1, "04-01")
    ]
    holdout_rows = (
        make_history("rebounds", 70, 900, "06-20")
        + make_history("stays", 70, 1, "06-20")
        + make_history("faded", 1, 1, "06-20")
    )
    low_incidence, rebound, no_rebound = rows_of(
        rebound_risk_model(spark, datasets(case_reports=train_rows + holdout_rows))
    )
    assert (rebound[2], no_rebound[2]) == (True, False) and low_incidence[3] < rebound[
        3
    ] == no_rebound[3]


def test_clusters_are_compact_and_centroids_are_persisted(
    spark, sample_dir, output_dir
):
    clusters_df = mobility_profile_clusters(spark, sample_dir, output_dir)
    avg_exprs = ", ".join(f"avg({category}) AS {category}" for category in CATEGORIES)
    profiles_sql = f"SELECT {', '.join(AREA_KEY)}, {avg_exprs} FROM ({build_crosscheck_sql('clean_mobility')}) GROUP BY ALL"
    complete_profiles = run_duckdb_query(
        sample_dir, f"FROM ({profiles_sql}) WHERE {' + '.join(CATEGORIES)} IS NOT NULL"
    )
    assert_same_rows(clusters_df.drop("cluster"), complete_profiles)
    areas_pdf = clusters_df.toArrow().to_pandas().sort_values("retail_and_recreation")
    points = areas_pdf[list(CATEGORIES)].to_numpy()
    labels = areas_pdf["cluster"].to_numpy()
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    assert (
        np.mean(
            np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) == labels
        )
        >= 0.98
    )
    baseline_sse = sum(
        ((chunk - chunk.mean(axis=0)) ** 2).sum() for chunk in np.array_split(points, 5)
    )
    assert ((points - centroids[labels]) ** 2).sum() <= baseline_sse
    stored_centroids = rows_of(
        TransactionalTable(spark, f"{output_dir}/mobility_cluster_centres").read()
    )
    assert np.array(stored_centroids)[:, 2:] == pytest.approx(centroids)


def test_fewer_areas_than_clusters(spark, datasets):
    rows = [
        movement("A", "04-01", every=1),
        movement("B", "04-01", every=1),
        movement("C", "04-01", every=9),
    ]
    data_dir = datasets(mobility_reports=[*rows, movement("D", "04-01", parks=1)])
    clusters = rows_of(mobility_profile_clusters(spark, data_dir))
    a, b, c = (row[-1] for row in clusters)
    assert a == b != c


def test_phase_labels_match_simulated_waves(spark, datasets):
    rng = np.random.default_rng(9)
    peak_days = {f"L{n}": int(rng.integers(70, 110)) for n in range(30)}
    reports = series("silent", [0] * 60) + series("unknown", [None, float("nan")])
    for name, peak_day in peak_days.items():
        counts = rng.poisson(
            rng.uniform(200, 2_000) * np.exp(-(((np.arange(200) - peak_day) / 22) ** 2))
        ).tolist()
        for offset, anomaly in {
            -30: None,
            5: ...,
            25: 9 * counts[peak_day + 25],
            30: -40,
        }.items():
            counts[peak_day + offset] = anomaly
        reports += series(name, counts, start="01-01")
    labels = rows_of(wave_phase_labels(spark, datasets(case_reports=reports * 2)))
    phases = {(location, date): phase for location, date, phase, *_ in labels}
    assert len(labels) == len(phases) == len(reports)
    for offset, phase in {
        -68: "quiet",
        -22: "growing",
        0: "peaking",
        24: "declining",
        85: "quiet",
    }.items():
        assert {
            phases[name, on("01-01", peak_day + offset)]
            for name, peak_day in peak_days.items()
        } == {phase}
    assert {
        phase for (location, _), phase in phases.items() if location == "silent"
    } == {"quiet"}


def test_cohort_fit_matches_explicit_synthetic_control_weights(spark):
    rng = np.random.default_rng(3)
    donor_features = rng.normal(size=(40, 3))
    donor_outcomes = rng.normal(size=(40, 2))
    treated_features = rng.normal(size=3)
    rows = [
        (7, *pair) for pair in zip(donor_features.tolist(), donor_outcomes.tolist())
    ]
    donors_df = spark.createDataFrame(
        rows, "week int, traits array<double>, later array<double>"
    )
    [cohort] = fit_cohorts(donors_df, n_traits=3, weeks_after=2).collect()
    # Minimise the squared error plus the L2 penalty on the weights, subject to the weights summing to 1.
    kkt_matrix = np.block(
        [
            [
                donor_features @ donor_features.T + WEIGHT_PENALTY * np.eye(40),
                np.ones((40, 1)),
            ],
            [np.ones(40), 0],
        ]
    )
    weights = np.linalg.solve(kkt_matrix, [*(donor_features @ treated_features), 1])[
        :-1
    ]
    for fit, outcomes in zip(cohort.fits, donor_outcomes.T, strict=True):
        assert fit["mean"] + (
            treated_features - cohort.centre
        ) @ fit.slopes == pytest.approx(weights @ outcomes)
        assert fit.error == pytest.approx(
            np.std(outcomes - donor_features @ fit.slopes)
        )


@pytest.mark.parametrize("share_averted", [0.5, 0])
def test_counterfactual_recovers_simulated_and_null_treatment_effects(
    spark, datasets, share_averted
):
    rng = np.random.default_rng(10)
    reports, measures, untreated_cases = [], [], {}
    dates = [on("03-02", offset) for offset in range(126)]
    for i in range(460):
        country, adoption_date = f"C{i}", on("05-04", 7 * (i % 3)) if i < 40 else None
        # Cases grow in treated countries and in donors with 100 times their case counts, and decline in all others.
        growth_rate = rng.uniform(0.01, 0.025) if i < 160 else rng.uniform(-0.03, -0.01)
        base_cases = rng.uniform(300, 3_000) * (100 if 40 <= i < 160 else 1)
        untreated_cases[country] = pd.Series(
            base_cases * np.exp(growth_rate * (np.arange(126) - 63)), dates
        )
        multipliers = [
            1 - share_averted if adoption_date and date >= adoption_date else 1
            for date in dates
        ]
        reports += series(
            country,
            rng.poisson(untreated_cases[country] * multipliers).tolist(),
            start="03-02",
        )
        measures.append(
            (
                country,
                "MasksMandatory" if adoption_date else "StayHome",
                str(adoption_date or "2020-03-01"),
                "NA",
            )
        )
    data_dir = datasets(case_reports=reports, response_measures=measures)
    weekly_pdf = measure_counterfactual_cases(spark, data_dir).toArrow().to_pandas()
    ground_truth = [
        untreated_cases[row.country][row.week_start :].iloc[:7].sum()
        for row in weekly_pdf.itertuples()
    ]
    assert len(weekly_pdf) == 40 * 4 and set(weekly_pdf["n_donors"]) == {420}
    assert (
        np.abs(np.log(weekly_pdf["counterfactual_cases"] / ground_truth)).mean() < 0.1
    )
    assert weekly_pdf["cases_averted"].sum() / weekly_pdf[
        "counterfactual_cases"
    ].sum() == pytest.approx(share_averted, abs=0.03)


def test_counterfactual_assigns_status_to_every_treated_country(spark, datasets):
    measure_intervals = {
        "open": ("2020-04-06", "NA"),
        "ten days": ("2020-04-06", "2020-04-15"),
        "three days": ("2020-04-06", "2020-04-08"),
        "inverted": ("2020-04-06", "2020-04-05"),
        "undated": ("soon", ""),
        "early": ("2020-03-09", "NA"),
        "late": ("2020-05-25", "NA"),
    }
    reports = [
        row
        for country in measure_intervals
        for row in series(country, [10] * 112, start="03-02")
    ]
    data_dir = datasets(
        case_reports=reports + series("donor", [500] * 70, start="03-02"),
        response_measures=[
            ("donor", "Other", None, None),
            *[
                (country, "M", *interval)
                for country, interval in measure_intervals.items()
            ],
        ],
    )
    result_df = measure_counterfactual_cases(
        spark, data_dir, measure="M", weeks_before=3, weeks_after=2
    )
    assert rows_of(
        result_df.select(
            "country", "status", "week_start", "counterfactual_cases", "n_donors"
        )
    ) == [
        ("early", "too_few_reports", None, None, None),
        ("inverted", "no_valid_interval", None, None, None),
        ("late", "no_donors", None, None, None),
        ("open", "estimated", on("04-06"), pytest.approx(70), 2),
        ("open", "estimated", on("04-13"), pytest.approx(70), 2),
        ("ten days", "estimated", on("04-06"), pytest.approx(70), 2),
        ("three days", "lifted_within_a_week", None, None, 2),
        ("undated", "no_valid_interval", None, None, None),
    ]
