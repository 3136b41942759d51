"""Tests for column expressions, using synthetic and deliberately malformed values."""

import itertools

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, transform
from pyspark.sql.types import DateType, DoubleType, LongType, VariantType

from curvewatch.functions import parsing
from curvewatch.functions.arrays import sorted_median
from curvewatch.functions.csv_records import split_csv_line, unquote
from curvewatch.functions.dates import (
    day,
    parse_instant,
    utc_day,
    utc_hour,
    week_number,
    week_start,
)
from curvewatch.functions.json_records import (
    json_string,
    json_whole_number,
    parse_json_line,
)
from curvewatch.functions.sequences import find_optimal_segments, isotonic_fit
from curvewatch.functions.text import contains_keyword, fold_name
from curvewatch.sources.schemas import schema_of
from tests.support import at, in_order, on


@pytest.fixture
def evaluate(spark):
    def apply_to_values(column_fn, values):
        df = spark.createDataFrame(pa.table({"value": list(values)}))
        return [
            result
            for (result,) in in_order(
                df.select(column_fn(col("value")).alias("result"))
            )
        ]

    return apply_to_values


@pytest.fixture
def check(evaluate):
    def assert_outputs(column_fn, expected):
        assert dict(zip(expected, evaluate(column_fn, expected))) == expected

    return assert_outputs


def parse_json_field(value):
    return parse_json_line(value, schema_of(a=VariantType()))["a"]


def test_parse_test_count(check):
    missing = dict.fromkeys(
        [None, "", "NA", "NaN", "12.5", "12.00", "-1", " 12", "12\n", "１２", "1" * 16]
    )
    check(
        parsing.parse_test_count,
        {"12": 12, "12.0": 12, "000": 0, "9" * 15: 10**15 - 1} | missing,
    )


def test_parse_percent(check):
    missing = dict.fromkeys(
        [None, "", "-", "+5", "-3.0", "−3", "5%", "<5", "5\n", "1" * 10]
    )
    check(
        parsing.parse_percent,
        {"-7": -7, "007": 7, "-0": 0, "-999999999": -999_999_999} | missing,
    )


def test_parse_day(check):
    malformed = ["2020-6-1", "2020-06", "2020-06-01 ", "2020-06-01T"]
    missing = dict.fromkeys([None, "NA", "2021-02-29", "0000-01-01", *malformed])
    check(
        parsing.parse_day,
        {"2020-02-29": on("02-29"), "0001-01-01": on("0001-01-01")} | missing,
    )


def test_convert_or_default_preserves_nulls(check):
    expected = {"-7": -7, "": 0, "12.5": 0, None: None}
    check(
        lambda value: parsing.convert_or_default(value, parsing.parse_percent, 0),
        expected,
    )


def test_missing_value_markers_become_null(check, evaluate):
    missing = dict.fromkeys(["", "NA", "NaN", None])
    check(
        lambda value: parsing.text_to_type(value, LongType()),
        {"12.0": 12, "-3": -3, "12.5": None} | missing,
    )
    check(
        lambda value: parsing.text_to_type(value, DoubleType()),
        {"12.5": 12.5} | missing,
    )
    check(
        lambda value: parsing.text_to_type(value, DateType()),
        {"2020-04-01": on("04-01")} | missing,
    )
    check(parsing.blank_to_null, {"": None, "NA": "NA", " ": " "})
    assert evaluate(parsing.whole_count, [float("nan"), None, -3.0, -0.0]) == [
        None,
        None,
        -3,
        0,
    ]


def test_timestamps_are_truncated_to_utc_date(check):
    check(
        lambda value: utc_day(parse_instant(value)),
        {
            "2020-04-01T23:59:59.999Z": on("04-01"),
            "2020-04-01T23:30:00-02:00": on("04-02"),
            "2020-04-01T00:15+0530": on("03-31"),
            "1969-12-31T23:59:59.5Z": on("1969-12-31"),
            "2020-04-01T00:00:00": None,
            "2020-02-30T00:00:00Z": None,
            "2020-04-01T25:00:00Z": None,
            "2020-04-01": None,
        },
    )


def test_truncates_to_hour_and_week_start(check):
    check(utc_hour, {at("08-14 10:59:59"): at("08-14 10:00")})
    week_starts = {
        on("2019-12-31"): on("2019-12-30"),
        on("01-05"): on("2019-12-30"),
        on("01-06"): on("01-06"),
    }
    check(lambda value: week_start(week_number(value)), week_starts)


def test_invalid_date_parameter_fails_fast(spark):
    with pytest.raises(ValueError):
        day("2020-02-30")


def test_keyword_matching_ignores_ascii_case_only(check):
    kelvin_sign = "\N{KELVIN SIGN}"
    expected = {"FaceMASKs": True, f"mas{kelvin_sign}": False, "mas k": False}
    check(lambda value: contains_keyword(value, "mask"), expected)
    check(
        lambda value: contains_keyword(value, "a.%b (c"),
        {"A.%B (C": True, "ax%b (c": False},
    )


def test_name_normalization(check):
    check(
        fold_name,
        {"  E\N{COMBINING ACUTE ACCENT}MILE ": "émile", "\tA": "\ta", "ЯРЬ": "ярь"},
    )


def test_median_of_sorted_array(evaluate):
    assert evaluate(sorted_median, [[1, 2, 9], [1, 2, 3, 9], [4], []]) == [
        2.0,
        2.5,
        4.0,
        None,
    ]


def test_json_line_must_be_exactly_one_object(check):
    valid = ['{"a":1}', ' {"b":[{}]} ', "{}", '{"_seal":"x"}']
    invalid = [
        None,
        "",
        "null",
        "7",
        '"a"',
        '[{"a":1}]',
        '{"a":1',
        '{"a":1}}',
        '{"a":1} x',
        '{"a":1}{"a":1}',
    ]
    invalid += [
        '{"a":1},{"a":1}',
        '{"a":1}]}',
        '{"a":1},{"_seal":0}]}',
        "{'a':1}",
        '{"a":01}',
        '{"a":NaN}',
        '{"b":1,}',
    ]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    check(
        lambda line: parse_json_line(line, schema_of(a=VariantType())).isNotNull(),
        expected,
    )


def test_parses_json_integers(check):
    valid = {
        "12": 12,
        "12.0": 12,
        '"-3"': -3,
        '"12.00"': 12,
        "1e2": 100,
        "1.5e10": 15 * 10**9,
        "-0.0": 0,
    }
    valid["9007199254740993.0"] = 9007199254740993
    invalid = dict.fromkeys(
        [
            "12.5",
            '"12.5"',
            '""',
            '" 1"',
            '"1e2"',
            "1e-1",
            "1e30",
            "true",
            "null",
            "[1]",
            '{"b":1}',
        ]
    )
    check(
        lambda line: json_whole_number(parse_json_field(line)),
        {f'{{"a":{k}}}': v for k, v in (valid | invalid).items()},
    )


def test_parses_json_strings(check):
    expected = {
        '{"a":"\\u00e9\\""}': 'é"',
        '{"a":"7"}': "7",
        '{"a":7}': None,
        '{"a":""}': None,
        '{"A":"x"}': None,
    }
    check(lambda line: json_string(parse_json_field(line)), expected)


def test_parses_csv_records(check):
    valid = {
        'a,"b,""c""",': ["a", 'b,"c"', ""],
        ",a,,": ["", "a", "", ""],
        '"a",' * 20_000: ["a"] * 20_000 + [""],
        ' a ,"",\\': [" a ", "", "\\"],
        '"' + '""' * 50_000 + '",,': ['"' * 50_000, "", ""],
    }
    invalid = dict.fromkeys(['a,b"b,c', 'a,"b,c', 'a,"b"b,c', 'a, "b",c'])
    check(
        lambda line: transform(split_csv_line(line), lambda field: unquote(field)),
        valid | invalid,
    )


def test_isotonic_fit(evaluate):
    fits = evaluate(
        isotonic_fit, [[1, 5, 3, 8], [3, 2, 1], [1, 1, 2], [7], [5, 6, 7, 0]]
    )
    assert fits == [[1, 4, 4, 8], [2, 2, 2], [1, 1, 2], [7], [4.5] * 4]


def squared_error(values, starts):
    return sum(
        ((segment - segment.mean()) ** 2).sum()
        for segment in np.split(np.array(values), starts[1:])
    )


def test_optimal_segments_match_brute_force(evaluate):
    rng = np.random.default_rng(3)
    curves = [
        (rng.integers(-5, 40, size) + shift).tolist()
        for size in range(1, 15)
        for shift in (0, 10**9)
    ]
    curves.append([4] * 9)
    for values, result in zip(
        curves, evaluate(lambda value: find_optimal_segments(value, 4), curves)
    ):
        n_segments = min(4, len(values))
        candidates = [
            [0, *splits]
            for splits in itertools.combinations(range(1, len(values)), n_segments - 1)
        ]
        assert result["starts"] in candidates
        assert result["squared_error"] == pytest.approx(
            squared_error(values, result["starts"])
        )
        assert result["squared_error"] == pytest.approx(
            min(squared_error(values, starts) for starts in candidates)
        )


def test_optimal_segments_when_series_needs_batched_cost_computation(evaluate):
    step_series = [0] * 900 + [9] * 1500 + [2] * 1 + [30] * 700
    [result] = evaluate(lambda value: find_optimal_segments(value, 4), [step_series])
    assert result == {"starts": [0, 900, 2400, 2401], "squared_error": 0}
