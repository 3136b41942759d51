"""Generate small synthetic epidemic datasets with frequent data quality issues. Malformed records are intentional."""

import datetime
import json
import random

from curvewatch.sources.schemas import CATEGORIES
from tests.support import at, movement, on, report

NAN = float("nan")
# "Ａ" sorts before "\U0001d49c" by code point, but after it in UTF-16.
COUNTRIES = [
    "Indonesia",
    "NA",
    "",
    "Zed",
    "zed ",
    "Émile",
    'Isle "of", Man',
    "Ярь",
    "Ａ",
    "\U0001d49c",
    "Long" * 70,
]
CONTINENTS = ["Asia", "Europe", "Europe", "Europe", "Africa", "North America"]
OTHER_MEASURES = [
    "StayHome",
    "SchoolClosure",
    "GatheringCap50",
    "Facemask",
    "MASKS",
    " StayHome",
    "",
]
MEASURES = ["MasksMandatory"] * 4 + OTHER_MEASURES
BAD_TESTS = [
    None,
    "",
    "NA",
    "NaN",
    "0",
    "00.0",
    "12.5",
    "12.00",
    "-4",
    " 7",
    "7\n",
    "1e3",
    "１２",
    "9" * 16,
]
BAD_PERCENTS = [
    None,
    None,
    "",
    "NA",
    "NaN",
    "12.5",
    "-3.0",
    "<5",
    "+5",
    "−4",
    "5\n",
    " 5",
    "-",
    "-0",
    "007",
    "1" * 10,
]
BAD_DATES = [
    None,
    "",
    "NA",
    "18/06/2020",
    "2020-06-31",
    "2020-6-1",
    "2020-06-01 ",
    "2020-06-01\n",
    "0000-01-01",
    "soon",
]


def generate_messy_datasets(seed: int) -> dict[str, list[tuple]]:
    """Generate shuffled rows for all raw datasets, including duplicates where a dataset allows them."""
    rng = random.Random(seed)
    reports = [
        row
        for index, country in enumerate(COUNTRIES)
        for row in _generate_case_reports(rng, country, index)
    ]
    reports += [
        report("Tiny", day, 1, total, continent="Africa")
        for day, total in (("04-20", 9_999), ("04-21", 9))
    ]
    unkeyed_datasets = {
        "case_reports": reports,
        "case_revisions": [
            _generate_revision(rng, row_id, reports) for row_id in range(400)
        ],
        "response_measures": [_generate_measure(rng) for _ in range(250)],
        "mobility_reports": [
            row
            for country in [*COUNTRIES[:7], "ZED"]
            for row in _generate_mobility_rows(rng, country)
        ],
    }
    unkeyed_datasets["mobility_reports"] += [
        movement("Zed", on("04-01", n), "Stuck", parks=min(n, 4))
        for n in range(0, 40, 2)
    ]
    unkeyed_datasets["response_measures"] += [
        ("Zed", "StayHome", "9999-12-30", "9999-12-31")
    ]
    datasets = {
        name: rows + rng.choices(rows, k=len(rows) // 5)
        for name, rows in unkeyed_datasets.items()
    }
    exported_reports = reports[:900] + rng.choices(reports, k=150)
    datasets["case_documents"] = [
        (row_id, _document(rng, row)) for row_id, row in enumerate(exported_reports)
    ]
    datasets["measure_notices"] = [
        _generate_notice(rng, row_id) for row_id in range(80)
    ]
    datasets["mobility_lines"] = [
        _generate_mobility_line(rng, row_id, unkeyed_datasets["mobility_reports"])
        for row_id in range(300)
    ]
    datasets["population_estimates"] = [
        _generate_population_estimate(rng, row_id) for row_id in range(50)
    ]
    for rows in datasets.values():
        rng.shuffle(rows)
    return datasets


def _inject_noise(rng, value, replacements, probability=0.1):
    return rng.choice(replacements) if rng.random() < probability else value


def _generate_case_reports(rng, country, index):
    day = on("2019-12-25", rng.randrange(60))
    total_cases = 0
    last_day = on("08-13", -9 * (index % 4 == 3))
    while day <= last_day:
        is_zero_run = rng.random() < 0.45
        max_cases = rng.choice([8, 9, 400, 2500])
        for _ in range(rng.choice([3, 13, 14, 15, 16, 30])):
            new_cases = _inject_noise(
                rng,
                0 if is_zero_run else rng.randint(max_cases // 2, max_cases),
                [None, NAN, -30, 20 * max_cases],
                0.03,
            )
            total_cases += new_cases if isinstance(new_cases, int) else 0
            if day <= last_day and rng.random() > 0.015:
                total_tests = (
                    None
                    if index % 5 == 2
                    else _inject_noise(
                        rng, f"{abs(total_cases) * 9}.0", BAD_TESTS + ["3"], 0.5
                    )
                )
                default_continent = CONTINENTS[index % 6] if index != 10 else ""
                continent = _inject_noise(
                    rng, default_continent, [None, "", "europe", "NA"], 0.03
                )
                yield report(
                    country,
                    day,
                    new_cases,
                    _inject_noise(rng, total_cases, [None, 49, total_cases // 2], 0.04),
                    total_tests,
                    continent,
                )
            day += datetime.timedelta(1)


def _generate_revision(rng, row_id, reports):
    location, continent, date, *_ = rng.choice(reports[::25])
    issued_at = at("08-14 00:00") + datetime.timedelta(
        days=rng.choice([0, 0, 0, 6, 15]),
        minutes=30 * rng.randrange(48),
        microseconds=rng.choice([0, 0, 1]),
    )
    row = report(
        location,
        _inject_noise(rng, date, [on("08-06"), on("08-07"), on("08-20")], 0.3),
        rng.choice([None, NAN, -2, 0, 77]),
        rng.choice([None, 500]),
        rng.choice(BAD_TESTS),
        _inject_noise(rng, continent, [None, "", "Asia"], 0.3),
    )
    return row_id * 7919 % 401, issued_at, *row, rng.random() < 0.25


def _generate_measure(rng):
    start = on("03-01", 5 * rng.randrange(33))
    duration = datetime.timedelta(rng.choice([-1, 0, 4, 9, 40]))
    end = _inject_noise(rng, str(start + duration), [*BAD_DATES, "2021-02-01"], 0.35)
    misspelt_countries = [" Zed", "E\N{COMBINING ACUTE ACCENT}mile", "ЯРЬ", "Nowhere"]
    country = _inject_noise(rng, rng.choice(COUNTRIES), misspelt_countries)
    return (
        country,
        rng.choice(MEASURES),
        _inject_noise(rng, str(start), [*BAD_DATES, "2202-03-01"] * 2, 0.15),
        end,
    )


def _generate_notice(rng, row_id):
    days = [
        _inject_noise(rng, on("04-20", rng.randrange(45)), [None])
        for _ in range(rng.randrange(60))
    ]
    return (
        row_id,
        rng.choice(COUNTRIES),
        rng.choice(MEASURES),
        _inject_noise(rng, days, [None, []]),
    )


def _generate_population_estimate(rng, row_id):
    year = rng.choice([None, 2015, 2020, 2020, 2021])
    population = rng.choice([None, 0, -1, 3_000, 3_000, 70_001])
    return row_id, rng.choice([*COUNTRIES[:9], "ZED"]), year, population


def _generate_mobility_rows(rng, country):
    areas = [
        (None, None),
        ("North", None),
        ("North", 'Old "Town", A'),
        (None, "North"),
        ("NA", None),
        (" ", ""),
    ]
    for region, district in areas[: rng.randint(2, 6)]:
        baseline, missing_categories = rng.choice([-70, -45, 10]), rng.sample(
            CATEGORIES, rng.choice([0, 0, 2])
        )
        for offset in [*range(0, 180, 4), *range(60, 110)]:
            values = {
                name: _inject_noise(
                    rng, baseline + rng.randint(-6, 6), BAD_PERCENTS, 0.06
                )
                for name in CATEGORIES
            }
            area_names = [name or rng.choice([None, ""]) for name in (region, district)]
            yield movement(
                country,
                on("02-15", offset),
                *area_names,
                **values | dict.fromkeys(missing_categories, ""),
            )
            if rng.random() < 0.1:
                yield movement(
                    country,
                    on("02-15", offset),
                    region,
                    district,
                    **values | dict.fromkeys(missing_categories),
                )


def _document(rng, row):
    location, continent, date, new_cases, total_cases, total_tests = row
    time_of_day = _inject_noise(
        rng,
        "00:00:00Z",
        ["23:30:00-02:00", "00:15:00.250+05:30", "00:00:00", "25:00:00Z"],
        0.03,
    )
    malformed_counts = [str(new_cases), "12.0", 12.5, "", True, [1]]
    count = (
        {"$numberDouble": "NaN"}
        if new_cases is NAN
        else _inject_noise(rng, new_cases, malformed_counts, 0.02)
    )
    document = {
        "location": _inject_noise(rng, location, [None, 7, {"name": location}], 0.02),
        "continent": _inject_noise(rng, continent, [3, False]),
        "date": _inject_noise(
            rng,
            {"$date": f"{date}T{time_of_day}"},
            [str(date), {"$date": 1585699200000}, None],
            0.02,
        ),
        "new_cases": count,
        _inject_noise(rng, "total_cases", ["Total_Cases"], 0.02): total_cases,
        "total_tests": total_tests,
    }
    text = json.dumps(document, ensure_ascii=rng.random() < 0.5)
    return _inject_noise(
        rng,
        text,
        [
            None,
            "",
            text[:-9],
            text + "}",
            text + text,
            f"[{text}]",
            "null",
            f" {text} ",
        ],
        0.04,
    )


def _generate_mobility_line(rng, row_id, mobility_rows):
    row = rng.choice(mobility_rows[::40])
    fields = [str(value or "") for value in row[:4]] + [
        rng.choice(["-12", "3", "", "12.5"]) for _ in CATEGORIES
    ]
    fields[3] = _inject_noise(
        rng, fields[3], ["2020-02-30", "08/09/2020", "", "2020-08-21"], 0.2
    )
    quoted_fields = [
        (
            '"' + field.replace('"', '""') + '"'
            if '"' in field or "," in field or rng.random() < 0.2
            else field
        )
        for field in fields
    ]
    line = ",".join(quoted_fields)
    malformed_lines = [
        None,
        "",
        line + ",1",
        '"' + line,
        line + '"',
        "a" + line,
        "country_region,date",
        '"country_region"',
    ]
    return (
        row_id,
        rng.choice([on("08-17"), on("08-24")]),
        _inject_noise(rng, line, malformed_lines, 0.2),
    )
