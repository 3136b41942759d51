"""Cross-checks of jobs on sample, messy and empty data. Jobs with no DuckDB query must return finite values."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from curvewatch.crosscheck import statements
from curvewatch.jobs import all_jobs
from tests.messy_data import generate_messy_datasets
from tests.support import write_datasets


@pytest.fixture(scope="module", params=["sample", "messy", "empty"])
def data_dir(request, tmp_path_factory):
    if request.param == "sample":
        return request.getfixturevalue("sample_dir")
    rows = generate_messy_datasets(seed=1) if request.param == "messy" else {}
    return write_datasets(tmp_path_factory.mktemp(request.param), **rows)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield the selected jobs' futures by name. Jobs run concurrently because one alone leaves most cores idle."""
    tests = [
        item
        for item in request.session.items
        if item.module is request.module and "name" in item.fixturenames
    ]
    job_names = dict.fromkeys(item.callspec.params["name"] for item in tests)
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(
                lambda job: job(spark, data_dir).toArrow(), all_jobs()[name]
            )
            for name in job_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in all_jobs() if name not in statements()]
)
def test_model_job_returns_finite_values(results, name):
    for row in results[name].result().to_pylist():
        assert all(
            abs(value) < float("inf")
            for value in row.values()
            if isinstance(value, float)
        )
