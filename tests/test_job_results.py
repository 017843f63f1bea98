"""Test that every job with a SQL spec returns the same result as its spec."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from parcelflow.jobs import all_jobs
from parcelflow.sql_specs import has_spec
from tests.support import assert_matches_spec, data_folder, low_size_limits

JOBS = all_jobs()
JOBS_WITH_SPECS = [name for name in JOBS if has_spec(name)]


@pytest.fixture(scope="module", params=["awkward", "sf0.01"])
def comparisons(request, spark, awkward_dir):
    """Compare the selected jobs with their SQL specs concurrently, since each uses few cores."""
    folder = awkward_dir if request.param == "awkward" else data_folder(request.param)
    selected_tests = {item.name for item in request.session.items}

    def check_job(name: str) -> None:
        assert_matches_spec(JOBS[name](spark, folder), name, folder)

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(check_job, name)
            for name in JOBS_WITH_SPECS
            if f"test_result[{request.param}-{name}]" in selected_tests
        }


@pytest.mark.parametrize("name", JOBS_WITH_SPECS)
def test_result(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "name",
    [
        "attach_district_by_key",
        "geography_rollup",
        "listing_status_history",
        "office_market_share",
        "property_identity",
        "relisting_spells",
        "segment_by_county",
    ],
)
def test_result_matches_spec_when_oversized_groups_are_split(spark, awkward_dir, name):
    with low_size_limits(spark, rows=3):
        assert_matches_spec(JOBS[name](spark, awkward_dir), name, awkward_dir)
