"""Test that sketch estimates stay within their documented error bounds."""

from __future__ import annotations

import math

import pytest

from parcelflow.feeds import KEY_MEASURES
from parcelflow.plans import estimates
from parcelflow.plans.brokerages import AGENT_KEY
from parcelflow.plans.dashboards import dashboard_sample
from parcelflow.sql_specs import build_spec_query
from tests.support import data_folder, run_duckdb_query


@pytest.fixture(scope="module", params=["awkward", "sf0.1"])
def folder(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else data_folder(request.param)


@pytest.fixture(scope="module")
def residential(folder):
    return run_duckdb_query(folder, build_spec_query("residential")).to_pandas()


@pytest.fixture(scope="module")
def sales(residential):
    return residential[residential.dataset == "sold"]


def assert_near_rank(estimate, values, quantile, rank_error):
    ordered = sorted(values.dropna())
    min_rank = max(math.floor((quantile - rank_error) * len(ordered)), 1)
    max_rank = min(math.ceil((quantile + rank_error) * len(ordered)) + 1, len(ordered))
    assert (
        ordered[min_rank - 1] <= estimate <= ordered[max_rank - 1]
        if ordered
        else estimate is None
    )


def test_approx_numeric_profile(spark, folder, residential):
    groups = dict(list(residential.groupby(["dataset", "file_month"])))
    groups |= {
        (dataset, "all"): rows for dataset, rows in residential.groupby("dataset")
    }
    profile = estimates.approx_numeric_profile(spark, folder).collect()
    assert len(profile) == len(groups) * len(KEY_MEASURES)
    for row in profile:
        values = groups[row.dataset, row.file_month][row.field_name]
        exact_stats = (values.count(), values.min(), values.max())
        assert (row.value_count, row.min_value, row.max_value) == exact_stats
        for name, quantile in {
            "p25": 0.25,
            "p50": 0.5,
            "p75": 0.75,
            "p99": 0.99,
        }.items():
            assert_near_rank(row[name], values, quantile, 0.005)


def test_approx_county_segments(spark, folder, sales):
    sales_by_county = dict(list(sales.groupby("county_or_parish")))
    segments = estimates.approx_county_segments(spark, folder).collect()
    assert len(segments) == len(sales_by_county)
    for row in segments:
        county_sales = sales_by_county[row.county_or_parish]
        assert row.sale_count == county_sales.close_price.count()
        for column in ("close_price", "price_per_sqft", "price_ratio"):
            assert_near_rank(row[f"median_{column}"], county_sales[column], 0.5, 0.01)


def test_approx_outlier_bounds(spark, folder, sales):
    bounds = estimates.approx_outlier_bounds(spark, folder).collect()
    assert tuple(row.field_name for row in bounds) == KEY_MEASURES
    for row in bounds:
        values = sales[row.field_name]
        assert_near_rank(row.q1, values, 0.25, 0.001)
        assert_near_rank(row.q3, values, 0.75, 0.001)
        assert row.upper_bound == row.q3 + 1.5 * (row.q3 - row.q1)
        assert (
            row.flagged_rows
            == ((values < row.lower_bound) | (values > row.upper_bound)).sum()
        )


def test_approx_active_agents(spark, folder, residential):
    listings = residential[residential.dataset == "listings"]
    listings = listings[["county_or_parish", "file_month", *AGENT_KEY]].dropna()
    agents_by_group = {}
    for county, month, *agent_key in listings.itertuples(index=False):
        rollup_groups = [
            ("county", county, None),
            ("month", None, month),
            ("all", None, None),
        ]
        for group in (("county_month", county, month), *rollup_groups):
            agents_by_group.setdefault(group, []).append(tuple(agent_key))
    estimated = estimates.approx_active_agents(spark, folder).collect()
    assert len(estimated) == len(agents_by_group)
    for row in estimated:
        agent_keys = agents_by_group[row[:3]]
        assert row.row_count == len(agent_keys)
        assert row.agents == pytest.approx(len(set(agent_keys)), rel=0.05, abs=2)


def test_dashboard_sample_is_representative_by_county_and_month(spark, folder, sales):
    sample = dashboard_sample(spark, folder).toPandas()
    county_weights = sample.groupby(
        "county_or_parish", dropna=False
    ).sample_weight.sum()
    county_counts = sales.groupby("county_or_parish", dropna=False).size()
    assert county_weights.to_numpy() == pytest.approx(county_counts.to_numpy())
    for month, share in sales.file_month.value_counts(normalize=True).items():
        expected = share * len(sample)
        assert (
            abs((sample.file_month == month).sum() - expected)
            <= 5 * math.sqrt(expected) + 2
        )
