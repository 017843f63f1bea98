"""Check physical plan properties that affect performance on a cluster."""

from __future__ import annotations

import re

import pytest

from parcelflow.feeds import SOLD
from parcelflow.functions.geometry import is_plausible_location, make_point
from parcelflow.jobs import all_jobs
from parcelflow.months import MonthRange
from parcelflow.operators.districts import districts_by_row
from parcelflow.operators.metrics import with_market_metrics
from parcelflow.operators.quality import flag_quality
from parcelflow.operators.rates import attach_monthly_rate
from parcelflow.operators.records import filter_property_type
from parcelflow.plans import inputs
from parcelflow.sources.deliveries import open_delivery
from parcelflow.sources.monthly_files import align_records, select_monthly_files
from tests.support import configured, get_executed_plan, recorded_plans


@pytest.fixture(autouse=True)
def as_if_tables_were_large(spark):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


def test_sales_scan_prunes_columns_and_pushes_down_residential_filter(
    spark, awkward_dir
):
    plan = get_executed_plan(inputs.sales(spark, awkward_dir, "close_price"))
    assert "EqualTo(property_type,Residential)" in plan
    assert "ReadSchema: struct<close_price:string,property_type:string>" in plan


def test_location_filter_does_not_reparse_coordinates(spark, awkward_dir):
    sales = inputs.sales(spark, awkward_dir, "longitude", "latitude")
    assert (
        get_executed_plan(sales.where(is_plausible_location(make_point()))).count(
            "RLIKE"
        )
        == 2
    )


def test_rates_flags_metrics_and_districts_do_not_shuffle_sales(spark, awkward_dir):
    sales = inputs.residential(spark, awkward_dir, SOLD)
    enriched = attach_monthly_rate(
        sales, inputs.load_rate_series(spark, awkward_dir), "close_date"
    )
    with_metrics = with_market_metrics(flag_quality(enriched))
    plan = get_executed_plan(
        districts_by_row(with_metrics, inputs.unified_districts(spark, awkward_dir))
    )
    assert plan.count("BroadcastHashJoin") == 2
    assert re.findall(r"Exchange hashpartitioning.*\n.*partial_avg\((\w+)", plan) == [
        "rate_pct"
    ]
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan


@pytest.mark.parametrize("name", ["rows_per_file", "file_column_layouts"])
def test_files_of_all_layouts_are_parsed_in_one_pass(spark, awkward_dir, name):
    assert (
        get_executed_plan(all_jobs()[name](spark, awkward_dir)).count(
            "regexp_extract_all("
        )
        == 1
    )


def test_filter_on_aligned_records_does_not_reparse_lines(spark, awkward_dir):
    delivery = open_delivery(spark, awkward_dir)
    files = select_monthly_files(delivery, MonthRange())
    records = align_records(
        delivery.records(files), files, {"PropertyType": "property_type"}
    )
    assert (
        get_executed_plan(filter_property_type(records)).count("regexp_extract_all(")
        == 1
    )


def test_top_agents_applies_window_group_limit_before_shuffle(spark, awkward_dir):
    plan = get_executed_plan(all_jobs()["top_listing_agents"](spark, awkward_dir))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_reconciliation_join_reuses_existing_partitioning(spark, awkward_dir):
    assert (
        get_executed_plan(all_jobs()["feed_reconciliation"](spark, awkward_dir)).count(
            "Exchange"
        )
        == 2
    )


def test_listing_stage_export_scans_each_csv_table_once(spark, awkward_dir):
    with recorded_plans(spark) as plans:
        all_jobs()["export_listing_stages"](spark, awkward_dir).collect()
    assert sum("Scan text" in plan for plan in plans) == 3


def get_sales_scan_plans(spark, data_dir, job_name):
    with recorded_plans(spark) as plans:
        all_jobs()[job_name](spark, data_dir).collect()
    return [plan for plan in plans if "sold_records.parquet" in plan]


def test_deduplication_scans_and_groups_sales_once(spark, awkward_dir):
    assert len(get_sales_scan_plans(spark, awkward_dir, "deduplicate_sold")) == 1


def test_validation_reads_all_columns_once(spark, awkward_dir):
    _, second_plan = get_sales_scan_plans(spark, awkward_dir, "validate_sold")
    assert "ReadSchema: struct<property_type:string>" in second_plan


def test_market_features_sizes_grid_without_reading_coordinates(spark, awkward_dir):
    first_plan, _ = get_sales_scan_plans(spark, awkward_dir, "sold_market_features")
    assert "ReadSchema: struct<property_type:string>" in first_plan
