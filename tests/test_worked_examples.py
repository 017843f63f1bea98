"""Test jobs on small edge-case datasets against hand-calculated results."""

from __future__ import annotations

import json
import math
from datetime import date, datetime

import pytest

from parcelflow.jobs import all_jobs
from tests.support import assert_same_rows, make_residential_records, write_tables

METRES_PER_DEGREE = math.radians(6378137)


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name, options=None, **tables):
        return all_jobs()[name](
            spark, write_tables(tmp_path, **tables), **(options or {})
        )

    return run_job


def records(columns: str, *rows) -> list[dict]:
    return make_residential_records(*(dict(zip(columns.split(), row)) for row in rows))


def make_price_records(*prices) -> list[dict]:
    return records("close_price", *([str(price)] for price in prices))


def rates(*monthly_rates) -> list[dict]:
    return [
        {"observation_date": date(*year_month, 4), "rate_pct": rate}
        for year_month, rate in monthly_rates
    ]


def make_bbox_ring(west, east, south=-1, north=1) -> list:
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def polygon(*rings) -> dict:
    return {"type": "Polygon", "coordinates": rings}


def make_boundary_file_record(file_name, *features, crs=None) -> dict:
    document = {
        "features": [
            {"properties": properties, "geometry": geometry}
            for properties, geometry in features
        ]
    }
    if crs:
        document["crs"] = {"properties": {"name": crs}}
    return {"file_name": file_name, "geojson": json.dumps(document, indent=1)}


def test_feed_run_is_complete_only_without_gaps_failures_or_trailing_next_link(run):
    next_link_body = '{"value": [{}, {}], "@odata.nextLink": "x"}'
    final_body = '{"value": [{}]}'
    pages = [
        (1, 1, 1, 200, next_link_body),
        (2, 1, 2, 200, final_body),
        (2, 1, 2, 200, final_body),
        (3, 2, 1, 200, next_link_body),
        (4, 3, 1, 200, next_link_body),
        (5, 3, 3, 200, "{}"),
        (6, 4, 1, 500, final_body),
    ]
    columns = ("page_id", "run_id", "page_no", "http_status", "body_json")
    common_fields = {
        "feed": "sold",
        "request_month": "202401",
        "fetched_at": datetime(2024, 2, 1),
    }
    audit_df = run(
        "feed_run_audit",
        feed_pages=[common_fields | dict(zip(columns, page)) for page in pages],
    )
    assert_same_rows(
        audit_df.drop("feed", "request_month"),
        [
            (1, 2, 0, 3, 2, True),
            (2, 1, 0, 2, 1, False),
            (3, 2, 0, 2, 3, False),
            (4, 1, 1, 0, 1, False),
        ],
    )


def test_inventory_includes_entries_and_excludes_exits_on_last_day_of_month(run):
    listings = records(
        "listing_key county_or_parish listing_contract_date mls_status contract_status_change_date",
        ("a", "X", "2024-01-31 23:00:00", "Active", "2024-02-01"),
        ("b", "X", "2024-01-21", "Expired", "2024-02-29"),
    )
    sales = records("listing_key close_date", ("a", "2024-03-01"))
    inventory_df = run("active_inventory", listing_records=listings, sold_records=sales)
    assert_same_rows(
        inventory_df, [("X", "2024-01", 2, 5.0), ("X", "2024-02", 1, 29.0)]
    )


def test_cohort_conversion_uses_earliest_close_on_or_after_listing_date(run):
    listings = records(
        "listing_key listing_contract_date", *zip("abcc", ["2024-01-01"] * 4)
    )
    sales = records(
        "listing_key close_date",
        ("a", "2024-01-31"),
        ("a", "2024-06-01"),
        ("b", "2023-12-31"),
        ("b", "2024-02-01"),
    )
    cohorts_df = run(
        "listing_cohort_conversion", listing_records=listings, sold_records=sales
    )
    assert_same_rows(cohorts_df, [("2024-01", 3, 2, 1, 2, 2, 30.5)])


def test_market_trends_exclude_outliers_and_compare_year_over_year(run):
    sales = records(
        "close_date close_price living_area",
        ("2024-01-01", "100", "10"),
        ("2024-01-31", "200", None),
        ("2025-01-15", "300", "10"),
        ("2025-01-16", "701", "10"),
        (None, "400", "10"),
    )
    weekly_rates = rates(((2025, 1), 7.0))
    assert_same_rows(
        run("monthly_market_trends", sold_records=sales, mortgage_rates=weekly_rates),
        [
            ("2024-01", 2, 300.0, 150.0, 10.0, None, None, None),
            ("2025-01", 1, 300.0, 300.0, 30.0, None, 2.0, 7.0),
        ],
    )


def test_rolling_median_uses_individual_sales_and_covers_empty_months(run):
    sales = records(
        "county_or_parish close_date close_price",
        ("X", "2023-11-01", "1"),
        ("X", "2023-11-02", "2"),
        ("X", "2024-01-31", "10"),
        ("X", "2023-10-31", "99"),
        ("X", "2024-01-01", "0"),
    )
    assert_same_rows(
        run("rolling_county_prices", sold_records=sales),
        [
            ("X", "2024-01", 1, 3, 2.0),
            ("X", "2024-02", 0, 1, 10.0),
            ("X", "2024-03", 0, 1, 10.0),
        ],
    )


def test_correlation_requires_three_months_with_rates_and_nonzero_variance(run):
    monthly_prices = [
        ("X", 1, "30"),
        ("X", 2, "10"),
        ("X", 3, "20"),
        ("X", 4, "99"),
        ("Y", 1, "1"),
    ]
    sales = records(
        "county_or_parish close_date close_price",
        *(
            (county, f"2024-0{month}-01", price)
            for county, month, price in monthly_prices
        ),
    )
    weekly_rates = rates(
        ((2024, 1), 5.0), ((2024, 2), 6.0), ((2024, 3), 7.0), ((2024, 4), None)
    )
    result_df = run("rate_sensitivity", sold_records=sales, mortgage_rates=weekly_rates)
    assert_same_rows(result_df, [("X", 3, None, -0.5), ("Y", 1, None, None)])


def test_coordinate_imputation_prefers_address_over_postal_code(run):
    columns = "postal_code unparsed_address latitude longitude"
    geocoded_listings = records(
        columns,
        ("1", "Elm  St", "34", "-118"),
        ("1", "ELM ST ", "35", "-119"),
        ("1", "", "90", "-180"),
    )
    sales = records(
        columns,
        ("1", "elm st", "0", "-118"),
        ("1", "", "34", "118"),
        ("", "elm st", None, None),
    )
    assert_same_rows(
        run(
            "fill_missing_coordinates",
            sold_records=sales,
            listing_records=geocoded_listings,
        ),
        [
            (1, "address", 34.5, -118.5, 2),
            (2, "postal_code", 35.0, -119.0, 3),
            (3, "none", None, None, 0),
        ],
    )


def test_outlier_trimming_iterates_until_convergence(run):
    passes_df = run(
        "repeated_outlier_trim", sold_records=make_price_records(1, 2, 3, 4, 8, 100)
    )
    assert_same_rows(
        passes_df,
        [
            (1, 6, 1, 14.125, None, None),
            (2, 5, 1, 7.0, None, None),
            (3, 4, 0, 5.5, None, None),
        ],
    )


def test_outlier_bounds_and_baseline_median_include_invalid_values(run):
    assert_same_rows(
        run("median_shift", sold_records=make_price_records(0, 0, 4, 6, 15)),
        [
            ("close_price", 4.0, 6.0, 50.0),
            ("living_area", None, None, None),
            ("days_on_market", None, None, None),
        ],
    )


def test_funnel_counts_each_dropped_row_in_one_stage(run):
    sales = make_price_records(0, 2, 3, 4, 8, "unknown", 1, 1)
    sales[-1]["property_type"], sales[-2]["property_type"] = None, "residential"
    assert_same_rows(
        run("sold_row_funnel", sold_records=sales),
        [
            (1, "residential", 8, 6, 2, 25.0),
            (2, "valid", 6, 5, 1, 100 / 6),
            (3, "within_bounds", 5, 4, 1, 20.0),
        ],
    )


def test_unnamed_boundary_labels_fall_back_to_first_property(run, output):
    multipolygon = {
        "type": "MultiPolygon",
        "coordinates": [
            [make_bbox_ring(0, 3), make_bbox_ring(1, 2)],
            [make_bbox_ring(5, 6)],
        ],
    }
    boundary_file = make_boundary_file_record(
        "old",
        ({"Code": "h", "DistrictType": "High"}, multipolygon),
        ({"DistrictType": "Unified", "Code": "u"}, multipolygon),
        ({"DistrictType": "Unified"}, None),
    )
    result_df = run(
        "read_boundary_files",
        {"output_dir": output.path},
        boundary_files=[boundary_file],
    )
    assert_same_rows(
        result_df,
        [
            ("old", 2, "u", "EPSG:4326", "MultiPolygon", 2, 1, 15),
            ("old", 3, None, "EPSG:4326", None, 0, 0, 0),
        ],
    )
    assert output.read_report("boundary_files") == {
        "districts": 3,
        "unified_districts": 2,
    }


def test_boundary_editions_count_only_interior_sales_regardless_of_crs(run):
    unified_properties = {"DistrictType": "Unified"}
    mercator_polygon = polygon(
        make_bbox_ring(*(METRES_PER_DEGREE * degrees for degrees in (1.5, 3, -1, 1)))
    )
    boundary_files = [
        make_boundary_file_record(
            "degrees",
            (unified_properties, polygon(make_bbox_ring(0, 2))),
            (unified_properties, None),
            crs="EPSG:4269",
        ),
        make_boundary_file_record(
            "metres", (unified_properties, mercator_polygon), crs="ESRI:102100"
        ),
    ]
    sales = records(
        "longitude latitude close_price",
        ("1", "0", "10"),
        ("2", "0", "30"),
        ("1", "0", None),
    )
    result_df = run(
        "sales_by_boundary_edition", sold_records=sales, boundary_files=boundary_files
    )
    assert_same_rows(
        result_df,
        [("degrees", 1, 2, 10.0), ("degrees", 2, 0, None), ("metres", 1, 1, 30.0)],
    )


def test_crosswalk_apportions_sale_across_overlapping_districts(run):
    old_feature = ({"DistrictType": "Unified"}, polygon(make_bbox_ring(0, 4)))
    current_districts = [
        {
            "district_id": district_id,
            "district_type": "Unified",
            "geometry_json": json.dumps(polygon(ring)),
        }
        for district_id, ring in (
            (7, make_bbox_ring(0, 3)),
            (8, make_bbox_ring(1.5, 3)),
        )
    ]
    sales = records(
        "longitude latitude", *zip(("1", "1", "2", "3.5", "9", "x"), "000000")
    )
    tables = {"sold_records": sales, "school_districts": current_districts}
    crosswalk_df = run(
        "district_crosswalk",
        boundary_files=[make_boundary_file_record("f", old_feature)],
        **tables,
    )
    assert_same_rows(
        crosswalk_df,
        [
            ("f", 1, 7, 3, 2.5, 0.625),
            ("f", 1, 8, 1, 0.5, 0.125),
            ("f", 1, None, 1, 1.0, 0.25),
            ("f", None, None, 1, 1.0, 1.0),
        ],
    )
    with pytest.raises(ValueError, match="3310"):
        run(
            "district_crosswalk",
            boundary_files=[
                make_boundary_file_record("f", old_feature, crs="EPSG:3310")
            ],
        )


def test_correction_moves_sale_between_months_without_rewriting_history(run):
    sales = records(
        "listing_key loaded_at close_date close_price",
        ("a", datetime(2024, 1, 31, 23, 59), "2024-01-10", "10"),
        ("a", datetime(2024, 3, 1), "2024-02-10", "20"),
        ("b", datetime(2023, 12, 1), "2024-02-20", "40"),
        ("b", datetime(2024, 3, 5), "2024-02-21", "60"),
    )
    assert_same_rows(
        run("sales_revision_history", {"last_month": "202403"}, sold_records=sales),
        [
            ("2024-01", "2024-01", 1, 10.0, 1, 0),
            ("2024-02", "2024-01", 1, 10.0, 0, 0),
            ("2024-02", "2024-02", 1, 40.0, 1, 0),
            ("2024-03", "2024-01", 0, None, 0, 1),
            ("2024-03", "2024-02", 2, 40.0, 1, 0),
            ("2024-03", "2024-03", 0, None, 0, 0),
        ],
    )


def test_withdrawn_listing_stays_in_risk_set_until_censored(run):
    columns = (
        "listing_key mls_status purchase_contract_date contract_status_change_date"
    )
    listings = records(
        columns,
        ("a", "Active", None, None),
        ("b", "Withdrawn", None, "2024-01-11"),
        ("c", "Pending", "2024-01-21", None),
        ("d", "Active", None, None),
        ("e", "Closed", None, None),
    )
    sales = records(columns, ("a", "Closed", "2024-01-11", None))
    for row in listings + sales:
        row |= {"county_or_parish": "X", "listing_contract_date": "2024-01-01 18:00:00"}
    survival_curve_df = run(
        "time_to_contract_curve", listing_records=listings, sold_records=sales
    )
    assert_same_rows(
        survival_curve_df,
        [
            ("X", 10, 4, 1, 1, 0.75),
            ("X", 20, 2, 1, 0, 0.375),
            ("X", 31, 1, 0, 1, 0.375),
        ],
    )
