"""Test the outputs, reports, failure handling and recovery of the data preparation jobs."""

from __future__ import annotations

import csv
import json
from datetime import datetime
from pathlib import Path
from random import Random

import pytest

from parcelflow.feeds import DATE_COLUMNS, LISTINGS, SOLD
from parcelflow.operators.metrics import METRICS
from parcelflow.operators.quality import QUALITY_FLAGS, flag_quality
from parcelflow.operators.records import drop_duplicate_columns
from parcelflow.plans import flows, publishing
from parcelflow.plans.cleaning import clean_listings, clean_sold
from parcelflow.plans.combining import combine_listing_files, combine_sold_files
from parcelflow.plans.enrichment import enrich_sold_with_rates
from parcelflow.plans.extraction import backfill_monthly_extracts, extract_sold_month
from parcelflow.plans.features import sold_market_features
from parcelflow.plans.maintenance import (
    deduplicate,
    deduplicate_sold,
    refresh_sold_month,
    upsert_listings_from_feed,
)
from parcelflow.plans.outlier_removal import OUTLIER_FLAGS, remove_sold_outliers
from parcelflow.plans.stages import export_listing_stages
from parcelflow.plans.validation import validate_sold
from parcelflow.sources.extracts import extract_path
from parcelflow.sources.output import OutputFolder, preview
from parcelflow.sources.snapshots import SnapshotFolder
from parcelflow.sources.storage import create_local_dataframe
from parcelflow.sql_specs import build_spec_query
from tests.awkward import make_edge_case_tables, make_boundary_document
from tests.support import (
    assert_same_rows,
    configured,
    make_residential_records,
    run_duckdb_query,
    to_tuples,
    write_tables,
)

SOLD_COLUMNS = ["row_id", "file_month", "loaded_at", *SOLD.columns]


def page(page_id: int, *records: dict, **overrides) -> dict:
    return {
        "page_id": page_id,
        "run_id": 1,
        "feed": "sold",
        "request_month": "202605",
        "page_no": page_id,
        "fetched_at": datetime(2026, 6, 1),
        "http_status": 200,
        "body_json": json.dumps({"value": records}),
        **overrides,
    }


def sale(listing_key: str, close_date: str) -> dict:
    defaults = {"MlsStatus": "Closed", "PropertyType": "Residential"}
    return {
        "ListingKey": listing_key,
        "CloseDate": close_date,
        "ClosePrice": 10,
        "ViewYN": True,
        **defaults,
    }


def read_csv_records(folder: str) -> list[dict]:
    files = sorted(Path(folder).glob("*.csv"))
    return [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]


def list_data_files(folder: str) -> set[Path]:
    """Return part file paths. Names are unique per write, so an unchanged set means no rewrite."""
    return set(Path(folder).rglob("part-*"))


@pytest.fixture
def download(tmp_path) -> Path:
    """Write the edge-case data as raw files: monthly CSVs, a rate CSV and a GeoJSON document."""
    tables = make_edge_case_tables()
    folder = tmp_path / "download"
    for file in tables["monthly_files"]:
        rows = (
            row
            for row in tables["monthly_file_rows"]
            if row["file_id"] == file["file_id"]
        )
        lines = [file["header_line"], *(row["csv_line"] for row in rows)]
        path = folder / file["file_name"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    rates = [
        f"{week['observation_date']},{week['rate_pct']}"
        for week in tables["mortgage_rates"]
    ]
    (folder / "mortgage_rates.csv").write_text("\r\n".join(["date,rate", *rates]))
    (folder / "districts.geojson").write_text(make_boundary_document())
    return folder


def test_extract_overwrites_only_target_month(spark, tmp_path, output):
    # The email address is synthetic.
    may_sale = {
        **sale("may", "2026-05-31T23:59:59Z"),
        "ListAgentEmail": "nobody@example.invalid",
    }
    valid_page = page(
        1, may_sale, sale("april", "2026-04-30"), sale("june", "2026-06-01")
    )
    pages = [valid_page, valid_page, page(2, http_status=504), page(3, body_json="{")]
    folder = write_tables(tmp_path, feed_pages=pages)

    extract_sold_month(spark, folder, month="202604", output_dir=output.path)
    april_files = list_data_files(extract_path(output.path, SOLD, "202604"))
    for _ in range(2):
        extract_sold_month(spark, folder, month="202605", output_dir=output.path)

    (written,) = read_csv_records(extract_path(output.path, SOLD, "202605"))
    assert tuple(written) == SOLD.fields
    assert (written["ListingKey"], written["ViewYN"], written["City"]) == (
        "may",
        "True",
        "",
    )
    assert list_data_files(extract_path(output.path, SOLD, "202604")) == april_files
    report = output.read_report("sold_extract_202605")
    assert (report["records"], report["failed_pages"], report["unreadable_pages"]) == (
        1,
        1,
        1,
    )
    assert sorted(row["page_id"] for row in read_csv_records(report["bad_pages"])) == [
        "2",
        "3",
    ]


def test_restarted_backfill_writes_only_incomplete_months(spark, tmp_path, output):
    pages = [
        page(
            1,
            sale("NA", "2026-03-01"),
            sale("b", "2026-04-01"),
            sale("b", "2026-04-02"),
        )
    ]
    folder = write_tables(tmp_path, feed_pages=pages)
    options = {
        "first_month": "202603",
        "last_month": "202605",
        "output_dir": output.path,
    }
    first_run = backfill_monthly_extracts(spark, folder, **options).collect()
    assert {tuple(row)[1:] for row in first_run if row.feed == "sold"} == {
        ("202603", 1, 1),
        ("202604", 2, 1),
        ("202605", 0, 0),
    }

    # Simulate an interrupted write of the April extract.
    march_dir, april_dir = (
        extract_path(output.path, SOLD, month) for month in ("202603", "202604")
    )
    march_files = list_data_files(march_dir)
    Path(april_dir, "_SUCCESS").unlink()
    Path(april_dir, "part-half-written.csv").write_text("header\nleft,over\n")

    assert_same_rows(backfill_monthly_extracts(spark, folder, **options), first_run)
    assert output.read_report("sold_backfill")["months_written"] == ["202604"]
    assert list_data_files(march_dir) == march_files


def test_extracts_from_page_files_combine_with_downloads(spark, tmp_path, output):
    for key in "ab":
        (tmp_path / f"{key}.json").write_text(
            page(1, sale(key, "2026-05-01"))["body_json"]
        )
    extract_sold_month(
        spark, str(tmp_path), page_files=str(tmp_path), output_dir=output.path
    )

    multipart_dir = Path(output.path, "Sold202604.csv")
    incomplete_dir = Path(extract_path(output.path, SOLD, "202603"))
    for folder in (multipart_dir, incomplete_dir):
        folder.mkdir()
        for key in "cd":
            (folder / f"{key}.csv").write_text(
                f"PropertyType,ListingKey\nResidential,{key}\n"
            )
    combined = combine_sold_files(spark, output.path).select(
        "listing_key", "file_month"
    )
    assert_same_rows(combined, zip("abcd", ["202605", "202605", "202604", "202604"]))


def test_combining_raw_files_matches_table_input(spark, awkward_dir, download, output):
    combined = combine_listing_files(spark, str(download), output_dir=output.path)
    expected = run_duckdb_query(awkward_dir, build_spec_query("combine_listing_files"))
    assert_same_rows(combined.drop("line_id"), expected.drop_columns("line_id"))

    assert len(output.read("listings_combined").columns) == 2 + 81
    report = output.read_report("listings_combined")
    assert report["missing_months"][:3] == ["202404", "202405", "202406"]
    assert report["rows_per_file"]["Listing202605.csv"] == 0
    assert sum(report["rows_per_file"].values()) == report["rows_before"]
    assert report["rows_after"] == expected.num_rows


def test_combining_is_independent_of_input_splits(spark, download):
    (download / "Sold202312.csv").write_text(
        'PropertyType,Flooring\nResidential,6" oak\n'
    )
    months = {"first_month": "202312", "last_month": "202402"}
    unsplit = combine_sold_files(spark, str(download), **months)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        split = combine_sold_files(spark, str(download), **months)
    assert_same_rows(split, unsplit)


def test_combining_requires_file_with_property_type_column(spark, tmp_path):
    (tmp_path / "AcmeSold202401.csv").write_text("ListingKey,City\n1,Ash\n")
    with pytest.raises(FileNotFoundError):
        combine_sold_files(spark, str(tmp_path))
    with pytest.raises(KeyError):
        combine_sold_files(spark, str(tmp_path), file_prefix="Acme")


def test_validation_falls_back_to_filtered_table(spark, tmp_path, output):
    with pytest.raises(FileNotFoundError):
        validate_sold(spark, str(tmp_path))
    lines = [f"Residential,{price},unknown," for price in (1, 2, 3, 4, "")]
    header = "PropertyType,ClosePrice,LivingArea,City"
    (tmp_path / "sold_combined.csv").write_text("\n".join([header, *lines]))

    null_summary = validate_sold(spark, str(tmp_path), output_dir=output.path)
    assert to_tuples(null_summary)[:2] == [
        ("city", 5, 100.0, True, 1),
        ("close_price", 1, 20.0, False, 2),
    ]
    report = output.read_report("sold_validated")
    assert (report["source"], report["high_null_columns"]) == (
        "sold_combined",
        ["city"],
    )
    (price_stats,) = report["distributions"]
    quantiles = [price_stats[name] for name in ("p25", "median_value", "p75", "p99")]
    assert quantiles == pytest.approx([1.75, 2.5, 3.25, 3.97])
    assert output.read("sold_validated").count() == 5


def test_rate_enrichment_keeps_unmatched_rows_and_warns(
    spark, tmp_path, output, caplog
):
    sales = make_residential_records(
        *({"close_date": day} for day in ("2024-01-01", "2024-02-01", "soon", None))
    )
    rates = [{"observation_date": datetime(2024, 1, 25).date(), "rate_pct": 6.5}]
    folder = write_tables(tmp_path, sold_records=sales, mortgage_rates=rates)
    assert enrich_sold_with_rates(spark, folder, output_dir=output.path).count() == 4

    assert "3 rows have no date or a month without a rate" in caplog.text
    added_columns = ["year_month", "rate_30yr_fixed"]
    assert output.read("sold_with_rates").columns == SOLD_COLUMNS + added_columns
    report = output.read_report("sold_with_rates")
    assert (report["unreadable_dates"], len(report["preview"])) == (
        {"close_date": 1},
        4,
    )


def test_cleaning_reports_dropped_columns_parse_failures_and_flags(
    spark, awkward_dir, output
):
    clean_listings(spark, awkward_dir, output_dir=output.path)
    cleaned = output.read("listings_cleaned")
    report = output.read_report("listings_cleaned")
    assert cleaned.columns[3:] == [*LISTINGS.columns, *QUALITY_FLAGS]
    assert {dict(cleaned.dtypes)[column] for column in DATE_COLUMNS} == {
        "timestamp_ntz"
    }
    assert len(report["dropped_columns"]) == 11

    failures = to_tuples(
        run_duckdb_query(awkward_dir, build_spec_query("date_parse_failures"))
    )
    assert report["unreadable_dates"] == {
        row[1]: row[3] for row in failures if row[0] != "sold"
    }
    totals = to_tuples(
        run_duckdb_query(awkward_dir, build_spec_query("quality_flag_totals"))
    )
    assert report["flag_totals"] == {
        row[1]: row[2] for row in totals if row[0] != "sold"
    }


def test_quality_flag_is_false_when_input_column_is_missing(spark):
    schema = "listing_contract_date string, close_date string, longitude string"
    df = create_local_dataframe(spark, [("2024-02-01", "2024-01-01", "118")], schema)
    flagged = flag_quality(df).first()
    raised_flags = [name for name in QUALITY_FLAGS if flagged[name] is not False]
    assert raised_flags == ["listing_after_close_flag"]


def test_drop_duplicate_columns_removes_only_second_occurrence(spark):
    df = create_local_dataframe(
        spark, [], "a string, a_1 string, a_2 string, phase_1 string"
    )
    assert drop_duplicate_columns(df).columns == ["a", "a_2", "phase_1"]


def test_outlier_removal_keeps_boundary_values_and_nulls(spark, tmp_path, output):
    prices_and_areas = zip((1, 2, 3, 4, 7), (8, 4, 3, 2, 1))
    sales = make_residential_records(
        *(
            {"close_price": str(price), "living_area": str(area)}
            for price, area in prices_and_areas
        ),
        {},
    )
    remove_sold_outliers(
        spark, write_tables(tmp_path, sold_records=sales), output_dir=output.path
    )

    flagged = output.read("sold_flagged")
    clean = output.read("sold_clean")
    assert flagged.columns == clean.columns == [*SOLD_COLUMNS, *OUTLIER_FLAGS]
    assert_same_rows(clean.select("row_id"), [(2,), (3,), (4,), (5,), (6,)])
    stats = output.read_report("sold_clean")["living_area"]
    assert (stats["lower_bound"], stats["upper_bound"], stats["flagged_rows"]) == (
        -1,
        7,
        1,
    )
    assert (stats["median_before"], stats["median_after"]) == (3, 2.5)


def test_refresh_overwrites_only_target_partition_and_can_empty_it(
    spark, tmp_path, output
):
    existing = make_residential_records(
        *({"file_month": month, "close_price": "1"} for month in ("202604", "202605"))
    )
    pages = [page(1, sale("a", "2026-05-01"), sale("a", "2026-05-02"))]
    folder = write_tables(tmp_path, sold_records=existing, feed_pages=pages)
    expected = [("202604", 1, 0, 1.0), ("202605", 2, 1, 20.0)]

    assert_same_rows(
        refresh_sold_month(spark, folder, output_dir=output.path), expected
    )
    april_partition = f"{output.table_path('sold_by_month')}/file_month=202604"
    april_files = list_data_files(april_partition)
    assert_same_rows(
        refresh_sold_month(spark, folder, output_dir=output.path), expected
    )
    assert list_data_files(april_partition) == april_files
    without_april = refresh_sold_month(
        spark, folder, month="202604", output_dir=output.path
    )
    assert_same_rows(without_april, expected[1:])


def test_listing_upsert_is_idempotent(spark, tmp_path, output):
    existing = make_residential_records(
        {"listing_key": "older", "list_price": "1"},
        {"listing_key": "as new", "list_price": "1", "loaded_at": datetime(2026, 6, 1)},
    )
    fetched = page(
        1, *({"ListingKey": key} for key in ("older", "as new", "unseen", ""))
    )
    pages = [{**fetched, "feed": "listing"}] * 2
    folder = write_tables(tmp_path, listing_records=existing, feed_pages=pages)

    merged = upsert_listings_from_feed(spark, folder, output_dir=output.path)
    outcomes = [
        ("older", "updated", None),
        ("as new", "kept", 1.0),
        ("unseen", "inserted", None),
    ]
    assert_same_rows(merged.select("listing_key", "outcome", "list_price"), outcomes)
    counts = {"inserted": 1, "updated": 1, "kept": 1, "records_without_key": 1}
    assert output.read_report("listings_current") == counts

    first_run = merged.drop("outcome").collect()
    second_run = upsert_listings_from_feed(spark, folder, output_dir=output.path)
    assert_same_rows(second_run.drop("outcome"), first_run)
    assert output.read_report("listings_current")["kept"] == 3


def test_deduplication_is_idempotent(spark, awkward_dir, output):
    deduplicate_sold(spark, awkward_dir, output_dir=output.path)
    deduplicated = output.read("sold_deduplicated")
    report = output.read_report("sold_deduplicated")
    assert deduplicated.columns == SOLD_COLUMNS
    assert (
        deduplicate(deduplicated).count()
        == deduplicated.count()
        == report["rows_after"]
    )
    assert report["rows_removed"] > 0


def test_sold_flow_runs_on_raw_files_and_resumes_after_failure(
    spark, awkward_dir, download, output, monkeypatch
):
    def run_flow():
        districts = str(download / "districts.geojson")
        return flows.sold_end_to_end(
            spark, str(download), districts=districts, output_dir=output.path
        )

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(flows, "add_features", interrupt)
        run_flow()
    completed_files = list_data_files(output.path)

    expected = run_duckdb_query(awkward_dir, build_spec_query("sold_end_to_end"))
    assert_same_rows(run_flow().drop("line_id"), expected.drop_columns("line_id"))
    assert completed_files and completed_files <= list_data_files(output.path)
    expected_columns = {*SOLD.columns, *QUALITY_FLAGS, *METRICS, *OUTLIER_FLAGS}
    assert expected_columns <= set(output.read("sold_clean").columns)
    counties = read_csv_records(
        output.read_report("sold_with_metrics")["segments_by_county"]
    )
    prices = [float(county["median_close_price"]) for county in counties]
    assert len(prices) > 1 and prices == sorted(prices, reverse=True)


def test_flow_parses_custom_date_formats_and_exports_csv(spark, download, output):
    header = "PropertyType,ListingContractDate,CloseDate"
    (download / "Listing202410.csv").write_text(
        f"{header}\nResidential,10/05/2024,09/05/2024\n"
    )
    flows.listings_end_to_end(
        spark,
        str(download),
        first_month="202410",
        last_month="202410",
        date_formats=["MM/dd/yyyy"],
        csv=True,
        output_dir=output.path,
    )
    (row,) = read_csv_records(f"{output.path}/listings_cleaned_csv")
    assert row["CloseDate"].startswith("2024-09-05")
    assert (row["year_month"], row["listing_after_close_flag"]) == ("2024-10", "true")


def test_flow_is_rebuilt_when_new_file_arrives(spark, download, output):
    count_before = flows.listings_end_to_end(
        spark, str(download), output_dir=output.path
    ).count()
    (download / "Listing202410.csv").write_text("PropertyType\nResidential\n")
    count_after = flows.listings_end_to_end(
        spark, str(download), output_dir=output.path
    ).count()
    assert count_after == count_before + 1


@pytest.mark.parametrize("via_csv", [False, True])
def test_chained_jobs_match_end_to_end_flow(spark, download, tmp_path, via_csv):
    flow_output, job_output = (
        OutputFolder(spark, str(tmp_path / name)) for name in ("whole", "steps")
    )
    districts = str(download / "districts.geojson")
    rates = str(download / "mortgage_rates.csv")
    (download / "Sold202409.csv").write_bytes(
        b'PropertyType,odd Name\nResidential,"a\r\nb"\n'
    )
    flows.sold_end_to_end(
        spark, str(download), districts=districts, output_dir=flow_output.path
    )

    def run_job(job, input_table, **options):
        source = job_output.csv_path(input_table) if via_csv else None
        job(
            spark,
            job_output.path,
            source=source,
            csv=via_csv,
            output_dir=job_output.path,
            **options,
        )

    with pytest.raises(FileNotFoundError):
        run_job(clean_sold, "sold_with_rates")
    combine_sold_files(spark, str(download), csv=via_csv, output_dir=job_output.path)
    combined_files = list_data_files(job_output.path)
    run_job(enrich_sold_with_rates, "sold_combined", rates=rates)
    run_job(clean_sold, "sold_with_rates")
    run_job(sold_market_features, "sold_cleaned", districts=districts)
    run_job(remove_sold_outliers, "sold_with_metrics")

    assert job_output.read("sold_clean").dtypes == flow_output.read("sold_clean").dtypes
    assert_same_rows(job_output.read("sold_clean"), flow_output.read("sold_clean"))
    assert combined_files <= list_data_files(job_output.path)
    if via_csv:
        expected_headers = {
            "ClosePrice",
            "SchoolDistrictName",
            "ClosePrice_outlier_flag",
            "odd Name",
        }
        assert (
            expected_headers
            <= read_csv_records(job_output.csv_path("sold_clean"))[0].keys()
        )


# Synthetic files with edge-case values.
@pytest.mark.parametrize(
    ("header", "records", "as_delivered", "in_later_stages"),
    [
        ("odd Name", [",", ", ", ',"a\r\nb"', ",é😀", ",é😀"], (5, 4, 9), (5, 4, 9)),
        ("ListingContractDate", ["2024-01-05,", "soon,"], (2, 2, None), (2, 1, None)),
        ("row_id", [",007", ",seven"], (2, 2, 8), (2, 1, 1)),
        ("City", [], (0, 0, 0), (0, 0, 0)),
    ],
    ids=["text", "date", "named like an id", "no rows"],
)
def test_column_stats_match_exported_file_contents(
    spark, tmp_path, awkward_dir, header, records, as_delivered, in_later_stages
):
    lines = [f"PropertyType,ListingContractDate,{header}", "Land,,x"]
    lines += [f"Residential,{record}" for record in records]
    (tmp_path / "Listing202401.csv").write_bytes("\n".join(lines).encode())
    rates = f"{awkward_dir}/mortgage_rates.parquet"
    column_stats = to_tuples(export_listing_stages(spark, str(tmp_path), rates=rates))
    assert {row[0]: row[2:] for row in column_stats if row[1] == header} == {
        "listings": as_delivered,
        "listings_with_rates": in_later_stages,
        "listings_cleaned": in_later_stages,
    }


def test_code_point_counts_collected_during_write_are_exact(spark, tmp_path):
    rng = Random(0)
    output = OutputFolder(spark, str(tmp_path), account=True)
    data = {f"c{i}": ["x" * rng.randrange(40) for _ in range(500)] for i in range(30)}
    df = create_local_dataframe(
        spark, zip(*data.values()), ", ".join(f"{column} string" for column in data)
    )
    with output.accounting("cells", df) as observed_df:
        assert_same_rows(output.write("cells", observed_df), df)
    expected = {column: sum(map(len, values)) for column, values in data.items()}
    assert output.read_report("cells")["code_points"] == expected


def test_preview_returns_first_rows_by_id(spark):
    df = spark.range(100).selectExpr("99 - id AS row_id", "id AS value").repartition(5)
    assert preview(df, "value", count=2) == [{"value": 99}, {"value": 98}]


def test_monthly_publish_is_atomic_idempotent_and_incremental(
    spark, tmp_path, awkward_dir, output, monkeypatch
):
    def write_monthly_file(month, *prices):
        lines = [
            "PropertyType,ClosePrice",
            *(f"Residential,{price}" for price in prices),
        ]
        (tmp_path / f"Sold{month}.csv").write_text("\n".join(lines))

    def publish(month):
        changes = publishing.publish_new_sold_month(
            spark,
            str(tmp_path),
            month=month,
            rates=f"{awkward_dir}/mortgage_rates.parquet",
            districts=f"{awkward_dir}/school_districts.parquet",
            output_dir=output.path,
        )
        return sorted(to_tuples(changes.select("change", "close_price")))

    def count_published_rows():
        snapshots = SnapshotFolder(spark, f"{output.path}/sold_published")
        current_snapshot = OutputFolder(spark, snapshots.current())
        return [
            current_snapshot.read(table).count()
            for table in ("sold_flagged", "sold_clean")
        ]

    # The upper outlier bound is 7 initially, 8.5 after May and 4.875 after June (lower: 1.875).
    write_monthly_file("202604", 1, 2, 3, 4, 8)
    write_monthly_file("202605", 5)
    assert publish("202605") == [("added", 5), ("readmitted", 8)]
    write_monthly_file("202604", 1000)
    assert publish("202605") == publish("202606") == [] and count_published_rows() == [
        6,
        6,
    ]
    assert output.read_report("sold_published_202606") == {"missing_months": ["202606"]}

    def interrupt(*_):
        raise InterruptedError

    write_monthly_file("202606", 3, 3, 3, 3)
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr("parcelflow.plans.outlier_removal.side_by_side", interrupt)
        publish("202606")
    assert count_published_rows() == [6, 6]
    assert publish("202606") == [("added", 3)] * 4 + [
        ("removed", price) for price in (1, 5, 8)
    ]
    report = output.read_report("sold_published_202606")
    assert [bounds["close_price"]["upper_bound"] for bounds in report.values()] == [
        8.5,
        4.875,
    ]
    assert count_published_rows() == [10, 7]
