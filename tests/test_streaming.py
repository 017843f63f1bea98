"""Test that streaming results are independent of arrival order, batching and restarts."""

from __future__ import annotations

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import DataStreamWriter

from parcelflow.jobs import all_jobs
from parcelflow.operators.quality import QUALITY_FLAGS
from parcelflow.sources import storage
from parcelflow.streaming.ingest import stream_feed_ingest, stream_monthly_files
from parcelflow.streaming.runtime import FILES_PER_BATCH
from parcelflow.streaming.screening import stream_clean_sold, stream_outlier_alerts
from parcelflow.streaming.tracking import (
    stream_county_month_sales,
    stream_listing_sale_matches,
)
from tests.awkward import make_edge_case_tables
from tests.support import (
    to_arrow_table,
    assert_matches_spec,
    configured,
    make_residential_records,
    low_size_limits,
    to_tuples,
)

STREAMED_TABLES = {
    "stream_feed_ingest": ["feed_pages"],
    "stream_monthly_files": ["monthly_file_rows"],
    "stream_clean_sold": ["sold_records"],
    "stream_county_month_sales": ["sold_records"],
    "stream_current_listings": ["listing_records"],
    "stream_district_sales": ["sold_records"],
    "stream_listing_sale_matches": ["listing_records", "sold_records"],
}


def append_table_file(input_dir: Path, table: str, rows: list[dict]) -> None:
    """Append rows to a table as a new Parquet file."""
    table_dir = input_dir / f"{table}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        to_arrow_table(table, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def remove_last_checkpoint_commit(output_dir: str) -> None:
    """Delete each checkpoint's latest commit to simulate a crash just after the last batch write."""
    for commits_dir in Path(output_dir).glob("checkpoints/*/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_out_of_order_data_with_batch_replay(spark, tmp_path, output, name):
    assert_handles_out_of_order_data(spark, tmp_path, output, name)


@pytest.mark.parametrize(
    "name", ["stream_county_month_sales", "stream_current_listings"]
)
def test_out_of_order_batches_too_large_to_broadcast(spark, tmp_path, output, name):
    with low_size_limits(spark, size=1):
        assert_handles_out_of_order_data(spark, tmp_path, output, name)


def assert_handles_out_of_order_data(spark, tmp_path, output, name):
    job = all_jobs()[name]
    tables = make_edge_case_tables()
    for table, rows in tables.items():
        Random(4).shuffle(rows)
        append_table_file(
            tmp_path, table, rows[::3] if table in STREAMED_TABLES[name] else rows
        )
    job(spark, str(tmp_path), output_dir=output.path)

    remove_last_checkpoint_commit(output.path)
    for table in STREAMED_TABLES[name]:
        append_table_file(tmp_path, table, tables[table][1::3])
        append_table_file(tmp_path, table, tables[table][2::3])
    with configured(spark, {FILES_PER_BATCH: 1}):
        result_df = job(spark, str(tmp_path), output_dir=output.path)
    assert_matches_spec(result_df, name, str(tmp_path))


def test_alert_bounds_are_fixed_after_first_run(spark, tmp_path, output):
    def make_sales(month: str, *prices: int) -> list[dict]:
        return [{"file_month": month, "close_price": str(price)} for price in prices]

    def run_alert_stream() -> list[tuple]:
        alerts_df = stream_outlier_alerts(spark, str(tmp_path), output_dir=output.path)
        return sorted(to_tuples(alerts_df.select("field_value", "upper_bound")))

    rows = make_residential_records(
        *make_sales("202512", 1, 2, 3, 4, 7),
        *make_sales("202601", 7, 8),
        *make_sales("202512", 900, 900, 900),
        *make_sales("202602", 9),
    )
    append_table_file(tmp_path, "sold_records", rows[:7])
    assert run_alert_stream() == [(8, 7)]
    remove_last_checkpoint_commit(output.path)
    append_table_file(tmp_path, "sold_records", rows[7:])
    assert run_alert_stream() == [(8, 7), (9, 7)]


def test_invalid_pages_are_quarantined_once_with_reason(spark, awkward_dir, output):
    stream_feed_ingest(spark, awkward_dir, output_dir=output.path)
    quarantined = output.read("pages_quarantined").collect()
    assert {page.problem for page in quarantined} == {"failed", "unreadable"}
    assert len({page.page_id for page in quarantined}) == len(quarantined)


def test_accepted_and_quarantined_sales_preserve_all_columns(
    spark, awkward_dir, output
):
    stream_clean_sold(spark, awkward_dir, output_dir=output.path)
    expected_columns = {
        *to_arrow_table("sold_records", []).column_names,
        "rate_30yr_fixed",
        *QUALITY_FLAGS,
    }
    for table in ("sold_accepted", "sold_quarantined"):
        assert expected_columns <= set(output.read(table).columns)


@pytest.mark.parametrize("name", ["stream_feed_ingest", "stream_county_month_sales"])
def test_empty_source_returns_empty_result(spark, tmp_path, name):
    for table in STREAMED_TABLES[name]:
        (tmp_path / f"{table}.parquet").mkdir()
    assert all_jobs()[name](spark, str(tmp_path)).isEmpty()


def test_extending_month_range_backfills_exactly_once(spark, tmp_path, output):
    def append_lines(*lines):
        rows = [
            {"line_id": line_id, "file_id": file_id, "csv_line": "Residential"}
            for line_id, file_id in lines
        ]
        append_table_file(tmp_path, "monthly_file_rows", rows)

    def run_ingest(last_month):
        ingested_df = stream_monthly_files(
            spark, str(tmp_path), last_month=last_month, output_dir=output.path
        )
        return sorted(to_tuples(ingested_df.select("line_id", "file_month")))

    append_table_file(
        tmp_path,
        "monthly_files",
        [
            {
                "file_id": month,
                "file_name": f"Sold20260{month}.csv",
                "header_line": "PropertyType",
            }
            for month in (5, 6)
        ],
    )
    append_lines((1, 5), (2, 6))
    assert run_ingest("202605") == [(1, "202605")]
    append_lines((3, 6))
    run_ingest("202605")
    remove_last_checkpoint_commit(output.path)
    append_lines((4, 6))
    expected_rows = [(1, "202605"), (2, "202606"), (3, "202606"), (4, "202606")]
    assert run_ingest("202606") == run_ingest("202606") == expected_rows
    with pytest.raises(ValueError, match="Sold202606"):
        run_ingest("202605")


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_county_month_sales", "sale_versions"),
        ("stream_current_listings", "listing_states"),
    ],
)
def test_single_key_batch_appends_one_row_and_leaves_no_scratch_tables(
    spark, tmp_path, output, name, table
):
    def run_batch(*keys):
        append_table_file(
            tmp_path,
            *STREAMED_TABLES[name],
            make_residential_records(*({"listing_key": key} for key in keys)),
        )
        all_jobs()[name](spark, str(tmp_path), output_dir=output.path)
        return set(Path(output.path, table).rglob("part-*"))

    def list_scratch_tables():
        return storage.glob_paths(
            spark, storage.scratch_path(spark).rpartition("/")[0] + "/*"
        )

    files_before = run_batch(*map(str, range(50)))
    scratch_before = list_scratch_tables()
    files_after = run_batch("7")
    assert (
        files_before < files_after
        and sum(pq.read_metadata(file).num_rows for file in files_after - files_before)
        == 1
    )
    assert list_scratch_tables() == scratch_before


def test_corrected_extreme_prices_are_fully_retracted_from_volume(
    spark, tmp_path, output
):
    def upsert_and_get_volume(row_id, listing_key, price, county="A"):
        sale = {
            "listing_key": listing_key,
            "close_price": price,
            "county_or_parish": county,
        }
        sale |= {"row_id": row_id, "close_date": "2024-01-01"}
        append_table_file(tmp_path, "sold_records", make_residential_records(sale))
        totals_df = stream_county_month_sales(
            spark, str(tmp_path), output_dir=output.path
        )
        return dict(to_tuples(totals_df.select("county_or_parish", "volume")))

    assert upsert_and_get_volume(1, "a", "0.1") == {"A": 0.1}
    assert upsert_and_get_volume(2, "b", "inf") == {"A": float("inf")}
    assert upsert_and_get_volume(3, "b", "1e300") == {"A": 1e300}
    assert upsert_and_get_volume(4, "b", "5", county="B") == {"A": 0.1, "B": 5}
    assert upsert_and_get_volume(5, "a", "0") == {"B": 5}


@pytest.mark.parametrize(
    "name",
    [
        "stream_feed_ingest",
        "stream_listing_sale_matches",
        "stream_county_month_sales",
        "stream_current_listings",
    ],
)
def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, awkward_dir, output, name
):
    all_jobs()[name](spark, awkward_dir, output_dir=output.path)
    suffixes = {
        file.suffix for file in Path(output.path).glob("checkpoints/*/state/**/1.*")
    }
    assert ".changelog" in suffixes and ".delta" not in suffixes
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


@pytest.fixture
def state_operators(monkeypatch):
    """Return a function that gets the last micro-batch's state metrics by operator name."""
    queries = []
    original_start = DataStreamWriter.start

    def start_and_record_query(writer):
        queries.append(original_start(writer))
        return queries[-1]

    monkeypatch.setattr(DataStreamWriter, "start", start_and_record_query)
    return lambda operator_name: [
        op
        for op in queries[-1].lastProgress.stateOperators
        if op.operatorName == operator_name
    ]


def test_deduplication_does_one_state_lookup_per_new_row(
    spark, tmp_path, state_operators
):
    dates = {"listing_contract_date": "2024-01-01", "close_date": "2024-03-01"}
    for table in STREAMED_TABLES["stream_listing_sale_matches"]:
        append_table_file(
            tmp_path,
            table,
            make_residential_records(
                *({"listing_key": str(key), **dates} for key in range(50))
            ),
        )
    assert stream_listing_sale_matches(spark, str(tmp_path)).count() == 50
    assert [
        op.customMetrics["rocksdbGetCount"] for op in state_operators("dedupe")
    ] == [50, 50]
