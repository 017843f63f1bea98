from __future__ import annotations

import csv
import io
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from parcelflow.plans.enrichment import monthly_mortgage_rates
from parcelflow.sources import storage
from parcelflow.sources.boundaries import read_districts
from parcelflow.sources.csv_files import (
    column_names,
    parse_header,
    read_csv,
    split_lines,
)
from parcelflow.sources.feed_pages import (
    may_contain_month,
    parse_pages,
    explode_page_records,
    with_fields,
)
from parcelflow.sources.snapshots import SnapshotTable
from parcelflow.sources.storage import create_local_dataframe
from tests.awkward import make_boundary_document
from tests.support import assert_same_rows, configured, low_size_limits, to_tuples


def make_csv_edge_case_rows(num_rows: int) -> list[tuple]:
    """Generate numbered rows of random text from characters that commonly break CSV handling."""
    rng = Random(3)
    tokens = [
        "a",
        " ",
        ",",
        '"',
        '""',
        "\\",
        "\n",
        "\r",
        "\r\n",
        "\t",
        "#",
        "é",
        "e\u0301",
        "0",
    ]
    rows = [
        (
            str(row_id),
            *("".join(rng.choices(tokens, k=rng.randint(0, 5))) for _ in "abc"),
        )
        for row_id in range(num_rows)
    ]
    return [*rows, ("long", "x" * 100_000, "", " ")]


def empty_as_null(rows: list[tuple]) -> list[tuple]:
    return [tuple(cell or None for cell in row) for row in rows]


def test_csv_export_round_trips_through_spark_and_stdlib_reader(spark, output):
    rows = make_csv_edge_case_rows(2000)
    df = create_local_dataframe(spark, rows, "id string, a string, b string, c string")
    assert_same_rows(output.export_csv("text", df), empty_as_null(rows))

    parsed_rows = []
    for path in Path(output.path, "text_csv").glob("*.csv"):
        header, *records = csv.reader(
            io.StringIO(path.read_bytes().decode(), newline="")
        )
        assert header == df.columns
        parsed_rows += records
    assert_same_rows(parsed_rows, rows)


def test_split_lines_parses_stdlib_writer_output(spark):
    rows, lines = make_csv_edge_case_rows(2000), []
    for row in rows:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(row)
        lines.append((buffer.getvalue().removesuffix("\r\n"),))
    parsed_df = split_lines(
        create_local_dataframe(spark, lines, "line string"), "line", 4
    )
    assert_same_rows((row.cells for row in parsed_df.collect()), empty_as_null(rows))


@pytest.mark.parametrize("ending", ["\n", "\r\n", "\r"])
def test_large_csv_is_partitioned_on_record_boundaries(spark, tmp_path, ending):
    rows = [*make_csv_edge_case_rows(2000), ("tall", "line\n" * 5000, "", "")]
    path = tmp_path / "large.csv"
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=ending).writerows(
            [("id", "a", "b", "c"), *rows]
        )
    with configured(
        spark, {"spark.sql.files.maxPartitionBytes": 8000}
    ), low_size_limits(spark, 500):
        assert_same_rows(read_csv(spark, str(path)), empty_as_null(rows))


def test_duplicate_and_conflicting_header_names_are_made_unique():
    assert parse_header('\ufeffa,b,a,"c,d",a') == ["a", "b", "a.1", "c,d", "a.2"]
    column_mapping = column_names(
        ["City", "city", "FileMonth", ""], taken=["file_month"]
    )
    assert list(column_mapping.values()) == ["city", "city_", "file_month_", "unnamed"]


def test_read_csv_derives_schema_from_header(spark, tmp_path):
    path = tmp_path / "homes.csv"
    path.write_text(
        'ListPrice,City,ListPrice\n007,"x, ""y""\nz",NA\n\n1\n"None",b,c,surplus\n'
    )
    homes_df = read_csv(spark, str(path))
    assert homes_df.columns == ["list_price", "city", "list_price_1"]
    assert_same_rows(
        homes_df, [("007", 'x, "y"\nz', None), ("1", None, None), (None, "b", "c")]
    )


def make_pages_df(spark, *bodies, status=200):
    rows = [(page_id, status, body) for page_id, body in enumerate(bodies)]
    return create_local_dataframe(
        spark, rows, "page_id long, http_status int, body_json string"
    )


def test_json_values_are_extracted_as_strings_preserving_number_format(spark):
    expected_by_literal = {
        "1.50": "1.50",
        "12345678.0": "12345678.0",
        "-0.00010": "-0.00010",
        "4.5E+05": "4.5E+05",
        "-0": "-0",
        "123456789012345678901234": "123456789012345678901234",
        "true": "True",
        "false": "False",
        '"true"': "true",
        r'"say \"a\":1.50 or \"b\":true"': 'say "a":1.50 or "b":true',
        '":1.50"': ":1.50",
        '":true"': ":true",
        '""': None,
        "null": None,
    }
    records_json = ", ".join(
        f'{{"Other": {{"City": 1}}, "City" :\n {value}}}'
        for value in expected_by_literal
    )
    records_df = explode_page_records(
        parse_pages(make_pages_df(spark, f'{{"value": [{records_json}]}}'))
    )
    city_rows = with_fields(records_df, ["City"]).orderBy("record_no").collect()
    assert [row.city for row in city_rows] == list(expected_by_literal.values())


def test_number_format_is_preserved_after_long_whitespace(spark):
    body = '{"value": [{"ClosePrice"' + " " * 200 + ":" + " " * 200 + "12345678.50}]}"
    records_df = explode_page_records(parse_pages(make_pages_df(spark, body)))
    assert with_fields(records_df, ["ClosePrice"]).first().close_price == "12345678.50"


@pytest.mark.parametrize("wanted", [True, False])
def test_page_body_must_be_single_valid_json_object(spark, wanted):
    valid_bodies = [
        "{}",
        ' {"value": null} ',
        '{"value": "none"}',
        '{"value": {"a": 1}}',
        '{"value": []}',
    ]
    # These bodies are intentionally malformed.
    invalid_bodies = [
        None,
        "",
        "null",
        "5",
        "[]",
        "[{}]",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]}",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01.5}',
        '{"value": [{"a": 1}',
        '{"value": [{"a" 1}, {}]}',
    ]
    parsed_pages = (
        parse_pages(make_pages_df(spark, *valid_bodies, *invalid_bodies), wanted)
        .orderBy("page_id")
        .collect()
    )
    assert [page.problem for page in parsed_pages] == [None] * len(valid_bodies) + [
        "unreadable"
    ] * len(invalid_bodies)
    assert not any(page.records for page in parsed_pages)


def test_failed_page_yields_no_records(spark):
    records_df = explode_page_records(
        parse_pages(make_pages_df(spark, '{"value": [{}]}', status=500))
    )
    assert to_tuples(records_df.select("problem", "record_no")) == [("failed", None)]


def test_non_object_elements_preserve_record_numbering(spark):
    records_df = explode_page_records(
        parse_pages(make_pages_df(spark, '{"value": [null, 5, [], {"City": "a"}]}'))
    )
    cities_df = with_fields(records_df, ["City"]).select("record_no", "city")
    assert_same_rows(cities_df, [(1, None), (2, None), (3, None), (4, "a")])


def test_month_prefilter_keeps_unicode_escaped_dates(spark):
    pages_df = make_pages_df(
        spark, '"2026-05-01"', r'"\u0032026-05-01"', '"2026-04-30"'
    )
    assert to_tuples(pages_df.where(may_contain_month("202605")).select("page_id")) == [
        (0,),
        (1,),
    ]


def test_rates_csv_columns_are_read_by_position(spark, tmp_path):
    lines = [
        "when,how much",
        "2024-01-04,6",
        "2024-01-11,7",
        "2024-01-18,.",
        "2024-03-07,",
    ]
    (tmp_path / "mortgage_rates.csv").write_text("\n".join(lines))
    rates_df = monthly_mortgage_rates(spark, str(tmp_path))
    assert_same_rows(rates_df, [("2024-01", 2, 6.5), ("2024-03", 0, None)])


def test_read_districts_rejects_unsupported_crs(spark, tmp_path):
    path = tmp_path / "districts.geojson"
    path.write_text(make_boundary_document(crs="EPSG:3310"))
    with pytest.raises(ValueError, match="EPSG:3310"):
        read_districts(spark, str(path))


def test_failed_publish_preserves_current_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "table"))
    assert not table.exists()
    table.publish(spark.range(1))
    table.publish(table.read().union(table.read()))
    with pytest.raises(PySparkException):
        table.publish(spark.range(5).where(assert_true(col("id") < 4).isNull()))
    assert (table.version(), table.read().count()) == (1, 2)
    table.publish(spark.range(3))
    assert (table.version(), table.read().count()) == (2, 3)


def test_scratch_tables_are_written_to_checkpoint_dir(spark, tmp_path):
    allow_core_conf_overrides = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"
    }
    with configured(spark, allow_core_conf_overrides), configured(
        spark, {"spark.checkpoint.dir": tmp_path}
    ):
        materialised_df = storage.materialise(spark.range(3))
    assert all(str(tmp_path) in file for file in materialised_df.inputFiles())
    assert materialised_df.count() == 3


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = storage.materialise(spark.range(3))
    with storage.scratch_scope():
        scoped_files = storage.materialise(outer_df).inputFiles()
    assert scoped_files and not any(
        storage.exists(spark, file) for file in scoped_files
    )
    assert outer_df.count() == 3
