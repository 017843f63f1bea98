"""Test that every CSV entry point matches Python's `csv` module, regardless of input splits."""

from __future__ import annotations

import csv
import io
import re
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from parcelflow.plans.combining import combine_sold_files
from parcelflow.plans.enrichment import monthly_mortgage_rates
from parcelflow.plans.validation import validate_sold
from parcelflow.sources.csv_files import split_lines
from parcelflow.sources.csv_records import read_header, read_records
from tests.support import (
    assert_same_rows,
    configured,
    recorded_plans,
    low_size_limits,
    to_tuples,
)

HEADER = "Flooring,PropertyType"
# Synthetic files covering CR, LF and CRLF line endings and deliberately malformed quoting.
CSV_SAMPLES = [
    f"{HEADER}\r\noak,Residential\nash,Residential\nelm,Residential\n",
    f"{HEADER}\noak,Residential\r\nash,Residential\r\n",
    f"{HEADER}\roak,Residential\r\rash,Residential",
    f'\ufeff{HEADER}\r\n"x\r\ny",Residential\r\n"a\rb\n\nc",Residential\r\nlast,Residential\r\n',
    f'{HEADER}\n6" oak,Residential\n"two\nlines",Residential\r8" ash,Residential\n',
    f'{HEADER}\n"wide" plank,Residential\n "not quoted,Residential\n"a""\n""b",Residential\n',
]


def parse_with_stdlib_csv(text: str) -> list[list[str]]:
    return [record for record in csv.reader(io.StringIO(text, newline="")) if record][
        1:
    ]


def force_input_splits(spark, num_partitions: int):
    """Configure Spark to split even tiny files into `num_partitions` input partitions."""
    settings = {
        "spark.sql.files.openCostInBytes": 1,
        "spark.sql.files.minPartitionNum": num_partitions,
    }
    return configured(spark, settings)


@pytest.fixture(params=[1, 6], ids=["whole", "split"])
def any_block_size(request, spark):
    with force_input_splits(spark, request.param):
        yield


def test_combined_records_are_unchanged_and_in_file_order(
    spark, tmp_path, any_block_size
):
    for month, text in enumerate(CSV_SAMPLES, start=202401):
        (tmp_path / f"Sold{month}.csv").write_bytes(text.encode())
    combined = combine_sold_files(spark, str(tmp_path)).orderBy("line_id").collect()
    expected = [
        record for text in CSV_SAMPLES for record in parse_with_stdlib_csv(text)
    ]
    assert [[row.flooring, row.property_type] for row in combined] == expected
    assert len({row.line_id for row in combined}) == len(expected)


def test_validate_sold_reads_part_files(spark, tmp_path, output, any_block_size):
    folder = tmp_path / "sold_combined.csv"
    folder.mkdir()
    for part_index, text in enumerate(["", *CSV_SAMPLES]):
        (folder / f"part-{part_index}.csv").write_bytes(text.encode())
    validate_sold(spark, str(tmp_path), output_dir=output.path)
    expected = [
        record for text in CSV_SAMPLES for record in parse_with_stdlib_csv(text)
    ]
    assert_same_rows(output.read("sold_validated"), expected)


def test_mortgage_rates_with_mixed_line_endings(spark, tmp_path, any_block_size):
    text = b"date,rate\n2024-01-04,6\r\n2024-01-11,7\r2024-01-18\r\n"
    (tmp_path / "mortgage_rates.csv").write_bytes(text)
    assert to_tuples(monthly_mortgage_rates(spark, str(tmp_path))) == [
        ("2024-01", 2, 6.5)
    ]


@pytest.mark.parametrize("group_rows", [10**6, 100])
def test_parsing_matches_stdlib_csv_on_random_input(spark, tmp_path, group_rows):
    rng, texts = Random(group_rows), {}
    for file_id, line_endings in enumerate(
        [["\n"], ["\r"], ["\r\n"], ["\n", "\r", "\r\n"]]
    ):
        body = "".join(rng.choices([*'ab é,,""', *line_endings], k=6000))
        texts[file_id] = f'"a\nheader",b{line_endings[0]}{body}.'
        (tmp_path / f"{file_id}.csv").write_bytes(texts[file_id].encode())
    assert read_header(spark, str(tmp_path / "0.csv"), size=4) == '"a\nheader",b'
    with force_input_splits(spark, 5), low_size_limits(
        spark, rows=group_rows, size=100 * group_rows
    ):
        records_df = read_records(
            spark, {key: str(tmp_path / f"{key}.csv") for key in texts}
        )
        actual = (
            split_lines(records_df, "csv_line", 99, [""])
            .orderBy("file_id", "line_id")
            .collect()
        )
    expected = [
        (key, record)
        for key, text in texts.items()
        for record in parse_with_stdlib_csv(text)
    ]
    assert [
        (row.file_id, [cell or "" for cell in row.cells]) for row in actual
    ] == expected


def test_part_file_with_unbalanced_quotes_is_read_in_parallel_and_copied_once(
    spark, tmp_path
):
    (tmp_path / "part-0.csv").write_text(
        HEADER + '\n6" oak,a' * 5000 + '\n"two\nlines",b'
    )
    with force_input_splits(spark, 12), recorded_plans(spark) as plans:
        records_df = read_records(spark, {0: str(tmp_path)})
        partition_ids = [
            row.task
            for row in records_df.withColumn("task", spark_partition_id()).collect()
        ]
    assert len(partition_ids) == 5001 and len(set(partition_ids)) >= 8
    assert sum("Scan text" in plan for plan in plans) == 1
    assert (
        sum(bool(re.search(r"WriteFiles\nInput.*\btext#", plan)) for plan in plans) == 1
    )
    assert not any("rangepartitioning" in plan for plan in plans)
