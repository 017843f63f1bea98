"""Write a job's tables and reports to its output folder."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import repeat
from typing import Any

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, when

from parcelflow.functions.columns import quoted
from parcelflow.operators.records import id_columns
from parcelflow.sources import storage
from parcelflow.sources.csv_files import csv_writer, get_header_names, read_written_csv
from parcelflow.sources.tables import read_all_columns, table_path

logger = logging.getLogger(__name__)

Report = dict[str, Any]

_CELL_LENGTHS = "cell lengths"


class OutputFolder:
    """A job's output location. Defaults to a scratch folder that lasts for the session.

    If `csv` is set, every table written is also exported as CSV. If `account` is set, each stage
    also reports per-column statistics for its input.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        csv: bool = False,
        account: bool = False,
    ) -> None:
        self.spark = spark
        self.path = path or storage.scratch_path(spark)
        self._csv, self._account = csv, account

    def table_path(self, table: str) -> str:
        return table_path(self.path, table)

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return a DataFrame backed by the written files."""
        df.write.mode("overwrite").parquet(self.table_path(table))
        written_df = self.spark.read.schema(df.schema).parquet(self.table_path(table))
        if self._csv:
            self.deliver_csv(table, written_df)
        return written_df

    def read(self, table: str) -> DataFrame:
        return read_all_columns(self.spark, self.path, table)

    def csv_path(self, table: str) -> str:
        return f"{self.path}/{table}_csv"

    def export_csv(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the `<table>_csv` folder and return a DataFrame backed by the written files."""
        csv_writer(df).save(self.csv_path(table))
        return read_written_csv(self.spark, self.csv_path(table), df.schema)

    def deliver_csv(self, table: str, df: DataFrame) -> None:
        """Overwrite the `<table>_csv` folder, using the feed's original field names as headers."""
        csv_writer(df.toDF(*get_header_names(df).values())).save(self.csv_path(table))

    def report(self, name: str, metrics: Report) -> None:
        """Log a job's metrics and save them to `reports/<name>.json`."""
        for label, value in metrics.items():
            logger.info("%s: %s = %s", name, label, value)
        text = json.dumps(metrics, default=str)
        storage.write_line(self.spark, f"{self.path}/reports/{name}.json", text)

    def read_report(self, name: str) -> Report:
        return json.loads(
            storage.read_first_line(self.spark, f"{self.path}/reports/{name}.json")
        )

    @contextmanager
    def accounting(self, name: str, df: DataFrame) -> Iterator[DataFrame]:
        """Yield `df`, collecting column statistics as it is read if `account` is set.

        The `with` block must read every row. The report `name` contains `filled_cells` for each
        header, plus `code_points` for string columns.
        """
        if not self._account:
            yield df
            return
        lengths = (
            expr(f"coalesce(length(string({quoted(column)})), 0)")
            for column in df.columns
        )
        with_lengths_df = df.withColumn(_CELL_LENGTHS, array_to_vector(array(*lengths)))
        observed_df, observation = storage.observe_metrics(
            with_lengths_df,
            {
                "rows": F.count("*"),
                "filled": _sum_per_column("numNonZeros"),
                # The L1 norm sums integers exactly, whereas the `sum` metric is derived from a mean.
                "sum": _sum_per_column("normL1"),
            },
        )
        yield observed_df.drop(_CELL_LENGTHS)

        totals = observation.get
        headers = get_header_names(df)
        string_headers = {
            headers[column] for column, dtype in df.dtypes if dtype == "string"
        }
        total_lengths = zip(headers.values(), totals["sum"] or repeat(0))
        self.report(
            name,
            {
                "rows": totals["rows"],
                "filled_cells": dict(
                    zip(headers.values(), totals["filled"] or repeat(0))
                ),
                "code_points": {
                    header: length
                    for header, length in total_lengths
                    if header in string_headers
                },
            },
        )

    def report_table(self, name: str, df: DataFrame) -> str:
        """Write a report whose size depends on the data as CSV, and return its path."""
        path = f"{self.path}/reports/{name}"
        csv_writer(df).save(path)
        return path


def _sum_per_column(metric: str) -> Column:
    """Aggregate cell lengths per column with a Summarizer metric. Returns null for empty input.

    All columns share one aggregate because every task sends its observed aggregates to the driver.
    """
    totals = Summarizer.metrics(metric).summary(col(_CELL_LENGTHS))[metric]
    return when(F.count("*") > 0, vector_to_array(totals).cast("array<long>"))


def row_count_report(rows_before: int, rows_after: int) -> Report:
    """Build a report of the row counts before and after a filter."""
    rows_removed = rows_before - rows_after
    return {
        "rows_before": rows_before,
        "rows_after": rows_after,
        "rows_removed": rows_removed,
        "removed_pct": 100 * rows_removed / rows_before if rows_before else None,
    }


def preview(df: DataFrame, *columns: str, count: int = 5) -> list[Report]:
    """Return the first `count` rows for a report, ordered by ID and then by `columns`."""
    first_rows = df.orderBy(*id_columns(df), *columns).select(*columns).take(count)
    return [row.asDict() for row in first_rows]
