"""Read the weekly 30-year mortgage rate series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get

from parcelflow.functions.dates import as_date
from parcelflow.functions.parsing import parse_number, parse_timestamp
from parcelflow.sources import storage
from parcelflow.sources.csv_files import read_cells
from parcelflow.sources.tables import SCHEMAS, table_path


def rate_series_path(spark: SparkSession, folder: str) -> str:
    """Where a data folder keeps the series: in its table, or else in `mortgage_rates.csv`."""
    parquet_path = table_path(folder, "mortgage_rates")
    return (
        parquet_path
        if storage.exists(spark, parquet_path)
        else f"{folder}/mortgage_rates.csv"
    )


def read_rate_series(spark: SparkSession, path: str) -> DataFrame:
    """Read `observation_date` and `rate_pct` from a Parquet table or a CSV file.

    A CSV file must have a header and two columns, which are read by position. Non-numeric rates,
    such as the `.` placeholder for holidays, become null.
    """
    if not path.lower().endswith(".csv"):
        return spark.read.schema(SCHEMAS["mortgage_rates"]).parquet(path)
    cells = col("cells")
    return read_cells(spark, path, width=2).select(
        as_date(parse_timestamp(get(cells, 0))).alias("observation_date"),
        parse_number(get(cells, 1)).alias("rate_pct"),
    )
