"""Read a preparation stage's output table from Parquet or CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelflow.operators.metrics import METRIC_TYPES
from parcelflow.operators.outliers import OUTLIER_FLAGS
from parcelflow.operators.quality import QUALITY_FLAGS
from parcelflow.operators.rates import RATE_COLUMN
from parcelflow.operators.records import coerce_dates
from parcelflow.sources import storage
from parcelflow.sources.csv_files import NULL_VALUES, read_csv

# Data types of the columns added by ingestion and later stages. Source feed fields are strings.
_ADDED_COLUMN_TYPES = {
    **dict.fromkeys(("row_id", "line_id", "district_id"), "long"),
    "loaded_at": "timestamp_ntz",
    RATE_COLUMN: "double",
    **METRIC_TYPES,
    **dict.fromkeys((*QUALITY_FLAGS, *OUTLIER_FLAGS), "boolean"),
}


def find_stage_table(spark: SparkSession, folder: str, table: str) -> str:
    """Return a table's path, trying Parquet, then a job's CSV export, then a single CSV file."""
    for path in (
        f"{folder}/{table}{suffix}" for suffix in (".parquet", "_csv", ".csv")
    ):
        if storage.exists(spark, path):
            return path
    raise FileNotFoundError(f"{folder} does not hold the table {table}")


def read_stage_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stage table with its original column types. Paths ending in `csv` are read as CSV.

    In job export folders, which end in `_csv`, only empty cells are treated as null.
    """
    path = path.rstrip("/")
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"There is no table {path}")
    if not path.lower().endswith("csv"):
        return spark.read.parquet(storage.escape_glob(path))
    df = read_csv(spark, path, ("",) if path.endswith("_csv") else NULL_VALUES)
    added_types = {
        name: dtype for name, dtype in _ADDED_COLUMN_TYPES.items() if name in df.columns
    }
    df = df.withColumns(
        {name: df[name].try_cast(dtype) for name, dtype in added_types.items()}
    )
    is_cleaned = added_types.keys() >= set(QUALITY_FLAGS)
    return coerce_dates(df) if is_cleaned else df
