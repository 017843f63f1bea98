"""Jobs that remove invalid sales and outliers and measure the impact of removing them."""

from __future__ import annotations

from dataclasses import asdict
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from parcelflow.concurrency import side_by_side
from parcelflow.feeds import KEY_MEASURES, SOLD
from parcelflow.functions.arithmetic import nan_to_null, percent
from parcelflow.jobs import job
from parcelflow.operators.lookup import Lookup
from parcelflow.operators.outliers import (
    OUTLIER_FLAGS,
    IQR_MULTIPLIER,
    bound_columns,
    bounds_from_summary,
    flag_outliers,
    compute_iqr_bounds,
    is_clean,
    is_unflagged,
    outlier_flag,
    outside,
    quartile_measures,
)
from parcelflow.operators.profiling import build_aggregate_report
from parcelflow.operators.quality import flag_totals, invalid_reason
from parcelflow.operators.quantiles import Quantile, median, median_measures, summarise
from parcelflow.operators.records import has_property_type, id_columns, select_typed
from parcelflow.operators.staging import stage
from parcelflow.plans import inputs
from parcelflow.sources.output import OutputFolder, row_count_report
from parcelflow.sources.storage import observe_metrics, create_local_dataframe


def remove_outliers(
    sales: DataFrame, output: OutputFolder, reach: float = IQR_MULTIPLIER
) -> DataFrame:
    """Overwrite `sold_flagged` and its unflagged subset `sold_clean`, and return the latter."""
    medians = {column: median(column) for column in KEY_MEASURES}
    measures = {**quartile_measures(KEY_MEASURES), **medians}
    stats_before = summarise(select_typed(sales, *KEY_MEASURES), [], measures).first()
    bounds = bounds_from_summary(stats_before, KEY_MEASURES, reach)

    totals = {"rows": F.count("*"), "clean": count_if(is_unflagged())}
    flagged, metrics = observe_metrics(
        flag_outliers(sales, bounds), {**totals, **flag_totals(OUTLIER_FLAGS)}
    )
    unflagged = output.write("sold_flagged", flagged).where(is_unflagged())
    clean, stats_after = side_by_side(
        output.spark,
        lambda: output.write("sold_clean", unflagged),
        lambda: summarise(select_typed(unflagged, *KEY_MEASURES), [], medians).first(),
    )

    row_count, column_stats = metrics.get["rows"], {}
    for column in KEY_MEASURES:
        flagged_rows = metrics.get[outlier_flag(column)]
        old_median = stats_before[column]
        new_median = stats_after[column]
        column_stats[column] = {
            **asdict(bounds[column]),
            "flagged_rows": flagged_rows,
            "flagged_pct": 100 * flagged_rows / row_count if row_count else None,
            "median_before": old_median,
            "median_after": new_median,
            "median_change_pct": (
                100 * (new_median - old_median) / old_median
                if old_median and new_median is not None
                else None
            ),
        }
    counts = {
        **row_count_report(row_count, metrics.get["clean"]),
        "invalid_rows": metrics.get["invalid_flag"],
    }
    output.report("sold_clean", {**counts, **column_stats})
    return clean


@job
def remove_sold_outliers(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    reach: float = IQR_MULTIPLIER,
    csv: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Flag invalid rows and outliers in residential sales, and write the flagged and clean tables."""
    sales = inputs.read_stage_input(spark, data_dir, SOLD, "with_metrics", source)
    output = OutputFolder(spark, output_dir, csv)
    remove_outliers(sales, output, reach)
    flagged = select_typed(
        output.read("sold_flagged"), *id_columns(sales), *KEY_MEASURES, *OUTLIER_FLAGS
    )
    return flagged.withColumn("is_clean", is_unflagged())


@job
def outlier_summary(
    spark: SparkSession, data_dir: str, *, reach: float = IQR_MULTIPLIER
) -> DataFrame:
    """Report the IQR bounds and outlier counts for price, area and days on market."""
    sales = stage(inputs.sales(spark, data_dir, *KEY_MEASURES))
    aggregates = {}
    for column, bounds in compute_iqr_bounds(sales, reach=reach).items():
        outlier_count = count_if(bounds.exclude(column))
        aggregates[column] = {
            **bounds.literals(),
            "flagged_rows": outlier_count,
            "flagged_pct": percent(outlier_count, F.count("*")),
        }
    return build_aggregate_report(sales.rows, "field_name", aggregates)


@job
def median_shift(
    spark: SparkSession, data_dir: str, *, reach: float = IQR_MULTIPLIER
) -> DataFrame:
    """Compare the medians before and after removing invalid sales and outliers."""
    sales = stage(inputs.sales(spark, data_dir, *KEY_MEASURES))
    is_clean_row = is_clean(compute_iqr_bounds(sales, reach=reach))
    clean_columns = {
        f"clean_{column}": when(is_clean_row, col(column)) for column in KEY_MEASURES
    }
    with_clean_columns = sales.narrowed(lambda df: df.withColumns(clean_columns))
    summary = summarise(
        with_clean_columns, [], median_measures(*KEY_MEASURES, *clean_columns)
    )
    row_structs = [
        struct(
            lit(column).alias("field_name"),
            col(f"median_{column}").alias("median_before"),
            col(f"median_clean_{column}").alias("median_after"),
        )
        for column in KEY_MEASURES
    ]
    pct_change = percent(col("median_after") - col("median_before"), "median_before")
    return summary.select(inline(array(*row_structs))).withColumn(
        "pct_change", nan_to_null(pct_change)
    )


@job
def sold_row_funnel(
    spark: SparkSession, data_dir: str, *, reach: float = IQR_MULTIPLIER
) -> DataFrame:
    """Reconcile sold row counts across the three filters between the raw and clean tables."""
    sales = stage(
        select_typed(
            inputs.records(spark, data_dir, SOLD), "property_type", *KEY_MEASURES
        )
    )
    is_residential = has_property_type()
    bounds = compute_iqr_bounds(sales.where(is_residential), reach=reach)
    stage_filters = {
        "residential": is_residential,
        "valid": is_residential & invalid_reason().isNull(),
        "within_bounds": is_residential & is_clean(bounds),
    }
    aggregates, rows_in = {}, F.count("*")
    for stage_no, (name, condition) in enumerate(stage_filters.items(), start=1):
        rows_out = count_if(condition)
        aggregates[name] = {
            "stage_no": lit(stage_no),
            "rows_in": rows_in,
            "rows_out": rows_out,
            "rows_removed": rows_in - rows_out,
            "removed_pct": percent(rows_in - rows_out, rows_in),
        }
        rows_in = rows_out
    return build_aggregate_report(sales.rows, "stage", aggregates).select(
        "stage_no", "stage", "rows_in", "rows_out", "rows_removed", "removed_pct"
    )


@job
def local_outlier_flags(
    spark: SparkSession, data_dir: str, *, reach: float = IQR_MULTIPLIER
) -> DataFrame:
    """Flag sale price outliers using both local (county and subtype) and global IQR bounds."""
    group_keys = ["county_or_parish", "property_sub_type"]
    sales = stage(inputs.sales(spark, data_dir, "row_id", *group_keys, "close_price"))
    global_bounds = compute_iqr_bounds(sales, ["close_price"], reach)["close_price"]
    measures = {
        "q1": Quantile("close_price", 0.25),
        "q3": Quantile("close_price", 0.75),
    }
    local_bounds = summarise(
        sales.narrowed(lambda df: df.dropna(subset=group_keys)), group_keys, measures
    )
    local_bounds = local_bounds.withColumns(bound_columns(reach=reach)).drop(*measures)
    return (
        Lookup.of(local_bounds)
        .join(sales, group_keys)
        .select(
            "row_id",
            "close_price",
            "lower_bound",
            "upper_bound",
            outside("close_price", "lower_bound", "upper_bound").alias("local_outlier"),
            global_bounds.exclude("close_price").alias("global_outlier"),
        )
    )


@job
def repeated_outlier_trim(
    spark: SparkSession, data_dir: str, *, reach: float = IQR_MULTIPLIER
) -> DataFrame:
    """Trim outliers iteratively until none remain, to assess the stability of a single pass."""
    sales = stage(inputs.sales(spark, data_dir, *KEY_MEASURES))
    measures = {"rows": F.count("*"), **quartile_measures(KEY_MEASURES)}
    summary = summarise(sales, [], measures).first()
    cumulative_bounds, round_stats = (
        bounds_from_summary(summary, KEY_MEASURES, reach),
        [],
    )
    for round_no in count(1):
        rows_in, bounds = summary["rows"], bounds_from_summary(
            summary, KEY_MEASURES, reach
        )
        # Remaining rows satisfy every round's bounds, so one filter on their intersection suffices.
        cumulative_bounds = {
            column: cumulative_bounds[column].narrowed_to(bounds[column])
            for column in bounds
        }
        summary = summarise(
            sales.where(is_clean(cumulative_bounds)), [], measures
        ).first()
        upper_bounds = (column_bounds.upper_bound for column_bounds in bounds.values())
        round_stats.append(
            (round_no, rows_in, rows_in - summary["rows"], *upper_bounds)
        )
        if summary["rows"] == rows_in:
            break
    upper_bounds_ddl = ", ".join(f"{column}_upper double" for column in KEY_MEASURES)
    return create_local_dataframe(
        spark,
        round_stats,
        f"round_no int, rows_in long, rows_removed long, {upper_bounds_ddl}",
    )
