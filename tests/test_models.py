"""Evaluate models on held-out sales and compare price indexes with direct least-squares fits."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from parcelflow.models import predictions
from parcelflow.models.anomalies import sale_anomaly_scores
from parcelflow.models.forecasts import county_sales_forecast, forecast_market_volume
from parcelflow.models.home_features import HOME_COLUMNS
from parcelflow.models.market_types import postal_market_clusters
from parcelflow.models.price_indexes import hedonic_price_index, repeat_sales_index
from parcelflow.plans import inputs
from parcelflow.sql_specs import build_spec_query
from tests.support import (
    assert_same_rows,
    data_folder,
    make_residential_records,
    run_duckdb_query,
    to_tuples,
    write_tables,
)

PREDICTORS = [
    predictions.close_price_model,
    predictions.days_on_market_model,
    predictions.over_asking_model,
    predictions.impute_living_area,
]


@pytest.fixture(scope="module")
def folder():
    return data_folder("sf0.1")


@pytest.fixture(scope="module")
def sales(folder):
    df = run_duckdb_query(folder, build_spec_query("sales")).to_pandas()
    return df.assign(month=df.close_date.dt.strftime("%Y-%m"))


@pytest.fixture(scope="module")
def earlier(sales):
    return sales[sales.close_date < "2026"]


def read_sold_records(scale: str) -> list[dict]:
    return pq.read_table(Path(data_folder(scale), "sold_records.parquet")).to_pylist()


def test_price_model_beats_median_baseline_and_matches_saved_model(
    spark, folder, earlier, output
):
    result = predictions.close_price_model(spark, folder, output_dir=output.path)
    scored = result.where("close_price > 0").toPandas()
    median_price = earlier.close_price[earlier.close_price > 0].median()
    model_error, baseline_error = (
        (prediction / scored.close_price - 1).abs().median()
        for prediction in (scored.predicted_price, median_price)
    )
    assert model_error < 0.25 * baseline_error

    model = predictions.PriceModel.load(spark, f"{output.path}/close_price_model")
    homes = inputs.sales(spark, folder, "row_id", "close_date", *HOME_COLUMNS)
    rescored = model.predict(homes.where("year(close_date) >= 2026"), "row_id")
    assert_same_rows(rescored, result.drop("close_price"))


def test_days_on_market_model_beats_median_baseline(spark, folder, earlier):
    scored = (
        predictions.days_on_market_model(spark, folder)
        .where("days_on_market >= 0")
        .toPandas()
    )
    median_days = earlier.days_on_market[earlier.days_on_market >= 0].median()
    model_error, baseline_error = (
        (np.log1p(prediction) - np.log1p(scored.days_on_market)).abs().mean()
        for prediction in (scored.predicted_days, median_days)
    )
    assert model_error < 0.85 * baseline_error


def test_over_asking_model_meets_auc_and_calibration_thresholds(spark, folder):
    scored = predictions.over_asking_model(spark, folder).toPandas()
    labels = scored.sold_over_asking
    auc = (scored.probability.rank()[labels].mean() - (labels.sum() + 1) / 2) / sum(
        ~labels
    )
    assert auc > 0.7
    assert scored.probability.mean() == pytest.approx(labels.mean(), abs=0.05)


def test_living_area_imputation_beats_median_baseline(spark, folder, sales):
    training_sales = sales[(sales.living_area > 0) & (sales.file_month < "202601")]
    scored = (
        predictions.impute_living_area(spark, folder)
        .toPandas()
        .merge(sales, on="row_id")
    )
    assert len(scored) == len(sales) - len(training_sales)
    held_out = scored[~scored.is_missing]
    model_error, baseline_error = (
        (prediction - held_out.living_area).abs().median()
        for prediction in (held_out.estimated_area, training_sales.living_area.median())
    )
    assert model_error < 0.5 * baseline_error


@pytest.mark.parametrize("predict", PREDICTORS)
def test_edge_case_predictions_are_finite_and_non_negative(spark, awkward_dir, predict):
    estimates = np.array(
        [row[-1] for row in predict(spark, awkward_dir).collect()], dtype=float
    )
    assert len(estimates) and np.isfinite(estimates).all() and (estimates >= 0).all()


@pytest.mark.parametrize("predict", PREDICTORS)
@pytest.mark.parametrize("training_rows", [0, 1])
def test_prediction_is_null_only_without_training_rows(
    spark, tmp_path, predict, training_rows
):
    numeric_fields = dict.fromkeys(
        ["close_price", "original_list_price", "living_area"], "20000"
    )
    sale = {**numeric_fields, "days_on_market": "9", "close_date": "2024-01-01"}
    held_out = {**sale, "close_date": "2026-01-01", "file_month": "202601"}
    folder = write_tables(
        tmp_path,
        sold_records=make_residential_records(held_out, *[sale] * training_rows),
    )
    (scored,) = predict(spark, folder).collect()
    assert (scored[-1] is None) == (training_rows == 0)


@pytest.mark.parametrize(
    ("predict", "outcome"),
    [
        (predictions.close_price_model, {"close_price": "1"}),
        (
            predictions.days_on_market_model,
            {"days_on_market": "999", "close_price": "1", "list_price": "1"},
        ),
        (predictions.over_asking_model, {"close_price": "1", "days_on_market": "999"}),
        (predictions.impute_living_area, {"living_area": None}),
    ],
)
def test_held_out_outcomes_do_not_leak_into_predictions(
    spark, tmp_path, predict, outcome
):
    def collect_predictions(folder):
        return [(row.row_id, row[-1]) for row in predict(spark, folder).collect()]

    original = collect_predictions(data_folder("sf0.01"))
    scored = dict(original)
    rows = [
        row | outcome if row["row_id"] in scored else row
        for row in read_sold_records("sf0.01")
    ]
    assert_same_rows(
        collect_predictions(write_tables(tmp_path, sold_records=rows)), original
    )


def test_held_out_months_do_not_leak_into_forecast(spark, tmp_path):
    original = (
        county_sales_forecast(spark, data_folder("sf0.01"))
        .drop("actual_sales")
        .collect()
    )
    months = tuple({row.year_month for row in original})
    rows = [
        row
        for row in read_sold_records("sf0.01")
        if not str(row["close_date"]).startswith(months)
    ]
    forecast_without_actuals = county_sales_forecast(
        spark, write_tables(tmp_path, sold_records=rows)
    )
    assert_same_rows(forecast_without_actuals.drop("actual_sales"), original)


def test_hedonic_index_warns_on_infinite_price(spark, tmp_path, caplog):
    sale = {"county_or_parish": "A", "close_date": "2024-01-01", "living_area": "1"}
    sales = make_residential_records(
        sale | {"close_price": "1"}, sale | {"close_price": "inf"}
    )
    hedonic_price_index(spark, write_tables(tmp_path, sold_records=sales))
    assert "1 sales have an infinite price or area" in caplog.text


def test_hedonic_index_matches_least_squares_fit(spark, folder, sales):
    valid = sales[
        (sales.close_price > 0)
        & (sales.living_area > 0)
        & sales.county_or_parish.notna()
    ]
    valid = valid[valid.month.between("2024-01", "2026-05")]
    month_dummies = pd.get_dummies(valid.month, drop_first=True)
    county_dummies = pd.get_dummies(valid.county_or_parish)
    design = np.column_stack([np.log(valid.living_area), month_dummies, county_dummies])
    elasticity, *fixed_effects = np.linalg.lstsq(
        design.astype(float), np.log(valid.close_price)
    )[0]
    counts = valid.groupby("month").size()
    expected = [
        (month, count, float(100 * np.exp(level)), float(elasticity))
        for (month, count), level in zip(counts.items(), [0, *fixed_effects])
    ]
    assert_same_rows(hedonic_price_index(spark, folder), expected)


def test_hedonic_index_is_null_for_unidentifiable_coefficients(spark, tmp_path):
    columns = ("county_or_parish", "close_date", "close_price", "living_area")
    rows = [
        ("A", "2024-01-01", "100", "1100"),
        ("A", "2024-01-02", "100", "1100"),
        ("A", "2024-02-01", "110", "1100"),
        ("B", "2024-03-01", "500", "1700"),
    ]
    folder = write_tables(
        tmp_path,
        sold_records=make_residential_records(
            *(dict(zip(columns, row)) for row in rows)
        ),
    )
    expected = [
        ("2024-01", 2, 100.0, None),
        ("2024-02", 1, 110.0, None),
        ("2024-03", 1, None, None),
    ]
    assert_same_rows(hedonic_price_index(spark, folder), expected)


def test_repeat_sales_index_matches_least_squares_fit(spark, folder, sales):
    home_key = ["postal_code", "address"]
    valid = sales[(sales.close_price > 0) & sales.month.between("2024-01", "2026-05")]
    valid = valid[(valid[home_key].fillna("") != "").all(axis=1)].sort_values(
        ["month", "row_id"]
    )
    valid = valid.drop_duplicates([*home_key, "month"], keep="last")
    previous = valid.groupby(home_key)[["month", "close_price"]].shift()
    price_ratio = valid.close_price / previous.close_price
    pair_mask = price_ratio.between(0.5, 2)
    dummies = [
        pd.get_dummies(month[pair_mask], dtype=float)
        for month in (valid.month, previous.month)
    ]
    design = dummies[0].sub(dummies[1], fill_value=0)
    levels = np.linalg.lstsq(design.iloc[:, 1:], np.log(price_ratio[pair_mask]))[0]
    expected = [
        (month, int(pair_count), float(100 * np.exp(level)))
        for (month, pair_count), level in zip(design.abs().sum().items(), [0, *levels])
    ]
    assert_same_rows(repeat_sales_index(spark, folder), expected)


def test_repeat_sales_index_excludes_disconnected_months(spark, tmp_path):
    columns = ("unparsed_address", "close_date", "close_price")
    rows = [
        ("linked", "2024-01-01", "100"),
        ("Linked", "2024-03-01", "120"),
        ("apart", "2024-02-01", "100"),
        ("apart", "2024-04-01", "150"),
        ("rebuilt", "2024-01-01", "100"),
        ("rebuilt", "2024-02-01", "201"),
    ]
    sales = make_residential_records(
        *({"postal_code": "1", **dict(zip(columns, row))} for row in rows)
    )
    index = repeat_sales_index(spark, write_tables(tmp_path, sold_records=sales))
    assert_same_rows(index, [("2024-01", 1, 100.0), ("2024-03", 1, 120.0)])


def test_market_clusters_are_compact(spark, folder, sales):
    clustered = (
        postal_market_clusters(spark, folder)
        .toPandas()
        .set_index("postal_code")
        .sort_index()
    )
    valid = sales[
        (sales.close_price > 0) & (sales.living_area > 0) & (sales.days_on_market >= 0)
    ]
    measures = ["close_price", "price_per_sqft", "days_on_market"]
    medians = valid.groupby("postal_code")[measures].median()
    assert clustered.iloc[:, :3].to_numpy() == pytest.approx(medians.to_numpy())

    log_medians = np.log1p(medians)
    points = (log_medians - log_medians.mean()) / log_medians.std(ddof=0)
    centroids = points.groupby(clustered.cluster_no).mean()
    assert list(centroids.sort_values("close_price").index) == list(range(6))
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (squared_distances.argmin(axis=1) == clustered.cluster_no).mean() >= 0.95
    assert (
        squared_distances[range(len(clustered)), clustered.cluster_no].sum()
        <= 0.5 * points.size
    )


@pytest.mark.parametrize("prices", [[], ["1"], ["1", "1", "2"]])
def test_market_clusters_with_fewer_postal_codes_than_clusters(spark, tmp_path, prices):
    sales = (
        {
            "postal_code": str(code),
            "close_price": price,
            "living_area": "1",
            "days_on_market": "1",
        }
        for code, price in enumerate(prices)
    )
    clustered = postal_market_clusters(
        spark, write_tables(tmp_path, sold_records=make_residential_records(*sales))
    )
    assert sorted(row.cluster_no for row in clustered.collect()) == [
        int(price) - 1 for price in prices
    ]


def test_forecast_beats_seasonal_naive_baseline(spark, folder, sales):
    forecast = county_sales_forecast(spark, folder).toPandas()
    counts = sales.groupby(["county_or_parish", "month"]).size()
    county_months = list(zip(forecast.county_or_parish, forecast.year_month))
    assert list(forecast.actual_sales) == [counts.get(key, 0) for key in county_months]
    last_year = [
        counts.get((county, f"2025{month[4:]}"), 0) for county, month in county_months
    ]
    model_error, baseline_error = (
        (forecast.actual_sales - prediction).abs().sum()
        for prediction in (forecast.forecast_sales, last_year)
    )
    assert model_error < baseline_error
    assert forecast.forecast_sales.sum() == pytest.approx(
        forecast.actual_sales.sum(), rel=0.15
    )


def test_market_forecast_with_short_or_steady_history():
    assert forecast_market_volume([0] * 24, 2) == [0, 0]
    assert forecast_market_volume([0] * 12 + list(range(12)), 3) == pytest.approx(
        [0, 1, 2]
    )
    assert forecast_market_volume(list(range(12)) * 2, 3) == pytest.approx([0, 1, 2])


def test_injected_anomalies_are_detected(spark, tmp_path):
    rows = read_sold_records("sf0.1")
    scores = sale_anomaly_scores(spark, data_folder("sf0.1")).toPandas().dropna()
    assert scores.is_anomaly.mean() < 0.05

    # Inject anomalies into normal sales, using values that are plausible in isolation.
    mutations = {
        "price": lambda row: {"close_price": str(float(row["close_price"]) / 3)},
        "area": lambda row: {"bedrooms_total": "10", "bathrooms_total_integer": "9"},
        "place": lambda row: {"latitude": str(float(row["latitude"]) + 1)},
    }
    injected = dict(
        zip(scores.nsmallest(30, "anomaly_score").row_id, list(mutations) * 10)
    )
    for row in rows:
        if row["row_id"] in injected:
            row |= mutations[injected[row["row_id"]]](row)
    rescored = sale_anomaly_scores(spark, write_tables(tmp_path, sold_records=rows))
    detected = dict(
        to_tuples(rescored.where("is_anomaly").select("row_id", "main_reason"))
    )
    assert injected.items() <= detected.items()
