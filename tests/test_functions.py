from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from parcelflow.feeds import LISTINGS, SOLD, column_name
from parcelflow.functions.arithmetic import loan_payment, ratio, rounded_percent
from parcelflow.functions.dates import elapsed_days, file_month_start
from parcelflow.functions.geometry import (
    haversine_m,
    make_point,
    web_mercator_to_degrees,
)
from parcelflow.functions.parsing import parse_number, parse_timestamp
from parcelflow.functions.text import normalise_nfc, normalise_text
from parcelflow.months import MonthRange
from parcelflow.sources.monthly_files import month_from_file_name
from parcelflow.sources.storage import create_local_dataframe


def evaluate_expression(spark, expression, schema, cases):
    """Map each case (a single input or a tuple of inputs) to the expression's result."""
    rows = [case if isinstance(case, tuple) else (case,) for case in cases]
    results = create_local_dataframe(spark, rows, schema).select(expression).collect()
    return {case: result[0] for case, result in zip(cases, results)}


def test_parse_number(spark):
    valid_cases = {
        "3.0": 3,
        ".5": 0.5,
        "5.": 5,
        " +4.5E+05 ": 450000,
        "-INFINITY": -math.inf,
    }
    invalid_cases = dict.fromkeys(
        ["1,200", "$5", "12d", "1f", "NaN", "0x1p3", "\t1", "1\n", "", "٣"]
    )
    cases = valid_cases | invalid_cases
    assert evaluate_expression(spark, parse_number("a"), "a string", cases) == cases


def test_parse_timestamp(spark):
    valid_cases = {
        " 2024-01-05 ": datetime(2024, 1, 5),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-01-05T23:59:59.5Z": datetime(2024, 1, 5, 23, 59, 59, 500000),
    }
    invalid_cases = dict.fromkeys(
        [
            "2024",
            "2024-1-5",
            "2024-02-30",
            "01/05/2024",
            "0000-01-01",
            "2024-01-05Z",
            "2024-01-05 10:00",
            "2024-01-05T10:00:00+02:00",
            "",
        ]
    )
    cases = valid_cases | invalid_cases
    assert evaluate_expression(spark, parse_timestamp("a"), "a string", cases) == cases


def test_parse_timestamp_with_extra_formats(spark):
    day = datetime(2024, 1, 5)
    cases = {
        "01/05/2024": day,
        "2024-01-05": day,
        "13/05/2024": None,
        "1/5/24 or so": None,
    }
    assert (
        evaluate_expression(
            spark, parse_timestamp("a", ["MM/dd/yyyy"]), "a string", cases
        )
        == cases
    )


def test_division_by_zero_preserves_numerator_sign(spark):
    cases = {
        (6.0, 3.0): 2,
        (5.0, 0.0): math.inf,
        (5.0, -0.0): math.inf,
        (-5.0, 0.0): -math.inf,
        (0.0, 0.0): None,
        (math.inf, math.inf): None,
        (None, 2.0): None,
    }
    assert (
        evaluate_expression(spark, ratio("a", "b"), "a double, b double", cases)
        == cases
    )


def test_percentages_round_half_to_even(spark):
    cases = {
        (9, 10): 90.0,
        (10, 11): 90.91,
        (1, 800): 0.12,
        (3, 800): 0.38,
        (0, 0): None,
    }
    assert (
        evaluate_expression(spark, rounded_percent("a", "b"), "a long, b long", cases)
        == cases
    )


def test_loan_payment(spark):
    cases = {
        (100_000.0, 6.0): pytest.approx(599.55, abs=0.01),
        (360.0, 0.0): 1,
        (1.0, None): None,
    }
    assert (
        evaluate_expression(spark, loan_payment("a", "b"), "a double, b double", cases)
        == cases
    )


def test_elapsed_days_are_floored_and_ignore_dst(spark):
    cases = {
        (datetime(2024, 1, 1, 18), datetime(2024, 1, 2, 6)): 0,
        (datetime(2024, 1, 1, 18), datetime(2024, 1, 1, 6)): -1,
        (datetime(2024, 3, 9, 2, 30), datetime(2024, 3, 10, 2, 30)): 1,
        (datetime(1, 1, 1), datetime(9999, 12, 31)): 3_652_058,
    }
    schema = "a timestamp_ntz, b timestamp_ntz"
    assert evaluate_expression(spark, elapsed_days("a", "b"), schema, cases) == cases


def test_file_month_start_is_null_for_invalid_months(spark):
    cases = {"202402": datetime(2024, 2, 1).date(), "202413": None, "soon": None}
    assert evaluate_expression(spark, file_month_start("a"), "a string", cases) == cases


def test_text_normalisation(spark):
    cases = {" A \t\n B\u00a0c ": "a b c", "Ri\u0301o": "río", " \n": None, None: None}
    assert (
        evaluate_expression(
            spark, normalise_text(normalise_nfc("a")), "a string", cases
        )
        == cases
    )


def test_month_from_file_name(spark):
    cases = {
        "Sold2024-01_filled.csv": "202401",
        "Sold202401 (1).csv": "024011",
        "Sold.csv": None,
    }
    assert (
        evaluate_expression(spark, month_from_file_name("a"), "a string", cases)
        == cases
    )


def test_web_mercator_conversion_and_haversine_distance(spark):
    geometry = lit([[[[-13135699.9136, 4028802.0261]]]])
    quarter_circumference = haversine_m(
        make_point(lit(0.0), lit(0.0)), make_point(lit(0.0), lit(90.0))
    )
    converted, distance = (
        spark.range(1)
        .select(web_mercator_to_degrees(geometry), quarter_circumference)
        .first()
    )
    assert converted[0][0][0] == pytest.approx([-118, 34], abs=1e-6)
    assert distance == pytest.approx(6_371_000 * math.pi / 2)


def test_field_names_map_to_snake_case_columns():
    fields = ["MLSAreaMajor", "ViewYN", "BuyerAgentMlsId", "ListPrice.1"]
    columns = ["mls_area_major", "view_yn", "buyer_agent_mls_id", "list_price_1"]
    assert list(map(column_name, fields)) == columns
    assert (len(set(LISTINGS.columns)), len(set(SOLD.columns))) == (70, 79)


def test_month_ranges():
    assert MonthRange("202411", "202502").labels() == [
        "202411",
        "202412",
        "202501",
        "202502",
    ]
    for first, last in (
        ("202413", "202501"),
        ("2024-01", "202501"),
        ("202502", "202501"),
    ):
        with pytest.raises(ValueError):
            MonthRange(first, last)
