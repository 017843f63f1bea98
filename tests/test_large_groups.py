"""Skew-aware operators match a reference computation, with and without splitting large groups."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    lit,
    repeat,
    spark_partition_id,
    struct,
)

from parcelflow.operators.components import connected_components
from parcelflow.operators.districts import districts_by_key
from parcelflow.operators.lookup import Lookup, with_group_aggregates
from parcelflow.operators.ordered import (
    OrderedGroups,
    lead_scan,
    forward_fill,
    lag_scan,
    row_number,
    running_sum,
)
from parcelflow.operators.quantiles import Quantile, summarise
from parcelflow.operators.sampling import stratified_sample
from parcelflow.operators.spatial import ShapeIndex
from parcelflow.sources.storage import glob_paths, scratch_path, create_local_dataframe
from tests.support import (
    assert_same_rows,
    configured,
    get_executed_plan,
    low_size_limits,
    to_tuples,
)

FRACTIONS = (0, 0.25, 0.5, 0.99, 1)
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(params=["whole", "split"])
def either_path(request, spark):
    if request.param == "whole":
        yield
    else:
        with low_size_limits(spark):
            yield


def quantile_by_sorting(values: list[float | None], fraction: float) -> float | None:
    sorted_values = sorted(value for value in values if value is not None)
    if not sorted_values:
        return None
    position = fraction * (len(sorted_values) - 1)
    lower = sorted_values[math.floor(position)]
    upper = sorted_values[math.ceil(position)]
    return (
        lower if lower == upper else lower * (1 - position % 1) + upper * (position % 1)
    )


def test_quantiles_are_exact(spark, either_path):
    rng = Random(1)
    groups = {
        "spread": [rng.lognormvariate(0, 30) * rng.choice([-1, 1]) for _ in range(300)],
        "neighbouring doubles": [1 + step * 2**-52 for step in range(200)] + [1.001],
        "repeated": [5.0] * 100 + [6.0] * 100,
        "extreme": [
            -math.inf,
            -1.7e308,
            -0.0,
            0.0,
            5e-324,
            1.7e308,
            math.inf,
            math.inf,
            None,
        ],
        "small": [1.0, 2.0, 3.0, 4.0],
        "empty": [None] * 20,
        None: [float(value) for value in range(50)],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    measures = {
        f"q{i}": Quantile("x", fraction) for i, fraction in enumerate(FRACTIONS)
    }
    summary = summarise(
        create_local_dataframe(spark, rows, "key string, x double"),
        ["key"],
        {"n": F.count("*"), **measures},
    )
    expected = {
        (
            key,
            len(values),
            *(quantile_by_sorting(values, fraction) for fraction in FRACTIONS),
        )
        for key, values in groups.items()
    }
    assert set(to_tuples(summary)) == expected


@pytest.mark.parametrize("hot_rows", [0, 100])
def test_quantiles_of_many_small_groups_avoid_collect_list(spark, hot_rows):
    rng = Random(3)
    keys = [key for key in (None, *range(40)) for _ in range(rng.randint(1, 12))]
    rows = [
        (key, rng.choice([None, rng.random()]), rng.randint(0, 3))
        for key in keys + [99] * hot_rows
    ]
    measures = {"x": Quantile("x", 0.25), "y": Quantile("y", 0.5)}
    with low_size_limits(spark, rows=20, size=10**6):
        summary = summarise(
            create_local_dataframe(spark, rows, "key int, x double, y int"),
            ["key"],
            measures,
        )
    assert "collect_list" not in get_executed_plan(summary)
    assert hot_rows or get_executed_plan(summary).count("Exchange") == 1

    def expected_row(key):
        _, xs, ys = zip(*(row for row in rows if row[0] == key))
        return key, quantile_by_sorting(xs, 0.25), quantile_by_sorting(ys, 0.5)

    assert_same_rows(summary, map(expected_row, {row[0] for row in rows}))


@pytest.mark.parametrize("size", [0, 4, 101])
def test_global_quantiles(spark, either_path, size):
    summary = summarise(spark.range(size), [], {"q": Quantile("id", 0.25)})
    assert to_tuples(summary) == [(quantile_by_sorting(list(range(size)), 0.25),)]
    assert "NestedLoop" not in get_executed_plan(summary)


def test_global_quantile_of_all_null_column_is_null(spark, either_path):
    df = spark.range(50).withColumn("x", lit(None).cast("double"))
    assert to_tuples(
        summarise(df, [], {"n": F.count("*"), "q": Quantile("x", 0.5)})
    ) == [(50, None)]


def test_ordered_scans_carry_state_across_slices(spark, either_path):
    rng, rows, expected = Random(2), [], []
    for key, size in {"hot": 120, None: 40, "small": 3, "single": 1}.items():
        total, last_non_null = 0, None
        for step in range(size):
            amount = rng.randint(0, 9)
            mark = rng.choice([None] * 12 + [step])
            total = total + amount
            last_non_null = last_non_null if mark is None else mark
            neighbours = (
                step - 1 if step else None,
                step + 1 if step + 1 < size else None,
            )
            rows.append((key, step, amount, mark))
            expected.append((key, step, *neighbours, step + 1, total, last_non_null))
    rng.shuffle(rows)
    df = create_local_dataframe(
        spark, rows, "key string, step int, amount int, mark int"
    )
    scanned = OrderedGroups.of(df, ["key"], ["step"]).scan(
        before=lag_scan("step"),
        after=lead_scan("step"),
        place=row_number(),
        total=running_sum("amount"),
        known=forward_fill(col("mark")),
    )
    columns = ("key", "step", "before.step", "after.step", "place", "total", "known")
    assert_same_rows(scanned.rows.select(*columns), expected)


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_lookup_join_with_hot_and_null_keys(spark, either_path, how):
    keys = [0] * 60 + [None] * 30 + [99] * 20 + list(range(60))
    df = create_local_dataframe(spark, enumerate(keys), "id int, key int")
    labels = {key: f"label {key}" for key in (None, *range(40))}
    lookup = Lookup.of(
        create_local_dataframe(spark, labels.items(), "key int, label string")
    )
    expected = {
        "left": [(n, key, labels.get(key)) for n, key in enumerate(keys)],
        "inner": [(n, key, labels[key]) for n, key in enumerate(keys) if key in labels],
        "left_anti": [(n, key) for n, key in enumerate(keys) if key not in labels],
    }
    assert_same_rows(lookup.join(df, ["key"], how), expected[how])


def max_partition_fraction(df):
    sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


def test_hot_key_is_salted_when_its_lookup_rows_are_too_large_to_broadcast(spark):
    df = spark.range(400).withColumn("key", lit(0))
    lookup = Lookup.of(
        create_local_dataframe(
            spark, [(0, "x" * 500), (0, "y")], "key int, label string"
        )
    )
    with low_size_limits(spark, rows=10), configured(spark, NO_COALESCING):
        joined = lookup.join(df, ["key"])
        assert max_partition_fraction(joined) < 0.4
    assert_same_rows(
        joined, [(n, 0, label) for n in range(400) for label in ("x" * 500, "y")]
    )


def test_district_join_spreads_hot_listing_key_across_partitions(spark):
    square = [[[[0.0, 0.0], [2.0, 0.0], [2.0, 2.0], [0.0, 2.0], [0.0, 0.0]]]]
    shape_field = "shape array<array<array<array<double>>>>"
    schema = f"district_id long, school_district_name string, {shape_field}"
    index = ShapeIndex.of(create_local_dataframe(spark, [(1, "Elm", square)], schema))
    df = spark.range(60, numPartitions=1).withColumns(
        dict.fromkeys(("listing_key", "longitude", "latitude"), lit("1"))
    )
    joined = districts_by_key(df, index)
    assert max_partition_fraction(joined) < 0.4
    assert_same_rows(
        joined.select("id", "district_id"), [(n, 1) for n in range(60)] * 60
    )


def test_lookup_broadcast_threshold_uses_bytes_not_rows(spark):
    def make_lookup(text_length):
        nested = array(struct(repeat(lit("x"), text_length).alias("text")))
        return Lookup.of(spark.range(1).withColumn("nested", nested))

    with low_size_limits(spark, size=1000):
        assert "BroadcastHashJoin" in get_executed_plan(
            make_lookup(10).join(spark.range(3), ["id"])
        )
        assert "Broadcast" not in get_executed_plan(
            make_lookup(5000).join(spark.range(3), ["id"])
        )


def test_group_aggregates_are_added_to_each_row(spark, either_path):
    keys = ["hot"] * 20 + [None] * 7 + ["cold"]
    df = create_local_dataframe(spark, enumerate(keys), "id int, key string")
    with_counts = with_group_aggregates(df, ["key"], size=F.count("*"))
    assert_same_rows(
        with_counts.rows, [(n, key, keys.count(key)) for n, key in enumerate(keys)]
    )


def test_connected_components_removes_intermediate_scratch_data(spark):
    scratch_glob = scratch_path(spark).rpartition("/")[0] + "/*"
    count_before = len(glob_paths(spark, scratch_glob))
    connected_components(spark.range(6).selectExpr("id", "id + 1"))
    assert len(glob_paths(spark, scratch_glob)) == count_before + 1


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = [(node, node + 1) for node in range(300)]
    star = [(1100, node) for node in range(1000, 1100)]
    cycle = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000), (3000, 3000)]
    edges = create_local_dataframe(spark, chain + star + cycle, "one int, other int")
    members = defaultdict(list)
    for node, component in connected_components(edges).rows.collect():
        members[component].append(node)
    expected = [list(range(301)), list(range(1000, 1101)), [2000, 2001, 2002]]
    assert sorted(map(sorted, members.values())) == expected


def test_stratified_sample_has_exact_sizes_and_ignores_input_order(spark):
    sizes = {"large": 60_001, "ten": 10, "eleven": 11, None: 1}
    strata = [stratum for stratum, size in sizes.items() for _ in range(size)]
    df = create_local_dataframe(spark, enumerate(strata), "id long, stratum string")
    sample = stratified_sample(df, ["stratum"], "id", 10).collect()

    sample_sizes = Counter(row.stratum for row in sample)
    assert sample_sizes == {"large": 6001, "ten": 1, "eleven": 2, None: 1}
    assert len({row.id for row in sample}) == len(sample)
    assert all(
        row.sample_weight == sizes[row.stratum] / sample_sizes[row.stratum]
        for row in sample
    )
    bucket_counts = Counter(row.id // 10_000 for row in sample if row.id < 60_000)
    assert all(
        abs(count - 1000) < 5 * math.sqrt(1000) for count in bucket_counts.values()
    )
    reordered = df.repartition(3).sortWithinPartitions(desc("id"))
    assert_same_rows(stratified_sample(reordered, ["stratum"], "id", 10), sample)
