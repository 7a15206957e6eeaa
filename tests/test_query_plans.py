"""Test that physical plans include the optimizations needed to scale to large inputs."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import input_file_name, lit

from tests.shop import FULL_DAY
from tests.support import collect_sorted_tuples
from tillhouse.ingest.cleaning import clean
from tillhouse.marts.daily import MARTS, daily_sales
from tillhouse.marts.line_items import item_facts
from tillhouse.named_queries import get_snapshot_queries
from tillhouse.operators.joins import semi_join_on_ids
from tillhouse.periods import ALL_TIME, Period
from tillhouse.sources.exports import CLICK_EXPORT, TRANSACTION_EXPORT
from tillhouse.sources.records import BROKEN_RECORD
from tillhouse.sources.snapshot import Snapshot
from tillhouse.streaming.clicks import VISITS
from tillhouse.tables import CLICKS, TRANSACTIONS


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def test_single_day_read_uses_partition_pruning(shop):
    day_df = shop[TRANSACTIONS].read([FULL_DAY])

    assert re.search(
        r"PartitionFilters: .*day#\d+ <= 2022-06-01", get_query_plan(day_df)
    )
    assert collect_sorted_tuples(
        day_df.select(input_file_name().contains("/day=2022-06-01/")).distinct()
    ) == [(True,)]


def test_date_filter_is_pushed_down_to_attached_files(spark, warehouse, sample):
    Snapshot(spark, sample).attach_to(warehouse, CLICKS)

    assert "GreaterThanOrEqual(event_time,2022-06-01T00:00)" in get_query_plan(
        warehouse[CLICKS].read([FULL_DAY])
    )


@pytest.mark.parametrize("spread_by", [None, "id"])
@pytest.mark.parametrize(
    ("most_ids", "join"), [(6, "BroadcastHashJoin"), (5, "SortMergeJoin")]
)
def test_semi_join_broadcasts_ids_only_within_threshold(
    spark, as_on_a_cluster, most_ids, join, spread_by
):
    matched_df = semi_join_on_ids(
        spark.range(100),
        spark.range(6).selectExpr("id % 2 AS id"),
        "id",
        spread_by,
        most_ids,
    )

    assert join in get_query_plan(matched_df)
    assert collect_sorted_tuples(matched_df) == [(0,), (1,)]


@pytest.mark.parametrize("mart", MARTS, ids=lambda mart: mart.name)
def test_marts_avoid_python_udfs_and_prune_unused_columns(spark, sample, mart):
    snapshot = Snapshot(spark, sample)

    plan = get_query_plan(mart.build(*map(snapshot.raw, (mart.fact, *mart.dimensions))))

    assert not re.search(
        "Python|CartesianProduct|NestedLoop|event_metadata|shipment_|email", plan
    )


def test_sales_mart_counts_items_without_deserializing_them(spark, sample):
    plan = get_query_plan(daily_sales(Snapshot(spark, sample).orders))

    assert "from_json" not in plan
    assert len(re.findall("json_array_length|lengthOfJsonArray", plan)) == 1


@pytest.mark.parametrize("export", [CLICK_EXPORT, TRANSACTION_EXPORT])
def test_cleaning_uses_one_python_udf_and_no_shuffle(spark, sample, export):
    raw_df = (
        Snapshot(spark, sample)
        .export(export)
        .withColumn(BROKEN_RECORD, lit(None).cast("string"))
    )
    plan = get_query_plan(clean(raw_df, export, ALL_TIME))

    assert "Exchange" not in plan
    assert plan.count("_json_batch") == 1


def test_item_facts_need_no_shuffle(spark, sample):
    plan = get_query_plan(item_facts(Snapshot(spark, sample).orders))

    assert "Exchange" not in plan
    assert plan.count("from_json(ArrayType(StructType") == 1


def test_recent_visits_read_uses_partition_pruning(warehouse):
    recent_df = warehouse.create(VISITS).read(Period(FULL_DAY, ALL_TIME.last))

    assert re.search(
        r"PartitionFilters: .*end_day#\d+ >= 2022-06-01", get_query_plan(recent_df)
    )


@pytest.mark.parametrize(
    "name",
    [
        "category_performance",
        "mart_blocking_orders",
        "order_total_mismatches",
        "revenue_reconciliation",
        "top_products",
        "unknown_products",
    ],
)
def test_cart_json_is_parsed_once(spark, sample, name):
    assert (
        get_query_plan(get_snapshot_queries()[name](spark, sample)).count(
            "from_json(ArrayType(StructType"
        )
        == 1
    )
