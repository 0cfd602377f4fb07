"""Physical plan tests that catch performance regressions otherwise visible only at scale."""

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from tillhouse.operators import skew
from tillhouse.operators.lookup import flag_key_exists, resolve_key
from tillhouse.operators.merge import get_mergeable_rows, upsert
from tillhouse.plans.ingestion.api_orders import api_page_flatten, api_page_outcomes
from tillhouse.plans.ingestion.competitor_prices import html_layout_drift
from tillhouse.plans.models.marts import build_mart_from_loads
from tillhouse.plans.models.staging import people, stage_order_lines
from tillhouse.plans.quality.model_checks import check_history_overlaps
from tillhouse.plans.reports.competitors import (
    orders_vs_competitor_price,
    quote_catalog_match,
)
from tillhouse.runtime import materialize
from tillhouse.schemas import CUSTOMERS, SALES_TABLES
from tillhouse.sources.loads import read_latest_loads


@pytest.fixture
def plan(capsys, setting):
    setting("spark.sql.maxMetadataStringLength", 1000)

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_mart_pushes_down_date_filter_prunes_columns_and_avoids_udfs(
    spark, odd_dir, plan
):
    plan_text = plan(
        build_mart_from_loads(*read_latest_loads(spark, odd_dir, *SALES_TABLES))
    )
    scans = [line for line in plan_text.splitlines() if "FileScan" in line]
    assert all("EqualTo(dt," in scan for scan in scans)
    assert sum("raw_itens_pedido" in scan for scan in scans) == 1
    assert not any(
        column in scan for scan in scans for column in ("item_id", "cpf", "status")
    )
    assert "Python" not in plan_text and "Arrow" not in plan_text


def test_mart_partially_aggregates_sales_before_shuffle(spark, odd_dir, plan, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    plan_text = plan(
        build_mart_from_loads(*read_latest_loads(spark, odd_dir, *SALES_TABLES))
    )
    pre_shuffle_plan = plan_text.partition("raw_itens_pedido")[0].rpartition(
        "Exchange"
    )[2]
    assert "partial_count" in pre_shuffle_plan and "Join" not in pre_shuffle_plan


def test_merge_scans_source_once_and_shuffles_by_key_once(
    spark, odd_dir, plan, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    customers, products, lines, _ = read_latest_loads(spark, odd_dir, *SALES_TABLES)
    source = get_mergeable_rows(
        lines, "item_id", prepare=lambda df: stage_order_lines(df, customers, products)
    )
    plan_text = plan(upsert(materialize(source), source, ["item_id"]))
    (scan,) = (line for line in plan_text.splitlines() if "raw_itens_pedido" in line)
    assert "IsNotNull(item_id)" in scan
    target_side, source_side = plan_text.split("FileScan", 1)
    assert [
        side.count("hashpartitioning(item_id") for side in (target_side, source_side)
    ] == [1, 1]


def test_salted_join_spreads_hot_key_across_partitions_despite_compression(
    spark, setting, many_partitions, monkeypatch
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 100)
    df = spark.range(12_000).selectExpr("if(id % 2 = 0, 1, id) key", "id")
    joined = skew.salted_join(
        df, spark.range(100).selectExpr("id key", "-id v"), "key", "left"
    )
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        df.withColumn("v", F.when(df.key < 100, -df.key))
    )
    assert (
        max(n for _, n in joined.groupBy(F.spark_partition_id()).count().collect())
        < 3000
    )


def test_deduplication_applies_partial_window_limit_before_shuffle(
    spark, odd_dir, plan
):
    plan_text = plan(people(*read_latest_loads(spark, odd_dir, CUSTOMERS)))
    assert "row_number(), 1, Partial" in plan_text.split("Exchange")[1]


@pytest.mark.parametrize(
    ("query", "parser"),
    [
        (api_page_outcomes, "parseJson(concat([, body"),
        (api_page_flatten, "parseJson(concat([, body"),
        (api_page_outcomes, "ArrowEvalPython"),
        (api_page_flatten, "ArrowEvalPython"),
        (html_layout_drift, "MapInArrow"),
    ],
)
def test_response_bodies_are_parsed_once(spark, odd_dir, plan, query, parser):
    assert plan(query(spark, odd_dir)).count(parser) == 1


@pytest.mark.parametrize(
    "query", [check_history_overlaps, orders_vs_competitor_price, quote_catalog_match]
)
def test_non_equi_joins_avoid_broadcast_and_cartesian_product(
    spark, odd_dir, plan, setting, query
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    plan_text = plan(query(spark, odd_dir))
    assert "Broadcast" not in plan_text and "Cartesian" not in plan_text


@pytest.mark.parametrize(
    "look_up",
    [
        lambda facts, dimension: flag_key_exists(facts, dimension, "key", "known"),
        lambda facts, dimension: resolve_key(
            facts, dimension, "key", "known", "id", "person"
        ),
    ],
)
def test_lookup_uses_aqe_skew_join_when_dimension_is_not_broadcast(
    spark, plan, setting, look_up
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.shuffle.partitions", 32)
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    facts = spark.range(0, 200_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 1, id) key", "md5(hex(id)) v"
    )
    dimension = spark.range(0, 1000, 1, 8).selectExpr("id % 900 key", "id")
    result = look_up(facts, dimension).groupBy("known").agg(F.max("v"))
    result.collect()
    assert "skew=true" in plan(result)
