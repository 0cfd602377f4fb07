"""Validate approximate and implementation-defined results against exact reference values."""

import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_dataset_path,
    edit_distance,
    run_sql,
)
from tillhouse.plans.quality import estimates
from tillhouse.plans.quality.load_changes import load_fingerprints
from tillhouse.plans.reports.competitors import quote_catalog_match
from tillhouse.plans.reports.customers import approx_rolling_buyers
from tillhouse.sql_text import expand_placeholders, load_statement


@pytest.fixture(params=["odd_rows", "supplied"])
def data_dir(request, odd_dir):
    return odd_dir if request.param == "odd_rows" else get_dataset_path("sf0.1")


def run_exact_query(data_dir, sql):
    return run_sql(data_dir, expand_placeholders(sql))[1]


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_key_cardinality_is_within_tolerance(spark, data_dir):
    expected = {
        (day, column): (non_null_count, distinct_count)
        for column in ("item_id", "pedido_id", "cliente_id", "produto_id")
        for day, non_null_count, distinct_count in run_exact_query(
            data_dir,
            f"SELECT dt, count({column}), count(DISTINCT {column}) FROM raw_itens_pedido GROUP BY dt",
        )
    }
    result = estimates.approx_key_cardinality(spark, data_dir).collect()
    assert sorted(row[:2] for row in result) == sorted(expected)
    for day, column, non_null_count, estimate in result:
        assert non_null_count == expected[day, column][0] and is_close(
            estimate, expected[day, column][1]
        )


def test_approx_price_quantiles_are_within_tolerance(spark, data_dir):
    sql = """
        SELECT date_trunc('month', sold_at)::DATE, list(valor_unitario ORDER BY valor_unitario)
        FROM ${typed_order_lines}
        WHERE dt = (SELECT max(dt) FROM raw_itens_pedido) AND isfinite(valor_unitario)
        GROUP BY 1
    """
    prices_by_month = dict(run_exact_query(data_dir, sql))
    result = estimates.approx_price_quantiles(spark, data_dir).collect()
    assert {row.month_start: row.row_count for row in result} == {
        month: len(prices) for month, prices in prices_by_month.items()
    }
    for row in result:
        assert row.p01 <= row.p50 <= row.p99
        for name, quantile in estimates.QUANTILES.items():
            ranks = [
                n
                for n, price in enumerate(prices_by_month[row.month_start], 1)
                if price == row[name]
            ]
            rank_error = min(abs(rank - quantile * row.row_count) for rank in ranks)
            assert rank_error <= 0.002 * row.row_count + 1


def test_fingerprints_identify_unchanged_days(spark, data_dir):
    fingerprints = load_fingerprints(spark, data_dir)
    assert fingerprints.filter("checksum IS NULL").isEmpty()
    assert_matches_sql(
        fingerprints.drop("checksum"), data_dir, load_statement("unchanged_sale_days")
    )


@pytest.mark.parametrize("supplied", [False, True])
def test_quotes_match_closest_product_by_edit_distance(spark, odd_dir, supplied):
    data_dir = get_dataset_path("sf0.01") if supplied else odd_dir

    def normalize(name):
        return " ".join(filter(None, name.lower().split(" ")))

    products = run_exact_query(
        data_dir, "SELECT produto_id, nome_produto FROM ${newest_products}"
    )
    catalog = [
        (key, normalize(name)) for key, name in products if None not in (key, name)
    ]
    quoted_names_sql = """
        SELECT DISTINCT produto_nome FROM raw_precos_concorrentes
        WHERE produto_nome IS NOT NULL AND parser_strategy <> 'fallback'
    """
    expected = []
    for (name,) in run_exact_query(data_dir, quoted_names_sql):
        distances = (
            (edit_distance(normalize(name), candidate), key)
            for key, candidate in catalog
        )
        distance, key = min(
            (match for match in distances if match[0] <= 2), default=(None, None)
        )
        expected.append((name, key, distance))
    assert_same_rows(quote_catalog_match(spark, data_dir).collect(), expected)
