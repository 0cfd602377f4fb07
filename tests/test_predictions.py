"""Tests for the prediction models, evaluated on held-out data."""

import math
import random
from collections import Counter
from datetime import date, timedelta

import pytest

from tests.support import get_dataset_path, run_sql, collect_sorted_rows, write_inputs
from tillhouse.operators.naive_bayes import with_prediction
from tillhouse.plans.predictions.forecast import forecast_daily_revenue
from tillhouse.plans.predictions.labels import (
    predict_missing_category,
    predict_missing_segment,
)
from tillhouse.plans.predictions.reversal import predict_order_reversal
from tillhouse.schemas import ORDER_LINES, PRODUCTS
from tillhouse.sql_text import expand_placeholders

LOAD_DATE = date(2026, 3, 7)


def held_out(rows):
    return [row for row in rows if row.split == "test"]


def test_category_accuracy_meets_threshold(spark):
    test_rows = held_out(
        predict_missing_category(spark, get_dataset_path("sf0.1")).collect()
    )
    assert (
        sum(row.predicted == row.categoria for row in test_rows)
        >= 0.8 * len(test_rows)
        > 0
    )


def test_predicted_categories_come_only_from_training_rows(spark, tmp_path):
    products = {
        1: ("Pá", "Jardim"),
        2: ("Panela", "Cozinha"),
        5: ("Bola", "Brinquedos"),
    }
    products |= {6: ("PANELA funda", ""), 7: ("panela FUNDA", None), 8: ("", None)}
    rows = [
        (key, name, category, None, None, LOAD_DATE)
        for key, (name, category) in products.items()
    ]
    result = predict_missing_category(spark, write_inputs(tmp_path, {PRODUCTS: rows}))
    predictions = dict(collect_sorted_rows(result, "produto_id", "predicted"))
    assert predictions.keys() == products.keys() and set(predictions.values()) <= {
        "Jardim",
        "Cozinha",
    }
    assert predictions[6] == predictions[7] == "Cozinha"


def test_naive_bayes_handles_large_vocabulary_and_many_labels(spark):
    examples = spark.range(300_000).selectExpr(
        "id", "hex(id % 5000) label", "array(hex(id)) terms"
    )
    predictions = with_prediction(examples, examples, "id", "label")
    assert predictions.filter("predicted = label").count() == 300_000


def test_segment_accuracy_beats_majority_class_baseline(spark):
    rows = predict_missing_segment(spark, get_dataset_path("sf0.1")).collect()
    ((majority_class, _),) = Counter(
        row.segmento for row in rows if row.split == "train"
    ).most_common(1)
    test_rows = held_out(rows)
    gain = sum(
        (row.predicted == row.segmento) - (majority_class == row.segmento)
        for row in test_rows
    )
    assert gain >= 0.1 * len(test_rows) > 0


def test_reversal_risk_auc_meets_threshold(spark):
    test_rows = held_out(
        predict_order_reversal(spark, get_dataset_path("sf0.01")).collect()
    )
    pos_scores, neg_scores = (
        [row.risk for row in test_rows if row.reversed is label]
        for label in (True, False)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in pos_scores for neg in neg_scores
    )
    assert u_statistic / (len(pos_scores) * len(neg_scores)) >= 0.65


def test_edge_case_rows_get_valid_predictions(spark, odd_dir):
    for query, label_col in (
        (predict_missing_category, "categoria"),
        (predict_missing_segment, "segmento"),
    ):
        rows = query(spark, odd_dir).collect()
        training_labels = {row[label_col] for row in rows if row.split == "train"} or {
            None
        }
        assert rows and {row.predicted for row in rows} <= training_labels
    risks = predict_order_reversal(spark, odd_dir)
    sql = "SELECT pedido_id FROM ${api_orders_newest_update_merge} WHERE data_pedido IS NOT NULL"
    assert collect_sorted_rows(risks, "pedido_id") == sorted(
        run_sql(odd_dir, expand_placeholders(sql))[1]
    )
    assert all(0 <= risk <= 1 for (risk,) in collect_sorted_rows(risks, "risk"))
    forecasts = [
        row.forecast for row in forecast_daily_revenue(spark, odd_dir).collect()
    ]
    assert len(forecasts) == 28 and all(0 <= value < math.inf for value in forecasts)


def test_forecast_fits_trend_and_weekly_seasonality_without_leakage(spark, tmp_path):
    def run_forecast(subdir, holdout_factor):
        rng, rows = random.Random(1), []
        for days_ago in range(1, 400):
            day = LOAD_DATE - timedelta(days_ago)
            level = (
                (1000 - days_ago)
                * (2 if day.weekday() == 4 else 1)
                * (20 if days_ago == 60 else 1)
            )
            price = (
                level
                * rng.uniform(0.97, 1.03)
                * (holdout_factor if days_ago <= 28 else 1)
            )
            rows.append((days_ago, 1, 1, 1, str(day), 1, price, LOAD_DATE))
        return collect_sorted_rows(
            forecast_daily_revenue(
                spark, write_inputs(tmp_path / subdir, {ORDER_LINES: rows})
            )
        )

    baseline = run_forecast("usual", 1)
    perturbed = run_forecast("changed", 9)
    assert [row[2] for row in baseline] == [row[2] for row in perturbed]
    assert [row[2] for row in baseline] == pytest.approx(
        [float(row[1]) for row in baseline], rel=0.08
    )


def test_forecast_uses_full_sales_history(spark, tmp_path):
    def run_forecast(early_price):
        early_dates = (
            LOAD_DATE - timedelta(days_ago) for days_ago in range(1100, 1200)
        )
        rows = [
            (1, 1, 1, 1, str(day), 1, early_price, LOAD_DATE) for day in early_dates
        ]
        rows += [
            (2, 1, 1, 1, str(LOAD_DATE - timedelta(days_ago)), 1, 90.0, LOAD_DATE)
            for days_ago in range(1100)
        ]
        data_dir = write_inputs(tmp_path / str(early_price), {ORDER_LINES: rows})
        return [
            row[2]
            for row in collect_sorted_rows(forecast_daily_revenue(spark, data_dir))
        ]

    assert run_forecast(90.0) == pytest.approx([90.0] * 28)
    assert min(run_forecast(10.0)) > 91
