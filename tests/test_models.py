"""Tests for model accuracy on held-out data, reproducibility and absence of data leakage."""

import shutil
from datetime import date, timedelta

import numpy as np
from pyspark.sql.functions import col, desc, lit, when

from tenderlake.models.bid_wins import (
    FIRST_SCORED_DAY,
    bid_win_model,
    build_bid_features,
    predict_wins,
)
from tenderlake.models.demand import demand_forecast, forecast_year
from tenderlake.models.segments import assign_segments, supplier_segments
from tenderlake.models.trades import classify_trades, tender_trade_classifier
from tenderlake.models.unusual_orders import (
    order_anomaly_model,
    recurring_order_anomalies,
    score_orders,
)
from tenderlake.operators.frames import create_literal_df
from tenderlake.sources.tables import read_region_map, read_table
from tenderlake.storage.scratch import materialize
from tests.comparing import assert_same_rows, fetch_sql_rows


def test_supplier_clusters_are_compact_and_reproducible(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    segments_df = supplier_segments(spark, data_dir)
    rows = segments_df.collect()
    sql = """SELECT supplier, sum(spend), count(DISTINCT id_oc), count(DISTINCT buyer), max(max(day)) OVER () - max(day)
        FROM @spend_lines WHERE supplier IS NOT NULL GROUP BY supplier"""
    assert_same_rows([row[:-1] for row in rows], fetch_sql_rows(sql, data_dir))

    log_features = np.log1p(np.maximum([row[1:5] for row in rows], 0))
    clusters = np.array([row.cluster for row in rows])
    features = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(clusters) == set(range(5))
    distances = np.array(
        [
            ((features - features[clusters == k].mean(axis=0)) ** 2).sum(axis=1)
            for k in range(5)
        ]
    )
    assert (distances.argmin(axis=0) == clusters).mean() >= 0.95
    assert distances[clusters, np.arange(len(rows))].sum() <= 0.35 * (features**2).sum()
    assert_same_rows(
        assign_segments(
            materialize(segments_df.drop("cluster").repartition(5)), 5, (42, 43, 44)
        ),
        rows,
    )


def test_handles_fewer_distinct_suppliers_than_clusters(spark):
    schema = (
        "supplier bigint, spend double, n_orders bigint, n_buyers bigint, idle_days int"
    )
    suppliers_df = create_literal_df(
        spark, [(1, -5, 1, 0, 0), (2, 0, 1, 0, 0), (3, 9, 1, 0, 0)], schema
    )
    first, second, third = (
        row.cluster
        for row in assign_segments(suppliers_df, 5, (42,)).orderBy("supplier").collect()
    )
    assert first == second != third


def test_win_probabilities_outperform_training_win_rate_baseline(spark, large_data):
    sql = """SELECT tender, supplier, won, published >= DATE '2025-01-01' FROM @bids
        JOIN (SELECT @clean(id_licitacion) AS tender, max(@date(fecha_publicacion)) AS published
            FROM oferentes GROUP BY 1)
        USING (tender) WHERE is_decided AND published IS NOT NULL"""
    bids = fetch_sql_rows(sql, large_data)
    rows = bid_win_model(spark, large_data).collect()
    assert_same_rows([row[:3] for row in rows], [bid[:3] for bid in bids if bid[3]])
    assert all(0 <= row.p_win <= 1 for row in rows)
    win_rate = np.mean([won for _, _, won, is_scored in bids if not is_scored])
    assert sum((row.p_win - row.won) ** 2 for row in rows) <= 0.9 * sum(
        (win_rate - row.won) ** 2 for row in rows
    )


def test_win_probabilities_have_no_target_leakage(spark, awkward_data):
    bids_df = materialize(
        build_bid_features(
            read_table(spark, awkward_data, "oferentes"),
            read_region_map(spark, awkward_data),
        )
    )
    is_scored = col("published_on") >= FIRST_SCORED_DAY
    relabeled_df = bids_df.withColumns(
        {
            "won": col("won") | is_scored,
            "n_won": when(is_scored, col("n_bids")).otherwise(col("n_won")),
        }
    )
    expected_df, actual_df = (
        predict_wins(df, FIRST_SCORED_DAY).drop("won") for df in (bids_df, relabeled_df)
    )
    assert_same_rows(actual_df, expected_df.collect())


def test_forecast_outperforms_prior_year_mean_baseline(spark, large_data):
    rows = demand_forecast(spark, large_data).collect()
    sql = "SELECT segment, month, count(DISTINCT id_oc) FROM @spend_lines WHERE segment IS NOT NULL GROUP BY ALL"
    demand = {
        (segment, month): n for segment, month, n in fetch_sql_rows(sql, large_data)
    }
    expected = [
        (s, date(2025, m, 1), demand.get((s, date(2025, m, 1)), 0), baseline)
        for s in {segment for segment, month in demand if month.year < 2025}
        for baseline in [
            sum(demand.get((s, date(2024, m, 1)), 0) for m in range(1, 13)) / 12
        ]
        for m in range(1, 13)
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(row.forecast >= 0 for row in rows)
    errors = {
        name: sum(abs(row[name] - row.actual) for row in rows)
        for name in ("forecast", "baseline")
    }
    assert errors["forecast"] <= 0.7 * errors["baseline"]


def test_forecast_handles_sparse_history_and_ignores_future_data(spark):
    def run_forecast(*demand):
        forecast_df = forecast_year(
            create_literal_df(
                spark, demand, "segment string, month date, actual bigint"
            ),
            2025,
        )
        return forecast_df.drop("actual").collect()

    history_row = ("10", "2022-03-01", 4)
    assert len(run_forecast(history_row)) == 12 and all(
        row.forecast >= 0 for row in run_forecast(history_row)
    )
    assert_same_rows(
        run_forecast(history_row, ("10", "2025-03-01", 99), ("20", "2026-01-01", 7)),
        run_forecast(history_row),
    )


def test_trade_classifier_is_accurate_on_held_out_tenders(spark, large_data):
    sql = """SELECT tender, label FROM (
            SELECT tender, max(@date(FechaPublicacion)) AS published FROM @current_tenders GROUP BY tender)
        LEFT JOIN (SELECT @clean(id_licitacion) AS tender, max(@upper(rubro_licitacion)) AS label
            FROM oferentes GROUP BY 1)
        USING (tender) WHERE label IS NULL OR published IS NULL OR published >= DATE '2025-01-01'"""
    rows = tender_trade_classifier(spark, large_data).collect()
    assert_same_rows([row[:2] for row in rows], fetch_sql_rows(sql, large_data))
    assert all(row.predicted for row in rows)
    assert np.mean([row.predicted == row.label for row in rows if row.label]) >= 0.75


def test_trade_classifier_handles_single_class_or_empty_training_set(spark):
    schema = "tender string, label string, title string, description string"
    tenders_df = create_literal_df(
        spark, [("a", "OBRAS", "PUENTE", None), ("b", None, None, None)], schema
    )
    assert_same_rows(
        classify_trades(tenders_df, col("label").isNotNull()), [("b", None, "OBRAS")]
    )
    assert_same_rows(
        classify_trades(tenders_df, lit(False)),
        [("a", "OBRAS", None), ("b", None, None)],
    )


def test_injected_anomalies_rank_highest_with_expected_reason(spark):
    monday = date(2024, 1, 1)
    normal_rows = [
        (f"u{n}", 1, 10, "61", monday + timedelta(weeks=n % 50), 1_000 + n)
        for n in range(200)
    ]
    other_buyer_rows = [
        (f"o{n}", 2, 20, "83", monday + timedelta(days=6), 5e6 + n) for n in range(200)
    ]
    anomalies = [
        ("amount", 1, 10, "61", monday, 5e6),
        ("supplier", 1, 20, "61", monday, 1_100),
        ("product", 1, 10, "61", monday, 1_000),
        ("product", 1, 10, "83", monday, 100),
        ("timing", 1, 10, "61", monday + timedelta(days=6), 1_100),
    ]
    schema = "order string, buyer bigint, supplier bigint, segment string, day date, spend double"
    rows = (
        score_orders(
            create_literal_df(spark, normal_rows + other_buyer_rows + anomalies, schema)
        )
        .orderBy(desc("score"))
        .collect()
    )
    assert len(rows) == 404
    assert all(row.id_oc == row.main_reason and row.rank <= 4 for row in rows[:4])


def test_rare_secondary_segment_raises_anomaly_score_for_frequent_buyer(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.01")
    orders_df = spark.read.parquet(f"{data_dir}/ordenes_recurrentes.parquet")
    orders_df.selectExpr("*", "'' AS UnidadMedida", "'' AS precioNeto").write.parquet(
        f"{tmp_path}/ordenes_compra.parquet"
    )
    shutil.copy(f"{data_dir}/mapeo_regiones.parquet", tmp_path)
    sql = """SELECT DISTINCT id_oc
        FROM (SELECT buyer, id_oc, segment, sum(spend) AS part FROM @spend_lines GROUP BY ALL)
        QUALIFY count(*) OVER (PARTITION BY buyer, segment) = 1 AND count(*) OVER (PARTITION BY buyer) > 30
        AND part < max(part) OVER (PARTITION BY id_oc) AND segment IS NOT NULL AND buyer IS NOT NULL"""
    scores = {
        row.id_oc: row.score
        for row in recurring_order_anomalies(spark, data_dir).collect()
    }
    rare_segment_scores = [
        scores[order_id] for (order_id,) in fetch_sql_rows(sql, str(tmp_path))
    ]
    assert rare_segment_scores and np.median(rare_segment_scores) > np.quantile(
        list(scores.values()), 0.8
    )


def test_every_order_with_buyer_has_finite_anomaly_score(spark, awkward_data):
    rows = order_anomaly_model(spark, awkward_data).collect()
    expected = fetch_sql_rows(
        "SELECT DISTINCT id_oc, buyer FROM @spend_lines WHERE buyer IS NOT NULL",
        awkward_data,
    )
    assert_same_rows([row[:2] for row in rows], expected)
    assert np.isfinite([row.score for row in rows]).all()
