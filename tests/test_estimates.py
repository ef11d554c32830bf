"""Tests that compare approximate, sampling and iterative jobs with exact results."""

import bisect
from collections import Counter, defaultdict

from tenderlake.analytics.bidders import bidder_strength_rank
from tenderlake.analytics.identity import supplier_name_match
from tenderlake.analytics.prices import approx_price_quantiles
from tenderlake.analytics.spend import approx_distinct_suppliers
from tenderlake.audits.columns import approx_column_cardinality
from tenderlake.plans.packed_bidders import packed_bidders_sample
from tests import brute_force
from tenderlake.audits.parsing import column_type_profile
from tests.comparing import assert_same_rows, fetch_sql_rows


def is_close(estimate, count):
    return abs(estimate - count) <= min(count, max(2, 0.03 * count))


def test_approx_supplier_and_order_counts_are_within_tolerance(spark, large_data):
    sql = """SELECT segment, period, count(*), count(DISTINCT supplier), count(DISTINCT id_oc)
        FROM (SELECT *, unnest([strftime(day, '%Y-%m'), year::VARCHAR, 'all']) AS period FROM @spend_lines)
        WHERE segment IS NOT NULL GROUP BY segment, period"""
    actual = sorted(approx_distinct_suppliers(spark, large_data).collect())
    for row, expected in zip(
        actual, sorted(fetch_sql_rows(sql, large_data)), strict=True
    ):
        assert row[:3] == expected[:3] and all(map(is_close, row[3:], expected[3:]))


def test_approx_column_cardinality_is_within_tolerance(spark, awkward_data):
    sql = """SELECT table_name, column_name, count(raw), max(length(raw)), count(DISTINCT raw)
        FROM @staged_cells WHERE periodo IS NOT NULL GROUP BY ALL"""
    actual = sorted(approx_column_cardinality(spark, awkward_data).collect())
    for row, expected in zip(
        actual, sorted(fetch_sql_rows(sql, awkward_data)), strict=True
    ):
        assert row[:4] == expected[:4] and is_close(row[4], expected[4])


def test_approx_quantiles_are_observed_prices_within_rank_tolerance(
    spark, awkward_data
):
    sql = """SELECT product, unit, list(price ORDER BY price) FROM @spend_lines
        WHERE product IS NOT NULL AND unit IS NOT NULL AND price > 0 GROUP BY product, unit"""
    actual = sorted(approx_price_quantiles(spark, awkward_data).collect())
    for row, (*group_key, prices) in zip(
        actual, sorted(fetch_sql_rows(sql, awkward_data)), strict=True
    ):
        assert row[:3] == (*group_key, len(prices)) and list(row[3:]) == sorted(row[3:])
        for quantile, price in zip((0.25, 0.5, 0.75, 0.95), row[3:]):
            ranks = range(
                bisect.bisect_left(prices, price) + 1,
                bisect.bisect_right(prices, price) + 1,
            )
            assert any(
                abs(rank - quantile * len(prices)) <= 0.002 * len(prices) + 1
                for rank in ranks
            )


def test_packed_bidders_sample_is_one_percent_of_unpacked_table(spark, large_data):
    population = Counter(
        fetch_sql_rows("SELECT * EXCLUDE (n_fields) FROM @unpacked_bidders", large_data)
    )
    sample = Counter(map(tuple, packed_bidders_sample(spark, large_data).collect()))
    assert sample.total() == population.total() // 100 and sample <= population


def test_supplier_name_match_agrees_with_brute_force(spark, awkward_data):
    sql = "SELECT DISTINCT @upper(NombreProveedor) FROM ordenes_compra WHERE NOT @valid(RutSucursal)"
    supplier_names = fetch_sql_rows(sql, awkward_data)
    companies_by_length = defaultdict(list)
    for body, name in fetch_sql_rows(
        "SELECT DISTINCT @plain_body(rut), @upper(razon_social) FROM sii_empresas",
        awkward_data,
    ):
        if body is not None and name:
            companies_by_length[len(name)].append((body, name))
    candidates = [
        (name, body, company_name, brute_force.edit_distance(name, company_name, 2))
        for (name,) in supplier_names
        if name
        for length in range(len(name) - 2, len(name) + 3)
        for body, company_name in companies_by_length[length]
    ]
    assert_same_rows(
        supplier_name_match(spark, awkward_data),
        [pair for pair in candidates if pair[3] <= 2],
    )


def test_bidder_strength_matches_brute_force_pagerank(spark, awkward_data):
    bids = fetch_sql_rows(
        "SELECT tender, supplier, won FROM @bids WHERE is_decided", awkward_data
    )
    assert_same_rows(
        bidder_strength_rank(spark, awkward_data), brute_force.pagerank(bids, 0.85, 20)
    )


def test_all_null_column_is_profiled_as_text(spark, tmp_path):
    for table in ("ordenes_compra", "licitaciones", "oferentes", "sii_empresas"):
        spark.sql("SELECT '12' AS filled, string(NULL) AS unfilled").write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    profile_df = column_type_profile(spark, str(tmp_path)).drop("table_name")
    assert (
        sorted(profile_df.collect())
        == [("filled", 1, "integer", 0)] * 4 + [("unfilled", 0, "text", 0)] * 4
    )
