"""Tests that compare skew-resistant operators with brute-force results on synthetic data with hot keys."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import pytest

from tenderlake.operators.components import connected_components
from tenderlake.operators.contests import (
    count_defeated_competitors,
    find_frequent_pairs,
    pagerank,
)
from tenderlake.operators.deliveries import deduplicate_rows, drop_superseded
from tenderlake.operators.edit_join import edit_distance_join
from tenderlake.operators.frames import create_literal_df, most_frequent
from tenderlake.operators.median import exact_median
from tenderlake.operators.regions import build_chilean_region_map, standardize_region
from tenderlake.operators.sampling import exact_sample
from tenderlake.operators.unpacking import repair_packed
from tenderlake.storage.scratch import materialize
from tests import brute_force
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def bids():
    """Generate bids for many small tenders, two with most suppliers, and one where every bidder wins."""
    rng = random.Random(3)
    sizes = [38, 40, *(rng.randint(1, 7) for _ in range(50))]
    tenders = [(f"t{n}", rng.sample(range(40), size)) for n, size in enumerate(sizes)]
    rows = [
        (t, supplier, i == 0 or rng.random() < 0.2)
        for t, bidders in tenders
        for i, supplier in enumerate(bidders)
    ]
    return [*rows, ("everybody", 1, True), ("everybody", 99, True)]


@pytest.fixture(scope="module")
def stored_bids(spark, bids):
    return materialize(
        create_literal_df(spark, bids, "tender string, supplier bigint, won boolean")
    )


@pytest.mark.parametrize("accuracy", [5, 50, 10_000])
def test_medians_are_exact_at_any_accuracy(spark, accuracy):
    rng = random.Random(accuracy)
    groups = {
        str(size): [rng.uniform(-9, 9) for _ in range(size)]
        for size in (*range(1, 40), 5_000, 5_001)
    }
    groups |= {
        None: [1.0] * 500 + [3.0] * 500,
        "ties": [float(rng.randint(0, 3)) for _ in range(2_000)],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    rng.shuffle(rows)
    df = materialize(spark.createDataFrame(rows, "key string, value double"))
    expected = [
        (key, len(values), statistics.median(values)) for key, values in groups.items()
    ]
    assert_same_rows(exact_median(df, ["key"], "value", accuracy=accuracy), expected)


def test_connected_components_handles_long_chains_and_hubs(spark):
    rng = random.Random(5)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((5_000, leaf) for leaf in range(1_000, 1_200)),
        (7_000, 7_000),
    ]
    edges += [
        (rng.randrange(2_000, 2_200), rng.randrange(2_000, 2_200)) for _ in range(120)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if len(component) > 1
    ]
    assert_same_rows(
        connected_components(
            create_literal_df(spark, edges, "a bigint, b bigint"), "a", "b"
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("max_distance", "comparisons_per_text"), [(0, 200), (1, 3), (2, 3), (3, 200)]
)
def test_edit_distance_join_matches_brute_force(
    spark, max_distance, comparisons_per_text
):
    rng = random.Random(max_distance)

    def generate_names():
        stems = ("".join(rng.choices("añ😀 ", k=rng.randint(0, 6))) for _ in range(150))
        prefixes = ["", "COMERCIAL ", "COMERCIL "]
        suffixes = ["", " SPA"]
        return sorted(
            {rng.choice(prefixes) + stem + rng.choice(suffixes) for stem in stems}
        )

    left, right = generate_names(), generate_names()
    distances = (
        (a, b, brute_force.edit_distance(a, b, max_distance))
        for a in left
        for b in right
    )
    matches_df = edit_distance_join(
        create_literal_df(
            spark, [(name,) for name in [*left, *left, None]], "a string"
        ),
        create_literal_df(spark, [(name,) for name in right], "b string"),
        max_distance,
        comparisons_per_text=comparisons_per_text,
    )
    assert_same_rows(
        matches_df, [pair for pair in distances if pair[2] <= max_distance]
    )


@pytest.mark.parametrize(("min_shared", "tile_size"), [(1, 1_000), (2, 7), (3, 1_000)])
def test_frequent_pairs_match_brute_force(bids, stored_bids, min_shared, tile_size):
    bids_by_tender = defaultdict(list)
    pair_counts = defaultdict(Counter)
    for tender, supplier, won in bids:
        bids_by_tender[tender].append((supplier, won))
    for tender_bids in bids_by_tender.values():
        for (a, a_won), (b, b_won) in combinations(sorted(tender_bids), 2):
            pair_counts[a, b].update(
                shared=1, a=int(a_won > b_won), b=int(b_won > a_won)
            )
    expected = [
        (*pair, n["shared"], n["a"], n["b"])
        for pair, n in pair_counts.items()
        if n["shared"] >= min_shared
    ]
    assert_same_rows(
        find_frequent_pairs(stored_bids, min_shared, tile_size=tile_size), expected
    )


def test_large_tender_avoids_pair_explosion(spark):
    large_tender_df = spark.range(200_000).selectExpr(
        "'huge' AS tender", "id AS supplier", "id % 2 = 0 AS won"
    )
    small_tenders_df = create_literal_df(
        spark,
        [(t, s, s == 1) for t in "ab" for s in (0, 1)],
        large_tender_df.schema.toDDL(),
    )
    bids_df = materialize(large_tender_df.union(small_tenders_df))
    assert_same_rows(find_frequent_pairs(bids_df, 3), [(0, 1, 3, 1, 2)])
    assert_same_rows(
        count_defeated_competitors(bids_df).groupBy("n_beaten").count(),
        [(100_000, 100_000), (1, 1)],
    )


def test_large_tenders_with_same_bidders_avoid_pair_explosion(spark):
    tenders_df = spark.range(200_000).selectExpr(
        "explode(array(2, 3, 5)) AS divisor", "id AS supplier"
    )
    bids_df = materialize(
        tenders_df.selectExpr(
            "string(divisor) AS tender", "supplier", "supplier % divisor = 0 AS won"
        )
    )
    win_set_counts = Counter(
        frozenset(divisor for divisor in (2, 3, 5) if n % divisor == 0)
        for n in range(200_000)
    )
    expected = [
        (sum(n for other, n in win_set_counts.items() if won - other), size)
        for won, size in win_set_counts.items()
        if won
    ]
    assert_same_rows(
        count_defeated_competitors(bids_df).groupBy("n_beaten").count(), expected
    )


@pytest.mark.parametrize("crowd", [0, 2])
def test_grouping_large_tender_bidders_preserves_defeated_counts(
    bids, stored_bids, crowd
):
    expected = [
        (supplier, n_beaten)
        for supplier, _, n_beaten in brute_force.pagerank(bids, 0.8, 0)
        if n_beaten
    ]
    assert_same_rows(count_defeated_competitors(stored_bids, crowd=crowd), expected)


def test_pagerank_matches_brute_force(bids, stored_bids):
    scores_df = pagerank(stored_bids, 0.8, 7).join(
        count_defeated_competitors(stored_bids, tile_size=5), "supplier", "left"
    )
    assert_same_rows(scores_df.fillna(0), brute_force.pagerank(bids, 0.8, 7))


def test_samples_are_exact_uniform_and_independent_of_partitioning(spark):
    df = spark.range(300_099).selectExpr("if(id % 2 = 0, NULL, id) AS value")
    sample = Counter(row.value for row in exact_sample(df, 0.01, 42).collect())
    assert sample.total() == 3_000
    assert abs(sample[None] / 3_000 - 0.5) < 0.045
    assert (
        abs(
            sum(value is not None and value < 150_000 for value in sample) / 3_000
            - 0.25
        )
        < 0.045
    )
    assert all(n == 1 for value, n in sample.items() if value is not None)
    resampled_df = exact_sample(df.repartition(3), 0.01, 42, max_sorted=2)
    assert Counter(row.value for row in resampled_df.collect()) == sample


@pytest.mark.parametrize(("n_rows", "n_drawn"), [(0, 0), (5, 1)])
def test_exact_sample_handles_empty_and_small_tables(spark, n_rows, n_drawn):
    assert exact_sample(spark.range(n_rows), 0.01, 42).count() == n_drawn


def test_deduplicates_on_all_raw_columns_and_drops_superseded_rows(spark):
    old, new = date(2024, 1, 1), date(2024, 2, 1)
    rows = [
        ("1", old, "x", None),
        ("1", new, "x", None),
        ("1", new, "x", None),
        ("1", new, None, "x"),
    ]
    rows += [(" 1", new, "x", None), ("2", old, None, None), ("NA", new, None, None)]
    deduped_df = deduplicate_rows(
        create_literal_df(spark, rows, "id string, periodo date, a string, b string"),
        "id",
        [],
    )
    assert_same_rows(
        drop_superseded(deduped_df, deduped_df, "document"),
        [("1", new)] * 3 + [("2", old)],
    )


def test_region_join_duplicates_rows_only_in_compat_mode(spark):
    raw_names = [
        "METROPOLITANA",
        "RM",
        "TARAPACA",
        "ARICA Y PARINACOTA",
        "ATLANTIDA",
        None,
    ]
    df = create_literal_df(spark, enumerate(raw_names), "id int, region string")
    region_map_df = build_chilean_region_map(spark)
    standard_names = ["METROPOLITANA", "METROPOLITANA", *raw_names[2:]]
    assert region_map_df.count() == 35
    assert_same_rows(standardize_region(df, region_map_df), enumerate(standard_names))
    compat_counts_df = (
        standardize_region(df, region_map_df, compat=True)
        .groupBy("id", "region")
        .count()
    )
    assert_same_rows(
        compat_counts_df, zip(range(6), standard_names, [6, 1, 2, 1, 1, 1])
    )


def test_repair_packed_uses_column_name_as_header(spark):
    (repaired_df,) = repair_packed([spark.sql("""SELECT '1,"x,y",z' AS `a.b,c`""")])
    assert repaired_df.first().asDict() == {"a.b": "1", "c": "x,y"}


def test_most_frequent_breaks_ties_ascending_with_nulls_last(spark):
    df = create_literal_df(
        spark,
        [(value,) for value in (None, None, "b", "b", "a", "a", "c", "c", "c")],
        "x string",
    )
    assert [tuple(row) for row in most_frequent(df, "x", 3).collect()] == [
        ("c", 3),
        ("a", 2),
        ("b", 2),
    ]
