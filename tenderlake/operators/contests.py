"""Supplier co-bidding and head-to-head metrics that avoid a full self-join on large tenders.

All functions take one row per bid: ``tender``, ``supplier`` and ``won``. They scan the input several times,
so it should be materialized.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tenderlake.functions.columns import alias_columns
from tenderlake.operators.frames import top_per_group, union_all
from tenderlake.operators.joins import join_skewed
from tenderlake.session import get_parallelism
from tenderlake.storage.scratch import IterationCheckpoint, materialize

_TILE_SIZE = 1_000
_LARGE_TENDER_THRESHOLD = 16
_CHECKPOINT_INTERVAL = 5


def find_frequent_pairs(
    bids: DataFrame, min_shared: int, *, tile_size: int = _TILE_SIZE
) -> DataFrame:
    """Find pairs ``supplier_a < supplier_b`` with at least ``min_shared`` tenders in common.

    Returns ``n_shared`` and the counts of shared tenders that only one of them won, ``a_wins`` and ``b_wins``.

    Uses prefix filtering (Chaudhuri et al., ICDE 2006). Each supplier's ``min_shared - 1`` largest tenders
    form its suffix and the rest its prefix. A qualifying pair's smallest shared tender is in both prefixes, so
    joining prefixes finds every pair, and suffixes are then looked up only for those candidates. Infrequent
    bidders and the few largest tenders therefore never generate pairs, and the counts stay exact.
    """
    with_size = join_skewed(
        bids, bids.groupBy("tender").agg(count("*").alias("size")), ["tender"]
    )
    largest_tenders = top_per_group(
        with_size, ["supplier"], [desc("size"), "tender"], min_shared - 1
    )
    ranked_bids = materialize(
        bids.join(
            largest_tenders.select("tender", "supplier", "rank"),
            ["tender", "supplier"],
            "left",
        )
    )
    prefix = ranked_bids.filter(col("rank").isNull())
    suffix = ranked_bids.filter(col("rank").isNotNull())

    def alias_side(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            "tender",
            col("supplier").alias(f"supplier_{side}"),
            col("won").alias(f"won_{side}"),
        )

    pair_keys = ["supplier_a", "supplier_b"]
    won_a, won_b = col("won_a"), col("won_b")
    pair_aggs = alias_columns(
        n_shared=count("*"),
        a_wins=count_if(won_a & ~won_b),
        b_wins=count_if(won_b & ~won_a),
    )
    co_bids = _tiled_join(
        alias_side(prefix, "a"),
        alias_side(prefix, "b"),
        "supplier_a",
        "supplier_b",
        tile_size,
    )
    candidates = materialize(
        co_bids.filter(col("supplier_a") < col("supplier_b"))
        .groupBy(pair_keys)
        .agg(*pair_aggs)
    )

    pairs = candidates.select(pair_keys)
    in_suffix_a = pairs.join(alias_side(suffix, "a"), "supplier_a").join(
        alias_side(ranked_bids, "b"), ["tender", "supplier_b"]
    )
    in_suffix_b_only = pairs.join(alias_side(suffix, "b"), "supplier_b").join(
        alias_side(prefix, "a"), ["tender", "supplier_a"]
    )
    suffix_counts = (
        in_suffix_a.unionByName(in_suffix_b_only).groupBy(pair_keys).agg(*pair_aggs)
    )
    totals = [F.sum(name).alias(name) for name in ("n_shared", "a_wins", "b_wins")]
    return (
        candidates.unionByName(suffix_counts)
        .groupBy(pair_keys)
        .agg(*totals)
        .filter(col("n_shared") >= min_shared)
    )


def count_defeated_competitors(
    bids: DataFrame,
    *,
    crowd: int = _LARGE_TENDER_THRESHOLD,
    tile_size: int = _TILE_SIZE,
) -> DataFrame:
    """Return ``supplier`` and ``n_beaten``, the number of distinct losers in tenders it won, omitting zero counts.

    A tender is large if its winner and loser counts both exceed ``crowd``. Suppliers that won the same large
    tenders form a group, as do those that lost the same ones, and groups are paired instead of their members.
    Pairs from the remaining tenders, at most ``crowd`` per bid, add the losers whose group was not already counted.
    """
    outcome_counts = bids.groupBy("tender").agg(
        least(count_if("won"), count_if(~col("won"))).alias("lesser_side")
    )
    large_tenders = materialize(
        outcome_counts.filter(col("lesser_side") > crowd).select("tender")
    )
    large_tender_bids, small_tender_bids = (
        join_skewed(bids, large_tenders, ["tender"], how) for how in ("semi", "anti")
    )

    # Identify each set of tenders by a 128-bit digest to avoid collecting a supplier's tenders into one row.
    digest = struct(
        *(
            bit_xor(xxhash64(lit(seed), "tender")).alias(f"half_{seed}")
            for seed in (0, 1)
        )
    )
    members = materialize(
        large_tender_bids.groupBy("supplier", "won").agg(digest.alias("group"))
    )
    groups = members.groupBy("group", "won").agg(
        *alias_columns(supplier=F.min("supplier"), size=count("*"))
    )
    group_bids = join_skewed(large_tender_bids, groups, ["supplier", "won"])

    def select_by_outcome(df: DataFrame, won: bool, **columns: str) -> DataFrame:
        return df.filter(col("won") == won).select(alias_columns(**columns))

    def build_distinct_pairs(winning: DataFrame, losing: DataFrame) -> DataFrame:
        return (
            _tiled_join(
                winning, losing, winning.columns[1], losing.columns[1], tile_size
            )
            .drop("tender")
            .distinct()
        )

    group_pairs = materialize(
        build_distinct_pairs(
            select_by_outcome(group_bids, True, tender="tender", winners="group"),
            select_by_outcome(
                group_bids, False, tender="tender", losers="group", n_beaten="size"
            ),
        )
    )
    winners = select_by_outcome(members, True, supplier="supplier", winners="group")
    group_totals = group_pairs.groupBy("winners").agg(
        F.sum("n_beaten").alias("n_beaten")
    )
    large_tender_totals = join_skewed(winners, group_totals, ["winners"])

    pairs = build_distinct_pairs(
        select_by_outcome(
            small_tender_bids, True, tender="tender", supplier="supplier"
        ),
        select_by_outcome(small_tender_bids, False, tender="tender", loser="supplier"),
    )
    pairs = join_skewed(pairs, winners, ["supplier"], "left")
    pairs = join_skewed(
        pairs,
        select_by_outcome(members, False, loser="supplier", losers="group"),
        ["loser"],
        "left",
    )
    uncounted_pairs = join_skewed(
        pairs, group_pairs, ["winners", "losers"], "anti"
    ).withColumn("n_beaten", lit(1))
    return (
        union_all([large_tender_totals, uncounted_pairs])
        .groupBy("supplier")
        .agg(F.sum("n_beaten").alias("n_beaten"))
    )


def pagerank(bids: DataFrame, damping: float, iterations: int) -> DataFrame:
    """Return each ``supplier`` and its PageRank ``score`` over edges from every loser of a tender to every winner.

    Scores propagate from losers through their tenders to the winners, which gives the same sums as explicit
    edges at a cost linear in the number of bids. Dangling suppliers (no outgoing edges) send their score to a
    virtual tender that every supplier wins, so an iteration needs no separate global aggregation.
    """
    n_suppliers = bids.select("supplier").distinct().count() or 1
    wins = bids.filter("won")
    winner_counts = wins.groupBy("tender").agg(count("*").alias("n_winners"))
    out_degree = F.sum(when(~col("won"), col("n_winners"))).alias("n_links")
    suppliers = materialize(
        join_skewed(bids, winner_counts, ["tender"], "left")
        .groupBy("supplier")
        .agg(out_degree)
    )

    tender_hub = concat(lit("tender "), "tender").alias("hub")
    virtual_hub = lit("everybody").alias("hub")
    linked = suppliers.filter(col("n_links").isNotNull())
    dangling = suppliers.filter(col("n_links").isNull())
    losses = bids.filter(~col("won")).join(linked, "supplier")
    out_edges = materialize(
        losses.select(
            "supplier", tender_hub, (1 / col("n_links")).alias("share")
        ).unionByName(
            dangling.select(
                "supplier", virtual_hub, lit(1 / n_suppliers).alias("share")
            )
        )
    )
    in_edges = materialize(
        wins.select("supplier", tender_hub).unionByName(
            suppliers.select("supplier", virtual_hub)
        )
    )

    scores = suppliers.select("supplier", lit(1 / n_suppliers).alias("score"))
    total_contribution = F.sum(col("score") * col("share")).alias("flow")
    new_score = (
        (1 - damping) / n_suppliers + damping * coalesce(F.sum("flow"), lit(0.0))
    ).alias("score")
    checkpoint = IterationCheckpoint()
    for iteration in range(1, iterations + 1):
        contributions = (
            join_skewed(out_edges, scores, ["supplier"])
            .groupBy("hub")
            .agg(total_contribution)
        )
        scores = (
            join_skewed(in_edges, contributions, ["hub"], "left")
            .groupBy("supplier")
            .agg(new_score)
        )
        if iteration % _CHECKPOINT_INTERVAL == 0:
            scores = checkpoint.replace(scores)
    return scores


def _tiled_join(
    left: DataFrame, right: DataFrame, left_id: str, right_id: str, tile_size: int
) -> DataFrame:
    """Join on ``tender``, splitting large tenders into tiles of about ``tile_size`` rows per side."""
    sides = union_all(
        [
            left.select("tender", lit(1).alias("_l")),
            right.select("tender", lit(1).alias("_r")),
        ]
    )
    grid = sides.groupBy("tender").agg(
        *alias_columns(
            _rows=ceil(F.sum("_l") / tile_size), _columns=ceil(F.sum("_r") / tile_size)
        )
    )

    def assign_tiles(
        df: DataFrame, id_column: str, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        return (
            join_skewed(df, grid.dropna(), ["tender"])
            .withColumn(hashed_axis, pmod(xxhash64(id_column), col(hashed_axis)))
            .withColumn(
                replicated_axis, explode(sequence(lit(0), col(replicated_axis) - 1))
            )
        )

    # Tiles have small inputs but large outputs, so their partitions must not be coalesced by size.
    tile_keys = ["tender", "_rows", "_columns"]
    left_tiles = assign_tiles(left, left_id, "_rows", "_columns").repartition(
        get_parallelism(left.sparkSession), *tile_keys
    )
    return left_tiles.join(
        assign_tiles(right, right_id, "_columns", "_rows"), tile_keys
    ).drop("_rows", "_columns")
