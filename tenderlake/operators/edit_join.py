"""An exact edit-distance join that uses recursive blocking to avoid a cross join.

If two strings are within k edits and one is split in half, the other can be split near the same position so
that the k edits are distributed between the halves. A half with no edits is identical in both strings and
becomes part of the bucket key; a half with edits remains an unmatched segment, or *gap*. Names share many
common substrings, so some buckets are oversized. These are split recursively on their highest-cardinality gap
until every bucket is cheap to verify. Every distribution of edits is enumerated, so no match is missed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_max,
    array_position,
    col,
    concat,
    count_if,
    explode,
    get,
    left,
    length,
    levenshtein,
    lit,
    sequence,
    shiftright,
    struct,
    substr,
    when,
    xxhash64,
)

from tenderlake.functions.columns import ColumnOrName, alias_columns
from tenderlake.operators.frames import union_all
from tenderlake.operators.joins import join_skewed
from tenderlake.storage.scratch import materialize


def edit_distance_join(
    left_df: DataFrame,
    right_df: DataFrame,
    max_distance: int,
    *,
    comparisons_per_text: int = 50,
) -> DataFrame:
    """Join the distinct values of two single-column DataFrames within ``max_distance`` and add their ``distance``.

    A bucket is split further while it needs more than ``comparisons_per_text`` comparisons per row.
    This threshold affects performance only, not the result.
    """
    texts_df = union_all(
        df.toDF("text").dropna().distinct().withColumn("is_left", lit(is_left))
        for df, is_left in ((left_df, True), (right_df, False))
    )
    # Bucket each left string with the right strings of every length reachable within max_distance edits.
    pending_df = texts_df.withColumn(
        "growth", _explode_length_deltas(lit(max_distance))
    ).withColumns(
        {
            "bucket": length("text") - col("growth"),
            "gaps": array(_gap_struct("text", lit(max_distance), "growth")),
            "chosen": lit(0),
        }
    )

    candidate_dfs = []
    while True:
        bucketed_df = materialize(_split_chosen_gap(pending_df))
        oversized_df = materialize(
            _find_oversized_buckets(bucketed_df, max_distance, comparisons_per_text)
        )
        left_texts_df = bucketed_df.filter("is_left").select(
            "bucket", *alias_columns(left="text")
        )
        right_texts_df = bucketed_df.filter("NOT is_left").select(
            "bucket", *alias_columns(right="text")
        )
        candidate_dfs.append(
            join_skewed(left_texts_df, oversized_df, ["bucket"], "anti").join(
                right_texts_df, "bucket"
            )
        )
        if oversized_df.isEmpty():
            break
        pending_df = join_skewed(bucketed_df, oversized_df, ["bucket"])

    distance = levenshtein("left", "right", max_distance)
    matches_df = (
        union_all(candidate_dfs).filter(distance >= 0).select("left", "right", distance)
    )
    return matches_df.distinct().toDF(*left_df.columns, *right_df.columns, "distance")


def _gap_struct(
    text: ColumnOrName, edits: ColumnOrName, length_delta: ColumnOrName
) -> Column:
    """Build a gap struct: a substring, its edit budget, and its length minus that of the right-side substring."""
    return struct(alias_columns(text=text, edits=edits, growth=length_delta))


def _explode_length_deltas(edits: Column) -> Column:
    """Generate one row per length delta from ``-edits`` to ``edits`` for left strings; right strings get only 0."""
    max_delta = when(col("is_left"), edits).otherwise(0)
    return explode(sequence(-max_delta, max_delta))


def _split_chosen_gap(bucketed_df: DataFrame) -> DataFrame:
    """Halve each row's chosen gap and assign a bucket for every distribution of its edits between the halves."""
    text, edits, delta = (col(f"gap.{field}") for field in ("text", "edits", "growth"))
    first_edits = col("first_edits")
    first_delta = col("first_growth")
    split_pos = shiftright(length(text) - delta, 1) + first_delta
    halves = [
        _gap_struct(left(text, split_pos), first_edits, first_delta),
        _gap_struct(
            substr(text, split_pos + 1), edits - first_edits, delta - first_delta
        ),
    ]
    equal_halves = [when(half["edits"] == 0, half["text"]) for half in halves]
    other_gaps = F.filter("gaps", lambda _, index: index != col("chosen"))
    remaining_gaps = concat(
        other_gaps, F.filter(array(halves), lambda half: half["edits"] > 0)
    )
    return (
        bucketed_df.withColumn("gap", get("gaps", "chosen"))
        .withColumn("first_edits", explode(sequence(lit(0), edits)))
        .withColumn("first_growth", _explode_length_deltas(first_edits))
        .filter(
            (F.abs(delta - first_delta) <= edits - first_edits)
            & split_pos.between(0, length(text))
        )
        .select(
            "text",
            "is_left",
            *alias_columns(
                bucket=xxhash64("bucket", first_edits, *equal_halves),
                gaps=remaining_gaps,
            ),
        )
    )


def _find_oversized_buckets(
    bucketed_df: DataFrame, max_distance: int, comparisons_per_text: int
) -> DataFrame:
    """Return the buckets to split again, each with the index of its highest-cardinality splittable gap (``chosen``)."""

    def estimate_cardinality(index: int) -> Column:
        gap = get("gaps", index)
        return approx_count_distinct(
            when(length(gap["text"]) - gap["growth"] > 1, gap["text"]), rsd=0.2
        )

    n_left = count_if("is_left")
    n_right = count_if(~col("is_left"))
    is_oversized = (
        n_left.cast("double") * n_right > (n_left + n_right) * comparisons_per_text
    )
    cardinalities = array(
        [estimate_cardinality(index) for index in range(max(max_distance, 1))]
    )
    return (
        bucketed_df.groupBy("bucket")
        .agg(*alias_columns(is_crowded=is_oversized, varieties=cardinalities))
        .filter(col("is_crowded") & (array_max("varieties") > 1))
        .select(
            "bucket",
            (array_position("varieties", array_max("varieties")) - 1)
            .cast("int")
            .alias("chosen"),
        )
    )
