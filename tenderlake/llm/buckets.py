"""Bucket potentially similar documents and generate candidates for comparison.

Each bucket member is a row with ``bucket``, ``doc_id``, ``size`` (its set size) and ``reach``: an upper bound
on its overlap with any document that it must be compared with in this bucket.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from tenderlake.functions.columns import alias_columns
from tenderlake.operators.frames import union_all
from tenderlake.operators.joins import join_skewed


def build_prefix_buckets(elements: DataFrame, threshold: Fraction) -> DataFrame:
    """Bucket sets by prefix filtering, with no false negatives. Expects ``doc_id``, ``version`` and ``element``.

    Under a global element ordering, the prefixes of two similar sets must overlap (Xiao et al., WWW 2008).
    Sorting by ascending frequency puts boilerplate last, so it only buckets documents that are mostly boilerplate.
    """
    frequencies = (
        elements.groupBy("element")
        .agg(count("*").alias("frequency"))
        .filter(col("frequency") > 1)
    )
    shared_element = when(col("frequency").isNotNull(), struct("frequency", "element"))
    doc_sets = (
        join_skewed(elements, frequencies, ["element"], "left")
        .groupBy("doc_id", "version")
        .agg(
            *alias_columns(
                size=count("*"), shared=sort_array(collect_list(shared_element))
            )
        )
    )
    exploded = doc_sets.select(
        "doc_id", "size", size("shared").alias("n_shared"), posexplode("shared.element")
    )
    max_overlap = (col("n_shared") - col("pos")).cast("long")
    members = exploded.select(
        "doc_id", "size", *alias_columns(bucket="col", reach=max_overlap)
    )
    return members.filter(
        col("reach") * threshold.denominator >= col("size") * threshold.numerator
    )


def with_bucket_leaders(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Add each bucket's ``n_members`` and ``leader``, dropping members that cannot have a match in the bucket.

    The leader is the member with the highest ``reach``, which in a group of edited copies is the original.
    """
    top_member = F.min(struct((-col("reach")).alias("shortfall"), "size", "doc_id"))
    bucket_stats = members.groupBy("bucket").agg(
        *alias_columns(
            n_members=count("*"), least_size=F.min("size"), leader=top_member["doc_id"]
        )
    )
    joined = join_skewed(members, bucket_stats.filter(col("n_members") > 1), ["bucket"])
    min_union = col("size") + col("least_size") - col("reach")
    return joined.filter(
        col("reach") * threshold.denominator >= min_union * threshold.numerator
    ).drop("least_size")


def build_leader_pairs(members: DataFrame) -> DataFrame:
    """Return the distinct member-leader pairs as ``left`` and ``right``."""
    pair_cols = alias_columns(
        left=least("doc_id", "leader"), right=greatest("doc_id", "leader")
    )
    return members.filter(col("doc_id") != col("leader")).select(pair_cols).distinct()


def find_unresolved_groups(members: DataFrame, clusters: DataFrame) -> DataFrame:
    """Find the groups left to compare, given the ``clusters`` (``doc_id`` and ``class``) from leader matching.

    Only an unmatched member, one outside its leader's cluster, can have an edge that merges two clusters. Buckets
    with such a member are combined into one group per leader. Returns ``leader``, ``doc_id``, ``size``, ``class``
    and ``is_seeker``: every non-leader in a group appears with false, and unmatched members appear again with true.
    """

    def with_cluster(df: DataFrame, key: str, output_col: str) -> DataFrame:
        return join_skewed(
            df, clusters.toDF(key, output_col), [key], "left"
        ).withColumn(output_col, coalesce(output_col, key))

    non_leaders = members.filter(
        (col("doc_id") != col("leader")) & (col("n_members") > 2)
    )
    non_leaders = with_cluster(non_leaders, "doc_id", "class")
    unmatched = with_cluster(non_leaders, "leader", "leader_class").filter(
        col("class") != col("leader_class")
    )
    sides = {
        True: unmatched,
        False: join_skewed(
            non_leaders, unmatched.select("bucket").distinct(), ["bucket"], "semi"
        ),
    }
    columns = ["leader", "doc_id", "size", "class"]
    return union_all(
        df.select(*columns, lit(is_query).alias("is_seeker"))
        for is_query, df in sides.items()
    ).distinct()
