"""The current version of orders and tenders.

Documents arrive in monthly deliveries (``periodo``) and may be delivered again. A document's current
rows are those of its latest delivery, and rows that are equal in every raw column count once.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, xxhash64

from tenderlake.functions.columns import alias_columns, quoted
from tenderlake.functions.text import clean_text, has_value
from tenderlake.operators.joins import join_skewed

FINGERPRINT_COLUMNS = ("fingerprint_1", "fingerprint_2")


def fingerprint_rows(rows: DataFrame, key: str, columns: Iterable[str]) -> DataFrame:
    """``document`` (the clean ``key``), ``periodo`` and the raw ``columns`` of the rows that have a key.

    A 128-bit fingerprint of the whole row stands in for the other columns, so shuffles stay narrow.
    """
    # Hashing skips nulls; the constant after each column keeps (null, 'a') apart from ('a', null).
    marker = lit(0)
    values = struct(
        [value for name in sorted(rows.columns) for value in (quoted(name), marker)]
    )
    halves = [
        xxhash64(lit(seed), values).alias(name)
        for seed, name in enumerate(FINGERPRINT_COLUMNS)
    ]
    document = clean_text(key).alias("document")
    return rows.filter(has_value(key)).select(
        document, "periodo", *dict.fromkeys(columns), *halves
    )


def deduplicate_rows(rows: DataFrame, key: str, columns: Iterable[str]) -> DataFrame:
    """``document``, ``periodo`` and the raw ``columns``, once per distinct whole row that has a key."""
    return fingerprint_rows(rows, key, columns).distinct().drop(*FINGERPRINT_COLUMNS)


def drop_superseded(rows: DataFrame, deliveries: DataFrame, key: str) -> DataFrame:
    """The rows for whose ``key`` no later ``periodo`` is listed in ``deliveries``, which must cover the rows.

    Only documents delivered more than once reach the join, and a hot key can be split in a join, which
    it cannot in a window.
    """
    redelivered = (
        deliveries.groupBy(key)
        .agg(*alias_columns(_first=F.min("periodo"), _latest=F.max("periodo")))
        .filter(col("_first") < col("_latest"))
    )
    is_current = col("periodo") == coalesce("_latest", "periodo")
    return (
        join_skewed(rows, redelivered, [key], "left")
        .filter(is_current)
        .drop("_first", "_latest")
    )


def merge_delivery(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """The current rows among fingerprinted rows that were stored before and others delivered now."""
    both = stored.unionByName(delivered)
    return drop_superseded(both, both, "document").distinct()


def summarize_latest(rows: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """One row per ``key`` with its latest ``periodo`` and the aggregates over it, in one scan and no join."""
    deliveries = rows.groupBy(key, "periodo").agg(*alias_columns(**aggregates))
    latest = max_by(struct("periodo", *aggregates), "periodo").alias("_latest")
    return deliveries.groupBy(key).agg(latest).select(key, "_latest.*")
