"""Impact on the warehouse of migrating away from the legacy parsing and join logic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from tenderlake.functions.columns import alias_columns
from tenderlake.operators.frames import union_all
from tenderlake.plans.gold import GOLD_TABLES, GoldTable, build_gold_from_staging
from tenderlake.session import run_concurrently


def legacy_reading_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each gold table's row count and main measure total per region under the current and legacy logic.

    The legacy logic duplicates rows in the region join and drops decimal commas, so dashboard figures will change
    after migration. This report quantifies the change for dashboard owners.
    """

    def build_measure_df(table: GoldTable, compat: bool) -> DataFrame:
        df = build_gold_from_staging(
            spark, data_dir, table, only=["region", table.measure], compat=compat
        )
        columns = alias_columns(
            tabla=lit(table.name),
            is_legacy=lit(compat),
            value=col(table.measure).cast("double"),
        )
        return df.select("region", *columns)

    variants = [(table, compat) for table in GOLD_TABLES for compat in (False, True)]
    is_legacy = col("is_legacy")
    measures = alias_columns(
        n_rows=count_if(~is_legacy),
        n_rows_legacy=count_if(is_legacy),
        total=F.sum(when(~is_legacy, col("value"))),
        total_legacy=F.sum(when(is_legacy, col("value"))),
    )
    combined = union_all(
        run_concurrently(spark, lambda variant: build_measure_df(*variant), variants)
    )
    return combined.groupBy("tabla", "region").agg(*measures)
