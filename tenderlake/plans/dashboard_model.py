"""A dimensional model for dashboards: a spend fact table with buyer, supplier, product and calendar dimensions.

A dimension key is the member's numeric ID, or -1 for the ``unknown`` member. Keys are therefore stable and unique,
and the fact table derives them without lookup joins, which would require one shuffle per dimension.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    lit,
    struct,
    unix_date,
    when,
)

from tenderlake.analytics.facts import spend_lines
from tenderlake.functions.columns import alias_columns
from tenderlake.operators.frames import union_all
from tenderlake.operators.regions import standardize_region
from tenderlake.plans.calendar import build_calendar
from tenderlake.plans.star_schema import CALENDAR
from tenderlake.session import run_concurrently
from tenderlake.sources.tables import ORDERS, read_region_map, read_table
from tenderlake.storage.scratch import materialize, resolve_output_folder, scratch_scope
from tenderlake.storage.warehouse import Warehouse

SPEND_FACTS = "fact_spend"
UNKNOWN_MEMBER, UNKNOWN_KEY = "unknown", -1


class Dimension(NamedTuple):
    """The spend line columns that supply a dimension's member ID, name and parent."""

    member: str
    name: str | None
    parent: str

    @property
    def table(self) -> str:
        return f"dim_{self.member}"

    @property
    def key_in_fact(self) -> str:
        return f"{self.member}_key"

    def key(self) -> Column:
        return coalesce(col(self.member).cast("bigint"), lit(UNKNOWN_KEY))


DIMENSIONS = (
    Dimension("buyer", "buyer_name", "region"),
    Dimension("supplier", "supplier_name", "supplier_region"),
    Dimension("product", None, "segment"),
)


@scratch_scope()
def export_model(orders: DataFrame, region_map: DataFrame, model: Warehouse) -> None:
    """Create or refresh the model from staged order rows, raising on referential integrity violations.

    Dimensions are written first and retain existing members, so foreign keys always resolve whether a
    dashboard reads the old or the new fact table.
    """
    lines_df = spend_lines(
        orders, *(field for dimension in DIMENSIONS for field in dimension if field)
    )
    lines_df = materialize(
        standardize_region(
            standardize_region(lines_df, region_map), region_map, "supplier_region"
        )
    )

    def write_dimension(dimension: Dimension) -> None:
        members_df = _build_dimension_members(lines_df, dimension)
        if model.table(dimension.table).is_sealed():
            members_df = members_df.unionByName(
                model.read(dimension.table).join(members_df, "member_key", "anti")
            )
        model.write(dimension.table, members_df)

    run_concurrently(model.spark, write_dimension, DIMENSIONS)
    model.write(CALENDAR, build_calendar(model.spark))
    foreign_keys = [
        dimension.key().alias(dimension.key_in_fact) for dimension in DIMENSIONS
    ]
    model.write(
        SPEND_FACTS,
        lines_df.select(*alias_columns(id_oc="order"), "day", "spend", *foreign_keys),
        by_month_of="day",
    )
    if violations := find_referential_integrity_violations(model).take(5):
        raise ValueError(
            f"Fact rows do not find exactly one dimension row: {violations}"
        )


def find_referential_integrity_violations(model: Warehouse) -> DataFrame:
    """Return foreign keys without exactly one match in their dimension ``table``, with the match count as ``n_rows``."""
    relationships = [
        (dimension.table, "member_key", dimension.key_in_fact)
        for dimension in DIMENSIONS
    ]
    relationships.append((CALENDAR, "fecha", "day"))

    def build_key_cols(table: str, key: str, n_rows: int) -> list[Column]:
        return alias_columns(
            table=lit(table), key=col(key).cast("string"), n_rows=lit(n_rows)
        )

    foreign_keys = array(
        [struct(build_key_cols(table, key, 0)) for table, _, key in relationships]
    )
    fact_keys_df = model.read(SPEND_FACTS).select(inline(foreign_keys))
    keys_df = union_all(
        [
            fact_keys_df,
            *(
                model.read(table).select(build_key_cols(table, key, 1))
                for table, key, _ in relationships
            ),
        ]
    )
    counts_df = keys_df.groupBy("table", "key").agg(
        *alias_columns(n_rows=F.sum("n_rows"), is_used=F.min("n_rows") == 0)
    )
    return counts_df.filter(col("is_used") & (col("n_rows") != 1)).drop("is_used")


def aggregate_spend_by_member(model: Warehouse) -> DataFrame:
    """Return the line count and total spend for each dimension member referenced by the stored fact table."""
    facts_df = model.read(SPEND_FACTS)

    def aggregate_dimension(dimension: Dimension) -> DataFrame:
        by_member = facts_df.groupBy(col(dimension.key_in_fact).alias("member_key"))
        totals_df = by_member.agg(
            *alias_columns(
                dimension=lit(dimension.member),
                n_lines=count("*"),
                spend=F.sum("spend"),
            )
        )
        return totals_df.join(model.read(dimension.table), "member_key")

    columns = [
        "dimension",
        "member",
        "member_key",
        "name",
        "parent",
        "n_lines",
        "spend",
    ]
    return union_all(map(aggregate_dimension, DIMENSIONS)).select(columns)


def refresh_dashboard_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Export the dashboard fact and dimension tables and return the spend per dimension member."""
    model = Warehouse(
        spark, f"{resolve_output_folder(spark, output)}/dashboard", database
    )
    export_model(
        read_table(spark, data_dir, ORDERS), read_region_map(spark, data_dir), model
    )
    return aggregate_spend_by_member(model)


def _build_dimension_members(lines_df: DataFrame, dimension: Dimension) -> DataFrame:
    def get_latest_value(field: str | None) -> Column:
        """Return the member's latest non-null value, breaking ties by the smallest value."""
        value = col(field) if field else lit(None).cast("string")
        sort_key = struct(*alias_columns(age=-unix_date("day"), value=value))
        return F.min(when(value.isNotNull() & isnotnull(dimension.member), sort_key))[
            "value"
        ]

    member = coalesce(col(dimension.member).cast("string"), lit(UNKNOWN_MEMBER))
    # min() over structs needs a sort aggregate, so first hash-aggregate to each member's distinct attribute values.
    variants_df = lines_df.groupBy(*filter(None, dimension)).agg(
        F.max("day").alias("day")
    )
    by_member = variants_df.groupBy(
        *alias_columns(member_key=dimension.key(), member=member)
    )
    return by_member.agg(
        *alias_columns(
            name=get_latest_value(dimension.name),
            parent=get_latest_value(dimension.parent),
        )
    )
