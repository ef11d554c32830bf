"""Entity resolution for suppliers with invalid or multiple tax IDs (RUTs)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tenderlake.functions.columns import alias_columns
from tenderlake.functions.rut import is_valid_rut, plain_body, rut_body, rut_digit
from tenderlake.functions.text import upper_text
from tenderlake.operators.components import connected_components
from tenderlake.operators.edit_join import edit_distance_join
from tenderlake.operators.frames import with_pushdown_barrier, union_all
from tenderlake.operators.joins import join_skewed
from tenderlake.sources.tables import (
    BIDDERS,
    ORDERS,
    REGISTRY,
    TENDERS,
    read_table,
    read_tables,
)
from tenderlake.storage.scratch import materialize

# RUT bodies below this threshold are placeholders, such as 1-9, shared by many unrelated suppliers.
MIN_PLAUSIBLE_RUT_BODY = 10_000

# Supplier RUT and name columns in each source table.
_SUPPLIER_COLUMNS = {
    ORDERS: ("RutSucursal", "NombreProveedor"),
    TENDERS: ("RutProveedor", "NombreProveedor"),
    BIDDERS: ("rut_raw", "razon_social"),
}


def supplier_name_match(
    spark: SparkSession, data_dir: str, *, max_distance: int = 2
) -> DataFrame:
    """Fuzzy-match suppliers on orders without a valid RUT to all registry names within ``max_distance`` edits."""
    unresolved_names = (
        _read_supplier_aliases(spark, data_dir, ORDERS)
        .filter(~col("is_valid"))
        .select("name")
    )
    filings = read_table(spark, data_dir, REGISTRY).select(
        alias_columns(
            rut_cuerpo=plain_body("rut"), registry_name=upper_text("razon_social")
        )
    )
    companies = materialize(with_pushdown_barrier(filings).dropna().distinct())
    matches = edit_distance_join(
        unresolved_names, companies.select("registry_name"), max_distance
    )
    return matches.join(companies, "registry_name").select(
        "name", "rut_cuerpo", "registry_name", "distance"
    )


def supplier_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster RUTs that share a supplier name, directly or transitively.

    Each RUT is linked to the lowest RUT for each of its names. This yields the same connected components as
    linking all pairs, with only one edge per row.
    """
    aliases = _read_supplier_aliases(spark, data_dir, *_SUPPLIER_COLUMNS)
    valid_aliases = aliases.filter(
        col("is_valid") & (col("supplier") >= MIN_PLAUSIBLE_RUT_BODY)
    )
    names = materialize(valid_aliases.select("supplier", "name").distinct())
    edges = join_skewed(
        names, names.groupBy("name").agg(F.min("supplier").alias("namesake")), ["name"]
    )
    components = connected_components(edges, "supplier", "namesake").withColumnRenamed(
        "node", "supplier"
    )
    clusters = join_skewed(
        components, components.groupBy("component").count(), ["component"]
    )
    cluster_cols = alias_columns(
        cluster_id=coalesce("component", "supplier"),
        cluster_size=coalesce("count", lit(1)),
    )
    return (
        names.select("supplier")
        .distinct()
        .join(clusters, "supplier", "left")
        .select("supplier", *cluster_cols)
    )


def _read_supplier_aliases(
    spark: SparkSession, data_dir: str, *tables: str
) -> DataFrame:
    """Return ``supplier``, ``name`` and the RUT's ``is_valid`` flag, parsing each distinct raw RUT/name pair once."""
    raw_aliases = union_all(
        df.select(*_SUPPLIER_COLUMNS[table]).toDF("rut", "name")
        for table, df in read_tables(spark, data_dir, tables).items()
    ).distinct()
    parsed_aliases = raw_aliases.select(
        alias_columns(
            supplier=rut_body("rut"), digit=rut_digit("rut"), name=upper_text("name")
        )
    )
    return with_pushdown_barrier(parsed_aliases).withColumn(
        "is_valid", is_valid_rut("supplier", "digit")
    )
