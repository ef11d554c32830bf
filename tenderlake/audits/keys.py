"""Key integrity audits: RUTs (tax IDs), document codes, region names and registry matches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    lit,
    try_divide,
    when,
)

from tenderlake.functions.columns import alias_columns
from tenderlake.functions.rut import (
    MIN_KEY_LENGTH,
    format_rut,
    is_valid_rut,
    plain_body,
    rut_body,
    rut_digit,
)
from tenderlake.functions.text import clean_text, has_value, upper_text
from tenderlake.operators.frames import (
    with_pushdown_barrier,
    create_literal_df,
    unpivot_text_columns,
    union_all,
)
from tenderlake.operators.regions import standardize_region
from tenderlake.sources.tables import (
    BIDDERS,
    ORDERS,
    REGISTRY,
    TENDERS,
    read_region_map,
    read_tables,
)

DOCUMENT_KEYS = {ORDERS: "ID", TENDERS: "CodigoExterno"}
BUYER_RUTS = {ORDERS: "RutUnidadCompra", TENDERS: "RutUnidad"}
SUPPLIER_RUTS = {ORDERS: "RutSucursal", TENDERS: "RutProveedor", BIDDERS: "rut_raw"}
REGION_COLUMNS = {
    ORDERS: "RegionUnidadCompra",
    TENDERS: "RegionUnidad",
    BIDDERS: "region_empresa",
    REGISTRY: "region",
}

_RUT_COLUMNS = (*BUYER_RUTS.values(), *SUPPLIER_RUTS.values())
_KEY_CLASSES = ("missing", "short", "no_body", "bad_digit", "ok")


def rut_normalize_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each distinct RUT into body and check digit, and validate it with the standard and legacy algorithms."""
    unpivoted = unpivot_text_columns(
        read_tables(spark, data_dir, SUPPLIER_RUTS),
        lambda column: column in _RUT_COLUMNS,
    )
    value_counts = (
        unpivoted.dropna(subset="raw")
        .groupBy("column_name", "raw")
        .agg(count("*").alias("n_rows"))
    )
    has_body = col("cuerpo").isNotNull()
    return with_pushdown_barrier(
        value_counts.withColumns({"cuerpo": rut_body("raw"), "dv": rut_digit("raw")})
    ).withColumns(
        {
            "completo": format_rut("cuerpo", "dv"),
            "valido": when(has_body, is_valid_rut("cuerpo", "dv")),
            "valido_compat": when(has_body, is_valid_rut("cuerpo", "dv", compat=True)),
        }
    )


def key_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, too short, unparseable and invalid keys in each source before any rows are dropped."""
    tables = read_tables(spark, data_dir, (ORDERS, TENDERS, BIDDERS, REGISTRY))
    registry = tables.pop(REGISTRY)
    keys = ["table_name", "column_name"]

    source_ruts = (
        unpivot_text_columns(tables, lambda column: column in _RUT_COLUMNS)
        .groupBy(*keys, "raw")
        .count()
    )
    registry_ruts = registry.groupBy(
        alias_columns(
            table_name=lit(REGISTRY), column_name=lit("rut"), raw="rut", dv="dv"
        )
    ).count()
    ruts = source_ruts.withColumns(
        {"body": rut_body("raw"), "dv": rut_digit("raw")}
    ).unionByName(
        registry_ruts.withColumns({"body": plain_body("raw"), "dv": clean_text("dv")})
    )
    length = F.length(clean_text("raw"))
    rut_class = (
        when(length.isNull(), "missing")
        .when(length < MIN_KEY_LENGTH, "short")
        .when(col("body").isNull(), "no_body")
        .when(is_valid_rut("body", "dv"), "ok")
        .otherwise("bad_digit")
    )
    documents = unpivot_text_columns(
        {name: tables[name].select(column) for name, column in DOCUMENT_KEYS.items()}
    )
    document_class = when(has_value("raw"), "ok").otherwise("missing")
    classified = ruts.select(*keys, rut_class.alias("class"), "count").unionByName(
        documents.select(*keys, document_class.alias("class"), lit(1).alias("count"))
    )

    class_counts = [
        F.sum(when(col("class") == name, col("count"))).alias(f"n_{name}")
        for name in _KEY_CLASSES
    ]
    audited_columns = [
        *DOCUMENT_KEYS.items(),
        *BUYER_RUTS.items(),
        *SUPPLIER_RUTS.items(),
        (REGISTRY, "rut"),
    ]
    counts = classified.groupBy(keys).agg(F.sum("count").alias("n_rows"), *class_counts)
    return (
        create_literal_df(
            spark, audited_columns, "table_name string, column_name string"
        )
        .join(counts, keys, "left")
        .fillna(0)
    )


def supplier_registry_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the match rate of each source's supplier RUTs against the tax registry, ignoring check digits."""
    tables = read_tables(spark, data_dir, (*SUPPLIER_RUTS, REGISTRY))
    for name, key in DOCUMENT_KEYS.items():
        tables[name] = tables[name].filter(has_value(key))
    supplier_ruts = union_all(
        tables[name].select(alias_columns(table_name=lit(name), raw=column))
        for name, column in SUPPLIER_RUTS.items()
    )
    suppliers = (
        with_pushdown_barrier(supplier_ruts.groupBy("table_name", "raw").count())
        .filter(has_value("raw"))
        .groupBy("table_name", rut_body("raw").alias("supplier"))
        .agg(F.sum("count").alias("n_rows"))
    )
    registered_companies = (
        tables[REGISTRY].select(plain_body("rut").alias("company")).distinct()
    )
    totals = (
        suppliers.join(registered_companies, col("supplier") == col("company"), "left")
        .groupBy("table_name")
        .agg(
            *alias_columns(
                n_rows=F.sum("n_rows"),
                n_matched=F.sum(when(col("company").isNotNull(), col("n_rows"))),
                n_suppliers=count("supplier"),
                n_unknown_suppliers=count("supplier") - count("company"),
            )
        )
    )
    sources = create_literal_df(
        spark, [(name,) for name in SUPPLIER_RUTS], "table_name string"
    )
    match_rate = try_divide(col("n_matched") * 100, "n_rows").alias("match_rate")
    return (
        sources.join(totals, "table_name", "left")
        .fillna(0)
        .select(
            "table_name",
            "n_rows",
            "n_matched",
            match_rate,
            "n_suppliers",
            "n_unknown_suppliers",
        )
    )


def region_map_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each region spelling with its standard name and its row count before and after the legacy join's fan-out."""
    tables = read_tables(spark, data_dir, REGION_COLUMNS)
    region_map = read_region_map(spark, data_dir)
    spellings = (
        unpivot_text_columns(
            {name: df.select(REGION_COLUMNS[name]) for name, df in tables.items()}
        )
        .groupBy("column_name", "raw")
        .count()
        .groupBy("column_name", upper_text("raw").alias("spelling"))
        .agg(F.sum("count").alias("n_rows"))
    )
    join_key = explode(array_distinct(array("nombre_original", "nombre_estandarizado")))
    entry_counts = (
        region_map.withColumn("spelling", join_key)
        .groupBy("spelling")
        .agg(
            *alias_columns(
                n_entries=count("*"),
                mapped=F.max(col("spelling") == col("nombre_original")),
            )
        )
    )
    return (
        standardize_region(spellings.withColumn("region", col("spelling")), region_map)
        .join(entry_counts, "spelling", "left")
        .fillna({"n_entries": 1, "mapped": False})
        .withColumn("n_rows_compat", col("n_rows") * col("n_entries"))
        .select(
            "column_name", "spelling", "region", "mapped", "n_rows", "n_rows_compat"
        )
    )
