"""Column profiling: null tokens, null rates and cardinality."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_estimate,
    inline,
    length,
    lit,
    octet_length,
    struct,
)

from tenderlake.functions.columns import alias_columns, quoted
from tenderlake.functions.numbers import rounded_ratio
from tenderlake.functions.sketches import distinct_sketch
from tenderlake.functions.text import EXACT_NULL_TOKENS, clean_text
from tenderlake.operators.frames import (
    create_literal_df,
    unpivot_text_columns,
    text_columns,
    union_all,
)
from tenderlake.plans import silver
from tenderlake.session import run_concurrently
from tenderlake.sources.tables import BIDDERS, ORDERS, REGISTRY, TENDERS, read_tables

# Silver columns whose null rate is monitored.
MONITORED_COLUMNS = {
    silver.COMPANIES: (
        "fecha_inicio_de_actividades_vige",
        "fecha_termino_de_giro",
        "rut_cuerpo",
        "rut_dv",
    ),
    silver.BIDDERS: (*silver.BIDDERS.dates, "monto_contrato", "rut_cuerpo", "rut_dv"),
    silver.ORDERS: (
        "FechaCreacion",
        "MontoTotalOC",
        "TotalNetoOC",
        "precioNeto",
        "totalLineaNeto",
    ),
    silver.TENDERS: (
        "FechaCreacion",
        "FechaCierre",
        "FechaPublicacion",
        "FechaAdjudicacion",
        "MontoEstimado",
        "Cantidad",
    ),
}

# Report labels for Spark data types.
TYPE_LABELS = {
    "string": "String",
    "bigint": "Int64",
    "double": "Float64",
    "timestamp_ntz": "Datetime",
}


def compute_null_rates(df: DataFrame) -> DataFrame:
    """Return the data type, null count and null percentage of each column of a typed table in a single pass."""
    column_stats = []
    for name, data_type in df.dtypes:
        n_nulls = count("*") - count(quoted(name))
        label = TYPE_LABELS.get(data_type, data_type)
        column_stats.append(
            struct(
                alias_columns(columna=lit(name), tipo_final=lit(label), n_nulos=n_nulls)
            )
        )
    counts = df.agg(
        *alias_columns(n_rows=count("*"), lines=array(column_stats))
    ).select("n_rows", inline("lines"))
    null_pct = coalesce(rounded_ratio(col("n_nulos") * 100, "n_rows"), lit(0.0))
    return counts.select(
        "columna",
        lit("String").alias("tipo_original"),
        "tipo_final",
        "n_nulos",
        null_pct.alias("pct_nulos"),
    )


def null_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the final data type and null rate of the monitored silver columns."""

    def profile_source(source: silver.Source) -> DataFrame:
        null_rates = compute_null_rates(
            silver.read_typed_source(
                spark, data_dir, source, only=MONITORED_COLUMNS[source]
            )
        )
        return null_rates.select(lit(source.label).alias("fuente"), "*")

    return union_all(run_concurrently(spark, profile_source, MONITORED_COLUMNS))


def null_token_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each text column that cleaning leaves unchanged, trims or converts to null."""
    tables = read_tables(spark, data_dir, (ORDERS, TENDERS, BIDDERS, REGISTRY))
    raw, cleaned = col("raw"), col("cleaned")
    is_exact_token = raw.isin(*EXACT_NULL_TOKENS)
    measures = alias_columns(
        n_null=count_if(raw.isNull()),
        n_exact_token=count_if(cleaned.isNull() & is_exact_token),
        n_other_token=count_if(cleaned.isNull() & ~is_exact_token),
        n_trimmed=count_if(octet_length(cleaned) < octet_length(raw)),
        n_unchanged=count_if(octet_length(cleaned) == octet_length(raw)),
    )
    keys = ["table_name", "column_name"]
    counts = (
        unpivot_text_columns(tables)
        .withColumn("cleaned", clean_text("raw"))
        .groupBy(keys)
        .agg(*measures)
    )
    columns = [
        (table, name) for table, df in tables.items() for name in text_columns(df)
    ]
    return (
        create_literal_df(spark, columns, "table_name string, column_name string")
        .join(counts, keys, "left")
        .fillna(0)
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile order and tender text columns with HyperLogLog distinct counts to distinguish keys from categories."""

    def profile_column(name: str) -> Column:
        column = col(quoted(name))
        n_distinct = hll_sketch_estimate(distinct_sketch(column))
        measures = alias_columns(
            n_values=count(column),
            max_length=F.max(length(column)),
            n_distinct=n_distinct,
        )
        return struct(lit(name).alias("column_name"), *measures)

    return union_all(
        df.agg(array(*map(profile_column, text_columns(df))).alias("profiles")).select(
            lit(table).alias("table_name"), inline("profiles")
        )
        for table, df in read_tables(spark, data_dir, (ORDERS, TENDERS)).items()
    )
