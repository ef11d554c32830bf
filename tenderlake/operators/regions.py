"""Region name standardization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_distinct, coalesce, col, explode

from tenderlake.operators.frames import create_literal_df
from tenderlake.operators.joins import broadcast_if_small

REGION_MAP_SCHEMA = "nombre_original string, nombre_estandarizado string"

# The sixteen regions of Chile from north to south, each with the alternative spellings found in source data.
CHILEAN_REGIONS = {
    "ARICA Y PARINACOTA": (),
    "TARAPACA": ("REGIÓN DE TARAPACÁ",),
    "ANTOFAGASTA": ("REGIÓN DE ANTOFAGASTA",),
    "ATACAMA": ("REGIÓN DE ATACAMA",),
    "COQUIMBO": ("REGIÓN DE COQUIMBO",),
    "VALPARAISO": ("REGIÓN DE VALPARAÍSO",),
    "METROPOLITANA": (
        "REGIÓN METROPOLITANA",
        "REGIÓN METROPOLITANA DE SANTIAGO",
        "METROPOLITANA DE SANTIAGO",
        "RM",
        "SANTIAGO",
    ),
    "OHIGGINS": ("REGIÓN DEL LIBERTADOR GENERAL BERNARDO OHIGGINS",),
    "MAULE": ("REGIÓN DEL MAULE",),
    "NUBLE": ("REGIÓN DE ÑUBLE",),
    "BIOBIO": ("REGIÓN DEL BIOBÍO",),
    "LA ARAUCANIA": ("REGIÓN DE LA ARAUCANÍA",),
    "LOS RIOS": ("REGIÓN DE LOS RIOS",),
    "LOS LAGOS": ("REGIÓN DE LOS LAGOS",),
    "AYSEN": ("REGIÓN DE AYSÉN",),
    "MAGALLANES": ("REGIÓN DE MAGALLANES Y LA ANTÁRTICA CHILENA",),
}


def build_chilean_region_map(spark: SparkSession) -> DataFrame:
    """Build the default region map for data lakes that do not provide their own."""
    pairs = [
        (spelling, region)
        for region, aliases in CHILEAN_REGIONS.items()
        for spelling in (region, *aliases)
    ]
    return create_literal_df(spark, pairs, REGION_MAP_SCHEMA)


def standardize_region(
    df: DataFrame,
    region_map_df: DataFrame,
    column: str = "region",
    *,
    compat: bool = False
) -> DataFrame:
    """Map the uppercase spellings in ``column`` to standard region names, leaving unmatched values unchanged.

    Spellings are unique in the map, so the join never duplicates rows. ``compat`` enables the legacy behavior,
    which emits a row for every map entry whose original or standardized name matches.
    """
    spelling = col("nombre_original")
    if compat:
        spelling = explode(
            array_distinct(array("nombre_original", "nombre_estandarizado"))
        )
    lookup_df = region_map_df.select(
        spelling.alias("_spelling"), col("nombre_estandarizado").alias("_standard")
    )
    return (
        df.join(broadcast_if_small(lookup_df), col(column) == col("_spelling"), "left")
        .withColumn(column, coalesce("_standard", column))
        .drop("_spelling", "_standard")
    )
