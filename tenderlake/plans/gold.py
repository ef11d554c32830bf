"""Gold layer: the dimension and fact tables of the star schema, each a projection of one silver table."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, upper

from tenderlake.functions.columns import find_column, quoted
from tenderlake.functions.rut import MIN_KEY_LENGTH
from tenderlake.operators.regions import standardize_region
from tenderlake.plans import silver
from tenderlake.sources.tables import read_region_map
from tenderlake.storage.monthly import PARTITION_COLUMNS
from tenderlake.storage.scratch import resolve_output_folder
from tenderlake.storage.warehouse import Warehouse


def _to_string(column: Column) -> Column:
    return column.cast("string")


def _to_upper(column: Column) -> Column:
    return upper(_to_string(column))


def _to_timestamp(column: Column) -> Column:
    return column.try_cast("timestamp_ntz")


def _to_double(column: Column) -> Column:
    return column.try_cast("double")


def _to_bigint(column: Column) -> Column:
    return column.try_cast("bigint")


@dataclass(frozen=True, eq=False)
class GoldTable:
    """Definition of a star schema table.

    ``columns`` maps each output column to its conversion function and silver source column. Rows whose ``key`` is
    shorter than ``min_key_length`` are dropped. ``measure`` is the column summed in run reports, and
    fact tables are partitioned by the month of ``by_month_of``.
    """

    name: str
    source: silver.Source
    key: str
    measure: str
    columns: Mapping[str, tuple[Callable[[Column], Column], str]]
    min_key_length: int = 1
    by_month_of: str | None = None

    @property
    def partition_by(self) -> tuple[str, ...]:
        return PARTITION_COLUMNS if self.by_month_of else ()

    @property
    def origins(self) -> list[str]:
        """Names of the table's silver source columns."""
        return [source_column for _, source_column in self.columns.values()]


COMPANY_DIMENSION = GoldTable(
    name="dim_sii_empresas",
    source=silver.COMPANIES,
    key="rut",
    measure="n_trabajadores",
    min_key_length=MIN_KEY_LENGTH,
    columns={
        "nombre_empresa": (_to_upper, "razon_social"),
        "rut": (_to_string, "rut"),
        "rut_cuerpo": (_to_bigint, "rut_cuerpo"),
        "rut_dv": (_to_string, "rut_dv"),
        "region": (_to_upper, "region"),
        "comuna": (_to_upper, "comuna"),
        "provincia": (_to_upper, "provincia"),
        "actividad_economica": (_to_upper, "actividad_economica"),
        "rubro": (_to_upper, "rubro_economico"),
        "fecha_inicio": (_to_timestamp, "fecha_inicio_de_actividades_vige"),
        "fecha_termino": (_to_timestamp, "fecha_termino_de_giro"),
        "n_trabajadores": (_to_bigint, "n_trabajadores"),
        "tramo_ventas": (_to_bigint, "tramo_ventas"),
    },
)
BIDDER_DIMENSION = GoldTable(
    name="dim_oferentes",
    source=silver.BIDDERS,
    key="rut_oferente",
    measure="monto_contrato",
    min_key_length=MIN_KEY_LENGTH,
    columns={
        "id_licitacion": (_to_string, "id_licitacion"),
        "rut_oferente": (_to_upper, "rut_raw"),
        "rut_cuerpo": (_to_bigint, "rut_cuerpo"),
        "rut_dv": (_to_string, "rut_dv"),
        "razon_social": (_to_upper, "razon_social"),
        "region": (_to_upper, "region_empresa"),
        "comuna": (_to_upper, "comuna_empresa"),
        "adjudicado": (_to_string, "adjudicado"),
        "monto_contrato": (_to_double, "monto_contrato"),
        "monto_estimado": (_to_string, "monto_estimado"),
        "n_competidores": (_to_string, "n_competidores"),
        "fecha_publicacion": (_to_timestamp, "fecha_publicacion"),
        "fecha_adjudicacion": (_to_timestamp, "fecha_adjudicacion"),
        "fecha_extraccion": (_to_timestamp, "fecha_extraccion"),
        "status_adjudicacion": (_to_upper, "status_adjudicacion"),
        "nombre_organismo": (_to_upper, "nombre_organismo"),
        "region_organismo": (_to_upper, "region_organismo"),
        "rubro": (_to_upper, "rubro_licitacion"),
    },
)
TENDER_FACTS = GoldTable(
    name="fact_licitaciones",
    source=silver.TENDERS,
    key="codigo_externo",
    measure="monto_ofertado",
    by_month_of="FechaCreacion",
    columns={
        "codigo_externo": (_to_string, "CodigoExterno"),
        "codigo": (_to_string, "Codigo"),
        "link": (_to_string, "Link"),
        "nombre": (_to_string, "Nombre"),
        "descripcion": (_to_string, "Descripcion"),
        "estado": (_to_upper, "Estado"),
        "codigo_estado": (_to_upper, "CodigoEstado"),
        "tipo": (_to_upper, "Tipo"),
        "tipo_convocatoria": (_to_upper, "TipoConvocatoria"),
        "organismo": (_to_upper, "NombreOrganismo"),
        "unidad": (_to_upper, "NombreUnidad"),
        "direccion": (_to_upper, "DireccionUnidad"),
        "comuna": (_to_upper, "ComunaUnidad"),
        "region": (_to_upper, "RegionUnidad"),
        "sector": (_to_upper, "sector"),
        "FechaCreacion": (_to_timestamp, "FechaCreacion"),
        "FechaCierre": (_to_timestamp, "FechaCierre"),
        "FechaPublicacion": (_to_timestamp, "FechaPublicacion"),
        "FechaAdjudicacion": (_to_timestamp, "FechaAdjudicacion"),
        "FechaEstimadaAdjudicacion": (_to_timestamp, "FechaEstimadaAdjudicacion"),
        "FechaActoAperturaTecnica": (_to_timestamp, "FechaActoAperturaTecnica"),
        "FechaActoAperturaEconomica": (_to_timestamp, "FechaActoAperturaEconomica"),
        "MontoEstimado": (_to_double, "MontoEstimado"),
        "monto_adjudicado": (_to_double, "Monto_Estimado_Adjudicado"),
        "monto_ofertado": (_to_double, "Valor_Total_Ofertado"),
        "monto_unitario": (_to_double, "MontoUnitarioOferta"),
        "cantidad": (_to_double, "Cantidad"),
        "cantidad_adjudicada": (_to_double, "CantidadAdjudicada"),
        "RutUnidad_cuerpo": (_to_bigint, "RutUnidad_cuerpo"),
        "RutUnidad_dv": (_to_string, "RutUnidad_dv"),
        "RutProveedor_cuerpo": (_to_bigint, "RutProveedor_cuerpo"),
        "RutProveedor_dv": (_to_string, "RutProveedor_dv"),
        "nombre_proveedor": (_to_string, "NombreProveedor"),
        "rut_proveedor": (_to_string, "RutProveedor"),
        "moneda": (_to_string, "Moneda_Adquisicion"),
        "modalidad": (_to_string, "Modalidad"),
        "fuente_financiamiento": (_to_string, "FuenteFinanciamiento"),
    },
)
ORDER_FACTS = GoldTable(
    name="fact_ordenes_compra",
    source=silver.ORDERS,
    key="id_oc",
    measure="monto_linea",
    by_month_of="FechaCreacion",
    columns={
        "id_oc": (_to_string, "ID"),
        "codigo": (_to_string, "Codigo"),
        "link": (_to_string, "Link"),
        "nombre": (_to_string, "Nombre"),
        "estado": (_to_upper, "Estado"),
        "tipo": (_to_upper, "Tipo"),
        "codigo_estado": (_to_upper, "codigoEstado"),
        "estado_proveedor": (_to_upper, "EstadoProveedor"),
        "FechaCreacion": (_to_timestamp, "FechaCreacion"),
        "FechaEnvio": (_to_timestamp, "FechaEnvio"),
        "FechaAceptacion": (_to_timestamp, "FechaAceptacion"),
        "FechaCancelacion": (_to_timestamp, "FechaCancelacion"),
        "monto_total": (_to_double, "MontoTotalOC"),
        "monto_neto": (_to_double, "TotalNetoOC"),
        "nombre_unidad": (_to_upper, "UnidadCompra"),
        "region": (_to_upper, "RegionUnidadCompra"),
        "ciudad": (_to_upper, "CiudadUnidadCompra"),
        "pais": (_to_upper, "PaisUnidadCompra"),
        "nombre_proveedor": (_to_string, "NombreProveedor"),
        "region_proveedor": (_to_upper, "RegionProveedor"),
        "RutUnidadCompra_cuerpo": (_to_bigint, "RutUnidadCompra_cuerpo"),
        "RutUnidadCompra_dv": (_to_string, "RutUnidadCompra_dv"),
        "RutSucursal_cuerpo": (_to_bigint, "RutSucursal_cuerpo"),
        "RutSucursal_dv": (_to_string, "RutSucursal_dv"),
        "IDItem": (_to_string, "IDItem"),
        "codigoProductoONU": (_to_string, "codigoProductoONU"),
        "cantidad": (_to_double, "cantidad"),
        "unidad_medida": (_to_string, "UnidadMedida"),
        "precio_neto": (_to_double, "precioNeto"),
        "monto_linea": (_to_double, "totalLineaNeto"),
    },
)
GOLD_TABLES = (COMPANY_DIMENSION, BIDDER_DIMENSION, TENDER_FACTS, ORDER_FACTS)


def transform_to_gold(
    silver_df: DataFrame,
    table: GoldTable,
    region_map: DataFrame,
    *,
    keep: Sequence[str] = (),
    compat: bool = False,
) -> DataFrame:
    """Project silver rows to a gold table's schema, drop rows with invalid keys and standardize regions.

    Columns missing from silver are null, and those in ``keep`` pass through unchanged. ``compat`` uses the legacy
    region matching, which causes row fan-out.
    """

    def resolve_source_column(name: str) -> Column:
        matched_name = find_column(silver_df.columns, name)
        return col(quoted(matched_name)) if matched_name else lit(None)

    converted_columns = [
        convert(resolve_source_column(column)).alias(name)
        for name, (convert, column) in table.columns.items()
    ]
    projected_df = silver_df.select(*converted_columns, *keep)
    return standardize_region(
        projected_df.filter(length(table.key) >= table.min_key_length),
        region_map,
        compat=compat,
    )


def build_gold_from_staging(
    spark: SparkSession,
    data_dir: str,
    table: GoldTable,
    *,
    only: Sequence[str] | None = None,
    compat: bool = False,
) -> DataFrame:
    """Build a gold table directly from the staged tables, optionally limited to the columns in ``only``."""
    columns = list(only or table.columns)
    source_columns = [table.columns[name][1] for name in (table.key, *columns)]
    silver_df = silver.read_typed_source(
        spark, data_dir, table.source, only=source_columns, compat=compat
    )
    return transform_to_gold(
        silver_df, table, read_region_map(spark, data_dir), compat=compat
    ).select(columns)


def build_gold_from_lake(
    spark: SparkSession,
    data_dir: str,
    output: str,
    table: GoldTable,
    *,
    compat: bool = False,
) -> DataFrame:
    """Build a gold table from silver, falling back to the staged tables if no silver table corresponds to them.

    ``compat`` mode always reads from staging, because silver does not retain the raw amount strings.
    """
    silver_layer = silver.open_silver(spark, output)
    if compat or not silver_layer.stands_for(table.source, data_dir):
        return build_gold_from_staging(spark, data_dir, table, compat=compat)
    return transform_to_gold(
        silver_layer.read(table.source), table, read_region_map(spark, data_dir)
    )


def write_gold(warehouse: Warehouse, table: GoldTable, df: DataFrame) -> DataFrame:
    """Create or replace a gold table and return it as written."""
    return warehouse.write(table.name, df, by_month_of=table.by_month_of)


def open_warehouse(
    spark: SparkSession,
    output: str | None,
    database: str | None = None,
    edition: str | None = None,
) -> Warehouse:
    """Open the warehouse of the lake at ``output``."""
    return Warehouse(
        spark, f"{resolve_output_folder(spark, output)}/warehouse", database, edition
    )


def gold_companies(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    compat: bool = False,
) -> DataFrame:
    """Build the company dimension from the tax registry, with one row per company filing."""
    return _rebuild_gold_table(spark, data_dir, COMPANY_DIMENSION, output, compat)


def gold_bidders(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    compat: bool = False,
) -> DataFrame:
    """Build the bidder dimension from both bidder extracts."""
    return _rebuild_gold_table(spark, data_dir, BIDDER_DIMENSION, output, compat)


def gold_tenders(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    compat: bool = False,
) -> DataFrame:
    """Build the tender fact table, partitioned by creation month; rows without a tender code are dropped."""
    return _rebuild_gold_table(spark, data_dir, TENDER_FACTS, output, compat)


def gold_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    compat: bool = False,
) -> DataFrame:
    """Build the purchase order fact table, partitioned by creation month; rows without an order ID are dropped."""
    return _rebuild_gold_table(spark, data_dir, ORDER_FACTS, output, compat)


def _rebuild_gold_table(
    spark: SparkSession,
    data_dir: str,
    table: GoldTable,
    output: str | None,
    compat: bool,
) -> DataFrame:
    output = resolve_output_folder(spark, output)
    gold_df = build_gold_from_lake(spark, data_dir, output, table, compat=compat)
    return write_gold(open_warehouse(spark, output), table, gold_df).drop(
        *PARTITION_COLUMNS
    )
