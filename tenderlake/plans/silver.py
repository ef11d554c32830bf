"""Silver layer: convert staged string columns to typed columns, with no filters, joins or shuffles."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tenderlake.functions.columns import Reader, find_column, quoted
from tenderlake.functions.dates import parse_date
from tenderlake.functions.numbers import parse_amount, parse_count
from tenderlake.functions.rut import plain_body, rut_body, rut_digit
from tenderlake.functions.text import clean_text
from tenderlake.operators.frames import select_parsed, text_columns, union_all
from tenderlake.operators.unpacking import repair_packed
from tenderlake.sources import tables
from tenderlake.storage.folders import Folder
from tenderlake.storage.scratch import resolve_output_folder
from tenderlake.storage.versions import VersionedTable


@dataclass(frozen=True, eq=False)
class Source:
    """Type conversion rules for one source.

    Dates and amounts are parsed in place and other strings are cleaned. ``derived`` and ``counts`` define new
    columns, each computed from a staged column. Run reports count non-null ``main_rut`` and ``main_date`` values.
    """

    label: str
    table: str
    inputs: Sequence[str]
    main_rut: str
    main_date: str
    dates: Sequence[str]
    derived: Mapping[str, tuple[Reader, str]]
    amounts: Sequence[str] = ()
    counts: Mapping[str, str] = field(default_factory=dict)


def _build_rut_part_rules(*columns: str) -> dict[str, tuple[Reader, str]]:
    parsers = {"cuerpo": rut_body, "dv": rut_digit}
    return {
        f"{column}_{suffix}": (parser, column)
        for column in columns
        for suffix, parser in parsers.items()
    }


COMPANIES = Source(
    label="SII",
    table="sii",
    inputs=[tables.REGISTRY],
    main_rut="rut_cuerpo",
    main_date="fecha_inicio_de_actividades_vige",
    dates=[
        "fecha_inicio_de_actividades_vige",
        "fecha_termino_de_giro",
        "fecha_primera_inscripcion_de_ac",
    ],
    derived={"rut_cuerpo": (plain_body, "rut"), "rut_dv": (clean_text, "dv")},
    counts={
        "tramo_ventas": "tramo_segun_ventas",
        "n_trabajadores": "numero_de_trabajadores_dependie",
    },
)
BIDDERS = Source(
    label="Oferentes",
    table="oferentes",
    inputs=[tables.BIDDERS, tables.PACKED_BIDDERS],
    main_rut="rut_cuerpo",
    main_date="fecha_publicacion",
    dates=["fecha_publicacion", "fecha_adjudicacion", "fecha_extraccion"],
    derived={"rut_cuerpo": (rut_body, "rut_raw"), "rut_dv": (rut_digit, "rut_raw")},
    amounts=["monto_contrato"],
)
ORDERS = Source(
    label="Órdenes",
    table="ordenes",
    inputs=[tables.ORDERS],
    main_rut="RutSucursal_cuerpo",
    main_date="FechaCreacion",
    dates=["FechaCreacion", "FechaEnvio", "FechaAceptacion", "FechaCancelacion"],
    derived=_build_rut_part_rules("RutUnidadCompra", "RutSucursal"),
    amounts=[
        "MontoTotalOC",
        "MontoTotalOC_PesosChilenos",
        "TotalNetoOC",
        "cantidad",
        "precioNeto",
        "totalLineaNeto",
    ],
)
TENDERS = Source(
    label="Licitaciones",
    table="licitaciones",
    inputs=[tables.TENDERS],
    main_rut="RutProveedor_cuerpo",
    main_date="FechaCreacion",
    dates=[
        "FechaCreacion",
        "FechaPublicacion",
        "FechaCierre",
        "FechaActoAperturaTecnica",
        "FechaActoAperturaEconomica",
        "FechaEstimadaAdjudicacion",
        "FechaAdjudicacion",
    ],
    derived=_build_rut_part_rules("RutUnidad", "RutProveedor"),
    amounts=[
        "MontoEstimado",
        "Monto_Estimado_Adjudicado",
        "Cantidad",
        "MontoUnitarioOferta",
        "Valor_Total_Ofertado",
        "CantidadAdjudicada",
    ],
)
SOURCES = (COMPANIES, ORDERS, BIDDERS, TENDERS)


def apply_type_rules(
    staged_df: DataFrame,
    source: Source,
    *,
    only: Iterable[str] | None = None,
    compat: bool = False,
    to_store: bool = False,
) -> DataFrame:
    """Apply a source's type rules to a batch or streaming DataFrame, skipping rules for missing columns.

    Unparseable values become null, and non-string date or amount columns are only cast. ``only`` selects
    a subset of the silver columns. ``compat`` uses legacy parsing for amounts and counts. ``to_store``
    does not change the result, but makes full writes faster and filtered queries slower.
    """
    amount_parser = partial(parse_amount, compat=compat)
    count_parser = partial(parse_count, compat=compat)
    type_rules = {
        find_column(staged_df.columns, name): (parse_date, "timestamp_ntz")
        for name in source.dates
    }
    type_rules |= {
        find_column(staged_df.columns, name): (amount_parser, "double")
        for name in source.amounts
    }
    derived_rules = {
        **source.derived,
        **{
            name: (count_parser, input_col) for name, input_col in source.counts.items()
        },
    }

    columns, string_cols = {}, text_columns(staged_df)
    for name in staged_df.columns:
        parser, data_type = type_rules.get(
            name, (clean_text, staged_df.schema[name].dataType)
        )
        columns[name] = (
            (parser, name)
            if name in string_cols
            else col(quoted(name)).try_cast(data_type)
        )
    for name, (parser, input_col) in derived_rules.items():
        if resolved_col := find_column(staged_df.columns, input_col):
            columns[name] = (parser, resolved_col)
    if only is not None:
        selected_cols = {find_column(list(columns), name) for name in only}
        columns = {
            name: definition
            for name, definition in columns.items()
            if name in selected_cols
        }
    return select_parsed(staged_df, columns, to_store=to_store)


def union_inputs(input_dfs: Sequence[DataFrame]) -> DataFrame:
    """Repair any packed inputs, then union a source's staged inputs by column name."""
    return union_all(repair_packed(input_dfs))


def get_input_names(spark: SparkSession, data_dir: str, source: Source) -> list[str]:
    """Return the names of a source's primary staged table and any optional ones that exist in ``data_dir``."""
    primary, *optional = source.inputs
    return [
        primary,
        *(name for name in optional if tables.has_table(spark, data_dir, name)),
    ]


def get_input_signatures(
    spark: SparkSession, data_dir: str, source: Source
) -> list[str]:
    """Return a signature for each of a source's staged tables, used for change detection."""
    paths = (
        tables.table_path(data_dir, name)
        for name in get_input_names(spark, data_dir, source)
    )
    return [Folder(spark, path).signature() for path in paths]


def read_staged_inputs(
    spark: SparkSession, data_dir: str, source: Source
) -> dict[str, DataFrame]:
    """Read a source's staged tables, keyed by table name."""
    return tables.read_tables(spark, data_dir, get_input_names(spark, data_dir, source))


def read_typed_source(
    spark: SparkSession,
    data_dir: str,
    source: Source,
    *,
    only: Iterable[str] | None = None,
    compat: bool = False,
    to_store: bool = False,
) -> DataFrame:
    """Compute a source's silver rows directly from its staged tables; see ``apply_type_rules``."""
    staged_df = union_inputs(list(read_staged_inputs(spark, data_dir, source).values()))
    return apply_type_rules(
        staged_df, source, only=only, compat=compat, to_store=to_store
    )


class Silver:
    """A silver layer folder with one Snappy-compressed table per source. See ``Table`` for ``edition``."""

    def __init__(
        self, spark: SparkSession, folder: str, edition: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.edition = edition

    def table(self, source: Source) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{source.table}", self.edition)

    def read(self, source: Source) -> DataFrame:
        return self.table(source).read()

    def write(
        self,
        source: Source,
        typed_df: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        notes: dict | None = None,
    ) -> None:
        """Create or replace a source's table. Gold scans it in full, so it is stored for speed rather than size."""
        table = self.table(source)
        table.write(
            typed_df,
            partition_by=partition_by,
            compression="snappy",
            dictionaries=False,
            notes=notes,
        )

    def rebuild(
        self, source: Source, data_dir: str, *, compat: bool = False
    ) -> DataFrame:
        """Rebuild a source's table from staging and return it, recording the input signatures and ``compat``."""
        notes = {
            "compat": compat,
            "inputs": get_input_signatures(self.spark, data_dir, source),
        }
        self.write(
            source,
            read_typed_source(
                self.spark, data_dir, source, compat=compat, to_store=True
            ),
            notes=notes,
        )
        return self.read(source)

    def stands_for(self, source: Source, data_dir: str) -> bool:
        """Return whether a source's table is reusable: committed, not stale and not built in ``compat`` mode."""
        if not self.table(source).is_sealed():
            return False
        notes = self.table(source).notes()
        can_compare_inputs = "inputs" in notes and tables.has_table(
            self.spark, data_dir, source.inputs[0]
        )
        is_stale = can_compare_inputs and notes["inputs"] != get_input_signatures(
            self.spark, data_dir, source
        )
        return not (is_stale or notes.get("compat"))


def open_silver(
    spark: SparkSession, output: str | None, edition: str | None = None
) -> Silver:
    """Return the silver layer of the data lake at ``output``."""
    return Silver(spark, f"{resolve_output_folder(spark, output)}/silver", edition)


def silver_companies(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    compat: bool = False,
) -> DataFrame:
    """Parse and clean the tax registry into the silver table ``sii``."""
    return open_silver(spark, output).rebuild(COMPANIES, data_dir, compat=compat)


def silver_bidders(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    compat: bool = False,
) -> DataFrame:
    """Union and parse the complete and packed bidder extracts into the silver table ``oferentes``."""
    return open_silver(spark, output).rebuild(BIDDERS, data_dir, compat=compat)


def silver_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    compat: bool = False,
) -> DataFrame:
    """Parse and clean the purchase-order lines into the silver table ``ordenes``."""
    return open_silver(spark, output).rebuild(ORDERS, data_dir, compat=compat)


def silver_tenders(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    compat: bool = False,
) -> DataFrame:
    """Parse and clean the tender rows into the silver table ``licitaciones``."""
    return open_silver(spark, output).rebuild(TENDERS, data_dir, compat=compat)
