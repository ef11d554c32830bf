"""Handle schema drift by resolving the columns required by silver and gold against staged file headers."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    expr,
    get,
    map_from_entries,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from tenderlake.functions.columns import (
    alias_columns,
    plain_name,
    quoted,
    string_array_literal,
)
from tenderlake.functions.headers import header_position, unpack_header
from tenderlake.functions.packed import split_packed
from tenderlake.operators.frames import create_literal_df
from tenderlake.operators.joins import broadcast_if_small
from tenderlake.plans.gold import GOLD_TABLES
from tenderlake.plans.silver import Source
from tenderlake.plans.staging_area import Staging
from tenderlake.sources.staged_parts import SOURCE_LAYOUT, SOURCE_PATH
from tenderlake.sources.tables import BIDDERS

OTHER_COLUMNS = "other_columns"

# Required columns whose raw header names contain spaces or accents; all others match the table column names.
_NONSTANDARD_RAW_NAMES = (
    "Moneda Adquisicion",
    "Monto Estimado Adjudicado",
    "Valor Total Ofertado",
    "razón_social",
    "región",
    "rubro_económico",
    "actividad_económica",
    "fecha_término_de_giro",
    "fecha_primera_inscripción_de_ac",
    "tramo_según_ventas",
    "número_de_trabajadores_dependie",
)


def get_raw_column_mapping(source: Source) -> dict[str, str]:
    """Map each staged column that silver or gold reads from a source to its raw header name."""
    gold_inputs = [
        column
        for table in GOLD_TABLES
        if table.source is source
        for _, column in table.columns.values()
    ]
    silver_inputs = [
        *source.dates,
        *source.amounts,
        *(column for _, column in source.derived.values()),
    ]
    required_columns = [*gold_inputs, *silver_inputs, *source.counts.values()]
    raw_names = {plain_name(name): name for name in _NONSTANDARD_RAW_NAMES}
    return {
        name: raw_names.get(name, name)
        for name in required_columns
        if name not in source.derived and name not in source.counts
    }


def conform_columns(
    staging: Staging,
    dataset: str,
    column_mapping: Mapping[str, str],
    *,
    width: int | None = None,
) -> DataFrame:
    """Conform a staged dataset to ``column_mapping``, which maps output column names to raw header names.

    Each column is resolved against the header of the row's source file and is null if missing. Unmapped values
    follow as a JSON object in ``other_columns``, and then ``source_path``. Bidder files that were staged as a
    single column are split into fields. If ``width`` is set, only files with that many columns are included.
    """
    files_df = staging.files().filter(col("is_staged") & (col("dataset") == dataset))
    may_be_packed = dataset == BIDDERS
    if width is not None:
        files_df = files_df.filter(size("header") == width)
    staged_df = staging.rows(dataset).join(
        _resolve_header_positions(files_df, column_mapping.values(), may_be_packed),
        SOURCE_LAYOUT,
    )
    if may_be_packed:
        unpacked_fields = when(size("fields") == 1, split_packed(col("fields")[0]))
        staged_df = staged_df.withColumn(
            "fields", unpacked_fields.otherwise(col("fields"))
        )
    mapped_columns = [
        expr(f"get(fields, slots[{index}])").alias(name)
        for index, name in enumerate(column_mapping)
    ]

    def to_map_entry(column: Column) -> Column:
        return struct(column["name"], get("fields", column["slot"]).alias("value"))

    unmapped_entries = F.filter(
        transform("others", to_map_entry), lambda entry: entry["value"].isNotNull()
    )
    return staged_df.select(
        *mapped_columns,
        to_json(map_from_entries(unmapped_entries)).alias(OTHER_COLUMNS),
        SOURCE_PATH,
    )


def create_empty_conformed_df(
    spark: SparkSession, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Return an empty DataFrame with the output schema of ``conform_columns``."""
    names = [*column_mapping, OTHER_COLUMNS, SOURCE_PATH]
    return create_literal_df(
        spark, [], ", ".join(f"{quoted(name)} string" for name in names)
    )


def _resolve_header_positions(
    files_df: DataFrame, names: Iterable[str], may_be_packed: bool
) -> DataFrame:
    """For each distinct header, return the positions of ``names`` (``slots``) and the unmapped columns (``others``)."""
    header = col("header")

    def to_header_entry(name: Column, position: Column) -> Column:
        needs_suffix = (array_position(header, name) <= position) | name.rlike(
            r"#\d+\z"
        )
        return struct(
            alias_columns(
                name=when(needs_suffix, concat_ws("#", name, position)).otherwise(name),
                slot=position,
            )
        )

    unmapped_columns = F.filter(
        transform(header, to_header_entry),
        lambda column: array_position("slots", column["slot"]) == 0,
    )
    unpacked_header = unpack_header(header) if may_be_packed else header
    headers_df = files_df.select(
        SOURCE_LAYOUT, unpacked_header.alias("header")
    ).distinct()
    positions_df = headers_df.withColumn(
        "slots",
        transform(
            string_array_literal(names), lambda name: header_position(header, name)
        ),
    )
    return broadcast_if_small(
        positions_df.select(
            SOURCE_LAYOUT, "slots", sort_array(unmapped_columns).alias("others")
        )
    )
