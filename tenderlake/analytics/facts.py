"""The three things that reports count: spend lines, tenders and bids.

Callers name the fields they need, so only those are read, shuffled and parsed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, year

from tenderlake.functions.columns import Reader, alias_columns
from tenderlake.functions.dates import parse_date, parse_day
from tenderlake.functions.numbers import OUTLIER_LIMIT, is_outlier, parse_amount
from tenderlake.functions.rut import rut_body
from tenderlake.functions.text import (
    clean_text,
    parse_flag,
    product_code,
    product_segment,
    upper_text,
)
from tenderlake.operators.deliveries import (
    deduplicate_rows,
    summarize_latest,
    drop_superseded,
)
from tenderlake.operators.frames import with_pushdown_barrier, select_parsed
from tenderlake.operators.joins import join_skewed
from tenderlake.operators.regions import standardize_region
from tenderlake.plans.calendar import FIRST_DAY, LAST_DAY
from tenderlake.sources.tables import (
    BIDDERS,
    ORDERS,
    TENDERS,
    read_region_map,
    read_table,
    table_path,
)
from tenderlake.storage.folders import Folder
from tenderlake.storage.scratch import materialize
from tenderlake.storage.table import Table

CANCELLED = "CANCELADA"
OPEN = "PUBLICADA"
AWARDED = "ADJUDICADA"

# The optional fields of a spend line, each with how it is read and from which staged column.
LINE_FIELD_PARSERS = {
    "item": (clean_text, "IDItem"),
    "tender": (clean_text, "CodigoLicitacion"),
    "buyer": (rut_body, "RutUnidadCompra"),
    "buyer_name": (upper_text, "UnidadCompra"),
    "supplier": (rut_body, "RutSucursal"),
    "supplier_name": (upper_text, "NombreProveedor"),
    "region": (upper_text, "RegionUnidadCompra"),
    "supplier_region": (upper_text, "RegionProveedor"),
    "product": (product_code, "codigoProductoONU"),
    "segment": (product_segment, "codigoProductoONU"),
    "unit": (upper_text, "UnidadMedida"),
    "price": (parse_amount, "precioNeto"),
    "is_direct": (parse_flag, "EsTratoDirecto"),
    "is_quick": (parse_flag, "EsCompraAgil"),
}

# The same for the rows of a tender.
TENDER_FIELD_PARSERS = {
    "title": (upper_text, "Nombre"),
    "description": (upper_text, "Descripcion"),
    "estado": (upper_text, "Estado"),
    "buyer": (rut_body, "RutUnidad"),
    "region": (upper_text, "RegionUnidad"),
    "sector": (upper_text, "sector"),
    "currency": (upper_text, "Moneda_Adquisicion"),
    "is_environmental": (parse_flag, "CriteriosAmbientales"),
    "is_social": (parse_flag, "CriteriosSociales"),
    "published_at": (parse_date, "FechaPublicacion"),
    "closes_at": (parse_date, "FechaCierre"),
    "award_due_at": (parse_date, "FechaEstimadaAdjudicacion"),
    "awarded_at": (parse_date, "FechaAdjudicacion"),
    "estimated_amount": (parse_amount, "MontoEstimado"),
    "awarded_amount": (parse_amount, "Monto_Estimado_Adjudicado"),
    "product": (product_code, "CodigoProductoONU"),
    "item": (clean_text, "CodigoItem"),
    "bidder": (rut_body, "RutProveedor"),
    "offered_price": (parse_amount, "MontoUnitarioOferta"),
    "awarded_quantity": (parse_amount, "CantidadAdjudicada"),
}

_SPEND_LINES_TABLE = "spend_lines"
_BASE_LINE_COLUMNS = ("order", "year", "day", "spend")
_REGION_FIELDS = {"region", "supplier_region"}


def staged_line_columns(*fields: str) -> list[str]:
    """The staged order columns that ``parse_lines`` reads for these fields."""
    return [
        "totalLineaNeto",
        "FechaCreacion",
        "Estado",
        "MontoTotalOC",
        *(LINE_FIELD_PARSERS[name][1] for name in fields),
    ]


def parse_order_lines(rows: DataFrame, *fields: str) -> DataFrame:
    """Replace the staged columns of order rows by ``spend``, ``day``, the ``fields`` and ``is_spend``.

    A line is spend if it has an amount and a day in the calendar, its order is not cancelled, and neither
    the line nor the order's total is an outlier.
    """
    kept = {
        name: col(name)
        for name in rows.columns
        if name not in staged_line_columns(*fields)
    }
    basics = {
        "spend": (parse_amount, "totalLineaNeto"),
        "day": (parse_day, "FechaCreacion"),
    }
    of_order = {
        "_state": (upper_text, "Estado"),
        "_total": (parse_amount, "MontoTotalOC"),
    }
    wanted = {
        name: definition
        for name, definition in LINE_FIELD_PARSERS.items()
        if name in fields
    }
    is_void = col("_state").eqNullSafe(CANCELLED) | is_outlier("_total")
    is_spend = (
        (col("spend") <= OUTLIER_LIMIT)
        & col("day").between(FIRST_DAY, LAST_DAY)
        & ~is_void
    )
    return (
        select_parsed(rows, kept | basics | of_order | wanted)
        .withColumn("is_spend", is_spend)
        .drop(*of_order)
    )


def spend_lines(orders: DataFrame, *fields: str) -> DataFrame:
    """The current order lines that count as spend: ``order``, ``spend``, ``day``, ``year`` and the ``fields``."""
    lines = parse_order_lines(
        deduplicate_rows(orders, "ID", staged_line_columns(*fields)), *fields
    ).filter("is_spend")
    deliveries = orders.select(clean_text("ID").alias("document"), "periodo")
    current = drop_superseded(lines, deliveries, "document").withColumnRenamed(
        "document", "order"
    )
    return current.withColumn("year", year("day")).select(*_BASE_LINE_COLUMNS, *fields)


def read_spend_lines(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """The spend lines of a data folder, with standard regions; the prepared ones if they are up to date."""
    was_prepared = Folder(spark, f"{data_dir}/{_SPEND_LINES_TABLE}").exists()
    if (
        was_prepared
        and (prepared := _get_spend_lines_table(spark, data_dir)).is_sealed()
    ):
        lines = prepared.read().select(*_BASE_LINE_COLUMNS, *fields)
    else:
        lines = spend_lines(read_table(spark, data_dir, ORDERS), *fields)
    return _with_standard_regions(lines, data_dir)


def prepare_spend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the spend lines in the data folder, so that reports read a few typed columns instead of all orders.

    Finding the current lines takes a scan of every column and two shuffles. Run this after each delivery
    to pay for that once; when the orders change, reports ignore the stored lines until it has run again.
    """
    prepared = _get_spend_lines_table(spark, data_dir)
    prepared.write(
        spend_lines(read_table(spark, data_dir, ORDERS), *LINE_FIELD_PARSERS)
    )
    return prepared.read()


def parse_tender_rows(tenders: DataFrame, *fields: str) -> DataFrame:
    """The rows of all deliveries that name a tender: ``tender``, ``periodo`` and the ``fields``."""
    tender = clean_text("CodigoExterno").alias("tender")
    return with_pushdown_barrier(
        tenders.select(tender, "periodo", *_read(TENDER_FIELD_PARSERS, fields))
    ).dropna(subset="tender")


def read_tender_rows(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """The tender rows of a data folder, with standard regions and without repeats of these fields.

    A tender's header is repeated on all its offers, so dropping the repeats first saves most of the parsing.
    """
    staged = [
        "CodigoExterno",
        "periodo",
        *(TENDER_FIELD_PARSERS[name][1] for name in fields),
    ]
    rows = parse_tender_rows(
        read_table(spark, data_dir, TENDERS).select(staged).distinct(), *fields
    )
    return _with_standard_regions(rows, data_dir)


def read_tenders(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """One row per tender with its header: the greatest value of each field in its latest delivery."""
    rows = read_tender_rows(spark, data_dir, *fields)
    return summarize_latest(rows, "tender", **{name: F.max(name) for name in fields})


def parse_bid_rows(bidders: DataFrame, **fields: Column) -> DataFrame:
    """The extracted rows that name a ``tender`` and a ``supplier``, with ``won`` (maybe unknown) and the ``fields``."""
    parsed = alias_columns(
        tender=clean_text("id_licitacion"),
        supplier=rut_body("rut_raw"),
        won=parse_flag("adjudicado"),
    )
    return with_pushdown_barrier(
        bidders.select(*parsed, *alias_columns(**fields))
    ).dropna(subset=["tender", "supplier"])


def bids(bidders: DataFrame, **fields: Column) -> DataFrame:
    """One row per tender and supplier: whether any extraction says it ``won``, and the greatest of each field."""
    won = coalesce(F.max("won"), lit(False)).alias("won")
    greatest = [F.max(name).alias(name) for name in fields]
    return (
        parse_bid_rows(bidders, **fields)
        .groupBy("tender", "supplier")
        .agg(won, *greatest)
    )


def read_decided_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bids in tenders that somebody won, kept in scratch space for repeated reading."""
    every_bid = materialize(bids(read_table(spark, data_dir, BIDDERS)))
    return materialize(
        join_skewed(
            every_bid,
            every_bid.filter("won").select("tender").distinct(),
            ["tender"],
            "semi",
        )
    )


def _get_spend_lines_table(spark: SparkSession, data_dir: str) -> Table:
    orders = Folder(spark, table_path(data_dir, ORDERS))
    return Table(spark, f"{data_dir}/{_SPEND_LINES_TABLE}", edition=orders.signature())


def _read(
    definitions: dict[str, tuple[Reader, str]], fields: tuple[str, ...]
) -> list[Column]:
    return [
        read(origin).alias(name)
        for name, (read, origin) in definitions.items()
        if name in fields
    ]


def _with_standard_regions(rows: DataFrame, data_dir: str) -> DataFrame:
    for column in sorted(_REGION_FIELDS.intersection(rows.columns)):
        rows = standardize_region(
            rows, read_region_map(rows.sparkSession, data_dir), column
        )
    return rows
