"""Jobs covering all four silver sources: a full rebuild with reconciliation, and resuming an interrupted run."""

import logging
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from tenderlake.functions.columns import find_column, alias_columns, quoted
from tenderlake.operators.frames import create_literal_df
from tenderlake.plans.silver import (
    SOURCES,
    TENDERS,
    Silver,
    Source,
    union_inputs,
    get_input_signatures,
    open_silver,
    read_staged_inputs,
    apply_type_rules,
)
from tenderlake.session import run_concurrently
from tenderlake.sources.layouts import split_by_schema
from tenderlake.storage.table import TableState, store

log = logging.getLogger(__name__)

TOTAL = "TOTAL"
FAILED = "failed"

_ACTIONS = {
    TableState.OK: "skipped",
    TableState.DAMAGED: "rebuilt",
    TableState.MISSING: "built",
}
_BYTES_PER_MB = 1 << 20


class BuildOutcome(NamedTuple):
    """The result of a resumed run for one source: initial state, action taken, final state and row count."""

    source: str
    found: str
    action: str
    state: str
    n_rows: int | None


def rebuild_all(
    silver: Silver,
    inputs: Mapping[Source, Mapping[str, DataFrame]],
    tender_width: int,
    data_dir: str | None = None,
) -> DataFrame:
    """Rebuild each source's table from its named inputs and reconcile the row counts.

    Tender inputs without exactly ``tender_width`` columns are rejected and listed in the ``held_back``
    table. Their rows still count as staged, so the loss is reported as a mismatch. Pass ``data_dir`` if the
    inputs were read from a data folder, so that their signatures are recorded.
    """

    def rebuild_source(source: Source) -> tuple:
        staged_dfs = inputs[source]
        row_counts = {name: df.count() for name, df in staged_dfs.items()}
        rejected = {}
        if source is TENDERS:
            column_counts = {name: len(df.columns) for name, df in staged_dfs.items()}
            rejected = {
                name: n_columns
                for name, n_columns in column_counts.items()
                if n_columns != tender_width
            }
            rejection_report = [
                (name, n_columns, row_counts[name])
                for name, n_columns in rejected.items()
            ]
            schema = "input string, n_columns int, n_rows bigint"
            store(
                create_literal_df(silver.spark, rejection_report, schema),
                f"{silver.folder}/held_back",
            )
        accepted_dfs = [df for name, df in staged_dfs.items() if name not in rejected]
        combined_df = union_inputs(
            accepted_dfs or [df.limit(0) for df in staged_dfs.values()]
        )
        typed_df = apply_type_rules(combined_df, source, to_store=True)
        silver.write(
            source,
            typed_df,
            notes=data_dir
            and {"inputs": get_input_signatures(silver.spark, data_dir, source)},
        )

        silver_df = silver.read(source)
        metric_cols = (
            find_column(silver_df.columns, name)
            for name in (source.main_rut, source.main_date)
        )
        counts_df = silver_df.agg(
            count("*"),
            *(count(quoted(name) if name else lit(None)) for name in metric_cols),
        )
        return (
            source.label,
            sum(row_counts.values()),
            *counts_df.first(),
            silver.table(source).n_bytes(),
        )

    report_rows = run_concurrently(silver.spark, rebuild_source, inputs)
    total_row = (TOTAL, *(sum(column) for column in list(zip(*report_rows))[1:]))
    schema = "fuente string, bronze bigint, silver bigint, with_rut bigint, with_date bigint, n_bytes bigint"
    status = (
        when(col("bronze") == col("silver"), "Match")
        .otherwise("Mismatch")
        .alias("estado")
    )
    return create_literal_df(silver.spark, [*report_rows, total_row], schema).select(
        "fuente",
        "bronze",
        "silver",
        status,
        "with_rut",
        "with_date",
        *alias_columns(peso_mb=col("n_bytes") / _BYTES_PER_MB),
    )


def build_missing(
    silver: Silver,
    rebuild: Callable[[Source], object],
    sources: Sequence[Source] = SOURCES,
) -> list[BuildOutcome]:
    """Call ``rebuild`` for each source with a missing or damaged table; a failed source does not stop the others."""

    def build_if_needed(source: Source) -> BuildOutcome:
        table = silver.table(source)
        initial_state = table.state()
        try:
            if initial_state != TableState.OK:
                rebuild(source)
            return BuildOutcome(
                source.label,
                initial_state.value,
                _ACTIONS[initial_state],
                TableState.OK.value,
                table.read().count(),
            )
        except (Py4JJavaError, PySparkException):
            log.exception("Source %s failed", source.label)
            return BuildOutcome(
                source.label, initial_state.value, FAILED, table.state().value, None
            )

    return run_concurrently(silver.spark, build_if_needed, sources)


def silver_full_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    tender_width: int | None = None,
) -> DataFrame:
    """Rebuild all four silver tables and reconcile their row counts with staging.

    If ``tender_width`` is set, staged tender files with a different column count are rejected.
    Otherwise the whole tender table is accepted.
    """
    silver = open_silver(spark, output)
    inputs = dict(
        zip(
            SOURCES,
            run_concurrently(
                spark,
                lambda source: read_staged_inputs(spark, data_dir, source),
                SOURCES,
            ),
        )
    )
    (tenders_df,) = inputs[TENDERS].values()
    if tender_width is None:
        return rebuild_all(silver, inputs, len(tenders_df.columns), data_dir)
    return rebuild_all(
        silver, inputs | {TENDERS: split_by_schema(tenders_df)}, tender_width, data_dir
    )


def resume_silver(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Resume an interrupted silver run and report each source's initial state, final state and row count."""
    silver = open_silver(spark, output)
    outcomes = build_missing(silver, lambda source: silver.rebuild(source, data_dir))
    total_row = (
        TOTAL,
        None,
        None,
        None,
        sum(outcome.n_rows or 0 for outcome in outcomes),
    )
    schema = (
        "fuente string, estado_antes string, accion string, estado string, filas bigint"
    )
    return create_literal_df(spark, [*outcomes, total_row], schema)
