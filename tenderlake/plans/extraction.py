"""Extraction from the web service into the raw folder.

Each page of a listing's latest complete extraction is written to ``api-<canal>/<dataset>/<month>_<page>.csv``. A later
extraction overwrites these files and empties those for pages that no longer exist, so records are not duplicated.
Existing files remain unchanged until that extraction is complete.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    concat,
    date_format,
    explode,
    expr,
    flatten,
    format_string,
    lit,
    map_keys,
    replace,
    sequence,
    size,
    sort_array,
    transform,
    trunc,
    when,
)

from tenderlake.functions.columns import alias_columns, plain_name, string_array_literal
from tenderlake.operators.frames import create_literal_df
from tenderlake.sources.inspection import RAW_CSV_SEPARATOR
from tenderlake.sources.raw_folder import restore_files
from tenderlake.sources.replies import (
    EXTRACTION_KEY_COLUMNS,
    LISTING_KEY_COLUMNS,
    get_current_pages,
    summarize_extractions,
    flatten_records,
    summarize_listings,
    summarize_pages,
)
from tenderlake.sources.tables import (
    API_RESPONSES,
    MASTER_SCHEMA,
    ORDERS,
    TENDERS,
    read_table,
)
from tenderlake.sources.web_service import Service, fetch_listings, read_response_log
from tenderlake.storage.scratch import (
    materialize,
    materialize_result,
    resolve_output_folder,
)


def publish_raw_csvs(
    responses_df: DataFrame, master_schema_df: DataFrame, raw_folder: str
) -> DataFrame:
    """Write raw CSV files from logged API responses and return a summary of each listing.

    Files contain the master schema columns, followed by any extra columns the service returned. Unchanged files
    are not rewritten, so they are not ingested again.
    """

    def publish() -> DataFrame:
        pages_df = materialize(summarize_pages(responses_df))
        listings_df = materialize(summarize_listings(summarize_extractions(pages_df)))
        lines_df = get_current_pages(responses_df, pages_df, listings_df).withColumn(
            "lines", flatten_records(col("records"))
        )
        month = date_format("periodo", "yyyy-MM")
        path = format_string(
            "api-%d/%s/%s_%05d.csv", "canal", "dataset", month, "pagina"
        )
        counts = alias_columns(n_records=size("records"), n_lines=size("lines"))
        files_df = materialize(
            _with_csv_content(lines_df, master_schema_df).select(
                *LISTING_KEY_COLUMNS, path.alias("ruta"), "contenido", *counts
            )
        )
        restore_files(files_df, raw_folder)
        totals_df = files_df.groupBy(LISTING_KEY_COLUMNS).agg(
            *alias_columns(n_records=F.sum("n_records"), n_lines=F.sum("n_lines"))
        )
        return listings_df.drop("most_pages").join(
            totals_df, LISTING_KEY_COLUMNS, "left"
        )

    return materialize_result(responses_df.sparkSession, publish)


def extract_from_service(
    spark: SparkSession,
    data_dir: str,
    *,
    url_template: str | None = None,
    first_month: date | None = None,
    account: int = 1,
    extraction: int = 1,
    output: str | None = None,
) -> DataFrame:
    """Fetch orders and tenders from ``first_month`` onward into the ``raw`` folder under ``output``.

    Rerunning after an interruption fetches only what is missing; increment ``extraction`` to refetch the months.
    Without ``url_template``, nothing is fetched and the CSV files are written from the existing response log.
    """
    output = resolve_output_folder(spark, output)
    log_path = f"{output}/replies"
    if url_template:
        datasets_df = create_literal_df(
            spark,
            [(account, ORDERS), (account, TENDERS)],
            "canal bigint, dataset string",
        )
        start_date = trunc(lit(first_month or date.today()), "month")
        months = explode(
            sequence(start_date, lit(date.today()), expr("INTERVAL 1 MONTH"))
        )
        fetch_listings(
            datasets_df.withColumn("periodo", months),
            extraction,
            Service.at(url_template),
            log_path,
        )
    return publish_raw_csvs(
        read_response_log(spark, log_path),
        read_table(spark, data_dir, MASTER_SCHEMA),
        f"{output}/raw",
    )


def api_reply_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report request counts and page completeness for each listing and extraction in the recorded API responses."""
    extractions_df = summarize_extractions(
        materialize(summarize_pages(read_table(spark, data_dir, API_RESPONSES)))
    )
    return extractions_df.select(
        *EXTRACTION_KEY_COLUMNS, "n_requests", "n_pages", "n_good_pages", "is_complete"
    )


def _with_csv_content(pages_df: DataFrame, master_schema_df: DataFrame) -> DataFrame:
    """Add ``contenido``, each page's ``lines`` serialized as CSV. API field names match the staged column names."""
    columns_by_dataset: dict[str, list[str]] = {}
    for row in master_schema_df.orderBy("posicion").collect():
        columns_by_dataset.setdefault(row.dataset, []).append(row.columna)
    header = expected_keys = string_array_literal([])
    for dataset, columns in columns_by_dataset.items():
        header = when(
            col("dataset") == dataset, string_array_literal(columns)
        ).otherwise(header)
        expected_keys = when(
            col("dataset") == dataset, string_array_literal(map(plain_name, columns))
        ).otherwise(expected_keys)
    received_keys = flatten(transform("lines", lambda line: map_keys(line)))
    with_extras_df = pages_df.withColumn(
        "others", sort_array(array_except(received_keys, expected_keys))
    )

    def format_csv_row(values: Column) -> Column:
        quote = lit('"')
        quoted_values = transform(
            values, lambda value: concat(quote, replace(value, quote, lit('""')), quote)
        )
        return concat(array_join(quoted_values, RAW_CSV_SEPARATOR, '""'), lit("\n"))

    csv_rows = transform(
        "lines",
        lambda line: format_csv_row(
            transform(concat(expected_keys, "others"), lambda key: line[key])
        ),
    )
    csv_text = concat(
        format_csv_row(concat(header, "others")), array_join(csv_rows, "")
    )
    return with_extras_df.withColumn("contenido", csv_text.cast("binary"))
