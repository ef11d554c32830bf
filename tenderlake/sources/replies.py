"""Parse the API response log to determine which listings are complete and extract their line items."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_append,
    array_compact,
    array_contains,
    array_except,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    flatten,
    from_json,
    lit,
    map_concat,
    map_filter,
    map_keys,
    parse_json,
    schema_of_variant,
    sequence,
    size,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
)

from tenderlake.functions.columns import alias_columns

RESPONSE_SCHEMA = "canal bigint, dataset string, periodo date, ronda int, pagina int, intento int, estado_http int, cuerpo string"
LISTING_KEY_COLUMNS = ["canal", "dataset", "periodo"]
EXTRACTION_KEY_COLUMNS = [*LISTING_KEY_COLUMNS, "ronda"]
PAGE_KEY_COLUMNS = [*EXTRACTION_KEY_COLUMNS, "pagina"]

# JSON keys for a response's page count, its records, and each record's line items.
PAGES_KEY = "paginas"
RECORDS_KEY = "registros"
LINES_KEY = "Lineas"


def validate_responses(responses: DataFrame) -> DataFrame:
    """Return the ``n_pages`` reported by each response, which is positive only if the response is valid.

    A response is valid if its status is 200 and its body is a JSON object with a positive integer page count and an
    array of records.
    """
    parsed = responses.withColumn(
        "body", try_parse_json(when(col("estado_http") == 200, col("cuerpo")))
    )
    is_integer = (
        schema_of_variant(try_variant_get("body", f"$.{PAGES_KEY}", "variant"))
        == "BIGINT"
    )
    has_records = try_variant_get(
        "body", f"$.{RECORDS_KEY}", "array<variant>"
    ).isNotNull()
    n_pages = try_variant_get("body", f"$.{PAGES_KEY}", "int")
    return parsed.select(
        *PAGE_KEY_COLUMNS,
        "intento",
        when(is_integer & has_records, n_pages).alias("n_pages"),
    )


def summarize_pages(responses: DataFrame) -> DataFrame:
    """Aggregate responses per page into ``n_requests``, ``last_attempt``, ``good_attempt`` and ``n_pages``.

    ``good_attempt`` and ``n_pages`` come from the page's first valid response.
    """
    validated = validate_responses(responses)
    first_valid = F.min(when(col("n_pages") > 0, struct("intento", "n_pages")))
    return validated.groupBy(PAGE_KEY_COLUMNS).agg(
        *alias_columns(
            n_requests=count("*"),
            last_attempt=F.max("intento"),
            good_attempt=first_valid["intento"],
            n_pages=first_valid["n_pages"],
        )
    )


def summarize_extractions(pages: DataFrame) -> DataFrame:
    """Count requests and valid pages per listing and extraction, checking completeness against page 1's ``n_pages``."""
    page_counts = pages.filter(col("pagina") == 1).select(
        *EXTRACTION_KEY_COLUMNS, "n_pages"
    )
    is_valid = col("good_attempt").isNotNull() & col("pagina").between(
        1, col("n_pages")
    )
    grouped = (
        pages.drop("n_pages")
        .join(page_counts, EXTRACTION_KEY_COLUMNS, "left")
        .groupBy(*EXTRACTION_KEY_COLUMNS, "n_pages")
    )
    counts = grouped.agg(
        *alias_columns(n_requests=F.sum("n_requests"), n_good_pages=count_if(is_valid))
    )
    return counts.withColumn(
        "is_complete", col("n_good_pages").eqNullSafe(col("n_pages"))
    )


def summarize_listings(extractions: DataFrame) -> DataFrame:
    """Return each listing's latest complete extraction (``ronda``, ``n_pages``) and statistics across extractions.

    ``status`` is ``current`` if the latest extraction is complete, ``stale`` if only an earlier one is, and
    ``failed`` otherwise.
    """

    def max_if_complete(value: Column) -> Column:
        return F.max(when(col("is_complete"), value))

    latest = max_if_complete(struct("ronda", "n_pages"))
    status = (
        when(latest["ronda"] == F.max("ronda"), "current")
        .when(latest.isNotNull(), "stale")
        .otherwise("failed")
    )
    return extractions.groupBy(LISTING_KEY_COLUMNS).agg(
        *alias_columns(
            status=status,
            ronda=latest["ronda"],
            n_pages=latest["n_pages"],
            most_pages=max_if_complete(col("n_pages")),
            n_requests=F.sum("n_requests"),
        )
    )


def get_current_pages(
    responses: DataFrame, pages: DataFrame, listings: DataFrame
) -> DataFrame:
    """Return the JSON ``records`` of every ``pagina`` a listing has ever had, as of its latest complete extraction.

    Pages that no longer exist get an empty array. Records duplicated from the previous page are dropped.
    """
    attempts = pages.select(
        *PAGE_KEY_COLUMNS, col("good_attempt").alias("intento")
    ).join(listings, EXTRACTION_KEY_COLUMNS)
    current = responses.join(
        attempts.filter(col("pagina") <= col("n_pages")),
        [*PAGE_KEY_COLUMNS, "intento"],
        "semi",
    )
    records = variant_get(parse_json("cuerpo"), f"$.{RECORDS_KEY}", "array<string>")
    # Emit each page under both its own number and the next to avoid a window over the whole listing.
    exploded = current.select(
        *LISTING_KEY_COLUMNS,
        "pagina",
        *alias_columns(records=records, step=explode(lit([0, 1]))),
    )
    page_records, prev_records = (
        any_value(when(col("step") == step, col("records")), True) for step in (0, 1)
    )
    deduped = exploded.groupBy(
        *LISTING_KEY_COLUMNS, (col("pagina") + col("step")).alias("pagina")
    ).agg(array_except(page_records, coalesce(prev_records, array())).alias("records"))
    all_pages = listings.select(
        *LISTING_KEY_COLUMNS, explode(sequence(lit(1), "most_pages")).alias("pagina")
    )
    return all_pages.join(deduped, [*LISTING_KEY_COLUMNS, "pagina"], "left").withColumn(
        "records", coalesce("records", array())
    )


def flatten_records(records: Column) -> Column:
    """Flatten JSON records into one map per line item, merged with the fields of its parent record.

    A record without line items produces a single map.
    """

    def extract_lines(record: Column) -> Column:
        lines = array_compact(from_json(record[LINES_KEY], "array<map<string,string>>"))

        def add_parent_fields(line: Column) -> Column:
            excluded_keys = array_append(map_keys(line), LINES_KEY)
            parent_fields = map_filter(
                record, lambda key, _: ~array_contains(excluded_keys, key)
            )
            return map_concat(parent_fields, line)

        default_lines = array(create_map().cast("map<string,string>"))
        return transform(
            when(size(lines) > 0, lines).otherwise(default_lines), add_parent_fields
        )

    parsed = array_compact(
        transform(records, lambda record: from_json(record, "map<string,string>"))
    )
    return flatten(transform(parsed, extract_lines))
