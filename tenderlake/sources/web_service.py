"""Fetch data from the procurement API and log every response.

A listing is the paginated result for one account (``canal``), ``dataset`` and month (``periodo``). A month's data
keeps changing, so it is fetched again in every numbered extraction (``ronda``). The responses for a page are logged
atomically, so the log also serves as a checkpoint from which a later run can resume.
"""

import time
import urllib.request
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from http import HTTPStatus
from http.client import HTTPException
from json import loads
from urllib.error import HTTPError

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tenderlake.sources.file_tasks import FileRow, atomic_output, for_each_file
from tenderlake.sources.replies import (
    LISTING_KEY_COLUMNS,
    PAGE_KEY_COLUMNS,
    PAGES_KEY,
    RECORDS_KEY,
    RESPONSE_SCHEMA,
    summarize_pages,
)
from tenderlake.storage.folders import Folder
from tenderlake.storage.scratch import materialize, scratch_scope


@dataclass(frozen=True)
class Service:
    """API client with concurrency and retry settings.

    ``ask`` takes a request as a log row and returns ``(status, body)``, or ``(None, None)`` if there is no response.
    """

    ask: Callable[[FileRow], tuple[int | None, str | None]]
    max_connections: int = 8
    attempts: int = 4
    first_pause_seconds: float = 1.0

    @classmethod
    def at(cls, url_template: str, **settings: float) -> "Service":
        """Create a client from a URL template with fields like ``{dataset}``, ``{periodo:%d%m%Y}`` and ``{pagina}``."""

        def send_request(request: FileRow) -> tuple[int | None, str | None]:
            try:
                with urllib.request.urlopen(
                    url_template.format(**request), timeout=60
                ) as response:
                    return response.status or HTTPStatus.OK, response.read().decode(
                        errors="replace"
                    )
            except HTTPError as error:
                return error.code, None
            except (OSError, HTTPException):
                return None, None

        return cls(send_request, **settings)


def read_response_log(spark: SparkSession, log_folder: str) -> DataFrame:
    Folder(spark, log_folder).create()
    return (
        spark.read.schema(RESPONSE_SCHEMA)
        .option("recursiveFileLookup", True)
        .parquet(log_folder)
    )


def fetch_listings(
    listings: DataFrame, extraction: int, service: Service, log_folder: str
) -> None:
    """Fetch the listing pages that have no valid response in this extraction yet.

    A page that exhausts its retries is left for the next run. A higher ``extraction`` refetches every page.
    """
    schema = to_arrow_schema(StructType.fromDDL(RESPONSE_SCHEMA))

    def fetch_pages(missing_pages: DataFrame, folder: str) -> None:
        def fetch_and_log(page: FileRow) -> None:
            responses = pa.Table.from_pylist(
                _fetch_page_with_retries(page, service), schema
            )
            with atomic_output(f"{folder}/{uuid.uuid4().hex}.parquet") as file:
                pq.write_table(responses, file, compression="zstd")

        for_each_file(missing_pages.repartition(service.max_connections), fetch_and_log)

    fill_log(listings, extraction, fetch_pages, log_folder)


@scratch_scope()
def fill_log(
    listings: DataFrame,
    extraction: int,
    fetch_pages: Callable[[DataFrame, str], None],
    log_folder: str,
) -> None:
    """Fetch the pages that have no valid response in the log.

    ``fetch_pages`` receives those pages, including their ``last_attempt``, and the extraction's log folder.
    """
    spark = listings.sparkSession
    folder = Folder(spark, f"{log_folder}/{extraction:06d}").uri()
    listings = listings.select(
        *LISTING_KEY_COLUMNS, lit(extraction).alias("ronda")
    ).distinct()

    def fetch_missing(pages: DataFrame, page_stats: DataFrame) -> None:
        fetch_pages(
            pages.join(page_stats, PAGE_KEY_COLUMNS, "left").where(
                col("good_attempt").isNull()
            ),
            folder,
        )

    # Fetch page 1 first to get the page count, then fetch the remaining pages in parallel.
    fetch_missing(
        listings.withColumn("pagina", lit(1)),
        summarize_pages(read_response_log(spark, folder)),
    )
    page_stats = materialize(
        summarize_pages(read_response_log(spark, folder)).join(
            listings, LISTING_KEY_COLUMNS, "semi"
        )
    )
    all_pages = page_stats.where(col("pagina") == 1).withColumn(
        "pagina", explode(sequence(lit(1), "n_pages"))
    )
    fetch_missing(all_pages.select(PAGE_KEY_COLUMNS), page_stats)


def _fetch_page_with_retries(page: FileRow, service: Service) -> list[FileRow]:
    """Fetch one page, retrying with exponential backoff, and return the response from every attempt."""
    responses = []
    for attempt in range(service.attempts):
        time.sleep(attempt and service.first_pause_seconds * 2 ** (attempt - 1))
        request = page | {"intento": (page["last_attempt"] or 0) + attempt + 1}
        status, body = service.ask(request)
        responses.append(request | {"estado_http": status, "cuerpo": body})
        if status == HTTPStatus.OK and _is_valid_response_body(body):
            break
    return responses


def _is_valid_response_body(body: str | None) -> bool:
    try:
        content = loads(body)
        return (
            type(content[PAGES_KEY]) is int
            and content[PAGES_KEY] > 0
            and isinstance(content[RECORDS_KEY], list)
        )
    except (ValueError, KeyError, TypeError):
        return False
