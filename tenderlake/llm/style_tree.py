"""Extract the main text of web pages with site style trees (Yi, Liu and Li, KDD 2003).

The pages of a host are merged into one tree. A branch with the same style and content on every page is
boilerplate, whereas one whose presentation and content vary is important. The tree is stored as a table with one
row per node, so even a very large host is distributed across tasks.

Entropy cannot detect menus and adverts that change with every page, or score a host with only a page or two.
A block's importance is therefore its branch's importance multiplied by the plausibility of its own markup.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    exists,
    explode,
    greatest,
    inline,
    lit,
    log,
    lower,
    map_from_entries,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tenderlake.functions.columns import alias_columns
from tenderlake.llm.batches import split_batches
from tenderlake.llm.html_blocks import read_page
from tenderlake.operators.joins import join_skewed
from tenderlake.storage.scratch import materialize

# Weight of content in the importance of a branch that has a single style.
ATTENUATION = 0.9
# Minimum number of pages a branch must appear on to be scored.
MIN_PAGES = 3
# Branches on at least this fraction of a host's pages go into a per-host lookup map. The threshold bounds the map size
# to a multiple of the average branches per page. Rarer branches are joined to their pages, with the same result.
MIN_PAGE_FRACTION = 0.01

_BLOCK_TYPE = pa.struct(
    {
        "text": pa.string(),
        "path": pa.list_(pa.int64()),
        "plausibility": pa.float64(),
        "in_article_flow": pa.bool_(),
    }
)
_STYLE_TYPE = pa.struct({"node": pa.int64(), "style": pa.int64()})
_PARSED_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "blocks": pa.list_(_BLOCK_TYPE),
        "styles": pa.list_(_STYLE_TYPE),
    }
)


def extract_main_text(pages: DataFrame, *, min_importance: float = 0.3) -> DataFrame:
    """Return ``page_id``, ``url`` and the newline-joined ``text`` of blocks scoring at least ``min_importance``.

    Each input row, including duplicates, yields one row from its full ``html``; null or empty markup yields empty text.
    A page is scored on markup alone if its ``url`` has no host or all its blocks would otherwise be dropped.
    The running text of an ``article`` or ``main`` element is always kept. Other columns are ignored.
    """

    def is_plausible(block: Column) -> Column:
        return block["plausibility"] >= min_importance

    def get_scoring_node(block: Column) -> Column:
        return when(
            is_plausible(block) & ~block["in_article_flow"],
            element_at(block["path"], -1),
        )

    def is_important(block: Column) -> Column:
        node = get_scoring_node(block)
        branch_importance = coalesce(col("usual")[node], col("rare")[node], lit(1.0))
        return branch_importance * block["plausibility"] >= min_importance

    parsed = materialize(
        parse_pages(pages).withColumn("row", monotonically_increasing_id())
    )
    low_importance = materialize(
        compute_branch_importance(parsed).where(col("importance") < 2 * min_importance)
    )
    importance_map = map_from_entries(collect_list(struct("node", "importance")))
    common_by_host = (
        low_importance.where("is_usual")
        .groupBy("host")
        .agg(importance_map.alias("usual"))
    )
    nodes = array_distinct(array_compact(transform("blocks", get_scoring_node)))
    branches = parsed.select("row", "host", explode(nodes).alias("node"))
    rare_branches = join_skewed(
        branches, low_importance.where(~col("is_usual")), ["host", "node"]
    )
    rare_by_row = rare_branches.groupBy("row").agg(importance_map.alias("rare"))
    scored = join_skewed(
        parsed.join(materialize(rare_by_row), "row", "left"),
        materialize(common_by_host),
        ["host"],
        "left",
    )

    important_blocks = when(
        exists("blocks", is_important), F.filter("blocks", is_important)
    )
    text = array_join(
        coalesce(important_blocks, F.filter("blocks", is_plausible))["text"], "\n"
    )
    return scored.select("page_id", "url", text.alias("text"))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page into ``page_id``, ``url``, ``host``, text ``blocks`` and node ``styles``."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            blocks, styles = zip(*map(read_page, batch["html"].to_pylist()))
            style_entries = [list(page_styles.items()) for page_styles in styles]
            yield pa.record_batch(
                [batch["page_id"], batch["url"], blocks, style_entries],
                schema=_PARSED_SCHEMA,
            )

    parsed = pages.select(col("page_id").cast("long"), "url", "html").mapInArrow(
        parse_batches, from_arrow_schema(_PARSED_SCHEMA)
    )
    host = regexp_extract(
        lower("url"),
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:]+)",
        1,
    )
    return parsed.withColumn("host", nullif(host, lit("")))


def compute_branch_importance(parsed: DataFrame) -> DataFrame:
    """Return ``host``, ``node``, ``n_pages`` and the ``importance`` (0 to 1) of the branch rooted at each node.

    Presentation importance is the entropy of the node's styles. Content importance is one minus the entropy of
    its descendant texts' distribution over pages. Both use the node's page count as the log base. More styles give
    presentation more weight. ``is_usual`` flags branches on at least ``MIN_PAGE_FRACTION`` of their host's pages.
    """
    pages_with_host = parsed.where(col("host").isNotNull())
    nodes = materialize(_compute_presentation_importance(pages_with_host))
    page_counts = pages_with_host.groupBy("host").agg(count("*").alias("host_pages"))
    is_common = col("n_pages") >= MIN_PAGE_FRACTION * col("host_pages")
    eligible_nodes = nodes.where(col("n_pages") >= MIN_PAGES)
    scored = join_skewed(eligible_nodes, page_counts, ["host"]).join(
        _compute_content_importance(pages_with_host, nodes), ["host", "node"]
    )
    content_weight = F.pow(lit(ATTENUATION), "n_styles")
    importance = content_weight * col("content") + (1 - content_weight) * col(
        "presentation"
    )
    return scored.select(
        "host",
        "node",
        "n_pages",
        *alias_columns(importance=importance, is_usual=is_common)
    )


def _normalized_entropy(mean_log_repeats: Column) -> Column:
    """Return entropy scaled to 1 when all pages differ and 0 when all ``n_pages`` are identical."""
    return 1 - coalesce(try_divide(mean_log_repeats, log("n_pages")), lit(0.0))


def _compute_presentation_importance(pages: DataFrame) -> DataFrame:
    style_counts = (
        pages.select("host", inline("styles")).groupBy("host", "node", "style").count()
    )
    nodes = style_counts.groupBy("host", "node").agg(
        *alias_columns(
            n_pages=F.sum("count"),
            n_styles=count("*"),
            log_repeats=F.sum(col("count") * log("count")),
        )
    )
    return nodes.withColumn(
        "presentation", _normalized_entropy(col("log_repeats") / col("n_pages"))
    )


def _compute_content_importance(pages: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute each branch's ``content`` importance as the length-weighted mean over its descendant texts."""

    def extract_features(block: Column) -> Column:
        # Normalize digits so that dates and counters do not make boilerplate look unique.
        normalized_text = regexp_replace(block["text"], "[0-9]+", "0")
        return struct(
            *alias_columns(
                path=block["path"],
                wording=xxhash64(normalized_text),
                n_bytes=octet_length(block["text"]),
            )
        )

    grouped_features = pages.select(
        "host", inline(transform("blocks", extract_features))
    ).groupBy("host", "path", "wording")
    text_counts = grouped_features.agg(
        *alias_columns(n_repeats=count("*"), n_bytes=F.sum("n_bytes"))
    )
    leaves = text_counts.groupBy("host", "path").agg(
        *alias_columns(
            n_bytes=F.sum("n_bytes"),
            log_repeats=F.sum(col("n_bytes") * log("n_repeats")),
        )
    )
    page_counts = nodes.select("host", "node", "n_pages")
    leaves = leaves.withColumn("node", element_at("path", -1)).join(
        page_counts, ["host", "node"]
    )
    entropy = greatest(
        _normalized_entropy(col("log_repeats") / col("n_bytes")), lit(0.0)
    )
    branch_leaves = leaves.select(
        "host", "n_bytes", *alias_columns(variety=entropy, node=explode("path"))
    )
    content_importance = F.sum(col("n_bytes") * col("variety")) / F.sum("n_bytes")
    return branch_leaves.groupBy("host", "node").agg(
        content_importance.alias("content")
    )
