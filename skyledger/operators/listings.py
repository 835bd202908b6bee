"""Discover an archive's files from its directory listings: one page per year, one link per file."""

from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    size,
    when,
)

from skyledger.functions.html_text import (
    extract_first_link_html,
    table_rows,
    extract_visible_text,
)
from skyledger.plans.reuse import pushdown_barrier

# A listing table starts with column headers, a horizontal rule and a parent directory link.
HEADER_ROWS = 3

# Default range of years to download.
FIRST_YEAR = 1929
LAST_YEAR = 1937


def build_listing_urls(
    base_urls: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Build a listing ``url`` for each distinct ``base_url`` and ``year`` in an inclusive range."""
    if first_year > last_year:
        raise ValueError(
            f"the first year, {first_year}, lies after the last, {last_year}"
        )
    years = explode(sequence(lit(first_year), lit(last_year))).alias("year")
    listings = base_urls.select("base_url").distinct().select("base_url", years)
    return listings.withColumn("url", expr("base_url || string(year) || '/'"))


def listing_state() -> Column:
    """Classify a fetched listing as ``read``, ``unusable``, ``absent`` or ``unanswered``.

    A page with no table rows, such as an error page, is unusable.
    """
    has_rows = size(table_rows(col("body").cast("string"))) > 0
    return (
        when(col("ok"), when(has_rows, "read").otherwise("unusable"))
        .when(
            col("status").isin(HTTPStatus.NOT_FOUND.value, HTTPStatus.GONE.value),
            "absent",
        )
        .otherwise("unanswered")
    )


def listing_links(pages: DataFrame, skip: int = HEADER_ROWS) -> DataFrame:
    """Explode each page's ``html`` into a ``pos`` and ``link_text`` per table row that has a link.

    The file name is the text of the row's first link; its ``href`` is ignored.
    """
    passthrough_cols = pages.drop("html").columns
    html_rows = pages.select(
        *passthrough_cols, posexplode(table_rows(col("html"))).alias("pos", "row")
    )
    links = html_rows.filter(col("pos") >= skip).select(
        *passthrough_cols, "pos", extract_first_link_html(col("row")).alias("markup")
    )
    non_null_links = pushdown_barrier(links).filter(col("markup").isNotNull())
    return pushdown_barrier(
        non_null_links.select(
            *passthrough_cols,
            "pos",
            extract_visible_text(col("markup")).alias("link_text"),
        )
    )


def build_file_manifest(pages: DataFrame) -> DataFrame:
    """Return one manifest row per page (``url``, ``year``, ``html``) and distinct, safe file name.

    Names that are empty or could allow path traversal out of the year's directory are dropped.
    """
    file_name = col("link_text")
    links = listing_links(pages.select("url", "year", "html"))
    return (
        links.filter((file_name != "") & ~file_name.rlike(r"[/\\]|\.\."))
        .select(col("url").alias("listing_url"), file_name.alias("file_name"), "year")
        .distinct()
        .withColumn("url", concat("listing_url", "file_name"))
    )


def summarise_ingest(
    files: DataFrame,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    listings: DataFrame | None = None,
) -> DataFrame:
    """Count ``listed`` and ``fetched`` (``ok``) files per year, plus a grand total (null year).

    If ``listings`` is provided, unread listings are also counted by their ``listing`` state.
    """
    all_years = files.sparkSession.range(first_year, last_year + 1, numPartitions=1)
    counts = files.selectExpr("year", "1 AS listed", "int(ok) AS fetched")
    counts = counts.unionByName(
        all_years.selectExpr("int(id) AS year"), allowMissingColumns=True
    )
    if listings is not None:
        unread_states = ("absent", "unanswered", "unusable")
        state_flags = [
            f"int(listing = '{state}') AS {state}" for state in unread_states
        ]
        counts = counts.unionByName(
            listings.selectExpr("year", *state_flags), allowMissingColumns=True
        )
    totals = [coalesce(F.sum(name), lit(0)).alias(name) for name in counts.columns[1:]]
    return counts.rollup("year").agg(*totals).orderBy(asc_nulls_last("year"))
