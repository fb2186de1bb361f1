"""Extract links from the sheet and join them to their probe results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmfold.operators.grouping import latest, skew_safe_join
from firmfold.operators.reshape import explode_populated_cells

LINK_COLUMNS = (
    "logo_url",
    "website_url",
    "linkedin_url",
    "twitter_handle",
    "facebook_url",
    "instagram_url",
    "marketing_video_url",
)

# Base URL for a bare twitter_handle, and the paths to check for a website's feed.
HANDLE_BASE_URL = "https://chirp.example/"
FEED_PATHS = ("/feed", "/rss")

# HTTP status codes that indicate a dead link, and keywords that indicate a restricted page.
DEAD_STATUSES = (401, 403, 404)
RESTRICTED_WORDS = ("private", "login", "suspended", "terminated")

PROBE_FLAGS = (
    "reachable",
    "broken",
    "redirected",
    "timed_out",
    "restricted",
    "has_feed",
)


def cell_url() -> Column:
    """Return a sheet cell's URL: its trimmed text, or the profile URL if it is a bare handle."""
    text = F.col("text")
    is_handle = (F.col("column_name") == "twitter_handle") & ~text.startswith("http")
    return F.when(
        is_handle, F.concat(F.lit(HANDLE_BASE_URL), F.ltrim(text, F.lit("@")))
    ).otherwise(text)


def is_web_url() -> Column:
    """Return whether the ``url`` column has an HTTP or HTTPS scheme."""
    return F.col("url").rlike("^https?://")


def _site_root() -> Column:
    return F.when(F.col("column_name") == "website_url", F.rtrim("url", F.lit("/")))


def extract_sheet_links(
    sheet: DataFrame, columns: Sequence[str] = LINK_COLUMNS
) -> DataFrame:
    """Return one row per populated link cell, with ``row_no``, ``column_name`` and ``url``."""
    return explode_populated_cells(sheet, columns).select(
        "row_no", "column_name", cell_url().alias("url")
    )


def get_required_urls(links: DataFrame) -> DataFrame:
    """Return the distinct URLs needed to validate the links, including feeds, with each URL's cell count."""
    feed_urls = (
        F.when(is_web_url(), F.concat(_site_root(), F.lit(path))) for path in FEED_PATHS
    )
    urls_df = links.select(
        "row_no", F.explode(F.array("url", *feed_urls)).alias("url")
    ).filter("url IS NOT NULL")
    return urls_df.groupBy("url").agg(
        F.count("*").alias("cells"), F.min("row_no").alias("first_row_no")
    )


def get_unprobed_urls(links: DataFrame, probes: DataFrame) -> DataFrame:
    """Return the HTTP(S) URLs from ``get_required_urls`` that have never been probed."""
    return get_required_urls(links.filter(is_web_url())).join(
        probes.select("url").distinct(), "url", "left_anti"
    )


def merge_probes(preferred: DataFrame, fallback: DataFrame) -> DataFrame:
    """Union the ``preferred`` probes with the ``fallback`` probes for URLs not in ``preferred``."""
    return preferred.unionByName(
        skew_safe_join(
            fallback, preferred.select("url").distinct(), ["url"], "left_anti"
        )
    )


def with_probe_flags(links: DataFrame, probes: DataFrame) -> DataFrame:
    """Add the ``PROBE_FLAGS`` of each link's latest probe. A link that was never probed counts as failed."""
    probe_results_df = probes.select(
        "url",
        "probed_at",
        "probe_id",
        "status",
        "error",
        (~F.col("final_url").isin("", F.col("url"))).alias("moved"),
        F.lower("body").rlike("|".join(RESTRICTED_WORDS)).alias("closed"),
    )
    latest_probes_df = latest(
        probe_results_df, ["url"], F.struct("probed_at", "probe_id")
    )
    feed_path_pattern = rf"(?:{'|'.join(FEED_PATHS)})\z"
    sites_with_feed_df = (
        latest_probes_df.filter(
            F.col("url").rlike(feed_path_pattern) & (F.col("status") == 200)
        )
        .select(
            F.regexp_replace("url", feed_path_pattern, "").alias("site"),
            F.lit(True).alias("feeds"),
        )
        .distinct()
    )
    joined_df = skew_safe_join(links, latest_probes_df, ["url"]).withColumn(
        "site", F.coalesce(_site_root(), "url")
    )
    default_error = F.when(is_web_url(), "network").otherwise("invalid-scheme")
    error = F.when(F.isnull("probe_id"), default_error).otherwise(F.col("error"))
    is_reachable = F.col("status") == 200
    flags = (
        is_reachable,
        F.col("status").isin(*DEAD_STATUSES) | (error != ""),
        is_reachable & F.col("moved"),
        error == "network",
        F.col("closed"),
        is_reachable & _site_root().isNotNull() & F.col("feeds"),
    )
    return skew_safe_join(joined_df, sites_with_feed_df, ["site"]).select(
        *links.columns,
        *(
            F.coalesce(flag, F.lit(False)).alias(name)
            for name, flag in zip(PROBE_FLAGS, flags)
        ),
    )
