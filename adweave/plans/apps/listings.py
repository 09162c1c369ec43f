"""Extract app store chart listings and incrementally maintain a table of charted apps."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from adweave.jobs import job
from adweave.runtime import checkpoint, resolve_output_root, repartition_for_parallelism
from adweave.sources.keyed_table import KeyedTable
from adweave.sources.sinks import write_table
from adweave.sources.store_pages import parse_chart_listings
from adweave.sources.tables import read_table

DETAIL_COLUMNS = ("app_name", "category", "img_src")
PLACEMENT_KEY = ["appstore_link", "url"]


def _merge_aggregates() -> list[Column]:
    """Return the merge aggregates. Using only min and max makes merges commutative and idempotent."""
    return [
        *(F.max(column).alias(column) for column in DETAIL_COLUMNS),
        F.min("best_position").alias("best_position"),
        F.max("last_seen").alias("last_seen"),
    ]


def to_chart_placements(listings: DataFrame) -> DataFrame:
    """Convert listings to the placements schema, versioning each detail with its fetch metadata."""

    def to_versioned_value(column: str) -> Column:
        negated_position = (-col("list_position")).alias("place")
        versioned_value = struct(
            "fetched_at", "page_id", negated_position, col(column).alias("value")
        )
        return when(col(column).isNotNull(), versioned_value).alias(column)

    return listings.filter(col("appstore_link").isNotNull()).select(
        *PLACEMENT_KEY,
        *map(to_versioned_value, DETAIL_COLUMNS),
        col("list_position").alias("best_position"),
        col("fetched_at").alias("last_seen"),
    )


def charted_apps(placements: DataFrame) -> DataFrame:
    """Aggregate per-chart placements to one row per app, with the latest non-null details."""
    apps = placements.groupBy("appstore_link").agg(
        *_merge_aggregates(), count("*").alias("charts")
    )
    details = (col(column)["value"].alias(column) for column in DETAIL_COLUMNS)
    return apps.select(
        "appstore_link", *details, "best_position", "charts", "last_seen"
    )


@job
def store_listing_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse fetched chart pages into one record per listed app: name, link, category and icon."""
    pages = repartition_for_parallelism(
        read_table(spark, data_dir, "listing_pages"), "page_id"
    )
    listings = parse_chart_listings(pages.select("page_id", "html"))
    return write_table(
        listings, f"{resolve_output_root(spark, out_dir)}/store_listings"
    )


@job
def store_listing_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally upsert the charted apps table, parsing only unprocessed pages.

    Pages are marked as processed last. After an interrupted run they are merged again, which is
    safe because the merge is idempotent.
    """
    output_path = f"{resolve_output_root(spark, out_dir)}/charted_apps"
    processed_pages = KeyedTable(
        spark, f"{output_path}/pages", "page_id bigint", ["page_id"]
    )
    pages = repartition_for_parallelism(
        read_table(spark, data_dir, "listing_pages"), "page_id"
    )
    pages = pages.join(processed_pages.read(), "page_id", "left_anti")
    updates = to_chart_placements(parse_chart_listings(pages))
    updates = checkpoint(updates.groupBy(*PLACEMENT_KEY).agg(*_merge_aggregates()))

    placements = KeyedTable(
        spark, f"{output_path}/placements", updates.schema, PLACEMENT_KEY
    )
    existing = placements.read().join(updates, PLACEMENT_KEY, "semi")
    placements.upsert(
        updates.unionByName(existing).groupBy(*PLACEMENT_KEY).agg(*_merge_aggregates())
    )

    affected_apps = charted_apps(
        placements.read().join(updates, "appstore_link", "semi")
    )
    apps = KeyedTable(
        spark, f"{output_path}/apps", affected_apps.schema, ["appstore_link"]
    )
    apps.upsert_changed(affected_apps)
    processed_pages.upsert(pages)
    return apps.read()
