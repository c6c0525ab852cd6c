"""Track instruments across ISIN and listing changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    struct,
    unix_date,
    upper,
)

from barmill.functions.identifiers import has_isin_format
from barmill.operators.components import connected_components
from barmill.operators.joins import prepare_for_skew_join
from barmill.storage import materialize


def resolve_lineages(bars: DataFrame) -> DataFrame:
    """Group well-formed ISINs into lineages, the connected components formed by shared listings.

    Return one row per ISIN with its lineage's minimum ISIN, ISIN count, listing count and most recently
    traded ISIN.
    """
    listings = materialize(
        bars.groupBy(upper("isin").alias("isin"), "securityid")
        .agg(F.max("trade_date").alias("last_date"))
        .filter(has_isin_format(col("isin")))
    )
    # Linking to a listing's minimum ISIN needs one edge per ISIN instead of one per pair.
    min_isins = listings.groupBy("securityid").agg(F.min("isin").alias("least_isin"))
    roots = connected_components(
        listings.join(prepare_for_skew_join(min_isins), "securityid").select(
            "isin", "least_isin"
        )
    )
    listings_with_root = listings.join(
        roots.withColumnRenamed("node", "isin"), "isin", "left"
    )
    members = listings_with_root.withColumn("lineage_isin", coalesce("root", "isin"))

    latest_first_key = struct(
        col("last_date").isNull(), -unix_date("last_date"), "isin"
    )
    summaries = members.groupBy("lineage_isin").agg(
        count_distinct("isin").alias("lineage_isins"),
        count_distinct("securityid").alias("lineage_listings"),
        F.min(latest_first_key)["isin"].alias("current_isin"),
    )
    isins = members.select("isin", "lineage_isin").distinct()
    return isins.join(prepare_for_skew_join(summaries), "lineage_isin").select(
        "isin", *summaries.columns
    )
