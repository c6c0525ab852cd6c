"""Backfill manifests: JSON files such as `{"load_date": ["2022-02", "2022-04"]}`.

A manifest lists individual months, not a range. A single invalid entry invalidates the whole manifest, because
a partial backfill would go unnoticed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    forall,
    format_string,
    from_json,
    get,
    lit,
    sha2,
    transform,
    when,
)

from barmill.frames import local_frame
from barmill.functions.dates import days_of_months, parse_month
from barmill.functions.text import matches
from barmill.schema import MANIFEST_FILES_SCHEMA
from barmill.storage import read_small_files

MANIFEST_SCHEMA = "struct<load_date: array<string>>"
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_manifest_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Read the files at a path or glob into `file_name` and `json_text`, including those with names Spark can't open.

    A wildcard may match no files, but an explicit path must exist.
    """
    files = read_small_files(spark, pattern)
    if not files and "*" not in pattern:
        raise FileNotFoundError(f"No manifest at {pattern}")
    return local_frame(
        spark,
        [(name, content.decode(errors="replace")) for name, content in files],
        MANIFEST_FILES_SCHEMA,
    )


def parse_manifests(manifest_files: DataFrame) -> DataFrame:
    """Parse each manifest into `file_name` and `months`: its distinct month start dates, or null if it is invalid."""
    json_text = col("json_text")
    # Spark ignores trailing content after a JSON object. To detect it, parse the object as the first element of an array
    # and require the second to be a sentinel. The sentinel holds the input's own SHA-256, so the input can't contain it.
    wrapped_json = format_string(
        '[%s,{"load_date":["%s"]}]', json_text, sha2(json_text, 256)
    )
    documents = from_json(
        wrapped_json, f"array<{MANIFEST_SCHEMA}>", STRICT_JSON_OPTIONS
    )
    has_sentinel = get("documents", 1)["load_date"] == array(sha2(json_text, 256))
    is_single_object = matches(json_text, r"(?s)\s*\{.*\}\s*") & has_sentinel
    month_strings = when(is_single_object, get("documents", 0)["load_date"])
    parsed = manifest_files.withColumn("documents", documents).withColumn(
        "months", transform(month_strings, parse_month)
    )
    all_months_valid = forall("months", lambda month: month.isNotNull())
    return parsed.select(
        "file_name", when(all_months_valid, array_distinct("months")).alias("months")
    )


def explode_manifest_days(manifests: DataFrame) -> DataFrame:
    """Explode each parsed manifest into one row per requested day. An invalid one yields one row with a null date."""
    days = coalesce(days_of_months(col("months")), array(lit(None).cast("date")))
    return manifests.select(
        "file_name",
        explode(days).alias("load_date"),
        col("months").isNotNull().alias("is_valid"),
    )


def get_requested_days(manifests: DataFrame) -> DataFrame:
    """Return the distinct `load_date` values requested by valid manifests."""
    return (
        explode_manifest_days(manifests)
        .filter("is_valid")
        .select("load_date")
        .distinct()
    )
