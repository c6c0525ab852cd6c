"""Read and validate the landing area: CSV files of minute bars at `<base>/<yyyy-MM-dd>/<name>.csv`.

Files are read as splittable text, so very large files are split across tasks, and batch and streaming
jobs apply the same validation rules.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    sort_array,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from barmill.frames import empty_frame
from barmill.functions.csv_lines import (
    is_valid_line,
    matches_fast_path,
    parse_valid_lines,
    refusal_reason,
)
from barmill.functions.dates import parse_date
from barmill.functions.reuse import built_once
from barmill.functions.statistics import total
from barmill.functions.text import (
    decode_uri,
    encode_uri,
    file_id,
    file_name,
    folder_name,
)
from barmill.operators.joins import join_lookup
from barmill.operators.ranking import top_n_per_group
from barmill.schema import (
    BOOLEAN,
    CSV_HEADER,
    LAKE_BARS_SCHEMA,
    LONG,
    REJECTED_LINES_SCHEMA,
    STRING,
    columns,
)
from barmill.sources.listing import (
    folder_pattern,
    list_files,
    read_by_ranges,
    spark_can_open,
    starts_with_bom,
)
from barmill.sources.watch import create_file_stream_reader
from barmill.storage import encode_folder_path, glob_paths, materialize

# `path` is the file's URI, or at least its folder and name, percent-encoded.
LINES_SCHEMA = columns(
    path=STRING, file_size=LONG, in_first_split=BOOLEAN, line_text=STRING
)

# Files with these statuses are converted, even if they contain no data rows.
ACCEPTED_STATUSES = ("read", "no_rows")
BYTE_ORDER_MARK = "\ufeff"


def _read_folder_lines(
    reader: DataFrameReader | DataStreamReader,
    base_path: str,
    period: int | date | None,
) -> DataFrame:
    """Read lines from the files Spark can open. Globs folders rather than files so that Spark lists them in parallel.

    `recursiveFileLookup` is only set to disable partition discovery on subfolders such as `a=b`.
    """
    raw_lines = reader.text(
        folder_pattern(base_path, period),
        pathGlobFilter="*.csv",
        recursiveFileLookup=True,
    )
    path = col("_metadata.file_path")
    relative_path = substring_index(
        path, f"{encode_folder_path(raw_lines.sparkSession, base_path)}/", -1
    )
    is_in_subfolder = (relative_path != path) & (
        relative_path != substring_index(path, "/", -2)
    )
    return raw_lines.filter(
        ~is_in_subfolder & spark_can_open(col("_metadata.file_name"))
    ).select(
        path.alias("path"),
        col("_metadata.file_size").alias("file_size"),
        (col("_metadata.file_block_start") == 0).alias("in_first_split"),
        col("value").alias("line_text"),
    )


def list_ignored_files(
    spark: SparkSession, base_path: str, period: int | date | None = None
) -> DataFrame:
    """List the `.csv` files in the date folders that Spark's reader ignores because of their names."""
    return list_files(spark, base_path, period, ".csv").filter(
        ~spark_can_open(col("file_name"))
    )


def read_listed_files(files: DataFrame, base_path: str) -> DataFrame:
    """Read lines from the listed files, including those with names Spark can't open."""
    path = concat_ws("/", encode_uri(col("folder")), encode_uri(col("file_name")))
    return read_by_ranges(files, base_path).withColumn("path", path).to(LINES_SCHEMA)


def read_lines(
    spark: SparkSession, base_path: str, period: int | date | None = None
) -> DataFrame:
    """Read lines from all `.csv` files directly under the date folders for one year, one day, or all days."""
    if not glob_paths(spark, folder_pattern(base_path, period)):
        return empty_frame(spark, LINES_SCHEMA)
    return _read_folder_lines(spark.read, base_path, period).union(
        read_listed_files(list_ignored_files(spark, base_path, period), base_path)
    )


def stream_lines(
    spark: SparkSession, base_path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from new files that Spark can open, processing each file once.

    Every trigger produces a micro-batch, even an empty one, so that the job can also poll `list_ignored_files`.
    """
    heartbeat = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .option("numPartitions", 1)
        .load()
    )
    empty_stream = heartbeat.filter("value < 0").select(
        *[lit(None).cast(field.dataType).alias(field.name) for field in LINES_SCHEMA]
    )
    return _read_folder_lines(
        create_file_stream_reader(spark, files_per_batch), base_path, None
    ).union(empty_stream)


def file_rejection_reason(year: int | None = None, allow_mark: bool = False) -> Column:
    """Derive a file's rejection reason from `folder`, `file_name` and `header_line`; null if it is accepted."""
    load_date = parse_date(col("folder"))
    reason = when(load_date.isNull(), "not_dated")
    if year is not None:
        reason = reason.when(F.year(load_date) != year, "other_year")
    return (
        reason.when(~col("file_name").endswith(".csv"), "not_csv")
        .when(col("header_line").isNull(), "zero_bytes")
        .when(
            ~col("header_line").isin(
                CSV_HEADER, BYTE_ORDER_MARK * allow_mark + CSV_HEADER
            ),
            "bad_header",
        )
    )


@built_once
def file_status(year: int | None = None, allow_mark: bool = False) -> Column:
    """Return the `file_rejection_reason` if there is one, otherwise `read` or `no_rows` based on `data_lines`."""
    return coalesce(
        file_rejection_reason(year, allow_mark),
        when(col("data_lines") == 0, "no_rows").otherwise("read"),
    )


@dataclass(frozen=True)
class DeliveryStats:
    """Summary counts for a set of landing files. `days` lists the folders with at least one accepted file."""

    days: list[str]
    files_read: int
    files_with_bad_header: int
    good_lines: int
    bad_lines: int


@dataclass(frozen=True)
class Delivery:
    """The result of parsing a set of landing files."""

    files: DataFrame
    """One row per non-empty file: `file_id`, `folder`, `file_name`, `status`, line counts and `fingerprint`."""
    bars: DataFrame
    """Valid lines from the accepted files, parsed into the lake schema."""
    rejected_lines: DataFrame
    """Invalid lines from the accepted files, with the rejection reason and occurrence count."""
    tally: DeliveryStats


def parse_delivery(
    lines: DataFrame, base_path: str, *, allow_mark: bool = False
) -> Delivery:
    """Parse the lines of complete files under `base_path` into typed bars and rejected lines.

    The first pass keeps only per-file counts and the few lines that miss the fast path, including the header.
    This determines which files and lines are rejected before anything is written. A second pass parses the bars
    without a shuffle. A byte order mark (BOM) invalidates the header unless `allow_mark` is set.
    """
    is_accepted = col("status").isin(*ACCEPTED_STATUSES)
    line = col("line_text")
    path = col("path")
    line_stats, files = _inspect(lines, base_path, allow_mark)
    stats = _summarize_files(files)
    if stats.pop("has_repeats"):
        # Spark 4.1's file stream source duplicates every file in a batch if one is named like `a[1].csv`.
        lines = read_listed_files(files, base_path)
        line_stats, files = _inspect(lines, base_path, allow_mark)
        (stats := _summarize_files(files)).pop("has_repeats")
    rejected_file_count = stats.pop("refused")

    rejected_lines = (
        line_stats.filter(col("reason").isNotNull() & (line != ""))
        .join(files.filter(is_accepted), "path")
        .withColumn(
            "occurrences", col("occurrences") - (line == CSV_HEADER).cast("long")
        )
        .filter(col("occurrences") > 0)
    )
    accepted_lines = join_lookup(
        lines,
        files.filter(~is_accepted).select("path"),
        rejected_file_count,
        ["path"],
        "left_anti",
    )
    bars = parse_valid_lines(accepted_lines.filter(is_valid_line())).withColumns(
        {"load_date": folder_name(path).try_cast("date"), "file_id": file_id(path)}
    )
    file_metadata = files.select(
        "file_id",
        "folder",
        "file_name",
        "status",
        "data_lines",
        "good_lines",
        "fingerprint",
    )
    return Delivery(
        file_metadata,
        bars.to(LAKE_BARS_SCHEMA),
        rejected_lines.to(REJECTED_LINES_SCHEMA),
        DeliveryStats(**stats),
    )


def _inspect(
    lines: DataFrame, base_path: str, allow_mark: bool
) -> tuple[DataFrame, DataFrame]:
    line_stats = materialize(_count_irregular_lines(lines))
    return line_stats, materialize(_classify_files(line_stats, base_path, allow_mark))


def _summarize_files(files: DataFrame) -> dict:
    is_accepted = col("status").isin(*ACCEPTED_STATUSES)
    totals = files.agg(
        sort_array(collect_set(when(is_accepted, col("folder")))).alias("days"),
        count_if(is_accepted).alias("files_read"),
        count_if(col("status") == "bad_header").alias("files_with_bad_header"),
        total(when(is_accepted, col("good_lines"))).alias("good_lines"),
        total(when(is_accepted, col("data_lines") - col("good_lines"))).alias(
            "bad_lines"
        ),
        count_if(~is_accepted).alias("refused"),
        bool_or("was_read_twice").alias("has_repeats"),
    )
    return totals.first().asDict()


def _count_irregular_lines(lines: DataFrame) -> DataFrame:
    """Count lines by file and text, grouping all of a file's fast-path lines under a null `line_text`."""
    # Splits are read sequentially, so the minimum position in the first split is the file's first line.
    annotated_lines = lines.select(
        "path",
        "file_size",
        when(~matches_fast_path(), col("line_text")).alias("line_text"),
        when(col("in_first_split"), monotonically_increasing_id()).alias("position"),
        octet_length("line_text").alias("bytes"),
        # Use two 32-bit hashes: their sums neither overflow nor depend on how the file is split.
        shiftright(xxhash64("line_text"), 32).alias("hash"),
        F.hash("line_text").alias("other_hash"),
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("bytes", "hash", "other_hash")]
    return (
        annotated_lines.groupBy("path", "file_size", "line_text")
        .agg(
            count("*").alias("occurrences"),
            F.min("position").alias("position"),
            *sum_exprs,
        )
        .withColumn("reason", refusal_reason())
    )


def _classify_files(
    line_stats: DataFrame, base_path: str, allow_mark: bool
) -> DataFrame:
    path = col("path")
    occurrences = col("occurrences")
    file_stats = line_stats.groupBy("path", "file_size").agg(
        min_by("line_text", "position").alias("first_line"),
        total(when(~col("line_text").eqNullSafe(""), occurrences)).alias(
            "filled_lines"
        ),
        total(when(col("reason").isNull(), occurrences)).alias("good_lines"),
        # Detect duplicate reads by size: every line but the last has a line terminator of at least one byte.
        (F.sum(col("bytes") + occurrences) - 1 > F.max("file_size")).alias(
            "was_read_twice"
        ),
        xxhash64("file_size", F.sum("hash"), F.sum("other_hash")).alias("fingerprint"),
    )
    has_bom = starts_with_bom(
        line_stats.sparkSession, base_path, decode_uri(substring_index(path, "/", -2))
    )
    derived_columns = {
        "file_id": file_id(path),
        "folder": decode_uri(folder_name(path)),
        "file_name": decode_uri(file_name(path)),
        # A file that starts with a fast-path data line has no header.
        "header_line": concat_ws("", when(has_bom, BYTE_ORDER_MARK), "first_line"),
        "data_lines": col("filled_lines")
        - (~col("first_line").eqNullSafe("")).cast("long"),
    }
    return file_stats.withColumns(derived_columns).withColumn(
        "status", file_status(None, allow_mark)
    )


def audit_files(
    files: DataFrame, lines: DataFrame, year: int, *, allow_mark: bool = False
) -> DataFrame:
    """Return each file's status and line counts for a landing area stored as `files` and `lines` tables."""
    is_empty = col("line_text") == ""
    line_counts = lines.groupBy("file_id").agg(
        count_if(~is_empty).alias("data_lines"), count_if(is_empty).alias("empty_lines")
    )
    file_stats = files.join(line_counts, "file_id", "left").fillna(
        0, ["data_lines", "empty_lines"]
    )
    return file_stats.select(
        "file_id",
        "folder",
        "file_name",
        parse_date(col("folder")).alias("load_date"),
        file_status(year, allow_mark).alias("status"),
        "data_lines",
        "empty_lines",
    )


def preview_files(
    files: DataFrame, lines: DataFrame, year: int, limit: int = 5
) -> DataFrame:
    """Parse the first `limit` valid lines of each file accepted for conversion in `year`."""
    first_lines = top_n_per_group(
        lines.filter(is_valid_line()), ["file_id"], ["line_id"], limit, "row_no"
    )
    accepted_lines = first_lines.join(files, "file_id").filter(
        file_rejection_reason(year).isNull()
    )
    return parse_valid_lines(accepted_lines.select("file_id", "row_no", "line_text"))
