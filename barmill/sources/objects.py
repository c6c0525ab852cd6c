"""Load a listing of Parquet objects, some of which may be missing, corrupt or have incompatible types.

Spark's `ignoreCorruptFiles` keeps the rows read before the corruption and doesn't report which files it
skipped. Here each object is loaded all-or-nothing, and every skipped object is reported. Objects are first validated
on executors, one row group at a time, so the work scales to both many objects and very large ones. Valid objects are
then read with Spark's native Parquet reader.

In addition to the canonical schema, objects may use the one pandas produces from a CSV file: CSV header names,
timestamp and time-of-day types, doubles for integer columns with missing values, and the double or null type for
all-null columns.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    instr,
    lit,
    substr,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barmill.frames import empty_frame
from barmill.functions.statistics import total
from barmill.functions.text import decode_uri, encode_uri, file_id
from barmill.operators.joins import join_lookup
from barmill.schema import BAR_SCHEMA, CSV_COLUMN_NAMES, INT, LONG, STRING, columns
from barmill.sources.layouts import conform_to_schema
from barmill.sources.listing import list_files, spark_can_open
from barmill.storage import (
    to_arrow_uri,
    encode_folder_path,
    open_filesystem,
    materialize,
)

LOADED = "loaded"
MISSING = "missing"
UNREADABLE = "unreadable"

# An object that can't be opened gets a single row with a null `row_group`. `layout` is the read schema as DDL.
ROW_GROUPS_SCHEMA = columns(
    file_id=LONG,
    object_path=STRING,
    layout=STRING,
    row_group=INT,
    bytes=LONG,
    failure=STRING,
    rows=LONG,
    volume=LONG,
)
SCANNED_BARS_SCHEMA = columns(BAR_SCHEMA, file_id=LONG)

OBJECTS_PER_TASK, BYTES_PER_TASK = 256, 256 << 20
# Supported Arrow types for each kind of column, mapped to the Spark type required in the read schema.
STRING_TYPES = {pa.string(): "string", pa.large_string(): "string"}
NUMERIC_TYPES = {pa.int64(): "bigint", pa.float64(): "double"}
DATE_TYPES = {
    pa.date32(): "date",
    pa.timestamp("ns"): "bigint",
    pa.timestamp("us"): "timestamp_ntz",
}
TIME_TYPES = STRING_TYPES | {pa.time64("us"): "bigint"}
# Prefixes of Parquet decoder errors that indicate corruption. Other I/O errors may be transient network failures.
CORRUPTION_ERROR_PATTERN = re.compile(
    r"Couldn't deserialize thrift|Deserializing page header|Corrupt|Unexpected end of stream|\w+ decompression failed"
    r"|Invalid (page|column|number of|or corrupt|or truncated)|Page was smaller|(Data )?[Pp]age |Unknown encoding"
)

ParquetOpener = Callable[[], pq.ParquetFile]


class SkippedObjectsError(RuntimeError):
    """Raised when a strict scan finds objects that can't be loaded."""


@dataclass(frozen=True)
class ObjectScan:
    """The result of `scan_objects`."""

    root: str
    row_groups: DataFrame
    report: DataFrame
    """One row per listed object: `file_id`, `object_path`, `status`, `rows_loaded` and `volume_loaded`."""

    @cached_property
    def bars(self) -> DataFrame:
        """The bar columns and `file_id` of the valid objects. An object corrupted after validation fails the read."""
        failed_groups = self.row_groups.where(col("failure").isNotNull())
        valid_groups = self.row_groups.join(failed_groups, "file_id", "left_anti")
        valid_groups = materialize(
            valid_groups.withColumn("is_plain", spark_can_open(col("object_path")))
        )
        dfs = [empty_frame(valid_groups.sparkSession, SCANNED_BARS_SCHEMA)]
        for schema_ddl, is_spark_readable in (
            valid_groups.select("layout", "is_plain").distinct().collect()
        ):
            matching_groups = valid_groups.where(
                (col("layout") == schema_ddl) & (col("is_plain") == is_spark_readable)
            )
            raw_bars = (self._scan if is_spark_readable else self._read_in_tasks)(
                matching_groups, StructType.fromDDL(schema_ddl)
            )
            null_columns = {
                name: lit(None).cast(BAR_SCHEMA[name].dataType)
                for name in _find_missing_columns(raw_bars.columns)
            }
            dfs.append(
                conform_to_schema(raw_bars.withColumns(null_columns), keep=["file_id"])
            )
        return reduce(DataFrame.unionByName, dfs)

    def _scan(self, row_groups: DataFrame, read_schema: StructType) -> DataFrame:
        spark = row_groups.sparkSession
        objects = row_groups.select("file_id", "object_path").distinct()
        # Spark needs the file list on the driver to plan any file scan.
        paths = objects.toArrow()["object_path"].to_pylist()
        escaped_paths = [
            re.sub(r"[][{}*?\\]", r"\\\g<0>", f"{self.root}/{path}")
            for path in sorted(set(paths))
        ]
        uri = col("_metadata.file_path")
        root_prefix = f"{encode_folder_path(spark, self.root)}/"
        path = decode_uri(substr(uri, instr(uri, root_prefix) + len(root_prefix)))
        raw_bars = (
            spark.read.schema(read_schema)
            .parquet(*escaped_paths)
            .withColumn("object_path", path)
        )
        return join_lookup(raw_bars, objects, len(paths), ["object_path"], "left")

    def _read_in_tasks(
        self, row_groups: DataFrame, read_schema: StructType
    ) -> DataFrame:
        """Read row groups with PyArrow, as a fallback for the rare objects with names Spark can't open."""
        schema = columns(read_schema, file_id=LONG)
        return _map_objects(
            _repartition_by_size(row_groups),
            self.root,
            partial(_read_row_group, to_arrow_schema(schema)),
            schema,
        )


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """List the objects matching `<root>/<yyyy-MM-dd>/*.parquet`. The file listing runs on executors."""
    path = concat_ws("/", "folder", "file_name")
    files = list_files(spark, root, None, ".parquet")
    return files.select(
        file_id(encode_uri(path)).alias("file_id"), path.alias("object_path")
    )


def scan_objects(listing: DataFrame, root: str, *, strict: bool = False) -> ObjectScan:
    """Validate the objects in `listing`, identified by `file_id` and `object_path` (relative to `root`).

    Each row group is decoded once, keeping only the totals for the report. Errors that don't indicate a missing or
    unreadable object fail the task. With `strict`, any skipped object raises `SkippedObjectsError`.
    """
    root = root.rstrip("/")
    objects = listing.select("file_id", "object_path")
    repartitioned_objects = _repartition_entries(
        objects, objects.count() // OBJECTS_PER_TASK
    )
    row_groups = materialize(
        _map_objects(repartitioned_objects, root, _list_row_groups, ROW_GROUPS_SCHEMA)
    )
    probe_results = materialize(
        _map_objects(
            _repartition_by_size(row_groups), root, _probe_row_group, ROW_GROUPS_SCHEMA
        ).hint("rebalance")
    )
    report = _build_scan_report(objects, probe_results)
    if strict:
        skipped_count, example_path = (
            report.where(col("status") != LOADED)
            .agg(count("*"), F.min("object_path"))
            .first()
        )
        if skipped_count:
            raise SkippedObjectsError(
                f"{skipped_count} objects can't be loaded, among them {example_path}"
            )
    return ObjectScan(root, probe_results, report)


def _build_scan_report(objects: DataFrame, probe_results: DataFrame) -> DataFrame:
    failure = F.min("failure")
    return (
        objects.join(probe_results.drop("object_path"), "file_id", "left")
        .groupBy("file_id", "object_path")
        .agg(
            coalesce(failure, lit(LOADED)).alias("status"),
            coalesce(when(failure.isNull(), F.sum("rows")), lit(0)).alias(
                "rows_loaded"
            ),
            coalesce(when(failure.isNull(), F.sum("volume")), lit(0)).alias(
                "volume_loaded"
            ),
        )
    )


def _repartition_entries(entries: DataFrame, min_partitions: int) -> DataFrame:
    return entries.repartition(
        max(min_partitions, entries.sparkSession.sparkContext.defaultParallelism),
        *entries.columns,
    )


def _repartition_by_size(row_groups: DataFrame) -> DataFrame:
    return _repartition_entries(
        row_groups, row_groups.agg(total("bytes")).first()[0] // BYTES_PER_TASK
    )


def _map_objects(
    entries: DataFrame, root: str, process_entry: Callable, schema: StructType
) -> DataFrame:
    """Call `process_entry` with each entry and a callable that opens its Parquet object."""
    uri = to_arrow_uri(entries.sparkSession, root)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = open_filesystem(uri)
        for batch in batches:
            for entry in batch.to_pylist():
                path = f"{base_path}/{entry['object_path']}"
                yield from process_entry(
                    entry, partial(pq.ParquetFile, path, filesystem=filesystem)
                )

    return entries.mapInArrow(process_partition, schema)


def _list_row_groups(
    entry: dict, open_object: ParquetOpener
) -> Iterator[pa.RecordBatch]:
    try:
        with open_object() as parquet_file:
            schema_ddl = ", ".join(
                f"`{name}` {spark_type}"
                for name, spark_type in _resolve_stored_columns(parquet_file).values()
            )
            sizes = [
                parquet_file.metadata.row_group(index).total_byte_size
                for index in range(parquet_file.num_row_groups)
            ]
        records = [
            entry | {"layout": schema_ddl, "row_group": index, "bytes": size}
            for index, size in enumerate(sizes)
        ]
    except (OSError, pa.ArrowException) as error:
        records = [entry | {"failure": classify_read_error(error)}]
    yield pa.RecordBatch.from_pylist(records, to_arrow_schema(ROW_GROUPS_SCHEMA))


def _probe_row_group(
    entry: dict, open_object: ParquetOpener
) -> Iterator[pa.RecordBatch]:
    result = entry | {"rows": 0, "volume": 0}
    if entry["failure"] is None:
        try:
            with open_object() as parquet_file:
                source_names = {
                    target_name: name
                    for target_name, (name, _) in _resolve_stored_columns(
                        parquet_file
                    ).items()
                }
                for batch in _iter_row_group_batches(
                    parquet_file, entry, list(source_names.values())
                ):
                    # Validate the integer columns: the cast fails on fractional values.
                    int_columns = {
                        name: batch[source_names[name]].cast(pa.int64())
                        for name in source_names
                        if BAR_SCHEMA[name].dataType == LONG
                    }
                    result["rows"] += len(batch)
                    result["volume"] += pc.sum(
                        int_columns.get("tradedvolume", [0]), min_count=0
                    ).as_py()
        except (OSError, pa.ArrowException) as error:
            result["failure"] = classify_read_error(error)
    yield pa.RecordBatch.from_pylist([result], to_arrow_schema(ROW_GROUPS_SCHEMA))


def _read_row_group(
    schema: pa.Schema, entry: dict, open_object: ParquetOpener
) -> Iterator[pa.RecordBatch]:
    with open_object() as parquet_file:
        for batch in _iter_row_group_batches(parquet_file, entry, schema.names[:-1]):
            batch_with_id = batch.append_column(
                "file_id", pa.repeat(entry["file_id"], len(batch))
            )
            yield batch_with_id.select(schema.names).cast(schema)


def _iter_row_group_batches(
    parquet_file: pq.ParquetFile, entry: dict, column_names: list[str]
) -> Iterator[pa.RecordBatch]:
    return parquet_file.iter_batches(
        row_groups=[entry["row_group"]], columns=column_names, use_threads=False
    )


def _find_missing_columns(column_names: list[str]) -> list[str]:
    """Return the bar columns that appear in `column_names` under neither their canonical nor CSV header name."""
    lowercase_names = {name.lower() for name in column_names}
    return [
        name
        for name in BAR_SCHEMA.names
        if not lowercase_names & {name, CSV_COLUMN_NAMES[name].lower()}
    ]


def _resolve_stored_columns(parquet_file: pq.ParquetFile) -> dict[str, tuple[str, str]]:
    """Map each bar column to its source name and Spark type, omitting all-null columns without a supported type."""
    fields_by_name = {field.name.lower(): field for field in parquet_file.schema_arrow}
    if missing_columns := _find_missing_columns(list(fields_by_name)):
        raise pa.ArrowTypeError(f"There is no column {missing_columns[0]}")
    resolved_columns = {}
    for target in BAR_SCHEMA:
        field = (
            fields_by_name.get(target.name)
            or fields_by_name[CSV_COLUMN_NAMES[target.name].lower()]
        )
        default_types = STRING_TYPES if target.dataType == STRING else NUMERIC_TYPES
        supported_types = {"trade_date": DATE_TYPES, "trade_time": TIME_TYPES}.get(
            target.name, default_types
        )
        if field.type in supported_types:
            resolved_columns[target.name] = (field.name, supported_types[field.type])
        elif field.type not in (pa.null(), pa.float64()) or _has_values(
            parquet_file, field.name
        ):
            raise pa.ArrowTypeError(f"{target.name} is stored as {field.type}")
    return resolved_columns


def _has_values(parquet_file: pq.ParquetFile, name: str) -> bool:
    return any(
        batch[name].null_count < len(batch)
        for batch in parquet_file.iter_batches(columns=[name], use_threads=False)
    )


def classify_read_error(error: Exception) -> str:
    """Classify a read error as `MISSING` or `UNREADABLE`. Re-raise any other error so that Spark retries the task."""
    if isinstance(error, FileNotFoundError):
        return MISSING
    if isinstance(error, (pa.ArrowInvalid, pa.ArrowTypeError)):
        return UNREADABLE
    if (
        isinstance(error, OSError)
        and error.errno is None
        and CORRUPTION_ERROR_PATTERN.match(str(error))
    ):
        return UNREADABLE
    raise error
