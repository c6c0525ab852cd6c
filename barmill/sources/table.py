"""A table backed by a Parquet directory, with an explicit schema and partitioning."""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from barmill import storage
from barmill.frames import collect_distinct_periods, empty_frame, null_safe_isin
from barmill.schema import INT, columns
from barmill.sources.splits import SPLIT_BYTES, small_splits

# The directory name Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Output is a third smaller than with the default codec, mostly due to the hex keys, and this level is just as fast.
COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}
# Match the row group size to the split size, since readers can't split a row group.
ROW_GROUP_OPTIONS = {"parquet.block.size": SPLIT_BYTES}
SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
STATIC, DYNAMIC = ({"partitionOverwriteMode": mode} for mode in ("static", "dynamic"))


@dataclass(frozen=True)
class Table:
    """A Parquet table at any Hadoop path. Concurrent writers are not supported.

    Writes first rebalance rows by partition, which avoids small files and spreads a skewed partition
    across tasks. Pass `rebalance=False` to skip that shuffle when the input already matches the table's layout.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()

    def exists(self) -> bool:
        return storage.exists(self.spark, self.path) or self._has_draft()

    def read(self) -> DataFrame:
        """Read all rows. Fails if the table does not exist."""
        if not self._has_draft():
            return self._read(self.path)
        draft_df = self._read(self._draft)
        if not self.partition_by:
            return draft_df
        is_draft_partition = null_safe_isin(
            self.partition_by[0],
            collect_distinct_periods(draft_df, self.partition_by[0]),
        )
        return draft_df.union(
            self._read(self.path).filter(~is_draft_partition.eqNullSafe(True))
        )

    def read_or_empty(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table does not exist."""
        return self.read() if self.exists() else empty_frame(self.spark, self.schema)

    def read_partitions(self, values: Collection) -> DataFrame:
        """Read rows whose leading partition column is in `values`, without listing files in other partitions."""
        partition_dirs = self._folders()
        if not partition_dirs or self._has_draft():
            # The table is missing, empty, being overwritten, or was supplied as unpartitioned files.
            return self.read_or_empty().filter(
                null_safe_isin(self.partition_by[0], values)
            )
        selected_dirs = [
            partition_dirs[name]
            for name in sorted(
                set(map(_format_partition_value, values)) & partition_dirs.keys()
            )
        ]
        if not selected_dirs:
            return empty_frame(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*selected_dirs)
            .to(self.schema)
        )

    def partition_names(self) -> list[str]:
        """Return the leading partition values as written in directory names. Empty for unpartitioned files."""
        return sorted(self._folders())

    def versions(self, values: Collection | None = None) -> dict[str, str]:
        """Map each non-empty partition in `values` (default: all) to a data file path that changes on overwrite."""
        partition_dirs = self._folders()
        names = (
            partition_dirs.keys()
            if values is None
            else partition_dirs.keys() & set(map(_format_partition_value, values))
        )
        return {
            name: file
            for name in names
            if (file := storage.find_any_data_file(self.spark, partition_dirs[name]))
        }

    def append(self, df: DataFrame, *, rebalance: bool = True) -> None:
        """Append rows, creating the table if it does not exist."""
        df = self._settle_before(df)
        self._save(self._writer(df, rebalance), self.path, "append")

    def replace(self, df: DataFrame, *, rebalance: bool = True) -> None:
        """Overwrite the whole table with `df`. Existing rows are retained until the new ones are written."""
        if self.partition_by:
            self._overwrite(df, rebalance, None)
        else:
            self.replace_through_draft(df.hint("rebalance") if rebalance else df)

    def replace_partitions(
        self,
        df: DataFrame,
        target_partitions: Collection = (),
        *,
        rebalance: bool = True,
    ) -> None:
        """Overwrite the partitions present in `df`, and truncate any `target_partitions` that receive no rows.

        Other partitions are unchanged, and the write is idempotent. `df` may be derived from
        the table itself.
        """
        self._overwrite(df, rebalance, target_partitions)

    def replace_through_draft(
        self,
        df: DataFrame,
        arrange: Callable[[DataFrame], DataFrame] | None = None,
        rows_per_file: int = 0,
    ) -> None:
        """Perform a crash-safe overwrite of the partitions in `df`, or of the whole table if unpartitioned.

        Rows are first staged in a draft directory next to the table. Once complete, the draft is visible to readers,
        and the next write applies it if this one is interrupted. This writes the data twice, so use it for rows that
        can't be recomputed. `arrange` and `rows_per_file` control the final file layout.
        """
        df = self._settle_before(df)
        self._save(
            self._writer(df, False).options(**{SUCCESS_MARKER_KEY: True}, **STATIC),
            self._draft,
            "overwrite",
        )
        self.settle(arrange, rows_per_file)

    def settle(
        self,
        arrange: Callable[[DataFrame], DataFrame] | None = None,
        rows_per_file: int = 0,
    ) -> None:
        """Apply the pending draft to the table, if a complete one exists."""
        if self._has_draft():
            draft_df = self._read(self._draft)
            writer = self._writer(arrange(draft_df) if arrange else draft_df, False)
            self._save(
                writer.options(maxRecordsPerFile=rows_per_file, **DYNAMIC),
                self.path,
                "overwrite",
            )
            storage.rename(
                self.spark, f"{self._draft}/_SUCCESS", f"{self._draft}/_APPLIED"
            )
            self._write_nothing(self._draft)

    def clear(self) -> None:
        """Truncate the table."""
        self.settle()
        self._write_nothing(self.path)

    def empty_partitions(self, values: Collection) -> None:
        """Truncate the partitions with the given values."""
        self.settle()
        self._empty(self.versions(values))

    @property
    def _draft(self) -> str:
        return f"{self.path}.draft"

    def _has_draft(self) -> bool:
        return storage.exists(self.spark, f"{self._draft}/_SUCCESS")

    def _settle_before(self, df: DataFrame) -> DataFrame:
        """Finish any interrupted overwrite, materializing `df` first since it may read the files being replaced."""
        if self._has_draft():
            df = storage.materialize(df)
            self.settle()
        return df

    def _read(self, path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(path).to(self.schema)

    def _folders(self) -> dict[str, str]:
        paths = storage.glob_paths(self.spark, f"{self.path}/{self.partition_by[0]}=*")
        return {path.rpartition("=")[2]: path for path in paths}

    def _writer(self, df: DataFrame, rebalance: bool) -> DataFrameWriter:
        df = df.to(self.schema)
        if rebalance:
            df = df.hint("rebalance", *self.partition_by)
        return df.write.options(**COMPRESSION_OPTIONS, **ROW_GROUP_OPTIONS).partitionBy(
            *self.partition_by
        )

    def _save(self, writer: DataFrameWriter, path: str, mode: str) -> None:
        with small_splits(self.spark):
            writer.mode(mode).parquet(path)

    def _overwrite(
        self, df: DataFrame, rebalance: bool, target_partitions: Collection | None
    ) -> None:
        df = self._settle_before(df)
        previous_versions = (
            self.versions(target_partitions)
            if target_partitions or target_partitions is None
            else {}
        )
        self._save(
            self._writer(df, rebalance).options(**DYNAMIC), self.path, "overwrite"
        )
        # Dynamic overwrite skips partitions that receive no rows, so truncate those whose old file still exists.
        self._empty(
            [
                name
                for name, file in previous_versions.items()
                if storage.exists(self.spark, file)
            ]
        )

    def _empty(self, names: Collection[str]) -> None:
        for name in names:
            self._write_nothing(f"{self.path}/{self.partition_by[0]}={name}")

    def _write_nothing(self, folder: str) -> None:
        # A partitioned write of an empty DataFrame creates no data files.
        empty_writer = empty_frame(
            self.spark, columns(part=INT, value=INT)
        ).write.partitionBy("part")
        empty_writer.options(**{SUCCESS_MARKER_KEY: False}, **STATIC).mode(
            "overwrite"
        ).parquet(folder)


def _format_partition_value(value: object) -> str:
    """Format a date, month, number, boolean or lowercase string as Spark does in a partition directory name."""
    return NULL_PARTITION if value is None else str(value).lower()


def get_table(
    spark: SparkSession, root: str, name: str, schema: StructType, *partition_by: str
) -> Table:
    """Return the table stored at `<root>/<name>.parquet`."""
    return Table(spark, f"{root.rstrip('/')}/{name}.parquet", schema, partition_by)
