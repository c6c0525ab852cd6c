"""Daily series collected into one row per security, for NumPy calculations on executors.

Each row holds one value per trading day, so its size is bounded by the calendar. Each Arrow batch holds many
securities, and calculations are vectorized across them.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, sort_array, struct, unix_date


def collect_histories(daily_df: DataFrame, value_col: Column | str) -> DataFrame:
    """Collect date-ordered `days` (since the Unix epoch) and `values` arrays per `isin`, skipping null values."""
    entries = daily_df.select(
        "isin", unix_date("trade_date").alias("day"), value_col
    ).toDF("isin", "day", "value")
    history = sort_array(collect_list(struct("day", "value")))
    histories = (
        entries.filter(col("value").isNotNull())
        .groupBy("isin")
        .agg(history.alias("history"))
    )
    return histories.select(
        "isin", col("history.day").alias("days"), col("history.value").alias("values")
    )


@dataclass(frozen=True)
class Histories:
    """A batch of per-security histories concatenated into flat arrays."""

    isins: pa.Array
    lengths: np.ndarray
    days: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch | pa.Table) -> "Histories":
        isins = batch["isin"]
        return cls(
            isins.combine_chunks() if isinstance(isins, pa.ChunkedArray) else isins,
            pc.list_value_length(batch["days"]).to_numpy(),
            pc.list_flatten(batch["days"]).to_numpy(),
            pc.list_flatten(batch["values"]).to_numpy(),
        )

    def __len__(self) -> int:
        return len(self.lengths)

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each security in the flat arrays."""
        return np.cumsum(self.lengths) - self.lengths

    @property
    def owners(self) -> np.ndarray:
        """The security index for each element of the flat arrays."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def steps(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For n = 0, 1, ..., yield the indices of securities with an n-th value and the offsets of those values."""
        start_offsets = self.starts
        for step in range(self.lengths.max(initial=0)):
            security_indices = np.flatnonzero(self.lengths > step)
            yield security_indices, start_offsets[security_indices] + step

    def on_calendar(self, calendar: np.ndarray, fill_value: float = 0.0) -> np.ndarray:
        """Return a securities-by-days matrix. `calendar` must be sorted and include every day in the batch."""
        matrix = np.full((len(self), len(calendar)), fill_value)
        matrix[self.owners, np.searchsorted(calendar, self.days)] = self.values
        return matrix
