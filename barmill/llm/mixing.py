"""Mix sources to target weights with the DataFrame API, without sorting the corpus.

Each source's target is met with full passes over it, plus one extra copy of the documents whose hashes fall below a
threshold. The threshold is found with size histograms over the leading hash bits, refining only the bucket that
contains it. Hashes are independent of the budget, so mixes for different budgets are nested: a smaller budget never
samples a document more often than a larger one.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from barmill.llm.columns import pack_rows, unpack_rows
from barmill.llm.words import count_words
from barmill.llm.workspace import Store, stored, workspace
from barmill.operators.joins import broadcast_if_small, join_lookup
from barmill.operators.ranking import with_running_totals

HASH_BITS = 60
BITS_PER_PASS = 12

# Adds a `weight` column to a DataFrame with one row per `source`.
WeightFunction = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a function that assigns weights by source name, using `default` for unlisted sources."""
    weight = when(lit(False), 0.0)
    for name, value in weights.items():
        weight = weight.when(col("source").eqNullSafe(name), float(value))
    return lambda sources: sources.withColumn(
        "weight", weight.otherwise(float(default))
    )


def cycled_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that assigns weights round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        order = [col("source").asc_nulls_last()]
        ranked = with_running_totals(
            sources.withColumn("all", lit(0)), ["all"], order, place=lit(1)
        )
        index = ((col("running_place") - 1) % len(weights)).cast("int")
        return ranked.select(
            *sources.columns,
            lit([float(weight) for weight in weights])[index].alias("weight"),
        )

    return assign_weights


@dataclass(frozen=True)
class MixPlan:
    """Result of `plan_mix`: the `documents` with their sizes, and the hash `thresholds` per source and budget."""

    documents: DataFrame
    thresholds: DataFrame
    budgets: tuple[float, ...]
    seed: int

    def report(self, budget: float) -> DataFrame:
        """Return each document's `doc_id`, `size`, `source_size`, source `target`, `taken`, `copies` and `source`."""
        sampled_size = (col("size") * col("copies")).alias("taken")
        planned = self._with_copies(self.documents, budget)
        return planned.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_size,
            "copies",
            "origin.source",
        )

    def apply(self, docs: DataFrame, budget: float) -> DataFrame:
        """Build the mix by emitting each row of the planned documents, unchanged, once per sampled copy."""
        planned = self._with_copies(pack_rows(docs, **_key_columns(self.seed)), budget)
        return unpack_rows(
            planned.withColumn(
                "copy", explode(array_repeat(lit(0), col("copies").cast("int")))
            )
        )

    def _with_copies(self, rows: DataFrame, budget: float) -> DataFrame:
        if budget not in self.budgets:
            raise ValueError(f"The plan has the budgets {self.budgets}, not {budget}")
        thresholds = self.thresholds.filter(col("budget") == budget)
        joined = join_lookup(rows, thresholds, thresholds.count(), ["origin"], "inner")
        return joined.withColumn(
            "copies", col("passes") + (col("hash") < col("threshold")).cast("long")
        )


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budgets: Sequence[float],
    max_copies: int = 1,
    size: Column | None = None,
    seed: int = 0,
) -> MixPlan:
    """Plan mixes of documents by their `source` column. Each budget is a multiple of the total corpus size.

    `size` defaults to the word count; a null text or size counts as 0. Each budget is allocated to sources by weight.
    A target is capped at `max_copies` times its source's size, and the excess is redistributed to the other sources
    by weight. A source's sampled size differs from its target by at most half a document.

    Null is treated as a regular source. A source with no words or no positive weight contributes nothing. Rows that
    share a `doc_id`, including null, each count at their full size but are sampled together.
    """
    size = coalesce(
        (count_words(col("text")) if size is None else size).cast("long"), lit(0)
    )
    keys = [key.alias(name) for name, key in _key_columns(seed).items()]
    documents = stored(docs.select("doc_id", size.alias("size"), *keys))
    budgets = tuple(sorted({float(budget) for budget in budgets}))
    with workspace(docs.sparkSession, "mixing") as store:
        sources = store(
            documents.groupBy("origin.source").agg(F.sum("size").alias("source_size"))
        )
        targets = store(_compute_targets(weight_fn(sources), budgets, max_copies))
        return MixPlan(
            documents,
            stored(_find_hash_thresholds(documents, targets, store)),
            budgets,
            seed,
        )


def _key_columns(seed: int) -> dict[str, Column]:
    """Return the join key and sampling hash. The source is wrapped in a struct to make the join null-safe."""
    doc_hash = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 64 - HASH_BITS)
    return {"origin": struct(col("source").alias("source")), "hash": doc_hash}


def _compute_targets(
    sources: DataFrame, budgets: Sequence[float], max_copies: int
) -> DataFrame:
    """Compute each source's `target` per budget, split into full `passes` and the remaining size, `wanted`.

    Sources reach their cap in order of size / weight. Assuming that all sources before a given one are capped yields
    an estimated target per unit of weight for the rest. Every estimate is a lower bound, and the maximum is exact.
    """
    size = col("source_size")
    weight = col("weight")
    sources = sources.withColumns({"weight": greatest(weight, lit(0.0)), "all": lit(0)})
    reverse_cap_order = [try_divide(size, weight).desc_nulls_first(), "source"]
    capacity = when(weight > 0, max_copies * size).otherwise(0)
    totals = with_running_totals(
        sources, ["all"], reverse_cap_order, size=size, room=capacity, weight=weight
    )
    totals = totals.withColumn("budget", explode(lit(list(budgets))))

    unallocated = col("budget") * col("total_size") - (
        col("total_room") - col("running_room")
    )
    estimate = struct(
        try_divide(unallocated, "running_weight"),
        unallocated.alias("to_share"),
        "running_weight",
    )
    max_estimates = broadcast(
        totals.groupBy("budget").agg(F.max(estimate).alias("best"))
    )
    target = least(
        try_divide(col("best.to_share") * weight, "best.running_weight"),
        capacity.cast("double"),
    )
    passes = coalesce(floor(try_divide(target, size)), lit(0))
    return totals.join(max_estimates, "budget").select(
        struct("source").alias("origin"),
        "budget",
        "source_size",
        target.alias("target"),
        passes.alias("passes"),
        (target - passes * size).alias("wanted"),
    )


def _find_hash_thresholds(
    documents: DataFrame, targets: DataFrame, store: Store
) -> DataFrame:
    """For each target, find the hash `threshold` below which the total document size is closest to `wanted`."""
    plan_cols = ["origin", "budget", "source_size", "target", "passes"]
    remainder = col("wanted")
    resolved = [
        targets.filter(remainder <= 0).select(
            *plan_cols, lit(0).cast("long").alias("threshold")
        )
    ]
    pending = targets.filter(remainder > 0).withColumn("prefix", lit(0).cast("long"))
    for low_bits in range(HASH_BITS - BITS_PER_PASS, -1, -BITS_PER_PASS):
        if pending.isEmpty():
            break
        candidates = documents.withColumn(
            "prefix", shiftright("hash", low_bits + BITS_PER_PASS)
        )
        if low_bits + BITS_PER_PASS < HASH_BITS:
            candidates = candidates.join(
                broadcast_if_small(pending), ["origin", "prefix"], "left_semi"
            )
        histogram = candidates.groupBy(
            "origin", "prefix", shiftright("hash", low_bits).alias("bucket")
        ).agg(
            F.sum("size").alias("size"),
            (F.min("hash") < F.max("hash")).alias("divisible"),
        )
        preceding_size = F.sum("size").over(
            Window.partitionBy("origin", "prefix").orderBy("bucket")
        ) - col("size")
        buckets = histogram.withColumn("before", preceding_size).join(
            pending, ["origin", "prefix"]
        )
        bucket_remainders = buckets.withColumn("wanted", remainder - col("before"))
        boundaries = store(
            bucket_remainders.filter((remainder > 0) & (remainder <= col("size")))
        )

        threshold = shiftleft(
            col("bucket") + (2 * remainder >= col("size")).cast("long"), low_bits
        )
        resolved.append(
            boundaries.filter(~col("divisible")).select(
                *plan_cols, threshold.alias("threshold")
            )
        )
        pending = boundaries.filter("divisible").select(
            *plan_cols, "wanted", col("bucket").alias("prefix")
        )
    return reduce(DataFrame.unionByName, resolved)
