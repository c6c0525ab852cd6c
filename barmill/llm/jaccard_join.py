"""Find near-duplicate documents and their clusters with an exact, grouped prefix-filter join on word shingles.

See Bouros, Ge and Mamoulis, "Spatio-textual similarity joins" (2012). With shingles globally ordered by ascending
frequency, two similar sets must share a token in their short prefixes. Documents with the same prefix and size form
a group, and all filters operate on groups. Only group pairs that pass are expanded to verify their members.

When only clusters are needed, pairs that are already connected can skip verification. Each group is first compared
with one leader per token, which connects most of a large near-duplicate cluster in one pass. The remaining
cross-cluster pairs are all checked in a few batches of increasing size, each of which prunes the later ones. When
the links themselves are needed, every candidate pair is verified using a tiled join. No token, group or cluster is
ever collected into a single task. Shingles are compared by 56-bit hashes.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    element_at,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from barmill.llm.arrays import (
    sizes_to_offsets,
    flag_run_starts,
    list_array,
    concat_ranges,
    struct_array,
)
from barmill.llm.columns import pack_rows, unpack_rows
from barmill.llm.sharing import broadcast_object, sum_partition_vectors
from barmill.llm.tiles import tiled_join
from barmill.llm.words import TokenizedTexts, mix64, slice_by_bytes, make_text_udf
from barmill.llm.workspace import Store, stored, workspace
from barmill.operators.components import connected_components
from barmill.operators.joins import (
    broadcast_if_small,
    prepare_for_skew_join,
    join_lookup,
)
from barmill.operators.ranking import first_per_group

# Shingles are counted in a sketch of 2 ** SKETCH_BITS buckets. Collisions weaken pruning but don't affect correctness.
SKETCH_BITS = 22
# Approximate number of groups probed per token in the first batch, and the growth factor for each later batch.
PORTION = 64


def near_duplicate_classes(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the minimum id in its cluster) for each input row.

    A document is represented as its set of `shingle_words`-word shingles after ASCII lowercasing; a shorter text is
    one shingle. Two documents are linked if their Jaccard similarity is at least `threshold`, in exact arithmetic.

    A text that is null or has no words has no shingles or links. Rows that share a `doc_id` are treated as one
    document with the links of all its texts. Rows with a null id are excluded from matching and get a null component.
    """
    with _open_join(docs, shingle_words, threshold) as join:
        return stored(join.classes())


@dataclass(frozen=True)
class SimilarSets:
    """Full result of the similarity join. Documents with identical shingle sets aren't expanded into pairs."""

    members: DataFrame
    """One row per input row: `doc_id`, `n_shingles` and `set_key`, which is null for rows excluded from matching."""
    links: DataFrame
    """One row per pair of distinct, similar sets: `set_a`, `set_b`, minimum ids `doc_a` <= `doc_b`, `similarity`."""

    def per_document(self) -> DataFrame:
        """Return the `near_duplicate_classes` columns and `n_links`, the count of other linked or duplicate rows."""
        linkable = self.members.filter(col("set_key").isNotNull())
        sets = stored(
            linkable.groupBy("set_key").agg(
                F.min("doc_id").alias("least"), F.count("*").alias("rows")
            )
        )
        symmetric_links = self.links.select("set_a", "set_b").union(
            self.links.select("set_b", "set_a")
        )
        neighbors = (
            symmetric_links.toDF("own", "set_key")
            .join(sets, "set_key")
            .select("own", "rows")
        )
        link_counts = (
            sets.select("set_key", col("rows") - 1)
            .union(neighbors)
            .toDF("set_key", "rows")
        )
        set_stats = sets.join(
            link_counts.groupBy("set_key").agg(F.sum("rows").alias("n_links")),
            "set_key",
        )
        rows = stored(
            join_lookup(self.members, set_stats, sets.count(), ["set_key"], "left")
        )

        roots = connected_components(
            rows.select("doc_id", "least").union(self.links.select("doc_a", "doc_b"))
        )
        labelled = _with_component(rows.fillna(0, "n_links"), "doc_id", roots)
        return labelled.select(
            "doc_id", "n_shingles", col("component").alias("component_id"), "n_links"
        )


def similar_sets(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> SimilarSets:
    """Find all links between distinct shingle sets, using the matching rules of `near_duplicate_classes`.

    Exact duplicates add no links, but n near duplicates of a text produce up to n * (n - 1) / 2. If only clusters
    are needed, use `near_duplicate_classes`. Rows with no words or a null id belong to no set, and a repeated row is
    treated like any other exact duplicate. Empty input produces empty tables.
    """
    with _open_join(docs, shingle_words, threshold) as join:
        set_key = when(_is_linkable(), col("set_key")).alias("set_key")
        members = join.signed.select("doc_id", col("size").alias("n_shingles"), set_key)
        return SimilarSets(stored(members), stored(join.links()))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the first row of each cluster unchanged, ordered by id and then text. All rows with a null id are kept.

    Only rows with a duplicated id are sorted by text.
    """
    clusters = near_duplicate_classes(docs, shingle_words, threshold)
    id_counts = (
        clusters.filter(col("doc_id").isNotNull())
        .groupBy("doc_id", "component_id")
        .count()
    )
    duplicates = stored(id_counts.filter("doc_id != component_id OR count > 1"))
    rows = pack_rows(docs, doc_id=col("doc_id").cast("long"))
    deduped = join_lookup(
        rows, duplicates.select("doc_id"), duplicates.count(), ["doc_id"], "left_anti"
    )
    repeated_ids = duplicates.filter("doc_id = component_id").select("doc_id")
    if n_repeated := repeated_ids.count():
        tied_rows = join_lookup(rows, repeated_ids, n_repeated, ["doc_id"], "left_semi")
        deduped = deduped.unionByName(
            first_per_group(tied_rows, ["doc_id"], [asc_nulls_last("row.text")])
        )
    return unpack_rows(deduped)


@contextmanager
def _open_join(
    docs: DataFrame, shingle_words: int, threshold: float
) -> Iterator["_Join"]:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    texts = docs.select(col("doc_id").cast("long"), "text")
    with workspace(docs.sparkSession, "jaccard") as store:
        yield _Join(
            texts, shingle_words, Fraction(threshold).limit_denominator(10_000), store
        )


class _Join:
    """State for a single run of the similarity join.

    Each distinct set is represented in its group by its minimum id, the `variant`. A group's minimum id is its `head`.
    """

    def __init__(self, texts: DataFrame, width: int, threshold: Fraction, store: Store):
        self.texts = texts
        self.threshold = threshold
        self.store = store
        counts = sum_partition_vectors(
            texts.select("text"), partial(_count_shingles, width), 1 << SKETCH_BITS
        )
        log_frequencies = np.minimum(
            6 * np.log2(1 + counts - counts.min()) - 128, 127
        ).astype(np.int8)
        build_sets = partial(
            _build_token_sets,
            width,
            broadcast_object(texts.sparkSession, log_frequencies),
        )
        self.tokens = make_text_udf(
            lambda texts: list_array(*build_sets(texts)), "array<long>"
        )
        schema = "size long, set_key binary, group_key binary, prefix array<long>"
        self.signature = make_text_udf(
            lambda texts: _compute_signatures(*build_sets(texts), threshold), schema
        )

        self.signed = store(
            texts.select("doc_id", self.signature("text").alias("of")).select(
                "doc_id", "of.*"
            )
        )
        self.linkable = self.signed.filter(_is_linkable())
        groups = first_per_group(
            self.linkable.drop("set_key"), ["group_key"], ["doc_id"]
        )
        self.groups = store(groups.withColumnRenamed("doc_id", "head"))
        variants = prepare_for_skew_join(
            self.linkable.groupBy("group_key", "set_key").agg(
                F.min("doc_id").alias("variant")
            )
        )
        self.members = store(
            variants.join(self.groups, "group_key").select("set_key", "variant", "head")
        )
        self.postings = self._shared_postings(self.groups, self.members)

    def classes(self) -> DataFrame:
        seed_pairs = self.store(
            _canonicalize_pairs(
                self._to_leaders().union(self.members.select("variant", "head"))
            )
        )
        exact_matches = self.linkable.join(self.members, "set_key").select(
            "doc_id", "variant"
        )
        roots = self._join_classes(
            connected_components(exact_matches.union(self._verify(seed_pairs))),
            seed_pairs,
        )
        labelled = _with_component(self.signed, "doc_id", roots)
        return labelled.select(
            "doc_id",
            col("size").alias("n_shingles"),
            col("component").alias("component_id"),
        )

    def links(self) -> DataFrame:
        left, right = (
            self.postings.select("token", col("group").alias(side))
            for side in ("one", "other")
        )
        candidates = (
            tiled_join(left, right, "token")
            .filter("one.head < other.head")
            .filter(_passes_candidate_filters("one", "other"))
        )
        inter_group = self._filter_groups(
            _canonicalize_pairs(candidates.select("one.head", "other.head"))
        )
        intra_group = (
            self.members.groupBy("head")
            .count()
            .filter("count > 1")
            .select("head", "head")
        )
        pairs = self.store(inter_group.union(intra_group))
        for side in "ab":
            members = self.members.select("head", "set_key", "variant").toDF(
                side, f"set_{side}", f"doc_{side}"
            )
            pairs = tiled_join(pairs, members, side)
            pairs = self.store(
                pairs if side == "a" else pairs.filter("a != b OR set_a < set_b")
            )

        sets = self._sets(
            self.store(
                pairs.select(
                    explode(array("doc_a", "doc_b")).alias("doc_id")
                ).distinct()
            )
        )
        for side in "ab":
            pairs = pairs.join(
                sets.toDF(f"set_{side}", f"tokens_{side}"), f"set_{side}"
            )
        overlap = F.size(array_intersect("tokens_a", "tokens_b"))
        size_sum = F.size("tokens_a") + F.size("tokens_b")
        endpoints = [
            struct(col(f"doc_{side}").alias("doc"), col(f"set_{side}").alias("set"))
            for side in "ab"
        ]
        first = least(*endpoints)
        second = greatest(*endpoints)
        matches = pairs.filter(self._suffices(overlap, size_sum))
        links = matches.select(
            first["set"],
            second["set"],
            first["doc"],
            second["doc"],
            overlap / (size_sum - overlap),
        )
        return links.toDF("set_a", "set_b", "doc_a", "doc_b", "similarity")

    def _sets(self, ids: DataFrame) -> DataFrame:
        """Return the `set_key` and `tokens` of each distinct shingle set for the given ids."""
        sets = self._texts_of(ids).select(
            self.signature("text")["set_key"], self.tokens("text")
        )
        return self.store(sets.toDF("set_key", "tokens").dropDuplicates(["set_key"]))

    def _texts_of(self, ids: DataFrame) -> DataFrame:
        return self.texts.join(
            broadcast_if_small(ids), "doc_id", "left_semi"
        ).distinct()

    def _shared_postings(self, groups: DataFrame, members: DataFrame) -> DataFrame:
        """Build an inverted index of the prefix tokens shared by multiple sets, with a `leader` group per token.

        `reach` is the maximum size of a matching set if this token is the first in common. The leader has the largest
        `reach - size`, so in a cluster of near duplicates it is the group with the fewest unique shingles.
        """
        size = col("size")
        numerator = self.threshold.numerator
        scaled_suffix_size = (size - col("position")) * (
            numerator + self.threshold.denominator
        )
        max_size = call_function("div", scaled_suffix_size, lit(numerator)) - size
        postings = groups.select(
            "head", "size", posexplode("prefix").alias("position", "token")
        )
        multi_member_groups = groups.join(
            broadcast_if_small(members.filter("variant != head")), "head", "left_semi"
        )
        occurrences = postings.select("token").union(
            multi_member_groups.select(explode("prefix"))
        )
        shared = self.store(
            occurrences.groupBy("token").count().filter("count > 1").select("token")
        )
        postings = postings.join(shared, "token", "left_semi").select(
            "token", "head", "size", max_size.alias("reach")
        )
        postings = self.store(postings)

        token_stats = postings.groupBy("token").agg(
            F.min(struct(size - col("reach"), "head", "size", "reach")).alias("leader"),
            struct(F.min("size").alias("size"), F.max("reach").alias("reach")).alias(
                "best_case"
            ),
        )
        postings = postings.select(
            "token", struct("head", "size", "reach").alias("group")
        )
        candidates = postings.join(prepare_for_skew_join(token_stats), "token").filter(
            _passes_candidate_filters("group", "best_case")
        )
        return self.store(candidates.drop("best_case"))

    def _to_leaders(self) -> DataFrame:
        pairs = self.postings.filter(
            _passes_candidate_filters("group", "leader")
        ).select("group.head", "leader.head")
        return self._filter_groups(_canonicalize_pairs(pairs))

    def _join_classes(self, roots: DataFrame, checked_pairs: DataFrame) -> DataFrame:
        """Merge clusters by checking cross-cluster pairs that share a token until none remain."""
        group_components = (
            _with_component(self.members, "variant", roots)
            .select("head", "component")
            .distinct()
        )
        postings = self.postings.select("token", "group.*").join(
            group_components, "head"
        )
        for batch_size in (PORTION**power for power in count(1)):
            postings = self.store(_choose_probes(self.store(postings), batch_size))
            posting = struct("head", "size", "reach", "component")
            probes = postings.filter("is_probe").select("token", posting.alias("one"))
            candidates = probes.join(
                postings.select("token", posting.alias("other")), "token"
            )
            candidates = candidates.filter(
                (col("one.component") != col("other.component"))
                & _passes_candidate_filters("one", "other")
            )
            pairs = candidates.select(
                "one.head", "other.head", "one.component", "other.component"
            )
            pairs = self._filter_groups(
                pairs.toDF("a", "b", "class_a", "class_b").distinct()
            )

            labelled = _with_component(self.members, "variant", roots).select(
                "head", "component", "variant"
            )
            for side in "ab":
                pairs = pairs.join(
                    labelled.toDF(side, f"class_{side}", f"variant_{side}"),
                    [side, f"class_{side}"],
                )
            pairs = self.store(
                _canonicalize_pairs(pairs.select("variant_a", "variant_b")).join(
                    checked_pairs, ["a", "b"], "left_anti"
                )
            )
            if not (links := self._verify(pairs)).isEmpty():
                roots = connected_components(roots.union(links))
            postings = postings.filter(~col("is_probe"))
            if postings.filter("is_outsider").isEmpty():
                return roots
            postings = postings.select(
                "token", "head", "size", "reach", col("component").alias("earlier")
            )
            postings = (
                _with_component(postings, "earlier", roots).drop("earlier").distinct()
            )

    def _filter_groups(self, pairs: DataFrame) -> DataFrame:
        """Keep the head pairs (`a`, `b`) whose overlap upper bound, from their full prefixes, meets the threshold."""
        joined = pairs
        for side in "ab":
            prefixes = self.groups.select("head", "size", "prefix").toDF(
                side, f"size_{side}", f"prefix_{side}"
            )
            joined = joined.join(prefixes, side)
        joined = joined.withColumn(
            "known", least(element_at("prefix_a", -1), element_at("prefix_b", -1))
        )
        suffix_sizes = [
            col(f"size_{side}")
            - F.size(F.filter(f"prefix_{side}", lambda token: token <= col("known")))
            for side in "ab"
        ]
        max_overlap = F.size(array_intersect("prefix_a", "prefix_b")) + least(
            *suffix_sizes
        )
        return joined.filter(
            self._suffices(max_overlap, col("size_a") + col("size_b"))
        ).select(*pairs.columns)

    def _verify(self, pairs: DataFrame) -> DataFrame:
        """Return the id pairs (`a`, `b`) that meet the threshold. Only the candidates' sets are materialized."""
        if pairs.isEmpty():
            return pairs
        with workspace(pairs.sparkSession, "sets") as store:
            candidate_ids = store(
                pairs.select(explode(array("a", "b")).alias("doc_id")).distinct()
            )
            sets = store(
                self._texts_of(candidate_ids).select(
                    "doc_id", self.tokens("text").alias("tokens")
                )
            )
            joined = pairs.join(sets.toDF("a", "set_a"), "a").join(
                sets.toDF("b", "set_b"), "b"
            )
            overlap = F.size(array_intersect("set_a", "set_b"))
            size_sum = F.size("set_a") + F.size("set_b")
            return self.store(
                joined.filter(
                    self._suffices(overlap, size_sum) & (size_sum > 0)
                ).select("a", "b")
            )

    def _suffices(self, overlap: Column, size_sum: Column) -> Column:
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            overlap.cast("long") * (numerator + denominator)
            >= size_sum.cast("long") * numerator
        )


def _is_linkable() -> Column:
    return (col("size") > 0) & col("doc_id").isNotNull()


def _passes_candidate_filters(one: str, other: str) -> Column:
    """Return a predicate that combines the size filter and the positional filter."""
    return (col(one)["size"] <= col(other)["reach"]) & (
        col(other)["size"] <= col(one)["reach"]
    )


def _canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    """Order each id pair so that `a` < `b`, dropping self-pairs and duplicates."""
    ordered = pairs.toDF("a", "b").select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return ordered.filter("a < b").distinct()


def _with_component(rows: DataFrame, node: str, roots: DataFrame) -> DataFrame:
    return rows.join(roots.toDF(node, "component"), node, "left").withColumn(
        "component", coalesce("component", node)
    )


def _choose_probes(postings: DataFrame, batch_size: int) -> DataFrame:
    """Keep tokens that span multiple clusters, and sample the probes to compare with each token's other postings.

    Every cross-cluster pair has a posting outside the token's largest cluster, so only those postings are sampled.
    """
    cluster_sizes = postings.groupBy("token", "component").count()
    token_stats = cluster_sizes.groupBy("token").agg(
        F.max(struct("count", "component"))["component"].alias("largest"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
    )
    is_outsider = col("component") != col("largest")
    uniform_hash = shiftrightunsigned(xxhash64("head", "component"), 11) / 2**53
    cross_cluster = postings.join(
        prepare_for_skew_join(token_stats.filter("outsiders > 0")), "token"
    )
    is_probe = is_outsider & (uniform_hash * col("outsiders") < batch_size)
    return cross_cluster.select(
        *postings.columns, is_outsider.alias("is_outsider"), is_probe.alias("is_probe")
    )


def _hash_shingles(width: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles, including duplicates, and the per-text offsets into them."""
    words = TokenizedTexts(pc.ascii_lower(texts))
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    starts = concat_ranges(words.bounds[:-1], counts)
    ends = starts + np.repeat(np.minimum(words.counts, width), counts)
    return mix64(words.hash_words(starts, ends)), sizes_to_offsets(counts)


def _sketch_buckets(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (1 << SKETCH_BITS) - 1


def _count_shingles(width: int, batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    counts = np.zeros(1 << SKETCH_BITS, np.uint32)
    for batch in batches:
        for rows in slice_by_bytes(batch["text"]):
            np.add.at(
                counts,
                _sketch_buckets(_hash_shingles(width, batch["text"][rows])[0]),
                np.uint32(1),
            )
    return counts


def _build_token_sets(
    width: int, commonness: Broadcast, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct tokens, with offsets. A token is a frequency byte followed by a hash."""
    hashes, offsets = _hash_shingles(width, texts)
    tokens = commonness.value.take(_sketch_buckets(hashes)).astype(np.int64) << 56 | (
        hashes >> 8
    ).view(np.int64)
    for start, end in pairwise(offsets.tolist()):
        tokens[start:end].sort()
    is_first = flag_run_starts(tokens)
    is_first[offsets[offsets < len(tokens)]] = True
    return tokens[is_first], sizes_to_offsets(is_first)[offsets]


def _compute_signatures(
    tokens: np.ndarray, offsets: np.ndarray, threshold: Fraction
) -> pa.StructArray:
    sizes = np.diff(offsets)
    prefix_sizes = np.minimum(
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
        + 1,
        sizes,
    )

    def hash_prefixes(lengths: np.ndarray) -> pa.Array:
        spans = zip(offsets.tolist(), lengths.tolist(), sizes.tolist())
        return pa.array(
            [
                xxhash.xxh3_128_digest(tokens[pos : pos + n], size)
                for pos, n, size in spans
            ],
            pa.binary(),
        )

    prefixes = list_array(
        tokens[concat_ranges(offsets[:-1], prefix_sizes)],
        sizes_to_offsets(prefix_sizes),
    )
    return struct_array(
        size=sizes,
        set_key=hash_prefixes(sizes),
        group_key=hash_prefixes(prefix_sizes),
        prefix=prefixes,
    )
