"""Remove every long word sequence that occurs more than once in a corpus, using one FM-index per shard.

Querying every shard with every document would be quadratic, so the corpus is sharded by content instead:

1. Every window of words has an anchor (minimizer): the minimum hash of its half-length n-grams. Equal windows have
   equal anchors. Consecutive windows with the same anchor form a passage, so a document's passages overlap.
2. A passage with a unique anchor can't have duplicates. The rest are deduplicated and partitioned by anchor.
   Passages with a hot anchor are split into single windows and partitioned by text to avoid skew.
3. Each shard indexes its passages and queries the index with them. The matching statistics give the duplicate
   spans that are at least one window long.
4. The spans are joined back to all occurrences of their passage and removed from the documents.

Words are compared byte for byte, without normalization. Passages that share an anchor are identified by a 64-bit hash.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from barmill.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    flag_run_starts,
    list_array,
    merge_spans,
    concat_ranges,
    struct_array,
    segment_sums,
)
from barmill.llm.columns import pack_rows, unpack_rows
from barmill.llm.fm_index import SEPARATOR, FmIndex
from barmill.llm.words import WHITESPACE_PATTERN, TokenizedTexts, mix64, make_text_udf
from barmill.llm.workspace import Store, stored, workspace
from barmill.operators.joins import prepare_for_skew_join

# A task indexes about this many bytes of passages at a time, regardless of its partition size.
SHARD_BYTES = 2 << 20
# An anchor with more distinct passages than this is repartitioned by window to avoid skew.
HOT_ANCHOR_THRESHOLD = 4096


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = 50,
    shard_bytes: int = SHARD_BYTES,
    crowd: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove from each `text` every sequence of `window` words that also occurs at another position in the corpus.

    All occurrences are removed, including the first and those within a single document. Duplicates are detected
    on the original input. A removed word's trailing whitespace is removed too. Adds `n_words`, `n_removed` and
    `removed`, the zero-based word spans `[first, last)`.

    No rows are dropped. Null texts and texts shorter than the window are unchanged. Each row is a separate
    document regardless of its id, even a null one, so identical rows count as duplicates of each other.
    """
    if window < 1:
        raise ValueError("window must be positive")
    df = pack_rows(docs, doc=struct("doc_id", xxhash64("text").alias("text_hash")))
    texts = df.select("doc", "row.text")
    with workspace(docs.sparkSession, "substrings") as store:
        occurrences = _find_candidate_passages(texts, window, store)
        passages = _with_texts(_deduplicate_passages(occurrences, crowd, store), texts)
        matches = _match_passages(store(passages), window, shard_bytes, store)
        span = struct(
            *[(col("word") + col(bound)).alias(bound) for bound in ("first", "last")]
        )
        duplicates = occurrences.join(matches, ["anchor", "content"]).groupBy("doc")
        duplicates = stored(
            duplicates.agg(sort_array(collect_set(span)).alias("spans"))
        )

    schema = "text string, n_words long, n_removed long, removed array<struct<first long, last long>>"
    result_col = make_text_udf(_remove_spans, schema)("row.text", "spans")
    deduplicated = (
        df.join(duplicates, "doc", "left")
        .select("row", result_col.alias("cut"))
        .select("row", "cut.*")
    )
    deduplicated = deduplicated.withColumn(
        "text", when(col("row.text").isNotNull(), col("text"))
    )
    return unpack_rows(deduplicated, "text", "n_words", "n_removed", "removed")


def _find_candidate_passages(
    texts: DataFrame, window: int, store_result: Store
) -> DataFrame:
    """Return the location of each passage whose anchor occurs more than once."""
    schema = (
        "array<struct<anchor long, content long, word long, byte long, n_bytes long>>"
    )
    passages_udf = make_text_udf(partial(_extract_passages, window), schema)
    with workspace(texts.sparkSession, "anchors") as store:
        occurrences = store(texts.select("doc", inline(passages_udf("text"))))
        shared_anchors = store(
            occurrences.groupBy("anchor").count().filter("count > 1").select("anchor")
        )
        return store_result(occurrences.join(shared_anchors, "anchor", "left_semi"))


def _deduplicate_passages(
    occurrences: DataFrame, crowd: int, store: Store
) -> DataFrame:
    """Return one location (`place`) per distinct passage, flagging duplicates (`copied`) and hot anchors (`crowded`)."""
    location = F.min(struct("doc", "byte", "n_bytes")).alias("place")
    distinct = store(
        occurrences.groupBy("anchor", "content").agg(
            location, (count("*") > 1).alias("copied")
        )
    )
    hot_anchors = distinct.groupBy("anchor").count().filter(col("count") > crowd)
    return distinct.join(
        prepare_for_skew_join(hot_anchors), "anchor", "left"
    ).withColumn("crowded", col("count").isNotNull())


def _with_texts(passages: DataFrame, texts: DataFrame) -> DataFrame:
    passage_struct = struct(
        "anchor", "content", "copied", "crowded", "place.byte", "place.n_bytes"
    )
    passages_by_doc = passages.groupBy("place.doc").agg(
        collect_list(passage_struct).alias("wanted")
    )
    sources = texts.select("doc", col("text").cast("binary")).dropDuplicates(["doc"])

    def with_text(passage: Column) -> Column:
        text = substr("text", passage["byte"] + 1, passage["n_bytes"]).cast("string")
        return passage.withField("text", text).dropFields("byte", "n_bytes")

    return sources.join(passages_by_doc, "doc").select(
        inline(transform("wanted", with_text))
    )


def _match_passages(
    passages: DataFrame, window: int, shard_bytes: int, store: Store
) -> DataFrame:
    """Return the duplicate word spans `[first, last)` in each distinct passage."""
    matches = store(
        _search_shards(passages.filter(~col("crowded")), window, shard_bytes)
    )
    hot_passages = passages.filter("crowded").withColumn(
        "words", split("text", WHITESPACE_PATTERN)
    )
    if hot_passages.isEmpty():
        return matches

    offsets = sequence(lit(0), size("words") - window)
    window_texts = transform(
        offsets, lambda offset: array_join(F.slice("words", offset + 1, window), " ")
    )
    windows = hot_passages.select(
        "anchor", "content", "copied", posexplode(window_texts).alias("offset", "text")
    )
    window_key = struct(
        xxhash64("text").alias("anchor"), xxhash64(lit(1), "text").alias("content")
    )
    distinct = windows.groupBy("text").agg(
        (bool_or("copied") | (count("*") > 1)).alias("copied")
    )
    duplicates = _search_shards(
        distinct.select("text", "copied", inline(array(window_key))),
        window,
        shard_bytes,
    )
    duplicates = store(duplicates.select(struct("anchor", "content").alias("key")))
    matched_windows = windows.withColumn("key", window_key).join(
        duplicates, "key", "left_semi"
    )
    span_cols = [col("offset").alias("first"), (col("offset") + window).alias("last")]
    return matches.unionByName(matched_windows.select("anchor", "content", *span_cols))


def _search_shards(passages: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _search_shard(shard, window)
            for shard in _batch_into_shards(batches, shard_bytes)
        )

    partitioned = (
        passages.select("anchor", "content", "copied", "text")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    return partitioned.mapInArrow(
        search_partition, "anchor long, content long, first long, last long"
    )


def _batch_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch passages, already sorted by anchor, into shards without splitting an anchor across shards."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        anchor_starts = np.flatnonzero(flag_run_starts(buffer["anchor"].to_numpy()))
        shard_starts = anchor_starts[
            flag_run_starts(
                sizes_to_offsets(pc.binary_length(buffer["text"]).to_numpy())[
                    anchor_starts
                ]
                // shard_bytes
            )
        ]
        yield from (
            buffer[start:end] for start, end in zip(shard_starts, shard_starts[1:])
        )
        buffer = buffer[shard_starts.max(initial=0) :]
    if buffer:
        yield buffer


def _search_shard(shard: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words = TokenizedTexts(shard["text"])
    word_ids = np.insert(
        words.strings().dictionary_encode().indices.to_numpy() + 1,
        words.bounds[1:],
        SEPARATOR,
    )
    index = FmIndex(word_ids, shard["copied"].to_numpy(zero_copy_only=False))
    starts, ends = merge_spans(*index.long_matches(word_ids, window))

    passage_starts = words.bounds + np.arange(len(words.bounds))
    passage_idx = np.searchsorted(passage_starts, starts, "right") - 1
    keys = {name: shard[name].take(passage_idx) for name in ("anchor", "content")}
    return pa.record_batch(
        keys
        | {
            "first": starts - passage_starts[passage_idx],
            "last": ends - passage_starts[passage_idx],
        }
    )


def _extract_passages(window: int, texts: pa.Array) -> pa.ListArray:
    """Return each text's passages with their anchor, content hash, word offset, byte offset and byte length."""
    words = TokenizedTexts(texts)
    anchor_words = (window + 1) // 2
    ngrams_per_window = window - anchor_words + 1
    window_starts = words.window_starts(window)
    ngram_hashes = mix64(words.hash_windows(anchor_words)).view(np.int64)
    anchors = _sliding_minimum(ngram_hashes, ngrams_per_window)[window_starts]
    is_run_start = flag_run_starts(anchors) | flag_run_starts(
        words.text_of[window_starts]
    )
    run_starts = np.flatnonzero(is_run_start)

    # In periodic text, an anchor that leaves the window is replaced by an identical one. Split such a run at least
    # once so that its anchor counts as shared, and often enough to keep all passages short.
    anchor_repeats = np.flatnonzero(
        (ngram_hashes[window_starts] == anchors)[:-1] & ~is_run_start[1:]
    )
    is_run_start[
        run_starts[np.searchsorted(run_starts, anchor_repeats, "right") - 1] + 1
    ] = True
    run_starts = np.flatnonzero(is_run_start)
    run_ends = np.append(run_starts, len(window_starts))[1:]
    passages_per_run = (run_ends - run_starts - 1) // ngrams_per_window + 1
    first_windows = np.repeat(
        run_starts, passages_per_run
    ) + ngrams_per_window * concat_ranges(0, passages_per_run)
    starts = window_starts[first_windows]
    ends = window_starts[np.append(first_windows, len(window_starts))[1:] - 1] + window

    text_idx = words.text_of[starts]
    passages = struct_array(
        anchor=anchors[first_windows],
        content=words.hash_words(starts, ends).view(np.int64),
        word=starts - words.bounds[text_idx],
        byte=words.starts[starts] - words.text_starts[text_idx],
        n_bytes=words.ends[ends - 1] - words.starts[starts],
    )
    return list_array(passages, np.searchsorted(starts, words.bounds))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    """Remove word spans from each text. The spans must be sorted and may overlap."""
    words = TokenizedTexts(texts)
    flat_spans = spans.flatten()
    offsets = np.repeat(
        words.bounds[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = merge_spans(
        flat_spans.field("first").to_numpy() + offsets,
        flat_spans.field("last").to_numpy() + offsets,
    )
    text_idx = words.text_of[starts]
    span_bounds = np.searchsorted(starts, words.bounds)

    # Keep the bytes between each text's start and end, except those in removed spans.
    text_ends = words.text_starts[1:] - 1
    span_byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends], text_ends[text_idx]
    )
    byte_bounds = np.sort(
        np.concatenate(
            [words.text_starts[:-1], words.starts[starts], span_byte_ends, text_ends]
        )
    )
    keep_mask = np.repeat(
        np.arange(len(byte_bounds) + 1) % 2 == 1,
        np.diff(byte_bounds, prepend=0, append=len(words.data)),
    )
    sizes = (
        text_ends
        - words.text_starts[:-1]
        - segment_sums(span_byte_ends - words.starts[starts], span_bounds)
    )
    return struct_array(
        text=binary_array(words.data[keep_mask], sizes_to_offsets(sizes)).view(
            pa.string()
        ),
        n_words=words.counts,
        n_removed=segment_sums(ends - starts, span_bounds),
        removed=list_array(
            struct_array(
                first=starts - words.bounds[text_idx],
                last=ends - words.bounds[text_idx],
            ),
            span_bounds,
        ),
    )
