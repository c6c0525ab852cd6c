"""Train a recurrent language model on a full corpus, and use it to score whole documents.

Tokens are ASCII-lowercased words, plus one end token per document. The `gru` network predicts the end token, each
of the most frequent words, and a catch-all `OTHER` symbol. The probability of `OTHER` is split among the remaining
words by their exact counts with add-one smoothing, including one count for the unknown word, so token probabilities
sum to 1.

Training is data-parallel. In each round, every task trains the current network on its partition, and the results
are averaged, weighted by token count. All training text is used. Only frequent words are broadcast; the full word
count table grows with the corpus, so it stays distributed and is joined.
"""

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from barmill.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    from_binary,
    list_array,
    struct_array,
    segment_sums,
)
from barmill.llm.gru import END_SYMBOL, Gru, Trainer
from barmill.llm.sharing import broadcast_object, sum_partition_vectors
from barmill.llm.words import TokenizedTexts, slice_by_bytes, make_text_udf
from barmill.llm.workspace import stored, workspace

OTHER, FIRST_WORD = END_SYMBOL + 1, END_SYMBOL + 2
SYMBOL_DTYPE = np.dtype("<u2")
# Maximum number and byte length of the words whose counts are broadcast. Broadcasting keeps hot keys out of the join.
BROADCAST_WORDS = 1 << 18
BROADCAST_WORD_BYTES = 64
SLICE_BYTES, SCORING_BYTES = 4 << 20, 24 << 20
# Tasks with little text use fewer parallel sequences so that they still make about this many updates.
MIN_UPDATES = 64


@dataclass(frozen=True)
class TrainingConfig:
    """Network size and training hyperparameters.

    `words` is the network's vocabulary size, at most 65,534. Backpropagation is truncated to `window` tokens over up
    to `lanes` parallel sequences. Each epoch has `stretches` rounds, and task results are averaged after each round.
    """

    words: int = 4096
    hidden: int = 16
    classes: int = 48
    window: int = 16
    lanes: int = 512
    epochs: int = 1
    stretches: int = 4
    learning_rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent words and their counts in descending order, plus totals for the training corpus."""

    words: pa.Array
    counts: np.ndarray
    modelled: int
    documents: int
    tokens: int
    distinct_tokens: int

    @property
    def mass(self) -> int:
        """Total count after add-one smoothing, including one for the unknown word."""
        return self.tokens + self.distinct_tokens + 1

    def symbol_masses(self) -> np.ndarray:
        """Return the smoothed count of each network symbol."""
        smoothed = self.counts[: self.modelled] + 1
        return np.concatenate(
            [
                [
                    self.documents + 1,
                    max(self.mass - self.documents - 1 - smoothed.sum(), 1),
                ],
                smoothed,
            ]
        )

    def to_symbols(
        self, indices: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert indices into `words` (-1 if missing) to symbols and offsets, appending an end symbol to each text."""
        symbols = np.where(
            (indices >= 0) & (indices < self.modelled), indices + FIRST_WORD, OTHER
        ).astype(SYMBOL_DTYPE)
        return np.insert(symbols, offsets[1:], END_SYMBOL), offsets + np.arange(
            len(offsets)
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the full word `counts` table, the vocabulary of frequent words, and the network."""

    counts: DataFrame
    vocabulary: Vocabulary
    network: Gru

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each input row, regardless of its id.

        `score` is the log10 probability of the whole text, and `base_score` is the same under an add-one unigram
        baseline. `n_known` counts the tokens seen in training. A null or empty text is scored as just the end token.
        """
        model_bc = broadcast_object(docs.sparkSession, (self.vocabulary, self.network))
        schema = "n_tokens long, n_known long, base_score double, score double, rare array<string>"
        score_udf = make_text_udf(
            lambda texts: _score(*model_bc.value, texts), schema, SCORING_BYTES
        )
        with workspace(docs.sparkSession, "scoring") as store:
            scored = docs.select("doc_id", score_udf("text").alias("scored")).select(
                "doc_id", "scored.*"
            )
            scored = store(scored.withColumn("row", monotonically_increasing_id()))
            rare_words = scored.select("row", explode("rare").alias("word")).join(
                self.counts, "word"
            )
            adjustments = rare_words.groupBy("row").agg(
                count("*").alias("known"),
                F.sum(log10(F.col("count") + 1)).alias("bonus"),
            )

            def adjust(col_name: str, adjustment_col: str) -> Column:
                return (F.col(col_name) + coalesce(adjustment_col, lit(0))).alias(
                    col_name
                )

            totals = [
                adjust("n_known", "known"),
                adjust("base_score", "bonus"),
                adjust("score", "bonus"),
            ]
            return stored(
                scored.join(adjustments, "row", "left").select(
                    "doc_id", "n_tokens", *totals
                )
            )


def train_language_model(
    docs: DataFrame, training: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on the full `text` of every row, including duplicates. Empty input gives an untrained model."""
    if not 0 <= training.words <= np.iinfo(SYMBOL_DTYPE).max + 1 - FIRST_WORD:
        raise ValueError("The network can know at most 65,534 words")
    spark = docs.sparkSession
    texts = docs.select("text")
    partial_counts = texts.mapInArrow(_count_words, "word string, count long")
    counts = stored(partial_counts.groupBy("word").agg(F.sum("count").alias("count")))
    vocabulary = _build_vocabulary(counts, texts.count(), training.words)
    network = Gru(
        vocabulary.symbol_masses(), training.hidden, training.classes, training.seed
    )

    vocabulary_bc = broadcast_object(spark, vocabulary)
    encode_udf = make_text_udf(
        lambda texts: _encode(vocabulary_bc.value, texts), "binary", SLICE_BYTES
    )
    round_bucket = pmod(xxhash64("text"), lit(training.stretches))
    with workspace(spark, "training") as store:
        encoded = store(
            texts.select(
                round_bucket.alias("stretch"), encode_udf("text").alias("symbols")
            )
        )
        n_rounds = training.epochs * training.stretches
        for round_index in range(n_rounds):
            learning_rate = training.learning_rate * (1 - round_index / n_rounds)
            round_data = encoded.filter(
                F.col("stretch") == round_index % training.stretches
            ).select("symbols")
            train_fn = partial(
                _train_partition,
                broadcast_object(spark, network),
                training,
                learning_rate,
            )
            update_sum = sum_partition_vectors(
                round_data, train_fn, len(network.weights) + 1
            )
            network.weights += update_sum[:-1] / max(update_sum[-1], 1)
    return LanguageModel(counts, vocabulary, network)


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(pc.ascii_lower(texts))


def _lookup_word_indices(words: pa.Array, vocabulary_words: pa.Array) -> np.ndarray:
    return pc.index_in(words, vocabulary_words).fill_null(-1).to_numpy()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_by_bytes(batch["text"], SLICE_BYTES):
            yield pa.record_batch(
                _tokenize(batch["text"][rows]).strings().value_counts().flatten(),
                ["word", "count"],
            )


def _build_vocabulary(counts: DataFrame, documents: int, modelled: int) -> Vocabulary:
    is_short = octet_length("word") <= BROADCAST_WORD_BYTES
    # N tokens have fewer than sqrt(2N) distinct counts. Their histogram gives the frequency cutoff for broadcasting.
    histogram = counts.groupBy("count").agg(
        count("*").alias("words"), count_if(is_short).alias("short")
    )
    freqs, n_words, n_short = (
        col.to_numpy()
        for col in histogram.toArrow().sort_by([("count", "descending")]).columns
    )
    cutoff = int(freqs[np.cumsum(n_short) > BROADCAST_WORDS].max(initial=0))
    frequent = counts.filter(is_short & (F.col("count") > cutoff)).toArrow()
    frequent = frequent.sort_by([("count", "descending"), ("word", "ascending")])
    return Vocabulary(
        words=frequent["word"].combine_chunks().cast(pa.string()),
        counts=frequent["count"].to_numpy(),
        modelled=min(modelled, len(frequent)),
        documents=documents,
        tokens=int(freqs @ n_words) + documents,
        distinct_tokens=int(n_words.sum()) + min(documents, 1),
    )


def _encode(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    words = _tokenize(texts)
    indices = _lookup_word_indices(
        words.strings(), vocabulary.words[: vocabulary.modelled]
    )
    return binary_array(*vocabulary.to_symbols(indices, words.bounds))


def _train_partition(
    start: Broadcast,
    training: TrainingConfig,
    rate: float,
    batches: Iterator[pa.RecordBatch],
) -> np.ndarray:
    """Train on one partition and return the weight delta scaled by the token count, with that count appended."""
    trainer = Trainer(copy.deepcopy(start.value), rate)
    n_tokens = 0
    for batch in batches:
        symbols, _ = from_binary(batch["symbols"], SYMBOL_DTYPE)
        n_sequences = min(
            len(symbols) // (training.window * MIN_UPDATES) + 1, training.lanes
        )
        trainer.learn(symbols, n_sequences, training.window)
        n_tokens += len(symbols)
    return np.append(trainer.network.weights - start.value.weights, 1) * n_tokens


def _score(vocabulary: Vocabulary, network: Gru, texts: pa.Array) -> pa.StructArray:
    """Score texts, treating `rare` words (those missing from the broadcast vocabulary) as unknown."""
    encoded = pa.concat_arrays(
        [
            _lookup_in_vocabulary(vocabulary, texts[rows])
            for rows in slice_by_bytes(texts, SLICE_BYTES)
        ]
    )
    symbols, offsets = from_binary(encoded.field("symbols"), SYMBOL_DTYPE)
    return struct_array(
        n_tokens=np.diff(offsets),
        n_known=encoded.field("n_known"),
        base_score=encoded.field("base_score"),
        score=network.log_likelihoods(symbols, offsets) / math.log(10)
        + encoded.field("among_others").to_numpy(),
        rare=encoded.field("rare"),
    )


def _lookup_in_vocabulary(vocabulary: Vocabulary, texts: pa.Array) -> pa.StructArray:
    words = _tokenize(texts)
    strings = words.strings()
    indices = _lookup_word_indices(strings, vocabulary.words)
    is_rare = indices < 0
    log_counts = np.append(np.log10(vocabulary.counts + 1), 0)[indices]
    log_probs_given_other = log_counts - math.log10(vocabulary.symbol_masses()[OTHER])
    log_probs_given_other *= is_rare | (indices >= vocabulary.modelled)
    unigram_scores = np.bincount(
        words.text_of, log_counts - math.log10(vocabulary.mass), len(texts)
    )
    n_rare = segment_sums(is_rare, words.bounds)
    return struct_array(
        symbols=binary_array(*vocabulary.to_symbols(indices, words.bounds)),
        n_known=words.counts - n_rare + min(vocabulary.documents, 1),
        base_score=unigram_scores
        + math.log10((vocabulary.documents + 1) / vocabulary.mass),
        among_others=np.bincount(
            words.text_of, log_probs_given_other, len(texts)
        ).astype(np.float64),
        rare=list_array(strings.filter(is_rare), sizes_to_offsets(n_rare)),
    )
