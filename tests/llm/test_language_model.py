"""Tests for the GRU language model using a token-by-token reference, numerical gradients and held-out text."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from barmill.llm import language_model
from barmill.llm.arrays import sizes_to_offsets
from barmill.llm.gru import END_SYMBOL, Gru
from barmill.llm.language_model import TrainingConfig, train_language_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    lower_words_of,
    make_random_text,
    make_wide_documents,
    with_clashing_columns,
)


@pytest.fixture
def network():
    network = Gru(
        np.array([50, 30, 9, 8, 5, 3, 2, 1, 1]), hidden=3, n_classes=4, dtype=np.float64
    )
    network.weights += np.random.default_rng(0).normal(0, 0.5, len(network.weights))
    return network


def reference_log_likelihood(network, symbols):
    layers, state, prev_symbol, total = (
        network.layers(network.weights),
        np.zeros(network.hidden),
        END_SYMBOL,
        0.0,
    )
    for symbol in symbols:
        state = state * (prev_symbol != END_SYMBOL)
        input_proj = np.split(
            layers.input @ np.append(layers.embedding[prev_symbol], 1), 3
        )
        hidden_proj = np.split(layers.recurrent @ state, 3)
        update, reset = (
            1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate])) for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_exp, symbol_exp = (
            np.exp(matrix @ np.append(state, 1))
            for matrix in (layers.classes, layers.members)
        )
        class_id = network.class_of[symbol]
        total += math.log(
            class_exp[class_id]
            / class_exp.sum()
            * symbol_exp[symbol]
            / symbol_exp[network.class_of == class_id].sum()
        )
        prev_symbol = symbol
    return total


def test_batched_scores_match_per_document_reference(network):
    rng = np.random.default_rng(1)
    sequences = [
        np.append(rng.integers(1, 9, length), END_SYMBOL)
        for length in [0, 9000, 1, 40, 0, *range(140)]
    ]
    scores = network.log_likelihoods(
        np.concatenate(sequences), sizes_to_offsets([len(seq) for seq in sequences])
    )
    assert scores == pytest.approx(
        [reference_log_likelihood(network, seq) for seq in sequences]
    )


def test_backpropagation_matches_numerical_gradients(network):
    batch = np.array(
        [[END_SYMBOL, 3, 1, END_SYMBOL, 7, 2], [END_SYMBOL, 8, 8, 5, 1, END_SYMBOL]]
    ).T
    gradient, _ = network.gradient(batch[:-1], batch[1:], network.blank_state(2))

    def perturbed_loss(index, delta):
        network.weights[index] += delta
        loss = -sum(reference_log_likelihood(network, seq[1:]) for seq in batch.T)
        network.weights[index] -= delta
        return loss

    numerical = [
        (perturbed_loss(i, 1e-5) - perturbed_loss(i, -1e-5)) / 2e-5
        for i in range(len(gradient))
    ]
    assert gradient == pytest.approx(numerical, abs=1e-6)


def test_model_uses_context_beyond_bigrams_on_held_out_text(spark):
    def make_text(seed):
        return " ".join(
            f"open{n} and then close{n}"
            for n in random.Random(seed).choices(range(4), k=25)
        )

    model = train_language_model(
        documents(spark, map(make_text, range(600))),
        TrainingConfig(epochs=2, stretches=2),
    )
    reversed_text = " ".join(make_text(1001).split()[::-1])
    held_out_row, reversed_row = collect_sorted(
        model.score(documents(spark, [make_text(1001), reversed_text]))
    )
    # Each four-word phrase has one random four-way choice, costing log10(4). A bigram model would incur that twice.
    assert (
        held_out_row["score"] > -25 * 1.5 * math.log10(4) > held_out_row["base_score"]
    )
    assert reversed_row["score"] < reversed_row["base_score"]


def test_token_counts_and_scores_match_reference(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BROADCAST_WORDS", 12)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *[make_random_text(seed, 30, 40).upper() for seed in range(20)],
        "twice",
        "twice",
    ]
    model = train_language_model(
        with_clashing_columns(documents(spark, train_texts)),
        TrainingConfig(words=5, stretches=1),
    )
    counts = Counter(
        token for text in train_texts for token in [*lower_words_of(text), None]
    )
    assert (model.vocabulary.tokens, model.vocabulary.distinct_tokens) == (
        counts.total(),
        len(counts),
    )

    rows = [
        (None, "w1 unseen"),
        (-1, "w2 W39"),
        (-1, "w2 W39"),
        *enumerate([*EDGE_CASE_TEXTS, make_random_text(99, 30_000, 50)]),
    ]
    scores = collect_sorted(model.score(make_wide_documents(spark, rows)))
    token_ids = {
        word: 2 + rank
        for rank, word in enumerate(model.vocabulary.words[:5].to_pylist())
    } | {None: END_SYMBOL}
    oov_total = 1 + sum(
        count + 1 for token, count in counts.items() if token not in token_ids
    )
    for (doc_id, text), row in zip(rows, scores, strict=True):
        tokens = [*lower_words_of(text), None]
        base_score = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )
        score = reference_log_likelihood(
            model.network, [token_ids.get(token, 1) for token in tokens]
        ) / math.log(10)
        score += sum(
            math.log10((counts[token] + 1) / oov_total)
            for token in tokens
            if token not in token_ids
        )
        n_known = sum(token in counts for token in tokens)
        assert list(row.values()) == [
            doc_id,
            len(tokens),
            n_known,
            pytest.approx(base_score),
            pytest.approx(score, rel=1e-4),
        ]


def test_handles_empty_inputs(spark):
    model = train_language_model(documents(spark, []), TrainingConfig(stretches=1))
    assert model.score(documents(spark, [])).collect() == []
    [row] = model.score(documents(spark, ["never seen"])).collect()
    assert (row["n_tokens"], row["n_known"], row["base_score"]) == (3, 0, 0) and row[
        "score"
    ] < 0
