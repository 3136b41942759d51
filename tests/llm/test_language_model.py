"""Tests for the sharded n-gram automaton against a recursive reference implementation."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from curvewatch.llm import automaton, language_model, ngram_exchange
from curvewatch.llm.language_model import score_texts
from curvewatch.llm.queries import language_model_scores
from tests.llm.support import (
    documents,
    lower_ascii,
    make_edge_case_documents,
    add_conflicting_columns,
    split_words,
)

END = " "


class ReferenceLanguageModel:
    def __init__(self, texts, order, smoothing):
        self.order = order
        self.smoothing = smoothing
        self.counts = Counter()
        for text in texts:
            for history, token in self.steps(text):
                self.counts.update(
                    (*history[start:], token) for start in range(len(history) + 1)
                )
        unigram_counts = [
            count for ngram, count in self.counts.items() if len(ngram) == 1
        ]
        self.n_tokens = sum(unigram_counts)
        self.n_distinct = len(unigram_counts)

    def steps(self, text):
        tokens = [END, *split_words(lower_ascii(text)), END]
        return [
            (tuple(tokens[max(0, i - self.order + 1) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]

    def probability(self, history, token):
        if not history:
            return (self.counts[token,] + 1) / (self.n_tokens + self.n_distinct + 1)
        history_count = self.counts[history]
        backoff_prob = self.probability(history[1:], token)
        prior = self.smoothing * math.sqrt(history_count)
        return (
            (self.counts[*history, token] + prior * backoff_prob)
            / (history_count + prior)
            if history_count
            else backoff_prob
        )

    def scores(self, text):
        steps = self.steps(text)
        return (
            len(steps),
            sum(self.counts[token,] > 0 for _, token in steps),
            self.n_tokens,
            sum(math.log10(self.probability((), token)) for _, token in steps),
            sum(math.log10(self.probability(*step)) for step in steps),
        )


def test_scores_match_hand_computed_values(spark):
    docs_df = documents(spark, [(1, "a A b"), (2, "a c"), (3, None)])
    scores_by_id = {
        row.doc_id: row[1:]
        for row in score_texts(docs_df, col("doc_id") == 1, smoothing=1).collect()
    }
    # Four training tokens, three distinct: P(a) = 3/8, P(b) = P(END) = 2/8, P(unseen word) = 1/8.
    backoff_weight_a = 1 / (1 + math.sqrt(2))
    prob_a_c = (1 / 2 + 1 / 2 * 3 / 8) * (backoff_weight_a / 8) * (2 / 8)
    assert scores_by_id[2] == pytest.approx(
        (3, 2, 4, math.log10(3 * 1 * 2 / 8**3), math.log10(prob_a_c))
    )
    assert scores_by_id[3] == pytest.approx(
        (1, 1, 4, math.log10(2 / 8), math.log10(1 / 2 * 2 / 8))
    )


@pytest.mark.parametrize("order, fan_out", [(1, 100), (2, 100), (4, 100), (3, 7)])
def test_small_batches_and_shards_match_reference(spark, monkeypatch, order, fan_out):
    monkeypatch.setattr(ngram_exchange, "MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(language_model, "NGRAMS_PER_SHARD", 5_000)
    rows = make_edge_case_documents()
    docs_df = add_conflicting_columns(documents(spark, rows).repartition(7), "score")
    result_df = score_texts(
        docs_df,
        col("doc_id") % 3 != 0,
        keep=["text", "row", "score"],
        order=order,
        smoothing=2,
    )
    model = ReferenceLanguageModel(
        [text for doc_id, text, *_ in rows if doc_id and doc_id % 3], order, smoothing=2
    )
    scored_rows = result_df.collect()
    assert Counter(row.text for row in scored_rows) == Counter(
        text for _, text, *_ in rows
    )
    for text, passthrough_value, *scores in scored_rows:
        assert passthrough_value == "mine" and scores == pytest.approx(
            model.scores(text), rel=1e-9
        )


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_planned_ngram_count_is_tight_upper_bound_on_ngrams_sent(order):
    tokens = np.append(
        np.random.default_rng(0).integers(0, 40, 5_000), automaton.END_TOKEN
    )
    ngrams = automaton.index_ngrams(
        tokens, np.arange(40, dtype=np.uint64), np.full(len(tokens), True), order
    )
    n_sent = len(ngrams.key) - 1
    assert n_sent <= automaton.count_ngrams(tokens, order) <= 1.1 * n_sent


def test_larger_corpus_adds_partitions_without_extra_shuffles(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(language_model, "NGRAMS_PER_SHARD", 500)
    scored_df = score_texts(documents(spark, make_edge_case_documents()), lit(True))
    scored_df.explain()
    partition_counts = [
        int(match)
        for match in re.findall(
            r"hashpartitioning\(\S+, (\d+)\)", capsys.readouterr().out
        )
    ]
    assert len(partition_counts) == 2 and partition_counts[0] == partition_counts[
        1
    ] > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_scores_null_and_blank_texts(spark):
    scored_rows = score_texts(
        documents(spark, [(1, None), (2, " \n")]), lit(True)
    ).collect()
    assert [row[1:5] for row in scored_rows] == [
        pytest.approx((1, 1, 2, math.log10(3 / 4)))
    ] * 2


def test_reference_probabilities_sum_to_one():
    model = ReferenceLanguageModel(["a b a c", "b b", ""], order=3, smoothing=0.7)
    for history in [
        (),
        (END,),
        ("a",),
        (END, "b"),
        ("b", "a"),
        ("c", "c"),
        ("a", "unseen"),
    ]:
        assert sum(
            model.probability(history, token)
            for token in ["a", "b", "c", END, "unseen"]
        ) == pytest.approx(1)


def test_handles_empty_input_and_empty_training_set(spark):
    assert score_texts(documents(spark, []), lit(True)).collect() == []
    [row] = score_texts(documents(spark, [(1, "a b")]), lit(False)).collect()
    assert row == (1, 3, 0, 0, 0.0, 0.0)


def test_held_out_likelihood_exceeds_unigram_baseline(spark, sample_dir):
    held_out_df = language_model_scores(spark, sample_dir).filter("held_out")
    score, base_score = held_out_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert base_score < score < 0
