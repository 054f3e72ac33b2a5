"""Tests for the toxicity classifier. The toxic terms are nonsense words made up for these tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from brokerbook.llm.queries import read_table, toxicity_scores
from brokerbook.llm.toxicity import (
    ModelSettings,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tests.building import create_dataframe, settings
from tests.comparing import assert_rows, track_shuffle_bytes
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    add_extra_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def generate_text_with_expressions(seed, n_words, *expressions):
    rng = random.Random(seed)
    words = generate_text(seed, n_words).split()
    for _ in range(1 + n_words // 40):
        words.insert(rng.randrange(len(words)), rng.choice(expressions))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    clean_texts = [
        generate_text_with_expressions(n, 80, "purple", "turnip") for n in range(300)
    ]
    toxic_texts = [
        generate_text_with_expressions(
            n, 80, ("Zorblax!", f"grumbl{n}", "purple turnip")[n % 3]
        )
        for n in range(300, 390)
    ]
    toxic_texts += [f"zorblax said the innocent bystander to {n}" for n in range(30)]
    labels = [
        *((n, int(n >= 300)) for n in range(420)),
        (300, 0),
        (5, None),
        (None, 1),
        (777, 1),
        (9001, 0),
        (9007, 0),
    ]
    documents_df = create_documents_df(
        spark, [*enumerate(clean_texts + toxic_texts), *EDGE_CASE_DOCUMENTS]
    )
    return train_toxicity_model(
        documents_df, create_dataframe(spark, LABELS_SCHEMA, labels)
    )


def test_classifies_unseen_texts_by_words_stems_and_bigrams(spark, model):
    toxic_texts = [
        generate_text_with_expressions(1000, 100, "“zorblax”"),
        generate_text_with_expressions(1001, 100, "grumblesome"),
        generate_text_with_expressions(1002, 100, "purple turnip"),
        generate_text(1003, 10_000) + " zorblax" * 500,
    ]
    clean_texts = [
        generate_text_with_expressions(1004, 100, "turnip purple"),
        *(generate_text(n, n - 1004) for n in range(1005, 1050)),
    ]

    scored_df = score_toxicity(
        create_documents_df(spark, enumerate(toxic_texts + clean_texts)), model
    )

    assert_rows(
        scored_df.filter("predicted = 1").select("doc_id"), [(0,), (1,), (2,), (3,)]
    )


def test_benign_words_from_near_duplicate_toxic_texts_are_not_flagged(spark, model):
    documents_df = create_documents_df(spark, [(1, "the innocent bystander")])

    assert_rows(score_toxicity(documents_df, model).select("predicted"), [(0,)])


def test_edge_case_documents_are_scored_and_retained(spark, model):
    documents_df = create_documents_df(spark, [*EDGE_CASE_DOCUMENTS, (1, "zorblax")])

    assert (
        score_toxicity(documents_df, model).filter(F.col("score").between(0, 1)).count()
        == len(EDGE_CASE_DOCUMENTS) + 1
    )
    assert_rows(drop_toxic(documents_df, model), add_extra_columns(EDGE_CASE_DOCUMENTS))
    assert drop_toxic(create_documents_df(spark, []), model).collect() == []


def test_conditional_probabilities_are_positive_and_sum_to_one(model):
    vocab_size = model.vocabulary.size
    bigrams = np.arange(vocab_size * vocab_size)

    for language_model in (model.ordinary, model.toxic):
        probabilities = language_model.probabilities(
            model.bigrams.get_indexer(bigrams), *np.divmod(bigrams, vocab_size)
        )
        assert probabilities.min() > 0
        assert probabilities.reshape(vocab_size, vocab_size).sum(
            axis=1
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    "limits", [{"max_bigrams": 5}, {"max_terms": 3, "max_bigrams": 5}]
)
def test_scores_are_independent_of_model_memory_limits(spark, limits):
    toxic_terms = ("zorblax", "grumbl{}", "purple turnip", "snarfle", "blorp")
    texts = [
        generate_text_with_expressions(n, 40, "purple", "turnip") for n in range(200)
    ]
    texts += [
        generate_text_with_expressions(n, 40, toxic_terms[n % 5].format(n))
        for n in range(200, 280)
    ]
    documents_df = create_documents_df(
        spark,
        [*enumerate(texts), (None, "blorp"), (None, "blorp"), *EDGE_CASE_DOCUMENTS],
    )
    labels_df = create_dataframe(
        spark, LABELS_SCHEMA, [(n, int(n >= 200)) for n in range(280)]
    )

    in_memory_model, memory_limited_model = (
        train_toxicity_model(documents_df, labels_df, ModelSettings(**overrides))
        for overrides in ({}, limits)
    )

    expected = score_toxicity(documents_df, in_memory_model).collect()
    assert (
        in_memory_model.remainder is None
        and sum(row.predicted for row in expected) >= 80
    )
    assert len(memory_limited_model.bigrams) <= 5
    assert_rows(score_toxicity(documents_df, memory_limited_model), expected)
    assert_rows(
        drop_toxic(documents_df, memory_limited_model).select("doc_id"),
        [row[:1] for row in expected if not row.predicted],
    )


def test_memory_limited_scoring_shuffles_less_than_corpus_size(spark):
    texts = [
        generate_text(n, 2000, "ba ko mi") + " zorblax" * 50 * (n >= 80)
        for n in range(100)
    ]
    documents_df = create_documents_df(spark, enumerate(texts))
    labels_df = create_dataframe(
        spark, LABELS_SCHEMA, [(n, int(n >= 80)) for n in range(100)]
    )
    memory_limited_model = train_toxicity_model(
        documents_df, labels_df, ModelSettings(max_bigrams=5)
    )

    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    ), track_shuffle_bytes(spark) as shuffle_bytes:
        assert_rows(
            score_toxicity(documents_df, memory_limited_model).select(
                "doc_id", "predicted"
            ),
            labels_df,
        )

    assert sum(shuffle_bytes) < 0.6 * sum(map(len, texts))


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_scores_are_zero_when_a_label_class_is_missing(spark, labels):
    documents_df = create_documents_df(spark, [(1, "zorblax"), (2, None)])

    model = train_toxicity_model(
        documents_df, create_dataframe(spark, LABELS_SCHEMA, labels)
    )

    assert_rows(score_toxicity(documents_df, model), [(1, 0.0, 0), (2, 0.0, 0)])


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, medium_book):
    labeled_scores_df = toxicity_scores(spark, medium_book).join(
        read_table(spark, medium_book, "labels"), "doc_id"
    )

    positive_rate_by_label = dict(
        labeled_scores_df.filter("held_out").groupBy("toxic").avg("predicted").collect()
    )

    assert positive_rate_by_label[1] >= 0.7 and positive_rate_by_label[0] <= 0.02
