"""Test language identification on held-out documents."""

import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import lit

from legwork.llm import queries
from legwork.llm.corpus import read_documents
from legwork.llm.language import (
    Training,
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tests.llm.support import (
    assert_clashing_columns_kept,
    documents,
    random_text,
    write_documents,
    read_document_rows,
    with_clashing_columns,
    words_of,
)
from tests.support import collect_sorted_rows

# Synthetic languages, distinguished by their alphabets.
ALPHABETS = {"front": "abcdefghijklmn", "back": "klmnopqrstuvwx", "greek": "αβγδεζηθ"}


def make_language_rows(seed: int, doc_counts=(60, 60, 2)) -> list[tuple]:
    rng = random.Random(seed)
    languages = [
        language for language, count in zip(ALPHABETS, doc_counts) for _ in range(count)
    ]
    return [
        (doc_id, random_text(rng, 30, ALPHABETS[lang]), None, lang)
        for doc_id, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def invented_model(spark):
    edge_case_rows = [
        (None, "abc", None, "front"),
        (900, None, None, "silent"),
        (901, "12", None, "digits"),
        (902, "no label"),
    ]
    return train_language_model(
        with_clashing_columns(
            documents(spark, make_language_rows(0) + edge_case_rows * 2)
        )
    )


def test_identifies_held_out_documents_without_label_leakage(
    spark, corpus, corpus_dir, tmp_path
):
    predictions = collect_sorted_rows(queries.document_languages(spark, corpus_dir))
    labels = {doc_id: lang for doc_id, _, _, lang in corpus}
    held_out = {
        doc_id: predicted
        for doc_id, is_held_out, predicted, _ in predictions
        if is_held_out and labels[doc_id]
    }
    assert (
        len(predictions) == len(corpus)
        and len(held_out) > 30
        and all(0 <= score <= 1 for *_, score in predictions)
    )
    assert (
        np.mean([labels[doc_id] == predicted for doc_id, predicted in held_out.items()])
        >= 0.97
    )

    relabelled_rows = [
        (doc_id, text, "other", "xx" if doc_id in held_out else lang)
        for doc_id, text, _, lang in corpus
    ]
    assert (
        collect_sorted_rows(
            queries.document_languages(
                spark, write_documents(tmp_path, relabelled_rows)
            )
        )
        == predictions
    )


def test_scores_are_calibrated_on_short_held_out_texts(spark, medium_dir):
    model = train_language_model(
        read_documents(spark, medium_dir).where("doc_id < 600")
    )
    held_out = [
        (words_of(text), lang)
        for doc_id, text, _, lang in read_document_rows(medium_dir)
        if doc_id >= 600
    ]
    docs_df = documents(
        spark,
        [
            (0, " ".join(words[n : 2 * n]), None, lang)
            for words, lang in held_out
            for n in (1, 2, 4)
        ],
    )

    def compute_accuracy_and_confidence(temperature: float) -> tuple[float, float]:
        predictions_df = identify_languages(
            docs_df, replace(model, temperature=temperature)
        ).where("lang_pred != 'und'")
        return predictions_df.selectExpr(
            "avg(int(lang = lang_pred))", "avg(score)"
        ).first()

    accuracy, confidence = compute_accuracy_and_confidence(model.temperature)
    assert accuracy > 0.85 and abs(accuracy - confidence) < 0.04
    assert (
        abs(accuracy - compute_accuracy_and_confidence(4 * model.temperature)[1]) > 0.1
    )


def test_learns_rare_language_and_predicts_from_full_text(spark, invented_model):
    rng = random.Random(1)
    long_text = f"{random_text(rng, 20, ALPHABETS['front'])} {random_text(rng, 200_000, ALPHABETS['back'])}"
    docs_df = documents(
        spark, [*make_language_rows(1, (5, 5, 5)), (99, long_text, None, "back")]
    )
    assert invented_model.languages == ("back", "front", "greek")
    assert (
        identify_languages(docs_df, invented_model).where("lang != lang_pred").isEmpty()
    )


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, invented_model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 -- 😀"),
        (None, "abc def gab"),
        *[(4, "αβγ δεζ ηθα βγδ")] * 2,
    ]
    docs_df = with_clashing_columns(documents(spark, rows)).withColumn(
        "score", lit("old")
    )
    predictions_df = identify_languages(docs_df, invented_model)
    assert collect_sorted_rows(
        predictions_df.where("lang_pred = 'und'"), "doc_id", "score"
    ) == [(1, 0.0), (2, 0.0), (3, 0.0)]
    filtered_df = filter_by_language_score(docs_df, invented_model)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "score") == [
        (None, "old"),
        (4, "old"),
        (4, "old"),
    ]
    assert_clashing_columns_kept(filtered_df)
    assert filter_by_language_score(
        documents(spark, [(1, "日本語")]), invented_model, min_score=0.95
    ).isEmpty()


def test_l1_penalty_zeroes_weights_and_idf_covers_more_than_training_sample(spark):
    docs_df = documents(spark, make_language_rows(2))
    dense_model, sparse_model = (
        train_language_model(docs_df, Training(documents_per_language=5, l1=l1))
        for l1 in (0, 0.05)
    )
    n_seen_features = np.count_nonzero(dense_model.idf < dense_model.idf.max())
    assert (
        0
        < 3 * np.count_nonzero(sparse_model.weights.any(axis=1))
        < np.count_nonzero(dense_model.weights.any(axis=1))
        < n_seen_features / 2
    )


def test_language_is_undetermined_without_training_labels(spark, no_documents_dir):
    docs_df = documents(spark, [(1, "some text")])
    assert collect_sorted_rows(
        identify_languages(docs_df, train_language_model(docs_df)), "lang_pred", "score"
    ) == [("und", 0.0)]
    assert queries.document_languages(spark, no_documents_dir).collect() == []
