import random

import numpy as np
import pytest

from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    assert_rows_equal,
    with_conflicting_columns,
)
from tillhouse.llm import toxicity
from tillhouse.llm.chains import SparseRows, fit_chain, predict_chain
from tillhouse.llm.queries import read_table, toxicity_chain
from tillhouse.operators.frames import create_literal_df

# Made-up word stems serve as placeholders for two toxicity categories.
STEMS = {"rude": "blarg", "menacing": "wëxch"}
CATEGORIES = [*STEMS, "toxic"]
LABELS_SCHEMA = "doc_id long, rude int, menacing int, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng, texts, labels = random.Random(10), [], []
    for n in range(400):
        category_flags = [int(rng.random() < 0.1) for _ in STEMS]
        toxic_words = [
            stem + generate_text(n + k, 1)
            for stem, flag in zip(STEMS.values(), category_flags)
            for k in range(2 * flag)
        ]
        texts.append(" ".join([generate_text(n, 50), *toxic_words]))
        labels.append((n, *category_flags, max(category_flags)))
    labels += [
        *labels[:9],
        (None, 1, 1, 1),
        (901, None, None, 0),
        (905, 0, None, None),
        (999, 1, 1, 1),
    ]
    corpus_df = with_conflicting_columns(
        create_documents_df(spark, [*enumerate(texts), *make_edge_case_rows("calm")])
    )
    labels = with_conflicting_columns(create_literal_df(spark, labels, LABELS_SCHEMA))
    return toxicity.fit_toxicity(
        toxicity.sample_labelled_examples(corpus_df, labels, CATEGORIES), CATEGORIES
    )


def test_detects_each_category_in_unseen_inflections(spark, model):
    texts = [
        f"{generate_text(1000, 80)} {words}"
        for words in ("", "BLARGED blarging", "WËXCHED wëxcher")
    ]
    scored_rows = sorted(
        toxicity.score_toxicity(create_documents_df(spark, texts), model).collect()
    )
    predictions = [
        (row.p_rude > 0.5, row.p_menacing > 0.5, row.toxic) for row in scored_rows
    ]
    assert predictions == [
        (False, False, False),
        (True, False, True),
        (False, True, True),
    ]


def test_scores_edge_cases_and_detects_toxicity_at_end_of_long_text(spark, model):
    rows = make_edge_case_rows("blarged blarging blargs")
    corpus_df = with_conflicting_columns(create_documents_df(spark, rows))
    expected = [(doc_id, "blarg" not in (text or "")) for doc_id, text, *_ in rows]
    assert_rows_equal(
        toxicity.score_toxicity(corpus_df, model).select("doc_id", "kept").collect(),
        expected,
    )
    non_toxic_rows = [
        row for row in corpus_df.collect() if "blarg" not in (row.text or "")
    ]
    assert_rows_equal(toxicity.drop_toxic(corpus_df, model).collect(), non_toxic_rows)


def p_toxic(spark, examples, texts):
    train_df = create_literal_df(spark, examples, "text string, toxic int")
    fitted_model = toxicity.fit_toxicity(train_df, ["toxic"])
    scored_df = toxicity.score_toxicity(create_documents_df(spark, texts), fitted_model)
    return [row.p_toxic for row in sorted(scored_df.collect())]


def test_learns_word_that_triples_the_odds(spark):
    # The made-up word raises the odds from 1:2 overall to 3:2.
    examples = [("blarg", int(n < 120)) for n in range(200)]
    examples += [("calm", int(n < 80)) for n in range(400)]
    assert p_toxic(spark, examples, ["blarg", "calm"]) == pytest.approx(
        [0.6, 0.2], abs=0.02
    )


def test_learns_rare_word_among_over_a_thousand_stronger_terms(spark):
    # Each word in this synthetic toxic text has more supporting examples than the rare word.
    toxic_text = " ".join(f"x{n}" for n in range(1200))
    examples = [(toxic_text, 1)] * 30 + [("blarg", 1)] * 10 + [("calm", 0)] * 360
    assert p_toxic(spark, examples, [toxic_text, "blarg", "calm"]) == pytest.approx(
        [1, 1, 0], abs=0.1
    )


def test_classifier_chain_trains_on_out_of_fold_predictions():
    num_rows = 200
    labels = np.random.default_rng(11).integers(0, 2, num_rows).astype(float)
    identity_features = SparseRows(
        np.arange(num_rows),
        np.arange(num_rows),
        np.ones(num_rows),
        (num_rows, num_rows),
    )
    features = identity_features.with_column(np.ones(num_rows))
    chain = fit_chain(
        features, np.column_stack([labels, labels]), np.arange(num_rows) % 5, 0.05
    )
    assert ((predict_chain(features, chain)[0] > 0.5) == labels).all()
    # The first model only memorises its training rows, so the second must not rely on its output.
    assert chain[1][-1] < 0.5


def test_predicts_held_out_labels_on_sample_corpus(spark, data_dir):
    corpus_df, labels_df = (
        read_table(spark, data_dir / "sf0.1", name) for name in ("documents", "labels")
    )
    train_df = toxicity.sample_labelled_examples(
        corpus_df, labels_df.filter("doc_id % 4 != 0")
    )
    fitted_model = toxicity.fit_toxicity(
        toxicity.with_keyword_categories(train_df),
        [*toxicity.CATEGORY_KEYWORDS, "toxic"],
    )
    held_out_df = labels_df.filter("doc_id % 4 = 0")
    scored_df = toxicity.score_toxicity(
        corpus_df.join(held_out_df, "doc_id", "left_semi"), fitted_model
    )
    predicted_toxic_ids = {row.doc_id for row in scored_df.collect() if row.toxic}
    true_toxic_ids = {row.doc_id for row in held_out_df.collect() if row.toxic}
    assert len(predicted_toxic_ids & true_toxic_ids) >= 0.9 * max(
        len(predicted_toxic_ids), len(true_toxic_ids)
    )


def test_toxicity_chain_scores_every_document(spark, small_dir):
    scored_rows = toxicity_chain(spark, small_dir).collect()
    assert len(scored_rows) == read_table(spark, small_dir, "documents").count()
    assert all(0 <= row.p_toxic <= 1 and row.kept != row.toxic for row in scored_rows)


def test_empty_labels_reject_nothing_and_empty_corpus_returns_no_rows(spark):
    corpus_df = create_documents_df(spark, ["blarged"])
    train_df = toxicity.sample_labelled_examples(
        corpus_df, create_literal_df(spark, [], LABELS_SCHEMA), CATEGORIES
    )
    untrained_model = toxicity.fit_toxicity(train_df, CATEGORIES)
    assert toxicity.score_toxicity(corpus_df, untrained_model).collect() == [
        (0, 0.5, 0.5, 0.5, False, True)
    ]
    assert (
        toxicity.score_toxicity(
            create_documents_df(spark, []), untrained_model
        ).collect()
        == []
    )
