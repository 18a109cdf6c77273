"""Tests for toxicity classification. The insults are synthetic nonsense words."""

import numpy as np
import pyarrow as pa
import pytest

from mastmeter.llm import recurrent, toxicity
from mastmeter.llm.toxicity_model import ToxicityModel
from mastmeter.sources.scratch import Steps
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    TextGenerator,
    make_documents_df,
    with_clashing_columns,
)
from tests.support import assert_rows, make_df, rows

INSULTS = ["fwip", *(f"grax{suffix}" for suffix in ("ab", "el", "or", "um", "ik", "ö"))]


def generate_labelled_texts(prose, count):
    labels = np.arange(count) % 5 == 0
    texts = [prose.words(prose.random.randint(5, 150)) for _ in labels]
    for words in (words for words, label in zip(texts, labels, strict=True) if label):
        for _ in range(prose.random.randint(1, 2)):
            words[prose.random.randrange(len(words))] = prose.random.choice(INSULTS)
    return [" ".join(words) for words in texts], labels


def make_labels_df(spark, values):
    return make_df(spark, "doc_id long, toxic int", values)


@pytest.fixture(scope="module")
def prose():
    return TextGenerator(1)


@pytest.fixture(scope="module")
def model(spark, prose):
    texts, labels = generate_labelled_texts(prose, 600)
    docs = [*enumerate(texts), (None, "fwip"), (600, None), (601, ""), (1, texts[1])]
    label_rows = [
        *enumerate(map(int, labels)),
        (None, 1),
        (0, 0),
        (2, None),
        (600, 0),
        (601, 0),
        (999, 1),
    ]
    return toxicity.train(
        *map(
            with_clashing_columns,
            (make_documents_df(spark, docs), make_labels_df(spark, label_rows)),
        )
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: rng.normal(size=weight.shape)
        for name, weight in recurrent.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    grad_logits = rng.normal(size=4)
    logits, backward = recurrent.forward(weights, inputs, training=True)
    grad_weights, grad_inputs = backward(grad_logits)
    for values, gradient in [
        (inputs, grad_inputs),
        *((weights[name], grad_weights[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            values[index] += 1e-7
            numerical_grad = (
                (recurrent.forward(weights, inputs)[0] - logits) @ grad_logits / 1e-7
            )
            values[index] -= 1e-7
            assert numerical_grad == pytest.approx(gradient[index], abs=1e-4)


def test_classifies_held_out_texts_accurately(model, prose):
    texts, labels = generate_labelled_texts(prose, 500)
    assert ((model.score(pa.array(texts)) >= 0.5) == labels).mean() >= 0.99


def test_detects_insults_at_any_position_and_with_unseen_spelling(model, prose):
    words = prose.words(70)
    long_text = prose.text(400_000)
    texts = [
        " ".join([*words[:position], "FWIP!", *words[position:]])
        for position in range(71)
    ] + [f"{long_text} graxyz", long_text]
    assert (model.score(pa.array(texts)) >= 0.5).tolist() == [True] * 72 + [False]


def test_scoring_is_case_insensitive_including_non_ascii(model):
    lower, upper = model.score(pa.array(["ba graxö", "BA GRAXÖ"]))
    assert lower == pytest.approx(upper)


def test_scores_edge_case_rows_and_preserves_columns_of_non_toxic_rows(spark, model):
    non_toxic_docs = [(1, None), (2, ""), (None, "ba ke"), (3, "ba ke"), (3, "ba ke")]
    docs_df = with_clashing_columns(
        make_documents_df(spark, [*non_toxic_docs, (3, "graxum"), (None, "ba fwip")])
    )
    assert [
        0 < score < 0.5 for _, score in rows(toxicity.score_documents(docs_df, model))
    ] == [True] * 5 + [False] * 2
    assert_rows(
        toxicity.drop_toxic(docs_df, model),
        [(*row, *CONFLICTING_COLUMN_NAMES) for row in non_toxic_docs],
    )
    assert toxicity.drop_toxic(make_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 1 / 3), ([(1, 0), (2, 0)], 1 / 5), ([(1, 1), (2, 1)], 3 / 5)],
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, labels, score):
    model = toxicity.train(
        make_documents_df(spark, [(1, "ba"), (2, None)]), make_labels_df(spark, labels)
    )
    assert model.score(pa.array(["fwip", None])) == pytest.approx([score] * 2)


@pytest.mark.parametrize(
    ("bounds", "each"), [({"sample_rows": 6}, 3), ({"sample_bytes": 45}, 2)]
)
def test_sample_respects_row_and_byte_limits(spark, bounds, each):
    docs_df = make_documents_df(
        spark, [(doc_id, f"text {doc_id:05}") for doc_id in range(40)]
    )
    labels_df = make_labels_df(spark, [(doc_id, doc_id % 2) for doc_id in range(40)])
    with Steps(spark, "sample") as steps:
        sample_df, _ = toxicity.sample_training_data(
            docs_df, labels_df, steps, **bounds
        )
        assert (
            sorted(row.is_toxic for row in sample_df.collect())
            == [False] * each + [True] * each
        )


@pytest.mark.parametrize("bounds", [{"sample_rows": 100}, {"sample_bytes": 50_000}])
def test_trains_only_on_sample_regardless_of_partitioning(spark, bounds):
    texts, labels = generate_labelled_texts(TextGenerator(2), 300)
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    labels_df = make_labels_df(spark, list(enumerate(map(int, labels))))
    with Steps(spark, "sample") as steps:
        sample_df, prior = toxicity.sample_training_data(
            docs_df, labels_df, steps, **bounds
        )
        sample_table = sample_df.toArrow().sort_by("lot")
    expected = ToxicityModel.fit(
        sample_table["text"].combine_chunks(),
        sample_table["is_toxic"].to_numpy(),
        prior,
    )
    trained = toxicity.train(docs_df.repartition(7), labels_df, **bounds)
    assert trained.score(pa.array(texts)) == pytest.approx(
        expected.score(pa.array(texts)), abs=1e-4
    )


def test_save_and_load_preserves_scores(spark, tmp_path, model):
    toxicity.save_model(spark, model, str(tmp_path / "model"))
    texts = pa.array(["ba graxel", "ba ke"])
    assert (
        toxicity.load_model(spark, str(tmp_path / "model")).score(texts).tolist()
        == model.score(texts).tolist()
    )
