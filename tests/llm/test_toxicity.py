"""Tests for the subword toxicity classifier. The insults and their misspellings are synthetic."""

import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    document_table,
    documents,
    physical_plan,
    prose,
    records,
    with_conflicting_columns,
    write_tables,
)
from yenbook.llm import queries
from yenbook.llm.subword_bags import (
    BLANK_WORDS,
    SubwordModel,
    SubwordConfig,
    build_bags,
    loss_gradients,
    softmax,
)
from yenbook.llm.toxicity import drop_toxic_texts, fit_toxicity_model, score_toxicity

INSULTS = ["blockhead", "scoundrel", "dummköpfe", "weaselly"]
MISSPELLINGS = ["bl0ckhead", "scoundrell", "DUMMKÖPF", "we@selly"]


def _toxic_text(seed: int, insults: list[str]) -> str:
    rng = random.Random(seed)
    words = prose(seed).split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


TEXTS = [
    prose(doc_id) if doc_id % 5 else _toxic_text(doc_id, INSULTS)
    for doc_id in range(400)
]


def _label_table(labels: list[tuple]) -> pa.Table:
    ids, toxic = zip(*labels) if labels else ([], [])
    return pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "toxic": pa.array(toxic, pa.int32())}
    )


LABELS = _label_table([(doc_id, int(doc_id % 5 == 0)) for doc_id in range(len(TEXTS))])


@pytest.fixture(scope="module")
def model(spark) -> SubwordModel:
    return fit_toxicity_model(documents(spark, TEXTS), spark.createDataFrame(LABELS))


def _predict_toxicity(model: SubwordModel, texts: list) -> np.ndarray:
    return model.probabilities(pa.array(texts, pa.string()))[:, 1]


def _subword_hashes(word: str) -> list[int]:
    return SubwordConfig().of(pa.array([word.encode()], pa.large_binary()))[1].tolist()


def test_shared_hashes_match_shared_ngrams():
    def char_ngrams(word: str) -> list[str]:
        return [
            f" {word} "[start : start + length]
            for length in range(3, 7)
            for start in range(len(word) + 3 - length)
        ]

    for left, right in [
        ("scoundrel", "scoundrell"),
        ("dummköpfe", "köpfe"),
        ("a", "ab"),
        ("日本語", "日本"),
        ("ab", "ba"),
    ]:
        assert len(_subword_hashes(left)) == len(char_ngrams(left)) + 1
        assert len(set(_subword_hashes(left)) & set(_subword_hashes(right))) == len(
            set(char_ngrams(left)) & set(char_ngrams(right))
        )


def test_scores_match_reference_implementation(model):
    embeddings_by_hash = dict(zip(model.vocabulary.hashes.tolist(), model.vectors))

    def reference_score(text: str) -> float:
        words = re.findall(r"[0-9a-z$*@\x80-\U0010ffff]+", text.lower())
        embedding_sum = sum(
            (
                embeddings_by_hash.get(h, 0)
                for word in words
                for h in _subword_hashes(word)
            ),
            np.zeros(len(model.weights)),
        )
        logits = (
            embedding_sum / (len(words) + BLANK_WORDS) @ model.weights + model.biases
        )
        return 1 / (1 + np.exp(logits[0] - logits[1]))

    texts = [*TEXTS[:12], "", "...", "Weaselly, weaselly!"]
    assert _predict_toxicity(model, texts) == pytest.approx(
        list(map(reference_score, texts))
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    labels = np.array([0, 1, 1])
    bags = build_bags(pa.array(["ab cd ab", "cd e", ""]), SubwordConfig(bits=3))
    parameters = [rng.standard_normal(shape) for shape in ((8, 3), (3, 2), (2,))]

    def compute_loss() -> float:
        vectors, weights, biases = parameters
        return -np.log(
            softmax(bags.means(vectors) @ weights + biases)[range(3), labels]
        ).mean()

    for parameter, gradient in zip(
        parameters, loss_gradients(bags, labels, *parameters)
    ):
        for index in np.ndindex(parameter.shape):
            base_loss = compute_loss()
            parameter[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )


def test_generalizes_to_unseen_texts_and_misspellings(model):
    unseen_seeds = range(1_000, 1_100)
    assert (
        np.mean(_predict_toxicity(model, list(map(prose, unseen_seeds))) < 0.5) >= 0.99
    )
    assert (
        np.mean(
            _predict_toxicity(
                model, [_toxic_text(seed, INSULTS) for seed in unseen_seeds]
            )
            > 0.5
        )
        >= 0.99
    )
    assert (
        np.mean(
            _predict_toxicity(
                model, [_toxic_text(seed, MISSPELLINGS) for seed in unseen_seeds]
            )
            > 0.5
        )
        >= 0.9
    )


def test_long_text_is_not_truncated(model):
    clean_score, toxic_score = _predict_toxicity(
        model, [LONG_TEXT, f"{LONG_TEXT} {' '.join(INSULTS * 500)}"]
    )
    assert clean_score < 0.5 < toxic_score


def test_training_ignores_partitioning_duplicates_and_invalid_labels(spark, model):
    docs = documents(
        spark,
        [*TEXTS, TEXTS[0], "scoundrel", "two minds", "unmarked"],
        [*range(400), 0, None, 500, 501],
    )
    invalid_labels = _label_table(
        [(0, 1), (None, 0), (500, 0), (500, 1), (501, None), (501, 7), (999, 1)]
    )
    labels_df = spark.createDataFrame(pa.concat_tables([invalid_labels, LABELS]))
    retrained_model = fit_toxicity_model(
        with_conflicting_columns(docs).repartition(7),
        with_conflicting_columns(labels_df),
    )
    assert (
        retrained_model.to_json()
        == model.to_json()
        == SubwordModel.from_json(model.to_json()).to_json()
    )


@pytest.mark.parametrize(
    ("marks", "score"), [([], 0.5), ([(1, 0), (2, 0)], 0.25), ([(0, 1), (1, 0)], 0.5)]
)
def test_uninformative_training_data_yields_constant_scores(spark, marks, score):
    docs = documents(spark, [None, "", "words"])
    constant_model = SubwordModel.from_json(
        fit_toxicity_model(docs, spark.createDataFrame(_label_table(marks))).to_json()
    )
    assert [
        row["score"] for row in records(score_toxicity(docs, constant_model))
    ] == pytest.approx([score] * 3)


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    texts = [*EDGE_CASE_TEXTS, TEXTS[0], TEXTS[0]]
    docs = with_conflicting_columns(
        documents(spark, texts, [*range(len(EDGE_CASE_TEXTS)), None, None])
    )
    scored = records(score_toxicity(docs, model), "doc_id")
    assert [row["score"] for row in scored] == _predict_toxicity(
        model, texts
    ).tolist() and scored[0]["odd.name"] == "mine"
    assert scored[0]["score"] == scored[1]["score"] == scored[2]["score"]
    assert (
        records(drop_toxic_texts(docs, model), "doc_id") == records(docs, "doc_id")[:-2]
    )
    assert score_toxicity(docs.limit(0), model).count() == 0


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    labels = [
        (doc_id, int(zlib.crc32(b"%d" % doc_id) % 5 == 0)) for doc_id in range(100)
    ]
    folder = write_tables(
        tmp_path, documents=document_table(TEXTS[:100]), labels=_label_table(labels)
    )
    rows = records(queries.toxicity_scores(spark, folder), "doc_id")
    assert [(row["doc_id"], row["held_out"]) for row in rows] == labels and len(
        {row["score"] for row in rows}
    ) == 1


def test_held_out_accuracy_on_sample_data(spark, sample):
    scores_df = queries.toxicity_scores(spark, sample)
    assert (
        "Exchange" not in physical_plan(scores_df)
        and physical_plan(scores_df).count("EvalPython") == 1
    )
    held_out_df = scores_df.filter("held_out").join(
        queries.read_corpus_table(spark, sample, "labels"), "doc_id"
    )
    recall_by_class = dict(
        held_out_df.groupBy("toxic")
        .agg(F.avg(F.expr("int(predicted = toxic)")))
        .collect()
    )
    assert recall_by_class[0] >= 0.95 and recall_by_class[1] >= 0.6
