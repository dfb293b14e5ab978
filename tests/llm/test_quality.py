"""Tests for the rule ensemble and document quality scoring."""

import math
import zlib
from itertools import pairwise
from unicodedata import category

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    document_table,
    documents,
    low_quality_text,
    physical_plan,
    prose,
    records,
    uses_python_udf,
    with_conflicting_columns,
    words,
    write_tables,
)
from yenbook.llm import queries, rule_ensemble
from yenbook.llm.quality import (
    drop_low_quality_texts,
    fit_quality_model,
    score_quality,
    text_statistics,
)
from yenbook.llm.rule_ensemble import Condition, RuleEnsemble, tree_paths

LOW_SYMBOL_MODEL = RuleEnsemble(
    -2.0, {(Condition("symbol_share", "<=", 0.1), Condition("words", ">", 2.0)): 5.0}
)


def test_text_statistics_match_known_values(spark):
    stats_df = documents(spark, ["Go go go 7!\nGo go go 7!", None]).select(
        text_statistics("text").alias("of")
    )
    example_stats, null_stats = (row["of"] for row in records(stats_df))
    assert set(null_stats.values()) == {0}
    assert example_stats == pytest.approx(
        {
            "words": 8,
            "characters_per_word": 23 / 8,
            "words_per_line": 4,
            "capital_share": 2 / 23,
            "digit_share": 2 / 23,
            "stop_share": 0,
            "symbol_share": 2 / 23,
            "short_word_share": 1,
            "lone_character_share": 0,
            "stutter_share": 2 / 8,
            "repeated_word_share": 5 / 8,
            "repeated_triple_share": 2 / 8,
            "repeated_line_share": 1 / 2,
        }
    )


def test_tree_paths_yields_one_rule_per_branch():
    tree = "  Tree 0:\n    If (feature 0 <= 5.0)\n     If (feature 0 <= 1.0E-4)\n      Predict: 0.0\n"
    tree += "     Else (feature 0 > 1.0E-4)\n      Predict: 1.0\n"
    tree += "    Else (feature 0 > 5.0)\n     If (feature 1 <= 2.0)\n"
    assert list(tree_paths(tree, ["a", "b"])) == [
        (("a", "<=", 5.0),),
        (("a", "<=", 1e-4),),
        (("a", "<=", 5.0), ("a", ">", 1e-4)),
        (("a", ">", 5.0),),
        (("a", ">", 5.0), ("b", "<=", 2.0)),
    ]


def test_deserialized_model_scores_without_udf_or_shuffle(spark):
    model = RuleEnsemble.from_json(LOW_SYMBOL_MODEL.to_json())
    scored_df = score_quality(
        documents(spark, ["three plain words", "two words", "$ $ $", None]), model
    )
    expected = [1 / (1 + math.exp(-log_odds)) for log_odds in (3, -2, -2, -2)]
    assert [row["score"] for row in records(scored_df, "doc_id")] == pytest.approx(
        expected
    )
    assert not uses_python_udf(scored_df) and "Exchange" not in physical_plan(scored_df)


def test_fits_sparse_model_with_invalid_and_noisy_labels(spark):
    texts = [
        low_quality_text(seed) if seed % 4 == 0 else prose(seed) for seed in range(240)
    ]
    label_rows = [(seed, int(seed % 4 != 0) ^ (seed % 41 == 0)) for seed in range(240)]
    labels_df = spark.createDataFrame(
        label_rows * 2 + [(None, 1), (1, None), (2, 0), (999, 1)],
        "doc_id long, quality int",
    )
    model = fit_quality_model(
        with_conflicting_columns(documents(spark, texts + [None])),
        labels_df,
        most_examples=200,
    )
    assert 0 < len(model.weights) < 80
    unseen_texts = [
        prose(1000),
        prose(1001),
        low_quality_text(1002),
        low_quality_text(1003),
        low_quality_text(1004),
        f"{prose(1005)} {low_quality_text(1005) * 50}",
    ]
    assert [
        row["doc_id"]
        for row in records(
            drop_low_quality_texts(documents(spark, unseen_texts), model), "doc_id"
        )
    ] == [0, 1]


def test_held_out_accuracy_on_sample(spark, sample):
    labels_df = queries.read_corpus_table(spark, sample, "labels")
    predictions_df = (
        queries.quality_scores(spark, sample)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    accuracy_by_class = dict(
        predictions_df.groupBy("quality")
        .agg(F.avg(F.expr("double(predicted = quality)")))
        .collect()
    )
    assert accuracy_by_class[1] >= 0.97 and accuracy_by_class[0] >= 0.9


def _reference_statistics(text: str) -> dict[str, float]:
    def duplicate_ratio(items: list) -> float:
        return (len(items) - len(set(items))) / max(len(items), 1)

    tokens = words(text)
    lines = [line for line in text.split("\n") if line]
    symbols = [char for char in "".join(tokens) if category(char)[0] not in "LMN"]
    per_character = {
        "capital_share": sum(category(char) == "Lu" for char in text),
        "digit_share": sum(category(char)[0] == "N" for char in text),
        "stop_share": sum(char in ".,。、" for char in symbols),
        "symbol_share": sum(char not in ".,。、" for char in symbols),
    }
    per_word = {
        "characters_per_word": len(text),
        "short_word_share": sum(len(word) in (2, 3) for word in tokens),
        "lone_character_share": sum(len(word) == 1 for word in tokens),
        "stutter_share": sum(left == right for left, right in pairwise(tokens)),
    }
    return {
        "words": len(tokens),
        "words_per_line": len(tokens) / max(len(lines), 1),
        **{name: count / max(len(text), 1) for name, count in per_character.items()},
        **{name: count / max(len(tokens), 1) for name, count in per_word.items()},
        "repeated_word_share": duplicate_ratio(tokens),
        "repeated_triple_share": duplicate_ratio(
            [tuple(tokens[i : i + 3]) for i in range(len(tokens))]
        ),
        "repeated_line_share": duplicate_ratio(lines),
    }


def test_fitted_model_scores_match_python_reference(spark, sample):
    def reference_score(text: str | None) -> float:
        features = _reference_statistics(text or "")
        log_odds = model.intercept
        for rule, weight in model.weights.items():
            log_odds += weight * all(
                (features[name] > threshold) == (comparison == ">")
                for name, comparison, threshold in rule
            )
        return 1 / (1 + math.exp(-log_odds))

    model = queries.quality_model(spark, sample)
    docs = queries.read_corpus_table(spark, sample, "documents").union(
        documents(spark, EDGE_CASE_TEXTS)
    )
    scored = records(score_quality(docs, model))
    assert model.weights and [row["score"] for row in scored] == pytest.approx(
        [reference_score(row["text"]) for row in scored]
    )


def test_fit_rules_raises_when_forest_splits_cannot_be_parsed(spark, monkeypatch):
    monkeypatch.setattr(rule_ensemble, "tree_paths", lambda *_: [])
    with pytest.raises(RuntimeError, match="has splits"):
        rule_ensemble.fit_rules(
            spark.range(40).selectExpr("double(id) AS size", "double(id < 20) AS label")
        )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    ids = [doc_id for doc_id in range(60) if zlib.crc32(str(doc_id).encode()) % 3 == 1][
        : len(EDGE_CASE_TEXTS)
    ]
    labels = pa.table({"doc_id": ids, "quality": [0] * len(ids)})
    input_dir = write_tables(
        tmp_path, documents=document_table(EDGE_CASE_TEXTS, ids), labels=labels
    )
    expected = [
        {"doc_id": doc_id, "held_out": True, "score": 0.5, "predicted": 1}
        for doc_id in ids
    ]
    assert records(queries.quality_scores(spark, input_dir), "doc_id") == expected


def test_filtering_preserves_row_values_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        documents(
            spark, [prose(1), prose(1), None, EDGE_CASE_TEXTS[-1]], [1, 1, 2, None]
        )
    )
    assert records(drop_low_quality_texts(docs, LOW_SYMBOL_MODEL), "doc_id") == records(
        docs.filter("text IS NOT NULL"), "doc_id"
    )
    assert drop_low_quality_texts(documents(spark, []), LOW_SYMBOL_MODEL).count() == 0
