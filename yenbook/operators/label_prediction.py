"""Category and segment prediction for unlabelled entries.

The model is a decision list (Yarowsky, 1994). Each entry has *features*, such as its account or a word in its
description. Training records each feature's most frequent label and a confidence score, and an entry's
highest-confidence feature determines the prediction. The model is a table joined to the entries, so it scales to
all payees and accounts in the ledger, whereas a vector model would need fixed-width feature hashing.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yenbook.frames import spread
from yenbook.functions.dates import date_literal
from yenbook.functions.text import ColumnOrName, null_to_empty
from yenbook.operators.joins import lookup_join
from yenbook.session import BLOCKING_KEYS_PER_TASK, option
from yenbook.sources.scratch import materialize

# Added to every entry, so that one with only unseen features falls back to the most frequent label.
_BIAS_FEATURE = ""
# Smoothing pseudocount of misses per feature, which lowers the confidence of features seen only once or twice.
_PRIOR_MISSES = 2


def _make_feature(feature_type: str, *values: ColumnOrName) -> Column:
    return F.concat_ws("\t", F.lit(feature_type), *values)


def _words() -> Column:
    """Tokenize the description into distinct words. Digits are dropped because receipt numbers are not predictive."""
    return F.array_distinct(
        F.regexp_extract_all(
            F.lower(null_to_empty("content")), F.lit(r"[\p{L}\p{M}]+"), 0
        )
    )


def _amount_bucket() -> Column:
    return F.floor(F.log1p(F.abs("jpy_amount"))).cast("string")


def predict_categories(ledger: DataFrame, train_before: date) -> DataFrame:
    """Return a ``predicted_id`` for each entry outside the training set. Category names are not used as features."""
    words_with_flow = F.transform(
        _words(), lambda word: _make_feature("word", word, "flow_type")
    )
    attribute_features = F.array(
        _make_feature("account", "account_name", "flow_type"),
        _make_feature("size", "flow_type", "currency", _amount_bucket()),
    )
    features = F.concat(_words(), words_with_flow, attribute_features)
    return predict_labels(ledger, "category_id", "predicted_id", features, train_before)


def predict_segments(ledger: DataFrame, train_before: date) -> DataFrame:
    """Return a ``predicted_segment`` for each entry outside the training set."""
    features = F.array(
        _make_feature("account", "account_name"),
        _make_feature("category", "category_name"),
    )
    return predict_labels(
        ledger, "segment", "predicted_segment", features, train_before
    )


def predict_labels(
    ledger: DataFrame, label: str, prediction: str, features: Column, train_before: date
) -> DataFrame:
    """Train on the labelled entries dated before ``train_before`` and predict ``label`` for all other entries.

    ``usage`` is ``test`` for a later entry that has a label and ``fill`` for any entry without one.
    ``confidence`` is the smoothed training precision of the selected feature. It is null, like the prediction,
    only if the training set is empty.
    """
    is_training = _is_training_example(label, train_before)
    feature = F.explode(F.array_append(features, _BIAS_FEATURE)).alias("clue")
    label_counts = (
        spread(ledger.filter(is_training))
        .select(feature, label)
        .groupBy("clue", label)
        .count()
    )
    rules = label_counts.groupBy("clue").agg(
        F.min_by(label, F.struct(F.negative("count"), label)).alias("proposal"),
        (F.max("count") / (F.sum("count") + _PRIOR_MISSES)).alias("confidence"),
    )
    entry_features = spread(ledger.filter(~is_training)).select("id", label, feature)
    tasks = _estimate_task_count(entry_features)
    # Both the rule join and the per-entry aggregation sort the features, so bound the partition size for each.
    candidates = lookup_join(
        entry_features, materialize(rules), ["clue"], tasks=tasks
    ).repartition(tasks, "id")
    best_rules = candidates.groupBy("id", label).agg(
        F.max(F.struct("confidence", "proposal")).alias("rule")
    )
    usage = F.when(F.isnull(label), "fill").otherwise("test").alias("usage")
    return best_rules.select(
        "id", usage, label, F.col("rule.proposal").alias(prediction), "rule.confidence"
    )


def _estimate_task_count(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(
        math.ceil(df.count() / option(spark, BLOCKING_KEYS_PER_TASK)),
        spark.sparkContext.defaultParallelism,
    )


def _is_training_example(label: str, train_before: date) -> Column:
    return F.isnotnull(label) & (F.col("trade_date") < date_literal(train_before))


def prediction_accuracy(
    predictions: DataFrame,
    ledger: DataFrame,
    label: str,
    prediction: str,
    train_before: date,
) -> DataFrame:
    """Return one row with the test set ``accuracy`` and that of a majority-class baseline."""
    examples = ledger.filter(_is_training_example(label, train_before))
    majority_label = (
        examples.groupBy(label)
        .count()
        .agg(F.min_by(label, F.struct(F.negative("count"), label)))
        .scalar()
    )
    test_predictions = predictions.filter(F.col("usage") == "test").withColumn(
        "commonest", majority_label
    )
    return test_predictions.selectExpr(
        "count(*) AS test_entries",
        f"avg(int({prediction} = {label})) AS accuracy",
        f"avg(int(commonest = {label})) AS baseline_accuracy",
    )
