"""Toxicity scoring with averaged subword embeddings; see ``subword_bags`` for the model.

Executors tokenize the examples into subwords, and an aggregation selects the vocabulary. The driver trains the model
from each example's relative subword frequencies; raw text is never collected. The model is a few hundred kilobytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yenbook.llm.arrow_texts import slice_by_bytes
from yenbook.llm.columns import pack_row, unpack_row, with_struct_fields
from yenbook.llm.samples import sample_labelled_texts
from yenbook.llm.subword_bags import (
    Bags,
    SubwordModel,
    SubwordConfig,
    TrainingConfig,
    Vocabulary,
    build_bags,
    train,
)
from yenbook.llm.workers import map_texts, release_memory
from yenbook.sources.scratch import materialize
from yenbook.workers import map_batches

DEFAULT_TOXICITY_THRESHOLD = 0.5

# Tokenization produces about three subwords per byte of text.
_BYTES_PER_STEP = 2**19


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    key_col: str = "doc_id",
    text_col: str = "text",
    max_examples: int = 20_000,
    vocabulary_size: int = 2048,
    subwords: SubwordConfig = SubwordConfig(),
    config: TrainingConfig = TrainingConfig(),
) -> SubwordModel:
    """Train a classifier that predicts ``label_col`` (1: toxic, 0: non-toxic) from a document's full text alone.

    At most ``max_examples`` labelled keys are sampled by key hash, so the model does not depend on how the tables
    are partitioned. The ``vocabulary_size`` subwords most associated with toxic texts get embeddings, and the
    driver holds at most that many values per example.

    Null keys, other label values and keys with conflicting labels are skipped. Duplicate keys are deduplicated to their
    minimum text, and null texts are treated as empty. Other columns are not read. Unless both classes are present,
    the model always predicts the smoothed toxic rate, which is 0.5 for empty tables.
    """
    labelled = sample_labelled_texts(
        docs, labels, label_col, key_col, text_col, max_examples, config.seed
    )
    examples = materialize(
        labelled.groupBy("key", F.expr("int(label) AS label")).agg(
            F.min("text").alias("text")
        )
    )
    hashes, chi_squared = _select_toxic_subwords(examples, subwords, vocabulary_size)
    vocabulary = Vocabulary(subwords, hashes)
    return train(
        vocabulary, chi_squared, *_collect_training_data(examples, vocabulary), config
    )


def score_toxicity(
    docs: DataFrame, model: SubwordModel, text_col: str = "text"
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 to each document, in one pass without a shuffle.

    Texts are not truncated. Null, empty and wordless texts are scored from the softmax biases alone. Identical texts
    get the same score, duplicate rows are kept, and empty input gives empty output. Other columns pass through,
    except that an existing ``score`` column is replaced.
    """
    return with_struct_fields(
        docs, F.struct(_toxicity_score(docs, model, text_col).alias("score"))
    )


def drop_toxic_texts(
    docs: DataFrame,
    model: SubwordModel,
    text_col: str = "text",
    threshold: float = DEFAULT_TOXICITY_THRESHOLD,
) -> DataFrame:
    """Return the documents that ``score_toxicity`` scores below ``threshold``, with their columns unchanged."""
    return unpack_row(
        score_toxicity(pack_row(docs, text=F.col(text_col)), model).filter(
            F.col("score") < threshold
        )
    )


def _toxicity_score(docs: DataFrame, model: SubwordModel, text_col: str) -> Column:
    return map_texts(
        docs.sparkSession,
        text_col,
        lambda texts: pa.array(model.probabilities(texts)[:, 1]),
        "double",
    )


def _select_toxic_subwords(
    examples: DataFrame, subwords: SubwordConfig, top_k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and chi-squared scores of the subwords most significantly overrepresented in toxic texts."""
    [(num_examples, toxic_rate)] = examples.agg(F.count("*"), F.avg("label")).collect()
    if toxic_rate in (None, 0, 1):
        return np.zeros(0, np.int32), np.zeros(0)
    count_batch = partial(_count_document_frequencies, subwords=subwords)
    partial_counts = map_batches(
        examples.drop("key"), count_batch, "hash int, holders int, toxic int"
    )
    doc_freq = F.sum("holders")
    # Smooth the document frequency by 2 so that subwords from a single toxic text do not appear significant.
    variance = (
        (doc_freq + 2)
        * (1 - doc_freq / (num_examples + 1))
        * toxic_rate
        * (1 - toxic_rate)
    )
    excess = F.greatest(F.sum("toxic") - doc_freq * toxic_rate, F.lit(0.0))
    scored = partial_counts.groupBy("hash").agg(
        (excess**2 / variance).alias("evidence")
    )
    selected = (
        scored.filter("evidence > 0")
        .orderBy(F.desc("evidence"), "hash")
        .limit(top_k)
        .toArrow()
    )
    return selected["hash"].to_numpy(), selected["evidence"].to_numpy()


def _count_document_frequencies(
    examples: pa.RecordBatch, subwords: SubwordConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each subword's overall and toxic document frequencies, one chunk of examples at a time."""
    for chunk in slice_by_bytes(examples["text"], _BYTES_PER_STEP):
        bags = build_bags(examples["text"][chunk], subwords)
        hashes, subword_indices, totals = np.unique(
            bags.columns, return_inverse=True, return_counts=True
        )
        toxic = np.bincount(
            subword_indices, examples["label"].to_numpy()[chunk][bags.rows]
        )
        yield pa.record_batch(
            [arr.astype(np.int32) for arr in (hashes, totals, toxic)],
            ["hash", "holders", "toxic"],
        )
    release_memory()


def _collect_training_data(
    examples: DataFrame, vocabulary: Vocabulary
) -> tuple[Bags, np.ndarray]:
    """Collect the examples' subword bags and labels to the driver, ordered pseudo-randomly by key hash."""
    encode = partial(_encode_bags, vocabulary=vocabulary)
    bag = map_texts(
        examples.sparkSession,
        "text",
        encode,
        "array<struct<subword: int, share: float>>",
    )
    table = (
        examples.select(F.xxhash64("key").alias("draw"), "label", bag.alias("bag"))
        .toArrow()
        .sort_by("draw")
    )
    bag_array = table["bag"].combine_chunks()
    coo_arrays = (
        arr.to_numpy()
        for arr in (bag_array.value_parent_indices(), *bag_array.flatten().flatten())
    )
    return Bags(len(bag_array), *coo_arrays), table["label"].to_numpy()


def _encode_bags(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    bags = vocabulary.bags(texts)
    fields = [bags.columns.astype(np.int32), bags.shares.astype(np.float32)]
    offsets = np.searchsorted(bags.rows, np.arange(bags.texts + 1))
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["subword", "share"])
    )
