"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. All stages except the last preserve the ``documents`` schema.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from yenbook.llm import queries
from yenbook.llm.exact_copies import drop_exact_duplicates
from yenbook.llm.mixing import mix
from yenbook.llm.near_copies import drop_near_duplicates
from yenbook.llm.packing import pack_documents
from yenbook.llm.quality import drop_low_quality_texts
from yenbook.sources.scratch import run_materialized_stages


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality classifier trained on the labels in ``sf_dir``.

    Texts are scored without truncation, and null is treated as empty. Duplicate rows are all kept or all dropped.
    Extra columns of any name and type are preserved, and empty input produces empty output.
    """
    return drop_low_quality_texts(docs, queries.quality_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the row with the lowest id.

    Texts are compared without truncation, and null is treated as empty. Null ids sort last, and identical rows collapse
    to one. Extra columns of any name and type are preserved, and empty input produces empty output.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates by SimHash fingerprint and keep the row with the lowest id in each cluster.

    Texts are fingerprinted without truncation, and null and blank texts form one cluster. Identical rows collapse to
    one. Extra columns of any name and type are preserved, and empty input produces empty output.
    """
    return drop_near_duplicates(
        docs, shingle_words=queries.SHINGLE_WORDS, radius=queries.MAX_HAMMING_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target size, emitting each document up to three times with its original id.

    Texts are never truncated, and null and blank texts are dropped. A null source counts as a separate source, and
    duplicate rows get the same number of copies. Extra columns of any name and type are preserved, and empty input
    produces empty output.
    """
    return mix(docs, queries.MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every row, including duplicates, returning chunks with token ids and sequence positions.

    A null or empty text yields only the EOS token, and a long text spans several sequences. Null ids are kept. Only the
    id and text columns are read, and empty input produces no chunks.
    """
    return pack_documents(
        docs, queries.tokenizer_file(), queries.EOS_TOKEN_ID, queries.SEQUENCE_TOKENS
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each output stays on shared storage until the next is written."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    return run_materialized_stages(
        docs, [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
    )
