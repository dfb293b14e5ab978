"""Queries that run the corpus operators on a directory of Parquet tables, using production settings.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

import os
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yenbook.functions.text import null_to_empty
from yenbook.llm.exact_copies import find_exact_duplicate_groups
from yenbook.llm.html_text import extract_text
from yenbook.llm.licenses import scan_licenses
from yenbook.llm.manifests import ManifestSpec, build_manifest, build_proofs
from yenbook.llm.mixing import MixConfig, round_robin_weights, plan_mix
from yenbook.llm.near_copies import find_near_duplicate_groups
from yenbook.llm.neighbours import build_index, search
from yenbook.llm.packing import pack_documents
from yenbook.llm.pseudonyms import pseudonymize
from yenbook.llm.quality import (
    DEFAULT_QUALITY_THRESHOLD,
    fit_quality_model,
    score_quality,
)
from yenbook.llm.repetitions import find_runs
from yenbook.llm.rule_ensemble import RuleEnsemble
from yenbook.llm.sharding import assign_shards, uniform_shard_weights, shard_for_key
from yenbook.llm.toxicity import (
    DEFAULT_TOXICITY_THRESHOLD,
    fit_toxicity_model,
    score_toxicity,
)
from yenbook.sources.tables import table_path

NUM_SHARDS = 8
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
SEQUENCE_TOKENS = 2048
EOS_TOKEN_ID = 1
MIX_CONFIG = MixConfig(round_robin_weights([5, 2, 1]), budget=1.0, most_copies=3)
MANIFEST_SPEC = ManifestSpec(
    ("doc_id", "source", "lang", "n_chars", "text"), key="doc_id", group="lang"
)

# Spark config key for the pseudonymization secret. The demo secret is public and provides no protection.
PSEUDONYM_SECRET_CONF = "spark.yenbook.pseudonymSecret"
_DEMO_SECRET = "trial"

EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, sha256(plain) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS plain FROM documents)
WINDOW copies AS (PARTITION BY plain)
"""


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def tokenizer_file(folder: str | None = None) -> str:
    """Return the path of the byte-level BPE tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def is_held_out() -> Column:
    """Return whether a document is in the holdout set, the third of the corpus reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def quality_model(spark: SparkSession, folder: str) -> RuleEnsemble:
    """Train the quality model on the labels in ``folder``, excluding the holdout set."""
    labels = read_corpus_table(spark, folder, "labels").filter(~is_held_out())
    return fit_quality_model(read_corpus_table(spark, folder, "documents"), labels)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum, plus its assignment after adding one shard."""
    text = null_to_empty("text")
    manifest = read_corpus_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("bigint") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded = assign_shards(manifest, uniform_shard_weights(NUM_SHARDS))
    return sharded.withColumn(
        "grown_shard", shard_for_key("doc_id", uniform_shard_weights(NUM_SHARDS + 1))
    )


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with PII pseudonymized, along with the pseudonyms used."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    if not spark.conf.get(PSEUDONYM_SECRET_CONF, None):
        warnings.warn(
            f"anyone can undo these pseudonyms, because {PSEUDONYM_SECRET_CONF} is not set",
            stacklevel=2,
        )
    pseudonymized = pseudonymize(
        docs, spark.conf.get(PSEUDONYM_SECRET_CONF, _DEMO_SECRET)
    )
    return pseudonymized.withColumn("n_replaced", F.size("pseudonyms"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scored = score_quality(
        read_corpus_table(spark, folder, "documents"), quality_model(spark, folder)
    )
    predicted = (F.col("score") >= DEFAULT_QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its connected component of near-duplicates."""
    docs = read_corpus_table(spark, folder, "documents")
    groups = find_near_duplicate_groups(
        docs, shingle_words=SHINGLE_WORDS, radius=MAX_HAMMING_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document chunk's position in the packed sequences and a checksum of its token ids."""
    chunks = pack_documents(
        read_corpus_table(spark, folder, "documents"),
        tokenizer_file(),
        EOS_TOKEN_ID,
        SEQUENCE_TOKENS,
    )
    return chunks.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each vector whose id is divisible by 100."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    return search(
        build_index(embeddings), embeddings.filter(F.col("vec_id") % 100 == 0), k=10
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each web page's title and visible text."""
    return extract_text(
        read_corpus_table(spark, folder, "pages").select("page_id", "url", "html")
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licence labels and the first and last positions matching any of the four base phrases."""
    scanned = scan_licenses(read_corpus_table(spark, folder, "documents"))
    base_matches = F.filter(
        "detections", lambda detection: detection["evidence"] == "base"
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("bigint").alias("n_base"),
        F.array_min(base_matches["start"]).cast("bigint").alias("first_word"),
        F.array_max(base_matches["start"]).cast("bigint").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(base_matches["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join(
            F.sort_array(F.array_union(base_matches["label"], "licenses")), ","
        ).alias("labels"),
        "score",
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group, after normalizing whitespace."""
    groups = find_exact_duplicate_groups(read_corpus_table(spark, folder, "documents"))
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    plan = plan_mix(read_corpus_table(spark, folder, "documents"), MIX_CONFIG)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def repeated_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's periodic word runs and its text with each run collapsed to one period."""
    return find_runs(
        read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    ).drop("text")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and whether it is in the 20% holdout set."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity_model(
        docs, read_corpus_table(spark, folder, "labels").filter(~held_out)
    )
    predicted = (
        (F.col("score") >= DEFAULT_TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's digest, its language and corpus digests, and the inclusion proof linking them."""
    return build_proofs(
        build_manifest(read_corpus_table(spark, folder, "documents"), MANIFEST_SPEC)
    )
