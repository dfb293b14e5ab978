"""Size-limited sampling for model training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yenbook.llm.columns import pack_row, uniform_from_hash, unpack_row
from yenbook.operators.joins import broadcast_if_small
from yenbook.sources.scratch import materialize


def bounded_sample(df: DataFrame, key: str, max_rows: int, seed: int) -> DataFrame:
    """Sample up to ``max_rows`` rows in a pseudo-random order based on key hash, independent of partitioning.

    Rows whose hash is too high to be sampled are filtered out within each partition, so only about twice the sample
    size is sorted.
    """
    hashed = pack_row(df, draw=uniform_from_hash(F.lit(seed), key))
    candidates = hashed.filter(F.col("draw") * df.count() < 2 * max_rows + 100)
    return unpack_row(
        (hashed if candidates.isEmpty() else candidates)
        .orderBy("draw", "row")
        .limit(max_rows)
    )


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    key: str,
    text: str,
    max_keys: int,
    seed: int,
) -> DataFrame:
    """Sample up to ``max_keys`` keys by hash and return the ``key``, ``text`` and ``label`` of their documents.

    Labels other than 0 or 1 are ignored. A key is eligible only if it has a document and its labels all agree.
    """
    valid_labels = labels.select(
        F.col(key).alias("key"), F.col(label).cast("double").alias("label")
    ).filter("label IN (0, 1)")
    consistent_labels = (
        valid_labels.groupBy("key")
        .agg(F.avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    sampled_labels = bounded_sample(
        materialize(consistent_labels.join(texts, "key", "left_semi")),
        "key",
        max_keys,
        seed,
    )
    return texts.join(broadcast_if_small(materialize(sampled_labels)), "key")
