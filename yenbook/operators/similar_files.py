"""Near-duplicate detection for staged files.

Candidate pairs come from LSH banding of MinHash values (Broder, 1997). Each band combines several records, so records
common to many files do not generate candidates on their own. Every candidate pair is then verified on all its records.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yenbook.operators.joins import Join, choose_join_strategy, lookup_join
from yenbook.session import get_shuffle_partitions
from yenbook.sources.scratch import materialize

_RECORD_COLUMNS = ("trade_date", "account_name", "amount", "currency", "content")
_NUM_MINHASHES = 256
# Maximum probability that a pair exactly at the similarity threshold matches in no band.
_MAX_FALSE_NEGATIVE_RATE = 0.001
# An edition's records are co-located, in chunks of about this size, so bands are partially aggregated before the shuffle.
_RECORDS_PER_TASK = 10_000


def find_similar_files(staged: DataFrame, min_percent: int = 80) -> DataFrame:
    """Return the pairs of file names that share at least ``min_percent`` of their distinct records.

    Files with identical record sets are grouped into one *edition* and only expanded to file names in the
    result, so a statement uploaded a thousand times is compared once. Identical pairs are always found; for
    other pairs, the false negative rate is below 0.1%.
    """
    record_hash = F.unhex(F.sha2(F.to_json(F.struct(*_RECORD_COLUMNS)), 256)).alias(
        "record"
    )
    records = materialize(staged.select("source_file", record_hash).distinct())
    digests = (F.bit_xor(F.xxhash64("record", F.lit(seed))) for seed in (1, 2))
    files = materialize(
        records.groupBy("source_file").agg(
            F.struct(*digests).alias("edition"), F.count("*").alias("size")
        )
    )
    editions = files.groupBy("edition", "size").agg(
        F.min("source_file").alias("source_file")
    )
    edition_records = lookup_join(records, editions, ["source_file"], "inner").drop(
        "source_file"
    )
    frequencies = (
        edition_records.groupBy("record")
        .agg(F.count("*").alias("editions"))
        .filter("editions > 1")
    )
    shared = materialize(
        lookup_join(edition_records, materialize(frequencies), ["record"], "inner")
    )

    join = choose_join_strategy(shared)
    overlaps = _overlaps(
        _find_candidate_pairs(edition_records, shared, min_percent), shared, join
    )
    identical = editions.selectExpr(
        "edition", "edition AS other", "size AS shared_records", "size AS either"
    )
    pairs = overlaps.filter(
        F.col("shared_records") * 100 >= F.col("either") * min_percent
    ).unionByName(identical)
    return _expand_to_file_pairs(materialize(pairs), files)


def _repartition_for_fanout(rows: DataFrame) -> DataFrame:
    """Repartition ahead of a join that may fan out, since Spark would size the tasks by their input."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession))


def _hashes_per_band(min_percent: int) -> int:
    """Return the largest band width within the false negative limit. Wider bands yield fewer false positives."""
    widths = range(1, 33)
    miss_rates = (
        (1 - (min_percent / 100) ** width) ** (_NUM_MINHASHES // width)
        for width in widths
    )
    return max(
        (
            width
            for width, miss_rate in zip(widths, miss_rates)
            if miss_rate <= _MAX_FALSE_NEGATIVE_RATE
        ),
        default=1,
    )


def _find_candidate_pairs(
    edition_records: DataFrame, shared: DataFrame, min_percent: int
) -> DataFrame:
    """Return pairs of similarly sized editions that match in a band, skipping editions with too few shared records."""
    eligible = (
        shared.groupBy("edition", "size")
        .count()
        .filter(f"count * 100 >= size * {min_percent}")
    )
    eligible_records = lookup_join(
        edition_records,
        materialize(eligible.select("edition")),
        ["edition"],
        "left_semi",
    )
    width = _hashes_per_band(min_percent)
    minhashes = (
        F.min(F.xxhash64("record", "band", F.lit(seed))) for seed in range(width)
    )
    bands = materialize(
        eligible_records.repartition(
            "edition",
            F.pmod(F.xxhash64("record"), F.ceil(F.col("size") / _RECORDS_PER_TASK)),
        )
        .withColumn(
            "band", F.explode(F.sequence(F.lit(1), F.lit(_NUM_MINHASHES // width)))
        )
        .groupBy("edition", "size", "band")
        .agg(F.xxhash64(*minhashes).alias("signature"))
        .drop("band")
    )
    pairs = (
        lookup_join(
            bands,
            bands.toDF("other", "other_size", "signature"),
            ["signature"],
            "inner",
        )
        .filter("other_size < size OR (other_size = size AND other < edition)")
        .filter(f"other_size * 100 >= size * {min_percent}")
    )
    return materialize(
        pairs.selectExpr("edition", "other", "size + other_size AS sizes").distinct()
    )


def _overlaps(candidates: DataFrame, shared: DataFrame, join: Join) -> DataFrame:
    """Compute the exact intersection and union sizes of each candidate pair's record sets."""
    edition_records = shared.select("edition", "record")
    candidate_records = lookup_join(
        _repartition_for_fanout(edition_records), candidates, ["edition"], "inner"
    )
    intersection = join(
        candidate_records,
        edition_records.toDF("other", "record"),
        ["other", "record"],
        "left_semi",
    )
    counts = intersection.groupBy("edition", "other", "sizes").agg(
        F.count("*").alias("shared_records")
    )
    return counts.selectExpr(
        "edition", "other", "shared_records", "sizes - shared_records AS either"
    )


def _expand_to_file_pairs(pairs: DataFrame, files: DataFrame) -> DataFrame:
    """Expand edition pairs into file name pairs."""
    left_files = lookup_join(
        files.selectExpr("edition", "source_file AS one"), pairs, ["edition"], "inner"
    )
    file_pairs = lookup_join(
        _repartition_for_fanout(left_files),
        files.selectExpr("edition AS other", "source_file AS two"),
        ["other"],
        "inner",
    )
    return file_pairs.filter("edition != other OR one < two").selectExpr(
        "least(one, two) AS file_a",
        "greatest(one, two) AS file_b",
        "shared_records",
        "shared_records / either AS similarity",
    )
