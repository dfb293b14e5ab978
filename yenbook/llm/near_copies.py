"""Near-duplicate detection with SimHash (Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yenbook.functions.text import ColumnOrName
from yenbook.llm.columns import let, lower_ascii, pack_row, unpack_row, extract_words
from yenbook.llm.pivot_tables import find_near_duplicate_edges
from yenbook.operators.components import find_component_roots
from yenbook.operators.joins import broadcast_if_small, lookup_join
from yenbook.sources.scratch import materialize

# Each addition counts eight bit positions in packed one-byte counters, which 127 hashes cannot overflow.
_LOWEST_BIT_OF_EACH_BYTE = 0x0101010101010101
_HASHES_PER_CHUNK = 127


def simhash(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Compute the full text's 64-bit SimHash. A bit is 1 if it is set in the XXH64 of more than half of the shingles.

    A shingle is ``shingle_words`` consecutive ASCII-lowercased words joined by spaces; every occurrence is counted.
    A shorter text forms a single shingle. Null texts and texts without words have a fingerprint of 0.
    """
    zero = F.lit(0).cast("bigint")

    def add_bit_counts(bit_counts: Column, hashes: Column) -> Column:
        def count_packed_bits(shift: int) -> Column:
            return F.aggregate(
                hashes,
                zero,
                lambda acc, x: acc
                + F.shiftright(x, shift).bitwiseAND(_LOWEST_BIT_OF_EACH_BYTE),
            )

        def unpack_count(packed_counts: Column, bit: Column) -> Column:
            return F.call_function(
                "shiftright", F.get(packed_counts, bit % 8), bit - bit % 8
            ).bitwiseAND(255)

        packed_counts = F.array(*map(count_packed_bits, range(8)))
        return let(
            packed_counts,
            lambda packed: F.transform(
                bit_counts, lambda count, bit: count + unpack_count(packed, bit)
            ),
        )

    def compute_fingerprint(words: Column) -> Column:
        n_shingles = F.greatest(F.size(words) - shingle_words + 1, F.lit(1))

        def hash_shingle(pos: Column) -> Column:
            return F.xxhash64(
                F.concat_ws(
                    " ",
                    *(F.get(words, pos + offset) for offset in range(shingle_words))
                )
            )

        def accumulate_chunk(bit_counts: Column, start: Column) -> Column:
            positions = F.sequence(
                start, F.least(start + _HASHES_PER_CHUNK, n_shingles) - 1
            )
            return let(
                F.transform(positions, hash_shingle),
                lambda hashes: add_bit_counts(bit_counts, hashes),
            )

        def get_majority_bit(count: Column, bit: Column) -> Column:
            return F.call_function(
                "shiftleft", (count * 2 > n_shingles).cast("bigint"), bit
            )

        chunk_starts = F.sequence(F.lit(0), n_shingles - 1, F.lit(_HASHES_PER_CHUNK))
        bits = F.transform(
            F.aggregate(chunk_starts, F.array_repeat(zero, 64), accumulate_chunk),
            get_majority_bit,
        )
        return F.when(
            F.size(words) > 0,
            F.aggregate(bits, zero, lambda mask, bit: mask.bitwiseOR(bit)),
        ).otherwise(zero)

    return let(extract_words(lower_ascii(text)), compute_fingerprint)


def find_near_duplicate_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    radius: int = 2,
) -> DataFrame:
    """Return each row's integer ``key``, ``fingerprint`` and ``component_id``. Only the key and text columns are read.

    Fingerprints within Hamming distance ``radius`` are linked, and each connected component is identified by its
    minimum key. Null and empty texts are linked like any other, and duplicate rows are preserved. Rows with a null
    key create no edges: they are assigned to the component containing their exact fingerprint, or get a null
    ``component_id`` if there is none. Empty input returns no rows.
    """
    fingerprints = materialize(
        docs.select(
            F.col(key).alias("key"), simhash(text, shingle_words).alias("fingerprint")
        )
    )
    return _with_components(fingerprints, radius).select(
        F.col("key").alias(key), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    radius: int = 2,
) -> DataFrame:
    """Keep documents that have the minimum key in their ``find_near_duplicate_groups`` component, or no component.

    Rows with the same key and text are deduplicated, and retained rows are unchanged. The input is scanned again,
    but fingerprints are not recomputed.
    """
    identity = F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"))
    fingerprints = materialize(
        docs.select(
            identity.alias("identity"),
            simhash(text, shingle_words).alias("fingerprint"),
        )
    )
    components = _with_components(
        fingerprints.withColumn("key", F.col("identity.key")), radius
    )
    should_keep = F.max(F.expr("component_id IS NULL OR component_id <=> key")).alias(
        "stays"
    )
    keep_flags = components.groupBy("identity").agg(
        should_keep, F.count("*").alias("rows")
    )
    duplicates = materialize(keep_flags.filter("rows > 1 OR NOT stays"))

    rows = pack_row(docs, identity=identity)
    deduplicated = lookup_join(
        rows, duplicates.select("identity"), ["identity"], "left_anti"
    )
    exact_duplicate_ids = duplicates.filter("stays").select("identity")
    if not exact_duplicate_ids.isEmpty():
        exact_duplicates = lookup_join(
            rows, exact_duplicate_ids, ["identity"], "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            exact_duplicates.groupBy("identity").agg(
                F.min_by("row", F.to_json("row")).alias("row")
            )
        )
    return unpack_row(deduplicated)


def _with_components(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Add ``component_id``, first collapsing identical fingerprints into one node identified by their minimum key."""
    nodes = fingerprints.groupBy("fingerprint").agg(
        F.min("key").cast("bigint").alias("node"), F.count("*").alias("rows")
    )
    nodes = materialize(nodes.filter("node IS NOT NULL"))
    roots = find_component_roots(
        find_near_duplicate_edges(nodes, radius), "node", "other"
    )
    root_lookup = nodes.join(broadcast_if_small(roots), "node", "left").filter(
        "rows > 1 OR root IS NOT NULL"
    )
    root_lookup = materialize(
        root_lookup.selectExpr("fingerprint", "coalesce(root, node) AS root")
    )
    return lookup_join(fingerprints, root_lookup, ["fingerprint"]).withColumn(
        "component_id", F.coalesce("root", "key")
    )
