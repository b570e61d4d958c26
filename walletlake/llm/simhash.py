"""Near-duplicate detection with SimHash (Charikar, STOC 2002), using a meet-in-the-middle search over Hamming balls.

Two fingerprints are within Hamming distance r if and only if some variant lies within half of r of both. Each distinct
fingerprint therefore emits its variants, and a single shuffle by variant co-locates all close pairs. Exact duplicates
share a fingerprint and are deduplicated first, so the number of fingerprints per variant is bounded by the size of its
Hamming ball: 65 for r = 2.
"""

from itertools import combinations, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walletlake.functions.filters import filled
from walletlake.llm.tables import document_key, materialize_and_clean_shuffle
from walletlake.llm.tasks import map_blocks, to_utf8_bytes
from walletlake.operators.components import connected_components
from walletlake.operators.split_window import key_minimum, split_window
from walletlake.session import get_shuffle_partitions
from walletlake.sources.frames import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_BITS = 64
_SEED = 42
_VOTE_BATCH_SIZE = 2**16 - 1


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's signed 64-bit SimHash: a bit is set if it is set in over half of the XXH64 shingle hashes.

    Only ASCII letters are lower-cased, and every occurrence of a shingle is counted. A text with fewer than
    `shingle_words` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(shingle_size))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, the `fingerprint` of its full text and its `component_id`.

    `component_id` is the smallest id in the row's connected component, where fingerprints are linked if they differ in
    at most `max_distance` bits. Null and empty texts have fingerprint 0 and are linked like any other. Rows with
    duplicate ids are each grouped by their own text. Null ids are skipped when choosing `component_id`, so it is null
    only if all ids in the group are null. Other columns are ignored.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    return fingerprints.join(
        _find_representatives(fingerprints, max_distance), "fingerprint"
    ).select("key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each group from `near_duplicate_groups`, with all its columns.

    Null ids sort last. Ties are broken by text hash and then by the remaining columns.
    """
    representatives = _find_representatives(
        _compute_fingerprints(docs, shingle_words), max_distance
    ).filter("is_leader")
    row_number = F.row_number().over(Window.partitionBy("leader").orderBy("rest"))
    return (
        docs.select(F.struct("*").alias("row"), document_key().alias("leader"))
        .withColumn("rest", F.col("row").dropFields("text").cast("string"))
        .withColumn("copy_no", row_number)
        .filter(F.col("copy_no") == 1)
        .join(representatives.select("leader"), "leader")
        .select("row.*")
    )


def find_near_duplicate_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (`source`, `target`) between distinct fingerprints within `max_distance` bits of each other.

    Fingerprints that share a variant are linked to the one nearest to that variant instead of pairwise. If any two
    are close through this variant, both are also close to the nearest one, so the connected components are exactly
    the same as with all close pairs.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError(
            f"the balls are only small enough for distances from 0 to 6, got {max_distance}"
        )
    bit_flips = (
        bits
        for n_bits in range((max_distance + 1) // 2 + 1)
        for bits in combinations(range(_BITS), n_bits)
    )
    masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_flips], np.uint64
    ).view(np.int64)
    mask_array = F.lit(masks)

    # Carry only the mask index to reduce shuffle size; the fingerprint can be recovered from it and the variant.
    variants = fingerprints.select(
        "fingerprint", F.posexplode(mask_array).alias("flip", "mask")
    ).select(F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"), "flip")
    return (
        variants.withColumn(
            "nearest", F.min("flip").over(Window.partitionBy("variant"))
        )
        .filter(F.col("flip") != F.col("nearest"))
        .select(
            *(
                F.col("variant").bitwiseXOR(mask_array[F.col(name)]).alias(name)
                for name in ("flip", "nearest")
            )
        )
        .select(
            F.least("flip", "nearest").alias("source"),
            F.greatest("flip", "nearest").alias("target"),
        )
        .distinct()
        .filter(
            F.bit_count(F.col("source").bitwiseXOR(F.col("target"))) <= max_distance
        )
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, got {shingle_words}")

    def fingerprint_block(block):
        return (
            block["doc_id"],
            block["text_hash"],
            [fingerprint(text, shingle_words) for text in to_utf8_bytes(block["text"])],
        )

    keyed_df = docs.select(document_key().alias("key"), "text").select("key.*", "text")
    fingerprints = materialize(
        map_blocks(
            keyed_df, fingerprint_block, "doc_id long, text_hash long, fingerprint long"
        )
    )
    return fingerprints.select(
        F.struct("doc_id", "text_hash").alias("key"), "fingerprint"
    )


def _find_representatives(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct `fingerprint` with the key of its group's representative document (`leader`).

    `is_leader` marks the representative's own fingerprint.
    """
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("is_nameless"), "key")
    distinct_df = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(
        materialize_and_clean_shuffle(
            find_near_duplicate_pairs(distinct_df, max_distance)
        )
    )
    labelled_df = materialize(
        distinct_df.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
    )

    # Groups can be very large, so salt them to avoid skew. An unlinked fingerprint forms its own group.
    grouped_df = labelled_df.withColumn("group", F.coalesce("component", "fingerprint"))
    salt = F.when(
        filled("component"),
        F.pmod(
            F.hash("fingerprint"),
            F.lit(get_shuffle_partitions(fingerprints.sparkSession)),
        ),
    )
    return split_window(
        grouped_df,
        ["group"],
        salt,
        ["fingerprint"],
        overall=key_minimum(F.col("first")),
    ).select(
        "fingerprint",
        F.col("overall.key").alias("leader"),
        (F.col("overall") == F.col("first")).alias("is_leader"),
    )
