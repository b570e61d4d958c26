"""Benchmark decontamination: size-partitioned MinHash containment search with exact shingle verification.

A document contains a benchmark item if it has at least `threshold` of the item's shingles. Their Jaccard similarity
can still be tiny and depends on both sizes, so no single signature length works for all pairs. As in LSH Ensemble (Zhu
et al., VLDB 2016), documents and items are partitioned by shingle count, and the search depth for each pair of
partitions is derived from their size bounds.

Signatures are bottom-k MinHash: the k smallest shingle hashes. If a document with x shingles shares s with an item,
the smallest shared hash is missing from its signature with probability at most (1 - k/x)^s. The upper bound of the
document's partition and the lower bound of the item's determine the k that keeps this probability below `miss_rate`.

Corpus hashes, texts and shingles go through a Bloom filter before they are joined. Most non-matching rows are
therefore dropped before the shuffle, even when the benchmark or the candidate set is too large to broadcast.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletlake.llm.joins import (
    ROW_BYTES,
    broadcast_if_small,
    bloom_prefilter,
    spread_join,
)
from walletlake.llm.tables import document_key
from walletlake.llm.text import bind, spaced, map_ngrams, words
from walletlake.sources.frames import materialize

# Matching ignores case and punctuation: words are runs of letters and digits in the lowercased text.
_WORD_PATTERN = r"[\p{L}\p{N}\p{M}]+"

_PARTITIONS_PER_DOUBLING = 4


@dataclass(frozen=True)
class SearchConfig:
    """Shingle size, containment threshold, and the accepted false negative rate for pairs exactly at the threshold."""

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 <= self.miss_rate < 1
        ):
            raise ValueError(
                f"need shingle_words >= 1, 0 < threshold <= 1 and 0 <= miss_rate < 1, got {self}"
            )

    def shingles(self, combine=spaced) -> Column:
        """Return the distinct shingles of the `text` column, applying `combine` to the words of each."""
        all_words = words(F.lower("text"), _WORD_PATTERN)
        return F.array_distinct(
            bind(
                all_words,
                lambda tokens: map_ngrams(tokens, self.shingle_words, combine),
            )
        )

    def hashes(self) -> Column:
        """Return the shingle hashes in ascending order. Every prefix is a MinHash signature."""
        return F.sort_array(self.shingles(F.xxhash64))

    def needed(self, item_size: Column) -> Column:
        """Return the minimum number of shingles a document must share with an item to match."""
        return F.ceil(item_size * F.lit(self.threshold).cast("decimal(10, 9)")).cast(
            "int"
        )

    def depth(self, item_size: Column) -> Column:
        """Return the fraction of a document's hashes to search for items in the size partition of `item_size`."""
        return 1 - F.pow(
            F.lit(self.miss_rate),
            1 / (self.threshold * _partition_bound(item_size, upper=False)),
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each (`doc_id`, `item_id`) pair where the document contains the item, with its exact `containment`.

    Texts that are null or shorter than one shingle never match. The full text is searched, and shared shingles may
    occur anywhere in it. IDs may be null or duplicated: each text is evaluated independently, and duplicate document
    rows are reported once. Other columns are ignored.
    """
    return _find_matches(docs, benchmark, config).select(
        "key.doc_id", "item_id", "containment"
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, matching `item_ids` and maximum `containment`.

    Uncontaminated rows have empty `item_ids` and a containment of 0.
    """
    matches = (
        _find_matches(docs, benchmark, config)
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max("containment").alias("containment"),
        )
    )
    return (
        docs.select(document_key().alias("key"))
        .join(matches, "key", "left")
        .select(
            "key.doc_id",
            F.col("containment").isNotNull().alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.zeroifnull("containment").alias("containment"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the rows that contain no benchmark item, preserving all columns."""
    keyed = docs.select(F.struct("*").alias("row"), document_key().alias("key"))
    return keyed.join(
        _select_join_keys(materialize(_find_matches(docs, benchmark, config))),
        "key",
        "left_anti",
    ).select("row.*")


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig
) -> DataFrame:
    items = materialize(
        benchmark.select(
            F.monotonically_increasing_id().alias("item"),
            "item_id",
            config.shingles().alias("shingles"),
            config.hashes().alias("hashes"),
        )
    )
    size = F.col("size")
    items = items.withColumn("size", F.size("shingles")).filter(size > 0)
    # Prefix filtering: a match lacks at most `size - needed` item hashes, so the smallest shared one is in this prefix.
    signature = F.slice("hashes", 1, size - config.needed(size) + 1)
    max_depth, index_bytes, shingle_bytes = items.agg(
        F.zeroifnull(F.max(config.depth(size))),
        F.zeroifnull(F.sum(F.size(signature))) * ROW_BYTES,
        F.zeroifnull(
            F.sum(
                F.octet_length(spaced(F.col("shingles")))
                + size.cast("long") * ROW_BYTES
            )
        ),
    ).first()

    index = items.select(
        "item", config.depth(size).alias("depth"), F.explode(signature).alias("hash")
    )
    candidates = materialize(
        _find_candidates(docs, index, index_bytes, max_depth, config)
    )
    item_shingles = items.select(
        "item", "item_id", "size", F.explode("shingles").alias("shingle")
    )
    return _verify_candidates(docs, candidates, item_shingles, shingle_bytes, config)


def _find_candidates(
    docs: DataFrame,
    index: DataFrame,
    index_bytes: int,
    max_depth: float,
    config: SearchConfig,
) -> DataFrame:
    """Return document-item pairs whose signatures share a hash within the search depth for their size partitions."""
    hashed = docs.select(document_key().alias("key"), config.hashes().alias("hashes"))
    with_bounds = hashed.withColumn(
        "size_bound", _partition_bound(F.size("hashes"), upper=True)
    )
    signature = F.slice(
        "hashes", 1, F.ceil(F.col("size_bound") * max_depth).cast("int")
    )
    probes = with_bounds.select(
        "key", "size_bound", F.posexplode(signature).alias("rank", "hash")
    )
    return (
        spread_join(
            bloom_prefilter(probes, index, "hash"),
            index,
            index_bytes,
            on="hash",
            spread_by="key",
        )
        .filter(F.col("rank") < F.col("size_bound") * F.col("depth"))
        .select("key", "item")
        .distinct()
    )


def _verify_candidates(
    docs: DataFrame,
    candidates: DataFrame,
    item_shingles: DataFrame,
    shingle_bytes: int,
    config: SearchConfig,
) -> DataFrame:
    """Count the shared shingles of each candidate pair and keep the pairs that meet the threshold."""
    join_items = partial(
        spread_join, small=item_shingles, size_in_bytes=shingle_bytes, spread_by="key"
    )
    doc_shingles = (
        bloom_prefilter(
            docs.select(F.col("doc_id").cast("long"), "text"),
            candidates.select("key.doc_id"),
            "doc_id",
        )
        .select(document_key().alias("key"), "text")
        .join(_select_join_keys(candidates), "key", "left_semi")
        .select("key", F.explode(config.shingles()).alias("shingle"))
    )
    matched = join_items(
        bloom_prefilter(doc_shingles, item_shingles, "shingle"),
        on="shingle",
        how="left_semi",
    )
    return (
        join_items(candidates, on="item")
        .join(matched, ["key", "shingle"], "left_semi")
        .groupBy("key", "item", "item_id", "size")
        .agg(F.count("*").alias("shared"))
        .filter(F.col("shared") >= config.needed(F.col("size")))
        .select(
            "key", "item_id", (F.col("shared") / F.col("size")).alias("containment")
        )
    )


def _select_join_keys(materialized_df: DataFrame) -> DataFrame:
    return broadcast_if_small(
        materialized_df.select("key"), materialized_df.count() * ROW_BYTES
    )


def _partition_bound(size: Column, upper: bool) -> Column:
    """Return the upper or lower bound of the size partition containing `size`. Partitions grow geometrically.

    The bound is non-nullable; otherwise the optimizer would hash every text a second time just for a null check.
    """
    partition = F.floor(F.log2(size) * _PARTITIONS_PER_DOUBLING)
    return F.coalesce(
        F.pow(F.lit(2), (partition + int(upper)) / _PARTITIONS_PER_DOUBLING), F.lit(1.0)
    )
