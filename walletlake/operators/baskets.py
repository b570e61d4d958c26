"""Itemset counting and scoring over baskets: rows whose `items` array holds distinct, non-null integer codes.

Each task converts a block of baskets to an indicator matrix and counts or scores them with one matrix product.
Baskets are never exploded into item pairs, and only partial aggregates are shuffled. The data sent to every task
has at most one entry per pair of catalogue codes, regardless of the number of baskets.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlake.sources.frames import materialize

# Pickle the task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCK_ROWS = 10_000
_BLOCK_CELLS = 2**24


def _blocks(
    batches: Iterable[pa.RecordBatch], min_columns: int = 1
) -> Iterator[pa.RecordBatch]:
    """Slice batches to bound the size of a matrix with one row per basket, regardless of the number of items."""
    for batch in batches:
        num_columns = max(min_columns, len(batch["items"].flatten().unique()), 1)
        rows_per_block = max(min(_BLOCK_ROWS, _BLOCK_CELLS // num_columns), 1)
        yield from (
            batch.slice(start, rows_per_block)
            for start in range(0, len(batch), rows_per_block)
        )


def _build_indicator_matrix(baskets: pa.ListArray, items: np.ndarray) -> np.ndarray:
    """Return a boolean basket-by-item membership matrix. `items` must be sorted."""
    codes = baskets.flatten().to_numpy()
    basket_indices = np.repeat(
        np.arange(len(baskets)), baskets.value_lengths().fill_null(0).to_numpy()
    )
    item_mask = np.isin(codes, items)
    indicators = np.zeros((len(baskets), len(items)), dtype=bool)
    indicators[basket_indices[item_mask], np.searchsorted(items, codes[item_mask])] = (
        True
    )
    return indicators


def count_pairs(baskets: DataFrame) -> DataFrame:
    """Count the `baskets` containing each pair `item_a` <= `item_b`. A self-pair gives the item's own count."""

    def count_cooccurrences(batches):
        for block in _blocks(batches):
            items = np.unique(block["items"].flatten().to_numpy())
            indicators = _build_indicator_matrix(block["items"], items).astype(
                np.float32
            )
            chunk_size = max(_BLOCK_CELLS // max(len(items), 1), 1)
            for start in range(0, len(items), chunk_size):
                cooccurrences = np.triu(
                    indicators[:, start : start + chunk_size].T @ indicators[:, start:]
                ).astype(np.int64)
                a, b = np.nonzero(cooccurrences)
                pairs = {
                    "item_a": items[start + a],
                    "item_b": items[start + b],
                    "baskets": cooccurrences[a, b],
                }
                yield pa.record_batch(pairs)

    return (
        baskets.select("items")
        .mapInArrow(count_cooccurrences, "item_a bigint, item_b bigint, baskets bigint")
        .groupBy("item_a", "item_b")
        .agg(F.sum("baskets").alias("baskets"))
    )


def find_frequent_itemsets(baskets: DataFrame, min_baskets: int) -> DataFrame:
    """Return all sorted itemsets of two to four `items` found in at least `min_baskets` baskets, with exact counts.

    Uses two scans: one for the frequent pairs, and one for the larger itemsets made up only of frequent pairs.
    FP-growth has no limit on itemset size and would never finish if many baskets contained the whole catalogue.
    """
    is_frequent = F.col("baskets") >= min_baskets
    pairs = materialize(
        count_pairs(baskets).filter(is_frequent & (F.col("item_a") < F.col("item_b")))
    )
    larger_itemsets = _count_candidate_itemsets(
        baskets, np.column_stack(pairs.select("item_a", "item_b").toArrow().columns)
    )
    return pairs.select(F.array("item_a", "item_b").alias("items"), "baskets").union(
        larger_itemsets.filter(is_frequent)
    )


def _count_candidate_itemsets(baskets: DataFrame, pairs: np.ndarray) -> DataFrame:
    """Count the itemsets of size three and four whose two-item subsets all appear in `pairs`.

    For the baskets containing a pair, the Gram matrix of the later items' columns has the triple counts
    on its diagonal and the quadruple counts above it.
    """
    items = np.unique(pairs)
    successors = {
        int(a): np.sort(np.searchsorted(items, pairs[pairs[:, 0] == items[a], 1]))
        for a in range(len(items))
    }
    candidates = {
        a: {
            b: common
            for b in a_successors
            if len(
                common := np.intersect1d(
                    a_successors, successors[b], assume_unique=True
                )
            )
        }
        for a, a_successors in successors.items()
    }

    def count_extensions(batches):
        totals = {}
        for block in _blocks(batches, len(items)):
            indicators = _build_indicator_matrix(block["items"], items)
            for a, extensions in candidates.items():
                with_a = indicators[indicators[:, a]]
                for b, common in extensions.items():
                    with_both = with_a[with_a[:, b]][:, common].astype(np.float32)
                    totals[a, b] = totals.get((a, b), 0) + (
                        with_both.T @ with_both
                    ).astype(np.int64)
        for (a, b), cooccurrences in totals.items():
            c, d = np.nonzero(np.triu(cooccurrences))
            item_indices = np.broadcast_arrays(
                a, b, candidates[a][b][c], candidates[a][b][d]
            )
            yield pa.record_batch(
                [*items[np.array(item_indices)], cooccurrences[c, d]],
                names=["a", "b", "c", "d", "baskets"],
            )

    return (
        baskets.select("items")
        .mapInArrow(
            count_extensions, "a bigint, b bigint, c bigint, d bigint, baskets bigint"
        )
        .groupBy("a", "b", "c", "d")
        .agg(F.sum("baskets").alias("baskets"))
        .select(F.array_distinct(F.array("a", "b", "c", "d")).alias("items"), "baskets")
    )


def score_targets(
    baskets: DataFrame, weights: DataFrame, places: int | None = None
) -> DataFrame:
    """Compute a `score` for each `owner` and eligible `target`, optionally keeping only the top `places` per owner.

    `baskets` has one row per `owner`, with `items` and a `barred` array of targets to exclude.
    `weights` has an integer `weight` for every `item` and `target`. A score is the sum of weights over the owner's
    items; integer weights make it independent of summation order. `place` is the 1-based rank within an owner, with
    ties broken by the lower target ID. Owners without a weighted item produce no rows.
    """
    weights_table = weights.select("item", "target", "weight").toArrow()
    items, row_indices = np.unique(
        weights_table["item"].to_numpy(), return_inverse=True
    )
    targets, column_indices = np.unique(
        weights_table["target"].to_numpy(), return_inverse=True
    )
    weight_matrix = np.zeros((len(items), len(targets)))
    weight_matrix[row_indices, column_indices] = weights_table["weight"].to_numpy()

    def score_batches(batches):
        for block in _blocks(batches, max(weight_matrix.shape)):
            indicators = _build_indicator_matrix(block["items"], items)
            is_eligible = ~_build_indicator_matrix(
                block["barred"], targets
            ) & indicators.any(axis=1, keepdims=True)
            scores = np.where(is_eligible, indicators @ weight_matrix, -np.inf)
            ranked_indices = np.argsort(-scores, axis=1, kind="stable")[:, :places]
            owner_indices, ranks = np.nonzero(
                np.take_along_axis(is_eligible, ranked_indices, axis=1)
            )
            target_indices = ranked_indices[owner_indices, ranks]
            yield pa.record_batch(
                {
                    "owner": block["owner"].take(owner_indices),
                    "target": targets[target_indices],
                    "score": scores[owner_indices, target_indices].astype(np.int64),
                    "place": (ranks + 1).astype(np.int32),
                }
            )

    schema = "owner bigint, target bigint, score bigint, place int"
    return baskets.select("owner", "items", "barred").mapInArrow(score_batches, schema)
