"""Sharding by balanced label propagation (Ugander and Backstrom, WSDM 2013), using only DataFrame operations.

Shard capacities differ by at most one row. Linked documents are initially distributed evenly. Each iteration joins
them to their neighbours' shards and proposes a move to the shard that minimises the cut weight. Quotas per shard pair
accept the best moves that fit within capacity. Unlinked documents can go in any shard, so they fill the remaining
capacity at the end. Only counts per shard pair are collected to the driver, and no text is shuffled.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate, count, pairwise, takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletlake.operators.split_window import split_window, sum_before
from walletlake.session import get_shuffle_partitions
from walletlake.sources.frames import materialize

MAX_STEPS = 12

_GROUP_WEIGHT = 2**20
_INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2
_SIZE_CLASSES_PER_E = 8
_MAX_BUCKET_BITS = 12

# The only columns available to match a shard assignment back to its row.
_SIGNATURE_COLUMNS = ("doc_id", "n_bytes", "text_crc32")

ShardPair = tuple[int, int]


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    links: DataFrame | None = None,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Return each row's `doc_id`, the `n_bytes` and `text_crc32` of its text, its `shard` and its `slot` in that shard.

    Shard row counts differ by at most one. Slots are consecutive from 0 and assigned in pseudorandom order. `links`
    has `source` and `target` id columns and an optional positive integer `weight`; by default, duplicate texts are
    linked. Balanced row counts take priority, so a group that doesn't fit is split across shards.

    Null text is treated as empty. Rows with a null or duplicate id can't be referenced by a link, so they are assigned
    as unlinked rows, in arbitrary order. Without such rows, the result is independent of the input partitioning.
    Other columns are ignored.
    """
    if n_shards < 1:
        raise ValueError(f"there must be at least one shard, got {n_shards}")
    metadata = _extract_metadata(docs)
    capacity = _split_evenly(metadata.count(), n_shards)
    nodes = metadata.filter(F.col("node").isNotNull())
    edges = materialize(
        _symmetrize_links(
            _link_duplicate_texts(nodes)
            if links is None
            else _filter_valid_links(links, nodes)
        )
    )
    labels, free_capacity = _propagate_labels(edges, capacity, max_steps)

    labelled_df = materialize(metadata.join(labels, "node", "left"))
    assigned_df = labelled_df.filter("shard IS NOT NULL").unionByName(
        _assign_unlinked(labelled_df.filter("shard IS NULL"), free_capacity)
    )
    rehashed_df = materialize(assigned_df.withColumn("lot", F.xxhash64("lot")))
    return _add_row_numbers(rehashed_df, within=["shard"]).select(
        "doc_id", "n_bytes", "text_crc32", "shard", F.col("number").alias("slot")
    )


def write_shards(docs: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write the documents as Parquet to the new directory `path`, partitioned by shard and sorted by slot.

    `assignment` is the output of `assign_shards` for the same documents. Every row is written exactly once: rows with
    a null or duplicate id are matched to the slots for that id and text in arbitrary order. Empty input produces no
    partition directories. Existing `shard` or `slot` columns are replaced.
    """
    slots = materialize(assignment)
    unique_ids = _select_unique_ids(slots)
    rows = docs.drop("shard", "slot").select(
        F.struct("*").alias("row"), *_signature_columns()
    )

    def number_ambiguous_rows(df: DataFrame) -> DataFrame:
        key_columns = {
            "look": F.struct(*_SIGNATURE_COLUMNS),
            "lot": F.xxhash64(F.monotonically_increasing_id()),
        }
        return _add_row_numbers(
            materialize(
                df.withColumns(key_columns).join(unique_ids, "doc_id", "left_anti")
            ),
            within=["look"],
        )

    unique_df = rows.join(slots.join(unique_ids, "doc_id", "left_semi"), "doc_id")
    ambiguous_df = number_ambiguous_rows(rows).join(
        number_ambiguous_rows(slots), ["look", "number"]
    )
    assigned_df = unique_df.select("row", "shard", "slot").union(
        ambiguous_df.select("row", "shard", "slot")
    )
    assigned_df.select("row.*", "shard", "slot").orderBy(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def allocate_quotas(
    demand: Mapping[ShardPair, int],
    room: Sequence[int],
    indifferent: Mapping[ShardPair, int],
) -> Counter[ShardPair]:
    """Return the number of moves allowed per (source, target) shard pair without exceeding any shard's capacity.

    Requested moves that form a cycle of two or three shards need no free capacity. The rest share their target's free
    capacity (`room`) proportionally. Any still unmet are swapped against zero-gain moves (`indifferent`) in the
    opposite direction.
    """
    quotas, unmet, room = Counter(), Counter(dict(sorted(demand.items()))), list(room)

    def allocate(pairs: list[ShardPair], n_moves: int) -> None:
        for pair in pairs:
            quotas[pair] += n_moves
            unmet[pair] -= n_moves

    for intermediates in ([()], [(shard,) for shard in range(len(room))]):
        for pair in +unmet:
            for via in takewhile(lambda _, pair=pair: unmet[pair], intermediates):
                cycle = list(pairwise([*pair, *via, pair[0]]))
                allocate(cycle, min(unmet[edge] for edge in cycle))

    inbound_demand = Counter()
    for (_, target), n_requested in unmet.items():
        inbound_demand[target] += n_requested
    for (source, target), n_requested in (+unmet).items():
        share = min(
            n_requested, -(-room[target] * n_requested // inbound_demand[target])
        )
        room[target] -= share
        inbound_demand[target] -= n_requested
        allocate([(source, target)], share)
        allocate(
            [(source, target), (target, source)],
            min(n_requested - share, indifferent.get((target, source), 0)),
        )
    return +quotas


def _split_evenly(total: int, n_shards: int) -> list[int]:
    return [total // n_shards + (shard < total % n_shards) for shard in range(n_shards)]


def _text_bytes() -> Column:
    return F.coalesce("text", F.lit("")).cast("binary")


def _signature_columns() -> list[Column]:
    values = F.col("doc_id"), F.octet_length(_text_bytes()), F.crc32(_text_bytes())
    return [
        value.cast("long").alias(name)
        for name, value in zip(_SIGNATURE_COLUMNS, values)
    ]


def _select_unique_ids(df: DataFrame) -> DataFrame:
    return materialize(
        df.groupBy("doc_id").count().filter(F.col("count") == 1).select("doc_id")
    )


def _extract_metadata(docs: DataFrame) -> DataFrame:
    """Return per-row metadata without the text. `node` is the id if unique, and `lot` is a pseudorandom sort key."""
    text_hash = F.xxhash64(_text_bytes()).alias("text_hash")
    row_id = F.monotonically_increasing_id().alias("serial")
    signatures = materialize(docs.select(*_signature_columns(), text_hash, row_id))
    metadata = signatures.join(
        _select_unique_ids(signatures).withColumn("node", F.col("doc_id")),
        "doc_id",
        "left",
    )
    sort_key = F.when(
        F.col("node").isNull(), F.xxhash64("serial", "text_hash")
    ).otherwise(F.xxhash64("node"))
    return materialize(metadata.withColumn("lot", sort_key).drop("serial"))


def _link_duplicate_texts(nodes: DataFrame) -> DataFrame:
    """Link duplicate texts to their group's smallest id. Groups have equal total weight, so large ones can't dominate."""
    text_keys = ["text_hash", "text_crc32", "n_bytes"]
    groups = nodes.groupBy(*text_keys).agg(
        F.min("node").alias("target"), F.count("*").alias("copies")
    )
    return nodes.join(
        materialize(groups.filter(F.col("copies") > 1)), text_keys
    ).select(
        F.col("node").alias("source"),
        "target",
        F.ceil(_GROUP_WEIGHT / F.col("copies")).alias("weight"),
    )


def _filter_valid_links(links: DataFrame, nodes: DataFrame) -> DataFrame:
    weighted_links = (
        links if "weight" in links.columns else links.withColumn("weight", F.lit(1))
    )
    valid_links = weighted_links.select(
        *(F.col(name).cast("long") for name in ("source", "target", "weight"))
    )
    for endpoint in ("source", "target"):
        valid_links = valid_links.join(
            nodes.select(F.col("node").alias(endpoint)), endpoint, "left_semi"
        )
    return valid_links.filter(F.col("weight") > 0)


def _symmetrize_links(links: DataFrame) -> DataFrame:
    directions = (("source", "target"), ("target", "source"))
    edges = F.array(
        *(
            F.struct(F.col(src).alias("node"), F.col(dst).alias("neighbour"))
            for src, dst in directions
        )
    )
    return links.filter(F.col("source") != F.col("target")).select(
        F.inline(edges), "weight"
    )


def _propagate_labels(
    edges: DataFrame, capacity: list[int], max_steps: int
) -> tuple[DataFrame, list[int]]:
    """Return the `shard` of each linked `node` and the remaining capacity of each shard.

    Neighbours that move simultaneously could oscillate indefinitely, so iterations alternate between moves towards a
    neighbour with a smaller id and all other moves.
    """
    n_shards = len(capacity)
    nodes = _add_row_numbers(
        edges.select("node", F.xxhash64("node").alias("lot")).distinct(), within=[]
    )
    labels = materialize(
        nodes.select("node", (F.col("number") % n_shards).cast("int").alias("shard"))
    )
    free_capacity = [
        limit - load
        for limit, load in zip(capacity, _split_evenly(labels.count(), n_shards))
    ]

    phase = True
    for _ in range(max_steps):
        proposals = materialize(_propose_moves(edges, labels))
        demand = {True: {}, False: {}, None: {}}
        for follows, source, target, n_requested in (
            proposals.groupBy("follows", "shard", "target").count().collect()
        ):
            demand[follows][source, target] = n_requested
        quotas = {
            follows: allocate_quotas(demand[follows], free_capacity, demand[None])
            for follows in (True, False)
        }
        if not quotas[phase]:
            phase = not phase
        if not quotas[phase]:
            break
        eligible_df = proposals.filter(~F.col("follows").eqNullSafe(not phase))
        labels_with_moves = labels.join(
            _select_moves(eligible_df, quotas[phase], n_shards), "node", "left"
        )
        labels = materialize(
            labels_with_moves.select(
                "node", F.coalesce("target", "shard").alias("shard")
            )
        )
        for (source, target), quota in quotas[phase].items():
            free_capacity[source] += quota
            free_capacity[target] -= quota
        phase = not phase
    return labels, free_capacity


def _propose_moves(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each `node` that can leave its `shard` without adding cut weight, with its best `target` and `gain`.

    `follows` is true if the target shard holds a neighbour with a smaller id; it is null if the gain is zero.
    """
    shard_weights = (
        edges.join(labels.toDF("neighbour", "target"), "neighbour")
        .groupBy("node", "target")
        .agg(
            F.sum("weight").alias("pull"),
            F.bool_or(F.col("neighbour") < F.col("node")).alias("follows"),
        )
        .join(labels, "node")
    )
    current_weight = F.zeroifnull(
        F.max(F.when(F.col("target") == F.col("shard"), F.col("pull")))
    )
    best_move = F.max(
        F.when(F.col("target") != F.col("shard"), F.struct("pull", "follows", "target"))
    )
    return (
        shard_weights.groupBy("node", "shard")
        .agg(
            best_move.alias("best"), (best_move["pull"] - current_weight).alias("gain")
        )
        .filter(F.col("gain") >= 0)
        .select("node", "shard", "best.target", "gain", "best.follows")
        .withColumn("follows", F.when(F.col("gain") > 0, F.col("follows")))
    )


def _select_moves(
    proposals: DataFrame, quotas: Mapping[ShardPair, int], n_shards: int
) -> DataFrame:
    """Select moves up to each shard pair's quota, highest log2 gain bucket first, with ties broken by node hash."""
    quota_matrix = [
        [quotas.get((source, target), 0) for target in range(n_shards)]
        for source in range(n_shards)
    ]
    quota = F.from_json(F.lit(str(quota_matrix)), "array<array<bigint>>")[
        F.col("shard")
    ][F.col("target")]
    hashed_df = proposals.withColumn("lot", F.xxhash64("node"))
    ranked_df = _add_row_numbers(
        hashed_df,
        within=["shard", "target"],
        rank=F.coalesce(-F.floor(F.log2("gain")), F.lit(1)),
    )
    return ranked_df.filter(F.col("number") < quota).select("node", "target")


def _assign_unlinked(unlinked_df: DataFrame, room: Sequence[int]) -> DataFrame:
    """Fill each shard's free capacity (`room`) with unlinked rows, stratified by size to balance bytes as well.

    Rows are ordered by size and then spread over the free slots using a golden-ratio stride.
    """
    n_slots = max(sum(room), 1)
    stride = next(
        stride
        for stride in count(round(n_slots * _INVERSE_GOLDEN_RATIO))
        if math.gcd(stride, n_slots) == 1
    )
    ranked_df = _add_row_numbers(
        unlinked_df, within=[], rank=F.floor(F.log1p("n_bytes") * _SIZE_CLASSES_PER_E)
    )
    positioned_df = ranked_df.withColumn(
        "place", (F.col("number").cast("decimal(19)") * stride % n_slots).cast("long")
    )
    shard = F.size(
        F.filter(F.lit(list(accumulate(room))), lambda bound: bound <= F.col("place"))
    )
    return positioned_df.withColumn("shard", shard).select(*unlinked_df.columns)


def _add_row_numbers(
    df: DataFrame, within: Sequence[str], rank: Column | int = 0
) -> DataFrame:
    """Add a gapless 0-based `number` per group, ordered by `rank` and `lot`, without moving a group to one partition."""
    bucket_bits = min(
        get_shuffle_partitions(df.sparkSession).bit_length() + 2, _MAX_BUCKET_BITS
    )
    bucket = F.zeroifnull(rank * 2**bucket_bits + F.shiftright("lot", 64 - bucket_bits))
    return split_window(df, within, bucket, ["lot"], number=sum_before(F.lit(1)))
