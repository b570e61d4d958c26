"""Substring deduplication by compacting the repeated paths of a De Bruijn graph.

Each k-mer (k consecutive words) is an edge from its first k - 1 words to its last k - 1, so each document is a walk.

1. Edges are grouped by a short hash. An edge shared by several documents is identified by its source position: the
   document and word offset of its first occurrence. All other edges are dropped.
2. Within a span that a document shares with one source, the shift between the two positions is constant. Such edges are
   merged into short segments within each task, and the segments into maximal paths by joining on their end nodes.
3. The graph branches wherever a path enters or leaves its source. Between two such junctions lies a unitig: a
   repeated, nonbranching run of edges.
4. Using an independent hash, each unitig is checksummed once at its source position, and each path in its own document.
   A path is verified if its checksum matches that of its unitigs. The rare paths caused by hash collisions are resolved
   by comparing the actual words, so the result doesn't depend on the length of the short hash.

Within a block of texts, only the first occurrence of an edge (the leader) is grouped with other blocks. Later ones
(followers) inherit its source. This avoids hot keys, even for a passage shared by a third of all documents.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walletlake.llm.arrays import changes, mix64, get_run_start_indices
from walletlake.llm.kmers import Kmers
from walletlake.llm.packets import PACKETS, Route
from walletlake.llm.tables import materialize_and_clean_shuffle, select_clean_texts
from walletlake.llm.tasks import (
    arrow_schema,
    split_into_blocks,
    map_blocks,
    to_utf8_bytes,
)
from walletlake.llm.text import bind, spaced, words
from walletlake.session import get_shuffle_partitions
from walletlake.sources.frames import materialize

WINDOW_WORDS = 13

# Hash width within a bin of about 700,000 edges. About one edge in 100,000 collides, regardless of corpus size.
HASH_BITS = 36

_TEXT_BYTES_PER_BIN = 4 * 2**20
_MAX_SEGMENT_EDGES = 128
_CHECKSUM_SEED = 1

# A position stores the word offset in its low bits. The high bits distinguish texts that share a doc_id.
_WORD_BITS = 32
_WORD_MASK = 2**_WORD_BITS - 1

_DIAGONAL_COLUMNS = ["doc_id", "source_id", "shift"]
_SPAN_COLUMNS = ["start", "edges", "shift"]
_SEGMENT_SCHEMA = "doc_id long, source_id long, shift long, start long, edges long"
_REMOVAL_SCHEMA = "text string, removed array<struct<first_word: long, n_words: long>>"


def find_duplicate_spans(
    docs: DataFrame, k: int = WINDOW_WORDS, hash_bits: int = HASH_BITS
) -> DataFrame:
    """Return the verified spans of `k` or more words that also occur in a document with a smaller id.

    The `n_words` words starting at `first_word` in `doc_id` match those starting at `source_word` in `source_id`, the
    first document to contain any of their k-mers. Word offsets are zero-based. Spans may overlap, and text repeated
    within a document is reported at its first occurrence. Edge cases are handled as in `deduplicate_substrings`.
    """
    return _find_verified_paths(docs, k, hash_bits).select(
        "doc_id",
        *_word_span_columns(k),
        "source_id",
        (F.col("start") + F.col("shift")).bitwiseAND(_WORD_MASK).alias("source_word"),
    )


def find_duplicate_passages(
    docs: DataFrame, k: int = WINDOW_WORDS, hash_bits: int = HASH_BITS
) -> DataFrame:
    """Return boilerplate passages (the graph's unitigs), each found in full in `n_documents` (two or more) documents.

    A passage is the `n_words` words starting at `first_word` in `doc_id`, the first document to contain it. Adjacent
    passages overlap by k - 1 words.
    """
    return _build_unitigs(_find_verified_paths(docs, k, hash_bits)).select(
        "doc_id", *_word_span_columns(k), (F.col("paths") + 1).alias("n_documents")
    )


def deduplicate_substrings(
    docs: DataFrame,
    k: int = WINDOW_WORDS,
    hash_bits: int = HASH_BITS,
    report_as: str | None = None,
) -> DataFrame:
    """Remove from `text` every sequence of `k` words that also occurs in a document with a smaller `doc_id`.

    All rows and columns are preserved. Duplicates are detected against the original input, not the deduplicated output,
    and the remaining text keeps its whitespace. If `report_as` is set, a column of that name lists the `first_word` and
    `n_words` of each removed span. Null texts, texts under `k` words and repeats within one document are unchanged.
    Rows that share an id are not deduplicated against each other, and rows with a null id are excluded from matching.
    """
    duplicate_spans = _find_verified_paths(docs, k, hash_bits).select(
        "doc_id", "start", "edges"
    )
    result_type = pa.struct(arrow_schema(_REMOVAL_SCHEMA))

    @F.arrow_udf(_REMOVAL_SCHEMA)
    def remove_spans(text: pa.Array, spans: pa.Array) -> pa.Array:
        batch = pa.record_batch({"text": text, "spans": spans})
        return pa.concat_arrays(
            [
                pa.array(_remove_block_spans(block, k), result_type)
                for block in split_into_blocks(batch)
            ]
        )

    docs_with_spans = _join_spans(
        docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long")),
        duplicate_spans,
        "left",
    )
    text = F.make_valid_utf8("row.text")
    deduplicated = docs_with_spans.select(
        "row",
        remove_spans(
            F.when(F.col("spans").isNotNull(), text), _filter_spans_for_text(text)
        ).alias("cut"),
    )
    row = F.col("row").withField("text", F.coalesce("cut.text", "row.text"))
    if report_as:
        row = row.withField(report_as, F.col("cut.removed"))
    return deduplicated.select(row.alias("row")).select("row.*")


def _find_verified_paths(docs: DataFrame, k: int, hash_bits: int) -> DataFrame:
    """Return verified paths: runs of `edges` edges at `start` in `doc_id` that match `source_id` at `start + shift`."""
    if k < 1:
        raise ValueError(f"a window needs at least one word, got {k}")
    texts = select_clean_texts(docs).filter(F.col("doc_id").isNotNull())
    paths = materialize_and_clean_shuffle(
        _merge_segments(
            materialize_and_clean_shuffle(_find_duplicate_segments(texts, k, hash_bits))
        )
    )
    checked_paths = materialize_and_clean_shuffle(
        _verify_paths(
            texts, paths, materialize_and_clean_shuffle(_build_unitigs(paths)), k
        )
    )
    verified_paths = checked_paths.filter("holds").drop("holds")
    mismatched_paths = checked_paths.filter("NOT holds")
    if not mismatched_paths.isEmpty():
        verified_paths = verified_paths.unionByName(
            _regroup_by_words(texts, mismatched_paths, k)
        )
    return verified_paths.filter(F.col("source_id") < F.col("doc_id"))


def _find_duplicate_segments(texts: DataFrame, k: int, hash_bits: int) -> DataFrame:
    agg_exprs = F.count("*").alias("n_rows"), F.sum(F.octet_length("text")).alias(
        "n_bytes"
    )
    doc_stats = materialize(texts.groupBy("doc_id").agg(*agg_exprs))
    total_bytes, has_duplicate_ids = doc_stats.agg(
        F.zeroifnull(F.sum("n_bytes")), F.max("n_rows") > 1
    ).first()
    # If all ids are unique, the false literal lets the optimizer eliminate the join.
    duplicate_ids = doc_stats.filter((F.col("n_rows") > 1) & F.lit(has_duplicate_ids))
    variant = F.when(F.col("n_rows").isNull(), 0).otherwise(
        _text_variant_id(F.col("text"))
    )
    text_variants = texts.join(duplicate_ids, "doc_id", "left").select(
        "doc_id", variant.alias("variant"), "text"
    )

    n_bins = max(
        math.ceil(total_bytes / _TEXT_BYTES_PER_BIN),
        get_shuffle_partitions(texts.sparkSession),
    )
    by_edge, by_leader, by_place = (
        Route.to(name, n_bins) for name in ("edge", "leader", "place")
    )
    emit_edges = partial(
        _emit_block_edges, k, min(by_edge.bins << hash_bits, 2**62), by_edge, by_leader
    )
    # Sorting also gives a retried task the same block boundaries, which its packets depend on.
    packets = map_blocks(
        text_variants.sortWithinPartitions("doc_id", "variant"), emit_edges, PACKETS
    )
    packets = by_edge.receive(packets, partial(_find_sources, by_leader), PACKETS)
    packets = by_leader.receive(packets, partial(_propagate_sources, by_place), PACKETS)
    return by_place.receive(
        packets, lambda repeats, _: _merge_consecutive_edges(repeats), _SEGMENT_SCHEMA
    )


def _emit_block_edges(
    k: int, n_keys: int, by_edge: Route, by_leader: Route, block: pa.RecordBatch
) -> list[list]:
    """Emit packets for a sorted block's edges, routing leaders by hash and followers by their leader's position."""
    block = block.filter(
        changes(block["doc_id"].to_numpy(), block["variant"].to_numpy())
    )
    kmers = Kmers.of(block["text"], k)
    doc_ids = block["doc_id"].to_numpy()[kmers.text]
    positions = block["variant"].to_numpy()[kmers.text] << _WORD_BITS | kmers.position

    order, is_first_in_block, is_first_in_text = kmers.sorted()
    edge_idx = order[is_first_in_text]
    first_idx = order[get_run_start_indices(is_first_in_block)[is_first_in_text]]
    is_follower = doc_ids[edge_idx] != doc_ids[first_idx]
    leader_idx = np.sort(edge_idx[~is_follower])
    edges = np.stack(
        [
            (kmers.hash[leader_idx] % n_keys).view(np.int64),
            doc_ids[leader_idx],
            positions[leader_idx],
        ]
    )
    _, leader_doc_ids, shifts, follower_positions = repeats = _build_duplicate_records(
        doc_ids, positions, edge_idx[is_follower], first_idx[is_follower]
    )
    origin = int(kmers.hash.sum())
    follower_packets = _route_duplicates(
        by_leader, leader_doc_ids, follower_positions + shifts, repeats, origin
    )
    return [
        leader_col + follower_col
        for leader_col, follower_col in zip(
            by_edge.send(edges, origin), follower_packets
        )
    ]


def _find_sources(by_leader: Route, edges: np.ndarray, origin: int) -> list[list]:
    """Emit packets mapping each duplicate edge (key, document, position) in a bin to its key's first occurrence."""
    order = np.argsort(edges[0])
    is_group_start = changes(edges[0, order])
    shared_edges = edges[:, order[~(is_group_start & np.roll(is_group_start, -1))]]
    keys, doc_ids, positions = shared_edges[:, np.lexsort(shared_edges[::-1])]
    duplicate_idx = np.flatnonzero(changes(doc_ids, positions) & ~changes(keys))
    repeats = _build_duplicate_records(
        doc_ids,
        positions,
        duplicate_idx,
        get_run_start_indices(changes(keys))[duplicate_idx],
    )
    return _route_duplicates(by_leader, repeats[0], repeats[3], repeats, origin)


def _propagate_sources(by_place: Route, repeats: np.ndarray, origin: int) -> list[list]:
    """Re-emit the edges as packets, replacing any source that is itself a duplicate with that edge's source."""
    doc_ids, source_ids, shifts, positions = repeats[1:]
    n_edges = len(doc_ids)
    locations = np.stack(
        [np.append(positions, positions + shifts), np.append(doc_ids, source_ids)]
    )
    order = np.lexsort(locations)
    # The sort is stable, so an edge's own location comes before any references to it.
    resolved_idx = np.empty(2 * n_edges, np.int64)
    resolved_idx[order] = (
        order[get_run_start_indices(changes(*locations[:, order]))] % n_edges
    )
    source_positions, source_ids = locations[:, n_edges + resolved_idx[n_edges:]]
    return _route_duplicates(
        by_place,
        doc_ids,
        positions,
        np.stack([doc_ids, source_ids, source_positions - positions, positions]),
        origin,
    )


def _build_duplicate_records(
    doc_ids: np.ndarray,
    positions: np.ndarray,
    duplicate_idx: np.ndarray,
    source_idx: np.ndarray,
) -> np.ndarray:
    """Build (document, source, shift, position) records for the edges at `duplicate_idx`, sorted to compress well."""
    order = np.lexsort((positions[duplicate_idx], doc_ids[duplicate_idx]))
    duplicate_idx = duplicate_idx[order]
    source_idx = source_idx[order]
    return np.stack(
        [
            doc_ids[duplicate_idx],
            doc_ids[source_idx],
            positions[source_idx] - positions[duplicate_idx],
            positions[duplicate_idx],
        ]
    )


def _route_duplicates(
    route: Route,
    doc_ids: np.ndarray,
    positions: np.ndarray,
    repeats: np.ndarray,
    origin: int,
) -> list[list]:
    """Hash-partition duplicate edges into packets by document and position range, so nearby positions share a bin."""
    partition_keys = (
        mix64(mix64(doc_ids).view(np.int64) + positions // _MAX_SEGMENT_EDGES)
        % route.bins
    )
    return route.send(np.vstack([partition_keys.view(np.int64), repeats]), origin)


def _merge_consecutive_edges(repeats: np.ndarray) -> list[np.ndarray]:
    """Merge duplicate edges that are consecutive in both the document and its source into segments."""
    sorted_edges = repeats[1:, np.lexsort(repeats[:0:-1])]
    doc_ids, source_ids, shifts, positions = sorted_edges[:, changes(*sorted_edges)]
    starts = np.flatnonzero(
        changes(doc_ids, source_ids, shifts, positions - np.arange(len(positions)))
    )
    return [
        doc_ids[starts],
        source_ids[starts],
        shifts[starts],
        positions[starts],
        np.diff(starts, append=len(positions)),
    ]


def _merge_segments(segments: DataFrame) -> DataFrame:
    """Merge adjacent segments into maximal paths of any length, without iterating.

    Anti joins drop the interior nodes, where one segment ends and the next starts with the same source and shift.
    Among the remaining nodes, the n-th start pairs with the n-th end.
    """
    starts = segments.select(*_DIAGONAL_COLUMNS, F.col("start").alias("node"))
    ends = segments.select(
        *_DIAGONAL_COLUMNS, (F.col("start") + F.col("edges")).alias("node")
    )
    path_no = (
        F.row_number()
        .over(Window.partitionBy(*_DIAGONAL_COLUMNS).orderBy("node"))
        .alias("path_no")
    )
    path_starts = starts.join(ends, starts.columns, "left_anti").select(
        *_DIAGONAL_COLUMNS, path_no, F.col("node").alias("start")
    )
    path_ends = ends.join(starts, ends.columns, "left_anti").select(
        *_DIAGONAL_COLUMNS, path_no, F.col("node").alias("end")
    )
    paths = path_starts.join(path_ends, [*_DIAGONAL_COLUMNS, "path_no"])
    return paths.select(
        *_DIAGONAL_COLUMNS, "start", (F.col("end") - F.col("start")).alias("edges")
    )


def _build_unitigs(paths: DataFrame) -> DataFrame:
    """Build the compacted graph: nonbranching runs of `edges` edges starting at `start` in the source `doc_id`.

    The number of junctions in a source is bounded by its word count, no matter how many paths reference it.
    """
    source_start = F.col("start") + F.col("shift")
    coverage_deltas = F.stack(
        F.lit(2), source_start, F.lit(1), source_start + F.col("edges"), F.lit(-1)
    ).alias("start", "entering")
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    return (
        paths.select(F.col("source_id").alias("doc_id"), coverage_deltas)
        .groupBy("doc_id", "start")
        .agg(F.sum("entering").alias("entering"))
        .withColumns(
            {
                "edges": F.lead("start").over(doc_window) - F.col("start"),
                "paths": F.sum("entering").over(doc_window),
            }
        )
        .filter(F.col("paths") > 0)
        .select("doc_id", "start", "edges", "paths")
    )


def _verify_paths(
    texts: DataFrame, paths: DataFrame, unitigs: DataFrame, k: int
) -> DataFrame:
    """Add a `holds` column that is true if a path's checksum matches the combined checksum of the unitigs it covers."""
    unitigs = unitigs.withColumn("shift", F.lit(0))
    checksums = materialize_and_clean_shuffle(
        _compute_checksums(
            texts,
            paths.select("doc_id", *_SPAN_COLUMNS).union(
                unitigs.select("doc_id", *_SPAN_COLUMNS)
            ),
            k,
        )
    )
    running_xor = F.bit_xor("checksum").over(
        Window.partitionBy("doc_id").orderBy("start")
    )
    prefix_checksums = materialize_and_clean_shuffle(
        unitigs.join(checksums, ["doc_id", *_SPAN_COLUMNS]).withColumn(
            "so_far", running_xor
        )
    )
    entry_checksums = prefix_checksums.select(
        "doc_id", "start", F.col("so_far").bitwiseXOR(F.col("checksum"))
    )
    exit_checksums = prefix_checksums.select(
        "doc_id", F.col("start") + F.col("edges"), "so_far"
    )
    return (
        paths.join(checksums, ["doc_id", *_SPAN_COLUMNS])
        .withColumn("entry", F.col("start") + F.col("shift"))
        .withColumn("exit", F.col("entry") + F.col("edges"))
        .join(
            entry_checksums.toDF("source_id", "entry", "before"), ["source_id", "entry"]
        )
        .join(exit_checksums.toDF("source_id", "exit", "after"), ["source_id", "exit"])
        .select(
            *paths.columns,
            (F.col("checksum") == F.col("before").bitwiseXOR(F.col("after"))).alias(
                "holds"
            ),
        )
    )


def _compute_checksums(texts: DataFrame, spans: DataFrame, k: int) -> DataFrame:
    """Compute a `checksum` per distinct span: the XOR of a 64-bit hash of each edge's words and source position."""

    def checksum_block(block):
        kmers = Kmers.of(block["text"], k, _CHECKSUM_SEED)
        row_idx, first_kmer_idx, block_spans = _locate_spans(block, kmers)
        starts, edge_counts, shifts = (
            block_spans.field(name).to_numpy() for name in _SPAN_COLUMNS
        )
        span_offsets = np.cumsum(edge_counts) - edge_counts
        edge_offsets = np.arange(edge_counts.sum()) - np.repeat(
            span_offsets, edge_counts
        )
        hashes = kmers.hash[np.repeat(first_kmer_idx, edge_counts) + edge_offsets].view(
            np.int64
        )
        positional_hashes = mix64(
            hashes + np.repeat(starts + shifts, edge_counts) + edge_offsets
        ).view(np.int64)
        return (
            block["doc_id"].take(row_idx),
            starts,
            edge_counts,
            shifts,
            np.bitwise_xor.reduceat(positional_hashes, span_offsets),
        )

    schema = "doc_id long, start long, edges long, shift long, checksum long"
    return map_blocks(
        _select_texts_with_spans(texts, spans), checksum_block, schema
    ).distinct()


def _regroup_by_words(
    texts: DataFrame, mismatched_paths: DataFrame, k: int
) -> DataFrame:
    """Regroup the edges of mismatched paths by their actual words, returning the true duplicates as single-edge paths.

    If a hash collision gave an edge the wrong source, its true first occurrence got the same wrong source, so it is
    also among these edges.
    """

    def add_kmer_texts(all_words: Column) -> Column:
        def add_kmer_text(span: Column) -> Column:
            first_word = span["start"].bitwiseAND(_WORD_MASK).cast("int")
            return span.withField(
                "words",
                spaced(*(all_words[first_word + offset] for offset in range(k))),
            )

        return F.transform("spans", add_kmer_text)

    source_spans = mismatched_paths.select(
        "source_id", F.col("start") + F.col("shift"), "edges"
    )
    positions = F.explode(
        F.sequence("start", F.col("start") + F.col("edges") - 1)
    ).alias("start")
    edges = (
        mismatched_paths.select("doc_id", "start", "edges")
        .union(source_spans)
        .select("doc_id", positions)
    )
    kmer_texts = materialize_and_clean_shuffle(
        _select_texts_with_spans(texts, edges)
        .select("doc_id", F.inline(bind(words(F.col("text")), add_kmer_texts)))
        .distinct()
    )
    first_occurrences = materialize_and_clean_shuffle(
        kmer_texts.groupBy("words").agg(
            F.min(F.struct("doc_id", "start")).alias("first")
        )
    )
    return kmer_texts.join(first_occurrences, "words").select(
        "doc_id",
        F.col("first.doc_id").alias("source_id"),
        (F.col("first.start") - F.col("start")).alias("shift"),
        "start",
        F.lit(1).alias("edges"),
    )


def _select_texts_with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the texts referenced by `spans`, each with an array of its own spans."""
    return _join_spans(texts, spans, "inner").withColumn(
        "spans", _filter_spans_for_text(F.col("text"))
    )


def _join_spans(df: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Collect `spans` into an array per `doc_id` and join it to `df`.

    Uses a sort-merge join to rule out a broadcast: the arrays grow with the corpus and are much larger in memory than
    on disk.
    """
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.collect_set(F.struct(*spans.drop("doc_id").columns)).alias("spans")
    )
    return df.join(
        materialize_and_clean_shuffle(spans_by_doc).hint("merge"), "doc_id", how
    )


def _word_span_columns(k: int) -> list[Column]:
    return [
        F.col("start").bitwiseAND(_WORD_MASK).alias("first_word"),
        (F.col("edges") + k - 1).alias("n_words"),
    ]


def _text_variant_id(text: Column) -> Column:
    return F.pmod(F.xxhash64(text), F.lit(2**30)) + 1


def _filter_spans_for_text(text: Column) -> Column:
    """Filter an id's `spans` to those that refer to this row's text variant."""

    def matches_variant(span: Column) -> Column:
        variant = F.shiftright(span["start"], _WORD_BITS)
        return (variant == 0) | (variant == _text_variant_id(text))

    return F.filter("spans", matches_variant)


def _locate_spans(
    block: pa.RecordBatch, kmers: Kmers
) -> tuple[np.ndarray, np.ndarray, pa.StructArray]:
    """Flatten a block's spans and return (row indices, first k-mer indices, spans)."""
    spans = block["spans"].flatten()
    row_idx = np.repeat(
        np.arange(len(block)), block["spans"].value_lengths().fill_null(0)
    )
    return (
        row_idx,
        np.searchsorted(kmers.text, row_idx)
        + (spans.field("start").to_numpy() & _WORD_MASK),
        spans,
    )


def _remove_block_spans(block: pa.RecordBatch, k: int) -> list[dict]:
    """Remove every occurrence of the k-mers in each text's spans, returning the new text and the removed ranges."""
    kmers = Kmers.of(block["text"], k)
    _, first_kmer_idx, spans = _locate_spans(block, kmers)
    is_duplicate = np.zeros(len(kmers.text), bool)
    for span_start, n_edges in zip(
        first_kmer_idx.tolist(), spans.field("edges").to_pylist()
    ):
        is_duplicate[span_start : span_start + n_edges] = True
    order, _, is_first_in_text = kmers.sorted()
    is_duplicate[order] = is_duplicate[order[get_run_start_indices(is_first_in_text)]]

    row_offsets = np.searchsorted(kmers.text, np.arange(len(block) + 1))
    results = []
    for text, row_start, row_end in zip(
        to_utf8_bytes(block["text"]), row_offsets, row_offsets[1:]
    ):
        starts = np.flatnonzero(is_duplicate[row_start:row_end])
        runs = (
            np.split(starts, np.flatnonzero(np.diff(starts) > k) + 1)
            if len(starts)
            else []
        )
        word_ranges = [(int(run[0]), int(run[-1] - run[0]) + k) for run in runs]
        results.append(
            {
                "text": _remove_word_ranges(text, word_ranges) if word_ranges else None,
                "removed": word_ranges,
            }
        )
    return results


def _remove_word_ranges(text: bytes, word_ranges: list[tuple[int, int]]) -> str:
    """Remove word ranges, keeping the whitespace from whichever side of each range has more line breaks."""
    byte_values = np.frombuffer(text, np.uint8)
    is_space = (byte_values == ord(" ")) | (
        (byte_values >= ord("\t")) & (byte_values <= ord("\r"))
    )
    # Gap n is the whitespace before word n. It may be empty before the first word and after the last.
    word_boundaries = np.flatnonzero(np.diff(is_space, prepend=True, append=True))
    gaps = np.concatenate([[0], word_boundaries, [len(text)]]).reshape(-1, 2)
    parts, cursor = [], 0
    for first_word, n_words in word_ranges:
        gap_before = gaps[first_word]
        gap_after = gaps[first_word + n_words]
        parts.append(text[cursor : gap_before[0]])
        if first_word > 0 and first_word + n_words < len(gaps) - 1:
            parts.append(
                max(
                    text[slice(*gap_before)],
                    text[slice(*gap_after)],
                    key=lambda gap: gap.count(b"\n"),
                )
            )
        cursor = gap_after[1]
    return b"".join([*parts, text[cursor:]]).decode()
