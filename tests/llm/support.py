"""Small test corpora and naive reference implementations of the operators. All text is synthetic."""

import random
import re
from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq
import xxhash
from pyspark.sql import functions as F

from tests.support import run_sql

# Extra columns whose names collide with those used by the operators.
CONFLICTING_COLUMNS = "row key verdict kept n_words spans cut shift leader rest fingerprint hash shard node ids score a.b".split()

_SYLLABLES = "ka lo mi ren tu sa vel ni dor pa".split()


def generate_text(seed: int, length: int) -> str:
    """Generate synthetic words mixed with English stop words."""
    rng = random.Random(seed)
    synthetic_words = ("".join(rng.choices(_SYLLABLES, k=3)) for _ in range(length))
    return " ".join(
        rng.choice(["the", "of", "and"]) if rng.random() < 0.2 else word
        for word in synthetic_words
    )


LONG_TEXT = generate_text(0, 60_000)

# Covers null, empty, blank and very long texts; duplicate texts, rows and IDs; and null and boundary IDs.
EDGE_CASE_ROWS = [
    (-(2**63), generate_text(1, 30)),
    (-7, None),
    (-6, ""),
    (-5, " \t\n\x0b\x0c\r "),
    (-4, LONG_TEXT),
    (-3, generate_text(2, 40)),
    (-3, generate_text(2, 40)),
    (-2, generate_text(3, 20) + " " + generate_text(2, 20)),
    (-2, generate_text(1, 15) + " " + generate_text(3, 25)),
    (-1, "\x00 É İ \N{NO-BREAK SPACE}\x85\x1c \N{GRINNING FACE} " + "x" * 5000),
    (None, None),
    (None, generate_text(2, 40)),
    (2**63 - 1, generate_text(1, 30)),
]


def documents(spark, rows):
    """Create a (doc_id, text) DataFrame with at most three partitions and add the conflicting columns."""
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def to_multiset(result) -> Counter:
    """Convert a DataFrame or list to a multiset of rows for order-independent comparison."""
    return Counter(
        repr(tuple(row))
        for row in (result if isinstance(result, list) else result.collect())
    )


def add_conflicting_columns(rows) -> list[tuple]:
    return [(*row, *CONFLICTING_COLUMNS) for row in rows]


def read_sample_rows(
    data_dir: str, table: str = "documents", columns=("doc_id", "text")
) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def run_corpus_sql(data_dir: str, query: str):
    tables = {
        name: pq.read_table(f"{data_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    }
    return run_sql(data_dir, query, **tables)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items: list[str], size: int) -> list[tuple]:
    return [
        tuple(items[start : start + size]) for start in range(len(items) - size + 1)
    ]


def shingles(text: str | None) -> set[tuple]:
    return set(sliding_windows(re.findall(r"[^\W_]+", (text or "").lower()), 5))


def reference_substring_dedup(rows, k: int = 13) -> list[tuple]:
    """Return each row's ID and words, excluding words in k-grams that also occur in a lower-ID document."""
    min_id_by_ngram = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for ngram in sliding_windows(words(text), k):
            min_id_by_ngram.setdefault(ngram, doc_id)
    result = []
    for doc_id, text in rows:
        ngrams = [] if doc_id is None else sliding_windows(words(text), k)
        duplicate_starts = [
            start
            for start, ngram in enumerate(ngrams)
            if min_id_by_ngram[ngram] < doc_id
        ]
        duplicate_positions = {
            start + offset for start in duplicate_starts for offset in range(k)
        }
        result.append(
            (
                doc_id,
                [
                    word
                    for i, word in enumerate(words(text))
                    if i not in duplicate_positions
                ],
            )
        )
    return result


def reference_simhash(text: str | None) -> int:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    ngrams = sliding_windows(tokens, 3) or ([tokens] if tokens else [])
    hashes = [
        xxhash.xxh64(" ".join(ngram).encode(), seed=42).intdigest() for ngram in ngrams
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        components |= dict.fromkeys(merged := components[src] | components[dst], merged)
    return components


def close(fingerprints, max_distance: int) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_simhash_groups(rows) -> list[tuple]:
    """Return each row's ID, unsigned fingerprint and the smallest ID in its near-duplicate group."""
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    distinct_fingerprints = {fp for _, fp in fingerprints}
    components = reference_connected_components(
        distinct_fingerprints, close(distinct_fingerprints, 2)
    )
    rows_with_id = [(doc_id, fp) for doc_id, fp in fingerprints if doc_id is not None]
    return [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in rows_with_id
                    if other_fp in components[fp]
                ),
                default=None,
            ),
        )
        for doc_id, fp in fingerprints
    ]
