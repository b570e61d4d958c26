"""Toxicity scoring with a subsequence string-kernel SVM. See `toxicity_training` for training.

A text's score is determined by its highest-margin words. The kernel tolerates inserted and missing characters, and
tokenization rejoins words that were spelled out or split up. Scoring covers every word of every text, without a shuffle.
"""

import heapq
import json
import re
from dataclasses import asdict, dataclass
from functools import lru_cache
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlake.llm.string_kernel import KernelMachine
from walletlake.llm.tables import select_clean_texts
from walletlake.llm.tasks import map_blocks
from walletlake.sources.files import Location

_SPELLED_OUT_PATTERN = re.compile(r" \w(?:\W{1,3}\w(?!\w)){3,}")
_ALPHANUMERIC_PATTERN = re.compile(r"[^\W_]+")
_MAX_WORD_LENGTH = 32
_WORD_CACHE_SIZE = 600_000


@dataclass(frozen=True)
class Classifier:
    """An SVM and its `scaling` from margins to log odds: an intercept and coefficients for the top two margins."""

    machine: KernelMachine = KernelMachine()
    scaling: tuple[float, float, float] = (0.0, 4.0, 0.0)


def score(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """Return each row's `doc_id`, toxicity `score` from 0 to 1, and highest-margin word (`worst_word`).

    Scores of 0.5 or higher indicate toxicity. Null texts and texts without words score 0. Rows are scored
    independently, so null or duplicate ids pass through. Other columns are ignored.
    """
    intercept, top_coef, second_coef = classifier.scaling
    log_odds = intercept + top_coef * F.col("worst") + second_coef * F.col("second")
    return compute_top_margins(select_clean_texts(docs), classifier, "doc_id").select(
        "doc_id", F.zeroifnull(1 / (1 + F.exp(-log_odds))).alias("score"), "worst_word"
    )


def save_classifier(spark: SparkSession, classifier: Classifier, path: str) -> None:
    """Write a trained classifier to a new JSON file."""
    Location(spark, path).write_bytes(json.dumps(asdict(classifier)).encode())


def load_classifier(spark: SparkSession, path: str) -> Classifier:
    """Load a classifier from a JSON file written by `save_classifier`."""
    payload = json.loads(Location(spark, path).read_text())
    landmarks, coefficients, bias = payload["machine"].values()
    return Classifier(
        KernelMachine(tuple(landmarks), tuple(coefficients), bias),
        tuple(payload["scaling"]),
    )


def compute_top_margins(
    df: DataFrame, classifier: Classifier, key_col: str
) -> DataFrame:
    """Return each row's `key_col`, top two word margins (`worst`, `second`) and highest-margin word (`worst_word`)."""

    def score_batch(batch):
        machine, margin_cache = _get_scorer(classifier.machine)
        texts = batch["text"].to_pylist()
        token_sets = list(map(read_words, texts))
        if len(margin_cache) > _WORD_CACHE_SIZE:
            margin_cache.clear()
        uncached_words = list(set().union(*token_sets).difference(margin_cache))
        margin_cache.update(
            zip(uncached_words, machine.margins(uncached_words).tolist())
        )
        return batch[key_col], *zip(
            *(
                _top_two_margins(text, tokens, margin_cache)
                for text, tokens in zip(texts, token_sets)
            )
        )

    keyed_texts = df.select(F.col(key_col).cast("long"), "text")
    return map_blocks(
        keyed_texts,
        score_batch,
        f"{key_col} long, worst double, second double, worst_word string",
    )


def read_words(text: str) -> set[str]:
    """Tokenize a text into distinct lowercase words. "i d i o t" and "id.iot" also yield "idiot"."""
    text = f" {text.lower()}"
    tokens = {*text.split(), *_SPELLED_OUT_PATTERN.findall(text.replace("\n", " "))}
    irregular_chunks = [
        chunk
        for chunk in tokens
        if not chunk.isalnum() or len(chunk) > _MAX_WORD_LENGTH
    ]
    tokens.difference_update(irregular_chunks)
    tokens.update(chain.from_iterable(map(_extract_candidate_words, irregular_chunks)))
    return tokens


def _extract_candidate_words(chunk: str) -> list[str]:
    """Return a chunk's alphanumeric parts and their concatenation, splitting long ones into overlapping windows."""
    parts = _ALPHANUMERIC_PATTERN.findall(chunk)
    if len(parts) > 1:
        parts.append("".join(parts))
    if len(chunk) <= _MAX_WORD_LENGTH:
        return parts
    step = _MAX_WORD_LENGTH // 2
    return [
        part[i : i + _MAX_WORD_LENGTH]
        for part in parts
        for i in range(0, max(len(part) - step, 1), step)
    ]


def _top_two_margins(
    text: str, tokens: set[str], margins: dict[str, float]
) -> tuple[float | None, float | None, str | None]:
    """Return the top two margins and the highest-margin word, which supplies both margins if it is repeated.

    Margins are clipped at -1, below which all words are considered equally clean.
    """
    if not tokens:
        return None, None, None
    (top, word), *runner_up = heapq.nlargest(
        2, zip(map(margins.__getitem__, tokens), tokens)
    )
    second = (
        top
        if top > -1 and _occurs_twice(word, text.lower())
        else runner_up[0][0] if runner_up else -1.0
    )
    return max(top, -1.0), max(second, -1.0), word


def _occurs_twice(word: str, text: str) -> bool:
    """Check whether `word` occurs at least twice as a whole word: "oxymoron" doesn't match "moron"."""
    count, start = 0, text.find(word)
    while start >= 0 and count < 2:
        end = start + len(word)
        count += not (
            text[start - 1 : start].isalnum() or text[end : end + 1].isalnum()
        )
        start = text.find(word, end)
    return count == 2


@lru_cache(maxsize=1)
def _get_scorer(machine: KernelMachine) -> tuple[KernelMachine, dict[str, float]]:
    """Return the SVM instance cached in this worker process, along with its cache of word margins."""
    return machine, {}
