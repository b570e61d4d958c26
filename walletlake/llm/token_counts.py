"""Exact token counts for byte-pair encoding (BPE) vocabularies in the JSON format of the `tokenizers` library.

Most pre-tokens match a vocabulary entry exactly. That doesn't guarantee a single token, since the merge order may
produce a different split. The job therefore precomputes, from the vocabulary alone, which entries merge into a single
token. Tasks count those with a lookup and run BPE only on the rest. No token ids are built, and nothing is shuffled.
The library is used only for normalization and pre-tokenization, so that its Unicode tables apply.
"""

import heapq
import json
import re
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from walletlake.llm.tables import select_clean_texts
from walletlake.llm.tasks import BoundedCache, map_blocks, to_utf8_bytes

# The pre-tokenizer of word-level vocabularies. It drops all whitespace, so words can be counted independently.
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# Normalizers that preserve word boundaries and use no context across them.
_WORDWISE_NORMALISERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each row's `doc_id` with the `n_bytes` and `n_tokens` of its full text.

    No BOS or EOS token is added, and a special token's string within a text counts as one token. Null texts are treated
    as empty. Rows are counted independently, so null or duplicate ids pass through. Other columns are ignored.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        (definition, prove_whole_tokens(definition))
    )

    def count_block_tokens(block):
        texts = to_utf8_bytes(block["text"])
        return (
            block["doc_id"],
            list(map(len, texts)),
            list(map(_get_token_counter(*tokenizer_broadcast.value).count, texts)),
        )

    return map_blocks(
        select_clean_texts(docs),
        count_block_tokens,
        "doc_id long, n_bytes long, n_tokens long",
    )


@lru_cache(maxsize=2)
def prove_whole_tokens(definition: str) -> frozenset[str]:
    """Return all pre-tokens that the tokenizer with this JSON definition encodes as a single token."""
    model = json.loads(definition)["model"]
    merges = Merges(model)
    candidates = (
        entry.removesuffix(merges.word_end)
        for entry in model["vocab"]
        if entry.endswith(merges.word_end)
    )
    return frozenset(
        candidate
        for candidate in candidates
        if candidate and merges.count(candidate) == 1
    )


class Merges:
    """The ranked merge rules of a BPE model."""

    def __init__(self, model: dict):
        unsupported_options = (
            "dropout",
            "unk_token",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        if model.get("type") != "BPE" or any(map(model.get, unsupported_options)):
            raise ValueError(
                f"the model must be of type BPE and use none of {', '.join(unsupported_options)}"
            )
        self.word_end = model.get("end_of_word_suffix") or ""
        self._alphabet = {
            entry
            for entry in model["vocab"]
            if len(entry.removesuffix(self.word_end)) == 1
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}

    def count(self, pre_token: str) -> int:
        """Return the token count after merging. A heap over a linked list keeps this fast for very long pre-tokens."""
        get_rank = self._ranks.get
        symbols = [
            symbol
            for symbol in (*pre_token[:-1], pre_token[-1] + self.word_end)
            if symbol in self._alphabet
        ]
        count = len(symbols)
        merge_heap = [
            (rank, i)
            for i, pair in enumerate(pairwise(symbols))
            if (rank := get_rank(pair)) is not None
        ]
        heapq.heapify(merge_heap)
        # The trailing None is a sentinel after the last symbol and, at index -1, before the first.
        symbols.append(None)
        prev_idx = list(range(-1, count))
        next_idx = list(range(1, count + 1))
        while merge_heap:
            rank, i = heapq.heappop(merge_heap)
            right = next_idx[i]
            if get_rank((symbols[i], symbols[right])) != rank:
                continue
            symbols[i], symbols[right] = symbols[i] + symbols[right], None
            next_idx[i] = next_idx[right]
            prev_idx[next_idx[i]] = i
            count -= 1
            for left, right in ((prev_idx[i], i), (i, next_idx[i])):
                if (rank := get_rank((symbols[left], symbols[right]))) is not None:
                    heapq.heappush(merge_heap, (rank, left))
        return count


class TokenCounter:
    """Token counter for one tokenizer. Caches the counts of words and of pre-tokens that required merging."""

    def __init__(self, definition: str, whole_tokens: frozenset[str]):
        config = json.loads(definition)
        added_tokens = config["added_tokens"]
        if any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        ):
            raise ValueError("added tokens must match exactly as they are written")
        special_tokens = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        tokenizer = Tokenizer.from_str(definition)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._is_wordwise = _is_wordwise(config)
        self._whole_tokens = whole_tokens
        self._merged = BoundedCache(Merges(config["model"]).count, capacity=600_000)
        self._words = BoundedCache(self._count_span, capacity=1_200_000)

    def count(self, text: bytes) -> int:
        """Return the number of tokens in a UTF-8 text."""
        return (
            sum(map(self._words.__getitem__, text.split()))
            if self._is_wordwise
            else self._count_span(text)
        )

    def _count_span(self, span: bytes) -> int:
        parts = self._specials.split(span.decode())
        count = len(parts) - 1
        for part in filter(None, parts):
            normalized = (
                self._normalizer.normalize_str(part)
                if self._normalizer is not None
                else part
            )
            for pre_token, _ in self._pre_tokenizer.pre_tokenize_str(normalized):
                count += (
                    1 if pre_token in self._whole_tokens else self._merged[pre_token]
                )
        return count


def _is_wordwise(config: dict) -> bool:
    """Return whether a text's token count always equals the sum of its words' token counts."""

    def get_steps(stage: dict | None, key: str) -> list[dict]:
        return stage.get(key, [stage]) if stage else []

    return (
        get_steps(config["pre_tokenizer"], "pretokenizers")[:1] == [_WORD_SPLIT]
        and all(
            step in _WORDWISE_NORMALISERS
            for step in get_steps(config["normalizer"], "normalizers")
        )
        and not any(
            re.search(r"\s", token["content"]) for token in config["added_tokens"]
        )
    )


@lru_cache(maxsize=1)
def _get_token_counter(definition: str, whole_tokens: frozenset[str]) -> TokenCounter:
    """Return one shared counter per worker process, so its caches persist across tasks."""
    return TokenCounter(definition, whole_tokens)
