"""Test SentencePiece encoding and token counts against the reference libraries."""

import hashlib
import json
import random
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_ROWS, to_multiset, documents, read_sample_rows
from walletlake.llm import pieces
from walletlake.llm.jobs import (
    PIECE_MODEL,
    WORD_TOKENIZER,
    piece_report,
    token_count_report,
)
from walletlake.llm.piece_model import PieceModel
from walletlake.llm.tables import get_tokenizer_path
from walletlake.llm.tasks import BoundedCache
from walletlake.llm.token_counts import TokenCounter, count_tokens, prove_whole_tokens

FRAGMENTS = [
    *" \t\n\r\x00\x1c\x85\xa0 　▁'.,;!=-_()<>|0123456789²½aeinst",
    *(
        "  ",
        " " * 17,
        "'s",
        "'LL",
        "the",
        "tion",
        "ing",
        "aaaa",
        "====",
        ");\r",
        "É",
        "é",
        "İ",
        "ΟΔΟΣ",
        "ẞ",
    ),
    *("при", "中文", "한국", "😀", "𠀀", "\N{REPLACEMENT CHARACTER}"),
    *("<s>", "</s>", "<unk>", "<0x41>", "<|endoftext|>", "<|EndOfText|>"),
]


def generate_edge_case_texts(vocabulary: list[str]) -> list[str]:
    rng = random.Random(7)
    characters = [chr(code) for code in range(0x20000) if not 0xD800 <= code < 0xE000]
    random_texts = [
        "".join(rng.choices(parts, k=rng.randrange(12)))
        for parts in [FRAGMENTS, vocabulary, characters] * 2500
    ]
    return [
        *random_texts,
        *(" " * size + "x" for size in range(70)),
        "a" * 30_000,
        "ab" * 9_999,
        " " * 5_001,
    ]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def codec():
    return pieces.PieceCodec(
        PieceModel.parse(Path(get_tokenizer_path(PIECE_MODEL)).read_bytes())
    )


def test_backtracking_encoder_matches_sentencepiece(library, codec):
    texts = generate_edge_case_texts(library.id_to_piece(list(range(len(library)))))
    assert codec.encode(pa.array(texts), end_id=False).to_pylist() == library.encode(
        texts
    )


def test_decoding_random_ids_matches_sentencepiece(library, codec):
    rng = random.Random(8)
    candidate_ids = [
        *range(4),
        35,
        259,
        28705,
        *range(130, 259, 3),
        *range(259, 32000, 997),
    ]
    id_sequences = [
        rng.choices(candidate_ids, k=rng.randrange(1, 7)) for _ in range(5000)
    ]
    assert codec.decode(pa.array(id_sequences, pa.list_(pa.int32()))) == library.decode(
        id_sequences
    )


def test_edge_case_rows_round_trip(spark, library):
    model_path = get_tokenizer_path(PIECE_MODEL)
    encoded_df = pieces.encode(documents(spark, EDGE_CASE_ROWS), model_path)
    assert to_multiset(encoded_df) == to_multiset(
        [
            (doc_id, library.encode(text or "", add_eos=True))
            for doc_id, text in EDGE_CASE_ROWS
        ]
    )
    assert to_multiset(pieces.decode(encoded_df, model_path)) == to_multiset(
        [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    )
    assert pieces.round_trip(documents(spark, []), model_path).collect() == []


def test_invalid_ids_decode_to_null(codec):
    id_sequences = pa.array(
        [[5], None, [], [264, None], [-1], [32000], [264]], pa.list_(pa.int32())
    )
    assert codec.decode(id_sequences.slice(1)) == [None, "", None, None, None, "a"]


def test_unsupported_model_type_raises():
    with pytest.raises(ValueError, match="merge type"):
        PieceModel.parse(b"")


def test_piece_report_matches_reference_on_sample_data(spark, sample_dir, library):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = [
        (doc_id, library.encode(text, add_eos=True))
        for doc_id, text in read_sample_rows(sample_dir)
    ]
    expected = [
        (
            doc_id,
            len(ids),
            sha256_hex(" ".join(map(str, ids))),
            sha256_hex(library.decode(ids)),
        )
        for doc_id, ids in encoded
    ]
    assert to_multiset(piece_report(spark, sample_dir)) == to_multiset(expected)


def reference_token_counts(name: str, texts) -> list[int]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_token_counts_match_reference(name):
    tokenizer_json = Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    counter = TokenCounter(tokenizer_json, prove_whole_tokens(tokenizer_json))
    texts = generate_edge_case_texts(
        [
            token.replace("</w>", " ")
            for token in json.loads(tokenizer_json)["model"]["vocab"]
        ]
    )
    assert [counter.count(text.encode()) for text in texts] == reference_token_counts(
        name, texts
    )


def test_whole_tokens_exclude_entries_unreachable_by_merges():
    # Synthetic vocabulary: "bc" merges first, after which no merge can produce "abc".
    model = {
        "type": "BPE",
        "vocab": ["a", "b", "c", "bc", "ab", "abc"],
        "merges": ["b c", "a b", "ab c"],
    }
    assert prove_whole_tokens(json.dumps({"model": model})) == {
        "a",
        "b",
        "c",
        "bc",
        "ab",
    }


def test_count_tokens_handles_edge_case_rows(spark):
    counts = reference_token_counts(
        WORD_TOKENIZER, [text for _, text in EDGE_CASE_ROWS]
    )
    expected = [
        (doc_id, len((text or "").encode()), count)
        for (doc_id, text), count in zip(EDGE_CASE_ROWS, counts)
    ]
    assert to_multiset(
        count_tokens(
            documents(spark, EDGE_CASE_ROWS), get_tokenizer_path(WORD_TOKENIZER)
        )
    ) == to_multiset(expected)
    assert (
        count_tokens(documents(spark, []), get_tokenizer_path(WORD_TOKENIZER)).collect()
        == []
    )


def test_token_count_report_matches_reference_on_sample_data(spark, sample_dir):
    rows = read_sample_rows(sample_dir)
    counts = reference_token_counts(WORD_TOKENIZER, [text for _, text in rows])
    expected = [
        (doc_id, len(text.encode()), count, count > 2048)
        for (doc_id, text), count in zip(rows, counts)
    ]
    assert to_multiset(token_count_report(spark, sample_dir)) == to_multiset(expected)


def test_bounded_cache_enforces_capacity_and_key_length_limits():
    cache = BoundedCache(str.upper, capacity=3, longest_key=2)
    assert [cache[key] for key in ("a", "b", "c", "d", "long")] == [
        "A",
        "B",
        "C",
        "D",
        "LONG",
    ]
    assert cache == {"d": "D"}
