"""Test the corpus pipeline against reference implementations of its stages."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    words,
    reference_substring_dedup,
)
from walletlake.llm.jobs import PIECE_MODEL
from walletlake.llm.tables import get_tokenizer_path
from walletlake.sources.frames import materialize

QUESTION = generate_text(50, 20)
PASSAGE = generate_text(51, 60)


@pytest.fixture
def folder(tmp_path) -> str:
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), tmp_path / "benchmark.parquet"
    )
    return str(tmp_path)


def decoded(encoded_df) -> list[tuple]:
    tokenizer = SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))
    return [(row.doc_id, tokenizer.decode(row.ids)) for row in encoded_df.collect()]


def test_each_stage_produces_expected_output(spark, folder):
    texts = {
        1: f"{generate_text(1, 80)}\n{PASSAGE}",
        2: "buy now $$$ " * 30,
        3: f"{generate_text(1, 80)} {PASSAGE}".upper(),
        4: f"{generate_text(4, 40)} {PASSAGE}\n{generate_text(5, 40)}",
        5: f"{generate_text(6, 500)} {QUESTION}",
        6: generate_text(7, 30),
    }
    rows = [(doc_id, text, "en", None, len(text)) for doc_id, text in texts.items()]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long"
    )
    input_dtypes, doc_ids_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
        output_rows = sorted(docs.collect())
        assert docs.dtypes == input_dtypes and all(
            row[2:] == ("en", None, len(row.text)) for row in output_rows
        )
        doc_ids_by_stage.append([row.doc_id for row in output_rows])
    assert doc_ids_by_stage == [[1, 3, 4, 5, 6], [1, 4, 5, 6], [1, 4, 5, 6], [1, 4, 6]]
    expected = [
        (1, texts[1]),
        (4, f"{generate_text(4, 40)}\n{generate_text(5, 40)}"),
        (6, texts[6]),
    ]
    assert (
        sorted(decoded(corpus_pipeline.encode_pieces(spark, docs, folder))) == expected
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_handles_edge_case_rows_conflicting_columns_and_empty_input(
    spark, folder, rows
):
    docs = documents(spark, rows)
    assert docs.columns[2:] == CONFLICTING_COLUMNS
    docs.write.parquet(f"{folder}/documents.parquet")
    expected = reference_substring_dedup(
        [row for i, row in enumerate(rows) if i in (0, 4, 5, 7, 8)]
    )
    assert to_multiset(
        [
            (doc_id, words(text))
            for doc_id, text in decoded(corpus_pipeline.run(spark, folder))
        ]
    ) == to_multiset(expected)


def test_invalid_utf8_decodes_to_replacement_characters(spark, folder):
    # The corrupted text is synthetic.
    docs = spark.range(2).selectExpr(
        "id AS doc_id", f"concat(id, CAST(X'FF' AS string), ' {PASSAGE}') AS text"
    )
    encoded_df = corpus_pipeline.encode_pieces(
        spark, corpus_pipeline.cut_repeated_passages(spark, docs, folder), folder
    )
    assert sorted(decoded(encoded_df)) == [(0, f"0\ufffd {PASSAGE}"), (1, "1\ufffd")]
