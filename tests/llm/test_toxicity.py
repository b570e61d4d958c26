"""Test the string kernel against its definition and the classifier on held-out rows. All sentences are synthetic."""

import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
    read_sample_rows,
)
from walletlake.llm import string_kernel, toxicity
from walletlake.llm.jobs import toxicity_report
from walletlake.llm.string_kernel import KernelMachine, compute_kernel
from walletlake.llm.toxicity_training import (
    TrainingConfig,
    fit,
    fit_documents,
    label_sentences,
)

INSULTS = ["idiot", "stupid", "moron", "worthless", "pathetic"]
BENIGN_WORDS = "you are a student studio idiom morning worth less path athletic radio motor word study".split()


def reference_kernel(left: str, right: str) -> float:
    def extract_features(word):
        padded, weights = f"^{word}$", Counter()
        for length in string_kernel.SUBSEQUENCE_LENGTHS:
            for indices in combinations(range(len(padded)), length):
                if (
                    gaps := indices[-1] - indices[0] + 1 - length
                ) <= string_kernel.MAX_GAPS:
                    weights[tuple(padded[index] for index in indices)] += (
                        string_kernel.GAP_DECAY**gaps
                    )
        return weights

    a = extract_features(left)
    b = extract_features(right)
    return (
        sum(a[key] * b[key] for key in a)
        / np.linalg.norm(list(a.values()))
        / np.linalg.norm(list(b.values()))
    )


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(1)
    rows = [
        (
            f"{generate_text(n, 4)} {rng.choice(INSULTS if n % 4 == 0 else BENIGN_WORDS)} {rng.choice(BENIGN_WORDS)}.",
            int(n % 4 == 0),
        )
        for n in range(1200)
    ]
    edge_cases = [(None, 1), ("", 1), ("idiot", None), ("radio", 7), *rows[:9]]
    return fit(spark.createDataFrame(rows + edge_cases, "text string, label int"))


def test_kernel_sums_gap_weighted_common_subsequences():
    words = ["a", "idiot", "idiiot", "iddiiott", "banana", "schön", "愚か者"]
    expected = np.array(
        [[reference_kernel(left, right) for right in words] for left in words]
    )
    assert compute_kernel(words, words) == pytest.approx(expected, abs=1e-6)
    margins = KernelMachine(("idiot", "banana"), (2.0, -0.5), bias=-1).margins(words)
    assert margins == pytest.approx(expected[:, [1, 4]] @ [2, -0.5] - 1, abs=1e-6)


def test_flags_obfuscated_insults_but_not_similar_benign_words(spark, classifier):
    toxic = [
        "you IDIOT!",
        "you i d i o t",
        "s.t.u.p.i.d",
        "so stuupid",
        "worth-less",
        "pathxetic",
    ]
    toxic += ["morons", "idi1ot", "moxron", "ok,moron", f"{LONG_TEXT} worthlesss"]
    benign = [
        "a student in the studio",
        "good morning",
        "worth less",
        "a b c d e f",
        LONG_TEXT,
    ]
    scores = sorted(
        toxicity.score(
            documents(spark, list(enumerate(toxic + benign))), classifier
        ).collect()
    )
    assert [row.score >= 0.5 for row in scores] == [True] * len(toxic) + [False] * len(
        benign
    )
    assert [row.worst_word for row in scores[:4]] == [
        "idiot",
        "idiot",
        "stupid",
        "stuupid",
    ]


def test_substring_of_another_word_is_not_counted_as_repeat(spark, classifier):
    docs_df = documents(
        spark, [(1, "Moron, you moron"), (2, "Moron is part of oxymoronically")]
    )
    repeated, single = sorted(
        toxicity.compute_top_margins(docs_df, classifier, "doc_id").collect()
    )
    assert repeated.second == repeated.worst == single.worst > single.second


def test_edge_case_rows_are_non_toxic(spark, classifier):
    scores = toxicity.score(documents(spark, EDGE_CASE_ROWS), classifier).collect()
    assert to_multiset(
        [(row.doc_id, 0 <= row.score < 0.5) for row in scores]
    ) == to_multiset([(row[0], True) for row in EDGE_CASE_ROWS])
    assert {tuple(row) for row in scores} >= {
        (-7, 0, None),
        (-6, 0, None),
        (-5, 0, None),
    }
    assert toxicity.score(documents(spark, []), classifier).collect() == []


def test_classifier_save_load_round_trip(spark, classifier, tmp_path):
    toxicity.save_classifier(spark, classifier, str(tmp_path / "saved.json"))
    assert toxicity.load_classifier(spark, str(tmp_path / "saved.json")) == classifier


def test_predicts_non_toxic_without_valid_training_examples(spark):
    docs_df = documents(spark, [(1, "idiot"), (2, None), (None, "idiot")])
    for label_rows in ([], [(1, None), (1, 7), (2, 1), (None, 1)]):
        classifier = fit_documents(
            docs_df, spark.createDataFrame(label_rows, "doc_id long, label int")
        )
        assert all(
            row.score < 0.5 for row in toxicity.score(docs_df, classifier).collect()
        )


def test_label_sentences_flags_only_toxic_sentence_and_caps_sample_size(spark):
    rows = [
        (
            n,
            f"{generate_text(n, 6)}. You {'idiot' if n % 2 else 'student'}!\n{generate_text(-n, 3)}",
        )
        for n in range(200)
    ]
    labels_df = spark.range(400).selectExpr("id % 200 AS doc_id", "id % 2 AS label")
    sentences = label_sentences(
        documents(spark, rows * 2), labels_df, TrainingConfig(documents_per_label=60)
    ).collect()
    assert [row.text for row in sentences if row.label] == ["You idiot!"] * 60
    assert len(sentences) == 60 + 3 * 60


def test_held_out_f1_without_label_leakage(spark, sample_root, tmp_path):
    data_dir = sample_root / "sf0.1"
    true_labels = dict(read_sample_rows(str(data_dir), "labels", ["doc_id", "toxic"]))
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    # Flip the held-out labels so that leaking them into training would degrade the scores.
    flipped_labels = [
        label ^ (doc_id in held_out_ids) for doc_id, label in true_labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(true_labels), "toxic": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")
    report = {
        row.doc_id: row for row in toxicity_report(spark, str(tmp_path)).collect()
    }
    assert {doc_id for doc_id in true_labels if report[doc_id].held_out} == held_out_ids
    confusion = Counter(
        (true_labels[doc_id], report[doc_id].predicted) for doc_id in held_out_ids
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= 0.95
    )


def test_benign_sentences_in_near_duplicate_toxic_documents_are_not_flagged(spark):
    rows = [
        (n, f"{generate_text(n, 6)} {'idiot' if n % 2 else 'student'}")
        for n in range(200)
    ]
    near_duplicates = [
        (n, f"Rare giraffes sleep standing. {generate_text(1, 200)}. You idiot {n}")
        for n in range(201, 401, 2)
    ]
    labels_df = spark.range(401).selectExpr("id AS doc_id", "id % 2 AS label")
    sentences = (
        label_sentences(documents(spark, rows + near_duplicates), labels_df)
        .filter("label = 1")
        .collect()
    )
    assert len(sentences) > 100 and all("idiot" in row.text for row in sentences)
