"""Train the toxicity classifier on labelled sentences, or on sentences derived from labelled documents.

Uses multiple-instance learning (Andrews et al., NIPS 2002): every word of a clean sentence must be classified as clean,
but only one word of a toxic sentence needs to be classified as toxic. Sampling and word counting run in Spark; the SVM
is then fitted within the word and sentence limits set by `TrainingConfig`.
"""

import math
import re
from collections import Counter
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlake.llm.string_kernel import KernelMachine
from walletlake.llm.tasks import map_blocks
from walletlake.llm.text import bind, map_ngrams, words
from walletlake.llm.toxicity import Classifier, read_words, compute_top_margins
from walletlake.sources.frames import materialize, union_all

_SENTENCE_END_PATTERN = re.compile(r"(?<=\w\w[.!?])\s+|\n")

# Assumed ratio of an insult's frequency in toxic rows to its frequency in clean rows.
_INSULT_LIFT = 50
# Log-likelihood ratio thresholds for flagging a word. The first applies unless the document contains a much
# higher-scoring word; the second applies unconditionally.
_MIN_EVIDENCE, _SURE_EVIDENCE = 7, 15

_CANDIDATES_PER_SENTENCE = 3
_REFINEMENT_ROUNDS = 3
_MAX_HARD_NEGATIVES = 1500

# Data augmentation: the most frequent insults are also added with an extra character at each interior position, at a
# reduced cost, provided they occur in enough toxic sentences and no clean ones.
_DISGUISED_WORDS = 100
_DISGUISE_COST = 0.5
_SURE_SENTENCES = 20


@dataclass(frozen=True)
class TrainingConfig:
    """Training sample size limits and SVM hyperparameters."""

    documents_per_label: int = 8_000
    toxic_sentences: int = 20_000
    words: int = 300_000
    landmarks: int = 768
    cost: float = 10.0


def fit(sentences: DataFrame, config: TrainingConfig = TrainingConfig()) -> Classifier:
    """Train on sentences with a `text` and a `label` of 1 (toxic) or 0 (clean). Other rows are dropped.

    Word frequencies are computed over all sentences. Training uses the `config.words` most frequent words and at most
    `config.toxic_sentences` toxic sentences. Without toxic sentences, the classifier predicts every text as clean.
    """
    sentences = materialize(_filter_valid_examples(sentences))
    toxic_counts, clean_counts = _count_words_by_label(sentences, config.words)
    word_scores = _compute_log_likelihood_ratios(toxic_counts, clean_counts)

    def get_top_candidates(text: str) -> list[str]:
        ranked = sorted(
            read_words(text) & word_scores.keys(),
            key=lambda word: (-word_scores[word], word),
        )
        return ranked[:_CANDIDATES_PER_SENTENCE]

    def get_batch_candidates(batch):
        return batch["lot"], list(map(get_top_candidates, batch["text"].to_pylist()))

    toxic_df = sentences.filter("label = 1").withColumn("lot", F.xxhash64("text"))
    candidates = map_blocks(
        toxic_df, get_batch_candidates, "lot long, suspects array<string>"
    ).filter(F.size("suspects") > 0)
    bags = [
        row.suspects for row in candidates.orderBy("lot").take(config.toxic_sentences)
    ]
    return Classifier(_train(bags, clean_counts, config)) if bags else Classifier()


def fit_documents(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> Classifier:
    """Train on sentences derived as in `label_sentences`, then calibrate the scores against the document labels.

    A long text can easily contain one borderline word, so calibration learns how much to weight the second margin.
    """
    sample = _sample_by_label(docs, labels, config.documents_per_label)
    classifier = fit(_split_sentences(sample, config), config)
    scored = compute_top_margins(sample, classifier, "label").filter(
        F.col("worst_word").isNotNull()
    )
    examples = np.column_stack(
        scored.select("label", "worst", "second").toArrow().columns
    )
    return replace(
        classifier,
        scaling=_fit_platt_scaling(
            examples[np.lexsort(examples.T)], classifier.scaling
        ),
    )


def label_sentences(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Derive sentences (`text`, `label`) from documents whose `doc_id` has a `label` of 1 (toxic) or 0 (clean).

    All sentences of a clean document are labelled clean. Most sentences of a toxic document are harmless too, so only
    those with the most discriminative words are kept. At most `documents_per_label` ids per label are sampled
    deterministically by hash, with one text per id. Null ids, null texts and other labels are dropped.
    """
    return _split_sentences(
        _sample_by_label(docs, labels, config.documents_per_label), config
    )


def _split_sentences(sample: DataFrame, config: TrainingConfig) -> DataFrame:
    word_scores = _compute_log_likelihood_ratios(
        *_count_words_by_label(sample, config.words)
    )
    candidate_scores = {
        word: score for word, score in word_scores.items() if score >= _MIN_EVIDENCE
    }

    def split_batch(batch):
        texts, labels = [], []
        for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
            sentences = _SENTENCE_END_PATTERN.split(text)
            if label:
                scores = [
                    max(
                        (candidate_scores.get(word, 0) for word in read_words(s)),
                        default=0,
                    )
                    for s in sentences
                ]
                threshold = min(max(max(scores) / 2, _MIN_EVIDENCE), _SURE_EVIDENCE)
                sentences = [
                    sentence
                    for sentence, score in zip(sentences, scores)
                    if score >= threshold
                ]
            texts += sentences
            labels += [label] * len(sentences)
        return texts, labels

    return map_blocks(sample, split_batch, "text string, label int")


def _filter_valid_examples(examples: DataFrame) -> DataFrame:
    return examples.select("text", F.col("label").cast("int")).filter(
        "text IS NOT NULL AND label IN (0, 1)"
    )


def _sample_by_label(docs: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """Return a deduplicated sample of documents, stratified by label.

    Ids are sampled first. There are at most `2 * per_label`, so they can be broadcast for the join with the texts.
    Texts are deduplicated by MinHash; otherwise every word of a heavily duplicated toxic text would look like an insult.
    """
    doc_labels = (
        labels.select("doc_id", F.col("label").cast("int"))
        .filter("doc_id IS NOT NULL")
        .distinct()
    )
    id_samples = (
        doc_labels.filter(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(per_label)
        for label in (0, 1)
    )
    sampled_docs = (
        docs.select("doc_id", "text")
        .filter("text IS NOT NULL")
        .join(F.broadcast(union_all(id_samples)), "doc_id")
    )
    unique_docs = sampled_docs.groupBy("doc_id", "label").agg(
        F.min("text").alias("text")
    )
    min_hash = F.array_min(
        bind(words(F.col("text")), lambda tokens: map_ngrams(tokens, 5, F.xxhash64))
    )
    duplicate_groups = unique_docs.groupBy(
        "label", F.coalesce(min_hash, F.xxhash64("text"))
    )
    return materialize(
        duplicate_groups.agg(F.min("text").alias("text")).select("text", "label")
    )


def _count_words_by_label(
    examples: DataFrame, limit: int
) -> tuple[dict[str, int], dict[str, int]]:
    """Return the toxic and clean document frequencies of the `limit` most frequent words."""

    def count_batch(batch):
        clean, toxic = Counter(), Counter()
        for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
            (toxic if label else clean).update(read_words(text))
        return (
            [*toxic, *clean],
            [*toxic.values(), *[0] * len(clean)],
            [*[0] * len(toxic), *clean.values()],
        )

    counts = (
        map_blocks(examples, count_batch, "word string, toxic long, clean long")
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .orderBy((F.col("toxic") + F.col("clean")).desc(), "word")
        .limit(limit)
        .toArrow()
        .to_pydict()
    )
    toxic, clean = (
        {w: n for w, n in zip(counts["word"], counts[label]) if n}
        for label in ("toxic", "clean")
    )
    return toxic, clean


def _compute_log_likelihood_ratios(
    toxic_counts: dict[str, int], clean_counts: dict[str, int]
) -> dict[str, float]:
    """Compute the insult-versus-neutral log-likelihood ratio (LLR) of each word whose own LLR is positive.

    Insults are inflected and compounded, so a word takes the maximum of its own LLR and the pooled LLRs of its stems.
    Each word's contribution to a stem is capped so that it can't dominate the other words with that stem.
    """
    toxic_share = (sum(toxic_counts.values()) + 1) / (
        sum(toxic_counts.values()) + sum(clean_counts.values()) + 2
    )
    clean_row_llr = -math.log(1 + (_INSULT_LIFT - 1) * toxic_share)
    toxic_row_llr = math.log(_INSULT_LIFT) + clean_row_llr

    def get_stems(word: str) -> list[str]:
        return [word[:size] for size in range(4, min(len(word), 8) + 1)]

    def compute_llr(word: str) -> float:
        return (
            toxic_counts.get(word, 0) * toxic_row_llr
            + clean_counts.get(word, 0) * clean_row_llr
        )

    candidates = [word for word in toxic_counts if compute_llr(word) > 0]
    stem_llrs = {stem: 0.0 for word in candidates for stem in get_stems(word)}
    for word in toxic_counts | clean_counts:
        for stem in get_stems(word):
            if stem in stem_llrs:
                stem_llrs[stem] += min(compute_llr(word), _SURE_EVIDENCE)
    return {
        word: max([compute_llr(word), *map(stem_llrs.get, get_stems(word))])
        for word in candidates
    }


def _train(
    bags: list[list[str]], clean_counts: dict[str, int], config: TrainingConfig
) -> KernelMachine:
    """Fit the SVM with each toxic sentence's top candidate (its witness) as a positive and clean words as negatives.

    Each round reselects the witnesses by margin and mines hard negatives from the clean words.
    Landmarks are drawn from both classes, since the decision boundary lies between them.
    """
    clean_words = list(clean_counts)
    candidates = sorted(set(chain.from_iterable(bags)))
    witnesses = Counter(bag[0] for bag in bags)
    machine = KernelMachine(tuple(witnesses), (1.0,) * len(witnesses))
    is_selected = np.arange(len(clean_words)) < _MAX_HARD_NEGATIVES
    for _ in range(_REFINEMENT_ROUNDS):
        ranked_indices = np.argsort(-machine.margins(clean_words), kind="stable")
        is_selected[ranked_indices[:_MAX_HARD_NEGATIVES]] = True
        positives = [word for word, _ in witnesses.most_common()]
        negatives = [
            clean_words[i] for i in ranked_indices[is_selected[ranked_indices]]
        ]
        confident_positives = [
            w
            for w in positives[:_DISGUISED_WORDS]
            if witnesses[w] >= _SURE_SENTENCES and w not in clean_counts
        ]
        augmented = [
            f"{word[:i]}*{word[i:]}"
            for word in confident_positives
            for i in range(1, len(word))
        ]
        counts = np.array(
            [*map(witnesses.get, positives), *map(clean_counts.get, negatives)]
        )
        machine = KernelMachine.train(
            augmented + positives + negatives,
            signs=np.repeat(
                [1.0, -1.0], [len(augmented) + len(positives), len(negatives)]
            ),
            costs=config.cost
            * np.append(np.full(len(augmented), _DISGUISE_COST), 1 + np.log(counts)),
            landmarks=list(
                dict.fromkeys(positives[: config.landmarks // 2] + negatives)
            )[: config.landmarks],
        )
        margins = dict(zip(candidates, machine.margins(candidates)))
        witnesses = Counter(max(bag, key=margins.get) for bag in bags)
    return machine


def _fit_platt_scaling(
    examples: np.ndarray, prior: tuple[float, ...]
) -> tuple[float, ...]:
    """Fit a logistic regression to (label, top margin, second margin) rows, L2-regularized towards `prior`."""
    labels = examples[:, 0]
    features = np.column_stack([np.ones(len(examples)), examples[:, 1:]])
    # Use an upper bound on the Hessian of the loss so that no step can overshoot.
    hessian_bound = features.T @ features / 4 + np.eye(len(prior))
    scaling = np.array(prior)
    for _ in range(500):
        errors = 1 / (1 + np.exp(-features @ scaling)) - labels
        scaling -= np.linalg.solve(hessian_bound, features.T @ errors + scaling - prior)
    return tuple(scaling.tolist())
