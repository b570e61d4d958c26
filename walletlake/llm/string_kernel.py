"""A support vector machine over words with the gap-weighted subsequence kernel (Lodhi et al., JMLR 2002).

Two words are similar if they share character subsequences. Gaps only lower the weight of a match, so "stuupid" stays
close to "stupid". The SVM is trained with the Nystroem approximation (Williams and Seeger, NIPS 2000), which represents
each word by its similarity to a small set of landmark words.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np

from walletlake.llm.arrays import HASH_MULTIPLIER, changes, mix64

SUBSEQUENCE_LENGTHS = (3, 4)
MAX_GAPS = 3
GAP_DECAY = 0.6

_FEATURE_BITS = 23
_GAP_BITS = 3
_WORD_BATCH_SIZE = 1000


def compute_subsequence_features(
    words: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalized feature vectors as sparse COO arrays: (word index, hashed subsequence, weight).

    Each word is padded with start and end markers, which count as characters.
    """
    characters = np.frombuffer(
        "".join(f"^{word}$" for word in words).encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    char_word_ids = np.repeat(
        np.arange(len(words), dtype=np.uint64), [len(word) + 2 for word in words]
    )
    entries = []
    for span in range(
        min(SUBSEQUENCE_LENGTHS), max(SUBSEQUENCE_LENGTHS) + MAX_GAPS + 1
    ):
        starts = np.flatnonzero(char_word_ids[: -span + 1] == char_word_ids[span - 1 :])
        span_chars = [characters[starts + offset] for offset in range(span)]
        word_prefix = char_word_ids[starts] << _FEATURE_BITS
        endpoint_hashes = mix64(span_chars[0] << 32 | span_chars[-1])
        for length in (
            length for length in SUBSEQUENCE_LENGTHS if 0 <= span - length <= MAX_GAPS
        ):
            for inner_chars in combinations(span_chars[1:-1], length - 2):
                hashes = endpoint_hashes
                for character in inner_chars:
                    hashes = (hashes + character) * HASH_MULTIPLIER
                entries.append(
                    (word_prefix | hashes >> (64 - _FEATURE_BITS)) << _GAP_BITS
                    | (span - length)
                )

    sorted_entries = np.sort(np.concatenate(entries)).view(np.int64)
    is_group_start = changes(sorted_entries >> _GAP_BITS)
    decay = GAP_DECAY ** np.arange(2**_GAP_BITS)
    weights = np.bincount(
        np.cumsum(is_group_start) - 1, decay[sorted_entries & (2**_GAP_BITS - 1)]
    )
    unique_keys = sorted_entries[is_group_start] >> _GAP_BITS
    word_ids = unique_keys >> _FEATURE_BITS
    feature_ids = unique_keys & (2**_FEATURE_BITS - 1)
    return (
        word_ids,
        feature_ids,
        weights / np.sqrt(np.bincount(word_ids, weights**2))[word_ids],
    )


def compute_kernel(words: Sequence[str], landmarks: Sequence[str]) -> np.ndarray:
    """Return the kernel matrix: the similarity of each word to each landmark, from 0 to 1."""
    landmark_ids, landmark_features, landmark_weights = compute_subsequence_features(
        landmarks
    )
    order = np.argsort(landmark_features)
    landmark_ids = landmark_ids[order]
    landmark_features = landmark_features[order]
    landmark_weights = landmark_weights[order]
    kernel_blocks = []
    for batch in _iter_batches(words, 100):
        word_ids, feature_ids, weights = compute_subsequence_features(batch)
        match_starts = np.searchsorted(landmark_features, feature_ids)
        match_counts = (
            np.searchsorted(landmark_features, feature_ids, side="right") - match_starts
        )
        matches = np.arange(match_counts.sum()) + np.repeat(
            match_starts - np.cumsum(match_counts) + match_counts, match_counts
        )
        flat_indices = (
            np.repeat(word_ids * len(landmarks), match_counts) + landmark_ids[matches]
        )
        dot_products = np.bincount(
            flat_indices,
            np.repeat(weights, match_counts) * landmark_weights[matches],
            len(batch) * len(landmarks),
        )
        kernel_blocks.append(dot_products.reshape(len(batch), -1).astype(np.float32))
    return np.concatenate(kernel_blocks)


@dataclass(frozen=True)
class KernelMachine:
    """Kernel SVM that scores a word as `bias` plus its similarities to the `landmarks`, weighted by `coefficients`."""

    landmarks: tuple[str, ...] = ()
    coefficients: tuple[float, ...] = ()
    bias: float = -1.0

    @classmethod
    def train(
        cls,
        words: Sequence[str],
        signs: np.ndarray,
        costs: np.ndarray,
        landmarks: Sequence[str],
    ) -> "KernelMachine":
        """Fit by minimizing the squared hinge loss, with labels `signs` (+1 or -1) and sample weights `costs`."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            compute_kernel(landmarks, landmarks).astype(float)
        )
        whitening = (
            eigenvectors[:, eigenvalues > 1e-4]
            / np.sqrt(eigenvalues[eigenvalues > 1e-4])
        ).astype(np.float32)
        features = np.column_stack(
            [
                compute_kernel(words, landmarks) @ whitening,
                np.ones(len(words), np.float32),
            ]
        )
        weights = _solve_finite_newton(features, signs, costs)
        return cls(
            tuple(landmarks),
            tuple((whitening @ weights[:-1]).tolist()),
            float(weights[-1]),
        )

    def margins(self, words: Sequence[str]) -> np.ndarray:
        """Return each word's margin. A cached weight vector makes the cost independent of the number of landmarks."""
        scores = [np.empty(0)]
        for batch in _iter_batches(words, _WORD_BATCH_SIZE):
            word_ids, feature_ids, weights = compute_subsequence_features(batch)
            scores.append(
                np.bincount(word_ids, weights * self._normal[feature_ids], len(batch))
            )
        return np.concatenate(scores) + self.bias

    def __reduce__(self):
        """Pickle without the large weight vector cached by `margins`, so it isn't sent to executors."""
        return KernelMachine, (self.landmarks, self.coefficients, self.bias)

    @cached_property
    def _normal(self) -> np.ndarray:
        weight_vector = np.zeros(2**_FEATURE_BITS, np.float32)
        if self.landmarks:
            landmark_ids, feature_ids, weights = compute_subsequence_features(
                self.landmarks
            )
            np.add.at(
                weight_vector,
                feature_ids,
                weights * np.array(self.coefficients)[landmark_ids],
            )
        return weight_vector


def _solve_finite_newton(
    features: np.ndarray, signs: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Solve for the SVM weights with the finite Newton method (Keerthi and DeCoste, JMLR 2005).

    Each iteration solves a regularized least-squares problem on the rows within the margin.
    """
    weights = np.zeros(features.shape[1])
    margins = np.zeros(len(signs))
    step_sizes = 0.7 ** np.arange(20)[:, None]
    for _ in range(30):
        is_active = signs * margins < 1
        sqrt_costs = np.sqrt(costs[is_active]).astype(np.float32)
        scaled_rows = features[is_active] * sqrt_costs[:, None]
        step = (
            np.linalg.solve(
                scaled_rows.T @ scaled_rows + np.eye(len(weights)),
                scaled_rows.T @ (sqrt_costs * signs[is_active]),
            )
            - weights
        )
        trial_weights = weights + step_sizes * step
        trial_margins = margins + step_sizes * (features @ step.astype(np.float32))
        best_idx = np.argmin(
            (trial_weights**2).sum(axis=1)
            + np.maximum(1 - signs * trial_margins, 0) ** 2 @ costs
        )
        max_margin_change = np.abs(trial_margins[best_idx] - margins).max()
        weights = trial_weights[best_idx]
        margins = trial_margins[best_idx]
        if max_margin_change < 0.01:
            break
    return weights


def _iter_batches(words: Sequence[str], batch_size: int) -> Iterator[Sequence[str]]:
    return (
        words[start : start + batch_size] for start in range(0, len(words), batch_size)
    )
