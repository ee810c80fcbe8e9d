"""Linear text classifiers over hashed n-gram counts, fitted on a bounded sample."""

from __future__ import annotations

import numpy as np

BINS = 4096
# Texts are turned into n-gram counts in pieces of this many characters, to bound memory.
PIECE = 1 << 20


def char_ngrams(text: str, sizes: tuple[int, ...], bins: int = BINS) -> np.ndarray:
    """How often each hashed character n-gram occurs in ``text``."""
    counts = np.zeros(bins, np.int64)
    overlap = max(sizes) - 1
    for at in range(0, len(text), PIECE):
        codes = np.frombuffer(text[at : at + PIECE + overlap].encode("utf-32-le", "surrogatepass"), np.uint32)
        rolled = codes * np.uint32(0x9E3779B1)
        for size in range(1, overlap + 2):
            if size > 1:
                rolled = (rolled[:-1] ^ (rolled[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA6B) + codes[size - 1 :] * np.uint32(0xC2B2AE35)
            if size in sizes:
                # The overlap into the next piece belongs to the next piece, but for its first n-grams.
                counts += np.bincount((rolled[:PIECE] >> np.uint32(7)) % np.uint32(bins), minlength=bins)
    return counts


def unit(counts: np.ndarray) -> np.ndarray:
    """Counts damped by their square root and scaled to length 1."""
    damped = np.sqrt(counts.astype(np.float32))
    return damped / max(float(np.sqrt((damped * damped).sum())), 1e-9)


def fit(x: np.ndarray, positive: np.ndarray, hinge: bool, penalty: float = 1e-4, steps: int = 150) -> np.ndarray:
    """Weights of a linear classifier, the last one its intercept.

    ``hinge`` fits a linear support vector machine (squared hinge loss), else
    a logistic regression. Both classes weigh the same in total. Accelerated
    gradient steps from zero, so the same rows give the same weights.
    """
    return fit_intercept(np.hstack([x, np.ones((len(x), 1), np.float32)]), positive, hinge, penalty, steps)


def fit_intercept(x: np.ndarray, positive: np.ndarray, hinge: bool, penalty: float = 1e-4, steps: int = 150) -> np.ndarray:
    """The same for rows that end with a one already, so that a large ``x`` needn't be copied."""
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    now = before = np.zeros(x.shape[1], np.float32)
    rate = 1 / ((4.0 if hinge else 0.5) + penalty)
    for step in range(steps):
        ahead = now + step / (step + 3) * (now - before)
        margin = np.clip(y * (x @ ahead), -30, 30)
        slope = -2 * np.maximum(0, 1 - margin) if hinge else -1 / (1 + np.exp(margin))
        now, before = ahead - np.float32(rate) * (x.T @ (share * y * slope) + np.float32(penalty) * ahead), now
    return now


def calibrate(scores: np.ndarray, positive: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn scores into log odds, fitted on rows the classifier hasn't seen."""
    scale = max(float(np.abs(scores).max(initial=0)), 1e-6)
    slope, offset = fit((scores / scale).astype(np.float32)[:, None], positive, hinge=False, penalty=1e-3, steps=500)
    return max(float(slope), 0.0) / scale, float(offset)


def probability(score: float | np.ndarray) -> float | np.ndarray:
    """The probability that log odds of ``score`` stand for."""
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))
