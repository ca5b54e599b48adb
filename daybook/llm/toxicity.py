"""Toxicity scores from a bag of subword embeddings with a linear softmax.

A passage is the mean of the embeddings of its character n-grams, and a linear
softmax on that mean gives its score. Embeddings and softmax are trained
together, so a misspelt insult scores like the word it shares n-grams with. A
text scores as its worst passage, so an insult counts as much in a long text as
in a short one.

Training uses a bounded sample of labelled rows on the driver. Labels are for
whole texts, so the passages to learn from are chosen by the model itself: first
those with n-grams that toxic texts have more often, then, in turns, the ones
that it finds worst in each text.
How far scores can be trusted is measured on texts that a model wasn't trained
on: with few toxic labels a model tells little, and then no text gets a high score.
Because the model is linear after the mean, each n-gram's share in the score is
one number; scoring looks these up for all n-grams of a whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.wordcodes import LOWER, slices, utf8, word_bounds, word_codes

#: Lengths of character n-grams, in bytes of UTF-8; a word's end counts as one.
GRAMS = (3, 4, 5, 7)
BUCKET_BITS = 17
#: Labelled rows used for training, at most; half of them toxic where there are enough.
SAMPLE = 6000
#: Sampled texts that must have an n-gram for it to get an embedding.
LEAST_TEXTS = 5
#: Parts of the sample that are in turn left out of training, to see how well unknown texts are told apart.
FOLDS = 3
#: Passages start every so many bytes and are twice as long.
STEP = 64
#: A passage with fewer n-grams is filled up with neutral ones, as few n-grams say little.
LEAST_GRAMS = 150

_HASH = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each n-gram bucket, the softmax's constant, and the score of a text without n-grams."""

    weights: np.ndarray
    constant: float
    empty: float


def grams(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length the places where one starts, and its bucket."""
    flat, offsets = utf8(texts)
    letters = LOWER[flat].astype(np.uint64)
    words, _ = word_codes(texts)
    starts, stops, _ = word_bounds(LOWER[flat], offsets)
    same = np.flatnonzero(words[1:] == words[:-1]) + 1  # a word said again at once counts once
    if len(same):
        change = np.zeros(len(letters) + 1, np.int8)
        change[starts[same]] += 1
        change[stops[same]] -= 1
        letters[np.cumsum(change[:-1]) > 0] = 0
    ends = offsets[1:]
    out = []
    for n in GRAMS:
        size = len(letters) - n + 1
        if size <= 0:
            out.append((np.zeros(0, np.int64), np.zeros(0, np.uint32)))
            continue
        key = np.full(size, n << 56, np.uint64)
        inside = np.ones(size, bool)
        for j in range(n):
            part = letters[j : j + size]
            key |= part << np.uint64(8 * j)
            if 0 < j < n - 1:
                inside &= part != 0
        for j in range(1, n):  # those that would run into the next text
            cut = ends - j
            inside[cut[(cut >= 0) & (cut < size)]] = False
        at = np.flatnonzero(inside)
        out.append((at, ((key[at] * _HASH) >> np.uint64(64 - BUCKET_BITS)).astype(np.uint32)))
    return out


def _bags(passages: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets, their shares of a passage's n-grams, and per passage the number of its first bucket."""
    found = [(np.repeat(np.arange(len(passages)), np.diff(np.searchsorted(at, utf8(passages)[1]))), b) for at, b in grams(passages)]
    both = np.concatenate([(row << BUCKET_BITS) + bucket for row, bucket in found])
    both, n = np.unique(both, return_counts=True)
    row = both >> BUCKET_BITS
    total = np.maximum(np.bincount(row, n, len(passages)), LEAST_GRAMS)
    return both & ((1 << BUCKET_BITS) - 1), (n / total[row]).astype(np.float32), np.searchsorted(row, np.arange(len(passages) + 1))


def _learn(passages: pa.Array, toxic: np.ndarray, draw: np.random.Generator, size: int, epochs: int, batch: int, rate: float) -> tuple[np.ndarray, float]:
    """Train embeddings and softmax together by Adam on the cross-entropy; weights of buckets and the constant."""
    buckets, shares, firsts = _bags(passages)
    # Rare n-grams say more about single texts than about toxicity: they stay at 0, as unseen ones do.
    common, buckets = np.unique(buckets, return_inverse=True)
    spread = np.bincount(buckets) >= LEAST_TEXTS
    keep = spread[buckets]
    ends = np.concatenate([[0], np.cumsum(keep)])
    firsts, shares = ends[firsts], shares[keep]
    common, buckets = common[spread], (np.cumsum(spread) - 1)[buckets[keep]]
    # The parameters: an embedding per n-gram, then the softmax's weights and constants for two classes.
    params = [
        np.zeros((len(common), size), np.float32),
        draw.normal(0, 1, (size, 2)).astype(np.float32),
        np.zeros(2, np.float32),
    ]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    t = 0
    filled = np.flatnonzero(np.diff(firsts) > 0)
    for _ in range(epochs if len(filled) else 0):
        for rows in np.array_split(draw.permutation(filled), max(1, len(filled) // batch)):
            t += 1
            counts = firsts[rows + 1] - firsts[rows]
            begins = np.concatenate([[0], np.cumsum(counts)])
            at = np.arange(begins[-1]) + np.repeat(firsts[rows] - begins[:-1], counts)
            held, share = buckets[at], shares[at]
            means = np.add.reduceat(params[0][held] * share[:, None], begins[:-1])
            logits = means @ params[1] + params[2]
            odds = np.exp(logits - logits.max(1, keepdims=True))
            wrong = odds / odds.sum(1, keepdims=True)
            wrong[np.arange(len(rows)), toxic[rows]] -= 1
            wrong /= len(rows)
            back = np.repeat(wrong @ params[1].T, counts, axis=0) * share[:, None]
            table = np.stack([np.bincount(held, back[:, d], len(common)) for d in range(size)], axis=1)
            for i, slope in enumerate((table.astype(np.float32), means.T @ wrong, wrong.sum(0))):
                first[i] += 0.1 * (slope - first[i])
                second[i] += 0.001 * (slope * slope - second[i])
                params[i] -= rate * (first[i] / (1 - 0.9**t)) / (np.sqrt(second[i] / (1 - 0.999**t)) + 1e-8)
    weights = np.zeros(1 << BUCKET_BITS, np.float32)
    weights[common] = params[0] @ (params[1][:, 1] - params[1][:, 0])
    return weights, float(params[2][1] - params[2][0])


def _passage_odds(texts: pa.Array, model: ToxicityModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log odds of all passages, per text the number of its first one, and each text's n-grams."""
    _, offsets = utf8(texts)
    steps = np.maximum(1, -(-np.diff(offsets) // STEP))
    firsts = np.concatenate([[0], np.cumsum(steps)])
    number = np.arange(firsts[-1]) - np.repeat(firsts[:-1], steps)
    starts = np.repeat(offsets[:-1], steps) + number * STEP
    ends = np.minimum(starts + 2 * STEP, np.repeat(offsets[1:], steps))
    total, n, all_n = np.zeros(len(starts)), np.zeros(len(starts), np.int64), np.zeros(len(texts), np.int64)
    for at, bucket in grams(texts):
        sums = np.concatenate([[0.0], np.cumsum(model.weights[bucket], dtype=np.float64)])
        low, high = np.searchsorted(at, starts), np.searchsorted(at, ends)
        total += sums[high] - sums[low]
        n += high - low
        all_n += np.diff(np.searchsorted(at, offsets))
    return total / np.maximum(n, LEAST_GRAMS) + model.constant, firsts, all_n


def _odds_by_text(texts: pa.Array, toxic: np.ndarray) -> np.ndarray:
    """Per bucket how much more often toxic texts have it than others, as a logarithm."""
    have, at = np.ones((2, 1 << BUCKET_BITS)), 0
    for part in slices(texts, 1 << 20):
        buckets, _, firsts = _bags(part)
        marks = np.repeat(toxic[at : at + len(part)], np.diff(firsts))
        for y in (0, 1):
            have[y] += np.bincount(buckets[marks == y], minlength=1 << BUCKET_BITS)
        at += len(part)
    share = have / (np.bincount(toxic, minlength=2)[:, None] + 2)
    return np.log(share[1] / share[0]).astype(np.float32)


def _passages(texts: pa.Array, numbers: np.ndarray) -> pa.Array:
    """Of each text the passage with the given number."""
    flat, offsets = utf8(texts)
    starts = offsets[:-1] + numbers * STEP
    return pa.array([flat[a : min(a + 2 * STEP, b)].tobytes() for a, b in zip(starts, offsets[1:], strict=True)], pa.binary())


def fit(
    texts: pa.Array, toxic: np.ndarray, prior: float, turns: int = 3, size: int = 4, epochs: int = 6, batch: int = 64,
    rate: float = 0.05, seed: int = 7,
) -> ToxicityModel:
    """Train ``turns`` times on the worst passage of each text, and on random ones of clean texts."""
    draw = np.random.default_rng(seed)
    steps = np.maximum(1, -(-np.diff(utf8(texts)[1]) // STEP))
    clean = np.flatnonzero(toxic == 0)
    model = ToxicityModel(_odds_by_text(texts, toxic), 0.0, prior)
    for _ in range(turns):
        worst = []
        for part in slices(texts, 1 << 20):
            odds, firsts, _ = _passage_odds(part, model)
            worst += [int(np.argmax(odds[a:b])) for a, b in zip(firsts, firsts[1:], strict=False)]
        others = (draw.random(len(clean)) * steps[clean]).astype(np.int64)
        passages = pa.concat_arrays([_passages(texts, np.array(worst)), _passages(texts.take(pa.array(clean)), others)])
        marks = np.concatenate([toxic, np.zeros(len(clean), np.int64)])
        weights, constant = _learn(passages, marks, draw, size, epochs, batch, rate)
        evened = float(np.log((marks == 0).sum() / max(1, (marks == 1).sum())))  # as if both labels were as frequent
        model = ToxicityModel(weights, constant + evened, prior)
    return model


def _unseen_odds(texts: pa.Array, toxic: np.ndarray, prior: float, seed: int) -> np.ndarray:
    """Log odds of each text by a model that was trained on the other parts of the sample."""
    draw, part = np.random.default_rng(seed), np.zeros(len(toxic), np.int64)
    for y in (0, 1):
        rows = draw.permutation(np.flatnonzero(toxic == y))
        part[rows] = np.arange(len(rows)) % FOLDS
    odds = np.zeros(len(toxic))
    for k in range(FOLDS):
        others, own = np.flatnonzero(part != k), np.flatnonzero(part == k)
        chance = np.clip(scores(texts.take(pa.array(own)), fit(texts.take(pa.array(others)), toxic[others], prior)), 1e-4, 1 - 1e-4)
        odds[own] = np.log(chance / (1 - chance))
    return odds


def calibrated(model: ToxicityModel, odds: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
    """``model`` with its log odds stretched and shifted to what ``odds`` of unseen texts turned out to mean.

    A logistic regression of the labels on the odds gives slope and shift. Toxic
    texts, the rarer label, weigh more by the root of how much rarer they are:
    halfway between the sample's own shares and even ones.
    """
    n = np.bincount(toxic, minlength=2)
    aim = np.where(toxic == 1, (n[1] + 1) / (n[1] + 2), 1 / (n[0] + 2))  # short of 0 and 1, so that the slope stays finite
    weight = np.where(toxic == 1, np.sqrt(n[0] / n[1]), 1.0)
    x, line = np.stack([odds, np.ones(len(odds))]), np.zeros(2)
    for _ in range(100):
        chance = 1 / (1 + np.exp(-np.clip(line @ x, -50, 50)))
        step = np.linalg.solve((x * weight * chance * (1 - chance)) @ x.T + 1e-6 * np.eye(2), x @ (weight * (chance - aim)))
        line -= step / max(1.0, float(np.abs(step).max()))
    slope = max(float(line[0]), 0.0)
    return ToxicityModel((model.weights * slope).astype(np.float32), model.constant * slope + float(line[1]), model.empty)


def train(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", sample: int = SAMPLE
) -> ToxicityModel:
    """A model fitted to at most ``sample`` rows of ``docs`` that ``labels`` marks 1 or 0.

    The sample is the rows whose ids hash least, so it is the same on every
    run. Rows with a null id, text or label are not used. With fewer than
    ``FOLDS`` texts of either label nothing can be learnt and tested, and every
    text scores the share of toxic labels (0 without any).
    """
    marked = labels.select(F.col(id_col).alias("i"), F.col(label_col).cast("int").alias("y")).where("i IS NOT NULL AND y IN (0, 1)")
    n = {r["y"]: r["count"] for r in marked.groupBy("y").count().collect()}
    prior = n.get(1, 0) / max(1, sum(n.values()))
    flat = ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), float(np.log(max(prior, 1e-6) / max(1 - prior, 1e-6))), prior)
    if len(n) < 2:
        return flat
    order = F.xxhash64(F.lit(1), "i")
    picked = [marked.where(F.col("y") == y).orderBy(order, "i").limit(sample // 2) for y in (0, 1)]
    wanted = F.broadcast(picked[0].union(picked[1]))  # ``sample`` rows at most
    rows = (
        docs.select(F.col(id_col).alias("i"), F.col(text_col).alias("t"))
        .where("t IS NOT NULL")
        .join(wanted, "i")
        .select("i", "t", "y")
        .toArrow()
        .sort_by("i")
    )
    toxic = rows.column("y").to_numpy().astype(np.int64)
    if np.bincount(toxic, minlength=2).min() < FOLDS:
        return flat
    texts = rows.column("t").combine_chunks()
    return calibrated(fit(texts, toxic, prior), _unseen_odds(texts, toxic, prior, seed=3), toxic)


def scores(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """Score of each text, from 0 to 1: that of its worst passage."""
    out = []
    for part in slices(texts, 1 << 20):
        odds, firsts, n = _passage_odds(part, model)
        worst = np.maximum.reduceat(odds, firsts[:-1])
        out.append(np.where(n > 0, 1 / (1 + np.exp(-np.clip(worst, -50, 50))), model.empty))
    return np.concatenate(out) if out else np.zeros(0)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of each whole text; null and texts without n-grams score the share of toxic labels."""

    @F.arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(scores(texts, model))

    return of(text)
