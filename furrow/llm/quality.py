"""A quality classifier that learns from trusted positives and unlabelled text.

Good documents are labelled; the rest of the web text is a mixture of good and bad ones. With an
estimate p of the share of good documents, the risk of calling a bad document good is what the
unlabelled documents show minus p times what the positives show. That difference can fall below zero
only by overfitting, so it is held at zero or above (non-negative unbiased risk).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# Rows of each kind that the fit reads at most; the result hardly changes beyond a few thousand.
SAMPLE_ROWS = 4000
STEPS, RATE, DECAY = 1500, 0.05, 1e-4
FEATURES = (
    "letters", "capitals", "digits", "marks", "symbols", "lines", "plain_words", "distinct_words", "distinct_pairs", "word_length", "no_words", "size",
)


def _is_plain(word: str) -> bool:
    """Letters only, with one closing mark at most, and not in capitals."""
    core = word[:-1] if word[-1] in ".,;:?!" else word
    return core.isalpha() and not core[1:].isupper()


def text_features(text: str | None) -> list[float]:
    """Shares and ratios that describe how a text is written, not what it is about."""
    text = text or ""
    words = text.split()
    n, size = len(words), max(1, len(text))
    octets = np.bincount(np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8), minlength=256)
    upper, lower, digits = int(octets[65:91].sum()), int(octets[97:123].sum()), int(octets[48:58].sum())
    marks = int(octets[[33, 34, 39, 44, 46, 58, 59, 63]].sum())
    ascii_seen = int(octets[33:127].sum())
    beyond = size - ascii_seen - int(octets[:33].sum()) - int(octets[127])
    plain = sum(map(_is_plain, words))
    n1 = max(1, n)
    return [
        (upper + lower + beyond) / size, upper / size, digits / size, marks / n1, (ascii_seen - upper - lower - digits - marks) / n1, text.count("\n") / n1,
        plain / n1, len(set(words)) / n1**0.9, len(set(zip(words, words[1:], strict=False))) / n1, min(20.0, size / n1) / 10, float(n == 0), np.log1p(n) / 10,
    ]


def _matrix(texts: pd.Series) -> np.ndarray:
    return np.array([text_features(t) for t in texts], np.float64).reshape(-1, len(FEATURES))


@dataclass(frozen=True)
class QualityModel:
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def score_matrix(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.spread, -6, 6)
        return 1 / (1 + np.exp(-np.clip(np.hstack([z, z * z]) @ self.weights + self.bias, -30, 30)))

    def score(self, text: Column) -> Column:
        """Likelihood (0 to 1) that `text` is a good document. NULL counts as an empty text."""
        model = self

        @pandas_udf("double")
        def of(texts: pd.Series) -> pd.Series:
            return pd.Series(model.score_matrix(_matrix(texts)), dtype="float64")

        return of(text)


def fit_matrix(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> QualityModel:
    """Minimises the non-negative risk of a logistic model by gradient descent (Adam)."""
    both = np.vstack([positive, unlabelled])
    mean, spread = both.mean(axis=0), both.std(axis=0) + 1e-3
    shape = lambda x: (lambda z: np.hstack([z, z * z]))(np.clip((x - mean) / spread, -6, 6))
    p, u = shape(positive), shape(unlabelled)
    w, b = np.zeros(p.shape[1]), 0.0
    m, v = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for step in range(1, STEPS + 1):
        sp, su = (1 / (1 + np.exp(-np.clip(x @ w + b, -30, 30))) for x in (p, u))
        # Logistic loss: -log(s) as good, -log(1 - s) as bad.
        bad = -np.log1p(-su + 1e-12).mean() + prior * np.log1p(-sp + 1e-12).mean()
        as_good = np.append(p.T @ (sp - 1), (sp - 1).sum()) * prior / len(p)
        as_bad = np.append(u.T @ su, su.sum()) / len(u) - np.append(p.T @ sp, sp.sum()) * prior / len(p)
        slope = as_good + as_bad if bad >= 0 else -as_bad
        slope[:-1] += DECAY * w
        m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope**2
        change = RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        w, b = w - change[:-1], b - change[-1]
    return QualityModel(mean, spread, w, float(b), prior)


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", good: str = "quality", sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """A model from `labels` (`doc_id`, `good`: 1 or 0) and the texts of `docs`.

    Trusted positives are the rows labelled 1. The class prior is the share of good ones among all
    labelled rows. The unlabelled texts come from all of `docs`. At most `sample_rows` texts of each
    kind are read, those with the smallest hash of the id, so reruns agree. Ids or labels that are
    NULL are ignored. Without positives or without documents every text scores the prior (1/2 if
    there are no labels either).
    """
    labelled = labels.select(F.col(doc_id).alias("id"), F.col(good).alias("good")).where("id is not null and good is not null")
    prior = labelled.agg(F.avg((F.col("good") == 1).cast("double"))).first()[0]
    pick = lambda ids: ids.orderBy(F.xxhash64("id"), "id").limit(sample_rows)
    ids = pick(labelled.where("good = 1").select("id").distinct()).withColumn("kind", F.lit("positive")).unionByName(
        pick(docs.select(F.col(doc_id).alias("id")).where("id is not null").distinct()).withColumn("kind", F.lit("unlabelled"))
    )
    width = len(FEATURES)

    @pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series(list(_matrix(texts)), dtype=object)

    # At most two times `sample_rows` ids are broadcast, and as many rows of features come back.
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(ids), "id").select("kind", features("text").alias("x")).toPandas()
    p, u = (np.array(rows.loc[rows["kind"] == k, "x"].tolist(), np.float64).reshape(-1, width) for k in ("positive", "unlabelled"))
    if not len(p) or not len(u):
        share = min(max(0.5 if prior is None else prior, 1e-6), 1 - 1e-6)
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(2 * width), float(np.log(share / (1 - share))), share)
    order = lambda x: x[np.lexsort(x.T)]  # rows arrive in any order; sums of floats depend on it
    return fit_matrix(order(p), order(u), min(prior, 0.99))
