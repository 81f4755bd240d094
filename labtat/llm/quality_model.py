"""Quality classifier: regularised quadratic discriminant analysis of text statistics.

Each class has its own mean and covariance, the latter shrunk towards the
common covariance and a small diagonal.  The score compares the two log
densities, whose Mahalanobis distances use Cholesky factors computed once.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#*$%&|<>@^~_=+\\/{}[]"
MARKS = b"!?\"';:()-"
STOPS = b".,"
DIGITS = b"0123456789"
N_STATISTICS = 10
# Share of the common covariance in each class's own, and the variance added to every statistic.
SHRINKAGE, RIDGE = 0.2, 0.05


def text_statistics(text: bytes) -> list[float]:
    """Log-scaled statistics of one UTF-8 text, all finite for empty texts too."""
    words = text.split()
    n, size = len(words), len(text)
    lines = [line for line in text.split(b"\n") if line.strip()]
    share = lambda part, whole, few=10: np.log(0.02 + part / (whole + few))  # a few words alone say little
    count = lambda chars: size - len(text.translate(None, chars))
    distinct = len(set(words))
    return [np.log1p(n), np.log((size + 50) / (n + 10)), share(count(SYMBOLS), n), share(count(MARKS), n),
            share(count(STOPS), n), share(count(CAPITALS), size, 50), share(count(DIGITS), size, 50),
            np.log((distinct + 10) / (n + 10)), share(sum(map(eq, words, words[1:])), n),
            share(len(lines) - len(set(lines)), len(lines))]


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def statistics(texts: pd.Series) -> pd.Series:
    """Statistics of each text; null counts as empty."""
    return pd.Series([text_statistics((t or "").encode()) for t in texts])


@dataclass
class QualityModel:
    means: np.ndarray  # class, statistic
    factors: np.ndarray  # inverse Cholesky factor per class
    offsets: np.ndarray  # log prior less half the log determinant, per class

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        density = [o - 0.5 * np.square((rows - m) @ f.T).sum(axis=1)
                   for m, f, o in zip(self.means, self.factors, self.offsets)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit_quality(examples: DataFrame, label_col: str = "quality", statistics_col: str = "statistics") -> QualityModel:
    """Fit on all ``examples``; rows whose label is neither 0 nor 1 are left out.

    Spark sums counts, values and products per class, so only a few hundred
    numbers reach the driver.  A class without examples takes the common moments.
    """
    p = N_STATISTICS
    x = F.col(statistics_col)
    products = F.flatten(F.transform(x, lambda a: F.transform(x, lambda b: a * b)))
    sums = examples.filter(F.col(label_col).isin(0, 1)) \
        .select(F.col(label_col).cast("int").alias("label"), F.posexplode(F.concat(F.array(F.lit(1.0)), x, products))) \
        .groupBy("label", "pos").agg(F.sum("col")).collect()
    moments = np.zeros((2, 1 + p + p * p))
    for label, pos, total in sums:
        moments[label, pos] = total
    mean = lambda m: m[1:p + 1] / max(m[0], 1)
    spread = lambda m: m[p + 1:].reshape(p, p) / max(m[0], 1) - np.outer(mean(m), mean(m))
    n, common = moments[:, 0], moments.sum(axis=0)
    within = sum(c * spread(m) for c, m in zip(n, moments)) / max(n.sum(), 1)
    means = np.array([mean(m if m[0] else common) for m in moments])
    covariances = [(1 - SHRINKAGE) * (spread(m) if m[0] else within) + SHRINKAGE * within + RIDGE * np.eye(p)
                   for m in moments]
    factors = np.array([np.linalg.inv(np.linalg.cholesky(c)) for c in covariances])
    logdet = np.array([-2 * np.log(np.diag(f)).sum() for f in factors])
    return QualityModel(means, factors, np.log((n + 1) / (n.sum() + 2)) - 0.5 * logdet)


def quality_score(model: QualityModel, text: Column) -> Column:
    """Probability that ``text`` is of good quality; defined for null and empty texts too."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        rows = [text_statistics((t or "").encode()) for t in texts]
        return pd.Series(model.score(np.array(rows).reshape(-1, N_STATISTICS)))

    return score(text)


def train_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality") -> QualityModel:
    """Fit on the documents that ``labels`` covers; only their statistics are joined, not their texts."""
    described = docs.select(id_col, statistics(F.col(text_col)).alias("statistics"))
    return fit_quality(described.join(labels.select(id_col, label_col), id_col), label_col)
