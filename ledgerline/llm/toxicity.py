"""A toxicity classifier learnt from confirmed toxic texts and unlabelled ones."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Hashed word features.
FEATURES = 1 << 18
#: Bounds of the training sample: confirmed toxic texts, and unlabelled texts.
MOST_POSITIVE, MOST_UNLABELLED = 4_000, 16_000
#: Labels of every fourth document are kept for tests.
FOLDS, HELD_OUT_FOLD = 4, 2
#: From this score on a text counts as toxic.
THRESHOLD = 0.3

#: Beginnings of words that are features, and the numbers of distinct words that are told apart.
STEM_LETTERS, STEM_COUNTS = (5, 7), (2, 3, 4)

#: A feature must be so many times as frequent in toxic texts as in all, by so many standard deviations.
LEAST_LIFT, LEAST_SIGMAS = 4, 5

_WORD = re.compile(r"[^\W\d_]{2,}")


def word_features(text: str | None) -> list[int]:
    """Hashed features of a whole text: its distinct words, and how many of them share a beginning.

    Insults come in many inflected and joined forms, which the beginnings bring together.
    """
    words = set(_WORD.findall((text or "").lower()))
    stems = Counter(word[:size] for word in words for size in STEM_LETTERS if len(word) > size)
    shared = [f"{stem}*{least}" for stem, n in stems.items() for least in STEM_COUNTS if n >= least]
    return sorted({zlib.crc32(x.encode("utf-8", "surrogatepass")) % FEATURES for x in (*words, *shared)})


def _features(texts: pd.Series) -> pd.Series:
    return texts.map(word_features, na_action=None)


@dataclass
class ToxicityModel:
    """Logistic weights of hashed words."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """The probability that a text is toxic."""
        return float(_sigmoid(self.weights[word_features(text)].sum(dtype=float) + self.bias))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _count_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The number of texts with each feature, and with any feature at all as feature -1."""
    counts, texts = np.zeros(FEATURES, np.int64), 0
    for batch in batches:
        for text in batch["text"]:
            found = word_features(text)
            counts[found] += 1
            texts += bool(found)
    known = np.flatnonzero(counts)
    yield pd.DataFrame({"feature": np.append(known, -1), "n": np.append(counts[known], texts)})


def feature_counts(documents: DataFrame) -> tuple[np.ndarray, int]:
    """How many of all documents have each feature, and how many have any."""
    parts = documents.select("text").mapInPandas(_count_features, "feature int, n long")
    rows = parts.groupBy("feature").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(FEATURES + 1, np.int64)
    counts[rows["feature"].to_numpy(np.int64)] = rows["n"]  # -1 is the last place
    return counts[:-1], int(counts[-1])


def telling_features(positive: list[np.ndarray], counts: np.ndarray, texts: int) -> np.ndarray:
    """Which features occur in toxic texts far more often than their ``counts`` in all ``texts`` explain."""
    found = np.bincount(np.concatenate(positive), minlength=FEATURES)
    usual = (counts + 1) * len(positive) / texts
    return (found >= 3) & (found >= LEAST_LIFT * usual) & (found - usual >= LEAST_SIGMAS * np.sqrt(usual))


def fit_non_negative(
    positive: list[np.ndarray],
    unlabelled: list[np.ndarray],
    useful: np.ndarray,
    prior: float,
    rounds: int = 150,
    rate: float = 0.1,
) -> ToxicityModel:
    """Minimises the non-negative positive-unlabelled risk of a logistic model of the ``useful`` features with Adam.

    The risk of unlabelled texts as clean, less the part that toxic ones among them
    cause (``prior`` times the risk of confirmed toxic texts as clean), estimates the
    risk on clean texts. Where it falls below zero the model is overfitting, and the
    step goes the other way.
    """
    rows = positive + unlabelled
    sizes = np.array([useful[r].sum() for r in rows])
    words = np.concatenate([r[useful[r]] for r in rows])
    row = np.repeat(np.arange(len(rows)), sizes)
    toxic = np.arange(len(rows)) < len(positive)
    weights, bias = np.zeros(FEATURES), np.log(prior / (1 - prior))
    mean, spread = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    for step in range(1, rounds + 1):
        score = _sigmoid(np.bincount(row, weights[words], len(rows)) + bias)
        as_clean = -np.log(1 - score + 1e-12)
        clean_risk = as_clean[~toxic].mean() - prior * as_clean[toxic].mean()
        slope = np.where(toxic, -prior * score / toxic.sum(), score / (~toxic).sum())
        if clean_risk < 0:
            slope = -slope
        else:
            slope[toxic] -= prior * (1 - score[toxic]) / toxic.sum()
        gradient = np.append(np.bincount(words, slope[row], FEATURES) + 1e-5 * weights, slope.sum())
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.999 * spread + 0.001 * gradient**2
        move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-6)
        weights, bias = weights - move[:-1], bias - move[-1]
    return ToxicityModel(weights.astype(np.float32), float(bias))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training; a null id has no label to keep."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def train_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Fits a model on at most ``MOST_POSITIVE`` toxic and ``MOST_UNLABELLED`` other texts.

    Which words can tell toxic texts is judged by how common they are in all documents.

    Only labels outside the held-out fold are read. The share of toxic texts among
    them is the class prior. Without any toxic label there is nothing to learn, and
    the result is None.
    """
    known = labels.where(~held_out(F.col("doc_id"))).where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    prior = known.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0]
    if not prior:
        return None

    words = F.pandas_udf(_features, "array<int>")("text").alias("words")

    def sample(ids: DataFrame, most: int) -> list[np.ndarray]:
        chosen = ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        texts = documents.join(F.broadcast(chosen), "doc_id", "left_semi").select(words)
        # ids may repeat, so the bound is set again on the rows
        return [np.array(x, np.int64) for x in texts.limit(most).toPandas()["words"] if len(x)]

    toxic = sample(known.where("toxic = 1"), MOST_POSITIVE)
    others = sample(documents.where("doc_id IS NOT NULL"), MOST_UNLABELLED)
    if not toxic or not others:
        return None
    useful = telling_features(toxic, *feature_counts(documents))
    return fit_non_negative(toxic, others, useful, min(max(prior, 0.001), 0.9))


def score_toxicity(documents: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Adds ``toxicity``, from 0 to 1, for each whole ``text``.

    Null and empty texts get the score of a text without known words. Without a
    model every score is 0. Rows are independent, so repeated rows get equal scores;
    a column named ``toxicity`` is replaced.
    """
    if model is None:
        return documents.withColumn("toxicity", F.lit(0.0))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.score, na_action=None).astype(float)

    return documents.withColumn("toxicity", score("text"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score and the decision at the threshold."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    model = train_toxicity(documents, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_toxicity(documents, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )
