"""Toxic passages by maximum-scoring segments.

Every word has a score: the log-odds of the toxic label for documents that
hold it.  A Dirichlet prior draws the word's rate to that of all words with the
same beginning, and theirs to the overall rate, so unknown forms of a known
stem count and rare words stay near zero.  A linear-time scan over the scores
finds all maximal-scoring segments.  What a document's segments add up to is
judged by the extreme-value distribution of the same sum over clean documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.llm.words import hash_words, mix, word_spans, words_of

#: Words and word beginnings are counted in so many hashed slots; this bounds the model.
SLOTS = 1 << 20
#: Letters of a word's beginning.
STEM_LETTERS = 5
#: Labelled documents used for fitting, chosen by a hash of their id.
FITTED_DOCUMENTS = 50_000
#: Documents that a prior is worth.
PRIOR_DOCUMENTS = 5.0
#: Taken from every word's score, so that segments of neutral words lose.
DRIFT = 0.3
#: Segments count with what they score above this.
SIGNIFICANT = 1.5

RESULT = "struct<score:double,passages:array<struct<start:int,stop:int,score:double>>>"


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (first, last + 1, score), found in one pass.

    No segment can be made longer or shorter without lowering its score, and
    none overlaps another.
    """
    total = np.cumsum(scores)
    firsts: list[int] = []
    lasts: list[int] = []
    before: list[float] = []
    through: list[float] = []
    lower: list[int] = []  # for each segment the last earlier one that starts from a lower total
    rising = np.flatnonzero(scores > 0)
    for i, high, own in zip(rising.tolist(), total[rising].tolist(), scores[rising].tolist()):
        first, low = i, high - own
        j = len(firsts) - 1
        while True:
            while j >= 0 and before[j] >= low:
                j = lower[j]
            if j < 0 or through[j] >= high:
                break
            first, low = firsts[j], before[j]
            del firsts[j:], lasts[j:], before[j:], through[j:], lower[j:]
            j -= 1
        firsts.append(first)
        lasts.append(i)
        before.append(low)
        through.append(high)
        lower.append(j)
    return [(a, b + 1, h - l) for a, b, l, h in zip(firsts, lasts, before, through)]


def slots_of(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Slots of words, and of their beginnings."""
    stems = hash_words([w[:STEM_LETTERS] for w in words])
    return (hash_words(words) % np.uint64(SLOTS)).astype(np.int64), (mix(stems + np.uint64(1)) % np.uint64(SLOTS)).astype(np.int64)


@dataclass
class ToxicityModel:
    """Toxic and all documents by slot, and the extreme-value law of ``found``'s sum over clean documents."""

    toxic: np.ndarray
    documents: np.ndarray
    share: float
    centre: float = 0.0
    spread: float = 1.0

    def word_scores(self, words: list[str]) -> np.ndarray:
        own, stem = slots_of(words)
        rate = (self.toxic[stem] + PRIOR_DOCUMENTS * self.share) / (self.documents[stem] + PRIOR_DOCUMENTS)
        rate = (self.toxic[own] + PRIOR_DOCUMENTS * rate) / (self.documents[own] + PRIOR_DOCUMENTS)
        rate = np.clip(rate, 1e-6, 1 - 1e-6)
        return np.log(rate / (1 - rate)) - math.log(self.share / (1 - self.share))

    def found(self, words: list[str]) -> tuple[float, list[tuple[int, int, float]]]:
        """What the significant segments add up to as evidence, and those segments."""
        if not words:
            return 0.0, []
        number, distinct = pd.factorize(np.array(words, object))
        own = self.word_scores(list(distinct)) - DRIFT
        parts = segments(own[number])
        strong = [(a, b, s - SIGNIFICANT) for a, b, s in parts if s > SIGNIFICANT]
        # Repeated words say little more about the document: they count once in a passage, and less in each further one.
        held, total = np.zeros(len(own)), 0.0
        for a, b, _ in strong:
            inside = np.unique(number[a:b])
            held[inside] += 1
            total += max(0.0, float((own[inside] / held[inside]).sum()) - SIGNIFICANT)
        # The best segment breaks ties between documents without a significant one.
        return total + 0.01 * min(SIGNIFICANT, max((s for _, _, s in parts), default=0.0)), strong

    def probability(self, statistic: float) -> float:
        """Probability of the toxic label.

        The chance p of such a statistic in a clean document gives the largest
        odds that a toxic one can lend to it, 1 / (-e p ln p).
        """
        p = -math.expm1(-math.exp(min(50.0, -(statistic - self.centre) / self.spread)))
        p = max(p, 1e-300)
        ratio = 1 / (-math.e * p * math.log(p)) if p < 1 / math.e else (1 - p) / (1 - 1 / math.e)
        odds = self.share / (1 - self.share) * ratio
        return odds / (1 + odds)

    def judge(self, text: str | None) -> dict:
        """Score from 0 to 1 and the character spans of significant passages."""
        statistic, strong = self.found(words_of(text))
        spans = word_spans(text) if strong else []
        return {"score": self.probability(statistic),
                "passages": [{"start": int(spans[a][0]), "stop": int(spans[b - 1][1]), "score": s} for a, b, s in strong]}


def fit(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
        fitted_documents: int = FITTED_DOCUMENTS) -> ToxicityModel:
    """Learn from labelled documents; rows without key or label are left out.

    A quarter of them only serves to set the extreme-value law, so it is that
    of documents which the word scores haven't seen.
    """
    chosen = labels.select(F.col(key).alias("id"), F.col(label).alias("label")).where("id IS NOT NULL AND label IS NOT NULL") \
        .groupBy("id").agg(F.max("label").cast("int").alias("label")) \
        .orderBy(F.xxhash64("id"), "id").limit(fitted_documents)
    texts = documents.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text")) \
        .join(F.broadcast(chosen), "id")  # at most ``fitted_documents`` narrow rows
    held = F.pmod(F.xxhash64("id", F.lit("calibration")), F.lit(4)) == 0

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, SLOTS + 1), np.int32)  # the last slot counts documents
        for batch in batches:
            for value, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                words = sorted(set(words_of(value.as_py())))
                slots = np.unique(np.concatenate(slots_of(words))) if words else np.zeros(0, np.int64)
                for row in counts[:1 + (toxic > 0)]:
                    row[slots] += 1
                    row[SLOTS] += 1
        used = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(counts[1, used], pa.int64()), pa.array(counts[0, used], pa.int64())],
            ["slot", "toxic", "documents"])

    rows = texts.where(~held).select("text", "label").mapInArrow(count, "slot bigint, toxic bigint, documents bigint") \
        .groupBy("slot").agg(F.sum("toxic").alias("toxic"), F.sum("documents").alias("documents")) \
        .where((F.col("documents") > 1) | (F.col("slot") == SLOTS)).toArrow()  # at most SLOTS + 1 narrow rows
    counts = np.zeros((2, SLOTS + 1), np.float32)
    for row, name in zip(counts, ("toxic", "documents")):
        row[rows["slot"].to_numpy()] = rows[name].to_numpy()
    share = float(np.clip((counts[0, SLOTS] + 0.5) / (counts[1, SLOTS] + 1), 1e-6, 1 - 1e-6))
    model = ToxicityModel(counts[0], counts[1], share)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def sums(values: pd.Series) -> pd.Series:
        return values.map(lambda value: shared.value.found(words_of(value))[0])

    # Median and upper decile fix the law; a few wrong labels don't move them.
    middle, high = texts.where(held & (F.col("label") == 0)).select(F.pandas_udf(sums, "double")("text").alias("s")) \
        .agg(F.percentile_approx("s", F.lit(0.5)), F.percentile_approx("s", F.lit(0.9))).first()
    if middle is not None:
        model.spread = max((high - middle) / (math.log(-math.log(0.5)) - math.log(-math.log(0.9))), 0.1)
        model.centre = middle + model.spread * math.log(-math.log(0.5))
    return model


def toxicity(model: ToxicityModel, text: Column | str) -> Column:
    """Column (score, passages) of a text column.  NULL and empty texts have no passages and a low score."""
    shared = SparkContext.getOrCreate().broadcast(model)

    def judge(values: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.judge(value) for value in values], columns=["score", "passages"])

    return F.pandas_udf(judge, RESULT)(F.col(text).cast("string") if isinstance(text, str) else text)
