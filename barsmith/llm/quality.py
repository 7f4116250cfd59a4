"""A quality score from compression.

Two zstandard dictionaries are built from labelled text, one from good and
one from bad documents. A text that resembles a dictionary compresses better
with it, so the difference of the two compressed sizes, divided by the length
of the text, tells which kind the text is nearer to. How far the text shrinks
at all tells repetitive text, which is bad whatever the dictionary. A logistic
model fitted on other labelled documents turns the two into a probability.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.store import null_safe, read_table

BLOCK_BYTES = 2048
DICTIONARY_BYTES = 64 << 10
SHORT_TEXT_BYTES = 100  # added to every length, so that a few bytes of difference decide nothing in a short text
SAMPLE_DOCS = 3000  # labelled documents of each class that training reads at most
SAMPLE_BLOCKS = 8000  # blocks of their text that reach the driver at most
KEEP_AT = 0.7


class QualityModel(NamedTuple):
    """The two dictionaries and the logistic weights; without dictionaries every text scores the share of good labels."""

    good: bytes | None
    bad: bytes | None
    weights: tuple[float, ...]

    @property
    def can_judge(self) -> bool:
        """Whether the labels were enough to tell good texts from bad ones."""
        return self.good is not None and self.bad is not None


class Scorer:
    def __init__(self, model: QualityModel):
        self.model = model
        self._compressors = [
            zstandard.ZstdCompressor(level=1, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False, write_dict_id=False)
            for d in (model.good, model.bad) if d]

    def features(self, blocks: list[bytes]) -> tuple[float, ...]:
        """The share of the length that the good dictionary saves over the bad one, the share left, and its square."""
        if len(self._compressors) < 2:
            return 0.0, 0.0, 0.0, 1.0
        good, bad = (sum(len(c.compress(b)) for b in blocks) for c in self._compressors)
        length = sum(map(len, blocks)) + SHORT_TEXT_BYTES
        left = (min(good, bad) + SHORT_TEXT_BYTES / 2) / length
        return (bad - good) / length, left, left * left, 1.0

    def score(self, text: bytes) -> float:
        blocks = [text[at:at + BLOCK_BYTES] for at in range(0, len(text), BLOCK_BYTES)]
        return float(1 / (1 + np.exp(-np.clip(np.dot(self.model.weights, self.features(blocks)), -30, 30))))


def _logistic(x: np.ndarray, good: np.ndarray, weights: np.ndarray, steps: int = 50) -> tuple[float, ...]:
    """Weights of a logistic model by Newton steps with a light ridge."""
    scale = np.maximum(np.abs(x).max(axis=0), 1e-9)
    x = x / scale
    beta = np.zeros(x.shape[1])
    ridge = np.diag([1e-4] * (len(beta) - 1) + [1e-7]) * weights.sum()
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        beta += np.linalg.solve((x * (weights * p * (1 - p))[:, None]).T @ x + ridge, x.T @ (weights * (good - p)) - ridge @ beta)
    return tuple((beta / scale).tolist())


def _own_lines(texts: list[tuple[int, list[bytes]]]) -> list[tuple[int, list[bytes]]]:
    """The texts without lines that several of them share: boilerplate says nothing about a class."""
    seen = Counter(line for _, parts in texts for line in {x for part in parts for x in part.split(b"\n")})
    return [(q, [b"\n".join(x for x in part.split(b"\n") if seen[x] == 1) for part in parts]) for q, parts in texts]


def train(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """The model from a bounded sample of the labelled documents.

    Of each class the first ``SAMPLE_DOCS`` ids by a hash are looked up in one
    scan of the documents, and at most ``SAMPLE_BLOCKS`` blocks of their texts
    come to the driver. Half of the documents build the dictionaries, the
    other half the curve, weighted to the class shares among all labels.
    """
    labelled = (labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality")))
    share = {r["quality"]: r["count"] for r in labelled.groupBy("quality").count().collect()}
    total = sum(share.values())
    prior = float(np.log((share.get(1, 0) + 1) / (share.get(0, 0) + 1)))
    if len(share) < 2:
        return QualityModel(None, None, (0.0, 0.0, 0.0, prior))
    chosen = [labelled.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS) for q in (0, 1)]
    blocks = (docs.select("doc_id", null_safe("text").alias("text")).join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
              .select("doc_id", "quality", F.posexplode(F.expr(
                  f"transform(sequence(0, length(text) div {BLOCK_BYTES}), i -> substring(text, i * {BLOCK_BYTES} + 1, {BLOCK_BYTES}))")))
              .where("col != ''").orderBy(F.xxhash64("doc_id", "pos"), "doc_id", "pos").limit(SAMPLE_BLOCKS))
    texts: dict[tuple, list[bytes]] = defaultdict(list)
    for r in sorted(blocks.collect()):
        texts[r.doc_id, r.quality].append(r.col.encode())
    halves: list[list] = [[], []]
    for n, ((_, quality), parts) in enumerate(sorted(texts.items(), key=lambda t: (t[0][1], t[0][0]))):
        halves[n % 2].append((quality, parts))
    if len({quality for quality, _ in halves[1]}) < 2:  # too few texts for a curve
        return QualityModel(None, None, (0.0, 0.0, 0.0, prior))
    own = _own_lines(halves[0])
    try:
        good, bad = (zstandard.train_dictionary(DICTIONARY_BYTES, [b for q, parts in own if q == want for b in parts]).as_bytes()
                     for want in (1, 0))
    except zstandard.ZstdError:  # too few texts for a dictionary
        return QualityModel(None, None, (0.0, 0.0, 0.0, prior))
    scorer = Scorer(QualityModel(good, bad, ()))
    quality = np.array([q for q, _ in halves[1]], float)
    counts = {q: max((quality == q).sum(), 1) for q in (0, 1)}
    weights = np.array([share[int(q)] / total / counts[int(q)] for q in quality])
    return QualityModel(good, bad, _logistic(np.array([scorer.features(parts) for _, parts in halves[1]]), quality, weights))


def scored(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "quality_score") -> DataFrame:
    """``docs`` with the probability that a text is good.

    Every whole text is scored. A null, empty or very short text gets close
    to the share of good labels. ``score_col`` must be a new name; all other
    columns pass through, repeated rows score alike, and an empty table gives
    an empty result.
    """

    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(shared.value)
        for texts in batches:
            yield texts.map(lambda text: scorer.score(text.encode())).astype("float64")

    return docs.withColumn(score_col, score(null_safe(text_col)))


def for_training(labels: DataFrame) -> DataFrame:
    """Labels without those held out: every fourth document by the checksum of its id."""
    return labels.where(~held_out("doc_id"))


def held_out(id_col: str) -> F.Column:
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every stored document, learnt from labels that are not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train(docs, for_training(read_table(spark, tables_dir, "labels")))
    return scored(docs, model, score_col="score").select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= KEEP_AT).cast("int").alias("predicted"))
