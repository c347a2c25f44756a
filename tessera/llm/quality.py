"""Document quality by compression with dictionaries of good and bad text.

Text that resembles a dictionary compresses to fewer bytes with it.  The
difference between a document's sizes under the two dictionaries, relative to
their sum, is the only feature; a logistic curve turns it into a score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage

PASSAGE_CHARS = 500  # texts are compressed in passages, so that the dictionary matters throughout a long one
SAMPLE_DOCUMENTS = 5000  # labelled documents of each class that a model is fitted on
SAMPLE_PASSAGES = 6000  # their passages that reach the driver, for each class
DICTIONARY_BYTES = 400_000
LEVEL = 6


def _passages(text: str | None) -> list[bytes]:
    text = text or ""
    return [text[i : i + PASSAGE_CHARS].encode("utf-8", "surrogatepass") for i in range(0, len(text), PASSAGE_CHARS)]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False, write_dict_id=False)


@dataclass(frozen=True)
class CompressionClassifier:
    """Two dictionaries and the logistic curve over the normalised size difference."""

    good: bytes
    bad: bytes
    slope: float = 1.0
    offset: float = 0.0

    def differences(self, texts: list[str | None]) -> np.ndarray:
        """(bad size - good size) / (bad size + good size) of each whole text; 0 for an empty one."""
        good, bad = _compressor(self.good), _compressor(self.bad)
        sizes = np.zeros((len(texts), 2))
        for i, text in enumerate(texts):
            for passage in _passages(text):
                sizes[i] += len(good.compress(passage)), len(bad.compress(passage))
        return (sizes[:, 1] - sizes[:, 0]) / np.maximum(sizes.sum(axis=1), 1)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is good."""
        return _logistic(self.slope * self.differences(texts) + self.offset)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _fit_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset of a lightly regularised logistic regression on weighted rows."""
    scale = np.std(x) or 1.0
    design, beta = np.column_stack([x / scale, np.ones(len(x))]), np.zeros(2)
    share = weight / weight.sum()
    for _ in range(rounds):
        p = _logistic(design @ beta)
        slope = design.T @ (share * (y - p)) - 1e-4 * beta
        curve = (design * (share * p * (1 - p))[:, None]).T @ design + 1e-4 * np.eye(2)
        beta = beta + np.linalg.solve(curve, slope)
    return float(beta[0] / scale), float(beta[1])


def _difference(model: CompressionClassifier) -> Callable[[Column], Column]:
    @F.pandas_udf("double")
    def difference(texts: pd.Series) -> pd.Series:
        return pd.Series(model.differences(list(texts)))

    return difference


def fit_quality(labelled: DataFrame, weights: tuple[float, float] = (1.0, 1.0)) -> CompressionClassifier:
    """A classifier from a bounded table (text, quality), quality 1 for good and 0 for bad text.

    Passages of two thirds of the texts make the dictionaries, at most
    ``SAMPLE_PASSAGES`` of each class; the other texts make the curve.  There
    ``weights`` says how many texts a bad and a good one stand for, so that
    scores follow the classes' real shares.  Rows with other labels or without
    text are ignored; when a class has no rows, every text scores 0.5.
    """
    rows = cut_lineage(labelled.filter("quality in (0, 1) and text != ''").select("quality", "text", F.pmod(F.xxhash64("text"), F.lit(3)).alias("part")))
    cut = F.expr(f"regexp_extract_all(text, '(?s).{{1,{PASSAGE_CHARS}}}', 0)")
    pieces = rows.filter("part > 0").select("quality", F.explode(cut).alias("passage"))
    made = []
    for quality in (1, 0):
        held = pieces.filter(F.col("quality") == quality).orderBy(F.xxhash64("passage"), "passage").limit(SAMPLE_PASSAGES)
        made.append("\n".join(r["passage"] for r in held.collect()).encode()[:DICTIONARY_BYTES].ljust(16))
    model = CompressionClassifier(*made)
    known = rows.filter("part = 0").select(_difference(model)(F.col("text")).alias("x"), "quality").toPandas()
    if known["quality"].nunique() < 2:
        return CompressionClassifier(*made, slope=0.0)
    weight = np.array(weights)[known["quality"].to_numpy(dtype=int)]
    return CompressionClassifier(*made, *_fit_curve(known["x"].to_numpy(), known["quality"].to_numpy(dtype=float), weight))


def quality_score(model: CompressionClassifier) -> Callable[[Column], Column]:
    """Column function: the model's score of whole texts, empty and null ones included."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(list(texts)))

    return score


def held_out(doc_id: Column) -> Column:
    """True for the third of the documents whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_on_labels(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> CompressionClassifier:
    """The classifier of ``docs`` by ``labels.quality``, without the held-out documents.

    It is fitted on at most ``sample`` labelled documents of each class, picked
    by a hash of their id; only that bounded list of ids is broadcast.  Each
    class weighs as much as all its labels that are not held out.
    """
    marks = labels.select(F.col("doc_id").alias("_id"), "quality").filter(~held_out(F.col("_id"))).distinct()
    counts = dict(marks.filter("quality in (0, 1)").groupBy("quality").count().collect())
    weights = tuple(max(1.0, counts.get(q, 0) / sample) for q in (0, 1))
    picked = [marks.filter(F.col("quality") == q).orderBy(F.xxhash64("_id"), "_id").limit(sample) for q in (0, 1)]
    return fit_quality(docs.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), F.col("doc_id") == F.col("_id")), weights)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every document; predicted is 1 from a score of 0.5."""
    score = quality_score(fit_on_labels(docs, labels))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
