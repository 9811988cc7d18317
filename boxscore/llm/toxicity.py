"""Toxic texts by a convolutional classifier over hashed words."""

from __future__ import annotations

import re
from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxscore.llm.convnet import ConvNet, calibrated
from boxscore.llm.scratch import Scratch, small_batches
from boxscore.operators.sizing import bounded_broadcast

BUCKETS = 1 << 24
KNOWN = 5000  # word buckets with an embedding of their own
SIZE = 8
FOLDS = 3  # scores are calibrated on texts that a model has not seen
ROUNDS = 6  # times that all tasks train and their models are averaged
PASSES, FEW_PASSES = 2, 6  # over a round's texts; the latter for FEW texts or less
FEW = 2000
STEP_TEXTS = 32  # texts in one step of training
BLOCK_TEXTS, BLOCK_WORDS = 2048, 2_000_000  # what a task holds in training
DOUBT = 0.05  # added to the variance of log odds, so that more rows do not raise all weights
FRACTION = 1 << 24  # steps of 1 in which weights are summed
MEMO_WORDS = 200_000  # looked up words that a task keeps
BATCH = 100  # texts scored at a time
_WORDS = re.compile(r"\w+")


def word_buckets(text: str, memo: dict[str, int]) -> np.ndarray:
    """The bucket of each word.  ``memo`` holds words already hashed."""
    words = _WORDS.findall(text.lower())
    if len(memo) > MEMO_WORDS:
        memo.clear()
    for word in set(words).difference(memo):
        memo[word] = xxhash.xxh3_64_intdigest(word) % BUCKETS
    return np.fromiter(map(memo.__getitem__, words), np.int32, len(words))


@dataclass
class ToxicityModel:
    """``rows`` gives each known bucket its embedding; all others are 0."""

    rows: dict[int, int]
    net: ConvNet
    slope: float
    offset: float
    thresholds: dict[str | None, float]
    threshold: float

    def scores(self, texts: list[str], memo: dict[str, int] | None = None) -> np.ndarray:
        """A score for each text.  ``memo`` holds words already looked up."""
        memo, rows, found = {} if memo is None else memo, self.rows, []
        for text in texts:
            words = _WORDS.findall(text.lower())
            if len(memo) > MEMO_WORDS:
                memo.clear()
            for word in set(words).difference(memo):
                memo[word] = rows.get(xxhash.xxh3_64_intdigest(word) % BUCKETS, 0)
            found.append(np.fromiter(map(memo.__getitem__, words), np.int32, len(words)))
        return 1 / (1 + np.exp(-np.clip(self.slope * self.net.logits(found) + self.offset, -30, 30)))


def _log_odds(inside: np.ndarray, texts: np.ndarray, toxic: int, clean: int) -> np.ndarray:
    """By how many standard deviations a word's log odds in toxic texts exceed
    those in clean ones.  ``inside`` of the ``texts`` that have it are toxic."""
    a, b = inside + 0.5, texts - inside + 0.5
    odds = np.log(a / np.maximum(toxic + 1 - a, 0.5)) - np.log(b / np.maximum(clean + 1 - b, 0.5))
    return odds / np.sqrt(DOUBT + 1 / a + 1 / b)


def _best_threshold(scores: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
    """Between two scores where the most weight is judged right."""
    order = np.argsort(scores)
    right = (weights * labels).sum() + np.concatenate([[0], np.cumsum(np.where(labels[order] > 0, -weights[order], weights[order]))])
    edges = np.concatenate([[0], scores[order], [1]])
    middles = (edges[:-1] + edges[1:]) / 2
    best = np.flatnonzero(right >= right.max() - 1e-9)
    return float(np.clip(middles[best[np.abs(middles[best] - 0.5).argmin()]], 0.2, 0.8))


def _labelled_words(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Each labelled text as its words' buckets, written in random order, with
    lang, toxic and fold.  Equal texts share a fold."""
    labels = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic in (0, 1)")
    labels = bounded_broadcast(labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")))

    def buckets(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        memo: dict[str, int] = {}
        for texts in batches:
            yield texts.map(lambda x: word_buckets(x, memo))

    buckets.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    rows = docs.select(F.col("doc_id").cast("long"), "text", "lang").where("text is not null").join(labels, "doc_id")
    fold = F.pmod(F.xxhash64("text"), F.lit(FOLDS)).cast("int").alias("fold")
    rows = rows.select("doc_id", "lang", "toxic", fold, F.pandas_udf(buckets, "array<int>")("text").alias("words"))
    return Scratch(spark, "toxicity-fit").keep(rows.repartition("doc_id").sortWithinPartitions(F.xxhash64("doc_id", "words")), "words")


def _telling_words(rows: DataFrame, toxic: int, clean: int) -> pd.DataFrame:
    """The most telling buckets seen in two texts or more.  ``toxic0`` and
    ``texts0`` say how many texts of fold 0 have them, and so on."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, kinds = batch.column(2), batch.column(0).to_numpy() * 2 + batch.column(1).to_numpy()
            ends = words.offsets.to_numpy()
            every = words.values.to_numpy().astype(np.int64)
            own = [np.unique(every[i:j]) * 2 * FOLDS + kind for i, j, kind in zip(ends, ends[1:], kinds)]
            found, texts = np.unique(np.concatenate([np.zeros(0, np.int64), *own]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (found // (2 * FOLDS), found % (2 * FOLDS), texts)], names=["bucket", "kind", "texts"])

    found = rows.select("fold", "toxic", "words").mapInArrow(count, "bucket long, kind long, texts long")
    of_fold = [F.sum(F.when(where, F.col("texts")).otherwise(0)).alias(f"{name}{k}") for k in range(FOLDS)
               for name, where in (("toxic", F.col("kind") == 2 * k + 1), ("texts", F.floor(F.col("kind") / 2) == k))]
    found = found.groupBy("bucket").agg(F.sum("texts").alias("texts"), F.sum(F.col("texts") * (F.col("kind") % 2)).alias("toxic"), *of_fold).where("texts > 1")
    a, b = F.col("toxic") + 0.5, F.col("texts") - F.col("toxic") + 0.5
    odds = F.log(a / F.greatest(toxic + 1 - a, F.lit(0.5))) - F.log(b / F.greatest(clean + 1 - b, F.lit(0.5)))
    return found.orderBy(F.abs(odds / F.sqrt(DOUBT + 1 / a + 1 / b)).desc(), "bucket").limit(KNOWN).toPandas()


def _blocks(batches: Iterator[pa.RecordBatch], known: np.ndarray) -> Iterator[tuple[list[np.ndarray], pd.DataFrame]]:
    """A task's texts (words last) as rows of the embedding table, and their
    other columns, in blocks that fit in memory."""
    place = np.zeros(BUCKETS, np.uint16)
    place[known] = np.arange(1, len(known) + 1)
    texts, others, size = [], [], 0
    for batch in batches:
        words = batch.column(batch.num_columns - 1)
        ends, every, start = words.offsets.to_numpy(), place[words.values.to_numpy()], 0
        rest = pa.Table.from_batches([batch]).drop_columns([batch.schema.names[-1]]).to_pandas()
        for i in range(len(batch)):
            texts.append(every[ends[i]:ends[i + 1]])
            size += len(texts[-1])
            if len(texts) >= BLOCK_TEXTS or size >= BLOCK_WORDS:
                yield texts, pd.concat([*others, rest[start:i + 1]], ignore_index=True)
                texts, others, size, start = [], [], 0, i + 1
        others.append(rest[start:])
    if texts:
        yield texts, pd.concat(others, ignore_index=True)


def _train(rows: DataFrame, nets: list[ConvNet], known: np.ndarray, weights: list[float], passes: int) -> None:
    """One round: each task trains copies of ``nets`` on its rows, and ``nets``
    become the copies' mean, weighed by texts.  Net k leaves out fold k.
    ``weights`` are those of clean and toxic texts."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen = deepcopy(nets), [0] * len(nets)
        for texts, rest in _blocks(batches, known):
            for k, net in enumerate(own):
                mine = np.flatnonzero(rest["fold"] != k)
                toxic = rest["toxic"].to_numpy()[mine]
                net.fit([texts[i] for i in mine], toxic.astype(float), np.array(weights)[toxic], epochs=passes, batch=STEP_TEXTS)
                seen[k] += len(mine)
        for k, net in enumerate(own):
            # Whole numbers have the same sum in any order.  The last one counts texts.
            total = np.rint(np.append(net.flat(), 1).astype(float) * seen[k] * FRACTION).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(total), k)), pa.array(np.arange(len(total))), pa.array(total)], names=["net", "place", "total"])

    totals = rows.select("fold", "toxic", "words").mapInArrow(train, "net long, place long, total long")
    totals = totals.groupBy("net", "place").agg(F.sum("total").alias("total")).toPandas().sort_values(["net", "place"])
    for k, net in enumerate(nets):
        total = totals["total"].to_numpy(float)[totals["net"] == k]
        if total[-1]:
            net.load(total[:-1] / total[-1])


def _unseen_logits(rows: DataFrame, nets: list[ConvNet], known: np.ndarray) -> pd.DataFrame:
    """How many texts of each lang and label have which logit, in hundredths,
    by the net that left them out."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, rest in _blocks(batches, known):
            logits = np.zeros(len(texts))
            for k in range(FOLDS):
                for own in np.array_split(mine := np.flatnonzero(rest["fold"] == k), len(mine) // BATCH + 1):
                    logits[own] = nets[k].logits([texts[i] for i in own])
            columns = [pa.array(rest["lang"], pa.string()), pa.array(rest["toxic"], pa.int32()), pa.array(np.rint(logits.clip(-40, 40) * 100), pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "toxic", "logit"])

    found = rows.select("lang", "fold", "toxic", "words").mapInArrow(judge, "lang string, toxic int, logit int")
    return found.groupBy("lang", "toxic", "logit").count().toPandas().sort_values(["logit", "toxic", "lang"])


def fit_toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on all labelled documents: ``docs`` (doc_id, text, lang) and
    ``labels`` (doc_id, toxic 0 or 1).

    Words are counted, the networks trained and the thresholds set on every
    labelled text, whole, where Spark holds it; the driver gets sums whose size
    does not depend on the table's.  Rows without an id, text or label are left
    out; a document with both labels is toxic.  Without rows of both kinds the
    model scores every text at the share of toxic rows.
    """
    rows = _labelled_words(spark, docs, labels)
    counts = {(r.fold, r.toxic): r["count"] for r in rows.groupBy("fold", "toxic").count().collect()}
    toxic, clean = (np.array([counts.get((k, kind), 0) for k in range(FOLDS)]) for kind in (1, 0))
    if not toxic.sum() or not clean.sum():
        share = (toxic.sum() + 1) / (toxic.sum() + clean.sum() + 2)
        return ToxicityModel({}, ConvNet(np.zeros((1, SIZE))), 0.05, float(np.log(share / (1 - share))), {}, 0.5)
    with small_batches(spark):
        words = _telling_words(rows, int(toxic.sum()), int(clean.sum()))
        known, nets = words["bucket"].to_numpy(np.int64), []
        for k in range(FOLDS + 1):  # the last one leaves out nothing
            kept = [i for i in range(FOLDS) if i != k]
            inside, texts = (words[[f"{name}{i}" for i in kept]].to_numpy(float).sum(axis=1) for name in ("toxic", "texts"))
            table = np.random.default_rng(5).normal(0, 0.02, (len(known) + 1, SIZE))
            table[1:, 0] = _log_odds(inside, texts, toxic[kept].sum(), clean[kept].sum()) / 5  # start from what single words tell
            table[0] = 0
            net = ConvNet(table)
            for width in net.widths:
                net.weights[f"filter{width}"][::SIZE] = np.abs(net.weights[f"filter{width}"][::SIZE])
            nets.append(net)
        # Toxic texts, which are rare, are learned from in every round and clean
        # ones in one of them, where they weigh as much as in all.
        scale = (toxic.sum() + clean.sum() / ROUNDS) / (toxic.sum() + clean.sum())
        for turn in range(ROUNDS):
            own = rows.where((F.col("toxic") == 1) | (F.pmod(F.xxhash64("doc_id", F.lit("turn")), F.lit(ROUNDS)) == turn))
            _train(own, nets, known, [scale * ROUNDS, scale], PASSES if toxic.sum() + clean.sum() > FEW else FEW_PASSES)
        # Languages with few toxic texts share a threshold.
        langs = [r.lang for r in rows.where("toxic = 1 and lang is not null").groupBy("lang").count().where("count >= 20").collect()]
        unseen = _unseen_logits(rows.withColumn("lang", F.when(F.col("lang").isin(langs), F.col("lang"))), nets, known)
    logits, labelled, texts = unseen["logit"].to_numpy() / 100, unseen["toxic"].to_numpy(float), unseen["count"].to_numpy(float)
    slope, offset = calibrated(logits, labelled, texts, texts)
    scores = 1 / (1 + np.exp(-np.clip(slope * logits + offset, -30, 30)))
    thresholds = {}
    for lang in sorted(langs):
        own = (unseen["lang"] == lang).to_numpy()
        thresholds[lang] = _best_threshold(scores[own], labelled[own], texts[own])
    return ToxicityModel({bucket: i + 1 for i, bucket in enumerate(known.tolist())}, nets[-1], slope, offset, thresholds, _best_threshold(scores, labelled, texts))


def with_toxicity(spark: SparkSession, docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` (text, lang and any other columns) with ``toxicity``, a score
    from 0 to 1 over the whole text, and ``toxic``: whether it reaches the
    threshold of the row's language.

    Null and empty texts are scored like a text of unknown words.  Languages
    that are null or were rare among the labels share one threshold.  Columns
    of these two names are replaced.  An empty table stays empty.
    """
    shared = spark.sparkContext.broadcast(model)  # bounded by the known words

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        memo: dict[str, int] = {}
        for texts in batches:
            yield pd.Series(np.concatenate([np.zeros(0), *(shared.value.scores(texts[i:i + BATCH].tolist(), memo) for i in range(0, len(texts), BATCH))]))

    score.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    threshold = F.lit(model.threshold)
    for lang, value in model.thresholds.items():
        threshold = F.when(F.col("lang") == lang, value).otherwise(threshold)
    scored = docs.withColumn("toxicity", F.pandas_udf(score, "double")(F.coalesce("text", F.lit(""))))
    return scored.withColumn("toxic", F.col("toxicity") >= threshold)
