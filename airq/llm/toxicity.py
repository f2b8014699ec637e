"""Predict toxicity categories one after another with a chain of linear models.

Each category has a logistic model over the words that go with it. The models form a
chain: later ones also see the probabilities of the categories before them. In training
these come from models that did not see the row (out of fold), so a later model learns
how far an earlier one can be trusted on new texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airq.llm.text import keep_given, words
from airq.session import ensure_checkpoint_dir

MAX_LABELLED = 10_000
MAX_WORDS = 300
LEAST_Z = 5.0
FOLDS = 3
RIDGE = 0.05


@dataclass(frozen=True)
class Link:
    """The model of one category: weights by word, then by earlier category."""

    category: str
    base: float
    words: dict[str, float]
    earlier: dict[str, float]


def _telling_words(rows: DataFrame, category: str, most: int) -> list[str]:
    """Words whose documents have the category clearly more or less often than all do."""
    total = rows.agg(F.count(category), F.avg(category)).first()
    count, share = total[0], total[1]
    if not count or share in (0.0, 1.0):
        return []
    z = (F.col("hits") - F.col("n") * share) / F.sqrt(F.col("n") * (share * (1 - share)))
    return [r["word"] for r in
            rows.where(F.col(category).isNotNull())
            .select(category, F.explode(F.array_distinct("w")).alias("word"))
            .groupBy("word").agg(F.count("*").alias("n"), F.sum(category).alias("hits"))
            .where("n >= 5").withColumn("z", F.abs(z)).where(F.col("z") >= LEAST_Z)
            .orderBy(F.desc("z"), "word").limit(most).collect()]


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Ridge logistic weights by Newton steps; the last column of ``x`` is constant."""
    weights = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], RIDGE)
    penalty[-1] = 1e-6
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curve, x.T @ (y - p) - penalty * weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_chain(docs: DataFrame, key: str, text: str, labels: DataFrame, categories: Sequence[str],
              max_labelled: int = MAX_LABELLED, max_words: int = MAX_WORDS) -> list[Link]:
    """Fit one :class:`Link` per category on the documents that ``labels`` names.

    ``labels`` has the key and a 0/1 column for each category; rows with a null label
    are skipped. The words of a model, at most ``max_words``, and its weights come from
    about ``max_labelled`` labelled documents, drawn evenly by a hash of the key. A category without both classes gets a constant probability.
    """
    marks = labels.select(F.col(key).alias("_key"), *[F.col(c).cast("double") for c in categories])
    share = max_labelled / max(marks.count(), 1)
    drawn = F.pmod(F.xxhash64("_key", F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000)
    # The sample's keys are few by construction, so the texts needn't move to meet them.
    ensure_checkpoint_dir(docs.sparkSession)
    rows = (docs.select(F.col(key).alias("_key"), F.col(text).alias("_body"))
            .join(F.broadcast(marks.where(drawn)), "_key")
            .withColumn("w", words(F.col("_body"))).drop("_body").checkpoint())
    chosen = {c: _telling_words(rows, c, max_words) for c in categories}
    known = sorted({w for ws in chosen.values() for w in ws})
    sample = (rows
              .select(F.pmod(F.xxhash64("_key", F.lit("fold")), F.lit(FOLDS)).alias("fold"),
                      F.array_intersect("w", _literals(known)).alias("found"), *categories).collect())
    place = {w: i for i, w in enumerate(known)}
    seen = np.zeros((len(sample), len(known)))
    for i, row in enumerate(sample):
        seen[i, [place[w] for w in row["found"]]] = 1
    fold = np.array([row["fold"] for row in sample], int)
    chain, before = [], np.empty((len(sample), 0))
    for category in categories:
        y = np.array([np.nan if row[category] is None else row[category] for row in sample], float)
        has = ~np.isnan(y)
        x = np.hstack([seen[:, [place[w] for w in chosen[category]]], before, np.ones((len(sample), 1))])
        if not has.any() or len(set(y[has])) < 2:
            share = float(np.clip(y[has].mean() if has.any() else 0.0, 1e-6, 1 - 1e-6))
            chain.append(Link(category, float(np.log(share / (1 - share))), {}, {}))
            held_out = np.full(len(sample), share)
        else:
            weights = _logistic(x[has], y[has])
            n = len(chosen[category])
            chain.append(Link(category, float(weights[-1]),
                              dict(zip(chosen[category], weights[:n].tolist())),
                              dict(zip([c.category for c in chain], weights[n:-1].tolist()))))
            held_out = np.empty(len(sample))
            for k in range(FOLDS):
                away = has & (fold != k)
                held_out[fold == k] = 1 / (1 + np.exp(-np.clip(
                    x[fold == k] @ _logistic(x[away], y[away]), -30, 30)))
        before = np.hstack([before, held_out[:, None]])
    return chain


def _literals(values: Sequence[str]) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def predict_chain(docs: DataFrame, text: str, chain: Sequence[Link]) -> DataFrame:
    """Add a probability column ``p_<category>`` for each link; every row stays.

    A null or empty text is judged as one without words. A given column called like a new
    one is kept under its name with ``_given`` added.
    """
    known = sorted({w for link in chain for w in link.words})
    added = [f"p_{link.category}" for link in chain]
    rows = keep_given(docs, *added).select(
        F.struct("*").alias("given"), F.array_intersect(words(docs[text]), _literals(known)).alias("found"))
    for link in chain:
        score = F.lit(link.base)
        if link.words:
            weights = F.create_map(*[F.lit(x) for pair in sorted(link.words.items()) for x in pair])
            score = score + F.aggregate("found", F.lit(0.0), lambda total, word: total + F.coalesce(
                F.try_element_at(weights, word), F.lit(0.0)))
        for category, weight in link.earlier.items():
            score = score + F.col(f"p_{category}") * weight
        rows = rows.withColumn(f"p_{link.category}", 1 / (1 + F.exp(-score)))
    return rows.select("given.*", *added)
