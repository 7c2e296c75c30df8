"""Toxic passages: where they stand in a text, and how likely the text is toxic.

A labelled sample gives each word its log-odds between toxic and clean texts,
smoothed by a Dirichlet prior that follows the word's frequency in the whole
sample.  Words that are surely more common in toxic texts score their log-odds;
every other word costs a little.  One linear scan then finds all maximal-scoring
passages of a text.

Long texts hold high-scoring passages by chance.  The tail of the clean sample's
scores, an extreme-value law, tells how many such passages a clean text of that
length would hold.  The evidence of a text's significant passages is added up and
turned into a probability by a logistic curve fitted on the same sample.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
# Labelled texts to learn from, and words the lexicon may hold.
SAMPLE_TEXTS = 40_000
LEXICON_WORDS = 50_000
# Texts' worth of prior, spread over the words by their frequency: this times the root of
# the number of texts, so that the prior fades as the sample grows but never outweighs it.
PRIOR_WEIGHT = 2.5
# A word counts if its log-odds are this high even two standard errors down.
LEAST_ODDS = 1.0
# Cost of an ordinary word: about its log-odds when one word in fifty of a
# toxic text is toxic.
WORD_COST = 0.02
# A passage is significant if a clean text holds fewer than one in twenty like it.
SIGNIFICANT = math.log(20)

SCORED = ("score double, passages array<struct<first_word:int,last_word:int,"
          "score:double,surprise:double>>")


def find_passages(hits: list[tuple[int, float]], cost: float = WORD_COST
                  ) -> list[tuple[int, int, float]]:
    """All maximal-scoring passages as first word, last word and score.

    ``hits`` holds the places and scores of the scoring words, in order; the
    words between them cost ``cost`` each.  Every candidate remembers the last
    one before it that starts lower, so the scan takes linear time.
    """
    found: list[tuple[int, int, float, float, int]] = []
    total, previous = 0.0, -1
    for place, value in hits:
        total -= cost * (place - previous - 1)
        first, low = place, total
        total += value
        previous = place
        j = len(found) - 1
        while True:
            while j >= 0 and found[j][2] >= low:
                j = found[j][4]
            if j < 0 or found[j][3] >= total:
                found.append((first, place, low, total, j))
                break
            first, low, link = found[j][0], found[j][2], found[j][4]
            del found[j:]
            j = link
    return [(first, last, high - low) for first, last, low, high, _ in found]


@dataclass
class Lexicon:
    """Scores of the words that mark toxic texts."""

    odds: dict[str, float]

    def scan(self, text: str | None) -> tuple[int, list[tuple[int, int, float]]]:
        """Number of words in the text, and its passages."""
        words = WORD.findall((text or "").lower())
        odds = self.odds
        return len(words), find_passages([(i, odds[w]) for i, w in enumerate(words) if w in odds])


@dataclass
class ToxicityModel:
    """A lexicon, the clean texts' tail law and the final curve."""

    lexicon: Lexicon
    rate: float
    decay: float
    start: float
    slope: float

    def surprise(self, words: int, score: float) -> float:
        """Minus the log of how many such passages a clean text of that length holds."""
        return self.decay * score - math.log(self.rate * max(words, 1))

    def evidence(self, words: int, scores: list[float]) -> float:
        """Sum over the significant passages; the best one counts in any case."""
        each = sorted((self.surprise(words, s) for s in scores), reverse=True)
        return max(0.0, sum(x for i, x in enumerate(each) if i == 0 or x >= SIGNIFICANT))

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.start + self.slope * evidence))))

    def score(self, text: str | Column) -> Column:
        """``score`` from 0 to 1, and the significant ``passages`` in text order."""

        @F.pandas_udf(SCORED)
        def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in batches:
                rows = []
                for text in texts:
                    words, passages = self.lexicon.scan(text)
                    sure = [{"first_word": a, "last_word": b, "score": s, "surprise": x}
                            for a, b, s in passages if (x := self.surprise(words, s)) >= SIGNIFICANT]
                    rows.append((self.probability(
                        self.evidence(words, [s for _, _, s in passages])), sure))
                yield pd.DataFrame(rows, columns=["score", "passages"])

        return scored(text)


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per batch: in how many toxic and clean texts each word stands."""
    for batch in batches:
        toxic, clean = Counter(), Counter()
        for text, label in zip(batch["text"], batch["label"]):
            (toxic if label else clean).update(set(WORD.findall((text or "").lower())))
        words = list(toxic.keys() | clean.keys())
        yield pd.DataFrame({"word": words, "toxic": [toxic[w] for w in words],
                            "clean": [clean[w] for w in words]})


def learn_lexicon(labelled: DataFrame, toxic_texts: int, clean_texts: int) -> Lexicon:
    """Word log-odds from ``text`` and ``label`` (0 or 1); at most LEXICON_WORDS, best first."""
    counts = (labelled.select("text", "label")
              .mapInPandas(_count_words, "word string, toxic long, clean long")
              .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
              .where("toxic > 1"))
    prior_texts = PRIOR_WEIGHT * math.sqrt(toxic_texts + clean_texts)
    prior = (F.col("toxic") + F.col("clean")) * (prior_texts / (toxic_texts + clean_texts))
    toxic, clean = F.col("toxic") + prior, F.col("clean") + prior
    odds = (F.log(toxic / (toxic_texts + prior_texts)) - F.log(clean / (clean_texts + prior_texts)))
    sure = odds - 2 * F.sqrt(1 / toxic + 1 / clean)
    kept = (counts.select("word", odds.alias("odds"), sure.alias("sure"))
            .where(F.col("sure") >= LEAST_ODDS)
            .orderBy(F.desc("sure"), "word").limit(LEXICON_WORDS))
    return Lexicon({row["word"]: row["sure"] for row in kept.collect()})


def fit_tail(words: np.ndarray, best: np.ndarray) -> tuple[float, float]:
    """Rate and decay of high-scoring passages, from clean texts' lengths and best scores."""
    high = best[best >= LEAST_ODDS]
    decay = 1 / max(0.25, (high.sum() - len(high) * LEAST_ODDS + 1) / (len(high) + 1))
    rate = (len(high) + 0.5) / max(words.sum(), 1) * math.exp(decay * LEAST_ODDS)
    return rate, decay


def fit_curve(evidence: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Start and slope of the logistic curve, by Newton steps with a light prior."""
    x = np.column_stack([np.ones(len(evidence)), evidence])
    at = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        slope = x.T @ (label - p) - 0.01 * at
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), slope)
        at += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(at[0]), max(0.0, float(at[1]))


def learn_toxicity(documents: DataFrame, labels: DataFrame, text: str = "text",
                   row_id: str = "doc_id", label: str = "toxic",
                   sample_texts: int = SAMPLE_TEXTS) -> ToxicityModel:
    """Fit a model on at most ``sample_texts`` labelled documents, chosen by a hash of the id.

    Labels that are null, and ids without a document, are left out.  With no
    labelled text of either kind every text gets the share of toxic labels.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col(row_id).isNotNull())
              .groupBy(F.col(row_id).alias("id")).agg(F.max(F.col(label)).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(sample_texts))
    labelled = (documents.select(F.col(row_id).alias("id"), F.col(text).alias("text"))
                .join(F.broadcast(chosen), "id").select("text", "label"))
    sizes = {row["label"]: row["count"] for row in labelled.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    lexicon = learn_lexicon(labelled, toxic, clean) if toxic and clean else Lexicon({})
    if not lexicon.odds:
        share = (toxic + 0.5) / (toxic + clean + 1)
        return ToxicityModel(lexicon, 1.0, 1.0, math.log(share / (1 - share)), 0.0)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [lexicon.scan(t) for t in batch["text"]]
            yield pd.DataFrame({"label": batch["label"], "words": [n for n, _ in rows],
                                "scores": [[s for _, _, s in found] for _, found in rows]})

    # One short row per sampled text.
    fit = labelled.mapInPandas(scan, "label int, words long, scores array<double>").toPandas()
    best = np.array([max(s, default=0.0) for s in fit["scores"]])
    is_clean = fit["label"].to_numpy() == 0
    rate, decay = fit_tail(fit["words"].to_numpy()[is_clean], best[is_clean])
    model = ToxicityModel(lexicon, rate, decay, 0.0, 1.0)
    evidence = np.array([model.evidence(n, list(s)) for n, s in zip(fit["words"], fit["scores"])])
    model.start, model.slope = fit_curve(evidence, fit["label"].to_numpy())
    return model
