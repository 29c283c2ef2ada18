"""Toxicity scores from weak supervision.

Many weak voters look at a document: each term of a lexicon votes "toxic" where
it occurs, the absence of all terms votes "clean", several different terms vote
"toxic", and a human label votes as it says. A generative model estimates how
reliable each voter is and how much voters repeat each other, without taking any
of them for the truth. Its posterior labels train a linear classifier, which
scores all documents from their text alone.

Lexicon and model are fitted on at most SAMPLE labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import lgamma, log
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.shared import checkpointed

SAMPLE = 20_000
# Terms are words and their first letters, as insults are often compounded.
STEMS = (4, 5, 6)
TERMS = 96
# A term must follow this many different words in toxic documents, so that copies of one text add none.
CONTEXTS = 3
# A term is left out if documents at random would be toxic as often as those with the term with this chance.
CHANCE = 1e-6
# How many times more common a term must be in toxic documents than in others.
LIFT = 5.0
WORDS = re.compile(r"[^\W\d_]+")


class ToxicityModel(NamedTuple):
    terms: list[str]
    weights: np.ndarray
    bias: float


def text_terms(text: str | None, known: set[str] | None = None) -> set[str]:
    """Words of a text and their stems; only those in known, if given."""
    words = set(WORDS.findall((text or "").lower()))
    found = words.union(*({word[:size] for word in words if len(word) > size} for size in STEMS))
    return found if known is None else found & known


def _term_contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = set()
        for text in batch["text"]:
            words = WORDS.findall((text or "").lower())
            for before, word in zip(["", *words], words):
                found.update((term, before) for term in {word, *(word[:size] for size in STEMS)})
        yield pd.DataFrame(found, columns=["term", "before"])


def find_lexicon(sample: DataFrame) -> list[str]:
    """Terms that mark toxic documents of sample (text, toxic), the most telling first."""
    sizes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    toxic = sample.where("toxic = 1").select("text").mapInPandas(_term_contexts, "term string, before string")
    contexts = toxic.distinct().groupBy("term").count().where(F.col("count") >= CONTEXTS)
    candidates = {row["term"]: row["count"] for row in contexts.collect()}  # as bounded as the sample

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = Counter(
                (term, toxic)
                for text, toxic in zip(batch["text"], batch["toxic"])
                for term in text_terms(text, candidates.keys())
            )
            yield pd.DataFrame([(*key, n) for key, n in counts.items()], columns=["term", "toxic", "n"])

    counts = sample.mapInPandas(count, "term string, toxic int, n bigint").groupBy("term", "toxic").agg(F.sum("n").alias("n"))
    documents = {(row["term"], row["toxic"]): row["n"] for row in counts.collect()}
    return choose_terms(candidates, documents, sizes)


def choose_terms(contexts: dict[str, int], documents: dict[tuple[str, int], int], sizes: dict[int, int]) -> list[str]:
    """Up to TERMS terms that are at least LIFT times as common in toxic documents and mostly occur there.

    documents counts the documents of either class with each term. Of a word and
    its stem only one is taken: the stem if it is much more common.
    """
    merit = {}
    for term, number in contexts.items():
        toxic, clean = documents.get((term, 1), 0), documents.get((term, 0), 0)
        lift = toxic / max(1, sizes.get(1, 0)) * max(1, sizes.get(0, 0)) / (1 + clean)
        share = sizes.get(1, 0) / max(1, sum(sizes.values()))
        luck = lgamma(toxic + clean + 1) - lgamma(toxic + 1) - lgamma(clean + 1) + toxic * log(max(share, 1e-9))
        if lift >= LIFT and toxic >= 2 * (1 + clean) and luck < log(CHANCE):
            merit[term] = min(number, toxic) * np.log(lift)
    chosen: list[str] = []
    for term in sorted(merit, key=lambda term: (-merit[term], -len(term), term)):
        if not any(term.startswith(other) or other.startswith(term) for other in chosen):
            chosen.append(term)
        if len(chosen) == TERMS:
            break
    return chosen


def posterior_labels(votes: np.ndarray, prior: float, rounds: int = 30) -> np.ndarray:
    """Probability of "toxic" for each row of votes: 1 toxic, -1 clean, 0 abstained.

    Expectation maximisation over each voter's rate of either vote in either
    class. Voters that go together more than the classes explain share their
    weight: each is divided by the sum of its correlations.
    """
    fires = np.stack([votes == 1, votes == -1], axis=2).astype(float)
    balance = votes.sum(axis=1)
    belief = np.where(balance > 0, 0.9, np.where(balance < 0, 0.1, prior))
    for _ in range(rounds):
        rates, residual = [], votes.astype(float)
        for weight, members in ((belief, belief >= 0.5), (1 - belief, belief < 0.5)):
            rates.append((np.einsum("n,nvk->vk", weight, fires) + 0.1) / (weight.sum() + 1))
            if members.any():
                residual[members] -= votes[members].mean(axis=0)
        spread = np.sqrt((residual**2).mean(axis=0)) + 1e-9
        together = np.abs(residual.T @ residual / len(votes) / np.outer(spread, spread))
        share = 1 / np.where(together > 0.5, together, 0).sum(axis=1).clip(1)
        gain = np.log(rates[0] / rates[1])
        odds = np.log(prior / (1 - prior)) + np.einsum("nvk,vk,v->n", fires, gain, share)
        belief = 1 / (1 + np.exp(-odds.clip(-30, 30)))
    return belief


def fit_linear(features: np.ndarray, labels: np.ndarray, penalty: float = 1.0, rounds: int = 25) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on soft labels, by Newton's method."""
    inputs = np.column_stack([features, np.ones(len(features))])
    weights, ridge = np.zeros(inputs.shape[1]), np.diag([penalty] * features.shape[1] + [1e-3])
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-(inputs @ weights).clip(-30, 30)))
        slope = inputs.T @ (guess - labels) + ridge @ weights
        curve = (inputs * (guess * (1 - guess))[:, None]).T @ inputs + ridge
        weights = weights - np.linalg.solve(curve, slope)
    return weights[:-1], float(weights[-1])


def _features(found: np.ndarray) -> np.ndarray:
    """Terms of a document, and how many different ones it has."""
    return np.column_stack([found, np.log1p(found.sum(axis=1))])


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Model from docs (id_col, text_col) and labels (id_col, toxic 0 or 1); other labels don't count.

    Of more than SAMPLE labels, those with the smallest hash of their id are taken.
    """
    known = labels.where("toxic in (0, 1)").select(id_col, F.col("toxic").cast("int").alias("toxic")).distinct()
    chosen = F.broadcast(known.orderBy(F.xxhash64(id_col), "toxic").limit(SAMPLE))  # no more than SAMPLE short rows
    sample = checkpointed(docs.select(id_col, F.col(text_col).alias("text")).join(chosen, id_col).select("text", "toxic"))
    terms = find_lexicon(sample)

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = set(terms)
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "terms": [sorted(text_terms(t, known)) for t in batch["text"]]})

    seen = sample.mapInPandas(look, "toxic int, terms array<string>").toPandas()
    if not len(seen):
        return ToxicityModel([], np.zeros(1), -3.0)
    found = np.array([[term in have for term in terms] for have in map(set, seen["terms"])], float).reshape(len(seen), -1)
    number = found.sum(axis=1)
    votes = np.column_stack([found, np.where(number == 0, -1, 0), number >= 2, np.where(seen["toxic"] == 1, 1, -1)])
    prior = float(np.clip(seen["toxic"].mean(), 0.01, 0.99))
    return ToxicityModel(terms, *fit_linear(_features(found), posterior_labels(votes, prior)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, score) for every row of docs: 0 to 1, higher for likelier toxic texts.

    A null or empty text scores like any text without a term of the lexicon.
    """
    terms, weights, bias = model

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, known = {term: i for i, term in enumerate(terms)}, set(terms)
        for batch in batches:
            found = np.zeros((batch.num_rows, len(terms)))
            for row, text in enumerate(batch.column(1)):
                found[row, [place[term] for term in text_terms(text.as_py(), known)]] = 1
            scores = 1 / (1 + np.exp(-(_features(found) @ weights + bias).clip(-30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=[id_col, "score"])

    pairs = docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string"))
    return pairs.mapInArrow(run, f"`{id_col}` bigint, score double")
