"""Toxicity scores by weak supervision.

Words and word beginnings that toxic texts use far more often than others
become lexicon voters; fixed patterns (shouting, insults, masked swearing)
vote beside them. A generative label model estimates, by expectation
maximisation, how often each voter fires on either class and how voters
correlate, so ten voters that repeat each other don't count ten times. Its
posteriors are the labels on which a linear classifier over a wider set of
cues is trained; only the classifier scores documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.common import shared_table, shuffle_partitions

PATTERNS = (
    r"\b[A-Z]{4,}(?:\W+[A-Z]{4,}){2}",
    r"[!?]{3,}",
    r"\b[A-Za-z]\*{2,}[A-Za-z]*",
    r"(?i)\byou(?:'re| are) (?:an?|such an?) \w+",
    r"(?i)\b(?:shut up|go away|hate you|kill your?self)\b",
    r"(.)\1{5,}",
)
BEGINNINGS = (4, 5, 6)
#: Texts of the sample that must hold a cue for its weight to be fitted there.
ENOUGH_TEXTS = 3
WORD = re.compile(r"[^\W\d_]+")


def cues(text: str) -> set[str]:
    """The distinct words of a text and, marked by a hyphen, their beginnings."""
    words = set(WORD.findall(text.lower()))
    found = set(words)
    for n in BEGINNINGS:
        found.update([w[:n] + "-" for w in words if len(w) > n])
    return found


def distinct_words(text_col: str) -> Column:
    """Each stretch of a text between white space once: shorter than the text, with the same ``cues``."""
    return F.array_join(F.array_distinct(F.split(text_col, r"\s+")), " ")


@dataclass
class ToxicityModel:
    """Weights of cues and patterns; without any, every text scores the ``bias``."""

    bias: float = -3.0
    weights: dict[str, float] = field(default_factory=dict)
    patterns: tuple[float, ...] = (0.0,) * len(PATTERNS)

    def score(self, text: str) -> float:
        # Word beginnings are looked up only where some cue has that length.
        found = cues(text) & self.weights.keys()
        total = self.bias + sum(self.weights[c] for c in found)
        total += sum(w for p, w in zip(PATTERNS, self.patterns, strict=True) if w and re.search(p, text))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def label_posteriors(votes: np.ndarray, known: np.ndarray, rounds: int = 10, ridge: float = 0.02) -> np.ndarray:
    """Posterior of class 1 per row of ``votes`` (0/1), given the partly wrong labels ``known``.

    Both classes have their own firing rates (the voters' accuracies) and
    share one covariance (their correlations); the given label is one more
    voter, wrong in one case of a hundred.
    """
    posterior = np.where(known > 0, 0.99, 0.01)
    evidence = np.log(posterior / (1 - posterior))
    for _ in range(rounds):
        share = np.clip(posterior.mean(), 1e-3, 1 - 1e-3)
        ones = posterior @ votes / posterior.sum()
        zeros = (1 - posterior) @ votes / (1 - posterior).sum()
        rest = votes - posterior[:, None] * ones - (1 - posterior)[:, None] * zeros
        weights = np.linalg.solve(rest.T @ rest / len(votes) + ridge * np.eye(votes.shape[1]), ones - zeros)
        logit = (votes - (ones + zeros) / 2) @ weights + np.log(share / (1 - share)) + evidence
        posterior = np.clip(1 / (1 + np.exp(-np.clip(logit, -30, 30))), 1e-4, 1 - 1e-4)
    return posterior


def fit_linear(features: np.ndarray, targets: np.ndarray, weight: np.ndarray, penalty: float, steps: int = 300) -> np.ndarray:
    """Logistic regression on soft ``targets`` by accelerated gradient steps; the last weight is the bias."""
    x = np.hstack([features, np.ones((len(features), 1), features.dtype)])
    weight, targets = (weight / weight.sum()).astype(x.dtype), targets.astype(x.dtype)
    v = np.random.default_rng(0).standard_normal(x.shape[1]).astype(x.dtype)
    for _ in range(15):  # the curvature's largest eigenvalue sets the step
        v = x.T @ (weight * (x @ v))
        v /= np.linalg.norm(v) + 1e-12
    step = 1 / (0.25 * float(v @ (x.T @ (weight * (x @ v)))) + penalty)
    w = ahead = np.zeros(x.shape[1], x.dtype)
    decay = np.append(np.full(x.shape[1] - 1, penalty), 0).astype(x.dtype)
    for k in range(steps):
        error = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - targets
        new = ahead - np.float32(step) * (x.T @ (weight * error) + decay * ahead)
        w, ahead = new, new + np.float32(k / (k + 3)) * (new - w)
    return w


def fit_toxicity(found: list[np.ndarray], toxic: np.ndarray, ranked: pd.DataFrame, share: float, voters: int = 150) -> ToxicityModel:
    """Fit on the features ``found`` in each text: numbers of ``ranked`` cues, strongest first, then of patterns.

    ``toxic`` holds the texts' 0/1 labels and ``share`` the true share of
    toxic texts, which the sample may exceed. A cue that the texts hardly hold
    is weighted by its ``odds`` in all labelled texts, dealt over the forms
    (the word and its beginnings) in which one word counts.
    """
    if not 0 < toxic.sum() < len(toxic):
        return ToxicityModel()
    x = np.zeros((len(found), len(ranked) + len(PATTERNS)), dtype=np.float32)
    for row, features in enumerate(found):
        x[row, features] = 1
    votes = np.hstack([x[:, : min(voters, len(ranked))], x[:, len(ranked) :]]).astype(np.float64)
    weight = np.where(toxic > 0, share / toxic.sum(), (1 - share) / (len(toxic) - toxic.sum()))
    w = fit_linear(x, label_posteriors(votes, toxic), weight, penalty=2e-5)
    hardly_seen = x[:, : len(ranked)].sum(0) < np.minimum(ranked["texts"], ENOUGH_TEXTS)
    weights = np.where(hardly_seen, ranked["odds"] / (1 + len(BEGINNINGS)), w[: len(ranked)])
    return ToxicityModel(float(w[-1]), dict(zip(ranked["cue"], weights.tolist())), tuple(map(float, w[len(ranked) : -1])))


def count_cues(labelled: DataFrame, held: int = 500_000) -> DataFrame:
    """How many toxic and how many clean texts of ``labelled`` (columns ``t``, ``y``) hold each cue.

    A task adds up to about ``held`` cues before it passes their sums on.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both = (Counter(), Counter())

        def sums() -> pd.DataFrame:
            found = list(both[0].keys() | both[1].keys())
            frame = pd.DataFrame({"cue": np.array(found, dtype=object), "toxic": [both[1][c] for c in found], "clean": [both[0][c] for c in found]})
            both[0].clear()
            both[1].clear()
            return frame

        for batch in batches:
            for text, label in zip(batch["t"], batch["y"], strict=True):
                both[label].update(cues(text))
                if len(both[0]) + len(both[1]) > held:
                    yield sums()
        yield sums()

    sums = labelled.select("t", "y").mapInPandas(count, "cue string, toxic long, clean long")
    return sums.groupBy("cue").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def rank_cues(counted: DataFrame, toxic: int, clean: int, limit: int) -> pd.DataFrame:
    """The cues that set ``toxic`` texts apart from ``clean`` ones, strongest first, with their ``texts`` and logarithmic ``odds``."""
    a, b = F.col("toxic") / toxic, F.col("clean") / clean
    strength = (a - b) / F.sqrt(a * (1 - a) / toxic + b * (1 - b) / clean + (toxic + clean) ** -1.5)
    enough = F.col("toxic") >= max(2, min(6, 0.002 * toxic))
    odds = F.log((F.col("toxic") + 0.5) / toxic) - F.log((F.col("clean") + 0.5) / clean)
    top = counted.where(enough).orderBy(strength.desc(), "cue").limit(limit)
    return top.select("cue", (F.col("toxic") + F.col("clean")).alias("texts"), odds.alias("odds")).toPandas()


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 6000,
    classifier_cues: int = 1500,
    text_col: str = "text",
    id_col: str = "doc_id",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Learn the lexicon from all labelled documents, and fit the voters' and cues' weights on a sample of them.

    The sample has at most ``sample_rows`` documents, half of them toxic where
    there are enough.

    ``labels`` holds the identifiers and 0/1 labels to learn from; null labels
    are left out, and an identifier with both labels counts as toxic. Without
    documents of both classes the model scores every text low.
    """
    given = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(id_col).agg(F.max(label_col).cast("int").alias("y"))
    counts = {r.y: r["count"] for r in given.groupBy("y").count().collect()}
    chosen = [given.where(F.col("y") == y).orderBy(F.xxhash64(id_col), id_col).limit(sample_rows // 2) for y in (0, 1)]
    picked = chosen[0].union(chosen[1]).select(F.col(id_col).alias("picked"), "y")
    texts_by_id = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("t"))
    sample = shared_table(
        texts_by_id.join(F.broadcast(picked), F.col("id") == F.col("picked"))
        .select("t", "y")
        .orderBy(F.xxhash64("t"), "t")
        .limit(sample_rows)
        .repartition(shuffle_partitions(docs.sparkSession)),
        "labelled-sample",
    )
    if sample.select("y").distinct().count() < 2:
        return ToxicityModel()
    # Joined by identifier at any size, so that no labels have to fit into one task and what is shuffled grows as the texts do.
    labelled = texts_by_id.withColumn("t", distinct_words("t")).join(given.hint("merge"), F.col("id") == F.col(id_col))
    ranked = rank_cues(count_cues(labelled), counts[1], counts[0], classifier_cues)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place = {c: i for i, c in enumerate(ranked["cue"])}
        for batch in batches:
            found = [
                sorted(place[c] for c in cues(t) & place.keys()) + [len(place) + i for i, p in enumerate(PATTERNS) if re.search(p, t)]
                for t in batch["t"]
            ]
            yield pd.DataFrame({"y": batch["y"], "found": found})

    rows = sample.mapInPandas(features, "y int, found array<int>").toPandas()
    return fit_toxicity(list(rows["found"]), rows["y"].to_numpy(np.float64), ranked, counts.get(1, 0) / sum(counts.values()))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", out_col: str = "toxicity") -> DataFrame:
    """``docs`` with ``out_col``, the chance from 0 to 1 that the whole text is toxic.

    Null texts count as empty and get a score as well. A column already named
    ``out_col`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shared.value.score(t or "") for t in texts], dtype="float64")

    return docs.withColumn(out_col, score(F.col(text_col)))


def drop_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """The documents that score below ``limit``, with their own columns, after learning from ``labels``."""
    scored = score_toxicity(docs, learn_toxicity(docs, labels), out_col="toxicity of the text")
    return scored.where(F.col("toxicity of the text") < limit).select(*[f"`{c}`" for c in docs.columns])
