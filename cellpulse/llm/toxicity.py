"""Toxicity scores from weak supervision.

Many voters look at a text: lexicons (given ones, and ones mined from labelled
texts, whole words as well as word beginnings) and patterns over their hits.
None is reliable, and many agree because they look at the same words. A
generative label model estimates from the votes on the whole corpus how often
each voter is right and how much the voters depend on each other, which gives
a probability for every combination of votes. A linear classifier is trained on
these probabilities and scores every text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.llm.tables import documents, labels

#: Labelled texts that lexicons are mined from and the classifier is fitted on.
SAMPLE_TEXTS = 20_000
#: Features the classifier may use.
MAX_FEATURES = 4096
#: Share of the toxic texts that a mined feature must occur in.
LEAST_SHARE = 0.01
#: Letters that a word beginning has; inflected words share it.
STEMS = (4, 5)

_LETTERS = re.compile(r"[^\W\d_]+")

#: Given lexicons by theme.
LEXICONS = {
    "stupidity": "dimwit dumb dumbass fool idiot idiotic imbecile moron moronic stupid",
    "worth": "disgrace failure loser pathetic pointless useless worthless",
    "filth": "disgusting filth filthy garbage scum trash vermin vile",
    "mockery": "clown creep freak joke ugly weirdo",
}

#: Voters in the order of their bits: given lexicons, mined ones, patterns.
VOTERS = [*LEXICONS, "mined_words", *(f"mined_stems_{n}" for n in STEMS), "two_hits", "dense_hits", "no_hit", "annotator"]


def features(text: str | None) -> set[str]:
    """A text's lower-case words and, marked by their length, its word beginnings."""
    words = set(_LETTERS.findall(text.lower())) if text else set()
    return words.union(*({f"{n}:{w[:n]}" for w in words if len(w) >= n} for n in STEMS))


@dataclass
class LabelModel:
    """Estimates voters' accuracies and correlations from counted vote patterns.

    ``fit`` takes votes (-1 clean, 0 none, 1 toxic), one row per pattern, and how
    often each occurred. A voter that repeats others counts for less: its
    evidence is divided by the sum of its correlations within the classes.
    """

    prior: float = 0.1
    rates: np.ndarray = field(default_factory=lambda: np.zeros((0, 2, 3)))
    independence: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def fit(self, votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> LabelModel:
        balance = votes.sum(axis=1)
        toxic = np.where(balance > 0, 0.9, np.where(balance < 0, 0.02, self.prior))
        for _ in range(rounds):
            weights = np.stack([counts * (1 - toxic), counts * toxic])
            self.prior = float(np.clip(weights[1].sum() / counts.sum(), 1e-4, 0.5))
            given = np.stack([(votes == v) for v in (-1, 0, 1)], axis=2).astype(float)
            smoothed = np.einsum("cp,pjv->jcv", weights, given) + 0.5
            self.rates = smoothed / smoothed.sum(axis=2, keepdims=True)
            self.independence = 1 / np.maximum(1, self._correlations(votes, weights).sum(axis=1))
            toxic = self.posterior(votes)
        return self

    @staticmethod
    def _correlations(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Absolute correlations of voters within the classes, by class size."""
        total = np.zeros((votes.shape[1], votes.shape[1]))
        for w in weights:
            share = w / max(w.sum(), 1e-9)
            centred = votes - share @ votes
            covariance = (centred * share[:, None]).T @ centred
            spread = np.sqrt(np.maximum(np.diag(covariance), 1e-12))
            total += np.abs(covariance / np.outer(spread, spread)) / len(weights)
        np.fill_diagonal(total, 1.0)
        return total

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability of toxic for each row of votes."""
        chosen = np.log(self.rates[np.arange(votes.shape[1])[None, :], :, votes.astype(int) + 1])
        evidence = (chosen * self.independence[None, :, None]).sum(axis=1)
        odds = np.log(self.prior / (1 - self.prior)) + evidence[:, 1] - evidence[:, 0]
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit_linear(rows: list[np.ndarray], n_features: int, targets: np.ndarray, penalty: float = 1e-4, steps: int = 400) -> np.ndarray:
    """Logistic regression on the set features of each row, with soft targets.
    Returns the weights and, last, the intercept."""
    at = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    which = np.concatenate([*rows, np.zeros(0, dtype=np.int64)]).astype(np.int64)
    weights = np.zeros(n_features + 1)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    # Both classes weigh the same.
    positive = max(targets.mean(), 1e-3)
    importance = targets / positive + (1 - targets) / max(1 - positive, 1e-3)
    importance /= importance.sum()
    for step in range(1, steps + 1):
        odds = np.bincount(at, weights[which], len(rows)) + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - targets) * importance
        gradient = np.append(np.bincount(which, error[at], n_features), error.sum())
        gradient[:-1] += penalty * weights[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


@dataclass
class Voters:
    """Lexicons by name, and the votes they and the patterns cast on a text."""

    lexicons: dict[str, set[str]]

    def cast(self, found: set[str], n_words: int) -> int:
        """The votes as bits in the order of ``VOTERS``, without the annotator's."""
        hits = {name: len(found & lexicon) for name, lexicon in self.lexicons.items()}
        words = sum(hits[name] for name in LEXICONS) + hits["mined_words"]
        votes = [n > 0 for n in hits.values()]
        votes += [words >= 2, 50 * words > n_words, not any(hits.values())]
        return sum(1 << bit for bit, vote in enumerate(votes) if vote)

    def evidence(self, text: str | None) -> tuple[set[str], int]:
        """What the classifier sees of a text: its features and the votes, each
        as a feature of its own, and the votes as bits."""
        found = features(text)
        bits = self.cast(found, len(text.split()) if text else 0)
        return found | {f"vote:{name}" for k, name in enumerate(VOTERS[:-1]) if bits >> k & 1}, bits


def _vote_matrix(patterns: list[tuple[int, int | None]]) -> np.ndarray:
    """Votes from bits and the annotator's label. All but ``no_hit`` vote toxic."""
    votes = np.array([[(bits >> k) & 1 for k in range(len(VOTERS) - 1)] for bits, _ in patterns], dtype=float)
    votes[:, VOTERS.index("no_hit")] *= -1
    return np.column_stack([votes, [0 if label is None else 2 * label - 1 for _, label in patterns]])


@dataclass
class Classifier:
    """A linear classifier over the features of a text and the votes on it."""

    voters: Voters
    weights: dict[str, float]
    intercept: float

    def score(self, text: str | None) -> float:
        found, _ = self.voters.evidence(text)
        odds = self.intercept + sum(self.weights[f] for f in found & self.weights.keys())
        return float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))


def _per_text(function, value_type: pa.DataType):
    """An Arrow function that maps ``doc_id, text`` to ``doc_id, value``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [function(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values, value_type)], ["doc_id", "value"])

    return run


def _mined(sample: DataFrame) -> tuple[list[str], dict[str, set[str]]]:
    """Features that tell toxic from clean texts in the labelled sample, and the
    lexicons made of the clearest ones."""

    def exploded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                found = [sorted(features(t)) for t in part.column("text").to_pylist()]
                toxic = np.repeat(part.column("toxic").to_numpy(zero_copy_only=False), [len(f) for f in found])
                yield pa.RecordBatch.from_pydict(
                    {"feature": pa.array([x for f in found for x in f], pa.string()), "toxic": pa.array(toxic, pa.int32())}
                )

    # Copies of one text would make all its words look telling.
    distinct = sample.groupBy(F.xxhash64("text")).agg(F.max("toxic").alias("toxic"), F.first("text").alias("text"))
    totals = distinct.groupBy("toxic").count().collect()
    n = defaultdict(int, {r.toxic: r["count"] for r in totals})
    counted = (
        distinct.select("toxic", "text")
        .mapInArrow(exploded, "feature string, toxic int")
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    )
    rate = lambda seen, all_: (F.col(seen) + 0.5) / F.lit(all_ + 1.0)
    lift = F.log(rate("toxic", n[1])) - F.log(rate("clean", n[0]))
    telling = (
        counted.where(F.col("toxic") >= max(2, LEAST_SHARE * n[1]))
        .withColumn("lift", lift)
        .where(F.col("lift") > 1)
        .orderBy((F.col("lift") * F.sqrt("toxic")).desc(), "feature")
        .limit(MAX_FEATURES)
        .collect()
    )
    lexicons = {name: set(words.split()) for name, words in LEXICONS.items()}
    clear = [r for r in telling if r.lift > 3 and r.toxic >= 3]
    lexicons["mined_words"] = {r.feature for r in clear if ":" not in r.feature}
    for length in STEMS:
        lexicons[f"mined_stems_{length}"] = {r.feature for r in clear if r.feature.startswith(f"{length}:")}
    return [r.feature for r in telling], lexicons


def fit_toxicity(docs: DataFrame, annotated: DataFrame) -> Classifier:
    """Fit the label model and the classifier.

    ``annotated`` has ``doc_id`` and ``toxic``; rows without a label are skipped.
    At most ``SAMPLE_TEXTS`` of its texts, drawn by a hash of the id, are used
    for mining and fitting. The votes are counted over all of ``docs``, as at
    most one row for each combination of votes.
    """
    marked = annotated.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    drawn = F.broadcast(marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_TEXTS))
    sample = docs.where("text is not null").select("doc_id", "text").join(drawn, "doc_id")
    vocabulary, lexicons = _mined(sample)

    voters = Voters(lexicons)
    vocabulary += [f"vote:{name}" for name in VOTERS[:-1]]
    known = {f: k for k, f in enumerate(vocabulary)}

    voted = docs.select("doc_id", "text").mapInArrow(
        _per_text(lambda text: voters.evidence(text)[1], pa.int32()), "doc_id bigint, value int"
    )
    patterns = voted.join(drawn, "doc_id", "left").groupBy("value", "toxic").count().collect()
    found = lambda text: [known[f] for f in voters.evidence(text)[0] if f in known]
    cases = (
        sample.select("doc_id", "text")
        .mapInArrow(_per_text(found, pa.list_(pa.int32())), "doc_id bigint, value array<int>")
        .join(voted.withColumnRenamed("value", "votes").join(drawn, "doc_id"), "doc_id")
        .collect()
    )
    if not cases:
        return Classifier(voters, {}, -5.0)
    model = LabelModel().fit(
        _vote_matrix([(r.value, r.toxic) for r in patterns]), np.array([r["count"] for r in patterns], dtype=float)
    )
    targets = model.posterior(_vote_matrix([(r.votes, r.toxic) for r in cases]))
    weights = fit_linear([np.array(r.value, dtype=np.int64) for r in cases], len(vocabulary), targets)
    return Classifier(voters, dict(zip(vocabulary, weights[:-1].tolist())), float(weights[-1]))


def score_toxicity(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row, from its whole text. Null
    and empty texts get the score of a text without telling words."""
    scored = docs.select("doc_id", "text").mapInArrow(
        _per_text(classifier.score, pa.float64()), "doc_id bigint, value double"
    )
    return scored.withColumnRenamed("value", "score")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of all fitting: one in three, by its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def document_toxicity(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document, fitted without the held-out third."""
    docs = documents(spark, data_dir)
    fitted = ~held_out(F.col("doc_id"))
    classifier = fit_toxicity(docs.where(fitted), labels(spark, data_dir).where(fitted))
    scored = score_toxicity(docs, classifier)
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
