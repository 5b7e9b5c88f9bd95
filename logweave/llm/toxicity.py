"""Toxicity scores from a weighted lexicon that is learned from labelled documents.

Lexicon terms are words and beginnings of words.  Terms of five letters or more match every
word that begins with them, such as plurals; shorter ones only match whole words.  Texts are folded before matching, so that look-alike
letters and digits written for letters do not hide a word, and all terms are found in one
pass by an Aho-Corasick automaton.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from heapq import heapify, heappop, heappush

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.tables import stored, texts_of

# Cyrillic and Greek letters that look like Latin ones, and digits and signs written for letters.
LOOKALIKES = dict(zip("авекмнорстухіјѕԁɡαβεικνορτυχ", "abekmhopctyxijsdgabeikvoptux", strict=True))
WRITTEN_FOR = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
FOLD = str.maketrans(LOOKALIKES | WRITTEN_FOR)

# Harmless phrases that contain common insults.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "clownfish", "pathetic fallacy", "class clown")

WORD = re.compile(r"[^\W_]+")
# Shorter terms only match whole words: many harmless words begin with a three-letter insult.
STEM, LONGEST_STEM = 5, 16
# Toxic texts that a term must occur in.
FEWEST = 3


def fold(text: str) -> str:
    """Lower case, with look-alike characters replaced by the letters they stand for."""
    return text.lower().translate(FOLD)


def terms_in(text: str) -> set[str]:
    """The folded text's distinct words, and their beginnings from five to sixteen letters."""
    words = set(WORD.findall(fold(text)))
    return words | {w[:n] for w in words for n in range(STEM, min(len(w), LONGEST_STEM + 1))}


@dataclass
class ToxicityModel:
    """Term weights, exception phrases, and the logistic curve from evidence to a score."""

    weights: dict[str, float] = field(default_factory=dict)
    exceptions: tuple[str, ...] = EXCEPTIONS
    bias: float = -4.0
    slopes: tuple[float, float] = (0.0, 0.0)

    def matcher(self) -> Matcher:
        return Matcher(self)

    def score(self, features: np.ndarray) -> np.ndarray:
        """Score between 0 and 1 for rows of ``Matcher.features``."""
        return 1 / (1 + np.exp(-np.clip(self.bias + features @ np.array(self.slopes), -50, 50)))


class Matcher:
    """The automaton of a model's terms and exception phrases."""

    def __init__(self, model: ToxicityModel):
        self.automaton = ahocorasick.Automaton()
        for term, weight in model.weights.items():
            self.automaton.add_word(term, (len(term), weight))
        for phrase in model.exceptions if model.weights else ():
            self.automaton.add_word(fold(phrase), (len(phrase), None))
        if model.weights:
            self.automaton.make_automaton()

    def matches(self, text: str) -> list[tuple[int, float]]:
        """``(start, weight)`` of terms at word starts, the heaviest at each, outside exception phrases."""
        if not len(self.automaton):
            return []
        folded, found, allowed = fold(text), {}, []
        for end, (size, weight) in self.automaton.iter(folded):
            start = end + 1 - size
            if start and folded[start - 1].isalnum():
                continue
            if size < STEM and folded[end + 1 : end + 2].isalnum():
                continue
            if weight is None:
                allowed.append((start, end))
            else:
                found[start] = max(weight, found.get(start, weight))
        return [(s, w) for s, w in found.items() if not any(a <= s <= b for a, b in allowed)]

    def features(self, text: str) -> tuple[float, float]:
        """Logarithms of the matched weight and of that weight per thousand characters."""
        evidence = sum(w for _, w in self.matches(text))
        return math.log1p(evidence), math.log1p(evidence * 1000 / (len(text) + 200))


def choose_terms(rows: list[np.ndarray], terms: list[str], clean_counts: list[int], clean_docs: int) -> dict[str, float]:
    """Weighted terms that mark toxic documents.

    ``rows`` holds each toxic document's candidates as places in ``terms``.  Terms are
    chosen greedily by the documents they explain; each chosen term halves what a document
    still counts for, so a term that only occurs beside stronger ones is not chosen.
    The weight is the smoothed logarithm of toxic to clean frequency.
    """
    if not terms:
        return {}
    held = np.concatenate(rows)
    owners = np.repeat(np.arange(len(rows)), [len(r) for r in rows])[np.argsort(held, kind="stable")]
    where = np.split(owners, np.cumsum(np.bincount(held, minlength=len(terms)))[:-1])
    need, chosen = np.ones(len(rows)), {}
    # Of equal gains, the longest term comes first: its beginning may also begin harmless words.
    queue, taken = [(-float(len(where[i])), -len(t), t, i) for i, t in enumerate(terms)], set()
    heapify(queue)
    while queue:
        # A gain only falls, so the best term is known once its fresh gain beats the other old ones.
        gain, size, term, i = heappop(queue)
        if term in taken or any(term[:n] in chosen for n in range(STEM, len(term))):
            continue
        fresh = float(need[where[i]].sum()) * (1 - clean_counts[i] / max(1, clean_docs) * 20)
        if fresh < -gain - 1e-9:
            heappush(queue, (-fresh, size, term, i))
            continue
        if fresh < FEWEST / 2:
            break
        toxic_rate = (len(where[i]) + 0.5) / (len(rows) + 1)
        clean_rate = (clean_counts[i] + 0.5) / (clean_docs + 1)
        chosen[term] = max(0.1, math.log(toxic_rate / clean_rate))
        taken |= {term[:n] for n in range(STEM, len(term))}
        need[where[i]] /= 2
    return chosen


def fit_curve(features: np.ndarray, labels: np.ndarray, ridge: float = 0.05) -> tuple[float, tuple[float, float]]:
    """Logistic regression by Newton steps, with a small ridge on the slopes."""
    x = np.column_stack([np.ones(len(features)), features])
    beta, penalty = np.zeros(3), np.diag([1e-6, ridge, ridge])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + penalty
        step = np.linalg.solve(hessian, x.T @ (labels - p) - penalty @ beta)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), (float(beta[1]), float(beta[2]))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Learn a model from documents with a label (``doc_id, toxic``).

    It learns from a sample of about ``max_documents`` labelled documents, chosen by a
    hash of their ids.  Copies of a text count once, so that none outweighs the others.
    Labels that are null or without a document are ignored; where no term marks the
    documents labelled as toxic, the model scores every text alike, near 0.
    """
    known = labels.select(F.col("doc_id"), F.col("toxic").cast("int").alias("toxic")).filter("doc_id is not null and toxic is not null")
    share = max_documents / max(max_documents, known.count())
    # At most about ``max_documents`` rows of two numbers each.
    sample = F.broadcast(known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.lit(int(share * (1 << 20)))))
    rows = stored(texts_of(docs, id_col, text_col).join(sample, "doc_id").select("toxic", "text").distinct(), "labelled-texts")

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter(), Counter()
            for toxic, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                counts[toxic == 1].update(terms_in(text))
            terms = list(counts[0].keys() | counts[1].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(terms, pa.string()), *(pa.array([c[t] for t in terms], pa.int64()) for c in counts)],
                ["term", "clean", "toxic"],
            )

    sizes = dict(rows.groupBy(F.col("toxic") == 1).count().collect())
    toxic_docs, clean_docs = sizes.get(True, 0), sizes.get(False, 0)
    if not toxic_docs:
        return ToxicityModel()
    counts = rows.mapInArrow(count_terms, "term string, clean long, toxic long").groupBy("term").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    precise = F.col("toxic") * max(1, clean_docs) > F.col("clean") * toxic_docs * 20
    candidates = counts.filter((F.col("toxic") >= FEWEST) & precise).select("term", "clean").toPandas()
    places = {t: i for i, t in enumerate(candidates["term"])}

    def candidates_in(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [places[s] for s in terms_in(t) if s in places])

    in_doc = F.pandas_udf(candidates_in, "array<int>")
    toxic_rows = [np.array(r[0], dtype=np.int32) for r in rows.filter("toxic = 1").select(in_doc("text")).toLocalIterator()]
    model = ToxicityModel(choose_terms(toxic_rows, list(places), candidates["clean"].tolist(), clean_docs))
    if not model.weights:
        return model

    measured = np.array([tuple(r) for r in rows.select("toxic", _features(model)("text").alias("f")).select("toxic", "f.*").collect()])
    model.bias, model.slopes = fit_curve(measured[:, 1:], (measured[:, 0] == 1).astype(float))
    return model


def _features(model: ToxicityModel):
    def measure(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        matcher = model.matcher()
        for part in texts:
            yield pd.DataFrame([matcher.features(t or "") for t in part], columns=["total", "density"], dtype="float64")

    measure.__annotations__ = {"texts": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(measure, "total double, density double")


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Score of a text between 0 and 1; 0.5 or more means toxic.

    The matched weight counts both as a whole and by the text's length.  Null and empty
    texts hold no evidence and get the lowest score.
    """

    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = model.matcher()
        for part in texts:
            features = np.array([matcher.features(t or "") for t in part], dtype=float).reshape(-1, 2)
            yield pd.Series(model.score(features))

    score.__annotations__ = {"texts": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(score, "double")(text)


def lexicon(model: ToxicityModel) -> Iterable[tuple[str, float]]:
    """The model's terms with their weights, heaviest first."""
    return sorted(model.weights.items(), key=lambda x: (-x[1], x[0]))
