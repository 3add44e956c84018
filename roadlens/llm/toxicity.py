"""Toxicity scores from a weighted lexicon, matched by an Aho-Corasick automaton.

The lexicon is learned from labelled texts: terms that toxic texts hold far
more often than clean ones, weighted by how much more often.  Texts are folded
first, so that look-alike letters and digits in place of letters don't hide a
term.  Exception phrases are longer phrases around a term that clean texts use
as well; a term within one doesn't count.
"""

from __future__ import annotations

import math
import re
import unicodedata
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.rows import append_columns, sample_rows
from roadlens.plans.common import materialize

#: Labelled texts that a lexicon is learned from at most.
TRAINING_ROWS = 20_000
#: A term must be this many times as frequent among toxic texts (as a logarithm), and be in so many of them.
LEAST_WEIGHT, LEAST_TEXTS = 2.5, 4
#: Lengths of word beginnings that can be terms; such a term ends with ``*`` and stands for all its forms.
STEMS = range(5, 9)

#: Digits and signs that stand for letters, and letters of other scripts that look like Latin ones.
DIGITS = dict(zip("013457@$", "oieastas"))
LOOK_ALIKES = dict(zip("аеорсухіјѕкмтвнαοεικνρτυχ", "aeopcyxijskmtbhaoeikvptux"))


def _folds() -> dict[int, str]:
    """What each character becomes: a bare lower-case letter or a space."""
    table = {c: " " for c in range(128) if not chr(c).isalnum()}
    table |= {c: chr(c).lower() for c in range(128) if chr(c).isalpha()}
    for c in [*range(0xA0, 0x250), *range(0x370, 0x530), *range(0x1E00, 0x1F00), *range(0x2000, 0x2070), *range(0xFF01, 0xFF5F)]:
        bare = unicodedata.normalize("NFKD", chr(c)).lower()
        bare = "".join(x for x in bare if not unicodedata.combining(x))
        table[c] = "".join(LOOK_ALIKES.get(x, x) if x.isalnum() else " " for x in bare)
    return table | {ord(a): b for a, b in DIGITS.items()}


_TABLE = _folds()
#: Signs after a word, or before one, stand for nothing.
_LOOSE = re.compile(r"[@$]+(?![^\W_])|(?<![^\W_])[@$]+")


def fold(text: str) -> str:
    """A text as bare lower-case words with one space before, between and after."""
    if "$" in text or "@" in text:
        text = _LOOSE.sub(" ", text)
    return f" {' '.join(text.translate(_TABLE).split())} "


@dataclass(frozen=True)
class Lexicon:
    """Weights of terms, exception phrases, and how a density becomes a score."""

    weights: dict[str, float]
    exceptions: list[str]
    slope: float
    offset: float


class Scorer:
    """Finds the terms of a lexicon in texts."""

    def __init__(self, lexicon: Lexicon):
        self.lexicon = lexicon
        self.automaton = ahocorasick.Automaton()
        for term, weight in lexicon.weights.items():
            sought = f" {term[:-1]}" if term[-1] == "*" else f" {term} "
            self.automaton.add_word(sought, (len(sought), weight))
        for phrase in lexicon.exceptions:
            self.automaton.add_word(f" {phrase} ", (len(phrase) + 2, 0.0))
        if len(self.automaton):
            self.automaton.make_automaton()

    def density(self, text: str) -> tuple[float, int]:
        """Weight of the terms found for each 100 words, and their number."""
        folded = fold(text)
        found = list(self.automaton.iter(folded)) if len(self.automaton) else []
        if not found:
            return 0.0, 0
        excused = sorted((end - size, end) for end, (size, weight) in found if not weight)
        starts, upto = [a for a, _ in excused], list(accumulate((b for _, b in excused), max))
        words: dict[int, float] = {}  # by where a word begins, the greatest weight of its terms
        for end, (size, weight) in found:
            begin = end - size
            before = bisect_right(starts, begin)
            if weight and not (before and end <= upto[before - 1]):
                words[begin] = max(weight, words.get(begin, 0.0))
        return 100 * sum(words.values()) / folded.count(" "), len(words)

    def score(self, density: float) -> float:
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, self.lexicon.offset + self.lexicon.slope * math.log1p(density)))))


def _terms(folded: str) -> set[str]:
    """The words of a folded text and their beginnings."""
    words = set(folded.split())
    return words | {f"{w[:n]}*" for w in words for n in STEMS if n < len(w)}


def _counted(labelled: DataFrame, terms_of) -> DataFrame:
    """In how many toxic and clean texts each term occurs; texts are counted
    in each task before terms are shuffled."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic, clean = Counter(), Counter()
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                (toxic if label else clean).update(terms_of(fold(text)))
            terms = list(toxic.keys() | clean.keys())
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array([toxic[t] for t in terms], pa.int64()), pa.array([clean[t] for t in terms], pa.int64())], ["term", "toxic", "clean"])

    return labelled.select("text", "label").mapInArrow(count, "term string, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def learn_lexicon(docs: DataFrame, labels: DataFrame, key: str = "doc_id", most_rows: int = TRAINING_ROWS) -> Lexicon:
    """A lexicon from ``docs`` (``key``, ``text``) and ``labels`` (``key``,
    ``label`` 0 or 1).

    At most ``most_rows`` labels, chosen by hash, are used.  A key
    that is labelled both ways counts as toxic.  Null keys, texts and labels
    teach nothing.  Without toxic or clean texts the lexicon is empty and every
    score is the same low value.
    """
    chosen = sample_rows(labels.groupBy(key).agg(F.max("label").cast("int").alias("label")).where(F.col(key).isNotNull() & F.col("label").isNotNull()), most_rows)
    # Written first, so that Spark knows how few they are and doesn't shuffle the texts.
    texts = materialize(docs.select(key, "text").where("text is not null").join(materialize(chosen, "chosen_labels"), key).select("text", "label"), "labelled_texts")
    totals = {r["label"]: r["count"] for r in texts.groupBy("label").count().collect()}
    n_toxic, n_clean = totals.get(1, 0), totals.get(0, 0)
    if not n_toxic or not n_clean:
        return Lexicon({}, [], 1.0, -5.0)
    weight = F.log(((F.col("toxic") + 0.5) / (n_toxic + 1)) / ((F.col("clean") + 0.5) / (n_clean + 1)))
    terms = _counted(texts, _terms).where(F.col("toxic") >= LEAST_TEXTS).withColumn("weight", weight).where(F.col("weight") >= LEAST_WEIGHT)
    weights = {r["term"]: r["weight"] for r in terms.collect()}

    def phrases(folded: str) -> set[str]:
        words = folded.split()
        known = {w for w in set(words) if any(t in weights for t in _terms(w))}
        return {f"{a} {b}" for a, b in zip(words, words[1:]) if a in known or b in known}

    harmless = _counted(texts, phrases).where(F.col("clean") >= F.greatest(F.lit(3), F.col("toxic") * n_clean / n_toxic))
    exceptions = [r["term"] for r in harmless.collect()]
    rough = Lexicon(weights, exceptions, 1.0, 0.0)
    scored = with_toxicity(texts, rough).select("toxic_density", "label").toPandas()
    return Lexicon(weights, exceptions, *_calibrated(np.log1p(scored["toxic_density"].to_numpy()), scored["label"].to_numpy(float)))


def _calibrated(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through ``(x, y)``, by Newton steps
    with a light pull towards zero."""
    design, w = np.column_stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -50, 50)))
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + np.diag([0.01, 0.01])
        step = np.linalg.solve(hessian, design.T @ (y - p) - 0.01 * w)
        w += step
        if np.abs(step).max() < 1e-9:
            break
    return float(w[0]), float(w[1])


def with_toxicity(df: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """Append ``toxic_density`` (weight of the terms found for each 100 words),
    ``toxic_terms`` (their number) and ``toxicity`` (0 to 1).

    Null and empty texts have no terms and the lowest score.
    """
    sent = df.sparkSession.sparkContext.broadcast(lexicon)

    def start():
        scorer = Scorer(sent.value)

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            found = [scorer.density(t or "") for t in batch.column(batch.schema.get_field_index(text)).to_pylist()]
            return [pa.array([d for d, _ in found], pa.float64()), pa.array([n for _, n in found], pa.int64()), pa.array([scorer.score(d) for d, _ in found], pa.float64())]

        return compute

    return append_columns(df, "toxic_density double, toxic_terms long, toxicity double", start)
