"""Languages of a text, word by word.

The script of a word leaves only the languages written in it.  Letter runs of
the word score these, and a Viterbi search over the words, which pays for each
change of language, labels the spans of a mixed text.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.rows import append_columns, sample_rows

#: Labelled texts of each language that its letter runs are learned from at most.
TRAINING_ROWS = 4000
#: What a change of language costs, in the logarithm of a probability.
SWITCH = 12.0
#: Words whose scores a task remembers; beyond that it starts anew.
REMEMBERED = 500_000
#: New words scored at a time, so that a very long text needs little more memory.
AT_ONCE = 8192
UNKNOWN = "und"

#: First and last letter of the main ranges of each script.
SCRIPTS = [
    ("latin", 0x41, 0x24F),
    ("greek", 0x370, 0x3FF),
    ("cyrillic", 0x400, 0x52F),
    ("armenian", 0x530, 0x58F),
    ("hebrew", 0x590, 0x5FF),
    ("arabic", 0x600, 0x77F),
    ("devanagari", 0x900, 0x97F),
    ("bengali", 0x980, 0x9FF),
    ("thai", 0xE00, 0xE7F),
    ("georgian", 0x10A0, 0x10FF),
    ("latin", 0x1E00, 0x1EFF),
    ("kana", 0x3040, 0x30FF),
    ("han", 0x3400, 0x9FFF),
    ("hangul", 0xAC00, 0xD7AF),
]

#: Letters of a word that are labelled as one; longer words are cut.
LONGEST = 64

_WORD = re.compile(r"[^\W\d_]+")
_PIECE = re.compile(rf"[^\W\d_]{{1,{LONGEST}}}")
#: Signs for numbers, such as ½ and ², that these patterns take for letters.
_NUMBER = re.compile(f"[{''.join(c for c in map(chr, range(0x20000)) if c.isalnum() and not c.isalpha() and not c.isdecimal())}]")


def _words(text: str) -> tuple[list[str], str]:
    """The words of a text, and the text with a space for each sign for a number."""
    words = _WORD.findall(text)
    if not all(map(str.isalpha, words)):
        text = _NUMBER.sub(" ", text)
        words = _WORD.findall(text)
    return words, text


def script_of(word: str) -> str:
    """The script of a word's first letter; ``other`` outside the ranges."""
    return _script(word[0])


@lru_cache(10_000)
def _script(letter: str) -> str:
    c = ord(letter)
    return next((name for name, first, last in SCRIPTS if first <= c <= last), "other")


def runs_of(word: str) -> list[str]:
    """Runs of three letters, with the word's edges as letters."""
    return _runs(f"<{word}>")


def _runs(framed: str) -> list[str]:
    return [framed[i : i + 3] for i in range(len(framed) - 2)]


def pieces_of(word: str) -> list[str]:
    """A long word in pieces, each between the letters or edges beside it, so
    that together they have all runs of the word."""
    w = f"<{word}>"
    return [w[i : i + LONGEST + 2] for i in range(0, len(word), LONGEST)]


def _framed(word: str) -> str:
    """A whole word between its edges; pieces of long words have theirs."""
    return word if len(word) > LONGEST or word[-1] == ">" else f"<{word}>"


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of letter runs by language, and each script's languages.

    Most runs are known in few languages.  So a run's number leads to its part of
    ``known``, the languages that have it, and of ``gains``, by how much it is
    likelier there than a run that is ``unseen``.
    """

    languages: list[str]
    runs: dict[str, int]
    starts: np.ndarray
    known: np.ndarray
    gains: np.ndarray
    unseen: np.ndarray
    scripts: dict[str, np.ndarray]


def learn_languages(labelled: DataFrame, key: str = "doc_id", most_rows: int = TRAINING_ROWS) -> LanguageModel:
    """A model from ``labelled`` (``key``, ``text``, ``lang``), of which about
    ``most_rows`` rows of each language at most, chosen by hash, are used.  Rows
    with a null text or language teach nothing."""
    texts = sample_rows(labelled.where("text is not null and lang is not null").select(key, "text", "lang"), most_rows, "lang").select("text", "lang")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words: dict[str, Counter] = defaultdict(Counter)
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words[lang].update(_words(text.lower())[0])
            counts: Counter = Counter()
            for lang, found in words.items():
                for word, n in found.items():
                    counts[lang, f"#{script_of(word)}"] += n
                    for run in runs_of(word):
                        counts[lang, run] += n
            langs, runs = zip(*counts) if counts else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(runs, pa.string()), pa.array(counts.values(), pa.int64())], ["lang", "run", "n"])

    counted = texts.mapInArrow(count, "lang string, run string, n long").groupBy("lang", "run").agg(F.sum("n").alias("n"))
    found = counted.orderBy("run", "lang").collect()
    languages = sorted({r["lang"] for r in found})
    number = {lang: i for i, lang in enumerate(languages)}
    scripts: dict[str, np.ndarray] = {}
    for r in found:
        if r["run"][0] == "#":
            scripts.setdefault(r["run"][1:], np.zeros(len(languages)))[number[r["lang"]]] = r["n"]
    seen = [r for r in found if r["run"][0] != "#"]
    runs = {run: i for i, run in enumerate(dict.fromkeys(r["run"] for r in seen))}
    known, n = np.array([number[r["lang"]] for r in seen], np.int64), np.array([r["n"] for r in seen], float)
    totals = np.bincount(known, n, len(languages)) + 0.5 * (len(runs) + 1)
    starts = np.concatenate([[0], np.cumsum(np.bincount([runs[r["run"]] for r in seen], minlength=len(runs)))]).astype(np.int64)
    # A script belongs to a language if at least one in a thousand of its words is written in it.
    words = sum(scripts.values(), np.zeros(len(languages)))
    allowed = {k: v * 1000 >= np.maximum(words, 1) for k, v in scripts.items()}
    return LanguageModel(languages, runs, starts, known.astype(np.int32), np.log((n + 0.5) / 0.5).astype(np.float32), np.log(0.5 / totals).astype(np.float32), allowed)


class Labeller:
    """Labels the words of texts."""

    def __init__(self, model: LanguageModel):
        self.model = model
        # A run that no language has comes last, with nothing known.
        self.starts = np.append(model.starts, model.starts[-1])
        self._forget()

    def _forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.scores = np.zeros((4096, len(self.model.languages)), np.float32)

    def _learn(self, words: list[str]) -> None:
        """Score words that are new to this task."""
        lower = [_framed(w).lower() for w in words]
        runs = [_runs(w) for w in lower]
        lengths, size = np.fromiter(map(len, runs), np.int64), len(self.model.languages)
        numbers = np.fromiter(map(self.model.runs.get, chain.from_iterable(runs), repeat(len(self.model.runs))), np.int64)
        each = self.starts[numbers + 1] - self.starts[numbers]
        entries = np.repeat(self.starts[numbers] - np.cumsum(each) + each, each) + np.arange(each.sum())
        cells = np.repeat(np.repeat(np.arange(len(words)) * size, lengths), each) + self.model.known[entries]
        gains = np.bincount(cells, self.model.gains[entries], len(words) * size).reshape(-1, size)
        own = (gains + lengths[:, None] * self.model.unseen).astype(np.float32)
        scripts = [script_of(w[1]) for w in lower]
        for script in set(scripts):
            allowed = self.model.scripts.get(script)
            if allowed is not None and not allowed.all() and allowed.any():
                rows = np.array([s == script for s in scripts])
                own[np.ix_(rows, ~allowed)] = own[rows].min() - 10
        own -= own.max(1, keepdims=True)
        at = len(self.rows)
        while at + len(words) > len(self.scores):
            self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
        self.scores[at : at + len(words)] = own
        self.rows.update(zip(words, range(at, at + len(words))))

    def path(self, words: list[str]) -> np.ndarray:
        """The most likely language of each word, as its number."""
        if len(self.rows) > REMEMBERED:
            self._forget()
        rows = np.fromiter(map(self.rows.get, words, repeat(-1)), np.int64, len(words))
        if len(new := np.flatnonzero(rows < 0)):
            unknown = list(dict.fromkeys([words[i] for i in new.tolist()]))
            for at in range(0, len(unknown), AT_ONCE):
                self._learn(unknown[at : at + AT_ONCE])
            rows[new] = [self.rows[words[i]] for i in new.tolist()]
        scores = self.scores[rows]
        best = int(scores.sum(0).argmax())
        # A stretch in another language must gain more than a switch costs; if none does, one language holds.
        gain = np.zeros((scores.shape[1], len(words) + 1), np.float32)
        np.cumsum(scores.T - scores[:, best], axis=1, out=gain[:, 1:])
        if (gain - np.minimum.accumulate(gain, axis=1)).max() <= SWITCH:
            return np.full(len(words), best)
        came, now = [], [0.0] * scores.shape[1]
        for row in scores.tolist():
            top = max(now)
            least, lead = top - SWITCH, now.index(top)
            came.append([k if v >= least else lead for k, v in enumerate(now)])
            now = [(v if v >= least else least) + x for v, x in zip(now, row)]
        state, out = now.index(max(now)), np.zeros(len(words), np.int64)
        for i in range(len(words) - 1, -1, -1):
            out[i] = state
            state = came[i][state]
        return out

    def label(self, text: str | None) -> tuple[str, float, list[tuple[int, int, str]]]:
        """The main language, the share of letters in it, and the spans
        (start, end, language) of the text."""
        words, text = _words(text or "")
        if not words or not self.model.languages:
            return UNKNOWN, 0.0, []
        cut = max(map(len, words)) > LONGEST
        path = self.path([p for w in words for p in (pieces_of(w) if len(w) > LONGEST else [w])] if cut else words)
        if (path == path[0]).all():
            lang = self.model.languages[path[0]]
            return lang, 1.0, [(text.index(words[0]), text.rindex(words[-1]) + len(words[-1]), lang)]
        at = [m.span() for m in _PIECE.finditer(text)]
        letters = np.bincount(path, [end - start for start, end in at], len(self.model.languages))
        main = int(letters.argmax())
        turns = np.flatnonzero(np.diff(path)) + 1
        first, last = [0, *turns.tolist()], [*(turns - 1).tolist(), len(path) - 1]
        spans = [(at[a][0], at[b][1], self.model.languages[path[a]]) for a, b in zip(first, last)]
        return self.model.languages[main], float(letters[main] / letters.sum()), spans


def with_languages(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Append ``main_language``, ``language_share`` (the share of letters in
    it) and ``language_spans``.

    A text that is null or has no letter is ``und`` with share 0 and no spans;
    so is every text if the model has no language.
    """
    sent = df.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])

    def start():
        labeller = Labeller(sent.value)

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            found = [labeller.label(t) for t in batch.column(batch.schema.get_field_index(text)).to_pylist()]
            spans = [[{"start": a, "end": b, "lang": lang} for a, b, lang in f[2]] for f in found]
            return [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64()), pa.array(spans, pa.list_(span))]

        return compute

    return append_columns(df, "main_language string, language_share double, language_spans array<struct<start:int,end:int,lang:string>>", start)
