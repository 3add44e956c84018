"""Benchmark passages in training texts, found by winnowed fingerprints.

Texts become sequences of word numbers.  Of every window of word runs only the
one with the least hash is kept as a fingerprint, for benchmark items and for
texts alike, so any span long enough to count shares a fingerprint.  Where one
meets, the match is extended to both sides as far as a span that holds it can reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.rows import append_columns
from roadlens.plans.common import materialize

#: Words of one run that is hashed.
RUN = 7
#: Characters of benchmark text that a task holds at a time; a larger benchmark takes several passes.
BLOCK_CHARS = 20_000_000

#: Stands between items; no word has this number.
GAP = 2**32 - 1
#: Places of one fingerprint that are compared at a time.
PLACES_AT_ONCE = 65_536

#: Lower-cases ASCII letters and turns all ASCII signs into spaces; other characters belong to words.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """Words of a text in UTF-8, lower-cased; null has none."""
    return (text or b"").translate(_FOLD).split()


def _run_hashes(numbers: np.ndarray, run: int) -> np.ndarray:
    """A hash of each run of words."""
    n = len(numbers) - run + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    h = np.zeros(n, np.uint64)
    for k in range(run):
        h = h * np.uint64(0x9E3779B97F4A7C15) + numbers[k : k + n].astype(np.uint64)
        h ^= h >> np.uint64(29)
    return h * np.uint64(0xBF58476D1CE4E5B9)


def _slide(values: np.ndarray, width: int, least) -> np.ndarray:
    """``least`` of every window of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = least(values[:-step], values[step:])
        done += step
    return values


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions that hold the least hash of some window; all that tie."""
    if len(hashes) < window:
        return np.zeros(0, np.int64)
    least = _slide(hashes, window, np.minimum)
    edge = np.zeros(window - 1, hashes.dtype)
    most = _slide(np.concatenate([edge, least, edge]), window, np.maximum)
    return np.flatnonzero(hashes == most)


class Passages:
    """Fingerprints of benchmark items, and the search for them in a text.

    All items lie in one array of word numbers, each between gaps that match no
    word.  The words around a text's fingerprint decide which shared spans run
    through it, so equal surroundings are compared with the items only once and
    repeated words cost no more than others.
    """

    def __init__(self, items: list[tuple[int | None, bytes | None]], span: int):
        self.span, self.run = span, min(RUN, span)
        self.reach = span - self.run
        self.numbers: dict[bytes, int] = {}
        self.keys: list[int | None] = []
        #: For each length, the whole items shorter than a span, with their keys.
        self.short: dict[int, dict[bytes, set[int | None]]] = {}
        gap = np.full(self.reach, GAP, np.uint32)
        parts, hashes, places, owners, at = [gap], [], [], [], self.reach
        for key, text in items:
            if not (words := words_of(text)):
                continue
            own = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words], np.uint32)
            if len(own) < span:
                self.short.setdefault(len(own), {}).setdefault(own.tobytes(), set()).add(key)
                continue
            found = _run_hashes(own, self.run)
            chosen = winnow(found, self.reach + 1)
            hashes.append(found[chosen])
            places.append(chosen + at)
            owners.append(np.full(len(chosen), len(self.keys)))
            self.keys.append(key)
            parts += [own, gap]
            at += len(own) + self.reach
        self.words = np.concatenate(parts)
        joined = lambda arrays, kind: np.concatenate(arrays).astype(kind) if arrays else np.zeros(0, kind)
        hashes = joined(hashes, np.uint64)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.places, self.owners = hashes[order], joined(places, np.int64)[order], joined(owners, np.int64)[order]
        self.known_short = {n: np.unique(_run_hashes(np.frombuffer(b"".join(found), np.uint32), n)[::n]) for n, found in self.short.items()}

    def _through(self, print_hash: np.uint64, around: np.ndarray) -> tuple[tuple[int, int], set[int]]:
        """How many words before and after the start of a fingerprint lie in
        shared spans that run through it, and the items that share them.
        ``around`` holds its words and those within reach on both sides."""
        low, high = np.searchsorted(self.hashes, print_hash), np.searchsorted(self.hashes, print_hash, "right")
        most, owners = (0, 0), set()
        for a in range(low, high, PLACES_AT_ONCE):
            places = self.places[a : min(high, a + PLACES_AT_ONCE)]
            same = self.words[places[:, None] + np.arange(-self.reach, self.run + self.reach)] == around
            before = np.logical_and.accumulate(same[:, : self.reach][:, ::-1], axis=1).sum(1)
            after = np.logical_and.accumulate(same[:, self.reach :], axis=1).sum(1)
            shared = (after >= self.run) & (before + after >= self.span)
            if shared.any():
                most = max(most[0], int(before[shared].max())), max(most[1], int(after[shared].max()))
            owners.update(self.owners[a : a + len(places)][shared].tolist())
        return most, owners

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int | None]]:
        """Spans of ``words`` (end exclusive, apart and in order) that some
        item shares, and the keys of these items."""
        numbers = np.fromiter(map(self.numbers.get, words, repeat(0)), np.uint32, len(words))
        spans, owners, keys = [], set(), set()
        hashes = _run_hashes(numbers, self.run)
        chosen = winnow(hashes, self.reach + 1)
        edge = np.zeros(self.reach, np.uint32)
        padded, width = np.concatenate([edge, numbers, edge]), self.run + 2 * self.reach
        met: dict[bytes, tuple[int, int]] = {}
        for at in chosen[_among(hashes[chosen], self.hashes)].tolist():
            around = padded[at : at + width]
            if (same := around.tobytes()) not in met:
                met[same], found = self._through(hashes[at], around)
                owners |= found
            before, after = met[same]
            if after:
                spans.append((at - before, at + after))
        for n, found in self.short.items():
            whole = set()
            for at in np.flatnonzero(_among(_run_hashes(numbers, n), self.known_short[n])).tolist():
                if (text := numbers[at : at + n].tobytes()) in found:
                    spans.append((at, at + n))
                    whole.add(text)
            keys.update(*(found[text] for text in whole))
        return merged(spans), keys | {self.keys[i] for i in owners}


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in ``known``, a sorted array."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, with those that meet or overlap made one."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _blocks(benchmark: DataFrame, key: str, text: str) -> Iterator[list[tuple[int | None, bytes | None]]]:
    """The benchmark in blocks of bounded size."""
    block, size = [], 0
    for row in benchmark.select(F.col(key), F.col(text).cast("binary")).toLocalIterator():
        block.append((row[0], bytes(row[1] or b"")))
        size += len(block[-1][1])
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_passages(df: DataFrame, benchmark: DataFrame, span: int = 13, text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Append to each row of ``df``: ``n_words``, ``passages`` (the spans of
    words, end exclusive, that it shares with benchmark items) and ``items``
    (their sorted keys).

    Shared are ``span`` or more consecutive words of an item, or the whole of
    a shorter item.  Null and empty texts have no words and share nothing; an
    item without words is ignored, and one with a null key adds its passages
    but no key.
    """
    spark = df.sparkSession
    fields = "n_words long, passages array<struct<start:int,end:int>>, items array<long>"
    result = df.drop("n_words", "passages", "items").select("*", F.lit(0).cast("long").alias("n_words"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("passages"), F.expr("cast(array() as array<long>)").alias("items"))
    for number, block in enumerate(_first(_blocks(benchmark, item_key, item_text))):
        if number:
            result = materialize(result, "passages_so_far")
        result = _search_block(result, fields, spark.sparkContext.broadcast(Passages(block, span)), text)
    return result


def _first(blocks: Iterator[list]) -> Iterator[list]:
    """The blocks, or one empty block, so that words are counted anyhow."""
    yield next(blocks, [])
    yield from blocks


def _search_block(df: DataFrame, fields: str, sent, text: str) -> DataFrame:
    def start():
        passages = sent.value

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            column = lambda name: batch.column(batch.schema.get_field_index(name))
            n_words, spans, items = [], [], []
            before = zip(column("__old_passages").to_pylist(), column("__old_items").to_pylist())
            for value, (old_spans, old_items) in zip(column(text).cast(pa.binary()).to_pylist(), before):
                words = words_of(value)
                found, keys = passages.search(words)
                n_words.append(len(words))
                found = merged(found + [(x["start"], x["end"]) for x in old_spans])
                spans.append([{"start": a, "end": b} for a, b in found])
                items.append(sorted({*old_items, *(k for k in keys if k is not None)}))
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            return [pa.array(n_words, pa.int64()), pa.array(spans, kind), pa.array(items, pa.list_(pa.int64()))]

        return compute

    return append_columns(df, fields, start)


def is_contaminated(one_in: int = 20):
    """Whether at least one in ``one_in`` of a row's words lies in a passage."""
    return (words_hit() > 0) & (one_in * words_hit() >= F.col("n_words"))


def words_hit():
    """The number of words in a row's passages."""
    return F.aggregate("passages", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
