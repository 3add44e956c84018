"""Documents whose sets of word shingles are alike, found exactly.

A set's shingles are hashed and sorted, and the range of hashes is cut into
more parts than two similar sets can differ in.  Similar sets therefore agree
in a whole part, so an index with one list of sets for each part and content
holds every similar pair, and even shingles that are very frequent leave its
lists short.

Lists are not compared pair by pair.  Each has a pivot, and the exact
difference of every member to it is computed first.  From these answers most
others follow: members close to one pivot belong together, and members whose
differences to it are far apart cannot be similar.  What is still open is
compared in blocks ordered by position, and blocks whose positions are too far
apart are skipped.
"""

from __future__ import annotations

from bisect import bisect_right
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.components import component_roots
from roadlens.llm.rows import append_columns, rows_among
from roadlens.plans.common import materialize

#: Parts with fewer shingles are left out of the index where others suffice.
FEW = 2
#: Bits of the sketch that bounds the difference of two sets from below.
SKETCH = 512
#: Most members in one side of a pair of tiles of a long list, and in a block.
TILE, BLOCK = 4096, 256

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _ODD
    return x ^ (x >> np.uint64(29))


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles.

    ASCII letters are lower-cased, words are what ASCII white space divides.  A
    text of fewer than ``words`` words is one shingle, one without words has none.
    """
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in (text or b"").lower().split()], np.uint64)
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    n = len(hashes) - size + 1
    found = np.full(n, size, np.uint64)
    for k in range(size):
        found = _mix(found + hashes[k : k + n])
    return np.unique(found)


def most_apart(sizes: int | np.ndarray, percent: int) -> int | np.ndarray:
    """In how many shingles two sets may differ at most if ``sizes`` is the sum
    of their sizes and they share ``percent`` of their union."""
    return sizes * (100 - percent) // (100 + percent)


@lru_cache
def _classes(percent: int) -> list[int]:
    """Least sizes of the size classes; partners are at most one class apart."""
    least = [1]
    while least[-1] < 2**40:
        least.append(max(least[-1] * 10_000 // percent**2, least[-1] * 21 // 20) + 1)
    return least


def index_lists(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The index lists that a set belongs to, and its position in each: the
    number of its shingles before the part that the list stands for.

    Sets of one size class, and those of the class below that may have a partner
    in it, are cut alike into ``apart + 1 + spare`` parts, where ``apart`` is the
    most that similar ones may differ.  So they agree in more than ``spare``
    parts, and up to ``spare`` parts with few shingles can be left out.
    """
    n = len(shingles)
    classes = _classes(percent)
    own = bisect_right(classes, n) - 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles, dtype=np.uint64)])
    lists, positions = [], []
    for number in (own, own + 1):
        if number > own and n * 100 // percent < classes[number]:
            break
        apart = most_apart(2 * (classes[number + 1] - 1), percent)
        spare = apart // 8
        parts = apart + 1 + spare
        cuts = np.searchsorted((shingles >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32), np.arange(parts + 1, dtype=np.uint64))
        held = np.diff(cuts)
        few = held < FEW
        used = np.flatnonzero(~few) if few.sum() <= spare else np.arange(parts)
        content = sums[cuts[used + 1]] - sums[cuts[used]]
        lists.append(_mix(_mix(content + np.uint64(number)) + used.astype(np.uint64)))
        positions.append(cuts[used])
    return np.concatenate(lists), np.concatenate(positions)


def _sketch(shingles: np.ndarray) -> bytes:
    """Parity of the number of shingles by their last bits.  Two sets differ in
    at least as many shingles as their sketches differ in bits."""
    return np.packbits(np.bincount((shingles % np.uint64(SKETCH)).astype(np.int64), minlength=SKETCH) % 2 == 1).tobytes()


def _ragged(arrays: list[np.ndarray], kind) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    values = np.concatenate(arrays) if arrays else np.empty(0)
    return pa.ListArray.from_arrays(offsets, pa.array(values.astype(kind)))


def _binary(batch: pa.RecordBatch, text: str) -> list[bytes | None]:
    return batch.column(batch.schema.get_field_index(text)).cast(pa.binary()).to_pylist()


def _set_id(shingles: np.ndarray) -> int | None:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - 2**63 if len(shingles) else None


def with_index_lists(df: DataFrame, words: int, percent: int, text: str = "text") -> DataFrame:
    """Append ``n_shingles``, the ``set`` of a text's shingles as a hash, and the
    ``lists`` and ``positions`` of its index entries."""
    nothing = np.empty(0, np.uint64), np.empty(0, np.int64)

    def start():
        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            sets = [shingle_set(t, words) for t in _binary(batch, text)]
            entries = [index_lists(s, percent) if len(s) else nothing for s in sets]
            return [
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_set_id(s) for s in sets], pa.int64()),
                _ragged([lists.view(np.int64) for lists, _ in entries], np.int64),
                _ragged([positions for _, positions in entries], np.int32),
            ]

        return compute

    return append_columns(df, "n_shingles long, set long, lists array<long>, positions array<int>", start)


def _with_sets(df: DataFrame, words: int, text: str) -> DataFrame:
    """Append ``set``, its ``shingles`` and their ``sketch``."""

    def start():
        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            sets = [shingle_set(t, words) for t in _binary(batch, text)]
            return [pa.array([_set_id(s) for s in sets], pa.int64()), _ragged([s.view(np.int64) for s in sets], np.int64), pa.array([_sketch(s) for s in sets], pa.binary())]

        return compute

    return append_columns(df, "set long, shingles array<long>, sketch binary", start)


def _differences(pairs: DataFrame, sets: DataFrame, percent: int, name: str) -> DataFrame:
    """``pairs (a, b)`` with ``apart``, the number of shingles that only one of
    the two sets has, and whether the two are ``similar``."""
    side = lambda c: sets.select(F.col("set").alias(c), F.col("shingles").alias(f"in_{c}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    sizes = (F.size("in_a") + F.size("in_b")).cast("long")
    shared = F.size(F.array_intersect("in_a", "in_b"))
    found = both.select("a", "b", (sizes - 2 * shared).alias("apart"), (100 * shared >= percent * (sizes - shared)).alias("similar"))
    return materialize(found, name)


def open_pairs(members: dict[str, np.ndarray], percent: int) -> np.ndarray:
    """Pairs of a list's members, ordered by position, that may be similar for
    all that is known: not yet in one group, and not too different by their
    sizes, positions, differences to the pivot or sketches.  Of a list that is
    cut into tiles, only pairs of members from two tiles are returned."""
    sizes, at, known, bits = (members[c] for c in ("n_shingles", "position", "to_pivot", "sketch"))
    after = sizes - at
    found = [np.empty((0, 2), np.int64)]
    blocks = [slice(i, i + BLOCK) for i in range(0, len(at), BLOCK)]
    for number, x in enumerate(blocks):
        reach = most_apart(2 * sizes[x].max() * 100 // percent, percent)
        for y in blocks[number:]:
            if at[y][0] - at[x][-1] > reach:
                break
            limit = most_apart(sizes[x][:, None] + sizes[y], percent)
            moved = abs(at[x][:, None] - at[y]) + abs(after[x][:, None] - after[y])
            possible = (np.maximum(moved, abs(known[x][:, None] - known[y])) <= limit) & (members["root"][x][:, None] != members["root"][y])
            if members["low"][0] != members["high"][0]:
                possible &= members["tile"][x][:, None] != members["tile"][y]
            i, j = np.nonzero(np.triu(possible) if x == y else possible)
            close = np.bitwise_count(bits[x][i] ^ bits[y][j]).sum(1, dtype=np.int64) <= limit[i, j]
            found.append(np.stack([members["set"][x][i[close]], members["set"][y][j[close]]], 1))
    return np.concatenate(found)


def _open_lists(entries: DataFrame, answers: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs that the answers for the pivots leave open."""
    roots = component_roots(answers.where("similar").select("a", "b"))
    grouped = entries.where("set != pivot").join(roots.select(F.col("node").alias("set"), "root"), "set", "left")
    grouped = materialize(grouped.withColumn("root", F.coalesce("root", "set")), "grouped_entries")
    # Of lists with the same members one is enough: whatever rules out a pair in one of them holds in all.
    members = grouped.groupBy("list").agg(F.min("root").alias("least"), F.max("root").alias("most"), F.count("*").alias("n"), F.bit_xor(F.xxhash64("set", "pivot")).alias("members"))
    several = members.where("least != most").groupBy("members", "n").agg(F.min("list").alias("list"))
    several = materialize(several.select("list", "n", F.ceil(F.col("n") / TILE).cast("int").alias("tiles")), "open_lists")
    together = 1 + (several.where("tiles = 1").agg(F.sum("n")).first()[0] or 0) // TILE
    known = answers.select(F.col("a").alias("set"), F.col("b").alias("pivot"), F.col("apart").alias("to_pivot"))
    tiled = (
        grouped.join(several, "list")
        .join(known, ["set", "pivot"])
        .join(sets.select("set", "sketch"), "set")
        .withColumn("tile", F.pmod(F.xxhash64("set"), F.col("tiles")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .withColumn("low", F.least("tile", "other"))
        .withColumn("high", F.greatest("tile", "other"))
        .withColumn("task", F.when(F.col("tiles") > 1, F.xxhash64("list", "low", "high")).otherwise(F.pmod(F.xxhash64("list"), F.lit(together))))
    )

    def pairs(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["list", "low", "high", "position", "set"])
        columns = {c: group[c].to_numpy() for c in ("list", "low", "high", "set", "root", "tile")}
        columns |= {c: group[c].to_numpy(np.int64) for c in ("n_shingles", "position", "to_pivot")}
        columns["sketch"] = np.frombuffer(b"".join(group["sketch"]), np.uint64).reshape(len(group), -1)
        changes = np.any([np.diff(columns[c]) != 0 for c in ("list", "low", "high")], axis=0)
        ends = [0, *(np.flatnonzero(changes) + 1).tolist(), len(group)]
        found = np.concatenate([open_pairs({c: v[i:j] for c, v in columns.items()}, percent) for i, j in zip(ends, ends[1:])])
        found = np.unique(np.sort(found, axis=1), axis=0)
        return pd.DataFrame({"a": found[:, 0], "b": found[:, 1]})

    return tiled.groupBy("task").applyInPandas(pairs, "a long, b long").distinct()


def similar_sets(df: DataFrame, words: int = 3, percent: int = 90, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` for each row of ``df``.

    Two rows are linked if they share at least ``percent`` of the union of their
    distinct shingles of ``words`` words.  ``component_id`` is the smallest key
    that can be reached by links, the row's own included; null keys count only
    if there is no other.  Null texts and those without words have no shingles
    and no links.  Rows that repeat stay separate rows of one component.
    """
    docs = df.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))
    docs = materialize(with_index_lists(docs, words, percent).drop("text"), "index_lists")
    distinct = materialize(docs.where("set is not null").groupBy("set").agg(F.min("key").alias("least"), F.min("text_hash").alias("text_hash"), F.count("*").alias("copies")), "distinct_sets")

    entries = docs.select("set", "n_shingles", F.explode(F.arrays_zip("lists", "positions")).alias("entry")).select("set", "n_shingles", F.col("entry.lists").alias("list"), F.col("entry.positions").alias("position"))
    shared = entries.groupBy("list").agg(F.min("set").alias("pivot"), F.max("set").alias("last")).where("pivot != last").select("list", "pivot")
    # The shared lists grow with the documents, so they are never broadcast.
    entries = materialize(entries.join(shared.hint("merge"), "list").distinct(), "shared_entries")

    wanted = distinct.join(entries.select("set").distinct(), "set", "left_semi").select("text_hash")
    texts = rows_among(df.select(F.col(text).alias("text"), F.xxhash64(text).alias("text_hash")), wanted, "text_hash").dropDuplicates(["text_hash"])
    sets = materialize(_with_sets(texts, words, "text").select("set", "shingles", "sketch"), "shingle_sets")

    answers = _differences(entries.where("set != pivot").select(F.col("set").alias("a"), F.col("pivot").alias("b")).distinct(), sets, percent, "pivot_differences")
    rest = _differences(_open_lists(entries, answers, sets, percent), sets, percent, "open_differences")
    roots = component_roots(answers.union(rest).where("similar").select("a", "b"))

    rooted = distinct.join(roots.withColumnRenamed("node", "set"), "set", "left").where("root is not null or copies > 1")
    rooted = materialize(rooted.select("set", "least", F.coalesce("root", "set").alias("root")), "rooted_sets")
    ids = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    components = materialize(rooted.join(ids, "root").select("set", "component_id"), "set_components")
    return docs.join(components, "set", "left").select(F.col("key").alias(key), "n_shingles", F.coalesce("component_id", "key").alias("component_id"))
