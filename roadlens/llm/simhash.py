"""Near-duplicate documents by SimHash fingerprints.

Every text gets a 64-bit fingerprint of its word shingles.  Fingerprints that
differ in few bits are linked by exact comparison in tiles, and the documents
of a connected group form one component.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.components import component_roots
from roadlens.llm.rows import append_columns, rows_among, rows_outside
from roadlens.plans.common import materialize

SEED = 42
#: Shingles hashed at a time, so that a very long text needs no more memory.
SHINGLES_AT_ONCE = 65_536
#: Most fingerprints in one side of a pair of tiles, and the mean number that are compared together.
TILE, TOGETHER = 4096, 1024


def fingerprint(text: bytes | None, words: int) -> int:
    """Bits set in more than half of the hashes of a text's shingles.

    ASCII letters are lower-cased, words are what ASCII white space divides.
    A text of fewer than ``words`` words is one shingle; one without words has
    fingerprint zero.
    """
    found = (text or b"").lower().split()
    if not found:
        return 0
    n = max(1, len(found) - words + 1)
    counts = np.zeros(64, np.int64)
    for at in range(0, n, SHINGLES_AT_ONCE):
        upto = min(n, at + SHINGLES_AT_ONCE)
        shingles = zip(*(found[at + k : upto + k] for k in range(words))) if len(found) >= words else [found]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def with_fingerprints(df: DataFrame, words: int, text: str = "text") -> DataFrame:
    """Append ``simhash``, the fingerprint as a signed 64-bit integer."""

    def start():
        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            texts = batch.column(batch.schema.get_field_index(text)).cast(pa.binary()).to_pylist()
            return [pa.array(np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64))]

        return compute

    return append_columns(df, "simhash long", start)


def _tile_links(left: np.ndarray, right: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of fingerprints from two tiles that differ in 1 to ``radius``
    bits.  Both are sorted by the number of set bits and compared strip by
    strip; strips whose numbers differ by more than the radius are skipped."""
    counts = np.bitwise_count(right)
    if not len(left):
        return
    for strip in np.array_split(left, max(1, len(left) // 64)):
        own = np.bitwise_count(strip)
        near = right[np.searchsorted(counts, int(own[0]) - radius) : np.searchsorted(counts, int(own[-1]) + radius, "right")]
        apart = np.bitwise_count(strip[:, None] ^ near[None, :])
        i, j = np.nonzero((apart > 0) & (apart <= radius))
        if len(i):
            yield strip[i], near[j]


def _forest(pairs: Iterable[tuple[np.ndarray, np.ndarray]]) -> list[tuple[int, int]]:
    """One link from each fingerprint to the first of its group, in place of
    all pairs within the group."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (p := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[p]
        return x

    for a, b in pairs:
        for x, y in zip(a.tolist(), b.tolist()):
            x, y = root(x), root(y)
            if x != y:
                parent[max(x, y)] = min(x, y)
    return [(x, root(x)) for x in parent if root(x) != x]


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``simhash`` values differing
    in at most ``radius`` bits.

    If two values differ in at most ``radius`` bits, they agree in one of
    ``radius + 1`` parts.  So for each part, groups take the values by a hash of
    that part, and all within a group are compared.  A group larger than a tile
    is cut into tiles, and each pair of its tiles becomes a group of its own.
    """
    width = -(-64 // (radius + 1))
    mask = (1 << width) - 1 if width < 64 else -1
    groups = -(-prints.count() // TOGETHER)
    part = lambda k: F.shiftrightunsigned("simhash", k * width).bitwiseAND(F.lit(mask).cast("long"))
    keys = [F.struct(F.lit(k).alias("band"), F.pmod(F.xxhash64(part(k)), F.lit(max(1, groups))).alias("part")) for k in range(radius + 1)]
    keyed = materialize(prints.select("simhash", F.explode(F.array(*keys)).alias("key")).select("simhash", "key.*"), "fingerprint_parts")
    large = materialize(keyed.groupBy("band", "part").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles")).where("tiles > 1"), "large_parts")
    tiled = (
        keyed.join(large, ["band", "part"], "left")
        .fillna(1, ["tiles"])
        .withColumn("tile", F.pmod(F.xxhash64("simhash"), F.col("tiles")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select("simhash", "band", "part", "tile", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))
    )

    def links(group: pd.DataFrame) -> pd.DataFrame:
        values = group["simhash"].to_numpy().view(np.uint64)
        order = np.argsort(np.bitwise_count(values), kind="stable")
        values, first = values[order], (group["tile"] == group["low"]).to_numpy()[order]
        pairs = _tile_links(values[first], values if first.all() else values[~first], radius)
        found = np.array(_forest(pairs), np.uint64).reshape(-1, 2).view(np.int64)
        return pd.DataFrame({"a": found[:, 0], "b": found[:, 1]})

    return tiled.groupBy("band", "part", "low", "high").applyInPandas(links, "a long, b long")


def _with_roots(docs: DataFrame, least: Column, radius: int) -> DataFrame:
    """``simhash``, the least of its rows in ``docs``, and the ``root`` that its
    whole component shares, for each distinct fingerprint."""
    prints = materialize(docs.groupBy("simhash").agg(F.min(least).alias("least")), "distinct_fingerprints")
    roots = component_roots(fingerprint_links(prints, radius))
    rooted = prints.join(roots.withColumnRenamed("node", "simhash"), "simhash", "left").select("simhash", "least", F.coalesce("root", "simhash").alias("root"))
    return materialize(rooted, "rooted_fingerprints")


def near_duplicates(df: DataFrame, words: int = 3, radius: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``simhash`` and ``component_id`` for each row of ``df``.

    ``component_id`` is the smallest key among all rows that can be reached by
    links of at most ``radius`` bits.  Equal rows stay separate rows of one
    component.  Texts that are null or without words share fingerprint zero.
    Null keys count for a component's id only if it has no other.
    """
    docs = materialize(with_fingerprints(df.select(key, text), words, text).drop(text), "fingerprints")
    rooted = _with_roots(docs, F.col(key), radius)
    ids = materialize(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "component_ids")
    components = materialize(rooted.join(ids, "root").select("simhash", "component_id"), "fingerprint_components")
    return docs.join(components, "simhash").select(key, "simhash", "component_id")


def keep_one_of_each(df: DataFrame, words: int = 3, radius: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each component of near duplicates: the one with the least
    key, or any key rather than none, and of these the one with the least hash.
    Keys only rank the rows, so they may be null or repeat."""
    # Maps have no hash; rows that differ only in them are as good as equal.
    row = F.xxhash64(*(c for c, kind in df.dtypes if "map<" not in kind))
    docs = materialize(with_fingerprints(df.select(key, text, row.alias("__row")), words, text).drop(text), "fingerprints")
    copies = docs.groupBy("simhash", key, "__row").agg(F.count("*").alias("copies"))
    rank = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"), "__row", "copies")
    rooted = _with_roots(copies, rank, radius)
    kept = materialize(rooted.groupBy("root").agg(F.min("least").alias("least")).select("root", F.col("least.__row").alias("kept"), "least.copies"), "kept_rows")
    others = copies.drop("copies").join(rooted.select("simhash", "root").join(kept, "root"), "simhash").where("__row != kept").select("__row")
    repeated = kept.where("copies > 1").select(F.col("kept").alias("__row"))
    # Most rows have no copies, so the rows to look at are far fewer than those to keep.
    copied = materialize(others.union(repeated), "copied_rows")
    marked = df.withColumn("__row", row)
    once = rows_among(marked, repeated, "__row").dropDuplicates(["__row"])
    return rows_outside(marked, copied, "__row").unionByName(once).select(df.columns)
