"""Preference pairs: two conversations that part after a common beginning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Parts into which the turns of one pair are dealt for a join, so that a pair with very many turns doesn't meet in one task.
SALTS = 8


def preference_turns(turns: DataFrame, begin: str = "<|{role}|>\n", end: str = "<|end|>\n") -> DataFrame:
    """Render pairs of conversations as prompt and completions.

    ``turns`` has ``pair_id``, ``side`` (``chosen`` or ``rejected``), ``turn``,
    ``role`` and ``text``.  The longest run of first turns that both sides share
    becomes the prompt, rendered once; what follows on each side is its
    completion.  The result has a row for each rendered turn: ``pair_id``,
    ``part`` (``prompt``, ``chosen`` or ``rejected``), ``turn``, ``role``,
    ``rendered``, ``trained``, true for assistant turns of a completion (all
    else is masked), and ``text_end``, the length of ``rendered`` up to the end
    of the turn's text.

    Turns are compared by role and text.  A turn without a number comes last; a
    null role or text is empty.  Turns that share a number all stay, in the
    order of role and text; only rows equal in number, role and text are one
    turn.  The sides part at the first number where their turns differ.  Equal
    sides give a prompt only, and a missing side an empty completion with no
    prompt.  Rows without a pair or with another side belong to no pair.
    """
    number = F.coalesce(F.col("turn").cast("long"), F.lit((1 << 63) - 1))
    said = [number.alias("turn"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))]
    sides = [F.max(F.col("side") == s).alias(s) for s in ("chosen", "rejected")]
    both = turns.where("pair_id is not null and side in ('chosen', 'rejected')").select("pair_id", "side", *said).groupBy("pair_id", "turn", "role", "text").agg(*sides)
    parting = both.groupBy("pair_id").agg(F.min(F.when(F.col("chosen") != F.col("rejected"), F.col("turn"))).alias("parting"))
    parting = parting.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    met = both.withColumn("salt", F.pmod(F.xxhash64("turn", "role", "text"), F.lit(SALTS)).cast("int")).join(parting, ["pair_id", "salt"])
    common = F.col("parting").isNull() | (F.col("turn") < F.col("parting"))
    own = [F.when(F.col(side), F.lit(side)) for side in ("chosen", "rejected")]
    parts = F.when(common, F.array(F.lit("prompt"))).otherwise(F.array_compact(F.array(*own)))
    rows = met.select("pair_id", F.explode(parts).alias("part"), "turn", "role", "text")
    head, tail = begin.split("{role}") if "{role}" in begin else (begin, "")
    role = F.col("role") if "{role}" in begin else F.lit("")
    text = F.concat(F.lit(head), role, F.lit(tail), "text")
    return rows.select(
        "pair_id",
        "part",
        "turn",
        "role",
        F.concat(text, F.lit(end)).alias("rendered"),
        ((F.col("part") != "prompt") & (F.col("role") == "assistant")).alias("trained"),
        F.length(text).alias("text_end"),
    )


def preference_records(rendered: DataFrame) -> DataFrame:
    """One training record for each pair: ``prompt`` as one string, and the
    turns of both completions in order with their ``trained`` marks.  A record
    holds a whole pair, so use it where conversations fit a context window."""
    turn = F.struct("turn", "role", F.substring("rendered", F.lit(1), F.col("text_end")).alias("text"), "rendered", "trained")
    parts = [F.array_sort(F.collect_list(F.when(F.col("part") == p, turn))).alias(p) for p in ("prompt", "chosen", "rejected")]
    grouped = rendered.groupBy("pair_id").agg(*parts)
    bare = lambda p: F.transform(p, lambda t: F.struct(t["rendered"].alias("text"), t["trained"].alias("trained"))).alias(p)
    return grouped.select("pair_id", F.array_join(F.transform("prompt", lambda t: t["rendered"]), "").alias("prompt"), bare("chosen"), bare("rejected"))
