"""Personal data in texts: emails, ip addresses, card and phone numbers.

Strict patterns with checks give the base spans.  Generators with high recall
propose further, overlapping spans; boosted trees score these by their form and
surroundings, and a threshold for each kind, calibrated on spans whose nature
the checks settle, selects those that are added.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.plans.common import materialize

KINDS = ["email", "ip", "card", "phone"]
#: Precision that a threshold must reach on settled spans.
PRECISION = 0.98

_LOCAL = "[A-Za-z0-9._%+-]"
#: A match begins where a run of such characters begins, or where the last match ended.
_FRESH = rf"(?:\G|(?<!{_LOCAL}))"
STRICT = {
    "email": rf"{_FRESH}{_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What the strict patterns leave out: written-out emails, and numbers of any grouping.
LOOSE = {
    "email": rf"{_FRESH}{_LOCAL}++\x20?(?:@|\(at\)|\[at\])\x20?[A-Za-z0-9-]++(?:(?:\.|\(dot\)|\[dot\])[A-Za-z0-9-]++)*+",
    "number": r"(?<![0-9A-Za-z])[+(]?[0-9][\x20().0-9/-]{5,}[0-9](?![0-9A-Za-z])",
}
FEATURES = ["digits", "length", "dots", "dashes", "spaces", "brackets", "slashes", "groups", "longest_group", "after_label", "after_letter", "before_letter"]
_LABELS = r"(?i)(?:tel|phone|call|fax|mobile|mail|contact|card|visa|ip|host|server|t[eé]l[eé]fono|t[eé]l[eé]phone|telefon|karte|carte|tarjeta)[^A-Za-z0-9]{0,3}$"


def _empty(kind: str) -> Column:
    return F.array().cast(kind)


def _found(text: Column, pattern: str) -> Column:
    """Matches of a pattern, with their start and end in code points."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    sized = F.zip_with(matches, F.split(text, pattern, -1), lambda m, gap: F.struct(m.alias("m"), F.length(gap).alias("gap")))
    sized = F.filter(sized, lambda x: x["m"].isNotNull())
    start = F.struct(F.lit(0).alias("at"), _empty("array<struct<start:int,end:int,found:string>>").alias("spans"))

    def step(done: Column, x: Column) -> Column:
        begin = done["at"] + x["gap"]
        end = begin + F.length(x["m"])
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(F.struct(begin.alias("start"), end.alias("end"), x["m"].alias("found")))).alias("spans"))

    return F.aggregate(sized, start, step, lambda done: done["spans"])


def _overlap(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (a["end"] > b["start"])


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a card number holds."""

    def value(i: Column) -> Column:
        d = F.ascii(F.substring(F.reverse(digits), i, F.lit(1))) - 48
        return F.when(i % 2 == 1, d).when(d > 4, 2 * d - 9).otherwise(2 * d)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda s, i: s + value(i)) % 10 == 0


def _holds(kind: str, found: Column) -> Column:
    """The check of a strict match."""
    n = F.length(_digits(found))
    if kind == "ip":
        return F.forall(F.split(found, r"\."), lambda p: F.coalesce(p.try_cast("long") <= 255, F.lit(False)))
    if kind == "card":
        return F.when(n.between(14, 19), _luhn(_digits(found))).otherwise(False)
    return n.between(10, 15) if kind == "phone" else F.lit(True)


def _with_strict(df: DataFrame, text: str) -> DataFrame:
    """Append ``__strict``: all strict matches with their kind and check."""
    t = F.coalesce(F.col(text), F.lit(""))
    needs = {"email": F.contains(t, F.lit("@")), "phone": F.contains(t, F.lit("+")), "ip": t.rlike(r"[0-9]\.[0-9]"), "card": t.rlike(r"[0-9](?:[\x20-]?+[0-9]){13}")}
    kind = "array<struct<start:int,end:int,found:string>>"
    df = df.withColumns({f"__{k}": F.when(needs[k], _found(t, STRICT[k])).otherwise(_empty(kind)) for k in KINDS})

    def marked(order: int, kind: str) -> Column:
        return F.transform(f"__{kind}", lambda x: F.struct(x["start"].alias("start"), F.lit(order).alias("order"), x["end"].alias("end"), _holds(kind, x["found"]).alias("holds")))

    return df.withColumn("__strict", F.array_sort(F.concat(*(marked(i, k) for i, k in enumerate(KINDS))))).drop(*(f"__{k}" for k in KINDS))


def _with_candidates(df: DataFrame, text: str) -> DataFrame:
    """Append ``__candidates``: loose matches with kind, features, and whether
    the check of a strict match settles them.  A check that holds settles all
    that overlaps its match, one that fails only what lies within; null means
    that none does."""
    t = F.coalesce(F.col(text), F.lit(""))
    kind = "array<struct<start:int,end:int,found:string>>"
    df = df.withColumns(
        {
            "__email": F.when(F.contains(t, F.lit("@")) | F.contains(t, F.lit("at)")) | F.contains(t, F.lit("at]")), _found(t, LOOSE["email"])).otherwise(_empty(kind)),
            "__number": F.when(t.rlike(r"[0-9][\x20().0-9/-]{5}"), _found(t, LOOSE["number"])).otherwise(_empty(kind)),
        }
    )

    def described(x: Column) -> Column:
        found, size = x["found"], lambda pattern: F.length(F.regexp_replace(x["found"], pattern, ""))
        around = F.substring(t, F.greatest(x["start"] - 14, F.lit(1)), F.least(x["start"], F.lit(15)))
        groups = F.filter(F.split(found, "[^0-9]+"), lambda g: F.length(g) > 0)
        dots = F.length(found) - size(r"\.")
        n = F.length(_digits(found))
        order = F.when(F.contains(found, F.lit("@")) | found.rlike("[A-Za-z]"), 0).when((dots == 3) & (F.size(groups) == 4), 1).when(n >= 14, 2).otherwise(3)
        settled = F.filter("__strict", lambda s: (s["order"] == order) & F.when(s["holds"], _overlap(s, x)).otherwise((s["start"] <= x["start"]) & (s["end"] >= x["end"])))
        values = [
            n, F.length(found), dots, F.length(found) - size("-"), F.length(found) - size(" "), F.length(found) - size("[()]"), F.length(found) - size("/"),
            F.size(groups), F.coalesce(F.array_max(F.transform(groups, F.length)), F.lit(0)),
            around.rlike(_LABELS).cast("int"), around.rlike("[A-Za-z]$").cast("int"), F.substring(t, x["end"] + 1, F.lit(1)).rlike("[A-Za-z]").cast("int"),
        ]
        return F.struct(
            x["start"].alias("start"), order.alias("order"), x["end"].alias("end"),
            F.when(F.size(settled) > 0, F.exists(settled, lambda s: s["holds"])).alias("holds"),
            F.array(*(v.cast("double") for v in values)).alias("features"),
        )

    return df.withColumn("__candidates", F.transform(F.concat("__email", "__number"), described)).drop("__email", "__number")


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees as nested ``(feature, threshold, left, right)`` tuples or
    leaf values, with their weights; and the threshold of each kind."""

    trees: list = field(default_factory=list)
    weights: list[float] = field(default_factory=list)
    thresholds: dict[int, float] = field(default_factory=dict)

    def probability(self, features: Column) -> Column:
        """The trees as one SQL expression."""

        def value(node) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            feature, threshold, left, right = node
            return F.when(F.get(features, F.lit(feature)) <= threshold, value(left)).otherwise(value(right))

        margin = sum((w * value(t) for w, t in zip(self.weights, self.trees)), F.lit(0.0))
        return 1 / (1 + F.exp(-2 * margin))


def _nested(lines: list[str]):
    """The tree that a model's description lists line by line."""
    line = lines.pop(0)
    if leaf := re.match(r"\s*Predict: (\S+)", line):
        return float(leaf[1])
    feature, threshold = re.match(r"\s*If \(feature (\d+) <= (\S+)\)", line).groups()
    left = _nested(lines)
    lines.pop(0)
    return int(feature), float(threshold), left, _nested(lines)


def settled_candidates(docs: DataFrame, text: str = "text") -> DataFrame:
    """The candidates of all texts that the checks settle: kind number
    (``order``), ``features``, ``label`` (1 if the check holds) and ``fold``.
    Equal ones are one row with their number ``n``."""
    # Written before they are unfolded, or Spark would find them anew for each use.
    found = materialize(_with_candidates(_with_strict(docs.select(text), text), text).select("__candidates"), "candidate_spans")
    settled = found.select(F.explode("__candidates").alias("c")).where("c.holds is not null")
    return settled.groupBy("c.order", "c.features", F.col("c.holds").cast("double").alias("label"), F.pmod(F.xxhash64("c"), F.lit(4)).alias("fold")).agg(F.count("*").alias("n"))


def learn_spans(docs: DataFrame, text: str = "text") -> SpanModel:
    """Train the trees on the candidates that the checks settle, in all texts:
    three quarters fit the trees, the others set the thresholds.  Without both
    wanted and unwanted spans there is no model, and no span is added."""
    settled = materialize(settled_candidates(docs, text), "settled_spans")
    training = settled.where("fold > 0")
    if training.select("label").distinct().count() < 2:
        return SpanModel()
    fitted = GBTClassifier(maxIter=10, maxDepth=3, stepSize=0.3, seed=7, weightCol="n").fit(training.select(array_to_vector("features").alias("features"), "label", F.col("n").cast("double").alias("n")))
    model = SpanModel([_nested(t.toDebugString.splitlines()[1:]) for t in fitted.trees], list(fitted.treeWeights))
    held_out = settled.where("fold = 0").groupBy("order", F.round(model.probability(F.col("features")), 2).alias("p")).agg(F.sum(F.col("label") * F.col("n")).alias("right"), F.sum("n").alias("n"))
    return SpanModel(model.trees, model.weights, _thresholds([tuple(r) for r in held_out.collect()]))


def _thresholds(bins: list[tuple[int, float, float, int]]) -> dict[int, float]:
    """For each kind the lowest probability from which spans are right often
    enough; a kind that never gets there has none."""
    out: dict[int, float] = {}
    for order in {b[0] for b in bins}:
        right = n = 0.0
        for _, p, r, c in sorted((b for b in bins if b[0] == order), key=lambda b: -b[1]):
            right, n = right + r, n + c
            if p > 0.5 and (right + 1) / (n + 2) >= PRECISION:
                out[order] = p
    return out


def with_personal_data(df: DataFrame, model: SpanModel, text: str = "text") -> DataFrame:
    """Append ``base_spans`` and ``personal_spans`` (start, kind number, end;
    in code points, end exclusive), the latter with the spans the model adds.

    Kinds are numbered as in ``KINDS``.  Added spans overlap no base span.  Null
    and empty texts have none.
    """
    found = _with_candidates(_with_strict(df.drop("base_spans", "personal_spans"), text), text)
    bare = lambda x: F.struct(x["start"].alias("start"), x["order"].alias("order"), x["end"].alias("end"))
    found = found.withColumn("base_spans", F.transform(F.filter("__strict", lambda x: x["holds"]), bare))
    added = _empty("array<struct<start:int,order:int,end:int>>")
    if model.thresholds:
        def chosen(x: Column) -> Column:
            enough = F.lit(False)
            for order, p in model.thresholds.items():
                enough = F.when(x["order"] == order, model.probability(x["features"]) >= p).otherwise(enough)
            free = ~F.exists("__strict", lambda b: b["holds"] & _overlap(b, x))
            return x["holds"].isNull() & free & enough

        added = F.transform(F.filter("__candidates", chosen), bare)
    return found.withColumn("personal_spans", F.array_sort(F.concat("base_spans", added))).drop("__strict", "__candidates")


def redacted(text: str = "text", spans: str = "personal_spans") -> Column:
    """The text with each span replaced by its kind in brackets; of spans that
    overlap, the first gives the kind."""
    start = F.struct(F.lit(0).alias("at"), _empty("array<string>").alias("parts"))
    names = F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS))

    def step(done: Column, s: Column) -> Column:
        parts = F.when(s["start"] >= done["at"], F.concat(done["parts"], F.array(F.substring(F.col(text), done["at"] + 1, s["start"] - done["at"]), F.get(names, s["order"])))).otherwise(done["parts"])
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), parts.alias("parts"))

    joined = F.aggregate(spans, start, step, lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(F.col(text), done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, joined).otherwise(F.col(text))


def named_spans(spans: str) -> Column:
    """Spans as text: ``kind:start:end``, by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["order"]), s["start"], s["end"])), ",")
