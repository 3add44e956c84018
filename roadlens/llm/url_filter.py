"""Url verdicts from a tree of path templates for each host.

Paths are cut into segments.  Segments that vary from page to page become
wildcards, and branches whose share of unwanted pages doesn't differ from that
of their siblings are merged.  Templates with too few wanted pages among the
judged ones are rejected.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.plans.common import materialize

#: Levels of the tree at least; it is as deep as the longest path of a rule.  Deeper segments share one wildcard.
LEVELS = 4
#: A branch with more children than this, of which most hold few pages, has a variable segment below it.
MANY_CHILDREN, PAGES_EACH = 20, 3
#: Judged pages that the rate of the branch above counts for, and the deviation up to which siblings count as alike.
PRIOR, ALIKE = 4.0, 1.96
#: Share of unwanted pages above which a template is rejected; without judged pages it is just this.
REJECT = 0.5


@dataclass(frozen=True)
class Rule:
    """A host, with its subdomains, and the start of a path."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column | str) -> Column:
    """The host of a url with ASCII letters in lower case; empty if the url is
    null or has no ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column | str) -> Column:
    """The path of a url, up to its query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def matching_rule(rules: Sequence[Rule]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct; or null."""
    found = F.lit(None)
    for r in sorted(rules, key=lambda r: len(r.name)):
        fits = (F.col("host") == r.host) | F.endswith("host", F.lit(f".{r.host}"))
        found = F.when(fits & F.startswith("path", F.lit(r.path)), F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def _segment(segment: Column) -> Column:
    """Numbers, dates, hashes and ids as wildcards, whatever the ending."""
    variable = segment.rlike(r"^[0-9._-]*[0-9][0-9._-]*(\.[a-z]{2,5})?$") | segment.rlike(r"^(?=.*[0-9])[0-9A-Fa-f-]{8,}(\.[a-z]{2,5})?$")
    return F.when(variable, F.lit("*")).otherwise(segment)


def judge_urls(pages: DataFrame, rules: Sequence[Rule], url: str = "url") -> DataFrame:
    """Append ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    Where no rule fits, the verdict comes from the tree: rules mark pages as
    wanted or not, each template has the smoothed share of unwanted ones, and a
    template without judged pages takes the share of the branch above, up to
    the host and all hosts.  If no page is judged at all, every one is allowed.  A null url and one without ``://`` have an empty
    host and path, and are judged as such.
    """
    parts = F.split(F.regexp_replace("path", "^/|/$", ""), "/")
    levels = max([LEVELS, *(r.path.removeprefix("/").removesuffix("/").count("/") + 1 for r in rules)])
    known = pages.drop("host", "path", "rule", "verdict").select("*", host_of(url).alias("host"), path_of(url).alias("path")).withColumn("__rule", matching_rule(rules))
    deep = F.when(F.size("__parts") > levels, F.array(F.lit("**"))).otherwise(F.array().cast("array<string>"))
    shaped = known.withColumn("__parts", parts).withColumn("__shape", F.concat(F.transform(F.slice("__parts", 1, levels), _segment), deep)).drop("__parts")
    blocked = F.sum((F.col("__rule.verdict") == "block").cast("long"))
    shapes = shaped.groupBy("host", F.col("__shape").alias("shape")).agg(F.count("*").alias("n"), F.count("__rule").alias("judged"), F.coalesce(blocked, F.lit(0)).alias("unwanted"))
    rated = materialize(_rated(materialize(shapes.withColumn("template", F.col("shape")), "url_shapes"), levels), "url_templates")
    verdicts = rated.select(F.col("host").alias("__host"), F.col("shape").alias("__own"), F.when(F.col("rate") > REJECT, "block").otherwise("allow").alias("__tree"), F.concat_ws("/", "template").alias("template"))
    joined = shaped.join(verdicts, (F.col("host") == F.col("__host")) & (F.col("__shape") == F.col("__own")), "left")
    return joined.withColumns({"rule": F.col("__rule.rule"), "verdict": F.coalesce("__rule.verdict", "__tree")}).drop("__rule", "__shape", "__host", "__own", "__tree")


def _rated(shapes: DataFrame, levels: int) -> DataFrame:
    """Shapes with their template and its smoothed share of unwanted pages."""
    for level in range(1, levels + 1):
        shapes = materialize(_generalised(shapes, level), "general_templates")
    total = shapes.agg(F.coalesce(F.sum("judged"), F.lit(0)).alias("judged"), F.coalesce(F.sum("unwanted"), F.lit(0)).alias("unwanted")).first()
    shapes = shapes.withColumn("rate", F.lit((total["unwanted"] + 1) / (total["judged"] + 2)))
    for level in range(levels + 2):
        shapes = materialize(_with_branch_rates(shapes, level), "branch_rates")
    return shapes


def _generalised(shapes: DataFrame, level: int) -> DataFrame:
    """Put a wildcard at ``level`` below branches whose children are many and
    hold few pages each."""
    above, child = F.slice("template", 1, level - 1), F.get("template", F.lit(level - 1))
    children = shapes.where(child.isNotNull()).groupBy("host", above.alias("above"), child.alias("child")).agg(F.sum("n").alias("n"))
    branches = children.groupBy("host", "above").agg(F.count("*").alias("children"), F.sum("n").alias("pages"))
    varied = branches.where((F.col("children") > MANY_CHILDREN) & (F.col("pages") < PAGES_EACH * F.col("children"))).select("host", "above", F.lit(True).alias("varies"))
    general = F.concat(above, F.array(F.lit("*")), F.slice("template", level + 1, F.size("template")))
    template = F.when(F.col("varies") & child.isNotNull(), general).otherwise(F.col("template"))
    return shapes.withColumn("above", above).join(varied, ["host", "above"], "left").withColumn("template", template).drop("above", "varies")


def _with_branch_rates(shapes: DataFrame, level: int) -> DataFrame:
    """Shapes with the rate of their branch at ``level`` in place of that of
    the branch above it; level 0 is the host.  Siblings that deviate little from
    their common share are merged and share one rate."""
    branch = F.slice("template", 1, level)
    own = shapes.where(F.size("template") >= level).groupBy("host", branch.alias("branch")).agg(F.sum("judged").alias("judged"), F.sum("unwanted").alias("unwanted"), F.min("rate").alias("above_rate"))
    if level:
        own = own.withColumn("above", F.slice("branch", 1, level - 1))
        common = own.groupBy("host", "above").agg((F.sum("unwanted") / F.nullif(F.sum("judged"), F.lit(0))).alias("share"))
        deviation = F.abs(F.col("unwanted") - F.col("judged") * F.col("share")) / F.sqrt(F.greatest(F.col("judged") * F.col("share") * (1 - F.col("share")), F.lit(1e-9)))
        own = own.join(common, ["host", "above"]).withColumn("alike", F.coalesce(deviation <= ALIKE, F.lit(True)))
        merged = own.where("alike").groupBy("host", "above").agg(F.sum("judged").alias("all_judged"), F.sum("unwanted").alias("all_unwanted"))
        own = own.join(merged, ["host", "above"], "left")
        judged, unwanted = (F.when(F.col("alike"), F.col(f"all_{c}")).otherwise(F.col(c)) for c in ("judged", "unwanted"))
    else:
        judged, unwanted = F.col("judged"), F.col("unwanted")
    rates = own.select("host", "branch", ((unwanted + PRIOR * F.col("above_rate")) / (judged + PRIOR)).alias("own_rate"))
    deep = F.when(F.size("template") >= level, branch)
    return shapes.withColumn("branch", deep).join(rates, ["host", "branch"], "left").withColumn("rate", F.coalesce("own_rate", "rate")).drop("branch", "own_rate")
