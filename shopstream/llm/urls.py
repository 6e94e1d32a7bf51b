"""Url filters: explicit rules first, then templates learnt per host from the urls that rules label.

Each host's paths form a tree of segments. Numbers become wildcards at once, and so does every
place in the tree where a host has many different segments. A template is a path from the root. Its
purity is the share of blocked urls among its labelled ones. Branches of the same template are merged
over all hosts, except those whose labels differ clearly from the others'. Merged branches share their
labels, so a branch without any is judged by them, if they come from several sites. Urls without a rule
are blocked if their branch is almost purely blocked.

Everything runs in Spark SQL functions, and the tree is built from counts per distinct shape.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored

#: (host, path, verdict). A rule holds for its host and all subdomains, and for all paths that
#: start with its own.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
#: A place in a host's tree is variable if it has more segments than this, and more than this share.
VARIABLE_SEGMENTS, VARIABLE_SHARE = 20, 0.1
#: Labelled urls that the smoothing counts for, and the purity from which a template is blocked.
SMOOTHING, BLOCKED_PURITY = 10, 0.9
#: Labelled sites that a merged branch needs before it judges hosts without labels. All hosts under a
#: domain such as example.com are one site.
LABELLED_SITES = 3

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """Lower-case host after the first ``://``; empty for null and for urls without it."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """Path after the host, without query and fragment; empty for null and for urls without host."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...] = RULES) -> Column:
    """STRUCT<rule, verdict> of the longest rule that fits; null if none does."""
    ordered = sorted(rules, key=lambda r: -len(r[0] + r[1]))
    fitting = F.lit(None)
    for name, start, verdict in reversed(ordered):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        found = F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))
        fitting = F.when(fits, found).otherwise(fitting)
    return fitting


def _segments(path: Column) -> Column:
    """ARRAY<STRING> of a path's segments with numbers as wildcards."""
    parts = F.filter(F.split(path, "/"), lambda x: x != "")
    return F.transform(parts, lambda x: F.regexp_replace(x, r"[0-9]+", "*"))


def _depth(shapes: DataFrame) -> int:
    """Segments that templates must tell apart: until no deeper one separates blocked from allowed urls."""
    depth, labelled = 1, shapes.where("labelled > 0")
    while True:
        branches = labelled.groupBy("host", F.slice("segments", 1, depth)).agg(
            F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"), F.max(F.size("segments")).alias("most")
        )
        if branches.where(f"blocked between 1 and labelled - 1 and most > {depth}").isEmpty():
            return depth
        depth += 1


def _templates(shapes: DataFrame, depth: int) -> DataFrame:
    """Adds ``t0``.. to shapes (host, segments, n): the segments, or ``*`` where the tree is variable."""
    found = shapes.select("*", *(F.get("segments", F.lit(k)).alias(f"s{k}") for k in range(depth)))
    prefix = ["host"]
    for k in range(depth):
        places = found.groupBy(*(F.col(x).alias(f"_{x}") for x in prefix)).agg(
            F.approx_count_distinct(f"s{k}").alias("_kinds"), F.sum("n").alias("_urls")
        )
        same = reduce(Column.__and__, (F.col(x).eqNullSafe(F.col(f"_{x}")) for x in prefix))
        variable = (F.col("_kinds") > VARIABLE_SEGMENTS) & (
            F.col("_kinds") > VARIABLE_SHARE * F.col("_urls")
        )
        segment = F.when(F.col(f"s{k}").isNotNull() & variable, "*").otherwise(F.col(f"s{k}"))
        found = found.join(places, same).select(*found.columns, segment.alias(f"t{k}"))
        prefix.append(f"t{k}")
    return found


def judge(
    pages: DataFrame,
    url: str = "url",
    page_id: str = "page_id",
    rules: tuple[tuple[str, str, str], ...] = RULES,
    label: str | None = None,
) -> DataFrame:
    """Per page its id, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.

    Urls are labelled by the rule that fits, or else by the column ``label``, if given: ``block``,
    ``allow`` or null. ``rule`` is null where none fits; the verdict is then the template's. A
    template without labelled urls on its own host has the verdict of the hosts it is merged with, and
    is allowed if fewer than ``LABELLED_SITES`` sites among them have labels. Null urls and urls without a host
    are pages of the empty host. Repeated rows get a row each, and other columns are left out.
    """
    link = F.col(f"`{url}`")
    parts = pages.select(
        F.col(f"`{page_id}`").alias("_id"), host_of(link).alias("host"), path_of(link).alias("path"),
        (F.col(f"`{label}`") if label else F.lit(None).cast("string")).alias("_label"),
    )
    judged = parts.withColumn("_rule", rule_for(F.col("host"), F.col("path"), rules)).withColumn(
        "segments", _segments(F.col("path"))
    )
    known_verdict = F.coalesce("_rule.verdict", "_label")
    # one row per distinct shape; written once, as every level of the tree reads it
    shapes = stored(
        judged.groupBy("host", "segments").agg(
            F.count(F.lit(1)).alias("n"),
            F.count(known_verdict).alias("labelled"),
            F.count_if(known_verdict == "block").alias("blocked"),
        )
    )
    depth = _depth(shapes)
    template = F.concat_ws("/", F.lit(""), *(f"t{k}" for k in range(depth)))
    tree = stored(_templates(shapes, depth).select("host", "segments", "labelled", "blocked", template.alias("template")))
    counts = [F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked")]
    nodes = tree.groupBy("host", "template").agg(*counts)
    everywhere = nodes.groupBy("template").agg(
        F.sum("labelled").alias("all_labelled"), F.sum("blocked").alias("all_blocked")
    )
    common = (F.col("all_blocked") + 0.5 * SMOOTHING) / (F.col("all_labelled") + SMOOTHING)
    rate = F.col("common")
    expected = F.col("labelled") * rate
    alike = (F.col("blocked") - expected) ** 2 <= 4 * expected * (1 - rate)
    own = (F.col("blocked") + SMOOTHING * rate) / (F.col("labelled") + SMOOTHING)
    compared = nodes.join(everywhere, "template").withColumn("common", common).select(
        "host", "template", "labelled", "blocked", own.alias("own"), alike.alias("alike")
    )
    merged = compared.where("alike").groupBy("template").agg(
        ((F.sum("blocked") + 0.5 * SMOOTHING) / (F.sum("labelled") + SMOOTHING)).alias("shared"),
        F.count_distinct(F.when(F.col("labelled") > 0, F.substring_index("host", ".", -2))).alias("sites"),
    )
    purity = compared.join(merged, "template", "left").select(
        "host", "template", F.when(F.col("alike"), F.col("shared")).otherwise(F.col("own")).alias("purity"),
        ((F.col("labelled") > 0) | (F.col("sites") >= LABELLED_SITES)).alias("supported"),
    )
    known = tree.join(purity, ["host", "template"]).select("host", "segments", "template", "purity", "supported")
    pure = F.col("supported") & (F.col("purity") >= BLOCKED_PURITY)
    learnt = F.when(pure, "block").otherwise("allow")
    return judged.join(known, ["host", "segments"], "left").select(
        F.col("_id").alias(page_id), "host", "path", F.col("_rule.rule").alias("rule"),
        F.coalesce("_rule.verdict", learnt).alias("verdict"), "template", "purity",
    )
