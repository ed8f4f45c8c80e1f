"""URL filters: rules first, then templates of paths learned for each host."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadscope.llm.storage import broadcast_if_small, materialize

#: Levels of a path that are told apart; deeper ones count as part of the last.
DEPTH = 4
#: A segment with at least this share of its parent's pages is a branch of its
#: own; the others vary and become one wildcard. So no parent has more than
#: 1 / BRANCH_SHARE branches.
BRANCH_SHARE = 0.02
#: Branches merge unless their shares of blocked pages differ by this many
#: standard errors.
DIFFERENT = 2.0
#: Labelled pages that the purity of the whole host weighs as much as.
PRIOR_PAGES = 5.0
#: Templates are rejected from this smoothed share of blocked pages on.
REJECT = 0.8


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case, and path without query and fragment; empty if the URL has no ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule for the host, or a domain above it, whose path begins the URL's; null if none."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), -r.index("/"))):
        name, _, start = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}"), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _merged(branches: Column) -> Column:
    """Name the group of each branch: neighbours by blocked share merge while they are alike.

    ``branches`` are structs of share, segment, good and bad in order of share.
    Branches without labels have a null share, stand first and form one group.
    """
    empty = F.struct(
        F.lit(0).alias("group"), F.lit(None).cast("double").alias("share"),
        F.lit(0).cast("long").alias("good"), F.lit(0).cast("long").alias("bad"),
        F.array().cast("array<struct<segment:string,group:int>>").alias("out"),
    )

    def add(acc: Column, b: Column) -> Column:
        n, m = acc["good"] + acc["bad"], b["good"] + b["bad"]
        pooled = (acc["bad"] + b["bad"] + 1) / (n + m + 2)
        error = F.sqrt(pooled * (1 - pooled) * (1 / F.greatest(n, F.lit(1)) + 1 / F.greatest(m, F.lit(1))))
        alike = F.when(acc["share"].isNull() | b["share"].isNull(), acc["share"].isNull() & b["share"].isNull()).otherwise(
            b["share"] - acc["bad"] / F.greatest(n, F.lit(1)) < DIFFERENT * error
        )
        group = F.when(alike, acc["group"]).otherwise(acc["group"] + 1)
        return F.struct(
            group.alias("group"), b["share"].alias("share"),
            (b["good"] + F.when(alike, acc["good"]).otherwise(0)).alias("good"),
            (b["bad"] + F.when(alike, acc["bad"]).otherwise(0)).alias("bad"),
            F.concat(acc["out"], F.array(F.struct(b["segment"].alias("segment"), group.alias("group")))).alias("out"),
        )

    return F.aggregate(branches, empty, add)["out"]


def path_templates(paths: DataFrame) -> DataFrame:
    """The template of each of ``paths`` (host, shape, n, good, bad).

    Level by level, every host's tree keeps the segments that many pages
    share, replaces the others by ``*``, and merges branches with alike shares
    of blocked pages into one. Returns ``paths`` with a column template.
    """
    tree = materialize(paths.withColumns({"segments": F.split("shape", "/"), "template": F.lit("")}), "path_tree")
    for level in range(DEPTH):
        here = tree.withColumn("segment", F.get("segments", F.lit(level)))
        inner = here.where(F.col("segment").isNotNull())
        if inner.isEmpty():
            break
        sums = [F.sum(c).alias(c) for c in ("n", "good", "bad")]
        branches = inner.groupBy("host", "template", "segment").agg(*sums)
        parents = branches.groupBy("host", "template").agg(F.sum("n").alias("total"))
        # No more than 1 / BRANCH_SHARE segments can reach that share, so the
        # strongest ones of each parent hold them all.
        strongest = Window.partitionBy("host", "template").orderBy(F.desc("n"), "segment")
        kept = (
            branches.withColumn("place", F.row_number().over(strongest)).where(F.col("place") <= int(1 / BRANCH_SHARE))
            .join(parents, ["host", "template"]).where(F.col("n") >= BRANCH_SHARE * F.col("total"))
        )
        share = F.try_divide(F.col("bad"), F.col("good") + F.col("bad"))
        named = kept.groupBy("host", "template").agg(
            F.sort_array(F.collect_list(F.struct(share.alias("share"), "segment", "good", "bad"))).alias("branches")
        ).select("host", "template", F.inline(_merged(F.col("branches"))))
        together = Window.partitionBy("host", "template", "group")
        named = named.withColumn("name", F.array_join(F.array_sort(F.collect_set("segment").over(together)), "|"))
        named = materialize(named.drop("group"), "path_branches")
        step = F.when(F.col("segment").isNotNull(), F.concat(F.lit("/"), F.coalesce("name", F.lit("*")))).otherwise("")
        tree = materialize(
            here.join(broadcast_if_small(named), ["host", "template", "segment"], "left")
            .withColumn("template", F.concat("template", step)).drop("segment", "name"),
            "path_tree",
        )
    return tree.drop("segments")


def template_purity(templates: DataFrame) -> DataFrame:
    """Smoothed share of blocked pages of each (host, template).

    A template with few labelled pages leans on its host, and a host with few
    on all hosts together.
    """
    sums = [F.sum(c).alias(c) for c in ("good", "bad")]
    each = templates.groupBy("host", "template").agg(*sums)
    hosts = each.groupBy("host").agg(*sums)
    total = hosts.agg(*sums).first()
    good, bad = total["good"] or 0, total["bad"] or 0
    smoothed = lambda prior: (F.col("bad") + PRIOR_PAGES * prior) / (F.col("good") + F.col("bad") + PRIOR_PAGES)
    overall = (bad + 1) / (good + bad + 2)
    hosts = hosts.select("host", smoothed(F.lit(overall)).alias("host_purity"))
    return each.join(hosts, "host").select("host", "template", smoothed(F.col("host_purity")).alias("purity"))


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Allow or block every row of ``pages`` (page_id, url).

    ``rules`` map a host and the begin of a path, such as ``example.org/en/``,
    to ``allow`` or ``block``. The longest fitting rule decides. The pages that
    rules decide also are the labels from which templates of paths are learned
    for each host; a page that no rule fits is blocked if its template is
    nearly always blocked.

    Numbers in paths are alike. Null URLs and URLs without ``://`` have an
    empty host and path. Repeated rows count as often as they occur, an empty
    table gives no rows, and other columns are ignored.

    Pages are counted by host and path before any shuffle, so a host with a
    third of all pages arrives as few rows. Returns page_id, host, path, rule
    and verdict.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    of_rule = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()], F.lit(None).cast("string"))
    numberless = F.regexp_replace(F.regexp_replace("path", "^/|/+$", ""), "[0-9]+", "0")
    rows = rows.withColumn("rule", rule).withColumns(
        {"decided": of_rule, "shape": F.array_join(F.slice(F.split(numberless, "/"), 1, DEPTH), "/")}
    )
    paths = rows.groupBy("host", "shape").agg(
        F.count("*").alias("n"), F.count_if(F.col("decided") == "allow").alias("good"),
        F.count_if(F.col("decided") == "block").alias("bad"),
    )
    templates = path_templates(paths)
    bad = template_purity(templates).where(F.col("purity") >= REJECT)
    rejected = materialize(templates.join(bad, ["host", "template"]).select("host", "shape", "template"), "rejected_paths")
    verdict = F.coalesce("decided", F.when(F.col("template").isNotNull(), "block").otherwise("allow"))
    return rows.join(broadcast_if_small(rejected), ["host", "shape"], "left").select(
        "page_id", "host", "path", "rule", verdict.alias("verdict")
    )
