"""URL filter: prefix rules first, learned path templates for the rest.

The URLs that rules judge are the labelled examples.  Each host's paths form a
tree of segments.  Segments that vary are generalised into wildcards, branches
whose share of blocked pages doesn't differ from their parent's are merged into
one, and a template is rejected if its smoothed share of blocked pages is above
one half.

Everything is DataFrame expressions.  URLs are summed per path shape before
anything is shuffled, so a host with very many pages is a few sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmrank.session import materialize

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: A segment that names one page: a number, or a name with a number of two or more digits or with a long hexadecimal part.
VARIES = r"(?i)^[^a-z]*[0-9][^a-z]*(\.[a-z]+)?$|[0-9]{2}|[0-9a-f]{12}"
#: Levels of a host's tree (the last one holds the rest of the path), the pages a branch needs
#: to stand by itself, and the weight of what is known of wider templates, in pages.
DEPTH, SUPPORT, PRIOR = 3, 20, 5.0
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path; both empty for null and for what has no ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, ADDRESS, i), F.lit(""))
    return F.translate(part(1), LETTERS, LETTERS.lower()), part(2)


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as struct(rule, verdict), or null.

    A rule is (verdict, host, path) and fits the host and its subdomains where
    the path starts with the rule's.
    """
    ordered = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    fits = [F.when(((host == h) | host.endswith(f".{h}")) & path.startswith(p), F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
            for v, h, p in ordered]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def templates(shapes: DataFrame, depth: int = DEPTH, support: int = SUPPORT, prior: float = PRIOR) -> DataFrame:
    """Share of blocked pages for the template of each path shape.

    ``shapes`` has host, s1 .. s<depth>, pages, judged and blocked.  From the root
    down, a branch keeps its name if it has ``support`` judged pages and its share
    of blocked ones is two standard errors off its parent's; the others are merged
    into ``*``.  The shares are smoothed by those of wider templates: the same
    paths on all hosts, and those by the share of all pages.
    """
    rate = lambda prefix="": F.coalesce(F.try_divide(F.col(f"{prefix}blocked").cast("double"), F.col(f"{prefix}judged")), F.lit(0.0))
    sums = [F.sum(c).alias(c) for c in ("judged", "blocked")]
    for level in range(1, depth + 1):
        node = ["host", *[f"t{i}" for i in range(1, level)]]
        branches = shapes.groupBy(*node, f"s{level}").agg(*sums)
        parents = branches.groupBy(*node).agg(F.sum("judged").alias("all_judged"), F.sum("blocked").alias("all_blocked"))
        error = F.sqrt((rate("all_") * (1 - rate("all_")) + 0.01) / F.col("judged"))
        own = (F.col("judged") >= support) & (F.abs(rate() - rate("all_")) > 2 * error)
        named = branches.join(parents, node).select(*node, f"s{level}", F.when(own, F.col(f"s{level}")).otherwise("*").alias(f"t{level}"))
        shapes = shapes.join(named, [*node, f"s{level}"])
    names, paths = [f"t{i}" for i in range(1, depth + 1)], [f"s{i}" for i in range(1, depth + 1)]
    host = shapes.groupBy("host", *names).agg(*sums)
    anywhere = shapes.groupBy(*paths).agg(F.sum("judged").alias("wide_judged"), F.sum("blocked").alias("wide_blocked"))
    total = shapes.agg(F.sum("judged").alias("all_judged"), F.sum("blocked").alias("all_blocked"))
    smooth = lambda prefix, base: (F.col(f"{prefix}blocked") + prior * base) / (F.col(f"{prefix}judged") + prior)
    return (shapes.drop("judged", "blocked").join(host, ["host", *names]).join(anywhere, paths).join(F.broadcast(total))
            .withColumn("purity", smooth("", smooth("wide_", rate("all_"))))
            .select("host", *paths, F.concat_ws("/", F.lit(""), *names).alias("template"), "purity"))


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], depth: int = DEPTH, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Judge every URL: allow or block.

    Returns the id, host, path, rule (null where none fits), verdict, and for
    URLs without a rule the template and its share of blocked pages.  Null URLs
    and those without ``://`` have an empty host and path and are judged by the
    template of empty paths.  With no rules at all, everything is allowed.
    """
    host, path = host_and_path(F.col(url_col))
    parts = F.transform(F.split("path", "/"), lambda part: F.when(part.rlike(VARIES), "*").otherwise(part))
    segment = lambda i: F.coalesce(F.get(parts, F.lit(i)), F.lit("")) if i < depth else F.array_join(F.slice(parts, depth + 1, F.greatest(F.size(parts), F.lit(1))), "/")
    judged = (pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
              .withColumn("by_rule", longest_rule(F.col("host"), F.col("path"), rules))
              .withColumns({f"s{i}": segment(i) for i in range(1, depth + 1)}))
    paths = [f"s{i}" for i in range(1, depth + 1)]
    shapes = materialize(judged.groupBy("host", *paths).agg(
        F.count("by_rule").alias("judged"), F.count_if(F.col("by_rule.verdict") == "block").alias("blocked")))
    learned = templates(shapes, depth)
    by_template = (judged.where("by_rule is null").join(learned, ["host", *paths])
                   .select(id_col, "host", "path", F.lit(None).cast("string").alias("rule"),
                           F.when(F.col("purity") > 0.5, "block").otherwise("allow").alias("verdict"), "template", "purity"))
    by_rule = judged.where("by_rule is not null").select(id_col, "host", "path", "by_rule.rule", "by_rule.verdict",
                                                         F.lit(None).cast("string").alias("template"), F.lit(None).cast("double").alias("purity"))
    return by_rule.unionByName(by_template)
