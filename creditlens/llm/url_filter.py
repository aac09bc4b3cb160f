"""Allow and block rules for URLs, matched by hashed host and path expressions.

Every URL is expanded into its host suffixes combined with its path prefixes.
A short hash prefix of each expression is joined with those of the rules; the
full digest then confirms the match, and the longest rule decides. Nothing but
DataFrame functions runs, so a rule list may be as large as any other table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.llm.names import unused_name

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Hex digits of a digest that rules and URLs are joined on.
PREFIX_DIGITS = 8


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for null or without ``://``.

    The host runs from the first ``://`` to the next ``/``, ``?``, ``#`` or the
    end, the path from there to ``?``, ``#`` or the end.
    """
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*+", 0)
    return F.translate(host, UPPER, LOWER), F.regexp_extract(rest, "^[^/?#]*+([^?#]*+)", 1)


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path).cast("binary"), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    ``pages`` needs ``url``; its columns of the four names above are replaced,
    all others stay. ``rules`` has ``host``, ``path`` and ``verdict``. A rule
    fits its host and all subdomains, for paths that start with the rule's path
    (any characters, not only whole segments). Of several fitting rules the
    longest wins, counted over host and path together; then the longer host,
    then the first in code-point order of verdict. ``rule`` is host and path of
    that rule, or null when none fits, which gives the ``default`` verdict.

    Every page keeps its row, repeated ones too. A null URL or one without
    ``://`` has an empty host and path and fits no rule. Rules with a null or
    empty host fit nothing; a null path counts as empty. Either table may be
    empty.
    """
    host, path = split_url(F.col("url"))
    pages = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    rules = (rules.where("host <> ''").select(F.translate("host", UPPER, LOWER).alias("rule_host"),
                                              F.coalesce("path", F.lit("")).alias("rule_path"), F.col("verdict").alias("rule_verdict"))
             .withColumn("digest", _digest(F.col("rule_host"), F.col("rule_path"))))

    # A few path lengths are all that rules can ask for; URLs bound how many there are.
    lengths = rules.agg(F.array_sort(F.collect_set(F.length("rule_path"))).alias("lengths"))
    sites = pages.where("host <> ''").select("host", "path").distinct().crossJoin(F.broadcast(lengths))
    labels = F.split("host", "[.]", -1)
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.transform(F.filter("lengths", lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
    asked = (sites.select("host", "path", F.explode(suffixes).alias("suffix"), prefixes.alias("prefixes"))
             .select("host", "path", "suffix", F.explode("prefixes").alias("prefix"))
             .withColumn("asked", _digest(F.col("suffix"), F.col("prefix"))))
    fits = (asked.withColumn("short", F.substring("asked", 1, PREFIX_DIGITS))
            .join(rules.withColumn("short", F.substring("digest", 1, PREFIX_DIGITS)), "short").where("asked = digest"))
    found = unused_name("best", pages.columns)
    order = F.struct(F.length("rule_host") + F.length("rule_path"), F.length("rule_host"))
    best = (fits.groupBy("host", "path", F.concat("rule_host", "rule_path").alias("rule"), order.alias("length")).agg(F.min("rule_verdict").alias("verdict"))
            .groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), F.col("length")).alias(found)))
    return (pages.join(best, ["host", "path"], "left")
            .select(*[c for c in pages.columns], F.col(found)["rule"].alias("rule"), F.coalesce(F.col(found)["verdict"], F.lit(default)).alias("verdict")))
