"""Allow and block rules for URLs, matched through short hash prefixes.

A rule is a host and a path. It fits a URL when the URL's host is the rule's host or one of its
subdomains and the URL's path starts with the rule's path; the longest fitting rule decides.

Each distinct (host, path) pair is expanded into the expressions a rule could have: every host
suffix that starts at a label, joined with every path prefix that some rule could end at. The
expressions meet the rules in an equi-join on the first hex digits of their SHA-256, then the
full digests are compared and the longest rule is kept.

Defined results: a null URL, or one without ``://``, has an empty host and path; a URL that no
rule fits gets a null rule and the default verdict; rules with a null host, path or verdict are
ignored; of rules with the same host and path, ``block`` beats ``allow``; repeated and null-keyed
page rows are all kept; an empty page or rule table works; all columns of the pages stay, except
that columns called host, path, rule and verdict are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.llm.text import ascii_lower
from fareflow.operators.joins import broadcast_rows, checked_broadcast
from fareflow.operators.lineage import checkpoint

# After the first "://": the host up to / ? # or the end, then the path up to ? # or the end.
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
PREFIX_DIGITS = 8
# A rule row holds its text, a 64-digit digest and the prefix.
RULE_ROW_BYTES = 400
# With more rules than one broadcast may hold, hot expressions (such as "com/") are spread over
# this many copies of each rule.
SALTS = 16


def url_host(url: Column) -> Column:
    return F.coalesce(ascii_lower(F.regexp_extract(url, URL_PARTS, 1)), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def host_suffixes(host: Column, longest: int) -> Column:
    """The host and each part of it after a dot, as far as they aren't longer than any rule's host."""
    labels = F.split(host, r"\.", -1)
    starts = F.sequence(F.lit(1), F.size(labels))
    suffixes = F.transform(starts, lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    return F.filter(suffixes, lambda s: F.length(s) <= longest)


def path_prefixes(path: Column, longest: int, other_ends: list[int]) -> Column:
    """The path cut after each slash and at each other length at which some rule's path ends."""
    head = F.substring(path, 1, longest)
    cuts = F.filter(F.sequence(F.lit(0), F.length(head)), lambda n: (n > 0) & (F.substring(head, n, F.lit(1)) == "/"))
    ends = F.array(*[F.lit(n) for n in other_ends]).cast("array<int>")
    ends = F.filter(ends, lambda n: n <= F.length(head))
    return F.transform(F.array_union(cuts, ends), lambda n: F.substring(head, F.lit(1), n))


def _keyed(df: DataFrame, expression: Column) -> DataFrame:
    digest = F.sha2(expression, 256)
    return df.withColumn("_digest", digest).withColumn("_prefix", F.substring("_digest", 1, PREFIX_DIGITS))


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    url_col: str = "url",
    default: str = "allow",
    max_broadcast_rules: int = broadcast_rows(RULE_ROW_BYTES),
) -> DataFrame:
    """Add host, path, rule and verdict to every page row.

    ``rules`` has the columns host, path and verdict (``allow`` or ``block``).
    """
    rules = rules.select(ascii_lower(F.col("host")).alias("_h"), F.col("path").alias("_p"), F.col("verdict").alias("_v"))
    rules = rules.dropna().groupBy("_h", "_p").agg(F.max("_v").alias("_v"))
    # Bounded: two maxima, and at most one row for each length of a path.
    longest = rules.agg(F.max(F.length("_h")), F.max(F.length("_p"))).first()
    odd_ends = rules.where(~F.col("_p").endswith("/")).select(F.length("_p").alias("n")).distinct()
    other_ends = sorted(r["n"] for r in odd_ends.collect())
    rules = _keyed(rules.withColumn("_rule", F.concat("_h", "_p")), F.col("_rule")).drop("_h", "_p")
    rules = rules.withColumnRenamed("_digest", "_rule_digest")

    pages = pages.drop("host", "path", "rule", "verdict")
    pages = pages.withColumns({"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))})
    distinct = pages.select("host", "path").distinct()
    hosts = F.explode(host_suffixes(F.col("host"), longest[0] or 0))
    paths = F.explode(path_prefixes(F.col("path"), longest[1] or 0, other_ends))
    asked = distinct.withColumn("_suffix", hosts).withColumn("_cut", paths)
    asked = _keyed(asked, F.concat("_suffix", "_cut")).drop("_suffix", "_cut")

    keys = ["_prefix"]
    small = checked_broadcast(rules, max_broadcast_rules)
    if small is rules:
        small = rules.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        asked = asked.withColumn("_salt", F.pmod(F.xxhash64("host", "path"), F.lit(SALTS)).cast("int"))
        keys.append("_salt")
    hits = asked.join(small, keys).where(F.col("_digest") == F.col("_rule_digest"))
    # Checkpointed, so that the join may split the pages of a frequent address.
    best = checkpoint(hits.groupBy("host", "path").agg(F.max(F.struct(F.length("_rule"), "_rule", "_v")).alias("_best")))
    return (
        pages.join(best, ["host", "path"], "left")
        .withColumn("rule", F.col("_best._rule"))
        .withColumn("verdict", F.coalesce(F.col("_best._v"), F.lit(default)))
        .drop("_best")
    )
