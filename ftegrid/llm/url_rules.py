"""URL filtering by fixed rules and by association rules mined from them.

URLs that a fixed rule judges serve as labelled examples.  FP-growth finds
the combinations of URL tokens that go with a verdict; combinations with
enough support and confidence become rules for all other URLs.  Rules are
found through an inverted index on their rarest token.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ftegrid.session import stored


@dataclass(frozen=True)
class FixedRule:
    """Judges the URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


FIXED_RULES = (
    FixedRule("allow", "org", "/"),
    FixedRule("block", "example.org", "/es/"),
    FixedRule("block", "example.org", "/en/1"),
    FixedRule("allow", "com", "/fr/"),
    FixedRule("block", "com", "/de/"),
)
LEAST_SUPPORT = 0.01
LEAST_CONFIDENCE = 0.9
DEFAULT = "allow"


def _after_scheme(url: Column) -> Column:
    start = F.instr(url, "://")
    return F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to the path, query or fragment, A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(_after_scheme(F.coalesce(url, F.lit(""))), "^[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to the query or fragment."""
    return F.regexp_extract(_after_scheme(F.coalesce(url, F.lit(""))), "^[^/?#]*([^?#]*)", 1)


def fixed_rule(host: Column, path: Column, rules: tuple[FixedRule, ...] = FIXED_RULES) -> Column:
    """Name and verdict of the longest fixed rule that fits, as a struct; NULL when none does."""
    longest_last = sorted(rules, key=lambda r: (len(r.name), r.name))

    def choose(rest: Column, rule: FixedRule) -> Column:
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        return F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(rest)

    return reduce(choose, longest_last, F.lit(None).cast("struct<rule: string, verdict: string>"))


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """Sorted distinct tokens: host labels, path parts and query names, with digits written as 9."""
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"\?([^#]*)", 1)

    def marked(mark: str, parts: Column) -> Column:
        return F.transform(F.filter(parts, lambda x: x != ""), lambda x: F.concat(F.lit(mark), F.regexp_replace(x, "[0-9]+", "9")))

    names = F.transform(F.split(query, "&"), lambda x: F.substring_index(x, "=", 1))
    return F.array_sort(F.array_distinct(F.concat(marked("host:", F.split(host, r"\.")), marked("path:", F.split(path, "/")), marked("query:", names))))


def judge_urls(pages: DataFrame, url: str = "url", rules: tuple[FixedRule, ...] = FIXED_RULES) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``confidence``.

    A fixed rule decides where one fits.  Otherwise the mined rule with the
    highest confidence does (then support, then fewest tokens), and without
    one the verdict is ``allow`` with NULL confidence.  NULL and malformed
    URLs have no tokens and fall to that default.  Columns of ``pages`` with
    an output's name are replaced.
    """
    kept = [F.col(c) for c in pages.columns if c not in ("host", "path", "rule", "verdict", "confidence")]
    parts = pages.select(*kept, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    fixed = fixed_rule(F.col("host"), F.col("path"), rules)
    judged = parts.withColumns({"_fixed": fixed, "_tokens": url_tokens(F.col(url), F.col("host"), F.col("path"))})
    patterns = stored(judged.groupBy("_tokens", F.col("_fixed.verdict").alias("verdict")).count(), "url-patterns")
    mined = mined_rules(judged.where("_fixed is not null").select("_tokens", "_fixed.verdict"))
    found = match_rules(patterns.where("verdict is null and size(_tokens) > 0").select("_tokens"), mined)
    # Pages that a fixed rule judges, often most of them, take no part in the join.
    settled = judged.where("_fixed is not null")
    joined = judged.where("_fixed is null").join(found, "_tokens", "left").unionByName(settled, allowMissingColumns=True)
    return joined.select(
        *kept, "host", "path", F.col("_fixed.rule").alias("rule"),
        F.coalesce("_fixed.verdict", "_mined.verdict", F.lit(DEFAULT)).alias("verdict"),
        F.when(F.col("_fixed").isNotNull(), 1.0).otherwise(F.col("_mined.confidence")).alias("confidence"),
    )


def mined_rules(examples: DataFrame) -> DataFrame:
    """Rules from labelled token sets: ``tokens``, ``verdict``, ``confidence``, ``support`` and the index token ``rarest``.

    A rule is dropped when a part of its tokens gives the same verdict at
    least as surely.
    """
    items = examples.select(F.array_append("_tokens", F.concat(F.lit("="), "verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=LEAST_SUPPORT, minConfidence=LEAST_CONFIDENCE).fit(items)
    rules = model.associationRules.where(F.col("consequent")[0].startswith("="))
    rules = rules.where(~F.exists("antecedent", lambda t: t.startswith("="))).select(
        F.array_sort("antecedent").alias("tokens"), F.substring(F.col("consequent")[0], 2, 99).alias("verdict"), "confidence", "support"
    )
    rules = stored(rules, "rules")
    single = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    rarest = rules.select("tokens", "verdict", F.explode("tokens").alias("token")).join(single, "token")
    rarest = rarest.groupBy("tokens", "verdict").agg(F.min_by("token", F.struct("freq", "token")).alias("rarest"))
    wide = rules.select("tokens", "verdict", "confidence", F.explode("tokens").alias("token")).alias("wide")
    narrow = rules.join(rarest, ["tokens", "verdict"]).alias("narrow")
    inside = F.size(F.array_except("narrow.tokens", "wide.tokens")) == 0
    covered = wide.join(narrow, F.col("wide.token") == F.col("narrow.rarest")).where(
        inside & (F.size("narrow.tokens") < F.size("wide.tokens")) & (F.col("wide.verdict") == F.col("narrow.verdict"))
        & (F.col("narrow.confidence") >= F.col("wide.confidence"))
    ).select("wide.tokens", "wide.verdict").distinct()
    return rules.join(covered, ["tokens", "verdict"], "left_anti").join(rarest, ["tokens", "verdict"])


def match_rules(patterns: DataFrame, rules: DataFrame) -> DataFrame:
    """The best rule of each distinct token set that one fits: ``_tokens`` and the struct ``_mined``."""
    index = rules.withColumnRenamed("rarest", "_token")
    fits = patterns.distinct().withColumn("_token", F.explode("_tokens")).join(index, "_token")
    fits = fits.where(F.size(F.array_except("tokens", "_tokens")) == 0)
    best = F.struct("confidence", "support", (-F.size("tokens")).alias("brevity"), "verdict", "tokens")
    return fits.groupBy("_tokens").agg(F.max(best).alias("_mined"))
