"""URL filters: curated rules, and reputations of hosts for what no rule covers.

A host's share of blocked pages is shrunk towards that of its registered
domain, the domain's towards that of its suffix, and the suffix's towards that
of all pages, each by a beta-binomial prior. How strongly is estimated from how
much the shares on a level differ. A url is blocked when even the lower
bound of its host's posterior is above a limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from royalty_mart.llm.text import table
from royalty_mart.sources.store import materialize

#: (host, path, verdict): holds for the host with all subdomains and for paths that start so.
Rule = tuple[str, str, str]

RULES: list[Rule] = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

#: Bounds of a prior's weight in pages. Levels whose shares hardly differ would
#: else get an endless weight, and levels of pure shares none.
WEIGHTS = (1.0, 1000.0)


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(_after_scheme(url), r"\A([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"\A[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """(rule, verdict) of the longest rule that fits, else null."""
    ordered = sorted(rules, key=lambda r: (-len(r[0] + r[1]), r))
    fits = [F.when(((host == h) | host.endswith(f".{h}")) & path.startswith(p),
                   F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict"))) for h, p, v in ordered]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def _prior_weight(between: float | None, chance: float | None, total: float | None) -> float:
    """Pages that a prior counts for, by moments: between = chance + (total - chance) / (weight + 1)."""
    least, most = WEIGHTS
    if not between or between <= chance:
        return most
    return min(most, max(least, (total - chance) / (between - chance) - 1))


def _shrunk(level: DataFrame, parent: DataFrame, key: str, up: str) -> DataFrame:
    """``level`` (key, up, pages, bad) with its posterior's ``mean`` and ``weight``."""
    known = level.join(parent.select(up, F.col("mean").alias("prior")), up, "left")
    chance = F.col("prior") * (1 - F.col("prior"))
    weight = _prior_weight(*known.where("pages > 0").agg(
        F.sum(F.col("pages") * F.pow(F.col("bad") / F.col("pages") - F.col("prior"), 2)),
        F.sum(chance), F.sum(F.col("pages") * chance)).first())
    return known.select(key, ((F.col("prior") * weight + F.col("bad")) / (weight + F.col("pages"))).alias("mean"),
                        (weight + F.col("pages")).alias("weight"))


def host_reputations(pages: DataFrame) -> DataFrame:
    """(host, mean, weight, lower, upper): the blocked share of every host in ``pages``.

    ``pages`` has ``host`` and ``blocked``, null where the outcome is unknown.
    ``lower`` and ``upper`` lie two standard deviations of the posterior away.
    """
    labels = F.split("host", r"\.")
    hosts = materialize(
        pages.groupBy("host").agg(F.count("blocked").alias("pages"),
                                   F.count_if("blocked").alias("bad"))
        .withColumn("suffix", F.element_at(labels, -1))
        .withColumn("domain", F.array_join(F.slice(labels, -F.least(F.size(labels), F.lit(2)), 2), ".")))
    count = [F.sum("pages").alias("pages"), F.sum("bad").alias("bad")]
    domains = hosts.groupBy("domain", "suffix").agg(*count)
    suffixes = hosts.groupBy("suffix").agg(*count).withColumn("root", F.lit(""))
    root = (suffixes.groupBy("root").agg(*count)
            .select("root", ((F.col("bad") + 0.5) / (F.col("pages") + 1)).alias("mean")))
    found = _shrunk(suffixes, root, "suffix", "root")
    found = _shrunk(domains, found, "domain", "suffix")
    found = _shrunk(hosts, found, "host", "domain")
    width = 2 * F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))
    return found.withColumn("lower", F.greatest(F.lit(0.0), F.col("mean") - width)).withColumn(
        "upper", F.least(F.lit(1.0), F.col("mean") + width))


def judge_urls(pages: DataFrame, rules: list[Rule], limit: float = 0.5) -> DataFrame:
    """(page_id, host, path, rule, verdict, ...) for every row of ``pages`` (page_id, url).

    The longest fitting rule decides. Its verdicts are also the known outcomes
    from which hosts get their reputation, and that decides where no rule fits.
    A null url, or one without ``://``, has an empty host and path.
    """
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = judged.withColumn("fit", longest_rule(F.col("host"), F.col("path"), rules))
    hosts = host_reputations(judged.select("host", (F.col("fit.verdict") == "block").alias("blocked")))
    return judged.join(hosts, "host", "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(F.col("lower") > limit, "block").otherwise("allow")).alias("verdict"),
        F.col("mean").alias("blocked_share"), F.col("lower").alias("blocked_share_lower"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block for every page's url."""
    return judge_urls(table(spark, root, "pages"), RULES)
