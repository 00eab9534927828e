"""Judge page addresses by rules and by the reputation of their hosts.

Rules name a host, with all its subdomains, and a path prefix; the longest that
fits decides.  Verdicts on whole hosts are also the labelled outcomes from which every
other page is judged (a rule for one path says nothing about a host's other pages): the share of bad pages of a host is shrunk through beta-binomial
priors, host to registered domain to suffix to all pages, with the strength of each
prior estimated from the spread between the groups.  A page is blocked when even the
lower bound of its host's share is above one half.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.llm.tables import read, written

#: Host and path prefix of each rule with its verdict.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Standard deviations between the expected share and its lower bound.
BOUND = 1.28
#: Labels that belong to the suffix when they stand before a country's, as in ``co.uk``.
SECOND_LEVEL = ("ac", "co", "com", "edu", "gov", "ne", "net", "or", "org")
_LEVELS = ("suffix", "domain", "host")


def parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), upper, lower), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, _, prefix = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{prefix}")
        out = F.when(fits, F.lit(rule)).otherwise(out)
    return out


def _strength(groups: DataFrame) -> float:
    """Rows that the prior counts for, by the moments of the groups' shares (``n`` rows, ``bad`` of them bad)."""
    whole = groups.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"), F.count("*").alias("g"), F.sum(F.col("n") * F.col("n")).alias("nn"), F.sum(F.col("bad") * F.col("bad") / F.col("n")).alias("pp")).first()
    if not whole["n"]:
        return 1.0
    n, p, g = float(whole["n"]), whole["bad"] / whole["n"], whole["g"]
    noise, spread = p * (1 - p), whole["pp"] - n * p * p
    if not noise or g < 2:
        return 1.0
    alike = (spread - (g - 1) * noise) / max(1e-9, (n - whole["nn"] / n - (g - 1)) * noise)
    return min(1000.0, max(1.0, 1 / max(alike, 1e-3) - 1))


def host_reputation(outcomes: DataFrame, second_level: tuple[str, ...] = SECOND_LEVEL) -> DataFrame:
    """Expected share of bad pages of each host, with its lower bound.

    ``outcomes`` has ``host``, ``n`` and ``bad`` (both may be 0).  Returns ``host``,
    ``share`` and ``bound``.  Without any outcome the share is one half.  Where a suffix
    has none, the mean over the other suffixes counts, with a good and a bad one added:
    a single suffix known to be bad does not condemn the rest.
    """
    labels = F.split("host", r"\.")
    short = (F.length(F.try_element_at(labels, F.lit(-1))) == 2) & F.try_element_at(labels, F.lit(-2)).isin(*second_level)
    own = F.when(short, 2).otherwise(1)
    size = F.size(labels)
    last = lambda k: F.array_join(F.slice(labels, F.greatest(F.lit(1), size - k + 1), k), ".")
    hosts = written(outcomes.withColumns({"suffix": last(own), "domain": last(own + 1)}), "hosts")
    suffixes = hosts.groupBy("suffix").agg((F.sum("bad") / F.nullif(F.sum("n"), F.lit(0))).alias("share"))
    whole = suffixes.agg(F.sum("share"), F.count("share")).first()
    prior = hosts.withColumn("share", F.lit(((whole[0] or 0.0) + 1) / (whole[1] + 2)))
    for level in _LEVELS:
        groups = hosts.groupBy(level).agg(F.sum("n").alias("level_n"), F.sum("bad").alias("level_bad"))
        seen = groups.filter("level_n > 0").select(F.col("level_n").alias("n"), F.col("level_bad").alias("bad"))
        k = _strength(seen)
        prior = prior.join(groups, level)
        prior = prior.withColumns({"weight": F.col("level_n") + k, "share": (F.col("level_bad") + k * F.col("share")) / (F.col("level_n") + k)}).drop("level_n", "level_bad")
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("weight") + 1))
    return prior.select("host", "share", (F.col("share") - BOUND * deviation).alias("bound"))


def judged(pages: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``share`` and ``bound`` of every row of ``pages``.

    A null address, or one without ``://``, has an empty host and path and is judged
    by the share of all pages.  Other columns are ignored.
    """
    rules = RULES if rules is None else rules
    host, path = parts(F.col("url"))
    named = pages.select("page_id", host.alias("host"), path.alias("path"))
    named = named.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    blocked = F.col("rule").isin([r for r, verdict in rules.items() if verdict == "block"])
    outcome = F.col("rule").isin([r for r in rules if r.endswith("/") and r.count("/") == 1])
    outcomes = named.groupBy("host").agg(F.count_if(outcome).alias("n"), F.count_if(outcome & blocked).alias("bad"))
    known = named.join(host_reputation(outcomes), "host")
    by_rule = F.when(blocked, "block").when(F.col("rule").isNotNull(), "allow")
    verdict = F.coalesce(by_rule, F.when(F.col("bound") > 0.5, "block").otherwise("allow"))
    return known.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "share", "bound")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the address of every page."""
    return judged(read(spark, data_dir, "pages"))
