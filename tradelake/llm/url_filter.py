"""Allow or block web pages by their addresses.

Hand-written rules for hosts and paths decide the addresses they fit. They also
label these addresses, and FP-growth mines which combinations of address parts
go with each label. Of parts that nearly always come together only one is mined.
For the other addresses the most confident mined combination decides.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.llm.store import written

#: Least hashes that two parts of addresses must share to count as companions.
SAMPLES = 4


@dataclass(frozen=True)
class Rule:
    """Fits ``host`` and its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


def host_of(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null."""
    best = F.lit(None).cast("struct<rule: string, verdict: string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        best = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(best)
    return best


def tokens(url: Column, host: Column, path: Column) -> Column:
    """Parts of an address that rules can combine: its last two host labels, all
    labels before them and their words, every folder of the path that is not a
    number, the file ending and whether there is a query."""
    labels = F.split(host, r"\.")
    own = F.slice(labels, F.lit(1), F.greatest(F.size(labels) - 2, F.lit(0)))
    words = F.flatten(F.transform(F.filter(own, lambda v: v.contains("-")), lambda v: F.split(v, "-")))
    folders = F.filter(F.split(path, "/"), lambda v: ~v.rlike(r"^[0-9]*(\.[A-Za-z0-9]*)?$"))
    named = lambda kind, value: F.when(value != "", F.concat(F.lit(kind + ":"), value))
    each = lambda kind, values: F.transform(values, lambda v: named(kind, v))
    parts = F.array(named("end", F.element_at(labels, -1)), named("site", F.substring_index(host, ".", -2)),
                    named("file", F.regexp_extract(path, r"\.([A-Za-z0-9]{1,5})$", 1)),
                    F.when(url.contains("?"), F.lit("query")))
    return F.array_sort(F.array_distinct(F.array_compact(F.concat(parts, each("host", own), each("word", words), each("folder", folders)))))


def without_companions(labelled: DataFrame) -> DataFrame:
    """``labelled`` without the parts that nearly always come with a more frequent one.

    The folders of a deep path are such parts. All their combinations would be mined,
    and would say the same. Two parts are companions if their addresses agree in
    ``SAMPLES`` least hashes, which is likely only if they have nearly all in common.
    """
    sets = written(labelled.groupBy("tokens", "verdict").agg(F.count("*").alias("n")), "labelled")
    hashes = [F.min(F.xxhash64("tokens", F.lit(k))).alias(f"h{k}") for k in range(SAMPLES)]
    parts = sets.select("tokens", "n", F.explode("tokens").alias("part")).groupBy("part").agg(F.sum("n").alias("n"), *hashes)
    kept = parts.groupBy(*(f"h{k}" for k in range(SAMPLES))).agg(F.max(F.struct("n", "part"))["part"].alias("part"), F.lit(1).alias("kept"))
    left = (sets.select("*", F.explode_outer("tokens").alias("part")).join(kept.select("part", "kept"), "part", "left")
            .groupBy("tokens", "verdict", "n").agg(F.collect_list(F.when(F.col("kept") == 1, F.col("part"))).alias("kept")))
    return left.select(F.col("kept").alias("tokens"), "verdict", F.explode(F.array_repeat(F.lit(0), F.col("n").cast("int")))).drop("col")


def mined_rules(labelled: DataFrame, support: float, confidence: float) -> DataFrame:
    """(antecedent, verdict, confidence, support) from rows of ``tokens`` and
    ``verdict``. A rule is dropped if one with fewer parts is as confident."""
    verdict = lambda v: v.startswith("verdict=")
    rows = labelled.select(F.concat("tokens", F.array(F.concat(F.lit("verdict="), "verdict"))).alias("items"))
    found = FPGrowth(itemsCol="items", minSupport=support).fit(rows).freqItemsets
    # Only rules for a verdict are formed: each set with one, next to the same set without it.
    alone = found.where(~F.exists("items", verdict)).select(F.array_sort("items").alias("antecedent"), F.col("freq").alias("all"))
    rules = (found.where(F.exists("items", verdict) & (F.size("items") > 1))
             .select(F.array_sort(F.filter("items", lambda v: ~verdict(v))).alias("antecedent"),
                     F.substring_index(F.filter("items", verdict)[0], "=", -1).alias("verdict"), "freq")
             .join(alone, "antecedent").withColumn("confidence", F.col("freq") / F.col("all")).where(F.col("confidence") >= confidence)
             .select("antecedent", "verdict", "confidence", (F.col("freq") / F.lit(max(rows.count(), 1))).alias("support")))
    rules = written(rules, "url-rules")
    part = F.posexplode("antecedent").alias("i", "left_out")
    shorter = (rules.select("*", part)
               .select("antecedent", "confidence", F.array_remove("antecedent", F.col("left_out")).alias("shorter"))
               .join(rules.select(F.col("antecedent").alias("shorter"), F.col("confidence").alias("known")), "shorter")
               .where("known >= confidence").select("antecedent").distinct())
    return rules.join(shorter, "antecedent", "left_anti")


def judged_by(rules: DataFrame, addresses: DataFrame) -> DataFrame:
    """(tokens, mined) for the distinct token sets that a rule fits. Rules are
    indexed by one of their parts, so a set only meets rules that share it."""
    index = rules.select(F.col("antecedent")[0].alias("part"), "antecedent", "verdict", "confidence", "support")
    sets = addresses.select("tokens").distinct()
    return (sets.select("tokens", F.explode("tokens").alias("part")).join(index, "part")
            .where(F.size(F.array_except("antecedent", "tokens")) == 0)
            .groupBy("tokens").agg(F.max(F.struct("confidence", "support", F.size("antecedent").alias("parts"), "verdict")).alias("best"))
            .select("tokens", F.col("best.verdict").alias("mined")))


def filtered(pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url", default: str = "allow",
             support: float = 0.002, confidence: float = 0.8) -> DataFrame:
    """(id, host, path, rule, verdict) for every row of ``pages``.

    The longest fitting rule decides; else the mined rules do, and ``default``
    where none fits. ``rule`` is null unless a hand-written rule decided. A null
    address and one without ``://`` have an empty host and path. Repeated rows
    each give a row; other columns are ignored.
    """
    url = F.col("url")
    rows = (pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"))
            .withColumn("host", host_of(url)).withColumn("path", path_of(url))
            .withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
            .withColumn("tokens", tokens(F.coalesce(url, F.lit("")), F.col("host"), F.col("path"))))
    labelled = rows.where("fit is not null").select("tokens", "fit.verdict")
    mined = judged_by(mined_rules(without_companions(labelled), support, confidence), rows.where("fit is null"))
    return (rows.join(mined, "tokens", "left")
            .select(F.col("id").alias(id_col), "host", "path", F.col("fit.rule").alias("rule"),
                    F.coalesce("fit.verdict", "mined", F.lit(default)).alias("verdict")))
