"""URL filters: listed rules first, then rules mined from the URLs that those decide.

A listed rule names a host and a path. What it decides is the training material for the rest: FP-growth finds
combinations of URL parts that occur often, and those that nearly always come with one verdict become rules of
their own. A URL that no listed rule fits gets the verdict of the most reliable mined rule it satisfies; an
inverted index from each rule's rarest part to the rule finds them without testing every rule.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agrolens.llm.staging import staged

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ALLOW, BLOCK = "allow", "block"
#: Share of the judged URLs that the parts of a mined rule must stand in.
MIN_SUPPORT = 0.005


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, where the path starts with the rule's path."""

    verdict: str
    host: str
    path: str


#: The rules of this crawl: which parts of which domains to take.
CRAWL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def _host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case, and path; both are empty without ``://`` or for null."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def _listed(rules: tuple[Rule, ...], value: str) -> Column:
    """The named value of the longest rule that fits, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r.host + r.path)):
        fits = F.endswith(F.concat(F.lit("."), "host"), F.lit(f".{rule.host}")) & F.startswith("path", F.lit(rule.path))
        found = F.when(fits, rule.verdict if value == "verdict" else rule.host + rule.path).otherwise(found)
    return found


def _parts() -> Column:
    """The URL's parts without repeats: host labels, path segments, names of query fields; digits count as 0."""
    named = lambda kind, column, by: F.transform(F.filter(F.split(column, by), lambda x: x != ""), lambda x: F.concat(F.lit(kind), F.regexp_replace(x, "[0-9]+", "0")))
    query = F.regexp_replace(F.regexp_extract("url", r"\?([^#]*)", 1), "=[^&]*", "")
    return F.array_distinct(F.concat(named("host ", "host", r"\."), named("path ", "path", "/"), named("field ", query, "&")))


def joint_parts(judged: DataFrame, min_support: float) -> DataFrame:
    """(part, joint): for each frequent part of the URLs, the first of all parts that stand in exactly the same URLs.

    A folder shared by many URLs brings all its parts along every time. Mined one by one, n such parts would give 2**n
    combinations that say the same.
    """
    each = judged.select(F.xxhash64("parts").alias("url"), F.explode("parts").alias("part"))
    # Parts of the same URLs agree in how many these are and in the sum of their hashes.
    sets = each.groupBy("part").agg(F.count("*").alias("n"), F.sum(F.col("url").cast("decimal(38,0)")).alias("urls"))
    frequent = sets.where(F.col("n") >= min_support * judged.agg(F.count("*")).scalar())
    return frequent.select("part", F.min("part").over(Window.partitionBy("n", "urls")).alias("joint"))


def with_joint_parts(urls: DataFrame, joint: DataFrame) -> DataFrame:
    """``urls`` (url, parts, ...) with each part replaced by the one that stands for it."""
    named = urls.select("url", F.explode("parts").alias("part")).join(F.broadcast(joint), "part", "left")
    parts = named.groupBy("url").agg(F.collect_set(F.coalesce("joint", "part")).alias("parts"))
    return urls.drop("parts").join(parts, "url", "left").withColumn("parts", F.coalesce("parts", F.array().cast("array<string>")))


def mine_rules(judged: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = 0.9, max_parts: int = 3) -> DataFrame:
    """(part, parts, verdict, confidence, support) from the columns ``parts`` and ``verdict`` of judged URLs.

    ``part`` is the rule's rarest part. The number of rules is bounded by the support, whatever the input's size.
    """
    baskets = judged.select(F.array_append("parts", F.concat(F.lit("verdict "), "verdict")).alias("items"))
    if baskets.isEmpty():
        return judged.sparkSession.createDataFrame([], "part string, parts array<string>, verdict string, confidence double, support double")
    model = FPGrowth(minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.where(F.startswith(F.col("consequent")[0], F.lit("verdict ")) & (F.size("antecedent") <= max_parts))
    common = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("part"), "freq")
    indexed = rules.withColumn("part", F.explode("antecedent")).join(common, "part")
    rarest = indexed.groupBy("antecedent", "consequent", "confidence", "support").agg(F.min_by("part", F.struct("freq", "part")).alias("part"))
    return rarest.select("part", F.col("antecedent").alias("parts"), F.substring(F.col("consequent")[0], 9, 9).alias("verdict"), "confidence", "support")


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = CRAWL_RULES, key: str = "page_id", url: str = "url", **mining) -> DataFrame:
    """(key, host, path, rule, verdict) of each row.

    ``rule`` is the listed rule that decided, else null. Among mined rules the most reliable decides, then the
    best supported, then ``block``. Parts that stand in the same judged URLs count as one, so that a URL with any of them
    satisfies a rule that was mined from all. URLs that satisfy none are allowed, and so are null and malformed ones. Each
    different URL is judged once; repeated rows get the same verdict.
    """
    rows = pages.select(F.col(key).alias("key"), F.col(url).cast("string").alias("url"))
    host, path = _host_and_path(F.col("url"))
    urls = rows.where("url is not null").select("url").distinct().withColumns({"host": host, "path": path})
    urls = urls.withColumn("verdict", _listed(rules, "verdict")).withColumn("parts", _parts())
    urls = staged(urls.select("url", "verdict", "parts"))
    joint = staged(joint_parts(urls.where("verdict is not null"), mining.get("min_support", MIN_SUPPORT)))
    urls = staged(with_joint_parts(urls, joint))
    mined = mine_rules(urls.where("verdict is not null"), **mining)
    open_urls = urls.where("verdict is null").select("url", "parts", F.explode("parts").alias("part"))
    fitting = open_urls.join(mined.withColumnRenamed("parts", "needed"), "part").where(F.size(F.array_except("needed", "parts")) == 0)
    best = fitting.groupBy("url").agg(F.max_by("verdict", F.struct("confidence", "support", "verdict")).alias("mined"))
    joined = rows.join(best, "url", "left").withColumns({"host": host, "path": path})
    verdict = F.coalesce(_listed(rules, "verdict"), "mined", F.lit(ALLOW))
    return joined.select(F.col("key").alias(key), "host", "path", _listed(rules, "rule").alias("rule"), verdict.alias("verdict"))


def url_filter(spark, folder: str) -> DataFrame:
    """Which crawled pages to take, by their URLs."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))
