"""Allows or blocks URLs: by rules for hosts and paths, and by boosted trees where no rule fits.

The trees learn from the URLs that a rule judges.  They see only the URL's
text: lengths, depth, share of digits, entropy, parameters, and how often other
URLs with the same host ending were blocked.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.batches import broadcast_if_small

FEATURES = ("url_length", "host_length", "depth", "digit_ratio", "entropy", "parameters", "hyphens", "labels", "suffix_blocked", "suffix_known")
_PARTS = 5  # judged URLs are dealt out to so many parts, each described by the others


def split_url(urls: DataFrame, url_col: str = "url") -> DataFrame:
    """Adds host and path; both are empty for a null URL or one without ``://``."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substring(`{url_col}`, instr(`{url_col}`, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return urls.withColumn("host", F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).withColumn("path", path)


def apply_rules(urls: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Adds rule, the longest of ``rules`` that fits host and path, and its verdict; null where none fits.

    A rule is ``host/path`` and fits its host and all subdomains, where the path begins with the rule's.
    """
    rule = F.lit(None).cast("string")
    for text in sorted(rules, key=lambda r: (len(r), r)):
        host, _, path = text.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(f"/{path}")
        rule = F.when(fits, F.lit(text)).otherwise(rule)
    verdict = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    return urls.withColumn("rule", rule).withColumn("verdict", verdict[F.col("rule")])


def lexical_features(urls: DataFrame, url_col: str = "url") -> DataFrame:
    """Adds the features that come from a URL's own text, and suffix, the last two labels of its host."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))

    def share(letter: Column) -> Column:
        return (F.length(url) - F.length(F.replace(url, letter, F.lit("")))) / size

    letters = F.array_distinct(F.filter(F.split(url, ""), lambda c: c != ""))
    return urls.select(
        "*",
        F.length(url).cast("double").alias("url_length"),
        F.length("host").cast("double").alias("host_length"),
        F.regexp_count("path", F.lit("/[^/]")).cast("double").alias("depth"),
        (F.regexp_count(url, F.lit("[0-9]")) / size).alias("digit_ratio"),
        F.aggregate(letters, F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c))).alias("entropy"),
        F.regexp_count(url, F.lit("[?&][^=&#]+=")).cast("double").alias("parameters"),
        F.regexp_count(url, F.lit("-")).cast("double").alias("hyphens"),
        F.size(F.split("host", r"\.")).cast("double").alias("labels"),
        F.regexp_extract("host", r"[^.]*\.?[^.]*$", 0).alias("suffix"),
    )


def judge_urls(
    urls: DataFrame, rules: dict[str, str], url_col: str = "url", id_col: str = "page_id", max_labelled: int = 20_000, trees: int = 10
) -> DataFrame:
    """``id_col``, host, path, rule, verdict (allow or block) and blocked, the model's score where no rule fits.

    The trees are fitted on at most ``max_labelled`` judged URLs, picked by a
    hash; the statistics of host endings count all of them.  Where the rules
    judged no URL, or all of them alike, that verdict (allow if none) holds for the rest.
    Repeated rows are judged alike and all returned.
    """
    judged = apply_rules(split_url(urls.select(F.col(id_col), F.col(url_col).alias("url"))), rules)
    rows = lexical_features(judged).checkpoint()
    known = rows.where("verdict IS NOT NULL")
    blocked = (F.col("verdict") == "block").cast("double")
    seen = {r["verdict"] for r in known.select("verdict").distinct().collect()}
    columns = [id_col, "host", "path", "rule"]
    if len(seen) < 2:
        rest = next(iter(seen), "allow")
        return rows.select(*columns, F.coalesce("verdict", F.lit(rest)).alias("verdict"), F.lit(None).cast("double").alias("blocked"))
    mean = known.agg(F.avg(blocked)).first()[0]
    # A judged URL is described by the others' verdicts, or the trees would read its own off the ending.
    part = F.pmod(F.xxhash64("url"), F.lit(_PARTS)).cast("int")

    def by_part(value: Column) -> Column:
        return F.array(*[F.sum(F.when(part == i, value).otherwise(0.0)) for i in range(_PARTS)])

    endings = known.groupBy("suffix").agg(by_part(blocked).alias("_blocked"), by_part(F.lit(1.0)).alias("_known")).checkpoint()
    full = rows.join(broadcast_if_small(endings), "suffix", "left")

    def of_others(counts: str) -> Column:
        own = F.when(F.col("verdict").isNotNull(), F.get(counts, part)).otherwise(0.0)
        return F.coalesce(F.aggregate(counts, F.lit(0.0), lambda total, n: total + n) - own, F.lit(0.0))

    full = full.withColumn("suffix_known", F.log1p(of_others("_known")))
    full = full.withColumn("suffix_blocked", (of_others("_blocked") + 5 * mean) / (of_others("_known") + 5))
    full = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(full)
    sample = full.where("verdict IS NOT NULL").withColumn("label", blocked)
    sample = sample.orderBy(F.xxhash64("url", id_col)).limit(max_labelled).select("features", "label").checkpoint()
    model = GBTClassifier(maxIter=trees, maxDepth=3, maxBins=32, seed=1).fit(sample)
    scored = model.transform(full).withColumn("blocked", vector_to_array("probability")[1])
    by_model = F.when(F.col("blocked") >= 0.5, "block").otherwise("allow")
    return scored.select(*columns, F.coalesce("verdict", by_model).alias("verdict"), F.when(F.col("rule").isNull(), F.col("blocked")).alias("blocked"))
