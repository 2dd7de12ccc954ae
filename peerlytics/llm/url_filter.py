"""Allow or block URLs: by rules where one fits, else by boosted trees trained on the URLs that rules label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Verdict, host and start of the path. A rule also holds for subdomains.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
TRAINING_URLS = 20_000
SMOOTHING = 20.0
FOLDS = 5
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_KEYS = ("top_level", "domain", "section")
_NUMBERS = ("url_length", "depth", "digit_ratio", "entropy", "parameters")


def judged_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, training_urls: int = TRAINING_URLS) -> DataFrame:
    """One row per page: `page_id`, `host`, `path`, the longest `rule` that fits (or null) and the `verdict`.

    The host is what follows the first `://` up to `/`, `?`, `#` or the end, with A-Z in lower
    case; the path goes on up to `?`, `#` or the end. A URL that is null or has no `://` has neither.
    The trees learn from about `training_urls` of the pages that a rule fits, picked by hash. If
    rules label no page, or all alike, the other pages get that one verdict (allow, if none). Repeated
    rows are all returned, URLs may have any length, other columns aren't looked at, and an empty table
    gives an empty one.
    """
    parts = with_rule(with_parts(pages.select("page_id", "url")), rules)
    features = with_features(parts)
    labelled = features.where("rule IS NOT NULL")
    by_verdict = {r["ruled"]: r["count"] for r in labelled.groupBy("ruled").count().collect()}
    if len(by_verdict) < 2:
        judged = features.withColumn("learned", F.lit(next(iter(by_verdict), "allow")))
    else:
        every = max(1, -(-sum(by_verdict.values()) // training_urls))
        sample = labelled.where(F.pmod(F.xxhash64("url", F.lit("sample")), F.lit(every)) == 0)
        sample = sample.withColumn("label", (F.col("ruled") == "block").cast("double"))
        judged = _learned(sample, features)
    return judged.select("page_id", "host", "path", "rule", F.coalesce("ruled", "learned").alias("verdict"))


def with_parts(urls: DataFrame) -> DataFrame:
    at = F.instr("url", "://")
    rest = F.when(at > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER)
    return urls.select("*", host.alias("host"), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1).alias("path"))


def with_rule(parts: DataFrame, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Adds `rule` (host and path as one string) and `ruled` (its verdict), both null if no rule fits."""
    fits, verdicts = [F.lit(None).cast("string")], [F.lit(None).cast("string")]
    for verdict, host, path in sorted(rules, key=lambda r: (len(r[1] + r[2]), r), reverse=True):
        fit = ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith("path", F.lit(path))
        fits.append(F.when(fit, host + path))
        verdicts.append(F.when(fit, verdict))
    return parts.select("*", F.coalesce(*fits).alias("rule"), F.coalesce(*verdicts).alias("ruled"))


def with_features(parts: DataFrame) -> DataFrame:
    """Adds the numbers that the trees see, and the suffixes and first path section that get statistics."""
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1)).cast("double")
    share = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size
    bits = F.transform(F.array_distinct(F.split(url, "")), lambda c: F.when(c != "", -share(c) * F.log2(share(c))).otherwise(0.0))
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    return parts.select(
        "*",
        F.length(url).cast("double").alias("url_length"),
        count(F.col("path"), "/[^/]").alias("depth"),
        (count(url, "[0-9]") / size).alias("digit_ratio"),
        F.aggregate(bits, F.lit(0.0), lambda a, b: a + b).alias("entropy"),
        count(url, "[?&][^=&#]+=").alias("parameters"),
        F.substring_index("host", ".", -1).alias("top_level"),
        F.substring_index("host", ".", -2).alias("domain"),
        F.regexp_extract("path", "^/([^/]*)/?", 1).alias("section"),
    )


def _learned(sample: DataFrame, features: DataFrame) -> DataFrame:
    """`features` with `learned`, the verdict of trees trained on `sample` (bounded, so its statistics are, too).

    A URL's own label must not be among the numbers that the trees learn it from. So the sample is cut
    into folds, and each fold sees the statistics of the others, as if its URLs were new.
    """
    mean = sample.agg(F.avg("label")).first()[0]
    sample = sample.withColumn("fold", F.pmod(F.xxhash64("url", F.lit("fold")), F.lit(FOLDS)))
    blocked = lambda labels, rows: (labels + SMOOTHING * mean) / (rows + SMOOTHING)

    def assembled(rows: DataFrame, by_fold: bool) -> DataFrame:
        for k in _KEYS:
            counts = sample.groupBy(k, "fold").agg(F.sum("label").alias("labels"), F.count("label").alias("rows"))
            whole = counts.groupBy(k).agg(F.sum("labels").alias("all_labels"), F.sum("rows").alias("all_rows"))
            if by_fold:
                others = blocked(F.col("all_labels") - F.col("labels"), F.col("all_rows") - F.col("rows"))
                statistics, on = counts.join(whole, k).select(k, "fold", others.alias(f"{k}_blocked")), [k, "fold"]
            else:
                statistics, on = whole.select(k, blocked(F.col("all_labels"), F.col("all_rows")).alias(f"{k}_blocked")), [k]
            rows = rows.join(F.broadcast(statistics), on, "left").fillna({f"{k}_blocked": mean})
        return VectorAssembler(inputCols=[*_NUMBERS, *(f"{k}_blocked" for k in _KEYS)], outputCol="features").transform(rows)

    trees = GBTClassifier(maxIter=10, maxDepth=4, stepSize=0.3, seed=7).fit(assembled(sample, True).select("features", "label"))
    scored = trees.transform(assembled(features, False))
    return scored.withColumn("learned", F.when(F.col("prediction") == 1, "block").otherwise("allow"))
