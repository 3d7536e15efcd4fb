"""Allows or blocks URLs by rules, and by a learned model where no rule fits.

The model is a logistic regression on hashed character n-grams of host and
path, trained from a small table of labelled URLs. Everything runs as DataFrame
operations inside the JVM.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashflow.llm.common import stored

GRAM_SIZES = (3, 4, 5)


@dataclass(frozen=True)
class UrlRule:
    """Applies to a host and its subdomains, for paths that start with `path`."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What stands between the first "://" and the next "/", "?" or "#", A-Z in lower case; else empty."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(rest, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to "?" or "#"; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """The longest rule that fits, as (rule, verdict), or null. The rules become one expression: keep them to some hundreds."""
    fits = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), len(r.host), r.name)):
        own = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        fits = F.when(own, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(fits)
    return fits


def url_grams(host: Column, path: Column) -> Column:
    """Character n-grams of "^host$" and of the path; those of the host are marked."""

    def grams(text: Column, size: int, mark: str) -> Column:
        every = F.transform(F.sequence(F.lit(1), F.length(text) - (size - 1)), lambda i: F.concat(F.lit(mark), F.substr(text, i, F.lit(size))))
        return F.when(F.length(text) >= size, every).otherwise(F.array().cast("array<string>"))

    edged = F.concat(F.lit("^"), host, F.lit("$"))
    return F.concat(*[grams(text, n, mark) for n in GRAM_SIZES for text, mark in ((edged, "h:"), (path, "p:"))])


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression over hashed n-grams: a URL is blocked if the sum of its n-grams' weights is above 0."""

    constant: float
    weights: tuple[float, ...]

    def verdict(self, host: Column, path: Column) -> Column:
        weights = F.expr(f"array({','.join(f'{w!r}D' for w in self.weights)})")  # a constant of the plan
        total = F.aggregate(gram_places(host, path, len(self.weights)), F.lit(self.constant), lambda sum_, place: sum_ + F.get(weights, place))
        return F.when(total > 0, "block").otherwise("allow")


def gram_places(host: Column, path: Column, buckets: int) -> Column:
    """The distinct places that the n-grams of a URL are hashed to."""
    return F.array_distinct(F.transform(url_grams(host, path), lambda gram: F.pmod(F.hash(gram), F.lit(buckets))))


def learn_urls(labelled: DataFrame, url: str = "url", verdict: str = "verdict", max_labelled: int = 20_000, buckets: int = 1 << 14) -> UrlModel | str:
    """A model that tells blocked from allowed URLs, from at most `max_labelled` rows chosen by a hash of the URL.

    If the rows hold one verdict only, that verdict is returned instead of a
    model; without any row, it is "allow".
    """
    text = F.col(f"`{url}`")
    rows = labelled.where(text.isNotNull() & F.col(f"`{verdict}`").isin("allow", "block")).select(
        text.alias("url"), F.col(f"`{verdict}`").alias("verdict"))
    chosen = rows.orderBy(F.xxhash64("url"), "url", "verdict").limit(max_labelled)
    places = gram_places(url_host(F.col("url")), url_path(F.col("url")), buckets)
    sample = stored(chosen.select(places.cast("array<string>").alias("places"), (F.col("verdict") == "block").cast("double").alias("label")), "labelled-urls")
    verdicts = [r[0] for r in sample.select("label").distinct().collect()]
    if len(verdicts) < 2:
        return "block" if verdicts == [1.0] else "allow"
    as_vector = CountVectorizerModel.from_vocabulary([str(i) for i in range(buckets)], inputCol="places", outputCol="features", binary=True)
    fitted = LogisticRegression(regParam=0.001, maxIter=30).fit(as_vector.transform(sample))
    return UrlModel(float(fitted.intercept), tuple(fitted.coefficients.toArray().tolist()))


def judge_urls(pages: DataFrame, rules: list[UrlRule], model: UrlModel | str, url: str = "url") -> DataFrame:
    """The caller's rows with `host`, `path`, `rule` and `verdict` added (columns of these names are replaced).

    A null URL, or one without "://", has an empty host and path and is judged
    by the model like any other that no rule fits. An empty table gives an empty one.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")])
    parts = pages.select(row.alias("page"), url_host(F.col(f"`{url}`")).alias("host"), url_path(F.col(f"`{url}`")).alias("path"))
    ruled = parts.withColumn("fits", fitting_rule(F.col("host"), F.col("path"), rules))
    learned = F.lit(model) if isinstance(model, str) else model.verdict(F.col("host"), F.col("path"))
    return ruled.select("page.*", "host", "path", F.col("fits.rule").alias("rule"), F.coalesce("fits.verdict", learned).alias("verdict"))
