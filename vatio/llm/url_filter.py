"""Allow and block lists for URLs.

A rule names a host and the beginning of a path. It fits the host itself and every
subdomain, for all URLs whose path begins that way; of the rules that fit, the longest
decides. Each URL is expanded into the host suffixes and path beginnings that a rule could
name. They meet the rules in an equi-join on a short hash prefix; the full digest then
confirms the match. Only built-in Spark functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vatio.llm.exact_dedup import ascii_lower
from vatio.operators.joins import salted_join

HASH_PREFIX = 8  # hexadecimal digits that the join compares


def _after_scheme(url: Column) -> Column:
    start = F.locate("://", url)
    return F.when(start > 0, F.substring(url, start + 3, F.char_length(url))).otherwise("")


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A to Z
    lower-cased. Empty for null and for texts without ``://``."""
    return ascii_lower(F.regexp_extract(F.coalesce(_after_scheme(url), F.lit("")), "^[^/?#]*", 0))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(_after_scheme(url), F.lit("")), "^[^/?#]*([^?#]*)", 1)


def _labels(host: Column) -> Column:
    return F.size(F.split(host, "[.]"))


def _digests(host: Column, path: Column, shapes: Column) -> Column:
    """Digests of all expressions of a URL that have the shape of some rule: so many labels
    of the host, so many characters of the path."""
    usable = F.filter(shapes, lambda s: (s["labels"] <= _labels(host)) & (s["length"] <= F.char_length(path)))
    return F.transform(
        usable,
        lambda s: F.sha2(
            F.concat(F.call_function("substring_index", host, F.lit("."), -s["labels"]), F.substring(path, F.lit(1), s["length"])).cast("binary"), 256
        ),
    )


def _listed(rules: DataFrame) -> DataFrame:
    """(prefix, rules): the rules behind each short hash prefix. A host and path listed with
    both verdicts is blocked."""
    host, path = ascii_lower(F.col("host")), F.coalesce("path", F.lit(""))
    named = rules.where("host <> '' AND verdict IS NOT NULL").select(
        F.concat(host, path).alias("rule"), F.char_length(host).alias("host_length"), "verdict"
    )
    single = named.groupBy("rule", "host_length").agg(F.max("verdict").alias("verdict"))
    digest = F.sha2(F.col("rule").cast("binary"), 256)
    entry = F.struct(F.char_length("rule").alias("length"), "host_length", "rule", "verdict", digest.alias("digest"))
    return single.groupBy(F.substring(digest, 1, HASH_PREFIX).alias("prefix")).agg(F.collect_list(entry).alias("rules"))


def judge_urls(
    urls: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url", default: str = "allow"
) -> DataFrame:
    """One row per row of ``urls``: the id, host, path, the deciding ``rule`` (host and path
    as one text, null if none fits) and the ``verdict`` (``default`` if none fits).

    ``rules`` holds host, path and verdict ("allow" or "block"). A path begins with ``/``, or
    is empty to fit every path. Rules without a host or verdict are ignored. The longest
    rule wins; of equally long ones, that with the longer host. A null URL has an empty host
    and path, which no rule fits. Repeated rows and null ids are judged like others; further
    columns are ignored."""
    shape = F.struct(_labels(F.col("host")).alias("labels"), F.char_length(F.coalesce("path", F.lit(""))).alias("length"))
    # few: hosts have a handful of labels, and paths of rules are short
    shapes = rules.where("host <> '' AND verdict IS NOT NULL").select(F.collect_set(shape)).scalar()
    url = F.col(url_column).cast("string")
    parts = urls.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
        url_host(url).alias("host"), url_path(url).alias("path"), shapes.alias("shapes"),
    )
    digests = _digests(F.col("host"), F.col("path"), F.col("shapes"))
    expanded = parts.withColumn("digest", F.explode_outer(digests)).drop("shapes")
    expanded = expanded.withColumn("prefix", F.substring("digest", 1, HASH_PREFIX))
    # short rules fit a large share of all URLs, so their prefixes are hot
    met = salted_join(expanded, _listed(rules), "prefix", "left", salt_columns=["row"])
    confirmed = F.filter("rules", lambda rule: rule["digest"] == F.col("digest"))[0]
    judged = met.withColumn("best", confirmed).groupBy("row").agg(
        F.first("id").alias(id_column), F.first("host").alias("host"), F.first("path").alias("path"), F.max("best").alias("best")
    )
    return judged.select(
        id_column, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
