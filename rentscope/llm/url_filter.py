"""Allow or block URLs by host and path rules, matched through hash prefixes.

Each URL is expanded into the expressions a rule could match: every suffix of
its host with every leading folder of its path. Expressions meet the rules in
an equi-join on the first 32 bits of their digest; the full digest then
confirms the match, and the longest matching rule decides. Only DataFrame
functions are used.

Scale: addresses are made distinct before they are expanded, and expansions
are limited to the (host labels, path folders) shapes that rules have, so a
long address costs no more than the rule list asks for. Verdicts return to
the rows through an equi-join on the address, which adaptive execution splits
where one address holds many rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """The text between the first ``://`` and the next ``/``, ``?`` or ``#``,
    with A-Z in lower case; empty for NULL and for text without ``://``."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty where there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Rules as rows, from (verdict, expression) pairs such as
    ``("block", "example.com/ads/")``. An expression is a host, then a path
    that ends with ``/``. Of equal expressions, ``block`` wins."""
    for verdict, expression in rules:
        if verdict not in ("allow", "block") or not expression.endswith("/") or expression.startswith("/"):
            raise ValueError(f"not a rule: {verdict} {expression}")
    return spark.createDataFrame(list(rules), "verdict string, rule string")


def _shape(host: Column, path: Column) -> Column:
    """How many labels and how many folders an expression has."""
    return F.struct(
        F.size(F.split(host, r"\.", -1)).alias("labels"), F.size(F.split(path, "/", -1)).alias("folders")
    )


def _digest(expression: Column) -> Column:
    return F.sha2(expression, 256)


def match(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, path, rule, verdict) for each of the distinct ``addresses``
    (host, path) that a rule fits. A rule fits its host and all subdomains,
    where the path starts with the rule's. The longest rule wins, then the one
    with the longer host."""
    split_at = F.instr("rule", "/")
    known = (
        rules.withColumn("rule_host", F.translate(F.expr("left(rule, instr(rule, '/') - 1)"), UPPER, LOWER))
        .withColumn("rule_path", F.substring("rule", split_at, F.length("rule")))
        .withColumn("rule_digest", _digest(F.concat("rule_host", "rule_path")))
        .groupBy("rule_digest", "rule_host", "rule_path")
        .agg(F.max("verdict").alias("verdict"), F.min("rule").alias("rule"))
    )
    # At most (labels of a host) x (folders of a path) small pairs.
    shapes = [r[0] for r in known.select(_shape(F.col("rule_host"), F.col("rule_path"))).distinct().collect()]
    if not shapes:
        return addresses.select("host", "path", F.lit(None).cast("string").alias("rule"),
                                F.lit(None).cast("string").alias("verdict")).where(F.lit(False))
    wanted = F.array(*[F.struct(F.lit(s.labels).alias("labels"), F.lit(s.folders).alias("folders")) for s in shapes])
    own = _shape(F.col("host"), F.col("path"))
    fits = F.filter(wanted, lambda s: (s.labels <= own.labels) & (s.folders <= own.folders))
    expanded = addresses.select("host", "path", F.explode(fits).alias("s")).select(
        "host",
        "path",
        _digest(
            F.concat(
                F.call_function("substring_index", F.col("host"), F.lit("."), -F.col("s.labels")),
                F.call_function("substring_index", F.col("path"), F.lit("/"), F.col("s.folders") - 1),
                F.lit("/"),
            )
        ).alias("digest"),
    )
    short = lambda digest: F.substring(digest, 1, 8)
    hits = expanded.withColumn("prefix", short(F.col("digest"))).join(
        known.withColumn("prefix", short(F.col("rule_digest"))), "prefix"
    )
    best = F.struct(F.length("rule"), F.length("rule_host"), "rule", "verdict")
    return (
        hits.where(F.col("digest") == F.col("rule_digest"))
        .groupBy("host", "path")
        .agg(F.max(best).alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )


def judge(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with host, path, rule and verdict; existing columns of these
    names are replaced. Repeated rows stay. A row that no rule fits has a NULL
    rule and the ``default`` verdict; so has a NULL or malformed URL."""
    names = ("host", "path", "rule", "verdict")
    kept = [c for c in pages.columns if c.lower() not in names]
    placed = pages.select(*[F.col(f"`{c}`") for c in kept], host_of(F.col(url)).alias("host"),
                          path_of(F.col(url)).alias("path"))
    addresses = pages.select(host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    found = match(addresses.where("host != ''").distinct(), rules)
    return placed.join(found, ["host", "path"], "left").select(
        *[F.col(f"`{c}`") for c in kept], "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")
    )
