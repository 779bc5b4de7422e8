"""Allow and block rules for URLs, matched by hashed host-suffix and path-prefix expressions.

Every URL is expanded into the expressions that a rule could be written for: each suffix of
its host (whole labels) with each prefix of its path that ends in a slash, and the empty
prefix. The expressions meet the rules in an equi-join on a short prefix of their SHA-256
digest; the full digest and the rest of the rule's path are confirmed afterwards. Only
DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from revlens.storage import stored

# Hex digits of a digest that the join compares first.
SHORT_DIGITS = 8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """The text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """The text between the host and ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, F.lit("://"))
    return F.coalesce(F.when(at > 0, F.substring(url, at + 3, F.length(url))), F.lit(""))


def _directory(path: Column) -> Column:
    return F.regexp_extract(path, "(?s)^.*/", 0)


def _digest(host: Column, directory: Column) -> Column:
    # A line break cannot stand in for the border: both parts are hashed with their own lengths.
    return F.sha2(F.concat_ws("\n", F.length(host).cast("string"), host, directory), 256)


def _host_suffixes(host: Column, most: int) -> Column:
    labels = F.split(host, r"\.")
    count = F.least(F.size(labels), F.lit(most))
    return F.transform(F.sequence(F.lit(1), count), lambda n: F.concat_ws(".", F.slice(labels, -n, n)))


def _path_prefixes(path: Column, most: int) -> Column:
    parts = F.split(path, "/")
    count = F.least(F.size(parts) - 1, F.lit(most))
    return F.transform(
        F.sequence(F.lit(0), count),
        lambda n: F.when(n == 0, F.lit("")).otherwise(F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/"))),
    )


def judge_urls(pages: DataFrame, rules: DataFrame, id_column: str, url_column: str = "url", default: str = "allow") -> DataFrame:
    """(id, host, path, rule, verdict) for every row of ``pages``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A rule
    fits its host and all subdomains when the URL's path starts with the rule's path. The
    longest fitting rule wins; between equally long ones the longer host, then ``block``.
    Without a fitting rule ``rule`` is null and ``verdict`` is ``default``.

    A null URL, or one without ``://``, has an empty host and path. Repeated rows each get
    their verdict; other columns are ignored. Rules with a null part are ignored and repeated rules
    count once. Hosts and paths are only expanded as deep as the deepest rule.
    """
    wanted = rules.select("host", "path", "verdict").dropna().distinct()
    depth = wanted.agg(
        F.max(F.size(F.split("host", r"\."))).alias("labels"),
        F.max(F.size(F.split(_directory(F.col("path")), "/")) - 1).alias("parts"),
    ).first()
    wanted = wanted.select(
        F.col("path").alias("rule_path"),
        F.concat("host", "path").alias("rule"),
        F.length("host").alias("host_length"),
        F.col("verdict").alias("rule_verdict"),
        _digest(F.col("host"), _directory(F.col("path"))).alias("rule_digest"),
    ).withColumn("short", F.substring("rule_digest", 1, SHORT_DIGITS))

    url = F.col(url_column)
    parsed = pages.select(F.col(id_column), host_of(url).alias("host"), path_of(url).alias("path"))
    # Each distinct host and path is judged once, however many rows carry it.
    expressions = (
        parsed.select("host", "path").distinct()
        .withColumn("suffix", F.explode(_host_suffixes(F.col("host"), depth["labels"] or 1)))
        .withColumn("prefix", F.explode(_path_prefixes(F.col("path"), depth["parts"] or 0)))
        .withColumn("digest", _digest(F.col("suffix"), F.col("prefix")))
        .withColumn("short", F.substring("digest", 1, SHORT_DIGITS))
    )
    fitting = expressions.join(wanted, "short").filter(
        (F.col("digest") == F.col("rule_digest")) & F.col("path").startswith(F.col("rule_path"))
    )
    precedence = F.struct(F.length("rule"), "host_length", F.col("rule_verdict") == "block", "rule", "rule_verdict")
    best = fitting.groupBy("host", "path").agg(F.max(precedence).alias("best"))
    best = stored(best.select("host", "path", "best.rule", "best.rule_verdict"), "url-rules")
    return parsed.join(best, ["host", "path"], "left").select(
        id_column, "host", "path", "rule", F.coalesce("rule_verdict", F.lit(default)).alias("verdict")
    )
