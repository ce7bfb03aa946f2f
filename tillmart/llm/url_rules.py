"""Allow or block URLs by host and path rules, using a sort-merge range join in built-in Spark expressions.

With its labels reversed, a host is a prefix of all its subdomains, and keys that share a prefix form an interval in
sort order. These intervals are either nested or disjoint, so a sweep over the sorted keys only needs a stack of open
intervals. The first sweep matches each host to rule domains, and the second matches rule paths within each domain.
Rules are never collected per host and need not fit in memory, so there can be as many rules as pages.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    element_at,
    explode,
    last,
    length,
    lit,
    regexp_extract,
    reverse,
    sequence,
    spark_partition_id,
    split,
    struct,
    translate,
    when,
)

from tillmart.functions.names import named, unique_column_name
from tillmart.llm.workers import sanitize_text
from tillmart.operators.lookup import lookup
from tillmart.sources.scratch import materialize

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# Sweep event types. Each value is the event's change in stack depth.
_OPEN, _PROBE, _CLOSE = 1, 0, -1


def with_url_verdict(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, its best matching ``rule``, and the ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased. The path follows, up to
    ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches URLs on its host or any subdomain by path
    prefix, and its name is its host and path concatenated. The longest name takes precedence, then the longer host,
    then ``block`` over ``allow``. If no rule matches, ``rule`` is null and the verdict is ``default``. A rule with a
    null path matches every path, and one with a null host or verdict is ignored.
    """
    url = sanitize_text("url")
    host = _lower_ascii(regexp_extract(url, _HOST_PATH_PATTERN, 1))
    path = regexp_extract(url, _HOST_PATH_PATTERN, 2)
    parsed = pages.withColumns({"host": host, "path": path})
    rule_col = unique_column_name(parsed, "_winner")
    best_rules = materialize(
        _resolve_rules(parsed.select("host", "path").distinct(), rules).toDF(
            "host", "path", rule_col
        )
    )
    joined = lookup(parsed, best_rules, ["host", "path"], "left").select(
        *map(named, parsed.columns), rule_col
    )
    verdict = coalesce(col(rule_col)["verdict"], lit(default))
    return joined.withColumns({"rule": col(rule_col)["name"], "verdict": verdict}).drop(
        rule_col
    )


def match_prefixes(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return each ``probe`` with a ``stack`` array of the ``rule`` for every prefix of its ``key``, shortest first.

    ``probes`` has ``key`` and ``probe`` columns, and unmatched probes are dropped. ``prefixes`` has a unique ``key``
    and a ``rule``. Events are range-partitioned evenly, regardless of how many keys share a prefix. Each partition
    is swept independently after reopening the intervals that extend into it.
    """
    key = col("key").cast("binary")
    # 0xFF never occurs in UTF-8, so appending it gives an upper bound for exactly the keys that start with the prefix.
    bounds = F.stack(
        lit(2), key, lit(_OPEN), concat(key, lit(b"\xff")), lit(_CLOSE)
    ).alias("at", "step")
    events = prefixes.select("key", "rule", bounds).unionByName(
        probes.select(key.alias("at"), lit(_PROBE).alias("step"), "probe"),
        allowMissingColumns=True,
    )
    sort_keys = (col("at"), desc("step"))
    events = materialize(
        events.repartitionByRange(*sort_keys, "probe").withColumn(
            "slice", spark_partition_id()
        )
    )

    spans = events.filter(col("step") != _PROBE).groupBy("key", "rule")
    spans = spans.agg(
        F.min("slice").alias("first"), F.max("slice").alias("last")
    ).filter("first < last")
    later_partitions = explode(sequence(col("first") + 1, "last")).alias("slice")
    reopen_events = materialize(
        spans.select(
            "rule", key.alias("at"), lit(_OPEN).alias("step"), later_partitions
        )
    )
    events = events.drop("key").unionByName(reopen_events, allowMissingColumns=True)

    window = (
        Window.partitionBy("slice")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    depth = F.sum("step").over(window).cast("int")
    max_depth = (
        events.filter(col("step") != _PROBE)
        .select(depth.alias("depth"))
        .agg(F.max("depth"))
        .first()[0]
        or 1
    )
    # Each stack level holds the most recently opened rule at that depth.
    is_open_event = col("step") == _OPEN
    levels = [
        when(is_open_event & (col("depth") == level + 1), col("rule"))
        for level in range(max_depth)
    ]
    stack = F.slice(
        array(*(last(rule, ignorenulls=True).over(window) for rule in levels)),
        1,
        col("depth"),
    )
    with_stack = events.withColumn("depth", depth).withColumn("stack", stack)
    return with_stack.filter((col("step") == _PROBE) & (col("depth") > 0)).select(
        "probe", "stack"
    )


def _resolve_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``host``, ``path`` and the highest-precedence rule for each distinct host and path that has a match."""
    urls = materialize(urls)
    rules = rules.dropna(subset=["host", "verdict"])
    rules = rules.groupBy(
        _lower_ascii(sanitize_text("host")).alias("domain"),
        sanitize_text("path").alias("path"),
    )
    rules = materialize(rules.agg(F.max("verdict").alias("verdict")))

    hosts = (
        urls.select("host")
        .distinct()
        .select(_host_key("host"), col("host").alias("probe"))
    )
    domains = (
        rules.select("domain")
        .distinct()
        .select(_host_key("domain"), col("domain").alias("rule"))
    )
    domain_matches = materialize(match_prefixes(hosts, domains).toDF("host", "domains"))

    url_domains = lookup(urls, domain_matches, "host").select(
        "host", "path", explode("domains").alias("domain")
    )
    # A host cannot contain "?", so this separator prevents keys from different domains from interleaving.
    path_key = concat_ws("?", "domain", "path").alias("key")
    name = concat("domain", "path")
    ranked_rule = struct(
        length(name).alias("size"),
        length("domain").alias("host"),
        name.alias("name"),
        "verdict",
    )
    path_matches = match_prefixes(
        url_domains.select(path_key, struct("host", "path").alias("probe")),
        rules.select(path_key, ranked_rule.alias("rule")),
    )
    return path_matches.groupBy("probe.host", "probe.path").agg(
        F.max(element_at("stack", -1))
    )


def _host_key(host_col: str) -> Column:
    """Convert ``www.example.org`` to ``org.example.www.``. The trailing dot stops ``example`` matching ``examples``."""
    return concat(array_join(reverse(split(host_col, r"\.")), "."), lit(".")).alias(
        "key"
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
