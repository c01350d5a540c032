"""Apply allowlists and blocklists of any size to URLs using a sort-merge range join.

With its labels reversed, a host is a prefix of all its subdomains, so `org.example.` defines a
contiguous range of sorted keys. Rules and URLs are unioned and range-partitioned with a salt, which
also splits skewed hosts across partitions. A sweep over each partition tracks the active rules on a
stack. Nothing is broadcast.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equipoise.llm.frames import string_or_empty
from equipoise.plans.staging import materialize_with_metrics, stage_as_parquet
from equipoise.session import task_rows

_URL_PATTERN = "(?s)^.*?://([^/?#]*)([^?#]*)"
# Upper bound on valid host names. Keys are truncated just past it, which does not affect matching.
_MAX_RULE_HOST_LENGTH = 255


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", bare_hosts: bool = False
) -> DataFrame:
    """Return each row's `page_id`, URL `host` and `path`, best matching `rule` (if any) and `verdict`.

    `rules` has `host`, `path` and `verdict` columns. A rule matches its host and all subdomains when
    its path is a prefix of the URL's path. The longest rule takes precedence, with ties broken by the
    longer host. Conflicting duplicates resolve to `block`. Rules with a missing host or verdict, or a
    host over the maximum length, are ignored. A null path is treated as empty.

    The host is parsed after the first `://`, with ASCII letters lowercased. `bare_hosts` also strips
    user info, the port and a trailing dot. A null URL or one without `://` has an empty host and path.
    """
    host = _ascii_lower(F.regexp_extract(string_or_empty("url"), _URL_PATTERN, 1))
    if bare_hosts:
        host = F.regexp_replace(host, r"(?s)^.*@|\.?(?::[0-9]*)?\z", "")
    urls = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        host.alias("host"),
        F.regexp_extract(string_or_empty("url"), _URL_PATTERN, 2).alias("path"),
        F.lit(None).cast("string").alias("rule_host"),
        F.lit(None).cast("string").alias("rule_path"),
        F.lit(default).alias("verdict"),
    )
    rules = stage_as_parquet(_normalise_rules(rules))
    # The stack holds all rules for a host, so use multiple passes if any host exceeds the task row limit.
    max_rules_per_host = (
        rules.groupBy("host").count().agg(F.max("count")).first()[0] or 0
    )
    num_passes = math.ceil(max_rules_per_host / task_rows(pages.sparkSession))
    for pass_index in range(num_passes):
        urls = _range_join(
            urls,
            rules.where(F.pmod(F.xxhash64("path"), F.lit(num_passes)) == pass_index),
        )
    return urls.select(
        "page_id",
        "host",
        "path",
        F.concat("rule_host", "rule_path").alias("rule"),
        "verdict",
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _normalise_rules(rules: DataFrame) -> DataFrame:
    normalised = rules.select(
        _ascii_lower(string_or_empty("host")).alias("host"),
        string_or_empty("path").alias("path"),
        "verdict",
    )
    valid_rules = normalised.where(
        F.length("host").between(1, _MAX_RULE_HOST_LENGTH) & F.isnotnull("verdict")
    )
    return valid_rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))


def _range_join(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Assign each URL its best matching rule, unless its existing match takes precedence."""
    reversed_host = F.concat(
        F.array_join(F.reverse(F.split("host", r"\.")), "."), F.lit(".")
    )
    key = F.left(reversed_host, F.lit(_MAX_RULE_HOST_LENGTH + 1)).alias("key")
    rule_events = rules.select("*", key, F.lit(False).alias("is_url"))
    events = urls.select("*", key, F.lit(True).alias("is_url")).unionByName(
        rule_events, allowMissingColumns=True
    )
    salted = events.withColumn(
        "salt", F.xxhash64("page_id", "path", F.spark_partition_id())
    )
    partitioned = salted.repartitionByRange("key", "is_url", "salt").withColumn(
        "slice", F.spark_partition_id()
    )
    partitioned, metrics = materialize_with_metrics(
        partitioned.drop("salt"), last=F.max("slice")
    )

    # Replicate the rules active at each partition's start: those for its first URL's host and parent domains.
    first_labels = (
        partitioned.where("is_url")
        .groupBy("slice")
        .agg(F.split(F.min("key"), r"\.").alias("labels"))
    )
    prefixes = F.transform(
        "labels",
        lambda _, i: F.concat(
            F.array_join(F.slice("labels", 1, i + 1), "."), F.lit(".")
        ),
    )
    boundary_rules = first_labels.select(
        "slice", F.explode(prefixes).alias("key")
    ).join(rule_events.hint("merge"), "key")
    all_events = partitioned.unionByName(
        boundary_rules, allowMissingColumns=True
    ).repartitionById(metrics["last"] + 1, "slice")
    schema = "page_id long, host string, path string, rule_host string, rule_path string, verdict string"
    return all_events.sortWithinPartitions("key", "is_url").mapInArrow(_sweep, schema)


class _ActiveHostRules:
    """Path rules for one host, held while the sweep is within that host's key range."""

    def __init__(self, key: str, host: str) -> None:
        self.key, self.host = key, host
        self.verdicts: dict[str, str] = {}
        self._lengths: list[int] = []

    def add(self, path: str, verdict: str) -> None:
        self.verdicts[path] = verdict
        if len(path) not in self._lengths:
            self._lengths = sorted([*self._lengths, len(path)], reverse=True)

    def longest_prefix(self, path: str) -> str | None:
        return next(
            (
                path[:length]
                for length in self._lengths
                if path[:length] in self.verdicts
            ),
            None,
        )


def _sweep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    stack: list[_ActiveHostRules] = []
    decision_columns = ("rule_host", "rule_path", "verdict")
    for batch in batches:
        decisions = []
        columns = (
            batch[name].to_pylist()
            for name in ("key", "is_url", "host", "path", *decision_columns)
        )
        for key, is_url, host, path, *current_decision in zip(*columns):
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if is_url:
                decisions.append(
                    max(
                        [current_decision, *_matching_rules(stack, path)],
                        key=_precedence,
                    )
                )
                continue
            if not stack or stack[-1].key != key:
                stack.append(_ActiveHostRules(key, host))
            stack[-1].add(path, verdict=current_decision[-1])
        urls = batch.select(["page_id", "host", "path"]).filter(batch["is_url"])
        for i, name in enumerate(decision_columns):
            urls = urls.append_column(
                name, pa.array([decision[i] for decision in decisions], pa.string())
            )
        yield urls


def _matching_rules(stack: list[_ActiveHostRules], path: str) -> Iterator[list[str]]:
    for rules in stack:
        prefix = rules.longest_prefix(path)
        if prefix is not None:
            yield [rules.host, prefix, rules.verdicts[prefix]]


def _precedence(decision: list[str | None]) -> tuple[int, int]:
    host, path, _ = decision
    return (0, 0) if host is None else (len(host) + len(path), len(host))
