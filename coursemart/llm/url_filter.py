"""URL filtering with allow and block rules, implemented as a sort-merge range join.

With its host reversed, a rule is a prefix of the keys it matches, and so defines a key interval. These intervals are
either nested or disjoint. URLs and rules are sorted together, and a sweep maintains a stack of open intervals: the
innermost is the longest matching path. Each URL emits one event for its host and one for each parent domain.

Events are range-partitioned by key, and a rule is replicated to every partition it overlaps. Neither side is broadcast.
"""

from __future__ import annotations

import string
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemart.llm.groups import source_partition_id

RULES_SCHEMA = "verdict string, host string, path string"

_SAMPLES_PER_PARTITION = 20
# This byte never occurs in UTF-8, so a prefix followed by it sorts after all keys with that prefix.
_PREFIX_END_SENTINEL = b"\xff"


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _reversed_labels() -> Column:
    return F.reverse(F.split("host", r"\."))


def _host_path_key(labels: Column) -> Column:
    """Build the sort key from the host labels and path.

    Hosts contain no slash, so terminating them with one stops `org.example` from matching `org.examples`.
    """
    return (
        F.concat(F.array_join(labels, "."), F.lit("/"), "path")
        .cast("binary")
        .alias("key")
    )


def _rule_events(rules: DataFrame) -> DataFrame:
    """Return one event per rule key, with the rule as a struct whose maximum has the highest precedence."""
    name = F.concat("host", "path")
    precedence = (
        F.length(name).alias("length"),
        F.length("host").alias("host_length"),
        "verdict",
    )
    keyed_rules = rules.select(
        _host_path_key(_reversed_labels()),
        F.struct(*precedence, name.alias("name")).alias("rule"),
    )
    return keyed_rules.groupBy("key").agg(F.max("rule").alias("rule"))


def _url_events(urls: DataFrame, deepest: int) -> DataFrame:
    """Return one event per URL and domain level, up to the maximum rule depth. `tie` salts the rows of a hot URL."""
    urls = urls.withColumn("labels", F.slice(_reversed_labels(), 1, deepest))
    domains = urls.withColumn(
        "depth", F.explode(F.sequence(F.lit(1), F.size("labels")))
    )
    return domains.select(
        _host_path_key(F.slice("labels", 1, F.col("depth"))),
        F.xxhash64("page_id", "host", "origin").alias("tie"),
        F.struct("page_id", "host", "path", "origin", "depth").alias("page"),
    )


def _cuts(events: DataFrame, n_urls: int, n_partitions: int) -> list[tuple[bytes, int]]:
    """Estimate range partition boundaries on (key, tie) from a fixed number of samples per partition."""
    sample_size = n_partitions * _SAMPLES_PER_PARTITION
    sample_hash = F.xxhash64("key", "tie")
    sample = (
        events.select("key", "tie")
        .filter(sample_hash % (n_urls // sample_size + 1) == 0)
        .orderBy(sample_hash)
        .take(sample_size)
    )
    step = len(sample) // n_partitions + 1
    return sorted((bytes(key), salt) for key, salt in sample)[step::step]


def _range_partition_events(
    events: DataFrame, boundaries: list[tuple[bytes, int]]
) -> DataFrame:
    def find_partitions(key: bytes, salt: int | None) -> list[int]:
        if salt is not None:
            return [bisect_left(boundaries, (key, salt))]
        return list(
            range(
                bisect_left(boundaries, (key,)),
                bisect_left(boundaries, (key + _PREFIX_END_SENTINEL,)) + 1,
            )
        )

    def assign_partitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            partition_ids = map(
                find_partitions, batch["key"].to_pylist(), batch["tie"].to_pylist()
            )
            yield batch.append_column(
                "parts", pa.array(partition_ids, pa.list_(pa.int32()))
            )

    schema = events.withColumn(
        "parts", F.lit(None).cast("array<int>")
    ).schema.toNullable()
    assigned_events = (
        events.mapInArrow(assign_partitions, schema)
        .withColumn("part", F.explode("parts"))
        .drop("parts")
    )
    # Rules have a null `tie`, so they sort before URLs with the same key.
    return assigned_events.repartition("part").sortWithinPartitions(
        "part", "key", "tie"
    )


def _match_innermost_rules(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Match each URL event to the innermost rule whose interval contains it."""
    rule_stack: list[tuple[bytes, dict]] = []
    for batch in batches:
        matched_rules = []
        for key, rule in zip(
            batch["key"].to_pylist(), batch["rule"].to_pylist(), strict=True
        ):
            while rule_stack and not key.startswith(rule_stack[-1][0]):
                rule_stack.pop()
            if rule is None:
                matched_rules.append(rule_stack[-1][1] if rule_stack else None)
            else:
                rule_stack.append((key, rule))
        pages = batch["page"].filter(batch["rule"].is_null())
        yield pa.record_batch(
            {"page": pages, "rule": pa.array(matched_rules, batch["rule"].type)}
        )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Match each row of `pages` (`page_id`, `url`) against the allow and block rules.

    Returns `page_id`, `host`, `path`, the applied `rule` (null if none matches) and `verdict`.

    The host runs from the first `://` to `/`, `?` or `#` and is ASCII-lowercased; the path follows up to `?` or `#`.
    A rule (`verdict`, `host`, `path`) matches its host and all subdomains when its path is a prefix of the URL's. The
    longest rule takes precedence, with ties broken by longer host, then block over allow. Unmatched URLs get `default`.

    A null URL, or one without `://`, has an empty host and path. URLs are never truncated. Null ids and duplicate rows
    are preserved, other columns are ignored, and empty input gives an empty result. A null rule path is treated as
    empty, and a rule with a null verdict, a null host or a slash in its host is ignored.
    """
    rules = rules.filter("verdict IS NOT NULL AND NOT contains(host, '/')")
    rules = rules.select(
        "verdict",
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    )
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    urls = pages.select(
        "page_id",
        _ascii_lower(host).alias("host"),
        path.alias("path"),
        source_partition_id().alias("origin"),
    )

    url_events = _url_events(
        urls, deepest=rules.agg(F.max(F.size(_reversed_labels()))).first()[0] or 1
    )
    boundaries = _cuts(
        url_events,
        urls.count(),
        int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    events = url_events.unionByName(_rule_events(rules), allowMissingColumns=True)
    matches = _range_partition_events(events, boundaries).mapInArrow(
        _match_innermost_rules, events.select("page", "rule").schema.toNullable()
    )

    best_matches = matches.groupBy(
        "page.page_id", "page.host", "page.path", "page.origin"
    )
    best_matches = best_matches.agg(
        F.max("rule").alias("rule"),
        F.count_if(F.col("page.depth") == 1).alias("n_rows"),
    )
    return best_matches.withColumn(
        "row", F.explode(F.sequence(F.lit(1), "n_rows"))
    ).select(
        "page_id",
        "host",
        "path",
        F.col("rule.name").alias("rule"),
        F.coalesce("rule.verdict", F.lit(default)).alias("verdict"),
    )
