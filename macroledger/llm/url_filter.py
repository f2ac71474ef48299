"""Classifies URLs against a rule table of any size, using only Spark SQL functions.

A rule's canonical URL consists of a host and a path prefix. Each page URL is expanded into every rule key that
could match it, and a blocked Bloom filter of the rules prefilters these keys within the row. The remaining
candidates are deduplicated across pages and passed to an exact hash join that removes false positives.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macroledger.llm.bloom import MAX_BLOCKS, BloomFilter
from macroledger.llm.frames import null_to_empty, save
from macroledger.llm.texts import lower_ascii
from macroledger.operators.hot_keys import HotKeys, unique_column_name

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a rule table for `classify_urls` from a small collection of (verdict, host, path) tuples."""
    rule_structs = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    return spark.range(1).select(
        F.inline(
            rule_structs.cast(
                "array<struct<verdict: string, host: string, path: string>>"
            )
        )
    )


def _canonicalize_url(host: Column, path: Column) -> Column:
    return F.struct(host.alias("host"), path.alias("path"))


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Return one row per canonical URL (`key`) among the valid rules, with its `verdict`."""
    valid_rules = rules.where(
        F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != "")
    )
    by_key = valid_rules.groupBy(
        _canonicalize_url(lower_ascii(F.col("host")), null_to_empty("path")).alias(
            "key"
        )
    )
    return by_key.agg(
        F.when(F.bool_or(F.col("verdict") == BLOCK), BLOCK)
        .otherwise(ALLOW)
        .alias("verdict")
    )


def _candidate_rule_keys(rules: DataFrame, max_blocks: int) -> Column:
    """Return the (`host` suffix, `path` prefix) keys of a row that pass the rules' Bloom filter."""
    size_aggs = F.collect_set(F.size(F.split("key.host", r"\."))), F.collect_set(
        F.length("key.path")
    )
    num_rules, *sizes = rules.agg(F.count("*"), *size_aggs).first()
    label_counts, path_lengths = (
        F.lit(sorted(values)).cast("array<int>") for values in sizes
    )
    path_prefixes = F.array_distinct(
        F.transform(path_lengths, lambda length: F.left("path", length))
    )

    def build_keys(label_count: Column) -> Column:
        domain = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -label_count
        )
        return F.transform(path_prefixes, lambda path: _canonicalize_url(domain, path))

    bloom = BloomFilter.of(rules, "key", num_rules, max_blocks)
    return F.array_distinct(
        F.filter(F.flatten(F.transform(label_counts, build_keys)), bloom.might_contain)
    )


def _select_best_rules(
    candidate_sets: DataFrame, candidates_col: str, rules: DataFrame, best_rule_col: str
) -> DataFrame:
    """Return the highest-priority rule for each distinct candidate set that has an exact match."""
    candidate_keys = candidate_sets.select(
        candidates_col, F.explode(candidates_col).alias("key")
    )
    hot_keys = HotKeys.of(candidate_keys.groupBy("key").count(), "key", "count")
    matches = hot_keys.join(
        candidate_keys, rules.hint("shuffle_hash"), F.col(candidates_col)
    )
    rule = F.concat("key.host", "key.path")
    priority = F.struct(
        F.length(rule), F.length("key.host"), rule.alias("rule"), "verdict"
    )
    return matches.groupBy(candidates_col).agg(F.max(priority).alias(best_rule_col))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    url_col: str = "url",
    *,
    unlisted: str = ALLOW,
    max_blocks: int = MAX_BLOCKS
) -> DataFrame:
    """Add each URL's `host`, `path`, best matching `rule` and `verdict`.

    The host runs from the first `://` to the next `/`, `?` or `#` and is ASCII-lowercased. The path follows, up to
    `?` or `#`. A rule (`verdict`, `host`, `path`) matches its host and all subdomains if its path is a prefix of
    the URL's path. The longest rule takes precedence, with ties broken by the longer host. If no rule matches,
    `rule` is null and the verdict is `unlisted`. `max_blocks` caps the Bloom filter size without affecting results.

    A URL that is null or lacks `://` has an empty host and path and matches no rule. Rules with no host, or with
    a verdict other than allow or block, are ignored. A null rule path is treated as empty, and a rule listed with
    both verdicts blocks. All input rows are preserved, including duplicates. Input columns are also preserved,
    unless an output column of the same name overwrites them.
    """
    candidates_col = unique_column_name(pages, "_hits")
    best_rule_col = unique_column_name(pages, "_winner")
    unique_rules = save(_deduplicate_rules(rules))
    host, path = (
        F.regexp_extract(null_to_empty(url_col), _HOST_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed = pages.withColumns({"host": lower_ascii(host), "path": path})
    with_candidates = parsed.withColumn(
        candidates_col, _candidate_rule_keys(unique_rules, max_blocks)
    )
    candidate_pages = with_candidates.where(F.size(candidates_col) > 0)
    unmatched_pages = with_candidates.where(F.size(candidates_col) == 0)

    candidate_sets = save(candidate_pages.groupBy(candidates_col).count())
    best_rules = save(
        _select_best_rules(candidate_sets, candidates_col, unique_rules, best_rule_col)
    )
    joined = HotKeys.of(candidate_sets, candidates_col, "count").join(
        candidate_pages, best_rules, F.struct("host", "path"), "left"
    )
    verdict = F.coalesce(F.col(best_rule_col)["verdict"], F.lit(unlisted))
    all_pages = joined.unionByName(unmatched_pages, allowMissingColumns=True)
    return all_pages.withColumns(
        {"rule": F.col(best_rule_col)["rule"], "verdict": verdict}
    ).drop(candidates_col, best_rule_col)
