"""Rule-based URL filtering with a boosted-tree fallback for unmatched URLs. Runs entirely in the JVM."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    substring_index,
    when,
    xxhash64,
)

from quoteloom.functions.columns import with_columns_once
from quoteloom.llm.boosting import BoostedTrees, BoostingParams, fit_trees
from quoteloom.llm.corpus import configure_for_text, settle
from quoteloom.llm.expressions import ascii_lower
from quoteloom.sources.scratch import scratch_scope

ALLOW, BLOCK = "allow", "block"

MAX_TRAINING_URLS = 100_000

_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees over lexical URL features, with labelled and blocked URL counts per host suffix."""

    trees: BoostedTrees
    suffixes: DataFrame


def match_rules(pages: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Return each page's ``page_id``, ``url``, ``host``, ``path``, longest matching ``rule`` and ``blocked`` flag.

    ``rules`` maps a host and path prefix, such as ``example.com/en/``, to ``allow`` or ``block``. A
    rule matches URLs on its host or any subdomain whose path starts with the prefix. A URL that is null
    or lacks ``://`` has an empty host and path. If no rule matches, ``rule`` and ``blocked`` are null.
    """
    if not set(rules.values()) <= {ALLOW, BLOCK}:
        raise ValueError(f"a rule says either {ALLOW} or {BLOCK}")
    configure_for_text(pages.sparkSession)
    urls = pages.select(
        "page_id", coalesce(col("url").cast("string"), lit("")).alias("url")
    )
    matched_rule = lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: (len(rule), rule)):
        host, slash, path = rule.partition("/")
        host_matches = (col("host") == host) | col("host").endswith(f".{host}")
        matched_rule = when(
            host_matches & col("path").startswith(slash + path), rule
        ).otherwise(matched_rule)
    block_rules = [rule for rule, verdict in rules.items() if verdict == BLOCK]
    is_blocked = when(col("rule").isNotNull(), col("rule").isin(block_rules))
    return with_columns_once(_with_host_and_path(urls), rule=matched_rule).withColumn(
        "blocked", is_blocked
    )


def train_url_model(
    labelled_urls: DataFrame,
    max_training_urls: int = MAX_TRAINING_URLS,
    settings: BoostingParams = BoostingParams(),
) -> UrlModel:
    """Train a classifier on ``url`` and the boolean ``blocked`` label, dropping rows where either is null.

    The suffix statistics cover all labelled URLs. The trees are fitted on a hash-based sample of at
    most ``max_training_urls`` distinct URLs.
    """
    with scratch_scope():
        urls = settle(labelled_urls.select("url", "blocked").dropna().distinct())
        counts = [
            F.count("*").alias("suffix_urls"),
            count_if("blocked").alias("suffix_blocked"),
        ]
        suffix_counts = settle(
            _with_host_and_path(urls).groupBy(_host_suffix()).agg(*counts),
            outlive_scope=True,
        )

        # Downsample by hash first, so the sort and limit see only about twice the rows needed.
        uniform_hash = shiftrightunsigned(xxhash64("url", "blocked"), 11) / 2.0**53
        downsampled = urls.filter(uniform_hash * urls.count() < 2 * max_training_urls)
        sample = settle(
            downsampled.orderBy(uniform_hash, "url")
            .limit(max_training_urls)
            .repartition("url")
        )
        # Exclude each URL's own label from its suffix statistics to avoid target leakage.
        leave_one_out = {
            "suffix_urls": col("suffix_urls") - 1,
            "suffix_blocked": col("suffix_blocked") - col("blocked").cast("int"),
        }
        examples = _with_features(
            _with_suffix_counts(_with_host_and_path(sample), suffix_counts).withColumns(
                leave_one_out
            )
        )
        features = list(_feature_columns())
        return UrlModel(
            fit_trees(
                settle(examples.select("blocked", *features)),
                features,
                "blocked",
                settings,
            ),
            suffix_counts,
        )


def filter_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    model: UrlModel | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each page's ``url`` by its matching rule (see :func:`match_rules`), falling back to the model.

    If ``model`` is omitted, one is trained on the rule-labelled URLs, which generalizes the rules to
    similar URLs. The model blocks a URL if its ``block_probability`` exceeds ``threshold``.

    Returns one row per input row, with ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and
    ``block_probability``. A null URL is treated as empty, and ids may be null or duplicated. With no
    labelled URLs, the model predicts 0.5, which the default threshold allows. Other columns are
    ignored. URLs may be of any length, and empty input produces empty output.
    """
    matched = match_rules(pages, rules)
    model = model or train_url_model(matched)
    featurized = _with_features(_with_suffix_counts(matched, model.suffixes))
    is_blocked = coalesce("blocked", col("block_probability") > threshold)
    return featurized.withColumn("block_probability", model.trees.probability()).select(
        "page_id",
        "host",
        "path",
        "rule",
        when(is_blocked, BLOCK).otherwise(ALLOW).alias("verdict"),
        "block_probability",
    )


def _with_host_and_path(urls: DataFrame) -> DataFrame:
    host, path = (regexp_extract("url", _HOST_PATH_PATTERN, group) for group in (1, 2))
    return with_columns_once(urls, host=ascii_lower(host), path=path)


def _host_suffix() -> Column:
    """Return the last label of the host, without the port."""
    return substring_index(substring_index("host", ".", -1), ":", 1).alias("suffix")


def _with_suffix_counts(urls: DataFrame, suffix_counts: DataFrame) -> DataFrame:
    return (
        urls.select("*", _host_suffix())
        .join(suffix_counts, "suffix", "left")
        .fillna(0, ["suffix_urls", "suffix_blocked"])
    )


def _with_features(urls: DataFrame) -> DataFrame:
    return with_columns_once(
        urls,
        **{name: column.cast("double") for name, column in _feature_columns().items()},
    )


def _feature_columns() -> dict[str, Column]:
    def count_matches(column: Column | str, pattern: str) -> Column:
        return regexp_count(column, lit(pattern))

    def digit_ratio(column: str) -> Column:
        return count_matches(column, "[0-9]") / greatest(F.length(column), lit(1))

    query = regexp_extract("url", "^[^?#]*[?]([^#]*)", 1)
    return {
        "url_length": F.length("url"),
        "host_length": F.length("host"),
        "path_length": F.length("path"),
        "host_depth": count_matches("host", "[^.]+"),
        "path_depth": count_matches("path", "[^/]+"),
        "host_hyphens": count_matches("host", "-"),
        "url_digit_ratio": digit_ratio("url"),
        "host_digit_ratio": digit_ratio("host"),
        "url_entropy": character_entropy(col("url")),
        "host_entropy": character_entropy(col("host")),
        "parameters": count_matches(query, "[^&]+"),
        "query_length": F.length(query),
        "extension_length": F.length(regexp_extract("path", "[.]([^./]*)$", 1)),
        "suffix_length": F.length("suffix"),
        # Both features are coarsely bucketed so the leave-one-out adjustment does not leak the label.
        "suffix_popularity": floor(log2(col("suffix_urls") + 1)),
        "suffix_block_rate": F.round(
            (col("suffix_blocked") + 1) / (col("suffix_urls") + 10), 1
        ),
    }


def character_entropy(text: Column) -> Column:
    """Compute a text's Shannon entropy in bits, in a single pass over its sorted characters."""

    def n_log_n(count: Column) -> Column:
        return count * log2(greatest(count, lit(1)))

    def make_state(last_char: Column, run_length: Column, total: Column) -> Column:
        return struct(
            last_char.alias("last"), run_length.alias("run"), total.alias("total")
        )

    def merge(acc: Column, char: Column) -> Column:
        extended_run = make_state(char, acc["run"] + 1, acc["total"])
        return when(char == acc["last"], extended_run).otherwise(
            make_state(char, lit(1), finish(acc))
        )

    def finish(acc: Column) -> Column:
        return acc["total"] + n_log_n(acc["run"])

    total = aggregate(
        sort_array(split(text, "")),
        make_state(lit(""), lit(0), lit(0.0)),
        merge,
        finish,
    )
    length = greatest(F.length(text), lit(1))
    return log2(length) - total / length
