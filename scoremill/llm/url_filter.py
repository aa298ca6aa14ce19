"""Allow or block pages by host and path rules, without joining pages to rules.

Each URL has a few candidate rule keys: a suffix of its host followed by a prefix of its path. The
candidate keys of the whole corpus form the universe of a Bloom filter cascade, which tests exactly
which of them are rules. Suffixes are checked first, in a separate cascade, so that paths are only
checked for hosts that have rules.

Classification is a projection, so pages are never shuffled and host skew adds no cost. All of the
logic uses native Spark expressions.
"""

import string
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoremill.llm.bloom_cascade import (
    MAX_BYTES,
    BloomCascade,
    CascadeTooLargeError,
    build_cascade,
)
from scoremill.llm.frames import array_literal, settle
from scoremill.operators.skew import join_group_summary
from scoremill.schemas import require_columns

ALLOW, BLOCK = "allow", "block"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_filter_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Add ``host, path, rule, verdict`` to pages with a ``url``.

    ``rules`` has ``host, path, verdict``. A rule matches URLs on its host or any subdomain whose
    path starts with the rule's path. The longest rule takes precedence, with ties broken by the
    longer host. A rule listed with both verdicts blocks. Unmatched pages get a null ``rule`` and
    the ``default`` verdict. Hosts are ASCII case-insensitive; paths are case-sensitive.

    A null URL, or one without ``://``, has an empty host and path and matches no rule. A null rule
    path matches all paths, and rules without a host or a valid verdict are ignored. Each input page
    produces one row, duplicates included, and either input may be empty. If a filter cascade would
    exceed ``max_filter_bytes``, matching falls back to a join with the same result.
    """
    require_columns(pages, "url")
    require_columns(rules, "host", "path", "verdict")
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict is {ALLOW} or {BLOCK}, not {default!r}")
    rules = settle(_normalise_rules(rules))
    parsed_pages = pages.drop("rule", "verdict").withColumns(_parse_host_and_path())
    shapes = _RuleShapes.of(rules)
    try:
        classified_pages = _match_rules_by_cascade(
            parsed_pages, shapes, rules, max_filter_bytes
        )
    except CascadeTooLargeError:
        classified_pages = _match_rules_by_join(parsed_pages, shapes, rules)
    return classified_pages.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def _parse_host_and_path() -> dict[str, Column]:
    url = F.coalesce("url", F.lit(""))
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return {"host": _ascii_lower(host), "path": path}


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _normalise_rules(rules: DataFrame) -> DataFrame:
    """Return ``suffix, key, verdict`` for the valid rules, deduplicated by key."""
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    is_valid = (
        host.rlike("^[^/]+$")
        & path.rlike("^(/|$)")
        & F.col("verdict").isin(ALLOW, BLOCK)
    )
    rules_by_key = rules.filter(is_valid).groupBy(
        host.alias("suffix"), F.concat(host, path).alias("key")
    )
    is_blocked = F.bool_or(F.col("verdict") == BLOCK)
    return rules_by_key.agg(F.when(is_blocked, BLOCK).otherwise(ALLOW).alias("verdict"))


@dataclass(frozen=True)
class _RuleShapes:
    """The distinct host label counts and path lengths found in the rules."""

    label_counts: list[int]
    path_lengths: list[int]

    @classmethod
    def of(cls, rules: DataFrame) -> Self:
        sizes = F.size(F.split("suffix", r"\.")), F.length("key") - F.length("suffix")
        return cls(*map(sorted, rules.agg(*map(F.collect_set, sizes)).first()))

    def suffixes(self) -> Column:
        """Return the suffixes of ``host`` that could match a rule."""

        def extract_suffix(n_labels: Column) -> Column:
            return F.call_function(
                "substring_index", "host", F.lit("."), -n_labels.cast("int")
            )

        return F.array_distinct(
            F.transform(array_literal(self.label_counts), extract_suffix)
        )

    def keys(self, suffixes: Column) -> Column:
        """Return ``rank, key`` per suffix and ``path`` prefix. Higher ranks take precedence."""
        lengths = F.filter(
            array_literal(self.path_lengths), lambda n: n <= F.length("path")
        )

        def build_keys_for_suffix(suffix: Column) -> Column:
            def build_ranked_key(length: Column) -> Column:
                rank = F.struct(F.length(suffix) + length, F.length(suffix))
                key = F.concat(suffix, F.left("path", length.cast("int")))
                return F.struct(rank.alias("rank"), key.alias("key"))

            return F.transform(lengths, build_ranked_key)

        return F.flatten(F.transform(suffixes, build_keys_for_suffix))


def _match_rules_by_cascade(
    pages: DataFrame, shapes: _RuleShapes, rules: DataFrame, max_bytes: int
) -> DataFrame:
    """Match rules using three cascades: host suffixes with rules, rule keys and blocking rules."""
    n_pages = pages.count()

    def build_rule_cascade(rule_col: str, candidates: Column) -> BloomCascade:
        # With a plain explode, Spark would infer a filter that evaluates the candidates again.
        universe = pages.select(F.explode_outer(candidates).alias("key"))
        return build_cascade(
            rules.select(rule_col).toDF("key"), universe, n_pages, max_bytes
        )

    suffix_cascade = build_rule_cascade("suffix", shapes.suffixes())
    keys = shapes.keys(F.filter(shapes.suffixes(), suffix_cascade.contains))
    key_cascade = build_rule_cascade("key", keys["key"])
    block_cascade = build_cascade(
        rules.filter(F.col("verdict") == BLOCK), rules, rules.count(), max_bytes
    )

    matches = F.filter(keys, lambda candidate: key_cascade.contains(candidate["key"]))
    rule = F.col("rule")
    return pages.withColumn("rule", F.array_max(matches)["key"]).withColumn(
        "verdict",
        F.when(block_cascade.contains(rule), BLOCK).when(rule.isNotNull(), ALLOW),
    )


def _match_rules_by_join(
    pages: DataFrame, shapes: _RuleShapes, rules: DataFrame
) -> DataFrame:
    suffixes = pages.select(
        "host", "path", F.explode(shapes.suffixes()).alias("suffix")
    )
    best_matches = (
        join_group_summary(
            suffixes, rules.select("suffix").distinct(), ["suffix"], "left_semi"
        )
        .select("host", "path", F.inline(shapes.keys(F.array("suffix"))))
        .join(rules, "key")
        .groupBy("host", "path")
        .agg(
            F.max_by("key", "rank").alias("rule"),
            F.max_by("verdict", "rank").alias("verdict"),
        )
    )
    return join_group_summary(pages, best_matches, ["host", "path"], "left")
