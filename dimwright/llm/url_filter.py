"""Classify URLs as allowed or blocked using rules, falling back to gradient-boosted trees on lexical features.

All operations on the full dataset are DataFrame expressions. The trees are trained with Spark MLlib on a bounded
sample and then compiled to nested SQL conditions.
"""

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add
from typing import Self

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    expr,
    length,
    lit,
    log1p,
    log2,
    regexp_count,
    regexp_extract,
    replace,
    split,
    substring_index,
    translate,
    when,
)

from dimwright.llm.frames import sample_by_hash
from dimwright.operators.skew import lookup_join
from dimwright.sources.scratch import materialize, materialize_with_metrics, release

ALLOW, BLOCK = "allow", "block"

# Host keywords that indicate gambling, adult, drug, advertising and spam sites.
UNWANTED_HOST_WORDS = (
    *("bet", "bets", "betting", "casino", "jackpot", "lottery", "poker", "slots"),
    *("adult", "escort", "porn", "xxx"),
    *("cialis", "pills", "viagra"),
    *("ads", "adserver", "popunder", "tracker"),
    *("keygen", "payday", "spam", "warez"),
)

# Pseudocount used to smooth each suffix's block rate towards the overall rate.
_SMOOTHING_PRIOR_COUNT = 20

_TREE_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        """The rule as it is reported, such as ``example.com/en/``."""
        return self.host + self.path

    def fits(self) -> Column:
        """Return a predicate for rows whose ``host`` and ``path`` match the rule."""
        return concat(lit("."), "host").endswith(f".{self.host.lower()}") & col(
            "path"
        ).startswith(self.path)


def with_url_parts(df: DataFrame) -> DataFrame:
    """Extract ``host`` and ``path`` from ``url``. Both are empty if the URL is null or lacks ``://``.

    The host ends at the first ``/``, ``?`` or ``#`` and is lowercased (ASCII only). The path ends at ``?`` or ``#``.
    """
    url, pattern = coalesce("url", lit("")), r"://([^/?#]*)([^?#]*)"
    host = translate(
        regexp_extract(url, pattern, 1), string.ascii_uppercase, string.ascii_lowercase
    )
    return df.withColumns({"host": host, "path": regexp_extract(url, pattern, 2)})


def with_matching_rule(df: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``rule`` and ``verdict`` from the longest matching rule, or null if no rule matches.

    Ties are broken by the longer host, then by block over allow.
    """
    sorted_rules = sorted(
        rules,
        key=lambda rule: (len(rule.name), len(rule.host), rule.verdict),
        reverse=True,
    )
    matches = [
        when(rule.fits(), array(lit(rule.name), lit(rule.verdict)))
        for rule in sorted_rules
    ]
    best_match = coalesce(*matches, lit(None).cast("array<string>"))
    return with_url_parts(df).withColumns(
        {"rule": best_match[0], "verdict": best_match[1]}
    )


def label_by_host_words(
    pages: DataFrame, keywords: Sequence[str] = UNWANTED_HOST_WORDS
) -> DataFrame:
    """Build weakly labelled training rows (``url``, ``blocked``), marking hosts that contain a keyword as blocked.

    Use this when no reviewed labels are available. The keywords are not model features, so the trees learn general
    URL patterns and also catch URLs that the list misses.
    """
    blocked = arrays_overlap(
        split("host", "[^a-z]+"), lit(list(keywords)).cast("array<string>")
    )
    return with_url_parts(pages.select("url")).select("url", blocked.alias("blocked"))


def _entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy, in bits."""

    def entropy_term(char: Column) -> Column:
        probability = 1 - length(replace(text, char)) / length(text)
        return -probability * log2(probability)

    total = aggregate(
        array_distinct(split(text, "")),
        lit(0.0),
        lambda acc, char: acc + entropy_term(char),
    )
    return when(text == "", 0.0).otherwise(coalesce(total, lit(0.0)))


def _digit_ratio(col_name: str) -> Column:
    return 1 - (length(translate(col_name, string.digits, "")) + 1) / (
        length(col_name) + 1
    )


def _host_suffix() -> Column:
    """Extract the last label of the host, without the port."""
    return substring_index(substring_index("host", ".", -1), ":", 1).alias("suffix")


def _feature_columns(base_rate: float) -> dict[str, Column]:
    """Build the feature expressions from ``url``, its parsed parts and its suffix counts."""
    query = regexp_extract("url", r"^[^?#]*\?([^#]*)", 1)
    total = coalesce("suffix_urls", lit(0))
    blocked = coalesce("suffix_blocked", lit(0))
    features = {
        "url_length": length("url"),
        "host_length": length("host"),
        "path_length": length("path"),
        "host_depth": regexp_count("host", lit(r"[^.]+")),
        "path_depth": regexp_count("path", lit(r"[^/]+")),
        "host_hyphens": regexp_count("host", lit("-")),
        "url_digit_ratio": _digit_ratio("url"),
        "host_digit_ratio": _digit_ratio("host"),
        "url_entropy": _entropy(col("url")),
        "host_entropy": _entropy(col("host")),
        "parameters": regexp_count(query, lit(r"[^&]+")),
        "query_length": length(query),
        "extension_length": length(regexp_extract("path", r"\.([^./]*)$", 1)),
        "suffix_length": length("suffix"),
        "suffix_popularity": log1p(total),
        "suffix_blocked_share": (blocked + _SMOOTHING_PRIOR_COUNT * base_rate)
        / (total + _SMOOTHING_PRIOR_COUNT),
    }
    return {name: value.cast("double") for name, value in features.items()}


@dataclass(frozen=True)
class Split:
    """An internal node of a regression tree. Leaves are represented as floats."""

    feature: str
    threshold: float
    at_most: "Split | float"
    above: "Split | float"


def _parse_tree(
    lines: Iterator[str], features: Sequence[str], scale: float
) -> Split | float:
    """Parse a tree from Spark's ``toDebugString`` lines, multiplying leaf values by ``scale``."""
    line = next(lines).strip()
    if (split_match := _TREE_SPLIT_PATTERN.fullmatch(line)) is None:
        return scale * float(line.removeprefix("Predict: "))
    left_child = _parse_tree(lines, features, scale)
    next(lines)
    return Split(
        features[int(split_match[1])],
        float(split_match[2]),
        left_child,
        _parse_tree(lines, features, scale),
    )


def _tree_to_sql(tree: Split | float) -> str:
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    return f"IF({tree.feature} <= {tree.threshold!r}D, {_tree_to_sql(tree.at_most)}, {_tree_to_sql(tree.above)})"


@dataclass(frozen=True)
class UrlClassifier:
    """Gradient-boosted trees whose leaf values sum to the log-odds that a URL should be blocked.

    Attributes:
        trees: The fitted trees, with the learning rate applied.
        suffixes: Counts of labelled and blocked URLs per ``suffix``.
        blocked_share: The fraction of all labelled URLs that are blocked.
    """

    trees: Sequence[Split | float]
    suffixes: DataFrame
    blocked_share: float

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        *,
        trees: int = 12,
        depth: int = 4,
        max_training_urls: int = 100_000,
    ) -> Self:
        """Train on rows with ``url`` and a boolean ``blocked`` label, dropping rows where either is null.

        Suffix counts use all labelled rows, while the trees train on a hash-based sample of ``max_training_urls``.
        With only one class the model always predicts that class, and with no rows it allows everything.
        """
        labelled = materialize(
            with_url_parts(labelled.select("url", "blocked").dropna()).withColumn(
                "suffix", _host_suffix()
            )
        )
        counts = labelled.groupBy("suffix").agg(
            count("*").alias("suffix_urls"), count_if("blocked").alias("suffix_blocked")
        )
        suffixes, metrics = materialize_with_metrics(
            counts, share=F.sum("suffix_blocked") / F.sum("suffix_urls")
        )
        base_rate = metrics["share"] or 0.0
        model = cls([10.0 if base_rate else -10.0], suffixes, base_rate)
        if 0 < base_rate < 1:
            sample = model._with_features(
                sample_by_hash(labelled, max_training_urls, "url", "blocked")
            )
            model = cls(
                _fit_boosted_trees(
                    sample, list(_feature_columns(base_rate)), trees, depth
                ),
                suffixes,
                base_rate,
            )
        release(labelled)
        return model

    def _with_features(self, df: DataFrame) -> DataFrame:
        return lookup_join(df, self.suffixes, "suffix").withColumns(
            _feature_columns(self.blocked_share)
        )

    def score(self, urls: DataFrame, key_col: str) -> DataFrame:
        """Return ``key_col``, ``url`` (empty if null) and ``block_probability`` for each row."""
        keyed_df = urls.select(
            col(key_col).alias("key"), coalesce("url", lit("")).alias("url")
        )
        features_df = self._with_features(
            with_url_parts(keyed_df).withColumn("suffix", _host_suffix())
        )
        log_odds = reduce(add, (expr(_tree_to_sql(tree)) for tree in self.trees))
        return features_df.select(
            col("key").alias(key_col),
            "url",
            (1 / (1 + exp(-log_odds))).alias("block_probability"),
        )


def _fit_boosted_trees(
    sample: DataFrame, features: list[str], trees: int, depth: int
) -> list[Split | float]:
    training_df = materialize(
        sample.select(col("blocked").cast("double").alias("label"), *features)
    )
    classifier = GBTClassifier(
        maxIter=trees,
        maxDepth=depth,
        stepSize=0.3,
        minInstancesPerNode=5,
        checkpointInterval=-1,
        seed=0,
    )
    model = classifier.fit(
        VectorAssembler(inputCols=features, outputCol="features").transform(training_df)
    )
    release(training_df)
    # Double the weights because Spark's tree outputs sum to half the log-odds.
    return [
        _parse_tree(iter(tree.toDebugString.splitlines()[1:]), features, 2 * weight)
        for tree, weight in zip(model.trees, model.treeWeights, strict=True)
    ]


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    classifier: UrlClassifier,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` for each input row.

    A matching rule determines the verdict; otherwise a URL is blocked if its probability is at least ``threshold``.
    Null URLs are treated as empty, and long URLs are not truncated. Null and duplicate ids pass through, other columns
    are ignored, and empty input gives empty output. Rules compile to a single expression, so use at most a few hundred.
    """
    matched_df = with_matching_rule(classifier.score(pages, "page_id"), rules)
    verdict = coalesce(
        "verdict", when(col("block_probability") >= threshold, BLOCK).otherwise(ALLOW)
    )
    return matched_df.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "block_probability"
    )
