"""URL filtering with allow and block rules, falling back to gradient-boosted trees on lexical features.

Parsing, rule matching, feature extraction and scoring all run in the JVM, and page content is never read.
"""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beaconlake.operators.fence import optimizer_barrier
from beaconlake.operators.joins import Lookup
from beaconlake.sources.scratch import materialize_with_metrics

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate gambling, pornography, drug sales, spam or advertising trackers.
ABUSE_TERMS = (
    "ads",
    "adult",
    "bet",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "tracker",
    "viagra",
    "xxx",
)

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_QUERY_PATTERN = r"^[^?#]*\?([^#]*)"
# Suffix statistics are computed for the last one and the last two DNS labels of a host.
_SUFFIX_LABELS = (1, 2)
_NUM_FOLDS = 5
# Smoothing weight: the number of labelled URLs a suffix needs before its own block rate outweighs the global rate.
_PRIOR_WEIGHT = 20


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a lowercase host and its subdomains, matching URL paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """A fitted GBT model and its suffix statistics. If ``trees`` is None, every URL scores ``blocked_share``."""

    blocked_share: float
    suffixes: Lookup
    trees: GBTClassificationModel | None


def host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and ``/``, ``?`` or ``#``; empty if missing."""
    raw_host = F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    return F.translate(raw_host, string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column | str) -> Column:
    """Extract the path between the host and ``?`` or ``#``; empty if missing."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 2)


def label_by_terms(pages: DataFrame, terms: Sequence[str] = ABUSE_TERMS) -> DataFrame:
    """Generate weak labels for an unlabelled crawl: a ``url`` is ``blocked`` if its host has a word from ``terms``.

    The terms are not model features. The model learns the structure of such URLs, so it generalizes to unlisted hosts.
    """
    terms_pattern = (
        f"(?<![a-z])(?:{'|'.join(map(re.escape, terms)) or '(?!)'})(?![a-z])"
    )
    return pages.where(host("url") != "").select(
        "url", host("url").rlike(terms_pattern).alias("blocked")
    )


def fit(
    labelled: DataFrame,
    *,
    sample_rows: int = 50_000,
    trees: int = 20,
    depth: int = 4,
    seed: int = 0,
) -> UrlModel:
    """Fit a model on rows with a ``url`` and a boolean ``blocked`` label. Duplicates and null labels are dropped.

    Suffix statistics use all labelled rows; the trees use a deterministic random sample of at most ``sample_rows``.
    """
    valid_labels = (
        labelled.where(F.col("blocked").isNotNull())
        .select("url", F.col("blocked").cast("int"))
        .distinct()
    )
    examples, metrics = materialize_with_metrics(
        _parse_urls(valid_labels), "labelled-urls", share=F.avg("blocked")
    )
    baseline = UrlModel(metrics["share"] or 0.0, _suffix_statistics(examples), None)
    if baseline.blocked_share in (0, 1):
        return baseline

    sample = examples.orderBy(F.xxhash64("url", F.lit(seed)), "blocked").limit(
        sample_rows
    )
    # Sort into a single partition so that training doesn't depend on the input's partitioning or row order.
    ordered = (
        _with_features(sample, baseline)
        .repartition(1)
        .sortWithinPartitions("url", "blocked")
    )
    booster = GBTClassifier(
        labelCol="blocked", maxIter=trees, maxDepth=depth, stepSize=0.2, seed=seed
    )
    return UrlModel(
        baseline.blocked_share,
        baseline.suffixes,
        booster.fit(ordered.select("features", "blocked")),
    )


def judge(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each page's ``url``, returning its ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``risk``.

    The longest matching rule applies, with ties going to the first listed. If none matches, ``rule`` is null and the
    URL is blocked when ``risk``, the predicted probability, is at least ``threshold``. A URL that is null or lacks
    ``://`` has an empty host and path. Duplicate rows are preserved. Extra columns are ignored, and empty input
    produces empty output.
    """
    parsed = _parse_urls(pages.select("page_id", "url"))
    if model.trees is None:
        scored = parsed.withColumn("risk", F.lit(model.blocked_share))
    else:
        predictions = model.trees.transform(_with_features(parsed, model))
        scored = predictions.withColumn(
            "risk", vector_to_array(F.col("probability"))[1]
        )

    def match_rule(rule: Rule) -> Column:
        host_matches = (F.col("host") == rule.host) | F.col("host").endswith(
            f".{rule.host}"
        )
        return F.when(
            host_matches & F.col("path").startswith(rule.path),
            F.array(F.lit(rule.name), F.lit(rule.verdict)),
        )

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    matched = scored.withColumn(
        "ruling",
        F.coalesce(*map(match_rule, sorted_rules), F.lit(None).cast("array<string>")),
    )
    rule_match = F.col("ruling")
    model_verdict = F.when(F.col("risk") >= threshold, BLOCK).otherwise(ALLOW)
    verdict = F.coalesce(rule_match[1], model_verdict)
    return matched.select(
        "page_id",
        "host",
        "path",
        rule_match[0].alias("rule"),
        verdict.alias("verdict"),
        "risk",
    )


def entropy(text: Column) -> Column:
    """Compute the Shannon entropy of a string in bits per character; zero for an empty string."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - F.length(F.replace(text, character)) / F.length(text)
        return acc - probability * F.log2(probability)

    characters = F.array_distinct(F.split(text, ""))
    return F.when(text == "", 0.0).otherwise(
        F.aggregate(characters, F.lit(0.0), add_entropy_term)
    )


def lexical_features() -> dict[str, Column]:
    """Return feature expressions over the ``url``, ``host`` and ``path`` columns, excluding suffix statistics."""
    url = F.col("url")
    host_name = F.col("host")
    path_name = F.col("path")
    query = F.regexp_extract(url, _QUERY_PATTERN, 1)

    def count_matches(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def digit_ratio(text: Column) -> Column:
        return count_matches(text, "[0-9]") / F.greatest(F.length(text), F.lit(1))

    return {
        "url_length": F.length(url),
        "host_length": F.length(host_name),
        "path_length": F.length(path_name),
        "query_length": F.length(query),
        "host_depth": count_matches(host_name, "[^.]+"),
        "path_depth": count_matches(path_name, "[^/]+"),
        "host_hyphens": count_matches(host_name, "-"),
        "url_digit_ratio": digit_ratio(url),
        "host_digit_ratio": digit_ratio(host_name),
        "url_entropy": entropy(url),
        "host_entropy": entropy(host_name),
        "parameters": count_matches(query, "[^&]+"),
        "numeric_parameters": count_matches(query, "=[0-9]+(?![^&])"),
    }


def _parse_urls(df: DataFrame) -> DataFrame:
    return optimizer_barrier(
        df.withColumns(
            {
                "url": F.coalesce("url", F.lit("")),
                "host": host("url"),
                "path": path("url"),
            }
        )
    )


def _host_suffix_key(labels: int) -> Column:
    return F.concat(F.lit(f"{labels}:"), F.substring_index("host", ".", -labels))


def _host_fold() -> Column:
    return F.pmod(F.hash("host"), F.lit(_NUM_FOLDS))


def _suffix_statistics(examples: DataFrame) -> Lookup:
    """Compute out-of-fold counts of labelled and blocked URLs for each suffix and host fold.

    This prevents target leakage: a URL's features never include labels from its own host.
    """
    suffix = F.explode(F.array(*map(_host_suffix_key, _SUFFIX_LABELS)))
    grouped = examples.select(
        suffix.alias("suffix"), _host_fold().alias("own_fold"), "blocked"
    ).groupBy("suffix", "own_fold")
    counts = grouped.agg(F.count("*").alias("seen"), F.sum("blocked").alias("hits"))
    out_of_fold = counts.withColumn(
        "fold",
        F.explode(F.array_remove(F.lit(list(range(_NUM_FOLDS))), F.col("own_fold"))),
    )
    totals = out_of_fold.groupBy("suffix", "fold").agg(
        F.sum("seen").alias("seen"), F.sum("hits").alias("hits")
    )
    return Lookup.of(totals, "suffixes")


def _with_features(parsed: DataFrame, model: UrlModel) -> DataFrame:
    df, features = parsed.withColumn("fold", _host_fold()), list(
        lexical_features().values()
    )
    url_count = F.coalesce("seen", F.lit(0))
    blocked_count = F.coalesce("hits", F.lit(0))
    smoothed_rate = (blocked_count + _PRIOR_WEIGHT * model.blocked_share) / (
        url_count + _PRIOR_WEIGHT
    )
    for num_labels in _SUFFIX_LABELS:
        statistics = {
            f"suffix_{num_labels}_urls": url_count,
            f"suffix_{num_labels}_blocked_share": smoothed_rate,
        }
        joined = model.suffixes.attach_to(
            df.withColumn("suffix", _host_suffix_key(num_labels)),
            ["suffix", "fold"],
            "left",
        )
        df = joined.withColumns(statistics).drop("suffix", "seen", "hits")
        features += map(F.col, statistics)
    return optimizer_barrier(
        df.withColumn(
            "features", array_to_vector(F.array(*(f.cast("double") for f in features)))
        )
    )
