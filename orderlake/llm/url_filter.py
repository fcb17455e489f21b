"""URL-based filtering of pages to fetch and train on.

Manual rules take precedence. URLs that match no rule are classified by gradient-boosted trees on
lexical features, which generalise from labelled URLs to hosts that are not on any list yet.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    concat,
    count,
    get,
    greatest,
    length,
    lit,
    log1p,
    log2,
    lower,
    regexp_count,
    regexp_extract,
    sequence,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from orderlake.llm.expressions import ascii_lower, bind, null_to_empty, array_sum
from orderlake.llm.workspace import Workspace, materialize
from orderlake.operators.joins import lookup

ALLOW, BLOCK = "allow", "block"

# The host's top-level domain and the path's file extension.
_SUFFIXES = ("top_level", "extension")
# Prior weight, in URLs, for smoothing a suffix's block rate towards the overall rate.
_PRIOR_URLS = 20


@dataclass(frozen=True)
class Rule:
    """Allows or blocks paths that start with ``path`` on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path


def extract_host(url: Column | str) -> Column:
    """Return the ASCII-lowercased host, or an empty string if there is none.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    return ascii_lower(regexp_extract(null_to_empty(url), "://([^/?#]*)", 1))


def extract_path(url: Column | str) -> Column:
    """Return the path up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return regexp_extract(null_to_empty(url), "://[^/?#]*([^?#]*)", 1)


def entropy(text: Column) -> Column:
    """Return the character-level Shannon entropy in bits, or 0 for an empty string."""

    def from_sorted_chars(chars: Column) -> Column:
        size = F.size(chars)
        run_ends = F.filter(
            sequence(lit(1), size),
            lambda end: ~get(chars, end).eqNullSafe(chars[end - 1]),
        )

        def from_run_ends(ends: Column) -> Column:
            counts = transform(ends, lambda end, i: end - zeroifnull(get(ends, i - 1)))
            return (
                array_sum(transform(counts, lambda n: n * log2(size / n)), "double")
                / size
            )

        return bind(run_ends, from_run_ends)

    return when(text == "", 0.0).otherwise(
        bind(sort_array(split(text, "")), from_sorted_chars)
    )


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Return the feature columns derived from the URL string alone."""

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def digit_ratio(text: Column) -> Column:
        return count_matches(text, "[0-9]") / greatest(length(text), lit(1))

    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    return {
        "url_length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "longest_label": array_max(transform(split(host, r"\."), lambda x: length(x))),
        "host_depth": count_matches(host, "[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "host_hyphens": count_matches(host, "-"),
        "url_digit_ratio": digit_ratio(url),
        "host_digit_ratio": digit_ratio(host),
        "url_entropy": entropy(url),
        "host_entropy": entropy(host),
        "parameters": count_matches(query, "[^&]+"),
    }


@dataclass(frozen=True)
class UrlClassifier:
    """Gradient-boosted ``trees`` with per-suffix statistics.

    If ``trees`` is None, every URL gets ``block_rate`` as its score.
    """

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    block_rate: float

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        max_training_rows: int = 50_000,
        n_trees: int = 12,
        max_depth: int = 3,
        seed: int = 0,
    ) -> "UrlClassifier":
        """Train on the ``url`` and boolean ``blocked`` columns, ignoring rows where either is null.

        Suffix statistics use every row. The trees are fitted on the ``max_training_rows`` rows
        with the lowest hash. If that sample lacks either class, no trees are fitted and every URL
        scores the overall block rate, which is 0 for empty input.
        """
        valid_df = labelled_df.select(
            "url", col("blocked").cast("double").alias("label")
        ).dropna()
        parsed_df = _with_url_parts(valid_df)
        suffix_stats_df = materialize(
            parsed_df.unpivot("label", list(_SUFFIXES), "kind", "suffix")
            .groupBy("kind", "suffix")
            .agg(count("*").alias("urls"), F.sum("label").alias("blocked"))
        )
        block_rate = (
            suffix_stats_df.agg(F.sum("blocked") / F.sum("urls")).first()[0] or 0.0
        )
        baseline = cls(None, suffix_stats_df, block_rate)

        sample_df = valid_df.orderBy(xxhash64(lit(seed), "url"), "label").limit(
            max_training_rows
        )
        with Workspace(labelled_df.sparkSession) as workspace:
            features_df = baseline._with_features(
                _with_url_parts(workspace.save(sample_df))
            )
            train_df = workspace.save(features_df.select("features", "label"))
            min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
            if min_label == max_label:
                return baseline
            gbt = GBTClassifier(
                maxIter=n_trees, maxDepth=max_depth, stepSize=0.3, seed=seed
            )
            return cls(gbt.fit(train_df), suffix_stats_df, block_rate)

    def _with_features(self, df: DataFrame) -> DataFrame:
        features = lexical_features(null_to_empty("url"), col("host"), col("path"))
        for kind in _SUFFIXES:
            counts_df = self.suffixes.filter(col("kind") == kind).select(
                col("suffix").alias(kind),
                struct("urls", "blocked").alias(f"{kind}_counts"),
            )
            df = lookup(df, counts_df, [kind])
            n_urls, n_blocked = (
                zeroifnull(col(f"{kind}_counts.{c}")) for c in ("urls", "blocked")
            )
            smoothed_rate = (n_blocked + _PRIOR_URLS * self.block_rate) / (
                n_urls + _PRIOR_URLS
            )
            features |= {
                f"{kind}_urls": log1p(n_urls),
                f"{kind}_block_rate": smoothed_rate,
            }
        vector = array_to_vector(
            array(*(value.cast("double") for value in features.values()))
        )
        return df.withColumn("features", vector)

    def _with_score(self, df: DataFrame) -> DataFrame:
        if self.trees is None:
            return df.withColumn("block_score", lit(self.block_rate))
        scored_df = self.trees.transform(self._with_features(df))
        return scored_df.withColumn(
            "block_score", vector_to_array(col("probability"))[1]
        )

    def judge(
        self, pages_df: DataFrame, rules: Sequence[Rule] = (), threshold: float = 0.5
    ) -> DataFrame:
        """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` to rows with a ``url``.

        The longest matching rule applies, with block rules winning ties. If no rule matches,
        ``rule`` is null and the page is blocked when its score exceeds ``threshold``. Null and
        malformed URLs get an empty host and path and are scored normally, as are very long URLs.
        All rows are preserved, including duplicates, and existing columns with the output names
        are replaced. Empty input produces empty output.
        """
        output_cols = ("host", "path", "rule", "verdict", "block_score")
        nested_df = pages_df.drop(*output_cols).select("url", struct("*").alias("page"))
        scored_df = self._with_score(_with_url_parts(nested_df))
        with_rule_df = scored_df.withColumn(
            "fit", _longest_matching_rule(rules, col("host"), col("path"))
        )
        prediction = when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
        verdict_cols = {
            "rule": col("fit.name"),
            "verdict": coalesce("fit.verdict", prediction),
        }
        return with_rule_df.withColumns(verdict_cols).select("page.*", *output_cols)


def _with_url_parts(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"host": extract_host("url"), "path": extract_path("url")}
    ).withColumns(
        {
            "top_level": substring_index(substring_index("host", ".", -1), ":", 1),
            "extension": lower(regexp_extract("path", r"\.([A-Za-z0-9]{1,8})\z", 1)),
        }
    )


def _longest_matching_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    def matches_url(rule: Column) -> Column:
        host_matches = concat(lit("."), host).endswith(concat(lit("."), rule["host"]))
        return host_matches & path.startswith(rule["path"])

    fields = ("name", "verdict", "host", "path")
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    rule_array = array(
        *(struct(*(lit(getattr(rule, f)) for f in fields)) for rule in sorted_rules)
    )
    typed_rules = rule_array.cast(
        f"array<struct<{', '.join(f'{field}: string' for field in fields)}>>"
    )
    return get(F.filter(typed_rules, matches_url), 0)
