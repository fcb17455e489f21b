"""Document quality rules and host-level blocking.

A host whose pages mostly fail the rules is treated as a spam farm, so its remaining pages are
rejected too. Raw failure rates could block a host for a single bad page, so each rate is shrunk
towards a beta prior fitted to all hosts (empirical Bayes).

Texts are scanned once using built-in expressions. After that only counts are shuffled, with partial
aggregation first. Adaptive query execution handles host skew in the join back to the documents.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    count_if,
    get,
    inline,
    least,
    length,
    lit,
    octet_length,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from orderlake.llm.expressions import (
    WORD_PATTERN,
    bind,
    index_range,
    matches,
    null_to_empty,
    array_sum,
)
from orderlake.llm.workspace import materialize
from orderlake.operators.joins import lookup

SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 5

# Lower and upper bounds on the prior's effective sample size, in documents.
_PRIOR_STRENGTH = (1.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds and the posterior failure rate above which a host is blocked."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_echo_share: float = 0.4
    max_symbols_per_word: float = 0.1
    max_duplicate_line_share: float = 0.5
    mean_word_length: tuple[float, float] = (2.0, 15.0)
    max_host_failure_rate: float = 0.5

    def broken(self) -> dict[str, Column]:
        """Map each rule name to its failure condition over the :func:`text_signals` columns."""
        n_words, (min_length, max_length) = col("n_words"), self.mean_word_length
        repeated_lines = col("n_dup_lines") > self.max_duplicate_line_share * col(
            "n_lines"
        )
        return {
            "too_short": n_words < self.min_words,
            "repeated_words": 100 * col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "stuttering": col("n_echo_words") > self.max_echo_share * n_words,
            "symbols": col("n_symbols") > self.max_symbols_per_word * n_words,
            "repeated_lines": repeated_lines,
            "word_length": ~col("word_chars").between(
                min_length * n_words, max_length * n_words
            ),
        }


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior on host failure rates, given by ``mean`` and effective sample size ``strength``."""

    mean: float
    strength: float

    @classmethod
    def fit(cls, host_counts: DataFrame) -> "BetaPrior":
        """Fit the prior by the method of moments for unequal group sizes (Kleinman, JASA 1973).

        Uses the maximum strength if host failure rates show no overdispersion.
        """
        size = col("documents").cast("double")
        failed = col("failures").cast("double")
        sums = (
            F.sum(term) for term in (size, failed, size * size, failed * failed / size)
        )
        n_hosts, n_docs, n_failures, size_squares, rate_squares = host_counts.agg(
            F.count("*"), *sums
        ).first()
        min_strength, max_strength = _PRIOR_STRENGTH
        mean = n_failures / n_docs if n_hosts else 0.0
        if n_hosts < 2 or n_docs == n_hosts or mean in (0.0, 1.0):
            return cls(mean, max_strength)
        overdispersion = (rate_squares - n_failures * mean) / (mean * (1 - mean)) - (
            n_hosts - 1
        )
        correlation = overdispersion / (n_docs - size_squares / n_docs - (n_hosts - 1))
        strength = 1 / correlation - 1 if correlation > 0 else max_strength
        return cls(mean, min(max(strength, min_strength), max_strength))


def text_signals(text: Column | str) -> Column:
    """Return a struct of quality counts for the full text; all are 0 for null or blank text.

    ``word_chars`` counts the code points in words. ``n_lines`` counts lines containing a word, and
    ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts words covered by
    a five-word window that occurs at least twice in the text. ``n_echo_words`` counts words equal
    to the previous word, which catches repeats too short for that window.
    """
    text = null_to_empty(text)

    def build_signals(words: Column, lines: Column) -> Column:
        consecutive_duplicates = F.filter(
            words, lambda word, index: word == get(words, index - 1)
        )
        signals = {
            "n_words": F.size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": octet_length(text)
            - octet_length(regexp_replace(text, SYMBOL_PATTERN, "")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(array_distinct(lines)),
            "n_repeat_words": _words_in_repeated_windows(words),
            "n_echo_words": F.size(consecutive_duplicates),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in signals.items())
        )

    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return bind(
        matches(text),
        lambda words: bind(lines_with_words, lambda lines: build_signals(words, lines)),
    )


def score_hosts(
    rule_results: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate rows with ``host`` and ``failed_rules`` into one scored row per non-null host.

    ``host_failure_rate`` is the posterior mean. ``host_blocked`` is true if that exceeds the
    threshold and the host's raw failure rate exceeds the corpus mean, so that clean hosts are
    never blocked because of a low-quality corpus.
    """
    host_counts = (
        rule_results.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("documents"),
            count_if(~_passes_all_rules()).alias("failures"),
        )
    )
    prior = BetaPrior.fit(host_counts)
    failures = col("failures")
    documents = col("documents")
    posterior_mean = (failures + prior.mean * prior.strength) / (
        documents + prior.strength
    )
    is_blocked = (posterior_mean > rules.max_host_failure_rate) & (
        failures / documents > prior.mean
    )
    return host_counts.withColumns(
        {"host_failure_rate": posterior_mean, "host_blocked": is_blocked}
    )


def judge(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: Column | str = "source"
) -> DataFrame:
    """Evaluate each document and its host against the quality rules.

    Returns ``doc_id``, ``host``, the text signals, ``failed_rules``, ``host_failure_rate``,
    ``host_blocked`` and ``kept``, which is true if all rules pass and the host is not blocked.

    ``host`` is any column or expression, such as a URL's domain. Rows with a null host are
    evaluated on their text alone. Null and empty texts fail as too short. Duplicate rows are
    counted and returned separately, ids may be null, and empty input produces empty output. Long
    texts are not truncated, values exactly at a threshold pass, and other columns are ignored.
    """
    rule_results = materialize(_apply_rules(docs, col("doc_id"), rules, host))
    host_scores = materialize(
        score_hosts(rule_results, rules).drop("documents", "failures")
    )
    is_blocked = coalesce("host_blocked", lit(False))
    return lookup(rule_results, host_scores, ["host"]).withColumns(
        {"host_blocked": is_blocked, "kept": _passes_all_rules() & ~is_blocked}
    )


def drop_rejected(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: Column | str = "source"
) -> DataFrame:
    """Return the input rows that :func:`judge` marks as ``kept``, unchanged.

    Rows that pass the document rules are materialized during evaluation and anti-joined to the
    blocked hosts, so texts are only shuffled if the blocklist is too large to broadcast.
    """
    valid_row = when(_passes_all_rules(), col("row")).alias("row")
    evaluated_rows = _apply_rules(docs, struct("*").alias("row"), rules, host)
    rule_results = materialize(evaluated_rows.select(valid_row, "host", "failed_rules"))
    blocked_hosts = materialize(
        score_hosts(rule_results, rules).filter("host_blocked").select("host")
    )
    return lookup(
        rule_results.filter(_passes_all_rules()), blocked_hosts, ["host"], "left_anti"
    ).select("row.*")


def _apply_rules(
    docs: DataFrame, passthrough_col: Column, rules: QualityRules, host: Column | str
) -> DataFrame:
    host = col(host) if isinstance(host, str) else host
    signals = docs.select(
        passthrough_col, host.alias("host"), inline(array(text_signals("text")))
    )
    failed_names = [
        when(condition, lit(name)) for name, condition in rules.broken().items()
    ]
    return signals.withColumn("failed_rules", array_compact(array(*failed_names)))


def _passes_all_rules() -> Column:
    return F.size("failed_rules") == 0


def _words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by duplicate windows.

    A cheap hash check rules out most texts. For the rest, windows are sorted and compared exactly.
    """
    starts = index_range(F.size(words) - (WINDOW_WORDS - 1))

    def get_window(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def to_window_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_window(start)).alias("words"), start.alias("start")
        )

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            prev_words, next_words = (
                get(sorted_windows, index + step)["words"] for step in (-1, 1)
            )
            return (window["words"] == prev_words) | (window["words"] == next_words)

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(sorted_starts: Column) -> Column:
        def count_newly_covered(start: Column, index: Column) -> Column:
            return least(start - get(sorted_starts, index - 1), lit(WINDOW_WORDS))

        return array_sum(transform(sorted_starts, count_newly_covered))

    hashes = transform(starts, lambda start: xxhash64(*get_window(start)))
    all_distinct = F.size(array_distinct(hashes)) == F.size(starts)
    duplicate_starts = bind(
        sort_array(transform(starts, to_window_struct)), find_duplicate_starts
    )
    return when(all_distinct, 0).otherwise(bind(duplicate_starts, count_covered_words))
