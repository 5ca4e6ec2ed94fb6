"""Rule-based quality filtering as a short-circuit cascade of native Spark SQL expressions.

Each rule's cost and rejection rate are profiled on a sample. The rules are then combined into one
``CASE`` expression in descending order of rejections per unit cost, so low-quality texts rarely
reach expensive rules. Rule order affects performance and the reported rejection reason, but never
whether a text passes.

Each row is evaluated independently on its full text, without a shuffle, so IDs and duplicate rows
have no effect. Null texts are treated as empty, and the default rules reject both as too short.
"""

import functools
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotbook.llm.texts import sanitize_text
from spotbook.operators.checkpoints import checkpoint

SAMPLE_ROWS = 500

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WINDOW_WORDS = 3

# A rule takes a function that looks up a metric by name and returns a rejection predicate.
Rule = Callable[[Callable[[str], Column]], Column]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once and only if the expression is reached."""
    return F.transform(F.array(value), body)[0]


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Each n-gram is encoded with its position as a suffix, so sorting makes duplicates adjacent.
    """

    def encode_ngram(_: Column, pos: Column) -> Column:
        return F.concat_ws(
            " ", *(words[pos + offset] for offset in range(_WINDOW_WORDS)), pos
        )

    def count_covered_words(ngrams: Column) -> Column:
        def is_repeated(ngram: Column, idx: Column) -> Column:
            def matches_neighbour(prefix: Column) -> Column:
                prev_ngram = F.get(ngrams, idx - 1)
                next_ngram = F.get(ngrams, idx + 1)
                return prev_ngram.startswith(prefix) | next_ngram.startswith(prefix)

            phrase = F.substring_index(ngram, " ", _WINDOW_WORDS)
            return _let(F.concat(phrase, F.lit(" ")), matches_neighbour)

        def get_word_positions(ngram: Column) -> Column:
            start = F.substring_index(ngram, " ", -1).cast("int")
            return F.sequence(start, start + _WINDOW_WORDS - 1)

        return F.size(
            F.array_distinct(
                F.flatten(
                    F.transform(F.filter(ngrams, is_repeated), get_word_positions)
                )
            )
        )

    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - _WINDOW_WORDS + 1, F.lit(0))
    )
    return _let(
        F.sort_array(F.transform(start_words, encode_ngram)), count_covered_words
    )


# Words are split on ASCII whitespace, blank lines are ignored, and lengths are in code points.
METRICS: dict[str, Callable[[Column], Column]] = {
    "n_words": lambda text: F.regexp_count(text, F.lit(_WORD_PATTERN)),
    "word_chars": lambda text: F.length(
        F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")
    ),
    "n_symbols": lambda text: F.regexp_count(text, F.lit("[#*$%&|<>]")),
    "n_capitals": lambda text: F.regexp_count(text, F.lit(r"\p{Lu}")),
    "n_digits": lambda text: F.regexp_count(text, F.lit("[0-9]")),
    "n_lines": lambda text: F.size(_non_blank_lines(text)),
    "n_dup_lines": lambda text: _let(_non_blank_lines(text), _count_duplicates),
    "n_repeat_words": lambda text: _let(
        F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0), _words_in_repeated_windows
    ),
}

BASE_RULES: dict[str, Rule] = {
    "too_short": lambda metric: metric("n_words") < 50,
    "repeated_phrases": lambda metric: 2 * metric("n_repeat_words") > metric("n_words"),
}
DEFAULT_RULES: dict[str, Rule] = BASE_RULES | {
    "repeated_lines": lambda metric: 2 * metric("n_dup_lines") > metric("n_lines"),
    "many_symbols": lambda metric: 4 * metric("n_symbols") > metric("n_words"),
    "mostly_capitals": lambda metric: 2 * metric("n_capitals") > metric("word_chars"),
    "mostly_digits": lambda metric: 2 * metric("n_digits") > metric("word_chars"),
    "short_words": lambda metric: metric("word_chars") < 2 * metric("n_words"),
    "long_words": lambda metric: metric("word_chars") > 15 * metric("n_words"),
}

# Most rules use these two metrics, so they are computed once before the cascade.
SHARED_METRICS = ("n_words", "word_chars")


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's mean cost per text and its rejection rate, measured on a sample."""

    rule: str
    nanoseconds: float
    rejection_rate: float


def rank_rules(
    documents: DataFrame,
    rules: Mapping[str, Rule] = DEFAULT_RULES,
    shared: Sequence[str] = SHARED_METRICS,
    sample_rows: int = SAMPLE_ROWS,
) -> list[RuleEstimate]:
    """Profile the rules on up to ``sample_rows`` texts and rank them by rejections per unit cost.

    Timestamps are taken on the executors right before and after each rule, so the cost excludes
    scheduling and the ``shared`` metrics. Ties are broken by lower cost, then by input order.
    """
    fraction = min(1.0, sample_rows / max(documents.count(), 1))
    sample_df = documents.select("text").sample(fraction, seed=0).limit(sample_rows)
    text = sanitize_text("text")
    sample_df = checkpoint(
        sample_df.select(
            text.alias("text"), _compute_metrics(text, shared).alias("known")
        )
    )
    get_metric = _make_metric_lookup(F.col("text"), F.col("known"), shared)

    def profile_rule(name: str) -> DataFrame:
        nano_time_sql = "cast(reflect('java.lang.System', 'nanoTime') AS long)"
        rejected = F.coalesce(rules[name](get_metric), F.lit(False)).cast("long")
        timed_result = F.array(F.expr(nano_time_sql), rejected, F.expr(nano_time_sql))
        return sample_df.select(F.lit(name).alias("rule"), timed_result.alias("steps"))

    profiles = functools.reduce(DataFrame.union, map(profile_rule, rules)).groupBy(
        "rule"
    )
    stats_df = profiles.agg(
        F.expr("greatest(avg(steps[2] - steps[0]), 1)"), F.expr("avg(steps[1])")
    )
    estimates_by_rule = {row.rule: RuleEstimate(*row) for row in stats_df.collect()}
    estimates = [
        estimates_by_rule.get(name, RuleEstimate(name, 1.0, 0.0)) for name in rules
    ]
    return sorted(
        estimates, key=lambda e: (-e.rejection_rate / e.nanoseconds, e.nanoseconds)
    )


def build_rule_cascade(
    rules: Mapping[str, Rule], shared: Sequence[str] = SHARED_METRICS
) -> Column:
    """Build a struct of the ``shared`` metrics for ``text`` and the first rule it fails, if any."""

    def apply_rules(text: Column, shared_metrics: Column) -> Column:
        get_metric = _make_metric_lookup(text, shared_metrics, shared)
        reason = F.when(F.lit(False), F.lit(None).cast("string"))
        for name, rule in rules.items():
            reason = reason.when(rule(get_metric), name)
        return shared_metrics.withField("rejected_by", reason)

    return _let(
        sanitize_text("text"),
        lambda text: _let(
            _compute_metrics(text, shared), lambda metrics: apply_rules(text, metrics)
        ),
    )


def evaluate_rules(
    documents: DataFrame,
    rules: Mapping[str, Rule] = DEFAULT_RULES,
    *,
    shared: Sequence[str] = SHARED_METRICS,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add the ``shared`` metrics and ``rejected_by``, which is null if the text passes all rules.

    Existing columns with the same names are replaced. Empty input produces an empty result.
    """
    cascade = _build_ranked_cascade(documents, rules, shared, sample_rows)
    passthrough_df = documents.drop(*shared, "rejected_by")
    passthrough_cols = [
        F.col("`" + name.replace("`", "``") + "`") for name in passthrough_df.columns
    ]
    # Unlike a projection, a generator is never inlined into downstream expressions, which avoids
    # re-evaluating the cascade.
    return documents.select(*passthrough_cols, F.inline(F.array(cascade)))


def filter_by_rules(
    documents: DataFrame,
    rules: Mapping[str, Rule] = DEFAULT_RULES,
    *,
    shared: Sequence[str] = SHARED_METRICS,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the rows that pass all rules, preserving every column regardless of its name."""
    cascade = _build_ranked_cascade(documents, rules, shared, sample_rows)
    return documents.filter(cascade["rejected_by"].isNull())


def _build_ranked_cascade(
    documents: DataFrame,
    rules: Mapping[str, Rule],
    shared: Sequence[str],
    sample_rows: int,
) -> Column:
    ranked = rank_rules(documents, rules, shared, sample_rows)
    return build_rule_cascade(
        {estimate.rule: rules[estimate.rule] for estimate in ranked}, shared
    )


def _compute_metrics(text: Column, names: Sequence[str]) -> Column:
    return F.struct(*(METRICS[name](text).cast("long").alias(name) for name in names))


def _make_metric_lookup(
    text: Column, shared_metrics: Column, shared: Sequence[str]
) -> Callable[[str], Column]:
    return lambda name: (
        shared_metrics[name] if name in shared else METRICS[name](text).cast("long")
    )
