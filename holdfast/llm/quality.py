"""Short-circuit evaluation of quality rules, using only built-in SQL functions and no shuffle.

Each rule is timed on a sample, and the rules run in descending order of rejections per second.
Evaluation stops at the first rule that rejects a document, so the order affects the cost but not
which documents are kept.
"""

import time
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.frames import bind_once, sanitize_text, with_struct_fields
from holdfast.runtime import cached

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
SAMPLE_DOCS = 2000

_WHITE_SPACE = " \t\n\v\f\r"
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"
# Timings vary by this many seconds between runs, so it is the floor for a rule's estimated cost.
_MIN_SECONDS = 0.005


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def _size(items: Column) -> Column:
    return F.size(items).cast("long")


def _count_chars(text: Column, ascii_chars: str) -> Column:
    """Count the characters of ``text`` that are in ``ascii_chars``."""
    remaining = text
    for char in ascii_chars:
        remaining = F.replace(remaining, F.lit(char))
    return (F.octet_length(text) - F.octet_length(remaining)).cast("long")


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def word_chars(text: Column) -> Column:
    """Count the code points in ``text``, excluding ASCII whitespace."""
    return F.length(text) - _count_chars(text, _WHITE_SPACE)


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))


def _count_duplicates(items: Column) -> Column:
    return _size(items) - _size(F.array_distinct(items))


def repeat_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """Count the words covered by repeated ``window``-word n-grams, compared by 64-bit hash."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_key, next_key = (
                F.get(sorted_entries, index + offset)["key"] for offset in (-1, 1)
            )
            return entry["key"].eqNullSafe(prev_key) | entry["key"].eqNullSafe(next_key)

        return F.sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, index: F.least(
                start - F.get(starts, index - 1), F.lit(window)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_repeated_words(keys: Column) -> Column:
        entries = F.transform(
            keys, lambda key, index: F.struct(key.alias("key"), index.alias("start"))
        )
        starts = bind_once(F.sort_array(entries), find_duplicate_starts)
        return F.when(
            _count_duplicates(keys) > 0, bind_once(starts, count_covered_words)
        ).otherwise(0)

    def hash_ngrams(word_hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(word_hashes) - window + 1)
        return F.transform(
            starts, lambda start: F.xxhash64(F.slice(word_hashes, start, window))
        )

    keys = bind_once(F.transform(words, lambda word: F.xxhash64(word)), hash_ngrams)
    return (
        F.when(F.size(words) > window, bind_once(keys, count_repeated_words))
        .otherwise(0)
        .cast("long")
    )


def with_text_metrics(docs_df: DataFrame) -> DataFrame:
    """Add five metrics computed over the full ``text`` (all 0 for null), and ``base_failed``.

    The metrics are ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (occurrences of
    ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words in repeated 8-grams). ``base_failed`` is true if the text has fewer
    than 20 words or more than 30% of them are repeated.
    """
    text = sanitize_text("text")
    metric_fns: dict[str, Callable[[Column], Column]] = {
        "n_words": _size,
        "word_chars": lambda _: word_chars(text),
        "n_symbols": lambda _: _count_chars(text, _SYMBOLS),
        "n_dup_lines": lambda _: bind_once(_non_blank_lines(text), _count_duplicates),
        "n_repeat_words": repeat_words,
    }
    metrics = bind_once(
        split_words(text),
        lambda words: F.struct(
            *[metric_fn(words).alias(name) for name, metric_fn in metric_fns.items()]
        ),
    )
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return with_struct_fields(docs_df, metrics, list(metric_fns)).withColumn(
        "base_failed", base_failed
    )


class QualityRule(NamedTuple):
    """A named rule whose ``rejects`` predicate takes a non-null text and its array of words."""

    name: str
    rejects: Callable[[Column, Column], Column]


def _line_fraction(text: Column, count_fn: Callable[[Column], Column]) -> Column:
    return bind_once(
        _non_blank_lines(text),
        lambda lines: F.try_divide(count_fn(lines), _size(lines)),
    )


def _matching_line_fraction(text: Column, pattern: str) -> Column:
    return _line_fraction(
        text, lambda lines: _size(F.filter(lines, lambda line: line.rlike(pattern)))
    )


BASE_RULES = (
    QualityRule("too_short", lambda text, words: _size(words) < MIN_WORDS),
    QualityRule(
        "repeated_passages",
        lambda text, words: 100 * repeat_words(words)
        > MAX_REPEAT_PERCENT * _size(words),
    ),
)
# Adapted from the web text filters of Rae et al. (2021), limited to language-independent rules.
STYLE_RULES = (
    QualityRule(
        "symbols", lambda text, words: _count_chars(text, _SYMBOLS) > 0.2 * _size(words)
    ),
    QualityRule(
        "word_length",
        lambda text, words: ~F.try_divide(word_chars(text), _size(words)).between(
            2.5, 15
        ),
    ),
    QualityRule(
        "capitals",
        lambda text, words: _count_matches(text, r"\p{Lu}{2,}") > 0.5 * _size(words),
    ),
    QualityRule(
        "numbers",
        lambda text, words: _count_matches(text, r"[0-9]+") > 0.5 * _size(words),
    ),
    QualityRule(
        "repeated_lines",
        lambda text, words: _line_fraction(text, _count_duplicates) > 0.5,
    ),
    QualityRule(
        "bullets",
        lambda text, words: _matching_line_fraction(text, r"^\s*[-*•‣▪]\s") > 0.9,
    ),
    QualityRule(
        "teasers",
        lambda text, words: _matching_line_fraction(text, r"(\.\.\.|…)\s*$") > 0.3,
    ),
)


class RuleEstimate(NamedTuple):
    """The fraction of the sample that a rule rejects on its own, and its evaluation time."""

    rule: QualityRule
    selectivity: float
    seconds: float


def estimate_rules(
    docs_df: DataFrame, rules: Sequence[QualityRule], sample_docs: int = SAMPLE_DOCS
) -> list[RuleEstimate]:
    """Profile each rule on about ``sample_docs`` rows sampled from the whole DataFrame."""
    fraction = min(1.0, sample_docs / max(1, docs_df.count()))
    texts_df = (
        docs_df.select(sanitize_text("text").alias("text"))
        .sample(fraction, seed=0)
        .repartition(4)
    )
    with cached(texts_df.withColumn("words", split_words(F.col("text")))) as sample_df:

        def profile_predicate(predicate: Column) -> tuple[float, float]:
            """Return the selectivity and the faster of two timings, as the first includes codegen."""
            runs = []
            for _ in range(2):
                start_time = time.perf_counter()
                rejection_rate = sample_df.agg(
                    F.avg(predicate.eqNullSafe(True).cast("int"))
                ).first()[0]
                runs.append((rejection_rate or 0.0, time.perf_counter() - start_time))
            return min(runs)

        _, overhead = profile_predicate(F.octet_length("text") < F.size("words"))
        runs = [
            profile_predicate(rule.rejects(F.col("text"), F.col("words")))
            for rule in rules
        ]
    return [
        RuleEstimate(rule, selectivity, max(_MIN_SECONDS, seconds - overhead))
        for rule, (selectivity, seconds) in zip(rules, runs)
    ]


def order_rules_by_efficiency(estimates: Sequence[RuleEstimate]) -> list[QualityRule]:
    """Sort rules by descending rejections per second, breaking ties by lowest cost."""
    ranked = sorted(
        estimates,
        key=lambda estimate: (
            -estimate.selectivity / estimate.seconds,
            estimate.seconds,
        ),
    )
    return [estimate.rule for estimate in ranked]


def first_rejecting_rule(text: Column, rules: Sequence[QualityRule]) -> Column:
    """Return the name of the first rule that rejects ``text``, or null. Later rules are skipped."""

    def evaluate_rules(words: Column) -> Column:
        rejections = [F.when(rule.rejects(text, words), rule.name) for rule in rules]
        return F.coalesce(*rejections, F.lit(None).cast("string"))

    return bind_once(split_words(text), evaluate_rules)


def with_quality_verdict(
    docs_df: DataFrame,
    rules: Sequence[QualityRule] = BASE_RULES + STYLE_RULES,
    sample_docs: int = SAMPLE_DOCS,
) -> DataFrame:
    """Add ``kept`` (true if no rule rejects the full ``text``) and ``rejected_by`` (the rule name).

    Null text is treated as empty. If several rules would reject a text, the one reported depends on
    the profiled rule order. All rows, including duplicates, are returned with their other columns;
    an existing column with the same name as an added one is overwritten. Empty input yields an
    empty DataFrame.
    """
    ordered_rules = order_rules_by_efficiency(
        estimate_rules(docs_df, rules, sample_docs)
    )
    verdict = F.struct(
        first_rejecting_rule(sanitize_text("text"), ordered_rules).alias("rejected_by")
    )
    return with_struct_fields(docs_df, verdict, ["rejected_by"]).withColumn(
        "kept", F.isnull("rejected_by")
    )
