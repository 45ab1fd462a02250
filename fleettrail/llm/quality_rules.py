"""Heuristic quality filters for short, repetitive and symbol-heavy documents."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, size, when

from fleettrail.llm.repetition import COUNTS, SHARES, measure_repetition
from fleettrail.llm.tasks import with_text_columns
from fleettrail.llm.text import Words

# Maximum allowed ratios, from Rae et al. (2021), "Scaling Language Models", A.1.1.
DEFAULT_LIMITS = {
    "symbols_per_word": 0.10,
    "dup_line_share": 0.30,
    "dup_line_char_share": 0.20,
    "top_2gram_char_share": 0.20,
    "top_3gram_char_share": 0.18,
    "top_4gram_char_share": 0.16,
    "dup_5gram_char_share": 0.15,
    "dup_6gram_char_share": 0.14,
    "dup_7gram_char_share": 0.13,
    "dup_8gram_char_share": 0.12,
    "dup_9gram_char_share": 0.11,
    "dup_10gram_char_share": 0.10,
}

_METRICS_SCHEMA = ", ".join(
    [*(f"{name} bigint" for name in COUNTS), *(f"{name} double" for name in SHARES)]
)


@dataclass(frozen=True)
class QualityRules:
    """Base thresholds for word count and word repetition, plus upper limits for ratio metrics."""

    min_words: int = 50
    max_repeat_percent: int = 50
    limits: Mapping[str, float] = field(default_factory=DEFAULT_LIMITS.copy)

    def __post_init__(self):
        if unknown := set(self.limits) - set(SHARES):
            raise ValueError(f"no such shares: {sorted(unknown)}")


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add repetition metrics and pass/fail flags based on each row's full ``text``, without a shuffle.

    Words are split on ASCII whitespace and compared case-sensitively. The added columns are:

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines`` (non-blank), ``n_dup_lines`` (duplicates of an
      earlier line) and ``n_repeat_words`` (words in a repeated trigram, including its first occurrence);
    - the ratios listed in ``DEFAULT_LIMITS``. Characters covered by multiple n-grams are counted once,
      and an n-gram that occurs only once never counts as the top n-gram;
    - ``base_failed``, ``exceeded`` (the names of the ratios above their limits) and ``kept``.

    Rows are evaluated independently, so duplicates get identical results and other columns may be null.
    Null or empty text gets 0 for every metric and fails the word count check. Existing columns with the
    output names are overwritten, and empty input gives empty output.
    """
    with_metrics = with_text_columns(
        docs, lambda texts: measure_repetition(Words(texts)), _METRICS_SCHEMA
    )
    too_short = col("n_words") < rules.min_words
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    exceeded = array(
        *(when(col(name) > limit, name) for name, limit in rules.limits.items())
    )
    with_flags = with_metrics.withColumns(
        {
            "base_failed": too_short | too_repetitive,
            "exceeded": array_compact(exceeded.cast("array<string>")),
        }
    )
    return with_flags.withColumn("kept", ~col("base_failed") & (size("exceeded") == 0))
