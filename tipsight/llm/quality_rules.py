"""Quality rules whose cutoffs have a statistical guarantee on the false rejection rate.

Two base rules are fixed. The cutoffs of the others are selected per stratum on labelled holdout
documents, from the candidates that pass an exact binomial test (Angelopoulos et al., "Learn then
Test", 2021).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tipsight.llm.columns import (
    WORD_PATTERN,
    filter_preserving_columns,
    let,
    look_up,
    make_struct,
    bloom_prefilter,
    unused_column_name,
    text_or_empty,
    with_struct_fields,
)
from tipsight.operators.frames import explode_records
from tipsight.operators.joins import sort_merge_join
from tipsight.sources.storage import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOL_PATTERN = "[#*$%&|<>]"
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)

# Signals are quantized to hundredths and clamped to [-100, 100] to bound the histogram size.
_STEPS_PER_UNIT = 100
_MAX_STEP = 10_000


@dataclass(frozen=True)
class Rule:
    """Rejects documents whose `signal`, an SQL expression over their counts, exceeds a cutoff.

    The risk budget is split across rules by `weight`. A higher weight requires fewer labels.
    """

    name: str
    signal: str
    weight: float = 1.0

    def step(self) -> Column:
        """Quantize the signal to the cutoff grid. A null signal maps to the lowest step."""
        step = F.ceil(F.expr(self.signal) * _STEPS_PER_UNIT)
        return F.least(F.greatest(step, F.lit(-_MAX_STEP)), F.lit(_MAX_STEP))


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", weight=6.0),
    Rule("long_words", "try_divide(word_chars, n_words)"),
    Rule("short_words", "-try_divide(word_chars, n_words)"),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)"),
    Rule("repeated_phrases", "try_divide(n_repeat_words, n_words)"),
)


def with_text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts used by the rules, computed over the full text. Null text is treated as empty.

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (`SYMBOL_PATTERN` matches);
    - `n_lines` (lines containing a word) and `n_dup_lines` (those duplicating an earlier line);
    - `n_repeat_words`, the number of words covered by trigrams that occur more than once;
    - `base_failed`, true if under `MIN_WORDS` words or over `MAX_REPEAT_PERCENT` repeated words.

    Counting dominates the cost. To reuse materialized counts instead of the text, pass
    `text_col=None` to `select_cutoffs` and `apply_rules`.
    """
    text = text_or_empty(text_col)

    def build_counts(words: Column, lines: Column) -> Column:
        fields = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > 3, _count_repeated_words(words)
            ).otherwise(0),
        }
        return make_struct(
            **{name: count.cast("long") for name, count in fields.items()}
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts_df = with_struct_fields(
        docs,
        let(
            all_words,
            lambda words: let(all_lines, lambda lines: build_counts(words, lines)),
        ),
    )
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    return counts_df.withColumn("base_failed", (n_words < MIN_WORDS) | is_repetitive)


def select_cutoffs(
    docs: DataFrame,
    labels: DataFrame,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rejection_cost: float = 20.0,
    rules: Sequence[Rule] = RULES,
    stratum_col: str = "lang",
    id_col: str = "doc_id",
    text_col: str | None = "text",
    label_col: str = "quality",
) -> DataFrame:
    """Select a `cutoff` per `stratum` and `rule`, and return it with its test statistics.

    If the labelled documents are a random sample, then with probability `confidence`, in all strata
    at once, the rules together reject at most `max_false_rejection` of the good documents that pass
    the base rules. A Bonferroni correction is applied across rules and strata. Each rule's cutoffs
    are nested, so fixed-sequence testing applies and no further correction is needed.

    Of the cutoffs that pass the test, the one with the highest gain is selected: each rejected bad
    document adds 1 and each rejected good one subtracts `rejection_cost`. Ties go to the highest
    cutoff. A rule with no positive gain, or whose stratum has too few labels for any cutoff to
    pass, produces no row and rejects nothing.

    Label 1 is good and 0 is bad; other labels and null ids are ignored, and a document with both
    labels is treated as good. Rows are deduplicated by id within each stratum. Null is a separate
    stratum. Text is never shuffled, regardless of the number of labels.
    """
    if not (0 < max_false_rejection < 1 and 0.5 < confidence < 1):
        raise ValueError(
            "max_false_rejection must lie in (0, 1) and confidence in (0.5, 1)"
        )
    holdout = materialize(
        _compute_holdout_signals(
            docs, labels, rules, stratum_col, id_col, text_col, label_col
        )
    )
    num_strata = max(1, holdout.select("stratum").distinct().count())
    total_weight = sum(rule.weight for rule in rules)
    rule_records = explode_records(
        {
            "rule": rule.name,
            "share": rule.weight / total_weight,
            "step": F.col("steps")[i],
        }
        for i, rule in enumerate(rules)
    )
    histogram = (
        holdout.select("stratum", "good", rule_records)
        .groupBy("stratum", "rule", "share", "step")
        .agg(
            F.count_if("good").alias("n_good"),
            F.count_if(~F.col("good")).alias("n_bad"),
        )
    )
    rule_window = Window.partitionBy("stratum", "rule")
    cumulative_window = rule_window.orderBy(F.desc("step"))
    candidates = histogram.withColumns(
        {
            "good_documents": F.sum("n_good").over(rule_window),
            "good_rejected": F.sum("n_good").over(cumulative_window),
            "bad_rejected": F.sum("n_bad").over(cumulative_window),
            "is_loosest": F.row_number().over(cumulative_window) == 1,
            "risk": F.col("share") * max_false_rejection,
            "level": F.col("share") * (1 - confidence) / num_strata,
        }
    )
    max_errors = max_allowed_errors(
        F.col("good_documents"), F.col("risk"), F.col("level")
    )
    gain = F.col("bad_rejected") - rejection_cost * F.col("good_rejected")
    best_candidates = (
        candidates.withColumn(
            "allowed", F.max(F.when(F.col("is_loosest"), max_errors)).over(rule_window)
        )
        .filter((F.col("good_rejected") <= F.col("allowed")) & (gain > 0))
        .withColumn(
            "place",
            F.row_number().over(rule_window.orderBy(gain.desc(), F.desc("step"))),
        )
        .filter(F.col("place") == 1)
    )
    cutoff = ((F.col("step") - 1) / _STEPS_PER_UNIT).alias("cutoff")
    stat_cols = [
        "good_documents",
        "good_rejected",
        "allowed",
        "bad_rejected",
        "risk",
        "level",
    ]
    return materialize(best_candidates.select("stratum", "rule", cutoff, *stat_cols))


def apply_rules(
    docs: DataFrame,
    cutoffs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stratum_col: str = "lang",
    text_col: str | None = "text",
) -> DataFrame:
    """Add the `with_text_counts` columns, a `failed_rules` array and a `kept` flag.

    Rows are evaluated independently, and a signal equal to its cutoff passes. Only the base rules
    apply to strata without cutoffs. Empty input gives empty output, and existing columns with the
    same names are overwritten. Text is not shuffled as long as the cutoffs can be broadcast.
    """
    cutoffs_by_stratum = cutoffs.groupBy("stratum").agg(
        *(
            F.max(F.when(F.col("rule") == r.name, F.col("cutoff"))).alias(r.name)
            for r in rules
        )
    )
    cutoffs_col = unused_column_name(docs, "cutoffs")
    joined_df = look_up(docs, F.col(stratum_col), cutoffs_by_stratum, cutoffs_col)
    counts_df = joined_df if text_col is None else with_text_counts(joined_df, text_col)
    failures = [
        F.when(rule.step() / _STEPS_PER_UNIT > F.col(cutoffs_col)[rule.name], rule.name)
        for rule in rules
    ]
    evaluated_df = counts_df.withColumn(
        "failed_rules", F.array_compact(F.array(*failures))
    ).drop(cutoffs_col)
    return evaluated_df.withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    )


def filter_by_rules(
    docs: DataFrame,
    cutoffs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stratum_col: str = "lang",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that pass `apply_rules`, with their columns unchanged."""
    return filter_preserving_columns(
        docs,
        [stratum_col, text_col],
        lambda df: apply_rules(df, cutoffs, rules, stratum_col, text_col).filter(
            "kept"
        ),
    )


def max_allowed_errors(trials: Column, risk: Column, alpha: Column) -> Column:
    """Return the maximum error count in `trials` that certifies a rate below `risk`, or -1 if none.

    This is the largest k with P(Binomial(trials, risk) <= k) <= alpha, for a significance level
    `alpha` below 0.5: the largest count whose Clopper-Pearson upper bound is at most `risk`.
    """

    def accumulate_cdf(acc: Column, errors: Column) -> Column:
        cdf = acc["tail"] + F.exp(acc["log_term"])
        pmf_ratio = (trials - errors) / (errors + 1) * risk / (1 - risk)
        return make_struct(
            log_term=acc["log_term"] + F.log(pmf_ratio),
            tail=cdf,
            allowed=F.when(cdf <= alpha, errors).otherwise(acc["allowed"]),
        )

    initial = make_struct(
        log_term=trials * F.log1p(-risk), tail=0.0, allowed=F.lit(-1).cast("long")
    )
    return F.aggregate(
        F.sequence(F.lit(0), F.floor(trials * risk)), initial, accumulate_cdf
    )["allowed"]


def _compute_holdout_signals(
    docs: DataFrame,
    labels: DataFrame,
    rules: Sequence[Rule],
    stratum_col: str,
    id_col: str,
    text_col: str | None,
    label_col: str,
) -> DataFrame:
    """Compute the signals of each labelled document that passes the base rules.

    Documents are Bloom-filtered on the labelled ids and counted map-side, so only their signals
    are shuffled for the join with the labels.
    """
    input_cols = COUNT_COLUMNS if text_col is None else [F.col(text_col).alias("text")]
    input_df = docs.select(
        F.col(id_col).alias("id"), F.col(stratum_col).alias("stratum"), *input_cols
    )
    label_id = F.col(id_col).try_cast(input_df.schema["id"].dataType)
    valid_labels = labels.select(
        label_id.alias("id"), F.col(label_col).try_cast("double").alias("label")
    )
    valid_labels = valid_labels.filter(F.col("label").isin(0, 1))
    deduped_labels = valid_labels.groupBy("id").agg((F.max("label") == 1).alias("good"))

    prefiltered_df = bloom_prefilter(input_df, valid_labels, "id")
    counts_df = prefiltered_df if text_col is None else with_text_counts(prefiltered_df)
    passed_df = counts_df.filter(~F.col("base_failed"))
    steps = F.array(*(F.max(rule.step()) for rule in rules)).alias("steps")
    return sort_merge_join(
        passed_df.groupBy("id", "stratum").agg(steps), deduped_labels, "id"
    ).drop("id")


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated trigrams. Candidates are matched by hash, then verified by text."""

    def get_trigram(pos: Column) -> list[Column]:
        return [words[pos], words[pos + 1], words[pos + 2]]

    def pack_hash_and_position(pos: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_trigram(pos)), 31).bitwiseOR(pos)

    def resolve_trigram(packed: Column) -> Column:
        pos = packed.bitwiseAND((1 << 31) - 1).cast("int")
        return make_struct(phrase=F.concat_ws(" ", *get_trigram(pos)), start=pos)

    packed_hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3), pack_hash_and_position
    )
    candidates = _filter_to_duplicates(
        packed_hashes, lambda packed: F.shiftright(packed, 31)
    )
    duplicates = _filter_to_duplicates(
        F.transform(candidates, resolve_trigram), lambda trigram: trigram["phrase"]
    )
    positions = F.flatten(
        F.transform(duplicates["start"], lambda pos: F.array(pos, pos + 1, pos + 2))
    )
    return F.size(F.array_distinct(positions))


def _filter_to_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Items must sort primarily by that key."""

    def is_duplicate(sorted_items: Column, item: Column, i: Column) -> Column:
        return key(item).isin(
            key(F.get(sorted_items, i - 1)), key(F.get(sorted_items, i + 1))
        )

    return let(
        F.sort_array(items),
        lambda sorted_items: F.filter(
            sorted_items, lambda item, i: is_duplicate(sorted_items, item, i)
        ),
    )
