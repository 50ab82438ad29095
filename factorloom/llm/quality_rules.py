"""Quality rules with cutoffs calibrated to bound the false rejection rate.

The method is learn-then-test (Angelopoulos et al., 2021). One fold of the labelled documents is used to
propose increasingly strict candidate sets of cutoffs per stratum. The remaining good documents are held
out to compute an exact binomial upper bound on each candidate's false rejection rate. Each stratum uses
the strictest candidate whose bound is within the limit. Candidates are nested, so testing them in order
is a fixed-sequence test. A Bonferroni correction is applied across strata.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import udf

from factorloom.functions.sql import (
    aggregate,
    with_columns,
    double,
    select_columns,
    quoted,
    text,
)
from factorloom.llm.arrays import let, string_array
from factorloom.llm.batches import ID_ONLY, map_column
from factorloom.llm.carried import PassthroughColumns
from factorloom.llm.kernels.binomial import upper_confidence_bound
from factorloom.llm.kernels.text_signals import quality_counts
from factorloom.llm.labels import resolve_quality_labels
from factorloom.operators.joins import GroupStats
from factorloom.sources.scratch import materialize

BASE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
EXTRA_COUNT_COLUMNS = ("n_lines", "n_capitals", "n_echo_words")
BASE_FAILED_CONDITION = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

_CUTOFF_STEPS = 64
_DISABLED_STEP = _CUTOFF_STEPS + 1
# Each candidate uses the most lenient cutoffs that achieve this fraction of each rule's maximum gain.
_CANDIDATE_LEVELS = (0.25, 0.5, 0.75, 0.9, 0.97, 1.0)


@dataclass(frozen=True)
class QualityRule:
    """Rejects a document whose ``signal``, a SQL expression over its counts, exceeds a cutoff in [0, ``highest``]."""

    name: str
    signal: str
    highest: float = 1.0


RULES = (
    QualityRule("symbols", "n_symbols / n_words", highest=2),
    QualityRule("capitals", "n_capitals / word_chars"),
    QualityRule("duplicate_lines", "n_dup_lines / n_lines"),
    QualityRule("repeated_passages", "n_repeat_words / n_words"),
    QualityRule("echoed_words", "n_echo_words / n_words"),
    QualityRule("long_words", "word_chars / n_words", highest=32),
)


@dataclass(frozen=True)
class RiskLimit:
    """With probability ``confidence``, the rules reject at most a ``false_rejection`` fraction of the good
    documents that pass the base filter, in all strata simultaneously.

    Candidate cutoffs are fitted on ``proposal_share`` of the good documents and all bad ones. Rejecting
    a good document costs ``loss_ratio`` times as much as keeping a bad one. Neither setting affects
    the guarantee.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95
    proposal_share: float = 0.3
    loss_ratio: float = 20.0

    def __post_init__(self) -> None:
        if not all(
            0 < value < 1
            for value in (self.false_rejection, self.confidence, self.proposal_share)
        ):
            raise ValueError(
                "false_rejection, confidence and proposal_share must lie between 0 and 1"
            )


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    strata: Sequence[str] = ("lang",),
    limit: RiskLimit = RiskLimit(),
    rules: Sequence[QualityRule] = RULES,
    keep: Sequence[str] = ID_ONLY,
) -> DataFrame:
    """Compute text statistics once, calibrate cutoffs on the labelled documents, and apply them to all.

    Returns one row per input row, with its counts, ``base_failed``, ``kept``, the failed rules in
    ``rejected_by`` and its stratum's ``risk_bound``. A NULL or empty text has no words and fails the base
    filter. Long texts are not truncated. NULL is a separate stratum. A row with a NULL id has no label,
    but is still evaluated. A signal equal to its cutoff passes. A stratum with too few labels for the
    guarantee uses only the base filter and has a NULL bound.
    """
    text_stats = materialize(
        compute_text_stats(docs, keep=list(dict.fromkeys([*keep, "doc_id", *strata])))
    )
    evaluated = apply_cutoffs(
        text_stats,
        calibrate_cutoffs(text_stats, labels, strata, limit, rules),
        strata,
        rules,
    )
    result_columns = [
        *BASE_COUNT_COLUMNS,
        "base_failed",
        "kept",
        *EXTRA_COUNT_COLUMNS,
        "rejected_by",
        "risk_bound",
    ]
    return select_columns(
        evaluated, *PassthroughColumns(keep, result_columns).names, *result_columns
    )


def compute_text_stats(docs: DataFrame, keep: Sequence[str] = ID_ONLY) -> DataFrame:
    """Compute the counts used by the quality rules over each full text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_symbols`` counts
    ``#*$%&|<>``, and ``n_capitals`` counts A-Z. ``n_lines`` counts non-blank lines, and ``n_dup_lines``
    those that duplicate an earlier line. ``n_repeat_words`` counts words within a repeated eight-word
    sequence, and ``n_echo_words`` counts words equal to the preceding word.
    """
    return map_column(
        docs,
        quality_counts,
        dict.fromkeys([*BASE_COUNT_COLUMNS, *EXTRA_COUNT_COLUMNS], "bigint"),
        keep,
    )


def calibrate_cutoffs(
    text_stats: DataFrame,
    labels: DataFrame,
    strata: Sequence[str] = ("lang",),
    limit: RiskLimit = RiskLimit(),
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Return one row per ``stratum`` that meets the risk limit, with per-rule ``cutoffs`` and holdout statistics.

    A rule that rejects no bad documents has no cutoff. Duplicate rows are counted once.
    """
    base_passed = text_stats.filter(f"NOT ({BASE_FAILED_CONDITION})")
    features = select_columns(
        base_passed,
        "doc_id",
        stratum=_stratum_key(strata),
        signals=_signal_array(rules),
    )
    holdout_condition = (
        f"is_good AND pmod(xxhash64(doc_id), 1000) >= {1000 * limit.proposal_share}"
    )
    samples = materialize(
        with_columns(
            resolve_quality_labels(labels).matching(features),
            held_out=holdout_condition,
        ).distinct()
    )
    candidates = GroupStats(
        _propose_cutoffs(samples.filter("NOT held_out"), limit, rules), ["stratum"]
    )
    trials = candidates.attach(samples.filter("held_out")).selectExpr(
        "stratum", "signals", "inline(ladder)"
    )
    rejection_counts = aggregate(
        trials,
        ["stratum", "rung", "cutoffs"],
        n_held_out="count(*)",
        n_rejected="count_if(array_contains(zip_with(signals, cutoffs, (s, c) -> s > c), true))",
    )
    alpha = (1 - limit.confidence) / max(candidates.n_groups, 1)
    upper_bound_udf = udf(
        lambda n_rejected, n_held_out: upper_confidence_bound(
            n_rejected, n_held_out, alpha
        ),
        "double",
    )
    with_bounds = materialize(rejection_counts).withColumn(
        "risk_bound", upper_bound_udf("n_rejected", "n_held_out")
    )
    within_limit = with_bounds.filter(f"risk_bound <= {double(limit.false_rejection)}")
    result_struct = "struct(cutoffs, n_held_out, n_rejected, risk_bound)"
    strictest = aggregate(
        within_limit, ["stratum"], best=f"max_by({result_struct}, rung)"
    )
    cutoffs_by_rule = (
        f"map_from_arrays({string_array(rule.name for rule in rules)}, cutoffs)"
    )
    return with_columns(strictest.select("stratum", "best.*"), cutoffs=cutoffs_by_rule)


def apply_cutoffs(
    text_stats: DataFrame,
    calibration: DataFrame,
    strata: Sequence[str] = ("lang",),
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Add pass/fail columns to ``text_stats`` using a new or previously saved calibration."""
    passthrough = PassthroughColumns(
        text_stats.columns, ["base_failed", "kept", "rejected_by", "risk_bound"]
    )
    signals = {
        f"signal{index}": f"IF({BASE_FAILED_CONDITION}, NULL, {rule.signal})"
        for index, rule in enumerate(rules)
    }
    aliased = passthrough.hide(
        text_stats,
        stratum=_stratum_key(strata),
        base_failed=BASE_FAILED_CONDITION,
        **signals,
    )
    with_cutoffs = GroupStats(calibration, ["stratum"]).attach(aliased)
    rule_names = [text(rule.name) for rule in rules]
    violations = [
        f"IF({signal} > cutoffs[{name}], {name}, NULL)"
        for signal, name in zip(signals, rule_names, strict=True)
    ]
    reasons = f"IF(base_failed, 'base', concat_ws(',', {', '.join(violations)}))"
    return passthrough.restore(
        with_columns(with_cutoffs, kept=f"{reasons} = ''", rejected_by=reasons)
    )


def _propose_cutoffs(
    samples: DataFrame, limit: RiskLimit, rules: Sequence[QualityRule]
) -> DataFrame:
    """Return each stratum's candidates in ``ladder``, with one cutoff per rule. A higher ``rung`` is at least as strict."""
    step_sizes = (
        f"array({', '.join(double(rule.highest / _CUTOFF_STEPS) for rule in rules)})"
    )
    signals = samples.selectExpr(
        "stratum", "is_good", "posexplode(signals) AS (rule, signal)"
    )
    bin_gain = (
        f"sum(IF(is_good, {double(-limit.loss_ratio / limit.proposal_share)}, 1))"
    )
    binned = with_columns(
        signals, level=f"least(ceil(signal / {step_sizes}[rule]), {_DISABLED_STEP})"
    )
    histogram = aggregate(
        binned, ["stratum", "rule", "level"], worth=f"bigint({bin_gain})"
    )

    gain_above_step = "aggregate(cells, 0L, (gain, cell) -> gain + IF(cell.level > step, cell.worth, 0))"
    gains_by_step = let(
        "cells",
        "collect_list(struct(level, worth))",
        f"transform(sequence(0, {_DISABLED_STEP}), step -> {gain_above_step})",
    )
    gains = with_columns(
        aggregate(histogram, ["stratum", "rule"], gains=gains_by_step),
        best="array_max(gains)",
    )

    lenient_steps = [
        f"array_max(filter(sequence(0, {_DISABLED_STEP}), step -> gains[step] >= {fraction} * best))"
        for fraction in _CANDIDATE_LEVELS
    ]
    # The strictest candidate is the midpoint of the gap between the good and bad documents, if there is one.
    midpoint_step = f"IF(best = 0, {_DISABLED_STEP}, ({lenient_steps[-1]} + array_position(gains, best)) div 2)"
    candidate_steps = gains.selectExpr(
        "stratum",
        "rule",
        f"posexplode(array({', '.join(lenient_steps)}, {midpoint_step})) AS (rung, step)",
    )
    cutoffs = with_columns(
        candidate_steps,
        cutoff=f"IF(step < {_DISABLED_STEP}, step * {step_sizes}[rule], NULL)",
    )
    candidates = aggregate(
        cutoffs,
        ["stratum", "rung"],
        cutoffs="sort_array(collect_list(struct(rule, cutoff))).cutoff",
    )
    return aggregate(
        candidates, ["stratum"], ladder="collect_list(struct(rung, cutoffs))"
    )


def _stratum_key(strata: Sequence[str]) -> str:
    return f"struct({', '.join(map(quoted, strata)) or 'true AS everything'})"


def _signal_array(rules: Sequence[QualityRule]) -> str:
    return f"array({', '.join(f'double({rule.signal})' for rule in rules)})"
