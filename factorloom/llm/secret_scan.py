"""Detect and redact credentials in text using only Spark SQL functions, without shuffling the text.

Three regular expressions match secrets with a recognisable format. Character models also flag long tokens
that are far more likely to be random strings than words or identifiers.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from factorloom.functions.sql import with_columns, double, select_columns, text
from factorloom.llm.arrays import let, prefix_scan, string_array
from factorloom.llm.batches import ID_ONLY, TEXT_EXPR
from factorloom.llm.carried import PassthroughColumns
from factorloom.llm.character_models import CharacterModels

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "random")

# Patterns for an assignment to a credential-like name, a cloud access key ID, and a long hex string.
_ASSIGNMENT_PATTERN = text(
    r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS_KEY_PATTERN = text("AKIA[A-Z0-9]{16,}")
_HEX_PATTERN = text("[0-9a-f]{24,}")
_MIN_ASSIGNED_LENGTH = 6
_MIN_DISTINCT_CHARS = 6


@dataclass(frozen=True)
class RandomTokenRule:
    """Flags tokens of at least ``min_length`` base64 or base64url characters whose natural log-likelihood ratio
    under ``models`` exceeds ``min_evidence``. Plain numbers and placeholders like ``xxxx`` are never flagged.
    """

    models: CharacterModels
    min_length: int = 16
    min_evidence: float = 10.0


def find_secrets(
    docs: DataFrame,
    token_rule: RandomTokenRule,
    keep: Sequence[str] = ID_ONLY,
    with_names: bool = False,
) -> DataFrame:
    """Return the ``secrets`` in each full text: their ``kind``, ``start`` and exclusive ``end`` in code points.

    Spans are sorted by start offset, then in ``KINDS`` order. An assignment's span covers only its value,
    or the whole match including the name if ``with_names`` is set. Spans from different patterns may overlap,
    but a random token contained in an earlier span is omitted. The output has one row per input row; NULL
    or empty text has no secrets.
    """
    return select_columns(
        docs,
        *PassthroughColumns(keep, ["secrets"]).names,
        secrets=_secrets_expr(token_rule, with_names),
    )


def redact_secrets(
    docs: DataFrame,
    token_rule: RandomTokenRule,
    keep: Sequence[str] = ID_ONLY,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace the secrets in ``text`` and add ``n_secrets``. Overlapping spans share one placeholder.

    Text without secrets, including NULL and empty text, is returned unchanged.
    """
    # UTF-32 is fixed-width, so a substring can be extracted without scanning the preceding characters.
    substring_template = "decode(concat(X'0000FEFF', substr(wide, 4 * {0} + 1, 4 * ({1} - {0}))), 'UTF-32')"
    redacted_segment = f"concat({substring_template.format('nvl(get(reached, at - 1), 0)', 'secret.start')}, {text(placeholder)})"
    segments = f"transform(secrets, (secret, at) -> IF(secret.start < get(reached, at - 1), '', {redacted_segment}))"
    concatenated = f"concat(array_join({segments}, ''), {substring_template.format('element_at(reached, -1)', 'length(text)')})"
    redacted_text = let(
        "wide",
        "encode(text, 'UTF-32')",
        let("reached", _running_max_end("secrets"), concatenated),
    )
    passthrough = PassthroughColumns(keep, ["text", "n_secrets"])
    scanned = find_secrets(
        passthrough.hide(docs, text=TEXT_EXPR),
        token_rule,
        [*passthrough.aliases, "text"],
    )
    return passthrough.restore(
        with_columns(
            scanned,
            text=f"IF(size(secrets) = 0, text, {redacted_text})",
            n_secrets="size(secrets)",
        )
    )


def _secrets_expr(token_rule: RandomTokenRule, with_names: bool) -> str:
    span_length = f"IF(value >= {_MIN_ASSIGNED_LENGTH}, {'length(hit)' if with_names else 'value'}, 0)"
    assignment_length = let(
        "value", f"length(regexp_extract(hit, {_ASSIGNMENT_PATTERN}, 2))", span_length
    )
    log_likelihood_ratio = token_rule.models.log_likelihood_ratio("replace(hit, '=')")
    has_varied_chars = f"hit RLIKE '[A-Za-z]' AND size(array_distinct(split(hit, ''))) >= {_MIN_DISTINCT_CHARS}"
    is_random = f"{has_varied_chars} AND {log_likelihood_ratio} > {double(token_rule.min_evidence)}"
    span_exprs = [
        _match_spans("assign", _ASSIGNMENT_PATTERN, assignment_length),
        _match_spans("access", _ACCESS_KEY_PATTERN, "length(hit)"),
        _match_spans("hex", _HEX_PATTERN, "length(hit)"),
        _match_spans(
            "random",
            text(f"[A-Za-z0-9+/_-]{{{token_rule.min_length},}}={{0,2}}"),
            f"IF({is_random}, length(hit), 0)",
        ),
    ]
    should_report = (
        f"span.rank < {len(BASE_KINDS)} OR span.end > nvl(get(reached, at - 1), 0)"
    )
    reported_spans = let(
        "reached",
        _running_max_end("spans"),
        f"filter(spans, (span, at) -> {should_report})",
    )
    secret_struct = f"named_struct('kind', {string_array(KINDS)}[span.rank], 'start', span.start, 'end', span.end)"
    sorted_secrets = let(
        "spans",
        f"sort_array(concat({', '.join(span_exprs)}))",
        f"transform({reported_spans}, span -> {secret_struct})",
    )
    return let("content", f"nvl({TEXT_EXPR}, '')", sorted_secrets)


def _match_spans(kind: str, pattern: str, secret_length: str) -> str:
    """Build SQL for a pattern's spans in ``content``, each covering the last ``secret_length`` characters of a ``hit``.

    Spark doesn't return match offsets, so they are computed as a prefix sum of the match and gap lengths.
    """
    gaps = f"slice(split(content, {pattern}), 1, size(hits))"
    end_offsets = prefix_scan(
        f"zip_with({gaps}, hits, (gap, hit) -> length(gap) + length(hit))", "{} + {}"
    )
    span_struct = (
        f"named_struct('start', stop - n, 'rank', {KINDS.index(kind)}, 'end', stop)"
    )
    non_empty_spans = f"filter(zip_with({end_offsets}, lengths, (stop, n) -> {span_struct}), span -> span.start < span.end)"
    spans = let(
        "lengths",
        f"transform(hits, hit -> {secret_length})",
        f"IF(array_max(lengths) > 0, {non_empty_spans}, array())",
    )
    return let("hits", f"regexp_extract_all(content, {pattern}, 0)", spans)


def _running_max_end(spans: str) -> str:
    """Build SQL for the running maximum end offset of a sorted array of spans."""
    return prefix_scan(f"{spans}.end", "greatest({}, {})")
