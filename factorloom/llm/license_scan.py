"""Detect licences by sentence matching (German, Manabe and Inoue, 2010), using only Spark SQL.

Each text is split into sentences, and the licence-related ones are normalised and mapped to known sentence
identifiers. Ordered rules then match the sequence of identifiers. An unknown licence-related sentence in
the middle of a licence prevents a match, so a modified licence isn't mistaken for the original.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from factorloom.functions.sql import with_columns, with_column_once, text
from factorloom.llm.arrays import let, string_array
from factorloom.llm.batches import ID_ONLY, TEXT_EXPR
from factorloom.llm.carried import PassthroughColumns
from factorloom.llm.license_catalog import (
    CATEGORIES,
    LICENSE_KEYWORDS,
    PREAMBLE,
    RULES,
    SENTENCE_PATTERNS,
    UNKNOWN_LICENSE,
    LicenseRule,
)

_RESULT_COLUMNS = ("licenses", "category", "sentences", "n_unmatched")

# Split on a full stop (except after an abbreviation) or a line with no letters or digits.
# Other line breaks aren't boundaries, because notices are hard-wrapped.
_SENTENCE_END_PATTERN = text(
    r"\.(?<!\bv\.|\bver\.|\binc\.|\bltd\.)[\"')]?\s|\n[^\p{L}\p{N}\n]*+\n"
)


def find_licenses(
    docs: DataFrame,
    keep: Sequence[str] = ID_ONLY,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
) -> DataFrame:
    """Return each full text's ``licenses`` in order of first appearance, and their strictest ``category``.

    ``sentences`` lists the identifiers of the licence-related sentences, and ``n_unmatched`` counts those
    outside any recognised licence. The category is ``unknown`` if all are unmatched, and ``none`` if there
    are no such sentences, as for a NULL or empty text. Returns one row per input row, without a shuffle.
    """
    passthrough = PassthroughColumns(keep, _RESULT_COLUMNS)
    lowercased = with_column_once(
        passthrough.hide(docs, _text=TEXT_EXPR), "_text", "lower(nvl(_text, ''))"
    )
    with_sentence_ids = with_column_once(
        lowercased, "sentences", _match_sentence_ids("_text", sentence_patterns)
    )
    with_matches = with_column_once(
        with_sentence_ids, "_marks", f"IF(size(sentences) = 0, '', {_apply(rules)})"
    )

    rule_indices = "CAST(regexp_extract_all(_marks, '#([0-9]+)', 1) AS array<int>)"
    category_ranks = (
        f"array({', '.join(str(CATEGORIES.index(rule.category)) for rule in rules)})"
    )
    strictest_category = f"get({string_array(CATEGORIES)}, array_max(transform({rule_indices}, rule -> {category_ranks}[rule])))"
    result = with_columns(
        with_matches,
        licenses=f"array_distinct(transform({rule_indices}, rule -> {string_array(r.license for r in rules)}[rule]))",
        category=f"nvl({strictest_category}, IF(size(sentences) = 0, 'none', 'unknown'))",
        n_unmatched="regexp_count(_marks, '<')",
    )
    return passthrough.restore(result)


def _match_sentence_ids(
    lowercase_expr: str, sentence_patterns: Mapping[str, str]
) -> str:
    """Build SQL that maps a text's licence-related sentences to their identifiers.

    One sentence can yield several identifiers, since headings may lack a full stop.
    """
    match_positions = ", ".join(
        f"named_struct('at', regexp_instr(plain, {text(pattern)}), 'name', {text(name)})"
        for name, pattern in sentence_patterns.items()
    )
    ordered_ids = (
        f"sort_array(filter(array({match_positions}), place -> place.at > 0)).name"
    )
    ids_or_unknown = let(
        "known",
        ordered_ids,
        f"IF(size(known) > 0, known, {string_array([UNKNOWN_LICENSE])})",
    )
    normalised = (
        "trim(regexp_replace(replace(sentence, 'licenc', 'licens'), '[^a-z0-9]+', ' '))"
    )
    candidates = f"filter(split({lowercase_expr}, {_SENTENCE_END_PATTERN}), sentence -> {_has_license_keyword('sentence')})"
    return f"IF({_has_license_keyword(lowercase_expr)}, flatten(transform({candidates}, sentence -> {let('plain', normalised, ids_or_unknown)})), array())"


def _has_license_keyword(lowercase_expr: str) -> str:
    return " OR ".join(
        f"contains({lowercase_expr}, {text(keyword)})" for keyword in LICENSE_KEYWORDS
    )


def _apply(rules: Sequence[LicenseRule]) -> str:
    """Build SQL that encodes identifiers as ``<name>``, then replaces each rule's matches with ``#index``, in order."""
    expr = "array_join(transform(sentences, name -> concat('<', name, '>')), '')"
    for index, rule in enumerate(rules):
        names = f"{PREAMBLE} {rule.sentences}".split()
        pattern = "".join(
            f"(?:<{re.escape(name.rstrip('?'))}>){'?' * name.endswith('?')}"
            for name in names
        )
        expr = f"regexp_replace({expr}, {text(pattern)}, '#{index}')"
    return expr
