"""Character-level Markov models that distinguish random strings from ordinary identifiers in pure Spark SQL."""

import math
import string
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from factorloom.functions.sql import aggregate, with_columns, select_columns, text
from factorloom.llm.arrays import let, double_array, string_array
from factorloom.llm.batches import TEXT_EXPR

_CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-")
ALPHABET = "".join(_CHAR_CLASSES)
# A symbol is a 1-based index into the alphabet. Symbol 0 is the start of a token or any other character.
_N_SYMBOLS = len(ALPHABET) + 1
_SYMBOL_TO_CLASS = ["?", *(chars for chars in _CHAR_CLASSES for _ in chars)]
# Interpolation weight of the character-class model, which keeps unseen letter pairs from scoring as random.
_CLASS_WEIGHT = 0.25

# Words that are common in source code and paths.
COMMON_WORDS = """
    abstract access account action adapter application array attribute authentication background buffer
    builder button cache callback change channel check class client collection column command component
    config connection container content context controller count create current data default delete
    dependency description device directory display document element error event exception execute factory
    field file filter format function generator get group handler header image index initialize input
    instance interface item key label layout length library list listener load local manager mapping
    maximum message method model module name network node number object option output package parameter
    path policy process property provider proxy public query queue reader record request resource
    response result schema service session set size source state static stream string system table test
    thread time type update user utility validation value version view window with worker wrapper write
""".split()


@dataclass(frozen=True)
class CharacterModels:
    """The natural log of each symbol transition's probability ratio, random over ordinary."""

    log_ratios: tuple[float, ...]

    def log_likelihood_ratio(self, token: str) -> str:
        """Return SQL for a token's log-likelihood ratio: positive if it looks random, negative if ordinary."""
        sum_expr = f"aggregate({_symbol_transitions(token)}, 0D, (total, step) -> total + ratios[step])"
        return let("ratios", double_array(self.log_ratios), sum_expr)


def fit_character_models(samples: DataFrame) -> CharacterModels:
    """Train both models on rows of ``token`` and ``is_random``; rows with a NULL are ignored.

    Transitions are counted in Spark, and at most two counts per symbol pair are collected to the driver.
    A label without samples gives a model that is uniform over character classes.
    """
    labelled = samples.filter("is_random IS NOT NULL AND token != ''")
    transitions = select_columns(
        labelled, "is_random", step=f"explode({_symbol_transitions('token')})"
    )
    counts = aggregate(transitions, ["is_random", "step"], n="count(*)").collect()
    random_probs, ordinary_probs = (
        _estimate_transition_probs(
            {row.step: row.n for row in counts if row.is_random == label}
        )
        for label in (True, False)
    )
    return CharacterModels(
        tuple(
            math.log(p / q) for p, q in zip(random_probs, ordinary_probs, strict=True)
        )
    )


def bootstrap_samples(
    docs: DataFrame, max_docs: int = 2_000, max_words: int = 20_000
) -> DataFrame:
    """Generate synthetic training samples for a corpus without hand-labelled data.

    Samples about ``max_docs`` documents by hash and extracts at most ``max_words`` plain words. These are
    combined with ``COMMON_WORDS`` to form ordinary identifiers in common naming styles. Each word also
    seeds a random string in an alphabet typical of secret keys.
    """
    sampled_docs = select_columns(docs, text=TEXT_EXPR).filter(
        f"pmod(xxhash64(text), {max(docs.count(), 1)}) < {max_docs}"
    )
    word_pattern = text(
        r"(?<![\p{L}\p{N}+/_=-])[A-Za-z][a-z]{1,23}(?![\p{L}\p{N}+/_=-])"
    )
    words = select_columns(
        sampled_docs,
        word=f"explode(array_distinct(regexp_extract_all(text, {word_pattern}, 0)))",
    )
    corpus_words = (
        with_columns(
            select_columns(words, word="lower(word)").distinct(), seed="xxhash64(word)"
        )
        .orderBy("seed")
        .limit(max_words)
    )
    common_words = select_columns(
        docs.sparkSession.range(max_words // 4),
        word=_sample_common_word("id", 0),
        seed="id",
    )
    seeded = with_columns(
        corpus_words.union(common_words).repartition("seed"),
        parts=f"array({_sample_common_word('seed', 1)}, word, {_sample_common_word('seed', 2)})",
        hex="sha2(string(seed), 256)",
        base64="base64(unhex(sha2(string(seed), 384)))",
    )
    pascal_case = "array_join(transform(parts, part -> initcap(part)), '')"
    ordinary_exprs = [
        pascal_case,
        "concat(parts[0], initcap(word), initcap(parts[2]))",
        f"concat({pascal_case}, pmod(seed, 100))",
        "array_join(parts, '_')",
        "upper(array_join(parts, '_'))",
        "concat('__', parts[0], word, '__')",
        "concat('--', array_join(parts, '-'))",
        "concat_ws('-', parts, string(date_from_unix_date(int(pmod(seed, 20000)))))",
        "concat_ws('/', '', parts, string(pmod(seed, 1000000)))",
        "concat(word, parts[0])",
        "initcap(word)",
        "upper(word)",
    ]
    alphanumeric = "translate(base64, '+/', '')"
    random_exprs = ["base64", "translate(base64, '+/', '-_')", "hex", "upper(hex)"]
    random_exprs += [f"{case}({alphanumeric})" for case in ("string", "upper", "lower")]
    stack_expr = f"stack(2, {_random_choice(ordinary_exprs)}, false, left({_random_choice(random_exprs)}, 32), true) AS (token, is_random)"
    return seeded.selectExpr(stack_expr)


def _symbol_transitions(token: str) -> str:
    symbols = (
        f"transform(split({token}, ''), letter -> instr({text(ALPHABET)}, letter))"
    )
    transition = f"{_N_SYMBOLS} * nvl(get(symbols, at - 1), 0) + own"
    return let("symbols", symbols, f"transform(symbols, (own, at) -> {transition})")


def _estimate_transition_probs(counts: Mapping[int, int]) -> list[float]:
    """Estimate the probability of each symbol given the previous symbol."""
    symbol_totals = Counter()
    class_pair_counts = Counter()
    class_totals = Counter()
    for transition, n in counts.items():
        previous, current = divmod(transition, _N_SYMBOLS)
        symbol_totals[previous] += n
        class_totals[_SYMBOL_TO_CLASS[previous]] += n
        class_pair_counts[_SYMBOL_TO_CLASS[previous], _SYMBOL_TO_CLASS[current]] += n

    probs = []
    for transition in range(_N_SYMBOLS**2):
        previous, current = divmod(transition, _N_SYMBOLS)
        class_pair = _SYMBOL_TO_CLASS[previous], _SYMBOL_TO_CLASS[current]
        class_prob = (
            (class_pair_counts[class_pair] + 1)
            / (class_totals[class_pair[0]] + len(_CHAR_CLASSES) + 1)
            / len(class_pair[1])
        )
        symbol_prob = (
            counts.get(transition, 0) / symbol_totals[previous]
            if symbol_totals[previous]
            else class_prob
        )
        probs.append((1 - _CLASS_WEIGHT) * symbol_prob + _CLASS_WEIGHT * class_prob)
    return probs


def _sample_common_word(seed: str, salt: int) -> str:
    return f"{string_array(COMMON_WORDS)}[int(pmod(xxhash64({seed}, {salt}), {len(COMMON_WORDS)}))]"


def _random_choice(exprs: list[str]) -> str:
    return f"elt(1 + int(pmod(xxhash64(seed), {len(exprs)})), {', '.join(exprs)})"
