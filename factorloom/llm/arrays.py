"""SQL for working on arrays within a row."""

from collections.abc import Iterable

from factorloom.functions.sql import text


def let(name: str, value: str, body: str) -> str:
    """``body`` with ``name`` bound to ``value``, which is evaluated once however often it is used."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan(values: str, combine: str) -> str:
    """The running totals of an array under ``combine``, a template with two ``{}``.

    Each step doubles the reach of every total. Appending to a growing array would be quadratic.
    """
    earlier = "_totals[_at - shiftleft(1, _step)]"
    step = f"transform(_totals, (_own, _at) -> IF(_at < shiftleft(1, _step), _own, {combine.format(earlier, '_own')}))"
    steps = "sequence(0, length(bin(size(_values))) - 1)"
    return let(
        "_values", values, f"aggregate({steps}, _values, (_totals, _step) -> {step})"
    )


def string_array(values: Iterable[str]) -> str:
    return f"array({', '.join(map(text, values))})"


def double_array(values: Iterable[float]) -> str:
    """An array of doubles that the optimizer folds into one literal, however long it is."""
    return f"CAST(split('{' '.join(f'{value:.4f}' for value in values)}', ' ') AS array<double>)"
