"""Numeric expressions that represent missing values as NULL, never NaN or infinity."""


def finite_or_null(value: str) -> str:
    """Replace NaN and infinities with NULL. Spark orders NaN above infinity, so one comparison suffices."""
    return f"IF(abs({value}) < double('inf'), {value}, NULL)"


def positive_or_null(value: str) -> str:
    """Return the value if it is a valid price (finite and positive); NULL otherwise."""
    return f"IF({value} > 0 AND {value} < double('inf'), {value}, NULL)"


def relative_change(current: str, previous: str) -> str:
    """Compute ``current / previous - 1``; NULL if ``previous`` is zero."""
    return f"(try_divide({current}, {previous}) - 1)"


def clip(value: str, low: str, high: str) -> str:
    """Clip a value to a range. Unlike ``least`` and ``greatest``, this preserves NULL."""
    return f"CASE WHEN {value} < {low} THEN {low} WHEN {value} > {high} THEN {high} ELSE {value} END"


def is_loss(change: str) -> str:
    """Return true for a finite negative change; false otherwise, including for missing values."""
    return f"coalesce({change} < 0 AND {change} > double('-inf'), false)"
