"""Instrument code expressions. Comparisons are sensitive to case and whitespace."""


def is_valid_code(value: str) -> str:
    """Return false for the missing-code markers in manually maintained lists: NULL, empty and ``nan``."""
    return f"({value} IS NOT NULL AND {value} NOT IN ('', 'nan'))"
