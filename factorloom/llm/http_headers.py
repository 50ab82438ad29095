"""SQL expressions for raw HTTP headers: validator matching and header merging after a 304 response (RFC 9111)."""

from factorloom.functions.sql import text
from factorloom.llm.arrays import let, string_array

# Hop-by-hop headers, and headers that describe the stored body.
NON_UPDATABLE_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
    "content-digest",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)

_LINE_FOLD_PATTERN = text(r"\r?\n[ \t]+")
_HEADER_LINE_PATTERN = text(r"(?md)^[^\s:]+:[^\r\n]*")
_CRLF = text("\r\n")


def get_header(headers: str, name: str) -> str:
    """Return SQL for a header's first value, matching its name case-insensitively; NULL if missing or empty."""
    pattern = text(rf"(?imd)^{name}:[ \t]*([^\r\n]*[^\s])")
    return f"nullif(regexp_extract({_unfold_headers(headers)}, {pattern}, 1), '')"


def validators_match(stored: str, response: str) -> str:
    """Return SQL that checks whether a 304 response matches the stored one; NULL if they share no validator.

    ETags take precedence if both have one. A strong ETag in the 304 response matches only the same strong
    ETag, while a weak one matches either form. Otherwise the Last-Modified values must be equal.
    """
    stored_etag = get_header(stored, "etag")
    response_etag = get_header(response, "etag")
    etags_match = f"{response_etag} IN ({stored_etag}, concat('W/', {stored_etag}))"
    return f"coalesce({etags_match}, {get_header(response, 'last-modified')} = {get_header(stored, 'last-modified')})"


def merge_headers(stored: str, response: str) -> str:
    """Return SQL for the stored headers that are not replaced, followed by the response's updatable headers."""
    connection_values = rf"regexp_extract_all({_unfold_headers(response)}, {text(r'(?imd)^connection:([^\r\n]*)')}, 1)"
    excluded = f"concat({string_array(NON_UPDATABLE_HEADERS)}, split(lower(array_join({connection_values}, ',')), {text(r'[\s,]+')}))"
    updates = let(
        "barred",
        excluded,
        f"filter({_extract_header_lines(response)}, line -> NOT array_contains(barred, {_header_name('line')}))",
    )
    retained = f"filter({_extract_header_lines(stored)}, line -> NOT array_contains(updated, {_header_name('line')}))"
    lines = let(
        "updated",
        f"transform(updates, line -> {_header_name('line')})",
        f"concat({retained}, updates)",
    )
    return f"array_join({let('updates', updates, lines)}, {_CRLF})"


def _unfold_headers(headers: str) -> str:
    return f"regexp_replace(nvl({headers}, ''), {_LINE_FOLD_PATTERN}, ' ')"


def _extract_header_lines(headers: str) -> str:
    return f"regexp_extract_all({_unfold_headers(headers)}, {_HEADER_LINE_PATTERN}, 0)"


def _header_name(line: str) -> str:
    return f"lower(substring_index({line}, ':', 1))"
