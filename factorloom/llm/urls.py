"""URL canonicalisation (RFC 3986, section 6.2)."""

from pyspark.sql import DataFrame

from factorloom.functions.sql import with_columns, with_column_once, text
from factorloom.llm.arrays import let

# Captures scheme, userinfo, host, port, path and query. Early WARC writers wrap the URL in angle brackets.
_URL_PATTERN = text(
    r"^\s*<?([A-Za-z][A-Za-z0-9+.-]*)://"
    r"([^/?#]*@)?(\[[^\]]*\]|[^/?#:>\s]+)(?::0*([0-9]*))?"
    r"([^?#>\s]*)(?:\?([^#>\s]*))?"
)
_URL_PART_GROUPS = {"_scheme": 1, "_host": 3, "_port": 4, "_path": 5, "_query": 6}

# Tracking parameters identify only the traffic source, not the page.
_TRACKING_PARAM_PATTERN = text(
    r"(?i)^(utm_[a-z_]+|gclid|dclid|fbclid|msclkid|mc_cid|mc_eid)(=|$)"
)
_UNRESERVED_ESCAPE_PATTERN = text("^%(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)")


def with_canonical_url(
    df: DataFrame, url_col: str, output_col: str = "canonical_url"
) -> DataFrame:
    """Add the canonical form of a URL, or NULL if it lacks a scheme or host.

    Lower-cases the scheme and host, normalises percent-encoding, resolves dot segments and sorts query
    parameters by name. Removes userinfo, default ports, tracking parameters and the fragment.
    """
    url = f"replace(trim(string({url_col})), ' ', '%20')"
    parsed = with_columns(
        df,
        **{
            part: f"regexp_extract({url}, {_URL_PATTERN}, {group})"
            for part, group in _URL_PART_GROUPS.items()
        },
    )
    is_default_port = (
        "_port = '' OR concat(lower(_scheme), _port) IN ('http80', 'https443')"
    )
    resolved_path = f"CASE WHEN path = '' THEN '/' WHEN contains(path, '/.') THEN {_remove_dot_segments('path')} ELSE path END"
    components = [
        "lower(_scheme)",
        "'://'",
        "nullif(trim(TRAILING '.' FROM lower(_host)), '')",
        f"IF({is_default_port}, '', concat(':', _port))",
        let("path", _normalize_escapes("_path"), resolved_path),
        f"nvl(concat('?', nullif({_sort_query_params(_normalize_escapes('_query'))}, '')), '')",
    ]
    return with_column_once(
        parsed, output_col, f"concat({', '.join(components)})"
    ).drop(*_URL_PART_GROUPS)


def _normalize_escapes(component: str) -> str:
    """Build SQL that upper-cases percent-escapes and decodes those of unreserved characters."""
    decoded = f"IF(escape RLIKE {_UNRESERVED_ESCAPE_PATTERN}, string(unhex(substr(escape, 2))), escape)"
    rewritten = f"IF(escape RLIKE '^%[0-9A-F]{{2}}', concat({decoded}, substr(piece, 4)), piece)"
    normalized = let("escape", "upper(left(piece, 3))", rewritten)
    return f"IF(contains({component}, '%'), array_join(transform(split({component}, '(?=%)'), piece -> {normalized}), ''), {component})"


def _remove_dot_segments(path: str) -> str:
    merge_expr = """CASE segment WHEN '.' THEN kept WHEN '..' THEN slice(kept, 1, greatest(size(kept) - 1, 0))
              ELSE array_append(kept, segment) END"""
    segments = f"split(substr(regexp_replace({path}, '/([.][.]?)$', '/$1/'), 2), '/')"
    resolved_segments = f"aggregate({segments}, CAST(array() AS array<string>), (kept, segment) -> {merge_expr})"
    return f"concat('/', array_join({resolved_segments}, '/'))"


def _sort_query_params(query: str) -> str:
    """Build SQL that drops empty and tracking parameters and sorts by name. The sort is stable, as value order may matter."""
    params = f"filter(split({query}, '&'), pair -> pair != '' AND pair NOT RLIKE {_TRACKING_PARAM_PATTERN})"
    sort_key = "named_struct('name', substring_index(pair, '=', 1), 'place', place, 'pair', pair)"
    return f"array_join(sort_array(transform({params}, (pair, place) -> {sort_key})).pair, '&')"
