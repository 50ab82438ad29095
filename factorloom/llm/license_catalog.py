"""Sentence patterns for licence notices, and the rules that map sentence sequences to licences.

Patterns are Java regular expressions over a normalised sentence: lowercased, with "licence" spelled "license"
and each run of non-alphanumeric characters replaced by one space. Licences use their SPDX identifiers.
"""

from dataclasses import dataclass

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "noncommercial",
    "proprietary",
)

# Prefilter: a sentence is licence-related only if it contains one of these. Every known sentence contains one.
LICENSE_KEYWORDS = (
    "licens",
    "licenc",
    "copyright",
    "rights",
    "warrant",
    "liable",
    "permission",
    "redistribut",
    "domain",
    "commons",
    "gpl",
    "cc0",
    "cc by",
    "cc-by",
)

# Identifier for a licence-related sentence that matches no pattern.
UNKNOWN_LICENSE = "Unknown"


@dataclass(frozen=True)
class LicenseRule:
    """Matches a licence when its ``sentences`` appear consecutively. A ``?`` suffix marks one as optional."""

    license: str
    category: str
    sentences: str


_UNDER_PATTERN = r"(?<!\bnot \w{1,12} )\b(?:under|subject to|governed by|covered by|spdx license identifier)"
_UNDER_THE_PATTERN = (
    _UNDER_PATTERN + " (?:the terms (?:and conditions )?of )?(?:the |an? )?"
)
_VERSION_PREFIX_PATTERN = " ?(?:version |v ?)?"

_GNU_PATTERNS = {
    "GPL": "(?:gnu )?(?:general public license|gpl)",
    "LGPL": "(?:gnu )?(?:(?:lesser|library) general public license|lgpl)",
    "AGPL": "(?:gnu )?(?:affero general public license|agpl)",
}
_GNU_VERSIONS = {"GPL": ("2.0", "3.0"), "LGPL": ("2.1", "3.0"), "AGPL": ("3.0",)}
_PUBLISHED_BY_PATTERN = (
    "(?: a?l?gpl)?(?: as published by the free software foundation)?(?: either)?"
)
_OR_LATER_PATTERN = " (?:of the license )?or (?:at your option )?(?:any )?later"

_CC_TERM_PATTERNS = {
    "NC": "(?:nc|non ?commercial)",
    "SA": "(?:sa|share ?alike)",
    "ND": r"(?:nd|no ?deriv\w+)",
}
_CC_VARIANT_CATEGORIES = {
    "CC-BY": "permissive",
    "CC-BY-SA": "copyleft",
    "CC-BY-ND": "no_derivatives",
    "CC-BY-NC": "noncommercial",
    "CC-BY-NC-SA": "noncommercial",
    "CC-BY-NC-ND": "noncommercial",
}
_CC_VERSIONS = ("3.0", "4.0")


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return (
        _VERSION_PREFIX_PATTERN
        + (rf"{major}(?: 0)?+(?! ?\d\b)" if minor == "0" else f"{major} {minor}")
        + r"\b"
    )


def _build_gnu_licenses() -> dict[str, tuple[str, str]]:
    licenses = {}
    for family, name_pattern in _GNU_PATTERNS.items():
        for version in _GNU_VERSIONS[family]:
            versioned_pattern = (
                name_pattern + _PUBLISHED_BY_PATTERN + _version_pattern(version)
            )
            licenses[f"{family}-{version}-or-later"] = (
                "copyleft",
                versioned_pattern + _OR_LATER_PATTERN,
            )
            licenses[f"{family}-{version}-only"] = (
                "copyleft",
                f"{versioned_pattern}(?!{_OR_LATER_PATTERN})",
            )
        known_versions_pattern = "|".join(map(_version_pattern, _GNU_VERSIONS[family]))
        licenses[family] = (
            "copyleft",
            f"{name_pattern}(?!{_PUBLISHED_BY_PATTERN}(?:{known_versions_pattern}))",
        )
    return licenses


def _build_creative_commons_licenses() -> dict[str, tuple[str, str]]:
    licenses = {}
    for variant, category in _CC_VARIANT_CATEGORIES.items():
        terms = "".join(
            f" {_CC_TERM_PATTERNS[term]}" for term in variant.split("-")[2:]
        )
        name_pattern = rf"(?:creative commons|cc) (?:attribution|by){terms}\b(?! (?:{'|'.join(_CC_TERM_PATTERNS.values())})\b)"
        licenses |= {
            f"{variant}-{version}": (category, name_pattern + _version_pattern(version))
            for version in _CC_VERSIONS
        }
        licenses[variant] = (
            category,
            f"{name_pattern}(?!{'|'.join(map(_version_pattern, _CC_VERSIONS))})",
        )
    return licenses


# Licences that can be identified from a single sentence, mapped to (category, name pattern).
_NAMED_LICENSES = {
    "MIT": ("permissive", r"(?:mit|expat)\b"),
    "ISC": ("permissive", r"isc\b"),
    "Apache-2.0": (
        "permissive",
        "apache(?: software)?(?: license)?" + _version_pattern("2.0"),
    ),
    "BSD-2-Clause": ("permissive", "(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    "BSD-3-Clause": (
        "permissive",
        "(?:bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd)",
    ),
    "BSL-1.0": (
        "permissive",
        "(?:boost software license|bsl)" + _version_pattern("1.0"),
    ),
    "Zlib": ("permissive", r"zlib\b"),
    "MPL-2.0": ("copyleft", "(?:mozilla public license|mpl)" + _version_pattern("2.0")),
    "EPL-2.0": ("copyleft", "(?:eclipse public license|epl)" + _version_pattern("2.0")),
    "CC0-1.0": ("public_domain", r"(?:creative commons )?(?:cc0|zero)\b"),
    "Unlicense": ("public_domain", r"unlicense\b"),
    **_build_gnu_licenses(),
    **_build_creative_commons_licenses(),
}

SENTENCE_PATTERNS = {
    **{
        f"Under:{name}": _UNDER_THE_PATTERN + pattern
        for name, (_, pattern) in _NAMED_LICENSES.items()
    },
    "Copyright": r"\bcopyright (?:c )?(?:19|20)\d\d\b",
    "AllRightsReserved": r"\ball rights (?:are )?reserved",
    "PublicDomain": r"(?<!\bnot )\b(?:is|are|placed|released|dedicated) (?:in|into|to) the public domain",
    "MitGrant": "permission is hereby granted free of charge to any person obtaining a copy",
    "MitNotice": "above copyright notice and this permission notice (?:.{0,40} )?shall be included",
    "IscGrant": "permission to use copy modify and (?:or )?distribute this software for any purpose",
    "BsdGrant": "redistribution and use in source and binary forms with or without modification are permitted",
    "BsdSource": "redistributions of source code must retain the (?:above )?copyright notice",
    "BsdBinary": "redistributions in binary form must reproduce the (?:above )?copyright notice",
    "BsdEndorsement": "endorse or promote products derived from this software without .{0,30}permission",
    "ApacheCopy": "you may obtain a copy of the license at",
    "ApacheSee": "see the license for the specific language governing permissions",
    "GnuNoWarranty": "distributed in the hope that it will be useful but without any warranty",
    "GnuSee": r"see the gnu (?:\w+ )?general public license for more details",
    "GnuCopy": r"you should have received a copy of the gnu (?:\w+ )?general public license",
    "AsIs": r"\bas is (?:basis )?(?:without|and any express(?:ed)? or implied|and the authors? disclaims? all) warrant",
    "NoLiability": "in no event shall .{0,120}be liable",
}

_GNU_NOTICE_SUFFIX = " GnuNoWarranty? GnuSee? GnuCopy?"

# Order matters: rules consume the sentences they match, so a longer licence must precede any that it contains.
RULES = (
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "BsdGrant BsdSource BsdBinary BsdEndorsement AsIs NoLiability?",
    ),
    LicenseRule(
        "BSD-2-Clause", "permissive", "BsdGrant BsdSource BsdBinary AsIs NoLiability?"
    ),
    LicenseRule("MIT", "permissive", "MitGrant MitNotice AsIs? NoLiability?"),
    LicenseRule("ISC", "permissive", "IscGrant AsIs NoLiability?"),
    LicenseRule(
        "Apache-2.0", "permissive", "Under:Apache-2.0 ApacheCopy AsIs? ApacheSee?"
    ),
    *(
        LicenseRule(
            name,
            category,
            f"Under:{name}" + (_GNU_NOTICE_SUFFIX if "GPL" in name else ""),
        )
        for name, (category, _) in _NAMED_LICENSES.items()
    ),
    LicenseRule("Public-Domain", "public_domain", "PublicDomain"),
    LicenseRule("All-Rights-Reserved", "proprietary", "AllRightsReserved"),
)

# Optional prefix for every rule. "All rights reserved" directly before a licence grant adds no restriction.
PREAMBLE = "Copyright? AllRightsReserved?"
