"""Licence sentence patterns, and the rules that map sequences of them to licences.

Patterns are regular expressions over normalised text: lowercased, with each run of non-alphanumeric characters
collapsed to one space and "licence" spelled "license". They quote the published licence texts and their standard
notices. Licences are named by SPDX identifier, without the "only" and "or later" suffixes.
"""

from typing import NamedTuple

# Ordered from most to least restrictive.
CATEGORIES = (
    "proprietary",
    "non-commercial",
    "no-derivatives",
    "copyleft",
    "weak-copyleft",
    "permissive",
    "public-domain",
)

ALL_RIGHTS_RESERVED = "All-Rights-Reserved"

# Prefilter: every known sentence contains one of these in its lowercased raw text, so other texts can be skipped.
LICENSE_KEYWORDS = (
    "licen",
    "right",
    "permission",
    "distribut",
    "software",
    "domain",
    "terms",
    "released",
    "published",
    "available",
    "provided",
    "offered",
    "covered",
    "governed",
    "modify",
)


class LicenseRule(NamedTuple):
    """A rule that detects a licence when its ``sentences`` appear in sequence."""

    license: str
    category: str
    sentences: tuple[str, ...]


# Matches the phrase that precedes the licence name in a one-sentence notice.
_GRANT_PATTERN = (
    "(?:(?<!not )(?<!not be )(?<!never )(?<!no longer )(?<!n t )"
    "(?:licensed|released|distributed|published|available|provided|offered|covered|governed|modify it"
    "|licenses this file to you) (?:under|by) (?:either |both )?(?:the terms (?:and conditions )?of )?(?:the |an? )?"
    "|subject to (?:the terms of )?the |licenses? )"
)
# Matches the text between consecutive licence names in a multi-licence notice.
_CONTINUATION_PATTERN = (
    "(?: of the license| licenses?| only| or (?:at your option )?(?:any )?later(?: version)?){0,3} "
    "(?:(?:and|or|as well as|at your option|alternatively|under|the terms of|the|an?) ){0,6}"
)


def _versioned_pattern(name: str, version: str) -> str:
    """Build a pattern that matches a licence name with its version either before or after it."""
    major, minor = version.split(".")
    version_pattern = major + ("(?: 0)?" if minor == "0" else f" {minor}")
    publisher = "(?: as published by the free software foundation)?(?: either)?"
    return f"{name}{publisher} ?(?:version |v ?)?{version_pattern}|version {version_pattern} (?:or later )?of the {name}"


def _short_name_pattern(name: str) -> str:
    """Build a pattern that matches an ambiguous name only at the end of a sentence or next to a licence term."""
    next_license = r" (?:and |or |the ){0,3}(?:gnu|[al]?gpl|[em]pl|apache|mozilla|eclipse|mit\b|bsd|isc\b|zlib|cc ?(?:by|0))"
    return f"{name}(?:(?: style)? licenses?|$|(?<=license {name})|(?={next_license}))"


def _creative_commons_pattern(*terms: str) -> str:
    long_forms = {
        "nc": "non ?commercial",
        "sa": "share ?alike",
        "nd": "no ?deriv(?:s|atives|ative works)",
    }
    return "(?:cc by|creative commons (?:attribution|by))" + "".join(
        f" (?:{term}|{long_forms[term]})" for term in terms
    )


_AGPL = "(?:gnu )?(?:affero general public license|agpl)"
_LGPL = "(?:gnu )?(?:(?:lesser|library) general public license|lgpl)"
_GPL = "(?:gnu )?(?:general public license|gpl)"
_GFDL = "(?:gnu free documentation license|gfdl)"
_MPL = "(?:mozilla public license|mpl)"
_EPL = "(?:eclipse public license|epl)"

# (licence, category, name pattern). Order matters: a name must precede any name that is a prefix of it.
_LICENSE_NAMES = (
    ("AGPL-3.0", "copyleft", f"{_versioned_pattern(_AGPL, '3.0')}|{_AGPL}"),
    ("LGPL-3.0", "weak-copyleft", _versioned_pattern(_LGPL, "3.0")),
    ("LGPL-2.1", "weak-copyleft", _versioned_pattern(_LGPL, "2.1")),
    ("LGPL-2.0", "weak-copyleft", _versioned_pattern(_LGPL, "2.0")),
    ("LGPL", "weak-copyleft", _LGPL),
    ("GPL-3.0", "copyleft", _versioned_pattern(_GPL, "3.0")),
    ("GPL-2.0", "copyleft", _versioned_pattern(_GPL, "2.0")),
    ("GPL", "copyleft", _GPL),
    ("GFDL-1.3", "copyleft", _versioned_pattern(_GFDL, "1.3")),
    ("GFDL-1.2", "copyleft", _versioned_pattern(_GFDL, "1.2")),
    ("GFDL", "copyleft", _GFDL),
    ("MPL-2.0", "weak-copyleft", _versioned_pattern(_MPL, "2.0")),
    ("MPL-1.1", "weak-copyleft", _versioned_pattern(_MPL, "1.1")),
    ("MPL", "weak-copyleft", _MPL),
    ("EPL-2.0", "weak-copyleft", _versioned_pattern(_EPL, "2.0")),
    ("EPL-1.0", "weak-copyleft", _versioned_pattern(_EPL, "1.0")),
    (
        "Apache-2.0",
        "permissive",
        _versioned_pattern("apache(?: software)?(?: license)?", "2.0"),
    ),
    ("MIT", "permissive", _short_name_pattern("mit")),
    ("BSD-3-Clause", "permissive", "bsd 3 clause|(?:3 clause|new|modified) bsd"),
    ("BSD-2-Clause", "permissive", "bsd 2 clause|(?:2 clause|simplified) bsd"),
    ("BSD", "permissive", _short_name_pattern("bsd")),
    ("ISC", "permissive", _short_name_pattern("isc")),
    ("BSL-1.0", "permissive", "boost software license"),
    ("Zlib", "permissive", _short_name_pattern("zlib")),
    ("CC-BY-NC-ND", "non-commercial", _creative_commons_pattern("nc", "nd")),
    ("CC-BY-NC-SA", "non-commercial", _creative_commons_pattern("nc", "sa")),
    ("CC-BY-NC", "non-commercial", _creative_commons_pattern("nc")),
    ("CC-BY-ND", "no-derivatives", _creative_commons_pattern("nd")),
    ("CC-BY-SA", "copyleft", _creative_commons_pattern("sa")),
    ("CC-BY", "permissive", _creative_commons_pattern()),
    ("CC0-1.0", "public-domain", "cc0|cc zero|creative commons (?:zero|cc0)"),
    ("Unlicense", "public-domain", "unlicense"),
)

# Creative Commons licences are recognised with one of these versions or with no version.
_NOTICES = (
    *(
        (f"{name}-{version}", category, _versioned_pattern(pattern, version))
        for name, category, pattern in _LICENSE_NAMES
        if name.startswith("CC-BY")
        for version in ("4.0", "3.0")
    ),
    *_LICENSE_NAMES,
)

SENTENCE_PATTERNS = {
    "mit.grant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit.condition": "the above copyright notice and this permission notice (?:.{0,40} )?shall be included in all",
    "boost.grant": "permission is hereby granted free of charge to any person or organization obtaining a copy",
    "bsd.grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd.source": "redistributions of source code must retain the above copyright notice",
    "bsd.binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd.advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd.endorsement": "(?:may|may not) be used to endorse or promote products derived from this software",
    "isc.grant": "permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    "isc.condition": "provided that the above copyright notice and this permission notice appear in all copies",
    "zlib.grant": "permission is granted to anyone to use this software for any purpose including commercial",
    "zlib.origin": "the origin of this software must not be misrepresented",
    "unlicense.grant": "this is free and unencumbered software released into the public domain",
    "apache.title": "apache license version 2 0 january 2004",
    "agpl3.title": "gnu affero general public license version 3 19 november 2007",
    "lgpl3.title": "gnu lesser general public license version 3 29 june 2007",
    "lgpl21.title": "gnu lesser general public license version 2 1 february 1999",
    "gpl3.title": "gnu general public license version 3 29 june 2007",
    "gpl2.title": "gnu general public license version 2 june 1991",
    "gpl1.title": "gnu general public license version 1 february 1989",
    "lgpl2.title": "gnu library general public license version 2 june 1991",
    "gfdl13.title": "gnu free documentation license version 1 3 3 november 2008",
    "gfdl12.title": "gnu free documentation license version 1 2 november 2002",
    "gnu.verbatim": "everyone is permitted to copy and distribute verbatim copies of this license document",
    "public-domain.dedication": "(?<!not )(?:dedicated to|released into|placed in|placed into) the public domain",
    "rights.reserved": "all rights reserved",
}

# A notice grants one or more licences and yields one sentence id per licence name.
NOTICE_NAME_PATTERNS = {f"notice.{name}": pattern for name, _, pattern in _NOTICES}
ANY_NAME_PATTERN = rf"\b(?:{'|'.join(NOTICE_NAME_PATTERNS.values())})\b"
NOTICE_PATTERN = (
    f"{_GRANT_PATTERN}{ANY_NAME_PATTERN}(?:{_CONTINUATION_PATTERN}{ANY_NAME_PATTERN})*+"
)

# Rules apply in order and consume their matches, so a rule must precede any rule that uses a subset of its sentences.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        ("bsd.grant", "bsd.source", "bsd.binary", "bsd.advertising", "bsd.endorsement"),
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        ("bsd.grant", "bsd.source", "bsd.binary", "bsd.endorsement"),
    ),
    LicenseRule(
        "BSD-2-Clause", "permissive", ("bsd.grant", "bsd.source", "bsd.binary")
    ),
    LicenseRule("MIT", "permissive", ("mit.grant", "mit.condition")),
    LicenseRule("MIT-0", "permissive", ("mit.grant",)),
    LicenseRule("ISC", "permissive", ("isc.grant", "isc.condition")),
    LicenseRule("0BSD", "permissive", ("isc.grant",)),
    LicenseRule("BSL-1.0", "permissive", ("boost.grant",)),
    LicenseRule("Zlib", "permissive", ("zlib.grant", "zlib.origin")),
    LicenseRule("Apache-2.0", "permissive", ("apache.title",)),
    LicenseRule("AGPL-3.0", "copyleft", ("agpl3.title", "gnu.verbatim")),
    LicenseRule("LGPL-3.0", "weak-copyleft", ("lgpl3.title", "gnu.verbatim")),
    LicenseRule("LGPL-2.1", "weak-copyleft", ("lgpl21.title", "gnu.verbatim")),
    LicenseRule("GPL-3.0", "copyleft", ("gpl3.title", "gnu.verbatim")),
    LicenseRule("GPL-2.0", "copyleft", ("gpl2.title", "gnu.verbatim")),
    LicenseRule("GPL-1.0", "copyleft", ("gpl1.title", "gnu.verbatim")),
    LicenseRule("LGPL-2.0", "weak-copyleft", ("lgpl2.title", "gnu.verbatim")),
    LicenseRule("GFDL-1.3", "copyleft", ("gfdl13.title", "gnu.verbatim")),
    LicenseRule("GFDL-1.2", "copyleft", ("gfdl12.title", "gnu.verbatim")),
    LicenseRule("Unlicense", "public-domain", ("unlicense.grant",)),
    *(
        LicenseRule(name, category, (f"notice.{name}",))
        for name, category, _ in _NOTICES
    ),
    LicenseRule("Public-Domain", "public-domain", ("public-domain.dedication",)),
    LicenseRule(ALL_RIGHTS_RESERVED, "proprietary", ("rights.reserved",)),
)
