"""Sentence patterns and matching rules that the scanner uses to identify licences.

Patterns are written for normalised sentences: lower case, single spaces for punctuation, American
spelling, and versions as bare numbers ("Version 2.0" and "v2" become "2"; "2.1" is unchanged).
"""

from typing import NamedTuple


class SentencePattern(NamedTuple):
    """Tags a sentence with ``identifier`` if it contains a whole-word match for ``pattern``."""

    identifier: str
    pattern: str


class LicenseRule(NamedTuple):
    """Assigns ``license`` when the identifiers in ``sequence`` appear consecutively."""

    license: str
    category: str
    sequence: str


# A sentence is licence-related if it contains one of these (case-insensitive) or any CUE_PHRASES.
CUES = (
    "licens",
    "licenc",
    "rights",
    "copyright",
    "permi",
    "redistribut",
    "warrant",
    "liable",
    "domain",
    "commons",
    "gpl",
    "cc by",
    "cc-by",
    "cc0",
)

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "unknown",
    "no_derivatives",
    "non_commercial",
    "proprietary",
)

_UNDER = "(?:under|subject to|governed by)(?: the terms of)?(?: the| an?)?"
_SPDX_TAG = "spdx license identifier"
_GRANT = f"(?:{_UNDER}|{_SPDX_TAG}|(?<=^ )license)"
_PUBLISHED = "(?: as published by the free software foundation)?(?: either)?"
_GPL = f"{_GRANT} (?:gnu )?(?:general public license|gpl){_PUBLISHED}"
_LGPL = (
    f"{_GRANT} (?:gnu )?(?:(?:lesser|library) general public license|lgpl){_PUBLISHED}"
)
_AGPL = f"{_GRANT} (?:gnu )?(?:affero general public license|agpl){_PUBLISHED}"
_OR_LATER = "or (?:at your option )?(?:any )?later"
_PUBLIC_DOMAIN = "(?:in|into|to) the public domain"
_CC_BY = f"{_GRANT} (?:cc by|creative commons attribution)"

_RELEASED = (
    "(?:released|distributed|available|published|provided|offered|shared|sourced)"
)
_NO_FOLLOWING_NOUN = r"(?![\h-]*+\R?\h*+(?!(?:or|and|terms)\b)\p{L})"

# Cues for known sentences that may contain none of the CUES. They are matched as whole words on
# lowercased text before normalisation, and a space matches any run of separators. Ambiguous names,
# as in "under MIT professors" and "ten degrees under zero", must follow a verb such as "released"
# or end the clause.
CUE_PHRASES = (
    f"{_UNDER} (?:apache(?: software)?|mpl|epl) (?:(?:version|ver|v) ?)?2",
    f"{_UNDER} (?:cc by|(?:\\w+ ){{0,4}}bsd|(?:mit|expat|isc){_NO_FOLLOWING_NOUN})",
    f"{_RELEASED} {_UNDER} (?:mit|expat|isc|zero{_NO_FOLLOWING_NOUN})",
    "software is provided (?:by|as is)",
    "endorse or promote products",
    "unencumbered software",
    "non ?commercial|no ?deriv(?:ative)?s|share ?alike",
    f"^ ?(?:{_OR_LATER}(?: version)?|(?:nc )?(?:nc|nd|sa)) ?$",
)

# Phrases from well-known licences and notices. If matches overlap, the earlier entry has priority.
SENTENCES = (
    SentencePattern(
        "DENIAL",
        f"(?:not|never|no longer) (?:\\w+ ){{0,2}}(?:{_UNDER}|{_PUBLIC_DOMAIN})",
    ),
    SentencePattern("APACHE_2", f"{_GRANT} apache (?:software )?(?:license )?2"),
    SentencePattern("MIT_NAME", f"{_GRANT} (?:mit|expat)"),
    SentencePattern(
        "MIT_GRANT",
        "permission is hereby granted free of charge to any person obtaining",
    ),
    SentencePattern(
        "MIT_NOTICE", "the above copyright notice and this permission notice shall be"
    ),
    SentencePattern("ISC_NAME", f"{_GRANT} isc"),
    SentencePattern(
        "ISC_GRANT",
        "permission to use copy modify and (?:or )?distribute this software for",
    ),
    SentencePattern("AS_IS", "software is provided (?:by (?:\\w+ ){1,12})?as is"),
    SentencePattern(
        "BSD_2_NAME", f"{_GRANT} (?:bsd 2 clause|2 clause bsd|simplified bsd)"
    ),
    SentencePattern("BSD_3_NAME", f"{_GRANT} (?:bsd 3 clause|3 clause bsd|new bsd)"),
    SentencePattern("BSD_GRANT", "redistribution and use in source and binary forms"),
    SentencePattern("BSD_SOURCE", "redistributions of source code must retain"),
    SentencePattern("BSD_BINARY", "redistributions in binary form must reproduce"),
    SentencePattern(
        "BSD_ENDORSE",
        "be used to endorse or promote products derived from this software",
    ),
    SentencePattern("MPL_2", f"{_GRANT} (?:mozilla public license|mpl) 2"),
    SentencePattern("EPL_2", f"{_GRANT} (?:eclipse public license|epl) 2"),
    SentencePattern("AGPL_3", f"{_AGPL} 3"),
    SentencePattern("LGPL_2_1", f"{_LGPL} 2\\.1"),
    SentencePattern("LGPL_3", f"{_LGPL} 3"),
    SentencePattern("GPL_2", f"{_GPL} 2"),
    SentencePattern("GPL_3", f"{_GPL} 3"),
    SentencePattern("GPL", _GPL),
    SentencePattern("OR_LATER", _OR_LATER),
    SentencePattern("CC_BY", _CC_BY),
    SentencePattern("NON_COMMERCIAL", "(?:nc|non ?commercial)"),
    SentencePattern("NO_DERIVATIVES", "(?:nd|no ?deriv(?:ative)?s)"),
    SentencePattern("SHARE_ALIKE", "(?:sa|share ?alike)"),
    SentencePattern("CC_ZERO", f"{_GRANT} (?:creative commons )?(?:cc0|zero)"),
    SentencePattern(
        "UNLICENSE",
        f"(?:{_GRANT} unlicense|free and unencumbered software released into)",
    ),
    SentencePattern(
        "PUBLIC_DOMAIN", f"(?:is|are|placed|released|dedicated) {_PUBLIC_DOMAIN}"
    ),
    SentencePattern("RESERVED", "all rights reserved"),
    SentencePattern("OTHER_TERMS", f"(?:(?<=licensed ){_UNDER}|{_SPDX_TAG})"),
)

# A rule consumes the identifiers it matches, so longer sequences must precede their subsequences.
RULES = (
    LicenseRule("Apache-2.0", "permissive", "APACHE_2"),
    LicenseRule("MIT", "permissive", "MIT_GRANT MIT_NOTICE"),
    LicenseRule("MIT", "permissive", "MIT_NAME"),
    LicenseRule("ISC", "permissive", "ISC_GRANT AS_IS"),
    LicenseRule("ISC", "permissive", "ISC_NAME"),
    LicenseRule(
        "BSD-3-Clause", "permissive", "BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ENDORSE"
    ),
    LicenseRule("BSD-2-Clause", "permissive", "BSD_GRANT BSD_SOURCE BSD_BINARY"),
    LicenseRule("BSD-3-Clause", "permissive", "BSD_3_NAME"),
    LicenseRule("BSD-2-Clause", "permissive", "BSD_2_NAME"),
    LicenseRule("MPL-2.0", "weak_copyleft", "MPL_2"),
    LicenseRule("EPL-2.0", "weak_copyleft", "EPL_2"),
    LicenseRule("LGPL-2.1-or-later", "weak_copyleft", "LGPL_2_1 OR_LATER"),
    LicenseRule("LGPL-2.1", "weak_copyleft", "LGPL_2_1"),
    LicenseRule("LGPL-3.0-or-later", "weak_copyleft", "LGPL_3 OR_LATER"),
    LicenseRule("LGPL-3.0", "weak_copyleft", "LGPL_3"),
    LicenseRule("AGPL-3.0-or-later", "copyleft", "AGPL_3 OR_LATER"),
    LicenseRule("AGPL-3.0", "copyleft", "AGPL_3"),
    LicenseRule("GPL-2.0-or-later", "copyleft", "GPL_2 OR_LATER"),
    LicenseRule("GPL-2.0", "copyleft", "GPL_2"),
    LicenseRule("GPL-3.0-or-later", "copyleft", "GPL_3 OR_LATER"),
    LicenseRule("GPL-3.0", "copyleft", "GPL_3"),
    LicenseRule("GPL-1.0-or-later", "copyleft", "GPL"),
    LicenseRule("CC-BY-NC-ND", "non_commercial", "CC_BY NON_COMMERCIAL NO_DERIVATIVES"),
    LicenseRule("CC-BY-NC-SA", "non_commercial", "CC_BY NON_COMMERCIAL SHARE_ALIKE"),
    LicenseRule("CC-BY-NC", "non_commercial", "CC_BY NON_COMMERCIAL"),
    LicenseRule("CC-BY-ND", "no_derivatives", "CC_BY NO_DERIVATIVES"),
    LicenseRule("CC-BY-SA", "copyleft", "CC_BY SHARE_ALIKE"),
    LicenseRule("CC-BY", "permissive", "CC_BY"),
    LicenseRule("CC0-1.0", "public_domain", "CC_ZERO"),
    LicenseRule("Unlicense", "public_domain", "UNLICENSE"),
    LicenseRule("Public-Domain", "public_domain", "PUBLIC_DOMAIN"),
    LicenseRule("Unknown", "unknown", "(?:OTHER_TERMS|MIT_GRANT|ISC_GRANT|BSD_GRANT)"),
    LicenseRule("All-Rights-Reserved", "proprietary", "RESERVED"),
)
