"""Sentence patterns for common licence notices, and rules that map their sequences to licences."""

import re
from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "proprietary",
)

# "t" matches what remains of contractions such as "isn't" after normalisation.
_NEGATIONS = "(?:not|never|neither|nor|cannot|no longer|t)"

# (pattern, replacement) pairs that map variants in a normalised sentence to the forms used below.
NORMALIZATION_RULES = (
    ("licenc", "licens"),
    (r" (?:version |ver |v ?)(?=[0-9])", " "),
    (r"gpl ?v?(?=[0-9])", "gpl "),
    (r"(?<=[0-9])\+", " or later"),
    ("general public license", "gpl"),
    (" (?:lesser|library) gpl", " lgpl"),
    (" affero gpl", " agpl"),
    (" creative commons ", " cc "),
    (" cc attribution ", " cc by "),
    (" non ?commercial ", " nc "),
    (" share ?alike ", " sa "),
    (" no ?deriv(?:ative)?s ", " nd "),
    (" (?:gnu )?free documentation license ", " gfdl "),
    (" mozilla public license ", " mpl "),
    (
        rf" {_NEGATIONS}(?! only)(?: [a-z]+){{0,4}}? (?:under|public domain) ",
        " unlicensed ",
    ),
)

# Every known sentence contains at least one of these substrings when lowercased.
CUE_WORDS = (
    "licen",
    "rights",
    "copyright",
    "redistribut",
    "permission",
    "warrant",
    "domain",
    "under",
    "advertising",
)

_GRANT_PREFIX = (
    "(?:(?:licensed|released|distributed|published|available|provided|it|document) under"
    "(?: the terms of)?(?:(?: [a-z0-9.+]+){1,7} (?:and|or))?(?: the| an?)?"
    "|spdx license identifier|license)"
)
_GNU_GRANT_PREFIX = f"{_GRANT_PREFIX}(?: gnu)?"
_FSF_CLAUSE = "(?: as published by the free software foundation)?(?: either)?"
_OR_LATER_CLAUSE = "(?:or|and) (?:at your option )?(?:any )?later"
_SENTENCE_START = "(?<=^ )"

# Maps each Creative Commons licence, by conditions and version, to its category.
_CREATIVE_COMMONS = {
    f"CC-{conditions}-{version}": category
    for conditions, category in {
        "BY": "permissive",
        "BY-SA": "copyleft",
        "BY-ND": "no_derivatives",
        "BY-NC": "non_commercial",
        "BY-NC-SA": "non_commercial",
        "BY-NC-ND": "non_commercial",
    }.items()
    for version in ("2.0", "2.5", "3.0", "4.0")
}


def _to_sentence_id(license_name: str) -> str:
    return re.sub(r"\W", "_", license_name.lower())


# Maps each sentence id to a regex over normalised text. If a sentence matches several patterns,
# their ids are emitted in this order.
SENTENCE_PATTERNS = {
    "rights_reserved": "all rights reserved",
    "apache_grant": f"{_GRANT_PREFIX} apache(?: software)?(?: license)? 2(?:.0)?",
    "apache_title": "apache license 2.0 january 2004",
    "apache_compliance": "you may not use this file except in compliance with the license",
    "apache_copy": "you may obtain a copy of the license at",
    "mit_named": f"{_GRANT_PREFIX} (?:mit|expat)",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "the above copyright notice and this permission notice shall be included",
    "isc_named": f"{_GRANT_PREFIX} isc",
    "isc_grant": "permission to use copy modify and(?: or)? distribute this software for any",
    "psf_grant": "(?:psf|beopen|cnri) hereby grants licensee a non ?exclusive royalty free",
    "bsd_3_named": f"{_GRANT_PREFIX} (?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)",
    "bsd_2_named": f"{_GRANT_PREFIX} (?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification",
    "bsd_source": "redistributions of source code must retain",
    "bsd_binary": "redistributions in binary form must reproduce",
    "bsd_advertising": "all advertising materials mentioning features or use of this software",
    "bsd_endorsement": "to endorse or promote products derived from this software without",
    "agpl_3_grant": f"{_GNU_GRANT_PREFIX} agpl{_FSF_CLAUSE} 3(?:.0)?|gnu agpl 3 19 november 2007",
    "lgpl_3_grant": f"{_GNU_GRANT_PREFIX} lgpl{_FSF_CLAUSE} 3(?:.0)?|gnu lgpl 3 29 june 2007",
    "lgpl_2_1_grant": f"{_GNU_GRANT_PREFIX} lgpl{_FSF_CLAUSE} 2.1|gnu lgpl 2.1 february 1999",
    "lgpl_2_grant": f"{_GNU_GRANT_PREFIX} lgpl{_FSF_CLAUSE} 2(?:.0)?|gnu lgpl 2 june 1991",
    "gpl_3_grant": f"{_GNU_GRANT_PREFIX} gpl{_FSF_CLAUSE} 3(?:.0)?|gnu gpl 3 29 june 2007",
    "gpl_2_grant": f"{_GNU_GRANT_PREFIX} gpl{_FSF_CLAUSE} 2(?:.0)?|gnu gpl 2 june 1991",
    "gpl_1_grant": f"{_GNU_GRANT_PREFIX} gpl{_FSF_CLAUSE} 1(?:.0)?|gnu gpl 1 february 1989",
    "gfdl_1_3_grant": f"{_GRANT_PREFIX} gfdl 1.3|gfdl 1.3 3 november 2008",
    "gfdl_1_2_grant": f"{_GRANT_PREFIX} gfdl 1.2|gfdl 1.2 november 2002",
    "any_later_version": f"(?:[al]?gpl|gfdl){_FSF_CLAUSE} [123](?:.[0-3])?(?: of the license)? {_OR_LATER_CLAUSE}",
    "mpl_2_grant": f"(?:{_GRANT_PREFIX}|subject to the terms of the) mpl 2.0|{_SENTENCE_START}mpl 2.0",
    "mpl_1_1_grant": f"(?:{_GRANT_PREFIX}|subject to the) mpl 1.1|{_SENTENCE_START}mpl 1.1",
    "mpl_portions": "portions created by(?: [a-z0-9]+){0,9} are copyright",
    "epl_grant": f"{_GRANT_PREFIX} (?:eclipse public license|epl) 2(?:.0)?",
    **{
        _to_sentence_id(name): f"{_GRANT_PREFIX} {name.lower().replace('-', ' ')}"
        for name in _CREATIVE_COMMONS
    },
    "cc_zero": f"{_GRANT_PREFIX} (?:(?:cc )?cc0|cc zero)",
    "unlicense": f"unencumbered software released into the public domain|{_GRANT_PREFIX} unlicense",
    "public_domain": "(?:dedicated to|placed in(?:to)?|is in) the public domain",
    "no_warranty": "is provided as is without warranty|as is and any express or implied warranties",
}


class LicenseRule(NamedTuple):
    """A licence and its ordered sentence ids. A trailing ``?`` marks an optional sentence."""

    license: str
    category: str
    sentences: str


def _build_gnu_rules(
    name: str, category: str, grant_id: str
) -> tuple[LicenseRule, LicenseRule]:
    or_later_rule = LicenseRule(
        f"{name}-or-later", category, f"{grant_id} any_later_version"
    )
    return or_later_rule, LicenseRule(f"{name}-only", category, grant_id)


# Order matters: each rule must precede any rule that matches only part of its sentence sequence.
RULES = (
    LicenseRule(
        "BSD-4-Clause", "permissive", "bsd_grant bsd_source bsd_binary bsd_advertising"
    ),
    LicenseRule(
        "BSD-3-Clause", "permissive", "bsd_grant bsd_source bsd_binary bsd_endorsement"
    ),
    LicenseRule("BSD-2-Clause", "permissive", "bsd_grant bsd_source bsd_binary"),
    LicenseRule("BSD-3-Clause", "permissive", "bsd_3_named"),
    LicenseRule("BSD-2-Clause", "permissive", "bsd_2_named"),
    LicenseRule("MIT", "permissive", "mit_grant mit_notice no_warranty?"),
    LicenseRule("MIT", "permissive", "mit_named"),
    LicenseRule("ISC", "permissive", "isc_grant"),
    LicenseRule("ISC", "permissive", "isc_named"),
    LicenseRule("PSF-2.0", "permissive", "psf_grant"),
    LicenseRule(
        "Apache-2.0", "permissive", "apache_grant apache_compliance? apache_copy?"
    ),
    LicenseRule("Apache-2.0", "permissive", "apache_title"),
    *_build_gnu_rules("AGPL-3.0", "copyleft", "agpl_3_grant"),
    *_build_gnu_rules("GPL-3.0", "copyleft", "gpl_3_grant"),
    *_build_gnu_rules("GPL-2.0", "copyleft", "gpl_2_grant"),
    *_build_gnu_rules("GPL-1.0", "copyleft", "gpl_1_grant"),
    *_build_gnu_rules("GFDL-1.3", "copyleft", "gfdl_1_3_grant"),
    *_build_gnu_rules("GFDL-1.2", "copyleft", "gfdl_1_2_grant"),
    *_build_gnu_rules("LGPL-3.0", "weak_copyleft", "lgpl_3_grant"),
    *_build_gnu_rules("LGPL-2.1", "weak_copyleft", "lgpl_2_1_grant"),
    *_build_gnu_rules("LGPL-2.0", "weak_copyleft", "lgpl_2_grant"),
    LicenseRule("MPL-2.0", "weak_copyleft", "mpl_2_grant"),
    LicenseRule(
        "MPL-1.1",
        "weak_copyleft",
        "mpl_1_1_grant apache_copy? mpl_portions? rights_reserved?",
    ),
    LicenseRule("EPL-2.0", "weak_copyleft", "epl_grant"),
    *(
        LicenseRule(name, category, _to_sentence_id(name))
        for name, category in _CREATIVE_COMMONS.items()
    ),
    LicenseRule("CC0-1.0", "public_domain", "cc_zero"),
    LicenseRule("Unlicense", "public_domain", "unlicense"),
    LicenseRule("LicenseRef-Public-Domain", "public_domain", "public_domain"),
    LicenseRule("LicenseRef-All-Rights-Reserved", "proprietary", "rights_reserved"),
)
