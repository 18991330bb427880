"""Patterns for known license sentences, and rules that map sentence sequences to licenses.

Patterns are matched within a normalized sentence: lowercase letters and digits, one space between
words and at both ends, and "license" spelled with an s. Licenses are named by SPDX identifier.
"""

# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Prefilter: a lowercased sentence must contain one of these to be considered license-related.
LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "rights",
    "permission",
    "warrant",
    "distribut",
    "liable",
    "misrepresented",
    "advertising materials",
    "public domain",
    "creative",
    "cc by",
    "cc-by",
    "cc0",
    "gpl",
    "released under",
    "available under",
    "published under",
)

# Matches a license grant phrase and captures the following words, which may name the license.
GRANT_PATTERN = (
    r"(?:(?<! not| not be| never| no longer| isn t)"
    r" (?:(?:licensed|released|distributed|available|published|provided|modify it) under"
    r"|governed by|covered by|subject to the terms of)"
    r"| spdx license identifier|^ license)(?=((?: \w+){1,64} ))"
)


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    number_pattern = (
        f"{major}(?: 0|(?! [0-9] ))" if minor == "0" else f"{major} {minor}"
    )
    return rf" ?(?:version |v ?)?{number_pattern}"


def _gnu_license_patterns() -> dict[str, tuple[str, str]]:
    families = {
        "GPL": (
            "(?:(?<!lesser |library |affero )general public license|gpl)",
            ["2.0", "3.0"],
        ),
        "LGPL": (
            "(?:(?:lesser|library) general public license|lgpl)",
            ["2.0", "2.1", "3.0"],
        ),
        "AGPL": ("(?:affero general public license|agpl)", ["3.0"]),
    }
    publisher = "(?: as published by the free software foundation)?(?: either)?"
    or_later = "(?: of the license)? or (?:at your option )?(?:any )?later"
    return {
        f"{family}-{version}-{qualifier}": (
            f"{name_pattern}{publisher}{_version_pattern(version)}{suffix}",
            "copyleft",
        )
        for family, (name_pattern, versions) in families.items()
        for version in versions
        for qualifier, suffix in (("only", f"(?!{or_later})"), ("or-later", or_later))
    }


def _creative_commons_patterns() -> dict[str, tuple[str, str]]:
    terms = {
        "BY": "(?:by|attribution)",
        "NC": "(?:nc|non ?commercial)",
        "ND": r"(?:nd|no ?deriv\w+(?: works)?)",
        "SA": "(?:sa|share ?alike)",
    }
    variants = {"BY": "permissive", "BY-SA": "copyleft"}
    variants |= dict.fromkeys(["BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"], "restricted")
    # Fall back to an unversioned identifier when neither 3.0 nor 4.0 is specified.
    suffixes = {
        "-3.0": " 3 0",
        "-4.0": " 4 0",
        "": f"(?! (?:[34] 0|{'|'.join(terms.values())}) )",
    }
    return {
        f"CC-{variant}{version}": (
            "(?:cc|creative commons) "
            + " ".join(terms[term] for term in variant.split("-"))
            + suffix,
            category,
        )
        for variant, category in variants.items()
        for version, suffix in suffixes.items()
    }


# Maps each license identifier to (name pattern, category).
LICENSE_NAME_PATTERNS = {
    "MIT": ("mit", "permissive"),
    "ISC": ("isc", "permissive"),
    "Zlib": ("zlib", "permissive"),
    "BSD-2-Clause": ("(?:bsd 2 clause|2 clause bsd|simplified bsd)", "permissive"),
    "BSD-3-Clause": (
        "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)",
        "permissive",
    ),
    "BSD-4-Clause": ("(?:bsd 4 clause|4 clause bsd|original bsd)", "permissive"),
    "Apache-2.0": (
        "apache(?: software)?(?: license)?" + _version_pattern("2.0"),
        "permissive",
    ),
    "MPL-2.0": ("(?:mozilla public license|mpl)" + _version_pattern("2.0"), "copyleft"),
    "EPL-2.0": ("(?:eclipse public license|epl)" + _version_pattern("2.0"), "copyleft"),
    "GFDL-1.3": (
        "(?:free documentation license|gfdl)" + _version_pattern("1.3"),
        "copyleft",
    ),
    "CC0-1.0": ("(?:cc0|creative commons zero)", "public_domain"),
    "Unlicense": ("unlicense", "public_domain"),
    **_gnu_license_patterns(),
    **_creative_commons_patterns(),
}
CATEGORY_BY_LICENSE = {
    name: category for name, (_, category) in LICENSE_NAME_PATTERNS.items()
} | {
    "LicenseRef-Public-Domain": "public_domain",
    ALL_RIGHTS_RESERVED: "proprietary",
}

# Maps each sentence identifier to a pattern for its wording in the published license texts.
SENTENCE_PATTERNS = {
    "copyright": r" copyright (?:c )?\d{4} ",
    "reserved": " all rights reserved ",
    "dedication": " (?<!not )(?:released|dedicated|placed|is) (?:in|into|to) the public domain ",
    "unlicense-freedom": " anyone is free to copy modify publish use compile sell or distribute ",
    "mit-permission": " permission is hereby granted free of charge to any person obtaining ",
    "mit-notice": " this permission notice .{0,40}shall be included in all copies ",
    "isc-permission": " permission to use copy modify and (?:or )?distribute this software ",
    "bsd-permission": " redistribution and use in source and binary forms with or without ",
    "bsd-source": " redistributions of source code must retain ",
    "bsd-binary": " redistributions in binary form must reproduce ",
    "bsd-advertising": " all advertising materials mentioning features ",
    "bsd-endorsement": " be used to endorse or promote products derived from this software ",
    "zlib-permission": " permission is granted to anyone to use this software for any purpose ",
    "zlib-origin": " the origin of this software must not be misrepresented ",
    "zlib-altered": " altered source versions must be plainly marked as such ",
    "apache-transfer": " licenses this file to you under the apache license version 2 0 ",
    "apache-copy": " you may obtain a copy of the license at ",
    "apache-see": " see the license for the specific language governing permissions ",
    "gnu-hope": " is distributed in the hope that it will be useful ",
    "gnu-see": " general public license for more details ",
    "gnu-copy": " you should have received a copy of the gnu ",
    "as-is": " (?:provided|distributed) .{0,80}as is ",
    "no-liability": " in no event (?:shall|will) .{0,120}liable for any ",
}
# Additional identifiers, matched against a sentence's `GRANT_PATTERN` captures joined with "|".
GRANTED_LICENSE_PATTERNS = {
    f"under:{name}": rf"(?:^|\|)(?: (?!not )\w+){{0,16}}? {pattern} "
    for name, (pattern, _) in LICENSE_NAME_PATTERNS.items()
}

# (license, ordered sentence identifiers), where "?" marks an optional sentence. Rules are applied
# in order and consume the sentences they match, so the longer of two related rules comes first.
RULES = (
    (
        "BSD-4-Clause",
        "bsd-permission bsd-source bsd-binary bsd-advertising bsd-endorsement",
    ),
    ("BSD-3-Clause", "bsd-permission bsd-source bsd-binary bsd-endorsement"),
    ("BSD-2-Clause", "bsd-permission bsd-source bsd-binary as-is"),
    ("MIT", "mit-permission mit-notice as-is? no-liability?"),
    ("ISC", "isc-permission as-is no-liability?"),
    ("Zlib", "zlib-permission zlib-origin zlib-altered"),
    ("Apache-2.0", "apache-transfer apache-copy? as-is? apache-see?"),
    ("Unlicense", "dedication unlicense-freedom"),
    ("LicenseRef-Public-Domain", "dedication"),
    *((name, f"under:{name}") for name in LICENSE_NAME_PATTERNS),
    (ALL_RIGHTS_RESERVED, "reserved"),
)
