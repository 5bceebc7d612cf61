"""Sentence patterns and matching rules used to detect common public licences.

Patterns are Java regular expressions. `$1` in a name refers to the pattern's first capture group.
"""

# Keyword fragments that identify a sentence as legal text.
LEGAL_KEYWORDS = (
    "licen[cs]",
    "copyright",
    "rights",
    "redistribut",
    "permission",
    "warrant",
    r"public\s+domain",
    r"creative\s+commons",
    r"\bcc(?:[ -]by|0)\b",
    r"\b[al]?gpl",
    r"advertising\s+materials",
    "unauthori[sz]ed",
)

# Spelling variants and the canonical form used by the patterns below.
SPELLING_REPLACEMENTS = (
    ("licence(d?)", "license$1"),
    (
        "(?:released|distributed|published|provided|available|shared) under",
        "licensed under",
    ),
    (
        "under (?:the terms (?:and conditions )?of )?(?:either |both )?(?:the|an?)",
        "under",
    ),
    ("(?:gnu )?(?:lesser|library) general public license|gnu lgpl", "lgpl"),
    ("(?:gnu )?affero general public license|gnu agpl", "agpl"),
    ("(?:gnu )?general public license|gnu gpl", "gpl"),
    ("(?:gnu )?free documentation license|gnu fdl", "gfdl"),
    ("mozilla public license", "mpl"),
    ("common development and distribution license(?: cddl)?", "cddl"),
    ("european union public license(?: eupl)?", "eupl"),
    ("(?:sil )?open font license", "ofl"),
    ("(?:open data commons )?open database license(?: odbl)?", "odbl"),
    ("server side public license", "sspl"),
    ("business source license", "busl"),
    ("eclipse public license", "epl"),
    (r"(?:gnu )?([al]?gpl)v(\d)", "$1 $2"),
    (r"(?:version |ver |v ?)(\d)", "$1"),
    (r"(\d)\.0", "$1"),
    ("creative commons", "cc"),
    ("cc attribution", "cc by"),
    ("cc zero", "cc0"),
    ("non ?commercial", "nc"),
    ("share ?alike", "sa"),
    ("no ?deriv(?:ative)?s", "nd"),
    (r"(licensed under(?: \S+){1,3}?) and", "$1 or"),
)

# Normalised phrases indicating that the licence that follows is mentioned but not granted.
NON_GRANT_PATTERNS = (
    "(?:not|never|no longer|previously|formerly) (?:be |been )?licensed under",
    "does(?: not|n t) mean",
    "with other (?:software|works?|code) (?:that is |that are )?licensed under",
)

# Licences identified by name and version, as (identifier prefix, name pattern, SPDX name).
LICENSE_FAMILIES = (
    ("Artistic", "artistic", "Artistic"),
    ("Busl", "busl", "BUSL"),
    ("Cddl", "cddl", "CDDL"),
    ("Elastic", "elastic", "Elastic"),
    ("Epl", "epl", "EPL"),
    ("Eupl", "eupl", "EUPL"),
    ("Mpl", "mpl", "MPL"),
    ("Odbl", "odbl", "ODbL"),
    ("Ofl", "ofl", "OFL"),
    ("Psf", "(?:psf|python software foundation)", "PSF"),
    ("Sspl", "sspl", "SSPL"),
)
# Release dates that appear in GNU licence titles, keyed by identifier prefix.
GNU_DATES = {
    "Gpl": "february 1989|june 1991|29 june 2007",
    "Lgpl": "june 1991|february 1999|29 june 2007",
    "Agpl": "19 november 2007",
    "Gfdl": "march 2000|november 2002|3 november 2008",
}

# A licence is granted if it follows "under", or follows another licence as an alternative.
_GRANT_PREFIX = r"\b(?:under|or|dual) (?:the )?"
_VERSION = r"(\d(?:\.\d)?)"
# Matches the identifiers between the title of a full licence text and its closing sentence.
_BODY_GAP = " (?:[^<]{0,4000}? )??"
_VERSION_REWRITES = ((r"(\d\.\d)", "-$1"), (r"(\d)", "-$1.0"))

# Maps each sentence identifier to a pattern for its normalised text.
SENTENCE_PATTERNS = {
    "AllRights": r"\ball rights reserved\b",
    "Copyright": r"\bcopyright (?:c )?\d{4}\b",
    "NoCopying": r"\bunauthori[sz]ed (?:copying|reproduction|distribution)\b.{0,120} prohibited\b",
    "MitName": rf"{_GRANT_PREFIX}(?:mit|expat)\b|^(?:the )?mit license(?: mit)?$",
    "MitGrant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "MitNotice": r"copyright notice and this permission notice shall be included in all copies",
    "IscName": rf"{_GRANT_PREFIX}isc\b",
    "IscGrant": r"permission to use copy modify and (?:or )?distribute this software for any purpose",
    "IscNotice": r"provided that the above copyright notice and this permission notice appear in all copies",
    "BsdName$1$2": rf"{_GRANT_PREFIX}(?:bsd ([234]) clause|([234]) clause bsd)\b",
    "BsdGrant": r"redistribution and use in source and binary forms with or without modification are permitted",
    "BsdSource": r"redistributions of source code must retain the above copyright notice",
    "BsdBinary": r"redistributions in binary form must reproduce the above copyright notice",
    "BsdAdvertise": r"all advertising materials mentioning features or use of this software must display",
    "BsdEndorse": r"be used to endorse or promote products derived from this software without",
    "ZlibName": rf"{_GRANT_PREFIX}zlib\b",
    "ZlibGrant": r"permission is granted to anyone to use this software for any purpose including commercial",
    "BoostName": r"\bboost software license 1\b",
    "ApacheName$1": rf"{_GRANT_PREFIX}apache(?: software)?(?: license)? {_VERSION}\b",
    "ApacheTitle": r"\bapache license 2 january 2004\b",
    "ApacheUse": r"you may not use this file except in compliance with the license",
    **{
        f"{prefix}Name$1": rf"{_GRANT_PREFIX}{prefix.lower()}(?: license)?(?: as published by the free software foundation)?"
        rf"(?: either)?(?: {_VERSION})?\b"
        for prefix in GNU_DATES
    },
    **{
        f"{prefix}Title$1": rf"\b{prefix.lower()} {_VERSION} (?:{dates})\b"
        for prefix, dates in GNU_DATES.items()
    },
    "LgplProxy": r"a proxy can decide whether future versions of the lgpl shall apply",
    "OrLater": r"\bor (?:at your option )?(?:any )?later\b",
    **{
        f"{prefix}Name$1$2": rf"(?:{_GRANT_PREFIX}|(?:terms of|subject to) the ){name_pattern}(?: license)? {_VERSION}\b"
        rf"|^(?:the )?{name_pattern}(?: license)? {_VERSION}$"
        for prefix, name_pattern, _ in LICENSE_FAMILIES
    },
    "CcBy$1$2$3": rf"\bcc by(?: (nc))?(?: (sa|nd))?(?: {_VERSION})?\b",
    "Cc0": r"\bcc0\b",
    "Unlicense": rf"free and unencumbered software released into the public domain|{_GRANT_PREFIX}unlicense\b",
    "PublicDomain": r"\b(?:is in|placed in|placed into|dedicated to) the public domain\b",
    "NoWarranty": r"\bwithout (?:any )?warrant(?:y|ies)\b|\bas is and any express or implied warranties\b",
}

# Pairs of (identifier sequence, licence). Order matters because each rule consumes the identifiers it matches.
RULES = (
    # A full GNU licence text mentions other licences and ends with a sample notice that is not a grant.
    (f"LgplTitle3{_BODY_GAP}LgplProxy", "LGPL-3.0"),
    *(
        (
            rf"{prefix}Title{version_pattern}{_BODY_GAP}{prefix}Name\1 OrLater",
            f"{prefix.upper()}{version_suffix}",
        )
        for prefix in GNU_DATES
        for version_pattern, version_suffix in _VERSION_REWRITES
    ),
    (
        "BsdGrant BsdSource BsdBinary BsdAdvertise (?:Unknown )?BsdEndorse",
        "BSD-4-Clause",
    ),
    ("BsdGrant BsdSource BsdBinary (?:Unknown )?BsdEndorse", "BSD-3-Clause"),
    ("BsdGrant BsdSource BsdBinary", "BSD-2-Clause"),
    ("BsdGrant BsdSource", "BSD-1-Clause"),
    (r"BsdName(\d)", "BSD-$1-Clause"),
    ("MitGrant MitNotice|MitName", "MIT"),
    ("MitGrant NoWarranty", "MIT-0"),
    ("IscGrant IscNotice|IscName", "ISC"),
    ("IscGrant", "0BSD"),
    ("ZlibGrant|ZlibName", "Zlib"),
    ("BoostName", "BSL-1.0"),
    ("ApacheName2(?: ApacheUse)?|ApacheTitle", "Apache-2.0"),
    *(
        (
            f"{prefix}(?:Name|Title){version_pattern}{or_later_pattern}",
            f"{prefix.upper()}{version_suffix}{or_later_suffix}",
        )
        for prefix in GNU_DATES
        for version_pattern, version_suffix in (*_VERSION_REWRITES, ("", ""))
        for or_later_pattern, or_later_suffix in ((" OrLater", "-or-later"), ("", ""))
    ),
    *(
        (f"{identifier}{version_pattern}", f"{family}{version_suffix}")
        for identifier, family in (
            ("ApacheName", "Apache"),
            *((f"{prefix}Name", family) for prefix, _, family in LICENSE_FAMILIES),
            ("CcBy", "CC-BY"),
            ("CcBysa", "CC-BY-SA"),
            ("CcBynd", "CC-BY-ND"),
            ("CcBync", "CC-BY-NC"),
            ("CcByncsa", "CC-BY-NC-SA"),
            ("CcByncnd", "CC-BY-NC-ND"),
        )
        for version_pattern, version_suffix in (*_VERSION_REWRITES, ("", ""))
    ),
    ("Cc0", "CC0-1.0"),
    ("Unlicense", "Unlicense"),
    ("PublicDomain", "Public-Domain"),
    (r"(?<=^ )(?=[^<]*+$)[^<]*?\b(?:AllRights|NoCopying)", "Proprietary"),
)

# Licence name pattern for each category, ordered from most to least restrictive.
CATEGORIES = {
    "proprietary": "^Proprietary",
    "restricted": "^(?:CC-BY-N[CD]|BUSL|Elastic|SSPL)",
    "copyleft": "^(?:[AL]?GPL|GFDL|MPL|EPL|EUPL|CDDL|OFL|ODbL|Artistic|CC-BY-SA)",
    "permissive": ".",
}
