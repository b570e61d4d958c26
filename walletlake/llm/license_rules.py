"""Sentence patterns for licence detection, and the rules that map sentence sequences to licences.

Patterns match normalised sentences: lowercased, with the spelling "license", punctuation replaced by single spaces,
"version" or "v" removed before a number, and a space at both ends.
"""

from typing import NamedTuple


class Rule(NamedTuple):
    """A text matches `license` if these `sentences` appear consecutively among its legal sentences."""

    license: str
    category: str
    sentences: tuple[str, ...]


# Ordered from most to least restrictive. A text with several licences gets the first category that applies.
CATEGORIES = (
    "proprietary",
    "non-commercial",
    "no-derivatives",
    "copyleft",
    "permissive",
    "public-domain",
)

# Substrings used to prefilter legal sentences. Every known sentence contains one, so all others can be skipped.
LEGAL_TERMS = (
    *(
        "licen",
        "copyright",
        "©",
        "reserv",
        "réserv",
        "vorbehalten",
        "warrant",
        "liab",
        "permission",
    ),
    *(
        "distribut",
        "public domain",
        "creative",
        "gpl",
        "cc by",
        "cc0",
        "released under",
    ),
)

_NOT_NEGATED = r"(?<! not|cannot|n t| never| no longer)(?<!not be|n t be|not been|n t been|never been)"
# Matches a licence title: its name and version, followed by a date, a copyright notice or the end of the sentence.
_TITLE = r"^(?=(?: \w+){1,5} license(?: mit)?(?: \d+){0,3} (?:[a-z]{3,9} \d{4} |copyright |$))"
_LICENSED_UNDER = (
    rf"(?:{_NOT_NEGATED} (?:(?:licensed|released|distributed|available|published|provided|modify it"
    rf"|licenses this file to you) under|governed by|subject to)| spdx license identifier|^ license|{_TITLE})"
    r"(?: the terms(?: and conditions)? of)?(?: either(?: of)?| both)?(?: the| an?)? "
    # A grant may name other licences first, as in "MIT and GPL 3".
    r"(?:(?=(?:mit|isc|apache|bsd|mpl|mozilla|gnu|[al]?gpl|epl|cc0?|creative|unlicense) )"
    r"(?:(?!not )\w+ ){1,8}?(?:or|and) (?:the )?)??"
)
_GNU = r"(?:gnu )?(?:{}general public license|{}gpl)(?: as published by the free software foundation)?(?: either)? "
_GPL = _LICENSED_UNDER + _GNU.format("", "")
_LGPL = _LICENSED_UNDER + _GNU.format("(?:lesser|library) ", "l")
_AGPL = _LICENSED_UNDER + _GNU.format("affero ", "a")
_CC_BY = (
    rf"(?:{_LICENSED_UNDER}(?:cc by|creative commons attribution)| creativecommons org licenses by"
    r"|^ (?:photo|image|figure|source|credit) (?:(?!not )\w+ ){0,12}cc by) "
)
_NC = r"(?:nc|non ?commercial) "
_SA = r"(?:sa|share ?alike) "
_ND = r"(?:nd|no ?deriv\w*) "

SENTENCES = {
    "Copyright": r"^ (?:c )?copyright (?:c |copyright )?\d{4} ",
    "AllRightsReserved": (
        r" (?:all rights reserved|alle rechte vorbehalten|tous droits réservés|todos los derechos reservados) "
    ),
    "Apache2Grant": _LICENSED_UNDER + r"apache (?:software )?(?:license )?2 ",
    "ApacheGrant": _LICENSED_UNDER + r"apache (?:software )?license (?!2 )",
    "MitGrant": _LICENSED_UNDER + r"mit | (?:is|are) mit licensed ",
    "ZlibGrant": _LICENSED_UNDER + r"zlib ",
    "IscGrant": _LICENSED_UNDER + r"isc ",
    "Bsd2Grant": _LICENSED_UNDER + r"(?:bsd 2 clause|2 clause bsd|simplified bsd) ",
    "Bsd3Grant": _LICENSED_UNDER
    + r"(?:bsd 3 clause|3 clause bsd|(?:new|modified) bsd) ",
    "BsdGrant": _LICENSED_UNDER + r"bsd (?![23] clause )",
    "Mpl2Grant": _LICENSED_UNDER + r"(?:mozilla public license|mpl) 2 ",
    "Epl2Grant": _LICENSED_UNDER + r"(?:eclipse public license|epl) 2 ",
    "BoostGrant": _LICENSED_UNDER + r"(?:boost software license|bsl 1 0) ",
    "Gpl2Grant": _GPL + r"2 ",
    "Gpl3Grant": _GPL + r"3 ",
    "GplGrant": f"(?>{_GPL})(?![23] )",
    "Lgpl2Grant": _LGPL + r"2 (?!1 )",
    "Lgpl21Grant": _LGPL + r"2 1 ",
    "Lgpl3Grant": _LGPL + r"3 ",
    "LgplGrant": f"(?>{_LGPL})(?![23] )",
    "Agpl3Grant": _AGPL + r"3 ",
    "AgplGrant": f"(?>{_AGPL})(?!3 )",
    "GfdlGrant": _LICENSED_UNDER + r"(?:gnu free documentation license|gfdl) ",
    "OrLater": r" \d (?:of the license )?or (?:at your option )?(?:any )?later ",
    "CcByNcSaGrant": _CC_BY + _NC + _SA,
    "CcByNcNdGrant": _CC_BY + _NC + _ND,
    "CcByNcGrant": f"{_CC_BY}{_NC}(?!{_SA}|{_ND})",
    "CcBySaGrant": _CC_BY + _SA,
    "CcByNdGrant": _CC_BY + _ND,
    "CcByGrant": f"{_CC_BY}(?!{_NC}|{_SA}|{_ND})",
    "Cc0Grant": _LICENSED_UNDER
    + r"(?:cc0|creative commons (?:zero|cc0)) | creativecommons org publicdomain zero ",
    "UnlicenseGrant": _LICENSED_UNDER + r"unlicense ",
    "PublicDomain": _NOT_NEGATED
    + r" (?:released into|dedicated to|placed in) the public domain ",
    "MitPermission": r" permission is hereby granted free of charge to any person obtaining a copy ",
    "MitKeepNotice": r" the above copyright notice and this permission notice shall be included in all copies ",
    "IscPermission": r" permission to use copy modify and (?:or )?distribute this software for any purpose with or ",
    "BsdPermission": r" redistribution and use in source and binary forms with or without modification are permitted ",
    "BsdSource": r" redistributions of source code must retain the above copyright notice ",
    "BsdBinary": r" redistributions in binary form must reproduce the above copyright notice ",
    "BsdNoEndorsement": r" be used to endorse or promote products derived from this software without specific prior ",
    "AsIs": r" (?:provided|distributed) (?:\w+ ){0,8}as is ",
    "NoLiability": r" in no event shall (?:\w+ ){1,8}be liable ",
    "NoWarranty": r" in the hope that it will be useful but without any warranty ",
    "SeeLicense": r" (?:see|obtain a copy of|received a copy of) the (?:\w+ ){0,4}license ",
}

# Ordered by precedence. A rule consumes the sentences it matches, so a notice doesn't also match a shorter rule that
# is a prefix of it.
RULES = (
    Rule(
        "BSD-3-Clause",
        "permissive",
        ("BsdPermission", "BsdSource", "BsdBinary", "BsdNoEndorsement"),
    ),
    Rule(
        "BSD-2-Clause",
        "permissive",
        ("BsdPermission", "BsdSource", "BsdBinary", "AsIs"),
    ),
    Rule("MIT", "permissive", ("MitPermission", "MitKeepNotice")),
    Rule("ISC", "permissive", ("IscPermission", "AsIs")),
    Rule("CC-BY-NC-SA", "non-commercial", ("CcByNcSaGrant",)),
    Rule("CC-BY-NC-ND", "non-commercial", ("CcByNcNdGrant",)),
    Rule("CC-BY-NC", "non-commercial", ("CcByNcGrant",)),
    Rule("CC-BY-ND", "no-derivatives", ("CcByNdGrant",)),
    Rule("AGPL-3.0-or-later", "copyleft", ("Agpl3Grant", "OrLater")),
    Rule("AGPL-3.0", "copyleft", ("Agpl3Grant",)),
    Rule("AGPL", "copyleft", ("AgplGrant",)),
    Rule("GPL-3.0-or-later", "copyleft", ("Gpl3Grant", "OrLater")),
    Rule("GPL-3.0", "copyleft", ("Gpl3Grant",)),
    Rule("GPL-2.0-or-later", "copyleft", ("Gpl2Grant", "OrLater")),
    Rule("GPL-2.0", "copyleft", ("Gpl2Grant",)),
    Rule("GPL", "copyleft", ("GplGrant",)),
    Rule("LGPL-3.0-or-later", "copyleft", ("Lgpl3Grant", "OrLater")),
    Rule("LGPL-3.0", "copyleft", ("Lgpl3Grant",)),
    Rule("LGPL-2.1-or-later", "copyleft", ("Lgpl21Grant", "OrLater")),
    Rule("LGPL-2.1", "copyleft", ("Lgpl21Grant",)),
    Rule("LGPL-2.0-or-later", "copyleft", ("Lgpl2Grant", "OrLater")),
    Rule("LGPL-2.0", "copyleft", ("Lgpl2Grant",)),
    Rule("LGPL", "copyleft", ("LgplGrant",)),
    Rule("MPL-2.0", "copyleft", ("Mpl2Grant",)),
    Rule("EPL-2.0", "copyleft", ("Epl2Grant",)),
    Rule("GFDL", "copyleft", ("GfdlGrant",)),
    Rule("CC-BY-SA", "copyleft", ("CcBySaGrant",)),
    Rule("CC-BY", "permissive", ("CcByGrant",)),
    Rule("Apache-2.0", "permissive", ("Apache2Grant",)),
    Rule("Apache", "permissive", ("ApacheGrant",)),
    Rule("BSD-3-Clause", "permissive", ("Bsd3Grant",)),
    Rule("BSD-2-Clause", "permissive", ("Bsd2Grant",)),
    Rule("BSD", "permissive", ("BsdGrant",)),
    Rule("MIT", "permissive", ("MitGrant",)),
    Rule("Zlib", "permissive", ("ZlibGrant",)),
    Rule("ISC", "permissive", ("IscGrant",)),
    Rule("BSL-1.0", "permissive", ("BoostGrant",)),
    Rule("Unlicense", "public-domain", ("UnlicenseGrant",)),
    Rule("CC0", "public-domain", ("Cc0Grant",)),
    Rule("Public-Domain", "public-domain", ("PublicDomain",)),
    Rule("All-Rights-Reserved", "proprietary", ("AllRightsReserved",)),
)

# Licence texts often open with this sentence and still go on to grant rights, so a matching rule consumes it too.
OPENING_SENTENCE_ID = "AllRightsReserved"
