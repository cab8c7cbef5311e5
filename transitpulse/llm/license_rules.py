"""Signature rules for licence notices: names with versions, SPDX tags, and sentences of headers and licence texts.

A text is matched in its normal form: lower-case words with one space between
them. A rule has a keyword without which it can't match, a pattern, the label
it gives, a priority (lower wins) and a weight between 0 and 1. A name after
words such as "licensed under" weighs more.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

#: Phrases that always count, with their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Licence families: label, keyword, pattern of the name, versions that exist (none: the family has no versions).
FAMILIES = (
    ("agpl", "affero", r"(?:gnu )?affero general public licen[cs]e", ("1", "3")),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public licen[cs]e", ("2.1", "3")),
    ("lgpl", "library", r"(?:gnu )?library general public licen[cs]e", ("2",)),
    ("gpl", "general public", r"(?:gnu )?general public licen[cs]e", ("1", "2", "3")),
    ("gfdl", "documentation", r"(?:gnu )?free documentation licen[cs]e", ("1.1", "1.2", "1.3")),
    ("apache", "apache", r"apache (?:software )?licen[cs]e", ("1.0", "1.1", "2.0")),
    ("mpl", "mozilla", r"mozilla public licen[cs]e", ("1.0", "1.1", "2.0")),
    ("epl", "eclipse", r"eclipse public licen[cs]e", ("1.0", "2.0")),
    ("eupl", "european union", r"european union public licen[cs]e", ("1.1", "1.2")),
    ("cddl", "common development", r"common development and distribution licen[cs]e", ("1.0", "1.1")),
    ("artistic", "artistic", r"artistic licen[cs]e", ("1.0", "2.0")),
    ("osl", "open software", r"open software licen[cs]e", ("1.0", "2.0", "2.1", "3.0")),
    ("boost", "boost", r"boost software licen[cs]e", ("1.0",)),
    ("odbl", "open database", r"open database licen[cs]e", ("1.0",)),
    ("mit", "mit", r"mit licen[cs]e", ()),
    ("isc", "isc", r"isc licen[cs]e", ()),
    ("zlib", "zlib", r"zlib licen[cs]e", ()),
    ("bsd-2-clause", "bsd", r"(?:bsd 2 clause|2 clause bsd|simplified bsd)(?: licen[cs]e)?", ()),
    ("bsd-3-clause", "bsd", r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)(?: licen[cs]e)?", ()),
    ("bsd", "bsd", r"bsd licen[cs]e", ()),
    ("unlicense", "unlicense", r"the unlicense", ()),
)
#: Short names: what people write before a version number, by label.
SHORT = {"agpl": "agpl", "lgpl": "lgpl", "gpl": "gpl", "gfdl": "gfdl", "mpl": "mpl", "epl": "epl", "eupl": "eupl", "cddl": "cddl"}
#: Creative Commons conditions: short form, long form.
CREATIVE_COMMONS = (("by", "attribution"), ("by sa", "attribution share ?alike"), ("by nd", "attribution no ?deriv(?:ative)?s"),
                    ("by nc", "attribution non ?commercial"), ("by nc sa", "attribution non ?commercial share ?alike"),
                    ("by nc nd", "attribution non ?commercial no ?deriv(?:ative)?s"))
CREATIVE_COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
#: Identifiers that follow an SPDX tag; Creative Commons ones are found by name.
SPDX = """0BSD AFL-2.1 AFL-3.0 AGPL-1.0 AGPL-3.0 Apache-1.0 Apache-1.1 Apache-2.0 APSL-2.0 Artistic-1.0 Artistic-2.0
BlueOak-1.0.0 BSD-1-Clause BSD-2-Clause BSD-2-Clause-Patent BSD-3-Clause BSD-3-Clause-Clear BSD-4-Clause BSL-1.0 CC0-1.0
CDDL-1.0 CDDL-1.1 CECILL-2.1 CECILL-B CECILL-C CPL-1.0 ECL-2.0 EFL-2.0 EPL-1.0 EPL-2.0 EUPL-1.1 EUPL-1.2 FTL GFDL-1.1 GFDL-1.2
GFDL-1.3 GPL-1.0 GPL-2.0 GPL-3.0 HPND ICU IJG IPL-1.0 ISC JSON LGPL-2.0 LGPL-2.1 LGPL-3.0 LPPL-1.3c MIT MIT-0 MPL-1.0 MPL-1.1
MPL-2.0 MS-PL MS-RL MulanPSL-2.0 NCSA ODbL-1.0 OFL-1.1 OpenSSL OSL-1.0 OSL-2.0 OSL-2.1 OSL-3.0 PHP-3.01 PostgreSQL PSF-2.0
Python-2.0 QPL-1.0 Ruby SISSL Sleepycat TCL Unicode-DFS-2016 Unlicense UPL-1.0 Vim W3C WTFPL X11 Zend-2.0 Zlib ZPL-2.1""".split()
#: Labels of identifiers that go by another name here.
SPDX_LABELS = {"BSL-1.0": "boost-1.0", "CC0-1.0": "cc0"} | {
    f"{name}-{v}.0": f"{name.lower()}-{v}" for name in ("GPL", "LGPL", "AGPL") for v in (1, 2, 3)}
#: What makes a bare name such as "MIT" a notice.
NAMED = r"(?:licen[cs]ed|released|distributed|available|published) under (?:the )?(?:terms of the )?"
#: Short names without the word licence after them: label, keyword, pattern.
BARE = (
    ("apache-2.0", "apache", NAMED + r"(?:apache|asl)(?: version| v)? ?2(?: 0)?(?! [0-9])"),
    ("apache-2.0", "apache", r"apache (?:version |v ?)?2(?: 0)? licen[cs]ed?"),
    ("apache-1.1", "apache", NAMED + r"apache(?: version| v)? ?1 1"),
    # "License: MIT", but not the end of one notice and the start of the next.
    *((name, name, rf"licen[cs]e {name}(?! (?:[0-9]|licen[cs]|style|x11))") for name in ("mit", "isc", "bsd", "zlib")),
    ("mit", "x11", r"mit x11"),
    ("mit", "mit", NAMED + r"mit"), ("mit", "mit", r"mit (?:licen[cs]ed|x11 licen[cs]e|style licen[cs]e)"),
    ("isc", "isc", NAMED + r"isc"), ("isc", "isc", r"isc (?:licen[cs]ed|style licen[cs]e)"),
    ("bsd", "bsd", NAMED + r"bsd"), ("bsd", "bsd", r"bsd (?:licen[cs]ed|style licen[cs]e)"),
    ("bsd-2-clause", "bsd", r"bsd 2(?: clause)? licen[cs]ed?"), ("bsd-3-clause", "bsd", r"bsd 3(?: clause)? licen[cs]ed?"),
    ("bsd-4-clause", "bsd", r"(?:bsd 4 clause|4 clause bsd|original bsd)(?: licen[cs]e)?"),
)
#: Sentences of licence headers and texts themselves: label, keyword, pattern.
SENTENCES = (
    *((f"{label}-{v}", "as published by", rf"gnu {name}general public licen[cs]e as published by the free software foundation "
       rf"(?:either )?version {v.replace('.', ' ')}") for label, name, versions in (
           ("gpl", "", ("2", "3")), ("lgpl", "lesser ", ("2.1", "3")), ("lgpl", "library ", ("2",)), ("agpl", "affero ", ("3",)))
      for v in versions),
    ("apache-2.0", "except in compliance", r"you may not use this file except in compliance with the licen[cs]e"),
    ("apache-2.0", "apache org", r"(?:https? )?(?:www )?apache org licenses license 2 0"),
    ("mit", "as is", r"the software is provided as is without warranty of any kind express or implied"),
    ("mit", "permission notice", r"the above copyright notice and this permission notice shall be included in all copies"),
    ("isc", "disclaims all", r"the software is provided as is and (?:the author|isc) disclaims all warranties"),
    ("bsd", "must retain", r"redistributions of source code must retain the above copyright notice"),
    ("bsd", "must reproduce", r"redistributions in binary form must reproduce the above copyright notice"),
    ("bsd-3-clause", "neither the name", r"neither the name of (?:[^ ]+ ){1,12}?nor the names of its contributors may be used"),
    ("bsd-4-clause", "advertising materials", r"all advertising materials mentioning features or use of this software must display"),
    ("mpl-2.0", "source code form", r"this source code form is subject to the terms of the mozilla public licen[cs]e v 2 0"),
    ("boost-1.0", "hereby granted", r"permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("zlib", "as is", r"this software is provided as is without any express or implied warranty"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("ofl-1.1", "open font", r"(?:sil )?open font licen[cs]e(?: version)? 1 1"),
    ("mit", "hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "permission to use", r"permission to use copy modify and or distribute this software for any purpose"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification"),
    ("public-domain", "public domain", r"(?:released|placed|dedicated) (?:in)?to the public domain"),
    ("cc0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("proprietary", "all rights", r"all rights reserved"),
    ("proprietary", "redistribut", r"may not be (?:copied|reproduced|redistributed) without"),
)
#: What may stand before a name, and the weight it adds.
LEAD, LEAD_WEIGHT = r"(?P<lead>(?:licen[cs]ed|released|distributed|available|published) under (?:the )?(?:terms of the )?)?", 0.25


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: bytes
    pattern: re.Pattern[bytes]
    priority: int
    weight: float


def _digits(number: str) -> str:
    """A version number in normal form; a final zero may be missing."""
    whole, _, part = number.partition(".")
    return whole + (rf"(?: {part})?" if part == "0" else rf" {part}" if part else r"(?: 0)?")


def _version(number: str) -> str:
    return r" (?:version |v ?)?" + _digits(number)


def build_rules() -> tuple[Rule, ...]:
    """All rules in order of priority: exact versions before families, longer names before the names inside them."""
    drafts: list[tuple[str, str, str, float]] = []
    for name in SPDX:
        tag = re.sub("[-.]", " ", name.lower())
        drafts.append((SPDX_LABELS.get(name, name.lower()), "spdx", rf"spdx licen[cs]e identifier {tag}(?: only| or later)?", 0.95))
    for name in SPDX:  # the further names of a tag such as "(MIT OR Apache-2.0)"
        tag = re.sub("[-.]", " ", name.lower())
        drafts.append((SPDX_LABELS.get(name, name.lower()), "spdx license identifier", rf"(?:or|and) {tag}(?: only| or later)?", 0.9))
    for label, keyword, name, versions in FAMILIES:
        drafts += [(f"{label}-{v}", keyword, LEAD + name + _version(v), 0.7) for v in versions]
    for label, short in SHORT.items():
        versions = {v for family, _, _, vs in FAMILIES if family == label for v in vs}
        drafts += [(f"{label}-{v}", short, LEAD + rf"(?:gnu )?{short}" + _version(v), 0.7) for v in sorted(versions)]
        drafts += [(f"{label}-{v}", f"{short}v", LEAD + rf"(?:gnu )?{short}v{_digits(v)}", 0.7) for v in sorted(versions)]
        drafts.append((label, short, rf"under (?:the )?(?:terms of (?:the )?)?(?:gnu )?{short}", 0.65))
    for version, (short, long) in product(CREATIVE_COMMONS_VERSIONS, reversed(CREATIVE_COMMONS)):
        label = f"cc-{short.replace(' ', '-')}-{version}"
        drafts += [(label, "cc by", LEAD + f"cc {short}" + _version(version), 0.7),
                   (label, "creative commons", LEAD + f"creative commons {long}" + _version(version), 0.7)]
    drafts += [(label, keyword, LEAD + name, 0.6) for label, keyword, name, _ in FAMILIES]
    for short, long in reversed(CREATIVE_COMMONS):
        label = f"cc-{short.replace(' ', '-')}"
        drafts += [(label, "cc by", LEAD + f"cc {short}", 0.6), (label, "creative commons", LEAD + f"creative commons {long}", 0.6)]
    drafts += [(label, keyword, pattern, 0.8) for label, keyword, pattern in BARE]
    drafts += [(label, keyword, sentence, 0.9) for label, keyword, sentence in SENTENCES]
    return tuple(Rule(label, keyword.encode(), re.compile(rf"(?<= ){pattern}(?= )".encode()), place, weight)
                 for place, (label, keyword, pattern, weight) in enumerate(drafts))
