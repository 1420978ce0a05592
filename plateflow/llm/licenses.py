"""Licence notices in text, found by ordered signature rules.

A text is reduced to its lower-case words with one space between them, so a signature need not care about
punctuation or line breaks. Each rule is a regular expression over words, tried only where the text holds
one of the rule's keywords. Where detections overlap, one that lies inside another of the same or a higher
priority is suppressed, so "GNU Lesser General Public License 2.1" is not also reported as the GPL.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from plateflow.llm.batches import slices, utf8

# Plain phrases that always count, wherever they stand: words -> label.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# "license 2", "license v2", "license version 2": what may stand before a version number.
V = r"(?: version| ver)?(?: v ?| )"
LICENSE = r"(?: software)?(?: public)? licen[cs]e"

# label | keywords, one of which every such name contains | signature of the licence's name | signature of its SPDX id or of its address
FAMILIES = rf"""
apache-2.0 | apache | apache{LICENSE}{V}2 0 | apache 2 0|apache org licenses license 2 0
apache-1.1 | apache | apache{LICENSE}{V}1 1 | apache 1 1|apache org licenses license 1 1
apache-1.0 | apache | apache{LICENSE}{V}1 0 | apache 1 0|apache org licenses license 1 0
apache | apache | apache{LICENSE} | apache org licenses
mit | mit | mit{LICENSE}|mit x11 license | mit|opensource org licenses mit
mit-0 | mit | mit no attribution(?: license)? | mit 0|opensource org licenses mit 0
x11 | x11 | x11{LICENSE} | x11|spdx org licenses x11
isc | isc consortium | isc{LICENSE}|internet systems consortium license | isc|opensource org licenses isc
bsd-2-clause | bsd freebsd | (?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd){LICENSE} | bsd 2 clause|opensource org licenses bsd 2 clause
bsd-3-clause | bsd | (?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd){LICENSE} | bsd 3 clause|opensource org licenses bsd 3 clause
bsd-4-clause | bsd | (?:bsd 4 clause|4 clause bsd|original bsd){LICENSE} | bsd 4 clause|spdx org licenses bsd 4 clause
0bsd | bsd free | (?:zero clause bsd|bsd zero clause|free public){LICENSE} | bsd 0 clause|opensource org licenses 0bsd
bsd | bsd | bsd(?: style)?{LICENSE} | bsd
gpl-1.0 | gnu | gnu general public license{V}1(?: 0)? | gnu org licenses (?:old licenses )?gpl 1 0
gpl-2.0 | gnu | gnu general public license{V}2(?: 0)? | gnu org licenses (?:old licenses )?gpl 2 0
gpl-3.0 | gnu | gnu general public license{V}3(?: 0)? | gnu org licenses gpl 3 0
gpl-2.0 | gpl gplv2 | gplv2|gpl{V}2(?: 0)? | gpl 2 0(?: only| or later)?
gpl-3.0 | gpl gplv3 | gplv3|gpl{V}3(?: 0)? | gpl 3 0(?: only| or later)?
gpl | gnu | gnu general public license|gnu gpl | gnu org licenses gpl
lgpl-2.0 | gnu | gnu library general public license{V}2(?: 0)? | gnu org licenses old licenses lgpl 2 0
lgpl-2.1 | gnu | gnu lesser general public license{V}2 1 | gnu org licenses old licenses lgpl 2 1
lgpl-3.0 | gnu | gnu lesser general public license{V}3(?: 0)? | gnu org licenses lgpl 3 0
lgpl-2.1 | lgpl lgplv2 | lgplv2 1|lgpl{V}2 1 | lgpl 2 1(?: only| or later)?
lgpl-3.0 | lgpl lgplv3 | lgplv3|lgpl{V}3(?: 0)? | lgpl 3 0(?: only| or later)?
lgpl | gnu | gnu (?:lesser|library) general public license | gnu org licenses lgpl
agpl-3.0 | gnu | gnu affero general public license(?:{V}3(?: 0)?)? | gnu org licenses agpl 3 0
agpl-3.0 | agpl agplv3 | agplv3|agpl{V}3(?: 0)? | agpl 3 0(?: only| or later)?
gfdl | gnu | gnu free documentation license(?:{V}1 [0-3])? | gnu org licenses fdl 1 [0-3]
mpl-1.1 | mozilla | mozilla public license{V}1 1 | mozilla org mpl 1 1
mpl-2.0 | mozilla | mozilla public license{V}2 0 | mozilla org mpl 2 0
mpl-2.0 | mpl | mpl{V}2 0 | mpl 2 0
epl-1.0 | eclipse | eclipse public license{V}1 0 | eclipse org legal epl v10
epl-2.0 | eclipse | eclipse public license{V}2 0 | eclipse org legal epl 2 0
edl-1.0 | eclipse | eclipse distribution license{V}1 0 | eclipse org org documents edl v10
cddl-1.0 | cddl | cddl{V}1 0|common development and distribution license cddl | cddl 1 0
cddl-1.1 | cddl | cddl{V}1 1 | cddl 1 1
cpl-1.0 | cpl common | common public license{V}1 0|cpl{V}1 0 | cpl 1 0
eupl-1.1 | eupl | eupl{V}1 1 | eupl 1 1
eupl-1.2 | eupl | eupl{V}1 2|european union public licen[cs]e eupl | eupl 1 2
artistic-1.0 | artistic | artistic license{V}1 0 | artistic 1 0
artistic-2.0 | artistic | artistic license{V}2 0 | artistic 2 0
zlib | zlib | zlib(?: libpng)?{LICENSE} | zlib|opensource org licenses zlib
libpng | libpng | libpng{LICENSE}(?:{V}2)? | libpng 2 0
bsl-1.0 | boost | boost{LICENSE}(?:{V}1 0)? | boost org license 1 0 txt
busl-1.1 | business | business source license(?:{V}1 1)? | mariadb com bsl11
sspl-1.0 | sspl | sspl{V}1|server side public license sspl | sspl 1 0
elastic-2.0 | elastic | elastic license(?:{V}2 0)? | elastic 2 0|elastic co licensing elastic license
unlicense | unlicense | the unlicense | unlicense|unlicense org
wtfpl | wtfpl | wtfpl(?:{V}2)? | wtfpl|wtfpl net
psf-2.0 | python | python(?: software foundation)? license(?:{V}2)? | psf 2 0|python 2 0
php-3.01 | php | php license(?:{V}3 01)? | php 3 01|php net license 3 01
ruby | ruby | ruby s? ?license | ruby
openssl | openssl | openssl(?: ssleay)? license | openssl
postgresql | postgresql | postgresql license | postgresql|postgresql org about licen[cs]e
ncsa | ncsa | (?:university of illinois )?ncsa(?: open source)? license | ncsa
w3c | w3c | w3c software(?: notice)?(?: and)? license | w3c|w3 org consortium legal copyright software
ofl-1.1 | sil | sil open font license(?:{V}1 1)? | scripts sil org ofl
ofl-1.1 | ofl | ofl{V}1 1 | ofl 1 1
ms-pl | microsoft | microsoft public license | ms pl
ms-rl | microsoft | microsoft reciprocal license | ms rl
upl-1.0 | universal | universal permissive license(?:{V}1 0)? | upl 1 0
afl-3.0 | academic | academic free license(?:{V}3 0)? | afl 3 0
osl-3.0 | open | open software license{V}3 0 | osl 3 0
odbl-1.0 | database | open database license(?:{V}1 0)? | odbl 1 0
odc-by-1.0 | commons | open data commons attribution license(?:{V}1 0)? | odc by 1 0
pddl-1.0 | commons | open data commons public domain dedication | pddl 1 0
cdla-permissive | community | community data license agreement permissive(?:{V}[12] 0)? | cdla permissive [12] 0
cc0-1.0 | cc0 | cc0(?: 1 0)?(?: universal)? | creativecommons org publicdomain zero 1 0
cc-by-sa-3.0 | cc | cc by sa(?: license)? 3 0 | creativecommons org licenses by sa 3 0
cc-by-sa-4.0 | cc | cc by sa(?: license)? 4 0 | creativecommons org licenses by sa 4 0
cc-by-sa | cc | cc by sa | creativecommons org licenses by sa
cc-by-nc-3.0 | cc | cc by nc(?: license)? 3 0 | creativecommons org licenses by nc 3 0
cc-by-nc-4.0 | cc | cc by nc(?: license)? 4 0 | creativecommons org licenses by nc 4 0
cc-by-nc | cc | cc by nc | creativecommons org licenses by nc
cc-by-nc-sa | cc | cc by nc sa(?: [34] 0)? | creativecommons org licenses by nc sa
cc-by-nc-nd | cc | cc by nc nd(?: [34] 0)? | creativecommons org licenses by nc nd
cc-by-nd | cc | cc by nd(?: [34] 0)? | creativecommons org licenses by nd
cc-by-3.0 | cc | cc by(?: license)? 3 0 | creativecommons org licenses by 3 0
cc-by-4.0 | cc | cc by(?: license)? 4 0 | creativecommons org licenses by 4 0
cc-by | creative | creative commons attribution(?: license)?(?: [1-4] [05])?(?: international| unported)? | creativecommons org licenses by
cc-by-sa | creative | creative commons attribution share ?alike(?: [1-4] [05])? | creativecommons org licenses by sa
cc-by-nc | creative | creative commons attribution non ?commercial(?: [1-4] [05])? | creativecommons org licenses by nc
cc-by-nc-sa | creative | creative commons attribution non ?commercial share ?alike(?: [1-4] [05])? | creativecommons org licenses by nc sa
cc-by-nc-nd | creative | creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: [1-4] [05])? | creativecommons org licenses by nc nd
cc-by-nd | creative | creative commons attribution no ?deriv(?:ative)?s(?: [1-4] [05])? | creativecommons org licenses by nd
openrail | openrail | (?:creativeml |bigscience )?openrail(?: m)?(?: license)? | openrail|creativeml openrail m
jpl-image | jpl | jpl image use policy | jpl image
vim | vim | vim license | vim
beerware | beer | (?:the )?beer ware license | beerware
proprietary | proprietary | proprietary and confidential|proprietary(?: software)? license | licenseref proprietary
public-domain | domain | (?:dedicated to|placed in|released into|in) the public domain | creativecommons org publicdomain mark 1 0
"""

# Openings of well-known licence texts: label | keyword | signature.
OPENINGS = r"""
mit | hereby | permission is hereby granted free of charge to any person obtaining a copy
isc | purpose | permission to use copy modify and or distribute this software for any purpose with or without fee
bsd | redistribution | redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause | endorse | neither the name of .{1,80}? may be used to endorse or promote products
apache-2.0 | compliance | you may not use this file except in compliance with the license
gpl | redistribute | you can redistribute it and or modify it under the terms of the gnu general public license
lgpl | redistribute | you can redistribute it and or modify it under the terms of the gnu lesser general public license
zlib | implied | this software is provided as is without any express or implied warranty
unlicense | unencumbered | this is free and unencumbered software released into the public domain
proprietary | unauthorized | unauthorized copying of this file via any medium is strictly prohibited
"""

GRANT = r"(?:licensed|released|distributed|available|published|provided|made available) under(?: the terms of)?(?: the| an| a)? "

# Bytes that are no part of a word become spaces; letters A-Z become lower case.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def short_names() -> list[tuple[str, str]]:
    """Labels and SPDX ids, several as alternatives: names that are only meant where a text speaks of its licence."""
    rows = [re.split(r" \| ", line, maxsplit=3) for line in FAMILIES.strip().splitlines()]
    found = [(row[0].strip(), "|".join(name for name in row[3].strip().split("|") if not re.search(r" (?:org|com|net|co) ", f"{name} "))) for row in rows]
    return [(label, ids) for label, ids in found if ids]


def signature_rules() -> list[tuple[str, str, int, float, str, bool]]:
    """Every rule as ``(label, keywords, priority, confidence, signature, always counts)``, highest priority first."""
    rules = []
    for label, ids in short_names():
        keywords = " ".join(dict.fromkeys(name.split()[0] for name in ids.split("|")))
        rules.append((label, keywords, 4, 0.9, rf"(?:{GRANT}|licen[cs]e )(?:{ids})(?: licen[cs]e)?", False))
    for line in FAMILIES.strip().splitlines():
        label, keyword, name, address = (x.strip() for x in re.split(r" \| ", line, maxsplit=3))
        rules += [(label, "spdx", 5, 1.0, rf"spdx license identifier (?:{address})", False),
                  (label, keyword, 4, 0.95, rf"{GRANT}(?:{name})", False),
                  (label, keyword, 2, 0.7, name, False)]
        rules += [(label, " ".join(dict.fromkeys(first for first, _ in places)), 3, 0.9, "|".join(places[i][1] for i in range(len(places))), False)
                  for places in [[(a.split()[0], a) for a in address.split("|") if re.search(r" (?:org|com|net|co) ", a)]] if places]
    for line in OPENINGS.strip().splitlines():
        label, keyword, signature = (x.strip() for x in line.split(" | "))
        rules.append((label, keyword, 4, 0.95, signature, False))
    rules += [(label, phrase.split()[0], 1, 0.5, phrase, True) for phrase, label in PHRASES.items()]
    return sorted(rules, key=lambda rule: -rule[2])


class LicenseScanner:
    """Applies the rules to one text at a time."""

    def __init__(self) -> None:
        self.rules: dict[bytes, list] = {}
        for label, keywords, priority, confidence, signature, always in signature_rules():
            rule = (label, priority, confidence, re.compile(rf" (?:{signature})(?= )".encode()), always)
            for keyword in keywords.split():
                self.rules.setdefault(keyword.encode(), []).append(rule)
        # Further ids of an SPDX expression such as "MIT OR Apache-2.0". What stands before them is of any length.
        before = "(?<=spdx license identifier (?:[a-z0-9]+ ){1,24}(?:or|and) )"
        self.rules[b"spdx"] += [(label, 5, 1.0, regex.compile(rf" {before}(?:{ids})(?= )".encode()), False) for label, ids in short_names()]

    def __call__(self, text: bytes) -> tuple[int, list[dict]]:
        """The number of words, and the detections that stay, in order of priority."""
        words = text.translate(WORD_BYTES).split()
        keywords = self.rules.keys() & set(words)
        if not keywords:
            return len(words), []
        body, kept = b" %b " % b" ".join(words), []
        rules = {rule for keyword in keywords for rule in self.rules[keyword]}
        found = [(-priority, m.start(), -m.end(), label, confidence, always)
                 for label, priority, confidence, rule, always in rules for m in rule.finditer(body)]
        for _, start, end, label, confidence, always in sorted(found):
            if always or not any(k[0] <= start and -end <= k[1] for k in kept if not k[4]):
                kept.append((start, -end, label, confidence, always))
        return len(words), [
            {"label": label, "phrase": always, "first_word": body.count(b" ", 0, start),
             "words": body.count(b" ", start, end), "confidence": confidence} for start, end, label, confidence, always in kept]


DETECTIONS = "array<struct<label:string,phrase:boolean,first_word:bigint,words:bigint,confidence:double>>"


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Find licence notices in every whole text.

    Returns per row: the key column, ``n_words`` and ``detections``, an array of label, whether it is one of
    the plain phrases, first word (from 0), number of words, and confidence. A text without a notice, an
    empty or a null text has an empty array. Repeated rows and null keys are kept; an empty table gives no
    rows. Other columns are not read.
    """
    kind = docs.schema[key].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner()
        shape = pa.list_(pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("first_word", pa.int64()),
                                    ("words", pa.int64()), ("confidence", pa.float64())]))
        for batch in slices(batches, text):
            counts, found = zip(*map(scanner, utf8(batch.column(text))))
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(counts, pa.int64()), pa.array(found, shape)],
                                             [key, "n_words", "detections"])

    return docs.select(key, text).mapInArrow(scan, f"`{key}` {kind}, n_words long, detections {DETECTIONS}")
