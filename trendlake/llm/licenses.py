"""Finding licence notices with ordered signature rules.

A rule is a pattern over a text's words with a label, a priority and a keyword. Some rules
know a licence by its own wording. The others are written once for each way to name a
licence and applied to every licence and version, which gives several hundred. A rule only
runs on texts that hold its keywords, and most texts hold none. Where detections
overlap, one that lies within another of equal or higher priority is suppressed.
"""

from __future__ import annotations

import re
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trendlake.llm.words import find_words

#: Bytes of words: ASCII letters and digits, and everything outside ASCII.
OF_WORD = np.zeros(256, bool)
OF_WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: Phrases that always count, with their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Label, name as a pattern of words, keywords (a text needs one of them) and versions of licences.
LICENSES = [
    ("mit", "mit", ("mit",), ()),
    ("apache", "apache(?: software| org licenses)?", ("apache",), ("1", "2")),
    ("gpl", "(?:gnu )?(?:gpl|general public)", ("gpl", "public"), ("1", "2", "3")),
    ("lgpl", "(?:gnu )?(?:lgpl|(?:lesser|library) general public)", ("lgpl", "public"), ("2", "3")),
    ("agpl", "(?:gnu )?(?:agpl|affero general public)", ("agpl", "affero"), ("1", "3")),
    ("gfdl", "(?:gnu )?(?:gfdl|free documentation)", ("gfdl", "documentation"), ("1",)),
    ("bsd", "bsd", ("bsd",), ("2", "3", "4")),
    ("mpl", "(?:mpl|mozilla public)", ("mpl", "mozilla"), ("1", "2")),
    ("epl", "(?:epl|eclipse public)", ("epl", "eclipse"), ("1", "2")),
    ("eupl", "(?:eupl|european union public)", ("eupl", "european"), ("1",)),
    ("cddl", "(?:cddl|common development and distribution)", ("cddl", "distribution"), ("1",)),
    ("artistic", "artistic", ("artistic",), ("1", "2")),
    ("isc", "isc", ("isc",), ()),
    ("zlib", "zlib", ("zlib",), ()),
    ("boost", "boost software", ("boost",), ("1",)),
    ("wtfpl", "wtfpl", ("wtfpl",), ("2",)),
    ("unlicense", "unlicense", ("unlicense",), ()),
    ("odbl", "(?:odbl|open database)", ("odbl", "database"), ("1",)),
    ("ofl", "(?:ofl|open font)", ("ofl", "font"), ("1",)),
    ("cc-by", "(?:(?:cc|creativecommons org licenses) by|creative commons attribution)", ("cc", "commons"), ("1", "2", "3", "4")),
    ("cc-by-sa", "(?:(?:cc|creativecommons org licenses) by sa|creative commons attribution share ?alike)", ("cc", "commons"), ("1", "2", "3", "4")),
    ("cc-by-nd", "(?:(?:cc|creativecommons org licenses) by nd|creative commons attribution no ?deriv[a-z]*)", ("cc", "commons"), ("1", "2", "3", "4")),
    ("cc-by-nc", "(?:(?:cc|creativecommons org licenses) by nc|creative commons attribution non ?commercial)", ("cc", "commons"), ("1", "2", "3", "4")),
    ("cc-by-nc-sa", "(?:(?:cc|creativecommons org licenses) by nc sa|creative commons attribution non ?commercial share ?alike)", ("cc", "commons"), ("1", "2", "3", "4")),
    ("cc-by-nc-nd", "(?:(?:cc|creativecommons org licenses) by nc nd|creative commons attribution non ?commercial no ?deriv[a-z]*)", ("cc", "commons"), ("1", "2", "3", "4")),
    ("cc0", "(?:cc0|cc zero|creative commons zero|creativecommons org publicdomain zero)", ("cc", "commons"), ("1",)),
]

#: Start of an SPDX tag, with the licences that "or" and "and" put before the one looked for.
TAG = "spdx license identifier (?:(?:[^ ]+ ){{1,6}}?(?:or|and) ){{0,4}}"

#: Priority, keyword and pattern of each way to name a licence: {name}, and {version} for rules of one version.
#: Where a pattern has a group, only the group's words count as the place. Without other words around, a number
#: may only follow a name directly in short forms such as gpl3, as apache2 is mostly the server.
FORMS = [
    (100, "spdx", TAG + "({name}(?: ?v)? ?{version}(?: [0-9]+)?)"),
    (95, "published", "(?:under (?:the )?(?:terms of (?:the )?)?)?{name} licen[cs]e as published by the free software foundation(?: either)? version {version}(?: [0-9]+)?"),
    (95, "under", "under (?:(?:the|an?) )?(?:terms of (?:the )?)?{name}(?: licen[cs]e)?(?: version| ?v)? ?{version}(?: [0-9]+)?"),
    (90, "spdx", TAG + "({name})"),
    (85, "licen", "{name} licen[cs]e(?: version| v)? ?{version}(?: [0-9]+)?"),
    (85, "licen", "{name}(?: version| ?v)? ?{version}(?: [0-9]+)? licen[cs]ed?"),
    (85, "version", "version {version}(?: [0-9]+)? of (?:the )?{name}(?: licen[cs]e)?"),
    (80, "licen", "licen[cs]e[ds]? (?:is )?{name}(?: version| ?v)? ?{version}(?: [0-9]+)?"),
    (75, "", "{name}(?:(?: version| v)? | ?v|(?<=pl)){version}(?: [0-9]+)?"),
    (70, "under", "under (?:(?:the|an?) )?(?:terms of (?:the )?)?{name}(?: licen[cs]e)?"),
    (65, "licen", "licen[cs]e[ds]? (?:is )?{name}"),
    (60, "licen", "{name} licen[cs]ed?"),
]

_MIT = "permission is hereby granted free of charge to any person obtaining a copy"
_BSD = "redistribution and use in source and binary forms"
_ISC = "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"

#: Label, keyword and pattern of wording that a licence's own text or standard notice has. Where licences
#: share their first words, the longer pattern suppresses the shorter one.
WORDINGS = [
    ("mit", "hereby", _MIT),
    ("mit", "substantial", "this permission notice shall be included in all copies or substantial portions of the software"),
    ("mit-0", "hereby", _MIT + " of this software (?:[^ ]+ ){0,60}?furnished to do so the software is provided"),
    ("ncsa", "hereby", _MIT + " of this software and associated documentation files the software to deal with the software"),
    ("ofl-1", "hereby", _MIT + " of the font software"),
    ("boost-1", "hereby", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("bsd", "redistribution", _BSD),
    ("bsd-2", "redistribution", _BSD + " (?:(?!neither the |all advertising |the end user |developed by the apache )[^ ]+ ){0,90}?this software is provided"),
    ("bsd-3", "redistribution", _BSD + " (?:(?!all advertising |this software is provided )[^ ]+ ){0,90}?(?:neither the names?|the names?(?: of)?(?: [^ ]+){1,12}? may not be used to endorse)"),
    ("bsd-4", "redistribution", _BSD + " (?:(?!this software is provided )[^ ]+ ){0,90}?all advertising materials mentioning features(?: (?!this software is provided )[^ ]+){0,60}"),
    ("apache-1", "redistribution", _BSD + " (?:(?!this software is provided )[^ ]+ ){0,120}?software developed by the apache(?: (?!this software is provided )[^ ]+){0,90}"),
    ("isc", "hereby", _ISC),
    ("0bsd", "hereby", _ISC + " the software is provided"),
    ("hpnd", "permission", "permission to use copy modify(?: and)? distribute(?: and sell)? this software and its documentation for any purpose"),
    ("zlib", "freely", "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("wtfpl", "fuck", "do what the fuck you want to(?: public licen[cs]e)?"),
    ("apache-2", "writing", "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis"),
    ("apache-2", "sections", "terms and conditions for use reproduction and distribution as defined by sections 1 through 9 of this document"),
    ("gpl-2", "freedom", "designed to take away your freedom to share and change it by contrast the gnu general public license is"),
    ("lgpl-2", "freedom", "designed to take away your freedom to share and change it by contrast the gnu general public licenses are"),
    ("gpl-3", "freedom", "designed to take away your freedom to share and change the works by contrast the gnu general public license is"),
    ("agpl-3", "freedom", "designed to take away your freedom to share and change the works by contrast our general public licenses are"),
    ("lgpl-3", "incorporates", "this version of the gnu lesser general public license incorporates the terms and conditions of version 3 of the gnu general public license"),
    ("mpl-2", "mozilla", "subject to the terms of the mozilla public license v 2 0"),
    ("cc0-1", "deed", "associated a work with this deed has dedicated the work to the public domain"),
    ("bsd-3", "bsd", "(?:(?:3|three) clause|new|revised|modified) bsd(?: licen[cs]ed?)?"),
    ("bsd-2", "bsd", "(?:(?:2|two) clause|simplified) bsd(?: licen[cs]ed?)?"),
    ("boost-1", "spdx", TAG.format() + "(bsl 1 0)"),
    ("mit-0", "spdx", TAG.format() + "(mit 0)"),
    ("0bsd", "0bsd", "0bsd"),
]

#: Priority, label, keyword and pattern of notices that name no licence.
NOTICES = [
    (50, "all-rights-reserved", "reserved", "all rights reserved"),
    (50, "public-domain", "domain", "(?:in|into|to) the public domain"),
    (40, "copyright", "copyright", "copyright (?:c )?(?:19|20)[0-9][0-9]"),
]


class Rule(NamedTuple):
    priority: int
    label: str
    pattern: re.Pattern[bytes]


def _compiled(words: str) -> re.Pattern[bytes]:
    """The pattern for whole words between single spaces."""
    return re.compile(f"(?<= ){words}(?= )".encode())


@lru_cache(maxsize=1)
def rules() -> dict[tuple[tuple[bytes, ...], bytes], list[Rule]]:
    """All rules by their keywords: a text needs one of the first and, if there is one, the second."""
    made: dict[tuple[tuple[bytes, ...], bytes], list[Rule]] = {}
    for priority, label, keyword, text in [*NOTICES, *((90, *wording) for wording in WORDINGS)]:
        made.setdefault(((keyword.encode(),), b""), []).append(Rule(priority, label, _compiled(text)))
    for label, name, keywords, versions in LICENSES:
        for priority, keyword, form in FORMS:
            own = made.setdefault((tuple(k.encode() for k in keywords), keyword.encode()), [])
            for version in versions if "{version}" in form else ("",):
                full = f"{label}-{version}" if version else label
                own.append(Rule(priority, full, _compiled(form.format(name=name, version=version))))
    return made


@lru_cache(maxsize=1)
def keywords() -> frozenset[bytes]:
    """Keywords of all rules."""
    return frozenset(k for one_of, both in rules() for k in (*one_of, both))


def rules_for(text: bytes) -> list[Rule]:
    """The rules whose keywords a lower-case text holds."""
    held = {k for k in keywords() if k in text}
    return [r for (one_of, both), own in rules().items() if both in held and not held.isdisjoint(one_of) for r in own]


class Detection(NamedTuple):
    priority: int
    label: str
    start: int
    end: int


def unsuppressed(found: list[Detection]) -> list[Detection]:
    """Detections that lie in no other of equal or higher priority; of equal places the first label stays."""
    kept: list[Detection] = []
    for priority in sorted({d.priority for d in found}, reverse=True):
        above = sorted((d.start, d.end) for d in kept)
        starts, reach = [s for s, _ in above], np.maximum.accumulate([e for _, e in above] or [-1])
        furthest = -1
        for d in sorted((d for d in found if d.priority == priority), key=lambda d: (d.start, -d.end, d.label)):
            covering = np.searchsorted(starts, d.start, "right")
            if d.end > furthest and (not covering or reach[covering - 1] < d.end):
                kept.append(d)
            furthest = max(furthest, d.end)
    return kept


def _phrase_places(text: bytes, spaces: np.ndarray) -> dict[str, list[int]]:
    """Words at which each phrase starts, by its label."""
    found = {}
    for phrase, label in PHRASES.items():
        places = [m.start() for m in re.finditer(f"(?= {phrase} )".encode(), text)]
        if places:
            found[label] = np.searchsorted(spaces, places).tolist()
    return found


def scan(text: bytes, active: list[Rule]) -> tuple[dict[str, list[int]], list[Detection]]:
    """Places of the fixed phrases, and the detections that stand, in lower-case words with a space around each."""
    spaces = np.flatnonzero(np.frombuffer(text, np.uint8) == 0x20)
    found = [
        Detection(rule.priority, rule.label, int(start), int(end))
        for rule in active
        for m in rule.pattern.finditer(text)
        for start, end in [np.searchsorted(spaces, m.span(rule.pattern.groups)) - (1, 1)]
    ]
    return _phrase_places(text, spaces), unsuppressed(found)


def find_licenses(docs: DataFrame) -> DataFrame:
    """Licence notices of every row of `docs`, which needs columns doc_id and text; others are ignored.

    Words are runs of ASCII letters, digits and characters outside ASCII, lower-cased.
    Columns: doc_id, n_words, n_base (places of the fixed phrases), first_word and
    last_word (their smallest and largest first word, from 0, else null), base_labels,
    labels (also those of the rules; both distinct, sorted and joined by commas) and
    score, the priority of the surest detection from 0 to 1. A null text has no words.
    """

    def look(batches):
        for batch in batches:
            rows = []
            for part in find_words(batch.column(1), OF_WORD):
                content = part.data.tobytes().lower()
                for i, (start, end) in enumerate(zip(part.rows[:-1].tolist(), part.rows[1:].tolist())):
                    own, base, found = content[part.offsets[i] : part.offsets[i + 1]], {}, []
                    active = rules_for(own)
                    if active:  # the fixed phrases hold keywords of rules too
                        spans = zip(part.starts[start:end].tolist(), part.ends[start:end].tolist())
                        base, found = scan(b" " + b" ".join([content[a:b] for a, b in spans]) + b" ", active)
                    places = [p for own in base.values() for p in own]
                    score = max([d.priority / 100 for d in found] + [0.9] * bool(base), default=0.0)
                    labels = ",".join(sorted({*base, *(d.label for d in found)}))
                    rows.append((end - start, len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)), labels, score))
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    schema = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return docs.select("doc_id", "text").mapInArrow(look, schema)
