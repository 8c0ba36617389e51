"""License statements in texts, by ordered signature rules.

A catalogue names the licenses and how texts write them. From each entry follow several regular
expressions, one for each way in which texts refer to a license: its identifier, a link to it, a
notice that something is licensed under it, or its name alone. Some licenses are also recognised by
a sentence of their own text. Rules run only on texts that hold all of their keywords.

Rules work on words (letters and digits in lower case), so line breaks and punctuation are free. A
detection that lies within another one of at least its rank is suppressed: in "GNU Lesser General
Public License", nothing but the lesser license is found. Set phrases always count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reasonscope.llm.words import WordBatch, slices, split_terms

#: Phrases that state a license by themselves, and its label.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Label; the words that a text must hold; the license's name as texts write it; its identifier in words.
#: LICENSE stands for either spelling of the word.
CATALOGUE = [
    ("mit", "mit license", "mit(?: x11)?(?: style)?", "mit"),
    ("x11", "x11 license", "x11(?: style)?", "x11"),
    ("isc", "isc license", "isc", "isc"),
    ("bsd-2-clause", "bsd", "(?:simplified|freebsd|2 clause|two clause) bsd|bsd 2 clause(?: simplified)?", "bsd 2 clause"),
    ("bsd-3-clause", "bsd", "(?:new|revised|modified|3 clause|three clause) bsd|bsd 3 clause(?: new)?", "bsd 3 clause"),
    ("bsd-4-clause", "bsd", "(?:original|old|4 clause|four clause) bsd|bsd 4 clause", "bsd 4 clause"),
    ("0bsd", "bsd", "(?:zero clause|0 clause|free public) bsd|bsd zero clause", "0bsd"),
    ("bsd", "bsd license", "bsd(?: style)?", "bsd"),
    ("apache-1.1", "apache", "apache(?: software)? LICENSE(?: version| v)? 1 1|apache 1 1", "apache 1 1"),
    ("apache-2", "apache", "apache(?: software)? LICENSE(?: version)? v?2(?: 0)?|apache v?2(?: 0)?", "apache 2 0"),
    ("gpl-1", "general public", "(?:gnu )?(?:general public LICENSE|gpl)(?: version)? v?1(?: 0)?", "gpl 1 0"),
    ("gpl-2", "general public", "(?:gnu )?general public LICENSE(?: gpl)?(?: version)? v?2(?: 0)?", "gpl 2 0"),
    ("gpl-3", "general public", "(?:gnu )?general public LICENSE(?: gpl)?(?: version)? v?3(?: 0)?", "gpl 3 0"),
    ("gpl-2", "gpl", "(?:gnu )?gpl(?: version)? v?2(?: 0)?|gplv2", "gpl 2 0 or later"),
    ("gpl-3", "gpl", "(?:gnu )?gpl(?: version)? v?3(?: 0)?|gplv3", "gpl 3 0 or later"),
    ("gpl", "gnu general public", "gnu general public LICENSE", "gpl"),
    ("lgpl-2.1", "lesser general", "(?:gnu )?lesser general public LICENSE(?: lgpl)?(?: version)? v?2(?: 1)?", "lgpl 2 1"),
    ("lgpl-3", "lesser general", "(?:gnu )?lesser general public LICENSE(?: lgpl)?(?: version)? v?3(?: 0)?", "lgpl 3 0"),
    ("lgpl-2", "library general", "(?:gnu )?library general public LICENSE(?:(?: version)? v?2(?: 0)?)?", "lgpl 2 0"),
    ("lgpl", "lesser general", "(?:gnu )?lesser general public LICENSE", "lgpl"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl(?:v[23]| v?[23](?: [01])?)?", "lgpl 2 1 or later"),
    ("agpl-3", "affero", "(?:gnu )?affero general public LICENSE(?:(?: version)? v?3(?: 0)?)?", "agpl 3 0"),
    ("gfdl", "free documentation", "(?:gnu )?free documentation LICENSE(?:(?: version)? 1 [123])?", "gfdl 1 3"),
    ("mpl-1.1", "mozilla", "mozilla public LICENSE(?: version| v)? 1 [01]", "mpl 1 1"),
    ("mpl-2", "mozilla", "mozilla public LICENSE(?:(?: version)? v?2(?: 0)?)?", "mpl 2 0"),
    ("epl-1", "eclipse", "eclipse public LICENSE(?:(?: version)? v?1(?: 0)?)?", "epl 1 0"),
    ("epl-2", "eclipse", "eclipse public LICENSE(?: version)? v?2(?: 0)?", "epl 2 0"),
    ("edl-1", "eclipse", "eclipse distribution LICENSE(?:(?: version)? v?1(?: 0)?)?", "edl 1 0"),
    ("cddl-1", "cddl", "cddl(?: version)?(?: 1 [01])?", "cddl 1 0"),
    ("cddl-1", "development distribution", "common development and distribution LICENSE(?: version)?(?: 1 [01])?", "cddl 1 1"),
    ("cpl-1", "common public", "common public LICENSE(?:(?: version)? v?1(?: 0)?)?", "cpl 1 0"),
    ("ipl-1", "ibm", "ibm public LICENSE(?:(?: version)? v?1(?: 0)?)?", "ipl 1 0"),
    ("eupl-1.2", "european union", "european union public LICEN[CS]E(?:(?: version| v)? 1 [012])?", "eupl 1 2"),
    ("cecill-2.1", "cecill", "cecill(?: [abc])?(?: free software LICENSE)?(?:(?: version| v)? [12](?: [01])?)?", "cecill 2 1"),
    ("artistic-1", "artistic", "artistic LICENSE(?: version)? 1(?: 0)?", "artistic 1 0"),
    ("artistic-2", "artistic", "artistic LICENSE(?:(?: version)? 2(?: 0)?)?", "artistic 2 0"),
    ("bsl-1", "boost", "boost software LICENSE(?:(?: version)? 1(?: 0)?)?", "bsl 1 0"),
    ("zlib", "zlib license", "zlib(?: libpng)?", "zlib"),
    ("libpng", "libpng license", "libpng", "libpng 2 0"),
    ("unlicense", "unlicense", "(?:the )?unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl(?: version 2)?", "wtfpl"),
    ("cc0-1", "cc0", "cc0(?: 1 0)?(?: universal)?", "cc0 1 0"),
    ("cc0-1", "creative commons zero", "creative commons zero(?: v?1 0)?(?: universal)?", "cc zero"),
    ("cc-pdm", "public domain mark", "(?:creative commons )?public domain mark(?: 1 0)?", "cc pdm 1 0"),
    ("psf-2", "python", "(?:python software foundation|psf) LICENSE(?:(?: version)? 2)?", "psf 2 0"),
    ("python-2", "python", "python LICENSE(?:(?: version)? 2(?: 0)?)?", "python 2 0"),
    ("php-3", "php", "php LICENSE(?:(?: version| v)? 3(?: 01?)?)?", "php 3 01"),
    ("ruby", "ruby license", "ruby", "ruby"),
    ("openssl", "openssl", "openssl(?: ssleay)? LICENSE", "openssl"),
    ("curl", "curl license", "curl", "curl"),
    ("ncsa", "ncsa", "(?:university of illinois )?ncsa(?: open source)? LICENSE", "ncsa"),
    ("postgresql", "postgresql license", "postgresql", "postgresql"),
    ("afl-3", "academic free", "academic free LICENSE(?:(?: version| v)? [123](?: [01])?)?", "afl 3 0"),
    ("osl-3", "open software license", "open software LICENSE(?:(?: version| v)? [123](?: [01])?)?", "osl 3 0"),
    ("ms-pl", "microsoft", "microsoft public LICENSE|ms pl", "ms pl"),
    ("ms-rl", "microsoft", "microsoft reciprocal LICENSE|ms rl", "ms rl"),
    ("ofl-1.1", "sil open font", "sil open font LICENSE(?:(?: version| v)? 1 [01])?", "ofl 1 1"),
    ("odbl-1", "open database", "open (?:data commons open )?database LICENSE(?:(?: version| v)? ?1(?: 0)?)?", "odbl 1 0"),
    ("odc-by-1", "open data commons", "open data commons attribution LICENSE(?:(?: version| v)? ?1(?: 0)?)?", "odc by 1 0"),
    ("pddl-1", "public domain dedication", "(?:open data commons )?public domain dedication and LICENSE", "pddl 1 0"),
    ("upl-1", "universal permissive", "universal permissive LICENSE(?:(?: version| v)? ?1(?: 0)?)?", "upl 1 0"),
    ("mulan-2", "mulan", "mulan(?: psl| permissive software LICENSE)(?:(?: version| v)? ?2)?", "mulanpsl 2 0"),
    ("blueoak-1", "blue oak", "blue oak model LICENSE(?: 1 0 0)?", "blueoak 1 0 0"),
    ("busl-1.1", "business source", "business source LICENSE(?:(?: version| v)? 1 1)?", "busl 1 1"),
    ("sspl-1", "server side public", "server side public LICENSE(?:(?: version| v)? ?1)?", "sspl 1 0"),
    ("elastic-2", "elastic", "elastic LICENSE(?:(?: version)? v?2(?: 0)?)?", "elastic 2 0"),
    ("openrail-m", "openrail", "(?:creativeml |bigscience )?openrail(?: m)?", "openrail m"),
    ("etalab-2", "licence ouverte", "licence ouverte(?: etalab)?(?:(?: version| v)? ?2(?: 0)?)?", "etalab 2 0"),
    ("ogl-3", "open government", "open government LICENSE(?:(?: version)? v?3(?: 0)?)?", "ogl uk 3 0"),
]
#: Terms that Creative Commons licenses combine, by their short forms.
TERMS = {"by": "attribution", "sa": "share ?alike", "nc": "non ?commercial", "nd": "no ?deriv(?:ative|ativework)?s?(?: works)?"}
COMBINED = ("by", "by sa", "by nd", "by nc", "by nc sa", "by nc nd")

#: A sentence of the license itself, by label.
SENTENCES = {
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
           "documentation files",
    "isc": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted",
    "apache-2": "unless required by applicable law or agreed to in writing software distributed under the license is distributed "
                "on an as is basis",
    "gpl": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license",
    "lgpl": "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general "
            "public license",
    "mpl-2": "this source code form is subject to the terms of the mozilla public license",
    "zlib": "this software is provided as is without any express or implied warranty in no event will the authors be held liable",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "bsl-1": "permission is hereby granted free of charge to any person or organization obtaining a copy of the software",
    "gfdl": "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license",
    "wtfpl": "everyone is permitted to copy and distribute verbatim or modified copies of this license document and changing it is "
             "allowed as long as the name is changed",
}

#: How sure each kind of rule is; a surer detection ranks higher.
CERTAINTY = {"phrase": 1.0, "sentence": 1.0, "identifier": 0.99, "link": 0.95, "notice": 0.9, "name": 0.6}
#: Each kind's expression around a license's NAME or its identifier's words (ID).
FORMS = {
    "identifier": r"spdx LICENSE identifier ID(?: only| or later)?",
    "link": r"(?:opensource|spdx) org LICENSEs? ID",
    "notice": r"(?:LICENSEd|released|distributed|available|published|provided|covered|governed|dual LICENSEd|shared|protected) "
              r"(?:under|by|with|according to) (?:(?:the|a|an|terms|conditions|and|of) ){0,6}(?:NAME)",
    "name": r"(?:NAME)(?: LICENSE)?",
}

SCHEMA = ("doc_id long, n_words long, "
          "detections array<struct<label:string,kind:string,first_word:bigint,last_word:bigint,certainty:double>>")


@dataclass(frozen=True)
class Rule:
    label: str
    kind: str
    keywords: frozenset[str]
    pattern: re.Pattern


def _keyword(word: str) -> str:
    """Forms of the word license, in either spelling, are one keyword."""
    return "license" if word.startswith(("licens", "licenc")) else word


def _rule(label: str, kind: str, keywords: str, expression: str) -> Rule:
    return Rule(label, kind, frozenset(_keyword(w) for w in keywords.split()),
                re.compile(rf"(?<!\S)(?:{expression.replace('LICENSE', 'licen[cs]e')})(?!\S)"))


@lru_cache(maxsize=1)
def rules() -> list[Rule]:
    """All rules, highest rank first."""
    combined = []
    for short in COMBINED:
        full = " ".join(TERMS[term] for term in short.split())
        version = "(?: (?:version )?[1234] [05])?(?: international| unported)?"
        label = "cc-" + short.replace(" ", "-")
        combined += [(label, "cc by", f"cc {short}{version}", f"cc {short} 4 0"),
                     (label, "creative commons", f"creative commons {full}(?: LICENSE)?{version}", f"creativecommons {short}")]
    found = [_rule(label, "phrase", phrase, phrase) for phrase, label in PHRASES.items()]
    found += [_rule(label, "sentence", text, text) for label, text in SENTENCES.items()]
    for label, keywords, name, identifier in [*CATALOGUE, *combined]:
        for kind, form in FORMS.items():
            if kind == "name" and "license" in keywords.split():  # a plain word names a license only together with that word
                form = form.removesuffix("?")
            by_identifier = "ID" in form
            found.append(_rule(label, kind, f"license {identifier}" if kind == "identifier" else "org" if by_identifier else keywords,
                               form.replace("NAME", name) if not by_identifier else form.replace("ID", identifier)))
    return sorted(found, key=lambda rule: -CERTAINTY[rule.kind])


def outermost(first: np.ndarray, last: np.ndarray, certainty: np.ndarray) -> np.ndarray:
    """Which spans no other one of at least their certainty encloses; of equal spans, the first stays."""
    kept = np.zeros(len(first), dtype=bool)
    for level in np.unique(certainty):
        rivals = np.flatnonzero(certainty >= level)
        order = rivals[np.lexsort((rivals, -last[rivals], first[rivals]))]
        furthest = np.maximum.accumulate(np.append(-1, last[order[:-1]]))
        free = order[furthest < last[order]]
        kept[free[certainty[free] == level]] = True
    return kept


def detect(words: list[str], active: list[Rule]) -> list[tuple[Rule, int, int]]:
    """What the rules find in a text: (rule, first word, last word), by place."""
    text = " ".join(words)
    found = [(rule, *m.span()) for rule in active for m in rule.pattern.finditer(text)]
    if not found:
        return []
    starts = np.array([0, *accumulate(len(w) + 1 for w in words)])
    first, last = np.searchsorted(starts, [f[1] for f in found]), np.searchsorted(starts, [f[2] for f in found]) - 1
    kept = outermost(first, last, np.array([CERTAINTY[f[0].kind] for f in found]))
    return sorted(((found[i][0], int(first[i]), int(last[i])) for i in range(len(found)) if kept[i] or found[i][0].kind == "phrase"),
                  key=lambda f: (f[1], f[2], f[0].label))


class Scanner:
    """Rules by the keywords that they need."""

    def __init__(self):
        self.rules = rules()
        self.keywords = sorted({word for rule in self.rules for word in rule.keywords})
        self.number = {word: i for i, word in enumerate(self.keywords)}
        self.active: dict[frozenset[int], list[Rule]] = {}

    def _active(self, present: frozenset[int]) -> list[Rule]:
        if present not in self.active:
            words = {self.keywords[i] for i in present}
            self.active[present] = [rule for rule in self.rules if rule.keywords <= words]
        return self.active[present]

    def scan(self, found: WordBatch) -> Iterator[list[tuple[Rule, int, int]]]:
        of_word = np.array([self.number.get(_keyword(w), -1) for w in found.vocabulary] or [-1])
        at = np.flatnonzero(of_word[found.ids] >= 0)
        bounds = np.searchsorted(at, np.concatenate(([0], found.ends)))
        for i, (start, end) in enumerate(zip(found.starts, found.ends, strict=True)):
            present = of_word[found.ids[at[bounds[i] : bounds[i + 1]]]]
            active = self._active(frozenset(np.unique(present).tolist())) if len(present) else []
            yield detect([found.vocabulary[j] for j in found.ids[start:end].tolist()], active) if active else []


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row with the licenses that its whole text states.

    Returns (doc_id, n_words, detections); a detection has the license's label, the kind of rule that
    found it, its first and last word counted from 0, and how certain that kind is. Null and empty
    texts have no words and no detections; repeated rows are scanned alike; a null id stays null; other
    columns are ignored; an empty table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner()
        kind = pa.list_(pa.struct([("label", pa.string()), ("kind", pa.string()), ("first_word", pa.int64()),
                                   ("last_word", pa.int64()), ("certainty", pa.float64())]))
        for batch in slices(batches, "text"):
            found = split_terms(batch.column("text"))
            detections = [[{"label": rule.label, "kind": rule.kind, "first_word": a, "last_word": b,
                            "certainty": CERTAINTY[rule.kind]} for rule, a, b in own] for own in scanner.scan(found)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.diff(found.ends, prepend=0)), pa.array(detections, kind)],
                                             ["doc_id", "n_words", "detections"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(run, SCHEMA)
