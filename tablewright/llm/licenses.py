"""Licence recognition by sentence rules.

Texts are cut into sentences and normalised. Each sentence that licences are
known to use has an identifier; a licence is recognised where the identifiers
found in a text contain one of its rules in order. Rules are tried from the
longest to the shortest, and a sentence serves one rule only.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tablewright.llm.groups import id_and_text

# Known sentences of common licences, as patterns over normalised text (lower case, single spaces, no comment signs).
SENTENCES = {
    "spdx": r"spdx-license-identifier: ?(?P<name>(\( ?)*[a-z0-9.:+-]+( ?\))*( (and|or|with) (\( ?)*[a-z0-9.:+-]+( ?\))*)*)",
    "apache-2": r"licensed under (the )?(terms of the )?apache[ -](licen[sc]e,? )?(version |v)?2(\.0)?",
    "apache-use": r"you may not use this file except in compliance with the license",
    "apache-basis": r"distributed on an \"?as is\"? basis,? without warranties or conditions of any kind",
    "gpl-3": r"(licensed|released|distributed) under (the )?(terms of the )?(gnu general public license|gnu gpl|gpl),?[ -]?(version |v)?3",
    "gpl-2": r"(licensed|released|distributed) under (the )?(terms of the )?(gnu general public license|gnu gpl|gpl),?[ -]?(version |v)?2",
    "agpl-3": r"(licensed|released|distributed) under (the )?(terms of the )?(gnu affero general public license|gnu agpl|agpl),? ?(version |v)3",
    "lgpl": r"(licensed|released|distributed) under (the )?(terms of the )?(gnu lesser general public license|gnu lgpl|lgpl)",
    "gnu-redistribute": r"you can redistribute it and/or modify it under the terms of the gnu (?P<kind>(lesser |affero )?general) public license as published by the free software foundation",
    "gnu-version": r"either version (?P<version>[123](\.[01])?) of the license,? or \(at your option\) any later version",
    "mit-name": r"(licensed|released|distributed|available) under the (terms of the )?mit licen[sc]e",
    "mit-grant": r"permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "mit-notice": r"the above copyright notice and this permission notice shall be included in all copies",
    "as-is": r"(the|this) software is provided (by .+? )?\"?as is\"?",
    "bsd-forms": r"redistribution and use in source and binary forms,? with or without modification,? are permitted",
    "bsd-source": r"redistributions of source code must retain the above copyright notice",
    "bsd-binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd-name": r"neither the names? of .+? may be used to endorse or promote products",
    "bsd-named": r"(licensed|released|distributed) under the (?P<clauses>[23])-clause bsd licen[sc]e",
    "isc-grant": r"permission to use, copy, modify,? and/?(or)? distribute this software for any purpose with or without fee is hereby granted",
    "mpl-2": r"(subject to the terms of|under) the mozilla public license,? ?v?(\.|ersion)? ?2\.0",
    "cc": r"licensed under (a |the )?(cc|creative commons)[ -](?P<terms>by(-nc)?(-sa|-nd)?|zero|0)( ?(?P<version>[1-4]\.[0-9]))?",
    "cc-long": r"under (a |the )?creative commons (?P<words>attribution([ -](noncommercial|non-commercial|sharealike|share alike|noderivatives|noderivs|no derivatives))*) (?P<version>[1-4]\.[0-9])",
    "epl": r"under the (terms of the )?eclipse public license,? ?(- )?v?(\.|ersion)? ?(?P<version>[12]\.0)",
    "zlib-use": r"permission is granted to anyone to use this software for any purpose,? including commercial applications",
    "zlib-origin": r"the origin of this software must not be misrepresented",
    "boost": r"(distributed|licensed) under the boost software license,? version 1\.0",
    "boost-grant": r"permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",
    "unlicense": r"this is free and unencumbered software released into the public domain",
    "wtfpl": r"you just do what the fuck you want to",
    "artistic-2": r"(licensed|released|distributed) under the (terms of the )?artistic license,? ?(version |v)?2(\.0)?",
    "eupl": r"licensed under the (european union public licen[sc]e|eupl),? ?(version |v\. ?|v)?(?P<version>1\.[12])",
    "cddl": r"subject to the terms of the common development and distribution license,? ?(version |v)?(?P<version>1\.[01])?",
    "ofl": r"licensed under the sil open font license,? version 1\.1",
    "public-domain": r"(released into|dedicated to) the public domain",
    "all-rights": r"all rights reserved",
}
# A licence and the sentences that its texts have, in order. {…} takes a part that the sentence before it named.
RULES = (
    ("BSD-3-Clause", ("bsd-forms", "bsd-source", "bsd-binary", "bsd-name")),
    ("BSD-2-Clause", ("bsd-forms", "bsd-source", "bsd-binary")),
    ("Apache-2.0", ("apache-2", "apache-use", "apache-basis")),
    ("Apache-2.0", ("apache-use", "apache-2", "apache-basis")),
    ("MIT", ("mit-grant", "mit-notice", "as-is")),
    ("GPL", ("gnu-redistribute", "gnu-version")),
    ("ISC", ("isc-grant", "as-is")),
    ("Apache-2.0", ("apache-2",)),
    ("GPL-3.0", ("gpl-3",)),
    ("GPL-2.0", ("gpl-2",)),
    ("AGPL-3.0", ("agpl-3",)),
    ("LGPL", ("lgpl",)),
    ("GPL", ("gnu-redistribute",)),
    ("MIT", ("mit-name",)),
    ("MIT", ("mit-grant",)),
    ("BSD-{clauses}-Clause", ("bsd-named",)),
    ("ISC", ("isc-grant",)),
    ("MPL-2.0", ("mpl-2",)),
    ("CC-{terms}-{version}", ("cc",)),
    ("CC", ("cc-long",)),
    ("EPL-{version}", ("epl",)),
    ("Zlib", ("zlib-use", "zlib-origin")),
    ("BSL-1.0", ("boost",)),
    ("BSL-1.0", ("boost-grant",)),
    ("Unlicense", ("unlicense", "public-domain")),
    ("WTFPL", ("wtfpl",)),
    ("Artistic-2.0", ("artistic-2",)),
    ("EUPL-{version}", ("eupl",)),
    ("CDDL-{version}", ("cddl",)),
    ("OFL-1.1", ("ofl",)),
    ("{name}", ("spdx",)),
    ("public-domain", ("public-domain",)),
    ("proprietary", ("all-rights",)),
)
_KNOWN = [(name, re.compile(pattern)) for name, pattern in SENTENCES.items()]
# Words of which each known sentence has one; other stretches of a text are not looked at closely.
_HINT = re.compile(r"licen[sc]e|permission|redistribut|software|copyright|public domain|all rights|neither the name|\bgpl", re.IGNORECASE)
_SENTENCE_END = re.compile(r"[.;!?](?=\s+[A-Z*/#\"(]|\s*$)|\n\s*(?:\W{0,4}\s*)?\n")
_COMMENT = re.compile(r"(?m)^[ \t]*(?:/\*+|\*+/?|//+|#+|--|;+|>+)[ \t]?")
_SPDX_LINE = re.compile(r"(?i)(spdx-license-identifier:[^\n]*)\n")
# A sentence is looked for within this many characters before and after a hint; known sentences are shorter.
_REACH = 400


def sentences(text: str) -> Iterator[tuple[int, str]]:
    """(start, normalised sentence) of every sentence with a hint in it.

    Where no sentence ends, the surroundings of neighbouring hints stay together, so none is cut through a known sentence.
    """
    done = 0
    for hint in _HINT.finditer(text):
        if hint.start() < done:
            continue
        low = max(done, hint.start() - _REACH)
        ends = [m.end() for m in _SENTENCE_END.finditer(text, low, hint.start())]
        start = ends[-1] if ends else low
        last = hint
        while last:
            done = min(len(text), last.end() + _REACH)
            end = _SENTENCE_END.search(text, last.end(), done)
            if end and (end.end() < done or done == len(text)):
                done = end.end()
                break
            last = _HINT.search(text, last.end(), min(len(text), done + _REACH))
        plain = _COMMENT.sub("", _SPDX_LINE.sub(r"\1 ;\n", text[start:done])).replace("“", '"').replace("”", '"').replace("``", '"').replace("''", '"')
        yield start, " ".join(plain.lower().split())


def sentence_ids(text: str) -> list[tuple[int, str, dict[str, str]]]:
    """(start, identifier, named parts) of the known sentences of a text in order."""
    found = []
    for start, sentence in sentences(text):
        own = [(m.start(), name, {k: v for k, v in m.groupdict().items() if v}) for name, pattern in _KNOWN for m in pattern.finditer(sentence)]
        for _, name, parts in own:
            while name == "spdx" and parts["name"].count(")") > parts["name"].count("("):  # the bracket was opened before the notice
                parts["name"] = parts["name"][:parts["name"].rindex(")")].rstrip()
        found += [(start, name, parts) for _, name, parts in sorted(own, key=lambda x: x[0])]
    return found


def _creative_commons(words: str, version: str) -> str:
    """The short name of a Creative Commons licence that is written out."""
    terms = ["BY"] + [short for word, short in (("commercial", "NC"), ("share", "SA"), ("deriv", "ND")) if word in words]
    return f"CC-{'-'.join(terms)}-{version}"


def recognise(ids: list[tuple[int, str, dict[str, str]]]) -> list[tuple[int, str]]:
    """(start, licence) of each rule whose sentences occur in order, longest rules first.

    Reserved rights alone mean a proprietary text; next to a licence they mean nothing.
    """
    used, found = [False] * len(ids), []
    places: dict[str, list[int]] = {}
    for i, (_, name, _) in enumerate(ids):
        places.setdefault(name, []).append(i)
    for licence, rule in RULES:
        if any(name not in places for name in rule) or licence == "proprietary" and found:
            continue
        free = [[i for i in places[name] if not used[i]] for name in rule]
        at = [0] * len(rule)
        while True:
            taken: list[int] = []
            for k, own in enumerate(free):
                while at[k] < len(own) and taken and own[at[k]] < taken[-1]:
                    at[k] += 1
                if at[k] == len(own):
                    break
                taken.append(own[at[k]])
                at[k] += 1
            if len(taken) < len(rule):
                break
            parts = {key: value for p in taken for key, value in ids[p][2].items()}
            name = licence
            if licence == "GPL":
                name = {"lesser general": "LGPL", "affero general": "AGPL"}.get(parts.get("kind", ""), "GPL") + (f"-{parts['version']}-or-later" if "version" in parts else "")
            elif licence == "CC":
                name = _creative_commons(parts["words"], parts["version"])
            elif "{" in licence:
                name = re.sub(r"-?\{(\w+)\}", lambda m: m[0][:m[0].index("{")] + parts[m[1]].upper() if m[1] in parts else "", licence)
            found.append((ids[taken[0]][0], name))
            for p in taken:
                used[p] = True
    return sorted(found)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``licenses`` (sorted names, each once), ``sentence_ids`` in order and ``starts`` of the recognised licences.

    An SPDX expression, such as ``MIT OR APACHE-2.0``, is one name. Positions count code points. Null and empty texts, and texts without known
    sentences, have empty arrays. Documents stay where they are; no row moves.
    """
    rows = id_and_text(docs, id_col, text_col)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [sentence_ids(text) for text in batch["text"].to_pylist()]
            found = [recognise(own) for own in ids]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array([sorted({n for _, n in own}) for own in found], pa.list_(pa.string())),
                 pa.array([[n for _, n, _ in own] for own in ids], pa.list_(pa.string())), pa.array([[s for s, _ in own] for own in found], pa.list_(pa.int64()))],
                [id_col, "licenses", "sentence_ids", "starts"])

    return rows.mapInArrow(scan, f"`{id_col}` {rows.schema['id'].dataType.simpleString()}, licenses array<string>, sentence_ids array<string>, starts array<long>")
