"""Recognise licence notices in texts by their sentences.

A notice is a sequence of well-known sentences. Each sentence of a text is
normalised and mapped to the identifier of a known licence sentence; rules
then name the licence for an ordered sequence of identifiers. Rules are tried
from the most to the least specific, and a rule's sentences are spent once it
matched, so that a three-clause notice is not also reported as a two-clause
one. Licence-like sentences that no identifier covers are counted, for review.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.llm.text import read_table

_VERSION = r"[ -]*(version |v\.? ?)?"
_GPL = r"(gnu )?(gpl|general public license)"
_CC = r"(cc[ -]|creative commons )"
#: How texts and SPDX tags name licences, most specific first. Names are read in lower case,
#: with runs of other characters than letters, digits, ".", "+", "-" as one space.
NAMES = {
    "GPL-3.0-or-later": rf"{_GPL}{_VERSION}3(\.0)?(-or-later|\+| or (any )?later)",
    "GPL-2.0-or-later": rf"{_GPL}{_VERSION}2(\.0)?(-or-later|\+| or (any )?later)",
    "AGPL": rf"(gnu )?(agpl|affero general public license)({_VERSION}[0-9.]*[0-9])?(-only|-or-later|\+)?",
    "LGPL": rf"(gnu )?(lgpl|(lesser|library) general public license)({_VERSION}[0-9.]*[0-9])?(-only|-or-later|\+)?",
    "GPL-3.0": rf"{_GPL}{_VERSION}3(\.0)?(-only)?",
    "GPL-2.0": rf"{_GPL}{_VERSION}2(\.0)?(-only)?",
    "GPL": _GPL,
    "Apache-2.0": rf"apache( software)?( license)?{_VERSION}2(\.0)?",
    "MIT": r"(mit|expat)",
    "BSD-3-Clause": r"(bsd[ -](3|three)[ -]clause|(3|three)[ -]clause bsd|(new|revised|modified) bsd)",
    "BSD-2-Clause": r"(bsd[ -](2|two)[ -]clause|(2|two)[ -]clause bsd|simplified bsd|freebsd)",
    "ISC": r"isc",
    "BSD": r"bsd",
    "BSL-1.0": rf"(boost( software)?( license)?|bsl){_VERSION}1\.0",
    "MPL-2.0": rf"(mpl|mozilla public license){_VERSION}2(\.0)?",
    "EPL-2.0": rf"(epl|eclipse public license){_VERSION}2(\.0)?",
    "Artistic-2.0": rf"artistic( license)?{_VERSION}2(\.0)?",
    "Zlib": r"zlib",
    "CC-BY-NC-SA": rf"{_CC}(by|attribution)-(nc|noncommercial)-(sa|sharealike)",
    "CC-BY-NC-ND": rf"{_CC}(by|attribution)-(nc|noncommercial)-(nd|noderivs|noderivatives)",
    "CC-BY-NC": rf"{_CC}(by|attribution)-(nc|noncommercial)",
    "CC-BY-SA": rf"{_CC}(by|attribution)-(sa|sharealike)",
    "CC-BY-ND": rf"{_CC}(by|attribution)-(nd|noderivs|noderivatives)",
    "CC-BY": rf"{_CC}(by|attribution)",
    "CC0-1.0": r"(cc0|creative commons zero)",
    "Unlicense": r"unlicense",
}

_DENIED = r"(?<!\b(?:not|never|longer|isn t|aren t) (?:be |been |available |released |distributed )?)"
_GRANTED = (rf"{_DENIED}\b(licen[sc]ed|released|distributed|available|published|provided|offered) (under|with|by)"
            r"( (the|a|an|terms|conditions|of|and))*")


def _stated(name: str) -> str:
    """Sentences that put a work under the licence, or that are nothing but its name or tag.

    A sentence that only speaks of the licence, or denies it, isn't among them.
    """
    end = r"(?![a-z0-9+-]|\.[a-z0-9])"
    return (rf"{_GRANTED} {name}{end}|\blicen[sc]e( is)?( the)? {name}{end}|{_DENIED}\b{name}[ -]licen[sc]ed\b"
            rf"|^(spdx-license-identifier )?(the )?{name}( licen[sc]e)?([ -][0-9.]+)?\.?$")


#: Identifier of each known sentence and the pattern of its normalised form. The sentences of
#: whole notices come first; a sentence that states a licence by name has the name as identifier.
SENTENCES = {
    "apache2-file": r"\byou may not use this file except in compliance with the license\b",
    "asis-law": r"\bunless required by applicable law or agreed to in writing\b",
    "permission": r"\bpermission is hereby granted free of charge to any person obtaining a copy\b",
    "notice-kept": r"\bthe above copyright notice and this permission notice shall be included in all copies\b",
    "isc-grant": r"\bpermission to use copy modify and or distribute this software for any purpose\b",
    "bsd-grant": r"\bredistribution and use in source and binary forms with or without modification are permitted\b",
    "bsd-source": r"\bredistributions of source code must retain the above copyright notice\b",
    "bsd-binary": r"\bredistributions in binary form must reproduce the above copyright notice\b",
    "bsd-names": r"\bneither the name of .* may be used to endorse or promote products\b",
    "gpl3-later": r"\bgnu general public license.* version 3\b.* any later version\b",
    "gpl2-later": r"\bgnu general public license.* version 2\b.* any later version\b",
    "later": r"\bor at your option any later version\b",
    **{name: _stated(pattern) for name, pattern in NAMES.items()},
    "agpl-terms": r"\b(terms of|see) the gnu affero general public license\b",
    "lgpl-terms": r"\b(terms of|see) the gnu (lesser|library) general public license\b",
    "gpl3-terms": r"\bterms of the gnu general public license( as published by the free software foundation)? (either )?version 3\b",
    "gpl2-terms": r"\bterms of the gnu general public license( as published by the free software foundation)? (either )?version 2\b",
    "gpl-terms": r"\b(terms of|see) the gnu general public license\b",
    "mpl2-terms": rf"\bsubject to the terms of the mozilla public license{_VERSION}2\.0",
    "unlicense-grant": r"\bfree and unencumbered software released into the public domain\b",
    "reserved": r"\ball rights reserved\b",
}

#: Licence named by an ordered sequence of sentences, most specific first.
#: Other licence sentences may stand between the members of a sequence.
RULES = [
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("Apache-2.0", ["Apache-2.0", "apache2-file", "asis-law"]),
    ("MIT", ["permission", "notice-kept"]),
    ("GPL-3.0-or-later", ["gpl3-later"]),
    ("GPL-2.0-or-later", ["gpl2-later"]),
    *[(f"GPL-{v}.0-or-later", [first, "later"]) for v in (3, 2) for first in (f"gpl{v}-terms", f"GPL-{v}.0")],
    *[(name, [name]) for name in NAMES],
    ("MIT", ["permission"]),
    ("ISC", ["isc-grant"]),
    ("AGPL", ["agpl-terms"]),
    ("LGPL", ["lgpl-terms"]),
    ("GPL-3.0", ["gpl3-terms"]),
    ("GPL-2.0", ["gpl2-terms"]),
    ("GPL", ["gpl-terms"]),
    ("MPL-2.0", ["mpl2-terms"]),
    ("Unlicense", ["unlicense-grant"]),
    ("Proprietary", ["reserved"]),
]


#: A sentence with one of these speaks of licences.
LICENCE_WORDS = ["licen", "permission", "redistribution", "copyright", "rights reserved", "any later version",
                 "applicable law", "used to endorse", "public domain", "creative commons", "cc by", "cc-by", "cc0", "gpl"]
#: Every known sentence holds one of these or of the words above; a sentence with none is not looked at further.
GRANT_WORDS = ["released", "distributed", "available", "published", "provided", "offered"]


#: Marks that comment out single lines.
_LINE_MARK = r"(?:#(?!#)|//+|--|;+|!+|(?:dnl|rem)\b)"
#: What is replaced before a text is cut into sentences. Each pattern goes on where its last match ended.
_REPLACED = [
    # Every licence of a tag becomes a paragraph of its own.
    (r"(?:spdx-license-identifier:|(?!\A)\G[ \t]++(?:or|and)\b)[ \t(]*+([a-z0-9.+-]++)(?:[ \t]++with[ \t]++[a-z0-9.-]++)?+\)*+",
     "\n\nspdx-license-identifier $1\n\n"),
    # The marks at line starts go where the line before is in the same comment; elsewhere they are bullets or headings.
    (r"(?m)((?:^[ \t]*+/\*|(?!\A)\G)[^*\n]*+(?:\*(?!/)[^*\n]*+)*+\n[ \t]*+)\*(?!/)", "$1"),
    (rf"(?m)((?:^[ \t]*+{_LINE_MARK}|(?!\A)\G)[^\n]*+\n[ \t]*+){_LINE_MARK}", "$1"),
]


def _normalised(sentence: Column) -> Column:
    return F.trim(F.regexp_replace(sentence, r"[^a-z0-9.+-]+", " "))


def _holds(text: Column, words: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.contains(text, F.lit(w)) for w in words])


def _sentence_id(sentence: Column) -> Column:
    """The first identifier whose pattern a normalised sentence holds.

    Else ``?`` if the sentence speaks of licences, and an empty text if not.
    """
    found = F
    for name, pattern in SENTENCES.items():
        found = found.when(sentence.rlike(pattern), F.lit(name))
    return found.when(_holds(sentence, LICENCE_WORDS), F.lit("?")).otherwise(F.lit(""))


def find_licenses(texts: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The licences that each text's sentences state.

    Returns ``key``, ``licenses`` (names, in the order of the rules, each
    once), ``sentence_ids`` (known licence sentences in the order of the text)
    and ``unknown_sentences`` (licence-like sentences without an identifier).
    Null, empty and unrelated texts get empty lists and 0; other columns are
    not returned. Rows are handled one by one, whatever else the table holds.
    """
    # Sentences end at a full stop before white space, at blank lines, at list bullets and where
    # a line begins with a grant; other single line breaks inside a notice only wrap it. The
    # version of a licence belongs to the sentence that names it, and a name to the word "license:".
    ends = (r"(?<=[.!?;:])(?<!\blicen[sc]e:|\bv\.)\s++(?!(?:either )?version \d)|\n\s*[\n*#/-]|\n(?=\s*\d+\.)"
            r"|\n(?=\s*(?:licensed|released|distributed|available) under\b)")
    words = LICENCE_WORDS + GRANT_WORDS
    texts = texts.select(F.col(key), F.lower(text).alias("text"))
    plain = reduce(lambda t, r: F.regexp_replace(t, *map(F.lit, r)), _REPLACED, F.when(_holds(F.col("text"), words), F.col("text")))
    likely = F.filter(F.split(plain, ends), lambda sentence: _holds(sentence, words))
    ids = F.transform(F.transform(likely, _normalised), _sentence_id)
    found = (texts.select(F.col(key), F.coalesce(ids, F.array().cast("array<string>")).alias("ids"))
             .select(key, F.filter("ids", lambda i: ~i.isin("?", "")).alias("sentence_ids"),
                     F.size(F.filter("ids", lambda i: i == "?")).alias("unknown_sentences")))

    # Sentences as one string of marked names, from which each matched rule takes its own.
    rest = F.concat(F.lit(" "), F.concat_ws(" ", F.transform("sentence_ids", lambda i: F.concat(F.lit("<"), i, F.lit(">")))))
    state = F.struct(rest.alias("rest"), F.array().cast("array<string>").alias("names"))
    rules = F.array(*[F.struct(F.lit(name).alias("name"), F.lit("(?s)" + "(.*?)".join(f"<{i}>" for i in ids)).alias("pattern"),
                               F.lit(" ".join(f"${k}" for k in range(1, len(ids)))).alias("between")) for name, ids in RULES])
    matched = F.aggregate(
        rules, state,
        lambda s, rule: F.when(F.regexp_like(s["rest"], rule["pattern"]), F.struct(
            F.regexp_replace(s["rest"], rule["pattern"], rule["between"]).alias("rest"),
            F.array_union(s["names"], F.array(rule["name"])).alias("names"))).otherwise(s),
        lambda s: s["names"])
    # Notices of a GPL version name the licence again without it, and many free ones reserve all rights.
    matched = F.transform(F.array(matched), lambda names: F.filter(names, lambda n: ~(
        ((n == "GPL") & F.exists(names, lambda other: other.startswith("GPL-"))) | ((n == "Proprietary") & (F.size(names) > 1)))))[0]
    names = F.when(F.size("sentence_ids") > 0, matched).otherwise(F.array().cast("array<string>"))
    return found.select(key, names.alias("licenses"), "sentence_ids", "unknown_sentences")


def scan_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences stated in each of the documents."""
    return find_licenses(read_table(spark, data_dir, "documents"))
