"""License notices in texts, found by ordered signature rules.

Texts are reduced to lower-case words joined by single spaces, so one pattern
covers every punctuation and layout.  Licenses are known by name, by short
identifier and by sentences of their own wording.  A rule runs only on texts that
hold its keywords as whole words.  Where matches overlap, one that lies inside another gives way, and of
two equal ones the rule listed first stays.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtat.llm.text import let, lower_ascii, split_words

# Everything in ASCII but digits and lower-case letters separates words.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that name a license family wherever they stand.
FAMILIES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# Label, keyword that a text must hold, and the name's pattern over words; "2 0" stands for 2.0.
NAMES = [
    ("agpl-3.0", "affero", r"gnu affero general public licen[sc]e(?: version)?(?: v)? v?3(?: 0)?"),
    ("agpl", "affero", r"(?:gnu )?affero general public licen[sc]e"),
    ("agpl-3.0", "agpl", r"(?:gnu )?agpl(?: version)?(?: v)? v?3(?: 0)?"),
    ("agpl-3.0", "agplv3", r"(?:gnu )?agplv3(?: 0)?"),
    ("agpl-3.0", "agpl3", r"(?:gnu )?agpl3(?: 0)?"),
    ("agpl", "agpl", r"(?:gnu )?agpl"),
    ("lgpl-2.1", "lesser", r"gnu lesser general public licen[sc]e(?: version)?(?: v)? v?2 1"),
    ("lgpl-3.0", "lesser", r"gnu lesser general public licen[sc]e(?: version)?(?: v)? v?3(?: 0)?"),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public licen[sc]e"),
    ("lgpl-2.0", "library", r"gnu library general public licen[sc]e(?: version| v)?(?: 2(?: 0)?)?"),
    ("lgpl-2.1", "lgpl", r"(?:gnu )?lgpl(?: version)?(?: v)? v?2 1"),
    ("lgpl-3.0", "lgpl", r"(?:gnu )?lgpl(?: version)?(?: v)? v?3(?: 0)?"),
    ("lgpl-2.1", "lgplv2", r"(?:gnu )?lgplv2 1"),
    ("lgpl-2.0", "lgplv2", r"(?:gnu )?lgplv2(?: 0)?"),
    ("lgpl-3.0", "lgplv3", r"(?:gnu )?lgplv3(?: 0)?"),
    ("lgpl-2.1", "lgpl21", r"(?:gnu )?lgpl21"),
    ("lgpl-3.0", "lgpl3", r"(?:gnu )?lgpl3(?: 0)?"),
    ("lgpl-2.0", "lgpl", r"(?:gnu )?lgpl(?: version)?(?: v)? v?2(?: 0)?"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl"),
    ("gpl-2.0", "gnu", r"gnu general public licen[sc]e(?: version)?(?: v)? v?2(?: 0)?"),
    ("gpl-3.0", "gnu", r"gnu general public licen[sc]e(?: version)?(?: v)? v?3(?: 0)?"),
    ("gpl-2.0", "gpl", r"(?:gnu )?gpl(?: version)? v?2(?: 0)?"),
    ("gpl-3.0", "gpl", r"(?:gnu )?gpl(?: version)? v?3(?: 0)?"),
    ("gpl-2.0", "gplv2", r"(?:gnu )?gplv2(?: 0)?"),
    ("gpl-3.0", "gplv3", r"(?:gnu )?gplv3(?: 0)?"),
    ("gpl-2.0", "gpl2", r"(?:gnu )?gpl2(?: 0)?"),
    ("gpl-3.0", "gpl3", r"(?:gnu )?gpl3(?: 0)?"),
    ("gpl", "gpl", r"(?:gnu )?gpl"),
    ("gpl", "gnu", r"gnu general public licen[sc]e"),
    ("gfdl", "documentation", r"gnu free documentation licen[sc]e(?: version 1 [123])?"),
    ("apache-1.1", "apache", r"apache (?:software )?licen[sc]e(?: version)?(?: v)? v?1 1"),
    ("apache-2.0", "apache", r"apache (?:software )?licen[sc]e(?: version)?(?: v)? v?2(?: 0)?"),
    ("apache-2.0", "apache", r"apache 2(?: 0)? licen[sc]e"),
    ("apache-2.0", "apache2", r"apache2 licen[sc]e"),
    ("apache", "apache", r"apache (?:software )?licen[sc]e"),
    ("mit", "license", r"mit license"),
    ("mit", "licence", r"mit licence"),
    ("mit", "expat", r"expat licen[sc]e"),
    ("mit-0", "attribution", r"mit no attribution(?: licen[sc]e)?"),
    ("bsd-2-clause", "bsd", r"(?:simplified|freebsd) bsd licen[sc]e|(?:the )?bsd 2 clause(?: licen[sc]e)?"),
    ("bsd-3-clause", "bsd", r"(?:new|modified|revised) bsd licen[sc]e|(?:the )?bsd 3 clause(?: licen[sc]e)?"),
    ("bsd-4-clause", "bsd", r"(?:original|old) bsd licen[sc]e|(?:the )?bsd 4 clause(?: licen[sc]e)?"),
    ("bsd", "bsd", r"bsd(?: style)? licen[sc]e"),
    ("isc", "isc", r"isc licen[sc]e"),
    ("mpl-1.1", "mozilla", r"mozilla public licen[sc]e(?: version)?(?: v)? v?1 1"),
    ("mpl-2.0", "mozilla", r"mozilla public licen[sc]e(?: version)?(?: v)? v?2 0"),
    ("mpl", "mozilla", r"mozilla public licen[sc]e"),
    ("mpl-2.0", "mpl", r"mpl(?: v)? v?2(?: 0)?"),
    ("mpl-2.0", "mplv2", r"mplv2(?: 0)?"),
    ("mpl-2.0", "mpl2", r"mpl2(?: 0)?"),
    ("epl-1.0", "eclipse", r"eclipse public licen[sc]e(?: version)?(?: v)? v?1(?: 0)?"),
    ("epl-2.0", "eclipse", r"eclipse public licen[sc]e(?: version)?(?: v)? v?2(?: 0)?"),
    ("edl-1.0", "eclipse", r"eclipse distribution licen[sc]e(?: version| v)?(?: 1(?: 0)?)?"),
    ("cddl-1.1", "cddl", r"cddl(?: version| v)? 1 1"),
    ("cddl-1.0", "cddl", r"cddl(?: version| v)?(?: 1(?: 0)?)?"),
    ("cddl-1.0", "distribution", r"common development and distribution licen[sc]e(?: version| v)?(?: 1(?: [01])?)?"),
    ("cpl-1.0", "common", r"common public licen[sc]e(?: version| v)?(?: 1(?: 0)?)?"),
    ("eupl", "eupl", r"eupl(?: version| v)?(?: 1 [012])?"),
    ("eupl", "european", r"european union public licen[sc]e(?: version| v)?(?: 1 [012])?"),
    ("artistic", "artistic", r"artistic licen[sc]e(?: version)?(?: [12](?: 0)?)?"),
    ("bsl-1.0", "boost", r"boost software licen[sc]e(?: version)?(?: 1(?: 0)?)?"),
    ("busl-1.1", "business", r"business source licen[sc]e(?: version)?(?: 1 1)?"),
    ("sspl-1.0", "server", r"server side public licen[sc]e(?: version| v)?(?: 1)?"),
    ("elastic-2.0", "elastic", r"elastic licen[sc]e(?: version)?(?: 2(?: 0)?)?"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[sc]e"),
    ("openssl", "openssl", r"openssl licen[sc]e"),
    ("python-2.0", "python", r"python software foundation licen[sc]e(?: version)?(?: 2)?"),
    ("php-3.01", "php", r"php licen[sc]e(?: version)?(?: 3 0?1)?"),
    ("ofl-1.1", "sil", r"sil open font licen[sc]e(?: version| v)?(?: 1 [01])?"),
    ("odbl-1.0", "database", r"open database licen[sc]e(?: version| v)?(?: 1(?: 0)?)?"),
    ("odc-by-1.0", "data", r"open data commons attribution licen[sc]e(?: version| v)?(?: 1(?: 0)?)?"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl(?: version 2)?"),
    ("0bsd", "0bsd", r"0bsd(?: licen[sc]e)?"),
    ("ms-pl", "microsoft", r"microsoft public licen[sc]e"),
    ("ms-rl", "microsoft", r"microsoft reciprocal licen[sc]e"),
    ("cc0-1.0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("public-domain", "domain", r"(?:in|into|to) the public domain"),
    ("all-rights-reserved", "reserved", r"all rights reserved"),
] + [  # the six attribution licenses, by short and by full name
    (f"cc-{short.replace(' ', '-')}", keyword, rf"{name}(?: (?:[1-4] [05]))?(?: international)?")
    for short, full in {
        "by nc nd": "attribution non ?commercial no ?deriv(?:ative)?s", "by nc sa": "attribution non ?commercial share ?alike",
        "by nc": "attribution non ?commercial", "by nd": "attribution no ?deriv(?:ative)?s",
        "by sa": "attribution share ?alike", "by": "attribution"}.items()
    for keyword, name in (("cc", f"cc {short}"), ("creative", f"creative commons {full}"))
]

# SPDX identifiers that name nothing but a license, wherever they stand.
IDENTIFIERS = """
    AFL-2.1 AFL-3.0 AGPL-3.0 Apache-1.1 Apache-2.0 APSL-2.0 Artistic-1.0 Artistic-2.0 BlueOak-1.0.0 BSD-1-Clause
    BSD-2-Clause BSD-2-Clause-Patent BSD-3-Clause BSD-3-Clause-Clear BSD-4-Clause BSL-1.0 BUSL-1.1 CC-BY-2.0 CC-BY-3.0
    CC-BY-4.0 CC-BY-NC-3.0 CC-BY-NC-4.0 CC-BY-NC-ND-3.0 CC-BY-NC-ND-4.0 CC-BY-NC-SA-3.0 CC-BY-NC-SA-4.0 CC-BY-ND-3.0
    CC-BY-ND-4.0 CC-BY-SA-2.0 CC-BY-SA-3.0 CC-BY-SA-4.0 CC0-1.0 CDDL-1.0 CDDL-1.1 CECILL-2.1 CECILL-B CECILL-C EPL-1.0
    EPL-2.0 EUPL-1.1 EUPL-1.2 GFDL-1.2 GFDL-1.3 GPL-1.0 GPL-2.0 GPL-3.0 LGPL-2.0 LGPL-2.1 LGPL-3.0 LPPL-1.3c MPL-1.0
    MPL-1.1 MPL-2.0 MS-PL MS-RL ODbL-1.0 ODC-By-1.0 OFL-1.1 OSL-3.0 PDDL-1.0 SSPL-1.0 UPL-1.0 0BSD WTFPL""".split()
# Those that are also words or products, and count only where a license is stated.
AMBIGUOUS = """
    Beerware CPL-1.0 curl ECL-2.0 Elastic-2.0 FTL HPND ICU IJG IPL-1.0 ISC JSON Libpng MirOS MIT MIT-0 MulanPSL-2.0 NCSA
    OpenSSL PHP-3.0 PHP-3.01 PostgreSQL PSF-2.0 Python-2.0 QPL-1.0 Ruby Sleepycat TCL Unicode-3.0 Unicode-DFS-2016
    Unlicense Vim W3C X11 Zlib ZPL-2.1""".split()

# Sentences of the licenses' own wording: label, keyword, pattern.
GRANT = "permission is hereby granted free of charge"
SENTENCES = [
    ("mit", "hereby", rf"{GRANT}(?: to any person obtaining a copy(?: of this software(?: and associated documentation files)?)?)?"),
    ("mit", "substantial", r"this permission notice(?: including the next paragraph)? shall be included in all copies or substantial portions of the software"),
    ("mit-0", "furnished", r"to permit persons to whom the software is furnished to do so the software is provided as is"),
    ("ncsa", "deal", r"to deal with the software without restriction"),
    ("json", "evil", r"the software shall be used for good not evil"),
    ("x11", "dealings", r"shall not be used in advertising or otherwise to promote the sale use or other dealings in this software"),
    ("bsl-1.0", "organization", rf"{GRANT} to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("ofl-1.1", "font", rf"{GRANT} to any person obtaining a copy of the font software"),
    ("unicode", "data", rf"{GRANT} to any person obtaining a copy of (?:the unicode )?data files and any associated documentation"),
    ("upl-1.0", "associated", r"to any person obtaining a copy of this software associated documentation and or data"),
    ("isc", "fee", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided"),
    ("0bsd", "fee", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted the software"),
    ("hpnd", "documentation", r"permission to use copy modify(?: and)? distribute(?: and sell)? this software and its documentation for any purpose"),
    ("postgresql", "agreement", r"permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms(?: with or without modification are permitted)?"),
    ("bsd-3-clause", "endorse", r"neither the names? of (?:[^ ]+ ){1,20}may be used to endorse or promote products derived from this software"),
    ("bsd-3-clause", "endorse", r"the name of the author may not be used to endorse or promote products derived from this software"),
    ("bsd-4-clause", "advertising", r"all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("bsd-3-clause-clear", "patent", r"no express or implied licenses to any party s patent rights are granted by this license"),
    ("apache-1.1", "apache", r"this product includes software developed by the apache software foundation"),
    ("apache-2.0", "reproduction", r"terms and conditions for use reproduction and distribution"),
    ("apache-2.0", "basis", r"unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis"),
    ("gpl-2.0", "foundation", r"gnu general public license as published by the free software foundation (?:either )?version 2"),
    ("gpl-3.0", "foundation", r"gnu general public license as published by the free software foundation (?:either )?version 3"),
    ("lgpl-2.0", "foundation", r"gnu library general public license as published by the free software foundation (?:either )?version 2"),
    ("lgpl-2.1", "foundation", r"gnu lesser general public license as published by the free software foundation (?:either )?version 2 1"),
    ("lgpl-3.0", "foundation", r"gnu lesser general public license as published by the free software foundation (?:either )?version 3"),
    ("agpl-3.0", "foundation", r"gnu affero general public license as published by the free software foundation (?:either )?version 3"),
    ("gpl-2.0", "guarantee", r"the gnu general public license is intended to guarantee your freedom to share and change free software"),
    ("gpl-3.0", "guarantee", r"the gnu general public license is intended to guarantee your freedom to share and change all versions of a program"),
    ("agpl-3.0", "remotely", r"must prominently offer all users interacting with it remotely through a computer network"),
    ("lgpl-2.1", "designated", r"the lesser general public license applies to some specially designated software packages"),
    ("lgpl-3.0", "incorporates", r"this version of the gnu lesser general public license incorporates the terms and conditions of version 3"),
    ("gfdl", "document", r"permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    ("mpl-2.0", "mpl", r"if a copy of the mpl was not distributed with this file"),
    ("epl", "accompanying", r"the accompanying program is provided under the terms of this eclipse public license"),
    ("cpl-1.0", "accompanying", r"the accompanying program is provided under the terms of this common public license"),
    ("artistic", "semblance", r"the copyright holder maintains some semblance of artistic control"),
    ("artistic", "establishes", r"this license establishes the terms under which a given free software package may be copied"),
    ("zlib", "misrepresented", r"the origin of this software must not be misrepresented"),
    ("zlib", "altered", r"altered source versions must be plainly marked as such"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("wtfpl", "fuck", r"you just do what the fuck you want to"),
    ("cc0-1.0", "deed", r"associated a work with this deed has dedicated the work to the public domain"),
    ("openssl", "openssl", r"this product includes software developed by the openssl project"),
    ("php-3.01", "php", r"this product includes php software freely available from"),
    ("python-2.0", "psf", r"psf is making python(?: [0-9]+)* available to licensee on an as is basis"),
    ("sspl-1.0", "service", r"you must make the service source code available via network download"),
    ("busl-1.1", "licensor", r"the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use of the licensed work"),
    ("elastic-2.0", "hosted", r"you may not provide the software to third parties as a hosted or managed service"),
    ("ms-rl", "reciprocal", r"reciprocal grants for any file you distribute that contains code from the software"),
    ("beerware", "stuff", r"as long as you retain this notice you can do whatever you want with this stuff"),
    ("blueoak-1.0.0", "infringe", r"to do everything with this software that would otherwise infringe that contributor s copyright in it"),
]

# One identifier and the operator after it, inside an SPDX expression.  Looking back, Java takes no repeated
# groups, so they are spelled out.
_OPERAND = (r"[a-z0-9]{1,12}" + r"(?: [0-9]{1,2}| clause| by| nc| nd| sa| only| or later)?" * 6
            + r"(?: with [a-z]{1,12}(?: [a-z]{1,12})?(?: [a-z]{1,12})?(?: [0-9])?(?: [0-9])?)? (?:or|and) ")
# Ways to state a license, surest first: a word of the phrase, pattern with NAME for the name, and how sure it is.
FORMS = [
    ("spdx", r"spdx license identifier NAME", 1.0),
    ("spdx", rf"(?=NAME)(?<=spdx license identifier {_OPERAND}(?:{_OPERAND})?(?:{_OPERAND})?)NAME", 1.0),
    ("under", r"(?:licensed|released|distributed|published|available|provided|redistributed?) under (?:the )?(?:terms of )?(?:the )?NAME", 0.9),
    ("to", r"subject to (?:the )?(?:terms of )?(?:the )?NAME", 0.8),
    ("by", r"(?:governed|covered) by (?:the )?(?:terms of )?(?:the )?NAME", 0.8),
]
NAMED, WORDED = 0.5, 0.9  # how sure a bare name and a sentence of the license are


def _identifier(spdx: str) -> tuple[str, str, str]:
    """Label, keyword and pattern of an SPDX identifier; a further number would make it a product's version."""
    words = re.sub("[^a-z0-9]+", " ", spdx.lower())
    later = "(?: only| or later)?" if re.match("[al]?gpl|gfdl", words) else ""
    label = re.sub(r"^(cc-by[a-z-]*|artistic|eupl|gfdl)-[0-9].*", r"\1", spdx.lower())
    return label, words.split()[0], words + later + "(?! [0-9])"


def signatures() -> list[tuple[str, str, str, float, str]]:
    """Every rule in order of priority: two keywords that a text must hold, label, how sure, pattern over words."""
    names, ambiguous = NAMES + [_identifier(i) for i in IDENTIFIERS], [_identifier(i) for i in AMBIGUOUS]
    stated = lambda form, name: form.replace("NAME", f"(?:{name})")
    return [(keyword, word, label, sure, stated(form, name)) for word, form, sure in FORMS for label, keyword, name in names] \
        + [(word, keyword, label, sure, stated(form, name)) for word, form, sure in FORMS[:3] for label, keyword, name in ambiguous] \
        + [(keyword, keyword, label, WORDED, sentence) for label, keyword, sentence in SENTENCES] \
        + [(keyword, keyword, label, NAMED, name) for label, keyword, name in names]


def _rules() -> Column:
    """All signatures as one constant array, parsed from SQL because thousands of single literals are slow to build."""
    return F.expr("array(" + ", ".join(
        f"named_struct('rule', {i}, 'keyword', '{keyword}', 'also', '{also}', 'label', '{label}', 'sure', {sure}D, "
        f"'pattern', '(?<= )(?:{pattern})(?= )')" for i, (keyword, also, label, sure, pattern) in enumerate(signatures())) + ")")


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _places(line: Column, pattern: Column) -> Column:
    """Word positions (``start``, ``end``) of each match of ``pattern`` in space-framed words."""
    none = F.array().cast("array<struct<start:int,end:int>>")
    parts = F.arrays_zip(F.split(line, pattern).alias("gap"), F.regexp_extract_all(line, pattern, F.lit(0)).alias("match"))

    def step(acc: Column, part: Column) -> Column:
        start = acc["at"] + _spaces(part["gap"])
        end = start + _spaces(part["match"])
        place = F.array(F.struct((start - 1).alias("start"), end.alias("end")))
        return F.when(part["match"].isNull(), acc).otherwise(
            F.struct(end.alias("at"), F.concat(acc["places"], place).alias("places")))

    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("places")), step, lambda acc: acc["places"])


def _outermost(matches: Column) -> Column:
    """``matches`` without those inside another; of equal ones the first rule's stays."""
    kept = F.struct(F.filter(matches, lambda m: F.lit(False)).alias("kept"), F.lit(0).alias("until"))
    ordered = F.array_sort(matches, lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"])
                           .when(a["end"] != b["end"], b["end"] - a["end"]).otherwise(a["rule"] - b["rule"]))
    return F.aggregate(ordered, kept, lambda acc, m: F.when(m["end"] <= acc["until"], acc).otherwise(
        F.struct(F.concat(acc["kept"], F.array(m)).alias("kept"), m["end"].alias("until"))), lambda acc: acc["kept"])


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per input row: ``n_words``, ``families`` and ``notices``.

    ``families`` lists every place (``start``, ``end``, ``label``) of a phrase of
    ``FAMILIES``.  ``notices`` lists the signature matches left after suppression,
    with ``label`` and ``sure`` (0 to 1).  Positions count words from 0.  Null and
    wordless texts have neither; rows are scanned alone, so repeated rows agree.
    """
    rules = _rules()
    constant = lambda words: F.array(*map(F.lit, sorted(words)))
    keywords = constant({keyword for keyword, *_ in signatures()})
    needed = constant({word for rule in signatures() for word in rule[:2]})

    def family(line: Column, phrase: str, label: str) -> Column:
        return F.transform(_places(line, F.lit(f"(?<= ){phrase}(?= )")), lambda p: F.struct(
            p["start"].alias("start"), p["end"].alias("end"), F.lit(label).alias("label")))

    def notices(line: Column, held: Column) -> Column:
        return _outermost(F.flatten(F.transform(
            F.filter(rules, lambda r: F.array_contains(held, r["keyword"]) & F.array_contains(held, r["also"])),
            lambda r: F.transform(_places(line, r["pattern"]), lambda p: F.struct(
                p["start"].alias("start"), p["end"].alias("end"), r["rule"].alias("rule"),
                r["label"].alias("label"), r["sure"].alias("sure"))))))

    def scan(words: Column) -> Column:
        found = let(F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" ")), lambda line: F.struct(
            F.concat(*(family(line, *f) for f in FAMILIES.items())).alias("families"),
            let(F.array_intersect(words, needed), lambda held: notices(line, held)).alias("notices")))
        return F.struct(F.size(words).cast("long").alias("n_words"),
                        F.when(F.arrays_overlap(words, keywords), found).alias("found"))

    scanned = docs.select(F.col(id_col).alias("id"), let(split_words(lower_ascii(F.col(text_col)), GAP), scan).alias("s"))
    empty = lambda fields: F.array().cast(f"array<struct<{fields}>>")
    return scanned.select(
        F.col("id").alias(id_col), "s.n_words",
        F.coalesce("s.found.families", empty("start:int,end:int,label:string")).alias("families"),
        F.coalesce("s.found.notices", empty("start:int,end:int,rule:int,label:string,sure:double")).alias("notices"))
