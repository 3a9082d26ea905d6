"""Find license notices in texts by ordered signature rules.

A text is cut into lower-case words joined by single blanks, so that a rule is a
plain regular expression over words. Four kinds of rules come from each license
of ``LICENSES``, strongest first: an SPDX tag, the address of the license text,
a grant ("licensed under ..."), and the bare name. Each rule runs only where one of its
own keywords stands. One search over a text finds how keywords begin there, which
leaves few rules to try, and none for most texts.
Detections are then taken in the order of the rules; one that lies inside a
detection taken before is dropped, as "apache license" in "licensed under the
apache license version 2 0".

All of it is built-in column expressions on single rows: nothing is shuffled.

Defined cases: a null or empty text has no words, no labels and score 0; a very
long text is searched whole; repeated rows give repeated results; other columns
are kept, but for those named like a result, which is replaced.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What stands between words, which are made of ASCII letters and digits and everything beyond ASCII.
NOT_WORD = r"[\p{ASCII}&&\P{Alnum}]+"

#: Exact phrases and their labels, which always count.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: label | name, as a regular expression over words | SPDX identifier in words | address in words
LICENSES = """
afl-3 | academic free license( version)?( v?3( 0)?)? | afl 3 0 | opensource org licenses afl 3 0
agpl-3 | (gnu )?affero (gnu )?general public license( version)?( v?3( 0)?)? | agpl 3 0( only| or later)? | gnu org licenses agpl
apache-1 | apache( software)? license( version)? 1( [01])? | apache 1 [01] | apache org licenses license 1 [01]
apache-2 | apache( software)? license( version)? v?2( 0)? | apache 2 0 | apache org licenses license 2 0
apache | apache( software| public)? licen[cs]e | apache | apache org licenses
artistic-1 | artistic license( version)? 1( 0)? | artistic 1 0( perl)? | opensource org licenses artistic license 1 0
artistic-2 | artistic license( version)? 2( 0)? | artistic 2 0 | opensource org licenses artistic license 2 0
bsd-1 | (bsd 1 clause|1 clause bsd)( license)? | bsd 1 clause | opensource org licenses bsd 1 clause
bsd-2 | (bsd 2 clause|2 clause bsd|simplified bsd|freebsd)( license)? | bsd 2 clause( patent| views)? | opensource org licenses bsd 2 clause
bsd-3 | (bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)( license)? | bsd 3 clause( clear| lbnl)? | opensource org licenses bsd 3 clause
bsd-4 | (bsd 4 clause|4 clause bsd|original bsd)( license)? | bsd 4 clause( uc)? | spdx org licenses bsd 4 clause
bsd-0 | (0bsd|zero clause bsd|bsd zero clause)( license)? | 0bsd | opensource org licenses 0bsd
bsd | bsd( style)? licen[cs]e | bsd | opensource org licenses bsd license
blueoak-1 | blue oak model license( 1 0 0)? | blueoak 1 0 0 | blueoakcouncil org license 1 0 0
boost-1 | boost software license( version)?( 1( 0)?)? | bsl 1 0 | boost org license 1 0
bsl-1 | business source license( version)?( 1 1)? | busl 1 1 | mariadb com bsl11
cc0 | cc0( 1 0)?( universal)? | cc0 1 0 | creativecommons org publicdomain zero
cc-by-nc-nd | (cc|creative commons) (by nc nd|attribution non ?commercial no ?deriv(ative|ative work)?s) | cc by nc nd [1-4] 0 | creativecommons org licenses by nc nd
cc-by-nc-sa | (cc|creative commons) (by nc sa|attribution non ?commercial share ?alike) | cc by nc sa [1-4] 0 | creativecommons org licenses by nc sa
cc-by-nc | (cc|creative commons) (by nc|attribution non ?commercial) | cc by nc [1-4] 0 | creativecommons org licenses by nc
cc-by-nd | (cc|creative commons) (by nd|attribution no ?deriv(ative|ative work)?s) | cc by nd [1-4] 0 | creativecommons org licenses by nd
cc-by-sa | (cc|creative commons) (by sa|attribution share ?alike) | cc by sa [1-4] 0 | creativecommons org licenses by sa
cc-by | (cc by|creative commons attribution) | cc by [1-4] 0 | creativecommons org licenses by
cddl-1 | common development and distribution license( version)?( 1( [01])?)? | cddl 1 [01] | opensource org licenses cddl
cecill-2 | cecill( free software)?( license)?( agreement)?( v?2( [01])?)? | cecill 2 [01] | cecill info licences
cpl-1 | common public license( version)?( 1( 0)?)? | cpl 1 0 | opensource org licenses cpl
ecl-2 | educational community license( version)?( 2( 0)?)? | ecl 2 0 | opensource org licenses ecl
epl-1 | eclipse public license( version)?( v)? ?1( 0)? | epl 1 0 | eclipse org legal epl v10
epl-2 | eclipse public license( version)?( v)? ?2( 0)? | epl 2 0 | eclipse org legal epl 2 0
eupl-1 | european union public licen[cs]e( version)?( v?1( [12])?)? | eupl 1 [12] | joinup ec europa eu collection eupl
gfdl-1 | (gnu )?free documentation license( version)?( v?1( [1-3])?)? | gfdl 1 [1-3]( only| or later)? | gnu org licenses fdl
lgpl-2 | (gnu )?(lesser|library) general public license( version)? v?2( [01])? | lgpl 2 [01]( only| or later)? | gnu org licenses (old licenses )?lgpl 2
lgpl-3 | (gnu )?lesser general public license( version)? v?3( 0)? | lgpl 3 0( only| or later)? | gnu org licenses lgpl 3 0
lgpl | (gnu )?(lesser|library) general public licen[cs]e | lgpl | gnu org licenses lgpl
gpl-1 | (gnu )?general public license( version)? v?1( 0)? | gpl 1 0( only| or later)? | gnu org licenses gpl 1 0
gpl-2 | (gnu )?general public license( as published by the free software foundation)?( either)?( version)? v?2( 0)? | gpl 2 0( only| or later)? | gnu org licenses gpl 2 0
gpl-3 | (gnu )?general public license( as published by the free software foundation)?( either)?( version)? v?3( 0)? | gpl 3 0( only| or later)? | gnu org licenses gpl 3 0
gpl | (gnu )?general public licen[cs]e | gpl | gnu org licenses gpl
hpnd | historical permission notice and disclaimer | hpnd | opensource org licenses hpnd
ipl-1 | ibm public license( version)?( 1( 0)?)? | ipl 1 0 | opensource org licenses ipl
isc | isc licen[cs]e | isc | opensource org licenses isc
lppl-1 | latex project public license( version)?( 1( 3[abc]?)?)? | lppl 1 3[ac] | latex project org lppl
llama | llama( [234]( [123])?)? community license( agreement)? | llama [234] | llama com license
mit-0 | mit( license)? no attribution | mit 0 | opensource org licenses mit 0
mit | (mit|expat|mit x11|x11)( style)? licen[cs]e | mit | opensource org licenses mit
mpl-1 | mozilla public license( version)?( v)? ?1( [01])? | mpl 1 [01] | mozilla org mpl 1 [01]
mpl-2 | mozilla public license( version)?( v)? ?2( 0)? | mpl 2 0 | mozilla org mpl 2 0
ms-pl | microsoft public license | ms pl | opensource org licenses ms pl
ms-rl | microsoft reciprocal license | ms rl | opensource org licenses ms rl
mulan-2 | mulan (psl|permissive software license)( version)?( v?2)? | mulanpsl 2 0 | license coscl org cn mulanpsl2
ncsa | (university of illinois )?ncsa( open source)? license | ncsa | opensource org licenses ncsa
odbl-1 | open (data commons open )?database license( v?1( 0)?)? | odbl 1 0 | opendatacommons org licenses odbl
odc-by-1 | open data commons attribution license( v?1( 0)?)? | odc by 1 0 | opendatacommons org licenses by
ofl-1 | (sil )?open font license( version)?( 1( [01])?)? | ofl 1 [01] | scripts sil org ofl
openrail | (openrail|open rail|responsible ai)( m)? license | openrail | licenses ai ai licenses
osl-3 | open software license( version)?( v?3( 0)?)? | osl 3 0 | opensource org licenses osl 3 0
pddl-1 | public domain dedication and license | pddl 1 0 | opendatacommons org licenses pddl
php-3 | php license( version)?( 3( 01?)?)? | php 3 01? | php net license 3
postgresql | postgresql licen[cs]e | postgresql | opensource org licenses postgresql
psf-2 | python software foundation license( version)?( 2)? | (psf|python) 2 0 | docs python org 3 license
public-domain | (in|into|to) the public domain | public domain | creativecommons org publicdomain mark
qpl-1 | q public license( version)?( 1( 0)?)? | qpl 1 0 | opensource org licenses qtpl
ruby | ruby license | ruby | ruby lang org en about license
sspl-1 | server side public license( version)?( v?1)? | sspl 1 0 | mongodb com licensing server side public license
unlicense | (the unlicense|unlicense license) | unlicense | unlicense org
upl-1 | universal permissive license( version)?( v?1( 0)?)? | upl 1 0 | opensource org licenses upl
vim | vim license | vim | vimhelp org uganda txt
w3c | w3c software( notice and)?( document)? license | w3c( 20150513)? | w3 org consortium legal
wtfpl | (do what the f[a-z]* you want to public license|wtfpl) | wtfpl | wtfpl net
zlib | zlib( libpng)? license | zlib( acknowledgement)? | opensource org licenses zlib
zpl-2 | zope public license( version)?( 2( [01])?)? | zpl 2 [01] | opensource org licenses zpl
all-rights-reserved | all rights reserved | licenseref proprietary | all rights reserved
"""

#: The kinds of rules by priority: confidence, and the pattern around a license's words.
TAG, ADDRESS, GRANT, NAME = 1.0, 0.95, 0.9, 0.6
GRANT_WORDS = "(licensed|released|distributed|available|published|provided|used|redistributed) (under|by)( the)?( terms( and conditions)?( of)?)?( the)?( an?)? "


def rules() -> list[tuple[str, str, str, float]]:
    """All rules in the order of their priority: label, pattern over words, part of it to take keywords from, confidence."""
    table = [[x.strip() for x in line.split(" | ")] for line in LICENSES.strip().splitlines()]
    tag = "spdx license identifier "
    return [
        *((label, tag + spdx, tag + spdx, TAG) for label, _, spdx, _ in table),
        *((label, url, url, ADDRESS) for label, _, _, url in table),
        *((label, GRANT_WORDS + name, name, GRANT) for label, name, _, _ in table),
        *((label, name, name, NAME) for label, name, _, _ in table),
    ]


def _spellings(pattern: str, at: int = 0) -> tuple[list[str], int]:
    """All alternatives of a pattern from ``at`` on, with a zero character for what may vary, and where they end."""
    done, open_ones = [], [""]
    while at < len(pattern) and pattern[at] != ")":
        if pattern[at] == "|":
            done, open_ones, at = done + open_ones, [""], at + 1
            continue
        if pattern[at] == "(":
            part, at = _spellings(pattern, at + 1)
        elif pattern[at] == "[":
            part, at = ["\0"], pattern.index("]", at)
        else:
            part = [pattern[at]]
        at += 1
        if pattern[at : at + 1] in ("?", "*"):
            # whole words that may be missing leave the blank before the next word
            part, at = ["\0 " if len(part[0]) > 1 and part[0].endswith(" ") else "\0"], at + 1
        open_ones = [x + y for x in open_ones for y in part]
    return done + open_ones, at


def keywords(pattern: str) -> list[str]:
    """Strings that start at the blank before a word; whatever the pattern matches holds one of them.

    There is one for each alternative: its longest fixed part, not counting "licen",
    which tells little.
    """
    fixed = (re.findall(" [^\0]+", words) for words in _spellings(f" {pattern} ")[0])
    return _shortest(max(parts, key=lambda x: len(x.replace("licen", ""))) for parts in fixed)


def _shortest(words: Iterable[str]) -> list[str]:
    """``words`` without those that begin with another one."""
    kept: list[str] = []
    for word in sorted(set(words)):
        if not kept or not word.startswith(kept[-1]):
            kept.append(word)
    return kept


def starts() -> list[str]:
    """How the keywords of all rules and the phrases begin: strings of which no two stand at one place."""
    return _shortest([*(x for _, _, part, _ in rules() for x in keywords(part)), *(f" {phrase} " for phrase in PHRASES)])


def gate() -> str:
    """A pattern over words that matches wherever some rule or phrase can: one of ``starts``."""
    by_letter = itertools.groupby(starts(), lambda x: x[1])
    return f" (?:{'|'.join(f'{letter}(?:' + '|'.join(x[2:] for x in some) + ')' for letter, some in by_letter)})"


def plain_words(text: Column) -> Column:
    """The words of a text, each after a blank, and a blank at the end."""
    return F.regexp_replace(F.concat(F.lit(" "), text, F.lit(" ")), NOT_WORD, " ")


def _lower(words: Column) -> Column:
    """``words`` in lower case (A-Z only)."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(words, upper, upper.lower())


def _words_in(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def _notice(rule: Column) -> Column:
    return F.concat(F.lit("( "), rule["pattern"], F.lit(")(?= )"))


def _rules_for(words: Column) -> Column:
    """The rules that match somewhere in a text, in any order."""
    by_start: dict[str, list[Column]] = {start: [] for start in starts()}
    for k, (label, pattern, part, sure) in enumerate(rules()):
        own = keywords(part)
        rule = F.struct(F.lit(k).alias("place"), F.lit(label).alias("label"), F.array(*map(F.lit, own)).alias("keywords"), F.lit(pattern).alias("pattern"), F.lit(sure).alias("confidence"))
        for start, some in by_start.items():
            if any(x.startswith(start) for x in own):
                some.append(rule)
    table = F.create_map(*[x for start, some in by_start.items() if some for x in (F.lit(start), F.array(*some))])
    # the lookahead also finds a keyword that begins inside another one
    found = F.array_distinct(F.regexp_extract_all(words, F.lit(f"(?=({gate()}))"), F.lit(1)))
    likely = F.array_distinct(F.flatten(F.array_compact(F.transform(found, lambda start: table[start]))))
    return F.filter(likely, lambda rule: F.exists(rule["keywords"], lambda x: F.contains(words, x)) & F.rlike(words, _notice(rule)))


def _spans(words: Column, rule: Column) -> Column:
    """Where a rule matches: array of (place, start, end, label, confidence), by characters."""
    # \G ties each match to the end of the one before, so that every gap is read only once;
    # (?s) lets the dot pass line separators beyond ASCII, which are parts of words
    search = F.concat(F.lit(r"(?s)\G(.*?)"), _notice(rule))
    steps = F.arrays_zip(
        F.transform(F.regexp_extract_all(words, search, F.lit(1)), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(words, search, F.lit(2)), F.length).alias("hit"),
    )
    none = F.from_json(F.lit('{"end": 0, "spans": []}'), "end int, spans array<struct<start:int,end:int>>")

    def walk(seen: Column, step: Column) -> Column:
        start = seen["end"] + step["gap"]
        end = start + step["hit"]
        return F.struct(end.alias("end"), F.concat(seen["spans"], F.array(F.struct(start.alias("start"), end.alias("end")))).alias("spans"))

    found = F.aggregate(steps, none, walk)["spans"]
    return F.transform(found, lambda x: F.struct(rule["place"].alias("place"), x["start"].alias("start"), x["end"].alias("end"), rule["label"].alias("label"), rule["confidence"].alias("confidence")))


def _settled(found: Column) -> Column:
    """Detections in the order of the rules, without those inside one taken before."""
    kind = "array<struct<place:int,start:int,end:int,label:string,confidence:double>>"
    inside = lambda x: lambda y: (y["start"] <= x["start"]) & (x["end"] <= y["end"])
    return F.aggregate(F.array_sort(found), F.array().cast(kind), lambda kept, x: F.when(F.exists(kept, inside(x)), kept).otherwise(F.concat(kept, F.array(x))))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``docs`` with n_words, detections, phrase counts and places, labels and score.

    ``detections`` has (place of the rule, start, end, label, confidence), by
    characters of ``plain_words``. ``n_base``, ``first_word``, ``last_word`` and
    ``base_labels`` tell of ``PHRASES`` alone; ``labels`` joins both. ``score`` is
    the confidence of the surest detection, at least that of a grant for a phrase.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    phrase = f" (?:{'|'.join(PHRASES)})(?= )"
    words, found = F.col("_words"), F.col("_found")
    said = [F.when(F.contains(words, F.lit(f" {phrase} ")), F.lit(label)) for phrase, label in PHRASES.items()]
    has_phrase = F.col("n_base") > 0
    join = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return (
        docs.withColumn("_plain", plain_words(text))
        .withColumn("n_words", _words_in(F.col("_plain")) - 1)
        .withColumn("_words", F.when(F.rlike("_plain", F.lit(f"(?i){gate()}")), _lower(F.col("_plain"))))
        .withColumn("_found", F.flatten(F.transform(_rules_for(words), lambda rule: _spans(words, rule))))
        .withColumn("detections", F.when(F.size(found) > 0, _settled(found)))
        .withColumn("n_base", F.coalesce(F.regexp_count(words, F.lit(phrase)), F.lit(0)).cast("long"))
        .withColumn("first_word", F.when(has_phrase, _words_in(F.regexp_extract(words, f"(?s)^(.*?){phrase}", 1))))
        .withColumn("last_word", F.when(has_phrase, _words_in(F.regexp_extract(words, f"(?s)^(.*){phrase}", 1))))
        .withColumn("_base", F.array_compact(F.array(*said)))
        .withColumn("base_labels", F.coalesce(join(F.col("_base")), F.lit("")))
        .withColumn("labels", F.coalesce(join(F.concat("_base", F.coalesce(F.transform("detections", lambda x: x["label"]), F.array().cast("array<string>")))), F.lit("")))
        .withColumn("score", F.greatest(F.coalesce(F.array_max(F.transform("detections", lambda x: x["confidence"])), F.lit(0.0)), F.when(has_phrase, GRANT).otherwise(0.0)))
        .drop("_plain", "_words", "_found", "_base")
    )
