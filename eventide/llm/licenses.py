"""License statements in texts, by ordered signature rules behind a keyword filter."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.license_texts import SENTENCES
from eventide.llm.patterns import GAP, WORD, once, places, word_total


class Rule(NamedTuple):
    """``keywords`` are lower-case texts that every match contains. The higher priority
    wins where one match lies inside another; ``sure`` is the confidence from 0 to 1."""

    label: str
    keywords: list[str]
    regex: str
    priority: int
    sure: float


def phrase(words: str, label: str) -> Rule:
    """The words one after another, whatever stands between them, in either case."""
    return Rule(label, words.split(), f"(?i)(?<!{WORD}){f'{GAP}+'.join(words.split())}(?!{WORD})", 1, 0.6)


BASE_RULES = (
    phrase("cc by", "cc-by"),
    phrase("general public license", "gpl"),
    phrase("all rights reserved", "reserved"),
)

#: Label (as in SPDX lists), keyword, and how texts name the license.
NAMES = (
    ("0bsd", "bsd", r"(?:zero-clause bsd|0bsd)"),
    ("afl-3.0", "academic", r"academic free license"),
    ("agpl-3.0", "affero", r"(?:gnu )?affero general public license(?:,? (?:version |v)3(?:\.0)?)?"),
    ("apache-1.1", "apache", r"apache(?: software)? license,? (?:version |v)?1\.1"),
    ("apache-2.0", "apache", r"apache(?: software)? license,? (?:version |v)?2(?:\.0)?"),
    ("apsl-2.0", "apple", r"apple public source license"),
    ("artistic-2.0", "artistic", r"artistic license"),
    ("bsd-2-clause", "bsd", r"(?:simplified|2-clause|freebsd) bsd license"),
    ("bsd-3-clause", "bsd", r"(?:new|modified|3-clause|revised) bsd license"),
    ("bsd-4-clause", "bsd", r"(?:original|4-clause) bsd license"),
    ("bsl-1.0", "boost", r"boost software license"),
    ("busl-1.1", "business", r"business source license"),
    ("cc0-1.0", "cc0", r"cc0(?: 1\.0)?(?: universal)?"),
    ("cc-by-4.0", "cc", r"cc[ -]by[ -]4\.0"),
    ("cc-by-nc-4.0", "cc", r"cc[ -]by-nc[ -]4\.0"),
    ("cc-by-nc-nd-4.0", "cc", r"cc[ -]by-nc-nd[ -]4\.0"),
    ("cc-by-nc-sa-4.0", "cc", r"cc[ -]by-nc-sa[ -]4\.0"),
    ("cc-by-nd-4.0", "cc", r"cc[ -]by-nd[ -]4\.0"),
    ("cc-by-sa-4.0", "cc", r"cc[ -]by-sa[ -]4\.0"),
    ("cddl-1.0", "common development", r"common development and distribution license"),
    ("cecill-2.1", "cecill", r"cecill(?: free software)? license"),
    ("cpl-1.0", "common public", r"common public license"),
    ("ecl-2.0", "educational", r"educational community license"),
    ("epl-2.0", "eclipse", r"eclipse public license"),
    ("eupl-1.2", "european", r"european union public licen[cs]e"),
    ("gfdl-1.3", "documentation", r"(?:gnu )?free documentation license"),
    ("gpl-2.0", "general", r"(?:gnu )?general public license,? (?:version |v)2"),
    ("gpl-3.0", "general", r"(?:gnu )?general public license,? (?:version |v)3"),
    ("isc", "isc", r"isc license"),
    ("lgpl", "general", r"(?:gnu )?(?:lesser|library) general public license"),
    ("lgpl-2.0", "general", r"(?:gnu )?(?:lesser|library) general public license,? (?:version |v)2(?:\.0)?(?!\.?\d)"),
    ("lgpl-2.1", "general", r"(?:gnu )?(?:lesser|library) general public license,? (?:version |v)2\.1"),
    ("lgpl-3.0", "general", r"(?:gnu )?(?:lesser|library) general public license,? (?:version |v)3(?:\.0)?"),
    ("lppl-1.3c", "latex", r"latex project public license"),
    ("mit", "mit", r"mit(?: \(expat\))? license"),
    ("mit", "expat", r"expat license"),
    ("mpl-1.1", "mozilla", r"mozilla public license,? (?:version |v)?1\.1"),
    ("mpl-2.0", "mozilla", r"mozilla public license,? (?:version |v)?2(?:\.0)?"),
    ("ms-pl", "microsoft", r"microsoft public license"),
    ("ms-rl", "microsoft", r"microsoft reciprocal license"),
    ("ncsa", "illinois", r"university of illinois/ncsa open source license"),
    ("odbl-1.0", "database", r"open (?:data commons )?(?:open )?database license"),
    ("ofl-1.1", "font", r"(?:sil )?open font license"),
    ("openssl", "openssl", r"openssl license"),
    ("osl-3.0", "open software", r"open software license"),
    ("php-3.01", "php", r"php license"),
    ("postgresql", "postgresql", r"postgresql license"),
    ("psf-2.0", "python", r"python software foundation license"),
    ("public-domain", "public domain", r"(?:dedicated to|released into|in) the public domain"),
    ("sspl-1.0", "server side", r"server side public license"),
    ("unlicense", "unlicense", r"the unlicense"),
    ("upl-1.0", "universal", r"universal permissive license"),
    ("w3c", "w3c", r"w3c software(?: notice and)? license"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("x11", "x11", r"x11 license"),
    ("zlib", "zlib", r"zlib(?:/libpng)? license"),
    ("zpl-2.1", "zope", r"zope public license"),
)


def catalogue() -> list[Rule]:
    """The base phrases, sentences of the license texts, and four rules for each name: its
    tag, a grant, a notice and the bare name, from the most telling to the least."""
    out = list(BASE_RULES)
    for line in SENTENCES.strip().splitlines():
        label, priority, keywords, sentence = line.split(" | ")
        out.append(phrase(sentence, label)._replace(keywords=keywords.split(), priority=int(priority), sure=0.9))
    for label, keyword, name in NAMES:
        words = [keyword, "licen"] if "licen" in name else [keyword]
        out += [
            Rule(label, ["spdx-licen"], rf"(?i)spdx-license-identifier:\s*{re.escape(label)}(?:-only|-or-later)?(?![\w.-])", 5, 1.0),
            Rule(label, [*words, "under"], rf"(?i)\b(?:licensed|released|distributed|available)\s+under\s+(?:the\s+)?(?:terms\s+of\s+(?:the\s+)?)?{name}\b", 4, 0.95),
            Rule(label, words, rf"(?i)\b(?:see|subject to|governed by|permission of)\s+(?:the\s+)?{name}\b", 3, 0.8),
            Rule(label, words, rf"(?i)\b{name}\b", 2, 0.7),
        ]
    return out


def find_licenses(docs: DataFrame, rules: Sequence[Rule] | None = None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``matches``, ``labels`` and ``score``.

    ``matches`` lists the places of all rules, in order of their start: ``start``, ``end``
    (characters from 0, end exclusive), ``word`` (index of the first word), ``label``,
    ``priority`` and ``sure``. A match that lies inside another of higher priority, or inside
    a longer one of equal priority, adds no label; ``labels`` has those that remain,
    sorted, and ``score`` is the highest confidence among them, or 0.

    A rule's regex runs only on texts that have all its keywords, within the row, so the
    job has no shuffle. Words are runs of digits, letters and characters beyond ASCII.
    A null text counts as empty. Other columns are kept; those with one of the four
    names are replaced.
    """
    rules = catalogue() if rules is None else list(rules)
    shape = "array<struct<label: string, keywords: array<string>, regex: string, priority: int, sure: double>>"
    table = F.from_json(F.lit(json.dumps([r._asdict() for r in rules])), shape)
    text = F.coalesce(F.col(text_col), F.lit(""))
    keywords = sorted({w for r in rules for w in r.keywords})

    def matches_of(rule: Column) -> Column:
        return F.transform(places(text, rule["regex"]), lambda p: F.struct(
            p["start"], p["end"], p["word"], rule["label"], rule["priority"], rule["sure"]))

    ranks = F.array(*[F.lit(p) for p in sorted({0, *(r.priority for r in rules)})])

    def remaining(all_: Column) -> Column:
        """Labels and highest confidence of the matches that lie inside no stronger one.

        Whatever a match lies inside comes before it by start, then by falling end and
        priority. So one pass is enough that keeps, for each priority, how far matches
        reach: ``now``, and ``before`` without those at the very place of the last match.
        """
        none = F.transform(ranks, lambda _: F.lit(-1))
        start = F.struct(F.lit(-1).alias("start"), F.lit(-1).alias("end"), none.alias("before"), none.alias("now"),
                         F.expr("cast(array() as array<string>)").alias("label"), F.lit(0.0).cast("double").alias("sure"))

        def step(done: Column, m: Column) -> Column:
            rank = F.array_position(ranks, m["priority"]).cast("int")
            moved = (m["start"] != done["start"]) | (m["end"] != done["end"])
            return once(F.when(moved, done["now"]).otherwise(done["before"]), lambda before: once(
                (F.get(before, rank - 1) >= m["end"]) | F.exists(F.slice(done["now"], rank + 1, F.size(ranks)), lambda end: end >= m["end"]),
                lambda hidden: F.struct(
                    m["start"], m["end"], before.alias("before"),
                    F.transform(done["now"], lambda end, i: F.when(i == rank - 1, F.greatest(end, m["end"])).otherwise(end)).alias("now"),
                    F.when(hidden, done["label"]).otherwise(F.array_union(done["label"], F.array(m["label"]))).alias("label"),
                    F.when(hidden, done["sure"]).otherwise(F.greatest(done["sure"], m["sure"])).alias("sure"))))

        ordered = F.array_sort(F.transform(all_, lambda m: F.struct(
            m["start"], (-m["end"]).alias("back"), (-m["priority"]).alias("low"), m["end"], m["priority"], m["label"], m["sure"])))
        return F.aggregate(ordered, start, step, lambda done: F.struct(done["label"], done["sure"]))

    told = once(F.lower(text), lambda low: F.array_compact(F.array(*[F.when(F.contains(low, F.lit(w)), F.lit(w)) for w in keywords])))
    matches = once(told, lambda had: F.array_sort(F.flatten(F.transform(
        F.filter(table, lambda r: F.forall(r["keywords"], lambda w: F.array_contains(had, w))), matches_of))))
    both = once(matches, lambda all_: F.struct(all_.alias("matches"), remaining(all_).alias("left")))
    found = docs.drop("n_words", "matches", "labels", "score").withColumns({"_found": both, "n_words": word_total(text)})
    return found.withColumns({
        "matches": F.col("_found.matches"),
        "labels": F.array_sort(F.col("_found.left.label")),
        "score": F.col("_found.left.sure"),
    }).drop("_found")
