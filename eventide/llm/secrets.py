"""Secrets in texts, found by regular expressions behind a trigram index."""

from __future__ import annotations

from re import _constants as op
from re import _parser
from collections.abc import Sequence
from functools import reduce
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.patterns import places, row_key


class Rule(NamedTuple):
    """``least`` is the number of characters that ``group`` needs for a match to count."""

    kind: str
    regex: str
    group: int = 0
    least: int = 1


#: Assignments to a secret's name, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{32,}"),
)
#: Public formats of issued keys.
RULES = (
    *BASE_RULES,
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"(?:sk|rk)_live_[A-Za-z0-9]{16,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("private", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("login", r"://[^\s:/@]++:[^\s:/@]++@"),
)

#: Most texts that one stretch of a regex may stand for before it is cut.
_CHOICES = 32


def required(regex: str) -> list[set[str]]:
    """What a match must contain: of each set, one of the lower-case texts.

    Each text has three characters or more. An empty list means that nothing is certain,
    so the rule has to look at every document.
    """
    clauses: list[set[str]] = []

    def close(texts: set[str]) -> None:
        if all(len(t) >= 3 for t in texts):
            clauses.append({t for t in texts if not any(u != t and u in t for u in texts)})

    def walk(items) -> set[str] | None:
        """The whole texts that ``items`` can match, or None after noting clauses."""
        now, whole = {""}, True
        for kind, value in items:
            part = None
            if kind is op.LITERAL:
                part = {chr(value).lower()}
            elif kind is op.IN and len(value) <= 4 and all(k is op.LITERAL for k, _ in value):
                part = {chr(v).lower() for _, v in value}
            elif kind is op.SUBPATTERN:
                part = walk(value[3])
            elif kind is op.BRANCH:
                known = len(clauses)
                ways = [walk(way) for way in value[1]]
                del clauses[known:]  # what only one way needs is not certain
                part = None if None in ways else set().union(*ways)
            elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[1] == 1:
                known = len(clauses)
                part = walk(value[2])
                if not value[0]:
                    del clauses[known:]
                    part = None if part is None else part | {""}
            elif kind in (op.AT, op.ASSERT, op.ASSERT_NOT):
                continue
            if part is not None and len(part) * len(now) <= _CHOICES:
                now = {a + b for a, b in product(now, part)}
            else:
                close(now)
                now, whole = part if part is not None and len(part) <= _CHOICES else {""}, False
        if whole:
            return now
        close(now)
        return None

    rest = walk(_parser.parse(regex))
    if rest is not None:
        close(rest)
    return clauses


def _grams(text: str) -> list[str]:
    return sorted({text[i:i + 3] for i in range(len(text) - 2)})


def candidates(docs: DataFrame, rules: Sequence[Rule], key: str = "key", text: str = "text") -> DataFrame:
    """``(key, kinds)``: the rules whose trigram queries a document meets.

    The index holds, for the trigrams that the rules ask for, which documents have them.
    A text stands in a document only if all its trigrams do; a rule needs one text of
    each of its clauses.
    """
    wanted = [(rule.kind, c, n, gram, 1 << i, (1 << len(_grams(literal))) - 1)
              for rule in rules for c, texts in enumerate(required(rule.regex))
              for n, literal in enumerate(sorted(texts)) for i, gram in enumerate(_grams(literal))]
    grams = sorted({w[3] for w in wanted})
    low = docs.select(key, F.lower(text).alias("low"))
    index = low.select(key, F.explode(F.array_compact(F.array(*[F.when(F.contains("low", F.lit(g)), F.lit(g)) for g in grams]))).alias("gram"))
    query = F.broadcast(docs.sparkSession.createDataFrame(wanted, "kind string, clause int, choice int, gram string, bit long, full long"))
    texts = index.join(query, "gram").groupBy(key, "kind", "clause", "choice", "full").agg(F.bit_or("bit").alias("bits"))
    met = texts.where("bits = full").groupBy(key, "kind").agg(F.count_distinct("clause").alias("met"))
    needs = F.create_map(*[F.lit(x) for rule in rules for x in (rule.kind, len(required(rule.regex)))])
    return met.where(F.col("met") == needs[F.col("kind")]).groupBy(key).agg(F.collect_set("kind").alias("kinds"))


def _matches(rule: Rule):
    # Only texts with a match are cut into pieces.
    text = F.when(F.rlike("text", F.lit(rule.regex)), F.col("text"))
    fit = F.filter(places(text, rule.regex, rule.group), lambda p: F.length(p["value"]) >= rule.least)
    return F.coalesce(F.transform(fit, lambda p: F.struct(p["start"], p["end"], F.lit(rule.kind).alias("kind"))),
                      F.expr("cast(array() as array<struct<start: int, end: int, kind: string>>)"))


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col`` and ``spans``, the matches of all rules.

    A span has ``start`` and ``end`` (characters from 0, end exclusive) and ``kind``; a
    rule's matches are the leftmost ones that do not overlap, and those with too short a
    group are dropped. Spans stand in order of their start, then of the rules. Rules of
    several kinds may report the same place.

    Rules with required trigrams read only the documents that the index names; the
    others read all. A null text counts as empty. Rows that repeat an id each get their own
    spans, a null id included. Other columns are ignored.
    """
    gated = [r for r in rules if required(r.regex)]
    whole = docs.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text"))
    found = whole.where("text is not null").select("key", "text")
    parts = [found.select("key", F.explode(_matches(r)).alias("span")) for r in rules if r not in gated]
    if gated:
        asked = found.join(candidates(found, gated), "key")
        empty = F.expr("cast(array() as array<struct<start: int, end: int, kind: string>>)")
        parts.append(asked.select("key", F.explode(F.concat(*[
            F.when(F.array_contains("kinds", r.kind), _matches(r)).otherwise(empty) for r in gated])).alias("span")))
    order = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.kind, i)])
    sorted_span = F.struct(F.col("span.start"), order[F.col("span.kind")].alias("rank"), F.col("span.end"), F.col("span.kind"))
    # Equal rows have one key, so their spans count once.
    spans = reduce(DataFrame.unionByName, parts).groupBy("key").agg(F.sort_array(F.collect_set(sorted_span)).alias("spans"))
    spans = spans.withColumn("spans", F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"])))
    return whole.select("id", "key").join(spans, "key", "left").select(
        F.col("id").alias(id_col), F.coalesce("spans", F.expr("cast(array() as array<struct<start: int, end: int, kind: string>>)")).alias("spans"))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
