"""Places where a regular expression matches, with built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A character of a word: a digit, a letter or anything beyond ASCII; and any other.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def row_key(id_col: str, text_col: str) -> Column:
    """The same for equal rows: results of parts of a job meet on it again.

    Two 64-bit hashes, since single ones of tens of billions of rows do coincide.
    """
    return F.struct(F.xxhash64(id_col, text_col).alias("a"), F.xxhash64(text_col, id_col, F.lit(1)).alias("b"))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` reads it in a lambda."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def word_total(text: Column) -> Column:
    """Number of words, which are the longest runs of word characters."""
    return F.size(F.regexp_extract_all(text, F.lit(f"{WORD}+"), F.lit(0))).cast("long")


def _after(done: Column, piece: Column) -> Column:
    """Characters and words up to the end of ``piece``, and whether a word may go on there."""
    goes_on = done["open"] & F.rlike(piece, F.lit(f"^{WORD}"))
    return F.struct(
        (done["at"] + F.length(piece)).alias("at"),
        (done["words"] + word_total(piece) - goes_on.cast("long")).alias("words"),
        F.when(piece == "", done["open"]).otherwise(F.rlike(piece, F.lit(rf"{WORD}\z"))).alias("open"))


def places(text: Column, regex: Column | str, group: int = 0) -> Column:
    """Leftmost non-overlapping matches as ``array<struct<start, end, word, value>>``.

    ``start`` and ``end`` count characters from 0, ``end`` exclusive; ``word`` is the number
    of words that begin before the match, and ``value`` is what ``group`` caught. The text
    between matches and the matches themselves take turns, so their lengths add up to the
    positions. Adding to an array copies it, so the turns are taken in blocks whose size is
    the root of their number. Null for a null text.
    """
    regex = F.lit(regex) if isinstance(regex, str) else regex
    turns = F.arrays_zip(F.split(text, regex, -1), F.regexp_extract_all(text, regex, F.lit(0)),
                         F.regexp_extract_all(text, regex, F.lit(group)))
    place = "struct<start: int, end: int, word: bigint, value: string>"
    start = lambda kind: F.struct(F.struct(F.lit(0).alias("at"), F.lit(0).cast("long").alias("words"), F.lit(False).alias("open")).alias("here"),
                                  F.expr(f"cast(array() as array<{kind}>)").alias("found"))

    def step(done: Column, turn: Column) -> Column:
        # The text after the last match is not measured.
        return F.when(turn["1"].isNull(), done).otherwise(
            once(_after(done["here"], turn["0"]), lambda begin: once(_after(begin, turn["1"]), lambda end: F.struct(
                end.alias("here"), F.array_append(done["found"], F.struct(
                    begin["at"].alias("start"), end["at"].alias("end"), begin["words"].alias("word"), turn["2"].alias("value"))).alias("found")))))

    def blocks(all_: Column) -> Column:
        size = F.abs(F.size(all_))
        root = F.ceil(F.sqrt(size)).cast("int")
        return F.transform(F.sequence(F.lit(1), size, root), lambda first: F.slice(all_, first, root))

    def block_step(done: Column, block: Column) -> Column:
        inner = F.aggregate(block, F.struct(done["here"].alias("here"), start(place)["found"].alias("found")), step)
        return once(inner, lambda b: F.struct(b["here"].alias("here"), F.array_append(done["found"], b["found"]).alias("found")))

    return F.aggregate(once(turns, blocks), start(f"array<{place}>"), block_step, lambda done: F.flatten(done["found"]))
