"""Column expressions over whole texts, built from Spark's own functions.

A word is a run of characters other than space and the controls 9 to 13.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
_BLANK = " \t\n\x0b\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    The optimizer may copy an expression to each place that uses it, even into
    a lambda, which would compute it again for every element of an array.
    """
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text in order; none for null."""
    inner = F.btrim(text, F.lit(_BLANK))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(
        F.coalesce(F.split(inner, r"[\x20\x09-\x0D]+"), F.array().cast("array<string>")))


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def matches(text: Column, pattern: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(pattern)), F.lit(0)).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return F.coalesce(let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))), F.lit(0)).cast("long")


def words_in_repeated_windows(word_list: Column, width: int = 3) -> Column:
    """Words that lie in a window of ``width`` words found twice or more in the text.

    Windows are compared by 64-bit hash.  Sorting (hash, position) pairs puts
    equal windows side by side, so the work grows as n log n with the text.
    """
    def window_hashes(hashes: Column) -> Column:
        return F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - (width - 1), F.lit(0))),
                           lambda _, i: F.xxhash64(*[F.get(hashes, i + k) for k in range(width)]))

    def starts(ordered: Column) -> Column:
        twice = F.filter(ordered, lambda x, k: F.coalesce(F.get(ordered, k - 1)["h"] == x["h"], F.lit(False))
                         | F.coalesce(F.get(ordered, k + 1)["h"] == x["h"], F.lit(False)))
        return F.sort_array(F.transform(twice, lambda x: x["i"]))

    def covered(positions: Column) -> Column:
        return F.aggregate(F.transform(positions, lambda p, k: F.least(
            F.lit(width), F.coalesce(F.get(positions, k + 1) - p, F.lit(width)))), F.lit(0), lambda a, b: a + b)

    def count(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(
            let(let(ordered, starts), covered))

    return let(let(F.transform(word_list, lambda w: F.xxhash64(w)), window_hashes), count).cast("long")
