"""Allowing and blocking pages by lists of hosts and paths, without joins.

The listed keys are held in a cascade of Bloom filters.  The first encodes the
list.  The second encodes the keys of the corpus that the first lets through
wrongly, the third the listed keys that the second lets through, and so on until
a level lets nothing through wrongly.  For every key that the corpus can ask about
the answer is then exact.  The first filter's size follows from the list and from
the logarithm of the number of different keys in the corpus, chosen so that about as many keys
slip through as are listed; the later ones are smaller still.

Everything is DataFrame functions; a filter is an array of 64-bit words held in a
scalar subquery, so it never passes through Python.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.session import reliable_checkpoint

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: First "://", then the host up to "/", "?", "#" or the end, then the path up to "?", "#" or the end.
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """The host with A-Z lower-cased; empty for a null url or one without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, PARTS, 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """The path, as written; empty for a null url or one without ``://``."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


class _Filter:
    """One Bloom filter over a column named ``key``."""

    def __init__(self, keys: DataFrame, count: int, hashes: int, level: int):
        self.level, self.hashes = level, hashes
        self.words = max(1, math.ceil(count * hashes / math.log(2) / 64))
        at = keys.select(F.explode(F.array(*self._positions(F.col("key")))).alias("at"))
        bits = at.groupBy(F.floor(F.col("at") / 64).alias("word")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(at % 64 as int))")).alias("bits")
        )
        every = keys.sparkSession.range(self.words).join(bits, F.col("id") == F.col("word"), "left")
        ordered = F.array_sort(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits"))))
        self.array = reliable_checkpoint(every.agg(ordered.getField("bits").alias("bits")))

    def _positions(self, key: Column) -> list[Column]:
        size = F.lit(self.words * 64)
        first, step = (F.pmod(F.xxhash64(key, F.lit(2 * self.level + i)), size) for i in (0, 1))
        return [F.pmod(first + step * i, size) for i in range(self.hashes)]

    def has(self, key: Column) -> Column:
        bits = self.array.scalar()
        set_ = [F.getbit(F.get(bits, F.floor(at / 64).cast("int")), (at % 64).cast("int")) == 1 for at in self._positions(key)]
        return reduce(and_, set_)


class FilterCascade:
    """Exact membership of a list for every key of a known universe.

    Both tables have one column, ``key``, without nulls; repeats are allowed.
    """

    def __init__(self, listed: DataFrame, universe: DataFrame):
        inside = reliable_checkpoint(listed.select("key").distinct())
        count = inside.count()
        asked = universe.agg(F.approx_count_distinct("key")).first()[0]
        self.levels: list[_Filter] = []
        outside = None
        while count:
            odd = len(self.levels) % 2 == 0
            hashes = max(1, round(math.log2(max(2.0, asked / count)))) if not self.levels else 2
            self.levels.append(_Filter(inside if odd else outside, count, hashes, len(self.levels)))
            passed = self.levels[-1].has(F.col("key"))
            if not odd:
                inside = reliable_checkpoint(inside.where(passed))
            elif outside is None:
                outside = reliable_checkpoint(universe.select("key").where(passed).distinct().join(inside, "key", "left_anti"))
            else:
                outside = reliable_checkpoint(outside.where(passed))
            count = (outside if odd else inside).count()

    def contains(self, key: Column) -> Column:
        answer = F.lit(len(self.levels) % 2 == 1)
        for i in range(len(self.levels), 0, -1):
            answer = F.when(~self.levels[i - 1].has(key), F.lit(i % 2 == 0)).otherwise(answer)
        return answer


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", otherwise: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    ``rules`` has ``host``, ``path`` (starting with ``/``) and ``verdict`` (``allow``
    or ``block``), without nulls.  A rule fits its host and all subdomains when the
    url's path starts with the rule's path.  The longest fitting rule decides, of two
    equally long ones that with the longer host; a rule listed both ways blocks.
    Without one, ``rule`` is null and the verdict is ``otherwise``.  Columns of
    ``pages`` with one of the new names are replaced.
    """
    listed = reliable_checkpoint(rules.select(F.concat("host", "path").alias("key"), "host", "path", "verdict"))
    shapes = listed.select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("path")).distinct().collect()
    host, path = url_host(F.col(url_col)), url_path(F.col(url_col))
    labels = F.split(host, r"\.")

    def candidate(n: int, length: int) -> Column:
        fits = (F.size(labels) >= n) & (F.length(path) >= length)
        return F.when(fits, F.concat(F.substring_index(host, ".", -n), F.substring(path, 1, length)))

    candidates = [candidate(s["labels"], s["path"]) for s in shapes]
    if not candidates:
        rule = F.lit(None).cast("string")
        return pages.withColumns({"host": host, "path": path, "rule": rule, "verdict": F.lit(otherwise)})
    keys = pages.select(F.explode(F.array_compact(F.array(*candidates))).alias("key"))
    every = FilterCascade(listed, keys)
    blocked = FilterCascade(listed.where("verdict = 'block'"), keys.where(every.contains(F.col("key"))))
    fitting = [
        F.when(every.contains(c), F.struct(F.length(c).alias("n"), F.length(F.substring_index(c, "/", 1)).alias("host"), c.alias("key")))
        for c in candidates
    ]
    none = F.lit(None).cast("struct<n:int,host:int,key:string>")
    rule = F.greatest(none, *fitting).getField("key")
    return pages.withColumns({"host": host, "path": path, "rule": rule}).withColumn(
        "verdict",
        F.when(F.col("rule").isNull(), F.lit(otherwise)).when(blocked.contains(F.col("rule")), "block").otherwise("allow"),
    )
