"""Naming the language of texts by fusing several kinds of evidence.

For every text and language the logarithms of these are added up:

- the likelihood of the text's byte trigrams under the language's counts;
- how often texts of that language declare what this one declares (such as a page's
  ``lang`` attribute), and how often they come from its address suffix;
- the share of the language at the text's host, smoothed towards its domain and that
  towards the whole table.

The last three are grouped counts over all rows, by the language that the text alone
suggests, without the row's own vote in its host's share.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.workers import tidy
from ledgerspark.session import reliable_checkpoint

BUCKETS = 1 << 16
#: Bytes of text that are counted at a time.
STEP = 1 << 20
#: The answer for texts that fit none of the languages better than chance.
UNKNOWN = "und"
#: Neighbouring trigrams overlap and words recur, so a trigram counts as this part of an independent sign.
WEIGHT = 0.25
#: Rows that the wider group counts for beside a host's or domain's own.
PRIOR = 5.0

#: Letters lower-cased, every other ASCII character a space, further bytes as they are.
FOLD = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256)], np.uint8)
UNSEEN_TEXT = re.compile(rb"(?is)<!--.*?(?:-->|$)|<(script|style|title)\b.*?(?:</\1\s*>|$)|<[^>]*>|&#?\w+;?")


def trigrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every trigram that holds a letter, and where each text's begin."""
    folded = FOLD[np.frombuffer(b"  ".join([b"", *texts, b""]), np.uint8)].astype(np.uint32)
    if len(folded) < 3:
        return np.empty(0, np.int64), np.zeros(len(texts) + 1, np.int64)
    code = folded[:-2] << 16 | folded[1:-1] << 8 | folded[2:]
    held = code != 0x202020
    starts = np.cumsum([0, *[len(t) + 2 for t in texts]])
    before = np.concatenate(([0], np.cumsum(held)))
    return (code[held] * np.uint32(2654435761)) >> np.uint32(16), before[np.minimum(starts, len(held))]


def in_steps(texts: list[bytes]) -> Iterator[tuple[list[int], list[bytes]]]:
    """Texts, or parts of long ones, with their places: about ``STEP`` bytes at a time.

    Parts of a text overlap by two bytes, so that each of its trigrams is in exactly one.
    """
    owners, parts, size = [], [], 0
    for i, text in enumerate(texts):
        for at in range(0, max(len(text) - 2, 1), STEP):
            owners.append(i)
            parts.append(text[at : at + STEP + 2])
            size += len(parts[-1])
            if size >= STEP:
                yield owners, parts
                owners, parts, size = [], [], 0
    if parts:
        yield owners, parts


def _texts(column: pa.Array, markup: bool) -> list[bytes]:
    raw = [b or b"" for b in column.cast(pa.binary()).to_pylist()]
    return [UNSEEN_TEXT.sub(b" ", b) for b in raw] if markup else raw


class TextModel:
    """Trigram likelihoods by language, the last column for text in none of them."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = [*languages, UNKNOWN]
        self.counts = counts
        likely = np.log((counts + 0.5) / (counts.sum(axis=1, keepdims=True) + 0.5 * BUCKETS))
        self.table = np.vstack([likely, np.full(BUCKETS, -np.log(BUCKETS))]).T.astype(np.float32).copy()

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Weighted log-likelihood of each text in each language; all zero for a text without letters."""
        out = np.zeros((len(texts), len(self.languages)))
        for owners, parts in in_steps(texts):
            buckets, starts = trigrams(parts)
            some = np.flatnonzero(np.diff(starts))
            if len(some):
                np.add.at(out, np.array(owners)[some], np.add.reduceat(self.table[buckets], starts[some], axis=0, dtype=np.float64))
        return out * WEIGHT


def train(labelled: DataFrame, sample: int = 4000, text_col: str = "text", label_col: str = "lang", id_col: str = "doc_id") -> TextModel:
    """Count the trigrams of about ``sample`` texts of each label, or of all if it has fewer.

    A rare language is so learnt from as many texts in a large table as in a small one.
    A hash of the id and text decides on each row by itself, so no texts are moved to pick
    them.  What reaches the driver is at most one count per language and bucket.
    """
    rows = labelled.select(F.col(label_col).alias("label"), F.col(text_col).alias("text"), F.col(id_col).alias("id")).where("label is not null and text is not null")
    shares = rows.groupBy("label").agg((F.lit(float(sample)) / F.count("*")).alias("share"))
    chosen = F.pmod(F.xxhash64("id", "text"), F.lit(1 << 31)) < F.col("share") * (1 << 31)
    picked = rows.join(F.broadcast(shares), "label").where(chosen).select("label", "text")

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column(0).to_pylist()
            texts = _texts(batch.column(1), False)
            for label in sorted(set(labels)):
                counts = np.zeros(BUCKETS, np.int64)
                for _, parts in in_steps([t for t, x in zip(texts, labels) if x == label]):
                    counts += np.bincount(trigrams(parts)[0], minlength=BUCKETS)
                seen = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([label] * len(seen), pa.string()), pa.array(seen), pa.array(counts[seen])], names=["label", "bucket", "n"]
                )

    found = picked.mapInArrow(run, "label string, bucket long, n long").groupBy("label", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(found["label"].unique())
    counts = np.zeros((len(languages), BUCKETS))
    counts[np.searchsorted(languages, found["label"]), found["bucket"]] = found["n"]
    return TextModel(languages, counts)


def declared_language(tag: Column) -> Column:
    """The language part of a tag such as ``de-AT``; null if there is none."""
    return F.nullif(F.lower(F.regexp_extract(tag, r"^\s*([A-Za-z]{2,3})\b", 1)), F.lit(""))


def markup_language(html: Column) -> Column:
    """The ``lang`` attribute of a page's ``html`` element."""
    return declared_language(F.regexp_extract(html, r"""(?is)<html\b[^>]*?\slang\s*=\s*["']?([^"'\s>]+)""", 1))


def _share(counts: Column, wider: Column, less: Column | None = None) -> Column:
    """Shares from an array of counts, smoothed towards ``wider``; ``less`` is the place of one vote to leave out."""
    own = counts if less is None else F.transform(counts, lambda n, i: n - F.when(i == less, 1.0).otherwise(0.0))
    total = F.aggregate(own, F.lit(0.0), lambda a, n: a + n)
    return F.zip_with(own, wider, lambda n, w: (n + F.lit(PRIOR) * w) / (total + PRIOR))


def identify(texts: DataFrame, model: TextModel, least: float = 0.5, markup: Column | None = None) -> DataFrame:
    """Name the language of every row.

    ``texts`` has ``id``, ``text``, and as strings that may be null ``declared``, ``suffix``,
    ``host`` and ``domain``; ``markup`` tells which texts are HTML.  Returns ``id``, ``language``,
    its ``probability`` and ``accepted``.  A text without letters, such as a null or empty
    one, is ``und`` with probability 1.  Accepted are rows whose language is a known one with
    at least the probability ``least``.  Ties go to the language first in the alphabet.
    """
    names, size = model.languages, len(model.languages)
    shared = texts.sparkSession.sparkContext.broadcast((names[:-1], model.counts))

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model_ = TextModel(*shared.value)
        for batch in batches:
            plain, pages = (_texts(batch.column(1).filter(m), f) for m, f in ((pc.invert(batch.column(2)), False), (batch.column(2), True)))
            is_page = batch.column(2).to_numpy(zero_copy_only=False)
            found = np.zeros((batch.num_rows, size))
            found[~is_page], found[is_page] = model_.score(plain), model_.score(pages)
            flat = pa.ListArray.from_arrays(np.arange(0, found.size + 1, size, dtype=np.int32), found.ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0), *batch.columns[3:], flat], names=["id", *carried, "likely"])



    carried = ["declared", "suffix", "host", "domain"]
    kind = texts.schema["id"].dataType.simpleString()
    source = texts.select("id", "text", (F.lit(False) if markup is None else F.coalesce(markup, F.lit(False))).alias("markup"), *carried)
    scored = source.mapInArrow(run, f"id {kind}, declared string, suffix string, host string, domain string, likely array<double>")
    vote = F.array_position("likely", F.array_max("likely")).cast("int") - 1
    scored = reliable_checkpoint(scored.withColumn("vote", F.when(F.exists("likely", lambda x: x != 0), vote)))

    def tally(*by: str) -> DataFrame:
        votes = [F.count_if(F.col("vote") == i).cast("double") for i in range(size)]
        return scored.groupBy(*by).agg(F.array(*votes).alias("votes"))

    hosts = reliable_checkpoint(tally("host", "domain"))

    def summed(rows: DataFrame, *by: str) -> DataFrame:
        return rows.groupBy(*by).agg(F.array(*[F.sum(F.col("votes")[i]) for i in range(size)]).alias("votes"))

    even = F.array(*[F.lit(1.0 / size)] * size)
    overall = summed(hosts).select(_share(F.coalesce("votes", F.array(*[F.lit(0.0)] * size)), even).alias("overall"))
    domains = summed(hosts, "domain").crossJoin(F.broadcast(overall)).select(F.col("domain").alias("of"), _share(F.col("votes"), F.col("overall")).alias("wider"))
    hosts = hosts.join(domains, F.col("domain").eqNullSafe(F.col("of"))).select(F.col("host").alias("at_host"), F.col("domain").alias("at_domain"), "votes", "wider")

    def reliability(column: str) -> DataFrame:
        """How often each language's texts carry each value of a column."""
        seen = tally(column)
        totals = summed(seen).select(F.col("votes").alias("totals"))
        chance = F.zip_with("votes", "totals", lambda n, t: (n + 0.5) / (t + 1.0))
        return seen.where(F.col(column).isNotNull()).crossJoin(F.broadcast(totals)).select(column, chance.alias(f"{column}_chance"))

    joined = scored.join(hosts, F.col("host").eqNullSafe(F.col("at_host")) & F.col("domain").eqNullSafe(F.col("at_domain")))
    for column in ("declared", "suffix"):
        joined = joined.join(reliability(column), column, "left")
    logs = F.zip_with("likely", _share(F.col("votes"), F.col("wider"), F.col("vote")), lambda s, p: s + F.log(p))
    for column in ("declared_chance", "suffix_chance"):
        logs = F.when(F.col(column).isNull(), logs).otherwise(F.zip_with(logs, column, lambda s, p: s + F.log(p)))
    top = F.array_max("logs")
    name = F.get(F.array(*[F.lit(n) for n in names]), F.array_position("logs", top).cast("int") - 1)
    result = joined.withColumn("logs", logs).select(
        "id",
        F.when(F.col("vote").isNull(), F.lit(UNKNOWN)).otherwise(name).alias("language"),
        F.when(F.col("vote").isNull(), 1.0).otherwise(1 / F.aggregate("logs", F.lit(0.0), lambda a, x: a + F.exp(x - top))).alias("probability"),
    )
    return result.withColumn("accepted", (F.col("language") != UNKNOWN) & (F.col("probability") >= least))
