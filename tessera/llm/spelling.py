"""Spelling variants: frequent words grouped with the much more frequent word that they are one edit away from.

Comparing all words is avoided by a reduced alphabet.  Half of a word is
reduced to a few symbols, so few that the full one-edit neighbourhood of that
half is small; the other half stays as it is, since one edit leaves one half
untouched.  Words whose neighbourhood holds another word's reduced form are
candidates, and these are compared letter by letter.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage

SYMBOLS = "012"
MIN_LENGTH = 6
MIN_TIMES = 5
RATIO = 5  # a form occurs at least so many times as often as its variant
COUNTED = 1 << 17  # distinct words that a task counts before it passes them on

# In Latin-1 each character of a word (ASCII letters and U+00C0 to U+00FF) is one byte; all other bytes part words.
_LETTERS = bytes(b if b >= 0xC0 or chr(b).isalpha() and b < 0x80 else 0x20 for b in range(256)).lower()
_REDUCED = str.maketrans({chr(b): SYMBOLS[b % len(SYMBOLS)] for b in range(256) if _LETTERS[b] != 0x20})


def spaced(text: str | None) -> bytes:
    """A text in Latin-1, a byte for each character: words with their ASCII letters in lower case, all else as spaces."""
    return (text or "").encode("latin-1", "replace").translate(_LETTERS)


def words(text: str | None) -> list[bytes]:
    """The words of a text in Latin-1."""
    return spaced(text).split()


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    times: Counter[bytes] = Counter()

    def passed_on() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"word": [w.decode("latin-1") for w in times], "n": pa.array(times.values(), pa.int64())})

    for batch in batches:
        for text in batch.column(0):
            times.update(words(text.as_py()))
            if len(times) > COUNTED:
                yield passed_on()
                times.clear()
    yield passed_on()


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): every distinct word of the whole texts with its occurrences."""
    return docs.select("text").mapInArrow(_counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _edits(half: str) -> dict[int, set[str]]:
    """By length: a reduced half and all that one deletion, replacement or insertion makes of it."""
    cuts = [(half[:i], half[i:]) for i in range(len(half) + 1)]
    fewer = {a + b[1:] for a, b in cuts if b}
    same = {half, *(a + s + b[1:] for a, b in cuts if b for s in SYMBOLS)}
    more = {a + s + b for a, b in cuts for s in SYMBOLS}
    return {-1: fewer, 0: same, 1: more}


def neighbourhood(word: str) -> list[str]:
    """Reduced forms (see ``reduced_forms``) of every word that one edit could make of ``word``."""
    found = []
    for change in (-1, 0, 1):
        half = (len(word) + change) // 2
        head, tail = word[:half], word[len(word) - half :]
        found += [f"{head}|{s}" for s in _edits(word[half:].translate(_REDUCED))[change]]
        found += [f"{s}|{tail}" for s in _edits(word[: len(word) - half].translate(_REDUCED))[change]]
    return found


def reduced_forms(word: str) -> list[str]:
    """A word with its second half reduced, and with its first half reduced."""
    half = len(word) // 2
    rest = len(word) - half
    return [f"{word[:half]}|{word[half:].translate(_REDUCED)}", f"{word[:rest].translate(_REDUCED)}|{word[rest:]}"]


def _strings(of: Callable[[str], list[str]], column: str) -> Column:
    """Array of the strings that ``of`` makes of each value of a string column."""

    @F.arrow_udf("array<string>")
    def run(values: pa.Array) -> pa.Array:
        return pa.array([of(v.as_py()) for v in values], pa.list_(pa.string()))

    return run(F.col(column))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, near, near_n): every ordered pair of words of ``vocabulary`` (word, n) that are exactly one edit apart.

    Words must be distinct and of two characters or more.
    """
    asked = vocabulary.select("word", F.explode(_strings(neighbourhood, "word")).alias("key")).select("word", F.xxhash64("key").alias("key"))
    known = vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.posexplode(_strings(reduced_forms, "word")).alias("side", "key"))
    known = known.select("near", "near_n", "side", F.xxhash64("key").alias("key"))
    half = F.floor(F.length("near") / 2).cast("int")
    first = (F.col("side") == 1) | (F.right("word", half) != F.right("near", half))  # a pair with equal ends is met on both sides
    return asked.join(known, "key").filter(first & (F.levenshtein("word", "near", 1) == 1)).select("word", "near", "near_n")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms`` (word, form): the last word that is reached from each over its form, that one's form and so on.

    Every round doubles the steps taken.  Forms are more frequent than their
    variants, so there are no circles.
    """
    found = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        further = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        found = cut_lineage(found.select("word", "root").join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if found.filter("next is not null").isEmpty():
            return found.select("word", "root")


def spelling_variants(docs: DataFrame, min_length: int = MIN_LENGTH, min_times: int = MIN_TIMES) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of at least ``min_length`` letters and ``min_times`` occurrences.

    form: the most frequent word one edit away (the first in code-point order
    among equals) if it occurs at least RATIO times as often, else null.  root:
    where the forms lead, the word itself without one.  Null and empty texts
    have no words; repeated rows count each time.
    """
    frequent = word_counts(docs).filter((F.length("word") >= min_length) & (F.col("n") >= min_times))
    vocabulary = cut_lineage(frequent)
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(vocabulary).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    found = vocabulary.join(near, "word", "left").withColumn("is_form", -F.col("best.less") >= RATIO * F.col("n"))
    form, form_n = F.when(F.col("is_form"), F.col("best.near")), F.when(F.col("is_form"), -F.col("best.less"))
    found = cut_lineage(found.select("word", form.alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), form_n.alias("form_n")))
    rooted = found.join(_roots(found.filter("form is not null")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
