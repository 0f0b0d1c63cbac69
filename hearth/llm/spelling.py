"""Groups spelling variants: links words that differ by one letter to the most frequent one.

Candidates come from PartEnum signatures. A word's letters, each with its number of occurrences,
form a binary vector; one inserted, deleted or replaced letter changes at most two places of it.
The letters are dealt to PARTS parts, so two near words agree on all but one or two parts. Each
word gets a signature for every choice of parts to leave out, words with an equal signature are
joined, and an exact comparison decides.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.words import BASE, mixed
from hearth.sources.sinks import stored

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
#: Parts that the letters are dealt to.
PARTS = 6
#: Frequent letters first, so that dealing them in turn gives parts of similar weight.
FREQUENT = "etaoinsrhldcumfpgwybvkxjqz"
#: Distinct words that a task counts before it sends them on.
HELD = 1 << 20


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each word occurs in all whole texts: word, n.

    Words are the longest runs of Latin letters, with A to Z in lower case; accented letters
    keep their case. Null and empty texts have none.
    """

    def rows(counts: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for value in batch.column(0):
                counts.update(LETTERS.findall((value.as_py() or "").encode().lower().decode()))
                if len(counts) >= HELD:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    return docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _signatures(words: DataFrame) -> DataFrame:
    """Signatures of each word: `choice` numbers the parts left out, `pair` tells whether they are
    two or one, `odd` whether the first of the two holds an odd number of letters."""
    choices = [*combinations(range(PARTS), 1), *combinations(range(PARTS), 2)]

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed = batch.column(0).to_pylist()
            size = np.array([len(w) for w in listed], np.int64)
            codes = np.frombuffer("".join(listed).encode("utf-32-le"), np.uint32)
            owner = np.repeat(np.arange(len(listed)), size)
            order = np.array([FREQUENT.find(chr(c)) if c < 128 else c for c in range(codes.max(initial=0) + 1)])
            part = order[codes] % PARTS
            # The sum of its letters' hashes stands for the letters of a part in any order.
            sums, held = np.zeros((PARTS, len(listed)), np.uint64), np.zeros((PARTS, len(listed)), np.int64)
            np.add.at(sums, (part, owner), mixed((codes.astype(np.uint64) + np.uint64(1)) * np.uint64(BASE)))
            np.add.at(held, (part, owner), 1)
            for number, left_out in enumerate(choices):
                rest = sums.sum(axis=0, dtype=np.uint64) - sums[list(left_out)].sum(axis=0, dtype=np.uint64)
                if len(left_out) == 2:
                    rest += mixed((size.astype(np.uint64) + np.uint64(1)) * np.uint64(BASE))
                signature = mixed(rest)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(signature.view(np.int64)), pa.array(np.full(len(listed), number, np.int8)), pa.array(np.full(len(listed), len(left_out) == 2)),
                     pa.array(held[left_out[0]] % 2 == 1), *batch.columns],
                    ["signature", "choice", "pair", "odd", "word", "n"],
                )

    return words.select("word", "n").mapInArrow(sign, "signature long, choice byte, pair boolean, odd boolean, word string, n long")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of distinct words that differ by exactly one inserted, deleted or replaced code
    point, in both directions: word, n, other, other_n.

    Where the change touches one part only, the words agree on all others. Where it touches two,
    a letter of one was replaced by a letter of the other: the words are equally long, and the
    number of letters in each of the two parts is even in one word and odd in the other. So each
    pair meets under one choice of parts. Equal signatures of different choices, or of two parts in
    words of different length, are chance and do not count.

    There are many signatures to a word, which Spark's size estimates do not know, so the joins
    are told to shuffle: neither side fits in one machine's memory.
    """
    signed = _signatures(words)

    def side(name: str, kind: str) -> DataFrame:
        return signed.where(kind).select("signature", "choice", F.col("word").alias(name), F.col("n").alias(f"{name}_n")).hint("merge")

    met = ["signature", "choice"]
    one = side("a", "NOT pair").join(side("b", "NOT pair"), met).where("a < b")
    two = side("a", "pair AND odd").join(side("b", "pair AND NOT odd"), met).where("length(a) = length(b)")
    near = stored(one.unionByName(two).where(F.levenshtein("a", "b", 1) == 1).drop(*met))
    return near.select("a", "a_n", "b", "b_n").union(near.select("b", "b_n", "a", "a_n")).toDF("word", "n", "other", "other_n")


def spelling_forms(words: DataFrame, times: int = 2) -> DataFrame:
    """Each word with its usual form and the root of its group: word, n, form, form_n, n_near, root.

    A word's form is the most frequent of its near words, of equally frequent ones the first in
    code-point order, if it occurs at least `times` (more than 1) times as often as the word.
    The root is where following forms ends, the word itself if it has none. `n_near` counts near
    words. Words must be distinct; null and empty words have no near ones.
    """
    words = stored(words.select("word", "n"))
    best = F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("word")))
    linked = near_words(words.where("word <> ''")).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = F.col("n") * times <= -F.col("best.n")
    found = words.join(linked.hint("merge"), "word", "left").select(
        "word", "n",
        F.when(usual, F.col("best.word")).alias("form"),
        F.when(usual, -F.col("best.n")).alias("form_n"),
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
    )
    found = stored(found)
    roots = _roots(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return found.join(roots.hint("merge"), "word", "left").withColumn("root", F.coalesce("root", "word"))


def _roots(steps: DataFrame) -> DataFrame:
    """The last word that steps from word to root lead to.

    Each round doubles the length of all steps, until none leads further. Every step multiplies
    the frequency, so chains are short and few rounds suffice.
    """
    while True:
        onward = steps.toDF("root", "further")
        steps = stored(steps.join(onward.hint("merge"), "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        moved = steps.where("moved").limit(1).count()
        steps = steps.drop("moved")
        if not moved:
            return steps
