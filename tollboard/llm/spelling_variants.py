"""Words that differ by one character, and the frequent form that each rare one stands for.

A word is found from both of its ends. The words in order give a trie of their beginnings, the reversed
words one of their endings; every node has a number. A word with one position left out is then a pair
of integers, the node before the gap and the node after it, and so is a whole word cut in two:

- two words with the same pair around a left-out position differ by the replaced character there;
- a whole word with the pair of another's left-out position lacks that character.

Equal pairs mean equal strings, so the join of these pairs finds exactly the near words. All words of a
pair differ in one character only, so no group holds more words than there are letters, plus one.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollboard.session import materialize

#: The letters of words: ASCII and Latin-1.
LETTERS = "A-Za-zÀ-ÿ"
#: Different words that a task counts before it hands them on.
HELD_WORDS = 100_000


def count_words(docs: DataFrame, min_chars: int) -> DataFrame:
    """``word, n``: every run of at least ``min_chars`` letters in the texts, A to Z in lower case."""
    run = re.compile(f"[{LETTERS}]{{{min_chars},}}")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter = Counter()
        for batch in batches:
            for text in batch["text"].dropna():
                # bytes have no lower case but that of ASCII
                held.update(run.findall(text.encode().lower().decode()))
                if len(held) > HELD_WORDS:
                    yield pd.DataFrame({"word": list(held), "n": list(held.values())})
                    held.clear()
        yield pd.DataFrame({"word": list(held), "n": list(held.values())})

    counts = docs.select(F.col("text").cast("string").alias("text")).mapInPandas(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


class Trie:
    """Numbers the nodes of a trie in the order in which sorted words reach them; the root is 0."""

    def __init__(self, last: str = "", path: tuple[int, ...] = (0,), nodes: int = 0):
        self.last, self.path, self.nodes = last, list(path), nodes

    def add(self, word: str) -> list[int]:
        """Numbers of the nodes on the way to ``word``, which follows the words added before."""
        shared = len(os.path.commonprefix([self.last, word]))
        grown = len(word) - shared
        self.path = [*self.path[: shared + 1], *range(self.nodes + 1, self.nodes + grown + 1)]
        self.last, self.nodes = word, self.nodes + grown
        return self.path


def number_nodes(words: DataFrame, key: Column, nodes: str) -> DataFrame:
    """Add the column ``nodes``: the trie nodes of all beginnings of ``key``, the shortest first.

    The words are sorted into partitions. Each is first numbered by itself; the driver collects one row
    for every partition (its first word, its last one with the way to it, its node count) and works out
    where each partition's numbers have to go on. Numbers rise with the order of the words.
    """
    ordered = words.withColumn("_key", key).repartitionByRange("_key").sortWithinPartitions("_key")
    ordered = materialize(ordered.withColumn("_part", F.spark_partition_id()))

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie, first, part = Trie(), None, 0
        for batch in batches:
            for word in batch["_key"]:
                first = word if first is None else first
                trie.add(word)
            part = int(batch["_part"].iloc[0]) if len(batch) else part
        if first is not None:
            yield pd.DataFrame({"part": [part], "first": [first], "last": [trie.last], "path": [trie.path], "nodes": [trie.nodes]})

    found = ordered.select("_key", "_part").mapInPandas(summarise, "part int, first string, last string, path array<long>, nodes long")
    starts, before = {}, Trie()
    for row in sorted(found.collect()):
        starts[row["part"]] = (before.last, tuple(before.path), before.nodes)
        # only beginnings that the first word shares with the partition before have nodes there
        shared = len(os.path.commonprefix([before.last, row["first"]]))
        path = [before.path[node] if node <= shared else before.nodes + node - shared for node in row["path"]]
        before = Trie(row["last"], tuple(path), before.nodes + row["nodes"] - shared)

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie = None
        for batch in batches:
            if len(batch):
                trie = trie or Trie(*starts[int(batch["_part"].iloc[0])])
                yield batch.drop(columns=["_key", "_part"]).assign(**{nodes: [trie.add(word) for word in batch["_key"]]})

    kinds = ", ".join(f"`{name}` {kind}" for name, kind in words.dtypes)
    return ordered.mapInPandas(number, f"{kinds}, `{nodes}` array<long>")


def near_words(words: DataFrame) -> DataFrame:
    """``id, n_near, best``: how many words are near each word, and the most frequent of them.

    ``words`` has ``word, n, heads, tails``, the numbered nodes from both ends. ``id`` is the node of the
    whole word and ``best`` holds the other's ``n`` and its negative id, so the largest one is the most
    frequent and, in a tie, the first in order. Words without near ones are absent.
    """
    size = F.size("heads") - 1
    own = [F.col("n").alias("n"), (-F.element_at("heads", -1)).alias("minus_id")]

    def letter(at: Column) -> Column:
        return F.substring(F.col("word"), at, F.lit(1))

    def gap(i: Column) -> Column:
        # leaving out either of two equal neighbours gives the same string: it counts once
        once = (i == 0) | (letter(i + 1) != letter(i))
        return F.struct(F.get("heads", i).alias("head"), F.get("tails", size - 1 - i).alias("tail"), F.lit(True).alias("gap"), once.alias("once"), *own)

    def cut(i: Column) -> Column:
        return F.struct(F.get("heads", i).alias("head"), F.get("tails", size - i).alias("tail"), F.lit(False).alias("gap"), F.lit(True).alias("once"), *own)

    pairs = F.concat(F.transform(F.sequence(F.lit(0), size - 1), gap), F.transform(F.sequence(F.lit(0), size), cut))
    entries = words.select(F.explode(pairs).alias("e")).select("e.*")
    groups = entries.groupBy("head", "tail").agg(F.collect_list(F.struct("n", "minus_id", "gap", "once")).alias("held")).where("size(held) > 1")

    def judge(word: Column) -> Column:
        others = F.filter("held", lambda other: other["minus_id"] != word["minus_id"])
        counted = F.filter(others, lambda other: (other["gap"] & word["gap"]) | (other["once"] & word["once"]))
        best = F.array_max(F.transform(others, lambda other: F.struct(other["n"].alias("n"), other["minus_id"].alias("minus_id"))))
        return F.struct((-word["minus_id"]).alias("id"), F.size(counted).alias("near"), best.alias("best"))

    judged = groups.select(F.explode(F.transform("held", judge)).alias("j")).select("j.*")
    return judged.groupBy("id").agg(F.sum("near").alias("n_near"), F.max("best").alias("best"))


def last_forms(links: DataFrame) -> DataFrame:
    """``id, root``: where following ``links`` (``id, form``) from each id ends.

    Every round doubles the steps that are taken at once, so their number grows with the logarithm of
    the longest chain. Forms are more frequent than their words, so there are no circles.
    """
    roots = materialize(links.select("id", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("id").alias("root"), F.col("root").alias("next"))
        ahead = materialize(roots.join(onward, "root", "left"))
        if ahead.where("next IS NOT NULL").isEmpty():
            return roots
        roots = ahead.select("id", F.coalesce("next", "root").alias("root"))


def group_spellings(docs: DataFrame, min_chars: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """The words of all texts, each with the more frequent word that it probably is a variant of.

    Words are the runs of letters of at least ``min_chars`` characters that occur ``min_count`` times or
    more. Two are near if one inserted, deleted or replaced character makes them equal. Returns ``word``;
    ``n``, its occurrences; ``n_near``, the words near it; ``form``, the most frequent near word if it
    occurs at least ``ratio`` times as often, else null, and ``form_n``, its occurrences; ``root``, the
    word where following the forms ends, the word itself if it has none.

    Equally frequent near words are taken in code-point order. Null and empty texts have no words,
    repeated rows count each time, other columns are ignored, and an empty table gives an empty one.
    """
    words = materialize(count_words(docs, min_chars).where(F.col("n") >= min_count))
    words = number_nodes(number_nodes(words, F.col("word"), "heads"), F.reverse("word"), "tails")
    words = materialize(words.withColumn("id", F.element_at("heads", -1)))
    joined = words.select("id", "word", "n").join(near_words(words), "id", "left")
    is_form = F.col("best.n") >= ratio * F.col("n")
    found = materialize(
        joined.select("id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, -F.col("best.minus_id")).alias("form"))
    )
    roots = last_forms(found.where("form IS NOT NULL"))
    forms = words.select(F.col("id").alias("form"), F.col("word").alias("form_word"), F.col("n").alias("form_n"))
    ends = words.select(F.col("id").alias("root"), F.col("word").alias("root_word"))
    named = found.join(forms, "form", "left").join(roots, "id", "left").join(ends, "root", "left")
    return named.select("word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n")
