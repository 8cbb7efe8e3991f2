"""Benchmark decontamination with a generalised suffix automaton.

The automaton holds every run of words that occurs in a benchmark item.  While
a document streams through it, the state and length say which longest run of
words, ending at the current word, is also in an item.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.storage import stored
from tradelens.llm.tokens import ALPHANUMERIC, LOWER, text_slices, word_hashes, word_spans

#: The automaton takes about 300 bytes a word in each Python worker.
MAX_ITEM_WORDS = 1_000_000

_FOUND = "n_words long, n_hit long, items array<string>, longest long, coverage double, cleaned string"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


class ItemAutomaton:
    """Suffix automaton of several word sequences, with the items behind each window."""

    def __init__(self, items: Iterable[tuple[str | None, str]], window: int):
        names, texts = zip(*items, strict=True) if items else ((), ())
        hashes = [word_hashes(d, b, ALPHANUMERIC) for _, _, d, b in text_slices(pa.array(texts, pa.string()))]
        words = [h[a:b] for h, at in hashes for a, b in zip(at[:-1], at[1:], strict=True)]
        self.window = window
        self.vocabulary = np.unique(np.concatenate([*words, np.zeros(0, dtype=np.uint64)]))
        self.after: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = [np.searchsorted(self.vocabulary, w).tolist() for w in words]
        for sequence in coded:
            last = 0
            for word in sequence:
                last = self._extend(last, word)
        #: Items by the state of their windows; shorter items by state and length.
        self.windows: dict[int, set] = {}
        self.short: dict[int, dict[int, set]] = {}
        for name, sequence in zip(names, coded, strict=True):
            if 0 < len(sequence) < window:
                state = 0
                for word in sequence:
                    state = self.after[state][word]
                self.short.setdefault(state, {}).setdefault(len(sequence), set()).add(name)
            for _, state, length in self.matches(sequence):
                if length >= window:
                    self.windows.setdefault(self._window_state(state), set()).add(name)
        lengths = [len(x) for x in coded if x]
        self.shortest = min([window, *lengths])

    def _new(self, length: int, after: dict[int, int], link: int) -> int:
        self.after.append(after)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """Give the runs of ``target`` that are reached from ``state`` a state of their own."""
        copy = self._new(self.length[state] + 1, dict(self.after[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.after[state].get(word) == target:
            self.after[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        """The state of the run that ends with ``word`` after the one of ``last``."""
        known = self.after[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._new(self.length[last] + 1, {}, 0)
        state = last
        while state >= 0 and word not in self.after[state]:
            self.after[state][word] = new
            state = self.link[state]
        if state >= 0:
            target = self.after[state][word]
            self.link[new] = target if self.length[target] == self.length[state] + 1 else self._split(state, word, target)
        return new

    def _window_state(self, state: int) -> int:
        """The state of the last ``window`` words of a longer match."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def matches(self, sequence: list[int]) -> Iterable[tuple[int, int, int]]:
        """(position, state, length) of the longest match that ends at each word."""
        state = length = 0
        for position, word in enumerate(sequence):
            while state and word not in self.after[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.after[state]:
                state = self.after[state][word]
                length += 1
            yield position, state, length

    def scan(self, hashes: np.ndarray) -> tuple[np.ndarray, set]:
        """Flags for the words inside item windows, and the names of those items.

        A word that no item has ends every match, so only runs of known words
        that are long enough for a window go through the automaton.
        """
        hit, names = np.zeros(len(hashes) + 1, dtype=np.int64), set()
        if not len(self.vocabulary) or len(hashes) < self.shortest:
            return hit[:-1] > 0, names
        codes = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        edges = np.flatnonzero(np.diff(np.concatenate([[False], self.vocabulary[codes] == hashes, [False]])))
        for first, end in edges.reshape(-1, 2)[edges[1::2] - edges[::2] >= self.shortest]:
            for position, state, length in self.matches(codes[first:end].tolist()):
                stop = first + position + 1
                if length >= self.window:
                    hit[stop - length] += 1
                    hit[stop] -= 1
                    names |= self.windows[self._window_state(state)]
                while self.short and state > 0:
                    for size, found in self.short.get(state, {}).items():
                        if size <= length:
                            hit[stop - size] += 1
                            hit[stop] -= 1
                            names |= found
                    state = self.link[state]
        return np.cumsum(hit[:-1]) > 0, names


def _distinct_items(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    items = items.select(F.col(id_col).cast("string").alias("name"), F.col(text_col).alias("text"))
    return items.where("text is not null").distinct().withColumn("words", F.regexp_count("text", F.lit(_WORD)))


def benchmark_automaton(items: DataFrame, id_col: str = "item_id", text_col: str = "text", window: int = 10,
                        max_words: int = MAX_ITEM_WORDS) -> ItemAutomaton:
    """Build the automaton of a benchmark table after checking its size.

    Only distinct texts are fetched.  A table of more than ``max_words`` words
    is refused; ``with_contamination`` scans for such a table in parts.
    """
    items = _distinct_items(items, id_col, text_col)
    words = items.agg(F.sum("words")).first()[0] or 0
    if words > max_words:
        raise ValueError(f"the benchmark has {words} words, more than max_words={max_words}; with_contamination scans for parts of it in turn")
    return ItemAutomaton([(r.name, r.text) for r in items.collect()], window)


def item_parts(items: Iterable[tuple[str | None, str, int]], window: int, max_words: int) -> Iterator[list[tuple[str | None, str]]]:
    """Deal items (name, text, words) to parts of at most ``max_words`` words.

    A longer item is cut into pieces that overlap by a word less than a window,
    so that each of its windows is in a piece.
    """
    size = max(max_words, window)
    part, total = [], 0
    for name, text, words in items:
        pieces = [(text, words)]
        if words > size:
            spans = [x.span() for x in re.finditer(_WORD, text)]
            cuts = [spans[k:k + size] for k in range(0, words - window + 1, size - window + 1)]
            pieces = [(text[x[0][0]:x[-1][1]], len(x)) for x in cuts]
        for piece, n in pieces:
            if part and total + n > size:
                yield part
                part, total = [], 0
            part.append((name, piece))
            total += n
    if part:
        yield part


def with_contamination(spark: SparkSession, docs: DataFrame, items: DataFrame, text_col: str = "text", window: int = 10,
                       max_words: int = MAX_ITEM_WORDS, clean: bool = False, max_run: int = 0, max_coverage: float = 0.5) -> DataFrame:
    """Each document as a struct ``row``, and its benchmark passages as in ``contamination`` as ``found``.

    A benchmark of more than ``max_words`` words is scanned for in parts, one
    after the other, so that neither the driver nor a worker holds more than
    one part.  What the parts find in a text is united before it is counted
    and cut.
    """
    texts = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    items = _distinct_items(items, "item_id", "text")
    if (items.agg(F.sum("words")).first()[0] or 0) <= max_words:
        automaton = ItemAutomaton([(r.name, r.text) for r in items.collect()], window)
        return texts.select("row", contamination(spark, F.col("text"), automaton, clean, max_run, max_coverage).alias("found"))
    found = []
    print_of = F.sha2(F.col("text").cast("binary"), 256)
    for part in item_parts(((r.name, r.text, r.words) for r in items.toLocalIterator()), window, max_words):
        shared = spark.sparkContext.broadcast(ItemAutomaton(part, window))
        hits = texts.where("text is not null").select(print_of.alias("print"), _hits(shared, F.col("text")).alias("hits"))
        found.append(stored(hits.where("size(hits.places) > 0").dropDuplicates(["print"])))
        shared.destroy()
    united = reduce(DataFrame.union, found).groupBy("print").agg(
        F.flatten(F.collect_list("hits.places")).alias("places"), F.array_distinct(F.flatten(F.collect_list("hits.items"))).alias("items"))
    joined = texts.join(united, print_of == F.col("print"), "left")

    @F.arrow_udf(_FOUND)
    def unite(texts: pa.Array, places: pa.Array, items: pa.Array) -> pa.Array:
        def scan(k: int, hashes: np.ndarray) -> tuple[np.ndarray, set]:
            edges = np.zeros(len(hashes) + 1, dtype=np.int64)
            own = np.array(places[k].as_py() or [], dtype=np.int64).reshape(-1, 2)
            np.add.at(edges, own[:, 0], 1)
            np.add.at(edges, own[:, 1], -1)
            return np.cumsum(edges[:-1]) > 0, set(items[k].as_py() or [])

        return _judged(texts, scan, clean, max_run, max_coverage)

    return joined.select("row", unite.asNondeterministic()("text", "places", "items").alias("found"))


def _runs(hit: np.ndarray) -> np.ndarray:
    """First word and end of each run of hit words."""
    return np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]))).reshape(-1, 2)


def _hits(shared: Broadcast, text: Column) -> Column:
    """Bounds of each text's runs of hit words, in one list, and the names of the items."""

    @F.arrow_udf("places array<int>, items array<string>")
    def scan(texts: pa.Array) -> pa.Array:
        rows = []
        for _, _, data, bounds in text_slices(texts):
            hashes, words = word_hashes(data, bounds, ALPHANUMERIC)
            for a, b in zip(words[:-1], words[1:], strict=True):
                hit, names = shared.value.scan(hashes[a:b])
                rows.append({"places": _runs(hit).reshape(-1), "items": [x for x in names if x is not None]})
        return pa.array(rows, pa.struct([("places", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))]))

    return scan(text)


def contamination(spark: SparkSession, text: Column, automaton: ItemAutomaton, clean: bool = False,
                  max_run: int = 0, max_coverage: float = 0.5) -> Column:
    """Benchmark passages in each text, as a struct.

    n_words; n_hit (words inside any occurrence of an item window); items
    (their names); longest (most hit words in a row); coverage (n_hit /
    n_words); cleaned (null unless ``clean``): the text without its hit runs of more than ``max_run``
    words, or null if the coverage is over ``max_coverage``.  Texts without
    hits come back as they are.  Null and empty texts have no words.  Windows
    of items without a name count as hits but give no name.
    """
    shared = spark.sparkContext.broadcast(automaton)

    @F.arrow_udf(_FOUND)
    def scan(texts: pa.Array) -> pa.Array:
        return _judged(texts, lambda _, hashes: shared.value.scan(hashes), clean, max_run, max_coverage)

    # A filter on what a deterministic function finds would be evaluated apart, and scan each text again.
    return scan.asNondeterministic()(text)


def _judged(texts: pa.Array, scan: Callable[[int, np.ndarray], tuple[np.ndarray, set]], clean: bool, max_run: int, max_coverage: float) -> pa.Array:
    """Count and cut what ``scan`` finds in each text, given its place and word hashes."""
    rows = []
    for first, last, data, bounds in text_slices(texts):
        hashes, words = word_hashes(data, bounds, ALPHANUMERIC)
        spans = None
        for k in range(last - first):
            hit, names = scan(first + k, hashes[words[k]:words[k + 1]])
            n, n_hit = len(hit), int(hit.sum())
            row = {"n_words": n, "n_hit": n_hit, "items": sorted(x for x in names if x is not None),
                   "longest": 0, "coverage": n_hit / max(n, 1), "cleaned": texts[first + k].as_py() if clean else None}
            if n_hit:
                if spans is None:
                    spans = word_spans(data, bounds, ALPHANUMERIC[LOWER[data]])
                runs = _runs(hit)
                row["longest"] = int((runs[:, 1] - runs[:, 0]).max())
                row["cleaned"] = None
                if clean and row["coverage"] <= max_coverage:
                    kept, at = [], bounds[k]
                    for a, b in runs[runs[:, 1] - runs[:, 0] > max_run] + words[k]:
                        kept.append(data[at:spans[0][a]].tobytes())
                        at = spans[1][b - 1]
                    row["cleaned"] = b"".join([*kept, data[at:bounds[k + 1]].tobytes()]).decode()
            rows.append(row)
    return pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                                     ("longest", pa.int64()), ("coverage", pa.float64()), ("cleaned", pa.string())]))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark windows of ten words in every row of the whole ``documents`` table."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = with_contamination(spark, docs, spark.read.parquet(f"{root}/benchmark.parquet"), window=10)
    return found.select(
        "row.doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("found.items"), ","), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"), "found.longest", "found.coverage")
