"""Spelling variants: frequent words and the rarer words one edit away from them.

All words form a trie whose edges are a table.  A state says how far a word has
been read, which node that reached and whether an edit was used.  Level by
level, all states of all words follow the edges of their nodes by one join.  A
state that has read its whole word with one edit, at a node where a word ends,
has found a neighbour.  Chains of nodes with a single way on are one edge, so
the number of levels is that of the branchings and not the length of the words.

Near the root almost any character has an edge, so edits there would lead to a
great many states.  One edit leaves half of the word as it is, and changes its
length by one at most.  So there is a trie for every length and every first
half: words enter it with that half read, and meet only words of their own
length or one less that begin alike.  Reversed words find the edits in first
halves.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.llm.storage import release, stored

#: Words that pass through a node before its states are dealt over several groups.
_SHARE_WORDS = 10_000


def letter_runs(text: Column, min_length: int = 1) -> Column:
    """The runs of Latin letters in a text with at least ``min_length`` of them, A-Z in lower case; none for null."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lower, F.lit(f"[a-zÀ-ÿ]{{{min_length},}}"), F.lit(0))


def frequent_words(occurrences: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """The distinct words (word, n) among ``occurrences`` (word) that are long and frequent enough."""
    counts = occurrences.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= min_count)


def _shares(words: Column) -> Column:
    """Over how many groups the states of a node with so many words are dealt."""
    return (F.floor(words / _SHARE_WORDS) + 1).cast("int")


def _dealt(rows: DataFrame, shares: Column) -> DataFrame:
    """Each row once for every group."""
    return rows.withColumn("share", F.explode(F.sequence(F.lit(0), shares - 1)))


def _share(shares: Column) -> Column:
    """The group of a word's state."""
    return F.pmod(F.hash("word"), shares)


def _node(depth: Column) -> Column:
    """The node of a word's first ``depth`` characters in a trie."""
    return F.xxhash64("backward", "size", F.substring("word", F.lit(1), depth))


def _way_on(word: Column, depth: Column, full: Column) -> Column:
    """The bit for the character after the first ``depth`` ones, apart for near words as long as the searching one (``full``)."""
    return F.ascii(F.substring(word, depth + 1, F.lit(1))) % 32 + F.when(full, 32).otherwise(0)


def trie_entries(words: DataFrame) -> DataFrame:
    """Each of the different ``words`` (word) once for every trie that holds it and others.

    Columns: word (reversed if ``backward``), backward, size (the length of the
    words that search this trie), start (characters read at its root), root,
    and shares, the root's number of groups.
    """
    both = words.select("word", F.lit(False).alias("backward")).union(words.select(F.reverse("word"), F.lit(True)))
    length = F.length("word")
    entries = both.withColumn("size", F.explode(F.array(length, length + 1)))
    half = F.floor(F.col("size") / 2).cast("int")
    start = F.when(F.col("backward"), F.col("size") - half).otherwise(half)
    # A word that lacks the last character must still have an edge to go.
    entries = entries.withColumn("start", F.greatest(F.least(start, F.col("size") - 2), F.lit(0))).withColumn("root", _node(F.col("start")))
    roots = entries.groupBy("root").agg(F.count("*").alias("n"), F.max(length == F.col("size")).alias("searched")).where("n > 1 and searched")
    return entries.join(roots.select("root", _shares(F.col("n")).alias("shares")), "root")


def trie_edges(entries: DataFrame) -> DataFrame:
    """Edges (level, node, share, label, child, shares, ends, shared, ways) of the tries with these ``entries``.

    ``level`` counts the edges above and ``shares`` is the child's number of
    groups.  A word ends at the child if ``ends``, and several pass it if
    ``shared``.  ``ways`` has a bit for every way on from there.
    """
    path = entries.withColumn("depth", F.explode(F.sequence("start", F.length("word")))).withColumn("node", _node(F.col("depth")))
    following = F.substring("word", F.col("depth") + 1, F.lit(1))
    way = F.call_function("shiftleft", F.lit(1).cast("long"), _way_on(F.col("word"), F.col("depth"), F.length("word") == F.col("size")))
    ways = path.groupBy("node").agg(F.min(F.ascii(following)).alias("least"), F.max(F.ascii(following)).alias("most"),
                                    F.max(F.col("depth") == F.col("start")).alias("top"), F.count("*").alias("n"), F.bit_or(way).alias("ways"))
    kept = ways.where("least <> most or least = 0 or top").select("node", _shares(F.col("n")).alias("dealt"), (F.col("n") > 1).alias("shared"), "ways")
    path = path.select("word", "backward", "size", "depth", "node").join(kept, "node")
    above = Window.partitionBy("word", "backward", "size").orderBy("depth")
    path = path.withColumns({"parent": F.lag("node").over(above), "from": F.lag("depth").over(above), "groups": F.lag("dealt").over(above),
                             "level": F.row_number().over(above) - 2}).where("level >= 0")
    label = F.substring("word", F.col("from") + 1, F.col("depth") - F.col("from"))
    # All that describes an edge follows from its child; as keys, texts need no sorting.
    edges = path.groupBy(F.col("parent").alias("node"), F.col("node").alias("child"), "level", label.alias("label"), F.col("dealt").alias("shares"),
                         "groups", "shared", "ways").agg(F.max(F.col("depth") == F.length("word")).alias("ends"))
    return _dealt(edges, F.col("groups")).select("level", "node", "share", "label", "child", "shares", "ends", "shared", "ways")


def _shortened_or_replaced(words: DataFrame) -> DataFrame:
    """Pairs (word, near) in which ``near`` lacks a character of ``word`` or has another in its place."""
    entries = stored(trie_entries(words))
    edges = stored(trie_edges(entries))
    states = entries.where(F.length("word") == F.col("size")).select(
        "word", "backward", F.col("start").alias("at"), F.col("root").alias("node"), "shares", F.lit(None).cast("string").alias("near"))
    levels, found = [], []
    length = F.length("label")
    # Either the whole label follows, or the edit falls within it, and as many characters of the word are read as it has, or one more.
    follows = F.substring("word", F.col("at") + 1, length) == F.col("label")
    reads = F.array(F.struct(length.alias("read"), F.lit(False).alias("edit")), F.struct(length.alias("read"), F.lit(True).alias("edit")),
                    F.struct((length + 1).alias("read"), F.lit(True).alias("edit")))
    part = F.substring("word", F.col("at") + 1, F.col("way.read"))
    fits = (F.length(part) == F.col("way.read")) & F.when(F.col("way.edit"), F.col("near").isNull() & (F.levenshtein(part, "label", 1) == 1)).otherwise(follows)
    # What follows an edit is as in the word, so the near word is known at once; its next character must be one of the child's ways on.
    near = F.when(F.col("way.edit"), F.concat(F.substring("word", F.lit(1), F.col("at")), "label", F.substring("word", F.col("at") + F.col("way.read") + 1, F.length("word")))).otherwise(F.col("near"))
    goes_on = F.call_function("shiftrightunsigned", F.col("ways"), _way_on(F.col("word"), F.col("at"), F.length("near") == F.length("word"))).bitwiseAND(1) == 1
    while True:
        dealt = states.withColumn("share", _share(F.col("shares"))).select("word", "backward", "at", "node", "share", "near")
        moved = dealt.join(edges.where(F.col("level") == len(levels)), ["node", "share"]).where(follows | F.col("near").isNull())
        moved = moved.withColumn("way", F.explode(reads)).where(fits)
        moved = moved.select("word", "backward", (F.col("at") + F.col("way.read")).alias("at"), F.col("child").alias("node"), "shares", near.alias("near"), "ends", "shared", "ways")
        states = stored(moved.where(F.when(F.col("near").isNull(), F.col("shared")).otherwise(goes_on)).drop("shared", "ways"))
        levels.append(states)
        if states.isEmpty():
            break
        found.append(states.where((F.col("at") == F.length("word")) & F.col("ends") & F.col("near").isNotNull()).select("word", "near", "backward"))
    pairs = words.select("word", F.col("word").alias("near"), F.lit(False).alias("backward")).where("false")
    for level in found:
        pairs = pairs.union(level)
    forward = [F.when(F.col("backward"), F.reverse(name)).otherwise(F.col(name)).alias(name) for name in ("word", "near")]
    # Nodes are known by a hash of their prefix, so the pair itself has the last word.
    pairs = stored(pairs.select(*forward).distinct().where(F.levenshtein("word", "near", 1) == 1))
    release(entries, edges, *levels)
    return pairs


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs (word, near) of different ``words`` (word) that one inserted, deleted or replaced character turns into each other."""
    pairs = _shortened_or_replaced(words)
    return pairs.union(pairs.select("near", "word")).distinct()


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """For each of the distinct ``words`` (word, n), the spelling that it is a variant of.

    ``form`` is the most frequent word one edit away (of equally frequent ones
    the first in code-point order), if it is at least ``ratio`` times as
    frequent, else null.  ``root`` is where following forms ends, the word
    itself if it has none.  ``n_near`` counts the words one edit away, and
    ``form_n`` is the form's frequency.  Null words take no part.
    """
    words = stored(words.where("word is not null").select("word", "n"))
    near = near_words(words.select("word")).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near", "near_n")).alias("best"))
    joined = words.join(best, "word", "left")
    follows = F.col("best.near_n") >= ratio * F.col("n")
    forms = stored(joined.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(follows, F.col("best.near")).alias("form"),
                                 F.when(follows, F.col("best.near_n")).alias("form_n")))
    # Each step multiplies the frequency by the ratio, so chains are short; every round doubles how far a step goes.
    steps = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        steps = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            break
    return forms.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
