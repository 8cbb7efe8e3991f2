"""Find secrets in texts with one automaton for all rules."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.automaton import Automaton, compile_patterns
from tradelens.llm.tokens import text_slices

#: Texts are cut into pieces of about this many bytes, which run side by side.
PIECE_BYTES = 4096


@dataclass(frozen=True)
class Rule:
    """A kind of secret; shorter matches (of the given group) don't count."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


def _either_case(pattern: str) -> str:
    return re.sub(r"[a-z]", lambda m: f"[{m[0].upper()}{m[0]}]", pattern)


BASE_RULES = (
    Rule("assign", "(" + _either_case("password|passwd|secret|token|api_?key") + r""")["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", "AKIA[A-Z0-9]+", 20),
    Rule("hex", "[0-9a-f]+", 24),
)
#: Formats that are published by those who issue the keys.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN ([A-Z]+ )*PRIVATE KEY-----"),
    Rule("code_host", r"gh[oprsu]_[A-Za-z0-9]+", 40),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_.-]+", 40),
)


def _states(data: np.ndarray, bounds: np.ndarray, automaton: Automaton) -> np.ndarray:
    """The automaton's state after each byte; every text begins at state 0.

    Bytes that reset the automaton from everywhere cut long texts, so all
    pieces can advance together, one byte each at a time.
    """
    resets = np.append(np.flatnonzero(automaton.resets[data]) + 1, len(data))
    cuts = resets[np.searchsorted(resets, np.arange(PIECE_BYTES, len(data), PIECE_BYTES), side="left")] if len(data) else resets
    cuts = np.unique(np.concatenate([bounds, cuts]))
    lengths = np.diff(cuts)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = cuts[:-1][order], lengths[order]
    going = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), side="left")
    states, now = np.zeros(len(data), dtype=np.uint16), np.zeros(len(starts), dtype=np.uint16)
    table = automaton.after.reshape(-1)
    for step, n in enumerate(going):
        at = starts[:n] + step
        now = table[now[:n].astype(np.int64) * 256 + data[at]]
        states[at] = now
    return states


def find_secrets(text: Column, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> Column:
    """Secrets of each text: an array of structs of kind, start and stop in code points, by start and then rule.

    For each kind these are the leftmost non-overlapping longest matches,
    without those that are too short.  Null and empty texts have none.

    One pass of the automaton leaves the few stretches of text in which some
    rule matches; each rule's own expression then finds the exact ends there.
    No match can cross the limits of a stretch.
    """
    # The automaton knows lengths, so that short words of hex digits don't count.
    detect = [f"{r.pattern[:-1]}{{{r.least},}}" if r.group == 0 and re.fullmatch(r"\[[^]]*\]\+", r.pattern) else r.pattern for r in rules]
    automaton = compile_patterns(detect)
    exact = [re.compile(r.pattern.encode()) for r in rules]

    @F.arrow_udf("array<struct<kind string, start long, stop long>>")
    def scan(texts: pa.Array) -> pa.Array:
        out = []
        for _, _, data, bounds in text_slices(texts):
            states = _states(data, bounds, automaton)
            found = automaton.found[states]
            ends = np.flatnonzero(found)
            quiet = np.unique(np.concatenate([np.flatnonzero(states == 0) + 1, bounds]))
            next_quiet = np.searchsorted(quiet, ends, side="right")
            points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)]) if len(ends) else None
            secrets: list[list] = [[] for _ in range(len(bounds) - 1)]
            for stretch in np.unique(next_quiet):
                first, stop = int(quiet[stretch - 1]), int(quiet[stretch])
                owner = int(np.searchsorted(bounds, first, side="right")) - 1
                some = int(np.bitwise_or.reduce(found[first:stop]))
                for k, rule in enumerate(rules):
                    if some >> k & 1:
                        for match in exact[k].finditer(data[first:stop].tobytes()):
                            if len(match[rule.group]) >= rule.least:
                                start, end = (int(points[first + x] - points[bounds[owner]]) for x in match.span())
                                secrets[owner].append((start, k, {"kind": rule.kind, "start": start, "stop": end}))
            out += [[x[2] for x in sorted(own, key=lambda x: x[:2])] for own in secrets]
        return pa.array(out, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())])))

    return scan(text)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every row of the whole ``documents`` table."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = docs.select("doc_id", find_secrets(F.col("text")).alias("all"))
    kinds = [r.kind for r in BASE_RULES]
    base = F.filter("all", lambda x: x["kind"].isin(kinds))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["stop"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("all", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, kinds), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("all")).alias("spans"))
