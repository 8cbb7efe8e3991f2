"""Encoding texts with a SentencePiece BPE model, and decoding them again.

A text's characters are cut where no piece of the vocabulary can reach across.
The distinct runs between the cuts lie in one flat array of symbols, and all
are merged at once, round by round: in every run the pair with the best rank
becomes one symbol, until no pair of any run is a piece.  Token ids are packed
as little-endian unsigned 32-bit integers, the usual layout of training shards.
"""

from __future__ import annotations

import codecs
import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.tokens import mix, text_slices

#: Stands for a space inside pieces.
SPACE = "▁"
#: Characters whose runs are merged at once; the arrays made from them take about a hundred times as much.
BLOCK = 1 << 19
#: Bytes of text whose equal words are encoded once.
SLICE_BYTES = 1 << 20
_NONE = np.iinfo(np.int64).max
_TABLE_BITS = 20

codecs.register_error("one mark per byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceModel:
    """Vocabulary and merge table of a BPE model with byte fallback.

    Raises ValueError for other kinds of model, and for those that rewrite
    texts before encoding or have user-defined or unused pieces.
    """

    def __init__(self, model: bytes) -> None:
        from sentencepiece import sentencepiece_model_pb2 as proto

        m = proto.ModelProto.FromString(model)
        kinds = proto.ModelProto.SentencePiece
        rules, trainer = m.normalizer_spec, m.trainer_spec
        if (trainer.model_type != proto.TrainerSpec.BPE or not trainer.byte_fallback or trainer.treat_whitespace_as_suffix or rules.precompiled_charsmap
                or rules.remove_extra_whitespaces or not rules.escape_whitespaces or any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in m.pieces)):
            raise ValueError("only plain BPE models with byte fallback that keep texts as they are can be used")
        self.begin, self.end, self.prefix = trainer.bos_id, trainer.eos_id, rules.add_dummy_prefix
        ids = {p.piece: k for k, p in enumerate(m.pieces) if p.type == kinds.NORMAL}
        self.longest = max(map(len, ids))
        self.size = len(m.pieces)

        # Characters without a piece get numbers beyond the vocabulary and end up as their UTF-8 bytes.
        self.character = np.arange(0x110000, dtype=np.int64) + self.size
        for piece, k in ids.items():
            if len(piece) == 1:
                self.character[ord(piece)] = k
        self.byte = np.array([k for k, p in enumerate(m.pieces) if p.type == kinds.BYTE], dtype=np.int64)

        # Equal scores have equal ranks: then the pair further left goes first.
        scores = np.array([p.score for p in m.pieces])
        ranks = np.unique(-scores, return_inverse=True)[1]
        pairs = {(ids[p[:k]], ids[p[k:]]): i for p, i in ids.items() for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids}
        keys = np.array([a * self.size + b for a, b in pairs] or [0], dtype=np.int64)
        merged = np.array(list(pairs.values()) or [0], dtype=np.int64)
        order = np.argsort(keys)
        self.pair_keys, self.pair_merged = keys[order], merged[order]
        self.pair_ranks = ranks[self.pair_merged]
        self.pair_hashed = np.zeros(1 << _TABLE_BITS, dtype=bool)
        self.pair_hashed[_slot(self.pair_keys)] = True

        # Neighbouring characters of some piece, by hash: one too many only makes a run longer.
        self.joined = np.zeros(1 << _TABLE_BITS, dtype=bool)
        near = {(ord(a), ord(b)) for p in ids for a, b in zip(p, p[1:])}
        self.joined[_slot(np.array([a << 21 | b for a, b in near] or [0], dtype=np.int64))] = True

        texts = [b"" if p.type == kinds.CONTROL else " ⁇ ".encode() if p.type == kinds.UNKNOWN else bytes([int(p.piece[3:5], 16)])
                 if p.type == kinds.BYTE else p.piece.replace(SPACE, " ").encode() for p in m.pieces]
        self.silent = np.array([p.type == kinds.CONTROL for p in m.pieces])
        self.spaced = np.array([p.type == kinds.NORMAL and p.piece.startswith(SPACE) for p in m.pieces])
        self.lengths = np.array([len(x) for x in texts], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(texts), dtype=np.uint8)

    def pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank (or ``_NONE``) and merged piece of pairs of symbols."""
        rank, merged = np.full(len(left), _NONE), np.zeros(len(left), dtype=np.int64)
        keys = left * self.size + right
        some = np.flatnonzero((left < self.size) & (right < self.size) & self.pair_hashed[_slot(keys)])
        at = np.minimum(np.searchsorted(self.pair_keys, keys[some]), len(self.pair_keys) - 1)
        found = self.pair_keys[at] == keys[some]
        rank[some[found]], merged[some[found]] = self.pair_ranks[at[found]], self.pair_merged[at[found]]
        return rank, merged


def _slot(keys: np.ndarray) -> np.ndarray:
    return (mix(keys.astype(np.uint64)) >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)


@lru_cache(maxsize=4)
def _model(content: bytes) -> PieceModel:
    return PieceModel(content)


def merge_runs(model: PieceModel, symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge every run of symbols until no pair is left: all symbols, and the number of them in each run.

    A pair is merged when no better one lies within a piece's length of it, in
    the same run: no merge further away can then reach it first.  So a short
    run has one merge a round, as one by one, and a long run has many.
    """
    run = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(symbols))))
    done, done_runs = [], []
    rank, merged = model.pairs(symbols, np.append(symbols[1:], 0))
    rank[np.append(run[1:] != run[:-1], True)] = _NONE
    while len(symbols):
        starts = np.flatnonzero(np.concatenate([[True], run[1:] != run[:-1]]))
        lengths = np.diff(np.append(starts, len(symbols)))
        place = np.where(rank == _NONE, _NONE, (rank << 40) + np.arange(len(symbols)))
        best = np.repeat(np.minimum.reduceat(place, starts), lengths)
        open_runs = best != _NONE
        long = np.repeat(lengths > 2 * model.longest, lengths) & open_runs
        if long.any():
            near = np.pad(place[long], model.longest, constant_values=_NONE)
            best[long] = np.lib.stride_tricks.sliding_window_view(near, 2 * model.longest + 1).min(axis=1)
        if not open_runs.all():
            done.append(symbols[~open_runs])
            done_runs.append(run[~open_runs])
        at = np.flatnonzero((place == best) & (place != _NONE))
        symbols[at] = merged[at]
        keep = open_runs
        keep[at + 1] = False
        changed = np.zeros(len(symbols), dtype=bool)
        changed[at] = True
        symbols, run, rank, merged, changed = symbols[keep], run[keep], rank[keep], merged[keep], changed[keep]
        # Only pairs with a new symbol have to be looked up again.
        again = np.flatnonzero(changed | np.append(changed[1:], False))
        after = np.minimum(again + 1, len(symbols) - 1)
        rank[again], merged[again] = model.pairs(symbols[again], symbols[after])
        rank[again[(after == again) | (run[after] != run[again])]] = _NONE
    if not done:
        return symbols, np.zeros(0, dtype=np.int64)
    symbols, run = np.concatenate(done), np.concatenate(done_runs)
    order = np.argsort(run, kind="stable")
    return symbols[order], np.bincount(run)


def _ids(model: PieceModel, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids, and how many each symbol has: characters without a piece have one for each of their bytes."""
    counts = np.ones(len(symbols), dtype=np.int64)
    other = np.flatnonzero(symbols >= model.size)
    if not len(other):
        return symbols.astype("<u4"), counts
    data = [chr(x).encode() for x in symbols[other] - model.size]
    counts[other] = [len(x) for x in data]
    ids = np.repeat(symbols, counts)
    ids[ids >= model.size] = model.byte[np.frombuffer(b"".join(data), dtype=np.uint8)]
    return ids.astype("<u4"), counts


def encode_texts(model: PieceModel, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of texts given as UTF-8 bytes with bounds, and each text's bounds in them."""
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
    starts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[bounds]
    points = np.where(points == 0x20, np.uint32(ord(SPACE)), points)
    if model.prefix:
        some = np.flatnonzero(np.diff(starts))
        points = np.insert(points, starts[some], ord(SPACE))
        starts = starts + np.concatenate([[0], np.cumsum(np.diff(starts) > 0)])
    cut = np.ones(len(points), dtype=bool)
    for a in range(1, len(points), BLOCK):
        b = min(a + BLOCK, len(points))
        cut[a:b] = ~model.joined[_slot(points[a - 1:b - 1].astype(np.int64) << 21 | points[a:b])]
    cut[starts[:-1][np.diff(starts) > 0]] = True
    runs = np.append(np.flatnonzero(cut), len(points))
    ids, counts, first = [np.zeros(0, dtype="<u4")], [np.zeros(0, dtype=np.int64)], 0
    while first < len(runs) - 1:
        last = max(first + 1, int(np.searchsorted(runs, runs[first] + BLOCK, side="right")) - 1)
        block = _encode_runs(model, points[runs[first]:runs[last]], runs[first:last + 1] - runs[first])
        ids.append(block[0])
        counts.append(block[1])
        first = last
    ends = np.concatenate([[0], np.cumsum(np.concatenate(counts))])
    return np.concatenate(ids), ends[np.searchsorted(runs, starts)]


def _encode_runs(model: PieceModel, points: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of runs of characters, and how many each run has; equal runs are merged once."""
    starts, lengths = runs[:-1], np.diff(runs)
    inside = np.arange(len(points)) - np.repeat(starts, lengths)
    hashed = np.add.reduceat(mix((points.astype(np.uint64) << np.uint64(32)) + inside.astype(np.uint64)), starts)
    _, one, which = np.unique(hashed, return_index=True, return_inverse=True)
    twin = np.repeat(starts[one][which], lengths) + inside
    if (lengths != lengths[one][which]).any() or (points != points[twin]).any():
        one = which = np.arange(len(starts))  # two different runs have one hash
    own = lengths[one]
    at = np.cumsum(own) - own
    taken = np.repeat(starts[one] - at, own) + np.arange(own.sum())
    symbols, n = merge_runs(model, model.character[points[taken]], at)
    ids, counts = _ids(model, symbols)
    n = np.add.reduceat(counts, np.cumsum(n) - n)
    at = np.cumsum(n) - n
    counts = n[which]
    ends = np.cumsum(counts)
    return ids[np.repeat(at[which] - (ends - counts), counts) + np.arange(counts.sum())], counts


def encode(text: Column, model: str | Path, begin: bool = True, end: bool = True) -> Column:
    """Each text's token ids, packed in a binary value, with the model's begin and end ids if wanted.

    ``model`` is the path of the model file, which only the driver reads.  Null
    and empty texts have nothing but the begin and end ids.
    """
    content = Path(model).read_bytes()

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        vocabulary, out = _model(content), []
        before = np.array([vocabulary.begin] * begin, dtype="<u4").tobytes()
        after = np.array([vocabulary.end] * end, dtype="<u4").tobytes()
        for _, _, data, bounds in text_slices(texts, SLICE_BYTES):
            ids, ends = encode_texts(vocabulary, data, bounds)
            out += [before + ids[a:b].tobytes() + after for a, b in zip(ends[:-1], ends[1:], strict=True)]
        return pa.array(out, pa.binary())

    return encoded(text)


def decode_ids(model: PieceModel, ids: np.ndarray) -> str:
    """The text of token ids; bytes that aren't UTF-8 come out as U+FFFD each."""
    lengths, starts = model.lengths[ids], model.starts[ids]
    loud = np.flatnonzero(~model.silent[ids])
    if model.prefix and len(loud) and model.spaced[ids[loud[0]]]:
        starts[loud[0]] += 1
        lengths[loud[0]] -= 1
    ends = np.cumsum(lengths)
    places = np.repeat(starts - (ends - lengths), lengths) + np.arange(lengths.sum())
    data = model.bytes[places].tobytes()
    # Bytes on either side of a control token never make one character.
    cuts = [0, *ends[model.silent[ids]].tolist(), len(data)]
    return "".join(data[a:b].decode("utf-8", "one mark per byte") for a, b in zip(cuts[:-1], cuts[1:], strict=True))


def decode(ids: Column, model: str | Path, keep_ids: bool = False) -> Column:
    """The texts of packed token ids; null for null.  An id outside the vocabulary is an error.

    With ``keep_ids``, a struct of ``ids`` and ``text``: where the ids come from
    ``encode`` and both are needed, texts are then encoded only once.
    """
    content = Path(model).read_bytes()

    @F.arrow_udf("struct<ids: binary, text: string>" if keep_ids else "string")
    def decoded(rows: pa.Array) -> pa.Array:
        vocabulary = _model(content)
        texts = (decode_ids(vocabulary, np.frombuffer(x.as_buffer(), dtype="<u4")) if x.is_valid else None for x in rows)
        texts = pa.array(texts, pa.string())
        return pa.StructArray.from_arrays([rows, texts], ["ids", "text"]) if keep_ids else texts

    return decoded(ids)


def document_tokens(spark: SparkSession, root: str, model: str | Path | None = None) -> DataFrame:
    """Every row of the whole ``documents`` table, encoded and decoded: number of tokens and digests of ids and text.

    The model file is ``piece_bpe_32k.model`` in the folder that the environment variable TOKENIZER_DIR names, unless given.
    """
    model = model or Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    both = decode(encode(F.col("text"), model), model, keep_ids=True).alias("both")
    tokens = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", both).select("doc_id", "both.*")
    return tokens.select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
