"""SentencePiece encoding and decoding with a weighted finite-state transducer.

The model is compiled into three parts: a normaliser that rewrites white space, arcs that read a
piece and write its id, and arcs that write a character without a piece as bytes. Composed with
a text, they form a lattice from which the tropical-semiring shortest path (lowest sum of weights)
is taken.

In a unigram model an arc weighs the piece's negative score. In a byte-pair model weights lie on
pairs: two neighbours cost nothing when merging their joined text by the model's ranks gives back
exactly these two, and are impossible otherwise. The one path that is left is the sequence the
merges themselves produce.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from math import inf
from operator import add

import numpy as np
import pandas as pd
from ahocorasick import STORE_LENGTH, Automaton
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto

SPACE = "▁"
#: Stretches of text whose ids a worker remembers; after as many new ones, it forgets those not met since.
REMEMBERED = 250_000
#: Documents whose ids a worker holds at a time.
AT_ONCE = 250
UNIGRAM, NORMAL, BYTE = 1, 1, 6


def read_model(path: str | None = None) -> bytes:
    """The model file; by default ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def families(pairs: set[str]) -> list[str]:
    """Characters that pairs connect, directly or over others. No piece holds two of different families."""
    family: dict[str, set[str]] = {}
    for a, b in pairs:
        small, large = sorted((family.get(a, {a}), family.get(b, {b})), key=len)
        if small is not large:
            large |= small
            family.update(dict.fromkeys(small, large), **{a: large, b: large})
    return ["".join(sorted(f)) for f in {id(f): f for f in family.values()}.values()]


class PieceTransducer(dict):
    """Maps text to ids and back; as a dictionary, it remembers the ids of stretches of text."""

    def __init__(self, model: bytes):
        super().__init__()
        self.older: dict[str, bytes] = {}
        proto = ModelProto.FromString(model)
        rules = proto.normalizer_spec
        if rules.precompiled_charsmap or not rules.escape_whitespaces or {p.type for p in proto.pieces} & {4, 5}:
            raise ValueError("only models with white-space normalisation and plain pieces are supported")
        self.prefix, self.single = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        self.unigram = proto.trainer_spec.model_type == UNIGRAM
        self.score = {p.piece: p.score for p in proto.pieces if p.type == NORMAL}
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        self.coded = {p: i.to_bytes(4, "little") for p, i in self.ids.items()}
        self.reach = max(map(len, self.ids), default=1)
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == BYTE}
        self.unknown = next(i for i, p in enumerate(proto.pieces) if p.type == 2)
        self.begins = {p[:n] for p in self.ids for n in range(1, len(p) + 1)}
        self.tree = Automaton(STORE_LENGTH)
        for p in self.begins:
            self.tree.add_word(p)
        #: the longest piece that begins a stretch of text, itself excluded
        self.shorter = {b: next((b[:n] for n in range(len(b) - 1, 0, -1) if b[:n] in self.ids), None) for b in self.begins}
        self.inside = {p[n : n + 2] for p in self.ids for n in range(len(p) - 1)}
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.ids):
            self.cut = re.compile(r"(?s).+")
        else:  # no piece goes on after a word's end, nor from one family of characters to another
            runs = [f"[{re.escape(f)}]+" for f in families({p for p in self.inside if SPACE not in p})]
            self.cut = re.compile(f"{SPACE}*(?:{'|'.join([*runs, f'[^{SPACE}]'])})|{SPACE}+")
        self.worst = min(self.score.values(), default=0.0) - 10
        self.joints: dict[tuple[str | None, str], float] = {}
        self.written = [bytes([int(p.piece[3:5], 16)]) if p.type == BYTE else p.piece.replace(SPACE, " ").encode() if p.type == NORMAL else b"" for p in proto.pieces]

    def normalise(self, text: str) -> str:
        text = text.replace(" ", SPACE)
        if self.single:
            text = re.sub(f"{SPACE}+", SPACE, text).strip(SPACE)
        return SPACE + text if self.prefix and text else text

    def merge(self, text: str) -> list[str]:
        """Join neighbours by the model's ranks, best first, leftmost on a tie."""
        parts, rank = list(text), self.score.get
        ranks = [rank(a + b, -inf) for a, b in zip(parts, parts[1:])]
        while ranks and (best := max(ranks)) > -inf:
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank(parts[at - 1] + parts[at], -inf)
            if at < len(ranks):
                ranks[at] = rank(parts[at] + parts[at + 1], -inf)
        return parts

    def joint(self, last: str | None, piece: str) -> float:
        """Weight of a piece after another, or at the start."""
        if self.unigram:
            return 0.0
        weight = self.joints.get((last, piece))
        if weight is None:
            ends = [piece] if last is None else [last, piece]
            if len(self.joints) > REMEMBERED:
                self.joints.clear()
            weight = self.joints[last, piece] = 0.0 if self.merge("".join(ends)) == ends else inf
        return weight

    def shortest_path(self, text: str) -> list[str]:
        """The lattice path with the lowest weight; states are a place and the piece before it."""
        states: list[dict] = [{} for _ in range(len(text) + 1)]
        states[0][None] = (0.0, None)
        for i in range(len(text)):
            if not states[i]:
                continue
            for j in range(i + 1, len(text) + 1):
                piece = text[i:j]
                if piece in self.ids:
                    own = -self.score[piece] if self.unigram else 0.0
                elif j == i + 1:
                    own = -self.worst
                elif piece not in self.begins:
                    break
                else:
                    continue
                for last, (weight, _) in states[i].items():
                    total = weight + own + self.joint(last, piece)
                    if total < inf and (piece not in states[j] or total < states[j][piece][0]):
                        states[j][piece] = (total, last)
                if j == i + 1 and piece not in self.begins:
                    break
        place, path = len(text), []
        piece = min(states[place], key=lambda p: states[place][p][0])
        while piece is not None:
            path.append(piece)
            piece, place = states[place][piece][1], place - len(piece)
        return path[::-1]

    def longest(self, text: str, start: int) -> str:
        """The longest piece that begins at ``start``; a character without a piece is its own."""
        begin = text[start : start + (self.tree.longest_prefix(text[start : start + self.reach]) or 1)]
        return begin if begin in self.ids else self.shorter.get(begin) or text[start]

    def free_path(self, text: str) -> list[str]:
        """The shortest path of a byte-pair model. Its arcs cost nothing or are impossible, so this
        is the first path that reaches the end, longer pieces tried first; places from which none
        does are not tried again."""
        path: list[str] = []
        place, end, dead, joints = 0, len(text), set(), self.joints
        last, piece = None, self.longest(text, 0)
        while True:
            while piece is not None:
                weight = joints.get((last, piece))
                if (self.joint(last, piece) if weight is None else weight) == 0.0 and (place + len(piece), piece) not in dead:
                    break
                piece = self.next_shorter(piece)
            if piece is None:  # nothing fits here: take back the piece before
                piece = path.pop()
                dead.add((place, piece))
                place -= len(piece)
                last, piece = path[-1] if path else None, self.next_shorter(piece)
                continue
            path.append(piece)
            place += len(piece)
            if place == end:
                return path
            last, piece = piece, self.longest(text, place)

    def next_shorter(self, piece: str) -> str | None:
        """The next arc from the same place; the last is a single character, with or without a piece."""
        return self.shorter.get(piece) or (piece[0] if len(piece) > 1 else None)

    def spell(self, char: str) -> bytes:
        """Ids of the bytes of a character without a piece."""
        ids = [self.bytes.get(b, self.unknown) for b in char.encode("utf-8", "surrogatepass")] if self.bytes else [self.unknown]
        return np.array(ids, "<i4").tobytes()

    def __missing__(self, stretch: str) -> bytes:
        coded = self.older.get(stretch)
        if coded is not None:
            pass
        elif not self.inside.issuperset(map(add, stretch, stretch[1:])):
            cuts = [n for n in range(1, len(stretch)) if stretch[n - 1 : n + 1] not in self.inside]  # no piece spans these places
            coded = b"".join([self[stretch[a:b]] for a, b in zip([0, *cuts], [*cuts, len(stretch)])])
        else:
            path = self.shortest_path(stretch) if self.unigram else self.free_path(stretch)
            coded = b"".join([self.coded.get(piece) or self.spell(piece) for piece in path])
        self[stretch] = coded
        return coded

    def encode(self, text: str) -> np.ndarray:
        if len(self) > REMEMBERED:
            self.older = dict(self)
            self.clear()
        text = self.normalise(text)
        stretches = self.cut.findall(text)
        return np.frombuffer(b"".join(map(self.__getitem__, stretches)), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.written.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


_transducers: dict[bytes, PieceTransducer] = {}


def transducer(model: bytes) -> PieceTransducer:
    """The worker's transducer for a model, with what it remembers from earlier tasks."""
    if model not in _transducers:
        _transducers[model] = PieceTransducer(model)
    return _transducers[model]


def encode_documents(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id``, ``ids``, their number ``n_ids``, and ``restored``: whether decoding them gives
    the text back. ``model`` is the path of a model file, read on the driver.

    Only the mark that stands for a space inside pieces does not survive: it comes back as a
    space. A null or empty text has no ids. Repeated rows are encoded alike, an empty table
    gives an empty result, and columns other than ``doc_id`` and ``text`` are ignored.
    """
    source = read_model(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = transducer(source)
        for batch in (whole[n : n + AT_ONCE] for whole in batches for n in range(0, len(whole), AT_ONCE)):
            ids = [pieces.encode(text or "") for text in batch["text"]]
            restored = [pieces.decode(own) == (text or "") for own, text in zip(ids, batch["text"])]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_ids": [len(i) for i in ids], "ids": ids, "restored": restored})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(run, "doc_id long, n_ids long, ids array<int>, restored boolean")


def decode_documents(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id`` and the ``text`` that ``ids`` spell; bytes that are no UTF-8 become U+FFFD.
    Null ids give an empty text."""
    source = read_model(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = transducer(source)
        for batch in batches:
            texts = [pieces.decode(np.asarray(ids)) if ids is not None and len(ids) else "" for ids in batch["ids"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text": texts})

    return encoded.select("doc_id", "ids").mapInPandas(run, "doc_id long, text string")
