"""Byte-level BPE: texts to token ids and back, by replaying the merges.

A text is split by a pattern, and each part is encoded by itself. A task gathers
the parts that it hasn't met yet and strings their tokens, at first single bytes,
together. An index holds for every position the rank of the merge that its token
and the next one allow. The merges are then replayed over all parts at once: a
wave takes the lowest rank of every part, joins the pairs that have it, and looks
up new ranks only for the neighbours it touched. Parts never touch each other, so
each sees its merges in the order of their ranks.

Texts repeat most of their words, so words that were met before come from a table
of bounded size. Token ids are packed as little-endian unsigned 32-bit integers.
Nothing is shuffled, and the ranks (some hundred kilobytes) travel with the tasks.

Defined cases: a null or empty text has no tokens and decodes to no bytes; very
long texts are encoded whole; repeated rows give repeated results.
"""

from __future__ import annotations

import base64
import functools
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from fieldpulse.llm import text as T

#: White space is spelled out, as ``\s`` would take in some control characters too.
_S = r"\t-\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
PATTERN = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_S}\p{{L}}\p{{N}}]+|[{_S}]+(?![^{_S}])|[{_S}]+"
KNOWN_WORDS = 300_000  # words whose tokens a task remembers
LONG_PART = 256  # bytes; longer parts are replayed one by one
PIECE_BYTES = 4 << 20
_NONE = np.int64(1 << 40)


_SPACE = regex.compile(f"[{_S}]").match


def read_ranks(path: str) -> bytes:
    """The content of a rank file: a line of base64 bytes and rank for each token."""
    with open(path, "rb") as file:
        return file.read()


class Codec:
    """Encodes and decodes with one set of ranks."""

    def __init__(self, ranks: bytes) -> None:
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        known = self.ranks.get
        halves = ((known(t[:k]), known(t[k:]), rank) for t, rank in self.ranks.items() for k in range(1, len(t)))
        self.merges = {a << 32 | b: rank for a, b, rank in halves if a is not None and b is not None}
        self.pair_keys = np.array(sorted(self.merges), np.int64)
        self.pair_ranks = np.array([self.merges[k] for k in self.pair_keys.tolist()], np.int64)
        self.split = regex.compile(PATTERN).findall
        self.known: dict[str, bytes] = {}  # tokens of a blank and a word

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank, and so the token, of the merge of each pair."""
        keys = left << np.int64(32) | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], _NONE)

    def replay(self, parts: list[bytes]) -> list[bytes]:
        """Packed token ids of every part."""
        token = self.single[np.frombuffer(b"".join(parts), np.uint8)]
        part = np.repeat(np.arange(len(parts)), [len(x) for x in parts])
        rank = np.full(len(token), _NONE)
        touched = np.arange(len(token))
        ended = []
        while len(token):
            touched = touched[touched < len(token) - 1]
            inner = part[touched] == part[touched + 1]
            rank[touched] = _NONE
            touched = touched[inner]
            rank[touched] = self._ranks_of(token[touched], token[touched + 1])
            rank[-1] = _NONE
            first = np.flatnonzero(np.diff(part, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(first, append=len(part)))
            left = lowest < _NONE
            ended.append((part[~left], token[~left]))
            at = np.flatnonzero(left & (rank == lowest))
            # of pairs that overlap, as in "aaa", every other one is joined from the left
            fresh = np.diff(at, prepend=-2) > 1
            at = at[(at - at[fresh][np.cumsum(fresh) - 1]) % 2 == 0]
            token[at] = rank[at]
            joined = np.zeros(len(token), bool)
            joined[at] = True
            left[at + 1] = False
            token, part, rank = token[left], part[left], rank[left]
            at = np.flatnonzero(joined[left])
            touched = np.concatenate([at, at[at > 0] - 1])
        part, token = (np.concatenate(x) for x in zip(*ended, strict=True)) if ended else (np.zeros(0, int),) * 2
        packed = token[np.argsort(part, kind="stable")].astype("<u4").tobytes()
        ends = 4 * np.cumsum(np.bincount(part, minlength=len(parts)))
        return [packed[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist(), strict=False)]

    def replay_long(self, part: bytes) -> bytes:
        """The same for one long part, with a list of positions for each rank."""
        token = self.single[np.frombuffer(part, np.uint8)].tolist()
        token.append(-1)  # also stands before the first
        after, before = list(range(1, len(token) + 1)), list(range(-1, len(token) - 1))
        places: dict[int, list[int]] = {}
        for k in range(len(token) - 2):
            if (rank := self.merges.get(token[k] << 32 | token[k + 1])) is not None:
                places.setdefault(rank, []).append(k)
        waiting = list(places)
        heapq.heapify(waiting)
        while waiting:
            rank = heapq.heappop(waiting)
            for k in sorted(places.pop(rank)):
                right = after[k]
                if token[k] < 0 or token[right] < 0 or self.merges.get(token[k] << 32 | token[right]) != rank:
                    continue  # a merge before this one used up either side
                token[k], token[right] = rank, -1
                far = after[k] = after[right]
                before[far] = k
                for a, b in ((before[k], k), (k, far)):
                    if token[a] >= 0 and token[b] >= 0 and (new := self.merges.get(token[a] << 32 | token[b])) is not None:
                        if new not in places:
                            places[new] = []
                            heapq.heappush(waiting, new)
                        places[new].append(a)
        return np.array([x for x in token if x >= 0], "<u4").tobytes()

    def encode_parts(self, split: list[list[str]]) -> list[bytes]:
        """Packed token ids of texts that are split into parts."""
        found = {}
        for part in {part for parts in split for part in parts}:
            raw = part.encode()
            found[part] = self.ranks.get(raw, raw)
        short = [part for part, raw in found.items() if isinstance(raw, bytes) and len(raw) <= LONG_PART]
        packed = dict(zip(short, self.replay([found[x] for x in short]), strict=True))
        for part, raw in found.items():
            if part not in packed:
                packed[part] = self.replay_long(raw) if isinstance(raw, bytes) else raw.to_bytes(4, "little")
        return [b"".join(map(packed.__getitem__, parts)) for parts in split]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Packed token ids of each text.

        A part never reaches over a blank that a word follows, so such words can be
        encoded by themselves. A text with other white space after a blank, or a blank
        at its end, is split as a whole.
        """
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        known = self.known
        words = [x.split(" ") if x else [""] for x in texts]
        new = [w for w in {w for row in words for w in row[1:] if w not in known} if w and not _SPACE(w)]
        known.update(zip(new, self.encode_parts([self.split(" " + w) for w in new]), strict=True))
        first = self.encode_parts([self.split(row[0]) for row in words])
        found: list[bytes] = []
        for row, start in zip(words, first, strict=True):
            try:
                found.append(start + b"".join(map(known.__getitem__, row[1:])))
            except KeyError:
                found += self.encode_parts([self.split(" ".join(row))])
        return found

    def decode(self, packed: list[bytes | None]) -> list[bytes]:
        """The bytes that packed token ids stand for."""
        return [b"".join(map(self.tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist())) for ids in packed]


@functools.lru_cache(maxsize=1)
def codec(ranks: bytes) -> Codec:
    """One codec for each process, whose table of parts outlives a task."""
    return Codec(ranks)


def encode(docs: DataFrame, ranks: bytes, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``token_ids``, the packed ids of the whole text."""
    return T.add_columns(docs, lambda piece: {"token_ids": codec(ranks).encode(piece.column("text").to_pylist())}, "token_ids binary", keep, PIECE_BYTES)


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``encoded`` (with ``token_ids``) and ``decoded``, the bytes of the text."""
    names = [c for c in encoded.columns if c != "decoded"]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.select(*names).schema), "decoded binary"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(codec(ranks).decode(part.column("token_ids").to_pylist()), pa.binary())], [*names, "decoded"])

    return encoded.select(*names).mapInArrow(run, schema)
