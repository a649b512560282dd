"""Byte-pair encoding with an index of pair occurrences.

The pieces that a tokenizer's split pattern makes of a batch of texts are laid
end to end, each distinct piece once. An index maps every pair of neighbouring
symbols that the vocabulary can merge to all places where it stands. Merges
are then applied to all pieces at once, in ascending rank: take the places of
the lowest rank, merge them, and enter the new neighbour pairs that arise.

Words and their ids are kept end to end in Arrow columns, and new words are
merged some ten thousand at a time, so a worker's memory stays small.

The vocabulary is a byte-level BPE file in the JSON form of the ``tokenizers``
library. It is read where the job is started and sent to the tasks; its size
doesn't depend on the data.
"""

from __future__ import annotations

import heapq
import json
import os

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from voltlake.llm.text import annotate, column

VOCABULARY = "byte_bpe_50k.json"
# The split pattern of byte-level vocabularies, first into runs that end before white space.
CHUNK = r" ?\S+|\s+(?!\S)|\s+"
PIECE = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
GROUP_CHARS = 2 << 20
NEW_CHUNKS = 1 << 15
KNOWN_CHUNKS = 350_000
NEVER = 1 << 30


def byte_letters() -> list[str]:
    """The letter by which byte-level vocabularies write each byte.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the letters from U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


def read_vocabulary(path: str) -> dict:
    """Tokens as bytes, merges as (left, right, merged) ids by rank, and special tokens."""
    with open(path, encoding="utf-8") as f:
        stored = json.load(f)
    ids = stored["model"]["vocab"]
    letters = byte_letters()
    byte_of = {letter: b for b, letter in enumerate(letters)}
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    tokens = {i: bytes(byte_of[c] for c in token) for token, i in ids.items() if token not in special}
    tokens |= {i: token.encode() for token, i in special.items()}
    merges = [m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"]]
    return {
        "bytes": [ids[letter] for letter in letters],
        "tokens": tokens,
        "merges": [(ids[a], ids[b], ids[a + b]) for a, b in merges],
        "special": special,
    }


class PairEncoder:
    """Encodes and decodes texts; remembers the ids of up to ``KNOWN_CHUNKS`` words."""

    def __init__(self, vocabulary: dict):
        import numpy as np
        import regex

        self.np = np
        self.of_byte = np.array(vocabulary["bytes"], np.int64)
        self.tokens = vocabulary["tokens"]
        self.special = vocabulary["special"]
        a, b, self.merged = np.array(vocabulary["merges"], np.int64).reshape(-1, 3).T
        keys = (a << 32) | b
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = np.append(keys[order], -1), np.append(order, NEVER)
        self.same = a == b
        self.runs = regex.compile(CHUNK).findall
        self.pieces = regex.compile(PIECE).findall
        marks = sorted(self.special, key=len, reverse=True)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, marks)) + ")") if marks else None
        self.known = pa.array(list(self.special), pa.string())
        self.ids = pa.array([x.to_bytes(4, "little") for x in self.special.values()], pa.binary())

    def rank_of(self, left, right):
        """The merge rank of each pair of symbols, ``NEVER`` where there is none."""
        keys = (left << 32) | right
        at = self.np.searchsorted(self.keys[:-1], keys)
        return self.np.where(self.keys[at] == keys, self.ranks[at], NEVER)

    def merge_all(self, pieces: list[bytes]):
        """Symbols left after all merges, and how many each piece has."""
        np = self.np
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        symbol = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        n = len(symbol)
        piece = np.repeat(np.arange(len(pieces)), sizes)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        symbol = np.append(symbol, -1)
        piece = np.append(piece, -1)
        rank = np.full(n + 1, NEVER)
        joined = np.flatnonzero(piece[:-1] == piece[1:])
        rank[joined] = self.rank_of(symbol[joined], symbol[joined + 1])
        alive = np.ones(n + 1, bool)
        places: dict[int, list] = {}
        queue: list[int] = []

        def enter(at) -> None:
            """Add places to the lists of the pairs that now stand there."""
            at = at[rank[at] < NEVER]
            if not len(at):
                return
            at = at[np.argsort(rank[at], kind="stable")]
            ranks = rank[at]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            starts = [0, *cuts.tolist(), len(at)]
            for r, start, end in zip(ranks[[0, *cuts]].tolist(), starts, starts[1:]):
                if r not in places:
                    places[r] = []
                    heapq.heappush(queue, r)
                places[r].append(at[start:end])

        enter(joined)
        while queue:
            r = heapq.heappop(queue)
            lists = places.pop(r)
            at = lists[0] if len(lists) == 1 else np.concatenate(lists)
            at = at[(rank[at] == r) & alive[at]]
            if self.same[r] and len(at) > 1:
                at = self._without_overlaps(np.unique(at), after)
            if not len(at):
                continue
            gone = after[at]
            alive[gone] = False
            rank[gone] = NEVER
            symbol[at] = self.merged[r]
            after[at] = after[gone]
            before[after[at]] = at
            right = after[at]
            rank[at] = np.where(piece[right] == piece[at], self.rank_of(symbol[at], symbol[right]), NEVER)
            left = before[at]
            left = left[(left >= 0) & (piece[left] == piece[at])]
            rank[left] = self.rank_of(symbol[left], symbol[after[left]])
            enter(np.concatenate([at, left]))
        left_over = alive[:-1]
        return symbol[:-1][left_over], np.bincount(piece[:-1][left_over], minlength=len(pieces))

    def _without_overlaps(self, at, after):
        """Of neighbouring places that share a symbol, the first, third and so on."""
        kept, taken = [], -1
        for place, following in zip(at.tolist(), after[at].tolist()):
            if place != taken:
                kept.append(place)
                taken = following
        return self.np.array(kept)

    def chunks(self, text: str) -> list[str]:
        """The text in runs that no piece crosses, each word with the space before it."""
        words, between = text.split(), text.count(" ") + text.count("\n")
        if "\0" in text or len(words) != between + 1 or len("".join(words)) + between != len(text):
            return self.runs(text)
        # Only single spaces and line breaks, all between words: cut before and after them.
        return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")

    def _pieces(self, chunk: str) -> list[str]:
        word = chunk[1:] if chunk.startswith(" ") else chunk
        return [chunk] if word.isascii() and word.isalpha() else self.pieces(chunk)

    def _learn(self, chunks: list[str]) -> pa.Array:
        """The ids of each chunk as little-endian 32-bit numbers."""
        split = [self._pieces(chunk) for chunk in chunks]
        distinct = list({piece for pieces in split for piece in pieces})
        if not distinct:
            return pa.array([b""] * len(chunks), pa.binary())
        symbols, sizes = self.merge_all([piece.encode() for piece in distinct])
        ids, ends = symbols.astype("<u4").tobytes(), (4 * self.np.cumsum(sizes)).tolist()
        of = {piece: ids[start:end] for piece, start, end in zip(distinct, [0, *ends], ends)}
        return pa.array([b"".join([of[piece] for piece in pieces]) for pieces in split], pa.binary())

    def _words(self, text: str) -> pa.Array:
        """The special tokens in the text and the chunks around them."""
        words = []
        for k, part in enumerate(self.marks.split(text) if self.marks else [text]):
            words += [part] if k % 2 else self.chunks(part)
        return pa.array(words, pa.string())

    def encode_group(self, texts: list[str]) -> list[bytes]:
        """The token ids of each text as little-endian 32-bit numbers."""
        np = self.np
        words = [self._words(text) for text in texts]
        ends = np.cumsum([0, *map(len, words)])
        coded = pa.concat_arrays([self.known[:0], *words]).dictionary_encode()
        del words
        distinct = coded.dictionary
        # Where each distinct word stands among the known ones; new ones follow them.
        found = pc.index_in(self.known, value_set=distinct)
        place = np.full(len(distinct), -1)
        place[found.drop_null().to_numpy()] = np.flatnonzero(found.is_valid().to_numpy(zero_copy_only=False))
        unknown = np.flatnonzero(place < 0)
        place[unknown] = len(self.known) + np.arange(len(unknown))
        new = distinct.take(pa.array(unknown))
        slices = [new[at : at + NEW_CHUNKS] for at in range(0, len(new), NEW_CHUNKS)]
        ids = pa.concat_arrays([self.ids, *[self._learn(part.to_pylist()) for part in slices]])
        if len(self.known) + len(new) <= KNOWN_CHUNKS:
            self.known, self.ids = pa.concat_arrays([self.known, new]), ids
        encoded = ids.take(pa.array(place[coded.indices.to_numpy()]))
        bounds = np.frombuffer(encoded.buffers()[1], np.int32)[ends].tolist() if len(encoded) else [0] * len(ends)
        data = encoded.buffers()[2]
        return [data[start:end].to_pybytes() if end > start else b"" for start, end in zip(bounds, bounds[1:])]

    def decode(self, ids: bytes) -> bytes:
        """The text of token ids, special tokens included."""
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


def encoded_texts(encoder: PairEncoder, texts):
    """The ids of each text, encoded in groups of about ``GROUP_CHARS`` characters."""
    group, size = [], 0
    for text in texts:
        group.append(text.decode("utf-8", "replace"))
        size += len(group[-1])
        if size >= GROUP_CHARS:
            yield from encoder.encode_group(group)
            group, size = [], 0
    yield from encoder.encode_group(group)


def encode(
    docs: DataFrame,
    vocabulary: str | None = None,
    text_col: str = "text",
    keep: list[str] | None = None,
    summarise=None,
    fields: dict[str, str] | None = None,
) -> DataFrame:
    """Add ``token_ids`` to every document.

    ``vocabulary`` is the path of the vocabulary file; by default
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names. The strings
    of special tokens in a text become those tokens. Null and empty texts give
    empty lists. An existing column of that name is replaced.

    For results other than the ids themselves, ``summarise`` turns the encoder
    and one text's ids, as bytes, into a tuple of the values of ``fields``.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(path))
    value = summarise or (lambda encoder, ids: (ids,))

    def per_task():
        encoder = PairEncoder(shared.value)
        return lambda texts: (value(encoder, ids) for ids in encoded_texts(encoder, texts))

    return annotate(docs, text_col, fields or {"token_ids": "array<int>"}, per_task, keep, grouped=True)


def decode(docs: DataFrame, vocabulary: str | None = None, ids_col: str = "token_ids", out_col: str = "text") -> DataFrame:
    """Add the text of every row's token ids. Null ids give null."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    tokens = docs.sparkSession.sparkContext.broadcast(read_vocabulary(path)["tokens"])

    @pandas_udf("string")
    def text_of(ids: pd.Series) -> pd.Series:
        token = tokens.value.__getitem__
        return ids.map(lambda x: None if x is None else b"".join(map(token, x)).decode("utf-8", "replace"))

    return docs.withColumn(out_col, text_of(column(ids_col)))
