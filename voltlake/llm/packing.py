"""Packing tokenised documents into training sequences of one length, with little padding.

Documents longer than a sequence are first cut into full ones; what is left of
them and all shorter documents are pieces to be packed. Best-fit decreasing
takes the pieces from the longest to the shortest and puts each into the open
sequence with the least room that still holds it.

Two pieces of equal length are alike to this rule, so it can be followed for
counts of pieces instead of single ones: the number of pieces of each length,
which Spark counts, is all that it needs. The result is a short list of runs
("the next 500 pieces of 300 tokens go to sequences 70 to 169, five to each"),
whose size depends on the sequence length and not on the corpus. Every piece
then finds its place by its number among the pieces of its length.
"""

from __future__ import annotations

import functools
import os
from array import array

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from voltlake.llm.text import ARROW_TYPES, column, id_lists, texts_in
from voltlake.session import checkpoint_root

VOCABULARY = "word_bpe_49k.json"
WINDOW = 2048
END_ID = 1
KNOWN_WORDS = 1_200_000
# Words are encoded many to a call, with a control character between them, which is a token of its own.
WORDS_A_CALL, BETWEEN = 1000, b" \x01 "
TEXTS_A_CALL = 64


class WordEncoder:
    """Token ids of texts by a tokenizer that drops white space; remembers the ids of words.

    No token crosses white space, so a text's ids are those of its words, one after the other.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        # Spark keeps all cores busy as it is.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merge = self.tokenizer.model.tokenize
        self.known: dict[bytes, bytes] = {}
        self.between, = self._ids_of(BETWEEN)

    def _ids_of(self, text: bytes) -> list[int]:
        return self.tokenizer.encode_batch_fast([text.decode("utf-8", "replace")], add_special_tokens=False)[0].ids

    def _letters(self, word: bytes) -> bytes:
        """The ids of a word of lower-case ASCII letters, which only the merges change."""
        return self.known.get(word) or array("I", [token.id for token in self.merge(word.decode())]).tobytes()

    def _learn(self, new: set[bytes]) -> None:
        others = [b".", b","]
        for word in new:
            if word.isalpha() and word.islower():
                self.known[word] = self._letters(word)
            elif word[-1:] not in (b".", b",") or not (word[:-1].isalpha() and word[:-1].islower()):
                others.append(word)
        for at in range(0, len(others), WORDS_A_CALL):
            some = others[at:at + WORDS_A_CALL]
            ids = self._ids_of(BETWEEN.join(some))
            if ids.count(self.between) != len(some) - 1:  # a word has this mark itself
                self.known |= {word: array("I", self._ids_of(word)).tobytes() for word in some}
                continue
            start = 0
            for word in some[:-1]:
                end = ids.index(self.between, start)
                self.known[word] = array("I", ids[start:end]).tobytes()
                start = end + 1
            self.known[some[-1]] = array("I", ids[start:]).tobytes()
        for word in new.difference(self.known):
            self.known[word] = self._letters(word[:-1]) + self.known[word[-1:]]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The token ids of each UTF-8 text as 32-bit numbers."""
        # The tokenizer makes no difference between A and a, but special tokens may.
        split = [(text if b"<|" in text else text.lower()).split() for text in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        found = [[*map(self.known.get, words)] for words in split]
        lacking = [k for k, ids in enumerate(found) if None in ids]
        new: set[bytes] = set()
        for k in lacking:
            new.update([word for word, ids in zip(split[k], found[k]) if ids is None])
        self._learn(new)
        for k in lacking:
            found[k] = map(self.known.__getitem__, split[k])
        return [b"".join(ids) for ids in found]


@functools.lru_cache(maxsize=1)
def word_encoder(tokenizer: str) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs, so that words are learned once."""
    return WordEncoder(tokenizer)


def cut_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    window: int = WINDOW,
    end_id: int = END_ID,
    text_col: str = "text",
    keep: list[str] | None = None,
    summarise=None,
    fields: dict[str, str] | None = None,
) -> DataFrame:
    """One row for each piece of at most ``window`` tokens that a document is cut into.

    A document's tokens are those of its text and then ``end_id``, so null and
    empty texts make one piece of one token. All pieces but a document's last are full.
    Columns: ``keep`` (by default all but the text), ``start`` (the document's
    tokens before the piece), ``length``, ``doc_tokens``, ``token_ids``, and
    ``part`` and ``place``, by which :func:`pack` numbers the pieces. Existing
    columns of these names are replaced. An empty table gives no pieces.

    ``tokenizer`` is the path of a file of the ``tokenizers`` library whose
    tokens don't cross white space; by default ``word_bpe_49k.json`` in the folder
    that TOKENIZER_DIR names. For results other than the ids, ``summarise`` turns
    a piece's ids, as bytes, into a tuple of the values of ``fields``.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    made = {"start": "long", "length": "long", "doc_tokens": "long", "part": "int", "place": "long"}
    extra = fields if summarise else {"token_ids": "array<int>"}
    kept = [c for c in (docs.columns if keep is None else keep) if c not in {text_col, *made, *extra}]
    source = docs.select(*[column(c) for c in dict.fromkeys([*kept, text_col])])
    schema = T.StructType([source.schema[c] for c in kept])
    for name, kind in {**made, **extra}.items():
        schema.add(name, T.DataType.fromDDL(kind))
    end = end_id.to_bytes(4, "little")

    def pieces_of(batches):
        encoder = word_encoder(shared.value)
        part, n_before = TaskContext.get().partitionId(), [0] * (window + 1)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_A_CALL):
                rows, numbers, ids = [], [], []
                some = batch.slice(at, TEXTS_A_CALL)
                for row, text_ids in enumerate(encoder.encode(list(texts_in(some, text_col)))):
                    text_ids += end
                    total = len(text_ids) // 4
                    for start in range(0, total, window):
                        piece = text_ids[4 * start:4 * (start + window)]
                        length = len(piece) // 4
                        rows.append(row)
                        numbers.append((start, length, total, part, n_before[length]))
                        ids.append(piece)
                        n_before[length] += 1
                columns = [some.column(some.schema.get_field_index(c)).take(pa.array(rows)) for c in kept]
                columns += [pa.array(x, ARROW_TYPES[kind]) for x, kind in zip(zip(*numbers), made.values())]
                if summarise:
                    columns += [pa.array(x, ARROW_TYPES[kind]) for x, kind in zip(zip(*map(summarise, ids)), extra.values())]
                else:
                    columns.append(id_lists(ids))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return source.mapInArrow(pieces_of, schema)


class OpenSequences:
    """Ranges of sequences by the room they have left; a segment tree over the room finds the tightest fit."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.n_ranges = [0] * (2 * self.leaves)
        self.ranges: list[list[tuple[int, int]]] = [[] for _ in range(window + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.n_ranges[node] += change
            node //= 2

    def add(self, room: int, first: int, n: int) -> None:
        """``n`` sequences from ``first`` on have ``room`` left."""
        if room and n:
            self.ranges[room].append((first, n))
            self._count(room, 1)

    def take(self, least: int) -> tuple[int, int, int] | None:
        """Remove a range with the least room of ``least`` or more: its room, first sequence and size."""
        node = least + self.leaves
        while not self.n_ranges[node]:
            while node % 2:  # a right child: all below its parent has been passed
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.n_ranges[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return room, *self.ranges[room].pop()


def best_fit_runs(counts: dict[int, int], window: int = WINDOW) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing for ``counts`` pieces of each length.

    Each run (length, first piece, pieces to a sequence, first sequence, offset)
    holds up to the next run of that length: its pieces fill one sequence after
    the other from that offset on. Once a sequence takes pieces of some length
    it has less room than any other that fits them, so it takes as many as it holds.
    """
    runs, n_sequences, still_open = [], 0, OpenSequences(window)
    for length in sorted(counts, reverse=True):
        done = 0
        while done < counts[length]:
            left = counts[length] - done
            found = still_open.take(length)
            if not found:
                found = window, n_sequences, -(-left // (window // length))
                n_sequences += found[2]
            room, first, n = found
            each = room // length
            full = min(n, left // each)
            if full:
                runs.append((length, done, each, first, window - room))
                still_open.add(room - each * length, first, full)
                done += full * each
            if full < n and done < counts[length]:
                rest = counts[length] - done
                runs.append((length, done, rest, first + full, window - room))
                still_open.add(room - rest * length, first + full, 1)
                done, full = counts[length], full + 1
            still_open.add(room, first + full, n - full)
    return runs


def pack(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the pieces of :func:`cut_documents`; drop ``part`` and ``place``.

    Sequences are numbered from 0 without gaps, and so are the tokens in each.
    """
    checkpoint_root(pieces.sparkSession)
    pieces = pieces.checkpoint()
    by_part = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    # At most one row for each length up to the window.
    counts = {row["length"]: row["n"] for row in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = sorted(best_fit_runs(counts, window))
    shared = pieces.sparkSession.sparkContext.broadcast(runs)

    @pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        import numpy as np

        of, first_piece, each, sequence, offset = np.array(shared.value, np.int64).reshape(-1, 5).T
        at = np.searchsorted((of << 48) | first_piece, (length.to_numpy() << 48) | number.to_numpy(), "right") - 1
        after = number.to_numpy() - first_piece[at]
        return pd.DataFrame({
            "sequence_id": sequence[at] + after // each[at],
            "offset": offset[at] + after % each[at] * length.to_numpy(),
        })

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_part.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(before, ["part", "length"])
    found = numbered.withColumn("at", placed("length", F.col("before") + F.col("place")))
    others = [column(c) for c in pieces.columns if c not in ("part", "place", "sequence_id", "offset")]
    return found.select(*others, "at.sequence_id", "at.offset")


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id``, ``token_ids`` and ``starts``, the offsets at which pieces begin, for each packed sequence."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "token_ids")))
    return packed.groupBy("sequence_id").agg(pieces.alias("pieces")).select(
        "sequence_id", F.flatten("pieces.token_ids").alias("token_ids"), F.col("pieces.offset").alias("starts")
    )
