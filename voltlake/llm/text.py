"""Applying a text function to every document in Arrow batches, with bounded memory.

``annotate`` hands each text to a plain Python function as UTF-8 bytes and
adds the returned values as columns. Texts stay whole. Nulls arrive as empty
texts. Batches are walked a few hundred rows at a time, so a worker holds one
Arrow batch and the Python objects of one slice only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_ROWS = 256
GROUP_ROWS = 512

ARROW_TYPES = {
    "int": pa.int32(),
    "long": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<int>": pa.list_(pa.int32()),
    "array<long>": pa.list_(pa.int64()),
    "array<string>": pa.list_(pa.string()),
    "array<binary>": pa.list_(pa.binary()),
}

# Maps A-Z to a-z and every ASCII character that is neither a letter nor a
# digit to a blank. Bytes of other scripts stay, so they are word characters.
WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A
    else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A
    else 0x20
    for b in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    """Lower-case runs of ASCII letters and digits and of non-ASCII characters."""
    return text.translate(WORD_BYTES).split()


def tokens_of(text: bytes) -> list[bytes]:
    """Runs of anything but ASCII white space, with A-Z in lower case."""
    return text.lower().split()


def column(name: str):
    """The column of exactly this name, dots and blanks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def id_lists(ids: list[bytes]) -> pa.Array:
    """Lists of 32-bit numbers, given as bytes, as an Arrow column, without a Python number for each."""
    offsets, total = [0], 0
    for x in ids:
        total += len(x) // 4
        offsets.append(total)
    values = pa.Array.from_buffers(pa.int32(), total, [None, pa.py_buffer(b"".join(ids))])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def as_column(values: list, kind: str) -> pa.Array:
    if kind == "array<int>" and values and isinstance(values[0], bytes):
        return id_lists(values)
    return pa.array(values, type=ARROW_TYPES[kind])


def texts_in(batch: pa.RecordBatch, name: str) -> Iterator[bytes]:
    col = batch.column(batch.schema.get_field_index(name))
    as_bytes = pa.large_binary() if pa.types.is_large_string(col.type) else pa.binary()
    for at in range(0, len(col), SLICE_ROWS):
        for text in col.slice(at, SLICE_ROWS).cast(as_bytes).to_pylist():
            yield text or b""


def annotate(
    df: DataFrame,
    text_col: str,
    fields: dict[str, str],
    per_task: Callable[[], Callable[..., tuple]],
    keep: list[str] | None = None,
    also: tuple[str, ...] = (),
    grouped: bool = False,
) -> DataFrame:
    """``df``'s ``keep`` columns (default: all) plus ``fields`` computed from each text.

    ``per_task`` runs once in each task and returns the function that turns
    one text into a tuple of the values of ``fields`` (name -> Spark type);
    it also gets the values of the columns in ``also``. With ``grouped`` the
    function takes an iterator of up to ``GROUP_ROWS`` texts instead and yields a
    tuple for each, so that it may work on several at once. A list of 32-bit
    numbers may be given as its bytes.
    An existing column with a new field's name is replaced.
    """
    kept = [c for c in (df.columns if keep is None else keep) if c not in fields]
    source = df.select(*[column(c) for c in dict.fromkeys([*kept, text_col, *also])])
    schema = T.StructType([source.schema[c] for c in kept])
    for name, kind in fields.items():
        schema.add(name, T.DataType.fromDDL(kind))

    def run(batches):
        value_of = per_task()
        rows = GROUP_ROWS if grouped else 1 << 30
        for batch in (b.slice(at, rows) for b in batches for at in range(0, max(1, b.num_rows), rows)):
            texts = texts_in(batch, text_col)
            others = [batch.column(batch.schema.get_field_index(c)).to_pylist() for c in also]
            values = list(value_of(texts)) if grouped else [value_of(*row) for row in zip(texts, *others)]
            columns = [batch.column(batch.schema.get_field_index(c)) for c in kept]
            for k, kind in enumerate(fields.values()):
                columns.append(as_column([v[k] for v in values], kind))
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, *fields])

    return source.mapInArrow(run, schema)
