"""Fill-in-the-middle training texts: a text's prefix, suffix and middle, marked and rearranged.

A batch of texts is one run of bytes. Each part of a text moves as a whole, so
every byte's way to its place in the output is a shift that changes only where a
part begins. Those changes go into a difference array; its cumulative sum is the
shift of every byte, and one scatter writes all outputs. ``restore`` finds the marks
in the outputs, works out the same shifts from them and gathers the bytes back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from tastebud.llm.tables import read_table
from tastebud.llm.words import text_runs

MARKS = (b"<P>", b"<S>", b"<M>")
PLAIN, PSM, SPM = "plain", "psm", "spm"
_MARK = len(MARKS[0])


def _marks(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the marks stand inside single texts, and the text of each."""
    at = np.flatnonzero((data[:-2] == ord("<")) & (data[2:] == ord(">"))) if len(data) > 2 else np.zeros(0, int)
    at = at[np.isin(data[at + 1], [m[1] for m in MARKS])]
    text = np.searchsorted(bounds, at, "right") - 1
    inside = at + _MARK <= bounds[text + 1]
    return at[inside], text[inside]


def _shifts(length: int, starts: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """The shift of every byte, given those of the parts that begin at ``starts``.

    Parts are in order and cover all bytes. Those that are empty share their start with
    the next one, and their changes add up to the change to the last of them.
    """
    change = np.zeros(length + 1, np.int64)
    np.add.at(change, starts, np.diff(shifts, prepend=0))
    return np.cumsum(change[:-1])


def _texts(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(lengths),
                                 [None, pa.py_buffer(offsets), pa.py_buffer(data)]).cast(pa.string())


def _places(lengths: np.ndarray, spm: np.ndarray, plain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where prefix, middle and suffix begin in each output, and where the marks P, S and M do."""
    prefix, _, suffix = lengths.T
    none = np.zeros_like(prefix)
    marks = np.where(spm[:, None],
                     np.column_stack([_MARK + suffix, none, 2 * _MARK + suffix + prefix]),
                     np.column_stack([none, _MARK + prefix, 2 * _MARK + prefix + suffix]))
    parts = marks[:, [0, 2, 1]] + _MARK
    parts[plain] = np.column_stack([none, prefix, prefix + lengths[:, 1]])[plain]
    return parts, marks


def _rearranged(data, bounds, draws, plain_percent, spm_percent):
    """The outputs of a run of texts with their lengths, forms, sizes and cuts in code points."""
    begins = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    first = np.searchsorted(begins, bounds)
    n = np.diff(first)
    cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
    plain = (n == 0) | (draws[:, 2] % 100 >= 100 - plain_percent)
    plain[_marks(data, bounds)[1]] = True
    spm = ~plain & (draws[:, 3] % 100 < spm_percent)

    starts = np.column_stack([bounds[:-1], begins[first[:-1, None] + cuts]])
    lengths = np.diff(np.column_stack([starts, bounds[1:]]))
    parts, marks = _places(lengths, spm, plain)
    sizes = lengths.sum(1) + np.where(plain, 0, 3 * _MARK)
    base = np.cumsum(sizes) - sizes
    out = np.empty(sizes.sum(), np.uint8)
    shift = _shifts(len(data), starts.ravel(), (base[:, None] + parts - starts).ravel())
    out[np.arange(len(data)) + shift] = data
    for k, mark in enumerate(MARKS):
        at = (base + marks[:, k])[~plain]
        out[at[:, None] + np.arange(_MARK)] = np.frombuffer(mark, np.uint8)
    return out, sizes, np.where(plain, PLAIN, np.where(spm, SPM, PSM)), n, cuts


def _restored(out, bounds, form):
    """The texts that a run of outputs was made from, with their lengths."""
    plain, spm = form == PLAIN, form == SPM
    at, text = _marks(out, bounds)
    at = at[~plain[text]].reshape(-1, 3)  # a rearranged text holds each mark once
    lengths = np.column_stack([np.zeros((len(form), 2), np.int64), np.diff(bounds)])
    # The parts lie between the marks: prefix, suffix, middle, or suffix, prefix, middle.
    between = np.diff(np.column_stack([at, bounds[1:][~plain]])) - _MARK
    order = np.where(spm[~plain, None], [1, 2, 0], [0, 2, 1])
    lengths[~plain] = np.take_along_axis(between, order, axis=1)
    parts, _ = _places(lengths, spm, plain)
    sizes = lengths.sum(1)
    starts = (np.cumsum(sizes) - sizes)[:, None] + np.cumsum(lengths, axis=1) - lengths
    shift = _shifts(sizes.sum(), starts.ravel(), (bounds[:-1, None] + parts - starts).ravel())
    return out[np.arange(len(shift)) + shift], sizes


def _with(docs: DataFrame, columns: dict) -> StructType:
    """The schema of ``docs`` with ``columns`` added, or replaced where names clash."""
    schema = StructType([f for f in docs.schema if f.name.lower() not in columns])
    for name, kind in columns.items():
        schema = schema.add(name, kind)
    return schema


def _batch(batch: pa.RecordBatch, schema: StructType, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [columns[n] if n in columns else batch.column(n) for n in schema.names], schema.names)


def rearrange(docs: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """``docs`` with ``output``, the rearranged text, and how it was made.

    ``form`` is ``psm`` for ``<P>`` prefix ``<S>`` suffix ``<M>`` middle, ``spm``
    (``spm_percent`` of those rearranged) for suffix, prefix, middle, and ``plain`` for an
    unchanged text: ``plain_percent`` of all, empty ones and those that hold a mark.
    ``n_chars``, ``prefix_chars`` and ``middle_chars`` count code points; the last two are
    null for plain texts. Input columns with these names are replaced.

    All draws come from ``seed`` and ``doc_id``, so equal rows give equal outputs and
    partitioning doesn't matter. A null text is empty; a null id counts as an empty one.
    """
    added = {"output": StringType(), "form": StringType(), "n_chars": LongType(),
             "prefix_chars": LongType(), "middle_chars": LongType()}
    schema = _with(docs, added)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").cast(pa.string()).fill_null("").to_pylist()
            for first, last, data, bounds in text_runs(batch.column("text")):
                draws = np.array([np.frombuffer(hashlib.sha256(f"{seed}:{i}".encode()).digest()[:16], ">u4")
                                  for i in ids[first:last]]).astype(np.int64)
                out, sizes, form, n, cuts = _rearranged(data, bounds, draws, plain_percent, spm_percent)
                plain = form == PLAIN
                yield _batch(batch.slice(first, last - first), schema, {
                    "output": _texts(out, sizes), "form": pa.array(form, pa.string()), "n_chars": pa.array(n, pa.int64()),
                    "prefix_chars": pa.array(cuts[:, 0], pa.int64(), mask=plain),
                    "middle_chars": pa.array(cuts[:, 1] - cuts[:, 0], pa.int64(), mask=plain)})

    return docs.mapInArrow(apply, schema)


def restore(rearranged: DataFrame) -> DataFrame:
    """``rearranged`` with ``restored``, the text that ``output`` was made from.

    Only ``output`` and ``form`` are read. A text that was null comes back empty.
    """
    schema = _with(rearranged, {"restored": StringType()})

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forms = np.array(batch.column("form").to_pylist(), object)
            for first, last, out, bounds in text_runs(batch.column("output")):
                yield _batch(batch.slice(first, last - first), schema,
                             {"restored": _texts(*_restored(out, bounds, forms[first:last]))})

    return rearranged.mapInArrow(apply, schema)


def document_fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's form and cuts, with digests of its output and of the text restored from it."""
    made = restore(rearrange(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text"))
    return made.select("doc_id", F.col("n_chars").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))
