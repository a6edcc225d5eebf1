"""Corpus-wide removal of repeated lines, as one small bitmap per document.

Hashes of all long lines are range-partitioned and sorted by hash, then by
document (largest id first) and position. Every partition is then read as a
stream in which the first document of a hash is the one that keeps the line.
Because the document is part of the range key, a line that a third of all
documents hold is spread over many partitions; what a partition must know about
its neighbours is one record for its first and last hash.

Texts are not moved: the result is a compressed bitmap of the lines each document
keeps, which :func:`apply_bitmaps` turns into texts.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastebud.llm.tables import keep, read_table

MIN_CHARACTERS = 40
MIN_DOCUMENTS = 5

_LINES = "doc long, line int, hash binary"


def _long_lines(min_characters: int):
    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, places, hashes = [], [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for i, line in enumerate((text or "").encode().lower().split(b"\n")):
                    key = line.strip()
                    if len(key) >= min_characters and len(key.decode()) >= min_characters:
                        docs.append(doc)
                        places.append(i)
                        hashes.append(hashlib.blake2b(key, digest_size=16).digest())
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs, pa.int64()), pa.array(places, pa.int32()),
                 pa.array(hashes, pa.binary())], ["doc", "line", "hash"])
    return lines


def _runs(batch: pa.RecordBatch) -> list[tuple[bytes, int, int]]:
    """(hash, begin, end) of each run of equal hashes in a sorted batch."""
    hashes = batch.column("hash").to_pylist()
    cuts = [i for i in range(1, len(hashes)) if hashes[i] != hashes[i - 1]]
    return [(hashes[a], a, b) for a, b in zip([0, *cuts], [*cuts, len(hashes)])] if hashes else []


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents under the first and the last hash of a partition."""
    from pyspark import TaskContext

    first = last = None
    n_first = n_last = 0
    seen = None
    for batch in batches:
        docs = batch.column("doc").to_numpy()
        for value, a, b in _runs(batch):
            n = int(np.count_nonzero(np.diff(docs[a:b]))) + 1
            if value == last:
                n -= int(docs[a] == seen)
            else:
                if last is not None and last == first:
                    n_first = n_last
                last, n_last = value, 0
                first = value if first is None else first
            n_last += n
            seen = docs[b - 1]
    if last is not None:
        part = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_arrays(
            [pa.array([part, part], pa.int32()), pa.array([first, last], pa.binary()),
             pa.array([n_last if first == last else n_first, n_last], pa.int64())],
            ["part", "hash", "n"])


def _dropped(edges: dict[int, dict[bytes, tuple[int, int]]], min_documents: int):
    """Stream sorted lines; return those a later document keeps.

    ``edges`` gives, for a partition's first and last hash, the documents that
    hold it before the partition and in all.
    """
    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        known = edges.get(TaskContext.get().partitionId(), {})
        current, keeper, seen, n, total = None, None, None, 0, 0
        waiting: list[tuple[int, int]] = []  # lines of the first few documents of a hash
        for batch in batches:
            docs, places = batch.column("doc").to_numpy(), batch.column("line").to_numpy()
            out_docs, out_places = [], []
            for value, a, b in _runs(batch):
                if value != current:
                    before, total = known.get(value, (0, 0))
                    current, n, seen, waiting = value, before, None, []
                    keeper = None if before else docs[a]
                new = np.diff(docs[a:b], prepend=docs[a] if docs[a] == seen else docs[a] + 1) != 0
                n += int(np.count_nonzero(new))
                seen = docs[b - 1]
                ours = docs[a:b] != keeper if keeper is not None else np.ones(b - a, bool)
                if max(n, total) >= min_documents:
                    out_docs += [np.array([d for d, _ in waiting], np.int64), docs[a:b][ours]]
                    out_places += [np.array([p for _, p in waiting], np.int32), places[a:b][ours]]
                    waiting = []
                else:
                    waiting += zip(docs[a:b][ours], places[a:b][ours])
            if out_docs:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(out_docs), pa.int64()),
                     pa.array(np.concatenate(out_places), pa.int32())], ["doc", "line"])
    return lines


def _known_edges(rows: list) -> dict[int, dict[bytes, tuple[int, int]]]:
    """Per partition and edge hash: documents before the partition, and in all."""
    counts: dict[bytes, dict[int, int]] = {}
    for r in rows:
        counts.setdefault(bytes(r["hash"]), {})[r["part"]] = r["n"]
    known: dict[int, dict[bytes, tuple[int, int]]] = {}
    for value, by_part in counts.items():
        before = 0
        for part, n in sorted(by_part.items()):
            known.setdefault(part, {})[value] = (before, sum(by_part.values()))
            before += n
    return known


def line_bitmaps(docs: DataFrame, min_characters: int = MIN_CHARACTERS,
                 min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(doc_id, n_dropped, bitmap) of the documents that lose lines.

    A line, stripped of outer white space and with A-Z lower-cased, of at least
    ``min_characters`` code points that at least ``min_documents`` documents hold
    stays only in the one with the largest id. ``bitmap`` is a zlib-compressed
    bit per line up to the last dropped one (1: keep; lines beyond it stay).
    Documents without an id are left alone, null and empty texts hold no long
    line, and rows that share an id count as one document.
    """
    rows = (docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
            .mapInArrow(_long_lines(min_characters), _LINES))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines = keep(rows.repartitionByRange(parts, "hash", F.desc("doc"))
                 .sortWithinPartitions("hash", F.desc("doc"), "line"))
    # Two rows per partition, whatever the number of lines.
    edges = _known_edges(lines.mapInArrow(_edges, "part int, hash binary, n long").collect())
    dropped = lines.mapInArrow(_dropped(edges, min_documents), "doc long, line int")

    @F.pandas_udf("binary")
    def packed(places: pd.Series) -> pd.Series:
        def bitmap(dropped_lines: np.ndarray) -> bytes:
            bits = np.ones((int(dropped_lines.max()) // 8 + 1) * 8, bool)
            bits[dropped_lines] = False
            return zlib.compress(np.packbits(bits).tobytes())
        return places.map(bitmap)

    return (dropped.groupBy(F.col("doc").alias("doc_id"))
            .agg(F.collect_set("line").alias("lines"))
            .select("doc_id", F.size("lines").cast("long").alias("n_dropped"),
                    packed("lines").alias("bitmap")))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``docs`` with the dropped lines taken out of ``text``, and ``n_dropped`` added.

    Other columns stay, except an input column named ``n_dropped``, which is
    replaced. A null text stays null.
    """
    @F.pandas_udf("array<boolean>")
    def unpacked(bitmap: pd.Series) -> pd.Series:
        return bitmap.map(lambda b: np.unpackbits(
            np.frombuffer(zlib.decompress(b), np.uint8)).astype(bool))

    found = bitmaps.select(F.col("doc_id").alias("__doc"), F.col("n_dropped").alias("__n"),
                           unpacked("bitmap").alias("__keep"))
    kept = F.array_join(F.filter(
        F.split("text", "\n"), lambda _, i: F.coalesce(F.get("__keep", i), F.lit(True))), "\n")
    return (docs.join(found, docs["doc_id"] == F.col("__doc"), "left")
            .withColumns({"text": F.when(F.col("__n").isNull(), F.col("text")).otherwise(kept),
                          "n_dropped": F.coalesce("__n", F.lit(0))})
            .drop("__doc", "__n", "__keep"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many of them go, and a digest of what stays."""
    docs = (read_table(spark, folder, "documents")
            .select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    counted = docs.withColumn("n_lines", F.size(F.split("text", "\n")).cast("long"))
    return (apply_bitmaps(counted, line_bitmaps(docs))
            .select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")))
