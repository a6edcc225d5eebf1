"""Removing every byte string of the corpus that occurred before.

Each 100-byte window of a text is filed under one short string inside it, chosen by
its hash alone, so equal windows are filed alike. Neighbouring windows mostly share
that anchor and travel as one segment. Three facts then settle every window:

* an anchor that occurs once has no repeated window;
* a segment equal to an earlier one is repeated as a whole;
* the first of several different segments with one anchor is compared with the others
  through a suffix array over their bytes, in which equal windows are neighbours. Only
  stretches of windows whose hash recurs under the anchor get there, each text once.

Only the last needs texts, and only of those segments. Filters of fixed size keep the
rest of the corpus out of each step, whatever its size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastebud.llm.filters import bit_filter, passes
from tastebud.llm.suffixes import suffix_array
from tastebud.llm.tables import keep, read_table, release
from tastebud.llm.words import mix, text_bytes

WINDOW = 100
ANCHOR = 36  # leaves 65 places for an anchor in a window

_RUN = 1 << 19
_STEP = 0x9E3779B97F4A7C15  # odd, so powers of it have inverses
_SEGMENT = "anchor long, content long, doc long, start long, size int"


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, np.uint64(base))
    powers[0] = 1
    return np.cumprod(powers)


def _segments(column: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchor hash, content hash, text, start, size and bytes of every segment."""
    data, bounds = text_bytes(column)
    codes = mix(np.arange(1, 257, dtype=np.uint64))
    first = 0
    while first < len(bounds) - 1:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + _RUN, "right")) - 1)
        run, at = data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        if len(run) >= WINDOW:
            back = _powers(pow(_STEP, -1, 1 << 64), len(run) + 1)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes[run] * _powers(_STEP, len(run)))])

            def hashes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
                return mix((sums[b] - sums[a]) * back[a] + (b - a).astype(np.uint64))

            places = np.arange(len(run) - ANCHOR + 1)
            short = hashes(places, places + ANCHOR)
            # The least hash in every window, the leftmost of equals, by doubling.
            least, width = (short & ~np.uint64(0xFFFFFFFF)) | places.astype(np.uint64), 1
            span = WINDOW - ANCHOR + 1
            while width < span:
                step = min(width, span - width)
                least, width = np.minimum(least[:-step], least[step:]), width + step
            anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
            text = np.repeat(np.arange(len(at) - 1), np.diff(at))
            starts = np.flatnonzero(text[:len(anchor)] == text[WINDOW - 1:])
            anchor = anchor[starts]
            if len(starts):
                new = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(starts, prepend=-9) != 1))
                begin, stop = starts[new], starts[np.append(new[1:], len(starts)) - 1] + WINDOW
                yield (short[anchor[new]].view(np.int64), hashes(begin, stop).view(np.int64),
                       first + text[begin], begin - at[text[begin]], stop - begin, run, begin)
        first = last


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [s[0] for s in _segments(batch.column("text"))]
        if found:
            keys, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], ["anchor", "n"])


def _one_place() -> Column:
    """A key of one segment, which its copies elsewhere don't share."""
    return F.col("content").bitwiseXOR(F.col("doc")).bitwiseXOR(F.shiftleft("start", 13))


def _filed(bits: np.ndarray, with_bytes: bool):
    """Segments whose anchor (or, to fetch their bytes, :func:`_one_place`) is in ``bits``."""
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for anchor, content, text, start, size, run, begin in _segments(batch.column("text")):
                place = content ^ ids[text] ^ (start << 13)
                hit = np.flatnonzero(passes(bits, place if with_bytes else anchor))
                columns = [pa.array(anchor[hit]), pa.array(content[hit]), pa.array(ids[text[hit]], pa.int64()),
                           pa.array(start[hit]), pa.array(size[hit].astype(np.int32))]
                names = ["anchor", "content", "doc", "start", "size"]
                if with_bytes:
                    columns.append(pa.array([run[b:b + n].tobytes() for b, n in zip(begin[hit], size[hit])], pa.binary()))
                    names.append("bytes")
                yield pa.RecordBatch.from_arrays(columns, names)
    return segments


def repeated_windows(texts: list[bytes], window: int = WINDOW) -> list[np.ndarray]:
    """For each text, which windows also start earlier: in a text before it, or in it.

    The texts' joint suffix array puts equal windows side by side.
    """
    symbols, owner, offset = [], [], []
    for i, text in enumerate(texts):
        symbols += [*text, 256 + i]  # a mark of its own ends every text
        owner += [i] * (len(text) + 1)
        offset += range(len(text) + 1)
    order = np.array(suffix_array(symbols), np.int64)
    owner, offset = np.array(owner), np.array(offset)
    left = np.array([len(t) for t in texts])[owner] - offset
    order = order[left[order] >= window]
    result = [np.zeros(max(0, len(t) - window + 1), bool) for t in texts]
    if len(order):
        joined = np.array(symbols)
        same = [bool((joined[a:a + window] == joined[b:b + window]).all()) for a, b in zip(order[:-1], order[1:])]
        label = np.concatenate([[0], np.cumsum(~np.array(same, bool))])
        first = np.full(label[-1] + 1, len(symbols))
        np.minimum.at(first, label, order)
        for s in order[order != first[label]]:
            result[owner[s]][offset[s]] = True
    return result


def _recurring(groups: list[list[tuple]], window: int) -> Iterator[list[tuple[int, int, bytes, bool]]]:
    """For each group of segments, the stretches whose windows may occur twice in it.

    Each comes with its document, place and bytes, and whether a window may recur inside it.
    """
    segments = [row for group in groups for row in group]
    group = np.repeat(np.arange(len(groups)), [len(g) for g in groups])
    lengths = np.array([len(row[2]) for row in segments])
    data = np.frombuffer(b"".join(row[2] for row in segments), np.uint8)
    owner, begin = np.repeat(np.arange(len(segments)), lengths), np.cumsum(lengths) - lengths
    at = np.flatnonzero(owner[:len(data) - window + 1] == owner[window - 1:])
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(
        mix(np.arange(1, 257, dtype=np.uint64))[data] * _powers(_STEP, len(data)))])
    hashes = (sums[at + window] - sums[at]) * _powers(pow(_STEP, -1, 1 << 64), len(data))[at]
    _, kind, n = np.unique(mix(hashes) + mix(group[owner[at]].astype(np.uint64)), return_inverse=True, return_counts=True)
    again = np.flatnonzero(n[kind] > 1)
    at, kind = at[again], kind[again]
    edges = np.append(np.flatnonzero(np.diff(at, prepend=-9) != 1), len(at))
    found: list = [[] for _ in groups]
    for a, b in zip(edges[:-1], edges[1:]):
        k = owner[at[a]]
        doc, start, _ = segments[k]
        found[group[k]].append((doc, start + int(at[a] - begin[k]), data[at[a]:at[b - 1] + window].tobytes(),
                                len(set(kind[a:b].tolist())) < b - a))
    yield from found


def _compared(window: int, chunk: int = 1 << 20):
    def spans(groups: list[list[tuple]]) -> Iterator[tuple[int, int, int]]:
        for stretches in _recurring(groups, window):
            different: dict[bytes, tuple] = {}
            for doc, start, text, inside in stretches:
                if text in different:
                    yield doc, start, start + len(text)
                else:
                    different[text] = doc, start, inside
            if len(different) < 2 and not any(inside for *_, inside in different.values()):
                continue
            for (doc, start, _), repeated in zip(different.values(), repeated_windows(list(different), window)):
                edges = np.flatnonzero(np.diff(np.concatenate([[0], repeated, [0]])))
                for a, b in zip(edges[::2], edges[1::2]):
                    yield doc, start + int(a), start + int(b) - 1 + window

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by anchor, then by place in the corpus."""
        anchor, groups, held = None, [], 0
        for batch in batches:
            for key, *row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "doc", "start", "bytes"))):
                if key != anchor:
                    if held > chunk:
                        yield _span_batch(list(spans(groups)))
                        groups, held = [], 0
                    anchor = key
                    groups.append([])
                groups[-1].append(tuple(row))
                held += len(row[2])
        if groups:
            yield _span_batch(list(spans(groups)))
    return compare


def _span_batch(rows: list[tuple[int, int, int]]) -> pa.RecordBatch:
    columns = np.array(rows, np.int64).reshape(-1, 3).T
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc", "start", "stop"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, starts, stops): the byte spans to remove from each text, sorted.

    They cover every byte inside a 100-byte string that also starts earlier, in a
    document with a smaller id or earlier in the same one. Strings never cross
    documents. Rows without an id and null or short texts have no spans; ids must be
    unique.
    """
    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    often = (texts.mapInArrow(_anchors, "anchor long, n long")
             .groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").select("anchor"))
    passing = bit_filter(often)
    del often  # files of tables that are done with go before the next ones come
    release(texts)
    filed = keep(texts.mapInArrow(_filed(passing, False), _SEGMENT))
    place = F.struct("doc", "start")
    contents = keep(filed.groupBy("anchor", "content").agg(
        F.min(place).alias("first"), F.count(F.lit(1)).alias("n")))
    release(contents)
    copies = (filed.join(contents.where("n > 1").select("anchor", "content", "first"), ["anchor", "content"])
              .where(place != F.col("first"))
              .select("doc", "start", (F.col("start") + F.col("size")).alias("stop")))
    several = contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    firsts = keep(contents.join(several, "anchor").select("anchor", "content", "first.doc", "first.start"))
    release(firsts)
    fetched = texts.mapInArrow(_filed(bit_filter(firsts.select(_one_place().alias("place"))), True), _SEGMENT + ", bytes binary")
    partly = (fetched.join(firsts, ["anchor", "content", "doc", "start"])
              .select("anchor", "doc", "start", "bytes")
              .repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "anchor")
              .sortWithinPartitions("anchor", "doc", "start")
              .mapInArrow(_compared(WINDOW), "doc long, start long, stop long"))

    @F.pandas_udf("starts array<long>, stops array<long>")
    def merged(spans: pd.Series) -> pd.DataFrame:
        rows = []
        for own in spans:
            starts, stops = (np.array([s[c] for s in own], np.int64) for c in ("start", "stop"))
            order = np.argsort(starts, kind="stable")
            starts, reach = starts[order], np.maximum.accumulate(stops[order])
            new = np.append(True, starts[1:] > reach[:-1])
            rows.append((starts[new], reach[np.append(new[1:], True)]))
        return pd.DataFrame(rows, columns=["starts", "stops"])

    return (copies.union(partly).groupBy(F.col("doc").alias("doc_id"))
            .agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
            .select("doc_id", merged("spans").alias("merged")).select("doc_id", "merged.*"))


def without_spans(text: bytes, starts, stops) -> bytes:
    """``text`` without the bytes in the given spans."""
    edges = [0, *(e for span in zip(starts, stops) for e in span), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: bytes, bytes removed, spans removed and a digest of the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")

    @F.pandas_udf("string")
    def digest(text: pd.Series, starts: pd.Series, stops: pd.Series) -> pd.Series:
        return pd.Series([hashlib.sha256(without_spans((t or "").encode(), () if a is None else a,
                                                       () if b is None else b)).hexdigest()
                          for t, a, b in zip(text, starts, stops)])

    removed = F.aggregate(F.zip_with("stops", "starts", lambda b, a: b - a), F.lit(0).cast("long"), lambda s, n: s + n)
    return docs.join(repeated_spans(docs), "doc_id", "left").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.coalesce(removed, F.lit(0)).alias("n_removed"),
        F.when(F.col("starts").isNull(), 0).otherwise(F.size("starts")).cast("long").alias("n_spans"),
        digest("text", "starts", "stops").alias("kept_sha256"))
