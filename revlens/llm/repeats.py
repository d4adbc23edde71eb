"""Finding every window of text that occurs more than once in a corpus.

Windows are compared by fingerprint, in bulk.  Each batch of texts sends arrays
of fingerprints to buckets, each bucket sorts its own and marks those met twice,
and the marks return to the bucket that holds the text.  Four rounds narrow the
search:

1. Short windows at sampled places.  A long repeated window always holds one
   that is sampled in both copies, so unmarked stretches are done.
2. Full windows at selected places, where the text ahead alone decides what is
   selected, so that copies are selected alike.
3. The gaps between selected places.  A gap is closed if marked windows around
   it cover everything in it anyway, and open otherwise.  A closed gap is marked
   if an open one elsewhere ends in the same text.
4. Full windows at all other starts in open gaps and in marked closed ones.

The union of the marked full windows is exactly what repeats.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.text import Fingerprints, blocks, text_bytes

BUCKET_BYTES = 8 << 20
COMPARING = 4  # buckets of text to one that compares fingerprints
ASKED, KNOWN, WITNESS = range(3)
SHORT, SELECTED, GAP, REST = range(4)
ENTRIES = pa.schema([("bucket", pa.int64()), ("kind", pa.int64()), ("state", pa.int64()),
                     ("prints", pa.binary()), ("texts", pa.binary()), ("places", pa.binary())])
ENTRIES_SQL = "bucket long, kind long, state long, prints binary, texts binary, places binary"


def covered(size: int, starts: np.ndarray, length) -> np.ndarray:
    """Which of ``size`` places lie in any range of ``length`` places from a start."""
    steps = np.bincount(starts, minlength=size + 1)[:size + 1].astype(np.int32)
    steps -= np.bincount(np.minimum(starts + length, size), minlength=size + 1).astype(np.int32)
    return np.cumsum(steps[:-1]) > 0


def squeezed(values: np.ndarray) -> bytes:
    """An array of integers in few bytes if neighbours are alike: compressed differences, byte by byte."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    raw = steps.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def expanded(data: bytes, dtype) -> np.ndarray:
    """The array that was squeezed."""
    raw = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd")
    steps = np.frombuffer(raw, np.uint8).reshape(np.dtype(dtype).itemsize, -1).T
    return np.cumsum(np.ascontiguousarray(steps).view(dtype).ravel(), dtype=dtype)


class Windows:
    """What counts as a symbol and a window, and where short windows are sampled."""

    length: int
    short: int

    def symbols(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbols of a block of texts, and the offsets of the texts among them."""
        raise NotImplementedError

    def sampled(self, offsets: np.ndarray, selected: np.ndarray) -> np.ndarray:
        """Places where short windows start, of all texts of a block."""
        raise NotImplementedError

    def possible(self, size: int, sampled: np.ndarray, marked: np.ndarray) -> np.ndarray:
        """Which places may start a repeated window, given the sampled places that are marked."""
        raise NotImplementedError

    def selected(self, symbols: np.ndarray) -> np.ndarray:
        """Which places are tested first, by the text ahead alone.

        From any start, the next selected place and a short window there lie
        inside the full window.
        """
        raise NotImplementedError


def with_reach(chosen: np.ndarray, reach: int) -> np.ndarray:
    """``chosen`` and every place with no chosen one among the next ``reach``."""
    before = np.cumsum(chosen)
    ahead = np.append(before[reach:], np.repeat(before[-1:], min(reach, len(before))))
    return chosen | (ahead == before)


def entries(kind: int, prints: np.ndarray, seconds: np.ndarray, texts: np.ndarray,
            places: np.ndarray, silent: np.ndarray, buckets: int) -> Iterator[dict]:
    """Rows that ask about windows, one per bucket and state; silent ones only bear witness.

    A window met twice here is known to repeat.  Its places go straight to the
    buckets of their texts, and one witness goes to the bucket that compares, so
    a window shared by very many texts doesn't gather there.
    """
    order = np.lexsort((seconds, prints))
    a, b = prints[order], seconds[order]
    same = (a[1:] == a[:-1]) & (b[1:] == b[:-1])
    again, more = np.append(False, same), np.append(same, False)
    known, witness = np.zeros(len(a), bool), np.zeros(len(a), bool)
    known[order], witness[order] = again | more, more & ~again
    target = (seconds % np.uint64(buckets // COMPARING + 1)).astype(np.int64)
    if kind == SHORT:  # a chance match only costs a test in the next round
        prints = prints.astype(np.uint32)
    yield from rows(target, kind, ASKED, ~known & ~silent, prints, texts, places)
    yield from rows(target, kind, WITNESS, witness | silent & ~known, prints, texts[:0], places[:0])
    yield from rows(texts % buckets, kind, KNOWN, known & ~silent, prints[:0], texts, places)


def rows(bucket: np.ndarray, kind: int, state: int, which: np.ndarray, prints: np.ndarray,
         texts: np.ndarray, places: np.ndarray) -> Iterator[dict]:
    """One row per bucket with the chosen entries; empty arrays stay empty."""
    which = np.flatnonzero(which)
    which = which[np.argsort(bucket[which], kind="stable")]
    bucket = bucket[which]
    prints, texts, places = (x[which] if len(x) else x for x in (prints, texts, places.astype(np.int32)))
    cuts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(which) else []
    for lo, hi in zip(cuts, [*cuts[1:], len(which)]):
        yield {"bucket": int(bucket[lo]), "kind": kind, "state": state, "prints": prints[lo:hi].tobytes(),
               "texts": squeezed(texts[lo:hi]), "places": squeezed(places[lo:hi])}


def joined(table: pa.Table, column: str, dtype, **where: int) -> np.ndarray:
    """The arrays of a column, end to end, from the rows with the given values."""
    keep = np.ones(len(table), bool)
    for name, value in where.items():
        keep &= table.column(name).to_numpy() == value
    found = table.column(column).filter(pa.array(keep)).to_pylist()
    if column == "prints":
        return np.frombuffer(b"".join(found), dtype)
    return np.concatenate([np.zeros(0, dtype), *(expanded(data, dtype) for data in found)])


def answer(buckets: int) -> Callable[[pa.Table], pa.Table]:
    """A function that marks the windows of one bucket that occur twice."""
    def mark(group: pa.Table) -> pa.Table:
        out = []
        for kind in np.unique(group.column("kind").to_numpy()).tolist():
            width = np.uint32 if kind == SHORT else np.uint64
            asked = joined(group, "prints", width, kind=kind, state=ASKED)
            prints = np.concatenate([asked, joined(group, "prints", width, kind=kind, state=WITNESS)])
            if kind == GAP:  # only an open gap, which is a witness, marks a closed one
                repeated = np.isin(asked, prints[len(asked):])
            else:
                order = np.argsort(prints)
                same = prints[order][1:] == prints[order][:-1]
                repeated = np.zeros(len(prints), bool)
                repeated[order] = np.append(False, same) | np.append(same, False)
                repeated = repeated[:len(asked)]
            texts, places = (np.concatenate([
                joined(group, name, width, kind=kind, state=ASKED)[repeated],
                joined(group, name, width, kind=kind, state=KNOWN)])
                for name, width in (("texts", np.int64), ("places", np.int32)))
            order = np.lexsort((places, texts))  # runs of one text compress well
            out += rows(texts[order] % buckets, kind, KNOWN, np.ones(len(texts), bool), prints[:0],
                        texts[order], places[order])
        return pa.Table.from_pylist(out, ENTRIES)
    return mark


class Marks:
    """Marked places of the texts of one bucket, by kind."""

    def __init__(self, table: pa.Table):
        self._of = {}
        for kind in (SHORT, SELECTED, GAP, REST):
            texts, places = joined(table, "texts", np.int64, kind=kind), joined(table, "places", np.int32, kind=kind)
            order = np.argsort(texts, kind="stable")
            self._of[kind] = texts[order], places[order]

    def places(self, kind: int, keys: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Marked places of a block of texts, counted from the start of the block."""
        texts, places = self._of[kind]
        lo, hi = np.searchsorted(texts, keys, "left"), np.searchsorted(texts, keys, "right")
        n = hi - lo
        at = np.arange(n.sum()) + np.repeat(lo - np.cumsum(n) + n, n)
        return np.unique(places[at] + np.repeat(offsets[:-1], n))


def repeated_windows(docs: DataFrame, windows: Windows, finish: Callable[..., list[pa.Array]],
                     fields: str, id_col: str = "doc_id", text_col: str = "text",
                     bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Find what repeats in all texts, and return ``finish``'s columns for each.

    ``finish(data, offsets, starts)`` gets the bytes of a block of texts, their
    offsets and the places, in symbols, where marked windows start; between two
    of them at most a window apart everything repeats.  Null texts are empty.
    Texts are known by a hash of id and content, so null and repeated ids are
    safe.  A bucket holds about ``bucket_bytes`` of text, or one longer text.
    """
    kind = dict(docs.dtypes)[id_col]
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    buckets = size // bucket_bytes + 1
    key = F.xxhash64(id_col, text_col)
    keyed = docs.select(F.pmod(key, F.lit(buckets)).alias("bucket"), key.alias("key"),
                        F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def ask(kind: int, length: int, places: np.ndarray, symbols: np.ndarray, offsets: np.ndarray,
            keys: np.ndarray, silent: np.ndarray | None = None) -> Iterator[dict]:
        text = np.searchsorted(offsets, places, "right") - 1
        inside = places + length <= offsets[text + 1]
        silent = np.zeros(inside.sum(), bool) if silent is None else silent[inside]
        places, text = places[inside], text[inside]
        prints = Fingerprints(symbols).windows(places, places + length)
        seconds = (prints >> np.uint64(32) if kind == SHORT
                   else Fingerprints(symbols, 1).windows(places, places + length))
        yield from entries(kind, prints, seconds, keys[text], places - offsets[text], silent, buckets)

    def keep(kind: int, places: np.ndarray, offsets: np.ndarray, keys: np.ndarray) -> Iterator[dict]:
        text = np.searchsorted(offsets, places, "right") - 1
        yield from rows(keys[text] % buckets, kind, KNOWN, np.ones(len(text), bool),
                        np.zeros(0, np.uint64), keys[text], places - offsets[text])

    def parts(column, keys: np.ndarray) -> Iterator[tuple]:
        data, offsets = text_bytes(column)
        for lo, hi in blocks(offsets):
            yield data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo], keys[lo:hi]

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, offsets, keys in parts(batch.column(3), batch.column(1).to_numpy()):
                symbols, offsets = windows.symbols(data, offsets)
                places = windows.sampled(offsets, windows.selected(symbols))
                yield pa.RecordBatch.from_pylist(
                    list(ask(SHORT, windows.short, places, symbols, offsets, keys)), ENTRIES)

    def possible(offsets: np.ndarray, selected: np.ndarray, short: np.ndarray) -> np.ndarray:
        sampled = windows.sampled(offsets, selected)
        marked = np.zeros(len(selected) + 1, bool)
        marked[short] = True
        return windows.possible(len(selected), sampled, marked[sampled])

    def narrowed(step: Callable[..., Iterator[dict]]) -> Callable[[pa.Table, pa.Table], pa.Table]:
        """A round over the texts of a bucket that have marks."""
        def run(texts: pa.Table, marks: pa.Table) -> pa.Table:
            known, out = Marks(marks), []
            for data, offsets, keys in parts(texts.column("text"), texts.column("key").to_numpy()):
                symbols, offsets = windows.symbols(data, offsets)
                short = known.places(SHORT, keys, offsets)
                if len(short):
                    out += keep(SHORT, short, offsets, keys)
                    selected = windows.selected(symbols)
                    out += step(known, symbols, offsets, keys, possible(offsets, selected, short), selected)
            return pa.Table.from_pylist(out, ENTRIES)
        return run

    def second(known: Marks, symbols, offsets, keys, possible, selected) -> Iterator[dict]:
        yield from ask(SELECTED, windows.length, np.flatnonzero(possible & selected), symbols, offsets, keys)

    def open_gaps(marked: np.ndarray, selected: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The selected places, each the end of a gap, and which gaps are open."""
        ends = np.flatnonzero(selected)
        far = len(selected) + windows.length
        around = np.concatenate([[-far], marked, [2 * far]])
        at = np.searchsorted(marked, ends)
        return ends, around[at + 1] - around[at] > windows.length

    def third(known: Marks, symbols, offsets, keys, possible, selected) -> Iterator[dict]:
        marked = known.places(SELECTED, keys, offsets)
        yield from keep(SELECTED, marked, offsets, keys)
        ends, is_open = open_gaps(marked, selected)
        # Gaps with a possible start that isn't selected itself.
        counts = np.cumsum(np.append(0, possible & ~selected))
        useful = np.diff(counts[ends], prepend=0) > 0
        text = np.searchsorted(offsets, ends, "right") - 1
        useful &= ends + windows.short <= offsets[text + 1]
        ends, is_open, text = ends[useful], is_open[useful], text[useful]
        prints = Fingerprints(symbols).windows(ends, ends + windows.short)
        bucket = (prints % np.uint64(buckets // COMPARING + 1)).astype(np.int64)
        witness, opened = np.zeros(len(ends), bool), np.flatnonzero(is_open)
        witness[opened[np.unique(prints[opened], return_index=True)[1]]] = True
        none = np.zeros(0, np.int64)
        yield from rows(bucket, GAP, WITNESS, witness, prints, none, none)
        yield from rows(bucket, GAP, ASKED, ~is_open, prints, keys[text], ends - offsets[text])

    def fourth(known: Marks, symbols, offsets, keys, possible, selected) -> Iterator[dict]:
        marked = known.places(SELECTED, keys, offsets)
        yield from keep(SELECTED, marked, offsets, keys)
        ends, is_open = open_gaps(marked, selected)
        use = is_open + 2 * (~is_open & np.isin(ends, known.places(GAP, keys, offsets)))
        inside = np.zeros(len(symbols), np.int8)
        if len(ends):
            inside[:ends[-1] + 1] = np.repeat(use, np.diff(ends, prepend=-1))
        starts = np.flatnonzero(possible & ~selected & (inside > 0))
        # What starts in a closed gap is covered already; it only bears witness for the open ones.
        yield from ask(REST, windows.length, starts, symbols, offsets, keys, inside[starts] == 2)

    def conclude(texts: pa.Table, marks: pa.Table) -> pa.Table:
        known, out, at = Marks(marks), [], 0
        for data, offsets, keys in parts(texts.column("text"), texts.column("key").to_numpy()):
            symbols, places = windows.symbols(data, offsets)
            starts = np.union1d(known.places(SELECTED, keys, places), known.places(REST, keys, places))
            columns = finish(data, offsets, covered(len(symbols), starts.astype(np.int64), windows.length))
            ids = texts.column("id").slice(at, len(keys)).combine_chunks()
            out.append(pa.Table.from_arrays([ids, *columns], names=names))
            at += len(keys)
        return pa.concat_tables(out)

    names = [id_col, *[field.split()[0] for field in fields.split(", ")]]
    texts = keyed.groupBy("bucket")
    marks = keyed.mapInArrow(first, ENTRIES_SQL)
    for step in (narrowed(second), narrowed(third), narrowed(fourth), conclude):
        marks = marks.groupBy("bucket").applyInArrow(answer(buckets), ENTRIES_SQL)
        marks = texts.cogroup(marks.groupBy("bucket")).applyInArrow(
            step, f"{id_col} {kind}, {fields}" if step is conclude else ENTRIES_SQL)
    return marks
