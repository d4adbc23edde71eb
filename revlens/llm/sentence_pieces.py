"""Encoding and decoding texts with merge-type sentencepiece vocabularies.

A text starts as single characters.  An agenda holds every pair of neighbouring
symbols that together make a piece, ordered by the piece's score and then from
left to right; its first pair is merged until the agenda is empty.  Texts are cut
where no piece of the vocabulary reaches across, each distinct segment is encoded
once, and the sentencepiece library encodes the same segments as a check.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SPACE = "▁"
LONGEST_JOINT = 64       # characters of a segment that shares an agenda with others
BLOCK_CHARS = 1 << 20    # text encoded at a time
MEMO_SEGMENTS = 300_000
CHECKED_TOGETHER = 1000  # segments that the library encodes as one text
NONE = np.iinfo(np.int64).max


class PieceModel:
    """The pieces of a model file, and the merges that build them.

    Symbols are piece ids; a character that is no piece is its code point plus the
    size of the vocabulary, and is written as bytes in the end.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        self.library = SentencePieceProcessor(model_file=path)
        size = self.library.vocab_size()
        special = [i for i in range(size) if self.library.is_control(i) or self.library.is_unknown(i)]
        self._bytes = {self.library.id_to_piece(i): i for i in range(size) if self.library.is_byte(i)}
        plain = sorted(set(range(size)).difference(special, self._bytes.values()))
        if len(self._bytes) != 256 or any(map(self.library.is_unused, plain)):
            raise ValueError(f"{path}: needs a piece for each byte and no unused pieces")
        if self.library.normalize(" ﬁ  Å ") != f"{SPACE * 2}ﬁ{SPACE * 2}Å{SPACE}":
            raise ValueError(f"{path}: the model changes texts before it encodes them")
        pieces = {self.library.id_to_piece(i): i for i in plain}
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in pieces):
            raise ValueError(f"{path}: pieces reach across words")
        self.size = size
        merging = sorted({c for piece in pieces if len(piece) > 1 for c in piece} - {SPACE})
        self._segment = re.compile(f" *[{re.escape(''.join(merging))}]+| +|[^ ]")
        self._mark = next(c for c in map(chr, range(0xE000, 0xF900)) if c not in merging)
        self._characters = np.arange(size, size + 0x110000, dtype=np.int32)
        for piece, i in pieces.items():
            if len(piece) == 1:
                self._characters[ord(piece)] = i
        self._set_merges(pieces)

    def _set_merges(self, pieces: dict[str, int]) -> None:
        """Every pair of symbols that makes a piece, with the piece and its place by score."""
        symbols = {c: int(self._characters[ord(c)]) for piece in pieces for c in piece} | pieces
        scores = {i: self.library.get_score(i) for i in pieces.values()}
        place = {score: n for n, score in enumerate(sorted(set(scores.values()), reverse=True))}
        found = sorted((symbols[piece[:cut]] << 32 | symbols[piece[cut:]], place[scores[i]], i)
                       for piece, i in pieces.items() for cut in range(1, len(piece))
                       if piece[:cut] in symbols and piece[cut:] in symbols)
        self._pairs, self._places, self._merged = np.array([*found, (NONE, 0, 0)], np.int64).T.copy()
        self._by_pair = {pair: (n, i) for pair, n, i in found}

    def segments(self, text: str | None) -> list[str]:
        """Parts of a text that are encoded independently; null and empty texts have none."""
        return self._segment.findall(" " + text.replace(SPACE, " ")) if text else []

    def encode_segments(self, segments: list[str]) -> dict[str, bytes]:
        """The packed 32-bit ids of each segment, checked against the library."""
        short = [segment for segment in segments if len(segment) <= LONGEST_JOINT]
        long = [segment for segment in segments if len(segment) > LONGEST_JOINT]
        alone = [self._merge_alone(segment) for segment in long]
        symbols, sizes = self._merge_jointly(short)
        symbols = np.concatenate([symbols, *(np.array(merged, np.int32) for merged in alone)])
        ids, ends = self._written(symbols, np.concatenate([sizes, np.array([*map(len, alone)], np.int64)]))
        self._check(short + long, ids, ends)
        packed, ends = ids.tobytes(), (ends * ids.itemsize).tolist()
        return {segment: packed[lo:hi] for segment, lo, hi in zip(short + long, [0, *ends], ends)}

    def _check(self, segments: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        """Let the library encode the same segments, joined by a character that never merges."""
        mark = np.array([self._bytes[f"<0x{byte:02X}>"] for byte in self._mark.encode()], np.int32)
        starts = ends - np.diff(ends, prepend=0)
        for lo in range(0, len(segments), CHECKED_TOGETHER):
            part = segments[lo:lo + CHECKED_TOGETHER]
            expected = np.array(self.library.encode(self._mark + self._mark.join(part)), np.int32)
            first = starts[lo]
            before = np.repeat(starts[lo:lo + len(part)] - first, len(mark))
            own = np.insert(ids[first:ends[lo + len(part) - 1]], before, np.tile(mark, len(part)))
            if not np.array_equal(own, expected[1:]):  # the library puts a space before the text
                raise RuntimeError("the sentencepiece library encodes these segments in another way")

    def _written(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and ends of segments of symbols, with characters that are no pieces as UTF-8 bytes."""
        ends = np.cumsum(sizes)
        strange = np.flatnonzero(symbols >= self.size)
        if len(strange):
            spelled = [[self._bytes[f"<0x{byte:02X}>"] for byte in chr(code).encode()]
                       for code in (symbols[strange] - self.size).tolist()]
            more = np.zeros(len(symbols) + 1, np.int64)
            more[strange + 1] = [len(byte_ids) - 1 for byte_ids in spelled]
            more = np.cumsum(more)
            ends = ends + more[ends]
            symbols = np.repeat(symbols, np.diff(more, append=more[-1])[:len(symbols)] + 1)
            symbols[symbols >= self.size] = np.concatenate(spelled)
        return symbols.astype(np.int32), ends

    def _merge_alone(self, segment: str) -> list[int]:
        """Merge one segment of any length, with its agenda in a heap."""
        symbols = [int(self._characters[ord(c)]) for c in segment.replace(" ", SPACE)]
        after, before = [*range(1, len(symbols)), -1], [*range(-1, len(symbols) - 1)]
        agenda = []

        def offer(left: int) -> None:
            if left >= 0 and after[left] >= 0:
                pair = symbols[left] << 32 | symbols[after[left]]
                if pair in self._by_pair:
                    place, piece = self._by_pair[pair]
                    heapq.heappush(agenda, (place, left, pair, piece))

        for left in range(len(symbols)):
            offer(left)
        while agenda:
            _, left, pair, piece = heapq.heappop(agenda)
            right = after[left]
            if symbols[left] < 0 or right < 0 or symbols[left] << 32 | symbols[right] != pair:
                continue  # one of the two has been merged meanwhile
            symbols[left], symbols[right], after[left] = piece, -1, after[right]
            if after[left] >= 0:
                before[after[left]] = left
            offer(before[left])
            offer(left)
        return [symbol for symbol in symbols if symbol >= 0]

    def _offers(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place on the agenda (NONE if they make no piece) and merged piece of pairs of symbols."""
        pairs = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[at] == pairs, self._places[at], NONE), self._merged[at]

    def _merge_jointly(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Merge many short segments at once: each step takes the first pair of every segment's agenda.

        Returns the symbols of all segments in a row and how many each has.
        """
        text = "".join(segments).replace(" ", SPACE)
        symbols = self._characters[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
        owner = np.repeat(np.arange(len(segments)), [len(segment) for segment in segments])
        places = np.full(len(symbols), NONE)
        pieces = np.zeros(len(symbols), np.int64)

        def offer(left: np.ndarray) -> None:
            left = left[(left >= 0) & (left < len(symbols))]
            places[left] = NONE
            left = left[left + 1 < len(symbols)]
            left = left[owner[left] == owner[left + 1]]
            places[left], pieces[left] = self._offers(symbols[left], symbols[left + 1])

        done_symbols, done_owner = [], []
        offer(np.arange(len(symbols)))
        while len(symbols):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            sizes = np.diff(starts, append=len(symbols))
            first = np.minimum.reduceat(places, starts)
            heads = np.flatnonzero((places == np.repeat(first, sizes)) & (places != NONE))
            heads = heads[np.diff(owner[heads], prepend=-1) != 0]  # the leftmost of equals
            keep = np.repeat(first != NONE, sizes)
            done_symbols.append(symbols[~keep])
            done_owner.append(owner[~keep])
            symbols[heads] = pieces[heads]
            keep[heads + 1] = False
            heads = np.cumsum(keep)[heads] - 1
            symbols, owner, places, pieces = symbols[keep], owner[keep], places[keep], pieces[keep]
            offer(np.concatenate([heads - 1, heads]))
        owner = np.concatenate([owner, *done_owner])
        order = np.argsort(owner, kind="stable")
        return np.concatenate([symbols, *done_symbols])[order], np.bincount(owner, minlength=len(segments))


@lru_cache(maxsize=1)
def piece_model(path: str) -> PieceModel:
    """The model of a file, kept for the life of the Python worker."""
    return PieceModel(path)


def _encoded_blocks(texts: list[str | None], model: PieceModel, memo: dict[str, bytes]) -> Iterator[list[bytes]]:
    """Packed ids of texts, in blocks of about ``BLOCK_CHARS`` characters."""
    lo = 0
    while lo < len(texts):
        hi, chars = lo, 0
        while hi < len(texts) and chars < BLOCK_CHARS:
            chars += len(texts[hi] or "")
            hi += 1
        segments = [model.segments(text) for text in texts[lo:hi]]
        new = list(set().union(*segments).difference(memo))
        memo.update(model.encode_segments(new))
        yield [b"".join([memo[segment] for segment in text]) for text in segments]
        for segment in new[max(0, MEMO_SEGMENTS - len(memo) + len(new)):]:
            del memo[segment]
        lo = hi


def encode_texts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The piece ids of every whole text, and the text they decode to.

    Returns (``id_col``, ids as an array of integers, decoded), one row per input
    row, without begin or end ids.  Ids equal those of the sentencepiece library,
    which also decodes them; the character ``▁`` comes back as a space.  Null and
    empty texts have no ids and decode to an empty text, repeated rows are encoded
    as often as they occur, an empty table gives an empty result, and other columns
    are not read.  The model must be of the merge type with byte pieces, and must
    neither change texts nor hold pieces that reach across words.
    """
    kind = dict(docs.dtypes)[id_col]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, memo = piece_model(model_file), {}
        for batch in batches:
            row = 0
            for packed in _encoded_blocks(batch.column(1).to_pylist(), model, memo):
                ids = np.frombuffer(b"".join(packed), np.int32)
                ends = np.cumsum([0, *map(len, packed)]) // 4
                flat = ids.tolist()
                decoded = model.library.decode([flat[lo:hi] for lo, hi in zip(ends, ends[1:])])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(packed)),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)),
                     pa.array(decoded, pa.string())], [id_col, "ids", "decoded"])
                row += len(packed)

    return docs.select(id_col, text_col).mapInArrow(encode, f"{id_col} {kind}, ids array<int>, decoded string")
