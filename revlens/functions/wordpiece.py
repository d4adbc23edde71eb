"""Word-piece encoding of texts and text pairs for the sequence models.

Pieces of a text: lower-case; decompose and drop combining marks (accents);
drop control characters; split on white space; make every punctuation
character and every CJK ideograph its own word; split each word left to
right into the longest vocabulary matches, continuations carrying ``##``.
A word with an unmatched position, or over 100 characters, is one
``[UNK]``.  Control tokens in the text (``[SEP]``) are ordinary text.

The per-word splitting runs in Python, inside an Arrow-batched iterator
UDF with the vocabulary broadcast once per executor and words memoised per
task, and so do the models' terms, for a whole batch at once.  Truncation, ``[CLS]``/``[SEP]`` framing, segments and
padding are Spark expressions; ``vectors`` does them too, and goes from texts to hashed terms in one step.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Iterator, Mapping
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .text import let

PAD, UNK, CLS, SEP = "[PAD]", "[UNK]", "[CLS]", "[SEP]"
MAX_WORD_CHARS = 100
# A vocabulary is broadcast to every executor; refuse anything far beyond
# the size of a real word-piece vocabulary.
MAX_VOCAB_ENTRIES = 2_000_000
_MEMO_LIMIT = 200_000
_MEMO_CHARS = 40

# Ship this module's code with the UDF so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PIECES_TYPE = T.StructType([
    T.StructField("ids", T.ArrayType(T.IntegerType())),
    T.StructField("n", T.IntegerType()),
    T.StructField("unknown", T.IntegerType()),
])


def _is_punctuation(ch: str) -> bool:
    cp = ord(ch)
    if 33 <= cp <= 47 or 58 <= cp <= 64 or 91 <= cp <= 96 or 123 <= cp <= 126:
        return True
    return unicodedata.category(ch).startswith("P")


def _is_cjk(cp: int) -> bool:
    return (0x4E00 <= cp <= 0x9FFF or 0x3400 <= cp <= 0x4DBF or 0x20000 <= cp <= 0x2A6DF
            or 0x2A700 <= cp <= 0x2B73F or 0x2B740 <= cp <= 0x2B81F or 0x2B820 <= cp <= 0x2CEAF
            or 0xF900 <= cp <= 0xFAFF or 0x2F800 <= cp <= 0x2FA1F)


def _is_space(ch: str) -> bool:
    return ch in " \t\n\r" or unicodedata.category(ch) in ("Zs", "Zl", "Zp")


def _is_control(ch: str) -> bool:
    if ch in "\t\n\r":
        return False
    return unicodedata.category(ch) in ("Cc", "Cf", "Cn", "Co", "Cs")


# For ASCII text the rules reduce to: drop control characters, then take runs
# of letters and digits, and each punctuation character on its own.
_ASCII_CONTROL = {c: None for c in [*range(0, 9), 11, 12, *range(14, 32), 127]}
_ASCII_WORDS = re.compile(r"[a-z0-9]+|[!-/:-@\[-`{-~]")


def basic_words(text: str) -> list[str]:
    """Normalised words of ``text`` before word-piece splitting."""
    if text.isascii():
        return _ASCII_WORDS.findall(text.lower().translate(_ASCII_CONTROL))
    return _basic_words_unicode(text)


# White space that separates words: tab, newline, carriage return and the
# space, line and paragraph separators (Unicode categories Zs, Zl, Zp).
_SPACE_SPLIT = re.compile("[ \t\n\r\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def _basic_words_unicode(text: str) -> list[str]:
    text = unicodedata.normalize("NFD", text.lower())
    out: list[str] = []
    for chunk in _SPACE_SPLIT.split(text):
        if not chunk:
            continue
        if chunk.isascii():
            out.extend(_ASCII_WORDS.findall(chunk.translate(_ASCII_CONTROL)))
        else:
            out.extend(_chunk_words(chunk))
    return out


def _chunk_words(text: str) -> list[str]:
    out: list[str] = []
    cur: list[str] = []
    for ch in text:
        cp = ord(ch)
        if cp == 0 or cp == 0xFFFD or _is_control(ch) or unicodedata.category(ch) == "Mn":
            continue
        if _is_space(ch):
            if cur:
                out.append("".join(cur))
                cur = []
        elif _is_punctuation(ch) or _is_cjk(cp):
            if cur:
                out.append("".join(cur))
                cur = []
            out.append(ch)
        else:
            cur.append(ch)
    if cur:
        out.append("".join(cur))
    return out


def word_pieces(word: str, vocab: Mapping[str, int], unk_id: int) -> list[int]:
    """Ids of the longest-match pieces of one word, or ``[unk_id]``."""
    if len(word) > MAX_WORD_CHARS:
        return [unk_id]
    ids: list[int] = []
    start = 0
    while start < len(word):
        end = len(word)
        found = None
        while start < end:
            piece = word[start:end] if start == 0 else "##" + word[start:end]
            found = vocab.get(piece)
            if found is not None:
                break
            end -= 1
        if found is None:
            return [unk_id]
        ids.append(found)
        start = end
    return ids


class PieceEncoder:
    """Splits texts into piece ids with a per-instance memo of seen words.

    A space always separates words, so what stands between two spaces is split
    by itself, and only once while the memo holds it.
    """

    def __init__(self, vocab: Mapping[str, int]):
        self.vocab = vocab
        self.unk = vocab[UNK]
        self.memo: dict[str, list[int]] = {}

    def _split(self, chunk: str) -> list[int]:
        ids = [i for word in basic_words(chunk) for i in word_pieces(word, self.vocab, self.unk)]
        if len(chunk) <= _MEMO_CHARS:
            if len(self.memo) >= _MEMO_LIMIT:
                self.memo.clear()
            self.memo[chunk] = ids
        return ids

    def pieces(self, text: str, most: int = sys.maxsize) -> list[int]:
        """Piece ids of ``text``; splitting may stop once ``most`` are found."""
        ids: list[int] = []
        known = self.memo.get
        for chunk in text.split(" ", most):
            found = known(chunk)
            ids += self._split(chunk) if found is None else found
            if len(ids) >= most:
                break
        return ids


def _split_texts(texts: pd.Series, enc: PieceEncoder, keep: int) -> tuple[list, pd.Series, pd.Series]:
    """First ``keep`` piece ids, piece count and ``[UNK]`` count of each text; nulls stay null.

    A text that occurs again in the batch, such as a description joined to many
    reviews, is split once.
    """
    # Not pd.factorize: it takes texts for equal that are the same up to a NUL character.
    coded = pa.array(texts, pa.string(), from_pandas=True).dictionary_encode()
    place = coded.indices.fill_null(-1).to_numpy()
    found = [enc.pieces(text) for text in coded.dictionary.to_pylist()]
    ids = [None if i < 0 else found[i][:keep] for i in place]
    n = [None if i < 0 else len(found[i]) for i in place]
    unknown = [p.count(enc.unk) for p in found]
    return ids, pd.array(n, dtype="Int32"), pd.array([None if i < 0 else unknown[i] for i in place], dtype="Int32")


def pieces(text: Column | str, vocab: Broadcast, keep: int) -> Column:
    """Struct ``(ids, n, unknown)``: the first ``keep`` piece ids of ``text``,
    the number of pieces and the number of ``[UNK]`` pieces (null for null text)."""

    @F.pandas_udf(PIECES_TYPE)
    def _pieces(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        enc = PieceEncoder(vocab.value)
        for texts in batches:
            ids, n, unknown = _split_texts(texts, enc, keep)
            yield pd.DataFrame({"ids": ids, "n": n, "unknown": unknown})

    return _pieces(F.col(text) if isinstance(text, str) else text)


def pair_pieces(first: Column | str, second: Column | str, vocab: Broadcast, keep: int) -> Column:
    """Struct ``(ids_a, n_a, ids_b, n_b)`` of the pieces of two texts, computed in one
    Arrow round trip (null members for null texts)."""

    @F.pandas_udf("ids_a array<int>, n_a int, ids_b array<int>, n_b int")
    def _pair(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        enc = PieceEncoder(vocab.value)
        for a, b in batches:
            (ids_a, n_a, _), (ids_b, n_b, _) = _split_texts(a, enc, keep), _split_texts(b, enc, keep)
            yield pd.DataFrame({"ids_a": ids_a, "n_a": n_a, "ids_b": ids_b, "n_b": n_b})

    return _pair(*(F.col(c) if isinstance(c, str) else c for c in (first, second)))


def _ints(values) -> Column:
    return F.array(*[F.lit(int(v)) for v in values]).cast("array<int>")


def _zeros(n: Column) -> Column:
    return F.array_repeat(F.lit(0), F.greatest(n, F.lit(0))).cast("array<int>")


def pack_single(p: Column, max_len: int, cls_id: int, sep_id: int) -> Column:
    """``[CLS]`` + first ``max_len - 2`` pieces + ``[SEP]``, zero-padded; segments all 0.

    A ``max_len`` of 1 holds ``[CLS]`` alone.
    """
    body = F.slice(p["ids"], 1, max(max_len - 2, 0))
    ids = F.slice(F.concat(_ints([cls_id]), body, _ints([sep_id])), 1, max_len)
    indices = F.concat(ids, _zeros(F.lit(max_len) - F.size(ids)))
    segments = F.array_repeat(F.lit(0), max_len).cast("array<int>")
    return F.struct(indices.alias("indices"), segments.alias("segments"))


def pack_pair(pa: Column | Mapping[str, Column], pb: Column | Mapping[str, Column], max_len: int, cls_id: int, sep_id: int) -> Column:
    """``[CLS] a [SEP] b [SEP]`` zero-padded to ``max_len``.

    With ``n = max_len - 3`` free places and piece counts ``a`` and ``b``, the
    first text keeps ``ka = min(a, max(n - b, ceil(n / 2)))`` pieces and the
    second ``kb = min(b, n - ka)``: the longer side loses pieces from its end,
    the second side on a tie.  Segment 1 marks the second text and its ``[SEP]``.
    A ``max_len`` below 3 holds the first of the three control tokens.
    """
    n = max(max_len - 3, 0)
    half = (n + 1) // 2
    a, b = pa["n"], pb["n"]
    ka = F.least(a, F.greatest(F.lit(n) - b, F.lit(half)))
    kb = F.least(b, F.lit(n) - ka)

    def body(ka: Column, kb: Column) -> Column:
        ids = F.concat(_ints([cls_id]), F.slice(pa["ids"], 1, ka), _ints([sep_id]),
                       F.slice(pb["ids"], 1, kb), _ints([sep_id]))
        indices = F.slice(F.concat(ids, _zeros(F.lit(max_len) - F.size(ids))), 1, max_len)
        segments = F.slice(F.concat(_zeros(ka + 2), F.array_repeat(F.lit(1), kb + 1).cast("array<int>"),
                                    _zeros(F.lit(max_len) - ka - kb - 3)), 1, max_len)
        return F.struct(indices.alias("indices"), segments.alias("segments"))

    return let([ka, kb], body)


def pack(df: DataFrame, piece_cols: list[str], specials: Mapping[str, int], max_len: int,
         out: str = "features") -> DataFrame:
    """Add struct ``out`` = ``(indices, segments)`` from one or two piece structs
    made by ``pieces``; a null piece struct gives a null encoding."""
    cls_id, sep_id = specials[CLS], specials[SEP]
    if len(piece_cols) == 1:
        pa = F.col(piece_cols[0])
        return df.withColumn(out, F.when(pa.isNotNull(), pack_single(pa, max_len, cls_id, sep_id)))
    pa, pb = F.col(piece_cols[0]), F.col(piece_cols[1])
    return df.withColumn(out, F.when(pa.isNotNull() & pb.isNotNull(),
                                     pack_pair(pa, pb, max_len, cls_id, sep_id)))


def encode(df: DataFrame, cols: list[str], vocab: Broadcast, specials: Mapping[str, int],
           max_len: int, out: str = "features") -> DataFrame:
    """Add struct column ``out`` = ``(indices, segments)`` encoding one text column
    or a pair of them (first, second).  Rows with a null text get a null encoding."""
    cls_id, sep_id = specials[CLS], specials[SEP]
    if len(cols) == 1:
        p = pieces(cols[0], vocab, max_len)
        tmp = df.withColumn("_pa", p)
        enc = F.when(F.col("_pa").isNotNull() & F.col("_pa.n").isNotNull(), pack_single(F.col("_pa"), max_len, cls_id, sep_id))
        return tmp.withColumn(out, enc).drop("_pa")
    if len(cols) == 2:
        tmp = df.withColumn("_pp", pair_pieces(cols[0], cols[1], vocab, max_len))
        pa, pb = ({"ids": F.col(f"_pp.ids_{side}"), "n": F.col(f"_pp.n_{side}")} for side in "ab")
        enc = F.when(pa["n"].isNotNull() & pb["n"].isNotNull(),
                     pack_pair(pa, pb, max_len, cls_id, sep_id))
        return tmp.withColumn(out, enc).drop("_pp")
    raise ValueError("encode takes one text column or a pair")


def _term_parts(ids: np.ndarray, segments: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tag (0, 1, or 2 for shared), left id (0 for none) and right id of all terms, and each row's number of terms."""
    used, none = ids != 0, np.zeros_like(ids[:, :1])
    before = np.hstack([none, ids[:, :-1]])
    paired = used & (before != 0) & (segments == np.hstack([none - 1, segments[:, :-1]]))
    shared = np.zeros(ids.size, bool)
    if segments.any():
        # An id of the first text counts as shared once, where it occurs first.
        keys = ids + np.arange(len(ids))[:, None] * (int(ids.max()) + 1)
        first = np.flatnonzero(used & (segments == 0))
        values, places = np.unique(keys.ravel()[first], return_index=True)
        shared[first[places[np.isin(values, keys[used & (segments == 1)])]]] = True
    kept = np.hstack([used, paired, shared.reshape(ids.shape)])
    tags = np.hstack([segments, segments, np.full_like(ids, 2)])[kept]
    left = np.hstack([np.zeros_like(ids), before, np.zeros_like(ids)])[kept]
    return tags, left, np.hstack([ids, ids, ids])[kept], kept.sum(axis=1)


def _term_texts(tags: np.ndarray, left: np.ndarray, right: np.ndarray) -> pa.Array:
    before = pc.if_else(pa.array(left != 0), pc.binary_join_element_wise(pa.array(left).cast(pa.string()), "", "_"), "")
    return pc.binary_join_element_wise(pa.array(["0:", "1:", "b:"]).take(pa.array(tags)), before,
                                       pa.array(right).cast(pa.string()), "")


def _batch_terms(features: pa.Array) -> pa.Array:
    """The terms of a batch of encodings of one length; null encodings stay null."""
    known = features.drop_null()
    if not len(known):
        return pa.nulls(len(features), pa.list_(pa.string()))
    ids, segments = (known.field(name).flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(known), -1)
                     for name in ("indices", "segments"))
    *parts, sizes = _term_parts(ids, segments)
    ends = np.concatenate([[0], sizes.cumsum()]).astype(np.int32)
    valid = features.is_valid().to_numpy(zero_copy_only=False)
    return pa.ListArray.from_arrays(pa.array(ends), _term_texts(*parts)).take(pa.array(np.cumsum(valid) - 1, mask=~valid))


def terms(features: Column | str) -> Column:
    """Terms of an encoding ``(indices, segments)``: each piece id with its segment (``0:2023``), each
    pair of adjacent ids of one segment (``0:2023_2017``), and ids that both segments hold (``b:2023``).

    Marked as not deterministic, so that Spark computes them once for each row: it
    would otherwise repeat the whole encoding inside every filter on a score.
    """
    def _terms(features: pa.Array) -> pa.Array:
        return _batch_terms(features)

    _terms.__annotations__ = {"features": pa.Array, "return": pa.Array}
    return F.arrow_udf(_terms, "array<string>").asNondeterministic()(features)


def _framed(texts: list[pa.Array], enc: PieceEncoder, specials: Mapping[str, int],
            max_len: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and segments of a batch of texts or pairs, one row each, as ``encode`` gives them."""
    sides = []
    for text in texts:
        coded = text.dictionary_encode()  # a description joined to many reviews is split once
        found = [enc.pieces(t, max_len)[:max_len] for t in coded.dictionary.to_pylist()]
        sizes = np.array([len(p) for p in found])
        flat = np.fromiter(chain.from_iterable(found), np.int64, sizes.sum())
        place = coded.indices.to_numpy()
        sides.append((flat, (sizes.cumsum() - sizes)[place][:, None], sizes[place][:, None]))
    free = max(max_len - 1 - len(sides), 0)
    kept = [np.minimum(sides[0][2], free)]
    if len(sides) == 2:
        kept = [np.minimum(sides[0][2], np.maximum(free - sides[1][2], (free + 1) // 2))]
        kept.append(np.minimum(sides[1][2], free - kept[0]))
    at, start = np.arange(max_len)[None, :], 1
    ids = np.zeros((len(texts[0]), max_len), np.int64)
    segments = np.zeros_like(ids)
    ids[:, 0] = specials[CLS]
    for segment, ((flat, first, _), size) in enumerate(zip(sides, kept)):
        end = start + size
        inside = (at >= start) & (at < end)
        ids[inside] = flat[(first + at - start)[inside]]
        ids[at == end] = specials[SEP]
        segments[(at >= start) & (at <= end)] = segment
        start = end + 1
    return ids, segments


def _buckets(terms: pa.Array, width: int) -> np.ndarray:
    """The place of each (ASCII) term in a vector of ``width``: the one that ``HashingTF`` gives it, by MurmurHash3."""
    def mixed(h: np.ndarray, *steps: tuple[int, int]) -> np.ndarray:
        for shift, factor in steps:
            h = (h ^ (h >> np.uint32(shift))) * np.uint32(factor)
        return h

    def turned(h: np.ndarray, by: int) -> np.ndarray:
        return (h << np.uint32(by)) | (h >> np.uint32(32 - by))

    sizes = pc.binary_length(terms).to_numpy()
    longest = (int(sizes.max()) + 3) // 4 * 4
    padded = pc.utf8_rpad(terms, width=longest, padding="\0")
    blocks = np.frombuffer(padded.buffers()[2], "<u4", len(terms) * longest // 4).reshape(len(terms), -1)
    h = np.full(len(terms), 42, np.uint32)
    for i in range(blocks.shape[1]):
        k = h ^ turned(blocks[:, i] * np.uint32(0xCC9E2D51), 15) * np.uint32(0x1B873593)
        whole = turned(k, 13) * np.uint32(5) + np.uint32(0xE6546B64)
        h = np.where(sizes >= 4 * i + 4, whole, np.where(sizes > 4 * i, k, h))
    h = mixed(h ^ sizes.astype(np.uint32), (16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1))
    return h.view(np.int32).astype(np.int64) % width


def _batch_vectors(ids: np.ndarray, segments: np.ndarray, width: int, known: np.ndarray) -> pa.Array:
    """Sparse vectors, in the fields of ``VectorUDT``, that count the hashed terms of each row that is ``known``."""
    tags, left, right, sizes = _term_parts(ids, segments)
    n = int(ids.max()) + 1
    place, distinct = pd.factorize((tags * n + left) * n + right)
    bucket = _buckets(_term_texts(distinct // (n * n), distinct // n % n, distinct % n), width)
    cells, counts = np.unique(np.repeat(np.arange(len(ids)), sizes) * width + bucket[place], return_counts=True)
    ends = pa.array(np.searchsorted(cells, np.arange(len(ids) + 1) * width).astype(np.int32))
    return pa.StructArray.from_arrays(
        [pa.array(np.zeros(len(ids), np.int8)), pa.array(np.full(len(ids), width, np.int32)),
         pa.ListArray.from_arrays(ends, pa.array((cells % width).astype(np.int32))),
         pa.ListArray.from_arrays(ends, pa.array(counts.astype(np.float64)))], ["type", "size", "indices", "values"],
        mask=pa.array(~known))


def vectors(texts: list[str], vocab: Broadcast, specials: Mapping[str, int], max_len: int, width: int) -> Column:
    """Hashed terms of one text column or a pair, as a sparse vector of ``width``.

    Equal to ``HashingTF`` over the ``terms`` of ``encode``, but each row goes to
    Python once and its terms never leave it as strings.  A null text gives null.
    Marked as not deterministic for the same reason as ``terms``.
    """
    def _vectors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        enc = PieceEncoder(vocab.value)
        for batch in batches:
            sides = batch.flatten()
            known = np.logical_and.reduce([side.is_valid().to_numpy(zero_copy_only=False) for side in sides])
            encoded = _framed([side.fill_null("") for side in sides], enc, specials, max_len)
            yield _batch_vectors(*encoded, width, known)

    _vectors.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(_vectors, VectorUDT()).asNondeterministic()(F.struct(*texts))
