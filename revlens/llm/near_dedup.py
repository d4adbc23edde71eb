"""Near-duplicate texts by improved consistent weighted sampling.

A text is its set of five-word shingles, each weighted by how often it occurs in
the text and how rare its words are in the corpus.  A consistent weighted sample
of two texts agrees with the probability of their weighted Jaccard similarity.
Texts that agree on a whole band of samples are candidates.  Every candidate pair
that is not yet linked by way of others is judged by its exact similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import workspace
from revlens.llm.components import connected_components
from revlens.llm.text import Fingerprints, blocks, mix, text_bytes, word_bounds
from revlens.llm.vector_dedup import local_hubs

SHINGLE = 5
BANDS = 12
BAND_ROWS = 4
RAREST = 1_000  # a word in fewer than one text in so many counts as being in one in so many
PAIR_ROWS = 256
BLOCK_BYTES = 1 << 21  # texts compared with each other at once
ROW_BYTES = 1 << 11  # what a text counts in a block besides its length
COLUMNS = 1 << 11
BITMAP = 1 << 15  # bits in one of Spark's bitmaps
BITMAPS = 1 << 11  # 8 MB in all
ID_BITS = 16
SAMPLE_BYTES = 1 << 18  # texts sampled at once, few enough for a processor's cache


def word_prints(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A fingerprint of every word, and the number of words before each text."""
    starts, ends, first = word_bounds(data, offsets)
    return Fingerprints(data).windows(starts, ends), first


def common_words(docs: DataFrame, text_col: str) -> tuple[np.ndarray, np.ndarray, int]:
    """Fingerprints and inverse document frequencies of common words, over all texts.

    A word is common if at least one text in ``RAREST`` holds it, so there are at
    most ``RAREST`` times as many as an average text has distinct words, however
    large the corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(0))
            once = []
            for lo, hi in blocks(offsets):
                words, first = word_prints(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])
                text = np.repeat(np.arange(hi - lo), np.diff(first))
                order = np.argsort(words, kind="stable")
                words, text = words[order], text[order]
                once.append(words[np.append(True, (words[1:] != words[:-1]) | (text[1:] != text[:-1]))
                                  [:len(words)]])
            words, counts = np.unique(np.concatenate(once or [np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])

    total = docs.count()
    found = (docs.select(text_col).mapInArrow(count, "word long, n long").groupBy("word")
             .agg(F.sum("n").alias("n")).where(F.col("n") * RAREST >= total).toArrow())
    words = found.column("word").to_numpy().view(np.uint64)
    order = np.argsort(words)
    return words[order], np.log1p(total / found.column("n").to_numpy()[order]), total


def shingles(data: np.ndarray, offsets: np.ndarray, common: tuple[np.ndarray, np.ndarray, int]
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, shingle, weight) of each distinct shingle, ordered by text and shingle.

    A weight is the shingle's count times the mean inverse frequency of its words.
    A text of fewer than ``SHINGLE`` words is one shingle.
    """
    words, first = word_prints(data, offsets)
    known, rarity, _ = common
    weights = np.full(len(words), np.log1p(RAREST))
    if len(known):
        at = np.minimum(np.searchsorted(known, words), len(known) - 1)
        weights = np.where(known[at] == words, rarity[at], weights)
    sums = np.concatenate([[0.0], np.cumsum(weights)])
    counts = np.diff(first)
    size = np.minimum(counts, SHINGLE)
    n = np.where(counts > 0, counts - size + 1, 0)
    text = np.repeat(np.arange(len(counts)), n)
    starts = np.arange(n.sum()) + np.repeat(first[:-1] - np.cumsum(n) + n, n)
    ends = starts + size[text]
    prints = Fingerprints(words).windows(starts, ends)
    weights = np.round((sums[ends] - sums[starts]) / size[text], 6)
    order = np.lexsort((prints, text))
    text, prints, weights = text[order], prints[order], weights[order]
    new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (prints[1:] != prints[:-1]))[:len(text)])
    return text[new], prints[new], np.add.reduceat(weights, new) if len(new) else weights


@lru_cache(maxsize=1)
def _gamma() -> tuple[np.ndarray, ...]:
    """A table of draws from the Gamma(2, 1) distribution, with inverses and logarithms."""
    draws = np.random.default_rng(29).gamma(2.0, 1.0, 1 << 16)
    return tuple(x.astype(np.float32) for x in (draws, 1 / draws, np.log(draws)))


def samples(text: np.ndarray, prints: np.ndarray, weights: np.ndarray, seeds: range) -> np.ndarray:
    """One consistent weighted sample of each text per seed; rows follow the texts that occur."""
    starts = np.flatnonzero(np.append(True, text[1:] != text[:-1])[:len(text)])
    sizes = np.diff(np.append(starts, len(text)))
    gamma, inverse, log_gamma = _gamma()
    logs, out = np.log(weights).astype(np.float32), np.empty((len(starts), len(seeds)), np.uint64)
    for column, seed in enumerate(seeds):
        bits = (prints ^ np.uint64(0x9E3779B97F4A7C15 * (seed + 1) & (1 << 64) - 1)) * np.uint64(0xBF58476D1CE4E5B9)
        bits ^= bits >> np.uint64(32)
        bits *= np.uint64(0x94D049BB133111EB)
        rate = (bits >> np.uint64(48)).view(np.int64)
        shift = (bits >> np.uint64(8) & np.uint64(0xFFFFFF)).astype(np.float32)
        shift *= np.float32(2.0 ** -24)
        level = np.floor(logs * inverse[rate] + shift)
        order = log_gamma[(bits >> np.uint64(32) & np.uint64(0xFFFF)).view(np.int64)]
        order -= gamma[rate] * (level - shift + np.float32(1))
        best = np.flatnonzero(order == np.repeat(np.minimum.reduceat(order, starts), sizes))
        best = best[np.searchsorted(best, starts)]
        out[:, column] = mix(prints[best] ^ level[best].astype(np.int64).view(np.uint64))
    return out


def signatures(data: np.ndarray, offsets: np.ndarray, common: tuple) -> list[np.ndarray | None]:
    """The band keys of each text, then 16 bits of each sample, four to a number; None without words."""
    out: list[np.ndarray | None] = [None] * (len(offsets) - 1)
    text, prints, weights = shingles(data, offsets, common)
    if len(text):
        drawn = samples(text, prints, weights, range(BANDS * BAND_ROWS)).reshape(-1, BANDS, BAND_ROWS)
        keys = np.zeros(drawn.shape[:2], np.uint64)
        for row in range(BAND_ROWS):
            keys = mix(keys * np.uint64(31) + drawn[:, :, row])
        bits = (drawn & np.uint64(0xFFFF)).astype("<u2").reshape(len(drawn), -1).view("<i8")
        for row, key in zip(np.unique(text), np.hstack([keys.view(np.int64), bits])):
            out[row] = key
    return out


def agreeing_samples(a: Column, b: Column) -> Column:
    """How many samples of two signatures agree."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y)), F.lit(0), lambda n, x: n + sum(
        (F.shiftrightunsigned(x, 16 * i).bitwiseAND(F.lit(0xFFFF)) == 0).cast("int") for i in range(4)))


def least_agreement(threshold: float, deviations: float = 4.5) -> float:
    """The number of samples that texts of this similarity share, less some standard deviations.

    A pair at the threshold falls below with a chance of about 1 in 50,000, a
    hundredth of its chance to share no band at all.
    """
    n = BANDS * BAND_ROWS
    return n * threshold - deviations * (n * threshold * (1 - threshold)) ** 0.5


def similarity(a, b, common: tuple) -> np.ndarray:
    """Weighted Jaccard similarity of the texts of two columns, row by row; 0 without words."""
    sides = [shingles(*text_bytes(column), common) for column in (a, b)]
    totals = [np.bincount(text, weights, len(a)) for text, _, weights in sides]
    text, prints, weights = (np.concatenate(x) for x in zip(*sides))
    order = np.lexsort((prints, text))
    text, prints, weights = text[order], prints[order], weights[order]
    both = np.flatnonzero((text[1:] == text[:-1]) & (prints[1:] == prints[:-1]))
    shared = np.bincount(text[both], np.minimum(weights[both], weights[both + 1]), len(a))
    return shared / np.maximum(totals[0] + totals[1] - shared, 1e-12)


def similarities(a, b, common: tuple) -> np.ndarray:
    """Weighted Jaccard similarity of each text of ``a`` (rows) with each of ``b`` (columns).

    A shingle's weights are cut into steps, so that the smaller of two weights is
    the sum of the steps both texts reach, and a matrix product adds these up.
    """
    sides = [shingles(*text_bytes(column), common) for column in (a, b)]
    totals = [np.bincount(text, weights, len(column)) for (text, _, weights), column in zip(sides, (a, b))]
    second = np.repeat([False, True], [len(side[0]) for side in sides])
    text, prints, weights = (np.concatenate(x) for x in zip(*sides))
    order = np.lexsort((weights, prints))
    text, prints, weights, second = text[order], prints[order], weights[order], second[order]
    new = np.append(True, prints[1:] != prints[:-1])[:len(prints)]
    step = new | np.append(True, weights[1:] != weights[:-1])[:len(prints)]
    heights = np.where(new, weights, weights - np.append(0, weights[:-1]))[step]
    last = np.cumsum(step) - 1
    first = last[new][np.cumsum(new) - 1]
    reached = last - first + 1
    entry = np.repeat(np.arange(len(text)), reached)
    column = np.arange(len(entry)) - np.repeat(np.cumsum(reached) - reached - first, reached)
    text, second = text[entry], second[entry]
    both = np.isin(np.arange(len(heights)), column[second]) & np.isin(np.arange(len(heights)), column[~second])
    shared = np.zeros((len(a), len(b)))
    order = np.argsort(column, kind="stable")
    order = order[both[column[order]]]
    text, second, column, heights = text[order], second[order], (np.cumsum(both) - 1)[column[order]], heights[both]
    for lo in range(0, len(heights), COLUMNS):
        part = slice(*np.searchsorted(column, (lo, lo + COLUMNS)))
        left, right = (np.zeros((n, COLUMNS)) for n in shared.shape)
        row, at, other = text[part], column[part] - lo, second[part]
        left[row[~other], at[~other]] = heights[lo + at[~other]]
        right[row[other], at[other]] = 1
        shared += left @ right.T
    return shared / np.maximum(totals[0][:, None] + totals[1] - shared, 1e-12)


def texts_of(text: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts whose id occurs in a stored table of ids.

    Few texts have candidates.  A broadcast bitmap of hashed ids, of bounded size,
    drops nearly all other texts before any are shuffled; the join drops the rest.
    """
    n = min(BITMAPS, ids.count() * ID_BITS // BITMAP + 1)
    slot = F.pmod(F.xxhash64("id"), F.lit(n * BITMAP))
    part, bit = F.floor(slot / BITMAP), slot % BITMAP
    # Dealt by part first, so that ids are shuffled and not half-filled bitmaps.
    bitmaps = (ids.select(part.alias("part"), bit.alias("bit")).repartition("part")
               .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")))
    byte = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    likely = (text.withColumn("part", part).join(F.broadcast(bitmaps), "part")
              .where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(text.columns))
    # Spark would move a semi-join below the filter, and so shuffle all texts.
    return likely.join(ids.distinct(), "id")


def links_between(spark: SparkSession, members: DataFrame, text: DataFrame, common, threshold: float) -> DataFrame:
    """Links (a, b) that join the groups of texts which agree on a band and are near.

    ``members`` has rows (band, key, rep, size, group), ``text`` the texts by id, and
    ``common`` is a broadcast of the common words.  Texts of one group are not
    compared: a group larger than a block has blocks of its own, which meet only
    other groups.  Each pair of blocks gives at most one link per text.
    """
    bucket = ["band", "key"]
    mixed = members.groupBy(*bucket).agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high")
    members = workspace.materialize(spark, members.join(mixed.select(*bucket), bucket), "unlinked_texts")
    sizes = members.groupBy(*bucket, "group").agg(F.sum(F.col("size") + ROW_BYTES).alias("bytes"))
    large = F.col("bytes") > BLOCK_BYTES
    shared_blocks = sizes.where(~large).groupBy(*bucket).agg(F.ceil(F.sum("bytes") / BLOCK_BYTES).alias("n"))
    block = F.when(large, F.xxhash64("group", F.pmod(F.xxhash64("rep"), F.ceil(F.col("bytes") / BLOCK_BYTES)))
                   ).otherwise(F.pmod(F.xxhash64("group"), F.col("n")))
    packed = workspace.materialize(
        spark, members.join(sizes, [*bucket, "group"]).join(shared_blocks, bucket, "left")
        .select(*bucket, "rep", "group", F.when(large, F.col("group")).alias("sole"), block.alias("block"))
        .join(texts_of(text, members.select(F.col("rep").alias("id"))), F.col("rep") == F.col("id"))
        .groupBy(*bucket, "sole", "block").agg(F.collect_list(F.struct("group", "text")).alias("texts")), "text_blocks")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch.column("texts"), batch.column("texts2")):
                groups = pa.concat_arrays([side.values.field("group") for side in (left, right)]).dictionary_encode()
                codes = groups.indices.to_numpy().astype(np.int64)
                a, b = codes[:len(left)], codes[len(left):]
                close = similarities(left.values.field("text"), right.values.field("text"), common.value) >= threshold
                hubs = np.concatenate(local_hubs(close & (a[:, None] != b), a, b))
                ends = np.unique(np.stack([codes, hubs])[:, codes != hubs], axis=1)
                yield pa.RecordBatch.from_arrays([groups.dictionary.take(pa.array(end)) for end in ends], ["a", "b"])

    kind = dict(members.dtypes)["group"]
    other = packed.select(*bucket, *[F.col(c).alias(c + "2") for c in ("sole", "block", "texts")])
    return (packed.join(other, bucket).where("block <= block2 and coalesce(sole <> sole2, true)")
            .repartition(F.xxhash64(*bucket, "block", "block2")).select("texts", "texts2")
            .mapInArrow(compare, f"a {kind}, b {kind}"))


def near_duplicates(spark: SparkSession, docs: DataFrame, threshold: float = 0.8,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group texts whose weighted Jaccard similarity is at least ``threshold``.

    Returns one row per input row: (``id_col``, group_id, kept), where group_id is
    the smallest id reachable by links and kept marks that row.  Equal texts are
    grouped without comparison.  Null, empty and blank texts stay alone, and rows
    with a null id are left out.  Texts that agree on a band are first paired with
    two leaders picked anew in each band, which joins most groups by few pairs; pairs
    whose samples rule out the threshold are dropped before their texts are read.
    Then all other pairs of a band whose texts are still in different groups are
    compared in blocks.
    """
    common = common_words(docs, text_col)
    shared = spark.sparkContext.broadcast(common)

    def sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            data, offsets = text_bytes(column)
            yield pa.array([keys for lo, hi in blocks(offsets, SAMPLE_BYTES) for keys in signatures(
                data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo], shared.value)],
                pa.list_(pa.int64()))

    sign.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    signed = workspace.materialize(spark, docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.md5(text_col).alias("digest"),
        F.octet_length(text_col).cast("long").alias("size"),
        F.arrow_udf(sign, "array<bigint>")(F.col(text_col)).alias("signature")), "signatures")
    signed = signed.withColumns({"bands": F.slice("signature", 1, BANDS), "samples": F.slice("signature", BANDS + 1, BANDS)})
    texts = (signed.where("bands is not null").groupBy("digest")
             .agg(F.min("id").alias("rep"), F.first("bands").alias("bands"), F.first("samples").alias("samples"),
                  F.first("size").alias("size")))
    banded = texts.select("rep", "size", F.posexplode("bands").alias("band", "key"))
    draw = F.xxhash64("rep", "band")
    # Stored, so that a band key with many texts can be split in the joins below.
    leaders = workspace.materialize(spark, banded.groupBy("band", "key")
                                    .agg(F.min_by("rep", draw).alias("one"), F.max_by("rep", draw).alias("two"),
                                         F.count("*").alias("n"))
                                    .where("one <> two"), "band_leaders")
    pairs = (banded.join(leaders, ["band", "key"])
             .select("rep", F.explode(F.array("one", "two")).alias("leader")).where("rep <> leader")
             .select(F.least("rep", "leader").alias("a"), F.greatest("rep", "leader").alias("b")).distinct())
    drawn = texts.select("rep", "samples")
    pairs = (pairs.join(drawn.select(F.col("rep").alias("a"), F.col("samples").alias("of_a")), "a")
             .join(drawn.select(F.col("rep").alias("b"), F.col("samples").alias("of_b")), "b")
             .where(agreeing_samples(F.col("of_a"), F.col("of_b")) >= least_agreement(threshold)).select("a", "b"))
    pairs = workspace.materialize(spark, pairs, "candidate_pairs")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, len(batch), PAIR_ROWS):
                part = batch.slice(lo, PAIR_ROWS)
                close = similarity(part.column(2), part.column(3), shared.value) >= threshold
                yield part.select(["a", "b"]).filter(pa.array(close))

    text = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = dict(signed.dtypes)["id"]
    paired = texts_of(text, pairs.select(F.explode(F.array("a", "b")).alias("id")))
    links = (pairs.join(paired.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
             .join(paired.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
             .select("a", "b", "text_a", "text_b").mapInArrow(verify, f"a {kind}, b {kind}"))
    groups = connected_components(spark, links)
    unled = (banded.join(leaders.where("n > 3"), ["band", "key"]).where("rep <> one and rep <> two")
             .join(groups, F.col("rep") == F.col("id"), "left")
             .select("band", "key", "rep", "size", F.coalesce("component", "rep").alias("group")))
    joined = connected_components(spark, links_between(spark, unled, text, shared, threshold))
    joined = joined.select(F.col("id").alias("component"), F.col("component").alias("joined"))
    members = (texts.select("digest", "rep").join(groups, F.col("rep") == F.col("id"), "left")
               .select("digest", F.coalesce("component", "rep").alias("component"))
               .join(joined, "component", "left").select("digest", F.coalesce("joined", "component").alias("group")))
    group = F.when(F.col("bands").isNull(), F.col("id")).otherwise(F.coalesce("group", "id"))
    return (signed.join(members, "digest", "left")
            .select(F.col("id").alias(id_col), group.alias("group_id"), (group == F.col("id")).alias("kept")))
