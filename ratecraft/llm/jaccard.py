"""Exact join of near-equal texts by the Jaccard similarity of their word 5-grams.

Texts with equal shingle sets form a class, and classes are joined:

- Shingles are ordered from rare to frequent. Two sets that are similar enough
  share a shingle among the first fifth of each (its prefix).
- Light (small) sets enumerate the fixed-size subsets, pairs of shingles, of a
  prefix one longer; similar sets share such a pair. Heavy (large) sets post
  single shingles, and each inverted list is scanned.
- The size that parts light from heavy is the one with the lowest expected
  cost, from the number of sets of each size and the length of the lists.

A list is first checked as a chain and a star, which joins copies in time linear
in its length. Only pairs that are still apart after that are compared one by one,
so groups of many copies never produce all their pairs and no link is lost.

Every class has a sketch: a bitmap in which each shingle flips one bit. Two sketches
differ in no more bits than the sets differ in shingles, so pairs whose sketches
differ too much are passed over, and never a similar pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratecraft.llm import text
from ratecraft.llm.graph import components
from ratecraft.llm.tables import RunTables

SHINGLE = 5
PERCENT = 80
#: A shingle in at least this many texts counts as frequent.
FREQUENT = 8
#: Most frequent shingles whose rank is known to all tasks. It bounds the broadcast and only affects the order.
FREQUENT_KNOWN = 1 << 21
#: Share of the shingles, those first in the order of hashes, that are counted. Others rarely come into a prefix.
_COUNTED = 1.0
_SMALL = 64
_TRIED = 8
_FILTER_BITS = 26
#: Bits of a packed list that hold how many lists it stands for.
_MANY_BITS = 20
_SKETCH = [f"s{k}" for k in range(8)]
_TOKEN_BITS = 47
_TOKEN = np.uint64((1 << _TOKEN_BITS) - 1)


def _sets(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct shingles, ascending, and their offsets by row."""
    data = text.LOWER[data]
    starts, ends, words = text.runs(data, bounds, text.NOT_SPACE)
    hashed = text.hashes(data, starts, ends)
    keys, at = text.windows(hashed, words, SHINGLE)
    rows = text.owners(words)[at]
    count = np.diff(words)
    short = np.flatnonzero((count > 0) & (count < SHINGLE))
    whole = hashed[words[short]]
    for k in range(1, SHINGLE - 1):
        more = count[short] > k
        whole[more] = whole[more] * np.uint64(31) + hashed[words[short][more] + k]
    keys = np.concatenate([keys, text.mix(whole + count[short].astype(np.uint64))])
    rows = np.concatenate([rows, short]).astype(np.uint64)
    packed = np.sort((rows << np.uint64(52)) | (keys >> np.uint64(64 - _TOKEN_BITS)))
    if len(packed):
        packed = packed[np.r_[True, packed[1:] != packed[:-1]]]
    return packed & _TOKEN, np.searchsorted(packed >> np.uint64(52), np.arange(len(bounds)).astype(np.uint64))


def _fingerprints(tokens: np.ndarray, sets: np.ndarray) -> np.ndarray:
    total = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(text.mix(tokens + np.uint64(1)), out=total[1:])
    return text.mix(total[sets[1:]] - total[sets[:-1]] + np.diff(sets).astype(np.uint64)).view(np.int64)


def _sketches(tokens: np.ndarray, sets: np.ndarray) -> np.ndarray:
    """A row of 64-bit words per set; each shingle flips one of their bits."""
    bits, rows = 64 * len(_SKETCH), len(sets) - 1
    slot = (text.mix(tokens + np.uint64(2)) % np.uint64(bits)).astype(np.int64)
    flips = np.bincount(text.owners(sets) * bits + slot, minlength=rows * bits) & 1
    return np.packbits(flips.astype(np.uint8)).view(np.int64).reshape(rows, len(_SKETCH))


def _class_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per text with its set's size, class and sketch."""
    for batch in batches:
        parts = []
        for _, data, bounds in text.pieces(batch.column(1)):
            tokens, sets = _sets(data, bounds)
            parts.append((np.diff(sets), _fingerprints(tokens, sets), _sketches(tokens, sets)))
        if parts:
            counts, classes, sketches = (np.concatenate(x) for x in zip(*parts))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts.astype(np.int64)), pa.array(classes, mask=counts == 0), *(pa.array(x) for x in sketches.T)],
                ["doc_id", "n_shingles", "class_id", *_SKETCH],
            )


def _new_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Shingles, offsets and classes of a task's texts (the first column), each class once; its copies are left empty."""
    seen: set[int] = set()
    for batch in batches:
        for _, data, bounds in text.pieces(batch.column(0)):
            tokens, sets = _sets(data, bounds)
            classes, size = _fingerprints(tokens, sets), np.diff(sets)
            new = np.array([not (c in seen or seen.add(c)) for c in classes.tolist()], bool)
            yield tokens[np.repeat(new, size)], np.r_[0, np.cumsum(np.where(new, size, 0))], classes


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles to count, once for each text that has them."""
    for tokens, _, _ in _new_sets(batches):
        yield pa.RecordBatch.from_arrays([pa.array(tokens[tokens < np.uint64(_COUNTED * (1 << _TOKEN_BITS))].view(np.int64))], ["token"])


def _needed(n: np.ndarray) -> np.ndarray:
    """The least overlap of a set of n shingles with any similar set."""
    return -(-PERCENT * n // 100)


def _postings(tokens: np.ndarray, sets: np.ndarray, frequent: tuple[np.ndarray, np.ndarray], light: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of every set's list entries and the row of each key."""
    rows = text.owners(sets).astype(np.uint64)
    ranks = np.zeros(len(tokens), np.uint64)
    known, levels = frequent
    if len(known):
        place = np.minimum(np.searchsorted(known, tokens), len(known) - 1)
        ranks = np.where(known[place] == tokens, levels[place], 0).astype(np.uint64)
    ordered = np.sort((rows << np.uint64(52)) | (ranks << np.uint64(_TOKEN_BITS)) | tokens) & _TOKEN
    size = np.diff(sets)
    prefix = size - _needed(size) + 1
    # A light set can be similar to a heavy one, so the larger light sets also post single shingles.
    single = np.where(size * 100 >= PERCENT * light, prefix, 0) * (size > 0)
    at = np.repeat(sets[:-1] - np.r_[0, np.cumsum(single)[:-1]], single) + np.arange(single.sum())
    keys, owner = [text.mix(ordered[at])], [np.repeat(np.arange(len(size)), single)]
    few = np.flatnonzero((size > 1) & (size <= light))
    for length in np.unique(np.minimum(prefix[few] + 1, size[few])):
        of = few[np.minimum(prefix[few] + 1, size[few]) == length]
        i, j = np.triu_indices(length, 1)
        held = ordered[sets[of][:, None] + np.arange(length)]
        a, b = held[:, i], held[:, j]
        keys.append(text.mix(np.minimum(a, b) * np.uint64(0x9E3779B97F4A7C15) + np.maximum(a, b) + np.uint64(1)).ravel())
        owner.append(np.repeat(of, len(i)))
    return np.concatenate(keys).view(np.int64), np.concatenate(owner)


def _light_size(sizes: list[tuple[int, int]], list_length: float) -> int:
    """The largest set that enumerates subsets, at the lowest total cost of subsets and list entries."""
    n = np.array([0, *(s for s, _ in sizes)], dtype=np.int64)
    many = np.array([0, *(c for _, c in sizes)], dtype=np.float64)
    prefix = n - _needed(n) + 1
    subsets = np.cumsum(many * (prefix + 1) * prefix / 2)
    scans = many * prefix * list_length
    cost = [subsets[k] + scans[n * 100 >= PERCENT * n[k]].sum() for k in range(len(n))]
    return min(int(n[int(np.argmin(cost))]), _SMALL)


def _membership_filter(hashes: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that holds the column `h`; it can only err by holding more."""
    slot = F.col("h").bitwiseAND((1 << _FILTER_BITS) - 1)
    words = hashes.select(F.shiftright(slot, 5).alias("word"), F.expr(f"shiftleft(1L, cast(h & 31 as int))").alias("bit"))
    found = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bitmap = np.zeros(1 << (_FILTER_BITS - 5), np.uint32)
    bitmap[found["word"].to_numpy()] = found["bits"].to_numpy().astype(np.uint32)
    return bitmap


def _times(lists: Column) -> Column:
    """How many lists the packed ones stand for."""
    return F.aggregate(lists, F.lit(0).cast("long"), lambda total, x: total + x.bitwiseAND((1 << _MANY_BITS) - 1))


def _possible(n: Column, m: Column, shared: Column) -> Column:
    """Whether sets of n and m shingles that share so many lists can be similar.

    What they have in common lies in both prefixes, or behind the prefix of one of them.
    Sets so small that comparing them costs less than a doubt always pass, as their lists may be of subsets,
    and so do those so large that a packed list may not hold its number.
    """
    behind = F.greatest(*(F.ceil(PERCENT * c / 100) for c in (n, m))) - 1
    small, large = F.least(n, m), F.greatest(n, m)
    doubt = (small <= _SMALL) | (large >= 1 << _MANY_BITS)
    return (100 * small >= PERCENT * large) & (doubt | ((shared + behind) * (100 + PERCENT) >= PERCENT * (n + m)))


def _alike(a: Callable[[str], Column], b: Callable[[str], Column]) -> Column:
    """Whether the sizes n and the sketches of two classes allow them to be similar."""
    apart = sum((F.bit_count(a(s).bitwiseXOR(b(s))) for s in _SKETCH[1:]), F.bit_count(a(_SKETCH[0]).bitwiseXOR(b(_SKETCH[0]))))
    return apart * (100 + PERCENT) <= (100 - PERCENT) * (a("n") + b("n"))


def _closest(met: DataFrame) -> DataFrame:
    """The pairs (a, b) of each class with the classes that it met in most lists. Large sets that met in few lists are left out."""
    most = Window.partitionBy("class_id").orderBy(F.desc("shared"), "other")
    counted = met.groupBy("class_id", "n", F.col("other.class_id").alias("other")).agg(F.sum("lists").alias("shared")).where("n <= 64 or shared * 50 >= n")
    tried = counted.withColumn("rank", F.row_number().over(most)).where(F.col("rank") <= _TRIED)
    return tried.select(F.least("class_id", "other").alias("a"), F.greatest("class_id", "other").alias("b")).distinct()


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of classes whose sets are similar."""
    side = lambda name: sets.select(F.col("class_id").alias(name), F.col("tokens").alias(f"{name}_tokens"))
    held = pairs.join(side("a"), "a").join(side("b"), "b")
    common = F.size(F.array_intersect("a_tokens", "b_tokens"))
    return held.where(100 * common >= PERCENT * (F.size("a_tokens") + F.size("b_tokens") - common)).select("a", "b")


def _sets_of(source: DataFrame, classes: DataFrame, pairs: DataFrame) -> DataFrame:
    """The shingles of every class in `pairs` (a, b): (class_id, tokens). Other texts are passed over."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("class_id")).distinct().join(classes, "class_id")
    held = source.sparkSession.sparkContext.broadcast(_membership_filter(wanted.select(F.xxhash64("doc_id").alias("h"))))

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            slot = batch.column(0).to_numpy() & ((1 << _FILTER_BITS) - 1)
            inside = (held.value[slot >> 5] >> (slot & 31).astype(np.uint32)) & 1
            for _, data, bounds in text.pieces(batch.filter(pa.array(inside.astype(bool))).column(1)):
                tokens, sets = _sets(data, bounds)
                found = _fingerprints(tokens, sets)
                new = np.array([not (c in seen or seen.add(c)) for c in found.tolist()], bool) & (np.diff(sets) > 0)
                offsets = np.r_[0, np.cumsum(np.diff(sets)[new])].astype(np.int32)
                arrays = pa.ListArray.from_arrays(pa.array(offsets), pa.array(tokens[np.repeat(new, np.diff(sets))].view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(found[new]), arrays], ["class_id", "tokens"])

    sets = source.select(F.xxhash64("doc_id").alias("h"), "text").mapInArrow(shingle, "class_id long, tokens array<long>")
    return sets.groupBy("class_id").agg(F.first("tokens").alias("tokens"))


def near_equal_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group texts linked by a similarity of 0.8 or more: (doc_id, n_shingles, component_id), one row per input row.

    component_id is the smallest id of the group. Texts without words have no shingles
    and are linked with nothing, so their component is their own id. Rows without an id
    take part; a group of such rows only has no component_id. An empty table gives no rows.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    tables = RunTables(spark, "near-equal-texts")
    first = tables.keep("first", source.mapInArrow(_class_pass, f"doc_id {kind}, n_shingles long, class_id long, " + ", ".join(f"{s} long" for s in _SKETCH)))
    texts = first.select("doc_id", "n_shingles", "class_id")
    classes = tables.keep("classes", first.where("class_id is not null").groupBy("class_id", "n_shingles", *_SKETCH).agg(F.min("doc_id").alias("doc_id")))
    sketches = classes.select("class_id", F.col("n_shingles").alias("n"), *_SKETCH)

    counted = source.select("text").mapInArrow(_counted, "token long").groupBy("token").agg(F.count("*").alias("sets"))
    top = counted.where(F.col("sets") >= FREQUENT).orderBy(F.desc("sets"), "token").limit(FREQUENT_KNOWN).toArrow()
    tokens, times = top["token"].to_numpy().view(np.uint64), top["sets"].to_numpy()
    order = np.argsort(tokens)
    frequent = tokens[order], np.minimum(np.log2(np.maximum(times[order], 1)).astype(np.uint64) + np.uint64(1), np.uint64(31))
    by_size = classes.where("n_shingles <= 1000").groupBy("n_shingles").count().orderBy("n_shingles").collect()
    all_sets = first.agg(F.sum("n_shingles")).first()[0] or 1
    light = _light_size([(r[0], r[1]) for r in by_size], 1 + float(times.sum()) / (_COUNTED * all_sets))
    shared = spark.sparkContext.broadcast((*frequent, light))

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *frequent, light = shared.value
        for tokens, sets, classes in _new_sets(batches):
            keys, owner = _postings(tokens, sets, frequent, light)
            size = np.diff(sets)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(classes[owner]), pa.array(size[owner].astype(np.int32))], ["key", "class_id", "n"])

    lists = Window.partitionBy("key").orderBy("n", "class_id")
    entry = F.struct("class_id", "n")
    members = tables.keep(
        "members",
        source.select("text").mapInArrow(post, "key long, class_id long, n int")
        .select("key", "class_id", "n", F.first(entry).over(lists).alias("hub"), F.lag(entry).over(lists).alias("before"), F.lag(entry, 3).over(lists).alias("earlier"))
        .where("class_id <> hub.class_id and class_id <> before.class_id"),
    )
    # A few neighbours of each class, those it meets most often, join most copies. All others wait for the full comparison below.
    neighbours = members.select("class_id", "n", F.explode(F.array("hub", "before", "earlier")).alias("other")).where("other.class_id <> class_id")
    tried = tables.keep("tried", _closest(neighbours.where(100 * F.col("other.n") >= PERCENT * F.col("n")).withColumn("lists", F.lit(1))))

    entries = members.select("key", "class_id", "n").unionByName(members.select("key", "hub.class_id", "hub.n"))

    def linked(name: str, pairs: DataFrame) -> DataFrame:
        sets = tables.keep(f"{name}-sets", _sets_of(source, classes, pairs))
        found = tables.keep(name, _linked(pairs, sets))
        tables.drop(f"{name}-sets")
        return found

    sides = [F.struct("n", *_SKETCH).alias(f"{name}_side") for name in ("a", "b")]
    close = tried.join(sketches.select(F.col("class_id").alias("a"), sides[0]), "a").join(sketches.select(F.col("class_id").alias("b"), sides[1]), "b")
    links = linked("close-links", tables.keep("close", close.where(_alike(lambda c: F.col(f"a_side.{c}"), lambda c: F.col(f"b_side.{c}"))).select("a", "b")))
    roots = components(links, tables, "close-roots")

    # What the chains and stars left apart: lists whose members lie in several components.
    rooted = entries.distinct().join(roots.withColumnRenamed("node", "class_id"), "class_id", "left").withColumn("root", F.coalesce("root", "class_id"))
    # Lists with the same members stand as one, with their number.
    apart = (
        rooted.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("many"), F.sum(F.xxhash64("class_id").cast("decimal(38,0)")).alias("who"))
        .where("low <> high").groupBy("many", "who").agg(F.min("key").alias("key"), F.count("*").alias("lists")).select("key", "lists")
    )
    # Each list is packed with its number into one value. Every class carries all of its lists, so that a pair is found in
    # the first list that it shares, once, and what it shares is known there.
    held = rooted.join(apart, "key").withColumn("list", F.shiftleft("key", _MANY_BITS).bitwiseOR(F.least("lists", F.lit((1 << _MANY_BITS) - 1))))
    mixed = held.join(held.groupBy("class_id").agg(F.collect_set("list").alias("all_lists")).join(sketches.drop("n"), "class_id"), "class_id")
    mixed = tables.keep("mixed", mixed.select("list", "class_id", "n", "root", "all_lists", *_SKETCH))
    tables.drop("members")
    right = mixed.select("list", *(F.col(c).alias(f"other_{c}") for c in ("class_id", "n", "root", "all_lists", *_SKETCH)))
    common = F.array_intersect("all_lists", "other_all_lists")
    pair = (F.col("class_id") < F.col("other_class_id")) & (F.col("root") != F.col("other_root")) & _alike(F.col, lambda c: F.col(f"other_{c}"))
    rest = tables.keep(
        "rest",
        mixed.join(right, "list").where(pair & (F.array_min(common) == F.col("list")) & _possible(F.col("n"), F.col("other_n"), _times(common)))
        .select(F.col("class_id").alias("a"), F.col("other_class_id").alias("b")).distinct().join(tried, ["a", "b"], "left_anti"),
    )
    tables.drop("mixed")
    roots = components(links.unionByName(linked("other-links", rest)), tables, "roots")

    rooted = classes.join(roots.withColumnRenamed("node", "class_id"), "class_id", "left").withColumn("root", F.coalesce("root", "class_id"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("doc_id").alias("component_id")), "root").select("class_id", "component_id")
    return texts.join(named, "class_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("class_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )


def one_of_each_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of `docs` whose id names their group of near-equal texts, each such text once.

    Rows without an id can't be named by a group and stay.
    """
    groups = near_equal_texts(docs, id_column, text_column)
    chosen = groups.where("doc_id = component_id").select(F.col("doc_id").alias(id_column)).distinct()
    named = docs.where(F.col(id_column).isNotNull()).join(chosen, id_column, "left_semi").select(docs.columns)
    return named.dropDuplicates([id_column]).unionByName(docs.where(F.col(id_column).isNull()))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-equal texts over every row of `documents`."""
    return near_equal_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"))
