"""Groups of near-duplicate documents by weighted MinHash.

A document is the weighted set of its five-word shingles (term frequency times inverse document
frequency).  Improved consistent weighted sampling draws samples that two documents share as
often as their weighted Jaccard similarity says; bands of samples bring similar documents into
one bucket, buckets that touch form families, and within a family the exact weighted Jaccard
similarity decides.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankframe.llm.components import connected_groups, paired_parts
from rankframe.llm.storage import key_filter, may_hold, read_table, stored
from rankframe.llm.words import mix, shingles, slices, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Documents with a similarity of 0.8 share one of 12 bands of 4 samples with probability 0.998.
BANDS, BAND_SAMPLES = 12, 4
#: How much more the rarest shingle weighs than one that every document has.  A small surplus,
#: because the shingles that a large group of copies shares are frequent for that reason alone.
RARITY = 0.15
#: Counters of shingle frequencies.
COUNTERS = 1 << 20
#: Words compared within one task; a short document counts as LEAST_LOAD words.
TASK_WORDS, LEAST_LOAD = 800_000, 2_000

_SLOTS = 1 << 16


def _variates() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random numbers of the sampling scheme for each slot: 1 / r, r, log c and a uniform shift."""
    rng = np.random.default_rng(20_150_810)
    r, c = rng.gamma(2.0, size=_SLOTS), rng.gamma(2.0, size=_SLOTS)
    return r.astype(np.float32), np.log(c).astype(np.float32), rng.random(_SLOTS).astype(np.float32)


def _weighted_shingles(texts: list[str | None], weights: np.ndarray | None) -> tuple:
    """Distinct shingles of each text in order, their weights and bounds, and a key of its words.

    Without ``weights`` (one for each counter) a shingle weighs its term frequency alone.
    """
    words, bounds = word_hashes(texts)
    counts = np.diff(bounds)
    place = np.arange(len(words)) - np.repeat(bounds[:-1], counts)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(words + mix(place.astype(np.uint64))))])
    key = mix(sums[bounds[1:]] - sums[bounds[:-1]] + counts.astype(np.uint64))
    for k in np.flatnonzero(counts == 0):  # only equal texts are copies if there are no words
        key[k] = int.from_bytes(hashlib.blake2b((texts[k] or "").encode(), digest_size=8).digest(), "little")
    found, starts = shingles(words, bounds, SHINGLE_WORDS)
    text = np.repeat(np.arange(len(texts)), np.diff(starts))
    order = np.lexsort((found, text))
    found, text = found[order], text[order]
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    weight = 1 + np.log(np.diff(np.append(at, len(found))).astype(np.float32))
    found = found[at]
    if weights is not None:
        weight = weight * weights[found % np.uint64(COUNTERS)]
    return found, weight, np.searchsorted(text[at], np.arange(len(texts) + 1)), key.view(np.int64), counts


def _samples(found: np.ndarray, weight: np.ndarray, bounds: np.ndarray, variates: tuple) -> np.ndarray:
    """Band hashes of every text that has shingles, a row for each."""
    r, log_c, shift = variates
    filled = np.flatnonzero(np.diff(bounds))
    starts, counts = bounds[filled], np.diff(bounds)[filled]
    log_weight = np.log(weight)
    bands = np.zeros((len(filled), BANDS), dtype=np.uint64)
    for k in range(BANDS * BAND_SAMPLES):
        factor = np.uint64(int(mix(np.array([k + 1], dtype=np.uint64))[0]) | 1)
        slot = ((found * factor) >> np.uint64(48)).astype(np.int64)
        own = r[slot]
        step = np.floor(log_weight / own + shift[slot])
        value = log_c[slot] - own * (step - shift[slot]) - own
        least = np.minimum.reduceat(value, starts)
        at = np.flatnonzero(value == np.repeat(least, counts))
        at = at[np.searchsorted(at, starts)]
        sample = mix(found[at] + step[at].astype(np.int64).view(np.uint64) * factor)
        bands[:, k // BAND_SAMPLES] = mix(bands[:, k // BAND_SAMPLES] * np.uint64(31) + sample)
    return bands + np.arange(BANDS, dtype=np.uint64)


def shingle_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequencies, from counts of every shingle of every document.

    Shingles are counted in COUNTERS hashed counters, which is all that the driver gets.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for begin, end in slices(texts):
                found = _weighted_shingles(texts[begin:end], None)[0]
                seen += np.bincount((found % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        at = np.flatnonzero(seen)
        yield pa.record_batch([pa.array(at), pa.array(seen[at])], ["counter", "n"])

    total = docs.count()
    counted = docs.select("text").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n"))
    frequency = np.zeros(COUNTERS)
    rows = counted.toArrow()
    frequency[rows["counter"].to_numpy()] = np.minimum(rows["n"].to_numpy(), total)
    rarity = np.log((1 + total) / (1 + frequency)) / np.log(2 + total)
    return (1 + RARITY * rarity).astype(np.float32)


def _links_within(pdf: pd.DataFrame) -> pd.DataFrame:
    """Ties every document of a group to the first one of its near-duplicate class.

    ``known`` are classes that are tied already.  Each document outside the largest of them is
    compared with all others of the group, until all are in one class.
    """
    pdf = pdf.drop_duplicates("id")
    members = pdf["known"].map(pdf["known"].value_counts())
    pdf = pdf.assign(members=members).sort_values(["members", "known", "id"], ignore_index=True)
    classes = pdf["known"].to_numpy()
    found = [np.frombuffer(b, dtype=np.uint64) for b in pdf["shingles"]]
    weight = np.concatenate([np.frombuffer(b, dtype=np.float32) for b in pdf["weights"]])
    sizes = np.array([len(f) for f in found])
    starts = np.cumsum(sizes) - sizes
    distinct, place = np.unique(np.concatenate(found), return_inverse=True)
    totals = np.add.reduceat(weight, starts, dtype=np.float64)
    own = np.zeros(len(distinct), dtype=np.float32)
    begins = np.append(True, classes[1:] != classes[:-1])
    group = np.maximum.accumulate(np.where(begins, np.arange(len(pdf)), 0))
    for i in np.flatnonzero(classes != classes[-1]):
        if not group.any():
            break
        mine = slice(starts[i], starts[i] + sizes[i])
        own[place[mine]] = weight[mine]
        shared = np.add.reduceat(np.minimum(own[place], weight), starts, dtype=np.float64)
        own[place[mine]] = 0
        near = shared >= (SIMILARITY - 1e-6) * (totals[i] + totals - shared)
        touched = np.unique(group[near])
        group[np.isin(group, touched)] = touched[0]
    ids = pdf["id"].to_numpy()
    tied = group != np.arange(len(pdf))
    return pd.DataFrame({"id": ids[tied], "other": ids[group[tied]]})


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """The class of every document: ``doc_id``, ``class_id``, ``class_size``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  ``class_id`` is the smallest
    ``doc_id`` of the documents that links of SIMILARITY or more connect; one without a near
    duplicate is a class of its own.  Documents of the same words are copies; without any
    words, only equal texts are.  A null text counts as empty.  Rows with one ``doc_id`` count
    as one document (its smallest key of words), and rows with a null id are left out.
    """
    texts = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    weights = docs.sparkSession.sparkContext.broadcast(shingle_weights(texts))
    variates = docs.sparkSession.sparkContext.broadcast(_variates())

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for begin, end in slices(texts, 500_000):
                found, weight, bounds, key, counts = _weighted_shingles(texts[begin:end], weights.value)
                filled = np.flatnonzero(np.diff(bounds))
                bands = [None] * (end - begin)
                for k, own in zip(filled, _samples(found, weight, bounds, variates.value).view(np.int64) if len(filled) else []):
                    bands[k] = own
                yield pa.record_batch(
                    [batch.column(0).slice(begin, end - begin), pa.array(key), pa.array(counts.astype(np.int64)),
                     pa.array(bands, pa.list_(pa.int64()))],
                    ["doc_id", "key", "words", "bands"],
                )

    signed = texts.mapInArrow(sign, "doc_id long, key long, words long, bands array<long>")
    signed = stored(signed, "signatures")
    # Copies are told by their words; the smallest id stands for them from here on.
    one = signed.groupBy("doc_id").agg(F.min(F.struct("key", "words")).alias("content"))
    copies = signed.groupBy(F.struct("key", "words").alias("content")).agg(
        F.min("doc_id").alias("id"), F.first("bands").alias("bands"), F.first("words").alias("words")
    )
    copies = stored(copies, "copies")
    buckets = copies.select("id", "words", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("id").alias("first"), F.count("*").alias("n")).where(F.col("n") > 1)
    members = stored(buckets.join(shared, "bucket"), "buckets")
    families = connected_groups(members.select("id", "first"))
    links = _verified_links(texts, members, families, weights.value)
    classes = connected_groups(links)
    of_copies = copies.join(classes, "id", "left").select("content", F.coalesce("group", "id").alias("class_id"))
    classed = stored(one.join(of_copies, "content").select("doc_id", "class_id"), "classes")
    sizes = classed.groupBy("class_id").agg(F.count("*").alias("class_size"))
    return classed.join(sizes, "class_id").select("doc_id", "class_id", "class_size")


def _verified_links(texts: DataFrame, members: DataFrame, families: DataFrame, weights: np.ndarray) -> DataFrame:
    """Links of similarity SIMILARITY or more between documents that share a bucket.

    A family that fits into one task is compared as a whole.  A larger one is compared bucket by
    bucket, and a bucket that is too large as well in several parts; a few documents of the
    family go to every part and tie the parts together.  Where that leaves several classes in
    a bucket, the documents outside its largest class are compared with all of the bucket.
    """
    context = texts.sparkSession.sparkContext
    wanted, shared = context.broadcast(key_filter(families, "id")), context.broadcast(weights)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(may_hold(wanted.value, batch.column(0).to_numpy())))
            own = batch.column(1).to_pylist()
            for begin, end in slices(own):
                found, weight, bounds, *_ = _weighted_shingles(own[begin:end], shared.value)
                parts = [*zip(bounds, bounds[1:])]
                yield pa.record_batch(
                    [batch.column(0).slice(begin, end - begin),
                     pa.array([found[a:b].tobytes() for a, b in parts], pa.binary()),
                     pa.array([weight[a:b].astype(np.float32).tobytes() for a, b in parts], pa.binary())],
                    ["id", "shingles", "weights"],
                )

    load = F.greatest("words", F.lit(LEAST_LOAD))
    # What several later tables are made of is stored, so that its joins run once.
    known = members.groupBy("id").agg(F.first("words").alias("words")).join(families, "id")
    known = stored(known, "families")
    loads = known.groupBy("group").agg(F.sum(load).alias("load"))
    small = known.join(loads.where(F.col("load") <= TASK_WORDS), "group")
    small = small.select("id", F.col("group").alias("task"), F.lit(0).alias("part"))
    large = known.join(loads.where(F.col("load") > TASK_WORDS), "group").select("id", "group")
    in_large = stored(members.join(large, "id"), "large-families")
    parts = in_large.groupBy("bucket").agg(F.ceil(F.sum(load) / TASK_WORDS).cast("int").alias("parts"), F.first("group").alias("family"))
    parts = stored(parts, "bucket-parts")
    split = in_large.join(parts, "bucket").select(
        "id", F.col("bucket").alias("task"), F.pmod(F.xxhash64("id", "bucket"), F.col("parts")).cast("int").alias("part")
    )
    # The documents of a large family that share most buckets with others tie its parts together.
    ties = in_large.groupBy("group", "id").agg(F.sum("n").alias("mates"))
    ties = ties.groupBy("group").agg(F.max_by("id", "mates").alias("id"), F.min("id").alias("low"))
    ties = ties.select("group", F.explode(F.array_distinct(F.array("id", "low"))).alias("id"))
    tied = parts.where(F.col("parts") > 1).join(ties, F.col("family") == F.col("group")).select(
        "id", F.col("bucket").alias("task"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    )
    tasks = small.unionAll(split).unionAll(tied)
    described = texts.mapInArrow(describe, "id long, shingles binary, weights binary")

    def compare(tasks: DataFrame) -> DataFrame:
        if "known" not in tasks.columns:
            tasks = tasks.withColumn("known", F.col("id"))
        return tasks.join(described, "id").groupBy("task", "part").applyInPandas(_links_within, "id long, other long")

    links = stored(compare(tasks), "near-links")
    cut = in_large.join(parts.where(F.col("parts") > 1).select("bucket"), "bucket").select("id", "bucket", load.alias("load"))
    if cut.isEmpty():
        return links
    classes = cut.join(connected_groups(links), "id", "left").withColumn("known", F.coalesce("group", "id"))
    classes = stored(classes, "bucket-classes")
    across, others = _across_classes(classes)
    return links.unionAll(compare(across)).unionAll(compare(paired_parts(others, TASK_WORDS)))


def _across_classes(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Tasks in which the documents outside a bucket's largest class meet those of that class.

    ``members`` has ``id``, ``bucket``, ``load`` and ``known``, the class.  Also returned are the
    members of buckets whose other documents do not fit into one task and have to meet too.
    """
    of_class = members.groupBy("bucket", "known").agg(F.sum("load").alias("own"))
    buckets = of_class.groupBy("bucket").agg(
        F.max_by("known", F.struct("own", "known")).alias("largest"), F.max("own").alias("main"), F.sum("own").alias("total"),
        F.count("*").alias("classes"),
    ).where(F.col("classes") > 1)

    def parts(load: Column) -> Column:
        return F.ceil(2 * load / TASK_WORDS)

    dealt = members.join(buckets, "bucket").select(
        "id", "bucket", "load", "known", (F.col("known") == F.col("largest")).alias("in_largest"),
        parts(F.col("main")).alias("main_parts"), parts(F.col("total") - F.col("main")).alias("other_parts"),
    )
    own = F.pmod(F.xxhash64("id", "bucket"), F.when(F.col("in_largest"), F.col("main_parts")).otherwise(F.col("other_parts")))
    facing = F.when(F.col("in_largest"), F.col("other_parts")).otherwise(F.col("main_parts"))
    met = dealt.select("*", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), facing - 1)).alias("facing"))
    part = F.when(F.col("in_largest"), F.col("own") * F.col("other_parts") + F.col("facing")).otherwise(
        F.col("facing") * F.col("other_parts") + F.col("own")
    )
    others = dealt.where(~F.col("in_largest") & (F.col("other_parts") > 1)).select("id", "bucket", "load")
    return met.select("id", F.col("bucket").alias("task"), part.alias("part"), "known"), others


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs``, all columns unchanged, with one document of each near-duplicate class.

    Rows with a null ``doc_id`` stay.
    """
    gone = near_duplicate_classes(docs).where(F.col("doc_id") != F.col("class_id")).select(F.col("doc_id").alias("gone_id"))
    whole = docs.select(F.struct("*").alias("document"), F.col("doc_id").alias("own_id"))
    return whole.join(gone, F.col("own_id") == F.col("gone_id"), "left_anti").select("document.*")


def near_duplicate_classes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))
