"""Groups of near-duplicate documents by the Jaccard similarity of their word shingles.

Candidates come from a multi-index Hamming join.  A document's signature has 40 slots, each the last 16 bits of a
minimum hash over its shingles.  The slots are split into eight chunks of five.  If two signatures differ in at
most 15 slots, they differ in at most one slot of some chunk, so indexing every chunk once with each of its slots
left out finds all such pairs.  Documents as similar as the default threshold differ in six slots on average.

Documents that candidate pairs connect form clusters.  The texts of a cluster of bounded size go to one task, which
compares their full shingle sets.  Larger clusters are settled in rounds over all tasks, also on full sets.  There, documents
that share an index key are not paired with each other but with the smallest of them, the pivot, unless they are
few.  That keeps every group together: if two documents are linked
and a pivot no larger than either holds all their common shingles, both are linked to the pivot as well.  If it
doesn't, they share a shingle that the pivot lacks.  Such shingles are the index keys of the next round, and rounds
go on until no new pair turns up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.components import connected_components
from basketlens.llm.words import NO_ID, document_blocks, mix, nullable_ids, window_hashes, word_hashes
from basketlens.session import cut_lineage, new_output_dir
from basketlens.sources.tables import write_table

_BLOCK_BYTES = 4 << 20
_CHUNKS, _CHUNK_SLOTS = 8, 5
_SLOTS = _CHUNKS * _CHUNK_SLOTS
_MULTIPLIERS = (mix(np.arange(1, _SLOTS + 1, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)
_SHIFTS = mix(np.arange(1001, _SLOTS + 1001, dtype=np.uint64)).astype(np.uint32)
_SIGNATURE_STEP = 1 << 14
#: How many documents with a common key are all compared with each other: in the first round, and at most.
_FEW, _MOST = 16, 256
#: Largest product of a cluster's documents and shingles that one task compares.
CLUSTER_WORK = 2_000_000_000


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's shingles; a text of fewer words has its whole sequence as one."""
    words, counts = word_hashes(texts, lower=True)
    shingles, text, _ = window_hashes(words, counts, width)
    sets = [np.unique(part) for part in np.split(shingles, np.searchsorted(text, np.arange(1, len(texts))))]
    first = np.cumsum(counts) - counts
    for i in np.flatnonzero((counts > 0) & (counts < width)):
        own = words[first[i] : first[i] + counts[i]]
        sets[i] = window_hashes(own, np.array([len(own)]), len(own))[0]
    return sets


def signature(shingles: np.ndarray) -> np.ndarray:
    """The last 16 bits of the minimum of the set under each of 40 hash functions."""
    lowest = np.full(_SLOTS, 2**32 - 1, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), _SIGNATURE_STEP):
        hashed = np.multiply.outer(_MULTIPLIERS, short[at : at + _SIGNATURE_STEP])
        hashed += _SHIFTS[:, None]
        np.minimum(lowest, hashed.min(axis=1), out=lowest)
    return lowest & np.uint32(0xFFFF)


def index_keys(signatures: np.ndarray) -> np.ndarray:
    """For each signature and chunk, a key for every way to leave out one of the chunk's slots."""
    places = np.arange(_SLOTS, dtype=np.uint64) << np.uint64(16)
    slots = mix(signatures.astype(np.uint64) | places).reshape(-1, _CHUNKS, _CHUNK_SLOTS)
    return mix(slots.sum(axis=2, keepdims=True) - slots).reshape(-1, _SLOTS)


def _written(df: DataFrame) -> DataFrame:
    """A written copy, whose size Spark knows: small ones are broadcast instead of moving the sets they are joined with."""
    return write_table(df, new_output_dir(df.sparkSession, "near-duplicates"))


def _signatures(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` (equal for equal sets) and the index ``keys`` of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in document_blocks(batches, _BLOCK_BYTES):
            sets = shingle_sets(texts, width)
            keys = index_keys(np.array([signature(s) for s in sets])).view(np.int64)
            digests = [s.sum().tobytes() + mix(s ^ np.uint64(width)).sum().tobytes() for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    nullable_ids(ids),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * _SLOTS, keys.ravel()),
                ],
                ["doc_id", "n_shingles", "set_id", "keys"],
            )

    schema = "doc_id long, n_shingles long, set_id binary, keys array<long>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _sets(docs: DataFrame, width: int) -> DataFrame:
    """``doc`` and its ``shingles`` as bytes, for documents whose links take several rounds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in document_blocks(batches, _BLOCK_BYTES):
            sets = pa.array([s.tobytes() for s in shingle_sets(texts, width)], pa.binary())
            yield pa.RecordBatch.from_arrays([nullable_ids(ids), sets], ["doc", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc long, shingles binary")


def _compare(pairs: DataFrame, percent: int) -> DataFrame:
    """Whether each pair is linked, and ``extras``: shingles of the document that its pivot lacks.

    A document that isn't linked to the pivot needs a number of extras in common with any document it is linked to.
    Then two such documents share one among the first extras of each, in order of their hashes, and the rest are
    left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked, extras = [], []
            for is_open, own, pivot in zip(*batch.columns[2:]):
                own, pivot = np.frombuffer(own.as_py(), np.uint64), np.frombuffer(pivot.as_py(), np.uint64)
                extra = own[~np.isin(own, pivot, assume_unique=True)]
                common = len(own) - len(extra)
                linked.append(100 * common >= percent * (len(own) + len(pivot) - common))
                if not linked[-1]:
                    needed = -(-percent * (len(own) + len(pivot)) // (100 + percent)) - common
                    extra = extra[: max(0, len(extra) - needed + 1)]
                extras.append(extra.view(np.int64) if is_open.as_py() else extra[:0].view(np.int64))
            bounds = np.concatenate([[0], np.cumsum([len(e) for e in extras])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[:3],
                    pa.array(linked, pa.bool_()),
                    pa.ListArray.from_arrays(bounds, np.concatenate([np.empty(0, np.int64), *extras])),
                ],
                ["doc", "pivot", "open", "linked", "extras"],
            )

    ordered = pairs.select("doc", "pivot", "open", "own_shingles", "pivot_shingles")
    return ordered.mapInArrow(run, "doc long, pivot long, open boolean, linked boolean, extras array<long>")


def _pairs_to_compare(index: DataFrame, few: int) -> DataFrame:
    """Pairs of documents that share an index key, if one of them still seeks links there.

    A key of ``few`` documents or less gives all its pairs, which settles it.  Otherwise each document is paired with
    the key's pivot, and the pair is marked ``open``: what the pivot lacks is looked up in the next round.  The pivot
    is one of the smallest sets; among those, the one with the most company under all its keys has the least of its
    own that the others lack.
    """
    keys = index.groupBy("key").agg(
        F.count(F.lit(1)).alias("docs"),
        F.max("seeks").alias("seeks"),
        F.bit_xor(F.xxhash64("doc")).alias("members"),
        F.bit_xor(F.xxhash64("doc", F.lit(1))).alias("members_again"),
    )
    # Of the keys that the very same documents share, one is enough.
    keys = keys.where("docs > 1 and seeks").groupBy("docs", "members", "members_again").agg(F.min("key").alias("key"))
    shared = cut_lineage(index.select("key", "doc", "n_shingles").join(keys.select("key", "docs"), "key"))
    settled, crowded = shared.where(F.col("docs") <= few), shared.where(F.col("docs") > few)
    others = settled.select("key", F.col("doc").alias("pivot"), F.col("n_shingles").alias("pivot_size"))
    all_pairs = settled.join(others, "key").where("(pivot_size, pivot) < (n_shingles, doc)")
    company = crowded.groupBy("doc").agg((-F.sum("docs")).alias("company"))
    first = F.min(F.struct("n_shingles", "company", "doc")).alias("first")
    pivots = crowded.join(company, "doc").groupBy("key").agg(first).select("key", F.col("first.doc").alias("pivot"))
    pivot_pairs = crowded.join(pivots, "key").where("doc != pivot")
    pairs = pivot_pairs.select("doc", "pivot", F.lit(True).alias("open")).union(
        all_pairs.select("doc", "pivot", F.lit(False).alias("open"))
    )
    return pairs.groupBy("doc", "pivot").agg(F.max("open").alias("open"))


def _cluster_links(table: pa.Table, width: int, percent: int) -> pa.Table:
    """Link each document of a cluster with the smallest one it is connected to, counting common shingles by index.

    A group is followed from its smallest document.  What has been reached isn't compared again, and the index is made
    anew whenever half of its documents have been, so a group of near copies takes little more than one comparison each.
    """
    ids, sets = [], []
    for block, texts in document_blocks(table.select(["doc_id", "text"]).to_batches(), _BLOCK_BYTES):
        ids.append(block)
        sets += shingle_sets(texts, width)
    docs = np.concatenate(ids)
    order = np.argsort(docs)
    sets = [sets[i] for i in order.tolist()]
    sizes = np.array([len(s) for s in sets])
    number = np.unique(np.concatenate(sets), return_inverse=True)[1]
    shingles = np.split(number, np.cumsum(sizes)[:-1])
    by_number = np.argsort(number, kind="stable")
    holders, number = np.repeat(np.arange(len(sets)), sizes)[by_number], number[by_number]
    group, waiting = np.arange(len(sets)), np.ones(len(sets), bool)
    indexed = left = len(sets)
    bounds = np.searchsorted(number, np.arange(number[-1] + 2))
    for start in range(len(sets)):
        reached = [start] if waiting[start] else []
        left -= len(reached)
        waiting[start] = False
        while reached and left:
            if 2 * left <= indexed:
                kept = waiting[holders]
                holders, number, indexed = holders[kept], number[kept], left
                bounds = np.searchsorted(number, np.arange(len(bounds)))
            i = reached.pop()
            first, lengths = bounds[shingles[i]], bounds[shingles[i] + 1] - bounds[shingles[i]]
            before = np.cumsum(lengths) - lengths
            common = np.bincount(holders[np.repeat(first - before, lengths) + np.arange(lengths.sum())], minlength=len(sets))
            linked = np.flatnonzero(waiting & (100 * common >= percent * (sizes[i] + sizes - common)))
            group[linked], waiting[linked] = start, False
            left -= len(linked)
            reached += linked.tolist()
    moved = np.flatnonzero(group != np.arange(len(sets)))
    docs = docs[order]
    return pa.table({"doc": docs[moved], "pivot": docs[group[moved]]})


def near_duplicate_groups(
    docs: DataFrame, width: int = 5, percent: int = 85, cluster_work: int = CLUSTER_WORK
) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` or more.

    Words are lower-cased (A-Z) and split at ASCII white space.  Returns ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` reachable over links, for every row.  A text of fewer words than a
    shingle is one shingle; a null, empty or blank text has none and is linked with nothing.  A null ``doc_id`` is
    its own group and rows that repeat an id are one document.
    """
    documents = docs.select("doc_id", "text")
    signatures = cut_lineage(_signatures(documents, width))
    filled = signatures.where("n_shingles > 0 and doc_id is not null")
    classes = filled.groupBy("set_id").agg(F.min("doc_id").alias("class_id"))
    members = signatures.select("doc_id", "n_shingles", "set_id").join(classes, "set_id", "left")
    sizes = classes.join(filled.select("set_id", "n_shingles", "doc_id", "keys"), "set_id").where("doc_id = class_id")
    sizes = sizes.dropDuplicates(["class_id"]).select(F.col("class_id").alias("doc"), "n_shingles", "keys")
    index = sizes.select("doc", "n_shingles", F.explode("keys").alias("key"), F.lit(True).alias("seeks"))
    pairs = _written(_pairs_to_compare(index, few=1))
    sizes = sizes.drop("keys")

    clusters = connected_components(pairs, "doc", "pivot").withColumnRenamed("node", "doc")
    work = F.count(F.lit(1)).cast("double") * F.sum("n_shingles") <= cluster_work
    bounded = clusters.join(sizes, "doc").groupBy("component").agg(work.alias("bounded"))
    clusters = _written(clusters.join(bounded, "component").withColumnRenamed("doc", "doc_id"))
    settled = documents.join(clusters.where("bounded"), "doc_id").dropDuplicates(["doc_id"]).groupBy("component")
    links = cut_lineage(settled.applyInArrow(lambda table: _cluster_links(table, width, percent), "doc long, pivot long"))

    # Rounds only pair documents of the same cluster, so the sets of large clusters are all that is needed.
    large = clusters.where("not bounded").select("doc_id")
    pairs = _written(pairs.join(large.withColumnRenamed("doc_id", "doc"), "doc", "left_semi"))
    sets = None if pairs.isEmpty() else _written(_sets(documents.join(large, "doc_id").dropDuplicates(["doc_id"]), width))
    compared, few = None, _FEW // 2
    while not pairs.isEmpty():
        with_own = pairs.join(sets.withColumnRenamed("shingles", "own_shingles"), "doc")
        pivot_sets = sets.select(F.col("doc").alias("pivot"), F.col("shingles").alias("pivot_shingles"))
        pivot_sets = pivot_sets.join(pairs.select("pivot"), "pivot", "left_semi")
        new = cut_lineage(_compare(with_own.join(pivot_sets, "pivot"), percent))
        compared = new if compared is None else compared.union(new)
        shared = compared.where("open").join(new.where("open").select("pivot").distinct(), "pivot", "left_semi")
        extras = shared.select("doc", "pivot", (~F.col("linked")).alias("seeks"), F.explode("extras").alias("extra"))
        index = extras.select("doc", "seeks", F.xxhash64("pivot", "extra").alias("key")).join(sizes, "doc")
        known = compared.groupBy("doc", "pivot").agg(F.max("open").alias("was_open"))
        few = min(2 * few, _MOST)  # fewer documents are left to settle in each round
        pairs = _pairs_to_compare(index, few).join(known, ["doc", "pivot"], "left")
        pairs = _written(pairs.where("was_open is null or (open and not was_open)").drop("was_open"))
    if compared is not None:
        links = links.union(compared.where("linked").select("doc", "pivot"))
    groups = connected_components(links, "doc", "pivot")
    groups = groups.select(F.col("node").alias("class_id"), "component")
    return members.join(groups, "class_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "class_id", "doc_id").alias("component_id")
    )
