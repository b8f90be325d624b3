"""Groups of documents whose word shingles overlap by three quarters or more.

The join is exact.  It follows the prefix principle: when the shingles of all
documents are put in one order, rare ones first, two similar documents share
some of their first shingles.  A prefix that is longer by k shingles must share
k more, so each document takes a longer prefix, and asks for more matches, the
more candidates its prefix is expected to reach.

1. Count in how many documents each shingle occurs and keep the most frequent.
2. Send prefixes to ranges of shingles and link documents that share enough.
3. Compare whole shingle sets within each cluster of linked documents, in
   blocks, and keep the links that hold.

Documents with equal sets count as one node throughout, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.text import free_names, whole_text
from tidemark.llm.word_codes import text_slices
from tidemark.llm.words import mix, word_hashes
from tidemark.session import checkpoint_root

SHINGLE_WORDS = 5
# two documents are linked when 100 * shared >= PERCENT * all
PERCENT = 75
# the most frequent shingles known to every task; the order of the others is by hash
FREQUENT = 1 << 18
FREQUENT_DOCUMENTS = 8
# documents whose shingles make up one range
RANGE_DOCUMENTS = 4096
# longest list of documents with a shingle of which pairs are counted; the members of longer lists are linked to one another
PAIR_LIST = 64
# documents above which a shingle's list is spread over the ranges
HOT_DOCUMENTS = 1024
# documents compared in one go
BLOCK = 1024
# document keys that may be broadcast (8 bytes each); more are joined by a shuffle
BROADCAST_KEYS = 1 << 20

_ALWAYS = 255


def shingle_sets(column: pa.Array, words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct shingles.

    A text with fewer words has one shingle of all its words; one without words has none.
    """
    hashes, starts = word_hashes(column)
    size = max(0, len(hashes) - words + 1)
    runs = np.zeros(size, np.uint64)
    for k in range(words):
        runs *= np.uint64(0x9E3779B97F4A7C15)
        runs += hashes[k:k + size]
    runs, sets = mix(runs), []
    for start, end in zip(starts.tolist(), starts[1:].tolist()):
        if end - start >= words:
            own = np.sort(runs[start:end - words + 1])
            sets.append(own[np.append(True, own[1:] != own[:-1])])
        elif end > start:
            whole = np.uint64(end - start)
            for word in hashes[start:end]:
                whole = mix(np.array([whole]) * np.uint64(0x9E3779B97F4A7C15) + word)[0]
            sets.append(np.array([whole], np.uint64))
        else:
            sets.append(runs[:0])
    return sets


def _node(own: np.ndarray) -> int:
    """One number for a whole set."""
    spread = mix(own + np.arange(1, len(own) + 1, dtype=np.uint64))
    return int(mix(np.array([spread.sum() + np.uint64(len(own))], np.uint64)).view(np.int64)[0])


def shingle_nodes(documents: DataFrame) -> DataFrame:
    """doc_id, text_key, n_shingles and node, which is equal for equal sets and null for empty ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = shingle_sets(batch["text"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "text_key": batch["text_key"],
                                   "n_shingles": pa.array([len(x) for x in sets], pa.int64()),
                                   "node": pa.array([_node(x) if len(x) else None for x in sets], pa.int64())})

    return _keyed(documents).mapInArrow(run, "doc_id bigint, text_key bigint, n_shingles bigint, node bigint")


def _keyed(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", whole_text().alias("text"), F.xxhash64(whole_text()).alias("text_key"))


def _by_range(place: np.ndarray, ranges: int) -> list[tuple[int, np.ndarray]]:
    order = np.argsort(place, kind="stable")
    cuts = np.searchsorted(place[order], np.arange(ranges + 1)).tolist()
    return [(r, order[a:b]) for r, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]


def frequent_shingles(documents: DataFrame, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingles found in the most documents, sorted, and their document counts; FREQUENT of them at most.

    A shingle is known by its range and the upper half of its hash.  Should two
    share that, they are taken for more frequent than they are, which only
    changes the order.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            every = np.concatenate([*shingle_sets(batch["text"]), np.zeros(0, np.uint64)])
            place, upper = (every % np.uint64(ranges)).astype(np.int64), (every >> np.uint64(32)).astype("<u4")
            parts = _by_range(place, ranges)
            yield pa.record_batch({"range": pa.array([r for r, _ in parts], pa.int32()),
                                   "shingles": pa.array([upper[at].tobytes() for _, at in parts], pa.binary())})

    def count(key: tuple, table: pa.Table) -> pa.Table:
        every = np.sort(np.concatenate([np.frombuffer(x.as_buffer(), "<u4") for x in table["shingles"]]))
        first = np.flatnonzero(np.append(True, every[1:] != every[:-1]))
        counts = np.diff(np.append(first, len(every)))
        often = counts >= FREQUENT_DOCUMENTS
        keys = (np.uint64(key[0].as_py()) << np.uint64(32)) | every[first[often]].astype(np.uint64)
        return pa.table({"shingle": keys.view(np.int64), "documents": counts[often]})

    counted = (documents.select("text").mapInArrow(send, "range int, shingles binary").groupBy("range")
               .applyInArrow(count, "shingle bigint, documents bigint").withColumn("step", F.floor(8 * F.log2("documents"))).checkpoint())
    # the lowest step of frequency from which on all shingles fit
    steps = counted.groupBy("step").count().orderBy(F.col("step").desc()).toPandas()
    fits = steps["step"][steps["count"].cumsum() <= FREQUENT]
    most = counted.filter(F.col("step") >= int(fits.min() if len(fits) else 1 << 30)).select("shingle", "documents").toPandas()
    order = np.argsort(most["shingle"].to_numpy(np.int64))
    return most["shingle"].to_numpy(np.int64)[order].view(np.uint64), most["documents"].to_numpy(np.int64)[order]


def needed(size: int | np.ndarray) -> int | np.ndarray:
    """Shingles that a set must share with any similar one."""
    return -(-PERCENT * size // 100)


def prefix(own: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, int]:
    """Places of a set's prefix, and how many of them a similar set must share.

    ``documents`` has the known document count of each shingle, 0 for rare ones.
    """
    least = len(own) - needed(len(own))
    order = np.lexsort((own, documents))
    cost = int(np.maximum(documents[order[:least + 1]], 1).sum())
    matches = min(cost.bit_length(), needed(len(own)))
    return order[:least + matches], matches


def candidate_links(documents: DataFrame, ranges: int) -> DataFrame:
    """Links a, b between nodes (or a node and a hot shingle) that connect all similar documents, and some others."""
    shingles, counts = frequent_shingles(documents, ranges)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            parts: dict[int, np.ndarray] = {}
            for own in shingle_sets(batch["text"]):
                if len(own) and (node := _node(own)) not in parts:
                    known = np.zeros(len(own), np.int64)
                    if len(shingles):
                        keys = (own % np.uint64(ranges) << np.uint64(32)) | (own >> np.uint64(32))
                        at = np.minimum(np.searchsorted(shingles, keys), len(shingles) - 1)
                        known = np.where(shingles[at] == keys, counts[at], 0)
                    chosen, matches = prefix(own, known)
                    rows = np.zeros(len(chosen), _POSTING)
                    rows["shingle"], rows["node"], rows["size"] = own[chosen] >> np.uint64(32), node, len(own)
                    hot = known[chosen] >= HOT_DOCUMENTS
                    rows["matches"] = np.where(hot, _ALWAYS, matches)
                    parts[node] = (np.where(hot, np.uint64(node % ranges), own[chosen] % np.uint64(ranges)).astype(np.int64), rows)
            if parts:
                rows = np.concatenate([x for _, x in parts.values()])
                cut = _by_range(np.concatenate([x for x, _ in parts.values()]), ranges)
                yield pa.record_batch({"range": pa.array([r for r, _ in cut], pa.int32()),
                                       "postings": pa.array([rows[at].tobytes() for _, at in cut], pa.binary())})

    def link(table: pa.Table) -> pa.Table:
        rows = np.concatenate([np.frombuffer(x.as_buffer(), _POSTING) for x in table["postings"]])
        hot = rows["matches"] == _ALWAYS
        out, gathered = [], [_hot_links(rows[hot])]
        rows = rows[~hot]
        rows = rows[np.lexsort((rows["node"], rows["size"], rows["shingle"]))]
        same = rows["shingle"][1:] == rows["shingle"][:-1]
        rows = rows[np.append(True, ~same | (rows["node"][1:] != rows["node"][:-1]))[:len(rows)]]
        first = np.flatnonzero(np.append(True, rows["shingle"][1:] != rows["shingle"][:-1])[:len(rows)])
        lengths = np.diff(np.append(first, len(rows)))
        for length in np.flatnonzero(np.bincount(lengths, minlength=3)[2:]) + 2:
            lists = first[lengths == length][:, None]
            if length <= PAIR_LIST:
                one, other = np.triu_indices(length, 1)
                a, b = rows[(lists + one).reshape(-1)], rows[(lists + other).reshape(-1)]
                similar = 100 * a["size"].astype(np.int64) >= PERCENT * b["size"].astype(np.int64)
                out.append(_links(a["node"][similar], b["node"][similar], 1, np.minimum(a["matches"], b["matches"])[similar]))
            else:  # sorted by size: all of one stretch without a gap in sizes go to its first
                members = rows[lists + np.arange(length)]
                sizes = members["size"].astype(np.int64)
                gap = np.hstack([np.ones((len(lists), 1), bool), 100 * sizes[:, :-1] < PERCENT * sizes[:, 1:]])
                leader = np.maximum.accumulate(np.where(gap, np.arange(length), 0), axis=1)
                gathered.append(_links(np.take_along_axis(members["node"], leader, 1)[~gap], members["node"][~gap], _ALWAYS, 1))
        found = np.concatenate([*out, _one_each(np.concatenate(gathered))])
        return pa.table({name: found[name] for name in _LINK.names})

    sent = documents.select("text").mapInArrow(send, "range int, postings binary")
    links = sent.groupBy("range").applyInArrow(link, "a bigint, b bigint, shared int, matches int")
    return links.groupBy("a", "b").agg(F.sum("shared").alias("shared"), F.min("matches").alias("matches")).filter("shared >= matches")


_POSTING = np.dtype([("shingle", "<u4"), ("node", "<i8"), ("size", "<u4"), ("matches", "u1")])
_LINK = np.dtype([("a", "<i8"), ("b", "<i8"), ("shared", "<i4"), ("matches", "<i4")])


def _links(a: np.ndarray, b: np.ndarray, shared: int, matches: np.ndarray | int) -> np.ndarray:
    out = np.zeros(len(a), _LINK)
    out["a"], out["b"], out["shared"], out["matches"] = np.minimum(a, b), np.maximum(a, b), shared, matches
    return out


def _hot_links(rows: np.ndarray) -> np.ndarray:
    """Link each node to its hot shingles; similar sizes share one of two neighbouring classes."""
    step = np.floor(np.log(np.maximum(rows["size"], 1)) / np.log(100 / PERCENT)).astype(np.uint64)
    parts = [_links(mix(rows["shingle"].astype(np.uint64) * np.uint64(1 << 20) + step + np.uint64(k)).view(np.int64),
                    rows["node"], _ALWAYS, 1) for k in (0, 1, 2)]
    return np.concatenate(parts)


def _one_each(links: np.ndarray) -> np.ndarray:
    """Links that connect the same nodes, with one for each node but the first of its component."""
    names, at = np.unique(np.concatenate([links["a"], links["b"]]), return_inverse=True)
    a, b = at[:len(links)], at[len(links):]
    label = np.arange(len(names))
    while True:
        low, new = np.minimum(label[a], label[b]), label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    moved = label != np.arange(len(names))
    return _links(names[label[moved]], names[moved], _ALWAYS, 1)


def _block_links(a: list[np.ndarray], b: list[np.ndarray] | None) -> Iterator[tuple[int, int]]:
    """Similar pairs that connect all similar sets of ``a`` and ``b``, or of ``a`` alone."""
    other = a if b is None else b
    every = np.concatenate(other)
    owner = np.repeat(np.arange(len(other)), [len(x) for x in other])
    order = np.argsort(every, kind="stable")
    every, owner = every[order], owner[order]
    sizes = np.array([len(x) for x in other])
    group = np.arange(len(a) + (0 if b is None else len(other)))
    shift = 0 if b is None else len(a)
    for number, own in enumerate(a):
        low, high = np.searchsorted(every, own), np.searchsorted(every, own, side="right")
        counts = high - low
        at = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        shared = np.bincount(owner[at], minlength=len(other))
        linked = np.flatnonzero(100 * shared >= PERCENT * (len(own) + sizes - shared))
        for partner in linked[group[linked + shift] != group[number]].tolist():
            if group[partner + shift] != group[number]:
                group[group == group[partner + shift]] = group[number]
                yield number, partner


def verified_links(documents: DataFrame, nodes: DataFrame, clusters: DataFrame) -> DataFrame:
    """Links a, b between nodes with similar sets; as many as connect each component, not all pairs."""
    spark = documents.sparkSession
    sizes = clusters.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    placed = clusters.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")).checkpoint()
    keys = placed.join(nodes, "node").groupBy("node").agg(F.min("text_key").alias("_key")).select("_key").distinct().checkpoint()
    # eight bytes a key: broadcast while that is known to be small
    chosen = _keyed(documents).join(F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys, F.col("text_key") == F.col("_key"), "left_semi")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = {_node(x): x.tobytes() for x in shingle_sets(batch["text"]) if len(x)}
            yield pa.record_batch({"node": pa.array(list(found), pa.int64()), "shingles": pa.array(list(found.values()), pa.binary())})

    copies = placed.select("node", "component", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    copies = copies.select("node", "component", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    bins = max(1, copies.count() // BLOCK)
    copies = copies.withColumn("bin", F.pmod(F.xxhash64("component", "low", "high"), F.lit(bins)).cast("int"))
    work = copies.join(chosen.mapInArrow(sets, "node bigint, shingles binary"), "node")

    def compare(table: pa.Table) -> pa.Table:
        groups: dict[tuple, dict[int, np.ndarray]] = {}
        columns = [table[x].to_pylist() for x in ("component", "low", "high", "block", "node")]
        for component, low, high, block, node, own in zip(*columns, table["shingles"]):
            groups.setdefault((component, low, high, block), {})[node] = np.frombuffer(own.as_buffer(), np.uint64)
        links = []
        for (component, low, high, block), members in groups.items():
            others = None if low == high else groups.get((component, low, high, high), {})
            if block == low and (others is None or others):
                names, partners = list(members), list(members if others is None else others)
                links += [(names[x], partners[y]) for x, y in
                          _block_links(list(members.values()), None if others is None else list(others.values()))]
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})

    return work.groupBy("bin").applyInArrow(compare, "a bigint, b bigint")


def similar_groups(documents: DataFrame) -> DataFrame:
    """The group of similar documents that each document belongs to.

    Returns doc_id, n_shingles, component_id (the smallest doc_id that links
    reach), text_key (a hash of the text) and first, which marks one document of
    each group.  Null and texts without words have no shingles and stay alone.
    Repeated rows belong to the same group.  A null doc_id is never the smallest
    while another is there.  An empty table gives an empty result.
    """
    checkpoint_root(documents.sparkSession)
    nodes = shingle_nodes(documents).checkpoint()
    ranges = max(1, -(-nodes.count() // RANGE_DOCUMENTS))
    clusters = connected_components(candidate_links(documents, ranges))
    clusters = clusters.join(nodes.select("node").distinct(), "node", "left_semi")  # without the shingles among them
    groups = connected_components(verified_links(documents, nodes, clusters)).withColumnRenamed("node", "_node")
    grouped = nodes.join(groups, F.col("node") == F.col("_node"), "left").withColumn("component", F.coalesce("component", "node"))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    least = grouped.filter("component is not null").groupBy(F.col("component").alias("_component")).agg(F.min(place).alias("least"))
    return grouped.join(least, F.col("component") == F.col("_component"), "left").select(
        "doc_id", "n_shingles", F.coalesce("least.doc_id", "doc_id").alias("component_id"), "text_key",
        (F.col("least").isNull() | (place == F.col("least"))).alias("first"))


def drop_similar(documents: DataFrame) -> DataFrame:
    """One document, with all its columns, of each group of similar ones.

    Rows that repeat both doc_id and text stay or go together.
    """
    own, key = free_names(documents, "_id", "_key")
    first = similar_groups(documents).filter("first").select(F.col("doc_id").alias(own), F.col("text_key").alias(key)).distinct()
    return documents.join(first, F.col("doc_id").eqNullSafe(F.col(own)) & (F.xxhash64(whole_text()) == F.col(key)), "left_semi")
