"""Group documents that are near copies of each other.

Documents are sets of word shingles; two are linked when their Jaccard
similarity is high enough, and linked documents form a component.  Finding
the links works on groups instead of documents: documents that agree on the
smallest hashes of their shingles form a group, and a token-group matrix stores
which of the rarest shingles occur in each group.  Two linked documents share several
of those, so groups that share fewer are never opened.  Inside opened groups
the whole sets are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.batches import text_slices
from tillroll.llm.components import components
from tillroll.llm.tables import stored
from tillroll.llm.word_hashes import PLAIN_BYTES, bucket_counts, by_rarity, hash_words, mix

WORDS = 5
SIMILARITY_PERCENT = 80
#: Linked documents share at least so many of the shingles in the matrix.  Those
#: that only have a passage in common rarely reach it.
SHARED = 20
#: Tokens found in more groups than this pair groups only where rarer ones can't.
FREQUENT_GROUPS = 4
#: A group's documents agree on the smallest hash of their shingles for each of these.
GROUP_SALTS = (0x5851F42D4C957F2D, 0x14057B7EF767814F)
#: Larger groups are compared in blocks of about this many documents.
BLOCK_DOCUMENTS = 1000
#: Size of the sketches that rule out pairs; a power of two.
PARITY_BITS = 4096

SIGNATURES = "doc_id {id_type}, n long, set_id long, group_id long, shared int, tokens array<int>"


def shingles(texts: list[bytes | None], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every run of ``words`` words, repeats included.

    A text of fewer words is one run, a text without words has none.
    """
    data = b"\n".join(text or b"" for text in texts)
    starts, hashes = hash_words(data.translate(PLAIN_BYTES))
    sizes = np.array([len(text or b"") + 1 for text in texts], np.int64)
    doc = np.searchsorted(np.cumsum(sizes), starts, "right")
    count = np.bincount(doc, minlength=len(texts))
    first = np.cumsum(count) - count
    if not len(doc):
        return doc, hashes
    length = np.minimum(count, words)[doc]
    whole = np.arange(len(doc)) - first[doc] + length <= count[doc]
    begin, length = np.flatnonzero(whole), length[whole]
    runs = length.astype(np.uint64)
    for i in range(words):
        part = length > i
        runs[part] = mix(runs[part] * np.uint64(0x9E3779B97F4A7C15) + hashes[begin[part] + i])
    return doc[begin], runs


def _sets(texts: list[bytes | None], words: int, rank: np.ndarray | None = None
          ) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles per text, by hash or by (``rank`` of their bucket, hash)."""
    doc, run = shingles(texts, words)
    order = np.lexsort((run, doc if rank is None else by_rarity(doc, run, rank)))
    doc, run = doc[order], run[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (run[1:] != run[:-1])
    return doc[new], run[new]


def _signatures(doc_ids: pa.Array, texts: list[bytes | None], counts: np.ndarray, words: int,
                percent: int) -> pa.RecordBatch:
    doc, run = _sets(texts, words, counts)
    n = np.bincount(doc, minlength=len(texts))
    first = np.cumsum(n) - n
    filled = n > 0
    set_id, group_id = np.zeros(len(texts), np.uint64), np.zeros(len(texts), np.uint64)
    if len(run):
        set_id[filled] = np.add.reduceat(mix(run + np.uint64(1)), first[filled])
        for salt in GROUP_SALTS:
            group_id[filled] = mix(group_id[filled] + np.minimum.reduceat(mix(run ^ np.uint64(salt)), first[filled]))
    missing = n * (100 - percent) // 100  # of a document's shingles, so many may lack in a linked one
    depth = np.minimum(n, missing + SHARED)
    ends = np.cumsum(depth)
    taken = np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + depth, depth)
    # Tokens keep 32 bits of a hash; asking for one less allows for two that fall together.
    shared = np.maximum(1, np.minimum(SHARED, n - missing) - 1)
    return pa.RecordBatch.from_arrays([
        doc_ids, pa.array(n), pa.array(set_id.view(np.int64)), pa.array(group_id.view(np.int64)),
        pa.array(shared.astype(np.int32)),
        pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)),
                                 pa.array((run[taken] >> np.uint64(32)).astype(np.uint32).view(np.int32)))],
        names=["doc_id", "n", "set_id", "group_id", "shared", "tokens"])


def signatures(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: set size and id, group, and the rarest shingles."""
    counts = docs.sparkSession.sparkContext.broadcast(bucket_counts(docs, lambda texts: shingles(texts, words)[1]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in text_slices(batch.column(1)):
                part = batch.slice(start, end - start)
                yield _signatures(part.column(0), part.column(1).to_pylist(), counts.value, words, percent)

    rows = docs.select("doc_id", F.col("text").cast("string").cast("binary").alias("text"))
    return rows.mapInArrow(run, SIGNATURES.format(id_type=rows.schema["doc_id"].dataType.simpleString()))


def _visits(firsts: DataFrame, percent: int) -> DataFrame:
    """``doc_id, group_id, block``: where each document's set is compared.

    Members of a group meet in it.  Where two groups share enough tokens, the
    smaller one's members also visit all blocks of the larger one.  A group's
    first document is in all its blocks.

    Pairing all groups of a token takes work with the square of their number,
    so frequent tokens are left out there and counted for the pairs that rare
    ones found.  Only groups with so many frequent tokens that none might
    remain are paired by them, among each other.
    """
    matrix = firsts.select("group_id", F.explode("tokens").alias("token")).distinct()
    repeated = stored(matrix.withColumn("groups", F.count("*").over(Window.partitionBy("token"))).where("groups > 1"),
                      "repeated-tokens")
    frequent = repeated.where(F.col("groups") > FREQUENT_GROUPS)
    in_group = frequent.withColumn("frequent", F.count("*").over(Window.partitionBy("group_id"))).groupBy("group_id").agg(
        F.first("frequent").alias("frequent"), F.collect_list(F.when(F.col("frequent") < SHARED, F.col("token"))).alias("few"))
    groups = stored(
        firsts.groupBy("group_id").agg(F.count("*").alias("size"), F.min("doc_id").alias("leader"), F.min("shared").alias("shared"),
                                      F.min("n").alias("shortest"), F.max("n").alias("longest"))
        .join(in_group, "group_id", "left").fillna(0, "frequent"), "groups")
    # Linked groups share rare tokens too, unless both may share nothing but frequent ones.
    unsure = F.col("frequent") >= F.col("shared")
    paired = repeated.where(F.col("groups") <= FREQUENT_GROUPS).select("token", "group_id").unionAll(
        frequent.join(groups.where(unsure), "group_id", "left_semi").select("token", "group_id"))
    one, two = paired.alias("one"), paired.alias("two")
    pairs = one.join(two, (F.col("one.token") == F.col("two.token")) & (F.col("one.group_id") < F.col("two.group_id"))).groupBy(
        F.col("one.group_id").alias("a"), F.col("two.group_id").alias("b")).agg(F.count("*").alias("tokens"))
    about = groups.select("group_id", F.struct("size", "shortest", "longest", "shared", "frequent", "few", unsure.alias("unsure")).alias("about"))
    left_out = F.when(F.col("one.unsure") & F.col("two.unsure"), 0).when(
        F.greatest("one.frequent", "two.frequent") >= SHARED, F.least("one.frequent", "two.frequent")).when(
        F.least("one.frequent", "two.frequent") == 0, 0).otherwise(F.size(F.array_intersect("one.few", "two.few")))
    like_sized = (100 * F.col("one.longest") >= percent * F.col("two.shortest")) & (
        100 * F.col("two.longest") >= percent * F.col("one.shortest"))
    larger = F.col("one.size") >= F.col("two.size")
    sized = stored(
        pairs.join(about.toDF("a", "one"), "a").join(about.toDF("b", "two"), "b")
        .where(like_sized & (F.col("tokens") >= F.greatest("one.shared", "two.shared") - left_out))
        .select(F.when(larger, F.col("a")).otherwise(F.col("b")).alias("host"),
                F.when(larger, F.col("b")).otherwise(F.col("a")).alias("guest")),
        "opened-groups")
    hosts = sized.select(F.col("host").alias("group_id")).distinct().withColumn("visited", F.lit(True))
    active = groups.join(hosts, "group_id", "left").where("size > 1 or visited").select(
        "group_id", "leader", F.ceil(F.col("size") / BLOCK_DOCUMENTS).cast("int").alias("blocks"))
    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    members = firsts.select("doc_id", "group_id").join(active, "group_id").select(
        "doc_id", "group_id", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int").alias("block"))
    guests = firsts.select("doc_id", F.col("group_id").alias("guest")).join(sized, "guest").join(
        active.withColumnRenamed("group_id", "host"), "host").select("doc_id", F.col("host").alias("group_id"), every_block)
    leaders = active.where("blocks > 1").select(F.col("leader").alias("doc_id"), "group_id", every_block)
    return members.unionAll(guests).unionAll(leaders)


def link_sets(doc_ids: list, sets: list[np.ndarray], percent: int) -> list[tuple]:
    """(smallest linked document, document) for all that are linked, directly or not.

    Starting from one document, those similar to it are taken in and then
    looked from in turn; documents already taken in are not compared again.
    Parities of the sets rule out most others before the sets are compared.
    """
    sizes = np.array([len(s) for s in sets])
    parities = np.array([_parity(s) for s in sets])
    order = sorted(range(len(doc_ids)), key=doc_ids.__getitem__)
    free = np.ones(len(sets), bool)
    links = []
    for start in order:
        if not free[start]:
            continue
        free[start] = False
        waiting = [start]
        while waiting and free.any():
            here = waiting.pop()
            own, left = sets[here], np.flatnonzero(free)
            differing = (sizes[left] + len(own)) * (100 - percent) // (100 + percent)
            near = left[np.bitwise_count(parities[left] ^ parities[here]).sum(1) <= differing]
            common = np.array([len(np.intersect1d(own, sets[i], assume_unique=True)) for i in near], np.int64)
            near = near[100 * common >= percent * (sizes[near] + len(own) - common)]
            free[near] = False
            waiting += near.tolist()
            links += [(doc_ids[start], doc_ids[i]) for i in near.tolist()]
    return links


def _parity(shingle_set: np.ndarray) -> np.ndarray:
    """``PARITY_BITS`` bits, each telling whether an odd number of shingles falls on it.

    Two sets differ in at least as many shingles as their parities in bits.
    """
    odd = np.bincount((shingle_set & np.uint64(PARITY_BITS - 1)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def _links(docs: DataFrame, visits: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``low, high`` with the group and block that they were found in."""
    places = visits.groupBy("doc_id").agg(F.collect_set(F.struct("group_id", "block")).alias("places"))
    rows = docs.select("doc_id", F.col("text").cast("string").cast("binary").alias("text")).join(
        places.hint("merge"), "doc_id")  # one plan at every size
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in text_slices(batch.column(1)):
                part = batch.slice(start, end - start)
                doc, run = _sets(part.column(1).to_pylist(), words)
                bounds = np.searchsorted(doc, np.arange(len(part) + 1))
                sets = [run[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), pa.array(sets, pa.binary())],
                                                 names=["doc_id", "places", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held = None, {}

        def links() -> pa.RecordBatch:
            found = link_sets(list(held), list(held.values()), percent) if len(held) > 1 else []
            low, high = zip(*found) if found else ((), ())
            return pa.RecordBatch.from_arrays([
                pa.array(low, id_arrow), pa.array(high, id_arrow), pa.array([place[0]] * len(low), pa.int64()),
                pa.array([place[1]] * len(low), pa.int32())], names=["low", "high", "group_id", "block"])

        for batch in batches:
            id_arrow = batch.column(2).type
            for group, block, doc_id, data in zip(*(c.to_pylist() for c in batch.columns)):
                if (group, block) != place:
                    if len(held) > 1:
                        yield links()
                    place, held = (group, block), {}
                held[doc_id] = np.frombuffer(data, np.uint64)
        if len(held) > 1:
            yield links()

    place_type = rows.schema["places"].dataType.simpleString()
    sets = rows.mapInArrow(whole_sets, f"doc_id {id_type}, places {place_type}, shingles binary").select(
        F.explode("places").alias("place"), "doc_id", "shingles").select("place.group_id", "place.block", "doc_id", "shingles")
    return sets.repartition("group_id", "block").sortWithinPartitions("group_id", "block").mapInArrow(
        compare, f"low {id_type}, high {id_type}, group_id long, block int")


def document_groups(docs: DataFrame, words: int = WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    The component is the smallest ``doc_id`` reachable by links.  Documents
    with equal sets are linked and compared with others once.  A document
    without words is linked with nothing.

    Within a group of several blocks, documents linked to its first document
    are known to belong together; the others visit all blocks of the group.
    """
    found = stored(signatures(docs, words, percent), "shingle-signatures")
    sets = found.where("n > 0").groupBy("set_id", "n").agg(
        F.min(F.struct("doc_id", "group_id", "shared", "tokens")).alias("first"))
    firsts = stored(sets.select("set_id", "n", "first.*"), "distinct-sets")
    visits = stored(_visits(firsts, percent), "visits")
    links = stored(_links(docs, visits, words, percent), "similar-pairs")
    split = visits.where("block > 0").select("group_id").distinct()
    if not split.isEmpty():
        leaders = firsts.groupBy("group_id").agg(F.min("doc_id").alias("leader"))
        ends = links.select("group_id", "block", F.col("low").alias("root"), F.col("high").alias("doc_id"))
        ends = ends.unionAll(ends.select("group_id", "block", "root", F.col("root").alias("doc_id"))).distinct()
        near = ends.join(leaders, "group_id").where("doc_id = leader").select("group_id", "block", "root")
        settled = ends.join(near, ["group_id", "block", "root"]).select("group_id", "doc_id")
        blocks = visits.join(split, "group_id").groupBy("group_id").agg(F.max("block").alias("last"))
        loose = firsts.select("doc_id", "group_id").join(split, "group_id").join(
            settled, ["group_id", "doc_id"], "left_anti").join(blocks, "group_id").select(
            "doc_id", "group_id", F.explode(F.sequence(F.lit(0), "last")).alias("block"))
        if not loose.isEmpty():
            again = visits.join(loose.select("group_id").distinct(), "group_id").select(*loose.columns).unionAll(loose)
            links = links.unionAll(_links(docs, again, words, percent))
    reached = components(links.select("low", "high"))
    classes = firsts.select("set_id", "n", F.col("doc_id").alias("node")).join(reached, "node", "left").select(
        "set_id", "n", F.coalesce("component", "node").alias("component_id"))
    filled = found.where("n > 0").select("doc_id", "set_id", "n").join(classes, ["set_id", "n"]).select(
        "doc_id", F.col("n").alias("n_shingles"), "component_id")
    return filled.unionAll(found.where("n = 0").select("doc_id", "n", "doc_id"))


def keep_first_of_groups(docs: DataFrame, words: int = WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``docs`` with one document, the smallest ``doc_id``, of each component."""
    dropped = document_groups(docs, words, percent).where("doc_id != component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
