"""Exact near-duplicate classes by the Jaccard similarity of word shingles.

A document links to another when their shingle sets overlap enough. The join
loses no link and yet compares few pairs:

1. A document of which more than a quarter of the shingles occur in no other
   text has no link. One pass finds most of these, so that only the sets of
   possible near-duplicates travel.
2. These sets are put into groups of similar documents (equal smallest hashes)
   and linked inside each group to a few members that stand for the others.
3. Between what is then still apart, any link must share one of both sets'
   rarest shingles. This gives the token-group matrix: for each such shingle
   the groups that hold it. A bound on the difference of two sets, from
   parity bits, opens only the pairs that can qualify, and these are compared
   in full. The sets of a frequent shingle are dealt into blocks of bounded
   size, which meet wherever they hold different classes.

Equal sets are one node throughout, named by a 64-bit hash of the set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.components import components, joined
from panelspark.llm.session import ship_package, stored
from panelspark.llm.words import find_words, mix, shingles, text_blocks

KEYS = 2  #: groups that each document is put into
GROUP = 2048  #: most documents in a group, and sets in a block of a frequent shingle
SAMPLED = 3 << 61  #: shingle hashes below this, 3 of 8, are counted to find possible copies
ORDER_CELLS = 1 << 22
BITS = 1024  #: parity bits of a set
_MANY = np.uint32(0xFFFFFFFF)


def distinct_shingles(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each document, end to end, and where each document's begin."""
    found, runs = shingles(find_words(data, offsets, lower=True), width)
    doc = np.repeat(np.arange(len(runs)), runs)
    order = np.lexsort((found, doc))
    found, doc = found[order], doc[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (doc[1:] != doc[:-1])
    found, doc = found[new], doc[new]
    return found, np.searchsorted(doc, np.arange(len(runs) + 1))


def set_names(found: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of each document's set, whatever the order of its members; 0 for the empty set."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(found), dtype=np.uint64)])
    return mix(sums[first[1:]] - sums[first[:-1]]).view(np.int64)


def possible_copies(docs: DataFrame, width: int, lack: float) -> DataFrame:
    """``doc_id`` of all documents with a share of at most ``lack`` of shingles found in no other set.

    Only 3 of 8 hashes are counted, which finds too many rather than too few. Shingles that several texts of a batch share travel once.
    """
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = "part int, batch long, head boolean, a binary, b binary, c binary"

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_id = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for rows, data, offsets in text_blocks(batch["text"], 4 << 20):
                found, first = distinct_shingles(data, offsets, width)
                name = set_names(found, first).view(np.uint64).astype(np.uint32)
                doc = np.repeat(np.arange(len(first) - 1, dtype=np.uint32), np.diff(first))
                low = found < np.uint64(SAMPLED)
                found, doc = found[low], doc[low]
                order = np.argsort(found, kind="stable")
                found, doc = found[order], doc[order]
                start = np.flatnonzero(np.r_[True, found[1:] != found[:-1]]) if len(found) else np.zeros(0, int)
                tag = name[doc]
                many = np.minimum.reduceat(tag, start) != np.maximum.reduceat(tag, start) if len(start) else np.zeros(0, bool)
                doc = doc.copy()
                doc[start[many]] = _MANY
                send = ~np.repeat(many, np.diff(np.r_[start, len(found)]))
                send[start[many]] = True
                found, doc, tag = found[send], doc[send], tag[send]
                part = (found >> np.uint64(32)) % np.uint64(parts)
                order = np.argsort(part, kind="stable")
                cuts = np.searchsorted(part[order], np.arange(parts + 1))
                token = found.astype(np.uint32)
                cut = lambda x: [x[order[i:j]].tobytes() for i, j in zip(cuts, cuts[1:])]
                head = [np.ascontiguousarray(ids[rows].astype(np.int64)).tobytes(), np.diff(first).astype(np.uint32).tobytes(), b""]
                columns = [[*range(parts), batch_id % parts], [batch_id] * (parts + 1), [False] * parts + [True], *([*cut(x), h] for x, h in zip((token, tag, doc), head))]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, (pa.int32(), pa.int64(), pa.bool_(), pa.binary(), pa.binary(), pa.binary()))], ["part", "batch", "head", "a", "b", "c"])
                batch_id += 1

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        heads, rows = rows[rows["head"]], rows[~rows["head"]]
        read = lambda name: np.concatenate([np.frombuffer(x, np.uint32) for x in rows[name]] or [np.zeros(0, np.uint32)])
        token, tag, doc = read("a"), read("b"), read("c")
        batch = np.repeat(np.arange(len(rows)), [len(x) // 4 for x in rows["a"]])
        order = np.argsort(token, kind="stable")
        start = np.flatnonzero(np.r_[True, np.diff(token[order]) != 0]) if len(token) else np.zeros(0, int)
        alone = np.zeros(len(token), bool)
        if len(start):
            t, d = tag[order], doc[order]
            single = (np.minimum.reduceat(t, start) == np.maximum.reduceat(t, start)) & (np.maximum.reduceat(d, start) != _MANY)
            alone[order] = np.repeat(single, np.diff(np.r_[start, len(token)]))
        cuts = np.searchsorted(batch[alone], np.arange(len(rows) + 1))
        lonely = doc[alone]
        out = pd.DataFrame({"part": 0, "batch": rows["batch"].to_numpy(), "head": False, "a": [lonely[i:j].tobytes() for i, j in zip(cuts, cuts[1:])], "b": b"", "c": b""})
        return pd.concat([heads, out[out["a"].str.len() > 0]])

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        head = rows[rows["head"]].iloc[0]
        ids, size = np.frombuffer(head["a"], np.int64), np.frombuffer(head["b"], np.uint32)
        lonely = np.frombuffer(b"".join(rows.loc[~rows["head"], "a"]), np.uint32)
        return pd.DataFrame({"doc_id": ids[(np.bincount(lonely, minlength=len(ids)) <= lack * size) & (size > 0)]})

    sent = docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(spread, schema)
    return sent.groupBy("part").applyInPandas(count, schema).groupBy("batch").applyInPandas(choose, "doc_id long")


def pack_tokens(tokens: np.ndarray) -> bytes:
    """The upper 48 bits of each sorted shingle hash. For two sets of n and m shingles, a false match has a chance of n * m / 2**48."""
    return np.ascontiguousarray((tokens >> np.uint64(16)).view(np.uint8).reshape(-1, 8)[:, :6]).tobytes()


def unpack_tokens(packed: bytes) -> np.ndarray:
    whole = np.zeros((len(packed) // 6, 8), np.uint8)
    whole[:, :6] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    return whole.view(np.uint64).ravel()


def id_filter(ids: DataFrame, documents: int) -> np.ndarray:
    """Bits that say which cells of a hash table hold one of ``ids``: 16 to 32 per document, at most 32 MB in all."""
    cells = 1 << min(max((16 * documents).bit_length(), 18), 28)
    piece = 1 << 15  # what one bitmap holds
    cell = cell_of("doc_id", cells)
    found = ids.groupBy((cell / piece).cast("int").alias("piece")).agg(F.bitmap_construct_agg((cell % piece).cast("long")).alias("bits"))
    marks = np.zeros((cells // piece, piece // 8), np.uint8)
    for row in found.toLocalIterator():
        marks[row["piece"]] = np.frombuffer(row["bits"], np.uint8)
    return marks.ravel()


def shingle_sets(docs: DataFrame, wanted: np.ndarray, width: int) -> DataFrame:
    """``doc_id, n_shingles, node`` of all documents, with the set itself where the bits of ``wanted`` hold the id's cell.

    The set comes with ``keys`` (its smallest members under several orders)
    and ``bits`` (the parity of its members in a few cells).
    """
    shared = docs.sparkSession.sparkContext.broadcast(wanted)
    schema = "doc_id long, n_shingles long, node long, tokens binary, keys array<long>, bits binary"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = shared.value
        for batch in batches:
            cell = batch["cell"].to_numpy(zero_copy_only=False)
            listed = (marks[cell >> 3] >> (cell & 7) & 1).astype(bool)
            for rows, data, offsets in text_blocks(batch["text"]):
                found, first = distinct_shingles(data, offsets, width)
                size, name = np.diff(first), set_names(found, first)
                tokens, keys, bits = [None] * len(size), [None] * len(size), [None] * len(size)
                for i in np.flatnonzero(listed[rows] & (size > 0)):
                    own = found[first[i]:first[i + 1]]
                    tokens[i] = pack_tokens(own)
                    keys[i] = [int(mix(own * np.uint64(2 * k + 1)).min().view(np.int64)) for k in range(KEYS)]
                    bits[i] = np.packbits(np.bincount((own % np.uint64(BITS)).astype(np.int64), minlength=BITS) & 1).tobytes()
                some = batch.slice(rows.start, rows.stop - rows.start)
                yield pa.RecordBatch.from_arrays([some["doc_id"], pa.array(size, pa.int64()), pa.array(name, mask=size == 0), pa.array(tokens, pa.binary()), pa.array(keys, pa.list_(pa.int64())), pa.array(bits, pa.binary())],
                                                 ["doc_id", "n_shingles", "node", "tokens", "keys", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text", cell_of("doc_id", 8 * len(wanted)).alias("cell")).mapInArrow(read, schema)


def cell_of(column: str, cells: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(cells)).cast("int")


def similar(both: np.ndarray, one: np.ndarray, other: np.ndarray, percent: int) -> np.ndarray:
    """Whether an overlap of two set sizes reaches the similarity, in whole numbers."""
    return 100 * both >= percent * (one + other - both)


def link_group(nodes: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links from members that stand for others to all members similar to them, until none is left."""
    size = np.array([len(s) for s in sets])
    token, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), size)
    order = np.argsort(token, kind="stable")
    token, owner = token[order], owner[order]
    free, links = np.ones(len(sets), bool), []
    for i in range(len(sets)):
        if not free[i]:
            continue
        free[i] = False
        low, high = np.searchsorted(token, sets[i], "left"), np.searchsorted(token, sets[i], "right")
        reach = high - low
        at = np.arange(reach.sum()) + np.repeat(low - (np.cumsum(reach) - reach), reach)
        both = np.bincount(owner[at], minlength=len(sets))
        near = free & similar(both, size[i], size, percent)
        links += [(int(nodes[i]), int(nodes[j])) for j in np.flatnonzero(near)]
        free &= ~near
    return links


def group_links(sets: DataFrame, percent: int) -> DataFrame:
    """``a, b``: links inside groups of documents with an equal key.

    A group of any size is split; each part also gets the group's first
    member, to which members of all parts can link.
    """
    keyed = sets.select("node", F.explode("keys").alias("key"))
    groups = keyed.groupBy("key").agg(F.count("*").alias("rows"), F.min("node").alias("leader")).where("rows > 1")
    count = F.ceil(F.col("rows") / GROUP).cast("int")
    parts = F.when(F.col("node") == F.col("leader"), F.sequence(F.lit(0), count - 1)).otherwise(F.array(F.pmod(F.xxhash64("node"), count).cast("int")))
    placed = keyed.join(groups, "key").select("node", "key", F.explode(parts).alias("part"), (F.col("node") != F.col("leader")).alias("later"))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["later", "node"])
        return pd.DataFrame(link_group(rows["node"].to_numpy(), [unpack_tokens(x) for x in rows["tokens"]], percent), columns=["a", "b"])

    return placed.join(sets.select("node", "tokens"), "node").groupBy("key", "part").applyInPandas(link, "a long, b long")


def common_cells(sets: DataFrame) -> np.ndarray:
    """How many shingles of all sets fall into each of a fixed number of hash cells.

    Frequent shingles stand out, which gives a cheap order from rare to
    common, the same for all sets. It only orders and never filters.
    """
    pieces = 64

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(ORDER_CELLS, np.int64)
        for batch in batches:
            every = unpack_tokens(b"".join(batch["tokens"]))
            total += np.bincount((every % np.uint64(ORDER_CELLS)).astype(np.int64), minlength=ORDER_CELLS)
        if total.any():
            yield pd.DataFrame({"piece": range(pieces), "counts": [x.tobytes() for x in np.minimum(total, 65_535).astype(np.uint16).reshape(pieces, -1)]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.sum([np.frombuffer(x, np.uint16) for x in rows["counts"]], axis=0, dtype=np.int64)
        return pd.DataFrame({"piece": rows["piece"].iloc[:1], "counts": [np.minimum(total, 65_535).astype(np.uint16).tobytes()]})

    schema = "piece int, counts binary"
    out = np.zeros((pieces, ORDER_CELLS // pieces), np.uint16)
    for row in sets.select("tokens").mapInPandas(tally, schema).groupBy("piece").applyInPandas(add, schema).collect():  # 2 bytes a cell
        out[row["piece"]] = np.frombuffer(row["counts"], np.uint16)
    return out.ravel()


def token_groups(sets: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """``token, rows, node, n, bits``: the rare shingles that sets of different classes share.

    Every set lists its shingles in one order for all, rarest first. Two sets
    of the asked similarity share a shingle within the first part of both.
    ``rows`` says how many sets list the shingle there.
    """
    spark = sets.sparkSession
    common = spark.sparkContext.broadcast(common_cells(sets))

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, parts = batch["node"].to_numpy(), []
            for tokens in batch["tokens"]:
                own = unpack_tokens(tokens.as_py())
                length = len(own) - -(-percent * len(own) // 100) + 1
                parts.append(own[np.lexsort((own, common.value[(own % np.uint64(ORDER_CELLS)).astype(np.int64)]))[:length]])
            counts = [len(p) for p in parts]
            if counts:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(parts).view(np.int64)), pa.array(np.repeat(node, counts))], ["token", "node"])

    listed = sets.select("node", "tokens").mapInArrow(rarest, "token long, node long")
    matrix = listed.join(classes, "node", "left").select("token", "node", F.coalesce("component", "node").alias("group"))
    between = matrix.groupBy("token").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("rows")).where("low < high").select("token", "rows")
    return matrix.drop("group").join(between, "token").join(sets.select("node", "n", "bits"), "node")


def meeting_blocks(rows: DataFrame) -> DataFrame:
    """``rows`` of frequent tokens once for each pair of blocks in which they meet another class.

    ``_low`` and ``_high`` number the two blocks, ``_later`` marks the rows of the
    second. Rows of a token's largest class never meet each other, and tokens
    left with one class are dropped.
    """
    sizes = rows.groupBy("token", "group").agg(F.count("*").alias("size"))
    tokens = (sizes.groupBy("token").agg(F.max(F.struct("size", "group")).alias("_most"), F.sum("size").alias("_all"), F.count("*").alias("_classes")).where("_classes > 1")
              .select("token", F.col("_most.group").alias("_largest"), F.ceil(F.col("_most.size") / GROUP).cast("int").alias("_own"), F.ceil((F.col("_all") - F.col("_most.size")) / GROUP).cast("int").alias("_rest")))
    largest, salt = F.col("group") == F.col("_largest"), F.xxhash64("node")
    block = F.when(largest, F.pmod(salt, "_own")).otherwise(F.col("_own") + F.pmod(salt, "_rest")).cast("int")
    others = F.sequence(F.when(largest, F.col("_own")).otherwise(0), F.col("_own") + F.col("_rest") - 1)
    met = rows.join(tokens, "token").withColumn("_block", block).withColumn("_other", F.explode(others))
    return met.select(*rows.columns, F.least("_block", "_other").alias("_low"), F.greatest("_block", "_other").alias("_high"), (F.col("_block") > F.col("_other")).alias("_later"))


def placed_rows(rows: DataFrame, buckets: int, nearest_only: bool) -> DataFrame:
    """``rows`` with the ``_bucket, _low, _high`` in which they are compared.

    Rare tokens are whole in one bucket. Frequent ones are split: with
    ``nearest_only`` into blocks that are only compared within, else so that
    all rows of different classes meet.
    """
    frequent = F.col("rows") > GROUP
    whole = F.pmod(F.xxhash64("token"), F.lit(buckets))
    if nearest_only:
        salt = F.when(frequent, F.pmod(F.xxhash64("node"), F.ceil(F.col("rows") / GROUP))).otherwise(0).cast("int")
        return rows.select("*", salt.alias("_low"), salt.alias("_high"), F.lit(False).alias("_later"), F.when(frequent, F.col("token")).otherwise(whole).alias("_bucket"))
    rare = rows.where(~frequent).select("*", F.lit(0).alias("_low"), F.lit(0).alias("_high"), F.lit(False).alias("_later"), whole.alias("_bucket"))
    return rare.unionByName(meeting_blocks(rows.where(frequent)).withColumn("_bucket", F.col("token")))


def open_pairs(shared: DataFrame, classes: DataFrame, percent: int, nearest_only: bool) -> DataFrame:
    """``a, b``: nodes of different classes that share a token and may be similar by their ``bits``.

    With ``nearest_only`` two classes give just their most promising pair of
    each task, and frequent tokens are searched in part. That joins most classes that belong together; a second call
    with the new classes then opens all that is left.
    """
    buckets = 4 * int(shared.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = shared.join(classes, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["token", "_later", "n", "node"])
        token, node, group, n = (rows[c].to_numpy() for c in ("token", "node", "group", "n"))
        bits = np.frombuffer(b"".join(rows["bits"]), np.uint64).reshape(-1, BITS // 64)
        start = np.flatnonzero(np.r_[True, token[1:] != token[:-1]])
        later, two_blocks = rows["_later"].to_numpy(), rows["_low"].iloc[0] < rows["_high"].iloc[0]
        found: dict[tuple, tuple] = {}
        for low, high in zip(start, np.r_[start[1:], len(token)]):
            second = low + int((~later[low:high]).sum()) if two_blocks else low
            for i in range(low, second if two_blocks else high - 1 if (group[low:high] != group[low]).any() else low):
                least, most = np.searchsorted(n[second:high], [-(-percent * n[i] // 100), 100 * n[i] // percent + 1])  # other sizes can't be similar
                begin, end = max(i + 1, second + int(least)), second + int(most)
                far = np.bitwise_count(bits[i] ^ bits[begin:end]).sum(1)
                fits = (group[begin:end] != group[i]) & ((100 + percent) * far.astype(np.int64) <= (100 - percent) * (n[i] + n[begin:end]))
                for j in begin + np.flatnonzero(fits):
                    pair = (int(min(node[i], node[j])), int(max(node[i], node[j])))
                    key = (min(group[i], group[j]), max(group[i], group[j])) if nearest_only else pair
                    found[key] = min(found.get(key, (BITS, pair)), (int(far[j - begin]), pair))
        return pd.DataFrame([pair for _, pair in found.values()], columns=["a", "b"])

    return placed_rows(rows, buckets, nearest_only).drop("rows").groupBy("_bucket", "_low", "_high").applyInPandas(compare, "a long, b long").distinct()


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole sets are similar."""

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            one, other = ([unpack_tokens(x) for x in batch[c]] for c in ("one", "other"))
            both = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(one, other)], np.int64)
            size = lambda sets: np.array([len(s) for s in sets], np.int64)
            yield batch.loc[similar(both, size(one), size(other), percent), ["a", "b"]]

    whole = lambda node, name: sets.select(F.col("node").alias(node), F.col("tokens").alias(name))
    return pairs.join(whole("a", "one"), "a").join(whole("b", "other"), "b").select("a", "b", "one", "other").mapInPandas(check, "a long, b long")


def duplicate_classes(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    Shingles are runs of ``width`` words with A-Z folded; documents link when
    their sets' intersection is at least ``percent`` per cent of the union.
    ``component_id`` is the smallest id that links reach. Null texts and texts
    without words have no shingles and stand alone, as do rows without id.
    """
    spark = docs.sparkSession
    ship_package(spark)
    wanted = id_filter(possible_copies(docs, width, 1 - percent / 100), docs.count())
    every = stored(shingle_sets(docs, wanted, width), "shingle-sets")
    sets = stored(every.where("tokens is not null").groupBy("node").agg(F.first("n_shingles").alias("n"), F.first("tokens").alias("tokens"), F.first("keys").alias("keys"), F.first("bits").alias("bits")), "distinct-sets")
    links = stored(group_links(sets, percent), "group-links")
    classes = components(links)
    shared = stored(token_groups(sets, classes, percent), "token-groups")
    for nearest_only in (True, False):
        more = confirmed(open_pairs(shared, classes, percent, nearest_only), sets, percent)
        classes = joined(classes, more)
    named = every.select("doc_id", "n_shingles", "node").join(classes, "node", "left").withColumn("_class", F.coalesce("component", "node"))
    least = named.where("_class is not null").groupBy("_class").agg(F.min("doc_id").alias("component_id"))
    return named.join(least, "_class", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
