"""Groups of near copies: an exact Jaccard join on word shingles.

The join is the sparse product of the incidence matrix of documents and shingles
with its transpose. It is computed in blocks, after all rows that can't reach the
similarity are gone:

1. A document links only if that share of its shingles stands in other documents
   too. Counting repeated shingles needs each shingle once per piece of text, and
   leaves only copies and near copies. Equal sets go on as one row.
2. Two linked sets share one of their rarest shingles, as many as the size bound
   lets them differ in. Documents that share one, directly or through others, form a
   cluster, which no link leaves.
3. Clusters are cut into blocks, and each pair of blocks is multiplied in one task.
   It yields the block's groups and link counts, never its pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reportcut.llm.components import connected_components
from reportcut.llm.frames import limit_batches, release_memory, with_text_columns
from reportcut.llm.words import SPACED, Chunk, chunks, mix, ngram_hashes, words
from reportcut.session import reliable_checkpoint

SHINGLE_WORDS = 5
#: Percent of the union that two documents share at least.
SIMILARITY = 80

_PIECE_BYTES = 1 << 22
_BUCKET_SHINGLES = 1_000_000
_BLOCK_DOCUMENTS = 1024
_COLUMNS = 4096
_BITMAP_BITS = 1 << 25


def shingle_sets(chunk: Chunk, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; one with fewer words than a
    shingle has all of them as one, and one without words has none."""
    hashes, rows = words(chunk, SPACED)
    shingles = ngram_hashes(hashes, size)
    out = []
    for a, b in zip(rows.tolist(), rows[1:].tolist()):
        if b - a < size:
            out.append(ngram_hashes(hashes[a:b], b - a) if b > a else hashes[:0])
        else:
            own = np.sort(shingles[a : b - size + 1])
            out.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
    return out


def _signatures(docs: DataFrame) -> DataFrame:
    """Per document the size of its set and two sums that equal sets share."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        sets = [s for chunk in chunks(texts) for s in shingle_sets(chunk)]
        sums = [np.array([f(s).sum(dtype=np.uint64) for s in sets], np.uint64) for f in (lambda s: s, lambda s: mix(s * s))]
        return [pa.array([len(s) for s in sets], pa.int64()), *[pa.array(x.view(np.int64)) for x in sums]]

    return with_text_columns(docs, compute, "n_shingles long, sum1 long, sum2 long", keep_text=False)


def _pieces(batches):
    """Shingle sets with their document ids, about 4 MB of text at a time."""
    ids, sets, size = [], [], 0
    for batch in batches:
        own = batch["doc_id"].to_pylist()
        for chunk in chunks(batch["text"]):
            found = shingle_sets(chunk)
            ids += own[chunk.first : chunk.first + len(found)]
            sets += found
            size += len(chunk.data)
            if size >= _PIECE_BYTES:
                yield np.array(ids, np.int64), sets
                ids, sets, size = [], [], 0
    if ids:
        yield np.array(ids, np.int64), sets


def _repeated(values: np.ndarray) -> np.ndarray:
    """Sorted values that occur more than once."""
    values = np.sort(values)
    return np.unique(values[1:][values[1:] == values[:-1]])


def _is_in(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Whether each value is in a sorted array."""
    if not len(among):
        return np.zeros(len(values), bool)
    return among[np.minimum(np.searchsorted(among, values), len(among) - 1)] == values


def repeated_shingles(docs: DataFrame, n_buckets: int) -> DataFrame:
    """How many shingles of each document stand in others too (``repeated``).

    Shingles are dealt into buckets by hash. One that a piece of text has several
    times is known to be repeated there and goes on once, so a shingle of a third of
    all documents makes a bucket no larger than others. Two shingles in 2**32 of a
    bucket look alike; then the number is too high, never too low.
    """
    schema = "bucket int, piece long, docs binary, counts binary, known binary, shingles binary, repeated binary"

    def bucket_of(shingles: np.ndarray) -> np.ndarray:
        return ((shingles >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).astype(np.int32)

    def deal(batches):
        for ids, sets in _pieces(batches):
            shingles = np.concatenate(sets)
            owner = np.repeat(np.arange(len(ids)), [len(s) for s in sets])
            common = _repeated(shingles)
            single = ~_is_in(shingles, common)
            bucket = bucket_of(shingles)
            order = np.argsort(bucket, kind="stable")
            bounds = np.searchsorted(bucket[order], np.arange(n_buckets + 1))
            common_bounds = np.searchsorted(bucket_of(common), np.arange(n_buckets + 1))
            low = mix(shingles).astype(np.uint32)
            low_common = mix(common).astype(np.uint32)
            rows = []
            for b in range(n_buckets):
                at = order[bounds[b] : bounds[b + 1]]
                if not len(at):
                    continue
                here, alone = owner[at], single[at]
                first = np.concatenate([[0], np.flatnonzero(here[1:] != here[:-1]) + 1])
                counts = np.add.reduceat(alone, first, dtype=np.int32)
                known = np.add.reduceat(~alone, first, dtype=np.int32)
                also = low_common[common_bounds[b] : common_bounds[b + 1]]
                rows.append((b, int(ids[0]), *(x.tobytes() for x in (ids[here[first]], counts, known, low[at[alone]], also))))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, kind) for x, kind in zip(zip(*rows), [pa.int32(), pa.int64(), *[pa.binary()] * 5])],
                    ["bucket", "piece", "docs", "counts", "known", "shingles", "repeated"],
                )
            del shingles, owner, rows
            release_memory()

    def read(column: pa.ChunkedArray, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(column.to_pylist()), kind)

    def count(table: pa.Table) -> pa.Table:
        """The answer to each piece of text: its documents with their repeated shingles."""
        counts, shingles, also = (read(table[c], k) for c, k in (("counts", np.int32), ("shingles", np.uint32), ("repeated", np.uint32)))
        found = _is_in(shingles, _repeated(np.concatenate([shingles, also, also])))
        total = np.concatenate([[0], np.cumsum(found)])
        ends = np.cumsum(counts)
        repeated = (read(table["known"], np.int32) + total[ends] - total[ends - counts]).astype(np.int32)
        bounds = np.cumsum([0, *[len(docs) // 8 for docs in table["docs"].to_pylist()]])
        answers = [repeated[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
        del shingles, also, found, total
        release_memory()
        return pa.table({"piece": table["piece"], "docs": table["docs"], "repeated": pa.array(answers, pa.binary())})

    def add_up(table: pa.Table) -> pa.Table:
        ids, at = np.unique(read(table["docs"], np.int64), return_inverse=True)
        repeated = np.bincount(at, weights=read(table["repeated"], np.int32), minlength=len(ids))
        return pa.table({"doc_id": ids, "repeated": repeated.astype(np.int64)})

    limit_batches(docs.sparkSession)
    dealt = docs.select("doc_id", "text").mapInArrow(deal, schema)
    answers = dealt.groupBy("bucket").applyInArrow(count, "piece long, docs binary, repeated binary")
    summed = answers.groupBy("piece").applyInArrow(add_up, "doc_id long, repeated long")
    return summed.groupBy("doc_id").agg(F.sum("repeated").alias("repeated"))


def _among(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Documents whose id is in ``wanted``, and a few more.

    The ids go to the tasks as a bitmap of their hashes, of at most 4 MB, so that most
    other texts needn't be shuffled for the join that follows.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(_BITMAP_BITS))
    bucket, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    bitmaps = wanted.groupBy(bucket.alias("_bucket")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2 == 1
    return docs.join(F.broadcast(bitmaps), bucket == F.col("_bucket")).where(is_set).select(docs.columns)


def _candidate_sets(docs: DataFrame, signatures: DataFrame, similarity: int) -> DataFrame:
    """One document of each distinct set that may link, with the set and its copies."""
    total = signatures.agg(F.sum("n_shingles")).first()[0] or 0
    repeated = repeated_shingles(docs, max(1, -(-total // _BUCKET_SHINGLES)))
    able = signatures.join(repeated, "doc_id").where(F.col("repeated") * 100 >= F.col("n_shingles") * similarity)
    firsts = reliable_checkpoint(
        able.groupBy("sum1", "sum2", "n_shingles").agg(F.min("doc_id").alias("doc_id"), F.count_distinct("doc_id").alias("copies"))
    )

    def compute(texts: pa.Array) -> list[pa.Array]:
        sets = [s.view(np.int64) for chunk in chunks(texts) for s in shingle_sets(chunk)]
        return [pa.array(sets, pa.list_(pa.int64()))]

    texts = _among(docs.select("doc_id", "text"), firsts).join(firsts.select("doc_id", "copies", "sum1"), "doc_id")
    sets = with_text_columns(texts, compute, "shingles array<long>", keep_text=False)
    return reliable_checkpoint(sets.dropDuplicates(["doc_id", "sum1"]).drop("sum1"))


def _clusters(sets: DataFrame, similarity: int) -> DataFrame:
    """Documents that share one of their rarest shingles get the same ``cluster``."""
    entries = sets.select("doc_id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    spread = entries.groupBy("shingle").agg(F.count(F.lit(1)).alias("n_docs")).where("n_docs > 1")
    shared = entries.join(spread, "shingle")
    # A link may lack n - ceil(n * similarity) of a set's shingles, so it holds one of
    # the next more. The set's shingles that no other has come first among these.
    rarest = Window.partitionBy("doc_id").orderBy("n_docs", "shingle")
    alone = F.col("n") - F.count(F.lit(1)).over(Window.partitionBy("doc_id"))
    allowed = F.col("n") - F.ceil(F.col("n") * similarity / 100) + 1
    placed = shared.select("doc_id", "shingle", F.row_number().over(rarest).alias("place"), (allowed - alone).alias("most"))
    leads = reliable_checkpoint(placed.where("place <= most").select("shingle", F.col("doc_id").alias("a")))
    return connected_components(leads.join(leads.groupBy("shingle").agg(F.min("a").alias("b")), "shingle").select("a", "b"))


def overlaps(rows: list[np.ndarray], columns: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections between two blocks of sets: the product of their
    incidence matrices, summed over slices of the shingles that both blocks have."""
    out = np.zeros((len(rows), len(columns)), dtype=np.float32)
    sides = [(np.concatenate(x), np.repeat(np.arange(len(x)), [len(s) for s in x])) for x in (rows, columns)]
    shared = np.intersect1d(sides[0][0], sides[1][0])
    if rows is columns:
        shared = _repeated(sides[0][0])
    for start in range(0, len(shared), _COLUMNS):
        part = shared[start : start + _COLUMNS]
        matrices = []
        for shingles, owner in sides:
            here = _is_in(shingles, part)
            matrix = np.zeros((int(owner[-1]) + 1, len(part)), dtype=np.float32)
            matrix[owner[here], np.searchsorted(part, shingles[here])] = 1
            matrices.append(matrix)
        out += matrices[0] @ matrices[1].T
    return out.astype(np.int64)


def _roots(links: np.ndarray) -> np.ndarray:
    """The first row of each row's connected group in a symmetric matrix of links."""
    root = np.full(len(links), -1)
    for start in range(len(links)):
        if root[start] < 0:
            edge = np.zeros(len(links), bool)
            edge[start] = True
            while edge.any():
                root[edge] = start
                edge = links[edge].any(axis=0) & (root < 0)
    return root


def _block_links(table: pa.Table, similarity: int) -> pa.Table:
    """Links within a block (``low`` = ``high``) or between two: per document one it
    is connected to, and how many documents it links with."""
    table = table.sort_by("doc_id")
    ids, copies = table["doc_id"].to_numpy(), table["copies"].to_numpy()
    part = table["part"].to_numpy()
    offsets = np.concatenate([[0], np.cumsum(table["shingles"].combine_chunks().value_lengths().to_numpy())])
    values = table["shingles"].combine_chunks().flatten().to_numpy()
    sets = [values[a:b] for a, b in zip(offsets, offsets[1:])]
    sizes = np.diff(offsets)
    shared = overlaps(sets, sets)
    links = shared * 100 >= (sizes[:, None] + sizes[None, :] - shared) * similarity
    np.fill_diagonal(links, False)
    if table["low"][0] != table["high"][0]:
        links &= part[:, None] != part[None, :]
    return pa.table({"a": ids, "b": ids[_roots(links)], "n_links": links.astype(np.int64) @ copies})


def link_sets(sets: DataFrame, similarity: int = SIMILARITY, block: int = _BLOCK_DOCUMENTS) -> tuple[DataFrame, DataFrame]:
    """Components of linked sets, and the number of documents that each links with."""
    clusters = _clusters(sets, similarity)
    sizes = clusters.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("parts"))
    dealt = (
        sets.join(clusters.withColumnRenamed("node", "doc_id"), "doc_id")
        .join(sizes, "component")
        .withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("component", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "doc_id", "copies", "shingles")
    )
    found = reliable_checkpoint(
        dealt.groupBy("component", "low", "high").applyInArrow(lambda t: _block_links(t, similarity), "a long, b long, n_links long")
    )
    return connected_components(found.select("a", "b")), found.groupBy(F.col("a").alias("doc_id")).agg(F.sum("n_links").alias("n_links"))


def near_copy_groups(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """One row per document with the group of near copies that it belongs to.

    Two documents link when their sets of 5-word shingles share ``similarity`` percent
    of their union or more. ``component_id`` is the smallest ``doc_id`` that a document
    reaches over links, ``n_links`` the number it links with directly. Words stand
    between white space, with A-Z as a-z. A document of fewer than 5 words has them all
    as one shingle. Null, empty and blank texts have no shingles and link with nothing.
    Repeated rows are copies of each other; rows without a ``doc_id`` have no group.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signatures = reliable_checkpoint(_signatures(docs))
    known = docs.where("doc_id is not null")
    sets = _candidate_sets(known, signatures.where("doc_id is not null and n_shingles > 0"), similarity)
    components, links = link_sets(sets, similarity)
    copies = (
        signatures.where("doc_id is not null and n_shingles > 0")
        .groupBy("sum1", "sum2", "n_shingles")
        .agg(F.min("doc_id").alias("first"), F.count_distinct("doc_id").alias("copies"))
    )
    keys = ["sum1", "sum2", "n_shingles"]
    return (
        signatures.join(copies, keys, "left")
        .join(components.select(F.col("node").alias("first"), "component"), "first", "left")
        .join(links.withColumnRenamed("doc_id", "first"), "first", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first", "doc_id")).alias("component_id"),
            F.when(F.col("doc_id").isNotNull(), F.coalesce("n_links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        )
    )


def first_of_each_group(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """Keep of every group of near copies the document with the smallest id.

    Documents without words stay, and so do those without an id."""
    groups = near_copy_groups(docs, similarity)
    dropped = groups.where("component_id <> doc_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
