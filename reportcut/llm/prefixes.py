"""A trie of conversations: which openings they share, and what that saves.

A language model that keeps the state of a prompt's beginning reads a shared opening
once. Every distinct sequence of first turns is a node of the trie, and its members are
the conversations that start with it.

Turns become digests, and conversations are dealt out by ranges of their digests in
order, so that all members of most nodes lie in one shard. A shard is a matrix with one
row for each conversation, padded with zeros and sorted. A node starts where a row
differs from the one above in this or an earlier column. Only the openings of a shard's
first and last conversation can go on in other shards. Their figures, two rows of a
matrix for each shard, are put together in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportcut.llm.frames import limit_batches
from reportcut.session import reliable_checkpoint, shuffle_partitions

#: Columns of a matrix that are padded at a time. Deeper ones only have the rows that reach them.
_WIDTH = 16
#: Ids of conversations in one row of a list that is spread over shards.
_LISTED = 2000
_NOBODY = hashlib.sha256(b"").hexdigest()
_DIGEST = 16

_COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_SHARD_ROWS = (
    "kind string, shard int, side int, depth long, conv_id long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, size long, code binary, part long, ends string"
)
_SHARED_NODES = (
    "shard int, side int, depth long, conv_id long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, is_first boolean"
)


class Paths(NamedTuple):
    """Sequences of turns, one after another. Row i has the turns from ``starts[i]`` up to
    ``starts[i + 1]``, the first of which is the root. ``counts`` has what is known of
    each place in the order of ``_COUNTS``."""

    starts: np.ndarray
    ids: np.ndarray
    member: np.ndarray
    size: np.ndarray
    counts: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.starts)


class Level(NamedTuple):
    """The nodes of one depth. ``rows`` are the sorted rows that reach it, and ``first``
    says with which of them each node begins."""

    rows: np.ndarray
    first: np.ndarray
    parent: np.ndarray
    member: np.ndarray
    size: np.ndarray
    counts: np.ndarray


def turn_ids(codes: np.ndarray) -> np.ndarray:
    """Numbers from 1 for rows of two 64-bit halves of a digest, in their order."""
    order = np.lexsort((codes[:, 1], codes[:, 0]))
    new = np.ones(len(codes), dtype=bool)
    new[1:] = (codes[order[1:]] != codes[order[:-1]]).any(axis=1)
    ids = np.empty(len(codes), dtype=np.int64)
    ids[order] = np.cumsum(new)
    return ids


def _padded(paths: Paths, rows: np.ndarray, column: int) -> np.ndarray:
    """Some columns of the given rows, with 0 behind a row's end."""
    place = column + np.arange(_WIDTH)
    at = np.minimum(paths.starts[rows][:, None] + place, len(paths.ids) - 1)
    return np.where(place < paths.lengths[rows][:, None], paths.ids[at], 0)


def sorted_rows(paths: Paths, last: np.ndarray) -> np.ndarray:
    """Rows in the order of their turns, and of ``last`` if these are equal."""
    order = np.argsort(last, kind="stable")
    for column in range((int(paths.lengths.max()) - 1) // _WIDTH * _WIDTH, -1, -_WIDTH):
        reaches = paths.lengths[order] > column
        rows = order[reaches]
        order = np.concatenate([order[~reaches], rows[np.lexsort(_padded(paths, rows, column).T[::-1])]])
    return order


def levels(paths: Paths, order: np.ndarray) -> list[Level]:
    """The nodes of all depths, from the root on."""
    out: list[Level] = []
    node = np.zeros(len(order), dtype=np.int64)
    rows, changed = np.arange(len(order)), np.zeros(len(order), dtype=bool)
    for column in range(0, int(paths.lengths.max()), _WIDTH):
        reaches = paths.lengths[order[rows]] > column
        rows, changed = rows[reaches], changed[reaches]
        block = _padded(paths, order[rows], column)
        differs = np.ones((len(rows), _WIDTH + 1), dtype=bool)
        differs[:, 0] = changed
        differs[1:, 1:] = (block[1:] != block[:-1]) | (rows[1:] != rows[:-1] + 1)[:, None]
        begins = np.logical_or.accumulate(differs, axis=1)[:, 1:]
        changed = begins[:, -1]
        for k in range(min(_WIDTH, int(paths.lengths.max()) - column)):
            own = block[:, k] > 0
            here, starts = rows[own], begins[own, k]
            first = np.flatnonzero(starts)
            at = paths.starts[order[here]] + column + k
            parent = node[here[first]]
            node[here] = np.cumsum(starts) - 1
            out.append(
                Level(
                    here,
                    first,
                    parent,
                    np.minimum.reduceat(paths.member[at], first),
                    paths.size[at[first]],
                    np.add.reduceat(paths.counts[at], first, axis=0),
                )
            )
    return out


def add_up(found: list[Level], is_open: list[np.ndarray]) -> None:
    """Add to every node's counts those of its subtree. An open node, which has members
    elsewhere, only gets what its closed children have, and gives nothing to its parent."""
    below: Level | None = None
    for depth in range(len(found) - 1, -1, -1):
        level = found[depth]
        if below is not None:
            closed = ~is_open[depth + 1]
            given = below.counts[closed].copy()
            given[:, 0], given[:, 1] = 0, 1
            total = np.concatenate([np.zeros((1, len(_COUNTS)), np.int64), np.cumsum(given, axis=0)])
            bounds = np.searchsorted(below.parent[closed], np.arange(len(level.first) + 1))
            level.counts[:] += total[bounds[1:]] - total[bounds[:-1]]
        whole = ~is_open[depth]
        level.counts[whole, 2] += level.counts[whole, 1] == 0
        level.counts[whole, 3] += (level.counts[whole, 0] - 1) * level.size[whole]
        below = level


def _listed(ids: np.ndarray) -> str:
    return ",".join(map(str, ids.tolist()))


def _table(columns: dict[str, np.ndarray | list], schema: pa.Schema) -> pa.RecordBatch:
    """A batch with the given columns and nulls in all others."""
    n = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema], schema=schema
    )


def _fields(names: dict[str, pa.DataType]) -> pa.Schema:
    return pa.schema(list(names.items()))


_KINDS = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}


def _arrow(ddl: str) -> pa.Schema:
    return _fields({name: _KINDS[kind] for name, kind in (column.split() for column in ddl.split(","))})


def shard_rows(shard: int, convs: np.ndarray, lengths: np.ndarray, codes: np.ndarray, sizes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One shard's nodes: ``whole`` ones, the figures of those at its ``edge``, and who
    ``ends`` in the latter."""
    schema = _arrow(_SHARD_ROWS)
    starts = np.concatenate([[0], np.cumsum(lengths + 1)])
    turn = np.ones(starts[-1], dtype=bool)
    turn[starts[:-1]] = False
    ids, size = np.ones(len(turn), dtype=np.int64), np.zeros(len(turn), dtype=np.int64)
    ids[turn], size[turn] = turn_ids(codes), sizes
    counts = np.zeros((len(turn), len(_COUNTS)), dtype=np.int64)
    counts[:, 0] = 1
    paths = Paths(starts, ids, np.repeat(convs, lengths + 1), size, counts)
    order = sorted_rows(paths, convs)
    found = levels(paths, order)
    edges = [order[0], order[-1]]
    is_open = []
    for depth, level in enumerate(found):
        mask = np.zeros(len(level.first), dtype=bool)
        for side, at in enumerate((0, -1)):
            mask[at] |= lengths[edges[side]] >= depth
        is_open.append(mask)
    add_up(found, is_open)

    for depth, level in enumerate(found):
        ending = np.add.reduceat((lengths[order[level.rows]] == depth).astype(np.int64), level.first)
        whole = np.flatnonzero(~is_open[depth])
        if len(whole):
            ends = [_NOBODY] * len(whole)
            for i in np.flatnonzero(ending[whole]).tolist():
                first = level.first[whole[i]]
                own = convs[order[level.rows[first : first + ending[whole[i]]]]]
                ends[i] = hashlib.sha256(_listed(own).encode()).hexdigest()
            parent = level.parent[whole]
            open_parent = is_open[depth - 1][parent]
            # The first node of a depth is at the shard's beginning, if that reaches so deep.
            side = np.where((parent == 0) & (lengths[edges[0]] >= depth - 1), 0, 1)
            yield _table(
                {
                    "kind": ["whole"] * len(whole),
                    "shard": np.full(len(whole), shard),
                    "side": pa.array(side, pa.int32(), mask=~open_parent),
                    "depth": np.full(len(whole), depth),
                    "conv_id": level.member[whole],
                    "parent_conv_id": pa.array(found[depth - 1].member[parent], mask=open_parent),
                    "ends": ends,
                }
                | {name: level.counts[whole, i] for i, name in enumerate(_COUNTS)},
                schema,
            )
        for side, at in enumerate((0, -1)):
            if lengths[edges[side]] < depth:
                continue
            node = at % len(level.first)
            again = side == 1 and node == 0 and lengths[edges[0]] >= depth
            place = starts[edges[side]] + depth
            code = codes[place - edges[side] - 1].astype(">u8").tobytes() if depth else bytes(_DIGEST)
            figures = level.counts[node] * (not again)
            row = {"kind": ["edge"], "shard": [shard], "side": [side], "depth": [depth], "conv_id": [level.member[node]], "size": [level.size[node]], "code": [code]}
            yield _table(row | {name: [figures[i]] for i, name in enumerate(_COUNTS)}, schema)
            own = convs[order[level.rows[level.first[node] : level.first[node] + ending[node]]]]
            for part in range(0, 0 if again else len(own), _LISTED):
                listed = {"kind": ["ends"], "shard": [shard], "side": [side], "depth": [depth], "part": [part], "ends": [_listed(own[part : part + _LISTED])]}
                yield _table(listed, schema)


def _read_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    convs, lengths, codes, sizes, shard = [], [], [], [], 0
    for batch in batches:
        if len(batch):
            shard = batch["shard"][0].as_py()
            convs.append(batch["conv_id"].to_numpy())
            lengths.append(batch["codes"].value_lengths().to_numpy())
            codes.append(np.frombuffer(b"".join(batch["codes"].flatten().to_pylist()), dtype=">u8").astype(np.uint64).reshape(-1, 2))
            sizes.append(batch["sizes"].flatten().to_numpy())
    if convs:
        whole = [np.concatenate(x) for x in (convs, lengths, codes, sizes)]
        yield from shard_rows(shard, whole[0], whole[1].astype(np.int64), whole[2], whole[3])


def _join_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put together the nodes at the edges of shards, whose rows come in order."""
    edges = pa.Table.from_batches(list(batches))
    if not len(edges):
        return
    column = {name: edges[name].to_numpy() for name in edges.column_names if name != "code"}
    starts = np.append(np.flatnonzero(column["depth"] == 0), len(edges))
    codes = np.frombuffer(b"".join(edges["code"].to_pylist()), dtype=">u8").astype(np.uint64).reshape(-1, 2)
    counts = np.stack([column[name] for name in _COUNTS], axis=1)
    paths = Paths(starts, turn_ids(codes), column["conv_id"], column["size"], counts)
    found = levels(paths, np.arange(len(starts) - 1))
    add_up(found, [np.zeros(len(level.first), dtype=bool) for level in found])
    for depth, level in enumerate(found):
        begins = np.zeros(len(level.rows), dtype=bool)
        begins[level.first] = True
        node = np.cumsum(begins) - 1
        at = starts[level.rows]
        columns = {
            "shard": column["shard"][at],
            "side": column["side"][at],
            "depth": np.full(len(at), depth),
            "conv_id": level.member[node],
            "is_first": begins,
        }
        if depth:
            columns["parent_conv_id"] = found[depth - 1].member[level.parent[node]]
        yield _table(columns | {name: level.counts[node, i] for i, name in enumerate(_COUNTS)}, _arrow(_SHARED_NODES))


def _digest_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for the lists of each node, which follow one another."""
    schema = _arrow("conv_id long, depth long, ends string")
    current, digest = None, hashlib.sha256()
    for batch in batches:
        for conv, depth, ends in zip(*(batch[name].to_pylist() for name in schema.names)):
            if current == (conv, depth):
                digest.update(b",")
            else:
                if current:
                    yield _table({"conv_id": [current[0]], "depth": [current[1]], "ends": [digest.hexdigest()]}, schema)
                current, digest = (conv, depth), hashlib.sha256()
            digest.update(ends.encode())
    if current:
        yield _table({"conv_id": [current[0]], "depth": [current[1]], "ends": [digest.hexdigest()]}, schema)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of all conversations in ``turns`` (``conv_id``, ``turn``,
    ``role``, ``text``), and of those in ``conversations`` (``conv_id``) that have no turn.

    Turns are ordered by ``turn``, null first; a null role or text is empty, and repeated
    rows are turns of their own. Rows without a ``conv_id`` don't count. Without any
    conversation there is no node.

    Per node: ``conv_id``, its smallest member, which with ``depth``, the number of turns,
    tells it from all others; ``parent_conv_id`` (null for the root); ``n_convs``, its
    members; ``n_children``; ``n_leaves``, nodes without a child from here on;
    ``saved_tokens``, what reading each node's last text once saves from here on, with a
    token for each byte; ``ends_sha256``, a digest of the members that end here: their ids
    in ascending order, joined by commas.

    A conversation's turns meet in one task as digests of 16 bytes, never as texts.
    """
    spark = turns.sparkSession
    limit_batches(spark)
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    code = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.select("conv_id", F.struct("turn", code.alias("code"), F.octet_length(text).cast("long").alias("size")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    ordered = rows.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    sequences = ordered.select("conv_id", F.col("turns.code").alias("codes"), F.col("turns.size").alias("sizes"))
    shards = sequences.repartitionByRange(shuffle_partitions(spark), "codes", "conv_id").withColumn("shard", F.spark_partition_id())
    found = reliable_checkpoint(shards.mapInArrow(_read_shard, _SHARD_ROWS))

    edges = found.where("kind = 'edge'").select("shard", "side", "depth", "conv_id", *_COUNTS, "size", "code")
    # Two rows of turns for each shard, however large it is.
    shared = reliable_checkpoint(edges.repartition(1).sortWithinPartitions("shard", "side", "depth").mapInArrow(_join_edges, _SHARED_NODES))
    place = ["shard", "side", "depth"]
    names = shared.select(*place, F.col("conv_id").alias("own"))
    lists = found.where("kind = 'ends'").select(*place, "part", "ends").join(names, place)
    digests = (
        lists.select(F.col("own").alias("conv_id"), "depth", "ends", "shard", "part")
        .repartition("conv_id", "depth")
        .sortWithinPartitions("conv_id", "depth", "shard", "part")
        .select("conv_id", "depth", "ends")
        .mapInArrow(_digest_lists, "conv_id long, depth long, ends string")
    )
    columns = ["conv_id", "depth", "parent_conv_id", *_COUNTS, F.coalesce("ends", F.lit(_NOBODY)).alias("ends_sha256")]
    whole = found.where("kind = 'whole'")
    parents = names.select("shard", "side", (F.col("depth") + 1).alias("depth"), "own")
    below_shared = whole.where("side is not null").join(parents, place).withColumn("parent_conv_id", F.col("own"))
    at_edges = shared.where("is_first").join(digests, ["conv_id", "depth"], "left")
    return whole.where("side is null").select(*columns).unionAll(below_shared.select(*columns)).unionAll(at_edges.select(*columns))
