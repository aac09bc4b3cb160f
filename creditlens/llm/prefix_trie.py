"""The prefix trie of all conversations, built in shards.

Conversations that begin with the same turns share work: the shared part has to
be computed or stored once. Sorted by their turns, conversations with a common
start stand next to each other, so each run of them makes a piece of the trie on
its own, written as balanced parentheses. Only the two outermost paths of a piece
can go on in its neighbours. These spines are themselves a small set of paths,
which the same step merges, until one piece is left.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.session import materialize

#: Parentheses in one block of the index over their depth.
BLOCK = 16

#: Bytes that stand for a turn.
TURN = 16

NOBODY = np.iinfo(np.int64).max

#: What has already been counted below a node, apart from the node itself.
COUNTS = ["convs", "least", "leaves", "saved", "children"]

NODE = pa.struct([("node", pa.binary()), ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent", pa.binary()), ("parent_conv_id", pa.int64()),
                  *[(name, pa.int64()) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]])
PATH = pa.struct([("path", pa.binary()), ("conv_id", pa.int64()), ("sizes", pa.list_(pa.int64())), *[(name, pa.list_(pa.int64())) for name in COUNTS]])
ENDS = pa.struct([("node", pa.binary()), ("conv_ids", pa.list_(pa.int64()))])
PIECE = pa.schema([("piece", pa.int64()), ("nodes", pa.list_(NODE)), ("spines", pa.list_(PATH)), ("open", pa.list_(pa.binary())), ("ends", pa.list_(ENDS))])
SCHEMA = ("piece long, nodes array<struct<node binary, conv_id long, depth long, parent binary, parent_conv_id long, n_convs long, n_children long,"
          " n_leaves long, saved_tokens long>>, spines array<struct<path binary, conv_id long, sizes array<long>, "
          + ", ".join(f"{name} array<long>" for name in COUNTS) + ">>, open array<binary>, ends array<struct<node binary, conv_ids array<long>>>")


class Parentheses:
    """Balanced parentheses (1 and -1) with the lowest depth of every block, and of every pair of blocks above."""

    def __init__(self, signs: np.ndarray) -> None:
        depth = np.cumsum(signs, dtype=np.int32)
        self.blocks = np.pad(depth, (0, -len(depth) % BLOCK), constant_values=np.iinfo(np.int32).max).reshape(-1, BLOCK)
        self.lows = [self.blocks.min(axis=1)]
        while len(self.lows[-1]) > 1:
            self.lows[-1] = np.pad(self.lows[-1], (0, len(self.lows[-1]) % 2), constant_values=np.iinfo(np.int32).max)
            self.lows.append(self.lows[-1].reshape(-1, 2).min(axis=1))

    def find_close(self, opens: np.ndarray) -> np.ndarray:
        """The closing parenthesis of each opening one: the first place after it with a lower depth."""
        block, place = np.divmod(opens, BLOCK)
        wanted = self.blocks[block, place] - 1
        here = (self.blocks[block] <= wanted[:, None]) & (np.arange(BLOCK) > place[:, None])
        closes = block * BLOCK + here.argmax(axis=1)
        away = np.flatnonzero(~here.any(axis=1))
        at, wanted, level = block[away], wanted[away], np.full(len(away), -1)
        for height, lows in enumerate(self.lows[:-1]):  # up, until the next pair to the right goes low enough
            seeking = level < 0
            found = seeking & (at % 2 == 0) & (lows[np.minimum(at + 1, len(lows) - 1)] <= wanted)
            at, level = np.where(found, at + 1, np.where(seeking, at // 2, at)), np.where(found, height, level)
        for height in range(len(self.lows) - 2, 0, -1):  # and down to the first block that does
            below = self.lows[height - 1]
            left = np.minimum(2 * at, len(below) - 1)
            at = np.where(level == height, np.where(below[left] <= wanted, 2 * at, 2 * at + 1), at)
            level = np.where(level == height, height - 1, level)
        closes[away] = at * BLOCK + (self.blocks[at] <= wanted[:, None]).argmax(axis=1)
        return closes


def shared_turns(one: bytes, other: bytes) -> int:
    """How many turns two paths have in common from the start."""
    low, high = 0, min(len(one), len(other)) // TURN
    while low < high:
        middle = (low + high + 1) // 2
        if one[:middle * TURN] == other[:middle * TURN]:
            low = middle
        else:
            high = middle - 1
    return low


class Piece:
    """The trie of a run of sorted paths; nodes are numbered as they open."""

    def __init__(self) -> None:
        self.signs, self.parents, self.depths, self.sizes, self.keys = array("b", [1]), [-1], [0], [0], [b""]
        self.counts: list[list[int]] = [[0, NOBODY, 0, 0, 0]]
        self.ends: dict[int, list[int]] = {}
        self.path, self.line, self.first = b"", [0], None
        self.paths = self.turns = 0

    def add(self, path: bytes, conv_id: int, sizes: Sequence[int], counts: Sequence[Sequence[int]] | None) -> None:
        """Take the next path: a conversation, or a spine with what is counted at each of its nodes."""
        shared = shared_turns(self.path, path)
        self.signs.extend([-1] * (len(self.line) - 1 - shared) + [1] * (len(sizes) - shared))
        del self.line[shared + 1:]
        for depth in range(shared, len(sizes)):
            parent = self.line[-1]
            self.line.append(len(self.keys))
            self.parents.append(parent)
            self.depths.append(depth + 1)
            self.sizes.append(sizes[depth])
            self.keys.append(hashlib.md5(self.keys[parent] + path[depth * TURN:(depth + 1) * TURN]).digest())
            self.counts.append([0, NOBODY, 0, 0, 0])
        if counts is None:
            end = self.line[-1]
            self.counts[end][0] += 1
            self.counts[end][1] = min(self.counts[end][1], conv_id)
            self.ends.setdefault(end, []).append(conv_id)
        else:
            for node, (convs, least, leaves, saved, children) in zip(self.line, zip(*counts)):
                old = self.counts[node]
                self.counts[node] = [old[0] + convs, min(old[1], least), old[2] + leaves, old[3] + saved, old[4] + children]
        self.path, self.paths, self.turns = path, self.paths + 1, self.turns + len(sizes) + 1
        self.first = self.first or (path, self.line[:])

    def finished(self, number: int, last: bool) -> pa.RecordBatch:
        """One row: the nodes that no other piece can touch, the two spines and where conversations end.

        In the ``last`` piece, all nodes are done.
        """
        signs = np.concatenate([np.array(self.signs), np.full(len(self.line), -1, np.int8)])
        opens = np.flatnonzero(signs > 0)
        closes = Parentheses(signs).find_close(opens)
        nodes = np.arange(len(opens))
        after = np.cumsum(signs > 0)[closes]  # the subtree of a node is the nodes from it to here

        def below(values: np.ndarray) -> np.ndarray:
            before = np.concatenate([[0], np.cumsum(values)])
            return before[after] - before[nodes]

        convs, least, leaves, saved, children = np.array(self.counts, np.int64).T
        parents, sizes = np.array(self.parents), np.array(self.sizes, np.int64)
        n_convs = below(convs)
        n_leaves = below(leaves + ((closes == opens + 1) & (children == 0)))
        saved_tokens = below(saved + (n_convs - 1) * sizes)
        n_children = children + np.bincount(parents[1:], minlength=len(nodes))
        smallest = least.tolist()
        for node in range(len(smallest) - 1, 0, -1):
            smallest[self.parents[node]] = min(smallest[self.parents[node]], smallest[node])
        smallest = np.array(smallest, np.int64)

        going_on = np.zeros(len(nodes), bool)
        lines = [] if last else [self.first, (self.path, self.line)][:1 + (self.path != self.first[0])]
        for _, line in lines:
            going_on[line] = True
        # Subtrees that hang on a node that goes on are counted there and not seen again.
        hanging = np.flatnonzero(~going_on & going_on[parents] & (nodes > 0))
        for total, part in ((convs, n_convs), (leaves, n_leaves), (saved, saved_tokens), (children, np.ones(len(nodes), np.int64))):
            np.add.at(total, parents[hanging], part[hanging])
        np.minimum.at(least, parents[hanging], smallest[hanging])
        spines, told = [], set()
        for path, line in lines:
            held = [[0, NOBODY, 0, 0, 0] if node in told else [int(total[node]) for total in (convs, least, leaves, saved, children)] for node in line]
            spines.append({"path": path, "conv_id": int(smallest[line[-1]]), "sizes": sizes[line[1:]], **{name: list(held) for name, held in zip(COUNTS, zip(*held))}})
            told.update(line)

        done = np.flatnonzero(~going_on)
        keys, above = pa.array(self.keys, pa.binary()), parents[done]
        orphan = (above < 0) | going_on[above]
        rows = pa.StructArray.from_arrays([
            keys.take(pa.array(done)), pa.array(smallest[done]), pa.array(np.array(self.depths, np.int64)[done]), keys.take(pa.array(above, mask=above < 0)),
            pa.array(smallest[above], mask=orphan), *[pa.array(total[done]) for total in (n_convs, n_children, n_leaves, saved_tokens)]], fields=list(NODE))
        return pa.RecordBatch.from_arrays([
            pa.array([number]), pa.ListArray.from_arrays([0, len(rows)], rows), pa.array([spines], PIECE.field("spines").type),
            pa.array([[self.keys[node] for node in np.flatnonzero(going_on)]], PIECE.field("open").type),
            pa.array([[{"node": self.keys[node], "conv_ids": ids} for node, ids in self.ends.items()]], PIECE.field("ends").type)], schema=PIECE)


def merge_paths(paths: DataFrame, level: int, piece_turns: int, piece_paths: int) -> tuple[DataFrame, bool]:
    """Turn sorted paths into pieces of the trie; also tells whether one piece holds them all.

    A piece has several times more paths than the two that go on, so every level
    is a fraction of the one before.
    """
    count, turns = paths.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("sizes") + 1), F.lit(0))).first()
    last = turns <= piece_turns or count <= 64 * piece_paths

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece, number = Piece(), level << 56 | TaskContext.get().partitionId() << 32
        for batch in batches:
            columns = [column.to_pylist() for column in batch.columns]
            for path, conv_id, sizes, *counts in zip(*columns):
                if not last and piece.turns >= piece_turns and piece.paths >= piece_paths:
                    yield piece.finished(number, last)
                    piece, number = Piece(), number + 1
                piece.add(path, conv_id, sizes, counts or None)
        if piece.paths:
            yield piece.finished(number, last)

    ranges = min(int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions")), count // (4 * piece_paths) + 1)
    ranged = paths.coalesce(1) if last else paths.repartitionByRange(ranges, "path", "conv_id")
    return materialize(ranged.sortWithinPartitions("path", "conv_id").mapInArrow(merge, SCHEMA), "trie"), last


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, piece_turns: int = 1 << 14,
                piece_paths: int = 16) -> tuple[DataFrame, DataFrame]:
    """All distinct beginnings of conversations, and which conversations end at each.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``;
    ``conversations`` may name, by ``conv_id``, further ones without any turn.
    Other columns do not matter. The turns of a conversation are ordered by
    ``turn``, null first; repeated ones all count, those of the same number in a
    fixed order. A null role or text is empty. Rows without ``conv_id`` belong
    to no conversation and are left out. Only a digest and the length of each
    text leave its task.

    The first table has one row per node, the beginnings of ``depth`` turns with
    ``node`` as key: ``conv_id`` (the smallest that begins so), ``parent_conv_id``
    (that of the node one turn shorter, null for the root), ``n_convs``,
    ``n_children``, ``n_leaves`` (nodes without children in its subtree) and
    ``saved_tokens`` (code points that sharing saves in its subtree). The second
    has the ``conv_ids`` that end at each ``node``, ascending, in parts of
    limited size that also ascend. No conversation gives no rows.

    A piece of the trie is built in memory from about ``piece_turns`` turns, and
    from ``piece_paths`` (3 or more) conversations at least.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat_ws(":", F.octet_length(role).cast("string"), role, text).cast("binary"))
    turn = F.struct(F.col("turn"), digest.alias("digest"), F.length(text).cast("long").alias("size"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    paths = (rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
             .select(F.unhex(F.array_join("turns.digest", "")).alias("path"), "conv_id", F.col("turns.size").alias("sizes")))

    levels, last = [], False
    paths = materialize(paths, "conversation_paths")
    while not last:
        pieces, last = merge_paths(paths, len(levels), piece_turns, piece_paths)
        levels.append(pieces)
        paths = pieces.select(F.inline("spines"))
    nodes = [pieces.select("piece", F.inline("nodes")) for pieces in levels]
    if len(levels) > 1:
        # Nodes that went on got their smallest conversation later: tell the pieces that have children of theirs.
        later = nodes[1]
        opened = levels[0].select("piece", F.explode("open").alias("parent"))
        for more, pieces in zip(nodes[2:], levels[1:]):
            later, opened = later.unionByName(more), opened.unionByName(pieces.select("piece", F.explode("open").alias("parent")))
        names = opened.join(later.select(F.col("node").alias("parent"), F.col("conv_id").alias("named")), "parent")
        found = nodes[0].unionByName(later).join(names, ["piece", "parent"], "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "named"))
    else:
        found = nodes[0]
    return found.drop("piece", "parent", "named"), levels[0].select(F.inline("ends"))
