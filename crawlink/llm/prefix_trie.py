"""Prefix trie of conversations: which openings are shared, by how many, and what storing them once saves.

Conversations are sorted by their sequences of turns, so the members of every trie node, those that
start with the same turns, are neighbours. The number of leading turns that two neighbours share (LCP)
is known for each pair, and a sparse table gives its minimum over any range. With it each prefix finds
the first and last member of its interval by two binary searches of its own, and counts over members
are differences of running sums.

The sorted conversations are cut into parts of similar size, wherever that falls. Nodes that reach over
a cut are counted in parts and added up by prefix; there are no more of them per part than turns in
its first and last conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlink.session import shared_dir, ship_by_value

ship_by_value(__name__)

_TURN_BYTES = 16
_NO_ENDS = hashlib.sha256(b"").hexdigest()

_NODE_SCHEMA = pa.schema([
    ("depth", pa.int64()), ("conv_id", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
    ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("shared_bytes", pa.int64()), ("base_bytes", pa.int64()),
    ("ends_sha256", pa.string()), ("prefix", pa.binary()), ("parent_prefix", pa.binary()), ("ends", pa.list_(pa.int64())),
])
_NODE_COLUMNS = ("depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
                 "shared_bytes long, base_bytes long, ends_sha256 string, prefix binary, parent_prefix binary, ends array<long>")


def _shared_turns(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b)) // _TURN_BYTES
    unlike = np.frombuffer(a, np.uint64, 2 * n) != np.frombuffer(b, np.uint64, 2 * n)
    return int(unlike.argmax()) // 2 if unlike.any() else n


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and last path of a part."""
    first = last = None
    for batch in batches:
        if len(batch):
            first = first or batch.slice(0, 1)
            last = batch.slice(len(batch) - 1)
    if first:
        yield pa.record_batch({"part": first.column("part"), "first": first.column("path"), "last": last.column("path")})


def _seams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns shared across each cut, from the edges of all parts in order; -1 at both ends of the table."""
    rows = [row for batch in batches for row in batch.to_pylist()]
    if rows:
        shared = [-1, *(_shared_turns(a["last"], b["first"]) for a, b in zip(rows, rows[1:])), -1]
        yield pa.record_batch({"part": pa.array([r["part"] for r in rows], pa.int32()),
                               "before": pa.array(shared[:-1], pa.int64()), "after": pa.array(shared[1:], pa.int64())})


def _neighbour_lcps(turns: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Leading turns that each conversation but the first shares with the one before it."""
    common = np.minimum(lengths[1:], lengths[:-1])
    pair = np.repeat(np.arange(len(common)), common)
    within = np.arange(len(pair)) - np.repeat(np.cumsum(common) - common, common)
    unlike = np.flatnonzero((turns[starts[pair] + within] != turns[starts[pair + 1] + within]).any(axis=1))
    split, first = np.unique(pair[unlike], return_index=True)
    common[split] = within[unlike[first]]
    return common


def range_minima(values: np.ndarray) -> list[np.ndarray]:
    """Sparse table: level k holds the minimum of every run of 2**k values."""
    levels = [values]
    while 2 ** len(levels) <= len(values):
        step = 2 ** (len(levels) - 1)
        levels.append(np.minimum(levels[-1][:-step], levels[-1][step:]))
    return levels


def extents(lcps: list[np.ndarray], at: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last position of the neighbours that share ``depth`` turns with the one ``at`` a position.
    ``lcps`` is the sparse table of what each shares with the one before it."""
    left, right, n = at.copy(), at.copy(), len(lcps[0])
    for k in range(len(lcps) - 1, -1, -1):
        step, low = 2**k, lcps[k]
        left = np.where((left >= step) & (low[np.maximum(left - step + 1, 0)] >= depth), left - step, left)
        fits = right + step < n
        right = np.where(fits & (low[np.where(fits, right + 1, 0)] >= depth), right + step, right)
    return left, right


def _minimum(levels: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Minima over ranges, each covered by two runs of the sparse table."""
    out = np.empty(len(left), dtype=levels[0].dtype)
    level = np.frexp(right - left + 1)[1] - 1
    for k in np.unique(level):
        here = level == k
        out[here] = np.minimum(levels[k][left[here]], levels[k][right[here] - 2**k + 1])
    return out


def _prefixes(path: bytes, depth: int) -> list[bytes]:
    """Digests of a path's first 0 to ``depth`` turns."""
    running, out = hashlib.sha256(), []
    for d in range(depth + 1):
        out.append(running.digest())
        running.update(path[d * _TURN_BYTES : (d + 1) * _TURN_BYTES])
    return out


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one sorted part; those that reach over a cut carry digests of their prefix and of
    their parent's, and the ids that end in them."""
    parts = [batch for batch in batches if len(batch)]
    if not parts:
        return
    table = pa.Table.from_batches(parts)
    before, after = table["before"][0].as_py(), table["after"][0].as_py()
    ids = table["conv_id"].to_numpy()
    paths = table["path"].to_pylist()
    turns = np.frombuffer(b"".join(paths), np.uint64).reshape(-1, 2)
    sizes = np.concatenate([np.asarray(chunk.flatten()) for chunk in table["sizes"].chunks])
    lengths = np.array([len(path) for path in paths], dtype=np.int64) // _TURN_BYTES
    starts = np.cumsum(lengths) - lengths
    lcp = np.append(before, _neighbour_lcps(turns, starts, lengths))
    table_of_lcps, table_of_ids = range_minima(lcp), range_minima(ids)
    read = np.append(0, np.cumsum(sizes))

    def bytes_of_first(depth: np.ndarray, at: np.ndarray) -> np.ndarray:
        return read[starts[at] + np.maximum(depth, 0)] - read[starts[at]]

    # A prefix is listed at the first conversation of this part that has it.
    listed_from = np.append(0, lcp[1:] + 1)
    listed = lengths - listed_from + 1
    offset = np.cumsum(listed) - listed
    at = np.repeat(np.arange(len(ids)), listed)
    depth = listed_from[at] + np.arange(len(at)) - offset[at]
    left, right = extents(table_of_lcps, at, depth)
    begins = depth > lcp[at]
    reaches = ~begins | ((right == len(ids) - 1) & (depth <= after))

    parent_left, _ = extents(table_of_lcps, at, depth - 1)
    parent = offset[parent_left] + depth - 1 - listed_from[parent_left]
    has_parent = depth > 0
    children = np.bincount(parent[has_parent & begins], minlength=len(at))
    leaves = np.append(0, np.cumsum(np.append(lcp[1:], after) < lengths))
    shared = np.append(0, np.cumsum(bytes_of_first(lcp, np.arange(len(ids)))))
    least = _minimum(table_of_ids, left, right)

    prefix = np.full(len(at), None, dtype=object)
    for item, limit in ((0, before), (len(ids) - 1, after)):
        digests = _prefixes(paths[item], limit)
        if digests and limit >= 0:
            depths = np.arange(limit + 1)
            first, _ = extents(table_of_lcps, np.full(limit + 1, item), depths)
            prefix[offset[first] + depths - listed_from[first]] = np.array(digests, dtype=object)
    ends_sha256, ends = np.full(len(at), _NO_ENDS, dtype=object), np.full(len(at), None, dtype=object)
    new = np.flatnonzero(np.append(True, lcp[1:] < lengths[1:]))
    for first, end in zip(new.tolist(), np.append(new[1:], len(ids)).tolist()):
        node = offset[first] + listed[first] - 1
        members = ids[first:end].tolist()
        if reaches[node]:
            ends[node] = members
        else:
            ends_sha256[node] = hashlib.sha256(",".join(map(str, members)).encode()).hexdigest()
    yield pa.RecordBatch.from_arrays([
        pa.array(depth), pa.array(least), pa.array(least[parent], mask=~has_parent), pa.array(right - left + 1),
        pa.array(children), pa.array(leaves[right + 1] - leaves[left]),
        pa.array(shared[right + 1] - shared[left + begins]), pa.array(bytes_of_first(depth - 1, at)),
        pa.array(ends_sha256, pa.string()), pa.array(prefix, pa.binary()),
        pa.array(np.where(has_parent, prefix[parent], None), pa.binary()), pa.array(ends, pa.list_(pa.int64()))],
        schema=_NODE_SCHEMA)


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of every prefix, from rows sorted by prefix and id. Only one
    running digest is held, however many ids a prefix has."""
    current, running = None, None

    def result() -> pa.RecordBatch:
        return pa.record_batch({"prefix": pa.array([current], pa.binary()), "digest": [running.hexdigest()]})

    for batch in batches:
        prefixes = batch.column("prefix").dictionary_encode()
        codes = np.asarray(prefixes.indices)
        cuts = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])) if len(codes) else np.empty(0, np.int64)
        for at, end in zip(cuts, np.append(cuts[1:], len(codes))):
            prefix = batch.column("prefix")[int(at)].as_py()
            text = ",".join(map(str, batch.column("conv_id")[int(at) : int(end)].to_pylist())).encode()
            if prefix == current:
                running.update(b"," + text)
            else:
                if running:
                    yield result()
                current, running = prefix, hashlib.sha256(text)
    if running:
        yield result()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns in ``turns`` (``conv_id, turn, role, text``).

    Turns are equal if role and text are; a null counts as empty. They follow ``turn``, null first, and
    those with the same number an order set by their content. ``conversations`` may name ids
    (``conv_id``) of which some have no turns; they are members of the root only. Rows without a
    ``conv_id`` belong to no conversation and are left out. Without any conversation there is no root.

    Returns ``conv_id`` (smallest member), ``depth`` (turns), ``parent_conv_id`` (null for the root),
    ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes below, itself included),
    ``saved_tokens`` (UTF-8 bytes saved below and here if each node's last text is stored once, not
    per member), ``ends_sha256`` (SHA-256 of the ids that end here, ascending and comma-joined).

    A task holds 24 bytes per turn of its part of the conversations; texts are hashed before any shuffle.
    """
    spark = turns.sparkSession
    shared_dir(spark)
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("digest"),
                    F.octet_length(text).cast("long").alias("size"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("step"))
    if conversations is not None:
        rows = rows.union(conversations.select(F.col("conv_id").cast("long"), F.lit(None).cast(rows.schema["step"].dataType)))
    steps = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    paths = steps.select("conv_id", F.unhex(F.array_join("steps.digest", "")).alias("path"), F.col("steps.size").alias("sizes"))
    parts = (paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
             .withColumn("part", F.spark_partition_id()).checkpoint())

    # One row per part, in one task.
    edges = parts.select("part", "path").mapInArrow(_edges, "part int, first binary, last binary")
    seams = edges.repartition(1).sortWithinPartitions("part").mapInArrow(_seams, "part int, before long, after long")
    nodes = parts.join(F.broadcast(seams), "part").select("conv_id", "path", "sizes", "before", "after").mapInArrow(
        _nodes, _NODE_COLUMNS).checkpoint()

    reaching = nodes.where("prefix IS NOT NULL")
    digests = (reaching.select("prefix", F.explode("ends").alias("conv_id")).repartition("prefix")
               .sortWithinPartitions("prefix", "conv_id").mapInArrow(_digest_ids, "prefix binary, digest string"))
    added = reaching.groupBy("prefix").agg(
        F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"),
        F.sum("n_children").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("shared_bytes").alias("shared_bytes"),
        F.max("base_bytes").alias("base_bytes"), F.max("parent_prefix").alias("parent_prefix"))
    whole = added.join(digests, "prefix", "left").withColumn("ends_sha256", F.coalesce("digest", F.lit(_NO_ENDS))).withColumn(
        "parent_conv_id", F.lit(None).cast("long")).drop("digest").checkpoint()
    parents = whole.select(F.col("prefix").alias("parent_prefix"), F.col("conv_id").alias("reaching_parent"))
    every = nodes.where("prefix IS NULL").drop("ends").unionByName(whole)
    below = every.where("parent_prefix IS NOT NULL").join(parents, "parent_prefix").withColumn("parent_conv_id", F.col("reaching_parent"))
    return every.where("parent_prefix IS NULL").unionByName(below.drop("reaching_parent")).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        "n_leaves", (F.col("shared_bytes") - (F.col("n_convs") - 1) * F.col("base_bytes")).alias("saved_tokens"), "ends_sha256")
