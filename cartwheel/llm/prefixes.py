"""The tree of shared conversation openings, from sorted conversations and range minima.

Sorted by their turns, all conversations with a common opening stand side by side.
How many turns each shares with the one before it is enough to find them: an opening
of d turns reaches to both sides as far as the minimum of these numbers stays at d or
more. A sparse table answers such minima in one step, so every opening finds its two
ends by binary search, independent of all others. Each task does this for its part of
the order; openings that go beyond a part are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.tables import materialize
from cartwheel.sources.scratch import ensure_checkpoint_dir

#: Bytes that stand for a turn, cut from the SHA-256 of its role and text.
TURN_BYTES = 16

#: What a task says about each opening; `opening`, `part` and `ends` are only set for those that other tasks may hold too.
PIECE = (
    "conv_id long, depth int, n_convs long, n_children long, n_leaves long, words long, new_words long, words_before long, "
    "ends_sha256 string, parent_conv_id long, parent_opening binary, opening binary, part int, ends string"
)


class RangeMinimum:
    """Minima over any range of `values`: level k holds those of 2 ** k neighbours."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while (step := 1 << (len(self.levels) - 1)) * 2 <= len(values):
            last = self.levels[-1]
            self.levels.append(np.minimum(last[:-step], last[step:]))

    def of(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The minimum of each range, both ends included."""
        level = np.frexp((last - first + 1).astype(np.float64))[1] - 1
        found = np.empty(len(first), self.levels[0].dtype)
        for k in np.unique(level).tolist():
            at = level == k
            found[at] = np.minimum(self.levels[k][first[at]], self.levels[k][last[at] - (1 << k) + 1])
        return found

    def extents(self, at: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last row of the range around each row in which neighbours share `least` or more.

        Value i is what row i shares with row i - 1.
        """
        left, right, rows = at.copy(), at.copy(), len(self.levels[0])
        for k in range(len(self.levels) - 1, -1, -1):
            level, step = self.levels[k], 1 << k
            far = right + step < rows
            far[far] = level[right[far] + 1] >= least[far]
            right[far] += step
            far = left - step >= 0
            far[far] = level[left[far] - step + 1] >= least[far]
            left[far] -= step
        return left, right


def _shared(a: bytes, b: bytes) -> int:
    """Turns that two conversations have in common at their start."""
    turns = min(len(a), len(b)) // TURN_BYTES
    x, y = (np.frombuffer(k, np.uint64, turns * TURN_BYTES // 8).reshape(-1, TURN_BYTES // 8) for k in (a, b))
    other = np.flatnonzero((x != y).any(axis=1))
    return int(other[0]) if len(other) else turns


def _names(key: bytes, deepest: int) -> list[bytes]:
    """A name for each opening of a conversation, from no turn to `deepest` turns."""
    digest = hashlib.sha256()
    names = [digest.digest()]
    for at in range(0, deepest * TURN_BYTES, TURN_BYTES):
        digest.update(key[at:at + TURN_BYTES])
        names.append(digest.copy().digest())
    return names


def openings_of_part(part: int, ids: np.ndarray, keys: list[bytes], words: np.ndarray, before: int, after: int) -> dict[str, list]:
    """The openings in one part of the sorted conversations, as columns of `PIECE`.

    `before` and `after` are the turns that the first and last conversation share
    with their neighbours in other parts, -1 if there are none. `words` has the
    words of all turns in a row.
    """
    n = len(keys)
    length = np.array([len(k) // TURN_BYTES for k in keys], np.int64)
    start = np.concatenate([[0], length.cumsum()])
    turns = np.frombuffer(b"".join(keys), np.uint64).reshape(-1, TURN_BYTES // 8)

    # What each conversation shares with the one before: the first turn that differs, or all of the shorter one.
    row = np.repeat(np.arange(n), length)
    place = np.arange(len(row)) - start[row]
    comparable = (row > 0) & (place < length[row - 1])
    same = np.zeros(len(row), bool)
    partner = start[row[comparable] - 1] + place[comparable]
    same[comparable] = (turns[comparable] == turns[partner]).all(axis=1)
    shared = length.copy()
    np.minimum.at(shared, row[~same], place[~same])
    shared[0] = before

    # Each opening once, at the first conversation that has it; the first row stands for all that its part may continue.
    fresh = np.where(np.arange(n) > 0, length - shared, length + 1)
    at = np.repeat(np.arange(n), fresh)
    depth = np.arange(len(at)) - np.repeat(fresh.cumsum() - fresh, fresh) + np.where(at > 0, shared[at] + 1, 0)
    gaps = RangeMinimum(np.where(np.arange(n) > 0, shared, -2))
    smallest = RangeMinimum(ids)
    left, right = gaps.extents(at, depth)
    up_left, up_right = gaps.extents(at, depth - 1)
    owned = (at > 0) | (depth > before)

    def within(values: np.ndarray) -> np.ndarray:
        """Sums of a value per conversation over each opening, without its first conversation."""
        total = values.cumsum()
        return total[right] - total[left]

    up_to = np.concatenate([[0], words.cumsum()])
    told = up_to[start[1:]] - up_to[start[:-1]]
    new = told - (up_to[start[:-1] + np.maximum(shared, 0)] - up_to[start[:-1]])
    is_leaf = np.append(shared[1:], after) < length
    branches = np.flatnonzero((np.arange(n) > 0) & (length > shared))
    code = np.sort(shared[branches] * (n + 1) + branches)
    children = np.searchsorted(code, depth * (n + 1) + right, "right") - np.searchsorted(code, depth * (n + 1) + left, "right")
    children += (length[left] > depth) & (owned | (depth == before))

    # Openings that may go on in other parts lie on the path of the first or the last conversation.
    first_names, last_names = _names(keys[0], max(before, 0)), _names(keys[-1], max(after, 0))

    def name(first: np.ndarray, last: np.ndarray, deep: np.ndarray) -> list[bytes | None]:
        leftwards, rightwards = (first == 0) & (deep <= before) & (deep >= 0), (last == n - 1) & (deep <= after) & (deep >= 0)
        return [first_names[d] if a else last_names[d] if b else None for a, b, d in zip(leftwards.tolist(), rightwards.tolist(), deep.tolist())]

    opening, above = name(left, right, depth), name(up_left, up_right, depth - 1)
    parent = smallest.of(up_left, up_right)
    run = np.flatnonzero(np.append((np.arange(n) == 0) | (shared < length), True))  # equal conversations stand together
    run_end = dict(zip(run[:-1].tolist(), run[1:].tolist()))
    numbers = ids.tolist()
    ends = [",".join(map(str, numbers[i:run_end[i]])) if whole else None for i, whole in zip(at.tolist(), (length[at] == depth).tolist())]
    return {
        "conv_id": smallest.of(left, right), "depth": depth, "n_convs": right - left + 1, "n_children": children,
        "n_leaves": within(is_leaf.astype(np.int64)) + is_leaf[left], "words": within(told) + told[left],
        "new_words": within(new) + np.where(owned, told[left], new[left]),
        "words_before": up_to[start[at] + np.maximum(depth - 1, 0)] - up_to[start[at]],
        "ends_sha256": [None if o else hashlib.sha256((e or "").encode()).hexdigest() for o, e in zip(opening, ends)],
        "parent_conv_id": [None if a or not d else p for a, d, p in zip(above, depth.tolist(), parent.tolist())],
        "parent_opening": above, "opening": opening, "part": [part] * len(at), "ends": [e if o else None for o, e in zip(opening, ends)],
    }


def _sorted_conversations(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """`conv_id`, `key` (the turns' digests in a row) and `words` per turn; sorted over all tasks and kept so."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * TURN_BYTES)
    rows = turns.select("conv_id", F.struct("turn", digest.alias("digest"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words")).alias("told"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    whole = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("told")).alias("told"))
    keyed = whole.select("conv_id", F.unhex(F.array_join("told.digest", "")).alias("key"), F.col("told.words").alias("words"))
    ensure_checkpoint_dir(turns.sparkSession)
    return keyed.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").checkpoint()


def _shared_at_edges(ordered: DataFrame) -> dict[int, tuple[int, int]]:
    """For each part with rows: what its first and last conversation share with the neighbouring parts."""

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for keys in (b.column("key") for b in batches if b.num_rows):
            first, last = first or keys[:1], keys[-1:]
        if first:
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int32()), first, last], names=["part", "first", "last"])

    found = sorted(ordered.mapInArrow(ends, "part int, first binary, last binary").collect())
    between = [-1, *(_shared(a.last, b.first) for a, b in zip(found, found[1:])), -1]
    return {r.part: (between[i], between[i + 1]) for i, r in enumerate(found)}


def _joined(pieces: DataFrame) -> DataFrame:
    """One row for each opening that several parts hold, with its name."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, digest, done = None, hashlib.sha256(), []
        for batch in batches:
            for piece in batch.to_pylist():
                if held and held["opening"] == piece["opening"]:
                    held["conv_id"] = min(held["conv_id"], piece["conv_id"])
                    for c in ("n_convs", "n_children", "n_leaves", "words", "new_words"):
                        held[c] += piece[c]
                else:
                    if held:
                        done.append(held | {"ends_sha256": digest.hexdigest()})
                    held, digest, comma = piece, hashlib.sha256(), ""
                if piece["ends"]:
                    digest.update(f"{comma}{piece['ends']}".encode())
                    comma = ","
                held["ends"] = None
            yield pa.RecordBatch.from_pylist(done, batch.schema)
            done = []
        if held:
            yield pa.RecordBatch.from_pylist([held | {"ends_sha256": digest.hexdigest()}], batch.schema)

    return pieces.repartition("opening").sortWithinPartitions("opening", "part").mapInArrow(add, PIECE)


def shared_openings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct opening of conversations: who shares it, what follows, and what sharing it saves.

    `turns` has `conv_id` (an integer), `turn`, `role` and `text`; `conversations`
    may name more `conv_id`, which then count as conversations without turns. A
    conversation's turns are ordered by `turn`, null first, equal numbers in an
    order that only depends on what they say. A null role or text is empty. Repeated
    rows are turns of their own. Rows without a `conv_id` belong to no conversation
    and are left out. Other columns are ignored. Without conversations there is no
    opening, not even the empty one.

    Per opening: `conv_id` (smallest member), `depth` (its turns), `parent_conv_id`
    (that of the opening one turn shorter; null for the empty one), `n_convs`
    (members), `n_children` (openings one turn longer), `n_leaves` (longest openings
    under it, itself included if nothing follows), `saved_tokens` (words that need
    not be read again if all openings under it are read once), and `ends_sha256`
    (digest of the members that end here, ascending, joined by commas).

    A task holds one part of the sorted conversations, with 16 bytes for each turn
    instead of its text; a single conversation has to fit into it.
    """
    ordered = _sorted_conversations(turns, conversations)
    edges = _shared_at_edges(ordered)

    def openings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        rows, part = pa.Table.from_batches(held).combine_chunks(), TaskContext.get().partitionId()
        words = rows.column("words").combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        columns = openings_of_part(part, rows.column("conv_id").to_numpy(), rows.column("key").to_pylist(), words, *edges[part])
        yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in schema], schema=schema)

    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in PIECE.split(", "))])
    pieces = materialize(ordered.mapInArrow(openings, PIECE), "openings")
    several = materialize(_joined(pieces.where("opening IS NOT NULL")), "openings-over-parts")
    parents = several.select(F.col("opening").alias("parent_opening"), F.col("conv_id").alias("joined_conv_id"))
    return pieces.where("opening IS NULL").union(several).join(parents, "parent_opening", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), F.coalesce("parent_conv_id", "joined_conv_id").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves",
        # Words read by the members from here on, less those of the different turns.
        (F.col("words") - F.col("n_convs") * F.col("words_before") - F.col("new_words") + F.col("words_before")).alias("saved_tokens"),
        "ends_sha256")
