"""Connected components of a link table, by contraction.

Every task first folds up the links that it sees. A round then names each id
after one of its neighbours, or after itself, and replaces the links by those
between names. Rows shrink quickly: rounds go by the lowest id, which folds up
stars at once, and by a random order, which halves even long chains. No group is
ever collected; a hub is one partial aggregate per task and a skewed join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.scratch import Scratch

FOLDED_LINKS = 1 << 20
"""Links that a task holds at a time."""


def joined_parts(a: np.ndarray, b: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The part each of the nodes 0 to ``count`` - 1 is in, and positions of links that suffice to join them so.

    Link k joins ``a[k]`` and ``b[k]``. Each part takes its first link to another
    part until none is left, so at most ``count`` - 1 links are needed.
    """
    part, taken, open_links = np.arange(count), [np.zeros(0, np.int64)], np.arange(len(a))
    while True:
        x, y = part[a[open_links]], part[b[open_links]]
        apart = x != y
        open_links, x, y = open_links[apart], x[apart], y[apart]
        if not len(open_links):
            return part, np.unique(np.concatenate(taken))
        first = np.full(count, len(open_links))
        for ends in (x, y):
            own = np.full(count, len(open_links))
            own[ends[::-1]] = np.arange(len(ends))[::-1]  # the first link of each part is written last
            first = np.minimum(first, own)
        parts = np.flatnonzero(first < len(open_links))
        link = first[parts]
        taken.append(open_links[link])
        towards = np.arange(count)
        towards[parts] = np.where(x[link] == parts, y[link], x[link])
        mutual = (towards[towards] == np.arange(count)) & (towards > np.arange(count))
        towards[mutual] = np.flatnonzero(mutual)
        while np.any(towards != towards[towards]):
            towards = towards[towards]
        part = towards[part]


def _places(ids: pa.Array) -> np.ndarray:
    """Numbers for ids of any type: equal for equal ids, and in the order of the ids."""
    structs = pa.types.is_struct(ids.type)
    values = np.rec.fromarrays([_places(field) for field in ids.flatten()]) if structs else ids.to_numpy(zero_copy_only=False)
    return np.unique(values, return_inverse=True)[1]


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces the links that a task sees by one from each id to the lowest that it is joined with, block by block."""
    waiting: list[pa.RecordBatch] = []

    def folded() -> pa.RecordBatch:
        table = pa.Table.from_batches(waiting)
        ids = pa.concat_arrays([*table["a"].chunks, *table["b"].chunks])
        place = _places(ids)
        count = int(place.max()) + 1
        part, _ = joined_parts(place[: len(table)], place[len(table) :], count)
        row_of = np.empty(count, np.int64)
        row_of[place] = np.arange(len(place))
        lowest = np.empty(count, np.int64)
        lowest[part[::-1]] = np.arange(count)[::-1]
        lowest = lowest[part]
        moved = np.flatnonzero(lowest != np.arange(count))
        return pa.RecordBatch.from_arrays([ids.take(pa.array(row_of[k])) for k in (lowest[moved], moved)], names=["a", "b"])

    for batch in batches:
        if len(batch):
            waiting.append(batch)
        if sum(map(len, waiting)) >= FOLDED_LINKS:
            yield folded()
            waiting = []
    if waiting:
        yield folded()


def _preference(column: str, turn: int) -> Column:
    """Order in which ids lend their names: by id in even rounds, at random in odd ones."""
    return F.struct((F.lit(0) if turn % 2 == 0 else F.xxhash64(F.lit(turn), column)).alias("rank"), F.col(column).alias("id"))


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)``; the lowest id reachable names the component.

    Links from an id to itself or to null count for nothing. The result reads
    tables in ``scratch``, so it is to be used or stored before those are removed.
    """
    ends = links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    links = scratch.keep(ends.repartition("a").mapInArrow(_fold, ends.schema).distinct())
    rounds: list[DataFrame] = []
    while not links.isEmpty():
        turn = len(rounds)
        both = links.union(links.select("b", "a"))
        best = both.groupBy("a").agg(F.min(_preference("b", turn)).alias("other"))
        names = scratch.keep(best.select(F.col("a").alias("id"), F.least("other", _preference("a", turn))["id"].alias("name")))
        first, second = names.toDF("a", "name_a"), names.toDF("b", "name_b")
        moved = links.join(first, "a").join(second, "b").where("name_a != name_b")
        links = scratch.keep(moved.select(F.least("name_a", "name_b").alias("a"), F.greatest("name_a", "name_b").alias("b")).distinct())
        rounds.append(names)
    if not rounds:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    named = rounds.pop()
    while rounds:
        later = named.toDF("name", "later")
        named = rounds.pop().join(later, "name", "left").select("id", F.coalesce("later", "name").alias("name"))
    named = scratch.keep(named)
    lowest = named.groupBy("name").agg(F.min("id").alias("component"))
    return named.join(lowest, "name").select("id", "component")
