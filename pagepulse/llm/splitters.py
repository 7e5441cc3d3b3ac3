"""Exact splitters of a weighted, ordered key space, found by repeated counting.

Each round counts the exact weight and rows below evenly spaced candidate
boundaries, across all partitions, and keeps for every target the cell that
still holds it.  Cells without a near enough edge are cut again in the next
round.  What reaches the driver is one row per cell, a number that does not
depend on the input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_MASK = (1 << 63) - 1
CELLS = 16384
CELLS_OF_A_REGION = 1024


@dataclass(frozen=True)
class Splitter:
    """Rows whose (group, member) key is less than this one lie below it."""

    group: int
    member: int
    weight_below: int
    rows_below: int


def hashed_key(*columns: Column) -> Column:
    """A uniform key from 0 to 2**63 - 1."""
    return F.xxhash64(*columns).bitwiseAND(F.lit(KEY_MASK))


def _cells(keys: DataFrame, regions: list[tuple[str, int, int, int]], cells: int) -> dict[int, list]:
    """Per region, its non-empty cells in key order with their counts and key ranges.

    A region is (column to cut, group if that column is "member", low, high).
    """
    region, cell = F.lit(None).cast("int"), F.lit(None).cast("long")
    for i, (column, group, low, high) in enumerate(regions):
        width = (high - low) // cells + 1
        inside = F.col(column).between(low, high)
        if column == "member":
            inside &= F.col("group") == group
        region = F.when(inside, F.lit(i)).otherwise(region)
        cell = F.when(inside, F.expr(f"({column} - {low}L) div {width}L")).otherwise(cell)
    rows = (
        keys.select("group", "member", "weight", region.alias("region"), cell.alias("cell"))
        .filter(F.col("region").isNotNull())
        .groupBy("region", "cell")
        .agg(
            F.sum("weight"), F.count(F.lit(1)), F.min("group"), F.max("group"), F.min("member"), F.max("member")
        )
        .collect()
    )
    found: dict[int, list] = {}
    for row in sorted(rows, key=lambda r: (r[0], r[1])):
        found.setdefault(row[0], []).append(tuple(row[2:]))
    return found


def find_splitters(
    keys: DataFrame, shares: list[float], tolerance: float, group_tolerance: float = 0.0
) -> tuple[list[Splitter], int, int]:
    """One splitter per share of the total weight, with the total weight and rows.

    ``keys`` has the columns group, member (both from 0 to 2**63 - 1) and weight.
    ``tolerance`` and ``group_tolerance`` are parts of the total weight: a
    splitter is done when it lies that near its target, and rows of one group
    are parted only if no edge of the group lies within ``group_tolerance``.
    Rows with the same key are never parted.  An empty table has no splitters.
    """
    pending = {None: list(range(len(shares)))}
    regions = [("group", 0, 0, KEY_MASK)]
    starts = [(0, 0)]
    ends: list[tuple | None] = [None]
    waiting = [list(range(len(shares)))]
    done: dict[int, Splitter] = {}
    total = rows_total = 0
    first = True
    while regions:
        counted = _cells(keys, regions, CELLS if first else CELLS_OF_A_REGION)
        if first:
            if not counted:
                return [], 0, 0
            total, rows_total = sum(c[0] for c in counted[0]), sum(c[1] for c in counted[0])
            ends = [(KEY_MASK, KEY_MASK)]
            first = False
        next_regions, next_starts, next_ends, next_waiting = [], [], [], []
        for i, region in enumerate(regions):
            weight, rows = starts[i]
            edges, spans = [], []
            for w, n, low, high, low_member, high_member in counted[i]:
                edges.append(Splitter(low, low_member if region[0] == "member" else 0, weight, rows))
                spans.append((weight, weight + w, low, high, low_member, high_member, rows))
                weight, rows = weight + w, rows + n
            edges.append(Splitter(*ends[i], weight, rows))
            again: dict[int, list[int]] = {}
            at = 0
            for t in sorted(waiting[i], key=lambda t: shares[t]):
                goal = shares[t] * total
                while at < len(spans) - 1 and spans[at][1] <= goal:
                    at += 1
                near = min(edges[at], edges[at + 1], key=lambda e: abs(e.weight_below - goal))
                away = abs(near.weight_below - goal) / max(total, 1)
                _, _, low, high, low_member, high_member, _ = spans[at]
                one_group = low == high
                if away <= tolerance or one_group and (away <= group_tolerance or low_member == high_member):
                    done[t] = near
                else:
                    again.setdefault(at, []).append(t)
            for at, targets in again.items():
                before, _, low, high, low_member, high_member, rows_before = spans[at]
                next_regions.append(("member", low, low_member, high_member) if low == high else ("group", 0, low, high))
                next_starts.append((before, rows_before))
                after = edges[at + 1]
                next_ends.append((after.group, after.member))
                next_waiting.append(targets)
        regions, starts, ends, waiting = next_regions, next_starts, next_ends, next_waiting
    return [done[t] for t in range(len(shares))], total, rows_total


def _numbers(values: list[int]) -> Column:
    """A constant array of longs, folded once when the query is planned."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")


def part_of(group: Column, member: Column, splitters: list[Splitter]) -> Column:
    """How many splitters lie at or below a row's key, so 0 to len(splitters).

    Groups are uniform hashes, so their leading bits point at the few splitters
    that a row has to be compared with.
    """
    if not splitters:
        return F.lit(0)
    bits = max(1, len(splitters)).bit_length() + 1
    shift = 63 - bits
    first, at = [], 0
    for cell in range((1 << bits) + 1):
        while at < len(splitters) and splitters[at].group >> shift < cell:
            at += 1
        first.append(at)
    groups, members = _numbers([s.group for s in splitters]), _numbers([s.member for s in splitters])
    starts = _numbers(first)
    cell = F.shiftright(group, shift).cast("int")
    low, high = F.get(starts, cell), F.get(starts, cell + 1)
    below = lambda i: (F.get(groups, i.cast("int")) < group) | (
        (F.get(groups, i.cast("int")) == group) & (F.get(members, i.cast("int")) <= member)
    )
    among = F.when(high > low, F.size(F.filter(F.sequence(low, high - 1), below))).otherwise(0)
    return (low + among).cast("int")


def at_part(values: list[int], part: Column) -> Column:
    """The value of a constant list at a row's part."""
    return F.get(_numbers(values), part)
