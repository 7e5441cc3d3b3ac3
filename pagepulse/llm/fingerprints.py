"""Document fingerprints that do not depend on the order of paragraphs.

A paragraph hashes to a wide vector of lanes; a document's fingerprint is the
sum of its paragraphs' vectors, each lane modulo 2**32.  Sums commute, so
documents with the same paragraphs in any order have equal fingerprints, and a
paragraph is added or removed by adding or subtracting its vector.

Lanes form levels.  The first takes every paragraph, each further one half of
those of the level before, and a paragraph fills one lane of every level that
takes it.  So a text of any length has a level in which most lanes hold a single
paragraph, and texts that share a part of their paragraphs agree in a part of
the lanes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The last level must be sparse for the longest text: its lanes get one of 2**27 paragraphs each.
LEVELS = 24
LANES_OF_A_LEVEL = 16
LANES = LEVELS * LANES_OF_A_LEVEL
LANE_BITS = 32
LANE_MASK = (1 << LANE_BITS) - 1
LANE_DIGITS = LANE_BITS // 4


def paragraphs(text: Column) -> Column:
    """Lines of a text without white space around them, blank ones left out; none for null."""
    lines = F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.trim(line, F.lit(" \t\r")))
    return F.filter(lines, lambda line: line != "")


def paragraph_sums(parts: Column) -> Column:
    """The sum of the vectors of an array of paragraphs, as an array of longs."""
    hashed = F.transform(parts, lambda p: F.struct(F.xxhash64(p, F.lit("level")).alias("level"), F.xxhash64(p, F.lit("value")).alias("value")))

    def level_sums(taken: Column, level: int) -> Column:
        """Every level reads its lane and its value from other bits of the hash."""
        lane = lambda x: F.shiftright(x["value"], level + 32).bitwiseAND(F.lit(LANES_OF_A_LEVEL - 1))
        value = lambda x: F.shiftright(x["value"], level).bitwiseAND(F.lit(LANE_MASK))
        total = lambda own: F.aggregate(own, F.lit(0).cast("long"), lambda acc, x: (acc + value(x)).bitwiseAND(F.lit(LANE_MASK)))
        lanes = F.array(*(F.lit(i).cast("long") for i in range(LANES_OF_A_LEVEL)))
        return F.transform(lanes, lambda i: total(F.filter(taken, lambda x: lane(x) == i)))

    def levels(hashed: Column) -> Column:
        """A level takes the paragraphs whose hash ends in so many zero bits."""
        taken = lambda level: F.filter(hashed, lambda x: x["level"].bitwiseAND(F.lit((1 << level) - 1)) == 0)
        empty = F.array_repeat(F.lit(0).cast("long"), LANES_OF_A_LEVEL)
        once = lambda level: F.transform(F.array(taken(level)), lambda own: F.when(F.size(own) > 0, level_sums(own, level)).otherwise(empty))[0]
        return F.concat(*(once(level) for level in range(LEVELS)))

    # The outer transform over one element hashes the paragraphs once, not once a level.
    return F.transform(F.array(hashed), levels)[0]


def add_sums(left: Column, right: Column) -> Column:
    """Sums of the documents put together; also inserts paragraphs into a document."""
    return F.zip_with(left, right, lambda a, b: (a + b).bitwiseAND(F.lit(LANE_MASK)))


def subtract_sums(left: Column, right: Column) -> Column:
    """Sums after the paragraphs of ``right`` are taken out of ``left``."""
    return F.zip_with(left, right, lambda a, b: (a - b).bitwiseAND(F.lit(LANE_MASK)))


def fingerprint(sums: Column) -> Column:
    """Lanes as hexadecimal digits, one after the other."""
    return F.array_join(F.transform(sums, lambda v: F.lpad(F.lower(F.hex(v)), LANE_DIGITS, "0")), "")


def text_fingerprint(text: Column) -> Column:
    """A text's sums; null and blank texts have no paragraphs and all lanes zero."""
    return paragraph_sums(paragraphs(text))


def likeness(left: Column, right: Column) -> Column:
    """Part (0 to 1) of the lanes used by either side that agree; 1 for equal fingerprints."""
    used = F.size(F.filter(F.zip_with(left, right, lambda a, b: (a != 0) | (b != 0)), lambda x: x))
    same = F.size(F.filter(F.zip_with(left, right, lambda a, b: (a == b) & (a != 0)), lambda x: x))
    return F.when(used == 0, 1.0).otherwise(same / used)
