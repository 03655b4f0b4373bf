"""Earliest-deadline-first scheduling of single-slot blocks by divide and conquer (Dekel and Sahni, 1983).

The result matches sequential slot assignment, but takes two sorts per bit of the latest deadline. The bottom-up
pass covers intervals of 1, 2, 4, ... slots and sets bit ``level`` of ``fits`` if a block would run in the interval of
``2**level`` slots containing its release time, assuming no backlog. The top-down pass fills the first half of each
interval, in deadline order, with blocks that fit it or were released earlier, and assigns the rest to the second half.

Intervals up to one frame long are computed per frame. Longer intervals need only the blocks whose window crosses
a frame boundary, plus a per-frame count of the remaining blocks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldloom.session import store


def with_slots(blocks: DataFrame, max_deadline: int, frame_slots: int) -> DataFrame:
    """Assign each block a ``slot`` based on its ``release`` and ``deadline``, breaking ties by lowest ``lane``.

    A feasible schedule must exist. ``frame_slots`` sets the approximate frame size and does not affect the result.
    """
    top_level = max_deadline.bit_length()
    frame_level = min(frame_slots.bit_length(), top_level)
    framed = blocks.withColumns(
        {"frame": F.shiftright("release", frame_level), "n": F.lit(1)}
    ).repartition("frame")
    framed = framed.withColumn(
        "fits", _is_granted(F.lit(True), F.col("release"), 1).cast("long")
    )
    framed = store(_bottom_up_pass(framed, range(frame_level)), "released-blocks")

    is_intra_frame = F.shiftright(F.col("deadline") - 1, frame_level) == F.col("frame")
    intra_frame = framed.filter(is_intra_frame).withColumn(
        "slot", F.shiftleft("frame", frame_level)
    )
    frame_summaries = intra_frame.groupBy("frame").agg(
        *(F.max(name).alias(name) for name in ("release", "deadline", "fits")),
        F.count("*").alias("n")
    )
    cross_frame = (
        framed.filter(~is_intra_frame)
        .unionByName(frame_summaries, allowMissingColumns=True)
        .repartition(1)
    )
    cross_frame = cross_frame.withColumns(
        dict.fromkeys(["frame", "slot"], F.lit(0).cast("long"))
    )
    cross_frame = _top_down_pass(
        _bottom_up_pass(cross_frame, range(frame_level, top_level - 1)),
        range(frame_level, top_level),
    ).filter("lane IS NOT NULL")

    assigned = (
        intra_frame.unionByName(cross_frame)
        .withColumn("frame", F.shiftright("slot", frame_level))
        .repartition("frame")
    )
    return _top_down_pass(assigned, range(frame_level)).select(*blocks.columns, "slot")


def _bottom_up_pass(blocks: DataFrame, levels: range) -> DataFrame:
    """Compute the ``fits`` bits. Overflow from an interval's first half competes with blocks that fit the second."""
    for level in levels:
        fits_half = _is_bit_set("fits", level)
        is_candidate = fits_half == _is_bit_set("release", level)
        fits_interval = (fits_half & ~is_candidate) | _is_granted(
            is_candidate, F.shiftright("release", level + 1), 2**level
        )
        blocks = blocks.withColumn(
            "fits", F.col("fits") + F.shiftleft(fits_interval.cast("long"), level + 1)
        )
    return blocks


def _top_down_pass(blocks: DataFrame, levels: range) -> DataFrame:
    """At each level, narrow ``slot`` from the start of a block's interval to the start of the half it runs in."""
    release, start = F.col("release"), F.col("slot")
    for level in reversed(levels):
        half_size = 2**level
        is_candidate = (release < start) | (
            (release < start + half_size) & _is_bit_set("fits", level)
        )
        blocks = blocks.withColumn(
            "slot",
            start
            + F.when(_is_granted(is_candidate, start, half_size), 0).otherwise(
                half_size
            ),
        )
    return blocks


def _is_granted(is_candidate: Column, interval: Column, n_slots: int) -> Column:
    """Return whether a candidate row fits within ``n_slots`` in deadline order. Each row counts as ``n`` blocks."""
    window = (
        Window.partitionBy("frame", interval)
        .orderBy("deadline", "lane")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return is_candidate & (
        F.sum(F.when(is_candidate, F.col("n")).otherwise(0)).over(window) <= n_slots
    )


def _is_bit_set(col_name: str, position: int) -> Column:
    return F.getbit(col_name, F.lit(position)) == 1
