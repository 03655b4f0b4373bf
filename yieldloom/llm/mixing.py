"""Mix sources to target weights with Pfair scheduling (Baruah et al., 1996), using only DataFrame operations.

Each source is shuffled and split into blocks of documents. For weight ``w``, block ``j`` (zero-based) is released
at slot ``floor(j / w)`` and due before slot ``ceil((j + 1) / w)``. Each slot is assigned to the released block with
the earliest deadline. After any number of slots, each source deviates from its target by less than one block.

Sizes and weights are kept in a table with one row per source, so the number of sources is unbounded. Blocks are
scheduled separately from the documents, which are then joined to their blocks to get their slots.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldloom.llm.deadlines import with_slots
from yieldloom.session import get_shuffle_partitions, store

MAX_PERIOD = 10_000
BLOCK_ROWS = 4
RANGES_PER_PARTITION = 8
BLOCKS_PER_RUN = 1024

# Scheduling windows use integer arithmetic. Every tempered source gets an integer weight of at least this value.
MIN_TEMPERED_PARTS = 2**20

SCHEDULE_COLUMNS = (
    "weight",
    "block",
    "release",
    "deadline",
    "slot",
    "position",
    "selected",
)


@dataclass(frozen=True)
class Mixture:
    """Relative target weights by source, interpreted as proportions of the document count.

    Unlisted sources, including the null source unless ``None`` is a key, are grouped into one source with weight
    ``others``. When reduced to the smallest integer ratio, the weights must sum to at most ``MAX_PERIOD``.
    """

    weights: Mapping[str | None, float]
    others: float = 0
    block_rows: int = BLOCK_ROWS
    seed: int = 42

    def __post_init__(self) -> None:
        if self.block_rows < 1 or min(self.parts) < 0 or sum(self.parts) > MAX_PERIOD:
            raise ValueError(
                f"Blocks need rows, and weights must be 0 or more and fit a period of {MAX_PERIOD} slots"
            )

    @property
    def parts(self) -> list[int]:
        """Slots per period for each listed source in order, followed by the slots for ``others``."""
        weights = (*self.weights.values(), self.others)
        ratios = [
            Fraction(weight).limit_denominator(100 * MAX_PERIOD) for weight in weights
        ]
        denominator = math.lcm(*(ratio.denominator for ratio in ratios))
        int_weights = [int(ratio * denominator) for ratio in ratios]
        return [weight // (math.gcd(*int_weights) or 1) for weight in int_weights]

    def lane(self) -> Column:
        """Return the index of each row's source in ``parts``."""
        indices = {source: index for index, source in enumerate(self.weights)}
        names = F.lit(list(self.weights)).cast("array<string>")
        matched_index = (
            F.nullif(F.array_position(names, F.col("source").cast("string")), F.lit(0))
            - 1
        )
        fallback_index = F.when(
            F.col("source").isNull(), indices.get(None, len(indices))
        ).otherwise(len(indices))
        return F.coalesce(matched_index, fallback_index).cast("int")

    def lanes(self, docs: DataFrame) -> DataFrame:
        """Return the row count (``n_rows``) and integer weight (``part``) for each source key (``lane``)."""
        return _lane_sizes(docs, self.lane()).withColumn(
            "part", F.lit(self.parts)[F.col("lane")]
        )


@dataclass(frozen=True)
class MixtureTable:
    """Target weights for any number of sources: one row per ``source``, with its relative integer weight in ``part``.

    Sources missing from the table have weight 0. Ties are broken by source name, with the null source first.
    """

    weights: DataFrame
    block_rows: int = BLOCK_ROWS
    seed: int = 42

    def lane(self) -> Column:
        """Return a non-null join key for each row's source."""
        return F.coalesce(
            F.concat(F.lit(":"), F.col("source").cast("string")), F.lit("")
        )

    def lanes(self, docs: DataFrame) -> DataFrame:
        """Return the row count (``n_rows``) and integer weight (``part``) for each source key (``lane``)."""
        lane_weights = self.weights.select(self.lane().alias("lane"), "part")
        return _lane_sizes(docs, self.lane()).join(lane_weights, "lane", "left")


def tempered_mixture(
    docs: DataFrame, exponent: float = 0.7, min_kept: float = 0.1
) -> MixtureTable:
    """Compute temperature sampling weights, proportional to each source's size raised to ``exponent`` (0 to 1).

    A mixture ends when any source is exhausted, so weights are capped to keep roughly a ``min_kept`` fraction of all
    documents or more. Every source gets its own weight, regardless of how many there are or how small they are.
    """
    if not (0 <= exponent <= 1 and 0 < min_kept <= 1):
        raise ValueError(
            "The exponent must be from 0 to 1, and the share to keep above 0 and 1 at most"
        )
    sizes = store(
        docs.select(F.col("source").cast("string")).groupBy("source").count(),
        "source-sizes",
    )
    # Safe to collect: with n documents in total, there are fewer than sqrt(2 n) distinct source sizes.
    size_histogram = dict(sizes.groupBy(F.col("count").alias("size")).count().collect())
    scale = _tempered_scale(size_histogram, exponent, min_kept)
    target_blocks = F.least(
        scale * F.pow("count", F.lit(exponent)), _n_blocks(F.col("count"), BLOCK_ROWS)
    )
    int_weight = F.round(target_blocks * (MIN_TEMPERED_PARTS / min(scale, 1))).cast(
        "long"
    )
    return MixtureTable(sizes.select("source", int_weight.alias("part")))


def with_schedule(docs: DataFrame, mixture: Mixture | MixtureTable) -> DataFrame:
    """Add the ``SCHEDULE_COLUMNS``, which give each row's position in the mixture.

    ``weight`` is the source's normalized weight. ``block`` is zero-based within the source and runs in ``slot``, where
    ``release <= slot < deadline``; deadline ties go to the source listed first. ``position`` orders all rows,
    with a gap after a source's last block if that block is partial. Duplicate rows get distinct positions.

    The target weights hold until a source has no block for its slot. Only rows before that slot are ``selected``.
    A listed source with no rows is skipped and its weight is redistributed among the other sources.
    Rows from a zero-weight source are not selected and have null positions. The text column is not inspected.
    """
    return _schedule_rows(docs.drop(*SCHEDULE_COLUMNS), mixture).select(
        "row.*", *SCHEDULE_COLUMNS
    )


def mix_sources(docs: DataFrame, mixture: Mixture | MixtureTable) -> DataFrame:
    """Return the rows selected by ``with_schedule``, in mixture order, with their columns unchanged."""
    return (
        _schedule_rows(docs, mixture)
        .filter("selected")
        .orderBy("position")
        .select("row.*")
    )


def _tempered_scale(
    size_histogram: Mapping[int, int], exponent: float, min_kept: float
) -> float:
    """Binary search for the scale at which up to ``scale * size**exponent`` blocks per source cover ``min_kept``."""

    def estimate_rows(size: int, scale: float) -> float:
        n_blocks, (n_full, remainder) = scale * size**exponent, divmod(size, BLOCK_ROWS)
        return BLOCK_ROWS * min(n_blocks, n_full) + remainder * min(
            max(n_blocks - n_full, 0), 1
        )

    target_rows = min_kept * sum(size * n for size, n in size_histogram.items())
    low = min_kept / BLOCK_ROWS
    high = float(max(size_histogram, default=1))
    while not math.isclose(low, high):
        scale = math.sqrt(low * high)
        meets_target = (
            math.fsum(
                n * estimate_rows(size, scale) for size, n in size_histogram.items()
            )
            >= target_rows
        )
        low, high = (low, scale) if meets_target else (scale, high)
    return high


def _schedule_rows(docs: DataFrame, mixture: Mixture | MixtureTable) -> DataFrame:
    """Compute the ``SCHEDULE_COLUMNS``, keeping the input columns in a ``row`` struct."""
    lanes = store(mixture.lanes(docs), "lanes")
    block_rows = mixture.block_rows
    blocks = store(
        _schedule_blocks(lanes.filter("part > 0"), block_rows), "scheduled-blocks"
    )
    # The mixture ends at the first slot whose block does not exist.
    cutoff_slot = blocks.filter("is_missing").agg(F.min("slot")).first()[0] or 0

    shuffle_key = F.xxhash64("doc_id", F.lit(mixture.seed))
    rows = docs.select(
        F.struct("*").alias("row"),
        mixture.lane().alias("lane"),
        shuffle_key.alias("draw"),
    )
    return (
        _with_rank(rows, lanes)
        .withColumn("block", _integer_divide(F.col("rank"), F.lit(block_rows)))
        .join(blocks, ["lane", "block"], "left")
        .withColumns(
            {
                "weight": F.coalesce("weight", F.lit(0.0)),
                "block": F.when(F.col("slot").isNotNull(), F.col("block")),
                "position": F.col("slot") * block_rows + F.col("rank") % block_rows,
                "selected": F.coalesce(F.col("slot") < cutoff_slot, F.lit(False)),
            }
        )
    )


def _schedule_blocks(lanes: DataFrame, block_rows: int) -> DataFrame:
    """Assign a scheduling window and slot to every block, plus a trailing ``is_missing`` sentinel block per lane."""
    period = F.lit(lanes.agg(F.sum("part")).first()[0] or 1).cast("decimal(19, 0)")
    lanes = lanes.withColumn("n_blocks", _n_blocks(F.col("n_rows"), block_rows))
    part, block, first, n_blocks = map(F.col, ("part", "block", "first", "n_blocks"))

    def get_deadline(block_index: Column) -> Column:
        return _integer_divide((block_index + 1) * period + part - 1, part)

    runs = lanes.withColumn(
        "first", F.explode(F.sequence(F.lit(0), n_blocks, F.lit(BLOCKS_PER_RUN)))
    )
    blocks = (
        runs.repartition(get_shuffle_partitions(lanes.sparkSession), "lane", "first")
        .withColumn(
            "block",
            F.explode(F.sequence(first, F.least(first + BLOCKS_PER_RUN - 1, n_blocks))),
        )
        .select(
            "lane",
            "block",
            (block == n_blocks).alias("is_missing"),
            (part / period.cast("double")).alias("weight"),
            _integer_divide(block * period, part).alias("release"),
            get_deadline(block).alias("deadline"),
        )
    )
    # At most one block per lane spans each frame boundary. This frame size keeps their total near one frame's worth.
    max_deadline, deadline_sum = lanes.agg(
        F.max(get_deadline(n_blocks)), F.sum(get_deadline(n_blocks).cast("double"))
    ).first()
    return with_slots(
        blocks, max_deadline or 0, frame_slots=math.isqrt(int(deadline_sum or 0))
    )


def _with_rank(rows: DataFrame, lanes: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` within each lane, ordered by the ``draw`` hash, without skew on large lanes.

    Hashes are uniform, so each lane is split into equal-width ranges in proportion to its size, and rows are ranked
    per range. Only multi-range lanes need offsets, so the shuffle partition count bounds the offset table's size.
    """
    n_ranges = RANGES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    ranges_per_lane = F.ceil(
        n_ranges * F.col("n_rows") / (lanes.agg(F.sum("n_rows")).first()[0] or 1)
    )
    large_lanes = lanes.select("lane", ranges_per_lane.alias("n_ranges")).filter(
        "n_ranges > 1"
    )
    range_id = F.coalesce(
        F.floor((F.col("draw") / 2.0**64 + 0.5) * F.col("n_ranges")), F.lit(0)
    )
    bucketed = rows.join(F.broadcast(large_lanes), "lane", "left").withColumn(
        "range", range_id
    )
    range_offset = F.sum("count").over(
        Window.partitionBy("lane").orderBy("range")
    ) - F.col("count")
    counts = bucketed.filter("n_ranges > 1").groupBy("lane", "range").count()
    offsets = counts.repartition(1).select(
        "lane", "range", range_offset.alias("before")
    )
    local_rank = (
        F.row_number().over(
            Window.partitionBy("lane", "range").orderBy("draw", "row.doc_id")
        )
        - 1
    )
    ranked = bucketed.withColumn("inside", local_rank).join(
        F.broadcast(offsets), ["lane", "range"], "left"
    )
    return ranked.withColumn("rank", F.coalesce("before", F.lit(0)) + F.col("inside"))


def _lane_sizes(docs: DataFrame, lane: Column) -> DataFrame:
    return (
        docs.select(lane.alias("lane"))
        .groupBy("lane")
        .agg(F.count("*").alias("n_rows"))
    )


def _n_blocks(n_rows: Column, block_rows: int) -> Column:
    return _integer_divide(n_rows + block_rows - 1, F.lit(block_rows))


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor.cast("long"))
