"""Joins between a large, skewed table and a lookup table whose size is not known in advance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from yieldloom.operators.tally import MetricsObserver
from yieldloom.session import materialize

BROADCAST_BYTES_SETTING = "spark.yieldloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

# Any key outside the 1,000 most frequent holds under 0.1% of the rows and does not need salting.
MAX_HOT_KEYS = 1000
ROWS_PER_SALT = 500_000

# Hot keys are detected from a sample of about this many rows per salt. Sampling affects only data distribution.
SAMPLE_ROWS_PER_SALT = 200

_BYTES_PER_FIELD = 16


class Lookup:
    """A lookup table of any size, materialized once with a size estimate for joins to large tables."""

    def __init__(self, rows: DataFrame):
        observer = MetricsObserver(rows, n_bytes=F.sum(estimate_row_bytes(rows)))
        self.rows = materialize(observer.rows)
        self.n_bytes = observer.result()["n_bytes"] or 0

    def join(
        self, fact_df: DataFrame, keys: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Join a possibly skewed ``fact_df`` to this table using ``broadcast_or_salted_join``."""
        return broadcast_or_salted_join(fact_df, self.rows, self.n_bytes, keys, how)


def lookup_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``fact_df`` to a single-use ``Lookup``."""
    return Lookup(lookup_df).join(fact_df, keys, how)


def broadcast_or_salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    n_bytes: int,
    keys: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Broadcast the lookup if ``n_bytes`` is within ``spark.yieldloom.broadcastBytes``; otherwise use a salted join."""
    broadcast_threshold = int(
        fact_df.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
    )
    if n_bytes <= broadcast_threshold:
        return fact_df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(fact_df, lookup_df, keys, how)


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join with a salted shuffle that distributes each hot key of ``fact_df``, including null, over several tasks.

    Lookup rows are replicated only for hot keys. The salt is derived from the input partition ID, so even
    identical rows are distributed. ``how`` must be ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A salted {how} join would repeat the lookup rows that have no partner"
        )
    key_hash = F.xxhash64(*keys)
    sample_fraction = min(1.0, SAMPLE_ROWS_PER_SALT / rows_per_salt)
    hot_keys_df = materialize(
        fact_df.select(key_hash.alias("_key"))
        .sample(sample_fraction, seed=0)
        .groupBy("_key")
        .agg(
            F.ceil(F.count("*") / (sample_fraction * rows_per_salt))
            .cast("int")
            .alias("_salts")
        )
        .filter("_salts > 1")
        .orderBy(F.desc("_salts"))
        .limit(MAX_HOT_KEYS)
    )
    n_salts = F.coalesce("_salts", F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.withColumn("_key", key_hash).join(
            F.broadcast(hot_keys_df), "_key", "left"
        )
        return joined_df.withColumn("_salt", salt).drop("_key", "_salts")

    salted_fact_df = with_salt(fact_df, F.spark_partition_id() % n_salts)
    replicated_lookup_df = with_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_fact_df.join(replicated_lookup_df, [*keys, "_salt"], how).drop(
        "_salt"
    )


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return an upper bound on each row's in-memory size in bytes."""
    return F.expr(
        " + ".join(
            _value_bytes_sql(f"`{field.name}`", field.dataType) for field in df.schema
        )
    )


def _value_bytes_sql(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType | BinaryType):
        parts = [f"octet_length({expr})"]
    elif isinstance(data_type, ArrayType):
        parts = [
            f"aggregate({expr}, 0L, (total, entry) -> total + {_value_bytes_sql('entry', data_type.elementType)})"
        ]
    elif isinstance(data_type, MapType):
        accessor_types = {
            "map_keys": data_type.keyType,
            "map_values": data_type.valueType,
        }
        parts = [
            _value_bytes_sql(f"{accessor}({expr})", ArrayType(element_type))
            for accessor, element_type in accessor_types.items()
        ]
    elif isinstance(data_type, StructType):
        parts = [
            _value_bytes_sql(f"{expr}.`{field.name}`", field.dataType)
            for field in data_type
        ]
    else:
        parts = []
    return " + ".join(
        [str(_BYTES_PER_FIELD), *(f"coalesce({part}, 0)" for part in parts)]
    )
