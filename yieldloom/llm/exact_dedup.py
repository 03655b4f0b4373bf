"""Exact deduplication using a cuckoo filter index that supports deletion.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space. Only 64-bit
keys derived from their digests are shuffled to the filters. A text with no filter hit is new and is not read again.
Hits are fetched, grouped by digest and compared by content, so neither a false positive nor a digest
collision can cause a document to be dropped.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldloom.llm.cuckoo import CuckooFilter
from yieldloom.operators.joins import Lookup, lookup_join
from yieldloom.operators.tally import MetricsObserver
from yieldloom.session import materialize, get_shuffle_partitions
from yieldloom.sources import files

FILTERS_SCHEMA = "shard int, slots binary"
ENTRIES_SCHEMA = "doc_id long, digest string, content string"

# Matches whitespace runs other than a single space, which is already normalized.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"

EXACT_DUPLICATES_SQL = r"""
WITH tidy AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents
)
SELECT doc_id,
       min(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept,
       sha256(content) AS text_sha256
FROM tidy
WINDOW copies AS (PARTITION BY content)
"""


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest of a text's UTF-8 bytes as lowercase hex."""
    return F.sha2(content, 256)


@dataclass(frozen=True)
class DigestIndex:
    """An index of a corpus's current texts, with one cuckoo filter per digest shard and one entry per text.

    The index is immutable; ``insert`` and ``delete`` return a new one. Regardless of corpus size, a task holds at
    most about ``shard_keys`` keys: incoming keys are partitioned to fit, and the index is resharded as it fills.
    """

    n_shards: int
    filters: DataFrame
    entries: DataFrame
    digest: Callable[[Column], Column] = sha256
    shard_keys: int = 1_000_000

    @classmethod
    def empty(cls, spark: SparkSession, n_shards: int | None = None) -> "DigestIndex":
        """Create an empty index, with one shard per shuffle partition by default."""
        filters, entries = (
            spark.createDataFrame([], schema).limit(0)
            for schema in (FILTERS_SCHEMA, ENTRIES_SCHEMA)
        )
        return cls(n_shards or get_shuffle_partitions(spark), filters, entries)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DigestIndex":
        """Load an index from a directory written by a completed ``save``."""
        n_shards = int(
            files.read_text(spark, files.require_path(spark, f"{path}/n_shards"))
        )
        filters = spark.read.schema(FILTERS_SCHEMA).parquet(f"{path}/filters")
        return cls(
            n_shards,
            filters,
            spark.read.schema(ENTRIES_SCHEMA).parquet(f"{path}/entries"),
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory, with entries partitioned by shard and sorted by digest."""
        self.filters.write.parquet(f"{path}/filters")
        sharded_entries = self.entries.repartitionById(
            self.n_shards, self._shard(_key())
        ).sortWithinPartitions("digest")
        sharded_entries.write.parquet(f"{path}/entries")
        files.write_text(
            self.entries.sparkSession, f"{path}/n_shards", str(self.n_shards)
        )

    def classify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the text's ``digest`` for each document.

        Each duplicate group keeps its indexed document if it has one, otherwise the smallest ID (nulls last).
        ``group_size`` counts both input rows and the index entry with that text. Rows with the same ID and text
        are reported once. Null text is treated as empty, and other columns are ignored.
        """
        digests, candidate_ids, matched_entries = self._probe(docs)
        candidates = materialize(
            self._as_entries(
                _filter_by_id_hash(
                    docs.select("doc_id", "text"), candidate_ids, "left_semi"
                )
            )
        )
        groups = (
            candidates.withColumn("indexed", F.lit(False))
            .unionByName(matched_entries.withColumn("indexed", F.lit(True)))
            .groupBy("digest", "content")
            .agg(
                F.expr(
                    "if(any(indexed), min(doc_id) FILTER (WHERE indexed), min(doc_id)) AS keep_id"
                ),
                F.expr("count(*) AS group_size"),
                F.expr("any(indexed) AS indexed"),
            )
        )
        classified = lookup_join(
            candidates, groups, ["digest", "content"], "inner"
        ).selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "doc_id <=> keep_id AND NOT indexed AS kept",
            "digest",
        )
        unique_docs = _filter_by_id_hash(
            digests, candidate_ids, "left_anti"
        ).selectExpr(
            "doc_id", "doc_id AS keep_id", "1L AS group_size", "true AS kept", "digest"
        )
        return unique_docs.unionByName(classified.distinct())

    def unseen(self, docs: DataFrame) -> DataFrame:
        """Return the row that ``classify`` keeps for each text not in the index, with its columns unchanged."""
        _, candidate_ids, matched_entries = self._probe(docs)
        sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", "text")
        deduplicated = (
            _filter_by_id_hash(docs, candidate_ids, "left_semi")
            .select(
                F.struct("*").alias("row"),
                sort_key.alias("rank"),
                _normalized_text().alias("content"),
            )
            .groupBy(self.digest(F.col("content")).alias("digest"), "content")
            .agg(F.min_by("row", "rank").alias("row"))
            .join(matched_entries, ["digest", "content"], "left_anti")
        )
        return _filter_by_id_hash(docs, candidate_ids, "left_anti").union(
            deduplicated.select("row.*")
        )

    def insert(self, docs: DataFrame) -> "DigestIndex":
        """Return a new index with the ``unseen`` documents added.

        A filter that overflows is rebuilt from its stored keys. When the shards exceed capacity, all stored keys
        are redistributed across enough shards to leave them half full.
        """
        new_entries = materialize(
            self._as_entries(self.unseen(docs.select("doc_id", "text")))
        )
        entries = self.entries.unionByName(new_entries)
        if (min_shards := math.ceil(entries.count() / self.shard_keys)) > self.n_shards:
            resharded = replace(self, n_shards=2 * min_shards, entries=entries)
            return replace(
                resharded,
                filters=materialize(
                    _build_shard_filters(resharded._sharded(entries.select(_key())))
                ),
            )
        filters = materialize(
            self._filters_after(CuckooFilter.insert, new_entries, self.entries)
        )
        overflowed_shards = F.broadcast(filters.filter("slots IS NULL").select("shard"))
        rebuilt_filters = _build_shard_filters(
            self._sharded(entries.select(_key())).join(overflowed_shards, "shard")
        )
        return replace(
            self,
            filters=materialize(filters.dropna().unionByName(rebuilt_filters)),
            entries=entries,
        )

    def delete(self, docs: DataFrame) -> "DigestIndex":
        """Return a new index without the entries whose ``doc_id`` is in ``docs``. IDs not in the index are ignored."""
        ids = Lookup(docs.select("doc_id").distinct())
        deleted_entries, entries = (
            ids.join(self.entries, ["doc_id"], how)
            for how in ("left_semi", "left_anti")
        )
        filters = materialize(
            self._filters_after(CuckooFilter.delete, deleted_entries, entries)
        )
        return replace(self, filters=filters, entries=entries)

    def _probe(self, docs: DataFrame) -> tuple[DataFrame, Lookup, DataFrame]:
        """Return all IDs with their digests, the ID hashes of documents with a filter hit, and the matched entries."""
        observer = MetricsObserver(self._as_entries(docs).drop("content"))
        digests = materialize(observer.rows)
        hits = Lookup(self._known_keys(digests, observer.result()["n_rows"]))
        candidates, matched_entries = (
            hits.join(df.select("*", _key()), ["key"], "left_semi").drop("key")
            for df in (digests, self.entries)
        )
        return (
            digests,
            Lookup(candidates.select(_id_hash()).distinct()),
            matched_entries,
        )

    def _known_keys(self, digests: DataFrame, n_rows: int) -> DataFrame:
        """Return the keys with a filter hit. A shard's filter is replicated to each partition of its incoming keys."""
        n_partitions = n_rows // (self.n_shards * self.shard_keys) + 1
        keys = self._sharded(
            digests.select(_key()).mapInArrow(_cap_key_occurrences, "key long")
        )
        incoming_keys = keys.withColumn(
            "part", F.pmod(F.xxhash64("key"), F.lit(n_partitions)).cast("int")
        )
        replicated_filters = self.filters.withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))
        )
        cogrouped = incoming_keys.groupBy("shard", "part").cogroup(
            replicated_filters.groupBy("shard", "part")
        )
        return cogrouped.applyInArrow(_hits, "key long")

    def _filters_after(
        self, operation: Callable, changed_entries: DataFrame, others: DataFrame
    ) -> DataFrame:
        """Return the filters after applying ``operation`` to the keys in ``changed_entries`` but not in ``others``.

        ``slots`` is null for any filter that overflows.
        """

        def update_filter(
            shard: tuple, keys: pa.Table, filter_table: pa.Table
        ) -> pa.Table:
            shard_filter = _deserialize_filter(filter_table)
            succeeded = all(
                operation(shard_filter, key) for key in keys["key"].to_pylist()
            )
            return _filter_row(shard, bytes(shard_filter) if succeeded else None)

        changed_keys = Lookup(changed_entries.select(_key()))
        keys = self._sharded(
            changed_keys.rows.subtract(
                changed_keys.join(others.select(_key()), ["key"], "left_semi")
            )
        )
        return (
            keys.groupBy("shard")
            .cogroup(self.filters.groupBy("shard"))
            .applyInArrow(update_filter, FILTERS_SCHEMA)
        )

    def _as_entries(self, docs: DataFrame) -> DataFrame:
        normalized = docs.select(
            F.col("doc_id").cast("long"), _normalized_text().alias("content")
        )
        return normalized.select(
            "doc_id", self.digest(F.col("content")).alias("digest"), "content"
        )

    def _shard(self, key: Column) -> Column:
        return F.pmod(F.hash(key), F.lit(self.n_shards))

    def _sharded(self, keys: DataFrame) -> DataFrame:
        return keys.withColumn("shard", self._shard(F.col("key")))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Run ``DigestIndex.classify`` within a single DataFrame, returning the digest as ``text_sha256``."""
    return (
        DigestIndex.empty(docs.sparkSession)
        .classify(docs)
        .withColumnRenamed("digest", "text_sha256")
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate a single DataFrame with ``DigestIndex.unseen``, keeping one row per text."""
    return DigestIndex.empty(docs.sparkSession).unseen(docs)


def _normalized_text() -> Column:
    return F.regexp_replace(
        F.coalesce("text", F.lit("")), _IRREGULAR_WHITESPACE_PATTERN, " "
    )


def _key() -> Column:
    return F.xxhash64("digest").alias("key")


def _id_hash() -> Column:
    """Hash ``doc_id`` into a null-safe join key. A collision with a hit only causes a harmless extra comparison."""
    return F.xxhash64(F.col("doc_id").cast("long")).alias("id_hash")


def _filter_by_id_hash(docs: DataFrame, id_hashes: Lookup, how: str) -> DataFrame:
    return id_hashes.join(
        docs.select(F.struct("*").alias("row"), _id_hash()), ["id_hash"], how
    ).select("row.*")


def _cap_key_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit each key at most twice per batch, since two occurrences are enough to produce a hit."""
    for batch in batches:
        keys, counts = np.unique(batch["key"].to_numpy(), return_counts=True)
        yield pa.record_batch({"key": np.repeat(keys, np.minimum(counts, 2))})


def _hits(incoming_keys: pa.Table, filter_table: pa.Table) -> pa.Table:
    """Return keys that match the shard's stored filter or a filter of the keys seen so far.

    The result may include false positives.
    """
    index_filter = _deserialize_filter(filter_table)
    seen_filter = CuckooFilter()
    inserted_keys, hits = [], set()
    for key in np.sort(incoming_keys["key"].to_numpy()).tolist():
        if key in index_filter or key in seen_filter:
            hits.add(key)
        else:
            inserted_keys.append(key)
            if not seen_filter.insert(key):
                seen_filter = CuckooFilter.of(inserted_keys, 2 * seen_filter.n_buckets)
    return pa.table({"key": pa.array(sorted(hits), pa.int64())})


def _deserialize_filter(filter_table: pa.Table) -> CuckooFilter:
    return CuckooFilter(*filter_table["slots"].to_pylist())


def _build_shard_filters(keys: DataFrame) -> DataFrame:
    return keys.distinct().groupBy("shard").applyInArrow(_build_filter, FILTERS_SCHEMA)


def _build_filter(shard: tuple, keys: pa.Table) -> pa.Table:
    return _filter_row(shard, bytes(CuckooFilter.of(sorted(keys["key"].to_pylist()))))


def _filter_row(shard: tuple, slots: bytes | None) -> pa.Table:
    return pa.table(
        {"shard": pa.array(shard, pa.int32()), "slots": pa.array([slots], pa.binary())}
    )
