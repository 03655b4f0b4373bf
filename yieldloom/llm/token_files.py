"""Write and read a corpus as compact binary files of token ids.

Ids are replaced by their frequency rank in the corpus, so most need zero or one data byte. The directory contains:

- ``ranks/``: a Parquet table mapping each ``rank`` to its ``token_id``;
- ``tokens-*.bin``: blocks of documents, in ascending ``doc_id`` order within and across files;
- ``manifest/``: a Parquet table, written last, listing each ``file`` with its ``n_tokens`` and ``start`` token offset.

A block consists of a ``BLOCK_HEADER``, one ``DOCUMENT_DTYPE`` record per document, and the control and data bytes
produced by ``byte_codes``. Each document is padded to a control byte boundary, which adds no data bytes.
"""

import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldloom.llm.byte_bpe import TextEncoder
from yieldloom.llm.byte_codes import (
    DATA_LENGTHS,
    GROUP_SIZE,
    decode_numbers,
    encode_numbers,
)
from yieldloom.llm.texts import (
    LARGE_SLICE_BYTES,
    SLICE_BYTES,
    map_texts,
    map_values,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    iter_slices,
    unpack_binary,
)
from yieldloom.session import materialize, new_scratch_path, get_shuffle_partitions
from yieldloom.sources import files

EOS_ID = 0
MAX_TOKENS_PER_FILE = 1 << 27

# Block header layout: magic bytes, document count, control byte count and data byte count.
BLOCK_MARK, BLOCK_HEADER = b"TOK1", "<4sIQQ"
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    encoder: TextEncoder,
    eos_id: int = EOS_ID,
    file_tokens: int = MAX_TOKENS_PER_FILE,
) -> None:
    """Tokenize each row, append ``eos_id`` and write files of up to roughly ``file_tokens`` tokens.

    ``output_dir`` must not exist and must be accessible to both Spark and PyArrow. An empty or null text yields
    only the EOS token. Rows with a null ``doc_id`` sort first, rows with duplicate ids are all written, and other
    columns are ignored. Task retries are idempotent: they rewrite the same files, so none are lost or duplicated.
    """
    spark = docs.sparkSession
    if files.exists(spark, output_dir):
        raise FileExistsError(f"Token files need a new folder: {output_dir}")
    scratch_path = new_scratch_path(spark, "token-ids")
    id_type = encoder.id_type
    ids = map_texts(
        partial(_tokenize, encoder, eos_id), "binary", slice_bytes=LARGE_SLICE_BYTES
    )
    docs.select(F.col("doc_id").cast("long"), ids.alias("ids")).write.parquet(
        scratch_path, compression="zstd"
    )
    tokenized_df = spark.read.schema("doc_id long, ids binary").parquet(scratch_path)

    ids_by_rank = _sort_ids_by_frequency(tokenized_df, id_type, encoder.n_ids)
    rank_table = pa.table(
        {"rank": np.arange(len(ids_by_rank)), "token_id": ids_by_rank}
    )
    spark.createDataFrame(rank_table).coalesce(1).write.parquet(f"{output_dir}/ranks")

    compress = partial(_compress, id_type, np.argsort(ids_by_rank).astype(np.uint32))
    compressed = map_values(
        compress,
        F.col("ids"),
        "n_tokens long, control binary, data binary",
        SLICE_BYTES,
    )
    written_files_df = materialize(
        tokenized_df.select("doc_id", compressed.alias("coded"))
        .select("doc_id", "coded.*")
        .repartitionByRange("doc_id", F.xxhash64("data"))
        .sortWithinPartitions("doc_id", F.xxhash64("data"), "control")
        .mapInArrow(
            partial(_write_files, files.qualify_path(spark, output_dir), file_tokens),
            "part int, file string, start long, n_tokens long",
        )
    )
    partition_totals = dict(written_files_df.groupBy("part").sum("n_tokens").collect())
    partition_offsets = accumulate(
        (
            partition_totals.get(partition_id, 0)
            for partition_id in range(max(partition_totals, default=0))
        ),
        initial=0,
    )
    global_start = F.expr(
        f"start + array({', '.join(f'{n_tokens}L' for n_tokens in partition_offsets)})[part]"
    )
    written_files_df.select(
        "file", global_start.alias("start"), "n_tokens"
    ).write.parquet(f"{output_dir}/manifest")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` contains the original token ids, including the EOS token, as little-endian unsigned 32-bit integers.
    """
    manifest_df = spark.read.parquet(files.require_path(spark, f"{input_dir}/manifest"))
    ids_by_rank = (
        spark.read.parquet(f"{input_dir}/ranks")
        .toArrow()
        .sort_by("rank")["token_id"]
        .to_numpy()
        .astype("<u4")
    )
    n_partitions = max(1, min(manifest_df.count(), get_shuffle_partitions(spark)))
    read_partition = partial(
        _read_files, files.qualify_path(spark, input_dir), ids_by_rank
    )
    partitioned_df = manifest_df.repartitionByRange(n_partitions, "file")
    return partitioned_df.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _tokenize(encoder: TextEncoder, eos_id: int, texts: pa.Array) -> pa.Array:
    id_lists = encoder(texts)
    offsets = id_lists.offsets.to_numpy().astype(np.int64)
    ids = np.insert(id_lists.values.to_numpy(), offsets[1:], eos_id)
    return pack_binary(
        ids, (offsets + np.arange(len(offsets))) * ids.itemsize, pa.binary()
    )


def _sort_ids_by_frequency(
    tokenized_df: DataFrame, id_type: np.dtype, vocab_size: int
) -> np.ndarray:
    """Return all vocabulary ids in descending order of frequency, breaking ties by id."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for chunk in iter_slices(batch["ids"]):
                counts += np.bincount(
                    unpack_binary(chunk)[0].view(id_type), minlength=vocab_size
                )
        yield pa.record_batch(
            {"token_id": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts_df = tokenized_df.select("ids").mapInArrow(
        count_tokens, "token_id long, n long"
    )
    observed_counts = (
        partial_counts_df.groupBy("token_id").agg(F.sum("n").alias("n")).toArrow()
    )
    totals = np.zeros(vocab_size, np.int64)
    totals[observed_counts["token_id"].to_numpy()] = observed_counts["n"].to_numpy()
    return np.argsort(-totals, kind="stable")


def _compress(id_type: np.dtype, ranks: np.ndarray, documents: pa.Array) -> pa.Array:
    id_bytes, offsets = unpack_binary(documents)
    ends = offsets[1:] // id_type.itemsize
    n_tokens = np.diff(ends, prepend=0)
    padding = -n_tokens % GROUP_SIZE
    control, data = encode_numbers(
        np.insert(ranks.take(id_bytes.view(id_type)), np.repeat(ends, padding), 0)
    )
    control_offsets = lengths_to_offsets((n_tokens + padding) // GROUP_SIZE)
    data_offsets = lengths_to_offsets(DATA_LENGTHS.take(control))[control_offsets]
    columns = [
        n_tokens,
        pack_binary(control, control_offsets, pa.binary()),
        pack_binary(data, data_offsets, pa.binary()),
    ]
    return pa.StructArray.from_arrays(columns, ["n_tokens", "control", "data"])


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, int, bytes]]:
    """Yield each block's start and end token offsets within the partition, and its serialized bytes."""
    start = 0
    for batch in batches:
        row_offset = 0
        for chunk in iter_slices(batch["data"]):
            rows = batch[row_offset : row_offset + len(chunk)]
            row_offset = row_offset + len(chunk)
            fields = (
                rows["doc_id"].fill_null(0),
                rows["doc_id"].is_valid(),
                rows["n_tokens"],
            )
            records = np.rec.fromarrays(
                [np.asarray(field) for field in fields], dtype=DOCUMENT_DTYPE
            )
            control = unpack_binary(rows["control"])[0]
            data = unpack_binary(chunk)[0]
            header = struct.pack(
                BLOCK_HEADER, BLOCK_MARK, len(records), len(control), len(data)
            )
            end = start + int(records["n_tokens"].sum())
            yield start, end, b"".join([header, records.tobytes(), control, data])
            start = end


def _write_files(
    output_dir: str, file_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each file to a unique temporary path and then rename it, so readers never see a partial file."""
    file_system, root = _resolve_filesystem(output_dir)
    partition_id = TaskContext.get().partitionId()
    for file_index, blocks in groupby(
        _iter_blocks(batches), lambda block: block[0] // file_tokens
    ):
        file_name = f"tokens-{partition_id:06d}-{file_index:06d}.bin"
        temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
        bounds = []
        with file_system.open_output_stream(temp_path) as stream:
            for start, end, content in blocks:
                stream.write(content)
                bounds += [start, end]
        file_system.move(temp_path, f"{root}/{file_name}")
        manifest_entry = {
            "file": [file_name],
            "start": [bounds[0]],
            "n_tokens": [bounds[-1] - bounds[0]],
        }
        yield pa.record_batch(
            {"part": pa.array([partition_id], pa.int32()), **manifest_entry}
        )


def _read_files(
    input_dir: str, ids_by_rank: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = _resolve_filesystem(input_dir)
    for manifest_entry in (row for batch in batches for row in batch.to_pylist()):
        start = manifest_entry["start"]
        with file_system.open_input_stream(
            f"{root}/{manifest_entry['file']}"
        ) as stream:
            while header := stream.read(struct.calcsize(BLOCK_HEADER)):
                magic, n_documents, n_control, n_data = struct.unpack(
                    BLOCK_HEADER, header
                )
                if magic != BLOCK_MARK:
                    raise ValueError(f"{manifest_entry['file']} is not a token file")
                records = np.frombuffer(
                    stream.read(n_documents * DOCUMENT_DTYPE.itemsize), DOCUMENT_DTYPE
                )
                control, data = (
                    np.frombuffer(stream.read(n_bytes), np.uint8)
                    for n_bytes in (n_control, n_data)
                )
                n_tokens = records["n_tokens"].astype(np.int64)
                padding, offsets = -n_tokens % GROUP_SIZE, lengths_to_offsets(n_tokens)
                padding_positions = concat_ranges(
                    np.cumsum(n_tokens + padding) - padding, padding
                )
                ranks = np.delete(decode_numbers(control, data), padding_positions)
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            records["doc_id"].copy(), mask=~records["has_id"]
                        ),
                        "start": start + offsets[:-1],
                        "n_tokens": n_tokens,
                        "ids": pack_binary(
                            ids_by_rank.take(ranks),
                            offsets * ids_by_rank.itemsize,
                            pa.binary(),
                        ),
                    }
                )
                start += int(offsets[-1])
        if start != manifest_entry["start"] + manifest_entry["n_tokens"]:
            raise ValueError(
                f"{manifest_entry['file']} does not hold the ids that the manifest lists"
            )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
