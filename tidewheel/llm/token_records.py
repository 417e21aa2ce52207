"""Read and write token ids as length-delimited binary records, with a separate offset index for random access.

A record set has this directory layout::

    records/shard-00000.rec   records in ascending id order, within and across the shards
    index/                    Parquet: doc_id, shard, byte_offset, token_offset and n_tokens of each record
    manifest.json             bytes per token id and the size of each shard; written last

Records use TFRecord framing: the payload length (8 bytes), a checksum of the length (4 bytes), the payload, and a
checksum of the payload (4 bytes). The payload holds the token ids as unsigned integers of 2 or 4 bytes. All numbers
are little-endian. Checksums are CRC-32C, masked by a rotation and an addition so that data with embedded checksums is
also protected.
"""

import json
import os
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewheel.errors import DataQualityError
from tidewheel.llm.batches import (
    BATCH_BYTES,
    Batches,
    Columns,
    LazyBroadcast,
    binary_array,
    map_batches,
    lengths_to_offsets,
    find_run_starts,
    sanitize_text,
)
from tidewheel.llm.checksums import crc32c
from tidewheel.llm.layout import (
    sample_range_bounds,
    range_partition_id,
    estimate_partition_count,
)
from tidewheel.llm.library_encoder import build_library_encoder
from tidewheel.llm.pieces import build_token_ids_column, token_ids_field, read_tokenizer
from tidewheel.storage import Folder, open_folder

LENGTH_BYTES = 8
CHECKSUM_BYTES = 4
HEADER_BYTES = LENGTH_BYTES + CHECKSUM_BYTES
MASK_ROTATION = 15
MASK_DELTA = 0xA282EAD8
MANIFEST = "manifest.json"
INDEX_SCHEMA = (
    "doc_id bigint, shard int, byte_offset bigint, token_offset bigint, n_tokens bigint"
)


@dataclass(frozen=True)
class Manifest:
    id_bytes: int
    shard_records: list[int]
    shard_tokens: list[int]


def write_token_records(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | os.PathLike,
    end_id: int,
    n_shards: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Manifest:
    """Tokenize each text in full, append ``end_id``, and write one record per row to the new directory ``path``.

    ``n_shards`` defaults to about one shard per input split. Only packed token ids are shuffled. Shards are written
    atomically, so task failures and duplicate attempts are safe.

    Null or empty text produces a record containing only ``end_id``. Null document ids sort first, and ties are broken
    by payload. Empty input produces an empty record set. Other columns are ignored.
    """
    spark = docs.sparkSession
    tokenizer_json = read_tokenizer(tokenizer_file)
    folder = open_folder(spark, path)
    if folder.exists(MANIFEST):
        raise FileExistsError(f"{path} already holds a record set")
    max_token_id = max(
        end_id, *tokenizers.Tokenizer.from_str(tokenizer_json).get_vocab().values()
    )
    id_bytes = 2 if max_token_id < 2**16 else 4
    encoder = LazyBroadcast(spark, lambda: build_library_encoder(tokenizer_json))

    def serialize(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            ids, offsets = encoder.get().encode(batch["text"])
            terminated_ids = np.insert(ids, offsets[1:], end_id).astype(f"<u{id_bytes}")
            yield batch["doc_id"], binary_array(
                terminated_ids, offsets + np.arange(len(offsets))
            )

    texts = docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"),
        sanitize_text(text_col).alias("text"),
    )
    range_bounds = sample_range_bounds(
        texts, F.col("doc_id"), n_shards or estimate_partition_count(texts)
    )
    shards = range(len(range_bounds) + 1)
    payloads = (
        map_batches(texts, serialize, "doc_id bigint, payload binary")
        .withColumn("shard", range_partition_id(F.col("doc_id"), range_bounds))
        .repartitionById(len(shards), F.col("shard"))
        .sortWithinPartitions("doc_id", "payload")
    )
    index = map_batches(
        payloads, lambda batches: _write_shard(batches, folder, id_bytes), INDEX_SCHEMA
    )
    index.write.parquet(f"{path}/index")

    shard_sizes = (
        _read_index(spark, path)
        .groupBy("shard")
        .agg(F.count("*"), F.sum("n_tokens"))
        .collect()
    )
    manifest = Manifest(id_bytes, [0] * len(shards), [0] * len(shards))
    for shard, n_records, n_tokens in shard_sizes:
        manifest.shard_records[shard], manifest.shard_tokens[shard] = (
            n_records,
            n_tokens,
        )
    folder.write(MANIFEST, [json.dumps(asdict(manifest)).encode()])
    return manifest


def read_token_records(
    spark: SparkSession,
    path: str,
    shuffle_seed: int | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read each record as ``doc_id``, ``token_ids`` and ``start``, its global token offset.

    Records are returned in storage order, or in a deterministic random order if ``shuffle_seed`` is set; only the
    index is shuffled. A checksum mismatch raises ``DataQualityError``. ``token_ids`` is an array or, if ``packed``
    is true, a binary value of little-endian unsigned 32-bit integers.
    """
    folder = open_folder(spark, path)
    manifest = Manifest(**json.loads(folder.read(MANIFEST)))
    shard_starts = lengths_to_offsets(np.array(manifest.shard_tokens))
    index = _read_index(spark, path)
    n_tasks = len(manifest.shard_tokens)
    if shuffle_seed is None:
        index = index.repartitionById(n_tasks, F.col("shard")).sortWithinPartitions(
            "byte_offset"
        )
    else:
        shuffle_key = F.xxhash64(F.lit(shuffle_seed), "shard", "byte_offset")
        index = index.repartitionByRange(n_tasks, shuffle_key).sortWithinPartitions(
            shuffle_key
        )

    def read_partition(batches: Batches) -> Iterator[Columns]:
        for entries in _split_index_batches(batches):
            payloads = b"".join(_read_payloads(entries, folder, manifest.id_bytes))
            ids = np.frombuffer(payloads, f"<u{manifest.id_bytes}")
            starts = (
                shard_starts[entries["shard"].to_numpy()]
                + entries["token_offset"].to_numpy()
            )
            yield entries["doc_id"], starts, build_token_ids_column(
                ids, lengths_to_offsets(entries["n_tokens"].to_numpy()), packed
            )

    return map_batches(
        index, read_partition, f"doc_id bigint, start bigint, {token_ids_field(packed)}"
    )


def frame_records(payloads: Sequence[bytes]) -> list[bytes]:
    """Wrap each payload in TFRecord framing."""
    lengths = [len(payload).to_bytes(LENGTH_BYTES, "little") for payload in payloads]
    return list(
        map(
            b"".join,
            zip(
                lengths,
                _masked_checksums(lengths),
                payloads,
                _masked_checksums(payloads),
            ),
        )
    )


def shard_path(shard: int) -> str:
    return f"records/shard-{shard:05d}.rec"


def _masked_checksums(messages: Sequence[bytes]) -> list[bytes]:
    crcs = crc32c(messages)
    masked = (crcs >> MASK_ROTATION | crcs << (32 - MASK_ROTATION)) + MASK_DELTA
    return [checksum.to_bytes(CHECKSUM_BYTES, "little") for checksum in masked.tolist()]


def _write_shard(batches: Batches, folder: Folder, id_bytes: int) -> Iterator[Columns]:
    """Stream the partition's payloads to its shard file and yield their index entries."""
    index_batches = []

    def iter_framed_chunks() -> Iterator[bytes]:
        for batch in batches:
            payloads = batch["payload"].to_pylist()
            index_batches.append(
                batch.drop_columns("payload").append_column(
                    "size", [len(data) for data in payloads]
                )
            )
            yield b"".join(frame_records(payloads))

    chunks = iter_framed_chunks()
    if first_chunk := next(chunks, None):
        folder.write(
            shard_path(index_batches[0]["shard"][0].as_py()),
            chain([first_chunk], chunks),
        )
        entries = pa.concat_batches(index_batches)
        sizes = entries["size"].to_numpy()
        byte_offsets = lengths_to_offsets(sizes + HEADER_BYTES + CHECKSUM_BYTES)
        n_tokens = sizes // id_bytes
        yield entries["doc_id"], entries["shard"], byte_offsets[
            :-1
        ], lengths_to_offsets(n_tokens)[:-1], n_tokens


def _read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index")


def _split_index_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Split index batches into slices that each reference about ``BATCH_BYTES`` of token ids."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(4 * batch["n_tokens"].to_numpy())[:-1]
        for start, end in pairwise(
            [*find_run_starts(byte_offsets // BATCH_BYTES), len(batch)]
        ):
            yield batch.slice(start, end - start)


def _read_payloads(
    entries: pa.RecordBatch, folder: Folder, id_bytes: int
) -> list[bytes]:
    locations = list(
        zip(
            *(
                entries[name].to_numpy().tolist()
                for name in ("shard", "byte_offset", "n_tokens")
            )
        )
    )
    records = []
    for shard, shard_locations in groupby(locations, itemgetter(0)):
        with folder.open(shard_path(shard)) as file:
            for _, offset, n_tokens in shard_locations:
                records.append(
                    file.read_at(
                        HEADER_BYTES + n_tokens * id_bytes + CHECKSUM_BYTES, offset
                    )
                )
    payloads = [record[HEADER_BYTES:-CHECKSUM_BYTES] for record in records]
    for (shard, offset, n_tokens), record, payload, expected in zip(
        locations, records, payloads, frame_records(payloads)
    ):
        if record != expected or len(payload) != n_tokens * id_bytes:
            raise DataQualityError(
                f"Damaged record at byte {offset} of {folder.locate(shard_path(shard))}"
            )
    return payloads
