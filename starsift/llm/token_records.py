"""Store token ids as length-delimited binary records, with an index for random access.

An output folder contains ``records/*.tfrecord`` (one record per document) and the Parquet table
``index``. Each payload holds the token ids as little-endian unsigned integers of ``id_bytes``
bytes. Each index row has ``id_bytes``, the document id, the record's ``file``, byte ``offset`` and
``length``, ``n_tokens``, and ``start``, the total token count of all preceding records. The index
is written last and only references files from successful tasks.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from starsift.llm.batches import (
    Batches,
    to_list_array,
    lengths_to_offsets,
    map_batches,
    iter_text_slices,
)
from starsift.llm.encoding import encoder_for
from starsift.llm.frames import sanitize_text, with_exclusive_cumsum
from starsift.llm.framing import FRAME_OVERHEAD_BYTES, frame_records, unframe_records
from starsift.llm.record_files import (
    StagedFile,
    require_empty_folder,
    partition_index_by_bytes,
    read_indexed_records,
)
from starsift.sources.storage import qualify_path, scratch_tables, write_table

_ENCODE_BATCH_BYTES = 8 << 20
_LOCATION_COLUMNS = ("file", "offset", "length", "id_bytes")


def write_token_records(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    keep_order: bool = False,
    file_bytes: int = 512 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, write the records and return their index.

    Records are sorted by document id, nulls first, with ties broken by a text hash. With
    ``keep_order``, the partition and row order of ``docs`` is preserved and no text is shuffled.
    Files roll over once they reach ``file_bytes``. The folder must be new or empty. The tokenizer
    file is read on the driver.

    Null or empty text produces only ``end_id``, and duplicate rows each produce a record. Other
    columns are ignored. Empty input produces an empty index and no record files.
    """
    spark = docs.sparkSession
    folder = require_empty_folder(spark, folder)
    tokenizer_bc = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    texts_df = docs.select(
        col(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    if not keep_order:
        texts_df = texts_df.orderBy("id", xxhash64("text"))
    entries_df = map_batches(
        texts_df,
        partial(
            _write_partition, f"{folder}/records", tokenizer_bc, end_id, file_bytes
        ),
        "n_tokens long, id_bytes long, length long, offset long, file string, part long",
        passed=["id"],
    )
    with scratch_tables(spark) as materialize:
        written_df = materialize(entries_df.withColumn("folder", lit(folder)))
        index = with_exclusive_cumsum(
            written_df, "start", "n_tokens", "folder", "part", _LOCATION_COLUMNS[:2]
        )
        index = index.select(
            col("id").alias(id_col), "start", "n_tokens", *_LOCATION_COLUMNS
        )
        return write_table(index, f"{folder}/index")


def read_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the Parquet index of a token record folder."""
    return spark.read.parquet(f"{folder}/index")


def read_token_records(
    index: DataFrame,
    folder: str,
    shuffle_seed: int | None = None,
    as_bytes: bool = False,
) -> DataFrame:
    """Add ``token_ids`` from the record files to the given index rows, verifying every checksum.

    With ``shuffle_seed``, records are returned in a reproducible random order; only the index is
    shuffled. Token ids are an array, or packed little-endian unsigned 32-bit integers if
    ``as_bytes`` is set. A corrupt record raises an error that includes its file name.
    """
    folder = qualify_path(index.sparkSession, folder)
    index = index.drop("token_ids")
    if shuffle_seed is None:
        ordered_df = partition_index_by_bytes(index)
    else:
        ordered_df = index.orderBy(xxhash64("start", lit(shuffle_seed)))
    read_fn = partial(_read_partition, f"{folder}/records", as_bytes)
    added_schema = "token_ids binary" if as_bytes else "token_ids array<int>"
    return map_batches(ordered_df, read_fn, added_schema, passed=index.columns)


def _write_partition(
    folder: str, tokenizer_bc: Broadcast, end_id: int, file_bytes: int, batches: Batches
) -> Batches:
    partition_id = TaskContext.get().partitionId()
    slices = _encode_slices(tokenizer_bc.value, end_id, batches)
    for file_idx, first_slice in enumerate(slices):
        entries = []
        with StagedFile(folder) as file:
            for rows, records in chain([first_slice], slices):
                offsets = file.size + lengths_to_offsets(rows["length"].to_numpy())[:-1]
                entries.append(rows.append_column("offset", offsets))
                file.write(records)
                if file.size >= file_bytes:
                    break
            file_name = file.publish(
                f"part-{partition_id:07}-{file_idx:04}-{file.content_id}.tfrecord"
            )
        for rows in entries:
            rows = rows.append_column("file", pa.repeat(file_name, len(rows)))
            yield rows.append_column("part", pa.repeat(partition_id, len(rows)))


def _encode_slices(
    tokenizer_json: str, end_id: int, batches: Batches
) -> Iterator[tuple[pa.RecordBatch, bytes]]:
    for batch in iter_text_slices(batches, _ENCODE_BATCH_BYTES):
        encoder = encoder_for(tokenizer_json)
        id_bytes = 2 if max(encoder.largest_id, end_id) < 1 << 16 else 4
        ids, offsets = encoder.encode(batch["text"])
        buffer = memoryview(
            np.insert(ids.astype(f"<u{id_bytes}"), offsets[1:], end_id)
        ).cast("B")
        n_tokens = np.diff(offsets).astype(np.int64) + 1
        entries = {
            "id": batch["id"],
            "n_tokens": n_tokens,
            "id_bytes": np.full(len(batch), id_bytes),
            "length": id_bytes * n_tokens + FRAME_OVERHEAD_BYTES,
        }
        payloads = [
            buffer[start:end]
            for start, end in pairwise(id_bytes * lengths_to_offsets(n_tokens))
        ]
        # take() copies the rows so the input buffer, which also holds the texts, can be freed.
        yield pa.record_batch(entries).take(np.arange(len(batch))), frame_records(
            payloads
        )


def _read_partition(folder: str, as_bytes: bool, index: Batches) -> Batches:
    for rows, records in read_indexed_records(folder, index):
        try:
            payloads = unframe_records(records)
        except ValueError as error:
            raise ValueError(
                f"{error}: {rows['file'][0]}, from byte {rows['offset'][0]}"
            ) from None
        id_bytes = rows["id_bytes"][0].as_py()
        ids = np.frombuffer(b"".join(payloads), f"<u{id_bytes}").astype("<i4")
        offsets = lengths_to_offsets([len(payload) // id_bytes for payload in payloads])
        if as_bytes:
            buffers = [
                None,
                pa.py_buffer((4 * offsets).astype(np.int32)),
                pa.py_buffer(ids),
            ]
            token_ids = pa.Array.from_buffers(pa.binary(), len(rows), buffers)
        else:
            token_ids = to_list_array(ids, offsets)
        yield rows.append_column("token_ids", token_ids)
