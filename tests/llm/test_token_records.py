"""Token record tests using the library reader and a reference parser. All texts are synthetic."""

import os
import random
import struct
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starsift.llm import encoding, queries
from starsift.llm.framing import crc32c
from starsift.llm.token_records import (
    read_token_index,
    read_token_records,
    write_token_records,
)
from tests.llm.support import query_corpus, random_text, table, with_conflicting_columns

EOS_TOKEN_ID = 2
TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\u00a0\u2003'.,-!7İß漢😀\u0301",
    "It",
    "'s",
    "ΟΔΟΣ",
    "<|endoftext|>",
    "ab",
]


def get_tokenizer_path(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts, name=queries.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, EOS_TOKEN_ID]
        for text in texts
    ]


def reference_crc32c(message):
    crc = 0xFFFFFFFF
    for byte in message:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ 0x82F63B78 * (crc & 1)
    return crc ^ 0xFFFFFFFF


def parse_tfrecords(content):
    def pack_masked_crc(message):
        checksum = reference_crc32c(message)
        return struct.pack(
            "<I", ((checksum >> 15 | checksum << 17) + 0xA282EAD8) % 2**32
        )

    while content:
        (size,) = struct.unpack_from("<Q", content)
        payload = content[12 : 12 + size]
        assert content[8:12] == pack_masked_crc(content[:8])
        assert content[12 + size : 16 + size] == pack_masked_crc(payload)
        yield np.frombuffer(payload, "<u2").tolist()
        content = content[16 + size :]


def test_crc32c_matches_reference_implementation():
    messages = [
        random.Random(size).randbytes(size) for size in (*range(140), 4_096, 20_001)
    ]
    assert crc32c([b"123456789"]).tolist() == [0xE3069283]
    assert crc32c(messages).tolist() == [
        reference_crc32c(message) for message in messages
    ]


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_cached_encoding_matches_tokenizer(name, monkeypatch):
    monkeypatch.setattr(encoding, "MAX_REMEMBERED_BYTES", 10_000)
    encoder = encoding.Encoder(Tokenizer.from_file(get_tokenizer_path(name)).to_str())
    rng = random.Random(0)
    assert encoder.by_words == (name == queries.TOKENIZER_FILE)
    for fragments in (
        TEXT_FRAGMENTS,
        [*TEXT_FRAGMENTS, "\x7f"],
        TEXT_FRAGMENTS,
        [""],
        [""],
    ):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(500)
        ]
        token_ids, offsets = encoder.encode(pa.array(texts))
        assert [
            [*ids, EOS_TOKEN_ID] for ids in np.split(token_ids, offsets[1:-1])
        ] == reference_token_ids(texts, name)


def test_writes_records_sorted_by_doc_id(spark, tmp_path):
    rows = [(doc_id, random_text(doc_id, doc_id % 7)) for doc_id in range(-20, 200)]
    docs_df = table(spark, random.Random(0).sample(rows, len(rows)))
    write_token_records(docs_df, str(tmp_path), get_tokenizer_path(), EOS_TOKEN_ID)
    expected = reference_token_ids([text for _, text in rows])
    content = b"".join(file.read_bytes() for file in sorted(tmp_path.glob("records/*")))
    assert list(parse_tfrecords(content)) == expected

    index_df = read_token_index(spark, str(tmp_path))
    start_offsets = [row.start for row in index_df.orderBy("doc_id").collect()]
    assert start_offsets == [0, *accumulate(map(len, expected))][:-1]
    first_read, same_seed_read, other_seed_read = (
        read_token_records(index_df, str(tmp_path), seed)
        .select("doc_id", "token_ids")
        .collect()
        for seed in (1, 1, 2)
    )
    assert first_read == same_seed_read != other_seed_read
    assert [row.token_ids for row in sorted(first_read)] == expected
    with pytest.raises(FileExistsError):
        write_token_records(docs_df, str(tmp_path), get_tokenizer_path(), EOS_TOKEN_ID)


def test_preserves_input_order_across_partitions_and_files(spark, tmp_path):
    docs_df = spark.range(45_000, numPartitions=3).selectExpr(
        "-id AS doc_id", "'a b' AS text"
    )
    large_eos_id = 1 << 20
    index_df = write_token_records(
        docs_df, str(tmp_path), get_tokenizer_path(), large_eos_id, True, file_bytes=1
    )
    rows = read_token_records(index_df, str(tmp_path)).collect()
    assert len({row.file for row in rows}) > 3 and len(rows) == 45_000
    assert all(
        (row.start, row.token_ids[2:]) == (-3 * row.doc_id, [large_eos_id])
        for row in rows
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    rows = [
        (None, "first"),
        (1, None),
        (2, ""),
        (3, "again"),
        (3, "again"),
        (4, random_text(0, 100_000)),
    ]
    docs_df = with_conflicting_columns(
        table(spark, rows), "id", "start", "file", "offset"
    )
    index_df = write_token_records(
        docs_df, f"{tmp_path}/odd", get_tokenizer_path(), EOS_TOKEN_ID
    )
    records = read_token_records(index_df, f"{tmp_path}/odd").orderBy("start").collect()
    assert [row.doc_id for row in records] == [doc_id for doc_id, _ in rows]
    assert [row.token_ids for row in records] == reference_token_ids(
        [text for _, text in rows]
    )

    index_df = write_token_records(
        docs_df.limit(0), f"{tmp_path}/empty", get_tokenizer_path(), EOS_TOKEN_ID
    )
    assert read_token_records(index_df, f"{tmp_path}/empty").isEmpty()


def test_bit_flip_fails_checksum_validation(spark, tmp_path):
    index_df = write_token_records(
        table(spark, [(1, random_text(1, 50))]),
        str(tmp_path),
        get_tokenizer_path(),
        EOS_TOKEN_ID,
    )
    (file,) = tmp_path.glob("records/*")
    content = bytearray(file.read_bytes())
    content[40] ^= 1
    file.write_bytes(content)
    with pytest.raises(Exception, match=f"checksum: {file.name}"):
        read_token_records(index_df, str(tmp_path)).collect()


def test_query_returns_offset_token_count_and_checksum_per_document(spark, data_dir):
    docs = query_corpus(data_dir, "FROM documents ORDER BY doc_id").to_pydict()
    encoded = reference_token_ids(docs["text"])
    expected = [
        (doc_id, start, len(ids), crc32(np.array(ids, "<u4").tobytes()))
        for doc_id, start, ids in zip(
            docs["doc_id"], [0, *accumulate(map(len, encoded))], encoded
        )
    ]
    assert sorted(queries.tokenized_documents(spark, data_dir).collect()) == expected
