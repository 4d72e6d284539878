"""TFRecord framing for byte strings: a length and a payload, each followed by a masked CRC-32C."""

import struct
from collections.abc import Sequence
from functools import cache

import numpy as np

# The reflected Castagnoli polynomial, and the constant that TFRecord adds to a rotated checksum.
_POLYNOMIAL = 0x82F63B78
_MASK_DELTA = 0xA282EAD8

_HEADER = struct.Struct("<QI")
_FOOTER = struct.Struct("<I")
_LANE_WORDS = 16

FRAME_OVERHEAD_BYTES = _HEADER.size + _FOOTER.size

Bytes = bytes | memoryview


def frame_records(payloads: Sequence[Bytes]) -> bytes:
    """Encode each payload as a TFRecord and return the concatenated records."""
    sizes = [len(payload) for payload in payloads]
    size_crcs = _masked_checksums([size.to_bytes(8, "little") for size in sizes])
    chunks = []
    for payload, size_crc, payload_crc in zip(
        payloads, size_crcs, _masked_checksums(payloads)
    ):
        chunks += [
            _HEADER.pack(len(payload), size_crc),
            payload,
            _FOOTER.pack(payload_crc),
        ]
    return b"".join(chunks)


def unframe_records(records: Sequence[Bytes]) -> list[Bytes]:
    """Extract each record's payload, raising ``ValueError`` on a length or checksum mismatch."""
    payloads = [record[_HEADER.size : -_FOOTER.size] for record in records]
    if frame_records(payloads) != b"".join(records):
        raise ValueError("A record does not match its length or checksum")
    return payloads


def crc32c(messages: Sequence[Bytes]) -> np.ndarray:
    """Compute the CRC-32C of each message. The standard library has no implementation.

    The CRC is linear and unaffected by leading zeros, so it can be vectorised by left-padding the
    messages and splitting them into 64-byte lanes. Each lane's remainder is shifted past the
    lanes that follow it, and the remainders of each message are combined with XOR.
    """
    lane_bytes = 4 * _LANE_WORDS
    sizes = np.fromiter(map(len, messages), np.int64, len(messages)) + 4
    lane_counts, chunks = -(-sizes // lane_bytes), []
    for message, padding in zip(messages, (lane_counts * lane_bytes - sizes).tolist()):
        chunks += [bytes(padding), _crc_init_prefix(), message]
    remainders = np.zeros(lane_counts.sum(), "<u4")
    for word in np.frombuffer(b"".join(chunks), "<u4").reshape(-1, _LANE_WORDS).T:
        remainders = _shift_crc(remainders ^ word, 0)

    ends = np.cumsum(lane_counts)
    trailing_words = _LANE_WORDS * (
        np.repeat(ends, lane_counts) - 1 - np.arange(len(remainders))
    )
    for power in range(int(trailing_words.max(initial=0)).bit_length()):
        lanes_to_shift = np.flatnonzero(trailing_words >> power & 1)
        remainders[lanes_to_shift] = _shift_crc(remainders[lanes_to_shift], power)
    return ~np.bitwise_xor.reduceat(remainders, ends - lane_counts)


def _masked_checksums(messages: Sequence[Bytes]) -> list[int]:
    checksums = crc32c(messages)
    return ((checksums >> 15 | checksums << 17) + np.uint32(_MASK_DELTA)).tolist()


def _shift_crc(remainders: np.ndarray, power: int) -> np.ndarray:
    """Advance the CRC remainders by ``2 ** power`` 32-bit words of zeros."""
    low_table, high_table = _build_shift_table(power)
    return low_table.take(remainders & 0xFFFF) ^ high_table.take(remainders >> 16)


@cache
def _build_shift_table(power: int) -> np.ndarray:
    if power:
        return _shift_crc(_build_shift_table(power - 1), power - 1)
    half_words = np.arange(1 << 16, dtype=np.uint32)
    table = np.stack([half_words, half_words << 16])
    for _ in range(32):
        table = table >> 1 ^ (table & 1) * np.uint32(_POLYNOMIAL)
    return table


@cache
def _crc_init_prefix() -> bytes:
    """Return the four bytes that turn a zero remainder into the CRC's initial value (all ones)."""
    remainder = 0xFFFFFFFF
    for _ in range(32):
        remainder = (
            (remainder ^ _POLYNOMIAL) << 1 | 1 if remainder >> 31 else remainder << 1
        )
    return remainder.to_bytes(4, "little")
