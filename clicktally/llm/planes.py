"""Encode blocks of token ids as separately compressed bit or byte planes.

The high bits of ids vary far less than the low bits, so compressing them separately gives a better
compression ratio. The block layout is as follows, with all integers little-endian:

    u32 id count | u32 CRC-32 of ids | u8 bits per plane | u8 plane count | u32 plane sizes | planes

Planes are stored least significant first, one zstandard frame each. Planes above the highest set
bit are omitted.
"""

import struct
import zlib
from io import BytesIO
from typing import BinaryIO

import numpy as np
import zstandard

BIT_PLANES, BYTE_PLANES = 1, 8
HEADER_FORMAT = "<IIBB"
ID_DTYPE = "<u4"


def pack_block(ids: np.ndarray, plane_bits: int = BYTE_PLANES, level: int = 3) -> bytes:
    """Transpose unsigned 32-bit ids into planes and compress each plane."""
    if plane_bits not in (BIT_PLANES, BYTE_PLANES):
        raise ValueError("a plane has 1 bit or 8 bits")
    ids = np.ascontiguousarray(ids, ID_DTYPE)
    bit_width = int(ids.max(initial=0)).bit_length()
    planes = np.ascontiguousarray(
        ids.view(np.uint8).reshape(-1, 4).T[: -(-bit_width // 8)]
    )
    if plane_bits == BIT_PLANES:
        planes = [
            np.packbits(planes[bit // 8] & (1 << bit % 8)) for bit in range(bit_width)
        ]
    frames = [zstandard.compress(plane, level) for plane in planes]
    header = struct.pack(
        HEADER_FORMAT, len(ids), zlib.crc32(ids), plane_bits, len(frames)
    )
    return b"".join(
        [
            header,
            np.array([len(frame) for frame in frames], ID_DTYPE).tobytes(),
            *frames,
        ]
    )


def read_block(stream: BinaryIO) -> np.ndarray:
    """Decode the block of ids at the stream's current position. Raise ``ValueError`` if corrupt."""
    try:
        header = stream.read(struct.calcsize(HEADER_FORMAT))
        num_ids, checksum, plane_bits, num_planes = struct.unpack(HEADER_FORMAT, header)
        ids = np.zeros(num_ids, ID_DTYPE)
        id_bytes = ids.view(np.uint8).reshape(-1, 4)
        for plane_index, size in enumerate(
            np.frombuffer(stream.read(4 * num_planes), ID_DTYPE).tolist()
        ):
            plane = np.frombuffer(zstandard.decompress(stream.read(size)), np.uint8)
            if plane_bits == BIT_PLANES:
                id_bytes[:, plane_index // 8] |= (
                    np.unpackbits(plane, count=num_ids) << plane_index % 8
                )
            else:
                id_bytes[:, plane_index] = plane
    except (struct.error, zstandard.ZstdError) as error:
        raise ValueError("a block of ids cannot be read") from error
    if zlib.crc32(ids) != checksum:
        raise ValueError("a block of ids does not match its checksum")
    return ids


def unpack_block(block: bytes) -> np.ndarray:
    """Decode the ids from a block produced by ``pack_block``."""
    return read_block(BytesIO(block))
