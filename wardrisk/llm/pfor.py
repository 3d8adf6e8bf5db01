"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

All numbers are little-endian. The segment layout is

    "PFR1" | value count: u32 | block offsets, relative to the first block: u32 each | blocks

Each block holds 128 values, and the last block is padded with its final value. The block layout is

    minimum: u32 | width: u8 | exceptions: u8 | bytes per exception: u8 | bit planes | exception positions | high bits

Values are stored as offsets from the block minimum. Each of the ``width`` bit planes takes 16 bytes and holds one bit
of every offset, least significant bit first. An offset that needs more bits is an exception: its position in the block
is stored in one byte, and its remaining bits go in the high bits section.
"""

import math
import struct

import numpy as np

from wardrisk.llm import ragged

MAGIC = b"PFR1"
BLOCK_SIZE = 128
PLANE_BYTES = BLOCK_SIZE // 8
SEGMENT_HEADER = struct.Struct("<4sI")
BLOCK_HEADER = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)


def encode(values: np.ndarray, percentile: float = 90) -> bytes:
    """Encode a segment, giving each block the smallest bit width that fits ``percentile`` percent of its values."""
    if not 0 < percentile <= 100:
        raise ValueError("the percentile must lie above 0 and be at most 100")
    padding = np.repeat(values[-1:], -len(values) % BLOCK_SIZE)
    blocks = (
        np.concatenate([values, padding])
        .astype(np.uint32, copy=False)
        .reshape(-1, BLOCK_SIZE)
    )
    sorted_blocks = np.sort(blocks, axis=1)
    offsets = blocks - sorted_blocks[:, :1]

    headers = np.zeros(len(blocks), BLOCK_HEADER)
    headers["minimum"] = sorted_blocks[:, 0]
    headers["width"] = _bit_length(
        sorted_blocks[:, math.ceil(BLOCK_SIZE * percentile / 100) - 1]
        - sorted_blocks[:, 0]
    )
    headers["high_bytes"] = (
        _bit_length(sorted_blocks[:, -1] - sorted_blocks[:, 0]) - headers["width"] + 7
    ) // 8
    high_bits = (offsets >> headers["width"][:, None]).ravel()
    exception_idx = np.flatnonzero(high_bits != 0)
    headers["exceptions"] = np.bincount(
        exception_idx // BLOCK_SIZE, minlength=len(blocks)
    )

    planes = np.empty(
        (len(blocks), headers["width"].max(initial=0), PLANE_BYTES), np.uint8
    )
    for bit in range(planes.shape[1]):
        if bit % 8 == 0:
            byte = (offsets >> bit).astype(np.uint8).ravel()
        planes[:, bit] = np.packbits(byte & 1 << bit % 8, bitorder="little").reshape(
            -1, PLANE_BYTES
        )

    sections = (
        headers.view(np.uint8),
        planes[_prefix_mask(headers["width"], planes.shape[1])].ravel(),
        exception_idx % BLOCK_SIZE,
        high_bits[exception_idx, None]
        .astype("<u4")
        .view(np.uint8)[
            _prefix_mask(headers["high_bytes"][exception_idx // BLOCK_SIZE], 4)
        ],
    )
    sizes = _section_sizes(headers)
    section_ids = _byte_section_ids(sizes)
    body = np.empty(len(section_ids), np.uint8)
    for section_id, content in enumerate(sections):
        body[section_ids == section_id] = content
    index = ragged.lengths_to_bounds(sizes.sum(axis=1))[:-1].astype("<u4")
    return SEGMENT_HEADER.pack(MAGIC, len(values)) + index.tobytes() + body.tobytes()


def decode(segment: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode the values in ``[start, stop)``, using the block index to read only the blocks that contain them."""
    magic, count = SEGMENT_HEADER.unpack_from(segment)
    if magic != MAGIC:
        raise ValueError("this is not a segment of packed integers")
    start, stop, _ = slice(start, stop).indices(count)
    index = np.frombuffer(
        segment, "<u4", math.ceil(count / BLOCK_SIZE), SEGMENT_HEADER.size
    )
    body = np.frombuffer(segment, np.uint8)[SEGMENT_HEADER.size + index.nbytes :]
    block_bounds = np.append(index, len(body))[
        start // BLOCK_SIZE : math.ceil(max(start, stop) / BLOCK_SIZE) + 1
    ]
    headers = (
        body[block_bounds[:-1, None] + np.arange(BLOCK_HEADER.itemsize)]
        .ravel()
        .view(BLOCK_HEADER)
    )
    section_ids = _byte_section_ids(_section_sizes(headers))
    packed, positions, patches = (
        body[block_bounds[0] : block_bounds[-1]][section_ids == i] for i in (1, 2, 3)
    )

    planes = np.zeros(
        (len(headers), headers["width"].max(initial=0), PLANE_BYTES), np.uint8
    )
    planes[_prefix_mask(headers["width"], planes.shape[1])] = packed.reshape(
        -1, PLANE_BYTES
    )
    byte_planes = np.zeros((4, len(headers) * BLOCK_SIZE), np.uint8)
    for bit in range(planes.shape[1]):
        byte_planes[bit // 8] |= (
            np.unpackbits(planes[:, bit].ravel(), bitorder="little") << bit % 8
        )
    offsets = np.stack(byte_planes, axis=1).view("<u4").reshape(-1, BLOCK_SIZE)

    block_ids = np.repeat(np.arange(len(headers)), headers["exceptions"])
    high_bits = np.zeros((len(block_ids), 4), np.uint8)
    high_bits[_prefix_mask(headers["high_bytes"][block_ids], 4)] = patches
    offsets[block_ids, positions] |= (
        high_bits.ravel().view("<u4") << headers["width"][block_ids]
    )
    return (offsets + headers["minimum"][:, None]).ravel()[start % BLOCK_SIZE :][
        : max(stop - start, 0)
    ]


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _prefix_mask(counts: np.ndarray, columns: int) -> np.ndarray:
    return np.arange(columns) < counts[:, None]


def _section_sizes(headers: np.ndarray) -> np.ndarray:
    """Return the size in bytes of each block's header, bit planes, exception positions and high bits."""
    width = headers["width"].astype(int)
    exceptions = headers["exceptions"].astype(int)
    header_sizes = np.full(len(headers), BLOCK_HEADER.itemsize)
    return np.column_stack(
        [
            header_sizes,
            width * PLANE_BYTES,
            exceptions,
            exceptions * headers["high_bytes"],
        ]
    )


def _byte_section_ids(sizes: np.ndarray) -> np.ndarray:
    return np.repeat(np.tile(np.arange(4, dtype=np.uint8), len(sizes)), sizes.ravel())
