"""TIFF writer and reader for tests, independent of the library's implementation."""

import struct
import zlib

import numpy as np

GEOREFERENCING_TAGS = {
    33550: ("d", [10.0, 20.0, 0.0]),
    33922: ("d", [0.0, 0.0, 0.0, 500_000.0, 4_000_000.0, 0.0]),
    34735: ("H", [1, 1, 0, 2, 1024, 0, 1, 1, 3072, 0, 1, 32633]),
}
TYPES = {"s": 2, "H": 3, "I": 4, "d": 12}


def make_tiff(
    pixels,
    order="<",
    tile=None,
    strip_rows=3,
    separate=False,
    deflate=False,
    nodata=None,
    tags=GEOREFERENCING_TAGS,
):
    """Encode a (band, y, x) array as a TIFF, with the image file directory (IFD) first and the pixel data last."""
    bands, height, width = pixels.shape
    block_height, block_width = tile or (strip_rows, width)
    blocks = []
    for plane in pixels[:, None] if separate else [pixels]:
        for top in range(0, height, block_height):
            for left in range(0, width, block_width):
                block = plane[:, top : top + block_height, left : left + block_width]
                if tile:
                    block = np.pad(
                        block,
                        [
                            (0, 0),
                            (0, block_height - block.shape[1]),
                            (0, block_width - block.shape[2]),
                        ],
                    )
                raw = (
                    np.moveaxis(block, 0, 2)
                    .astype(pixels.dtype.newbyteorder(order))
                    .tobytes()
                )
                blocks.append(zlib.compress(raw) if deflate else raw)

    offsets_tag, byte_counts_tag = (324, 325) if tile else (273, 279)
    byte_counts = [len(block) for block in blocks]
    fields = {
        256: ("I", [width]),
        257: ("H", [height]),
        258: ("H", [8 * pixels.itemsize] * bands),
        259: ("H", [8 if deflate else 1]),
        277: ("H", [bands]),
        284: ("H", [2 if separate else 1]),
        339: ("H", ["?uif".index(pixels.dtype.kind)] * bands),
        byte_counts_tag: ("I", byte_counts),
        **(
            {322: ("H", [block_width]), 323: ("H", [block_height])}
            if tile
            else {278: ("I", [block_height])}
        ),
        **({} if nodata is None else {42113: ("s", nodata.encode() + b"\0")}),
    }

    def encode_metadata(data_offset: int) -> bytes:
        entries = (
            fields
            | {
                offsets_tag: (
                    "I",
                    [
                        data_offset + sum(byte_counts[:i])
                        for i in range(len(byte_counts))
                    ],
                )
            }
            | tags
        )
        ifd, overflow = b"", b""
        for tag, (fmt, values) in sorted(entries.items()):
            data = (
                values
                if fmt == "s"
                else struct.pack(f"{order}{len(values)}{fmt}", *values)
            )
            if len(data) > 4:
                data, overflow = (
                    struct.pack(f"{order}I", 14 + 12 * len(entries) + len(overflow)),
                    overflow + data,
                )
            ifd += struct.pack(f"{order}HHI4s", tag, TYPES[fmt], len(values), data)
        header = struct.pack(
            f"{order}2sHIH", b"II" if order == "<" else b"MM", 42, 8, len(entries)
        )
        return header + ifd + bytes(4) + overflow

    return encode_metadata(len(encode_metadata(0))) + b"".join(blocks)


def read_byte_map(content: bytes) -> tuple[np.ndarray, dict]:
    """Return the pixels and tags of a little-endian, Deflate-compressed, single-band uint8 TIFF stored in strips."""
    assert content[:4] == b"II*\0"
    ifd_offset = int.from_bytes(content[4:8], "little")
    formats = {type_id: fmt for fmt, type_id in TYPES.items()}
    tags = {}
    for index in range(int.from_bytes(content[ifd_offset : ifd_offset + 2], "little")):
        tag, field_type, count, data = struct.unpack_from(
            "<HHI4s", content, ifd_offset + 2 + 12 * index
        )
        layout = struct.Struct(f"<{count}{formats[field_type]}")
        tags[tag] = list(
            layout.unpack_from(
                content[int.from_bytes(data, "little") :] if layout.size > 4 else data
            )
        )
    assert (
        ifd_offset % 2 == 0
        and list(tags) == sorted(tags)
        and (tags[258], tags[277], tags[259]) == ([8], [1], [8])
    )
    raw = b"".join(
        zlib.decompress(content[offset : offset + size])
        for offset, size in zip(tags[273], tags[279])
    )
    return np.frombuffer(raw, np.uint8).reshape(tags[257][0], tags[256][0]), tags
