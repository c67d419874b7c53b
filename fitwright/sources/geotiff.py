"""A minimal TIFF 6.0 and GeoTIFF reader and writer for the raster jobs.

Reads classic TIFF in either byte order, in strips or tiles, with interleaved or separate bands, uncompressed or
Deflate, without a predictor. The image file directory (IFD) and each *block* (strip or tile) are read independently,
so the whole file never has to be loaded into memory. Writes interleaved bands with Deflate compression.
"""

import io
import struct
import zlib
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from operator import index
from typing import BinaryIO, NamedTuple

import numpy as np

# Tag numbers from the TIFF 6.0 and GeoTIFF 1.1 specifications, and GDAL's nodata tag.
WIDTH = 256
HEIGHT = 257
BITS = 258
COMPRESSION = 259
PHOTOMETRIC = 262
STRIP_OFFSETS = 273
BANDS = 277
STRIP_ROWS = 278
STRIP_BYTES = 279
PLANAR = 284
PREDICTOR = 317
TILE_WIDTH = 322
TILE_HEIGHT = 323
TILE_OFFSETS = 324
TILE_BYTES = 325
EXTRA_BANDS = 338
SAMPLE_FORMAT = 339
PIXEL_SCALE = 33550
TIE_POINT = 33922
TRANSFORM = 34264
GEO_KEYS = 34735
GEO_DOUBLES = 34736
GEO_TEXT = 34737
NO_DATA = 42113
PROJECTED_SYSTEM_KEY = 3072

# TIFF field types and their struct formats.
_TEXT, _SHORT, _LONG, _DOUBLE = 2, 3, 4, 12
_FIELD_FORMATS = {
    1: "B",
    _TEXT: "s",
    _SHORT: "H",
    _LONG: "I",
    6: "b",
    8: "h",
    9: "i",
    11: "f",
    _DOUBLE: "d",
}
_SAMPLE_KINDS = {1: "u", 2: "i", 3: "f"}
_UNCOMPRESSED = 1
_DEFLATE = 8
_OLD_DEFLATE = 32946
_GEOREFERENCING_TAGS = (
    PIXEL_SCALE,
    TIE_POINT,
    TRANSFORM,
    GEO_KEYS,
    GEO_DOUBLES,
    GEO_TEXT,
)
# Number of rows per strip in output files.
ROWS_PER_STRIP = 16
# Classic TIFF offsets are 32-bit. This limit leaves room for the IFD.
MAX_PIXEL_BYTES = 2**32 - 2**26
# A block's extent in the image (with a 0-based band index) and its byte range in the file.
BLOCK_COLUMNS = ("band", "top", "left", "rows", "columns", "offset", "size")
_MAX_DEFLATE_RATIO = 1032
_CHUNK_BYTES = 2**17


class UnreadableTiffError(ValueError):
    """Raised when the content is not a supported TIFF, or its pixel data is missing or corrupt."""


class BlockEncoding(NamedTuple):
    """Parameters for decoding a block. ``depth`` is the number of interleaved bands per block."""

    sample: str
    deflated: bool
    block_width: int
    depth: int

    @property
    def line_bytes(self) -> int:
        """The uncompressed size of one row of a block, in bytes."""
        return self.block_width * self.depth * np.dtype(self.sample).itemsize


class Directory(NamedTuple):
    """A parsed image file directory (IFD).

    ``fields`` maps each tag to ``(type, values)``, ``shape`` is (bands, height, width), and ``blocks`` has one row of
    ``BLOCK_COLUMNS`` per block.
    """

    fields: dict[int, tuple]
    shape: tuple[int, int, int]
    coding: BlockEncoding
    blocks: np.ndarray


class Window(NamedTuple):
    """A pixel array of shape (band, y, x) and its offset within the image."""

    band: int
    top: int
    left: int
    pixels: np.ndarray


class Image(NamedTuple):
    """A fully decoded image: a pixel array of shape (band, y, x) and its TIFF fields."""

    pixels: np.ndarray
    fields: dict[int, tuple]

    @property
    def nodata(self) -> str | None:
        """See ``get_nodata``."""
        return get_nodata(self.fields)

    @property
    def georeferencing(self) -> dict[int, tuple]:
        """See ``get_georeferencing``."""
        return get_georeferencing(self.fields)

    def placement(self) -> dict[str, float | int]:
        """See ``parse_georeferencing``."""
        return parse_georeferencing(self.fields)

    def values(self, band: int, rows: slice) -> np.ndarray:
        """Return the given rows of a band (1-based), flattened and masked with ``mask_nodata``."""
        return mask_nodata(self.pixels[band - 1, rows].ravel(), self.nodata)


def get_nodata(fields: dict[int, tuple]) -> str | None:
    """Return the raw nodata string, or None if the file does not declare one."""
    field_type, text = fields.get(NO_DATA, (None, None))
    return text.partition("\0")[0] if field_type == _TEXT else None


def get_georeferencing(fields: dict[int, tuple]) -> dict[int, tuple]:
    """Return only the georeferencing fields."""
    return {tag: fields[tag] for tag in _GEOREFERENCING_TAGS if tag in fields}


def _get_numeric_fields(fields: dict[int, tuple], *tags: int) -> Iterator[Sequence]:
    return (
        fields[tag][1] if tag in fields and fields[tag][0] != _TEXT else ()
        for tag in tags
    )


def parse_georeferencing(fields: dict[int, tuple]) -> dict[str, float | int]:
    """Extract ``epsg``, ``origin_x``, ``origin_y``, ``pixel_width`` and ``pixel_height``, where declared."""
    scale, tie_point, geo_keys = _get_numeric_fields(
        fields, PIXEL_SCALE, TIE_POINT, GEO_KEYS
    )
    metadata = dict(zip(("pixel_width", "pixel_height"), map(abs, scale)))
    if len(tie_point) >= 6:
        scale_x, scale_y = scale[:2] if len(scale) >= 2 else (0, 0)
        metadata.update(
            origin_x=tie_point[3] - tie_point[0] * scale_x,
            origin_y=tie_point[4] + tie_point[1] * scale_y,
        )
    for key, location, code in zip(geo_keys[4::4], geo_keys[5::4], geo_keys[7::4]):
        if key == PROJECTED_SYSTEM_KEY and location == 0 and code in range(2**16):
            metadata["epsg"] = int(code)
    return metadata


def crop_georeferencing(
    georeferencing: dict[int, tuple], top: int, left: int
) -> dict[int, tuple]:
    """Return the georeferencing fields for a crop that starts at pixel (``top``, ``left``)."""
    shifted_fields = dict(georeferencing)
    if not top and not left:
        return shifted_fields
    scale, tie_points, transform = _get_numeric_fields(
        georeferencing, PIXEL_SCALE, TIE_POINT, TRANSFORM
    )
    if len(tie_points) >= 6 and len(scale) >= 2:
        origin = (
            tie_points[3] + (left - tie_points[0]) * scale[0],
            tie_points[4] - (top - tie_points[1]) * scale[1],
        )
        shifted_fields[TIE_POINT] = _DOUBLE, (
            0,
            0,
            tie_points[2],
            *origin,
            tie_points[5],
        )
    elif tie_points:
        shifted_fields[TIE_POINT] = _DOUBLE, tie_points - np.resize(
            [left, top, 0, 0, 0, 0], len(tie_points)
        )
    if len(transform) == 16:
        affine = np.array(transform, float).reshape(4, 4)
        affine[:, 3] = affine @ [left, top, 0, 1]
        shifted_fields[TRANSFORM] = _DOUBLE, affine.ravel()
    return shifted_fields


def mask_nodata(samples: np.ndarray, nodata: str | None) -> np.ndarray:
    """Cast samples to float64, replacing nodata and non-finite values with NaN."""
    try:
        nodata_value = float(nodata)
    except (TypeError, ValueError):
        nodata_value = np.nan
    with np.errstate(over="ignore", invalid="ignore"):
        return np.where(
            np.isfinite(samples) & (samples != nodata_value),
            samples.astype(np.float64),
            np.nan,
        )


@contextmanager
def _wrap_decode_errors() -> Iterator[None]:
    try:
        yield
    except UnreadableTiffError:
        raise
    except (
        struct.error,
        zlib.error,
        ArithmeticError,
        LookupError,
        TypeError,
        ValueError,
    ) as error:
        raise UnreadableTiffError(f"cut off or damaged: {error}") from error


def read_directory(file: BinaryIO) -> Directory:
    """Parse the first IFD without reading pixel data, or raise ``UnreadableTiffError``."""
    file_size = file.seek(0, io.SEEK_END)
    file.seek(0)
    if not (magic := file.read(4)):
        raise UnreadableTiffError("no content")
    if magic not in (b"II*\0", b"MM\0*"):
        raise UnreadableTiffError("not a classic TIFF")
    byte_order = "<" if magic.startswith(b"I") else ">"
    with _wrap_decode_errors():
        return _locate_blocks(
            _read_fields(file, file_size, byte_order), file_size, byte_order
        )


def _read_fields(file: BinaryIO, file_size: int, byte_order: str) -> dict[int, tuple]:
    def unpack(fmt: str, offset: int) -> tuple:
        size = struct.calcsize(byte_order + fmt)
        if offset + size > file_size:
            raise UnreadableTiffError("the directory is cut off")
        file.seek(offset)
        return struct.unpack(byte_order + fmt, file.read(size))

    (ifd_offset,) = unpack("I", 4)
    (num_entries,) = unpack("H", ifd_offset)
    fields = {}
    for entry_offset in range(ifd_offset + 2, ifd_offset + 2 + 12 * num_entries, 12):
        tag, field_type, count, value_offset = unpack("HHII", entry_offset)
        if field_type in _FIELD_FORMATS:
            fmt = f"{count}{_FIELD_FORMATS[field_type]}"
            values = unpack(
                fmt,
                (
                    value_offset
                    if struct.calcsize(byte_order + fmt) > 4
                    else entry_offset + 8
                ),
            )
            fields[tag] = field_type, (
                values[0].decode("latin-1") if field_type == _TEXT else values
            )
    return fields


def _locate_blocks(
    fields: dict[int, tuple], file_size: int, byte_order: str
) -> Directory:
    tags = {tag: values for tag, (_, values) in fields.items()}

    def get_scalar(tag: int, default: int | None = None) -> int:
        (value,) = set(tags[tag] if default is None else tags.get(tag, [default]))
        return index(value)

    bands, height, width = shape = (
        get_scalar(BANDS, 1),
        get_scalar(HEIGHT),
        get_scalar(WIDTH),
    )
    compression = get_scalar(COMPRESSION, _UNCOMPRESSED)
    if (
        compression not in (_UNCOMPRESSED, _DEFLATE, _OLD_DEFLATE)
        or get_scalar(PREDICTOR, 1) != 1
        or get_scalar(BITS, 1) % 8
    ):
        raise UnreadableTiffError("unsupported compression, predictor or sample size")
    if TILE_OFFSETS in tags:
        block_height, block_width, range_tags = (
            get_scalar(TILE_HEIGHT),
            get_scalar(TILE_WIDTH),
            (TILE_OFFSETS, TILE_BYTES),
        )
    else:
        block_height, block_width, range_tags = (
            get_scalar(STRIP_ROWS, height),
            width,
            (STRIP_OFFSETS, STRIP_BYTES),
        )
    if min(*shape, block_height, block_width) < 1 or max(shape) >= 2**31:
        raise UnreadableTiffError("impossible size")
    dtype = np.dtype(
        f"{byte_order}{_SAMPLE_KINDS[get_scalar(SAMPLE_FORMAT, 1)]}{get_scalar(BITS) // 8}"
    )
    encoding = BlockEncoding(
        dtype.str,
        compression != _UNCOMPRESSED,
        block_width,
        1 if get_scalar(PLANAR, 1) == 2 else bands,
    )

    grid_shape = (
        bands // encoding.depth,
        -(-height // block_height),
        -(-width // block_width),
    )
    num_blocks = grid_shape[0] * grid_shape[1] * grid_shape[2]
    if min(len(tags[tag]) for tag in range_tags) < num_blocks:
        raise UnreadableTiffError("strips or tiles are missing")
    offsets, sizes = (
        np.array(tags[tag][:num_blocks]).astype(np.int64, casting="safe")
        for tag in range_tags
    )
    band, top, left = np.indices(grid_shape).reshape(3, -1) * [
        [encoding.depth],
        [block_height],
        [block_width],
    ]
    rows = np.minimum(block_height, height - top)
    columns = np.minimum(block_width, width - left)
    # This also rejects a corrupt IFD that declares more pixels than the file could hold.
    is_truncated = rows * float(encoding.line_bytes) > sizes * (
        _MAX_DEFLATE_RATIO if encoding.deflated else 1
    )
    if (is_truncated | (offsets < 0) | (offsets + sizes > file_size)).any():
        raise UnreadableTiffError("pixel data are cut off")
    return Directory(
        fields,
        shape,
        encoding,
        np.column_stack([band, top, left, rows, columns, offsets, sizes]),
    )


def read_windows(
    file: BinaryIO, encoding: BlockEncoding, blocks: Iterable[Sequence[int]]
) -> Iterator[Window]:
    """Decode blocks into windows, splitting large blocks by row. May raise ``UnreadableTiffError`` during iteration."""
    line_bytes = encoding.line_bytes
    with _wrap_decode_errors():
        for band, top, left, remaining_rows, columns, offset, size in blocks:
            file.seek(offset)
            chunks = (
                file.read(min(_CHUNK_BYTES, size - start))
                for start in range(0, size, _CHUNK_BYTES)
            )
            buffer = b""
            for chunk in _decompress_chunks(chunks) if encoding.deflated else chunks:
                buffer = buffer + chunk if remaining_rows else b""
                if num_rows := min(len(buffer) // line_bytes, remaining_rows):
                    scanlines = np.ndarray(
                        (num_rows, encoding.block_width, encoding.depth),
                        encoding.sample,
                        buffer,
                    )
                    yield Window(
                        band, top, left, scanlines[:, :columns].transpose(2, 0, 1)
                    )
                    buffer, top, remaining_rows = (
                        buffer[num_rows * line_bytes :],
                        top + num_rows,
                        remaining_rows - num_rows,
                    )
            if remaining_rows:
                raise UnreadableTiffError("pixel data are cut off")


def _decompress_chunks(chunks: Iterable[bytes]) -> Iterator[bytes]:
    decompressor = zlib.decompressobj()
    for chunk in chunks:
        while chunk and not decompressor.eof:
            yield decompressor.decompress(chunk, _CHUNK_BYTES)
            chunk = decompressor.unconsumed_tail
    yield decompressor.flush()
    if not decompressor.eof:
        raise UnreadableTiffError("pixel data are cut off")


def decode(content: bytes | None) -> Image:
    """Decode a small file's first image entirely in memory, or raise ``UnreadableTiffError``."""
    file = io.BytesIO(content or b"")
    fields, shape, encoding, blocks = read_directory(file)
    windows = list(read_windows(file, encoding, blocks.tolist()))
    pixels = np.empty(shape, np.dtype(encoding.sample).newbyteorder("="))
    for *origin, window_pixels in windows:
        pixels[
            tuple(
                slice(start, start + size)
                for start, size in zip(origin, window_pixels.shape)
            )
        ] = window_pixels
    return Image(pixels, fields)


def encode_strip(pixels: np.ndarray) -> bytes:
    """Compress a uint8 strip of ``ROWS_PER_STRIP`` rows. The last strip of an image may be shorter."""
    return encode_block(pixels, "uint8")


def encode_block(pixels: np.ndarray, dtype: str) -> bytes:
    """Compress a strip or a full tile of shape (y, x) or (y, x, band)."""
    return zlib.compress(pixels.astype(np.dtype(dtype).newbyteorder("<")).tobytes())


def encode(
    blocks: Iterable[bytes],
    total_bytes: int,
    shape: tuple[int, int],
    georeferencing: dict[int, tuple],
    nodata: float,
    dtype: str = "uint8",
    bands: int = 1,
    tile_side: int | None = None,
) -> Iterator[bytes]:
    """Stream a GeoTIFF as byte chunks from encoded strips or square tiles whose combined size is ``total_bytes``."""
    if total_bytes > MAX_PIXEL_BYTES:
        raise ValueError(
            f"{total_bytes} bytes of pixels are too many for one TIFF file. Write the scene in sheets."
        )
    sizes, ifd_offset = (
        [],
        8 + total_bytes + total_bytes % 2,
    )  # The IFD must start on a word boundary.
    yield struct.pack("<4sI", b"II*\0", ifd_offset)
    for block in blocks:
        sizes.append(len(block))
        yield block

    sample_dtype = np.dtype(dtype)
    offsets = np.cumsum([8, *sizes[:-1]])
    sample_format = next(
        code for code, kind in _SAMPLE_KINDS.items() if kind == sample_dtype.kind
    )
    short_fields = {
        COMPRESSION: [_DEFLATE],
        PHOTOMETRIC: [1],
        BANDS: [bands],
        PLANAR: [1],
        EXTRA_BANDS: [0] * (bands - 1),
    }
    short_fields |= {
        BITS: [8 * sample_dtype.itemsize] * bands,
        SAMPLE_FORMAT: [sample_format] * bands,
    }
    long_fields = {HEIGHT: shape[:1], WIDTH: shape[1:]}
    if tile_side:
        long_fields |= {
            TILE_HEIGHT: [tile_side],
            TILE_WIDTH: [tile_side],
            TILE_OFFSETS: offsets,
            TILE_BYTES: sizes,
        }
    else:
        long_fields |= {
            STRIP_ROWS: [ROWS_PER_STRIP],
            STRIP_OFFSETS: offsets,
            STRIP_BYTES: sizes,
        }
    fields = {tag: (_SHORT, values) for tag, values in short_fields.items() if values}
    fields |= {tag: (_LONG, values) for tag, values in long_fields.items()}
    fields |= {**georeferencing, NO_DATA: (_TEXT, f"{nodata}\0")}

    entries = struct.pack("<H", len(fields))
    overflow_data = b""
    for tag, (field_type, values) in sorted(fields.items()):
        data = (
            values.encode("latin-1")
            if field_type == _TEXT
            else struct.pack(f"<{len(values)}{_FIELD_FORMATS[field_type]}", *values)
        )
        if len(data) > 4:
            value_offset = struct.pack(
                "<I", ifd_offset + 6 + 12 * len(fields) + len(overflow_data)
            )
            data, overflow_data = value_offset, overflow_data + data + bytes(
                len(data) % 2
            )
        entries += struct.pack("<HHI4s", tag, field_type, len(values), data)
    yield bytes(total_bytes % 2) + entries + bytes(4) + overflow_data
