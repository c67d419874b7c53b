"""Read GeoTIFF files by byte range so that large files can be decoded in parallel.

Tasks first read only the TIFF directories to build a table of strip and tile offsets. These blocks are grouped into
*pieces* (input splits) of about half a million cells and distributed across tasks. Only offsets are shuffled, never
pixel data. Work is balanced by cell count, because compressed size is a poor estimate of decoding cost.
"""

import io
import json
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitwright.parallelism import shuffle_partition_count, task_count
from fitwright.sources.filesystem import (
    prepare_task_folder,
    task_opener,
    tasks_can_open,
)
from fitwright.sources.folders import read_listed_files
from fitwright.sources.geotiff import (
    BLOCK_COLUMNS,
    BlockEncoding,
    Directory,
    UnreadableTiffError,
    Window,
    get_georeferencing,
    get_nodata,
    parse_georeferencing,
    read_directory,
    read_windows,
)
from fitwright.sources.raster_selection import SELECT_ALL, RasterSelection
from fitwright.workspace import checkpoint_and_measure

# Target number of cells per piece. Does not affect results.
PIECE_CELLS = 2**19

HEADER_SCHEMA = (
    "readable boolean, height int, width int, bands int, dtype string, nodata string, epsg int, origin_x double,"
    " origin_y double, pixel_width double, pixel_height double, georeferencing string, error string"
)
PIECE_SCHEMA = (
    f"folder string, file_name string, number int, cells bigint, header struct<{HEADER_SCHEMA}>,"
    " coding struct<sample string, deflated boolean, block_width bigint, depth int>,"
    f" blocks array<struct<{', '.join(f'`{name}` bigint' for name in BLOCK_COLUMNS)}>>"
)
# Opening a file takes about as long as decoding this many cells.
_FILE_OPEN_COST_CELLS = 2**13
_MAX_PIECES_PER_TASK = 32
_READ_AHEAD_BYTES = {"directory": 2**16, "blocks": 2**20}
_BLOCKS_PER_BATCH = 2**14


def read_rasters(
    manifest: DataFrame, folder: str, selection: RasterSelection = SELECT_ALL
) -> DataFrame:
    """Expand each manifest row into one row per ``piece`` of the file named by its ``file_name``.

    A missing file or a corrupt TIFF directory produces a single piece with the error. If only Spark's own readers can
    open the folder, each row gets the file's full ``content`` instead; downstream readers accept either form.
    Pieces contain only the blocks that intersect ``selection``, so decode them with the same selection.
    """
    spark = manifest.sparkSession
    if not tasks_can_open(spark, folder):
        return read_listed_files(manifest, folder)
    pieces, metrics = checkpoint_and_measure(
        locate_pieces(manifest, folder, selection), cells=F.sum("piece.cells")
    )
    total_cost = (metrics["cells"] or 0) + metrics["rows"] * _FILE_OPEN_COST_CELLS
    return pieces.repartition(
        task_count(spark, total_cost, PIECE_CELLS, _MAX_PIECES_PER_TASK * PIECE_CELLS)
    )


def locate_pieces(
    manifest: DataFrame, folder: str, selection: RasterSelection = SELECT_ALL
) -> DataFrame:
    """Return one manifest row per piece, with its block offsets (``PIECE_SCHEMA``). Reads no pixel data."""
    spark = manifest.sparkSession
    task_folder = prepare_task_folder(spark, folder)
    spark_schema = StructType.fromDDL(
        f"{manifest.schema.toDDL()}, piece struct<{PIECE_SCHEMA}>"
    )
    arrow_schema = to_arrow_schema(spark_schema)

    def split_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_file = task_opener(task_folder)
        rows = []
        batch_size = 0
        for file in (file for batch in batches for file in batch.to_pylist()):
            for number, piece in enumerate(
                _split_into_pieces(open_file, name := file["file_name"], selection)
            ):
                rows.append(
                    file
                    | {
                        "piece": {
                            "folder": task_folder,
                            "file_name": name,
                            "number": number,
                            **piece,
                        }
                    }
                )
                if (
                    batch_size := batch_size + 1 + len(piece["blocks"])
                ) >= _BLOCKS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, batch_size = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return manifest.repartition(shuffle_partition_count(spark), "file_name").mapInArrow(
        split_files, spark_schema
    )


def _split_into_pieces(
    open_file: Callable, name: str, selection: RasterSelection
) -> Iterator[dict]:
    try:
        with io.BufferedReader(open_file(name), _READ_AHEAD_BYTES["directory"]) as file:
            directory = read_directory(file)
    except (UnreadableTiffError, FileNotFoundError) as error:
        reason = error if isinstance(error, UnreadableTiffError) else "no content"
        yield {"cells": 0, "header": _build_error_header(reason), "blocks": []}
        return
    metadata = {
        "header": _build_header(directory),
        "coding": directory.coding._asdict(),
    }
    blocks = _select_blocks(directory, metadata["header"], selection)
    cell_counts = (
        blocks[:, BLOCK_COLUMNS.index("rows")]
        * blocks[:, BLOCK_COLUMNS.index("columns")]
        * directory.coding.depth
    )
    split_indices = (
        np.flatnonzero(np.diff((cell_counts.cumsum() - cell_counts) // PIECE_CELLS)) + 1
    )
    for piece_blocks, piece_cell_counts in zip(
        np.split(blocks, split_indices), np.split(cell_counts, split_indices)
    ):
        yield metadata | {
            "cells": piece_cell_counts.sum(),
            "blocks": list(map(tuple, piece_blocks.tolist())),
        }


def _select_blocks(
    directory: Directory, header: dict, selection: RasterSelection
) -> np.ndarray:
    blocks = (
        directory.blocks
        if directory.coding.deflated
        else _split_blocks_by_rows(directory.blocks, directory.coding)
    )
    return selection.among(blocks, header, directory.coding.depth)


def _split_blocks_by_rows(blocks: np.ndarray, coding: BlockEncoding) -> np.ndarray:
    """Split uncompressed blocks into row ranges. Row offsets are known, so even a single-strip image is splittable."""
    max_rows = max(PIECE_CELLS // (coding.block_width * coding.depth), 1)
    split_counts = -(-blocks[:, BLOCK_COLUMNS.index("rows")] // max_rows)
    row_offset = max_rows * (
        np.arange(split_counts.sum())
        - np.repeat(split_counts.cumsum() - split_counts, split_counts)
    )
    band, top, left, rows, columns, offset, _ = np.repeat(
        blocks, split_counts, axis=0
    ).T
    rows = np.minimum(rows - row_offset, max_rows)
    row_bytes = coding.line_bytes
    return np.column_stack(
        [
            band,
            top + row_offset,
            left,
            rows,
            columns,
            offset + row_offset * row_bytes,
            rows * row_bytes,
        ]
    )


def _build_header(directory: Directory) -> dict:
    return {
        "readable": True,
        **dict(zip(("bands", "height", "width"), directory.shape)),
        "dtype": np.dtype(directory.coding.sample).name,
        "nodata": get_nodata(directory.fields),
        "georeferencing": json.dumps(get_georeferencing(directory.fields)),
        **parse_georeferencing(directory.fields),
    }


def _build_error_header(reason: object) -> dict:
    return {"readable": False, "error": str(reason)}


def declared_header(content: bytes | None) -> dict:
    """Parse a file's header from its TIFF directory, without validating the pixel data."""
    try:
        return _build_header(read_directory(io.BytesIO(content or b"")))
    except UnreadableTiffError as error:
        return _build_error_header(error)


class RasterReader:
    """Decodes a whole file or one piece within a task. ``header`` is final only after ``windows`` is exhausted."""

    def __init__(self, header: dict, windows: Iterable[Window] = (), number: int = 0):
        self.header = header
        self.number = number
        self._windows = windows

    def windows(self) -> Iterator[Window]:
        """Yield pixel windows until the first decoding error, which is recorded in ``header``."""
        try:
            yield from self._windows
        except UnreadableTiffError as error:
            self.header = _build_error_header(error)

    def verified_header(self) -> dict:
        """Decode any remaining windows to check for corruption, then return the final header."""
        for _ in self.windows():
            pass
        return self.header


def make_reader_factory(
    selection: RasterSelection = SELECT_ALL,
) -> Callable[[bytes | dict | None], RasterReader]:
    """Return a function that creates a reader for a row's ``content`` or ``piece``. Call this on an executor."""
    get_opener = cache(task_opener)

    def read_piece(piece: dict) -> Iterator[Window]:
        with io.BufferedReader(
            get_opener(piece["folder"])(piece["file_name"]), _READ_AHEAD_BYTES["blocks"]
        ) as file:
            windows = read_windows(
                file,
                BlockEncoding(**piece["coding"]),
                map(dict.values, piece["blocks"]),
            )
            yield from selection.crop(windows, piece["header"])

    def create_reader(source: bytes | dict | None) -> RasterReader:
        if isinstance(source, dict):
            return RasterReader(
                source["header"],
                read_piece(source) if source["blocks"] else (),
                source["number"],
            )
        file = io.BytesIO(source or b"")
        try:
            directory = read_directory(file)
            header = _build_header(directory)
            windows = read_windows(
                file,
                directory.coding,
                _select_blocks(directory, header, selection).tolist(),
            )
            return RasterReader(header, list(selection.crop(windows, header)))
        except UnreadableTiffError as error:
            return RasterReader(_build_error_header(error))

    return create_reader
