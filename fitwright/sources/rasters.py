"""Decode GeoTIFF files into DataFrames of cells and tiles.

A ``files`` DataFrame has ``file_id``, ``scene_id``, ``layer``, ``produced_at``, and either each file's full ``content``
or one row per ``piece`` from ``raster_pieces.read_rasters``. Python tasks only convert between bytes and rows; all
computation on pixel values is left to Spark.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    length,
    lit,
    ltrim,
    min_by,
    regexp_extract,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from fitwright.operators.blocks import coalesce_batches
from fitwright.operators.joins import (
    balanced_join,
    select_with_aliases,
    materialize_with_stats,
)
from fitwright.operators.pixels import FEATURE_CHANNELS, TILING
from fitwright.operators.ranking import with_row_index
from fitwright.operators.tiles import (
    CHANNELS,
    FRAGMENTS_SCHEMA,
    Tiling,
    group_by_tile,
    tile_schema,
)
from fitwright.parallelism import split_batch
from fitwright.sources.folders import list_files
from fitwright.sources.geotiff import Window, mask_nodata
from fitwright.sources.raster_pieces import (
    HEADER_SCHEMA,
    RasterReader,
    declared_header,
    make_reader_factory,
)
from fitwright.sources.raster_selection import SELECT_ALL, RasterSelection
from fitwright.workspace import checkpoint, write_interim

# Channel names for each layer's leading bands, in band order.
LAYER_CHANNELS = {
    "radar": ["radar"],
    "optical": ["band1", "band2", "band3", "band4"],
    "mask": ["flooded"],
}

CELLS_SCHEMA = "file_id bigint, band int, y int, x int, scene_id bigint, layer string, value double"
_FILE_NAME_PATTERN = r"^scene_(-?\d+)_(radar|optical|mask)(?:_v(\d+))?\.tiff?$"
_CELLS_PER_BATCH = 2**16
_HEADERS_PER_BATCH = 1_000


def build_raster_manifest(
    spark: SparkSession, folder: str, manifest: DataFrame | None = None
) -> DataFrame:
    """Return ``file_id``, ``scene_id``, ``layer``, ``file_name`` and ``produced_at`` for a folder's GeoTIFF files.

    Without a ``manifest``, all TIFF files are listed and ``produced_at`` is the modification time. Scene and layer are
    parsed from names like ``scene_17_radar.tif`` or ``scene_17_radar_v2.tif``, and are null for any other name.
    """
    if manifest is None:
        scene_id, layer, version = (
            regexp_extract("file_name", _FILE_NAME_PATTERN, group)
            for group in (1, 2, 3)
        )
        scene_id = scene_id.try_cast("bigint")
        version = ltrim(version, lit("0"))
        # Assign IDs in version order so that the version breaks ties between files with the same modification time.
        sort_keys = [length(version), version, "file_name"]
        files = list_files(spark, folder, ".tif", ".tiff", ".TIF", ".TIFF")
        manifest = with_row_index(files, sort_keys, "file_id").withColumns(
            {
                "scene_id": scene_id,
                "layer": when(scene_id.isNotNull(), layer),
                "produced_at": col("modified_at"),
            }
        )
    return manifest.select("file_id", "scene_id", "layer", "file_name", "produced_at")


def _get_source_column(files: DataFrame) -> str:
    return "content" if "content" in files.columns else "piece"


def _merge_piece_headers(headers: DataFrame, files: DataFrame) -> DataFrame:
    """Reduce per-piece headers to one per file, using the header of the first corrupt piece if there is one."""
    file_cols = files.drop(_get_source_column(files)).columns
    if _get_source_column(files) == "piece":
        headers = headers.groupBy(*file_cols).agg(
            expr("min_by(header, struct(header.readable, piece_number)) AS header")
        )
    return headers.select(*file_cols, "header.*")


def _header_column(
    parse_headers: Callable[[Iterator], Iterable[dict]], source_col: str
) -> Column:
    spark_type = StructType.fromDDL(HEADER_SCHEMA)
    arrow_type = to_arrow_type(spark_type)

    def read_headers(sources: pa.Array) -> pa.Array:
        return pa.array(
            list(parse_headers(source.as_py() for source in sources)), arrow_type
        )

    # Mark the UDF nondeterministic so that Spark reads each file once rather than once per reference to its header.
    return arrow_udf(read_headers, spark_type).asNondeterministic()(source_col)


def inspect_files(files: DataFrame) -> DataFrame:
    """Return one row per file with the ``HEADER_SCHEMA`` columns. ``readable`` is true only if all pixels decode."""
    header = _header_column(
        lambda sources: map(
            RasterReader.verified_header, map(make_reader_factory(), sources)
        ),
        _get_source_column(files),
    )
    piece_number = (
        col("piece.number") if _get_source_column(files) == "piece" else lit(0)
    )
    return _merge_piece_headers(
        files.withColumns({"header": header, "piece_number": piece_number}), files
    )


def read_declared_headers(files: DataFrame) -> DataFrame:
    """Read headers like ``inspect_files``, but without decoding pixels, so corrupt pixel data is not detected."""
    if _get_source_column(files) == "piece":
        return files.where("piece.number = 0").select(
            *files.drop("piece").columns, "piece.header.*"
        )
    header = _header_column(lambda contents: map(declared_header, contents), "content")
    return _merge_piece_headers(files.withColumn("header", header), files)


def _iter_readers(
    batches: Iterable[pa.RecordBatch],
    source_col: str,
    selection: RasterSelection = SELECT_ALL,
) -> Iterator[tuple[dict, RasterReader]]:
    create_reader = make_reader_factory(selection)
    files = (
        file
        for batch in batches
        for chunk in split_batch(batch)
        for file in chunk.to_pylist()
    )
    return ((file, create_reader(file.pop(source_col))) for file in files)


def _flatten_windows(
    windows: Iterable[Window], nodata: str | None
) -> Iterator[tuple[np.ndarray, ...]]:
    """Flatten windows into arrays of band (1-based), y, x and value, batching small windows together."""
    coords, samples, cell_count = [], [], 0
    for band, top, left, pixels in windows:
        coords.append(
            np.indices(pixels.shape, np.int32).reshape(3, -1)
            + np.int32([[band + 1], [top], [left]])
        )
        samples.append(pixels.ravel())
        if (cell_count := cell_count + pixels.size) >= _CELLS_PER_BATCH:
            yield *np.hstack(coords), mask_nodata(np.concatenate(samples), nodata)
            coords, samples, cell_count = [], [], 0
    if cell_count:
        yield *np.hstack(coords), mask_nodata(np.concatenate(samples), nodata)


def decode_files(
    files: DataFrame,
    wanted: Column | None = None,
    selection: RasterSelection = SELECT_ALL,
) -> DataFrame:
    """Emit cells for files matching ``wanted`` and an ``error`` row per unreadable file or piece, in a single pass.

    Each pixel of each band becomes a ``CELLS_SCHEMA`` row, with a null ``value`` if it is nodata or non-finite. Files
    with ``top`` and ``left`` are sheets of a larger scene, and their cells are offset to scene coordinates. Corrupt
    ``content`` yields no cells, but pieces decode independently: use ``scan_files`` to exclude partly corrupt files.
    Only cells in ``selection`` are returned, and corruption in blocks outside it is not detected.
    """
    spark_schema = StructType.fromDDL(f"{CELLS_SCHEMA}, error string, piece_number int")
    id_cols = ("file_id", "scene_id", "layer")
    arrow_schema = to_arrow_schema(spark_schema)
    source_col = _get_source_column(files)

    def decode_batches(batches):
        for file, reader in _iter_readers(batches, source_col, selection):
            windows = reader.windows() if file["wanted"] else ()
            for band, y, x, values in _flatten_windows(
                windows, reader.header.get("nodata")
            ):
                ids = {
                    name: pa.repeat(
                        pa.scalar(file[name], arrow_schema.field(name).type), len(y)
                    )
                    for name in id_cols
                }
                coords = {
                    "band": band,
                    "y": y + file.get("top", 0),
                    "x": x + file.get("left", 0),
                }
                yield _conform_to_schema(
                    pa.record_batch(
                        ids | coords | {"value": pa.array(values, from_pandas=True)}
                    ),
                    arrow_schema,
                )
            if error := reader.verified_header().get("error"):
                yield pa.RecordBatch.from_pylist(
                    [file | {"error": error, "piece_number": reader.number}],
                    arrow_schema,
                )

    def decode_partition(batches):
        for table in coalesce_batches(decode_batches(batches), _CELLS_PER_BATCH):
            yield from table.combine_chunks().to_batches()

    offset_cols = (name for name in ("top", "left") if name in files.columns)
    wanted = lit(True) if wanted is None else wanted
    return files.select(
        *id_cols, *offset_cols, source_col, wanted.alias("wanted")
    ).mapInArrow(decode_partition, spark_schema)


def drop_error_rows(decoded: DataFrame) -> DataFrame:
    """Drop the error rows and error columns from the output of ``decode_files``."""
    return decoded.where("band IS NOT NULL").drop("error", "piece_number")


def scan_files(
    files: DataFrame, selection: RasterSelection = SELECT_ALL
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized cells of error-free files, and each failed file's ``file_id`` and first ``error``."""
    decoded = write_interim(decode_files(files, selection=selection))
    first_error = min_by("error", "piece_number").alias("error")
    errors = materialize_with_stats(
        decoded.where("error IS NOT NULL").groupBy("file_id").agg(first_error)
    )
    return (
        balanced_join(
            drop_error_rows(decoded),
            select_with_aliases(errors, "file_id"),
            ["file_id"],
            "left_anti",
        ),
        errors.table,
    )


def _conform_to_schema(batch: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
    """Project the batch onto ``schema``, filling missing columns with nulls."""
    batch_cols = batch.schema.names
    columns = [
        (
            batch[field.name]
            if field.name in batch_cols
            else pa.nulls(len(batch), field.type)
        )
        for field in schema
    ]
    return pa.record_batch(columns, schema=schema)


def read_tiles(
    files: DataFrame,
    channels: Sequence[str] = FEATURE_CHANNELS,
    tiling: Tiling = TILING,
    resample: Callable[[dict, Iterator[Window]], Iterator[Window]] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return aligned tiles and file headers, combining ``pixels.align_layers`` and ``inspect_files``.

    Expects one file per scene and layer. Each file is decoded once: its cells are packed in the same task, and its
    header is emitted as a row with null tile coordinates. Tiles may include valid pieces of a file that the headers
    mark as unreadable. ``resample`` takes a file's row and windows, and can map them to another grid before packing.
    """
    source_col = _get_source_column(files)
    metadata_ddl = files.drop(source_col).schema.toNullable().toDDL()
    file_ddl = (
        f"file struct<{metadata_ddl}, piece_number int, header struct<{HEADER_SCHEMA}>>"
    )
    spark_schemas = [
        StructType.fromDDL(f"{ddl}, {file_ddl}")
        for ddl in (FRAGMENTS_SCHEMA, tile_schema(channels))
    ]
    packed_schema, assembled_schema = map(to_arrow_schema, spark_schemas)

    def decode_cells(batches, headers: list):
        for file, reader in _iter_readers(batches, source_col):
            layer_channels = LAYER_CHANNELS.get(file["layer"], [])
            band_to_channel = np.int8(
                [
                    -1,
                    *(
                        CHANNELS.index(name) if name in channels else -1
                        for name in layer_channels
                    ),
                    -1,
                ]
            )
            windows = resample(file, reader.windows()) if resample else reader.windows()
            for band, y, x, values in _flatten_windows(
                windows, reader.header.get("nodata")
            ):
                channel = band_to_channel.take(band, mode="clip")
                columns = np.full(len(y), file["scene_id"]), y, x, channel, values
                yield pa.record_batch(
                    list(columns), ["scene_id", "y", "x", "channel", "value"]
                ).filter(channel >= 0)
            piece_metadata = {
                "piece_number": reader.number,
                "header": reader.verified_header(),
            }
            headers.append(
                {"scene_id": file["scene_id"], "file": file | piece_metadata}
            )

    def pack_fragments(batches):
        headers = []
        for fragments in tiling.pack(decode_cells(batches, headers)):
            yield _conform_to_schema(fragments, packed_schema)
            if len(headers) >= _HEADERS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(headers, packed_schema)
                headers.clear()
        yield pa.RecordBatch.from_pylist(headers, packed_schema)

    def extract_fragments(batches, headers: list):
        for batch in batches:
            is_header = batch["tile_y"].is_null().to_numpy(zero_copy_only=False)
            headers.append(batch.filter(is_header))
            if not is_header.all():
                yield batch.filter(~is_header)

    def assemble_tiles(batches):
        headers = []
        yield from (
            _conform_to_schema(tiles, assembled_schema)
            for tiles in tiling.pour(extract_fragments(batches, headers), channels)
        )
        yield from (_conform_to_schema(batch, assembled_schema) for batch in headers)

    tiles_and_headers = checkpoint(
        group_by_tile(files.mapInArrow(pack_fragments, spark_schemas[0])).mapInArrow(
            assemble_tiles, spark_schemas[1]
        )
    )
    # Partition by scene so that merging piece headers and validating them per scene share one shuffle.
    headers = (
        tiles_and_headers.where("file IS NOT NULL")
        .select("file.*")
        .repartition("scene_id")
    )
    return tiles_and_headers.where("file IS NULL").drop("file"), _merge_piece_headers(
        headers, files
    )
