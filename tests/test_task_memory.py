import tracemalloc

import numpy as np
import pyarrow as pa

from fitwright import parallelism
from fitwright.functions import text
from fitwright.operators.tiles import Tiling
from fitwright.sources import catalogs, rasters


def with_batch_size_check(func):
    def wrapper(batch: pa.Array) -> pa.Array:
        if batch.nbytes > 2**22:
            raise MemoryError(f"{batch.nbytes} bytes at once")
        return func(batch)

    return wrapper


def test_term_counting_limits_batch_size(spark, monkeypatch):
    monkeypatch.setattr(text, "_count_terms", with_batch_size_check(text._count_terms))
    texts_df = spark.range(0, 60, 1, 1).selectExpr(
        "id", "repeat('generalizations ', 10000 + int(id)) AS text"
    )
    actual = texts_df.select("id", text.term_counts("text")).collect()
    assert actual == [(i, [("gener", 10_000 + i)]) for i in range(60)]


def test_catalog_parsing_limits_batch_size(spark, monkeypatch):
    def make_checked_udf(func, return_type):
        return parallelism.sliced_udf(with_batch_size_check(func), return_type)

    monkeypatch.setattr(catalogs, "sliced_udf", make_checked_udf)
    body_expr = """concat(if(id % 3 = 0, '{"intents": []}', '[]'), repeat(' ', 200000)) AS body"""
    parsed_df = catalogs.parse_catalogs(
        spark.range(0, 50, 1, 1).selectExpr("id", body_expr)
    )
    assert parsed_df.select("id", "status").collect() == [
        (i, "bad_shape" if i % 3 else "ok") for i in range(50)
    ]


def test_full_arrow_batch_of_fragments_stays_under_16_mib():
    y, x = np.indices((128, 128), np.int32).reshape(2, -1)
    pixels = {
        "scene_id": np.ones(len(y), np.int64),
        "y": y,
        "x": x,
        "channel": np.ones(len(y), np.int8),
        "value": x / 2,
    }
    [fragments] = Tiling().pack([pa.record_batch(pixels)])
    assert fragments["values"].flatten().to_pylist() == list(x / 2)
    assert 10_000 * fragments.nbytes / fragments.num_rows < 2**24


def test_raster_readers_do_not_copy_entire_batch():
    # Synthetic test data: the zero-filled contents are not valid TIFF files.
    files = pa.record_batch({"file_id": range(32), "content": [bytes(2**20)] * 32})
    tracemalloc.start()
    try:
        assert [
            file["file_id"] for file, _ in rasters._iter_readers([files], "content")
        ] == list(range(32))
        assert tracemalloc.get_traced_memory()[1] < files.nbytes / 2
    finally:
        tracemalloc.stop()
