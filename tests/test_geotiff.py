from contextlib import suppress
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fitwright.sources.geotiff import (
    ROWS_PER_STRIP,
    UnreadableTiffError,
    decode,
    encode,
    encode_strip,
)
from tests.support.tiff import GEOREFERENCING_TAGS, make_tiff, read_byte_map

PIXELS = np.random.default_rng(0).integers(0, 120, (3, 19, 37))


@pytest.mark.parametrize("dtype", ["uint8", "int16", "uint16", "float32", "float64"])
def test_every_layout_decodes_to_the_same_pixels(dtype):
    for byte_order, tile, separate, deflate in product(
        "<>", (None, (16, 32)), (False, True), (False, True)
    ):
        image = decode(
            make_tiff(
                PIXELS.astype(dtype),
                byte_order,
                tile,
                separate=separate,
                deflate=deflate,
            )
        )
        assert image.pixels.dtype.name == dtype and np.array_equal(image.pixels, PIXELS)


def test_rows_per_strip_may_exceed_image_height():
    assert np.array_equal(
        decode(make_tiff(PIXELS.astype("uint8"), strip_rows=2**32 - 1)).pixels, PIXELS
    )


def test_georeferencing_origin_is_normalized_to_top_left_corner():
    pixels = PIXELS.astype("uint8")
    expected = {
        "epsg": 32633,
        "origin_x": 500_000,
        "origin_y": 4_000_000,
        "pixel_width": 10,
        "pixel_height": 20,
    }
    assert decode(make_tiff(pixels)).placement() == expected
    offset_tiepoint_tags = GEOREFERENCING_TAGS | {
        33922: ("d", [2.0, 3.0, 0.0, 500_020.0, 3_999_940.0, 0.0])
    }
    assert decode(make_tiff(pixels, tags=offset_tiepoint_tags)).placement() == expected
    assert decode(make_tiff(pixels, tags={})).placement() == {}


@pytest.mark.parametrize(
    ("nodata", "missing"),
    [(None, [0, 1]), ("nan", [0, 1]), ("-9999.9", [0, 1, 2]), ("x", [0, 1])],
)
def test_nodata_and_non_finite_pixels_are_read_as_nan(nodata, missing):
    image = decode(
        make_tiff(
            np.array([[[np.nan, -np.inf, -9999.9, 0.1]]], np.float32), nodata=nodata
        )
    )
    values = image.values(1, slice(None))
    assert (
        image.nodata == nodata and np.flatnonzero(np.isnan(values)).tolist() == missing
    )
    assert values[3] == float(np.float32(0.1))


@pytest.mark.parametrize("deflate", [False, True])
def test_rejects_file_truncated_at_any_offset(deflate):
    content = make_tiff(PIXELS[:, :5, :4].astype("uint16"), deflate=deflate)
    for length in range(len(content)):
        with pytest.raises(UnreadableTiffError):
            decode(content[:length])


@pytest.mark.parametrize(
    "tags",
    [{259: ("H", [5])}, {317: ("H", [2])}, {256: ("I", [0])}, {256: ("I", [2**31])}],
)
def test_rejects_unsupported_or_invalid_headers(tags):
    with pytest.raises(UnreadableTiffError):
        decode(make_tiff(PIXELS.astype("uint8"), tags=tags))


@settings(database=None, deadline=None, max_examples=500)
@given(
    st.booleans(),
    st.lists(
        st.tuples(st.integers(0, 330), st.integers(0, 255)), min_size=1, max_size=4
    ),
)
def test_fuzzed_file_decodes_or_raises_unreadable_tiff_error(deflate, mutations):
    # Deliberately corrupt a valid file.
    content = bytearray(make_tiff(PIXELS.astype("uint16"), deflate=deflate, nodata="0"))
    for offset, byte in mutations:
        content[offset] = byte
    with suppress(UnreadableTiffError):
        image = decode(bytes(content))
        assert len(image.placement()) <= 5 and image.values(1, slice(None)).size


def test_round_trip_preserves_pixels_and_georeferencing():
    pixels = np.random.default_rng(1).choice([0, 1, 255], (301, 499))
    source = decode(make_tiff(PIXELS.astype("float32"), ">"))
    strips = [
        encode_strip(pixels[top : top + ROWS_PER_STRIP])
        for top in range(0, len(pixels), ROWS_PER_STRIP)
    ]
    encoded = b"".join(
        encode(strips, sum(map(len, strips)), pixels.shape, source.georeferencing, 255)
    )
    actual, tags = read_byte_map(encoded)
    assert np.array_equal(actual, pixels) and np.array_equal(
        decode(encoded).pixels[0], pixels
    )
    assert tags[42113] == [b"255\0"] and all(
        tags[tag] == values for tag, (_, values) in GEOREFERENCING_TAGS.items()
    )
