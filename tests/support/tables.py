"""Input table directories and the edge-case rows that tests add to the sample data."""

import json
from datetime import UTC, datetime
from math import inf, nan
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from fitwright.sources.tables import SCHEMAS
from fitwright.statements import load_statement
from tests.support.tiff import make_tiff

EARLY = datetime(2025, 1, 31, 23, 59, tzinfo=UTC)
CUTOFF = datetime(2025, 3, 1, tzinfo=UTC)
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<int>": pa.list_(pa.int32()),
    "array<float>": pa.list_(pa.float32()),
    "array<double>": pa.list_(pa.float64()),
}


class Tables(str):
    """Path to a directory of Parquet tables."""

    def rows(self, name: str) -> list[dict]:
        return pq.read_table(f"{self}/{name}.parquet").to_pylist()

    def add(self, name: str, rows) -> "Tables":
        """Append rows to a table as a new Parquet file. Rows are dicts or tuples in column order."""
        schema = pa.schema(
            [
                (column.split()[0], _ARROW_TYPES[column.split()[1]])
                for column in SCHEMAS[name].split(", ")
            ]
        )
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
            for row in rows
        ]
        table_dir = Path(self, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(records, schema),
            table_dir / f"part {len(list(table_dir.iterdir()))}.parquet",
        )
        return self

    def query(self, name: str) -> list[dict]:
        """Run the named library SQL statement in DuckDB and return its rows."""
        with duckdb.connect() as conn:
            for path in Path(self).glob("*.parquet"):
                conn.execute(
                    f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
            return conn.sql(load_statement(name)).to_arrow_table().to_pylist()


def make_catalog_json(*intents: tuple) -> str:
    return json.dumps(
        {
            "intents": [
                dict(zip(("tag", "patterns", "responses"), intent))
                for intent in intents
            ]
        }
    )


# All texts, catalogs and corrupt files below are synthetic test data.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "?!",
    "QUIT",
    "quit ",
    "can't won't n't DON'T a's's don't's o'clock it’s",
    "3.50 x_y",
    "no\N{NO-BREAK SPACE}break\x85line\N{LINE SEPARATOR}end\x1cfile",
    "cafe\N{COMBINING ACUTE ACCENT} ΟΔΟΣ İstanbul STRAẞE",
    "😀𝒜's 𝒜n't ab𝒜n't",
    "ies sses an'tn't",
    "refund " * 3_000 + "zzzunknown",
]
EDGE_CASE_BODIES = [
    None,
    "",
    "[]",
    "null",
    '{"intents": []} x',
    '{"intents": [NaN]}',
    "{'intents': []}",
    '{"Intents": []}',
    '{"intents": []}',
    '{"intents": [null]}',
    make_catalog_json((7, [], [])),
    make_catalog_json(("a", "hi", [])),
    make_catalog_json(("a", [None], [])),
    '{"intents": 1, "intents": [{"tag": 2, "tag": "twice", "patterns": ["last key"], "responses": [], "more": 1}]}',
    make_catalog_json(
        ("😀", [], ["never"]),
        ("ｗｉｄｅ", ["high tag"], []),
        ("", EDGE_CASE_TEXTS[1:], ["a"]),
        ("", ["x"], ["b"]),
    ),
    make_catalog_json(("wordless", ["", "?"], ["..."])),
]


def _make_edge_case_rows() -> dict[str, list[tuple]]:
    radar = np.linspace(-20, -5, 20, dtype=np.float32).reshape(1, 4, 5)
    optical = np.arange(80, dtype=np.uint16).reshape(4, 4, 5)
    mask = np.zeros((1, 4, 5), np.uint8)
    files = [
        (-1, "radar", make_tiff(radar * nan)),
        (-1, "optical", make_tiff(optical)),
        (-1, "mask", make_tiff(mask)),
        (-2, "radar", make_tiff(radar, tags={})),
        (-2, "optical", make_tiff(optical * 0, nodata="0")),
        (-3, "radar", make_tiff(radar)[:-1]),
        (-3, "radar", make_tiff(radar)),
        (-3, "optical", make_tiff(optical)),
        (-3, "mask", b""),
        (-4, "radar", make_tiff(radar)),
        (-4, "optical", make_tiff(optical[:3])),
        (-4, "mask", make_tiff(mask)),
        (-5, "thermal", make_tiff(radar)),
        (-6, "optical", None),
    ]
    x_coords = range(3)
    return {
        "raster_files": [
            (-n, scene_id, layer, "same.tif", EARLY, content)
            for n, (scene_id, layer, content) in enumerate(files, 1)
        ],
        "radar_pixels": [(-1, 0, x, -7.0) for x in x_coords] * 2
        + [(-2, 0, x, v) for x, v in enumerate([None, nan, -inf])],
        "optical_pixels": [
            (-1, band, 0, x, 0) for band in (1, 2, 3, 4) for x in x_coords
        ]
        + [(-3, 6, 0, 0, None)],
        "mask_pixels": [(-1, 0, x, 1) for x in x_coords] * 2
        + [(-4, 0, 0, None), (-4, 0, 1, 7)],
        "movies": [
            (-1, -1, 0, None),
            (-2, -1, 1, " padded "),
            (-3, -1, 1, "same slot"),
        ],
        "rating_lists": [
            (-1, -1, None),
            (-2, -1, []),
            (-3, -1, [5, 5, 5]),
            (-4, -1, [None, 9]),
            (-5, -2, [4]),
        ],
        "movie_ratings": [
            (-1, -1, -1, 5, EARLY),
            (-2, -1, -1, 1, EARLY),
            (-3, -1, -9, 4, EARLY),
            (-4, -2, -9, 4, EARLY),
            (-5, -3, -9, 4, EARLY),
            (-6, -3, -9, None, CUTOFF),
            (-6, -3, -9, None, CUTOFF),
        ],
        "recommend_requests": [
            (-1, -2, EARLY),
            (-1, -2, EARLY),
            (-2, None, EARLY),
            (-3, -3, EARLY),
            (-4, -99, EARLY),
        ],
        "intent_catalogs": [
            (-n, "same.json", EARLY, body) for n, body in enumerate(EDGE_CASE_BODIES, 1)
        ],
        "chat_messages": [
            (-n, -1, n % 7, [None, -1, -14, -15, -16][n % 5], EARLY, text)
            for n, text in enumerate(EDGE_CASE_TEXTS * 5, 1)
        ]
        * 2,
        "exam_results": [
            (-1, None, 2.0, 1, 50.0, 1, EARLY),
            (-2, -1, nan, 0, 50.0, 0, EARLY),
            (-3, -1, inf, 1, -inf, 1, EARLY),
            (-4, -1, -0.0, 0, 1.0, 0, CUTOFF),
            (-5, -1, 0.0, 0, 3.0, 1, CUTOFF),
            (-6, -2, 3.0, None, None, 2, EARLY),
        ],
        "feature_points": [
            (-1, None, 1),
            (-2, [], None),
            (-3, [1.0] * 7 + [None], 0),
            (-4, [1.0] * 7 + [nan], 0),
            (-5, [inf] * 8, 2),
            (-6, [1.0] * 9, 0),
            (10**9, [0.0] * 7 + [40.0], 9),
            (10**9 + 1, [-0.0] * 7 + [40.0], 0),
        ],
        "documents": [
            (-n, text, None if text else "none")
            for n, text in enumerate(EDGE_CASE_TEXTS, 1)
        ],
        "embeddings": [
            (-1, None),
            (-2, [0.5] * 63),
            (-3, [0.1] * 63 + [nan]),
            (-4, [0.1] * 63 + [None]),
        ],
    }


def copy_with_edge_cases(source: Tables, target: Tables) -> Tables:
    """Copy the sample tables to the target directory and append edge-case rows."""
    for name, rows in _make_edge_case_rows().items():
        target.add(name, source.rows(name)).add(name, rows)
    return target
