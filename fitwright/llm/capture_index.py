"""Build a globally sorted index of the captures in WARC archives, and use it to read page payloads.

Each archive is scanned once and its captures are sorted locally as index lines. ``run_merge`` merges these runs by URL
key and timestamp. One URL's captures can span partitions, which avoids skew from frequently captured URLs.
"""

import json
import re
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby, islice
from operator import itemgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lag, lit, split, struct

from fitwright.llm.frames import map_rows, materialize, scratch_folder
from fitwright.llm.run_merge import BLOCK_SCHEMA, split_into_blocks, merge_runs
from fitwright.llm.warc import NO_URL, Record, escape_url, parse_member, read_records
from fitwright.operators.ranking import with_row_index
from fitwright.parallelism import shuffle_partition_count
from fitwright.sources.filesystem import prepare_task_folder, task_opener

# An archive with more captures than this is split into multiple sorted runs.
MAX_SORTED_LINES = 2**17

_WEB_URL = re.compile(
    r"(https?)://(?:[^/?#]*@)?(?:www\d*\.)?([^/?#]*?)\.?(:\d+)?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?"
)
_DEFAULT_PORTS = {"http": ":80", "https": ":443"}
_DETAILS_SCHEMA = (
    "file_name string, offset bigint, length bigint, url string, page_id bigint, record_type string, record_id string,"
    " original_id string, payload_digest string, payload_bytes bigint"
)
_ORIGINAL_COLUMN_MAP = {
    "refers_to": "page_id",
    "payload_bytes": "payload_bytes",
    "payload_file": "file_name",
    "payload_offset": "offset",
    "payload_length": "length",
}


def url_key(url: str) -> str:
    """Return the sort-friendly (SURT) form of a URL, so that a site's pages and subdomains sort together.

    Case, scheme, user info, ``www``, default ports, a trailing slash, query parameter order and fragments are ignored.
    Non-HTTP URLs are only escaped and lower-cased.
    """
    normalized_url = escape_url(url).lower()
    if not (url_match := _WEB_URL.fullmatch(normalized_url)):
        return normalized_url
    scheme, host, port, path, query = url_match.groups("")
    site = ",".join(reversed(host.split("."))) + (
        "" if port == _DEFAULT_PORTS[scheme] else port
    )
    return f"{site}){path.removesuffix('/') or '/'}" + (
        f"?{'&'.join(sorted(query.split('&')))}" if query else ""
    )


def index_archives(archives_df: DataFrame, archive_dir: str) -> DataFrame:
    """Index the archives in ``archive_dir`` listed in ``file_name``, returning one row per response or revisit.

    ``position`` is a 0-based global index ordered by ``url_key``, ``captured_at`` and ``page_id`` (nulls last, ties
    broken by file). ``visit`` is a 1-based index within each key. Rows include ``url``, ``record_type``, ``record_id``,
    ``payload_digest``, ``payload_bytes``, the record location (``file_name``, ``offset``, ``length``) and the payload
    location (``payload_file``, ``payload_offset``, ``payload_length``). A revisit points to the payload of its original
    response, whose page id is ``refers_to``. If that response is in none of the archives, ``refers_to`` and the payload
    location and size are null.

    Null and duplicate file names are ignored, other record types are skipped, and empty input returns no rows. A
    corrupt archive fails the job with an error that names the file.
    """
    spark = archives_df.sparkSession
    source = prepare_task_folder(spark, archive_dir)

    def build_sorted_runs(files: Iterable[tuple]) -> Iterator[tuple]:
        open_file = task_opener(source)
        for file_name, run_id in files:
            with open_file(file_name) as archive:
                lines = _index_lines(file_name, read_records(archive, file_name))
                while sorted_lines := sorted(islice(lines, MAX_SORTED_LINES)):
                    yield from split_into_blocks(run_id, sorted_lines)

    files_df = with_row_index(
        archives_df.select("file_name").dropna().distinct(), ["file_name"], "run"
    )
    with scratch_folder(spark) as scratch_dir:
        partitioned_df = files_df.repartitionByRange(
            shuffle_partition_count(spark), "run"
        )
        runs_df = materialize(
            map_rows(partitioned_df, build_sorted_runs, BLOCK_SCHEMA), scratch_dir
        )
        merged_df = merge_runs(
            runs_df, _number_visits, "part int, place bigint, visit bigint, line string"
        )
        entries_df = merged_df.withColumn("line", split("line", " ", 4)).selectExpr(
            "* EXCEPT (line)",
            "line[0] AS url_key",
            "timestamp(line[1]) AS captured_at",
            f"inline(array(from_json(line[3], '{_DETAILS_SCHEMA}')))",
        )
        entries_df = materialize(entries_df)
    return _resolve_revisits(_assign_global_positions(entries_df))


def _index_lines(
    file_name: str, records: Iterable[tuple[int, int, Record]]
) -> Iterator[str]:
    """Yield lines of URL key, timestamp, page id and JSON details that sort lexicographically in index order."""
    for offset, length, (headers, payload) in records:
        if (record_type := headers.get("warc-type")) not in ("response", "revisit"):
            continue
        page_id = int(headers["page-id"]) if "page-id" in headers else None
        details = {
            "file_name": file_name,
            "offset": offset,
            "length": length,
            "url": headers.get("warc-target-uri") or NO_URL,
            "page_id": page_id,
            "record_type": record_type,
            "record_id": headers.get("warc-record-id"),
            "original_id": headers.get("warc-refers-to"),
            "payload_digest": headers.get("warc-payload-digest", "").removeprefix(
                "sha1:"
            )
            or None,
            "payload_bytes": len(payload),
        }
        timestamp = (
            datetime.fromisoformat(headers["warc-date"])
            .astimezone(UTC)
            .isoformat(timespec="microseconds")
        )
        page_key = "none" if page_id is None else f"{page_id + 2**63:016x}"
        yield f"{url_key(details['url'])} {timestamp} {page_key} {json.dumps(details)}"


def _number_visits(part: int, lines: Iterator[str]) -> Iterator[tuple]:
    for _, url_entries in groupby(
        enumerate(lines), lambda entry: entry[1].partition(" ")[0]
    ):
        for visit, (local_index, line) in enumerate(url_entries, 1):
            yield part, local_index, visit, line


def _assign_global_positions(entries_df: DataFrame) -> DataFrame:
    """Convert partition-local positions and visits to global ones. The windows process only one row per partition."""
    stats_df = entries_df.groupBy("part").agg(
        count("*").alias("size"), F.max(struct("url_key", "visit")).alias("end")
    )
    partition_order = Window.orderBy("part")
    cumulative_visits = F.sum("end.visit").over(
        Window.partitionBy("end.url_key").orderBy("part")
    )
    offsets_df = stats_df.withColumn("visits", cumulative_visits).select(
        "part",
        (F.sum("size").over(partition_order) - F.col("size")).alias("earlier"),
        lag("end.url_key").over(partition_order).alias("open_key"),
        lag("visits").over(partition_order).alias("open_visits"),
    )
    return entries_df.join(materialize(offsets_df), "part").selectExpr(
        "earlier + place AS position",
        "visit + if(url_key = open_key, open_visits, 0) AS visit",
        *(f"`{name}`" for name in entries_df.drop("part", "place", "visit").columns),
    )


def _resolve_revisits(captures_df: DataFrame) -> DataFrame:
    responses_df, revisits_df = (
        captures_df.filter(F.col("record_type") == kind)
        for kind in ("response", "revisit")
    )
    columns = {
        name: F.col(source_name) for name, source_name in _ORIGINAL_COLUMN_MAP.items()
    }
    lookup_df = responses_df.select(
        F.col("record_id").alias("original_id"),
        struct(*(col.alias(name) for name, col in columns.items())).alias("at"),
    )
    matched_df = lookup_df.join(
        materialize(revisits_df.select("original_id").distinct()),
        "original_id",
        "left_semi",
    )
    originals_df = materialize(
        matched_df.groupBy("original_id")
        .agg(F.min("at").alias("at"))
        .select("original_id", "at.*")
    )
    resolved_revisits_df = revisits_df.drop("payload_bytes").join(
        originals_df, "original_id", "left"
    )
    resolved_responses_df = responses_df.withColumns(
        columns | {"refers_to": lit(None).cast("bigint")}
    )
    return resolved_responses_df.unionByName(resolved_revisits_df).drop("original_id")


def read_payloads(captures_df: DataFrame, archive_dir: str) -> DataFrame:
    """Return ``position``, ``page_id``, ``url`` and ``payload`` for the given index rows, using byte-range reads.

    The payload is null for a revisit whose original response is missing.
    """
    spark = captures_df.sparkSession
    source = prepare_task_folder(spark, archive_dir)

    def fetch_payloads(rows: Iterable[tuple]) -> Iterator[tuple]:
        open_file = task_opener(source)
        for file_name, file_rows in groupby(rows, itemgetter(0)):
            if file_name is None:
                yield from ((*row[3:], None) for row in file_rows)
                continue
            with open_file(file_name) as archive:
                for (offset, length), payload_rows in groupby(
                    file_rows, itemgetter(1, 2)
                ):
                    payload = parse_member(archive.read_at(length, offset)).payload
                    yield from ((*row[3:], payload) for row in payload_rows)

    keys = "payload_file", "payload_offset", "payload_length", "position"
    ranges_df = captures_df.select(*keys, "page_id", "url").repartitionByRange(
        shuffle_partition_count(spark), *keys
    )
    schema = "position bigint, page_id bigint, url string, payload binary"
    return map_rows(ranges_df.sortWithinPartitions(*keys), fetch_payloads, schema)
