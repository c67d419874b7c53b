"""Read and parse intent catalogs: JSON documents with sample questions (patterns) and responses per tag."""

import json

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, regexp_extract
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from fitwright.parallelism import sliced_udf
from fitwright.sources.folders import list_files, read_listed_files

CATALOG_SCHEMA = (
    "status string, intents array<struct<tag: string, patterns: array<string>, responses: array<string>,"
    " answers: boolean>>"
)


def build_catalog_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(catalog_id, file_name)`` for every ``*.json`` file in a folder.

    The ID is the file name's numeric suffix if that number is unique, and otherwise a negative hash of the name.
    """
    numeric_suffix = regexp_extract("file_name", r"(\d+)\.json$", 1).try_cast("bigint")
    files = list_files(spark, folder, ".json").select(
        "file_name", numeric_suffix.alias("number")
    )
    suffix_counts = (
        files.dropna()
        .groupBy("number")
        .agg(F.min("file_name").alias("file_name"), count("*").alias("users"))
    )
    numbered_files = files.drop("number").join(
        suffix_counts.where("users = 1"), "file_name", "left"
    )
    return numbered_files.selectExpr(
        "coalesce(number, xxhash64(file_name) | shiftleft(1L, 63)) AS catalog_id",
        "file_name",
    )


def read_catalog_folder(
    spark: SparkSession, folder: str, manifest: DataFrame | None = None
) -> DataFrame:
    """Read a folder of JSON files as ``(catalog_id, file_name, body)``, one possibly multiline document per file.

    ``manifest`` lists the files and their IDs, and defaults to the result of ``build_catalog_manifest``.
    """
    files = read_listed_files(
        build_catalog_manifest(spark, folder) if manifest is None else manifest, folder
    )
    return files.selectExpr(
        "catalog_id", "file_name", "try_validate_utf8(string(content)) AS body"
    )


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _is_string_list(value: object) -> bool:
    return isinstance(value, list) and all(
        isinstance(element, str) for element in value
    )


def _is_intent(value: object) -> bool:
    return (
        isinstance(value, dict)
        and isinstance(value.get("tag"), str)
        and _is_string_list(value.get("patterns"))
        and _is_string_list(value.get("responses"))
    )


def _replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates with ``?``. JSON escapes allow them, but UTF-8 cannot encode them."""
    return text if text.isascii() else text.encode(errors="replace").decode()


def _parse_catalog(body: str | None) -> tuple[str, list[tuple] | None]:
    try:
        document = json.loads(
            body or "", parse_constant=_reject_json_constant, parse_int=float
        )
    except (ValueError, RecursionError):
        return "not_json", None
    intents = document.get("intents") if isinstance(document, dict) else None
    if not isinstance(intents, list) or not all(map(_is_intent, intents)):
        return "bad_shape", None
    parsed_intents, seen_tags = [], set()
    for intent in intents:
        tag = _replace_lone_surrogates(intent["tag"])
        texts = (
            list(map(_replace_lone_surrogates, intent[field]))
            for field in ("patterns", "responses")
        )
        parsed_intents.append((tag, *texts, tag not in seen_tags))
        seen_tags.add(tag)
    return "ok", parsed_intents


def parse_catalogs(catalogs: DataFrame) -> DataFrame:
    """Parse ``body`` and add ``status`` ('ok', 'bad_shape' or 'not_json') and ``intents`` (null unless 'ok').

    A single strict parse produces both columns, following ``CATALOG_SCHEMA``. Spark's built-in JSON parser would
    coerce numeric tags to strings and ignore trailing text. ``answers`` flags the first intent for each tag in a
    catalog, which supplies that tag's responses.
    """
    schema = StructType.fromDDL(CATALOG_SCHEMA)
    arrow_type = to_arrow_type(schema)

    def parse(bodies: pa.Array) -> pa.Array:
        return pa.array(map(_parse_catalog, bodies.to_pylist()), arrow_type)

    # Mark the UDF as nondeterministic so that Spark evaluates it once instead of once per reference to its result.
    parsed_catalogs = catalogs.withColumn(
        "parsed", sliced_udf(parse, schema).asNondeterministic()("body")
    )
    return parsed_catalogs.select(*catalogs.columns, "parsed.*")


def explode_intents(catalogs: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode parsed catalogs into one row per intent, with its position in the catalog."""
    exploded = catalogs.selectExpr(
        "catalog_id", *extra_columns, "posexplode(intents) AS (intent_pos, intent)"
    )
    return exploded.select("catalog_id", *extra_columns, "intent_pos", "intent.*")


def explode_patterns(catalogs: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per pattern, with its tag. An intent without patterns yields one row with a null ``pattern``."""
    columns = ["catalog_id", *extra_columns, "intent_pos", "tag"]
    return explode_intents(catalogs, *extra_columns).selectExpr(
        *columns, "posexplode_outer(patterns) AS (pattern_pos, pattern)"
    )
