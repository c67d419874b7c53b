"""Format conversations with typed content parts for training, using only column expressions.

A turn is rendered as ``<|im_start|>role<|im_sep|>parts<|im_end|>`` plus a newline. A visitor flattens its parts in
order: text is escaped, and each image, audio clip or document becomes a placeholder whose URI and expanded token
count are recorded. Every control token starts with ``<|``, which escaped text cannot contain or form by concatenation.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    row_number,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from fitwright.llm.frames import bind

TURN_START = "<|im_start|>"
ROLE_END = "<|im_sep|>"
TURN_END = "<|im_end|>\n"
PART_SCHEMA = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"
IMAGE_PATCH_PIXELS = 28
AUDIO_TOKENS_PER_SECOND = 25
TOKENS_PER_PAGE = 256
TEXT_BYTES_PER_TOKEN = 4

Visitor = Mapping[str, Callable[[Column], Column]]


def escape(text: Column) -> Column:
    """Insert a backslash after each ``<`` that ends the text or precedes ``|`` or a backslash. Null becomes empty."""
    return regexp_replace(coalesce(text, lit("")), r"<(?=[|\\]|\z)", r"<\\")


def unescape(text: Column) -> Column:
    """Remove the backslashes inserted by ``escape``."""
    return replace(text, lit("<\\"), lit("<"))


def _make_piece(
    kind: str, rendered: Column, n_tokens: Column, uri: Column | None = None
) -> Column:
    return struct(
        lit(kind).alias("kind"),
        rendered.alias("written"),
        n_tokens.cast("bigint").alias("n_tokens"),
        (lit(None) if uri is None else uri).cast("string").alias("uri"),
    )


def placeholder(kind: str, uri: Column, n_tokens: Column) -> Column:
    """Build the placeholder struct a visitor returns for an attachment. An unknown size counts as one token."""
    return _make_piece(kind, lit(f"<|{kind}|>"), greatest(n_tokens, lit(1)), uri)


def _visit_text(part: Column) -> Column:
    n_bytes = coalesce(octet_length(part["text"]), lit(0))
    return _make_piece(
        "text", escape(part["text"]), ceil(n_bytes / TEXT_BYTES_PER_TOKEN)
    )


def _visit_image(part: Column) -> Column:
    n_cols, n_rows = (
        ceil(when(part[dim] > 0, part[dim]) / IMAGE_PATCH_PIXELS)
        for dim in ("width", "height")
    )
    return placeholder("image", part["uri"], n_cols * n_rows)


def _visit_audio(part: Column) -> Column:
    return placeholder(
        "audio",
        part["uri"],
        ceil(part["seconds"] * AUDIO_TOKENS_PER_SECOND).try_cast("int"),
    )


def _visit_document(part: Column) -> Column:
    return placeholder(
        "document", part["uri"], part["pages"].cast("bigint") * TOKENS_PER_PAGE
    )


DEFAULT_VISITOR: Visitor = {
    "text": _visit_text,
    "image": _visit_image,
    "audio": _visit_audio,
    "document": _visit_document,
}


def text_parts(text: Column | str) -> Column:
    """Build the ``parts`` array for a plain-text turn."""
    return array(struct(lit("text"), text, *[lit(None)] * 5).cast(PART_SCHEMA))


def _turn_pieces(visitor: Visitor) -> Column:
    def visit_part(part: Column) -> Column:
        piece = placeholder("attachment", part["uri"], lit(1))
        for part_type, handler in visitor.items():
            piece = when(part["type"] == part_type, handler(part)).otherwise(piece)
        return piece

    header = _make_piece(
        "control", concat(lit(TURN_START), escape(col("role")), lit(ROLE_END)), lit(3)
    )
    parts = coalesce(transform(array_compact("parts"), visit_part), array())
    return concat(
        array(header), parts, array(_make_piece("control", lit(TURN_END), lit(2)))
    )


def format_conversations(
    turns_df: DataFrame,
    turns_per_segment: int = 1024,
    trained_roles: Sequence[str] = ("assistant",),
    visitor: Visitor = DEFAULT_VISITOR,
) -> DataFrame:
    """Format turns (``conv_id``, ``turn``, ``role``, ``parts``: an array of ``PART_SCHEMA``) with a single shuffle.

    Returns one row per ``conv_id`` and ``segment``, a range of ``turns_per_segment`` turn numbers, so that very long
    conversations are distributed across tasks. Concatenating the segments in order gives the full conversation. Each
    row has ``n_turns``, the ``formatted`` text, ``loss_spans`` (the text parts of ``trained_roles``), ordered
    ``attachments``, and ``n_tokens`` (placeholders expanded, text estimated from its byte length). Positions are
    0-based UTF-8 byte offsets.

    Null roles and texts are treated as empty, null parts are skipped, and unknown part types become ``<|attachment|>``.
    Duplicate rows are kept. Ties on turn number are broken by role, then content, and null turn numbers form a final
    null segment. Rows with a null ``conv_id`` form one conversation, other columns are ignored, and empty input returns
    no rows.
    """
    if turns_per_segment < 1:
        raise ValueError("turns_per_segment must be at least 1.")
    turns_df = turns_df.select(
        "conv_id",
        "turn",
        "role",
        "parts",
        expr(f"turn div {turns_per_segment} AS segment"),
    )
    window = Window.partitionBy("conv_id", "segment")
    pieces_df = turns_df.withColumn(
        "number", row_number().over(window.orderBy("turn", "role", "parts"))
    ).select(
        "conv_id",
        "segment",
        "number",
        "role",
        posexplode(_turn_pieces(visitor)).alias("at", "piece"),
    )
    n_bytes = octet_length("piece.written").cast("bigint")
    start = (
        F.sum(n_bytes).over(
            window.orderBy("number", "at").rowsBetween(Window.unboundedPreceding, 0)
        )
        - n_bytes
    )
    spans_df = pieces_df.select(
        "*", "piece.*", start.alias("start"), n_bytes.alias("length")
    )

    def collect_sorted(condition: Column, *fields: Column | str) -> Column:
        return sort_array(
            collect_list(
                when(condition & (col("length") > 0), struct("start", *fields))
            )
        )

    is_loss_span = (col("kind") == "text") & col("role").isin(*trained_roles)
    is_attachment = ~col("kind").isin("text", "control")
    return spans_df.groupBy("conv_id", "segment").agg(
        F.max("number").cast("bigint").alias("n_turns"),
        array_join(collect_sorted(lit(True), "written")["written"], "").alias(
            "formatted"
        ),
        collect_sorted(is_loss_span, "length").alias("loss_spans"),
        collect_sorted(
            is_attachment, col("kind").alias("type"), "uri", "n_tokens"
        ).alias("attachments"),
        F.sum("n_tokens").alias("n_tokens"),
    )


def parse_turns(formatted: Column | str) -> Column:
    """Parse formatted text into an array of ``role`` and unescaped ``text`` structs, preserving placeholders."""

    def parse_turn(rendered: Column) -> Column:
        role = substring_index(rendered, ROLE_END, 1)
        text = substring_index(rendered, ROLE_END, -1)
        return struct(
            unescape(role).alias("role"),
            unescape(substring_index(text, TURN_END, 1)).alias("text"),
        )

    return transform(
        array_remove(split(formatted, rf"\Q{TURN_START}\E"), ""), parse_turn
    )


def trained_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the concatenated, unescaped text covered by ``loss_spans``."""

    def extract_spans(data: Column) -> Column:
        return transform(
            loss_spans,
            lambda span: substring(data, span["start"] + 1, span["length"]).cast(
                "string"
            ),
        )

    return unescape(array_join(bind(formatted.cast("binary"), extract_spans), ""))
