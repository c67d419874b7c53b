"""Generate replies to messages from each bot's intent catalogue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    expr,
    get,
    lit,
    lower,
    pmod,
    when,
)

from fitwright.functions.numeric import seeded_hash
from fitwright.functions.text import term_counts
from fitwright.operators.intents import IntentClassifier
from fitwright.operators.joins import Sized, balanced_join, materialize_with_stats
from fitwright.workspace import checkpoint

# The command that ends a chat, its reply, and the fallback reply for intents without a response.
QUIT = "quit"
FAREWELL_REPLY = "Goodbye!"
FALLBACK_REPLY = "I'm sorry, I don't understand that. Can you rephrase?"

REPLIES_SCHEMA = (
    "message_id bigint, conv_id bigint, is_quit boolean, tag string, reply string"
)


def is_quit(text_col: str = "text") -> Column:
    """Return whether a message equals the quit command, ignoring case. Whitespace is not trimmed."""
    return lower(text_col).eqNullSafe(QUIT)


def build_response_lookup(intents: DataFrame) -> Sized:
    """Build a lookup table of responses by catalogue and tag, using the first intent with each tag."""
    return materialize_with_stats(
        intents.filter("answers AND size(responses) > 0").select(
            "catalog_id", "tag", "responses"
        )
    )


def with_reply(
    tagged: DataFrame, book: Sized, key_col: str, seed: int = 42
) -> DataFrame:
    """Add a ``reply`` for each row's ``catalog_id`` and ``tag``, sampled uniformly by a seeded hash of ``key_col``."""
    sampled_response = get(
        "responses",
        pmod(seeded_hash(seed, key_col), array_size("responses")).cast("int"),
    )
    if not book.fits_broadcast:
        # Pre-filter the lookup table so that a small input, such as a micro-batch, does not shuffle all of it.
        tagged = checkpoint(tagged)
        book = materialize_with_stats(
            balanced_join(
                book.table,
                tagged.select("catalog_id").distinct(),
                ["catalog_id"],
                "left_semi",
            )
        )
    joined = balanced_join(tagged, book, ["catalog_id", "tag"], "left")
    return joined.withColumn(
        "reply", coalesce(sampled_response, lit(FALLBACK_REPLY))
    ).drop("responses")


def answer_messages(
    messages: DataFrame, classifier: IntentClassifier, book: Sized
) -> DataFrame:
    """Predict an intent tag and select a reply for each distinct message. Quit commands get the farewell reply."""
    tokenized = messages.select(
        "message_id",
        "conv_id",
        "catalog_id",
        is_quit().alias("is_quit"),
        term_counts("text").alias("terms"),
    )
    return with_reply(
        classifier.predict(tokenized).drop("terms"), book, "message_id"
    ).select(
        "message_id",
        "conv_id",
        "is_quit",
        expr("if(is_quit, NULL, tag) AS tag"),
        when(col("is_quit"), FAREWELL_REPLY).otherwise(col("reply")).alias("reply"),
    )
