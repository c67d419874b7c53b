"""Input table readers shared by multiple jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, when

from fitwright.functions.numeric import is_finite, is_finite_vector
from fitwright.sources.catalogs import parse_catalogs
from fitwright.sources.tables import read_repartitioned, read_table

# Expected vector dimensions in the feature_points and embeddings tables.
POINT_WIDTH = 8
EMBEDDING_WIDTH = 64
EXAM_FEATURES = ("hours_studied", "attended_review")


def outcome_name(prediction: Column) -> Column:
    """Map 1 to 'Pass' and 0 to 'Fail', preserving nulls."""
    return when(prediction == 1, "Pass").when(prediction == 0, "Fail")


def with_exam_features(students: DataFrame) -> DataFrame:
    """Add hours studied and review attendance as one ``features`` array."""
    return students.withColumn("features", array(*EXAM_FEATURES).cast("array<double>"))


def read_graded_students(spark: SparkSession, tables: str) -> DataFrame:
    """Read the students usable for training: those with finite values for both features and a pass/fail label."""
    students = with_exam_features(read_table(spark, tables, "exam_results"))
    return students.filter(is_finite(*EXAM_FEATURES)).filter("passed IN (0, 1)")


def read_valid_points(
    spark: SparkSession, tables: str, width: int = POINT_WIDTH
) -> DataFrame:
    """Read the points whose feature vectors are complete and finite."""
    return read_repartitioned(spark, tables, "feature_points").filter(
        is_finite_vector("features", width)
    )


def read_labelled_points(
    spark: SparkSession, tables: str, width: int = POINT_WIDTH
) -> DataFrame:
    """Read the valid points that have a class label."""
    return read_valid_points(spark, tables, width).filter("label >= 0")


def read_valid_embeddings(
    spark: SparkSession, tables: str, width: int = EMBEDDING_WIDTH
) -> DataFrame:
    """Read the complete, finite embeddings and cast them to a ``features`` array of doubles."""
    embeddings = read_repartitioned(spark, tables, "embeddings").filter(
        is_finite_vector("embedding", width)
    )
    return embeddings.selectExpr(
        "vec_id", "CAST(embedding AS array<double>) AS features"
    )


def read_pixel_tables(
    spark: SparkSession, tables: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the radar, optical and mask pixel tables."""
    return tuple(
        read_table(spark, tables, f"{layer}_pixels")
        for layer in ("radar", "optical", "mask")
    )


def read_catalogs(spark: SparkSession, tables: str) -> DataFrame:
    """Read the intent catalogs with their validation ``status`` and parsed ``intents``."""
    return parse_catalogs(read_repartitioned(spark, tables, "intent_catalogs"))


def read_messages(spark: SparkSession, tables: str, *columns: str) -> DataFrame:
    """Read deduplicated chat messages, selecting the ID, the text and the given columns."""
    return (
        read_table(spark, tables, "chat_messages")
        .select("message_id", *columns, "text")
        .distinct()
    )
