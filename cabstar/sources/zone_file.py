"""Parser for the raw zone lookup file: a CSV of ID, borough, zone and service zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.operators.ranks import with_cumulative_counts
from cabstar.schemas import FILE_LINES, LOCATION_ATTRIBUTES, Schema, ddl

REJECTED_LINES: Schema = {**FILE_LINES, "reason": "string"}

# Spark's CSV parser pads short lines and accepts unclosed quotes, so validate structure separately.
_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_FOUR_FIELDS = rf"\A{_FIELD}(?:,{_FIELD}){{3}}\z"
_INTEGER = r"\A *[+-]?[0-9]+ *\z"
_CSV_OPTIONS = {"quote": '"', "escape": '"'}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a single text file into ``line_no`` (1-based) and ``line_text`` columns."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path"),
        F.col("_metadata.file_block_start"),
        F.monotonically_increasing_id().alias("arrival"),
        F.lit(1).alias("copies"),
        F.col("value").alias("line_text"),
    )
    indexed = with_cumulative_counts(
        lines, ["file_path"], "arrival", band=F.col("file_block_start")
    )
    return indexed.select((F.col("rows_before") + 1).alias("line_no"), "line_text")


def parse_zone_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse the lines after the header into zones, deduplicated by ID, and rejected lines.

    A valid line has exactly four fields and a 32-bit integer ID. For duplicate IDs, the last line
    is kept. Empty fields become null; all other text is unchanged.
    """
    header_line_no = lines.agg(F.min("line_no")).scalar()
    csv_schema = ddl({"id": "string", **LOCATION_ATTRIBUTES})
    is_well_formed = F.col("line_text").rlike(_FOUR_FIELDS)
    is_parsable = is_well_formed & F.col("id").rlike(_INTEGER)
    parsed = (
        lines.filter(F.col("line_no") > header_line_no)
        .withColumn("fields", F.from_csv("line_text", csv_schema, _CSV_OPTIONS))
        .select(*FILE_LINES, "fields.*")
        .withColumn("location_id", F.when(is_parsable, F.trim("id").try_cast("int")))
    )
    valid = parsed.filter(F.col("location_id").isNotNull())
    latest = valid.groupBy("location_id").agg(
        F.max("line_no").alias("last_line"),
        F.max_by(F.struct(*LOCATION_ATTRIBUTES), "line_no").alias("texts"),
    )

    reason = F.when(is_well_formed, "bad_id").otherwise("not_four_fields")
    invalid = parsed.filter(F.col("location_id").isNull()).select(
        *FILE_LINES, reason.alias("reason")
    )
    superseded = (
        valid.join(latest, "location_id")
        .filter(F.col("line_no") < F.col("last_line"))
        .select(*FILE_LINES, F.lit("superseded").alias("reason"))
    )
    return latest.select("location_id", "texts.*"), invalid.unionByName(superseded)
