"""Parse and serialize the text formats of the word model and the two product catalogues."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidwright.functions.numbers import NUMBER_PATTERN
from bidwright.functions.vectors import DIMENSIONS, is_vector
from bidwright.operators.ranking import with_row_number
from bidwright.sources.decode import evaluate_once

TEXT_CATALOGUE = "products.txt"
CSV_CATALOGUE = "products.csv"

# Line formats: `name v1 ... v10` and `name,unused,v1,...,v10`.
_SPACE_DELIMITED_LINE_PATTERN = rf"\A[^ ]+(?: {NUMBER_PATTERN}){{{DIMENSIONS}}}\z"
_CSV_LINE_PATTERN = rf"\A[^,]+,[^,]*(?:,{NUMBER_PATTERN}){{{DIMENSIONS}}}\z"
_WHITESPACE_CHARS = " \t\r\n"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read model files as `line_no`, `file_name` and `line`. The file extension determines the product format."""
    lines = spark.read.text(path).select(
        F.col("value").alias("line"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("position"),
    )
    order_by = [F.col("file_path"), F.col("file_block_start"), F.col("position")]
    file_name = F.when(F.col("file_path").endswith(".csv"), CSV_CATALOGUE).otherwise(
        TEXT_CATALOGUE
    )
    return with_row_number(lines, order_by, "line_no").select(
        "line_no", file_name.alias("file_name"), "line"
    )


def parse_word_lines(lines: DataFrame) -> DataFrame:
    """Add parsed `word` and `vec` columns. `vec` is null for invalid lines."""
    return _parse_model_lines(
        lines,
        "word",
        F.when(
            F.col("text").rlike(_SPACE_DELIMITED_LINE_PATTERN), F.split("text", " ")
        ),
    )


def parse_product_lines(lines: DataFrame) -> DataFrame:
    """Add parsed `pid` and `vec` columns. `vec` is null for invalid lines and unknown files."""
    file_name = F.col("file_name")
    text = F.col("text")
    fields = F.when(
        (file_name == TEXT_CATALOGUE) & text.rlike(_SPACE_DELIMITED_LINE_PATTERN),
        F.split(text, " "),
    ).when(
        (file_name == CSV_CATALOGUE) & text.rlike(_CSV_LINE_PATTERN), F.split(text, ",")
    )
    return _parse_model_lines(lines, "pid", fields)


def is_header(first_line_no: int | None) -> Column:
    """Return whether a line is the word model's `<words> <dimensions>` header."""
    return F.col("line_no").eqNullSafe(first_line_no) & F.btrim(
        "line", F.lit(_WHITESPACE_CHARS)
    ).rlike(r"\A\d+ \d+\z")


def build_vocabulary(parsed_df: DataFrame) -> DataFrame:
    """Deduplicate by word, keeping the first valid line and the count of valid lines."""
    return (
        parsed_df.filter(F.isnotnull("vec"))
        .groupBy("word")
        .agg(
            F.min_by("vec", "line_no").alias("vec"),
            F.min("line_no").alias("line_no"),
            F.count("*").alias("n_lines"),
        )
    )


def build_catalogues(parsed_df: DataFrame) -> DataFrame:
    """Deduplicate by file and product, keeping the last valid line."""
    return (
        parsed_df.filter(F.isnotnull("vec"))
        .groupBy("file_name", "pid")
        .agg(F.max_by("vec", "line_no").alias("vec"), F.max("line_no").alias("line_no"))
    )


def format_space_delimited_line(key_col: str) -> Column:
    """Format `key_col` and `vec` as a line of a space-delimited model file."""
    return F.concat_ws(" ", key_col, F.col("vec").cast("array<string>")).alias("line")


def to_model_lines(model_df: DataFrame) -> DataFrame:
    """Serialize a stored vocabulary or catalogue table back to model file lines."""
    if "word" in model_df.columns:
        return model_df.select("line_no", format_space_delimited_line("word"))
    csv_line = F.concat_ws(",", "pid", F.lit(""), F.col("vec").cast("array<string>"))
    line = F.when(F.col("file_name") == CSV_CATALOGUE, csv_line).otherwise(
        format_space_delimited_line("pid")
    )
    return model_df.select("line_no", "file_name", line.alias("line"))


def is_valid_line_key(key_col: str) -> Column:
    """Return whether `key_col` is valid as the first field of a space-delimited line."""
    return F.col(key_col).rlike(r"\A[^ \t\r\n]+\z")


def _parse_model_lines(lines: DataFrame, key_col: str, fields: Column) -> DataFrame:
    split_df = lines.withColumn(
        "text", F.btrim("line", F.lit(_WHITESPACE_CHARS))
    ).withColumn("fields", fields)
    parsed_df = evaluate_once(
        split_df,
        numbers=F.slice("fields", -DIMENSIONS, DIMENSIONS).cast("array<double>"),
    )
    vec = F.when(is_vector("numbers"), F.col("numbers"))
    return parsed_df.select(
        *lines.columns, F.get("fields", 0).alias(key_col), vec.alias("vec")
    )
