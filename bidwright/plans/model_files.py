"""Validate the model files and write them as typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidwright.functions.vectors import norm
from bidwright.session import run_in_parallel
from bidwright.sources import models
from bidwright.sources.inputs import Inputs, Locations
from bidwright.storage.scratch import resolve_output_folder
from bidwright.storage.tables import store


def load_word_model(
    spark: SparkSession, data: Locations, out_dir: str | None = None
) -> DataFrame:
    """Write the first valid line per word to `vocabulary`, and invalid non-header lines to `quarantine`."""
    lines = Inputs(spark, data).table("word_model")
    output_path = resolve_output_folder(spark, out_dir)
    parsed = models.parse_word_lines(lines)

    def write_quarantine() -> None:
        is_header = models.is_header(lines.agg(F.min("line_no")).collect()[0][0])
        store(
            parsed.filter(F.isnull("vec") & ~is_header).select("line_no", "line"),
            f"{output_path}/quarantine",
        )

    return run_in_parallel(
        spark,
        lambda: store(models.build_vocabulary(parsed), f"{output_path}/vocabulary"),
        write_quarantine,
    )[0]


def load_product_models(
    spark: SparkSession, data: Locations, out_dir: str | None = None
) -> DataFrame:
    """Write the last valid line per file and product to `catalogues`, and invalid lines to `quarantine`."""
    parsed = models.parse_product_lines(Inputs(spark, data).table("product_model"))
    output_path = resolve_output_folder(spark, out_dir)
    catalogues = models.build_catalogues(parsed).select(
        "file_name", "pid", "vec", norm().alias("norm"), "line_no"
    )
    invalid_lines = parsed.filter(F.isnull("vec")).select(
        "file_name", "line_no", "line"
    )
    stored_catalogues, _ = run_in_parallel(
        spark,
        lambda: store(catalogues, f"{output_path}/catalogues"),
        lambda: store(invalid_lines, f"{output_path}/quarantine"),
    )
    return stored_catalogues
