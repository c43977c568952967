"""Resolve and read job inputs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidwright.functions.numbers import finite_or_null
from bidwright.functions.vectors import DIMENSIONS
from bidwright.operators.catalogue import Catalogue
from bidwright.operators.embedding import Vocabulary
from bidwright.sources import decode, models, schemas, topics
from bidwright.storage import files
from bidwright.storage.tables import KeyedTable

# A directory containing `<table>.parquet` for each input, or a mapping from table name to location.
Locations = str | Mapping[str, str]

_TABLE_KEYS = {"bid_prices": ["pid"], "user_profiles": ["uid"]}
_MODEL_FILE_SUFFIXES = (".txt", ".csv", ".*")


def resolve_locations(data: Locations) -> dict[str, str]:
    """Return a mapping from table name to input location."""
    if isinstance(data, Mapping):
        return dict(data)
    return {
        name: f"{data}/{name}.parquet"
        for name in schemas.TABLE_SCHEMAS
        if name != "vector_feed"
    }


class Inputs:
    """Reader for the raw and decoded inputs at the given locations.

    A location is a Parquet file or directory, a table or topic written by another job, a model's text files,
    or `kafka://host:port/topic`. Old parts of `retiring_topic` may be deleted during file listing.
    """

    def __init__(
        self, spark: SparkSession, data: Locations, retiring_topic: str | None = None
    ) -> None:
        self.spark = spark
        self._retiring = retiring_topic
        self.locations = resolve_locations(data)
        self._columns: dict[str, set[str] | None] = {}

    def table(self, name: str) -> DataFrame:
        """Read an input's raw rows using its declared schema."""
        location = self.locations[name]
        schema = schemas.TABLE_SCHEMAS[name]
        if location.startswith(topics.KAFKA_PREFIX):
            return self.between_offsets(name)
        if name in ("word_model", "product_model") and location.endswith(
            _MODEL_FILE_SUFFIXES
        ):
            return models.read_lines(self.spark, location)
        if files.list_names(self.spark, location, "v*-full"):
            schema = schemas.TYPED_MODEL_SCHEMAS.get(name, schema)
            self._check_columns(location, schema)
            stored_df = KeyedTable(
                self.spark, location, schema, _TABLE_KEYS.get(name, [])
            ).read()
            return (
                models.to_model_lines(stored_df)
                if name in schemas.TYPED_MODEL_SCHEMAS
                else stored_df
            )
        self._check_columns(location, schema)
        return self.spark.read.schema(schema).parquet(
            location, recursiveFileLookup=self._is_nested(location)
        )

    def stream(self, name: str, batch_limit: int | None = None) -> DataFrame:
        """Stream an input's raw rows, with at most `batch_limit` files or Kafka records per micro-batch."""
        location = self.locations[name]
        schema = schemas.TABLE_SCHEMAS[name]
        reader = self.spark.readStream
        if location.startswith(topics.KAFKA_PREFIX):
            options, topic = topics.parse_kafka_location(location)
            if batch_limit:
                reader = reader.option("maxOffsetsPerTrigger", batch_limit)
            records = reader.load(
                format="kafka", subscribe=topic, startingOffsets="earliest", **options
            )
            return topics.from_kafka(records, schema)
        self._check_columns(location, schema)
        if batch_limit:
            reader = reader.option("maxFilesPerTrigger", batch_limit)
        if name == self._retiring:
            reader = reader.option("ignoreMissingFiles", True)
        df = reader.schema(schema).parquet(
            location, recursiveFileLookup=self._is_nested(location)
        )
        return (
            self._on_all_cores(df, self.table(name)) if "payload" in df.columns else df
        )

    def feed(self, name: str) -> DataFrame:
        """Read a topic's raw rows, repartitioned if needed for expensive work such as parsing or writing JSON."""
        df = self.table(name)
        return self._on_all_cores(df, df)

    def between_offsets(
        self, name: str, start: str = "earliest", end: str = "latest"
    ) -> DataFrame:
        """Read the raw rows in an offset range of a Kafka topic."""
        options, topic = topics.parse_kafka_location(self.locations[name])
        reader = self.spark.read.options(
            startingOffsets=start, endingOffsets=end, **options
        )
        return topics.from_kafka(
            reader.load(format="kafka", subscribe=topic), schemas.TABLE_SCHEMAS[name]
        )

    def in_files(self, name: str, paths: Sequence[str]) -> DataFrame:
        """Read an input's raw rows from the given files only."""
        options = (
            {}
            if self._is_nested(self.locations[name])
            else {"basePath": self.locations[name]}
        )
        return self.spark.read.load(
            list(map(files.literal, paths)),
            "parquet",
            schemas.TABLE_SCHEMAS[name],
            **options,
        )

    @property
    def tick_feed(self) -> str:
        """Name of the interest vector input: the vectorizer's `vector_feed` if configured, else `vector_ticks`."""
        return "vector_feed" if "vector_feed" in self.locations else "vector_ticks"

    def messages(self) -> DataFrame:
        """Return valid text messages: `msg_id`, `arrived`, `ts`, `uid`, `state`, `words`."""
        return decode.accepted(decode.decode_messages(self.feed("tweet_feed")))

    def bids(self) -> DataFrame:
        """Return valid bids: `msg_id`, `arrived`, `ts`, `pid`, `bid_price`."""
        return decode.accepted(decode.decode_bids(self.feed("bid_feed")))

    def events(self) -> DataFrame:
        """Return valid ad events: `msg_id`, `arrived`, `ts`, `uid`, `candidates`."""
        return decode.accepted(decode.decode_events(self.feed("event_feed")))

    def ticks(self) -> DataFrame:
        """Return valid interest vectors: `msg_id`, `arrived`, `ts`, `uid`, `vec`."""
        if "vector_feed" in self.locations:
            return decode.accepted(decode.decode_ticks(self.feed("vector_feed")))
        return decode.accepted(decode.decode_ticks(self.table("vector_ticks")))

    def wins(self) -> DataFrame:
        """Return winning bids: `pid`, `uid`, `price`, `ts`, `landed`. Non-finite prices become null."""
        return self.table("winning_bids").withColumn(
            "price", finite_or_null(F.col("price"))
        )

    def prices(self) -> DataFrame:
        """Return stored bid prices: `pid`, `bid_price`. Non-finite prices become null."""
        return self.table("bid_prices").select(
            "pid", finite_or_null(F.col("price")).alias("bid_price")
        )

    def profiles(self) -> DataFrame:
        """Return user profiles: `uid`, `state`."""
        return self.table("user_profiles")

    def vocabulary(self) -> DataFrame:
        """Return the word embeddings: `word`, `vec`."""
        return models.build_vocabulary(
            models.parse_word_lines(self.table("word_model"))
        ).select("word", "vec")

    def products(self, file_name: str = models.TEXT_CATALOGUE) -> DataFrame:
        """Return one of the two product catalogues: `pid`, `vec`."""
        lines = self.table("product_model").filter(F.col("file_name") == file_name)
        return models.build_catalogues(models.parse_product_lines(lines)).select(
            "pid", "vec"
        )

    def word_model(self) -> Vocabulary:
        """Build a `Vocabulary` for embedding text. Its size bound comes from the raw lines, without parsing them."""
        size_bound = self.table("word_model").select(
            "line", F.array_repeat(F.lit(0.0), DIMENSIONS).alias("vec")
        )
        return Vocabulary(self.vocabulary(), size_bound)

    def catalogue(self, file_name: str = models.TEXT_CATALOGUE) -> Catalogue:
        """Build a product `Catalogue` for scoring vectors."""
        return Catalogue(self.products(file_name))

    def _check_columns(self, location: str, schema: str) -> None:
        """Raise on missing columns, which Spark would read as nulls, silently producing empty results."""
        if location not in self._columns:
            self._columns[location] = files.read_parquet_columns(self.spark, location)
        expected_cols = [field.split()[0] for field in schema.split(", ")]
        if missing_cols := [
            name
            for name in expected_cols
            if name not in (self._columns[location] or expected_cols)
        ]:
            raise ValueError(f"{location} lacks the columns {', '.join(missing_cols)}")

    def _is_nested(self, location: str) -> bool:
        """Return whether to use recursive file lookup, i.e. there are no Hive-style partition directories."""
        return not files.list_names(self.spark, location, "*=*")

    def _on_all_cores(self, df: DataFrame, scan_df: DataFrame) -> DataFrame:
        """Repartition `df` if the scan has fewer partitions than cores, since parsing costs far more than reading."""
        parallelism = self.spark.sparkContext.defaultParallelism
        return (
            df.repartition(parallelism, "msg_id")
            if 0 < scan_df.rdd.getNumPartitions() < parallelism
            else df
        )
