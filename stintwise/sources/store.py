"""The lap store, backed by a directory or MongoDB. It holds one document for every delivery of a lap."""

from collections.abc import Sequence
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from stintwise.operators.conversion import cast_laps
from stintwise.schema import MESSAGE_KEYS, STORED_TYPES, UNKNOWN_RACE_ID
from stintwise.sources.batches import BatchFolder
from stintwise.sources.tables import Tables, read_documents

# MongoDB collections use the message keys as lap field names.
COLLECTION_SCHEMA = "_id string, race_id bigint, " + ", ".join(
    f"`{key}` {STORED_TYPES[column]}" for column, key in MESSAGE_KEYS.items()
)


class FolderStore:
    """A store backed by a directory of Parquet files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(
        self, required: Sequence[str] = (), optional: Sequence[str] = ()
    ) -> DataFrame:
        """Read all documents, validating columns against the file schemas. See `read_documents`."""
        return read_documents(self.spark, self.path, required, optional)

    def insert(self, documents: DataFrame, token: str | None = None) -> None:
        """Append `documents` atomically. Passing a `token` makes the write idempotent."""
        BatchFolder(self.spark, self.path).append(documents, token)


class MongoStore:
    """A store backed by a MongoDB collection. Requires the MongoDB Spark connector on the classpath."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        parsed_uri = urlsplit(uri)
        database, _, collection = parsed_uri.path.lstrip("/").partition(".")
        if not collection:
            raise ValueError("a MongoDB address must end in /database.collection")
        connection_uri = parsed_uri._replace(path=f"/{database}").geturl()
        self.options = {
            "connection.uri": connection_uri,
            "database": database,
            "collection": collection,
        }

    def read(
        self, required: Sequence[str] = (), optional: Sequence[str] = ()
    ) -> DataFrame:
        """Read all documents. Collections have no schema to validate, so missing fields are read as null."""
        collection_df = (
            self.spark.read.format("mongodb")
            .schema(COLLECTION_SCHEMA)
            .options(**self.options)
            .load()
        )
        return from_collection(collection_df)

    def insert(self, documents: DataFrame, token: str | None = None) -> None:
        """Upsert `documents` by ID, so that replaying a batch is idempotent."""
        to_collection(documents).write.format("mongodb").mode("append").options(
            **self.options
        ).save()


Store = FolderStore | MongoStore


def open_store(spark: SparkSession, uri: str) -> Store:
    """The store at 'mongodb://host:port/database.collection', or in the folder that `address` names."""
    return (
        MongoStore(spark, uri)
        if urlsplit(uri).scheme.startswith("mongodb")
        else FolderStore(spark, uri)
    )


def read_stored_laps(
    tables: Tables,
    uri: str | None,
    required: Sequence[str] = (),
    optional: Sequence[str] = (),
) -> DataFrame:
    """Read and cast the laps in the store at `uri`, defaulting to the `lap_docs` input table."""
    return cast_laps(
        open_store(tables.spark, uri or tables.path("lap_docs")).read(
            required, optional
        )
    )


def from_collection(collection_df: DataFrame) -> DataFrame:
    """Convert MongoDB collection rows to lap documents.

    An ObjectId contains a timestamp in seconds, a writer ID and a wrapping counter, and is too long for a
    `doc_id`. The `doc_id` combines the timestamp with the ID's rank within that second, by writer and write order.
    """
    parsed_df = collection_df.selectExpr(
        "*",
        "IF(length(_id) = 24, left(_id, 8), 'id ' || _id) AS _second",
        "substr(_id, 9, 10) AS _writer",
        "IF(length(_id) = 24, bigint(conv(right(_id, 6), 16, 10)), 0) AS _counter",
    )
    wrapped_expr = f"max(_counter) OVER (PARTITION BY _second, _writer) - _counter > {2**23} AS _wrapped"
    rank_expr = (
        "row_number() OVER (PARTITION BY _second ORDER BY _writer, _wrapped, _counter)"
    )
    doc_id_expr = f"shiftleft(bigint(conv(_second, 16, 10)), 31) + {rank_expr}"
    return (
        parsed_df.repartition("_second")
        .selectExpr("*", wrapped_expr)
        .selectExpr(
            f"IF(length(_id) = 24, {doc_id_expr}, bigint(_id)) AS doc_id",
            f"coalesce(race_id, {UNKNOWN_RACE_ID}) AS race_id",
            *(f"`{key}` AS {column}" for column, key in MESSAGE_KEYS.items()),
        )
    )


def to_collection(documents: DataFrame) -> DataFrame:
    """Convert lap documents to MongoDB collection rows."""
    return documents.selectExpr(
        "doc_id AS _id",
        "race_id",
        *(f"{c} AS `{key}`" for c, key in MESSAGE_KEYS.items()),
    )
