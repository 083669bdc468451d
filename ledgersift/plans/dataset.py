"""Access to the input tables in a data directory and the derived tables shared by most queries."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.ml.model_store import load_models, load_newest_model
from ledgersift.ml.tree_model import TreeModel
from ledgersift.operators.features import ALL_FEATURES, account_features
from ledgersift.operators.labels import with_labels
from ledgersift.operators.ledger import account_legs, clean_transfers
from ledgersift.sources import files
from ledgersift.sources.inputs import TRANSFER_SCHEMA
from ledgersift.sources.scratch import new_scratch_path

SCHEMAS = {
    "transfers": TRANSFER_SCHEMA,
    "alerts": "acct string, event_date int, load_day int",
    "roster": "acct string, label int, note string",
    "list_files": "file_id bigint, kind string, body string",
    "opening_balances": "deposit_id bigint, acct string, currency_type string, balance string",
}


class Dataset:
    """A directory with one Parquet file or directory per table, named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark, self.folder = spark, str(data_dir)

    def path(self, table_name: str) -> str:
        """Return the path of a table."""
        return files.join(self.folder, f"{table_name}.parquet")

    def table(self, table_name: str) -> DataFrame:
        """Read a raw input table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[table_name]).parquet(
            self.path(table_name)
        )

    def latest_delivery(self, table_name: str) -> int | None:
        """Return the maximum ``load_day`` of a table, or None if it is empty."""
        return self.table(table_name).agg(F.max("load_day")).first()[0]

    @cached_property
    def transfers(self) -> DataFrame:
        """The cleaned, typed transfers."""
        return clean_transfers(self.table("transfers"))

    @cached_property
    def legs(self) -> DataFrame:
        """The payer and payee legs of every transfer."""
        return account_legs(self.transfers)

    @cached_property
    def accounts(self) -> DataFrame:
        """The distinct IDs of accounts with at least one transfer."""
        return self.legs.select("acct_id").distinct()

    @cached_property
    def labels(self) -> DataFrame:
        """Every account with its label."""
        return with_labels(self.accounts, self.table("alerts"))

    @cached_property
    def features(self) -> DataFrame:
        """Every account with its features."""
        return account_features(self.legs)

    @cached_property
    def labelled_features(self) -> DataFrame:
        """Every account with its features and its label."""
        return with_labels(self.features, self.table("alerts"))

    @cached_property
    def models(self) -> list[TreeModel]:
        """The saved models, oldest first. Their inputs are the standard features and never include a label."""
        return [
            model.aligned_to(ALL_FEATURES)
            for model in load_models(self.spark, self.folder)
        ]

    @cached_property
    def newest_model(self) -> TreeModel:
        """The saved model with the highest ``model_id``."""
        return load_newest_model(self.spark, self.folder).aligned_to(ALL_FEATURES)


def resolve_output_path(
    spark: SparkSession, output_dir: str | None, *path_segments: str
) -> str:
    """Return a path under ``output_dir``, or under a new scratch directory if none is given."""
    return files.join(output_dir or new_scratch_path(spark, "output"), *path_segments)
