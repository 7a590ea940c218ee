"""A CSV table in the session catalog, with atomic inserts and overwrites.

The table directory contains numbered generations, each with one subdirectory per load. A load or
generation is committed by a single rename. An overwrite writes a new generation and then updates the
table location, so both the overwriting statement and in-flight queries can still read the old data.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NullType, StructType

from rillwork.functions.sql import quoted, string_literal
from rillwork.sinks.csv import (
    IF_EXISTS_MODES,
    CsvTable,
    SchemaMismatchError,
    reader_options,
    write_csv,
)
from rillwork.sinks.folders import Folder

_TABLE_METADATA_FILE = "_table.json"
_GENERATION_PATTERN = re.compile(r"generation-(\d+)")
_TABLE_MARKER = "A CSV table kept by rillwork"


class NamedCsvTable:
    """A headerless CSV table at ``path``, registered in the catalog as ``name``.

    Registering it again, in any session, picks up the existing data. Raises an error if the directory
    has unrelated content, the schema differs, or another table or view already uses the name.
    Old generations are never deleted.
    """

    def __init__(
        self, spark: SparkSession, name: str, path: str, schema: StructType | str
    ):
        self.spark = spark
        self.name = name
        self.schema = CsvTable(spark, path, schema).schema
        self._folder = Folder(spark, path)
        self._sql_name = ".".join(map(quoted, name.split(".")))
        metadata = {"schema": self.schema.simpleString()}
        stored_metadata = self._folder.read_json(_TABLE_METADATA_FILE)
        if stored_metadata is None and any(
            not entry.startswith(("_", ".")) for entry in self._folder.names()
        ):
            raise FileExistsError(f"{path} holds something other than a named table")
        if stored_metadata not in (None, metadata):
            raise SchemaMismatchError(
                f"{path} is declared as {stored_metadata['schema']}"
            )
        if spark.catalog.tableExists(self._sql_name):
            if spark.catalog.getTable(self._sql_name).description != _TABLE_MARKER:
                raise FileExistsError(f"another table or view is called {name}")
            if self.read().schema.simpleString() != metadata["schema"]:
                raise SchemaMismatchError(
                    f"{name} is declared as {self.read().schema.simpleString()}"
                )
        self._folder.publish_json(_TABLE_METADATA_FILE, metadata)
        if not self._generations():
            self._folder.publish(
                "generation-0",
                lambda staging_path: Folder(spark, staging_path).publish_json(
                    _TABLE_METADATA_FILE, metadata
                ),
            )
        self._point_to_newest()

    def read(self) -> DataFrame:
        return self.spark.table(self._sql_name)

    def fitted(self, df: DataFrame) -> DataFrame:
        """Align ``df`` to the table schema by position. Each column must have the declared type or ``NullType``."""
        type_matches = [
            actual.dataType in (expected.dataType, NullType())
            for actual, expected in zip(df.schema, self.schema)
        ]
        if len(df.schema) != len(self.schema) or not all(type_matches):
            actual_schema = df.schema.simpleString()
            expected_schema = self.schema.simpleString()
            raise SchemaMismatchError(
                f"{self.name} is declared as {expected_schema}, but the rows are {actual_schema}"
            )
        return df.toDF(*self.schema.names).select(
            [F.col(quoted(f.name)).cast(f.dataType) for f in self.schema]
        )

    def insert(
        self, df: DataFrame, if_exists: str = "refuse", load_id: str | None = None
    ) -> bool:
        """Append ``df`` or overwrite the table with it. Skip the write and return False if ``load_id`` already exists."""
        if if_exists not in IF_EXISTS_MODES:
            raise ValueError(
                f"if_exists must be one of {IF_EXISTS_MODES}, not {if_exists!r}"
            )
        df, load_id, generations = (
            self.fitted(df),
            f"load-{load_id or uuid.uuid4().hex}",
            self._generations(),
        )
        if is_new_load := not any(
            self._folder.has(f"generation-{generation}/{load_id}")
            for generation in generations
        ):
            if if_exists == "refuse" and not self.read().isEmpty():
                raise FileExistsError(f"{self.name} already holds rows")
            if if_exists == "replace":
                self._folder.publish(
                    f"generation-{generations[-1] + 1}",
                    lambda staging_path: write_csv(df, f"{staging_path}/{load_id}"),
                )
            else:
                self._folder.publish(
                    f"generation-{generations[-1]}/{load_id}",
                    lambda staging_path: write_csv(df, staging_path),
                )
        self._point_to_newest()
        return is_new_load

    def _generations(self) -> list[int]:
        return sorted(
            int(match[1])
            for match in map(_GENERATION_PATTERN.fullmatch, self._folder.names())
            if match
        )

    def _point_to_newest(self) -> None:
        location = string_literal(
            self._folder.absolute(f"generation-{self._generations()[-1]}")
        )
        options = {**reader_options(), "recursiveFileLookup": True}
        options = ", ".join(
            f"{name} {string_literal(str(value))}" for name, value in options.items()
        )
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self._sql_name} ({self.schema.toDDL()}) USING csv OPTIONS ({options})
            COMMENT '{_TABLE_MARKER}' LOCATION {location}"""
        )
        self.spark.sql(f"ALTER TABLE {self._sql_name} SET LOCATION {location}")
        self.spark.catalog.refreshTable(self._sql_name)
