"""Headerless CSV tables with a declared schema and lossless round-tripping of values."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rillwork.sinks.folders import Folder
from rillwork.sinks.tables import Table, TableVersion

# RFC 4180 quoting. Null is an empty field and the empty string is "".
_CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Quoted line breaks make a file unsplittable, so files are kept small enough for one task.
_MAX_RECORDS_PER_FILE = 5_000_000

IF_EXISTS_MODES = ("refuse", "replace", "append")

_REPLACED_DIR = "_replaced"


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame's schema does not match the target's declared schema."""


def write_csv(df: DataFrame, path: str) -> None:
    # Readers strip an unquoted byte order mark (BOM) at the start of a file. The writer quotes a leading
    # field that starts with the comment character, so using the BOM as that character preserves it.
    df.write.options(
        **_CSV_OPTIONS, comment="\ufeff", maxRecordsPerFile=_MAX_RECORDS_PER_FILE
    ).csv(path)


def reader_options() -> dict:
    # Spark reads any field equal to nullValue as null, even when quoted. Using a random sentinel
    # ensures that only unquoted empty fields are read as null.
    return {
        **_CSV_OPTIONS,
        "multiLine": True,
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    }


def _list_visible_files(folder: Folder) -> list[str]:
    return [name for name in folder.names() if not name.startswith(("_", "."))]


class CsvTable(Table):
    """A table stored as the non-hidden files of a directory, so any CSV reader sees the same rows.

    ``insert`` places its files directly in the directory. Replace mode deletes no data: once the new
    files are fully written, the existing files are moved under ``_replaced``, which readers skip. To
    recover from an interrupted replace, run it again. Streaming writes append numbered batches instead.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        super().__init__(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        if len(self.schema) < 2:
            raise ValueError(
                "a CSV table needs two columns: with one, a null is a blank line, which readers skip"
            )

    def check(self, df: DataFrame) -> None:
        actual_schema = df.schema.simpleString()
        expected_schema = self.schema.simpleString()
        if actual_schema != expected_schema:
            raise SchemaMismatchError(
                f"{self.folder.path} is declared as {expected_schema}, but the rows are {actual_schema}"
            )

    def insert(self, df: DataFrame, if_exists: str = "refuse") -> None:
        if if_exists not in IF_EXISTS_MODES:
            raise ValueError(
                f"if_exists must be one of {IF_EXISTS_MODES}, not {if_exists!r}"
            )
        if self.folder.is_file():
            raise FileExistsError(
                f"{self.folder.path} is a file; a CSV table is a folder"
            )
        existing_files = _list_visible_files(self.folder)
        if existing_files and if_exists == "refuse":
            raise FileExistsError(f"{self.folder.path} already holds a table")
        self.check(df)
        load_id = uuid.uuid4().hex
        staging_dir = f"_draft-{load_id}"
        self.folder.publish(staging_dir, lambda path: self._save(df, path))
        for name in existing_files if if_exists == "replace" else []:
            self.folder.move(name, f"{_REPLACED_DIR}/{load_id}/{name}")
        for name in _list_visible_files(
            Folder(self.spark, self.folder.location(staging_dir))
        ):
            self.folder.move(f"{staging_dir}/{name}", name)
        self.folder.discard_own(staging_dir)

    def read(self, before: int | None = None) -> DataFrame:
        excluded_versions = {version.name for version in self.versions()} - {
            version.name for version in self.versions(before)
        }
        paths = [
            self.folder.location(name)
            for name in _list_visible_files(self.folder)
            if name not in excluded_versions
        ]
        return (
            self._load(paths) if paths else self.spark.createDataFrame([], self.schema)
        )

    def _publish(self, df: DataFrame, version: TableVersion) -> bool:
        self.check(df)
        return super()._publish(df, version)

    def _save(self, df: DataFrame, path: str) -> None:
        write_csv(df, path)

    def _load(self, paths: list[str]) -> DataFrame:
        return (
            self.spark.read.schema(self.schema).options(**reader_options()).csv(paths)
        )
