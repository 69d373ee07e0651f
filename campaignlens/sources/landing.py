"""Reading landed exports with their declared schemas."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campaignlens.sources.schemas import RAW_SCHEMAS


class SchemaMismatch(ValueError):
    """A landed file lacks a declared column or holds it with another type."""


def table_path(root: str, name: str) -> str:
    """Path of a landed export under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    """Fail when a declared column is missing or typed differently.

    Extra columns in the file are allowed; they are never read.
    """
    by_name = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        actual = by_name.get(field.name)
        if actual is None:
            problems.append(f"missing column {field.name}")
        elif not _same_type(actual, field.dataType):
            problems.append(
                f"column {field.name} is {actual.simpleString()}, "
                f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def _same_type(actual: T.DataType, declared: T.DataType) -> bool:
    # Nullability and field metadata do not matter, names and types do.
    return _strip(actual) == _strip(declared)


def _strip(dtype: T.DataType) -> str:
    return dtype.simpleString()


#: Part files whose schemas are read at a time.
CHECKED_TOGETHER = 16


def check_parts(spark: SparkSession, path: str, declared: T.StructType, name: str,
                fmt: str = "parquet") -> None:
    """Check the schema of each part file of a table on its own.

    The schema of the whole table is that of one file or a union, and so hides a file
    that lacks a column. Spark reads a file's schema from its footer, in a task; no data
    are scanned."""
    table = spark.read.format(fmt).load(path)
    check_schema(table.schema, declared, name)
    files = [unquote(file) for file in table.inputFiles()]

    def check(file: str) -> None:
        folders = file.rpartition(f"/{path.rstrip('/').rpartition('/')[2]}/")[2].split("/")[:-1]
        partitions = {folder.partition("=")[0] for folder in folders}  # not in the file itself
        fields = [field for field in declared.fields if field.name not in partitions]
        check_schema(spark.read.format(fmt).load(file).schema, T.StructType(fields), f"{name}, {file}")

    with ThreadPoolExecutor(CHECKED_TOGETHER) as pool:
        list(pool.map(check, files if len(files) > 1 else []))


def read_table(spark: SparkSession, root: str, name: str, validate: bool = False,
               fmt: str = "parquet") -> DataFrame:
    """Scan one landed export with its declared schema.

    With ``validate`` the schema of every part file is checked first, so a missing
    or mistyped column fails loudly instead of reading as NULL.
    """
    declared = RAW_SCHEMAS[name]
    path = table_path(root, name) if fmt == "parquet" else f"{root.rstrip('/')}/{name}"
    if validate:
        check_parts(spark, path, declared, name, fmt)
    return spark.read.format(fmt).schema(declared).load(path)


class RawTables:
    """The landed exports under one folder, loaded lazily by name.

    With ``accounts`` (a DataFrame of ``account_id``), every account-keyed
    table is narrowed to those accounts with a semi join, the way an
    extraction run scoped to eligible accounts would have landed them.
    """

    def __init__(self, spark: SparkSession, root: str, validate: bool = False,
                 accounts: DataFrame | None = None):
        self.spark = spark
        self.root = root
        self.validate = validate
        self.accounts = accounts
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            df = read_table(self.spark, self.root, name, self.validate)
            if self.accounts is not None:
                key = {"ocid_mapping": "customer_id"}.get(name, "account_id")
                if key in df.columns:
                    scope = self.accounts.select(F.col("account_id").alias(key))
                    df = df.join(scope, key, "left_semi")
            self._cache[name] = df
        return self._cache[name]

    def replace(self, name: str, table: DataFrame) -> None:
        """Read ``table`` in place of the landed one, for example with responses that
        were fetched after the export landed."""
        self._cache[name] = table

    def validate_all(self) -> None:
        for name in RAW_SCHEMAS:
            read_table(self.spark, self.root, name, validate=True)
