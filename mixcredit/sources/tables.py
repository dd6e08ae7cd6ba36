"""Typed access to the attribution tables stored as Parquet under one folder.

Each table is ``<folder>/<name>.parquet``. Lookups get their declared column
types on read; the decomp sheet keeps its open set of driver columns (every
column after ``week``), all cast to DOUBLE.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixcredit.config import FILE_COLUMNS, IDS

DECOMP = "decomp_sheet"
VARIABLE_MAP = "variable_map"
PRODUCT_MAP = "product_map"
REVENUE = "revenue"
CALENDAR = "calendar"
SPENDING = "spending"

# Declared types of the lookup and spend tables.
SCHEMAS: dict[str, tuple[tuple[str, str], ...]] = {
    VARIABLE_MAP: (
        ("model_id", "string"),
        ("var", "string"),
        ("var_map", "string"),
        ("var_key", "string"),
        ("group2", "string"),
        ("group3", "string"),
        ("group4", "string"),
    ),
    PRODUCT_MAP: (
        ("model_id", "string"),
        ("prodkey", "bigint"),
        ("Geogname", "string"),
        ("channel", "string"),
        ("product", "string"),
    ),
    REVENUE: (
        ("model_id", "string"),
        ("channel", "string"),
        ("Geogname", "string"),
        ("season", "string"),
        ("week", "string"),
        ("sold_price", "double"),
        ("net_price", "double"),
        ("bumpup_factor", "double"),
    ),
    CALENDAR: (
        ("week", "string"),
        ("season", "string"),
        ("year", "int"),
        ("mat", "string"),
    ),
    SPENDING: (
        ("mkt", "string"),
        ("variable_key", "string"),
        ("var_map", "string"),
        ("var_1", "string"),
        ("var_chn1", "string"),
        ("var_chn2", "string"),
        ("var_chn3", "string"),
        ("var_chn4", "string"),
        ("metric_name", "string"),
        ("week", "string"),
        ("actual_spending_rmb", "double"),
        ("metric", "double"),
        ("clicks", "double"),
        ("impressions", "double"),
        ("engagement", "double"),
        ("pr_value_rmb", "double"),
        ("views", "double"),
    ),
}

DECOMP_ID_TYPES = (
    ("model_id", "string"),
    ("source_path", "string"),
    ("exported_at", "timestamp"),
    ("IPweight", "double"),
    ("prodkey", "bigint"),
    ("Prodname", "string"),
    ("Prodlvl", "string"),
    ("geogkey", "bigint"),
    ("Geogname", "string"),
    ("Geoglvl", "string"),
    ("BRAND", "string"),
    ("week", "string"),
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _require(df: DataFrame, name: str, columns: list[str]) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{name} lacks required columns {missing}")


def typed(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of a lookup or spend table, cast to their types."""
    spec = SCHEMAS[name]
    _require(df, name, [c for c, _ in spec])
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in spec])


def driver_columns(df: DataFrame) -> list[str]:
    """The decomp sheet's driver columns: every column after ``week``."""
    cols = df.columns
    if "week" not in cols:
        raise ValueError("decomp sheet has no week column")
    drivers = cols[cols.index("week") + 1 :]
    lowered = [c.lower() for c in drivers]
    clashes = sorted({c for c in drivers if lowered.count(c.lower()) > 1})
    if clashes:
        raise ValueError(f"driver columns differ only by case: {clashes}")
    return drivers


def typed_decomp(df: DataFrame) -> DataFrame:
    """Identifier columns with declared types, then every driver as DOUBLE."""
    _require(df, DECOMP, list(FILE_COLUMNS) + list(IDS))
    drivers = driver_columns(df)
    return df.select(
        *[F.col(c).cast(t).alias(c) for c, t in DECOMP_ID_TYPES],
        *[F.col(f"`{c}`").cast("double").alias(c) for c in drivers],
    )


def stream_pattern(folder: str, name: str) -> str:
    """A table's path for streams, which take a single file only by pattern; it
    finds a table stored as a folder of part files as well."""
    return table_path(folder, f"{{{name}}}")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    df = spark.read.parquet(table_path(folder, name))
    if name == DECOMP:
        return typed_decomp(df)
    return typed(df, name)


class Tables:
    """Lazily read tables of one folder; each is read once per instance."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    def of_model(self, model_id: str) -> Tables:
        """The same tables with the rows of one model."""
        own = Tables(self.spark, self.folder)
        for name in (DECOMP, VARIABLE_MAP, PRODUCT_MAP, REVENUE):
            own._cache[name] = self[name].where(F.col("model_id") == model_id)
        return own

    @property
    def decomp(self) -> DataFrame:
        return self[DECOMP]

    @property
    def variable_map(self) -> DataFrame:
        return self[VARIABLE_MAP]

    @property
    def product_map(self) -> DataFrame:
        return self[PRODUCT_MAP]

    @property
    def revenue(self) -> DataFrame:
        return self[REVENUE]

    @property
    def calendar(self) -> DataFrame:
        return self[CALENDAR]

    @property
    def spending(self) -> DataFrame:
        return self[SPENDING]
