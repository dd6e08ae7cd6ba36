"""Export files: which model a file belongs to and which rows are current.

Model workbooks are re-exported over time and editors leave lock files
(``~$`` names) beside them. Only the latest non-lock export of each model is
current; earlier exports are superseded and exact repeated rows count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixcredit.config import DEFAULT_LABELS, Labels
from mixcredit.functions.columns import nan_to_null
from mixcredit.functions.sizing import broadcast_if_small


def file_name(path: Column | str) -> Column:
    """Last component of a path, for '/' and '\\' separators."""
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"([^/\\]*)$", 1)


def parent_folder(path: Column | str) -> Column:
    """Name of the folder holding the file."""
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"([^/\\]*)[/\\][^/\\]*$", 1)


def is_lock_file(path: Column | str, labels: Labels = DEFAULT_LABELS) -> Column:
    return F.coalesce(file_name(path).startswith(labels.lock_prefix), F.lit(False))


def latest_exports(decomp: DataFrame, labels: Labels = DEFAULT_LABELS) -> DataFrame:
    """(model_id, exported_at) of each model's latest non-lock export."""
    return (
        decomp.filter(~is_lock_file("source_path", labels))
        .groupBy("model_id")
        .agg(F.max("exported_at").alias("exported_at"))
    )


def current_rows(decomp: DataFrame, labels: Labels = DEFAULT_LABELS) -> DataFrame:
    """Rows of each model's latest non-lock export, repeats included."""
    latest = broadcast_if_small(latest_exports(decomp, labels))
    return decomp.filter(~is_lock_file("source_path", labels)).join(latest, ["model_id", "exported_at"], "left_semi")


def current_exports(decomp: DataFrame, labels: Labels = DEFAULT_LABELS) -> DataFrame:
    """Rows of each model's latest non-lock export, exact repeats once.

    The per-model export times are one row per model, so they are broadcast
    after a size check and the fact is filtered without a shuffle; the only
    shuffle is the exact-duplicate removal, whose partial aggregation collapses
    repeated rows before they leave the map side.
    """
    # Driver names may hold dots.
    return current_rows(decomp, labels).select(*[f"`{c}`" for c in decomp.columns]).dropDuplicates()


def filled_cells(rows: DataFrame) -> DataFrame:
    """Rows with every NaN cell made null, so that two copies of a row that differ
    only in how they write an empty cell are equal."""
    return rows.select(
        *[nan_to_null(F.col(f"`{c}`")).alias(c) if t == "double" else F.col(f"`{c}`") for c, t in rows.dtypes]
    )


def filled_exports(decomp: DataFrame, labels: Labels = DEFAULT_LABELS) -> DataFrame:
    """Rows of each model's latest non-lock export, empty cells null, repeats included."""
    return filled_cells(current_rows(decomp, labels).select(*[f"`{c}`" for c in decomp.columns]))


def attributable_exports(decomp: DataFrame, labels: Labels = DEFAULT_LABELS) -> DataFrame:
    """Rows of each model's latest non-lock export as attribution reads them:
    once each, empty cells null."""
    return filled_exports(decomp, labels).dropDuplicates()


def two_latest_exports(decomp: DataFrame, labels: Labels = DEFAULT_LABELS) -> tuple[DataFrame, DataFrame]:
    """Distinct rows of each model's latest export, and of the one before it,
    for models that have both."""
    exported = decomp.filter(~is_lock_file("source_path", labels))
    times = exported.groupBy("model_id").agg(F.max("exported_at").alias("new"))
    times = broadcast_if_small(times)
    earlier = exported.select("model_id", "exported_at").join(times, "model_id").where("exported_at < new")
    pairs = broadcast_if_small(earlier.groupBy("model_id", "new").agg(F.max("exported_at").alias("old")))
    columns = [f"`{c}`" for c in decomp.columns]

    def rows(which: str) -> DataFrame:
        times = pairs.select("model_id", F.col(which).alias("exported_at"))
        return filled_cells(exported.join(times, ["model_id", "exported_at"], "left_semi").select(*columns)).dropDuplicates()

    return rows("new"), rows("old")


def route_by_pattern(decomp: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """For each named regular expression, the one file whose path it is found in.

    ``status`` is 'one', 'none' or 'several'; ``source_path`` is null unless it
    is 'one'. Lock files don't count, and a file may match several patterns.
    """
    given = F.array(*[F.struct(F.lit(n).alias("name"), F.lit(p).alias("pattern")) for n, p in patterns.items()])
    given = given.cast("array<struct<name:string,pattern:string>>")
    files = decomp.select("source_path").distinct().where(~is_lock_file("source_path"))
    found = files.select("source_path", F.explode(F.filter(given, lambda p: F.regexp_like("source_path", p["pattern"]))).alias("p"))
    found = found.groupBy("p.name").agg(F.count(F.lit(1)).alias("n"), F.min("source_path").alias("path"))
    names = decomp.sparkSession.createDataFrame([(n,) for n in patterns], "name string")
    files = F.coalesce("n", F.lit(0)).cast("bigint")
    return names.join(found, "name", "left").select(
        "name", files.alias("files"), F.when(files == 0, "none").when(files == 1, "one").otherwise("several").alias("status"),
        F.when(files == 1, F.col("path")).alias("source_path"),
    )


def route_models(decomp: DataFrame, labels: Labels = DEFAULT_LABELS) -> DataFrame:
    """One row per export file: its model (parent folder), lock and current flags, rows."""
    files = decomp.groupBy("source_path").agg(
        F.max("exported_at").alias("exported_at"), F.count(F.lit(1)).alias("rows")
    )
    files = files.select(
        "source_path",
        parent_folder("source_path").alias("model_id"),
        "exported_at",
        is_lock_file("source_path", labels).alias("is_lock"),
        "rows",
    )
    # One row per file, so a window per model over this small table is cheap.
    latest = F.max(F.when(~F.col("is_lock"), F.col("exported_at"))).over(
        Window.partitionBy("model_id")
    )
    return files.select(
        "source_path",
        "model_id",
        "exported_at",
        "is_lock",
        (~F.col("is_lock") & F.coalesce(F.col("exported_at") == latest, F.lit(False))).alias(
            "is_current"
        ),
        F.col("rows").cast("bigint").alias("rows"),
    )
