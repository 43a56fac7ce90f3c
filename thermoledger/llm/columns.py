"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_PASSTHROUGH_PREFIX = "carried:"
_MAX_ID = 2**63 - 1


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def count_words(text: Column) -> Column:
    return F.size(extract_words(text)).cast("long")


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, r"\s{2,}|[\x09-\x0D]", " "))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` references it, even inside array lambdas."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def row_key(*extra_cols: Column) -> Column:
    """Build a composite (id, content hash) key that distinguishes texts with null or duplicate ids.

    Duplicate rows share a key. Keys sort by id, with nulls last.
    """
    key = F.struct(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID)),
        F.xxhash64(text_or_empty(), *extra_cols),
    )
    # Match the nullable fields of a persisted key, so joining to one needs no cast and no extra shuffle.
    return key.cast("struct<id: long, content: long>")


def deduplicate_by_key(df: DataFrame) -> DataFrame:
    """Keep one arbitrary row per ``key``. Each task drops its local duplicates before the shuffle."""
    ranked_df = df.withColumn(
        "repeat", F.row_number().over(Window.partitionBy("key").orderBy("key"))
    )
    return ranked_df.filter(F.col("repeat") == 1).drop("repeat")


def _quoted_col(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def row_hash(df: DataFrame) -> Column:
    """Hash all columns except those containing maps or variants, which Spark cannot hash."""
    return F.xxhash64(
        *(
            _quoted_col(name)
            for name, dtype in df.dtypes
            if "map<" not in dtype and "variant" not in dtype
        )
    )


def stash_columns(df: DataFrame, /, **working_cols: Column) -> DataFrame:
    """Add working columns and prefix the input columns to avoid name collisions."""
    return df.select(
        *(_quoted_col(name).alias(_PASSTHROUGH_PREFIX + name) for name in df.columns),
        *(column.alias(name) for name, column in working_cols.items()),
    )


def restore_columns(df: DataFrame, /, **result_cols: Column) -> DataFrame:
    """Restore the columns prefixed by :func:`stash_columns` and append the result columns.

    A result column replaces a stashed column of the same name in place.
    """
    pending_cols = dict(result_cols)
    columns = []
    for stashed_name in (
        name for name in df.columns if name.startswith(_PASSTHROUGH_PREFIX)
    ):
        name = stashed_name.removeprefix(_PASSTHROUGH_PREFIX)
        if name.lower() in pending_cols:
            columns.append(pending_cols.pop(name.lower()).alias(name.lower()))
        else:
            columns.append(_quoted_col(stashed_name).alias(name))
    return df.select(
        *columns, *(column.alias(name) for name, column in pending_cols.items())
    )
