"""Convert JSON documents to the bronze schema, with one column per known top-level key.

A missing key, JSON null or type mismatch produces null in that column only. String columns store JSON strings
unchanged and serialize any other value as compact JSON, preserving the document's key order.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    concat,
    current_timestamp,
    desc,
    expr,
    from_json,
    left,
    length,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    unix_micros,
    when,
)
from pyspark.sql.types import DoubleType, StringType, StructType

from stridelake.functions import strict_json, times, values
from stridelake.schema import BRONZE_COLUMNS, BRONZE_SCHEMA, DOCUMENT_KEYS, LOAD_TIME
from stridelake.sinks.folders import create_empty_df

PREVIEW_ROWS = 20
PREVIEW_WIDTH = 20

# Columns that stay top-level in job output. The remaining bronze columns are packed into one array.
HEADLINE_COLUMNS = """
    resource_state athlete id name distance moving_time elapsed_time type sport_type start_date kudos_count
    commute private pr_count description upload_ts
""".split()
MINOR_COLUMNS = [name for name in BRONZE_COLUMNS if name not in HEADLINE_COLUMNS]


def bronze_subschema(*columns: str) -> StructType:
    """Return the bronze schema pruned to ``columns``, so the parser skips all other keys."""
    return StructType([BRONZE_SCHEMA[name] for name in columns])


def parse_documents(df: DataFrame, schema: StructType = BRONZE_SCHEMA) -> DataFrame:
    """Replace the JSON ``body`` column with a parsed ``document`` struct."""
    parsed = df.withColumn("document", from_json("body", schema))
    string_fields_sql = "".join(
        f", document.`{field.name}`"
        for field in schema
        if field.dataType == StringType()
    )
    # Numbers that overflow a double are parsed as "Infinity". Reparse only documents containing that string.
    has_infinity = expr(f"contains(concat_ws(''{string_fields_sql}), 'Infinity')")
    reparsed = strict_json.parse_preserving_large_numbers(col("body"), schema)
    return parsed.withColumn(
        "document", when(has_infinity, reparsed).otherwise(col("document"))
    ).drop("body")


def flatten_documents(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns, followed by the fields of ``document`` as top-level columns."""
    fields = parsed.schema["document"].dataType
    # The parser reads the strings "NaN" and "Infinity" as doubles, although they are not valid JSON numbers.
    finite_doubles = {
        f.name: values.finite_or_null(col(f.name))
        for f in fields
        if f.dataType == DoubleType()
    }
    return parsed.select(*keep, "document.*").withColumns(finite_doubles)


def with_load_time(df: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """Set ``upload_ts`` to ``loaded_at`` (default: now), overwriting any value from the document."""
    return df.withColumn(
        LOAD_TIME, current_timestamp() if loaded_at is None else loaded_at
    )


def to_bronze(
    documents: DataFrame,
    loaded_at: Column | str,
    keep: Sequence[str] = (),
    schema: StructType = BRONZE_SCHEMA,
) -> DataFrame:
    """Return the ``keep`` columns and ``body`` parsed into bronze columns, with ``loaded_at`` as the load timestamp."""
    parsed = parse_documents(
        documents.select(*keep, "body", loaded_at).toDF(*keep, "body", "_loaded_at"),
        schema,
    )
    return with_load_time(
        flatten_documents(parsed, [*keep, "_loaded_at"]), col("_loaded_at")
    ).drop("_loaded_at")


def union_batches(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Union batches by name in bronze column order, keeping duplicates and filling missing columns with null."""
    empty_df = create_empty_df(first.sparkSession)
    return reduce(
        lambda acc, batch: acc.unionByName(batch, allowMissingColumns=True),
        [first, *others],
        empty_df,
    )


def pack_minor_columns(df: DataFrame) -> DataFrame:
    """Pack ``MINOR_COLUMNS`` into a single string array column, ``other_values``."""
    casts_sql = ", ".join(f"CAST(`{name}` AS STRING)" for name in MINOR_COLUMNS)
    passthrough_cols = [f"`{name}`" for name in df.columns if name not in MINOR_COLUMNS]
    return df.selectExpr(*passthrough_cols, f"array({casts_sql}) AS other_values")


def print_preview(df: DataFrame) -> None:
    """Print the first rows, redacting ``embed_token`` because it would let log readers embed the activity."""
    redacted_token = when(col("embed_token").isNotNull(), "***")
    df.withColumn("embed_token", redacted_token).show(
        PREVIEW_ROWS, truncate=PREVIEW_WIDTH
    )


def preview_latest_loads(
    bronze: DataFrame, num_rows: int = PREVIEW_ROWS, width: int = PREVIEW_WIDTH
) -> DataFrame:
    """Return the most recently loaded rows as ``line_no`` and ``cells``, truncating long cells with an ellipsis."""
    # Computing the cutoff timestamp reads only one column and lets the full-width scan skip older data.
    latest_load_times = (
        bronze.select(LOAD_TIME).orderBy(desc(LOAD_TIME)).limit(num_rows)
    )
    recent_df = bronze.filter(
        col(LOAD_TIME) >= latest_load_times.agg(F.min(LOAD_TIME)).scalar()
    )
    sort_key = struct(
        (-unix_micros(LOAD_TIME)).alias("age"),
        col("id").isNull().alias("lacks_id"),
        "id",
    )
    string_values = expr(
        f"array({', '.join(f'CAST(`{name}` AS STRING)' for name in DOCUMENT_KEYS)})"
    )

    def truncate_cell(cell: Column) -> Column:
        truncated = concat(left(cell, lit(width - 3)), lit("..."))
        return when(length(cell) > width, truncated).otherwise(cell)

    cells = transform(
        array_append(string_values, times.utc_text(LOAD_TIME)), truncate_cell
    )
    return (
        recent_df.orderBy(sort_key)
        .limit(num_rows)
        .agg(
            sort_array(
                collect_list(struct(sort_key.alias("order"), cells.alias("cells")))
            ).alias("lines")
        )
        .select(posexplode("lines.cells").alias("pos", "cells"))
        .select((col("pos") + 1).alias("line_no"), "cells")
    )
