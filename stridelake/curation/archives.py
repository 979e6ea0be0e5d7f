"""Lossless per-athlete CSV archives (RFC 4180) of activities.

Spark's CSV writer cannot terminate records with CRLF without also rewriting line feeds inside values, and its
reader drops NUL characters before a quote. Records are therefore serialized and parsed with column expressions,
using one row per file.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    length,
    lit,
    octet_length,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
    xxhash64,
)

from stridelake.curation.activities import typed
from stridelake.operators.keyed import last_per_key, lookup
from stridelake.schema import BRONZE_COLUMNS, BRONZE_SCHEMA, LOAD_TIME, TEXT_COLUMNS
from stridelake.session import materialize
from stridelake.sinks.folders import read_many_files, write_many_files

FILE_BYTES = 16 << 20

_RECORD_TERMINATOR = "\r\n"
# Quotes are escaped by doubling, so a quoted field matches as one or more consecutive quoted segments.
_RECORD = r'(?:"[^"]*+"|[^"\r\n]++)++'
_FIELD = r'((?:"[^"]*+")++|[^,]*+),'


def get_latest_rows(bronze: DataFrame) -> DataFrame:
    """Return each activity's latest bronze row plus ``athlete_id``, dropping rows without a valid athlete id."""
    valid_df = bronze.select(typed("activity_id"), "*").filter(
        "activity_id IS NOT NULL"
    )
    latest_df = last_per_key(valid_df, ["activity_id"], [LOAD_TIME])
    return latest_df.select(typed("athlete_id"), *BRONZE_COLUMNS).filter(
        "athlete_id IS NOT NULL"
    )


def write_archives(df: DataFrame, path: str, file_bytes: int = FILE_BYTES) -> None:
    """Write bronze rows to new ``athlete_id=N`` partition directories as UTF-8 CSV files with headers.

    Strings are always quoted, and nulls are unquoted empty fields. Timestamps are UTC with microsecond precision.
    An archive larger than ``file_bytes`` is split into files of about that size, written by separate tasks.
    """
    records_df = materialize(
        df.select("athlete_id", _format_csv_record().alias("record"))
    )
    sizes_df = records_df.groupBy("athlete_id").agg(
        ceil(F.sum(octet_length("record")) / file_bytes).alias("files")
    )
    part = pmod(xxhash64("record"), coalesce("files", lit(1))).alias("part")
    content = concat_ws(
        _RECORD_TERMINATOR, lit(",".join(BRONZE_COLUMNS)), collect_list("record")
    ).alias("content")
    files_df = (
        lookup(records_df, sizes_df.filter("files > 1"), ["athlete_id"], "left")
        .groupBy("athlete_id", part)
        .agg(content)
    )
    write_many_files(files_df, path, "athlete_id", ".csv", _RECORD_TERMINATOR)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read all archives under ``path``, deriving ``athlete_id`` from the partition directory."""
    files_df = read_many_files(spark, path, ".csv")
    athlete_id = regexp_extract("file", r"athlete_id=(-?[0-9]+)/[^/]*\z", 1).cast(
        "long"
    )
    records = posexplode(regexp_extract_all("content", lit(_RECORD), 0))
    records_df = files_df.withColumn("athlete_id", athlete_id).select(
        "athlete_id", records
    )
    fields = transform(
        regexp_extract_all(concat("col", lit(",")), lit(_FIELD), 1), _unquote_field
    )
    columns = (
        col("fields")[i].cast(field.dataType).alias(field.name)
        for i, field in enumerate(BRONZE_SCHEMA)
    )
    return (
        records_df.filter("pos > 0")
        .withColumn("fields", fields)
        .select("athlete_id", *columns)
    )


def _unquote_field(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).when(field != "", field)


def _format_csv_record() -> Column:
    utc_expr = f"TIMESTAMP_NTZ '1970-01-01' + INTERVAL 1 MICROSECOND * unix_micros({LOAD_TIME})"
    format_exprs = {
        name: f"""'"' || replace(`{name}`, '"', '""') || '"'""" for name in TEXT_COLUMNS
    }
    format_exprs[LOAD_TIME] = (
        f"replace(date_format({utc_expr}, 'yyyy-MM-dd HH:mm:ss.SSSSSS'), ' ', 'T') || 'Z'"
    )
    fields = (
        f"coalesce({format_exprs.get(name, f'string(`{name}`)')}, '')"
        for name in BRONZE_COLUMNS
    )
    return expr(f"concat_ws(',', {', '.join(fields)})")
