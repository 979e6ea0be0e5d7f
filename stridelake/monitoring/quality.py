"""Data quality reports on schema conformance and the plausibility of bronze data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    exists,
    explode,
    expr,
    from_json,
    inline,
    lit,
    lower,
    map_entries,
    octet_length,
    posexplode,
    schema_of_variant,
    sha2,
    split,
    transform_values,
    unix_seconds,
    when,
)

from stridelake.curation.activities import get_current_activities, snapshots
from stridelake.functions import strict_json, times, values
from stridelake.loading import bronze, verdicts
from stridelake.operators.keyed import lookup
from stridelake.schema import (
    BOOLEAN_KEYS,
    BRONZE_COLUMNS,
    DOCUMENT_KEYS,
    LOAD_TIME,
    TEXT_COLUMNS,
)

# Maximum size of MySQL's TEXT type. Truncating at a character boundary may leave up to three bytes unused.
TEXT_LIMIT_BYTES = 65_535
ARRAY_COLUMNS = ("segment_efforts", "splits_metric", "splits_standard", "laps")

_DIGEST_BYTES = 64


def profile_key_types(details: DataFrame) -> DataFrame:
    """Profile the top-level keys and their JSON types in valid documents.

    The ``fate`` column shows whether the value is kept, nulled or dropped under the bronze schema.
    """
    fields = strict_json.parse(col("body"), "map<string,variant>")
    schemas = details.filter(verdicts.is_success()).select(
        "response_id",
        "fetched_at",
        map_entries(transform_values(fields, _json_type)).alias("shape"),
    )
    # Most documents share a schema, so aggregate by schema before exploding into keys.
    key_stats = (
        verdicts.deduplicate_responses(schemas)
        .groupBy("shape")
        .agg(
            count("*").alias("documents"),
            F.min("fetched_at").alias("first"),
            F.max("fetched_at").alias("last"),
        )
        .filter(
            exists(
                "shape",
                lambda entry: (entry["key"] == "id") & (entry["value"] != "null"),
            )
        )
        .select(
            inline("shape").alias("json_key", "json_type"), "documents", "first", "last"
        )
    )
    key = col("json_key")
    actual = col("json_type")
    expected = when(key.isin(BOOLEAN_KEYS), "boolean").when(
        key == "resource_state", "integer"
    )
    outcome = when(~key.isin(DOCUMENT_KEYS), "dropped").when(
        (actual != "null") & (actual != expected), "nulled"
    )
    return (
        key_stats.groupBy("json_key", "json_type")
        .agg(
            F.sum("documents").alias("documents"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
        .withColumn("fate", outcome.otherwise("kept"))
    )


def _json_type(key: Column, value: Column) -> Column:
    # A variant cannot distinguish an integer wider than 64 bits from a float, so check the raw text instead.
    raw_text = from_json("body", "map<string,string>")[key]
    is_large_int = when(
        F.abs(value.try_cast("double")) >= 2.0**63,
        values.full_match(raw_text, values.INTEGER_PATTERN),
    )

    def classify_scalar(type_name: Column) -> Column:
        return (
            when(type_name == "VOID", "null")
            .when(type_name.isin("STRING", "BOOLEAN"), lower(type_name))
            .when((type_name == "BIGINT") | is_large_int, "integer")
            .otherwise("float")
        )

    return (
        when(value.try_cast(strict_json.ANY_OBJECT).isNotNull(), "object")
        .when(value.try_cast(strict_json.ANY_ARRAY).isNotNull(), "array")
        .otherwise(values.bind(schema_of_variant(value), classify_scalar))
    )


def profile_columns(stored: DataFrame) -> DataFrame:
    """Count the nulls and distinct values in each bronze column.

    For text columns, also count empty and numeric values and report the maximum size in bytes.
    """
    string_exprs = [f"CAST(`{name}` AS STRING)" for name in DOCUMENT_KEYS] + [
        f"string(unix_micros({LOAD_TIME}))"
    ]
    unpivoted = stored.select(
        posexplode(expr(f"array({', '.join(string_exprs)})")).alias("pos", "text")
    )
    size = octet_length("text")
    # Hash long values to reduce the shuffle size.
    distinct_values = unpivoted.groupBy(
        "pos",
        when(size > _DIGEST_BYTES, sha2("text", 256))
        .otherwise(col("text"))
        .alias("value"),
        size.cast("bigint").alias("size"),
        values.number(col("text")).isNotNull().alias("is_number"),
    ).agg(count("*").alias("times"))
    column_stats = distinct_values.groupBy("pos").agg(
        expr("sum(times) FILTER (WHERE value IS NULL) AS null_count"),
        expr("count(value) AS distinct_count"),
        expr("sum(times) FILTER (WHERE size = 0) AS empty_count"),
        expr("sum(times) FILTER (WHERE is_number) AS number_count"),
        expr("max(size) AS max_bytes"),
    )
    column_names = split(lit(" ".join(BRONZE_COLUMNS)), " ")
    columns = stored.sparkSession.tvf.posexplode(column_names).toDF(
        "pos", "column_name"
    )
    is_text = col("column_name").isin(TEXT_COLUMNS)
    return (
        columns.join(column_stats, "pos", "left")
        .fillna(0, ["null_count", "distinct_count", "empty_count", "number_count"])
        .select(
            "column_name",
            (col("pos") + 1).alias("column_no"),
            "null_count",
            "distinct_count",
            *(
                when(is_text, col(name)).alias(name)
                for name in ("empty_count", "number_count", "max_bytes")
            ),
        )
    )


def find_oversize_values(
    details: DataFrame, stored: DataFrame, limit: int = TEXT_LIMIT_BYTES
) -> DataFrame:
    """Find values over ``limit`` bytes in valid documents, and flag those with a truncated copy in ``stored``."""
    sizes = expr(
        f"map({', '.join(f"'{name}', octet_length(`{name}`)" for name in TEXT_COLUMNS)})"
    )
    exploded_sizes = explode(sizes).alias("column_name", "byte_count")
    # Bronze conversion at most triples the text size (1e6 becomes 1000000.0), so shorter bodies need no parsing.
    large_documents = verdicts.get_valid_documents(
        details.filter(octet_length("body") > limit // 3)
    )
    keep = ["response_id", "activity_id"]
    oversize = (
        bronze.flatten_documents(
            bronze.parse_documents(
                large_documents, bronze.bronze_subschema(*TEXT_COLUMNS)
            ),
            keep,
        )
        .select(*keep, exploded_sizes)
        .filter(col("byte_count") > limit)
    )
    max_size = expr(
        f"greatest({', '.join(f'octet_length(`{name}`)' for name in TEXT_COLUMNS)})"
    )
    truncated = (
        snapshots(stored.filter(max_size >= limit - 3), sizes.alias("sizes"))
        .select("activity_id", explode("sizes").alias("column_name", "stored_bytes"))
        .filter(col("stored_bytes").between(limit - 3, limit))
        .select("activity_id", "column_name", lit(True).alias("stored_cut"))
        .distinct()
    )
    return lookup(
        oversize, truncated, ["activity_id", "column_name"], "left"
    ).selectExpr(
        "response_id",
        "column_name",
        "activity_id",
        "bigint(byte_count) AS byte_count",
        "stored_cut <=> true AS stored_cut",
    )


def find_rule_violations(stored: DataFrame) -> DataFrame:
    """Return one row for each data quality rule that a current activity violates."""
    arrays = array_compact(array(*ARRAY_COLUMNS))
    has_broken_array = exists(
        arrays, lambda text: strict_json.parse(text, strict_json.ANY_ARRAY).isNull()
    )
    activities = get_current_activities(
        stored,
        *"athlete_id start_date start_date_local utc_offset distance moving_time elapsed_time start".split(),
        (col("start_latlng") != "[]").alias("claims_position"),
        # Evaluate this before the shuffle to avoid shuffling the table's largest columns.
        has_broken_array.alias("has_broken_array"),
    )
    offset = times.wall_clock_seconds("start_date_local") - unix_seconds("start_date")
    rules = {
        "no_athlete": expr("athlete_id IS NULL"),
        "bad_start": expr("start_date IS NULL OR start_date_local IS NULL"),
        "bad_distance": expr("distance IS NULL OR distance < 0"),
        "bad_duration": expr(
            "(moving_time > 0 AND moving_time <= elapsed_time) IS NOT TRUE"
        ),
        "offset_mismatch": offset != col("utc_offset"),
        "bad_position": expr("claims_position AND start IS NULL"),
        "broken_array": col("has_broken_array"),
    }
    violations = array_compact(
        array(*(when(is_violated, rule) for rule, is_violated in rules.items()))
    )
    return activities.select(
        "activity_id", explode(violations).alias("rule"), "athlete_id", LOAD_TIME
    )
