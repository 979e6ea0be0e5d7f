"""Full-text search over activity names and descriptions, using an inverted index and BM25 scoring."""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    length,
    lit,
    log1p,
    lower,
    octet_length,
    regexp_extract_all,
    size,
    when,
)

from stridelake.curation.activities import get_current_activities
from stridelake.session import materialize

# Standard BM25 parameters: term frequency saturation (k1) and document length normalization (b).
SATURATION, LENGTH_WEIGHT = 1.2, 0.75

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def tokenize(text: Column) -> Column:
    """Split text into lowercase, NFC-normalized tokens of letters, marks and numbers. Null yields no tokens.

    Spark has no built-in Unicode normalization, so a Python UDF handles it for non-ASCII texts only.
    """
    non_ascii_bytes = when(octet_length(text) > length(text), text.cast("binary"))
    normalized = coalesce(
        arrow_udf(_normalize_texts, "string")(non_ascii_bytes), lower(text), lit("")
    )
    return regexp_extract_all(normalized, lit(_WORD_PATTERN), 0)


def _normalize_texts(texts: pa.Array) -> pa.Array:
    normalized = (
        text and unicodedata.normalize("NFC", text.decode(errors="replace"))
        for text in texts.to_pylist()
    )
    return pa.array([text and text.lower() for text in normalized], pa.string())


@dataclass(frozen=True)
class ActivityIndex:
    """Inverted index stored as Parquet in ``path``: ``postings`` (sorted by word), ``activities`` and ``totals``."""

    spark: SparkSession
    path: str

    def write(self, bronze: DataFrame) -> None:
        """Index the latest record of each activity. Fails if the index already exists."""
        activities = get_current_activities(bronze, "athlete_id", "name", "description")
        tokens = concat(tokenize(col("name")), tokenize(col("description"))).alias(
            "words"
        )
        tokenized = materialize(
            activities.select("activity_id", "athlete_id", "name", tokens)
        ).filter("size(words) > 0")
        postings = (
            tokenized.select(
                size("words").alias("length"),
                "activity_id",
                explode("words").alias("word"),
            )
            .groupBy("word", "activity_id", "length")
            .agg(count("*").alias("occurrences"))
        )
        # Sort by word to enable file skipping, and by activity to spread frequent words across partitions.
        postings.orderBy("word", "activity_id").write.parquet(f"{self.path}/postings")
        tokenized.drop("words").write.parquet(f"{self.path}/activities")
        corpus_stats = tokenized.agg(
            count("*").alias("activities"), avg(size("words")).alias("mean_length")
        )
        corpus_stats.write.parquet(f"{self.path}/totals")

    def search(self, queries: Sequence[str]) -> DataFrame:
        """Return the activities that contain all terms of each ``search_text``, with a BM25 ``score``.

        A query with no terms matches nothing. Queries are broadcast, but data that grows with the index is not.
        """
        query_df = self.spark.createDataFrame(
            pa.table({"search_text": pa.array(set(queries), pa.string())})
        )
        tokenized = query_df.select(
            "search_text", array_distinct(tokenize(col("search_text"))).alias("words")
        ).toArrow()
        query_terms = self.spark.createDataFrame(tokenized).select(
            "search_text", size("words").alias("needed"), explode("words").alias("word")
        )
        postings = self._read("postings").filter(
            col("word").isin(list(set().union(*tokenized["words"].to_pylist())))
        )
        doc_frequencies = postings.groupBy("word").agg(count("*").alias("holders"))

        doc_count, mean_length = self._read("totals").first()
        idf = log1p((doc_count - col("holders") + 0.5) / (col("holders") + 0.5))
        length_norm = SATURATION * (
            1 - LENGTH_WEIGHT + LENGTH_WEIGHT * col("length") / (mean_length or 1)
        )
        term_score = (
            idf
            * (SATURATION + 1)
            * col("occurrences")
            / (col("occurrences") + length_norm)
        )
        return (
            postings.join(broadcast(query_terms.join(doc_frequencies, "word")), "word")
            .groupBy("search_text", "needed", "activity_id")
            .agg(count("*").alias("held"), F.sum(term_score).alias("score"))
            .filter("held = needed")
            .join(self._read("activities"), "activity_id")
            .select("search_text", "activity_id", "athlete_id", "name", "score")
        )

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{table}")
