"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output of
the previous stage. All stages except the last return complete rows with the input schema. Every stage drops rows
with a null id, deduplicates by id (keeping the row with the greatest text), reads texts without truncation, passes
extra columns through regardless of their names, and returns empty output for empty input.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stridelake.llm import decontamination, exact_dedup, jobs, language, simhash_dedup
from stridelake.session import output_folder


def filter_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep documents written in one of ``languages``, which defaults to all labels in the ``lang`` column.

    A text is dropped if it is null, contains no letters, scores below 0.5, or does not resemble its language's
    training data (e.g. other scripts or gibberish). A higher threshold would also drop valid documents that quote
    a passage in another language. If there are no labels, only texts without letters are dropped.
    """
    return language.filter_by_language(
        docs, jobs.fit_language_model(docs), languages, min_score=0.5
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id. Null text is treated as empty."""
    return exact_dedup.drop_duplicates(docs, keep="largest", fold_case=True)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of SimHash near-duplicates. Texts without words form one cluster."""
    return simhash_dedup.drop_near_duplicates(
        docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``. Null and empty texts never match."""
    return decontamination.drop_contaminated(
        docs, jobs.read_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence. A null or empty text yields only its end token."""
    # Earlier stages have grown the executor heaps, so the tokenizer has less memory than in a standalone run.
    return jobs.build_packing_plan(docs, cached_words=150_000)


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final output, read back from storage.

    Each stage writes Parquet to ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
    ``languages`` selects the languages that the first stage keeps.
    """
    output_path = output_folder(spark, output_dir)
    docs = jobs.read_table(spark, sf_dir)
    for name, stage in STAGES:
        stage_kwargs = {"languages": languages} if stage is filter_languages else {}
        stage(spark, docs, sf_dir, **stage_kwargs).write.parquet(
            f"{output_path}/{name}"
        )
        docs = spark.read.parquet(f"{output_path}/{name}")
    return docs
