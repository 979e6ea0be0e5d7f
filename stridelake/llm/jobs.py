"""Jobs that run the operators on a data directory, using the settings the corpus is built with.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality), ``benchmark`` (item_id, text),
``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html), each as ``NAME.parquet``. Jobs that rewrite
texts report digests; the operators return the texts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    get,
    lit,
    lower,
    lpad,
    posexplode,
    sha2,
    size,
)

from stridelake.llm import (
    decontamination,
    exact_dedup,
    language,
    lexical_search,
    line_dedup,
    packing,
    quality,
    simhash_dedup,
    substring_dedup,
    suffix_dedup,
    token_counts,
    warc,
    whitening,
)
from stridelake.llm.corpus import assign_fold
from stridelake.llm.tokens import CACHED_WORDS
from stridelake.session import output_folder

CONTEXT_TOKENS = 4096
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
MIN_QUALITY = 0.3


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def dedup_word_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans of 20 or more words and return each document's counts and remaining-text digest."""
    deduped = substring_dedup.remove_repeated_windows(
        read_table(spark, data_dir), window_words=20
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a model trained on positive labels, holding out 20% for evaluation."""
    is_holdout = assign_fold(col("doc_id"), 5) == 0
    styles = quality.build_style_table(read_table(spark, data_dir))
    positives = read_table(spark, data_dir, "labels").filter(
        (col("quality") == 1) & ~is_holdout
    )
    scores = quality.score_quality(
        styles, quality.train_quality_model(styles.filter(~is_holdout), positives)
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int")
    return scores.select(
        "doc_id", is_holdout.alias("held_out"), "score", predicted.alias("predicted")
    )


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans of three or more lines from every document."""
    return line_dedup.remove_repeated_lines(read_table(spark, data_dir), window_lines=3)


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of document token counts, with how much of the corpus each context length would retain."""
    return token_counts.length_histogram(read_table(spark, data_dir))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document for benchmark contamination and report the matching items and their positions."""
    return decontamination.mark_contaminated(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document piece a position in a 4,096-token sequence."""
    return build_packing_plan(read_table(spark, data_dir))


def build_packing_plan(docs: DataFrame, cached_words: int = CACHED_WORDS) -> DataFrame:
    """Split ``docs`` into pieces and pack them, replacing their token ids with a checksum."""
    pieces = packing.split_into_pieces(
        docs, CONTEXT_TOKENS, end_id=1, cached_words=cached_words
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), CONTEXT_TOKENS
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the labelled ones, holding out 25% for evaluation."""
    docs = read_table(spark, data_dir)
    predictions = language.identify_languages(docs, fit_language_model(docs))
    return predictions.select(
        "doc_id", _is_language_holdout().alias("held_out"), "lang_pred", "score"
    )


def fit_language_model(docs: DataFrame) -> language.LanguageModel:
    return language.train_language_model(docs.filter(~_is_language_holdout()))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its connected component of near duplicates."""
    groups = simhash_dedup.near_duplicate_groups(
        read_table(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def group_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to its canonical copy: the exact duplicate with the largest id, ignoring ASCII case."""
    return exact_dedup.mark_duplicates(
        read_table(spark, data_dir), keep="largest", fold_case=True
    )


def dedup_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 50 or more bytes found in an earlier document and return counts and a digest of the rest."""
    deduped = suffix_dedup.remove_repeated_bytes(
        read_table(spark, data_dir), min_length=50
    )
    n_spans = size("removed").cast("long").alias("n_spans")
    return deduped.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("kept", 256).alias("kept_sha256"),
    )


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten each valid vector on the top four principal components and report their explained variance ratios."""
    embeddings = read_table(spark, data_dir, "embeddings")
    model = whitening.fit_whitening(embeddings, components=4)
    exploded = whitening.whiten(embeddings, model).select(
        "vec_id", "deviation", posexplode("whitened")
    )
    return exploded.select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(model.n).cast("long").alias("n"),
        "deviation",
        col("col").alias("whitened"),
        get(lit(model.explained.tolist()).cast("array<double>"), "pos").alias(
            "explained"
        ),
        lit(model.identity_error).alias("identity_error"),
    )


def rank_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 matching documents for each benchmark item."""
    return lexical_search.search(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark"), top=20
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files with deduplicated payloads, then read them back and return a page catalog."""
    path = f"{output_folder(spark, output_dir)}/archives"
    warc.write_archives(read_table(spark, data_dir, "pages"), path)
    return warc.build_catalog(warc.read_archives(spark, path, payloads=False)).drop(
        "archive", "offset", "length"
    )


def _is_language_holdout() -> Column:
    return assign_fold(col("doc_id"), 4) == 2
