"""Deduplicate multi-line passages using sliding windows of consecutive lines. Uses only Spark SQL."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode_outer,
    flatten,
    get,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from stridelake.llm.corpus import select_texts, mark_later_occurrences


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Return one row per document: ``doc_id``, ``n_lines``, ``n_removed``, ``removed`` and the deduplicated ``text``.

    Lines are split on line feeds. A window is ``window_lines`` consecutive non-blank lines, trimmed of whitespace
    and compared by a 128-bit hash. Any window that also occurs earlier, in a document with a smaller id or in the
    same document, is removed along with any blank lines inside it. Duplicates are detected on the original input,
    before any removal. ``removed`` lists the merged line ranges, 0-based and end-exclusive.

    A null or empty text has no lines and is returned empty. Rows with a null id are dropped, and duplicate ids
    keep their lexicographically greatest text. Other columns are ignored. Empty input returns no rows.
    """
    texts = select_texts(docs)
    position_cols = ["doc_id", "start"]
    duplicates = mark_later_occurrences(
        _hash_line_windows(texts, window_lines),
        ["high", "low"],
        position_cols,
        salt_by=position_cols,
    ).filter("later")
    windows_by_doc = duplicates.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("windows")
    )
    spans = windows_by_doc.select("doc_id", _merged(col("windows")).alias("removed"))

    lines, removed = col("lines"), col("removed")
    joined = texts.join(spans.hint("merge"), "doc_id", "left").select(
        "doc_id",
        "text",
        _split_lines(col("text")).alias("lines"),
        coalesce(removed, array()).alias("removed"),
    )
    retained_slices = zip_with(
        array_prepend(removed["end"], 0),
        array_append(removed["start"], size(lines)),
        lambda start, end: F.slice(lines, start + 1, end - start),
    )
    return joined.select(
        "doc_id",
        size(lines).cast("long").alias("n_lines"),
        aggregate(
            removed,
            lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        ).alias("n_removed"),
        removed,
        when(size(removed) == 0, col("text"))
        .otherwise(array_join(flatten(retained_slices), "\n"))
        .alias("text"),
    )


def _split_lines(text: Column) -> Column:
    return when(text == "", array()).otherwise(split(text, "\n"))


def _hash_line_windows(texts: DataFrame, window_lines: int) -> DataFrame:
    """Return each window's hash, as two 64-bit halves, and the line range it covers."""
    numbered_lines = transform(
        _split_lines(col("text")),
        lambda line, number: struct(
            number.alias("number"), btrim(line, lit(" \t\x0b\x0c\r")).alias("line")
        ),
    )
    non_blank = texts.select(
        "doc_id",
        F.filter(numbered_lines, lambda entry: entry["line"] != "").alias("filled"),
    )
    n_windows = size("filled") - window_lines + 1
    starts = explode_outer(when(n_windows > 0, sequence(lit(0), n_windows - 1)))
    entries = [get("filled", col("at") + offset) for offset in range(window_lines)]
    content = concat_ws("\n", *(entry["line"] for entry in entries))
    return (
        non_blank.select("doc_id", "filled", starts.alias("at"))
        .filter(col("at").isNotNull())
        .select(
            xxhash64(content).alias("high"),
            xxhash64(lit(1), content).alias("low"),
            "doc_id",
            entries[0]["number"].alias("start"),
            (entries[-1]["number"] + 1).alias("end"),
        )
    )


def _merged(windows: Column) -> Column:
    """Merge sorted windows that overlap or are adjacent. Assumes that a later start implies a later end."""
    span_starts = F.filter(
        windows,
        lambda window, i: (i == 0) | (window["start"] > get(windows, i - 1)["end"]),
    )
    last_index = size(windows) - 1
    span_ends = F.filter(
        windows,
        lambda window, i: (i == last_index)
        | (get(windows, i + 1)["start"] > window["end"]),
    )
    return zip_with(
        span_starts,
        span_ends,
        lambda a, b: struct(a["start"].alias("start"), b["end"].alias("end")),
    )
