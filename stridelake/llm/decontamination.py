"""Detect benchmark contamination in documents using SimHash over sliding windows. Uses only Spark SQL.

1. Slide item-length windows over every document, one word at a time. A window is pruned only if too few of its
   shingles occur in items of that length to reach the threshold, so pruning loses no matches. The scan checks
   shingles against a Bloom filter of at most 16 MB, and only documents with dense hits are joined to the items.
2. Compute a 64-bit SimHash of the shingles of each remaining window and each item.
3. Split fingerprints into four blocks. Two fingerprints within ``radius`` bits differ in at most ``radius // 4``
   bits of some block, so expanding the item blocks by that many bit flips and joining on blocks finds every pair.
4. Verify candidates using the exact weighted Jaccard similarity of their shingles.
"""

from collections.abc import Callable
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_position,
    array_size,
    bit_count,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    explode_outer,
    floor,
    from_json,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    lower,
    min_by,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from stridelake.llm.corpus import select_texts, exclude_documents, split_words
from stridelake.llm.simhash_dedup import simhash_agg
from stridelake.operators.keyed import broadcast_if_small, lookup
from stridelake.session import materialize

# Scripts written without spaces: Thai and Lao, Myanmar, Khmer, kana, and the Han blocks.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3005-\u30FF\uFF66-\uFF9F\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
# Matching must ignore case, punctuation and line breaks, so words are runs of letters and digits. In the scripts
# above, each character is a word.
_WORD_PATTERN = rf"[a-z[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_SCRIPT_RANGES}]]]+|[\p{{L}}\p{{M}}\p{{N}}]"
_BLOCKS, _BLOCK_BITS = 4, 16
# Items are prefiltered in tiers by shingle count, since a single hit is enough only for the shortest items.
_LENGTH_TIERS = (1, 4, 16)
_BLOOM_FILTER_WORD_BOUNDS = 1 << 12, 1 << 21


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 3,
    threshold: float = 0.6,
    radius: int = 15,
) -> DataFrame:
    """Return the best window for each matching document and item: ``doc_id``, ``item_id``, ``similarity``,
    Hamming ``distance``, and the window's ``first_word`` (zero-based) and ``n_words``.

    ``benchmark`` has ``item_id`` and ``text`` columns. A window matches if its fingerprint is within ``radius`` bits
    of the item's and its Jaccard similarity, weighted by shingle frequency, is at least ``threshold``.
    An exact copy has distance 0. By default, an item of 14 or more words still meets the threshold with any one word
    changed. Its distance is then about 15 at 14 words, 12 at 19 and 8 at 38; a radius of 19 finds nearly all of these.
    Ties in similarity go to the earliest window. Windows are truncated at the end of a document.

    An item shorter than a shingle is treated as one shingle and requires an exact match. Texts and items that are
    null or contain no words never match. Items with a null id are ignored, and items with duplicate ids are all
    searched for. Documents with a null id are ignored, and duplicate document ids are deduplicated by keeping the
    maximum text. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1 or not 0 <= radius < 64:
        raise ValueError("threshold must be above 0 and at most 1, and radius 0 to 63.")
    texts = select_texts(docs)
    items = materialize(_prepare_benchmark_items(benchmark, shingle_words))
    starts = _find_candidate_starts(texts, items, shingle_words, threshold)
    windows = materialize(_extract_windows(texts, starts))
    join_keys = ["length", "fingerprint"]
    fingerprints = materialize(_compute_fingerprints(windows, shingle_words))
    near_pairs = _match_within_radius(
        fingerprints.select(join_keys).distinct(),
        _compute_fingerprints(items.drop("tier"), shingle_words),
        radius,
    )
    candidates = _to_shingles(
        lookup(fingerprints, near_pairs, join_keys).join(
            windows, ["doc_id", "start", "length"]
        ),
        shingle_words,
    )

    item_shingles = _to_shingles(items, shingle_words).selectExpr(
        "item_id", "version", "shingles AS item_shingles"
    )
    shared_count = F.size(
        array_intersect(
            _number_occurrences(col("shingles")),
            _number_occurrences(col("item_shingles")),
        )
    )
    matches = (
        lookup(candidates, item_shingles, ["item_id", "version"])
        .withColumn("shared", shared_count)
        .withColumn(
            "similarity",
            col("shared")
            / (F.size("shingles") + F.size("item_shingles") - col("shared")),
        )
        .filter(col("similarity") >= threshold)
    )
    window = struct(
        "similarity", "distance", col("start").alias("first_word"), "n_words"
    )
    best_window = min_by(
        window, struct(-col("similarity"), "start", "length", "distance")
    )
    return (
        matches.groupBy("doc_id", "item_id")
        .agg(best_window.alias("best"))
        .select("doc_id", "item_id", "best.*")
    )


def mark_contaminated(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """Return one row per document: ``doc_id``, ``contaminated``, ``n_items`` and the benchmark ``matches``.

    See :func:`find_benchmark_items` for ``settings`` and the match fields.
    """
    matches = find_benchmark_items(docs, benchmark, **settings)
    matches_by_doc = matches.groupBy("doc_id").agg(
        sort_array(collect_list(struct(*matches.columns[1:]))).alias("matches")
    )
    return (
        select_texts(docs)
        .join(matches_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            col("matches").isNotNull().alias("contaminated"),
            coalesce(array_size("matches"), lit(0)).alias("n_items"),
            coalesce("matches", array()).alias("matches"),
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """Drop the documents matched by :func:`find_benchmark_items`, preserving all columns."""
    return exclude_documents(docs, find_benchmark_items(docs, benchmark, **settings))


def _tokenize(text: Column) -> Column:
    return split_words(lower(text), _WORD_PATTERN)


def _shingle(start: Column, shingle_words: int) -> Column:
    """Build the shingle at ``start`` in the row's ``words``. A text shorter than a shingle forms one shingle."""
    return concat_ws(
        " ", *(get("words", start + offset) for offset in range(shingle_words))
    )


def _shingle_starts(shingle_words: int) -> Column:
    return sequence(lit(0), _shingle_count(F.size("words"), shingle_words) - 1)


def _to_shingles(df: DataFrame, shingle_words: int) -> DataFrame:
    """Replace ``words`` with the word count ``n_words`` and the sorted ``shingles``."""
    shingles = sort_array(
        transform(
            _shingle_starts(shingle_words), lambda start: _shingle(start, shingle_words)
        )
    )
    return df.withColumns({"n_words": F.size("words"), "shingles": shingles}).drop(
        "words"
    )


def _compute_fingerprints(df: DataFrame, shingle_words: int) -> DataFrame:
    """Replace ``words`` with a SimHash ``fingerprint``. The other columns must uniquely identify each row."""
    shingles = df.withColumn("at", explode_outer(_shingle_starts(shingle_words)))
    hashed = shingles.withColumn("hash", xxhash64(_shingle(col("at"), shingle_words)))
    return hashed.groupBy(df.drop("words").columns).agg(
        simhash_agg(col("hash")).alias("fingerprint")
    )


def _shingle_count(length: Column, shingle_words: int) -> Column:
    """Return the number of shingles in a text of ``length`` words."""
    return greatest(length - shingle_words + 1, lit(1))


def _explode_shingle_hashes(df: DataFrame, shingle_words: int) -> DataFrame:
    """Emit one row per n-gram of ``width`` words (at most ``shingle_words``), with its position ``at`` and ``hash``."""
    last_start = F.size("words") - col("width")
    position = col("at")
    exploded = df.withColumn(
        "at", explode_outer(when(last_start >= 0, sequence(lit(0), last_start)))
    )
    word_cols = (
        when(col("width") > offset, get("words", position + offset))
        for offset in range(shingle_words)
    )
    return exploded.filter(position.isNotNull()).withColumn(
        "hash", xxhash64(*word_cols)
    )


def _number_occurrences(shingles: Column) -> Column:
    """Number the duplicates in a sorted array so that ``array_intersect`` computes a multiset intersection."""

    def add_occurrence_suffix(shingle: Column, i: Column) -> Column:
        suffixed = concat_ws("#", shingle, i - array_position(shingles, shingle))
        return when(shingle == get(shingles, i - 1), suffixed).otherwise(shingle)

    return transform(shingles, add_occurrence_suffix)


def _prepare_benchmark_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Tokenize and deduplicate items, adding ``version``, ``length`` in words and ``tier`` (the tier's minimum length)."""
    length = F.size("words")
    tier_min_lengths = [size + shingle_words - 1 for size in reversed(_LENGTH_TIERS)]
    tier = coalesce(
        *(when(length >= min_length, min_length) for min_length in tier_min_lengths),
        length,
    )
    tokenized = benchmark.filter(col("item_id").isNotNull()).select(
        "item_id", _tokenize(col("text")).alias("words")
    )
    distinct_items = tokenized.filter(length > 0).distinct()
    return distinct_items.withColumns(
        {"version": xxhash64("words"), "length": length, "tier": tier}
    )


def _build_bloom_filter(hashes: DataFrame) -> Callable[[Column], Column]:
    """Build a Bloom filter on the ``hash`` column and return its membership test, which may give false positives."""
    num_words = min(
        max(hashes.count(), _BLOOM_FILTER_WORD_BOUNDS[0]), _BLOOM_FILTER_WORD_BOUNDS[1]
    )

    def locate_bits(hash_col: Column) -> tuple[Column, Column]:
        shifts = (
            shiftright(hash_col, offset).bitwiseAND(63).cast("int")
            for offset in (40, 46, 52)
        )
        bits = (
            call_function("shiftleft", lit(1).cast("long"), shift) for shift in shifts
        )
        return pmod(hash_col, lit(num_words)).cast("int"), reduce(
            lambda acc, bit: acc.bitwiseOR(bit), bits
        )

    zero_words = hashes.sparkSession.range(num_words).select(
        col("id").cast("int"), lit(0)
    )
    word_masks = (
        hashes.select(*locate_bits(col("hash"))).union(zero_words).toDF("word", "bits")
    )
    word_masks = word_masks.groupBy("word").agg(bit_or("bits").alias("bits"))
    bitset = materialize(
        word_masks.agg(
            sort_array(collect_list(struct("word", "bits")))["bits"].alias("bits")
        )
    )

    def might_contain(hash_col: Column) -> Column:
        word_index, mask = locate_bits(hash_col)
        return get(bitset.scalar(), word_index).bitwiseAND(mask) == mask

    return might_contain


def _find_dense_hits(
    texts: DataFrame, item_hashes: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return Bloom filter hits (``doc_id``, position ``at``, ``hash``) for documents with hits dense enough to match.

    A matching window has at least ``min_hits`` hits, and at most (1 - threshold) / (2 * threshold) misses per hit. So
    some ``min_hits`` consecutive hits span no more misses than are allowed for ``2 * min_hits - 1`` hits.
    """
    tiers = [tier for (tier,) in item_hashes.select("tier").distinct().collect()]
    widths = sorted({min(tier, shingle_words) for tier in tiers})
    might_contain = _build_bloom_filter(
        item_hashes.select(explode(array("hash", "in_any_tier")).alias("hash"))
    )
    tokenized = texts.select("doc_id", _tokenize(col("text")).alias("words"))
    hits = (
        _explode_shingle_hashes(
            tokenized.withColumn("width", explode(lit(widths).cast("array<int>"))),
            shingle_words,
        )
        # A plain filter would recompute the hash each time the predicate references it.
        .withColumn(
            "tier",
            explode_outer(
                when(might_contain(col("hash")), lit(tiers).cast("array<int>"))
            ),
        )
        .withColumn("hash", xxhash64("hash", "tier"))
        .filter(col("tier").isNotNull() & might_contain(col("hash")))
        .groupBy("doc_id", "tier")
        .agg(sort_array(collect_list(struct("at", "hash"))).alias("hits"))
    )
    min_hits = _min_shared_shingles(col("tier"), shingle_words, threshold)
    max_span = (
        min_hits
        - 1
        + floor((2 * min_hits - 1) * (1 - threshold) / (2 * threshold) + 1e-9)
    )
    dense_hits = F.filter(
        "hits",
        lambda hit, i: get("hits", i + min_hits - 1)["at"] - hit["at"] <= max_span,
    )
    return hits.filter(F.size(dense_hits) > 0).select("doc_id", inline("hits"))


def _min_shared_shingles(
    length: Column, shingle_words: int, threshold: float
) -> Column:
    """Return the minimum number of shingles a match must share with an item of ``length`` words."""
    return greatest(
        ceil(_shingle_count(length, shingle_words) * threshold - 1e-9), lit(1)
    ).cast("int")


def _find_candidate_starts(
    texts: DataFrame, items: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Find start ranges (``first`` to ``last``) of windows that share enough shingles with items of their ``length``."""
    hashed = _explode_shingle_hashes(
        items.withColumn("width", least("length", lit(shingle_words))), shingle_words
    )
    item_hashes = hashed.selectExpr(
        "xxhash64(hash, tier) AS hash", "hash AS in_any_tier", "tier", "length"
    )
    item_hashes = materialize(item_hashes.distinct())
    hits = lookup(
        _find_dense_hits(texts, item_hashes, shingle_words, threshold),
        item_hashes.select("hash", "length"),
        ["hash"],
    )
    # Each window is assigned to its first hit and must extend to the last required hit.
    min_hits = _min_shared_shingles(col("length"), shingle_words, threshold)
    num_shingles = _shingle_count(col("length"), shingle_words)
    window_spec = Window.partitionBy("doc_id", "length").orderBy("at")
    ranked = hits.select(
        "doc_id",
        "length",
        "at",
        row_number().over(window_spec).alias("rank"),
        lag("at", 1, -1).over(window_spec).alias("previous"),
    )
    last_required_hits = ranked.select(
        "doc_id",
        "length",
        (col("rank") - min_hits + 1).alias("rank"),
        col("at").alias("reach"),
    )
    earliest_start = greatest(col("previous") + 1, col("reach") - num_shingles + 1)
    starts = ranked.join(last_required_hits, ["doc_id", "length", "rank"]).filter(
        earliest_start <= col("at")
    )
    return materialize(
        starts.select(
            "doc_id", earliest_start.alias("first"), col("at").alias("last"), "length"
        )
    )


def _extract_windows(texts: DataFrame, starts: DataFrame) -> DataFrame:
    """Return each window's ``doc_id``, ``start``, ``length`` and ``words``, retokenizing only candidate documents.

    Each window gets its own row. The windows of a page that quotes a whole benchmark total about a hundred times
    the size of the page, which is too large for a single row.
    """
    starts_by_doc = starts.groupBy("doc_id").agg(
        collect_list(struct("first", "last", "length")).alias("windows")
    )
    candidate_docs = texts.join(
        broadcast_if_small(starts_by_doc, made_from=starts), "doc_id"
    )
    return (
        candidate_docs.select(
            "doc_id", _tokenize(col("text")).alias("words"), "windows"
        )
        .select("doc_id", "words", inline("windows"))
        .withColumn("start", explode(sequence("first", "last")))
        .select(
            "doc_id",
            "start",
            "length",
            F.slice("words", col("start") + 1, col("length")).alias("words"),
        )
    )


def _split_fingerprint(fingerprint: Column) -> Column:
    mask = (1 << _BLOCK_BITS) - 1
    return array(
        *(
            shiftright(fingerprint, block * _BLOCK_BITS).bitwiseAND(mask)
            for block in range(_BLOCKS)
        )
    )


def _match_within_radius(
    fingerprints: DataFrame, items: DataFrame, radius: int
) -> DataFrame:
    """Join each ``fingerprint`` to the items of the same ``length`` whose Hamming ``distance`` is within ``radius``."""
    max_block_errors = radius // _BLOCKS
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n in range(max_block_errors + 1)
        for bits in combinations(range(_BLOCK_BITS), n)
    ]
    exploded_blocks = posexplode(_split_fingerprint(col("fingerprint"))).alias(
        "block", "bits"
    )
    index = (
        items.select(
            "item_id",
            "version",
            "length",
            col("fingerprint").alias("item_fingerprint"),
            exploded_blocks,
        )
        .withColumn("flip", explode(from_json(lit(str(flip_masks)), "array<bigint>")))
        .withColumn("bits", col("bits").bitwiseXOR(col("flip")))
        .drop("flip")
    )
    diff_bits = col("fingerprint").bitwiseXOR(col("item_fingerprint"))
    first_matching_block = (
        array_position(
            transform(
                _split_fingerprint(diff_bits),
                lambda x: bit_count(x) <= max_block_errors,
            ),
            True,
        )
        - 1
    )
    # The index is thousands of times larger than Spark estimates, so it must not be broadcast.
    return (
        lookup(
            fingerprints.select("*", exploded_blocks),
            index.hint("merge"),
            ["length", "block", "bits"],
        )
        .withColumn("distance", bit_count(diff_bits))
        .filter((col("distance") <= radius) & (col("block") == first_matching_block))
        .select("length", "fingerprint", "item_id", "version", "distance")
    )
