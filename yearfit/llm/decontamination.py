"""Benchmark contamination detection with SimHash, using only built-in DataFrame functions.

Each item is compared with sliding *windows* of a document that have the same shingle count. Both get a 64-bit SimHash
(Charikar, 2002). Multi-index hashing (Norouzi, Punjani and Fleet, 2012) finds every item within a Hamming radius
of a window: such fingerprints differ in at most ``radius // NUM_BLOCKS`` bits of at least one block, and the index
stores each block of each item with all its variants within that distance. Candidates are then verified by exact
weighted Jaccard similarity. Shingles are weighted by length, so runs of short function words contribute little.

Fingerprinting every window of every size would cost hundreds of times as much as the scan. However, a window that
reaches the threshold must contain one of the item's *anchors*, a set of shingles whose total weight exceeds what a
match may be missing. Only windows containing an anchor are generated, with no loss of recall. The texts are scanned
once per shingle width and are never shuffled, provided the anchors are small enough to broadcast. Regions repeated
across documents are deduplicated, and their windows are fingerprinted and verified in the task that generates them.
"""

from functools import reduce
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    array_remove,
    array_sort,
    array_union,
    bit_count,
    broadcast,
    ceil,
    col,
    concat,
    concat_ws,
    explode,
    floor,
    from_json,
    greatest,
    least,
    length,
    lit,
    lower,
    md5,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from yearfit.llm.batches import text_or_empty
from yearfit.llm.tables import exclude_ids
from yearfit.operators.small import broadcast_if_small
from yearfit.session import checkpoint, scratch_space, write_table

NUM_BLOCKS = 6

# Longer items are split into consecutive passages of at most this many shingles; a match on any passage is a leak.
MAX_PASSAGE_SHINGLES = 256

# Benchmark-side tables are broadcast up to this many 8-byte values; larger ones use a shuffle join.
MAX_BROADCAST_VALUES = 4_000_000

# Target number of shingles across all windows generated by one task.
TASK_SHINGLES = 2**21

# A shingle's code is its hash with its weight in the low bits. Together with the passage length limit, this cap
# keeps a window's total weight within one of the four 16-bit counters packed into a long.
_MAX_WEIGHT = 127
_COUNTER_BITS = 16
_COUNTER_ONES = 0x0001_0001_0001_0001

# Matches one character of a script written without spaces, plus its combining marks. Signs shared by Hiragana and
# Katakana belong to neither script, so they are listed explicitly. All of these lie above U+0DFF, and checking that
# first avoids the slow script lookup for other text.
_UNSPACED_SCRIPTS = "Han Hiragana Katakana Bopomofo Yi Thai Lao Khmer Myanmar Tai_Tham New_Tai_Lue Javanese Balinese"
_UNSPACED_CHAR_PATTERN = r"([[^\x00-෿]&&[%sーｰﾞﾟ]]\p{M}*)" % "".join(
    rf"\p{{Is{script}}}" for script in _UNSPACED_SCRIPTS.split()
)

_BLOCK_BOUNDS = list(
    pairwise(64 * block // NUM_BLOCKS for block in range(NUM_BLOCKS + 1))
)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    radius: int = 17,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id, text``) found in it, omitting clean documents.

    The output has the document id, ``item_id``, and the ``similarity``, ``hamming`` distance, ``first_word`` and
    ``n_words`` of the most similar window (the earliest on ties). Words are lowercased runs of letters and digits,
    or single characters in scripts without spaces, and a shingle is ``width`` consecutive words. The default
    ``radius`` gives 99% recall for windows right at the default ``threshold``, and a verbatim item is always found.

    An item with fewer than ``width`` words is a single shingle, so it matches wherever its words appear consecutively,
    however common they are. Each distinct length of such items requires a separate scan.

    Texts are never truncated. A null text, or one without words, matches nothing on either side. Rows with the same
    id, including null, are reported as one. Other columns are ignored, and the result is empty if either input is
    empty.
    """
    if not 0 < threshold <= 1 or width < 1 or radius < 0:
        raise ValueError(
            "the threshold must be above 0 and at most 1, the width positive and the radius at least 0"
        )
    texts = docs.select(
        col(id_column).alias("id"), _tokenize(text_column).alias("words")
    )
    items = benchmark.select("item_id", _tokenize("text").alias("words"))
    item_width = least(F.size("words"), lit(width))
    widths = sorted(
        w for (w,) in items.select(item_width).distinct().collect() if w
    ) or [width]
    with scratch_space(docs.sparkSession) as output_path:
        matches_by_width = [
            _search(texts, items.filter(item_width == w), threshold, w, radius)
            for w in widths
        ]
        windows = reduce(lambda acc, df: acc.union(df), matches_by_width)
        leaks = windows.groupBy("id", "item_id").agg(F.min("window").alias("best"))
        report = leaks.select(
            col("id").alias(id_column),
            "item_id",
            (-col("best.rank")).alias("similarity"),
            "best.hamming",
            col("best.start").alias("first_word"),
            "best.n_words",
        )
        return write_table(report, output_path)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", **options
) -> DataFrame:
    """Drop documents that contain a benchmark item. ``options`` are passed to ``find_leaks``."""
    return exclude_ids(
        docs, find_leaks(docs, benchmark, id_column=id_column, **options), id_column
    )


def weighted_jaccard(shingles: Column, other_shingles: Column) -> Column:
    """Return the weight of the intersection of two shingle arrays divided by the weight of their union."""
    return _total_weight(array_intersect(shingles, other_shingles)) / _total_weight(
        array_union(shingles, other_shingles)
    )


def with_simhash(df: DataFrame) -> DataFrame:
    """Add a SimHash ``fingerprint`` column computed from ``shingles``. Input rows must be distinct.

    A bit is set if the shingles whose hash has that bit outweigh those whose hash does not. Votes are summed with an
    aggregation, which is compiled, rather than with higher-order functions, which are interpreted.
    """
    shingle_hash = col("hash")
    weight = col("weight")
    sign_bit = -(2**63)
    # The bias makes a majority carry into a counter's top bit. For the highest counter that is the long's sign bit,
    # so it starts flipped to prevent the sum from overflowing.
    bias = (
        (2 ** (_COUNTER_BITS - 1) - 1 - shiftright(F.sum(weight), 1)) * _COUNTER_ONES
    ).bitwiseXOR(sign_bit)

    def majority_bits(bit_offset: int) -> Column:
        votes = F.sum(
            shiftrightunsigned(shingle_hash, bit_offset).bitwiseAND(_COUNTER_ONES)
            * weight
        )
        majorities = shiftrightunsigned(
            (bias + votes).bitwiseXOR(sign_bit), _COUNTER_BITS - 1
        )
        return shiftleft(majorities.bitwiseAND(_COUNTER_ONES), bit_offset)

    return (
        df.withColumn("code", explode("shingles"))
        .withColumns({"hash": xxhash64("code"), "weight": _shingle_weight(col("code"))})
        .groupBy(df.columns)
        .agg(
            reduce(
                lambda acc, bits: acc.bitwiseOR(bits),
                map(majority_bits, range(_COUNTER_BITS)),
            ).alias("fingerprint")
        )
    )


def _search(
    texts: DataFrame, items: DataFrame, threshold: float, width: int, radius: int
) -> DataFrame:
    """Return ``id, item_id, window`` for each text region that matches an item, using ``width``-word shingles."""
    passages = checkpoint(_split_passages(items, width))
    index = broadcast_if_small(
        checkpoint(_build_block_index(passages, radius // NUM_BLOCKS)),
        MAX_BROADCAST_VALUES // 4,
    )
    regions = checkpoint(
        _candidate_regions(
            texts, checkpoint(_select_anchors(passages, threshold)), width
        )
    )
    candidates = _join_within_radius(
        _windows(_deduplicate_regions(regions), width), index, radius
    )
    matches = checkpoint(_best_windows(candidates, passages, threshold))
    doc_matches = regions.join(
        broadcast_if_small(matches, MAX_BROADCAST_VALUES // 8), "region"
    )
    window = col("best").withField("start", col("offset") + col("best.start"))
    return doc_matches.select(
        "id",
        "item_id",
        window.withField("n_words", col("best.size") + width - 1).alias("window"),
    )


def _tokenize(text: str) -> Column:
    spaced_text = regexp_replace(
        lower(text_or_empty(text)), _UNSPACED_CHAR_PATTERN, " $1 "
    )
    return array_remove(split(spaced_text, r"[^\p{L}\p{M}\p{N}]+"), "")


def _shingle_words(start: Column, width: int) -> list[Column]:
    return [col("words")[start + offset] for offset in range(width)]


def _shingle_hash(start: Column, width: int) -> Column:
    return xxhash64(*_shingle_words(start, width)).bitwiseAND(~_MAX_WEIGHT)


def _shingle_starts(width: int) -> Column:
    """Return the start index of each shingle in ``words``, or null if there are none."""
    return when(F.size("words") >= width, sequence(lit(0), F.size("words") - width))


def _shingle_codes(width: int) -> Column:
    def encode_shingle(start: Column) -> Column:
        weight = least(length(concat(*_shingle_words(start, width))), lit(_MAX_WEIGHT))
        return _shingle_hash(start, width).bitwiseOR(weight)

    return transform(_shingle_starts(width), encode_shingle)


def _shingle_weight(code: Column) -> Column:
    return code.bitwiseAND(_MAX_WEIGHT)


def _total_weight(shingles: Column) -> Column:
    return aggregate(
        shingles, lit(0).cast("bigint"), lambda acc, code: acc + _shingle_weight(code)
    )


def _split_passages(items: DataFrame, width: int) -> DataFrame:
    """Return the items as ``passage, item_id, size, shingles, fingerprint`` rows, splitting long items evenly."""
    encoded = items.select("item_id", _shingle_codes(width).alias("codes"))
    n_shingles = F.size("codes").cast("bigint")
    chunk = col("piece")
    n_chunks = ceil(n_shingles / MAX_PASSAGE_SHINGLES)
    start, stop = (
        floor(n_shingles * i / n_chunks).cast("int") for i in (chunk, chunk + 1)
    )
    passages = encoded.select(
        "*",
        explode(when(n_shingles > 0, sequence(lit(0), n_chunks - 1))).alias("piece"),
    ).select(
        "item_id",
        (stop - start).alias("size"),
        array_distinct(F.slice("codes", start + 1, stop - start)).alias("shingles"),
    )
    return with_simhash(passages.distinct()).withColumn(
        "passage", monotonically_increasing_id()
    )


def _select_anchors(passages: DataFrame, threshold: float) -> DataFrame:
    """Select ``hash, size`` of each passage's highest-weight shingles until the rest cannot reach the threshold."""
    by_weight_desc = array_sort(
        "shingles",
        lambda left, right: (_shingle_weight(right) - _shingle_weight(left)).cast(
            "int"
        ),
    )
    ranked = passages.select(
        "size",
        by_weight_desc.alias("codes"),
        _total_weight(col("shingles")).alias("total"),
    )

    def is_anchor(_: Column, position: Column) -> Column:
        return (
            _total_weight(F.slice("codes", position + 1, MAX_PASSAGE_SHINGLES))
            / col("total")
            >= threshold
        )

    anchors = ranked.select("size", explode(F.filter("codes", is_anchor)).alias("code"))
    return anchors.select(
        col("code").bitwiseAND(~_MAX_WEIGHT).alias("hash"), "size"
    ).distinct()


def _candidate_regions(texts: DataFrame, anchors: DataFrame, width: int) -> DataFrame:
    """Extract the words around each span of anchor hits, with their ``offset`` and ``first`` and ``last`` hit positions.

    Identical regions share a ``region`` key. If the anchors are too large to broadcast, only hashes and positions go
    through the anchor join, and the words are joined back afterwards.
    """
    position, size = col("place"), col("size")
    keyed = texts.withColumn("row", xxhash64("id", "words"))
    hashed = keyed.withColumn("place", explode(_shingle_starts(width))).withColumn(
        "hash", _shingle_hash(position, width)
    )
    if anchors.count() <= MAX_BROADCAST_VALUES // 2:
        hits = hashed.join(broadcast(anchors), "hash")
    else:
        hits = (
            hashed.join(anchors, "hash")
            .select("row", "place", "size")
            .distinct()
            .join(keyed, "row")
        )
    offset = greatest(position - position % size - size + 1, lit(0))
    region_text = array_join(F.slice("words", offset + 1, 3 * size + width - 3), " ")
    regions = hits.groupBy(
        "id", "size", offset.alias("offset"), region_text.alias("around")
    ).agg(
        F.min(position - offset).alias("first"), F.max(position - offset).alias("last")
    )
    return regions.withColumn(
        "region", unhex(md5(concat_ws(" ", "size", "first", "last", "around")))
    )


def _deduplicate_regions(regions: DataFrame) -> DataFrame:
    """Deduplicate regions and repartition by ``region`` so that grouping their windows needs no shuffle.

    A region expands to many times its size in windows, so the partition count is based on the windows' shingle
    count rather than on the regions' size in bytes.
    """
    unique_regions = checkpoint(regions.drop("id", "offset").distinct())
    size = col("size")
    n_shingles = (
        unique_regions.agg(F.sum(size * (size + col("last") - col("first")))).first()[0]
        or 0
    )
    return unique_regions.repartition(1 + n_shingles // TASK_SHINGLES, "region")


def _windows(regions: DataFrame, width: int) -> DataFrame:
    """Generate every full window containing an anchor for its size. A text shorter than the item is one window."""
    size, start = col("size"), col("start")
    encoded = regions.withColumn("words", split("around", " ")).withColumn(
        "codes", _shingle_codes(width)
    )
    max_start = greatest(least("last", F.size("codes") - size), lit(0))
    min_start = least(greatest(col("first") - size + 1, lit(0)), max_start)
    shingles = array_distinct(F.slice("codes", start + 1, size)).alias("shingles")
    windows = encoded.withColumn("start", explode(sequence(min_start, max_start)))
    return with_simhash(windows.select("region", "size", "start", shingles))


def _fingerprint_blocks(fingerprint: Column) -> list[Column]:
    return [
        shiftrightunsigned(fingerprint, low).bitwiseAND(2 ** (high - low) - 1)
        for low, high in _BLOCK_BOUNDS
    ]


def _build_block_index(passages: DataFrame, max_flips: int) -> DataFrame:
    """Index each block of each passage's fingerprint under every variant with up to ``max_flips`` bits flipped."""
    masks = [
        [
            sum(1 << bit for bit in bits)
            for n in range(max_flips + 1)
            for bits in combinations(range(high - low), n)
        ]
        for low, high in _BLOCK_BOUNDS
    ]
    block_masks = from_json(lit(str(masks)), "array<array<bigint>>")[col("block")]
    blocks = passages.select(
        "*",
        posexplode(array(*_fingerprint_blocks(col("fingerprint")))).alias(
            "block", "bits"
        ),
    )
    return blocks.withColumn("mask", explode(block_masks)).select(
        _index_key(col("bits").bitwiseXOR(col("mask"))),
        "passage",
        col("fingerprint").alias("item_fingerprint"),
    )


def _index_key(bits: Column) -> Column:
    return (
        (bits * NUM_BLOCKS + col("block")) * (MAX_PASSAGE_SHINGLES + 1) + col("size")
    ).alias("key")


def _join_within_radius(windows: DataFrame, index: DataFrame, radius: int) -> DataFrame:
    """Join windows to same-size passages within ``radius``, emitting each pair only for its first matching block."""
    probes = windows.select(
        "*",
        posexplode(array(*_fingerprint_blocks(col("fingerprint")))).alias(
            "block", "bits"
        ),
    )
    diff_bits = col("fingerprint").bitwiseXOR(col("item_fingerprint"))
    block_matches = array(
        *[
            bit_count(bits) <= radius // NUM_BLOCKS
            for bits in _fingerprint_blocks(diff_bits)
        ]
    )
    return (
        probes.select("*", _index_key(col("bits")))
        .join(index, "key")
        .withColumn("hamming", bit_count(diff_bits))
        .filter(
            (col("hamming") <= radius)
            & (array_position(block_matches, True) == col("block") + 1)
        )
    )


def _best_windows(
    candidates: DataFrame, passages: DataFrame, threshold: float
) -> DataFrame:
    """Return the most similar window that reaches the threshold for each region and item, the earliest on ties."""
    items = passages.select(
        "passage", "item_id", col("shingles").alias("item_shingles")
    )
    window = struct((-col("similarity")).alias("rank"), "start", "hamming", "size")
    return (
        candidates.join(
            broadcast_if_small(items, MAX_BROADCAST_VALUES // MAX_PASSAGE_SHINGLES),
            "passage",
        )
        .withColumn(
            "similarity", weighted_jaccard(col("shingles"), col("item_shingles"))
        )
        .filter(col("similarity") >= threshold)
        .groupBy("region", "item_id")
        .agg(F.min(window).alias("best"))
    )
