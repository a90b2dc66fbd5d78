"""Find benchmark items in documents by SimHash fingerprints of item-sized windows.

1. Items and documents become arrays of words in lower case.
2. A window is a stretch of a document as long as an item, placed where the
   two share a run of five words at the same distance from the start.  Other
   windows share no shingle with any item, so their similarity is zero.
3. Windows and items get 64-bit SimHash fingerprints of their words.  All words
   weigh the same, so that one changed long word doesn't turn many bits.
   Fingerprints are cut into four blocks of 16 bits; of two that differ in at
   most 15 bits, some block differs in at most three.  Items are
   indexed under all values that near to their blocks, so looking up the four
   blocks of a window finds every item within the radius.
4. The weighted Jaccard similarity of the five-word shingles decides.

All steps are DataFrame functions.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelake.session import stage

THRESHOLD = 0.8
SHINGLE_WORDS = 5
BLOCKS, BLOCK_BITS, BLOCK_RADIUS = 4, 16, 3
RADIUS = BLOCKS * (BLOCK_RADIUS + 1) - 1

#: Bits to flip in a block to reach every value within its radius.
FLIPS = [sum(1 << bit for bit in bits) for n in range(BLOCK_RADIUS + 1) for bits in combinations(range(BLOCK_BITS), n)]


def words(text: Column) -> Column:
    """The words of a text, in lower case; none for NULL."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[ \t-\r]+"), lambda w: w != "")


def shingle_hashes(tokens: str) -> Column:
    """One hash for each run of five words; a shorter text has none."""
    last = F.size(tokens) - SHINGLE_WORDS
    return F.when(last < 0, F.array().cast("array<long>")).otherwise(F.transform(
        F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(tokens, i + k) for k in range(SHINGLE_WORDS)])))


def weighted_shingles(tokens: str) -> Column:
    """The distinct shingles with their weight: the number of characters, since longer words say more."""
    last = F.size(tokens) - SHINGLE_WORDS
    return F.array_distinct(F.transform(
        F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
        lambda i: F.struct(F.xxhash64(*[F.get(tokens, i + k) for k in range(SHINGLE_WORDS)]).alias("hash"),
                           F.length(F.concat_ws("", F.slice(tokens, i + 1, SHINGLE_WORDS))).alias("weight"))))


def simhash(tokens: str) -> Column:
    """64 bits, each the majority of that bit in the hashes of the words."""
    hashed = F.transform(tokens, lambda w: F.xxhash64(w))
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"),
        lambda bits, k: bits.bitwiseOR(F.when(F.aggregate(
            hashed, F.lit(0),
            lambda total, h: total + F.when(F.call_function("getbit", h, k) == 1, 1).otherwise(-1)) > 0, F.call_function("shiftleft", F.lit(1).cast("long"), k))
            .otherwise(F.lit(0).cast("long"))))


def block(fingerprint: str, k: int) -> Column:
    return F.shiftrightunsigned(fingerprint, k * BLOCK_BITS).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1)).cast("int")


def weight_of(shingles: Column) -> Column:
    return F.aggregate(shingles, F.lit(0), lambda total, s: total + s["weight"])


def _best_windows(docs: DataFrame, benchmark: DataFrame, threshold: float) -> DataFrame:
    """``content, item, best``: the best window of each item's text in each text that holds it, both by 64-bit hash."""
    content = F.xxhash64("text")
    items = stage(benchmark.select(content.alias("item"), words(F.col("text")).alias("words"))
                  .filter(F.size("words") >= SHINGLE_WORDS).distinct()
                  .withColumn("fingerprint", simhash("words")).withColumn("shingles", weighted_shingles("words")),
                  "benchmark-items")
    # written out, so that its measured size tells Spark whether it can be broadcast
    anchors = stage(items.select(F.posexplode(shingle_hashes("words")).alias("item_place", "shingle"),
                                 F.size("words").alias("n_words")).distinct(), "benchmark-shingles")
    places = (docs.select(content.alias("content"), words(F.col("text")).alias("words"))
              .select("content", F.posexplode(shingle_hashes("words")).alias("place", "shingle"))
              .join(anchors, "shingle")
              .select("content", F.greatest(F.lit(0), F.col("place") - F.col("item_place")).alias("first_word"),
                      "n_words").distinct())
    spans = stage(places.groupBy("content").agg(F.collect_list(F.struct("first_word", "n_words")).alias("spans")),
                  "benchmark-windows")
    windows = (docs.select("text", content.alias("content")).join(spans, "content")
               .groupBy("content").agg(F.first("text").alias("text"), F.first("spans").alias("spans"))
               .select("content", words(F.col("text")).alias("all"), F.explode("spans").alias("span"))
               .select("content", "span.first_word",
                       F.slice("all", F.col("span.first_word") + 1, F.col("span.n_words")).alias("words")))
    marked = stage(windows.withColumn("fingerprint", simhash("words")), "window-fingerprints")
    index = items.select("item", F.col("fingerprint").alias("item_fingerprint"), F.explode(F.array(*[
        F.struct(F.lit(k).alias("block"), block("fingerprint", k).alias("value")) for k in range(BLOCKS)])).alias("at")) \
        .select("item", "item_fingerprint", "at.block",
                F.explode(F.transform(F.array(*map(F.lit, FLIPS)), lambda f: f.bitwiseXOR(F.col("at.value")))).alias("value"))
    lookups = marked.select("content", "first_word", "fingerprint", F.explode(F.array(*[
        F.struct(F.lit(k).alias("block"), block("fingerprint", k).alias("value")) for k in range(BLOCKS)])).alias("at")) \
        .select("content", "first_word", "fingerprint", "at.block", "at.value")
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint")))
    near = (lookups.join(index, ["block", "value"]).withColumn("distance", distance).filter(F.col("distance") <= RADIUS)
            .select("content", "first_word", "fingerprint", "item", "distance").distinct())
    common = F.array_intersect("window_shingles", "shingles")
    similarity = weight_of(common) / weight_of(F.array_union("window_shingles", "shingles"))
    return (near.join(marked.withColumn("window_shingles", weighted_shingles("words")).withColumn("n_words", F.size("words"))
                      .drop("words"), ["content", "first_word", "fingerprint"])
            .join(items.select("item", "shingles"), "item")
            .withColumn("similarity", similarity).filter(F.col("similarity") >= threshold)
            .groupBy("content", "item")
            .agg(F.max(F.struct("similarity", -F.col("distance"), -F.col("first_word"), "n_words")).alias("best")))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``content, doc_id, item_id, first_word, n_words, distance, similarity``: each item's best window per document.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  ``content`` is the text's 64-bit hash, so that rows
    without an id can be told apart.  Only documents that hold an item are listed.  Items of fewer than five words,
    NULL and empty texts match nothing; repeated rows give one result.
    """
    # written out, so that its measured size tells Spark whether it can be broadcast
    found = stage(_best_windows(docs, benchmark, threshold), "benchmark-matches")
    return (found.join(docs.select("doc_id", F.xxhash64("text").alias("content")), "content")
            .join(benchmark.select("item_id", F.xxhash64("text").alias("item")), "item")
            .select("content", "doc_id", "item_id", (-F.col("best.col3")).alias("first_word"), "best.n_words",
                    (-F.col("best.col2")).alias("distance"), "best.similarity").distinct())


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item."""
    found = stage(_best_windows(docs, benchmark, threshold).select("content").distinct(), "contaminated-texts")
    row = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("content"))
    return row.join(found, "content", "left_anti").select("row.*")
