"""Find benchmark passages in documents, by DataFrame functions alone.

1. A window that is similar enough to an item shares at least one of the
   item's rarest shingles, so only windows around such shingles matter.  A
   window has as many words as its item.
2. Each window gets a 64-bit SimHash of its words.  Cut into eight blocks, two
   fingerprints within ``RADIUS`` bits differ in at most one bit of some block.
   Items are filed under every such value of their blocks, so joins on the
   blocks find every fingerprint within the radius.
3. Candidates are verified by the exact weighted similarity of their shingles,
   each weighing as much as the number of times it occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pitchyard.llm.tables import read_table, written

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Below twice the number of blocks, so that some block differs in one bit at most.
RADIUS = 15


def words_of(text: Column) -> Column:
    """Lower-cased words between ASCII white space; none for null."""
    return F.array_remove(F.split(F.translate(F.lower(F.coalesce(text, F.lit(""))), "\t\n\x0b\x0c\r", " " * 5), " "), "")


def shingles_of(words: Column, size: int) -> Column:
    """Hashes of all runs of ``size`` words in order; fewer words are one run."""
    last = F.greatest(F.size(words) - size, F.lit(0))
    return F.transform(F.sequence(F.lit(0), last), lambda at: F.xxhash64(*[F.get(words, at + place) for place in range(size)]))


def simhash_of(words: Column) -> Column:
    """A long whose bits are set in over half of the words' hashes."""

    def majority(hashes: Column) -> Column:
        def with_bit(mark: Column, bit: Column) -> Column:
            ones = F.aggregate(hashes, F.lit(0), lambda count, value: count + F.bit_get(value, bit).cast("int"))
            return F.when(ones * 2 > F.size(hashes), mark.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))).otherwise(mark)

        return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), with_bit)

    hashes = F.array(F.transform(words, lambda word: F.xxhash64(word)))
    return F.element_at(F.transform(hashes, majority), 1)


def blocks_of(mark: Column) -> Column:
    """The eight bytes of a fingerprint, lowest first."""
    return F.transform(F.sequence(F.lit(0), F.lit(7)), lambda block: F.call_function("shiftright", mark, block * 8).bitwiseAND(F.lit(255)))


def weighted_similarity(one: Column, other: Column) -> Column:
    """Common share of two lists of shingles: sum of smaller counts over sum of larger counts."""

    def count(values: Column, wanted: Column) -> Column:
        return F.size(F.filter(values, lambda value: value == wanted))

    common = F.aggregate(F.array_distinct(one), F.lit(0), lambda total, value: total + F.least(count(one, value), count(other, value)))
    return common / (F.size(one) + F.size(other) - common)


def prepared_items(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row for each different item with words: a hash of them, its length, shingles and fingerprint."""
    worded = items.select(F.col(id_col).alias("item_id"), words_of(F.col(text_col)).alias("item_words")).distinct()
    worded = worded.where(F.size("item_words") > 0)
    return written(
        worded.select(
            "item_id",
            F.xxhash64("item_words").alias("item_text"),
            F.size("item_words").alias("length"),
            shingles_of(F.col("item_words"), SHINGLE_WORDS).alias("item_shingles"),
            simhash_of(F.col("item_words")).alias("item_mark"),
        ),
        "items",
    )


def rare_shingles(items: DataFrame) -> DataFrame:
    """Enough of each item's rarest shingles that no similar window can lack them all.

    A similar window holds at least ``SIMILARITY`` of the item's shingles, so
    it cannot miss more than the rest, and one more than the rest suffices.
    Items are told apart by their words, since ids may be missing or repeated.
    """
    every = items.dropDuplicates(["item_text", "length"]).select("item_text", "length", F.size("item_shingles").alias("many"), F.posexplode("item_shingles").alias("place", "shingle"))
    spread = every.groupBy("shingle").agg(F.count("*").alias("uses"))
    order = Window.partitionBy("item_text", "length").orderBy("uses", "shingle", "place")
    ranked = every.join(spread, "shingle").withColumn("rank", F.row_number().over(order))
    needed = F.floor(F.col("many") * F.lit(1 - SIMILARITY) + F.lit(1e-9)) + 1
    return written(ranked.where(F.col("rank") <= needed).select("shingle", "place", "length").distinct(), "rare-shingles")


def leaked_items(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """Return ``id_col``, ``item_id``, ``similarity`` and ``start_word`` for every item found in a document.

    ``start_word`` is where the most similar window begins.  Items and
    documents without words match nothing, and documents without an id are
    not judged.  Repeated rows count once; without items there are no rows.
    """
    known = prepared_items(items, item_id_col, item_text_col)
    rare = rare_shingles(known)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.col("id").isNotNull())
    short = [row[0] for row in known.where(F.col("length") < SHINGLE_WORDS).select("length").distinct().collect()]
    worded = texts.select("id", words_of(F.col("text")).alias("words"))
    spots = worded.select("id", F.size("words").alias("total"), F.posexplode(shingles_of(F.col("words"), SHINGLE_WORDS)).alias("at", "shingle"))
    for size in short:  # at most four lengths
        spots = spots.unionAll(worded.select("id", F.size("words"), F.posexplode(shingles_of(F.col("words"), size))))
    begin = F.greatest(F.least(F.col("at") - F.col("place"), F.col("total") - F.col("length")), F.lit(0))
    windows = spots.join(rare, "shingle").select("id", begin.alias("start"), "length").distinct()
    windows = written(windows.groupBy("id").agg(F.collect_list(F.struct("start", "length")).alias("windows")), "windows")
    cut = (
        texts.join(windows, "id")
        .select("id", words_of(F.col("text")).alias("words"), "windows")
        .select("id", F.explode(F.transform("windows", lambda w: F.struct(w["start"].alias("start"), w["length"].alias("length"), F.slice(F.col("words"), w["start"] + 1, w["length"]).alias("words")))).alias("window"))
        .select("id", "window.*")
    )
    marked = written(cut.select("id", "start", "length", shingles_of(F.col("words"), SHINGLE_WORDS).alias("shingles"), simhash_of(F.col("words")).alias("mark")), "marked-windows")
    filed = known.select("item_id", "length", "item_mark", "item_shingles", F.posexplode(blocks_of(F.col("item_mark"))).alias("block", "own_bits"))
    flips = [0, *(1 << bit for bit in range(8))]
    filed = filed.select("*", F.explode(F.array(*[F.col("own_bits").bitwiseXOR(F.lit(flip)) for flip in flips])).alias("bits")).drop("own_bits")
    apart = F.col("mark").bitwiseXOR(F.col("item_mark"))
    close_blocks = F.transform(blocks_of(apart), lambda bits: F.bit_count(bits) <= 1)
    near = (
        marked.select("*", F.posexplode(blocks_of(F.col("mark"))).alias("block", "bits"))
        .join(filed, ["length", "block", "bits"])
        .where((F.bit_count(apart) <= RADIUS) & (F.array_position(close_blocks, True) == F.col("block") + 1))  # once, by the first close block
    )
    alike = near.select("id", "item_id", "start", weighted_similarity(F.col("shingles"), F.col("item_shingles")).alias("similarity"))
    best = alike.where(F.col("similarity") >= SIMILARITY).groupBy("id", "item_id").agg(F.max(F.struct("similarity", (-F.col("start")).alias("start"))).alias("best"))
    return best.select(F.col("id").alias(id_col), "item_id", F.col("best.similarity").alias("similarity"), (-F.col("best.start")).alias("start_word"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Keep the rows of ``docs`` that hold none of the benchmark ``items``."""
    return docs.join(leaked_items(docs, items).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """List the benchmark items of ``folder`` that its documents hold, one row for each document and item."""
    return leaked_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
