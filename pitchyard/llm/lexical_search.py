"""Rank all documents for each of a set of queries by their common words, exactly.

A document's score for a query is an inner product: the weight that a term gets
in the document, summed over the query's terms.  Each task arranges its
documents, as sparse vectors over the terms of the queries, in ball trees: a
ball has a centroid and the radius that reaches all its documents, so no score
in it exceeds the query's product with the centroid plus the query's length
times the radius.  A query visits balls in the order of these bounds and stops
at the first that cannot beat its best documents so far.  Documents in the
leaves are scored in integers.

Queries are stated by a table of their own and are taken in blocks of limited
size, each against all documents.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from pitchyard.llm.tables import read_table, written
from pitchyard.llm.terms import matched_runs

#: ASCII digits and letters, and every byte of other characters.
TERM, OTHER = re.compile(rb"[0-9A-Za-z\x80-\xff]+"), re.compile(rb"[^0-9A-Za-z\x80-\xff]")
BEST = 50
#: How fast repeats of a term lose value, and how much a document's length counts, in percent.
REPEATS, LENGTH_SHARE = 20, 50
SCALE = 1_000_000_000
LEAF = 64
#: Terms of all queries that are searched for together; they are sent to every task.
BLOCK_TERMS = 1 << 18
#: What rounding may take from a bound.
SLACK = 1e-9


def terms(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text, ASCII letters in lower case, in lists of limited length."""
    return matched_runs(TERM, OTHER, (text or "").encode("utf-8", "replace").lower())


@dataclass
class Queries:
    """A block of queries: their ids and the places of their terms in a shared vocabulary."""

    ids: list = field(default_factory=list)
    vocabulary: dict[bytes, int] = field(default_factory=dict)
    places: list[np.ndarray] = field(default_factory=list)

    def add(self, own: object, words: set[bytes]) -> None:
        self.ids.append(own)
        self.places.append(np.array(sorted(self.vocabulary.setdefault(word, len(self.vocabulary)) for word in words), dtype=np.int64))


def query_blocks(queries: DataFrame, id_col: str, text_col: str) -> Iterator[Queries]:
    """All queries in blocks of about ``BLOCK_TERMS`` terms; rows with one id are one query."""
    block, size, own, words = Queries(), 0, None, None
    for row in queries.select(id_col, text_col).orderBy(id_col).toLocalIterator():
        if words is None or row[0] != own:
            if words:
                block.add(own, words)
                size += len(words)
            if size >= BLOCK_TERMS:
                yield block
                block, size = Queries(), 0
            own, words = row[0], set()
        words.update(*terms(row[1]))
    if words:
        block.add(own, words)
    if block.ids:
        yield block


def term_vectors(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """``id``, ``length`` in terms, and ``places`` and ``counts`` of the vocabulary's terms, for all documents with any term."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = StructType([StructField("id", docs.schema[id_col].dataType), StructField("length", LongType())])
    schema = schema.add("places", ArrayType(IntegerType())).add("counts", ArrayType(IntegerType()))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place_of = shared.value.get
        for batch in batches:
            rows, lengths, places, counts = [], [], [], []
            for row, text in enumerate(batch.column(1)):
                length, found = 0, Counter()
                for some in terms(text.as_py()):
                    length += len(some)
                    found.update(map(place_of, some))
                if length:
                    found.pop(None, None)
                    rows.append(row)
                    lengths.append(length)
                    places.append(list(found))
                    counts.append(list(found.values()))
            columns = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(lengths, pa.int64()), pa.array(places, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(read, schema)


@dataclass
class Vectors:
    """Sparse vectors: row r has ``values`` at ``places`` from ``edges[r]`` to ``edges[r + 1]``; no row is empty."""

    edges: np.ndarray
    places: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> Vectors:
        lengths = self.edges[rows + 1] - self.edges[rows]
        edges = np.append(0, np.cumsum(lengths))
        at = np.arange(edges[-1]) + np.repeat(self.edges[rows] - edges[:-1], lengths)
        return Vectors(edges, self.places[at], self.values[at])

    def row_sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum of one number for each value over each row, in the numbers' own type."""
        return np.add.reduceat(terms, self.edges[:-1])

    def squared_distances(self, point: np.ndarray) -> np.ndarray:
        near = point[self.places]
        return self.row_sums((self.values - near) ** 2 - near**2) + point @ point


@dataclass
class Ball:
    """Documents with a bound of each query's score among them, and two smaller balls unless this is a leaf."""

    bounds: np.ndarray
    rows: np.ndarray
    vectors: Vectors | None = None
    halves: tuple[Ball, ...] = ()


def ball_tree(vectors: Vectors, rows: np.ndarray, queries: list[np.ndarray], width: int) -> Ball:
    """Arrange ``rows`` of ``vectors`` in balls of at most ``LEAF`` rows, halving each between two far documents."""
    own = vectors.take(rows)
    centroid = np.bincount(own.places, own.values, width) / len(rows)
    distances = own.squared_distances(centroid)
    # squares are sums of large terms that cancel out, so their error is a share of the largest term
    error = SLACK * (centroid @ centroid + float(own.row_sums(own.values.astype(float) ** 2).max()))
    radius = math.sqrt(max(0.0, float(distances.max())) + error)
    sizes = np.array([len(places) for places in queries])
    near = np.add.reduceat(centroid[np.concatenate(queries)], np.cumsum(sizes) - sizes)
    bounds = (near + np.sqrt(sizes) * radius) * (1 + SLACK) + 1
    if len(rows) <= LEAF:
        return Ball(bounds, rows, own)

    def dense(row: int) -> np.ndarray:
        point = np.zeros(width)
        part = slice(own.edges[row], own.edges[row + 1])
        point[own.places[part]] = own.values[part]
        return point

    far = own.squared_distances(dense(int(distances.argmax())))
    order = np.argsort(far - own.squared_distances(dense(int(far.argmax()))), kind="stable")
    middle = len(rows) // 2
    halves = tuple(ball_tree(vectors, rows[np.sort(half)], queries, width) for half in (order[:middle], order[middle:]))
    return Ball(bounds, rows, halves=halves)


def best_rows(tree: Ball, query: int, wanted: np.ndarray, least: int, count: int) -> list[tuple[int, int]]:
    """(score, row) of every document that may be among the ``count`` best, given that ``least`` is needed.

    ``wanted`` is 1 at the terms of the query.  Documents with equal scores are
    all returned, so that the caller can rank them by id.
    """
    found: list[tuple[int, int]] = []
    top: list[int] = []  # the best scores so far, lowest first
    waiting = [(-tree.bounds[query], 0, tree)]
    serial = 1
    while waiting and -waiting[0][0] >= least:
        bound, _, ball = heapq.heappop(waiting)
        if ball.halves:
            for half in ball.halves:
                heapq.heappush(waiting, (max(bound, -half.bounds[query]), serial, half))
                serial += 1
            continue
        scores = ball.vectors.row_sums(ball.vectors.values * wanted[ball.vectors.places])
        for at in np.flatnonzero(scores >= least).tolist():
            score = int(scores[at])
            if score < least:
                continue
            found.append((score, int(ball.rows[at])))
            if len(top) < count:
                heapq.heappush(top, score)
            else:
                heapq.heappushpop(top, score)
            if len(top) == count:
                least = max(least, top[0])
    return [(score, row) for score, row in found if score >= least]


def _impacts(counts: np.ndarray, lengths: list[int], edges: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """What each term is worth in its document, before the term's own weight."""
    norms = np.array([100 - LENGTH_SHARE + LENGTH_SHARE * length * n_docs // n_terms for length in lengths], dtype=np.int64)
    counts = counts.astype(np.int64)
    return SCALE * counts // (1000 * counts + REPEATS * np.repeat(norms, np.diff(edges)))


def _rank_key(found: tuple[int, object]) -> tuple:
    score, own = found
    return -score, own is None, own if own is not None else 0


def _searched(docs: DataFrame, block: Queries, id_col: str, text_col: str, item_field: StructField, count: int) -> DataFrame:
    """The best documents of every task for each query of a block: the query's id, ``id`` and ``score``."""
    spark = docs.sparkSession
    vectors = written(term_vectors(docs, block.vocabulary, id_col, text_col), "term-vectors")
    n_docs, n_terms = vectors.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(1))).first()
    holding = np.zeros(len(block.vocabulary), dtype=np.int64)
    for place, docs_with in vectors.select(F.explode("places").alias("place")).groupBy("place").count().toLocalIterator():
        holding[place] = docs_with
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding.tolist()], dtype=np.int64)
    shared = spark.sparkContext.broadcast((weights, block.places))
    schema = StructType([StructField("item", IntegerType()), vectors.schema["id"], StructField("score", LongType())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, queries = shared.value
        id_type = pa.null()
        best: list[list[tuple[int, object]]] = [[] for _ in queries]
        wanted = np.zeros(len(weights), dtype=np.int64)
        for batch in batches:
            if not len(batch):
                continue
            id_type = batch.column(0).type
            places, counts = batch.column(2), batch.column(3)
            edges = places.offsets.to_numpy().astype(np.int64)
            edges -= edges[0]
            terms = places.flatten().to_numpy()
            values = weights[terms] * _impacts(counts.flatten().to_numpy(), batch.column(1).to_pylist(), edges, n_docs, n_terms)
            tree = ball_tree(Vectors(edges, terms, values), np.arange(len(batch)), queries, len(weights))
            for query, own_terms in enumerate(queries):
                own = best[query]
                wanted[own_terms] = 1
                least = own[-1][0] if len(own) == count else 1
                found = best_rows(tree, query, wanted, least, count)
                wanted[own_terms] = 0
                own += [(score, batch.column(0)[row].as_py()) for score, row in found]
                own.sort(key=_rank_key)
                del own[count:]
        rows = [(query, own, score) for query, found in enumerate(best) for score, own in found]
        if rows:
            queried, ids, scores = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(queried, pa.int32()), pa.array(ids, id_type), pa.array(scores, pa.int64())], names=schema.names)

    found = vectors.where(F.size("places") > 0).mapInArrow(search, schema)
    names = spark.createDataFrame(list(enumerate(block.ids)), StructType([StructField("item", IntegerType()), item_field]))
    return found.join(F.broadcast(names), "item").select(item_field.name, "id", "score")


def ranked_documents(
    docs: DataFrame,
    queries: DataFrame,
    count: int = BEST,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
) -> DataFrame:
    """Return the ``count`` best documents of every query: ``query_id_col``, ``rank`` from 1, ``id_col`` and ``score``.

    Only scores above 0 count; equal scores rank by ascending id, rows without an
    id last.  Queries that share an id are one query with the terms of all, also
    those without one.  Null and empty texts have no terms and are never found;
    repeated rows are documents of their own.  Other columns are ignored, and an
    empty table on either side gives no rows.
    """
    item_field = StructField("item_id", queries.schema[query_id_col].dataType)
    none = docs.sparkSession.createDataFrame([], StructType([item_field, StructField("id", docs.schema[id_col].dataType), StructField("score", LongType())]))
    found = reduce(DataFrame.unionAll, (_searched(docs, block, id_col, text_col, item_field, count) for block in query_blocks(queries, query_id_col, query_text_col)), none)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select(F.col("item_id").alias(query_id_col), "rank", F.col("id").alias(id_col), "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents of ``folder`` that come nearest to each benchmark item by their words."""
    return ranked_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
