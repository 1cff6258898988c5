"""Ranked lexical search with the Best Position Algorithm.

Every task holds the postings of its own documents as impact lists: for each
term the documents it occurs in, strongest first. A search reads the lists of
its terms from the top. Each new document is scored at once by direct access to
all its places, which also tells where it stands in every list. The first place
not yet seen in a list bounds what an unseen document can still gain there;
that bound is never looser than the last place read. Reading stops as soon as
the sum of the bounds lies strictly below the k-th best score, so equal scores
are all found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from changelens.llm.texts import LOWER, SpanHasher, annotate, byte_set, byte_view, in_tasks, saved, word_spans

#: ASCII characters other than letters and digits part the terms.
NOT_TERMS = byte_set(lambda b: b < 128 and not chr(b).isalnum())
#: Queries are searched in blocks of about so many characters.
BLOCK_CHARACTERS = 2_000_000
#: Places read from every list at first; each further step reads twice as many.
STEP = 32


def terms_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of each term of the texts, A-Z in lower case, and each text's first term."""
    data, offsets = byte_view(column)
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets, NOT_TERMS)
    return SpanHasher(data)(starts, ends), first


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers from each start up to its end."""
    size = ends - starts
    return np.repeat(starts - np.cumsum(size) + size, size) + np.arange(size.sum())


class ImpactLists:
    """Postings of some documents by term, strongest first, and by document with the place of each."""

    def __init__(self, document: np.ndarray, term: np.ndarray, impact: np.ndarray, n_documents: int, n_terms: int):
        order = np.lexsort((document, -impact, term))
        self.document, self.impact, term = document[order], impact[order], term[order]
        self.begin = np.searchsorted(term, np.arange(n_terms + 1))
        self._places = np.argsort(self.document, kind="stable")
        self._terms = term[self._places]
        self._first = np.searchsorted(self.document[self._places], np.arange(n_documents + 1))

    def top(self, repeats: np.ndarray, k: int, floor: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of the ``k`` best, of equal scores the lowest numbers; only positive scores of ``floor`` or more.

        ``repeats`` says how often the query holds each term.
        """
        terms = np.flatnonzero(repeats)
        best, ends = self.begin[terms], self.begin[terms + 1]
        unseen = np.ones(len(self.document), bool)
        documents, scores, kth, step = np.zeros(0, np.int64), np.zeros(0, np.int64), floor, STEP
        while True:
            left = best < ends
            terms, best, ends = terms[left], best[left], ends[left]
            bound = int((repeats[terms] * self.impact[best]).sum())
            if bound <= 0 or bound < kth:
                return documents, scores
            read = ranges(best, np.minimum(best + step, ends))
            new = np.unique(self.document[read[unseen[read]]])
            rows = ranges(self._first[new], self._first[new + 1])
            places = self._places[rows]
            unseen[places] = False
            gains = repeats[self._terms[rows]] * self.impact[places]
            found = np.add.reduceat(gains, np.cumsum(np.diff(self._first)[new]) - np.diff(self._first)[new])
            documents, scores = np.concatenate([documents, new]), np.concatenate([scores, found])
            order = np.lexsort((documents, -scores))[:k]
            order = order[(scores[order] > 0) & (scores[order] >= floor)]
            documents, scores = documents[order], scores[order]
            if len(scores) == k:
                kth = int(scores[-1])
            for i, (a, b) in enumerate(zip(best.tolist(), ends.tolist(), strict=True)):
                ahead = int(np.argmax(unseen[a:b]))
                best[i] = a + ahead if unseen[a + ahead] else b
            step *= 2


def _postings(docs: DataFrame, known: np.ndarray, doc_id: str, text: str) -> DataFrame:
    """``doc_id, n, terms, tf`` of every document: all its terms counted, and how often it holds each known one."""

    def work(texts: Iterator[pa.Array]):
        for column in texts:
            hashes, first = terms_of(column)
            place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            hit = np.flatnonzero(known[place] == hashes)
            owner = np.searchsorted(first, hit, side="right") - 1
            keys, tf = np.unique(owner * len(known) + place[hit], return_counts=True)
            offsets = pa.array(np.searchsorted(keys, np.arange(len(column) + 1) * len(known)), pa.int32())
            yield [np.diff(first), *(pa.ListArray.from_arrays(offsets, pa.array(v, t)) for v, t in ((keys % len(known), pa.int32()), (tf, pa.int64())))]

    found = annotate(docs, "struct<n: bigint, terms: array<int>, tf: array<bigint>>", work, text, [doc_id])
    return found.select(F.col(f"row.`{doc_id}`").alias("doc_id"), "found.*")


def _search_block(docs: DataFrame, queries: list[Row], query_type, k: int, doc_id: str, text: str) -> DataFrame:
    hashes, first = terms_of(pa.array([q.text for q in queries], pa.string()))
    known = np.unique(hashes)
    if not len(known):
        known = np.zeros(1, np.uint64)
    postings = saved(_postings(docs, known, doc_id, text), "postings")
    n_documents, n_terms = postings.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(known), np.int64)
    for term, df in postings.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[term] = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1)))
    wanted = [np.searchsorted(known, hashes[a:b]).astype(np.int32) for a, b in zip(first[:-1], first[1:], strict=True)]
    names = [q.name for q in queries]
    kind = postings.schema["doc_id"].dataType

    def search(batches: Iterator[pa.RecordBatch]):
        floors = [0] * len(wanted)
        for batch in batches:
            if not n_terms or not batch.num_rows:
                continue
            batch = batch.take(pc.sort_indices(batch.column("doc_id")))
            size = pc.list_value_length(batch.column("terms")).to_numpy(zero_copy_only=False)
            document = np.repeat(np.arange(batch.num_rows), size)
            term, tf = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "tf"))
            length = 75 + 25 * batch.column("n").to_numpy() * n_documents // n_terms
            lists = ImpactLists(document, term, weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * length[document])), batch.num_rows, len(weights))
            for query, terms in enumerate(wanted):
                found, scores = lists.top(np.bincount(terms, minlength=len(weights)), k, floors[query])
                if len(scores) == k:
                    floors[query] = int(scores[-1])
                if len(scores):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([query] * len(found), pa.int32()), batch.column("doc_id").take(pa.array(found)), pa.array(scores)],
                        names=["query", "doc_id", "score"],
                    )

    found = in_tasks(postings, search, f"query int, doc_id {kind.simpleString()}, score bigint")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    items = docs.sparkSession.createDataFrame(list(enumerate(names)), f"query int, query_id {query_type.simpleString()}")
    return saved(best.join(F.broadcast(items), "query").select("query_id", "rank", "doc_id", "score"), "search-results")


def search(
    docs: DataFrame, queries: DataFrame, k: int = 20,
    doc_id: str = "doc_id", text: str = "text", query_id: str = "query_id", query_text: str = "text",
) -> DataFrame:
    """The ``k`` documents that score highest for each query: ``query_id, rank, doc_id, score``.

    A term weighs more the fewer documents hold it, and gains less with each
    further occurrence and in longer documents. Equal scores rank by ascending
    id, a missing id last. Null texts have no terms; a query without terms, or
    whose terms no document holds, has no rows. Repeated queries and documents
    count each. Empty tables give an empty result; other columns are ignored.

    Queries pass through the driver in blocks of about ``BLOCK_CHARACTERS``,
    each searched before the next is read.
    """
    asked = queries.select(F.col(query_id).alias("name"), F.coalesce(F.col(query_text), F.lit("")).alias("text"))
    kind, results, block = asked.schema["name"].dataType, [], []
    size = 0
    for row in asked.toLocalIterator():
        block.append(row)
        size += len(row.text)
        if size >= BLOCK_CHARACTERS:
            results.append(_search_block(docs, block, kind, k, doc_id, text))
            block, size = [], 0
    if block or not results:
        results.append(_search_block(docs, block, kind, k, doc_id, text))
    return reduce(DataFrame.union, results)


def similar_documents(spark, folder: str) -> DataFrame:
    """The 20 documents closest to each benchmark item, to see what a corpus holds on it."""
    docs, items = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    return search(docs, items, query_id="item_id").select(F.col("query_id").alias("item_id"), "rank", "doc_id", "score")
