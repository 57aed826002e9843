"""Ranked lexical search by branch and bound over a prefix tree of documents.

Each document keeps only its terms that some query holds, the most frequent
term first. Documents with the same first terms share a path of the tree. A node
knows the highest count of each term below it and the smallest length factor,
so the score of a document with just these values bounds all scores below. Each
query descends depth first and leaves a branch when the branch can't reach its
ten best.

Every task searches trees of its own documents for all queries of a block, and
passes on the best of each query. Corpus statistics are counted first, over all
documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import chain, count, islice, takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from keyedflow.llm.common import map_rows, stored

# Terms are runs of ASCII letters and digits and of anything beyond ASCII; only A-Z are lower-cased.
_TERM_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))
LENGTH_WEIGHT = 90  # how much of the length factor, in percent, grows with a document's length
_LEAF = 32  # documents scored at once
_MAX_LEVELS = 200


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_TERM_BYTES).split()


@dataclass(frozen=True)
class QueryBlock:
    """Queries as ragged arrays: the terms of query i lie from ``starts[i]`` on, without repeats."""

    terms: np.ndarray
    starts: np.ndarray
    weights: np.ndarray  # by term

    def scores(self, partial: np.ndarray) -> np.ndarray:
        """Sums of each query's terms, from a table of term scores (rows by term)."""
        return np.add.reduceat(partial[:, self.terms], self.starts, axis=1)

    def only(self, queries: np.ndarray) -> QueryBlock:
        """The block with the given queries alone, in their order."""
        sizes = np.diff(self.starts, append=len(self.terms))[queries]
        starts = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(self.starts[queries] - starts, sizes)
        return QueryBlock(self.terms[at], starts, self.weights)


def term_scores(weights: np.ndarray, tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What a term adds to a score: more for a higher count, less for a higher length factor."""
    tf = tf.astype(np.int64)
    return weights * (1_000_000_000 * tf // (1000 * tf + 8 * m))


@dataclass
class _Node:
    begin: int
    end: int
    most: np.ndarray  # highest count of each term below
    shortest: int  # smallest length factor below
    children: list[_Node] = field(default_factory=list)


class DocumentTree:
    """Prefix tree of documents: ``terms`` and ``counts`` of document i lie from ``starts[i]`` on.

    Term numbers rise as terms get rarer, and so do they within a document. The
    documents are sorted, so that a node is a stretch of them.
    """

    def __init__(self, ids: Sequence[int | None], m: np.ndarray, terms: Sequence[np.ndarray],
                 counts: Sequence[np.ndarray], n_terms: int):
        keys = [t.astype(">u4").tobytes() for t in terms]
        order = sorted(range(len(keys)), key=keys.__getitem__)
        self.ids = [ids[i] for i in order]
        self.m = m[order]
        self._terms, self._counts = [terms[i] for i in order], [counts[i] for i in order]
        self._n_terms = n_terms
        self.root = self._grow(0, len(order), 0)

    def table(self, begin: int, end: int) -> np.ndarray:
        """Counts of all terms in a few documents."""
        found = np.zeros((end - begin, self._n_terms), dtype=np.int32)
        row = np.repeat(np.arange(end - begin), [len(t) for t in self._terms[begin:end]])
        found[row, np.concatenate(self._terms[begin:end])] = np.concatenate(self._counts[begin:end])
        return found

    def _grow(self, begin: int, end: int, depth: int, level: int = 0) -> _Node:
        """The node of the documents that share their first ``depth`` terms."""
        first, last = self._terms[begin], self._terms[end - 1]
        # Sorted documents share what the first and the last one share.
        while depth < min(len(first), len(last)) and first[depth] == last[depth]:
            depth += 1
        shortest = int(self.m[begin:end].min())
        if end - begin <= _LEAF or len(first) == len(last) == depth or level == _MAX_LEVELS:
            most = np.zeros(self._n_terms, dtype=np.int32)
            np.maximum.at(most, np.concatenate(self._terms[begin:end]), np.concatenate(self._counts[begin:end]))
            return _Node(begin, end, most, shortest)
        heads = np.array([t[depth] if len(t) > depth else -1 for t in self._terms[begin:end]])
        cuts = [begin, *(np.flatnonzero(np.diff(heads)) + begin + 1).tolist(), end]
        children, at = [], 0
        while at < len(cuts) - 1:
            # Neighbouring small branches share a node.
            to = at + 1
            while to < len(cuts) - 1 and cuts[to + 1] - cuts[at] <= _LEAF:
                to += 1
            children.append(self._grow(cuts[at], cuts[to], depth, level + 1))
            at = to
        return _Node(begin, end, np.max([c.most for c in children], axis=0), shortest, children)


class BestDocuments:
    """The best documents of each query so far: highest score, then smallest id."""

    def __init__(self, queries: QueryBlock, top: int):
        self._queries, self._top = queries, top
        self.found: list[list[tuple[int, bool, int]]] = [[] for _ in queries.starts]
        # A lower score can't enter any more.
        self._enough = np.ones(len(queries.starts), dtype=np.int64)

    def search(self, tree: DocumentTree) -> None:
        self._descend(tree, tree.root, np.arange(len(self._enough)), self._queries)

    def _descend(self, tree: DocumentTree, node: _Node, active: np.ndarray, queries: QueryBlock) -> None:
        """Search a branch for the ``active`` queries, which ``queries`` holds."""
        bound = queries.scores(term_scores(queries.weights, node.most, node.shortest)[None])[0]
        hopeful = bound >= self._enough[active]
        if not hopeful.any():
            return
        if not hopeful.all():
            active = active[hopeful]
            queries = self._queries.only(active)
        for child in node.children:
            self._descend(tree, child, active, queries)
        if node.children:
            return
        for begin in range(node.begin, node.end, _LEAF):
            end = min(node.end, begin + _LEAF)
            partial = term_scores(queries.weights, tree.table(begin, end), tree.m[begin:end, None])
            scores = queries.scores(partial)
            for q in np.flatnonzero((scores >= self._enough[active]).any(axis=0)).tolist():
                self._enter(active[q], scores[:, q], tree.ids[begin:end])

    def _enter(self, query: int, scores: np.ndarray, ids: Sequence[int | None]) -> None:
        rows = np.flatnonzero(scores >= self._enough[query]).tolist()
        best = sorted([*self.found[query], *((-int(scores[i]), ids[i] is None, ids[i] or 0) for i in rows)])
        self.found[query] = best = best[:self._top]
        if len(best) == self._top:
            self._enough[query] = max(1, -best[-1][0])


def _count_terms(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """Per document with a term: id, number of terms, and the counts of terms in ``vocabulary``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch.column(1):
                found = terms_of(text.as_py())
                sizes.append(len(found))
                known = Counter(filter(vocabulary.__contains__, found))
                pairs = sorted((vocabulary[t], n) for t, n in known.items())
                terms.append([t for t, _ in pairs])
                counts.append([n for _, n in pairs])
            n_terms = pa.array(sizes, pa.int64())
            made = pa.RecordBatch.from_arrays(
                [batch.column(0), n_terms, pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))],
                names=["id", "n_terms", "terms", "counts"])
            yield made.filter(pc.greater(n_terms, 0))

    return map_rows(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")), read,
                    "id long, n_terms long, terms array<int>, counts array<int>")


def _search_block(docs: DataFrame, texts: Sequence[str | None], top: int, id_col: str, text_col: str,
                  tree_docs: int) -> DataFrame:
    """The best documents of each text in each task's share: query (position in ``texts``), id, score."""
    if not any(map(terms_of, texts)):
        return docs.sparkSession.createDataFrame([], "query int, id long, score long")
    per_query = [sorted(set(terms_of(t))) for t in texts]
    vocabulary = {t: i for i, t in enumerate(sorted({t for found in per_query for t in found}))}
    vectors = stored(_count_terms(docs, vocabulary, id_col, text_col), "document_terms")
    n_docs, all_terms = vectors.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    # Numbered anew from the most frequent term to the rarest.
    order = sorted(range(len(vocabulary)), key=lambda t: (-held.get(t, 0), t))
    place = np.empty(len(vocabulary), dtype=np.int64)
    place[order] = np.arange(len(order))
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held.get(t, 0) + 1))) for t in order],
                       dtype=np.int64)
    asked = [i for i, found in enumerate(per_query) if found]
    sizes = np.array([len(per_query[i]) for i in asked], dtype=np.int64)
    queries = QueryBlock(place[[vocabulary[t] for i in asked for t in per_query[i]]],
                         np.cumsum(sizes) - sizes, weights)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestDocuments(queries, top)

        def add(ids: list, m: list, terms: list, counts: list) -> None:
            if ids:
                best.search(DocumentTree(ids, np.concatenate(m), terms, counts, len(weights)))

        ids, m, terms, counts = [], [], [], []
        for batch in batches:
            size = batch.column(1).to_numpy()
            m.append(100 - LENGTH_WEIGHT + LENGTH_WEIGHT * size * n_docs // all_terms)
            ids += batch.column(0).to_pylist()
            for found, count in zip(batch.column(2), batch.column(3), strict=True):
                number = place[found.values.to_numpy()]
                by_number = np.argsort(number)
                terms.append(number[by_number])
                counts.append(count.values.to_numpy()[by_number].astype(np.int64))
            if len(ids) >= tree_docs:
                add(ids, m, terms, counts)
                ids, m, terms, counts = [], [], [], []
        add(ids, m, terms, counts)
        rows = [(asked[q], None if no_id else i, -score)
                for q, found in enumerate(best.found) for score, no_id, i in found]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[c] for r in rows], t) for c, t in enumerate((pa.int32(), pa.int64(), pa.int64()))],
            names=["query", "id", "score"])

    return map_rows(vectors.where(F.size("terms") > 0), search, "query int, id long, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = 10, id_col: str = "doc_id",
                   text_col: str = "text", query_id_col: str = "item_id", query_text_col: str = "text",
                   block: int = 1000, tree_docs: int = 10_000) -> DataFrame:
    """The ``top`` documents of each query: query id, rank (from 1), document id and score.

    Every query row is ranked by itself, also where its id repeats. Queries are
    read in blocks of ``block`` rows, each against all documents, so the driver
    and the tasks hold one block at a time. Equal scores rank by document id,
    null last. Documents that share no term with a query don't appear, so
    null and empty texts on either side give no rows. Repeated document rows
    count and rank like others. Very long texts are counted whole.
    """
    id_field = queries.schema[query_id_col]
    numbered = StructType([StructField("query", IntegerType()), StructField("_query_id", id_field.dataType)])
    rows = queries.select(query_id_col, query_text_col).toLocalIterator()
    # An empty block gives the columns of a result without rows.
    blocks = takewhile(bool, (list(islice(rows, block)) for _ in count()))
    found = None
    for part in chain([[]], blocks):
        ids = docs.sparkSession.createDataFrame([(i, r[0]) for i, r in enumerate(part)], numbered)
        hits = _search_block(docs, [r[1] for r in part], top, id_col, text_col, tree_docs)
        best = (hits.withColumn("rank", F.row_number().over(
            Window.partitionBy("query").orderBy(F.desc("score"), F.col("id").asc_nulls_last())))
            .where(F.col("rank") <= top))
        ranked = best.join(F.broadcast(ids), "query").select(
            F.col("_query_id").alias(query_id_col), "rank", F.col("id").alias(id_col), "score")
        found = ranked if found is None else found.unionAll(ranked)
    return found
