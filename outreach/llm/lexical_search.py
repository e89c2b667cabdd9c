"""Ranked lexical search using exact integer BM25 over a sharded inverted index.

Each task indexes batches of documents from its own partition, so no text is shuffled and the
postings of frequent terms stay spread across shards. A search groups the postings of the query
terms into one tile per (shard, query block). Each tile computes its local top-k documents with
`presence_masks`, and only those candidates are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outreach.functions.sql import aggregate, literal
from outreach.llm.arrays import (
    lengths_to_offsets,
    pack,
    iter_text_batches,
    unpack_column,
)
from outreach.llm.corpus import TEXT_EXPR, select_texts
from outreach.llm.presence_masks import Shard
from outreach.operators.joins import is_broadcastable, join_salted
from outreach.sources.storage import materialize, scratch_path, write_table

# A term is a run of ASCII letters, digits and any non-ASCII characters. Only A-Z are lowercased.
_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_LOWERCASE_TEXT_EXPR = (
    f"translate({TEXT_EXPR}, '{ascii_uppercase}', '{ascii_lowercase}')"
)
_TERMS_EXPR = f"regexp_extract_all({_LOWERCASE_TEXT_EXPR}, {literal(_TERM_PATTERN)}, 0)"
# The same tokenisation for UTF-8 bytes: term bytes are lowercased and delimiters map to 0.
_BYTE_NORMALISATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 0 for b in range(256)
).lower()

# One row per shard and term. The empty term's row holds the shard's document ids and lengths.
_POSTINGS_SCHEMA = (
    "shard long, term string, n_docs long, n_uses long, docs binary, counts binary"
)
_SHARD_DOCS = 1 << 16


@dataclass(frozen=True)
class BM25Params:
    """BM25 parameters: `saturation` is k1 in tenths and `length_penalty` is b in percent."""

    saturation: int = 8
    length_penalty: int = 75

    def __post_init__(self) -> None:
        if self.saturation < 0 or not 0 <= self.length_penalty <= 100:
            raise ValueError(f"No such ranking: {self}")


@dataclass(frozen=True)
class LexicalIndex:
    """An inverted index: stored postings, the indexed document count and the total token count."""

    postings: DataFrame
    n_docs: int
    n_terms: int

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        only_for: DataFrame | None = None,
        shard_bytes: int = 1 << 24,
    ) -> LexicalIndex:
        """Index the full text of each document and write the index to `path` or a scratch path.

        Rows with a null id or no terms, such as null and empty texts, are skipped. Duplicate rows
        are indexed as separate documents, and a text larger than `shard_bytes` gets its own shard.
        If `only_for` is a set of queries whose terms are small enough to broadcast, only those
        terms are kept.
        """

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            shard_ids = count(TaskContext.get().partitionId() << 32)
            for batch in batches:
                doc_ids = batch["doc_id"].to_numpy()
                for texts in iter_text_batches(batch["text"], shard_bytes, _SHARD_DOCS):
                    yield from _index_shard(
                        next(shard_ids), doc_ids[: len(texts)], texts
                    )
                    doc_ids = doc_ids[len(texts) :]

        postings = (
            select_texts(docs)
            .filter("doc_id IS NOT NULL")
            .mapInArrow(index_partition, _POSTINGS_SCHEMA)
        )
        if only_for is not None:
            query_terms = only_for.selectExpr(
                f"explode(array_append({_TERMS_EXPR}, '')) AS term"
            ).distinct()
            if is_broadcastable(query_terms):
                postings = postings.join(F.broadcast(query_terms), "term", "left_semi")
        return cls.of(
            write_table(postings, path or scratch_path(docs.sparkSession, "postings"))
        )

    @classmethod
    def of(cls, postings: DataFrame) -> LexicalIndex:
        """Create an index from a stored postings table. Use `union` to combine several indexes."""
        totals = "coalesce(sum(n_docs), 0)", "coalesce(sum(n_uses), 0)"
        return cls(
            postings, *aggregate(postings.filter("term = ''"), [], *totals).first()
        )

    def union(self, *others: LexicalIndex) -> LexicalIndex:
        """Combine the indexes of several document batches without reindexing.

        Postings store only counts, and weights are computed at query time. The ranking therefore
        matches that of a single index built over all the documents.
        """
        indexes = self, *others
        renumbered = (
            index.postings.withColumn("shard", F.col("shard") * len(indexes) + i)
            for i, index in enumerate(indexes)
        )
        totals = sum(index.n_docs for index in indexes), sum(
            index.n_terms for index in indexes
        )
        return LexicalIndex(reduce(DataFrame.unionByName, renumbered), *totals)

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        bm25_params: BM25Params = BM25Params(),
        block_terms: int = 50_000,
    ) -> DataFrame:
        """Return the top `k` documents with a positive score for each query.

        `queries` has `item_id` and `text`, and is processed in blocks of about `block_terms` terms.
        The output columns are `item_id`, `rank`, `doc_id` and `score`. Every occurrence of a
        repeated query term counts, and ties are broken by lowest `doc_id`. Queries are deduplicated
        by id and text, and the id may be null. A query with no terms, or any query against an
        empty index, returns no rows.
        """
        if k < 1:
            raise ValueError(f"At least one document must be asked for, got {k}")
        query_df = queries.selectExpr("item_id", f"{TEXT_EXPR} AS text").distinct()
        query_no_expr = "monotonically_increasing_id() AS query_no"
        query_df = materialize(
            query_df.selectExpr("item_id", query_no_expr, f"{_TERMS_EXPR} AS terms"),
            "queries",
        )
        n_terms = aggregate(query_df, [], "coalesce(sum(size(terms)), 0)").first()[0]
        n_blocks = max(1, math.ceil(n_terms / block_terms))
        query_terms = materialize(_group_query_terms(query_df, n_blocks), "wanted")
        if is_broadcastable(query_terms):
            postings = self.postings.join(
                F.broadcast(query_terms.select("term")), "term", "left_semi"
            )
            tiles = self.postings.join(
                F.broadcast(self._weigh(query_terms, postings)), "term"
            )
        else:
            weighted_terms = self._weigh(query_terms, self.postings)
            tiles = join_salted(self.postings, weighted_terms, ["term"], "shard")
        corpus_size = self.n_docs, self.n_terms

        def search_tile(tile: pa.Table) -> pa.Table:
            return _search_tile(tile, k, bm25_params, *corpus_size)

        candidates = (
            tiles.selectExpr(
                "shard", "block", "term = '' AS is_listing", "docs", "counts", "uses"
            )
            .groupBy("shard", "block")
            .applyInArrow(search_tile, "query_no long, doc_id long, score long")
        )
        rank_expr = "row_number() OVER (PARTITION BY query_no ORDER BY score DESC, doc_id) AS rank"
        top_k = candidates.selectExpr("*", rank_expr).filter(f"rank <= {int(k)}")
        return top_k.join(query_df, "query_no").select(
            "item_id", "rank", "doc_id", "score"
        )

    def _weigh(self, query_terms: DataFrame, postings: DataFrame) -> DataFrame:
        """Weight each query term by its frequency in the query times `floor(1000 * IDF)`."""
        doc_freqs = aggregate(postings, ["term"], "sum(n_docs) AS df")
        idf_expr = f"floor(1000 * ln({2 * self.n_docs + 2}D / (2 * df + 1)))"
        weights_expr = f"transform(uses, one -> struct(one.query_no, one.repeats * {idf_expr} AS weight))"
        matched_terms = query_terms.join(doc_freqs, "term").filter(
            f"term = '' OR {idf_expr} > 0"
        )
        return matched_terms.selectExpr("term", "block", f"{weights_expr} AS uses")


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` documents for each query, using a temporary index."""
    return LexicalIndex.build(docs, only_for=queries).search(queries, k)


def _group_query_terms(queries: DataFrame, n_blocks: int) -> DataFrame:
    """Collect the queries that contain each term, grouped by block and term.

    Every block includes the empty term, so it joins to each shard's document metadata row.
    """
    occurrences = queries.selectExpr(
        f"pmod(xxhash64(query_no), {n_blocks}) AS block",
        "query_no",
        "explode(array_append(terms, '')) AS term",
    )
    term_counts = aggregate(occurrences, occurrences.columns, "count(*) AS repeats")
    collect_expr = (
        "collect_list(struct(query_no, repeats)) FILTER (WHERE term != '') AS uses"
    )
    return aggregate(term_counts, ["block", "term"], collect_expr)


def _split_terms(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Tokenise `texts`, returning all terms in order and the number of terms in each text."""
    data, offsets = unpack_column(texts)
    normalised = np.frombuffer(
        data.tobytes().translate(_BYTE_NORMALISATION_TABLE), np.uint8
    )
    in_term = normalised != 0
    after_boundary = np.append(True, ~in_term)
    after_boundary[offsets] = True
    is_term_start = in_term & after_boundary[:-1]
    doc_lengths = np.diff(np.searchsorted(np.flatnonzero(is_term_start), offsets))
    term_offsets = np.flatnonzero(np.append(is_term_start[in_term], True))
    return (
        pack(normalised[in_term], term_offsets).view(pa.string()).dictionary_encode(),
        doc_lengths,
    )


def _index_shard(
    shard_id: int, doc_ids: np.ndarray, texts: pa.Array
) -> Iterator[pa.RecordBatch]:
    def build_postings(
        terms: pa.Array, docs: np.ndarray, counts: np.ndarray, doc_freqs
    ) -> pa.RecordBatch:
        offsets = lengths_to_offsets(doc_freqs)
        return pa.record_batch(
            {
                "shard": np.full(len(terms), shard_id),
                "term": terms,
                "n_docs": doc_freqs,
                "n_uses": np.add.reduceat(counts, offsets[:-1]),
                "docs": pack(docs, offsets),
                "counts": pack(counts.astype(np.uint32), offsets),
            }
        )

    terms, doc_lengths = _split_terms(texts)
    doc_ids = doc_ids[doc_lengths > 0]
    doc_lengths = doc_lengths[doc_lengths > 0]
    if len(doc_ids):
        yield build_postings(pa.array([""]), doc_ids, doc_lengths, [len(doc_ids)])
        term_doc_keys = np.repeat(np.arange(len(doc_ids)), doc_lengths)
        term_doc_keys += terms.indices.to_numpy() * np.int64(_SHARD_DOCS)
        unique_keys, counts = np.unique(term_doc_keys, return_counts=True)
        term_ids, docs = np.divmod(unique_keys, _SHARD_DOCS)
        yield build_postings(
            terms.dictionary, docs.astype(np.uint16), counts, np.bincount(term_ids)
        )


def _search_tile(
    tile: pa.Table, k: int, bm25_params: BM25Params, n_docs: int, n_terms: int
) -> pa.Table:
    """Return the top `k` documents in one shard for each query in one block."""
    doc_metadata = tile.filter(tile["is_listing"])
    postings = tile.filter(pc.invert(tile["is_listing"]))
    # Use Python integers: document length times corpus size can overflow 64 bits.
    doc_lengths = unpack_column(doc_metadata["counts"], np.uint32)[0].astype(object)
    penalty = bm25_params.length_penalty
    norms = (100 - penalty + penalty * doc_lengths * n_docs // n_terms).astype(np.int64)
    docs, offsets = unpack_column(postings["docs"], np.uint16)
    term_freqs = unpack_column(postings["counts"], np.uint32)[0].astype(np.int64)
    impacts = (
        10**9 * term_freqs // (1000 * term_freqs + bm25_params.saturation * norms[docs])
    )
    shard = Shard(
        unpack_column(doc_metadata["docs"], np.int64)[0],
        docs.astype(np.intp),
        offsets,
        impacts,
    )

    queries_by_term = postings["uses"].combine_chunks()
    term_ids = pc.list_parent_indices(queries_by_term).to_numpy()
    query_nos, weights = (
        field.to_numpy() for field in queries_by_term.flatten().flatten()
    )
    order = np.argsort(query_nos)
    unique_query_nos, starts = np.unique(query_nos[order], return_index=True)
    results = [np.empty((3, 0), np.int64)]
    for query_no, indices in zip(unique_query_nos, np.split(order, starts[1:])):
        hits = shard.best(term_ids[indices], weights[indices], k)
        results.append([np.full(len(hits.scores), query_no), hits.doc_ids, hits.scores])
    return pa.table(list(np.hstack(results)), ["query_no", "doc_id", "score"])
