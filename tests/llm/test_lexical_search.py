import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from outreach.llm import jobs, jobs_sql
from outreach.llm.lexical_search import LexicalIndex, BM25Params, search_documents
from outreach.llm.presence_masks import Shard
from outreach.operators.joins import MAX_LOOKUP_BYTES_SETTING
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    query_duckdb,
    read_table_rows,
    table,
)
from tests.support import data_dir


def items(spark, rows):
    return table(spark, {"item_id": pa.int64(), "text": pa.string()}, rows)


def extract_terms(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_search(docs, queries, k=10, saturation=8, length_penalty=75):
    doc_tfs = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in docs
        if doc_id is not None
    ]
    doc_tfs = [(doc_id, tf) for doc_id, tf in doc_tfs if tf]
    n_docs = len(doc_tfs)
    total_terms = sum(tf.total() for _, tf in doc_tfs)
    doc_freq = Counter(term for _, tf in doc_tfs for term in tf)

    def bm25_score(tf, terms):
        length_norm = (
            100 - length_penalty + length_penalty * tf.total() * n_docs // total_terms
        )
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[t] + 1)))
            * (10**9 * tf[t] // (1000 * tf[t] + saturation * length_norm))
            for t in terms
            if t in tf
        )

    rows = Counter()
    for item_id, text in set(queries):
        ranked = sorted(
            (-bm25_score(tf, extract_terms(text)), doc_id) for doc_id, tf in doc_tfs
        )[:k]
        rows.update(
            (item_id, rank, d, -s) for rank, (s, d) in enumerate(ranked, start=1) if s
        )
    return rows


def found(result):
    return Counter(map(tuple, result.collect()))


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(0)
    words = prose(0, 300).split()
    weights = [1 / rank for rank in range(1, len(words) + 1)]

    def make_text(n_words):
        return " ".join(rng.choices(words, weights, k=n_words))

    texts = [make_text(rng.randint(1, 80)) for _ in range(300)]
    texts += [texts[0]] * 150 + EDGE_CASE_TEXTS + [make_text(40_000) + " lastword"]
    docs = [*enumerate(texts), (5, texts[5]), (None, texts[6])]
    queries = [make_text(n) for n in (1, 2, 8, 30, 900)] + EDGE_CASE_TEXTS
    queries += [
        texts[0].upper(),
        texts[5],
        "LastWord lastword",
        "unheard",
        "οδος STRAßE",
    ]
    return docs, [
        *enumerate(queries),
        (0, queries[0]),
        (0, queries[3]),
        (None, queries[2]),
    ]


@pytest.mark.parametrize(
    ("shard_bytes", "block_terms"), [(1 << 24, 50_000), (2_000, 100)]
)
def test_ranking_matches_brute_force_on_edge_cases_duplicates_and_long_texts(
    spark, corpus, shard_bytes, block_terms
):
    docs, queries = corpus
    index = LexicalIndex.build(documents(spark, docs), shard_bytes=shard_bytes)
    result = index.search(items(spark, queries), block_terms=block_terms)
    assert found(result) == brute_force_search(docs, queries)


def test_ranking_is_unchanged_when_queries_exceed_broadcast_limit(spark, corpus):
    docs, queries = corpus
    spark.conf.set(MAX_LOOKUP_BYTES_SETTING, "0")
    try:
        result = found(
            search_documents(documents(spark, docs), items(spark, queries), k=3)
        )
    finally:
        spark.conf.unset(MAX_LOOKUP_BYTES_SETTING)
    assert result == brute_force_search(docs, queries, k=3)


def test_saved_index_supports_different_bm25_params(spark, corpus, tmp_path):
    docs, queries = corpus
    LexicalIndex.build(documents(spark, docs), str(tmp_path / "index"))
    index = LexicalIndex.of(spark.read.parquet(str(tmp_path / "index")))
    result = index.search(items(spark, queries), 4, BM25Params(12, 100))
    assert found(result) == brute_force_search(docs, queries, 4, 12, 100)


def test_union_of_batch_indexes_ranks_like_single_index(spark, corpus):
    docs, queries = corpus
    batches = docs[:100], [], docs[100:350], docs[350:]
    first, empty, second, third = (
        LexicalIndex.build(documents(spark, rows)) for rows in batches
    )
    result = first.union(empty, second).union(third).search(items(spark, queries))
    assert found(result) == brute_force_search(docs, queries)


@pytest.mark.parametrize(
    ("docs", "queries"),
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None), (2, "?")], [(1, "a")])],
)
def test_empty_index_or_queries_return_no_rows(spark, docs, queries):
    assert (
        search_documents(documents(spark, docs), items(spark, queries)).collect() == []
    )


def test_masks_that_cannot_reach_top_k_are_pruned():
    all_docs = np.arange(5000)
    rare_term_docs = np.array([7, 1200, 4800])
    impacts = np.concatenate([1 + all_docs % 9, [5, 5, 5]])
    shard = Shard(
        all_docs,
        np.append(all_docs, rare_term_docs),
        np.array([0, 5000, 5003]),
        impacts,
    )
    hits = shard.best(np.array([0, 1]), np.array([1, 100]), k=1)
    assert (hits.doc_ids.tolist(), hits.scores.tolist(), hits.n_scored) == (
        [7],
        [508],
        3,
    )


def test_early_termination_preserves_top_k_hits_and_ties():
    for seed in range(300):
        rng = np.random.default_rng(seed)
        n_terms, n_docs, k = rng.choice([1, 3, 8, 64, 65, 130]), *rng.integers(
            1, [200, 15]
        )
        impacts = rng.integers(1, 3, (n_terms, n_docs))
        impacts *= rng.random(impacts.shape) < rng.choice([0.01, 0.2, 1])
        impacts[np.arange(n_terms), rng.integers(n_docs, size=n_terms)] = 1
        terms, docs = np.nonzero(impacts)
        ids, weights = rng.permutation(n_docs), rng.integers(1, 3, n_terms)
        shard = Shard(
            ids, docs, np.searchsorted(terms, range(n_terms + 1)), impacts[terms, docs]
        )
        hits = shard.best(np.arange(n_terms), weights, k)
        expected = sorted(
            (-score, i) for score, i in zip(weights @ impacts, ids) if score
        )[:k]
        assert list(zip(-hits.scores, hits.doc_ids)) == expected, seed


def test_job_matches_reference_sql(spark):
    tables = {
        name: pa.Table.from_pylist(read_table_rows(name))
        for name in ("documents", "benchmark")
    }
    result = jobs.benchmark_matches(spark, data_dir("sf0.01"))
    assert result.schema.simpleString() == (
        "struct<item_id:bigint,rank:int,doc_id:bigint,score:bigint>"
    )
    assert sorted(map(tuple, result.collect())) == query_duckdb(
        jobs_sql.BENCHMARK_MATCHES, **tables
    )
