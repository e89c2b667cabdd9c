import random
import re
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from outreach.llm import jaccard_join, jobs, jobs_sql
from outreach.llm.jaccard_join import (
    JaccardSettings,
    drop_near_duplicates,
    jaccard_classes,
    jaccard_components,
)
from outreach.llm.links import connected_components
from outreach.llm.shingles import iter_shingle_sets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    classes,
    documents,
    prose,
    query_duckdb,
    read_table_rows,
)
from tests.support import data_dir, create_df


def shingles(text, size):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[k : k + size])
        for k in range(max(len(words) - size + 1, bool(words)))
    }


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(40)}"
    return " ".join(words)


@pytest.fixture
def tile_rows(spark, monkeypatch):
    """Return an accumulator that counts the rows passed to the per-tile join."""
    accumulator = spark.sparkContext.accumulator(0)
    join_tile = jaccard_join._join_tile

    def join_tiles(tiles, jaccard_settings):
        def count_and_join(tile):
            accumulator.add(len(tile))
            return join_tile(tile, jaccard_settings)

        return tiles.applyInArrow(count_and_join, jaccard_join.LINK_SUMMARY_SCHEMA)

    monkeypatch.setattr(jaccard_join, "_join_tiles", join_tiles)
    return accumulator


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aAbÉé\0 \n\x0c\xa0", max_size=30)), st.integers(1, 5)
)
def test_shingle_hashing_preserves_intersection_sizes(texts, size):
    hashed_sets = [
        set(hashes.tolist())
        for hashes in iter_shingle_sets(pa.array(texts, pa.string()), size)
    ]
    raw_sets = [shingles(text, size) for text in texts]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in raw_sets for b in raw_sets
    ]


@pytest.mark.parametrize(
    "rule",
    [
        JaccardSettings(),
        JaccardSettings(words=3, threshold=0.9, block_sets=9, shard_bytes=30_000),
        JaccardSettings(words=1, threshold=0.5, orders=5, block_shingles=1500),
    ],
)
def test_link_counts_and_components_match_brute_force(spark, rule):
    base_text = prose(1, 120)
    passage = prose(2, 60)
    long_text = prose(3, 60_000)
    chain_words = prose(4, 300).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(apply_random_edits(base_text, seed, seed % 4) for seed in range(90)),
        *(f"{base_text} {prose(seed, seed % 5 * 6)}" for seed in range(300, 320)),
        *(f"{passage} {prose(seed, seed % 25)}" for seed in range(100, 150)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 200, 4)),
        *(prose(seed, 30) for seed in range(200, 230)),
        *(
            "one two",
            "ONE\ttwo",
            "one two one two one two",
            base_text.upper(),
            long_text,
            apply_random_edits(long_text, 0, 50),
        ),
    ]
    ids = random.Random(0).sample(range(-500, 500), len(texts))
    shingle_sets = {
        doc_id: shingles(text, rule.words) for doc_id, text in zip(ids, texts)
    }

    def is_similar(a, b):
        intersection_size = len(shingle_sets[a] & shingle_sets[b])
        union_size = len(shingle_sets[a]) + len(shingle_sets[b]) - intersection_size
        return intersection_size and Fraction(
            intersection_size, union_size
        ) >= Fraction(str(rule.threshold))

    rows = jaccard_classes(documents(spark, zip(ids, texts)), rule).collect()
    assert sorted((row.doc_id, row.n_shingles) for row in rows) == sorted(
        (doc_id, len(shingle_set)) for doc_id, shingle_set in shingle_sets.items()
    )
    assert {row.doc_id: (row.n_links, row.component_id) for row in rows} == classes(
        ids, is_similar
    )
    component_rows = jaccard_components(
        documents(spark, zip(ids, texts)), rule
    ).collect()
    assert sorted(component_rows) == sorted(
        (r.doc_id, r.n_shingles, r.component_id) for r in rows
    )


def test_documents_differing_only_in_unique_words_are_collapsed_before_comparison(
    spark, tile_rows
):
    template = prose(1, 100)
    linked_base = prose(2, 100)
    unlinked_base = prose(3, 100)
    texts = [
        *(f"{template} serial{n}" for n in range(3000)),
        *(f"{linked_base} {prose(n, 20)}" for n in range(3000, 3100)),
        linked_base,
        *(f"{unlinked_base} {prose(n, 20)}" for n in range(3101, 3200)),
    ]
    rows = jaccard_classes(documents(spark, enumerate(texts))).collect()
    expected = dict.fromkeys(range(3000), (2999, 0)) | dict.fromkeys(
        range(3000, 3100), (1, 3000)
    )
    expected |= {3100: (100, 3000)} | {n: (0, n) for n in range(3101, 3200)}
    assert {row.doc_id: (row.n_links, row.component_id) for row in rows} == expected
    assert tile_rows.value < 20


def test_large_near_duplicate_cluster_is_connected_with_linear_work(spark, tile_rows):
    base_text = prose(1, 400)
    docs_df = documents(
        spark, ((n, apply_random_edits(base_text, n, 3)) for n in range(1500))
    )
    result_df = jaccard_components(docs_df, JaccardSettings(block_sets=20))
    assert dict(result_df.groupBy("component_id").count().collect()) == {0: 1500}
    assert tile_rows.value <= 5 * 1500


def test_additional_orderings_prune_candidates_with_shared_lines(spark, tile_rows):
    rng = random.Random(0)
    lines = [prose(n, 12) for n in range(60)]
    texts = [" ".join(rng.sample(lines, 8)) for _ in range(2000)]
    docs_df = documents(
        spark, enumerate([*texts, *(f"{text} {lines[0]}" for text in texts[:20])])
    )
    baseline_result = sorted(
        jaccard_classes(docs_df, JaccardSettings(orders=1)).collect()
    )
    baseline_tile_rows = tile_rows.value
    assert (
        sorted(jaccard_classes(docs_df, JaccardSettings(orders=3)).collect())
        == baseline_result
    )
    assert [row.component_id for row in baseline_result[2000:]] == list(range(20))
    assert tile_rows.value - baseline_tile_rows < baseline_tile_rows / 10


def test_deduplication_keeps_unrelated_texts_with_same_id(spark):
    rows = [(1, prose(1, 50)), (1, prose(2, 50)), (2, prose(2, 50)), (2, prose(3, 50))]
    deduplicated_df = drop_near_duplicates(
        documents(spark, rows).selectExpr("*", "0 AS doc_key")
    )
    assert sorted(row[:2] for row in deduplicated_df.collect()) == sorted(
        [*rows[:2], rows[3]]
    )


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d e f g h i j"),
        (2, "a b c d e f g h i"),
        (3, "a b c d e f g h"),
    ]
    result_df = jaccard_classes(
        documents(spark, rows), JaccardSettings(words=1, threshold=0.9)
    )
    assert dict(result_df.select("doc_id", "component_id").collect()) == {
        1: 1,
        2: 1,
        3: 3,
    }


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    text = prose(1, 200)
    rows = [
        (5, text),
        (5, text),
        (7, apply_random_edits(text, 0, 1)),
        (7, text),
        (8, None),
        (9, None),
        (None, text),
    ]
    docs_df = documents(spark, rows).select("text", "salt", "doc_id", "start")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(str(row.doc_id) for row in deduplicated_df.collect()) == [
        "5",
        "8",
        "9",
        "None",
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_connected_components_on_shuffled_chain_and_star_graph(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((leaf, 999) for leaf in range(300, 400))]
    roots = dict(
        connected_components(
            create_df(spark, "node bigint, parent bigint", edges)
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(301, 400), 999], 300
    )


def test_similar_documents_job_matches_reference_sql(spark):
    actual = sorted(
        map(tuple, jobs.similar_documents(spark, data_dir("sf0.01")).collect())
    )
    corpus = pa.Table.from_pylist(read_table_rows("documents"))
    assert actual == query_duckdb(jobs_sql.SIMILAR_DOCUMENTS, documents=corpus)
    assert sum(doc_id != component_id for doc_id, _, component_id, _ in actual) > 50
