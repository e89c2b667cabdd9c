import tracemalloc

import numpy as np
import pyarrow as pa

import corpus_pipeline
from outreach.llm import arrays
from outreach.llm.jaccard_join import JaccardSettings, _count_shard_shingles
from tests.llm.support import prose

BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def before_blanks(data, offsets):
    return data == ord(" ")


def as_bytes(words):
    return [list(word.encode()) for word in words]


def collect_filtered_batch_sizes(session):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"size": [batch.nbytes]})

    docs = session.range(0, 2000, 1, 1).selectExpr(
        "id AS doc_id",
        "concat(id, repeat(' word', 1000)) AS text",
        "string(NULL) AS lang",
    )
    filtered_docs = corpus_pipeline.filter_language(session, docs, "")
    return [
        row.size
        for row in filtered_docs.mapInArrow(measure_batches, "size bigint").collect()
    ]


def test_stage_limits_arrow_batch_size(spark):
    sizes = collect_filtered_batch_sizes(spark.newSession())
    assert sum(sizes) > 10_000_000 and max(sizes) < 2 << 20


def test_existing_session_batch_limit_is_not_overridden(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_KEY, "32m")
    assert len(collect_filtered_batch_sizes(session)) == 1


def test_pipeline_unsets_batch_limit_after_run(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    df = session.sql("SELECT 1L AS doc_id, 'word' AS text, string(NULL) AS lang")
    for name in ("documents", "labels"):
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[:1])
    assert corpus_pipeline.run(session, str(tmp_path)).count() == 1
    assert session.conf.get(BATCH_BYTES_KEY, None) is None


def test_shingle_counting_has_bounded_peak_memory():
    words = np.random.default_rng(1).integers(10**6, size=(2000, 504))
    shard = pa.table(
        {"shard": [0] * 2000, "text": [" ".join(map(str, r)) for r in words.tolist()]}
    )
    tracemalloc.start()
    try:
        shingle_counts = _count_shard_shingles(shard, JaccardSettings(), 27)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (
        arrays.unpack_column(shingle_counts["counts"], np.uint32)[0].sum() == 1_000_000
    )
    assert peak_bytes < 3.5 * 8_000_000


def test_encoding_has_bounded_memory_and_encodes_each_word_once():
    texts = pa.array([prose(seed, 500) for seed in range(10)] * 800)
    encoded_words = []

    def encode(words):
        encoded_words.extend(words)
        return [[len(word)] for word in words]

    baseline_bytes = pa.total_allocated_bytes()
    batches = arrays.encode_by_segments(texts, before_blanks, encode)
    assert (
        max(pa.total_allocated_bytes() - baseline_bytes for _ in batches)
        < texts.nbytes / 4
    )
    assert len(encoded_words) == len(set(encoded_words))


def test_token_ids_are_unchanged_after_word_cache_resets(monkeypatch):
    monkeypatch.setattr(arrays, "_KNOWN_BYTES", 5000)
    cache = arrays.WordTokenCache()
    for seed in range(20):
        texts = [prose(seed, 40, "ab"), "", prose(seed // 2, 40, "ab")]
        (actual,) = arrays.encode_by_segments(
            pa.array(texts), before_blanks, as_bytes, cache
        )
        assert actual.to_pylist() == as_bytes(texts)
