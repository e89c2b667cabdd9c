"""Jobs that run each corpus operator on a directory of Parquet tables: `job(spark, data_dir)`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outreach.functions.sql import literal, is_in
from outreach.llm import warc
from outreach.llm.corpus import read_table, get_tokenizer_path
from outreach.llm.jaccard_join import JaccardSettings, jaccard_classes
from outreach.llm.language_id import identify_language, train_language_model
from outreach.llm.lexical_search import search_documents
from outreach.llm.neighbours import TreeIndex
from outreach.llm.packing import pack_documents
from outreach.llm.pieces import PieceModel, encode_and_verify
from outreach.llm.pii import IDENTIFIER_KINDS, sanitise
from outreach.llm.quality import score_quality, train_quality_model
from outreach.llm.range_join import cosine_classes
from outreach.llm.secret_examples import generate_synthetic_findings
from outreach.llm.secret_scan import scan_secrets, train_secret_model
from outreach.llm.toxicity import score_toxicity, train_toxicity_model
from outreach.llm.whitening import fit_whitening, whiten
from outreach.sources.storage import materialize, scratch_path

PACKING_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def archive_pages(
    spark: SparkSession, data_dir: str, out_path: str | None = None
) -> DataFrame:
    """Write `pages` as deduplicated WARC files, then read them back and summarise each page."""
    path = out_path or scratch_path(spark, "archives")
    pages = read_table(spark, data_dir, "pages")
    warc.write_archives(warc.deduplicate(warc.build_response_records(pages)), path)
    records = warc.read_archives(spark, path).selectExpr(
        "page_id",
        "bigint(length(payload)) AS payload_bytes",
        "payload_digest",
        "record_type",
        "record_id",
        "refers_to_id",
    )
    payload_columns = ["payload_bytes", "payload_digest"]
    resolved = warc.resolve_revisits(materialize(records, "records"), payload_columns)
    return resolved.selectExpr(
        "page_id", *payload_columns, "record_type", "original_page_id AS refers_to"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    docs = read_table(spark, data_dir, "documents")
    components = jaccard_classes(docs, JaccardSettings(words=3, threshold=0.9))
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return TreeIndex.build(vectors).search(vectors.filter("vec_id % 100 = 0"), k=10)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return each piece with its checksum."""
    docs = read_table(spark, data_dir, "documents")
    pieces = pack_documents(docs, get_tokenizer_path(PACKING_VOCABULARY, tokenizer_dir))
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact the credentials in every document and report the findings."""
    model = train_secret_model(generate_synthetic_findings(spark))
    return scan_secrets(read_table(spark, data_dir, "documents"), model)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's personal identifiers, and list all spans that sanitising replaces."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    count_exprs = (
        f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}"
        for kind in IDENTIFIER_KINDS
    )
    identifier_spans = f"filter(spans, s -> {is_in('s.kind', IDENTIFIER_KINDS)})"
    return sanitise(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *count_exprs,
        f"sha2({format_spans(identifier_spans)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a third of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = "crc32(string(doc_id)) % 3 = 1"
    predictions = identify_language(
        docs, train_language_model(docs.filter(f"NOT ({held_out})"))
    )
    return predictions.selectExpr(
        "doc_id", f"{held_out} AS held_out", "lang_pred", "score"
    )


def document_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document as SentencePiece ids, and check that they decode to its text."""
    model = PieceModel.load(get_tokenizer_path(PIECE_VOCABULARY, tokenizer_dir))
    encoded = encode_and_verify(read_table(spark, data_dir, "documents"), model)
    return encoded.selectExpr(
        "doc_id", "bigint(size(ids)) AS n_pieces", "ids", "round_trips"
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings at cosine similarity >= 0.9, marking each cluster's lowest id as kept."""
    return cosine_classes(read_table(spark, data_dir, "embeddings"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a fifth of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = "crc32(string(doc_id)) % 5 = 0"
    labels = read_table(spark, data_dir, "labels").filter(f"NOT ({held_out})")
    return score_toxicity(docs, train_toxicity_model(docs, labels)).selectExpr(
        "doc_id", f"{held_out} AS held_out", "score", "int(score >= 0.5) AS predicted"
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-matching documents for each benchmark item."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return search_documents(docs, items, k=10)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out a quarter of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = "crc32(string(doc_id)) % 4 = 2"
    labels = read_table(spark, data_dir, "labels").filter(f"NOT ({held_out})")
    return score_quality(docs, train_quality_model(docs, labels)).selectExpr(
        "doc_id", f"{held_out} AS held_out", "score", "int(score >= 0.7) AS predicted"
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten embeddings quantised to steps of 1/64, with one row per vector and leading component.

    Quantisation makes vectors that differ only by noise count once. `deviation` is a vector's
    squared distance from the mean times `n` squared, which is an integer. With tens of millions of
    vectors it overflows 64 bits; it is then null, and the decimal `large_deviation` holds the value.
    """
    quantise_expr = (
        "IF(abs(c) < double('inf'), try_add(floor(64 * double(c)), 1000000), NULL)"
    )
    vectors = read_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id", f"transform(embedding, c -> {quantise_expr}) AS embedding"
    )
    model = fit_whitening(vectors, n_components=16)
    origin, sums = (
        f"CAST({literal(list(map(int, values)))} AS array<bigint>)"
        for values in (model.origin, model.sums)
    )
    shifted = (
        f"zip_with(embedding, {origin}, (x, o) -> try_subtract(coalesce(x, 0), o))"
    )
    scaled_diff = f"try_subtract(try_multiply(x, {model.n_vectors}L), s)"
    scaled_diffs = f"zip_with({shifted}, {sums}, (x, s) -> {scaled_diff})"

    def deviation_expr(dtype: str) -> str:
        square = f"try_multiply(CAST(gap AS {dtype}), gap)"
        return f"aggregate({scaled_diffs}, CAST(0 AS {dtype}), (total, gap) -> try_add(total, {square}))"

    overflow_expr = f"IF(deviation IS NULL, {deviation_expr('DECIMAL(38, 0)')}, NULL) AS large_deviation"
    return (
        whiten(vectors, model)
        .selectExpr("*", f"{deviation_expr('BIGINT')} AS deviation")
        .selectExpr("vec_id", "deviation", overflow_expr, "whitened AS scores")
        # Plain posexplode would filter on the scores first, and so project every vector twice.
        .selectExpr("*", "posexplode_outer(scores) AS (place, whitened)")
        .filter("place IS NOT NULL")
        .selectExpr(
            "vec_id",
            "place + 1 AS component",
            f"{model.n_vectors}L AS n",
            "deviation",
            "whitened",
            f"double({literal(model.explained.tolist())}[place]) AS explained",
            f"{literal(model.identity_error)} AS identity_error",
            "large_deviation",
        )
    )
