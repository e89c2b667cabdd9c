import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from outreach.llm import jobs
from outreach.llm.corpus import get_tokenizer_path
from outreach.llm.piece_lattice import PieceLattice
from outreach.llm.pieces import PieceModel, decode_ids, encode_and_verify, encode_texts
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, read_table_rows, table
from tests.support import data_dir

TOKENIZER_PATH = get_tokenizer_path(jobs.PIECE_VOCABULARY)
FRAGMENTS = [
    *" \n\t▁.,-=0aetéяß日😀",
    "   ",
    "the",
    "ing",
    "tion",
    "----",
    "<s>",
    "<0x41>",
]


def make_random_texts(fragments, count):
    rng = random.Random(0)
    return ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(count)]


def assert_matches_sentencepiece(spark, path, texts):
    processor = SentencePieceProcessor(model_file=path)
    model = PieceModel.load(path)
    encoded = encode_texts(documents(spark, enumerate(texts)), model).cache()
    expected = dict(
        enumerate(processor.encode([text or "" for text in texts], num_threads=1))
    )
    assert dict(encoded.collect()) == expected
    decoded = dict(decode_ids(encoded, model).collect())
    assert decoded == {
        doc_id: processor.decode(ids) for doc_id, ids in expected.items()
    }


@settings(deadline=None)
@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=4), st.integers(-9, -1)),
    st.text("ab", max_size=10),
)
def test_viterbi_finds_optimal_segmentation(multi_char_scores, word):
    scores = {"a": -4, "b": -3, **multi_char_scores}

    def best_score(suffix):
        candidates = (
            s + best_score(suffix[len(p) :])
            for p, s in scores.items()
            if suffix.startswith(p)
        )
        return max(candidates, default=0)

    pieces = PieceLattice.for_unigram(scores).segment(word)
    assert "".join(pieces) == word and sum(map(scores.get, pieces)) == best_score(word)


def test_bpe_encoding_and_decoding_match_sentencepiece(spark):
    long_runs = [" " * size + "x" for size in range(40)] + [
        "a" * 20_001,
        "=" * 999,
        prose(1, 30_000),
    ]
    source_code = Path(random.__file__).read_text()
    assert_matches_sentencepiece(
        spark,
        TOKENIZER_PATH,
        [*EDGE_CASE_TEXTS, *long_runs, source_code, *make_random_texts(FRAGMENTS, 600)],
    )


@pytest.mark.parametrize("with_ties", [False, True])
def test_unigram_encoding_and_decoding_match_sentencepiece(spark, tmp_path, with_ties):
    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type=1):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([24, piece_type]),
        )

    # Build a synthetic model file: unknown, control and user-defined pieces, plus random ones.
    rng = random.Random(1)
    texts = {
        *"▁abc",
        *("▁" * (k % 2) + "".join(rng.choices("abc", k=k % 4 + 1)) for k in range(60)),
    }
    # Without repeated letters, no two segmentations use the same pieces and so tie on score.
    texts = sorted(text for text in texts if with_ties or len(set(text)) == len(text))
    special = (
        encode_piece("<unk>", 0, 2)
        + encode_piece("<s>", 0, 3)
        + encode_piece("<sep>", 0, 4)
    )
    normal = b"".join(
        encode_piece(text, -2 if with_ties else -1 - 5 * rng.random()) for text in texts
    )
    (tmp_path / "small.model").write_bytes(
        special + normal + encode_field(3, encode_field(1, b"identity"))
    )
    samples = make_random_texts(["abc ", "cab ", "bca", " ", "x", "é", "<sep>"], 200)
    assert_matches_sentencepiece(
        spark, str(tmp_path / "small.model"), [*EDGE_CASE_TEXTS, *samples]
    )


def test_decode_handles_arbitrary_null_and_out_of_range_ids(spark):
    processor = SentencePieceProcessor(model_file=TOKENIZER_PATH)
    rng = random.Random(0)
    id_lists = [
        rng.choices([*range(400), 28705], k=rng.randrange(12)) for _ in range(200)
    ]
    id_lists = [ids for ids in id_lists if not {1, 2} & set(ids)] + [[1, 28705, 264, 2]]
    rows = [*enumerate(id_lists), (-1, None), (-2, [None, 99_999, -5])]
    encoded = table(spark, {"doc_id": pa.int64(), "given": pa.list_(pa.int32())}, rows)
    decoded = dict(
        decode_ids(
            encoded.selectExpr("doc_id", "given AS ids"),
            PieceModel.load(TOKENIZER_PATH),
        ).collect()
    )
    assert decoded == {
        **dict(enumerate(map(processor.decode, id_lists))),
        -1: "",
        -2: " ⁇ " * 3,
    }


@pytest.mark.parametrize(
    "rows", [[], [(1, "same", True), (1, "same", True), (None, "a▁b", False)]]
)
def test_each_row_reports_whether_it_round_trips(spark, rows):
    result = encode_and_verify(
        documents(spark, [row[:2] for row in rows]), PieceModel.load(TOKENIZER_PATH)
    )
    pairs = result.select("doc_id", "round_trips").collect()
    assert sorted(map(tuple, pairs), key=str) == [row[::2] for row in rows]


def test_job_encodes_every_document(spark):
    processor = SentencePieceProcessor(model_file=TOKENIZER_PATH)
    expected = {
        row["doc_id"]: processor.encode(row["text"])
        for row in read_table_rows("documents", "sf0.001")
    }
    rows = jobs.document_piece_ids(spark, data_dir("sf0.001")).collect()
    assert {row.doc_id: row.ids for row in rows} == expected
    assert all(row.round_trips and row.n_pieces == len(row.ids) for row in rows)
