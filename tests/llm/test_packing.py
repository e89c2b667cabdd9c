import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from outreach.llm import jobs
from outreach.llm.corpus import get_tokenizer_path
from outreach.llm.packing import assemble_sequences, pack_documents
from outreach.llm.tokenization import Vocabulary
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, read_table_rows
from tests.support import data_dir, physical_plan

TOKENIZER_PATH = get_tokenizer_path(jobs.PACKING_VOCABULARY)
TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
ENCODE = Vocabulary.load(TOKENIZER_PATH).encoder()
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　'.,<1aZéя—日😀",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]


def ids_of(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=400)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text()))
def test_per_word_encoding_matches_reference_tokenizer(texts):
    actual = [
        ids
        for batch in ENCODE(pa.array(texts, pa.string()))
        for ids in batch.to_pylist()
    ]
    assert actual == list(map(ids_of, texts))


def test_other_tokenizer_types_fall_back_to_whole_text_encoding():
    path = get_tokenizer_path("word_bpe_49k.json")
    texts = EDGE_CASE_TEXTS[1:]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    (actual,) = Vocabulary.load(path).encoder()(pa.array(texts))
    assert actual.to_pylist() == [encoding.ids for encoding in expected]


def test_each_document_is_packed_once_and_only_last_sequence_is_padded(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(1, 120_000), "x" * 5000]),
        (4, "x"),
        (None, "no id"),
    ]
    pieces = pack_documents(documents(spark, rows), TOKENIZER_PATH, window=100)
    assert "hashpartitioning" not in physical_plan(pieces)
    sequences = sorted(assemble_sequences(pieces, window=100, pad_id=-1).collect())
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert all(len(row.input_ids) == 100 for row in sequences)
    assert all(-1 not in row.input_ids for row in sequences[:-1])
    unpacked = []
    for row in sequences:
        for piece in row.boundaries:
            if piece.start == 0:
                unpacked.append([piece.doc_id])
            unpacked[-1] += row.input_ids[piece.offset : piece.offset + piece.length]
    assert Counter(map(tuple, unpacked)) == Counter(
        (id_, *ids_of(text), 0) for id_, text in rows
    )


def test_empty_input_produces_no_sequences(spark):
    assert (
        assemble_sequences(pack_documents(documents(spark, []), TOKENIZER_PATH)).count()
        == 0
    )


def test_job_pieces_cover_documents_and_sequences_without_gaps_or_overlaps(spark):
    tokens = {
        row["doc_id"]: [*ids_of(row["text"]), 0]
        for row in read_table_rows("documents", "sf0.001")
    }
    pieces = jobs.packed_pieces(spark, data_dir("sf0.001")).orderBy(
        "sequence_id", "offset"
    )
    doc_offsets = defaultdict(int)
    seq_offsets = defaultdict(int)
    for piece in pieces.collect():
        ids = tokens[piece.doc_id]
        assert (piece.start, piece.offset) == (
            doc_offsets[piece.doc_id],
            seq_offsets[piece.sequence_id],
        )
        assert piece.doc_tokens == len(ids)
        assert piece.ids_crc32 == zlib.crc32(
            np.array(ids[piece.start :][: piece.length], "<u4")
        )
        doc_offsets[piece.doc_id] += piece.length
        seq_offsets[piece.sequence_id] += piece.length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in tokens.items()}
    assert set(list(seq_offsets.values())[:-1]) == {1024}
