import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tagsift.llm import queries
from tagsift.llm.bpe import ByteBPE, encode_texts
from tagsift.llm.packing import OpenSequences, cut, pack_documents
from tagsift.llm.token_files import document_positions, read_tokens, write_token_files
from tagsift.llm.tokens import WordTokenizer

# Made-up texts with white space, control tokens and scripts that are easy to split wrongly.
ODD_TEXTS = [
    None, "", " ", "a", "a  b", " a", "a ", "a\n\nb", "\n", "a\tb c\t d", "  \n  ", "aaaaaaa aaa",
    "x<|endoftext|>y z <|endoftext|>", "é  b", " a  b　c", "a\x1c b!\x1c c",
    "it's we'll  'd 'S", "日本語のテキスト 12345 🙂🙂", "word, word. word; (word) 'word'", "\r\nx\r\n",
    "long" * 9000, "q" * 5000,
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def reference(path):
    return Tokenizer.from_file(path)


def rows_of(spark, texts):
    return spark.createDataFrame(
        [(k, text, "x") for k, text in enumerate(texts)], "doc_id long, text string, ids string"
    )


def expected_ids(reference, text):
    return reference.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("encoder", [WordTokenizer, ByteBPE])
def test_ids_equal_the_tokenizer_library(encoder, path, reference, spark, tiny_tables):
    texts = ODD_TEXTS + [r.text for r in spark.read.parquet(f"{tiny_tables}/documents.parquet").collect()]
    tool = encoder(path, limit=2000)
    for text, ids in zip(texts, tool.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == expected_ids(reference, text), repr(text)[:80]


def test_decoding_equals_the_tokenizer_library(path, reference):
    bpe = ByteBPE(path)
    samples = [expected_ids(reference, text) for text in ODD_TEXTS] + [[], [200, 201, 0], [50256, 5]]
    decoded = bpe.decode([np.array(ids, "<u4").tobytes() for ids in samples])
    assert decoded == [reference.decode(ids, skip_special_tokens=False) for ids in samples]


def test_encode_texts_keeps_all_rows(spark, path, reference):
    rows = encode_texts(rows_of(spark, ODD_TEXTS), path, decode=True).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(ODD_TEXTS)))
    for r in rows:
        assert r.decoded == (ODD_TEXTS[r.doc_id] or "")
        assert r.n_tokens == len(expected_ids(reference, ODD_TEXTS[r.doc_id]))
    assert encode_texts(rows_of(spark, ODD_TEXTS).limit(0), path).count() == 0


def test_cut_gives_full_pieces_after_the_first():
    assert cut(1, 8) == [(0, 1)]
    assert cut(8, 8) == [(0, 8)]
    assert cut(16, 8) == [(0, 8), (8, 8)]
    assert cut(19, 8) == [(0, 3), (3, 8), (11, 8)]


def test_best_fit_takes_the_fullest_sequence_with_room_and_closes_the_fullest():
    open_sequences = OpenSequences(capacity=10, places=2)
    assert open_sequences.place(7) == (0, 0)
    assert open_sequences.place(5) == (1, 0)
    assert open_sequences.place(3) == (0, 7)
    assert open_sequences.place(6) == (2, 0)
    assert open_sequences.place(9) == (3, 0)  # no room anywhere: sequence 2 closes
    assert open_sequences.place(4) == (1, 5)


def check_packing(pieces, documents, capacity):
    """Every id in one piece, sequences gapless and within capacity."""
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    assert set(by_doc) == set(documents)
    for doc_id, own in by_doc.items():
        own.sort(key=lambda p: p.piece)
        assert [p.piece for p in own] == list(range(len(own)))
        assert b"".join(bytes(p.ids) for p in own) == documents[doc_id]
        assert len(own) == 1 or all(p.length == capacity for p in own[1:])
        assert len(own) == -(-len(documents[doc_id]) // 4 // capacity)
    for own in by_sequence.values():
        at = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= capacity
    return len(by_sequence)


def test_packing_is_complete_and_tight(spark, path, reference, tiny_tables):
    docs = spark.read.parquet(f"{tiny_tables}/documents.parquet")
    ids = {
        r.doc_id: np.array(expected_ids(reference, r.text) + [0], "<u4").tobytes() for r in docs.collect()
    }
    n = check_packing(pack_documents(docs.coalesce(1), path).collect(), ids, 2048)
    assert n <= 1.02 * sum(len(i) // 4 for i in ids.values()) / 2048 + 1

    odd = {k: np.array(expected_ids(reference, t) + [0], "<u4").tobytes() for k, t in enumerate(ODD_TEXTS)}
    check_packing(pack_documents(rows_of(spark, ODD_TEXTS), path, capacity=64).collect(), odd, 64)
    assert pack_documents(docs.limit(0), path).count() == 0


def test_token_files_keep_document_order(spark, path, reference, tmp_path):
    folder = str(tmp_path / "tokens")
    write_token_files(rows_of(spark, ODD_TEXTS).repartition(3), folder, path, end_id=2)
    start = 0
    for r in sorted(document_positions(spark, folder).collect(), key=lambda r: r.doc_id):
        assert r.ids == expected_ids(reference, ODD_TEXTS[r.doc_id]) + [2]
        assert (r.start, r.n_tokens) == (start, len(r.ids))
        start += r.n_tokens
    plan = read_tokens(spark, folder).where("doc_id = 3").select("n_tokens")._jdf.queryExecution().toString()
    assert "GreaterThan" not in plan and "EqualTo(doc_id,3)" in plan
    assert "ReadSchema: struct<doc_id:bigint,n_tokens:bigint>" in plan


def test_null_ids_repeated_rows_and_empty_tables(spark, path, reference, tmp_path):
    texts = [(None, "one two"), (None, None), (3, "one two"), (3, "one two"), (1, "")]
    # Further columns have the names of results.
    rows = [(doc_id, text, "part", 1.5) for doc_id, text in texts]
    odd = spark.createDataFrame(rows, "doc_id long, text string, ids string, start double").repartition(3)
    expected = sorted((doc_id or 0, expected_ids(reference, text) + [2]) for doc_id, text in texts)

    write_token_files(odd, str(tmp_path / "odd"), path, end_id=2)
    found = document_positions(spark, str(tmp_path / "odd")).orderBy("start").collect()
    assert sorted((r.doc_id or 0, r.ids) for r in found) == expected
    assert [r.doc_id for r in found] == [None, None, 1, 3, 3]
    assert [r.start for r in found] == [sum(r.n_tokens for r in found[:k]) for k in range(len(found))]

    packed = pack_documents(odd, path).collect()
    assert sorted((r.doc_id or 0, r.length) for r in packed) == sorted((k, len(ids)) for k, ids in expected)
    ends = {(r.sequence_id, r.offset + r.length) for r in packed}
    assert len(ends) == len(packed)
    assert all(r.offset == 0 or (r.sequence_id, r.offset) in ends for r in packed)

    write_token_files(odd.limit(0), str(tmp_path / "none"), path, end_id=2)
    assert document_positions(spark, str(tmp_path / "none")).count() == 0


def test_digests_of_the_jobs(spark, path, reference, tiny_tables):
    ids = {
        r.doc_id: (expected_ids(reference, r.text), r.text)
        for r in spark.read.parquet(f"{tiny_tables}/documents.parquet").collect()
    }
    for r in queries.bpe_round_trip(spark, tiny_tables).collect():
        own, text = ids[r.doc_id]
        assert r.ids_sha256 == hashlib.sha256(np.array(own, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    for r in queries.token_file_index(spark, tiny_tables).collect():
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.doc_id][0] + [2], "<u4").tobytes())
    for r in queries.packed_sequences(spark, tiny_tables).collect():
        own = (ids[r.doc_id][0] + [0])[r.start : r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(np.array(own, "<u4").tobytes())
