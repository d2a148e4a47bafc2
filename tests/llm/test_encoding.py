"""Token ids against the original library, and decoding against the texts."""

import os
import struct

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from inkmeans.llm import encoding
from inkmeans.llm.piece_model import UNIGRAM, PieceModel, parse_model, read_model
from rows import documents, no_documents, odd_documents


@pytest.fixture(scope="module")
def original():
    return SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_ids_equal_the_library_and_decode_to_the_text(spark, folder, request, original):
    path = request.getfixturevalue(folder)
    _, pairs = documents(spark, path)
    encoded = encoding.encoded_documents(spark, path)
    rows = {r.doc_id: r for r in encoded.collect()}
    assert {i: r.token_ids for i, r in rows.items()} == {i: original.encode(t or "") for i, t in pairs}
    assert all(r.round_trip and r.n_tokens == len(r.token_ids) for r in rows.values())
    decoded = {r.doc_id: r.text for r in encoding.decode_ids(encoded, read_model()).collect()}
    assert decoded == {i: t or "" for i, t in pairs}


def test_odd_rows(spark, original):
    docs = odd_documents(spark)
    encoded = encoding.encode_texts(docs, read_model())
    expected = sorted((r.doc_id or 0, original.encode(r.text or "")) for r in docs.collect())
    assert sorted((r.doc_id or 0, r.token_ids) for r in encoded.collect()) == expected
    assert encoded.filter("not round_trip").isEmpty()
    assert encoding.encode_texts(no_documents(spark), read_model()).count() == 0
    assert encoding.decode_ids(spark.createDataFrame([(1, None), (2, [])], "doc_id long, token_ids array<int>"),
                               read_model()).filter("text = ''").count() == 2


def test_as_many_threads_as_a_task_has_cores(spark, monkeypatch):
    def report(part, size):
        def threads(batches):
            for _ in batches:
                count, parallel = int(os.environ["RAYON_NUM_THREADS"]), os.environ["TOKENIZERS_PARALLELISM"] == "true"
                yield pa.RecordBatch.from_arrays(
                    [pa.array([count]), pa.array([[0]], pa.list_(pa.int32())), pa.array([0]), pa.array([parallel])],
                    ["doc_id", "token_ids", "n_tokens", "round_trip"])
        return threads

    monkeypatch.setattr(encoding, "by_slice", report)
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    for cores in (1, 3):
        session.conf.set("spark.task.cpus", str(cores))
        docs = session.createDataFrame([(1, "a text")], "doc_id long, text string")
        for given, expected in ((None, cores), (2, 2)):
            row = encoding.encode_texts(docs, read_model(), threads=given).first()
            assert (row.doc_id, row.round_trip) == (expected, expected > 1)


def test_whole_texts_and_settings(original):
    model = read_model()
    parsed = parse_model(model)
    assert parsed.byte_fallback and parsed.splits_at_spaces and len(parsed.pieces) == original.vocab_size()
    text = "  Spaces  before, and\n\nlines \U0001f600 "
    tokenizer = encoding.build_tokenizer(parsed)
    assert tokenizer.encode(text, add_special_tokens=False).ids == original.encode(text)
    assert tokenizer.decode(original.encode(text)) == text


def test_unigram_scores_choose_the_pieces():
    # A made-up model in which "ab" + "c" scores better than "a" + "bc".
    pieces = {"<unk>": 0.0, "▁": -2.0, "a": -3.0, "bc": -3.5, "ab": -2.0, "c": -2.5, "b": -9.0}
    model = PieceModel(list(pieces), list(pieces.values()), [2, *[1] * 6], UNIGRAM, squeeze_spaces=False)
    assert encoding.build_tokenizer(model).encode("abc").tokens == ["▁", "ab", "c"]


def varint(n):
    return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + varint(n >> 7)


def message(*fields):
    """A protocol buffer message of (field number, value) pairs."""
    out = b""
    for number, value in fields:
        if isinstance(value, float):
            out += varint(number << 3 | 5) + struct.pack("<f", value)
        elif isinstance(value, int):
            out += varint(number << 3) + varint(value)
        else:
            data = value.encode() if isinstance(value, str) else value
            out += varint(number << 3 | 2) + varint(len(data)) + data
    return out


def small_unigram_model(char_map):
    """A made-up unigram model with byte fallback that squeezes spaces, and maps characters if given a map."""
    words = {"▁": -3.0, "▁the": -2.5, "th": -4.0, "e": -4.5, "fi": -4.2, "f": -6.0, "i": -5.5, "n": -5.0, "ine": -4.4, "▁fin": -4.3,
             "t": -5.2, "h": -5.3, "1": -6.1, "2": -6.2, ".": -5.9, "▁▁": -7.0}
    pieces = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3), *[(f"<0x{b:02X}>", 0.0, 6) for b in range(256)],
              *[(piece, score, 1) for piece, score in words.items()]]
    return message(*[(1, message((1, piece), (2, score), (3, kind))) for piece, score, kind in pieces],
                   (2, message((3, UNIGRAM), (35, 1))), (3, message((1, "own"), (2, char_map), (3, 1), (4, 1), (5, 1))))


@pytest.mark.parametrize("rule", ["nmt_nfkc", None])
def test_models_that_normalise_encode_whole_texts(spark, rule):
    char_map = parse_model(SentencePieceNormalizer(rule_name=rule).serialized_model_proto()).char_map if rule else b""
    assert bool(char_map) == bool(rule)
    model = small_unigram_model(char_map)
    library = SentencePieceProcessor(model_proto=model)
    texts = ["the fine", "  the   fin  ", "the \ufb01ne \uff11\u00b2.", "tie\n\nthe\t", "", None, " ", "\U0001f600 the", "the fine"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = encoding.encode_texts(docs, model).orderBy("doc_id").collect()
    assert [r.token_ids for r in rows] == [library.encode(text or "") for text in texts]
    assert rows[0].round_trip and rows[4].round_trip and not rows[1].round_trip and rows[2].round_trip == (rule is None)
