"""Encoding texts to SentencePiece token ids, and back, with the ``tokenizers`` library.

The library's tokenizer is rebuilt from the model file: normaliser, the mark that
stands for spaces, unigram scores or merges, and the fallback to single bytes.
Before a job uses it, its ids are compared with those of the original library.

Where a model takes texts as they are and its pieces keep to words, words are encoded
once per slice of texts and their ids then put together for each text. Other models,
such as those that normalise characters or squeeze spaces, encode whole texts.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from inkmeans.llm.piece_model import BPE, BYTE, CONTROL, MARK, NORMAL, USER_DEFINED, PieceModel, parse_model, pre_tokens, read_model
from inkmeans.llm.tables import read_documents
from inkmeans.llm.words import by_slice

# Texts whose ids are compared before a job starts, besides every piece of the model.
PROBES = ["", " ", "  two  spaces  ", "line\nbreak\ttab", "\U0001f600 中文字 naïve Łódź", "0x1F 3.14 a_b-c", "▁mark"]


def build_tokenizer(model: PieceModel, prefix: bool = True):
    """A ``tokenizers.Tokenizer`` that encodes as the model does; ``prefix`` adds the space before each text."""
    from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

    if model.algorithm == BPE:
        ids = {piece: i for i, piece in enumerate(model.pieces)}
        merges = []
        for i, piece in enumerate(model.pieces):
            if model.kinds[i] == NORMAL:
                halves = ((piece[:at], piece[at:]) for at in range(1, len(piece)))
                merges += [(-model.scores[i], i, ids[a], ids[b], a, b) for a, b in halves if a in ids and b in ids]
        tokenizer = Tokenizer(models.BPE(ids, [(a, b) for *_, a, b in sorted(merges)], fuse_unk=True,
                                         unk_token=model.pieces[model.unknown_id], byte_fallback=model.byte_fallback))
    else:
        tokenizer = Tokenizer(models.Unigram(list(zip(model.pieces, model.scores, strict=True)), model.unknown_id,
                                             model.byte_fallback))
    steps = [normalizers.Precompiled(model.char_map)] if model.char_map else []
    if model.squeeze_spaces:
        steps += [normalizers.Replace(Regex("^ +| +$"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
    if prefix and model.dummy_prefix:
        steps.append(normalizers.Prepend(MARK))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
    if model.keeps_to_words:
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARK}+[^{MARK}]*"), "isolated")
    tokenizer.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(),
                                           decoders.Strip(" ", int(model.dummy_prefix), 0)])
    return tokenizer


def differing_texts(model: bytes, texts: list[str]) -> list[str]:
    """Those of ``texts`` to which the rebuilt tokenizer and the original library give different ids."""
    from sentencepiece import SentencePieceProcessor

    rebuilt = build_tokenizer(parse_model(model)).encode_batch(texts, add_special_tokens=False)
    original = SentencePieceProcessor(model_proto=model).encode(texts, num_threads=1)
    return [text for text, a, b in zip(texts, rebuilt, original, strict=True) if a.ids != b]


def _piece_bytes(model: PieceModel) -> pa.Array:
    """What each token adds to a text."""
    return pa.array([bytes([int(piece[3:5], 16)]) if kind == BYTE else b"" if kind == CONTROL
                     else piece.replace(MARK, " ").encode()
                     for piece, kind in zip(model.pieces, model.kinds, strict=True)], pa.binary())


def _join(ids: pa.ListArray, pieces: pa.Array) -> pa.Array:
    """Texts from lists of token ids, each with the space that encoding puts first."""
    return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, pieces.take(ids.values)), b"")


def encode_texts(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text",
                 threads: int | None = None) -> DataFrame:
    """One row per row of ``docs``: doc_id, token_ids, n_tokens and round_trip.

    ``round_trip`` tells whether decoding the ids gives the text again, with
    the model's own mark for a space taken as a space; it is false where the
    model's normaliser changed the text. Null and empty texts
    have no tokens; no begin or end tokens are added; other columns are
    ignored. ``threads`` encode each batch, by default as many as the session
    reserves cores for a task (``spark.task.cpus``). Rows that repeat an id each
    get their own result; an empty table gives no rows. Raises ValueError for
    a model whose rebuilt tokenizer gives other ids than the original library
    for a few odd texts or any of its own pieces.
    """
    threads = threads or int(docs.sparkSession.conf.get("spark.task.cpus", "1"))
    parsed = parse_model(model)
    usual = [piece.replace(MARK, " ") for piece, kind in zip(parsed.pieces, parsed.kinds, strict=True) if kind in (NORMAL, USER_DEFINED)]
    if wrong := differing_texts(model, PROBES + usual):
        raise ValueError(f"the rebuilt tokenizer differs on {len(wrong)} texts, such as {wrong[0]!r}")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches):
        os.environ["RAYON_NUM_THREADS"] = str(threads)
        os.environ["TOKENIZERS_PARALLELISM"] = "true" if threads > 1 else "false"
        held = parse_model(shared.value)
        by_word = held.splits_at_spaces
        tokenizer = build_tokenizer(held, prefix=not by_word)
        first = " " if held.dummy_prefix else ""
        pieces = _piece_bytes(held)

        def part(batch: pa.RecordBatch):
            if by_word:
                tokens, per_text = pre_tokens(batch.column(1))
            else:
                tokens, per_text = pc.fill_null(batch.column(1), ""), np.ones(batch.num_rows, np.int64)
            words = tokens.dictionary_encode()
            found = [e.ids for e in tokenizer.encode_batch(words.dictionary.to_pylist(), add_special_tokens=False)]
            size = np.fromiter(map(len, found), np.int64, len(found))
            flat = pa.array(np.fromiter(chain.from_iterable(found), np.int32, size.sum()))
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(size)).astype(np.int32)), flat)
            taken = lists.take(words.indices)
            ends = np.append(0, np.cumsum(per_text))
            edges = taken.offsets.to_numpy()[ends]
            ids = pa.ListArray.from_arrays(pa.array((edges - edges[0]).astype(np.int32)), taken.flatten())
            text = pc.replace_substring(pc.fill_null(batch.column(1), ""), MARK, " ")
            text = pc.binary_join_element_wise(pc.if_else(pc.equal(text, ""), "", first), text, "").cast(pa.binary())
            same = pc.equal(_join(ids, pieces), text)
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, pa.array(np.diff(edges).astype(np.int64)), same],
                                             ["doc_id", "token_ids", "n_tokens", "round_trip"])

        yield from by_slice(part, 1)(batches)

    rows = docs.selectExpr(f"cast(`{id_col}` as long) as doc_id", f"`{text_col}` as text")
    return rows.mapInArrow(encode, "doc_id long, token_ids array<int>, n_tokens long, round_trip boolean")


def decode_ids(encoded: DataFrame, model: bytes, id_col: str = "doc_id", ids_col: str = "token_ids") -> DataFrame:
    """One row per row of ``encoded``: doc_id and the text of its token ids; null ids give an empty text.

    Bytes that form no valid character become U+FFFD.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def decode(batches):
        held = parse_model(shared.value)
        pieces = _piece_bytes(held)
        for batch in batches:
            lists = batch.column(1)
            ids = pa.ListArray.from_arrays(
                pa.array(np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())).astype(np.int32)),
                lists.flatten())
            start = int(held.dummy_prefix)
            texts = [text[start:].decode(errors="replace") for text in _join(ids, pieces).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    rows = encoded.selectExpr(f"cast(`{id_col}` as long) as doc_id", f"cast(`{ids_col}` as array<int>) as ids")
    return rows.mapInArrow(decode, "doc_id long, text string")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token ids, and whether they decode to its text."""
    return encode_texts(read_documents(spark, tables_dir), read_model())
