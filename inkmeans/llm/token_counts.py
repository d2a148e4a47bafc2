"""Token counts of texts under a SentencePiece model, without keeping any token ids.

A pre-token is a word with the spaces before it. Pieces never reach past one, so
a text has as many tokens as its pre-tokens together. Each slice of texts lists
its distinct pre-tokens, counts the pieces of each once, and joins the counts to
the pre-tokens' occurrences per document.

Joining over the whole corpus instead would shuffle every distinct word of every
document, more than the texts themselves; within a slice nothing is shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkmeans.llm.piece_model import parse_model, pre_tokens, read_model
from inkmeans.llm.tables import read_documents
from inkmeans.llm.words import by_slice

TOKEN_LIMIT = 4096


def count_tokens(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes and n_tokens, without begin and end tokens.

    ``model`` is the content of a SentencePiece model file. Null and empty
    texts have no bytes and no tokens; other columns are ignored. Models
    whose pieces may cross words count each whole text as one pre-token.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)
    by_word = parse_model(model).splits_at_spaces

    def count(batches):
        from sentencepiece import SentencePieceProcessor

        encoder = SentencePieceProcessor(model_proto=shared.value)
        # A single space that ends a text; on its own the library would take it for an empty text.
        last_space = len(encoder.encode("a ")) - len(encoder.encode("a"))

        def part(batch: pa.RecordBatch):
            texts = batch.column(1)
            if by_word:
                tokens, per_text = pre_tokens(texts)
                words = tokens.dictionary_encode()
                distinct = [word[1:] for word in words.dictionary.to_pylist()]
                occurs = words.indices.to_numpy()
            else:
                distinct, per_text = pc.fill_null(texts, "").to_pylist(), np.ones(len(texts), np.int64)
                occurs = np.arange(len(texts))
            pieces = np.fromiter(map(len, encoder.encode(distinct, num_threads=1)), np.int64, len(distinct))
            if by_word and "" in distinct:
                pieces[distinct.index("")] = last_space
            total = np.concatenate([[0], np.cumsum(pieces[occurs])])
            ends = np.cumsum(per_text)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()),
                 pa.array(total[ends] - total[ends - per_text])],
                ["doc_id", "n_bytes", "n_tokens"])

        yield from by_slice(part, 1)(batches)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's bytes and tokens, and whether it is over the limit of 4,096 tokens."""
    counts = count_tokens(read_documents(spark, tables_dir), read_model())
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
