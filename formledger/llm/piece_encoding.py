"""Columns of text to SentencePiece ids and back."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from formledger.llm.piece_transducer import PieceReader, PieceTransducer
from formledger.llm.tables import release_memory


def encode_pieces(spark: SparkSession, text: Column, model: bytes) -> Column:
    """The piece ids of each text, read whole. Null and empty texts have an empty list.

    ``model`` is the content of a SentencePiece model file; it is broadcast."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transducer = PieceTransducer(shared.value)
        for texts in batches:
            codes = [transducer.encode(t.as_py()) for t in texts]
            offsets = np.cumsum([0, *map(len, codes)]).astype(np.int32)
            yield pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int32), *codes]))
        del transducer
        release_memory()

    return encoded(text)


def decode_pieces(spark: SparkSession, ids: Column, model: bytes) -> Column:
    """The text that each list of piece ids stands for; a null list gives an empty text."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader = PieceReader(shared.value)
        for lists in batches:
            yield reader.decode(lists)
        del reader
        release_memory()

    return decoded(ids)
