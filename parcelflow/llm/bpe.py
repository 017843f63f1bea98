"""Byte-level BPE encoding and decoding of a corpus using streaming transducers."""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from parcelflow.llm.bpe_transducer import Encoder, Vocabulary, decode_stream
from parcelflow.llm.rows import each, to_utf8_bytes

_ROWS_PER_BATCH = 256


def read_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE tokenizer from a JSON file. Only the driver needs the file."""
    return Vocabulary.from_json(Path(path).read_text(encoding="utf-8"))


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Encode documents, returning `doc_id`, `token_ids` and, with `round_trip`, `decoded` text.

    No special tokens are added, but any that appear literally in the text map to their ids. Null
    and empty texts produce no tokens. Text is never truncated, and invalid UTF-8 is replaced with
    U+FFFD. Returns one row per input row, including duplicates. Other columns are ignored.
    """
    text_df = docs.select(
        col(id_column).alias("doc_id"), to_utf8_bytes(text_column).alias("text")
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                yield _encode_batch(
                    batch.slice(start, _ROWS_PER_BATCH), encoder, round_trip
                )

    schema = text_df.select("doc_id").schema.toDDL() + ", token_ids array<int>"
    return text_df.mapInArrow(
        encode_partition, schema + ", decoded string" * round_trip
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, *, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a `decoded` column, replacing it if it already exists.

    Special tokens are included in the output. Null arrays, null ids and unknown ids decode to
    empty strings, and invalid UTF-8 is replaced with U+FFFD.
    """

    @arrow_udf("string")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        texts = (
            "".join(decode_stream(vocabulary, ids or ())) for ids in each(id_lists)
        )
        return pa.array(list(texts), pa.string())

    valid_ids = F.filter(
        ids_column, lambda token_id: token_id.between(0, len(vocabulary.spellings) - 1)
    )
    return df.withColumn("decoded", decode_ids(valid_ids))


def _encode_batch(
    batch: pa.RecordBatch, encoder: Encoder, round_trip: bool
) -> pa.RecordBatch:
    flat_ids, offsets, decoded = array("i"), [0], []
    for text in each(batch["text"]):
        for chunk_ids in encoder.stream(text.decode(errors="replace")):
            flat_ids.extend(chunk_ids)
        if round_trip:
            decoded.append(
                "".join(decode_stream(encoder.vocabulary, flat_ids[offsets[-1] :]))
            )
        offsets.append(len(flat_ids))
    token_ids = pa.ListArray.from_arrays(offsets, np.frombuffer(flat_ids, np.int32))
    columns = {"doc_id": batch["doc_id"], "token_ids": token_ids}
    return pa.record_batch(columns | ({"decoded": decoded} if round_trip else {}))
