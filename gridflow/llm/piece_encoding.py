"""SentencePiece encoding and decoding of documents with a unigram model. Neither requires a shuffle."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from gridflow.llm.arrays import Ragged, lengths_to_offsets, struct_array
from gridflow.llm.corpus import WorkerSingleton, of_texts, with_struct_fields
from gridflow.llm.unigram import UnigramModel
from gridflow.llm.words import WordEncodingCache

_ENCODING_SCHEMA = (
    "ids array<int>, n_tokens long, n_byte_tokens long, round_trip boolean"
)
_IDS_PER_CHUNK = 1 << 20


def encode_pieces(
    docs: DataFrame, model: UnigramModel, verify: bool = True
) -> DataFrame:
    """Tokenize each text, adding ``ids``, ``n_tokens`` and ``n_byte_tokens`` (the byte-fallback token count).

    With ``verify``, ``round_trip`` indicates whether the ids decode back to the text; otherwise it is null.

    Null or empty texts have no ids, and long texts are not truncated. Ties between segmentations go to the one with
    the longer last piece. Rows are encoded independently, so duplicate rows and nulls in other columns are allowed.
    Existing columns with the output names are replaced, and empty input returns no rows.
    """
    encoder = WorkerSingleton(docs.sparkSession, _Encoder, model)
    return with_struct_fields(
        docs, of_texts(partial(_encode, encoder, verify), _ENCODING_SCHEMA)
    )


def decode_pieces(df: DataFrame, model: UnigramModel) -> DataFrame:
    """Decode each row's ``ids`` into ``text``, replacing that column if it exists.

    Null, control and unknown ids produce no output, nor does a null list. Invalid UTF-8 is replaced with U+FFFD.
    """
    decoder = WorkerSingleton(df.sparkSession, _Encoder, model)

    @arrow_udf("binary")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            offsets = lengths_to_offsets(
                id_lists.value_lengths().fill_null(0).to_numpy()
            )
            for ids in Ragged(
                id_lists.flatten().fill_null(-1).to_numpy(), offsets
            ).parts(_IDS_PER_CHUNK):
                yield decoder.get().model.decode(ids).to_binary()

    return df.withColumn("text", make_valid_utf8(decode_ids("ids").cast("string")))


class _Encoder:
    def __init__(self, model: UnigramModel):
        self.model = model
        self.memo = WordEncodingCache(model.viterbi, capacity=4 << 20)


def _encode(encoder: WorkerSingleton, verify: bool, texts: Ragged) -> pa.Array:
    model = encoder.get().model
    ids = encoder.get().memo(model.pre_tokens(texts))
    return struct_array(
        ids=ids.to_lists(),
        n_tokens=ids.lengths,
        n_byte_tokens=ids.holding(model.is_byte[ids.values]).reduce(),
        round_trip=(
            pc.equal(model.decode(ids).to_binary(), texts.to_binary())
            if verify
            else pa.nulls(len(ids), "bool")
        ),
    )
