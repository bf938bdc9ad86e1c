"""SentencePiece encoding with sampled segmentations (subword regularisation) and lossless decoding."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditgrove.llm.arrays import to_list_array, from_list_array, lengths_to_offsets
from creditgrove.llm.documents import Columns, make_batched_udf, with_struct_fields
from creditgrove.llm.lattice import sample_pieces
from creditgrove.llm.piece_model import PieceModel
from creditgrove.llm.texts import Texts


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    alpha: float = 1.0,
    seed: int = 0,
    key: str = "doc_id",
) -> DataFrame:
    """Tokenize each text, adding sampled ``piece_ids``, their count ``n_pieces`` and a ``lossless`` round-trip flag.

    Sampling is deterministic given the row's text, its ``key`` and the ``seed``, so reruns and task retries produce
    the same ids. Use a different seed for each epoch. With ``alpha`` 0, segmentations are sampled uniformly; a large
    value selects the most probable one.

    Null keys are treated like any other key. Empty text yields no pieces; null text yields null ids and a count of 0.
    Duplicate rows get identical ids, and long texts are not truncated. Input columns are preserved unless an output
    column has the same name. Empty input produces empty output.
    """
    if not 0 <= alpha < np.inf:
        raise ValueError("alpha must be a finite number that is not negative")
    model = PieceModel(model_path)

    def encode_batch(column: pa.Array, seeds: pa.Array) -> Columns:
        texts = Texts.of(column)
        ids, offsets = sample_pieces(
            model, _add_leading_space(texts), seeds.to_numpy(), alpha
        )
        return {
            "piece_ids": to_list_array(ids, offsets, nulls=column.is_null()),
            "n_pieces": np.diff(offsets),
            "lossless": pc.equal(
                _strip_leading_space(model.spell(ids, offsets)), texts.to_arrow()
            ),
        }

    encode_udf = make_batched_udf(
        encode_batch, "piece_ids array<int>, n_pieces long, lossless boolean"
    )
    return with_struct_fields(
        docs,
        encode_udf(
            F.col("text"),
            F.xxhash64(F.lit(seed).cast("long"), F.col(key).cast("string")),
        ),
    )


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode ``piece_ids`` into a ``text`` column. A null list decodes to null.

    Invalid UTF-8, which the encoder never produces, is replaced with U+FFFD. Out-of-vocabulary ids raise an error.
    """
    model = PieceModel(model_path)

    def decode_batch(piece_ids: pa.ListArray) -> Columns:
        raw_texts = _strip_leading_space(
            model.spell(*from_list_array(piece_ids))
        ).to_pylist()
        texts = pa.array([text.decode(errors="replace") for text in raw_texts])
        return {"text": pc.if_else(piece_ids.is_valid(), texts, None)}

    return with_struct_fields(
        df, make_batched_udf(decode_batch, "text string")(F.col("piece_ids"))
    )


def _add_leading_space(texts: Texts) -> Texts:
    """Prepend a space to non-empty texts, as SentencePiece does, so the first word is encoded like any other."""
    is_nonempty = np.diff(texts.offsets) > 0
    prefixed_codes = np.insert(texts.codes, texts.offsets[:-1][is_nonempty], ord(" "))
    return Texts(
        prefixed_codes.tobytes(), texts.offsets + lengths_to_offsets(is_nonempty)
    )


def _strip_leading_space(texts: Texts) -> pa.Array:
    column = texts.to_arrow()
    return pc.if_else(
        pc.starts_with(column, " "), pc.binary_replace_slice(column, 0, 1, ""), column
    )
