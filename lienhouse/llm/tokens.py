"""Token ID columns built from a `tokenizers` file, in the packed format of `text_encoders`."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from lienhouse.errors import InvalidInputError
from lienhouse.llm.tasks import map_bytes
from lienhouse.llm.text_encoders import ID_TYPE, TextEncoder, pack_ids


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of tokenizer `name` in `folder`, which defaults to TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise InvalidInputError(
            "Name the folder of the tokenizer files, or set TOKENIZER_DIR"
        )
    return str(Path(folder) / name)


def token_ids(
    text: str | Column, tokenizer_path: str, end_id: int | None = None
) -> Column:
    """Encode the full text as packed token IDs, appending `end_id` if given.

    No other special tokens are added, and null text is treated as empty. The tokenizer file is
    read on the driver and broadcast to the executors.
    """
    encoder = TextEncoder.of(Path(tokenizer_path).read_text(encoding="utf-8"))
    broadcast_encoder = SparkSession.active().sparkContext.broadcast(encoder)
    suffix = pack_ids([] if end_id is None else [end_id])

    def encode(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [ids + suffix for ids in broadcast_encoder.value.encode(texts)], pa.binary()
        )

    return map_bytes(text, encode, "binary")


def unpack_ids(ids: str | Column) -> Column:
    """Unpack binary token IDs into an array of integers."""

    def unpack(values: list[bytes]) -> pa.Array:
        arrays = [np.frombuffer(value, ID_TYPE).astype(np.int64) for value in values]
        return pa.array(arrays, pa.list_(pa.int64()))

    return map_bytes(ids, unpack, "array<bigint>")
