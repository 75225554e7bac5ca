"""Encode a corpus as BPE token ids and decode it again, without a shuffle."""

from collections.abc import Callable
from os.path import abspath

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.llm.arrays import with_computed_columns
from pricecast.llm.bpe_model import BpeModel
from pricecast.storage import files

# Maximum size of a tokenizer file to broadcast to executors.
MAX_TOKENIZER_BYTES = 64 << 20


def encode(
    docs: DataFrame, tokenizer_path: str, with_decoded: bool = False
) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column using a byte-level BPE ``tokenizer.json``.

    The ids match the tokenizers library without added special tokens, truncation or padding. Tied
    merges are applied leftmost first. ``with_decoded`` also adds the ``decoded`` column of
    :func:`decode` in the same pass. ``tokenizer_path`` is a local path or a URL on any file system
    that Spark supports.

    Null or empty text yields no tokens, long text is encoded in full, and invalid UTF-8 becomes
    U+FFFD. Every row is encoded, including duplicates. Existing output columns are replaced, and
    empty input produces empty output.
    """

    def encode_batch(model: BpeModel, batch: pa.RecordBatch) -> list[pa.Array]:
        ids = model.encode(batch["text"])
        return [ids, model.decode(ids)] if with_decoded else [ids]

    sanitized_docs = docs.withColumn(
        "text", F.make_valid_utf8(F.col("text").cast("string"))
    )
    columns_ddl = "ids array<int>, decoded string" if with_decoded else "ids array<int>"
    return _apply_tokenizer(sanitized_docs, tokenizer_path, encode_batch, columns_ddl)


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``ids``, including special tokens, and add or replace the ``decoded`` column.

    Null and unknown ids are skipped, and a null list decodes to an empty string. See
    :meth:`BpeModel.decode` for how tokens are joined.
    """
    return _apply_tokenizer(
        df,
        tokenizer_path,
        lambda model, batch: [model.decode(batch["ids"])],
        "decoded string",
    )


def _apply_tokenizer(
    df: DataFrame,
    tokenizer_path: str,
    compute: Callable[[BpeModel, pa.RecordBatch], list[pa.Array]],
    columns_ddl: str,
) -> DataFrame:
    spark = df.sparkSession
    uri = (
        tokenizer_path
        if "://" in tokenizer_path
        else f"file://{abspath(tokenizer_path)}"
    )
    definition = files.read_text(spark, uri)
    if not 0 < len(definition) <= MAX_TOKENIZER_BYTES:
        raise ValueError(
            f"{tokenizer_path} is missing, empty or too large for a tokenizer"
        )
    BpeModel(definition)
    broadcast_state = spark.sparkContext.broadcast({"definition": definition})

    def process_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        # Workers reuse broadcast values across tasks, so the model and its word cache persist too.
        if "model" not in (state := broadcast_state.value):
            state["model"] = BpeModel(state["definition"])
        return compute(state["model"], batch)

    return with_computed_columns(df, columns_ddl, process_batch)
