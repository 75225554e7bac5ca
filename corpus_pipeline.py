"""Preprocess raw documents into token ids: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the dataset directory. All stages
but the last preserve the input columns, regardless of their names, and empty input always gives
empty output. Texts are processed in full. From the second stage on, rows with a null id are
dropped and rows that share an id are treated as one document.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.llm import bpe
from pricecast.llm.corpus import WHITESPACE
from pricecast.llm.exact_dedup import sha256
from pricecast.llm.line_dedup import dedup_lines
from pricecast.llm.mixing import get_sampled_documents, mix_sources
from pricecast.llm.queries import TOXIC_SCORE, get_tokenizer_path, train_toxicity_model
from pricecast.llm.scale import materialize
from pricecast.llm.simhash import drop_near_duplicates
from pricecast.llm.toxicity import score_toxicity
from pricecast.sources.datasets import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents with a model fit on the dataset's labels; null text scores as empty."""
    scored_df = score_toxicity(_pack_columns(docs), train_toxicity_model(spark, sf_dir))
    return _unpack_columns(scored_df.filter(F.col("score") < TOXIC_SCORE), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines and line sequences, keeping the first, and drop documents left blank.

    Texts that were already null or empty are kept. ``n_chars``, if present, is updated on change.
    """
    is_changed = F.col("n_lines_removed") > 0
    is_emptied = is_changed & (F.btrim("text", F.lit(WHITESPACE)) == "")
    deduped_df = dedup_lines(_pack_columns(docs)).filter(~is_emptied)
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(is_changed, length).otherwise(F.col("others.n_chars"))
        deduped_df = deduped_df.withColumn(
            "others", F.col("others").withField("n_chars", n_chars)
        )
    return _unpack_columns(deduped_df, docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per SimHash near-duplicate group; texts without words form one group."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones; texts without words are excluded."""
    return get_sampled_documents(docs, mix_sources(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and a hash of the decoded text; null text has no tokens."""
    encoded_df = bpe.encode(
        docs.select("doc_id", "text"), get_tokenizer_path(), with_decoded=True
    )
    return encoded_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        sha256(F.col("decoded")).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on a dataset's documents, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    previous_output = None
    for _, stage in STAGES:
        output = materialize(stage(spark, docs, sf_dir))
        if previous_output:
            previous_output.discard()
        docs, previous_output = output.rows, output
    return docs


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Pack the non-text columns into a struct so that operators cannot overwrite them."""
    return docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("others")
    )


def _unpack_columns(packed_df: DataFrame, original_df: DataFrame) -> DataFrame:
    columns = {name: F.col("others")[name].alias(name) for name in original_df.columns}
    return packed_df.select(*(columns | {"text": F.col("text")}).values())
