"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. The first four stages preserve all input
columns, regardless of their names. Null and empty texts pass every filter and are encoded as an
end-of-text token; long texts are not truncated; rows with a null id are retained; rows that share
an id are deduplicated in the second stage; and empty input produces no sequences.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.credentials import redact_secrets
from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.queries import read_table, toxicity_model
from tillhouse.llm.tokens import Tokenizer
from tillhouse.llm.toxicity import drop_toxic
from tillhouse.storage.scratch import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain fitted on ``sf_dir``'s labelled data."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents that share 80% of their 5-word shingles and keep the lowest id of each."""
    return drop_near_duplicates(docs)


def without_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def with_secrets_redacted(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace credentials with ``[SECRET]`` and update ``n_chars``. No rows are dropped."""
    return redact_secrets(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 256 to 8,192 tokens."""
    return pack_documents(docs, Tokenizer.from_rank_file())


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_passages),
    ("secrets", with_secrets_redacted),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
