"""Corpus preprocessing pipeline: quality filtering, near-deduplication, decontamination, PII redaction, tokenization.

Each stage takes a Spark session, the previous stage's output and the input table directory. All stages except the
last preserve their input columns, including any extra ones. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from tallymill.llm.bpe import Codec
from tallymill.llm.decontamination import drop_contaminated
from tallymill.llm.pii import default_detector, redact_personal_data
from tallymill.llm.quality import drop_rejected
from tallymill.llm.queries import quality_model, tokenize_documents
from tallymill.llm.simhash import drop_near_duplicates
from tallymill.llm.tables import read_documents, read_table
from tallymill.workspace import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the labelled documents in `sf_dir`. Null text is scored as empty."""
    return drop_rejected(docs, quality_model(spark, sf_dir))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash cluster, keeping the row with the lowest id. Null and blank texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table. Rows with null text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]` and recompute `n_chars`. No rows are dropped."""
    return redact_personal_data(docs, default_detector())


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with hashes of the ids and the decoded text. Null text yields no tokens."""
    return tokenize_documents(docs, Codec())


STAGES = [
    ("quality", keep_good_quality),
    ("near_dedup", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("pii", redact),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to the shared directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
