"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize raw documents.

Each stage takes a Spark session, the previous stage's output and the corpus directory, which also contains the labels
and benchmark tables. Every stage except the last preserves its input columns.
"""

from hashlib import sha256
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from clickloom.distributed.files import FileSystem
from clickloom.distributed.scratch import get_checkpoint_dir
from clickloom.llm import chunked_bpe, decontamination, minhash, quality, secret_scan
from clickloom.llm.queries import WORD_TOKENIZER
from clickloom.llm.secret_examples import generate_synthetic_findings
from clickloom.llm.stages import run_stages
from clickloom.llm.tables import read_table, table_path
from clickloom.llm.vocabulary import tokenizer_file


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass both the quality rules and a model trained on the corpus labels.

    Null and empty texts are dropped, very long texts are scored in full, and a score equal to the threshold passes.
    Duplicate rows and null ids get no special handling. Extra columns are preserved regardless of name, and empty
    input produces empty output.
    """
    model = quality.train_quality_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return quality.filter_by_quality(docs, model)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, and one copy of any duplicate row.

    Null and empty texts, texts with no words and rows with null ids are kept. Very long texts are compared in full,
    and a pair with similarity equal to the threshold counts as a near-duplicate. Extra columns are preserved
    regardless of name, and empty input produces empty output.
    """
    return minhash.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Null and empty texts and texts with no words are kept, and very long texts are searched in full. Rows with null or
    duplicate ids are each checked on their own text. Extra columns are preserved regardless of name, and empty input
    produces empty output.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update `n_chars` where the text changes.

    All rows are kept, including duplicates and rows with nulls. Very long texts are scanned in full, and a candidate
    with a score equal to the threshold is redacted. Extra columns are preserved regardless of name, and empty input
    produces empty output.
    """
    model = secret_scan.train_secret_model(generate_synthetic_findings(spark))
    return secret_scan.redact_secrets(
        docs, model, path_column="source", length_column="n_chars"
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return `doc_id`, `n_tokens`, the token `ids` and a SHA-256 hash of the decoded text.

    Null and empty texts produce no tokens, and very long texts are encoded in full. Duplicate rows and rows with null
    ids each produce an output row. Extra columns are ignored, and empty input produces empty output.
    """
    encoded_df = chunked_bpe.encode_documents(
        docs, tokenizer_file(WORD_TOKENIZER), decoded=True
    )
    return encoded_df.select(
        "doc_id", "n_tokens", "ids", sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("minhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the corpus documents, writing each stage's output as Parquet for the next stage to read.

    Results are stored under `output`, by default in the shared checkpoint directory, and the final result persists
    after the application exits. A rerun on the same input resumes after the last completed stage.
    """
    fs = FileSystem(spark, sf_dir)
    fingerprints = {
        name: fs.fingerprint(table_path(sf_dir, name))
        for name in ("documents", "labels", "benchmark")
    }
    fingerprints["tokenizer"] = sha256(
        Path(tokenizer_file(WORD_TOKENIZER)).read_bytes()
    ).hexdigest()
    stages = [
        (name, lambda docs, stage=stage: stage(spark, docs, sf_dir))
        for name, stage in STAGES
    ]
    output = output or f"{get_checkpoint_dir(spark)}/clickloom-pipeline"
    return run_stages(
        read_table(spark, sf_dir, "documents"), stages, output, fingerprints
    )
