"""Predefined queries: each applies one operator, with its default parameters, to a full table in a corpus directory.

Where an operator returns texts or ids, the query returns their digests, which are small and easy to compare.
"""

from pyspark.sql import DataFrame, SparkSession

from clickloom.distributed.scratch import new_scratch_path
from clickloom.llm import (
    chunked_bpe,
    collocations,
    decontamination,
    html_extraction,
    license_scan,
    minhash,
    quality,
    secret_scan,
    sharding,
    suffix_dedup,
    token_alignment,
    token_files,
    toxicity,
)
from clickloom.llm.html_examples import generate_synthetic_pages
from clickloom.llm.license_templates import create_default_templates
from clickloom.llm.secret_examples import generate_synthetic_findings
from clickloom.llm.tables import read_table
from clickloom.llm.vocabulary import tokenizer_file

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2
COLLOCATIONS_PER_LANGUAGE = 2000

# Licence names that are reported separately from all other findings.
BASE_TEMPLATES = ("mit license", "apache license", "general public license")

# Holdout split: the 25% of documents whose toxicity labels are excluded from training and reserved for evaluation.
HELD_OUT = "crc32(string(doc_id)) % 4 <=> 2"


def seekable_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, length and checksum."""
    output_dir = new_scratch_path(spark)
    documents = read_table(spark, sf_dir, "documents")
    token_files.write_token_files(
        documents, output_dir, tokenizer_file(BYTE_TOKENIZER), END_OF_DOCUMENT
    )
    tokenized = token_files.read_token_files(spark, output_dir, packed=True)
    return tokenized.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def hash_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus in shards of bounded size, then read back each document's size and shard."""
    sharded = sharding.write_shards(
        read_table(spark, sf_dir, "documents"), new_scratch_path(spark)
    )
    n_bytes_expr = "bigint(coalesce(octet_length(text), 0)) AS n_bytes"
    return sharded.selectExpr(
        "doc_id", n_bytes_expr, "shard", "shard_depth", "shard_bytes"
    )


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate substrings of 100+ bytes and return each document's removal counts and remaining text digest."""
    deduplicated = suffix_dedup.remove_duplicate_substrings(
        read_table(spark, sf_dir, "documents")
    )
    return deduplicated.selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's credential locations and redacted text digest, using `source` as its file path."""
    model = secret_scan.train_secret_model(generate_synthetic_findings(spark))
    scanned = secret_scan.scan_secrets(
        read_table(spark, sf_dir, "documents"), model, path_column="source"
    )
    return scanned.selectExpr(
        "doc_id",
        "n_candidates",
        "size(secrets) AS n_secrets",
        "secrets",
        "sha2(redacted, 256) AS redacted_sha256",
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words in each document that overlap benchmark items, and a digest of the matched item ids."""
    documents, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.contamination_report(documents, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(array_sort(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, and whether it is kept as the group's representative."""
    return minhash.near_duplicate_groups(read_table(spark, sf_dir, "documents"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and flagged sentences, from a model trained without `held_out` labels."""
    documents, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    model = toxicity.train_toxicity_model(documents, labels.filter(f"NOT ({HELD_OUT})"))
    report = toxicity.toxicity_report(documents, model)
    return report.selectExpr(
        "doc_id", f"{HELD_OUT} AS held_out", "score", "predicted", "sentences"
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of every web page, using weights trained on labelled synthetic pages."""
    weights = html_extraction.learn_weights(generate_synthetic_pages(spark))
    extracted = html_extraction.extract_main_text(
        read_table(spark, sf_dir, "pages"), weights
    )
    return extracted.selectExpr("*", "bigint(length(text)) AS n_chars")


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document, returning its token count and digests of the token ids and decoded text."""
    documents = read_table(spark, sf_dir, "documents")
    encoded = chunked_bpe.encode_documents(
        documents, tokenizer_file(WORD_TOKENIZER), packed=True, decoded=True
    )
    return encoded.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text metrics, its quality score, and whether it passes the quality filter."""
    documents, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return quality.quality_report(
        documents, quality.train_quality_model(documents, labels)
    )


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return where each document matches `BASE_TEMPLATES`, the labels of all its findings, and their highest score."""
    scanned = license_scan.scan_licenses(
        read_table(spark, sf_dir, "documents"), create_default_templates(spark)
    )
    return scanned.selectExpr(
        "*", f"filter(findings, found -> found.template IN {BASE_TEMPLATES}) AS base"
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "bigint(array_min(base.start)) AS first_word",
        "bigint(array_max(base.start)) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(findings.label)), ',') AS labels",
        "coalesce(array_max(findings.score), 0D) AS score",
    )


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top collocations for each language, with the counts used to score them."""
    scored = collocations.mine_collocations(read_table(spark, sf_dir, "documents"))
    return collocations.get_top_collocations(scored, COLLOCATIONS_PER_LANGUAGE)


def tokenizer_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Align two tokenizers' tokens and return each document's link frequency metrics and alignment group digest."""
    documents = read_table(spark, sf_dir, "documents")
    tokenizers = token_alignment.broadcast_tokenizers(
        spark, *map(tokenizer_file, (BYTE_TOKENIZER, PIECE_TOKENIZER))
    )
    link_counts = token_alignment.count_links(documents, tokenizers)
    aligned = token_alignment.align_documents(documents, tokenizers, link_counts)
    return aligned.selectExpr(
        "* EXCEPT (groups)", "IF(n_groups > 0, sha2(groups, 256), '') AS groups_sha256"
    )
