"""The operators with production settings, each over the whole of its table.

Every function takes the session and the folder of the tables. Tokenizer files are
found by the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldpulse.llm import byte_bpe, chat, divergence, exact_dedup, importance, jaccard_join, labelled, licenses, merkle, mixing, rule_ensemble, substring_dedup, warc
from fieldpulse.operators.validation import filter_barrier
from fieldpulse.sources.tables import shared_dir


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mixing.plan_mix(read(spark, sf_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def scan_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License notices in each document."""
    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    return licenses.scan_licenses(read(spark, sf_dir, "documents")).select(*names)


def apply_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents pass the rules and read like those that people found good."""
    docs = read(spark, sf_dir, "documents")
    trusted = labelled.with_labels(docs, read(spark, sf_dir, "labels"), "quality", F.col("quality") == 1)
    return importance.judge(docs, importance.fit_ratios(trusted, docs), keep=["doc_id"])


def find_exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each document, the one that stays of all with the same text."""
    found = exact_dedup.find_copies(read(spark, sf_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def byte_bpe_ranks() -> bytes:
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def encode_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as rows of doc_id, source, n_tokens and token_ids."""
    keep = [c for c in ("doc_id", "source") if c in docs.columns]
    encoded = byte_bpe.encode(docs, byte_bpe_ranks(), keep)
    return encoded.select(*keep, (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


def tokenize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of tokens, and digests of the token ids and of the text decoded from them."""
    both = byte_bpe.decode(encode_documents(read(spark, sf_dir, "documents").select("doc_id", "text")), byte_bpe_ranks())
    return both.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def score_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability that people would find a document good."""
    docs = read(spark, sf_dir, "documents")
    kept_out = labelled.in_fold(F.col("doc_id"), 3, 1)
    ensemble = rule_ensemble.fit(labelled.sample(docs, read(spark, sf_dir, "labels"), "quality", rule_ensemble.MAX_LABELLED, ~kept_out))
    return rule_ensemble.score(docs, ensemble, ["doc_id"]).select("doc_id", kept_out.alias("held_out"), "score", "predicted")


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages in the shared checkpoint folder and read the archive back."""
    path = f"{shared_dir(spark)}/pages-{uuid.uuid4()}"
    warc.write_archive(warc.with_revisits(read(spark, sf_dir, "pages")), path)
    return warc.read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def link_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents linked by sets of four-word shingles that overlap by 85 % or more."""
    return jaccard_join.linked_groups(read(spark, sf_dir, "documents"), size=4, percent=85).drop("text_hash")


def find_shared_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages that several documents share, and which of them go."""
    return substring_dedup.shared_passages(read(spark, sf_dir, "documents"))


def verify_documents(leaves: DataFrame) -> DataFrame:
    """Which documents still match the manifest of their digests.

    ``leaves`` has ``doc_id``, ``lang``, the recorded digest ``leaf`` and ``seen``, the
    digest found later, null where it is the same.
    """
    proved = merkle.manifest(leaves, "lang", "doc_id")
    # Behind the barrier each proof is put together once, and each root folded once.
    proved = filter_barrier(proved.select("doc_id", "leaf", "seen", "proof", "subroot", "root"))
    folded = merkle.fold(F.coalesce("seen", "leaf"), F.col("proof"))
    found = proved.select("doc_id", "leaf", "subroot", "root", F.sha2(merkle.siblings(F.col("proof")), 256).alias("proof_sha256"), folded.alias("folded_root"))
    return filter_barrier(found).withColumn("verified", F.col("folded_root") == F.col("root"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Conversations written as one example per reply, with digests of what the examples say and teach."""
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chat.read_back(chat.reply_examples(turns)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def audit_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which terms."""
    return divergence.audit(read(spark, sf_dir, "documents"))
