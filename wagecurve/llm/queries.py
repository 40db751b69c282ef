"""Predefined queries that run the corpus operators on a folder of input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagecurve.llm.byte_bpe import ByteBpe, resolve_vocabulary_path
from wagecurve.llm.embedding_dedup import cluster_similar_vectors
from wagecurve.llm.expressions import or_empty
from wagecurve.llm.jaccard_join import cluster_similar_documents
from wagecurve.llm.line_dedup import drop_shared_lines
from wagecurve.llm.lm_scoring import score_documents
from wagecurve.llm.packing import tokenize_into_pieces, pack_pieces
from wagecurve.llm.pii import find_personal_data, label_by_patterns, train_tagger
from wagecurve.llm.pii_patterns import PATTERNS
from wagecurve.llm.quality_rules import (
    REPORTED_COUNTS,
    apply_quality_rules,
    learn_quality_rules,
)
from wagecurve.llm.sharding import assign_shards, rendezvous_shard
from wagecurve.llm.staging import materialize_steps
from wagecurve.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
SHARDS = 24
ID_BYTES = 8
VOCABULARY = "byte_bpe_50k"
SEQUENCE_TOKENS = 2048
END_ID = 1
MAX_PADDING = 0.01


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to the character models."""
    verdicts = filter_urls(read_table(spark, folder, "pages"), URL_RULES)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_probability"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's size, checksum, shard (of 24), slot, and shard after scaling to 25."""
    sharded = assign_shards(
        read_table(spark, folder, "documents"), "doc_id", [1] * SHARDS
    )
    return sharded.select(
        "doc_id",
        (F.octet_length(or_empty("text")).cast("long") + ID_BYTES).alias("size"),
        F.crc32(or_empty("text")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        rendezvous_shard(F.col("doc_id"), [1] * (SHARDS + 1)).alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and whether it passes the rules learned from ``labels``."""
    documents = read_table(spark, folder, "documents")
    rules = learn_quality_rules(documents, read_table(spark, folder, "labels"))
    verdicts = apply_quality_rules(documents, rules)
    return verdicts.select(
        "doc_id", *REPORTED_COUNTS, "base_failed", "kept", "rejected_by"
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines against earlier documents.

    Return each document's total and dropped line counts, and a digest of the remaining text.
    """
    deduplicated = drop_shared_lines(read_table(spark, folder, "documents"))
    digest = F.sha2("text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", digest)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's regex and tagger PII spans, with counts and a digest of the former."""
    documents = read_table(spark, folder, "documents")
    detections = find_personal_data(
        documents, train_tagger(label_by_patterns(documents))
    )
    pattern_spans = F.filter("spans", lambda span: ~span["learned"])

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    return detections.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def embedding_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's links at cosine similarity >= 0.95, cluster and representative flag."""
    return cluster_similar_vectors(
        read_table(spark, folder, "embeddings"), threshold=0.95
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    tokenizer = ByteBpe.from_json(spark, resolve_vocabulary_path(f"{VOCABULARY}.json"))
    pieces = tokenize_into_pieces(
        read_table(spark, folder, "documents"), tokenizer, SEQUENCE_TOKENS, END_ID
    )
    packed = pack_pieces(
        pieces, SEQUENCE_TOKENS, max_padding=MAX_PADDING, encode=F.crc32
    )
    checksum = F.col("ids").alias("ids_crc32")
    return packed.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability under language models trained on 90% of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    documents = read_table(spark, folder, "documents").withColumn("held_out", held_out)
    return score_documents(documents, "held_out")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return digests of each document's token ids and decoded bytes, and its final token offset."""
    tokenizer = ByteBpe.from_ranks(
        spark, resolve_vocabulary_path(f"{VOCABULARY}.tiktoken")
    )
    documents = read_table(spark, folder, "documents")
    encoded = documents.select("doc_id", tokenizer.encode("text").alias("tokens"))
    ids = F.col("tokens.ids")
    digests = encoded.select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(tokenizer.decode_bytes(ids), 256).alias("decoded_sha256"),
        F.zeroifnull(F.try_element_at("tokens.ends", F.lit(-1)))
        .cast("long")
        .alias("last_offset"),
    )
    return materialize_steps(spark, lambda: digests)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster and links at Jaccard similarity >= 0.85 on 4-word shingles."""
    return cluster_similar_documents(
        read_table(spark, folder, "documents"), width=4, threshold=0.85
    )
