"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All
but the last preserve their input columns, regardless of name, and keep ``n_chars`` in sync with
the text. Every stage processes texts without truncation and returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagecurve.llm.byte_bpe import ByteBpe, resolve_vocabulary_path
from wagecurve.llm.expressions import WORD
from wagecurve.llm.jaccard_join import drop_near_duplicates
from wagecurve.llm.line_dedup import drop_shared_lines
from wagecurve.llm.packing import tokenize_into_pieces, pack_pieces
from wagecurve.llm.pii import label_by_patterns, redact_personal_data, train_tagger
from wagecurve.llm.quality_rules import apply_quality_rules, learn_quality_rules
from wagecurve.llm.queries import (
    END_ID,
    MAX_PADDING,
    SEQUENCE_TOKENS,
    VOCABULARY,
    read_table,
)
from wagecurve.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed quality checks or a rule learned from ``labels``.

    Null texts fail the fixed checks. Rows with a null or duplicate ID are evaluated normally.
    """
    rules = learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    return apply_quality_rules(_wrap_rows(docs), rules).filter("kept").select("row.*")


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in an earlier document, and drop documents that lose all words.

    Null and empty texts are unchanged. Rows with the same ID count as one document. A row with a
    null ID only loses lines that appear in at least two other documents.
    """
    deduped_df = drop_shared_lines(_wrap_rows(docs))
    is_unchanged = F.col("n_dropped") == 0
    filtered_df = deduped_df.filter(is_unchanged | F.col("text").rlike(WORD))
    return _unwrap_rows(
        filtered_df.withColumn(
            "text", F.when(F.col("row.text").isNotNull(), F.col("text"))
        )
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster.

    Documents are linked when the Jaccard similarity of their five-word shingles is at least 0.8.
    Texts without words and rows with a null ID are retained. One row is kept per duplicate ID.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with placeholders, preserving all rows and null texts."""
    tagger = train_tagger(label_by_patterns(docs))
    return _unwrap_rows(redact_personal_data(_wrap_rows(docs), tagger))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece's token IDs and sequence position.

    Each row is a separate document, regardless of ID. Null or empty text yields only the end token.
    """
    tokenizer = ByteBpe.from_json(spark, resolve_vocabulary_path(f"{VOCABULARY}.json"))
    pieces_df = tokenize_into_pieces(docs, tokenizer, SEQUENCE_TOKENS, END_ID)
    packed_df = pack_pieces(pieces_df, SEQUENCE_TOKENS, max_padding=MAX_PADDING)
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_shared_lines),
    ("ngram_jaccard_join", keep_one_of_each_class),
    ("pii", mask_personal_data),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the ID and text, plus a ``row`` struct that protects input columns from overwrites."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def _unwrap_rows(df: DataFrame) -> DataFrame:
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in df.schema["row"].dataType.names:
        is_unchanged = F.col("text").eqNullSafe(F.col("row.text"))
        length = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
        row = row.withField("n_chars", length)
    return df.select(row.alias("row")).select("row.*")
