"""Detect and redact PII and secrets using patterns and a character-level tagger."""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from wagecurve.functions.numbers import uniform_hash
from wagecurve.functions.text import named_column
from wagecurve.llm.arrays import batch_texts_by_size
from wagecurve.llm.char_tagger import CharTagger
from wagecurve.llm.expressions import or_empty
from wagecurve.llm.pii_decoding import find_all_spans
from wagecurve.llm.pii_examples import generate_training_batches
from wagecurve.llm.pii_patterns import KINDS, Span, is_plausible, find_pattern_spans
from wagecurve.llm.staging import ship_package

_SPAN_FIELDS = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
_LABELS_TYPE = pa.list_(pa.struct(_SPAN_FIELDS))
_FINDINGS_TYPE = pa.list_(pa.struct([*_SPAN_FIELDS, ("learned", pa.bool_())]))
_LONG_TOKEN = re.compile("[A-Za-z0-9]{16,}")

_BATCH_SIZE, _EXAMPLE_LENGTH = 48, 72
_PASSAGE_LEAD, _PASSAGE_LENGTH = 36, 108
_SPANS_PER_DOCUMENT = 4
_BYTES_PER_BATCH = 2 * 2**20


def label_by_patterns(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Weakly label a corpus, returning each ``text`` with its pattern-matched ``spans``.

    Long tokens that mix letters and digits are labelled as secrets.
    """
    ship_package(documents.sparkSession)

    def find_spans(text: str) -> list[Span]:
        matches = _LONG_TOKEN.finditer(text)
        secrets = [
            Span("secret", *match.span())
            for match in matches
            if is_plausible("secret", match[0])
        ]
        return secrets + find_pattern_spans(text)

    @F.arrow_udf(from_arrow_type(_LABELS_TYPE))
    def label_texts(texts: pa.Array) -> pa.Array:
        return pa.array([find_spans(text.as_py()) for text in texts], _LABELS_TYPE)

    return documents.select(_sanitize_text(text_column).alias("text")).withColumn(
        "spans", label_texts("text")
    )


def train_tagger(
    labelled: DataFrame, sample_size: int = 4000, steps: int = 500
) -> CharTagger:
    """Train a tagger on ``text`` and ``spans`` (structs of ``kind``, ``start`` and ``end``).

    Collects at most ``sample_size`` short passages from roughly as many hash-sampled texts, taken
    around each text's first spans and at one pseudorandom position. Training adds synthetic values
    of every kind, so it also works without labelled spans. Null texts, null spans and unknown kinds
    are ignored.
    """
    sample_fraction = sample_size / max(labelled.count(), 1)
    valid_spans = F.filter(
        "spans", lambda span: span.kind.isin(*KINDS) & (span.start < span.end)
    )
    sampled_texts = labelled.where(
        (uniform_hash("text") < sample_fraction) & (F.col("text") != "")
    )
    sampled_texts = sampled_texts.select(
        "text", F.coalesce(valid_spans, F.array()).alias("spans")
    )

    random_position = F.pmod(F.hash("text"), F.length("text"))
    positions = F.array_append(
        F.slice("spans.start", 1, _SPANS_PER_DOCUMENT), random_position
    )
    start = F.greatest(F.col("place") - _PASSAGE_LEAD, F.lit(0)).cast("int")
    overlapping_spans = F.filter(
        "spans",
        lambda span: (span["end"] > start) & (span["start"] < start + _PASSAGE_LENGTH),
    )
    passages = sampled_texts.withColumn("place", F.explode(positions)).select(
        F.substring("text", start + 1, _PASSAGE_LENGTH).alias("text"),
        start.alias("start"),
        overlapping_spans.alias("spans"),
    )
    sample = (
        passages.distinct()
        .orderBy(F.xxhash64("text"), "start", "spans")
        .limit(sample_size)
    )
    examples = [
        (
            text,
            [Span(span.kind, span.start - offset, span.end - offset) for span in spans],
        )
        for text, offset, spans in sample.collect()
    ]
    batches = generate_training_batches(examples, _BATCH_SIZE, _EXAMPLE_LENGTH)
    return CharTagger.initial(tags=len(KINDS) + 1).trained(batches, steps)


def find_personal_data(
    documents: DataFrame, tagger: CharTagger, text_column: str = "text"
) -> DataFrame:
    """Add PII ``spans`` with ``kind``, ``start``, ``end`` and ``learned`` (true if tagger-only).

    Each text is processed in full and independently, without a shuffle, so duplicate rows get the
    same spans. Null and empty texts have none. Spans with the same start follow ``KINDS`` order.
    An existing ``spans`` column is overwritten. Empty input returns an empty result.
    """
    ship_package(documents.sparkSession)

    @F.arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def detect_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _iter_text_batches(batches):
            yield pa.array(find_all_spans(tagger, texts), _FINDINGS_TYPE)

    return documents.withColumn("spans", detect_spans(_sanitize_text(text_column)))


def redact_personal_data(
    documents: DataFrame, tagger: CharTagger, text_column: str = "text"
) -> DataFrame:
    """Replace the spans that ``find_personal_data`` detects with placeholders such as ``[EMAIL]``.

    Overlapping spans merge into one placeholder. Null texts and other columns are unchanged.
    """
    ship_package(documents.sparkSession)

    @F.arrow_udf("string")
    def redact_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _iter_text_batches(batches):
            yield pa.array(
                list(map(_mask_spans, texts, find_all_spans(tagger, texts))),
                pa.string(),
            )

    has_text = named_column(text_column).isNotNull()
    return documents.withColumn(
        text_column, F.when(has_text, redact_texts(_sanitize_text(text_column)))
    )


def _sanitize_text(text_column: str) -> Column:
    return F.make_valid_utf8(or_empty(named_column(text_column)))


def _iter_text_batches(batches: Iterator[pa.Array]) -> Iterator[list[str]]:
    return (
        texts.to_pylist()
        for batch in batches
        for texts in batch_texts_by_size(batch, _BYTES_PER_BATCH)
    )


def _mask_spans(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
