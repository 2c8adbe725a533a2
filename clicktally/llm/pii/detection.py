"""Detect and mask PII in documents by combining regex matches with the tagger's predictions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.llm.batches import make_document_udf
from clicktally.llm.columns import to_valid_text
from clicktally.llm.pii.patterns import ENTITY_TYPES, find_base_spans
from clicktally.llm.pii.semi_crf import Weights, predict_spans

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, is_base: boolean>>"


def detect_pii(docs: DataFrame, tagger: Weights, text: str = "text") -> DataFrame:
    """Add each text's PII ``spans``, sorted by ``kind`` (in ``ENTITY_TYPES`` order) and ``start``.

    Offsets are in code points, and ``end`` is exclusive. Regex matches (``is_base``) are always
    kept, and may overlap spans of another kind. A span predicted by the tagger is added unless the
    regex matches already cover it completely.

    A null or empty text has no spans. Texts are scanned in full, in linear time. Rows are processed
    independently: duplicate rows get the same result, and empty input gives empty output.
    """
    return docs.withColumn("spans", _spans_column(docs.sparkSession, tagger, text))


def mask_pii(docs: DataFrame, tagger: Weights, text: str = "text") -> DataFrame:
    """Replace each PII span with a placeholder for its entity type, such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder, with the type of the span that starts first.
    Null texts and texts without spans are left unchanged.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)

    def mask_text(content: str) -> str | None:
        parts, cursor = [], 0
        for entity_type, start, end, _ in sorted(
            _detect_spans(content, broadcast_tagger.value), key=lambda span: span[1]
        ):
            if start >= cursor:
                parts += [content[cursor:start], f"[{entity_type.upper()}]"]
            cursor = max(cursor, end)
        return "".join([*parts, content[cursor:]]) if parts else None

    return docs.withColumn(
        text,
        F.coalesce(make_document_udf(mask_text, "string")(to_valid_text(text)), text),
    )


def _spans_column(spark: SparkSession, tagger: Weights, text: str) -> Column:
    broadcast_tagger = spark.sparkContext.broadcast(tagger)
    return make_document_udf(
        lambda content: _detect_spans(content, broadcast_tagger.value), SPANS_TYPE
    )(to_valid_text(text))


def _detect_spans(text: str, tagger: Weights) -> list[tuple[str, int, int, bool]]:
    spans = [(*span, True) for span in find_base_spans(text)]
    covered = bytearray(len(text))
    for _, start, end, _ in spans:
        covered[start:end] = b"\1" * (end - start)
    spans += [
        (*span, False)
        for span in predict_spans(text, tagger)
        if 0 in covered[span[1] : span[2]]
    ]
    return sorted(spans, key=lambda span: (ENTITY_TYPES.index(span[0]), *span[1:]))
