"""Regex matching, reporting and masking for text spans (kind, start, end).

Offsets are in code points, and the end is exclusive.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StringType

from tastemill.functions.arrays import lengths_to_offsets, to_numpy

SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
SPAN_ARRAY_TYPE = from_arrow_type(pa.list_(SPAN_TYPE))

# (row index within the batch, kind, start, end)
SpanMatch = tuple[int, str, int, int]


@dataclass(frozen=True)
class Rule:
    """Finds leftmost non-overlapping matches of ``pattern``. Matches rejected by ``accepts`` are dropped, not retried.

    ``trigger`` is a cheap prefilter pattern that must occur in every text with a match. Arrow
    evaluates it over the whole batch, so few texts need to be scanned in Python.
    """

    kind: str
    pattern: str
    trigger: str
    accepts: Callable[["regex.Match"], bool] = bool

    def find(self, texts: pa.Array) -> Iterator[SpanMatch]:
        pattern = regex.compile(self.pattern, regex.ASCII)
        for row_index in np.flatnonzero(
            to_numpy(pc.match_substring_regex(texts, self.trigger))
        ).tolist():
            for match in filter(
                self.accepts, pattern.finditer(texts[row_index].as_py())
            ):
                yield row_index, self.kind, *match.span()


def to_span_lists(matches: Iterable[SpanMatch], n_texts: int) -> pa.Array:
    """Group matches into one span list per text, sorted by start. Ties keep their input order."""
    matches = sorted(matches, key=lambda span: (span[0], span[2]))
    offsets = lengths_to_offsets(
        np.bincount(
            np.array([span[0] for span in matches], dtype=np.int64), minlength=n_texts
        )
    )
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), pa.array([span[1:] for span in matches], SPAN_TYPE)
    )


def group_by_kind(spans: Column, kinds: Sequence[str]) -> Column:
    """Return the spans of the given ``kinds``, grouped in that order."""
    return F.concat(*(filter_by_kind(spans, [kind]) for kind in kinds))


def filter_by_kind(spans: Column, kinds: Sequence[str]) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def report(doc_spans: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Summarize (doc_id, spans) as a count per base kind, a digest of the base spans, and all spans serialized."""

    def serialize_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    spans = F.col("spans")
    base_spans = filter_by_kind(spans, base_kinds)
    return doc_spans.select(
        "doc_id",
        *(
            F.size(filter_by_kind(spans, [kind])).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(spans).alias("spans"),
        (F.size(spans) - F.size(base_spans)).cast("long").alias("n_added"),
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with a '[kind]' placeholder. ``spans`` must be sorted by start.

    Overlapping spans are merged and use the first span's kind. Texts without spans, including nulls, are unchanged.
    """
    return F.arrow_udf(_mask_batch, StringType())(text, spans)


def _mask_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    has_spans = pc.greater(pc.list_value_length(spans), 0)
    masked = map(
        _mask_text,
        texts.filter(has_spans).to_pylist(),
        spans.filter(has_spans).to_pylist(),
    )
    return pc.replace_with_mask(texts, has_spans, pa.array(masked, texts.type))


def _mask_text(text: str, spans: list[dict]) -> str:
    parts, prev_end = [], 0
    for span in spans:
        if span["start"] >= prev_end:
            parts += [text[prev_end : span["start"]], f"[{span['kind']}]"]
        prev_end = max(prev_end, span["end"])
    return "".join([*parts, text[prev_end:]])
