"""Remove all occurrences of long duplicate substrings using a sparse distributed suffix sort.

1. Extract an anchor about every hundred bytes of each text (see ``anchors``). Only anchor keys are
   shuffled, and anchors with a unique key are dropped.
2. Bucket the remaining anchors by key, along with their surrounding bytes. Sorting and comparing
   suffixes within each bucket (see ``suffix_sort``) gives the exact repeated spans.
3. Split hot keys that exceed one bucket by segment content and a salt. Identical segments are
   marked as fully repeated. One representative of each is reprocessed with longer, more selective
   n-grams until no bucket is oversized.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    inline,
    lit,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from trackcast.functions.hashing import hash_bucket
from trackcast.llm import ragged
from trackcast.llm.anchors import AnchorFinder
from trackcast.llm.frames import (
    attach,
    map_groups,
    materialize,
    sanitize_text,
    unused_column_name,
)
from trackcast.llm.suffix_sort import find_repeat_extents
from trackcast.llm.words import iter_chunk_slices
from trackcast.operators.columns import union_all
from trackcast.workspace import delete_intermediates

_DOCUMENT_KEYS = ["id_key", "text_key"]
_PIECE_KEYS = [*_DOCUMENT_KEYS, "offset"]
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"


def find_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    max_bucket_rows: int = 10_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    out: str = "repeats",
) -> DataFrame:
    """Add each text's maximal byte spans (``start``, ``end``) covered by repeated substrings.

    A substring of ``min_bytes`` UTF-8 bytes is repeated if it also starts at another position in
    the corpus, including in the same text. Substrings never cross document boundaries. Each task
    sorts at most about ``max_bucket_rows`` suffixes per key.

    Null, empty and short texts have no spans, and there is no limit on text length. Duplicate rows
    count as repeats of each other. Ids may be null or non-unique. An existing ``out`` column is
    replaced, and empty input returns no rows.
    """
    join_keys = {"id_key": xxhash64(id_col), "text_key": xxhash64(text_col)}
    pieces = docs.select(
        *[key.alias(name) for name, key in join_keys.items()],
        lit(0).cast("long").alias("offset"),
        sanitize_text(text_col).cast("binary").alias("bytes"),
    )
    level_spans = []
    for level, (reach, max_rows) in enumerate(_levels(min_bytes, max_bucket_rows)):
        anchors = materialize(_anchors(pieces, min_bytes, reach, level))
        level_spans.append(
            materialize(_find_repeated_spans(pieces, anchors, min_bytes, max_rows))
        )
        delete_intermediates(anchors)
        pieces = (
            level_spans[-1]
            .filter("bytes IS NOT NULL")
            .withColumnRenamed("start", "offset")
        )
        pieces = pieces.select(*_PIECE_KEYS, "bytes")
        if not pieces.count():
            break

    spans = materialize(
        _merge_spans(union_all(level_spans).filter("end > start")), narrow=True
    )
    delete_intermediates(*level_spans)
    with_repeats = attach(docs, spans.withColumnRenamed("spans", out), join_keys)
    return with_repeats.withColumn(out, coalesce(out, array().cast(_SPANS_SCHEMA)))


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from each text, keeping all rows.

    Partially covered characters are removed entirely. A fully repeated text becomes empty, and
    null text stays null.
    """
    spans_col = unused_column_name(docs)
    with_repeats = find_repeats(
        docs, min_bytes, id_col=id_col, text_col=text_col, out=spans_col
    )
    deduped_text = remove_spans(
        sanitize_text(text_col), col(spans_col), whole_characters=True
    ).cast("string")
    return with_repeats.withColumn(
        text_col, when(col(text_col).isNotNull(), deduped_text)
    ).drop(spans_col)


def remove_spans(text: Column, spans: Column, whole_characters: bool = False) -> Column:
    """Return the bytes of ``text`` with ``spans`` removed. The spans must be sorted."""

    @arrow_udf("binary")
    def strip_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        data, bounds = ragged.unpack(texts)
        counts = span_lists.value_lengths().to_numpy()
        flat_spans = span_lists.flatten()
        text_offsets = np.repeat(bounds[:-1], counts)
        starts, ends = (
            flat_spans.field(name).to_numpy() + text_offsets
            for name in ("start", "end")
        )
        for _ in range(3 if whole_characters else 0):
            starts -= data[starts] >> 6 == 2
            ends += (data.take(ends, mode="clip") >> 6 == 2) & (ends < len(data))
        starts = np.maximum(starts, np.r_[0, ends][:-1])
        gaps = zip(np.r_[0, ends].tolist(), np.r_[starts, len(data)].tolist())
        cumulative_removed = ragged.lengths_to_bounds(ends - starts)[
            ragged.lengths_to_bounds(counts)
        ]
        return ragged.pack(
            np.concatenate([data[a:b] for a, b in gaps]), bounds - cumulative_removed
        )

    return strip_spans(text.cast("binary"), spans)


def _levels(min_bytes: int, max_bucket_rows: int) -> Iterator[tuple[int, float]]:
    """Yield the anchor reach and maximum bucket size for each level.

    At reach 1, a key identifies a single substring barring hash collisions, so each level reduces
    its row count by a factor of about ``max_bucket_rows``. The last level has no bucket size limit,
    which guarantees termination.
    """
    reach = 2 * min_bytes // 3
    while reach > 1:
        yield reach, max_bucket_rows
        reach //= 7
    yield from [(1, max_bucket_rows)] * 3
    yield 1, float("inf")


def _anchors(pieces: DataFrame, min_bytes: int, reach: int, seed: int) -> DataFrame:
    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = AnchorFinder(min_bytes, reach, seed)
        for batch in batches:
            for chunk in iter_chunk_slices(batch["bytes"]):
                segment_groups = finder.segments(*ragged.unpack(batch["bytes"][chunk]))
                if segment_batches := list(map(pa.record_batch, segment_groups)):
                    segments = pa.concat_batches(segment_batches)
                    piece_keys = batch[chunk].select(_PIECE_KEYS).take(segments["text"])
                    names = _PIECE_KEYS + segments.column_names[1:]
                    yield pa.record_batch(
                        piece_keys.columns + segments.columns[1:], names
                    )

    long_fields = ", ".join(
        f"{name} long" for name in [*_PIECE_KEYS, "start", "length", "lead", "key"]
    )
    return pieces.mapInArrow(find_anchors, f"{long_fields}, periodic boolean")


def _find_repeated_spans(
    pieces: DataFrame, anchors: DataFrame, min_bytes: int, max_rows: float
) -> DataFrame:
    """Find repeated spans, which may be empty. Rows with non-null ``bytes`` feed the next level."""
    non_periodic = anchors.filter("NOT periodic")
    duplicate_keys = materialize(
        non_periodic.groupBy("key").count().filter("count > 1")
    )
    candidates = (
        non_periodic.join(duplicate_keys, "key")
        .groupBy(_PIECE_KEYS)
        .agg(
            collect_set(struct("key", "count", "start", "length", "lead")).alias(
                "segments"
            )
        )
    )
    start = col("offset") + col("start")
    is_hot_key = col("count") > max_rows
    salt = hash_bucket(ceil(col("count") / max_rows), "segment", *_PIECE_KEYS, "start")
    segments = (
        pieces.join(candidates, _PIECE_KEYS)
        .select(*_PIECE_KEYS, "bytes", inline("segments"))
        .withColumn("bytes", substring("bytes", col("start") + 1, col("length")))
        .select(
            when(is_hot_key, xxhash64("bytes", salt))
            .otherwise(col("key"))
            .alias("bucket"),
            is_hot_key.alias("crowded"),
            *_DOCUMENT_KEYS,
            start.alias("start"),
            "lead",
            "bytes",
        )
    )
    bucket_spans = map_groups(
        segments,
        ["bucket"],
        lambda batch, bounds: [_sort_buckets(batch, bounds, min_bytes)],
        "id_key long, text_key long, start long, end long, bytes binary",
    )
    periodic_spans = anchors.filter("periodic").select(
        *_DOCUMENT_KEYS, start.alias("start"), (start + col("length")).alias("end")
    )
    return bucket_spans.unionByName(periodic_spans, allowMissingColumns=True)


def _sort_buckets(
    segments: pa.RecordBatch, bounds: np.ndarray, min_bytes: int
) -> pa.RecordBatch:
    """Suffix-sort each bucket's distinct segments, marking duplicate segments as fully repeated."""
    content_ids = segments["bytes"].dictionary_encode().indices.to_numpy()
    buckets = ragged.parent_indices(bounds)
    _, first_indices, inverse, counts = np.unique_all(buckets << 32 | content_ids)
    data, data_bounds = ragged.unpack(segments["bytes"].take(first_indices))
    anchor_offsets = segments["lead"].to_numpy()[first_indices]
    before, after = find_repeat_extents(
        data, data_bounds, anchor_offsets, buckets[first_indices], min_bytes
    )

    is_hot_key = segments["crowded"].to_numpy(zero_copy_only=False)
    row_indices = np.arange(len(segments))
    is_partial_match = (counts == 1) & (after > 0) & ~is_hot_key[first_indices]
    starts = (
        segments["start"].to_numpy()
        + ((anchor_offsets - before) * is_partial_match)[inverse]
    )
    span_lengths = np.where(
        counts > 1, np.diff(data_bounds), (before + after) * is_partial_match
    )[inverse]
    needs_next_level = is_hot_key & (first_indices[inverse] == row_indices)
    spans = {
        **{name: segments[name] for name in _DOCUMENT_KEYS},
        "start": starts,
        "end": starts + span_lengths,
        "bytes": segments["bytes"].take(pa.array(row_indices, mask=~needs_next_level)),
    }
    return pa.record_batch(spans).filter(needs_next_level | (span_lengths > 0))


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted ``spans`` array per document."""
    doc_window = Window.partitionBy(*_DOCUMENT_KEYS).orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", col("start") > coalesce(prev_max_end, lit(-1)))
        .withColumn("run", count_if("opens").over(doc_window))
        .groupBy(*_DOCUMENT_KEYS, "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(_DOCUMENT_KEYS)
        .agg(sort_array(collect_list("span")).alias("spans"))
    )
