"""Classes of near-duplicate documents, by weighted MinHash over TF-IDF shingles.

Exact copies are folded into one text first. Texts that share a band of their sketches share a
bucket, and are linked if their exact weighted Jaccard similarity is high enough. The classes are
the connected components of these links. No list of pairs is made:

1. Every text is compared with the leaders of its buckets, a leader being the text with the least
   rare shingles. That settles a large family of copies in linear time.
2. A text that is still outside its leader's class is compared with the rest of that bucket, in
   tiles of bounded size: first by signature, and only then, if need be, by its shingles.
"""

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    md5,
    min_by,
    struct,
    unhex,
    when,
    xxhash64,
)

from trackcast.functions.arrays import to_matrix
from trackcast.llm import ragged
from trackcast.llm.components import connected_components
from trackcast.llm.frames import (
    TILE_KEYS,
    attach,
    map_groups,
    materialize,
    sanitize_text,
    build_tiles,
    unused_column_name,
)
from trackcast.llm.shingle_sketches import SketchConfig, sketch_texts
from trackcast.llm.weighted_minhash import Shingler, weighted_jaccard
from trackcast.workspace import tidy

# In a tile, a long text counts as one more row for so many words.
_WORDS_PER_ROW = 4_000

# Signatures rule a pair out when they agree so many standard deviations less than the threshold.
_SCREEN_DEVIATIONS = 4.5


def near_duplicate_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    sketching: SketchConfig = SketchConfig(),
    tile_rows: int = 400,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``class_id``, the least id among a document and its near duplicates, and ``class_size``.

    Words are parted by white space, and case is ignored. A text with fewer words than a shingle is
    one shingle, so null, empty and blank texts form one class. Repeated rows are copies. A null id
    names a class only if it has no other. Columns of the added names are replaced, and an empty
    table stays empty.
    """
    classes = _cluster_distinct_texts(
        docs, threshold, sketching, tile_rows, id_col, text_col
    )
    findings = classes.select("digest", "class_id", "class_size")
    return attach(docs, findings, {"digest": _text_digest(text_col)})


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    sketching: SketchConfig = SketchConfig(),
    tile_rows: int = 400,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row of each of the :func:`near_duplicate_classes`: one with the least id."""
    classes = _cluster_distinct_texts(
        docs, threshold, sketching, tile_rows, id_col, text_col
    )
    key = unused_column_name(docs)

    def row_key(digest: Column, doc_id: Column) -> Column:
        return concat(digest, xxhash64(doc_id).cast("string").cast("binary")).alias(key)

    keepers = classes.filter("is_keeper").select(
        row_key(col("digest"), col("class_id"))
    )
    keyed = docs.select("*", row_key(_text_digest(text_col), col(id_col)))
    return keyed.join(keepers, key, "semi").dropDuplicates([key]).drop(key)


def _text_digest(text_col: str) -> Column:
    return unhex(md5(sanitize_text(text_col)))


@tidy
def _cluster_distinct_texts(
    docs: DataFrame,
    threshold: float,
    sketching: SketchConfig,
    tile_rows: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Per distinct text: ``digest``, ``class_id``, ``class_size`` and ``is_keeper``."""
    texts = docs.groupBy(_text_digest(text_col).alias("digest")).agg(
        F.min(id_col).alias("first_id"),
        count("*").alias("copies"),
        F.first(sanitize_text(text_col)).alias("text"),
    )
    sketches = sketch_texts(texts, sketching)
    roots = _find_duplicate_components(sketches, threshold, sketching, tile_rows)

    nodes = _with_root(sketches, roots, "node", "root")
    first = F.min(struct(col("first_id").isNull(), "first_id", "digest")).alias("first")
    size = F.sum("copies").alias("class_size")
    heads = materialize(nodes.groupBy("root").agg(first, size), narrow=True)
    classes = nodes.join(heads, "root").select(
        "digest",
        col("first.first_id").alias("class_id"),
        "class_size",
        (col("first.digest") == col("digest")).alias("is_keeper"),
    )
    return materialize(classes, narrow=True)


def _find_duplicate_components(
    sketches: DataFrame, threshold: float, sketching: SketchConfig, tile_rows: int
) -> DataFrame:
    """The connected components of all verified links."""
    cost = (1 + col("n_words") / _WORDS_PER_ROW).cast("int").alias("cost")
    banded = sketches.select("node", "rarity", cost, explode("bands").alias("cell"))
    leader = when(count("*") > 1, min_by("node", "rarity")).alias("leader")
    leaders = materialize(banded.groupBy("cell").agg(leader).dropna())
    members = materialize(banded.drop("rarity").join(leaders, "cell"))
    # Hashing the few ids spares the wide sketches a sort.
    in_a_bucket = members.select("node").distinct().hint("shuffle_hash")
    suspects = sketches.join(in_a_bucket, "node", "semi")
    suspects = materialize(
        suspects.select("node", "bands", "signature", "words", "weights")
    )
    judge = _CandidateVerifier(threshold, sketching)

    def verified(tiled: DataFrame) -> DataFrame:
        return map_groups(
            tiled.join(suspects, "node"), TILE_KEYS, judge.links, "node long, root long"
        )

    def tiled(queries: DataFrame, rows: DataFrame) -> DataFrame:
        both = build_tiles(queries, rows, "node", tile_rows, tile_rows, col("cost"))
        return both.select(*TILE_KEYS, "is_query", "node", "root", "settled")

    stars = members.selectExpr("leader AS cell", "node", "cost").distinct()
    stars = stars.selectExpr("*", "node AS root", "true AS settled")
    roots = connected_components(
        verified(tiled(stars.filter("node = cell"), stars.filter("node != cell")))
    )

    rest = _with_root(members.filter("node != leader"), roots, "node", "root")
    rest = _with_root(rest, roots, "leader", "leader_root")
    rest = materialize(
        rest.withColumn("settled", col("root") == col("leader_root")), narrow=True
    )
    unscreened = tiled(rest.filter("NOT settled"), rest)
    screened = map_groups(
        unscreened.join(suspects.select("node", "bands", "signature"), "node").select(
            *unscreened.columns, "bands", "signature"
        ),
        TILE_KEYS,
        judge.screen,
        unscreened.schema.toDDL(),
    )
    return connected_components(roots.union(verified(screened)))


def _with_root(df: DataFrame, roots: DataFrame, node_col: str, out: str) -> DataFrame:
    joined = df.join(roots.toDF(node_col, out), node_col, "left")
    return joined.withColumn(out, coalesce(out, node_col))


class _CandidateVerifier:
    """Compares the queries of each tile with its rows, inside a task."""

    def __init__(self, threshold: float, sketching: SketchConfig):
        self.threshold = threshold
        self.sketching = sketching
        deviation = math.sqrt(threshold * (1 - threshold) * sketching.samples)
        self.least_agreement = (
            threshold * sketching.samples - _SCREEN_DEVIATIONS * deviation
        )

    def screen(
        self, batch: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """The rows that have a candidate in their tile."""
        needed = np.zeros(len(batch), bool)
        for query, partners in self._candidates(batch, bounds):
            needed[query] = needed[partners] = True
        yield batch.drop_columns(["bands", "signature"]).filter(needed)

    def links(
        self, batch: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Verified links between classes. A pair that is already connected is not looked at."""
        words, word_bounds = ragged.unpack(batch["words"], np.uint32)
        weights, weight_bounds = ragged.unpack(batch["weights"], np.float32)
        shingler = Shingler(self.sketching.shingle_words)
        roots = batch["root"].tolist()
        merged = {}

        @cache
        def weighted_set(row: int) -> tuple[np.ndarray, np.ndarray]:
            shingles, _ = shingler(words[word_bounds[row] : word_bounds[row + 1]])
            return shingles, weights[
                weight_bounds[row] : weight_bounds[row + 1]
            ].astype(float)

        def class_of(row: int) -> int:
            while roots[row] in merged:
                roots[row] = merged[roots[row]]
            return roots[row]

        tile_end = 0
        for query, partners in self._candidates(batch, bounds):
            if query >= tile_end:
                tile_end = bounds[np.searchsorted(bounds, query, "right")]
                weighted_set.cache_clear()
            for partner in partners.tolist():
                ends = class_of(query), class_of(partner)
                if ends[0] != ends[1]:
                    similarity = weighted_jaccard(
                        weighted_set(query), weighted_set(partner)
                    )
                    if similarity >= self.threshold - 1e-12:
                        merged[max(ends)] = min(ends)
        pairs = np.array(list(merged.items()), np.int64).reshape(-1, 2)
        yield pa.record_batch(list(pairs.T), ["node", "root"])

    def _candidates(
        self, batch: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Each query with the rows of its tile whose signatures are close to its own.

        A pair is taken only in the first bucket that it shares, and from one side. Rows that are
        ``settled`` are no queries, and the cell of a leader's own tile is no bucket.
        """
        signatures = ragged.unpack(batch["signature"])[0].reshape(len(batch), -1)
        bands = to_matrix(batch["bands"], self.sketching.bands)
        cells, is_query, nodes, roots, settled = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("cell", "is_query", "node", "root", "settled")
        )
        for start, end in zip(bounds, bounds[1:]):
            rows = start + np.flatnonzero(~is_query[start:end])
            for query in (start + np.flatnonzero(is_query[start:end])).tolist():
                open_pair = settled[rows] | (nodes[rows] > nodes[query])
                partners = rows[open_pair & (roots[rows] != roots[query])]
                agreement = (signatures[partners] == signatures[query]).sum(axis=1)
                partners = partners[agreement >= self.least_agreement]
                earlier = slice((bands[query] == cells[query]).argmax())
                partners = partners[
                    (bands[partners, earlier] != bands[query, earlier]).all(axis=1)
                ]
                if len(partners):
                    yield query, partners
