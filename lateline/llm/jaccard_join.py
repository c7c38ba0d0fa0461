"""Exact Jaccard similarity self-join over document word shingles, using parity sketches.

1. *Screening.* One aggregation finds the sketch blocks unique to a single document. A document with more unique blocks
   than the maximum allowed difference cannot match, which prunes most of a corpus. Identical sets are deduplicated.
2. *Prefix filtering.* Each remaining set is indexed by just enough of its rarest blocks, per size band, that every
   matching pair shares one. Boilerplate blocks are frequent, so they only yield candidates for sets they dominate.
3. *Verification.* Candidates are filtered by the Hamming distance of their folded sketches, then compared exactly.

Candidate pairs are never materialized as rows. Candidates are grouped into *cells*, which are split into bounded tiles.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    to_json,
    when,
    xxhash64,
)

from lateline.llm.arrays import list_array, map_texts, lengths_to_offsets
from lateline.llm.components import find_connected_components
from lateline.llm.frames import join_skewed, nest_row, materialize, unnest_row
from lateline.llm.parity_sketch import (
    SimilaritySettings,
    folded_sketches,
    hamming_distances,
    intersection_and_union_sizes,
)
from lateline.schemas import to_ddl

# A tile holds two chunks of about this many shingles, at 8 bytes each.
CHUNK_SHINGLES = 2**20

# Screening scans every document, so it uses fewer blocks. The join has less input and uses more, which tend to be rarer.
_SCREENING_FINENESS, _JOIN_FINENESS = 1.25, 2.0
_SKETCH = "array<struct<band:int,slack:int,blocks:array<bigint>>>"
_LINKS = dict.fromkeys(("left", "right", "n_shared", "n_in_either"), "bigint")


class JaccardJoin:
    """Find near-duplicates in ``documents`` (doc_id, text), with no false negatives barring 64-bit hash collisions.

    A null, empty or blank text has an empty shingle set and never matches. Rows are identified by content, so
    duplicate or null ``doc_id`` values are allowed; nulls are ignored when taking the minimum id.
    """

    def __init__(
        self,
        documents: DataFrame,
        similarity: SimilaritySettings = SimilaritySettings(),
        chunk_shingles: int = CHUNK_SHINGLES,
    ):
        self._similarity = similarity
        self._chunk_shingles = chunk_shingles
        self._documents = documents
        texts = documents.select("doc_id", "text", _row_key().alias("row_key"))
        self._members = materialize(_summarise_sets(texts, similarity))
        self._sets = materialize(_find_candidate_sets(texts, self._members, similarity))
        self._meetings = materialize(
            _meetings(materialize(_build_prefix_index(self._sets, similarity)))
        )

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its connected component's minimum id)."""
        return self._with_components().select(
            "doc_id", col("size").alias("n_shingles"), "component_id"
        )

    def survivors(self) -> DataFrame:
        """Deduplicate the documents, keeping one row with the minimum id per component and all its columns."""
        canonical = self._with_components().filter("doc_id <=> component_id")
        canonical = canonical.groupBy(
            "root", when(col("root").isNull(), col("row_key")).alias("alone")
        )
        canonical = materialize(
            canonical.agg(
                F.min("row_key").alias("row_key"), (count("*") > 1).alias("is_tied")
            )
        )
        rows = nest_row(self._documents, row_key=_row_key())
        deduped = join_skewed(
            rows, canonical.filter("NOT is_tied").select("row_key"), "row_key", "semi"
        )
        tied_keys = canonical.filter("is_tied").select("row_key")
        if not tied_keys.isEmpty():
            ties = join_skewed(rows, tied_keys, "row_key", "semi")
            deduped = deduped.unionByName(
                ties.groupBy("row_key").agg(min_by("row", to_json("row")).alias("row"))
            )
        return unnest_row(deduped, [])

    def classes(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``class_id`` (the minimum id with an identical, non-empty shingle set)."""
        class_ids = self._sets.select("digest", "class_id").distinct()
        joined = join_skewed(self._members, class_ids, "digest", "left")
        return joined.select("doc_id", coalesce("class_id", "doc_id").alias("class_id"))

    def pairs(self) -> DataFrame:
        """Return all matching pairs of `classes` as ``left_id``, ``right_id`` and ``jaccard``.

        A group of n distinct near-duplicates has up to n * (n - 1) / 2 pairs. `components` avoids enumerating them.
        """
        cells = self._meetings.select(
            "node", "size", col("leader").alias("cell"), col("node").alias("label")
        )
        edges = self._links_in_cells(cells, spanning=False).distinct()
        for side in ("left", "right"):
            ids = self._sets.select(
                col("node").alias(side), col("class_id").alias(f"{side}_class")
            )
            edges = join_skewed(edges, ids, side)
        pair = [
            least("left_class", "right_class"),
            greatest("left_class", "right_class"),
        ]
        pairs = edges.filter("left_class != right_class").select(
            *pair, col("n_shared") / col("n_in_either")
        )
        return pairs.toDF("left_id", "right_id", "jaccard").distinct()

    def _with_components(self) -> DataFrame:
        labels = materialize(self._star_labels())
        leader_cells = labels.select(
            col("node").alias("leader"), col("label").alias("cell")
        )
        cells = (
            join_skewed(self._meetings, leader_cells, "leader")
            .select("cell", "node", "size")
            .distinct()
        )
        cells = materialize(join_skewed(cells, labels.select("node", "label"), "node"))
        roots = find_connected_components(
            self._links_in_cells(cells, spanning=True)
        ).withColumnRenamed("node", "label")
        rooted = join_skewed(labels, roots, "label", "left")
        rooted = materialize(
            rooted.select(
                "digest", "class_id", coalesce("root", "label").alias("root")
            ).distinct()
        )
        component_ids = rooted.groupBy("root").agg(
            F.min("class_id").alias("component_id")
        )
        by_digest = join_skewed(rooted, component_ids, "root").select(
            "digest", "root", "component_id"
        )
        members = join_skewed(self._members, by_digest, "digest", "left")
        return members.withColumn("component_id", coalesce("component_id", "doc_id"))

    def _star_labels(self) -> DataFrame:
        """Compare each set with only its most central leader, which becomes its ``label`` if they match.

        Sets sharing a label are already connected, so each near-duplicate costs a single comparison.
        """
        similarity = self._similarity

        @arrow_udf("boolean")
        def is_match(left: pa.Array, right: pa.Array) -> pa.Array:
            return pa.array(
                [
                    similarity.is_link(*intersection_and_union_sizes(*pair))
                    for pair in zip(_deserialize_sets(left), _deserialize_sets(right))
                ]
            )

        best_leaders = self._meetings.groupBy("node").agg(
            max_by("leader", "centrality").alias("leader")
        )
        leaders = _prepare_shuffle_join(self._sets, "node", "shingles").toDF(
            "leader", "leading"
        )
        followers = best_leaders.filter("leader != node").join(
            _prepare_shuffle_join(self._sets, "node", "shingles"), "node"
        )
        matched = join_skewed(followers, leaders, "leader").filter(
            is_match("shingles", "leading")
        )
        labelled = self._sets.select("node", "digest", "class_id").join(
            matched.select("node", "leader"), "node", "left"
        )
        return labelled.select(
            "node", "digest", "class_id", coalesce("leader", "node").alias("label")
        )

    def _links_in_cells(self, cells: DataFrame, spanning: bool) -> DataFrame:
        """Find the similarity edges between labels in ``cells`` (cell, node, size, label).

        Sets whose label equals their cell are inner sets; the rest are outer sets. Both are hash-partitioned into
        chunks, and a tile pairs an outer chunk with any chunk. Inner sets are never compared with each other.
        """
        is_outer = col("label") != col("cell")
        weight = greatest("size", lit(128)) / self._chunk_shingles
        chunk_counts = cells.groupBy("cell").agg(
            ceil(F.sum(when(is_outer, weight))).alias("n_outer"),
            ceil(F.sum(weight)).alias("n_chunks"),
        )
        n_outer = col("n_outer")
        n_inner = col("n_chunks") - col("n_outer")
        node_hash = xxhash64("node")
        chunk = when(is_outer | (n_inner <= 0), pmod(node_hash, n_outer)).otherwise(
            n_outer + pmod(node_hash, n_inner)
        )
        members = join_skewed(
            cells, chunk_counts.filter(n_outer > 0), "cell"
        ).withColumn("chunk", chunk)
        n_tiles = when(col("chunk") < n_outer, greatest("n_chunks", n_outer)).otherwise(
            n_outer
        )
        tiled = join_skewed(
            members, _prepare_shuffle_join(self._sets, "node", "shingles"), "node"
        )
        tiled = tiled.withColumn("other", explode(sequence(lit(0), n_tiles - 1)))
        tiled = tiled.select(
            "cell",
            sort_array(array("chunk", "other")).alias("tile"),
            "label",
            "shingles",
        )
        similarity = self._similarity

        def find_edges(tile: pa.Table) -> pa.Table:
            edges = np.fromiter(
                _links_in_tile(tile, similarity, spanning), (np.int64, len(_LINKS))
            )
            return pa.table(list(edges.T), list(_LINKS))

        return tiled.groupBy("cell", "tile").applyInArrow(find_edges, to_ddl(_LINKS))


def _row_key() -> Column:
    return xxhash64("doc_id", "text")


def _prepare_shuffle_join(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and hint a sort-merge join, keeping the plan stable as both sides grow with the corpus."""
    return df.select(*columns).hint("merge")


def _deserialize_sets(
    serialized_sets: pa.Array | pa.ChunkedArray,
) -> Iterator[np.ndarray]:
    return (np.frombuffer(value.as_py(), "<u8") for value in serialized_sets)


def _build_sketches(
    sets: Iterable[np.ndarray], similarity: SimilaritySettings, granularity: float
) -> pa.Array:
    """Compute each set's slack and sketch blocks for each of its size bands."""
    n_bands, bands, slacks, blocks = [], [], [], []
    for shingles in sets:
        slack_by_band = similarity.slack_by_band(len(shingles))
        n_bands.append(len(slack_by_band))
        bands += slack_by_band
        slacks += slack_by_band.values()
        blocks += [
            similarity.blocks(shingles, band, granularity) for band in slack_by_band
        ]
    columns = [
        pa.array(bands, pa.int32()),
        pa.array(slacks, pa.int32()),
        list_array(blocks, np.int64),
    ]
    by_band = pa.StructArray.from_arrays(columns, ["band", "slack", "blocks"])
    return pa.ListArray.from_arrays(lengths_to_offsets(n_bands), by_band)


def _summarise_sets(texts: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Compute the ``size``, ``digest`` and per-band ``slacks`` of each row's shingle set."""

    def summarise_batch(batch: pa.Array) -> pa.Array:
        rows = [
            (
                len(shingles),
                xxhash.xxh3_128_digest(shingles),
                similarity.slack_by_band(len(shingles)),
            )
            for shingles in similarity.shingle_sets(batch)
        ]
        fields = {
            "size": pa.int64(),
            "digest": pa.binary(),
            "slacks": pa.map_(pa.int32(), pa.int32()),
        }
        return pa.array(rows, pa.struct(fields))

    summary = map_texts(
        "text", summarise_batch, "struct<size:bigint,digest:binary,slacks:map<int,int>>"
    )
    return texts.select("doc_id", "row_key", summary.alias("outline")).select(
        "doc_id", "row_key", "outline.*"
    )


def _find_candidate_sets(
    texts: DataFrame, members: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the distinct sets that may have an exact or near duplicate, each with a unique ``node`` id."""

    def build_screening_sketches(batch: pa.Array) -> pa.Array:
        return _build_sketches(
            similarity.shingle_sets(batch), similarity, _SCREENING_FINENESS
        )

    def serialize_sets(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                shingles.astype("<u8").tobytes()
                for shingles in similarity.shingle_sets(batch)
            ],
            pa.binary(),
        )

    owner = col("row_key").bitwiseXOR(col("band")).alias("owner")
    sketches = texts.select(
        "row_key", inline(map_texts("text", build_screening_sketches, _SKETCH))
    )
    blocks = sketches.select(owner, explode("blocks").alias("block"))
    unique_blocks = (
        blocks.groupBy("block")
        .agg(count("*").alias("n"), F.max("owner").alias("owner"))
        .filter("n = 1")
    )
    unique_counts = unique_blocks.groupBy("owner").agg(count("*").alias("n_unique"))

    classes = members.select(
        "doc_id", "row_key", "digest", "size", explode("slacks").alias("band", "slack")
    )
    classes = classes.groupBy("digest", "size", "band", "slack")
    classes = classes.agg(
        F.min("row_key").alias("row_key"), F.min("doc_id").alias("class_id")
    ).select("*", owner)
    candidates = classes.join(unique_counts, "owner", "left").filter(
        "coalesce(n_unique, 0) <= slack"
    )
    candidates = materialize(
        candidates.select("row_key", "digest", "size", "class_id").distinct()
    )
    return join_skewed(
        _prepare_shuffle_join(texts, "row_key", "text"), candidates, "row_key"
    ).select(
        monotonically_increasing_id().alias("node"),
        "digest",
        "size",
        "class_id",
        map_texts("text", serialize_sets, "binary").alias("shingles"),
    )


def _build_prefix_index(sets: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Index each set by its ``slack + 1`` rarest blocks, dropping unshared blocks and adding its ``centrality``.

    The rarest block shared by a matching pair is in both prefixes. Centrality is high when a set's blocks are
    frequent, as with an original document among its edited copies.
    """

    def build_join_sketches(serialized_sets: pa.Array) -> pa.Array:
        return _build_sketches(
            _deserialize_sets(serialized_sets), similarity, _JOIN_FINENESS
        )

    sketches = sets.select(
        "node", "size", inline(arrow_udf(build_join_sketches, _SKETCH)("shingles"))
    )
    n_spare = (size("blocks") - col("slack") - 1).alias("n_spare")
    sketches = sketches.select("node", "size", "band", n_spare, "blocks")
    blocks = sketches.select(
        "node", "size", "band", "n_spare", explode("blocks").alias("block")
    )
    shared = join_skewed(
        blocks, blocks.groupBy("block").count().filter("count > 1"), "block"
    )
    tie_breaker = xxhash64("node") / 2.0**84
    centrality = (
        F.sum("count").over(Window.partitionBy("node")) / col("size") + tie_breaker
    )
    frequency_window = Window.partitionBy("node", "band").orderBy(
        desc("count"), "block"
    )
    ranked = shared.withColumn("centrality", centrality).withColumn(
        "rank", row_number().over(frequency_window)
    )
    return ranked.filter("rank > n_spare").select("block", "node", "size", "centrality")


def _meetings(prefix_index: DataFrame) -> DataFrame:
    """Pair each set with the ``leader`` (most central set) of each block it shares. Matching sets share a leader."""
    leaders = prefix_index.groupBy("block").agg(
        max_by("node", "centrality").alias("leader"),
        F.max("centrality").alias("centrality"),
        count("*").alias("n"),
    )
    with_leaders = join_skewed(
        prefix_index.drop("centrality"), materialize(leaders.filter("n > 1")), "block"
    )
    return with_leaders.select("node", "size", "leader", "centrality").distinct()


def _links_in_tile(
    tile: pa.Table, similarity: SimilaritySettings, spanning: bool
) -> Iterator[tuple[int, int, int, int]]:
    """Yield the similarity edges between a tile's labels. If ``spanning``, skip already connected labels."""
    sets = list(_deserialize_sets(tile["shingles"]))
    labels = tile["label"].to_numpy()
    sizes = np.array([len(shingles) for shingles in sets])
    sketches = folded_sketches(sets)
    components = labels.copy()
    is_pending = np.ones(len(sets), bool)
    for index in np.flatnonzero(labels != tile["cell"][0].as_py()):
        is_pending[index] = False
        passes_size_filter = similarity.may_link(
            np.abs(sizes - sizes[index]), sizes + sizes[index]
        )
        candidates = np.flatnonzero(
            is_pending & passes_size_filter & (components != components[index])
        )
        distances = hamming_distances(sketches[index], sketches[candidates])
        candidates = candidates[
            similarity.may_link(distances, sizes[candidates] + sizes[index])
        ]
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            intersection_and_union = intersection_and_union_sizes(
                sets[index], sets[candidate]
            )
            if similarity.is_link(*intersection_and_union):
                yield *sorted(
                    (labels[index], labels[candidate])
                ), *intersection_and_union
                if spanning:
                    components[components == components[candidate]] = components[index]
                    candidates = candidates[components[candidates] != components[index]]
