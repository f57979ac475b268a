"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

1. Exact duplicates are collapsed to one representative per distinct text.
2. Shingles are counted across all texts, and each set is sorted by ascending frequency
   (`shingles`). Two similar sets must then share a shingle in their short prefixes.
3. Texts are grouped into tiles of bounded size, co-locating likely matches. Tiles are joined on
   their prefix shingles, with length and positional filters applied.
4. Each candidate tile pair is searched in one task (`prefix_join`). A pair of texts belongs to
   exactly one tile pair, so it is verified once, and is emitted only if pairs are requested.

Shingles are compared by 56-bit hashes. For two texts of 10,000 words, the probability that a hash
collision changes the overlap count by one is about one in a billion.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from gridtally.llm.frames import sanitize_text
from gridtally.llm.prefix_join import TilePair
from gridtally.llm.shingles import repartition_evenly, build_shingle_sets
from gridtally.operators.components import connected_components
from gridtally.operators.skew import with_group_aggregate
from gridtally.session import checkpoint


class JaccardJoin:
    """Find links in `docs`: pairs whose shingle sets have a similarity of at least `threshold`.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text with fewer than `width`
    words is a single shingle. A null or blank text has no shingles and matches nothing.

    Each document is identified by an integer id. Rows are deduplicated by id, keeping the text
    with the smallest SHA-256 if they differ, and rows with a null id are not compared. Other
    columns are ignored. `block_chars`, `tile_texts` and `tile_shingles` control task size and do
    not affect the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = 0.8,
        width: int = 5,
        id_column: str = "doc_id",
        text_column: str = "text",
        block_chars: int = 4_000_000,
        tile_texts: int = 128,
        tile_shingles: int = 250_000,
    ):
        if not 0 < threshold <= 1 or width < 1:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and the width positive"
            )
        self._docs = docs
        self._id = docs[id_column].cast("long")
        self._text = sanitize_text(docs[text_column])
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        self._tile_texts = tile_texts
        self._tile_shingles = tile_shingles

        hashed_docs = docs.select(
            self._id.alias("doc_id"),
            _digest(self._text).alias("digest"),
            self._text.alias("text"),
        ).filter(col("doc_id").isNotNull())
        content = F.min(struct("digest", octet_length("text").alias("length"))).alias(
            "content"
        )
        members = (
            hashed_docs.groupBy("doc_id").agg(content).select("doc_id", "content.*")
        )
        self._members = checkpoint(members)
        self._texts = checkpoint(
            self._members.groupBy("digest", "length").agg(
                F.min("doc_id").alias("doc_id"), count("*").alias("copies")
            )
        )
        total_chars = self._texts.agg(F.sum("length")).first()[0] or 0
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        n_blocks = total_chars // block_chars + 4 * parallelism
        blocks = self._blocks(hashed_docs, n_blocks)
        self._sets = checkpoint(
            build_shingle_sets(blocks, n_blocks, width, self._threshold)
        )

    def groups(self) -> DataFrame:
        """Return one row per document with `n_shingles`, `component_id` and `n_links`.

        Exact duplicates are included. `component_id` is the smallest id in the document's
        connected component, which may be its own.
        """
        links = checkpoint(
            self._search(_summarize_links, "doc_id long, leader long, n_links long")
        )
        components = connected_components(links, [], "doc_id", "leader")
        text_stats = (
            self._sets.select("doc_id", "size")
            .join(self._texts, "doc_id")
            .join(components, "doc_id", "left")
            .join(
                links.groupBy("doc_id").agg(F.sum("n_links").alias("n_links")),
                "doc_id",
                "left",
            )
            .withColumnRenamed("doc_id", "representative")
        )
        has_words = col("size") > 0
        component_id = when(has_words, coalesce("leader", "representative"))
        n_links = when(has_words, coalesce("n_links", lit(0)) + col("copies") - 1)
        # Both sides are shuffled, so Spark can split the skewed key of a heavily duplicated text.
        return self._members.join(text_stats, "digest").select(
            "doc_id",
            col("size").alias("n_shingles"),
            component_id.otherwise(col("doc_id")).alias("component_id"),
            n_links.otherwise(0).alias("n_links"),
        )

    def survivors(self) -> DataFrame:
        """Deduplicate the input, keeping one row per component: the one with the smallest id."""
        root_ids = (
            self.groups().filter(col("doc_id") == col("component_id")).select("doc_id")
        )
        key_columns = (self._id.alias("doc_id"), _digest(self._text).alias("digest"))
        keyed_docs = self._docs.select(*key_columns, struct("*").alias("row"))
        row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("digest"))
        deduped = (
            keyed_docs.join(root_ids, "doc_id", "left_semi")
            .withColumn("place", row_number)
            .filter("place = 1")
        )
        return deduped.select("row.*").union(self._docs.filter(self._id.isNull()))

    def pairs(self) -> DataFrame:
        """Return all links between distinct texts as representative ids, `doc_id` < `other_id`."""
        return self._search(_list_links, "doc_id long, other_id long, jaccard double")

    def representatives(self) -> DataFrame:
        """Map each `doc_id` to its `representative`, the smallest id with the same text."""
        texts = self._texts.select("digest", col("doc_id").alias("representative"))
        return self._members.join(texts, "digest").select("doc_id", "representative")

    def _blocks(self, hashed_docs: DataFrame, n_blocks: int) -> DataFrame:
        """Return the representatives' texts, selected within each block to save a shuffle."""
        combined = hashed_docs.unionByName(
            self._texts.drop("length"), allowMissingColumns=True
        )
        block = pmod(xxhash64("doc_id"), lit(n_blocks)).cast("int")
        return (
            repartition_evenly(combined.withColumn("block", block), "block", n_blocks)
            .groupBy("block", "doc_id", "digest")
            .agg(F.max("copies").alias("copies"), F.max("text").alias("text"))
            .filter(col("copies").isNotNull())
            .drop("digest")
        )

    def _tiled_prefixes(self) -> DataFrame:
        """Assign a `tile` to each candidate text. Large families are split across many tiles."""
        numerator, denominator = self._threshold.as_integer_ratio()
        min_overlap = expr(
            f"(size * {numerator} + {denominator - 1}) div {denominator}"
        )
        min_weight = lit(-(-self._tile_shingles // self._tile_texts))
        texts = self._sets.filter(size("keys") > 0).select(
            "doc_id",
            "family",
            "size",
            size("keys").cast("long").alias("n_keys"),
            F.slice("keys", 1, (size("keys") - min_overlap + 1).cast("int")).alias(
                "prefix"
            ),
            greatest(size("keys"), min_weight).alias("weight"),
        )
        weighted = with_group_aggregate(
            texts, ["family"], F.sum, "weight", spread_by="doc_id"
        )
        salt = pmod(xxhash64("doc_id"), ceil(col("weight") / self._tile_shingles))
        return checkpoint(weighted.withColumn("tile", xxhash64("family", salt)))

    def _meetings(self, prefixes: DataFrame) -> DataFrame:
        """Return tile pairs that share a prefix shingle, with one row per text containing one."""
        numerator, denominator = self._threshold.as_integer_ratio()
        # Positional filter: the largest set that the keys from this position on could still match.
        max_match_size = expr(
            f"(n_keys - place) * {numerator + denominator} div {numerator} - size"
        )
        postings = (
            prefixes.select("*", posexplode("prefix").alias("place", "key"))
            .groupBy("key", "tile")
            .agg(
                sort_array(collect_list("doc_id")).alias("texts"),
                F.min("size").alias("smallest"),
                F.max(max_match_size).alias("reach"),
            )
        )
        join_condition = expr(
            """one.key = two.key AND one.smallest <= two.reach AND two.smallest <= one.reach
            AND (one.tile != two.tile OR size(one.texts) > 1)"""
        )
        # The smaller text of a pair has a `reach` of at least its own size. This prunes the many
        # texts that share a long passage but have too much unique content to match each other.
        indexed = postings.filter(col("smallest") <= col("reach"))
        texts = array_distinct(
            flatten(collect_set(array_union("one.texts", "two.texts")))
        )
        tile_columns = ("one.tile", "two.tile")
        return (
            indexed.alias("one")
            .join(postings.alias("two"), join_condition)
            .groupBy(
                least(*tile_columns).alias("low"), greatest(*tile_columns).alias("high")
            )
            .agg(texts.alias("texts"))
            .select("low", "high", explode("texts").alias("doc_id"))
        )

    def _search(
        self, emit: Callable[[pa.Table, TilePair], pa.Table], schema: str
    ) -> DataFrame:
        prefixes = self._tiled_prefixes()
        threshold = self._threshold

        def search_tile_pair(sets: pa.Table) -> pa.Table:
            return emit(sets, TilePair(sets, threshold))

        return (
            self._meetings(prefixes)
            .join(prefixes.select("doc_id", "tile"), "doc_id")
            .join(self._sets.filter(size("keys") > 0).drop("family"), "doc_id")
            .groupBy("low", "high")
            .applyInArrow(search_tile_pair, schema)
        )


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _summarize_links(sets: pa.Table, tiles: TilePair) -> pa.Table:
    """Return each linked text's count of linked documents and its local component's smallest id."""
    ids = sets["doc_id"].to_numpy()
    copies = sets["copies"].to_numpy()
    labels = ids.copy()
    n_links = np.zeros(len(ids), np.int64)
    for row, neighbors, _ in tiles.links():
        n_links[row] += copies[neighbors].sum()
        n_links[neighbors] += copies[row]
        labels_to_merge = labels[np.append(neighbors, row)]
        labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return pa.table({"doc_id": ids, "leader": labels, "n_links": n_links}).filter(
        n_links > 0
    )


def _list_links(sets: pa.Table, tiles: TilePair) -> pa.Table:
    ids = sets["doc_id"].to_numpy()
    sizes = sets["size"].to_numpy()
    link_arrays = [np.stack(np.broadcast_arrays(*link)) for link in tiles.links()]
    left, right, overlap = np.concatenate(
        [np.empty((3, 0), np.int64), *link_arrays], axis=1
    )
    return pa.table(
        {
            "doc_id": np.minimum(ids[left], ids[right]),
            "other_id": np.maximum(ids[left], ids[right]),
            "jaccard": overlap / (sizes[left] + sizes[right] - overlap),
        }
    )
