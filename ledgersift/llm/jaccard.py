"""Exact Jaccard self-join on word shingles, using a grouped prefix join (Bouros, Ge and Mamoulis, 2012).

With shingles sorted by ascending frequency, two similar sets must share a token in their *prefixes*.

1. Documents of equal size that share the same shingles with the rest of the corpus are equivalent, and
   are collapsed into one *variant*. Exact duplicates are the simplest case.
2. Variants with identical prefix and size are collapsed into one *group*.
3. Groups are joined on their prefix tokens and filtered by length, position and a bit sketch.
4. The remaining candidate pairs are expanded into their members, whose overlap is computed exactly.

A million near-duplicates produce 500 billion edges, but only a million are needed to connect them.
``classes`` therefore first links every group to a few pivots, then compares only groups that are still
disconnected. No edge that could merge two components is skipped. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.graph.components import label_components
from ledgersift.llm.batches import readable
from ledgersift.llm.columns import array_sum, index_range, let
from ledgersift.llm.shingle_sets import count_distinct_shingles, find_shared_tokens
from ledgersift.llm.tables import (
    deduplicate_by_doc_id,
    materialize,
    unpack_row,
    pack_row,
)
from ledgersift.operators.joins import lookup, union_all
from ledgersift.sources.scratch import Staged

_SKETCH_COLUMNS = tuple(f"sketch_{index}" for index in range(8))
_SIZE_CLASS_RATIO = 1.03


@dataclass(frozen=True)
class JoinSettings:
    """Documents match if their ``shingle_words``-word shingles have a Jaccard similarity of at least ``min_percent``.

    Each task compares about ``tile_groups`` groups per join side. Tokens in more groups are split into tiles.
    """

    shingle_words: int = 5
    min_percent: int = 80
    tile_groups: int = 2_000

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.tile_groups < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(
                "shingles and tiles need a positive size, and the similarity must be 1 to 100 percent"
            )


class JaccardJoin:
    """Similarity self-join that finds near-duplicate documents.

    Text is split on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle counts as one
    shingle. Null or empty texts have no shingles and never match, and rows without a ``doc_id`` never
    match either. Rows are deduplicated by ``doc_id``, keeping the maximum text. Other columns are
    ignored, and empty input produces empty results.
    """

    def __init__(
        self, docs: DataFrame, settings: JoinSettings = JoinSettings()
    ) -> None:
        self._docs = deduplicate_by_doc_id(docs)
        self._settings = settings
        texts = self._docs.select(F.col("doc_id").cast("long"), readable())
        sizes = materialize(
            count_distinct_shingles(texts, settings.shingle_words), total=F.sum("size")
        )
        tokens = find_shared_tokens(
            texts, settings.shingle_words, sizes.metrics["total"] or 0
        )
        self._sizes = sizes.rows
        self._profiles = materialize(self._profiled(tokens)).rows
        self._variants = materialize(
            self._profiles.groupBy(
                "variant", "group", "size", "shared", *_SKETCH_COLUMNS
            ).agg(
                F.min("doc_id").alias("member"),
                F.first("tokens").alias("tokens"),
                F.first("prefix").alias("prefix"),
            )
        ).rows

    def classes(self) -> DataFrame:
        """Return each ``doc_id`` with its ``n_shingles`` and ``component_id``, the minimum id in its component."""
        return self._sizes.join(self._components(), "doc_id", "left").selectExpr(
            "doc_id",
            "size AS n_shingles",
            "coalesce(component_id, doc_id) AS component_id",
        )

    def deduplicated(self) -> DataFrame:
        """Drop near-duplicates, keeping the row with the minimum ``doc_id`` in each connected component."""
        duplicates = materialize(
            self._components().filter("doc_id != component_id").select("doc_id")
        )
        return unpack_row(
            lookup(
                pack_row(self._docs, "doc_id"),
                duplicates.rows,
                "doc_id",
                "left_anti",
                size=duplicates.count,
            )
        )

    def links(self) -> DataFrame:
        """Return every edge between two representatives, with ``src`` < ``dst``, and its ``similarity``."""
        with materialize(
            _group_variants(self._variants, "group").withColumn(
                "label", F.col("leader")
            )
        ) as groups:
            members = self._variants.join(groups.rows.select("group", "label"), "group")
            self_pairs = groups.rows.filter("members > 1").select(
                *(_cell_struct().alias(side) for side in "ab")
            )
            with materialize(_find_multi_label_entries(groups.rows)) as entries:
                pairs = _expand_cell_pairs(
                    self._cell_pairs(entries.rows).union(self_pairs), members
                )
                return materialize(
                    self._verified(pairs.filter("a != b OR src < dst"))
                ).rows

    def membership(self) -> DataFrame:
        """Map each ``doc_id`` to the ``representative`` whose edges it shares.

        ``is_clique`` indicates whether the documents with that representative also match each other.
        """
        representatives = self._variants.select(
            "variant", "member", self._is_clique().alias("is_clique")
        )
        return self._sizes.join(
            self._profiles.join(representatives, "variant"), "doc_id", "left"
        ).selectExpr(
            "doc_id",
            "coalesce(member, doc_id) AS representative",
            "coalesce(is_clique, false) AS is_clique",
        )

    def _is_enough(self, overlap: Column, size_sum: Column) -> Column:
        return 100 * overlap >= self._settings.min_percent * (size_sum - overlap)

    def _is_clique(self) -> Column:
        return self._is_enough(F.col("shared"), 2 * F.col("size"))

    def _profiled(self, tokens: DataFrame) -> DataFrame:
        """Build the tokens, prefix and sketch of each document that shares enough shingles to have a match.

        ``rest`` is the suffix weight starting at a token. The token is in the prefix if that can meet the threshold.
        """
        frequency_window = Window.partitionBy("doc_id").orderBy(
            F.desc("frequency"), F.desc("token")
        )
        in_prefix = 100 * F.col("rest") >= self._settings.min_percent * F.col("size")
        profiles = (
            tokens.withColumn("rest", F.sum("weight").over(frequency_window))
            .join(self._sizes, "doc_id")
            .groupBy("doc_id", "size")
            .agg(
                F.max("rest").alias("shared"),
                F.sort_array(F.collect_list(F.struct("token", "weight"))).alias(
                    "tokens"
                ),
                F.sort_array(
                    F.collect_list(F.when(in_prefix, F.struct("token", "rest")))
                ).alias("prefix"),
                *(
                    F.bit_xor(_sketch_bits(index)).alias(name)
                    for index, name in enumerate(_SKETCH_COLUMNS)
                ),
            )
        )
        digests = {
            "variant": _digest("size", "tokens"),
            "group": _digest("size", "prefix"),
        }
        return profiles.filter(F.size("prefix") > 0).withColumns(digests)

    def _components(self) -> DataFrame:
        """Return the ``component_id`` of every document that has at least one edge."""
        variants = self._variants
        with self._central_links() as edges:
            initial_labels = variants.join(
                label_components(edges).toDF("member", "known"), "member", "left"
            )
            members = materialize(
                initial_labels.withColumn("label", F.coalesce("known", "member"))
            )

        with members, materialize(
            _find_multi_label_entries(_group_variants(members.rows, "group", "label"))
        ) as entries:
            pairs = _expand_cell_pairs(self._cell_pairs(entries.rows), members.rows)
            cross_edges = self._verified(
                pairs.withColumns({"src": F.col("a.label"), "dst": F.col("b.label")})
            )
            with materialize(cross_edges.select("src", "dst").distinct()) as edges:
                merged = members.rows.join(
                    label_components(edges).toDF("label", "merged"), "label", "left"
                )
                linked = merged.filter(
                    F.coalesce("known", "merged").isNotNull() | self._is_clique()
                )
                labels = materialize(
                    linked.selectExpr(
                        "variant", "member", "coalesce(merged, label) AS label"
                    )
                ).rows

        components = labels.join(
            labels.groupBy("label").agg(F.min("member").alias("component_id")), "label"
        )
        return self._profiles.join(components, "variant").select(
            "doc_id", "component_id"
        )

    def _central_links(self) -> Staged:
        """Find edges that connect most of each component, verifying a pair count that grows only with the prefixes.

        Members are compared with their group's leader. Per token and size class, groups are compared with a pivot,
        the group with the highest fraction of shared shingles remaining. Pivots are also compared with each other.
        """
        with materialize(_group_variants(self._variants, "group")) as groups:
            entries = _build_inverted_index(groups.rows).withColumn(
                "size_class", F.floor(F.log(_SIZE_CLASS_RATIO, "size"))
            )
            centrality = F.struct(
                F.col("rest") / F.col("size"), F.xxhash64("token", "leader")
            )
            top_entries = entries.groupBy("token", "size_class").agg(
                F.max_by(F.struct("*"), centrality).alias("pivot")
            )
            with materialize(top_entries.select("pivot.*")) as pivots:
                leader_columns = ("a.leader", "b.leader")
                to_pivot = self._filtered_join(
                    entries, pivots.rows, ["token", "size_class"]
                ).select(*leader_columns)
                among_pivots = self._filtered_join(
                    pivots.rows, pivots.rows, ["token"]
                ).select(*leader_columns)
                to_leader = self._variants.join(groups.rows, "group").select(
                    "member", "leader"
                )
                pairs = union_all(
                    [
                        df.toDF("src", "dst")
                        for df in (to_pivot, among_pivots, to_leader)
                    ]
                )
                pairs = (
                    pairs.filter("src != dst")
                    .select(*_ordered_pair_columns())
                    .distinct()
                )
                for endpoint in ("src", "dst"):
                    pairs = pairs.join(
                        self._variants.select(*_endpoint_columns(endpoint)), endpoint
                    )
                return materialize(self._verified(pairs).select("src", "dst"))

    def _filtered_join(
        self, left: DataFrame, right: DataFrame, on: list[str]
    ) -> DataFrame:
        """Join index entries as ``a`` and ``b``, pruning pairs whose members cannot meet the similarity threshold.

        If this is their first common token, the smaller ``rest`` bounds their overlap. They also differ in
        all unshared shingles, and in at least one shingle per sketch bit that is known to differ.
        """
        size_sum = F.col("a.size") + F.col("b.size")
        hamming_distance = reduce(
            add,
            (
                F.bit_count(F.col(f"a.{name}").bitwiseXOR(F.col(f"b.{name}")))
                for name in _SKETCH_COLUMNS
            ),
        )
        sketch_bound = (
            F.expr("a.shared + b.shared + a.unsure_bits + b.unsure_bits")
            - hamming_distance
        ) / 2
        is_candidate = self._is_enough(
            F.least("a.rest", "b.rest"), size_sum
        ) & self._is_enough(sketch_bound, size_sum)
        return left.alias("a").join(right.alias("b"), on).filter(is_candidate)

    def _cell_pairs(self, entries: DataFrame) -> DataFrame:
        """Return candidate pairs of groups with different labels, as ``(group, label)`` structs ``a`` and ``b``.

        Groups with a token's most frequent label appear on only one join side, so they never pair with each other.
        """

        def assign_tiles(df: DataFrame, own_col: str, other_col: str) -> DataFrame:
            own_tiles, other_tiles = (
                F.ceil(F.col(n) / self._settings.tile_groups).cast("int")
                for n in (own_col, other_col)
            )
            return df.withColumn(
                f"{own_col}_tile", F.pmod(F.hash("leader"), own_tiles)
            ).withColumn(f"{other_col}_tile", F.explode(index_range(other_tiles)))

        left = assign_tiles(
            entries.filter("label != main_label"), "outsiders", "holders"
        )
        pairs = self._filtered_join(
            left,
            assign_tiles(entries, "holders", "outsiders"),
            ["token", "outsiders_tile", "holders_tile"],
        ).filter("b.label = b.main_label OR a.label < b.label")
        return pairs.select(
            *(F.struct(f"{side}.group", f"{side}.label").alias(side) for side in "ab")
        ).distinct()

    def _verified(self, pairs: DataFrame) -> DataFrame:
        def compute_overlap(tokens: Column) -> Column:
            return array_sum(
                F.filter(
                    tokens,
                    lambda item, i: F.get(tokens, i + 1)["token"] == item["token"],
                )["weight"]
            )

        def compute_similarity(overlap: Column) -> Column:
            return F.when(
                self._is_enough(overlap, size_sum), overlap / (size_sum - overlap)
            )

        size_sum = F.col("src_size") + F.col("dst_size")
        similarity = let(
            let(F.sort_array(F.concat("src_tokens", "dst_tokens")), compute_overlap),
            compute_similarity,
        )
        # Use explode to drop nulls: a filter would be pushed into the join and evaluated again for the output.
        return pairs.select(
            *_ordered_pair_columns(),
            F.explode(F.array_compact(F.array(similarity))).alias("similarity"),
        )


def _digest(*columns: str) -> Column:
    return F.unhex(F.md5(F.struct(*columns).cast("string")))


def _sketch_bits(word_index: int) -> Column:
    """Return the bits a token flips in one 64-bit word of the sketch. The bit count never exceeds its weight."""
    mask = "(shiftleft(1L, least(weight, 62)) - 1)"
    rotation = "cast(pmod(token, 64) AS int)"
    in_word = f"pmod(shiftright(token, 6), {len(_SKETCH_COLUMNS)}) = {word_index}"
    return F.expr(
        f"if({in_word}, shiftleft({mask}, {rotation}) | shiftrightunsigned({mask}, 64 - {rotation}), 0L)"
    )


def _group_variants(variants: DataFrame, *keys: str) -> DataFrame:
    """Aggregate variants into groups, keeping the sketch bits set in all members and counting those that differ."""
    return variants.groupBy(*keys, "size", "shared").agg(
        F.min("member").alias("leader"),
        F.count("*").alias("members"),
        F.first("prefix").alias("prefix"),
        *(F.bit_and(name).alias(name) for name in _SKETCH_COLUMNS),
        reduce(
            add,
            (
                F.bit_count(F.bit_and(name).bitwiseXOR(F.bit_or(name)))
                for name in _SKETCH_COLUMNS
            ),
        ).alias("unsure_bits"),
    )


def _build_inverted_index(groups: DataFrame) -> DataFrame:
    """Build an inverted index with one row per group and prefix token."""
    return groups.select("*", F.inline("prefix")).drop("prefix")


def _find_multi_label_entries(groups: DataFrame) -> DataFrame:
    """Return the index entries of tokens that occur under more than one label.

    Adds the token's most frequent label (``main_label``), its entry count (``holders``) and the count of
    entries with any other label (``outsiders``).
    """
    entries = _build_inverted_index(groups)
    token_stats = (
        entries.groupBy("token", "label")
        .count()
        .groupBy("token")
        .agg(
            F.max(F.struct("count", "label"))["label"].alias("main_label"),
            F.sum("count").alias("holders"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
    )
    return lookup(entries, token_stats.filter("outsiders > 0"), "token", "inner")


def _cell_struct() -> Column:
    return F.struct("group", "label")


def _endpoint_columns(endpoint: str) -> list[Column]:
    return [
        F.col("member").alias(endpoint),
        F.col("size").alias(f"{endpoint}_size"),
        F.col("tokens").alias(f"{endpoint}_tokens"),
    ]


def _expand_cell_pairs(cell_pairs: DataFrame, members: DataFrame) -> DataFrame:
    for side, endpoint in (("a", "src"), ("b", "dst")):
        cell_pairs = cell_pairs.join(
            members.select(_cell_struct().alias(side), *_endpoint_columns(endpoint)),
            side,
        )
    return cell_pairs


def _ordered_pair_columns() -> list[Column]:
    return [F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")]
