"""Exact Jaccard self-join of shingle sets using grouped prefix filtering (Bouros et al., 2012).

Under any global shingle ordering, two similar sets share at least one shingle in their *prefixes*
(their first few shingles). The join orders shingles by ascending frequency and runs these steps:

1. Deduplicate identical sets and prune sets with too many unique shingles.
2. Group sets by size and prefix. Shingles unique to one set cannot match, so only their count
   affects the prefix; near-duplicates therefore fall into a small number of groups.
3. Generate candidate group pairs by joining on prefix shingles, with size and positional filters.
4. Expand the remaining group pairs into set pairs and verify them against the full sets.

No capping or sampling is applied. Shingles are compared as 64-bit hashes.
"""

from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.columns import pack_row
from roadpulse.llm.components import connected_components
from roadpulse.llm.scratch import broadcast_if_small, materialize, stored
from roadpulse.llm.shingles import with_shingles
from roadpulse.operators.frames import summarize

# The prefilter extends each prefix by one shingle per this many in the set, so that a line or two
# of boilerplate is not enough for a set to pass.
_PREFILTER_MARGIN = 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their ``words``-word shingles have Jaccard similarity >= ``percent`` / 100."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the share must be 1 to 100 percent"
            )

    def spare(self, size_col: str) -> str:
        """Return SQL for the maximum number of a set's shingles that a matching set may lack."""
        return f"({size_col} * {100 - self.percent} DIV 100)"

    def screened(self, size: int) -> int:
        """Return the number of leading shingles the prefilter inspects for a set of ``size``."""
        return size * (100 - self.percent) // 100 + 1 + size // _PREFILTER_MARGIN

    def is_met(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return 100 * overlap >= self.percent * (size + other_size - overlap)


NEAR_DUPLICATE_CONFIG = SimilarityConfig()


def cluster_similar_documents(
    docs: DataFrame, config: SimilarityConfig = NEAR_DUPLICATE_CONFIG
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component, including its own.
    A text that is null or has no words matches nothing. Rows are distinguished by text, so sharing
    an id alone does not connect them, and a null id is never preferred as the component id. Other
    columns are ignored. Empty input produces empty output.
    """
    return _assign_clusters(docs, config).selectExpr(
        "doc_id", "size AS n_shingles", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = NEAR_DUPLICATE_CONFIG
) -> DataFrame:
    """Keep one row with the smallest ``doc_id`` per :func:`cluster_similar_documents` cluster.

    Rows with the same id and text are always deduplicated, even if they have no words.
    """
    clusters = _assign_clusters(docs, config)
    keep_flags = summarize(
        clusters, ["row_key"], stays="any(row_key = first.row_key)", n="count(*)"
    )
    duplicate_keys = materialize(
        keep_flags.filter("NOT stays OR n > 1").drop("n"), "near-duplicates"
    )
    rows = docs.select(pack_row(docs), _row_key())
    flagged = rows.join(broadcast_if_small(duplicate_keys, "80"), "row_key", "left")
    duplicate_groups = flagged.filter("stays").groupBy("row_key")
    deduplicated = duplicate_groups.agg(
        F.min_by("row", F.col("row").cast("string")).alias("row")
    )
    return (
        flagged.filter("stays IS NULL")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = NEAR_DUPLICATE_CONFIG
) -> DataFrame:
    """Return ``doc_id``, ``other_id`` and ``jaccard`` for every matching pair of distinct sets.

    Documents with identical sets are represented by their smallest id. The output is quadratic in
    the size of a near-duplicate cluster, unlike that of :func:`cluster_similar_documents`.
    """
    with ExitStack() as stack:
        join = _GroupedSimilarityJoin(docs, config, stack)
        members = join.members.withColumn("cell", F.col("group"))
        postings = join.postings(members)
        cell_pairs = join.filter_pairs(postings, postings).filter("cell <= other_cell")
        candidates = _expand_cell_pairs(cell_pairs, members).filter(
            "cell < other_cell OR set_id < other_set_id"
        )
        ids = join.sets.select("set_id", F.col("first.doc_id").alias("doc_id"))
        matches = (
            join.verify(candidates)
            .join(ids, "set_id")
            .join(_with_other_prefix(ids), "other_set_id")
        )
        id_pairs = matches.select(
            F.sort_array(F.array("doc_id", "other_doc_id")).alias("ids"), "jaccard"
        )
        return materialize(
            id_pairs.selectExpr("ids[0] AS doc_id", "ids[1] AS other_id", "jaccard"),
            "links",
        )


def _row_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("text")).alias("row_key")


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"other_{name}" for name in df.columns))


def _expand_cell_pairs(cell_pairs: DataFrame, members: DataFrame) -> DataFrame:
    ids = members.select("cell", "set_id")
    return cell_pairs.join(ids, "cell").join(_with_other_prefix(ids), "other_cell")


def _assign_clusters(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Map each input row to ``first``, the row with the smallest id in its cluster."""
    with ExitStack() as stack:
        join = _GroupedSimilarityJoin(docs, config, stack)
        sets = join.keep(
            _with_roots(join.sets.select("set_id", "set_key", "first"), join.roots())
        )
        representatives = join.keep(
            sets.groupBy("root").agg(F.min("first").alias("first"))
        )
        set_representatives = (
            sets.drop("first").join(representatives, "root").select("set_key", "first")
        )
        assignments = join.rows.join(set_representatives, "set_key", "left").selectExpr(
            "place.doc_id", "place.row_key", "size", "coalesce(first, place) AS first"
        )
        return materialize(assignments, "similarity-classes")


def _with_roots(sets: DataFrame, roots: DataFrame) -> DataFrame:
    joined = sets.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    return joined.withColumn("root", F.coalesce("root", "set_id"))


class _GroupedSimilarityJoin:
    """The materialized intermediate tables of one similarity join and the operations on them.

    Aggregates are materialized before being joined back. The join then has its own shuffle on both
    sides, which lets adaptive query execution split partitions skewed by a hot shingle or group.
    """

    def __init__(
        self, docs: DataFrame, config: SimilarityConfig, stack: ExitStack
    ) -> None:
        self._similarity, self._tables = config, stack
        texts = docs.select(_row_key(), "text")
        sort_key_sql = "struct(row_key.doc_id IS NULL AS unnamed, row_key.doc_id AS doc_id, row_key)"
        prefixes = with_shingles(texts, config.words, config.screened)
        with stored(
            prefixes.withColumn("place", F.expr(sort_key_sql)).drop("row_key")
        ) as rows:
            self.rows = self.keep(rows.drop("tokens"))
            rows_by_set = rows.filter("size > 0").groupBy("set_key", "size")
            sets = rows_by_set.agg(
                F.min("place").alias("first"), F.first("tokens").alias("tokens")
            )
            with stored(
                sets.withColumn("set_id", F.monotonically_increasing_id())
            ) as sets:
                self.sets = self.keep(self._screen(sets))

        candidate_keys = self.sets.filter("may_link").select("set_id", "first.row_key")
        candidate_texts = texts.join(
            broadcast_if_small(candidate_keys, "80"), "row_key"
        ).select("set_id", "text")
        with stored(
            with_shingles(candidate_texts.dropDuplicates(["set_id"]), config.words)
        ) as full_sets:
            self.members = self._grouped_members(full_sets)

    def keep(self, df: DataFrame) -> DataFrame:
        return self._tables.enter_context(stored(df))

    def postings(self, members: DataFrame, *extra_cols: str) -> DataFrame:
        """Build an inverted index with one row per ``cell`` of members and prefix ``token``.

        ``rest`` is the number of shared tokens from that token onward.
        """
        cells = members.groupBy("cell", "size", "shared", "prefix", *extra_cols)
        return (
            cells.agg(F.min("set_id").alias("set_id"))
            .select("*", F.posexplode("prefix").alias("position", "token"))
            .selectExpr(
                "cell",
                "set_id",
                "token",
                "size",
                "shared - position AS rest",
                *extra_cols,
            )
        )

    def filter_pairs(
        self, postings: DataFrame, other_postings: DataFrame, *extra_cols: str
    ) -> DataFrame:
        """Return the cell pairs that share a prefix token and pass the positional filter."""
        max_overlap = F.least("rest", "other_rest")
        may_match = self._similarity.is_met(
            max_overlap, F.col("size"), F.col("other_size")
        )
        candidates = postings.join(
            _with_other_prefix(other_postings),
            (F.col("token") == F.col("other_token")) & may_match,
        )
        return candidates.select("cell", "other_cell", *extra_cols).distinct()

    def verify(self, candidates: DataFrame) -> DataFrame:
        """Return the matching (``set_id``, ``other_set_id``) pairs with their ``jaccard``."""
        sets = self.members.select("set_id", "size", "tokens")
        pairs_with_tokens = candidates.select("set_id", "other_set_id").join(
            sets, "set_id"
        )
        overlap = F.size(F.array_intersect("tokens", "other_tokens")).cast("long")
        size = F.col("size")
        other_size = F.col("other_size")
        return (
            pairs_with_tokens.join(_with_other_prefix(sets), "other_set_id")
            .filter(self._similarity.is_met(overlap, size, other_size))
            .withColumn("jaccard", overlap / (size + other_size - overlap))
            .select("set_id", "other_set_id", "jaccard")
        )

    def roots(self) -> DataFrame:
        """Compute the match graph's connected components without verifying already connected pairs.

        The first pass compares each set with one leader per prefix token: the set with the largest
        fraction of its tokens remaining. This takes linear work and connects most of a cluster. The
        second pass verifies all candidate pairs that are still in different components.
        """
        members = self.members.withColumn("cell", F.col("group"))
        postings = self.keep(self.postings(members))
        leader = F.max(
            F.struct((F.col("rest") / F.col("size")).alias("share"), *postings.columns)
        )
        leaders = (
            postings.groupBy("token").agg(leader.alias("leader")).select("leader.*")
        )
        leader_pairs = self.filter_pairs(postings, self.keep(leaders), "other_set_id")
        candidates = leader_pairs.join(members.select("cell", "set_id"), "cell").filter(
            "set_id != other_set_id"
        )
        roots = connected_components(
            self.verify(candidates).drop("jaccard"), self._tables
        )

        new_edges = self.keep(
            self.verify(self._unconnected_pairs(roots)).drop("jaccard")
        )
        return (
            roots
            if new_edges.isEmpty()
            else connected_components(roots.union(new_edges), self._tables)
        )

    def _unconnected_pairs(self, roots: DataFrame) -> DataFrame:
        """Return all candidate pairs whose sets are in different components.

        At least one set in each such pair is outside the largest component for their shared token.
        Probing with only those sets avoids generating the pairs within that component.
        """
        members = _with_roots(self.members.drop("tokens"), roots)
        members = self.keep(members.withColumn("cell", F.struct("root", "group")))
        postings = self.keep(self.postings(members, "root"))
        component_sizes = postings.groupBy("token", "root").count()
        token_stats = summarize(
            component_sizes, ["token"], largest="max_by(root, count)", n="count(*)"
        )
        cross_postings = self.keep(
            postings.join(self.keep(token_stats.filter("n > 1")), "token")
        )
        cell_pairs = self.filter_pairs(
            cross_postings.filter("root != largest"), cross_postings
        )
        cross_pairs = cell_pairs.filter("cell.root != other_cell.root").selectExpr(
            "least(cell, other_cell) AS cell",
            "greatest(cell, other_cell) AS other_cell",
        )
        return _expand_cell_pairs(cross_pairs.distinct(), members)

    def _grouped_members(self, sets: DataFrame) -> DataFrame:
        """Return the candidate sets with their shared ``tokens`` (rarest first) and ``group``."""
        max_missing_sql = self._similarity.spare("size")
        prefix_sql = f"slice(tokens, 1, int({max_missing_sql} + 1 - (size - shared)))"
        tokens = sets.select("set_id", "size", F.explode("tokens").alias("token"))
        with stored(tokens.groupBy("token").count().filter("count > 1")) as frequencies:
            members = (
                tokens.join(frequencies, "token")
                .groupBy("set_id", "size")
                .agg(
                    F.expr(
                        "sort_array(collect_list(struct(count, token))).token AS tokens"
                    )
                )
                .withColumn("shared", F.size("tokens"))
                .filter(f"size - shared <= {max_missing_sql}")
                .withColumn("prefix", F.expr(prefix_sql))
                .withColumn("group", F.xxhash64("size", "prefix"))
            )
            return self.keep(members)

    def _screen(self, sets: DataFrame) -> DataFrame:
        """Replace ``tokens`` with a ``may_link`` flag, using a prefix filter in plain hash order.

        Hash order needs no frequency counts, so only each set's leading shingles are shuffled. If
        two matching sets each extend their prefix by m shingles, the extended prefixes share at
        least m + 1. A set therefore cannot match unless that many of its leading shingles appear in
        other extended prefixes, with m computed for the smallest set it could match.
        """
        unique_token_counts = (
            sets.select("set_id", F.explode("tokens").alias("token"))
            .groupBy("token")
            .agg(F.count("*").alias("sets"), F.min("set_id").alias("set_id"))
            .filter("sets = 1")
            .groupBy("set_id")
            .agg(F.count("*").alias("lonely"))
        )
        margin_sql = (
            f"size * {self._similarity.percent} DIV 100 DIV {_PREFILTER_MARGIN}"
        )
        return (
            sets.selectExpr(
                "set_id", "set_key", "first", "size", "size(tokens) AS shown"
            )
            .join(unique_token_counts, "set_id", "left")
            .withColumn(
                "may_link", F.expr(f"shown - coalesce(lonely, 0) > {margin_sql}")
            )
            .select("set_id", "set_key", "first", "may_link")
        )
