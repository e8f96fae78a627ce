"""Cluster near-duplicate documents using b-bit MinHash LSH with exact Jaccard verification.

Candidate pairs are never materialized, because one LSH bucket may hold a large share of the corpus.
Each cause of bucket skew is handled in linear time, without losing any matches:

* Exact duplicates are collapsed into one document before banding.
* Documents that only share boilerplate are pruned because they have too many unique shingles.
* Near duplicates are first compared with a sample of their neighbourhood, which connects nearly all.

A neighbourhood is a set of documents connected by band collisions. It is partitioned into blocks of
bounded size, and a task holds at most two blocks. After the sampling pass, only documents outside
their neighbourhood's largest component are compared with every block.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tastevin.llm.components import connected_components
from tastevin.llm.lookups import (
    coalesce_by_cores,
    materialize_lookup,
    prepare_aggregate_lookup,
)
from tastevin.llm.minhash import MinHash
from tastevin.runtime import materialize

BLOCK_SHINGLES = 500_000
# Per-document overhead, in shingles, so that a block's row count is also bounded.
_ROW_WEIGHT = 500


def find_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and ``kept`` flags that
    document. ``text`` is tokenized on ASCII whitespace, with A to Z lowercased. ``block_shingles``
    controls per-task memory and does not affect the result.

    Null or blank texts never match. Neither do rows with a null id, which are kept with a null
    component. Duplicate rows produce duplicate results. Texts are never truncated, other columns
    are ignored, and empty input gives empty output.
    """
    texts = documents.select(col("doc_id").cast("bigint"), "text")
    sketches = materialize(minhash.sketch(texts))
    is_matchable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    digest_groups = sketches.filter(is_matchable).groupBy("digest")
    digest_groups = digest_groups.agg(
        F.min("doc_id").alias("original"), F.max("doc_id").alias("last")
    )
    sketches = sketches.join(
        materialize_lookup(digest_groups.filter("original < last")), "digest", "left"
    )
    sketches = sketches.withColumn(
        "node", when(is_matchable, coalesce("original", "doc_id"))
    )

    # Shingle sets are larger than their texts, so store them only for documents that share a band.
    candidate_ids = (
        _find_band_collisions(sketches.filter("node = doc_id"))
        .select("doc_id")
        .distinct()
    )
    candidate_texts = texts.join(
        materialize_lookup(candidate_ids), "doc_id", "left_semi"
    ).distinct()
    candidates = coalesce_by_cores(
        materialize(minhash.sketch(candidate_texts, in_full=True))
    )
    roots = _Linker(minhash, block_shingles, candidates.count()).components(candidates)

    component_id = coalesce("root", "node", "doc_id")
    return sketches.join(roots, "node", "left").select(
        *("doc_id", "n_shingles"),
        component_id.alias("component_id"),
        equal_null("doc_id", component_id).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` flags as ``kept``, with all their columns.

    Rows sharing an id are deduplicated to the one whose text sorts first. Null-id rows are kept.
    """
    dedup_results = find_near_duplicates(documents, minhash).filter(
        col("doc_id").isNotNull()
    )
    counts = dedup_results.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), count("*").alias("rows")
    )
    duplicate_ids = materialize_lookup(
        counts.filter("NOT kept OR rows > 1").select("doc_id", "kept")
    )
    deduplicated = documents.join(duplicate_ids, "doc_id", "left_anti")
    if duplicate_ids.filter("kept").count():
        duplicate_groups = documents.join(
            duplicate_ids.filter("kept"), "doc_id", "left_semi"
        ).groupBy("doc_id")
        canonical_rows = duplicate_groups.agg(
            min_by(struct("*"), struct("text")).alias("row")
        )
        deduplicated = deduplicated.unionByName(canonical_rows.select("row.*"))
    return deduplicated.to(documents.schema.toNullable())


def _find_band_collisions(sketches: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``hub`` (the bucket's smallest id) for each shared band key."""
    doc_bands = sketches.select("doc_id", explode("bands").alias("band"))
    buckets = doc_bands.groupBy("band").agg(
        F.min("doc_id").alias("hub"), count("*").alias("size")
    )
    shared_buckets = materialize_lookup(buckets.filter("size > 1").drop("size"))
    return doc_bands.join(shared_buckets, "band").select("doc_id", "hub")


def _with_component_root(
    sketches: DataFrame, roots: DataFrame, output_col: str
) -> DataFrame:
    joined = sketches.join(roots.toDF("doc_id", "root"), "doc_id", "left")
    return joined.withColumn(output_col, coalesce("root", "doc_id")).drop("root")


@dataclass(frozen=True)
class _Linker:
    minhash: MinHash
    block_shingles: int
    n_candidates: int

    def components(self, candidates: DataFrame) -> DataFrame:
        """Cluster full sketches by their verified matches, returning ``node`` and ``root``."""
        members = self._with_enough_shared(candidates)
        members = _with_component_root(
            members,
            connected_components(_find_band_collisions(members)),
            "neighbourhood",
        )
        block_counts = members.groupBy("neighbourhood").agg(
            self._blocks(lit(True)).alias("size")
        )
        members = members.join(materialize_lookup(block_counts), "neighbourhood")
        is_sampled = pmod(F.hash("doc_id"), col("size")) == 0
        singletons = members.withColumns(
            {"component": col("doc_id"), "probes": is_sampled}
        )
        roots = connected_components(self._links(singletons))

        # Single-block neighbourhoods are fully sampled, so only larger ones need a second pass.
        unresolved = _with_component_root(
            members.filter("size > 1"), roots, "component"
        )
        if unresolved.isEmpty():
            return roots
        component_sizes = unresolved.groupBy("neighbourhood", "component").count()
        largest = max_by("component", struct("count", "component")).alias("largest")
        largest = prepare_aggregate_lookup(
            component_sizes.groupBy("neighbourhood").agg(largest), self.n_candidates
        )
        outside_largest = col("component") != col("largest")
        edges = self._links(
            unresolved.join(largest, "neighbourhood").withColumn(
                "probes", outside_largest
            )
        )
        return connected_components(edges.union(roots))

    def _with_enough_shared(self, sketches: DataFrame) -> DataFrame:
        """Prune documents with too few shared shingles to reach the threshold with any other."""
        sketches = sketches.withColumn("set", xxhash64("digest"))
        shingle_groups = sketches.select(
            "set", explode("shingles").alias("shingle")
        ).groupBy("shingle")
        doc_frequencies = shingle_groups.agg(
            F.min("set").alias("set"), count("*").alias("holders")
        )
        unique_counts = (
            doc_frequencies.filter("holders = 1")
            .groupBy("set")
            .agg(count("*").alias("n_own"))
        )
        n_shared = col("n_shingles") - zeroifnull("n_own")
        with_counts = sketches.join(materialize_lookup(unique_counts), "set", "left")
        return with_counts.filter(
            self.minhash.reaches_threshold(n_shared, col("n_shingles"))
        )

    def _blocks(self, condition: Column) -> Column:
        weight = when(condition, col("n_shingles") + _ROW_WEIGHT).otherwise(0)
        return ceil(F.sum(weight) / self.block_shingles)

    def _links(self, members: DataFrame) -> DataFrame:
        """Find edges by comparing rows flagged as ``probes`` with their entire neighbourhood."""
        is_probe = col("probes")
        n_probe_blocks = col("n_probing")
        n_other_blocks = col("n_resting")
        block_counts = members.groupBy("neighbourhood").agg(
            self._blocks(is_probe).alias("n_probing"),
            self._blocks(~is_probe).alias("n_resting"),
        )
        block_counts = prepare_aggregate_lookup(
            block_counts.filter(n_probe_blocks > 0), self.n_candidates
        )
        id_hash = xxhash64("doc_id")
        block = when(is_probe, pmod(id_hash, n_probe_blocks))
        block = block.otherwise(n_probe_blocks + pmod(id_hash, n_other_blocks))
        max_partner_block = (
            n_probe_blocks + when(is_probe, n_other_blocks).otherwise(0) - 1
        )
        replicated = (
            members.join(block_counts, "neighbourhood")
            .withColumn("block", block)
            .withColumn("partner", explode(sequence(lit(0), max_partner_block)))
        )
        tiles = replicated.select(
            "neighbourhood",
            least("block", "partner").alias("low"),
            greatest("block", "partner").alias("high"),
            *(
                "block",
                "doc_id",
                "component",
                "n_shingles",
                "bands",
                "signature",
                "shingles",
            ),
        )
        minhash = self.minhash
        return tiles.groupBy("neighbourhood", "low", "high").applyInArrow(
            lambda tile: minhash.link_tile(tile), "one bigint, other bigint"
        )
