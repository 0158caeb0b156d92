"""Audit replicas of WARC files with Merkle trees, and locate the records in which they differ."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_position,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    get,
    lit,
    lower,
    lpad,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
)

from wattmill.operators.joins import lookup_join
from wattmill.sources.workspace import materialized

RANGE_BYTES = 1 << 16
FANOUTS = (32, 32)


@dataclass(frozen=True)
class MerkleForest:
    """One Merkle tree per file and replica, stored as one DataFrame per level from leaves to roots.

    Each level has ``replica``, ``file``, ``node``, ``parent``, ``sha256`` and ``records``. A leaf's
    node id is its record offset, and internal nodes cover fixed offset ranges. A missing or damaged
    record therefore changes only its own branch, and a node's range bounds its number of children.
    """

    replicas: tuple[str, ...]
    levels: tuple[DataFrame, ...]

    @classmethod
    def build(
        cls,
        records: Mapping[str, DataFrame],
        range_bytes: int = RANGE_BYTES,
        fanouts: Sequence[int] = FANOUTS,
    ) -> "MerkleForest":
        """Build the trees from each replica's records, as returned by :func:`wattmill.llm.warc.read_records`.

        The lowest internal nodes cover ``range_bytes`` each, and ``fanouts`` gives the branching factor
        of each level above. Rows with a null file or offset are dropped, and the rest are deduplicated.
        """
        columns = [
            "file",
            col("offset").alias("node"),
            "sha256",
            "length",
            "intact",
            "target_uri",
        ]
        replica_dfs = (
            df.select(lit(replica).alias("replica"), *columns)
            for replica, df in records.items()
        )
        level = (
            reduce(DataFrame.union, replica_dfs)
            .dropna(subset=["file", "node"])
            .fillna(False, "intact")
        )
        level = level.dropDuplicates(["replica", "file", "node"]).withColumn(
            "records", lit(1)
        )

        child_entry = concat(lpad(F.hex("node"), 16, "0"), F.hex("sha256"))
        digest = unhex(sha2(array_join(sort_array(collect_list(child_entry)), ""), 256))
        levels = []
        for parent in [
            *(expr(f"node DIV {width}") for width in (range_bytes, *fanouts)),
            lit(0),
        ]:
            levels.append(materialized(level.withColumn("parent", parent)))
            children = levels[-1].groupBy("replica", "file", "parent")
            level = children.agg(
                digest.alias("sha256"), F.sum("records").alias("records")
            )
            level = level.withColumnRenamed("parent", "node")
        return cls(tuple(records), (*levels, materialized(level)))

    @property
    def roots(self) -> DataFrame:
        """The ``root`` hash and ``records`` count for each ``file`` and ``replica``."""
        return self.levels[-1].select(
            "file", "replica", lower(F.hex("sha256")).alias("root"), "records"
        )

    def descend(self) -> list[DataFrame]:
        """Return the ``file`` and ``node`` of each mismatch between replicas, per level from the roots down.

        Only the children of mismatched nodes are compared on the next level.
        """
        is_mismatch = (count("sha256") < len(self.replicas)) | (
            F.min("sha256") != F.max("sha256")
        )
        mismatches: list[DataFrame] = []
        for level in reversed(self.levels):
            if mismatches:
                level = level.join(
                    mismatches[-1].toDF("file", "parent"),
                    ["file", "parent"],
                    "left_semi",
                )
            compared = level.groupBy("file", "node").agg(is_mismatch.alias("disagree"))
            mismatches.append(
                materialized(compared.filter("disagree").drop("disagree"))
            )
        return mismatches

    def damage(self) -> DataFrame:
        """Return one row per bad copy of a record, including ``file``, ``replica``, ``problem`` and ``offset``.

        The canonical version is the intact one held by the most replicas; ties go to the replica listed
        first. ``repair_from`` names a replica that holds it, and ``length`` and ``target_uri`` describe it.
        A copy is ``missing``, ``corrupt`` if it fails its integrity checks, or ``altered`` if it passes
        them but still differs. Damage common to all replicas cannot be detected by comparing them.
        """
        copies = self.levels[0].join(self.descend()[-1], ["file", "node"], "left_semi")
        replicas = array(*map(lit, self.replicas))
        version = struct(
            "intact",
            count("*")
            .over(Window.partitionBy("file", "node", "sha256"))
            .alias("votes"),
            (-array_position(replicas, col("replica"))).alias("seniority"),
            *("replica", "sha256", "length", "target_uri"),
        )
        conflicts = copies.select("file", "node", version.alias("version")).groupBy(
            "file", "node"
        )
        conflicts = conflicts.agg(collect_list("version").alias("versions")).withColumn(
            "replica", explode(replicas)
        )
        canonical = array_max("versions")
        actual = get(F.filter("versions", lambda v: v["replica"] == col("replica")), 0)
        problem = (
            when(actual.isNull() & canonical["intact"], "missing")
            .when(~actual["intact"], "corrupt")
            .when(
                ~actual["sha256"].eqNullSafe(canonical["sha256"]) & actual.isNotNull(),
                "altered",
            )
        )
        return conflicts.select(
            "file",
            "replica",
            problem.alias("problem"),
            col("node").alias("offset"),
            canonical["length"].alias("length"),
            canonical["target_uri"].alias("target_uri"),
            when(canonical["intact"], canonical["replica"]).alias("repair_from"),
        ).filter("problem IS NOT NULL")

    def audit(self) -> DataFrame:
        """Join the root hashes with the damage report. A healthy file has one row, with a null ``problem``.

        A file absent from a replica has a null ``root`` there and all its records are reported missing.
        Empty input returns an empty DataFrame.
        """
        join_keys = ["file", "replica"]
        damage = materialized(self.damage())
        healthy = self.roots.join(
            damage.select(*join_keys).distinct(), join_keys, "left_anti"
        )
        return healthy.unionByName(
            lookup_join(damage, self.roots, join_keys), allowMissingColumns=True
        )
