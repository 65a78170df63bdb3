"""Merkle manifest of a table: a root hash that commits to every row, and an inclusion proof (``witness``) per row.

Rows are numbered within their group and split into aligned blocks, each a whole subtree. A task appends a block's
leaves in order. Partial proofs are tracked per incomplete subtree and extended by one step whenever a sibling group
is completed. Block roots are combined in the same way, tier by tier, followed by the group roots.

The bottom-up pass shuffles only digests. In the top-down pass, each block receives the proof for its own root once and
appends it to its leaves' proofs, so per-row proofs are never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from landlattice.execution import (
    with_columns,
    repartition_for_compute,
    materialize,
    materialize_with_stats,
    prepare_shuffle_join_side,
    aggregate_by,
)
from landlattice.functions.sql import quoted
from landlattice.kernels.batches import expand_batches
from landlattice.llm.corpus import nest_row, read_table, with_row_keys
from landlattice.llm.ordering import with_positions

PROOF_TYPE = "array<struct<before: string, after: string>>"
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

MerkleProof = list[tuple[str, str]]


class TreeShape(NamedTuple):
    """Maximum children per node (``arity``) and levels per task block (``block_levels``, no effect on digests)."""

    arity: int = 8
    block_levels: int = 3

    @property
    def block_size(self) -> int:
        return self.arity**self.block_levels

    def levels_over(self, num_nodes: int) -> int:
        """Return the height of every block, even a partially filled one, in a tree over ``num_nodes`` nodes."""
        return next(
            (
                level
                for level in range(self.block_levels)
                if self.arity**level >= num_nodes
            ),
            self.block_levels,
        )


class Frontier:
    """The incomplete subtrees of an append-only Merkle tree, each with the partial proofs of its leaves."""

    def __init__(self, arity: int, levels: int):
        self._arity = arity
        self._open: list[list[tuple[str, list[MerkleProof]]]] = [
            [] for _ in range(levels + 1)
        ]

    def append(self, digest: str, proofs: list[MerkleProof], level: int = 0) -> None:
        """Append a subtree at ``level``. Its ``proofs`` are extended in place as later siblings are appended."""
        self._open[level].append((digest, proofs))
        if len(self._open[level]) == self._arity:
            self._complete(level)

    def close(self) -> str:
        """Finalize any incomplete sibling groups and return the root digest."""
        for level in range(len(self._open) - 1):
            if self._open[level]:
                self._complete(level)
        return self._open[-1][0][0]

    def _complete(self, level: int) -> None:
        (digests, child_proofs), self._open[level] = zip(*self._open[level]), []
        for i, proofs in enumerate(child_proofs):
            step = "".join(digests[:i]), "".join(digests[i + 1 :])
            for proof in proofs:
                proof.append(step)
        parent_digest = hashlib.sha256("".join(digests).encode()).hexdigest()
        self.append(
            parent_digest,
            [proof for proofs in child_proofs for proof in proofs],
            level + 1,
        )


def leaf_digest(fields: Sequence[str]) -> str:
    """Return SQL for the SHA-256 of ``fields``, each encoded as ``<UTF-8 byte length>:<text>``, or ``-`` if null."""
    encoded_fields = (
        f"coalesce(concat(octet_length(string({field})), ':', string({field})), '-')"
        for field in fields
    )
    return f"sha2(concat({', '.join(encoded_fields)}), 256)"


def root_from_proof(leaf: str, proof: str) -> str:
    """Return SQL that recomputes the root from a leaf and its proof, to verify a single row against a trusted root."""
    return f"aggregate({proof}, {leaf}, (_node, _step) -> sha2(concat(_step.before, _node, _step.after), 256))"


def _blocks(nodes: DataFrame, shape: TreeShape) -> DataFrame:
    """Group nodes (``tree``, tree ``size``, ``position``, ``digest``) into aligned blocks of sorted ``members``."""
    payload_cols = (
        quoted(name)
        for name in nodes.columns
        if name not in ("tree", "size", "position")
    )
    partitioned = repartition_for_compute(
        with_columns(nodes, block=f"position div {shape.block_size}"), "tree", "block"
    )
    members_expr = (
        f"sort_array(collect_list(struct(position, {', '.join(payload_cols)})))"
    )
    return aggregate_by(
        partitioned, ["tree", "block"], size="max(size)", members=members_expr
    )


def _block_roots(
    shape: TreeShape, sizes: pa.Array, blocks: pa.Array
) -> Iterator[tuple]:
    def compute_root(size: int, members: pa.ListScalar) -> str:
        frontier = Frontier(shape.arity, shape.levels_over(size))
        for digest in members.values.field("digest").to_pylist():
            frontier.append(digest, [])
        return frontier.close()

    yield range(len(sizes)), -(-sizes.to_numpy() // shape.block_size), list(
        map(compute_root, sizes.to_pylist(), blocks)
    )


def _block_proofs(
    shape: TreeShape, sizes: pa.Array, blocks: pa.Array
) -> Iterator[tuple]:
    for row_idx, (size, members) in enumerate(zip(sizes.to_pylist(), blocks)):
        frontier = Frontier(shape.arity, shape.levels_over(size))
        proofs = [[] for _ in range(len(members))]
        for digest, proof in zip(members.values.field("digest").to_pylist(), proofs):
            frontier.append(digest, [proof])
        frontier.close()
        yield [row_idx] * len(members), members.values, proofs


def _build_tiers(
    nodes: DataFrame, max_tree_size: int, shape: TreeShape
) -> list[DataFrame]:
    """Return ``nodes`` followed by successive tiers of block roots, until every tree is reduced to one node."""
    tiers = [nodes]
    while len(tiers) == 1 or max_tree_size > 1:
        root_schema = "size bigint, digest string"
        roots = expand_batches(
            _blocks(tiers[-1], shape),
            ["size", "members"],
            partial(_block_roots, shape),
            root_schema,
        )
        tiers.append(materialize(roots.withColumnRenamed("block", "position")))
        max_tree_size = -(-max_tree_size // shape.block_size)
    return tiers


def _descend(
    tiers: Sequence[DataFrame], parent_tier: DataFrame, shape: TreeShape
) -> DataFrame:
    """Propagate proofs down from ``parent_tier`` and return the lowest tier with its ``witness`` and ``top``."""
    for nodes in reversed(tiers):
        roots = parent_tier.selectExpr(
            "tree", "position AS block", "witness", "top"
        ).hint("merge")
        blocks = _blocks(nodes, shape).join(roots, ["tree", "block"])
        member_schema = f"member struct<{blocks.schema['members'].dataType.elementType.toNullable().toDDL()}>, own {PROOF_TYPE}"
        members = expand_batches(
            blocks, ["size", "members"], partial(_block_proofs, shape), member_schema
        )
        parent_tier = members.selectExpr(
            "tree", "member.*", "concat(own, witness) AS witness", "top"
        )
    return parent_tier


class Manifest:
    """Merkle tree over a DataFrame. The constructor hashes the rows once and stores the digests in the shared folder.

    Each leaf is the ``leaf_digest`` of a row's ``fields``. Leaves are sorted by ``key`` within each ``group``. Every
    ``arity`` consecutive nodes, and any remainder, are combined into the SHA-256 of their hex digests until only the
    group's subroot remains. The subroots, sorted by group, are combined into the ``root`` in the same way.

    Null keys and groups sort first, and a null field hashes differently from an empty one. Long texts are not
    truncated. Ties on the key are broken by leaf digest, and each duplicate row gets its own leaf. Other columns are
    ignored. An empty table has no entries and no root.
    """

    def __init__(
        self,
        rows: DataFrame,
        fields: Sequence[str] = DOCUMENT_FIELDS,
        key: str = "doc_id",
        group: str = "lang",
        shape: TreeShape = TreeShape(),
    ):
        if shape.arity < 2 or shape.block_levels < 1:
            raise ValueError("arity must be at least 2, and block_levels at least 1")
        self._fields = fields
        self._key = quoted(key)
        self._group = quoted(group)
        self._shape = shape
        keyed = with_row_keys(
            materialize(self._hashed(rows).drop("row")), ["digest"]
        ).select("row.*", "ticket")
        numbered = with_positions(keyed, "group", "key", "digest", "ticket").drop(
            "ticket"
        )
        trees = aggregate_by(numbered, ["group"], tree="min(position)", size="count(1)")
        trees = materialize_with_stats(trees, largest="coalesce(max(size), 0)")
        self._leaves = with_columns(
            numbered.join(trees.for_join(), "group"), position="position - tree"
        )
        _, *tiers, subroots = _build_tiers(
            self._leaves.drop("group", "key"), trees.figures["largest"], shape
        )

        group_roots = with_positions(
            subroots.selectExpr("tree AS subtree", "digest"), "subtree"
        )
        *top_tiers, root_tier = _build_tiers(
            with_columns(group_roots, tree="0L", size=f"{trees.rows}L"),
            trees.rows,
            shape,
        )
        subroot_proofs = _descend(
            top_tiers,
            with_columns(
                root_tier, witness=f"CAST(array() AS {PROOF_TYPE})", top="digest"
            ),
            shape,
        )
        roots_expr = "struct(digest AS subroot, top AS root) AS top"
        subroot_proofs = materialize(
            subroot_proofs.selectExpr(
                "subtree AS tree", "0L AS position", "witness", roots_expr
            )
        )
        self._blocks = materialize(_descend(tiers, subroot_proofs, shape))
        self._subroots = trees.df.join(subroot_proofs.hint("merge"), "tree")
        self.root: str | None = root_tier.selectExpr("max(digest)").first()[0]

    @property
    def subroots(self) -> DataFrame:
        """One row per group, with ``n_rows``, ``subroot``, ``root`` and the subroot's proof (``witness``).

        If a group has the same subroot in two versions of a table, the entire group is unchanged.
        """
        return self._subroots.selectExpr(
            f"group.value AS {self._group}", "size AS n_rows", "top.*", "witness"
        )

    @property
    def entries(self) -> DataFrame:
        """Each row's key, group, ``position`` in the group, ``leaf``, ``subroot``, ``root`` and proof (``witness``).

        The proof has one step per level, holding the sibling digests ``before`` and ``after`` the row's own node.
        """
        return self._described(self._leaves)

    def verify(self, rows: DataFrame) -> DataFrame:
        """Verify another copy of the table, returning ``entries`` with ``folded_root`` and a ``verified`` flag.

        ``folded_root`` is recomputed from the unchanged row if the copy has one, or else from the row with the same
        key and the lowest leaf digest. It is null if the key is missing. Use ``strangers`` to find added rows.
        """
        input_digests = materialize(
            self._hashed(rows).select("key", "digest").distinct()
        )
        fallback_digests = prepare_shuffle_join_side(
            aggregate_by(input_digests, ["key"], other="min(digest)")
        )
        exact_digests = with_columns(input_digests, same="digest").hint("merge")
        joined = self._leaves.join(fallback_digests, "key", "left").join(
            exact_digests, ["key", "digest"], "left"
        )
        joined = with_columns(joined, presented="coalesce(same, other)").drop(
            "same", "other"
        )
        recomputed = self._described(
            joined,
            f"explode(array({root_from_proof('presented', 'witness')})) AS folded_root",
        )
        return with_columns(recomputed, verified="folded_root <=> root")

    def strangers(self, rows: DataFrame) -> DataFrame:
        """Return the new or changed rows, whose digests are not in the manifest."""
        return (
            self._hashed(rows)
            .join(self._leaves.hint("merge"), "digest", "left_anti")
            .select("row.*")
        )

    def _hashed(self, rows: DataFrame) -> DataFrame:
        """Compute each row's leaf digest. The key and group are wrapped in structs to make joins null-safe."""
        return nest_row(rows).selectExpr(
            "row",
            f"struct(row.{self._key} AS value) AS key",
            f"struct(row.{self._group} AS value) AS group",
            f"{leaf_digest([f'row.{quoted(field)}' for field in self._fields])} AS digest",
        )

    def _described(self, leaves: DataFrame, *extra_exprs: str) -> DataFrame:
        base_exprs = (
            f"key.value AS {self._key}",
            f"group.value AS {self._group}",
            "position",
            "digest AS leaf",
        )
        return _descend([leaves], self._blocks, self._shape).selectExpr(
            *base_exprs, "top.*", "witness", *extra_exprs
        )


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's leaf digest, language subroot, corpus root and inclusion proof."""
    return Manifest(read_table(spark, data_dir, "documents")).entries
