"""Backfill one target's id from the other's, using a join key that both targets share."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from crossweave.functions.sql import quoted
from crossweave.operators.joins import lookup_join, sparse_lookup_join, spread_join
from crossweave.operators.registry import Registry, union_registries
from crossweave.scratch import MaterializedTable, materialize, measure
from crossweave.settings import broadcast_bytes

# A batch is small if the id mapping has more than this many rows per link to backfill.
SMALL_BATCH_RATIO = 100
# Approximate in-memory size of one id mapping row.
OFFER_BYTES = 80


@dataclass(frozen=True)
class Bridge:
    """A crosswalk pairing `left` and `right` rows with the same `key`, ordered by left row, then right row."""

    left: Registry
    right: Registry
    key: str

    def keyed_rows(self) -> DataFrame:
        """Return the rows of both sides with a non-null key, as `registry`, `pos`, `record_id` and the key."""
        return union_registries([self.left, self.right], [self.key]).where(
            f"{quoted(self.key)} IS NOT NULL"
        )

    def pairs(self) -> DataFrame:
        """Join both sides, returning the key and each side's id and `<name>_pos`. Duplicate keys fan out."""
        key = quoted(self.key)

        def select_side(registry: Registry) -> DataFrame:
            keyed = registry.select([self.key]).where(f"{key} IS NOT NULL")
            return keyed.selectExpr(
                key,
                f"pos AS {registry.name}_pos",
                f"record_id AS {quoted(registry.id)}",
            )

        return spread_join(select_side(self.left), select_side(self.right), [self.key])

    def is_small(self) -> bool:
        """Return whether the full id mapping is estimated to fit within the broadcast threshold."""
        rows = self.keyed_rows()
        return rows.count() * OFFER_BYTES <= broadcast_bytes(rows.sparkSession)

    def offers(self, requested_ids: DataFrame | None = None) -> DataFrame:
        """Map each `record_id` and `registry` to the other side's id in its first pair, as `offered_id`.

        Only each side's first row per key can supply an id, so the pairs are never enumerated. If `requested_ids`
        (`record_id`, `registry`) is given, only those records and the rows that share their keys are processed.
        """
        rows = requested_rows = self.keyed_rows()
        if requested_ids is not None:
            requested_rows = materialize(
                sparse_lookup_join(
                    rows, requested_ids.distinct(), ["record_id", "registry"], "semi"
                )
            )
            rows = sparse_lookup_join(
                rows,
                requested_rows.select(quoted(self.key)).distinct(),
                [self.key],
                "semi",
            )
        is_left = f"registry = '{self.left.name}'"
        first_per_key = (
            rows.groupBy(quoted(self.key))
            .agg(
                expr(f"min(IF({is_left}, struct(pos, record_id), NULL)) AS left_head"),
                expr(f"min(IF({is_left}, NULL, struct(pos, record_id))) AS right_head"),
            )
            .where("left_head IS NOT NULL AND right_head IS NOT NULL")
        )
        other_id_sql = f"IF({is_left}, right_head.record_id, left_head.record_id)"
        return (
            lookup_join(
                requested_rows.where("record_id IS NOT NULL"),
                first_per_key,
                [self.key],
                "inner",
            )
            .groupBy("record_id", "registry")
            .agg(
                expr(
                    f"min_by({other_id_sql}, IF({is_left}, pos, left_head.pos)) AS offered_id"
                )
            )
        )

    def backfill(
        self, links: DataFrame, id_mapping: MaterializedTable | None = None
    ) -> DataFrame:
        """Fill in the missing id for `links` that have exactly one of the two. Existing ids are never overwritten.

        Pass `id_mapping` to reuse a materialized result of `offers()`. Only links missing exactly one id are shuffled.
        """
        if id_mapping is None and self.is_small():
            id_mapping = measure(self.offers())
        if id_mapping and id_mapping.bytes <= broadcast_bytes(links.sparkSession):
            return self._filled(links, broadcast(id_mapping.rows))
        left_id = quoted(self.left.id)
        right_id = quoted(self.right.id)
        has_one_id = f"({left_id} IS NULL) != ({right_id} IS NULL)"
        materialized_links = measure(links, asking=f"count_if({has_one_id})")
        incomplete_links = materialized_links.rows.where(has_one_id)
        known_ids = incomplete_links.selectExpr(*self._known_sql()).toDF(
            "registry", "record_id"
        )
        mapping_rows = id_mapping.rows if id_mapping else self.offers(known_ids)
        if (
            id_mapping
            and materialized_links.figures["asking"] * SMALL_BATCH_RATIO
            < id_mapping.count
        ):
            # An outer join would shuffle the whole mapping for a few rows. Prefiltering with a semi join only scans it.
            mapping_rows = mapping_rows.join(
                known_ids.select("record_id"), "record_id", "semi"
            )
        return materialized_links.rows.where(f"NOT ({has_one_id})").union(
            self._filled(incomplete_links, mapping_rows)
        )

    def _known_sql(self) -> list[str]:
        """Return SQL expressions for the registry and id that a link already has."""
        left_id = quoted(self.left.id)
        right_id = quoted(self.right.id)
        return [
            f"IF({left_id} IS NULL, '{self.right.name}', '{self.left.name}') AS _known_in",
            f"coalesce({left_id}, {right_id}) AS _known_id",
        ]

    def _filled(self, links: DataFrame, id_mapping: DataFrame) -> DataFrame:
        keyed_links = links.selectExpr("*", *self._known_sql())
        id_mapping = id_mapping.toDF("_known_id", "_known_in", "_offered_id")
        filled_columns = {
            side.id: expr(f"coalesce({quoted(side.id)}, _offered_id)")
            for side in (self.left, self.right)
        }
        return (
            lookup_join(keyed_links, id_mapping, ["_known_in", "_known_id"])
            .withColumns(filled_columns)
            .drop(*id_mapping.columns)
        )
