"""Window functions over groups that may be too large for one task.

Each group is split into consecutive blocks. The window runs within each block, and a second window over
one summary row per block propagates values across block boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from crossweave.functions.sql import column_list_sql, quoted
from crossweave.operators.joins import lookup_join
from crossweave.scratch import materialize

_COMBINE_SQL = {
    "sum": "coalesce({}, 0) + {}",
    "min": "least({}, {})",
    "max": "greatest({}, {})",
}


@dataclass(frozen=True)
class BlockedWindow:
    """A window partitioned by `keys` and ordered by `block`, then by `order`, which must be unique within a block.

    Each method reads its input twice, so pass a materialized DataFrame.
    """

    keys: Sequence[str]
    order: str
    block: str = "_block"
    descending: bool = False

    def reversed(self) -> BlockedWindow:
        return replace(self, descending=not self.descending)

    def cut(self, df: DataFrame) -> DataFrame:
        """Materialize `df` with a block column that splits large groups into evenly sized range partitions."""
        partitioned_df = df.repartitionByRange(*self.keys, self.order)
        return materialize(partitioned_df.withColumn(self.block, spark_partition_id()))

    def running(
        self,
        df: DataFrame,
        aggregate: Literal["sum", "min", "max"],
        value_sql: str,
        output_col: str,
    ) -> DataFrame:
        """Add the running aggregate of `value_sql` over the group, up to and including the current row."""
        prior_blocks_sql = f"{aggregate}(_summary) OVER ({self._blocks()} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        within_block_sql = (
            f"{aggregate}({value_sql}) OVER ({self._rows()} ROWS UNBOUNDED PRECEDING)"
        )
        return self._carry(
            df,
            f"{aggregate}({value_sql})",
            prior_blocks_sql,
            _COMBINE_SQL[aggregate].format("_carried", within_block_sql),
            output_col,
        )

    def previous(self, df: DataFrame, value_sql: str, output_col: str) -> DataFrame:
        """Add `value_sql` from the previous row in the group, or null for the first row."""
        # Wrap the order column in a struct so that a null sorts first, as in the window, instead of being skipped.
        last_value_sql = f"{'min_by' if self.descending else 'max_by'}({value_sql}, struct({quoted(self.order)}))"
        lag_sql = f"lag({value_sql}, 1, _carried) OVER ({self._rows()})"
        return self._carry(
            df,
            last_value_sql,
            f"lag(_summary) OVER ({self._blocks()})",
            lag_sql,
            output_col,
        )

    def _carry(
        self,
        df: DataFrame,
        summary_sql: str,
        carry_sql: str,
        result_sql: str,
        output_col: str,
    ) -> DataFrame:
        block_keys = [*self.keys, self.block]
        summaries_df = df.groupBy(*map(quoted, block_keys)).agg(
            expr(f"{summary_sql} AS _summary")
        )
        joined_df = lookup_join(
            df,
            summaries_df.selectExpr(
                *map(quoted, block_keys), f"{carry_sql} AS _carried"
            ),
            block_keys,
        )
        return joined_df.selectExpr(
            "* EXCEPT (_carried)", f"{result_sql} AS {quoted(output_col)}"
        )

    def _blocks(self) -> str:
        return self._window(self.keys, self.block)

    def _rows(self) -> str:
        return self._window([*self.keys, self.block], self.order)

    def _window(self, partition_cols: Sequence[str], order_col: str) -> str:
        return f"PARTITION BY {column_list_sql(partition_cols)} ORDER BY {quoted(order_col)} {'DESC' if self.descending else 'ASC'}"
