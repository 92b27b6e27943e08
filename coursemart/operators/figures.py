"""Scalar aggregates over multiple tables, computed with one scan per table."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame

from coursemart.operators.relations import union_all


class Figures:
    """Collects global aggregates. Aggregates over the same DataFrame object are computed together."""

    def __init__(self) -> None:
        self._names: dict[DataFrame, dict[str, str]] = {}
        self._numbers = count()

    def of(self, df: DataFrame, aggregate: str = "count(*)") -> str:
        """Register a SQL aggregate over `df` and return its column name in the result of `row()`."""
        return self._names.setdefault(df, {}).setdefault(
            aggregate, f"figure_{next(self._numbers)}"
        )

    def row(self) -> DataFrame:
        """Return a single-row DataFrame with all registered aggregates."""
        aggregated_dfs = [
            df.selectExpr(
                *[f"{aggregate} AS {alias}" for aggregate, alias in aliases.items()]
            )
            for df, aliases in self._names.items()
        ]
        if len(aggregated_dfs) == 1:
            return aggregated_dfs[0]
        # Each DataFrame contributes a single row that populates only its own columns.
        columns = [
            alias for aliases in self._names.values() for alias in aliases.values()
        ]
        return (
            union_all(aggregated_dfs)
            .coalesce(1)
            .selectExpr(*[f"max({name}) AS {name}" for name in columns])
        )

    def table(self, rows: list[dict[str, str]]) -> DataFrame:
        """Reshape the aggregates into a small table. Each row maps column names to SQL over the aggregates."""
        structs = (
            "struct("
            + ", ".join(f"{expr} AS {name}" for name, expr in row.items())
            + ")"
            for row in rows
        )
        return self.row().selectExpr(f"inline(array({', '.join(structs)}))")
