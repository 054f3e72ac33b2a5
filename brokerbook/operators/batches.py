"""Split a feed into consecutive batches of roughly equal size."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class IdRange:
    """An inclusive range of ids from `first` to `last`."""

    first: int
    last: int

    def of(self, df: DataFrame, id_col: str = "row_id") -> DataFrame:
        return df.filter(F.col(id_col).between(self.first, self.last))


def id_ranges(df: DataFrame, num_batches: int, id_col: str = "row_id") -> list[IdRange]:
    """Return up to `num_batches` ascending ranges covering every row, using quantiles to handle unevenly spaced ids."""
    quantiles_agg = F.percentile_approx(
        id_col, [i / num_batches for i in range(1, num_batches + 1)]
    )
    min_id, max_id, quantiles = df.agg(
        F.min(id_col), F.max(id_col), quantiles_agg
    ).first()
    if min_id is None:
        return []
    ends = sorted({end for end in quantiles[:-1] if min_id <= end < max_id} | {max_id})
    return [
        IdRange(start, end)
        for start, end in zip([min_id, *(end + 1 for end in ends)], ends)
    ]
