"""The next and previous row of the same key, without gathering a key in one task.

``lead``/``lag`` over a window partitioned by the key put every row of a key
in one task; a key holding a third of all rows would make one task do a third
of the work.  Here each key's order is cut into chunks by the rows' own values
(a block of line numbers, a minute of the day), so a row's chunk never depends
on how the data is partitioned.  Neighbours are found inside each chunk; the
first and last row of every chunk then link it to the chunks before and after.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbours(df: DataFrame, keys: list[str], order: str, cols: list[str], chunk: Column) -> DataFrame:
    """Add ``next_<c>`` and ``prev_<c>`` for each column ``c`` of ``cols``.

    The neighbours are the rows of the same ``keys`` just after and just
    before in ``order`` (which must be unique within a key); null at the ends.
    ``chunk`` must never fall as ``order`` grows.
    """
    rows = df.withColumn("_chunk", chunk)
    w = Window.partitionBy(*keys, "_chunk").orderBy(order)
    row = F.struct(*cols)
    inner = rows.select("*", F.lead(row).over(w).alias("_next"), F.lag(row).over(w).alias("_prev"))
    ends = rows.groupBy(*keys, "_chunk").agg(F.min_by(row, order).alias("_head"), F.max_by(row, order).alias("_tail"))
    wc = Window.partitionBy(*keys).orderBy("_chunk")
    links = ends.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_chunk").alias("_k_chunk"),
                        F.lead("_head").over(wc).alias("_next_head"), F.lag("_tail").over(wc).alias("_prev_tail"))
    same = F.col("_chunk") == F.col("_k_chunk")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_k_{k}"))
    return inner.join(links, same, "left").select(
        *df.columns,
        *[F.coalesce("_next", "_next_head")[c].alias(f"next_{c}") for c in cols],
        *[F.coalesce("_prev", "_prev_tail")[c].alias(f"prev_{c}") for c in cols],
    )
