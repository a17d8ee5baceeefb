"""Reachability inside grid layouts stored as one text per grid."""

from __future__ import annotations

from collections import deque

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def corner_to_corner(layout: str, n_rows: int, n_cols: int, blocked: str = "X") -> bool | None:
    """Whether open cells connect (0, 0) to the opposite corner by 4-way steps.

    Cell (r, c) is character r * n_cols + c.  None when the layout does not
    have exactly n_rows * n_cols characters.
    """
    if layout is None or n_rows is None or n_cols is None or n_rows <= 0 or n_cols <= 0 \
            or len(layout) != n_rows * n_cols:
        return None
    last = n_rows * n_cols - 1
    if layout[0] == blocked or layout[last] == blocked:
        return False
    seen = bytearray(len(layout))
    seen[0] = 1
    todo = deque([0])
    while todo:
        i = todo.popleft()
        if i == last:
            return True
        r, c = divmod(i, n_cols)
        for j, ok in ((i - n_cols, r > 0), (i + n_cols, r < n_rows - 1),
                      (i - 1, c > 0), (i + 1, c < n_cols - 1)):
            if ok and not seen[j] and layout[j] != blocked:
                seen[j] = 1
                todo.append(j)
    return False


@F.pandas_udf(T.BooleanType())
def escapable(layout: pd.Series, n_rows: pd.Series, n_cols: pd.Series) -> pd.Series:
    """Arrow-batched corner-to-corner reachability, one grid per row."""
    out = [corner_to_corner(lay, int(r), int(c)) if isinstance(lay, str) and pd.notna(r)
           and pd.notna(c) else None
           for lay, r, c in zip(layout, n_rows, n_cols)]
    return pd.Series(out, dtype="object")
