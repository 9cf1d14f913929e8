"""Console previews of job output."""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import Row


def show_preview(title: str, rows: Sequence[Row]) -> None:
    """Print sample rows as an aligned table to stderr, keeping stdout safe to pipe."""
    cells = [list(rows[0].asDict())] if rows else []
    cells += [
        ["null" if value is None else str(value) for value in row] for row in rows
    ]
    widths = [max(map(len, column)) for column in zip(*cells)]
    lines = ["  ".join(map(str.ljust, line, widths)).rstrip() for line in cells]
    print(title, *lines, sep="\n", file=sys.stderr)
