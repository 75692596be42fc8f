"""Progress reporting through the ``tillsight`` logger at INFO level."""

import logging

from pyspark.sql import DataFrame

MAX_LOGGED_ROWS = 200

log = logging.getLogger("tillsight")


def log_summary(title: str, summary: DataFrame) -> None:
    """Log a small summary table as aligned text."""
    rows = summary.take(MAX_LOGGED_ROWS + 1)
    cells = [
        summary.columns,
        *([_format_cell(value) for value in row] for row in rows[:MAX_LOGGED_ROWS]),
    ]
    widths = [max(map(len, column)) for column in zip(*cells)]
    lines = ["  ".join(map(str.rjust, row, widths)) for row in cells]
    if len(rows) > MAX_LOGGED_ROWS:
        lines.append("(more rows follow)")
    log.info("%s\n%s", title, "\n".join(lines))


def _format_cell(value: object) -> str:
    if value is None:
        return "-"
    return f"{value:.4f}" if isinstance(value, float) else str(value)
