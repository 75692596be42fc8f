"""One year of synthetic purchases, just large enough for every job to fit its models."""

from pathlib import Path

import numpy as np

from tests.support import write_tables


def write_purchases(data_dir: Path, n_lines: int) -> str:
    """Write ``n_lines`` unique lines for 120 customers, plus duplicates; return the directory."""
    samples = (
        np.random.default_rng(0)
        .integers(1, [9, 29, 13, 50, 121], (n_lines, 5))
        .tolist()
    )
    lines = [
        (
            str(n),
            "A1",
            "MUG",
            quantity,
            f"{day}.{month}.2023 09:05",
            price / 4,
            customer_id,
            "Averland",
        )
        for n, (quantity, day, month, price, customer_id) in enumerate(samples)
    ]
    return write_tables(data_dir, invoice_lines=[*lines, *lines[:20]])
