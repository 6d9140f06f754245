"""The figures of a fitted model, shown to whoever runs the job."""

from __future__ import annotations

import sys


def show_figures(model: str, figures: dict) -> None:
    """Print a model's figures to standard error, one line each."""
    for name, value in figures.items():
        print(f"{model} {name}: {value}", file=sys.stderr)
