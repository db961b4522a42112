"""DuckDB SQL stating what some lake jobs return, one file per job."""

from __future__ import annotations

import os

HERE = os.path.dirname(os.path.abspath(__file__))


def statements() -> dict[str, str]:
    """Job name to SQL text, over the lake's tables registered as views."""
    out = {}
    for name in sorted(os.listdir(HERE)):
        if name.endswith(".sql"):
            with open(os.path.join(HERE, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out
