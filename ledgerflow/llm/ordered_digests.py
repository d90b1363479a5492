"""SHA-256 of the lines of many groups, however long a group is."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ordered_digests(rows: DataFrame, key: str, order: Sequence[str], line: str, separator: str = "\n") -> DataFrame:
    """``key`` and ``sha256``: the digest of each group's ``line`` values in ``order``, joined by ``separator``.

    A group passes through one task as a sorted stream, so only its current rows are in memory.
    Null lines count as empty; rows with a null ``key`` are left out."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for batch in batches:
            found = []
            for owner, text in zip(batch[key].tolist(), batch["line"].tolist()):
                data = text.encode("utf-8", "surrogatepass")
                if state is not None and owner == current:
                    state.update(joint + data)
                    continue
                if state is not None:
                    found.append((current, state.hexdigest()))
                current, state = owner, hashlib.sha256(data)
            yield pd.DataFrame(found, columns=[key, "sha256"])
        if state is not None:
            yield pd.DataFrame([(current, state.hexdigest())], columns=[key, "sha256"])

    joint = separator.encode()
    lines = rows.where(F.col(key).isNotNull()).select(key, *order, F.coalesce(line, F.lit("")).alias("line"))
    sorted_lines = lines.repartition(key).sortWithinPartitions(key, *order).select(key, "line")
    return sorted_lines.mapInPandas(digest, f"{key} {rows.schema[key].dataType.simpleString()}, sha256 string")
