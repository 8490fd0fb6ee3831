"""Schema drift: the JSON paths and value types that new deliveries gain or lose."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from carestrata.functions.exact_json import RawNumber, parse, replace_lone_surrogates

_LEAF_KEY = ["resource_type", "json_path", "value_type"]


def schema_drift(history: DataFrame, staged: DataFrame) -> DataFrame:
    """Per type, leaf path and value type: the stored and the staged rows that have it."""
    stored = leaf_counts(history).withColumnRenamed("documents", "stored_rows")
    delivered = leaf_counts(staged).withColumnRenamed("documents", "staged_rows")
    totals = (
        stored.unionByName(delivered, allowMissingColumns=True)
        .groupBy(*_LEAF_KEY)
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("stored_rows", "staged_rows")
            )
        )
    )
    drift = when(col("stored_rows") == 0, "new").when(col("staged_rows") == 0, "gone")
    return totals.withColumn("drift", drift.otherwise("shared"))


def leaf_counts(resources: DataFrame) -> DataFrame:
    """Each task's count of the ``documents`` that have a leaf, to be summed by the caller.

    No built-in descends to any depth, so Python walks the documents; only counts are shuffled. The
    task function is a closure, so executors need not have this package.
    """
    words = {str: "string", RawNumber: "number", bool: "boolean", type(None): "null"}

    def leaves(text: str) -> set[tuple[str, str]]:
        try:
            document = parse(text)
        except ValueError:
            return set()
        found = set()
        pending = [("$", document)] if isinstance(document, dict) else []
        while pending:
            path, value = pending.pop()
            if isinstance(value, dict):
                pending += [(f"{path}.{name}", child) for name, child in value.items()]
            elif isinstance(value, list):
                pending += [(f"{path}[]", child) for child in value]
            else:
                found.add((path, words[type(value)]))
        return found

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_type = defaultdict(Counter)
        for batch in batches:
            for resource_type, text in zip(*batch.to_pydict().values()):
                by_type[resource_type].update(leaves(text))
        rows = [
            (resource_type, replace_lone_surrogates(path), value_type, documents)
            for resource_type, counts in by_type.items()
            for (path, value_type), documents in counts.items()
        ]
        if rows:
            yield pa.record_batch(list(zip(*rows)), names=[*_LEAF_KEY, "documents"])

    documents = resources.select("resource_type", "resource_json").dropna()
    return documents.mapInArrow(
        count,
        "resource_type string, json_path string, value_type string, documents bigint",
    )
