"""Hot key statistics for a table, collected during writes.

Joins use them to spread skewed keys across tasks without first scanning for them. The counts are only
hints and never affect results. Each key is stored as its hash bucket, which many other keys share.
"""

import json
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from meterlake.operators.joins import HOT_KEY_THRESHOLD, key_bucket_sql
from meterlake.sources.tables import Table

_KEY_COUNTS_FOLDER = "_key_counts"
_MAX_HOT_KEYS = round(1 / HOT_KEY_THRESHOLD)
# At this sketch size, the count error is below 0.4% of the total row count.
_SKETCH_SIZE = 1024


def _read_key_counts(table: Table) -> dict[str, list[tuple[int, int]]] | None:
    versions = table.folder.names(_KEY_COUNTS_FOLDER)
    return (
        json.loads(table.folder.read_text(f"{_KEY_COUNTS_FOLDER}/{versions[-1]}"))
        if versions
        else None
    )


def get_hot_keys(table: Table) -> dict[str, list[int]] | None:
    """Return each tracked column's most frequent key buckets, among those with about 2% or more of a load.

    Return None if the table's initial rows were written without collecting key counts.
    """
    counts = _read_key_counts(table)
    return counts and {
        column: [key for key, _ in key_counts] for column, key_counts in counts.items()
    }


class KeyCounter:
    """Collects the row count of ``rows`` and the hot keys of the given columns during the first write."""

    def __init__(
        self,
        table: Table,
        rows: DataFrame,
        columns: Sequence[str],
        afresh: bool = False,
    ):
        self._table = table
        self._columns = columns
        self._observation = Observation()
        self._earlier = (
            _read_key_counts(table)
            if columns and not afresh and table.folder.names()
            else {}
        )
        sketches = (
            expr(
                f"approx_top_k({key_bucket_sql(name)}, {_MAX_HOT_KEYS}, {_SKETCH_SIZE})"
            ).alias(name)
            for name in columns
        )
        self.rows = rows.observe(
            self._observation, F.count("*").alias("n_rows"), *sketches
        )

    @property
    def n_rows(self) -> int:
        return self._observation.get["n_rows"]

    def store(self) -> None:
        """Merge the observed hot key counts into the table's stored counts."""
        if not self._columns or self._earlier is None:
            return
        metrics, totals = self._observation.get, {}
        for name in self._columns:
            hot_counts = {
                key: count
                for key, count in metrics[name]
                if count >= HOT_KEY_THRESHOLD * metrics["n_rows"]
            }
            totals[name] = (
                Counter(dict(self._earlier.get(name, []))) + Counter(hot_counts)
            ).most_common(_MAX_HOT_KEYS)
        folder = self._table.folder
        folder.write_text(
            f"{_KEY_COUNTS_FOLDER}/{len(folder.names(_KEY_COUNTS_FOLDER)):09d}.json",
            json.dumps(totals),
        )
