"""Stable row ids derived from content.

A content digest alone gives identical records the same id. The id here hashes the content
together with the record's rank, by `doc_id`, among records with the same content, so identical
records get distinct ids and every run, row order and partitioning gives the same ids. The rank
comes from `rank_within`, which splits a large group of identical records (for example the
placeholders of one commodity) across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.records import content_digest, short_digest
from furrow.operators.ranking import SortKey, rank_within
from furrow.schema import DOC_ID, OBSERVATION_FIELDS, PARTITION_KEY


def assign_row_ids(
    staged: DataFrame,
    content: Sequence[str] = (*OBSERVATION_FIELDS, PARTITION_KEY),
    order_by: str = DOC_ID,
) -> DataFrame:
    """`doc_id` and `row_id`, 24 lower-case hex digits unique across the table."""
    digested = staged.select(order_by, content_digest(content).alias("_content"))
    ranked = rank_within(
        digested,
        group=["_content"],
        keys=[SortKey(F.col(order_by))],
        group_is_key=True,
    )
    return ranked.select(order_by, short_digest(F.col("_content"), F.col("_rank")).alias("row_id"))
