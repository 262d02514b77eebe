"""Joining facts about groups back to the groups' rows, whatever a group's size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_facts(rows: DataFrame, facts: DataFrame, key: str, size: str, parts: int = 1000) -> DataFrame:
    """``rows`` with the columns of ``facts``, which has one row for each ``key``.

    ``facts.size`` counts the key's rows. A key with more than one in ``parts``
    of all rows would fill a task of its own; there are fewer than ``parts`` such
    keys, so their facts are broadcast and their rows stay where they are. The
    others meet by a shuffle. Both frames are read twice: give stored tables.
    """
    limit = (facts.agg(F.sum(size)).first()[0] or 0) / parts
    hot = F.broadcast(facts.where(F.col(size) > limit))
    rest = rows.join(hot.select(key), key, "left_anti").join(facts.where(F.col(size) <= limit), key)
    return rows.join(hot, key).unionByName(rest)
