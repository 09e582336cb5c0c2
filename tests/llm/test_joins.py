"""Joins of near-duplicate groups merge sorted rows: their tables pack well, and look small enough to broadcast when they aren't."""

import pytest

from lotlens.llm.simhash import group_near_duplicates, keep_first_copies, links


@pytest.mark.parametrize("step", [group_near_duplicates, keep_first_copies, lambda docs: links(docs.selectExpr("doc_id AS print"))])
def test_no_table_is_broadcast(spark, step):
    docs = spark.createDataFrame([(1, "one two three four"), (2, "one two three four"), (3, "five six")], "doc_id long, text string")
    found = step(docs)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
