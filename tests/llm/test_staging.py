from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, pmod

from crossfoot.llm.staging import join_by_row, stage_bucketed, bucketed_join_scope
from tests.llm.corpus import create_documents_df, make_documents
from tests.support import assert_rows_equal


def test_bucketed_join_shuffles_only_findings_when_broadcast_is_disabled(
    spark, without_broadcasts, capsys
):
    docs_df = stage_bucketed(
        create_documents_df(spark, make_documents(map(str, range(100)))).repartition(
            20
        ),
        size=length("text"),
    )
    findings_df = docs_df.filter("size = 1").selectExpr(
        "row", "document.doc_id + 1 AS next"
    )
    joined_df = join_by_row(docs_df, findings_df, "left").select(
        "document.text", "next"
    )
    with bucketed_join_scope(spark):
        joined_df.explain()
        assert_rows_equal(
            joined_df, [(str(i), i + 1 if i < 10 else None) for i in range(100)]
        )
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and plan.index("Bucketed: true") < plan.index(
        "Exchange"
    )
    assert "Sort" not in plan and not spark.catalog.listTables(pattern="crossfoot_*")


def test_tasks_are_distributed_evenly_across_buckets(spark):
    staged_df = stage_bucketed(spark.range(160, numPartitions=16))
    assert_rows_equal(
        staged_df.groupBy(pmod(F.hash("task"), lit(8))).count(),
        [(bucket, 20) for bucket in range(8)],
    )
