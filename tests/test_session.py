import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from txrisk.session import clone_session


def test_clone_session_skips_static_configs_inherited_from_reused_session(spark):
    reused_session = SparkSession.builder.config(
        "spark.executor.memory", "3g"
    ).getOrCreate()
    cloned_session = clone_session(
        reused_session, {"spark.sql.shuffle.partitions": "3"}
    )
    assert [
        session.conf.get("spark.sql.shuffle.partitions")
        for session in (cloned_session, spark)
    ] == ["3", "8"]
    with pytest.raises(AnalysisException):
        clone_session(reused_session, {"spark.executor.memory": "5g"})
