"""Score the message stream with a saved fraud model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from txrisk.models.forest import FraudForest
from txrisk.operators.messages import parse_transactions
from txrisk.schema import POSITION_FIELDS
from txrisk.sources.feeds import Stream
from txrisk.sources.folders import HadoopFileSystem
from txrisk.streaming.runner import IMMEDIATE_TRIGGER, Trigger, start_parquet_sink

_SCORE_SCHEMA = "partition_no bigint, offset_no bigint, fraud_probability double"


def start_model_scores(
    messages: Stream,
    model: str,
    folder: str,
    progress: str,
    trigger: Trigger = IMMEDIATE_TRIGGER,
) -> StreamingQuery:
    """Append every message's ``fraud_probability`` to a Parquet folder, exactly once.

    The model path is pinned on the first run and reused on restart, so a folder never mixes scores
    from two models. To switch models, use a new output folder and a new checkpoint directory.
    """
    fs = HadoopFileSystem(messages.sparkSession)
    model_path_file = f"{progress}/model-path"
    if not fs.exists(model_path_file):
        fs.create_text(model_path_file, model)
    forest = FraudForest.load(messages.sparkSession, fs.read_text(model_path_file))

    def score(df: DataFrame) -> DataFrame:
        return forest.score(parse_transactions(df, POSITION_FIELDS)).select(
            *POSITION_FIELDS, "fraud_probability"
        )

    return start_parquet_sink(
        messages.transform(score), "model-scores", folder, progress, trigger
    )


def read_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Read the committed scores."""
    return spark.read.schema(_SCORE_SCHEMA).parquet(folder)
