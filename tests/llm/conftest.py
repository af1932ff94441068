import pytest
from pyspark.sql import SparkSession

from roadpulse.llm.bpe import BytePairCodec
from roadpulse.llm.queries import load_multilingual_codec
from roadpulse.llm.scratch import MAX_BROADCAST_BYTES


@pytest.fixture(scope="session")
def codec() -> BytePairCodec:
    return load_multilingual_codec()


@pytest.fixture(scope="session")
def shuffling_spark(spark: SparkSession) -> SparkSession:
    """Return a session with broadcast joins disabled, so small tables are joined like large ones."""
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_BYTES, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session
