from threading import Barrier

from clickloom.session import SharedSettings
from tests.support import run_concurrently

CODEC_CONF_KEY = "spark.sql.parquet.compression.codec"


def test_shared_settings_apply_concurrently_and_restore_after_last_thread_exits(spark):
    def read_codec() -> str:
        with settings.applied(spark):
            barrier.wait(timeout=30)
            return spark.conf.get(CODEC_CONF_KEY)

    settings = SharedSettings({CODEC_CONF_KEY: "gzip"})
    barrier = Barrier(3)
    original = spark.conf.get(CODEC_CONF_KEY)
    assert [
        fut.result()
        for fut in run_concurrently(dict.fromkeys(range(3), read_codec)).values()
    ] == ["gzip"] * 3
    assert spark.conf.get(CODEC_CONF_KEY) == original
