from pathlib import Path
from unittest.mock import MagicMock

import pytest

from lakeload.errors import LakeError
from lakeload.session import (
    checkpoint,
    run_concurrently,
    new_scratch_path,
    get_shared_dir,
)
from tests.support import get_file_mtimes


def session_without_shared_folder(master):
    session = MagicMock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_path(spark, "x").startswith(f"{checkpoint_dir}/x-")
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    checkpointed_df = checkpoint(spark.range(5).selectExpr("uuid()"))
    assert checkpointed_df.collect() == checkpointed_df.collect()
    assert get_file_mtimes(spark.sparkContext.getCheckpointDir())


def test_shared_dir_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(get_shared_dir(session_without_shared_folder("local[2]"))).is_dir()
    with pytest.raises(LakeError, match="spark.checkpoint.dir"):
        get_shared_dir(session_without_shared_folder("yarn"))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(n).count for n in range(12)]) == list(
        range(12)
    )
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])
