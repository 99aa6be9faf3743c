from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from starkeep.errors import StarkeepError
from starkeep.parallel import run_concurrently
from starkeep.sources.scratch import materialize, new_folder, temporary_scratch


def first_input_file(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path)


def test_materialize_writes_to_session_checkpoint_dir(spark):
    file = first_input_file(materialize(spark.range(3), "numbers"))
    assert file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_checkpoint_dir():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(StarkeepError, match="spark.checkpoint.dir"):
        new_folder(session, "anything")


def test_temporary_scratch_deletes_only_files_created_in_its_context(spark):
    outside_df = materialize(spark.range(3), "outside")
    with temporary_scratch(spark):
        (inside_df,) = run_concurrently(
            spark, lambda: materialize(spark.range(3), "inside")
        )
        assert first_input_file(inside_df).exists()
    assert (
        first_input_file(outside_df).exists()
        and not first_input_file(inside_df).exists()
    )
