"""Test how the checkpoint directory for intermediate results is resolved."""

from pathlib import Path
from unittest import mock

import pytest

from ledgerflow.session import CHECKPOINT_DIR_KEY, get_shared_folder


def make_mock_session(master: str, settings: dict[str, str]) -> mock.Mock:
    session = mock.Mock(conf=settings)
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_uses_configured_checkpoint_dir():
    session = make_mock_session("yarn", {CHECKPOINT_DIR_KEY: "hdfs:///shared"})
    get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        get_shared_folder(make_mock_session("yarn", {}))


def test_local_mode_defaults_to_temp_checkpoint_dir():
    session = make_mock_session("local[2]", {})
    get_shared_folder(session)
    (uri,) = session.sparkContext.setCheckpointDir.call_args.args
    assert Path(uri.removeprefix("file:")).is_dir()
