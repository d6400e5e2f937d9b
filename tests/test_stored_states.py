"""Test file-backed weights of models trained on executors, which the driver never collects or reads."""

import pickle

import numpy as np
import pytest

from paireval import storage
from paireval.models.linear import WordClassifier
from paireval.models.matrices import (
    StoredMatrix,
    save_matrix,
    try_store_matrix,
    deserialize_matrix,
)
from paireval.models.trained import TrainedModel
from paireval.settings import TrainingConfig

pytestmark = pytest.mark.slow

WORD_CLASSIFIER = WordClassifier(n_features=512)
TWO_EPOCH_TRAINING = TrainingConfig(epochs=2, min_updates_per_epoch=1)


@pytest.fixture
def stored(tmp_path):
    return StoredMatrix(
        **try_store_matrix(np.eye(3), (tmp_path / "source.npz").as_uri())
    )


def test_executor_can_overwrite_file_written_by_driver(spark, tmp_path, mount, stored):
    path = f"{mount(tmp_path)}/{storage.to_path_segment('a/b: 100%')} é/weights.npz"
    save_matrix(spark, np.ones((9, 3)), path)
    copy, digest = save_matrix(spark, stored, path)
    assert copy.uri != stored.uri and save_matrix(spark, copy, path) == (copy, digest)
    np.testing.assert_array_equal(
        deserialize_matrix(storage.read_bytes(spark, path)), np.eye(3)
    )


def test_loading_overwritten_matrix_raises(stored):
    try_store_matrix(np.ones((3, 3)), stored.uri)
    with pytest.raises(ValueError, match="written over"):
        np.asarray(stored)
