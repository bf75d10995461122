import random
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from playmart.llm.jobs import PIECE_MODEL
from playmart.llm.vocabulary import tokenizer_file

pytest.register_assert_rewrite("tests.llm.corpus")

settings.register_profile(
    "steady",
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("steady")


@pytest.fixture(scope="session")
def merge_model() -> str:
    return tokenizer_file(PIECE_MODEL)


@pytest.fixture(scope="session")
def unigram_model(merge_model: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Build a unigram model from the BPE vocabulary, with random integer scores so that many segmentations tie."""
    proto = ModelProto.FromString(Path(merge_model).read_bytes())
    rng = random.Random(0)
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in proto.pieces:
        piece.score = -rng.randint(2, 6)
    path = tmp_path_factory.mktemp("models") / "unigram.model"
    path.write_bytes(proto.SerializeToString())
    return str(path)


@pytest.fixture(scope="session", params=["merge_model", "unigram_model"])
def model(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
