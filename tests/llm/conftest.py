import pytest
from tokenizers import Tokenizer

from wagecurve.llm.byte_bpe import ByteBpe, resolve_vocabulary_path
from wagecurve.llm.queries import VOCABULARY


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def plain_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(resolve_vocabulary_path(f"{VOCABULARY}.json")))


@pytest.fixture(scope="session")
def tokenizer(spark) -> ByteBpe:
    return ByteBpe.from_json(spark, resolve_vocabulary_path(f"{VOCABULARY}.json"))
