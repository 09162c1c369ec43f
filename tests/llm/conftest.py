import os

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from adweave.llm import bpe, encoders


@pytest.fixture(scope="session")
def codec() -> bpe.Codec:
    return bpe.load_codec()


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_TOKENIZER)
    )


@pytest.fixture(scope="session")
def word_encoder() -> encoders.WordEndEncoder:
    return encoders.load_word_encoder()


@pytest.fixture(scope="session")
def word_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(bpe.resolve_tokenizer_path(None, encoders.DEFAULT_WORD_TOKENIZER))
    )


@pytest.fixture(scope="session")
def piece_encoder() -> encoders.SentencePieceEncoder:
    return encoders.load_piece_encoder()


@pytest.fixture(scope="session")
def piece_model() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        str(bpe.resolve_tokenizer_path(None, encoders.DEFAULT_PIECE_MODEL))
    )


@pytest.fixture
def tiny_batches(spark):
    """Use a small Arrow batch size so that groups span batch boundaries."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
