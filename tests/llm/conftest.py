import base64
from pathlib import Path

import pytest
import tiktoken

from gaugewell.llm.vocabulary import BYTE_LEVEL_PATTERN, Vocabulary, tokenizer_file

RANK_FILE = "byte_bpe_50k.tiktoken"


@pytest.fixture(scope="session")
def ranks() -> dict[bytes, int]:
    lines = Path(tokenizer_file(RANK_FILE)).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.fixture(scope="session")
def whole_text_encoder(ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "whole", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="session")
def vocabulary(spark) -> Vocabulary:
    return Vocabulary.from_rank_file(spark, tokenizer_file(RANK_FILE))
