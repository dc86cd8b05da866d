"""Load tokenizer files once and broadcast them, so executors do not need a local copy."""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass
from functools import lru_cache
from importlib.metadata import version

from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rillworks.storage import Folder

MAX_FILE_BYTES = 128 * 2**20

_LIBRARIES = {".model": "sentencepiece", ".json": "tokenizers"}


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer file. ``version`` is a digest of its content and the library name and version."""

    library: str
    version: str
    content: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Vocabulary:
        """Load a .model or .json file from a URI, a local path or a file name under ``TOKENIZER_DIR``."""
        library = _LIBRARIES.get(os.path.splitext(path)[1])
        if library is None:
            raise ValueError(
                f"a tokenizer file must end in one of: {', '.join(_LIBRARIES)}"
            )
        if "/" not in path:
            path = os.path.join(os.environ["TOKENIZER_DIR"], path)
        file = Folder(
            spark, path if ":/" in path else f"file://{os.path.abspath(path)}"
        )
        if file.total_bytes() > MAX_FILE_BYTES:
            raise ValueError(
                f"a tokenizer file may have {MAX_FILE_BYTES} bytes at most"
            )
        content = file.read_bytes()
        digest = hashlib.sha256(
            f"{library} {version(library)}\n".encode() + content
        ).hexdigest()
        return cls(library, digest, spark.sparkContext.broadcast(content))

    def count_tokens(self, texts: list[str]) -> list[int]:
        """Return the token count of each text, without special tokens, truncation or padding."""
        if self.library == "sentencepiece":
            processor = piece_processor(self.content.value)
            return [len(processor.encode_as_numpy(text)) for text in texts]
        tokenizer = _load_json_tokenizer(self.content.value)
        return [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]


@lru_cache(maxsize=4)
def piece_processor(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


@lru_cache(maxsize=2)
def _load_json_tokenizer(definition: bytes) -> Tokenizer:
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
