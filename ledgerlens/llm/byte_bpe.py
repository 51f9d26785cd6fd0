"""Byte-level BPE through a sentencepiece model built from the vocabulary alone.

A rank file lists byte strings in merge order.  Each byte becomes one letter
(U+0100 plus the byte), each entry a piece scored by its negative rank, and
the text is not normalised, so sentencepiece merges exactly the pair with the
lowest rank each time.  Texts are cut by the vocabulary's split pattern and
every cut is encoded on its own.  Decoding maps ids back to their bytes.

A null or empty text gives no tokens.
"""

from __future__ import annotations

import base64
import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from ledgerlens.llm.remembered import Remembered
from ledgerlens.llm.tables import read_table, texts, tokenizer_file

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LETTERS = {b: 0x100 + b for b in range(256)}

SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file, in order of rank."""
    with open(path, "rb") as file:
        pairs = [line.split() for line in file if line.strip()]
    return [base64.b64decode(token) for token, rank in sorted(pairs, key=lambda pair: int(pair[1]))]


def build_model(vocabulary: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the ranks."""
    model = sentencepiece_model_pb2.ModelProto()
    for rank, token in enumerate(vocabulary):
        model.pieces.add(piece=token.decode("latin-1").translate(_LETTERS), score=-rank)
    model.pieces.add(piece="<unk>", score=0, type=model.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = model.trainer_spec.BPE
    model.trainer_spec.unk_id = len(vocabulary)
    model.trainer_spec.vocab_size = len(vocabulary) + 1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class ByteBpe:
    """Encodes texts to ids and ids back to bytes."""

    def __init__(self, model: bytes, pattern: str = SPLIT_PATTERN):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.cuts = regex.compile(pattern)
        self.tokens = [bytes(ord(c) - 0x100 for c in self.processor.id_to_piece(i))
                       for i in range(self.processor.get_piece_size() - 1)]
        self.known = Remembered(self._cut)

    def _cut(self, cut: str) -> bytes:
        return array("I", self.processor.encode(cut.encode().decode("latin-1").translate(_LETTERS))).tobytes()

    def encode(self, text: str) -> np.ndarray:
        self.known.trim()
        return np.frombuffer(b"".join(map(self.known.__getitem__, self.cuts.findall(text))), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join([self.tokens[i] for i in ids.tolist()])


@lru_cache(maxsize=1)
def _worker_bpe(model: bytes) -> ByteBpe:
    return ByteBpe(model)


def token_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Per document: the number of ids, and digests of the ids and of the bytes decoded from them."""
    model = docs.sparkSession.sparkContext.broadcast(build_model(read_ranks(rank_file)))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = _worker_bpe(model.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = bpe.encode(text)
                rows.append((doc_id, len(ids), hashlib.sha256(ids.tobytes()).hexdigest(),
                             hashlib.sha256(bpe.decode(ids)).hexdigest()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return texts(docs).mapInPandas(encode, SCHEMA)


def encode_documents(spark, folder: str) -> DataFrame:
    """Round-trip every document in ``folder`` through the 50k byte-level vocabulary."""
    return token_digests(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
