"""Token-id files: ids packed into the fewest bits that the vocabulary needs.

The files hold all documents in ascending doc_id order, in blocks of whole documents. A block is a
row of a Parquet table: its place (part, block), the documents' ids, where each one's tokens end, and
the packed bits. Spark's writer commits the files, so they can lie in any store, and a lost executor
leaves nothing half written. One block can be read alone and is unpacked by numpy in one step.

Null texts are empty and get the end token only. Rows with a repeated doc_id are all written, ordered
by text.
"""

from __future__ import annotations

import json
import zlib
from functools import lru_cache

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeshelf.llm.bpe import byte_symbols
from storeshelf.llm.text import map_batches

BLOCK_TOKENS = 1 << 18
# How byte-level vocabularies cut texts into words.
PIECE = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SCHEMA = ("part bigint, block bigint, width bigint, n_tokens bigint, doc_ids array<bigint>, "
          "ends array<bigint>, bits binary")


class ByteBpe:
    """Encoder for the byte-level vocabulary in a file of the tokenizers library, with that library's ids.

    tiktoken merges by the same ranks in half the time. Its pattern matcher gives up on about a million
    blanks in a row; texts with such runs go to the tokenizers library.
    """

    def __init__(self, path: str):
        import tiktoken
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte = {symbol: i for i, symbol in enumerate(byte_symbols())}
        ranks = {bytes(byte[c] for c in s): i for s, i in spec["model"]["vocab"].items() if s not in special}
        self.path = path
        self.fast = tiktoken.Encoding("byte_bpe", pat_str=PIECE, mergeable_ranks=ranks, special_tokens=special)
        self.size = self.fast.n_vocab

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            from tokenizers import Tokenizer
            return np.array(Tokenizer.from_file(self.path).encode(text, add_special_tokens=False).ids, dtype=np.uint32)


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    return ByteBpe(path)


def pack(ids: np.ndarray, width: int) -> bytes:
    """`width` bits per id, lowest first, without gaps."""
    if width == 16:
        return ids.astype("<u2").tobytes()
    bits = (ids[:, None] >> np.arange(width, dtype=np.uint32)) & 1
    return np.packbits(bits.astype(np.uint8), bitorder="little").tobytes()


def unpack(data: bytes, width: int, start: int, end: int) -> np.ndarray:
    """The ids from position start up to end."""
    if width == 16:
        return np.frombuffer(data, dtype="<u2")[start:end].astype("<u4")
    first = start * width // 8
    bits = np.unpackbits(np.frombuffer(data, dtype=np.uint8)[first:(end * width + 7) // 8], bitorder="little")
    bits = bits[start * width - 8 * first:][:(end - start) * width].reshape(-1, width)
    return (bits.astype(np.uint32) << np.arange(width, dtype=np.uint32)).sum(axis=1, dtype=np.uint32)


def write_tokens(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 2) -> None:
    """Encode all documents and write their ids, each document closed by end_id, to a new folder."""

    def make():
        codec, part, blocks = byte_bpe(tokenizer_file), TaskContext.get().partitionId(), iter(range(1 << 62))
        width = max(1, (codec.size - 1).bit_length())
        end = np.array([end_id], dtype="<u4")

        def encode(batch: dict) -> dict:
            rows: dict = {c.split()[0]: [] for c in SCHEMA.split(", ")}
            doc_ids, ends, ids, total = [], [], [], 0

            def close() -> None:
                rows["part"].append(part)
                rows["block"].append(next(blocks))
                rows["width"].append(width)
                rows["n_tokens"].append(total)
                rows["doc_ids"].append(doc_ids)
                rows["ends"].append(ends)
                rows["bits"].append(pack(np.concatenate(ids), width))

            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                tokens = codec.encode(text or "")
                total += len(tokens) + 1
                doc_ids.append(doc_id)
                ends.append(total)
                ids += [tokens, end]
                if total >= BLOCK_TOKENS:
                    close()
                    doc_ids, ends, ids, total = [], [], [], 0
            if doc_ids:
                close()
            return rows
        return encode

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    map_batches(ordered, make, SCHEMA).write.parquet(path)


def read_tokens(blocks: DataFrame) -> DataFrame:
    """Per document of the token files: doc_id, start, n_tokens, ids_crc32."""

    def make():
        def digest(batch: dict) -> dict:
            out: dict = {k: [] for k in ("part", "block", "doc_id", "at", "n_tokens", "ids_crc32")}
            for part, block, width, doc_ids, ends, bits in zip(*(batch[k] for k in (
                    "part", "block", "width", "doc_ids", "ends", "bits"))):
                ids = unpack(bits, width, 0, ends[-1])
                for doc_id, start, end in zip(doc_ids, [0, *ends], ends):
                    for k, v in zip(out, (part, block, doc_id, start, end - start, zlib.crc32(ids[start:end]))):
                        out[k].append(v)
            return out
        return digest

    rows = map_batches(blocks.select("part", "block", "width", "doc_ids", "ends", "bits"), make,
                       "part bigint, block bigint, doc_id bigint, at bigint, n_tokens bigint, ids_crc32 bigint")
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    parts = parts.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    starts = (blocks.select("part", "block", "n_tokens").join(parts, "part")
              .select("part", "block", (F.col("before") - F.col("n_tokens") + F.sum("n_tokens").over(
                  Window.partitionBy("part").orderBy("block"))).alias("before")))
    return rows.join(starts, ["part", "block"]).select(
        "doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")
