"""Token ids in binary files with a keyed index.

Documents are encoded with a vocabulary of the ``tokenizers`` library and written
in ascending order of their id, each followed by an end id. A folder holds:

- ``<shard>.ids``: the ids of a shard's documents, one after the other, as
  little-endian unsigned integers of two bytes (of four, if the vocabulary needs it)
- ``<shard>.starts``: where each document of the shard begins, in ids, as int64,
  closed by the shard's length
- ``<part>.bits``, ``.levels``, ``.mark``, ``.shard``, ``.number``, ``.copies``: the index
- ``shard-starts`` (ids before each shard, int64) and ``layout.json``

The index is a minimal perfect hash: each key has a slot of its own, found in
constant time from a few bits a key, and there lie the document's shard, its number
in the shard, and a fingerprint that tells foreign keys apart (but for one in
2**32). Keys are dealt to parts of bounded size by their hash.

A missing text is empty and has only the end id. Documents that share an id lie
side by side, ordered by text, and are all found under it; a missing id counts as
the smallest integer. An empty table gives files without documents.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import asdict, dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.hash_arrays import by_shard, numbers, spread, write_shard
from tablelens.llm.textbytes import SOLID_BYTES, Texts, mix, slices, span_hash
from tablelens.session import materialize, scratch_path
from tablelens.sources.tables import read_table

VOCABULARY_FILE = "word_bpe_49k.json"
END_ID = 2
#: Text in one shard, and keys in one part of the index.
SHARD_BYTES, PART_KEYS = 1 << 27, 1 << 17
#: Bytes of text encoded together, and ids read together.
ENCODE_BYTES, READ_IDS = 1 << 20, 1 << 21
#: Words whose ids a Python worker remembers.
REMEMBERED_WORDS = 1 << 21
_NO_KEY = np.iinfo(np.int64).min


@dataclass
class TokenFiles:
    folder: str
    shards: int
    parts: int
    documents: int
    #: Bytes of one id.
    width: int


class WordIds:
    """Remembers the ids of words by their hash, up to a number of words; then starts anew."""

    def __init__(self, tokenizer_file: str, most: int = REMEMBERED_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer, self.most = Tokenizer.from_file(tokenizer_file), most
        self.clear()

    def clear(self) -> None:
        self.keys, self.first, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint32)
        self.sizes = self.first

    def of(self, keys: np.ndarray, spell: Callable[[np.ndarray], list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Where in ``ids`` those of each word begin, and how many they are. The keys are sorted and
        distinct; ``spell`` gives the words of some of them."""
        if len(self.keys) > self.most:
            self.clear()
        at = np.searchsorted(self.keys, keys)
        known = at < len(self.keys)
        known[known] = self.keys[at[known]] == keys[known]
        new = np.flatnonzero(~known)
        made = [e.ids for e in self.tokenizer.encode_batch_fast(spell(new), add_special_tokens=False)]
        sizes = np.array([len(i) for i in made], np.int64)
        self.keys = np.insert(self.keys, at[new], keys[new])
        self.first = np.insert(self.first, at[new], len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, at[new], sizes)
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(made), np.uint32, int(sizes.sum()))])
        at += np.cumsum(~known) - ~known
        return self.first[at], self.sizes[at]


@lru_cache(maxsize=2)
def _word_ids(tokenizer_file: str) -> WordIds:
    """One for each vocabulary; Python workers go from task to task and keep it."""
    return WordIds(tokenizer_file)


def encode(words: WordIds, texts: Texts, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts, each closed by ``end_id``, and the texts' bounds.

    The vocabulary drops white space and never joins across it, so each distinct
    word is encoded once.
    """
    starts, ends, bounds = texts.runs(SOLID_BYTES)
    keys, at, word = np.unique(span_hash(texts.prefix_hash(), starts, ends), return_index=True, return_inverse=True)
    low, high = starts[at], ends[at]
    first, sizes = words.of(keys, lambda some: [texts.data[a:b].tobytes().decode() for a, b in zip(low[some].tolist(), high[some].tolist())])
    n = sizes[word]
    after = np.concatenate([[0], np.cumsum(n)])
    # room for an end id after each text
    owner = np.repeat(np.arange(len(texts)), after[bounds[1:]] - after[bounds[:-1]])
    out = np.full(after[-1] + len(texts), end_id, np.uint32)
    out[np.arange(after[-1]) + owner] = words.ids[np.arange(after[-1]) + np.repeat(first[word] - after[:-1], n)]
    return out, after[bounds] + np.arange(len(bounds))


def _positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    h = mix(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 & (2**64 - 1)))
    return ((h >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)


def _marks(keys: np.ndarray) -> np.ndarray:
    return mix(keys ^ np.uint64(0xA0761D6478BD642F)).astype(np.uint32)


def perfect_hash(keys: np.ndarray) -> dict[str, np.ndarray]:
    """``bits`` and the sizes of their ``levels`` for distinct keys. On each level the keys that
    meet no other one get a bit; the rest go on to the next."""
    bits, sizes = [np.zeros(0, bool)], []
    while len(keys):
        size = 64 * -(-3 * len(keys) // 128)
        at = _positions(keys, len(sizes), size)
        alone = np.bincount(at, minlength=size)[at] == 1
        level = np.zeros(size, bool)
        level[at[alone]] = True
        bits.append(level)
        sizes.append(size)
        keys = keys[~alone]
    return {"bits": np.packbits(np.concatenate(bits), bitorder="little"), "levels": np.array(sizes, np.int64)}


def slots(keys: np.ndarray, bits: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Each key's slot, from 0 to the number of keys less 1; -1 for some foreign keys."""
    rank = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])
    out, open_, before = np.full(len(keys), -1), np.arange(len(keys)), 0
    for level, size in enumerate(levels.tolist()):
        at = before + _positions(keys[open_], level, size)
        byte, bit = bits[at >> 3], (at & 7).astype(np.uint8)
        hit = (byte >> bit) & 1 == 1
        lower = byte & ((np.uint8(1) << bit) - np.uint8(1))
        out[open_[hit]] = (rank[at >> 3] + np.bitwise_count(lower))[hit]
        open_, before = open_[~hit], before + size
    return out


def _read(store: fs.FileSystem, path: str, kind: type, first: int = 0, count: int | None = None) -> np.ndarray:
    """A file of numbers, or ``count`` of them from number ``first`` on."""
    with store.open_input_file(path) as source:
        size = np.dtype(kind).itemsize
        return np.frombuffer(source.read_at(source.size() if count is None else count * size, first * size), kind)


def _write_shards(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, shards: int, width: int) -> DataFrame:
    """Write the shards; a row for each document: its id, shard, number and ids."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(tokenizer_file)
        shard, number, at = TaskContext.get().partitionId(), 0, 0
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        # a repeated task writes files of its own, then puts them in place
        own = f"{np.random.default_rng().integers(1 << 62):x}"
        names = [f"{path}/{shard:06d}.{kind}" for kind in ("ids", "starts")]
        with ExitStack() as files:
            ids_file, starts_file = [files.enter_context(store.open_output_stream(f"{n}.{own}")) for n in names]
            for batch in batches:
                keys = batch.column(0)
                for texts in slices(batch.column(1), ENCODE_BYTES):
                    ids, bounds = encode(words, texts, end_id)
                    ids_file.write(ids.astype(f"<u{width}").tobytes())
                    starts_file.write((bounds[:-1] + at).astype("<i8").tobytes())
                    n = len(texts)
                    yield pa.RecordBatch.from_arrays(
                        [keys.slice(texts.first, n), pa.array(np.full(n, shard)), pa.array(np.arange(number, number + n)), pa.array(np.diff(bounds))],
                        names=["key", "shard", "number", "ids"],
                    )
                    number, at = number + n, at + int(bounds[-1])
            starts_file.write(np.array([at], "<i8").tobytes())
        for n in names:
            store.move(f"{n}.{own}", n)

    ordered = docs.repartitionByRange(shards, "key").sortWithinPartitions("key", "text")
    return ordered.mapInArrow(write, "key bigint, shard bigint, number bigint, ids bigint")


def _hashed(rows: DataFrame, parts: int, names: list[str]) -> DataFrame:
    """Rows of whole numbers, dealt to the index parts by the first one's hash."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def arrays():
            for b in batches:
                yield {n: b.column(i).to_numpy() if i else mix(b.column(0).to_numpy().view(np.uint64)) for i, n in enumerate(names)}

        def ordered(a: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
            order = np.argsort(a["key"])
            return {n: v[order] for n, v in a.items()}

        yield from spread(arrays(), parts, ordered)

    return rows.mapInArrow(gather, ", ".join(["shard int", *[f"{n} binary" for n in names]]))


def write_tokens(
    docs: DataFrame, folder: str, tokenizer_file: str, text: str = "text", key: str = "doc_id", end_id: int = END_ID,
    shard_bytes: int = SHARD_BYTES, part_keys: int = PART_KEYS,
) -> TokenFiles:
    """Encode every document and write ids and index to ``folder``, a new one on shared storage."""
    from tokenizers import Tokenizer

    width = 2 if Tokenizer.from_file(tokenizer_file).get_vocab_size() <= 1 << 16 else 4
    docs = docs.select(F.coalesce(F.col(key).cast("bigint"), F.lit(_NO_KEY)).alias("key"), F.col(text).cast("string").alias("text"))
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    shards = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size["bytes"] // shard_bytes))
    written = materialize(_write_shards(docs, folder, tokenizer_file, end_id, shards, width))

    lengths = np.zeros(shards, np.int64)
    documents = 0
    for row in written.groupBy("shard").agg(F.sum("ids").alias("ids"), F.count("*").alias("n")).collect():  # one row for each shard
        lengths[row["shard"]] = row["ids"]
        documents += row["n"]
    store, path = fs.FileSystem.from_uri(folder)
    parts = max(1, -(-documents // part_keys))

    def index(part: int, a: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        found = perfect_hash(a["key"])
        slot = slots(a["key"], **found)
        held = {"mark": _marks(a["key"]), "shard": a["place"] >> 40, "number": a["place"] & ((1 << 40) - 1), "copies": a["copies"]}
        for name, values in held.items():
            found[name] = np.empty_like(values)
            found[name][slot] = values
        write_shard(folder, part, found)
        yield numbers(keys=len(slot))

    # a document's shard and number in one integer
    entries = written.groupBy("key").agg(F.min(F.shiftleft("shard", 40) + F.col("number")).alias("place"), F.count("*").alias("copies"))
    types = {"key": np.uint64, "place": np.int64, "copies": np.int64}
    by_shard(_hashed(entries, parts, list(types)), types, parts, index, "keys bigint").agg({"keys": "sum"}).collect()
    files = TokenFiles(folder, shards, parts, documents, width)
    store.create_dir(path, recursive=True)
    with store.open_output_stream(f"{path}/shard-starts") as out:
        out.write((np.cumsum(lengths) - lengths).tobytes())
    with store.open_output_stream(f"{path}/layout.json") as out:
        out.write(json.dumps({k: v for k, v in asdict(files).items() if k != "folder"}).encode())
    return files


def open_tokens(folder: str) -> TokenFiles:
    """The files that ``write_tokens`` left in a folder."""
    store, path = fs.FileSystem.from_uri(folder)
    with store.open_input_stream(f"{path}/layout.json") as source:
        return TokenFiles(folder, **json.loads(source.read()))


def look_up(keys: DataFrame, files: TokenFiles, key: str = "doc_id") -> DataFrame:
    """The documents stored under the given ids: the id, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers).
    Ids without a document give no row; repeated ones count once."""
    folder, width = files.folder, files.width

    def locate(part: int, a: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)

        def read(name: str, kind: type) -> np.ndarray:
            file = f"{path}/{part:06d}.{name}"
            return _read(store, file, kind) if store.get_file_info(file).type == fs.FileType.File else np.zeros(0, kind)

        slot = slots(a["key"], read("bits", np.uint8), read("levels", np.int64))
        there = slot >= 0
        there[there] = read("mark", np.uint32)[slot[there]] == _marks(a["key"][there])
        slot = slot[there]
        yield pa.RecordBatch.from_arrays(
            [pa.array(a["id"][there]), *[pa.array(read(n, np.int64)[slot]) for n in ("shard", "number", "copies")]], names=["key", "shard", "number", "copies"]
        )

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        before = _read(store, f"{path}/shard-starts", np.int64)
        for batch in batches:
            key, shard, number, copies = [batch.column(i).to_numpy() for i in range(4)]
            # documents that follow one another in a shard are read together
            new = np.flatnonzero((shard[1:] != shard[:-1]) | (number[1:] != number[:-1] + copies[:-1])) + 1
            for a, b in zip([0, *new], [*new, len(key)]) if len(key) else ():
                name, first, count = f"{path}/{int(shard[a]):06d}", int(number[a]), int(number[b - 1] + copies[b - 1] - number[a])
                last = number[a:b] + copies[a:b]
                for at in range(first, first + count, 1 << 16):
                    starts = _read(store, f"{name}.starts", np.int64, at, min(1 << 16, first + count - at) + 1)
                    low = 0
                    while low < len(starts) - 1:
                        high = max(low + 1, int(np.searchsorted(starts, starts[low] + READ_IDS, "right")) - 1)
                        ids = _read(store, f"{name}.ids", np.dtype(f"<u{width}"), int(starts[low]), int(starts[high] - starts[low]))
                        owner = np.searchsorted(last, np.arange(at + low, at + high), "right")
                        offsets = ((starts[low : high + 1] - starts[low]) * 4).astype(np.int64)
                        packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), high - low, [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))])
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(key[a:b][owner]), pa.array(starts[low:high] + before[shard[a]]), pa.array(np.diff(starts[low : high + 1])), packed.cast(pa.binary())],
                            names=["key", "start", "n_tokens", "ids"],
                        )
                        low = high

    wanted = keys.select(F.coalesce(F.col(key).cast("bigint"), F.lit(_NO_KEY)).alias("key")).distinct()
    types = {"key": np.uint64, "id": np.int64}
    placed = by_shard(
        _hashed(wanted.select("key", F.col("key").alias("id")), files.parts, list(types)), types, files.parts, locate, "key bigint, shard bigint, number bigint, copies bigint"
    )
    found = placed.repartition(files.shards, "shard").sortWithinPartitions("shard", "number").mapInArrow(fetch, "key bigint, start bigint, n_tokens bigint, ids binary")
    return found.select(F.nullif("key", F.lit(_NO_KEY)).alias(key), "start", "n_tokens", "ids")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all documents, then read every document back by its id: where its
    ids start, their number and their checksum."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    files = write_tokens(docs, scratch_path(spark, "token-files"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    return look_up(docs, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
