"""Token shards in training order: one shuffled sequence per slot, at a fixed stride."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide import session
from eventide.llm.stage import batch_limits, qualified, staged
from eventide.llm.tokens import encode
from eventide.llm.words import mix

#: Tokens in a sequence, and sequences in a shard (32 MB of two-byte tokens).
SEQUENCE, PER_SHARD = 2048, 8192
#: Megabytes of text that a task encodes at once, which takes about ten times as much.
BATCH_MB = 2
_TURNS = 4


def _turn(x: np.ndarray, half: int, key: int, turn: int) -> np.ndarray:
    return mix(x ^ mix(np.full(1, (key << 3) + turn, np.uint64))) & np.uint64((1 << half) - 1)


def permute(index: np.ndarray, n: int, key: int, back: bool = False) -> np.ndarray:
    """A keyed permutation of 0..``n`` - 1, or its inverse with ``back``.

    A Feistel network permutes the next power of four; a value that falls outside goes
    through it again until it lands inside, which keeps the whole a permutation.
    """
    half = max(1, ((n - 1).bit_length() + 1) // 2)
    low, out = np.uint64((1 << half) - 1), index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        a, b = out[todo] >> np.uint64(half), out[todo] & low
        for turn in reversed(range(_TURNS)) if back else range(_TURNS):
            a, b = (b ^ _turn(a, half, key, turn), a) if back else (b, a ^ _turn(b, half, key, turn))
        out[todo] = (a << np.uint64(half)) | b
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def _files(folder: str) -> tuple[fs.FileSystem, str]:
    folder = re.sub(r"^file:/+", "/", folder)
    return (fs.LocalFileSystem(), folder) if folder.startswith("/") else fs.FileSystem.from_uri(folder)


def read_slots(folder: str, start: int, count: int, length: int = SEQUENCE, per_shard: int = PER_SHARD, width: int = 2) -> np.ndarray:
    """``count`` sequences from slot ``start`` on; training resumes at any slot this way."""
    files, path = _files(folder)
    out = []
    while count > 0:
        shard, row = divmod(start, per_shard)
        some = min(count, per_shard - row)
        with files.open_input_file(f"{path}/shard-{shard:06d}.bin") as f:
            f.seek(row * length * width)
            out.append(np.frombuffer(f.read(some * length * width), f"<u{width}").reshape(-1, length))
        start, count = start + some, count - some
    return np.concatenate(out) if out else np.zeros((0, length), f"<u{width}")


def write_shards(docs: DataFrame, ranks: bytes, folder: str, key: int = 0, length: int = SEQUENCE, per_shard: int = PER_SHARD,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write ``docs`` as token shards to the new ``folder``; one row per sequence.

    ``ranks`` is the content of a tokenizer's rank file; the first number after its
    tokens ends each document. The documents of a partition follow each other in
    sequences of ``length`` tokens, the last one filled up with end tokens. A keyed
    permutation gives every sequence a slot, and slots fill the shards in order, so
    reading the shards from front to back is reading in random order, and a slot's place
    is known without an index. The rows have ``slot``, ``shard``, ``position`` (in
    bytes), ``n_tokens`` (without filling) and ``doc_ids`` in their order.

    The texts are read twice, first to count. ``docs`` has to give the same partitions
    each time, as a table does; a task that finds another count fails. A shard appears
    under its name once it is complete, and a repeated task writes the same bytes.
    Null and empty texts have no tokens and are left out; rows that repeat an id are
    written as often, and a null id is listed as null. Other columns are ignored.
    """
    spark = docs.sparkSession
    session.ship_package(spark)
    folder = qualified(spark, folder)
    shared = spark.sparkContext.broadcast(ranks)
    end = max((int(line.split()[1]) for line in ranks.splitlines() if line.strip()), default=-1) + 1
    width = 2 if end < 1 << 16 else 4
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text != ''")
    kind = dict(texts.dtypes)["id"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(len(b) + int(encode(b.column(1), shared.value, count_only=True)[1].sum()) for b in batches)
        yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "n": [-(-total // length)]})

    with batch_limits(spark, BATCH_MB):
        counts = dict(texts.mapInArrow(count, "part long, n long").where("n > 0").collect())  # a row for each partition
        firsts, total = {}, 0
        for part in sorted(counts):
            firsts[part], total = total, total + counts[part]

        def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            part = TaskContext.get().partitionId()
            done, left, owners = 0, np.zeros(0, np.uint32), []  # owners: [id, tokens still to come]

            def cut(tokens: np.ndarray) -> pa.RecordBatch:
                nonlocal done
                rows = -(-len(tokens) // length)
                slots = permute(firsts.get(part, 0) + done + np.arange(rows), total, key) if done + rows <= counts.get(part, 0) else None
                if slots is None:
                    raise RuntimeError("The documents' partitions changed between two reads; write them to a table first")
                done += rows
                ids, sizes, packed = [], [], []
                for row in range(rows):
                    own = tokens[row * length:(row + 1) * length]
                    sizes.append(len(own))
                    room, here = len(own), []
                    while room:
                        here.append(owners[0][0])
                        used = min(room, owners[0][1])
                        owners[0][1] -= used
                        room -= used
                        if not owners[0][1]:
                            owners.pop(0)
                    ids.append(here)
                    full = np.full(length, end, f"<u{width}")
                    full[:len(own)] = own
                    packed.append(pa.compress(full.tobytes(), "zstd", asbytes=True))
                return pa.RecordBatch.from_arrays([
                    pa.array(slots // per_shard, pa.int32()), pa.array(slots), pa.array(sizes, pa.int32()),
                    pa.array(ids, pa.list_(id_type)), pa.array(packed, pa.binary())], names=["shard", "slot", "n_tokens", "doc_ids", "tokens"])

            id_type = pa.int64()
            for b in batches:
                id_type = b.schema.field(0).type
                tokens, sizes = encode(b.column(1), shared.value)
                tokens = np.insert(tokens, np.cumsum(sizes), end)
                owners += [[i, int(n) + 1] for i, n in zip(b.column(0).to_pylist(), sizes)]
                left = np.concatenate([left, tokens])
                whole = len(left) // length * length
                if whole:
                    yield cut(left[:whole])
                    left = left[whole:]
            if len(left):
                yield cut(left)
            if done != counts.get(part, 0):
                raise RuntimeError("The documents' partitions changed between two reads; write them to a table first")

        def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            files, path = _files(folder)
            files.create_dir(path, recursive=True)
            now, out, draft = None, None, ""

            def close() -> None:
                if out is not None:
                    out.close()
                    files.move(draft, f"{path}/shard-{now:06d}.bin")

            for b in batches:
                for shard, tokens in zip(b.column(0).to_pylist(), b.column(4).to_pylist()):
                    if shard != now:
                        close()
                        now, draft = shard, f"{path}/.draft-{uuid.uuid4().hex}"
                        out = files.open_output_stream(draft)
                    out.write(pa.decompress(tokens, length * width, "zstd"))
                yield b.select([0, 1, 2, 3])
            close()

        rows = texts.mapInArrow(sequences, f"shard int, slot long, n_tokens int, doc_ids array<{kind}>, tokens binary")
        ranged = rows.repartitionById(max(1, -(-total // per_shard)), F.col("shard")).sortWithinPartitions("slot")
        listed = staged(ranged.mapInArrow(write, f"shard int, slot long, n_tokens int, doc_ids array<{kind}>"), "shard-rows")
    return listed.select("slot", "shard", (F.col("slot") % per_shard * length * width).alias("position"), "n_tokens", "doc_ids")
