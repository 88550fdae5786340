"""Token shards: exact round trips through the files, and the permutation."""

import base64

import numpy as np
import pyarrow as pa
import pytest

from eventide.llm.shards import permute, read_slots, write_shards
from eventide.llm.tokens import encode, encoding
from tests.conftest import data_dir

# A small made-up vocabulary: all bytes and a few merges.
MERGES = [b"th", b"he", b"the", b" the", b"an", b"and", b"  ", b" a"]
RANKS = b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate([bytes([b]) for b in range(256)] + MERGES))
END = 256 + len(MERGES)


def test_pieces_give_the_tokenizer_s_own_numbers():
    texts = ["the and", " the  and ", "", None, "a\n the  and", "it's the\nthe 12 é!? ", " ", " a 　b", "x y z" * 99, "the and", "  "]
    flat, sizes = encode(pa.array(texts), RANKS)
    want = [encoding(RANKS).encode_ordinary(t or "") for t in texts]
    assert sizes.tolist() == [len(w) for w in want] and flat.tolist() == sum(want, [])


@pytest.mark.parametrize("n", [1, 2, 3, 5, 16, 17, 1000, 4097])
def test_permutation_and_its_inverse(n):
    there = permute(np.arange(n), n, key=9)
    assert sorted(there) == list(range(n)) and (permute(there, n, 9, back=True) == np.arange(n)).all()
    assert n < 100 or (permute(np.arange(n), n, key=8) != there).mean() > 0.9


def test_every_document_comes_back_from_the_files(spark, tmp_path):
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet").repartition(3, "doc_id").cache()
    rows = write_shards(docs, RANKS, str(tmp_path / "out"), key=5, length=64, per_shard=100).orderBy("slot").collect()
    slots = read_slots(str(tmp_path / "out"), 0, len(rows), 64, 100)
    assert [r.slot for r in rows] == list(range(len(rows))) and len(slots) == len(rows)
    assert (read_slots(str(tmp_path / "out"), 95, 10, 64, 100) == slots[95:105]).all()
    order = permute(np.arange(len(rows)), len(rows), key=5)  # back into the order of the corpus
    stream = np.concatenate([slots[s][:rows[s].n_tokens] for s in order])
    texts = [encoding(RANKS).decode(t[t != END].tolist()) for t in np.split(stream, np.flatnonzero(stream == END))]
    assert sorted(filter(None, texts)) == sorted(r.text for r in docs.collect() if r.text)
    ids = [i for s in order for i in rows[s].doc_ids]
    assert set(ids) == {r.doc_id for r in docs.collect() if r.text}


def test_odd_rows(spark, tmp_path):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "the"), (4, "and"), (4, "and"), (5, "x" * 9999)], "doc_id long, text string").coalesce(1)
    rows = write_shards(docs.selectExpr("*", "1 as slot", "2 as id"), RANKS, str(tmp_path / "a"), length=8).collect()
    assert sum(r.n_tokens for r in rows) == 9999 + 1 + 2 + 2 * 2 + 0 * END and {i for r in rows for i in r.doc_ids} == {None, 4, 5}
    assert write_shards(docs.limit(0), RANKS, str(tmp_path / "b")).collect() == []
