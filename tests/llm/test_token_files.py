import heapq
import json
import os
import random
import subprocess
import sys
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from tokenizers import Tokenizer

from holdnet.llm.token_encoder import Encoder, encoder
from holdnet.llm.token_files import BLOCK, Codebook, code_lengths, read_token_files, token_index, write_token_files

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(FILE)


def whole(tokenizer, texts):
    return [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_pieces_give_the_ids_of_whole_texts(tokenizer, documents):
    texts = [r.text for r in documents.limit(60).collect()]
    texts += ["", " ", "a  b   c\n\n  d\t\te ", "　x\xa0 y\x85z \x1c q", "it's 's  's", "a<|endoftext|> b <|endoftext|>", "日本 語  x", "  lead"]
    draw = random.Random(4)
    marks = [*"aBéÿɏʰжß'’.,-_«×÷½7٣日\u0301\u200b\U0001f600 \n\t\xa0\x1c", "  ", " the", "'s", "n't", "<|endoftext|>"]
    texts += ["".join(draw.choices(marks, k=draw.randint(1, 12))) for _ in range(20_000)]
    own = Encoder(tokenizer.to_str())
    wanted = whole(tokenizer, texts)
    assert own.by_piece
    assert own.encode(pa.array(texts)).to_pylist() == wanted == own.encode(pa.array(texts)).to_pylist()
    part = pa.array([None, *texts]).slice(5, 9000)
    assert own.encode(part, b"stop").to_pylist() == [ids + b"stop" for ids in wanted[4:9004]]
    assert own.encode(pa.array([None, "", None], pa.string()), b"stop").to_pylist() == [b"stop"] * 3
    assert own.encode(pa.array([], pa.string())).to_pylist() == []


def test_a_full_memory_changes_nothing(tokenizer, documents, monkeypatch):
    monkeypatch.setattr("holdnet.llm.token_encoder.CACHED_CHARACTERS", 500)
    texts = [r.text for r in documents.limit(60).collect()]
    own = Encoder(tokenizer.to_str())
    found = [ids for i in range(0, 60, 5) for ids in own.encode(pa.array(texts[i : i + 5])).to_pylist()]
    assert found == whole(tokenizer, texts)


def test_other_tokenizers_get_whole_texts(tokenizer):
    """A tokenizer that puts a space before each text can't have it cut."""
    settings = json.loads(tokenizer.to_str())
    settings["pre_tokenizer"]["add_prefix_space"] = True
    own = Encoder(json.dumps(settings))
    texts = ["one, two", "", "three"]
    assert own.encode(pa.array(texts)).to_pylist() == whole(own.tokenizer, texts)


def test_code_lengths_are_the_best():
    """Without a limit that binds, the total equals that of a Huffman tree."""
    rng = np.random.default_rng(5)
    for n in (2, 3, 50, 400):
        counts = rng.integers(1, 1000, n)
        lengths = code_lengths(counts)
        heap, total = counts.tolist(), 0
        heapq.heapify(heap)
        while len(heap) > 1:
            both = heapq.heappop(heap) + heapq.heappop(heap)
            total += both
            heapq.heappush(heap, both)
        assert (counts * lengths).sum() == total
    steep = code_lengths(np.array([2**i for i in range(30)] + [0]), 6)
    assert steep.max() == 6 and steep[-1] == 0 and sum(0.5 ** steep[:-1].astype(float)) <= 1


def test_blocks_come_back():
    rng = np.random.default_rng(6)
    sizes = np.array([0, 1, BLOCK, 5 * BLOCK + 3, 0, 2 * BLOCK - 1])
    ids = (rng.pareto(0.5, sizes.sum()) % 3000).astype(np.uint32)
    codes = Codebook(code_lengths(np.bincount(ids)))
    assert (codes.decode(*codes.encode(ids, sizes), sizes) == ids).all()


def test_files_hold_every_document_in_order(spark, documents, tokenizer, scratch):
    write_token_files(documents.repartition(5), FILE, f"{scratch}/tokens")
    found = {r.doc_id: r for r in token_index(spark, f"{scratch}/tokens").collect()}
    start = 0
    for r in documents.orderBy("doc_id").collect():
        ids = np.array([*tokenizer.encode(r.text, add_special_tokens=False).ids, 2], "<u4").tobytes()
        assert tuple(found[r.doc_id]) == (r.doc_id, start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
    assert len(found) == documents.count()


def test_odd_rows(spark, make_docs, scratch):
    write_token_files(make_docs([None, "", "same", "same", "x " * 50_000], ids=[2, 1, 4, 4, None]), FILE, f"{scratch}/odd")
    rows = read_token_files(spark, f"{scratch}/odd").collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in rows) == [(0, 50_002), (1, 1), (2, 1), (4, 2), (4, 2)]
    assert sorted(r.start for r in token_index(spark, f"{scratch}/odd").collect()) == [0, 50_002, 50_003, 50_004, 50_006]
    write_token_files(make_docs(["x"]).limit(0), FILE, f"{scratch}/none")
    assert token_index(spark, f"{scratch}/none").count() == 0


def test_copies_of_an_id_stand_where_the_index_says(spark, make_docs, scratch):
    texts = ["one two", "six ten", "red sea", "big cat", "a b c d"]
    write_token_files(make_docs(texts, ids=[7, 7, 7, 7, 7]).repartition(3), FILE, f"{scratch}/tied")
    at = 0
    index = {r.ids_crc32: r.start for r in token_index(spark, f"{scratch}/tied").collect()}
    for r in read_token_files(spark, f"{scratch}/tied").collect():  # one shard, in the order of the file
        assert index[zlib.crc32(r.ids)] == at
        at += r.n_tokens


def test_executors_need_not_have_the_package(tmp_path):
    """A worker in another folder loads the encoder and keeps it for its next task."""
    (tmp_path / "encoder").write_bytes(cloudpickle.dumps(encoder))
    code = """
import pickle, sys
text = open(sys.argv[2], encoding="utf-8").read()
first, second = (pickle.load(open(sys.argv[1], "rb"))(text) for _ in range(2))
assert first is second and not any(m.startswith("holdnet") for m in sys.modules)
"""
    clean = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    subprocess.run([sys.executable, "-c", code, tmp_path / "encoder", FILE], cwd=tmp_path, env=clean, check=True)
