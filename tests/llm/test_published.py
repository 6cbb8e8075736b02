"""Record files, manifests and ranked search against the plain way to get the same result."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from costsieve.llm.byte_tokens import ByteEncoder
from costsieve.llm.merkle import place, prove_rows, row_digest, write_log
from costsieve.llm.records import crc32c, frame, read_records, write_records
from costsieve.llm.search import rank_documents

ODD = [None, "", " \t\n", "A.", "İstanbul ΑΣ ς", "a\x1cb !\x1c!", "école  É\n\nfin ", "x<|endoftext|>y", "it's 'S don't're",
       "　  ½ ²", "日本語 テスト", "\x00a\x01", "a1b22 3", "same text", "same text", "Word " * 30_000]


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_checksums_follow_the_castagnoli_polynomial():
    assert crc32c(b"123456789") == 0xE3069283
    # A TFRecord of the three bytes "abc", as other writers frame it.
    assert frame(b"abc")[:8] == (3).to_bytes(8, "little") and len(frame(b"abc")) == 8 + 4 + 3 + 4
    data = random.Random(1).randbytes(700)
    table = [crc32c(data[:n]) for n in range(700)]
    assert len(set(table)) == 700


@pytest.mark.parametrize("texts", [[], ODD])
def test_record_files_give_back_the_ids_of_the_tokenizers_library(docs, byte_json, texts):
    index = write_records(docs(texts), byte_json)
    found = sorted(read_records(index).collect())
    tokenizer, start = Tokenizer.from_file(byte_json), 0
    assert [r.id for r in found] == list(range(len(texts)))
    for r in found:
        ids = [*tokenizer.encode(texts[r.id] or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.start == start
        start += len(ids)
    some = read_records(index.where("id % 3 = 1"))
    assert sorted(some.collect()) == [r for r in found if r.id % 3 == 1]


def test_damaged_records_fail(docs, byte_json):
    index = write_records(docs(["one text"]), byte_json)
    path = index.first().file
    with open(path, "r+b") as f:
        f.seek(13)
        f.write(b"\xff\xff")
    with pytest.raises(Exception, match="damaged"):
        read_records(index).collect()


def test_ids_of_common_texts_equal_the_tokenizers_library(byte_json):
    chance, encoder = random.Random(4), ByteEncoder(byte_json)
    for _ in range(300):
        text = "".join(chance.choice("aeiouAEbdst  \n'.,-!0159éÜ") for _ in range(120))
        assert encoder.encode(text) == np.array(encoder.tokenizer.encode(text).ids, "<u2").tobytes()


@pytest.mark.parametrize("leaves", [1, 2, 16, 17, 255, 256, 257, 4096])
def test_nodes_lie_where_the_subtree_sizes_put_them(leaves):
    level, nodes, k = 0, [digest(str(i)) for i in range(leaves)], 0
    levels = next(k for k in range(4) if 16 ** k >= leaves)
    log = write_log(nodes, levels)
    while True:
        for k, node in enumerate(nodes):
            p = place(level, k, leaves)
            assert log[64 * p:64 * (p + 1)] == node
        if len(nodes) == 1:
            break
        nodes, level = [digest("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)], level + 1
    assert log.endswith(nodes[0])


def plain_proofs(rows):
    """(id, leaf, subroot, root, hash of all siblings) by building every tree in memory."""
    def tree(level):
        levels = [level]
        while len(levels[-1]) > 1:
            levels.append([digest("".join(levels[-1][i:i + 16])) for i in range(0, len(levels[-1]), 16)])
        return levels

    def siblings(levels, i):
        found = ""
        for level in levels[:-1]:
            first = i - i % 16
            found, i = found + "".join(level[first:i] + level[i + 1:first + 16]), i // 16
        return found

    groups = {}
    for key, group, leaf in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0], r[2])):
        groups.setdefault(group, []).append((key, leaf))
    trees = [tree([leaf for _, leaf in members]) for members in groups.values()]
    top = tree([t[-1][0] for t in trees])
    return sorted(((key, leaf, trees[g][-1][0], top[-1][0], digest(siblings(trees[g], k) + siblings(top, g)))
                   for g, members in enumerate(groups.values()) for k, (key, leaf) in enumerate(members)), key=str)


def test_proofs_equal_trees_built_in_memory(spark):
    # One group of more than one builder's span, many small ones, and a null, an empty and a non-ASCII name.
    rows = [(k, "large", digest(f"l{k}")) for k in range(4200)]
    rows += [(k, f"g{k % 90}", digest(f"s{k}")) for k in range(300)]
    rows += [(1, None, digest("a")), (None, "", digest("b")), (2, "é", digest("c")), (2, "é", digest("c")), (2, "é", digest("d"))]
    table = spark.createDataFrame([(*r, None) for r in rows], "id bigint, group string, leaf string, claim string")
    changed = F.when(F.col("id") == 7, F.sha2(F.lit("changed"), 256))
    found = prove_rows(table.withColumn("claim", changed)).collect()
    assert sorted((tuple(r)[:5] for r in found), key=str) == plain_proofs(rows)
    assert all((r.folded_root == r.root) == (r.id != 7) for r in found)
    assert prove_rows(table.limit(0)).count() == 0


def test_row_digests_tell_nulls_from_texts(spark):
    table = spark.createDataFrame([(1, None, "é"), (None, "-", "")], "a bigint, b string, c string")
    found = [r[0] for r in table.select(row_digest([F.col(c) for c in "abc"])).collect()]
    assert found == [digest("1:1-2:é"), digest("-1:-0:")]


def plain_ranking(texts, queries, top):
    def words(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)

    docs = [(k, Counter(w)) for k, t in enumerate(texts) if (w := words(t))]
    length, found = sum(c.total() for _, c in docs), []
    for q, query in enumerate(queries):
        scores = Counter()
        for word in words(query):
            df = sum(word in c for _, c in docs)
            weight = math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * df + 1)))
            for k, c in docs:
                m = 25 + 75 * c.total() * len(docs) // length
                scores[k] += weight * (10 ** 9 * c[word] // (1000 * c[word] + 8 * m))
        best = sorted((-s, k) for k, s in scores.items() if s > 0)[:top]
        found += [(q, rank, k, -s) for rank, (s, k) in enumerate(best, 1)]
    return found


@pytest.mark.parametrize("top", [1, 10])
def test_ranking_equals_scoring_every_document(spark, docs, monkeypatch, top):
    chance = random.Random(8)
    pool = [f"w{k}" for k in range(300)]
    texts = [" ".join(chance.choices(pool, [1 / (k + 1) for k in range(300)], k=chance.randrange(1, 80))) for _ in range(600)]
    texts += ODD + texts[:40]
    queries = [" ".join(chance.choices(pool, k=12)) for _ in range(25)] + [None, "", "W0 w0, w0", "nowhere", "texte école", "W0"]
    table = spark.createDataFrame(list(enumerate(queries)), "item_id int, text string")
    found = sorted(map(tuple, rank_documents(docs(texts), table, top=top).select("query_id", "rank", "id", "score").collect()))
    assert found == plain_ranking(texts, queries, top)
    # Queries sent in several parts give the same.
    monkeypatch.setattr("costsieve.llm.search.QUERY_CHARS", 400)
    assert sorted(map(tuple, rank_documents(docs(texts), table, top=top).select("query_id", "rank", "id", "score").collect())) == found
    assert rank_documents(docs([]), table).count() == 0


def test_checksum_of_read_back_ids_is_that_of_unsigned_integers(docs, byte_json):
    record = read_records(write_records(docs(["plain text"]), byte_json)).select("ids", F.crc32("ids").alias("crc")).first()
    assert record.crc == zlib.crc32(record.ids)
