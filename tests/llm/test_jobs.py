"""The jobs as they run on the sample tables, each against a plain version of what it promises."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from costsieve.llm import jobs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
NOTICES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def crc(number):
    return zlib.crc32(str(number).encode())


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def documents(spark, folder):
    return {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def by_id(df, documents):
    rows = {r.doc_id: r for r in df.collect()}
    assert rows.keys() == documents.keys() and df.count() == len(documents)
    return rows


def test_license_scan(spark, folder, documents):
    for key, r in by_id(jobs.license_scan(spark, folder), documents).items():
        words = WORD.findall(lowered(documents[key].text))
        places = [(k, label) for phrase, label in NOTICES.items() for k in range(len(words))
                  if words[k:k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) or not r.base_labels
        assert 0 <= r.score <= 1


def test_bpe_round_trip(spark, folder, documents, vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    for key, r in by_id(jobs.bpe_round_trip(spark, folder), documents).items():
        ids = tokenizer.encode(documents[key].text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False).encode()
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(decoded).hexdigest())


def test_exact_dedup(spark, folder, documents):
    groups = {}
    for key, d in documents.items():
        groups.setdefault(re.sub("[\x20\x09-\x0d]", "", d.text or ""), []).append(key)
    rows = by_id(jobs.exact_dedup(spark, folder), documents)
    for text, keys in groups.items():
        stays = min(keys, key=lambda k: (-len(documents[k].text or ""), k))
        for key in keys:
            r = rows[key]
            assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (
                stays, len(keys), key == stays, hashlib.sha256(text.encode()).hexdigest())


def test_sequence_packing(spark, folder, documents, vocabulary):
    tokenizer, pieces = Tokenizer.from_file(vocabulary), {}
    for r in jobs.sequence_packing(spark, folder).collect():
        ids = np.array([*tokenizer.encode(documents[r.doc_id].text or "", add_special_tokens=False).ids, 1], "<u4")
        own = ids[r.start:r.start + r.length]
        assert r.start == 4096 * r.piece and r.ids_crc32 == zlib.crc32(own.tobytes())
        assert len(own) == min(4096, len(ids) - r.start)
        pieces.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in pieces.values():
        places.sort()
        assert [o for o, _ in places] == np.cumsum([0, *(n for _, n in places)])[:-1].tolist()
        assert sum(n for _, n in places) <= 4096


def test_secret_scan(spark, folder, documents):
    for key, r in by_id(jobs.secret_scan(spark, folder), documents).items():
        text = documents[key].text or ""
        found = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
        found += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        found += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        spans = [s for *_, s in sorted(found)]
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(k == n for _, k, _ in found) for n in range(3)]
        assert r.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(r.spans.split(",")) or not spans


@pytest.mark.parametrize("job,label,parts,out", [(jobs.quality_scores, "quality", 4, 2), (jobs.toxicity_scores, "toxic", 3, 1)])
def test_classifiers_are_right_on_documents_they_did_not_learn_from(spark, data_root, job, label, parts, out):
    folder = os.path.join(data_root, "sf0.01")
    truth = {r.doc_id: r[label] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = job(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert all(r.held_out == (crc(r.doc_id) % parts == out) and r.predicted == (r.score >= 0.7) and 0 <= r.score <= 1 for r in rows)
    unseen = [r for r in rows if r.held_out and truth.get(r.doc_id) is not None]
    assert len(unseen) > 20 and np.mean([r.predicted == truth[r.doc_id] for r in unseen]) > 0.95


def test_languages_are_right_on_documents_they_did_not_learn_from(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()}
    rows = jobs.languages(spark, folder).collect()
    assert all(r.held_out == (crc(r.doc_id) % 5 == 0) and 0 <= r.score <= 1 for r in rows) and len(rows) == len(truth)
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in rows if r.held_out]) > 0.97
