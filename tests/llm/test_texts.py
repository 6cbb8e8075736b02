"""Text operations against the plain way to get the same result, odd texts included."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from costsieve.llm import near_dedup, words
from costsieve.llm.bpe import Lexicon, compile_lexicon, encode_texts
from costsieve.llm.exact_dedup import exact_duplicates
from costsieve.llm.language import count_ngrams, identify_languages, language_profiles
from costsieve.llm.licenses import evaluate, read_licenses, scan_licenses
from costsieve.llm.near_dedup import compare, contrast_bands, near_duplicates
from costsieve.llm.packing import pack_documents, plan_sequences
from costsieve.llm.quality import score_quality
from costsieve.llm.secrets import find_secrets, redact_secrets, scan_secrets
from costsieve.llm.toxicity import WORD_COST, score_toxicity, segments
from costsieve.llm.wordpieces import merger, unmatched_merges

ODD = [None, "", " \t\n", "A.", "İstanbul ΑΣ ς", "a\x1cb !\x1c!", "école É", "x<|endoftext|>y", "it's 'S don't're 'street",
       "　  ½ ²", "日本語 テスト", "'", "\x00a\x01", "a1b22 3", "same text", "same text", "word " * 30_000]


def invented(seed, words, pool=4000):
    """Made-up prose from a made-up vocabulary."""
    chance = random.Random(seed)
    return " ".join("".join(chance.choice("bdfglmnprst") + chance.choice("aeiou") for _ in range(1 + chance.randrange(pool) % 4))
                    for _ in range(words))


@pytest.mark.parametrize("operation", ["encode", "exact", "license", "near", "pack", "secret", "language", "quality", "toxicity"])
def test_empty_tables_and_odd_texts(spark, docs, vocabulary, byte_vocabulary, operation):
    labels = spark.createDataFrame([(3, 1), (6, 0), (7, None)], "doc_id bigint, label int")
    run = {
        "encode": lambda d: encode_texts(d, vocabulary), "exact": exact_duplicates, "license": scan_licenses,
        "near": near_duplicates, "pack": lambda d: pack_documents(d, vocabulary),
        "secret": lambda d: scan_secrets(d, byte_vocabulary), "language": lambda d: identify_languages(d, {}),
        "quality": lambda d: score_quality(d, labels, "label"), "toxicity": lambda d: score_toxicity(d, labels, "label"),
    }[operation]
    assert run(docs([])).count() == 0
    assert {r.id for r in run(docs(ODD)).collect()} == set(range(len(ODD)))


def test_ids_and_decoded_texts_equal_the_tokenizers_library(docs, vocabulary):
    texts = [*ODD, *(invented(k, 200).title().replace(" B", ", B") for k in range(20))]
    tokenizer = Tokenizer.from_file(vocabulary)
    for r in encode_texts(docs(texts), vocabulary, lexicon_words=50).collect():
        ids = tokenizer.encode(texts[r.id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.decoded == tokenizer.decode(ids, skip_special_tokens=False)
        assert np.frombuffer(merger(vocabulary).encode(texts[r.id] or ""), "<u4").tolist() == ids


def test_merging_by_rank_follows_the_merge_list(vocabulary):
    assert unmatched_merges(vocabulary) == []


def test_lexicon_returns_its_own_entries_only(tmp_path):
    words = sorted(set(invented(1, 500).split()) | {"é", "a", "ab", "abc"})
    entries = {w: np.arange(k % 5 + 1, dtype="<u4").tobytes() for k, w in enumerate(words)}
    path = tmp_path / "lexicon"
    path.write_bytes(compile_lexicon(entries))
    asked = [*words, "", "zz" * 40, "abcd", words[0][:-1] + "?"]
    assert Lexicon(str(path)).lookup(asked) == [entries.get(w) for w in asked]
    path.write_bytes(compile_lexicon({}))
    assert Lexicon(str(path)).lookup(["a"]) == [None]


def test_exact_copies(docs):
    texts = [None, "", " \n", "a b", "ab", "a  b", "a b", *["very common"] * 40, "once"]
    groups = {}
    for k, text in enumerate(texts):
        groups.setdefault(re.sub("[\x20\x09-\x0D]", "", text or ""), []).append(k)
    expected = {}
    for plain, own in groups.items():
        keep = min(own, key=lambda k: (-len(texts[k] or ""), k))
        expected |= {k: (keep, len(own), k == keep, hashlib.sha256(plain.encode()).hexdigest()) for k in own}
    assert {r.id: tuple(r)[1:] for r in exact_duplicates(docs(texts)).collect()} == expected


def test_packing_places_every_token_once(docs, vocabulary):
    texts = [invented(k, 5 + 37 * k % 400) for k in range(60)] + [invented(99, 3000), None, "", "same", "same"]
    rows = pack_documents(docs(texts), vocabulary, capacity=512).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        ids = np.frombuffer(merger(vocabulary).encode(texts[r.id] or "") + b"\1\0\0\0", "<u4")
        assert zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32 and r.start == 512 * r.piece
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        assert sum(n for _, n in own) <= 512
    total = sum(r.length for r in rows)
    assert len(sequences) == -(-total // 512)


def test_plans_use_each_piece_once():
    for seed in range(5):
        counts = np.bincount(np.random.default_rng(seed).integers(1, 101, 300), minlength=101)
        plan = plan_sequences(counts)
        used = np.bincount([n for times, content in plan for n in content * times], minlength=101)
        assert (used == counts).all() and all(sum(content) <= 100 for _, content in plan)


def test_licences():
    text = "Under the MIT-License.\nApache License, Version 2.0\nSPDX-License-Identifier: (MIT OR GPL-2.0) AND BSD-3-Clause\n"
    words, matches, score = read_licenses(text)
    assert words == len(re.findall("[a-z0-9]+", text.lower()))
    assert [(m["label"], m["word"]) for m in matches if m["notice"]] == [("mit", 0), ("apache-2", 4)]
    assert {m["label"] for m in matches if not m["notice"]} == {"mit", "gpl-2.0", "bsd-3-clause"} and score == 1.0
    assert evaluate("GPL-2.0 WITH Classpath-exception-2.0 AND MIT") == (["gpl-2.0", "mit"], pytest.approx(0.6))
    assert evaluate("MIT AND GPL-2.0 OR ISC")[1] == 1.0
    assert [evaluate(x) for x in ("", "AND", "((")] == [None] * 3
    assert evaluate("(MIT OR")[0] == ["mit"]
    whole = " OR ".join(["MIT", "GPL-2.0", "BSD-3-Clause"] * 10)
    assert {m["phrase"] for m in read_licenses(f"SPDX-License-Identifier: {whole}\n")[1] if not m["notice"]} == {whole}


def test_secrets(docs, byte_vocabulary):
    # Made-up credentials.
    key, mixed = "AKIA" + "B7" * 8, "q8ZrT3xLw9VkP2mNc5Yd7Hs4"
    text = f'é password = "hunter2hunter2" token:short {key} {"0a1b" * 8} {mixed} internationalization-and-localization'
    found = [(kind, text[a:b]) for kind, a, b in find_secrets(text, byte_vocabulary)]
    assert found == [("assign", 'password = "hunter2hunter2'), ("access", key), ("hex", "0a1b" * 8), ("random", mixed)] or \
        found == [("assign", 'password = "hunter2hunter2'), ("access", key), ("random", key), ("hex", "0a1b" * 8), ("random", mixed)]
    clean = redact_secrets(docs([text, None, "nothing here"]), byte_vocabulary).collect()
    assert clean[0].text == 'é [secret]" token:short [secret] [secret] [secret] internationalization-and-localization'
    assert [tuple(r)[1:] for r in clean[1:]] == [(None, "x", 1, "y"), ("nothing here", "x", 1, "y")]


def test_words_do_not_hide_secrets(byte_vocabulary):
    """The secrets are random strings made up for the test."""
    chance = random.Random(8)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    for before in ("/organizations/projects/deployments/", "/download/latest/release/", "production-database-connection=", ""):
        for length in (24, 32):
            found = 0
            for _ in range(200):
                secret = "".join(chance.choices(letters, k=length))
                text = f"see {before}{secret}/settings now"
                spans = [(a, b) for kind, a, b in find_secrets(text, byte_vocabulary) if kind == "random"]
                found += any(a <= text.index(secret) and b >= text.index(secret) + length for a, b in spans)
            assert found >= 198, (before, length, found)
    digest = hashlib.sha1(b"public").hexdigest()
    for plain in ("/organizations/projects/deployments/settings", f"/projects/commits/{digest}/files/changed",
                  "/customers/123e4567-e89b-12d3-a456-426614174000/orders/latest"):
        assert not [s for s in find_secrets(plain, byte_vocabulary) if s[0] == "random"], plain


def test_languages_held_out(spark, docs):
    # Two made-up languages that differ in their letters.
    texts = [(invented(k, 60), "one") if k % 2 else (invented(k, 60).translate(str.maketrans("aeiou", "oaeui")).replace("d", "ch"), "two")
             for k in range(60)]
    profiles = language_profiles(spark.createDataFrame(texts[:40], "text string, lang string"))
    found = identify_languages(docs([t for t, _ in texts[40:]] + ["123 !", None]), profiles).orderBy("id").collect()
    assert [r.lang_pred for r in found] == [lang for _, lang in texts[40:]] + ["und", "und"]


def test_near_copies_equal_all_pairs(docs):
    texts = [invented(k, 120) for k in range(12)]
    for base in range(4):  # edited copies, each further from the original
        words = texts[base].split()
        for edits in (1, 2, 4, 12):
            changed = words.copy()
            for k in range(edits):
                changed[(k * 9 + 5) % len(words)] = f"changed{base}{edits}{k}"
            texts.append(" ".join(changed))
    texts += [texts[5].upper(), "two words", "two words", "", None]
    shingles = [{tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := (t or "").lower().split()) else set() for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(shingles):
            for b, y in enumerate(shingles):
                if x and len(x & y) >= 0.8 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.id: r.class_id for r in near_duplicates(docs(texts)).collect()}
    assert found == dict(enumerate(group))


def test_versions_unlike_the_original_find_each_other(docs):
    """Each pair of versions shares most of its edits: alike, but both just unlike the original."""
    chance = random.Random(3)
    original = [f"w{k}" for k in range(404)]
    texts = [" ".join(original)]
    for family in range(120):
        places = chance.sample(range(2, 80), 14)
        for own in (places[:10], places[:6] + places[10:]):
            words = list(original)
            for k in own:
                words[5 * k] = f"f{family}x{k}"
            texts.append(" ".join(words))
    rows = docs(texts)
    idf = near_dedup.slot_weights(near_dedup.text_rows(rows, "doc_id", "text"))
    shingles, counts, bounds, _ = near_dedup.shingle_counts(texts)
    weights = near_dedup.weigh(shingles, counts, idf)
    bands = near_dedup.sample_bands(shingles, weights, bounds)
    sets = [(shingles[a:b], weights[a:b].astype(np.float32)) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    found = {r.id: r.class_id for r in near_duplicates(rows).collect()}
    group = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if compare(sets[a], sets[b])[0] >= near_dedup.SIMILAR:
                group = [group[a] if g == group[b] else g for g in group]
                assert found[a] == found[b] or not (bands[a] == bands[b]).any(), (a, b)
    assert all(group[k] == group[own] for k, own in found.items())


def test_groups_without_a_new_text_are_not_compared_again(docs, monkeypatch):
    """Versions of one original that share an edit, and are unlike it and each other, meet once."""
    landed, land = [], near_dedup.land
    monkeypatch.setattr(near_dedup, "land", lambda df, name: landed.append((name, land(df, name))) or landed[-1][1])
    original = [f"w{k}" for k in range(300)]
    texts = [" ".join(original)]
    for version in range(60):  # made-up edits: four that all versions share, and up to twelve of their own
        words = original.copy()
        for k in range(4 + version % 13):
            words[5 + 20 * k % 290] = f"shared{k}" if k < 4 else f"own{version}x{k}"
        texts.append(" ".join(words))
    near_duplicates(docs(texts)).count()
    met = {}
    for rows in [df for name, df in landed if name == "members"][2:]:
        buckets = {}
        for r in rows.collect():
            buckets.setdefault(r.bucket, set()).add(r.node)
        assert all(nodes > met.get(bucket, set()) for bucket, nodes in buckets.items())
        met |= buckets
    assert met


def test_texts_with_differences_of_their_own_are_more_like_the_head():
    """What lets near copies skip pairs: unless two texts share a difference from the head, neither is more like the other."""
    chance = np.random.default_rng(8)
    head = np.arange(1, 101, dtype=np.uint64), chance.random(100) + 0.5
    for _ in range(50):
        order = chance.permutation(100)
        texts = []
        for k, changed in enumerate((order[:20], order[20:50])):
            weights = head[1].copy()
            weights[changed] *= chance.random(len(changed)) * 2
            kept = np.setdiff1d(np.arange(100), changed[:5])
            texts.append((np.append(head[0][kept], np.uint64(200 + k)), np.append(weights[kept], 1.0)))
        (to_head, own, _), (other_to_head, other, _) = (compare(t, head) for t in texts)
        assert not len(np.intersect1d(own, other)) and len(own) == 21 and len(other) == 31
        assert compare(*texts)[0] <= min(to_head, other_to_head)
        assert contrast_bands(own) == contrast_bands(own[::-1]) and not set(contrast_bands(own)) & set(contrast_bands(other))
    assert compare(head, head)[0] == pytest.approx(1) and contrast_bands(compare(head, head)[1]) == []


def test_segments_are_the_maximal_ones():
    chance = random.Random(4)
    for _ in range(200):
        scores = [chance.choice([0, 0, 0.3, 1.0, 2.0]) for _ in range(60)]
        places = np.flatnonzero(scores)
        found = segments(places, np.array(scores)[places])
        sums = np.cumsum([0.0, *(s - WORD_COST for s in scores)])
        best = max((sums[b] - sums[a] for a in range(60) for b in range(a + 1, 61)), default=0)
        assert max((s for *_, s in found), default=0) == pytest.approx(max(best, 0))
        assert all(s == pytest.approx(sums[b] - sums[a]) for a, b, s in found)
        assert all(x[1] <= y[0] for x, y in zip(found, found[1:]))


def test_scores_of_held_out_texts(spark, docs):
    """Made-up insults and made-up junk are told from prose not seen in training."""
    def text(k):
        words = invented(k, 80).split()
        return " ".join([*words[:20], "grumblefink", *words[20:25], "snotwobble", *words[25:]]) if k % 4 == 0 else " ".join(words)

    toxic = docs([text(k) for k in range(200)])
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(120)], "doc_id bigint, label int")
    found = {r.id: r.score for r in score_toxicity(toxic, labels, "label").collect()}
    assert all((found[k] >= 0.7) == (k % 4 == 0) for k in range(120, 200))

    good = docs([" ".join(f"{w} {w} {w} {w}" for w in invented(k, 30).split()) if k % 4 == 0 else invented(k, 80)
                 for k in range(400)])
    labels = spark.createDataFrame([(k, int(k % 4 != 0)) for k in range(240)], "doc_id bigint, label int")
    found = {r.id: r.score for r in score_quality(good, labels, "label").collect()}
    assert np.mean([(found[k] >= 0.7) == (k % 4 != 0) for k in range(240, 400)]) >= 0.95


def test_alike_texts_share_one_of_their_first_differences():
    """Whatever the head, a pair of alike texts that are unlike it meets at its rarest shared difference."""
    chance, met = np.random.default_rng(12), 0
    for _ in range(400):
        head = np.unique(chance.integers(0, 1 << 40, 120, np.uint64))
        parent = np.unique(np.append(head[chance.random(len(head)) > 0.2], chance.integers(0, 1 << 40, 20, np.uint64)))
        texts = [np.unique(np.append(parent[chance.random(len(parent)) > 0.04], chance.integers(0, 1 << 40, 2, np.uint64)))
                 for _ in range(2)]
        sets = [(t, chance.choice([1] * 40 + [1.7], len(t)).astype(np.float32) if k % 2 else np.ones(len(t), np.float32))
                for k, t in enumerate(texts)]
        base = (head, np.ones(len(head), np.float32))
        if compare(*sets)[0] < near_dedup.SIMILAR or max(compare(s, base)[0] for s in sets) >= near_dedup.SIMILAR:
            continue
        common, weights, found = chance.integers(0, 9, near_dedup.SLOTS), [float(s[1].sum()) for s in sets], []
        for s, weight in zip(sets, weights, strict=True):
            _, differ, gaps = compare(s, base)
            found.append(near_dedup.first_differences(differ.astype(np.uint32), gaps, common, near_dedup.apart(weight, weight / 0.8)))
        (a, before, rest), (b, other_before, other_rest) = found
        _, i, j = np.intersect1d(a, b, return_indices=True)
        apart = before[i] + other_before[j] + np.abs(rest[i] - other_rest[j])
        assert len(i) and apart.min() <= near_dedup.apart(*weights)
        met += 1
    assert met > 50


def test_weights_come_back():
    weights = np.array([1, 1, 0.8, 1, 2.5], np.float32)
    assert near_dedup.unpack_weights(near_dedup.pack_weights(weights), 5).tolist() == weights.tolist()


def test_long_texts_in_pieces_and_scripts_without_spaces(monkeypatch):
    text = " ".join(f"w{k} étude, 東京 x" for k in range(3000))
    whole, marked = words.hash_words(["a", text, "b"]), words.hash_words([text], marks=True)
    grams = count_ngrams(text)
    monkeypatch.setattr(words, "GROUP_BYTES", 5000)
    assert all((a == b).all() for a, b in zip(vars(whole).values(), vars(words.hash_words(["a", text, "b"])).values()))
    assert (words.hash_words([text], marks=True).hashes == marked.hashes).all()
    pieced = dict(zip(*(x.tolist() for x in count_ngrams(text))))
    missed = {g: n - pieced.get(g, 0) for g, n in zip(*(x.tolist() for x in grams)) if n != pieced.get(g, 0)}
    assert sum(missed.values()) <= len(text) // 5000  # one n-gram over the gap at each cut
    assert len(words.hash_words(["東京都、大阪 ¿qué?"]).hashes) == 6


def test_licence_names_and_many_notices():
    _, matches, _ = read_licenses("SPDX-License-Identifier: Apache-2.0. Apache License, Version 2.0")
    assert {m["label"] for m in matches} == {"apache-2"}
    n_words, matches, _ = read_licenses("Used under the MIT license. " * 40_000)
    assert n_words == 200_000 and [m["word"] for m in matches] == list(range(1, 200_000, 5))
