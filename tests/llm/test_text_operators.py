import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from basketflow.llm import byte_bpe, license_templates, packing, repeats, simhash, tables
from basketflow.llm.queries import vocabulary_path
from tests.llm.rows import documents, odd_texts, prose, repeated

ODD_TOKENS = [" a  b \n c ", "x<|endoftext|>  y <|endoftext|>", "don't I'll 'S \x1c y\x1d\x1d z", "é ²½ ٣٤ _a_b", "🙂 🙂🙂‍ x", "\r\n\t a"]


@pytest.fixture(scope="module")
def reference():
    return tokenizers.Tokenizer.from_file(vocabulary_path())


def test_tokens_and_decoded_texts_equal_the_tokenizers_library(spark, reference):
    texts = odd_texts() + ODD_TOKENS
    found = {r.doc_id: r for r in byte_bpe.encode_texts(documents(spark, texts), vocabulary_path()).collect()}
    digests = {r.doc_id: r for r in byte_bpe.encoding_digests(documents(spark, texts), vocabulary_path()).collect()}
    for i, text in enumerate(texts):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        row, digest = found[i * 3 + 1], digests[i * 3 + 1]
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.n_tokens == digest.n_tokens == len(ids)
        assert row.decoded == reference.decode(ids, skip_special_tokens=False) == (text or "")
        assert digest.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert digest.decoded_sha256 == hashlib.sha256(row.decoded.encode()).hexdigest()


@pytest.mark.parametrize("targets", [None, {"a": 0.75}])
def test_packing_places_every_token_once(spark, reference, targets):
    texts = odd_texts() + ODD_TOKENS
    table = repeated(spark, texts)
    rows = packing.pack(table, vocabulary_path(), targets=targets).collect()
    ids = {i * 3 + 1: [*reference.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    pieces = Counter()
    for r in rows:
        piece = np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4").tobytes()
        assert r.ids == piece and r.ids_crc32 == zlib.crc32(piece) and r.doc_tokens == len(ids[r.doc_id])
        pieces.update((r.doc_id, k) for k in range(r.start, r.start + r.length))
    copies = Counter(r.doc_id for r in table.select("doc_id").collect())
    assert pieces == Counter({(d, k): n for d, n in copies.items() for k in range(len(ids[d]))})
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert sorted(sequences) == list(range(len(sequences)))
    assert all(sequences[i] == 2048 for i in range(len(sequences) - 1))


def test_sequences_keep_the_mixture():
    schedule = packing.Schedule([600_000, 300_000, 100_000], [0.6, 0.3, 0.1], 128)
    given = np.zeros((3, 1_000_000 // 2048 + 1))
    for queue, total in enumerate(schedule.totals.tolist()):
        starts = np.arange(0, total, 5000)
        for _, _, size, at in schedule.pieces(np.full(len(starts), queue), starts, np.minimum(5000, total - starts), 2048).tolist():
            given[queue, at // 2048] += size
    assert (given.sum(0)[:-1] == 2048).all()
    assert np.abs(given[:, :-1] / 2048 - [[0.6], [0.3], [0.1]]).max() < 0.1
    assert np.abs(np.cumsum(given[:, :-2], 1) - np.outer([0.6, 0.3, 0.1], np.arange(1, given.shape[1] - 1) * 2048)).max() <= 256


def brute_repeats(texts: list[bytes], length: int) -> list[bytes]:
    starts = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if starts[text[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        out.append(bytes(b for b, g in zip(text, gone) if not g)), out.append(bytes(gone))
    return out


def test_repeats_are_cut_as_by_comparing_all_strings(spark):
    texts = [t if t is None or len(t) < 20_000 else t[:9000] for t in odd_texts()]
    shared = prose(11, 120)
    texts += [prose(20 + i, 15) + shared[i * 7 : 400 + i * 13] + prose(50 + i, 9) for i in range(25)]
    table = repeated(spark, texts).sort("doc_id").collect()
    found = repeats.remove_repeats(spark.createDataFrame(table, repeated(spark, texts).schema)).collect()
    expected = brute_repeats([(r.text or "").encode() for r in table], 400)
    kept = Counter((r.doc_id, kept, len(re.findall(b"\1+", gone))) for r, kept, gone in zip(table, expected[::2], expected[1::2]))
    assert Counter((r.doc_id, bytes(r.kept), len(r.spans)) for r in found) == kept
    whole = repeats.without_repeats(documents(spark, texts))
    assert whole.columns == [*documents(spark, []).columns, "kept_text"]


def test_passages_of_over_fifty_words_stay_only_where_they_stand_first(spark):
    """Compared with a search for every run of 51 words; all texts are made up."""
    short, brief = prose(80, 51, "ab"), prose(81, 50, "cd")
    texts = [f"{prose(82 + i, 9 + i)} {passage} {prose(90 + i, 7)}" for i, passage in enumerate([short, brief, short.replace(" ", "\n"), brief, short])]
    texts += [short, "so " * 200, f"{prose(99, 300)}", f"{prose(98, 5)} {prose(99, 300)} end", "".join(map(chr, range(0x4E00, 0x4E50))), "x" + "".join(map(chr, range(0x4E08, 0x4E50)))]
    seen, expected = {}, {}
    for i, text in enumerate(texts):
        words = re.findall(r"[\u4e00-\u9fff]|[^\s\u4e00-\u9fff]+", text)
        gone = set()
        for at in range(len(words) - 50):
            first = seen.setdefault(tuple(words[at : at + 51]), (i, at))
            if first[0] != i or at >= first[1] + 51:
                gone.update(range(at, at + 51))
        if len(gone) < len(words):
            expected[i * 3 + 1] = [w for k, w in enumerate(words) if k not in gone]
    found = repeats.without_repeats(repeated(spark, texts)).collect()
    assert {r.doc_id: re.findall(r"[\u4e00-\u9fff]|[^\s\u4e00-\u9fff]+", r.kept_text) for r in found} == expected
    assert expected[1] == texts[0].split() and 16 not in expected and len(expected[19]) == 51 and expected[31] == ["x"]


def test_words_in_repeated_passages_are_counted(spark):
    """Compared with a search for every run of 51 words; all texts are made up."""
    short, brief = prose(80, 51, "ab"), prose(81, 50, "cd")
    texts = [f"{prose(82 + i, 9 + i)} {passage} {prose(90 + i, 7)}" for i, passage in enumerate([short, brief, short.replace(" ", "\n"), brief])]
    texts += [short + " end", prose(99, 300), f"{prose(98, 5)} {prose(99, 300)} end", "so " * 200, prose(97, 70), None, ""]
    table = repeated(spark, texts)
    rows = [r.text for r in table.collect()]
    places = Counter(tuple(words[at : at + 51]) for words in ((t or "").split() for t in rows) for at in range(len(words) - 50))
    expected = {}
    for text in filter(None, rows):
        words = text.split()
        covered = {k for at in range(len(words) - 50) if places[tuple(words[at : at + 51])] > 1 for k in range(at, at + 51)}
        if covered:
            expected[text] = len(covered)
    found = table.select("text", F.xxhash64("text").alias("text_id")).distinct().join(repeats.passage_words(table), "text_id").where("n_words > 0")
    assert {r.text: r.n_words for r in found.collect()} == expected


def test_large_tables_of_repeats_are_joined_to_the_same_result(spark, monkeypatch):
    """Once sent to the rows and once shuffled behind the table of bits."""
    texts = [f"{prose(i, 20)} {prose(i % 7 + 100, 90)} {prose(i + 50, 9)}" if i % 3 else prose(i + 200, 90) for i in range(40)] + odd_texts()[:12]
    table = repeated(spark, texts)
    read = lambda: (sorted(map(repr, repeats.remove_repeats(table).collect())), sorted(map(repr, repeats.without_repeats(table).collect())))
    sent = read()
    monkeypatch.setattr(tables, "FEW", 0)
    assert read() == sent


def test_common_prefix_reaches_match_all_pairs():
    """Random contexts over two letters, so that many prefixes are shared."""
    rng = np.random.default_rng(5)
    for _ in range(40):
        contexts = sorted({(bytes(rng.integers(97, 99, 12).tolist()), bytes(rng.integers(97, 99, 8).tolist())) for _ in range(30)})
        expected = []
        for i, (after, before) in enumerate(contexts):
            shared = [(len(os.path.commonprefix([before, b])), len(os.path.commonprefix([after, a]))) for j, (a, b) in enumerate(contexts) if i != j]
            enough = [(x, y) for x, y in shared if x + y >= 9]
            expected.append((max((x for x, _ in enough), default=0), max((y for _, y in enough), default=0)))
        assert repeats.reaches(contexts, 9) == expected


def test_licence_names_stand_where_their_words_do(spark):
    texts = odd_texts() + [
        "Under the MIT License. mit\nlicense, CC-BY 4.0; apache éLicense", "GNU General Public License / gnu general public", "MIT" * 3,
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the \"Software\") to deal in the Software without restriction",
        "Gizmo is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "Gizmo is free software: you can sell it under the terms of the GNU General Public License",
    ]
    found = {r.doc_id: r for r in license_templates.scan(repeated(spark, texts)).collect()}
    for i, text in enumerate(texts):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = sorted((at, label) for name, label in license_templates.NAMES.items() for at in range(len(words)) if words[at : at + len(name.split())] == name.split())
        row = found[i * 3 + 1]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
    labels = [found[(len(texts) - k) * 3 + 1].labels for k in (3, 2, 1)]
    assert labels == ["mit-text", "gpl,gpl-notice", "gpl"]


def test_fingerprints_tell_edits_from_other_texts(spark):
    texts = odd_texts() + [prose(100 + i, 200) for i in range(40)]
    table = repeated(spark, texts).sort("doc_id")
    found = simhash.edit_robustness(table).collect()
    rows = sorted(((r.doc_id, r.text or "") for r in table.collect()), key=lambda r: -r[0])
    expected = Counter()
    for (doc_id, text), (_, other) in zip(rows, rows[1:] + rows[:1]):
        third = len(text) // 3
        expected[doc_id, len(text), hashlib.sha256((text[: len(text) - third] + other[:third]).encode()).hexdigest()] += 1
    assert Counter((r.doc_id, r.n_chars, r.edited_sha256) for r in found) == expected
    clear = [r for r in found if r.doc_id > 3 * len(odd_texts())]
    assert min(r.near_edited for r in clear) > max(r.near_next for r in clear if r.near_next < 1)
    assert len({r.fingerprint for r in found if r.doc_id in (22, 25)}) == 1


def test_all_fingerprints_within_the_radius_are_found(spark):
    rng = np.random.default_rng(3)
    marks = [int.from_bytes(rng.bytes(16)) for _ in range(30)]
    marks += [m ^ sum(1 << int(b) for b in rng.choice(128, k, replace=False)) for m in marks for k in (1, 3, 4)]
    table = spark.createDataFrame([(f"{m:032x}",) for m in marks] + [(None,)], "fingerprint string")
    found = {(r.a, r.b): r.distance for r in simhash.within_radius(table, 3).collect()}
    pairs = {(f"{a:032x}", f"{b:032x}"): (a ^ b).bit_count() for a in marks for b in marks if a < b}
    assert found == {p: d for p, d in pairs.items() if d <= 3}


def test_empty_tables_give_empty_results(spark):
    table = documents(spark, [])
    path = vocabulary_path()
    for result in (
        byte_bpe.encode_texts(table, path), byte_bpe.encoding_digests(table, path), packing.pack(table, path), repeats.remove_repeats(table),
        repeats.without_repeats(table), license_templates.scan(table), simhash.edit_robustness(table), simhash.fingerprint_texts(table),
    ):
        assert result.count() == 0
