import hashlib
import itertools
import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from basketflow.llm import language_tagger, lexical_search, token_alignment
from basketflow.llm.byte_bpe import byte_letters
from basketflow.llm.queries import vocabulary_path
from tests.llm.rows import documents, odd_texts, prose, repeated

PIECES = vocabulary_path().replace("byte_bpe_50k.json", "piece_bpe_32k.model")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def test_search_equals_scoring_every_document(spark, monkeypatch):
    table = repeated(spark, odd_texts()).union(documents(spark, ["abc one two"]).selectExpr("cast(null as long)", "text", "lang", "source", "n_chars", "component_id", "n"))
    base = prose(1, 120)
    items = [(1, base[:200]), (2, "One two"), (2, "日本語のテキスト"), (3, None), (4, "?!"), (None, "words"), (5, prose(7, 400)), (6, "unheardof")]
    texts = [(r.doc_id, Counter(terms(r.text))) for r in table.collect()]
    texts = [(i, c, c.total()) for i, c in texts if c]
    total = sum(n for *_, n in texts)
    held = Counter(t for _, c, _ in texts for t in c)
    expected = []
    for item in {i for i, _ in items}:
        asked = {t for i, text in items if i == item for t in terms(text)}
        scores = []
        for doc, counts, n in texts:
            slack = 10 + 90 * n * len(texts) // total
            score = sum(math.floor(1000 * math.log((2 * len(texts) + 2) / (2 * held[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * slack)) for t in asked if t in counts)
            if score > 0:
                scores.append((-score, doc is None, doc or 0))
        expected += [(item, rank, None if unnamed else doc, -score) for rank, (score, unnamed, doc) in enumerate(sorted(scores)[:4], 1)]
    asked = spark.createDataFrame(items, "item_id long, text string")
    key = lambda row: (row[0] is None, row[0] or 0, row[1])
    for at_a_time in (500, 2):
        monkeypatch.setattr(lexical_search, "ITEMS", at_a_time)
        assert sorted(map(tuple, lexical_search.rank_documents(table, asked, k=4).collect()), key=key) == sorted(expected, key=key)
    assert lexical_search.rank_documents(table.limit(0), asked).count() == 0
    assert lexical_search.rank_documents(table, asked.limit(0)).count() == 0


def test_best_keeps_ties_by_smaller_id_across_tiles():
    best = lexical_search.Best(1, 2)
    for ids in ([9, 8], [3, 7], [5, 1]):
        best.add(np.full((2, 1), 6), np.array(ids), np.zeros(2, np.int64))
    assert best.rows[3].tolist() == [1, 3]


def switching(spark, n=60):
    """Texts in three invented languages, told apart by their letters; made up for the tests."""
    letters = {"xa": "abcdeo", "xb": "mnopqé", "xc": "rstuva"}
    rows = [(i, prose(i, 80, letters[lang]), lang) for i, lang in zip(range(n), itertools.cycle(letters))]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_languages_of_texts_that_took_no_part_in_the_fit(spark):
    rows = switching(spark)
    model = language_tagger.fit(rows.where("doc_id % 4 != 2"), sequences=200)
    found = language_tagger.main_language(rows.where("doc_id % 4 = 2"), model).join(rows.select("doc_id", "lang"), "doc_id").collect()
    assert len(found) == 15 and all(r.lang_pred == r.lang and 0.5 < r.score <= 1 for r in found)

    mixed = [prose(900, 12, "abcdeo"), prose(901, 9, "rstuva"), prose(902, 15, "mnopqé")]
    spans = language_tagger.tag_words(spark.createDataFrame([(4, "123 "), (5, " ".join(mixed))], "doc_id long, text string"), model).collect()
    assert [(r.doc_id, r.lang, r.words) for r in spans] == [(5, "xa", 12), (5, "xc", 9), (5, "xb", 15)]
    assert " ".join(mixed).encode()[spans[1].first_byte : spans[1].last_byte].decode() == mixed[1]

    odd = {r.doc_id: r for r in language_tagger.main_language(documents(spark, odd_texts() + ["12 - 3", "— …"]), model).collect()}
    assert [odd[i * 3 + 1].lang_pred for i in (0, 1, 2, 6, 21, 22)] == ["und"] * 6 and len(odd) == 23
    assert all((r.lang_pred in model.languages) == (r.score > 0) for r in odd.values())


def test_languages_without_labels_or_rows(spark):
    rows = switching(spark, 3)
    assert language_tagger.fit(rows.selectExpr("doc_id", "text", "cast(null as string) lang")) is None
    assert {r.lang_pred for r in language_tagger.main_language(rows, None).collect()} == {"und"}
    only = language_tagger.fit(rows.where("lang = 'xa'"), sequences=5)
    assert [tuple(r) for r in language_tagger.main_language(rows.where("doc_id = 1"), only).collect()] == [(1, "xa", 1.0)]
    assert language_tagger.main_language(rows.limit(0), only).count() == 0


def test_word_probabilities_equal_a_sum_over_all_labellings(monkeypatch):
    monkeypatch.setattr(language_tagger, "SEGMENT", 3)
    random = np.random.default_rng(5)
    scores, transitions = random.normal(size=(7, 2)), random.normal(size=(2, 2))
    starts = np.array([True, False, False, False, False, True, False])
    forward, backward, _ = language_tagger.messages(scores, starts, transitions)
    expected = np.zeros((7, 2))
    for labels in itertools.product(range(2), repeat=7):
        weight = sum(scores[t, y] for t, y in enumerate(labels)) + sum(transitions[labels[t - 1], labels[t]] for t in range(1, 7) if not starts[t])
        expected[np.arange(7), labels] += math.exp(weight)
    chances = forward * backward
    assert np.allclose(chances / chances.sum(1, keepdims=True), expected / expected.sum(1, keepdims=True))


def test_shared_ends_whatever_the_size_of_pieces():
    random = np.random.default_rng(3)
    for work in (1, 2, 3, 7, 100):
        a, b = (np.flatnonzero(random.random(200) < p) for p in (0.4, 0.6))
        i, j = token_alignment.shared_ends(a, b, work)
        assert a[i].tolist() == b[j].tolist() == sorted(set(a.tolist()) & set(b.tolist()))
    assert token_alignment.shared_ends(a[:0], b[:0])[0].tolist() == []


def alignment(text, byte_bpe, pieces, letters):
    """Tokens of both kinds, links and written-out groups of a text, token by token."""
    if not text:
        return 0, 0, [], ""
    a, b = byte_bpe.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
    of_a = [bytes(letters[c] for c in byte_bpe.id_to_token(i)) for i in a]
    of_b = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not b"".join(of_a) == b"".join(of_b) == (" " + text).encode():
        return 0, 0, [], ""
    ends_a, ends_b = (list(itertools.accumulate(map(len, x))) for x in (of_a, of_b))
    links, groups, i, j = [], [], 0, 0
    for end in sorted(set(ends_a) & set(ends_b)):
        i_end, j_end = ends_a.index(end) + 1, ends_b.index(end) + 1
        links.append((a[i_end - 1], b[j_end - 1]))
        groups.append(",".join(map(str, a[i:i_end])) + "|" + ",".join(map(str, b[j:j_end])))
        i, j = i_end, j_end
    return len(a), len(b), links, hashlib.sha256(";".join(groups).encode()).hexdigest()


def test_alignment_equals_both_libraries_token_by_token(spark):
    texts = [t and t[:3000] for t in odd_texts()] + ["a ▁ b", "x<|endoftext|>  y <s> </s>", " lead  two\n\n", "🙂 🙂🙂 é", "\x00 z"]
    byte_bpe = tokenizers.Tokenizer.from_file(vocabulary_path())
    byte_bpe.encode_special_tokens = True
    pieces, letters = sentencepiece.SentencePieceProcessor(model_file=PIECES), byte_letters()
    table = repeated(spark, texts)
    made = [(r.doc_id, *alignment(r.text, byte_bpe, pieces, letters)) for r in table.collect()]
    times = Counter(link for *_, links, _ in made for link in links)
    most = Counter()
    for (_, b), n in times.items():
        most[b] = max(most[b], n)
    expected = sorted((doc, a, b, len(links), len(links), sum(times[x] == most[x[1]] for x in links), sum(times[x] for x in links), digest) for doc, a, b, links, digest in made)
    for frequent in (1 << 20, 50):
        assert sorted(map(tuple, token_alignment.align_tokens(table, vocabulary_path(), PIECES, frequent).collect())) == expected
    assert token_alignment.align_tokens(table.limit(0), vocabulary_path(), PIECES).count() == 0


def test_terms_are_cut_like_the_pattern():
    text = "Ab1_c-É日本 x y\x7fz"
    (_, found, _), = lexical_search._term_counts(pa.array([text]))
    assert len(found) == len(terms(text))
