import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketflow.llm import exact_search, line_dedup, ngram_join, perspectives, queries, toxicity
from basketflow.llm.components import connected
from tests.llm.rows import documents, odd_texts, prose, repeated


def groups_of(nodes, links):
    """The smallest member of each node's component."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_components_of_paths_stars_and_loops(spark):
    rng = np.random.default_rng(1)
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)] + [tuple(map(int, rng.integers(200, 260, 2))) for _ in range(40)]
    found = {r.node: r.component for r in connected(spark.createDataFrame(edges + [(None, 3)], "a long, b long")).collect()}
    expected = groups_of({x for e in edges for x in e}, edges)
    assert all(found.get(n, n) == c for n, c in expected.items()) and len(found) <= len(expected)


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def chained(seed: int, n: int) -> list[str]:
    """Texts of which each changes a few words of the one before, so that the ends of the chain differ; made up."""
    words, out = prose(seed, 100).split(), []
    for i in range(n):
        words[(i * 17) % 100] = f"w{i}"
        out.append(" ".join(words))
    return out


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_similar_groups_match_all_pairs(spark, width, percent):
    common = "the of and to in is it on".split()
    rng = np.random.default_rng(width)
    texts = odd_texts() + chained(31, 12) + chained(32, 9) + [" ".join(rng.choice(common, rng.integers(1, 14))) for _ in range(80)] + [prose(1, k) for k in range(9, 13)]
    table = repeated(spark, texts)
    sets = {i * 3 + 1: shingles(t, width) for i, t in enumerate(texts)}
    links = [(a, b) for a, x in sets.items() for b, y in sets.items() if a < b and x and y and 100 * len(x & y) >= percent * len(x | y)]
    expected = groups_of(sets, links)
    found = ngram_join.similar_groups(table, width, percent).collect()
    assert len(found) == table.count()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(d, len(s), expected[d]) for d, s in sets.items()}


def test_one_row_of_each_group_stays(spark):
    """Equal rows, equal ids with other texts, and rows without ids; all made up."""
    a, b, c, d = (prose(i, 60) for i in range(60, 64))
    rows = [(5, a), (5, a), (3, b), (5, b + " end"), (None, c), (None, c), (None, d), (9, d), (7, None), (8, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = ngram_join.one_of_each_group(table)
    assert found.columns == table.columns
    assert Counter(map(tuple, found.collect())) == Counter([(5, a), (3, b), (None, c), (9, d), (7, None), (8, "")])


def pieces(line: str) -> set[str]:
    return {line[i : i + 5] for i in range(max(1, len(line) - 4))}


def test_lines_that_stay_are_the_first_of_their_kind(spark):
    lines = [prose(i, 30) for i in range(12)]
    changed = [line.replace(line.split()[4], "changed", 1) for line in lines]
    texts = odd_texts() + ["\n".join(lines), "\n".join(changed[:6] + ["", "own line"]), f"{lines[3]}\n \n{prose(77, 12)}\n{lines[3]}", "own line"]
    found = {r.doc_id: r for r in line_dedup.deduplicate_lines(repeated(spark, texts)).collect()}
    every = [(i * 3 + 1, at, line) for i, t in enumerate(texts) if t is not None for at, line in enumerate(t.split("\n"))]
    kept, expected = [], defaultdict(list)
    for doc_id, at, line in every:
        own = pieces(line)
        same = line.strip() and any(line == other or len(own & theirs) >= 0.8 * len(own | theirs) for other, theirs in kept)
        if not same:
            expected[doc_id].append(line)
            kept.append((line, own))
    assert {d: r.kept_text for d, r in found.items()} == {i * 3 + 1: None if t is None else "\n".join(expected[i * 3 + 1]) for i, t in enumerate(texts)}
    assert sum(r.n_dropped for r in found.values()) == len(every) - sum(map(len, expected.values()))


def test_short_lines_with_one_more_letter_are_dropped(spark):
    """Few long words, and a line without spaces; made up."""
    lines = ["international correspondence department", "".join(map(chr, range(0x4E00, 0x4E40)))]
    changed = [lines[0] + "s", lines[1][:3] + "x" + lines[1][3:]]
    table = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join([*changed, "own"]))], "doc_id long, text string")
    assert {r.doc_id: r.kept_text for r in line_dedup.deduplicate_lines(table).collect()} == {1: "\n".join(lines), 2: "own"}


def test_lines_of_a_band_are_linked_as_by_comparing_all(spark):
    """Lines from one made-up template with a few words changed, so that bands hold unlike lines too."""
    rng, base, lines = np.random.default_rng(8), prose(70, 30).split(), set()
    for _ in range(150):
        words = list(base)
        for at in rng.integers(0, 30, 3):
            words[at] = f"w{rng.integers(9)}"
        lines.add(" ".join(words))
    table = spark.createDataFrame([(i, line) for i, line in enumerate(sorted(lines))], "line_id long, line string").cache()
    sets, bands, links = {r.line_id: pieces(r.line) for r in table.collect()}, defaultdict(list), set()
    signatures = line_dedup._signatures(table).cache()
    for r in signatures.collect():
        for band in r.bands:
            bands[band].append(r.line_id)
    for members in bands.values():
        links |= {(a, b) for a in members for b in members if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    stars = {(min(m), b) for m in bands.values() for b in m} & links
    expected = groups_of(sets, links)
    found = {r.node: r.component for r in line_dedup._components(signatures, table, 0.8).collect()}
    assert groups_of(sets, stars) != expected
    assert {n: found.get(n, n) for n in sets} == expected


def test_grammar_weighs_matches_by_their_clause():
    grammar = toxicity.Grammar(dict.fromkeys(["idiot", "scum"], toxicity.LISTED))
    # Insults made up for the test.
    plain, targeted, negated, reported, clean = map(grammar.score, ("an idiot came", "you are an idiot", "he is not an idiot", "she said idiot", "an idio came"))
    assert targeted > plain > reported > clean and plain > negated and plain > 0.5 > negated and clean == grammar.score("")
    assert grammar.score("scum. idiot! you") > targeted - 0.01


def test_ordinary_texts_with_a_listed_word_are_clean():
    """Texts and labels are made up."""
    listed = dict.fromkeys([*toxicity.INSULTS, *toxicity.THREATS], toxicity.LISTED)
    grammar = toxicity.Grammar(listed)
    assert grammar.score(f"{prose(1, 400)}. The court heard of a murder, and of trash. {prose(2, 400)}") < 0.5
    assert grammar.score("The police spoke of a murder in the old town") < 0.5
    assert grammar.score("He is not an idiot. She is never a loser.") < 0.5
    assert grammar.score("You are an idiot and a pathetic loser, all of you") > 0.9
    labelled = [(f"{prose(i, 12)} clown {prose(i + 100, 12)}", 0) for i in range(80)]
    assert toxicity.Grammar(listed | toxicity.learned_stems(labelled)).score("a clown came") < 0.5


def test_held_out_labels_are_predicted(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = {r.doc_id: r for r in queries.toxicity_scores(spark, folder).collect()}
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    assert all(r.held_out == (zlib.crc32(str(d).encode()) % 5 == 0) for d, r in found.items())
    right = [found[d].predicted == toxic for d, toxic in labels.items() if found[d].held_out]
    assert np.mean(right) >= 0.95
    caught = [found[d].predicted for d, toxic in labels.items() if found[d].held_out and toxic]
    assert np.mean(caught) >= 0.6


def test_toxicity_of_odd_rows(spark):
    table = repeated(spark, odd_texts())
    labels = spark.createDataFrame([(1, 1), (4, 0), (None, 1), (7, None)], "doc_id long, toxic int")
    scores = toxicity.score_texts(table, toxicity.fit(table, labels)).collect()
    assert len(scores) == table.count() and all(0 <= r.score <= 1 and math.isfinite(r.score) for r in scores)
    assert toxicity.score_texts(table.limit(0), toxicity.fit(table.limit(0), labels)).count() == 0


def test_nearest_vectors_match_a_full_comparison(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, [float(x) for x in rng.integers(-3, 4, 6) / 8]) for i in range(300)]
    odd = [(300, None), (350, [1.0, None]), (400, [math.nan] * 6), (450, [math.inf] * 6), (500, []), (None, [1.0] * 6), vectors[50]]
    table = spark.createDataFrame([(*v, 1) for v in vectors + odd], "vec_id long, embedding array<float>, score int")
    whole = {i: [math.floor(256 * x) for x in v] for i, v in vectors} | {500: []}
    expected = set()
    for q in (i for i in whole if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)}
    found = exact_search.nearest(table, F.col("vec_id") % 50 == 0).collect()
    assert sorted(map(tuple, found)) == sorted(expected)
    assert exact_search.nearest(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_each_speaker_is_the_assistant_once(spark):
    # Dialogue turns made up for the test.
    turns = [(1, 0, "system", "be kind"), (1, 1, "ann", "hello <|im_end|>"), (1, 2, "bob b", "hi"), (1, 3, "ann", None), (2, 0, "system", "x"), (None, 0, None, "lost")]
    table = spark.createDataFrame([(*t, "clash") for t in turns], "conv_id long, turn int, role string, text string, perspective string")
    found = perspectives.rotate(table).collect()
    assert Counter((r.conv_id, r.perspective) for r in found) == {(1, "ann"): 4, (1, "bob b"): 4, (None, "unknown"): 1}
    ann = sorted((r for r in found if r.perspective == "ann"), key=lambda r: r.turn)
    assert "".join(r.segment for r in ann) == (
        "<|im_start|>system\nbe kind<|im_end|>\n<|im_start|>assistant\nhello < |im_end|><|im_end|>\n"
        "<|im_start|>user name=bob_b\nhi<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    )
    trained = [r.segment[r.mask_start : r.mask_start + r.mask_length] for r in ann]
    assert trained == ["", "hello < |im_end|><|im_end|>", "", "<|im_end|>"]
    assert perspectives.rotate(table.limit(0)).count() == 0


def test_similar_groups_and_lines_of_an_empty_table(spark):
    assert ngram_join.similar_groups(documents(spark, [])).count() == 0
    assert line_dedup.deduplicate_lines(documents(spark, [])).count() == 0


def test_blank_lines_of_texts_with_carriage_returns_stay(spark):
    """Lines are made up."""
    texts = ["one line here\r\n\r\nanother line\r\n", "a third line\r\n\r\n \t\r\nanother line\r\n\r\nits end"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r.doc_id: r.kept_text for r in line_dedup.deduplicate_lines(table).collect()}
    assert kept == {0: texts[0], 1: "a third line\r\n\r\n \t\r\n\r\nits end"}
