"""Duplicate finders against direct comparison of all rows, on small made-up texts."""

import random
import re

import numpy as np
import pytest

from staywise.llm import near_duplicates, near_vectors, repeated_lines
from staywise.llm.near_duplicates import Similarity, drop_near_duplicates, near_duplicate_groups
from staywise.llm.near_vectors import near_vector_groups
from staywise.llm.repeated_lines import drop_repeated_lines
from staywise.llm.repeated_passages import repeated_passages


def smallest_reachable(ids, linked):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def sentences(rng, count):
    words = [f"w{rng.randrange(4000)}" for _ in range(count)]
    return " ".join(w + "." if k % 9 == 8 else w for k, w in enumerate(words))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: originals, copies with a few changed words, exact copies, and odd ones."""
    rng, rows = random.Random(3), []
    for _ in range(40):
        words = sentences(rng, rng.choice([3, 12, 60, 200])).split(" ")
        for _ in range(rng.randrange(1, 6)):
            copy = list(words)
            for _ in range(rng.randrange(0, 1 + len(copy) // 25)):
                copy[rng.randrange(len(copy))] = "changed"
            rows.append(" ".join(copy))
    rows += [None, "", "  \n ", "one", "one", "ONE", "x " * 30_000]
    return list(enumerate(rows))


@pytest.mark.parametrize("words, percent", [(5, 80), (4, 85), (1, 50)])
def test_near_duplicates_equal_direct_comparison(spark, texts, words, percent):
    sets = {}
    for i, text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    expected = smallest_reachable(sets, links)
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = near_duplicate_groups(docs, Similarity(words, percent)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), expected[i]) for i in sets}


def test_linked_sets_share_a_key_wherever_they_differ():
    similarity, rng = Similarity(), np.random.default_rng(4)
    for size in (30, 300, 3000, 30_000):
        full = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
        spread = (full >> np.uint64(11)) % np.uint64(997)
        for order in (np.arange(len(full)), np.argsort(spread), *(np.argsort((full >> np.uint64(11)) % np.uint64(m)) for m in range(size // 5, size // 2, size // 10))):
            part = np.sort(full[order[len(full) // 5 :]])  # the shingles that it lacks stand together in some order
            keys = near_duplicates._sketch(full, similarity), near_duplicates._sketch(part, similarity)
            assert len(np.intersect1d(*keys))


def test_linked_sets_share_a_key_when_their_first_parts_all_differ():
    similarity, rng = Similarity(), np.random.default_rng(6)
    full = np.unique(rng.integers(0, 2**63, 1000, dtype=np.uint64))
    for parts in range(200, 450):
        part = full[(full >> np.uint64(11)) % np.uint64(parts) >= 40]
        if similarity.largest(len(part)) >= len(full):
            assert len(np.intersect1d(near_duplicates._sketch(full, similarity), near_duplicates._sketch(part, similarity)))


def test_one_document_of_each_group_stays_with_all_columns(spark):
    docs = spark.createDataFrame([(2, "a b c d e f", 1), (1, "A b c d e f", 2), (3, None, 3), (4, "", 4)], "doc_id long, text string, print int")
    assert sorted(map(tuple, drop_near_duplicates(docs).collect())) == [(1, "A b c d e f", 2), (3, None, 3), (4, "", 4)]
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def test_texts_are_brought_together_only_where_sketches_allow_a_link(spark, monkeypatch):
    rng = random.Random(3)
    said = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    shared = said(60)
    rows = [(k, f"{shared} {said(60)}") for k in range(10)]  # all have parts in common, but none is linked
    copied = said(120)
    rows += [(10, copied), (11, f"{copied} more")]
    asked, linked_in_buckets = [], near_duplicates.linked_in_buckets

    def watched(keys, texts_of, similarity):
        def found(prints):
            asked.append(prints.count())
            return texts_of(prints)

        return linked_in_buckets(keys, found, similarity)

    monkeypatch.setattr(near_duplicates, "linked_in_buckets", watched)
    groups = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in groups.collect()} == {**{k: k for k in range(11)}, 11: 10}
    assert asked == [12, 2, 0]


def test_repeated_lines_equal_direct_comparison(spark):
    rng, docs = random.Random(5), []
    pool = [sentences(rng, rng.choice([3, 5, 6, 9, 17])).split(" ") for _ in range(30)] + [["a"] * 6, ["a"] * 7, ["a"] * 9]
    for i in range(80):
        lines = []
        for _ in range(rng.randrange(1, 5)):
            line = list(rng.choice(pool))
            if rng.random() < 0.6:
                k = rng.randrange(len(line))
                line[k : k + rng.randrange(2)] = [f"n{rng.randrange(3)}"][: rng.randrange(2)]
            lines.append(" ".join(line))
        docs.append((i, "\n".join(lines)))
    earlier, said, expected = [], set(), {}
    for i, text in docs:
        kept = []
        for line in text.split("\n"):
            words = line.split(" ")
            if line not in said and (len(words) < 5 or not any(one_edit(words, e) for e in earlier)):
                kept.append(line)
            said.add(line)
            if len(words) >= 5:
                earlier.append(words)
        if "".join(kept).strip():
            expected[i] = "\n".join(kept)
    found = drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in found.collect()} == expected


def test_lines_with_the_same_pairs_of_words_in_another_order_hide_no_repeat(spark):
    said = ["k a b a c a m", "k a c a b a m", "k a c a b a n", "k a c a b a", "k a b a c a n n"]
    found = drop_repeated_lines(spark.createDataFrame(list(enumerate(said)), "doc_id long, text string"))
    assert {r.doc_id: r.text for r in found.collect()} == {0: said[0], 1: said[1], 4: said[4]}


def test_only_lines_that_may_have_a_partner_are_moved_with_their_text(spark, monkeypatch):
    rng, moved, sift = random.Random(9), [], repeated_lines.sift
    rows = [(k, "\n".join(sentences(rng, 12) for _ in range(5))) for k in range(200)]
    rows += [(200, "one two three four five six"), (201, "one two three four five seven")]

    def watched(rows, wanted, *keys):
        found = sift(rows, wanted, *keys)
        if "said" in found.columns:
            moved.append(found.count())
        return found

    monkeypatch.setattr(repeated_lines, "sift", watched)
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id for r in found.collect()} == set(range(201))
    assert len(moved) == 1 and 2 <= moved[0] < 50


def test_copies_go_with_their_short_lines(spark):
    text = "Title\n\none two three four five six\n \n\n你好世界你好世界\nEnd."
    rows = [(1, text), (2, text), (3, f"{text}\nNew end."), (4, "你好世界你好世界"), (5, "\n \n")]
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text.strip() for r in found.collect()} == {1: text, 3: "New end.", 5: ""}


def test_repeated_lines_with_odd_rows_and_clashing_columns(spark):
    line = "one two three four five six"
    rows = [(1, line, "x"), (1, line, "y"), (2, line, "z"), (3, None, None), (4, "", "e"), (None, line, "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, line string")
    found = drop_repeated_lines(docs)
    assert found.columns == docs.columns
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, [rows[0], rows[1], rows[3], rows[4], rows[5]]))
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_passages_are_found_inside_other_text(spark):
    rng = random.Random(7)
    passage = sentences(rng, 63)
    docs = [(i, f"{sentences(rng, 45)} {passage if i % 3 == 0 else ''} {sentences(rng, 54)}") for i in range(60)] + [(90, None), (91, ""), (92, "short.")]
    found = repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found} == {i for i in range(3, 60, 3)}
    assert {r.kept_doc_id for r in found} == {0}
    texts = dict(docs)
    assert all(texts[r.doc_id][r.start : r.stop] in texts[0] for r in found)


def test_passages_are_found_in_text_without_full_stops(spark):
    rng = random.Random(8)
    said = lambda count: sentences(rng, count).replace(".", "")
    passage = said(120)
    docs = [(i, f"{said(60)} {passage if i < 8 else ''} {said(60)}") for i in range(30)]
    found = repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found} == set(range(1, 8)) and {r.kept_doc_id for r in found} == {0}


def test_more_places_than_fit_every_task_lead_to_the_same_texts(spark, monkeypatch, texts):
    rng = random.Random(10)
    passage = sentences(rng, 80).replace("w1", "é你")
    rows = [(i, f"ü {sentences(rng, 40)} {passage.replace('w2', 'w3', i % 3)} {sentences(rng, 40)}") for i in range(12)]
    docs = spark.createDataFrame(rows + [(i + 100, text) for i, text in texts], "doc_id long, text string")
    found = lambda: [sorted(map(tuple, f(docs).collect())) for f in (repeated_passages, near_duplicate_groups)]
    expected = found()
    monkeypatch.setattr(near_duplicates, "_FEW", 0)
    asked, sift = [], near_duplicates.sift
    monkeypatch.setattr(near_duplicates, "sift", lambda rows, *a: asked.append(rows.columns) or sift(rows, *a))
    assert found() == expected and expected[0]
    assert ["doc_id", "text"] in asked


def test_near_vectors_equal_direct_comparison(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(60, 16))
    rows = [c + rng.normal(size=16) * 0.05 * rng.integers(0, 4) for c in centres for _ in range(rng.integers(1, 9))]
    rows = [list(map(float, r)) for r in rows]
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.95) & ~np.eye(len(rows), dtype=bool)
    expected = smallest_reachable(range(len(rows)), np.argwhere(near).tolist())
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0], []]
    table = spark.createDataFrame(list(enumerate(rows + odd)), "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vector_groups(table, cell_size=50).collect()}
    assert found == {i: (int(near[i].sum()), expected[i], expected[i] == i) for i in range(len(rows))} | {
        len(rows) + k: (0, len(rows) + k, True) for k in range(len(odd))
    }
    assert near_vector_groups(table.limit(0)).count() == 0


def test_near_vectors_of_every_length_are_compared(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.01]), *((k, [float(k), 1.0, 0.0]) for k in range(3, 9)), (9, [-1.0, 0.0]), (10, [2.0])]
    found = near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found if r.vec_id in (1, 2, 9, 10)} == {1: (1, 1), 2: (1, 1), 9: (0, 9), 10: (0, 10)}


def test_near_vectors_of_a_group_that_spans_dozens_of_cells(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "_BLOCK", 250)
    rng = np.random.default_rng(2)
    group = rng.normal(size=32) + rng.normal(size=(700, 32)) * 0.2
    rows = np.concatenate((group, rng.normal(size=(1300, 32))))
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.95) & ~np.eye(len(rows), dtype=bool)
    expected = smallest_reachable(range(len(rows)), np.argwhere(near).tolist())
    table = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vector_groups(table, cell_size=10).collect()}
    assert found == {i: (int(near[i].sum()), expected[i]) for i in range(len(rows))}
