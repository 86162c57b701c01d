"""Token counts and alignments against the tokenizer libraries, and whitened vectors against plain NumPy. All texts are made up."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from staywise.llm.jobs import document_tokens, token_groups
from staywise.llm.token_alignment import PerfectHash, TokenizerPair, aligned_tokens, count_links
from staywise.llm.token_counts import token_count
from staywise.llm.whitening import whiten

LETTERS = [*"abcdeE  \n\t'<>/s0x1.é漢字🎉\x00\x1c\x85\xa0▁", "the ", "  ", "<s>", "<unk>", "<|endoftext|>", "ing", "'s "]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    rows = ["".join(rng.choices(LETTERS, k=rng.randrange(40))) for _ in range(600)]
    return [*rows, *rows[:50], None, "", " ", "\n", "﻿mark", "word " * 40_000, "a" * 50_000]


def test_token_counts_equal_the_library(spark, folder, texts):
    path = f"{folder}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    table = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = dict(map(tuple, table.select("id", token_count(table["text"], path)).collect()))
    assert found == {k: len(library.encode(text or "")) for k, text in enumerate(texts)}
    assert table.limit(0).select(token_count(table["text"], path)).count() == 0


def test_perfect_hash_numbers_all_keys_and_refuses_others():
    keys = np.unique(np.random.default_rng(0).integers(0, 2**63, 5_000, dtype=np.uint64))
    numbered = PerfectHash(keys)
    assert sorted(numbered[keys]) == list(range(len(keys)))
    with pytest.raises(KeyError):
        numbered[np.array([2**63 + 5], np.uint64)]
    assert len(PerfectHash(keys[:0])) == 0


def aligned_directly(text, a, b):
    """Groups of token ids of a whole text, cut wherever tokens of both end."""
    if not text:
        return []
    a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    pieces = [b.id_to_piece(k) for k in b_ids]
    b_bytes = [bytes([int(p[3:5], 16)]) if b.is_byte(k) else p.replace("▁", " ").encode() for k, p in zip(b_ids, pieces)]
    a_lengths = [len(a.id_to_token(k)) for k in a_ids]  # a byte-level token has one letter for each byte
    whole = (" " + text).encode()
    assert sum(a_lengths) == len(whole)
    if b"".join(b_bytes) != whole:
        return []
    a_ends, b_ends = np.cumsum(a_lengths), np.cumsum([len(x) for x in b_bytes])
    groups, i, j = [], 0, 0
    for end in np.intersect1d(a_ends, b_ends):
        next_i, next_j = np.searchsorted(a_ends, end) + 1, np.searchsorted(b_ends, end) + 1
        groups.append((a_ids[i:next_i], b_ids[j:next_j]))
        i, j = next_i, next_j
    return groups


def test_alignment_equals_that_of_whole_texts(spark, folder, texts, tmp_path):
    names = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    a, b = tokenizers.Tokenizer.from_file(names[0]), sentencepiece.SentencePieceProcessor(model_file=names[1])
    a.encode_special_tokens = True
    expected = {k: aligned_directly(text, a, b) for k, text in enumerate(texts)}
    counts = Counter((x[-1], y[-1]) for groups in expected.values() for x, y in groups)
    highest = Counter()
    for (_, y), count in counts.items():
        highest[y] = max(highest[y], count)

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(5)
    links = count_links(docs, TokenizerPair.load(*names))
    found = docs.select("doc_id", aligned_tokens(docs["text"], links).alias("groups")).collect()
    assert {r.doc_id: [(g.a, g.b) for g in r.groups] for r in found} == expected
    for row in found:
        for g in row.groups:
            count = counts[g.a[-1], g.b[-1]]
            assert (g["count"], g.best) == (count, count == highest[g.b[-1]])
    assert count_links(docs.limit(0), TokenizerPair.load(*names)).counts.sum() == 0

    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for row in token_groups(spark, str(tmp_path), folder).collect():
        groups = expected[row.doc_id]
        written = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        linked = [counts[x[-1], y[-1]] for x, y in groups]
        best = sum(count == highest[y[-1]] for count, (_, y) in zip(linked, groups))
        sums = (sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(groups), best, sum(linked))
        assert tuple(row)[1:] == (*sums, hashlib.sha256(written.encode()).hexdigest() if groups else "")
    sizes = {r.doc_id: r.n_bytes for r in document_tokens(spark, str(tmp_path), folder).collect()}
    assert sizes == {k: len((text or "").encode()) for k, text in enumerate(texts)}


@pytest.mark.parametrize("by_copies", [False, True])
def test_whitened_vectors_equal_numpy(spark, by_copies):
    rng = np.random.default_rng(3)
    distinct = np.unique(np.floor(rng.normal(size=(80, 6)) @ rng.normal(size=(6, 6)) * 40).astype(int), axis=0)
    copies = rng.integers(1, 4, len(distinct))
    copies[0] = 120
    rows = np.repeat(distinct, copies, axis=0)
    table = spark.createDataFrame([(k, r.tolist(), "kept") for k, r in enumerate(rows)] + [(-1, None, "")], "id int, x array<bigint>, white string")
    found = whiten(table.repartition(4), "x", components=4, by_copies=by_copies).orderBy("id").collect()

    fitted = rows if by_copies else distinct
    n, centred = len(fitted), fitted - fitted.mean(0)
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    expected = ((rows - fitted.mean(0)) @ directions / np.sqrt(variances))[:, ::-1][:, :4]
    got = np.array([r.white.coordinates for r in found])
    assert [r.id for r in found] == list(range(len(rows)))
    assert np.allclose(got * np.sign(got[0]), expected * np.sign(expected[0]), atol=1e-8)
    assert np.allclose(found[0].white.explained, variances[::-1][:4] / variances.sum())
    assert [r.white.deviation for r in found] == ((n * rows - fitted.sum(0)) ** 2).sum(1).tolist()
    assert {r.white.fitted for r in found} == {n} and found[0].white.identity_error < 1e-9


def test_vectors_without_variance_have_no_coordinates(spark):
    table = spark.createDataFrame([(1, [3, 4]), (2, [3, 4]), (3, []), (4, None), (5, [1]), (6, [2])], "id int, x array<bigint>")
    found = {r.id: r.white for r in whiten(table, "x", components=4).collect()}
    assert {k: len(w.coordinates) for k, w in found.items()} == {1: 0, 2: 0, 3: 0, 5: 1, 6: 1}
    assert {abs(round(found[k].coordinates[0], 9)) for k in (5, 6)} == {1}
    assert whiten(table.limit(0), "x", components=4).count() == 0
