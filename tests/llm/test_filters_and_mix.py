"""URL verdicts, benchmark passages and source mixes on small made-up rows."""

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from staywise.llm import decontamination
from staywise.llm.decontamination import benchmark_hits, drop_contaminated
from staywise.llm.mixing import block_slots, mix_sources, square_root_weights, whole_shares
from staywise.llm.url_filters import UrlRule, judge_urls

RULES = [UrlRule("com", "/", "allow"), UrlRule("example.com", "/en/", "block"), UrlRule("net", "/es/", "block")]


def test_longest_listed_rule_decides(spark):
    urls = {
        "http://a.com/x": ("a.com", "/x", "com/", "allow"),
        "HTTPS://Sub.Example.COM/en/1?q=/": ("sub.example.com", "/en/1", "example.com/en/", "block"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://a.com": ("a.com", "", None, "allow"),
        "http://x.net/es/#t": ("x.net", "/es/", "net/es/", "block"),
        "no host": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = judge_urls(pages, RULES, min_confidence=1.0)
    assert {r.page_id: (r.host, r.path, r.rule) for r in found.collect()} == {i: v[:3] for i, v in enumerate(urls.values())}
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_mined_rules_judge_unlisted_hosts(spark):
    urls = [f"http://h{i}.net/es/spam/{i}" for i in range(40)] + [f"http://h{i}.com/news/{i}" for i in range(40)]
    pages = spark.createDataFrame(list(enumerate([*urls, "http://new.org/spam/7", "http://new.org/news/7"])), "page_id long, url string")
    verdicts = {r.page_id: r.verdict for r in judge_urls(pages, RULES, min_support=0.1).collect()}
    assert (verdicts[80], verdicts[81]) == ("block", "allow")


@pytest.mark.parametrize("part_chars", [1_000_000, 120])
def test_benchmark_hits_equal_direct_search(spark, monkeypatch, part_chars):
    monkeypatch.setattr(decontamination, "PART_CHARS", part_chars)
    rng = random.Random(2)
    item = lambda n: " ".join(rng.choice(["Ab", "é1", "c", "日本"]) for _ in range(n))
    items = [("b", item(9)), ("a", item(5)), ("c", item(2)), ("d", ""), ("e", None), (None, item(7)), ("a2", item(6))]
    docs = [(i, ", ".join([item(rng.randrange(12)), rng.choice(items)[1] or "", item(4)])) for i in range(60)] + [(90, None), (91, ""), (92, "!!")]
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    spans = lambda text: [(m.start(), m.end()) for m in pattern.finditer(text)]
    found = spark.createDataFrame(docs, "doc_id long, text string").select("doc_id", "text", benchmark_hits(F.col("text"), spark.createDataFrame(items, "item_id string, text string"), 5).alias("f"))
    for row in found.collect():
        text = (row.text or "").translate({c: c + 32 for c in range(65, 91)})
        at, hits, ids = spans(text), set(), set()
        words = [text[a:b] for a, b in at]
        for name, said in items:
            own = pattern.findall((said or "").translate({c: c + 32 for c in range(65, 91)}))
            for k in range(max(1, len(own) - 4) if own else 0):
                window = own[k : k + 5]
                for j in range(len(words) - len(window) + 1):
                    if words[j : j + len(window)] == window:
                        hits.update(range(j, j + len(window)))
                        ids.add(name)
        assert row.f.n_words == len(words)
        assert [tuple(h) for h in row.f.hits] == [(k, *at[k]) for k in sorted(hits)]
        assert row.f.items == sorted(ids - {None})


def test_documents_without_benchmark_text_stay(spark):
    docs = spark.createDataFrame([(1, "x a b c d e y", 1), (2, "a b c d", 2), (3, None, 3)], "doc_id long, text string, hits int")
    items = spark.createDataFrame([("q", "A b c, d e")], "item_id string, text string")
    assert sorted(r.doc_id for r in drop_contaminated(docs, items, 5).collect()) == [2, 3]
    assert drop_contaminated(docs, items.limit(0), 5).count() == 3


@pytest.mark.parametrize("weights", [[1], [1, 1], [5, 3, 2], [0.7, 0.2, 0.05, 0.05], [100, 1, 1, 1, 1]])
def test_sources_stay_within_one_block_of_their_share(weights):
    shares = whole_shares(weights, 1000)
    slots = block_slots(shares)
    assert sorted(s for own in slots for s in own) == list(range(1000))
    for share, own in zip(shares, slots):
        placed = 0
        for slot in range(1000):
            placed += slot in set(own[placed : placed + 1])
            assert abs(placed - (slot + 1) * share / 1000) < 1


def test_mix_keeps_all_rows_in_order(spark):
    rows = [(i, "x" * (i % 7 * 10), None if i % 5 == 0 else "big" if i % 2 else "small", i) for i in range(500)] + [(900, None, "unlisted", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, chars int")
    mixed = mix_sources(docs, square_root_weights(docs.filter("doc_id < 900")), block_chars=200, slots=10)
    found = mixed.collect()
    assert sorted(tuple(r)[:4] for r in found if r.source and r.doc_id < 900) == sorted(r for r in rows if r[2] and r[0] < 900)
    assert len(found) == 501 and found[-1].mix_slot is None and found[-1].doc_id == 900
    order = [(r.mix_slot, r.mix_place) for r in found[:-1]]
    assert order == sorted(order)
    assert mix_sources(docs.limit(0), {}).count() == 0


def test_more_sources_than_slots_share_what_is_due_to_them(spark):
    rows = [(i, "x" * 99, f"small{i}") for i in range(300)] + [(i, "x" * 99, "big") for i in range(300, 700)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = {source: 150.0 if source == "big" else 1.0 for _, _, source in rows}
    found = mix_sources(docs, weights, block_chars=1000, slots=40).collect()
    assert sorted(tuple(r)[:3] for r in found) == sorted(rows)
    assert [(r.mix_slot, r.mix_place) for r in found] == sorted((r.mix_slot, r.mix_place) for r in found)
    begun = [r.source == "big" for r in found if r.mix_slot < 20]
    assert 60 <= sum(begun) <= 80 and 90 <= len(begun) - sum(begun) <= 170
    assert mix_sources(docs, square_root_weights(docs), slots=40).count() == 700


@pytest.mark.parametrize("sources", [1, 40, 701, 5000])
def test_sources_keep_to_their_weights_over_many_rounds(spark, sources):
    """One source is due three in ten blocks, and the others share the rest unevenly."""
    weights = {"big": 0.3 * sources} | {f"s{k}": 0.7 * (0.5 + (k % 11) / 10) for k in range(sources)}
    total, chars, size = sum(weights.values()), 300_000, 99
    rows = [(source, k) for source, weight in weights.items() for k in range(math.ceil(1.3 * chars * weight / total / (size + 1)) + 1)]
    docs = spark.createDataFrame([(i, "x" * size, source) for i, (source, _) in enumerate(rows)], "doc_id long, text string, source string")
    block = 1_000
    order = [r.source for r in mix_sources(docs, weights, block_chars=block, slots=100).select("source").collect()]
    placed = 0
    for at, source in enumerate(order[: chars // (size + 1)], 1):
        placed += source == "big"
        assert abs(placed - at * weights["big"] / total) * (size + 1) < 2 * block + 0.01 * at * (size + 1)


def test_fields_that_all_urls_share_are_mined_as_one(spark):
    """Thirty fields would have a thousand million combinations."""
    fields = "&".join(f"f{k}=1" for k in range(30))
    rows = [(i, f"https://h{i % 40}.com/{'bad' if i % 4 == 0 else 'good'}/{i}?{fields}") for i in range(4_000)]
    rules = [UrlRule(f"h{k}.com", "/bad/", "block") for k in range(20)] + [UrlRule(f"h{k}.com", "/", "allow") for k in range(20)]
    found = judge_urls(spark.createDataFrame(rows + rows[:9], "page_id long, url string"), rules).collect()
    assert len(found) == 4_009 and all(r.verdict == ("block" if r.page_id % 4 == 0 else "allow") for r in found)
