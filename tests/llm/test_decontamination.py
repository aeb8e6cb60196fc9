"""Benchmark passages in documents against a plain search, on made-up texts with odd ones among them."""

import random
import re
from collections import Counter

import pytest

from funnelworks.llm import decontamination

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def search(text, items, length=10):
    found, hit, names = words(text), set(), set()
    for item, item_text in items:
        w = words(item_text)
        size = min(len(w), length)
        for k in range(len(w) - size + 1 if w else 0):
            for place in range(len(found) - size + 1):
                if found[place:place + size] == w[k:k + size]:
                    hit |= set(range(place, place + size))
                    names |= {str(item)} if item is not None else set()
    return sorted(hit), sorted(names)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    vocabulary = ["tea", "Tea", "Élan", "élan", "x1", "münchen", "of", "the", "a", "sum"]
    items = [(k, " ".join(rng.choices(vocabulary, k=rng.choice([12, 15, 30])))) for k in range(12)]
    items += [(2, "again of item two: sum, sum, sum"), (100, "short one"), (101, "Single"), (102, None), (103, " .. "), (None, "no name at all"), (100, "short one")]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 80))) for _ in range(20)]
    texts += ["Before it. " + re.sub("[a-z]", lambda m: m.group().upper(), items[k][1].replace(" ", ", ")) + "; after." for k in range(6)]
    texts += [None, "", "...", "SINGLE", "(short-one) no name at all!", "Short. One?", "Short. One?", "tea " * 3000]
    return [(k % 30 if k % 8 else None, t, "clash") for k, t in enumerate(texts)] + [(1, texts[1], "clash")], items


@pytest.fixture(scope="module")
def tables(spark, rows):
    return (spark.createDataFrame(rows[0], "doc_id long, text string, items string").repartition(3),
            spark.createDataFrame(rows[1], "item_id long, text string"))


@pytest.mark.parametrize("sent_to_all", [0, 1_000_000])
def test_against_a_plain_search(tables, rows, monkeypatch, sent_to_all):
    monkeypatch.setattr(decontamination, "SENT_TO_ALL", sent_to_all)
    got = Counter((r.doc_id, r.text, tuple(r.hit_words), tuple(r["items"])) for r in decontamination.find_contamination(*tables).collect())
    assert got == Counter((d, t, *map(tuple, search(t, rows[1]))) for d, t, _ in rows[0])
    assert sum(bool(k[2]) for k in got) > 8


def test_passages_go_and_clean_texts_stay(tables, rows):
    got = Counter((r.doc_id, tuple(words(r.text))) for r in decontamination.remove_passages(*tables).collect())
    want = Counter()
    for doc_id, text, _ in rows[0]:
        hit = set(search(text, rows[1])[0])
        want[doc_id, tuple(w for k, w in enumerate(words(text)) if k not in hit)] += 1
    assert got == want
    kept = decontamination.drop_contaminated(*tables)
    assert kept.columns == tables[0].columns
    assert Counter(r.text for r in kept.collect()) == Counter(t for _, t, _ in rows[0] if not search(t, rows[1])[0])


def test_empty_tables(tables):
    assert decontamination.find_contamination(tables[0].limit(0), tables[1]).count() == 0
    assert decontamination.find_contamination(tables[0], tables[1].limit(0)).where("size(hit_words) > 0").count() == 0
