"""SimHash near-duplicates against brute force."""

import random

import numpy as np
import pyarrow as pa
import xxhash

from funnelworks.llm import simhash


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    """Smallest reachable index by links of at most three bits."""
    label = list(range(len(prints)))

    def root(k):
        while label[k] != k:
            k = label[k]
        return k
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                x, y = root(a), root(b)
                label[max(x, y)] = min(x, y)
    return [root(k) for k in range(len(prints))]


def linked(prints):
    """Components through the keys alone, without Spark."""
    batch = pa.RecordBatch.from_arrays([pa.array(np.array(prints, np.uint64).view(np.int64))], names=["fingerprint"])
    rows = [np.stack([b.column(k).to_numpy().view(np.uint64) for k in (0, 1)], 1) for b in simhash._variants([batch])]
    rows = np.concatenate(rows)
    rows = rows[np.argsort(rows[:, 0], kind="stable")]
    batches = [pa.RecordBatch.from_arrays([pa.array(r[:, k].copy().view(np.int64)) for k in (0, 1)], names=["key", "fingerprint"])
               for r in np.array_split(rows, 37)]
    at, label = {p: k for k, p in enumerate(prints)}, list(range(len(prints)))

    def root(k):
        while label[k] != k:
            k = label[k]
        return k
    for b in simhash._meet(batches):
        for a, c in zip(*(b.column(k).to_numpy().view(np.uint64).tolist() for k in (0, 1))):
            assert (a ^ c).bit_count() <= 3
            x, y = root(at[a]), root(at[c])
            label[max(x, y)] = min(x, y)
    return [root(k) for k in range(len(prints))]


def test_links_join_what_all_pairs_would():
    rng = random.Random(5)
    for width, n in ((64, 300), (12, 250), (9, 300)):
        base, bits = rng.getrandbits(64), rng.sample(range(64), width)
        prints = {base}
        while len(prints) < n:
            p = base if rng.random() < 0.5 else rng.choice(sorted(prints))
            for b in rng.sample(bits, rng.randint(1, 5)):
                p ^= 1 << b
            prints.add(p)
        prints = sorted(prints)
        assert linked(prints) == components(prints)


def test_links_three_bits_apart_within_one_part():
    # Words of a code with distance three in the lowest part, so many that they share their key.
    chosen = []
    for v in range(1 << 14):
        if len(chosen) < 80 and all((v ^ c).bit_count() >= 3 for c in chosen):
            chosen.append(v)
    assert linked(chosen) == components(chosen)


def test_every_spread_of_three_differences_meets():
    rng = random.Random(7)
    for crowd in (0, 60):
        for spread in ((a, b, 3 - a - b) for a in range(4) for b in range(4 - a)):
            one = rng.getrandbits(64)
            other = one
            for n, (width, end) in zip(spread, simhash.PARTS):
                for b in rng.sample(range(end - width, end), n):
                    other ^= 1 << b
            # A crowd around one of them makes their keys too full for pairs.
            near = {one ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for _ in range(crowd)}
            prints = sorted({one, other} | near)
            assert linked(prints) == components(prints)


def test_keys_per_fingerprint():
    """One flip of either side finds most pairs; the rest needs few more keys."""
    prints = np.array([0, (1 << 64) - 1, 0x5555555555555555], np.uint64)
    rows = [k for b in simhash._variants([pa.RecordBatch.from_arrays([pa.array(prints.view(np.int64))], names=["fingerprint"])])
            for k in b.column("fingerprint").to_numpy().view(np.uint64).tolist()]
    assert [rows.count(int(p)) for p in prints] == [45, 87, 66]


def test_documents(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choice("red green blue Grey black".split()) for _ in range(40)) for _ in range(12)]
    texts += [texts[0] + " red", texts[1].upper(), texts[2], None, "", " \t\n", "one", "one two", "É one two"]
    rows = [(len(texts) - k, t, "x") for k, t in enumerate(texts)] + [(None, texts[3], "y"), (None, "only here at all", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = {(r.doc_id, r.fingerprint & (1 << 64) - 1, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    prints = [plain_fingerprint(r[1]) for r in rows]
    label, want = components(prints), set()
    for k, r in enumerate(rows):
        ids = [rows[j][0] for j in range(len(rows)) if label[j] == label[k] and rows[j][0] is not None]
        want.add((r[0], prints[k], min(ids, default=None)))
    assert got == want
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {c for _, _, c in want if c} | {None}
    assert simhash.near_duplicates(docs.where("false")).count() == 0


def test_rows_that_share_an_id_are_judged_each_on_its_own(spark):
    words = "one two three four five six seven eight nine ten".split()
    clean, other, copy = " ".join(words * 3), " ".join(words[::-1] * 3), " ".join(words[::2] * 5)
    rows = [(1, copy), (2, copy), (2, clean), (3, other), (3, other), (None, "alone here it is"), (None, "alone here it is")]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, copy), (2, clean), (3, other), (None, "alone here it is")], key=str)
