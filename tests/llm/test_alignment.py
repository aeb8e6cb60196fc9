"""Aligned ids of two tokenizers against a plain comparison of byte ranges, on made-up texts with odd ones among them."""

import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from funnelworks.llm import alignment
from funnelworks.llm.tokens import tokenizer_path

TEXTS = ["Plain words, and a few more words.", "plain words", "  two  blanks \n\n and\tlines ", "naïve café 北京 🙂🙂 ½", "a▁b", "ﬁ <|endoftext|> </s> <0x41>",
         "x" * 5000 + " y", "", None, "Plain words, and a few more words.", " ", "\n", "é combining", "1234567 89.5%"]


def by_ranges(a, b, piece_names, text):
    """The groups' ids, from each token's byte range."""
    def ranges(pieces):
        end, out = 0, []
        for i, piece in pieces:
            end += len(piece)
            out.append((i, end))
        return out

    signs = alignment.byte_of_sign()
    ids = a.encode(" " + text, add_special_tokens=False).ids
    left = [(i, bytes(signs[s] for s in a.id_to_token(i))) for i in ids]
    right = [(i, bytes([int(p[3:5], 16)]) if len(p) == 6 and p.startswith("<0x") else p.replace("▁", " ").encode())
             for i, p in ((i, piece_names(i)) for i in b.encode(text))]
    whole = (" " + text).encode()
    if any(b"".join(p for _, p in side) != whole for side in (left, right)):
        return []
    left, right = ranges(left), ranges(right)
    common = sorted({e for _, e in left} & {e for _, e in right})
    return [([i for i, e in left if s < e <= t], [i for i, e in right if s < e <= t]) for s, t in zip([0, *common], common)]


def test_against_byte_ranges(spark):
    rng = random.Random(5)
    words = ["order", "Order", "café", "don't", "3.5", "über", "x|y", "prefixes", "...", "Ω"]
    texts = TEXTS + [rng.choice([" ", "\n", ""]).join(rng.choices(words, k=60)) for _ in range(12)]
    rows = [(k % 20 if k % 9 else None, t, "clash") for k, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, links string").repartition(3)
    paths = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    a, b = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    aligned = alignment.align_tokenizers(documents, *paths).checkpoint()
    got = Counter(tuple(r) for r in alignment.with_link_counts(aligned, b.get_piece_size()).collect())
    groups = [by_ranges(a, b, b.id_to_piece, t) if t else [] for t in texts]
    counts = Counter((x[-1], y[-1]) for g in groups for x, y in g)
    highest = Counter()
    for (_, y), n in counts.items():
        highest[y] = max(highest[y], n)
    want = Counter()
    for (doc_id, *_), found in zip(rows, groups):
        pairs = [(x[-1], y[-1]) for x, y in found]
        want[doc_id, sum(len(x) for x, _ in found), sum(len(y) for _, y in found), len(found),
             ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in found),
             sum(counts[p] == highest[p[1]] for p in pairs), sum(counts[p] for p in pairs)] += 1
    assert got == want
    assert sum(len(g) > 0 for g in groups) > 15


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    aligned = alignment.align_tokenizers(none, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
    assert alignment.with_link_counts(aligned, 32000).collect() == []


def test_links_are_counted_once_and_not_in_python(spark, capsys):
    """Any number of links may be in a batch of rows, so Python workers get only the links of one block at a time."""
    documents = spark.createDataFrame([(k, "some words " * (k % 5)) for k in range(50)], "doc_id long, text string")
    paths = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    counted = alignment.with_link_counts(alignment.align_tokenizers(documents, *paths).checkpoint(), 32000)
    assert len(counted.collect()) == 50
    capsys.readouterr()
    counted.explain()
    plan = capsys.readouterr().out.split("Initial Plan")[0]
    assert "MapInArrow" not in plan
    assert plan.count("Generate explode") == 1


def test_documents_without_tokens(spark):
    documents = spark.createDataFrame([(1, None), (2, ""), (3, None)], "doc_id long, text string")
    aligned = alignment.align_tokenizers(documents, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
    rows = alignment.with_link_counts(aligned.checkpoint(), 32000).collect()
    assert sorted(map(tuple, rows)) == [(k, 0, 0, 0, "", 0, 0) for k in (1, 2, 3)]
