"""Aligned tokens and pair counts against whole texts encoded one by one."""

import os
from collections import Counter, defaultdict

import sentencepiece
import tokenizers

from airq.llm import token_alignment as T
from airq.llm.bpe import byte_alphabet

# Made-up texts: odd white space, special tokens as text, other scripts, emoji, and U+2581,
# which the second vocabulary reads as a space.
TEXTS = [None, "", " ", "The cat sat on the mat.", "The cat  sat\n on the mat. ", "the the the the cat", " cat\t\tcat",
         "<|endoftext|> <s> </s> <0x41> <unk>", "naïve café — Größe 東京都 👩‍👩‍👧 ​ x", "a ▁ b", "a\x00b c\r\n\r\n  d",
         "word " * 3000, "The cat sat on the mat.", "don't won't 1234567 3.14  x 　 y", "x" * 5000]


def by_hand(texts):
    folder = os.environ["TOKENIZER_DIR"]
    a = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letters = byte_alphabet()
    found, holders = [], defaultdict(set)
    for n, text in enumerate(texts):
        whole = (" " + text).encode() if text else b""
        left = a.encode(" " + text, add_special_tokens=False).ids if text else []
        right = b.encode(text) if text else []
        spans = []
        for ids, raw in ((left, lambda i: bytes(letters[c] for c in a.id_to_token(i))),
                         (right, lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
                          else b.id_to_piece(i).replace("▁", " ").encode())):
            at, own = 0, []
            for i in ids:
                own.append((i, at, at := at + len(raw(i))))
            spans.append(own if b"".join(raw(i) for i in ids) == whole else None)
        if None in spans:
            spans = [[], []]
        links, start = Counter(), 0
        for i, s, e in spans[0]:
            while start < len(spans[1]) and spans[1][start][2] <= s:
                start += 1
            for j, s2, _ in spans[1][start:]:
                if s2 >= e:
                    break
                links[i, j] += 1
        ends = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
        groups, k, m = [], 0, 0
        for end in ends:
            parts = ([], [])
            while k < len(spans[0]) and spans[0][k][2] <= end:
                parts[0].append(str(spans[0][k][0])); k += 1
            while m < len(spans[1]) and spans[1][m][2] <= end:
                parts[1].append(str(spans[1][m][0])); m += 1
            groups.append("|".join(map(",".join, parts)))
        found.append((len(spans[0]), len(spans[1]), len(groups), links, ";".join(groups)))
        for pair in links:
            holders[pair].add(n)
    top = defaultdict(int)
    for (i, _), docs in holders.items():
        top[i] = max(top[i], len(docs))
    return [(n_a, n_b, n_groups, links.total(), sum(n for p, n in links.items() if len(holders[p]) == top[p[0]]),
             sum(n * len(holders[p]) for p, n in links.items()), groups) for n_a, n_b, n_groups, links, groups in found]


def aligned(spark, texts, parts=3):
    docs = spark.createDataFrame([(n, t, 0) for n, t in enumerate(texts)], "id long, text string, block int")
    return [tuple(r)[1:] for r in T.align_tokens(docs.repartition(parts), "id", "text").orderBy("doc").collect()]


def test_equals_whole_texts(spark):
    expected = by_hand(TEXTS)
    assert aligned(spark, TEXTS) == expected
    assert expected[3][:4] != (0, 0, 0, 0) and expected[9][:4] == (0, 0, 0, 0)


def test_blocks_add_up(spark, monkeypatch):
    texts = [f"cat {i % 7} sat" for i in range(60)]
    expected = by_hand(texts)
    assert aligned(spark, texts, 1) == expected == aligned(spark, texts, 7)


def test_no_texts(spark):
    assert aligned(spark, []) == []
    assert aligned(spark, [None, ""]) == [(0, 0, 0, 0, 0, 0, "")] * 2
