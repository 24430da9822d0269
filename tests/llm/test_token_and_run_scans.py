"""License wording, repeated runs and aligned tokens against plain versions, on small rows that the tests make up."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fieldcure.llm import license_scan, periodic_runs, token_alignment
from fieldcure.llm.license_templates import MENTIONS, TEXTS

DOCS = "doc_id long, text string, n_words string, runs string, block string"


def documents(spark, texts):
    """Rows with clashing extra columns; the last row comes twice and one row has no id."""
    rows = [(n if n != 1 else None, t, "x", "x", "x") for n, t in enumerate(texts)]
    return spark.createDataFrame([*rows, *rows[-1:]], DOCS)


def license_mentions(text):
    """The columns that follow from naming a license, one word at a time."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, label) for phrase, label in MENTIONS.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
    places = [i for i, _ in found]
    return len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({label for _, label in found}))


def test_license_mentions_match_a_plain_search(spark, tmp_path):
    pick = random.Random(1)
    parts = ["GNU", "General", "public", "LICENSE", "mit", "License,", "apache", "cc", "by", "é", "-", "x", "BY-NC"]
    texts = [" ".join(pick.choice(parts) for _ in range(60)) for _ in range(60)] + ["MIT LICENSE mit-license", "", None, "mit Kicense"]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    found = license_scan.document_licenses(spark, str(tmp_path)).collect()
    expected = [license_mentions(t) for t in [*texts, texts[-1]]]
    assert Counter((r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in found) == Counter(expected)
    assert all(set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in found)


def test_templates_allow_for_optional_and_free_wording_only():
    template = license_scan.Template("text", "x", "One two [three [or four]] {2} five [six]")
    words = "one two three or four any thing five six end".split()
    for left_out in ([], [3, 4], [2, 3, 4], [5], [5, 6], [8], [2, 3, 4, 5, 6, 8]):
        some = [w.encode() for n, w in enumerate(words) if n not in left_out]
        assert template.match([b"so", *some], 1) == len(some)
    for wrong in ("one two three or any thing more five", "one two a b c five", "one three five", "one two", "two five"):
        assert template.match(wrong.encode().split(), 0) is None
    for markup in ("[a] b", "a [b", "a] b", "{3} a", ""):
        with pytest.raises(ValueError):
            license_scan.Template("text", "x", markup)


def test_whole_license_texts_are_accepted_and_changed_ones_are_not(spark):
    texts = [re.sub(r"\{\d+\}", "Some Holder", re.sub(r"\[[^]]*\]", "", t)) for _, t in TEXTS]
    changed = [" ".join(w for n, w in enumerate(t.split()) if n != 12) for t in texts]
    found = license_scan.find_licenses(spark.createDataFrame(list(enumerate(["before " + t + " after" for t in texts] + changed)), "doc_id long, text string"))
    held = {r.doc_id: {m.label for m in r.matches if m.kind == "text"} for r in found.collect()}
    assert [held[n] for n in range(len(texts))] == [{label} for label, _ in TEXTS]
    assert not any(held[n] for n in range(len(texts), 2 * len(texts)))
    assert license_scan.find_licenses(documents(spark, ["mit license"]), []).first().matches == []


def plain_runs(words, length=6, exponent=4):
    """All runs by comparing each word with the one a period earlier."""
    found = {}
    for period in range(1, len(words) // exponent + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(length, exponent * period):
                    found.setdefault((start, i - start), period)
                start = i - period + 1
    return sorted((s, n, p) for (s, n), p in found.items() if smallest_period(words[s:s + n]) == p)


def smallest_period(words):
    return next(p for p in range(1, len(words) + 1) if words[p:] == words[:-p])


def made_up_words(pick, size):
    """Letters in which short pieces repeat often."""
    out = []
    while len(out) < size:
        piece = [pick.choice("abc") for _ in range(pick.randint(1, 6))]
        out += piece * pick.choice([1, 1, 2, 4, 7]) + [pick.choice("abcd")] * pick.randint(0, 2)
    return out[:size]


def test_runs_match_a_plain_search():
    pick = random.Random(2)
    for _ in range(400):
        words = made_up_words(pick, pick.randint(0, 90))
        assert periodic_runs.find_runs(words) == plain_runs(words)
        assert periodic_runs.find_runs(words, 4, 2) == plain_runs(words, 4, 2)
    assert periodic_runs.find_runs(["a"] * 5000) == [(0, 5000, 1)]


def test_collapsed_texts_and_their_digests(spark):
    pick = random.Random(3)
    texts = [" ".join(made_up_words(pick, pick.randint(1, 120))) for _ in range(40)] + ["a b \tc", "", None, "no no no no no no"]
    docs = documents(spark, texts)
    expected = []
    for text in [*texts, texts[-1]]:
        words = (text or "").encode().split()
        runs = plain_runs(words)
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        kept = [w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs)]
        expected.append((len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2], hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest(),
                         hashlib.sha256(b" ".join(kept)).hexdigest()))
    assert Counter(tuple(r)[1:] for r in periodic_runs.run_digests(docs).collect()) == Counter(expected)
    assert periodic_runs.run_digests(docs.limit(0)).count() == 0


def plain_alignment(texts):
    """The token links' columns with whole texts encoded at once and every pair of tokens compared."""
    folder = os.environ["TOKENIZER_DIR"]
    left = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    left.encode_special_tokens = True
    right = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    out, held = [], defaultdict(int)
    for text in texts:
        a, ids, whole = left.encode(" " + (text or ""), add_special_tokens=False), right.encode(text or ""), " " + (text or "")
        spelt = b"".join(bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in map(right.id_to_piece, ids))
        if not text or spelt != whole.encode():
            out.append(None)
            continue
        bounds = []
        # A byte-level token has one character for each byte.
        for lengths in ([len(left.id_to_token(i)) for i in a.ids], [1 if re.fullmatch("<0x..>", p) else len(p.replace("▁", " ").encode()) for p in map(right.id_to_piece, ids)]):
            ends = list(accumulate(lengths))
            bounds.append([(e - n, e) for e, n in zip(ends, lengths, strict=True)])
        links = [(a.ids[i], ids[j]) for i, (s, e) in enumerate(bounds[0]) for j, (t, f) in enumerate(bounds[1]) if s < f and t < e]
        for pair in set(links):
            held[pair] += 1
        groups, i, j = [], 0, 0
        for end in sorted({e for _, e in bounds[0]} & {e for _, e in bounds[1]}):
            k, m = (next(n for n, (_, e) in enumerate(ends) if e == end) + 1 for ends in bounds)
            groups.append(",".join(map(str, a.ids[i:k])) + "|" + ",".join(map(str, ids[j:m])))
            i, j = k, m
        out.append((len(a.ids), len(ids), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(n, most[a])
    return [(0, 0, 0, 0, 0, 0, "") if r is None else (*r[:3], len(r[3]), sum(held[p] == most[p[0]] for p in r[3]), sum(held[p] for p in r[3]), r[4]) for r in out]


def test_aligned_tokens_match_whole_texts(spark, tmp_path):
    pick = random.Random(4)
    parts = ["the", "The", "ing", " ", "  ", "   ", "\n", "\t", "é", "'s", "12", "!", "▁", "👍🏽", "<|endoftext|>", "</s>", "<0x41>", " ", "\x1c", "的", " a", " tion", "İ", "\x00"]
    texts = ["".join(pick.choice(parts[:size]) for _ in range(pick.randint(1, 60))) for size in (6, 12, 24) for _ in range(60)]
    texts += [" ", "", None, "x" * 300, " x", "the end of the line and the beginning of another one"]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    found = token_alignment.token_links(spark, str(tmp_path)).collect()
    assert Counter(tuple(r)[1:] for r in found) == Counter(plain_alignment([*texts, texts[-1]]))
