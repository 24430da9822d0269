"""Whole results over a folder of documents against plain Python versions, and the corpus pipeline end to end."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fieldcure.llm import bpe, decontaminate, repeated_passages, suffix_dedup

ITEM = "which river runs past the old mill and feeds the northern lake"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def made_up_texts() -> list[str | None]:
    """Invented prose with shared passages, an exact copy, a benchmark item in other case, and empty texts."""
    pick = random.Random(5)
    vocabulary = ["".join(pick.choices("aeioubdklmnrst", k=pick.randint(2, 9))) for _ in range(400)] + ["é", "Ünd", "x,", "(y)"]

    def prose(n):
        return " ".join(pick.choices(vocabulary, k=n))

    shared = prose(60)
    texts = [prose(pick.randint(1, 150)) for _ in range(20)]
    texts += [f"{prose(20)}\n{shared} {prose(5)}", f"{shared}\t{prose(30)}", f"{prose(9)} {shared} {shared}", texts[3], prose(40) + " " + ITEM.upper() + "?"]
    return [*texts, "", None, " \n", "word " * 90]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("documents"))
    rows = [(n, t, "en", "web", len(t or "")) for n, t in enumerate(made_up_texts())]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(7, ITEM), (12, "Old MILL and"), (3, None), (4, "?")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def rows_of(df, *columns):
    return {r[0]: tuple(r)[1:] for r in df.select("doc_id", *columns).collect()}


def digest(data: str | bytes) -> str:
    return sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def test_benchmark_passages(spark, folder):
    items = {7: ITEM.split(), 12: ["old", "mill", "and"]}
    want = {}
    for n, text in enumerate(made_up_texts()):
        words, hit, found = WORD.findall((text or "").lower()), set(), set()
        for item, of_item in items.items():
            size = min(10, len(of_item))
            windows = [of_item[i:i + size] for i in range(len(of_item) - size + 1)]
            for i in range(len(words)):
                if words[i:i + size] in windows:
                    hit.update(range(i, i + size))
                    found.add(str(item))
        want[n] = (len(words), len(hit), len(found), digest(",".join(sorted(found))), bool(hit))
    assert any(w[4] for w in want.values())
    assert rows_of(decontaminate.benchmark_leaks(spark, folder), "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == want


def test_repeated_passages(spark, folder):
    texts = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in made_up_texts()]
    seen = Counter(tuple(w[i:i + 35]) for w in texts for i in range(len(w) - 34))
    want = {}
    for n, w in enumerate(texts):
        gone = {k for i in range(len(w) - 34) if seen[tuple(w[i:i + 35])] > 1 for k in range(i, i + 35)}
        want[n] = (len(w), len(gone), digest(" ".join(x for i, x in enumerate(w) if i not in gone)))
    assert sum(w[1] for w in want.values()) > 200
    assert rows_of(repeated_passages.trimmed_digests(spark, folder), "n_words", "n_removed", "kept_sha256") == want


def test_text_seen_earlier(spark, folder):
    seen, want = set(), {}
    for n, text in enumerate(made_up_texts()):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 2, dtype=np.int8)
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i + 1:i + 101] = 1
            seen.add(data[i:i + 100])
        kept = bytes(b for b, g in zip(data, gone[1:], strict=False) if not g)
        want[n] = (len(data), int(gone.sum()), int((np.diff(gone) == 1).sum()), digest(kept))
    assert rows_of(suffix_dedup.unseen_digests(spark, folder), "n_bytes", "n_removed", "n_spans", "kept_sha256") == want


def test_token_ids(spark, folder):
    plain, want = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), {}
    plain.no_truncation()
    plain.no_padding()
    for n, text in enumerate(made_up_texts()):
        ids = plain.encode(text or "", add_special_tokens=False).ids
        want[n] = (len(ids), digest(np.array(ids, dtype="<u4").tobytes()), digest(plain.decode(ids, skip_special_tokens=False)))
    assert rows_of(bpe.token_digests(spark, folder), "n_tokens", "ids_sha256", "decoded_sha256") == want


def test_pipeline_from_documents_to_tokens(spark, folder):
    """The copy (23), the text with a benchmark item (24) and texts without letters (25 to 27) go; the others stay."""
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(found) == {*range(23), 28}
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert list(np.frombuffer(found[0].ids, dtype="<u4")) == plain.encode(made_up_texts()[0], add_special_tokens=False).ids
