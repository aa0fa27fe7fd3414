"""Tokenizer alignment, spelling variants and benchmark passages against brute force.

All texts are made up for the tests, with NULL, empty and blank ones, repeats, odd
white space and long words.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.test_corpus_operators import WORDS, made_up_texts
from tollbook.llm import alignment, decontamination, queries, repeats, spelling
from tollbook.llm.byte_bpe import byte_names
from tollbook.llm.sparse import from_entries, product


def test_sparse_product_agrees_with_dense():
    rng = np.random.default_rng(1)
    left, right = rng.integers(0, 3, (7, 5)), rng.integers(0, 3, (5, 9))
    sparse = [from_entries(*np.nonzero(m), m[np.nonzero(m)], len(m)) for m in (left, right)]
    found = product(*sparse)
    dense = np.zeros((7, 9), dtype=int)
    dense[found.row_of, found.columns] = found.values
    assert (dense == left @ right).all()
    assert (found.times(np.arange(9)) == left @ right @ np.arange(9)).all()


def aligned_by_hand(texts: dict[int, str]) -> dict[int, tuple]:
    folder = Path(os.environ["TOKENIZER_DIR"])
    a_model = Tokenizer.from_file(str(folder / "byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = SentencePieceProcessor(model_file=str(folder / "piece_bpe_32k.model"))
    names = byte_names()

    def b_bytes(token: int) -> bytes:
        piece = b_model.id_to_piece(token)
        return bytes([int(piece[3:5], 16)]) if b_model.is_byte(token) else piece.replace("▁", " ").encode()

    groups_of: dict[int, list] = {}
    for doc_id, text in texts.items():
        a = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
        sides = [(t, bytes(names[c] for c in a_model.id_to_token(t))) for t in a], [(t, b_bytes(t)) for t in b_model.encode(text)]
        if any(b"".join(raw for _, raw in side) != (" " + text).encode() for side in sides):
            sides = [], []
        ends = [dict(zip(np.cumsum([len(raw) for _, raw in side]).tolist(), range(1, len(side) + 1), strict=True)) for side in sides]
        cuts = [(ends[0][end], ends[1][end]) for end in sorted(ends[0].keys() & ends[1].keys())]
        groups_of[doc_id] = [
            ([t for t, _ in sides[0][a0:a1]], [t for t, _ in sides[1][b0:b1]]) for (a0, b0), (a1, b1) in zip([(0, 0), *cuts], cuts, strict=False)
        ]
    links = {i: [(a, b) for x, y in groups for a in x for b in y] for i, groups in groups_of.items()}
    count = Counter(link for found in links.values() for link in set(found))
    best: Counter = Counter()
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    result = {}
    for i, groups in groups_of.items():
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        result[i] = (
            *(sum(len(g[side]) for g in groups) for side in (0, 1)),
            len(groups),
            len(links[i]),
            sum(count[link] == best[link[0]] for link in links[i]),
            sum(count[link] for link in links[i]),
            hashlib.sha256(text.encode()).hexdigest() if groups else "",
        )
    return result


@pytest.mark.parametrize("block_chars", [alignment.BLOCK_CHARS, 500])
def test_alignment_agrees_with_brute_force(spark, monkeypatch, block_chars):
    monkeypatch.setattr(alignment, "BLOCK_CHARS", block_chars)
    folder = Path(os.environ["TOKENIZER_DIR"])
    models = queries.tokenizer_file("byte_bpe_50k.json"), (folder / "piece_bpe_32k.model").read_bytes()
    texts = [*made_up_texts(), "a▁b", " two  spaces ", "end "]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, pair string").repartition(3)
    rows = alignment.aligned_documents(docs, *models).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == aligned_by_hand({i: t or "" for i, t in enumerate(texts)})
    assert alignment.aligned_documents(docs.where("false"), *models).count() == 0


def one_edit(word: str, letters: str) -> set[str]:
    cuts = range(len(word) + 1)
    changed = {word[:i] + word[i + 1 :] for i in cuts[:-1]}
    changed |= {word[:i] + c + word[i + skip :] for skip in (0, 1) for i in cuts for c in letters}
    return changed - {word}


@pytest.mark.parametrize("group_words", [spelling.GROUP_WORDS, 7])
def test_spelling_variants_agree_with_brute_force(spark, monkeypatch, group_words):
    """Words of few letters have many neighbours; small groups are cut into parts."""
    monkeypatch.setattr(spelling, "GROUP_WORDS", group_words)
    rng = random.Random(4)
    words = ["".join(rng.choices("abé", k=rng.randint(6, 9))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, weights=[1 + 300 * (i % 40 == 0) for i in range(400)], k=300)) for _ in range(60)]
    texts += [None, "", "Résumés, résumés! 12résumés÷", "aaaaaaaab"]
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = Counter({w.replace("R", "r"): counts[w] + (counts["Résumés"] if w == "résumés" else 0) for w in counts if w != "Résumés"})
    known = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: one_edit(w, "abcdefghijklmnopqrstuvwxyzé÷") & known.keys() for w in known}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda w: (-known[w], w), default=None)
        form[word] = best if best and known[best] >= 10 * known[word] else None
    assert any(form.values())

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    docs = spark.createDataFrame([(i % 5, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    rows = spelling.spelling_variants(docs).collect()
    assert {r.word: tuple(r)[1:] for r in rows} == {
        w: (form[w], root(w), known[w], len(near[w]), known.get(form[w])) for w in known
    }
    assert len(rows) == len(known)
    assert spelling.spelling_variants(docs.where("false")).count() == 0


@pytest.mark.parametrize(("block_bytes", "chunk_bytes"), [(decontamination.BLOCK_BYTES, decontamination.CHUNK_BYTES), (300, 90)])
def test_passages_agree_with_brute_force(spark, monkeypatch, block_bytes, chunk_bytes):
    """Items of one word, fewer words than a window, and many; two items share a passage. Small blocks and chunks too."""
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(decontamination, "CHUNK_BYTES", chunk_bytes)
    rng = random.Random(9)

    def prose(n):
        return " ".join(rng.choices(WORDS, k=n))

    shared = prose(14)
    items = [(1, prose(25)), (2, "Lone"), (3, "three short words"), (4, f"{prose(5)} {shared}"), (5, shared), (6, " .,"), (7, None), (None, prose(12))]
    by_id = dict(items)
    texts = [
        None, "", "-- ", "LONE", prose(80), f"{prose(9)}, {by_id[1].upper()}!{prose(30)}", by_id[1][: len(by_id[1]) // 2],
        f"{shared}\n{shared} {prose(3)}", f"{prose(4)} three--short\twords lone {by_id[None]}", "three short word", " ".join(by_id[1].split()[:9]),
    ]
    split = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    expected = {}
    for doc_id, text in enumerate(texts):
        words, found = split.findall((text or "").translate(lower)), set()
        marks = ["0"] * len(words)
        for item, item_text in items:
            wanted = split.findall((item_text or "").translate(lower))
            size = min(10, len(wanted))
            windows = {tuple(wanted[i : i + size]) for i in range(len(wanted) - size + 1)} if size else set()
            for at in range(len(words)):
                if tuple(words[at : at + size]) in windows:
                    marks[at : at + size] = "1" * size
                    found.add("" if item is None else str(item))
        expected[doc_id] = ("".join(marks), sorted(found))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, items string")
    table = spark.createDataFrame(items, "item_id long, text string")
    rows = decontamination.mark_passages(docs, table).collect()
    assert {r.doc_id: (r.marks, r["items"]) for r in rows} == expected
    clean = decontamination.mark_passages(docs, table.where("false")).collect()
    assert {r.doc_id: (len(r.marks), r["items"]) for r in clean} == {i: (len(marks), []) for i, (marks, _) in expected.items()}
    assert not any("1" in r.marks for r in clean)
    assert decontamination.mark_passages(docs.where("false"), table).count() == 0


def test_repeats_where_ids_repeat_or_are_missing(spark):
    """Rows that share an id keep their own places; a missing id comes first."""
    rng = random.Random(3)
    one, other = ("".join(rng.choices("abcdefgh ", k=400)) for _ in range(2))
    rows = [(1, one), (2, one), (2, "short"), (None, other + other), (None, "brief"), (3, other), (3, other), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = Counter((r.doc_id, r.n_bytes, r.n_removed) for r in repeats.cut_repeats(docs).collect())
    assert found == Counter(
        [(1, 400, 0), (2, 400, 400), (2, 5, 0), (None, 800, 400), (None, 5, 0), (3, 400, 400), (3, 400, 400), (4, 0, 0)]
    )
    kept = Counter((r.doc_id, r.text) for r in repeats.without_repeats(docs).collect())
    assert kept == Counter([(1, one), (2, ""), (2, "short"), (None, other), (None, "brief"), (3, ""), (3, ""), (4, None)])
