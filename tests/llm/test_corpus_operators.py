"""The corpus operators against brute force, exact round trips and libraries.

All texts are made up for the tests: NULL, empty and blank ones, repeats, long
words, unusual white space and special strings.
"""

from __future__ import annotations

import base64
import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tollbook.llm import (
    bpe_codec,
    exact_dedup,
    near_dedup,
    packing,
    quality,
    queries,
    rans,
    repeats,
    sharding,
    token_counts,
    token_files,
    toxicity,
)
from tollbook.llm.scratch import fresh_folder
from tollbook.llm.word_ids import WordEncoder

SCHEMA = "doc_id long, text string, lang string, kept string, shard int, n_chars long"
WORDS = [
    "".join(random.Random(i).choice("abcdefghijklmnopé") for _ in range(2 + i % 7)) for i in range(400)
]


def made_up_texts() -> list[str | None]:
    rng = random.Random(7)
    prose = [" ".join(rng.choice(WORDS) for _ in range(n)) for n in (25, 60, 60, 90, 140, 400)]
    edited = prose[4].split()
    edited[70] = "other"
    passage = prose[3]
    return [
        None, "", " \n\t", "one", "two words", *prose, prose[0], prose[0].replace(" ", "  \n"), " ".join(edited),
        prose[1] + "\n" + passage, passage + " " + prose[2], "a" * 5_000, "é" * 300, "x<|endoftext|>y  z\n\n 10 20's",
        "same line\n" * 40, "\x1c odd\x85spaces 　here'll  ",
    ]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with columns whose names clash with results."""
    rows = [(3 * i, text, "en" if i % 3 else None, "x", 9, len(text or "")) for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    return {3 * i: text or "" for i, text in enumerate(made_up_texts())}


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_groups(docs, texts, empty):
    groups = collections.defaultdict(list)
    for doc_id, text in texts.items():
        groups[re.sub("[\x20\x09-\x0d]+", " ", text)].append(doc_id)
    rows = {r.doc_id: r for r in exact_dedup.exact_groups(docs, salts=2).collect()}
    for text, ids in groups.items():
        for doc_id in ids:
            found = rows[doc_id]
            assert (found.keep_id, found.group_size, found.kept) == (min(ids), len(ids), doc_id == min(ids))
            assert found.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert exact_dedup.without_copies(docs).count() == len(groups)
    assert exact_dedup.exact_groups(empty).count() == 0


def test_shards_are_exact_and_repeatable(docs, texts, empty):
    shuffled = sharding.shuffled_into_shards(docs, shards=4, seed=3, block_rows=5)
    rows = shuffled.collect()
    slots = collections.defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    sizes = [len(s) for s in slots.values()]
    assert len(rows) == len(texts) and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    again = sharding.shuffled_into_shards(docs.repartition(7), shards=4, seed=3, block_rows=5)
    assert {(r.doc_id, r.shard, r.slot) for r in rows} == {(r.doc_id, r.shard, r.slot) for r in again.collect()}
    assert sharding.shuffled_into_shards(empty, shards=4).count() == 0


def test_communication_matrix_has_its_margins():
    matrix = sharding.communication_matrix([10, 0, 7, 100], 6, seed=1)
    assert matrix.sum(axis=1).tolist() == [10, 0, 7, 100]
    assert sorted(matrix.sum(axis=0)) == [19, 19, 19, 20, 20, 20]


@pytest.mark.parametrize("size", [0, 1, 63, 5_000, 700_000])
def test_coder_round_trip(size):
    ids = np.minimum(np.random.default_rng(size).zipf(1.3, size), 60_000).astype(np.uint32)
    coder = rans.Coder(rans.scaled_frequencies(np.bincount(ids, minlength=1 << 16)))
    block = coder.encode(ids)
    assert np.array_equal(coder.decode(block), ids)
    if size > 600_000:
        assert np.array_equal(coder.decode(block, checkpoint=2), ids[2 * rans.CHECKPOINT_STEPS * rans.MAX_LANES :])
        with pytest.raises(ValueError):
            coder.decode(block[:-1] + bytes([block[-1] ^ 1]))


@pytest.fixture(scope="module")
def word_ids(texts):
    tokenizer = Tokenizer.from_str(queries.tokenizer_file("word_bpe_49k.json"))
    return {i: [*tokenizer.encode(t, add_special_tokens=False).ids, queries.END_ID] for i, t in texts.items()}


def test_words_are_encoded_as_in_the_whole_text():
    """Letters, marks and accents in made-up order, so that stems and endings meet in every way."""
    source = queries.tokenizer_file("word_bpe_49k.json")
    pool = "aAbBéÉßΣσςİǅ\u0301\ufb1d²½日01,.'’s!%<|> \n\x1c\x85"
    draw = random.Random(3)
    texts = ["".join(draw.choices(pool, k=30)) for _ in range(3000)]
    texts += ["Word, WORD,, don't. 0 00, <|endoftext|>, <|ENDOFTEXT|>.", ""]
    expected = [e.ids for e in Tokenizer.from_str(source).encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in WordEncoder(source).encode(texts)] == expected


def test_frequent_words_are_known_to_the_next_task(monkeypatch):
    encoder = WordEncoder(queries.tokenizer_file("word_bpe_49k.json"))
    texts = ["Some words, SOME été. Été <|endoftext|> <|ENDOFTEXT|>"]
    ids = encoder.encode(texts)
    encoder.forget()
    monkeypatch.setattr(encoder, "_learn", lambda words: pytest.fail(f"{words} were forgotten"))
    assert encoder.encode(texts) == ids


def test_token_files_return_every_document_in_order(spark, docs, empty, word_ids):
    for given, expected in ((docs, word_ids), (empty, {})):
        folder = fresh_folder(spark, "test")
        token_files.write_token_files(given, queries.tokenizer_file("word_bpe_49k.json"), queries.END_ID, folder)
        rows = {r.doc_id: r for r in token_files.read_token_files(spark, folder).collect()}
        start = 0
        assert rows.keys() == expected.keys()
        for doc_id, ids in sorted(expected.items()):
            assert (rows[doc_id].start, rows[doc_id].n_tokens) == (start, len(ids))
            assert np.frombuffer(rows[doc_id].ids, "<u4").tolist() == ids
            start += len(ids)


def test_packed_pieces_cover_every_document_within_limits(docs, empty, word_ids):
    vocabulary = queries.tokenizer_file("word_bpe_49k.json")
    rows = packing.packed_documents(docs, vocabulary, queries.END_ID, max_tokens=64, max_segments=3).collect()
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for row in rows:
        pieces[row.doc_id].append((row.start, np.frombuffer(row.ids, "<u2").tolist()))
        sequences[row.sequence_id].append((row.offset, row.tokens))
    assert {i: [t for _, ids in sorted(p) for t in ids] for i, p in pieces.items()} == word_ids
    for members in sequences.values():
        end = 0
        for offset, tokens in sorted(members):
            assert offset == end
            end += tokens
        assert end <= 64 and len(members) <= 3
    assert packing.packed_documents(empty, vocabulary, queries.END_ID).count() == 0


def test_pieces_of_a_long_document_are_packed_in_several_groups(spark):
    """Groups hold sizes alone, and about as many pieces however few the documents."""
    long = spark.createDataFrame([(1, "word " * 50_000), (1, "word")], "doc_id long, text string")
    packed = packing.packed_documents(long, queries.tokenizer_file("word_bpe_49k.json"), queries.END_ID, max_tokens=1)
    sizes = [r["count"] for r in packed.groupBy(F.shiftright("sequence_id", 32)).count().collect()]
    assert sum(sizes) == packed.agg(F.sum("tokens")).first()[0] >= 50_000
    assert len(sizes) > 1 and max(sizes) < 25_000


def test_packing_respects_every_limit():
    rng = np.random.default_rng(1)
    demands = np.stack([rng.integers(1, 90, 500), np.ones(500, int), rng.integers(0, 40, 500)], axis=1)
    demands[:, 2] = np.minimum(demands[:, 2], demands[:, 0])
    limits = np.array([100, 4, 50])
    bins, _ = packing.pack_vectors(demands, limits)
    for number in range(bins.max() + 1):
        assert (demands[bins == number].sum(axis=0) <= limits).all()
    with pytest.raises(ValueError):
        packing.pack_vectors(np.array([[101, 1, 0]]), limits)


def test_bpe_codec_agrees_with_tiktoken(docs, texts, empty):
    import tiktoken

    ranks = queries.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    table = {base64.b64decode(a): int(b) for a, b in map(str.split, ranks.splitlines())}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=table, special_tokens={})
    for row in bpe_codec.decoded(bpe_codec.encoded(docs, ranks), ranks).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(texts[row.doc_id])
        assert bytes(row.bytes) == texts[row.doc_id].encode()
    assert bpe_codec.encoded(empty, ranks).count() == 0
    letters = "".join(random.Random(3).choices("abcdeinrst", k=100_000))  # made up: one word without end
    assert bpe_codec.piece_ids(letters.encode(), table) == library.encode_ordinary(letters)


def test_token_counts_agree_with_tokenizers(docs, texts, empty, monkeypatch):

    vocabulary = queries.tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_str(vocabulary)
    expected = {i: len(tokenizer.encode(t, add_special_tokens=False).ids) for i, t in texts.items()}
    assert {r.doc_id: r.n_tokens for r in token_counts.token_counts(docs, vocabulary).collect()} == expected
    assert token_counts.token_counts(empty, vocabulary).count() == 0
    monkeypatch.setattr(token_counts, "CHUNK", 5)
    counter = token_counts.TokenCounter(vocabulary)
    for doc_id in (3, 6, 15, 39, 54, 60):
        assert counter.count(texts[doc_id]) == expected[doc_id]


def test_near_groups_agree_with_all_pairs(docs, texts, empty):
    def shingles(text):
        words = text.encode().lower().split()
        return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    rows = near_dedup.near_groups(docs, words_each=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), group[i]) for i in sets}
    assert near_dedup.near_groups(empty).count() == 0


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(3)
    for size in (4, 100, 3_000):
        items = rng.integers(0, 1 << 63, 2 * size).astype(np.uint64)
        one, other = items[: int(1.5 * size)], items[size // 2 :]
        sketches = [near_dedup.sketch(np.sort(s), 4_096) for s in (one, other)]
        assert abs((sketches[0] == sketches[1]).mean() - 0.5) < 0.05


def test_repeats_agree_with_brute_force(docs, texts, empty):
    seen: set[bytes] = set()
    expected = {}
    for doc_id, text in sorted(texts.items()):
        raw = text.encode()
        gone = np.zeros(len(raw), dtype=bool)
        for at in range(len(raw) - 99):
            if raw[at : at + 100] in seen:
                gone[at : at + 100] = True
            seen.add(raw[at : at + 100])
        expected[doc_id] = bytes(b for b, g in zip(raw, gone, strict=True) if not g)
    rows = repeats.cut_repeats(docs).collect()
    assert {r.doc_id: bytes(r.kept) for r in rows} == expected
    cut = repeats.without_repeats(docs)
    assert cut.columns == docs.columns and cut.where("n_chars != length(text)").count() == 0
    assert repeats.cut_repeats(empty).count() == 0


def test_strings_with_similar_identifiers_are_told_apart(spark):
    """Made-up random letters: two texts share their first half, and the second halves' identifiers agree in 31 bits."""
    letters = np.random.default_rng(11).integers(97, 123, 50 * 300_000, dtype=np.uint8)
    ids = repeats.gram_ids(letters, 50)[::50]
    upper = ids >> np.uint64(33)
    order = np.argsort(upper, kind="stable")
    alike = np.flatnonzero(np.diff(upper[order]) == 0)
    assert len(alike)
    halves = [letters[50 * i : 50 * i + 50].tobytes().decode() for i in (ids.argmin(), *order[alike[0] : alike[0] + 2])]
    texts = {1: halves[0] + halves[1], 2: halves[0] + halves[2], 3: halves[0] + halves[1]}
    rows = repeats.cut_repeats(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.kept.decode() for r in rows} == texts | {3: ""}


def test_copies_of_one_text_are_spread_over_all_parts():
    """A made-up text that stands in every document."""
    text = "".join(random.Random(2).choices("abcdefgh ", k=3_000)).encode()
    dealt = {repeats._dealt: repeats._zones(list(range(500)), [text] * 500, 50)}
    dealt[repeats._dealt_strings] = repeats._strings(list(range(20)), [text] * 20, [np.array([[0, 2_900]])] * 20, 50)
    for deal, rows in dealt.items():
        sizes = collections.Counter()
        for part, _, packed in deal(rows, 16):
            sizes[part] += len(packed)
        assert len(sizes) == 16 and max(sizes.values()) < 1.2 * sum(sizes.values()) / 16


def test_word_statistics():
    window = "a b c d e f g h"
    assert quality.word_statistics(f"{window} x # {window}\n\nx\nx") == (20, 20, 1, 1, 18)
    assert quality.word_statistics("") == (0, 0, 0, 0, 0)


def test_probabilities_sum_to_one():
    found, counts = np.unique(np.concatenate([quality.grams(t or "") for t in made_up_texts()]), return_counts=True)
    model = quality.KneserNey(found, counts)
    for context in (*found[:3] >> 6, 12_345):
        following = (np.uint32(context) << np.uint32(6)) + np.arange(64, dtype=np.uint32)
        assert np.exp(model.log_probability(following)).sum() == pytest.approx(1, abs=1e-6)


def test_perplexity_bands_reject_noise(spark, empty):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choice(WORDS[:60]) for _ in range(80)), "en") for i in range(60)]
    rows.append((60, " ".join("".join(rng.choice("QZ0#~^[") for _ in range(5)) for _ in range(80)), "en"))
    rows.append((61, None, None))
    kept = {r.doc_id: r.kept for r in quality.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(kept[i] for i in range(60)) and not kept[60] and not kept[61]
    assert quality.quality_verdicts(empty).count() == 0


def test_words_are_scored_after_the_word_before_them(spark):
    """Made-up sentences: the same words in another order are less likely."""
    rng = random.Random(6)
    sentences = [" ".join(WORDS[10 * i : 10 * i + 10]) for i in range(8)]
    usual = [" ".join(rng.choice(sentences) for _ in range(12)) for _ in range(30)]
    model = quality.corpus_model(spark.createDataFrame([(t,) for t in [*usual, None, " "]], "text string"))
    mixed = usual[0].split()
    rng.shuffle(mixed)
    in_order, out_of_order, none = model.log_perplexities([usual[0], " ".join(mixed), " "])
    assert none is None and out_of_order > in_order + 1
    width = model.vocabulary.width
    for before in (0, 1, 5, width - 1):
        assert np.exp(model.log_probability(before * width + np.arange(width))).sum() == pytest.approx(1)


def test_toxicity_on_held_out_documents(spark, empty):
    """Made-up marker words stand for insults; only half of the documents are labelled."""
    rng = random.Random(9)
    rows = []
    for i in range(600):
        toxic = i % 5 == 0
        words = [rng.choice(WORDS) for _ in range(30)] + (["zzmarker"] if toxic else [])
        rows.append((i, " ".join(words), int(toxic), int(toxic or i % 7 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, poor int")
    scored = toxicity.toxicity(table, table.where("doc_id < 300"), ["poor", "toxic"])
    held_out = scored.where("doc_id >= 300").select("doc_id", F.col("toxic")).collect()
    assert np.mean([r.toxic == (r.doc_id % 5 == 0) for r in held_out]) > 0.97
    unlabelled = toxicity.toxicity(table, table.limit(0), ["toxic"])
    assert unlabelled.where("toxic").count() == 0
    assert toxicity.toxicity(empty, table, ["toxic"]).count() == 0


def test_pipeline_runs_on_real_tables(spark, data_root):
    import corpus_pipeline

    packed = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001"))
    by_id = packed.groupBy("doc_id").agg(F.sum("tokens").alias("n"), F.max("doc_tokens").alias("all")).collect()
    assert by_id and all(r["n"] == r["all"] for r in by_id)


def test_parities_differ_no_more_than_sets():
    rng = np.random.default_rng(3)
    for size in (1, 40, 900):
        one = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
        other = np.union1d(one[size // 8 :], rng.integers(0, 1 << 63, size // 6, dtype=np.uint64))
        for numbers in (near_dedup.PARITIES, near_dedup.MORE_PARITIES):
            a, b = (near_dedup.parities(items, numbers) for items in (one, other))
            assert sum(int(x).bit_count() for x in (a ^ b).view(np.uint64)) <= len(np.setxor1d(one, other))


def test_variants_of_a_text_are_not_paired_with_each_other(spark, monkeypatch):
    """Made-up variants of one text, alike enough to meet but not to be linked; two of them have a copy."""
    rng = random.Random(8)
    base = [rng.choice(WORDS) for _ in range(300)]
    texts = []
    for i in range(150):
        words = list(base)
        for place in rng.sample(range(0, 300, 3), 7):
            words[place] = f"v{i}x{place}"
        texts.append(" ".join(words))
    texts += [texts[0] + " end", texts[1] + " end"]
    compared = []
    confirmed = near_dedup._confirmed

    def counted(docs, pairs, *settings):
        compared.append(pairs.count())
        return confirmed(docs, pairs, *settings)

    monkeypatch.setattr(near_dedup, "_confirmed", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = {r.doc_id: r.component_id for r in near_dedup.near_groups(docs, 3, 85).collect()}
    assert groups == {i: i - 150 if i >= 150 else i for i in range(152)}
    assert sum(compared) < 30
