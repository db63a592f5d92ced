"""Operators on documents, against brute force over small made-up texts."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from keytally.llm import language, packing, quality, simhash
from keytally.llm.components import components
from keytally.llm.decontamination import matches, without_benchmark
from keytally.llm.packing import pack, pack_group
from keytally.llm.simhash import near_duplicates, near_links, without_near_duplicates
from keytally.llm.substrings import anchor_hashes, repeated_in_blocks, without_repeats
from keytally.llm.token_files import read_token_files, write_token_files
from keytally.llm.tokens import WORD_VOCABULARY, WordEncoder, tokenizer_json

SCHEMA = "doc_id long, text string, lang string, N_words string, _block int"


def made_up_docs(seed: int = 0) -> list[tuple]:
    """Texts of invented words, with shared passages, copies, repeated rows and nulls."""
    pick = random.Random(seed)
    words = ["".join(pick.choices("abdeghilnorstuöß", k=pick.randint(2, 7))) for _ in range(300)]
    text = lambda n: " ".join(pick.choices(words, k=n))
    shared = text(60)
    rows = [(at, text(pick.randint(1, 120)), "de", "x", 1) for at in range(30)]
    rows += [(40 + at, f"{text(20)}\n{shared}  {text(9)}", "de", None, 2) for at in range(3)]
    rows += [(50, rows[3][1], "de", "x", 1), (51, rows[3][1], None, "x", 1), rows[4], rows[4]]
    return rows + [(None, text(50), "de", "x", 1), (60, None, None, None, None), (61, "", "de", "x", 1),
                   (62, " \t\n", "de", "x", 1), (63, "\u2028 12 #$%", "de", "x", 1), (64, text(9000), "de", "x", 1)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_docs(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizer_json(WORD_VOCABULARY)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_word_encoder_equals_the_tokenizer(tokenizer):
    encoder = WordEncoder(tokenizer, most_words=20)
    texts = [row[1] or "" for row in made_up_docs()] + [
        "\x01 a a\x01b", "Don't STOP's e\u0301 ΌΣ", "<|endoftext|> x\x1cq", "a, b. A.. x.,0 0a", "'tis, it's."]
    for text, ids in zip(texts, encoder.encode([text.encode() for text in texts]), strict=True):
        expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected


def test_packing_holds_every_id_once(docs, tokenizer):
    encoder = WordEncoder(tokenizer)
    rows = pack(docs, tokenizer, capacity=256, group_tokens=3000).collect()
    pieces, sequences = {}, {}
    for row in rows:
        assert len(row.ids) == 4 * row.length
        pieces.setdefault((row.doc_id, row.doc_tokens), []).append((row.start, row.ids))
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    expected = Counter()
    for doc_id, text, *_ in made_up_docs():
        ids = next(encoder.encode([(text or "").encode()])) + (2).to_bytes(4, "little")
        expected[(doc_id, len(ids) // 4)] += len(ids)
    assert {key: sum(len(ids) for _, ids in own) for key, own in pieces.items()} == expected
    long = pieces[(64, expected[(64, max(key[1] for key in expected))] // 4)]
    assert b"".join(ids for _, ids in sorted(long)) == next(
        encoder.encode([made_up_docs()[-1][1].encode()])) + (2).to_bytes(4, "little")
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end & (end - 1) == 0 or 252 <= end <= 256


def test_packing_copies_few_texts_at_once(spark, tokenizer, monkeypatch):
    copied = packing.utf8

    def few(column):
        assert len(column) <= 500
        return copied(column)

    monkeypatch.setattr(packing, "utf8", few)
    texts = spark.range(8000).select(F.col("id").alias("doc_id"), F.lit("made up words").alias("text"))
    rows = pack(texts, tokenizer).select("doc_id", "length", "doc_tokens").collect()
    assert {row.doc_id for row in rows} == set(range(8000))
    assert sum(row.length for row in rows) == 8000 * rows[0].doc_tokens


def test_pack_group_of_nothing():
    assert pack_group([]) == []


def test_token_files_round_trip(spark, docs, tokenizer, tmp_path):
    write_token_files(docs, str(tmp_path / "out"), tokenizer, file_bytes=4000)
    rows = sorted(read_token_files(spark, str(tmp_path / "out")).collect(), key=lambda row: row.start)
    ids = [row.doc_id for row in rows]
    assert ids == sorted(ids, key=lambda value: (value is not None, value or 0))
    assert [row.start for row in rows] == [sum(row.n_tokens for row in rows[:at]) for at in range(len(rows))]
    encoder = WordEncoder(tokenizer)
    expected = Counter((row[0], next(encoder.encode([(row[1] or "").encode()])) + (2).to_bytes(4, "little"))
                       for row in made_up_docs())
    assert Counter((row.doc_id, bytes(row.ids)) for row in rows) == expected


def connected_by_brute_force(values: list[int], most_bits: int = 4) -> dict[int, int]:
    """The smallest value that steps between near values lead to, for all that it isn't."""
    roots, left = {}, sorted(values)
    while left:
        root, reached = left[0], [left.pop(0)]
        while reached:
            own = reached.pop()
            near = [other for other in left if ((own ^ other) & (1 << 64) - 1).bit_count() <= most_bits]
            roots.update(dict.fromkeys(near, root))
            reached += near
            left = [other for other in left if other not in near]
    return roots


@pytest.mark.parametrize("few, most_rows", [(64, 1 << 15), (3, 1 << 15), (64, 7), (3, 7)])
def test_near_links_connect_what_near_pairs_do(spark, monkeypatch, few, most_rows):
    monkeypatch.setattr(simhash, "FEW", few)
    pick = random.Random(5)
    centres = [pick.getrandbits(64) for _ in range(20)]
    values = {centre ^ sum(1 << bit for bit in pick.sample(range(64), pick.randint(0, 4)))
              for centre in centres for _ in range(12)}
    signed = [value - (1 << 64) if value >> 63 else value for value in values]
    links = near_links(spark.createDataFrame([(value,) for value in signed], "fingerprint long"), most_rows=most_rows)
    assert {row.node: row.root for row in components(links).collect()} == connected_by_brute_force(signed)


def test_links_grow_with_the_fingerprints_not_with_their_pairs(spark):
    pick = random.Random(6)
    values = {sum(1 << bit for bit in pick.sample(range(63), 3)) for _ in range(20_000)}
    links = near_links(spark.createDataFrame([(value,) for value in values], "fingerprint long"), most_rows=4096)
    links = links.distinct().cache()
    assert links.count() < 64 * len(values)
    assert components(links).select("root").distinct().count() == 1
    links.unpersist()


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(at, at + 1) for at in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {row.node: row.root for row in components(links).collect()}
    assert found == {**dict.fromkeys(range(1, 41), 0), 101: 100}


def test_near_duplicates_keep_one_of_each_group(docs):
    rows = {row.doc_id: row for row in near_duplicates(docs).collect()}
    assert {rows[own].component_id for own in (3, 50, 51)} == {3}
    assert rows[60].component_id == rows[61].component_id == rows[62].component_id == 60
    assert rows[60].fingerprint == 0
    words = made_up_docs()[0][1].encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[at:at + 4]), 42) for at in range(max(1, len(words) - 3))]
    bits = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert rows[0].fingerprint % (1 << 64) == bits
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert not {50, 51, 61, 62} & {row.doc_id for row in kept.collect()}


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    one, two, three = (" ".join(f"{word}{at}" for at in range(40)) for word in ("a", "b", "c"))
    rows = [(1, one, "x"), (1, one, "x"), (1, one, "y"), (2, one, "x"), (None, one, "x"), (None, two, "x"),
            (None, two, "x"), (2, three, "x"), (3, None, "x"), (None, "", None)]
    kept = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, own_id string")).collect()
    assert sorted(((row.doc_id or 0, row.text) for row in kept), key=repr) == sorted(
        [(1, one), (0, two), (2, three), (3, None)], key=repr)


@pytest.mark.parametrize("most_cells", [1 << 29, 0])
def test_repeated_passages_equal_brute_force(docs, most_cells):
    window, rows = 35, [(row[0], words_of(row[1])) for row in made_up_docs()]
    counts = Counter(tuple(words[at:at + window]) for _, words in rows for at in range(len(words) - window + 1))
    expected = Counter()
    for doc_id, words in rows:
        gone = {place for at in range(len(words) - window + 1) if counts[tuple(words[at:at + window])] > 1
                for place in range(at, at + window)}
        expected[doc_id, " ".join(word for at, word in enumerate(words) if at not in gone), len(words), len(gone)] += 1
    found = without_repeats(docs, counts=True, most_cells=most_cells).collect()
    assert Counter((row.doc_id, " ".join(words_of(row.text)), row.n_words, row.n_removed) for row in found) == expected
    assert without_repeats(docs).columns == docs.columns


def test_large_sketches_let_few_unrepeated_windows_through(docs):
    """Blocks get back only the anchors that stand in two places."""
    blocks = docs.withColumn("at", F.pmod(F.xxhash64("text"), F.lit(3)))
    anchors = Counter(own for row in made_up_docs() for own in anchor_hashes([(row[1] or "").encode()], 35).tolist())
    found = {row.cell % (1 << 64) for row in repeated_in_blocks(blocks, "at", 35).collect()}
    assert found == {own for own, count in anchors.items() if count > 1}
    assert len(found) < len(anchors) / 10


def test_benchmark_passages_equal_brute_force(spark, docs):
    rows = made_up_docs()
    items = [(1, " ".join(words_of(rows[5][1])[:14]).upper().replace("SS", "ß")), (2, "never; seen before"),
             (3, rows[6][1]), (4, None), (None, "x"), (5, words_of(rows[7][1])[0])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    expected = Counter()
    for doc_id, text, *_ in rows:
        words, hit, found = split(text), set(), set()
        for item, own in items:
            pattern = split(own) if item else []
            size = min(10, len(pattern))
            windows = {tuple(pattern[at:at + size]) for at in range(len(pattern) - size + 1)} if size else ()
            for at in range(len(words) - size + 1 if size else 0):
                if tuple(words[at:at + size]) in windows:
                    hit |= set(range(at, at + size))
                    found.add(str(item))
        expected[doc_id, len(words), len(hit), ",".join(sorted(found))] += 1
    for part_bytes in (1 << 20, 100):
        got = matches(docs, benchmark, part_bytes=part_bytes).collect()
        assert Counter((row.doc_id, row.match_words, sum(row.match_ends) - sum(row.match_starts),
                        ",".join(row.match_items)) for row in got) == expected
    assert without_benchmark(docs, benchmark).count() == sum(n for key, n in expected.items() if not key[2])


def test_benchmark_items_without_an_id_mark_words(spark, docs):
    passage = " ".join(words_of(made_up_docs()[30][1])[:20])
    benchmark = spark.createDataFrame([(None, passage)], "item_id long, text string")
    found = {row.doc_id: row for row in matches(docs, benchmark).collect()}[40]
    assert (found.match_starts, found.match_ends, found.match_items) == ([0], [20], [])
    assert 40 not in {row.doc_id for row in without_benchmark(docs, benchmark).collect()}


def test_quality_counts(docs):
    rows = {row.doc_id: row for row in quality.judged(quality.measures(docs, quality.vocabularies())).collect()}
    assert (rows[63].n_words, rows[63].n_symbols, rows[63].word_chars) == (3, 3, 6)
    assert rows[60].base_failed and not rows[60].kept and rows[60].n_words == 0
    assert quality.counts(b"a b c d e\n\n \na b c d e\nx")[3:] == [1, 10]
    assert rows[64].kept


def test_bands_reject_most_documents_labelled_bad(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{name}.parquet") for name in ("documents", "labels"))
    rows = quality.judged(quality.measures(docs, quality.vocabularies())).where("not base_failed")
    kept = {row.quality: row.share for row in rows.join(labels, "doc_id").groupBy("quality").agg(
        F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[0] < 0.2 and kept[1] > 0.95


def test_forward_backward_equals_enumeration():
    random = np.random.default_rng(1)
    emissions, transitions, starts = random.normal(size=(600, 3)), random.normal(size=(3, 3)), [0, 1, 70, 300]
    found = language.marginals(emissions, transitions, np.array(starts))
    for own, part in zip(np.split(emissions, starts[1:]), np.split(found, starts[1:]), strict=True):
        forward, backward = [np.exp(own[0])], [np.ones(3)]
        for at in range(1, len(own)):
            forward.append(forward[-1] @ np.exp(transitions) * np.exp(own[at]))
            forward[-1] /= forward[-1].sum()
            backward.append(np.exp(transitions) @ (backward[-1] * np.exp(own[-at])))
            backward[-1] /= backward[-1].sum()
        expected = np.array(forward) * np.array(backward[::-1])
        assert np.allclose(part, expected / expected.sum(axis=1, keepdims=True))


def test_languages_of_held_out_and_odd_texts(spark):
    # Made-up languages: words over different letters, and one text that switches between them.
    pick = random.Random(2)
    word = lambda letters: "".join(pick.choices(letters, k=pick.randint(2, 6)))
    texts = {"xa": "aeioubdg", "xb": "aeiouprk"}
    rows = [(at, " ".join(word(texts[lang]) for _ in range(40)), lang) for at in range(60) for lang in texts]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = [(lang, " ".join(word(letters) for _ in range(30))) for lang, letters in texts.items()]
    new += [("und", None), ("und", ""), ("und", "12 _ ²"), ("xa", new[0][1] + " " + new[1][1][:40])]
    found = language.with_predictions(spark.createDataFrame(new, "lang string, text string"), model).collect()
    assert [row.lang_pred for row in found] == [row.lang for row in found]
    assert found[0].score > 0.9 > found[-1].score
    assert language.judged(language.train(spark.createDataFrame([], "text string, lang string")), [b"a"]) == [("und", 0.0)]


def test_only_texts_in_a_learned_language_stay(spark):
    # Made-up languages over different letters; "xc" has no label anywhere.
    pick = random.Random(9)
    text = lambda letters, n: " ".join("".join(pick.choices(letters, k=pick.randint(2, 6))) for _ in range(n))
    xa, xb, xc = "aeioubdg", "aeiouprk", "mnstvwxz"
    rows = [(None, text(letters, 150), lang) for letters, lang in ((xa, "xa"), (xb, "xb")) for _ in range(60)]
    stay = [text(xa, 80), text(xb, 1), f"{text(xa, 30)} {text(xb, 30)}", f"{text(xa, 60)} {text(xc, 3)}"]
    go = [text(xc, 40), "1 2 3", "", None]
    rows += [(at, own, None) for at, own in enumerate(stay + go)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = language.with_language(docs)
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.where("lang IS NULL").collect()) == [0, 1, 2, 3]
    assert kept.where("lang IS NOT NULL").count() == 120
    one = docs.where("lang = 'xa' OR doc_id IN (0, 5)")
    assert language.with_language(one).count() == 61
