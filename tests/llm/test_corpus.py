"""Corpus operators against brute force, the tokenizer libraries and held-out rows, on small made-up tables."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.conftest import data_folder
from tillroll.llm import (
    arrow_text,
    disclosure,
    exact_copies,
    jobs,
    language,
    line_repeats,
    mixing,
    near_copies,
    piece_codec,
    repeated_bytes,
    token_counts,
    vector_copies,
)

SCHEMA = "doc_id long, text string, lang string, source string, kept string, size int"
VOWELS, CONSONANTS = {"aa": "aei", "bb": "ouy", "cc": "äöü"}, {"aa": "lmnrs", "bb": "kptzg", "cc": "dfhjv"}


def prose(rng: random.Random, lang: str, n: int) -> str:
    """Invented words of one of three made-up languages."""
    return " ".join("".join(rng.choice(CONSONANTS[lang]) + rng.choice(VOWELS[lang]) for _ in range(rng.randint(1, 4))) for _ in range(n))


def odd_documents():
    """Rows with NULLs, repeats, empty and very long texts; everything in them is made up for the tests."""
    rng = random.Random(3)
    rows = [(i, prose(rng, "aa" if i % 2 else "bb", 60), "aa" if i % 2 else "bb", f"s{i % 3}", "x", i) for i in range(40)]
    first = rows[0][1].split(" ")
    near = " ".join([*first[:30], "changed", *first[31:]])
    rows += [(40, rows[0][1], None, "s0", None, None), (41, near, None, None, None, None), (42, None, "aa", None, None, None),
             (43, "", "bb", "s1", None, None), (44, " \n ", "aa", "s1", None, None), (None, rows[5][1], None, None, None, None),
             (45, "a b", "aa", "s1", None, None), (46, "x" * 200_000, None, "s2", None, None), (47, "word " * 30_000, None, "s2", None, None),
             (48, "12 34 +", None, "s2", None, None), rows[7], rows[7]]
    return rows


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(odd_documents(), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_every_operator_takes_an_empty_table(spark, empty):
    model = language.fit_on_sample(empty)
    pieces = jobs.tokenizer_file("piece_bpe_32k.model")
    for out in (exact_copies.mark_exact_copies(empty), line_repeats.drop_repeated_lines(empty), mixing.Mix(empty).shares(),
                near_copies.near_copy_classes(empty), language.detect_languages(empty, model),
                token_counts.token_counts(empty, jobs.tokenizer_file("byte_bpe_50k.json")),
                disclosure.find_personal_data(empty), piece_codec.encode_documents(empty, pieces), repeated_bytes.drop_repeated_bytes(empty),
                vector_copies.vector_copies(spark.createDataFrame([], "vec_id long, embedding array<float>"))):
        assert out.count() == 0


def test_exact_copies(odd):
    rows = odd_documents()
    groups: dict[str, list] = {}
    for r in rows:
        groups.setdefault(re.sub(r"[ \t-\r]+", "", r[1] or ""), []).append(r)
    expected = Counter()
    for body, members in groups.items():
        best = min(members, key=lambda r: (-len(r[1] or ""), r[0] is None, r[0] or 0))
        for k, r in enumerate(sorted(members, key=lambda r: r is not best)):
            expected[r[0], best[0], len(members), k == 0, hashlib.sha256(body.encode()).hexdigest()] += 1
    assert Counter(map(tuple, exact_copies.mark_exact_copies(odd).collect())) == expected


def test_a_text_copied_over_many_slices_keeps_one_row(spark):
    docs = spark.range(500).select(F.col("id").alias("doc_id"), F.lit("the same text").alias("text"))
    marked = exact_copies.mark_exact_copies(docs).where("kept").collect()
    assert [(r.doc_id, r.keep_id, r.group_size) for r in marked] == [(0, 0, 500)]


def test_repeated_lines(spark):
    docs = spark.createDataFrame([(1, "a\nb\n\nc\nd"), (2, "x\na\nb\nc\ny"), (3, "a\nb"), (None, " a \nb\nc\nd\nz"), (4, None), (5, "q\n" * 6)],
                                 "doc_id long, text string")
    got = {r.doc_id: (r.text, r.lines_removed) for r in line_repeats.drop_repeated_lines(docs).collect()}
    assert got == {1: ("a\nb\n\nc\nd", 0), 2: ("x\ny", 3), 3: ("a\nb", 0), None: ("z", 4), 4: (None, 0), 5: ("q\n", 5)}


def test_repeated_lines_against_all_windows(spark):
    rng = random.Random(13)
    texts = [(i, "\n".join(rng.choice(["a", " b", "c ", "", "d", "e"]) for _ in range(rng.randint(0, 9)))) for i in range(120)]
    seen, want = set(), {}
    for i, text in texts:
        lines, gone = text.split("\n"), set()
        solid = [k for k, line in enumerate(lines) if line.strip(" ")]
        for at in range(len(solid) - 2):
            window = tuple(lines[k].strip(" ") for k in solid[at:at + 3])
            if window in seen:
                gone.update(solid[at:at + 3])
            seen.add(window)
        want[i] = "\n".join(line for k, line in enumerate(lines) if k not in gone), len(gone)
    out = line_repeats.drop_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.lines_removed) for r in out} == want


def test_repeated_lines_keeps_rows_and_columns(odd):
    out = line_repeats.drop_repeated_lines(odd)
    assert out.columns == [*odd.columns, "lines_removed"] and out.count() == len(odd_documents())


def test_near_copies_against_all_pairs(spark):
    rng = random.Random(8)
    rows = odd_documents()[:40] + odd_documents()[40:45]
    base = prose(rng, "aa", 120).split(" ")
    for i in range(100, 160):   # a large group of near copies, some of them too far from the text they come from
        words = list(base)
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = prose(rng, "bb", 1)
        rows.append((i, " ".join(words), None, None, None, None))
    texts = {r[0]: Counter(tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))) if (w := (r[1] or "").lower().split()) else Counter() for r in rows}
    root = {i: i for i in texts}

    def top(i):
        return i if root[i] == i else top(root[i])

    for a, b in itertools.combinations(sorted(texts), 2):
        both = sum((texts[a] & texts[b]).values())
        if both and both / (sum(texts[a].values()) + sum(texts[b].values()) - both) >= 0.8:
            low, high = sorted((top(a), top(b)))
            root[high] = low
    root = {i: top(i) for i in root}
    out = near_copies.near_copy_classes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.class_id for r in out} == root
    assert all(r.kept == (r.doc_id == r.class_id) for r in out)


def test_one_of_repeated_rows_stays(spark):
    text = prose(random.Random(4), "aa", 30)
    rows = [(1, text)] * 3 + [(2, text + " more"), (None, "b c")] + [(None, "b c"), (3, "d e"), (4, None), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert Counter(r.doc_id for r in near_copies.near_copy_classes(docs).where("kept").collect()) == Counter([1, None, 3, 4])
    assert Counter(map(tuple, near_copies.drop_near_copies(docs).collect())) == Counter([(1, text), (None, "b c"), (3, "d e"), (4, None)])


def test_dropping_near_copies_takes_any_column_names(odd):
    docs = odd.select("*", *[F.lit(1).alias(c) for c in ("row", "own_id", "own_hash", "text_hash", "touched_id", "_text_hash")])
    out = near_copies.drop_near_copies(docs)
    assert out.columns == docs.columns and out.count() == near_copies.drop_near_copies(odd).count()


def test_long_texts_of_a_bucket_come_in_parts(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "PART_BYTES", 20_000)
    rng = random.Random(11)
    base = prose(rng, "aa", 900).split(" ")
    rows = []
    for i in range(40):
        text = list(base)
        for k in rng.sample(range(900), 12 + i % 9):
            text[k] = prose(rng, "bb", 1)
        rows.append((i, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    in_parts = sorted(map(tuple, near_copies.near_copy_classes(docs).collect()))
    monkeypatch.setattr(near_copies, "PART_BYTES", 1 << 30)
    assert in_parts == sorted(map(tuple, near_copies.near_copy_classes(docs).collect()))


def test_copies_emptied_line_by_line_leave_one_text(spark):
    text = "\n".join(prose(random.Random(k), "aa", 8) for k in range(5))
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.lit(text).alias("text"))
    shortened = corpus_pipeline.remove_repeated_lines(spark, docs, "")
    assert shortened.where("text = ''").count() == 299
    assert sorted(map(tuple, corpus_pipeline.keep_one_near_copy(spark, shortened, "").collect())) == [(0, text), (1, "")]


def test_darts_agree_as_often_as_weighted_sets_overlap():
    rng = np.random.default_rng(4)
    element = np.tile(np.arange(1, 41, dtype=np.uint64), 2)
    weight = np.r_[rng.uniform(0.2, 9, 40), rng.uniform(0.2, 9, 40)]
    a, b = weight[:40], weight[40:]
    agree = [np.mean(np.equal(*near_copies.dart_signatures(np.repeat([0, 1], 40), element + np.uint64(1000 * k), weight, 2))) for k in range(60)]
    assert abs(np.mean(agree) - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.02


def test_targets_share_the_excess_again():
    sizes = {"b": 10, "a": 100, None: 50, "c": 1000}
    targets = mixing.source_targets(sizes)   # weights: a 5, b 2, c 1, NULL 5
    assert targets == {"a": 300, "b": 30, None: 150, "c": 680}


def test_mix_reaches_its_targets(odd):
    mix = mixing.Mix(odd, shard_words=5_000)
    shares = mix.shares().collect()
    sizes = Counter(len((r[1] or "").split()) for r in odd_documents())
    assert Counter(r["size"] for r in shares) == sizes and all(0 <= r.taken <= 3 * r["size"] for r in shares)
    for source_size, target in {(r.source_size, r.target) for r in shares}:
        assert sum(r.taken for r in shares if (r.source_size, r.target) == (source_size, target)) == round(target)
    assert sorted(map(tuple, mixing.Mix(odd, shard_words=5_000).shares().collect()), key=str) == sorted(map(tuple, shares), key=str)
    mixed = mix.documents()
    assert mixed.columns == odd.columns
    assert sum(len((r.text or "").split()) for r in mixed.collect()) == sum(r.taken for r in shares)


def test_mix_plans_without_python_rows(odd):
    plan = mixing.Mix(odd).sources._jdf.queryExecution().toString()
    assert "LocalRelation" in plan and "ExistingRDD" not in plan   # the latter runs in Python workers of its own


def test_many_short_texts_are_split_over_slices():
    batch = pa.record_batch({"text": pa.array(["a"] * 90 + [None] * 10)})
    assert [part.num_rows for part in arrow_text.text_slices([batch], most=1000, least=100)] == [9, *[10] * 9, 1]
    assert [part.num_rows for part in arrow_text.text_slices([batch], most=1000)] == [100]


def test_shard_quotas_add_up():
    blocks = np.array([100, 0, 7, 3000])
    quotas = [mixing.shard_quotas(k, 13, blocks, 1) for k in range(13)]
    assert (sum(n for _, n in quotas) == blocks).all()
    for s in range(4):
        assert sorted(i for first, n in quotas for i in range(first[s], first[s] + n[s])) == list(range(blocks[s]))


def test_shard_quotas_are_distributed_like_dealt_blocks():
    blocks, rng = np.array([6, 3, 11]), np.random.default_rng(3)
    source = np.repeat(np.arange(3), blocks)
    drawn = np.array([[mixing.shard_quotas(k, 4, blocks, seed)[1] for k in range(4)] for seed in range(3000)])
    dealt = np.array([[np.bincount(hand, minlength=3) for hand in rng.permutation(source).reshape(4, 5)] for _ in range(3000)])
    assert (drawn.sum(2) == 5).all()
    for k in range(4):
        assert np.allclose(drawn[:, k].mean(0), dealt[:, k].mean(0), atol=0.12)
        assert np.allclose(np.cov(drawn[:, k].T), np.cov(dealt[:, k].T), atol=0.12)


def awkward_texts() -> list[str | None]:
    rng = random.Random(1)
    parts = ["a", "th", "ing", "the ", " ", "  ", "\n", "\t", "é", "ﬁ", "中", "▁", "\x00", "😀", "off", "standing", "12", "--", "'s", "<|endoftext|>"]
    return [None, "", " ", "a ", " a", "a" * 5000, *("".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(800))]


def test_piece_ids_equal_the_library(spark):
    path, texts = jobs.tokenizer_file("piece_bpe_32k.model"), awkward_texts()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = piece_codec.encode_documents(docs, path)
    want = {i: [*library.encode(t or ""), library.eos_id()] for i, t in enumerate(texts)}
    assert {r.doc_id: r.ids for r in encoded.collect()} == want
    assert {r.doc_id: r.text for r in piece_codec.decode_documents(encoded, path).collect()} == {i: library.decode(x) for i, x in want.items()}
    digest = piece_codec.round_trip_digests(docs, path).collect()
    assert {r.doc_id: r.ids_sha256 for r in digest} == {i: hashlib.sha256(" ".join(map(str, x)).encode()).hexdigest() for i, x in want.items()}
    assert {r.doc_id: r.n_tokens for r in digest} == {i: len(x) for i, x in want.items()}
    assert {r.doc_id: r.decoded_sha256 for r in digest} == {i: hashlib.sha256(library.decode(x).encode()).hexdigest() for i, x in want.items()}


def test_long_words_give_the_same_pieces(monkeypatch):
    path, texts = jobs.tokenizer_file("piece_bpe_32k.model"), [t for t in awkward_texts() if t]
    library, rng = sentencepiece.SentencePieceProcessor(model_file=path), random.Random(6)
    texts += ["".join(rng.choices("thenandi(){}=;+0", k=3000)) for _ in range(20)] + ["internationalization" * 500]
    monkeypatch.setattr(piece_codec, "LONG_WORD", 1)   # every word takes the path of long ones
    ids, n_ids, _ = piece_codec.codec(path).encode(texts, end=False)
    edges = np.cumsum(n_ids)[:-1]
    assert [x.tolist() for x in np.split(ids, edges)] == [library.encode(t) for t in texts]


def test_token_counts_equal_the_library(spark):
    path, texts = jobs.tokenizer_file("byte_bpe_50k.json"), awkward_texts()
    library = Tokenizer.from_file(path)
    out = token_counts.token_counts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path, limit=20)
    want = {i: len(library.encode(t or "", add_special_tokens=False)) for i, t in enumerate(texts)}
    assert {r.doc_id: (r.n_tokens, r.n_bytes, r.over_limit) for r in out.collect()} == {
        i: (n, len((texts[i] or "").encode()), n > 20) for i, n in want.items()}


def test_token_counts_join_slices_and_parts_of_the_vocabulary(spark, monkeypatch):
    for name, value in (("SLICE_BYTES", 3000), ("PART_BYTES", 2000), ("COMMON_TEXTS", 3)):
        monkeypatch.setattr(token_counts, name, value)
    path, texts = jobs.tokenizer_file("byte_bpe_50k.json"), awkward_texts()
    library = Tokenizer.from_file(path)
    out = token_counts.token_counts(spark.createDataFrame(list(enumerate(texts)) * 2, "doc_id long, text string"), path)
    assert Counter((r.doc_id, r.n_tokens) for r in out.collect()) == {(i, len(library.encode(t or "", add_special_tokens=False))): 2 for i, t in enumerate(texts)}


def test_language_of_words_and_documents(spark, odd):
    rng = random.Random(9)
    model = language.fit_on_sample(odd)
    rows = [(1, prose(rng, "aa", 30)), (2, prose(rng, "bb", 30)), (3, prose(rng, "aa", 20) + " " + prose(rng, "bb", 40)), (4, None), (5, "12 +!")]
    out = {r.doc_id: r for r in language.detect_languages(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert [out[i].lang_pred for i in range(1, 6)] == ["aa", "bb", "bb", "und", "und"]
    assert [r.lang for r in out[3].runs] == ["aa", "bb"] and abs(out[3].runs[0].words - 20) <= 1
    assert all(0 <= r.score <= 1 for r in out.values())


def test_documents_in_several_languages_stay(spark):
    rng = random.Random(10)
    rows = [(i, prose(rng, lang, 40), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 20)]
    rows += [(100, " ".join([prose(rng, "aa", 40), prose(rng, "bb", 30), prose(rng, "cc", 30)]), None),
             (101, "12 +!", None), (102, None, None), (103, "ЖЩ ЩЫЖ ЪЭЖЩ ЫЫЩ", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert kept == {*range(60), 100}
    unlabelled = corpus_pipeline.keep_known_languages(spark, docs.withColumn("lang", F.lit(None).cast("string")), "")
    assert {r.doc_id for r in unlabelled.collect()} == {*range(60), 100, 103}


def test_a_language_known_from_long_texts_only_is_learned(spark):
    rng = random.Random(14)
    rows = [(i, prose(rng, "aa", 40), "aa") for i in range(20)] + [(100 + i, prose(rng, "bb", 6000), "bb") for i in range(3)]
    model = language.fit_on_sample(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages == ["aa", "bb"]


def test_held_out_languages(spark):
    folder = data_folder("sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    right = jobs.predict_languages(spark, folder).where("held_out").join(truth, "doc_id").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.98


def test_personal_data_and_telling_words(spark):
    # Names, addresses and numbers are made up for this test.
    rng = random.Random(5)
    rows = [(i, f"{prose(rng, 'aa', 8)} Brunhilde {prose(rng, 'aa', 1)} b.x@mail.example {prose(rng, 'aa', 8)}") for i in range(5)]
    rows += [(i, prose(rng, "aa", 20)) for i in range(5, 60)]
    rows += [(60, "ask brunhilde"), (61, None), (62, "at 10.0.0.255 or 10.0.0.256, +1 (377) 555-0271, card 4539 1488 0343 6467 or 4539 1488 0343 6468")]
    found = disclosure.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).withColumn(
        "clean", disclosure.redact(F.col("text"), F.col("spans")))
    out = {r.doc_id: r for r in found.collect()}
    assert all([s.kind for s in out[i].spans] == ["term", "email"] for i in range(5))
    assert out[60].clean == "ask [term]" and out[61].spans == [] and not any(out[i].spans for i in range(5, 60))
    assert out[62].clean == "at [ip] or 10.0.0.256, [phone], card [card] or 4539 1488 0343 6468"


def test_names_beside_rare_addresses(spark):
    # Names and addresses are made up for this test.
    rng = random.Random(7)
    rows = [(1, f"Brunhilde {prose(rng, 'aa', 30)} brunhilde.x@mail.example"), (2, "ask brunhilde"),
            (3, f"{prose(rng, 'aa', 9)} Waldtraut {prose(rng, 'aa', 9)} w.y@mail.example"), (4, f"w.y@mail.example {prose(rng, 'bb', 30)} waldtraut"),
            (5, "Ortrun o.z@mail.example"), *[(i, f"ortrun {prose(rng, 'bb', 9)}") for i in range(6, 9)]]
    rows += [(i, prose(rng, "aa", 20)) for i in range(10, 90)] + [(i, "ask brunhilde") for i in range(90, 95)]
    out = {r.doc_id: r for r in disclosure.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    terms = {i: [r.text[s.start:s.end] for s in r.spans if s.kind == "term"] for i, r in out.items()}
    assert {i: t for i, t in terms.items() if t} == {1: ["Brunhilde"], 3: ["Waldtraut"], 4: ["waldtraut"], **{i: ["brunhilde"] for i in (2, *range(90, 95))}}


def test_clean_words_beside_an_address_stay(spark):
    # The names, the address and the Chinese sentence are made up for this test.
    rng = random.Random(8)
    chinese, rare = "今天天气很好，我们去公园散步。", "Xylograph stands at the start of a sentence. Its author"
    rows = [(1, f"{chinese} m.n@mail.example"), (2, f"{chinese}\n{prose(rng, 'aa', 5)} m.n@mail.example"), (3, f"{rare} r.s@mail.example")]
    rows += [(i, f"{rare} t.u@mail.example {prose(rng, 'bb', 20)}") for i in (4, 5)]   # a shared passage is no evidence
    rows += [(i, f"{prose(rng, 'aa', 6)} İbrahim {prose(rng, 'aa', 6)} i.k@mail.example") for i in (6, 7)]
    rows += [(i, prose(rng, "cc", 20)) for i in range(10, 90)]
    out = {r.doc_id: r for r in disclosure.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    terms = {i: [r.text[s.start:s.end] for s in r.spans if s.kind == "term"] for i, r in out.items()}
    assert {i: t for i, t in terms.items() if t} == {6: ["İbrahim"], 7: ["İbrahim"]}


def test_base_spans_equal_the_patterns():
    # Random characters that make many near misses of addresses and numbers.
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
    ip, card = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"), re.compile(r"[0-9]([\x20-]?[0-9])+")
    phone = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

    def luhn(digits: str) -> bool:
        return sum(int(d) if k % 2 == 0 else sum(map(int, str(2 * int(d)))) for k, d in enumerate(reversed(digits))) % 10 == 0

    def plain(text: str) -> list:
        digits = lambda m: "".join(c for c in m[0] if c.isdigit())
        found = [("email", *m.span()) for m in email.finditer(text)]
        found += [("ip", *m.span()) for m in ip.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
        found += [("card", *m.span()) for m in card.finditer(text) if 12 <= len(digits(m)) <= 19 and luhn(digits(m))]
        found += [("phone", *m.span()) for m in phone.finditer(text) if 9 <= len(digits(m)) <= 15]
        return sorted(found, key=lambda s: (s[1], disclosure.KINDS.index(s[0])))

    rng = random.Random(12)
    for alphabet in ("ab@.1-", "12.", "0123456789 -", "+1 ().-23", "a1@. +-2"):
        for _ in range(4000):
            text = "".join(rng.choices(alphabet, k=rng.randint(1, 40)))
            assert disclosure.personal_spans(text) == plain(text), text


def test_a_word_mostly_seen_elsewhere_stays_in_large_collections(spark):
    # The names and the address are made up for this test.
    rng = random.Random(6)
    rows = [(i, f"{prose(rng, 'aa', 5)} Garden {prose(rng, 'aa', 1)} Brunhilde b.x@mail.example {prose(rng, 'aa', 5)}") for i in range(3)]
    rows += [(i, f"garden {prose(rng, 'bb', 5)}") for i in range(3, 15)]
    others = spark.range(100, 20_100).select(F.col("id").alias("doc_id"), F.concat(F.lit("other text "), "id").alias("text"))
    found = disclosure.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string").union(others)).where("size(spans) > 0").collect()
    assert {r.doc_id for r in found} == {0, 1, 2}
    assert all("Brunhilde" in [r.text[s.start:s.end] for s in r.spans] for r in found)


def test_vector_links_against_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(12, 6))
    vectors = [*(base[i % 12] + rng.normal(size=6) * 0.25 for i in range(300)), *[base[0]] * 40]
    rows = [(i, [float(x) for x in np.float32(v)]) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, []), (902, [0.0] * 6), (903, [1.0, None, 0.0]), (904, [float("nan")] * 6), (905, [1.0, 2.0]), (906, [2.0, 4.0])]
    units = np.array([v for _, v in rows[:340]])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = units @ units.T >= 0.95
    root = np.arange(340)
    while (low := np.array([root[n].min() for n in near])).tolist() != root.tolist():
        root = low
    expected = {i: (int(near[i].sum()) - 1, int(root[i])) for i in range(340)} | {i: (0, i) for i in range(900, 905)} | {905: (1, 905), 906: (1, 905)}
    for cell_rows in (25, 4096):
        out = vector_copies.vector_copies(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), cell_rows=cell_rows).collect()
        assert {r.vec_id: (r.n_links, r.component_id) for r in out} == expected
        assert all(r.kept == (r.vec_id == r.component_id) for r in out)


def test_vectors_are_dealt_a_bounded_number_at_a_time():
    # Vectors made up so close together that each has to visit the cell of every pivot.
    vectors = 1 + np.random.default_rng(3).normal(size=(2000, 64)) * 0.01
    rows = pa.record_batch({"node": [str(i) for i in range(2000)], "copies": pa.array([1] * 2000, pa.int64()), "embedding": vectors.tolist()})
    pivots = {64: vectors[:500] / np.linalg.norm(vectors[:500], axis=1, keepdims=True)}
    dealt = [b.num_rows for b in vector_copies._cells(pivots, 0.3)(iter([rows]))]
    assert sum(dealt) == 2000 * 500 and max(dealt) * 64 <= vector_copies.DEALT_VALUES


def test_repeated_bytes_against_all_strings(spark):
    rows = [(r[0], r[1]) for r in odd_documents() if r[0] not in (46, 47)] + [(50, "é" * 120 + "ab" * 90), (51, "z" * 99), (52, "ab" * 60 + "y")]
    rows += [(None, "only without a name " * 3 + prose(random.Random(2), "aa", 60))] * 2
    seen, expected = set(), {}
    for i, text in sorted(set(rows), key=lambda r: (r[0] is None, r[0] or 0, r[1] or "")):   # repeated rows count as one document
        data = (text or "").encode()
        gone = set()
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                gone.update(range(p, p + 100))
            seen.add(data[p:p + 100])
        kept = bytes(b for p, b in enumerate(data) if p not in gone)
        expected[i, text] = (i, len(data), len(gone), sum(p - 1 not in gone for p in gone), hashlib.sha256(kept).hexdigest())
    out = repeated_bytes.removal_digests(repeated_bytes.drop_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string")))
    assert Counter(map(tuple, out.collect())) == Counter(expected[r] for r in rows)


def test_operators_take_odd_rows_and_clashing_columns(odd):
    n = len(odd_documents())
    assert repeated_bytes.drop_repeated_bytes(odd).count() == n
    assert disclosure.find_personal_data(odd.withColumn("spans", F.lit(1))).count() == n
    assert near_copies.near_copy_classes(odd).count() == n
    assert language.detect_languages(odd.withColumn("score", F.lit("x")), language.fit_on_sample(odd)).count() == n


def test_pipeline_stages_keep_the_columns(spark, odd):
    docs = odd
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, "").checkpoint()
        assert docs.columns[:len(before.columns)] == before.columns and docs.count() > 0, name
    assert docs.columns[-1] == "ids" and os.environ["TOKENIZER_DIR"]


def test_a_passage_in_many_documents_is_sent_once_per_slice(spark):
    rng = random.Random(15)
    shared = prose(rng, "aa", 60)
    rows = [(i, f"{prose(rng, 'bb', 20)} {shared} {prose(rng, 'cc', 20)}") for i in range(300)]
    seen, expected = set(), {}
    for i, text in rows:
        data, gone = text.encode(), set()
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                gone.update(range(p, p + 100))
            seen.add(data[p:p + 100])
        expected[i] = bytes(b for p, b in enumerate(data) if p not in gone)
    out = repeated_bytes.drop_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1))
    assert {r.doc_id: bytes(r.kept) for r in out.collect()} == expected
    assert len(expected[0]) > len(expected[299]) + 100


def test_seeds_of_several_texts_are_found_however_they_are_dealt():
    random = np.random.default_rng(1)
    for _ in range(100):
        slices = [random.integers(-15, 15, random.integers(0, 9)) * 4 for _ in range(3)]
        seeds = np.concatenate(slices)
        marked = np.concatenate([s | repeated_bytes._places_in_slice(s) for s in slices])
        found = []
        for task in (marked & 3 == repeated_bytes.FURTHER, marked & 3 != repeated_bytes.FURTHER):
            rows = np.flatnonzero(task)[np.argsort(marked[task], kind="stable")]
            batches = (pa.record_batch({"seed": marked[part], "doc_key": part}) for part in np.split(rows, np.sort(random.integers(0, len(rows) + 1, 3))))
            found += [n for kept in repeated_bytes._shared_seeds(batches) for n in kept["doc_key"].to_pylist()]
        assert sorted(found) == [n for n, s in enumerate(seeds) if (seeds == s).sum() > 1]
