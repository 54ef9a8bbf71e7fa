"""Corpus operators against brute-force versions, on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from marquee.llm import bpe, exact_dedup, jaccard_join, language, line_dedup, packing, quality_rules, substring_dedup, toxicity

COLUMNS = "doc_id bigint, text string, n_words int, row string"  # the last two clash with names of results
PASSAGE = " ".join(f"passage{i}" for i in range(40))


def words(text: str | None) -> list[str]:
    return re.findall("[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, count: int) -> str:
    return " ".join(f"w{(seed * 7919 + i * i * 31 + i) % 5003}" for i in range(count))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    rows = [prose(i, 20 + 9 * i) for i in range(12)]
    rows += [rows[3], rows[3], None, "", "  \n\t ", "one", "two words", "Ünï cödé 漢字 😀", "x" * 700 + " tail"]
    rows += [f"{prose(50, 30)} {PASSAGE} {prose(51, 8)}", f"{PASSAGE}\n{prose(52, 30)}", f"{prose(53, 3)} {PASSAGE}"]
    rows += [rows[9].replace("w1", "W1", 1), rows[9] + " more", "a b c\n" * 30, prose(60, 9000)]
    return [(number, text, 1, "r") for number, text in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def test_repeated_passages_are_cut(docs, texts, empty):
    first = {}
    for number, text, *_ in texts:
        own = words(text)
        for i in range(len(own) - 12):
            first.setdefault(tuple(own[i:i + 13]), number)
    for suffixes in (substring_dedup.SUFFIXES, 500):
        cut = {r.row.doc_id: r for r in substring_dedup.cut_repeats(docs, suffixes=suffixes).collect()}
        assert len(cut) == len(texts)
        for number, text, *_ in texts:
            own = words(text)
            gone = {i + k for i in range(len(own) - 12) if first[tuple(own[i:i + 13])] < number for k in range(13)}
            row = cut[number]
            assert (row.n_words, row.n_removed) == (len(own), len(gone))
            assert words(row.row.text) == [x for i, x in enumerate(own) if i not in gone]
            assert row.row.row == "r"
    assert substring_dedup.cut_repeats(empty).count() == 0


def test_prefix_tables_grow_with_the_text():
    sizes = [substring_dedup._table_size(gigabytes << 30, substring_dedup.SUFFIXES) for gigabytes in (0, 1, 30, 300, 100_000)]
    assert sizes == [4096, 4096, 1 << 17, 1 << 20, substring_dedup.MOST_SLOTS]


def test_substring_null_and_repeated_ids(spark):
    rows = [(None, PASSAGE, 1, "a"), (5, PASSAGE, 1, "b"), (5, PASSAGE, 1, "b"), (7, PASSAGE, 1, "c")]
    cut = substring_dedup.cut_repeats(spark.createDataFrame(rows, COLUMNS)).collect()
    assert sorted((r.row.row, r.n_removed) for r in cut) == [("a", 40), ("b", 0), ("b", 0), ("c", 40)]


def test_exact_copies(spark, docs, texts, empty, monkeypatch):
    groups = defaultdict(list)
    for number, text, *_ in texts:
        groups[text or ""].append(number)
    for share in (exact_dedup.HOT_SHARE, 10**6):
        monkeypatch.setattr(exact_dedup, "HOT_SHARE", share)  # the second makes every copied text hot
        found = exact_dedup.group_members(docs).collect()
        assert len(found) == len(texts)
        for row in found:
            text = texts[row.doc_id][1] or ""
            assert (row.keep_id, row.group_size) == (max(groups[text]), len(groups[text]))
            assert row.kept == (row.doc_id == row.keep_id)
            assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert sorted(r.doc_id for r in exact_dedup.keep_one(docs).collect()) == sorted(map(max, groups.values()))
    repeated = spark.createDataFrame([(1, "a", 1, "r"), (1, "a", 1, "r"), (None, "b", 1, "r"), (None, "b", 1, "r")], COLUMNS)
    kept = exact_dedup.keep_one(repeated)
    assert sorted(r.text for r in kept.collect()) == ["a", "b"] and kept.columns == repeated.columns
    assert exact_dedup.group_members(empty).count() == exact_dedup.keep_one(empty).count() == 0


def _components(texts: list[tuple], size: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for number, text, *_ in texts:
        own = words(re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
        sets[number] = {tuple(own[i:i + size]) for i in range(max(1, len(own) - size + 1))} if own else set()
    root = {number: number for number in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if a != b and x and 100 * len(x & y) >= percent * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    return {number: (len(sets[number]), root[number]) for number in sets}


def test_near_duplicates(spark, empty):
    base = [prose(i, n) for i, n in enumerate([3, 4, 5, 8, 12, 30, 90, 200])]
    rows = [None, "", *base, *base]
    for text in base:
        own = text.split()
        rows += [" ".join(own[:k] + ["new"] + own[k + 1:]) for k in range(0, len(own), max(1, len(own) // 6))]
        rows += [" ".join(own[:-1]), text.upper(), text + " " + text]
    texts = [(number, text, 1, "r") for number, text in enumerate(rows)]
    docs = spark.createDataFrame(texts, COLUMNS).repartition(3)
    for size, percent in ((4, 85), (5, 80)):
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_groups(docs, size, percent).collect()}
        assert found == _components(texts, size, percent)
    kept = jaccard_join.keep_one(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(n for n, (_, c) in found.items() if n == c)
    assert kept.columns == docs.columns
    assert jaccard_join.near_groups(empty).count() == 0


def test_large_group_is_split(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "GROUP", 5)
    own = prose(3, 80).split()
    texts = [(number, " ".join(own[:number] + [f"edit{number}"] + own[number + 1:]), 1, "r") for number in range(40)]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_groups(spark.createDataFrame(texts, COLUMNS), 4, 85).collect()}
    assert found == _components(texts, 4, 85)


def test_quality_measures_and_verdicts(docs, texts, empty):
    names = ["words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    good = set()
    for row in quality_rules._measured(quality_rules._held(docs, "text"), names).collect():
        text = texts[row.row.doc_id][1] or ""
        own = words(text)
        seen = Counter(tuple(own[i:i + 3]) for i in range(len(own) - 2))
        covered = {i + k for i in range(len(own) - 2) if seen[tuple(own[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if words(x)]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(own), sum(map(len, own)), len(covered))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_symbols == len(re.findall("[#*$%&|<>]", text))
        if len(own) >= 50 and 2 * len(covered) <= len(own):
            good.add(row.row.doc_id)
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == good
    assert quality_rules.keep_good(empty).count() == 0


def test_repeats_with_colliding_hashes(spark, monkeypatch):
    # Made-up texts of few different words; 4 bits of hash leave many unequal windows with equal hashes.
    monkeypatch.setattr(quality_rules, "_POSITION_BITS", 60)
    draw = random.Random(5)
    texts = {number: [f"w{draw.randrange(9)}" for _ in range(60)] for number in range(60)}
    rows = spark.createDataFrame([(number, " ".join(own)) for number, own in texts.items()], "doc_id long, text string")
    for row in quality_rules._measured(quality_rules._held(rows, "text"), ["words", "n_repeat_words"]).collect():
        own = texts[row.row.doc_id]
        seen = Counter(tuple(own[i:i + 3]) for i in range(58))
        assert row.n_repeat_words == len({i + k for i in range(58) if seen[tuple(own[i:i + 3])] > 1 for k in range(3)})


def test_rejected_texts_are_not_measured_further(spark):
    # Made-up texts: too short, digits only, lines that end in dots, and plain words.
    digits = " ".join(str(number) for number in range(1000, 1060))
    dots = "\n".join(prose(number, 12) + " ..." for number in range(6))
    rows = spark.createDataFrame([(1, "few words"), (2, digits), (3, dots), (4, prose(1, 60))], "doc_id long, text string")
    judged = quality_rules._judged(quality_rules._held(rows, "text"), ["too_short", "few_letters", "cut_lines"])
    assert [(row.failed, row.n_letter_words is None, row.n_cut_lines is None) for row in judged.orderBy("row.doc_id").collect()] == [
        ("too_short", True, True), ("few_letters", False, True), ("cut_lines", False, False), (None, False, False)]


def test_bars_are_symbols(spark):
    # Made-up texts: words with bars strewn between them, words with symbols stuck to them, and plain words.
    bars = " | ".join(f"word{number}" for number in range(60))
    noise = " ".join(f"word{number}$$$" for number in range(60))
    rows = spark.createDataFrame([(1, bars), (2, noise), (3, prose(1, 60))], "doc_id long, text string")
    assert [row.doc_id for row in quality_rules.keep_good(rows).collect()] == [3]


def test_symbol_rule_agrees_with_labels(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id")
    kept = quality_rules.keep_good(docs, rules=["symbol_heavy"])
    assert kept.where("quality = 1").count() == docs.where("quality = 1").count()
    assert kept.where("quality = 0 AND text LIKE '% | % | % | %'").count() == 0


def _tokenizer():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(bpe.default_vocabulary())
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def test_bpe_equals_the_library(spark, docs, texts, empty):
    tokenizer = _tokenizer()
    odd = ["it's 'll  've\n\n x", "<|endoftext|> a<|endoftext|>", " ", "　a \x85b​", "=" * 900, "1' 2'd ''s", "ab" * 400]
    more = spark.createDataFrame([(100 + n, t, 1, "r") for n, t in enumerate(odd)], COLUMNS)
    expected = {n: t or "" for n, t, *_ in texts} | {100 + n: t for n, t in enumerate(odd)}
    rows = bpe.round_trip(docs.union(more)).collect()
    assert len(rows) == len(expected)
    for row in rows:
        ids = tokenizer.encode(expected[row.rest.doc_id], add_special_tokens=False).ids
        assert list(struct.unpack(f"<{len(row.ids) // 4}I", row.ids)) == ids
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False) == expected[row.rest.doc_id]
    assert bpe.round_trip(empty).count() == 0


def test_transducer_holds_little(monkeypatch):
    vocabulary = bpe.Vocabulary(bpe.default_vocabulary())
    piece = ("abcthequick" * 900).encode()
    transducer, tokens, most = bpe.Transducer(vocabulary), [], 0
    for start in range(0, len(piece), 300):
        tokens += transducer.feed(piece[start:start + 300])
        most = max(most, len(transducer.data))
    tokens += transducer.finish()
    assert tokens == _tokenizer().encode(piece.decode(), add_special_tokens=False).ids
    assert most < 1000


def test_decoder_waits_for_whole_characters():
    tokens = {0: "é".encode()[:1], 1: "é".encode()[1:], 2: b"x"}
    assert list(bpe.decode_parts(tokens, [[0], [1, 2], [0]])) == ["", "éx", "", "�"]


def test_packing_keeps_every_token_once(docs, texts, empty):
    tokenizer = _tokenizer()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in packing.pack_documents(docs).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    for number, text, *_ in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END]
        own = sorted(pieces[number], key=lambda x: x.start)
        assert b"".join(bytes(x.ids) for x in own) == struct.pack(f"<{len(ids)}I", *ids)
        assert all(x.doc_tokens == len(ids) for x in own)
        assert [x.start for x in own] == [sum(y.length for y in own[:i]) for i in range(len(own))]
    lengths = []
    for rows in sequences.values():
        rows.sort(key=lambda x: x.offset)
        assert [x.offset for x in rows] == [sum(y.length for y in rows[:i]) for i in range(len(rows))]
        lengths.append(sum(x.length for x in rows))
    assert max(lengths) <= packing.TIERS[-1]
    assert sum(n not in packing.TIERS for n in lengths) <= docs.rdd.getNumPartitions()
    assert packing.pack_documents(empty).count() == 0


def test_language_on_held_out_texts(spark, empty):
    alphabets = {"aa": "abcde", "bb": "vwxyz", "cc": "ñöéß"}
    rows = [(i, lang, " ".join("".join(letters[(i * 7 + k * j) % len(letters)] for k in range(5)) for j in range(1, 30)))
            for i in range(90) for lang, letters in [list(alphabets.items())[i % 3]]]
    texts = spark.createDataFrame(rows, "id bigint, lang string, body string")
    network = language.train(texts.where("id < 60"))
    assert network.languages == sorted(alphabets)
    found = language.predict(texts.where("id >= 60"), network, "id", "body").join(texts, "id")
    assert found.where("lang = lang_pred AND score BETWEEN 0 AND 1").count() == 30
    odd = spark.createDataFrame([(1, None, 1, "r"), (2, "", 1, "r"), (3, "12 !?", 1, "r")], COLUMNS)
    assert {(r.lang_pred, r.score) for r in language.predict(odd, network).collect()} == {("und", 0.0)}
    assert language.predict(empty, network).count() == 0


def test_toxicity_on_held_out_texts(spark, empty):
    # Made-up words stand for insults.
    rows = [(i, prose(i, 40) + (f". Grumblefoot{'!' * (i % 3)} {prose(i, 9)}" if i % 3 == 0 else "")) for i in range(400)]
    texts = spark.createDataFrame(rows, "id bigint, body string")
    labels = texts.where("id < 300").select("id", (F.col("id") % 3 == 0).cast("int").alias("label"))
    model = toxicity.train(texts, labels)
    assert len(model[0]) < 1000
    scores = toxicity.score(texts.where("id >= 300"), model, "id", "body").collect()
    assert sum((r.score >= 0.5) == (r.id % 3 == 0) for r in scores) >= 98
    odd = toxicity.score(spark.createDataFrame([(None, None, 1, "r"), (2, "", 1, "r")], COLUMNS), model).collect()
    assert len({r.score for r in odd}) == 1 and 0 <= odd[0].score < 0.5
    assert toxicity.score(empty, model).count() == 0


def test_site_boilerplate(spark):
    page = "<html><script>x<p></script><ul><li><a href='/'>Home</a></li></ul><p>Text {0}</p><p>Text {0}</p><footer>All rights</footer></html>"
    rows = [(i, f"https://A.example:80/{i}", page.format(i)) for i in range(5)] + [(9, "http://b.example", page.format(9)), (10, None, None)]
    kept = {r.row.page_id: (r.host, r.kept) for r in line_dedup.without_boilerplate(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert kept[0] == ("a.example", ["Text 0", "Text 0"])
    assert kept[9] == ("b.example", ["Home", "Text 9", "Text 9", "All rights"])
    assert kept[10] == ("", [])
    assert line_dedup.without_boilerplate(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0


def test_lines_of_white_space_are_dropped(spark):
    rows = [(1, "http://a.example", "<p>One\t</p>\r\n\t\r\n<p>\x0b</p>\r\n<p> Two</p>\r\n")]
    row = line_dedup.without_boilerplate(spark.createDataFrame(rows, "page_id bigint, url string, html string")).first()
    assert row.lines == ["One", "Two"]


def test_one_of_repeated_rows_stays(spark):
    rows = [(1, "a", 1, "r"), (2, "a", 1, "r"), (2, "a", 1, "r"), (None, "b", 1, "r"), (None, "b", 1, "r")]
    found = exact_dedup.group_members(spark.createDataFrame(rows, COLUMNS)).collect()
    assert sorted((row.doc_id or 0, row.group_size, row.kept) for row in found) == [(0, 2, False), (0, 2, True), (1, 3, False), (2, 3, False), (2, 3, True)]


def test_boilerplate_of_one_section(spark):
    # Made-up pages: ten sections with a menu each, an ad on every tenth page, and a sentence that two pages share.
    page = "<ul><li>Menu {0}</li></ul><div>Buy now {1}</div><p>Text {2}</p><p>Shared {3}</p>"
    rows = [(i, f"https://a.example/{i // 6}/{i}", page.format(i // 6, i % 10, i, i // 2)) for i in range(60)]
    kept = {r.row.page_id: r.kept for r in line_dedup.without_boilerplate(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert kept == {i: [f"Text {i}", f"Shared {i // 2}"] for i in range(60)}


def test_crc_of_tokens_is_that_of_zlib(docs):
    row = packing.pack_documents(docs).select("ids", F.crc32("ids").alias("crc")).first()
    assert row.crc == zlib.crc32(bytes(row.ids))
