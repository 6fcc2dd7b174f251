"""Corpus operators on small tables made up for the tests: odd rows, brute force and round trips."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerlake.llm import queries
from ledgerlake.llm.byte_windows import fit_languages, predict_languages
from ledgerlake.llm.exact_copies import exact_copies
from ledgerlake.llm.jaccard_join import near_duplicates
from ledgerlake.llm.legacy_archive import read_arc, read_warc, write_warc
from ledgerlake.llm.link_trust import judge_urls, spread_trust
from ledgerlake.llm.phrase_fingerprint import SIGNATURE, fingerprint, fingerprint_edits, limits_below
from ledgerlake.llm.piece_merges import PieceMerger, encode_and_decode
from ledgerlake.llm.string_kernel import fit_toxicity, score_toxicity, train
from ledgerlake.llm.token_files import round_trip
from ledgerlake.llm.vector_packing import Limits, Packer, pack_texts

DRAW = random.Random(5)
WORDS = ["".join(DRAW.choice("abdeilmnorstu") for _ in range(DRAW.randrange(2, 8))) for _ in range(400)]
SCHEMA = "doc_id long, text string, score string, _id int"  # the last two clash with names used inside


def prose(words: int) -> str:
    return " ".join(DRAW.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    base, long = prose(60), prose(6000)
    near = base.split()
    near[0] = "changed"
    made = [base, base, base.replace(" ", "\n\t", 1), " ".join(near), None, "", " ", "one two", "One  two", long, long + " end",
            "é" * 5, "tab\tand  two  spaces \n\n", "</s> <|endoftext|> ▁ \0"]
    return dict(enumerate([*made, *(prose(DRAW.randrange(1, 200)) for _ in range(30))]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "own", 1) for i, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_exact_copies(docs, empty, texts):
    def norm(t):
        return re.sub(r"[\x20\x09-\x0D]+", " ", t or "")

    for r in exact_copies(docs).collect():
        same = [i for i, t in texts.items() if norm(t) == norm(texts[r.doc_id])]
        assert (r.keep_id, r.group_size, r.kept) == (min(same), len(same), r.doc_id == min(same))
    assert exact_copies(empty).count() == 0


def test_near_duplicates_equal_brute_force(docs, empty, texts):
    def shingles(t):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    least = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    least[a] = least[b] = min(least[a], least[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert found == {i: (len(s), least[i]) for i, s in sets.items()}
    assert near_duplicates(empty).count() == 0


def test_fingerprints_of_edited_texts(docs, empty, texts):
    order = sorted(texts, reverse=True)
    rows = {r.doc_id: r for r in fingerprint_edits(docs).collect()}
    assert len(rows) == len(texts)
    for i, after in zip(order, [*order[1:], order[0]], strict=True):
        text, following = texts[i] or "", texts[after] or ""
        edited = text[:len(text) - len(text) // 3] + following[:len(text) // 3]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (rows[i].fingerprint, rows[i].edited_fingerprint) == (fingerprint(text), fingerprint(edited))
        assert 0 <= rows[i].near_next <= 1
    assert fingerprint_edits(empty).count() == 0


def phrases_of(text: str) -> set[str]:
    """The shortest strings not met before, one after another."""
    found: set[str] = set()
    start = 0
    for end in range(1, len(text) + 1):
        if text[start:end] not in found:
            found.add(text[start:end])
            start = end
    return found


def test_likeness_estimates_the_share_of_common_phrases(docs, texts):
    order = sorted(texts, reverse=True)
    rows = {r.doc_id: r for r in fingerprint_edits(docs).collect()}
    for i, after in zip(order, [*order[1:], order[0]], strict=True):
        own, following = phrases_of(texts[i] or ""), phrases_of(texts[after] or "")
        exact = len(own & following) / len(own | following) if own | following else 1.0
        assert rows[i].near_next == pytest.approx(exact, abs=0.2 if len(own | following) > SIGNATURE else 1e-9)


def test_places_between_limits(spark):
    values = [None, *range(-1, 12)]
    for limits in ([], [3], [0, 1, 5], list(range(0, 10, 2)), list(range(8))):
        column = F.array(*map(F.lit, limits)).cast("array<long>")
        rows = spark.createDataFrame([(v,) for v in values], "v long").select("v", limits_below(F.col("v"), column, len(limits)).alias("n"))
        assert {r.v: r.n for r in rows.collect()} == {v: 0 if v is None else sum(limit < v for limit in limits) for v in values}


def test_packed_pieces_cover_all_ids(docs, empty, texts):
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    pieces = pack_texts(docs, tokenizer("byte_bpe_50k.json")).toPandas()
    for i, text in texts.items():
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = pieces[pieces.doc_id == i].sort_values("start")
        assert [*own.start, len(ids)] == [0, *np.cumsum(own.length)]
        assert [zlib.crc32(ids[a:a + n]) for a, n in zip(own.start, own.length, strict=True)] == list(own.ids_crc32)
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        total = own.length.sum()
        assert list(own.offset) == [0, *np.cumsum(own.length)[:-1]] and total <= 1024 and not total & (total - 1)
    assert pack_texts(empty, tokenizer("byte_bpe_50k.json")).count() == 0


def test_packing_keeps_all_limits():
    packer, draw = Packer(Limits(tokens=100, segments=4, loss_tokens=50)), random.Random(3)
    sizes = [draw.randrange(1, 250) for _ in range(300)]
    made = [s for i, n in enumerate(sizes) for s in packer.add(i, n, n // 3)] + list(packer.fill(0))
    assert sum(p.length for s in made for p in s) == sum(sizes)
    assert sum(p.loss for s in made for p in s) == sum(n // 3 for n in sizes)
    for s in made:
        assert sum(p.length for p in s) <= 100 and len(s) <= 4 and sum(p.loss for p in s) <= 50


def test_token_files_round_trip(docs, empty, texts):
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    library.encode_special_tokens = True
    start = 0
    for r in round_trip(docs, tokenizer("word_bpe_49k.json")).orderBy("doc_id").collect():
        ids = np.array([*library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 1], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    assert round_trip(empty, tokenizer("word_bpe_49k.json")).count() == 0


def test_pieces_equal_the_library(docs, empty, texts):
    merger = PieceMerger(tokenizer("piece_bpe_32k.model"))
    parts = ["a", "The", " ", "  ", "\n", "é", "漢", "😀", "▁", ".", "ing", "\t", "<0x41>"]
    odd = ["".join(DRAW.choice(parts) for _ in range(DRAW.randrange(12))) for _ in range(500)] + [t or "" for t in texts.values()]
    for text, ids in zip(odd, merger.encode(odd), strict=True):
        assert ids.tolist() == merger.library.encode(text)
        assert merger.decode(ids.tolist()).decode() == merger.library.decode(ids.tolist())
    for letters in ("a", "ab", "abcdefghijklmnopqrstuvwxyzABCDEF0123456789+/", "eé漢😀\u0378x", " "):
        word = "".join(DRAW.choice(letters) for _ in range(20_000))
        assert next(merger.encode([word])).tolist() == merger.library.encode(word)
    assert encode_and_decode(docs, tokenizer("piece_bpe_32k.model")).count() == len(texts)
    assert encode_and_decode(empty, tokenizer("piece_bpe_32k.model")).count() == 0


def test_languages_are_learned(spark, empty):
    # Made-up languages: each has words of its own.
    own = {"aa": ["okatu", "lemiko", "natu"], "bb": ["schrink", "pfolz", "gerst"]}
    rows = [(i, " ".join(DRAW.choice(own[lang]) for _ in range(40)), lang) for i in range(80) for lang in own]
    network = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([("natu okatu lemiko natu",), ("gerst pfolz schrink",), (None,), ("12 !",)], "text string")
    found = predict_languages(asked, network).collect()
    assert [r.lang_pred for r in found] == ["aa", "bb", "und", "und"] and all(0 <= r.score <= 1 for r in found)
    assert fit_languages(empty.withColumnRenamed("score", "lang")) is None


def test_toxic_words_are_found_with_inserted_characters(spark):
    # Made-up insults stand in for real ones.
    insults = ["gruxop", "vizzek", "kwompy"]
    clean = [prose(40) for _ in range(300)]
    toxic = [" ".join([*prose(20).split(), DRAW.choice(insults), *prose(10).split(), DRAW.choice(insults)]) for _ in range(120)]
    machine = train(toxic, clean)
    held_out = [prose(30) + " gruxop " + prose(5) + " vizzek", prose(30) + " gru-xop " + prose(5) + " viz-zek", prose(40), None, ""]
    scores = [r.score for r in score_toxicity(spark.createDataFrame([(t,) for t in held_out], "text string"), machine).collect()]
    assert scores[0] >= 0.7 and scores[1] > max(scores[2:]) and max(scores[2:]) < 0.5
    assert train([], clean).chances(["gruxop"])[0] < 0.5


def test_archives_keep_payloads_and_refer_to_the_largest(spark, tmp_path):
    # Made-up archive records: copies, a short copy, an empty one, and bytes that are no text.
    bodies = [b"x" * 1500, b"x" * 1500, b"short", b"short", b"", b"\xff\r\n\r\nWARC/1.0\r\n" * 100, b"x" * 1500]

    def archive(name, version, numbered):
        fields = "URL IP-address Archive-date Content-type " + "Result-code Checksum Location Offset Filename " * (version == 2) + "Archive-length"
        about = f"{version} 0 test\n{fields}\n".encode()
        out = [f"filedesc://{name} 0.0.0.0 20000101000000 text/plain {len(about)}\n".encode() + about]
        for number, body in numbered:
            block = f"HTTP/1.0 200 OK\r\nNumber: {number}\r\n\r\n".encode() + body
            out.append(f"http://a.example/{number} 192.0.2.1 20000102030405 text/html{' 200 - - 0 f' * (version == 2)} {len(block)}\n".encode() + block)
        return name, b"\n".join(out)

    numbered = list(enumerate(bodies))
    files = spark.createDataFrame([archive("one", 1, numbered[:4]), archive("two", 2, numbered[4:]), ("none", None)], "path string, content binary")
    write_warc(read_arc(files).selectExpr("*", "cast(regexp_extract(head, 'Number: (.*)', 1) as long) as number"), str(tmp_path / "w"), "number")
    rows = {int(r.head.split("Number: ")[1]): r for r in read_warc(spark, str(tmp_path / "w")).collect()}
    assert {i: r.record_type for i, r in rows.items()} == {0: "revisit", 1: "revisit", **{i: "response" for i in range(2, 7)}}
    for i, body in numbered:
        assert rows[i].payload_digest == hashlib.sha1(body).hexdigest() and rows[i].date == "2000-01-02T03:04:05Z"
        assert rows[i].refers_to == (rows[6].record_id if i < 2 else None)


def test_links_spread_distrust_backwards(spark):
    pages = [(1, "http://bad.example/x", ""), (2, "http://friend.example/", '<a href="http://bad.example/x">'),
             (3, "http://good.example/", '<a href="http://other.example/">'), (4, "HTTP://Sub.BAD.example?q", None), (5, None, None), (6, "no address", "")]
    rules = {"bad.example/": "block", "good.example/": "allow"}
    found = {r.page_id: r for r in judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
    assert {i: r.verdict for i, r in found.items()} == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow", 6: "allow"}
    assert (found[4].host, found[4].path, found[4].rule, found[1].rule) == ("sub.bad.example", "", None, "bad.example/")


def test_distrust_does_not_shrink_with_the_number_of_linking_hosts(spark):
    bad, fine = '<a href="http://bad.example/">', '<a href="http://fine.example/">'
    pages = [(i, f"http://friend{i}.example/", bad) for i in range(30)]
    pages += [(30, "http://mixed.example/", bad + fine * 3), (31, "http://far.example/", '<a href="http://friend1.example/">')]
    found = {r.page_id: r for r in judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"),
                                              {"bad.example/": "block"}).collect()}
    assert {i for i, r in found.items() if r.verdict == "block"} == {*range(30), 31}
    assert found[0].distrust == pytest.approx(0.85) and found[30].distrust == pytest.approx(0.85 / 4)


def test_trust_in_a_link_cycle_settles(spark):
    seeds = spark.createDataFrame([("a", 1.0, 0.0), ("b", 0.0, 0.0)], "host string, trusted double, blocked double")
    edges = spark.createDataFrame([("a", "b", 1), ("b", "a", 1)], "src string, dst string, links long")
    trust = {r.host: r.trust for r in spread_trust(seeds, edges, tolerance=0.01).collect()}
    from_a, from_all = 0.85 / (1 - 0.85 ** 2), 0.85 / 0.15  # what the link from a to b brings
    assert trust == pytest.approx({"a": 1, "b": 0.85 * from_a / from_all}, abs=0.04)


@pytest.mark.parametrize("linking", [1, 100])
def test_trusted_links_do_not_outweigh_a_host_that_links_to_blocked_ones(spark, linking):
    pages = [(0, "http://doubtful.example/", '<a href="http://bad.example/">')]
    pages += [(i, f"http://n{i}.good.example/", '<a href="http://doubtful.example/">') for i in range(1, linking + 1)]
    found = judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"),
                       {"bad.example/": "block", "good.example/": "allow"}).filter("page_id = 0").first()
    assert found.verdict == "block"
    assert (found.trust, found.distrust) == pytest.approx((0.85, 0.85), abs=0.001)


def test_urls_of_an_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string, html string"), {"bad.example/": "block"}).count() == 0


def test_each_row_is_judged_by_its_own_text_when_ids_repeat_or_are_null(spark, tmp_path):
    def kept(stage, rows):
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        return sorted(((r.doc_id, r.text) for r in stage(spark, docs, "").collect()), key=str)

    rows = [(1, "a"), (1, "a"), (2, "a"), (2, "b"), (None, "c"), (None, "c"), (None, "a"), (3, "d")]
    assert kept(corpus_pipeline.drop_copies, rows) == sorted([(1, "a"), (2, "b"), (None, "c"), (3, "d")], key=str)
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = queries.exact_copy_groups(spark, str(tmp_path)).collect()
    assert len(found) == len(rows) and sum(r.kept for r in found) == 4

    base, other, third = prose(80), prose(80), prose(80)
    near = [(6, base + " x"), (6, other), (5, base), (None, base + " y"), (None, third)]
    assert kept(corpus_pipeline.drop_near_copies, near) == sorted([(5, base), (6, other), (None, third)], key=str)


def test_copies_and_frequent_languages_leave_room_for_others(spark):
    # Made-up texts: many copies in one language, a single text in another.
    rows = [(f"okatu lemiko natu {'abcdefgh'[i % 8]}{'abcdefgh'[i // 8]}", "aa") for i in range(60)] * 40
    network = fit_languages(spark.createDataFrame([*rows, ("schrink pfolz gerst", "bb")], "text string, lang string"), rows=30)
    assert network.languages == ["aa", "bb"]


def test_disguised_and_rare_toxic_words_are_found():
    # Made-up insults stand in for real ones; "gruxopil" and its like are each too rare to stand out as words.
    endings = ["il", "an", "ot", "ed", "um", "is", "or", "al", "ub", "et"]
    clean = [prose(40) for _ in range(300)]
    toxic = [f"{prose(20)} {DRAW.choice(['gruxop', 'vizzek'])} {prose(10)}" for _ in range(80)]
    toxic += [f"{prose(20)} gruxop{end} {prose(10)}" for end in endings]
    machine = train(toxic, clean)
    words = ["gruxop", "gru-xop", "g.r.u.x.o.p", "g r u x o p", "v i z z e k", "gruxopil", "gruxopesti"]
    assert min(machine.chances([f"{prose(20)} {word} {prose(10)}" for word in words])) >= 0.7
    assert np.mean(machine.chances([prose(31) for _ in range(100)]) < 0.5) > 0.97


def test_probabilities_hold_for_the_true_share_of_toxic_texts(spark):
    # A made-up insult stands in for a real one.
    rows = [(prose(30), 0) for _ in range(600)] + [(f"{prose(15)} gruxop {prose(15)}", 1) for _ in range(100)]
    labelled = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, toxic int")
    drawn = labelled.filter("toxic = 0").orderBy(F.xxhash64("text"), "text").limit(300).union(labelled.filter("toxic = 1"))
    asked = [f"{prose(15)} {word} {prose(15)}" for word in ["gruxop", "gruop", "rux", "amber"]]
    true, even = (fit_toxicity(table.drop("toxic"), table.drop("text"), clean_rows=300).chances(asked) for table in (labelled, drawn))
    assert np.log(even / (1 - even)) - np.log(true / (1 - true)) == pytest.approx(np.log(600 / 300), abs=0.01)


def test_toxic_words_differ_from_clean_ones_of_equal_length_in_korean_letters():
    # Made-up words of three Korean syllables; one of them marks the toxic texts.
    words = ["".join(chr(0xAC00 + DRAW.randrange(11172)) for _ in range(3)) for _ in range(200)]

    def row(*more: str) -> str:
        return " ".join([*(DRAW.choice(words[1:]) for _ in range(20)), *more, DRAW.choice(words[1:])])

    machine = train([row(words[0]) for _ in range(120)], [row() for _ in range(400)])
    assert min(machine.chances([row(words[0]) for _ in range(20)])) >= 0.7
    assert max(machine.chances([row() for _ in range(20)])) < 0.5
