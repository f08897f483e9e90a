"""The corpus operators against plain re-computations on small made-up rows.

All texts, names, credentials and numbers here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from solarcast.llm import (archives, decontamination, language, language_model, packing, pseudonyms, quality, recurrent,
                           repair, secret_scan, simhash, token_files)
from solarcast.llm.boosting import fit_forest
from solarcast.llm.tagger import ChainField
from solarcast.llm.tokens import Coder
from solarcast.plans.run import Run

SCHEMA = "doc_id long, text string, lang string, kept string, fp string, words string"
SECRET = 'token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"'


def _sentence(draw: random.Random, n: int, alphabet: str = "abcdefgh") -> str:
    return " ".join("".join(draw.choices(alphabet, k=draw.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    draw = random.Random(5)
    base = [_sentence(draw, draw.randint(55, 90)) for _ in range(25)]
    near = [b.replace(b.split()[7], "zz", 1) for b in base[:6]]
    return [
        *base, *near, base[0], base[0], None, "", " \n\t ", "Ä ñ É x", "one", "two words", "a a a a a a\na a\na a",
        _sentence(draw, 30_000), f"{base[3]} {SECRET} {base[4]}", "mail a.b9@example.com or +1 (415) 555-0137, 10.1.2.3  x",
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Extra columns bear names that the operators use for their own results."""
    rows = [(i, t, None, "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_quality_counts_and_filter(spark, docs, texts):
    empty = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.train(docs, empty) is None
    found = _by_id(quality.score(docs, None, ["doc_id"]))
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        grams = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        count = Counter(grams)
        again = {k + s for k, g in enumerate(grams) if count[g] > 1 for s in range(3)}
        assert (found[i]["n_words"], found[i]["word_chars"], found[i]["n_repeat_words"]) == (len(words), sum(map(len, words)), len(again))
        assert found[i]["base_failed"] == (len(words) < 50 or 100 * len(again) > 50 * len(words))
    kept = quality.filter_documents(docs, empty)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {i for i, r in found.items() if r["kept"]}
    assert quality.filter_documents(docs.limit(0), empty).count() == 0


def test_forest_is_monotone_and_learns():
    draw = np.random.default_rng(0)
    x = draw.random((2000, 2))
    y = (x[:, 0] + 0.3 * np.sin(9 * x[:, 1]) + draw.normal(0, 0.2, 2000) > 0.6).astype(float)
    forest = fit_forest(x, y, {0: 1})
    assert ((forest.probability(x) > 0.5) == y).mean() > 0.85
    line = np.c_[np.linspace(0, 1, 200), np.full(200, 0.4)]
    assert (np.diff(forest.margin(line)) >= -1e-12).all()


def test_simhash_groups_equal_brute_force(spark, docs, texts):
    found = _by_id(simhash.near_duplicates(docs, Run(spark, "t")))
    prints = {i: simhash.fingerprint(t) & (1 << 64) - 1 for i, t in enumerate(texts)}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
    assert {i: r["component_id"] for i, r in found.items()} == group
    kept = simhash.drop_near_duplicates(docs.unionByName(docs.limit(5)), Run(spark, "t"))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group.values())) and kept.columns == docs.columns
    assert simhash.near_duplicates(docs.limit(0), Run(spark, "t")).count() == 0
    # Different texts under one doc_id both stay; copies without a doc_id are dropped like any other.
    rows = [(1, texts[0]), (1, texts[1]), (2, texts[1]), (None, texts[1]), (None, texts[2]), (None, texts[2]), (None, texts[3])]
    left = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), Run(spark, "t")).collect()
    assert sorted(map(tuple, left), key=str) == sorted([rows[0], rows[1], rows[4], rows[6]], key=str)


@pytest.mark.parametrize("bits", [0, 2, 3, 5])
def test_grid_join_finds_every_link(spark, bits):
    draw = random.Random(bits)
    values = {draw.getrandbits(64) for _ in range(60)}
    for v in list(values):
        for flips in range(7):
            values.add(v ^ sum(1 << b for b in draw.sample(range(64), flips)))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    found = simhash.links(spark.createDataFrame([(v,) for v in signed], "fp long"), bits)
    mask = (1 << 64) - 1
    expected = {frozenset((a, b)) for a in signed for b in signed if a < b and ((a ^ b) & mask).bit_count() <= bits}
    assert {frozenset(r) for r in found.collect()} == expected


def test_contamination_equals_brute_force(spark, docs, texts):
    item = lambda i, a, b: " ".join(texts[i].split()[a:b]).upper()
    items = [(1, item(2, 10, 40)), (2, item(2, 10, 40)), (3, item(5, 0, 9)), (4, "É x"), (5, None), (6, "..."), (7, "a"), (8, item(9, 50, 55) + " zq")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = _by_id(decontamination.contamination(docs, bench, Run(spark, "t")))
    lower = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for i, text in enumerate(texts):
        words, hit, ids = lower(text), set(), set()
        for item_id, other in items:
            w = lower(other)
            n = min(13, len(w))
            windows = {tuple(w[k:k + n]) for k in range(len(w) - n + 1)} if n else set()
            for k in range(len(words) - n + 1):
                if tuple(words[k:k + n]) in windows:
                    hit |= set(range(k, k + n))
                    ids.add(str(item_id))
        assert (found[i]["n_words"], found[i]["n_hit"], set(found[i]["item_ids"])) == (len(words), len(hit), ids), i
    kept = decontamination.drop_contaminated(docs, bench, Run(spark, "t"))
    assert kept.count() == sum(not r["contaminated"] for r in found.values()) and kept.columns == docs.columns
    # Rows with the same doc_id, or without one, are judged apart.
    mixed = spark.createDataFrame([(k, t, "x") for k in (1, None) for t in (texts[5], texts[6])], "doc_id long, text string, key string")
    left = decontamination.drop_contaminated(mixed, bench.filter("item_id = 3"), Run(spark, "t")).collect()
    assert sorted(map(tuple, left), key=str) == [(1, texts[6], "x"), (None, texts[6], "x")]
    clean = decontamination.contamination(docs, bench.limit(0), Run(spark, "t"))
    assert not any(r["contaminated"] for r in clean.collect())


def test_pseudonyms_keep_format_and_link_equal_values(docs):
    replace = pseudonyms.Pseudonymiser(b"test")
    for text in ["4111 1111 1111 1111", "+1 (415) 555-0137", "10.1.2.3", "2024-02-29", "31.12.1999", "ann.lee7@example.com",
                 "123-45-6789", "GB82 WEST 1234 5698 7654 32"]:
        made, found = replace(f"x {text} y")
        assert made == replace(f"x {text} y")[0] and made != f"x {text} y" and len(found) == 1, text
        shape = lambda s: re.sub("[0-9]", "9", re.sub("[a-z]", "a", s))
        assert shape(made) == shape(f"x {text} y") or "." in text  # octets may differ in length
        assert len(replace(made)[1]) == 1  # the pseudonym passes the same check
    for plain in ["4111 1111 1111 1112", "2023-02-30", "300.1.2.3", "no data"]:
        assert replace(plain) == (plain, [])
    assert replace("call 415-555-0137")[0][-8:] == replace("+1 (415) 555-0137")[0][-8:]
    permute = pseudonyms.Permutation(b"k")
    assert sorted(permute(v, 97, "t") for v in range(97)) == list(range(97))
    made = pseudonyms.pseudonymise_documents(docs, "test")
    assert made.columns == docs.columns and made.count() == docs.count()


def test_account_numbers_end_before_the_next_word():
    replace = pseudonyms.Pseudonymiser(b"test")
    for number in ["ES9121000418450200051332", "ES91 2100 0418 4502 0005 1332", "BE68539007547034", "GB82 WEST 1234 5698 7654 32"]:
        alone = replace(number)[0]
        assert alone != number
        for rest in [" EUR", " 100", " EURO NOW", " SEPA"]:
            assert replace(number + rest) == (alone + rest, [("iban", 0, len(number))])
        text, found = replace(f"{number} 4111 1111 1111 1111")
        assert text.startswith(alone + " ") and [kind for kind, _, _ in found] == ["iban", "card"]


def test_every_kind_of_value_is_replaced_in_a_text_of_its_own(spark):
    values = ["4111111111111111", "415-555-0137", "+46 70 123 45 67", "1.2.3.4", "2024-02-29", "03/14/2024", "1/2/2024", "31.12.1999",
              "a@example.com", "123-45-6789", "GB82 WEST 1234 5698 7654 32", "LU46001ABCDEFGHIJKLM"]
    table = spark.createDataFrame([(i, f"x {v} y") for i, v in enumerate(values)], "doc_id long, text string")
    found = _by_id(pseudonyms.pseudonymise(table, "test"))
    replace = pseudonyms.Pseudonymiser(b"test")
    for i, value in enumerate(values):
        text, spans = replace(f"x {value} y")
        assert (found[i]["text"], len(found[i]["spans"])) == (text, 1) and len(spans) == 1, value


def test_languages_are_told_apart(spark):
    draw = random.Random(1)
    rows = [(i, _sentence(draw, 40, "aeiourst" if i % 2 else "bdgkmnzu"), "xx" if i % 2 else "yy") for i in range(120)]
    table = spark.createDataFrame([*rows, (200, None, "xx"), (201, "12 !", None)], "doc_id long, text string, lang string")
    found = _by_id(language.predict(table, language.train(table.filter("doc_id % 3 > 0"))))
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows)
    assert {found[i]["lang_pred"] for i in (200, 201)} == {"und"}
    assert {r["lang_pred"] for r in language.predict(table, language.train(table.limit(0))).collect()} == {"und"}


def test_languages_made_of_copies_are_learned(spark):
    draw = random.Random(2)
    few = [_sentence(draw, 40, "aeiourst") for _ in range(3)]
    many = [_sentence(draw, 40, "bdgkmnzu") for _ in range(60)]
    rows = [(few[i % 3], "xx") for i in range(30_000)] + [(t, "yy") for t in many]
    table = spark.createDataFrame(rows, "text string, lang string")
    model = language.train(table)
    assert model["lang"].tolist().count("xx") == 3 and "yy" in model["lang"]
    # Every one of the few texts is a centroid of its own.
    found = language.predict(table.distinct(), model).filter("lang = 'xx'").collect()
    assert all(r["lang_pred"] == "xx" and r["score"] > 0.999 for r in found)


def test_language_model_scores(spark, docs, texts):
    found = _by_id(language_model.score(docs, docs.filter("doc_id % 5 > 0"), Run(spark, "t"), ["doc_id"]))
    words = {i: language_model.words_of(t) for i, t in enumerate(texts)}
    counts = Counter(w for i, ws in words.items() if i % 5 for w in ws)
    total = sum(counts.values())
    for i, ws in words.items():
        base = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in ws)
        assert found[i]["base_score"] == pytest.approx(base) and found[i]["n_known"] == sum(w in counts for w in ws)
        assert found[i]["train_tokens"] == total and found[i]["score"] < 0
    assert language_model.score(docs, docs.limit(0), Run(spark, "t"), ["doc_id"]).count() == len(texts)


def test_recurrent_model_learns_from_every_document(spark, monkeypatch):
    average, fitted = language_model._average, []
    n, mean = average([(1, np.float32([1, 4]).tobytes()), (3, np.float32([5, 0]).tobytes())])
    assert n == 4 and mean.tolist() == [4, 1]
    monkeypatch.setattr(language_model, "_average", lambda fits: fitted.append(average(fits)) or fitted[-1])
    table = spark.range(3000).selectExpr("id AS doc_id", "concat('a b w', id) AS text").repartition(5)
    found = language_model.score(table, table, Run(spark, "t"), ["doc_id"], known_to_model=1500)
    assert len(fitted) == language_model.ROUNDS and sum(n for n, _ in fitted) == 12_000  # three words and the end mark each
    assert found.filter("score < base_score").count() == 0


def test_each_round_fits_other_texts(monkeypatch):
    monkeypatch.setattr(language_model, "LONGEST_FITTED", 4)
    ids = np.array([1, 0, 2, 3, 0, 0, 4, 5, 6, 7, 8, 9, 0, 1, 0])
    rounds = [[t.tolist() for t in language_model.share_of_round(ids, turn)] for turn in range(language_model.ROUNDS)]
    assert rounds == [[[1, 0], [4, 5, 6, 7], [8, 9, 0]], [[2, 3, 0], [1, 0]], [[0]]]
    assert language_model.share_of_round(ids[:2], 1) == []


def test_recurrent_model_is_a_distribution_and_uses_its_state(monkeypatch):
    monkeypatch.setattr(recurrent, "CLASSES", 5)  # several classes among few words
    texts = [np.array([1, 2] * 20 + [0]) if i % 2 else np.array([2, 1] * 20 + [0]) for i in range(200)]
    model = recurrent.train(texts, 90, epochs=6)
    for start in ([], [1, 2, 1]):
        after = [recurrent.log_probabilities(model, [np.array([*start, w])])[0] for w in range(90)]
        before = recurrent.log_probabilities(model, [np.array(start)])[0] if start else 0.0
        assert np.exp(np.array(after) - before).sum() == pytest.approx(1, abs=1e-3)
    assert recurrent.log_probabilities(model, texts[:1])[0] / 41 > np.log(0.7)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piecewise_encoding_equals_the_tokenizer(texts, name):
    coder = Coder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    odd = ["a  b", " a", "a ", "a\n\nb", "a \n b\n", "it's 3 x", "<|endoftext|> b", "a\x1eb", "É́ İ", "\n", "x\ny, Y",
           "Hello. \u00a0World", "a \tb", "a\tb \nc", "a\n\nb\u00a0c d", "a \x1cb", "a\x1f b"]
    for text, ids in zip([*texts, *odd], coder.encode([*texts, *odd])):
        assert np.frombuffer(ids, "<u4").tolist() == coder.tokenizer.encode(text or "", add_special_tokens=False).ids, text


def test_repair_round_trip_and_gain():
    draw = np.random.default_rng(2)
    phrases = [draw.integers(0, 500, 6) for _ in range(20)]
    parts = [np.concatenate([phrases[k] for k in draw.integers(0, 20, n)]) for n in draw.integers(1, 80, 200)] + [np.array([2]), np.full(99, 7)]
    shard = repair.from_bytes(repair.to_bytes(repair.compress(np.concatenate(parts), np.array([len(p) for p in parts]))))
    grammar, cuts = repair.Grammar(shard), np.r_[0, np.cumsum(shard["doc_symbols"])]
    for k in random.Random(0).sample(range(len(parts)), 60) + [200, 201]:
        assert grammar.decode(shard["symbols"][cuts[k]:cuts[k + 1]]).tolist() == parts[k].tolist()
    assert len(shard["symbols"]) < sum(map(len, parts)) / 3


def test_token_files_and_packing(spark, docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coder = Coder(path)
    ids = {i: coder.encode([t])[0] + (2).to_bytes(4, "little") for i, t in enumerate(texts)}
    read = token_files.read_token_files(token_files.write_token_files(docs, path, Run(spark, "t"))).collect()
    at = 0
    for row in sorted(read, key=lambda r: r["doc_id"]):
        assert (row["start"], bytes(row["ids"])) == (at, ids[row["doc_id"]])
        at += len(row["ids"]) // 4
    assert len(read) == len(texts)
    whole, sequences = defaultdict(dict), defaultdict(list)
    for row in packing.pack_documents(docs, path).collect():
        whole[row["doc_id"]][row["start"]] = bytes(row["ids"])
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    assert {i: b"".join(p[k] for k in sorted(p)) for i, p in whole.items()} == ids
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 4096 and end & end - 1 == 0


def test_fill_reaches_the_best_sum():
    draw = random.Random(3)
    for _ in range(200):
        sizes, room = [draw.randint(1, 40) for _ in range(8)], draw.randint(1, 120)
        counts = Counter(sizes)
        best = max(s for s in (sum(v for k, v in enumerate(sizes) if m >> k & 1) for m in range(256)) if s <= room)
        chosen = packing.fill(counts, sorted(counts), room)
        assert sum(n * c for n, c in chosen.items()) == best and all(c <= counts[n] for n, c in chosen.items())


def test_secrets_and_tagger(spark, docs, texts):
    found = _by_id(secret_scan.find_secrets(docs, secret_scan.train(docs), ["doc_id"]))
    for i, text in enumerate(texts):
        base = [(s["start"], secret_scan.KINDS.index(s["kind"]), s["end"]) for s in found[i]["secrets"] if s["kind"] != "model"]
        assert base == secret_scan.base_spans(text or "")
    assert any(s["kind"] == "assign" for r in found.values() for s in r["secrets"])
    draw = np.random.default_rng(4)
    field = ChainField([5, 3])
    field.tables = [draw.normal(0, 3, t.shape) for t in field.tables]
    field.steps = draw.normal(0, 1, (3, 3))
    features = np.c_[draw.integers(0, 5, 300), draw.integers(0, 3, 300)]
    assert (field.decode(features) == field.viterbi(field.scores(features))).all()


def test_arc_archives_become_warc(spark):
    page = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + b"<p>x</p>" * 200

    def arc(version, *blocks):
        about = f"{version} 0 test\nfields\n"
        out = f"filedesc://a.arc 0.0.0.0 20010203040506 text/plain {len(about)}\n{about}\n".encode()
        for block in blocks:
            more = "" if version == 1 else " 200 - - 0 a.arc"
            out += f"http://a.example/q 192.0.2.7 20010203040506 text/html{more} {len(block)}\n".encode() + block + b"\n"
        return out

    rows = [(1, arc(1, page, b"HTTP/1.1 200 OK\r\n\r\nshort")), (2, arc(2, page)), (3, None), (4, b""), (5, arc(2, b"plain"))]
    records = archives.read_warc(archives.convert(spark.createDataFrame(rows, "key long, arc binary"), Run(spark, "t"))).collect()
    kinds = sorted((r["source"], r["record_type"], r["payload_bytes"]) for r in records)
    assert kinds == [(1, "response", 5), (1, "revisit", 1600), (2, "response", 1600), (5, "resource", 5)]
    by_id = {r["record_id"]: r for r in records}
    revisit = next(r for r in records if r["record_type"] == "revisit")
    assert by_id[revisit["refers_to_id"]]["source"] == 2
    assert revisit["payload_digest"] == hashlib.sha1(b"<p>x</p>" * 200).hexdigest()
    # Repeated archives, other content under the same key, and archives without a key.
    rows = [(1, arc(1, page)), (1, arc(1, page)), (1, arc(2, page)), (3, arc(2, page)), (3, arc(2, page)), (None, arc(1, page)), (None, arc(1, page))]
    records = archives.read_warc(archives.convert(spark.createDataFrame(rows, "key long, arc binary"), Run(spark, "t"))).collect()
    assert Counter(r["source"] for r in records) == {1: 3, 3: 2, None: 2} and len({r["record_id"] for r in records}) == 7
    (kept,) = [r for r in records if r["record_type"] == "response"]
    assert kept["source"] == 3 and {r["refers_to_id"] for r in records if r is not kept} == {kept["record_id"]}


def test_model_spans_stay_apart_from_patterns():
    spans = [(0, 0, 50), (10, 2, 20), (60, 1, 70)]
    more = [(15, 18), (30, 40), (50, 60), (55, 61), (70, 75), (80, 90)]
    apart = [(s, 3, e) for s, e in more if all(e <= a or s >= b for a, _, b in spans)]
    assert secret_scan.add_apart(spans, more, 3) == sorted(spans + apart) and len(apart) == 3


def test_archive_lines_may_lack_a_url():
    head = b"filedesc://a 0.0.0.0 20250601120000 text/plain 9\n1 0 test\n\n"
    found = list(archives.arc_records(head + b" 192.0.2.1 20250601120000 text/html 2\r\nab\nhttp://x/ 192.0.2.1 20250601120000 text/html 1\nc\n"))
    assert [(r["url"], r["block"]) for r in found] == [("", b"ab"), ("http://x/", b"c")]


@pytest.mark.parametrize("text", ["\u00bd \u00b2", "12 34", "\u2167", "...", "\u0301", ""])
def test_texts_without_a_letter_have_no_language(spark, text):
    model = language.train(spark.createDataFrame([("eine kleine Probe", "de"), ("a small sample", "en")], "text string, lang string"))
    rows = spark.createDataFrame([(1, text), (2, text + " kleine")], "doc_id long, text string")
    assert [r.lang_pred for r in language.predict(rows, model, ["doc_id"]).orderBy("doc_id").collect()] == ["und", "de"]


def test_long_words_and_many_secrets_take_seconds():
    """The hashes are made up; the long word stands for an embedded image."""
    import time

    draw = random.Random(1)
    image = "".join(draw.choices("ABCDEFGHabcdefgh01234567+/", k=1_000_000))
    hashes = " ".join(f"\u00e9 {draw.getrandbits(80):020x}" for _ in range(20_000))
    start = time.time()
    changed = pseudonyms.Pseudonymiser(b"k")(image + " mail a.b9@example.com (415) 555-0137.ab@example.com")
    assert [kind for kind, _, _ in changed[1]][-3:] == ["email", "phone", "email"]
    words = secret_scan.Words([hashes, "", hashes])
    finds = words.patterns()
    assert len(finds[0]) == 20_000 and (words.tagged(finds) > 0).sum() == 40_000
    assert time.time() - start < 20


def test_a_missing_pseudonym_key_is_reported(spark, caplog):
    from solarcast.llm.queries import pseudonym_key

    pseudonym_key(spark)
    assert "anyone can undo" in caplog.text
    caplog.clear()
    spark.conf.set("spark.solarcast.pseudonym.key", "made up for this test")
    try:
        assert pseudonym_key(spark) == "made up for this test" and not caplog.text
    finally:
        spark.conf.unset("spark.solarcast.pseudonym.key")
