"""The corpus operators on small tables, against plain versions of what they compute."""

import hashlib
import os
import re
import textwrap
import time
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash

from lustra.llm import bpe, contamination, fingerprints, language, licenses, lines, pseudonyms, repeats, simhash, toxicity
from lustra.llm.cuckoo import CuckooFilter
from lustra.llm.suffixes import equal_prefixes

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
SPACE = " \t\n\x0b\x0c\r"
LONG = "All of these words stand in a passage that is long enough to be found again in another text. "
#: Made-up documents: null, empty, one-letter and long texts, copies, ties and repeated rows.
ROWS = [
    (1, LONG + "First ending.\nShared line\nown one"), (2, "A start. " + LONG + "Second ending.\n shared LINE \n"), (3, LONG + "First ending.\nShared line\nown one"),
    (3, LONG + "First ending.\nShared line\nown one"), (4, None), (5, ""), (6, "x"), (7, "\n\n"), (8, "été ½ 漢字 🙂 'll  \t" * 3), (9, "ab " * 3000), (10, "... 123 !!"),
    (None, "No id, but a text. " + LONG), (12, "Shared line"), (13, "two words"), (14, LONG[:60]), (15, "x" * 49), (16, "x" * 50), (17, "x" * 51),
]


@pytest.fixture(scope="module")
def docs(spark):
    """The rows with further columns whose names the operators use inside."""
    rows = [(i, t, "en", "s", 1, "n", 0, -1) for i, t in ROWS]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, _found string, id int, digest int")


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def by_row(df, *columns):
    """Results in the order of ids and texts, to compare repeated rows too."""
    return sorted([tuple(r[c] for c in ("doc_id", *columns)) for r in df.collect()], key=repr)


def test_decontamination(spark, docs, nothing):
    items = [("a", LONG), ("b", "two words"), ("c", "!!"), ("d", None), ("e", LONG.upper() + "first"), (None, "x")]
    found = contamination.find_items(docs, spark.createDataFrame(items, "item_id string, text string"))
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 12)) if w and item else ():
            windows[tuple(w[i : i + 13])].add(item)
    expected = []
    for i, text in ROWS:
        w, hit, names = words(text), set(), set()
        for at in range(len(w)):
            for n in {len(k) for k in windows}:
                if at + n <= len(w) and (held := windows.get(tuple(w[at : at + n]))):
                    hit |= set(range(at, at + n))
                    names |= held
        expected.append((i, len(w), len(hit), sorted(names)))
    assert by_row(found, "n_words", "n_hit", "items") == sorted(expected, key=repr)
    items = spark.createDataFrame(items, "item_id string, text string")
    assert {r.doc_id for r in contamination.drop_contaminated(docs, items).collect()} == {4, 5, 6, 7, 8, 9, 10, 12, 15, 16, 17}
    assert contamination.find_items(nothing, items).count() == 0
    assert contamination.find_items(docs, items.where("false")).where("n_hit > 0").count() == 0


def test_benchmark_passages_are_cut_out_of_long_documents(spark):
    # Made-up documents: each filler word occurs once.
    filler = lambda a, b: " ".join(f"wörd{i}" for i in range(a, b))
    item = " ".join(f"item{i}" for i in range(40))
    rows = [
        (1, f"{filler(0, 900)}. {item.upper()}! {filler(900, 1800)}", "a"), (2, f"{filler(0, 50)} {item}", "b"), (3, None, "c"), (4, f"{filler(0, 999)} two words.", "d"),
        (5, f"{filler(0, 1900)} {item[: item.index('item20')]}{item} {item[item.index('item20') :]}", "e"), (6, filler(0, 9), "f"),
    ]
    items = spark.createDataFrame([("a", item), ("b", "two words")], "item_id string, text string")
    cleaned = contamination.remove_items(spark.createDataFrame(rows, "doc_id bigint, text string, source string"), items)
    assert sorted(map(tuple, cleaned.collect())) == [(1, f"{filler(0, 900)}. {filler(900, 1800)}", "a"), *rows[2:4], (5, filler(0, 1900) + " ", "e"), rows[5]]


def test_fingerprints(docs, nothing):
    rows = fingerprints.compare_neighbours(docs).collect()
    order = sorted(((i if i is not None else -(1 << 63), t) for i, t in ROWS), key=lambda r: (-r[0], (r[1] is not None, r[1] or "")))
    expected = []
    for (i, text), (_, following) in zip(order, order[1:] + order[:1], strict=True):
        text, following = text or "", following or ""
        changed = text[: len(text) - len(text) // 2] + following[: len(text) // 2]
        expected.append((i if i > -(1 << 63) else None, len(text), hashlib.sha256(changed.encode()).hexdigest()))
    assert sorted(((r.doc_id, r.n_chars, r.edited_sha256) for r in rows), key=repr) == sorted(expected, key=repr)
    assert len({r.fingerprint for r in rows if r.doc_id in (1, 3)}) == 1
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in rows)
    hashes, places = fingerprints.winnow(LONG)
    assert [a.tolist() for a in fingerprints.read_fingerprint(fingerprints.fingerprint(hashes, places))] == [hashes.tolist(), places.tolist()]
    shared = set(hashes) & set(fingerprints.winnow("Another beginning: " + LONG[10:70])[0])
    assert shared, "a passage of GRAM + WINDOW - 1 bytes leaves a common hash"
    assert fingerprints.compare_neighbours(nothing).count() == 0


def test_toxicity(spark, docs, nothing):
    # Invented insults for the test.
    texts = [f"the {w} day {i} was fine and we went home" for i, w in enumerate(["good", "grumbledork", "long", "snorfhead"] * 60)]
    rows = [(i, t, "en" if i % 3 else None) for i, t in enumerate(texts)]
    marks = [(i, int("dork" in t or "head" in t)) for i, t in enumerate(texts)] + [(0, None), (None, 1), (999, 1)]
    labels = spark.createDataFrame(marks, "doc_id bigint, toxic int")
    model = toxicity.learn_toxicity(spark.createDataFrame(rows + [(3, None, None)], "doc_id bigint, text string, lang string"), labels)
    assert model.score(b"what a grumbledork") > 0.5 > model.score(b"what a good day")
    scored = toxicity.score_toxicity(docs, model)
    assert scored.count() == len(ROWS) and scored.where("score between 0 and 1 and predicted = int(score >= 0.5) and not held_out").count() == len(ROWS)
    untrained = toxicity.learn_toxicity(docs, labels.limit(0))
    assert toxicity.score_toxicity(nothing, untrained).count() == 0 and 0 <= untrained.score(None) <= 1


def test_toxicity_is_learnt_from_every_text(spark):
    # Invented insults for the test.
    rows = [(i, f"{i} went home {'grumbledork' if i % 2 else 'well'}", "en", i % 2) for i in range(10_000)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, toxic int")
    model = toxicity.learn_toxicity(table.drop("toxic"), table.select("doc_id", "toxic"))
    # One of four words is "went", so its share, with 0.1 added to each count, tells how many texts there were.
    share = np.exp(float(model.usage[toxicity.word_codes(b"went")[0][0], 0]))
    assert 0.1 * toxicity.BUCKETS * share / (1 - 4 * share) == pytest.approx(8000, rel=0.05)
    assert model.score(b"went home grumbledork") > 0.5 > model.score(b"went home well")


def test_toxicity_is_learnt_alike_from_large_labels(spark):
    # Invented insults for the test.
    rows = [(i, f"{i} went home {'grumbledork' if i % 2 else 'well'}", "en", i % 2) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, toxic int")
    small = toxicity.learn_toxicity(table.drop("toxic"), table.select("doc_id", "toxic"))
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        large = toxicity.learn_toxicity(table.drop("toxic"), table.select("doc_id", "toxic"))
    finally:
        spark.conf.set(key, before)
    assert np.array_equal(small.weights(), large.weights()), "the join changes how many tasks learn"


def test_near_duplicates(docs, nothing):
    def fingerprint(text):
        words = [w for w in re.split(f"[{SPACE}]+", (text or "").translate(LOWER)) if w]
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [(i, fingerprint(t)) for i, t in ROWS]
    group = {p: {p} for _, p in prints}
    for a in group:
        for b in list(group):
            if (a ^ b).bit_count() <= 3 and group[a] is not group[b]:
                group[a] |= group[b]
                for c in group[b]:
                    group[c] = group[a]
    smallest = lambda p: min((i for i, q in prints if q in group[p] and i is not None), default=None)
    found = simhash.near_duplicates(docs)
    assert [(i, p % (1 << 64), c) for i, p, c in by_row(found, "fingerprint", "component_id")] == [r for r in sorted(((i, p, smallest(p)) for i, p in prints), key=lambda r: repr((r[0], r[1] - (r[1] >> 63 << 64), r[2])))]
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and {1, 4}.issubset({r.doc_id for r in kept.collect()}) and not {3, 5}.intersection({r.doc_id for r in kept.collect()})
    assert simhash.near_duplicates(nothing).count() == 0 and simhash.keep_one_of_each(nothing).count() == 0


def test_one_row_of_each_group_stays_and_no_other_text_goes(spark):
    text, other = " ".join(f"w{i}" for i in range(80)), " ".join(f"v{i}" for i in range(80))
    rows = [(1, text), (2, text), (2, other), (3, other), (3, other), (None, "alone here"), (None, "alone here"), (None, text), (7, None), (7, "")]
    kept = simhash.keep_one_of_each(spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, text_id string"))
    assert kept.columns == ["doc_id", "text", "text_id"]
    found = sorted([tuple(r)[:2] for r in kept.collect()], key=repr)
    assert [r for r in found if r[0] != 7] == sorted([(1, text), (2, other), (None, "alone here")], key=repr)
    assert len(found) == 4


def test_pseudonyms_keep_columns_of_any_name(spark):
    docs = spark.createDataFrame([("a", "mail ann@example.com", "b", "c", 9)], "_found string, text string, _new string, `x.y` string, _replaced int")
    out = pseudonyms.pseudonymize(docs, "key")
    assert out.columns == ["_found", "text", "_new", "x.y", "_replaced"]
    row = out.first()
    assert (row[0], row[2], row[3], row[4]) == ("a", "b", "c", 1) and "ann@" not in row.text


def test_near_fingerprints_connects_chains_and_crowds(spark):
    rng = np.random.default_rng(3)
    crowd = {int(x) for x in np.bitwise_xor(rng.integers(1 << 62), 1 << rng.integers(0, 62, 300) | 1 << rng.integers(0, 62, 300))}
    prints = sorted(crowd | {int(x) for x in rng.integers(1 << 62, size=300)})
    edges = simhash.near_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint bigint")).collect()
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a, b in edges:
        assert (a ^ b).bit_count() <= 3
        root[find(a)] = find(b)
    assert all(find(a) == find(b) for a in prints for b in prints if (a ^ b).bit_count() <= 3)


def test_licenses(spark):
    files = [
        (1, "a/LICENSE", "MIT License\nReleased under the MIT License."), (2, "a/b/c/x.py", "print(1)"), (3, "a/b/y.py", "# Licensed under the Apache License, Version 2.0."), (4, "z/x.py", None),
        (5, None, "Released under the MIT License."), (6, "top.py", ""), (7, "a/b/c/x.py", "print(1)"), (8, "a/b/c/d/COPYING", "GNU General Public License, version 3"), (9, "a/b/c/d/e/f.c", "word " * 5000), (None, "a/n", "n"),
    ]
    found = {r.doc_id: (r.license, r.origin) for r in licenses.scan_licenses(spark.createDataFrame(files, "doc_id bigint, path string, text string")).collect()}
    assert found == {
        1: ("MIT", "stated"), 2: ("MIT", "inherited"), 3: ("Apache-2.0", "stated"), 4: (None, None), 5: (None, None), 6: (None, None), 7: ("MIT", "inherited"),
        8: ("GPL-3.0", "stated"), 9: ("GPL-3.0", "inherited"), None: ("MIT", "inherited"),
    }
    assert licenses.scan_licenses(spark.createDataFrame([], "doc_id bigint, path string, text string")).count() == 0


def test_a_licence_that_most_files_state(spark):
    # Made-up files: most carry one header, some others state another licence or none.
    headers = ["Released under the MIT License."] * 7 + ["Licensed under the Apache License, Version 2.0.", "Released under the Foo License.", "under the license"]
    files = [(i, f"src/{i}.py", f"# {headers[i % 10]}\nvalue_{i} = {i}") for i in range(400)]
    found = {r.path: r.license for r in licenses.stated_licenses(spark.createDataFrame(files, "doc_id bigint, path string, text string")).collect()}
    assert found == {path: "MIT" if i % 10 < 7 else "Apache-2.0" for i, path, _ in files if i % 10 < 8}


def test_licence_texts_and_headers(spark):
    # Made-up files around the usual texts and headers of licences.
    body = lambda name: textwrap.fill(licenses.license_text(name).split("\n\n", 2 if name in ("MIT", "ISC") else 1)[-1], 70)
    gnu = "/* tool.c - sorts things\n   Copyright (C) 2020 Ann\n\n   This program is free software; you can redistribute it and/or modify\n   it under the terms of the GNU General Public License as published by\n   the Free Software Foundation; either version {} of the License, or\n   (at your option) any later version.  */\nint main() {{}}\n"
    files = {f"{name}/LICENSE": (name, "Copyright (c) 2020 Ann Example\n\n" + body(name)) for name in licenses.SHORT}
    files |= {f"{name}/COPYING": (name, licenses.license_text(name)) for name in licenses.LONG}
    files |= {f"{name}/x.py": (name, "#!/usr/bin/python\n# Copyright (c) 2020 Ann\n#\n" + textwrap.indent(body(name), "# ") + "\n\nimport os\nprint(os.name)\n") for name in licenses.SHORT}
    files |= {f"gnu{n}.c": (f"GPL-{n}.0", gnu.format(n)) for n in (2, 3)}
    files |= {f"plain/{i}.py": (None, f"# Reads the file with number {i} and copies it\nrun({i})") for i in range(50)}
    rows = [(path, text) for path, (_, text) in files.items()]
    found = {r.path: r.license for r in licenses.stated_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {path: name for path, (name, _) in files.items() if name}


def test_licence_of_a_long_file_without_paragraphs(spark):
    # Made-up code: one paragraph of 120,000 words, a few of them usual in licences. The time for it must not grow with its square.
    code = "".join(f"value_{i % 9000} = read(the_table, {i})\n" for i in range(20000))
    rows = [("a.py", code), ("b.py", "# Released under the MIT License.\n" + code)]
    began = time.monotonic()
    found = {r.path: r.license for r in licenses.stated_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {"b.py": "MIT"} and time.monotonic() - began < 60


def test_copies_of_a_file_are_as_similar_as_one(spark):
    text = "# This tool is released under the MIT License.\nprint(1)"
    once, thrice = (licenses.stated_licenses(spark.createDataFrame([("a.py", text)] * n, "path string, text string")).collect() for n in (1, 3))
    assert len(once) == 1 and once == thrice and once[0].similarity < 1


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_byte_bpe(docs, nothing, ranks):
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    known = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=bpe.read_ranks(ranks), special_tokens={})
    encoded = bpe.encode_documents(docs, ranks)
    assert by_row(encoded, "ids") == sorted(((i, known.encode_ordinary(t or "")) for i, t in ROWS), key=repr)
    assert by_row(bpe.decode_documents(encoded, ranks), "text") == sorted(((i, t or "") for i, t in ROWS), key=repr)
    assert bpe.encode_documents(nothing, ranks).count() == 0
    encoder = bpe.PrefixEncoder(bpe.read_ranks(ranks))
    before = encoder.last_tokens(b"unbeliev")
    assert encoder.last_tokens(b"unbelievable", before) == encoder.last_tokens(b"unbelievable")


def test_line_dedup(docs, nothing):
    key = lambda line: line.strip(SPACE).translate(LOWER)
    held = Counter(k for _, t in ROWS for k in {key(line) for line in (t or "").split("\n")} if k)
    expected = []
    for i, text in ROWS:
        split = (text or "").split("\n")
        kept = [line for line in split if held[key(line)] < 3]
        expected.append((i, len(split), len(split) - len(kept), None if text is None else "\n".join(kept)))
    cleaned = lines.dedup_lines(docs, min_docs=3)
    assert by_row(cleaned, "_lines", "_dropped", "text") == sorted(expected, key=repr)
    assert cleaned.drop("_lines", "_dropped").columns == docs.columns
    assert lines.dedup_lines(nothing).count() == 0


def test_line_counts_are_reversible(docs):
    few = docs.where("doc_id in (1, 2)")
    rest = docs.where("doc_id is null or doc_id not in (1, 2)")
    start = lines.count_lines(rest)
    grown = lines.update_counts(start, added=few)
    filters = lines.frequent_line_filters(grown, 3, lines.frequent_line_filters(start, 3))
    texts = lambda df: by_row(df, "text")
    assert texts(lines.drop_frequent_lines(docs, filters)) == texts(lines.dedup_lines(docs, min_docs=3))
    back = lines.update_counts(grown.select("high", "low", "docs"), removed=few)
    filters = lines.frequent_line_filters(back, 3, filters)
    assert texts(lines.drop_frequent_lines(rest, filters)) == texts(lines.dedup_lines(rest, min_docs=3))


def test_cuckoo_filter():
    keys = np.unique(np.random.default_rng(1).integers(1 << 63, size=20_000).astype(np.uint64))
    table = CuckooFilter.sized(len(keys))
    assert table.insert(keys) and table.contains(keys).all()
    table.delete(keys[::2])
    assert table.contains(keys[1::2]).all() and table.contains(keys[::2]).mean() < 0.001
    assert CuckooFilter.from_bytes(table.to_bytes()).contains(keys[1::2]).all()


def test_languages(spark, docs, nothing):
    texts = {"en": "the cat and the dog went to the house with their friends", "de": "der Hund und die Katze gehen nicht in das Haus mit den Freunden"}
    model = language.learn_languages(spark.createDataFrame([(t, x) for x, t in texts.items()] + [("a", None), (None, "fr")], "text string, lang string"))
    assert model.languages == ("de", "en")
    assert set(model.mixture(". ".join([texts["en"], texts["de"]] * 5))) == {"de", "en"}
    assert list(model.mixture(texts["de"])) == ["de"]
    found = {r.doc_id: r for r in language.identify_languages(docs, model).collect()}
    assert found[1].lang_pred == "en" and all(found[i].lang_pred == "und" and found[i].score == 0 for i in (4, 5, 7, 10))
    assert {r.doc_id for r in docs.collect()} - {r.doc_id for r in language.keep_identified(docs, model).collect()} == {4, 5, 7, 10}
    more = spark.createDataFrame([(90, "und das ist nicht der letzte Tag der Woche", "en")], "doc_id bigint, text string, lang string")
    unlabelled = docs.selectExpr("doc_id", "text", "'wrong' as lang").union(more)
    found = {r.doc_id: r.lang for r in language.keep_identified(unlabelled, model).collect()}
    assert found == {r.doc_id: r.lang_pred for r in language.identify_languages(unlabelled, model).where("lang_pred <> 'und'").collect()}
    assert found[90] == "de" and "wrong" not in found.values()
    untaught = language.learn_languages(spark.createDataFrame([], "text string, lang string"))
    assert language.identify_languages(nothing, untaught).count() == 0 and untaught.mixture("text") == {}


def test_pseudonyms(spark, docs, nothing):
    # Made-up personal data for the test.
    values = ["4111111111111111", "4111 1111 1111 1111", "+1 (375) 555-4393", "54.158.173.199", "ann.33@mail.example.com", "2024-02-29", "31.12.1999", "123-45-6789"]
    invalid = ["4111111111111112", "2023-02-29", "999.1.1.1", "4.0."]
    rows = [(i, f"See {v}, {v}.") for i, v in enumerate(values + invalid)]
    out = [r.text for r in pseudonyms.pseudonymize(spark.createDataFrame(rows, "doc_id bigint, text string"), "key").orderBy("doc_id").collect()]
    for value, text in zip(values, out, strict=False):
        new, again = text[4:-1].split(", ")
        assert new == again != value
        if "." not in value or "@" in value:
            assert re.sub("[a-z]", "a", re.sub("[0-9]", "0", new)) == re.sub("[a-z]", "a", re.sub("[0-9]", "0", value))
    assert out[0][4:20] == out[1][4:23].replace(" ", "")
    assert out[len(values) :] == [t for _, t in rows[len(values) :]]
    same = pseudonyms.pseudonymize(docs, "key")
    assert by_row(same.where("_replaced = 0"), "text") == sorted(ROWS, key=repr)
    assert pseudonyms.pseudonymize(nothing, "key").count() == 0


def test_pseudonyms_of_plain_phone_numbers_and_month_first_dates(spark):
    # Made-up phone numbers and dates for the test.
    phones = ["5551234567", "555-123-4567", "+15551234567", "+1 555 123 4567", "15551234567"]
    days = [date(1900, 1, 1) + timedelta(n) for n in range(73_049)]
    dates = [d.strftime("%m/%d/%Y") for d in days if d.day > 12 and (d.year % 20 == 4 or d.month == 2)]
    left = ["13/32/2023", "02/29/2023", "3.1415926535", "55512345678"]
    rows = [(i, f"on {v}, ") for i, v in enumerate(phones + dates + left)]
    out = [r.text[3:-2] for r in pseudonyms.pseudonymize(spark.createDataFrame(rows, "doc_id bigint, text string"), "key").orderBy("doc_id").collect()]
    assert out[0] != phones[0] and out[0] == out[1].replace("-", "") and out[2] != phones[2] and out[2][1:] == re.sub("[^0-9]", "", out[3]) == out[4]
    new = out[len(phones) : -len(left)]
    assert len(set(new)) == len(dates) and sum(a == b for a, b in zip(new, dates, strict=True)) < 5
    assert all(datetime.strptime(d, "%m/%d/%Y").day > 12 and 1900 <= int(d[-4:]) < 2100 for d in new)
    assert out[-len(left) :] == left


def test_permutation_has_no_collisions(spark):
    from pyspark.sql import functions as F

    all_values = spark.range(1000).select(F.transform(F.split(F.lpad(F.col("id").cast("string"), 3, "0"), ""), lambda c: c.cast("int")).alias("v"))
    assert all_values.select(pseudonyms.permute(F.col("v"), F.array(*[F.lit(10)] * 3), "key").alias("p")).distinct().count() == 1000


@pytest.mark.parametrize("crowd", [1, repeats.CROWD])
def test_repeated_passages(docs, nothing, crowd):
    earlier, expected = defaultdict(lambda: 1 << 63), []
    number = lambda i: (1 << 63) - 1 if i is None else i
    for i, text in ROWS:
        data = (text or "").encode()
        for at in range(len(data) - 49):
            earlier[data[at : at + 50]] = min(earlier[data[at : at + 50]], number(i))
    for i, text in ROWS:
        data = (text or "").encode()
        gone = bytearray(b" " * len(data))
        for at in range(len(data) - 49):
            if earlier[data[at : at + 50]] < number(i):
                gone[at : at + 50] = b"x" * 50
        expected.append((i, len(data), gone.count(b"x"), len(gone.split()), bytes(b for b, g in zip(data, gone, strict=True) if g == 32)))
    found = [(*r[:4], bytes(r[4])) for r in by_row(repeats.remove_repeats(docs, crowd), "n_bytes", "n_removed", "n_spans", "kept")]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert repeats.remove_repeats(nothing).count() == 0


def test_windows_of_a_crowded_anchor_are_dealt_to_many_buckets():
    # Made-up texts: one passage, and another ending in each.
    texts = [LONG + hashlib.sha256(str(i).encode()).hexdigest() for i in range(300)]
    anchors, runs = zip(*(repeats.text_runs(t.encode())[:2] for t in texts), strict=True)
    anchor = max((a for a in set(np.concatenate(anchors).tolist())), key=lambda a: len({r for x, y in zip(anchors, runs, strict=True) for r in y[x == a].tolist()}))
    crowded = [y[x == anchor].tolist() for x, y in zip(anchors, runs, strict=True)]
    lists = pa.list_(pa.int64())
    batch = pa.RecordBatch.from_arrays([pa.array(range(300)), pa.array(texts), pa.array([[]] * 300, lists), pa.array(crowded, lists)], ["id", "text", "asked", "crowded"])
    sizes = [len(r["text"]) for r in pa.Table.from_batches(repeats._cut_runs(32)([batch])).to_pylist()]
    assert len(sizes) == 32 and max(sizes) < sum(sizes) / 8


def test_a_short_phrase_in_common_is_no_anchor():
    # Made-up texts around one phrase, too short to be a repeated passage.
    texts = [hashlib.sha256(str(i).encode()).hexdigest().encode() + b" a phrase of words. " + hashlib.sha256(str(-i).encode()).hexdigest().encode() for i in range(1, 300)]
    anchors = np.concatenate([np.unique(repeats.text_runs(t)[0]) for t in texts])
    assert len(set(anchors.tolist())) == len(anchors)
    together = repeats.runs_of_texts([b"", *texts, b"short", b""])
    apart = [np.concatenate(c) for c in zip(*map(repeats.text_runs, texts), strict=True)]
    assert all(np.array_equal(a, b) for a, b in zip(together, apart))


def test_suffix_groups():
    text = np.random.default_rng(1).integers(0, 2, 3000).astype(np.uint8)
    text[1000:1100], text[2000:2500] = text[200:300], 0
    groups = equal_prefixes(text, np.arange(2950), 50)
    seen = {}
    assert all(seen.setdefault(bytes(text[i : i + 50]), g) == g for i, g in enumerate(groups)) and len(set(groups)) == len(seen)
