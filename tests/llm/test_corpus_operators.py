"""Corpus operators on small rows against plain models; all texts are made up for the tests."""

import os
import random
import re
import zlib
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from wayline.llm import arrays, decontamination, encoding, fertility, licences, line_chunks, near_duplicates, packing, substrings, token_files, toxicity, wrappers

SCHEMA = "doc_id bigint, text string, lang string, key string, n int"


def _texts() -> list:
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    base = [rng.choice(words) for _ in range(120)]
    near = [x if i % 40 else "changed" for i, x in enumerate(base)]
    far = [x if i % 9 else "changed" for i, x in enumerate(base)]
    other = [rng.choice(words) for _ in range(90)]
    return [
        None, "", " \n\t ", "one", "One", "a b c d", " ".join(base), " ".join(near), " ".join(far), " ".join(base).upper(),
        " ".join(other), " ".join(other[:40] + base[20:60]), "same " * 3000, "same " * 3000, "é ü x  y\n\n z", "\n".join(["line a b", "line c d", "line e f"] * 3),
    ]


@pytest.fixture(scope="module")
def rows() -> list:
    rows = [(i, x, "en" if i % 2 else None, "k", 1) for i, x in enumerate(_texts())]
    return [*rows, rows[6], (None, "a row without an id", None, None, None)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _words(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def test_near_duplicates_equal_all_pairs(documents, rows):
    def shingles(text):
        words = _words((text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(x) for i, x, *_ in rows if i is not None}
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    found = near_duplicates.near_duplicate_groups(documents).collect()
    assert len(found) == len(rows)
    assert all(x.n_shingles == len(sets[x.doc_id]) and x.component_id == component[x.doc_id] and x.kept == (x.doc_id == x.component_id) for x in found if x.doc_id is not None)
    kept = near_duplicates.one_per_group(documents)
    assert kept.columns == documents.columns
    assert sorted(x.doc_id for x in kept.collect() if x.doc_id is not None) == sorted(i for i in sets if component[i] == i)


def test_clusters_that_hang_on_borderline_pairs(spark, monkeypatch):
    """Close copies in pairs of clusters; across each pair, few documents share just enough shingles."""
    rng = random.Random(3)
    texts = []
    for pair in range(12):
        base = [f"p{pair}w{i}" for i in range(300)]
        moved = base[:262] + [f"p{pair}m{i}" for i in range(38)]
        for words in (base, moved):
            for _ in range(10):
                at = rng.randrange(300)
                texts.append(" ".join([*words[:at], f"x{rng.random()}", *words[at + 1 :]]))
    sets = [set(zip(*(x.split()[i:] for i in range(5)))) for x in texts]
    component = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a // 20 * 20, a):
            if component[a] != component[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = [low if x == high else x for x in component]
    assert 12 < len(set(component)) < 24
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for block in (near_duplicates.BUCKET_BLOCK, 4):
        monkeypatch.setattr(near_duplicates, "BUCKET_BLOCK", block)
        assert {x.doc_id: x.component_id for x in near_duplicates.near_duplicate_groups(documents).collect()} == dict(enumerate(component))


def test_bitmaps_rule_out_no_similar_pair():
    rng = np.random.default_rng(4)
    pool = np.unique(rng.integers(0, 1 << 48, 9000, np.uint64))
    sets = [np.sort(pool[np.r_[0 : n - n // k, 4000 + i : 4000 + i + n // k]]) for i, (n, k) in enumerate(zip(rng.integers(1, 4000, 60), rng.integers(2, 40, 60)))]
    sets += [np.sort(np.r_[x[: len(x) - len(x) // 8], pool[8000 : 8000 + len(x) // 9]]) for x in sets]
    first = np.cumsum([0, *map(len, sets)])
    parity = near_duplicates.parities(np.concatenate(sets), first)
    ruled_out = 0
    for i, x in enumerate(sets):
        possible = near_duplicates.may_be_similar(i, np.diff(first), parity)
        similar = [100 * len(np.intersect1d(x, y)) >= 75 * len(np.union1d(x, y)) for y in sets]
        assert not (np.array(similar) & ~possible).any()
        ruled_out += (~possible).sum()
    assert ruled_out > len(sets) ** 2 / 2


def test_repeated_windows_equal_a_plain_search(documents, rows):
    first = {}
    for i, text, *_ in sorted((x for x in rows if x[0] is not None), key=lambda x: x[0]):
        words = _words(text)
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k : k + 13]), i)
    for x in substrings.without_repeated_windows(documents).collect():
        words = _words(next(r[1] for r in rows if r[0] == x.doc_id))
        gone = {j for k in range(len(words) - 12) if x.doc_id is not None and first[tuple(words[k : k + 13])] < x.doc_id for j in range(k, k + 13)}
        left = " ".join(w for j, w in enumerate(words) if j not in gone)
        assert (x.n_words, x.n_removed, x.kept_sha256) == (len(words), len(gone), sha256(left.encode()).hexdigest())


def test_encoding_equals_the_tokenizer_on_whole_texts():
    encoder = encoding.encoder(encoding.vocabulary_path())
    texts = [*_texts(), "a  b", "a\n \nb", "x　 y", "don't I'll", "<|endoftext|> x", "漢字 かな", "... --- a", "tail  "]
    ids, first = encoder.encode(arrays.Texts.of(pa.array(texts)), None)
    for i, text in enumerate(texts):
        assert ids[first[i] : first[i + 1]].tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_token_files_and_packing_hold_every_token(documents, rows):
    encoder = encoding.encoder(encoding.vocabulary_path())
    ids = {i: np.array([*encoder.tokenizer.encode(x or "", add_special_tokens=False).ids, 2], "<u4") for i, x, *_ in rows}
    start = 0
    stored = token_files.stored_tokens(token_files.token_segments(documents, encoding.vocabulary_path())).orderBy("start").collect()
    for x in stored:
        assert (x.start, x.n_tokens, x.ids_crc32) == (start, len(ids[x.doc_id]), zlib.crc32(ids[x.doc_id].tobytes()))
        start += x.n_tokens
    assert [x.doc_id for x in stored] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))

    sequences = {}
    for x in packing.packed_sequences(documents).collect():
        assert x.ids_crc32 == zlib.crc32(ids[x.doc_id][x.start : x.start + x.length].tobytes())
        sequences.setdefault(x.sequence_id, []).append((x.offset, x.length))
    for pieces in sequences.values():
        pieces.sort()
        assert [a for a, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
        assert sum(n for _, n in pieces) <= packing.SEQUENCE_TOKENS
    total = sum(len(ids[r[0]]) for r in rows)
    assert sum(n for x in sequences.values() for _, n in x) == total
    assert len(sequences) <= -(-total // packing.SEQUENCE_TOKENS) + 1


def test_any_code_can_be_read_alone():
    ids = np.random.default_rng(1).choice([3, 255, 256, 65_535, 65_536, 1 << 30], 3000).astype(np.uint32)
    codes = token_files.Codes(token_files.encode_levels(ids))
    assert codes.all().tolist() == ids.tolist() == [codes[i] for i in range(len(ids))]
    assert len(token_files.Codes(token_files.encode_levels(ids[:0]))) == 0


def test_local_search_saves_a_bin():
    lengths = np.array([6, 4, 5, 5, 7, 3, 4, 6])
    bins = packing.improve(lengths, np.array([0, 1, 1, 2, 3, 2, 4, 5]), 10)
    assert np.bincount(bins, lengths).max() <= 10
    assert len(set(bins.tolist())) == 4


@pytest.mark.parametrize("n_words", [4, 5, 6, 8, 9, 10, 11, 12, 13, 15, 16, 19, 20, 25, 30, 40])
def test_benchmark_items_of_any_length_are_found_with_edits(n_words):
    """At least 95 % of random items with as many random edits as a passage may have."""
    rng = random.Random(n_words)
    word = lambda: f"w{rng.randrange(5000)}"
    items, texts = [[word() for _ in range(n_words)] for _ in range(400)], []
    for item in items:
        edited = list(item)
        for _ in range(int(decontamination.MAX_EDITS * n_words)):
            at = rng.randrange(len(edited))
            edited[at : at + rng.randrange(2)] = [word() for _ in range(rng.randrange(2))]
        texts.append(" ".join([word() for _ in range(20)] + edited + [word() for _ in range(20)]))
    known = decontamination.Items(list(range(400)), [" ".join(x) for x in items])
    found = {text for text, item, *_ in known.find(arrays.Texts.of(pa.array(texts))) if text == item}
    assert len(found) >= 380


def test_edited_benchmark_passages_are_found(spark):
    item = " ".join(f"item{i % 17}x{i}" for i in range(30))
    edited = item.replace("item3x3 ", "").replace("item9x9", "other")
    rows = [(1, f"before {item} after"), (2, f"some words {edited.upper()}!"), (3, "clean text of other words " * 9), (4, None), (5, "")]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "of"), (10, "")], "item_id bigint, text string")
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = decontamination.benchmark_passages(documents, benchmark).collect()
    assert sorted((x.doc_id, x.item_id, x.edits) for x in found) == [(1, 7, 0), (2, 7, 2)]
    assert sorted(x.doc_id for x in decontamination.without_benchmark(documents, benchmark).collect()) == [3, 4, 5]


def test_repeated_passages_stay_where_they_come_first(spark):
    passage = [f"shared line {i}" for i in range(12)]
    rows = [(i, "\n".join([f"own {i} a", f"own {i} b", *passage, f"own {i} c"]), 0) for i in range(3)] + [(9, None, 0), (10, "", 0), (11, "one line", 0), (12, "one line", 0)]
    found = {x.doc_id: x for x in line_chunks.without_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string, position int")).collect()}
    assert found[0].text == rows[0][1] and found[0].removed_lines == 0
    for i in (1, 2):
        left = found[i].text.split("\n")
        assert found[i].removed_lines == 12
        assert left == [f"own {i} a", f"own {i} b", f"own {i} c"]
    assert (found[9].text, found[10].text, found[11].text, found[12].text) == (None, "", "one line", "one line")


def test_long_repeated_passages_go_whole_and_no_line_is_lost(spark):
    """Passages of 4 to 24 lines, each in three texts, among lines of their own, with blank lines and lines that many texts have."""
    rng = random.Random(8)
    own = lambda n: [rng.choice(["", "a common line", f"own {rng.random()}", f"own {rng.random()}"]) for _ in range(n)]
    passages = {n: [[f"passage {n} {k} {i}" for i in range(n)] for k in range(20)] for n in (4, 8, 16, 24)}
    rows = [p for group in passages.values() for p in group for _ in range(3)]
    rng.shuffle(rows)
    rows = [(i, "\n".join(own(rng.randrange(6)) + p + own(rng.randrange(6)))) for i, p in enumerate(rows)]
    found = line_chunks.without_repeated_passages(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    texts = dict(rows)
    left = [line for x in found for line in x.text.split("\n")]
    assert set(left) >= {line for x in texts.values() for line in x.split("\n")} - {""}
    for n, group in passages.items():
        copies = sum(left.count(line) - 1 for p in group for line in p)
        assert copies <= {4: 0.8, 8: 0.3, 16: 0.05, 24: 0.01}[n] * 2 * n * len(group), (n, copies)
    for x in found:
        alone = [line for line in texts[x.doc_id].split("\n") if line.startswith("own")]
        assert [line for line in x.text.split("\n") if line.startswith("own")] == alone


def test_repeated_passages_leave_other_columns_alone(spark):
    passage = "\n".join(f"line {i}" for i in range(9))
    rows = [(None, passage, 1, "x", 5), (1, passage, 2, "y", 6), (1, passage, 3, "z", 7)]
    schema = "doc_id int, text string, gone_doc int, gone string, removed_lines int"
    found = line_chunks.without_repeated_passages(spark.createDataFrame(rows, schema)).collect()
    assert sorted((x.gone_doc, x.gone, x.text, x.removed_lines) for x in found) == [(1, "x", passage, 0), (2, "y", "", 9), (3, "z", "", 9)]


def test_texts_are_shuffled_once_to_cut_passages(spark, tmp_path):
    shared = "\n".join(f"shared line {i}" for i in range(12))
    rows = [(i, f"own line {i}\n{shared}\nlast line {i}") for i in range(20)]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = line_chunks.without_repeated_passages(spark.read.parquet(f"{tmp_path}/documents"))
        found.collect()
        # Shuffles are reused while the query runs, so its plan shows that afterwards.
        assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_quality_counts(documents, rows):
    found = fertility.fertility_rules(documents).collect()
    assert len(found) == len(rows)
    texts = {r[0]: r[1] or "" for r in rows}
    for x in found:
        words = _words(texts[x.doc_id])
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        again = {j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(k, k + 8)} if len(windows) < 500 else range(len(words))
        assert (x.n_words, x.word_chars, x.n_repeat_words) == (len(words), sum(map(len, words)), len(again))
        assert x.base_failed == (len(words) < 20 or 100 * len(again) > 30 * len(words))
        assert not (x.base_failed and x.kept)


def test_licences_by_other_spellings(spark):
    mit = "Copyright (c) 2020 A. Person\n\n" + licences.TEXTS["MIT"].upper().replace(",", " ,")
    rows = [(1, mit), (2, "Some text.\nReleased under the MIT Licence"), (3, "MIT"), (4, None), (5, "")]
    found = licences.licence_matches(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(tuple(x) for x in found) == [(1, "MIT", 0), (2, "MIT", 2)]


def test_articles_of_pages(spark):
    page = '<html><head><title>t</title></head><body><nav><a>Menu</a></nav><div class="post"><h1>Title {0}</h1><p>First <b>bo</b>ld &amp; {0}<p>Second<br>line</div><div class="comments">Reader {0}</div><footer>f</footer>'
    rows = [(i, "http://h.example/a", page.format(i)) for i in range(3)] + [(7, None, None), (8, "x", "")]
    found = {x.page_id: x.text for x in wrappers.main_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert found == {**{i: f"Title {i} First bold & {i} Second line" for i in range(3)}, 7: "", 8: ""}


def test_each_template_of_a_host_has_its_own_article(spark):
    marked = '<nav>Menu</nav><article id="post-{0}"><h1>Title {0}</h1><div class="note">Read more every day</div><p>Story {0}</article><footer>f</footer>'
    plain = '<nav>Menu</nav><div class="text"><h2>Report {0}</h2><p>Facts {0}</div><footer>f</footer>'
    rows = [(i, "http://h.example/a", (plain if i % 2 else marked).format(i)) for i in range(6)]
    found = {x.page_id: x.text for x in wrappers.main_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert found == {i: f"Report {i} Facts {i}" if i % 2 else f"Title {i} Story {i}" for i in range(6)}


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(2)
    rows = [(i, " ".join([f"word{rng.randrange(300)}" for _ in range(60)] + ["you idiot", "grumblish"] * (i % 3 == 0)), int(i % 3 == 0)) for i in range(400)]
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(None, 1), (5, None)], "doc_id bigint, toxic int")
    documents = spark.createDataFrame([(i, x) for i, x, _ in rows] + [(900, None), (None, "x")], "doc_id bigint, text string")
    found = toxicity.toxicity_scores(documents, labels).collect()
    assert len(found) == 402 and all(0 <= x.score <= 1 for x in found)
    held = [x for x in found if x.held_out and x.doc_id != 900]
    assert all(zlib.crc32(str(x.doc_id).encode()) % 4 == 2 for x in held)
    assert sum(x.predicted == (x.doc_id % 3 == 0) for x in held) > 0.95 * len(held)
    none = toxicity.toxicity_scores(documents, labels.limit(0)).collect()
    assert {x.score for x in none} == {0.0}


def test_empty_tables(spark, documents):
    empty = documents.limit(0)
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    for result in (
        near_duplicates.near_duplicate_groups(empty), substrings.without_repeated_windows(empty), line_chunks.without_repeated_passages(empty),
        packing.packed_sequences(empty), fertility.fertility_rules(empty), licences.licence_matches(empty), decontamination.benchmark_passages(documents, benchmark),
    ):
        assert result.count() == 0
    assert os.environ["TOKENIZER_DIR"]
