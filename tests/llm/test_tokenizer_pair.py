"""Piece encoding and token alignment against the tokenizer libraries and a plain model; all texts are made up."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyarrow.parquet import ParquetFile

from wayline.llm.alignment import text_alignments
from wayline.llm.encoding import vocabulary_path
from wayline.llm.pieces import decoded_texts, encoded_texts, model_path, piece_encoder

MARK = "▁"


def _texts() -> list:
    rng = random.Random(7)
    letters = list("aaabcdethnoirs   ,.<>/0123\n\t\x00éü你好世界的🙂　﻿") + [MARK]
    model = piece_encoder(model_path())
    pieces = [x.replace(MARK, " ") for x in model.piece_ids]
    mixed = ["".join(rng.choice(letters) for _ in range(rng.randrange(1, 70))) for _ in range(1500)]
    joined = ["".join(rng.choice(pieces) for _ in range(rng.randrange(1, 9))) for _ in range(1500)]
    fixed = [None, "", " ", "   ", MARK, "a" * 300, "ab" * 400, " " * 90, "你" * 70, "<s> </s> <0x0A> <|endoftext|>", "word " * 60000, "word " * 60000]
    return fixed + mixed + joined


@pytest.fixture(scope="module")
def rows() -> list:
    return [(i, x, "x", 0) for i, x in enumerate(_texts())] + [(None, "no id", None, None), (1, "an id again", None, None)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, text string, ids string, n_tokens int").repartition(4)


@pytest.fixture(scope="module")
def library():
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=model_path())


def test_pieces_equal_the_library_and_decode(documents, rows, library):
    found = decoded_texts(encoded_texts(documents, model_path()), model_path()).collect()
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        expected[doc_id, len(ids), np.array(ids, "<u4").tobytes(), library.decode(ids)] += 1
    assert Counter((x.doc_id, x.n_tokens, bytes(x.ids), x.text) for x in found) == expected


def _plain_alignment(text, tokenizer, names, library):
    """Groups and links of one text, token by token."""
    whole = (" " + text).encode() if text else b""
    a = [(i, names[i]) for i in tokenizer.encode(whole.decode(), add_special_tokens=False).ids]
    b = []
    for i in library.encode(text or ""):
        name = library.id_to_piece(i)
        b.append((i, bytes([int(name[1:-1], 16)]) if library.is_byte(i) else name.replace(MARK, " ").encode()))
    if not whole or b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
        return 0, 0, [], []
    spans = []
    for side in (a, b):
        at, out = 0, []
        for i, x in side:
            out.append((i, at, at + len(x)))
            at += len(x)
        spans.append(out)
    links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
    ends = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
    groups, before = [], 0
    for end in ends:
        groups.append("|".join(",".join(str(i) for i, _, e in side if before < e <= end) for side in spans))
        before = end
    return len(a), len(b), groups, links


def test_alignments_equal_a_plain_model(spark, rows, library):
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    tokenizer = Tokenizer.from_file(vocabulary_path())
    tokenizer.encode_special_tokens = True
    # The byte that each character of a token's name stands for: printable Latin-1 characters for themselves, then the others in order.
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in shown} | {chr(0x100 + n): b for n, b in enumerate(x for x in range(256) if x not in shown)}
    assert set(byte_of) == set(ByteLevel.alphabet())
    names = {i: bytes(byte_of.get(c, 0) for c in name) for name, i in tokenizer.get_vocab().items()}

    some = [x for x in rows if x[1] is None or len(x[1]) < 2000]
    plain = [(x[0], *_plain_alignment(x[1], tokenizer, names, library)) for x in some]
    count = Counter(pair for *_, links in plain for pair in set(links))
    highest = defaultdict(int)
    for (a, _), n in count.items():
        highest[a] = max(highest[a], n)
    expected = Counter(
        (doc_id, n_a, n_b, len(groups), len(links), sum(count[x] == highest[x[0]] for x in links), sum(count[x] for x in links),
         sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for doc_id, n_a, n_b, groups, links in plain
    )
    documents = spark.createDataFrame(some, "doc_id bigint, text string, block string, n int").repartition(3)
    found = text_alignments(documents, vocabulary_path(), model_path())
    assert Counter(tuple(x) for x in found.collect()) == expected


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "doc_id bigint, text string")
    assert decoded_texts(encoded_texts(nothing, model_path()), model_path()).count() == 0
    assert text_alignments(nothing, vocabulary_path(), model_path()).count() == 0


def test_stored_blocks_are_read_a_few_at_a_time(spark, tmp_path, monkeypatch):
    """However many blocks a task makes, no reader gets all of them at once."""
    monkeypatch.setattr("wayline.llm.tables.run_dir", lambda _, name: f"{tmp_path}/{name}")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    try:
        text_alignments(spark.range(0, 40, 1, 1).selectExpr("id AS doc_id", "concat('made up text ', id) AS text"), vocabulary_path(), model_path())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    files = [ParquetFile(x).metadata for x in tmp_path.glob("alignments/*.parquet")]
    groups = [x.row_group(i).num_rows for x in files for i in range(x.num_row_groups)]
    assert sum(groups) == 40 and max(groups) <= 16
