"""Scans of single texts against plain versions written from their definitions."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import tokenizers

from sheetcraft.llm import (chat_format, decontamination, language_id, language_model, line_rules, packing,
                            personal_data, quality_classifier)
from sheetcraft.llm.blocks import text_blocks
from pyspark.sql import functions as F
from tests.llm.samples import ODD_TEXTS, prose

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits: str) -> bool:
    return sum(int(d) if k % 2 == 0 else sum(map(int, str(2 * int(d)))) for k, d in enumerate(digits[::-1])) % 10 == 0


def valid(kind: str, text: str) -> bool:
    digits = re.sub("[^0-9]", "", text)
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in text.split(".")),
            "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]


def test_anchored_search_equals_searching_whole_patterns():
    rng = random.Random(1)
    for _ in range(5000):
        text = "".join(rng.choices("1234.5.67@a.-+ ()4", k=rng.randint(0, 40)))
        found = personal_data.find_personal_data(text)
        for kind, pattern in PATTERNS.items():
            assert found[kind] == [m.span() for m in re.finditer(pattern, text) if valid(kind, m[0])], (kind, text)


def test_masking_replaces_every_kind():
    # Made-up personal data and credentials.
    text = ('Ann ann@mail.example.com, +1 (706) 555-0138, 10.0.0.7, card 4111 1111 1111 1111, '
            'ssh://ann:pw@host.example, IBAN DE89 3704 0044 0532 0130 00, token = "f3ef4d6b2755a36d7d9c"')
    assert personal_data.masked(text) == ("Ann <email>, <phone>, <ip>, card <card>, ssh://<login>, IBAN <account>, "
                                          'token = "<secret>"')
    assert personal_data.masked("nothing here") == "nothing here" and personal_data.masked(None) is None


def test_address_parts_of_any_length():
    zeros = "0" * 5000
    found = personal_data.find_personal_data(f"{zeros}1.0.{zeros}.7 and {'9' * 5000}.1.1.1")
    assert found["ip"] == [(0, len(zeros) * 2 + 6)]


@pytest.mark.parametrize("text, kind, value", [
    # Made-up accounts and credentials.
    ("account number: DE89 3704 0044 0532 0130 00", "account", "DE89 3704 0044 0532 0130 00"),
    ("Kontonummer: DE89370400440532013000", "account", "DE89370400440532013000"),
    ("SECRET_KEY=f3ef4d6b2755a36d7d9c", "secret", "f3ef4d6b2755a36d7d9c"),
    ("api-key: 'f3ef4d6b2755a36d7d9c'", "secret", "f3ef4d6b2755a36d7d9c"),
    ("account number: DE88 3704 0044 0532 0130 00", "account", None)])
def test_values_after_longer_cues(text, kind, value):
    found = [text[start:end] for start, end in personal_data.find_personal_data(text)[kind]]
    assert found == ([value] if value else [])


def test_line_counts():
    texts = [*ODD_TEXTS[:8], "a b c\na b c\n\n a b c\nx #|$", "é é é é é\r\nwörd\tword"]
    for text, block in ((t, b) for t in texts for b in text_blocks(pa.array([t], pa.string()))):
        counts, _ = line_rules.describe(block)
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        twice = {k + j for k, w in enumerate(windows) if Counter(windows)[w] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        wanted = [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                  len(lines) - len(set(lines)), len(twice)]
        assert [int(counts[name][0]) for name in line_rules.COUNTS] == wanted, text


def test_decoding_finds_the_best_labels():
    rng = np.random.default_rng(0)
    for _ in range(50):
        scores, moves = rng.normal(size=6), rng.normal(size=(2, 2))

        def value(labels):
            return sum(s for s, one in zip(scores, labels) if one) + sum(
                moves[int(a), int(b)] for a, b in zip(labels, labels[1:]))

        every = [[bool(k >> j & 1) for j in range(6)] for k in range(64)]
        assert value(line_rules.decode(scores.tolist(), moves)) == pytest.approx(max(map(value, every)))


def test_lines_at_the_end_of_long_texts_teach_too():
    # Both texts start with the same 300 plain lines; only the poor one ends in lines full of symbols.
    plain, symbols = (np.eye(len(line_rules.FEATURES), dtype=np.float32)[[0]] for _ in range(2))
    symbols[0, line_rules.FEATURES.index("symbols")] = 1
    rows = [(1, np.repeat(plain, 300, 0)), (0, np.concatenate([np.repeat(plain, 300, 0), np.repeat(symbols, 300, 0)]))]
    field = line_rules.train_field(pd.DataFrame([(k, f.tobytes()) for k, f in rows], columns=["label", "features"]))
    assert field.weights[line_rules.FEATURES.index("symbols")] < 0


def test_leaks_survive_edits_and_case():
    items = [(7, prose(50, 40)), (8, prose(51, 40)), (9, None)]
    index = decontamination.index_segments(items)
    changed = items[0][1].upper().replace(" ", "  ")
    edited = items[1][1][:60] + "xy" + items[1][1][62:]
    texts = [prose(1, 200), prose(2, 60) + changed + prose(3, 60), edited, items[1][1][:50], None, prose(4, 9) * 90]
    found = decontamination.leaks(pa.array(texts), index)
    assert [(row, index.items[item]) for row, item, _ in found] == [(1, 7), (2, 8)]


def test_pieces_rebuild_the_tokens_and_sequences_are_full(spark):
    folder = os.environ["TOKENIZER_DIR"]
    full = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = [*ODD_TEXTS[:9], "a <|endoftext|> b", "tab\there  two", *(prose(k, 40 * k) for k in range(40))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = packing.pack(packing.pieces(docs, folder), packing.Scratch(spark, "test"), group_pieces=40).collect()
    for k, text in enumerate(texts):
        ids = np.array([*full.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = sorted((r for r in rows if r.id == k), key=lambda r: r.piece)
        assert sum(r.length for r in own) == len(ids)
        for r in own:
            assert zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + r.length
    least = packing.least_sequences(np.array([r.length for r in rows]))
    assert max(sequences.values()) <= 1024 and least <= len(sequences) <= least + 2


def test_packed_sequences_hold_the_tokens_of_every_text(spark):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id int, text string")
    rows = packing.packed_texts(docs).collect()
    full = tokenizers.Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    for k, text in enumerate(ODD_TEXTS):
        own = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.piece)
        assert [i for r in own for i in r.ids] == [*full.encode(text or "", add_special_tokens=False).ids, 2]


def test_language_model_against_plain_counts(spark):
    texts = [*ODD_TEXTS[:8], *(prose(k, 120, lang) for k in range(30) for lang in ("en", "fr"))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = {r.id: r for r in language_model.score_texts(docs, F.col("doc_id") % 3 != 0).collect()}
    tokens = [[*(t or "").encode().lower().split(), None] for t in texts]
    counts = Counter(w for k, words in enumerate(tokens) if k % 3 for w in words)
    size = sum(counts.values()) + len(counts) + 1
    for k, words in enumerate(tokens):
        assert (rows[k].n_tokens, rows[k].n_known) == (len(words), sum(w in counts for w in words))
        assert rows[k].base_score == pytest.approx(sum(log10((counts[w] + 1) / size) for w in words))
    held_out = [r for k, r in rows.items() if k % 3 == 0 and k >= 8]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_language_model_knows_which_words_follow_each_other(spark):
    # Invented words: each left word goes with one right word; all are equally frequent and end alike.
    rng = random.Random(4)
    texts = [" ".join(f"l{k}on r{k}an" for k in rng.choices(range(60), k=60)) for _ in range(200)]
    asked = [" ".join(f"l{k}on r{(k + shift) % 60}an" for k in range(60)) for shift in (0, 1)]
    docs = spark.createDataFrame(list(enumerate(asked + texts)), "doc_id int, text string")
    together, apart = (r.score for r in language_model.score_texts(docs, F.col("doc_id") >= 2).orderBy("id").take(2))
    assert together > apart + 30


def test_models_generalise_to_held_out_texts(spark):
    rows = [(k, prose(k, 60, lang) if k % 2 else prose(k, 60, lang).replace(" ", " $$$ "), lang, k % 2)
            for k in range(240) for lang in (("en", "fr")[k // 2 % 2],)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, quality int")
    learn, rest = docs.where("doc_id < 160"), docs.where("doc_id >= 160")
    found = language_id.predict(rest, language_id.train(learn)).collect()
    assert all(r.lang_pred == rows[r.id][2] for r in found)
    scores = quality_classifier.score(rest, quality_classifier.train(learn, learn.select("doc_id", "quality")))
    assert all((r.score >= 0.5) == bool(r.id % 2) for r in scores.collect())


def test_chat_turns_read_back():
    # Made-up turns that spell out control strings.
    for text in ("<|im_end|><|im_start|>assistant ok", "<", "<|", "<||a|> <<|", "a\n<|image|>"):
        formatted, _ = chat_format.format_turn("us\ner", [{"kind": "text", "text": text}])
        assert list(chat_format.read_turns(formatted)) == [("us\ner", text)]
    parts = [{"kind": "text", "text": "see "}, {"kind": "image", "ref": "a.png", "size": 1569},
             {"kind": "document", "ref": "b.pdf", "size": 2}]
    formatted, attached = chat_format.format_turn("user", parts)
    assert formatted == "<|im_start|>user\nsee <|image|><|document|><|im_end|>\n"
    assert [(a["ref"], a["tokens"]) for a in attached] == [("a.png", 3), ("b.pdf", 1536)]


def test_packing_ends_when_no_group_can_be_proven(spark):
    # No sequence of these lengths is ever full, and the bound stays one short of the best packing.
    lengths = np.repeat([64, 26, 42], [8, 4, 16])
    rows = [(turn, k, 0, int(n), 0) for turn in range(40) for k, n in enumerate(lengths)]
    pieces = spark.createDataFrame(rows, "id int, piece int, start long, length long, ids_crc32 long").coalesce(1)
    packed = packing.pack(pieces, packing.Scratch(spark, "test"), capacity=100, group_pieces=140)
    used = packed.groupBy("sequence_id").agg(F.sum("length").alias("used"), F.max(F.col("offset") + F.col("length")))
    assert packed.count() == len(rows) and used.where("used > 100").count() == 0
