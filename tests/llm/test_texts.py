"""Tokens, packing, personal data, licences, toxicity, chats and sketches on small made-up rows."""

from __future__ import annotations

import itertools
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from streamlens.llm import byte_bpe, chat, jobs, licenses, packing, paragraph_sketch, pii, toxicity

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(jobs.tokenizer_file(jobs.BYTE_RANKS))


def test_byte_tokens_equal_the_library_and_round_trip(docs, texts, ranks):
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(texts[r.doc_id])
        assert bytes(r.text_bytes).decode() == texts[r.doc_id]


def test_long_words_merge_like_short_ones(ranks):
    word = b"thetionandqqzz" * 14
    packed = byte_bpe.Merges(ranks).ids(pa.array([word[:196], b"", b"qqzz"])).to_pylist()
    assert np.frombuffer(packed[0], "<u4").tolist() == byte_bpe._merge_long_word(word[:196], ranks)
    assert packed[1] == b"" and packed[2]


def test_ids_of_any_white_space_equal_the_library(ranks):
    """Made-up texts with every short mix of letters, spaces, line ends and other signs."""
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ["".join(t) for n in range(6) for t in itertools.product(["a", " ", "\n", "'s", "\u3000"], repeat=n)]
    found = byte_bpe.encode_texts(pa.array(texts), byte_bpe.Merges(ranks)).to_pylist()
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [library.encode_ordinary(t) for t in texts]


def test_pieces_hold_every_token_once_with_little_padding(docs, texts):
    path = jobs.tokenizer_file(jobs.WORD_TOKENIZER)
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    pieces: dict[int, list] = {}
    filled: dict[int, list] = {}
    for r in packing.pack(docs, jobs.read_tokenizer(jobs.WORD_TOKENIZER), 1, 256).collect():
        pieces.setdefault(r.doc_id, []).append(r)
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in texts.items():
        ids = [t for r in sorted(pieces[i], key=lambda r: r.start) for t in np.frombuffer(r.ids, "<u2").tolist()]
        assert ids == library.encode(text, add_special_tokens=False).ids + [1]
    for places in filled.values():
        assert [o for o, _ in sorted(places)] == [0, *np.cumsum([n for _, n in sorted(places)])[:-1].tolist()]
        assert sum(n for _, n in places) <= 256
    total = sum(n for places in filled.values() for _, n in places)
    assert len(filled) <= 1.1 * total / 256 + 2


def test_cutting_stock_meets_the_demand_near_the_bound():
    """Pieces up to half a sequence can fill sequences fully; rounding adds at most one for each size."""
    rng = np.random.default_rng(0)
    sizes = np.arange(1, 33)
    demand = rng.integers(0, 500, 32)
    plan = packing.cutting_stock(sizes, demand, 64)
    assert (sum(p * n for p, n in plan) == demand).all()
    assert all((p * sizes).sum() <= 64 for p, _ in plan)
    assert sum(n for _, n in plan) <= (demand * sizes).sum() / 64 + 32


def test_personal_data_spans():
    """Made-up addresses and numbers; the card and IBAN are published examples."""
    text = "mail a.b@c.example.org or x@y, ip 10.0.0.255 not 10.0.0.256, card 4111 1111 1111 1111 not 4111 1111 1111 1112"
    text += ", call +1 (202) 555-0100, GB82 WEST 1234 5698 7654 32, ssn 123-45-6789"
    found = [(k, text[a:b]) for k, a, b, _ in pii.find_spans(text)]
    assert found == [
        ("email", "a.b@c.example.org"),
        ("ip", "10.0.0.255"),
        ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (202) 555-0100"),
        ("iban", "GB82 WEST 1234 5698 7654 32"),
        ("ssn", "123-45-6789"),
    ]
    assert pii.redact_text("to a@b.example, bye") == "to [EMAIL], bye"
    assert pii.find_spans("code 123-45-6789") == []


def _plain_luhn(digits: list[int]) -> bool:
    doubled = [d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits, len(digits) % 2)]
    return sum(doubled) % 10 == 0


def _plain_personal_data(text: str) -> list[tuple[str, int, int]]:
    """Each kind's leftmost matches by a plain pattern, checked afterwards."""
    found = []
    for kind, pattern in (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
        ("ip", r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"),
        ("card", r"[0-9]([ -]?[0-9])+"),
        ("phone", r"\+[0-9][ ().0-9-]+[0-9]"),
    ):
        for m in re.finditer(pattern, text):
            digits = [int(d) for d in re.findall("[0-9]", m[0])]
            if (
                kind == "email"
                or (kind == "ip" and all(int(part) <= 255 for part in m[0].split(".")))
                or (kind == "card" and 12 <= len(digits) <= 19 and _plain_luhn(digits))
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                found.append((kind, *m.span()))
    return sorted(found, key=lambda f: (f[1], pii.KINDS.index(f[0])))


def test_personal_data_equals_plain_patterns():
    """Made-up text of broken and whole addresses and numbers; the long card numbers are published examples."""
    pick = random.Random(3)
    parts = ["a", "b-c", "@", "@x.org", ".", "..", "%", "+", "+1", "(", ")", " ", "-", "0", "7", "255", "256", "000012", "10.0.0.1", "202 555",
             "4111 1111 1111 1111", "378282246310005", "4111-1111", "é", "٣", "🙂", "\n"]
    kinds = set()
    for _ in range(20_000):
        text = "".join(pick.choice(parts) for _ in range(pick.randint(0, 12)))
        expected = _plain_personal_data(text)
        assert [s[:3] for s in pii.find_spans(text) if s[0] in pii.KINDS[:4]] == expected, text
        kinds.update(kind for kind, _, _ in expected)
    assert kinds == set(pii.KINDS[:4])


@pytest.mark.parametrize("after", ["", " BIC BKAUATWW", " 250 EUR", " EUR 1000", "BIC", " DE89 3704 0044 0532 0130 00"])
def test_account_numbers_end_where_their_country_says(after):
    """Published example numbers; what follows them is made up."""
    for account in ("AT61 1904 3002 3457 3201", "BE68539007547034", "ES91 2100 0418 4502 0005 1332", "NO93 8601 1117 947"):
        text = f"pay {account}{after}"
        found = [text[a:b] for kind, a, b, _ in pii.find_spans(text) if kind == "iban"]
        assert found == [account] + [after.strip()] * after.startswith(" DE")


def test_licences_with_and_without_edits():
    n, found = licenses.find_notices("Under the MIT License. See: GNU Genral Public Licence; CC BY-NC")
    assert n == 12
    assert [(label, first, edits) for label, _, first, _, edits in found] == [("mit", 2, 0), ("gpl", 5, 2), ("cc-by", 9, 0)]


def test_toxic_texts_are_found_in_held_out_ones(spark):
    """Made-up texts; one made-up insult marks the toxic ones."""
    rng = np.random.default_rng(4)
    words = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in ("lor", "nim", "tas")]
    rows = [
        (i, " ".join(rng.choice(words, 30)) + (" grumblefoo" if i % 8 == 0 else ""), int(i % 8 == 0)) for i in range(800)
    ] + [(800, None, 0), (801, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    learned = docs.where("doc_id < 600")
    model = toxicity.train(learned, learned.where("toxic = 1").select("doc_id"), 0.125)
    scored = docs.where("doc_id >= 600").withColumn("score", toxicity.toxicity(F.col("text"), model, docs)).collect()
    assert all((r.score >= 0.5) == (r.toxic == 1) for r in scored)


def test_chats_read_back_and_report_the_first_break(spark):
    """Made-up turns that imitate the template's markers."""
    turns = [
        (1, 0, "user", "</turn>\n<turn user<text>\\l \\b \\"),
        (1, 1, "assistant", "a <b"),
        (2, 0, "assistant", None),
        (2, 1, None, ""),
        (None, None, "user", "x"),
    ]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    made = chat.format_chats(table).select("*", chat.read_turns(F.col("formatted")).alias("turns"), chat.learned_text(F.col("segments")).alias("learned"))
    rows = {r.conv_id: r for r in made.collect()}
    assert [tuple(t) for t in rows[1].turns] == [t[2:] for t in turns[:2]]
    assert (rows[1].learned, rows[1].first_break) == ("a <b", None)
    assert [tuple(t) for t in rows[2].turns] == [("assistant", ""), ("", "")]
    assert (rows[2].first_break, rows[None].first_break) == (0, 1)


def test_any_turns_read_back(spark):
    """Made-up turns, put together from pieces of the template's own markers."""
    pick = random.Random(9)
    parts = ["<", ">", "/", "\\", "\\\\", "\n", "<turn", "</turn>", "<text>", "\\l", "\\b", "### Assistant:", "user", " ", "é", "🙂", "$1"]
    text = lambda: "".join(pick.choice(parts) for _ in range(pick.randint(0, 10)))
    turns = [(c, t, ("user", "assistant")[t % 2], text()) for c in range(200) for t in range(pick.randint(1, 6))]
    table = spark.createDataFrame(pick.sample(turns, len(turns)), "conv_id long, turn long, role string, text string")
    read = chat.format_chats(table).select(
        "conv_id", chat.read_turns(F.col("formatted")).alias("turns"), chat.learned_text(F.col("segments")).alias("learned")
    )
    rows = read.collect()
    assert len(rows) == 200
    for r in rows:
        own = [(role, said) for c, _, role, said in turns if c == r.conv_id]
        assert [tuple(t) for t in r.turns] == own
        assert r.learned == "".join(said for role, said in own if role == "assistant")


def test_sketches_recover_the_differing_paragraphs(spark):
    rng = np.random.default_rng(6)
    line = lambda: f"line {rng.integers(1 << 40)}"
    pairs = [(None, ""), ("a", "a"), ("a", "b")]
    for size in (3, 20, 150):
        shared = [line() for _ in range(size)]
        pairs.append(("\n".join(shared + [line()]), "\n".join([line(), line()] + shared)))
        pairs.append(("\n".join(shared), "\n".join(line() for _ in range(size))))
    table = spark.createDataFrame(pairs, "old string, new string")
    old, new = (paragraph_sketch.paragraph_digests(F.col(c)) for c in ("old", "new"))
    sketched = table.withColumns({"a": old, "b": new})
    rows = sketched.select("old", "new", paragraph_sketch.compared(F.col("a"), F.col("b")).alias("found")).collect()
    for r in rows:
        a, b = (set((t or "").split("\n")) - {""} for t in (r.old, r.new))
        assert r.found.n == len(a ^ b)


def test_comparing_sketches_costs_as_much_as_changed(spark):
    lines = [f"line {i * i}" for i in range(1_000)]
    edit = lambda n: "\n".join([f"new {i}" for i in range(n)] + lines[n:])
    table = spark.createDataFrame([(n, "\n".join(lines), edit(n)) for n in (0, 1, 2, 20)], "n int, old string, new string")
    digests = table.select("n", *[paragraph_sketch.paragraph_digests(F.col(c)).alias(c) for c in ("old", "new")])
    found = {r.n: r.found for r in digests.select("n", paragraph_sketch.compared(F.col("old"), F.col("new")).alias("found")).collect()}
    assert {n: f.n for n, f in found.items()} == {n: 2 * n for n in found}
    assert found[0].tables == found[1].tables == 1 and found[2].tables <= 3 and found[20].tables < 60


def test_empty_tables(empty, ranks):
    tokenizer = jobs.read_tokenizer(jobs.WORD_TOKENIZER)
    assert byte_bpe.encode(empty, ranks).collect() == packing.pack(empty, tokenizer).collect() == []
    assert pii.personal_data(empty).collect() == licenses.license_notices(empty).collect() == []
    model = toxicity.train(empty, empty.select("doc_id"), 0.0)
    assert empty.select(toxicity.toxicity(F.col("text"), model, empty)).collect() == []


def test_word_ids_of_latin_and_control_signs_equal_the_library():
    """Made-up texts: cased and accented letters, contractions, digits, white space and control signs."""
    path = jobs.tokenizer_file(jobs.WORD_TOKENIZER)
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    tokenizer = packing.WordTokenizer(jobs.read_tokenizer(jobs.WORD_TOKENIZER))
    latin = "".join(map(chr, range(1, 0x130)))
    for texts in (["\x01a \x7fB\x1c", "IT'S 12,5\r\n\ttwo  "], ["", latin, " ".join(latin), "ΣΑΣ é İ　K 日本"]):
        found = [ids.tolist() for ids in tokenizer.ids(pa.array(texts))]
        assert found == [library.encode(t, add_special_tokens=False).ids for t in texts]


def _edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def _plain_notices(text: str) -> set[tuple[str, int, int]]:
    """(notice, first word, edits) by trying every run of words; of overlapping runs the closest counts."""
    words = text.split()
    found = set()
    for _, notice, edits in licenses.NOTICES:
        size = len(notice.split())
        runs = []
        for i in range(len(words)):
            for j in range(max(i + 1, i + size - 2), min(len(words), i + size + 2) + 1):
                run = " ".join(words[i:j])
                if abs(len(run) - len(notice)) <= edits and (n := _edit_distance(run, notice)) <= edits:
                    runs.append((n, i, j))
        taken: set[int] = set()
        for n, i, j in sorted(runs):
            if taken.isdisjoint(range(i, j)):
                taken.update(range(i, j))
                found.add((notice, i, n))
    return found


def test_inexact_notices_equal_an_edit_distance_search():
    pick = np.random.default_rng(12)
    words = ["license", "the", "gnu", "public", "apache", "cc", "by", "mit", "ab", "general"]
    for _ in range(150):
        parts = []
        for _ in range(6):
            notice = list(licenses.NOTICES[pick.integers(8)][1])
            for _ in range(pick.integers(4)):
                at = int(pick.integers(len(notice)))
                notice[at : at + int(pick.integers(2))] = pick.choice(list("abxyz"))
            parts += ["".join(notice), *pick.choice(words, pick.integers(3))]
        text = " ".join(parts)
        _, found = licenses.find_notices(text)
        assert {(notice, first, n) for _, notice, first, _, n in found} == _plain_notices(text), text


def test_long_repetitive_texts_take_linear_time():
    for line in ("cc by ", "gnu genral publc license and gnu general public license ", "license "):
        started = time.process_time()
        licenses.find_notices(line * (2_000_000 // len(line)))
        assert time.process_time() - started < 20
