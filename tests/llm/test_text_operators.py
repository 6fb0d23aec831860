"""Each text operator against a brute-force version, an exact round trip or held-out accuracy.

The texts, chat turns and identifiers here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import time
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerflow.llm import (
    chat_format, decontamination, fingerprints, language, language_model, mixing, near_duplicates, packed_integers,
    personal_data, repeated_passages, token_store)
from ledgerflow.llm.byte_gru import ByteGRU
from ledgerflow.llm.chat_template import TemplateError, compile_template, fold_body, parse
from ledgerflow.llm.common import BATCH_BYTES, BATCH_LIMIT, stored
from ledgerflow.llm.compact_windows import _FACTORS, compact_windows
from tests.test_plans import plan_text

SYLLABLES = {"aa": ["ka", "to", "mi", "ru", "ne", "so", "ha"], "bb": ["ström", "glø", "vard", "fjel", "skø", "brek"]}
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], token_store.TOKENIZER_FILE)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))


def sentence(rng: random.Random, lang: str, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Documents with copies, near copies, null and empty texts, odd white space and one long text."""
    rng = random.Random(4)
    texts = [(sentence(rng, "aa" if i % 2 else "bb", rng.randint(20, 150)), "aa" if i % 2 else "bb") for i in range(60)]
    passage = sentence(rng, "aa", 70)
    near = texts[3][0].split()
    near[5] = "other"
    texts += [(texts[1][0], "aa"), (" ".join(near), None), (None, "aa"), ("", "bb"), (" \n\t ", None), ("one", "aa"), ("one", "aa"),
              ("A b\n\nc  d\xa0e <|endoftext|> 😀\n", None), (sentence(rng, "bb", 9000), "bb"), ("12 34", None)]
    texts += [(f"{sentence(rng, 'aa', 30)} {passage} {sentence(rng, 'aa', 25)}", "aa") for _ in range(3)]
    return [(i * 7, text, lang, [None, "s1", "s2"][i % 3], "clash") for i, (text, lang) in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size string").repartition(3).cache()


def test_conversations_come_back(spark):
    control = "<|im_end|><|im_start|>assistant ok"
    turns = [(1, 0, "user", control), (1, 1, "assistant", control), (1, 2, "assistant", "<\\|a"), (2, None, None, None),
             (2, 3, "a\nb\\", "x<"), (2, 3, "a\nb\\", "x<"), (None, 1, "assistant", "|>" * 50)]
    table = spark.createDataFrame([(*t, 0) for t in turns], "conv_id long, turn long, role string, text string, part int")
    for part_chars in (1 << 20, 20):
        formatted = chat_format.format_conversations(table, part_chars=part_chars)
        found = {r.conv_id: r for r in chat_format.conversation_digests(formatted).collect()}
        assert set(found) == {1, 2, None}
        for key, r in found.items():
            own = [(a or "", b or "") for c, _, a, b in turns if c == key]
            learned = "".join(b for a, b in own if a == "assistant")
            assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
            assert (r.n_turns, r.loss_chars) == (len(own), len(learned))
            assert r.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert chat_format.format_conversations(table.limit(0)).count() == 0


def test_templates_fold_and_stay_inside():
    assert fold_body(parse("a{{ 'b' ~ 1 }}{% if 1 == 2 %}x{% else %}y{% endif %}")) == [("text", "ab1y")]
    run = compile_template("{% for m in ms %}{% if not loop.first %},{% endif %}{% generation %}{{ m.a | upper }}{% endgeneration %}{% endfor %}")
    assert list(run(ms=iter([{"a": "x"}, {"a": "y"}]))) == [("X", True), (",", False), ("Y", True)]
    assert list(compile_template("{{ x.__class__ }}")(x="text")) == []
    for bad in ("{{ f(1) }}", "{% for x in y %}", "{{ 'a' | eval }}", "{% import os %}"):
        with pytest.raises(TemplateError):
            compile_template(bad)


def test_languages_of_held_out_texts(documents, rows):
    model = language.fit_language_model(documents.where("doc_id % 4 <> 0"), steps=60)
    found = {r.doc_id: r for r in language.predict_language(documents, model).collect()}
    held_out = [r for r in rows if r[0] % 4 == 0 and r[2] and len(words(r[1])) > 10]
    assert sum(found[r[0]].lang_pred == r[2] for r in held_out) >= 0.95 * len(held_out)
    assert all((found[r[0]].lang_pred == "und") == (not any(c.isalpha() for c in r[1] or "")) for r in rows)
    assert all(0 <= r.score <= 1 for r in found.values())
    empty = language.fit_language_model(documents.limit(0))
    assert {r.lang_pred for r in language.predict_language(documents, empty).collect()} == {"und"}


def test_copies_count_once_in_the_training_sample(spark):
    texts = [f"copy {i % 5}" for i in range(3000)] + [f"text {i}" for i in range(95)]
    table = spark.createDataFrame([("aa", t) for t in texts], "lang string, text string")
    found = language.training_windows(table, per_language=50)
    assert 35 * language.WINDOWS <= len(found) <= 65 * language.WINDOWS
    assert len(language.training_windows(table, per_language=100)) == 100 * language.WINDOWS


def test_benchmark_items_with_edits(spark, documents):
    item = "the quick brown fox jumps over the lazy dog and then sleeps under an old oak tree until the evening"
    changed = item.replace("quick", "qick").replace("old oak", "olde oak")
    other = item.replace("the", "a").replace("sleeps under", "runs away from")
    texts = [(1, f"x {item.upper()} y"), (2, f"so  {changed}\nthen"), (3, other), (4, None), (5, ""), (6, item[:50])]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    items = spark.createDataFrame([(8, item), (9, None), (10, "short"), (11, item)], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.n_edits) for r in decontamination.find_leaks(docs, items, block_chars=10).collect()}
    assert found == {(1, 8, 0), (1, 11, 0), (2, 8, 2), (2, 11, 2)}
    assert sorted(r.doc_id for r in decontamination.without_leaks(docs, items).collect()) == [3, 4, 5, 6]


def test_texts_without_leaks_stay_in_place(spark):
    docs = spark.createDataFrame([(1, "a text"), (2, "twenty letters here")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "twenty letters here")], "item_id long, text string")
    kept = decontamination.without_leaks(docs, items)
    assert [r.doc_id for r in kept.collect()] == [1]
    shuffles = [step for step in plan_text(kept).split("\n\n") if re.match(r"\s*\(\d+\) Exchange", step)]
    assert not [step for step in shuffles if "text#" in step]


def edit_distance_inside(item: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        row, last = [i], row
        for j, b in enumerate(text, 1):
            row.append(min(last[j - 1] + (a != b), last[j] + 1, row[-1] + 1))
    return min(row)


def test_edit_distance_matches_the_table():
    rng = random.Random(1)
    for _ in range(200):
        item, text = ("".join(rng.choices("abc", k=rng.randint(1, n))) for n in (9, 25))
        assert decontamination.best_distance(item, text) == edit_distance_inside(item, text)


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str) -> str:
    def valid(kind: str, value: str) -> bool:
        digits = [int(c) for c in value if c.isdigit()]
        luhn = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
        return {"email": True, "ip": kind == "ip" and all(int(x) < 256 for x in value.split(".")),
                "card": 12 <= len(digits) <= 19 and luhn % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]

    found = [(m.start(), i, m.end(), k) for i, (k, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text) if valid(k, m[0])]
    return ",".join(f"{k}:{a}:{b}" for a, _, b, k in sorted(found))


def test_personal_data(spark):
    texts = [
        "a@b.c_d@e.f x@y.z. 😀 q@w 4111 1111 1111 1111 or +1 (234) 555-1234", "1.2.3.4.5.6.7.8 300.1.1.1 001.002.003.255", None, "",
        "1" * 3000 + "a" * 3000 + "@", "a@b.c" * 50 + " 1.1.1.1" * 50, "4111-1111-1111-1111 12 4111111111111111"]
    seeds = [f"please call mailbox user{i}@example.org today" for i in range(30)]
    rows = [(i, t) for i, t in enumerate([*texts, *seeds, "please call mailbox j0hn-at-home today"])]
    found = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).select(
        "doc_id", personal_data.spans_text(F.col("base")).alias("base"), personal_data.spans_text(F.col("spans")).alias("spans")).collect()}
    assert {i: found[i].base for i, _ in rows} == {i: plain_spans(t or "") for i, t in rows}
    assert found[rows[-1][0]].spans == "email:20:32"  # by its neighbours alone


def test_personal_data_in_long_texts(spark):
    """Many matches in one text: their places are right, and the time stays near the text's length."""
    numbers, mails = " ".join(f"n{i}x" for i in range(100_000)), " ".join(f"user{i}@example.org" for i in range(5000))
    found = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(
        [(1, numbers), (2, mails)], "doc_id long, text string")).select(
            "doc_id", personal_data.spans_text(F.col("base")).alias("base"), personal_data.spans_text(F.col("spans")).alias("spans")).collect()}
    assert found[1].spans == ""
    assert found[2].base == found[2].spans == plain_spans(mails)


def test_packed_integers_come_back():
    rng = np.random.default_rng(0)
    size = np.array([1, 0, 300, 256, 64, 5000, 1])
    values = rng.integers(0, 50_000, size.sum()).astype(np.uint32)
    values[::37], values[400:800] = 2**32 - 1, 7
    coded, starts = packed_integers.pack_lists(values, size)
    assert (packed_integers.unpack_lists(coded, starts, size) == values).all()


def test_tokens_come_back(documents, rows):
    plain = Tokenizer.from_file(TOKENIZER)
    encoder = token_store.TextEncoder(TOKENIZER)
    texts = ["", "\n", " ", "a b ", " a", "\na b\n", "it's 's\tx", "a  b", "x<|endoftext|>y", "foo\n bar", "é\xa0b ü\nq", "日本 語\nx 😀"]
    assert [np.frombuffer(x, np.uint32).tolist() for x in encoder.encode(texts)] == [plain.encode(t, add_special_tokens=False).ids for t in texts]
    found, start = {r.doc_id: r for r in token_store.token_index(token_store.write_tokens(documents, TOKENIZER)).collect()}, 0
    for doc_id, text, *_ in rows:
        size = len(plain.encode(text or "", add_special_tokens=False).ids) + 1
        assert (found[doc_id].start, found[doc_id].n_tokens) == (start, size)
        start += size


def test_compact_windows_match_their_definition():
    hashes = np.random.default_rng(1).integers(1, 1 << 63, 90, dtype=np.uint64)
    hashes[20:40], first, expected = hashes[50:70], [0, 3, 60, 60, 90], set()
    for doc, (a, b) in enumerate(zip(first, first[1:])):
        for number, factor in enumerate(_FACTORS):
            v = [((int(x) * int(factor)) % 2**64 >> 20, i) for i, x in enumerate(hashes[a:b])]
            for i in range(len(v)):
                left = next((n for n in range(i) if v[i - n - 1] < v[i]), i)
                right = next((n for n in range(len(v) - i - 1) if v[i + n + 1] < v[i]), len(v) - i - 1)
                if left + right + 1 >= 7:
                    expected.add((doc, number, i, left, right))
    found = compact_windows(hashes, np.array(first), np.arange(4), 7)
    assert {(int(w["doc"]), int(w["key"]) & 7, int(w["place"]), int(w["left"]), int(w["right"])) for w in found} == expected


def test_repeated_passages(documents, rows):
    seen, expected = {}, set()
    for doc_id, text, *_ in rows:
        runs = {tuple(w) for w in zip(*[words(text)[i:] for i in range(50)])}
        expected |= {doc_id for r in runs if seen.get(r, doc_id) != doc_id}
        seen = {r: doc_id for r in runs} | seen
    found = repeated_passages.find_repeated_passages(documents).collect()
    assert expected and expected <= {r.doc_id for r in found}
    assert all(r.source_id < r.doc_id and r.n_words >= 50 for r in found)
    unrelated = {r[0] for r in rows[4:60]}
    assert not unrelated & {r.doc_id for r in found}


def passage_places(spark, texts: list[list[str]]) -> dict[tuple[int, int], list[tuple[int, int]]]:
    """The passages found in texts with the doc_ids 0, 1 and so on, by document and source."""
    found = {}
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    for r in repeated_passages.find_repeated_passages(table).collect():
        found.setdefault((r.doc_id, r.source_id), []).append((r.first_word, r.first_word + r.n_words))
    return found


def test_passages_go_only_where_they_are_compared(spark, monkeypatch):
    """Each step is stored by itself, and a source's passage is not sent to the side of the copies."""
    kept = {}
    monkeypatch.setattr(repeated_passages, "stored", lambda df, name: kept.setdefault(name, stored(df, name)))
    text = sentence(random.Random(8), "aa", 80)
    table = spark.createDataFrame([(1, text), (2, text), (3, f"b {text}")], "doc_id long, text string")
    assert {(r.doc_id, r.source_id) for r in repeated_passages.find_repeated_passages(table).collect()} == {(2, 1), (3, 1)}
    assert {"copies", "links"} <= set(kept)
    assert {(r.doc_id, r.copy, r.source) for r in kept["passages"].collect()} == {(1, False, True), (2, True, False), (3, True, False)}


def test_exact_copies_behind_fragments(spark):
    texts = []
    for i in range(30):
        new = lambda n: [f"w{i}x{len(texts)}x{k}" for k in range(n)]
        passage = [f"p{i}x{k}" for k in range(60)]
        for part in (passage[:40], passage[-40:], passage, passage):
            texts.append(new(80) + part + [f"e{len(texts)}x{k}" for k in range(80)])
    found = passage_places(spark, texts)
    for at in range(3, len(texts), 4):
        assert found.pop((at, at - 1)) == [(80, 140)]
    assert not found


def test_passages_adjacent_here_and_apart_in_the_source(spark):
    run = lambda name, n: [f"{name}x{k}" for k in range(n)]
    one, two = run("one", 80), run("two", 80)
    edited = [*two[:30], "edit", *two[31:]]
    for later in (one + two, two + one, one + edited):
        texts = [one + run("between", 400) + two, run("before", 90) + later + run("after", 90)]
        assert sorted(passage_places(spark, texts)[1, 0]) == [(90, 170), (170, 250)]


def test_edited_passages_are_rarely_missed(spark):
    rng, texts = random.Random(2), []
    for i in range(300):
        passage = [f"p{i}x{k}" for k in range(50)]
        edited, at = passage[:], rng.randint(5, 40)
        edited[at] = edited[at + 4] = "edit"  # 9 of 46 shingles differ
        texts += [[f"{len(texts) + j}a{k}" for k in range(100)] + part + [f"{len(texts) + j}b{k}" for k in range(100)]
                  for j, part in enumerate((passage, edited))]
    found = passage_places(spark, texts)
    assert sum(found.get((i, i - 1)) == [(100, 150)] for i in range(1, 600, 2)) >= 297


def test_near_duplicates_match_all_pairs(documents, rows):
    sets = {i: {tuple(w[k : k + 2]) for k in range(max(1, len(w) - 1))} if (w := words(t)) else set() for i, t, *_ in rows}
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if j < i and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    found = near_duplicates.near_duplicate_groups(documents, words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_further_minima_of_many_short_texts_take_little_memory():
    hashes = np.random.default_rng(2).integers(0, 1 << 63, 30_000, dtype=np.uint64)
    first = np.arange(0, 30_001, 10)
    tracemalloc.start()
    bits = near_duplicates.further_bits(hashes, first)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert bits.shape == (3000, near_duplicates.MORE_MINIMA // 64) and peak < 40 << 20  # all minima at once are 94 MB, and are mixed in copies
    assert (bits[7] == near_duplicates.further_bits(hashes[70:80], np.array([0, 10]))[0]).all()


def test_scores(documents, rows):
    found = {r.doc_id: r for r in language_model.score_texts(documents, F.col("doc_id") % 5 == 0).collect()}
    count = Counter(w for i, t, *_ in rows if i % 5 for w in [*words(t), None])
    total = sum(count.values())
    for i, text, *_ in rows:
        tokens = [*words(text), None]
        base = sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in tokens)
        r = found[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i % 5 == 0, len(tokens), sum(w in count for w in tokens), total)
        assert r.base_score == pytest.approx(base)
    held_out = [r for r in found.values() if r.held_out]
    assert 0 > sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_storing_a_table_leaves_no_shuffle_files(spark):
    files = lambda: set(re.findall(r"shuffle_\d+", spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString(" ")))
    before = files()
    found = stored(spark.range(1000).repartition(3, "id"), "numbers")
    until = time.monotonic() + 1
    while files() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not files() - before and found.count() == 1000


def test_values_come_back_from_their_places():
    rng = np.random.default_rng(1)
    in_parts = np.concatenate([np.sort(rng.integers(0, 1 << 63, n, dtype=np.uint64)) for n in (5, 0, 900)]) & language_model.CONTEXT
    for values in (in_parts, in_parts[:0]):
        coded = language_model.steps(values)
        assert language_model.size_in_bytes(coded) == values.nbytes
        assert (language_model.from_steps(coded, np.uint64) == values).all()


def test_words_of_more_text_are_shared_over_more_ranges(documents, rows, monkeypatch):
    few = {r.doc_id: r for r in language_model.score_texts(documents, F.col("doc_id") % 5 == 0).collect()}
    size = sum(len((t or "").encode()) for _, t, *_ in rows)
    monkeypatch.setattr(language_model, "RANGE_BYTES", size // 40)
    monkeypatch.setattr(language_model, "RANGES_OF_PART", 3)
    ranges, parts = language_model.range_counts(documents)
    assert 40 <= ranges <= 42 and parts == ranges // 3
    for r in language_model.score_texts(documents, F.col("doc_id") % 5 == 0).collect():
        one = few[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (one.n_tokens, one.n_known, one.train_tokens)
        assert r.base_score == pytest.approx(one.base_score) and r.score == pytest.approx(one.score, rel=0.1)


def test_each_word_is_a_context_of_its_own(spark):
    rng, n = random.Random(3), 400
    pair = lambda i: f"first{i} second{i}"
    texts = [" ".join(pair(rng.randrange(n)) for _ in range(200)) for _ in range(100)]
    table = spark.createDataFrame([*enumerate(texts), (100, pair(1)), (101, "first1 second2")], "doc_id long, text string")
    found = {r.doc_id: r.score for r in language_model.score_texts(table, F.col("doc_id") >= 100).collect()}
    by_pair = [found[i] / 200 for i in range(100)]
    assert min(by_pair) > -1.1 * math.log10(n)  # a pair's first word is one of n, its second one nearly certain
    assert found[100] > found[101] + 3


def test_fingerprints_estimate_and_merge(documents, rows):
    shingles = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := words(t)) else set() for i, t, *_ in rows}
    own = documents.select("doc_id", fingerprints.sketch(F.col("text")).alias("s"))
    other = own.select((F.col("doc_id") - 7).alias("doc_id"), F.col("s").alias("o"))
    a, b = F.col("s"), F.col("o")
    for r in own.join(other, "doc_id").select(
        "doc_id", fingerprints.resemblance(a, b).alias("near"), fingerprints.containment(a, b).alias("inside"),
        fingerprints.distinct_shingles(fingerprints.merged(a, b)).alias("n")).collect():
        x, y = shingles[r.doc_id], shingles[r.doc_id + 7]
        assert r.near == pytest.approx(len(x & y) / len(x | y) if x | y else 1, abs=0.2)
        assert r.inside == pytest.approx(len(x & y) / len(x) if x else 1, abs=0.3)
        assert r.n == pytest.approx(len(x | y), rel=0.35)


def test_mix_meets_targets(documents, rows):
    mixed = mixing.copies_taken(documents).collect()
    again = {r.doc_id: r.copies for r in mixing.copies_taken(documents.repartition(5)).collect()}
    assert {r.doc_id: r.copies for r in mixed} == again and len(mixed) == len(rows)
    sizes = {s: sum(len(words(t)) for _, t, _, x, _ in rows if x == s) for s in ("s1", "s2", None)}
    weights, targets, total = {"s1": 3, "s2": 1, None: 2}, {}, 1.5 * sum(sizes.values())
    while True:  # share by weight, fix what is above its cap, share again
        left = {s: w for s, w in weights.items() if s not in targets}
        share = {s: (total - sum(targets.values())) * w / sum(left.values()) for s, w in left.items()}
        over = {s: 2 * sizes[s] for s in share if share[s] > 2 * sizes[s]}
        targets |= over or share
        if not over:
            break
    for source, target in targets.items():
        own = [r for r in mixed if r.source == source]
        assert own[0].target == pytest.approx(target) and all(0 <= r.copies <= 2 for r in own)
        assert abs(sum(r.size * r.copies for r in own) - target) <= 0.15 * target


def test_larger_documents_are_likelier_in_the_mix(spark):
    """Inclusion rates over 600 sources of equal documents, each a draw of its own, against the chances asked for."""
    sizes, need = [400, 100, 100, 50, 50, 50, 25, 25, 10, 10, 0], 600
    sized = spark.range(600).select(F.col("id").alias("source"), F.posexplode(F.array(*map(F.lit, sizes))).alias("nth", "size")).withColumn(
        "draw", mixing.draw("source", "nth"))
    targets = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("target", F.col("source_size") + F.lit(float(need)))
    plan = mixing.sampling_plan(sized, targets)
    taken = sized.join(plan, "source").withColumn("rank", mixing.rank()).withColumn("taken", mixing.sampled().cast("int"))
    rates = {r.nth: r.rate for r in taken.groupBy("nth").agg(F.avg("taken").alias("rate")).collect()}
    scale = (need - 400) / sum(s * s for s in sizes[1:])  # the largest is certain
    assert rates[0] == 1 and rates[10] == 0
    for nth, size in enumerate(sizes[1:10], 1):
        assert rates[nth] == pytest.approx(min(1, size * scale), abs=0.12)
    words = taken.groupBy("source").agg(F.sum(F.col("taken") * F.col("size")).alias("words")).collect()
    assert max(abs(r.words - need) for r in words) <= 25


def test_a_single_document_comes_as_near_as_copies_allow(spark):
    sized = spark.createDataFrame([("a", 500, 0.7), ("b", 500, 0.2)], "source string, size long, draw double")
    targets = spark.createDataFrame([("a", 500, 970.0), ("b", 500, 600.0)], "source string, source_size long, target double")
    taken = sized.join(mixing.sampling_plan(sized, targets), "source").withColumn("rank", mixing.rank())
    assert {r.source: r.copies for r in taken.select("source", (F.col("certain") + mixing.sampled().cast("int")).alias("copies")).collect()} == {"a": 2, "b": 1}


def test_stages_keep_all_columns_as_they_are(spark, documents):
    names = ("score", "lang_pred", "rank", "certain", "copies", "target", "row", "cut")
    given = documents.withColumns({n: F.concat(F.lit(n), F.col("doc_id")) for n in names})
    rows = set(map(tuple, given.collect()))
    for stage in (language.keep_known_language, mixing.mixed_documents):
        found = stage(given)
        assert found.columns == given.columns
        assert set(map(tuple, found.collect())) <= rows and found.count() > 50


def test_short_items_must_occur_exactly(spark):
    texts = [(1, "say Twenty  letters here now"), (2, "say twenty letters heres"), (3, "twenty letters here"), (4, "twenty leters here")]
    found = decontamination.find_leaks(
        spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame([(1, "twenty letters here")], "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [(1, 1, 0), (3, 1, 0)]


def test_near_copies_around_a_large_group(spark):
    """Edited copies of one text on both sides of the limit: most pairs are near it, and no link may be lost."""
    rng = random.Random(6)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for i in range(150):
        edited = base[:]
        for at in rng.sample(range(120), rng.choice([3, 6, 9, 12, 15])):
            edited[at] = f"e{i}x{at}"
        texts.append((i, " ".join(edited)))
    sets = {i: {tuple(t.split()[k : k + 2]) for k in range(119)} for i, t in texts}
    group = dict(zip(sets, sets))
    for i in sets:
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string"), words=2).collect()
    assert {r.doc_id: r.component_id for r in found} == group and len(set(group.values())) > 5


def test_stages_keep_clean_rows_with_null_and_repeated_ids(spark):
    item = "which of these rivers flows through the largest number of countries on its way to the sea"
    clean, other = ("".join(f"{w}{i} " for i in range(30)) for w in "ab")
    table = spark.createDataFrame(
        [(None, clean), (None, clean), (None, other), (None, f"x {item}"), (5, "c d e f g h"), (5, f"{item} {other}b"), (6, None)], "doc_id long, text string")
    kept = near_duplicates.one_of_each_group(table)
    texts = lambda rows: sorted((r.doc_id or 0, r.text or "") for r in rows.collect())
    assert texts(kept) == sorted([(0, clean), (0, other), (0, f"x {item}"), (5, "c d e f g h"), (5, f"{item} {other}b"), (6, "")])
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert texts(decontamination.without_leaks(kept, items)) == sorted([(0, clean), (0, other), (5, "c d e f g h"), (6, "")])


def test_pipeline_runs_on_odd_documents(spark, sf_small, documents):
    docs = documents
    for name, stage in corpus_pipeline.STAGES[1:4]:
        docs = stage(spark, docs, sf_small)
        assert docs.columns == documents.columns, name
    assert stage(spark, documents.limit(0), sf_small).count() == 0


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    before = spark.conf.get(BATCH_LIMIT, None)
    spark.conf.unset(BATCH_LIMIT)
    documents = spark.range(0, 100, 1, 1).select(F.col("id").alias("doc_id"), F.expr("repeat('word ', 20000)").alias("text"))
    try:
        language.predict_language(documents, language.LanguageModel(["de", "en"], ByteGRU(2, 12)))
        assert documents.mapInArrow(sizes, "size long").agg(F.max("size")).first()[0] < BATCH_BYTES + 200_000
        spark.conf.set(BATCH_LIMIT, "5000000")
        language.predict_language(documents, language.LanguageModel(["de", "en"], ByteGRU(2, 12)))
        assert spark.conf.get(BATCH_LIMIT) == "5000000"  # the session's own limit stays
    finally:
        spark.conf.unset(BATCH_LIMIT) if before is None else spark.conf.set(BATCH_LIMIT, before)
