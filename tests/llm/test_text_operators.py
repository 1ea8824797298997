"""The operators over texts, against plain-Python versions of their rules.

All texts are made up for these tests.
"""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from streamfold.llm.binary_files import write_binary_files
from streamfold.llm.chunks import answered, count_codes
from streamfold.llm.contamination import mark_benchmark_passages
from streamfold.llm.language import identify_languages, learn_profiles
from streamfold.llm.near_copies import group_near_copies
from streamfold.llm.packing import pack_documents, plan_packs
from streamfold.llm.repeats import remove_repeated_passages
from streamfold.llm.token_counts import count_tokens, read_cache
from streamfold.llm.token_files import (END, Segment, pack_segment, read_token_files, token_places,
                                        write_token_files)
from streamfold.llm.tokenizing import tokenizer_path
from streamfold.llm.words import ALPHANUMERIC, FOLDED, PLAIN, split_words
from streamfold.session import scratch_path

SPACES = r"[^\x20\x09-\x0D]+"
LETTERS = "[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def made_up_texts(seed: int = 1) -> list[str | None]:
    """Odd texts, random ones, exact and near copies, and passages that several texts share."""
    rng = random.Random(seed)
    words = ["the", "Of", "and", "é", "日本", "x\x85y", "a.b", "ΣΑΣ", "don't", "𝒳", "q1", "THE"]
    some = lambda n: [rng.choice(words) + rng.choice(["", "", str(rng.randrange(40))]) for _ in range(n)]
    base, passage = some(120), some(45)
    texts = [None, "", " \t\n", "one", "One  two", "one two", "one two three four", " ",
             " ".join(base), "\n".join(base), " ".join(base), " ".join(some(3000))]
    for _ in range(25):
        copy = list(base)
        for _ in range(rng.randrange(1, 9)):
            copy[rng.randrange(len(copy))] = some(1)[0]
        texts.append(" ".join(copy))
    for _ in range(8):
        texts.append(" ".join(some(20) + passage[rng.randrange(12):] + some(9)))
    texts.append(" ".join(passage + passage))
    return texts + [" ".join(some(rng.randrange(1, 60))) for _ in range(20)]


def frame(spark, texts):
    """Documents with an extra column whose name an operator uses itself."""
    rows = [(i * 7, text, "src") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, codes string").repartition(3)


@pytest.mark.parametrize("rule, pattern, lower", [
    (PLAIN, SPACES, False), (FOLDED, SPACES, True), (ALPHANUMERIC, LETTERS, True)])
def test_words_match_their_pattern(rule, pattern, lower):
    texts = made_up_texts()
    words = split_words(pa.array(texts), rule)
    expected = [re.findall(pattern, (t or "").translate(LOWER) if lower else t or "") for t in texts]
    assert np.diff(words.first).tolist() == [len(x) for x in expected]
    codes = {}
    for word, code in zip((w for x in expected for w in x), words.code.tolist()):
        assert codes.setdefault(word, code) == code
    assert len(set(codes.values())) == len(codes)


def test_repeated_passages_go_and_nothing_else(spark):
    texts = made_up_texts()
    found = {r.doc_id // 7: r for r in remove_repeated_passages(frame(spark, texts), window=12).collect()}
    split = [re.findall(SPACES, t or "") for t in texts]
    seen = Counter(tuple(x[i:i + 12]) for x in split for i in range(len(x) - 11))
    for i, words in enumerate(split):
        gone = set()
        for at in range(len(words) - 11):
            if seen[tuple(words[at:at + 12])] > 1:
                gone.update(range(at, at + 12))
        report = found[i].repeat_report
        assert (report.n_words, report.n_removed) == (len(words), len(gone))
        assert gone == {w for x in report.repeats for w in range(x.start, x.end)}
        kept = " ".join(w for at, w in enumerate(words) if at not in gone)
        assert found[i].text == (kept if gone else texts[i])
        assert found[i].codes == "src"


@pytest.mark.parametrize("width", [4, 8])
def test_a_code_is_sent_once_for_each_chunk(spark, width):
    several = np.array([3, 1 << 63, 5 << 40, 7 << 50], np.uint64)
    codes = {0: np.repeat(several, [1, 300, 2, 1]), 1: several[[1, 3, 1]], 2: several[:0]}
    marked = {0: np.arange(304) != 303, 1: np.array([True, False, False]), 2: np.empty(0, bool)}
    rows = spark.createDataFrame([(i,) for i in codes], "chunk long")
    found = {r.chunk: r.n for r in count_codes(
        rows, lambda row: (codes[row["chunk"]], marked[row["chunk"]]), 5, width, "n").collect()}
    assert {k: sum(len(x.digits) for x in v) for k, v in found.items()} == {0: 4, 1: 2}
    # 302 occurrences have 9 binary digits; the last code is never marked and counts once.
    assert answered(codes[0], found[0], 5, width).tolist() == [1, *[9] * 300, 2, 2, 1]
    assert answered(codes[1], found[1], 5, width).tolist() == [9, 1, 9]


@pytest.mark.parametrize("region_rows", [3, 1000])
def test_near_copies_match_all_pairs(spark, region_rows):
    texts = made_up_texts(2)
    sets = []
    for text in texts:
        words = re.findall(SPACES, (text or "").translate(LOWER))
        sets.append({tuple(words[i:i + 4]) for i in range(len(words) - 3)} or ({tuple(words)} - {()}))
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if x == high else x for x in group]
    found = group_near_copies(frame(spark, texts), "doc_id", region_rows=region_rows).collect()
    assert {(r.doc_id // 7, r.n_shingles, r.component_id // 7) for r in found} == {
        (i, len(sets[i]), group[i]) for i in range(len(texts))}
    assert len(found) == len(texts)


@pytest.mark.parametrize("percent", [80, 85])
def test_a_text_links_to_a_later_one_that_adds_a_tenth(spark, percent):
    short = [f"w{i}" for i in range(93)]
    texts = [" ".join(short), " ".join(short + [f"new{i}" for i in range(10)])]
    found = group_near_copies(frame(spark, texts).coalesce(1).sort("doc_id"), "doc_id", percent=percent).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(0, 90, 0), (7, 100, 0)}


@pytest.mark.parametrize("block_bytes", [60, 1_000_000])
def test_benchmark_passages_match_a_plain_search(spark, block_bytes):
    texts = made_up_texts(3)
    long = re.findall(SPACES, texts[8])
    items = [("b", " ".join(long[5:30])), ("a", " ".join(long[40:54]).upper()), ("c", "one, TWO"),
             ("d", None), ("e", "?!"), (None, " ".join(long[60:80])), ("b", "日本")]
    passages = {}
    for name, text in items:
        words = re.findall(LETTERS, (text or "").translate(LOWER))
        size = min(13, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            passages.setdefault(tuple(words[i:i + size]), set()).add(name)
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = mark_benchmark_passages(frame(spark, texts), benchmark, block_bytes=block_bytes).collect()
    for row in found:
        words = re.findall(LETTERS, (row.text or "").translate(LOWER))
        hit, names = set(), set()
        for passage, owners in passages.items():
            for at in range(len(words) - len(passage) + 1):
                if tuple(words[at:at + len(passage)]) == passage:
                    hit.update(range(at, at + len(passage)))
                    names |= owners
        report = row.benchmark_report
        assert (report.n_words, report.n_hit) == (len(words), len(hit))
        assert report["items"] == sorted(names - {None})
    assert len(found) == len(texts) and any(r.benchmark_report.n_hit for r in found)


def test_token_counts_are_cached_by_content(spark):
    import sentencepiece

    texts = made_up_texts() + ["</s> <s> a", "word " * 300_000]
    path, cache = tokenizer_path("piece_bpe_32k.model"), scratch_path(spark, "counts")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    for _ in range(2):  # the second run finds every text in the cache
        found = count_tokens(frame(spark, texts), path, cache).collect()
        assert {r.doc_id // 7: r.n_tokens for r in found} == {
            i: len(model.encode(t or "")) for i, t in enumerate(texts)}
        assert read_cache(spark, cache).count() == len({t or "" for t in texts})


def whole_texts(texts, end_id):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    return [np.array([*library.encode(t or "", add_special_tokens=False).ids, end_id], "<u4").tobytes()
            for t in texts]


def test_token_files_give_back_every_id(spark):
    texts = made_up_texts() + ["a<|endoftext|>b <|startoftext|>", "é ́x\x1fy z"]
    path = scratch_path(spark, "tokens")
    write_token_files(frame(spark, texts), "doc_id", "text", tokenizer_path("word_bpe_49k.json"), 1, path)
    rows = sorted(read_token_files(spark, path).collect(), key=lambda r: (r.file, r.start))
    assert [bytes(r.ids) for r in rows] == whole_texts(texts, 1)
    assert [r.key for r in rows] == [i * 7 for i in range(len(texts))]


def test_places_follow_the_order_of_more_than_a_thousand_files(spark):
    path = scratch_path(spark, "many-files")
    segments = [(bytes(pack_segment(pa.array([i]), [np.full(i % 7 + 1, i, "<u4").tobytes()])),)
                for i in range(1105)]
    write_binary_files(spark.createDataFrame(segments, "segment binary").coalesce(1), "segment", path,
                       END, records_per_file=1)
    found = {r.key: r.start for r in token_places(spark, path).collect()}
    assert found == {i: sum(j % 7 + 1 for j in range(i)) for i in range(1105)}


def test_any_range_of_a_segment_can_be_read_alone():
    rng = np.random.default_rng(5)
    ids = rng.choice([3, 255, 256, 70_000, 2**32 - 1], 3000).astype("<u4")
    segment = Segment(pack_segment(pa.array([1, None]), [ids[:10].tobytes(), ids[10:].tobytes()]))
    for start, stop in [(0, 3000), (0, 0), (511, 513), (512, 1024), (1777, 1778), (2999, 3000)]:
        assert (segment.ids(start, stop) == ids[start:stop]).all()


def test_packed_sequences_hold_every_id_once(spark):
    texts = made_up_texts() + [None] * 40
    ids = whole_texts(texts, 2)
    rows = pack_documents(frame(spark, texts), tokenizer_path("word_bpe_49k.json"), 64).collect()
    documents, sequences = {}, {}
    for row in rows:
        piece = ids[row.doc_id // 7][4 * row.start:4 * (row.start + row.length)]
        assert (zlib.crc32(piece), len(ids[row.doc_id // 7]) // 4) == (row.ids_crc32, row.doc_tokens)
        documents.setdefault(row.doc_id // 7, []).append((row.start, row.length))
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for spans in [*documents.values(), *sequences.values()]:
        spans.sort()
        assert [a for a, _ in spans] == [sum(n for _, n in spans[:i]) for i in range(len(spans))]
    assert all(sum(n for _, n in spans) <= 64 for spans in sequences.values())
    assert sorted(documents) == list(range(len(texts)))
    assert sum(map(len, ids)) / 4 > 0.95 * 64 * len(sequences)


def test_packing_plans_place_every_length():
    rng = random.Random(4)
    for _ in range(50):
        lengths = {rng.randrange(1, 33): rng.randrange(1, 10**rng.randrange(1, 10)) for _ in range(12)}
        placed = Counter()
        for packs, held in plan_packs(lengths, 32):
            assert packs > 0 and sum(n * copies for n, copies in held) <= 32
            for length, copies in held:
                placed[length] += packs * copies
        assert placed == lengths


def test_languages_are_told_apart_and_odd_texts_are_not_guessed(spark):
    rng = random.Random(6)
    alphabets = {"aa": "abcdef ", "bb": "uvwxyz ", "cc": "äöüß "}
    text = lambda name: "x" + "".join(rng.choice(alphabets[name]) for _ in range(200))
    rows = [(text(n), n) for n in alphabets for _ in range(30)] + [(None, "aa"), (text("aa"), None), ("", "bb")]
    profiles = learn_profiles(spark.createDataFrame(rows, "text string, lang string"), sample_texts=20)
    assert sorted(profiles) == sorted(alphabets)
    asked = [(text(n), n) for n in alphabets for _ in range(10)] + [(None, "und"), ("12 ?!", "und"), ("", "und")]
    found = identify_languages(spark.createDataFrame(asked, "text string, score string"), profiles).collect()
    assert Counter((r.text, r.lang_pred) for r in found) == Counter(asked)
    assert all(0 <= r.score <= 1 for r in found)
    nobody = identify_languages(spark.createDataFrame(asked, "text string, x string"), {}).collect()
    assert {r.lang_pred for r in nobody} == {"und"}


def test_empty_tables_give_empty_results(spark):
    empty = frame(spark, ["x"]).where("doc_id < 0")
    items = spark.createDataFrame([], "item_id string, text string")
    words = tokenizer_path("word_bpe_49k.json")
    assert remove_repeated_passages(empty).count() == 0
    assert group_near_copies(empty, "doc_id").count() == 0
    assert mark_benchmark_passages(empty, items).count() == 0
    assert count_tokens(empty, tokenizer_path("piece_bpe_32k.model"), scratch_path(spark, "none")).count() == 0
    assert pack_documents(empty, words).count() == 0
    path = scratch_path(spark, "no-tokens")
    write_token_files(empty, "doc_id", "text", words, 1, path)
    assert read_token_files(spark, path).count() == 0
    assert learn_profiles(empty.withColumnRenamed("codes", "lang")) == {}
