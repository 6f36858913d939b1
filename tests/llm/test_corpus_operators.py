"""Corpus operators against plain versions, on small made-up rows with odd cases among them."""

from __future__ import annotations

import importlib
import os
import random
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F

from martforge.llm import (
    components, decontaminate, exact_dedup, language_model, licenses, line_dedup, packing, ppm, quality, simhash,
    substring_dedup, token_output, tokens,
)

sys.path.insert(0, os.path.dirname(__file__))
plain = importlib.import_module("brute_force")

SCHEMA = "doc_id bigint, text string, kept boolean, places string, component_id string, source string, lang string"


def made_up_texts() -> dict[int, str | None]:
    """Random words; copies, near copies, shared passages, blanks, nulls and one long text."""
    rng = random.Random(5)
    words = ["alpha", "Beta", "gamma,", "delta", "été", "zeta.", "eta", "θ", "iota", "kappa", "mu", "nu", "xi", "pi", "rho"]

    def some(count: int) -> str:
        return " ".join(rng.choice(words) + rng.choice(["", "", "s", "ly"]) for _ in range(count))

    texts: list[str | None] = [some(rng.randint(1, 90)) for _ in range(30)]
    passage = some(30)
    texts += [f"{some(7)} {passage} {some(9)}" for _ in range(6)]
    texts += [texts[3], texts[3], texts[4].replace(" ", "  "), f" {texts[5]}\n", texts[6] + " more", None, None, "", " \t\n", "a"]
    texts += [some(5000), "same " * 200, "A B C", "a b c", "double  space\n\nand lines \u00a0 end "]
    return dict(enumerate(texts, 10))


TEXTS = made_up_texts()


@pytest.fixture(scope="module")
def docs(spark):
    """The texts, with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, t, None, "x", "y", None if k % 5 == 0 else f"s{k % 3}", "en") for k, t in TEXTS.items()], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def rows(df) -> set[tuple]:
    return {tuple(row) for row in df.collect()}


@pytest.mark.parametrize("table_bytes", [64 << 20, 2000])
def test_exact_duplicates_match_plain_comparison_even_when_buckets_spill(docs, table_bytes):
    assert rows(exact_dedup.exact_duplicates(docs, table_bytes=table_bytes)) == plain.exact_duplicates(TEXTS)


def test_exact_duplicates_without_an_id_yield_to_those_with_one(spark):
    table = spark.createDataFrame([(None, "a b"), (7, "b a"), (5, "a b"), (None, "x"), (None, "x")], "doc_id bigint, text string")
    found = [(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(table).collect()]
    assert sorted(found, key=str) == sorted(
        [(None, 5, 2, False), (5, 5, 2, True), (7, 7, 1, True), (None, None, 2, True), (None, None, 2, True)], key=str)


def test_without_exact_duplicates_keeps_all_columns(docs):
    kept = exact_dedup.without_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {row[0] for row in plain.exact_duplicates(TEXTS) if row[3]}


def test_near_duplicates_match_all_pairs(docs):
    found = {(doc, bits % 2**64, label) for doc, bits, label in rows(simhash.near_duplicates(docs))}
    assert found == plain.near_duplicates(TEXTS)


def test_near_fingerprints_miss_no_link_in_a_dense_cloud(spark):
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(4)]
    prints = sorted({c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for c in centres for _ in range(80)})
    signed = {p: p - 2**64 if p >> 63 else p for p in prints}
    table = spark.createDataFrame([(p,) for p in signed.values()], "fingerprint bigint")
    labels = {r.node: r.component for r in components.connected_components(simhash.near_fingerprints(table)).collect()}
    expected = plain.components(prints, lambda a, b: (a ^ b).bit_count() <= 4)
    groups = {p: labels.get(signed[p], signed[p]) for p in prints}
    assert len(set(groups.values())) == len(set(expected.values())) == len({(groups[p], expected[p]) for p in prints})


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (3, 2), (None, 4)]
    found = rows(components.connected_components(spark.createDataFrame(edges, "a bigint, b bigint")))
    assert found == {(k, 0) for k in range(41)} | {(k, 100) for k in range(100, 130)}


@pytest.mark.parametrize("window", [10, 25])
def test_repeated_passages_match_plain_windows(docs, window):
    assert rows(substring_dedup.without_repeats(docs, window=window)) == plain.without_repeats(TEXTS, window)


@pytest.mark.parametrize("chunk_windows", [2_000_000, 1])
def test_every_copy_in_a_later_document_goes(spark, chunk_windows):
    passage = " ".join(f"p{k}" for k in range(33))
    texts = {1: f"first {passage} end", 2: f"{passage} one {passage} two three {passage}", 3: "x " * 50, 4: f"y {'x ' * 70}"}
    table = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").coalesce(1)
    found = substring_dedup.without_repeats(table, window=20, chunk_windows=chunk_windows)
    assert rows(found) == plain.without_repeats(texts, 20)


@pytest.mark.parametrize("block_words", [1_000_000, 40])
def test_contamination_matches_plain_windows(spark, docs, block_words):
    longest = plain.space_words(TEXTS[41])
    items = [(1, " ".join(longest[4:30])), (2, " ".join(longest[20:32])), (3, "A, b; C"), (4, None), (5, ""), (None, TEXTS[12]),
             (7, "same same same"), (7, "same same same"), (8, "never seen anywhere at all")]
    table = spark.createDataFrame(items, "item_id bigint, text string")
    found = decontaminate.contamination(docs, table, block_words=block_words)
    got = {(r.doc_id, r.n_words, sum(b - a for a, b in r.spans), ",".join(sorted(map(str, r["items"])))) for r in found.collect()}
    assert got == plain.contamination(TEXTS, items)


def test_decontaminated_cuts_passages_and_leaves_clean_texts(spark, docs):
    passage = "one two three four five six seven eight nine ten"
    mixed = docs.limit(0).unionByName(spark.createDataFrame(
        [(1, f"Before it, all is well here and there. {passage.title()}! After it too."), (2, passage), (3, "clean  text"), (4, None)],
        "doc_id bigint, text string"), allowMissingColumns=True)
    kept = decontaminate.decontaminated(mixed, spark.createDataFrame([(1, passage)], "item_id bigint, text string"))
    assert kept.columns == docs.columns
    assert {r.doc_id: r.text for r in kept.collect()} == {
        1: "Before it, all is well here and there. ! After it too.", 3: "clean  text", 4: None}


@pytest.mark.parametrize("share", [2.0**-20, 0.01, 1.0])
def test_language_scores_match_plain_counting_whatever_is_at_hand(docs, monkeypatch, share):
    monkeypatch.setattr(language_model, "PACKED_PER_PART", 3000)
    training = {k for k in TEXTS if k % 3}
    model = language_model.train(docs.where("doc_id % 3 != 0"), share=share)
    expected, scores = plain.base_scores(TEXTS, training), plain.context_scores(TEXTS, training)
    found = language_model.score(docs, model).collect()
    assert len(found) == len(TEXTS)
    for row in found:
        assert (row.n_tokens, row.n_known) == expected[row.doc_id][:2]
        assert row.base_score == pytest.approx(expected[row.doc_id][2])
        assert row.score == pytest.approx(scores[row.doc_id])


def test_bytes_after_a_context_sum_to_one():
    packed = ppm.grams(" ".join(t or "" for t in TEXTS.values()).encode(), 5)
    trie = ppm.Trie(ppm.shorter(packed, np.ones(len(packed)), range(6)))
    for context in (b"alpha", b" beta", b"zzzzz", b"xyeta"):
        after = np.uint64(int.from_bytes(context + b"\0", "big")) | np.arange(256, dtype=np.uint64)
        assert (10 ** trie.log10(after)).sum() == pytest.approx(1)


def test_language_model_grows_with_the_corpus_and_knows_what_it_saw_once(spark):
    rng = random.Random(3)
    texts = [(k, "".join(rng.choice("abcdefghijklmnop ") for _ in range(2000))) for k in range(40)]
    small, large = (language_model.train(spark.createDataFrame(texts[:n], "doc_id int, text string")) for n in (10, 40))
    assert large.contexts.count() > 3 * small.contexts.count()
    once = spark.createDataFrame([texts[30]], "doc_id int, text string")
    assert language_model.score(once, large).first().score > 0.5 * language_model.score(once, small).first().score


def test_packing_is_gapless_and_cuts_only_long_documents(docs):
    vocabulary = tokens.read_vocabulary("word_bpe_49k.json")
    found = packing.pack_documents(docs, vocabulary, capacity=packing.Capacity(64)).collect()
    coding = tokens.WordIds(vocabulary)
    sizes = {k: len(coding.tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for k, t in TEXTS.items()}
    assert {k: sum(r.length for r in found if r.doc_id == k) for k in TEXTS} == sizes
    for sequence in {r.sequence_id for r in found}:
        at = 0
        for row in sorted((r for r in found if r.sequence_id == sequence), key=lambda r: r.offset):
            assert row.offset == at
            at += row.length
        assert at <= 64
    assert len({r.sequence_id for r in found}) <= -(-sum(sizes.values()) // 64) + 1


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_respects_every_capacity(rule):
    lengths = np.random.default_rng(3).integers(1, 100, 300)
    chosen = packing.best_fit(lengths, packing.Capacity(100, documents=3, attention=6000 + 4000), rule)
    for sequence in set(chosen):
        members = lengths[chosen == sequence]
        assert members.sum() <= 100 and len(members) <= 3 and (members**2).sum() <= 10_000


def test_word_encoders_equal_their_tokenizers():
    words = tokens.WordIds(tokens.read_vocabulary("word_bpe_49k.json"))
    pieces = tokens.ByteIds(tokens.read_vocabulary("byte_bpe_50k.tiktoken"))
    odd = ["it\'s 3.50, ok.", "ÉTÉ été. naïve, …", "a\u0301 x\u0301.", "<|endoftext|> x", "a\u00a0 b", "\0 nul", "tail \n", "漢字 かな."]
    for text in [*(t or "" for t in TEXTS.values()), *odd]:
        ids = np.frombuffer(words.encode(text.encode()), "<u4").tolist()
        assert ids == words.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(pieces.encode(text), "<u2").tolist() == pieces.coding.encode_ordinary(text)


def test_token_matrix_round_trip(docs):
    vocabulary = tokens.read_vocabulary("byte_bpe_50k.tiktoken")
    coding, segments = tokens.ByteIds(vocabulary), {}
    for row in token_output.token_matrix(docs, vocabulary, length=64).collect():
        ids, positions = (np.frombuffer(row[name], "<u2") for name in ("input_ids", "position_ids"))
        assert len(ids) == len(positions) == 64
        for doc, start, a, b in zip(row.doc_ids, row.starts, row.cu_seqlens, row.cu_seqlens[1:]):
            assert positions[a:b].tolist() == list(range(b - a))
            segments.setdefault(doc, {})[start] = ids[a:b].tobytes()
    texts = {doc: b"".join(parts[s] for s in sorted(parts)) for doc, parts in segments.items()}
    assert {doc: coding.decode(ids[:-2]) for doc, ids in texts.items()} == {k: t or "" for k, t in TEXTS.items()}


def test_alike_lines_leave_one_each(spark):
    line = "the quick brown fox jumps over the lazy dog and then it runs far away into the deep green forest of the north again"
    texts = [(1, f"{line}\nown line of one"), (2, f"other words here\n\n{line}!"), (3, line), (4, None), (5, ""), (6, "own line of two")]
    table = spark.createDataFrame(texts, "doc_id bigint, text string").withColumn("key", F.lit("clash"))
    kept = line_dedup.without_repeated_lines(table)
    assert kept.columns == table.columns
    assert {r.doc_id: r.text for r in kept.collect()} == {
        1: texts[0][1], 2: "other words here\n", 4: None, 5: "", 6: "own line of two"}


def groups_of_lines(spark, lines: list[str]) -> list[int]:
    table = spark.createDataFrame(list(enumerate(lines)), "doc_id bigint, text string")
    return [r.group_id for r in line_dedup.line_groups(table).orderBy("doc_id").collect()]


def test_many_versions_of_one_line_are_one_group(spark):
    rng = random.Random(4)
    original = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=5)) for _ in range(60)]
    versions = []
    for k in range(300):
        version = list(original)
        for at in rng.sample(range(60), 3):
            version[at] = f"new{k}"
        versions.append(" ".join(version))
    assert len(set(groups_of_lines(spark, [*versions, " ".join(original)]))) == 1


def test_lines_are_compared_to_their_ends(spark):
    short = "that is one small step for a man, one giant leap for all mankind, as was said on the moon in summer"
    lines = ["https://www.example.com/news/2021/a-story", "https://www.shop.test/cart?item=77812", short, short.replace("giant", "great"),
             "ab", "ac", "\U0001f600" * 3]
    groups = groups_of_lines(spark, lines)
    assert groups[2] == groups[3] and len(set(groups)) == len(lines) - 1


def test_licence_places_match_plain_phrases(spark):
    notices = [
        (1, "Released under the MIT License."), (2, "Licensed under CC BY-NC 4.0, cc/by/nc"), (3, None), (4, ""), (5, "mit license"),
        (6, "the Apache License, Version 2.0 and under the mit license"), (7, "GNU General Public License, version 3")]
    phrases = {t.phrase: t.label for t in licenses.PHRASES}
    found = {r.doc_id: r for r in licenses.licence_notices(spark.createDataFrame(notices, "doc_id bigint, text string")).collect()}
    for doc, text in notices:
        assert sorted((p.start, p.label) for p in found[doc].places if p.base) == plain.phrase_places(text, phrases)
        assert found[doc].n_words == len(plain.plain_words(text))
        assert all(0 < p.share <= 1 for p in found[doc].places)
    assert [p.label for p in found[7].places] == ["gpl-3"]


def test_share_of_upper_case_is_that_of_the_whole_text():
    usual = {"symbols": 0.0, "upper": 0.0, "repeats": 0.0, "different": 0.8}
    assert " upper 1" in quality.signs("Abcdef " * 500, usual)
    assert {" upper 0", " different 8"} <= quality.signs("A b", usual) & quality.signs("", usual)


def test_classifier_rejects_held_out_bad_documents(spark):
    """The insults are made up for the test."""
    rng = random.Random(2)
    words = [f"w{k}" for k in range(300)]
    texts = {k: " ".join(rng.choices(words, k=60)) + (" you grobnik" if k % 5 == 0 else "") for k in range(600)}
    table = spark.createDataFrame([(k, t, None, f"s{k % 4}") for k, t in texts.items()] + [(900, None, None, None)],
                                  "doc_id bigint, text string, lang string, source string")
    labels = spark.createDataFrame([(k, k % 5 != 0) for k in range(400)] + [(None, True), (3, None)], "doc_id bigint, good boolean")
    found = {r.doc_id: r.kept for r in quality.classified(table, labels).collect()}
    assert found == {k: k % 5 != 0 for k in texts} | {900: True}


def test_empty_tables_give_empty_results(spark, no_docs):
    items = spark.createDataFrame([], "item_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, good boolean")
    words, pieces = (tokens.read_vocabulary(n) for n in ("word_bpe_49k.json", "byte_bpe_50k.tiktoken"))
    for result in (
        exact_dedup.exact_duplicates(no_docs), simhash.near_duplicates(no_docs), substring_dedup.without_repeats(no_docs),
        decontaminate.contamination(no_docs, items), line_dedup.line_groups(no_docs), licenses.licence_notices(no_docs),
        packing.pack_documents(no_docs, words), token_output.token_matrix(no_docs, pieces), quality.classified(no_docs, labels),
        language_model.score(no_docs, language_model.train(no_docs)),
    ):
        assert result.collect() == []
