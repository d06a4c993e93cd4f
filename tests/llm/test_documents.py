"""The document operators against brute force, the tokenizers library and worked-out answers, on small rows."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from storeshelf.llm import (bpe, cotraining, embedding_dedup, mixing, ngram_lm, pii, quality_rules, simhash,
                            token_files, toxicity)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, fp string"
PROSE = "The quick brown fox jumps over the lazy dog near the old river bank. "


def table(spark, texts, sources=None):
    """Documents with an extra column whose name the operators use themselves."""
    sources = sources or ["web"] * len(texts)
    return spark.createDataFrame([(i, t, None, s, None if t is None else len(t), "own")
                                  for i, (t, s) in enumerate(zip(texts, sources))], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


ODD = [None, "", "   \n\t ", "a", "a b c " * 30_000, PROSE, PROSE, "ΑΣ İ ² é é\xa0x\x1cy <|endoftext|> b's"]


def test_line_cleaning_removes_bad_lines_then_bad_documents(spark):
    words = " ".join(f"word{i}" for i in range(60))
    menu = "Home | About | News | Shop | Help | Jobs | Press | Terms"
    rows = {r.doc_id: r for r in quality_rules.clean_lines(
        table(spark, [*ODD, f"{words}.\n{menu}", f"{words}.\n" + f"{menu}\n" * 3])).collect()}
    assert [rows[i].n_words for i in range(4)] == [0, 0, 0, 1] and not any(rows[i].kept for i in range(8))
    assert rows[4].n_repeat_words == rows[4].n_words == 90_000
    assert rows[8].kept and rows[8].clean_text == f"{words}." and rows[8].lost_words == 15
    assert not rows[9].kept and not rows[9].base_failed and rows[9].n_dup_lines == 2


def components(near):
    names = np.arange(len(near))
    while True:
        lower = np.where(near, names, len(near)).min(axis=1)
        if (lower == names).all():
            return names
        names = lower


@pytest.mark.parametrize("crowded", [1000, 2])
def test_fingerprint_links_match_all_pairs(spark, crowded):
    rng = np.random.default_rng(1)
    seeds = rng.integers(0, 2**63, 40, dtype=np.int64)
    fps = set(seeds.tolist())
    for s in seeds[:20]:  # chains of neighbours at 1 to 6 bits
        for _ in range(8):
            s = s ^ np.bitwise_or.reduce(np.int64(1) << rng.choice(63, rng.integers(1, 7), replace=False))
            fps.add(int(s))
    fps = np.array(sorted(fps), dtype=np.int64)
    links = simhash.fingerprint_links(spark.createDataFrame([(int(x),) for x in fps], "fp bigint"), 4, crowded)
    named = {r.node: r.component for r in simhash.connected_components(links).collect()}
    near = np.bitwise_count((fps[:, None] ^ fps[None, :]).view(np.uint64)) <= 4
    assert [named.get(int(x), int(x)) for x in fps] == fps[components(near)].tolist()


def test_variants_are_never_broadcast(spark, monkeypatch):
    """Exploded rows outnumber what the planner expects, and the driver would have to hold them all."""
    plans = []

    def stored(df, name):
        df.collect()
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    monkeypatch.setattr(simhash, "stored", stored)
    few = spark.range(40).select(F.col("id").alias("fp")).distinct()
    links = simhash.fingerprint_links(few, 4, crowded=3)
    links.collect()
    plans.append(links._jdf.queryExecution().executedPlan().toString())
    assert len(plans) == 2 and all("SortMergeJoin" in p and "BroadcastExchange" not in p for p in plans)


def test_near_duplicates_of_odd_rows(spark):
    docs = table(spark, ODD)
    groups = simhash.near_duplicate_groups(docs)
    assert {r.doc_id: r.component_id for r in groups.collect()} == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 5, 7: 7}
    kept = simhash.keep_one_per_group(docs, groups)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 3, 4, 5, 7]
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_repeated_ids_keep_their_different_texts(spark):
    """doc_id 1 stands on a text of its own, twice, and on a copy of doc_id 0's; doc_id 2 heads two groups."""
    one, two, three, four = (" ".join(f"{w}{i}" for i in range(40)) for w in ("red", "blue", "green", "grey"))
    rows = [(0, one), (1, one), (1, two), (1, two), (2, three), (3, three), (2, four), (4, four), (None, one)]
    docs = spark.createDataFrame([(i, t, "own", "g") for i, t in rows], "doc_id bigint, text string, text_key string, `group` string")
    kept = simhash.keep_one_per_group(docs, simhash.near_duplicate_groups(docs))
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(0, one), (1, two), (2, three), (2, four), (None, one)}
    assert kept.count() == 5


def test_personal_data_beside_clashing_columns(spark):
    docs = spark.createDataFrame([(i, f"Regards, Zorblatt z@b.org from {w} {w}s", [w], i, "x", "y") for i, w in enumerate(
        ["Kent", "Essex", "Devon", "Dorset"])], "doc_id int, text string, terms array<string>, term_doc int, pii_spans string, doc string")
    found = pii.find_personal_data(docs)
    assert sorted(found.columns) == sorted(docs.columns)
    assert [r.terms[0] for r in found.orderBy("doc_id").collect()] == ["Kent", "Essex", "Devon", "Dorset"]
    assert {s.kind for r in found.collect() for s in r.pii_spans} >= {"email"}


def test_mix_meets_targets_and_orders_by_demand(spark):
    texts = ["w " * (5 + i % 13) for i in range(900)] + ODD
    sources = ["a", "a", "a", "b", None, "c"] * 150 + ["a"] * len(ODD)
    mixed = mixing.mix_sources(table(spark, texts, sources)).collect()
    by_target = {}
    for r in mixed:
        by_target.setdefault((r.source_size, r.target), []).append(r)
    total = sum(r.size for r in mixed)
    assert sum(t for _, t in by_target) == pytest.approx(1.5 * total)
    for (size, target), rows in by_target.items():
        assert target <= 2 * size and abs(sum(r.taken for r in rows) - target) <= max(r.size for r in rows)
    assert all(0 <= p <= 1 for r in mixed for p in r.positions) and all(len(r.positions) == r.copies for r in mixed)
    assert mixing.mix_sources(table(spark, texts).limit(0)).count() == 0


def test_training_order_repeats_documents(spark):
    docs = table(spark, ["one two", "three", None], ["a", "b", "b"])
    mixed = mixing.mix_sources(docs)
    copies = {r.doc_id: r.copies for r in mixed.collect()}
    ordered = [r.doc_id for r in mixing.training_order(docs, mixed).collect()]
    assert {i: ordered.count(i) for i in copies} == copies and copies[2] == 0


def test_embedding_links_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    x = rng.standard_normal((300, 16))
    x = np.vstack([x, x[:60] + 0.15 * rng.standard_normal((60, 16)), np.repeat(x[:1], 30, axis=0)])
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [0.0] * 15]
    rows += [(1000 + i, v) for i, v in enumerate(odd)]
    found = {r.vec_id: r for r in embedding_dedup.embedding_groups(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    links = near.sum(axis=1) - 1
    assert len(found) == len(rows)
    assert all(found[i].n_links <= n for i, n in enumerate(links))
    assert sum(found[i].n_links for i in range(len(x))) >= 0.9 * links.sum()
    assert all(found[1000 + i].n_links == 0 and found[1000 + i].kept for i in range(len(odd)))
    assert found[0].component_id == 0 and found[389].component_id == 0


def test_word_bpe_equals_the_library(spark):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    rows = {r.doc_id: r for r in bpe.encode_documents(table(spark, ODD), tokenizer("word_bpe_49k.json")).collect()}
    for i, text in enumerate(ODD):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(rows[i].ids, dtype="<u4").tolist() == ids and rows[i].n_tokens == len(ids)
        decoded = library.decode(ids, skip_special_tokens=False)
        assert rows[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


# Personal data made up for the test.
PRIVATE = ["mail a.b@x.example.org, or c@d.com_e@f.org", "at 10.0.0.255 not 10.0.0.256 nor 1.2.3",
           "card 4111 1111 1111 1111 and 4111-1111-1111-1112", "call +1 (212) 555-0100 or +12", None, ""]


def test_personal_data_spans_and_sanitised_text(spark):
    found = pii.find_personal_data(table(spark, PRIVATE)).withColumn(
        "clean", pii.sanitised(F.col("text"), F.col("pii_spans"))).orderBy("doc_id").collect()
    hits = [[(s.kind, r.text[s.start:s.end]) for s in r.pii_spans or []] for r in found]
    assert hits[0] == [("email", "a.b@x.example.org"), ("email", "c@d.com"), ("email", "_e@f.org")]
    assert hits[1] == [("ip", "10.0.0.255")]
    assert hits[2][0][0] == "card" and hits[4] == hits[5] == []
    assert hits[3] == [("phone", "+1 (212) 555-0100")]
    assert found[3].clean == "call [PHONE] or +12" and found[4].clean is None


def plain_spans(text):
    """Entities by plain patterns, one match after another."""
    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(re.sub("[^0-9]", "", m)) <= 19
              and luhn(re.sub("[^0-9]", "", m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15)]
    return sorted((m.start(), no, m.end(), kind) for no, (kind, pattern, valid) in enumerate(kinds)
                  for m in re.finditer(pattern, text or "") if valid(m[0]))


def test_entities_equal_plain_patterns(spark):
    """Addresses and numbers put together at random for the test."""
    rng = np.random.default_rng(8)
    parts = ["a.b@c.de", "@", ".", "x", " ", "-", "+1 (212) 555-0100", "10.0.0.", "255", "256", "4111 1111 1111 1111",
             "+", "7", "é", "😀", "\n", "("]
    texts = ["".join(rng.choice(parts, rng.integers(0, 4000))) for _ in range(150)] + [None, ""]
    rows = table(spark, texts).select("text", pii.places(pii.entity_spans(F.col("text"))).alias("s")).withColumn(
        "clean", pii.sanitised(F.col("text"), F.col("s"))).collect()
    assert sum(len(r.s) > 64 for r in rows) > 20
    for r in rows:
        assert [tuple(s) for s in r.s] == plain_spans(r.text)
        at, out = 0, []
        for start, _, end, kind in plain_spans(r.text):
            if start >= at:
                out.append(f"{r.text[at:start]}[{kind.upper()}]")
            at = max(at, end)
        assert r.clean == (r.text and "".join(out) + r.text[at:])


def test_a_text_of_many_addresses_takes_seconds(spark):
    """100,000 addresses made up for the test."""
    import time
    docs = table(spark, [" ".join(f"u{i}@example.org or" for i in range(100_000))]).select(
        "text", pii.entity_spans(F.col("text")).alias("s"))
    begin = time.time()
    row = docs.select(F.size("s").alias("n"), pii.sanitised(F.col("text"), F.col("s")).alias("clean")).collect()[0]
    assert row.n == 100_000 and row.clean == " ".join(["[EMAIL] or"] * 100_000)
    assert time.time() - begin < 60


def test_terms_that_give_an_entity_away_are_found(spark):
    texts = [f"{w} zanzibar x{i} mail me@home.example {w}" for i, w in enumerate(["one", "two", "three", "four"])]
    texts += [f"common words only {i}" for i in range(60)] + ["zanzibar alone", "one two three"]
    found = {r.doc_id: [s.kind for s in r.pii_spans] for r in pii.find_personal_data(table(spark, texts)).collect()}
    assert "term" in found[0] and found[64] == ["term"] and found[65] == [] and found[10] == []


def test_name_in_the_same_place_of_different_documents_is_found(spark):
    """Signatures made up for the test; near copies of one letter are no evidence."""
    def words(i, n=40):
        return [f"{a}{b}" for a, b in zip(np.random.default_rng(i).choice(list("bcdfgklmnp"), n),
                                          np.random.default_rng(i + 999).choice(["alo", "eni", "iru", "osa", "uté"], n))]
    texts = [" ".join(words(i)) + " Regards, Quillfeather a@b.example Sales" for i in range(12)]
    letter = words(77)
    texts += [" ".join(["Nightingale", *letter[:i], "changed", *letter[i + 1:]]) + " c@d.example" for i in range(12)]
    texts += [" ".join(words(i)) + " Regards, Sales" for i in range(100, 200)] + ["Quillfeather", "Nightingale"]
    found = {r.doc_id: [r.text[s.start:s.end] for s in r.pii_spans if s.kind == "term"]
             for r in pii.find_personal_data(table(spark, texts)).collect()}
    assert all(found[i] == ["Quillfeather"] for i in range(12)) and found[len(texts) - 2] == ["Quillfeather"]
    assert not any(found[i] for i in range(12, len(texts)) if i != len(texts) - 2)


def test_token_files_round_trip(spark, tmp):
    import zlib
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    token_files.write_tokens(table(spark, ODD).repartition(3), tokenizer("byte_bpe_50k.json"), f"{tmp}/ids")
    rows = token_files.read_tokens(spark.read.parquet(f"{tmp}/ids")).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(rows, ODD, strict=True):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [2], dtype="<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)


def test_byte_ids_equal_the_library(spark):
    from tokenizers import Tokenizer
    library, codec = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")), token_files.ByteBpe(tokenizer("byte_bpe_50k.json"))
    rng = np.random.default_rng(2)
    parts = [" ", "\n", "\r\n", "\t", "\xa0", "\x1c", "\0", "a", "é", "'s", "1", ".", "日", "<|endoftext|>"]
    for text in ["".join(rng.choice(parts, rng.integers(0, 15))) for _ in range(3000)] + [" " * 1_200_000 + "x"]:
        assert codec.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("width", [1, 7, 16, 17])
def test_packed_ids_are_read_from_any_place(width):
    ids = np.random.default_rng(3).integers(0, 2**width, 1000).astype("<u4")
    assert (token_files.unpack(token_files.pack(ids, width), width, 13, 777) == ids[13:777]).all()


def plain_model(texts, order, mu=8.0):
    """p(word | history) from a dictionary of all n-grams, and the vocabulary; None is an unknown word."""
    counts, after = Counter(), Counter()
    for text in texts:
        words = ["<s>", *(text or "").lower().split(), "</s>"]
        for i in range(1, len(words)):
            counts[words[i],] += 1
            for n in range(2, min(order, i + 1) + 1):
                counts[tuple(words[i - n + 1:i + 1])] += 1
                after[tuple(words[i - n + 1:i])] += 1
    vocabulary = {k[0]: c for k, c in counts.items() if len(k) == 1}
    total = sum(vocabulary.values())

    def p(word, history):
        value = (vocabulary[word] - 0.5 if word in vocabulary else 0.5 * len(vocabulary)) / total
        for n in range(1, min(order - 1, len(history)) + 1):
            state = tuple(history[-n:])
            value = (counts[state + (word,)] + mu * value) / (after[state] + mu)
        return value

    return p, vocabulary


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_language_model_equals_plain_counts_and_sums_to_one(spark, order):
    texts = ["a b a b a b c", "A b c", "b a", None, "c c a b c a b", "a b zzz", "a b a b c", "", "zzz"]
    rows = ngram_lm.score_documents(table(spark, texts), F.col("doc_id") < 5, order).orderBy("doc_id").collect()
    p, vocabulary = plain_model(texts[:5], order)
    n, v = sum(vocabulary.values()), len(vocabulary)
    for history in ([], ["<s>"], ["<s>", "a"], ["a", "b"], ["b", "a", "b"], ["c", "zzz"], ["zzz", "a"]):
        assert sum(p(w, history) for w in [*vocabulary, None]) == pytest.approx(1)
    for row, text in zip(rows, texts, strict=True):
        words = ["<s>", *(text or "").lower().split(), "</s>"]
        assert row.score == pytest.approx(sum(np.log10(p(words[i], words[:i])) for i in range(1, len(words))))
        assert row.base_score == pytest.approx(sum(np.log10((vocabulary.get(w, 0) + 0.5) / (n + 0.5 * (v + 1))) for w in words[1:]))
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words) - 1, sum(w in vocabulary for w in words[1:]), n)
    assert ngram_lm.score_documents(table(spark, texts).limit(0), F.lit(True), order).count() == 0


def labelled(spark, n=240):
    """Insults made up for the test mark every fourth document; junk marks every third."""
    rng = np.random.default_rng(4)
    vocabulary = [f"{a}{b}" for a in ("ba", "co", "di", "fu", "ge") for b in ("lan", "mor", "nit", "pol", "rus")]
    texts = [" ".join(rng.choice(vocabulary, 60)) + "." for _ in range(n)]
    texts = [t + " you utter blockhead" * (i % 4 == 0) for i, t in enumerate(texts)]
    texts = [re.sub(" ", "### ", t) if i % 3 == 0 else t for i, t in enumerate(texts)]
    labels = spark.createDataFrame([(i, int(i % 3 != 0), int(i % 4 == 0)) for i in range(n)],
                                   "doc_id bigint, quality int, toxic int")
    return table(spark, texts), labels


def test_toxicity_on_held_out_rows(spark):
    docs, labels = labelled(spark)
    model = toxicity.train_toxicity(docs, labels.where("doc_id < 180"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(180, 240))
    kept = toxicity.filter_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() == 180
    odd = toxicity.score_toxicity(table(spark, ODD), model).collect()
    assert all(0 <= r.score < 0.5 for r in odd)
    assert toxicity.train_toxicity(docs, labels.limit(0)).rates == (0.0,)


def test_toxicity_of_words_built_from_common_accented_syllables():
    """Insults made up for the test: a stem of common syllables with changing endings, in a rare language."""
    rng = np.random.default_rng(5)
    french, english = ["ré", "eux", "é", "eau", "ou", "è", "re", "ment"], ["th", "er", "on", "an", "ti", "ing"]
    rows = []
    for i in range(1200):
        parts = french if i % 4 == 0 else english
        words = ["".join(rng.choice(parts, 3)) for _ in range(60)]
        words = [w for w in words if not w.startswith("réeux")]
        if i % 20 == 0:
            words += ["réeux" + "".join(rng.choice(french, 2)) for _ in range(4)]
        elif i % 20 == 1:
            words.append("blockhead")
        elif i % 40 == 4:
            words.append("réeux" + rng.choice(french))
        rows.append((toxicity.windows(" ".join(words)), int(i % 20 < 2)))
    model = toxicity.fit(rows[:600], rows[600:900])
    weight = toxicity.window_weight(model)
    found = [sum(map(weight, words)) >= model.least for words, _ in rows[900:]]
    assert sum(f == bool(y) for f, (_, y) in zip(found, rows[900:])) >= 295
    assert sum(found[::20]) >= 14 and sum(found[1::20]) == 15


def test_ordinary_dictionary_learns_from_the_last_documents_too():
    first = [({b"a%d" % i for i in range(n, n + 1000)}, 0) for n in range(0, 500_000, 1000)]
    last = [({b"commonplace%d" % i for i in range(1000)}, 0)] * 500
    model = toxicity.fit([*first, *last, ({b"blockhead"}, 1)], [])
    assert b"commonplace" in model.ordinary


def test_quality_on_held_out_rows(spark):
    docs, labels = labelled(spark)
    model = cotraining.train_quality(docs, labels.where("doc_id < 150"))
    kept = {r.doc_id: r.kept for r in cotraining.score_quality(docs, model).collect()}
    assert sum(kept[i] == (i % 3 != 0) for i in range(150, 240)) >= 85
    assert cotraining.score_quality(table(spark, ODD), model).count() == len(ODD)
    assert {r.score for r in cotraining.score_quality(docs, None).collect()} == {0.5}


def test_surest_documents_come_from_the_whole_table(spark):
    rows = spark.range(20_000).select(
        F.col("id").alias("row"), F.col("id").alias("doc_id"),
        F.array(F.lit(1.0), F.when(F.col("id") % 5000 == 4321, 9.0).otherwise(0.0)).alias("content"),
        F.array(F.lit(1.0), -F.col("id").cast("double")).alias("metadata"))
    chosen = cotraining.surest_rows(rows, [np.array([0.0, 1.0])] * 2, [[0, 4], [2, 0]])
    assert sorted((r.view, r.label, r.row) for r in chosen) == [
        (0, 1, 4321), (0, 1, 9321), (0, 1, 14321), (0, 1, 19321), (1, 0, 19998), (1, 0, 19999)]
