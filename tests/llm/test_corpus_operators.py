"""Corpus operators on small tables made up for these tests, odd rows included."""

from __future__ import annotations

import os
import random
import re

import pytest
from pyspark.sql import functions as F

from trafficscope.llm import bpe, language, personal_data, quality_model, queries
from trafficscope.llm.components import connected_components
from trafficscope.llm.decontamination import find_leaks
from trafficscope.llm.quality_rules import apply_rules
from trafficscope.llm.repeated_passages import remove_repeats, sentence_spans
from trafficscope.llm.similarity_join import possible_links, shingle_classes, similarity_join
from trafficscope.llm.url_filter import judge_urls
from trafficscope.llm.web_archive import resolve_revisits

DOCS = "doc_id long, text string, words string, spans string, place int"


def prose(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choice("abcdefghiklmnoprstu") for _ in range(pick.randint(2, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Near copies, a chain of copies, a repeated row, null and blank texts, a null id and clashing columns."""
    base, other = prose(1, 120), prose(2, 120)
    near = [*base[:60], "changed", *base[61:]]
    further = [*near[:20], "again", *near[21:]]
    texts = [(1, base), (2, near), (3, further), (4, other), (4, other), (5, base), (6, ["three", "short", "words"]), (7, ["Three", "short", "words"]), (None, other)]
    rows = [(i, " ".join(t), "x", "y", 1) for i, t in texts] + [(8, None, None, None, None), (9, " \n", "x", "y", 2), (10, "\n".join(prose(3, 30_000)), "x", "y", 3)]
    return spark.createDataFrame(rows, DOCS)


def test_similarity_join_matches_brute_force(spark, odd_docs):
    rows = odd_docs.collect()
    sets = []
    for r in rows:
        words = (r.text or "").lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} if words else set())
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    lowest = {}
    for r, g in zip(rows, group):
        if r.doc_id is not None:
            lowest[g] = min(r.doc_id, lowest.get(g, r.doc_id))
    expected = sorted(((r.doc_id, len(s), lowest.get(g)) for r, s, g in zip(rows, sets, group)), key=repr)
    assert sorted(map(tuple, similarity_join(odd_docs).collect()), key=repr) == expected
    assert lowest[group[2]] == 1 and lowest[group[7]] == 6


def test_similarity_join_of_a_large_group_of_near_copies(spark):
    base, pick = prose(5, 80), random.Random(6)
    texts = [" ".join(w if k not in cut else f"new{i}x{k}" for k, w in enumerate(base)) for i in range(2_500) for cut in [pick.sample(range(80), pick.choice((0, 1, 1, 6)))]]
    found = {r.doc_id: r.component_id for r in similarity_join(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    light = [i for i, t in enumerate(texts) if t.count("new") <= 1]
    assert {found[i] for i in light} == {light[0]} or len({found[i] for i in light}) == 1
    assert sum(found[i] == i for i, t in enumerate(texts) if t.count("new") > 1) > 0


def test_blocks_of_a_large_group_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr("trafficscope.llm.similarity_join.BLOCK", 20)
    monkeypatch.setattr("trafficscope.llm.similarity_join.PIVOTS", 2)
    base, pick = prose(7, 60), random.Random(8)
    texts = []
    for i in range(250):
        cut = pick.sample(range(60), pick.choice((0, 1, 2, 3, 4)))
        texts.append(" ".join(f"new{pick.randint(0, 3)}x{k}" if k in cut else w for k, w in enumerate(base)))
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if group[i] != group[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: r.component_id for r in similarity_join(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found == dict(enumerate(group))
    assert len(set(group)) > 5


def test_only_texts_that_can_have_a_link_are_compared_whole(spark):
    passage = prose(9, 40)
    texts = [" ".join(prose(100 + i, 200) + passage) for i in range(200)]
    near = {i: texts[i].replace(" ", " changed ", 1) for i in range(0, 200, 20)}
    docs = spark.createDataFrame([*enumerate(texts), *((1_000 + i, t) for i, t in near.items()), *((2_000 + i, texts[5]) for i in range(50)), (None, texts[0]), (None, "a text without an id")],
                                 "doc_id long, text string")
    firsts = shingle_classes(docs).groupBy("set_key").agg(F.min("doc_id").alias("lowest"), *(F.max(c).alias(c) for c in ("n_shingles", "n_part", "needed")))
    possible = {r.lowest for r in possible_links(docs, firsts, 5, 0.75).collect()}
    assert possible >= {*near, *(1_000 + i for i in near)}
    assert len(possible) < 40
    found = {r.doc_id: r.component_id for r in similarity_join(docs).collect() if r.doc_id is not None}
    assert found == {i: i for i in range(200)} | {1_000 + i: i for i in near} | {2_000 + i: 5 for i in range(50)}


def test_connected_components_of_a_hub(spark):
    edges = [(5_000, i) for i in range(1, 3_000)] + [(6_000 + i, 6_001 + i) for i in range(0, 3_000, 2)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {i: 1 for i in (*range(1, 3_000), 5_000)} | {6_000 + i: 6_000 + i - i % 2 for i in range(3_000)}


def test_rounds_of_connected_components_shuffle_little(spark):
    context, group = spark.sparkContext, "components of a hub with near copies"
    edges = spark.createDataFrame([(5_000, i) for i in range(1, 3_000)] + [(i, i + 1) for i in range(4_000, 4_100)] + [(4_000, 7)], "a long, b long")
    context.setJobGroup(group, group)
    try:
        found = connected_components(edges).collect()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert len(found) == 3_101 and {r.component for r in found} == {1}
    tracker = context.statusTracker()
    stages = {s for j in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(j).stageIds}
    ran = [s for s in map(tracker.getStageInfo, stages) if s and s.numCompletedTasks]
    assert len(ran) <= 50


def test_connected_components(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 102), (102, 101), (7, 7), (None, 3), (100, 102)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {i: 1 for i in range(1, 41)} | {i: 100 for i in (100, 101, 102)}


@pytest.fixture(scope="module")
def automaton():
    return bpe.load_automaton(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_encoding_matches_the_tokenizers_library(spark, automaton, odd_docs):
    from tokenizers import Tokenizer
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    reference.no_truncation()
    reference.no_padding()
    odd = ["aaaaaaa sssss lllll", "don't <|endoftext|> İstanbul ΑΣ", "½ ² 10,5 \x85 é é", "\t", "汉字 и кириллица 😀😀"]
    docs = odd_docs.select("doc_id", "text", "spans").union(spark.createDataFrame([(20 + i, t, "") for i, t in enumerate(odd)], "doc_id long, text string, spans string"))
    encoded = bpe.encode_texts(docs, automaton, decoded="spans")
    for row in bpe.decode_tokens(encoded, automaton).collect():
        ids = reference.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == ids and row.decoded == row.spans == reference.decode(ids, skip_special_tokens=False)
    assert bpe.encode_texts(docs.limit(0), automaton).collect() == []


def test_languages(spark):
    english, spanish = "the cat sat on the mat with that other thing ", "el gato se sienta con otra cosa que ya no es suya "
    known = spark.createDataFrame([(english * 3, "en"), (spanish * 3, "es"), (None, "fr"), (english, None)], "text string, lang string")
    docs = spark.createDataFrame([(1, "that thing on the mat"), (2, "otra cosa suya"), (3, None), (4, "12 !"), (None, "THE CAT")], "doc_id long, text string")
    found = {r.doc_id: (r.lang_pred, r.score > 0.5) for r in language.predict_language(docs, *language.train(known)).collect()}
    assert found == {1: ("en", True), 2: ("es", True), 3: ("und", False), 4: ("und", False), None: ("en", True)}
    unknown = language.predict_language(docs, *language.train(known.limit(0))).collect()
    assert {r.lang_pred for r in unknown} == {"und"}


def test_ngrams_do_not_depend_on_the_place_in_a_batch():
    texts = ["7 cats", "", None, "7 cats", "x" * 300_000, "7 cats"]
    found = [sorted(b for owner, bucket in language.ngrams(texts) for b in bucket[owner == k].tolist()) for k in (0, 3, 5)]
    assert found[0] == found[1] == found[2] != []


def test_quality_scores_of_held_out_documents(spark, sf_dir):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf_dir}/labels.parquet").collect()}
    scored = [r for r in queries.quality_scores(spark, sf_dir).collect() if r.held_out and r.doc_id in labels]
    assert sum(r.predicted == labels[r.doc_id] for r in scored) >= 0.95 * len(scored) > 0


def test_quality_scores_of_odd_texts_and_without_labels(spark, odd_docs):
    statistics = quality_model.document_statistics(odd_docs)
    none = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    scores = quality_model.score_quality(statistics, quality_model.fit(statistics, none)).collect()
    assert len(scores) == odd_docs.count() and all(r.score == 1 for r in scores)


#: Made-up personal data; Zorvane stands only beside one number, in different contexts.
PRIVATE = [(i, f"{' '.join(prose(i + 50, 30))} ask Zorvane at +49 30 5550 1234 {' '.join(prose(i + 90, 30))} the end") for i in range(6)]


def test_terms_that_reveal_an_entity_are_replaced(spark):
    plain = [(100 + i, " ".join(prose(i + 200, 40)) + " ask the end at") for i in range(200)]
    extra = [(400, "a.b@mail.example.com 10.0.0.1 10.0.0.999 then 4111 1111 1111 1111 x@y"), (401, None), (402, "")]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in PRIVATE + plain + extra], "doc_id long, text string, text_key string")
    clean = {r.doc_id: r for r in personal_data.sanitise(docs).collect()}
    assert len(clean) == docs.count() and all(r.text_key == "kept" for r in clean.values())
    assert all("Zorvane" not in clean[i].text and "[PHONE]" in clean[i].text and " ask " in clean[i].text for i, _ in PRIVATE)
    assert clean[400].text == "[EMAIL] [IP] 10.0.0.999 then [CARD] x@y" and clean[401].text is None
    assert all(clean[i].text == t for i, t in plain)


def test_telling_terms_far_from_the_entity_and_in_copies(spark):
    """Made-up names and numbers: one name far from its number in two texts, one in a signature, one in many copies."""
    far = [(i, f"Quillabex {' '.join(prose(i + 300, 60))} +49 30 5550 777{i // 2} {' '.join(prose(i + 310, 60))} Quillabex") for i in (0, 1)]
    signed = [(10 + i, f"{' '.join(prose(i + 320, 30))} -- Marovinde, +49 30 5550 8888") for i in range(4)]
    copied = [(100 + i, f"{' '.join(prose(340 + i % 3, 30))} Tessamund {' '.join(prose(350 + i % 3, 30))} t.m@mail.example.com") for i in range(90)]
    single = [(300, "Ollivarne +49 30 5550 9999")]
    plain = [(400 + i, " ".join(prose(i + 400, 40))) for i in range(300)]
    docs = spark.createDataFrame(far + signed + copied + single + plain, "doc_id long, text string")
    clean = {r.doc_id: r.text for r in personal_data.sanitise(docs).collect()}
    assert not any(name in text for text in clean.values() for name in ("Quillabex", "Marovinde", "Tessamund"))
    assert clean[300] == "Ollivarne [PHONE]" and all(clean[i] == t for i, t in plain)


def test_leaks_tolerate_substitutions(spark):
    item = prose(7, 40)
    changed = [*item[:13], "other", *item[14:27], "words", *item[28:]]
    docs = [(1, " ".join([*prose(8, 50), *item, *prose(9, 20)]), 0), (2, " ".join(changed).upper(), 0), (3, " ".join(prose(10, 90)), 0), (4, None, 0), (5, " ".join(item[15:]), 0)]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, "too short"), (3, None)], "item_id long, text string")
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string, seed int"), benchmark).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 51, 40, 40), (2, 1, 1, 40, 38), (5, 1, -14, 40, 25)]


def test_equal_words_have_to_stand_together(spark):
    """Made-up questions: one shares six words with a short item, one has scattered words of a long item in place."""
    long, pick = prose(11, 2_000), random.Random(12)
    scattered = [w if pick.random() < 0.3 else "other" for w in long]
    seeded = ["other"] * 500 + [w if m == "1" else "other" for w, m in zip(long[500:510], "1101100101")] + ["other"] * 300 + long[810:815]
    items = spark.createDataFrame([(1, "what is the name of the king of old France"), (2, " ".join(long))], "item_id long, text string")
    docs = [(1, "what is zz2 name of zz5 zz6 of zz8 France"), (2, " ".join(scattered)), (3, " ".join(seeded)), (4, "So what is the name of a king of old France"),
            (5, " ".join(prose(13, 90) + long[1_200:1_214])), (6, " ".join(long[1_986:] + prose(14, 90))), (6, " ".join(long[1_986:] + prose(14, 90))), (None, " ".join(long[:40]))]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    assert sorted(((r.doc_id, r.item_id) for r in found), key=repr) == [(4, 1), (5, 2), (6, 2), (None, 2)]


def test_exact_copies_of_short_items_are_leaks(spark):
    docs = [(1, "So: Who wrote this odd book? Who wrote this odd book?"), (2, "who wrote this old book?"), (3, "odd book?"), (4, None)]
    benchmark = spark.createDataFrame([(1, "Who wrote this  odd book?"), (2, ""), (3, None), (4, "nobody asked")], "item_id long, text string")
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert list(map(tuple, found)) == [(1, 1, 2, 5, 5)]


def test_rules_match_a_plain_count(spark, odd_docs):
    more = spark.createDataFrame([(30, "a b c " * 60 + "d\nx\nx\n \nx"), (31, "a b a b a b")], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").union(more)
    expected = []
    for r in docs.collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        trios = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        twice = {t for t in trios if trios.count(t) > 1} if len(trios) < 1000 else set()
        again = {i + k for i, t in enumerate(trios) if t in twice for k in range(3)}
        lines = [x for x in text.split("\n") if x.strip()]
        expected.append((r.doc_id, len(words), sum(map(len, words)), 0, len(lines) - len(set(lines)), len(again), len(words) < 50 or 2 * len(again) > len(words)))
    assert sorted((tuple(r)[:7] for r in apply_rules(docs).collect()), key=repr) == sorted(expected, key=repr)


def test_order_of_rules_does_not_change_verdicts(odd_docs):
    from trafficscope.llm.quality_rules import RULES
    verdicts = [sorted(map(tuple, apply_rules(odd_docs, order).collect()), key=repr) for order in (list(RULES), list(RULES)[::-1])]
    assert verdicts[0] == verdicts[1]


def test_a_slow_rule_that_seldom_rejects_runs_last(spark, monkeypatch):
    from trafficscope.llm import quality_rules
    slow = lambda: F.length(F.aggregate(F.sequence(F.lit(1), F.lit(300)), F.col("text"), lambda t, _: F.sha2(t, 512))) < 0
    monkeypatch.setattr(quality_rules, "RULES", {"slow": slow} | quality_rules.RULES)
    docs = spark.createDataFrame([(k, " ".join(prose(k, 30 + k % 40))) for k in range(400)], "doc_id long, text string")
    assert quality_rules.cascade_order(docs)[-1] == "slow"
    broken = F.when(F.col("text").isNotNull(), True).when(F.raise_error(F.lit("ran")).isNull(), True)
    assert docs.filter(broken).count() == 400  # a rule isn't run on texts that an earlier one has rejected


def test_links_in_long_tags(spark):
    tag = f'<link data-x="{"y" * 5_000}" rel="canonical" title="{"z" * 5_000}" href="http://bad.test/">'
    pages = [(1, "http://a.test/", f"<link rel=icon href=/i><p>{tag}"), (1, "http://a.test/", f"<link rel=icon href=/i><p>{tag}"), (2, "http://b.test/", "<link rel=icon href='http://bad.test/'>" + "<p>" * 100_000)]
    found = judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), {"bad.test/": "block"}).collect()
    assert sorted((r.page_id, r.verdict) for r in found) == [(1, "block"), (1, "block"), (2, "allow")]


def test_decisions_reach_aliases(spark):
    rules = {"bad.test/": "block", "good.test/": "allow"}
    canonical = lambda url: f'<html><link rel="canonical" href="{url}"></html>'
    pages = [(1, "http://Bad.test/a", None), (2, "https://alias.test/a?x=1#top", canonical("http://bad.test/a")),
             (3, "https://old.test/b", '<meta http-equiv="refresh" content="0; url=https://alias.test/a?x=1">'), (4, "https://good.test/c", canonical("https://bad.test/d")),
             (5, "https://other.test/", canonical("https://bad.test/d")), (6, None, None), (7, "no address", None)]
    found = {r.page_id: (r.host, r.rule, r.verdict) for r in judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
    assert found == {1: ("bad.test", "bad.test/", "block"), 2: ("alias.test", None, "block"), 3: ("old.test", None, "block"), 4: ("good.test", "good.test/", "allow"),
                     5: ("other.test", None, "allow"), 6: ("", None, "allow"), 7: ("", None, "allow")}


def test_rules_hold_for_link_targets_without_a_row(spark):
    rules = {"bad.test/": "block", "good.test/": "allow", "old.test/": "block"}
    canonical = lambda url: f'<link rel="canonical" href="{url}">'
    pages = [(1, "http://a.test/x", canonical("http://bad.test/x")), (2, "http://b.test/", canonical("http://c.test/")),
             (3, "http://c.test/", '<meta http-equiv="refresh" content="0; url=http://good.test/y">'), (4, "http://old.test/z", canonical("http://good.test/y")), (5, "http://d.test/", canonical("http://old.test/z"))]
    found = {r.page_id: r.verdict for r in judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
    assert found == {1: "block", 2: "allow", 3: "allow", 4: "block", 5: "allow"}


def test_relative_links_reach_aliases(spark):
    rules = {"a.test/bad/": "block", "bad.test/": "block"}
    links = ["/bad/x", "../bad/x", "//bad.test/x", "page.html", "?a=1&amp;b=2", "http://a.test/dir/sub?a=1&amp;b=2", "/fine?next=http://bad.test/", "mailto:x", "#top"]
    pages = [(k, f"http://a.test/dir/p{k}", f'<link rel="canonical" href="{link}">') for k, link in enumerate(links)]
    pages += [(20, "https://a.test/dir/page.html", '<link rel="canonical" href="./../bad/">'), (21, "http://a.test/dir/sub?a=1&b=2", '<link rel="canonical" href="//bad.test/">'), (22, None, '<link rel="canonical" href="/bad/x">')]
    found = judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()
    assert {r.page_id for r in found if r.verdict == "block"} == {0, 1, 2, 3, 5, 20, 21} and len(found) == len(pages)


def test_repeated_passages_keep_the_first(spark):
    sentence = lambda seed: " ".join(prose(seed, 10)).capitalize() + "."
    passage = " ".join(map(sentence, (1, 2, 3)))
    docs = [(1, f"{sentence(10)} {passage}"), (2, f"{passage} {sentence(11)}"), (3, sentence(1)), (4, None), (5, "")]
    found = remove_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.n_removed, r.text.strip()) for r in found] == [(2, len(passage), sentence(11))]


def test_repeated_passages_without_whole_sentences(spark):
    """Made-up texts: one long sentence, Chinese and Hindi sentences, and a passage that ends with short sentences."""
    pick = random.Random(12)
    long, chinese = " ".join(prose(20, 130)), "".join("".join(chr(pick.randint(0x4E00, 0x9000)) for _ in range(9)) + "\u3002" for _ in range(4))
    hindi = " ".join(" ".join(prose(30 + k, 9)) + "\u0964" for k in range(3))
    short = f"{' '.join(prose(40, 16))}. {' '.join(prose(41, 8))}. One two. Three four."
    docs = [(k + 10 * again, f"{t}{' ' + ' '.join(prose(50 + again, 5)) + '.' if k > 1 else ''}") for again in (0, 1) for k, t in enumerate((None, long, chinese, hindi, short)) if t]
    found = {r.doc_id: r.text.strip() for r in remove_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert found == {11: "", **{k: " ".join(prose(51, 5)) + "." for k in (12, 13, 14)}}


def test_copies_of_a_passage_share_a_span():
    pick = random.Random(9)
    for k in range(300):
        text = lambda n: " ".join(w + "." * (pick.random() < k % 5 / 40) for w in prose(pick.random(), n))
        passage = text(50)
        one, other = ({s[0] for s in sentence_spans(f"{text(pick.randint(0, 60))} {passage} {text(pick.randint(0, 60))}")} for _ in range(2))
        assert one & other


def test_revisits(spark):
    """Made-up captures of one page and of a page without a full response."""
    rows = [(1, "http://a.test/x", 0, 200, {"ETag": "v1", "Content-Length": "9", "Date": "d1"}), (2, "https://A.test/x/#top", 9_000, 304, {"etag": "v1", "content-length": "0", "date": "d2"}),
            (3, "http://a.test/x", 9_100, 200, {"ETag": "v2"}), (4, "http://a.test/x", 9_200, 304, {"ETag": "v1"}), (5, "http://b.test/", 10, 304, None), (6, None, 10, 304, {}),
            (7, "http://a.test/x", 0, 304, {})]
    records = spark.createDataFrame(rows, "record_id long, url string, t long, status int, headers map<string,string>").withColumn("captured_at", F.timestamp_seconds("t"))
    found = {r.record_id: (r.refers_to, r.outcome, r.headers) for r in resolve_revisits(records).collect()}
    assert found == {2: (1, "resolved", {"etag": "v1", "content-length": "9", "date": "d2"}), 4: (3, "changed", None), 5: (None, "missing", None),
                     6: (None, "missing", None), 7: (None, "missing", None)}


def test_weak_entity_tags_agree(spark):
    rows = [(1, 0, 200, {"ETag": '"v1"'}), (2, 10, 304, {"ETag": 'W/"v1"'}), (2, 10, 304, {"ETag": 'W/"v1"'}), (3, 20, 304, {"ETag": 'W/"v2"'})]
    records = spark.createDataFrame(rows, "record_id long, t long, status int, headers map<string,string>").select("*", F.lit("http://a.test/").alias("url"), F.timestamp_seconds("t").alias("captured_at"))
    assert sorted((r.record_id, r.outcome) for r in resolve_revisits(records).collect()) == [(2, "resolved"), (2, "resolved"), (3, "changed")]


def test_empty_tables(spark):
    docs, pages = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "page_id long, url string, html string")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (similarity_join(docs), personal_data.sanitise(docs), find_leaks(docs, benchmark), apply_rules(docs), remove_repeats(docs), judge_urls(pages, {"x/": "block"})):
        assert result.count() == 0
