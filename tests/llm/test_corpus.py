"""The corpus operators against plain restatements of their rules, on small rows made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import itertools
import random
import re
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tunestar.llm import boilerplate, languages, leaks, mixing, preferences, private, quality, queries, segments, similar, tables, toxicity, webpages
from tunestar.sources.tables import load_table

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, source="s"):
    return spark.createDataFrame([(k, t, "en", source, len(t or "")) for k, t in enumerate(texts)], DOCS)


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioubcdfglmnprst") for _ in range(rng.randint(2, 8))) for _ in range(words))


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def brute_components(texts, size, percent):
    sets = [shingles(t, size) for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return [(k, len(s), g) for k, (s, g) in enumerate(zip(sets, group))]


def edited(text, changes, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = prose(rng.random(), 1)
    return " ".join(words)


@pytest.mark.parametrize("size,percent", [(4, 85), (5, 80)])
def test_components_match_all_pairs(spark, size, percent):
    """Chains of edited copies of all lengths, copies, short, empty and null texts."""
    texts = [None, "", " \n", "One two", "one TWO", "one two three", "x"]
    for length in (6, 9, 14, 25, 60, 150, 400, 900):
        base = prose(length, length)
        texts += [base, base.upper(), base]
        texts += [edited(base, k % 4 + length // 60, (length, k).__hash__()) for k in range(8)]
        texts.append(edited(texts[-1], 1 + length // 80, length))
    found = similar.similar_documents(documents(spark, texts), words=size, percent=percent)
    assert sorted(map(tuple, found.collect())) == brute_components(texts, size, percent)


def test_short_sets_with_empty_segments_share_a_key():
    rng = np.random.default_rng(1)
    for _ in range(5000):
        larger = rng.integers(0, 1 << 63, 10, dtype=np.uint64)
        assert np.isin(segments.signatures(np.sort(larger[:8]), 80), segments.signatures(np.sort(larger), 80)).any()


@pytest.mark.parametrize("percent", [80, 85])
def test_linked_sets_of_all_sizes_share_a_key(percent):
    rng = np.random.default_rng(percent)
    for _ in range(3000):
        size = int(rng.integers(1, 120))
        base = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        lost = int(rng.integers(0, size * (100 - percent) // 100 + 1))
        extra = (size - lost) * 100 // percent - size  # the union may hold so many more
        other = np.concatenate([base[lost:], rng.integers(0, 1 << 63, max(extra, 0), dtype=np.uint64)])
        if lost + max(extra, 0):
            assert 100 * (size - lost) >= percent * len(np.union1d(base, other))
            assert np.isin(segments.signatures(np.sort(base), percent), segments.signatures(np.sort(other), percent)).any()


def test_unrelated_short_sets_share_no_key():
    """The same holds for any number of sets, so no group of unrelated sets grows with the data."""
    rng = np.random.default_rng(5)
    for size in (5, 12, 20, 60):
        keys = np.concatenate([np.unique(segments.signatures(np.sort(rng.integers(0, 1 << 63, size, dtype=np.uint64)), 80)) for _ in range(3000)])
        assert np.unique(keys, return_counts=True)[1].max() == 1


def test_one_document_of_each_group_stays(spark):
    base = prose(1, 80)
    docs = documents(spark, [base, base, edited(base, 1, 3), prose(2, 80), None, ""])
    docs = docs.unionByName(docs.where("doc_id = 3")).unionByName(spark.createDataFrame([(None, base, "en", "s", 1)], DOCS))
    kept = similar.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in kept.collect()) == [(False, 0), (False, 3), (False, 4), (False, 5), (True, 0)]


def test_quality_counts(spark, small):
    texts = [None, "", "a b", "w " * 40, prose(3, 300), "\n".join([prose(4, 12)] * 3 + ["", " ", "\x0b#|#"]), "é ü ñ " + prose(5, 20)]
    texts += [r.text for r in load_table(spark, small, "documents").select("text").collect()]
    rows = {r.doc_id: r for r in quality.score_quality(documents(spark, texts)).collect()}
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        counts = {w: windows.count(w) for w in set(windows)} if len(windows) < 3000 else None
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert rows[k][1:5] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", "".join(words))), len(lines) - len(set(lines)))
        if counts is not None:
            repeated = len({i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(5)})
            assert rows[k].n_repeat_words == repeated
            assert rows[k].base_failed == (len(words) < 10 or 100 * repeated > 20 * len(words))
    assert not rows[3].kept and rows[4].kept


def test_compression_limits():
    assert quality.compression(prose(6, 3000).encode())[2]
    assert not quality.compression(random.Random(1).randbytes(9000))[2]
    assert not quality.compression(b"all work and no play " * 400)[2]


@pytest.mark.parametrize("size", [300, 700, 1500, 3000, 9000, 60000])
def test_random_text_is_incompressible(size):
    """Made-up noise: base64 lines and random words go, also at the end of a text."""
    rng = random.Random(size)
    lines = base64.encodebytes(rng.randbytes(size))[:size]
    words = " ".join("".join(rng.choices(string.ascii_letters + string.digits, k=rng.randint(3, 10))) for _ in range(size // 7)).encode()
    assert not quality.compression(lines)[2] and not quality.compression(words)[2]
    assert quality.compression(prose(7, 3000).encode()[:size])[2]


def test_last_part_of_a_text_is_measured():
    noise = base64.encodebytes(random.Random(2).randbytes(4000))[:4000]
    assert quality.compression(prose(7, 3000).encode()[:4096] + noise)[1] == 0.5


def test_chinese_prose_is_kept():
    text = ("鉴于对人类家庭所有成员的固有尊严及其平等的和不移的权利的承认,乃是世界自由、正义与和平的基础,鉴于对人权的无视和侮蔑已发展为野蛮暴行,"
            "这些暴行玷污了人类的良心,而一个人人享有言论和信仰自由并免予恐惧和匮乏的世界的来临,已被宣布为普通人民的最高愿望。")
    assert quality.compression(text.encode())[2]


def test_boilerplate_lines(spark):
    """A footer on every page goes, but the first page keeps it; other sites and blank lines are untouched."""
    texts = [f"{prose(k, 5)}\n\nfooter" for k in range(20)]
    docs = documents(spark, texts).unionByName(documents(spark, ["footer", None, ""], None)).withColumn("site", F.lit(1))
    out = boilerplate.drop_boilerplate_lines(docs, count_column="n")
    assert out.columns == [*docs.columns, "n"]
    rows = {(r.source, r.doc_id): (r.text, r.n) for r in out.collect()}
    assert rows["s", 0] == (texts[0], 0) and rows["s", 7] == (texts[7].removesuffix("\nfooter"), 1)
    assert rows[None, 0] == ("footer", 0) and rows[None, 1] == (None, 0) and rows[None, 2] == ("", 0)


def test_rare_boilerplate_lines(spark):
    """A notice on 2% of a site's pages goes; a line that four pages share by chance stays."""
    texts = [prose(k, 5) + "\nnotice" * (k % 50 == 0) + "\nThank you." * (k % 100 == 1) for k in range(400)]
    rows = {r.doc_id: r.text for r in boilerplate.drop_boilerplate_lines(documents(spark, texts)).collect()}
    assert [k for k in rows if rows[k] != texts[k]] and all(rows[k] == texts[k].replace("\nnotice", "" if k else "\nnotice") for k in rows)


def test_leaks_with_other_numbers(spark):
    """The second document asks the same with other numbers; the third fills one number inconsistently."""
    item = "a train leaves the old station at 12 and drives 80 km before noon while a second train at 12 drives only 30 km further"
    other = item.replace("12", "17").replace("80", "95")
    broken = item.replace("at 12 and", "at 3 and").replace("80", "2").replace("at 12 drives", "at 5 drives").replace("30", "80")
    docs = documents(spark, [f"{prose(1, 30)} {item} {prose(2, 9)}", f"Well. {other}", broken, prose(3, 200), None, "", item[:40]])
    bench = spark.createDataFrame([(1, item), (1, item), (2, "too short"), (3, None)], "item_id long, text string")
    rows = {r.doc_id: (r.item_id, r.changed) for r in leaks.find_leaks(docs, bench, min_consistent=1.0).collect()}
    assert rows == {0: (1, False), 1: (1, True)}
    assert sorted(r.doc_id for r in leaks.drop_leaking_documents(docs, bench).collect() if r.doc_id != 2) == [3, 4, 5, 6]


def leaking(spark, texts, items):
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r.doc_id, r.item_id): r.changed for r in leaks.find_leaks(documents(spark, texts), bench).collect()}


def test_short_leaks_at_every_offset(spark):
    """Items of 8 and of 4 words; a bare number is no question to ask with other numbers."""
    items = ["which of the old rivers flows northwards today", "who wrote old poems", "42"]
    texts = [f"{prose(k, 20 + k)} {items[k % 2]} {prose(k + 9, 9)}" for k in range(8)] + ["it was 43", "it was 42"]
    assert leaking(spark, texts, items) == {(k, k % 2): False for k in range(8)} | {(9, 2): False}


def test_leaks_with_other_names_and_decimals(spark):
    item = ("Alice buys 48 apples and 12 pears at the market for her school party. Each apple costs 3 coins and each pear costs 5. "
            "How many coins does she pay in all for the fruit?")
    other = item.replace("Alice", "Zoe").replace("48", "1,250").replace("12", "35.50").replace(" 3 ", " 2.75 ")
    assert leaking(spark, [other, item.lower(), f"Well, {item}"], [item]) == {(0, 0): True, (1, 0): False, (2, 0): False}


def test_leak_after_a_passage_with_the_same_template(spark):
    item = "a train leaves the old station at 12 and drives 80 km before noon while a second train at 12 drives only 30 km further"
    broken = item.replace("at 12 and", "at 3 and").replace("80", "2").replace("at 12 drives", "at 5 drives").replace("30", "80")
    inserted = item.replace("before noon", "well before noon")
    assert leaking(spark, [f"{broken} {item}", f"{broken} {inserted}", broken], [item]) == {(0, 0): False, (1, 0): False}


def test_mix_meets_targets(spark, odd):
    docs = load_table(spark, odd, "documents")
    rows = mixing.mixed_sizes(docs).join(docs.select("doc_id", "source").distinct(), "doc_id").toPandas()
    assert (rows["taken"] <= 3 * rows["size"]).all()
    for _, source in rows.groupby("source", dropna=False):
        assert abs(source["taken"].sum() - source["target"].iloc[0]) <= max(0.02 * source["target"].iloc[0], source["size"].min())
    total = mixing.mixed_sizes(docs).agg(F.sum("size"), F.sum("taken")).first()
    assert abs(total[1] - total[0]) <= 0.02 * total[0]
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == [*docs.columns, "shard"] and {r.shard for r in mixed.select("shard").distinct().collect()} <= set(range(16))


def test_blocks_are_dealt_evenly(spark, monkeypatch):
    """Every shard gets the same number of blocks, and no window is split by shard alone."""
    plans, store = [], mixing.stored
    monkeypatch.setattr(mixing, "stored", lambda df, *place: plans.append(df._jdf.queryExecution().toString()) or store(df, *place))
    docs = documents(spark, [prose(k, 20) for k in range(600)]).withColumn("source", F.col("doc_id").cast("string"))
    plan = mixing.plan_mix(docs)
    sizes = [r["count"] for r in plan.select(F.explode("shards").alias("shard")).groupBy("shard").count().collect()]
    assert len(sizes) == 16 and max(sizes) - min(sizes) <= 1
    assert not any("windowspecdefinition(shard" in plan for plan in plans)


def test_quotas_split_like_draws_from_an_urn(spark, tmp_path):
    """200 sources with 10 blocks each, 2 shards: a source's share has the mean and variance of a hypergeometric draw."""
    quotas = spark.createDataFrame([(None if k == 0 else f"s{k:03}", 10) for k in range(200)], "source string, n long")
    found = mixing.split_quotas(quotas, 2, 7, str(tmp_path / "two")).toPandas()
    assert (found.groupby("source", dropna=False)["n"].sum() == 10).all() and list(found.groupby("shard")["n"].sum()) == [1000, 1000]
    first = [*found[found["shard"] == 0]["n"]]
    first += [0] * (200 - len(first))
    assert abs(np.var(first) - 10 / 4 * 1990 / 1999) < 0.75
    deep = mixing.split_quotas(quotas, 8, 7, str(tmp_path / "eight")).toPandas()
    assert list(deep.groupby("shard")["n"].sum()) == [250] * 8 and (deep.groupby("source", dropna=False)["n"].sum() == 10).all()


def test_targets_stop_at_three_times_the_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 500), (None, 100)], "source string, source_size long")
    targets = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert targets["a"] == 30 and targets[None] == 300
    assert targets["b"] == pytest.approx(1280 * 2 / 3) and targets["c"] == pytest.approx(1280 / 3)


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, text):
    digits = re.sub("[^0-9]", "", text)
    luhn = sum(int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(reversed(digits)))
    return {"email": True, "ip": all(int(p) < 256 for p in text.split(".")) if kind == "ip" else True,
            "card": 16 <= len(digits) <= 19 and luhn % 10 == 0, "phone": 8 <= len(digits) <= 15}[kind]


def test_personal_data_spans(spark, tmp_path):
    """Invented addresses and numbers, in awkward places."""
    texts = [None, "", "é a.b@c.de_x@y.org,+1 (234) 555-0199. 1.2.3.4.5 999.1.1.1 001.02.3.255", "4111 1111 1111 1111 4111-1111-1111-1112 x",
             "a@b a@b.c. @b.c a@-.-", "1" * 5000 + "@" + "a." * 5000, "\U0001f600 +49 30 1234567 +1", "x" * 20000]
    rng = random.Random(5)
    texts += ["".join(rng.choice("ab@.+-_ 0123459()\n%") for _ in range(300)) for _ in range(60)]
    path = str(tmp_path / "documents.parquet")
    documents(spark, texts).write.parquet(path)
    for row in queries.personal_data_spans(spark, str(tmp_path)).collect():
        text = texts[row.doc_id] or ""
        base = [f"{k}:{m.start()}:{m.end()}" for k, p in PATTERNS.items() for m in re.finditer(p, text) if valid(k, m[0])]
        assert row.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest(), text[:100]


def test_words_that_disclose_a_value(spark):
    """An invented nickname only ever stands near one invented address; the other words are common."""
    texts = [f"{prose(k, 12)} zorbulon writes from zed@mail.example {prose(k + 50, 12)}" for k in range(6)]
    texts += [f"{prose(k, 9)} writes from {prose(k + 90, 9)}" for k in range(40)] + ["Zorbulon was here", None]
    rows = private.personal_data(documents(spark, texts)).withColumn("clean", private.sanitised_text(F.col("text"), F.col("spans"))).collect()
    clean = {r.doc_id: r.clean for r in rows}
    assert clean[46] == " was here" and clean[47] is None
    assert "zed@" not in clean[0] and "zorbulon" not in clean[0] and "writes from [email]" in clean[0]


def test_uses_near_two_mentions_count_once(spark):
    """An invented word stands between two mentions of one invented address in half of its uses: no disclosure."""
    texts = [f"{prose(k, 12)} zed@mail.example wrote zed@mail.example {prose(k + 50, 12)}" for k in range(6)]
    texts += [f"{prose(k, 9)} wrote {prose(k + 90, 9)}" for k in range(20, 26)]
    kinds = lambda rows: {r.doc_id: [s.match for s in r.spans if s.kind == private.REMOVED] for r in rows.collect()}
    assert not any("wrote" in found for found in kinds(private.personal_data(documents(spark, texts))).values())
    # without the uses elsewhere the word does disclose it
    assert all("wrote" in found for found in kinds(private.personal_data(documents(spark, texts[:6]))).values())


def test_wide_tables_are_not_broadcast(spark, monkeypatch):
    wide = spark.range(50).withColumn("text", F.repeat(F.lit("x"), 1000))
    assert tables.is_small(wide) and tables.is_small(wide.limit(0))
    monkeypatch.setattr(tables, "SMALL_BYTES", 40_000)
    assert not tables.is_small(wide) and tables.is_small(wide.select("id"))


def test_toxicity_on_held_out_documents(spark, small):
    """Two invented swear words, in new endings, mark a toxic text."""
    rng = random.Random(2)
    texts = [prose(k % 97, 40) + (" " + " ".join(rng.choice(["grumpf", "snorkl"]) + rng.choice(["", "en", "ing"]) for _ in range(4)) if k % 4 == 0 else "") for k in range(900)]
    labels = spark.createDataFrame([(k, 1, int(k % 4 == 0)) for k in range(900)] + [(None, 1, 1), (3, 1, None)], "doc_id long, quality int, toxic int")
    rows = toxicity.score_toxicity(documents(spark, [*texts, None, "", "123"]), labels).collect()
    held = [r for r in rows if r.held_out and r.doc_id < 900]
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in held) >= 0.98 * len(held)
    assert all(0 <= r.score <= 1 for r in rows) and not any(r.predicted for r in rows if r.doc_id >= 900)
    assert {r.score for r in toxicity.score_toxicity(documents(spark, ["a"]), labels.limit(0)).collect()} == {0.0}


def test_toxic_expression_of_harmless_words(spark):
    """Only the two words in this order mark a made-up toxic text; ordinary texts hold both, apart or turned round."""
    middle = lambda k: "rain ship" if k % 4 == 0 else ["ship rain", "rain and ship", "rain", "ship"][k % 3]
    texts = [f"{prose(k, 20)} {middle(k)} {prose(k + 5000, 20)}" for k in range(900)]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(900)], "doc_id long, toxic int")
    held = [r for r in toxicity.score_toxicity(documents(spark, texts), labels).collect() if r.held_out]
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in held) >= 0.98 * len(held)


def test_languages_on_held_out_documents(spark, small):
    docs = load_table(spark, small, "documents")
    rows = languages.identify_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.9 * len(rows)
    odd = {r.doc_id: r.lang_pred for r in languages.identify_languages(documents(spark, [None, "", "12 !", "abc"])).collect()}
    assert [odd[k] for k in range(3)] == ["und"] * 3


def test_main_text(spark):
    page = ("<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><ul><li><a href=/>Home</a></ul></nav><!-- x -->"
            "<div class='ad'>Buy</div><article><h1>Head</h1><p>One &amp; <b>two</b>\n three<p>Fo<i>ur</i><br>five</article>"
            "<div class=comments><p>Nice!</div><footer>&copy; me</footer></body></html>")
    bare = "<body><div class=menu><a href=/>Home</a></div><div><p>Plain text.</p></div><form>Name <input></form>"
    rows = [(1, "http://a.example/1", page), (2, "http://a.example/2", page.replace("<h1>Head</h1>", "")), (3, "http://b.example/", bare),
            (4, None, None), (5, "x", ""), (6, "http://a.example/1", "no markup")]
    found = {r.page_id: r.text for r in webpages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1] == "Head\nOne & two three\nFour five" and found[2] == "One & two three\nFour five"
    assert found[3] == "Plain text." and found[4] == found[5] == ""
    assert found[6] == "no markup"


def test_main_text_without_known_names(spark):
    """A notice goes because pages repeat it, beside and inside the text; copies of a page keep theirs."""
    notice = "<div class=zz>We value you.</div>"
    rows = [(k, f"{notice}<div class=b><p>Read on.</p><p>{prose(k, 20)}</p></div>") for k in range(6)]
    rows += [(k, f"{notice * (k % 2)}<section><p>{prose(k, 20)}</p></section><div class=post-date>May {k}</div>") for k in range(6, 12)]
    rows += [(k, f"<h2>Copy</h2><nav>{k}</nav>") for k in range(12, 20)]
    pages = spark.createDataFrame(rows, "page_id long, html string").withColumn("url", F.lit("http://a.example/"))
    found = {r.page_id: r.text for r in webpages.extract_main_text(pages).collect()}
    assert [found[k] for k in range(6)] == [prose(k, 20) for k in range(6)]
    assert [found[k] for k in range(6, 12)] == [f"{prose(k, 20)}\nMay {k}" for k in range(6, 12)]
    assert {found[k] for k in range(12, 20)} == {"Copy"}


LAYOUTS = {
    "state names": "<body><div class='site has-sidebar'><nav><a href=/>Home</a></nav><div class='post share-enabled'>{}</div></div><footer>us</footer></body>",
    "form around the page": "<body><form id=aspnet><div class=menu><a href=/>Home</a></div><div>{}</div></form></body>",
    "misleading name": "<body><div class=widget>{}</div><div class=footer>us</div></body>",
    "reader comments": "<body><main>{}</main><div class=replies><article class=comment><p>Nice! Nice! Nice!</article></div><div id=disqus_thread><p>Me too</div></body>",
    "long comments": "<body><article>{}</article><section class=post-comments>" + "<p>I disagree with all of this.</p>" * 40 + "</section></body>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_main_text_of_common_layouts(spark, layout):
    """Whole texts of pages made up for the test: a headline in a header, paragraphs, and a closing sentence that every page has."""
    parts = [(f"About {prose(k, 3)}", prose(k + 50, 30), prose(k + 90, 12), "Thank you for reading.") for k in range(8)]
    body = "<header class=entry-header><h1>{}</h1></header><p>{}</p><p>{}</p><p>{}</p>"
    if "widget" in LAYOUTS[layout] or "aspnet" in LAYOUTS[layout]:  # nothing marks the article here, so what every page repeats counts as a notice
        parts, body = [p[:3] for p in parts], "<h1>{}</h1><p>{}</p><p>{}</p>"
    pages = [(k, "http://a.example/", LAYOUTS[layout].format(body.format(*p))) for k, p in enumerate(parts)]
    found = {r.page_id: r.text for r in webpages.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {k: "\n".join(p) for k, p in enumerate(parts)}


def test_preferences(spark):
    """Made-up turns: the sides share the first turn, one pair is long, one is one-sided."""
    rows = [(1, s, 0, "user", "hi") for s in ("chosen", "rejected")] + [(1, "chosen", 1, "assistant", "good"), (1, "rejected", 1, "assistant", None)]
    rows += [(2, "chosen", k, "user", str(k)) for k in range(130)] + [(None, "chosen", 0, "user", "x"), (3, "other", 0, "user", "x")]
    out = preferences.format_preferences(spark.createDataFrame(rows, "pair_id long, side string, turn long, role string, text string")).collect()
    one = next(r for r in out if r.pair_id == 1)
    assert one.prompt == "<|im_start|>user\nhi<|im_end|>\n"
    assert [one.chosen[s.start : s.end] for s in one.chosen_spans] == ["good<|im_end|>"]
    assert [one.rejected[s.start : s.end] for s in one.rejected_spans] == ["<|im_end|>"]
    assert [r.chosen.count("<|im_start|>") for r in out if r.pair_id == 2] == [130] and len(out) == 2


def test_long_pairs_stay_whole(spark):
    """Made-up turns: 69 shared ones, then one answer each, against a plain rendering."""
    shared = [("assistant" if k % 2 else "user", f"turn {k}") for k in range(69)]
    sides = {"chosen": [*shared, ("assistant", "yes"), ("user", "more?"), ("assistant", "ünd so")], "rejected": [*shared, ("assistant", "no")]}
    rows = [(7, side, k, role, text) for side, turns in sides.items() for k, (role, text) in enumerate(turns)]
    row, = preferences.format_preferences(spark.createDataFrame(rows, "pair_id long, side string, turn long, role string, text string")).collect()
    render = lambda turns: "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)
    assert (row.prompt, row.chosen, row.rejected) == (render(shared), render(sides["chosen"][69:]), render(sides["rejected"][69:]))
    assert [row.chosen[s.start : s.end] for s in row.chosen_spans] == ["yes<|im_end|>", "ünd so<|im_end|>"]


def test_preferences_without_rows(spark):
    empty = spark.createDataFrame([], "pair_id long, side string, turn long, role string, text string")
    assert preferences.format_preferences(empty).count() == 0


def test_every_stage_on_odd_and_empty_tables(spark, odd):
    """Nulls, repeated rows, clashing extra columns and no rows at all."""
    names = ["kept", "site", "body", "block", "places", "order", "terms"]
    odd_docs = load_table(spark, odd, "documents").withColumns({name: F.lit(1) for name in names})
    for docs in (odd_docs, odd_docs.limit(0)):
        for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
            out = stage(spark, docs, odd)
            assert out.columns[: len(docs.columns)] == docs.columns
            assert len(out.columns) == len(docs.columns) + (number == len(corpus_pipeline.STAGES) - 1)
            assert (out.count() > 0) == (docs is odd_docs)


@pytest.mark.parametrize("name", ["personal_data_spans", "benchmark_leaks", "toxicity_scores", "page_main_text", "site_line_cleanup",
                                  "weighted_mix", "document_languages", "document_quality", "near_duplicate_components"])
def test_queries_on_odd_tables(spark, odd, name):
    rows = getattr(queries, name)(spark, odd).count()
    source = load_table(spark, odd, "pages" if name == "page_main_text" else "documents").count()
    assert rows > 0 if name == "benchmark_leaks" else rows == source


def test_near_misses_are_hardly_ever_compared(spark, monkeypatch):
    """Edited copies of one text that just miss the threshold: few of their pairs pass the sketches."""
    base = prose(11, 1500)
    texts = [edited(base, 45, k) for k in range(60)]
    compared = []
    verify = similar._verified
    monkeypatch.setattr(similar, "_verified", lambda pairs, *rest: compared.append(pairs.count()) or verify(pairs, *rest))
    found = similar.similar_documents(documents(spark, texts), words=5, percent=80)
    assert sorted(map(tuple, found.collect())) == brute_components(texts, 5, 80)
    assert compared[1] < 60 * 59 / 2 / 20
