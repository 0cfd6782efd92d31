"""Text operators against plain Python computations, on small rows and odd ones.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.llm import (
    conversations,
    decontamination,
    exact_duplicates,
    jaccard,
    main_text,
    personal_data,
    quality,
    tokens,
    url_rules,
)
from contrail.llm.fixity import audit_replicas
from contrail.llm.sizes import sized, without

DOCS = "doc_id long, text string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("aeinorst", k=rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def test_encoding_equals_the_tokenizer_and_decodes_to_the_text(spark, tokenizer_file):
    from tokenizers import Tokenizer

    rng = random.Random(1)
    passage = prose(rng, 900)
    texts = [
        None, "", " ", "a", "  two  spaces\n\nand\tlines  ", passage, "x " + passage, passage + passage[50:],
        "<|endoftext|> in " + passage + "<|endoftext|>", "é" * 3000, "no_gap" * 1000, "　   " * 700 + passage,
        "it's we'll " * 400, "日本語 テキスト " * 300, "😀 " * 1500,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    encoded = docs.withColumn("ids", tokens.encode(F.col("text"), tokenizer_file))
    both = tokens.encode_and_decode(F.col("text"), tokenizer_file)
    rows = encoded.withColumn("decoded", tokens.decode(F.col("ids"), tokenizer_file)).withColumn("both", both).collect()
    expected = Tokenizer.from_file(tokenizer_file)
    for row in rows:
        ids = np.frombuffer(row["ids"], dtype="<u4").tolist()
        assert ids == expected.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["both"] == (row["ids"], row["decoded"])
        assert row["decoded"] == (row["text"] or "") == expected.decode(ids, skip_special_tokens=False)


def test_long_texts_are_cut_and_cuts_follow_the_content():
    text = prose(random.Random(2), 4000)
    pieces = tokens._pieces(text)
    assert "".join(pieces) == text
    assert len(pieces) > 5
    assert len(set(pieces) & set(tokens._pieces("Something before. " + text))) > len(pieces) // 2


def test_quality_learns_labels_and_scores_odd_texts(spark):
    rng = random.Random(3)
    good = [(i, prose(rng, 60).capitalize() + ".") for i in range(60)]
    bad = [(100 + i, prose(rng, 60).upper().replace(" ", "!! ")) for i in range(60)]
    docs = spark.createDataFrame(good + bad, DOCS)
    labels = spark.createDataFrame([(i, int(i < 100)) for i, _ in good[:40] + bad[:40]], "doc_id long, label int")
    model = quality.fit_quality(docs, labels)
    odd = spark.createDataFrame([(900, None), (901, ""), (902, "a"), (903, "word " * 50_000)], DOCS)
    rows = docs.union(odd).select("doc_id", quality.quality_score(model, F.col("text")).alias("score")).collect()
    scores = {r["doc_id"]: r["score"] for r in rows}
    assert all(scores[i] > 0.5 for i, _ in good[40:])
    assert all(scores[i] < 0.5 for i, _ in bad[40:])
    assert scores[900] == scores[901] == 0
    assert all(0 <= s <= 1 for s in scores.values())


def test_quality_without_both_labels_is_constant(spark):
    docs = spark.createDataFrame([(1, "a b c")], DOCS)
    labels = spark.createDataFrame([], "doc_id long, label int")
    assert quality.fit_quality(docs, labels) == 0.5
    ones = spark.createDataFrame([(1, 1)], "doc_id long, label int")
    assert quality.fit_quality(docs, ones) == 1.0


def test_conversations_keep_the_longest_of_each_log(spark):
    said = [("user", "hi"), ("assistant", "hello"), ("user", "bye")]
    rows = [(1, t, *said[t]) for t in range(2)] + [(2, t, *said[t]) for t in range(3)]
    rows += [(3, t, *said[t]) for t in range(3)]  # the same conversation again
    rows += [(4, 0, "user", "hi"), (4, 1, "assistant", "other")]
    rows += [(5, 0, "user", "hi"), (5, 0, "user", "hi")]  # one turn, logged twice
    rows += [(6, 0, None, None), (None, 0, "user", "<|im_end|>")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("place", F.lit("x"))
    found = {r["conv_id"]: r for r in conversations.render_conversations(turns).collect()}
    assert set(found) == {2, 4, 6, None}
    assert found[2]["n_logged"] == 2 and found[2]["n_turns"] == 3
    assert found[4]["rendered"] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nother<|im_end|>\n"
    assert found[None]["rendered"].count("<|im_end|>") == 1
    assert conversations.render_conversations(turns.limit(0)).count() == 0


def test_exact_duplicates_match_grouping_by_text(spark):
    rng = random.Random(4)
    long_text = prose(rng, 300)
    texts = [None, "", "A b", "a B", "É", "é", long_text, long_text.upper(), long_text + "x", long_text + "y", "a b", " a b"]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).withColumn("keep_id", F.lit("clash"))
    rows = exact_duplicates.exact_duplicates(docs).collect()
    folded = [(t or "").translate(LOWER) for t in texts]
    assert len(rows) == len(texts)
    for r in rows:
        same = [i for i, t in enumerate(folded) if t == folded[r["doc_id"]]]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (max(same), len(same), r["doc_id"] == max(same))
    assert exact_duplicates.exact_duplicates(docs.limit(0)).count() == 0


def brute_components(texts: list[str | None]) -> dict[int, tuple[int, int]]:
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    links = [(a, b) for b, y in enumerate(sets) for a, x in enumerate(sets[:b]) if x and y and 100 * len(x & y) >= 75 * len(x | y)]
    parent, seen = list(range(len(sets))), None
    while parent != seen:
        seen = list(parent)
        for a, b in links:
            parent[a] = parent[b] = min(parent[a], parent[b])
    return {i: (len(s), parent[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("group_size", [512, 4])
def test_similar_documents_lose_no_link(spark, monkeypatch, group_size):
    monkeypatch.setattr(jaccard, "GROUP_DOCUMENTS", group_size)
    monkeypatch.setattr(jaccard, "VISITORS", group_size)
    rng = random.Random(5)
    shared = prose(rng, 30)
    texts: list[str | None] = [None, "", " \n", "one two", "One two", "one two three", prose(rng, 20_000)]
    for _ in range(6):
        base = prose(rng, 80).split()
        for edits in (0, 0, 1, 2, 3, 4, 6):
            words = list(base)
            for at in rng.sample(range(80), edits):
                words[at] = "changed"
            texts.append(" ".join(words))
    texts += [f"{shared} {prose(rng, 12)}" for _ in range(25)]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).withColumn("n", F.lit("clash"))
    rows = jaccard.similar_documents(docs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == brute_components(texts)


def test_rows_joined_grow_in_line_with_a_family_of_near_copies(spark, monkeypatch):
    rng = random.Random(9)
    first = prose(rng, 150).split()
    joined = []
    shared = jaccard._sharing
    monkeypatch.setattr(jaccard, "_sharing", lambda rows: [joined.append(shared(rows).count()), shared(rows)][1])
    for copies in (150, 600):
        texts = []
        for _ in range(copies):
            words = list(first)
            for place in rng.sample(range(150), rng.randint(1, 4)):
                words[place] = prose(rng, 1)
            texts.append(" ".join(words))
        docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
        got = {row["doc_id"]: row["component_id"] for row in jaccard.similar_documents(docs).collect()}
        assert got == {i: component for i, (_, component) in brute_components(texts).items()}
    assert joined[1] <= 6 * max(joined[0], copies)


def test_similar_documents_of_an_empty_table(spark):
    assert jaccard.similar_documents(spark.createDataFrame([], DOCS)).count() == 0


def test_personal_data_equals_plain_patterns():
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    rng = random.Random(6)
    for _ in range(20_000):
        text = "".join(rng.choices("0123456789+-. ()@aB_%1.1", k=rng.randrange(40)))
        expected = set()
        for kind, pattern in patterns.items():
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                if kind == "ip" and max(map(int, m[0].split("."))) > 255 or kind == "phone" and not 10 <= len(digits) <= 15:
                    continue
                expected.add((kind, m.start(), m.end()))
        assert {s[:3] for s in personal_data.find_spans(text) if s[0] in patterns} == expected


def test_cards_equal_a_plain_pattern():
    rng = random.Random(16)
    cards = 0
    for _ in range(20_000):
        # Random digits, made up for the test.
        text = "".join(rng.choices("0123456789 -.+a", weights=[9] * 10 + [6, 6, 1, 1, 1], k=rng.randrange(15, 60)))
        expected = []
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
            digits = [int(d) for d in re.sub("[^0-9]", "", m[0])][::-1]
            total = sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])
            if 14 <= len(digits) <= 19 and total % 10 == 0:
                expected.append((m.start(), m.end()))
        assert [s[1:3] for s in personal_data.find_spans(text) if s[0] == "card"] == expected, text
        cards += len(expected)
    assert cards > 100


def test_personal_data_validators_context_and_long_texts(spark):
    text = "card 4111 1111 1111 1111, not 4111 1111 1111 1112; IBAN GB82 WEST 1234 5698 7654 32, GB83WEST12345698765432"
    found = personal_data.find_spans(text)
    assert [(k, text[a:b]) for k, a, b, _ in found] == [
        ("card", "4111 1111 1111 1111"), ("iban", "GB82 WEST 1234 5698 7654 32"),
    ]
    bare = personal_data.find_spans("4111111111111111")
    assert found[0][3] > bare[0][3]
    slow = ["1" * 300_000, "a" * 300_000 + "@", "+1" + " " * 300_000, "1.1." * 100_000, "@" * 300_000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([None, "", *slow])], DOCS)
    assert docs.select(F.size(personal_data.personal_data(F.col("text"))).alias("n")).where("n < 0").count() == 0


def test_accounts_end_where_their_country_ends_them():
    # Example account numbers from public documentation.
    accounts = ["AT61 1904 3002 3457 3201", "BE68 5390 0754 7034", "ES91 2100 0418 4502 0005 1332", "DE89 3704 0044 0532 0130 00"]
    for account in accounts:
        for after in ("", " BIC: X", " CODE 12", " 42", " AB 1234 5678", f" {accounts[1]}", f" {accounts[3]}."):
            text = f"Pay to {account}{after}"
            found = [text[a:b] for kind, a, b, _ in personal_data.find_spans(text) if kind == "iban"]
            assert found == [account, *(x for x in accounts if x in after)], text


def test_url_host_path_and_longest_rule(spark):
    urls = {
        None: ("", "", None), "no address": ("", "", None), "http://": ("", "", None),
        "https://WWW.Example.com/en/1?q=/x#y": ("www.example.com", "/en/1", "www.example.com/en/"),
        "http://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/"),
        "http://example.com": ("example.com", "", None), "http://x.net/es/1": ("x.net", "/es/1", "net/es/"),
        "http://x.net?a=://b": ("x.net", "", None), "http://x.net/de": ("x.net", "/de", None),
    }
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    labelled = spark.createDataFrame([], "url string, blocked boolean")
    for r in url_rules.judge_urls(pages, labelled).collect():
        assert (r["host"], r["path"], r["rule"]) == urls[r["url"]]
        assert r["verdict"] == dict(url_rules.SITE_RULES).get(r["rule"], "allow")


def test_url_rules_are_mined_from_labels(spark):
    good = [(f"http://site{i}.org/news/{i}", False) for i in range(200)]
    bad = [(f"http://casino{i}.org/win/now/{i}", True) for i in range(60)]
    mixed = [(f"http://shop{i}.org/win/{i}", False) for i in range(80)]
    labelled = spark.createDataFrame([*good, *bad, *mixed, (None, None), (None, True)], "url string, blocked boolean")
    pages = spark.createDataFrame([("http://new.org/win/now",), ("http://new.org/win/a",), ("http://new.org/news",)], "url string")
    verdicts = {r["url"]: r["verdict"] for r in url_rules.judge_urls(pages, labelled).collect()}
    assert verdicts == {"http://new.org/win/now": "block", "http://new.org/win/a": "allow", "http://new.org/news": "allow"}


def test_pages_may_have_columns_named_like_the_judgement(spark):
    labelled = spark.createDataFrame(
        [(f"http://{name}{i}.org/news", name == "casino") for name in ("casino", "site") for i in range(40)]
        + [("http://bad.org/win", True)] * 40, "url string, blocked boolean",
    )
    clashing = {name: F.lit("own") for name in ("mined", "verdict", "token", "size", "n", "host")}
    pages = spark.createDataFrame([("http://bad.org/win",), (None,)], "url string").withColumns(clashing)
    judged = url_rules.judge_urls(pages, labelled)
    assert sorted(judged.columns) == sorted({*pages.columns, "path", "rule", "verdict"})
    assert {r["url"]: (r["mined"], r["host"], r["verdict"]) for r in judged.collect()} == {
        "http://bad.org/win": ("own", "bad.org", "block"), None: ("own", "", "allow"),
    }


def test_url_rules_need_no_share_of_the_labels(spark):
    labelled = spark.range(40_000).select(
        F.when(F.col("id") < 30, F.format_string("http://casino.org/%d", "id"))
        .otherwise(F.format_string("http://site%d.org/news", "id")).alias("url"),
        (F.col("id") < 30).alias("blocked"),
    )
    pages = spark.createDataFrame([("http://casino.org/99",), ("http://casino.org/99?a",), ("http://new.org/news",)], "url string")
    verdicts = {r["url"]: r["verdict"] for r in url_rules.judge_urls(pages, labelled).collect()}
    assert verdicts == {"http://casino.org/99": "block", "http://casino.org/99?a": "block", "http://new.org/news": "allow"}


def test_benchmark_items_are_found_verbatim_and_reworded(spark):
    item = "The farmer Thomas sold 12 apples and 30 pears to a shop, then he bought 12 more apples for 5 dollars each."
    other = "However the old river bends twice before it reaches the quiet village under the green hills."
    docs = {
        1: f"before it. {item} and after", 2: item.upper(), 3: item.replace("12", "17").replace("Thomas", "Peter"),
        4: item.replace("12", "17", 1), 5: "nothing of the kind stands in this text, which is about other things entirely",
        6: None, 7: "", 8: other + " " + item, 9: "12 " * 5000,
    }
    items = spark.createDataFrame([(1, item), (2, other), (3, None), (4, "too short")], "item_id long, text string")
    table = spark.createDataFrame(list(docs.items()), DOCS).withColumn("total", F.lit("clash"))
    found = {(r["doc_id"], r["item_id"]): r["reworded"] for r in decontamination.find_benchmark_items(table, items).collect()}
    assert found == {(1, 1): False, (2, 1): False, (3, 1): True, (8, 1): False, (8, 2): False}
    assert decontamination.find_benchmark_items(table.limit(0), items).count() == 0
    assert decontamination.find_benchmark_items(table, items.limit(0)).count() == 0


def leaks(spark, docs: list[str], items: list[str]) -> dict[tuple[int, int], bool]:
    """Document and item numbers of the items found, and whether they are reworded."""
    tables = [spark.createDataFrame(list(enumerate(t)), f"{key} long, text string") for t, key in ((docs, "doc_id"), (items, "item_id"))]
    return {(r["doc_id"], r["item_id"]): r["reworded"] for r in decontamination.find_benchmark_items(*tables).collect()}


def test_each_copy_of_a_benchmark_item_is_judged_by_itself(spark):
    pumps = "Pump A fills 3 tanks in 2 hours working alone. Pump B fills 5 tanks in 4 hours working alone."
    train = "A slow train leaves the old station with 40 people and picks up 12 more people at the next stop."
    docs = [pumps, pumps.replace("3", "7"), f"{train} Now again: {train.replace('40', '55')}"]
    assert leaks(spark, docs, [pumps, train]) == {(0, 0): False, (1, 0): True, (2, 1): False}


def test_benchmark_items_are_found_with_other_names_at_the_start_of_sentences(spark):
    item = "Anna has 12 red apples in her basket. Peter has 7 green apples in his bag. Susan takes 3 of them home today."
    renamed = item.replace("Anna", "Maria").replace("Peter", "John").replace("Susan", "Ellen")
    docs = [item, renamed, f"Once more. {renamed.replace('12', '15')}", item.replace("apples", "plums").replace("has", "eats")]
    assert leaks(spark, docs, [item]) == {(0, 0): False, (1, 0): True, (2, 0): True}


def test_parts_of_long_benchmark_items_and_whole_short_ones_are_found(spark):
    rng = random.Random(8)
    words = prose(rng, 59).split()
    items = [" ".join(words), "How many legs do 3 spiders have?", "What is 12 times 7?", "Add 3 4 5 6 7 8 9 10 11 12 13", "", "?"]
    docs = [
        f"{prose(rng, 40)} {' '.join(words[15:44])} {prose(rng, 40)}", " ".join(words[15:27]),
        "Tell me: how many legs do 3 spiders have? Or 5?", "How many legs do 8 spiders have?",
        "So what is 12 times 7?", "What is 13 times 7?", "Now add 3 4 5 6 7 8 9 10 11 12 13.", "Add 3 4 5 6 7 8 9 10 11 12 14", "what is",
    ]
    assert leaks(spark, docs, items) == {
        (0, 0): False, (2, 1): False, (3, 1): True, (4, 2): False, (6, 3): False,
    }


def test_a_document_may_hold_thousands_of_variants_of_an_item(spark):
    item = "The farmer Thomas sold 12 apples and 30 pears to a shop, then he bought 12 more apples for 5 dollars each."
    variants = " ".join(item.replace("30", str(i)).replace("5", str(7 * i)) for i in range(3000))
    started = time.monotonic()
    assert leaks(spark, [variants], [item]) == {(0, 0): True}
    assert time.monotonic() - started < 25


def test_fixity_audit_finds_every_damaged_record(spark):
    # Deliberately damaged copies of made-up records.
    rng = random.Random(7)
    rows = [(f"archive-{a}", o * 50_000, prose(rng, 20)) for a in range(3) for o in range(60)] + [(None, None, None)]
    broken = {5: "corrupt", 70: "missing", 119: "corrupt", 179: "missing"}
    copy = [(a, o, "damaged" if broken.get(i) == "corrupt" else t) for i, (a, o, t) in enumerate(rows) if broken.get(i) != "missing"]
    copy.append(("archive-1", 123, "extra"))
    schema = "archive string, offset long, content string"
    original, replica = spark.createDataFrame(rows, schema), spark.createDataFrame(copy, schema)
    found = {(r["archive"], r["offset"]): r["finding"] for r in audit_replicas(original, replica).collect()}
    assert found == {**{rows[i][:2]: kind for i, kind in broken.items()}, ("archive-1", 123): "surplus"}
    assert audit_replicas(original, original).count() == 0
    assert audit_replicas(original.limit(0), replica.limit(0)).count() == 0


def test_main_text_of_known_and_broken_pages(spark):
    model = main_text.fit_text_model(spark)
    story = "<h1>A title</h1><p>It was a long day, and\n the &amp; sun   set.<p>Then it <b>rained</b>.<br>A lot.</p>"
    expected = "A title\nIt was a long day, and the & sun set.\nThen it rained. A lot."
    pages = {
        f"<nav><a href=x>Home</a></nav><article>{story}</article><footer>End, of page.</footer>": expected,
        f'<div class="menu"><a href=x>Home</a></div><div id="content">{story}</div><div class="comments"><p>I liked it, really.</p></div>': expected,
        f"<article><script>var a='</p>';</script>{story}<div class='ad'>Buy this, now.</div></article": expected,
        "": "", "<": "<", "<p": "", "plain words": "plain words",
        "<div>" * 3000 + "deep": "deep",
    }
    rows = spark.createDataFrame([(h,) for h in [*pages, None]], "html string")
    for r in rows.withColumn("text", main_text.main_text(model, F.col("html"))).collect():
        assert r["text"] == pages.get(r["html"], ""), r["html"]


def test_parsing_time_grows_with_the_page_not_with_its_square():
    pages = ["<i>" * 300_000, "<a " * 300_000, "<div>" * 200_000 + "</b>" * 200_000, "<b><div>" * 100_000 + "</p>" * 100_000]
    started = time.monotonic()
    for html in pages:
        main_text._parse(html)
    # Walking all open elements for each tag takes hours here.
    assert time.monotonic() - started < 60


def test_a_head_without_end_tag_hides_no_text():
    def shown(html: str) -> str:
        page = main_text._parse(html)
        hidden = [False] * len(page.tag)
        for i in range(1, len(hidden)):
            hidden[i] = hidden[page.parent[i]] or page.tag[i] in main_text.HIDDEN
        return "".join(text for i, text in page.pieces if i >= 0 and not hidden[i]).strip()

    head = "<html><head><meta charset=utf-8><title>Name</title><style>p {}</style>\n"
    for start in (head, head + "<body>", head + "</head><body>", head + "<noscript><link href=x></noscript><body class=a>"):
        assert shown(start + "<p>It rained.</p>") == "It rained."
    assert shown(head + "It rained.") == "It rained."
    assert shown(head + "<noscript><p>Hidden</p></noscript><template><p>Hidden</p></template><p>It rained.") == "It rained."


def test_large_tables_are_not_broadcast(spark):
    keys = spark.range(20).withColumnRenamed("id", "doc_id")
    joined = spark.range(5).withColumnRenamed("id", "doc_id")
    assert "BroadcastHint" not in sized(keys, limit=19)._jdf.queryExecution().logical().toString()
    assert "hint" in sized(keys, limit=20)._jdf.queryExecution().logical().toString().lower()
    assert {r["doc_id"] for r in without(keys, joined).collect()} == set(range(5, 20))


def test_digests_of_encoded_documents(spark, sf001, tokenizer_file):
    from contrail.llm import queries

    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()}
    rows = queries.encode_documents(spark, sf001).collect()
    assert len(rows) == len(texts)
    assert all(r["decoded_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest() for r in rows)
