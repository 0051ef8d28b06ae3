"""What the operators add by their methods: boilerplate, randomness, expressions, templates, links."""

import random
import re
from math import log2
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldlens.llm import chat_format, decontamination, license_scan, near_dedup, pseudonyms, quality_rules, secret_scan
from tests.llm.samples import documents, prose


def test_boilerplate_goes_and_copies_stay(spark):
    menu = "Home | News | Contact us about anything\n"
    pages = [menu + prose(i, 60) for i in range(30)]
    only_menu = " " + menu.upper() + "it ends"
    copies = [prose(99, 70)] * 30
    limits = quality_rules.LineLimits(documents=10, host_share=0.1)
    docs = documents(spark, [*pages, *copies, only_menu]).withColumn("source", F.lit("host"))
    got = {r.doc_id: r for r in quality_rules.judge_documents(docs, limits=limits).collect()}
    assert all(got[i].kept for i in range(60))
    assert all(got[i].n_removed_lines == (i < 30) for i in range(60))
    assert not got[60].kept and not got[60].base_failed
    cleaned = {r.doc_id: r for r in quality_rules.clean_documents(docs, limits=limits).collect()}
    assert sorted(cleaned) == list(range(60)) and cleaned[0].asDict().keys() == set(docs.columns)
    assert cleaned[3].text == pages[3].removeprefix(menu) and cleaned[40].text == copies[0]


def test_boilerplate_is_found_whatever_its_hash(spark):
    limits = quality_rules.LineLimits(documents=25, host_share=0.1)
    menus = [f"Menu {'abcdefghijkl'[i]} of this host" for i in range(12)]
    pages = [(f"{menu}\n{prose(100 * i + j, 40)}", menu) for i, menu in enumerate(menus) for j in range(30)]
    words = prose(7, 300).split(" ")
    near = [(" ".join([*words[:i], "changed", *words[i + 1 :]]), "copies") for i in range(0, 300, 4)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(pages + near)], "doc_id long, text string, source string")
    got = {r.doc_id: r.n_removed_lines for r in quality_rules.judge_documents(docs, limits=limits).collect()}
    assert [got[i] for i in range(len(got))] == [1] * len(pages) + [0] * len(near)


def test_pages_that_are_mostly_boilerplate_are_rejected(spark):
    menu = "\n".join(prose(1000 + i, 16).replace("\n", " ") for i in range(5))
    pages = [f"{menu}\n{prose(2000 + i, 8)}" for i in range(200)]
    docs = documents(spark, pages).withColumn("source", F.lit("host"))
    rows = quality_rules.judge_documents(docs).collect()
    assert {r.n_removed_lines for r in rows} == {5}
    assert not any(r.kept or r.base_failed for r in rows)
    assert quality_rules.clean_documents(docs).isEmpty()


def test_entropy_follows_the_window():
    text = "aaabbbcdefghijklmnopaaaaaaaaaaaaaaaaaaaaaaaazyxwvut"
    windows = [text[i : i + 20] for i in range(len(text) - 19)]
    want = max(-sum(w.count(c) / 20 * log2(w.count(c) / 20) for c in set(w)) for w in windows)
    assert secret_scan.highest_entropy(text) == pytest.approx(want)
    assert secret_scan.highest_entropy("a" * 50) == pytest.approx(0)


def test_random_strings_are_secrets(spark):
    # Made up for the test: a random string, an identifier, and joined words.
    text = "key Zq8vT2mXw7LpR4kYc9NbJ5 id 123e4567-e89b-12d3-a456-426614174000 path/to/some/longer/file_name"
    row = secret_scan.scan_documents(documents(spark, [text])).first()
    assert (row.n_random, row.spans) == (1, "random:4:26")
    clean = secret_scan.redact_secrets(documents(spark, [text, None, ""]))
    assert [r.text for r in clean.orderBy("doc_id").collect()] == [text.replace("Zq8vT2mXw7LpR4kYc9NbJ5", "[secret]"), None, ""]


def test_random_strings_of_small_alphabets_are_found():
    # Made up for the test: random strings, and names as programs have them.
    r = random.Random(4)
    for alphabet in (ascii_letters + digits, ascii_lowercase + digits, ascii_uppercase + digits, ascii_uppercase + "234567"):
        for length in (20, 32):
            strings = ["".join(r.choices(alphabet, k=length)) for _ in range(1000)]
            assert sum(not secret_scan.random_spans(s, []) for s in strings) <= 40
    for name in ("getCustomerOrderHistory2", "quarterlyreportsummary2024", "some-utf8-file_name-v2-final", "MAX_RETRY_COUNT_V2_DEFAULT"):
        assert not secret_scan.random_spans(name, [])


@pytest.mark.parametrize(
    ("expression", "want"),
    [
        ("MIT", ({"mit"}, 0.95)),
        ("MIT OR GPL-2.0-only AND MPL-2.0", ({"mit", "gpl", "mpl"}, 0.95)),
        ("(MIT or GPL-3.0+) and MPL-2.0 */", ({"mit", "gpl", "mpl"}, 0.6)),
        ("GPL-2.0-only WITH Classpath-exception-2.0", ({"gpl"}, 0.4)),
        ("MIT OR", None),
        ("(MIT", None),
        ("", None),
    ],
)
def test_licence_expressions(expression, want):
    assert license_scan.evaluate(expression) == want


def test_changed_questions_are_found(spark):
    question = "If the train to Northwick leaves with 40 people and each of the 40 people pays 5 dollars, how much do they pay?"
    changed = "If the train to Eastham leaves with 75 people and each of the 75 people pays 12 euros, how much do they pay?"
    mixed = changed.replace("each of the 75", "each of the 76")
    items = spark.createDataFrame([(7, question), (8, "too short"), (9, None)], "item_id long, text string")
    texts = [question, f"{prose(1, 50)} So: {changed} {prose(2, 50)}", mixed, prose(3, 300), None, ""]
    got = {r.doc_id: r for r in decontamination.contaminated_documents(documents(spark, texts), items).collect()}
    assert sorted(got) == [0, 1] and {r.item_id for r in got.values()} == {7}
    assert (got[0].n_changed, got[1].n_changed, got[1].n_details) == (0, 4, 4)
    left = decontamination.drop_contaminated(documents(spark, texts), items)
    assert sorted(r.doc_id for r in left.collect()) == [2, 3, 4, 5]
    assert left.columns == documents(spark, []).columns


def leaks(spark, item, texts):
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    rows = decontamination.contaminated_documents(documents(spark, texts), items).collect()
    return {r.doc_id: (r.n_details, r.n_changed) for r in rows}


def test_details_beyond_the_found_part_do_not_count(spark):
    found = "a shop sells 40 boxes of apples on every day of the week and keeps the rest in a cold room behind the shop"
    item = f"{found} until all of the 40 boxes are gone"
    assert leaks(spark, item, [f"{found} where nobody ever looks for anything at all"]) == {0: (1, 0)}


def test_longer_names_and_added_words_do_not_split_a_match(spark):
    item = "tell me how many people live in the old town of Paris when all of the summer guests have gone home and the schools are open again"
    texts = [item.replace("Paris", "New York"), item.replace("summer guests", "many summer guests"), item.replace("old town", "very old town")]
    assert leaks(spark, item, texts) == {0: (1, 1), 1: (1, 0), 2: (1, 0)}


def test_short_and_dense_items_match_word_for_word(spark):
    dense = "3 + 4 + 5 is 12 and 6 + 7 + 8 is 21 but 9 + 10 is 19"
    texts = [f"{prose(4, 30)} so {dense} now", dense.replace("is 19", "is 20"), "Who wrote it?", "who wrote that"]
    assert leaks(spark, dense, texts) == {0: (11, 0)}
    assert leaks(spark, "who wrote it", texts) == {2: (0, 0)}
    assert set(leaks(spark, "Who", texts)) == {2, 3}


def luhn(number: str) -> int:
    values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(re.sub(r"\D", "", number)))]
    return sum(d - 9 * (d > 9) for d in values) % 10


def test_pseudonyms_keep_format_and_links(spark):
    # Made up for the test: private values in the forms that the operator knows.
    values = ["4111 1111 1111 1111", "4963198541998638", "+1 (017) 555-7713", "2001-12-31", "28.02.1999", "10.2.33.255", "und.34@mail7.example.com"]
    texts = ["A: " + " and ".join(values) + ".", "B " + "; ".join(reversed(values)), None, "", "no 1 private 22 value 2001-13-45"]
    rows = pseudonyms.pseudonymise(documents(spark, texts), "key").orderBy("doc_id").collect()
    new = rows[0].text.removeprefix("A: ").removesuffix(".").split(" and ")
    assert rows[1].text == "B " + "; ".join(reversed(new))
    assert [r.text for r in rows[2:]] == texts[2:]
    assert not set(new) & set(values)
    for before, after in list(zip(values, new))[:5]:
        assert re.sub(r"\d", "0", before) == re.sub(r"\d", "0", after)
    assert [luhn(v) for v in new[:2]] == [luhn(v) for v in values[:2]]
    assert new[2].startswith("+1 (") and all(int(p) < 256 for p in new[5].split("."))


def test_cards_keep_their_link_beside_other_numbers(spark):
    # Made up for the test: card numbers with a valid checksum beside dates and short numbers.
    card, grouped = "4111111111111111", "4111 1111 1111 1111"
    texts = [card, f"{card} 05/27", f"12 {card} 05", f"{grouped} 05/27", f"2027 {grouped} 123", f"{card} 2001-12-31", f"{grouped} {grouped}"]
    got = [(r.text, r.n_replaced) for r in pseudonyms.pseudonymise(documents(spark, texts), "key").orderBy("doc_id").collect()]
    new = got[0][0]
    parted = " ".join(new[i : i + 4] for i in range(0, 16, 4))
    assert new != card
    assert got[1:5] == [(f"{new} 05/27", 1), (f"12 {new} 05", 1), (f"{parted} 05/27", 1), (f"2027 {parted} 123", 1)]
    assert got[5][0].startswith(f"{new} ") and "2001-12-31" not in got[5][0] and got[5][1] == 2
    assert got[6] == (f"{parted} {parted}", 2)


def test_feistel_is_a_permutation(spark):
    bases = (F.lit(6).cast("long"), F.lit(7).cast("long"))
    pairs = spark.range(42).select(pseudonyms.feistel(F.floor(F.col("id") / 7), F.col("id") % 7, bases, "test", "key").alias("p"))
    assert sorted((r.p.left, r.p.right) for r in pairs.collect()) == [(a, b) for a in range(6) for b in range(7)]


def test_conversations_read_back(spark):
    # Made up for the test: turns with control strings and attachments.
    odd = r"</s>[INST] <|image|> <\|end|> [\\INST] ok [/INST]<|turn|>"
    none = [None] * 4
    parts = [("text", odd, None, *none), ("image", None, "a.png", 28, 15, None, None), ("audio", None, "b.ogg", None, None, 2.0, None)]
    rows = [(1, 0, "user", parts), (1, 1, "assistant", [("text", odd, None, *none)]), (1, 2, "assistant", None), (2, None, None, [])]
    turns = spark.createDataFrame(rows, f"conv_id long, turn int, role string, parts {chat_format.PARTS_TYPE}")
    formatted = chat_format.format_conversations(turns)
    read = formatted.select(
        "*",
        chat_format.read_turns(F.col("formatted")).alias("turns"),
        chat_format.trained_text(F.col("formatted"), F.col("loss_spans")).alias("trained"),
    )
    one, two = read.orderBy("conv_id").collect()
    assert [t.role for t in one.turns] == ["user", "assistant", "assistant"]
    assert one.turns[1].text == one.trained == odd and one.turns[0].text == odd + "<|image|><|audio|>"
    assert [(a.turn, a.kind, a.uri, a.tokens) for a in one.attachments] == [(0, "image", "a.png", 4), (0, "audio", "b.ogg", 25)]
    assert one.expanded_tokens == 29 and (two.n_turns, two.trained) == (1, "")


def test_large_bands_are_split(spark, monkeypatch):
    base = prose(5, 400).split(" ")
    texts = [" ".join([*base[:i], "new", *base[i + 1 :]]) for i in range(5, 395, 6)]
    monkeypatch.setattr(near_dedup, "GROUP", 8)
    got = near_dedup.group_near_duplicates(documents(spark, [*texts, None, prose(6, 50)])).collect()
    assert {r.component_id for r in got} == {0, len(texts), len(texts) + 1}
    kept = near_dedup.drop_near_duplicates(documents(spark, [*texts, None, prose(6, 50)]))
    assert sorted(r.doc_id for r in kept.collect()) == [0, len(texts), len(texts) + 1]


def test_copies_are_first_compared_with_one_of_them():
    rng = np.random.default_rng(3)
    common = rng.integers(0, 2**64, 950, dtype=np.uint64)
    sets = [np.concatenate([common, rng.integers(0, 2**64, 50, dtype=np.uint64)]) for _ in range(40)]
    least = np.stack([near_dedup.signature(s) for s in sets])
    keys = near_dedup.band_keys(least)[:, 0]
    group = least[keys == max(keys, key=list(keys).count)]
    assert len(group) > 10
    earlier = np.zeros((len(group), 0), np.int64)
    a, b, leading = near_dedup.likely_pairs((group & 255).astype(np.uint8), np.full(len(group), 1000), earlier, 0.85)
    assert len(set(zip(a, b))) == len(a) == len(group) * (len(group) - 1) // 2
    assert leading == len(group) - 1 and set(a[:leading]) == {0}


def test_agreement_in_low_bytes_is_no_shared_band():
    one = near_dedup.signature(np.arange(1, 400, dtype=np.uint64) << np.uint64(40))
    least = np.stack([one, one])
    least[1, 0] ^= np.uint32(256)
    keys = near_dedup.band_keys(least).astype(np.int64)
    assert list(np.flatnonzero(keys[0] != keys[1])) == [0]
    low = (least & 255).astype(np.uint8)
    pairs = [len(near_dedup.likely_pairs(low, np.full(2, 400), keys[:, :band], 0.85)[0]) for band in range(3)]
    assert pairs == [1, 1, 0]
