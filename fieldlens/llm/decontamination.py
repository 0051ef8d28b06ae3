"""Benchmark decontamination: documents that hold test questions, also with changed details.

A question is easily re-parameterised: other numbers, names and units in the same sentence.
So texts are reduced to templates, with a typed placeholder for each of these, and windows of
template words are joined by hash. Where a document covers enough of an item's windows, its
details are compared with the item's, slot by slot within these windows: the same detail of the
item must always have become the same detail in the document. Otherwise the sentences only look alike.

Items that are too short for such windows, or consist mostly of details, match word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldlens.llm.tables import let, stored, text_key, text_of, window_hashes

WINDOW = 8
# A window needs so many ordinary words to tell one text from another.
LEAST_WORDS = 5
UNITS = (
    "km|cm|mm|m|miles|mile|feet|ft|inches|inch|kg|g|mg|pounds|lbs|tons|litres|liters|ml|l|"
    "seconds|minutes|hours|hour|days|day|weeks|months|years|year|percent|dollars|euros|cents|degrees|mph"
)
# Matches belong together if words put in or left out between them shift them by so much at most.
SLIP = 8
# Joins the words of one name.
JOINT = "\uE000"
# Template words for details. All digits of a text are details, so no other word is a digit.
NUMBER, NAME, UNIT = "0", "1", "2"


def _one_word_details(text: Column) -> Column:
    """Join the digits of a number and the words of a name, and part a number from its unit, so
    that each detail is a word."""
    next_name = r"\x20(?=\p{Lu}\p{Ll}++(?![\p{L}\p{N}]))(?<=[\p{Ll}\p{N},]\x20\p{Lu}\p{Ll}{1,40}\x20)"
    text = F.regexp_replace(F.replace(text, F.lit(JOINT), F.lit(" ")), next_name, JOINT)
    joined = F.regexp_replace(text, r"(?<=[0-9])[.,:](?=[0-9])", "")
    apart = F.regexp_replace(joined, rf"(?<=[0-9])(?=(?:{UNITS})(?![\p{{L}}\p{{N}}]))", " ")
    return F.when(text.rlike("[0-9]"), apart).otherwise(text)


def _split(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), rf"[^\p{{L}}\p{{N}}{JOINT}]+"), "")


def details_and_words(text: Column) -> Column:
    """The lower-case words of a text, details included."""
    return _split(_one_word_details(text))


def template_words(text: Column) -> Column:
    """The same words with a placeholder for each detail. Names are runs of words with a capital
    first letter that don't start a sentence; words all in capitals are ordinary."""
    plain = _one_word_details(text)
    numbers = F.regexp_replace(plain, "[0-9]+", NUMBER)
    units = F.regexp_replace(numbers, rf"(?<=(?<![\p{{L}}\p{{N}}])0 )(?:{UNITS})(?![\p{{L}}\p{{N}}])", UNIT)
    # The words of a name are taken possessively: a regex that may give them back nests a call for
    # each word, and a run of thousands overflows the stack.
    named = F.regexp_replace(
        F.when(plain.rlike("[0-9]"), units).otherwise(plain), rf"\p{{Lu}}(?<=[\p{{Ll}}\p{{N}},] .)\p{{Ll}}+(?:{JOINT}\p{{Lu}}\p{{Ll}}++)*+(?![\p{{L}}\p{{N}}])", NAME
    )
    return _split(named)


def _item_tables(benchmark: DataFrame, item_id: str, text: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Windows of all items, the details of each by place, and the words of items without windows."""
    whole = text_of(benchmark, text)
    items = benchmark.select(benchmark[item_id].alias("item_id"), template_words(whole).alias("words"), details_and_words(whole).alias("details"), _split(whole).alias("plain"))
    items = items.withColumn("hashes", window_hashes(F.col("words"), WINDOW))
    ordinary = F.transform(
        "hashes",
        lambda h, i: F.struct(
            i.alias("at"),
            h.alias("hash"),
            F.size(F.filter(F.slice(F.col("words"), i + 1, WINDOW), lambda w: ~w.isin(NUMBER, NAME, UNIT))).alias("ordinary"),
        ),
    )
    items = items.withColumn("windows", F.filter(ordinary, lambda w: w["ordinary"] >= LEAST_WORDS))
    slots = F.filter(
        F.transform("words", lambda w, i: F.struct(i.alias("at"), w.alias("kind"), F.get(F.col("details"), i).alias("detail"))),
        lambda s: s["kind"].isin(NUMBER, NAME, UNIT),
    )
    items = stored(items.select("item_id", "windows", F.size("windows").alias("n_windows"), slots.alias("slots"), "plain"), "benchmark-items")
    whole_items = items.where((F.col("n_windows") == 0) & (F.size("plain") > 0))
    return (
        items.select("item_id", "n_windows", F.inline("windows")).drop("ordinary"),
        items.select("item_id", "slots"),
        whole_items.select("item_id", "plain", F.size(F.array_distinct("slots.detail")).alias("n_details")),
    )


def _verbatim(texts: DataFrame, items: DataFrame) -> DataFrame | None:
    """``text_key, item_id, n_details`` for texts with all words of an item in order; None
    without items. They are joined by their first words, eight at most, and then compared."""
    items = items.withColumn("size", F.least(F.size("plain"), F.lit(WINDOW)))
    sizes = sorted(r["size"] for r in items.select("size").distinct().collect())
    if not sizes:
        return None

    def starts(words: Column, size: int) -> Column:
        hashes = window_hashes(words, size) if size > 1 else F.transform(words, lambda w: F.xxhash64(w))
        return F.transform(hashes, lambda h, i: F.struct(F.lit(size).alias("size"), h.alias("hash"), i.alias("place")))

    first = F.coalesce(*(F.when(F.col("size") == n, F.get(starts(F.col("plain"), n), F.lit(0))["hash"]) for n in sizes))
    items = stored(items.withColumn("hash", first), "verbatim-items")
    words = texts.select("text_key", _split(F.col("text")).alias("words"))
    found = words.select("text_key", F.explode(F.concat(*(starts(F.col("words"), n) for n in sizes))).alias("start")).select("text_key", "start.*")
    hits = found.join(items, ["size", "hash"]).groupBy("text_key", "item_id").agg(
        F.collect_set("place").alias("places"), F.first("plain").alias("plain"), F.first("n_details").alias("n_details")
    )
    hits = stored(hits, "verbatim-starts")
    same = F.exists("places", lambda place: F.slice("words", place + 1, F.size("plain")) == F.col("plain"))
    return hits.join(words, "text_key").where(same).select("text_key", "item_id", "n_details")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    least_share: float = 0.5,
) -> DataFrame:
    """``text_key, item_id, share, n_details, n_changed`` for each text that holds an item.

    ``share`` is the part of the item's windows found in one place, also with a few words put in
    or left out between them, ``least_share`` or more. Items without a usable window, such as those with fewer than eight words, must be there word
    for word. Null texts, and items without words, match nothing.
    """
    windows, slots, whole_items = _item_tables(benchmark, item_id, item_text)
    whole = text_of(docs, text)
    texts = docs.select(text_key(whole).alias("text_key"), whole.alias("text"))
    found = texts.select("text_key", F.posexplode(window_hashes(template_words(F.col("text")), WINDOW)).alias("place", "hash"))
    aligned = found.join(stored(windows, "benchmark-windows"), "hash").groupBy("text_key", "item_id", (F.col("place") - F.col("at")).alias("shift")).agg(
        F.collect_set("at").alias("ats"), F.first("n_windows").alias("n_windows")
    )
    by_shift = Window.partitionBy("text_key", "item_id").orderBy("shift")
    apart = F.when(F.col("shift") - F.lag("shift").over(by_shift) > SLIP, 1).otherwise(0)
    aligned = aligned.withColumn("apart", apart).withColumn("part", F.sum("apart").over(by_shift))
    aligned = aligned.groupBy("text_key", "item_id", "part").agg(
        F.sort_array(F.collect_list(F.struct(F.size("ats").alias("n"), "shift", "ats")), asc=False).alias("runs"),
        F.first("n_windows").alias("n_windows"),
    ).withColumn("n_found", F.size(F.array_distinct(F.flatten("runs.ats"))))
    likely = stored(aligned.where(F.col("n_found") >= least_share * F.col("n_windows")).join(slots, "item_id"), "likely-leaks")
    plain = likely.where(F.size("slots") == 0).select("text_key", "item_id", "n_found", "n_windows", F.lit(0).alias("n_details"), F.lit(0).alias("n_changed"))

    def shift_at(place: Column) -> Column:
        """The shift of the longest run with a window over this place of the item, or null."""
        over = F.filter("runs", lambda run: F.exists(run["ats"], lambda at: place.between(at, at + WINDOW - 1)))
        return F.get(over, F.lit(0))["shift"]

    detailed = likely.where(F.size("slots") > 0).join(texts, "text_key")
    detailed = detailed.select(
        "text_key",
        "item_id",
        "n_found",
        "n_windows",
        let(
            details_and_words(F.col("text")),
            lambda words: F.filter(
                F.transform("slots", lambda s: F.struct(s["detail"].alias("asked"), F.get(words, s["at"] + shift_at(s["at"])).alias("found"))),
                lambda pair: pair["found"].isNotNull(),
            ),
        ).alias("pairs"),
    )
    different = F.array_distinct("pairs")
    detailed = detailed.where(F.size(different) == F.size(F.array_distinct("pairs.asked"))).select(
        "text_key", "item_id", "n_found", "n_windows", F.size(different).alias("n_details"),
        F.size(F.filter(different, lambda p: p["asked"] != p["found"])).alias("n_changed"),
    )
    matches = plain.union(detailed)
    verbatim = _verbatim(texts, whole_items)
    if verbatim is not None:
        matches = matches.union(verbatim.select("text_key", "item_id", F.lit(1), F.lit(1), "n_details", F.lit(0)))
    leaks = matches.groupBy("text_key", "item_id").agg(
        F.max(F.struct((F.col("n_found") / F.col("n_windows")).alias("share"), "n_details", "n_changed")).alias("best")
    )
    return stored(leaks.select("text_key", "item_id", "best.*"), "leaks")


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document and benchmark item that it holds, with what :func:`find_leaks`
    tells about the match. Repeated rows appear as often as in the input."""
    rows = docs.select(docs[doc_id].alias("doc_id"), text_key(text_of(docs, text)).alias("text_key"))
    return rows.join(find_leaks(docs, benchmark, text=text), "text_key").select("doc_id", "item_id", "share", "n_details", "n_changed")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, *, text: str = "text", item_text: str = "text", least_words: int = 5) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns.

    Items with fewer than ``least_words`` words, such as plain answers, are in many clean texts
    and drop none. Documents with null or empty texts stay, and repeated rows stay or go alike.
    """
    long_enough = F.size(_split(text_of(benchmark, item_text))) >= least_words
    leaks = find_leaks(docs, benchmark.where(long_enough), text=text, item_text=item_text)
    leaks = stored(leaks.select(F.col("text_key").alias("leaked")).distinct(), "leaked-texts")
    return docs.join(leaks, text_key(text_of(docs, text)) == leaks["leaked"], "left_anti")
