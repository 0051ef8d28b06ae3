"""Quality rules: measures of single texts, and lines that a host repeats on its pages.

Navigation, notices and other boilerplate show as lines that many different documents of one
host share. Normalised lines are hashed and the distinct documents of each are counted per
host. Lines above the limits are removed, and a document of which hardly anything is left is
rejected.

Copies of a document would make all its lines look like boilerplate. So near copies on a host
are found first, by the least hashes of their word pairs, and each group of them counts as one
document. A changed word costs two pairs, while words of a page's own bring as many new ones as
they are. So pages with a tenth of their own words are told apart, whatever else they share.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlens.llm.tables import WORD_GAP, let, stored, text_of, window_hashes


# Words of a text whose places fit into the low bits of a hash.
_PLACES = 1 << 24
# Near copies agree in one of so many bands, each made of the least hashes in an order of its own.
# Texts that share 80 of 100 word pairs agree in a band with a chance of 3 percent.
_BANDS, _ROWS = 8, 16
# Smallest pair hashes of a text that stand for all of them.
_SAMPLE = 64


@dataclass(frozen=True)
class LineLimits:
    """A line is boilerplate if at least ``documents`` documents of its host have it, and at
    least the share ``host_share`` of them. A document is depleted if less than ``least_left``
    of the characters in its lines remain."""

    documents: int = 20
    host_share: float = 0.01
    least_left: float = 0.2


def _repeated_window_words(words: Column, size: int = 5) -> Column:
    """How many words lie in windows of ``size`` words that the text has twice or more."""
    def covered(hashes: Column) -> Column:
        # Places in order of their hashes. Sorting one number for both is much faster than pairs.
        packed = F.transform(hashes, lambda h, i: h.bitwiseAND(-_PLACES).bitwiseOR(i.cast("long")))
        pairs = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        ordered = F.when(
            F.size(hashes) < _PLACES, F.transform(F.sort_array(packed), lambda p: p.bitwiseAND(_PLACES - 1).cast("int"))
        ).otherwise(F.transform(F.sort_array(pairs), lambda p: p["at"]))

        def twins(order: Column) -> Column:
            def has_twin(at: Column, i: Column) -> Column:
                own = F.get(hashes, at)
                return (own == F.get(hashes, F.get(order, i + 1))).eqNullSafe(True) | (own == F.get(hashes, F.get(order, i - 1))).eqNullSafe(True)

            return F.sort_array(F.filter(order, has_twin))

        start = F.struct(F.lit(0).alias("words"), F.lit(-size).alias("last"))
        return F.aggregate(
            let(ordered, twins),
            start,
            lambda done, at: F.struct(
                (done["words"] + F.least(F.lit(size), at - done["last"])).alias("words"), at.alias("last")
            ),
            lambda done: done["words"],
        )

    counted = let(
        window_hashes(words, size), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h))
    )
    return F.when(F.size(words) <= size, F.lit(0)).otherwise(counted)


def text_measures(text: Column) -> Column:
    """A struct of measures of one text: words, their characters, symbols, repeated lines, and
    words in repeated five-word windows."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(
        F.array_remove(F.split(text, WORD_GAP), ""),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
            _repeated_window_words(words).cast("long").alias("n_repeat_words"),
        ),
    )


def _line_hashes(text: Column, host: Column) -> Column:
    """A hash for each line, in order: of the host and the line in lower case, without spaces
    around it and with each number as 0. Null for empty lines."""
    plain = F.lower(F.when(text.rlike("[0-9]"), F.regexp_replace(text, "[0-9]+", "0")).otherwise(text))
    return F.transform(F.split(plain, "\n"), lambda line: F.when(F.trim(line) != "", F.xxhash64(host, F.trim(line))))


def _page_key(text: Column, host: Column) -> Column:
    return F.xxhash64(host, text)


def _copy_bands(text: Column, host: Column) -> Column:
    """Keys of which near copies on one host share at least one; none for texts of one word."""
    plain = F.lower(F.when(text.rlike("[0-9]"), F.regexp_replace(text, "[0-9]+", "0")).otherwise(text))
    pairs = F.array_distinct(window_hashes(F.array_remove(F.split(plain, WORD_GAP), ""), 2))

    def bands(sample: Column) -> Column:
        def key(band: int) -> Column:
            least = F.slice(F.sort_array(F.transform(sample, lambda h: F.xxhash64(h, F.lit(band)))), 1, _ROWS)
            return F.xxhash64(host, F.lit(band), least)

        return F.when(F.size(sample) > 0, F.array(*map(key, range(_BANDS)))).otherwise(F.array().cast("array<bigint>"))

    return let(F.slice(F.sort_array(pairs), 1, _SAMPLE), bands)


def _originals(pages: DataFrame) -> DataFrame:
    """``page, original`` for pages with near copies: the smallest page that shares a band."""
    bands = pages.select("page", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("page").alias("original"), F.max("page").alias("last")).where("original != last")
    return bands.join(stored(shared.select("band", "original"), "shared-bands"), "band").groupBy("page").agg(F.min("original").alias("original"))


def boilerplate_lines(docs: DataFrame, text: str, host: str, limits: LineLimits) -> DataFrame:
    """``of_host, boilerplate``: the hashes of all lines above the limits, for each host with some.

    A host has few of them, as each is on a fixed share of its pages."""
    of_host, whole = F.coalesce(docs[host].cast("string"), F.lit("")), text_of(docs, text)
    pages = docs.select(
        F.xxhash64(of_host).alias("host"),
        _page_key(whole, of_host).alias("page"),
        F.array_distinct(F.array_compact(_line_hashes(whole, of_host))).alias("lines"),
        _copy_bands(whole, of_host).alias("bands"),
    )
    pages = stored(pages.where(F.size("lines") > 0), "pages")
    known = pages.join(stored(_originals(pages), "near-copies"), "page", "left")
    # Every document also has the line 0, which so counts the documents of the host.
    found = known.select(
        "host", F.coalesce("original", "page").alias("page"), F.explode(F.concat("lines", F.array(F.lit(0).cast("long")))).alias("line")
    )
    counts = found.groupBy("host", "line").agg(F.count_distinct("page").alias("pages"))
    counts = stored(counts.where((F.col("pages") >= limits.documents) | (F.col("line") == 0)), "line-counts")
    hosts = counts.where("line = 0").select("host", F.col("pages").alias("host_pages"))
    frequent = counts.where((F.col("line") != 0) & (F.col("pages") >= limits.documents)).join(hosts, "host")
    frequent = frequent.where(F.col("pages") >= limits.host_share * F.col("host_pages"))
    return stored(frequent.groupBy(F.col("host").alias("of_host")).agg(F.collect_set("line").alias("boilerplate")), "boilerplate")


def _judged(rows: DataFrame, lines: DataFrame, text: Column, host: Column, limits: LineLimits) -> DataFrame:
    """Add ``base_failed``, ``line_hashes``, ``removed`` (hashes of the text's boilerplate lines, or
    null) and ``depleted`` to rows with their measures."""
    rows = rows.join(lines, F.xxhash64(host) == F.col("of_host"), "left").withColumn("line_hashes", F.when(F.col("boilerplate").isNotNull(), _line_hashes(text, host)))
    common = F.array_intersect("line_hashes", "boilerplate")
    rows = rows.withColumn("removed", let(common, lambda found: F.when(F.size(found) > 0, found)))
    sizes = F.zip_with(
        F.split(text, "\n"), "line_hashes", lambda line, h: F.when(F.array_contains("removed", h), F.length(line)).otherwise(0)
    )
    whole = F.length(F.regexp_replace(text, "\n", ""))
    left = whole - F.aggregate(sizes, F.lit(0), lambda total, size: total + F.coalesce(size, F.lit(0)))
    depleted = F.when(F.col("removed").isNotNull(), left < limits.least_left * whole).otherwise(False)
    return rows.withColumns({"base_failed": _fails_base(), "depleted": depleted})


def judge_documents(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", host: str = "source", limits: LineLimits = LineLimits()
) -> DataFrame:
    """One row per document: its measures, ``base_failed``, ``removed_lines`` and ``kept``.

    A text fails the base rules with fewer than 10 words, or with over a fifth of its words in
    repeated five-word windows. Null texts are empty and so fail. Documents without a host
    share the empty host. Repeated rows are judged alike, each with a row of its own.
    """
    rows = docs.select(docs[doc_id].alias("doc_id"), text_of(docs, text).alias("text"), F.coalesce(docs[host].cast("string"), F.lit("")).alias("host"))
    rows = rows.withColumn("measures", text_measures(F.col("text"))).select("doc_id", "text", "host", "measures.*")
    judged = _judged(rows, boilerplate_lines(docs, text, host, limits), F.col("text"), F.col("host"), limits)
    removed = F.size(F.filter("line_hashes", lambda h: F.array_contains("removed", h)))
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & ~F.col("depleted")).alias("kept"),
        F.when(F.col("removed").isNotNull(), removed).otherwise(0).cast("long").alias("n_removed_lines"),
    )


def _fails_base() -> Column:
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def clean_documents(docs: DataFrame, *, text: str = "text", host: str = "source", limits: LineLimits = LineLimits()) -> DataFrame:
    """The documents that pass, without their boilerplate lines; all columns are kept.

    A document is judged by the text that it came with: null and empty texts fail, and repeated
    rows pass or fail alike. Its other columns, whatever their names, pass unchanged.
    """
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    whole = F.coalesce(F.col("row")[text].cast("string"), F.lit(""))
    rows = rows.withColumn("measures", text_measures(whole)).select("row", "measures.n_words", "measures.n_repeat_words").where(~_fails_base())
    lines = boilerplate_lines(docs, text, host, limits)
    rows = _judged(rows, lines, whole, F.coalesce(F.col("row")[host].cast("string"), F.lit("")), limits).where(~F.col("depleted"))
    pairs = F.filter(
        F.arrays_zip(F.split(whole, "\n").alias("line"), F.col("line_hashes").alias("hash")),
        lambda pair: ~F.coalesce(F.array_contains("removed", pair["hash"]), F.lit(False)),
    )
    cleaned = F.when(F.col("removed").isNull(), F.col("row")[text]).otherwise(F.array_join(pairs["line"], "\n"))
    return rows.select(F.col("row").withField(text, cleaned).alias("row")).select("row.*")
