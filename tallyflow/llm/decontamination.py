"""Find benchmark questions in training documents, also when their numbers, names or units were changed.

Texts become templates: every number, every name and every unit of measure is replaced by a placeholder for
its type. A capitalised word within a sentence is a name. One that begins a sentence may be a name or not, and
other spellings have no capitals at all, so each window of five words has up to three templates: with names
within sentences, with all capitalised words, and with no names replaced. Windows are joined by the hashes of
their templates. Neither case nor line breaks hide a copy.

A document contains an item when it has at least 80 % of the item's windows, and when the changed values are
consistent: a value that the item repeats must be one value in the document, too. Where a capitalised word at
the beginning of a sentence has several other counterparts, only windows with the first of them count.

All of it runs on DataFrame functions. Documents meet the benchmark through a Bloom filter, so that only
windows of the benchmark leave the scan, however large either side is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.bloom import matching
from tallyflow.llm.storage import stored
from tallyflow.session import read_table

WINDOW_WORDS = 5
LEAST_SHARE = 0.8

#: Units of measure and currencies, in lower case.
UNITS = (
    "mm", "cm", "m", "km", "inch", "inches", "foot", "feet", "yard", "yards", "mile", "miles", "meter", "meters",
    "metre", "metres", "kilometer", "kilometers", "kilometre", "kilometres", "mg", "g", "kg", "gram", "grams",
    "kilogram", "kilograms", "ounce", "ounces", "pound", "pounds", "ton", "tons", "ml", "l", "liter", "liters",
    "litre", "litres", "gallon", "gallons", "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days",
    "week", "weeks", "month", "months", "year", "years", "mph", "kph", "percent", "cent", "cents", "dollar", "dollars",
    "euro", "euros", "usd", "eur", "gbp", "degree", "degrees", "celsius", "fahrenheit", "watt", "watts", "volt", "volts",
)
_NUMBER, _NAME, _UNIT = 1, 2, 3
#: Stand before a name within a sentence, and before any other capitalised word.
_NAME_MARK, _CAPITAL_MARK = "\u0001", "\u0002"


def words_of(text: Column) -> Column:
    """The words of a text in lower case without punctuation; capitalised ones begin with a mark. The separators
    within a number are dropped."""
    named = F.regexp_replace(text, r"([\p{L}\p{N},;:)])[\s\p{Z}]+(?=\p{Lu}\p{Ll})", f"$1 {_NAME_MARK}")
    marked = F.regexp_replace(named, rf"(?=\p{{Lu}}\p{{Ll}})(?<![\p{{L}}\p{{M}}\p{{N}}{_NAME_MARK}])", _CAPITAL_MARK)
    joined = F.regexp_replace(marked, r"(?<=[0-9])[.,](?=[0-9])", "")
    return F.filter(F.split(F.lower(joined), rf"[^\p{{L}}\p{{M}}\p{{N}}{_NAME_MARK}{_CAPITAL_MARK}]+"), lambda word: word != "")


def _plain(word: Column) -> Column:
    return F.translate(word, _NAME_MARK + _CAPITAL_MARK, "")


def _capitalised(word: Column) -> Column:
    return word.startswith(_NAME_MARK) | word.startswith(_CAPITAL_MARK)


def _value_slot(word: Column) -> Column:
    """The type of the placeholder that replaces a number or unit, or null."""
    return F.when((word >= "0") & (word < ":"), _NUMBER).when(_plain(word).isin(*UNITS), _UNIT)


def _slot(word: Column) -> Column:
    """The type of the placeholder that replaces a word, or null."""
    return F.when(word.startswith(_NAME_MARK), _NAME).otherwise(_value_slot(word))


def template_windows(words: Column) -> Column:
    """For each window of a text, in order, the hashes of its templates: with names within sentences, with all
    capitalised words, and with no names replaced. Null for a text of fewer words."""
    def coded(marked: Column) -> Column:
        plain = F.transform(marked, lambda word: F.coalesce(_value_slot(word).cast("bigint"), F.xxhash64(_plain(word))))
        return F.zip_with(marked, plain, lambda word, code: F.struct(
            F.when(word.startswith(_NAME_MARK), _NAME).otherwise(code).alias("named"),
            F.when(_capitalised(word), _NAME).otherwise(code).alias("capital"), code.alias("plain")))

    # Words and codes go through one-element arrays, so that they are computed once for a text.
    codes = F.get(F.transform(F.array(words), coded), F.lit(0))
    windows = F.transform(F.array(codes), lambda code: F.when(
        F.size(code) >= WINDOW_WORDS,
        F.transform(F.sequence(F.lit(0), F.size(code) - WINDOW_WORDS), lambda at: F.array(*(
            F.xxhash64(*(F.get(code, at + k)[form] for k in range(WINDOW_WORDS))) for form in ("named", "capital", "plain"))))))
    return F.get(windows, F.lit(0))


def _benchmark_windows(items: DataFrame) -> DataFrame:
    """(item_id, place, window) of the windows that have an ordinary word, for each template with such a word."""
    rows = items.select("item_id", "words", F.posexplode(template_windows(F.col("words"))).alias("place", "windows"))
    window = F.slice("words", F.col("place") + 1, WINDOW_WORDS)
    ordinary = F.exists(window, lambda word: _slot(word).isNull())
    uncapitalised = F.exists(window, lambda word: _slot(word).isNull() & ~_capitalised(word))
    windows = F.when(uncapitalised, F.col("windows")).otherwise(F.array_remove("windows", F.get("windows", F.lit(1))))
    return rows.where(ordinary).select("item_id", "place", F.explode(F.array_distinct(windows)).alias("window"))


def _text_key(text: Column) -> list[Column]:
    """Equal texts are one: they contain the same items."""
    return [F.xxhash64(text).alias("key"), F.crc32(text.cast("binary")).alias("check")]


def contained_items(texts: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(key, check, item_id, share): which texts contain which items of ``benchmark`` (item_id, text).
    Null texts contain nothing, and items with fewer than five words are never found."""
    texts = texts.select("text").where("text is not null").select("text", *_text_key(F.col("text")))
    items = stored(benchmark.where("item_id is not null and text is not null").select("item_id", words_of(F.col("text")).alias("words")), "items")
    windows = stored(_benchmark_windows(items), "item-windows")
    totals = windows.groupBy("item_id").agg(F.count_distinct("place").alias("total"))

    exploded = texts.select("key", "check", F.posexplode(template_windows(words_of(F.col("text")))).alias("at", "windows"))
    exploded = exploded.select("key", "check", "at", F.explode(F.array_distinct("windows")).alias("window"))
    near, _ = matching(exploded, windows, ["window"])
    found = stored(
        near.join(windows, "window").groupBy("key", "check", "item_id", (F.col("at") - F.col("place")).alias("shift"))
        .agg(F.collect_set("place").alias("places")), "found")
    enough = stored(_shares(found, totals), "enough")

    # The values of the slots are looked up in the texts that have enough windows only.
    values = matching(texts, enough, ["key", "check"])[0].dropDuplicates(["key", "check"]).select(
        "key", "check", words_of(F.col("text")).alias("text_words"))
    aligned = (found.join(enough.select("key", "check", "item_id"), ["key", "check", "item_id"])
               .join(values, ["key", "check"]).join(items, "item_id"))
    consistent = aligned.where(_consistent(F.col("words"), F.col("text_words"), F.col("shift"))).withColumn(
        "places", _places_of_one_name(F.col("places"), F.col("words"), F.col("text_words"), F.col("shift")))
    return _shares(consistent.select(*found.columns), totals)


def _shares(found: DataFrame, totals: DataFrame) -> DataFrame:
    """Texts and items with enough windows in common, over all places where the item may lie."""
    together = found.groupBy("key", "check", "item_id").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("common"))
    return (together.join(totals, "item_id").withColumn("share", F.col("common") / F.col("total"))
            .where(F.col("share") >= LEAST_SHARE).select("key", "check", "item_id", "share"))


def _consistent(item: Column, text: Column, shift: Column) -> Column:
    """Whether each value in the item's slots has one counterpart in the text."""
    places = F.filter(F.sequence(F.lit(0), F.size(item) - 1), lambda at: (
        _slot(F.get(item, at)).isNotNull() & (at + shift >= 0) & (_slot(F.get(item, at)) == _slot(F.get(text, at + shift)))))
    pairs = F.transform(places, lambda at: F.struct(_plain(F.get(item, at)).alias("old"), _plain(F.get(text, at + shift)).alias("new")))
    return F.size(F.array_distinct(pairs)) == F.size(F.array_distinct(F.transform(pairs, lambda pair: pair["old"])))


def _places_of_one_name(places: Column, item: Column, text: Column, shift: Column) -> Column:
    """The ``places`` of windows in which each capitalised word is unchanged or has its first other counterpart."""
    pairs = F.transform(F.sequence(F.lit(0), F.size(item) - 1), lambda at: F.struct(
        at.alias("at"), F.get(item, at).alias("old"), F.when(at + shift >= 0, F.get(text, at + shift)).alias("new")))
    changed = F.transform(F.filter(pairs, lambda pair: (
        _capitalised(pair["old"]) & _capitalised(pair["new"]) & (_plain(pair["old"]) != _plain(pair["new"])))),
        lambda pair: F.struct(pair["at"].alias("at"), _plain(pair["old"]).alias("old"), _plain(pair["new"]).alias("new")))
    # The pairs go through a one-element array, so that they are computed once for an item.
    others = F.get(F.transform(F.array(changed), lambda all_pairs: F.filter(all_pairs, lambda pair: F.get(
        F.filter(all_pairs, lambda first: first["old"] == pair["old"]), F.lit(0))["new"] != pair["new"])), F.lit(0))
    return F.get(F.transform(F.array(others), lambda odd: F.filter(places, lambda place: ~F.exists(
        odd, lambda pair: pair["at"].between(place, place + WINDOW_WORDS - 1)))), F.lit(0))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """One row per document and benchmark item that it contains, with the share of the item's windows."""
    found = stored(contained_items(docs.select("text"), benchmark), "contained")
    rows = docs.select(F.col(id_column), *_text_key(F.col("text")))
    return matching(rows, found, ["key", "check"])[0].join(found, ["key", "check"]).select(id_column, "item_id", "share")


def without_contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no item of ``benchmark``."""
    found = stored(contained_items(docs.select("text"), benchmark).select("key", "check").distinct(), "contained")
    rows = docs.select(F.struct("*").alias("row"), *_text_key(F.col("text")))
    near, clean = matching(rows, found, ["key", "check"])
    return clean.unionByName(near.join(found, ["key", "check"], "left_anti")).select("row.*")


def documents_with_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents that contain a benchmark item, and which."""
    return contaminated_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
