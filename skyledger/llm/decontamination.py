"""Find benchmark questions in documents, also with changed numbers, names or units.

Texts become templates: numbers, names and units turn into typed placeholders.
Windows of template words are hashed and joined.  Where enough of a question's
windows occur in a document, or enough of them in one unbroken run, the values in the placeholders are compared: one
value of the question must stand for one value of the document throughout, else
the match is a coincidence of form.  Windows that are mostly placeholders say
nothing by their form and are matched on their literal words.  Since names are
told by their capitals, windows are also matched in lower case with the names as
they are, which finds copies in other case.  Everything runs on built-in
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.storage import saved, saved_ids

LEAST_WORDS = 4
WINDOW = 8
COVERAGE = 0.4
# An excerpt of so many words counts, however long the item is.
EXCERPT_WORDS = 13
FIXED_WORDS = 3
BROADCAST_WINDOWS = 500_000

# Private-use characters, which no text holds as words.
NUMBER, NAME, UNIT, POINT = "\uE001", "\uE002", "\uE003", "\uE004"
# Units of measure and currency that follow a number.
UNITS = ("km|kilometres?|kilometers?|metres?|meters?|cm|mm|miles?|feet|ft|inches|kg|kilograms?|grams?|mg|tons?|tonnes?|"
         "pounds?|lbs?|litres?|liters?|ml|gallons?|seconds?|minutes?|hours?|days?|weeks?|months?|years?|mph|kmh|"
         "dollars?|euros?|cents?|percent|degrees?|celsius|fahrenheit|watts?|volts?|joules?")
_BREAKS = rf"[^\p{{L}}\p{{N}}\p{{M}}{NUMBER}-{POINT}]+"
_AFTER_WORD = rf"(?<=[\p{{L}}0-9{NUMBER}{UNIT},;] )"


def template_words(text: Column, values: bool = False, names: bool = True) -> Column:
    """The words of a text with placeholders; ``values`` keeps what they stand for behind their mark.

    A capitalised word inside a sentence is a name; without ``names`` it stays a
    word.  All forms have the same words at the same positions, whatever the
    text's case and line breaks.
    """
    keep = "$0" if values else ""
    text = F.regexp_replace(text, r"[\s\p{Z}]+", " ")
    if values:
        text = F.regexp_replace(text, r"(?<=[0-9])[.,](?=[0-9])", POINT)
        number = rf"[0-9]+(?:{POINT}[0-9]+)*"
    else:
        number = r"[0-9]+(?:[.,][0-9]+)*"
    text = F.regexp_replace(text, number, NUMBER + keep)
    text = F.regexp_replace(text, rf"({NUMBER}[0-9{POINT}]*) ?(?:((?i:{UNITS}))\b)", f"$1 {UNIT}" + ("$2" if values else ""))
    if names:
        text = F.regexp_replace(text, rf"{_AFTER_WORD}\p{{Lu}}[\p{{L}}\p{{M}}]*", NAME + keep)
    return F.array_remove(F.split(F.lower(text), _BREAKS), "")


def _plain(words: Column) -> Column:
    """Words with values as the text has them, without the placeholders' marks."""
    return F.transform(words, lambda word: F.translate(word, NUMBER + NAME + UNIT, ""))


def _forms(text: Column) -> list[Column]:
    """A text's words in the forms that windows are matched in; the last has the literal words."""
    return [template_words(text).alias("typed"), template_words(text, names=False).alias("named"),
            _plain(template_words(text, values=True)).alias("literal")]


def item_windows(benchmark: DataFrame) -> DataFrame:
    """(item_id, at, size, form, by_form, window hash) of every run of ``WINDOW`` words of an item.

    A shorter item is one window; below ``LEAST_WORDS`` words it proves no copy and has none.  A window is matched as a template if it has
    at least ``FIXED_WORDS`` words besides placeholders, else literally;
    ``by_form`` tells whether its values are open.
    """
    words = benchmark.select("item_id", *_forms(F.col("text"))).withColumn("size", F.least(F.size("typed"), F.lit(WINDOW)))
    places = words.where(F.col("size") >= LEAST_WORDS).withColumn("at", F.explode(F.sequence(F.lit(0), F.size("typed") - F.col("size"))))
    cut = {form: F.slice(form, F.col("at") + 1, F.col("size")) for form in words.columns[1:-1]}
    told = {form: F.size(F.filter(part, lambda word: ~word.between(NUMBER, POINT))) >= FIXED_WORDS for form, part in cut.items()}
    *templates, literal = cut
    used = {form: told[form] for form in templates} | {literal: ~told[templates[-1]]}
    forms = F.array(*(F.struct(F.lit(form).alias("form"), used[form].alias("used"), F.xxhash64(cut[form]).alias("window")) for form in cut))
    return (places.select("item_id", "at", "size", told["typed"].alias("by_form"), F.explode(forms).alias("one")).where("one.used")
            .select("item_id", "at", "size", "by_form", "one.form", "one.window"))


def text_windows(docs: DataFrame, kinds: list[tuple[str, int]]) -> DataFrame:
    """(doc_id, pos, window hash) of every run of words of the given forms and sizes.

    A form is left out of a text where it can't add a match: lower case where no
    name is told, literal words where there are too few placeholders for them.
    """
    kinds = sorted({*kinds, *(("typed", size) for form, size in kinds if form == "named")})
    typed, named, literal = _forms(F.col("text"))
    values = F.size(F.filter("named", lambda word: word.between(NUMBER, POINT)))
    words = docs.select("doc_id", "text", typed, named).withColumn("values", values)
    dense = F.col("values") > min([size for form, size in kinds if form == "literal"], default=WINDOW) - FIXED_WORDS
    words = words.withColumn("literal", F.when(dense, literal))
    useful = {"typed": F.lit(True), "named": F.col("typed") != F.col("named"), "literal": dense}

    def hashes(form: str, size: int) -> Column:
        count = F.size(form) - (size - 1)
        found = F.transform(F.sequence(F.lit(1), F.greatest(count, F.lit(1))),
                            lambda i: F.struct((i - 1).alias("pos"), F.xxhash64(F.slice(form, i, size)).alias("window")))
        return F.when(useful[form] & (count > 0), found).otherwise(F.array().cast("array<struct<pos:int,window:bigint>>"))

    every = F.concat(*(hashes(*kind) for kind in kinds)) if kinds else F.array().cast("array<struct<pos:int,window:bigint>>")
    return words.select("doc_id", F.inline(every))


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it contains.

    Columns: doc_id, item_id, coverage (share of the item's windows that occur
    in the document, of all or of those with open values, whichever is larger) and changed_values (placeholders whose value differs; 0
    for a plain copy).  ``docs`` holds doc_id and text, ``benchmark`` item_id
    and text; other columns are ignored.  Null and empty texts match
    nothing.  Repeated rows count once.  An
    empty table on either side gives an empty result.
    """
    docs, benchmark = docs.select("doc_id", "text"), benchmark.select("item_id", "text").distinct()
    windows = saved(item_windows(benchmark), "windows")
    kinds = [tuple(row) for row in windows.select("form", "size").distinct().orderBy("form", "size").collect()]
    totals = windows.groupBy("item_id").agg(F.countDistinct("at").alias("windows"),
                                            F.countDistinct(F.when(F.col("by_form"), F.col("at"))).alias("open_windows"))
    wanted = windows.drop("form").distinct()
    wanted = F.broadcast(wanted) if windows.count() <= BROADCAST_WINDOWS else wanted

    matches = saved(text_windows(docs, kinds).join(wanted, "window").drop("window"), "matches")
    enough = _covered(matches, totals).select("doc_id", "item_id")
    matches = matches.join(enough, ["doc_id", "item_id"], "left_semi")

    # Matches on one diagonal belong to one occurrence of the item.
    said = docs.join(saved_ids(enough.select("doc_id"), "matched"), "doc_id", "left_semi") \
        .select("doc_id", _plain(template_words(F.col("text"), values=True)).alias("found"))
    asked = benchmark.select("item_id", template_words(F.col("text"), values=True).alias("asked"))
    occurrences = (matches.withColumn("shift", F.col("pos") - F.col("at"))
                   .groupBy("doc_id", "item_id", "shift").agg(F.collect_set(F.struct("at", "size", "by_form")).alias("ats"))
                   .join(said, "doc_id").join(asked, "item_id"))
    places = F.array_distinct(F.flatten(F.transform("ats", lambda one: F.sequence(one["at"] + 1, one["at"] + one["size"]))))
    slots = F.array_distinct(F.filter(
        F.transform(places, lambda i: F.struct(F.element_at("asked", i).alias("asked"),
                                               F.element_at("found", (i + F.col("shift")).cast("int")).alias("found"))),
        lambda slot: slot["asked"].between(NUMBER, POINT)))
    checked = occurrences.select("doc_id", "item_id", "ats", slots.alias("slots")).where(
        F.size("slots") == F.size(F.array_distinct(F.col("slots.asked"))))
    changed = F.size(F.filter("slots", lambda slot: F.translate(slot["asked"], NUMBER + NAME + UNIT, "") != slot["found"]))
    # In ascending order, places without a gap are as far apart as their ranks.
    ordered, steps = F.array_sort(F.array_distinct("ats.at")), EXCERPT_WORDS - WINDOW
    excerpt = (F.size(ordered) > steps) & F.exists(
        F.sequence(F.lit(1), F.greatest(F.size(ordered) - steps, F.lit(1))),
        lambda i: F.try_element_at(ordered, i + steps) - F.element_at(ordered, i) == steps)
    kept = checked.withColumn("excerpt", F.coalesce(excerpt, F.lit(False))).select("doc_id", "excerpt", "item_id", changed.alias("changed"), F.inline("ats"))
    return _covered(kept, totals, F.min("changed").alias("changed_values"), F.max("excerpt").alias("excerpt"))


def _covered(matches: DataFrame, totals: DataFrame, *more: Column) -> DataFrame:
    """Pairs of document and item of which at least ``COVERAGE`` of the windows match, or an excerpt.

    Without ``more``, pairs with as many windows as an excerpt has are all kept.
    """
    found = matches.groupBy("doc_id", "item_id", "at", "by_form").agg(*(more or [F.first("at").alias("any")]))
    extra = [F.min("changed_values").alias("changed_values"), F.max("excerpt").alias("excerpt")] if more else []
    excerpt = F.col("excerpt") if more else F.col("n") > EXCERPT_WORDS - WINDOW
    share = F.greatest(F.col("n") / F.col("windows"), F.try_divide("n_open", "open_windows"))
    return (found.groupBy("doc_id", "item_id").agg(F.count(F.lit(1)).alias("n"), F.count_if("by_form").alias("n_open"), *extra)
            .join(totals, "item_id").withColumn("coverage", share).where((F.col("coverage") >= COVERAGE) | excerpt)
            .select("doc_id", "item_id", "coverage", *(["changed_values"] if more else [])))
