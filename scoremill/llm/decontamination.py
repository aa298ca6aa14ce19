"""Detect benchmark contamination in a corpus, including copies with changed numbers, names or units.

Each text is normalised to a *template*: its lower-cased tokens, with a typed placeholder for every
number, name and unit. Sliding windows over the templates are hashed and joined with the benchmark's
windows. Matches at the same offset between a document and an item form an *alignment*. Its *slots*
(placeholder positions) must be substituted consistently: each value in the item always maps to the
same replacement, and distinct names map to distinct names.

A template that is mostly slots would match any numeric table, so such a window is matched on its
literal words instead, and on its template only at the position implied by an existing alignment.
All logic is implemented as native Spark expressions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoremill.llm.frames import (
    broadcast_if_small,
    settle,
    bloom_prefilter,
    exclude_doc_ids,
)
from scoremill.schemas import require_columns

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of time, length, mass, volume, currency and a few others. Each also matches with a plural s.
UNIT_WORDS = """
    second minute hour day week month year
    mm cm km millimeter millimetre centimeter centimetre meter metre kilometer kilometre
    inch inches foot feet ft yard mile mph kph acre hectare
    mg kg milligram gram kilogram ton tonne ounce oz pound lb
    ml milliliter millilitre liter litre gallon quart pint cup
    dollar cent euro yen rupee usd eur gbp
    percent degree celsius fahrenheit kelvin watt volt joule calorie
""".split()

# Common English sentence starters, which are not treated as names when capitalised.
SENTENCE_START_WORDS = """
    after all an and are as assume at before but by calculate can compute consider determine do does
    during each every explain find for from given he her his how if in is it its last let next now
    of on our she since so solve suppose that the their then there these they this to today we what
    when where which while who why with you
""".split()

# Matches a number, a run of letters, a single kana or ideograph, or a unit symbol.
_TOKEN = r"[\p{L}\p{M}&&[^぀-ヿ一-鿿]]++|\d++(?:[.,]\d++)*+" r"|[぀-ヿ一-鿿\p{Sc}%°]"
# Window rows include their slot values, so the broadcast threshold is lower than for plain ids.
_MAX_BROADCAST_WINDOWS = 250_000


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 8, min_tokens: int = 13
) -> DataFrame:
    """Return ``doc_id, item_id, matched_tokens, coverage, reparameterised`` for each matching pair.

    A document contains an item if matching windows of ``window`` tokens cover ``min_tokens`` tokens
    of the item, or all of a shorter item. A window with changed slot values counts only in a
    consistent alignment with at least ``window / 2`` non-slot tokens; an unchanged window always
    counts. Matching ignores case, whitespace and punctuation.

    Null items and items shorter than ``window / 2`` tokens never match. Items with identical tokens
    are deduplicated to the smallest id. Rows that share a ``doc_id`` are treated as one document,
    rows with a null id are skipped, other columns are ignored, and either input may be empty.
    """
    require_columns(documents, "doc_id", "text")
    require_columns(benchmark, "item_id", "text")
    item_windows = settle(_build_item_windows(benchmark, window))
    window_types = item_windows.select("width", "literal").distinct().collect()
    widths = sorted({width for width, _ in window_types}) or [window]
    literal_widths = sorted(width for width, is_literal in window_types if is_literal)
    texts = documents.select("doc_id", "text").dropna(subset="doc_id")
    doc_windows = _windows(_with_token_hashes(texts), F.lit(widths))
    if literal_widths:
        anchors = settle(
            _find_matching_windows(
                _add_literal_windows(doc_windows, literal_widths), item_windows
            )
        )
        anchored_matches = _find_anchored_windows(
            texts, anchors, item_windows.filter("literal"), literal_widths
        )
        matches = anchors.unionByName(anchored_matches)
    else:
        matches = _find_matching_windows(doc_windows, item_windows)
    matched_tokens = F.col("matched_tokens")
    return (
        _count_covered_tokens(_filter_valid_windows(matches, window))
        .filter(matched_tokens >= F.least(F.lit(min_tokens), "item_tokens"))
        .withColumn("coverage", matched_tokens / F.col("item_tokens"))
        .select("doc_id", "item_id", "matched_tokens", "coverage", "reparameterised")
    )


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return ``contaminated, n_items`` and the highest-coverage item (or nulls) per ``doc_id``.

    Ties are broken by the smallest item id. ``options`` are passed to ``find_contamination``.
    """
    item = F.struct("item_id", "matched_tokens", "coverage", "reparameterised")
    best_match = F.min_by(item, F.struct(-F.col("coverage"), "item_id")).alias("best")
    matches = find_contamination(documents, benchmark, **options)
    doc_summary = matches.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), best_match
    )
    doc_ids = documents.select("doc_id").dropna().distinct()
    return doc_ids.join(doc_summary, "doc_id", "left").select(
        "doc_id",
        F.isnotnull("n_items").alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "best.*",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return the uncontaminated documents unchanged. Rows with a null id are kept."""
    return exclude_doc_ids(
        documents, find_contamination(documents, benchmark, **options)
    )


def _with_token_hashes(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with two hash arrays: its lower-cased ``words`` and their ``template``."""

    def hash_template_token(token: Column, word: Column) -> Column:
        units = [variant for unit in UNIT_WORDS for variant in (unit, f"{unit}s")]
        return F.xxhash64(
            F.when(word.isin(units), UNIT)
            .when(word.isin(NUMBER_WORDS), NUMBER)
            # Fast path: most tokens start with a-z and can skip the regexes below.
            .when(
                F.ascii(token).between(ord("a"), ord("z"))
                | word.isin(SENTENCE_START_WORDS),
                word,
            )
            .when(token.rlike(r"^\p{Lu}\p{M}*\p{Ll}"), NAME)
            .when(token.rlike(r"^\d"), NUMBER)
            .when(token.rlike(r"^[\p{Sc}%°]"), UNIT)
            .otherwise(word)
        )

    return (
        texts.withColumn("tokens", F.regexp_extract_all("text", F.lit(_TOKEN), 0))
        .withColumn("lowered", F.transform("tokens", F.lower))
        .withColumns(
            {
                "words": F.transform("lowered", lambda word: F.xxhash64(word)),
                "template": F.zip_with("tokens", "lowered", hash_template_token),
            }
        )
        .drop("text", "tokens", "lowered")
    )


def _windows(templates: DataFrame, widths: Column) -> DataFrame:
    """Slice ``words`` and ``template`` into sliding windows, one row per ``place`` and ``width``."""
    # A non-outer explode makes Spark infer a filter, which would tokenise every text again.
    exploded = templates.select(
        "*", F.posexplode_outer("template").alias("place", "first")
    )
    sliced_cols = {
        name: F.slice(name, F.col("place") + 1, F.col("width"))
        for name in ("words", "template")
    }
    windows = exploded.withColumn("width", F.explode_outer(widths)).withColumns(
        sliced_cols
    )
    return windows.withColumn("hash", F.xxhash64("template"))


def _add_literal_windows(windows: DataFrame, widths: list[int]) -> DataFrame:
    """Add a second row for each window of the given widths, keyed by the hash of its words."""
    both_hashes = F.when(
        F.col("width").isin(widths), F.array("hash", F.xxhash64("words"))
    )
    return windows.withColumn(
        "hash", F.explode_outer(both_hashes.otherwise(F.array("hash")))
    )


def _build_item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Build all item windows, with non-slot positions (``plain``) and each slot's kind and value.

    The join key ``hash`` is the template hash for *distinctive* windows, those with at least
    ``window / 2`` non-slot tokens. If an item has that many but no single window does, its windows
    with the most non-slot tokens also use the template hash. All other windows are ``literal`` and
    use the hash of their words.
    """
    # Names are undetectable in an all-lower or all-upper copy, so also index each item lower-cased.
    case_variants = F.explode(F.array("text", F.lower("text"))).alias("text")
    items = (
        _with_token_hashes(benchmark.select("item_id", case_variants))
        .groupBy("words", "template")
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("item_tokens", F.array_size("words"))
        .withColumn("item_plain", F.array_size(_non_slot_positions(F.lit(0))))
        .withColumn("spelling", F.xxhash64("words", "template"))
    )
    slots = F.transform(
        F.arrays_zip("template", "words"),
        lambda token, offset: F.struct(
            offset.alias("offset"),
            token["template"].alias("kind"),
            token["words"].alias("was"),
        ),
    )
    n_non_slot = F.array_size("plain")
    has_max_non_slot = n_non_slot == F.max(n_non_slot).over(
        Window.partitionBy("spelling")
    )
    use_template = (2 * n_non_slot >= window) | (
        has_max_non_slot & (2 * F.col("item_plain") >= window)
    )
    return (
        _windows(items, F.array(F.least(F.lit(window), "item_tokens")))
        .filter(
            (F.array_size("words") == F.col("width"))
            & (2 * F.col("item_tokens") >= window)
        )
        .withColumn("plain", _non_slot_positions(F.col("place")))
        .withColumn("literal", ~use_template)
        .select(
            F.when(F.col("literal"), F.xxhash64("words"))
            .otherwise(F.col("hash"))
            .alias("hash"),
            F.xxhash64("template").alias("template_hash"),
            "literal",
            "width",
            "item_id",
            "item_tokens",
            F.col("place").alias("start"),
            "plain",
            F.filter(slots, lambda slot: slot["kind"] != slot["was"]).alias("slots"),
        )
        .distinct()
    )


def _non_slot_positions(start: Column) -> Column:
    """Return the positions of the non-slot tokens in ``words``, offset by ``start``."""

    def position_if_non_slot(word: Column, offset: Column) -> Column:
        return F.when(word == F.get("template", offset), start + offset)

    return F.array_compact(F.transform("words", position_if_non_slot))


def _find_matching_windows(
    doc_windows: DataFrame, item_windows: DataFrame
) -> DataFrame:
    """Join document windows to item windows, recording each slot's original and observed value.

    A benchmark too large to broadcast falls back to a shuffle join. The windows are many times the
    size of the corpus, so they are prefiltered with a Bloom filter of the benchmark's hashes.
    """

    def resolve_slot(slot: Column) -> Column:
        doc_value = F.get("words", slot["offset"]).alias("now")
        return F.struct(slot["kind"].alias("kind"), slot["was"].alias("was"), doc_value)

    if item_windows.count() <= _MAX_BROADCAST_WINDOWS:
        item_windows = F.broadcast(item_windows)
    else:
        doc_windows = bloom_prefilter(doc_windows, item_windows, "hash")
    slots = F.transform("slots", resolve_slot).alias("slots")
    return doc_windows.join(item_windows, ["hash", "width"]).select(
        "doc_id",
        "item_id",
        "item_tokens",
        (F.col("place") - F.col("start")).alias("alignment"),
        F.struct("start", "width", "plain", slots).alias("window"),
    )


def _find_anchored_windows(
    texts: DataFrame, anchors: DataFrame, literal_windows: DataFrame, widths: list[int]
) -> DataFrame:
    """Match literal windows by template at the positions implied by an anchor's alignment.

    Only documents with such an alignment are tokenised again. The join key includes the document id
    and position, so a numeric table does not join with every number sequence in the benchmark.
    """
    position = F.col("alignment") + F.col("start")
    expected_windows = settle(
        anchors.filter(F.array_size("window.plain") > 0)
        .select("doc_id", "item_id", "item_tokens", "alignment")
        .distinct()
        .join(literal_windows, ["item_id", "item_tokens"])
        .withColumn("hash", F.xxhash64("doc_id", position, "template_hash"))
    )
    candidate_docs = texts.join(
        broadcast_if_small(expected_windows.select("doc_id")), "doc_id", "left_semi"
    )
    doc_windows = _windows(_with_token_hashes(candidate_docs), F.lit(widths))
    keyed_windows = doc_windows.withColumn(
        "hash", F.xxhash64("doc_id", "place", "hash")
    )
    return _find_matching_windows(keyed_windows, expected_windows.drop("doc_id"))


def _filter_valid_windows(matches: DataFrame, window: int) -> DataFrame:
    """Keep unchanged windows and all windows of consistent alignments with enough non-slot tokens.

    Distinctive windows are sufficient on their own, so they are also kept if mutually consistent.
    An alignment has at most two windows per item token, which bounds the ``collect_set`` size.
    """

    def has_enough_tokens(non_slot_positions: Column) -> Column:
        return 2 * F.array_size(non_slot_positions) >= window

    alignments = matches.groupBy("doc_id", "item_id", "item_tokens", "alignment").agg(
        F.collect_set("window").alias("windows")
    )
    all_non_slot_positions = F.array_distinct(F.flatten("windows.plain"))
    checks = {
        "all_hold": has_enough_tokens(all_non_slot_positions)
        & _is_consistent(F.col("windows")),
        "telling_hold": _is_consistent(
            F.filter("windows", lambda w: has_enough_tokens(w["plain"]))
        ),
    }
    is_valid = F.col("all_hold") | (
        F.col("telling_hold") & has_enough_tokens(F.col("plain"))
    )
    return (
        alignments.withColumns(checks)
        .select("doc_id", "item_id", "item_tokens", *checks, F.inline("windows"))
        .withColumn(
            "changed", F.exists("slots", lambda slot: slot["was"] != slot["now"])
        )
        .filter(is_valid | ~F.col("changed"))
    )


def _is_consistent(windows: Column) -> Column:
    replacements = F.array_distinct(F.flatten(windows["slots"]))
    name_slots = F.filter(
        replacements, lambda slot: slot["kind"] == F.xxhash64(F.lit(NAME))
    )
    return _all_distinct(replacements["was"]) & _all_distinct(name_slots["now"])


def _count_covered_tokens(windows: DataFrame) -> DataFrame:
    token_positions = F.explode(
        F.sequence("start", F.col("start") + F.col("width") - 1)
    )
    return (
        windows.withColumn("token", token_positions)
        .groupBy("doc_id", "item_id", "item_tokens")
        .agg(
            F.array_size(F.collect_set("token")).alias("matched_tokens"),
            F.bool_or("changed").alias("reparameterised"),
        )
    )


def _all_distinct(values: Column) -> Column:
    return F.array_size(values) == F.array_size(F.array_distinct(values))
