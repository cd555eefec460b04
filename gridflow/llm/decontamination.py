"""Detect benchmark items in documents, even when their numbers, names or units have been changed.

Both sides are normalised to *templates*: lowercase tokens with a typed placeholder for each number, name and unit.
Sliding windows (n-grams) of template tokens are joined on their hashes. Windows that imply the same start offset for
an item in a document form an *alignment*, whose placeholder slots are then checked for consistency: a re-parameterised
question replaces every occurrence of a value with the same new value. Windows are also joined without placeholders to
catch copies whose names cannot be detected, such as all-caps text. Only built-in Spark functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    array_size,
    arrays_zip,
    bit_or,
    broadcast,
    call_function,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from gridflow.llm.corpus import pack_with_key, row_key, unpack_row
from gridflow.operators.joins import join_aggregate
from gridflow.sources.scratch import scratch_tables, materialize

PLACEHOLDERS = NUMBER, NAME, UNIT = "<number>", "<name>", "<unit>"

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
""".split()

UNIT_SIGNS = ("$", "€", "£", "¥", "%")

# Words treated as units when they follow a number: length, mass, volume, time, currency and miscellaneous.
UNIT_WORDS = """
    mm cm m km ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres
    centimeter centimeters centimetre centimetres kilometer kilometers kilometre kilometres
    mg g kg oz lb lbs gram grams kilogram kilograms ounce ounces pound pounds ton tons tonne tonnes
    ml l liter liters litre litres gallon gallons cup cups
    ms s min h second seconds minute minutes hour hours day days week weeks month months year years
    cent cents dollar dollars euro euros yen
    percent degree degrees mph kph w kw mw kwh kb mb gb
""".split()

# Matches a word, a number with its separators, or a unit sign next to a digit. Everything else is a delimiter.
_TOKEN_PATTERN = r"[a-zA-Z\p{L}\p{M}]++|\d++(?:[.,]\d++)*+|[$€£¥](?=\d)|(?<=\d)%"
_MATCH_COLUMNS = "item_id", "matched_tokens", "coverage", "reparameterised"
_WINDOW_SHAPE_TYPE = "struct<width: int, verbatim: boolean>"
# Bloom filter size in 64-bit words. The false-positive rate is about 1 in 5,000 for a million benchmark windows.
_FILTER_WORDS = 1 << 20


@dataclass(frozen=True)
class MatchParams:
    """Match thresholds. An item matches if matching windows cover ``min_tokens`` or ``min_share`` of its tokens.

    A template window with fewer than ``min_words`` non-placeholder tokens would match almost any table. Such windows
    are only matched verbatim, and only if they have at least ``2 * min_words`` tokens.
    """

    window: int = 8
    min_words: int = 3
    min_tokens: int = 13
    min_share: float = 0.8


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, params: MatchParams = MatchParams()
) -> DataFrame:
    """Return ``key``, ``n_items`` and the highest-coverage item for each document that contains benchmark items.

    ``benchmark`` has columns ``item_id`` and ``text`` and is deduplicated by text, keeping the smallest id.
    ``matched_tokens`` and ``coverage`` measure how much of the reported item was found, and ``reparameterised``
    indicates whether any slot value differs.

    Documents with identical hits are evaluated once. This avoids a many-to-many join explosion when a passage is
    shared by many documents and many items.
    """
    items = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    items = items.select(
        struct("item_id", xxhash64("text").alias("text_hash")).alias("item"), "text"
    )
    with scratch_tables(docs.sparkSession, "decontamination") as store:
        item_windows = store(_build_item_windows(items, params))
        candidates = store(_find_candidate_docs(docs, item_windows))
        hits = candidates.dropDuplicates(["evidence"]).select(
            "evidence", inline("hits")
        )
        summaries = _summarize_matches(
            _build_alignments(hits.join(item_windows, "fingerprint")), params
        )
        matches = join_aggregate(
            candidates.select("key", "evidence"), summaries, ["evidence"]
        ).drop("evidence")
        return materialize(matches, "decontamination")


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, params: MatchParams = MatchParams()
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``contaminated``, ``n_items`` and the highest-coverage item.

    Null or empty texts are clean, and long texts are not truncated. An item shorter than the window size forms a
    single window; items that are null or have too few words never match. Coverage ties are broken by the smallest item
    id. Ids may be null or duplicated, since each row is evaluated by its text. Other columns are ignored. Empty input
    returns no rows, and an empty benchmark marks every document as clean.
    """
    joined = docs.select(row_key()).join(
        find_benchmark_matches(docs, benchmark, params), "key", "left"
    )
    return joined.select(
        "key.doc_id",
        isnotnull("n_items").alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        *_MATCH_COLUMNS,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, params: MatchParams = MatchParams()
) -> DataFrame:
    """Return the rows that ``contamination_report`` marks as clean, preserving all columns and duplicate rows."""
    return unpack_row(
        pack_with_key(docs).join(
            find_benchmark_matches(docs, benchmark, params).select("key"),
            "key",
            "left_anti",
        )
    )


def _build_template(tokens: Column, values: Column) -> Column:
    """Replace numbers, units and names with placeholders.

    Every capitalised word is treated as a name, since a sentence may start with one.
    """

    def mask_token(value: Column, index: Column) -> Column:
        token = get(tokens, index)
        # Fast path: most tokens are plain lowercase words, so check for those first.
        is_plain = (
            (value >= "a")
            & (value == token)
            & ~value.isin(*NUMBER_WORDS, *UNIT_WORDS, *UNIT_SIGNS)
        )
        return (
            when(is_plain, value)
            .when(_is_number(value), NUMBER)
            .when(
                value.isin(*UNIT_SIGNS)
                | value.isin(UNIT_WORDS) & _is_number(get(values, index - 1)),
                UNIT,
            )
            .when(token.rlike(r"^\p{Lu}\p{Ll}"), NAME)
            .otherwise(value)
        )

    return transform(values, mask_token)


def _is_number(value: Column) -> Column:
    starts_with_digit = (value >= "0") & (value < ":")
    return starts_with_digit | value.isin(NUMBER_WORDS)


def _fingerprint_windows(texts: DataFrame, widths: Sequence[Column]) -> DataFrame:
    """Compute a template and a ``verbatim`` ``fingerprint`` for every token window of the given widths."""
    shapes = (
        struct(width, lit(verbatim)).cast(_WINDOW_SHAPE_TYPE)
        for width in widths
        for verbatim in (False, True)
    )
    window_tokens = when(col("verbatim"), _slice_window("values")).otherwise(
        _slice_window("template")
    )
    return (
        texts.withColumn("tokens", regexp_extract_all("text", lit(_TOKEN_PATTERN), 0))
        .withColumn("values", transform("tokens", lower))
        .withColumn("template", _build_template(col("tokens"), col("values")))
        .withColumn("place", explode(sequence(lit(0), array_size("values"))))
        .select("*", inline(F.array(*shapes)))
        .where(col("place") + col("width") <= size("values"))
        .withColumn("fingerprint", xxhash64("verbatim", window_tokens))
    )


def _slice_window(column: str) -> Column:
    return F.slice(column, col("place") + 1, col("width"))


def _build_item_windows(items: DataFrame, params: MatchParams) -> DataFrame:
    width = greatest(least(size("values"), lit(params.window)), lit(1))
    num_words = size(reduce(array_remove, PLACEHOLDERS, _slice_window("template")))
    is_selective = (num_words >= params.min_words) | col("verbatim") & (
        col("width") >= 2 * params.min_words
    )
    windows = _fingerprint_windows(items, [width]).where(is_selective)
    return windows.select(
        "fingerprint",
        "item",
        "place",
        "width",
        size("values").alias("item_tokens"),
        _slice_window("template").alias("kinds"),
        _slice_window("values").alias("given"),
    )


def _find_candidate_docs(docs: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return the documents that share at least one window with the benchmark.

    ``hits`` lists the matching windows, with positions relative to the first hit. ``evidence`` is a hash of ``hits``.
    """
    widths = [
        lit(row.width) for row in item_windows.select("width").distinct().collect()
    ] or [lit(1)]
    prefiltered = _apply_bloom_filter(
        _fingerprint_windows(docs.select(row_key(), "text"), widths), item_windows
    )
    hit = struct(
        col("place").alias("doc_place"),
        "fingerprint",
        _slice_window("values").alias("found"),
    )
    fingerprints = item_windows.select("fingerprint").distinct()
    matched = join_aggregate(
        prefiltered.select("key", "fingerprint", hit.alias("hit")),
        fingerprints,
        ["fingerprint"],
    )
    doc_hits = matched.groupBy("key").agg(sort_array(collect_set("hit")).alias("hits"))
    relative_hits = transform(
        "hits",
        lambda x: x.withField("doc_place", x.doc_place - col("hits")[0].doc_place),
    )
    return doc_hits.withColumn("hits", relative_hits).withColumn(
        "evidence", sha2(to_json("hits"), 256)
    )


def _apply_bloom_filter(doc_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Prefilter document windows with a Bloom filter of benchmark windows to avoid shuffling most of the corpus.

    The filter has at most ``_FILTER_WORDS`` rows regardless of benchmark size, so it is safe to broadcast.
    """
    word = col("fingerprint").bitwiseAND(_FILTER_WORDS - 1).alias("word")
    bit_positions = (
        shiftright("fingerprint", shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52, 58)
    )
    mask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions),
    )
    bloom = item_windows.groupBy(word).agg(bit_or(mask).alias("marks"))
    return (
        doc_windows.select("*", word)
        .join(broadcast(bloom), "word")
        .where(col("marks").bitwiseAND(mask) == mask)
    )


def _build_alignments(hits: DataFrame) -> DataFrame:
    """Collect each alignment's covered item positions (``places``) and ``slots``. Both are bounded by item length."""
    tokens = hits.select(
        "*", posexplode(arrays_zip("kinds", "given", "found")).alias("step", "token")
    )
    aligned_token = struct(
        (col("place") + col("step")).alias("place"),
        col("token.kinds").alias("kind"),
        "token.given",
        "token.found",
    )
    by_start = tokens.groupBy(
        "evidence",
        "item",
        "item_tokens",
        (col("doc_place") - col("place")).alias("start"),
    )
    return by_start.agg(collect_set(aligned_token).alias("aligned")).withColumns(
        {
            "places": col("aligned.place"),
            "slots": F.filter("aligned", lambda token: token.kind.isin(*PLACEHOLDERS)),
        }
    )


def _summarize_matches(alignments: DataFrame, params: MatchParams) -> DataFrame:
    """Return the matched item count and the highest-coverage item for each ``evidence`` hash that has a match."""
    num_changed = size(F.filter("slots", lambda slot: slot.given != slot.found))
    # If at least half of the slots are unchanged, treat the alignment as a noisy copy and ignore conflicts.
    is_valid = (_count_conflicts(col("slots")) == 0) | (
        2 * num_changed <= size("slots")
    )
    valid_alignments = alignments.where(is_valid).select(
        "evidence", "item", "item_tokens", "places", num_changed.alias("changed")
    )
    matches = (
        valid_alignments.withColumn("place", explode("places"))
        .groupBy("evidence", "item", "item.item_id", "item_tokens")
        .agg(
            size(collect_set("place")).alias("matched_tokens"),
            (F.max("changed") > 0).alias("reparameterised"),
        )
        .withColumn("coverage", col("matched_tokens") / col("item_tokens"))
        .where(
            (col("matched_tokens") >= params.min_tokens)
            | (col("coverage") >= params.min_share)
        )
    )
    best_match = F.min(struct((-col("coverage")).alias("rank"), *_MATCH_COLUMNS))
    summaries = matches.groupBy("evidence").agg(
        count("*").alias("n_items"), best_match.alias("best")
    )
    return summaries.select(
        "evidence", "n_items", *(f"best.{name}" for name in _MATCH_COLUMNS)
    )


def _count_conflicts(slots: Column) -> Column:
    """Count inconsistent item-to-document substitutions: one-to-many for any value, many-to-one for names."""

    def count_distinct(array: Column, *fields: str) -> Column:
        return size(
            array_distinct(
                transform(
                    array, lambda slot: concat_ws(" ", *map(slot.getField, fields))
                )
            )
        )

    name_slots = F.filter(slots, lambda slot: slot.kind == NAME)
    one_to_many = count_distinct(slots, "kind", "given", "found") - count_distinct(
        slots, "kind", "given"
    )
    return (
        one_to_many
        + count_distinct(name_slots, "given", "found")
        - count_distinct(name_slots, "found")
    )
